"""Preprocess a raw panel once, saving the splits for downstream studies and the fitted transforms for new data."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, replace
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorloom.cluster import run_concurrently
from factorloom.functions.names import quoted, unpack_columns
from factorloom.functions.splits import SPLITS, STUDY_SPLITS, SplitDates
from factorloom.operators.encoding import GroupedOneHotEncoder
from factorloom.operators.recipes import Recipe
from factorloom.plans.feature_chain import FeatureChain
from factorloom.plans.holdout import Holdout
from factorloom.sources import sinks
from factorloom.sources.panel import Panel, Roles, SchemaError
from factorloom.sources.tables import read_parquet


def prepare_splits(
    panel: Panel,
    output_dir: str,
    recipe: Recipe,
    split_dates: SplitDates = STUDY_SPLITS,
    one_hot: Sequence[str] = (),
    raw: Sequence[str] = (),
    carry: Sequence[str] = (),
    splits: Sequence[str] = SPLITS,
) -> DataFrame:
    """Write the requested ``splits`` (Parquet), the fitted :class:`FeatureChain` and a ``summary`` (JSON).

    Returns the saved rows with a ``split`` column. Unlabelled rows are retained and included in the fit. Each
    ``one_hot`` column is replaced by unscaled indicators for its training categories. The ``raw`` predictors
    keep their position and are not transformed, with null for missing values. ``carry`` lists additional
    passthrough columns.
    """
    spark = panel.rows.sparkSession
    predictors = [name for name in panel.features if name not in one_hot]
    if raw:
        panel = replace(panel, rows=panel.with_features(raw).cleaned())
    panel = panel.with_features([name for name in predictors if name not in raw])
    if not panel.features:
        raise SchemaError("No predictor is left to preprocess.")
    one_hot_encoder = GroupedOneHotEncoder.fit(
        split_dates.pick(panel.rows, "train"), one_hot
    )

    with Holdout(
        panel,
        recipe,
        split_dates,
        carry=list(dict.fromkeys([*carry, *one_hot, *raw])),
        read_once=True,
    ) as holdout:
        chain = FeatureChain(holdout.preprocessor, one_hot_encoder)
        indicator_names = one_hot_encoder.column_names()

        def write_split(split: str) -> tuple[DataFrame, int]:
            columns = map(
                quoted, ["id", "eom", *carry, "y", *predictors, *indicator_names]
            )
            encoded_df = one_hot_encoder.append_to(
                holdout.prepared(split), chain.preprocessor.keys
            )
            output_df = unpack_columns(
                encoded_df, [*panel.features, *indicator_names]
            ).selectExpr(*columns)
            saved_df = sinks.write_parquet(
                panel.roles.restore(output_df), f"{output_dir}/{split}"
            )
            return saved_df.select(F.lit(split).alias("split"), "*"), saved_df.count()

        write_tasks = [partial(write_split, split) for split in splits]
        *write_results, _ = run_concurrently(
            spark, [*write_tasks, partial(chain.save, spark, output_dir)]
        )
    (split_dfs, row_counts), encoders = zip(
        *write_results
    ), one_hot_encoder.encoders.get((), ())
    summary = {
        "n_rows_input": panel.rows.count(),
        "n_rows_total": sum(row_counts),
        "n_rows": dict(zip(splits, row_counts)),
        "split_dates": asdict(split_dates),
        "roles": asdict(panel.roles),
        "recipe": asdict(recipe),
        "predictors": predictors,
        "raw_predictors": list(raw),
        "indicators": {
            encoder.column: dict(zip(encoder.column_names, encoder.categories))
            for encoder in encoders
        },
        "logged_predictors": list(
            chain.preprocessor.fitted.query("is_logged")["feature"]
        ),
    }
    sinks.write_record(spark, summary, f"{output_dir}/summary")
    return reduce(DataFrame.union, split_dfs)


def resolve_raw_predictors(
    panel: Panel, include: Sequence[str] | None = None, exclude: Sequence[str] = ()
) -> list[str]:
    """Return the predictors to leave untransformed: those not in ``include`` if given, otherwise those in ``exclude``."""
    specified_features = panel.with_features(
        exclude if include is None else include
    ).features
    return [
        name
        for name in panel.features
        if (name in specified_features) == (include is None)
    ]


def apply_saved_transforms(
    df: DataFrame, transforms_dir: str, output_path: str, window_no: int | None = None
) -> DataFrame:
    """Apply the transforms saved in ``transforms_dir`` to ``df`` without refitting, and write the result.

    Predictors are matched by name and placed after the other columns, which are unchanged. Encoded columns
    are replaced by their indicators, which come last. If the transforms were saved per window, ``window_no``
    selects which to use.
    """
    group_key = () if window_no is None else (window_no,)
    return sinks.write_parquet(
        FeatureChain.load(df.sparkSession, transforms_dir).apply(df, group_key),
        output_path,
    )


def load_splits(
    spark: SparkSession,
    splits_dir: str,
    splits: tuple[str, ...] = SPLITS,
    roles: Roles = Roles(),
) -> Panel:
    """Load the saved splits as one panel with a ``split`` column, reading each with the training split's schema."""
    schema = read_parquet(spark, f"{splits_dir}/train").schema
    split_dfs = [
        sinks.read_parquet_with_schema(
            spark, f"{splits_dir}/{split}", schema
        ).withColumn("split", F.lit(split))
        for split in splits
    ]
    return Panel.of(reduce(DataFrame.unionByName, split_dfs), roles)
