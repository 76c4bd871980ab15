"""Holdout studies on a fixed split: fit on the training years, tune on validation and evaluate on test."""

from __future__ import annotations

import math
from collections.abc import Sequence
from copy import copy
from dataclasses import replace
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factorloom.cluster import (
    CacheScope,
    cached,
    checkpoint,
    collect_bounded,
    create_literal_table,
)
from factorloom.functions.names import name_at, position_of
from factorloom.functions.splits import DAY, SPLITS, STUDY_SPLITS, SplitDates, in_split
from factorloom.operators import (
    boosting,
    evaluation,
    feature_ic,
    linear,
    selection,
    tuning,
)
from factorloom.operators.boosting import Boosting
from factorloom.operators.matrices import LazyVectors, replicate_rows
from factorloom.operators.moments import merge_moments, regression_moments
from factorloom.operators.preprocessing import Preprocessor
from factorloom.operators.recipes import Recipe
from factorloom.operators.stored_rows import DatedRows, StoredRows, dated_rows_to_frame
from factorloom.sources.panel import Panel

MSE_ALPHAS = (0.01, 0.1, 1.0, 10.0, 100.0)
LASSO_PENALTIES = (0.01, 0.003, 0.001, 0.0003, 0.0001)
DEFAULT_BOOSTING = Boosting(max_depths=(4,), min_child_weights=(3.0,))
# Up to this size, fitting on cached rows is faster than materialising StoredRows, even if the cache is never reused.
MAX_CACHED_FOR_FIT = 256 << 20


class Holdout(CacheScope):
    """A panel split by date, with preprocessing fitted on the training rows. Use as a context manager.

    Unlabelled rows are included in that fit; pass ``panel.labelled()`` to exclude them. ``carry``
    lists extra columns to pass through. Set ``read_once`` if each preprocessed row is read only once:
    rows are then scanned directly from the panel's files, unless the panel is small enough to cache.
    """

    def __init__(
        self,
        panel: Panel,
        recipe: Recipe,
        dates: SplitDates = STUDY_SPLITS,
        carry: Sequence[str] = (),
        read_once: bool = False,
    ):
        source_df = panel.split_by(dates).dated_vectors("split", *carry)
        super().__init__(source_df, MAX_CACHED_FOR_FIT if read_once else math.inf)
        self.panel = panel
        self.features = panel.features
        self.recipe = recipe
        self.dates = dates
        self._read_once = read_once

    @cached_property
    def stored(self) -> StoredRows | None:
        """Materialised raw training rows if the panel is too large to cache. Part 0 holds the labelled rows."""
        return None if self.is_compact else self._store()

    @cached_property
    def preprocessor(self) -> Preprocessor:
        if self.is_compact:
            return Preprocessor.fit(
                self.dates.pick(self.rows, "train"), self.features, self.recipe
            )
        stored_rows = self._store(tallies_only=True) if self._read_once else self.stored
        return Preprocessor.fit_stored(stored_rows, self.features, self.recipe)

    def prepared(self, *splits: str) -> DataFrame:
        """Return ``split``, ``id``, ``eom``, ``y`` and the preprocessed ``x`` for ``splits`` (default: all)."""
        splits = splits or SPLITS
        df = self.dates.pick(self.rows, *splits).where(in_split(*splits)).drop(DAY)
        return self.preprocessor.transform(
            df.select("split", *df.drop("split").columns)
        )

    def labelled(self, *splits: str) -> DataFrame:
        return self.prepared(*splits).where(F.col("y").isNotNull())

    def training(self) -> DataFrame | LazyVectors:
        """Return the preprocessed labelled training rows, cached or materialised once for multi-pass fits."""
        if self.stored:
            return self.preprocessor.transform_stored(
                self.stored.where(F.col("part") == 0)
            )
        return self.keep(self.labelled("train"))

    def all_training(self) -> DataFrame | LazyVectors:
        """Return all preprocessed training rows, labelled or not, for a single pass over their features."""
        return (
            self.preprocessor.transform_stored(self.stored)
            if self.stored
            else self.prepared("train")
        )

    def moments(
        self, *eval_splits: str, required: Sequence[str] = ("train",)
    ) -> DataFrame:
        """Return :func:`compute_split_moments` for train and ``eval_splits``, reusing any stored training rows."""
        if not self.stored:
            return compute_split_moments(self.labelled("train", *eval_splits), required)
        moments = regression_moments(
            replicate_rows(self.training(), "split", ["train"]), ["split"]
        )
        if eval_splits:
            moments = moments.unionByName(
                regression_moments(self.labelled(*eval_splits), ["split"])
            )
        return _require_splits(checkpoint(moments), required)

    def _store(self, tallies_only: bool = False) -> StoredRows:
        train_df = self.dates.pick(self.rows, "train").withColumn(
            "part", F.isnull("y").cast("int")
        )
        return StoredRows.of(
            train_df,
            create_literal_table(train_df.sparkSession, [(0,), (1,)], "part int"),
            (),
            tallies_only,
        )


class SharedHoldout(Holdout):
    """A holdout for evaluating several ``recipes`` on the labelled rows within ``period``.

    The panel is read once for all recipes. It is cached if small, and otherwise materialised as stored rows.
    """

    def __init__(
        self,
        panel: Panel,
        recipes: Sequence[Recipe],
        dates: SplitDates = STUDY_SPLITS,
        period: SplitDates = STUDY_SPLITS,
    ):
        super().__init__(panel, recipes[0], dates, read_once=True)
        self.recipes, self.period = recipes, period
        self._splits = None if self.is_compact else self._store_splits()

    def variants(self) -> list[SharedHoldout]:
        """Return one fitted copy of this holdout per recipe, for use within the original's ``with`` block."""

        def with_preprocessor(preprocessor: Preprocessor) -> SharedHoldout:
            variant = copy(self)
            variant.recipe, variant.preprocessor = preprocessor.recipe, preprocessor
            return variant

        if self._splits:
            train_rows = replace(self._splits.where(in_split("train")), by=())
        else:
            train_rows = self.dates.pick(self.rows, "train")
        return list(
            map(
                with_preprocessor,
                Preprocessor.fit_each(train_rows, self.features, self.recipes),
            )
        )

    def judged(self) -> tuple[DataFrame | LazyVectors, DataFrame]:
        """Return the preprocessed evaluation rows as a pair: all splits, and the test split only."""
        if not self._splits:
            eval_rows = self.keep(self.labelled().where(self.period.covers()))
            return eval_rows, eval_rows.where(in_split("test"))
        eval_rows = self._splits.where(F.col("is_judged"))
        preprocess = self.preprocessor.transform_stored
        return preprocess(eval_rows), dated_rows_to_frame(
            preprocess(eval_rows.where(in_split("test"))), ()
        )

    def _store_splits(self) -> DatedRows:
        """Store one part per split's evaluation rows, plus one for training rows used only to fit preprocessing."""
        parts = [
            *((part, split, True) for part, split in enumerate(SPLITS)),
            (len(SPLITS), "train", False),
        ]
        part_mapping = create_literal_table(
            self.rows.sparkSession, parts, "part int, split string, is_judged boolean"
        )
        is_eval_row = F.col("y").isNotNull() & self.period.covers()
        part = F.when(is_eval_row, position_of(SPLITS, "split")).otherwise(len(SPLITS))
        filtered_df = self.rows.where(is_eval_row | in_split("train"))
        return DatedRows.store(
            filtered_df.withColumn("part", part), part_mapping, ["split"]
        )


def compute_split_moments(
    rows: DataFrame | LazyVectors, required: Sequence[str] = ("train",)
) -> DataFrame:
    """Compute regression moments per ``split`` in one pass. Raises ``ValueError`` if a required split is empty."""
    return _require_splits(checkpoint(regression_moments(rows, ["split"])), required)


def _require_splits(moments: DataFrame, required: Sequence[str]) -> DataFrame:
    available_splits = collect_bounded(moments.select("split"), "splits")[
        "split"
    ].to_pylist()
    for split in required:
        if split not in available_splits:
            raise ValueError(f"The {split} split has no rows with a target.")
    return moments


def tune_ridge(
    moments: DataFrame,
    alphas: Sequence[float] = MSE_ALPHAS,
    bases: DataFrame | None = None,
) -> DataFrame:
    """Fit a ridge model per alpha and add ``n_valid``, ``valid_mse``, ``test_oos_r2`` and ``is_best``.

    If ``bases`` is given (see :func:`linear.stack_basis`), the grid is fitted and evaluated once per basis.
    """
    train_moments = moments.where(in_split("train"))
    group_keys = []
    if bases is not None:
        group_keys = bases.drop("basis").columns
        train_moments = bases.select(
            "*", train_moments.select(F.struct("*")).scalar().alias("train")
        ).select(*bases.columns, "train.*")
    scored = with_split_errors(
        checkpoint(linear.fit_ridge(train_moments, group_keys, alphas)),
        [*group_keys, "grid_pos"],
        moments,
    )
    return checkpoint(
        tuning.mark_best(scored, -F.col("valid_mse"), ["grid_pos"], group_keys)
    )


def with_split_errors(
    models: DataFrame, keys: Sequence[str], moments: DataFrame
) -> DataFrame:
    errors = (
        linear.compute_holdout_errors(models, keys, moments, ["split"])
        .groupBy(*keys)
        .agg(*split_error_aggregates())
    )
    return models.join(errors, list(keys))


def split_error_aggregates() -> list[Column]:
    """Return aggregate expressions that pivot a model's per-split errors into columns."""
    return [
        F.max(F.when(in_split("valid"), F.col("n_rows"))).alias("n_valid"),
        F.max(F.when(in_split("valid"), F.col("mse"))).alias("valid_mse"),
        F.max(F.when(in_split("test"), F.col("oos_r2"))).alias("test_oos_r2"),
    ]


def fit_lasso_path(
    data: Holdout, penalties: Sequence[float] = LASSO_PENALTIES
) -> DataFrame:
    """Fit the lasso regularisation path and return one row per penalty and term."""
    return linear.terms(
        linear.fit_lasso(compute_split_moments(data.labelled("train")), [], penalties),
        data.features,
    )


def fit_trees(
    data: Holdout, settings: Boosting = DEFAULT_BOOSTING, trees_dir: str | None = None
) -> DataFrame:
    fit_spec = boosting.FitSpec(
        data.training(), [], settings, with_node_statistics=True
    )
    (models,) = boosting.fit_all([fit_spec], trees_dir)
    if models.isEmpty():
        raise ValueError("The train split has no rows with a target.")
    return models


def feature_count_curve(
    data: Holdout, counts: Sequence[int], alphas: Sequence[float] = MSE_ALPHAS
) -> DataFrame:
    """Tune ridge on the top ``n_features`` features by absolute mean training IC, for each value in ``counts``."""
    moments = data.moments("valid", "test", required=("train", "valid"))
    total_features = len(data.features)
    # Raw values compress better than preprocessed ones, so shuffle by month first and preprocess afterwards.
    raw_train_df = data.dates.pick(data.rows, "train").where(F.col("y").isNotNull())
    mean_ics = feature_ic.compute_mean_ic(
        raw_train_df, total_features, expand=data.preprocessor.transform
    )
    abs_ic = F.abs(F.coalesce(F.round("ic", 14), F.lit(0.0)))
    ranked = tuning.top_k(mean_ics, [], [abs_ic.desc(), "pos"], total_features)
    subset_sizes = sorted({min(count, total_features) for count in counts})
    subsets = checkpoint(
        ranked.withColumn("n_features", F.explode(F.lit(subset_sizes)))
    )
    selection_forms = selection.build_selection_forms(
        subsets, ["n_features"], F.col("rank_no") <= F.col("n_features")
    )
    best_models = tune_ridge(
        moments,
        alphas,
        linear.stack_basis(selection_forms, ["n_features"], "factor_no"),
    ).where("is_best")
    last_features = subsets.where(F.col("rank_no") == F.col("n_features"))
    return best_models.join(last_features, "n_features").select(
        "n_features",
        name_at(data.features).alias("last_feature"),
        "alpha",
        "valid_mse",
        "test_oos_r2",
    )


def evaluate_group_transfer(
    data: Holdout, group: str, alpha: float = 100.0, min_rows: int = 100
) -> DataFrame:
    """Fit one ridge model per value of the ``group`` column, plus a pooled model, and evaluate each on every group.

    ``group`` must be one of the holdout's ``carry`` columns. Returns ``scope`` (``group`` or ``pooled``),
    ``train_group``, ``test_group``, row counts and errors. All models use the pooled training mean as baseline.
    """
    labelled_df = data.labelled("train", "test").where(F.col(group).isNotNull())
    moments = checkpoint(
        regression_moments(
            labelled_df.withColumnRenamed(group, "member"), ["split", "member"]
        )
    )
    train_moments = moments.where(in_split("train"))
    group_moments = train_moments.where(F.get("n", 0) >= min_rows).withColumn(
        "scope", F.lit("group")
    )
    pooled_moments = merge_moments(
        train_moments.withColumns({"scope": F.lit("pooled"), "member": F.lit("")}),
        ["scope", "member"],
    )
    fit_moments = pooled_moments.unionByName(
        group_moments.drop("split")
    ).withColumnRenamed("member", "train_group")
    models = checkpoint(
        linear.fit_ridge(fit_moments, ["scope", "train_group"], [alpha])
    )
    models = models.withColumn(
        "y_null", models.where(F.col("scope") == "pooled").select("y_null").scalar()
    )
    test_moments = moments.where(in_split("test")).withColumnRenamed(
        "member", "test_group"
    )
    errors = linear.compute_holdout_errors(
        models, ["scope", "train_group", "n_train"], test_moments, ["test_group"]
    )
    return errors.select(
        "scope", "train_group", "test_group", "n_train", "n_rows", "mse", "oos_r2"
    )


def ridge_accuracy(data: SharedHoldout) -> DataFrame:
    """Return a single row with the tuned ridge model's errors and mean monthly test IC on the evaluation rows."""
    eval_rows, test_df = data.judged()
    best_model = tune_ridge(compute_split_moments(eval_rows, ("train", "valid"))).where(
        "is_best"
    )
    with cached(linear.predict(test_df, best_model)) as predictions:
        test_ic = (
            evaluation.compute_rank_ic(predictions, ["eom"])
            .agg(F.avg("ic"))
            .scalar()
            .alias("test_ic")
        )
        return checkpoint(
            best_model.select("n_train", "alpha", "valid_mse", "test_oos_r2", test_ic)
        )
