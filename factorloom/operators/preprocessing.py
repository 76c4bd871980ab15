"""Preprocessing that is fitted on training rows and then applied unchanged to any rows.

Fitting takes a fixed number of passes regardless of the number of windows. It computes order statistics
of the raw features (and their skewness, in the first pass), then the mean and standard deviation of the
clipped features. Each pass shuffles only partial aggregates. The transform is a single projection.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Any

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from factorloom.cluster import collect_bounded, run_concurrently, create_literal_table
from factorloom.functions import statistics
from factorloom.functions.names import nested_literal, name_at, quoted
from factorloom.functions.numeric import signed_log, signed_log_sql
from factorloom.operators.matrices import LazyVectors
from factorloom.operators.moments import MarginalMoments, grouped_moments
from factorloom.operators.quantiles import order_statistics
from factorloom.operators.recipes import (
    IMPUTE_ONLY,
    PARAMETER_SCHEMA,
    PARAMETER_TYPES,
    Recipe,
    derive_parameters,
    apply_signed_log,
    required_rank_exprs,
)
from factorloom.operators.stored_rows import StoredRows

STEP_TYPE = "struct<log: boolean, lower: double, upper: double, fill: double, mean: double, std: double>"
# Unrolling to one expression per feature runs five times faster than the interpreted zip_with, but takes
# a second to compile. It breaks even when the parameters were fitted on about this many values.
UNROLL_FROM_VALUES = 30_000_000


@dataclass(frozen=True)
class Preprocessor:
    """A recipe fitted once per key. ``fitted`` has one row per key and feature, regardless of data size."""

    recipe: Recipe
    keys: StructType
    fitted: pd.DataFrame

    @classmethod
    def fit(
        cls,
        rows: DataFrame,
        features: Sequence[str],
        recipe: Recipe,
        by: Sequence[str] = (),
        parts: DataFrame | None = None,
        raw: pd.DataFrame | None = None,
    ) -> Preprocessor:
        """Fit on the raw vectors ``x``, treating null, NaN and infinite values as missing.

        Use ``parts`` for keys that share rows, as in :func:`order_statistics`. Pass ``raw`` to reuse
        precomputed order statistics.
        """
        if raw is None:
            raw = order_statistics(
                rows,
                by,
                required_rank_exprs(recipe),
                parts=parts,
                moments=recipe.skew_limit is not None,
            )
        if parts is not None:
            rows = rows.join(F.broadcast(parts), "part")
        if not by:
            raw = _get_global_statistics(raw, features)

        unscaled = cls(
            recipe,
            rows.select(*by).schema,
            derive_parameters(rows.sparkSession, raw, features, recipe),
        )
        if not recipe.standardize:
            return unscaled
        std = F.when(statistics.is_constant("value"), 1.0).otherwise(
            F.stddev_pop("value")
        )
        scales = _collect_feature_aggregates(
            unscaled.values(rows),
            by,
            scale_mean=statistics.mean("value"),
            scale_std=std,
        )
        return unscaled._with_scales(scales)

    @classmethod
    def fit_stored(
        cls,
        rows: StoredRows,
        features: Sequence[str],
        recipe: Recipe,
        raw: pd.DataFrame | None = None,
    ) -> Preprocessor:
        """Fit the recipe for each key of ``StoredRows``. See :meth:`fit`."""
        by = rows.by
        parts = rows.parts
        needs_moments = recipe.skew_limit is not None
        if raw is None:
            raw = order_statistics(
                rows.tallies_by_part(),
                by,
                required_rank_exprs(recipe),
                parts=parts,
                moments=needs_moments,
            )
        if not by:
            raw = _get_global_statistics(raw, features)

        unscaled = cls(
            recipe,
            parts.select(*by).schema,
            derive_parameters(parts.sparkSession, raw, features, recipe),
        )
        if not recipe.standardize:
            return unscaled
        means = grouped_moments(
            unscaled.tally_stored(rows), by, MarginalMoments
        ).select("*", F.posexplode("mean"))
        variance = F.expr("squares[pos] / n[pos]")
        std = F.when(variance == 0, 1.0).otherwise(F.sqrt(variance))
        return unscaled._with_scales(
            _collect_feature_aggregates(
                means, by, scale_mean=F.first("col"), scale_std=F.first(std)
            )
        )

    @classmethod
    def fit_each(
        cls,
        rows: DataFrame | StoredRows,
        features: Sequence[str],
        recipes: Sequence[Recipe],
    ) -> list[Preprocessor]:
        """Fit several recipes on the same ungrouped rows, computing the order statistics once for all of them."""
        if isinstance(rows, StoredRows):
            fit_fn, values, parts = cls.fit_stored, rows.tallies_by_part(), rows.parts
        else:
            fit_fn, values, parts = cls.fit, rows, None
        ranks = dict.fromkeys(
            rank for recipe in recipes for rank in required_rank_exprs(recipe).values()
        )
        named_ranks = {f"rank_{i}": rank for i, rank in enumerate(ranks)}
        needs_moments = any(recipe.skew_limit is not None for recipe in recipes)
        stats = order_statistics(
            values, (), named_ranks, parts=parts, moments=needs_moments
        ).rename(columns=named_ranks)

        def fit_recipe(recipe: Recipe) -> Preprocessor:
            recipe_stats = {
                name: stats[rank] for name, rank in required_rank_exprs(recipe).items()
            }
            return fit_fn(rows, features, recipe, raw=stats.assign(**recipe_stats))

        return run_concurrently(
            values.sparkSession, [partial(fit_recipe, recipe) for recipe in recipes]
        )

    @classmethod
    def from_parameters(
        cls, parameters: DataFrame, recipe: Recipe, by: Sequence[str] = ()
    ) -> Preprocessor:
        fitted = collect_bounded(parameters, "preprocessing parameters").to_pandas()
        return cls(
            recipe,
            parameters.select(*by).schema,
            fitted.set_index([*by, "pos"]).sort_index(),
        )

    def parameters(self, spark: SparkSession) -> DataFrame:
        """Return the key and ``PARAMETER_TYPES`` columns. Features without training values have null statistics."""
        table = self.fitted.reset_index()[[*self.keys.names, *PARAMETER_TYPES]]
        return create_literal_table(
            spark,
            _nan_to_none(table).itertuples(index=False),
            self._after_keys(PARAMETER_SCHEMA),
        )

    def transform(self, rows: DataFrame) -> DataFrame:
        """Transform ``x`` with the parameters fitted for each row's key. Features without training values become 0."""
        if self.fitted["n_values"].sum() < UNROLL_FROM_VALUES:
            names, x_sql = (
                None,
                f"zip_with(x, steps, (value, step) -> {_scaled_sql('value', 'step')})",
            )
        else:
            names = [f"f{pos}" for pos in self.fitted.index.unique("pos")]
            first, *rest = (
                _scaled_sql(f"get(x, {pos})", f"steps.{name}")
                for pos, name in enumerate(names)
            )
            # The identity lambda makes Spark split the generated code. A single method is too long for HotSpot to compile.
            x_sql = f"array({', '.join([f'transform(array({first}), value -> value)[0]', *rest])})"
        columns = [
            f"{x_sql} AS x" if name == "x" else quoted(name) for name in rows.columns
        ]
        return self._with_steps(rows, names).selectExpr(*columns)

    def transform_stored(self, rows: StoredRows) -> LazyVectors:
        """Apply :meth:`transform` lazily, inside the tasks that read ``rows``.

        Spark computes the logarithms, so the results are bit-identical. ``rows`` may have additional keys
        after the fitted ones.
        """
        return self._in_tasks(rows.blocks.sparkSession, rows.by_key)

    def tally_stored(self, rows: StoredRows) -> LazyVectors:
        """Like :meth:`transform_stored`, but yield only each block's ``ValueCounts``, for per-feature computations."""
        return self._in_tasks(rows.blocks.sparkSession, rows.tallies_by_key)

    def values(self, rows: DataFrame) -> DataFrame:
        """Explode ``x`` into the keys, ``pos`` and ``value``, applying every step except scaling."""
        by = self.keys.names
        return (
            self._with_steps(rows)
            .selectExpr(*by, "steps", "posexplode(x) AS (pos, raw)")
            .selectExpr(*by, "pos", "raw", "get(steps, pos) AS step")
            .selectExpr(*by, "pos", f"{_unscaled_sql('raw', 'step')} AS value")
        )

    def _in_tasks(
        self, spark: SparkSession, read: Callable[..., LazyVectors]
    ) -> LazyVectors:
        fields = ("log", "lower", "upper", "fill", "mean", "std")
        steps_by_key = self._steps_by_key(spark)
        n_keys = len(self.keys)
        broadcast_params = spark.sparkContext.broadcast(
            {
                key: np.array(
                    [[step[name] for name in fields] for step in steps], float
                )
                for key, steps in steps_by_key.items()
            }
        )
        log_positions = sorted(
            {
                pos
                for steps in steps_by_key.values()
                for pos, step in enumerate(steps)
                if step["log"]
            }
        )

        def transform_block(key: tuple, block: Any) -> np.ndarray:
            logs = dict(
                zip(
                    log_positions,
                    np.split(block.logs, block.lengths[log_positions].cumsum()),
                )
            )
            columns = []
            for pos, raw in enumerate(
                np.split(block.values, block.lengths.cumsum()[:-1])
            ):
                is_logged, lower, upper, fill, mean, std = broadcast_params.value[
                    key[:n_keys]
                ][pos]
                clipped = np.fmin(
                    np.fmax(logs[pos] if is_logged else raw, lower), upper
                )
                columns.append((np.where(raw < np.inf, clipped, fill) - mean) / std)
            return np.concatenate(columns)

        logs = F.array(
            *(F.transform(F.get("values", pos), signed_log) for pos in log_positions)
        )
        return read(transform_block, logs=F.flatten(logs.cast("array<array<double>>")))

    def _with_scales(self, scales: pd.DataFrame) -> Preprocessor:
        valid_scales = scales.reindex(self.fitted.index).where(
            self.fitted["n_values"] > 0, axis=0
        )
        return Preprocessor(self.recipe, self.keys, self.fitted.assign(**valid_scales))

    def _steps_by_key(self, spark: SparkSession) -> dict[tuple, list[dict]]:
        steps_by_key = {}
        keys = self.fitted.index.to_frame().itertuples(index=False)
        for (*key, _), step in zip(
            keys, _build_step_params(spark, self.fitted, self.recipe)
        ):
            steps_by_key.setdefault(tuple(key), []).append(step)
        return steps_by_key

    def _with_steps(
        self, rows: DataFrame, names: Sequence[str] | None = None
    ) -> DataFrame:
        """Add each key's per-feature parameters as ``steps``: an array, or a struct if field ``names`` are given."""
        steps_type = (
            f"struct<{', '.join(f'{name}: {STEP_TYPE}' for name in names)}>"
            if names
            else f"array<{STEP_TYPE}>"
        )
        steps_by_key = self._steps_by_key(rows.sparkSession)
        records = [
            (*key, dict(zip(names, steps)) if names else steps)
            for key, steps in steps_by_key.items()
        ]
        if not self.keys:
            return rows.withColumn("steps", nested_literal(records[0][0], steps_type))
        lookup = create_literal_table(
            rows.sparkSession, records, self._after_keys(f"steps {steps_type}")
        )
        return rows.join(F.broadcast(lookup), self.keys.names)

    def _after_keys(self, fields: str) -> str:
        return f"{self.keys.toDDL()}, {fields}" if self.keys else fields


def compare_log_skewness(rows: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return the absolute skewness of each median-imputed feature, ``before`` and ``after`` the signed logarithm."""
    imputer = Preprocessor.fit(rows, features, IMPUTE_ONLY)
    before, after = (
        F.abs(statistics.sample_skewness(value))
        for value in (F.col("value"), signed_log("value"))
    )
    return (
        imputer.values(rows)
        .where(F.col("pos").isin(imputer.fitted.query("n_values > 0").index.tolist()))
        .groupBy("pos")
        .agg(
            name_at(features).alias("feature"),
            before.alias("before"),
            after.alias("after"),
        )
    )


def _get_global_statistics(raw: pd.DataFrame, features: Sequence[str]) -> pd.DataFrame:
    """Reindex ungrouped order statistics to one row per feature, even if there were no training rows."""
    return raw.reindex(pd.RangeIndex(len(features), name="pos")).fillna(
        {"n_rows": 0, "n_values": 0}
    )


def _collect_feature_aggregates(
    values: DataFrame, by: Sequence[str], **aggregates: Column
) -> pd.DataFrame:
    aggregated = values.groupBy(*by, "pos").agg(
        *(aggregate.alias(name) for name, aggregate in aggregates.items())
    )
    return (
        collect_bounded(aggregated, "preprocessing parameters")
        .to_pandas()
        .set_index([*by, "pos"])
    )


def _build_step_params(
    spark: SparkSession, fitted: pd.DataFrame, recipe: Recipe
) -> list[dict]:
    """Convert the parameters to ``STEP_TYPE`` records.

    Features without training values are filled with 0 and clipped to [0, 0].
    """
    columns = [
        "is_logged",
        "winsor_lower",
        "winsor_upper",
        "impute_median",
        "scale_mean",
        "scale_std",
    ]
    steps = fitted[columns].set_axis(
        ["log", "lower", "upper", "fill", "mean", "std"], axis=1
    )
    if recipe.impute_first:
        steps["fill"] = apply_signed_log(spark, steps[["fill"]], steps["log"])[
            "fill"
        ].clip(steps["lower"], steps["upper"])
    steps.loc[fitted["n_values"] == 0, ["lower", "upper", "fill"]] = 0.0
    return _nan_to_none(steps.fillna({"mean": 0.0, "std": 1.0})).to_dict("records")


def _scaled_sql(value: str, step: str) -> str:
    return f"({_unscaled_sql(value, step)} - {step}.mean) / {step}.std"


def _unscaled_sql(value: str, step: str) -> str:
    """Build SQL that log-transforms, clips and imputes ``value`` using the ``step`` struct. Null bounds are ignored."""
    clipped = f"least(greatest(if({step}.log, {signed_log_sql(value)}, {value}), {step}.lower), {step}.upper)"
    return f"if(abs({value}) < double('inf'), {clipped}, {step}.fill)"


def _nan_to_none(table: pd.DataFrame) -> pd.DataFrame:
    return table.astype(object).where(table.notna(), None)
