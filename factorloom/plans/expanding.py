"""Expanding-window backtest: tune ridge once, then refit it every year on all earlier data."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorloom.cluster import CacheScope, cached, checkpoint, run_concurrently
from factorloom.functions.splits import DEFAULT_SPLITS, SplitDates
from factorloom.functions.statistics import annualised_metrics
from factorloom.operators import (
    evaluation,
    linear,
    portfolio,
    profiling,
    tuning,
    windows,
)
from factorloom.operators.features import with_log_size
from factorloom.operators.moments import regression_moments
from factorloom.operators.preprocessing import Preprocessor
from factorloom.operators.recipes import WINSOR_FIRST, Recipe
from factorloom.operators.stored_rows import StoredRows, should_store_blocks
from factorloom.operators.tuning import SHARPE_TOLERANCE
from factorloom.operators.windows import Fold, Schedule
from factorloom.sources import sinks
from factorloom.sources.panel import Panel

WINDOW_KEYS = ["window_no"]
TUNING_WINDOW = 0


@dataclass(frozen=True)
class ExpandingSettings:
    """Backtest settings. Test years start after the validation split of ``dates`` and run through ``last_year``."""

    dates: SplitDates = DEFAULT_SPLITS
    last_year: int = 2024
    alphas: tuple[float, ...] = (1e2, 1e3, 1e4, 1e5, 1e6, 1e7, 1e8)
    recipe: Recipe = WINSOR_FIRST

    def refits(self, months: Sequence[date]) -> Schedule:
        return windows.build_expanding_schedule(
            months, self.dates.valid_end.year + 1, self.last_year
        )


class ExpandingStudy(CacheScope):
    """Fit the tuning split and the yearly refits as windows of one schedule, sharing passes over the data.

    ``refits`` selects a slice of the yearly windows, for callers that need only a subset.
    """

    def __init__(
        self,
        panel: Panel,
        settings: ExpandingSettings = ExpandingSettings(),
        refits: slice = slice(None),
    ):
        dates = settings.dates
        self.panel = with_log_size(panel.labelled().through(dates))
        self.settings = settings
        self._month_rows = windows.count_rows_by_month(self.panel.rows)
        months = list(self._month_rows)
        train_months = tuple(month for month in months if month <= dates.train_end)
        valid_months = tuple(
            month for month in months if dates.train_end < month <= dates.valid_end
        )
        if not train_months:
            raise ValueError("The train split has no rows with a target.")
        self.tuning = Schedule((Fold(TUNING_WINDOW, train_months, valid_months),))
        self.refits = Schedule(settings.refits(months).folds[refits])
        self._schedule = Schedule(self.tuning.folds + self.refits.folds)
        super().__init__(self.panel.dated_vectors())

    @cached_property
    def alpha_scores(self) -> DataFrame:
        """Validation metrics of the rank-weighted portfolio for each alpha, with an ``is_best`` flag."""
        models = self._grid.where(self.tuning.contains())
        valid_df = self._prepared(self.tuning, "test").select(
            *WINDOW_KEYS, "eom", "y", "x"
        )
        with cached(
            linear.apply_linear_forms(valid_df, models, WINDOW_KEYS, ["grid_pos"])
        ) as scored:
            returns = portfolio.grid_returns(
                scored, ["eom"], len(self.settings.alphas), portfolio.EXACT_WEIGHTING
            )
            performance = returns.groupBy(F.col("slot").alias("grid_pos")).agg(
                *annualised_metrics(flat_as_zero=True)
            )
            scores = (
                models.select("grid_pos", "alpha")
                .join(performance, "grid_pos", "left")
                .fillna(0.0, ["sharpe"])
            )
            return checkpoint(
                tuning.mark_best(
                    scores, F.col("sharpe"), ["grid_pos"], tolerance=SHARPE_TOLERANCE
                )
            )

    @cached_property
    def alpha(self) -> float:
        return self.alpha_scores.where("is_best").first()["alpha"]

    @cached_property
    def models(self) -> DataFrame:
        """One model per test year, each fitted with the tuned alpha."""
        return self._grid.where(self.refits.contains() & (F.col("alpha") == self.alpha))

    def predictions(self) -> DataFrame:
        predictions_df = linear.predict(
            self._prepared(self.refits, "test"), self.models, WINDOW_KEYS
        )
        window_params = F.broadcast(self.models.select(*WINDOW_KEYS, "alpha", "y_null"))
        return predictions_df.join(window_params, WINDOW_KEYS).select(
            "id", "eom", "y", "alpha", "pred", "y_null"
        )

    def top_coefficients(self, k: int = 10) -> DataFrame:
        """Return the ``k`` largest and ``k`` smallest feature coefficients of the latest refit."""
        latest_model = self.models.where(
            F.col("window_no").isin(self.refits.numbers[-1:])
        )
        coefficients = linear.terms(latest_model, self.panel.features).where(
            F.col("pos") < len(self.panel.features)
        )
        coefficients_by_side = coefficients.withColumn(
            "side", F.explode(F.lit(["largest", "smallest"]))
        )
        sort_key = F.when(F.col("side") == "largest", -F.col("coef")).otherwise(
            F.col("coef")
        )
        ranked = tuning.top_k(coefficients_by_side, ["side"], [sort_key, "pos"], k)
        return ranked.select("side", "rank_no", F.col("term").alias("feature"), "coef")

    @cached_property
    def _stored(self) -> StoredRows | None:
        n_rows = sum(
            self._month_rows[month]
            for fold in self._schedule.folds
            for month in fold.train
        )
        if should_store_blocks(self, n_rows * len(self.panel.features)):
            return StoredRows.of(*self._schedule.training_parts(self.rows), WINDOW_KEYS)
        return None

    @cached_property
    def _preprocessor(self) -> Preprocessor:
        if self._stored:
            return Preprocessor.fit_stored(
                self._stored, self.panel.features, self.settings.recipe
            )
        train_df, parts = self._schedule.training_parts(self.rows)
        return Preprocessor.fit(
            train_df, self.panel.features, self.settings.recipe, WINDOW_KEYS, parts
        )

    @cached_property
    def _grid(self) -> DataFrame:
        stored_rows = self._stored
        train_rows = (
            self._preprocessor.transform_stored(stored_rows)
            if stored_rows
            else self._prepared(self._schedule, "train")
        )
        moments = regression_moments(train_rows, WINDOW_KEYS)
        return checkpoint(
            linear.fit_ridge(
                moments, WINDOW_KEYS, list(dict.fromkeys(self.settings.alphas))
            )
        )

    def _prepared(self, schedule: Schedule, role: str) -> DataFrame:
        return self._preprocessor.transform(schedule.assign(self.rows, role))


def run_expanding_backtest(
    panel: Panel, output_dir: str, settings: ExpandingSettings = ExpandingSettings()
) -> DataFrame:
    """Backtest ``Ridge`` against the ``HistAvg`` and ``Market`` benchmarks.

    ``HistAvg`` does not rank stocks, so its return is 0.
    Writes ``profile``, ``alpha_scores``, ``returns``, ``top_coefficients`` and ``summary`` as CSV.
    """
    spark = panel.rows.sparkSession
    model_col = F.col("model")
    with ExpandingStudy(panel, settings) as study, cached(
        study.predictions()
    ) as predictions:
        ridge_predictions = predictions.withColumn("model", F.lit("Ridge"))
        ridge_metrics = checkpoint(
            evaluation.compute_monthly_metrics(
                ridge_predictions,
                evaluation.POOLED_SECTION_KEYS,
                portfolio.EXACT_WEIGHTING,
            )
        )
        benchmarks = portfolio.market_returns(predictions, ["eom"]).selectExpr(
            "eom", "stack(2, 'Market', ret, 'HistAvg', 0D) AS (model, ret)"
        )
        monthly_returns = ridge_metrics.select("model", "eom", "ret").unionByName(
            benchmarks
        )
        returns = checkpoint(
            portfolio.with_cumulative_returns(monthly_returns, ["model"])
        )
        errors = ridge_metrics.groupBy("model").agg(
            F.lit(study.alpha).alias("alpha"), *evaluation.accuracy_aggregates()
        )
        summary = checkpoint(
            evaluation.summary(returns, ridge_metrics)
            .join(errors, "model", "left")
            .withColumn(
                "oos_r2", F.when(model_col == "HistAvg", 0.0).otherwise(F.col("oos_r2"))
            )
            .select(
                "model",
                "n_months",
                "alpha",
                "ann_ret",
                "ann_vol",
                "sharpe",
                "oos_r2",
                "ic_mean",
                "t_stat",
            )
        )

        def save_report(name: str, report: DataFrame, *sort_columns: str) -> None:
            sinks.write_report(report, f"{output_dir}/{name}", *sort_columns)

        run_concurrently(
            spark,
            [
                lambda: save_report(
                    "profile", profiling.profile_splits(panel, settings.dates), "split"
                ),
                lambda: save_report("alpha_scores", study.alpha_scores, "grid_pos"),
                lambda: save_report("returns", returns, "model", "eom"),
                lambda: save_report(
                    "top_coefficients", study.top_coefficients(), "side", "rank_no"
                ),
                lambda: save_report("summary", summary, "model"),
            ],
        )
    return summary
