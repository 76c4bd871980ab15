"""Walk-forward windows over a panel, with per-window preprocessing, statistics and feature selection.

The window number is a key column throughout, so each step processes all windows in a fixed number of
Spark jobs. Results are computed on first use and reused by downstream steps.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import date
from functools import cached_property, partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorloom.cluster import (
    CacheScope,
    checkpoint,
    run_concurrently,
    create_literal_table,
)
from factorloom.functions.names import name_at, quoted
from factorloom.functions.splits import add_date_pushdown_filter
from factorloom.operators import factors, feature_ic, selection, windows
from factorloom.operators.matrices import LazyVectors
from factorloom.operators.moments import regression_moments
from factorloom.operators.pooled_ranks import compute_rank_moments
from factorloom.operators.preprocessing import Preprocessor
from factorloom.operators.recipes import IMPUTE_FIRST, Recipe
from factorloom.operators.selection import Selector, Shortlist
from factorloom.operators.stored_rows import StoredRows, should_store_blocks
from factorloom.operators.vector_ranks import rank_vectors, max_rows_per_matrix
from factorloom.sources.panel import Panel, Roles

WINDOW_KEYS = ["window_no"]


@dataclass(frozen=True)
class Layout:
    """Window sizes in observed months. Windows whose test period ends before ``eval_start`` are used for tuning."""

    train_months: int = 24
    test_months: int = 12
    step: int = 12
    eval_start: date = date(2019, 1, 1)
    recipe: Recipe = IMPUTE_FIRST

    def __post_init__(self) -> None:
        if min(self.train_months, self.test_months, self.step) < 1:
            raise ValueError(f"Window sizes must be positive: {self}.")

    def schedule(self, months: Sequence[date]) -> windows.Schedule:
        return windows.build_rolling_schedule(
            months, self.train_months, self.test_months, self.step
        )


def build_window_calendar(
    df: DataFrame, roles: Roles = Roles(), layout: Layout = Layout()
) -> DataFrame:
    """Return one row per window and month with its ``role``, labelled row count, and trading date count and range."""
    dated_df = df.withColumn("trading_date", F.col(quoted(roles.date)).cast("date"))
    monthly_stats_df = checkpoint(
        Panel.of(dated_df, roles)
        .labelled()
        .rows.groupBy("eom")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("trading_date").alias("n_dates"),
            F.min("trading_date").alias("first_date"),
            F.max("trading_date").alias("last_date"),
        )
    )
    observed_months = windows.get_observed_months(monthly_stats_df)
    month_index_df = create_literal_table(
        df.sparkSession, enumerate(observed_months), "month_no int, eom date"
    )
    calendar_df = layout.schedule(observed_months).assign(
        monthly_stats_df.join(month_index_df, "eom")
    )
    return calendar_df.select(
        *WINDOW_KEYS, "eom", "month_no", "role", *monthly_stats_df.columns[1:]
    )


class WalkForward(CacheScope):
    """A panel's labelled rows, assigned to walk-forward windows. Use as a context manager.

    ``tuning_only`` excludes the evaluation windows, so their months are never read. ``carry`` lists
    additional passthrough columns. Passing precomputed row counts as ``month_rows`` avoids a scan.
    ``cache_options`` are forwarded to :class:`CacheScope`.
    """

    def __init__(
        self,
        panel: Panel,
        layout: Layout = Layout(),
        tuning_only: bool = False,
        carry: Sequence[str] = (),
        month_rows: dict[date, int] | None = None,
        **cache_options: int,
    ):
        self.panel = panel.labelled()
        self.features = panel.features
        self.layout = layout
        self.spark = panel.rows.sparkSession
        self._month_rows = (
            windows.count_rows_by_month(self.panel.rows)
            if month_rows is None
            else month_rows
        )
        self.schedule = layout.schedule(list(self._month_rows))
        self.tuning, self.evaluation = self.schedule.split_at(layout.eval_start)
        if tuning_only:
            self.schedule = self.tuning
            self.evaluation = windows.Schedule(())
            tuning_df = add_date_pushdown_filter(
                self.panel.rows, None, layout.eval_start
            ).where(F.col("eom") < layout.eval_start)
            self.panel = replace(self.panel, rows=tuning_df)
        super().__init__(self.panel.dated_vectors(*carry), **cache_options)

    @cached_property
    def stored(self) -> StoredRows | None:
        """The raw training rows, stored once for all windows, or ``None`` if so few that duplicating them is faster."""
        if self.schedule.folds and should_store_blocks(
            self, sum(self.train_sizes.values()) * len(self.features)
        ):
            return StoredRows.of(*self.schedule.training_parts(self.rows), WINDOW_KEYS)
        return None

    @cached_property
    def preprocessor(self) -> Preprocessor:
        if self.stored:
            return Preprocessor.fit_stored(
                self.stored, self.features, self.layout.recipe
            )
        train_df, parts = self.schedule.training_parts(self.rows)
        return Preprocessor.fit(
            train_df, self.features, self.layout.recipe, WINDOW_KEYS, parts
        )

    def prepared(self, *roles: str) -> DataFrame:
        """Return each window's rows, preprocessed with that window's fitted parameters."""
        return self._prepare(self.schedule, *roles)

    def rows_of(self, schedule: windows.Schedule, role: str) -> DataFrame:
        """Return :meth:`prepared` for a subset of windows, either from the cache or by scanning only their months."""
        return (
            schedule.pick(getattr(self, role), role)
            if self.is_compact
            else self._prepare(schedule, role)
        )

    def training(
        self, schedule: windows.Schedule | None = None
    ) -> DataFrame | LazyVectors:
        """Return the preprocessed training rows of ``schedule`` (default: all windows), for fits that iterate in Python."""
        if self.stored:
            return self.preprocessor.transform_stored(
                self.stored.where((schedule or self.schedule).contains())
            )
        return self.rows_of(schedule, "train") if schedule else self.train

    def width(self, window_no: int) -> int:
        """Return the length of a window's preprocessed feature vectors."""
        return len(self.features)

    @cached_property
    def train_sizes(self) -> dict[int, int]:
        return {
            fold.window_no: sum(map(self._month_rows.get, fold.train))
            for fold in self.schedule.folds
        }

    def largest_test_month(self, schedule: windows.Schedule) -> int:
        return max(
            (self._month_rows[month] for fold in schedule.folds for month in fold.test),
            default=0,
        )

    @cached_property
    def train(self) -> DataFrame:
        return self.keep(self.prepared("train"))

    @cached_property
    def test(self) -> DataFrame:
        return self.keep(self.prepared("test"))

    @cached_property
    def moments(self) -> DataFrame:
        return checkpoint(regression_moments(self.training(), WINDOW_KEYS))

    @cached_property
    def spearman(self) -> DataFrame:
        max_train_rows = max(self.train_sizes.values(), default=0)
        n_features = len(self.features)
        if not self.stored and max_train_rows <= max_rows_per_matrix(n_features):
            ranks_df = rank_vectors(
                self.train.select(*WINDOW_KEYS, "x"),
                WINDOW_KEYS,
                n_features,
                largest=max_train_rows,
            )
            return checkpoint(
                factors.compute_correlation_matrices(ranks_df, WINDOW_KEYS)
            )
        stored_rows = self.stored or StoredRows.of(
            *self.schedule.training_parts(self.rows), WINDOW_KEYS
        )
        moments_df = compute_rank_moments(
            stored_rows.blocks,
            self.preprocessor.tally_stored(stored_rows),
            WINDOW_KEYS,
            n_features,
        )
        return checkpoint(factors.correlations_from_moments(moments_df, WINDOW_KEYS))

    @cached_property
    def information(self) -> DataFrame:
        return checkpoint(selection.mutual_information(self.training(), WINDOW_KEYS))

    def summarise(self, *property_names: str) -> None:
        """Precompute ``test`` and the named properties concurrently, so runs that share them do not duplicate the work."""
        self._side_by_side(
            *(partial(getattr, self, name) for name in ("test", *property_names))
        )

    def clusters(self, n_clusters: int = 10) -> DataFrame:
        return factors.cluster_features(self.spearman, WINDOW_KEYS, n_clusters)

    def cluster_factors(
        self, n_clusters: int = 10, method: str = "mean+pc1"
    ) -> DataFrame:
        moments_df, clusters_df = self._side_by_side(
            lambda: self.moments, lambda: self.clusters(n_clusters)
        )
        return factors.cluster_factors(
            moments_df.join(F.broadcast(clusters_df), WINDOW_KEYS), WINDOW_KEYS, method
        )

    def shortlist(self, selector: Selector) -> Shortlist:
        summaries = self._side_by_side(lambda: self.moments, lambda: self.information)
        return Shortlist.of(self.training(), *summaries, WINDOW_KEYS, selector)

    def select(self, selector: Selector = Selector()) -> DataFrame:
        """Return ``target_corr`` and ``is_selected`` per window and feature."""
        return _compute_selections([(self, selector)])[0]

    def feature_ics(self, min_rows: int = feature_ic.MIN_MONTH_ROWS) -> DataFrame:
        """Return the mean monthly training ``ic`` per window and feature."""

        def preprocess_by_window(df: DataFrame) -> DataFrame:
            return self.preprocessor.transform(self.schedule.assign(df, "train"))

        train_df, _ = self.schedule.training_parts(self.rows)
        return checkpoint(
            self.named(
                feature_ic.compute_mean_ic(
                    train_df,
                    len(self.features),
                    WINDOW_KEYS,
                    min_rows,
                    preprocess_by_window,
                )
            )
        )

    def history(
        self,
        selector: Selector = Selector(),
        ic_min_rows: int = feature_ic.MIN_MONTH_ROWS,
    ) -> DataFrame:
        """Return ``is_selected`` and the training ``ic`` per window and feature."""
        self.summarise()
        return compute_histories([(self, selector, ic_min_rows)])[0]

    def with_y_null(self, df: DataFrame) -> DataFrame:
        """Add the baseline forecast ``y_null``, the mean training target of each row's window."""
        return df.join(
            F.broadcast(
                self.moments.select(
                    *WINDOW_KEYS, F.element_at("mean", -1).alias("y_null")
                )
            ),
            WINDOW_KEYS,
        )

    def named(self, per_feature_df: DataFrame) -> DataFrame:
        return per_feature_df.withColumn("feature", name_at(self.features))

    def _prepare(self, schedule: windows.Schedule, *roles: str) -> DataFrame:
        return self.preprocessor.transform(schedule.assign(self.rows, *roles))

    def _side_by_side(self, *tasks: Callable[[], DataFrame]) -> list[DataFrame]:
        """Run tasks that read :meth:`training` concurrently, initialising it first to avoid a race condition."""
        return run_concurrently(self.training().sparkSession, tasks)


def compute_histories(
    wanted: Sequence[tuple[WalkForward, Selector, int]], trees_dir: str | None = None
) -> list[DataFrame]:
    """Compute :meth:`WalkForward.history` for several layouts and settings.

    All requests share the same tree-fitting jobs, and duplicates are computed only once.
    """
    spark = wanted[0][0].spark
    selection_requests = list(
        dict.fromkeys((dataset, selector) for dataset, selector, _ in wanted)
    )
    ic_requests = list(
        dict.fromkeys((dataset, min_rows) for dataset, _, min_rows in wanted)
    )
    tasks = [
        partial(_compute_selections, selection_requests, trees_dir),
        *(partial(dataset.feature_ics, min_rows) for dataset, min_rows in ic_requests),
    ]
    selection_dfs, *ic_dfs = run_concurrently(spark, tasks)
    selection_dfs, ic_dfs = dict(zip(selection_requests, selection_dfs)), dict(
        zip(ic_requests, ic_dfs)
    )
    join_keys = [*WINDOW_KEYS, "pos", "feature"]
    return [
        selection_dfs[dataset, selector].join(
            F.broadcast(ic_dfs[dataset, min_rows]), join_keys
        )
        for dataset, selector, min_rows in wanted
    ]


def _compute_selections(
    wanted: Sequence[tuple[WalkForward, Selector]], trees_dir: str | None = None
) -> list[DataFrame]:
    spark = wanted[0][0].spark
    shortlists = run_concurrently(
        spark, [partial(dataset.shortlist, selector) for dataset, selector in wanted]
    )
    results = zip(wanted, selection.select_features(shortlists, trees_dir))
    return run_concurrently(
        spark,
        [
            partial(checkpoint, dataset.named(selection_df))
            for (dataset, _), selection_df in results
        ],
    )
