"""Walk-forward windows, measured in observed months so that gaps in the data do not count towards their length."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from factorloom.cluster import collect_bounded, create_literal_table
from factorloom.functions.splits import DAY, add_date_pushdown_filter

# 1,000 years. Together with the window length, this limits the size of every table built in this module.
MAX_MONTHS = 12_000


class TooFewMonths(ValueError):
    """Raised when the data has too few months for one window."""


@dataclass(frozen=True)
class Fold:
    """The training and test months of one window."""

    window_no: int
    train: tuple[date, ...]
    test: tuple[date, ...]


@dataclass(frozen=True)
class Schedule:
    folds: tuple[Fold, ...]

    @property
    def numbers(self) -> list[int]:
        return [fold.window_no for fold in self.folds]

    def contains(self) -> Column:
        """Return a predicate for rows whose ``window_no`` is in this schedule."""
        return F.col("window_no").isin(self.numbers)

    def within(self, rows: DataFrame, *roles: str) -> DataFrame:
        """Filter to the date range of the months used in ``roles`` (default: both), so the scan can skip files."""
        months = [month for _, _, month in self._memberships(roles)]
        if not months:
            return rows.drop(DAY).limit(0)
        first_month, last_month = min(months), max(months)
        return (
            add_date_pushdown_filter(rows, first_month, last_month)
            .where(F.col("eom").between(first_month, last_month))
            .drop(DAY)
        )

    def pick(self, assigned_df: DataFrame, role: str) -> DataFrame:
        """Filter rows that a larger schedule assigned to ``role`` down to this schedule's windows."""
        return self.within(assigned_df, role).where(self.contains())

    def only(self, window_numbers: Iterable[int]) -> Schedule:
        selected_windows = set(window_numbers)
        return Schedule(
            tuple(fold for fold in self.folds if fold.window_no in selected_windows)
        )

    def split_at(self, eval_start: date) -> tuple[Schedule, Schedule]:
        """Split into tuning windows, whose test months all precede ``eval_start``, and evaluation windows."""
        tuning_windows = {
            fold.window_no for fold in self.folds if fold.test[-1] < eval_start
        }
        return self.only(tuning_windows), self.only(set(self.numbers) - tuning_windows)

    def bounds(self, spark: SparkSession) -> DataFrame:
        """Return the first and last training and test month of each window."""

        def get_date_range(months: Sequence[date]) -> tuple:
            return (months[0], months[-1]) if months else (None, None)

        return create_literal_table(
            spark,
            [
                (
                    fold.window_no,
                    *get_date_range(fold.train),
                    *get_date_range(fold.test),
                )
                for fold in self.folds
            ],
            "window_no int, train_start date, train_end date, test_start date, test_end date",
        )

    def assign(self, rows: DataFrame, *roles: str) -> DataFrame:
        """Replicate each row for every window that uses its month, adding ``window_no`` and ``role``.

        ``roles`` restricts the output to ``"train"`` or ``"test"``. A broadcast join avoids shuffling the rows.
        """
        membership = create_literal_table(
            rows.sparkSession,
            self._memberships(roles),
            "window_no int, role string, eom date",
        )
        filtered_df = self.within(rows, *roles)
        return filtered_df.join(F.broadcast(membership), "eom").select(
            "window_no", "role", filtered_df["*"]
        )

    def training_parts(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return each training row once, tagged with its ``part``, and a table mapping parts to windows.

        A part is a set of months used by the same windows, so its aggregates can be computed once and reused.
        """
        windows_by_month: dict[date, tuple[int, ...]] = {}
        for window_no, _, month in self._memberships(["train"]):
            windows_by_month[month] = (*windows_by_month.get(month, ()), window_no)
        part_ids = {
            windows: part
            for part, windows in enumerate(dict.fromkeys(windows_by_month.values()))
        }
        month_parts = [
            (month, part_ids[windows]) for month, windows in windows_by_month.items()
        ]
        part_windows = [
            (part, window_no)
            for windows, part in part_ids.items()
            for window_no in windows
        ]
        month_parts_df = create_literal_table(
            rows.sparkSession, month_parts, "eom date, part int"
        )
        tagged_df = self.within(rows, "train").join(F.broadcast(month_parts_df), "eom")
        return tagged_df, create_literal_table(
            rows.sparkSession, part_windows, "part int, window_no int"
        )

    def parts_by_role(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Like :meth:`training_parts`, but include test months and add each part's ``role`` to the mapping table."""
        role_folds = [
            Fold(2 * fold.window_no + is_test, months, ())
            for fold in self.folds
            for is_test, months in enumerate((fold.train, fold.test))
        ]
        tagged_df, part_windows_df = Schedule(tuple(role_folds)).training_parts(rows)
        decode_exprs = (
            "int(side div 2) AS window_no",
            "if(side % 2 = 0, 'train', 'test') AS role",
        )
        return tagged_df, part_windows_df.withColumnRenamed(
            "window_no", "side"
        ).selectExpr("part", *decode_exprs)

    def describe(self, rows: DataFrame) -> DataFrame:
        """Return :meth:`bounds` with row counts and ``y_null``, the training mean used as the baseline forecast."""
        monthly_totals = rows.groupBy("eom").agg(
            F.count("*").alias("n"), F.sum("y").alias("total")
        )
        is_train = F.col("role") == "train"
        n_train = F.sum(F.when(is_train, F.col("n")))
        window_stats = (
            self.assign(monthly_totals)
            .groupBy("window_no")
            .agg(
                F.count_if(is_train).alias("n_train_months"),
                n_train.alias("n_train"),
                F.sum(F.when(~is_train, F.col("n"))).alias("n_test"),
                (F.sum(F.when(is_train, F.col("total"))) / n_train).alias("y_null"),
            )
        )
        summary_df = self.bounds(rows.sparkSession).join(
            window_stats, "window_no", "left"
        )
        return summary_df.fillna(0, ["n_train_months", "n_train", "n_test"])

    def _memberships(self, roles: Sequence[str]) -> list[tuple[int, str, date]]:
        return [
            (fold.window_no, role, month)
            for fold in self.folds
            for role in roles or ("train", "test")
            for month in getattr(fold, role)
        ]


def count_rows_by_month(
    rows: DataFrame, weight_col: str | None = None
) -> dict[date, int]:
    """Count the rows per ``eom``, in date order. If ``weight_col`` is given, sum that column instead."""
    grouped = rows.where(F.col("eom").isNotNull()).groupBy("eom")
    counts = grouped.sum(weight_col) if weight_col else grouped.count()
    return dict(
        sorted(
            zip(
                *collect_bounded(counts, "distinct months", MAX_MONTHS)
                .to_pydict()
                .values()
            )
        )
    )


def get_observed_months(rows: DataFrame) -> list[date]:
    return list(count_rows_by_month(rows))


def build_rolling_schedule(
    months: Sequence[date], train: int, test: int, step: int, cover_tail: bool = True
) -> Schedule:
    """Build rolling windows of ``train`` plus ``test`` months, starting every ``step`` months.

    With ``cover_tail``, add a final window ending at the last month if no regular window ends there.
    """
    if train < 1 or test < 0 or step < 1:
        raise ValueError(
            f"Invalid window sizes: train={train}, test={test}, step={step}."
        )
    last_start = len(months) - train - test
    if last_start < 0:
        raise TooFewMonths(
            f"A window needs {train + test} months, but the data has {len(months)}."
        )
    starts = [
        s
        for s in range(last_start + 1)
        if s % step == 0 or (cover_tail and s == last_start)
    ]
    spans = (tuple(months[start : start + train + test]) for start in starts)
    return Schedule(
        tuple(
            Fold(window_no, span[:train], span[train:])
            for window_no, span in enumerate(spans)
        )
    )


def build_expanding_schedule(
    months: Sequence[date], first_year: int, last_year: int
) -> Schedule:
    """Build one window per observed test year, numbered by that year and trained on all earlier months."""
    years = sorted(
        {month.year for month in months if first_year <= month.year <= last_year}
    )
    return Schedule(
        tuple(
            Fold(
                year,
                tuple(m for m in months if m.year < year),
                tuple(m for m in months if m.year == year),
            )
            for year in years
        )
    )
