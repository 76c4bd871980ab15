"""Chronological train, validation and test splits. Rows are assigned by date, never at random."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPLITS = ("train", "valid", "test")
# Holds the original stored date alongside ``eom`` when the source rows are not dated at month end.
DAY = "_day"


def add_date_pushdown_filter(
    df: DataFrame, start_date: date | None, end_date: date | None
) -> DataFrame:
    """Apply a month-end date range as a filter on the stored date column, if ``df`` has one.

    All rows in those months are kept. Unlike a filter on the derived month, this one is pushed down to skip files.
    """
    if DAY in df.columns and start_date:
        df = df.where(F.col(DAY) >= start_date.replace(day=1))
    if DAY in df.columns and end_date:
        df = df.where(F.col(DAY) <= end_date)
    return df


@dataclass(frozen=True)
class SplitDates:
    """End dates of the training and validation splits, with optional inclusive bounds on the overall range."""

    train_end: date = date(2015, 12, 31)
    valid_end: date = date(2018, 12, 31)
    start: date | None = None
    end: date | None = None

    def __post_init__(self) -> None:
        boundaries = [
            day for day in (self.start, self.train_end, self.valid_end, self.end) if day
        ]
        if boundaries != sorted(boundaries):
            raise ValueError(f"Split dates must be in time order: {self}.")

    def label(self) -> Column:
        """Return the ``split`` label column. Only meaningful for rows that satisfy :meth:`covers`."""
        eom = F.col("eom")
        holdout_label = F.when(eom <= self.valid_end, "valid").otherwise("test")
        return (
            F.when(eom <= self.train_end, "train")
            .otherwise(holdout_label)
            .alias("split")
        )

    def covers(self, last_split: str = "test") -> Column:
        """Return a date predicate, usable for scan pruning, that spans training through ``last_split``."""
        condition = F.col("eom").isNotNull()
        if self.start:
            condition &= F.col("eom") >= self.start
        if end_date := self._last_day(last_split):
            condition &= F.col("eom") <= end_date
        return condition

    def pick(self, df: DataFrame, *splits: str) -> DataFrame:
        """Filter ``df`` to the range from the earliest to the latest of ``splits``, scanning only those dates."""
        first_split = min(splits, key=SPLITS.index)
        last_split = max(splits, key=SPLITS.index)
        df = add_date_pushdown_filter(df, self.start, self._last_day(last_split)).where(
            self.covers(last_split)
        )
        if previous_end := {"valid": self.train_end, "test": self.valid_end}.get(
            first_split
        ):
            df = add_date_pushdown_filter(df, previous_end + timedelta(1), None).where(
                F.col("eom") > previous_end
            )
        return df

    def _last_day(self, split: str) -> date | None:
        return {"train": self.train_end, "valid": self.valid_end, "test": self.end}[
            split
        ]


DEFAULT_SPLITS = SplitDates()
STUDY_SPLITS = SplitDates(start=date(2005, 1, 1), end=date(2024, 12, 31))


def in_split(*splits: str) -> Column:
    return F.col("split").isin(*splits)
