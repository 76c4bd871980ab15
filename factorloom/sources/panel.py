"""The stock panel: one row per stock and month, with a target and numeric features."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from factorloom.functions.names import pack_columns, quoted, unpack_columns
from factorloom.functions.numeric import all_finite_sql, finite, finite_sql, is_finite
from factorloom.functions.splits import DAY, SplitDates
from factorloom.sources.tables import read_table

DATE_TYPES = (DateType, TimestampType, TimestampNTZType)
# delivery_id is the record version in a stored panel that feeds have been merged into.
NON_FEATURE_COLUMNS = ("id", "y", "delivery_id")


class SchemaError(ValueError):
    """Raised when a required input column is missing or has an unsupported type."""


@dataclass(frozen=True)
class Roles:
    """Names of the input columns that hold the stock ID, the month-end date and the target."""

    id: str = "id"
    date: str = "eom"
    target: str = "ret_exc_lead1m"

    def restore(self, df: DataFrame) -> DataFrame:
        """Rename the canonical ``id``, ``eom`` and ``y`` columns back to their input names and drop ``DAY``."""
        renames, df = {"id": self.id, "eom": self.date, "y": self.target}, df.drop(DAY)
        return df.toDF(*[renames.get(name, name) for name in df.columns])

    def adopt(self, df: DataFrame) -> DataFrame:
        """Validate the role columns and convert them to the canonical ``id``, ``eom`` (date) and ``y`` (double)."""
        column_types = {field.name: field.dataType for field in df.schema}
        role_specs = {
            self.id: ("id", "{}", (NumericType, StringType)),
            self.date: ("eom", "cast({} AS date)", (*DATE_TYPES, StringType)),
            self.target: ("y", "cast({} AS double)", (NumericType,)),
        }
        select_exprs = {name: quoted(name) for name in column_types}
        for name, (alias, cast_template, allowed_types) in role_specs.items():
            if name not in column_types:
                raise SchemaError(
                    f"Column '{name}' is missing; the table has {list(column_types)}."
                )
            if not isinstance(column_types[name], allowed_types):
                raise SchemaError(
                    f"Column '{name}' has the unusable type {column_types[name].simpleString()}."
                )
            if alias in column_types and alias not in role_specs:
                raise SchemaError(
                    f"Rename column '{alias}': the name is reserved for '{name}'."
                )
            select_exprs[name] = f"{cast_template.format(quoted(name))} AS {alias}"
        return df.selectExpr(*select_exprs.values())


@dataclass(frozen=True)
class Panel:
    """A panel DataFrame with canonical column names, together with the names of its feature columns."""

    rows: DataFrame
    features: tuple[str, ...]
    roles: Roles = Roles()

    @classmethod
    def of(
        cls, df: DataFrame, roles: Roles = Roles(), exclude: Sequence[str] = ()
    ) -> Panel:
        """Validate ``df`` and build a panel whose features are the remaining numeric columns, in schema order.

        Input dates may fall on any day of the month.
        """
        canonical_df = roles.adopt(df)
        features = tuple(
            field.name
            for field in canonical_df.schema
            if isinstance(field.dataType, NumericType)
            and field.name not in (*NON_FEATURE_COLUMNS, *exclude)
        )
        if not features:
            raise SchemaError(
                "The panel has no numeric predictor besides its id, date and target."
            )
        return cls(with_month_ends(canonical_df), features, roles)

    def where(self, condition: Column) -> Panel:
        return replace(self, rows=self.rows.where(condition))

    def through(self, dates: SplitDates, split: str = "test") -> Panel:
        """Filter to the rows from the start of the training split to the end of ``split``."""
        return replace(self, rows=dates.pick(self.rows, "train", split))

    def labelled(self) -> Panel:
        """Filter to the rows with a finite target."""
        return self.where(is_finite("y"))

    def is_complete(self) -> Column:
        """Return a boolean column that is true where the target and all features are finite."""
        return F.coalesce(self._all_finite(), F.lit(False))

    def complete(self) -> Panel:
        return self.where(self._all_finite())

    def split_by(self, dates: SplitDates) -> Panel:
        """Filter to the rows within ``dates`` and add a ``split`` column."""
        return replace(
            self, rows=self.through(dates).rows.withColumn("split", dates.label())
        )

    def with_features(self, features: Sequence[str]) -> Panel:
        unknown = [name for name in features if name not in self.features]
        if unknown:
            raise SchemaError(f"The panel has no features {unknown}.")
        return replace(self, features=tuple(features))

    def columns(self, *extra_columns: str) -> DataFrame:
        """Select ``id``, ``eom``, ``y``, the features and ``extra_columns`` without changing their values."""
        return self.rows.selectExpr(
            *map(quoted, ("id", "eom", "y", *self.features, *extra_columns))
        )

    def cleaned(self) -> DataFrame:
        """Return all columns, replacing NaN and infinite target and feature values with null."""
        numeric_columns = {"y", *self.features}
        return self.rows.selectExpr(
            *[
                (
                    f"{finite_sql(f'double({quoted(name)})')} AS {quoted(name)}"
                    if name in numeric_columns
                    else quoted(name)
                )
                for name in self.rows.columns
            ]
        )

    def vectors(self, *extra_columns: str | Column) -> DataFrame:
        """Select ``id``, ``eom``, ``y`` (null unless finite), ``extra_columns`` and the raw feature array ``x``."""
        return self.rows.select(
            "id",
            "eom",
            finite("y").alias("y"),
            *extra_columns,
            pack_columns(self.features).alias("x"),
        )

    def dated_vectors(self, *extra_columns: str | Column) -> DataFrame:
        """Like :meth:`vectors`, but keep ``DAY`` for month filters; see :func:`splits.add_date_pushdown_filter`."""
        return self.vectors(*extra_columns, *({DAY} & set(self.rows.columns)))

    def fingerprint(self) -> dict:
        """Return the feature names, row count and a checksum that is independent of row order and file layout."""
        # xxhash64 skips nulls, so hash the null mask as well.
        row_hash = F.xxhash64("id", "eom", "y", "x", F.transform("x", F.isnull))
        n_rows, checksum = (
            self.vectors()
            .agg(F.count("*"), F.sum(row_hash.cast("decimal(38, 0)")))
            .first()
        )
        return {
            "features": list(self.features),
            "n_rows": n_rows,
            "checksum": str(checksum),
        }

    def widen(self, vectors_df: DataFrame) -> DataFrame:
        """Reverse :meth:`vectors` by unpacking ``x`` into one column per feature and restoring the input names."""
        return self.roles.restore(unpack_columns(vectors_df, self.features))

    def _all_finite(self) -> Column:
        return F.expr(all_finite_sql(map(quoted, ("y", *self.features))))


def with_month_ends(df: DataFrame) -> DataFrame:
    """Normalise ``eom`` to month end, keeping the original date in ``DAY``. No-op if all dates are month ends."""
    month_end = F.last_day("eom")
    if df.where(F.col("eom") != month_end).isEmpty():
        return df
    return df.withColumns({DAY: F.col("eom"), "eom": month_end})


def read_panel(spark: SparkSession, data_dir: str) -> Panel:
    return Panel.of(read_table(spark, data_dir, "stock_panel"))
