"""Encode temporal and categorical columns as numeric features."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    NumericType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from factorloom.cluster import (
    checkpoint,
    collect_bounded,
    create_literal_table,
    broadcast_if_small,
)
from factorloom.functions.names import nested_literal, pack_columns, position_of, quoted
from factorloom.functions.numeric import finite
from factorloom.operators import matrices
from factorloom.operators.matrices import Groups, LazyVectors
from factorloom.operators.ranks import compute_range_offsets

NUMERIC, CATEGORICAL = "numeric", "categorical"
SECONDS_PER_DAY = 86_400
MAX_INDICATORS = 10_000
NUM_HASH_BUCKETS = 1024


def column_kinds(df: DataFrame, categorical: Sequence[str] = ()) -> dict[str, str]:
    """Classify strings, booleans and the ``categorical`` columns as categorical, and numbers and dates as numeric."""
    kinds = {}
    for name, data_type in ((column.name, column.dataType) for column in df.schema):
        if name in categorical or isinstance(data_type, (StringType, BooleanType)):
            kinds[name] = CATEGORICAL
        elif isinstance(data_type, NumericType) or _is_temporal(data_type):
            kinds[name] = NUMERIC
        else:
            raise TypeError(
                f"Column '{name}' is neither a number, a date nor a category."
            )
    return kinds


def with_epoch_days(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Convert any dates or timestamps among ``columns`` to fractional days since the Unix epoch."""
    types = {name: df.schema[name].dataType for name in columns}
    return df.withColumns(
        {
            name: _seconds_to_days(_to_epoch_seconds(name, data_type))
            for name, data_type in types.items()
            if _is_temporal(data_type)
        }
    )


def distinct_categories(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the distinct non-null ``category`` values of each column, with the column's index as ``pos``."""
    values_df = df.select(
        F.posexplode(pack_columns(columns, "string")).alias("pos", "category")
    )
    return values_df.where(F.col("category").isNotNull()).distinct()


@dataclass(frozen=True)
class EncodingResult:
    """Encoded rows and metadata for the source columns: ``column``, ``kind``, ``n_categories``."""

    rows: DataFrame
    columns: DataFrame


def encode_mixed(
    df: DataFrame, keys: Sequence[str], categorical: Sequence[str] = ()
) -> EncodingResult:
    """Encode every column except ``keys`` as numeric.

    Numbers become finite doubles, dates become days since the column's minimum, and each categorical
    column is label-encoded as ``<name>_code``, from 0 to its cardinality minus one. Nulls are preserved.
    """
    kinds = column_kinds(df.drop(*keys), categorical)
    categorical_cols = [name for name, kind in kinds.items() if kind == CATEGORICAL]
    codes_df = _assign_category_codes(df, categorical_cols)

    numeric_exprs = []
    for name in (name for name, kind in kinds.items() if kind == NUMERIC):
        data_type = df.schema[name].dataType
        if _is_temporal(data_type):
            seconds = _to_epoch_seconds(name, data_type)
            numeric_exprs.append(
                _seconds_to_days(seconds - df.agg(F.min(seconds)).scalar()).alias(name)
            )
        else:
            numeric_exprs.append(finite(F.col(quoted(name)).cast("double")).alias(name))

    encoded_df = df
    for pos, name in enumerate(categorical_cols):
        lookup_df = (
            codes_df.where(F.col("pos") == pos)
            .select("category", "code")
            .toDF(f"{name}_value", f"{name}_code")
        )
        encoded_df = encoded_df.join(
            lookup_df,
            F.col(quoted(name)).cast("string") == F.col(quoted(f"{name}_value")),
            "left",
        )

    metadata_df = create_literal_table(
        df.sparkSession, kinds.items(), "column string, kind string"
    )
    counts_df = codes_df.groupBy("pos").agg(F.count("*").alias("n"))
    n_categories = F.when(
        F.col("kind") == CATEGORICAL, F.coalesce("n", F.lit(0))
    ).alias("n_categories")
    return EncodingResult(
        encoded_df.select(
            *keys,
            *numeric_exprs,
            *(quoted(f"{name}_code") for name in categorical_cols),
        ),
        metadata_df.withColumn("pos", position_of(categorical_cols, "column"))
        .join(counts_df, "pos", "left")
        .select("column", "kind", n_categories),
    )


@dataclass(frozen=True)
class OneHotEncoding:
    """One-hot encoding of a column's training categories, sorted by code point with null last and the first dropped."""

    column: str
    categories: tuple[str | None, ...]

    @classmethod
    def fit(cls, train_df: DataFrame, column: str) -> OneHotEncoding:
        return GroupedOneHotEncoder.fit(train_df, [column]).encoders[()][0]

    @classmethod
    def of(cls, column: str, categories: Sequence[str | None]) -> OneHotEncoding:
        if len(categories) > MAX_INDICATORS:
            raise ValueError(
                f"Too many categories in '{column}': the limit is {MAX_INDICATORS:,}."
            )
        return cls(
            column,
            tuple(sorted(categories, key=lambda value: (value is None, value))[1:]),
        )

    @property
    def names(self) -> list[str]:
        return [
            f"{self.column}_{'null' if value is None else value}"
            for value in self.categories
        ]

    @property
    def column_names(self) -> list[str]:
        """:attr:`names`, with an index suffix on any that collide, since Spark column names are case-insensitive."""
        name_counts = Counter(name.lower() for name in self.names)
        return [
            name if name_counts[name.lower()] == 1 else f"{name}#{index}"
            for index, name in enumerate(self.names)
        ]

    def transform(self, df: DataFrame) -> DataFrame:
        """Add ``indicators`` and ``hot_index``. Dropped and unseen categories get all zeros and a null index."""
        null_index = self.categories.index(None) if None in self.categories else None
        input_col = quoted(self.column)
        hot_index = F.when(F.col(input_col).isNull(), F.lit(null_index)).otherwise(
            position_of(self.categories, input_col)
        )
        indices = nested_literal(list(range(len(self.categories))), "array<int>")
        indicators = F.transform(
            indices, lambda index: index.eqNullSafe(F.col("hot_index")).cast("double")
        )
        indexed_df = df.withColumn("hot_index", hot_index)
        return indexed_df.select(
            *map(quoted, df.columns), indicators.alias("indicators"), "hot_index"
        )


@dataclass(frozen=True)
class GroupedOneHotEncoder:
    """A :class:`OneHotEncoding` for each of ``columns``, fitted per key. Without key columns, the only key is ``()``."""

    columns: tuple[str, ...] = ()
    encoders: dict[tuple, list[OneHotEncoding]] = field(default_factory=dict)

    @classmethod
    def fit(
        cls, train_df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
    ) -> GroupedOneHotEncoder:
        """Fit the encodings for all keys and columns in a single pass."""
        if not columns:
            return cls()
        values_df = train_df.select(
            *by, F.posexplode(pack_columns(columns, "string")).alias("pos", "category")
        ).distinct()
        categories = defaultdict(list)
        for *key, pos, category in zip(
            *collect_bounded(values_df, "categories").to_pydict().values()
        ):
            categories[tuple(key), pos].append(category)
        keys = sorted({key for key, _ in categories}) if by else [()]
        encoders = {
            key: [
                OneHotEncoding.of(name, categories[key, pos])
                for pos, name in enumerate(columns)
            ]
            for key in keys
        }
        return cls(tuple(columns), encoders)

    def column_names(self, key: tuple = ()) -> list[str]:
        return [
            name
            for encoding in self.encoders.get(key, ())
            for name in encoding.column_names
        ]

    def append_to(self, df: DataFrame, key_schema: StructType) -> DataFrame:
        """Append the key's ``n_indicators`` indicators to ``x``, and add ``hot``: each column's active index, or null.

        Returns ``df`` unchanged if there are no columns to encode.
        """
        if not self.columns:
            return df

        def build_tags(encodings: Sequence[OneHotEncoding]) -> list[list[str]]:
            return [
                ["" if value is None else f":{value}" for value in encoding.categories]
                for encoding in encodings
            ]

        if key_schema:
            lookup_rows = [
                (*key, build_tags(encodings))
                for key, encodings in self.encoders.items()
            ]
            lookup_df = create_literal_table(
                df.sparkSession,
                lookup_rows,
                f"{key_schema.toDDL()}, known_tags array<array<string>>",
            )
            tagged_df = df.join(F.broadcast(lookup_df), key_schema.names)
        else:
            tagged_df = df.withColumn(
                "known_tags",
                nested_literal(build_tags(self.encoders[()]), "array<array<string>>"),
            )
        indicators, hot_indices, offset = [], [], F.lit(0)
        for pos, name in enumerate(self.columns):
            categories = F.get("known_tags", pos)
            tag = F.concat_ws(":", F.lit(""), F.col(quoted(name)).cast("string"))
            position = F.array_position(categories, tag).cast("int")
            indicators.append(_one_hot_vector(position, F.size(categories)))
            hot_indices.append(F.when(position > 0, offset + position - 1))
            offset += F.size(categories)
        output_columns = {
            "x": F.concat("x", *indicators),
            "n_indicators": offset,
            "hot": F.array(*hot_indices),
        }
        return tagged_df.withColumns(output_columns).drop("known_tags")

    def codes(self) -> dict[str, Column]:
        """Encode each column as an integer code shared by all keys: -1 for null, 0 for a value without an indicator."""
        codes = {}
        for pos, name in enumerate(self.columns):
            value = F.col(quoted(name)).cast("string")
            vocabulary = nested_literal(self._known(pos), "array<string>")
            codes[f"code_{pos}"] = F.coalesce(
                F.array_position(vocabulary, value), F.lit(-1)
            )
        return codes

    def append_to_coded(self, vectors: LazyVectors) -> LazyVectors:
        """Extend ``x`` like :meth:`append_to`, but inside the tasks that read the rows, using their :meth:`codes` columns."""
        indicator_codes = defaultdict(dict)
        for pos, name in enumerate(self.codes()):
            code_by_value = {None: -1} | {
                value: code for code, value in enumerate(self._known(pos), 1)
            }
            for key, encodings in self.encoders.items():
                indicator_codes[key][name] = [
                    code_by_value[value] for value in encodings[pos].categories
                ]

        def append_indicators(groups: Groups) -> Groups:
            for key, other_columns, x in groups:
                width = x.shape[1] + sum(map(len, indicator_codes[key].values()))
                chunk_size = max(matrices.BLOCK_BYTES // (x.itemsize * width), 1)
                for start in range(0, len(x), chunk_size):
                    chunk = other_columns.slice(start, chunk_size)
                    indicators = [
                        np.equal.outer(chunk[name].to_numpy(), codes)
                        for name, codes in indicator_codes[key].items()
                    ]
                    yield key, chunk, np.hstack(
                        [x[start : start + chunk_size], *indicators]
                    )

        return vectors.then(append_indicators)

    def as_record(self) -> dict:
        fits = [
            {
                "key": key,
                "categories": [encoding.categories for encoding in encodings],
                "names": [encoding.names for encoding in encodings],
            }
            for key, encodings in self.encoders.items()
        ]
        return {"columns": self.columns, "fits": fits}

    @classmethod
    def from_record(cls, record: dict) -> GroupedOneHotEncoder:
        columns = tuple(record["columns"])
        fits = record["fits"]
        encoders = {
            tuple(fit["key"]): list(
                map(OneHotEncoding, columns, map(tuple, fit["categories"]))
            )
            for fit in fits
        }
        return cls(columns, encoders)

    def _known(self, pos: int) -> list[str]:
        return sorted(
            {
                value
                for encodings in self.encoders.values()
                for value in encodings[pos].categories
            }
            - {None}
        )


def _one_hot_vector(position: Column, length: Column) -> Column:
    """Build a one-hot array from a one-based ``position`` (all zeros for 0). A lambda would re-evaluate it per element."""
    zero = F.lit(0.0)
    return F.slice(
        F.concat(
            F.array_repeat(zero, position), F.lit([1.0]), F.array_repeat(zero, length)
        ),
        2,
        length,
    )


def _assign_category_codes(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Assign consecutive codes per column, numbering within hash buckets so that no task holds a whole column."""
    categories_df = distinct_categories(df, columns)
    bucketed_df = checkpoint(
        categories_df.withColumn(
            "range", F.pmod(F.xxhash64("category"), F.lit(NUM_HASH_BUCKETS))
        )
    )
    offsets_df = compute_range_offsets(
        bucketed_df.groupBy("pos", "range").agg(F.count("*").alias("n")), ["pos"]
    )
    rank_in_bucket = F.row_number().over(
        Window.partitionBy("pos", "range").orderBy("category")
    )
    code = (F.col("rows_below") + rank_in_bucket - 1).cast("int").alias("code")
    codes_df = bucketed_df.join(offsets_df, ["pos", "range"]).select(
        "pos", "category", code
    )
    return broadcast_if_small(codes_df, extra_bytes=F.octet_length("category"))


def _is_temporal(data_type: DataType) -> bool:
    return isinstance(data_type, (DateType, TimestampType, TimestampNTZType))


def _to_epoch_seconds(name: str, data_type: DataType) -> Column:
    """Return exact seconds since the Unix epoch, independent of the session time zone."""
    if isinstance(data_type, TimestampType):
        return F.expr(f"unix_micros({quoted(name)}) * 0.000001")
    since_epoch = (
        f"cast({quoted(name)} AS timestamp_ntz) - timestamp_ntz'1970-01-01 00:00:00'"
    )
    return F.expr(f"cast({since_epoch} AS decimal(20, 6))")


def _seconds_to_days(seconds: Column) -> Column:
    return seconds.cast("double") / SECONDS_PER_DAY
