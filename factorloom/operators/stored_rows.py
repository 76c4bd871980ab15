"""Training rows materialised once as compressed blocks and reused across the many passes of a large study.

Serialising rows to Python value by value costs several times more than the computation in any pass.
Instead, each block is transferred as bytes once per pass, and the task reuses it for every key that shares its rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factorloom.cluster import CacheScope, collect_bounded
from factorloom.operators import matrices
from factorloom.operators.matrices import Batches, Groups, ValueCounts, LazyVectors
from factorloom.operators.pooled_ranks import build_encoded_blocks, unpack_indices

# Storing blocks costs an extra pass, which pays off at about this many values across all keys.
MIN_VALUES_TO_STORE = 30_000_000

PrepareFn = Callable[[tuple, Any], np.ndarray]


def should_store_blocks(cache_scope: CacheScope, n_values: int) -> bool:
    return not cache_scope.is_compact or n_values >= MIN_VALUES_TO_STORE


@dataclass(frozen=True)
class StoredRows:
    """Dictionary-encoded row ``blocks``, each from one ``part``. ``parts`` maps each part to its ``by`` keys."""

    blocks: DataFrame
    parts: DataFrame
    by: Sequence[str]

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        parts: DataFrame,
        by: Sequence[str],
        counts_only: bool = False,
    ) -> StoredRows:
        """Encode and store ``rows``, which must have a ``part``, a finite ``y`` and the raw ``x``.

        ``counts_only`` stores only the value counts, which is enough for every method except :meth:`by_key`.
        """
        return cls(build_encoded_blocks(rows, counts_only), parts, by)

    def where(self, condition: Column) -> StoredRows:
        """Filter to the keys that match ``condition``."""
        return replace(self, parts=self.parts.where(condition))

    def tallies_by_part(self) -> LazyVectors:
        """Return each block once, as ``ValueCounts`` of its raw values in ascending order, with NaN for missing."""

        def read_groups(batches: Batches) -> Groups:
            for block in _iter_blocks(batches):
                values = np.where(block.values < np.inf, block.values, np.nan)
                yield (block.part,), pa.table(
                    {"part": [block.part]}
                ), _split_value_counts(values, block)

        return LazyVectors(
            self._flat(counts=F.flatten("counts")), read_groups, self.blocks
        )

    def by_key(self, prepare: PrepareFn, **derived_cols: Column) -> LazyVectors:
        """Return each key's ``y`` and preprocessed ``x``.

        ``prepare(key, block)`` returns a replacement for ``block.values``, the concatenated distinct raw values
        of all features, with segment sizes in ``block.lengths``. The block also exposes ``derived_cols``,
        computed from the per-feature ``values`` arrays.
        """

        def decode_rows(block: Any, key_groups: list[tuple[tuple, pa.Table]]) -> Groups:
            indices = unpack_indices(block.places, len(block.lengths), block.n_rows)
            y = np.frombuffer(block.targets)
            for key, key_table in key_groups:
                yield key, matrices.keyed_table(key_table, y=y), _decode_values(
                    prepare(key, block), block.lengths, indices
                )

        return self._for_owners(
            self._flat("n_rows", "places", "targets", **derived_cols), decode_rows
        )

    def tallies_by_key(self, prepare: PrepareFn, **derived_cols: Column) -> LazyVectors:
        """Like :meth:`by_key`, but return ``ValueCounts`` of preprocessed values per block without decoding rows."""

        def iter_value_counts(
            block: Any, key_groups: list[tuple[tuple, pa.Table]]
        ) -> Groups:
            for key, key_table in key_groups:
                yield key, matrices.keyed_table(
                    key_table, block=[block.block]
                ), _split_value_counts(prepare(key, block), block)

        return self._for_owners(
            self._flat("block", counts=F.flatten("counts"), **derived_cols),
            iter_value_counts,
        )

    def _for_owners(
        self, flat_blocks: DataFrame, expand_block: Callable[[Any, list], Groups]
    ) -> LazyVectors:
        """Lazily apply ``expand_block`` to each block in ``flat_blocks`` and the keys mapped to its part."""
        by = list(self.by)
        part_keys = collect_bounded(self.parts, "parts")

        def read_groups(batches: Batches) -> Groups:
            for block in _iter_blocks(batches):
                keys = part_keys.filter(pc.equal(part_keys["part"], block.part))
                key_groups = [
                    (key, keys.take(indices).select(by))
                    for key, indices in matrices.group_row_indices(keys, by)
                ]
                yield from expand_block(block, key_groups)

        matched_blocks = flat_blocks.where(
            F.col("part").isin(pc.unique(part_keys["part"]).to_pylist())
        )
        return LazyVectors(
            matched_blocks,
            read_groups,
            self.blocks.join(F.broadcast(self.parts), "part"),
        )

    def _flat(self, *kept: str, **derived_cols: Column) -> DataFrame:
        array_cols = {
            "values": F.flatten("values"),
            "lengths": F.transform("values", F.size),
        } | derived_cols
        return self.blocks.withColumns(array_cols).select("part", *kept, *array_cols)


@dataclass(frozen=True)
class DatedRows(StoredRows):
    """Stored rows for forecasting: :meth:`by_key` also returns the month and other ``carried`` integer columns."""

    carried: Sequence[str]

    @classmethod
    def store(
        cls, rows: DataFrame, parts: DataFrame, by: Sequence[str], **code_cols: Column
    ) -> DatedRows:
        """Like :meth:`StoredRows.of`, but also store the non-null ``code_cols``, and ``eom`` as epoch ``day``."""
        carried = {"day": F.unix_date("eom"), **code_cols}
        extended_rows = rows.withColumn(
            "x",
            F.concat("x", F.array(*(code.cast("double") for code in carried.values()))),
        )
        n_features = F.size("values") - len(carried)
        feature_cols = {
            name: F.slice(name, 1, n_features) for name in ("values", "counts")
        }
        carried_cols = {
            name: F.get("values", n_features + pos) for pos, name in enumerate(carried)
        }
        return cls(
            StoredRows.of(extended_rows, parts, by).blocks.withColumns(
                feature_cols | carried_cols
            ),
            parts,
            by,
            list(carried),
        )

    def by_key(self, prepare: PrepareFn, **derived_cols: Column) -> LazyVectors:
        carried = self.carried

        def decode_rows(block: Any, key_groups: list[tuple[tuple, pa.Table]]) -> Groups:
            n_features = len(block.lengths)
            y = np.frombuffer(block.targets)
            indices = unpack_indices(
                block.places, n_features + len(carried), block.n_rows
            )
            carried_values = {
                name: getattr(block, name).astype(np.int32)[idx]
                for name, idx in zip(carried, indices[n_features:])
            }
            for key, key_table in key_groups:
                x = _decode_values(
                    prepare(key, block), block.lengths, indices[:n_features]
                )
                yield key, matrices.keyed_table(key_table, y=y, **carried_values), x

        return self._for_owners(
            self._flat("n_rows", "places", "targets", *carried, **derived_cols),
            decode_rows,
        )


def dated_rows_to_frame(rows: LazyVectors, by: Sequence[str]) -> DataFrame:
    """Convert preprocessed :class:`DatedRows` to a DataFrame of the ``by`` keys, ``eom``, ``y`` and ``x``."""

    def to_batches(groups: Groups) -> Batches:
        for _, metadata, x in groups:
            for start in range(0, len(x), matrices.OUTPUT_BATCH_ROWS):
                vectors = matrices.to_vectors(
                    x[start : start + matrices.OUTPUT_BATCH_ROWS]
                )
                chunk = metadata.select([*by, "day", "y"]).slice(start, len(vectors))
                yield from chunk.append_column("x", vectors).to_batches()

    df = rows.map(
        to_batches,
        matrices.keyed_schema(rows, by, "day int, y double, x array<double>"),
    )
    return df.select(*by, F.date_from_unix_date("day").alias("eom"), "y", "x")


def _iter_blocks(batches: Batches) -> Iterator[Any]:
    return (
        next(matrices.records(batch.slice(i, 1)))
        for batch in batches
        for i in range(len(batch))
    )


def _split_value_counts(values: np.ndarray, block: Any) -> ValueCounts:
    offsets = block.lengths.cumsum()[:-1]
    return list(zip(np.split(values, offsets), np.split(block.counts, offsets)))


def _decode_values(
    values: np.ndarray, lengths: np.ndarray, indices: np.ndarray
) -> np.ndarray:
    columns = np.empty(indices.shape)
    for column, dictionary, column_indices in zip(
        columns, np.split(values, lengths.cumsum()), indices
    ):
        dictionary.take(column_indices, out=column, mode="clip")
    return columns.T
