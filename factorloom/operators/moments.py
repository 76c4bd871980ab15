"""Sufficient statistics for linear methods: counts, means and centred cross-products per key.

Each task reduces its rows to one small summary per key, and the summaries are merged in two stages
with the pairwise update of Chan, Golub and LeVeque (1979). Input rows are never shuffled, so group
size does not matter. Every penalty, feature subset and factor model is then solved from the result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from itertools import batched
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from factorloom.operators import matrices
from factorloom.operators.matrices import Groups, VectorMap, LazyVectors, unchanged

MAX_BUFFERED_SUMMARIES = 2048
MERGE_FAN_OUT = 64
# A centred sum of squares below this fraction of the raw sum is unreliable due to catastrophic cancellation.
CANCELLATION_THRESHOLD = 1e-6


class Moments(NamedTuple):
    """Row count, column means and scatter matrix (centred cross-products) of rows with no missing values."""

    n: np.ndarray
    mean: np.ndarray
    scatter: np.ndarray

    @classmethod
    def of(cls, x: np.ndarray) -> Moments:
        # Shift by the first row so that a constant column has exactly zero scatter.
        offsets = x - x[0]
        mean_offset = offsets.mean(axis=0)
        offsets -= mean_offset
        return cls(np.float64(len(x)), x[0] + mean_offset, offsets.T @ offsets)

    @classmethod
    def load(cls, row: Any) -> Moments:
        return cls(
            row.n[0], np.asarray(row.mean), matrices.to_square_matrix(row.scatter)
        )

    def merge(self, other: Moments) -> Moments:
        n = self.n + other.n
        delta = other.mean - self.mean
        between_scatter = np.outer(delta, delta) * (self.n * other.n / n)
        return Moments(
            n,
            self.mean + delta * (other.n / n),
            self.scatter + other.scatter + between_scatter,
        )

    def correlation(self) -> np.ndarray:
        """Return the Pearson correlation matrix, with 0 wherever a column is constant."""
        norms = np.sqrt(np.diag(self.scatter))
        return _clipped_ratio(self.scatter, np.outer(norms, norms))


class PairwiseMoments(NamedTuple):
    """Pairwise-complete :class:`Moments`: entry ``[i, j]`` describes column i over rows where j is also present."""

    n: np.ndarray
    mean: np.ndarray
    squares: np.ndarray
    scatter: np.ndarray

    @classmethod
    def of(cls, x: np.ndarray) -> PairwiseMoments:
        present = np.isfinite(x)
        mask = present.astype(float)
        shift = np.where(present, x, 0.0).sum(axis=0) / np.maximum(mask.sum(axis=0), 1)
        offsets = np.where(present, x - shift, 0.0)
        n = mask.T @ mask
        sums = offsets.T @ mask
        raw_squares = (offsets * offsets).T @ mask
        mean_offset = sums / np.maximum(n, 1)
        mean = np.where(n > 0, shift[:, None] + mean_offset, 0.0)
        squares = raw_squares - sums * mean_offset
        scatter = offsets.T @ offsets - sums * mean_offset.T
        for i, j in np.argwhere(squares < CANCELLATION_THRESHOLD * raw_squares):
            exact = Moments.of(x[:, [i, j]][present[:, i] & present[:, j]])
            mean[i, j], squares[i, j] = exact.mean[0], exact.scatter[0, 0]
            scatter[i, j] = scatter[j, i] = exact.scatter[0, 1]
        return cls(n, mean, squares, scatter)

    @classmethod
    def load(cls, row: Any) -> PairwiseMoments:
        return cls(
            *(matrices.to_square_matrix(getattr(row, field)) for field in cls._fields)
        )

    def merge(self, other: PairwiseMoments) -> PairwiseMoments:
        n = self.n + other.n
        delta = other.mean - self.mean
        weight = other.n / np.maximum(n, 1)
        return PairwiseMoments(
            n,
            self.mean + delta * weight,
            self.squares + other.squares + self.n * weight * delta * delta,
            self.scatter + other.scatter + self.n * weight * delta * delta.T,
        )

    def correlation(self) -> np.ndarray:
        """Return the Pearson correlation matrix, with 0 wherever a column is constant over the pair's rows."""
        norms = np.sqrt(self.squares)
        return _clipped_ratio(self.scatter, norms * norms.T)


class MarginalMoments(NamedTuple):
    """Per-column :class:`Moments` computed from value counts, with sums of ``squares`` but no cross-products."""

    n: np.ndarray
    mean: np.ndarray
    squares: np.ndarray

    @classmethod
    def of(cls, value_counts: matrices.ValueCounts) -> MarginalMoments:
        def compute_column_moments(values: np.ndarray, counts: np.ndarray) -> tuple:
            n, shift = counts.sum(), values[len(values) // 2]
            offsets = values - shift
            mean_offset = (counts * offsets).sum() / n
            return n, shift + mean_offset, (counts * (offsets - mean_offset) ** 2).sum()

        return cls(
            *np.array(
                [compute_column_moments(*column) for column in value_counts], float
            ).T
        )

    @classmethod
    def load(cls, row: Any) -> MarginalMoments:
        return cls(*(np.asarray(getattr(row, field)) for field in cls._fields))

    def merge(self, other: MarginalMoments) -> MarginalMoments:
        n = self.n + other.n
        delta = other.mean - self.mean
        weight = other.n / n
        return MarginalMoments(
            n,
            self.mean + delta * weight,
            self.squares + other.squares + self.n * weight * delta * delta,
        )


def grouped_moments(
    rows: DataFrame | LazyVectors,
    by: Sequence[str] = (),
    kind: type = Moments,
    inputs: VectorMap = unchanged,
) -> DataFrame:
    """Compute the ``kind`` moments of ``inputs(key, x)``, one row per key. Deserialise rows with ``kind.load``."""
    mapped = LazyVectors.of(rows, by).then(
        lambda groups: ((key, keys, inputs(key, x)) for key, keys, x in groups)
    )
    return _vector_moments(mapped, by, kind)


def matrix_moments(
    df: DataFrame,
    by: Sequence[str],
    read_groups: Callable[[matrices.Batches], Groups],
    kind: type = Moments,
) -> DataFrame:
    """Compute :func:`grouped_moments` for the matrices that ``read_groups`` builds from each task's batches."""
    return _vector_moments(LazyVectors(df, read_groups, df), by, kind)


def merge_moments_two_stage(
    partial_moments: DataFrame, by: Sequence[str], kind: type = Moments
) -> DataFrame:
    """Run :func:`merge_moments` as a salted two-stage aggregation, for summaries from a large number of tasks."""
    salted = partial_moments.withColumn("salt", F.spark_partition_id() % MERGE_FAN_OUT)
    return merge_moments(merge_moments(salted, [*by, "salt"], kind), by, kind)


def merge_moments(
    moments: DataFrame, by: Sequence[str], kind: type = Moments
) -> DataFrame:
    """Roll summaries up to the coarser key ``by`` without rescanning the input rows."""

    def merge_partition(batches: matrices.Batches) -> matrices.Batches:
        return _merged(
            (key, block.select(by).take(indices[:1]), kind.load(row))
            for block in matrices.blocks(batches)
            for key, indices in matrices.group_row_indices(block, by)
            for row in matrices.records(block.take(indices))
        )

    repartitioned = moments.repartition(*by) if by else moments.repartition(1)
    return repartitioned.mapInArrow(merge_partition, _moments_schema(moments, by, kind))


def regression_moments(
    rows: DataFrame | LazyVectors, by: Sequence[str] = ()
) -> DataFrame:
    """Compute :func:`grouped_moments` for the features, with the target ``y`` appended as the last column."""
    return grouped_moments(matrices.append_target(rows), by)


def _vector_moments(rows: LazyVectors, by: Sequence[str], kind: type) -> DataFrame:
    def aggregate_partition(groups: Groups) -> matrices.Batches:
        summaries = (
            (key, keys.take([0]).select(list(by)), kind.of(x))
            for key, keys, x in groups
        )
        for chunk in batched(summaries, MAX_BUFFERED_SUMMARIES):
            yield from _merged(chunk)

    return merge_moments_two_stage(
        rows.map(aggregate_partition, _moments_schema(rows.outline, by, kind)), by, kind
    )


def _moments_schema(df: DataFrame, by: Sequence[str], kind: type) -> StructType:
    return matrices.keyed_schema(
        df, by, ", ".join(f"{field} array<double>" for field in kind._fields)
    )


def _merged(summaries: Iterable[tuple[tuple, pa.Table, Any]]) -> matrices.Batches:
    """Merge a stream of summaries into one row per key."""
    totals: dict[tuple, tuple[pa.Table, Any]] = {}
    for key, key_columns, summary in summaries:
        if key in totals:
            summary = totals[key][1].merge(summary)
        totals[key] = (key_columns, summary)
    for key_columns, summary in totals.values():
        fields = {
            name: matrices.to_vectors(value.reshape(1, -1))
            for name, value in summary._asdict().items()
        }
        yield from matrices.keyed_table(key_columns, **fields).to_batches()


def _clipped_ratio(products: np.ndarray, norms: np.ndarray) -> np.ndarray:
    return np.divide(products, norms, out=np.zeros_like(norms), where=norms > 0).clip(
        -1, 1
    )
