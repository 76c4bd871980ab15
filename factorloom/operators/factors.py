"""Dimensionality reduction: rank correlation, feature clusters, cluster factors and principal components.

Row-level passes are handled by :mod:`vector_ranks` and :mod:`moments`. That leaves one
feature-by-feature matrix per key, which is processed in a single task.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import Any

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factorloom.functions.names import name_at, position_of
from factorloom.functions.statistics import CORRELATION_TOLERANCE
from factorloom.operators.matrices import solve_per_key, to_square_matrix
from factorloom.operators.moments import Moments, grouped_moments

FACTOR_METHODS = {"mean": ("mean",), "pc1": ("pc1",), "mean+pc1": ("mean", "pc1")}
DISTANCE_TOLERANCE = 1e-12
LOADING_TOLERANCE = 1e-9
VARIANCE_RATIO_TOLERANCE = 1e-12


def compute_correlation_matrices(
    vectors: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``n_rows`` and the row-major correlation ``matrix`` of ``x`` per key (Spearman if ``x`` holds ranks).

    The diagonal is 1, and a constant feature has zero correlation with every other feature.
    """
    return correlations_from_moments(grouped_moments(vectors, by), by)


def correlations_from_moments(
    moments_df: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the same result as :func:`compute_correlation_matrices` from precomputed per-key moments."""

    def compute_correlation(row: Any) -> Iterator[tuple]:
        moments = Moments.load(row)
        matrix = moments.correlation()
        matrix[np.abs(matrix) < CORRELATION_TOLERANCE] = 0.0
        np.fill_diagonal(matrix, 1.0)
        yield int(moments.n), matrix.ravel()

    return solve_per_key(
        moments_df, by, compute_correlation, "n_rows long, matrix array<double>"
    )


def matrix_to_cells(
    matrices: DataFrame, features: Sequence[str], value_col: str
) -> DataFrame:
    """Explode ``matrix`` to one row per cell: ``pos_a``, ``pos_b``, ``feature_a``, ``feature_b`` and ``value_col``."""
    n_features = len(features)
    return (
        matrices.select(
            *matrices.drop("matrix").columns,
            F.posexplode("matrix").alias("cell", value_col),
        )
        .withColumns(
            {
                "pos_a": (F.col("cell") / n_features).cast("int"),
                "pos_b": F.col("cell") % n_features,
            }
        )
        .withColumns(
            {
                "feature_a": name_at(features, "pos_a"),
                "feature_b": name_at(features, "pos_b"),
            }
        )
        .drop("cell")
    )


def cells_to_matrix(
    cells: DataFrame, features: Sequence[str], value_col: str
) -> DataFrame:
    """Reassemble a single complete matrix from its cells; the inverse of :func:`matrix_to_cells`."""
    indexed_cell = F.struct(
        position_of(features, "feature_a"),
        position_of(features, "feature_b"),
        value_col,
    )
    return cells.agg(
        F.sort_array(F.collect_list(indexed_cell))[value_col].alias("matrix")
    )


def clamp_cluster_count(n_clusters: int, n_features: int) -> int:
    """Clamp the cluster count to at least two, capped at the number of features."""
    return min(max(n_clusters, 2), n_features)


def cluster_features(
    correlations: DataFrame, by: Sequence[str], n_clusters: int
) -> DataFrame:
    """Cluster features by average linkage on the distance ``1 - |correlation|``; ``labels`` has one entry per feature.

    Clusters are numbered by their first feature. Distance ties are broken in feature order, so the
    result does not depend on rounding. ``places`` holds each feature's position in the dendrogram leaf order.
    """

    def assign_clusters(row: Any) -> Iterator[tuple]:
        labels_by_step = _average_linkage(1 - np.abs(to_square_matrix(row.matrix)))
        labels = labels_by_step[-clamp_cluster_count(n_clusters, len(labels_by_step))]
        yield labels.astype(np.int32), np.argsort(np.lexsort(labels_by_step)).astype(
            np.int32
        )

    return solve_per_key(
        correlations, by, assign_clusters, "labels array<int>, places array<int>"
    )


def explode_cluster_members(clusters: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return one row per key and feature, with ``cluster_no``, ``cluster_size`` and the dendrogram position ``place``."""
    return clusters.select(
        "*", F.posexplode("labels").alias("pos", "cluster_no")
    ).select(
        *clusters.drop("labels", "places").columns,
        name_at(features).alias("feature"),
        "cluster_no",
        F.size(F.filter("labels", lambda label: label == F.col("cluster_no"))).alias(
            "cluster_size"
        ),
        F.get("places", "pos").alias("place"),
    )


def cocluster_frequency(clusters: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute how often each ordered pair of features falls in the same cluster across clusterings."""

    def same_cluster_as(label: Column) -> Column:
        return F.transform("labels", lambda other: other == label)

    cooccurrence = clusters.select(
        F.flatten(F.transform("labels", same_cluster_as)).alias("matrix")
    )
    return (
        matrix_to_cells(cooccurrence, features, "together")
        .groupBy("feature_a", "feature_b")
        .agg(
            F.count_if("together").alias("n_together"), F.count("*").alias("n_windows")
        )
        .withColumn("frequency", F.col("n_together") / F.col("n_windows"))
    )


def factor_names(n_clusters: int, method: str = "mean+pc1") -> list[str]:
    return [
        f"cl{cluster_no:02d}_{kind}"
        for cluster_no in range(n_clusters)
        for kind in FACTOR_METHODS[method]
    ]


def cluster_factors(
    clustered_moments: DataFrame, by: Sequence[str], method: str = "mean+pc1"
) -> DataFrame:
    """Build linear forms, numbered by ``factor_no``, for each cluster's mean and first principal component.

    The input is the training moments joined with cluster ``labels``. A singleton cluster uses its feature as the factor.
    """
    if method not in FACTOR_METHODS:
        raise ValueError(
            f"The factor method must be one of {list(FACTOR_METHODS)}, not '{method}'."
        )
    kinds = FACTOR_METHODS[method]

    def build_factors(row: Any) -> Iterator[tuple]:
        _, mean, scatter = Moments.load(row)
        for cluster_no in range(row.labels.max() + 1):
            members = np.flatnonzero(row.labels == cluster_no)
            for offset, kind in enumerate(kinds):
                coef = (row.labels == cluster_no) / len(members)
                intercept = 0.0
                if kind == "pc1" and len(members) > 1:
                    coef[members] = _principal_axes(scatter[np.ix_(members, members)])[
                        1
                    ][0]
                    intercept = -mean[members] @ coef[members]
                yield cluster_no * len(kinds) + offset, intercept, coef

    return solve_per_key(
        clustered_moments,
        by,
        build_factors,
        "factor_no int, intercept double, coef array<double>",
    )


def fit_principal_components(
    moments: DataFrame,
    by: Sequence[str] = (),
    max_components: int | None = None,
    variance_share: float | None = None,
) -> DataFrame:
    """Fit the leading centred principal components as linear forms, with the explained variance ratio in ``share``.

    Keeps the fewest components that reach ``variance_share``, if given, capped at ``max_components`` and at
    the row count minus one. Constant data yields no components when ``variance_share`` is set.
    """
    validate_variance_ratio(variance_share)

    def decompose(row: Any) -> Iterator[tuple]:
        n, mean, scatter = Moments.load(row)
        variances, axes = _principal_axes(scatter)
        variance_ratios = variances / (variances.sum() or 1.0)
        n_components = min(
            len(axes),
            int(n) - 1,
            len(axes) if max_components is None else max_components,
        )
        if variance_share is not None:
            is_needed = (
                np.cumsum(variance_ratios) - variance_ratios
                < variance_share - VARIANCE_RATIO_TOLERANCE
            )
            n_components = min(
                n_components, np.count_nonzero(is_needed & (variance_ratios > 0))
            )
        for factor_no in range(n_components):
            yield factor_no, variance_ratios[factor_no], -mean @ axes[factor_no], axes[
                factor_no
            ]

    return solve_per_key(
        moments,
        by,
        decompose,
        "factor_no int, share double, intercept double, coef array<double>",
    )


def validate_variance_ratio(ratio: float | None) -> None:
    if ratio is not None and not 0 < ratio <= 1:
        raise ValueError(f"The variance share must lie in (0, 1], not {ratio}.")


def _average_linkage(distance: np.ndarray) -> list[np.ndarray]:
    """Return the cluster labels at every merge step, from all singletons to a single cluster."""
    labels_by_step = [np.arange(len(distance))]
    for n_clusters in range(len(distance), 1, -1):
        labels = labels_by_step[-1]
        weights = np.eye(n_clusters)[labels] / np.bincount(labels)
        linkage = np.where(
            np.tri(n_clusters, dtype=bool), np.inf, weights.T @ distance @ weights
        )
        first, second = np.argwhere(linkage <= linkage.min() + DISTANCE_TOLERANCE)[0]
        labels_by_step.append(
            np.where(labels == second, first, labels - (labels > second))
        )
    return labels_by_step


def _principal_axes(scatter: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return descending eigenvalues and unit eigenvectors as rows, each with its first non-negligible loading positive."""
    variances, eigenvectors = np.linalg.eigh(scatter)
    axes = eigenvectors.T[::-1]
    first_loadings = axes[
        np.arange(len(axes)), np.argmax(np.abs(axes) > LOADING_TOLERANCE, axis=1)
    ]
    return variances[::-1].clip(min=0.0), np.ascontiguousarray(
        axes * np.sign(first_loadings)[:, None]
    )
