"""Gradient-boosted regression trees (Friedman, 2001) for many tables, windows and hyperparameters at once.

Rows are binned once and sharded across tasks, so no task has to hold all rows of a key. Each tree level
is then one Spark job for all keys and hyperparameters: tasks sum residuals per node, feature and
bin, and the merged histograms determine the splits. Sums are exact integers and bin edges are order
statistics, so a model is independent of row order, partitioning and any other models trained
alongside it. Keys with identical binned rows are deduplicated, so they are stored and fitted once.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from functools import partial, reduce
from hashlib import sha256
from itertools import count, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorloom import cluster
from factorloom.functions.numeric import ratio_or_zero
from factorloom.operators import matrices
from factorloom.operators.binning import (
    DEFAULT_BINS,
    MAX_BINS,
    BinningSpec,
    bin_edges,
    build_binned_chunks,
    midway_edges,
)
from factorloom.operators.histograms import BinnedRows, compute_shard_count
from factorloom.operators.matrices import VectorMap, LazyVectors, unchanged
from factorloom.operators.saved_trees import TreeCheckpointStore
from factorloom.operators.tree_scoring import leaf_totals
from factorloom.operators.trees import NODE_DTYPE, Ensemble, EnsembleTrainer, TreeParams

# The concatenated nodes of all trees. A row goes to ``left`` if its ``feature`` is at most ``threshold``, otherwise
# to ``left + 1``. A leaf's ``left`` points to itself. The first tree is a single leaf holding the base prediction.
MODEL_FIELDS = (
    "slot int, depth int, roots array<bigint>, feature array<int>, threshold array<double>, left array<bigint>, "
    "value array<double>, gain array<double>"
)
NODE_STATISTICS = "node_rows array<bigint>, node_gain array<double>"
TREES_PER_SAVE = 20
MAX_HISTOGRAM_BYTES = 256 << 20
# Gains below this fraction of the largest possible squared error are treated as rounding noise.
MIN_GAIN_FRACTION = 1e-16


@dataclass(frozen=True)
class Boosting:
    """Hyperparameters: ensemble size, learning rate, a grid of depths and minimum leaf sizes, and split criteria.

    ``leaf_penalty`` is an L2 penalty added to a leaf's row count, which shrinks small leaves most (Chen and
    Guestrin, 2016). A split must gain more than ``min_gain``. Gains within a relative ``tie_tolerance``
    of the best are ties, broken by first feature and lowest threshold. ``exact_bins`` derives the edges of
    the ``n_bins`` bins from exact quantiles; see :func:`binning.midway_edges`.
    """

    n_trees: int = 200
    learning_rate: float = 0.05
    max_depths: tuple[int, ...] = (2, 3, 4)
    min_child_weights: tuple[float, ...] = (1.0, 3.0, 5.0)
    leaf_penalty: float = 0.0
    n_bins: int = DEFAULT_BINS
    exact_bins: bool = False
    min_gain: float = 0.0
    tie_tolerance: float = 0.0

    def __post_init__(self) -> None:
        has_valid_grid = min(self.max_depths, default=0) >= 1 and self.min_child_weights
        if self.n_trees < 1 or not 0 < self.learning_rate <= 1 or not has_valid_grid:
            raise ValueError(
                f"Boosting needs trees, a rate in (0, 1], positive depths and leaf sizes: {self}."
            )
        if (
            not 2 <= self.n_bins <= MAX_BINS
            or min(self.leaf_penalty, self.min_gain, self.tie_tolerance) < 0
        ):
            raise ValueError(
                f"Boosting takes 2 to {MAX_BINS} bins, and no negative penalty or bound: {self}."
            )

    @property
    def shapes(self) -> list[tuple[int, float]]:
        return sorted(set(product(self.max_depths, map(float, self.min_child_weights))))

    def grid(self, spark: SparkSession) -> DataFrame:
        """Return the hyperparameter grid, numbered by ``slot`` in ascending order of depth, then leaf size."""
        rows = [(slot, *grid_point) for slot, grid_point in enumerate(self.shapes)]
        return cluster.create_literal_table(
            spark, rows, "slot int, max_depth int, min_child_weight double"
        )


@dataclass(frozen=True)
class FitSpec:
    """Specification for fitting ``y`` on ``inputs(key, x)`` of complete vectors: one model per key and grid point (``slot``).

    A key without inputs gets no model. ``grid`` overrides the grid of ``boosting``; if it contains any
    key columns, each key uses only its matching grid points. ``split_weights`` provides a
    ``weight`` per key and input (``pos``), 1 by default, that scales its gain when splits are compared.

    ``variants`` lists the values of the last key column when it affects only the grid and weights, not the inputs.
    ``rows`` then omits that column, so statistics and bins are computed once for all variants.
    """

    rows: DataFrame | LazyVectors
    by: Sequence[str]
    boosting: Boosting
    inputs: VectorMap = unchanged
    grid: DataFrame | None = None
    split_weights: DataFrame | None = None
    with_node_statistics: bool = False
    variants: Sequence[str] = ()

    @property
    def row_keys(self) -> Sequence[str]:
        return self.by[:-1] if self.variants else self.by

    @property
    def row_inputs(self) -> VectorMap:
        inputs = self.inputs
        first_variant = self.variants[:1]
        return (
            (lambda key, x: inputs((*key, *first_variant), x))
            if first_variant
            else inputs
        )

    @property
    def model_schema(self) -> str:
        rows = (
            matrices.replicate_rows(self.rows, self.by[-1], list(self.variants))
            if self.variants
            else self.rows
        )
        fields = (
            f"{MODEL_FIELDS}, {NODE_STATISTICS}"
            if self.with_node_statistics
            else MODEL_FIELDS
        )
        return matrices.keyed_schema(rows, self.by, fields).toDDL()


@dataclass(frozen=True)
class _TrainingGroup:
    """The rows of one key in fit ``fit_no``. ``settings`` maps each model's key and slot to its tree parameters."""

    fit_no: int
    values: tuple
    binning: BinningSpec
    settings: dict[tuple, TreeParams]


@dataclass(frozen=True)
class _TrainingProblem:
    """A distinct binned dataset and the ensembles required by the keys that share it. ``mean`` is in fixed-point units."""

    fingerprint: tuple
    binning: BinningSpec
    mean: float
    ensembles: dict[TreeParams, Ensemble] = field(default_factory=dict)

    @property
    def histogram_bytes(self) -> int:
        """An upper bound on the histogram memory needed to grow one tree per ensemble."""
        return (
            24
            * self.binning.edges.size
            * sum(
                min(2**params.max_depth, self.binning.n_rows)
                for params in self.ensembles
            )
        )


def fit(
    rows: DataFrame,
    by: Sequence[str],
    boosting: Boosting,
    inputs: VectorMap = unchanged,
    grid: DataFrame | None = None,
    split_weights: DataFrame | None = None,
    trees_dir: str | None = None,
) -> DataFrame:
    """Train the models of a single :class:`FitSpec`."""
    return fit_all(
        [FitSpec(rows, by, boosting, inputs, grid, split_weights)], trees_dir
    )[0]


def fit_all(fits: Sequence[FitSpec], trees_dir: str | None = None) -> list[DataFrame]:
    """Return a table of keys and ``MODEL_FIELDS`` per fit. The fit index acts as an extra key, so all fits share Spark jobs.

    Trees are checkpointed to ``trees_dir`` during training. A later call on the same rows resumes from the
    checkpoint and produces the same models, whether the earlier call was interrupted or requested fewer trees.
    """
    spark = fits[0].rows.sparkSession
    groups = list(_iter_training_groups(fits))
    binnings_by_fit = [
        {group.values: group.binning for group in groups if group.fit_no == fit_no}
        for fit_no in range(len(fits))
    ]
    chunk_dfs = [
        build_binned_chunks(spec.rows, spec.row_keys, spec.row_inputs, binnings)
        for spec, binnings in zip(fits, binnings_by_fit)
    ]
    with cluster.cached(reduce(DataFrame.union, chunk_dfs)) as chunks_df:
        problems = _deduplicate_problems(chunks_df, groups, fits)
        _train_ensembles(
            chunks_df,
            list({problem.fingerprint: problem for problem in problems}.values()),
            trees_dir,
        )

    models: list[list] = [[] for _ in fits]
    for group, problem in zip(groups, problems):
        models[group.fit_no] += _iter_model_rows(fits[group.fit_no], group, problem)
    return [
        cluster.create_literal_table(spark, rows, spec.model_schema)
        for rows, spec in zip(models, fits)
    ]


def predict(
    rows: DataFrame,
    models: DataFrame,
    by: Sequence[str] = (),
    inputs: VectorMap = unchanged,
) -> DataFrame:
    """Replace ``x`` with the predictions of the models for the row's key, in ``slot`` order."""

    def to_sorted_records(table: pa.Table) -> list:
        return list(matrices.records(table.sort_by("slot")))

    broadcast_models = matrices.broadcast_groups(
        models, by, to_sorted_records, "tree models"
    )

    def predict_batch(key: tuple, x: np.ndarray) -> np.ndarray:
        columns = np.ascontiguousarray(inputs(key, x).T)
        return np.column_stack(
            [
                x[:, :0],
                *(
                    leaf_totals(model, columns)
                    for model in broadcast_models.value.get(key, ())
                ),
            ]
        )

    return matrices.map_vectors(rows, by, predict_batch)


def compute_feature_importances(models: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return each feature's (``pos``) fraction of a model's total gain, or all zeros if the model has no splits."""
    total_gain = F.aggregate("gain", F.lit(0.0), lambda acc, gain: acc + gain).alias(
        "total"
    )
    gains = models.select(
        *by, "slot", total_gain, F.posexplode("gain").alias("pos", "gain")
    )
    return gains.select(
        *by,
        "slot",
        "pos",
        ratio_or_zero(F.col("gain"), F.col("total")).alias("importance"),
    )


def _iter_training_groups(fits: Sequence[FitSpec]) -> Iterator[_TrainingGroup]:
    """Yield a group for each key that has both inputs and matching grid points, numbered across all fits."""
    spark = fits[0].rows.sparkSession
    key_counter = count()
    metadata = cluster.run_concurrently(
        spark, [partial(_collect_fit_metadata, spec) for spec in fits]
    )
    cores_per_key = spark.sparkContext.defaultParallelism // max(
        sum(len(edges_by_key) for edges_by_key, *_ in metadata), 1
    )
    for fit_no, (spec, (edges_by_key, key_stats, grid, weight_rows)) in enumerate(
        zip(fits, metadata)
    ):
        key_stats = {
            tuple(row[name] for name in spec.row_keys): (row["n_rows"], row["largest"])
            for row in key_stats
        }
        weights = {
            tuple(row[name] for name in (*spec.by, "pos")): row["weight"]
            for row in weight_rows
        }
        for key, edges in edges_by_key.items():
            model_configs = [
                (model_key, grid_point)
                for model_key, grid_point in product(
                    [(*key, variant) for variant in spec.variants] or [key], grid
                )
                if all(
                    grid_point.get(name, value) == value
                    for name, value in zip(spec.by, model_key)
                )
            ]
            if model_configs:
                n_rows, max_abs_target = key_stats[key]
                binning = BinningSpec(
                    next(key_counter),
                    n_rows,
                    compute_shard_count(n_rows, cores_per_key),
                    max_abs_target,
                    edges,
                )
                settings = {}
                for model_key, grid_point in model_configs:
                    feature_weights = tuple(
                        weights.get((*model_key, pos), 1.0) for pos in range(len(edges))
                    )
                    settings[*model_key, grid_point["slot"]] = _build_tree_params(
                        spec.boosting, grid_point, binning, feature_weights
                    )
                yield _TrainingGroup(fit_no, key, binning, settings)


def _collect_fit_metadata(own: FitSpec) -> list:
    """Collect the bin edges by key, followed by the per-key statistics, grid and split weights as lists of rows."""
    spark = own.rows.sparkSession
    grouped = LazyVectors.of(own.rows, own.row_keys).outline.groupBy(*own.row_keys)
    tables = {
        "tree windows": grouped.agg(
            F.sum("n_rows").alias("n_rows"), F.max(F.abs("y")).alias("largest")
        ),
        "tree settings": own.boosting.grid(spark) if own.grid is None else own.grid,
        "split weights": own.split_weights,
    }

    def collect_rows(label: str) -> list[dict]:
        return (
            []
            if tables[label] is None
            else cluster.collect_bounded(tables[label], label).to_pylist()
        )

    find_edges = midway_edges if own.boosting.exact_bins else bin_edges
    edges_task = partial(
        find_edges, own.rows, own.row_keys, own.row_inputs, own.boosting.n_bins
    )
    return cluster.run_concurrently(
        spark, [edges_task, *(partial(collect_rows, label) for label in tables)]
    )


def _build_tree_params(
    boosting: Boosting,
    grid_point: dict,
    binning: BinningSpec,
    feature_weights: tuple[float, ...],
) -> TreeParams:
    noise_floor = (
        MIN_GAIN_FRACTION
        * binning.n_rows
        * (binning.largest_target / binning.unit) ** 2
    )
    return TreeParams(
        max_depth=grid_point["max_depth"],
        min_leaf=grid_point["min_child_weight"],
        learning_rate=boosting.learning_rate,
        leaf_penalty=float(boosting.leaf_penalty),
        min_gain=max(noise_floor, boosting.min_gain / binning.unit / binning.unit),
        tie_tolerance=boosting.tie_tolerance,
        feature_weights=feature_weights,
    )


def _deduplicate_problems(
    chunks_df: DataFrame, groups: Sequence[_TrainingGroup], fits: Sequence[FitSpec]
) -> list[_TrainingProblem]:
    """Return each group's training problem. Groups with identical binned rows share one instance."""
    sums_df = chunks_df.groupBy("key_no").agg(
        F.sum(F.col("checksum").cast("decimal(38, 0)")), F.sum("total")
    )
    _, checksums, totals = (
        cluster.collect_bounded(sums_df, "tree windows")
        .sort_by("key_no")
        .to_pydict()
        .values()
    )
    problems_by_fingerprint, problems = {}, []
    for group, checksum, total in zip(groups, checksums, totals, strict=True):
        fingerprint = (
            group.binning.n_rows,
            *group.binning.edges.shape,
            total,
            int(checksum) % 2**64,
        )
        mean = float(total) / group.binning.n_rows
        problem = problems_by_fingerprint.setdefault(
            fingerprint, _TrainingProblem(fingerprint, group.binning, mean)
        )
        for params in group.settings.values():
            ensemble = problem.ensembles.setdefault(params, Ensemble(params))
            ensemble.n_trees = max(
                ensemble.n_trees, fits[group.fit_no].boosting.n_trees
            )
        problems.append(problem)
    return problems


def _train_ensembles(
    chunks_df: DataFrame, problems: Sequence[_TrainingProblem], trees_dir: str | None
) -> None:
    ensembles_by_hash = {
        sha256(repr((problem.fingerprint, params)).encode()).hexdigest(): ensemble
        for problem in problems
        for params, ensemble in problem.ensembles.items()
    }
    checkpoint_store = TreeCheckpointStore(
        chunks_df.sparkSession, trees_dir, ensembles_by_hash
    )
    checkpoint_store.restore()
    unfinished = [
        problem
        for problem in problems
        if any(len(e.trees) < e.n_trees for e in problem.ensembles.values())
    ]
    batches = list(_batch_by_memory_limit(unfinished))
    for batch in batches:
        with BinnedRows(chunks_df, [problem.binning for problem in batch]) as rows:
            if batch is batches[-1]:
                chunks_df.unpersist()
            _run_boosting(rows, batch, checkpoint_store)


def _batch_by_memory_limit(
    problems: Iterable[_TrainingProblem],
) -> Iterator[list[_TrainingProblem]]:
    """Yield all problems as one batch, splitting only when their histograms would exceed ``MAX_HISTOGRAM_BYTES``."""
    batch, batch_bytes = [], 0
    for problem in problems:
        if batch and batch_bytes + problem.histogram_bytes > MAX_HISTOGRAM_BYTES:
            yield batch
            batch, batch_bytes = [], 0
        batch.append(problem)
        batch_bytes += problem.histogram_bytes
    if batch:
        yield batch


def _run_boosting(
    rows: BinnedRows, problems: Sequence[_TrainingProblem], saved: TreeCheckpointStore
) -> None:
    trainers, updates = {}, {}
    for problem in problems:
        trainer = trainers[problem.binning.key_no] = EnsembleTrainer(
            list(problem.ensembles.values()), problem.binning.edges.shape[1]
        )
        updates[problem.binning.key_no] = trainer.start(
            problem.binning.n_rows, problem.mean
        )
    for iteration in count(1):
        rows.update(updates)
        while requests := {
            key_no: request
            for key_no, trainer in trainers.items()
            if (request := trainer.next_level())
        }:
            for key_no, histograms in rows.histograms(requests).items():
                trainers[key_no].receive(histograms)
        updates = {
            key_no: update
            for key_no, trainer in trainers.items()
            if (update := trainer.finish_trees())
        }
        if iteration % TREES_PER_SAVE == 0 or not updates:
            saved.save()
        if not updates:
            return


def _iter_model_rows(
    own: FitSpec, key: _TrainingGroup, problem: _TrainingProblem
) -> Iterator[tuple]:
    """Yield one row per model. ``gain`` is each feature's reduction in training error, up to a constant factor."""
    edges, unit = key.binning.edges, key.binning.unit
    base_tree = np.array(
        [(0, edges.shape[1] - 1, 0, 0.0, key.binning.n_rows, 0)], NODE_DTYPE
    )
    for (*model_key, slot), params in key.settings.items():
        trees = [base_tree, *problem.ensembles[params].trees[: own.boosting.n_trees]]
        sizes, nodes = list(map(len, trees)), np.frombuffer(
            b"".join(tree.tobytes() for tree in trees), NODE_DTYPE
        )
        roots = np.cumsum([0, *sizes[:-1]])
        feature, last_bin, left, gain, n_rows, total = (
            nodes[name].copy() for name in NODE_DTYPE.names
        )
        value = np.append(problem.mean, params.leaf_value(total, n_rows)[1:]) * unit
        depth = min(params.max_depth, max(sizes) // 2)
        feature_gains = np.bincount(feature, gain, len(edges)) * unit * unit
        model = (
            slot,
            depth,
            roots,
            feature,
            edges[feature, last_bin],
            left + roots.repeat(sizes),
            value,
            feature_gains,
        )
        yield *model_key, *model, *(
            (n_rows, gain * unit * unit) if own.with_node_statistics else ()
        )
