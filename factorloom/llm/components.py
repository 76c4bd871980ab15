"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorloom import cluster
from factorloom.llm.documents import broadcast_step_lookup
from factorloom.operators.matrices import Batches, map_batches

EDGES_PER_TASK = 100_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return ``node`` and ``component`` for each endpoint of ``edges`` (``a``, ``b``), ignoring self-loops.

    ``edges`` should already be materialised. Each component is identified by one of its nodes. Every
    iteration merges each node into the neighbour with the smallest hash, which shrinks any graph by a
    constant fraction on average. High-degree nodes are partially aggregated before the shuffle, and
    adaptive query execution splits their skewed joins. Once the contracted graph has at most
    ``edges_per_task`` edges, a single task finishes it with union-find.
    """
    mappings = []
    not_self_loop = F.col("a") != F.col("b")
    edges = edges.select("a", "b").where(not_self_loop)
    while not mappings or edges.count() > edges_per_task:
        seed = F.lit(len(mappings))
        min_hash_node = F.when(
            F.xxhash64(seed, "a") < F.xxhash64(seed, "b"), F.col("a")
        ).otherwise(F.col("b"))
        endpoints = edges.select(
            F.explode(F.array("a", "b")).alias("node"), min_hash_node.alias("target")
        )
        merged = endpoints.groupBy("node").agg(
            F.min_by("target", F.xxhash64(seed, "target")).alias("component")
        )
        mappings.append(broadcast_step_lookup(merged))
        edges = map_to_components(
            map_to_components(edges, "a", mappings[-1]), "b", mappings[-1]
        ).where(not_self_loop)
        edges = cluster.checkpoint(
            edges.select(F.least("a", "b"), F.greatest("a", "b"))
            .toDF("a", "b")
            .distinct()
        )
    components = map_batches(
        edges.repartition(1), _local_union_find, "node bigint, component bigint"
    )
    for mapping in reversed(mappings):
        components = map_to_components(
            mapping, "component", broadcast_step_lookup(components)
        )
    return broadcast_step_lookup(components)


def map_to_components(df: DataFrame, column: str, components: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its component id, leaving unmatched nodes unchanged."""
    lookup = components.select(
        F.col("node").alias(column), F.col("component").alias("merged_into")
    )
    return (
        df.join(lookup, column, "left")
        .withColumn(column, F.coalesce("merged_into", column))
        .drop("merged_into")
    )


def _local_union_find(batches: Batches) -> Batches:
    """Find the components of one partition using union-find with path compression. The smallest node is the root."""
    edges = [np.column_stack(batch.columns) for batch in batches]
    nodes, endpoints = np.unique(
        np.vstack([np.empty((0, 2), np.int64), *edges]), return_inverse=True
    )
    roots = np.arange(len(nodes))
    while np.diff(roots[endpoints]).any():
        np.minimum.at(roots, roots[endpoints].max(axis=1), roots[endpoints].min(axis=1))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    yield pa.record_batch({"node": nodes, "component": nodes[roots]})
