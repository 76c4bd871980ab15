"""A Merkle manifest of a dataset: one root digest that commits to every row, and a short inclusion proof per row.

Each group of rows has its own tree, and the group roots (*subroots*) form a top-level tree. Trees are split
into aligned blocks of bounded height, stored in :mod:`veb_layout`. The roots of one *tier* of blocks are
the leaves of the next, so a group of any size is built by as many tasks as it has blocks. Proofs are built
top-down: each block passes one path to each child block, which is a one-to-one join.
Texts are hashed before any shuffle, and per-row proofs are never shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F

from factorloom import cluster
from factorloom.functions.names import quoted
from factorloom.llm.veb_layout import ARITY, MerkleBlock, tree_height
from factorloom.operators.matrices import Batches, keyed_schema, map_batches
from factorloom.sources import sinks

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
BLOCK_HEIGHT = 4
PROOFS_PER_BATCH = 1024
# Key of the top-level tree. It cannot collide with a group's key, which is length-prefixed and so never empty.
TOP_TREE_KEY = ""
PROOF_STEP_TYPE = pa.struct({"before": pa.string(), "after": pa.string()})


def leaf_digest(fields: Sequence[str | Column] = FIELDS) -> Column:
    """Return the SHA-256 of the fields, each encoded as ``<UTF-8 length>:<text>``, or as ``-`` if null."""
    return F.sha2(F.concat(*map(_length_prefix, fields)), 256)


def compute_root_from_proof(
    leaf: str | Column, proof: str | Column = "proof"
) -> Column:
    """Recompute the root from a leaf digest and its proof. It matches the manifest only if the row is unchanged."""
    return F.aggregate(
        proof,
        leaf,
        lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256),
    )


@dataclass(frozen=True)
class Manifest:
    """``entries`` holds each row's ``leaf`` digest, ``tree`` and ``position``, and ``blocks`` holds all tree nodes.

    ``root`` is None for an empty table.
    """

    entries: DataFrame
    blocks: DataFrame
    root: str | None
    block_height: int

    def save(self, path: str) -> None:
        """Write ``entries`` and ``blocks`` as Parquet, then the ``root`` record, which acts as the commit marker."""
        spark = self.entries.sparkSession
        sinks.write_record(spark, {}, f"{path}/root")
        sinks.write_parquet(self.entries, f"{path}/entries")
        sinks.write_parquet(self.blocks, f"{path}/blocks")
        sinks.write_record(
            spark,
            {"root": self.root, "block_height": self.block_height},
            f"{path}/root",
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Manifest:
        record = sinks.read_record(spark, f"{path}/root")
        if not record:
            raise FileNotFoundError(f"No complete manifest has been saved in {path}.")
        return cls(
            spark.read.parquet(f"{path}/entries"),
            spark.read.parquet(f"{path}/blocks"),
            **record,
        )

    def proofs(self, entries: DataFrame | None = None) -> DataFrame:
        """Add ``subroot``, ``root`` and ``proof`` to the given ``entries``, or to all entries by default.

        A proof has one step per level, from the leaf up to the root: the sibling digests ``before`` and
        ``after`` the node, as hex strings. Verify it with :func:`compute_root_from_proof`.
        """
        entries = self.entries if entries is None else entries
        top_blocks = self.blocks.where(F.col("tree") == TOP_TREE_KEY)
        group_blocks = self.blocks.where(F.col("tree") != TOP_TREE_KEY)
        empty_proof = F.array().cast("array<struct<before: string, after: string>>")
        root_path = top_blocks.where("is_summit").select(
            "tree", F.col("root").alias("subroot"), empty_proof.alias("proof")
        )
        subroots = group_blocks.where("is_summit").select(
            F.lit(TOP_TREE_KEY).alias("tree"),
            F.col("tree_no").alias("position"),
            F.struct("tree", "root").alias("row"),
        )
        subroot_paths = self._descend(top_blocks, subroots, root_path).select(
            "row.tree", F.col("row.root").alias("subroot"), "proof"
        )
        targets = entries.drop("subroot", "root", "proof").select(
            "tree", "position", F.struct("*").alias("row")
        )
        root = F.lit(self.root).cast("string").alias("root")
        return self._descend(
            group_blocks, targets, cluster.checkpoint(subroot_paths)
        ).select("row.*", "subroot", root, "proof")

    def _descend(
        self, blocks: DataFrame, targets: DataFrame, tree_paths: DataFrame
    ) -> DataFrame:
        """Return ``row``, ``subroot`` and ``proof`` for the target leaves, given the proof of each tree's root."""
        root_block_paths = paths = tree_paths.withColumns(
            {"block": F.lit(0).cast("bigint"), "is_summit": F.lit(True)}
        )
        for tier in range(blocks.agg(F.max("tier")).first()[0] or 0, 0, -1):
            child_blocks = blocks.where(
                (F.col("tier") == tier - 1) & ~F.col("is_summit")
            ).select(
                "tree",
                F.col("block").alias("position"),
                F.struct("tree", "block", "is_summit").alias("row"),
            )
            child_paths = self._extend(
                blocks.where(F.col("tier") == tier), child_blocks, paths
            )
            paths = root_block_paths.unionByName(
                child_paths.select("row.*", "subroot", "proof")
            )
        return self._extend(blocks.where(F.col("tier") == 0), targets, paths)

    def _extend(
        self, tier_blocks: DataFrame, targets: DataFrame, paths: DataFrame
    ) -> DataFrame:
        requests = _group_by_block(targets, self.block_height).agg(
            F.collect_list(F.struct("offset", "row")).alias("asked")
        )
        joined = tier_blocks.join(requests.hint("merge"), ["tree", "block"]).join(
            paths, ["tree", "block", "is_summit"]
        )
        fields = "subroot string, proof array<struct<before: string, after: string>>"
        return map_batches(
            joined, _read_proof_paths, keyed_schema(targets, ["row"], fields)
        )


def build_manifest(
    docs: DataFrame,
    fields: Sequence[str] = FIELDS,
    group_col: str = "lang",
    carry: Sequence[str] = (),
    block_height: int = BLOCK_HEIGHT,
) -> Manifest:
    """Build a manifest over the ``fields`` of every row. Entries retain ``doc_id`` and the columns in ``carry``.

    Within each ``group_col`` value, leaves are sorted by ``doc_id`` (nulls first), then by digest. Duplicate
    rows get separate leaves. Until a level has a single node, every eight consecutive nodes are hashed into a
    parent; the last parent may have fewer children, even one. Subroots are sorted by their group's UTF-8
    bytes, nulls first. Null and empty texts hash differently. ``block_height`` bounds per-task memory and
    does not affect any digest.
    """
    if block_height < 1:
        raise ValueError("A block needs at least one level.")
    entry_cols = [
        name
        for name in dict.fromkeys(["doc_id", *carry])
        if name.lower() not in ("leaf", "tree", "position")
    ]
    leaves = docs.select(
        _length_prefix(group_col).alias("tree"),
        leaf_digest(fields).alias("digest"),
        F.struct(*map(quoted, entry_cols)).alias("row"),
    )
    leaves = _assign_leaf_positions(leaves, F.col("row.doc_id"), F.col("digest"))
    group_blocks = _build_tiers(leaves, block_height)

    group_value = F.when(
        F.col("tree") != "-", F.substr("tree", F.instr("tree", ":") + 1)
    ).alias("value")
    subroots = group_blocks.where("is_summit").select(
        F.struct("tree", group_value).alias("row"), F.col("root").alias("digest")
    )
    subroots = _assign_leaf_positions(
        subroots.withColumn("tree", F.lit(TOP_TREE_KEY)), F.col("row.value")
    )
    top_blocks = _build_tiers(subroots, block_height)
    tree_positions = subroots.select(
        "row.tree", F.lit(True).alias("is_summit"), F.col("position").alias("tree_no")
    )
    blocks = [
        group_blocks.join(tree_positions, ["tree", "is_summit"]),
        group_blocks.where(~F.col("is_summit")),
        top_blocks,
    ]
    return Manifest(
        entries=leaves.select(
            "row.*", F.col("digest").alias("leaf"), "tree", "position"
        ),
        blocks=reduce(partial(DataFrame.unionByName, allowMissingColumns=True), blocks),
        root=top_blocks.where("is_summit").agg(F.max("root")).first()[0],
        block_height=block_height,
    )


def _length_prefix(field: str | Column) -> Column:
    text = (F.col(quoted(field)) if isinstance(field, str) else field).cast("string")
    return F.coalesce(
        F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")
    )


def _assign_leaf_positions(leaves: DataFrame, *order_by: Column) -> DataFrame:
    """Add each leaf's ``position`` in its ``tree``, and that tree's ``size``.

    Leaves are numbered within sorted range partitions, then shifted by a per-partition offset. A unique ID
    in the sort key lets duplicate rows spread across partitions, which avoids skew.
    """
    sort_keys = "tree", *order_by, "serial"
    with_ids = cluster.checkpoint(
        leaves.withColumn("serial", F.monotonically_increasing_id())
    )
    index_cols = {
        "range": F.spark_partition_id(),
        "serial": F.monotonically_increasing_id(),
    }
    ordered = cluster.checkpoint(
        with_ids.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumns(index_cols)
    )
    partition_stats = ordered.groupBy("tree", "range").agg(
        F.count("*").alias("n"), F.max("serial").alias("last")
    )
    tree_window = Window.partitionBy("tree")
    offset = F.sum("n").over(tree_window.orderBy("range")) - 1 - F.col("last")
    offsets = partition_stats.select(
        "tree",
        "range",
        offset.alias("shift"),
        F.sum("n").over(tree_window).alias("size"),
    )
    with_offsets = ordered.join(
        cluster.broadcast_if_small(offsets, F.octet_length("tree")), ["tree", "range"]
    )
    return with_offsets.select(
        *leaves.columns, (F.col("serial") + F.col("shift")).alias("position"), "size"
    )


def _group_by_block(
    nodes: DataFrame, block_height: int, *extra_keys: str
) -> GroupedData:
    """Group nodes by ``tree`` and ``block``, adding each node's ``offset`` within its block."""
    block_size = ARITY**block_height
    with_blocks = nodes.withColumns(
        {
            "block": F.expr(f"position div {block_size}"),
            "offset": F.col("position") % block_size,
        }
    )
    return with_blocks.groupBy("tree", "block", *extra_keys)


def _build_tiers(nodes: DataFrame, block_height: int) -> DataFrame:
    """Build the blocks of all trees, bottom-up. ``is_summit`` marks the block that contains a tree's root."""
    block_size, tiers = ARITY**block_height, []
    digests = F.sort_array(F.collect_list(F.struct("offset", "digest")))["digest"]
    schema = "tree string, block bigint, size bigint, height int, n_leaves int, runs binary, root string"
    while not tiers or not nodes.isEmpty():
        block_leaves = _group_by_block(nodes, block_height, "size").agg(
            F.unhex(F.array_join(digests, "")).alias("leaves")
        )
        blocks = map_batches(block_leaves, partial(_build_blocks, block_height), schema)
        tier_cols = {
            "tier": F.lit(len(tiers)),
            "is_summit": F.col("size") <= block_size,
        }
        tiers.append(cluster.checkpoint(blocks).withColumns(tier_cols))
        root_exprs = (
            "tree",
            "block AS position",
            "root AS digest",
            f"(size + {block_size - 1}) div {block_size} AS size",
        )
        nodes = tiers[-1].where(~F.col("is_summit")).selectExpr(*root_exprs)
    return reduce(DataFrame.union, tiers).drop("size")


def _build_blocks(block_height: int, batches: Batches) -> Batches:
    for batch in batches:
        heights = [
            min(tree_height(size), block_height) for size in batch["size"].to_pylist()
        ]
        blocks, roots = zip(
            *map(MerkleBlock.build, batch["leaves"].to_pylist(), heights)
        )
        yield pa.record_batch(
            {name: batch[name] for name in ("tree", "block", "size")}
            | {
                "height": pa.array(heights, pa.int32()),
                "n_leaves": pa.array([block.n_leaves for block in blocks], pa.int32()),
                "runs": [block.runs.tobytes() for block in blocks],
                "root": [root.hex() for root in roots],
            }
        )


def _read_proof_paths(batches: Batches) -> Batches:
    """Yield the proof of each requested leaf: the steps within its block, followed by the block's own proof."""
    for batch in batches:
        for record in batch.to_struct_array():
            block = MerkleBlock.load(
                record["height"].as_py(),
                record["n_leaves"].as_py(),
                record["runs"].as_buffer(),
            )
            requests = record["asked"].values
            block_proof = record["proof"].values.cast(PROOF_STEP_TYPE)
            for start in range(0, len(requests), PROOFS_PER_BATCH):
                offsets, rows = requests.slice(start, PROOFS_PER_BATCH).flatten()
                steps, step_ids = block.siblings(offsets.to_numpy())
                step_ids = np.hstack(
                    [
                        step_ids,
                        np.tile(
                            len(steps) + np.arange(len(block_proof)), (len(rows), 1)
                        ),
                    ]
                )
                flat_steps = pa.concat_arrays(
                    [pa.array(steps, PROOF_STEP_TYPE), block_proof]
                ).take(step_ids.ravel())
                proofs = pa.ListArray.from_arrays(
                    np.arange(len(rows) + 1, dtype=np.int32) * step_ids.shape[1],
                    flat_steps,
                )
                subroots = pa.repeat(record["subroot"], len(rows))
                yield pa.record_batch(
                    {"row": rows, "subroot": subroots, "proof": proofs}
                )
