"""Near-duplicate document clustering using Order MinHash buckets and banded alignment.

Exact duplicates are first collapsed into one node. The most central node of each bucket becomes its
leader, and buckets with the same leader form a *neighbourhood*, so each text is shuffled once per leader
rather than once per bucket. Candidate pairs are never materialized: each task processes a *tile* (a
bounded group of candidates) and returns only the edges needed to form its connected components.

A neighbourhood too large for one tile is split, with the leader replicated to every tile, which
connects a large group of near duplicates in linear time. A second pass resolves the remaining pairs
exactly, after pruning texts that are already connected, texts with more unique bigrams than the
allowed edits could remove, and groups of texts ruled out by the triangle inequality.
All these bounds derive from the edit distance, so only alignment determines whether candidates match.
"""

from __future__ import annotations

from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factorloom import cluster
from factorloom.llm.components import connected_components, map_to_components
from factorloom.llm.documents import (
    with_text_annotations,
    iter_releasing_memory,
    row_key,
    slice_by_bytes,
    broadcast_step_lookup,
    text_or_empty,
    unique_column_name,
)
from factorloom.llm.order_minhash import OrderMinHash, with_sketches, encode_words
from factorloom.operators.matrices import (
    Batches,
    keyed_schema,
    map_batches,
    iter_sorted_groups,
)

TILE_WORDS = 400_000
# Added to each member's word count when sizing tiles, which also bounds the number of members per tile.
MEMBER_OVERHEAD_WORDS = 200
TILES_PER_BATCH = 500
KEY_BYTES = 128
BLOOM_FILTER_WORDS = 1 << 18


def cluster_near_duplicates(
    docs: DataFrame,
    minhash: OrderMinHash = OrderMinHash(),
    tile_words: int = TILE_WORDS,
) -> DataFrame:
    """Return ``doc_id``, ``class_id`` and ``class_size`` for each input row.

    A cluster is a connected component of the matches defined by ``minhash``. Its ``class_id`` is its
    smallest ``doc_id``, which is null only if all of its ids are null. A text with no words is clustered
    only with its exact duplicates, and null text is treated as empty. Only ``doc_id`` and ``text`` are
    read. ``tile_words`` bounds the memory used per task.
    """
    assignments = _assign_components(docs, minhash, tile_words)
    clusters = assignments.groupBy("component").agg(
        F.min("key.doc_id").alias("class_id"), F.count("*").alias("class_size")
    )
    return assignments.join(broadcast_step_lookup(clusters), "component").select(
        "key.doc_id", "class_id", "class_size"
    )


def drop_near_duplicates(
    docs: DataFrame,
    minhash: OrderMinHash = OrderMinHash(),
    tile_words: int = TILE_WORDS,
) -> DataFrame:
    """Keep the full row with the smallest id in each cluster from :func:`cluster_near_duplicates`.

    Null ids sort last. Ties on id and text are broken by the other columns, and identical rows are
    deduplicated. Documents are not shuffled as long as the keys to drop are small enough to broadcast.
    """
    assignments = _assign_components(docs, minhash, tile_words)
    key_col = unique_column_name(docs, "key")
    clusters = assignments.groupBy("component").agg(
        _representative_key().alias("keeper"), F.count("*").alias("size")
    )
    representatives = broadcast_step_lookup(
        clusters.where(F.col("size") > 1).drop("size"), F.lit(KEY_BYTES)
    )
    is_representative = F.col("key") == F.col("keeper")
    affected_keys = (
        assignments.join(representatives, "component")
        .groupBy("key", "keeper")
        .count()
        .where(~is_representative | (F.col("count") > 1))
    )
    affected_keys = cluster.broadcast_if_small(
        affected_keys.select(
            F.col("key").alias(key_col), is_representative.alias("stays")
        ),
        F.lit(KEY_BYTES),
    )
    unaffected_docs = docs.join(
        affected_keys.select(key_col), row_key() == F.col(key_col), "left_anti"
    )
    tied_keys = affected_keys.where("stays")
    if tied_keys.isEmpty():
        return unaffected_docs
    tied_rows = docs.select(row_key().alias(key_col), F.struct("*").alias("row")).join(
        tied_keys, key_col, "left_semi"
    )
    deduplicated = tied_rows.groupBy(key_col).agg(
        F.min_by("row", F.xxhash64(F.to_json("row"))).alias("row")
    )
    return unaffected_docs.union(deduplicated.select("row.*"))


def _representative_key() -> Column:
    return F.min_by("key", F.struct(F.col("key.doc_id").isNull(), "key"))


def _assign_components(
    docs: DataFrame, minhash: OrderMinHash, tile_words: int
) -> DataFrame:
    """Return each row's ``key`` and the connected ``component`` its text belongs to."""
    sketched = cluster.checkpoint(
        with_sketches(docs.select("doc_id", "text"), minhash).select(
            F.monotonically_increasing_id().alias("node"),
            row_key().alias("key"),
            F.unhex(F.sha2(text_or_empty(), 256)).alias("digest"),
            "n_words",
            "buckets",
        )
    )
    nodes = cluster.checkpoint(
        sketched.groupBy("digest").agg(
            F.min("node").alias("node"),
            _representative_key().alias("key"),
            F.first("n_words").alias("n_words"),
            F.first("buckets").alias("buckets"),
        )
    )
    candidates = cluster.checkpoint(_find_candidates(nodes))
    word_codes = cluster.checkpoint(_load_word_codes(docs, candidates))
    initial_edges = cluster.checkpoint(
        _find_tile_components(
            _build_initial_tiles(candidates, tile_words), word_codes, minhash
        )
    )
    labels = nodes.select("digest", "node", F.col("node").alias("component"))
    labels = cluster.checkpoint(
        map_to_components(labels, "component", connected_components(initial_edges))
    )

    split_members = initial_edges.where("is_split").select(
        "leader", F.col("a").alias("node"), "n_words", "likeness"
    )
    if not split_members.isEmpty():
        isolated_nodes = broadcast_step_lookup(
            _find_isolated_nodes(
                word_codes.join(
                    broadcast_step_lookup(split_members.select("node")),
                    "node",
                    "left_semi",
                ),
                minhash,
            )
        )
        unresolved = cluster.checkpoint(
            split_members.join(isolated_nodes, "node", "left_anti").join(
                labels.drop("digest"), "node"
            )
        )
        remaining_edges = cluster.checkpoint(
            _find_tile_components(
                _build_remaining_tiles(unresolved, minhash, tile_words),
                word_codes,
                minhash,
            )
        )
        labels = map_to_components(
            labels, "component", connected_components(remaining_edges)
        )
    return cluster.checkpoint(
        sketched.select("key", "digest")
        .join(labels, "digest")
        .select("key", "component")
    )


def _tile_count(tile_words: int) -> Column:
    return F.ceil(F.sum(F.col("n_words") + MEMBER_OVERHEAD_WORDS) / tile_words).alias(
        "n_tiles"
    )


def _tile_index() -> Column:
    return F.pmod(F.xxhash64("node"), F.col("n_tiles"))


def _all_tile_indices(count_col: str) -> Column:
    return F.sequence(F.lit(0).cast("bigint"), F.col(count_col) - 1)


def _find_candidates(nodes: DataFrame) -> DataFrame:
    """Return the nodes that share ``buckets`` with other nodes. ``centrality`` is the total size of those buckets."""
    entries = nodes.where(F.col("n_words") > 0).select(
        "node", F.explode("buckets").alias("bucket")
    )
    bucket_sizes = broadcast_step_lookup(
        entries.groupBy("bucket").count().where(F.col("count") > 1)
    )
    entries = _apply_bloom_filter(entries, bucket_sizes).join(bucket_sizes, "bucket")
    shared_buckets = entries.groupBy("node").agg(
        F.collect_list("bucket").alias("buckets"), F.sum("count").alias("centrality")
    )
    return shared_buckets.join(nodes.select("node", "key", "n_words"), "node")


def _apply_bloom_filter(entries: DataFrame, buckets: DataFrame) -> DataFrame:
    """Prefilter ``entries`` with a bounded-size blocked Bloom filter of ``buckets``. False positives may remain.

    Most entries are in singleton buckets, so this drops them before a join that may require a shuffle.
    """
    block_index = F.pmod(F.xxhash64("bucket"), F.lit(BLOOM_FILTER_WORDS))
    bitmask = F.expr(
        " | ".join(f"shiftleft(1L, hash({seed}, bucket) & 63)" for seed in range(2))
    )
    bloom_filter = F.broadcast(
        buckets.groupBy(block_index.alias("word")).agg(F.bit_or(bitmask).alias("marks"))
    )
    return entries.join(
        bloom_filter,
        (block_index == F.col("word"))
        & (F.col("marks").bitwiseAND(bitmask) == bitmask),
        "left_semi",
    )


def _build_initial_tiles(candidates: DataFrame, tile_words: int) -> DataFrame:
    """Partition neighbourhoods into tiles. ``is_split`` flags one row per member of a multi-tile neighbourhood.

    The node with the highest centrality is chosen as leader, because an original document shares
    buckets with all of its near duplicates.
    """
    entries = candidates.withColumn("bucket", F.explode("buckets"))
    leaders = entries.groupBy("bucket").agg(
        F.max_by("node", F.struct("centrality", "key.text_hash")).alias("leader")
    )
    members = (
        entries.join(broadcast_step_lookup(leaders), "bucket")
        .select("leader", "node", "n_words")
        .distinct()
    )
    members = cluster.checkpoint(members)
    tile_counts = members.groupBy("leader").agg(_tile_count(tile_words))
    tile_indices = F.when(
        F.col("node") == F.col("leader"), _all_tile_indices("n_tiles")
    ).otherwise(F.array(_tile_index()))
    is_split = (F.col("n_tiles") > 1) & (F.col("tile") == _tile_index())
    return (
        members.join(broadcast_step_lookup(tile_counts), "leader")
        .withColumn("tile", F.explode(tile_indices))
        .select(
            "leader",
            "tile",
            "node",
            F.col("node").alias("component"),
            "n_words",
            is_split.alias("is_split"),
        )
    )


def _load_word_codes(docs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Re-read the documents and return each ``node`` with its packed word codes."""
    node_keys = cluster.broadcast_if_small(
        nodes.select("key", "node"), F.lit(KEY_BYTES)
    )
    texts = docs.select(row_key().alias("key"), "text").join(node_keys, "key")
    encoded = with_text_annotations(
        texts,
        lambda batch: {"words": [codes.tobytes() for codes in encode_words(batch)]},
        "words binary",
    )
    return encoded.select("node", "words").dropDuplicates(["node"])


def _unpack_word_codes(packed_codes: pa.Array | pa.ChunkedArray) -> list[np.ndarray]:
    return [np.frombuffer(packed, np.uint32) for packed in packed_codes.to_pylist()]


def _find_tile_components(
    tiles: DataFrame, word_codes: DataFrame, minhash: OrderMinHash
) -> DataFrame:
    """Return an edge per tile member, from its current component ``a`` to its merged component ``b``.

    In split neighbourhoods, ``likeness`` is the member's Jaccard similarity to the leader. Any extra
    columns of ``tiles`` are passed through.
    """
    passthrough_cols = tiles.drop("tile", "node", "component").columns

    def process_tile(tile: pa.Table) -> list[np.ndarray]:
        *passthrough_values, components = (
            np.array(tile[name]) for name in (*passthrough_cols, "component")
        )
        texts = _unpack_word_codes(tile["words"])
        is_split = "is_split" in passthrough_cols and np.any(tile["is_split"])
        leader_similarity = minhash.likeness(texts) if is_split else np.ones(len(texts))
        return [
            *passthrough_values,
            components,
            minhash.connect(texts, components),
            leader_similarity,
        ]

    def process_partition(batches: Batches) -> Batches:
        tile_results = (
            process_tile(pa.concat_tables(tile))
            for tile in iter_sorted_groups(
                iter_releasing_memory(batches), ["leader", "tile"]
            )
        )
        for chunk in batched(tile_results, TILES_PER_BATCH):
            yield pa.record_batch(
                list(map(np.concatenate, zip(*chunk))),
                [*passthrough_cols, "a", "b", "likeness"],
            )

    partitioned = tiles.join(word_codes, "node").repartition("leader", "tile")
    sorted_tiles = partitioned.sortWithinPartitions(
        "leader", "tile", F.col("node") != F.col("leader")
    )
    return map_batches(
        sorted_tiles,
        process_partition,
        keyed_schema(tiles, passthrough_cols, "a bigint, b bigint, likeness double"),
    )


def _find_isolated_nodes(word_codes: DataFrame, minhash: OrderMinHash) -> DataFrame:
    """Return the nodes with too many unique bigrams to match any other input node.

    The bound relies on each edit removing at most two of a text's bigrams.
    """

    def count_bigrams(batches: Batches) -> Batches:
        for rows in (
            batch[row_slice]
            for batch in iter_releasing_memory(batches)
            for row_slice in slice_by_bytes(batch["words"])
        ):
            shingles = [
                minhash.shingles(codes, 2)
                for codes in _unpack_word_codes(rows["words"])
            ]
            sizes = np.array([len(hashes) for hashes in shingles])
            unique_shingles, first_indices, counts = np.unique(
                np.concatenate(shingles), return_index=True, return_counts=True
            )
            node, size = (
                np.repeat(values, sizes)[first_indices]
                for values in (rows["node"].to_numpy(), sizes)
            )
            yield pa.record_batch(
                {
                    "shingle": unique_shingles.view(np.int64),
                    "n": counts,
                    "node": node,
                    "size": size,
                }
            )

    return (
        map_batches(
            word_codes,
            count_bigrams,
            "shingle bigint, n bigint, node bigint, size bigint",
        )
        .groupBy("shingle")
        .agg(
            F.sum("n").alias("n"),
            F.min("node").alias("node"),
            F.min("size").alias("size"),
        )
        .where(F.col("n") == 1)
        .groupBy("node")
        .agg((F.count("*") / 2 / (F.min("size") + 1)).alias("edits_per_word"))
        .where(F.col("edits_per_word") > minhash.edits_per_word)
        .select("node")
    )


def _build_remaining_tiles(
    members: DataFrame, minhash: OrderMinHash, tile_words: int
) -> DataFrame:
    """Build tiles covering every pair in a split neighbourhood that could still merge two components.

    A component that spans multiple tiles forms its own *part* and is never compared with itself. All
    other members form a single mixed part. Two parts are paired only if their ranges of similarity to
    the leader are within ``minhash.likeness_gap`` of each other.
    """
    mixed_part_id = -1
    tile_counts = broadcast_step_lookup(
        members.groupBy("leader", "component").agg(_tile_count(tile_words))
    )
    part_id = F.when(F.col("n_tiles") > 1, F.col("component")).otherwise(mixed_part_id)
    members = (
        members.join(tile_counts, ["leader", "component"])
        .withColumn("part", part_id)
        .drop("n_tiles")
    )
    parts = members.groupBy("leader", "part").agg(
        _tile_count(tile_words),
        F.min("likeness").alias("low"),
        F.max("likeness").alias("high"),
    )
    other_parts = parts.toDF(
        "leader", "other_part", "other_tiles", "other_low", "other_high"
    )
    similarity_gap = F.greatest(
        F.col("low") - F.col("other_high"), F.col("other_low") - F.col("high")
    )
    part_pairs = parts.join(other_parts, "leader").where(
        ((F.col("part") != F.col("other_part")) | (F.col("part") == mixed_part_id))
        & (similarity_gap <= minhash.likeness_gap)
    )
    replicated = members.join(part_pairs, ["leader", "part"]).withColumn(
        "other_tile", F.explode(_all_tile_indices("other_tiles"))
    )
    tile_hashes = F.xxhash64("part", _tile_index()), F.xxhash64(
        "other_part", "other_tile"
    )
    return replicated.select(
        "leader",
        F.xxhash64(F.least(*tile_hashes), F.greatest(*tile_hashes)).alias("tile"),
        "node",
        "component",
    )
