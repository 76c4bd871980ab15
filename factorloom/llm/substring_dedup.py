"""Exact substring deduplication across documents, using one FM-index per shard.

Querying every shard with every document would be quadratic, so the text is partitioned by content:

1. Each window of words has an *anchor*: its minimizer, the n-gram with the smallest hash. Identical
   windows have the same anchor, and adjacent windows usually share one.
2. Spark counts the anchors. Windows whose anchor occurs only once are pruned. Every other anchor gets a
   shard key (the ``home`` column), shared by all its occurrences and mostly constant along a copied passage.
3. Runs of windows (*segments*) are shuffled by shard key and grouped into shards of bounded size. Each
   shard is indexed and queried against its own index to find the intervals whose matching statistics
   reach the window length.
4. The intervals are joined back to the documents and removed from the text.

Hashes are used only for routing; matching compares the actual words. Documents stay in compressed blocks
of bounded size throughout, and copies of a passage are reduced to the earliest before they reach a shard.
Only repeats with the same id, as in a very large self-repeating document, accumulate in a single shard.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from factorloom import cluster
from factorloom.llm.documents import (
    SLICE_BYTES,
    SPANS_TYPE,
    text_or_empty,
    iter_text_slices,
)
from factorloom.llm.fm_index import FMIndex
from factorloom.llm.words import (
    TokenizedTexts,
    interval_mask,
    from_utf8_bytes,
    concat_ranges,
    lengths_to_offsets,
    runs,
    mix64,
    to_utf8_bytes,
    hash_windows,
)
from factorloom.operators.matrices import Batches, map_batches

WORDS_PER_SHARD_KEY = 512
WINDOWS_PER_SEGMENT = 50
SEGMENTS_PER_STEP = 4096
INTERVAL_FIELDS = "block bigint, start int, end int"
SEGMENT_FIELDS = (
    f"home bigint, popular boolean, doc_id bigint, {INTERVAL_FIELDS}, words string"
)


@dataclass(frozen=True)
class ShardingConfig:
    """Partitioning and skew-handling settings. They do not affect the result.

    An anchor with more than ``popular`` occurrences is hot and gets its own shard key. Above ``crowded``
    occurrences, each of its distinct windows gets its own key. A task receives rows for any one anchor or
    window from at most about ``fan_in`` blocks.
    """

    block_bytes: int = SLICE_BYTES
    shard_words: int = 500_000
    popular: int = 256
    crowded: int = 10_000
    fan_in: int = 50_000

    def __post_init__(self) -> None:
        if self.fan_in < 2:
            raise ValueError("A task must be allowed to combine at least two blocks.")


def remove_duplicate_substrings(
    docs: DataFrame, window: int = 13, sharding: ShardingConfig = ShardingConfig()
) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and compared without normalization, and windows are matched against
    the original input. Returns one row per input row: ``doc_id``, the remaining ``text``, ``n_words``,
    ``n_removed`` and ``removed``, the removed spans as code point offsets into the original text. Only
    ``doc_id`` and ``text`` are read.

    Null text is returned as an empty string. Repeats within a document, or between rows with the same id,
    do not count as duplicates. A null id is treated as the largest id.
    """
    if window < 1:
        raise ValueError("A window needs at least one word.")
    texts = docs.select(F.col("doc_id").cast("bigint"), text_or_empty().alias("text"))
    serialized = map_batches(
        texts, partial(_serialize_blocks, sharding.block_bytes), "documents binary"
    )
    blocks = cluster.checkpoint(
        serialized.withColumn("block", F.monotonically_increasing_id())
    )
    n_blocks = blocks.count()
    routed = blocks.join(
        _route_anchors(blocks, n_blocks, window, sharding).hint("merge"),
        "block",
        "left",
    )
    segments = map_batches(routed, partial(_extract_segments, window), SEGMENT_FIELDS)
    partitioned = (
        _deduplicate_hot_segments(segments, n_blocks, sharding.fan_in)
        .repartition("home")
        .sortWithinPartitions("home")
    )
    intervals = map_batches(
        partitioned,
        partial(_search_shards, window, sharding.shard_words),
        INTERVAL_FIELDS,
    )
    intervals_by_block = intervals.groupBy("block").agg(
        F.collect_list(F.struct("start", "end")).alias("cuts")
    )
    return map_batches(
        blocks.join(intervals_by_block.hint("merge"), "block", "left"),
        _remove_intervals,
        f"doc_id bigint, text string, n_words bigint, n_removed bigint, removed {SPANS_TYPE}",
    )


def _route_anchors(
    blocks: DataFrame, n_blocks: int, window: int, sharding: ShardingConfig
) -> DataFrame:
    """Return the shard keys of each block's repeated anchors.

    An anchor has one row per block that contains it. With few blocks, a window function avoids the second
    shuffle that a skew join needs.
    """
    anchors = map_batches(
        blocks,
        partial(_count_anchors, window),
        "anchor bigint, block bigint, home int, n int",
    )
    agg_exprs = {"total": F.sum("n"), "home": F.min("home")}
    if n_blocks <= sharding.fan_in:
        with_totals = anchors.withColumns(
            {
                name: expr.over(Window.partitionBy("anchor"))
                for name, expr in agg_exprs.items()
            }
        )
    else:
        totals = anchors.groupBy("anchor").agg(
            *(expr.alias(name) for name, expr in agg_exprs.items())
        )
        with_totals = anchors.select("anchor", "block").join(
            cluster.prepare_for_skew_join(totals.where("total > 1")), "anchor"
        )
    is_hot = F.col("total") > sharding.popular
    split_by_window = F.col("total") > sharding.crowded
    route = F.struct(
        "anchor",
        F.when(is_hot, F.hash("anchor")).otherwise(F.col("home")).alias("home"),
        is_hot.alias("popular"),
        split_by_window.alias("crowded"),
    )
    return (
        with_totals.where(F.col("total") > 1)
        .groupBy("block")
        .agg(F.collect_list(route).alias("routes"))
    )


def _deduplicate_hot_segments(
    segments: DataFrame, n_blocks: int, fan_in: int
) -> DataFrame:
    """Tree-reduce identical hot segments to the earliest, using fewer salts per level until one task can hold a key."""
    for level in reversed(range(1, math.ceil(math.log(max(n_blocks, 1), fan_in)))):
        salt = F.when(
            F.col("popular"), F.pmod(F.xxhash64("block"), F.lit(fan_in**level))
        )
        partitioned = segments.repartition("home", salt).sortWithinPartitions(
            "words", "doc_id"
        )
        segments = map_batches(partitioned, _mark_duplicate_segments, SEGMENT_FIELDS)
    return segments


def _mark_duplicate_segments(batches: Batches) -> Batches:
    """Mark duplicate hot segments by nulling their ``words``. The input must be sorted by ``words`` and ``doc_id``."""
    last_original = []
    for batch in batches:
        originals, duplicates = _split_duplicate_segments(
            pa.concat_tables([*last_original, pa.table(batch).drop_null()])
        )
        marked = duplicates.select(["block", "start", "end"]).append_column(
            "home", pc.add(duplicates["block"], duplicates["start"])
        )
        output_tables = [
            originals[sum(map(len, last_original)) :],
            marked,
            pa.table(batch.filter(batch["words"].is_null())),
        ]
        yield from pa.concat_tables(
            output_tables, promote_options="default"
        ).to_batches()
        last_original = [originals[-1:]]


def _serialize_blocks(block_bytes: int, batches: Batches) -> Batches:
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    for rows in iter_text_slices(batches, block_bytes):
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, rows.schema, options=options) as writer:
            writer.write_batch(rows)
        yield pa.record_batch({"documents": [sink.getvalue().to_pybytes()]})


def _deserialize_blocks(
    batches: Batches,
) -> Iterator[tuple[pa.RecordBatch, pa.Array, TokenizedTexts]]:
    """Yield each block's row, document ids and tokenized texts."""
    for batch in batches:
        for row_index, payload in enumerate(batch["documents"]):
            rows = pa.ipc.open_stream(payload.as_buffer()).read_next_batch()
            yield batch.slice(row_index, 1), rows["doc_id"], TokenizedTexts.of(
                rows["text"]
            )


def _fields(struct_lists: pa.Array) -> list[np.ndarray]:
    return [
        field.to_numpy(zero_copy_only=False)
        for field in pc.list_flatten(struct_lists).flatten()
    ]


def _anchor_length(window: int) -> int:
    return (window + 1) // 2


def _find_anchor_runs(
    words: TokenizedTexts, hashes: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the anchor, first window and window count of each run of consecutive windows that share an anchor."""
    starts = words.window_starts(window)
    ngram_hashes = hash_windows(hashes, _anchor_length(window))
    n_windows = max(len(words) - window + 1, 0)
    shifted = (
        ngram_hashes[shift : shift + n_windows]
        for shift in range(window - _anchor_length(window) + 1)
    )
    anchors = reduce(np.minimum, shifted)[starts].view(np.int64)
    run_starts, run_ends = runs(anchors, starts - np.arange(len(starts)))
    return anchors[run_starts], starts[run_starts], run_ends - run_starts


def _count_anchors(window: int, batches: Batches) -> Batches:
    """Count each block's anchors and assign candidate shard keys, one per ``WORDS_PER_SHARD_KEY`` words of text."""
    for row, _, words in _deserialize_blocks(batches):
        anchors, starts, lengths = _find_anchor_runs(words, words.hashes(), window)
        unique_anchors, anchor_ids = np.unique(anchors, return_inverse=True)
        first_offsets = np.full(len(unique_anchors), len(words))
        np.minimum.at(first_offsets, anchor_ids, starts)
        # Repetitive text can produce a long run with a single anchor, so count such a run as multiple occurrences.
        counts = np.bincount(anchor_ids, np.ceil(lengths / window)).astype(np.int32)
        block_ids = np.full(len(unique_anchors), row["block"][0].as_py())
        shard_keys = mix64(
            mix64(block_ids.view(np.uint64))
            + (first_offsets // WORDS_PER_SHARD_KEY).view(np.uint64)
        )
        anchor_counts = pa.record_batch(
            {
                "anchor": unique_anchors,
                "block": block_ids,
                "home": shard_keys.astype(np.int32),
                "n": counts,
            }
        )
        yield anchor_counts.take(anchor_ids[first_offsets[anchor_ids] == starts])


def _extract_segments(window: int, batches: Batches) -> Batches:
    """Yield the runs of windows with repeated anchors as segments, each with its words and shard key."""
    for row, doc_ids, words in _deserialize_blocks(batches):
        repeated_anchors, shard_keys, is_hot, split_by_window = _fields(row["routes"])
        hashes = words.hashes()
        anchors, starts, lengths = _find_anchor_runs(words, hashes, window)
        route_idx = (
            pc.index_in(anchors, pa.array(repeated_anchors)).fill_null(-1).to_numpy()
        )
        lengths = lengths * (route_idx >= 0)
        starts = concat_ranges(starts, lengths)
        route_idx = np.repeat(route_idx, lengths)
        shard_keys = np.where(
            split_by_window[route_idx],
            hash_windows(hashes, window)[starts].view(np.int64),
            shard_keys[route_idx],
        )

        first_idx, end_idx = runs(shard_keys, starts - np.arange(len(starts)))
        run_starts = np.repeat(starts[first_idx], end_idx - first_idx)
        first_idx, end_idx = runs(
            run_starts, (starts - run_starts) // WINDOWS_PER_SEGMENT
        )
        starts = starts[first_idx]
        sizes = end_idx - first_idx + window - 1
        segments = pa.table(
            {
                "home": shard_keys[first_idx],
                "popular": is_hot[route_idx[first_idx]],
                "doc_id": doc_ids.fill_null(np.iinfo(np.int64).max).take(
                    words.rows()[starts]
                ),
                "block": np.full(len(starts), row["block"][0].as_py()),
                "start": starts.astype(np.int32),
                "end": (starts + sizes).astype(np.int32),
                "words": words.phrases(starts, sizes),
            }
        )
        originals, duplicates = _split_duplicate_segments(segments)
        # Known duplicates only need joining back to their block, so merge them, drop the words and use any shard key.
        first_idx, last_idx = words.stretches(
            interval_mask(
                len(words), duplicates["start"].to_numpy(), duplicates["end"].to_numpy()
            )
        )
        block_ids = np.full(len(first_idx), row["block"][0].as_py())
        marked = {
            "home": block_ids + first_idx,
            "block": block_ids,
            "start": np.int32(first_idx),
            "end": np.int32(last_idx + 1),
        }
        yield from pa.concat_tables(
            [originals, pa.table(marked)], promote_options="default"
        ).to_batches()


def _split_duplicate_segments(segments: pa.Table) -> tuple[pa.Table, pa.Table]:
    """Split off the hot segments that duplicate one from an earlier document, so that they are indexed only once."""
    text_ids = segments["words"].combine_chunks().dictionary_encode().indices.to_numpy()
    doc_ids = segments["doc_id"].to_numpy()
    min_doc_ids = np.full(len(segments), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, text_ids, doc_ids)
    is_duplicate = segments["popular"].to_numpy() & (doc_ids > min_doc_ids[text_ids])
    return segments.filter(~is_duplicate), segments.filter(is_duplicate)


def _search_shards(window: int, shard_words: int, batches: Batches) -> Batches:
    """Group segments sorted by shard key into shards, never splitting a key, and search each shard for duplicates."""
    buffered = []
    for batch in batches:
        for segments in map(pa.table, pa.table(batch).to_batches(SEGMENTS_PER_STEP)):
            originals, duplicates = _split_duplicate_segments(
                pa.concat_tables([*buffered, segments.drop_null()])
            )
            for known_duplicates in (
                duplicates,
                segments.filter(segments["words"].is_null()),
            ):
                yield from known_duplicates.select(
                    ["block", "start", "end"]
                ).to_batches()
            shard_keys, starts, ends = (
                originals[name].to_numpy() for name in ("home", "start", "end")
            )
            n_complete = np.count_nonzero(shard_keys != shard_keys[-1:])
            if (ends - starts)[:n_complete].sum() >= shard_words:
                yield _find_duplicate_intervals(originals[:n_complete], window)
                originals = originals[n_complete:]
            buffered = [originals] if len(originals) else []
    yield from (_find_duplicate_intervals(remaining, window) for remaining in buffered)


def _find_duplicate_intervals(segments: pa.Table, window: int) -> pa.RecordBatch:
    """Return the intervals in a shard's segments that match an earlier document for at least ``window`` words."""
    words = TokenizedTexts.of(segments["words"].combine_chunks())
    symbols = words.flat.dictionary_encode().indices.to_numpy() + 1
    doc_ranks = np.unique(segments["doc_id"].to_numpy(), return_inverse=True)[1].astype(
        np.min_scalar_type(len(segments))
    )
    index = FMIndex(symbols, words.bounds, doc_ranks)
    first_idx, last_idx = words.stretches(
        index.matching_statistics(symbols, words.bounds, doc_ranks, window) == window
    )
    rows = words.rows()[first_idx]
    offsets = segments["start"].to_numpy()[rows] - words.bounds[rows]
    starts = (first_idx + offsets).astype(np.int32)
    ends = (last_idx + window + offsets).astype(np.int32)
    return pa.record_batch(
        {"block": segments["block"].to_numpy()[rows], "start": starts, "end": ends}
    )


def _remove_intervals(batches: Batches) -> Batches:
    for row, doc_ids, words in _deserialize_blocks(batches):
        is_removed = interval_mask(len(words), *_fields(row["cuts"]))
        first_idx, last_idx = words.stretches(is_removed)
        text_bytes, text_offsets = to_utf8_bytes(words.texts)
        starts = words.starts[first_idx]
        ends = words.ends[last_idx]
        remaining_bytes = np.concatenate(
            np.split(text_bytes, np.column_stack([starts, ends]).ravel())[::2]
        )
        bytes_removed_before = lengths_to_offsets(ends - starts)[
            np.searchsorted(first_idx, words.bounds)
        ]
        yield pa.record_batch(
            {
                "doc_id": doc_ids,
                "text": from_utf8_bytes(
                    remaining_bytes, text_offsets - bytes_removed_before
                ),
                "n_words": words.counts(),
                "n_removed": words.totals(is_removed),
                "removed": words.spans(is_removed),
            }
        )
