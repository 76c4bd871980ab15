"""Benchmark contamination detection using an Aho-Corasick automaton.

The automaton indexes the normalised benchmark items as non-overlapping pieces of half a window. Every
window contains a complete piece, so no match is missed and the automaton is no larger than the benchmark.
Each task scans the normalised documents once, verifies the candidate windows around each hit, and maps
the matches back to offsets in the original text. Documents are never shuffled.
"""

from __future__ import annotations

import math
from collections import defaultdict
from functools import partial

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorloom import cluster
from factorloom.llm.documents import (
    SPANS_TYPE,
    with_text_annotations,
    text_or_empty,
    iter_text_slices,
    unique_column_name,
)
from factorloom.llm.words import (
    ALPHANUMERIC,
    TokenizedTexts,
    interval_mask,
    concat_ranges,
    lengths_to_offsets,
    to_utf8_bytes,
)
from factorloom.operators.matrices import Batches, map_batches

MAX_AUTOMATON_BYTES = 256 << 20
# Estimated memory per window, including its share of the automaton: a fixed overhead plus a cost per byte of text.
OVERHEAD_BYTES_PER_WINDOW = 256
AUTOMATON_BYTES_PER_TEXT_BYTE = 6


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    min_hit_percent: int = 5,
    max_automaton_bytes: int = MAX_AUTOMATON_BYTES,
) -> DataFrame:
    """Add the ``n_words``, ``n_hit``, ``hit_spans``, ``item_ids`` and ``contaminated`` columns.

    ``benchmark`` has ``item_id`` and ``text`` columns; a question and its answer may be rows sharing an id.
    Words are runs of digits, lowercased ASCII letters and non-ASCII characters. An item's windows are
    its n-grams of ``window`` words, or the whole item if it is shorter. A document word is a hit if it
    lies within any occurrence of a window. ``hit_spans`` gives the code point offsets of the hits in the
    original text, and ``item_ids`` lists the matched items, sorted as strings. A document is contaminated
    if it has at least one hit and at least ``min_hit_percent`` percent of its words are hits.

    Null texts have no words. Items with a null id produce hits but are omitted from ``item_ids``. If the
    automaton would exceed ``max_automaton_bytes`` of memory (about 350,000 benchmark words by default),
    the benchmark is sharded and the documents are scanned once per shard, with identical results.
    """
    if window < 1:
        raise ValueError("A window needs at least one word.")
    items = benchmark.select(
        F.col("item_id").cast("string"), text_or_empty().alias("text")
    )
    windows = map_batches(
        items,
        partial(_extract_windows, window),
        "item_id string, words string, piece string, reach bigint",
    )
    windows = cluster.checkpoint(windows)
    estimated_bytes = windows.agg(
        F.sum(
            OVERHEAD_BYTES_PER_WINDOW
            + AUTOMATON_BYTES_PER_TEXT_BYTE * F.octet_length("words").cast("bigint")
        )
    ).first()[0]
    n_shards = math.ceil((estimated_bytes or 1) / max_automaton_bytes)

    hit_words = unique_column_name(docs, "hit_words")
    schema_ddl = f"n_words bigint, n_hit bigint, hit_spans {SPANS_TYPE}, item_ids array<string>, {hit_words} array<bigint>"
    for shard in range(n_shards):
        shard_windows = windows.where(
            F.pmod(F.xxhash64("item_id", "piece"), F.lit(n_shards)) == shard
        ).distinct()
        automaton_bc = docs.sparkSession.sparkContext.broadcast(
            _build_automaton(cluster.collect_bounded(shard_windows, "windows"))
        )
        scan = partial(_scan_documents, automaton_bc, hit_words)
        if shard == 0:
            docs = with_text_annotations(docs, scan, schema_ddl)
        else:
            docs = with_text_annotations(
                cluster.checkpoint(docs),
                scan,
                schema_ddl,
                also_reads=[hit_words, "item_ids"],
            )
    n_hit = F.col("n_hit")
    is_contaminated = (n_hit > 0) & (100 * n_hit >= min_hit_percent * F.col("n_words"))
    return docs.drop(hit_words).withColumn("contaminated", is_contaminated)


def _tokenize_normalised(texts: pa.Array) -> TokenizedTexts:
    """Lowercase and tokenize ``texts``. Only ASCII is lowercased, so byte offsets still match the original."""
    return TokenizedTexts.of(pc.ascii_lower(texts), ALPHANUMERIC)


def _extract_windows(window: int, batches: Batches) -> Batches:
    """Yield each window with its first complete ``piece``, which ends ``reach`` words after the window starts."""
    words_per_piece = (window + 1) // 2
    for items in iter_text_slices(batches):
        words = _tokenize_normalised(items["text"])
        sizes = np.minimum(words.counts(), window)
        starts = concat_ranges(
            words.bounds[:-1], (words.counts() - sizes + 1) * (sizes > 0)
        )
        rows = words.rows()[starts]
        piece_offsets = (words.bounds[rows] - starts) % words_per_piece
        piece_sizes = np.minimum(sizes[rows], words_per_piece)
        yield pa.record_batch(
            {
                "item_id": items["item_id"].take(rows),
                "words": words.phrases(starts, sizes[rows]),
                "piece": words.phrases(starts + piece_offsets, piece_sizes),
                "reach": piece_offsets + piece_sizes,
            }
        )


def _build_automaton(
    windows: pa.Table,
) -> tuple[ahocorasick.Automaton, dict[str, list[str | None]]]:
    """Return the automaton and a mapping from window text to item ids.

    Keys are space-padded pieces with one character per byte. Values are the ``(reach, size)`` pairs of their windows.
    """
    extents_by_piece = defaultdict(set)
    items_by_window = defaultdict(list)
    for item_id, words, piece, reach in zip(*windows.to_pydict().values()):
        extents_by_piece[piece].add((reach, words.count(" ") + 1))
        items_by_window[words].append(item_id)
    automaton = ahocorasick.Automaton()
    for piece, extents in extents_by_piece.items():
        automaton.add_word(f" {piece} ".encode().decode("latin-1"), tuple(extents))
    automaton.make_automaton()
    return automaton, dict(items_by_window)


def _find_candidate_windows(
    automaton: ahocorasick.Automaton, words: TokenizedTexts
) -> np.ndarray:
    """Return the row index, first word index and size of each candidate window around an automaton match."""
    normalised, text_offsets = to_utf8_bytes(
        words.phrases(words.bounds[:-1], words.counts())
    )
    space_offsets = lengths_to_offsets(words.ends - words.starts + 1)
    matches = []
    for row in range(len(words.texts) if len(automaton) else 0):
        text = (
            normalised[text_offsets[row] : text_offsets[row + 1]]
            .tobytes()
            .decode("latin-1")
        )
        matches += [
            (row, position, *extent)
            for position, extents in automaton.iter(f" {text} ")
            for extent in extents
        ]
    rows, positions, reaches, sizes = np.array(matches, np.int64).reshape(-1, 4).T
    starts = (
        np.searchsorted(space_offsets, space_offsets[words.bounds[rows]] + positions)
        - reaches
    )
    in_bounds = (starts >= words.bounds[rows]) & (
        starts + sizes <= words.bounds[rows + 1]
    )
    return np.array([rows, starts, sizes])[:, in_bounds]


def _scan_documents(
    benchmark: Broadcast,
    hit_words: str,
    texts: pa.Array,
    earlier_words: pa.Array | None = None,
    earlier_items: pa.Array | None = None,
) -> dict:
    """Scan a slice of documents against one benchmark shard, merging in the hits from earlier shards."""
    (automaton, items_by_window), words = benchmark.value, _tokenize_normalised(texts)
    rows, starts, sizes = _find_candidate_windows(automaton, words)
    matched_items = [
        items_by_window.get(phrase, ())
        for phrase in words.phrases(starts, sizes).to_pylist()
    ]
    items_by_doc = [
        set(ids)
        for ids in (
            [()] * len(texts) if earlier_items is None else earlier_items.to_pylist()
        )
    ]
    for row, item_ids in zip(rows, matched_items):
        items_by_doc[row].update(item_ids)

    confirmed = np.flatnonzero([len(item_ids) for item_ids in matched_items])
    is_hit = interval_mask(len(words), starts[confirmed], (starts + sizes)[confirmed])
    if earlier_words is not None:
        doc_offsets = np.repeat(words.bounds[:-1], pc.list_value_length(earlier_words))
        is_hit[doc_offsets + pc.list_flatten(earlier_words).to_numpy()] = True
    n_hit = words.totals(is_hit)
    hit_indices = np.flatnonzero(is_hit) - np.repeat(words.bounds[:-1], n_hit)
    return {
        "n_words": words.counts(),
        "n_hit": n_hit,
        "hit_spans": words.spans(is_hit),
        "item_ids": [sorted(ids - {None}) for ids in items_by_doc],
        hit_words: pa.ListArray.from_arrays(
            lengths_to_offsets(n_hit).astype(np.int32), hit_indices
        ),
    }
