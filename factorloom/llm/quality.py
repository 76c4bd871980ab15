"""Document quality filtering with repetition heuristics and a hashed n-gram likelihood ratio.

Two multinomial models over hashed unigrams and bigrams are fitted, one on trusted documents and one on
the full raw corpus (Xie, Santurkar, Ma and Liang, 2023). A document's score is the mean log ratio of
its n-grams, and documents are filtered by a fixed threshold rather than sampled. The corpus is read
twice and only bucket counts are shuffled.
"""

from __future__ import annotations

import re
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factorloom import cluster
from factorloom.llm.documents import (
    with_text_annotations,
    text_or_empty,
    iter_text_slices,
)
from factorloom.llm.words import (
    ALPHANUMERIC_OR_PUNCTUATION,
    TokenizedTexts,
    interval_mask,
    to_utf8_bytes,
    hash_windows,
)
from factorloom.operators.matrices import Batches, map_batches

N_BUCKETS = 1 << 18
PRIOR_COUNT = 10.0
MIN_SCORE = -0.25

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5
SYMBOLS = b"#*$%&|<>"
RULE_COUNT_FIELDS = "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint"


def fit_log_ratios(
    docs: DataFrame,
    trusted_ids: DataFrame,
    n_buckets: int = N_BUCKETS,
    prior_count: float = PRIOR_COUNT,
) -> np.ndarray:
    """Return the log ratio of each bucket's probability in the trusted documents to its probability in all ``docs``.

    ``trusted_ids`` lists the trusted documents by ``doc_id``; null, duplicate and unknown ids are ignored.
    ``prior_count`` is added to both the observed and expected counts, which smooths the ratio of a
    rare bucket towards 1. If there is no trusted text, all log ratios are 0.
    """
    trusted_flags = cluster.broadcast_if_small(
        trusted_ids.select("doc_id").distinct().withColumn("trusted", F.lit(True))
    )
    texts = docs.select("doc_id", text_or_empty().alias("text")).join(
        trusted_flags, "doc_id", "left"
    )
    partial_counts = map_batches(
        texts.select("text", F.col("trusted").isNotNull().alias("trusted")),
        partial(_count_buckets, n_buckets),
        "bucket bigint, raw bigint, trusted bigint",
    )
    totals = partial_counts.groupBy("bucket").agg(
        F.sum("raw").alias("raw"), F.sum("trusted").alias("trusted")
    )
    buckets, raw_counts, trusted_counts = map(
        np.asarray, cluster.collect_bounded(totals, "n-gram buckets", n_buckets).columns
    )
    expected_counts = raw_counts * (trusted_counts.sum() / max(raw_counts.sum(), 1))
    log_ratios = np.zeros(n_buckets)
    log_ratios[buckets] = np.log(
        (trusted_counts + prior_count) / (expected_counts + prior_count)
    )
    return log_ratios


def score_quality(
    docs: DataFrame, log_ratios: np.ndarray, min_score: float = MIN_SCORE
) -> DataFrame:
    """Add the rule counts and the columns ``score``, ``base_failed`` and ``kept``.

    The counts use words split on ASCII whitespace: ``n_words``, ``word_chars`` (code points in words),
    ``n_symbols``, ``n_dup_lines`` (non-blank lines that duplicate an earlier line) and ``n_repeat_words``
    (words in five-word windows that occur more than once). ``base_failed`` flags texts that are too
    short or too repetitive. Other texts are kept if ``score >= min_score``.
    A null or empty text gets 0 for every count and the score, and is not kept.
    """
    ratios_broadcast = docs.sparkSession.sparkContext.broadcast(log_ratios)

    def compute_metrics(texts: pa.Array) -> dict:
        row_indices, buckets = _hash_ngrams(texts, len(ratios_broadcast.value))
        sums = np.bincount(row_indices, ratios_broadcast.value[buckets], len(texts))
        counts = np.bincount(row_indices, minlength=len(texts))
        return _compute_rule_counts(texts) | {"score": sums / np.maximum(counts, 1)}

    scored = with_text_annotations(
        docs, compute_metrics, f"{RULE_COUNT_FIELDS}, score double"
    )
    failed = _fails_rules()
    return scored.withColumns(
        {"base_failed": failed, "kept": ~failed & (F.col("score") >= min_score)}
    )


def _fails_rules() -> Column:
    n_words = F.col("n_words")
    return (n_words < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )


def _hash_ngrams(texts: pa.Array, n_buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and hash bucket of every unigram and bigram.

    Tokens are case-sensitive, and a run of punctuation counts as one token.
    """
    tokens = TokenizedTexts.of(texts, ALPHANUMERIC_OR_PUNCTUATION)
    row_indices = tokens.rows()
    unigrams = tokens.hashes()
    bigram_starts = tokens.window_starts(2)
    hashes = np.concatenate([unigrams, hash_windows(unigrams, 2)[bigram_starts]])
    return np.concatenate([row_indices, row_indices[bigram_starts]]), (
        (hashes >> 32) * n_buckets >> 32
    ).view(np.int64)


def _count_buckets(n_buckets: int, batches: Batches) -> Batches:
    raw_counts, trusted_counts = np.zeros((2, n_buckets), np.int64)
    for batch in iter_text_slices(batches):
        row_indices, buckets = _hash_ngrams(batch["text"], n_buckets)
        raw_counts += np.bincount(buckets, minlength=n_buckets)
        trusted_counts += np.bincount(
            buckets[np.asarray(batch["trusted"])[row_indices]], minlength=n_buckets
        )
    nonempty_buckets = np.flatnonzero(raw_counts)
    yield pa.record_batch(
        {
            "bucket": nonempty_buckets,
            "raw": raw_counts[nonempty_buckets],
            "trusted": trusted_counts[nonempty_buckets],
        }
    )


def _compute_rule_counts(texts: pa.Array) -> dict:
    words = TokenizedTexts.of(texts)
    data, text_offsets = to_utf8_bytes(texts)
    is_symbol = np.isin(np.arange(256), list(SYMBOLS))

    def count_bytes(mask: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(mask), text_offsets))

    return {
        "n_words": words.counts(),
        "word_chars": words.totals(words.ends - words.starts)
        - count_bytes((data & 0xC0) == 0x80),
        "n_symbols": count_bytes(is_symbol.take(data)),
        "n_dup_lines": [_count_duplicate_lines(text) for text in texts.to_pylist()],
        "n_repeat_words": words.totals(_repeated_window_mask(words)),
    }


def _count_duplicate_lines(text: str) -> int:
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return len(lines) - len(set(lines))


def _repeated_window_mask(words: TokenizedTexts) -> np.ndarray:
    """Return a mask of the words in windows that repeat within their text.

    Windows are compared by 64-bit hash, offset by the row index to avoid matches across texts.
    """
    starts = words.window_starts(REPEAT_WINDOW)
    window_hashes = hash_windows(words.hashes(), REPEAT_WINDOW)[starts] + words.rows()[
        starts
    ].view(np.uint64)
    window_ids = pa.array(window_hashes).dictionary_encode().indices.to_numpy()
    repeated_starts = starts[np.bincount(window_ids)[window_ids] > 1]
    return interval_mask(len(words), repeated_starts, repeated_starts + REPEAT_WINDOW)
