"""Language identification by rank-order profiles (Cavnar and Trenkle, 1994).

A profile lists the most frequent character n-grams of lower-cased words, each padded with a space on
both sides. A document is assigned the language whose profile is closest to its own by out-of-place
distance: the sum, over its n-grams, of the absolute difference between document rank and language rank.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from factorloom import cluster
from factorloom.llm.documents import (
    with_text_annotations,
    text_or_empty,
    iter_text_slices,
)
from factorloom.llm.words import (
    LETTERS_OR_NON_ASCII,
    TokenizedTexts,
    concat_ranges,
    runs,
    to_utf8_bytes,
)
from factorloom.operators.matrices import Batches, map_batches

UNDETERMINED = "und"
MAX_BUFFERED_COUNTS = 500_000
TOKENS_PER_STEP = 500_000


@dataclass(frozen=True)
class LanguageProfiles:
    """``ranks[g, l]`` is the zero-based rank of ``ngrams[g]`` in ``languages[l]``, or -1 if not in that profile."""

    max_n: int
    length: int
    languages: list[str]
    ngrams: pa.Array
    ranks: np.ndarray


def fit_profiles(
    labelled_docs: DataFrame, max_n: int = 4, length: int = 1000
) -> LanguageProfiles:
    """Build a profile per ``lang`` from its ``length`` most frequent n-grams of up to ``max_n`` characters.

    All texts with a language are counted, including duplicates. Frequency ties are broken in code
    point order. Counts are pre-aggregated in each task before the shuffle by language and n-gram.
    """
    texts = labelled_docs.select(
        F.col("lang").cast("string"), text_or_empty().alias("text")
    ).dropna()
    counts = map_batches(
        texts,
        partial(_count_ngrams_by_language, max_n),
        "lang string, ngram string, n bigint",
    )
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "ngram"))
    ranked = (
        counts.groupBy("lang", "ngram")
        .agg(F.sum("n").alias("n"))
        .withColumn("place", rank)
    )
    top = cluster.collect_bounded(
        ranked.where(F.col("place") <= length), "profile entries"
    ).sort_by("lang")
    languages, ngrams = (
        top[name].combine_chunks().dictionary_encode() for name in ("lang", "ngram")
    )
    ranks = np.full(
        (len(ngrams.dictionary), len(languages.dictionary)),
        -1,
        np.min_scalar_type(-length - 1),
    )
    ranks[ngrams.indices.to_numpy(), languages.indices.to_numpy()] = (
        top["place"].to_numpy() - 1
    )
    return LanguageProfiles(
        max_n, length, languages.dictionary.to_pylist(), ngrams.dictionary, ranks
    )


def identify_language(
    docs: DataFrame, profiles: LanguageProfiles, document_length: int = 400
) -> DataFrame:
    """Add ``lang_pred`` and ``score``, which is one minus the distance divided by the maximum possible distance.

    The ``document_length`` most frequent n-grams of the whole text are compared. An n-gram missing from
    a profile gets the maximum penalty, the profile length. Ties go to the first language in code point
    order. The result is ``und`` with score 0 if the text is null or has no letters, or if ``profiles``
    contains no languages.
    """
    broadcast_profiles = docs.sparkSession.sparkContext.broadcast(vars(profiles))

    def predict_batch(texts: pa.Array) -> dict:
        model = LanguageProfiles(**broadcast_profiles.value)
        ngrams, rows, ngram_ids, counts = _count_ngrams(
            texts, np.arange(len(texts)), model.max_n
        )
        rows, ngram_ids, ranks = _top_ngrams(rows, ngram_ids, counts, document_length)
        vocab_ids = (
            pc.index_in(ngrams, model.ngrams).fill_null(-1).to_numpy()[ngram_ids]
        )
        ngrams_per_doc = np.bincount(rows, minlength=len(texts))
        rows, ranks, vocab_ids = (
            values[vocab_ids >= 0] for values in (rows, ranks, vocab_ids)
        )

        similarity = np.zeros((len(model.languages) + 1, len(texts)))
        for language_index, language_ranks in enumerate(model.ranks.T):
            profile_ranks = language_ranks[vocab_ids]
            ngram_scores = np.maximum(
                model.length - np.abs(profile_ranks - ranks), 0
            ) * (profile_ranks >= 0)
            similarity[language_index] = np.bincount(rows, ngram_scores, len(texts))
        return {
            "lang_pred": pa.array([*model.languages, UNDETERMINED]).take(
                np.where(ngrams_per_doc > 0, similarity.argmax(0), len(model.languages))
            ),
            "score": similarity.max(0) / np.maximum(ngrams_per_doc * model.length, 1),
        }

    return with_text_annotations(docs, predict_batch, "lang_pred string, score double")


def _extract_ngrams(
    tokens: pa.Array, max_n: int
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return ``(ngrams, ngram_ids, offsets)``, where ``ngrams`` are the sorted distinct letter n-grams of ``tokens``.

    The n-gram IDs of token ``i`` are ``ngram_ids[offsets[i]:offsets[i + 1]]``.
    """
    data, token_offsets = to_utf8_bytes(
        pc.binary_join_element_wise(" ", pc.utf8_lower(tokens), " ", "")
    )
    token_offsets = np.searchsorted(
        np.flatnonzero((data & 0xC0) != 0x80), token_offsets
    )
    characters = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<U1")
    is_letter = np.strings.isalpha(characters)
    code_points = np.where(is_letter, characters, " ").view(np.uint32)

    # Extend each n-gram by one character per iteration, stopping at the space that ends its word.
    ngram_ids = np.full((len(code_points), max_n), -1, np.int32)
    vocabs = []
    starts = np.flatnonzero(is_letter[:-1] | is_letter[1:])
    codes = 0
    for n in range(1, max_n + 1):
        encoded = pa.array(
            np.int64(codes) << 21 | code_points[starts + n - 1]
        ).dictionary_encode()
        codes = encoded.indices.to_numpy()
        ngram_ids[starts, n - 1] = codes + sum(map(len, vocabs))
        start_by_code = np.empty(len(encoded.dictionary), np.int64)
        start_by_code[codes] = starts
        vocabs.append(
            code_points[start_by_code[:, None] + np.arange(n)].view(f"<U{n}").ravel()
        )
        can_extend = is_letter[starts + n - 1] | (n == 1)
        starts = starts[can_extend]
        codes = codes[can_extend]
    ngram_ids[~is_letter, 0] = -1

    ngrams = pa.array(np.concatenate(vocabs), pa.string())
    order = pc.sort_indices(ngrams).to_numpy()
    valid = np.flatnonzero(ngram_ids.ravel() >= 0)
    return (
        ngrams.take(order),
        np.argsort(order)[ngram_ids.ravel()[valid]],
        np.searchsorted(valid, token_offsets * max_n),
    )


def _count_ngrams(
    texts: pa.Array, group_ids: np.ndarray, max_n: int
) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted n-grams of ``texts``, then group IDs, n-gram IDs and counts, ordered by group and n-gram.

    N-grams are extracted once per distinct token, not once per occurrence. Very long texts are counted in chunks.
    """
    tokens = TokenizedTexts.of(texts, LETTERS_OR_NON_ASCII)
    encoded = tokens.flat.dictionary_encode()
    ngrams, ngram_ids, offsets = _extract_ngrams(encoded.dictionary, max_n)
    id_bits = len(ngrams).bit_length()
    key_type = np.uint32 if len(texts) << id_bits < 1 << 32 else np.uint64
    ngram_ids, group_keys = ngram_ids.astype(key_type), np.repeat(
        group_ids.astype(key_type) << id_bits, tokens.counts()
    )

    def count_chunk(chunk: slice) -> tuple[np.ndarray, np.ndarray]:
        token_ids = encoded.indices[chunk].to_numpy()
        sizes = np.diff(offsets)[token_ids]
        keys = np.sort(
            np.repeat(group_keys[chunk], sizes)
            | ngram_ids[concat_ranges(offsets[token_ids], sizes)]
        )
        starts, ends = runs(keys)
        return keys[starts].astype(np.int64), ends - starts

    partials = [
        count_chunk(slice(start, start + TOKENS_PER_STEP))
        for start in range(0, len(tokens) + 1, TOKENS_PER_STEP)
    ]
    keys, counts = map(np.concatenate, zip(*partials))
    if len(partials) > 1:
        keys, inverse = np.unique(keys, return_inverse=True)
        counts = np.bincount(inverse, counts).astype(np.int64)
    return ngrams, keys >> id_bits, keys & ((1 << id_bits) - 1), counts


def _top_ngrams(
    rows: np.ndarray, ngram_ids: np.ndarray, counts: np.ndarray, length: int
) -> tuple[np.ndarray, ...]:
    """Return the row, n-gram ID and rank of each row's ``length`` most frequent n-grams. Ties keep input order."""
    order = np.argsort((rows << 32) - counts, kind="stable")
    starts, ends = runs(rows)
    sizes = np.minimum(ends - starts, length)
    indices = concat_ranges(starts, sizes)
    return rows[indices], ngram_ids[order[indices]], indices - np.repeat(starts, sizes)


def _count_ngrams_by_language(max_n: int, batches: Batches) -> Batches:
    def merge_counts(tables: list[pa.Table]) -> Batches:
        totals = (
            pa.concat_tables(tables)
            .group_by(["lang", "ngram"], use_threads=False)
            .aggregate([("n", "sum")])
        )
        return totals.rename_columns(["lang", "ngram", "n"]).to_batches()

    buffer = []
    for rows in iter_text_slices(batches):
        languages = rows["lang"].dictionary_encode()
        ngrams, lang_ids, ngram_ids, counts = _count_ngrams(
            rows["text"], languages.indices.to_numpy(), max_n
        )
        buffer.append(
            pa.table(
                {
                    "lang": languages.dictionary.take(lang_ids),
                    "ngram": ngrams.take(ngram_ids),
                    "n": counts,
                }
            )
        )
        if sum(map(len, buffer)) > MAX_BUFFERED_COUNTS:
            yield from merge_counts(buffer)
            buffer = []
    if buffer:
        yield from merge_counts(buffer)
