"""Group the spelling variants in a corpus under their most frequent (canonical) forms."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorloom import cluster
from factorloom.llm.documents import text_or_empty
from factorloom.llm.trie_frontier import find_one_edit_pairs

LATIN_WORD_PATTERN = r"[A-Za-zÀ-ÿ]+"


def extract_word_occurrences(
    docs: DataFrame, pattern: str = LATIN_WORD_PATTERN
) -> DataFrame:
    """Return a (``doc_id``, ``word``) row per ``pattern`` match, lowercasing A-Z. Null or empty text yields no rows."""
    lowercased = F.translate(text_or_empty(), ascii_uppercase, ascii_lowercase)
    return docs.select(
        "doc_id",
        F.explode(F.regexp_extract_all(lowercased, F.lit(pattern), 0)).alias("word"),
    )


def group_variants(
    occurrences: DataFrame,
    min_length: int = 5,
    min_count: int = 3,
    min_frequency_ratio: float = 2,
) -> DataFrame:
    """Map each word to its canonical spelling.

    Returns one row per distinct ``word`` with at least ``min_length`` code points and a count ``n`` of at
    least ``min_count``. ``n_near`` is the number of other such words within edit distance 1. ``form`` and
    ``form_n`` are the most frequent of these neighbours (ties broken by code point order) and its count.
    Both are null unless that count is at least ``min_frequency_ratio`` times ``n``. ``root`` is the last
    word in the chain of ``form`` links, or the word itself if it has no ``form``.

    Null words are ignored, duplicate rows are counted, and there is no maximum word length. Only the
    ``word`` column is read.
    """
    if min_frequency_ratio <= 1:
        raise ValueError("A form must be more frequent than its variants.")
    counts = (
        occurrences.where(F.length("word") >= min_length)
        .groupBy("word")
        .agg(F.count("*").alias("n"))
    )
    words = cluster.checkpoint(counts.where(F.col("n") >= min_count))
    edges = find_one_edit_pairs(words).select(
        F.stack(F.lit(2), "a", "b", "b", "a").alias("word", "near")
    )
    neighbours = (
        edges.join(words.toDF("near", "near_n"), "near")
        .groupBy("word")
        .agg(
            F.count("*").alias("n_near"),
            F.min(F.struct((-F.col("near_n")).alias("rarity"), "near")).alias("best"),
        )
    )
    best_count = -F.col("best.rarity")
    is_variant = best_count >= min_frequency_ratio * F.col("n")
    forms = cluster.checkpoint(
        words.join(neighbours, "word", "left").select(
            "word",
            F.when(is_variant, F.col("best.near")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(is_variant, best_count).alias("form_n"),
        )
    )
    with_roots = forms.join(_roots(forms), "word", "left")
    return with_roots.select(
        "word",
        "form",
        F.coalesce("root", "word").alias("root"),
        "n",
        "n_near",
        "form_n",
    )


def _roots(forms: DataFrame) -> DataFrame:
    """Resolve the ``root`` of each ``word`` that has a form by pointer jumping, doubling the hops per iteration."""
    pointers = forms.where(F.col("form").isNotNull()).select(
        "word", F.col("form").alias("root")
    )
    while True:
        joined = cluster.checkpoint(
            pointers.join(pointers.toDF("root", "beyond"), "root", "left")
        )
        pointers = joined.select("word", F.coalesce("beyond", "root").alias("root"))
        if joined.where(F.col("beyond").isNotNull()).isEmpty():
            return pointers
