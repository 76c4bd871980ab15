import re
from collections import Counter
from math import log

import pytest

from factorloom.llm import queries
from factorloom.llm.quality import PRIOR_COUNT, fit_log_ratios, score_quality
from factorloom.sources.tables import read_table
from tests.llm.corpora import make_documents, rows_of, stored

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def reference_rule_counts(text):
    words = re.findall(WORD_PATTERN, text or "")
    lines = [line for line in (text or "").split("\n") if re.search(WORD_PATTERN, line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text or "")),
        "n_dup_lines": sum(line in lines[:i] for i, line in enumerate(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 10
        or 100 * len(repeated_positions) > 20 * len(words),
    }


def test_rule_counts_on_edge_case_texts(spark):
    texts = [
        None,
        "",
        " \n \n",
        "a\nb\na\na \n\n\na",
        "x " * 6,
        "x " * 5,
        "é😀\xa0<b>&\x1c|",
    ]
    texts += ["1 2 3 4 5 " * 2, "1 2 3 4 5"]
    docs = make_documents(spark, texts, partitions=1)
    for row, text in zip(
        rows_of(score_quality(docs, fit_log_ratios(docs, docs.limit(0)))), texts
    ):
        assert reference_rule_counts(text).items() <= row.items() and row["score"] == 0


def test_score_is_mean_log_ratio_of_unigrams_and_bigrams(spark):
    def extract_ngrams(text):
        tokens = re.findall(r"\w+|[^\w\s]+", text)
        return tokens + list(zip(tokens, tokens[1:]))

    texts = ["the cat sat, and the dog sat by the red door"] * 30 + [
        "buy$$$ now$$$ a b c d e f g the"
    ] * 20
    texts.append("the end")
    raw_counts = Counter(sum(map(extract_ngrams, texts), []))
    trusted_counts = Counter(sum(map(extract_ngrams, texts[:20]), []))
    trusted_fraction = trusted_counts.total() / raw_counts.total()
    ratios = {
        ngram: log(
            (trusted_counts[ngram] + PRIOR_COUNT) / (n * trusted_fraction + PRIOR_COUNT)
        )
        for ngram, n in raw_counts.items()
    }

    docs = make_documents(spark, texts)
    log_ratios = fit_log_ratios(
        docs, make_documents(spark, [""] * 23, [*range(20), 0, None, 999])
    )
    result = rows_of(score_quality(docs, log_ratios))
    expected = [
        sum(map(ratios.get, extract_ngrams(text))) / len(extract_ngrams(text))
        for text in texts
    ]
    assert [row["score"] for row in result] == pytest.approx(expected)
    assert [row["kept"] for row in result] == [True] * 30 + [False] * 21
    assert rows_of(score_quality(docs, log_ratios, min_score=result[30]["score"]))[30][
        "kept"
    ]


def test_query_matches_reference_counts_and_filters_low_quality_documents(
    spark, data_dir
):
    result = {
        row["doc_id"]: row for row in rows_of(queries.quality_rules(spark, data_dir))
    }
    for doc in stored(data_dir, "documents"):
        assert (
            reference_rule_counts(doc["text"]).items() <= result[doc["doc_id"]].items()
        )
    confusion = Counter(
        (label["quality"], result[label["doc_id"]]["kept"])
        for label in stored(data_dir, "labels")
    )
    assert (
        confusion[1, True] > 9 * confusion[1, False]
        and confusion[0, False] > 9 * confusion[0, True]
    )


def test_quality_filter_generalizes_to_held_out_documents(spark, data_dir):
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels")
    scored_df = score_quality(
        docs, fit_log_ratios(docs, labels.where("quality = 1 AND doc_id % 2 = 0"))
    )
    held_out_df = scored_df.join(labels.where("doc_id % 2 = 1"), "doc_id")
    confusion = Counter(map(tuple, held_out_df.select("quality", "kept").collect()))
    assert (
        confusion[1, True] > 9 * confusion[1, False]
        and confusion[0, False] > 9 * confusion[0, True]
    ), confusion
