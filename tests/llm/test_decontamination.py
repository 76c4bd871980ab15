import random
import re

import pytest

from factorloom.llm import queries, queries_sql
from factorloom.llm.decontamination import find_contamination
from tests.helpers import assert_same_rows, run_sql
from tests.llm.corpora import make_documents, apply_random_edits, random_words, rows_of

ITEM_SCHEMA = "item_id long, text string"


def split(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def reference_contamination(text, items):
    words = split(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item in items:
        item = split(item)
        ngram_size = min(13, len(item))
        ngrams = [
            item[start : start + ngram_size]
            for start in range(len(item) - ngram_size + 1)
            if item
        ]
        for start in range(len(words)):
            if words[start : start + ngram_size] in ngrams:
                hit_positions.update(range(start, start + ngram_size))
                matched_ids.add(item_id)
    return {
        "n_words": len(words),
        "n_hit": len(hit_positions),
        "item_ids": sorted(map(str, matched_ids - {None})),
        "contaminated": bool(hit_positions) and 20 * len(hit_positions) >= len(words),
    }


@pytest.mark.parametrize("max_automaton_bytes", [1 << 20, 20_000])
def test_matches_reference_with_single_or_multiple_automata(spark, max_automaton_bytes):
    rng = random.Random(5)
    long_items = [random_words(rng, 30) for _ in range(3)]
    items = [*zip((9, 10, 10), map(" ".join, long_items)), (2, "Éa, b!"), (3, "b")]
    items += [(None, "no id"), (4, "?"), (5, None)]
    texts = [
        random_words(rng, rng.randrange(500))
        + apply_random_edits(rng, item, 1)
        + long_items[0][:13]
        for item in long_items * 4
    ]
    texts = [rng.choice([" ", ", ", "\n"]).join(words).upper() for words in texts]
    texts += [
        None,
        "",
        "?",
        "Éa b b",
        "éa bb",
        "No ID",
        "b " + "x " * 19,
        "b " + "x " * 20,
        "Éa",
        "b",
    ]

    benchmark_df = spark.createDataFrame(items * 2, ITEM_SCHEMA)
    result = rows_of(
        find_contamination(
            make_documents(spark, texts),
            benchmark_df,
            max_automaton_bytes=max_automaton_bytes,
        )
    )
    for row, text in zip(result, texts, strict=True):
        assert reference_contamination(text, items).items() <= row.items()
        assert (
            sum(
                len(split(text[span["start"] : span["end"]]))
                for span in row["hit_spans"]
            )
            == row["n_hit"]
        )


def test_span_offsets_refer_to_original_text(spark):
    text = "Ünï 😀 -- WHAT is\n two+two?! Then: what is two, two"
    result_df = find_contamination(
        make_documents(spark, [text]),
        spark.createDataFrame([(1, "What is two + two?")], ITEM_SCHEMA),
    )
    assert [text[start:end] for start, end in result_df.first().hit_spans] == [
        "WHAT is\n two+two",
        "what is two, two",
    ]


def test_empty_benchmark_produces_no_matches(spark):
    row = find_contamination(
        make_documents(spark, ["a b"]), spark.createDataFrame([], ITEM_SCHEMA)
    ).first()
    assert (row.n_words, row.n_hit, row.item_ids, row.contaminated) == (2, 0, [], False)


def test_query_matches_reference_sql(spark, data_dir):
    expected = run_sql(data_dir, queries_sql.BENCHMARK_CONTAMINATION)
    assert expected["contaminated"].any()
    assert_same_rows(queries.benchmark_contamination(spark, data_dir), expected)
