import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from factorloom.llm import queries, queries_sql
from factorloom.llm.fm_index import FMIndex
from factorloom.llm.substring_dedup import ShardingConfig, remove_duplicate_substrings
from factorloom.llm.words import lengths_to_offsets
from tests.helpers import assert_same_rows, run_sql
from tests.llm.corpora import make_documents, apply_random_edits, random_words, rows_of


def split(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def reference_substring_dedup(ids, texts, window):
    """Yield the document ID, original word count and retained words for each document."""
    ranks = [float("inf") if doc_id is None else doc_id for doc_id in ids]
    min_ranks = {}
    ngrams_by_doc = [
        [tuple(words[i : i + window]) for i in range(len(words) - window + 1)]
        for words in map(split, texts)
    ]
    for rank, ngrams in zip(ranks, ngrams_by_doc):
        for ngram in ngrams:
            min_ranks[ngram] = min(rank, min_ranks.get(ngram, rank))
    for doc_id, rank, ngrams, words in zip(
        ids, ranks, ngrams_by_doc, map(split, texts)
    ):
        removed = {
            i + offset
            for i, ngram in enumerate(ngrams)
            if min_ranks[ngram] < rank
            for offset in range(window)
        }
        yield doc_id, len(words), tuple(
            word for i, word in enumerate(words) if i not in removed
        )


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(
            st.integers(0, 3), st.lists(st.integers(1, 5), min_size=1, max_size=40)
        ),
        min_size=1,
    ),
    st.integers(1, 6),
)
def test_matching_statistics_equal_longest_matches_in_earlier_documents(
    sequences, max_length
):
    def longest_match_length(doc_id, suffix):
        earlier_text = b"\0".join(
            bytes(other) for other_id, other in sequences if other_id < doc_id
        )
        return max(
            n
            for n in range(min(max_length, len(suffix)) + 1)
            if bytes(suffix[:n]) in earlier_text
        )

    shard = (
        np.concatenate([symbols for _, symbols in sequences]),
        lengths_to_offsets([len(symbols) for _, symbols in sequences]),
        np.array([doc_id for doc_id, _ in sequences]),
    )
    expected = [
        longest_match_length(doc_id, symbols[i:])
        for doc_id, symbols in sequences
        for i in range(len(symbols))
    ]
    assert list(FMIndex(*shard).matching_statistics(*shard, max_length)) == expected


@pytest.mark.parametrize(
    "window, sharding",
    [
        (13, ShardingConfig()),
        (13, ShardingConfig(block_bytes=3000, shard_words=900, popular=3, crowded=12)),
        (
            13,
            ShardingConfig(
                block_bytes=3000, shard_words=900, popular=3, crowded=12, fan_in=3
            ),
        ),
        (2, ShardingConfig()),
    ],
)
def test_matches_brute_force_across_sharding_configs(spark, window, sharding):
    rng = random.Random(1)
    passage = random_words(rng, 60)
    original = random_words(rng, 300)
    texts = [
        random_words(rng, rng.randrange(30))
        + passage[rng.randrange(20) :]
        + random_words(rng, 9)
        for _ in range(40)
    ]
    texts += [apply_random_edits(rng, original, rng.randrange(12)) for _ in range(10)]
    texts += [random_words(rng, 200, vocabulary=2) for _ in range(8)] + [
        ["é"] * n for n in (12, 13, 400, 13)
    ]
    texts = [rng.choice([" ", "\n", " \t\r"]).join(words) for words in texts] + [
        None,
        "",
        " \n",
        "a\xa0b \x1c c",
    ]
    ids = [rng.choice([None, -5, *range(50)]) for _ in texts]
    ids, texts = ids + ids[:5], texts + texts[:5]

    result = rows_of(
        remove_duplicate_substrings(make_documents(spark, texts, ids), window, sharding)
    )
    assert all(
        row["n_removed"] == row["n_words"] - len(split(row["text"])) for row in result
    )
    actual = Counter(
        (row["doc_id"], row["n_words"], tuple(split(row["text"]))) for row in result
    )
    assert actual == Counter(reference_substring_dedup(ids, texts, window))


def test_reports_original_offsets_and_preserves_surrounding_whitespace(spark):
    first, second = rows_of(
        remove_duplicate_substrings(
            make_documents(spark, ["a b c", "Ünï 😀\na  b\tc\nend"]), window=3
        )
    )
    assert (first["text"], first["removed"]) == ("a b c", [])
    assert (second["text"], second["removed"]) == (
        "Ünï 😀\n\nend",
        [{"start": 6, "end": 12}],
    )


def test_query_matches_reference_sql(spark, data_dir):
    assert_same_rows(
        queries.substring_dedup(spark, data_dir),
        run_sql(data_dir, queries_sql.SUBSTRING_DEDUP),
    )
