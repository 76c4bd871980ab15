import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from factorloom.llm import queries
from factorloom.llm.spelling import group_variants, extract_word_occurrences
from factorloom.llm.trie_frontier import find_one_edit_pairs
from tests.llm.corpora import make_documents, edit_distance, stored


def tokenize_words(text):
    return [
        token.encode().lower().decode()
        for token in re.findall("[A-Za-zÀ-ÿ]+", text or "")
    ]


def reference_spelling_rows(occurrences):
    """Compute the expected rows by enumerating every single-character deletion and wildcard of each word."""
    counts = {
        word: n for word, n in Counter(occurrences).items() if len(word) >= 5 and n >= 3
    }
    words_by_pattern = defaultdict(list)
    neighbours = defaultdict(set)
    for word in counts:
        for i in range(len(word)):
            words_by_pattern[word[:i], word[i + 1 :]].append(word)
    for (prefix, suffix), words in words_by_pattern.items():
        for a, b in combinations(
            words + [prefix + suffix] * (prefix + suffix in counts), 2
        ):
            neighbours[a].add(b)
            neighbours[b].add(a)
    top_neighbour = {
        word: min(others, key=lambda other: (-counts[other], other))
        for word, others in neighbours.items()
    }
    parents = {
        word: other
        for word, other in top_neighbour.items()
        if counts[other] >= 2 * counts[word]
    }

    def find_root(word):
        return find_root(parents[word]) if word in parents else word

    return sorted(
        (
            w,
            parents.get(w),
            find_root(w),
            n,
            len(neighbours[w]),
            counts.get(parents.get(w)),
        )
        for w, n in counts.items()
    )


@pytest.mark.parametrize("shared_levels", [1, 100])
def test_one_edit_pairs_match_brute_force(spark, shared_levels):
    rng = random.Random(5)
    words = sorted(
        {"".join(rng.choices("aab<😀", k=rng.randrange(7))) for _ in range(400)}
    )
    pairs = find_one_edit_pairs(
        spark.createDataFrame(zip(words), "word string"), shared_levels
    )
    expected = [
        (a, b)
        for a, b in combinations(words, 2)
        if edit_distance(list(a), list(b)) == 1
    ]
    assert sorted(map(tuple, pairs.collect())) == expected


def test_job_count_is_bounded_for_long_words_and_prefix_chains(spark, count_jobs):
    long_word = "ab" * 50_000
    prefix_chain = ["n" + "o" * size for size in range(1, 400)]
    words = spark.createDataFrame(
        zip([long_word, long_word + "c", "c" + long_word[1:], *prefix_chain]),
        "word string",
    )
    pairs, n_jobs = count_jobs(
        lambda: sorted(
            map(tuple, find_one_edit_pairs(words, shared_levels=4).collect())
        )
    )
    assert pairs == [
        (long_word, long_word + "c"),
        (long_word, "c" + long_word[1:]),
        *zip(prefix_chain, prefix_chain[1:]),
    ]
    assert n_jobs < 60


def test_group_variants_resolves_preferred_spellings_ties_and_roots(spark):
    # The misspellings are synthetic.
    counts = {
        "Colour": 24,
        "color": 12,
        "colar": 6,
        "solar": 3,
        "coloúr": 24,
        "colxr": 2,
        "colo": 50,
        "ÉCOLE": 3,
    }
    docs = make_documents(
        spark,
        [None, "", *(f"{word}, 1" * n for word, n in counts.items()), "coloxr " * 13],
    )
    assert sorted(
        map(tuple, group_variants(extract_word_occurrences(docs)).collect())
    ) == [
        ("colar", "color", "colour", 6, 2, 12),
        ("color", "colour", "colour", 12, 4, 24),
        ("colour", None, "colour", 24, 3, None),
        ("coloxr", None, "coloxr", 13, 3, None),
        ("coloúr", None, "coloúr", 24, 3, None),
        ("solar", "colar", "colour", 3, 1, 6),
        ("École", None, "École", 3, 0, None),
    ]


def test_query_matches_brute_force(spark, data_dir):
    expected = reference_spelling_rows(
        word
        for row in stored(data_dir, "documents")
        for word in tokenize_words(row["text"])
    )
    assert (
        sorted(map(tuple, queries.spelling_variants(spark, data_dir).collect()))
        == expected
    )
