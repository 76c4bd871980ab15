import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from factorloom.llm import near_dedup, queries
from factorloom.llm.alignment import within_edit_distance
from factorloom.llm.components import connected_components
from factorloom.llm.near_dedup import drop_near_duplicates, cluster_near_duplicates
from factorloom.llm.order_minhash import OrderMinHash, encode_words
from tests.llm.corpora import (
    make_documents,
    edit_distance,
    apply_random_edits,
    random_words,
    rows_of,
    stored,
)

SYMBOL_LISTS = st.lists(st.integers(0, 2), max_size=14)


def smallest_connected(n_nodes, edges):
    labels = list(range(n_nodes))
    for a, b in edges:
        low, high = sorted((labels[a], labels[b]))
        labels = [low if label == high else label for label in labels]
    return labels


def find_similar_pairs(texts):
    """Return all index pairs with edit similarity >= 0.8, skipping alignment only when word overlap is too low."""
    words = [
        re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())
        for text in texts
    ]
    bags = [
        {
            hash((word, n))
            for word, count in Counter(tokens).items()
            for n in range(count)
        }
        for tokens in words
    ]

    def is_similar(a, b):
        max_length = max(len(words[a]), len(words[b]))
        if not max_length:
            return (texts[a] or "") == (texts[b] or "")
        return (
            5 * len(bags[a] & bags[b]) >= 4 * max_length
            and 5 * edit_distance(words[a], words[b]) <= max_length
        )

    return [pair for pair in combinations(range(len(texts)), 2) if is_similar(*pair)]


def reference_clusters(texts):
    return smallest_connected(len(texts), find_similar_pairs(texts))


@settings(deadline=None, max_examples=400)
@given(
    SYMBOL_LISTS,
    st.lists(st.tuples(SYMBOL_LISTS, st.integers(0, 12)), max_size=4),
    st.integers(0, 150),
)
def test_banded_alignment_matches_full_edit_distance(left, candidates, n_shared):
    left, *rights = (
        side[:3] + [7] * n_shared + side[3:]
        for side in (left, *(right for right, _ in candidates))
    )
    limits = np.array([limit for _, limit in candidates], np.int64)
    actual = within_edit_distance(np.uint32(left), list(map(np.uint32, rights)), limits)
    assert list(actual) == [
        edit_distance(left, right) <= limit for right, limit in zip(rights, limits)
    ]


def test_sketches_match_after_edits_but_not_after_reordering():
    rng = random.Random(2)
    words = random_words(rng, 2000)
    reordered = [
        word for start in range(1900, -1, -100) for word in words[start : start + 100]
    ]
    texts = pa.array(
        map(" ".join, [words, apply_random_edits(rng, words, 15), reordered])
    )
    original, edited, shuffled = OrderMinHash(minima=4, sketches=200).buckets(
        encode_words(texts)
    )
    assert (original == edited).mean() > 0.6 and (original == shuffled).mean() < 0.05


@pytest.mark.parametrize(
    "n_edits, least_recall", [(12, 1.0), (20, 1.0), (40, 0.99), (60, 0.9), (80, 0.7)]
)
def test_edited_copies_share_a_sketch_and_align(n_edits, least_recall):
    rng = random.Random(n_edits)
    minhash = OrderMinHash()
    n_found = 0
    for words in (random_words(rng, 400) for _ in range(200)):
        texts = encode_words(
            pa.array(
                [" ".join(words), " ".join(apply_random_edits(rng, words, n_edits))]
            )
        )
        n_found += np.equal(*minhash.buckets(texts)).any() and list(
            minhash.connect(texts, np.arange(2))
        ) == [0, 0]
    assert n_found >= 200 * least_recall


@pytest.mark.parametrize("links_per_task", [0, 1000])
def test_connected_components_of_path_and_star_graphs(spark, links_per_task):
    edges = (
        [(n, n + 1) for n in range(40)]
        + [(100, n) for n in range(101, 200)]
        + [(300, 300)]
    )
    members = defaultdict(set)
    for row in connected_components(
        spark.createDataFrame(edges, "a long, b long"), links_per_task
    ).collect():
        members[row.component].add(row.node)
    assert sorted(members.values(), key=min) == [set(range(41)), set(range(100, 200))]


@pytest.mark.parametrize("tile_words", [400_000, 2_000])
def test_clusters_match_brute_force_with_and_without_tiling(spark, tile_words):
    rng = random.Random(3)
    original = random_words(rng, 150)
    passage = random_words(rng, 100)
    edit_chain = [random_words(rng, 150)]
    variant = apply_random_edits(rng, original, 45)
    for _ in range(12):
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 12))
    texts = [
        apply_random_edits(rng, rng.choice([original, variant]), rng.randrange(6))
        for _ in range(70)
    ] + edit_chain
    texts += [passage + random_words(rng, rng.randrange(8, 40)) for _ in range(30)]
    texts += [passage + random_words(rng, 150) for _ in range(5)]
    texts += [original[75:] + original[:75], ["ha"] * 100, ["ha"] * 90, ["ha"] * 50]
    texts = [
        *map(" ".join, texts),
        None,
        "",
        "...",
        "!!!",
        "...",
        "Two words",
        "two, WORDS!",
        "two",
    ]
    rng.shuffle(texts)

    result = rows_of(
        cluster_near_duplicates(make_documents(spark, texts), tile_words=tile_words)
    )
    expected = reference_clusters(texts)
    assert [row["class_id"] for row in result] == expected
    assert [row["class_size"] for row in result] == [
        expected.count(cluster_id) for cluster_id in expected
    ]


def test_keeps_one_complete_row_per_cluster(spark):
    rng = random.Random(4)
    first, second, third = (" ".join(random_words(rng, 100)) for _ in range(3))
    texts = [first, first + " more", first, first, second, third]
    ids = [None, 9, 7, 7, 7, None]
    deduplicated_df = drop_near_duplicates(
        make_documents(spark, texts, ids, source=list("abccde"))
    )
    assert set(map(tuple, deduplicated_df.collect())) == {
        (7, first, "c"),
        (7, second, "d"),
        (None, third, "e"),
    }
    assert deduplicated_df.count() == 3


def test_query_has_high_recall_and_no_false_positives(spark, data_dir):
    texts = [
        row["text"]
        for row in sorted(stored(data_dir, "documents"), key=lambda row: row["doc_id"])
    ]
    cluster_ids = [
        row["class_id"] for row in rows_of(queries.near_duplicates(spark, data_dir))
    ]
    edges = find_similar_pairs(texts)
    assert len(set(zip(cluster_ids, smallest_connected(len(texts), edges)))) == len(
        set(cluster_ids)
    )
    same_cluster = [
        cluster_ids[a] == cluster_ids[b] for a, b in edges if texts[a] != texts[b]
    ]
    print(
        f"Grouped {sum(same_cluster)} of {len(same_cluster)} pairs of different texts."
    )
    assert np.mean(same_cluster) >= 0.95 and all(
        cluster_ids[a] == cluster_ids[b] for a, b in edges if texts[a] == texts[b]
    )


def test_bloom_filter_drops_entries_outside_shared_buckets(spark):
    entries = spark.range(-50_000, 50_000).selectExpr(
        "id AS node", "xxhash64(id) AS bucket"
    )
    filtered_df = near_dedup._apply_bloom_filter(
        entries, entries.where("node % 10 = 0").select("bucket")
    )
    nodes = filtered_df.toArrow()["node"].to_pylist()
    assert (
        set(nodes) >= set(range(-50_000, 50_000, 10))
        and len(set(nodes)) == len(nodes) < 10_100
    )
