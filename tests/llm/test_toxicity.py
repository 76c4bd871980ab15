"""Tests for toxicity scoring. The "toxic" texts are synthetic, with nonsense words in place of insults."""

import random
import re
from collections import Counter
from zlib import crc32

import numpy as np
import pandas as pd
import pytest

from factorloom.llm import queries, toxicity
from factorloom.llm.block_max import (
    WEIGHT_SCALE,
    PostingBlock,
    SparseVectors,
    find_nearest_neighbours,
)
from factorloom.llm.toxicity import ToxicitySettings, fit_toxicity, score_toxicity
from tests.helpers import write_tables
from tests.llm.corpora import (
    make_documents,
    apply_random_edits,
    random_words,
    rows_of,
    stored,
)

LABEL_SCHEMA = "doc_id long, toxic int"
INSULTS = ["blarg", "snerk", "grümp", "zonk", "fribble"]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(7)
    n_insults = [3, 0, 0, 0, 0] * 120
    return [
        " ".join(
            random_words(rng, rng.randrange(20, 300), 500) + rng.choices(INSULTS, k=n)
        )
        for n in n_insults
    ]


def to_sparse_vectors(matrix):
    rows, terms = matrix.nonzero()
    return SparseVectors(
        rows.searchsorted(np.arange(len(matrix) + 1)), terms, matrix[rows, terms]
    )


def get_toxic_markers(docs, labels):
    return {
        word
        for row in rows_of(score_toxicity(docs, fit_toxicity(docs, labels)))
        for word in row["markers"]
    }


@pytest.mark.parametrize("k", [1, 4, 5000])
def test_index_finds_exact_nearest_neighbours_and_prunes_blocks(k, monkeypatch):
    rng = np.random.default_rng(8)
    original_products = PostingBlock.products
    block_results = []
    vectors = rng.integers(1, 3, (3040, 60)) * (
        rng.random((3040, 60)) < 0.5 / np.arange(1, 61)
    )
    vectors = np.rint(
        WEIGHT_SCALE
        * vectors
        / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)
    ).astype(np.int64)
    examples = vectors[np.lexsort(vectors[:3000].T > 0)]
    query_vectors = vectors[3000:]
    blocks = [
        PostingBlock.of(start, to_sparse_vectors(examples[start : start + 50]))
        for start in range(0, 3000, 50)
    ]
    monkeypatch.setattr(
        PostingBlock,
        "products",
        lambda *args: block_results.append(original_products(*args))
        or block_results[-1],
    )
    for vector, neighbours, cosines in zip(
        query_vectors,
        *find_nearest_neighbours(blocks, to_sparse_vectors(query_vectors), k),
    ):
        dot_products = examples @ vector
        expected = np.argsort(-dot_products, kind="stable")[
            : min(k, np.count_nonzero(dot_products))
        ]
        assert list(neighbours[neighbours >= 0]) == list(expected)
        np.testing.assert_allclose(
            cosines[neighbours >= 0], dot_products[expected] / WEIGHT_SCALE**2
        )
    assert k == 5000 or sum(map(len, block_results)) < 0.8 * len(query_vectors) * len(
        blocks
    )


def test_neighbours_cosines_and_scores_match_dense_tfidf_search(
    spark, texts, monkeypatch
):
    monkeypatch.setattr(toxicity, "BLOCK_EXAMPLES", 64)
    texts = [*texts, "Blarg, w1: never seen!", "w1 w2 never seen"]
    docs = make_documents(spark, texts)
    labels = spark.createDataFrame(
        [(n, int(n % 5 == 0)) for n in range(400)], LABEL_SCHEMA
    )
    model = fit_toxicity(docs, labels)

    counts = pd.DataFrame(Counter(re.findall(r"\w+", text.lower())) for text in texts)
    doc_frequencies = counts.count().where(counts[:400].count() > 0, 1)
    idf = 1 + np.log((1 + len(texts)) / (1 + doc_frequencies))
    vectors = (
        ((1 + np.log(counts)) * idf * np.where(counts.columns.isin(INSULTS), 20, 1))
        .fillna(0)
        .to_numpy()
    )
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    for row, cosines in zip(
        rows_of(score_toxicity(docs, model)), vectors @ vectors[:400].T, strict=True
    ):
        nearest = np.argsort(-cosines)[:40]
        vote = np.average(
            nearest % 5 == 0, weights=cosines[nearest] / (1.05 - cosines[nearest])
        )
        assert [neighbour["doc_id"] for neighbour in row["neighbours"]] == list(
            nearest[:3]
        )
        assert [
            neighbour["cosine"] for neighbour in row["neighbours"]
        ] == pytest.approx(cosines[nearest[:3]], abs=1e-7)
        assert row["score"] == pytest.approx(
            1 / (1 + np.exp(-model.curve @ [1, vote])), abs=1e-6
        )


def test_learns_every_word_in_large_toxic_vocabulary(spark):
    rng = random.Random(12)
    insults = [f"bad{i}" for i in range(3000)]
    train_insults = [
        shuffled[i : i + 4]
        for shuffled in (rng.sample(insults, 3000) for _ in range(8))
        for i in range(0, 3000, 4)
    ]
    insults_by_doc = (
        train_insults + [[]] * 9000 + [[word] for word in insults] + [[]] * 500
    )
    docs = make_documents(
        spark,
        [" ".join(random_words(rng, 20, 2000) + words) for words in insults_by_doc],
    )
    model = fit_toxicity(
        docs,
        spark.createDataFrame(
            [(n, int(n < 6000)) for n in range(15_000)], LABEL_SCHEMA
        ),
    )
    held_out = rows_of(score_toxicity(docs.where("doc_id >= 15000"), model))
    assert [row["predicted"] for row in held_out] == [1] * 3000 + [0] * 500


def test_unseen_texts_get_calibrated_scores_markers_and_neighbours(spark, texts):
    labels = [(n, int(n % 5 == 0)) for n in range(400)] + [
        (0, 0),
        (401, None),
        (None, 1),
        (9999, 1),
    ]
    docs = make_documents(spark, [*texts, None, "", texts[500].upper()])
    result = rows_of(
        score_toxicity(
            docs, fit_toxicity(docs, spark.createDataFrame(labels, LABEL_SCHEMA))
        )
    )

    assert [row["predicted"] for row in result[400:]] == [
        int(n % 5 == 0) for n in range(400, 600)
    ] + [0, 0, 1]
    assert np.mean([row["score"] for row in result[400:600]]) == pytest.approx(
        0.2, abs=0.02
    )
    toxic_row = result[500]
    assert toxic_row["score"] == result[-1]["score"]
    assert set(toxic_row["markers"]) == set(INSULTS) & set(texts[500].split())
    assert all(
        n["doc_id"] < 400 and n["doc_id"] % 5 == 0 and n["toxic"] == 1
        for n in toxic_row["neighbours"]
    )


def test_near_duplicate_toxic_texts_do_not_create_false_markers(spark, texts):
    rng = random.Random(11)
    near_duplicates = [
        " ".join(apply_random_edits(rng, max(texts[::5], key=len).split(), 2))
        for _ in range(100)
    ]
    labels = spark.createDataFrame(
        [(n, int(n % 5 == 0 or n >= 600)) for n in range(700)], LABEL_SCHEMA
    )
    assert get_toxic_markers(
        make_documents(spark, texts + near_duplicates), labels
    ) == set(INSULTS)


def test_rare_word_is_marker_unless_common_in_non_toxic_examples(spark, texts):
    doc_ids_by_word = {
        "quux": range(0, 25, 5),
        "meh": [*range(0, 200, 5), *range(1, 150, 5)],
    }
    augmented_texts = [
        " ".join(
            [text, *(word for word in doc_ids_by_word if n in doc_ids_by_word[word])]
        )
        for n, text in enumerate(texts)
    ]
    labels = spark.createDataFrame(
        [(n, int(n % 5 == 0)) for n in range(600)], LABEL_SCHEMA
    )
    assert {"quux", "meh"} & get_toxic_markers(
        make_documents(spark, augmented_texts), labels
    ) == {"quux"}


def test_max_examples_is_enforced_and_single_class_gives_constant_score(spark, texts):
    docs = make_documents(spark, texts)
    labels = spark.createDataFrame([(n, 0) for n in range(600)], LABEL_SCHEMA)
    model = fit_toxicity(docs, labels, ToxicitySettings(max_examples=48))
    assert len(model.doc_ids) == 48
    assert [
        row["score"] for row in rows_of(score_toxicity(docs, model))
    ] == pytest.approx([1 / 50] * 600)


def test_query_precision_and_recall_on_held_out_documents(spark, data_dir):
    result = {
        row["doc_id"]: row for row in rows_of(queries.toxicity_scores(spark, data_dir))
    }
    held_out = [
        label
        for label in stored(data_dir, "labels")
        if result[label["doc_id"]]["held_out"]
    ]
    flagged_labels = [
        label["toxic"] for label in held_out if result[label["doc_id"]]["predicted"]
    ]
    assert np.mean(flagged_labels) > 0.9 and sum(flagged_labels) > 0.7 * sum(
        label["toxic"] for label in held_out
    )


def test_held_out_labels_do_not_leak_into_scores(spark, texts, tmp_path):
    def compute_scores(name, flipped_ids):
        labels = {
            "doc_id": range(600),
            "toxic": [int((n % 5 == 0) != (n in flipped_ids)) for n in range(600)],
        }
        table_dir = write_tables(
            tmp_path / name,
            documents={"doc_id": range(600), "text": texts},
            labels=labels,
        )
        return rows_of(queries.toxicity_scores(spark, table_dir))

    assert compute_scores("given", set()) == compute_scores(
        "flipped", {n for n in range(600) if crc32(b"%d" % n) % 3 == 1}
    )
