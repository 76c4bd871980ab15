from collections import Counter
from zlib import crc32

import pytest

from factorloom.llm import language, queries
from factorloom.llm.language import fit_profiles, identify_language
from tests.helpers import write_tables
from tests.llm.corpora import make_documents, rows_of, stored


def build_ngram_profile(text, length):
    words = "".join(
        char if char.isalpha() else " " for char in (text or "").lower()
    ).split()
    counts = Counter(
        f" {word} "[start : start + n]
        for word in words
        for n in range(1, 5)
        for start in range(len(word) + 3 - n)
    )
    del counts[" "]
    return dict(
        zip(sorted(counts, key=lambda ngram: (-counts[ngram], ngram)), range(length))
    )


@pytest.mark.parametrize("tokens_per_step", [3, 1000])
def test_matches_reference_out_of_place_distance(spark, monkeypatch, tokens_per_step):
    monkeypatch.setattr(language, "TOKENS_PER_STEP", tokens_per_step)
    samples = {
        "de": "Der schnelle Fuchs springt über den faulen Hund, und die Straße ist leer.",
        "en": "The quick brown fox jumps over the lazy dog, and the street is empty.",
        "ru": "Быстрая лиса прыгает через ленивую собаку。好",
        "twin": "The quick brown fox jumps over the lazy dog, and the street is empty.",
    }
    labelled_df = make_documents(
        spark, [*samples.values(), "no language", None], lang=[*samples, None, "en"]
    )
    texts = [
        "the dog—the fox's 3rd",
        "ÜBER die Straße",
        "лиса",
        "a",
        "ω",
        "12 … 😀",
        "",
        None,
    ]
    result = rows_of(
        identify_language(
            make_documents(spark, texts),
            fit_profiles(labelled_df, length=90),
            document_length=25,
        )
    )

    for row, text in zip(result, texts, strict=True):
        doc_profile = build_ngram_profile(text, 25)
        distances = {
            lang: sum(
                abs(build_ngram_profile(sample, 90).get(ngram, rank + 90) - rank)
                for ngram, rank in doc_profile.items()
            )
            for lang, sample in samples.items()
        }
        best_lang = min(distances, key=distances.get)
        expected = (
            (
                best_lang,
                pytest.approx(1 - distances[best_lang] / (90 * len(doc_profile))),
            )
            if doc_profile
            else ("und", 0)
        )
        assert (row["lang_pred"], row["score"]) == expected


def test_language_is_undetermined_without_profiles(spark):
    docs_df = make_documents(spark, ["some text"], lang=["en"])
    row = identify_language(docs_df, fit_profiles(docs_df.limit(0))).first()
    assert (row.lang_pred, row.score) == ("und", 0)


def test_query_is_accurate_on_held_out_documents(spark, data_dir):
    langs = {doc["doc_id"]: doc["lang"] for doc in stored(data_dir, "documents")}
    held_out = [
        row for row in rows_of(queries.language_id(spark, data_dir)) if row["held_out"]
    ]
    assert (
        sum(row["lang_pred"] == langs[row["doc_id"]] for row in held_out)
        > 0.97 * len(held_out)
        > 0
    )


def test_query_matches_training_profiles_and_ignores_held_out_labels(
    spark, tiny_dir, tmp_path
):
    docs = sorted(stored(tiny_dir, "documents"), key=lambda doc: doc["doc_id"])
    langs = [
        "wrong" if crc32(b"%d" % doc["doc_id"]) % 4 == 2 else doc["lang"]
        for doc in docs
    ]
    table = {
        "doc_id": [doc["doc_id"] for doc in docs],
        "text": [doc["text"] for doc in docs],
        "lang": langs,
    }
    profiles = {
        lang: build_ngram_profile(
            " ".join(
                text for text, label in zip(table["text"], langs) if label == lang
            ),
            1000,
        )
        for lang in sorted(set(langs) - {"wrong"})
    }
    for row, text in zip(
        rows_of(queries.language_id(spark, write_tables(tmp_path, documents=table))),
        table["text"],
    ):
        doc_profile = build_ngram_profile(text, 400).items()
        distances = {
            lang: sum(
                abs(profile.get(ngram, rank + 1000) - rank)
                for ngram, rank in doc_profile
            )
            for lang, profile in profiles.items()
        }
        assert row["lang_pred"] == (
            min(distances, key=distances.get) if doc_profile else "und"
        )
