import os
import sys
import unicodedata
from collections import Counter
from hashlib import sha256

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from factorloom.llm import byte_pairs, queries
from factorloom.llm.byte_pairs import (
    SPLIT_PATTERN,
    BytePairEncoder,
    decode_tokens,
    encode_texts,
)
from factorloom.llm.perfect_hash import PerfectHash
from tests.llm.corpora import make_documents, rows_of, stored

SINGLE_BYTE_VOCAB = {bytes([value]): value for value in range(256)}


@pytest.fixture(scope="module")
def vocabulary(spark):
    return byte_pairs.read_vocabulary(
        spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    )


@pytest.fixture(scope="module")
def public_encoder(vocabulary):
    return tiktoken.Encoding(
        "plain", pat_str=SPLIT_PATTERN, mergeable_ranks=vocabulary, special_tokens={}
    )


@pytest.fixture(scope="module")
def encode(vocabulary):
    encoder = BytePairEncoder.of(vocabulary)
    return lambda texts: encoder.encode(pa.array(texts, pa.string())).to_pylist()


@pytest.mark.parametrize("size", [1, 2, 65, 50_256])
def test_hash_is_perfect_and_minimal(vocabulary, size):
    keys = pa.array(list(vocabulary)[:size])
    perfect_hash = PerfectHash.of(keys)
    assert sorted(perfect_hash.numbers(keys)) == list(range(size))
    assert set(
        perfect_hash.numbers(pa.array([b"foreign %d" % n for n in range(1000)]))
    ) <= set(range(size))


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.text(
            st.sampled_from("aaeht s'dl1.\n\t\r\x00\x1c\x85\xa0　é漢😀²"), max_size=60
        ),
        max_size=4,
    )
)
def test_token_ids_match_tiktoken(encode, public_encoder, texts):
    assert encode(texts) == list(map(public_encoder.encode_ordinary, texts))


def test_splitting_matches_tiktoken_for_all_assigned_characters(encode, public_encoder):
    assigned_chars = (
        c
        for c in map(chr, range(sys.maxunicode + 1))
        if unicodedata.category(c) not in ("Cn", "Cs", "Co")
    )
    text = "".join(
        f"{character}'s {character}\n\n{character}" for character in assigned_chars
    )
    assert encode([text]) == [public_encoder.encode_ordinary(text)]


def test_exact_pre_token_match_takes_precedence_over_merges(monkeypatch):
    monkeypatch.setattr(byte_pairs, "MAX_REMEMBERED", 1)
    encoder = BytePairEncoder.of(SINGLE_BYTE_VOCAB | {b"abc": 300, b"aa": 301})
    assert encoder.encode(pa.array(["abc", "abcd", "aaa"])).to_pylist() == [
        [300],
        [*b"abcd"],
        [301, *b"a"],
    ]
    assert len(encoder.remembered) == 1


def test_rejects_incomplete_vocabulary():
    with pytest.raises(ValueError, match="single bytes"):
        BytePairEncoder.of({b"a": 0})


def test_round_trip_handles_long_and_null_texts(spark, vocabulary, public_encoder):
    texts = [
        None,
        "",
        "<|endoftext|>",
        "ab" * 10_000,
        "word\n" * 30_000,
        "z" * 300_000,
        " " * 300_000 + "x",
    ]
    result = rows_of(
        decode_tokens(
            encode_texts(make_documents(spark, texts), vocabulary), vocabulary
        )
    )
    assert [row["decoded"].decode() for row in result] == [text or "" for text in texts]
    assert [row["token_ids"] for row in result[:5]] == [
        public_encoder.encode_ordinary(t or "") for t in texts[:5]
    ]


def test_unknown_ids_decode_to_null(spark):
    tokens_df = spark.createDataFrame(
        [([195],), ([],), (None,), ([1, 256],), ([-1],), ([None],)],
        "token_ids array<int>",
    )
    decoded = [
        row.decoded
        for row in decode_tokens(tokens_df.coalesce(1), SINGLE_BYTE_VOCAB).collect()
    ]
    assert decoded == [b"\xc3", b"", *[None] * 4]


def test_query_matches_tiktoken(spark, data_dir, public_encoder):
    def build_expected_row(row):
        text = row["text"] or ""
        ids = public_encoder.encode_ordinary(text)
        return (
            row["doc_id"],
            len(ids),
            *(
                sha256(part.encode()).hexdigest()
                for part in (" ".join(map(str, ids)), text)
            ),
        )

    actual = Counter(
        map(tuple, queries.byte_pair_round_trip(spark, data_dir).collect())
    )
    assert actual == Counter(map(build_expected_row, stored(data_dir, "documents")))
