"""Tests for secret detection and redaction. All credentials are fake."""

import random
import re
from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from factorloom.llm import queries, trigram_index
from factorloom.llm.secret_scan import RULES, SecretRule, find_secrets, redact_secrets
from factorloom.llm.trigram_index import MATCH_ALL, build_trigram_query
from tests.llm.corpora import make_documents, rows_of, stored

ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
PATTERNS = [rule.pattern for rule in RULES[:9]] + [
    r"a[^b]cd(e|fg*)h{2,5}i?j",
    r"(ab|c){2}d|xyz",
]
REFERENCE_BASE_RULES = (
    SecretRule("assign", ASSIGNMENT_PATTERN, 2, 12),
    SecretRule("access", "AKIA[A-Z0-9]+", 0, 18),
    SecretRule("hex", "[0-9a-f]+", 0, 16),
)
SAMPLES = [
    "PassWord' : \"made.up/value+1=",
    "apikey=" + "0123456789abcdef",
    "token=secret: hidden_by_the_short_match",
    "AKIA" + "X" * 14,
    "AKIA" + "X" * 13,
    "ghp_" + "x" * 36,
    "xoxb-" + "0-" * 6,
    "AIza" + "x" * 35,
    "sk_live_" + "x" * 16,
    "eyJxxxxxxxx.eyJyyyyyyyy.zzzzzzzz",
    "ftp://user:madeup@example.com",
    "-----BEGIN RSA PRIVATE KEY-----\nTUFERSBVUA==\n-----END RSA PRIVATE KEY-----",
    "to\u212aen=kelvin_sign_is_no_k",
]


def reference_scan(text, rules, whole_matches=False):
    matches = [
        (
            match.start(0 if whole_matches else rule.group),
            rule_index,
            match.end(rule.group),
            rule.kind,
        )
        for rule_index, rule in enumerate(rules)
        for match in re.finditer(rule.pattern, text or "", re.ASCII)
        if len(match[rule.group]) >= rule.min_length
    ]
    return [
        {"kind": kind, "start": start, "end": end}
        for start, _, end, kind in sorted(matches)
    ]


def matches_query(text, query):
    if isinstance(query, str):
        return query in text.lower()
    return (all if query[0] == "and" else any)(
        matches_query(text, clause) for clause in query[1]
    )


@pytest.mark.parametrize(
    "pattern, query",
    [
        (r"AKIA[A-Z0-9]+", ("and", ("aki", "kia"))),
        (r"ab[cd]\d+(xyz)+", ("and", (("or", ("abc", "abd")), "xyz"))),
        (r"abc.*|de", MATCH_ALL),
        (r"(abc)?\w", MATCH_ALL),
        (r"[0-9a-f]{16,}", MATCH_ALL),
    ],
)
def test_trigram_query_contains_required_trigrams(pattern, query):
    assert build_trigram_query(pattern) == query


@settings(deadline=None, max_examples=200)
@given(st.data(), st.sampled_from(PATTERNS))
def test_trigram_query_has_no_false_negatives(data, pattern):
    assert matches_query(
        data.draw(st.from_regex(re.compile(pattern, re.ASCII), fullmatch=True)),
        build_trigram_query(pattern),
    )


def test_index_returns_only_texts_with_all_required_trigrams(spark):
    chunk_boundary_text = "." * (trigram_index.CHUNK_BYTES - 2) + "AKIA"
    texts = make_documents(
        spark, ["aki kia", "aki", "kia", "", chunk_boundary_text]
    ).withColumnRenamed("doc_id", "key")
    candidates_df = trigram_index.find_candidates(
        trigram_index.build_postings(texts), {"access": build_trigram_query("AKIA.+")}
    )
    assert sorted(candidates_df.collect()) == [(0, ["access"]), (4, ["access"])]


def test_spans_match_full_scan(spark):
    rng = random.Random(6)
    texts = [
        rng.choice([" ", " é😀İ\n", ""]).join(rng.choices(SAMPLES, k=5))
        for _ in range(60)
    ]
    texts += [*SAMPLES, None, "", " é ".join(SAMPLES[:4] * 700)]
    result = rows_of(find_secrets(make_documents(spark, texts)))
    assert [row["secrets"] for row in result] == [
        reference_scan(text, REFERENCE_BASE_RULES + RULES[3:]) for text in texts
    ]
    assert {secret["kind"] for row in result for secret in row["secrets"]} == {
        rule.kind for rule in RULES
    }


def test_rules_without_trigrams_match_without_index(spark):
    secrets_df = find_secrets(
        make_documents(spark, ["pin 1234"]), [SecretRule("pin", r"\d{4}")]
    )
    assert secrets_df.first().secrets == [("pin", 4, 8)]


def test_redaction_merges_overlapping_secrets(spark):
    hex_digits = "0123456789abcdef"
    texts = [
        f"é😀 token=x{hex_digits}x{hex_digits}x, then {hex_digits}",
        "nothing here",
        None,
    ]
    redacted = [
        row["text"]
        for row in rows_of(redact_secrets(find_secrets(make_documents(spark, texts))))
    ]
    assert redacted == ["é😀 token=[SECRET], then [SECRET]", "nothing here", None]


def test_query_matches_full_scan(spark, data_dir):
    result = {
        row.pop("doc_id"): row for row in rows_of(queries.secret_spans(spark, data_dir))
    }
    for doc in stored(data_dir, "documents"):
        secrets = reference_scan(doc["text"], REFERENCE_BASE_RULES, whole_matches=True)
        spans = ",".join("{kind}:{start}:{end}".format(**secret) for secret in secrets)
        counts = {
            f"n_{rule.kind}": spans.count(rule.kind) for rule in REFERENCE_BASE_RULES
        }
        assert result[doc["doc_id"]] == counts | {
            "base_sha256": sha256(spans.encode()).hexdigest(),
            "spans": spans,
        }


def test_query_assignment_span_includes_keyword_but_min_length_applies_to_value(
    spark, tmp_path
):
    texts = [
        "😀 Token = '0123456789abcdef'",
        "password = too_short",
        "api_key:AKIA" + "X" * 14,
    ]
    make_documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    expected = ["assign:2:27,hex:11:27", "", "assign:0:26,access:8:26"]
    result = rows_of(queries.secret_spans(spark, str(tmp_path)))
    assert [row["spans"] for row in result] == expected
    assert [row["base_sha256"] for row in result] == [
        sha256(spans.encode()).hexdigest() for spans in expected
    ]
