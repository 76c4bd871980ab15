"""Secret detection and redaction using only built-in DataFrame functions.

Each rule's regex is compiled to a trigram query. A trigram index selects the candidate documents, and
the regex runs only on those candidates. A rule with no required trigrams, such as a run of hex digits,
falls back to scanning every document.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factorloom import cluster
from factorloom.llm import trigram_index
from factorloom.llm.documents import bind_once, text_or_empty, unique_column_name

PREFIX_SUM_BLOCK_SIZE = 64


@dataclass(frozen=True)
class SecretRule:
    """A regex rule that reports capture ``group`` of ``pattern`` if it has at least ``min_length`` characters.

    The group must end where the match ends. With ``whole_match``, the reported span also includes the part
    of the match before the group. Patterns must use regex syntax supported by both Java and Python.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    whole_match: bool = False


BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{14,}"),
    SecretRule("hex", r"[0-9a-f]{16,}"),
)

# Match a private key through its END line. For a truncated key, match the header and base64 lines after BEGIN,
# which may be quoted, commented out, or JSON-escaped.
_KEY_BEGIN = r"-----BEGIN [A-Z0-9 ]{0,20}PRIVATE KEY[A-Z ]{0,10}-----"
_TO_KEY_END = r"(?:(?!-----)[\s\S])*+-----END [A-Z0-9 ]{1,40}-----"
_KEY_LINE_SEPARATOR = r"""(?:[\s"',+#*>]|\\++[nr]?)*+"""
_KEY_LINE = r"(?:Proc-Type|DEK-Info|Version|Comment): [^\r\n\\]*+|[A-Za-z0-9+/=]{16,}+|[A-Za-z0-9+/=]++(?! ?\w)"

# Published formats of common credentials.
RULES = (
    *BASE_RULES,
    SecretRule(
        "private_key",
        f"{_KEY_BEGIN}(?:{_TO_KEY_END}|(?:{_KEY_LINE_SEPARATOR}(?:{_KEY_LINE}))*+)",
    ),
    SecretRule("github_token", r"\bgh[oprsu]_[A-Za-z0-9]{36,}"),
    SecretRule("slack_token", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("google_key", r"\bAIza[A-Za-z0-9_-]{35}"),
    SecretRule("stripe_key", r"\b[rs]k_live_[A-Za-z0-9]{16,}"),
    SecretRule("jwt", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    SecretRule("url_password", r"://[^\s:/@]+:([^\s/@]+)(?=@)", 1, 4),
)


def find_secrets(docs: DataFrame, rules: Sequence[SecretRule] = RULES) -> DataFrame:
    """Add a ``secrets`` array of ``kind``, ``start`` and exclusive ``end``, as zero-based code point offsets.

    Matches of a single rule are leftmost and non-overlapping; matches of different rules may overlap.
    Results are sorted by start offset, with ties broken by rule order. Null or empty text has no matches.
    """
    if not rules or len({rule.kind for rule in rules}) < len(rules):
        raise ValueError("Give at least one rule, and each its own kind.")
    queries = {
        rule.kind: trigram_index.build_trigram_query(rule.pattern) for rule in rules
    }
    indexed_queries = {
        kind: query
        for kind, query in queries.items()
        if query != trigram_index.MATCH_ALL
    }

    # A hash collision on the join key only adds false-positive candidates, which the regex then rejects.
    join_key = F.xxhash64("doc_id", "text")
    text = text_or_empty()
    index = trigram_index.build_postings(
        docs.select(join_key.alias("key"), text.alias("text"))
    )
    key_col = unique_column_name(docs, "candidate")
    kinds_col = unique_column_name(docs, "possible_kinds")
    candidates = cluster.broadcast_if_small(
        trigram_index.find_candidates(index, indexed_queries).toDF(key_col, kinds_col),
        extra_bytes=16 * F.size(kinds_col)
        + F.octet_length(F.array_join(kinds_col, "")),
    )

    def match_rule(rule_index: int, rule: SecretRule) -> Column:
        may_match = (
            F.array_contains(kinds_col, rule.kind)
            if rule.kind in indexed_queries
            else text.rlike(rule.pattern)
        )
        return F.when(may_match, _find_rule_matches(text, rule, rule_index)).otherwise(
            F.array()
        )

    matches = F.sort_array(
        F.concat(
            *(match_rule(rule_index, rule) for rule_index, rule in enumerate(rules))
        )
    )
    secrets = F.transform(
        matches,
        lambda match: F.struct(
            *(match[name].alias(name) for name in ("kind", "start", "end"))
        ),
    )
    return (
        docs.join(candidates, join_key == F.col(key_col), "left")
        .withColumn("secrets", secrets)
        .drop(key_col, kinds_col)
    )


def redact_secrets(scanned_docs: DataFrame, placeholder: str = "[SECRET]") -> DataFrame:
    """Replace the spans detected by :func:`find_secrets` in ``text`` with ``placeholder``.

    Overlapping spans are merged into one placeholder. Null text and text without secrets are unchanged.
    The offsets in ``secrets`` still refer to the original text.
    """
    starts = F.sort_array(F.col("secrets.start"))
    ends = F.sort_array(F.col("secrets.end"))
    characters = F.split(text_or_empty(), "")

    def extract_gaps(chars: Column) -> Column:
        # With starts and ends sorted independently, the text to keep runs from each end to the next start.
        def slice_gap(end: Column, start: Column) -> Column:
            return F.when(
                end <= start, F.array_join(F.slice(chars, end + 1, start - end), "")
            )

        return F.zip_with(
            F.array_prepend(ends, 0), F.array_append(starts, F.size(chars)), slice_gap
        )

    redacted = F.array_join(bind_once(characters, extract_gaps), placeholder)
    return scanned_docs.withColumn(
        "text", F.when(F.size("secrets") > 0, redacted).otherwise(F.col("text"))
    )


def _find_rule_matches(text: Column, rule: SecretRule, rule_index: int) -> Column:
    """Return the spans in ``text`` that match ``rule``.

    Spark does not expose match offsets, so they are computed as prefix sums of the gap and match lengths.
    """
    pattern = F.lit(rule.pattern)
    gaps = F.split(text, rule.pattern, -1)

    def to_offsets(end: Column, match: Column) -> Column:
        return F.struct((end - F.length(match)).alias("start"), end.alias("end"))

    def compute_offsets(matches: Column) -> Column:
        steps = F.zip_with(
            gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
        )
        return F.zip_with(
            bind_once(F.array_compact(steps), _prefix_sums), matches, to_offsets
        )

    def build_span(match: Column, secret: Column) -> Column:
        start = match["start"] if rule.whole_match else match["end"] - F.length(secret)
        fields = {
            "start": start,
            "position": F.lit(rule_index),
            "end": match["end"],
            "kind": F.lit(rule.kind),
        }
        return F.when(
            F.length(secret) >= rule.min_length,
            F.struct(*(v.alias(k) for k, v in fields.items())),
        )

    offsets = bind_once(F.regexp_extract_all(text, pattern, 0), compute_offsets)
    return F.array_compact(
        F.zip_with(offsets, F.regexp_extract_all(text, pattern, rule.group), build_span)
    )


def _prefix_sums(steps: Column) -> Column:
    """Return the inclusive prefix sums of ``steps``.

    Sums are computed in blocks because each append copies the array and a text may have many matches.
    """

    def sum_block(block_id: Column, count: Column | int) -> Column:
        return F.aggregate(
            F.slice(steps, block_id * PREFIX_SUM_BLOCK_SIZE + 1, count),
            F.lit(0),
            lambda acc, x: acc + x,
        )

    def get_block_id(position: Column) -> Column:
        return (position / PREFIX_SUM_BLOCK_SIZE).cast("int")

    block_offsets = F.aggregate(
        F.sequence(F.lit(0), get_block_id(F.size(steps))),
        F.array(F.lit(0)),
        lambda acc, block_id: F.array_append(
            acc, F.element_at(acc, -1) + sum_block(block_id, PREFIX_SUM_BLOCK_SIZE)
        ),
    )

    def compute_sums(offsets: Column) -> Column:
        return F.transform(
            steps,
            lambda _, i: offsets[get_block_id(i)]
            + sum_block(get_block_id(i), i % PREFIX_SUM_BLOCK_SIZE + 1),
        )

    return bind_once(block_offsets, compute_sums)
