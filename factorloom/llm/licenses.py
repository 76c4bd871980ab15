"""Licence detection by sentence matching (German, Manabe and Inoue, 2010).

Each text is split into sentences. Those with a legal keyword are normalised and mapped to known sentence
identifiers, and the rest act as separators. The resulting sequence is matched against ordered rules.
The whole scan is a single projection in the JVM, with no shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factorloom.llm import license_rules
from factorloom.llm.documents import bind_once, text_or_empty, unique_column_name

# Split on terminal punctuation, a colon at the end of a line, or a line that is blank except for comment
# markers. Do not split on other line breaks, since notices are hard-wrapped, or on the dot in "v. 2.0".
SENTENCE_BREAK_PATTERN = r"[.!?:\n](?:(?<=[.!?])(?<!\bv\.)\s|(?<=[:\n])[ \t\r/*#]*\n)"
# A tag such as "License: MIT" is treated as a separate sentence and parsed as an SPDX expression.
LICENSE_TAG_PATTERN = (
    r"(?m)(?:^[^\w\n]*+licen[cs]e|spdx-license-identifier) *+:[ \t]*+(\S.*)$"
)
TWO_WORDS_PATTERN = r"\p{L}\P{L}++\p{L}"
UNKNOWN, PROSE = "unknown", "prose"


def scan_licenses(
    docs: DataFrame,
    sentence_patterns: Mapping[str, str] = license_rules.SENTENCE_PATTERNS,
    rules: Sequence[tuple[str, str]] = license_rules.RULES,
    keywords: Sequence[str] = license_rules.KEYWORDS,
) -> DataFrame:
    """Add ``license_sentences``, the legal sentences' identifiers in text order, and the sorted ``licenses``.

    A sentence yields one identifier per pattern match, and a rule only matches adjacent sentences.
    If several rules match a sentence, the earliest takes precedence. ``Unknown`` is reported for a grant
    that matches no specific licence, and alongside a licence that has an adjacent ``unknown`` sentence or a
    ``restriction`` anywhere in the text. A null or empty text yields two empty arrays.
    """
    undefined_ids = {
        name.rstrip("?") for _, rule in rules for name in rule.split()
    } - set(sentence_patterns)
    if undefined_ids:
        raise ValueError(
            f"Rules name unknown sentences: {', '.join(sorted(undefined_ids))}."
        )

    def has_legal_keyword(text: Column) -> Column:
        return reduce(or_, (text.contains(keyword) for keyword in keywords))

    def lookup_id(phrase: Column) -> Column:
        return F.coalesce(
            *(
                F.when(phrase.rlike(f"^(?:{pattern})"), name)
                for name, pattern in sentence_patterns.items()
            )
        )

    def extract_ids(sentence: Column) -> Column:
        any_pattern = "|".join(
            f"(?:{pattern})" for pattern in sentence_patterns.values()
        )
        matched_ids = F.array_join(
            F.transform(
                F.regexp_extract_all(sentence, F.lit(any_pattern), 0), lookup_id
            ),
            "><",
        )
        fallback_id = F.when(
            sentence.rlike(license_rules.LEGAL_TERMS_PATTERN), UNKNOWN
        ).otherwise(PROSE)
        return bind_once(
            matched_ids, lambda ids: F.when(ids != "", ids).otherwise(fallback_id)
        )

    def classify_sentence(sentence: Column) -> Column:
        sentence_ids = bind_once(_normalise_sentence(sentence), extract_ids)
        return F.when(has_legal_keyword(sentence), sentence_ids).when(
            sentence.rlike(TWO_WORDS_PATTERN), PROSE
        )

    def build_sequence(text: Column) -> Column:
        with_isolated_tags = F.regexp_replace(
            text, LICENSE_TAG_PATTERN, "\n\nspdx-license-identifier: $1\n\n"
        )
        sentences = F.split(
            F.when(text.contains("licen"), with_isolated_tags).otherwise(text),
            SENTENCE_BREAK_PATTERN,
        )
        return F.when(
            has_legal_keyword(text),
            F.format_string(
                "<%s>", F.array_join(F.transform(sentences, classify_sentence), "><")
            ),
        )

    def build_result(sequence: Column) -> Column:
        legal_ids = F.array_remove(
            F.regexp_extract_all(sequence, F.lit(r"<(\w+)>")), PROSE
        )
        return F.struct(
            legal_ids.alias("license_sentences"),
            _apply_rules(sequence, rules).alias("licenses"),
        )

    sequence = F.coalesce(
        bind_once(F.lower(text_or_empty()), build_sequence), F.lit("")
    )
    result_col = unique_column_name(docs, "found")
    columns = {
        name: F.col(result_col)[name] for name in ("license_sentences", "licenses")
    }
    return (
        docs.withColumn(result_col, bind_once(sequence, build_result))
        .withColumns(columns)
        .drop(result_col)
    )


def _normalise_sentence(sentence: Column) -> Column:
    sentence = F.regexp_replace(
        F.regexp_replace(sentence, "©", " copyright "), "licenc", "licens"
    )
    sentence = F.regexp_replace(sentence, r"(?<!\d)\.|\.(?!\d)", " ")
    return reduce(
        _expand_license_list,
        license_rules.LIST_EXPANSIONS,
        F.trim(F.regexp_replace(sentence, r"[^\p{L}\p{N}.]+", " ")),
    )


def _expand_license_list(sentence: Column, listing: tuple[str, str, str]) -> Column:
    return bind_once(
        sentence,
        lambda text: F.when(
            text.rlike(listing[0]), F.regexp_replace(text, *listing[1:])
        ).otherwise(text),
    )


def _apply_rules(sequence: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """Return the licences in an ``<a><b>`` sequence by replacing each rule's matches with ``[licence]``, in order."""
    patterns = F.lit(
        [re.sub(r"(\w+)(\??) ?", r"(?:<\1>)\2", rule) for _, rule in rules]
    ).alias("pattern")
    replacements = F.lit([f"[{name}]" for name, _ in rules]).alias("replacement")
    rewritten = F.aggregate(
        F.arrays_zip(patterns, replacements),
        sequence,
        lambda text, rule: F.regexp_replace(text, rule["pattern"], rule["replacement"]),
    )
    ambiguous_pattern = (
        rf"(?<=\])<{UNKNOWN}>|<{UNKNOWN}>(?=\[)|^(?=.*\[)(?=.*<restriction>)"
    )
    licenses = F.regexp_extract_all(
        F.regexp_replace(rewritten, ambiguous_pattern, "[Unknown]"),
        F.lit(r"\[([^\]]+)\]"),
    )
    return F.when(
        sequence.rlike(rf"<(?!{PROSE}>)\w"), F.array_sort(F.array_distinct(licenses))
    ).otherwise(F.array())
