"""Trigram inverted index, with Boolean queries derived from regular expressions (Cox, 2012).

A trigram is three bytes of lowercased text. A query is a trigram, or ``("and" | "or", queries)``.
Every text that matches a pattern satisfies its query, so the index is a prefilter: it can return
false positives but no false negatives.

Patterns are parsed with the standard library's regex parser, which is private but consistent
across Python 3.11 to 3.13.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce
from itertools import groupby
from operator import and_, or_
from re import _constants as syntax
from re import _parser

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Query = str | tuple[str, tuple["Query", ...]]

MATCH_ALL: Query = ("and", ())
MAX_EXACT_STRINGS = 16
CHUNK_BYTES = 4096


def build_trigram_query(pattern: str) -> Query:
    """Build a query that every text matching ``pattern`` satisfies, or ``MATCH_ALL`` if no trigram is required."""
    return _sequence_query(_parser.parse(pattern))


def _combine_queries(operator: str, queries: Iterable[Query]) -> Query:
    queries = list(dict.fromkeys(queries))
    if operator == "or" and MATCH_ALL in queries:
        return MATCH_ALL
    queries = [query for query in queries if query != MATCH_ALL]
    return queries[0] if len(queries) == 1 else (operator, tuple(queries))


def _any_string_query(strings: set[str]) -> Query:
    return _combine_queries(
        "or",
        (
            _combine_queries("and", (text[i : i + 3] for i in range(len(text) - 2)))
            for text in sorted(strings)
        ),
    )


def _sequence_query(sequence: Iterable[tuple]) -> Query:
    """Build the query for a sequence of parsed regex elements.

    Adjacent elements that match only a few exact strings are expanded into their Cartesian product.
    Every other element contributes its own clause.
    """
    clauses = []
    for is_exact, elements in groupby(
        sequence, key=lambda element: _exact_strings([element]) is not None
    ):
        exact_run = []
        for element in elements:
            if not is_exact:
                clauses.append(_element_query(*element))
            elif _exact_strings([*exact_run, element]) is None:
                clauses.append(_any_string_query(_exact_strings(exact_run)))
                exact_run = [element]
            else:
                exact_run.append(element)
        clauses.append(_any_string_query(_exact_strings(exact_run)))
    return _combine_queries("and", clauses)


def _element_query(opcode: object, argument: tuple) -> Query:
    match opcode:
        case syntax.SUBPATTERN:
            return _sequence_query(argument[-1])
        case syntax.BRANCH:
            return _combine_queries("or", map(_sequence_query, argument[1]))
        case syntax.MAX_REPEAT | syntax.MIN_REPEAT | syntax.POSSESSIVE_REPEAT:
            return _sequence_query(list(argument[2]) * min(argument[0], 3))
    return MATCH_ALL


def _exact_strings(sequence: Iterable[tuple]) -> set[str] | None:
    """Return all strings ``sequence`` can match, lowercased, or None unless they form a small ASCII set."""
    strings = {""}
    for element in sequence:
        alternatives = _expand_alternatives(*element)
        if None in alternatives:
            return None
        strings = {
            prefix + suffix.lower()
            for prefix in strings
            for alternative in alternatives
            for suffix in alternative
        }
        if len(strings) > MAX_EXACT_STRINGS:
            return None
    return strings


def _expand_alternatives(opcode: object, argument) -> list[set[str] | None]:
    """Return the exact strings for each alternative of an element, or None where they cannot be enumerated."""
    match opcode:
        case syntax.LITERAL if argument < 128:
            return [{chr(argument)}]
        case syntax.RANGE if argument[1] < 128:
            return [set(map(chr, range(argument[0], argument[1] + 1)))]
        case syntax.IN:
            return [_exact_strings([member]) for member in argument]
        case syntax.SUBPATTERN:
            return [_exact_strings(argument[-1])]
        case syntax.BRANCH:
            return [_exact_strings(branch) for branch in argument[1]]
        case syntax.MAX_REPEAT | syntax.MIN_REPEAT if argument[1] <= 3:
            return [
                _exact_strings(list(argument[2]) * count)
                for count in range(argument[0], argument[1] + 1)
            ]
        case syntax.AT | syntax.ASSERT | syntax.ASSERT_NOT:
            return [{""}]
    return [None]


def trigrams_of(query: Query) -> set[str]:
    return (
        {query} if isinstance(query, str) else set().union(*map(trigrams_of, query[1]))
    )


def build_postings(texts_df: DataFrame) -> DataFrame:
    """Return a (``trigram``, ``key``) posting for every position in ``texts_df`` (``key``, ``text``).

    To search a corpus repeatedly, deduplicate and save the result. When used directly it is never
    fully materialized, because :func:`find_candidates` filters it during the scan.
    """

    def explode_offsets(col_name: str, step: int) -> Column:
        return F.explode(
            F.when(
                F.length(col_name) >= 3,
                F.sequence(F.lit(1), F.length(col_name) - 2, F.lit(step)),
            )
        ).alias("at")

    return (
        texts_df.select("key", F.lower("text").cast("binary").alias("bytes"))
        .select("key", "bytes", explode_offsets("bytes", CHUNK_BYTES))
        .select(
            "key", F.substring("bytes", F.col("at"), CHUNK_BYTES + 2).alias("chunk")
        )
        .select("key", "chunk", explode_offsets("chunk", 1))
        .select(
            F.substring("chunk", F.col("at"), 3).cast("string").alias("trigram"), "key"
        )
    )


def find_candidates(postings_df: DataFrame, queries: Mapping[str, Query]) -> DataFrame:
    """Return each ``key`` that satisfies at least one query, with the ``names`` of the queries it satisfies.

    ``postings_df`` comes from :func:`build_postings`. Posting lists are intersected by grouping on the
    key, so a trigram that occurs in every text does not cause skew.
    """
    query_trigrams = sorted(set().union(*map(trigrams_of, queries.values())))
    trigrams_by_key = (
        postings_df.where(F.col("trigram").isin(query_trigrams))
        .groupBy("key")
        .agg(F.collect_set("trigram").alias("present"))
    )

    def to_predicate(query: Query) -> Column:
        if isinstance(query, str):
            return F.array_contains("present", query)
        return reduce(and_ if query[0] == "and" else or_, map(to_predicate, query[1]))

    matched_names = F.array(
        *(F.when(to_predicate(query), name) for name, query in queries.items())
    ).cast("array<string>")
    return trigrams_by_key.select(
        "key", F.array_compact(matched_names).alias("names")
    ).where(F.size("names") > 0)
