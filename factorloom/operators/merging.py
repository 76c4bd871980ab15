"""Tree aggregation of partial results, keeping reducer input bounded regardless of the number of tasks."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping
from itertools import accumulate

from pyspark import RDD

FAN_IN = 16
# Partial results are collected once their total is at most this many per key, plus FAN_IN.
MAX_COLLECTED_PER_KEY = 2


def tree_reduce_by_key[T](
    parts: RDD, part_counts: Mapping[int, int], combine: Callable[[T, T], T]
) -> dict[int, T]:
    """Reduce ``((key, part), value)`` records by key. Each key's parts must be numbered from 0.

    Each shuffle stage merges ``FAN_IN`` adjacent parts into one, until few enough remain to collect.
    Larger inputs add stages and reducers, but never increase the input size of a reducer.
    """
    while sum(part_counts.values()) > MAX_COLLECTED_PER_KEY * len(part_counts) + FAN_IN:
        n_partitions = max(
            math.ceil(sum(part_counts.values()) / FAN_IN),
            parts.context.defaultParallelism,
        )
        part_counts = {
            key: math.ceil(count / FAN_IN) for key, count in part_counts.items()
        }
        rekeyed = parts.map(lambda kv: ((kv[0][0], kv[0][1] // FAN_IN), kv[1]))
        parts = rekeyed.reduceByKey(
            combine,
            min(n_partitions, sum(part_counts.values())),
            make_partitioner(part_counts),
        )
    merged = {}
    for (key, _), value in parts.collect():
        merged[key] = combine(merged[key], value) if key in merged else value
    return merged


def make_partitioner(counts: Mapping[int, int]) -> Callable[[tuple[int, int]], int]:
    """Return a partitioner that numbers all parts consecutively, spreading each key's parts across tasks."""
    offsets = dict(zip(counts, accumulate(counts.values(), initial=0)))
    return lambda part_key: offsets[part_key[0]] + part_key[1]
