"""Helpers for building small document tables in tests. All texts are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame


def make_documents(spark, texts, ids=None, partitions: int = 3, **columns) -> DataFrame:
    ids = range(len(texts)) if ids is None else ids
    table = pa.table(
        {
            "doc_id": pa.array(ids, pa.int64()),
            "text": pa.array(texts, pa.string()),
            **columns,
        }
    )
    return spark.createDataFrame(table).repartition(partitions)


def rows_of(df: DataFrame) -> list[dict]:
    """Collect the rows as dicts, sorted by ``doc_id`` with nulls first."""
    return sorted(
        df.toArrow().to_pylist(),
        key=lambda row: (row["doc_id"] is not None, row["doc_id"] or 0),
    )


def stored(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def random_words(
    rng: random.Random, n_words: int, vocabulary: int = 50_000
) -> list[str]:
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n_words)]


def apply_random_edits(rng: random.Random, words: list[str], n_edits: int) -> list[str]:
    """Return a copy of ``words`` with random insertions, deletions and substitutions."""
    words = list(words)
    for _ in range(n_edits):
        pos, (n_removed, n_added) = rng.randrange(len(words)), rng.choice(
            [(0, 1), (1, 0), (1, 1)]
        )
        words[pos : pos + n_removed] = random_words(rng, n_added)
    return words


def edit_distance(left, right):
    right, offsets = np.array(right), np.arange(len(right) + 1)
    row = offsets
    for symbol in left:
        row = np.append(
            row[0] + 1, np.minimum(row[1:] + 1, row[:-1] + (right != symbol))
        )
        row = np.minimum.accumulate(row - offsets) + offsets
    return row[-1]
