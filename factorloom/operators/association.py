"""Pairwise association measures for numeric, date and categorical columns.

Each pair uses the rows where both values are present (pairwise deletion). Each measure computes all
of its pairs in one pass and shuffles only partial aggregates. The association matrix computes all
three measures in one pass.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from functools import partial, reduce
from itertools import combinations
from typing import Any

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from factorloom.cluster import (
    cached,
    checkpoint,
    run_concurrently,
    create_literal_table,
)
from factorloom.functions.names import pack_columns, quoted, unpack_columns
from factorloom.functions.numeric import ratio_or_zero
from factorloom.operators import encoding, matrices
from factorloom.operators.moments import (
    PairwiseMoments,
    grouped_moments,
    merge_moments_two_stage,
)

PAIR_KEYS = ["pos_a", "pos_b"]
CATEGORY_FIELDS = (
    "pos_a int, category string, pos_b int, n long, mean double, squares double"
)
PARTIAL_SUMS_SCHEMA = (
    f"pairwise struct<{', '.join(f'{name} array<double>' for name in PairwiseMoments._fields)}>, "
    f"category struct<{CATEGORY_FIELDS}>, combo struct<x array<string>, combo_rows long>"
)


def pearson_pairs(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute ``n_rows`` and the ``pearson`` correlation for each unordered pair of columns.

    The correlation is null with fewer than two rows and 0 if either column is constant.
    """
    return _pearson_from_moments(
        grouped_moments(
            df.select(pack_columns(columns).alias("x")), kind=PairwiseMoments
        ),
        columns,
    )


def _pearson_from_moments(moments_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    def compute_correlations(row: Any) -> Iterator[tuple]:
        moments = PairwiseMoments.load(row)
        a, b = np.triu_indices(len(moments.n), 1)
        return zip(a, b, moments.n[a, b].astype(np.int64), moments.correlation()[a, b])

    metrics_df = matrices.solve_per_key(
        moments_df,
        (),
        compute_correlations,
        "pos_a int, pos_b int, n_rows long, pearson double",
    )
    pearson = F.when(F.col("n_rows") >= 2, F.col("pearson")).alias("pearson")
    pairs = combinations(enumerate(columns), 2)
    return _join_pair_metrics(pairs, metrics_df).select(
        "column_a", "column_b", "n_rows", pearson
    )


def correlation_ratios(
    df: DataFrame, category_cols: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Compute the correlation ratio ``eta``, the square root of the between-category share of variance.

    Returns one row per category column (``column_a``) and value column (``column_b``), with ``n_rows``
    and ``n_categories``. ``eta`` is null if there are no rows and 0 if either column is constant.
    """
    packed_df = df.select(
        pack_columns(category_cols, "string").alias("labels"),
        pack_columns(value_cols).alias("x"),
    )
    return _correlation_ratios_from_sums(
        matrices.map_batches(packed_df, _category_moments, CATEGORY_FIELDS),
        category_cols,
        value_cols,
    )


def _correlation_ratios_from_sums(
    sums_df: DataFrame, category_cols: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    n = F.col("n")
    deviation = F.col("mean") - F.col("grand_mean")
    with cached(sums_df):
        grand_means_df = sums_df.groupBy(*PAIR_KEYS).agg(
            (F.sum(n * F.col("mean")) / F.sum(n)).alias("grand_mean"),
            (F.min("mean") < F.max("mean")).alias("means_differ"),
        )
        per_category_df = (
            sums_df.join(F.broadcast(grand_means_df), PAIR_KEYS)
            .groupBy(*PAIR_KEYS, "means_differ", "category")
            .agg(
                F.sum(n).alias("n"),
                (F.pow(F.sum(n * deviation), 2) / F.sum(n)).alias("between"),
                F.sum(F.col("squares") + n * deviation * deviation).alias("total"),
            )
        )
        eta_squared = F.least(
            ratio_or_zero(F.sum("between"), F.sum("total")), F.lit(1.0)
        )
        eta = F.when(
            F.col("means_differ") & (F.count("*") > 1), F.sqrt(eta_squared)
        ).otherwise(0.0)
        metrics_df = per_category_df.groupBy(*PAIR_KEYS, "means_differ").agg(
            F.sum(n).alias("n_rows"),
            F.count("*").alias("n_categories"),
            eta.alias("eta"),
        )
        metrics_df = checkpoint(metrics_df)
    pairs = ((a, b) for a in enumerate(category_cols) for b in enumerate(value_cols))
    pairs_df = _join_pair_metrics(pairs, metrics_df).fillna(0, ["n_categories"])
    return pairs_df.select("column_a", "column_b", "n_rows", "n_categories", "eta")


def cramers_v(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute uncorrected ``chi_square`` and ``cramers_v`` for each unordered pair of categorical columns.

    ``k_a`` and ``k_b`` are each column's cardinality over the whole table, including categories that
    occur only where the other column is null. Both statistics are null if there are no rows and 0 if
    a column has a single category.
    """
    return _cramers_v_from_counts(df.withColumn("combo_rows", F.lit(1)), columns)


def _cramers_v_from_counts(counts_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    pairs = list(combinations(enumerate(columns), 2))
    combos_df = checkpoint(
        counts_df.groupBy(*map(quoted, columns)).agg(
            F.sum("combo_rows").alias("combo_rows")
        )
    )
    cell_template = "struct({} AS pos_a, {} AS pos_b, string({}) AS a, string({}) AS b)"
    cells_sql = ", ".join(
        cell_template.format(i, j, quoted(a), quoted(b)) for (i, a), (j, b) in pairs
    )
    cells_df = (
        combos_df.selectExpr("combo_rows", f"inline(array({cells_sql}))")
        .dropna(subset=["a", "b"])
        .groupBy(*PAIR_KEYS, "a", "b")
        .agg(F.sum("combo_rows").alias("observed"))
    )
    marginal_keys = {
        "n_rows": PAIR_KEYS,
        "row_total": [*PAIR_KEYS, "a"],
        "column_total": [*PAIR_KEYS, "b"],
    }
    contingency_df = cells_df
    for name, keys in marginal_keys.items():
        contingency_df = contingency_df.join(
            cells_df.groupBy(*keys).agg(F.sum("observed").alias(name)), keys
        )

    # Each empty cell contributes its expected count to chi-square. Compute their total with exact
    # integer arithmetic, because floating-point cancellation would give independent columns a V near 1e-8.
    n = F.col("n_rows").cast("decimal(18, 0)")
    marginal_product = F.col("row_total").cast("decimal(18, 0)") * F.col(
        "column_total"
    ).cast("decimal(18, 0)")
    expected = marginal_product.cast("double") / F.col("n_rows")
    empty_cell_term = (n * n - F.sum(marginal_product)).cast("double") / F.col("n_rows")
    chi_square = (
        F.sum(F.pow(F.col("observed") - expected, 2) / expected) + empty_cell_term
    )
    metrics_df = contingency_df.groupBy(*PAIR_KEYS, "n_rows").agg(
        chi_square.alias("chi_square")
    )

    cardinality_df = (
        encoding.distinct_categories(combos_df, columns).groupBy("pos").count()
    )
    v_squared = ratio_or_zero(
        F.col("chi_square") / F.col("n_rows"), F.least("k_a", "k_b") - 1
    )
    return (
        _join_pair_metrics(pairs, metrics_df)
        .join(cardinality_df.toDF("pos_a", "k_a"), "pos_a", "left")
        .join(cardinality_df.toDF("pos_b", "k_b"), "pos_b", "left")
        .fillna(0, ["k_a", "k_b"])
        .withColumn("cramers_v", F.when(F.col("n_rows") > 0, F.sqrt(v_squared)))
        .select(
            "column_a", "column_b", "n_rows", "k_a", "k_b", "chi_square", "cramers_v"
        )
    )


def association_matrix(
    df: DataFrame, categorical: Sequence[str] = (), date_cols: Sequence[str] = ()
) -> DataFrame:
    """Return ``measure`` and ``association`` for every ordered pair of columns, with 1 on the diagonal.

    Numeric or date pairs use ``pearson``, categorical pairs ``cramers_v``, and mixed pairs
    ``correlation_ratio``. ``categorical`` lists numeric columns to treat as categories, and
    ``date_cols`` lists string columns to parse as dates.
    """
    df = df.withColumns(
        {name: F.col(quoted(name)).try_cast("timestamp_ntz") for name in date_cols}
    )
    column_kinds = encoding.column_kinds(df, categorical)
    numeric_cols = [
        name for name, kind in column_kinds.items() if kind == encoding.NUMERIC
    ]
    category_cols = [
        name for name, kind in column_kinds.items() if kind == encoding.CATEGORICAL
    ]
    packed_df = encoding.with_epoch_days(df, numeric_cols).select(
        pack_columns(category_cols, "string").cast("array<string>").alias("labels"),
        pack_columns(numeric_cols).cast("array<double>").alias("x"),
    )
    partial_sums_df = checkpoint(
        matrices.map_batches(
            packed_df,
            partial(_compute_partial_sums, StructType.fromDDL(PARTIAL_SUMS_SCHEMA)),
            PARTIAL_SUMS_SCHEMA,
        )
    )

    def select_sums(kind: str) -> DataFrame:
        return partial_sums_df.where(F.col(kind).isNotNull()).select(f"{kind}.*")

    def symmetrize(pairs_df: DataFrame, measure: str, value_col: str) -> DataFrame:
        mirror_sql = "inline(array(struct(column_a, column_b), struct(column_b AS column_a, column_a AS column_b)))"
        return checkpoint(
            pairs_df.selectExpr(
                mirror_sql, f"'{measure}' AS measure", f"{value_col} AS association"
            )
        )

    measure_fns = []
    if len(numeric_cols) > 1:
        moments_df = merge_moments_two_stage(
            select_sums("pairwise"), [], PairwiseMoments
        )
        measure_fns.append(
            lambda: symmetrize(
                _pearson_from_moments(moments_df, numeric_cols), "pearson", "pearson"
            )
        )
    if numeric_cols and category_cols:
        category_sums_df = select_sums("category")
        measure_fns.append(
            lambda: symmetrize(
                _correlation_ratios_from_sums(
                    category_sums_df, category_cols, numeric_cols
                ),
                "correlation_ratio",
                "eta",
            )
        )
    if len(category_cols) > 1:
        measure_fns.append(
            lambda: symmetrize(
                _cramers_v_from_counts(
                    unpack_columns(select_sums("combo"), category_cols), category_cols
                ),
                "cramers_v",
                "cramers_v",
            )
        )
    diagonal_df = create_literal_table(
        df.sparkSession,
        [
            (name, name, "pearson" if name in numeric_cols else "cramers_v", 1.0)
            for name in column_kinds
        ],
        "column_a string, column_b string, measure string, association double",
    )
    return reduce(
        DataFrame.unionByName,
        run_concurrently(df.sparkSession, measure_fns),
        diagonal_df,
    )


def _join_pair_metrics(
    pairs: Iterable[tuple[tuple[int, str], tuple[int, str]]], metrics_df: DataFrame
) -> DataFrame:
    """Left join the metrics onto the named column pairs, so pairs with no rows in common are kept."""
    schema = "pos_a int, column_a string, pos_b int, column_b string"
    pairs_df = create_literal_table(
        metrics_df.sparkSession, [(*a, *b) for a, b in pairs], schema
    )
    return pairs_df.join(metrics_df, PAIR_KEYS, "left").fillna(0, ["n_rows"])


def _compute_partial_sums(
    schema: StructType, batches: matrices.Batches
) -> matrices.Batches:
    """Yield per-block partial aggregates for all three measures. Each row has exactly one non-null struct."""
    arrow_schema = to_arrow_schema(schema)

    def to_output_batch(kind: str, sums: pa.RecordBatch) -> pa.RecordBatch:
        columns = [
            (
                sums.to_struct_array()
                if field.name == kind
                else pa.nulls(len(sums), field.type)
            )
            for field in arrow_schema
        ]
        return pa.record_batch(columns, schema=arrow_schema)

    for block in matrices.blocks(batches):
        x = matrices.to_matrix(block["x"])
        labels = matrices.to_matrix(block["labels"])
        if x.shape[1] > 1:
            moments = PairwiseMoments.of(x)._asdict()
            yield to_output_batch(
                "pairwise",
                pa.record_batch(
                    {name: [matrix.ravel()] for name, matrix in moments.items()}
                ),
            )
        if x.size and labels.size:
            yield from (
                to_output_batch("category", sums)
                for sums in _category_moments(block.to_batches())
            )
        if labels.shape[1] > 1:
            combo_counts = Counter(map(tuple, labels))
            combo_columns = {
                "x": pa.array(combo_counts, pa.list_(pa.string())),
                "combo_rows": list(combo_counts.values()),
            }
            yield to_output_batch("combo", pa.record_batch(combo_columns))


def _category_moments(batches: matrices.Batches) -> matrices.Batches:
    """Yield the count, mean and centred sum of squares of finite values per block, category and value column."""
    for block in matrices.blocks(batches):
        x = matrices.to_matrix(block["x"])
        values_pdf = pd.DataFrame(np.where(np.isfinite(x), x, np.nan))
        for pos, labels in enumerate(matrices.to_matrix(block["labels"]).T):
            codes, categories = pd.factorize(labels)
            groups = values_pdf[codes >= 0].groupby(codes[codes >= 0])
            n = groups.count().to_numpy()
            variance = groups.var(ddof=0).to_numpy()
            mean = np.where(
                variance == 0, groups.first().to_numpy(), groups.mean().to_numpy()
            )
            category_indices, column_indices = nonempty_cells = np.nonzero(n)
            yield pa.record_batch(
                {
                    "pos_a": np.full(len(column_indices), pos, np.int32),
                    "category": pa.array(categories[category_indices], pa.string()),
                    "pos_b": column_indices.astype(np.int32),
                    "n": n[nonempty_cells].astype(np.int64),
                    "mean": mean[nonempty_cells],
                    "squares": (n * variance)[nonempty_cells],
                }
            )
