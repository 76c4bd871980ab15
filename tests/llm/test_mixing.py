from collections import Counter
from math import exp, lgamma, log

import pytest
from pyspark.sql import functions as F

from factorloom.llm import queries
from factorloom.llm.mixing import mix_sources, compute_sampling_rates
from factorloom.sources.tables import read_table
from tests.llm.corpora import make_documents


def poisson_quantile(rate, probability):
    count, cdf = 0, exp(-rate)
    while cdf <= probability:
        count += 1
        cdf += exp(count * log(rate) - rate - lgamma(count + 1))
    return count


@pytest.fixture
def skewed(spark):
    sources = ["big"] * 4000 + ["small"] * 900 + [None] * 99 + ["blank"]
    return make_documents(spark, ["ten chars."] * 4999 + [None], source=sources)


def test_copy_counts_match_poisson_quantiles_of_document_hashes(spark):
    rates = {"rare": 0.2, "even": 1.0, None: 3.5, "tiny": 900.0, "off": 0.0}
    docs_df = make_documents(spark, ["x"] * 300, source=[*rates, "unrated"] * 50)
    mixed_rows = mix_sources(
        docs_df,
        spark.createDataFrame(rates.items(), "source string, rate double"),
        seed=7,
    ).collect()

    hashes = docs_df.select(
        "doc_id", "source", F.xxhash64(F.lit(7), "doc_id", "text")
    ).collect()
    counts = {
        i: poisson_quantile(rates[s], (h % 2**64 >> 11) / 2**53)
        for i, s, h in hashes
        if rates.get(s)
    }
    expected = [
        (doc_id, count, copy_no)
        for doc_id, count in counts.items()
        for copy_no in range(count)
    ]
    assert sorted(
        (row.doc_id, row.n_copies, row.copy_no) for row in mixed_rows
    ) == sorted(expected)


def test_mix_matches_target_weights_and_shuffles_deterministically(spark, skewed):
    weights = [
        ("big", 1.0),
        ("small", 1.0),
        ("small", 1.0),
        (None, 1.0),
        ("blank", 5.0),
        ("big", float("nan")),
    ]
    rates_df = compute_sampling_rates(
        skewed, spark.createDataFrame(weights, "source string, weight double"), epochs=2
    )
    mixed_rows = mix_sources(skewed, rates_df).collect()
    assert Counter(row.source for row in mixed_rows) == pytest.approx(
        {"big": 2500, "small": 5000, None: 2500}, rel=0.07
    )
    assert Counter(row.source for row in mixed_rows[:1000])["small"] == pytest.approx(
        500, rel=0.15
    )
    assert (
        mixed_rows
        == mix_sources(skewed.repartition(5), rates_df).collect()
        != mix_sources(skewed, rates_df, seed=1).collect()
    )


def test_default_shares_are_proportional_to_sqrt_of_size(skewed):
    shares = {row.source: row.share for row in compute_sampling_rates(skewed).collect()}
    sqrt_sizes = {"big": 4000**0.5, "small": 30, None: 99**0.5, "blank": 0}
    assert shares == pytest.approx(
        {
            source: sqrt_size / sum(sqrt_sizes.values())
            for source, sqrt_size in sqrt_sizes.items()
        }
    )


def test_query_matches_reference_copy_counts(spark, tiny_dir):
    columns = (
        "doc_id",
        "source",
        F.length("text"),
        F.xxhash64(F.lit(0), "doc_id", "text"),
    )
    docs = read_table(spark, tiny_dir, "documents").select(*columns).collect()
    source_sizes = Counter()
    for _, source, size, _ in docs:
        source_sizes[source] += size
    scale = source_sizes.total() / sum(size**0.5 for size in source_sizes.values())
    expected = {
        i: poisson_quantile(scale / source_sizes[s] ** 0.5, (h % 2**64 >> 11) / 2**53)
        for i, s, _, h in docs
    }
    assert Counter(
        row.doc_id for row in queries.source_mix(spark, tiny_dir).collect()
    ) == Counter(expected)
