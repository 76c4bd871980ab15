"""Mix sources to target weights by Poisson resampling, using only DataFrame functions.

Each document's copy count is drawn independently, from a hash and its source's sampling rate.
Documents are never shuffled by source, so skewed source sizes are not a problem.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from factorloom import cluster
from factorloom.llm.documents import unique_column_name

# Beyond this many standard deviations plus this margin from the mean, the Poisson tail probability is below 2**-53.
POISSON_TAIL_STDDEVS = 9
POISSON_TAIL_MARGIN = 20
COPIES_PER_CHUNK = 64


def compute_sampling_rates(
    docs: DataFrame,
    weights: DataFrame | None = None,
    temperature: float = 2.0,
    epochs: float = 1.0,
    doc_size: Column | None = None,
) -> DataFrame:
    """Return each ``source`` with its ``size``, its target ``share`` and the sampling ``rate`` that achieves it.

    ``doc_size`` is the size of a document and defaults to its text length. The mix is ``epochs`` times
    as large as the corpus. ``weights`` gives a ``weight`` per ``source``: duplicate entries are summed, and
    a source without a positive, finite weight gets rate 0. By default a source's weight is its size to
    the power ``1 / temperature``. Null is treated as a regular source. A source of size 0 gets
    share 0 and rate 0.
    """
    if not (temperature > 0 and 0 <= epochs < float("inf")):
        raise ValueError(
            "The temperature must be positive, and epochs finite and not negative."
        )
    doc_size = F.greatest(
        F.length("text") if doc_size is None else doc_size, F.lit(0)
    ).cast("bigint")
    sources = docs.groupBy("source").agg(F.sum(doc_size).alias("size"))
    if weights is None:
        sources = sources.withColumn("weight", F.pow("size", 1 / temperature))
    else:
        valid_weights = weights.where(
            (F.col("weight") > 0) & (F.col("weight") < float("inf"))
        )
        source_weights = valid_weights.groupBy(F.col("source").alias("named")).agg(
            F.sum("weight").alias("weight")
        )
        sources = sources.join(
            source_weights, F.col("source").eqNullSafe(F.col("named")), "left"
        )
    weight = F.coalesce(
        F.when(F.col("size") > 0, F.col("weight").cast("double")), F.lit(0.0)
    )
    sources = cluster.checkpoint(
        sources.select("source", "size", weight.alias("weight"))
    )
    total_size, total_weight = sources.agg(F.sum("size"), F.sum("weight")).first()
    share = F.col("weight") / (total_weight or 1.0)
    rate = F.coalesce(
        F.try_divide(share * epochs * (total_size or 0), "size"), F.lit(0.0)
    )
    return sources.select("source", "size", share.alias("share"), rate.alias("rate"))


def mix_sources(docs: DataFrame, rates: DataFrame, seed: int = 0) -> DataFrame:
    """Replicate each document a Poisson-distributed number of times, with its source's ``rate`` as mean, and shuffle.

    Adds ``n_copies``, ``copy_no`` (zero-based) and ``shuffle_key``, by which the result is sorted. A
    document is dropped if it draws 0 or its source has no positive rate. Draws depend only on ``seed``,
    the ID and the text (either may be null), so reruns are deterministic and duplicate rows get the same draw.
    """
    dist_col = unique_column_name(docs, "distribution")
    source_col = unique_column_name(docs, "rated_source")
    distributions = cluster.broadcast_if_small(
        _build_poisson_cdfs(rates).toDF(source_col, dist_col),
        extra_bytes=8 * F.size(F.col(dist_col)["cdf"])
        + F.coalesce(F.octet_length(source_col), F.lit(0)),
    )
    doc_hash = F.xxhash64(F.lit(seed), "doc_id", "text")
    joined = docs.join(
        distributions, F.col("source").eqNullSafe(F.col(source_col))
    ).withColumn("shuffle_key", doc_hash)
    uniform = F.shiftrightunsigned("shuffle_key", 11) / float(1 << 53)
    n_copies = F.col(dist_col)["least"] + F.size(
        F.filter(F.col(dist_col)["cdf"], lambda cum_prob: cum_prob <= uniform)
    )
    with_counts = joined.withColumn("n_copies", n_copies).drop(source_col, dist_col)
    copies = _explode_copies(
        with_counts,
        may_be_many=not rates.where(F.col("rate") > COPIES_PER_CHUNK).isEmpty(),
    )
    return copies.withColumn(
        "shuffle_key", F.xxhash64("shuffle_key", "copy_no")
    ).orderBy("shuffle_key")


def _explode_copies(docs: DataFrame, may_be_many: bool) -> DataFrame:
    """Explode to one row per ``copy_no``. With ``may_be_many``, spread chunks of copies across tasks to avoid skew."""
    n_copies = F.col("n_copies")
    chunk_starts = F.sequence(
        F.lit(0), n_copies - 1, F.lit(COPIES_PER_CHUNK if may_be_many else 1)
    )
    exploded = docs.withColumn("copy_no", F.explode(F.when(n_copies > 0, chunk_starts)))
    if not may_be_many:
        return exploded
    copy_numbers = F.sequence(
        "copy_no", F.least(F.col("copy_no") + COPIES_PER_CHUNK, n_copies) - 1
    )
    return cluster.fan_out(exploded).withColumn("copy_no", F.explode(copy_numbers))


def _build_poisson_cdfs(rates: DataFrame) -> DataFrame:
    """Return, per source, the minimum count that can be drawn (``least``) and the ``cdf`` starting at that count.

    Probabilities are built from the ratios of consecutive terms and normalised afterwards, because
    ``exp(-rate)`` underflows for a small, heavily upsampled source.
    """
    rate, count = F.col("rate"), F.col("count")
    half_width = POISSON_TAIL_STDDEVS * F.sqrt(rate) + POISSON_TAIL_MARGIN
    support = F.sequence(
        F.greatest(F.floor(rate - half_width), F.lit(0)), F.ceil(rate + half_width)
    )
    source_window = Window.partitionBy("source")
    cumulative_window = source_window.orderBy("count")
    return (
        rates.where(rate > 0)
        .select("source", "rate", F.explode(support).alias("count"))
        .withColumn(
            "mass",
            F.exp(
                F.sum(F.when(count > 0, F.log(rate / count)).otherwise(0.0)).over(
                    cumulative_window
                )
            ),
        )
        .withColumn("mass", F.sum("mass").over(cumulative_window))
        .withColumn("cdf", F.col("mass") / F.max("mass").over(source_window))
        .groupBy("source")
        .agg(
            F.struct(
                F.min("count").alias("least"),
                F.sort_array(F.collect_list("cdf")).alias("cdf"),
            )
        )
    )
