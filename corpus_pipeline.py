"""Build a shuffled training mix from raw documents using the ``factorloom.llm`` operators.

Each stage takes the Spark session, the output of the previous stage, and the input table
directory, from which it reads ``labels`` or ``benchmark`` if needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorloom import cluster
from factorloom.llm import decontamination, mixing, near_dedup, secret_scan, toxicity
from factorloom.llm.queries import toxicity_training_labels
from factorloom.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose full text is classified as toxic.

    Null and empty texts are kept, and duplicate rows get the same result.
    """
    model = toxicity.fit_toxicity(docs, toxicity_training_labels(spark, sf_dir))
    return (
        toxicity.score_toxicity(_wrap_rows(docs), model)
        .where(F.col("predicted") == 0)
        .select("row.*")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group. Null and empty texts form one group."""
    return near_dedup.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the text overlaps with the benchmark.

    Texts are never truncated. Null and empty texts are kept, and duplicate rows get the same result.
    """
    flagged_df = decontamination.find_contamination(
        _wrap_rows(docs), read_table(spark, sf_dir, "benchmark")
    )
    return flagged_df.where(~F.col("contaminated")).select("row.*")


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder and recompute ``n_chars`` for the redacted texts.

    Texts are never truncated. Null and empty texts are unchanged. All rows are kept, including duplicates.
    """
    redacted_df = secret_scan.redact_secrets(secret_scan.find_secrets(_wrap_rows(docs)))
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        n_chars = F.when(F.size("secrets") > 0, F.length("text")).otherwise(
            F.col("row.n_chars")
        )
        row = row.withField("n_chars", n_chars)
    return redacted_df.select(row.alias("row")).select("row.*")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample one shuffled epoch in which each source's share is proportional to the square root of its size.

    Adds ``n_copies``, ``copy_no`` and ``shuffle_key``, overwriting existing columns with those names.
    """
    return mixing.mix_sources(docs, mixing.compute_sampling_rates(docs))


def _wrap_rows(docs: DataFrame) -> DataFrame:
    """Select id and text, and nest all input columns in a ``row`` struct so operators cannot overwrite them."""
    return docs.select("doc_id", "text", F.struct("*").alias("row"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secret_scan", redact_secrets),
    ("source_mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table and return the training mix in shuffled order.

    Intermediate results are written as Parquet to a new directory under ``spark.checkpoint.dir``, so
    losing an executor recomputes at most part of one stage. Every stage accepts empty input.
    """
    staging_dir = cluster.resolve_output_dir(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, last_stage) = STAGES
    for name, stage in cleaning_stages:
        cleaned_df = stage(spark, docs, sf_dir)
        cleaned_df.write.parquet(f"{staging_dir}/{name}")
        docs = spark.read.schema(cleaned_df.schema).parquet(f"{staging_dir}/{name}")
    return last_stage(spark, docs, sf_dir)
