"""Queries that run the corpus operators with their standard settings on the tables in a data directory.

Reports contain digests instead of full texts and arrays, so that runs are cheap to compare.
"""

from __future__ import annotations

import os
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from factorloom.llm import (
    byte_pairs,
    decontamination,
    language,
    licenses,
    manifest,
    mixing,
    near_dedup,
    preferences,
    quality,
    secret_scan,
    spelling,
    toxicity,
)
from factorloom.llm.substring_dedup import remove_duplicate_substrings
from factorloom.sources.tables import read_table

# Matches any run of ASCII whitespace other than a single space.
IRREGULAR_WHITESPACE_PATTERN = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def _load_vocabulary(
    spark: SparkSession, name: str, tokenizer_dir: str | None
) -> dict[bytes, int]:
    return byte_pairs.read_vocabulary(
        spark, f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/{name}.tiktoken"
    )


def _in_fold(fold: int, n_folds: int) -> Column:
    """Return whether ``doc_id`` hashes to ``fold``. Null ids belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def _is_toxicity_holdout() -> Column:
    return _in_fold(1, 3)


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in 13-word windows seen in earlier documents, and hash the remaining text."""
    normalized_text = F.trim(
        F.regexp_replace("text", IRREGULAR_WHITESPACE_PATTERN, " ")
    )
    return remove_duplicate_substrings(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a cluster of exact and near duplicates."""
    return near_dedup.cluster_near_duplicates(_read_documents(spark, data_dir))


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's rule counts and filter decision. Documents labelled as good form the trusted set."""
    docs = _read_documents(spark, data_dir)
    trusted_ids = read_table(spark, data_dir, "labels").where(F.col("quality") == 1)
    return quality.score_quality(
        docs, quality.fit_log_ratios(docs, trusted_ids)
    ).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "score",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample one shuffled epoch in which each source's share is proportional to the square root of its size."""
    docs = _read_documents(spark, data_dir)
    return mixing.mix_sources(docs, mixing.compute_sampling_rates(docs))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licenses and the sentences that state them, as comma-separated strings."""
    return licenses.scan_licenses(_read_documents(spark, data_dir)).select(
        "doc_id",
        F.size("licenses").alias("n_licenses"),
        F.array_join("licenses", ",").alias("licenses"),
        F.array_join("license_sentences", ",").alias("license_sentences"),
    )


def tokenize_preference_turns(
    turns: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the prompt, both completions, token ids and loss masks for each preference pair in ``turns``."""
    vocabulary = _load_vocabulary(
        turns.sparkSession, "byte_bpe_multi_50k", tokenizer_dir
    )
    tokenized = preferences.tokenize_preferences(
        preferences.format_preferences(turns), vocabulary
    )
    return tokenized.drop("prompt_turns", "chosen_turns", "rejected_turns")


def preference_pairs(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Apply :func:`tokenize_preference_turns` to the ``preference_turns`` table."""
    return tokenize_preference_turns(
        read_table(spark, data_dir, "preference_turns"), tokenizer_dir
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in windows that match benchmark items, and hash the matched item ids."""
    contamination = decontamination.find_contamination(
        _read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret count per base kind, a digest of those spans, and the spans of all kinds.

    Base spans cover the full regex match, so the span of an assignment starts at the keyword.
    """
    base_kinds = [rule.kind for rule in secret_scan.BASE_RULES]
    rules = [
        replace(rule, whole_match=rule.kind in base_kinds) for rule in secret_scan.RULES
    ]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        return F.array_join(
            F.transform(
                secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    return secret_scan.find_secrets(_read_documents(spark, data_dir), rules).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def toxicity_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labels for two thirds of the documents. The rest are held out to measure accuracy."""
    return read_table(spark, data_dir, "labels").where(~_is_toxicity_holdout())


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, marker words and nearest labelled example."""
    docs = _read_documents(spark, data_dir)
    model = toxicity.fit_toxicity(docs, toxicity_training_labels(spark, data_dir))
    nearest = F.get("neighbours", 0)
    return toxicity.score_toxicity(docs, model).select(
        "doc_id",
        _is_toxicity_holdout().alias("held_out"),
        "score",
        "predicted",
        F.array_join("markers", ",").alias("markers"),
        nearest["doc_id"].alias("nearest_example"),
        nearest["cosine"].alias("nearest_cosine"),
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using profiles trained on three quarters of the documents."""
    docs = _read_documents(spark, data_dir)
    held_out = _in_fold(2, 4)
    predictions = language.identify_language(
        docs, language.fit_profiles(docs.where(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def build_proof_report(docs: DataFrame, claimed_leaf: Column) -> DataFrame:
    """Return each row's manifest digests and whether its Merkle proof verifies ``claimed_leaf`` against the root."""
    proofs = manifest.build_manifest(
        docs.withColumn("claimed", claimed_leaf), carry=["claimed"]
    ).proofs()
    siblings = F.array_join(
        F.transform("proof", lambda step: F.concat(step["before"], step["after"])), ""
    )
    digests = F.sha2(siblings, 256).alias(
        "proof_sha256"
    ), manifest.compute_root_from_proof("claimed").alias("folded_root")
    report = proofs.select("doc_id", "leaf", "subroot", "root", *digests)
    return report.withColumn("verified", F.col("folded_root") == F.col("root"))


def dataset_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the Merkle manifest of the documents table and verify each document's inclusion proof."""
    return build_proof_report(_read_documents(spark, data_dir), manifest.leaf_digest())


def byte_pair_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded bytes."""
    vocabulary = _load_vocabulary(spark, "byte_bpe_50k", tokenizer_dir)
    encoded = byte_pairs.encode_texts(_read_documents(spark, data_dir), vocabulary)
    return byte_pairs.decode_tokens(encoded, vocabulary).select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("token_ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each frequent word in the documents to the more frequent spelling it is a variant of."""
    return spelling.group_variants(
        spelling.extract_word_occurrences(_read_documents(spark, data_dir))
    )
