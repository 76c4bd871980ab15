import base64
import json
import random
import textwrap

import pytest

import corpus_pipeline
from factorloom import cluster
from factorloom.llm import queries
from tests.helpers import write_tables
from tests.llm.corpora import make_documents, apply_random_edits, random_words, rows_of


def test_each_stage_affects_only_its_target_documents(spark, tmp_path):
    # The toxic word, benchmark item and credential are synthetic.
    rng = random.Random(10)
    texts, benchmark_item = [random_words(rng, 120) for _ in range(300)], random_words(
        rng, 20
    )
    toxic_ids = set(range(0, 300, 5))
    for doc_id in toxic_ids:
        texts[doc_id] += ["blarg"] * 3
    texts[2], texts[3] = texts[1], apply_random_edits(rng, texts[1], 1)
    texts[4] += benchmark_item
    texts[6] += ["token", "=", "made_up_value_1"]
    texts = [" ".join(words) for words in texts]
    table_dir = write_tables(
        tmp_path,
        documents={
            "doc_id": range(300),
            "text": texts,
            "source": ["a", "a", "b"] * 100,
            "n_chars": map(len, texts),
        },
        labels={
            "doc_id": range(250),
            "toxic": [int(n in toxic_ids) for n in range(250)],
        },
        benchmark={"item_id": [0], "text": [" ".join(benchmark_item)]},
    )

    docs, remaining_ids = spark.read.parquet(f"{table_dir}/documents.parquet"), set(
        range(300)
    )
    for (name, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [toxic_ids, {2, 3}, {4}, set()]
    ):
        stage(spark, docs, table_dir).write.parquet(f"{table_dir}/{name}")
        docs, remaining_ids = (
            spark.read.parquet(f"{table_dir}/{name}"),
            remaining_ids - dropped_ids,
        )
        assert [row["doc_id"] for row in rows_of(docs)] == sorted(remaining_ids)

    texts[6] = texts[6].replace("made_up_value_1", "[SECRET]")
    assert all(
        row["text"] == texts[row["doc_id"]] and row["n_chars"] == len(row["text"])
        for row in rows_of(docs)
    )
    assert (
        corpus_pipeline.run(spark, table_dir).collect()
        == corpus_pipeline.mix_sources(spark, docs, table_dir).collect()
    )


def test_private_keys_are_fully_redacted(spark):
    # The key is fake: random bytes between standard PEM delimiters.
    lines = textwrap.wrap(
        base64.b64encode(random.Random(1).randbytes(30_007)).decode(), 64
    )
    begin = "-----BEGIN RSA PRIVATE KEY-----"
    end = "-----END RSA PRIVATE KEY-----"
    headers = ["Proc-Type: 4,ENCRYPTED", "DEK-Info: AES-128-CBC,MADEUP", ""]
    cases = {
        json.dumps(
            {"key": "\n".join([begin, *lines, end]), "n": 1}
        ): '{"key": "[SECRET]", "n": 1}',
        json.dumps({"key": "\n".join([begin, *lines])}).replace(
            "/", "\\/"
        ): '{"key": "[SECRET]"}',
        "\r\n".join(
            ["Before", begin, *headers, *lines, end, "after"]
        ): "Before\r\n[SECRET]\r\nafter",
        "\n".join(
            [begin, *headers, *lines, "The rest is lost.", begin, lines[0], end]
        ): ("[SECRET]\nThe rest is lost.\n[SECRET]"),
        "\n# ".join([begin, *lines[:3], lines[3][:9] + "..."]): "[SECRET]...",
        " ".join([begin, *lines[:3], "and so on"]): "[SECRET] and so on",
    }
    redacted = corpus_pipeline.redact_secrets(
        spark, make_documents(spark, list(cases)), "unused"
    )
    assert [row["text"] for row in rows_of(redacted)] == list(cases.values())


@pytest.mark.parametrize(
    "query", [queries.quality_rules, queries.secret_spans, queries.near_duplicates]
)
def test_results_are_unchanged_with_broadcast_disabled(
    spark, tiny_dir, monkeypatch, query
):
    expected = rows_of(query(spark, tiny_dir))
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setattr(cluster, "MAX_BROADCAST_BYTES", -1)
    assert rows_of(query(session, tiny_dir)) == expected


def test_native_query_plans_have_no_python_udfs_or_cartesian_products(
    spark, tiny_dir, monkeypatch
):
    plans = []
    original_checkpoint = type(spark.range(0)).checkpoint

    def record_plan_and_checkpoint(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_checkpoint(df)

    monkeypatch.setattr(type(spark.range(0)), "checkpoint", record_plan_and_checkpoint)
    for query in (queries.source_mix, queries.secret_spans, queries.license_scan):
        record_plan_and_checkpoint(query(spark, tiny_dir))
    assert not [
        node
        for plan in plans
        for node in ("Python", "Arrow", "Pandas", "Cartesian")
        if node in plan
    ]
