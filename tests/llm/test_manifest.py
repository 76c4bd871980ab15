import random
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from factorloom.llm import queries
from factorloom.llm.manifest import (
    FIELDS,
    Manifest,
    build_manifest,
    compute_root_from_proof,
    leaf_digest,
)
from factorloom.llm.veb_layout import veb_offset, count_sibling_groups
from tests.llm.corpora import stored

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


def digest(parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf_of(row):
    return digest(
        "-" if row[name] is None else f"{len(str(row[name]).encode())}:{row[name]}"
        for name in FIELDS
    )


def reference_merkle_tree(nodes):
    """Return the Merkle root and each leaf's proof path: its left and right siblings at every level."""
    paths, leaves_per_node = [[] for _ in nodes], 1
    while len(nodes) > 1:
        for leaf_index, path in enumerate(paths):
            node_index, group_start = (
                leaf_index // leaves_per_node,
                leaf_index // leaves_per_node // 8 * 8,
            )
            path.append(
                (
                    "".join(nodes[group_start:node_index]),
                    "".join(nodes[node_index + 1 : group_start + 8]),
                )
            )
        nodes, leaves_per_node = [
            digest(nodes[group_start : group_start + 8])
            for group_start in range(0, len(nodes), 8)
        ], leaves_per_node * 8
    return nodes[0], paths


def reference_manifest(rows):
    """Yield each row with its leaf digest, subroot, root and inclusion proof."""
    rows_by_lang = defaultdict(list)
    for row in sorted(
        rows,
        key=lambda row: (row["doc_id"] is not None, row["doc_id"] or 0, leaf_of(row)),
    ):
        rows_by_lang[row["lang"]].append(row)
    langs = sorted(
        rows_by_lang, key=lambda lang: (lang is not None, (lang or "").encode())
    )
    trees = [
        reference_merkle_tree(list(map(leaf_of, rows_by_lang[lang]))) for lang in langs
    ]
    root, subroot_paths = reference_merkle_tree([subroot for subroot, _ in trees])
    for lang, (subroot, paths), subroot_path in zip(langs, trees, subroot_paths):
        yield from (
            (row, leaf_of(row), subroot, root, (*path, *subroot_path))
            for row, path in zip(rows_by_lang[lang], paths)
        )


def expected_report(rows, transform=dict):
    for row, leaf, subroot, root, proof in reference_manifest(rows):
        computed_root = leaf_of(transform(row))
        for left_siblings, right_siblings in proof:
            computed_root = digest([left_siblings, computed_root, right_siblings])
        yield row["doc_id"], leaf, subroot, root, digest(
            map("".join, proof)
        ), computed_root, computed_root == root


def make_random_rows(sizes):
    rng = random.Random(1)
    texts = [None, "", "-", "é😀", "Some text"]
    return [
        dict(
            zip(
                FIELDS,
                (
                    rng.choice([None, *range(-5, 300)]),
                    rng.choice([None, "a"]),
                    lang,
                    None,
                    rng.choice(texts),
                ),
            )
        )
        for lang, size in sizes.items()
        for _ in range(size)
    ]


@pytest.mark.parametrize("height", range(1, 6))
def test_veb_layout_stores_top_subtree_before_bottom_subtrees(height):
    def build_layout(depth, group_index, levels):
        if levels == 1:
            return [(depth, group_index)]
        top_height = levels // 2
        bottom_layouts = (
            build_layout(
                depth + top_height,
                group_index * 8**top_height + child,
                levels - top_height,
            )
            for child in range(8**top_height)
        )
        return build_layout(depth, group_index, top_height) + [
            entry for layout in bottom_layouts for entry in layout
        ]

    assert [
        veb_offset(height, depth, np.array(group_index))
        for depth, group_index in build_layout(0, 0, height)
    ] == list(range(count_sibling_groups(height)))


@pytest.mark.parametrize(
    "sizes, block_height",
    [
        (
            {
                None: 1,
                "": 8,
                "-": 9,
                "en": 513,
                "é": 64,
                "😀": 65,
                "￿": 2,
                "a:b": 1,
                "Z": 3,
                "z" * 10: 1,
            },
            1,
        ),
        ({"en": 700, "de": 64, "fr": 65}, 2),
        ({"en": 1}, 4),
    ],
)
def test_proofs_match_reference_merkle_tree(spark, uncoalesced, sizes, block_height):
    rows = make_random_rows(sizes)
    proofs = (
        build_manifest(spark.createDataFrame(rows, SCHEMA), block_height=block_height)
        .proofs()
        .collect()
    )
    actual = Counter(
        (row.doc_id, row.leaf, row.subroot, row.root, tuple(map(tuple, row.proof)))
        for row in proofs
    )
    assert actual == Counter(
        (row["doc_id"], *digests) for row, *digests in reference_manifest(rows)
    )


def test_saved_manifest_detects_modified_document(spark, tmp_path):
    docs_df = spark.range(100).select(
        F.col("id").alias("doc_id"),
        F.lit("same").alias("text"),
        F.lit("en").alias("lang"),
    )
    build_manifest(docs_df, ["doc_id", "text"]).save(str(tmp_path))
    manifest = Manifest.load(spark, str(tmp_path))
    modified_df = docs_df.withColumn(
        "text", F.when(F.col("doc_id") == 42, "other").otherwise(F.col("text"))
    )
    with_proofs_df = modified_df.join(
        manifest.proofs(manifest.entries.where("doc_id BETWEEN 41 AND 43")), "doc_id"
    )
    verification_df = with_proofs_df.select(
        "doc_id",
        compute_root_from_proof(leaf_digest(["doc_id", "text"])) == manifest.root,
    )
    assert dict(verification_df.collect()) == {41: True, 42: False, 43: True}


def test_query_matches_reference(spark, tiny_dir):
    expected = Counter(expected_report(stored(tiny_dir, "documents")))
    assert (
        Counter(map(tuple, queries.dataset_manifest(spark, tiny_dir).collect()))
        == expected
    )
