"""Test the Merkle manifest and its proofs against a pure-Python reference implementation."""

import random
from hashlib import sha256
from itertools import groupby

import pytest
from pyspark.sql.functions import col, lit

from ledgerloom.llm import merkle
from ledgerloom.llm.octopus import TOP_TREE_ID, missing_siblings
from tests.llm.support import DOCUMENTS_SCHEMA, nulls_first, generate_text
from tests.support import create_df, collect_sorted_rows


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def compute_leaf_hash(row):
    doc_id, text, lang, source, n_chars = row
    values = (doc_id, source, lang, n_chars, text)
    return digest(
        *("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values)
    )


def build_reference_tree(nodes):
    """Return the root hash and each leaf's (left, right) siblings at every level."""
    paths, level = [[] for _ in nodes], 0
    while len(nodes) > 1:
        pairs = [nodes[i : i + 2] for i in range(0, len(nodes), 2)]
        for leaf_index, path in enumerate(paths):
            pair = [*pairs[leaf_index >> level + 1], None]
            path.append((pair[0], None) if leaf_index >> level & 1 else (None, pair[1]))
        nodes, level = [digest(*pair) for pair in pairs], level + 1
    return nodes[0], paths


def build_reference_manifest(rows):
    """Return the root hash and each row's (doc_id, leaf, subroot, proof) in leaf order."""
    leaves = sorted(
        ((row[2], row[0], compute_leaf_hash(row)) for row in rows), key=nulls_first
    )
    groups = [list(group) for _, group in groupby(leaves, key=lambda leaf: leaf[0])]
    trees = [build_reference_tree([leaf for _, _, leaf in group]) for group in groups]
    root, top_paths = build_reference_tree([subroot for subroot, _ in trees])
    return root, [
        (doc_id, leaf, subroot, path + top_path)
        for group, (subroot, paths), top_path in zip(groups, trees, top_paths)
        for (_, doc_id, leaf), path in zip(group, paths)
    ]


def collect_proofs(proofs_df):
    rows = proofs_df.orderBy("place").collect()
    return [
        (row.doc_id, row.leaf, row.subroot, list(map(tuple, row.proof))) for row in rows
    ]


@pytest.fixture(scope="module")
def rows():
    """Return rows for trees of varying width, skewed towards one tree, plus edge-case rows."""
    rng = random.Random(0)
    widths = {"en": 301, "Z": 1, "de": 2, "é": 16, "😀": 17, "￿": 3, None: 5, "": 8}
    langs = [lang for lang, width in widths.items() for _ in range(width)]
    ids = rng.sample([*range(-50, 400), 1 << 62], len(langs))
    regular_rows = [
        (n, generate_text(rng, 5), lang, "web", 30) for n, lang in zip(ids, langs)
    ]
    long_text = "é" * 500_000
    edge_case_rows = [
        (500, None, "fr", None, None),
        (501, "", "fr", "", 0),
        (502, long_text, "fr", "-", 1),
    ]
    non_unique_id_rows = [
        (503, "a", "fr", "x", 1),
        (503, "b", "fr", "x", 1),
        (None, "c", "fr", "x", 1),
    ]
    return [
        *regular_rows,
        *edge_case_rows,
        *non_unique_id_rows,
        *[(504, "again", "fr", "x", 5)] * 40,
    ]


@pytest.fixture(scope="module")
def manifest(spark, rows):
    conflicting_columns = {
        name: lit("x") for name in ("leaf", "group", "place", "tree", "proof", "root")
    }
    documents = create_df(spark, DOCUMENTS_SCHEMA, rows).withColumns(
        conflicting_columns
    )
    return merkle.build_manifest(documents, block_height=3)


def test_root_and_proofs_match_reference(manifest, rows):
    root, expected = build_reference_manifest(rows)
    assert manifest.root == root
    assert (
        collect_proofs(merkle.with_proofs(manifest, manifest.leaves, batch_leaves=23))
        == expected
    )


def test_reloaded_manifest_proves_non_contiguous_leaves(
    spark, manifest, rows, tmp_path
):
    merkle.save_manifest(manifest, str(tmp_path))
    loaded = merkle.load_manifest(spark, str(tmp_path))
    assert loaded[2:] == manifest[2:]
    proofs_df = merkle.with_proofs(
        loaded, loaded.leaves.filter("place % 7 = 3"), batch_leaves=100
    )
    assert collect_proofs(proofs_df) == build_reference_manifest(rows)[1][3::7]


def test_multiproof_contains_only_off_path_siblings():
    rng = random.Random(1)
    for width in range(1, 70):
        leaves = rng.sample(range(width), rng.randint(1, width))
        levels = range((width - 1).bit_length())
        all_nodes = {
            (level, leaf >> level) for leaf in range(width) for level in levels
        }
        path_nodes = {(level, leaf >> level) for leaf in leaves for level in levels}
        siblings = {(level, index ^ 1) for level, index in path_nodes}
        assert list(missing_siblings(leaves, width)) == sorted(
            siblings & all_nodes - path_nodes
        )


def test_batch_fetches_each_node_once_and_at_most_two_per_level(manifest):
    multiproofs_df = merkle.build_multiproofs(
        manifest, manifest.leaves, batch_leaves=50
    )
    level_counts_df = multiproofs_df.groupBy(
        "batch", col("tree") == TOP_TREE_ID, "level"
    ).count()
    assert {row["count"] for row in level_counts_df.collect()} == {1, 2}
    assert merkle.build_multiproofs(
        manifest, manifest.leaves, batch_leaves=1000
    ).isEmpty()


def test_audit_flags_only_changed_missing_and_added_rows(spark, manifest, rows):
    changed_rows = [
        (500, "", "fr", None, None),
        (501, "", "de", "", 0),
        (503, "B", "fr", "x", 1),
    ]
    removed_keys = {(500, None), (501, ""), (503, "b"), (None, "c")}
    added_row = (600, "new", "fr", "x", 3)
    modified_df = create_df(
        spark,
        DOCUMENTS_SCHEMA,
        [*(r for r in rows if r[:2] not in removed_keys), *changed_rows, added_row],
    )
    audit_rows = merkle.audit_documents(
        manifest, modified_df, batch_leaves=64
    ).collect()
    assert len(audit_rows) == len(rows)
    assert all(row.verified == (row.folded_root == manifest.root) for row in audit_rows)

    failed = {row.doc_id: row for row in audit_rows if not row.verified}
    assert len(failed) == sum(not row.verified for row in audit_rows)
    assert set(failed) == {500, 501, 503, None} and failed[None].folded_root is None
    node = compute_leaf_hash(changed_rows[0])
    for left, right in failed[500].proof:
        node = digest(left or "", node, right or "")
    assert failed[500].folded_root == node
    unrecorded_df = merkle.find_unrecorded_documents(manifest, modified_df)
    assert collect_sorted_rows(unrecorded_df, "doc_id") == [
        (500,),
        (501,),
        (503,),
        (600,),
    ]


@pytest.mark.parametrize("rows", [[], [(1, "only", None, "web", 4)]])
def test_empty_tree_has_no_root_and_single_leaf_is_root(spark, rows):
    documents = create_df(spark, DOCUMENTS_SCHEMA, rows)
    manifest = merkle.build_manifest(documents)
    assert manifest.root == (compute_leaf_hash(rows[0]) if rows else None)
    audit_df = merkle.audit_documents(manifest, documents)
    actual = collect_sorted_rows(
        audit_df, "subroot", merkle.proof_digest(col("proof")), "verified"
    )
    assert actual == [(compute_leaf_hash(row), digest(), True) for row in rows]
