"""Merkle manifest for a corpus: a root hash over all documents, and an inclusion proof for each.

Each group of documents (by default, each language) has its own tree with leaves sorted by `doc_id`.
The roots of these trees, the subroots, are the leaves of a top-level tree. Given a trusted root,
any document or group can be verified without access to the others.

Proofs are generated in batches. Each batch determines which nodes cannot be derived from its own
leaves, fetches each of them once, and expands them into per-leaf proofs (see `octopus`). A batch of
consecutive leaves therefore fetches at most two nodes per level, and proofs are never shuffled.

Edge cases: every row becomes a leaf, and rows with the same id are ordered by digest. Null groups
and ids sort first. Null and empty values hash differently, and long texts are hashed in full. An
empty table has no leaves, no proofs and a root of None. Extra columns are ignored.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    expr,
    lit,
    octet_length,
    sha2,
    shiftright,
    struct,
    transform,
    when,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema

from ledgerloom.llm import octopus
from ledgerloom.llm.ordering import with_global_index
from ledgerloom.operators.hot_groups import salted_left_join
from ledgerloom.session import materialize_as_table, get_shuffle_partitions
from ledgerloom.sources.table_folder import ChangeSet, TableFolder

_COORDINATES = ["tree", "level", "index"]
_REQUEST_SCHEMA = pa.schema(dict.fromkeys(["batch", *_COORDINATES], pa.int64()))
_NODE_SCHEMA = pa.schema(
    dict.fromkeys([*_COORDINATES, "width"], pa.int64()) | {"digest": pa.string()}
)


@dataclass(frozen=True)
class ManifestLayout:
    """The `columns` hashed into each leaf, and the `group_by` column (one tree per value)."""

    columns: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text")
    group_by: str = "lang"


class Manifest(NamedTuple):
    """The data needed to generate inclusion proofs for a corpus.

    leaves: each document's `doc_id`, `group`, `leaf` digest and global position (`place`), plus
        its `tree`, its `index` in that tree and the tree's leaf count (`width`).
    nodes: the `digest` at each `tree`, `level` and `index`, including the leaves.
    """

    leaves: DataFrame
    nodes: DataFrame
    root: str | None
    tree_count: int
    layout: ManifestLayout


def leaf_digest(columns: Sequence[str]) -> Column:
    """Return the SHA-256 of the columns, each encoded as `<byte length>:<value>` or `-` if null."""
    values = (col(name).cast("string") for name in columns)
    prefixed = (
        concat(octet_length(value).cast("string"), lit(":"), value) for value in values
    )
    return sha2(concat(*(coalesce(value, lit("-")) for value in prefixed)), 256)


def build_manifest(
    documents: DataFrame,
    layout: ManifestLayout = ManifestLayout(),
    block_height: int = 14,
) -> Manifest:
    """Hash each document once and build Merkle trees over the digests, without shuffling any text.

    Each task computes `block_height` levels above a block of `2 ** block_height` adjacent nodes, so
    three passes cover any realistic tree size and no group is collected into a single task.
    """
    if block_height < 1:
        raise ValueError(f"a block must be at least one level high, not {block_height}")
    # Wrap the group in a struct to make the join key null-safe.
    group_key = struct(col(layout.group_by).alias("value")).alias("group")
    hashed = documents.select(
        "doc_id", group_key, leaf_digest(layout.columns).alias("leaf")
    )
    indexed = with_global_index(hashed, "place", "group", "doc_id", "leaf")
    group_sizes = indexed.groupBy("group").agg(
        F.min("place").alias("first"), count("*").alias("width")
    )
    trees = materialize_as_table(with_global_index(group_sizes, "tree", "first"))
    tree_count, max_width = trees.agg(count("*"), zeroifnull(F.max("width"))).first()
    leaves = materialize_as_table(
        salted_left_join(indexed, trees, ["group"], ["place"])
        .withColumns(
            {"group": col("group.value"), "index": col("place") - col("first")}
        )
        .drop("first")
    )

    nodes = _build_trees(
        leaves.withColumnRenamed("leaf", "digest"), max_width, block_height
    )
    subroots = _filter_roots(nodes).withColumns(
        {
            "index": col("tree"),
            "tree": lit(octopus.TOP_TREE_ID),
            "width": lit(tree_count),
        }
    )
    top_nodes = _build_trees(subroots, tree_count, block_height)
    root_row = _filter_roots(top_nodes).first()
    return Manifest(
        leaves, nodes.union(top_nodes), root_row and root_row.digest, tree_count, layout
    )


def save_manifest(manifest: Manifest, folder: str) -> None:
    """Publish a manifest atomically, replacing any previous manifest in the folder."""
    tables = {"manifest_leaves": manifest.leaves, "manifest_nodes": manifest.nodes}
    metadata = {
        "root": manifest.root,
        "tree_count": manifest.tree_count,
        **vars(manifest.layout),
    }
    TableFolder(manifest.leaves.sparkSession, folder).publish(
        ChangeSet(replace=tables), metadata
    )


def load_manifest(spark: SparkSession, folder: str) -> Manifest:
    """Load the latest manifest saved to a folder."""
    store = TableFolder(spark, folder)
    tables = store["manifest_leaves"], store["manifest_nodes"]
    layout = ManifestLayout(tuple(store.mark("columns")), store.mark("group_by"))
    return Manifest(*tables, store.mark("root"), store.mark("tree_count"), layout)


def build_multiproofs(
    manifest: Manifest, leaves: DataFrame, batch_leaves: int = 4096
) -> DataFrame:
    """Return the minimal nodes needed to prove each `batch` of a subset of `manifest.leaves`."""
    tree_count = manifest.tree_count

    def build_node_requests(batch: pa.Table) -> pa.Table:
        batch_id = batch["batch"][0].as_py()
        nodes = octopus.missing_nodes(batch, tree_count)
        rows = [dict(zip(_REQUEST_SCHEMA.names, (batch_id, *node))) for node in nodes]
        return pa.Table.from_pylist(rows, _REQUEST_SCHEMA)

    positions = _assign_batches(
        leaves.select("place", "tree", "width", "index"), batch_leaves
    )
    requests = positions.groupBy("batch").applyInArrow(
        build_node_requests, from_arrow_schema(_REQUEST_SCHEMA)
    )
    # Salt the join: nodes near the root are hot keys, requested by almost every batch.
    nodes = manifest.nodes.drop("width")
    return salted_left_join(
        materialize_as_table(requests), nodes, _COORDINATES, ["batch"]
    ).dropna()


def with_proofs(
    manifest: Manifest, leaves: DataFrame, batch_leaves: int = 4096
) -> DataFrame:
    """Add `subroot` and `proof` columns to a subset of `manifest.leaves`, which is read twice.

    A proof has one step per level up to the root, holding either the `left` or the `right` sibling.
    A task holds the proofs of at most `batch_leaves` leaves. Extra columns are preserved, except
    that `batch`, `subroot` and `proof` are overwritten.
    """
    tree_count = manifest.tree_count

    def expand_batch_proofs(batch: pa.Table, multiproof: pa.Table) -> pa.Table:
        return octopus.expand_proofs(batch, multiproof, tree_count)

    batches = _assign_batches(leaves.drop("subroot", "proof"), batch_leaves)
    proof_columns = {"subroot": lit(""), "proof": lit(None).cast(octopus.PROOF_TYPE)}
    # Proofs are far larger than their leaves, so stop AQE from coalescing small input partitions.
    leaf_groups, node_groups = (
        df.repartition(get_shuffle_partitions(df.sparkSession), "batch").groupBy(
            "batch"
        )
        for df in (batches, build_multiproofs(manifest, leaves, batch_leaves))
    )
    return leaf_groups.cogroup(node_groups).applyInArrow(
        expand_batch_proofs, batches.withColumns(proof_columns).schema.toNullable()
    )


def compute_root_from_proof(leaf: Column, proof: Column) -> Column:
    """Recompute the root hash from a leaf digest and its proof."""
    return aggregate(
        proof,
        leaf,
        lambda acc, step: sha2(concat_ws("", step.left, acc, step.right), 256),
    )


def proof_digest(proof: Column) -> Column:
    """Return the SHA-256 of a proof's sibling digests, concatenated from leaf to root."""
    siblings = transform(proof, lambda step: coalesce(step.left, step.right))
    return sha2(concat_ws("", siblings), 256)


def audit_documents(
    manifest: Manifest, documents: DataFrame, batch_leaves: int = 4096
) -> DataFrame:
    """Verify a copy of the corpus, returning each leaf with its proof and verification result.

    `presented` is the digest of the copy's document with the same id, `folded_root` is the root
    recomputed from that digest and the leaf's proof, and `verified` is whether it equals the
    manifest's `root`. If the id is missing from the copy, both digests are null. If the id is
    duplicated, an unchanged row is preferred, falling back to the row with the smallest digest.
    """
    id_key = struct("doc_id").alias("identity")
    copy_digests = materialize_as_table(_digests(manifest, documents).distinct())
    distinct_digests = copy_digests.select(
        "leaf", col("leaf").alias("unchanged")
    ).distinct()
    min_digest_by_id = copy_digests.groupBy(id_key).agg(F.min("leaf").alias("namesake"))
    matched = salted_left_join(
        manifest.leaves.select("*", id_key), distinct_digests, ["leaf"], ["place"]
    )
    leaves_to_verify = materialize_as_table(
        salted_left_join(
            materialize_as_table(matched), min_digest_by_id, ["identity"], ["place"]
        ).select(
            *manifest.leaves.columns,
            coalesce("unchanged", "namesake").alias("presented"),
        )
    )
    computed_root = compute_root_from_proof(col("presented"), col("proof"))
    return (
        with_proofs(manifest, leaves_to_verify, batch_leaves)
        .withColumn("root", lit(manifest.root).cast("string"))
        .withColumn("folded_root", when(col("presented").isNotNull(), computed_root))
        .withColumn("verified", col("folded_root").eqNullSafe(col("root")))
    )


def find_unrecorded_documents(manifest: Manifest, documents: DataFrame) -> DataFrame:
    """Return the distinct `doc_id` and `leaf` of rows not in the manifest (new or modified)."""
    recorded_digests = manifest.leaves.select("leaf").distinct()
    return (
        _digests(manifest, documents)
        .distinct()
        .join(recorded_digests, "leaf", "left_anti")
    )


def _digests(manifest: Manifest, documents: DataFrame) -> DataFrame:
    return documents.select(
        "doc_id", leaf_digest(manifest.layout.columns).alias("leaf")
    )


def _assign_batches(leaves: DataFrame, batch_leaves: int) -> DataFrame:
    return leaves.withColumn("batch", expr(f"place div {batch_leaves}"))


def _filter_roots(nodes: DataFrame) -> DataFrame:
    return nodes.where("width <= shiftleft(1L, level)")


def _build_trees(leaves: DataFrame, max_width: int, block_height: int) -> DataFrame:
    """Compute all nodes of the given trees, each of which has at most `max_width` leaves."""

    def build_subtree(block: pa.Table) -> pa.Table:
        tree, width, base_level = (
            block[name][0].as_py() for name in ("tree", "width", "level")
        )
        nodes, rows = (
            dict(zip(block["index"].to_pylist(), block["digest"].to_pylist())),
            [],
        )
        for level in range(
            base_level + 1,
            min(base_level + block_height, octopus.tree_height(width)) + 1,
        ):
            nodes, common_fields = octopus.compute_parent_level(nodes), dict(
                tree=tree, level=level, width=width
            )
            rows += [
                dict(common_fields, index=index, digest=digest)
                for index, digest in nodes.items()
            ]
        return pa.Table.from_pylist(rows, _NODE_SCHEMA)

    schema = from_arrow_schema(_NODE_SCHEMA)
    node_dfs = [leaves.withColumn("level", lit(0)).to(schema)]
    for base_level in range(0, octopus.tree_height(max(max_width, 1)), block_height):
        frontier = node_dfs[-1].where(
            (col("level") == base_level) & (col("width") > 1 << base_level)
        )
        blocks = frontier.withColumn("block", shiftright("index", block_height))
        ancestors = blocks.groupBy("tree", "block").applyInArrow(build_subtree, schema)
        node_dfs.append(materialize_as_table(ancestors))
    return reduce(DataFrame.union, node_dfs)
