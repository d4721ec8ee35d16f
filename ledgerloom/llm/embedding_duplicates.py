"""Near-duplicate embedding detection: binary codes generate candidates, exact cosine verifies them.

The hash tables are partitioned into cells of bounded size and cost, and only codes are shuffled at
first. Vectors are then joined to the cells where they have a candidate. Each cell emits link counts
and a spanning forest, so the pairs of a large cluster are counted but never materialised.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    shiftright,
    size,
    sqrt,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from ledgerloom.llm.arrays import bounded_slices, arrow_to_matrix, iter_groups
from ledgerloom.llm.binary_codes import (
    PAGE_BITS,
    Quantiser,
    fit_quantiser,
    normalize_rows,
)
from ledgerloom.llm.components import find_connected_components, with_component_ids
from ledgerloom.llm.forest import UnionFind
from ledgerloom.llm.hamming_tables import (
    ENTRY_COLUMNS,
    CellLookups,
    build_table_entries,
)
from ledgerloom.llm.ordering import bounded_sample
from ledgerloom.llm.racks import (
    PartitionSettings,
    assign_partitions,
    choose_partition_count,
    search_partitions,
)
from ledgerloom.llm.vectors import deduplicate_vectors
from ledgerloom.operators.hot_groups import salted_left_join
from ledgerloom.session import materialize_as_table, get_shuffle_partitions

_POINTS_PER_BATCH = 1024
_COSINES_PER_STEP = 1 << 21

_COUNT_SCHEMA = pa.schema({"vec_id": pa.int64(), "partners": pa.int64()})


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float,
    recall: float = 0.999,
    sample_rows: int = 4096,
    block_rows: int = 8192,
    cell_pairs: int = 4_000_000,
    seed: int = 0,
) -> DataFrame:
    """Link vectors with the same `label` whose double-precision cosine is at least `threshold`.

    Returns each `vec_id` with `n_links` (direct links found), `component_id` (the smallest id in
    its connected component) and `kept` (true for that id). There are no false positives, but links
    can be missed. Each vector probes enough to find its farthest possible neighbour with expected
    probability `recall` (see `binary_codes`); use `measure_recall` to get the actual recall. A
    `recall` of 1 is exact: it compares all pairs within a label, block by block.

    The codes are trained on at most `sample_rows` vectors, but every vector is indexed. A cell has
    at most two blocks of about `block_rows` entries, and about `cell_pairs` pairs with equal keys.

    Edge cases: a vector that is null, empty, zero or non-finite, or has a null label, gets no
    links. Exact duplicates are always linked. Vectors of different dimensions never are. A
    duplicate id counts once, and rows with a null id are dropped. Empty input returns no rows.
    Other columns are ignored.
    """
    if not (0 < threshold <= 1 and 0 < recall <= 1):
        raise ValueError("the threshold and the recall must be above 0 and at most 1")
    vectors = materialize_as_table(
        _with_fingerprints(deduplicate_vectors(embeddings, "label"))
    )
    points = materialize_as_table(_deduplicate_vectors(vectors))
    quantiser = _fit_quantiser_on_sample(points, threshold, recall, sample_rows, seed)
    cells = _cells(points, quantiser, block_rows, cell_pairs)
    links = materialize_as_table(_rerank(cells, points, quantiser, threshold))

    components = find_connected_components(
        links.select(col("vec_id").alias("src"), "dst")
    )
    link_counts = links.groupBy("vec_id").agg(F.sum("n_links").alias("n_links"))
    per_point = with_component_ids(
        points.join(link_counts, "vec_id", "left"), components, "vec_id"
    )
    n_links = (zeroifnull("n_links") + col("copies") - 1).alias("n_links")
    per_vector = salted_left_join(
        vectors.select("vec_id", "fingerprint"),
        per_point.select("fingerprint", n_links, "component_id"),
        ["fingerprint"],
        ["vec_id"],
    )
    component_id = coalesce("component_id", "vec_id")
    return per_vector.select(
        "vec_id",
        zeroifnull("n_links").alias("n_links"),
        component_id.alias("component_id"),
        (component_id == col("vec_id")).alias("kept"),
    )


def measure_recall(
    embeddings: DataFrame,
    results: DataFrame,
    threshold: float,
    is_probe: Column,
    partition_settings: PartitionSettings = PartitionSettings(),
) -> float:
    """Return the recall of `results`, the output of `find_near_duplicate_vectors`, on probe vectors.

    Vectors matching `is_probe`, a predicate on `vec_id`, are compared with all others by brute
    force to get the ground truth.
    """
    vectors = materialize_as_table(
        _with_scope(deduplicate_vectors(embeddings, "label").dropna())
    )
    num_partitions = choose_partition_count(vectors, partition_settings.rack_rows)

    def load_partition(partition: pa.Table) -> Callable[[pa.Table], pa.Table]:
        groups = iter_groups(partition, "scope")
        vectors_by_scope = {
            scope: normalize_rows(arrow_to_matrix(rows["embedding"]))
            for scope, rows in groups
        }
        return lambda probes: _count_neighbours(vectors_by_scope, probes, threshold)

    probes = vectors.where(is_probe).drop("label")
    counts = search_partitions(
        assign_partitions(vectors, num_partitions),
        num_partitions,
        probes,
        load_partition,
        _COUNT_SCHEMA,
        partition_settings,
    )
    # Subtract each probe's match with itself.
    ground_truth = counts.groupBy("vec_id").agg(
        greatest(F.sum("partners") - 1, lit(0)).alias("links")
    )
    recall_row = (
        ground_truth.join(results, "vec_id")
        .agg(try_divide(F.sum("n_links"), F.sum("links")))
        .first()
    )
    return 1.0 if recall_row[0] is None else recall_row[0]


def _count_neighbours(
    vectors_by_scope: dict[tuple, np.ndarray], probes: pa.Table, threshold: float
) -> pa.Table:
    counts = [_COUNT_SCHEMA.empty_table()]
    for scope, rows in iter_groups(probes, "scope"):
        if scope in vectors_by_scope:
            queries, corpus = (
                normalize_rows(arrow_to_matrix(rows["embedding"])),
                vectors_by_scope[scope],
            )
            batches = bounded_slices(
                np.full(len(corpus), len(queries)), _COSINES_PER_STEP
            )
            n_neighbours = sum(
                (queries @ corpus[batch].T >= threshold).sum(axis=1)
                for batch in batches
            )
            counts.append(
                pa.table([rows["vec_id"], n_neighbours], schema=_COUNT_SCHEMA)
            )
    return pa.concat_tables(counts)


def _with_scope(vectors: DataFrame) -> DataFrame:
    """Add the blocking key `scope`, a hash of label and dimension. Comparisons stay within a scope."""
    return vectors.withColumn("scope", xxhash64("label", size("embedding")))


def _with_fingerprints(vectors: DataFrame) -> DataFrame:
    """Add a 128-bit `fingerprint` to detect exact duplicates; null if the label or embedding is null."""
    hashes = (xxhash64(lit(salt), "label", "embedding") for salt in range(2))
    is_valid = col("label").isNotNull() & col("embedding").isNotNull()
    return vectors.withColumn("fingerprint", when(is_valid, array(*hashes)))


def _deduplicate_vectors(vectors: DataFrame) -> DataFrame:
    """Keep the smallest `vec_id` per fingerprint, with the size of its group in `copies`."""
    groups = vectors.dropna(subset="fingerprint").groupBy("fingerprint")
    representatives = groups.agg(
        F.min("vec_id").alias("vec_id"), count("*").alias("copies")
    )
    return _with_scope(vectors.join(representatives.drop("fingerprint"), "vec_id"))


def _fit_quantiser_on_sample(
    points: DataFrame, threshold: float, recall: float, sample_rows: int, seed: int
) -> Quantiser:
    sample_table = (
        bounded_sample(points, "vec_id", sample_rows, seed)
        .select("embedding")
        .toArrow()
    )
    sample = normalize_rows(
        arrow_to_matrix(sample_table["embedding"])
        if len(sample_table)
        else np.ones((1, 1))
    )
    max_scope_rows = points.groupBy("scope").count().agg(F.max("count")).first()[0] or 0
    return fit_quantiser(sample, threshold, recall, max_scope_rows, seed)


def _cells(
    points: DataFrame, quantiser: Quantiser, block_rows: int, cell_pairs: int
) -> DataFrame:
    """Build the hash table entries and replicate each to every `cell` where it may have a match.

    Pages are hash-partitioned into slots. A slot with too many entries or pairs is split into
    blocks, and each pair of its blocks forms a cell, so the limits never drop a candidate.
    """

    def encode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _POINTS_PER_BATCH):
                yield build_table_entries(
                    batch.slice(start, _POINTS_PER_BATCH), quantiser
                )

    encoded = materialize_as_table(
        points.select("vec_id", "scope", "embedding").mapInArrow(
            encode_batches, ENTRY_COLUMNS
        )
    )
    num_slots = lit(1 + 4 * encoded.count() // block_rows)
    entries = encoded.withColumn(
        "slot", pmod(xxhash64(shiftright("key", PAGE_BITS)), num_slots)
    )
    blocks_by_rows = F.sum("count") / block_rows
    blocks_by_pairs = sqrt(F.sum(F.pow("count", 2)) / cell_pairs)
    num_blocks = ceil(greatest(blocks_by_rows, blocks_by_pairs)).alias("blocks")
    block_counts = materialize_as_table(
        entries.groupBy("slot", "key").count().groupBy("slot").agg(num_blocks)
    )
    return (
        salted_left_join(entries, block_counts, ["slot"], ["vec_id"])
        .withColumn("block", pmod(F.hash("vec_id"), "blocks"))
        .withColumn("partner", explode(sequence(lit(0), col("blocks") - 1)))
        .withColumn(
            "cell",
            array("slot", least("block", "partner"), greatest("block", "partner")),
        )
        .drop("slot", "blocks")
    )


def _rerank(
    cells: DataFrame, points: DataFrame, quantiser: Quantiser, threshold: float
) -> DataFrame:
    """Verify candidates, returning each linked point's `n_links` and union-find root `dst` per cell."""

    def filter_candidates(cell: pa.Table) -> pa.Table:
        return cell.filter(CellLookups(cell).has_candidate())

    def find_links(cell: pa.Table) -> pa.Table:
        return _find_cell_links(cell, quantiser, threshold)

    def group_by_cell(df: DataFrame) -> GroupedData:
        return df.repartition(get_shuffle_partitions(df.sparkSession), "cell").groupBy(
            "cell"
        )

    candidates = group_by_cell(cells).applyInArrow(filter_candidates, cells.schema)
    with_vectors = candidates.join(
        points.select("vec_id", "label", "copies", "embedding"), "vec_id"
    )
    return group_by_cell(with_vectors).applyInArrow(
        find_links, "vec_id bigint, dst bigint, n_links bigint"
    )


def _find_cell_links(
    cell: pa.Table, quantiser: Quantiser, threshold: float
) -> pa.Table:
    unit_vectors = normalize_rows(arrow_to_matrix(cell["embedding"]))
    copies = cell["copies"].to_numpy()
    label_codes = pd.factorize(cell["label"].to_numpy())[0]
    union_find = UnionFind(len(cell))
    n_links = np.zeros(len(cell), dtype=np.int64)
    for left, right in CellLookups(cell).links(unit_vectors, quantiser, threshold):
        is_same_label = label_codes[left] == label_codes[right]
        left = left[is_same_label]
        right = right[is_same_label]
        np.add.at(n_links, left, copies[right])
        np.add.at(n_links, right, copies[left])
        union_find.join(left, right)
    linked = np.flatnonzero(n_links)
    vec_id = cell["vec_id"].to_numpy()
    return pa.table(
        {
            "vec_id": vec_id[linked],
            "dst": vec_id[union_find.roots(linked)],
            "n_links": n_links[linked],
        }
    )
