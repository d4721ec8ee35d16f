"""An exact self-join of documents on the Jaccard similarity of their word shingles.

`inverted_lists` finds the lists that contain each document. Exact duplicates are then collapsed,
and the remaining documents that share enough shingles are partitioned into shards of bounded size,
with near-duplicates mostly co-located. Each document uses DivideSkip to probe its own shard, where
it is a *resident*, and any other shard that has one of its prefix lists, where it is a *visitor*.

For clustering, most of those probes are redundant. A list is resolved once all its members outside
one cluster have probed, since any link between two clusters then has an endpoint that did. So a
list's most central member probes first, followed only by the members still outside the largest
cluster. A group of a million near-duplicates costs about one comparison per member.

Texts that are similar but below the threshold, such as those from one template, must all probe, and
their lists are long. Each task therefore has a work budget. Probes over budget are deferred with
the length of the lists they will merge, and a second pass balances them across the executors.

Words are runs of characters other than ASCII whitespace, with A to Z lowercased. A text with fewer
words than a shingle is a single shingle.

Edge cases: a null or blank text has no shingles and no links. Long texts are not truncated. The
threshold is inclusive. Every row is a document, and rows with the same id are in the same cluster.
A row with a null id has no links and a null cluster. An empty table returns no rows. Other columns
are ignored.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    ceil,
    col,
    count,
    floor,
    greatest,
    inline,
    lit,
    max_by,
    pmod,
    struct,
    xxhash64,
)

from ledgerloom.llm.arrays import (
    from_list_array,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_starts,
)
from ledgerloom.llm.components import find_connected_components, with_component_ids
from ledgerloom.llm.divide_skip import InvertedIndex, SearchPlan, DocumentProfile
from ledgerloom.llm.forest import UnionFind
from ledgerloom.llm.inverted_lists import build_document_profiles
from ledgerloom.llm.ordering import seeded_fraction, with_offsets
from ledgerloom.operators.hot_groups import salted_left_join
from ledgerloom.session import materialize_as_table, get_shuffle_partitions

_LINK_COLUMNS = "src bigint, dst bigint"
_HANDED_ON_COLUMNS = "profile bigint, shard bigint, entries int, work bigint"

# Fixed overhead of a document in a shard, on top of its lists, measured in list entries.
_ENTRIES_PER_DOCUMENT = 32

# A probe is exempt from the budget if it merges at most this many entries per entry of its document.
_FREE_WORK_PER_ENTRY = 4

# Target maximum of second-pass probe batches per partition, since each needs a copy of its shard.
_PARTIES_PER_PARTITION = 2

_MANY_SEARCHES = 32


@dataclass(frozen=True)
class JoinSettings:
    """Similarity parameters and per-task limits.

    The limits are the bytes of text a task shingles (`chunk_bytes`), the inverted list entries it
    holds (`shard_entries`) and the entries it merges (`cell_work`). None of them affects the result.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    chunk_bytes: int | None = None
    shard_entries: int = 500_000
    cell_work: int = 500_000

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.ratio <= 1:
            raise ValueError(
                "shingles need a word, and the threshold must be above 0, at most 1"
            )

    @property
    def ratio(self) -> Fraction:
        """The threshold as an exact fraction."""
        return Fraction(self.threshold).limit_denominator(1_000_000)


class SimilarPairs(NamedTuple):
    """All similar pairs, with exact duplicates collapsed to one representative.

    members: each `doc_id` that may have a match, with the `representative` of its exact duplicates.
    pairs: representatives with `src` < `dst`, and their `overlap` and `jaccard` similarity.
    """

    members: DataFrame
    pairs: DataFrame


def find_duplicate_clusters(
    documents: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles` and `component_id`, the smallest id in its cluster."""
    profiles, indexed, postings = _index(documents, settings)
    search = _ShardedSearch(
        indexed, settings, _find_cell_spanning_forest, _LINK_COLUMNS
    )
    components = find_connected_components(
        search.run(_visits(_most_central_postings(postings), postings))
    )

    links = components.toDF("src", "dst").union(
        _map_to_representatives(profiles, indexed)
    )
    remaining_probes = _visits(_exclude_largest_cluster(postings, components), postings)
    if not remaining_probes.isEmpty():
        links = links.union(search.run(remaining_probes, residents_search=False))
    doc_sizes = profiles.select("doc_id", "n_shingles")
    return with_component_ids(doc_sizes, find_connected_components(links), "doc_id")


def find_similar_pairs(
    documents: DataFrame, settings: JoinSettings = JoinSettings()
) -> SimilarPairs:
    """Return all similar pairs of distinct texts. The output can be quadratic in cluster size."""
    profiles, indexed, postings = _index(documents, settings)
    schema = f"{_LINK_COLUMNS}, overlap bigint, jaccard double"
    pairs = _ShardedSearch(indexed, settings, _find_cell_pairs, schema).run(
        _visits(postings, postings)
    )
    return SimilarPairs(_map_to_representatives(profiles, indexed), pairs)


def count_links(similar_pairs: SimilarPairs) -> DataFrame:
    """Return the `doc_id` of each linked row and `n_links`, its number of directly linked rows.

    Exact duplicates are counted through their representatives and never expanded into pairs.
    """
    members = materialize_as_table(similar_pairs.members)
    pairs = materialize_as_table(similar_pairs.pairs.select("src", "dst"))
    join_key = ["representative"]
    group_sizes = members.groupBy(*join_key).agg(count("*").alias("copies"))
    edges = pairs.union(pairs.select("dst", "src")).toDF("linked", *join_key)
    neighbor_sizes = salted_left_join(edges, group_sizes, join_key, ["linked"]).select(
        "linked", "copies"
    )
    totals = (
        group_sizes.union(neighbor_sizes)
        .groupBy(*join_key)
        .agg((F.sum("copies") - 1).alias("n_links"))
    )
    link_counts = salted_left_join(
        members, totals.filter("n_links > 0"), join_key, ["doc_id"]
    )
    return link_counts.dropna(subset="n_links").select("doc_id", "n_links")


def drop_near_duplicates(
    documents: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Keep one row per cluster, the one with the smallest id, plus all rows with a null id."""
    clusters = find_duplicate_clusters(documents, settings)
    canonical_ids = clusters.filter(col("doc_id") == col("component_id")).select(
        "doc_id"
    )
    rows = documents.select("doc_id", struct("*").alias("row")).join(
        canonical_ids, "doc_id", "left_semi"
    )
    deduplicated = rows.groupBy("doc_id").agg(
        max_by("row", xxhash64("row.text")).alias("row")
    )
    return deduplicated.select("row.*").union(documents.filter(col("doc_id").isNull()))


def _index(
    documents: DataFrame, settings: JoinSettings
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return all profiles, the indexed profiles, and the postings of lists that span shards."""
    profiles = materialize_as_table(
        build_document_profiles(
            documents, settings.shingle_words, settings.ratio, settings.chunk_bytes
        )
    )
    indexed = materialize_as_table(_assign_shards(profiles, settings.shard_entries))
    return profiles, indexed, materialize_as_table(_cross_shard_postings(indexed))


def _assign_shards(profiles: DataFrame, shard_entries: int) -> DataFrame:
    """Keep one `profile` per fingerprint and assign its `shard` by `home`, splitting oversized slots."""
    candidates = profiles.dropna(subset="fingerprint")
    entries = (F.size("lists") + _ENTRIES_PER_DOCUMENT).alias("entries")
    groups = candidates.groupBy("fingerprint", "home", entries)
    representatives = materialize_as_table(groups.agg(F.min("doc_id").alias("doc_id")))

    total_entries = representatives.agg(F.sum("entries")).first()[0] or 0
    num_slots = max(
        get_shuffle_partitions(profiles.sparkSession),
        math.ceil(2 * total_entries / shard_entries),
    )
    slotted = representatives.withColumn("slot", pmod("home", lit(num_slots)))
    split_counts = slotted.groupBy("slot").agg(
        ceil(F.sum("entries") / shard_entries).alias("parts")
    )
    shard = pmod(F.hash("fingerprint"), "parts") * num_slots + col("slot")
    assignments = salted_left_join(
        slotted, split_counts, ["slot"], ["fingerprint"]
    ).select("fingerprint", "doc_id", "entries", shard.alias("shard"))
    join_keys = ["fingerprint", "doc_id"]
    deduplicated = candidates.join(assignments, join_keys).dropDuplicates(join_keys)
    return deduplicated.withColumn("profile", xxhash64("fingerprint"))


def _map_to_representatives(profiles: DataFrame, indexed: DataFrame) -> DataFrame:
    fingerprints = profiles.select("doc_id", "fingerprint").dropna()
    representatives = indexed.select(
        "fingerprint", col("doc_id").alias("representative")
    )
    members = salted_left_join(
        fingerprints, representatives, ["fingerprint"], ["doc_id"]
    )
    return members.select("doc_id", "representative")


def _cross_shard_postings(indexed: DataFrame) -> DataFrame:
    """Return a row per document and prefix `list`, for lists that are in prefixes on several shards."""
    prefix_lists = F.slice("lists", 1, F.size("largest_partners")).alias("list")
    prefix_entries = arrays_zip(
        prefix_lists, col("largest_partners").alias("largest_partner")
    )
    postings = indexed.select(
        "doc_id",
        "profile",
        "shard",
        "n_shingles",
        "centrality",
        "entries",
        inline(prefix_entries),
    )
    spans_shards = (F.min("shard") < F.max("shard")).alias("spans_shards")
    cross_shard_lists = (
        postings.groupBy("list").agg(spans_shards).filter("spans_shards")
    )
    return (
        salted_left_join(postings, cross_shard_lists, ["list"], ["doc_id"])
        .dropna()
        .drop("spans_shards")
    )


def _most_central_postings(postings: DataFrame) -> DataFrame:
    most_central = max_by(
        struct(*postings.columns), struct("centrality", "doc_id", "shard")
    )
    return (
        postings.groupBy("list").agg(most_central.alias("posting")).select("posting.*")
    )


def _exclude_largest_cluster(postings: DataFrame, components: DataFrame) -> DataFrame:
    clustered = materialize_as_table(with_component_ids(postings, components, "doc_id"))
    largest_clusters = (
        clustered.groupBy("list", "component_id")
        .count()
        .groupBy("list")
        .agg(
            F.max(struct("count", "component_id"))["component_id"].alias(
                "largest_class"
            )
        )
    )
    joined = salted_left_join(clustered, largest_clusters, ["list"], ["doc_id"])
    return joined.filter(col("component_id") != col("largest_class"))


def _visits(probe_postings: DataFrame, postings: DataFrame) -> DataFrame:
    """Route each probe to every other `shard` that shares a prefix list and passes the size filter."""
    shard_bounds = postings.groupBy("list", col("shard").alias("host")).agg(
        F.min("n_shingles").alias("smallest"),
        F.max("largest_partner").alias("largest_welcome"),
    )
    probes = (
        salted_left_join(probe_postings, shard_bounds, ["list"], ["doc_id"])
        .filter(col("host") != col("shard"))
        .filter("smallest <= largest_partner AND n_shingles <= largest_welcome")
        .select("profile", "entries", col("host").alias("shard"))
    )
    return materialize_as_table(probes.distinct())


def _cells(indexed: DataFrame, visits: DataFrame, residents_search: bool) -> DataFrame:
    """Group profiles into cells, each with a shard's residents and one batch (`party`) of visitors.

    The `load` of the probes in a batch sums to about 1.
    """
    queued = with_offsets(
        visits, ["shard"], seeded_fraction(0, "profile"), ["profile"], "load"
    )
    batch_id = floor("offset").alias("party")
    batches = materialize_as_table(queued.select("profile", "shard", batch_id))
    profiles = indexed.drop("fingerprint", "home")
    visitors = profiles.drop("shard").join(batches, "profile")
    # Residents that probe all go in batch 0, whether or not it has visitors.
    shard_batches = batches.filter(col("party") >= int(residents_search)).select(
        "shard", "party"
    )
    residents = profiles.join(shard_batches.distinct(), "shard")
    if residents_search:
        residents = residents.unionByName(profiles.withColumn("party", lit(0)))
    return residents.withColumns(
        {"is_resident": lit(True), "searches": (col("party") == 0) & residents_search}
    ).unionByName(
        visitors.withColumns({"is_resident": lit(False), "searches": lit(True)})
    )


@dataclass(frozen=True)
class _ShardedSearch:
    """Distributed search of the `indexed` profiles. `columns` is the output schema of `search_cell`."""

    indexed: DataFrame
    settings: JoinSettings
    search_cell: Callable[["_Cell"], pa.Table]
    columns: str

    def run(self, visits: DataFrame, residents_search: bool = True) -> DataFrame:
        """Return the matches of the visitors' probes, and of the residents' if `residents_search`."""
        num_partitions = get_shuffle_partitions(visits.sparkSession)
        budget = self.settings.cell_work
        memory_load = col("entries") / self.settings.shard_entries
        cells = _cells(
            self.indexed, visits.withColumn("load", memory_load), residents_search
        )
        results = self._pass(cells, budget, num_partitions)

        deferred = results.dropna(subset="work")
        total_work, total_memory = deferred.agg(
            F.sum("work"), F.sum(memory_load)
        ).first()
        if total_work:
            batch_work = max(
                budget, total_work / (_PARTIES_PER_PARTITION * num_partitions)
            )
            weighted = deferred.withColumn(
                "load", greatest(memory_load, col("work") / batch_work)
            )
            cells = _cells(self.indexed, weighted, residents_search=False)
            results = results.union(
                self._pass(
                    cells, math.inf, math.ceil(total_work / batch_work + total_memory)
                )
            )
        return results.filter(col("work").isNull()).drop(
            "profile", "shard", "entries", "work"
        )

    def _pass(self, cells: DataFrame, budget: float, num_tasks: int) -> DataFrame:
        threshold = self.settings.ratio
        search_cell = self.search_cell

        def search(rows: pa.Table) -> pa.Table:
            cell = _Cell(rows, threshold, budget)
            matches = search_cell(cell)
            return pa.concat_tables(
                [matches, cell.handed_on()], promote_options="default"
            )

        # Spread the batches of a shard across different tasks.
        task_id = pmod(F.hash("shard") + col("party"), lit(num_tasks)).cast("int")
        partitioned = cells.withColumn("task", task_id).repartitionById(
            num_tasks, "task"
        )
        schema = f"{self.columns}, {_HANDED_ON_COLUMNS}"
        return materialize_as_table(
            partitioned.groupBy("task", "shard", "party").applyInArrow(search, schema)
        )


class _Cell:
    """The documents of one cell, indexed with residents first and then by descending centrality."""

    def __init__(self, rows: pa.Table, threshold: Fraction, budget: float):
        sort_keys = [
            (name, "descending") for name in ("is_resident", "centrality", "doc_id")
        ]
        self._rows = rows.sort_by(sort_keys)
        self._budget = budget
        self._handed_on = []
        self.doc_ids, self.sizes, self.is_resident, self.searches, self._entries = (
            self._rows[name].to_numpy()
            for name in ("doc_id", "n_shingles", "is_resident", "searches", "entries")
        )
        counts, self._lists = from_list_array(self._rows["lists"])
        weights = from_list_array(self._rows["weights"])[1]
        self._bounds = lengths_to_offsets(counts)
        self._profiles = [
            DocumentProfile(
                size, self._lists[start:stop], weights[start:stop].astype(np.int64)
            )
            for size, start, stop in zip(
                self.sizes.tolist(), self._bounds, self._bounds[1:]
            )
        ]
        self._index = InvertedIndex(self._profiles[: self.is_resident.sum()], threshold)

    def partners(
        self, doc_idx: int, at_any_cost: bool = False
    ) -> tuple[np.ndarray, np.ndarray] | None:
        """Return the residents similar to a document and their overlaps, or None if over budget."""
        plan = self._plan(doc_idx)
        if plan.work > _FREE_WORK_PER_ENTRY * self._entries[doc_idx]:
            if self._budget <= 0 and not at_any_cost:
                return None
            self._budget -= plan.work
        return self._index.partners(plan)

    def hand_on(self, *documents: int) -> None:
        """Defer the probes of the given documents to the second pass."""
        self._handed_on += documents

    def handed_on(self) -> pa.Table:
        """Return one row per deferred probe of this shard, with its estimated `work`."""
        probes = self._rows.select(["profile", "shard", "entries"])
        work = pa.array(
            [self._plan(doc_idx).work for doc_idx in self._handed_on], pa.int64()
        )
        return probes.take(pa.array(self._handed_on, pa.int64())).append_column(
            "work", work
        )

    def _plan(self, doc_idx: int) -> SearchPlan:
        return self._index.plan(self._profiles[doc_idx])

    def leading_lists(self) -> Iterator[np.ndarray]:
        """Yield the probing residents of each prefix list that has two or more, longest list first."""
        counts = from_list_array(self._rows["largest_partners"])[0] * (
            self.is_resident & self.searches
        )
        list_ids = self._lists[concat_ranges(self._bounds[:-1], counts)]
        order = np.argsort(list_ids, kind="stable")
        members = parent_indices(counts)[order]
        starts = run_starts(list_ids[order])
        lengths = np.diff(starts, append=len(list_ids))
        for list_idx in np.argsort(-lengths, kind="stable")[: (lengths > 1).sum()]:
            yield members[starts[list_idx] : starts[list_idx] + lengths[list_idx]]


def _find_cell_spanning_forest(cell: _Cell) -> pa.Table:
    """Return a spanning forest of the cell's links, probing only as needed to resolve every list."""
    all_docs = np.arange(len(cell.doc_ids))
    forest = UnionFind(len(all_docs))
    is_pending = np.ones(len(all_docs), dtype=bool)

    def probe_or_defer(pending: np.ndarray, at_any_cost: bool = False) -> None:
        """Probe with the first pending document, or defer all of them if over budget."""
        if matches := cell.partners(pending[0], at_any_cost):
            forest.join(np.full(len(matches[0]), pending[0]), matches[0])
            is_pending[pending[0]] = False
        else:
            cell.hand_on(*pending)
            is_pending[pending] = False

    for visitor in all_docs[~cell.is_resident, None]:
        probe_or_defer(visitor)
    for members in cell.leading_lists():
        prev_remaining = math.inf
        while len(members := members[is_pending[members]]) > 1:
            roots = forest.roots(members)
            if roots.min() == roots.max():
                break
            clusters, sizes = np.unique(roots, return_counts=True)
            # On a size tie, skip the least central cluster so that the most central probes first.
            remaining = members[roots != clusters[::-1][sizes[::-1].argmax()]]
            # Ignore the budget while each probe halves a large remainder: it saves more than it costs.
            probe_or_defer(
                remaining,
                at_any_cost=_MANY_SEARCHES <= len(remaining) <= prev_remaining / 2,
            )
            prev_remaining = len(remaining)
    roots = forest.roots(all_docs)
    non_roots = all_docs[roots != all_docs]
    return pa.table(
        {"src": cell.doc_ids[non_roots], "dst": cell.doc_ids[roots[non_roots]]}
    )


def _find_cell_pairs(cell: _Cell) -> pa.Table:
    """Return every link from a probing document to a resident with a greater id."""
    pairs = [np.empty((3, 0), dtype=np.int64)]
    for doc_idx in np.flatnonzero(cell.searches):
        if not (result := cell.partners(doc_idx)):
            cell.hand_on(doc_idx)
            continue
        matches, overlaps = result
        has_greater_id = cell.doc_ids[matches] > cell.doc_ids[doc_idx]
        pairs.append(
            np.stack([np.full(len(matches), doc_idx), matches, overlaps])[
                :, has_greater_id
            ]
        )
    src, dst, overlap = np.hstack(pairs)
    jaccard = overlap / (cell.sizes[src] + cell.sizes[dst] - overlap)
    return pa.table(
        {
            "src": cell.doc_ids[src],
            "dst": cell.doc_ids[dst],
            "overlap": overlap,
            "jaccard": jaccard,
        }
    )
