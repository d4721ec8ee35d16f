"""Test the Jaccard similarity join against a brute-force comparison of shingle sets."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import lit

from ledgerloom.llm import jaccard_join
from ledgerloom.llm.divide_skip import merge_skip
from ledgerloom.llm.jaccard_join import (
    JoinSettings,
    drop_near_duplicates,
    find_duplicate_clusters,
    count_links,
    find_similar_pairs,
)
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    apply_random_edits,
    generate_text,
    compute_reference_components,
)
from tests.support import create_df, collect_sorted_rows

BASELINE_SETTINGS = JoinSettings(shingle_words=4, threshold=0.85)
LOW_MEMORY_SETTINGS = JoinSettings(
    shingle_words=5, threshold=0.8, chunk_bytes=9000, shard_entries=1200, cell_work=1
)
LOW_CELL_WORK_SETTINGS = JoinSettings(shingle_words=4, threshold=0.85, cell_work=1)


def shingles(text, size):
    words = text.encode().lower().split()
    starts = range(max(len(words) - size + 1, bool(words)))
    return frozenset(tuple(words[start : start + size]) for start in starts)


def compute_expected_pairs(shingle_sets, settings):
    overlaps = {
        (a, b): len(shingle_sets[a] & shingle_sets[b])
        for a, b in combinations(sorted(shingle_sets), 2)
    }
    return {
        (a, b): overlap
        for (a, b), overlap in overlaps.items()
        if overlap
        and overlap
        >= settings.ratio * (len(shingle_sets[a]) + len(shingle_sets[b]) - overlap)
    }


@pytest.fixture(scope="module")
def texts():
    """Return near-duplicates around the threshold, a chain of edits, and common-passage texts."""
    rng = random.Random(0)
    hot_text = generate_text(rng, 150)
    passage = generate_text(rng, 90)
    edit_chain = [generate_text(rng, 120)]
    for _ in range(40):
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 2))
    originals = [generate_text(rng, rng.randrange(5, 300)) for _ in range(40)]
    corpus = [
        *(apply_random_edits(rng, hot_text, rng.randrange(8)) for _ in range(200)),
        *(apply_random_edits(rng, text, rng.randrange(4)) for text in originals * 3),
        *(f"{passage} {generate_text(rng, rng.randrange(25))}" for _ in range(60)),
        *(" ".join(hot_text.split()[:num_words]) for num_words in range(60, 150, 6)),
        *edit_chain,
    ]
    rng.shuffle(corpus)
    return dict(enumerate(corpus))


def test_merge_skip_matches_naive_counting():
    rng = random.Random(1)
    for _ in range(300):
        posting_lists = [
            sorted(rng.sample(range(40), rng.randrange(30)))
            for _ in range(rng.randrange(8))
        ]
        weights, min_overlap, counts = (
            [rng.randint(1, 5) for _ in posting_lists],
            rng.randint(1, 15),
            Counter(),
        )
        for doc_ids, weight in zip(posting_lists, weights):
            counts.update(dict.fromkeys(doc_ids, weight))
        expected = sorted(item for item in counts.items() if item[1] >= min_overlap)
        assert list(merge_skip(posting_lists, weights, min_overlap)) == expected


@pytest.mark.parametrize(
    "settings", [BASELINE_SETTINGS, LOW_MEMORY_SETTINGS, LOW_CELL_WORK_SETTINGS]
)
def test_clusters_match_brute_force(spark, texts, settings):
    shingle_sets = {
        n: shingles(text, settings.shingle_words) for n, text in texts.items()
    }
    components = compute_reference_components(
        shingle_sets, compute_expected_pairs(shingle_sets, settings)
    )
    result = find_duplicate_clusters(
        create_df(spark, DOCUMENTS_SCHEMA, texts.items()), settings
    )
    assert collect_sorted_rows(result) == [
        (n, len(shingle_sets[n]), components[n]) for n in texts
    ]


def test_returns_each_similar_pair_of_distinct_texts_once(spark, texts):
    shingle_sets = {
        n: shingles(text, LOW_MEMORY_SETTINGS.shingle_words)
        for n, text in texts.items()
    }
    first_doc_ids = {
        shingle_set: n for n, shingle_set in reversed(shingle_sets.items())
    }
    expected_pairs = compute_expected_pairs(
        {n: shingle_set for shingle_set, n in first_doc_ids.items()},
        LOW_MEMORY_SETTINGS,
    )
    members, pairs = find_similar_pairs(
        create_df(spark, DOCUMENTS_SCHEMA, texts.items()), LOW_MEMORY_SETTINGS
    )
    assert collect_sorted_rows(pairs, "src", "dst", "overlap") == [
        (*pair, n) for pair, n in expected_pairs.items()
    ]
    representatives = dict(collect_sorted_rows(members))
    assert all(
        representatives.get(n, n) == first_doc_ids[shingle_set]
        for n, shingle_set in shingle_sets.items()
    )


def test_balances_search_load_for_templated_texts_without_missing_links(
    spark, monkeypatch
):
    rng = random.Random(3)
    template = generate_text(rng, 200).split()
    texts = [
        " ".join(
            f"{n}-{rng.randrange(8)}" if n % 16 == 10 else w
            for n, w in enumerate(template)
        )
        for _ in range(4000)
    ]
    original_cells, calls = jaccard_join._cells, []

    def spy_cells(indexed, visits, residents_search):
        calls.append((visits, original_cells(indexed, visits, residents_search)))
        return calls[-1][1]

    monkeypatch.setattr(jaccard_join, "_cells", spy_cells)
    result = find_duplicate_clusters(
        create_df(spark, DOCUMENTS_SCHEMA, enumerate(texts))
    )

    shingle_sets = [shingles(text, 5) for text in texts]
    shingle_index = {}
    shingle_ids = [
        [
            shingle_index.setdefault(shingle, len(shingle_index))
            for shingle in shingle_set
        ]
        for shingle_set in shingle_sets
    ]
    matrix = np.zeros((len(shingle_sets), len(shingle_index)), dtype=np.float32)
    np.put_along_axis(matrix, np.array(shingle_ids), 1, axis=1)
    overlaps = matrix @ matrix.T
    links = np.argwhere(
        np.triu(5 * overlaps >= 4 * (2 * len(shingle_sets[0]) - overlaps), 1)
    ).tolist()
    assert len(links) > 50
    assert dict(
        collect_sorted_rows(result, "doc_id", "component_id")
    ) == compute_reference_components(range(4000), links)

    visits, cells = calls[1]
    searches = cells.filter("searches").join(visits, ["profile", "shard"])
    cell_loads = [
        row[-1] for row in searches.groupBy("shard", "party").sum("work").collect()
    ]
    assert max(*cell_loads, JoinSettings().cell_work) < sum(cell_loads) / 6


@pytest.mark.parametrize("settings", [BASELINE_SETTINGS, LOW_CELL_WORK_SETTINGS])
def test_link_counts_match_brute_force(spark, texts, settings):
    shingle_sets = {
        n: shingles(text, BASELINE_SETTINGS.shingle_words) for n, text in texts.items()
    }
    expected = Counter(
        n
        for pair in compute_expected_pairs(shingle_sets, BASELINE_SETTINGS)
        for n in pair
    )
    result = count_links(
        find_similar_pairs(create_df(spark, DOCUMENTS_SCHEMA, texts.items()), settings)
    )
    assert collect_sorted_rows(result) == sorted(expected.items())


@pytest.fixture(scope="module")
def odd_documents(spark):
    def make_numbered_text(num_words):
        return " ".join(f"w{n}" for n in range(num_words))

    long_text = generate_text(random.Random(2), 60_000)
    rows = [
        *enumerate([None, None, "", " \n", "A b", "a\tB ", "a b c", "É", "é"]),
        *(
            (10, make_numbered_text(23)),
            (11, make_numbered_text(20)),
            (12, make_numbered_text(17)),
        ),
        *(
            (20, long_text),
            (21, "another start " + long_text),
            (22, long_text[:100_000]),
        ),
        *((30, "twice the same row"), (30, "twice the same row"), (None, "a b")),
        *((40, "x " * 50), (41, "x " * 5)),
    ]
    conflicting_cols = {
        name: lit("x") for name in ("component_id", "n_shingles", "row")
    }
    return create_df(spark, DOCUMENTS_SCHEMA, rows).withColumns(conflicting_cols)


def test_handles_edge_case_texts_and_inclusive_threshold(odd_documents):
    actual = collect_sorted_rows(
        find_duplicate_clusters(odd_documents, BASELINE_SETTINGS)
    )
    assert len(actual) == odd_documents.count()
    assert {n: root for n, _, root in actual if n != root} == {
        5: 4,
        11: 10,
        21: 20,
        41: 40,
    }
    assert [size for n, size, _ in actual if n in range(13)] == [0] * 4 + [1] * 5 + [
        20,
        17,
        14,
    ]


def test_links_duplicate_rows_but_not_blank_texts(odd_documents):
    result = count_links(find_similar_pairs(odd_documents, BASELINE_SETTINGS))
    assert collect_sorted_rows(result) == [
        (n, 1) for n in (4, 5, 10, 11, 20, 21, 30, 30, 40, 41)
    ]
    assert count_links(
        find_similar_pairs(odd_documents.limit(0), BASELINE_SETTINGS)
    ).isEmpty()


def test_drop_near_duplicates_keeps_one_row_per_cluster(odd_documents):
    deduplicated = drop_near_duplicates(odd_documents, BASELINE_SETTINGS)
    assert deduplicated.columns == odd_documents.columns
    expected = [None, 0, 1, 2, 3, 4, 6, 7, 8, 10, 12, 20, 22, 30, 40]
    assert collect_sorted_rows(deduplicated, "doc_id", "component_id") == [
        (n, "x") for n in expected
    ]
