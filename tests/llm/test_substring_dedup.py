"""Tests for substring deduplication against a brute-force index of all word windows."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from ledgerloom.llm import substring_dedup, super_kmers
from ledgerloom.llm.substring_dedup import WindowSettings, remove_repeated_spans
from ledgerloom.llm.super_kmers import Windows, pack_messages, unpack_messages
from tests.llm.support import DOCUMENTS_SCHEMA, apply_random_edits, generate_text
from tests.support import create_df, collect_sorted_rows


def compute_reference_dedup(texts, window_size):
    """Return each document's original word count and the words left after deduplication."""
    first_doc_ids, results = {}, {}
    for doc_id, text in sorted(texts.items()):
        words, removed_positions = text.encode().split(), set()
        for i in range(len(words) - window_size + 1):
            if (
                first_doc_ids.setdefault(tuple(words[i : i + window_size]), doc_id)
                < doc_id
            ):
                removed_positions.update(range(i, i + window_size))
        results[doc_id] = len(words), [
            w for i, w in enumerate(words) if i not in removed_positions
        ]
    return results


def make_windows(texts, window_size):
    ids = np.arange(len(texts))
    passages = pa.table(
        {"doc_id": ids, "text_key": ids, "start": 0 * ids, "text": texts}
    )
    return Windows(passages, window_size)


@pytest.fixture(scope="module")
def texts():
    """Near-duplicates, passages close to the window size, a shared line and a tiny vocabulary."""
    rng = random.Random(0)
    base_text = generate_text(rng, 200)
    line = generate_text(rng, 30)
    passage = generate_text(rng, 70).split()
    corpus = [
        *(apply_random_edits(rng, base_text, rng.randrange(3)) for _ in range(150)),
        *(
            f"{generate_text(rng, 60)}\n{line}\n{generate_text(rng, 60)}"
            for _ in range(150)
        ),
        *(
            "\t".join([generate_text(rng, 9), *passage[:n], generate_text(rng, 9)])
            for n in range(45, 56)
        ),
        *(" ".join(rng.choices("01", [30, 1], k=150)) for _ in range(40)),
        *("ab " * n for n in (49, 50, 51, 5000)),
    ]
    rng.shuffle(corpus)
    return {3 * n - 100: text for n, text in enumerate(corpus)}


@pytest.mark.parametrize(
    ("settings", "turns"),
    [
        (WindowSettings(), 1),
        (WindowSettings(window_words=7, minimiser_words=1), 1),
        (WindowSettings(bucket_bytes=6000), 3),
    ],
)
def test_removed_words_match_brute_force_reference(
    spark, texts, settings, turns, monkeypatch
):
    original_over = substring_dedup._Turn.over
    calls = []
    monkeypatch.setattr(
        substring_dedup._Turn,
        "over",
        lambda *args: calls.append(1) or original_over(*args),
    )
    result = remove_repeated_spans(
        create_df(spark, DOCUMENTS_SCHEMA, texts.items()).repartition(5), settings
    )
    rows = collect_sorted_rows(result, "doc_id", "n_words", "n_removed", "text")
    assert {
        doc_id: (n_words, text.encode().split()) for doc_id, n_words, _, text in rows
    } == compute_reference_dedup(texts, settings.window_words)
    assert all(
        len(text.split()) == n_words - n_removed for _, n_words, n_removed, text in rows
    )
    assert len(calls) == turns


@pytest.mark.parametrize("seed", range(3))
def test_long_text_flags_only_the_oversized_bucket_as_skewed(spark, seed):
    rng = random.Random(seed)
    varied_text = " ".join(f"é{n}" for n in range(400_000))
    # With a two-word vocabulary the windows are all distinct, but most share the same minimiser.
    skewed_text = " ".join(rng.choices("01", k=3_000_000))
    passages = create_df(
        spark, DOCUMENTS_SCHEMA, [(1, varied_text), (2, skewed_text)]
    ).select("doc_id", "text", col("doc_id").alias("text_key"), lit(0).alias("start"))
    dedup_pass = substring_dedup._Turn.over(
        passages, WindowSettings(bucket_bytes=1 << 20), 3, seed
    )
    [(num_parts,)] = collect_sorted_rows(dedup_pass.crowded_buckets(passages), "parts")
    assert 4 <= num_parts <= 9
    assert dedup_pass.crowded_buckets(passages.filter("doc_id = 1")) is None


def test_super_kmers_cover_each_window_once_at_about_3x_input_size():
    texts = [generate_text(random.Random(n), 3000) for n in range(5)]
    windows = make_windows(texts, 50)
    minimisers = windows.minimisers(5, seed=0)
    run_starts, run_lengths = windows.runs(minimisers)
    sent = windows.passages(
        run_starts, run_lengths, np.zeros(len(run_starts), dtype=bool)
    )
    received = unpack_messages(
        pa.table(pack_messages(sent, minimisers[run_starts], 7)), False
    )
    assert received.sort_by([("doc_id", "ascending"), ("start", "ascending")]) == sent
    for row in sent.to_pylist():
        assert (
            row["text"].split()
            == texts[row["doc_id"]].split()[row["start"] : row["stop"]]
        )
    assert np.array_equal(Windows(sent, 50).minimisers(5, seed=0), minimisers)
    assert (run_lengths + 49).sum() / 15_000 == pytest.approx(3.1, abs=0.2)


def test_hash_collisions_do_not_cause_false_duplicates(monkeypatch):
    def constant_hashes(values, length):
        return np.zeros(len(values) - length + 1, dtype=np.uint64)

    monkeypatch.setattr(super_kmers, "run_hashes", constant_hashes)
    windows = make_windows(["a b c d", "x b c d a b c", "x b c"], 3)
    assert np.flatnonzero(windows.repeats()).tolist() == [3, 6, 7]


def test_handles_edge_case_rows_whitespace_and_duplicate_at_end_of_long_text(spark):
    long_text = " ".join(f"w{n}" for n in range(300_000))
    rows = [
        (None, "a b c  x y z"),
        (1, " a b c a b c "),
        (1, " a b c a b c "),
        (2, None),
        (3, ""),
        (4, "a b"),
        (5, "A b c a b c"),
        (6, "keep\n\na\tb\x0bc  this\r\n"),
        (6, "x y z a b c"),
        (7, f"{long_text} a b c"),
        (8, "w7 w8 w9 w299997 w299998 w299999"),
    ]
    conflicting_columns = {
        name: lit("x") for name in ("n_words", "start", "spans", "row", "text_key")
    }
    documents = create_df(spark, DOCUMENTS_SCHEMA, rows).withColumns(
        conflicting_columns
    )
    result = remove_repeated_spans(
        documents, WindowSettings(window_words=3, minimiser_words=2)
    )
    assert collect_sorted_rows(
        result, "doc_id", "text", "n_words", "n_removed", "removed_spans.start"
    ) == [
        (None, "a b c  x y z", 6, 0, []),
        (1, " a b c a b c ", 6, 0, []),
        (1, " a b c a b c ", 6, 0, []),
        (2, None, 0, 0, []),
        (3, "", 0, 0, []),
        (4, "a b", 2, 0, []),
        (5, "A b c a b c", 5, 0, []),
        (6, "keep\n\nthis\r\n", 5, 3, [1]),
        (6, "x y z ", 6, 3, [3]),
        (7, f"{long_text} ", 300_003, 3, [300_000]),
        (8, "", 6, 6, [0]),
    ]
    assert set(collect_sorted_rows(result, "start", "spans", "row", "text_key")) == {
        ("x",) * 4
    }


def test_documents_shorter_than_window_are_unchanged(spark):
    rows = [(1, "a b"), (2, "a b"), (3, " "), (4, "a b c d e f g")]
    result = remove_repeated_spans(create_df(spark, DOCUMENTS_SCHEMA, rows))
    assert collect_sorted_rows(result, "doc_id", "text", "n_removed") == [
        (*row, 0) for row in rows
    ]


def test_rejects_minimiser_longer_than_window():
    with pytest.raises(ValueError, match="fit in a window"):
        WindowSettings(window_words=4, minimiser_words=5)
