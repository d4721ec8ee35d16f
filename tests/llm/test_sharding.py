"""Test that shards are balanced, have contiguous slots and are stratified by source."""

from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import create_map, lit

from ledgerloom.llm.sharding import interleave_shards, write_shards
from tests.llm.support import DOCUMENTS_SCHEMA
from tests.support import create_df, collect_sorted_rows

SOURCE_SIZES = {"web": 1003, "books": 310, "code": 47, None: 16, "rare": 1}


@pytest.fixture(scope="module")
def documents(spark):
    sources = Counter(SOURCE_SIZES).elements()
    return create_df(
        spark,
        DOCUMENTS_SCHEMA,
        [(n, f"text {n}", "en", name) for n, name in enumerate(sources)],
    )


def test_shards_are_balanced_and_stratified_by_source(documents):
    rows = interleave_shards(documents, 7).collect()
    total = sum(SOURCE_SIZES.values())
    assert sorted(row.doc_id for row in rows) == list(range(total))
    for shard in range(7):
        shard_rows = [row for row in rows if row.shard == shard]
        assert len(shard_rows) in (total // 7, total // 7 + 1)
        assert sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))
        counts = Counter(row.source for row in shard_rows)
        assert all(
            abs(counts[name] - size / 7) < 2 for name, size in SOURCE_SIZES.items()
        )


def test_rows_are_ordered_by_fractional_rank(documents):
    assignments = collect_sorted_rows(
        interleave_shards(documents, 5), "shard", "slot", "source"
    )
    ranks = [
        ((rank + 0.5) / size, name or "")
        for name, size in SOURCE_SIZES.items()
        for rank in range(size)
    ]
    assert [source or "" for *_, source in assignments] == [
        source for _, source in sorted(ranks)
    ]


def test_sharding_depends_on_seed_but_not_partitioning(documents, configure):
    baseline = collect_sorted_rows(interleave_shards(documents, 4))
    configure({"spark.sql.shuffle.partitions": "3"})
    assert (
        collect_sorted_rows(interleave_shards(documents.repartition(5), 4)) == baseline
    )
    assert collect_sorted_rows(interleave_shards(documents, 4, seed=1)) != baseline


def test_handles_edge_case_rows_and_conflicting_column_names(spark):
    rows = [(1, "a"), (1, "a"), (1, "b"), (None, None), (2, ""), (3, "long " * 100_000)]
    conflicting_columns = {
        name: lit("x") for name in ("shard", "slot", "row", "offset", "total", "_band")
    }
    df = create_df(spark, DOCUMENTS_SCHEMA, rows).withColumns(
        conflicting_columns | {"tags": create_map()}
    )
    result = interleave_shards(df, 16).collect()
    assert Counter((row.doc_id, row.text) for row in result) == Counter(rows)
    assert len({row.shard for row in result}) == 6
    assert {(row.slot, row.offset, row.row) for row in result} == {(0, "x", "x")}


def test_written_shards_read_back_in_slot_order(documents, tmp_path):
    write_shards(interleave_shards(documents, 3), str(tmp_path / "shards"))
    files = sorted((tmp_path / "shards" / "shard=1").glob("*.parquet"))
    slots = [slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()]
    assert slots == list(range(459))


@pytest.mark.parametrize(
    "rows", [[], [(1, "a"), (1, "a"), (None, None), (2, ""), (3, "long " * 100_000)]]
)
def test_writes_edge_case_rows_once_and_skips_empty_shards(spark, tmp_path, rows):
    df = create_df(spark, DOCUMENTS_SCHEMA, rows).withColumn("shard", lit("x"))
    write_shards(interleave_shards(df, 16), str(tmp_path / "shards"))
    assert len(list(tmp_path.glob("shards/shard=*"))) == len(rows)
    files = map(pq.ParquetFile, tmp_path.glob("shards/*/*.parquet"))
    actual = [
        (row["doc_id"], row["text"])
        for file in files
        for row in file.read().to_pylist()
    ]
    assert Counter(actual) == Counter(rows)
