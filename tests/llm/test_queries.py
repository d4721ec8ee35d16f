"""Test the corpus queries and the pipeline on sample and empty tables."""

import os
import re
import struct
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from itertools import cycle
from zlib import crc32

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from tokenizers import Tokenizer

import corpus_pipeline
from ledgerloom.llm import queries, queries_sql
from tests.llm.support import connect, write_corpus
from tests.support import assert_same_rows, get_data_folder, collect_sorted_rows

NATIVE_QUERIES = [queries.source_mixture, queries.document_shards, queries.url_verdicts]
ALL_QUERIES = [
    *NATIVE_QUERIES,
    queries.nearest_neighbours,
    queries.archived_pages,
    queries.toxicity_scores,
    queries.duplicate_embeddings,
    queries.similar_documents,
    queries.packed_sequences,
    queries.quality_scores,
    queries.repeated_passages,
    corpus_pipeline.run,
]
REFERENCE_SQL_BY_QUERY = {
    queries.nearest_neighbours: queries_sql.EXACT_NEAREST_NEIGHBOURS,
    queries.url_verdicts: queries_sql.URL_RULE_VERDICTS,
    queries.archived_pages: queries_sql.ARCHIVED_PAYLOADS,
    queries.similar_documents: queries_sql.SIMILAR_DOCUMENTS,
    queries.repeated_passages: queries_sql.REPEATED_PASSAGES,
}


def map_concurrently(func, items):
    """Map each item to the completed future of `func(item)`.

    Calls run concurrently because a single small Spark job leaves most cores idle.
    """
    with ThreadPoolExecutor(max_workers=4) as pool:
        return {item: pool.submit(func, item) for item in items}


@pytest.fixture(scope="module")
def matching_rows(spark, sample_folder):
    def compare_with_reference(query):
        connection = connect(sample_folder)
        sql = REFERENCE_SQL_BY_QUERY[query]
        result = query(spark, sample_folder).select(*connection.sql(sql).columns)
        return assert_same_rows(result, connection, sql)

    return map_concurrently(compare_with_reference, REFERENCE_SQL_BY_QUERY)


@pytest.fixture(scope="module")
def rows_from_nothing(spark, tmp_path_factory):
    folder = write_corpus(tmp_path_factory.mktemp("empty"))
    return map_concurrently(
        lambda query: query(spark, folder).collect(), ALL_QUERIES[::-1]
    )


@pytest.mark.parametrize("query", REFERENCE_SQL_BY_QUERY)
def test_query_matches_reference_sql(matching_rows, query):
    assert matching_rows[query].result() > 0


@pytest.mark.parametrize("query", ALL_QUERIES)
def test_query_returns_no_rows_for_empty_tables(rows_from_nothing, query):
    assert rows_from_nothing[query].result() == []


@pytest.fixture(scope="module")
def corpus(tmp_path_factory):
    """Return a folder of sample and edge-case documents, and a doc_id -> (text, source) mapping."""
    rows = connect(get_data_folder("sf0.001")).sql("FROM documents").fetchall()
    rows += [
        (900, *[None] * 4),
        (901, "", None, "é", 0),
        (902, "é\x0b😀", None, None, 3),
    ]
    folder = write_corpus(tmp_path_factory.mktemp("corpus"), documents=rows)
    return folder, {doc_id: (text or "", source) for doc_id, text, _, source, _ in rows}


def test_source_mixture_columns_match_expected(spark, corpus):
    folder, documents = corpus
    doc_sizes = {n: len(text.encode().split()) for n, (text, _) in documents.items()}
    source_sizes = Counter()
    for doc_id, (_, source) in documents.items():
        source_sizes[source] += doc_sizes[doc_id]
    weights = dict(zip([*sorted(filter(None, source_sizes)), None], cycle([5, 2, 1])))
    capped = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        words_per_weight = (1.5 * source_sizes.total() - sum(capped.values())) / sum(
            uncapped.values()
        )
        newly_capped = {
            s: 2 * source_sizes[s]
            for s, weight in uncapped.items()
            if words_per_weight * weight > 2 * source_sizes[s]
        }
        if not newly_capped:
            break
        capped |= newly_capped
    targets = capped | {
        source: words_per_weight * weight for source, weight in uncapped.items()
    }

    rows = queries.source_mixture(spark, folder).collect()
    sampled_words = Counter()
    assert sorted(row.doc_id for row in rows) == sorted(documents)
    for row in rows:
        _, source = documents[row.doc_id]
        assert (row.size, row.source_size) == (
            doc_sizes[row.doc_id],
            source_sizes[source],
        )
        assert (
            row.target == pytest.approx(targets[source])
            and 0 <= row.taken <= 2 * row.size
        )
        sampled_words[source] += row.taken
    assert sampled_words == pytest.approx(targets, abs=0.5)


def test_document_shards_columns_match_expected(spark, corpus):
    folder, documents = corpus
    result = queries.document_shards(spark, folder)
    assert collect_sorted_rows(
        result, "doc_id", "size", "text_crc32", "law", "grown_shard"
    ) == [
        (doc_id, len(text.encode()) + 1, crc32(text.encode()), "rows", None)
        for doc_id, (text, _) in sorted(documents.items())
    ]
    assignments = collect_sorted_rows(result, "shard", "slot")
    counts = Counter(shard for shard, _ in assignments)
    assert assignments == [
        (shard, slot) for shard in range(16) for slot in range(counts[shard])
    ]
    assert {counts[shard] - len(documents) // 16 for shard in range(16)} <= {0, 1}


def test_packed_sequences_columns_match_expected(spark, corpus):
    folder, documents = corpus
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER)
    )
    expected = []
    for doc_id, (text, _) in sorted(documents.items()):
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 2]
        start = 0
        while start < len(ids):
            length = min(4096, 1 << (len(ids) - start).bit_length() - 1)
            packed = struct.pack(f"<{length}I", *ids[start : start + length])
            expected.append((doc_id, start, length, crc32(packed), len(ids), 0))
            start += length
    columns = (
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "offset",
        "sequence_id",
    )
    actual = collect_sorted_rows(queries.packed_sequences(spark, folder), *columns)
    assert [row[:-1] for row in actual] == expected
    assert len({row[-1] for row in actual}) == len(actual)


@pytest.mark.parametrize("query", NATIVE_QUERIES)
def test_native_query_plans_have_no_python_operators_or_cross_joins(
    spark, sample_folder, query, monkeypatch, capsys
):
    dataframe_cls = type(spark.range(0))
    get_writer = dataframe_cls.write.fget
    monkeypatch.setattr(
        dataframe_cls, "write", property(lambda df: df.explain() or get_writer(df))
    )
    query(spark, sample_folder).explain()
    plans = capsys.readouterr().out
    assert plans.count("Physical Plan") > 1
    assert not re.search("Python|Pandas|Arrow|ExistingRDD|Cartesian|NestedLoop", plans)


@pytest.mark.parametrize(
    ("query", "label", "rare"),
    [(queries.toxicity_scores, "toxic", 1), (queries.quality_scores, "quality", 0)],
)
def test_classifier_meets_recall_and_precision_on_held_out_documents(
    spark, query, label, rare
):
    folder = get_data_folder("sf0.1")
    scored_df = query(spark, folder).join(
        queries.read_table(spark, folder, "labels"), "doc_id"
    )
    confusion_matrix = Counter(
        collect_sorted_rows(scored_df.where("held_out"), label, "predicted")
    )
    true_positives = confusion_matrix[rare, rare]
    assert true_positives / (true_positives + confusion_matrix[rare, 1 - rare]) > 0.9
    assert true_positives / (true_positives + confusion_matrix[1 - rare, rare]) > 0.95


@pytest.mark.parametrize("query", [queries.toxicity_scores, queries.quality_scores])
def test_held_out_labels_and_metadata_do_not_leak_into_scores(spark, tmp_path, query):
    folder = get_data_folder("sf0.001")
    documents, labels = (
        queries.read_table(spark, folder, n) for n in ("documents", "labels")
    )
    is_held_out = F.crc32(col("doc_id").cast("string")) % 4 == 2
    flipped_labels = {
        n: F.abs(is_held_out.cast("int") - col(n)) for n in ("quality", "toxic")
    }
    masked_df = documents.withColumns({"lang": lit("xx"), "source": lit("other")})
    modified_folder = write_corpus(
        tmp_path,
        documents=masked_df.collect()[::-1],
        labels=labels.withColumns(flipped_labels).collect(),
    )
    scores = map_concurrently(
        lambda path: collect_sorted_rows(query(spark, path)), [modified_folder, folder]
    )
    assert scores[modified_folder].result() == scores[folder].result()
