"""Test the corpus pipeline's stages, output sequences and resume behaviour."""

import os
import random
from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit
from tokenizers import Tokenizer, decoders

import corpus_pipeline
from ledgerloom.llm import queries
from ledgerloom.llm.stages import run_stages
from ledgerloom.sources.table_folder import TableFolder
from tests.llm.support import DOCUMENTS_SCHEMA, write_corpus
from tests.support import get_data_folder, create_df, collect_sorted_rows

MIX_COLUMNS = [("shard", "bigint"), ("epoch", "bigint"), ("word_start", "bigint")]
CONFLICTING_COLUMNS = (
    "score",
    "row",
    "label",
    "weight",
    "component_id",
    "size",
    "shard",
    "length",
    "ids",
)


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER)
    )


@pytest.fixture(scope="module")
def output(spark, sample_folder, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("output"))
    corpus_pipeline.run(spark, sample_folder, folder)
    return TableFolder(spark, folder)


def test_each_stage_produces_expected_output(spark, sample_folder, output):
    documents = queries.read_table(spark, sample_folder, "documents")
    *corpora, chunks_df = documents, *(
        output[name] for name, _ in corpus_pipeline.STAGES
    )
    assert all(corpus.dtypes == documents.dtypes for corpus in corpora[:-1])
    assert corpora[-1].dtypes == documents.dtypes + MIX_COLUMNS

    raw, non_toxic, high_quality, deduplicated, mixed = (
        corpus.collect() for corpus in corpora
    )
    assert set(raw) > set(non_toxic) > set(high_quality) > set(deduplicated)
    assert len({row.text for row in deduplicated}) == len(deduplicated)
    clean_df = queries.read_table(spark, sample_folder, "labels").filter(
        "quality = 1 AND toxic = 0"
    )
    assert clean_df.join(corpora[2], "doc_id").count() >= 0.98 * clean_df.count()

    words_before, words_after = (
        sum(len(row.text.split()) for row in rows) for rows in (deduplicated, mixed)
    )
    assert words_after == pytest.approx(1.5 * words_before, abs=20)
    assert {row.epoch for row in mixed} == {0, 1}
    first_chunk_counts = Counter(
        doc_id
        for (doc_id,) in collect_sorted_rows(chunks_df.filter("start = 0"), "doc_id")
    )
    assert first_chunk_counts == Counter(row.doc_id for row in mixed)


def test_stored_token_ids_decode_to_mixed_text(output, tokenizer):
    ids_by_span = defaultdict(list)
    chunks = output["packing"].orderBy("start").collect()
    for chunk in chunks:
        ids = ids_by_span[chunk.doc_id, chunk.shard, chunk.epoch, chunk.word_start]
        assert (chunk.start, chunk.ids_crc32) == (len(ids), crc32(chunk.ids))
        ids += np.frombuffer(chunk.ids, "<u4", chunk.length).tolist()
    assert len({chunk.sequence_id for chunk in chunks}) == len(chunks)

    texts = dict(collect_sorted_rows(output["near_duplicates"], "doc_id", "text"))
    for row in output["mixing"].collect():
        words = texts[row.doc_id].split()[row.word_start :][: len(row.text.split())]
        *ids, end_id = ids_by_span.pop(
            (row.doc_id, row.shard, row.epoch, row.word_start)
        )
        assert row.text.split() == words and end_id == queries.END_ID
        assert ids == tokenizer.encode(" ".join(words), add_special_tokens=False).ids
        # This vocabulary does not preserve case or whitespace, so compare normalised text.
        tokens = list(map(tokenizer.id_to_token, ids))
        decoded = decoders.ByteLevel().decode(tokens).replace("</w>", "")
        assert decoded == tokenizer.normalizer.normalize_str("".join(words))
    assert not ids_by_span


def test_rerun_resumes_from_first_incomplete_stage(spark, tmp_path):
    calls, divisor = [], 0

    def make_stage(name, build_id_expr):
        def apply(spark, docs, folder):
            calls.append(name)
            return docs.withColumn("doc_id", build_id_expr().cast("long"))

        return name, apply

    def run_pipeline():
        return collect_sorted_rows(
            run_stages(spark, stages, folder, str(tmp_path / "output")), "doc_id"
        )

    stages = [
        make_stage("plus", lambda: col("doc_id") + 1),
        make_stage("divide", lambda: col("doc_id") / divisor),
        make_stage("negate", lambda: -col("doc_id")),
    ]
    folder = write_corpus(tmp_path, documents=[(7,)])
    with pytest.raises(PySparkException, match="DIVIDE_BY_ZERO"):
        run_pipeline()
    divisor = 2
    assert run_pipeline() == run_pipeline() == [(-4,)]
    assert calls == ["plus", "divide", "divide", "negate"]

    write_corpus(tmp_path, documents=[(9,)])
    assert run_pipeline() == [(-5,)] and calls[4:] == ["plus", "divide", "negate"]


@pytest.fixture(scope="module")
def odd_rows(spark):
    """Return the sample rows and a list of edge-case rows.

    The edge cases have ids from 1000 and cover null, empty and long texts, ties and
    duplicates. One more row has only a text and a null id.
    """
    folder = get_data_folder("sf0.001")
    documents, labels = (
        queries.read_table(spark, folder, n) for n in ("documents", "labels")
    )
    clean_df = documents.join(labels, "doc_id").filter(
        "quality = 1 AND toxic = 0 AND lang = 'en'"
    )
    texts = [
        text
        for (text,) in collect_sorted_rows(
            clean_df.filter("n_chars > 1000").select("text").distinct()
        )
    ]
    lines = [line for text in texts for line in text.splitlines()]
    long_text = "\n".join(random.Random(0).choices(lines, k=3000))
    rows = [
        (1000, None),
        (1001, ""),
        (1002, long_text),
        (1003, texts[0]),
        *[(1004, texts[0])] * 2,
    ]
    return documents.collect(), [
        *((*row, "en", "odd", 5) for row in rows),
        (None, texts[0]),
    ]


def get_retained_edge_case_docs(stage, spark, regular_rows, edge_case_rows):
    conflicting_columns = {name: lit("x") for name in CONFLICTING_COLUMNS}
    docs = create_df(
        spark, DOCUMENTS_SCHEMA, [*regular_rows, *edge_case_rows]
    ).withColumns(conflicting_columns)
    return stage(spark, docs, get_data_folder("sf0.001")).filter(
        "doc_id >= 1000 OR doc_id IS NULL"
    )


@pytest.mark.parametrize(
    ("stage", "kept"),
    [
        (corpus_pipeline.drop_toxic, [None, 1000, 1001, 1002, 1003, 1004, 1004]),
        (corpus_pipeline.drop_low_quality, [None, 1002, 1003, 1004, 1004]),
        (corpus_pipeline.drop_near_duplicates, [None, 1000, 1001, 1002]),
    ],
)
def test_filter_stage_handles_edge_case_rows(spark, odd_rows, stage, kept):
    actual = collect_sorted_rows(
        get_retained_edge_case_docs(stage, spark, *odd_rows),
        "doc_id",
        *CONFLICTING_COLUMNS
    )
    assert actual == [(doc_id, *"x" * len(CONFLICTING_COLUMNS)) for doc_id in kept]


def test_mixing_stage_handles_edge_case_rows(spark, odd_rows):
    _, edge_case_rows = odd_rows
    mixed_df = get_retained_edge_case_docs(
        corpus_pipeline.mix_sources, spark, [], edge_case_rows
    )
    assert mixed_df.dtypes[-3:] == MIX_COLUMNS and set(
        collect_sorted_rows(mixed_df, "size", "row")
    ) == {("x", "x")}
    word_counts = Counter()
    first_epoch_counts = Counter()
    for doc_id, text, *_ in edge_case_rows:
        word_counts[doc_id] += len((text or "").split())
    for doc_id, text in collect_sorted_rows(
        mixed_df.filter("epoch = 0"), "doc_id", "text"
    ):
        first_epoch_counts[doc_id] += len(text.split())
    assert first_epoch_counts == word_counts and not first_epoch_counts.keys() & {
        1000,
        1001,
    }


def test_packing_stage_handles_edge_case_rows(spark, odd_rows, tokenizer):
    _, edge_case_rows = odd_rows
    chunks = get_retained_edge_case_docs(
        corpus_pipeline.pack, spark, [], edge_case_rows
    ).collect()
    assert len({chunk.sequence_id for chunk in chunks}) == len(chunks)
    expected, actual = Counter(), Counter()
    for doc_id, text, *_ in edge_case_rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        expected.update((doc_id, token) for token in [*ids, queries.END_ID])
    for chunk in chunks:
        actual.update(
            (chunk.doc_id, token) for token in np.frombuffer(chunk.ids, "<u4").tolist()
        )
    assert actual == expected
