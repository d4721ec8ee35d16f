"""Queries that run each corpus operator with production settings on the tables in a folder.

The folder contains `documents`, `labels`, `pages` and `embeddings`, each as `<name>.parquet`.
"""

from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    lit,
    octet_length,
    pmod,
    regexp_replace,
    sha2,
    trim,
    xxhash64,
)

from ledgerloom.llm import (
    embedding_duplicates,
    jaccard_join,
    mixing,
    neighbours,
    packing,
    quality,
    sharding,
    substring_dedup,
    toxicity,
    url_filter,
    warc,
)
from ledgerloom.llm.tokenizing import resolve_tokenizer_path
from ledgerloom.llm.training import Parameters, in_fold
from ledgerloom.session import materialize_as_table, new_scratch_path

TOXICITY_THRESHOLD = 0.3
QUALITY_THRESHOLD = 0.7
SOURCE_WEIGHTS = (5, 2, 1)
TOKENIZER, END_ID = "word_bpe_49k.json", 2
SHARD_BYTES = 32 << 20
CRAWL_TIME = datetime(2025, 3, 1, tzinfo=UTC)

URL_RULES = (
    {"action": "block", "host": "net", "path": "/"},
    {"action": "allow", "host": "example.net", "path": "/en/"},
    {"action": "block", "host": "example.com", "path": "/de/"},
    {"action": "allow", "host": "org", "path": "/fr/"},
)


def nearest_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 10 nearest neighbours of each vector whose id is divisible by 100."""
    embeddings = read_table(spark, folder, "embeddings")
    queries = embeddings.filter(col("vec_id") % 100 == 0)
    return neighbours.search_index(neighbours.build_index(embeddings), queries, k=10)


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words each document contributes to the training mixture."""
    return mixing.summarise_word_usage(
        build_training_mixture(read_table(spark, folder, "documents"))
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Round-trip pages through WARC archives and return the page index. Raises on missing data."""
    archive_path = new_scratch_path(spark)
    warc.write_warc(read_table(spark, folder, "pages"), archive_path, CRAWL_TIME)
    return warc.build_page_index(warc.read_warc(spark, archive_path, strict=True))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return the probability that each document is toxic."""
    documents = read_table(spark, folder, "documents")
    scored_df = toxicity.score_toxicity(
        documents, train_toxicity_model(documents, folder)
    )
    return _select_predictions(scored_df, TOXICITY_THRESHOLD)


def duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster vectors that share a label and are connected by cosine similarity >= 0.93."""
    embeddings = read_table(spark, folder, "embeddings")
    return embedding_duplicates.find_near_duplicate_vectors(embeddings, threshold=0.93)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document a shard and slot across 16 equal-sized shards stratified by source."""
    content = coalesce("text", lit(""))
    digests_df = read_table(spark, folder, "documents").select(
        "doc_id",
        "source",
        (octet_length(content).cast("long") + 1).alias("size"),
        crc32(content).alias("text_crc32"),
    )
    return sharding.interleave_shards(
        materialize_as_table(digests_df), shards=16
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "source",
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return whether each page is allowed or blocked, either by a rule or through an alias."""
    rules_df = spark.createDataFrame(pa.Table.from_pylist(list(URL_RULES)))
    return url_filter.filter_urls(read_table(spark, folder, "pages"), rules_df)


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster documents whose 4-word shingles have Jaccard similarity >= 0.85."""
    settings = jaccard_join.JoinSettings(shingle_words=4, threshold=0.85)
    return jaccard_join.find_duplicate_clusters(
        read_table(spark, folder, "documents"), settings
    )


def packed_sequences(
    spark: SparkSession, folder: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Return the position of each document chunk within the training sequences."""
    return build_sequence_manifest(
        read_table(spark, folder, "documents"), tokenizer_folder
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return the probability that each document is high quality."""
    documents = read_table(spark, folder, "documents")
    scored_df = quality.score_quality(documents, train_quality_model(documents, folder))
    return _select_predictions(scored_df, QUALITY_THRESHOLD)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 50-word spans seen in an earlier document and return word counts and a text hash."""
    settings = substring_dedup.WindowSettings(window_words=50)
    deduped_df = substring_dedup.remove_repeated_spans(
        read_table(spark, folder, "documents"), settings
    )
    # Match every whitespace run except a single space, which needs no replacement.
    normalised_text = trim(
        regexp_replace(coalesce("text", lit("")), r"\s(?:\s+|(?<! ))", " ")
    )
    return deduped_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalised_text, 256).alias("kept_sha256"),
    )


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the named Parquet table from `folder`."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def train_toxicity_model(documents: DataFrame, folder: str) -> toxicity.ToxicityModel:
    """Train the toxicity classifier on the documents, excluding held-out labels."""
    return toxicity.fit_toxicity(
        documents, _load_training_labels(documents, folder, "toxic")
    )


def train_quality_model(documents: DataFrame, folder: str) -> Parameters:
    """Train the quality classifier on the documents, excluding held-out labels."""
    return quality.fit_quality(
        documents, _load_training_labels(documents, folder, "quality")
    )


def build_training_mixture(documents: DataFrame) -> mixing.Mixture:
    """Build a training mixture 1.5 times the size of the corpus, capped at two epochs."""
    weights = mixing.assign_cyclic_weights(documents, SOURCE_WEIGHTS)
    return mixing.mix_sources(documents, weights, budget_ratio=1.5, max_epochs=2)


def build_sequence_manifest(
    documents: DataFrame, tokenizer_folder: str | None = None
) -> DataFrame:
    """Split documents into sequences of at most 4096 tokens, replacing the ids with a checksum."""
    path = resolve_tokenizer_path(TOKENIZER, tokenizer_folder)
    chunks_df = packing.decompose_documents(
        documents, path, END_ID, max_length=4096
    ).select("doc_id", "start", "length", crc32("ids").alias("ids_crc32"), "doc_tokens")
    return packing.assign_length_buckets(materialize_as_table(chunks_df))


def build_training_sequences(
    mixture_df: DataFrame, tokenizer_folder: str | None = None
) -> DataFrame:
    """Tokenize a mixture into sequences of at most 4096 `ids`, bucketed and batched per shard.

    If the mixture columns are missing, rows are treated as whole documents in the first epoch and
    hash-partitioned into shards of roughly `SHARD_BYTES`.
    """
    if not {(name, "bigint") for name in mixing.MIX_COLUMNS} <= set(mixture_df.dtypes):
        num_shards = (
            1
            + (mixture_df.agg(F.sum(octet_length("text"))).first()[0] or 0)
            // SHARD_BYTES
        )
        shard = pmod(xxhash64("doc_id", "text"), lit(num_shards))
        zero = lit(0).cast("long")
        mixture_df = mixture_df.withColumns(
            {"shard": shard, "epoch": zero, "word_start": zero}
        )
    path = resolve_tokenizer_path(TOKENIZER, tokenizer_folder)
    filled_df = mixture_df.fillna(0, mixing.MIX_COLUMNS)
    chunks_df = packing.decompose_documents(
        filled_df, path, END_ID, 4096, carried=mixing.MIX_COLUMNS
    )
    return packing.bucket_within_shards(chunks_df).withColumn("ids_crc32", crc32("ids"))


def _is_held_out() -> Column:
    return in_fold(2, folds=4)


def _load_training_labels(
    documents: DataFrame, folder: str, label_column: str
) -> DataFrame:
    labels = read_table(documents.sparkSession, folder, "labels")
    return labels.filter(~_is_held_out()).select(
        "doc_id", col(label_column).alias("label")
    )


def _select_predictions(scored_df: DataFrame, threshold: float) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scored_df.select(
        "doc_id", _is_held_out().alias("held_out"), "score", predicted
    )
