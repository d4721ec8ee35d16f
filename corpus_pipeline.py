"""Pipeline from raw documents to training sequences: filter, deduplicate, mix and pack.

Each stage consumes the output of the previous one. `sf_dir` is the directory containing
`documents.parquet` and `labels.parquet`, which are used to train the two classifiers. No stage
truncates long texts, and every stage returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.llm import jaccard_join, mixing, quality, queries, toxicity
from ledgerloom.llm.stages import run_stages
from ledgerloom.session import new_scratch_path


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the toxicity classifier flags.

    Edge cases: only the text is scored, so duplicate rows and identical texts get the same result,
    and nulls in other columns have no effect. Null or empty text is treated as having no abusive
    content. A score equal to the threshold is rejected. All columns pass through unchanged,
    regardless of name.
    """
    model = queries.train_toxicity_model(docs, sf_dir)
    return toxicity.drop_toxic_documents(docs, model, queries.TOXICITY_THRESHOLD)


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep only the documents that the quality classifier accepts.

    Edge cases: only the text is scored, so duplicate rows and identical texts get the same result,
    and nulls in other columns have no effect. Null or empty text is scored as one empty passage.
    A score equal to the threshold is accepted. All columns pass through unchanged, regardless of
    name.
    """
    return quality.filter_by_quality(
        docs, queries.train_quality_model(docs, sf_dir), queries.QUALITY_THRESHOLD
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per cluster linked by Jaccard similarity >= 0.8 on five-word shingles.

    Edge cases: the smallest id in each cluster is kept, as a single row even if it is duplicated.
    A similarity of exactly 0.8 counts as a match. Rows with null or blank text or a null id never
    match and are always kept. All columns pass through unchanged, regardless of name.
    """
    settings = jaccard_join.JoinSettings(shingle_words=5, threshold=0.8)
    return jaccard_join.drop_near_duplicates(docs, settings)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Build the training mixture, with one row per contiguous document span assigned to a shard.

    The output has the input columns followed by the span's `shard`, `epoch` and `word_start`.

    Edge cases: every row counts as a document, including duplicates and rows without an id, and a
    null source is treated as a regular source. Null and blank texts are never selected. Ties
    between quotients go to the source that sorts first. Input columns with the same names as the
    added ones are overwritten and the rest are preserved, except that an integer `n_chars` is
    recomputed when a text is split.
    """
    return mixing.build_mixed_documents(docs, queries.build_training_mixture(docs))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Build the training sequences and their token `ids`, by `shard`, `bucket` and `batch`.

    `doc_id`, `epoch` and `word_start` identify the span a sequence comes from, and `start` is the
    sequence's token offset within that span.

    Edge cases: every row is packed, including duplicates and rows without an id, and identical
    chunks produce separate sequences. Null or empty text yields only the end token. Rows that did
    not come from a mixture are assigned to shards by hash. Other columns are ignored.
    """
    return queries.build_training_sequences(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("mixing", mix_sources),
    ("packing", pack),
]


def run(
    spark: SparkSession, sf_dir: str, output_folder: str | None = None
) -> DataFrame:
    """Run all stages, checkpointing each to Parquet, and return the training sequences.

    If `output_folder` is set, results persist there and a rerun resumes from the first incomplete
    stage. Otherwise they go to the shared scratch directory and last until the application ends.
    """
    return run_stages(spark, STAGES, sf_dir, output_folder or new_scratch_path(spark))
