"""Mix sources to target weights using Sainte-Lague apportionment of fixed-size word blocks.

1. Each source gets a target: its weighted share of the budget, capped at a number of epochs.
2. Blocks are allocated one at a time to the source with the highest quotient
   target / (2 * allocated + 1). Consecutive allocations form a shard, so every shard has integer
   quotas that track the targets as closely as the block size allows.
3. Each source's documents are concatenated in a seeded order and split into blocks. Its quotas are
   filled by seeded sampling of those blocks, exhausting the first epoch before any data repeats.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    call_function,
    col,
    collect_list,
    concat_ws,
    count_distinct,
    explode,
    explode_outer,
    forall,
    greatest,
    isnull,
    least,
    length,
    lit,
    row_number,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from ledgerloom.llm.ordering import seeded_fraction, with_offsets
from ledgerloom.llm.words import word_count, extract_word_ranges
from ledgerloom.operators.hot_groups import salted_left_join
from ledgerloom.operators.keyed import null_safe_join
from ledgerloom.session import materialize_as_table, get_shuffle_partitions

# Identifies a document by id, source and text. Only exact duplicates share a key.
_CONTENT_KEY_COLUMN = "content"

# Columns added by `build_mixed_documents`.
MIX_COLUMNS = ("shard", "epoch", "word_start")


class Mixture(NamedTuple):
    """The word spans selected for a mix, with the targets and quotas that determined them.

    documents: one row per input row, with `doc_id`, `source` and its `size` in words.
    targets: per `source`, its `source_size`, `weight` and `target` in words.
    quotas: per `shard` and `source`, the number of `blocks` and `words`.
    spans: the word ranges (`start`, `length`) selected per `shard`, `doc_id` and `epoch`.
    """

    documents: DataFrame
    targets: DataFrame
    quotas: DataFrame
    spans: DataFrame


def assign_cyclic_weights(
    documents: DataFrame, weight_cycle: Sequence[float]
) -> DataFrame:
    """Assign each `source` a `weight` round-robin from `weight_cycle`, sorted with nulls last."""
    position = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    weight = array(*map(lit, weight_cycle))[position % len(weight_cycle)]
    return documents.select("source").distinct().withColumn("weight", weight)


def mix_sources(
    documents: DataFrame,
    weights: DataFrame,
    budget_ratio: float = 1.0,
    max_epochs: int = 2,
    words_per_block: int = 4096,
    blocks_per_shard: int = 1024,
    seed: int = 0,
) -> Mixture:
    """Sample `budget_ratio` times the corpus word count, split across sources by `weight`.

    Each target is capped at `max_epochs` times the source size, and any shortfall is redistributed
    to the other sources by weight. Each source's last block is truncated to meet its target
    exactly. The result depends on the seed but not on the partitioning.

    Edge cases: null is treated as a regular source. Sources without a positive weight are not
    sampled, and if a source has several weights the highest is used. Null and empty texts have size
    0 and are never sampled; a long text spans several blocks. Every row counts as a document, even
    if it is a duplicate or has no id. Quotient ties go to the source that sorts first. An empty
    table produces an empty mix. Extra columns are ignored.
    """
    if budget_ratio < 0 or min(max_epochs, words_per_block, blocks_per_shard) < 1:
        raise ValueError(
            "the budget cannot be negative, nor epochs, blocks or shards be empty"
        )
    doc_offsets = materialize_as_table(_compute_offsets(documents, seed))
    targets = materialize_as_table(
        _compute_targets(doc_offsets, weights, budget_ratio, max_epochs)
    )
    word_targets = targets.withColumn("wanted", F.round("target").cast("long")).filter(
        "wanted > 0"
    )
    allocations = materialize_as_table(
        _allocate_blocks(word_targets, words_per_block, blocks_per_shard)
    )
    quotas = allocations.groupBy("shard", "source").agg(
        F.count("*").alias("blocks"), F.sum("words").alias("words")
    )
    sampled_blocks = _sample_blocks(word_targets, words_per_block, seed)
    selected_blocks = null_safe_join(
        sampled_blocks, allocations, ["source", "turn"], "inner"
    )
    return Mixture(
        doc_offsets,
        targets,
        quotas,
        _compute_spans(doc_offsets, selected_blocks, words_per_block, max_epochs),
    )


def summarise_word_usage(mixture: Mixture) -> DataFrame:
    """Return each document's `size`, `source_size`, `target`, words `taken` and `shard_count`."""
    doc_keys = [_CONTENT_KEY_COLUMN, "offset"]
    usage = mixture.spans.groupBy(*doc_keys).agg(
        F.sum("length").alias("taken"), count_distinct("shard").alias("shard_count")
    )
    # Wrap the source in a struct to make the join key null-safe.
    source_key = struct("source").alias("stratum")
    documents = salted_left_join(
        mixture.documents.select(*doc_keys, "doc_id", "source", "size", source_key),
        mixture.targets.select(source_key, "source_size", "target"),
        ["stratum"],
        doc_keys,
    )
    return documents.join(usage, doc_keys, "left").select(
        "doc_id",
        "size",
        "source_size",
        "target",
        zeroifnull("taken").alias("taken"),
        "source",
        zeroifnull("shard_count").alias("shard_count"),
    )


def build_mixed_documents(documents: DataFrame, mixture: Mixture) -> DataFrame:
    """Build the mixed dataset from the `documents` that the mixture was computed on.

    Returns one row per contiguous span of a document selected for a `shard` and `epoch`, starting
    at word `word_start`, so each shard's word counts match its quotas exactly. Fully selected
    documents keep their values unchanged. In partial documents, each word keeps its trailing
    whitespace and an integer `n_chars` column is recomputed. Extra columns are preserved, except
    that those in `MIX_COLUMNS` are overwritten.
    """

    def is_full_document(span: Column) -> Column:
        return span.stop - span.start == col("size")

    def with_text(span: Column, text_slice: Column) -> Column:
        return span.withField(
            "text", when(is_full_document(span), col("row.text")).otherwise(text_slice)
        )

    keyed_docs = documents.drop(*MIX_COLUMNS).select(
        _content_key(), struct("*").alias("row")
    )
    text_slices = extract_word_ranges("row.text", col("spans.start"), col("spans.stop"))
    required_slices = when(forall("spans", is_full_document), array()).otherwise(
        text_slices
    )
    selected_docs = keyed_docs.dropDuplicates([_CONTENT_KEY_COLUMN]).join(
        _merge_adjacent_spans(mixture.spans), _CONTENT_KEY_COLUMN
    )
    parts = (
        selected_docs.withColumn(
            "parts", zip_with("spans", required_slices, with_text)
        ).select(col("row").withField("text", lit("")).alias("row"), "size", "parts")
        # Unlike `explode`, `explode_outer` adds no inferred filter that would slice each text twice.
        .select("row", "size", explode_outer("parts").alias("part"))
    )

    row = col("row").withField("text", col("part.text"))
    if dict(documents.dtypes).get("n_chars") in ("int", "bigint"):
        char_count = when(is_full_document(parts.part), row.n_chars).otherwise(
            length("part.text")
        )
        row = row.withField("n_chars", char_count)
    return parts.withColumn("row", row).select(
        "row.*", "part.shard", "part.epoch", col("part.start").alias("word_start")
    )


def _merge_adjacent_spans(spans: DataFrame) -> DataFrame:
    """Collect each document's `spans`, merging adjacent ones within the same shard and epoch."""
    doc_keys = [_CONTENT_KEY_COLUMN, "offset", "size"]
    span_keys = ["shard", "epoch"]
    stop = col("start") + col("length")
    # Gaps and islands: spans are contiguous if the same number of words was skipped before each.
    skipped_words = stop - F.sum("length").over(
        Window.partitionBy(*doc_keys, *span_keys).orderBy("start")
    )
    return (
        spans.repartition(*doc_keys)
        .withColumns({"passed_over": skipped_words, "epoch": col("epoch").cast("long")})
        .groupBy(*doc_keys, *span_keys, "passed_over")
        .agg(F.min("start").alias("start"), F.max(stop).alias("stop"))
        .groupBy(*doc_keys)
        .agg(collect_list(struct(*span_keys, "start", "stop")).alias("spans"))
    )


def _content_key() -> Column:
    digest = xxhash64(isnull("source"), "source", "text")
    return concat_ws(":", "doc_id", F.hex(digest)).alias(_CONTENT_KEY_COLUMN)


def _compute_offsets(documents: DataFrame, seed: int) -> DataFrame:
    """Compute each document's `size` and word `offset` within its randomly ordered source."""
    doc_sizes = materialize_as_table(
        documents.select(
            "doc_id", "source", _content_key(), word_count("text").alias("size")
        )
    )
    sort_key = seeded_fraction(seed, _CONTENT_KEY_COLUMN)
    doc_offsets = with_offsets(
        doc_sizes, ["source"], sort_key, [_CONTENT_KEY_COLUMN], "size"
    )
    return doc_offsets.withColumnRenamed("total", "source_size")


def _compute_targets(
    documents: DataFrame, weights: DataFrame, budget_ratio: float, max_epochs: int
) -> DataFrame:
    """Split the budget by weight, up to each source's cap (water-filling).

    Sources reach their caps in ascending order of cap / weight. Each source yields a candidate
    `level`: the words per unit weight for the remaining sources, assuming only the preceding ones
    are capped. The actual level is the maximum of these candidates.
    """
    source_sizes = documents.groupBy("source").agg(F.sum("size").alias("source_size"))
    weight = col("weight")
    cap = col("source_size") * float(max_epochs)
    valid_weights = (
        weights.filter(weight > 0).groupBy("source").agg(F.max(weight).alias("weight"))
    )
    sources = null_safe_join(source_sizes, valid_weights, ["source"], "left")

    cap_window = Window.orderBy(try_divide(cap, weight).asc_nulls_last(), "source")
    preceding_window = cap_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = cap_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    budget = F.sum("source_size").over(full_window) * float(budget_ratio)
    remaining_words = budget - zeroifnull(F.sum(cap).over(preceding_window))
    remaining_weight = F.sum(weight).over(full_window) - zeroifnull(
        F.sum(weight).over(preceding_window)
    )
    share = zeroifnull(F.max("level").over(full_window) * weight)
    return sources.withColumn(
        "level", try_divide(remaining_words, remaining_weight)
    ).select("source", "source_size", "weight", least(cap, share).alias("target"))


def _allocate_blocks(
    word_targets: DataFrame, words_per_block: int, blocks_per_shard: int
) -> DataFrame:
    """Assign each source's block slots (`turn`) to shards by descending Sainte-Lague quotient."""
    slots = _explode_range(
        word_targets, _ceil_div(col("wanted"), words_per_block), "turn"
    )
    # Reciprocal of the quotient, scaled so that each source's slots span the range 0 to 1.
    sort_key = (2 * col("turn") + 1) / col("target") * (words_per_block / 2)
    return with_offsets(slots, [], sort_key, [asc_nulls_last("source")]).select(
        "source",
        "turn",
        _floor_div(col("offset"), blocks_per_shard).alias("shard"),
        least(
            col("wanted") - col("turn") * words_per_block, lit(words_per_block)
        ).alias("words"),
    )


def _sample_blocks(
    word_targets: DataFrame, words_per_block: int, seed: int
) -> DataFrame:
    """Sample a `block` for each of a source's slots (`turn`). A trailing partial block sorts last."""
    source_size = col("source_size")
    num_epochs = _ceil_div(col("wanted"), source_size)
    blocks = _explode_range(
        word_targets, _ceil_div(num_epochs * source_size, words_per_block), "block"
    )
    start = col("block") * words_per_block
    epoch = when(
        start + words_per_block > num_epochs * source_size, num_epochs
    ).otherwise(_floor_div(start, source_size))
    sort_key = epoch + seeded_fraction(seed, "source", "block")
    ranked_blocks = with_offsets(blocks, ["source"], sort_key, ["block"])
    return ranked_blocks.select("source", "block", col("offset").alias("turn"))


def _compute_spans(
    documents: DataFrame,
    selected_blocks: DataFrame,
    words_per_block: int,
    max_epochs: int,
) -> DataFrame:
    """Intersect the selected blocks with each document's word range in each epoch."""
    doc_start = col("epoch") * col("source_size") + col("offset")
    doc_end = doc_start + col("size")
    overlapping_blocks = sequence(
        _floor_div(doc_start, words_per_block), _floor_div(doc_end - 1, words_per_block)
    )
    doc_blocks = (
        documents.filter("size > 0")
        .withColumn("epoch", explode(sequence(lit(0), lit(max_epochs - 1))))
        .withColumn("block", explode(overlapping_blocks))
    )
    block_start = col("block") * words_per_block
    start = greatest(doc_start, block_start)
    stop = least(doc_end, block_start + col("words"))
    return (
        null_safe_join(doc_blocks, selected_blocks, ["source", "block"], "inner")
        .filter(stop > start)
        .withColumns({"start": start - doc_start, "length": stop - start})
        .drop("source_size", "turn", "words")
    )


def _explode_range(
    sources: DataFrame, count: Column, output_col: str, chunk_size: int = 1024
) -> DataFrame:
    """Explode each source into `count` rows numbered from 0, spreading large ones across tasks."""
    chunks = sources.withColumn(
        output_col, explode(sequence(lit(0), count - 1, lit(chunk_size)))
    )
    indexes = sequence(col(output_col), least(col(output_col) + chunk_size, count) - 1)
    repartitioned = chunks.repartition(
        get_shuffle_partitions(sources.sparkSession), "source", output_col
    )
    return repartitioned.withColumn(output_col, explode(indexes))


def _floor_div(dividend: Column, divisor: Column | int) -> Column:
    return call_function("div", dividend, lit(divisor))


def _ceil_div(dividend: Column, divisor: Column | int) -> Column:
    return _floor_div(dividend + divisor - 1, divisor)
