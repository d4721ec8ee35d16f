"""Subcategory suggestions for expenses, based on their descriptions.

A normalized description (`wording`) seen in training gets its most frequent label. Unseen ones
fall back to a naive Bayes classifier over their words. Both train on counts per distinct
description, so a very frequent description keeps its full weight but is processed only once. The
classifier is stored as a table of counts per word and label, so the vocabulary size is not capped.
"""

import math
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    lit,
    log1p,
    map_from_entries,
    min_by,
    posexplode_outer,
    regexp_extract_all,
    size,
    struct,
    when,
)

from ledgerloom.functions.money import zero_if_null
from ledgerloom.functions.text import wording
from ledgerloom.operators.books import (
    TRANSACTION_KEY,
    is_from_feed,
    with_listed_subcategory_id,
)
from ledgerloom.operators.hot_groups import skew_join
from ledgerloom.session import materialize, materialize_as_table

_SMOOTHING = 0.1
_WORD_PATTERN = r"[\p{L}\p{M}]+"
_EMPTY_TOKEN = "(no words)"


def suggest_subcategories(
    transactions: DataFrame, subcategories: DataFrame, train_before: date
) -> DataFrame:
    """Predict a `suggested_id` for every feed expense, training on those before `train_before`.

    `data_split` marks each row as `train`, `test` (later labelled rows, for evaluation) or
    `unlabelled` (the rows that need a suggestion).
    """
    label = col("listed_id")
    split = (
        when(label.isNull(), "unlabelled")
        .when(col("txn_date") < train_before, "train")
        .otherwise("test")
    )
    expenses = with_listed_subcategory_id(
        transactions.filter(is_from_feed()), subcategories
    ).select(
        *TRANSACTION_KEY,
        split.alias("data_split"),
        label.alias("label"),
        coalesce(wording("description"), lit("")).alias("wording"),
    )
    train_label = when(col("data_split") == "train", col("label"))
    counts = materialize(
        expenses.groupBy("wording", train_label.alias("label")).count()
    )
    suggestions = materialize_as_table(_suggest_per_description(counts))
    return skew_join(expenses, suggestions, ["wording"], "left", TRANSACTION_KEY).drop(
        "wording"
    )


def _suggest_per_description(counts: DataFrame) -> DataFrame:
    has_label = col("label").isNotNull()
    most_frequent_label = min_by(
        "label", when(has_label, struct(-col("count"), "label"))
    )
    suggestions = counts.groupBy("wording").agg(
        most_frequent_label.alias("suggested_id")
    )
    examples = counts.filter(has_label)
    if examples.isEmpty():
        return suggestions

    unseen_descriptions = suggestions.filter(col("suggested_id").isNull()).select(
        "wording"
    )
    return suggestions.dropna().unionByName(
        _predict_naive_bayes(unseen_descriptions, examples)
    )


def _predict_naive_bayes(descriptions: DataFrame, examples: DataFrame) -> DataFrame:
    """Return the most likely label for each description.

    Each in-vocabulary word is first scored as if it never occurred with the label, then corrected
    by a log-likelihood `gain` if it did. This keeps the model sparse: only observed word-label
    pairs are stored. Only one row per label is collected to the driver.
    """
    word_counts = materialize_as_table(
        _explode_words(examples)
        .groupBy("word", "label")
        .agg(F.sum("count").alias("count"))
    )
    vocabulary_size = word_counts.select("word").distinct().count()
    label_totals = examples.groupBy("label").agg(
        F.sum("count"), F.sum(size(_words()) * col("count"))
    )

    gain = struct("label", log1p(col("count") / _SMOOTHING).alias("gain"))
    word_gains = materialize_as_table(
        word_counts.groupBy("word").agg(collect_list(gain).alias("met"))
    )
    description_gains = (
        skew_join(
            _explode_words(descriptions), word_gains, ["word"], "left", ["wording"]
        )
        .select("wording", posexplode_outer("met").alias("position", "met"))
        .groupBy("wording", "met.label")
        .agg(
            F.sum("met.gain").alias("gain"),
            count_if(col("position") == 0).alias("known"),
        )
        .groupBy("wording")
        .agg(
            collect_list(when(col("gain") > 0, struct("label", "gain"))).alias("gains"),
            F.sum("known").alias("known_words"),
        )
        .withColumn("gains", map_from_entries("gains"))
    )

    def neg_log_posterior(label: int, row_count: int, word_count: int) -> Column:
        cost_per_word = math.log(word_count / _SMOOTHING + vocabulary_size)
        cost = (
            col("known_words") * cost_per_word
            - zero_if_null(col("gains")[label])
            - math.log(row_count)
        )
        # Round away floating-point noise caused by nondeterministic summation order.
        return struct(
            F.round(cost, 9).alias("cost"), lit(label).cast("long").alias("label")
        )

    prediction = array_min(
        array(*(neg_log_posterior(*row) for row in label_totals.collect()))
    )
    return description_gains.select(
        "wording", prediction["label"].alias("suggested_id")
    )


def _words() -> Column:
    words = regexp_extract_all("wording", lit(_WORD_PATTERN), 0)
    return when(size(words) > 0, words).otherwise(array(lit(_EMPTY_TOKEN)))


def _explode_words(df: DataFrame) -> DataFrame:
    return df.withColumn("word", explode(_words()))
