"""Approximate statistics across all ledgers, using fixed-size sketches to avoid a full shuffle."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    date_format,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
)

from ledgerloom.functions.dates import month_start, report_month
from ledgerloom.functions.money import MONEY
from ledgerloom.functions.text import wording
from ledgerloom.operators.books import (
    Books,
    is_from_feed,
    join_items_to_transactions,
    filter_positive_items,
)
from ledgerloom.operators.spending import expense_rows, report_year
from ledgerloom.session import materialize

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# A KLL sketch of this size has a normalized rank error of at most about 0.1%.
_QUANTILE_SKETCH_SIZE = 3000

# A HyperLogLog sketch with 2^14 registers has a standard error of 0.8%.
_DISTINCT_SKETCH_BITS = 14


def estimate_expense_quantiles(books: Books, subcategories: DataFrame) -> DataFrame:
    """Estimate the `QUANTILES` of payment amounts per subcategory and year.

    The sketch stores integer cents, so every estimate is an actual payment amount.
    """
    cents = (col("base_amount") * 100).cast("bigint")
    sketches = (
        expense_rows(books, subcategories)
        .filter(col("base_amount").isNotNull())
        .groupBy("subcategory_id", report_year())
        .agg(
            count("*").alias("payment_count"),
            kll_sketch_agg_bigint(cents, _QUANTILE_SKETCH_SIZE).alias("sizes"),
        )
    )
    estimates = {
        name: kll_sketch_get_quantile_bigint("sizes", lit(rank)).cast("decimal(20,0)")
        / 100
        for name, rank in QUANTILES.items()
    }
    return sketches.withColumns(
        {name: estimate.cast(MONEY) for name, estimate in estimates.items()}
    ).drop("sizes")


def estimate_active_payers(books: Books) -> DataFrame:
    """Estimate the number of distinct payers of shared expenses per month, per year and overall.

    Yearly and overall estimates merge the monthly sketches, so the payments are scanned only once.
    """
    payments = join_items_to_transactions(
        filter_positive_items(books.items).filter(col("user_id").isNotNull()),
        books.transactions.filter(is_from_feed()),
    )
    monthly_sketches = payments.groupBy(month_start("txn_date").alias("month")).agg(
        count("*").alias("payment_count"),
        hll_sketch_agg("user_id", _DISTINCT_SKETCH_BITS).alias("payers"),
    )
    periods = array(report_month(), date_format("month", "yyyy"), lit("all"))
    return (
        monthly_sketches.withColumn("period_label", explode(periods))
        .groupBy("period_label")
        .agg(
            F.sum("payment_count").alias("payment_count"),
            hll_sketch_estimate(hll_union_agg("payers")).alias("payer_estimate"),
        )
    )


def find_frequent_descriptions(
    transactions: DataFrame, min_share: float = 0.0015
) -> DataFrame:
    """Count the normalized descriptions that occur in at least `min_share` of shared expenses.

    A frequent-items sketch yields at most `2 / min_share` candidates with no false negatives. A
    second scan counts the candidates and groups all other descriptions under a null key.
    """
    descriptions = (
        transactions.filter(is_from_feed())
        .select(wording("description").alias("wording"))
        .filter(col("wording") != "")
    )
    sketch = descriptions.freqItems(["wording"], support=min_share / 2)
    candidates = sketch.select(explode("wording_freqItems").alias("candidate"))
    joined = descriptions.join(
        broadcast(candidates), col("wording") == col("candidate"), "left"
    )
    counts = materialize(joined.groupBy(col("candidate").alias("wording")).count())
    threshold = counts.select(F.sum("count") * min_share).scalar()
    frequent = counts.filter(col("wording").isNotNull() & (col("count") >= threshold))
    return frequent.withColumnRenamed("count", "estimated_count")
