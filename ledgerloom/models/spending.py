"""One-month-ahead prediction of a ledger's spending, including one-time expenses.

Spending is heavy-tailed: a single mistyped amount can exceed a year's total. The model is therefore
linear in rolling medians of monthly spending and in the recent payment count, and it minimizes
absolute error using iteratively reweighted least squares (IRLS).
"""

from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    aggregate,
    array_min,
    col,
    collect_list,
    count,
    element_at,
    explode,
    greatest,
    lit,
    map_from_entries,
    map_keys,
    sequence,
    sort_array,
    struct,
    transform,
    try_element_at,
)

from ledgerloom.functions.dates import month_index, report_month
from ledgerloom.functions.money import zero_if_null, total
from ledgerloom.session import materialize

_MEDIAN_WINDOW_MONTHS = (3, 6, 12)
FEATURES = [
    *(f"median_of_{window}" for window in _MEDIAN_WINDOW_MONTHS),
    "recent_payments",
]

# Feature lookback in months. Months are indexed by their offset from the first predicted month.
_HISTORY_MONTHS = max(_MEDIAN_WINDOW_MONTHS)

# Fitting starts with all weight on the six-month median, and converges when the relative decrease
# in loss falls below the tolerance.
_INITIAL_WEIGHTS = [0.0, 1.0, 0.0, 0.0]
_TOLERANCE = 1e-6
_MAX_IRLS_ITERATIONS = 500

# Lower bound on absolute residuals, in euros, so that a zero residual does not get infinite weight.
_RESIDUAL_FLOOR = 10.0


def predict_monthly_spending(
    expenses: DataFrame, start: date, months: int = 6
) -> DataFrame:
    """Predict each month from `start` one month ahead, using a model trained on earlier data.

    `expenses` are report rows. Every ledger with expenses before `start` is included, with one
    example per month from its first active month. The result has the `predicted` and `actual`
    spending, plus a `baseline`: the mean of the previous three months.
    """
    examples = materialize(
        _build_examples(_build_monthly_series(expenses, start, months), months)
    )
    weights = fit_weights(examples.filter(col("offset") < 0))
    return examples.filter(col("offset") >= 0).select(
        "ledger_id",
        report_month(add_months(lit(start), "offset")),
        "actual",
        "baseline",
        greatest(_weighted_sum(weights), lit(0.0)).alias("predicted"),
    )


def fit_weights(examples: DataFrame) -> list[float]:
    """Fit the weights of `FEATURES`. Each iteration aggregates the normal equations in one scan."""
    weights, previous_loss = _INITIAL_WEIGHTS, np.inf
    actual = col("actual").cast("double")
    features = [col(name) for name in FEATURES]
    clamped_residual = greatest("miss", lit(_RESIDUAL_FLOOR))
    products = (x * y / clamped_residual for x in features for y in [*features, actual])
    sums = [
        zero_if_null(F.sum(term))
        for term in (col("miss") ** 2 / clamped_residual + clamped_residual, *products)
    ]
    for _ in range(_MAX_IRLS_ITERATIONS):
        residuals = examples.withColumn("miss", F.abs(actual - _weighted_sum(weights)))
        loss, *coefficients = residuals.agg(*sums).first()
        if loss >= previous_loss * (1 - _TOLERANCE):
            return weights
        equations = np.reshape(coefficients, (len(features), -1))
        solution = np.linalg.lstsq(equations[:, :-1], equations[:, -1])[0]
        # Round away floating-point noise caused by nondeterministic summation order.
        weights = solution.round(6).tolist()
        previous_loss = loss
    raise RuntimeError(
        f"the spending model did not settle in {_MAX_IRLS_ITERATIONS} steps"
    )


def _weighted_sum(weights: list[float]) -> Column:
    return sum(
        col(name) * weight for name, weight in zip(FEATURES, weights, strict=True)
    )


def _build_monthly_series(expenses: DataFrame, start: date, months: int) -> DataFrame:
    """Return each ledger's `spent` and `payments` as arrays with one element per month.

    The arrays start `_HISTORY_MONTHS` months before `first_offset`, the ledger's first month
    with expenses.
    """
    month_offset = month_index("txn_date") - month_index(lit(start))
    monthly_totals = struct(
        total("amount_eur").alias("spent"), count("*").alias("payments")
    )
    offsets = sequence(col("first_offset") - _HISTORY_MONTHS, lit(months - 1))

    def zero_filled_series(field: str) -> Column:
        return transform(
            offsets, lambda offset: zero_if_null(try_element_at("sums", offset)[field])
        )

    return (
        expenses.filter(month_offset < months)
        .groupBy("ledger_id", month_offset.alias("offset"))
        .agg(monthly_totals.alias("sums"))
        .groupBy("ledger_id")
        .agg(map_from_entries(collect_list(struct("offset", "sums"))).alias("sums"))
        .withColumn("first_offset", array_min(map_keys("sums")))
        .filter(col("first_offset") < 0)
        .withColumns(
            {field: zero_filled_series(field) for field in ("spent", "payments")}
        )
        .drop("sums")
    )


def _build_examples(monthly_series: DataFrame, months: int) -> DataFrame:
    """Return one row per ledger and month `offset`, with features from earlier months only."""
    position = col("offset") - col("first_offset") + _HISTORY_MONTHS + 1

    def trailing_values(series_col: str, window: int) -> Column:
        return F.slice(series_col, position - window, window).cast("array<double>")

    def rolling_mean(series_col: str, window: int) -> Column:
        return (
            aggregate(
                trailing_values(series_col, window), lit(0.0), lambda acc, x: acc + x
            )
            / window
        )

    def rolling_median(series_col: str, window: int) -> Column:
        sorted_values = sort_array(trailing_values(series_col, window))
        return (sorted_values[(window - 1) // 2] + sorted_values[window // 2]) / 2

    offsets = sequence("first_offset", lit(months - 1))
    return monthly_series.withColumn("offset", explode(offsets)).select(
        "ledger_id",
        "offset",
        element_at("spent", position).alias("actual"),
        rolling_mean("spent", 3).alias("baseline"),
        *(
            rolling_median("spent", window).alias(f"median_of_{window}")
            for window in _MEDIAN_WINDOW_MONTHS
        ),
        rolling_mean("payments", 3).alias("recent_payments"),
    )
