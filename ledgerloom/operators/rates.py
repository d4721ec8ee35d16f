"""Parse raw rate service responses and look up the exchange rate in effect on any date.

The effective rate is the latest one published on or before that date, with no age limit. If a date
has several responses, the last one fetched wins. A failed response never overwrites a rate.
"""

from datetime import date
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    broadcast,
    bround,
    coalesce,
    col,
    collect_set,
    concat,
    date_sub,
    datediff,
    explode,
    from_json,
    get,
    inline_outer,
    last,
    lead,
    least,
    lit,
    map_entries,
    max_by,
    regexp_extract,
    regexp_replace,
    reverse,
    sequence,
    size,
    struct,
    substr,
    transform,
    when,
)

from ledgerloom.functions.money import (
    BASE_CURRENCY,
    EXACT_RATE,
    RATE,
    cross_rate,
    round_rate,
)
from ledgerloom.operators.keyed import MAX_BROADCAST_ROWS, get_latest_rows, anti_join
from ledgerloom.session import materialize, materialize_as_table

# Matches a JSON string, or a JSON number that is not in key position.
_JSON_SCALAR = (
    r'"((?:[^"\\]++|\\.)*+)"'
    r"|(-?+(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?+[0-9]++)?+)(?!\s*+:)"
)
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damage",
}

# Stats observed while materializing each `base_rates` result. Other DataFrames need an aggregation.
_RATE_STATS_CACHE: WeakKeyDictionary[DataFrame, dict] = WeakKeyDictionary()


def parse_rate_quotes(documents: DataFrame, target: str | None = None) -> DataFrame:
    """Return one row per nonzero JSON number in the `rates` of each well-formed document.

    `rate` has 8 decimal places and `exact_rate` has 18. For duplicate keys, the last `rates` wins,
    as does the last valid number within it. If `target` is given, only that currency is returned.
    """

    def parse_entry(entry: Column) -> Column:
        text = regexp_extract(entry["value"], r"\A([-+.\deE]++)_\z", 1)
        magnitude = F.abs(text.try_cast("double"))
        number = when(magnitude.between(1e-28, 1e10), text).when(
            (magnitude > 0) & (magnitude < 1), "0"
        )
        target_currency = substr(entry["key"], lit(2)).alias("target_currency")
        return struct(
            target_currency, number.try_cast("decimal(38,28)").alias("number")
        )

    def is_first_occurrence(quote: Column, index: Column) -> Column:
        return (
            array_position("offers.target_currency", quote["target_currency"])
            == index + 1
        )

    entries = reverse(map_entries(from_json("rates", "map<string,string>")))
    if target is not None:
        entries = F.filter(entries, lambda entry: entry["key"] == f"_{target}")
    quotes = F.filter(
        transform(entries, parse_entry), lambda x: round_rate(x["number"]).isNotNull()
    )
    return (
        _with_rates_text(documents)
        .withColumn("offers", quotes)
        # Unlike `inline`, `inline_outer` adds no inferred filter that would parse each body twice.
        .select("*", inline_outer(F.filter("offers", is_first_occurrence)))
        .filter(col("number").isNotNull())
        .select(
            "currency",
            "target_currency",
            "rate_date",
            round_rate("number").alias("rate"),
            "doc_id",
            bround("number", 18).cast(EXACT_RATE).alias("exact_rate"),
        )
    )


def _with_rates_text(documents: DataFrame) -> DataFrame:
    """Add `rates` as a JSON string, or null unless the body is exactly one JSON value.

    A number parsed as text would lose precision and be indistinguishable from a string, so scalars
    are tagged first: the string "a" becomes "_a", and the number 1.5 becomes "1.5_". The parser
    also ignores anything after the first value, so the body is wrapped in an array and followed by
    a sentinel key that no tagged body can contain.
    """
    tagged = regexp_replace("body", _JSON_SCALAR, '"$2_$1"')
    wrapped = concat(lit('{"values":['), tagged, lit(',{"is_end":true}]}'))
    schema = "values array<struct<_rates: string, is_end: boolean>>, damage string"
    body, sentinel = (get("parsed.values", index) for index in range(2))
    is_well_formed = col("parsed.damage").isNull() & sentinel["is_end"]
    parsed = documents.withColumn(
        "parsed", from_json(wrapped, schema, _STRICT_JSON_OPTIONS)
    )
    return parsed.withColumn("rates", when(is_well_formed, body["_rates"]))


def find_unusable_documents(documents: DataFrame) -> DataFrame:
    """Return the distinct documents that contain no valid rate."""
    return anti_join(documents, parse_rate_quotes(documents), ["doc_id"]).distinct()


def exchange_rates(documents: DataFrame) -> DataFrame:
    """Return the rate per currency pair and publication date, keeping the latest correction."""
    return (
        parse_rate_quotes(documents)
        .groupBy("currency", "target_currency", "rate_date")
        .agg(max_by("rate", "doc_id").alias("rate"), F.max("doc_id").alias("doc_id"))
    )


def get_rates_to_target(documents: DataFrame, target: str = BASE_CURRENCY) -> DataFrame:
    """Return the full-precision rate from every other currency to `target`, per `rate_date`."""
    rate_key = ["currency", "rate_date"]
    foreign_docs = documents.filter(col("currency") != target)
    # Parsing is expensive. Running it after the only shuffle parallelizes it even for one file.
    return (
        parse_rate_quotes(foreign_docs.repartition(*rate_key), target)
        .groupBy(*rate_key)
        .agg(max_by("exact_rate", "doc_id").alias("rate"))
        .select("currency", "rate", "rate_date")
    )


def base_rates(documents: DataFrame) -> DataFrame:
    """Materialize the rates to the base currency so that the documents are parsed only once."""
    observation = Observation()
    rates = materialize_as_table(
        get_rates_to_target(documents).observe(observation, *_rate_stats_aggregates())
    )
    _RATE_STATS_CACHE[rates] = observation.get
    return rates


def is_foreign() -> Column:
    """Return true where `currency` is non-null and is not the base currency."""
    return col("currency") != BASE_CURRENCY


def latest_rates(
    rates: DataFrame, as_of: date, target: str = BASE_CURRENCY
) -> DataFrame:
    """Return the latest rate per currency as of a date, rounded to 8 decimal places.

    `rates` comes from `get_rates_to_target`. An identity rate of 1 is added for `target` itself.
    """
    identity = rates.sparkSession.range(1, numPartitions=1).select(
        lit(target).alias("currency"),
        lit(1).cast(RATE).alias("rate"),
        lit(as_of).alias("rate_date"),
    )
    latest = get_latest_rows(
        rates.filter(col("rate_date") <= as_of), ["currency"], "rate_date"
    )
    return latest.withColumn("rate", round_rate("rate")).unionByName(identity)


def pair_rates(pairs: DataFrame, documents: DataFrame, as_of: date) -> DataFrame:
    """Add the latest `rate` from each `currency` to its `target_currency`, to 8 decimal places.

    Pairs with no direct quote fall back to the cross rate via the base currency.
    """
    pair_key = ["currency", "target_currency"]
    quotes = parse_rate_quotes(documents.filter(col("rate_date") <= as_of))
    latest_quotes = materialize_as_table(
        get_latest_rows(quotes, pair_key, "rate_date", "doc_id").select(
            *pair_key, "exact_rate"
        )
    )
    base_quotes = latest_quotes.filter(col("target_currency") == BASE_CURRENCY).drop(
        "target_currency"
    )
    joined = pairs.join(latest_quotes, pair_key, "left")
    for side in pair_key:
        joined = joined.join(base_quotes.toDF(side, f"{side}_in_base"), side, "left")
    rate_via_base = cross_rate(
        *(
            when(col(c) == BASE_CURRENCY, 1).otherwise(col(f"{c}_in_base"))
            for c in pair_key
        )
    )
    identity_rate = when(col("currency") == col("target_currency"), lit(1).cast(RATE))
    rate = coalesce(identity_rate, round_rate("exact_rate"), rate_via_base)
    return joined.select(*pairs.columns, rate.alias("rate"))


def join_rates_as_of(currency_dates: DataFrame, rates: DataFrame) -> DataFrame:
    """As-of join `rate` and `rate_date` onto rows that are unique by `currency` and `txn_date`.

    The dates and rates are unioned, and the rates are forward-filled within each currency. Each
    window partition has at most two rows per calendar day.
    """
    quote = struct("rate", "rate_date").alias("quote")
    quotes = rates.select("currency", col("rate_date").alias("txn_date"), quote)
    fill_window = (
        Window.partitionBy("currency")
        .orderBy("txn_date", col("quote").isNull())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        currency_dates.unionByName(quotes, allowMissingColumns=True)
        .withColumn("in_force", last("quote", ignorenulls=True).over(fill_window))
        .filter(col("quote").isNull())
        .select(*currency_dates.columns, "in_force.*")
    )


def with_day_rates(
    transactions: DataFrame,
    rates: DataFrame,
    max_calendar_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Add the base-currency `rate` in effect on each transaction's date, and its `rate_date`.

    The rates are expanded into a calendar with one row per currency and day, whose size does not
    depend on the ledgers. A small enough calendar is broadcast to avoid shuffling the transactions.
    Otherwise, rates are looked up only for the dates in use and joined back.
    """
    stats = _get_rate_stats(rates)
    last_day = stats["last_day"]
    if last_day and stats["calendar_rows"] <= max_calendar_rows:
        calendar = broadcast(_build_rate_calendar(rates, last_day))
        return (
            transactions.withColumn("_day", least("txn_date", lit(last_day)))
            .join(calendar, ["currency", "_day"], "left")
            .drop("_day")
        )
    currency_dates = (
        transactions.filter(is_foreign()).select("currency", "txn_date").distinct()
    )
    daily_rates = materialize(join_rates_as_of(currency_dates, rates))
    return transactions.join(daily_rates, ["currency", "txn_date"], "left")


def has_small_calendar(rates: DataFrame) -> bool:
    """Return whether the rate calendar (one row per currency and day) can be broadcast."""
    return (_get_rate_stats(rates)["calendar_rows"] or 0) <= MAX_BROADCAST_ROWS


def _get_rate_stats(rates: DataFrame) -> dict:
    return (
        _RATE_STATS_CACHE.get(rates)
        or rates.agg(*_rate_stats_aggregates()).first().asDict()
    )


def _rate_stats_aggregates() -> list[Column]:
    """Return aggregates for the latest rate date (`last_day`) and the maximum `calendar_rows`."""
    num_days = datediff(F.max("rate_date"), F.min("rate_date")).cast("long") + 1
    max_rows = num_days * size(collect_set("currency"))
    return [F.max("rate_date").alias("last_day"), max_rows.alias("calendar_rows")]


def _build_rate_calendar(rates: DataFrame, last_day: date) -> DataFrame:
    next_date = lead("rate_date").over(
        Window.partitionBy("currency").orderBy("rate_date")
    )
    date_ranges = rates.withColumn(
        "_until", coalesce(date_sub(next_date, 1), lit(last_day))
    )
    return date_ranges.withColumn(
        "_day", explode(sequence("rate_date", "_until"))
    ).drop("_until")
