"""Date parsing and formatting. Results are independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    concat,
    date_format,
    date_sub,
    lit,
    month,
    regexp_replace,
    substring,
    trunc,
    when,
    year,
)

_YEAR = "(?!0000)[0-9]{4}"
_ISO_DATE = _YEAR + "-[0-9]{2}-[0-9]{2}"
_UTC_TIME = "T(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]Z"
_UTC_MIDNIGHT = "T00:00:00Z"
_ANY_TIME = r"[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]+)?"
_ZONE = "(?:Z|[+-][0-9:]+)"
_DAY_MONTH_YEAR = rf"^([0-9]{{1,2}})\.([0-9]{{1,2}})\.({_YEAR})\z"


def leading_date(text: Column) -> Column:
    """Parse the `yyyy-MM-dd` prefix of a string as a date, or return null.

    Any trailing time and zone are ignored, so a transaction at 23:30 in New York keeps its local
    date.
    """
    return when(text.rlike(f"^{_ISO_DATE}"), substring(text, 1, 10).try_cast("date"))


def parse_utc_timestamp(text: Column) -> Column:
    """The instant written exactly like `2024-09-06T10:48:17Z`, or null."""
    return when(text.rlike(rf"^{_ISO_DATE}{_UTC_TIME}\z"), text.try_cast("timestamp"))


def typed_date(text: Column) -> Column:
    """Parse a user-entered day-first date like `1.2.2025` or `01.02.2025`, or return null."""
    year_first = regexp_replace(text, _DAY_MONTH_YEAR, "$3-$2-$1")
    return when(text.rlike(_DAY_MONTH_YEAR), year_first.try_cast("date"))


def parse_timestamp(text: Column) -> Column:
    """Parse ISO 8601 or a day-first date as a timestamp, or return null. The default zone is UTC."""
    return (
        when(text.rlike(rf"^{_ISO_DATE}{_ANY_TIME}{_ZONE}\z"), text)
        .when(text.rlike(rf"^{_ISO_DATE}{_ANY_TIME}\z"), concat(text, lit("Z")))
        .when(text.rlike(rf"^{_ISO_DATE}\z"), concat(text, lit(_UTC_MIDNIGHT)))
        .otherwise(concat(typed_date(text).cast("string"), lit(_UTC_MIDNIGHT)))
        .try_cast("timestamp")
    )


def month_start(date_col: Column | str) -> Column:
    """Truncate a date to the first of its month, which is cheaper to group and sort than a string."""
    return trunc(date_col, "month")


def month_index(date_col: Column | str) -> Column:
    """Return an integer index that increases by one each calendar month."""
    return year(date_col) * 12 + month(date_col)


def last_day_of_period(start_date: date, months: int) -> Column:
    """Return the last day of the period that starts on `start_date` and lasts `months` months."""
    return date_sub(add_months(lit(start_date), months), 1)


def report_month(date_col: Column | str = "month") -> Column:
    """Format a date as a `report_month` column with values like `2025-03`."""
    return date_format(date_col, "yyyy-MM").alias("report_month")


def month_label(date_col: Column | str) -> Column:
    """Format a date as an English month and year, like `March 2025`."""
    return date_format(date_col, "MMMM yyyy")


def day_text(date_col: Column | str) -> Column:
    """Format a date for display to ledger owners, like `01.03.2025`."""
    return date_format(date_col, "dd.MM.yyyy")
