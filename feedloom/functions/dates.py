"""Date parsing. Each value is parsed independently, so results don't depend on row order or time zone."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    day,
    hour,
    lit,
    make_timestamp_ntz,
    month,
    regexp_replace,
    rlike,
    substring_index,
    when,
    year,
)

# Accepted formats: d.M.yyyy[ H:mm[:ss]] and yyyy-MM-dd[( |T)HH:mm:ss]. Year 0 is rejected.
_DAY_FIRST = r"(\d{1,2})\.(\d{1,2})\.(?!0000)(\d{4})"
_DAY_FIRST_TIME = r" \d{1,2}:\d{2}(?::\d{2})?"
_ISO = r"(?!0000)\d{4}-\d{2}-\d{2}"
_ISO_TIME = r"[ T]\d{2}:\d{2}:\d{2}"
_DATE_PATTERN = rf"\A(?:{_DAY_FIRST}(?:{_DAY_FIRST_TIME})?|{_ISO}(?:{_ISO_TIME})?)\z"


def parse_timestamp(text: Column | str) -> Column:
    """Parse a day-first or ISO string as ``timestamp_ntz``. Other formats, padding and invalid dates yield null."""
    year_first = regexp_replace(text, rf"\A{_DAY_FIRST}", "$3-$2-$1")
    return when(rlike(text, lit(_DATE_PATTERN)), year_first.try_cast("timestamp_ntz"))


def parse_date(text: Column | str) -> Column:
    return parse_timestamp(text).cast("date")


def month_label(date_col: Column) -> Column:
    """Format a date as ``yyyy-MM``, or return ``unknown`` if it is null."""
    return coalesce(substring_index(date_col.cast("string"), "-", 2), lit("unknown"))


def month_partition_key(timestamp: Column | str) -> Column:
    """Return the year and month as an integer partition key, such as 202405."""
    return year(timestamp) * 100 + month(timestamp)


def truncate_to_hour(timestamp: Column | str) -> Column:
    """Truncate a ``timestamp_ntz`` to the hour without converting through the session time zone."""
    parts = year(timestamp), month(timestamp), day(timestamp), hour(timestamp)
    return make_timestamp_ntz(*parts, lit(0), lit(0))


def is_day_month_ambiguous(text: Column, parsed: Column) -> Column:
    """Check whether swapping the day and month of a dot-separated date gives a different valid date."""
    return text.contains(".") & (day(parsed) <= 12) & (day(parsed) != month(parsed))


def received_before(cutoff_date: date) -> Column:
    """Build a ``received_at < cutoff_date`` predicate that can be pushed down to the Parquet scan."""
    return col("received_at") < lit(cutoff_date).cast("timestamp_ntz")
