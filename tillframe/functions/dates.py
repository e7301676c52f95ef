"""Date expressions that are independent of the session time zone."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    expr,
    floor,
    months_between,
    sequence,
    transform,
    trunc,
    unix_date,
    unix_seconds,
)


def month_start(date_col: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(date_col, "month")


def calendar_months_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of calendar months from ``start`` to ``end``, ignoring day of month."""
    return months_between(month_start(end), month_start(start)).cast("int")


def in_years(column: str, years: Iterable[int]) -> Column:
    """Check whether a date falls in ``years``, using date ranges to allow predicate pushdown."""
    ranges = [
        f"{column} BETWEEN DATE '{y:04}-01-01' AND DATE '{y:04}-12-31'" for y in years
    ]
    return expr(" OR ".join(ranges))


def date_range(start: Column | str, end: Column | str) -> Column:
    """Return an array of all dates from ``start`` to ``end``, inclusive."""
    return transform(sequence(unix_date(start), unix_date(end)), date_from_unix_date)


def to_utc_date(timestamp_col: Column | str) -> Column:
    """Convert a timestamp to its date in UTC."""
    return date_from_unix_date(floor(unix_seconds(timestamp_col) / 86400).cast("int"))
