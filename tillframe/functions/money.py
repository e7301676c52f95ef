"""Exact money arithmetic. Amounts stay unrounded decimals and are rounded once, for output."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    expr,
    lit,
    try_divide,
    try_mod,
    when,
)

# Holds any sum of line revenues exactly: cents times hundredths of a percent require scale 6.
EXACT_DECIMAL_TYPE = "decimal(38,6)"

# One extra digit of scale, with precision low enough that Spark keeps it in sums and differences.
HIGH_SCALE_DECIMAL_TYPE = "decimal(30,7)"


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def line_revenue() -> Column:
    """Return an order line's net revenue: quantity times price, less the discount percentage."""
    return expr("quantity * (unit_price * ((100 - discount_pct) * 0.01))")


def revenue_sum(where: Column | None = None) -> Column:
    """Sum :func:`line_revenue` exactly over the rows matching ``where``; null if none match.

    This is the hot path of most reports, and Spark sums 38-digit decimals at half the speed of
    integers. Each line's revenue is therefore split into millions, whole units and millionths,
    which are summed as 64-bit integers and recombined once per group. No component overflows for
    any valid line, or for sums of up to nine trillion lines.
    """
    quantity = col("quantity") if where is None else when(where, col("quantity"))
    net_price_sql = "bigint(unit_price * 100) * (10000 - bigint(discount_pct * 100))"
    million = lit(1_000_000)
    micros = quantity * expr(f"{net_price_sql} % 1000000")
    units = quantity * expr(f"{net_price_sql} div 1000000") + call_function(
        "div", micros, million
    )
    total = (
        F.sum(call_function("div", units, million)) * expr("1000000BD")
        + F.sum(units % million)
        + F.sum(micros % million) * expr("0.000001")
    )
    return total.cast(EXACT_DECIMAL_TYPE)


def catalogue_margin_pct() -> Column:
    """Return list price minus unit cost as a percentage of list price. May be negative."""
    return percent(expr("list_price - unit_cost"), "list_price")


def zero_if_null(value: Column | str) -> Column:
    """Replace null with 0, e.g. after an empty aggregation or an unmatched join."""
    return coalesce(value, lit(0))


def round_decimal(value: Column | str, places: int = 2) -> Column:
    """Round a decimal half away from zero to ``decimal(38, places)``."""
    return _to_column(value).cast(f"decimal(38,{places})")


def sum_columns(*columns: str) -> list[Column]:
    """Sum each column, keeping its name."""
    return [F.sum(name).alias(name) for name in columns]


def format_amounts(*columns: str) -> list[Column]:
    """Format each column for output: fill nulls with 0 and round to cents, keeping its name."""
    return [round_decimal(zero_if_null(name)).alias(name) for name in columns]


def safe_divide(
    numerator: Column | str, denominator: Column | str, places: int = 2
) -> Column:
    """Divide exactly and round half away from zero; null if the denominator is 0 or null.

    Spark rounds a quotient of high-precision decimals to six places, so double rounding would turn
    0.0049999996 into 0.01. To avoid that, the remainder is used to truncate the quotient one digit
    after ``places`` (at most 5), and only that digit determines the rounding.
    """
    scale_factor = 10 ** (places + 1)
    dividend = _to_column(numerator).cast(EXACT_DECIMAL_TYPE) * scale_factor
    divisor = _to_column(denominator).cast(EXACT_DECIMAL_TYPE)
    truncated = try_divide(dividend - try_mod(dividend, divisor), divisor)
    return round_decimal(truncated / scale_factor, places)


def prorate(amount: Column | str, part: Column | str, total: Column | str) -> Column:
    """Compute ``amount * part / total`` for non-negative inputs; null if ``total`` is 0.

    The product of two large sums exceeds the maximum decimal precision, so this uses two-step long
    division. The quotient is truncated to six places, with a sticky seventh digit of 5 if there is
    a remainder. It therefore rounds like the exact result, even after exact amounts are added or
    subtracted.
    """

    def to_micros(value: Column | str) -> Column:
        return round_decimal(
            _to_column(value).cast(EXACT_DECIMAL_TYPE) * 10**6, places=0
        )

    def try_divmod(numerator: Column, denominator: Column) -> tuple[Column, Column]:
        remainder = try_mod(numerator, denominator)
        return (
            round_decimal(try_divide(numerator - remainder, denominator), places=0),
            remainder,
        )

    billion = lit(10**9)
    factor = to_micros(part)
    divisor = to_micros(total)
    high, low = try_divmod(to_micros(amount), billion)
    high_quotient, carry = try_divmod(high * factor, divisor)
    low_quotient, remainder = try_divmod(carry * billion + low * factor, divisor)
    unscaled = (high_quotient * billion + low_quotient) * 10 + when(
        remainder > 0, 5
    ).otherwise(0)
    return (unscaled.cast("decimal(30,0)") * expr("0.0000001")).cast(
        HIGH_SCALE_DECIMAL_TYPE
    )


def percent(part: Column | str, total: Column | str) -> Column:
    """Return ``part`` as a percentage of ``total`` to two places; null if ``total`` is 0 or null."""
    return safe_divide(_to_column(part) * 100, total)


def growth_pct(before: Column | str, after: Column | str) -> Column:
    """Return the percentage change from ``before``; null if either is null or ``before`` is 0."""
    return percent(_to_column(after) - _to_column(before), before)
