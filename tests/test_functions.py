"""Compare money, text and cast expressions with exact results computed in Python."""

import math
import random
from decimal import Decimal
from fractions import Fraction

import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests.builders import EDGE_CASE_STRINGS
from tests.by_hand import UNPARSEABLE, parse_value
from tests.compare import settings, collect_rows
from tillframe.functions.money import line_revenue, prorate, safe_divide, revenue_sum
from tillframe.functions.rules import try_cast_column
from tillframe.model import TABLES
from tillframe.session import create_local_dataframe

ORDER_LINES_SCHEMA = "quantity int, unit_price decimal(10,2), discount_pct decimal(5,2)"
LARGEST_LINE = (2**31 - 1, Decimal("99999999.99"), Decimal("0.01"))

valid_lines = st.tuples(
    st.integers(1, 2**31 - 1),
    st.decimals("0.01", "99999999.99", places=2),
    st.decimals("0", "100", places=2),
)


@hypothesis_settings(max_examples=10, deadline=None, database=None)
@given(st.lists(valid_lines, max_size=200))
def test_revenue_is_exact_up_to_largest_valid_order_line(spark, lines):
    lines = lines + [LARGEST_LINE] * 100
    expected = sum(
        qty * Fraction(price) * (1 - Fraction(discount) / 100)
        for qty, price, discount in lines
    )
    totals = (
        create_local_dataframe(spark, lines, ORDER_LINES_SCHEMA)
        .agg(revenue_sum(), F.sum(line_revenue()))
        .first()
    )
    assert [Fraction(total) for total in totals] == [expected, expected]


def test_revenue_sum_is_null_when_no_lines_match(spark):
    lines = create_local_dataframe(spark, [LARGEST_LINE], ORDER_LINES_SCHEMA)
    assert lines.agg(revenue_sum(where=col("quantity") == 1)).first()[0] is None


@pytest.mark.parametrize("places", [1, 2, 4])
def test_safe_divide_rounds_once_half_away_from_zero(spark, places):
    rng = random.Random(places)
    pairs = [
        ("49999996", "1e10"),
        ("1", "8"),
        ("-1", "8"),
        ("1", "-8"),
        ("1", "20"),
        ("1e24", "7"),
    ]
    pairs += [
        (f"{rng.randint(-(10**15), 10**15)}e-6", f"{rng.randint(1, 10**9)}e-6")
        for _ in range(300)
    ]
    pairs = [
        (Decimal(numerator), Decimal(denominator)) for numerator, denominator in pairs
    ]
    df = create_local_dataframe(spark, pairs, "top decimal(38,6), bottom decimal(38,6)")
    for numerator, denominator, actual in collect_rows(
        df.select("*", safe_divide("top", "bottom", places))
    ):
        scaled = Fraction(numerator) / Fraction(denominator) * 10**places
        rounded = math.floor(abs(scaled) + Fraction(1, 2)) * (1 if scaled > 0 else -1)
        assert Fraction(actual) == Fraction(rounded, 10**places)


def test_safe_divide_returns_null_for_zero_denominator_or_null_input(spark):
    df = create_local_dataframe(
        spark, [(1, 0), (1, None), (None, 1)], "top int, bottom int"
    )
    assert collect_rows(df.select(safe_divide("top", "bottom"))) == [(None,)] * 3


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_try_cast_column_accepts_exactly_the_supported_formats(spark, ansi):
    rng = random.Random(0)
    # Synthetic numbers and dates, deliberately malformed.
    texts = [
        *EDGE_CASE_STRINGS,
        "-0.001",
        "1.005",
        "0.00" + "4" + "9" * 80,
        "0" * 90 + "7",
        "9" * 90,
        "yeſ",
    ]
    texts += [
        "-9223372036854775808",
        "-2147483649",
        "1582-10-10",
        "\t1",
        "1\x00",
        "+",
        ".",
        "-.5",
    ]
    texts += [
        "".join(rng.choices("0123456789+-. ", k=rng.randrange(12))) for _ in range(3000)
    ]
    texts += [
        f"{rng.randrange(3000):04}-{rng.randrange(14):02}-{rng.randrange(33):02}"
        for _ in range(500)
    ]
    data_types = list(
        {field.type for table in TABLES.values() for field in table.fields}
    )
    staged_df = create_local_dataframe(
        spark, [(text,) for text in texts], "text string"
    ).repartition(2)
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        cast_columns = [
            try_cast_column("text", t).alias(t.simpleString()) for t in data_types
        ]
        actual_rows = collect_rows(staged_df.select("text", *cast_columns))
    for text, *cast_values in actual_rows:
        expected = [parse_value(text, data_type) for data_type in data_types]
        assert cast_values == [
            None if value is UNPARSEABLE else value for value in expected
        ], repr(text)


def test_prorate_is_exact_when_product_exceeds_forty_digits(spark):
    rng = random.Random(0)
    amounts = [
        [rng.randrange(10 ** (n - 1), 10**n) for _ in range(3)] for n in range(1, 23)
    ]
    cases = [
        [Decimal(n).scaleb(-6) for n in case]
        for case in [*amounts, (6, 5, 3), (0, 1, 1)]
    ]
    schema = "a decimal(38,6), b decimal(38,6), c decimal(38,6)"
    df = create_local_dataframe(
        spark, [*cases, [Decimal(1), Decimal(1), Decimal(0)]], schema
    )
    *actual, (zero_division_result,) = collect_rows(df.select(prorate("a", "b", "c")))
    for (a, b, c), (result,) in zip(cases, actual, strict=True):
        quotient, remainder = divmod(Fraction(a) * Fraction(b) / Fraction(c) * 10**6, 1)
        assert Fraction(result) * 10**7 == 10 * quotient + 5 * bool(remainder)
    assert zero_division_result is None
