"""Compare exact reports and checks with manually calculated results.

Expected rows are listed in sorted order as comma-separated values, with a dash for null.
All data is synthetic, and the staged inserts are deliberately malformed.
"""

from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime
from decimal import Decimal
from itertools import product

import pytest

from tests.builders import (
    build_small_retail_dataset,
    make_staged_insert,
    rows,
    write_tables,
)
from tests.compare import collect_sorted_rows
from tillframe.catalog import REPORTS

BASE_TABLES = build_small_retail_dataset() | {
    "payments": rows(
        "payments",
        "payment_id order_id method amount paid_on",
        (1, 1, "cash", 180, "2024-01-10"),
        *[(payment_id, 3, "card", 100, "2025-03-02") for payment_id in (2, 3)],
        (4, 4, "cash", "52.47", "2024-12-29"),
        (5, 5, "cash", 700, "2025-03-31"),
        (6, 2, "card", 5, "2024-01-31"),
    ),
    "product_returns": rows(
        "product_returns",
        "return_id order_id product_id returned_on reason refund_amount",
        (1, 1, 1, "2024-02-01", "defective", 180),
        *[(return_id, 4, 2, "2024-12-30", "other", 30) for return_id in (2, 3)],
        (4, 10, 1, "2025-07-04", "defective", 7),
        (5, 3, 4, "2025-03-01", "defective", 25),
    ),
    "inventory": rows(
        "inventory",
        "product_id store_id on_hand min_stock last_restocked_on",
        *[(2, 1, 5, 9, "2026-02-27"), (1, 1, 10, 4, None), (2, 2, 0, 0, "2026-03-01")],
    ),
}

CASES = {}


def register_case(report, *expected, **table_overrides):
    """Register a report's expected rows for ``BASE_TABLES`` with optional table overrides."""
    CASES[report] = BASE_TABLES | table_overrides, list(expected)


def make_sale(order_date, price=1, product=1, units=1, customer=1, store=1):
    return order_date, customer, store, [(product, units, price)]


def make_basket(*products):
    return "2024-01-01", 1, 1, [(product, 1, 1) for product in products]


def build_sales_tables(*sales):
    orders = [(order_id, *sale[:3], "completed") for order_id, sale in enumerate(sales)]
    lines = [
        (order_id, *line, 0) for order_id, sale in enumerate(sales) for line in sale[3]
    ]
    return {
        "customer_orders": rows(
            "customer_orders",
            "order_id order_date customer_id store_id status",
            *orders,
        ),
        "order_lines": rows(
            "order_lines",
            "order_id product_id quantity unit_price discount_pct",
            *lines,
        ),
    }


def make_partial_insert(row_no, table, **column_values):
    """Build a staged insert containing only the given columns."""
    return (
        row_no,
        datetime(2024, 1, 1, tzinfo=UTC),
        table,
        list(column_values),
        list(column_values.values()),
    )


BASKETS = build_sales_tables(
    *[make_basket(1, 2, 2, 10), make_basket(1)] * 5,
    *[make_basket(1, 3)] * 4,
    *[make_basket(4)] * 6,
)


def written(value):
    if isinstance(value, Decimal | float):
        return f"{value:.6f}".rstrip("0").rstrip(".")
    return "-" if value is None else str(value)


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    """Run reports concurrently for speed and return futures holding their rows or exceptions."""
    root = tmp_path_factory.mktemp("by-hand")

    def run_report(report):
        return collect_sorted_rows(
            REPORTS[report](spark, write_tables(root / report, **CASES[report][0]))
        )

    with ThreadPoolExecutor(6) as pool:
        return {report: pool.submit(run_report, report) for report in CASES}


@pytest.mark.parametrize("report", CASES)
def test_report_matches_expected_rows(results, report):
    assert [",".join(map(written, row)) for row in results[report].result()] == CASES[
        report
    ][1]
