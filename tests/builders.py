"""Builders for small test datasets. All names and values are synthetic."""

import random
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tillframe.model import SCHEMAS, TABLES

_PARSERS = {"date": date.fromisoformat, "decimal": Decimal}
_DEFAULT_VALUES = {
    "long": 1,
    "integer": 1,
    "string": "x",
    "date": "2024-01-01",
    "decimal": "1",
    "boolean": False,
}


def rows(table_name, columns, *values):
    """Build table rows from the given columns, filling the other columns with valid defaults."""
    table_rows = []
    for row in values:
        overrides = dict(
            zip(columns.split(), row if isinstance(row, tuple) else (row,), strict=True)
        )
        table_rows.append(
            tuple(
                _get_field_value(field, overrides)
                for field in TABLES[table_name].fields
            )
        )
    return table_rows


def _get_field_value(field, overrides):
    type_name = field.type.typeName()
    value = overrides.get(
        field.name, field.allowed[0] if field.allowed else _DEFAULT_VALUES[type_name]
    )
    return (
        _PARSERS[type_name](str(value))
        if type_name in _PARSERS and value is not None
        else value
    )


def build_arrow_table(table_name, table_rows):
    schema = to_arrow_schema(SCHEMAS[table_name])
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in table_rows], schema
    )


def write_tables(folder, **tables):
    """Write a Parquet snapshot to ``folder`` and return its path. Unspecified tables are empty."""
    Path(folder).mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            build_arrow_table(name, tables.get(name, [])), f"{folder}/{name}.parquet"
        )
    return str(folder)


OMITTED = object()


def make_staged_insert(row_no, table_name, sent_at="2024-06-01T00:00:00", **overrides):
    """Build a valid staged insert without a generated key, then apply ``overrides``."""
    values = {
        f.name: str(_get_field_value(f, {}))
        for f in TABLES[table_name].fields
        if not f.generated
    } | overrides
    values = {name: value for name, value in values.items() if value is not OMITTED}
    raw_values = [None if value is None else str(value) for value in values.values()]
    return (
        row_no,
        datetime.fromisoformat(sent_at).replace(tzinfo=UTC),
        table_name,
        list(values),
        raw_values,
    )


def build_small_retail_dataset():
    """Build a retail dataset small enough to calculate its KPIs by hand."""
    return {
        "stores": rows(
            "stores",
            "store_id name region",
            (1, "Centre", "North"),
            (2, "Idle", "North"),
        ),
        "employees": rows("employees", "employee_id", 1),
        "suppliers": rows("suppliers", "supplier_id", 1),
        "customers": rows(
            "customers",
            "customer_id segment",
            *[(1, "vip"), (2, "vip"), (3, "regular"), (4, "new"), (5, "new")],
        ),
        "categories": rows(
            "categories",
            "category_id name",
            *[(1, "Audio"), (2, "Garden"), (3, "Toys"), (4, "Books"), (5, "Audio")],
        ),
        "campaigns": rows(
            "campaigns",
            "campaign_id campaign_type channel budget",
            (1, "email", "online", 100),
            (2, "email", "online", 50),
            (3, "sms", "store", 80),
            (4, "social", "both", 200),
            (5, "email", "online", 100),
        ),
        "campaign_contacts": [
            *[(1, 1, True), (1, 2, False), (1, 3, True), (3, 1, False), (3, 2, False)],
            *[(5, 1, True), (5, 2, False), (5, 3, False), (5, 4, False)],
        ],
        "products": rows(
            "products",
            "product_id name category_id unit_cost list_price",
            (1, "Speaker", 1, 60, 100),
            (2, "Hose", 2, 10, 30),
            (3, "Kite", 3, 10, 20),
            (4, "Atlas", 4, 5, 25),
            (5, "Radio", 5, 110, 100),
            (6, "Puzzle", 3, 3, 12),
        ),
        "customer_orders": rows(
            "customer_orders",
            "order_id customer_id order_date status",
            (1, 1, "2024-01-10", "completed"),
            (2, 1, "2024-01-10", "completed"),
            (3, 1, "2025-03-01", "completed"),
            (4, 2, "2024-12-31", "completed"),
            (5, 2, "2025-01-01", "cancelled"),
            (6, 2, "2025-01-05", "completed"),
            (7, 3, "2024-02-28", "completed"),
            (8, 3, "2026-03-01", "completed"),
            (9, 4, "2025-06-15", "completed"),
            (10, 4, "2025-07-01", "returned"),
            (11, 4, "2025-08-01", "pending"),
        ),
        "order_lines": rows(
            "order_lines",
            "line_id order_id product_id quantity unit_price discount_pct",
            (1, 1, 1, 2, "100.00", "10.00"),
            (2, 3, 1, 3, "100.00", "0.00"),
            (3, 4, 2, 3, "19.99", "12.50"),
            (4, 5, 6, 50, "12.00", "0.00"),
            (5, 6, 3, 4, "20.00", "0.00"),
            (6, 7, 5, 1, "100.00", "0.00"),
            (7, 8, 2, 1, "30.00", "100.00"),
            (8, 9, 6, 1, "12.00", "0.00"),
            (9, 10, 3, 2, "20.00", "0.00"),
        ),
    }


def generate_skewed_retail_dataset(seed=0):
    """Generate a valid retail dataset with heavy skew and boundary values.

    Includes negative and 64-bit ids, hot customer, product and store keys (a third of the rows
    each), two orders spanning the full catalogue, tied values, and dates ending on a leap day.
    """
    rng = random.Random(seed)

    def generate_ids(count):
        return [rng.choice([n, -n, 2**63 - n, n * 2**33]) for n in range(1, count + 1)]

    def sample_skewed(values):
        return values[0] if rng.random() < 1 / 3 else rng.choice(values)

    def sample_date():
        boundary_dates = [
            "2023-12-31",
            "2024-01-01",
            "2024-12-31",
            "2025-12-31",
            "2027-02-28",
            "2027-03-01",
        ]
        if rng.random() < 0.2:
            return date.fromisoformat(rng.choice(boundary_dates))
        return date(2028, 2, 29) - timedelta(
            rng.choice([rng.randrange(1600), rng.randrange(92)])
        )

    def generate_table(table_name, keys, /, **generators):
        allowed_values = {
            f.name: f.allowed for f in TABLES[table_name].fields if f.allowed
        }
        generators = allowed_values | generators
        columns = " ".join([*TABLES[table_name].key, *generators])

        def generate_row(key):
            values = [
                gen() if callable(gen) else rng.choice(gen)
                for gen in generators.values()
            ]
            return *(key if isinstance(key, tuple) else (key,)), *values

        return rows(table_name, columns, *map(generate_row, keys))

    def sample_key_pairs(left, right, count):
        return sorted(
            {(sample_skewed(left), sample_skewed(right)) for _ in range(count)}
        )

    store_ids = generate_ids(7)
    category_ids = generate_ids(6)
    campaign_ids = generate_ids(9)
    customer_ids = generate_ids(60)
    product_ids = generate_ids(150)
    order_ids = generate_ids(700)
    prices = ["0.01", "0.99", "1.00", "19.99", "33.33", "4999.95"]
    dataset = {
        "stores": generate_table(
            "stores",
            store_ids,
            city=["Olm", " OLM", "Éra"],
            region=["N", "n", "S "],
            opened_on=sample_date,
        ),
        "categories": generate_table(
            "categories",
            category_ids,
            name=["A", "a", "B", "C"],
            department=["D1", "D2", ""],
        ),
        "campaigns": generate_table(
            "campaigns",
            campaign_ids,
            starts_on=["2024-01-01", "2024-12-31"],
            ends_on=["2024-12-31", "2025-12-31"],
            budget=prices,
        ),
        "customers": generate_table(
            "customers",
            customer_ids,
            city=["olm", "ÉRA ", "Era", "Ut", " ut", "", "Vo"],
            registered_on=sample_date,
        ),
        "products": generate_table(
            "products",
            product_ids,
            name=["P", "Q"],
            category_id=lambda: sample_skewed(category_ids[:-1]),
            supplier_id=generate_ids(20),
            unit_cost=prices,
            list_price=prices,
        ),
        "customer_orders": generate_table(
            "customer_orders",
            order_ids,
            customer_id=lambda: sample_skewed(customer_ids[:-5]),
            store_id=lambda: sample_skewed(store_ids[:-1]),
            order_date=sample_date,
            status=["completed"] * 7 + ["pending", "cancelled", "returned"],
        ),
        "order_lines": generate_table(
            "order_lines",
            generate_ids(2500),
            order_id=order_ids[:-40],
            product_id=lambda: sample_skewed(product_ids[: rng.choice([8, 40, 140])]),
            quantity=[1, 1, 2, 7],
            unit_price=prices,
            discount_pct=["0", "0", "12.5", "33.33", "100"],
        ),
        "payments": generate_table(
            "payments",
            generate_ids(900),
            order_id=lambda: sample_skewed(order_ids),
            amount=prices,
            paid_on=sample_date,
        ),
        "product_returns": generate_table(
            "product_returns",
            generate_ids(300),
            order_id=lambda: sample_skewed(order_ids),
            product_id=lambda: sample_skewed(product_ids),
            returned_on=sample_date,
            refund_amount=prices,
        ),
        "inventory": generate_table(
            "inventory",
            sample_key_pairs(product_ids, store_ids, 300),
            on_hand=[0, 5, 2**31 - 1],
            min_stock=[0, 5, 9],
            last_restocked_on=lambda: rng.choice([None, sample_date()]),
        ),
        "campaign_contacts": generate_table(
            "campaign_contacts",
            sample_key_pairs(campaign_ids[:-1], customer_ids, 300),
            responded=[True, False],
        ),
        "staged_rows": generate_edge_case_inserts(seed),
    }
    large_order_ids = [
        order[0] for order in dataset["customer_orders"] if order[5] == "completed"
    ][:2]
    large_order_lines = [
        (order_id, product_id)
        for order_id in large_order_ids
        for product_id in product_ids[:-5]
    ]
    dataset["order_lines"] += rows(
        "order_lines",
        "line_id order_id product_id",
        *[(10**6 + n, *pair) for n, pair in enumerate(large_order_lines)],
    )
    dataset["employees"] = generate_table(
        "employees",
        [1, *generate_ids(9)[1:]],
        store_id=store_ids[:-2],
        salary=prices,
        active=[True, False],
    )
    dataset["staged_repairs"] = [
        (row[0], *row[2:]) for row in generate_edge_case_inserts(seed + 1, count=300)
    ]
    return dataset


# Synthetic test values, deliberately malformed.
EDGE_CASE_STRINGS = (
    *(None, "", " ", "NULL", "abc", "٣"),
    *("1e3", "12,50", "2.5", ".5", "5.", "-1", "0", "+007", " 3 "),
    *(
        "0.004",
        "100.004",
        "100.005",
        "99999999.995",
        "2147483648",
        "9223372036854775808",
        "3\n",
    ),
    *(
        "2025",
        "2025-02-30",
        "2024-02-29",
        "0000-01-01",
        "0001-01-01",
        "9999-12-31",
        "2024-1-1",
    ),
    *(
        "ON",
        " off",
        "Yes",
        "maybe",
        "both",
        "Regular",
        "cash ",
        "é" * 100,
        "🙂" * 101,
        "x" * 3000,
    ),
    *("it's; (odd), \\ \n", "'", ";"),
)


def generate_edge_case_inserts(seed=0, count=1500):
    """Generate inserts with every error type, duplicate keys, orphans and many redeliveries."""
    rng = random.Random(seed)
    staged_rows = []
    for row_no in rng.sample(range(-(2**40), 2**61), count):
        table = TABLES[rng.choice(list(TABLES))]
        overrides = {}
        for field in table.fields:
            if field.parent or (field.generated and rng.random() < 0.9):
                overrides[field.name] = rng.choice(["{}", "0{}", " {} "]).format(
                    rng.randrange(1, 45)
                )
            elif field.type.typeName() == "date":
                overrides[field.name] = rng.choice(["2024-03-01", "2025-03-01"])
            elif field.allowed:
                overrides[field.name] = rng.choice(field.allowed)
            if rng.random() < 0.06:
                overrides[field.name] = rng.choice(
                    [OMITTED, OMITTED, *EDGE_CASE_STRINGS]
                )
        timestamp = rng.choice(
            ["2024-05-01T00:00:00", "2025-12-31T23:59:59", "2026-01-01T00:00:00"]
        )
        _, sent_at, table_name, columns, values = make_staged_insert(
            row_no, table.name, timestamp, **overrides
        )
        malformed_payloads = [
            *[
                (None, columns, values),
                (table_name.upper(), columns, values),
                (table_name, None, values),
            ],
            *[
                (table_name, columns, None),
                (table_name, columns, values[1:]),
                (table_name, [], []),
            ],
            *[
                (table_name, [extra, *columns], ["1", *values])
                for extra in (None, "colour", *columns[:1])
            ],
        ]
        payload = (
            rng.choice(malformed_payloads)
            if rng.random() < 0.04
            else (table_name, columns, values)
        )
        staged_rows.append((row_no, sent_at, *payload))
    staged_rows += rng.sample(staged_rows, count // 10) + staged_rows[:1] * (count // 2)
    rng.shuffle(staged_rows)
    return staged_rows
