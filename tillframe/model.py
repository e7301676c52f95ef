"""The declarative retail data model: thirteen tables with their types, keys and constraints.

This is the single source of truth for reader schemas and loader constraints, so columns and rules
only need to be added or changed here.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Allowed values for the seven enum columns. Matching is case- and whitespace-sensitive.
SEGMENTS = ("vip", "regular", "new")
ORDER_STATUSES = ("pending", "completed", "cancelled", "returned")
ORDER_CHANNELS = ("store", "online")
PAYMENT_METHODS = ("cash", "card", "transfer")
RETURN_REASONS = (
    "defective",
    "wrong_item",
    "not_as_expected",
    "transit_damage",
    "other",
)
CAMPAIGN_TYPES = ("email", "social", "sms", "direct_discount")
CAMPAIGN_CHANNELS = ("store", "online", "both")


@dataclass(frozen=True)
class Field:
    """A column definition and its constraints. ``minimum`` and ``maximum`` are inclusive."""

    name: str
    type: DataType
    max_length: int | None = None
    allowed: tuple[str, ...] | None = None
    minimum: Decimal | int | None = None
    maximum: Decimal | int | None = None
    default: str | None = None
    parent: str | None = None
    nullable: bool = False
    generated: bool = False


@dataclass(frozen=True)
class Table:
    """A table whose first ``key_width`` columns are its primary key.

    ``dated_by`` names the date column used for range filters. ``period`` names a pair of start and
    end date columns, where the end must not precede the start.
    """

    name: str
    fields: tuple[Field, ...]
    key_width: int = 1
    dated_by: str | None = None
    period: tuple[str, str] | None = None

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def key(self) -> list[str]:
        return self.columns[: self.key_width]

    @property
    def foreign_keys(self) -> list[Field]:
        return [field for field in self.fields if field.parent]

    @property
    def depth(self) -> int:
        """Length of the longest foreign key chain from this table to a root table."""
        return max(
            (TABLES[field.parent].depth + 1 for field in self.foreign_keys), default=0
        )

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(field.name, field.type) for field in self.fields]
        )


def _serial_field(name: str) -> Field:
    return Field(name, LongType(), generated=True)


def _foreign_key_field(name: str, parent: str) -> Field:
    return Field(name, LongType(), parent=parent)


def _string_field(
    name: str, max_length: int, allowed: tuple[str, ...] | None = None
) -> Field:
    return Field(name, StringType(), max_length=max_length, allowed=allowed)


def _date_field(name: str, nullable: bool = False) -> Field:
    return Field(name, DateType(), nullable=nullable)


def _integer_field(name: str, minimum: int) -> Field:
    return Field(name, IntegerType(), minimum=minimum)


def _money_field(name: str, precision: int = 10) -> Field:
    return Field(name, DecimalType(precision, 2), minimum=Decimal("0.01"))


_TABLE_DEFINITIONS = (
    Table(
        "stores",
        (
            _serial_field("store_id"),
            _string_field("name", 100),
            _string_field("city", 100),
            _string_field("region", 50),
            _date_field("opened_on"),
        ),
    ),
    Table(
        "customers",
        (
            _serial_field("customer_id"),
            _string_field("name", 150),
            _string_field("segment", 20, SEGMENTS),
            _string_field("city", 100),
            _date_field("registered_on"),
        ),
    ),
    Table(
        "employees",
        (
            _serial_field("employee_id"),
            _string_field("name", 150),
            _string_field("job_title", 100),
            _foreign_key_field("store_id", "stores"),
            _money_field("salary"),
            _date_field("hired_on"),
            Field("active", BooleanType(), default="true"),
        ),
    ),
    Table(
        "categories",
        (
            _serial_field("category_id"),
            _string_field("name", 100),
            _string_field("department", 100),
        ),
    ),
    Table(
        "suppliers",
        (
            _serial_field("supplier_id"),
            _string_field("name", 150),
            _string_field("country", 100),
            _integer_field("lead_time_days", minimum=1),
            Field("rating", DecimalType(3, 1), minimum=1, maximum=5),
        ),
    ),
    Table(
        "products",
        (
            _serial_field("product_id"),
            _string_field("name", 150),
            _foreign_key_field("category_id", "categories"),
            _foreign_key_field("supplier_id", "suppliers"),
            _money_field("unit_cost"),
            _money_field("list_price"),
        ),
    ),
    Table(
        "customer_orders",
        (
            _serial_field("order_id"),
            _foreign_key_field("customer_id", "customers"),
            _foreign_key_field("employee_id", "employees"),
            _foreign_key_field("store_id", "stores"),
            _date_field("order_date"),
            _string_field("status", 20, ORDER_STATUSES),
            _string_field("channel", 20, ORDER_CHANNELS),
        ),
        dated_by="order_date",
    ),
    Table(
        "order_lines",
        (
            _serial_field("line_id"),
            _foreign_key_field("order_id", "customer_orders"),
            _foreign_key_field("product_id", "products"),
            _integer_field("quantity", minimum=1),
            _money_field("unit_price"),
            Field(
                "discount_pct",
                DecimalType(5, 2),
                minimum=0,
                maximum=100,
                default="0.00",
            ),
        ),
    ),
    Table(
        "payments",
        (
            _serial_field("payment_id"),
            _foreign_key_field("order_id", "customer_orders"),
            _string_field("method", 20, PAYMENT_METHODS),
            _money_field("amount"),
            _date_field("paid_on"),
        ),
    ),
    Table(
        "inventory",
        (
            _foreign_key_field("product_id", "products"),
            _foreign_key_field("store_id", "stores"),
            _integer_field("on_hand", minimum=0),
            _integer_field("min_stock", minimum=0),
            _date_field("last_restocked_on", nullable=True),
        ),
        key_width=2,
    ),
    Table(
        "product_returns",
        (
            _serial_field("return_id"),
            _foreign_key_field("order_id", "customer_orders"),
            _foreign_key_field("product_id", "products"),
            _date_field("returned_on"),
            _string_field("reason", 50, RETURN_REASONS),
            _money_field("refund_amount"),
        ),
        dated_by="returned_on",
    ),
    Table(
        "campaigns",
        (
            _serial_field("campaign_id"),
            _string_field("name", 150),
            _string_field("campaign_type", 50, CAMPAIGN_TYPES),
            _date_field("starts_on"),
            _date_field("ends_on"),
            _money_field("budget", precision=12),
            _string_field("channel", 20, CAMPAIGN_CHANNELS),
        ),
        period=("starts_on", "ends_on"),
    ),
    Table(
        "campaign_contacts",
        (
            _foreign_key_field("campaign_id", "campaigns"),
            _foreign_key_field("customer_id", "customers"),
            Field("responded", BooleanType(), default="false"),
        ),
        key_width=2,
    ),
)

# All tables by name, in dependency order (parents first).
TABLES = {table.name: table for table in _TABLE_DEFINITIONS}

# Tables referenced by a foreign key.
PARENT_TABLES = tuple(
    dict.fromkeys(f.parent for table in _TABLE_DEFINITIONS for f in table.foreign_keys)
)

# Tables present in every snapshot. The employees and suppliers tables are optional.
REPORTING_TABLES = tuple(
    name for name in TABLES if name not in ("employees", "suppliers")
)

# One row per delivery of a pending insert. Deliveries with the same row_no are duplicates.
STAGED_ROWS = "staged_rows"
STAGED_SCHEMA = StructType(
    [
        StructField("row_no", LongType()),
        StructField("sent_at", TimestampType()),
        StructField("target_table", StringType()),
        StructField("column_names", ArrayType(StringType())),
        StructField("column_values", ArrayType(StringType())),
    ]
)

# One row per delivery of a corrective insert sent after a load. Repairs are numbered separately.
STAGED_REPAIRS = "staged_repairs"
REPAIR_SCHEMA = StructType([StructField("repair_no", LongType()), *STAGED_SCHEMA[2:]])

SCHEMAS = {name: table.schema for name, table in TABLES.items()}
SCHEMAS |= {STAGED_ROWS: STAGED_SCHEMA, STAGED_REPAIRS: REPAIR_SCHEMA}

# The date column that determines each dated table's storage layout.
DATE_COLUMNS = {
    name: table.dated_by for name, table in TABLES.items() if table.dated_by
}
