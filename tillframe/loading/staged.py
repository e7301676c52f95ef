"""Parse and validate staged inserts against the data model, per cell or per insert."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Callable, Mapping
from datetime import UTC, datetime
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    explode,
    explode_outer,
    expr,
    from_json,
    get,
    isnotnull,
    lit,
    monotonically_increasing_id,
    shiftright,
    struct,
    when,
)

from tillframe.functions import rules
from tillframe.functions.dates import to_utc_date
from tillframe.functions.rules import CELL_ERROR_CONDITIONS, ROW_ERROR_TYPES
from tillframe.model import STAGED_SCHEMA, TABLES, Field, Table
from tillframe.session import materialize

# Placeholder table name for rows whose target is not one of the model's thirteen tables.
UNKNOWN_TABLE = "unknown"

# Every table's primary and foreign keys fall within this many leading columns.
_NUM_ID_POSITIONS = 1 + max(
    t.fields.index(field) for t in TABLES.values() for field in t.foreign_keys
)


def deduplicate_deliveries(df: DataFrame, *extra_keys: str) -> DataFrame:
    """Drop duplicate deliveries. Map-side deduplication keeps this cheap even with many copies."""
    return df.dropDuplicates(["row_no", *extra_keys])


def explode_cells(
    staged: DataFrame, field_filter: Callable[[Field], object]
) -> DataFrame:
    """Explode well-formed deliveries to one row per selected column, with its ``rule`` and values."""
    tables = [
        name for name, table in TABLES.items() if any(map(field_filter, table.fields))
    ]
    well_formed_df = staged.filter(
        col("target_table").isin(tables) & rules.is_well_formed()
    )
    exploded_df = well_formed_df.withColumn(
        "rule", explode(rules.column_rules(field_filter))
    )
    return rules.with_cell_values(exploded_df)


def validate_inserts(staged: DataFrame) -> DataFrame:
    """Validate staged rows against the model and return one narrow row per deduplicated insert.

    - ``table_name`` is the ``target_table``, or ``unknown``.
    - ``faults`` is a bitmask of row errors; ``fault`` names the first error, or is null.
    - ``ids`` holds the bigint values of the leading columns, covering primary and foreign keys.
    - ``omits_key`` is true if the insert needs a generated key.

    Validating exploded cells and re-aggregating them keeps the work in generated code. Partial
    aggregation runs before the shuffle, so only a few numbers per insert are shuffled, and no text.
    """
    rule_list = when(rules.is_well_formed(), rules.column_rules())
    cells_df = rules.with_cell_values(
        staged.withColumn("rule", explode_outer(rule_list))
    )

    checks = {"shape": "rule IS NULL", **CELL_ERROR_CONDITIONS}
    mask_sql = " | ".join(
        f"IF({condition}, {_fault_bitmask(fault)}, 0)"
        for fault, condition in checks.items()
    )

    def build_value_sql(condition: str, data_type: str) -> str:
        return f"max(IF({condition}, try_cast(stored_value AS {data_type}), NULL))"

    start, end = (
        build_value_sql(f"rule.{bound}_period", "date") for bound in ("starts", "ends")
    )
    id_exprs = [
        build_value_sql(f"rule.place = {position} AND rule.type = 'bigint'", "bigint")
        for position in range(_NUM_ID_POSITIONS)
    ]
    target = col("target_table")
    return (
        cells_df.groupBy("row_no", "target_table")
        .agg(
            expr(
                f"bit_or({mask_sql}) | IF({end} < {start}, {_fault_bitmask('dates')}, 0)"
            ).alias("faults"),
            array(*map(expr, id_exprs)).alias("ids"),
            expr("bool_or((rule.generated AND NOT given) IS TRUE)").alias("omits_key"),
        )
        .withColumn(
            "fault",
            coalesce(*[when(has_fault(fault), fault) for fault in ROW_ERROR_TYPES]),
        )
        .withColumn(
            "table_name", when(target.isin(*TABLES), target).otherwise(UNKNOWN_TABLE)
        )
    )


def with_first_fault(staged: DataFrame) -> DataFrame:
    """Deduplicate the inserts and add each one's first row error as ``fault`` (null if valid)."""
    faults = (
        validate_inserts(staged).filter("fault IS NOT NULL").select("row_no", "fault")
    )
    return deduplicate_deliveries(staged.select(STAGED_SCHEMA.names)).join(
        faults, "row_no", "left"
    )


def has_fault(fault: str) -> Column:
    """Return whether ``fault`` is any of a validated insert's errors, not necessarily the first."""
    return expr(f"faults & {_fault_bitmask(fault)} != 0")


def insert_key(assigned_id: Column | None = None) -> Column:
    """Return a validated insert's primary key, or null if any part is missing or unparseable.

    ``assigned_id`` is the fallback for an omitted key.
    """
    is_composite = col("table_name").isin(
        [t.name for t in TABLES.values() if t.key_width == 2]
    )
    first = coalesce(get("ids", 0), lit(assigned_id))
    second = get("ids", 1)
    is_complete = first.isNotNull() & (~is_composite | second.isNotNull())
    return when(is_complete, key_struct(first, when(is_composite, second)))


def key_struct(first: Column, second: Column | None = None) -> Column:
    """Build a common struct for single and composite keys, so one join can cover all tables.

    A single-column key has a null second field. Spark compares nulls inside a struct as equal.
    """
    return struct(first.alias("key_1"), lit(second).cast("long").alias("key_2"))


def assign_surrogate_keys(
    inserts: DataFrame, last_ids: Mapping[str, int] | None = None
) -> DataFrame:
    """Assign consecutive ids to validated inserts that omit their key, per table by ``row_no``.

    ``last_ids`` holds the highest id previously assigned for each table. As with a database
    sequence, a row consumes its id even if it is rejected, and explicit keys consume none.
    The result is materialized, and only the inserts that need a key are sorted.
    """
    keyless_df = inserts.filter("omits_key").orderBy("table_name", "row_no")
    keyless_df = keyless_df.withColumn("place", monotonically_increasing_id())
    materialized_df = materialize(
        keyless_df.unionByName(inserts.filter("NOT omits_key"), True), "inserts"
    )

    # "place" holds the partition id in its upper bits and the row index in its lower 33 bits.
    partition_id = shiftright("place", 33).cast("int")
    row_index = col("place") % (1 << 33)
    counts = (
        materialized_df.filter("omits_key")
        .groupBy(partition_id, "table_name")
        .count()
        .collect()
    )
    partition_counts = [0] * max((index + 1 for index, _, _ in counts), default=0)
    table_counts = Counter()
    for index, name, count in counts:
        partition_counts[index] += count
        table_counts[name] += count
    partition_offsets = list(accumulate(partition_counts, initial=0))
    id_offsets, preceding_rows = {}, 0
    for name in sorted(table_counts):
        id_offsets[name] = (last_ids or {}).get(name, 0) + 1 - preceding_rows
        preceding_rows += table_counts[name]
    position = (
        from_json(lit(json.dumps(partition_offsets)), "array<long>")[partition_id]
        + row_index
    )
    id_offset = from_json(lit(json.dumps(id_offsets)), "map<string, long>")[
        col("table_name")
    ]
    return materialized_df.withColumn("assigned_id", position + id_offset).drop("place")


def fill_assigned_keys(staged: DataFrame) -> DataFrame:
    """Append each non-null ``assigned_id`` to the row's staged columns as an explicit key."""
    entries = {
        "column_names": rules.column_rules()[0]["name"],
        "column_values": col("assigned_id").cast("string"),
    }
    for name, entry in entries.items():
        appended = when(isnotnull("assigned_id"), array_append(name, entry))
        staged = staged.withColumn(name, coalesce(appended, name))
    return staged


def split_by_year(staged: DataFrame) -> list[DataFrame]:
    """Split staged rows into one batch per UTC year of ``sent_at``, earliest first."""
    batches = []
    for (year,) in sorted(
        staged.select(F.year(to_utc_date("sent_at"))).distinct().collect()
    ):
        start, end = (
            bound.replace(year=year, tzinfo=UTC)
            for bound in (datetime.min, datetime.max)
        )
        batches.append(staged.filter(col("sent_at").between(start, end)))
    return batches


def cast_staged_values(table: Table) -> list[Column]:
    """Return expressions that cast a well-formed staged row's values to the schema of ``table``."""
    return [rules.typed_value(field) for field in table.fields]


def _fault_bitmask(fault: str) -> int:
    return 1 << ROW_ERROR_TYPES.index(fault)
