"""Column expressions that parse and validate staged inserts against the data model.

The rules for all thirteen tables are embedded in the query plan as one small literal. A single
expression can therefore validate any column of any table, and inserts into different tables are
validated in one pass without a join.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import asdict

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_intersect,
    array_size,
    call_function,
    coalesce,
    col,
    expr,
    from_json,
    lit,
    try_element_at,
)
from pyspark.sql.types import BooleanType, DataType, DateType, DecimalType, StringType

from tillframe.model import TABLES, Field, Table

# Accepted formats for each type, after trimming spaces. Spark's built-in casts are more
# permissive: they would accept '2025' as a date and '1e3' as a price.
INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"
DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)\z"
DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
TRUE_PATTERN = r"(?i)\A(?:true|t|yes|y|on|1)\z"
FALSE_PATTERN = r"(?i)\A(?:false|f|no|n|off|0)\z"

# Wide enough for every column that has a range constraint.
RANGE_CHECK_TYPE = "decimal(12,2)"
_NUMERIC_VALUE_SQL = f"try_cast(IF(coalesce(rule.minimum, rule.maximum) IS NULL, NULL, stored_value) AS {RANGE_CHECK_TYPE})"

# Cell-level errors, in order of precedence. As in a CHECK constraint, a null result passes.
CELL_ERROR_CONDITIONS = {
    "type": "raw_value IS NOT NULL AND stored_value IS NULL",
    "length": "rule.max_length < char_length(raw_value)",
    "not_null": (
        "raw_value IS NULL AND NOT rule.nullable"
        " AND (given OR (rule.default IS NULL AND NOT rule.generated))"
    ),
    "domain": "NOT array_contains(rule.allowed, raw_value)",
    "range": f"rule.minimum > {_NUMERIC_VALUE_SQL} OR rule.maximum < {_NUMERIC_VALUE_SQL}",
}

# All single-row errors, in order of precedence. A row with none passes row-level validation.
ROW_ERROR_TYPES = ("shape", *CELL_ERROR_CONDITIONS, "dates")

_RULE_SCHEMA = (
    "struct<name: string, type: string, max_length: int, allowed: array<string>,"
    f" minimum: {RANGE_CHECK_TYPE}, maximum: {RANGE_CHECK_TYPE}, default: string, parent: string,"
    " nullable: boolean, generated: boolean, place: int,"
    " starts_period: boolean, ends_period: boolean>"
)
_FIELD_TYPES = list(
    dict.fromkeys(field.type for table in TABLES.values() for field in table.fields)
)


def _lookup_by_target_table(values: dict[str, object], value_type: str) -> Column:
    """Look up the row's target table in ``values``; null if it is missing."""
    by_table = from_json(
        lit(json.dumps(values, default=str)), f"map<string, {value_type}>"
    )
    return try_element_at(by_table, col("target_table"))


def _build_rule(table: Table, field: Field) -> dict[str, object]:
    start, end = table.period or (None, None)
    return asdict(field) | {
        "type": field.type.simpleString(),
        "place": table.fields.index(field),
        "starts_period": field.name == start,
        "ends_period": field.name == end,
    }


def column_rules(predicate: Callable[[Field], object] = lambda field: True) -> Column:
    """Return the target table's rules for the columns matching ``predicate``, in schema order."""
    rules = {
        name: [_build_rule(table, field) for field in table.fields if predicate(field)]
        for name, table in TABLES.items()
    }
    return _lookup_by_target_table(rules, f"array<{_RULE_SCHEMA}>")


def _target_column_names() -> Column:
    return _lookup_by_target_table(
        {name: t.columns for name, t in TABLES.items()}, "array<string>"
    )


def is_well_formed() -> Column:
    """Check that the row lists distinct columns of a known table, with one value per column."""
    num_known = array_size(array_intersect("column_names", _target_column_names()))
    num_names = array_size("column_names")
    num_values = array_size("column_values")
    return coalesce((num_names == num_values) & (num_names == num_known), lit(False))


def try_cast_column(column: str, data_type: DataType) -> Column:
    """Cast the string ``column`` to ``data_type``, returning null if it cannot be parsed.

    Extra decimal places are rounded half away from zero; numeric overflow yields null.
    """
    return expr(_try_cast_sql(column, data_type))


def typed_value(field: Field) -> Column:
    """Return the row's value for ``field``, cast to the field's type.

    The default applies only when the column is omitted: an explicit null stays null.
    """
    name_literal = f"'{field.name}'"
    value_sql = _raw_value_sql(name_literal)
    if field.default is not None:
        value_sql = (
            f"IF({_has_column_sql(name_literal)}, {value_sql}, '{field.default}')"
        )
    return expr(f"{_try_cast_sql(value_sql, field.type)} AS {field.name}")


def with_cell_values(cells_df: DataFrame) -> DataFrame:
    """Extract the cell that each staged row's single ``rule`` applies to.

    Adds ``column_name``, ``given`` (whether the insert lists the column), ``raw_value`` and
    ``stored_value``, a string that is null if the value is null or cannot be parsed.
    """
    return cells_df.selectExpr(
        "*",
        "rule.name AS column_name",
        f"{_has_column_sql('rule.name')} AS given",
        f"{_raw_value_sql('rule.name')} AS raw_value",
    ).selectExpr("*", f"{_stored_value_sql('given', 'raw_value')} AS stored_value")


def stored_values() -> Column:
    """Return the stored values of a well-formed row as strings, in schema order."""
    value_sql = _stored_value_sql(
        _has_column_sql("rule.name"), _raw_value_sql("rule.name")
    )
    return call_function("transform", column_rules(), expr(f"rule -> {value_sql}"))


def with_ordered_raw_values(staged_df: DataFrame) -> DataFrame:
    """Add ``texts``: the raw values and defaults in schema order, or null for a malformed row.

    The array is padded with nulls to the column count of the widest table.
    """
    indices = range(max(len(table.fields) for table in TABLES.values()))
    match_count_sql = " + ".join(f"int((at_{i} > 0) IS TRUE)" for i in indices)
    well_formed_sql = (
        "declared IS NOT NULL AND array_size(column_names) = array_size(column_values)"
        f" AND array_size(column_names) = {match_count_sql}"
    )
    values_sql = ", ".join(
        f"IF(at_{i} > 0, get(column_values, at_{i} - 1), get(defaults, {i}))"
        for i in indices
    )
    position_exprs = [
        f"int(array_position(column_names, get(declared, {i}))) AS at_{i}"
        for i in indices
    ]
    defaults = {
        name: [field.default for field in table.fields]
        for name, table in TABLES.items()
    }
    return (
        staged_df.withColumn("declared", _target_column_names())
        .withColumn("defaults", _lookup_by_target_table(defaults, "array<string>"))
        .selectExpr("*", *position_exprs)
        .selectExpr(
            *staged_df.columns,
            f"IF({well_formed_sql}, array({values_sql}), NULL) AS texts",
        )
    )


# These helpers return SQL strings: building seventy columns with the Column API would take seconds.


def _has_column_sql(column_name: str) -> str:
    return f"array_contains(column_names, {column_name})"


def _raw_value_sql(column_name: str) -> str:
    return f"get(column_values, int(array_position(column_names, {column_name})) - 1)"


def _stored_value_sql(has_column_sql: str, value_sql: str) -> str:
    when_clauses = " ".join(
        f"WHEN '{t.simpleString()}' THEN string({_try_cast_sql(value_sql, t)})"
        for t in _FIELD_TYPES
    )
    return f"IF({has_column_sql}, CASE rule.type {when_clauses} END, rule.default)"


def _try_cast_sql(value_sql: str, data_type: DataType) -> str:
    trimmed = f"trim({value_sql})"
    if isinstance(data_type, StringType):
        return value_sql
    if isinstance(data_type, BooleanType):
        is_true = f"{trimmed} RLIKE r'{TRUE_PATTERN}'"
        is_false = f"{trimmed} RLIKE r'{FALSE_PATTERN}'"
        return f"CASE WHEN {is_true} THEN true WHEN {is_false} THEN false END"
    patterns = {DateType: DATE_PATTERN, DecimalType: DECIMAL_PATTERN}
    pattern = patterns.get(type(data_type), INTEGER_PATTERN)
    return f"IF({trimmed} RLIKE r'{pattern}', try_cast({trimmed} AS {data_type.simpleString()}), NULL)"
