"""Naive Python reference implementations for logic that is hard to express in SQL."""

import re
from collections import Counter
from datetime import date
from decimal import ROUND_HALF_UP, Context, Decimal

from tillframe.model import TABLES

UNPARSEABLE = object()


def parse_value(text, data_type):
    type_name = data_type.typeName()
    if text is None or type_name == "string":
        return text
    trimmed = text.strip(" ")
    if type_name == "boolean" and trimmed.isascii():
        if trimmed.lower() in ("true", "t", "yes", "y", "on", "1"):
            return True
        if trimmed.lower() in ("false", "f", "no", "n", "off", "0"):
            return False
    if type_name in ("long", "integer") and re.fullmatch(r"[+-]?[0-9]+", trimmed):
        limit = 2**63 if type_name == "long" else 2**31
        return int(trimmed) if -limit <= int(trimmed) < limit else UNPARSEABLE
    if type_name == "decimal" and re.fullmatch(
        r"[+-]?[0-9]+", trimmed.replace(".", "", 1)
    ):
        if trimmed[:2] not in (".+", ".-"):
            quantum = Decimal(10) ** -data_type.scale
            number = Decimal(trimmed).quantize(
                quantum, ROUND_HALF_UP, Context(prec=10_000)
            )
            limit = 10 ** (data_type.precision - data_type.scale)
            return number if abs(number) < limit else UNPARSEABLE
    if type_name == "date" and re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", trimmed):
        try:
            return date.fromisoformat(trimmed)
        except ValueError:
            return UNPARSEABLE
    return UNPARSEABLE


def parse_insert(table_name, columns, values):
    """Return an insert's parsed values by column and its first validation error (None if valid)."""
    if table_name not in TABLES or columns is None or values is None:
        return None, "shape"
    table = TABLES[table_name]
    raw_values = dict(zip(columns, values))
    if not len(columns) == len(values) == len(set(columns) & set(table.columns)):
        return None, "shape"
    record = {
        f.name: parse_value(raw_values.get(f.name, f.default), f.type)
        for f in table.fields
    }
    non_null_fields = [
        (f, record[f.name]) for f in table.fields if record[f.name] is not None
    ]
    if UNPARSEABLE in record.values():
        return record, "type"
    if any(f.max_length and len(value) > f.max_length for f, value in non_null_fields):
        return record, "length"
    for f in table.fields:
        if (
            record[f.name] is None
            and not f.nullable
            and (f.name in raw_values or not f.generated)
        ):
            return record, "not_null"
    if any(f.allowed and value not in f.allowed for f, value in non_null_fields):
        return record, "domain"
    for f, value in non_null_fields:
        if f.minimum is not None and not f.minimum <= value <= (f.maximum or value):
            return record, "range"
    if table_name == "campaigns" and record["ends_on"] < record["starts_on"]:
        return record, "dates"
    return record, None


class RowByRowDatabase:
    """Simulates a relational database that applies inserts one at a time, parent tables first."""

    def __init__(self):
        self.tables = {name: {} for name in TABLES}
        self.last_ids = Counter()

    def load(self, staged_rows):
        """Apply the inserts and return ``(row_no, target_table, assigned_id, verdict)`` for each."""
        load_order = {name: index for index, name in enumerate(TABLES)}
        unique_inserts = {row[0]: row for row in staged_rows}.values()
        ordered_inserts = sorted(
            unique_inserts, key=lambda row: (load_order.get(row[2], -1), row[0])
        )
        return sorted(
            (row[0], row[2], *self._insert(*row[2:])) for row in ordered_inserts
        )

    def rows(self, table_name):
        return sorted(self.tables[table_name].values(), key=lambda row: row[:2])

    def _insert(self, table_name, columns, values):
        record, error = parse_insert(table_name, columns, values)
        if record is None:
            return None, error
        table, assigned_id = TABLES[table_name], None
        if table.key_width == 1 and table.key[0] not in columns:
            self.last_ids[table_name] += 1
            assigned_id = record[table.key[0]] = self.last_ids[table_name]
        if error:
            return assigned_id, error
        if any(
            (record[f.name],) not in self.tables[f.parent] for f in table.foreign_keys
        ):
            return assigned_id, "foreign_key"
        primary_key = tuple(record[column] for column in table.key)
        if primary_key in self.tables[table_name]:
            return assigned_id, "primary_key"
        self.tables[table_name][primary_key] = tuple(record.values())
        return assigned_id, "accepted"


def find_connected_components(nodes, edges):
    """Map each node to the smallest node in its connected component, using union-find."""
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for src, dst in edges:
        min_root, max_root = sorted((find_root(src), find_root(dst)))
        parent[max_root] = min_root
    return {node: find_root(node) for node in nodes}


def within_one_edit(left, right):
    shorter, longer = sorted((left, right), key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(shorter, longer)) <= 1
    return len(longer) == len(shorter) + 1 and any(
        longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer))
    )


def area_under_roc(labels, scores):
    """Compute ROC AUC from pandas Series of labels and scores. Ties count as 0.5."""
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )
