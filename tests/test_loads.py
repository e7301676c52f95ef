"""Compare load jobs with a reference database that applies the same inserts row by row."""

from datetime import UTC, datetime

import pytest

from tests.builders import make_staged_insert
from tests.by_hand import RowByRowDatabase
from tests.compare import collect_sorted_rows, collect_rows
from tillframe.model import STAGED_SCHEMA, TABLES
from tillframe.publishing.dashboard import STARTER_INDICATORS, load_to_dashboard
from tillframe.session import create_local_dataframe
from tillframe.sources.warehouse import Warehouse

NEW_YEAR = datetime(2026, 1, 1, tzinfo=UTC)


def assert_warehouse_matches(warehouse, reference_db):
    for name, table in TABLES.items():
        assert warehouse.read(name).schema == table.schema
        assert collect_sorted_rows(warehouse.read(name)) == reference_db.rows(
            name
        ), name


def create_staged_inputs(spark, *staged_rows):
    return {
        "staged_rows": create_local_dataframe(
            spark, staged_rows, STAGED_SCHEMA
        ).coalesce(2)
    }


def test_initial_load_without_inserts_creates_empty_tables(spark, empty_data, tmp_path):
    assert load_to_dashboard(spark, empty_data, tmp_path).collect() == []
    assert_warehouse_matches(Warehouse(spark, tmp_path), RowByRowDatabase())
