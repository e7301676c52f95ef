"""Bucket order tables by their join key to enable shuffle-free joins."""

from __future__ import annotations

from pyspark.sql import SparkSession

from tillframe.model import TABLES
from tillframe.session import run_concurrently
from tillframe.sources.tables import Source, Tables, open_tables

ORDER_TABLES = tuple(
    name for name, table in TABLES.items() if "order_id" in table.columns
)


def bucket_by_order(
    spark: SparkSession, source: Source, database: str, num_buckets: int
) -> None:
    """Save orders, lines, payments and returns as new catalog tables, bucketed by ``order_id``.

    Joining lines to orders is the only large shuffle in most reports. Bucketing performs it once
    at write time, which benefits snapshots read by many reports. Each bucket is read by one task,
    so avoid this layout for skewed data where a single order has a large share of the lines.
    """
    tables = open_tables(spark, source)

    def write_bucketed_table(name: str) -> None:
        writer = tables[name].hint("rebalance", num_buckets, "order_id").write
        writer.bucketBy(num_buckets, "order_id").sortBy("order_id").saveAsTable(
            f"{database}.{name}"
        )

    run_concurrently(spark, write_bucketed_table, ORDER_TABLES)


def open_bucketed(spark: SparkSession, source: Source, database: str) -> Tables:
    """Open ``source``, replacing its order tables with the bucketed copies in ``database``."""
    bucketed = {name: spark.table(f"{database}.{name}") for name in ORDER_TABLES}
    return open_tables(spark, source).replacing(**bucketed)
