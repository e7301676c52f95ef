"""Publish dashboard indicators as warehouse tables for reporting tools."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc_nulls_last

from tillframe.loading.loads import is_loaded, load_with_quarantine
from tillframe.plans import indicators
from tillframe.plans.sales import BASE_YEAR, TARGET_YEAR, product_demand, sales
from tillframe.session import create_local_dataframe, materialize, run_concurrently
from tillframe.sources.tables import Source, Tables, open_tables
from tillframe.sources.warehouse import Target, open_warehouse

# Indicators in display order for each dashboard tab: overall performance (1) and growth (2).
TABS = {
    1: (
        indicators.monthly_revenue,
        indicators.top_stores,
        indicators.channel_sales,
        indicators.category_margin,
        indicators.order_status_mix,
        indicators.segment_ticket,
    ),
    2: (
        indicators.regional_sales,
        indicators.customer_growth,
        indicators.store_performance,
        indicators.yearly_sales_trend,
        indicators.category_growth,
        indicators.repurchase_interval,
        indicators.high_margin_low_volume,
        indicators.campaign_effectiveness,
    ),
}
INDICATORS = {
    report.__name__: report for reports in TABS.values() for report in reports
}

# Indicators published by default on a new installation.
STARTER_INDICATORS = (
    "category_growth",
    "repurchase_interval",
    "high_margin_low_volume",
    "campaign_effectiveness",
)

# Metadata table listing each published indicator's number, tab and suggested chart type.
INDICATOR_LIST = "indicator_list"

# Chart type overrides; all other indicators default to a bar chart.
CHARTS = {
    "monthly_revenue": "line",
    "customer_growth": "line",
    "store_performance": "table",
    "yearly_sales_trend": "line",
    "high_margin_low_volume": "table",
}


def publish_indicators(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    names: Sequence[str] = STARTER_INDICATORS,
    years: Sequence[int] = (BASE_YEAR, TARGET_YEAR),
) -> DataFrame:
    """Publish the requested indicators that are missing from the target.

    Each indicator is committed as soon as it completes, so rerunning resumes a failed or
    interrupted run. ``years`` holds the base and target years for category growth. Returns the
    action (created or reused) and row count for each indicator.
    """
    names = list(dict.fromkeys(names))
    if unknown := [name for name in names if name not in INDICATORS]:
        raise ValueError(f"no such indicators: {', '.join(unknown)}")
    tables = open_tables(spark, source)
    warehouse = open_warehouse(spark, target)

    def publish(name: str) -> None:
        warehouse.commit(replace={name: _build_indicator(spark, tables, name, years)})

    missing = [name for name in names if name not in warehouse]
    run_concurrently(spark, publish, missing)

    published = [name for name in INDICATORS if name in warehouse]
    if published != warehouse.notes.get(INDICATOR_LIST):
        replacements = {INDICATOR_LIST: _build_indicator_list(spark, published)}
        warehouse.commit(replace=replacements, notes={INDICATOR_LIST: published})

    row_counts = warehouse.row_counts(names)
    actions = [
        (name, "created" if name in missing else "reused", row_counts[name])
        for name in names
    ]
    return create_local_dataframe(
        spark, actions, "indicator string, action string, row_count bigint"
    )


def refresh_dashboard(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    years: Sequence[int] = (BASE_YEAR, TARGET_YEAR),
) -> DataFrame:
    """Recompute and overwrite all fourteen indicators; return the indicator list with row counts.

    The tables are replaced in a single commit after all indicators are computed.
    Order lines are scanned only to build two shared aggregates, per sale and per product.
    """
    tables, warehouse = open_tables(spark, source), open_warehouse(spark, target)
    aggregates = {"sales": sales(tables), "product_demand": product_demand(tables)}
    materialized = run_concurrently(
        spark, lambda name: (name, materialize(aggregates[name], name)), aggregates
    )
    tables = tables.sharing(**dict(materialized))
    names = list(INDICATORS)
    results = run_concurrently(
        spark, lambda name: _build_indicator(spark, tables, name, years), names
    )
    warehouse.commit(
        replace=dict(zip(names, results, strict=True))
        | {INDICATOR_LIST: _build_indicator_list(spark, names)},
        notes={INDICATOR_LIST: names},
    )
    row_counts = warehouse.row_counts(names)
    row_counts_df = create_local_dataframe(
        spark, row_counts.items(), "indicator string, row_count bigint"
    )
    metadata_df = warehouse.read(INDICATOR_LIST).drop("chart")
    return metadata_df.join(row_counts_df, "indicator").orderBy("indicator_no")


def load_to_dashboard(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Bootstrap an installation: load the staged inserts, then publish the starter indicators.

    The job is idempotent: a rerun skips completed steps and is a no-op on a fully initialised
    target. Returns the published category growth table.
    """
    warehouse = open_warehouse(spark, target)
    if not is_loaded(warehouse):
        load_with_quarantine(spark, source, warehouse)
    publish_indicators(spark, warehouse, warehouse)
    return warehouse.read("category_growth").orderBy(
        desc_nulls_last("growth_pct"), "category"
    )


def _build_indicator(
    spark: SparkSession, tables: Tables, name: str, years: Sequence[int]
) -> DataFrame:
    report = INDICATORS[name]
    return report(
        spark, tables, *(years if report is indicators.category_growth else ())
    )


def _build_indicator_list(spark: SparkSession, names: Sequence[str]) -> DataFrame:
    indicator_tabs = [
        (report.__name__, tab) for tab, reports in TABS.items() for report in reports
    ]
    rows = [
        (name, indicator_no, tab, CHARTS.get(name, "bar"))
        for indicator_no, (name, tab) in enumerate(indicator_tabs, 1)
        if name in names
    ]
    return create_local_dataframe(
        spark, rows, "indicator string, indicator_no int, tab int, chart string"
    )
