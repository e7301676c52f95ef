"""Compare indicators with manually calculated results, including row order."""

from datetime import date
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from tests.builders import build_small_retail_dataset, write_tables
from tests.compare import get_physical_plan, settings, collect_rows
from tillframe.plans import indicators


def test_category_growth_groups_by_name_and_sorts_null_growth_last(
    spark, hand_worked_data
):
    assert collect_rows(indicators.category_growth(spark, hand_worked_data)) == [
        ("Audio", D("280.00"), D("300.00"), D("20.00"), D("7.14")),
        ("Garden", D("52.47"), D("0.00"), D("-52.47"), None),
        ("Toys", D("0.00"), D("92.00"), D("92.00"), None),
    ]


def test_category_growth_with_custom_years(spark, hand_worked_data):
    assert collect_rows(
        indicators.category_growth(spark, hand_worked_data, 2024, 2026)
    ) == [
        ("Garden", D("52.47"), D("0.00"), D("-52.47"), D("-100.00")),
        ("Audio", D("280.00"), D("0.00"), D("-280.00"), None),
    ]


def test_category_growth_pushes_down_predicates_and_prunes_columns(
    spark, hand_worked_data
):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        plan = get_physical_plan(indicators.category_growth(spark, hand_worked_data))
    assert "EqualTo(status,completed)" in plan
    assert "GreaterThanOrEqual(order_date,2024-01-01)" in plan
    assert "ReadSchema: struct<order_id:bigint,order_date:date,status:string>" in plan


def test_repurchase_interval_counts_completed_orders_only(spark, hand_worked_data):
    assert collect_rows(indicators.repurchase_interval(spark, hand_worked_data)) == [
        ("vip", 2, D("2.5"), 0, 5),
        ("regular", 1, D("732.0"), 732, 732),
    ]


def test_volume_counts_orders_of_any_status_by_default(spark, hand_worked_data):
    assert collect_rows(indicators.high_margin_low_volume(spark, hand_worked_data)) == [
        ("Atlas", "Books", D("80.00"), 0, D("0.00"), D("58.34"), D("4.5")),
        ("Hose", "Garden", D("66.67"), 4, D("52.47"), D("58.34"), D("4.5")),
    ]


def test_volume_can_be_restricted_to_completed_orders(spark, hand_worked_data):
    assert collect_rows(
        indicators.high_margin_low_volume_completed(spark, hand_worked_data)
    ) == [
        ("Atlas", "Books", D("80.00"), 0, D("0.00"), D("58.34"), D("2.5")),
        ("Puzzle", "Toys", D("75.00"), 1, D("12.00"), D("58.34"), D("2.5")),
    ]


def test_high_margin_low_volume_includes_product_at_both_medians(spark, tmp_path):
    tables = build_small_retail_dataset()
    tables["products"] = [product for product in tables["products"] if product[0] != 3]
    tables["order_lines"] = [line for line in tables["order_lines"] if line[2] != 3]
    actual = collect_rows(
        indicators.high_margin_low_volume(spark, write_tables(tmp_path, **tables))
    )
    assert ("Hose", "Garden", D("66.67"), 4, D("52.47"), D("66.67"), D("4.0")) in actual


def test_campaign_effectiveness_sums_equal_budgets_and_sorts_null_rate_first(
    spark, hand_worked_data
):
    assert collect_rows(indicators.campaign_effectiveness(spark, hand_worked_data)) == [
        ("social", "both", 1, 0, 0, None, D("200.00"), None),
        ("email", "online", 3, 7, 3, D("42.86"), D("250.00"), D("83.33")),
        ("sms", "store", 1, 2, 0, D("0.00"), D("80.00"), None),
    ]


def test_store_performance_includes_stores_without_sales(spark, hand_worked_data):
    assert collect_rows(indicators.store_performance(spark, hand_worked_data)) == [
        (1, "Centre", "North", 7, 4, D("724.47"), D("103.50"), 1),
        (2, "Idle", "North", 0, 0, D("0.00"), None, 2),
    ]


def test_yearly_sales_trend_handles_missing_months(spark, hand_worked_data):
    months = collect_rows(indicators.yearly_sales_trend(spark, hand_worked_data))
    assert [month for month in months if month[2] is not None] == [
        (date(2025, 1, 1), D("80.00"), D("180.00"), D("-55.56")),
        (date(2026, 3, 1), D("0.00"), D("300.00"), D("-100.00")),
    ]


def test_top_stores_sorts_by_revenue_descending(spark, small_data):
    revenues = [
        store.revenue for store in indicators.top_stores(spark, small_data, 5).collect()
    ]
    assert len(revenues) == 5 and revenues == sorted(revenues, reverse=True)


def test_total_revenue_is_consistent_across_indicators(spark, small_data):
    reports = (
        indicators.monthly_revenue,
        indicators.channel_sales,
        indicators.category_margin,
        indicators.segment_ticket,
        indicators.regional_sales,
        indicators.store_performance,
    )
    totals = [
        report(spark, small_data).agg(F.sum("revenue")).first()[0] for report in reports
    ]
    assert totals == pytest.approx([totals[0]] * len(totals), abs=D("0.25"))
