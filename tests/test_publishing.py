"""Check that published results match their definitions and that publishing is idempotent."""

import pytest

from tests.compare import get_file_mtimes, collect_rows
from tillframe.publishing import dashboard
from tillframe.sources.warehouse import Warehouse


def test_publish_resumes_interrupted_run_without_rewriting_tables(
    spark, empty_data, hand_worked_data, tmp_path, stopping
):
    dashboard.publish_indicators(spark, empty_data, tmp_path, ["category_growth"])
    with stopping():
        dashboard.publish_indicators(
            spark, hand_worked_data, tmp_path, ["repurchase_interval"]
        )
    assert collect_rows(
        dashboard.publish_indicators(spark, hand_worked_data, tmp_path)
    ) == [
        ("category_growth", "reused", 0),
        ("repurchase_interval", "created", 2),
        ("high_margin_low_volume", "created", 2),
        ("campaign_effectiveness", "created", 3),
    ]
    indicators_df = (
        Warehouse(spark, tmp_path)
        .read(dashboard.INDICATOR_LIST)
        .orderBy("indicator_no")
    )
    assert (
        tuple(row.indicator for row in indicators_df.collect())
        == dashboard.STARTER_INDICATORS
    )

    mtimes_before = get_file_mtimes(tmp_path)
    rerun_df = dashboard.publish_indicators(spark, empty_data, tmp_path)
    assert {row.action for row in rerun_df.collect()} == {"reused"} and get_file_mtimes(
        tmp_path
    ) == mtimes_before


def test_publish_rejects_unknown_indicator(spark, empty_data):
    with pytest.raises(ValueError, match="no such indicators: growth"):
        dashboard.publish_indicators(spark, empty_data, names=["growth"])


def test_publish_with_custom_years(spark, hand_worked_data, tmp_path):
    dashboard.publish_indicators(spark, hand_worked_data, tmp_path, years=(2026, 2027))
    assert collect_rows(spark.read.parquet(f"{tmp_path}/category_growth")) == [
        ("Garden", 0, 0, 0, None)
    ]
