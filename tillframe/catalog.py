"""Registry of the reports and jobs available to the CLI, keyed by name."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from tillframe.loading import checks, history, loads, replay, table_audit, upserts
from tillframe.models import (
    clusters,
    discounts,
    forecast,
    propensity,
    recommendations,
    store_potential,
)
from tillframe.plans import (
    audits,
    baskets,
    campaigns,
    customers,
    estimates,
    indicators,
    products,
    revenue,
    stores,
)
from tillframe.publishing import dashboard, revenue_tables
from tillframe.sources import snapshots, views
from tillframe.streaming import orders, totals, validation


def index_by_name(
    *functions: Callable[..., DataFrame]
) -> dict[str, Callable[..., DataFrame]]:
    return {function.__name__: function for function in functions}


# Reports take a SparkSession and a source, and do not persist their results.
REPORTS = index_by_name(
    *dashboard.INDICATORS.values(),
    indicators.high_margin_low_volume_completed,
    audits.order_totals,
    audits.payment_reconciliation,
    audits.returns_audit,
    audits.timeline_audit,
    audits.repeated_entries,
    revenue.revenue_after_refunds,
    revenue.return_reasons,
    revenue.year_to_date_growth,
    revenue.price_volume_split,
    revenue.revenue_cube,
    stores.same_store_growth,
    stores.store_ramp_up,
    stores.rolling_store_revenue,
    stores.top_products_per_store,
    stores.stock_cover,
    stores.expansion_cities,
    stores.employee_sales,
    stores.store_opening_effect,
    products.product_sales_summary,
    products.product_abc_classes,
    products.supplier_scorecard,
    customers.purchase_sequence,
    customers.cohort_retention,
    customers.new_vs_returning_revenue,
    customers.repurchase_gap_percentiles,
    customers.repurchase_survival,
    customers.customer_rfm,
    customers.duplicate_customers,
    campaigns.campaign_attribution,
    campaigns.campaign_conversion,
    campaigns.promotion_audience,
    baskets.basket_pairs,
    baskets.frequent_baskets,
    baskets.product_families,
    estimates.approx_regional_buyers,
    estimates.approx_ticket_percentiles,
    estimates.approx_high_margin_low_volume,
    estimates.approx_best_sellers,
    estimates.approx_audience_overlap,
    propensity.campaign_response_model,
    propensity.repurchase_model,
    forecast.store_revenue_forecast,
    clusters.customer_clusters,
    recommendations.product_recommendations,
    discounts.discount_response,
    store_potential.new_store_potential,
    store_potential.store_potential_backtest,
    checks.conform_types,
    checks.apply_defaults,
    checks.assign_ids,
    checks.check_length,
    checks.check_not_null,
    checks.check_domain,
    checks.check_range,
    checks.check_campaign_dates,
    checks.check_primary_key,
    checks.check_foreign_key,
    checks.violation_report,
    checks.blocking_parents,
    table_audit.constraint_audit,
    snapshots.control_totals,
    views.adhoc_sql_report,
)

# Jobs take a SparkSession, a source and the target warehouse they write to.
JOBS = index_by_name(
    loads.load_with_quarantine,
    loads.load_all_or_nothing,
    loads.load_seed_scripts,
    loads.append_batch,
    loads.append_staged_rows,
    replay.replay_quarantine,
    upserts.upsert_staged_orders,
    history.change_history,
    snapshots.rebuild_table_set,
    dashboard.load_to_dashboard,
    dashboard.publish_indicators,
    dashboard.refresh_dashboard,
    revenue_tables.sales_fact_table,
    revenue_tables.merge_revenue_increment,
    validation.stream_staged_validation,
    totals.stream_monthly_revenue,
    totals.stream_weekly_store_orders,
    totals.stream_campaign_response,
    orders.stream_first_repurchase,
    orders.stream_order_payments,
)
