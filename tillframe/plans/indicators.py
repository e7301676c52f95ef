"""The fourteen dashboard indicators.

Category and region names are grouped by exact match, so names that differ in case or whitespace
form separate groups. Window functions run only on aggregated data (one row per month, channel,
status, region or store), never on fact tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    desc,
    desc_nulls_first,
    desc_nulls_last,
    expr,
    month,
    rank,
    year,
)

from tillframe.functions.dates import month_start
from tillframe.functions.money import (
    format_amounts,
    growth_pct,
    zero_if_null,
    percent,
    safe_divide,
    round_decimal,
    sum_columns,
)
from tillframe.operators.joins import skew_aware_join
from tillframe.plans.sales import (
    BASE_YEAR,
    TARGET_YEAR,
    product_catalogue,
    contact_counts,
    first_two_purchases,
    product_volumes,
    product_sales_by_year,
    promotion_candidates,
    completed_orders,
    sales,
    aggregate_sales,
    sum_in_year,
)
from tillframe.sources.tables import Source, open_tables


def _share_of_total(column: str) -> Column:
    return percent(column, F.sum(column).over(Window.partitionBy()))


def monthly_revenue(spark: SparkSession, source: Source) -> DataFrame:
    """Return the sales count and net revenue per calendar month."""
    monthly_sales = aggregate_sales(
        open_tables(spark, source), month_start("order_date").alias("month")
    )
    return monthly_sales.select("month", "orders", *format_amounts("revenue")).orderBy(
        "month"
    )


def top_stores(spark: SparkSession, source: Source, count: int = 10) -> DataFrame:
    """Return the top ``count`` stores by descending net revenue, breaking ties by lowest ID."""
    tables = open_tables(spark, source)
    return (
        aggregate_sales(tables, "store_id")
        .join(tables.stores, "store_id")
        .orderBy(desc("revenue"), "store_id")
        .limit(count)
        .select(
            "store_id", col("name").alias("store"), "orders", *format_amounts("revenue")
        )
    )


def channel_sales(spark: SparkSession, source: Source) -> DataFrame:
    """Return the sales count, revenue and revenue share per channel (store or online)."""
    return aggregate_sales(open_tables(spark, source), "channel").select(
        "channel",
        "orders",
        *format_amounts("revenue"),
        _share_of_total("revenue").alias("revenue_share_pct"),
    )


def category_margin(spark: SparkSession, source: Source) -> DataFrame:
    """Return realised profit and margin per category, using net revenue and current unit costs."""
    tables = open_tables(spark, source)
    return (
        product_sales_by_year(tables)
        .join(product_catalogue(tables), "product_id")
        .groupBy("category")
        .agg(*sum_columns("revenue"), F.sum(expr("units * unit_cost")).alias("cost"))
        .withColumn("profit", col("revenue") - col("cost"))
        .select(
            "category",
            *format_amounts("revenue", "cost", "profit"),
            percent("profit", "revenue").alias("margin_pct"),
        )
    )


def order_status_mix(spark: SparkSession, source: Source) -> DataFrame:
    """Return the count and share of orders per status, including orders without lines."""
    orders = open_tables(spark, source).customer_orders
    counts = orders.groupBy("status").agg(F.count("*").alias("orders"))
    return counts.withColumn("share_pct", _share_of_total("orders"))


def segment_ticket(spark: SparkSession, source: Source) -> DataFrame:
    """Return the average net revenue per sale, grouped by the customer's current segment."""
    tables = open_tables(spark, source)
    return (
        aggregate_sales(tables, "customer_id")
        .join(tables.customers, "customer_id")
        .groupBy("segment")
        .agg(*sum_columns("orders", "revenue"))
        .select(
            "segment",
            "orders",
            *format_amounts("revenue"),
            safe_divide("revenue", "orders").alias("avg_ticket"),
        )
    )


def regional_sales(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate sales by region: distinct stores and customers, orders, revenue and its share."""
    tables = open_tables(spark, source)
    store_regions = tables.stores.select("store_id", "region")
    sales_with_region = skew_aware_join(
        sales(tables),
        store_regions,
        "store_id",
        spread_by="order_id",
        keys_from=completed_orders(tables),
    )
    return (
        sales_with_region.groupBy("region")
        .agg(
            count_distinct("store_id").alias("stores"),
            count_distinct("customer_id").alias("customers"),
            F.count("*").alias("orders"),
            *sum_columns("revenue"),
        )
        .select(
            "region",
            "stores",
            "customers",
            "orders",
            *format_amounts("revenue"),
            _share_of_total("revenue").alias("revenue_share_pct"),
        )
    )


def customer_growth(spark: SparkSession, source: Source) -> DataFrame:
    """Return customer registrations per month with a running total."""
    customers = open_tables(spark, source).customers
    return (
        customers.groupBy(month_start("registered_on").alias("month"))
        .agg(F.count("*").alias("new_customers"))
        .withColumn(
            "total_customers", F.sum("new_customers").over(Window.orderBy("month"))
        )
    )


def store_performance(spark: SparkSession, source: Source) -> DataFrame:
    """Return sales, customer count, average ticket and regional rank per store.

    Stores with no sales are included.
    """
    tables = open_tables(spark, source)
    store_totals = (
        aggregate_sales(tables, "store_id", "customer_id")
        .groupBy("store_id")
        .agg(F.count("*").alias("customers"), *sum_columns("orders", "revenue"))
    )
    rank_window = Window.partitionBy("region").orderBy(zero_if_null("revenue").desc())
    return tables.stores.join(store_totals, "store_id", "left").select(
        "store_id",
        col("name").alias("store"),
        "region",
        zero_if_null("orders").alias("orders"),
        zero_if_null("customers").alias("customers"),
        *format_amounts("revenue"),
        safe_divide("revenue", "orders").alias("avg_ticket"),
        rank().over(rank_window).alias("rank_in_region"),
    )


def yearly_sales_trend(spark: SparkSession, source: Source) -> DataFrame:
    """Return monthly revenue with year-over-year growth.

    The window uses a range frame on the year, so months without sales do not shift the comparison.
    """
    monthly_sales = aggregate_sales(
        open_tables(spark, source), month_start("order_date").alias("month")
    )
    prior_year_window = (
        Window.partitionBy(month("month")).orderBy(year("month")).rangeBetween(-1, -1)
    )
    return (
        monthly_sales.withColumn("prior", F.sum("revenue").over(prior_year_window))
        .select(
            "month",
            *format_amounts("revenue"),
            round_decimal("prior").alias("prior_year_revenue"),
            growth_pct("prior", "revenue").alias("growth_pct"),
        )
        .orderBy("month")
    )


def category_growth(
    spark: SparkSession,
    source: Source,
    base_year: int = BASE_YEAR,
    target_year: int = TARGET_YEAR,
) -> DataFrame:
    """Rank categories by revenue growth from ``base_year`` to ``target_year``.

    A year without sales is reported as 0 revenue but leaves growth undefined: a category that
    stopped selling has null growth rather than -100, and sorts last.
    """
    tables = open_tables(spark, source)
    return (
        product_sales_by_year(tables, base_year, target_year)
        .join(product_catalogue(tables), "product_id")
        .groupBy("category")
        .agg(
            sum_in_year("revenue", base_year).alias("base_revenue"),
            sum_in_year("revenue", target_year).alias("target_revenue"),
        )
        .select(
            "category",
            *format_amounts("base_revenue", "target_revenue"),
            round_decimal(
                zero_if_null("target_revenue") - zero_if_null("base_revenue")
            ).alias("revenue_change"),
            growth_pct("base_revenue", "target_revenue").alias("growth_pct"),
        )
        .orderBy(desc_nulls_last("growth_pct"), "category")
    )


def repurchase_interval(spark: SparkSession, source: Source) -> DataFrame:
    """Summarise days between first and second purchase per segment, lowest average first.

    One-time customers are excluded. Two purchases on the same day have an interval of 0 days.
    """
    tables = open_tables(spark, source)
    return (
        first_two_purchases(completed_orders(tables))
        .filter("gap_days IS NOT NULL")
        .join(tables.customers, "customer_id")
        .groupBy("segment")
        .agg(
            F.count("*").alias("repeat_customers"),
            safe_divide(F.sum("gap_days"), F.count("*"), places=1).alias("avg_days"),
            F.min("gap_days").alias("min_days"),
            F.max("gap_days").alias("max_days"),
        )
        .orderBy("avg_days", "segment")
    )


def high_margin_low_volume(
    spark: SparkSession, source: Source, completed_only: bool = False
) -> DataFrame:
    """Return promotion candidates: products with margin >= median and volume <= median.

    By default, volume measures demand and includes lines from orders of any status. Returns one
    row per product, even when two products have identical output values.
    """
    tables = open_tables(spark, source)
    volumes = product_volumes(tables, product_catalogue(tables), completed_only)
    product_metrics = volumes.select(
        "product", "category", "margin_pct", "units_sold", *format_amounts("revenue")
    )
    return (
        promotion_candidates(product_metrics)
        .withColumn("median_margin_pct", round_decimal("median_margin_pct"))
        .withColumn("median_units", round_decimal("median_units", places=1))
        .orderBy(desc("margin_pct"), "units_sold", "product")
    )


def high_margin_low_volume_completed(spark: SparkSession, source: Source) -> DataFrame:
    """Return high-margin, low-volume products, measuring volume from completed orders only."""
    return high_margin_low_volume(spark, source, completed_only=True)


def campaign_effectiveness(spark: SparkSession, source: Source) -> DataFrame:
    """Return the response rate and cost per response by campaign type and channel.

    Contacts are pre-aggregated per campaign to avoid double-counting budgets. Groups with no
    contacts have a null response rate and sort first.
    """
    tables = open_tables(spark, source)
    return (
        tables.campaigns.join(
            contact_counts(tables.campaign_contacts), "campaign_id", "left"
        )
        .fillna(0, ["reached", "responded"])
        .groupBy("campaign_type", "channel")
        .agg(
            F.count("*").alias("campaigns"),
            *sum_columns("reached", "responded", "budget"),
        )
        .select(
            "campaign_type",
            "channel",
            "campaigns",
            "reached",
            "responded",
            percent("responded", "reached").alias("response_rate_pct"),
            round_decimal("budget").alias("total_budget"),
            safe_divide("budget", "responded").alias("cost_per_response"),
        )
        .orderBy(desc_nulls_first("response_rate_pct"), "campaign_type", "channel")
    )
