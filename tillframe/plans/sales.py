"""Business definitions and transformations shared by all reports.

- A *purchase* is a completed order, with or without lines.
- A *sale* is a completed order that has lines. Its *revenue* is the unrounded net value of those
  lines; refunds are not deducted.
- *Today* is the latest order date across all orders, so reports on old snapshots are reproducible.

Facts are pre-aggregated per order, product, store or customer before joining to that dimension,
so hot keys such as the carrier bag product and the walk-in account contribute one row each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff, explode, lit, when

from tillframe.functions.dates import date_range, in_years
from tillframe.functions.money import (
    catalogue_margin_pct,
    zero_if_null,
    revenue_sum,
    sum_columns,
)
from tillframe.functions.text import city_key
from tillframe.operators.joins import skew_aware_join, prune_for_join
from tillframe.operators.quantiles import medians
from tillframe.operators.running import top_n_per_group
from tillframe.session import materialize
from tillframe.sources.tables import Tables

# The two complete years that growth reports compare by default.
BASE_YEAR = 2024
TARGET_YEAR = 2025

# Chronological sort key for a customer's purchases; order_id breaks same-day ties.
PURCHASE_ORDER = ("order_date", "order_id")


def latest_order_date(tables: Tables) -> Column:
    """Return the latest order date as a scalar subquery."""
    return tables.customer_orders.agg(F.max("order_date")).scalar()


def collect_latest_order_date(tables: Tables) -> Column:
    """Eagerly collect the latest order date as a literal, for reuse across Spark jobs."""
    return _collect_order_date(tables, F.max("order_date"))


def collect_earliest_order_date(tables: Tables) -> Column:
    """Eagerly collect the earliest order date as a literal."""
    return _collect_order_date(tables, F.min("order_date"))


def _collect_order_date(tables: Tables, agg_expr: Column) -> Column:
    (date_str,) = tables.customer_orders.agg(agg_expr.cast("string")).first()
    return lit(date_str).cast("date")


def filter_completed(orders: DataFrame) -> DataFrame:
    return orders.filter("status = 'completed'")


def completed_orders(tables: Tables) -> DataFrame:
    return filter_completed(tables.customer_orders)


def order_revenue(tables: Tables) -> DataFrame:
    """Return ``order_id`` and ``revenue`` for every order with lines, regardless of status."""
    return tables.order_lines.groupBy("order_id").agg(revenue_sum().alias("revenue"))


def sales(tables: Tables) -> DataFrame:
    """Return one row per sale, with the order columns and ``revenue``."""
    if "sales" in tables.shared:
        return tables.shared["sales"]
    return order_revenue(tables).join(completed_orders(tables), "order_id")


def aggregate_sales(tables: Tables, *keys: Column | str) -> DataFrame:
    """Return the sales count (``orders``) and total ``revenue``, grouped by ``keys``."""
    grouped = sales(tables).groupBy(*keys)
    return grouped.agg(count("*").alias("orders"), F.sum("revenue").alias("revenue"))


def sold_lines(
    tables: Tables, *order_columns: Column | str, where: Column | None = None
) -> DataFrame:
    """Return the lines of completed orders, enriched with ``order_columns``.

    ``where`` filters the orders before the join.
    """
    orders = (
        completed_orders(tables)
        if where is None
        else completed_orders(tables).filter(where)
    )
    order_headers = orders.select("order_id", *order_columns)
    return skew_aware_join(
        tables.order_lines, order_headers, "order_id", spread_by="line_id"
    )


def with_order_line_batch(tables: Tables, lines: DataFrame) -> Tables:
    """Return ``tables`` scoped to a batch of ``lines``, with completed orders pruned for it."""
    orders = prune_for_join(completed_orders(tables), lines, "order_id")
    return tables.replacing(order_lines=lines, customer_orders=orders)


def with_category_ids(tables: Tables, lines: DataFrame) -> DataFrame:
    """Add the product's ``category_id`` to each order line."""
    products = tables.products.select("product_id", "category_id")
    return skew_aware_join(
        lines, products, "product_id", spread_by="line_id", keys_from=tables.order_lines
    )


def line_aggregates() -> list[Column]:
    """Return aggregate expressions for the line count (``lines``), ``units`` and ``revenue``."""
    return [
        count("*").alias("lines"),
        F.sum("quantity").alias("units"),
        revenue_sum().alias("revenue"),
    ]


def product_sales_by_year(tables: Tables, *years: int) -> DataFrame:
    """Aggregate sold lines by product and ``order_year``, optionally filtered to ``years``."""
    if "product_demand" in tables.shared:
        totals = tables.shared["product_demand"]
        year_col = col("order_year")
        return totals.filter(year_col.isin(*years) if years else year_col.isNotNull())
    lines = sold_lines(
        tables, order_year(), where=in_years("order_date", years) if years else None
    )
    return lines.groupBy("product_id", "order_year").agg(*line_aggregates())


def product_demand(tables: Tables) -> DataFrame:
    """Aggregate all order lines by product and ``order_year``.

    Like :func:`product_sales_by_year` for all years, but includes unsold lines under a null year.
    """
    order_years = completed_orders(tables).select("order_id", order_year())
    lines = skew_aware_join(
        tables.order_lines, order_years, "order_id", "left", spread_by="line_id"
    )
    return lines.groupBy("product_id", "order_year").agg(*line_aggregates())


def product_totals(tables: Tables, completed_only: bool) -> DataFrame:
    """Return ``units`` and ``revenue`` per product, optionally for completed orders only."""
    if "product_demand" in tables.shared:
        totals = (
            product_sales_by_year(tables)
            if completed_only
            else tables.shared["product_demand"]
        )
        return totals.groupBy("product_id").agg(*sum_columns("units", "revenue"))
    lines = sold_lines(tables) if completed_only else tables.order_lines
    return lines.groupBy("product_id").agg(*line_aggregates()).drop("lines")


def order_year() -> Column:
    return F.year("order_date").alias("order_year")


def sum_in_year(column: str, year: int) -> Column:
    """Sum ``column`` for the given ``order_year``. The result is null if no rows match."""
    return F.sum(when(col("order_year") == year, col(column)))


def product_catalogue(tables: Tables) -> DataFrame:
    """Return products with ``name`` renamed to ``product``, plus ``category`` and ``department``."""
    products = tables.products.withColumnRenamed("name", "product")
    categories = tables.categories.withColumnRenamed("name", "category")
    return skew_aware_join(products, categories, "category_id", spread_by="product_id")


def product_volumes(
    tables: Tables, products: DataFrame, completed_only: bool = False
) -> DataFrame:
    """Add the catalogue ``margin_pct``, ``units_sold`` and ``revenue`` to each product."""
    totals = product_totals(tables, completed_only).withColumnRenamed(
        "units", "units_sold"
    )
    return products.join(totals, "product_id", "left").withColumns(
        {"margin_pct": catalogue_margin_pct(), "units_sold": zero_if_null("units_sold")}
    )


def promotion_candidates(volumes: DataFrame) -> DataFrame:
    """Return products at or above the median margin and at or below the median volume.

    Both medians are exact, include unsold products, and are added as ``median_margin_pct`` and
    ``median_units``.
    """
    materialized = materialize(volumes, "product-volumes")
    median_values = medians(materialized, ["margin_pct", "units_sold"])
    return materialized.withColumns(
        {
            "median_margin_pct": lit(median_values["margin_pct"]),
            "median_units": lit(median_values["units_sold"]),
        }
    ).filter("margin_pct >= median_margin_pct AND units_sold <= median_units")


def first_two_purchases(purchases: DataFrame) -> DataFrame:
    """Return the IDs and dates of each customer's first two purchases, and the days between them.

    ``second_order_id``, ``second_date`` and ``gap_days`` are null for one-time customers.
    """
    ranked_purchases = top_n_per_group(
        purchases, ["customer_id"], PURCHASE_ORDER, 2, "purchase_no"
    )

    def get_purchase_value(purchase_no: int, column: str) -> Column:
        return F.max(when(col("purchase_no") == purchase_no, col(column)))

    return (
        ranked_purchases.groupBy("customer_id")
        .agg(
            get_purchase_value(1, "order_id").alias("first_order_id"),
            get_purchase_value(1, "order_date").alias("first_date"),
            get_purchase_value(2, "order_id").alias("second_order_id"),
            get_purchase_value(2, "order_date").alias("second_date"),
        )
        .withColumn("gap_days", datediff("second_date", "first_date"))
    )


def customer_rfm(tables: Tables) -> DataFrame:
    """Return RFM metrics (``recency_days``, ``orders``, ``revenue``) per customer with a sale."""
    sales_by_customer = sales(tables).groupBy("customer_id")
    totals = sales_by_customer.agg(
        F.max("order_date").alias("last_sale"),
        count("*").alias("orders"),
        *sum_columns("revenue"),
    )
    recency = datediff(latest_order_date(tables), "last_sale")
    return totals.select(
        "customer_id", recency.alias("recency_days"), "orders", "revenue"
    )


def daily_store_revenue(
    tables: Tables, start_date: Column, end_date: Column
) -> DataFrame:
    """Return ``revenue`` per store and ``sales_date`` in an inclusive range, filling gaps with 0."""
    date_spine = tables.stores.select(
        "store_id", start_date.alias("first"), end_date.alias("last")
    ).select("store_id", explode(date_range("first", "last")).alias("sales_date"))
    daily_sales = aggregate_sales(
        tables, "store_id", col("order_date").alias("sales_date")
    )
    return date_spine.join(daily_sales, ["store_id", "sales_date"], "left").select(
        "store_id", "sales_date", zero_if_null("revenue").alias("revenue")
    )


def revenue_by_home_city(tables: Tables, sales_df: DataFrame) -> DataFrame:
    """Sum the ``revenue`` in ``sales_df`` by order date, store and customer ``home`` city."""
    customer_cities = tables.customers.select(
        "customer_id", city_key("city").alias("home")
    )
    joined = skew_aware_join(
        sales_df,
        customer_cities,
        "customer_id",
        spread_by="order_id",
        keys_from=completed_orders(tables),
    )
    return joined.groupBy("order_date", "store_id", "home").agg(*sum_columns("revenue"))


def contact_counts(contacts: DataFrame) -> DataFrame:
    """Return the ``reached`` and ``responded`` counts for each campaign with contacts."""
    return contacts.groupBy("campaign_id").agg(
        count("*").alias("reached"), count_if("responded").alias("responded")
    )


def contacts_with_campaigns(tables: Tables) -> DataFrame:
    """Join each campaign contact to its campaign."""
    contacts = tables.campaign_contacts
    return skew_aware_join(
        contacts, tables.campaigns, "campaign_id", spread_by="customer_id"
    )
