"""Order extracts for support and review, and aggregates over the order headers."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.measures import (
    is_completed,
    line_total,
    orders_and_revenue,
    has_payment_status,
)
from tillbook.functions.money import money_or_zero, money_per, money_sum, percent, ratio
from tillbook.operators.combine import skew_safe_left_join
from tillbook.plans import facts
from tillbook.sources.scratch import stage
from tillbook.sources.tables import Source, Tables
from tillbook.sources.warehouse import open_tables


def recent_orders(
    spark: SparkSession, source: Source, *, since: date = date(2026, 8, 1)
) -> DataFrame:
    """Return known customers' orders dated on or after ``since``, with the customer's name and city."""
    tables = open_tables(spark, source)
    orders = facts.with_customer(
        tables.order_headers.where(F.col("order_date") >= since), tables
    )
    return orders.select(
        "order_id",
        "order_date",
        "customer_name",
        "city",
        "channel",
        "status",
        "total_amount",
    )


def _join_lines_to_payments(
    orders: DataFrame, payments: DataFrame, tables: Tables
) -> DataFrame:
    """Return one row per order line and payment, or one per line if the order has no payments.

    Lines with an unknown customer or product are excluded.
    """
    return (
        facts.with_customer(skew_safe_left_join(orders, payments, "order_id"), tables)
        .join(tables.order_items, "order_id")
        .join(tables.products, "product_id")
    )


def order_line_detail(
    spark: SparkSession,
    source: Source,
    *,
    first_day: date = date(2026, 7, 1),
    last_day: date = date(2026, 7, 31),
) -> DataFrame:
    """Return the order lines in a date range, with customer and product details.

    Each line appears once per successful payment, or once as ``NO_PAYMENT`` if there is none.
    """
    tables = open_tables(spark, source)
    orders = tables.order_headers.where(
        F.col("order_date").between(first_day, last_day)
    )
    successful_payments = stage(
        facts.filter_tables_by_orders(orders, tables).payments.where(
            has_payment_status("PAID")
        )
    )
    return _join_lines_to_payments(orders, successful_payments, tables).select(
        "order_id",
        "order_date",
        "customer_name",
        "city",
        "category",
        "product_name",
        "quantity",
        "unit_price",
        "discount_pct",
        line_total().alias("line_revenue"),
        F.col("status").alias("order_status"),
        F.coalesce("payment_status", F.lit("NO_PAYMENT")).alias("payment_status"),
    )


def order_readback(spark: SparkSession, source: Source) -> DataFrame:
    """Return full order details for invoices and support, with one row per line and payment attempt.

    A filter on ``order_id`` is pushed down to the header, line and payment scans, so single-order lookups are cheap.
    """
    tables = open_tables(spark, source)
    return _join_lines_to_payments(
        tables.order_headers, tables.payments, tables
    ).select(
        "order_item_id",
        "payment_id",
        F.col("customer_name").alias("name"),
        "order_id",
        "order_date",
        "status",
        "product_name",
        "quantity",
        "unit_price",
        "discount_pct",
        line_total().alias("line_total"),
        "total_amount",
        "payment_status",
    )


def cancelled_or_on_date(
    spark: SparkSession, source: Source, *, day: date = date(2026, 8, 15)
) -> DataFrame:
    """Return the IDs of orders to review: those cancelled or dated ``day``, without duplicates."""
    needs_review = (F.col("status") == "CANCELLED") | (F.col("order_date") == day)
    return (
        open_tables(spark, source).order_headers.where(needs_review).select("order_id")
    )


def unusually_large_orders(
    spark: SparkSession, source: Source, *, times_average: int = 3
) -> DataFrame:
    """Return completed orders exceeding ``times_average`` times their average value, with the amount above average."""
    tables = open_tables(spark, source)
    orders = facts.completed_orders(tables)
    count, total = orders.agg(
        F.count("*"), F.zeroifnull(money_sum("total_amount"))
    ).first()
    # Totals are whole cents, so the threshold can be floored to cents. Using a literal enables predicate pushdown.
    threshold = (times_average * total * 100 // max(count, 1)).scaleb(-2)
    return (
        orders.where(F.col("total_amount") > threshold)
        .join(tables.customers, "customer_id")
        .select("order_id", "name", "order_date", "total_amount")
        .withColumn(
            "amount_above_average",
            money_per(F.col("total_amount") * count - total, F.lit(count)),
        )
    )


def headline_kpis(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate all orders into one row of counts, revenue, order value statistics and date range."""
    completed_amount = F.when(is_completed(), F.col("total_amount"))
    return open_tables(spark, source).order_headers.agg(
        F.count("*").alias("total_orders"),
        F.count(completed_amount).alias("completed_orders"),
        F.count_distinct("customer_id").alias("buying_customers"),
        money_sum(completed_amount).alias("revenue"),
        money_per(money_sum(completed_amount), F.count(completed_amount)).alias(
            "avg_order_value"
        ),
        F.min(completed_amount).alias("smallest_order"),
        F.max(completed_amount).alias("largest_order"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    )


def status_breakdown(spark: SparkSession, source: Source) -> DataFrame:
    """Return order count, share and value by status. The shares give the cancellation and return rates."""
    return (
        open_tables(spark, source)
        .order_headers.groupBy("status")
        .agg(*orders_and_revenue())
        .select(
            "status",
            "orders",
            facts.share_of_total("orders", 2).alias("pct_of_orders"),
            F.col("revenue").alias("order_value"),
            money_per("revenue", "orders").alias("avg_order_value"),
        )
        .orderBy(F.desc("orders"), "status")
    )


def lost_order_value(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row with the order value lost to cancellations and returns, and its share of total order value."""
    is_cancelled = F.col("status") == "CANCELLED"
    is_returned = F.col("status") == "RETURNED"
    ordered = money_sum("total_amount")
    lost = money_or_zero(money_sum("total_amount", where=is_cancelled | is_returned))
    return open_tables(spark, source).order_headers.agg(
        money_or_zero(ordered).alias("ordered_value"),
        money_or_zero(money_sum("total_amount", where=is_cancelled)).alias(
            "cancelled_value"
        ),
        money_or_zero(money_sum("total_amount", where=is_returned)).alias(
            "returned_value"
        ),
        lost.alias("lost_value"),
        percent(lost, ordered).alias("loss_rate_pct"),
    )


def channel_mix(spark: SparkSession, source: Source) -> DataFrame:
    """Return each channel's revenue share, using only order headers so totals reconcile with ``headline_kpis``."""
    return (
        facts.completed_orders(open_tables(spark, source))
        .groupBy("channel")
        .agg(*orders_and_revenue())
        .withColumn("avg_order_value", money_per("revenue", "orders"))
        .withColumn("revenue_share_pct", facts.share_of_total("revenue"))
        .orderBy(F.desc("revenue"), "channel")
    )


def basket_sizes(spark: SparkSession, source: Source) -> DataFrame:
    """Return the distribution of completed orders and their value by number of lines per order."""
    tables = open_tables(spark, source)
    return (
        tables.order_items.groupBy("order_id")
        .agg(F.count("*").alias("lines_in_order"), F.sum("quantity").alias("units"))
        .join(facts.completed_orders(tables), "order_id")
        .groupBy("lines_in_order")
        .agg(*orders_and_revenue(), F.sum("units").alias("units"))
        .select(
            "lines_in_order",
            "orders",
            ratio("units", "orders", 2).alias("avg_units"),
            money_per("revenue", "orders").alias("avg_order_value"),
            "revenue",
        )
    )


def orders_in_year(
    spark: SparkSession, source: Source, *, year: int = 2026
) -> DataFrame:
    """Count the orders of any status in a calendar year.

    Filters on a date range, which allows file skipping with Parquet statistics, unlike a ``year(...)`` predicate.
    """
    in_year = F.col("order_date").between(date(year, 1, 1), date(year, 12, 31))
    return (
        open_tables(spark, source)
        .order_headers.where(in_year)
        .agg(F.count("*").alias("orders"))
    )
