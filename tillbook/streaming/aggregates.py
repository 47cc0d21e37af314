"""Stateful streaming aggregations. Each micro-batch emits the groups it updated, and their totals are upserted.

Partial aggregation reduces a skewed order, month or day to one row per task before it reaches the state store. State
has one entry per order or per month and customer, and uses RocksDB unless the session configures another provider.

Each stream can also consume the jobs' output, picking up the orders that they place, complete, cancel and delete.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.dates import month_start
from tillbook.functions.measures import (
    is_completed,
    has_payment_status,
    payment_outcome,
    payment_totals,
)
from tillbook.functions.money import money, money_per, money_sum, percent
from tillbook.sources.tables import Tables
from tillbook.streaming.live_tables import LiveTable

MONTHLY_REVENUE = "live_monthly_revenue"
PAYMENT_STATE = "live_payment_state"
DAILY_CASH = "live_daily_cash"


def stream_monthly_revenue(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Update monthly order counts, exact distinct customers and revenue as orders arrive, and return the table."""
    key = {"order_month": month_start("order_date")}
    table = LiveTable(
        MONTHLY_REVENUE, ["order_headers"], key, _monthly_revenue, witness="orders"
    )
    return table.maintain(spark, data_dir, output_dir, files_per_batch, every)


def stream_payment_state(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Update each order's payment state from the order and payment streams, and return the table.

    An order or its payments can arrive first. The streams are unioned and aggregated instead of joined, which keeps
    one small state entry per order rather than every row of both streams.
    """
    key = {"order_id": F.col("order_id")}
    table = LiveTable(
        PAYMENT_STATE,
        ["order_headers", "payments"],
        key,
        _payment_states,
        witness="total_amount",
    )
    return table.maintain(spark, data_dir, output_dir, files_per_batch, every)


def stream_daily_cash(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Update settled cash and payment failures per day and method as payments arrive, and return the table."""
    key = {"payment_date": F.col("payment_date"), "method": F.col("method")}
    table = LiveTable(DAILY_CASH, ["payments"], key, _daily_cash, witness="attempts")
    return table.maintain(spark, data_dir, output_dir, files_per_batch, every)


def _monthly_revenue(tables: Tables) -> DataFrame:
    orders_df = tables.order_headers.where(is_completed()).withColumn(
        "order_month", month_start("order_date")
    )
    # Streaming does not support exact distinct counts, so deduplicate first and count the remaining rows.
    monthly_customers_df = orders_df.select(
        "order_month", "customer_id"
    ).dropDuplicates()
    return (
        orders_df.select("order_month", "total_amount")
        .unionByName(monthly_customers_df, allowMissingColumns=True)
        .groupBy("order_month")
        .agg(
            F.count("total_amount").alias("orders"),
            F.count("customer_id").alias("customers"),
            money_sum("total_amount").alias("revenue"),
        )
        .withColumn("avg_order_value", money_per("revenue", "orders"))
    )


def _payment_states(tables: Tables) -> DataFrame:
    return (
        tables.order_headers.select("order_id", "total_amount")
        .unionByName(
            tables.payments.select("order_id", "amount", "payment_status"),
            allowMissingColumns=True,
        )
        .groupBy("order_id")
        .agg(F.max("total_amount").alias("total_amount"), *payment_totals())
        .where(F.isnotnull("total_amount"))
        .select("order_id", "total_amount", *payment_outcome())
    )


def _daily_cash(tables: Tables) -> DataFrame:
    return (
        tables.payments.groupBy("payment_date", "method")
        .agg(
            F.count("*").alias("attempts"),
            F.count_if(has_payment_status("FAILED")).alias("failed"),
            *payment_totals(),
        )
        .select(
            "payment_date",
            "method",
            "attempts",
            "failed",
            percent("failed", "attempts", 2).alias("failure_rate_pct"),
            F.col("paid_amount").alias("collected"),
            F.col("refunded_amount").alias("refunded_value"),
            money(F.col("paid_amount") - F.col("refunded_amount")).alias("net_cash"),
        )
    )
