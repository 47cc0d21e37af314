"""Payment reports: cash collected, outstanding balances and payment method performance."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.dates import days_since, month_start
from tillbook.functions.measures import has_payment_status, payment_totals
from tillbook.functions.money import money, money_or_zero, money_sum, percent
from tillbook.plans import facts
from tillbook.schema import ANALYSIS_DATE
from tillbook.sources.tables import Source
from tillbook.sources.warehouse import open_tables


def uncollected_orders(spark: SparkSession, source: Source) -> DataFrame:
    """Return non-cancelled orders with no successful payment (revenue leakage).

    ``last_status_seen`` is the order's lexicographically greatest payment status, not its most recent.
    """
    tables = open_tables(spark, source)
    payment_summary = tables.payments.groupBy("order_id").agg(
        F.bool_or(has_payment_status("PAID")).alias("paid"),
        F.count("*").alias("payment_attempts"),
        F.count_if(has_payment_status("FAILED")).alias("failed_attempts"),
        F.max("payment_status").alias("last_status_seen"),
    )
    unpaid_orders = (
        tables.order_headers.where(F.col("status") != "CANCELLED")
        .join(payment_summary, "order_id", "left")
        .where("paid IS NOT TRUE")
    )
    return facts.with_customer(unpaid_orders, tables).select(
        "order_id",
        "order_date",
        "customer_name",
        "status",
        "total_amount",
        F.zeroifnull("payment_attempts").alias("payment_attempts"),
        F.zeroifnull("failed_attempts").alias("failed_attempts"),
        "last_status_seen",
    )


def open_balances(
    spark: SparkSession, source: Source, *, as_of: date = ANALYSIS_DATE
) -> DataFrame:
    """Return orders whose net payments differ from the amount due, with the discrepancy type in ``finding``.

    The amount due is zero for cancelled, returned and unknown orders. Balances sum to total due minus net cash.
    """
    tables = open_tables(spark, source)
    payments_by_order = tables.payments.groupBy("order_id").agg(*payment_totals())
    is_reversed = F.col("status").isin("CANCELLED", "RETURNED")
    amount_due = money_or_zero(F.when(~is_reversed, F.col("total_amount")))
    net_collected = money_or_zero(F.col("paid_amount") - F.col("refunded_amount"))
    discrepancy_type = (
        F.when(F.isnull("status"), "UNKNOWN_ORDER")
        .when(net_collected < 0, "OVER_REFUNDED")
        .when(is_reversed, "REFUND_DUE")
        .when(net_collected > amount_due, "OVERPAID")
        .when(net_collected == 0, "UNPAID")
        .otherwise("PART_PAID")
    )
    return (
        tables.order_headers.join(payments_by_order, "order_id", "full")
        .where(amount_due != net_collected)
        .select(
            "order_id",
            "customer_id",
            "status",
            days_since("order_date", as_of).alias("age_days"),
            amount_due.alias("amount_due"),
            net_collected.alias("net_collected"),
            money(amount_due - net_collected).alias("balance"),
            discrepancy_type.alias("finding"),
        )
    )


def booked_vs_settled(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each month's shipped and completed order value with the net cash collected in that month."""
    tables = open_tables(spark, source)
    bookings = (
        tables.order_headers.where(F.col("status").isin("SHIPPED", "COMPLETED"))
        .groupBy(month_start("order_date").alias("month"))
        .agg(money_sum("total_amount").alias("booked"))
    )
    receipts = tables.payments.groupBy(month_start("payment_date").alias("month")).agg(
        *payment_totals()
    )
    booked = money_or_zero("booked")
    net_cash = money_or_zero(F.col("paid_amount") - F.col("refunded_amount"))
    return bookings.join(receipts, "month", "full").select(
        "month",
        booked.alias("booked_amount"),
        net_cash.alias("net_cash_collected"),
        money(net_cash - booked).alias("variance"),
    )


def payment_method_health(spark: SparkSession, source: Source) -> DataFrame:
    """Return attempts, failure rate, and amounts collected and refunded per payment method."""
    status_counts = [
        F.count_if(has_payment_status(status)).alias(status.lower())
        for status in ("PAID", "FAILED", "PENDING", "REFUNDED")
    ]
    return (
        open_tables(spark, source)
        .payments.groupBy("method")
        .agg(
            F.count("*").alias("attempts"),
            *status_counts,
            percent(F.count_if(has_payment_status("FAILED")), F.count("*"), 2).alias(
                "failure_rate_pct"
            ),
            money_sum("amount", where=has_payment_status("PAID")).alias("collected"),
            money_sum("amount", where=has_payment_status("REFUNDED")).alias(
                "refunded_value"
            ),
        )
    )
