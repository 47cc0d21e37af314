"""Revenue trends computed from order headers only. Window functions run on monthly or yearly aggregates."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillbook.functions.dates import month_start
from tillbook.functions.measures import is_completed, orders_and_revenue
from tillbook.functions.money import (
    growth_percent,
    money,
    money_or_zero,
    money_per,
    money_sum,
    percent,
)
from tillbook.plans import facts
from tillbook.plans.sql_functions import register_sql_functions
from tillbook.sources.tables import Source
from tillbook.sources.warehouse import open_tables


def revenue_by_month(spark: SparkSession, source: Source) -> DataFrame:
    """Return order count, distinct customers, revenue and average order value per month."""
    return facts.monthly_revenue(open_tables(spark, source).order_headers)


def revenue_between(
    spark: SparkSession,
    source: Source,
    *,
    first_day: date = date(2026, 1, 1),
    last_day: date = date(2026, 8, 31),
) -> DataFrame:
    """Return monthly revenue for an inclusive date range. Also registers a SQL function of the same name."""
    register_sql_functions(spark, source)
    return spark.sql(
        f"SELECT * FROM revenue_between(DATE '{first_day:%Y-%m-%d}', DATE '{last_day:%Y-%m-%d}')"
    )


def revenue_in_window(
    spark: SparkSession,
    source: Source,
    *,
    first_day: date = date(2026, 1, 1),
    last_day: date = date(2026, 6, 30),
) -> DataFrame:
    """Return a single row with the order count and revenue for an inclusive date range."""
    in_date_range = F.col("order_date").between(first_day, last_day)
    return (
        facts.completed_orders(open_tables(spark, source))
        .where(in_date_range)
        .agg(*orders_and_revenue())
    )


def monthly_growth(spark: SparkSession, source: Source) -> DataFrame:
    """Return monthly revenue with its running total, month-over-month growth and three-month moving average.

    Months without sales have no row, so the window functions skip them.
    """
    month_window = Window.orderBy("month")
    three_month_window = month_window.rowsBetween(-2, Window.currentRow)
    prev_revenue = F.lag("revenue").over(month_window)
    moving_average = money_per(
        F.sum("revenue").over(three_month_window), F.count("*").over(three_month_window)
    )
    return (
        facts.completed_orders(open_tables(spark, source))
        .groupBy(month_start("order_date").alias("month"))
        .agg(*orders_and_revenue())
        .select(
            "*",
            money(F.sum("revenue").over(month_window)).alias("running_total"),
            prev_revenue.alias("prev_month_revenue"),
            growth_percent("revenue", prev_revenue).alias("mom_growth_pct"),
            moving_average.alias("revenue_3m_moving_avg"),
        )
        .orderBy("month")
    )


def open_orders_by_month(spark: SparkSession, source: Source) -> DataFrame:
    """Return the count, value and share of open orders per month, to distinguish incomplete months from weak ones."""
    is_open = F.col("status").isin("PLACED", "SHIPPED")
    return (
        open_tables(spark, source)
        .order_headers.groupBy(month_start("order_date").alias("month"))
        .agg(
            F.count("*").alias("orders"),
            F.count_if(is_completed()).alias("completed_orders"),
            F.count_if(is_open).alias("open_orders"),
            money_or_zero(money_sum("total_amount", where=is_open)).alias("open_value"),
        )
        .withColumn("open_orders_pct", percent("open_orders", "orders"))
        .orderBy("month")
    )


def yoy_growth(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each month's revenue with the same month of the most recent prior year that had sales in that month."""
    return (
        facts.completed_orders(open_tables(spark, source))
        .groupBy(
            F.year("order_date").cast("bigint").alias("yr"),
            F.month("order_date").cast("bigint").alias("mth"),
        )
        .agg(money_sum("total_amount").alias("revenue"))
        .withColumn(
            "same_month_last_year",
            F.lag("revenue").over(Window.partitionBy("mth").orderBy("yr")),
        )
        .withColumn("yoy_growth_pct", growth_percent("revenue", "same_month_last_year"))
    )


def like_for_like(
    spark: SparkSession, source: Source, *, first_month: int = 1, last_month: int = 8
) -> DataFrame:
    """Compare the same months across years, separating growth in order count from change in average order value."""
    year_window = Window.orderBy("yr")
    orders = F.col("orders")
    revenue = F.col("revenue")
    prev_orders = F.lag(orders).over(year_window)
    prev_revenue = F.lag(revenue).over(year_window)
    return (
        facts.completed_orders(open_tables(spark, source))
        .where(F.month("order_date").between(first_month, last_month))
        .groupBy(F.year("order_date").cast("bigint").alias("yr"))
        .agg(*orders_and_revenue())
        .select(
            "*",
            money_per(revenue, orders).alias("avg_order_value"),
            growth_percent(orders, prev_orders).alias("orders_change_pct"),
            growth_percent(revenue, prev_revenue).alias("revenue_change_pct"),
            # Cross-multiply to compare the two averages without rounding either.
            growth_percent(revenue * prev_orders, prev_revenue * orders).alias(
                "aov_change_pct"
            ),
        )
        .orderBy("yr")
    )
