"""Customer retention reports. Includes every ``customer_id`` with a completed order, even for unknown customers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillbook.functions.dates import month_start, month_diff
from tillbook.functions.measures import orders_and_revenue, sum_if
from tillbook.functions.money import money, money_per, money_sum, percent
from tillbook.plans import facts
from tillbook.sources.tables import Source, Tables
from tillbook.sources.warehouse import open_tables


def _cohort_cells(tables: Tables) -> DataFrame:
    """Aggregate active customers and revenue by month of first purchase and month of activity.

    Orders are pre-aggregated by customer and month, so each window partition has at most one row per month.
    """
    return (
        facts.completed_orders(tables)
        .groupBy("customer_id", month_start("order_date").alias("month"))
        .agg(money_sum("total_amount").alias("revenue"))
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
        .groupBy("cohort_month", "month")
        .agg(
            F.count("*").alias("active_customers"),
            money_sum("revenue").alias("revenue"),
        )
        .withColumn("month_offset", month_diff("month", "cohort_month"))
    )


def first_vs_repeat(spark: SparkSession, source: Source) -> DataFrame:
    """Split revenue between customers' first orders and repeat orders."""
    first_order_total = F.min_by("total_amount", F.struct("order_date", "order_id"))
    return (
        facts.completed_orders(open_tables(spark, source))
        .groupBy("customer_id")
        .agg(*orders_and_revenue(), money(first_order_total).alias("first_total"))
        .select(
            F.stack(
                F.lit(2),
                *(F.lit("FIRST ORDER"), F.lit(1).cast("bigint"), "first_total"),
                *(
                    F.lit("REPEAT ORDER"),
                    F.col("orders") - 1,
                    money(F.col("revenue") - F.col("first_total")),
                ),
            ).alias("order_type", "orders", "revenue")
        )
        .where(F.col("orders") > 0)
        .groupBy("order_type")
        .agg(
            F.sum("orders").alias("orders"),
            F.count("*").alias("customers"),
            money_sum("revenue").alias("revenue"),
        )
        .withColumn("avg_order_value", money_per("revenue", "orders"))
        .withColumn("revenue_share_pct", facts.share_of_total("revenue"))
        .orderBy("order_type")
    )


def new_vs_returning(spark: SparkSession, source: Source) -> DataFrame:
    """Split each month's active customers into new and returning customers."""
    is_new = F.col("month_offset") == 0
    return (
        _cohort_cells(open_tables(spark, source))
        .groupBy("month")
        .agg(
            F.sum("active_customers").alias("active_customers"),
            F.zeroifnull(sum_if(is_new, "active_customers")).alias("new_customers"),
            F.zeroifnull(sum_if(~is_new, "active_customers")).alias(
                "returning_customers"
            ),
            money_sum("revenue").alias("revenue"),
        )
    )


def cohort_retention(
    spark: SparkSession, source: Source, *, months: int = 6
) -> DataFrame:
    """Return retention and revenue for each monthly acquisition cohort by months since first purchase."""
    cohort_size = sum_if(F.col("month_offset") == 0, "active_customers").over(
        Window.partitionBy("cohort_month")
    )
    return (
        _cohort_cells(open_tables(spark, source))
        .where(F.col("month_offset") <= months)
        .select(
            "cohort_month",
            cohort_size.alias("cohort_size"),
            "month_offset",
            "active_customers",
            percent("active_customers", cohort_size).alias("retention_pct"),
            "revenue",
        )
    )


def retention_curve(
    spark: SparkSession, source: Source, *, months: int = 6
) -> DataFrame:
    """Return the pooled retention curve. Each month offset includes only cohorts old enough to have reached it."""
    cell_offset = F.col("cell_offset")
    is_first_month = F.col("cell_offset") == 0
    cohort_age = month_diff(F.max("month").over(Window.partitionBy()), "cohort_month")
    # The offset-0 row holds the cohort size, so replicate it as the denominator for every offset up to the cohort's age.
    offsets = F.sequence(
        cell_offset, F.when(is_first_month, F.col("age")).otherwise(cell_offset)
    )
    return (
        _cohort_cells(open_tables(spark, source))
        .select(
            F.col("month_offset").alias("cell_offset"),
            "active_customers",
            cohort_age.alias("age"),
        )
        .withColumn("month_offset", F.explode(offsets))
        .where(F.col("month_offset") <= months)
        .groupBy("month_offset")
        .agg(
            sum_if(is_first_month, "active_customers").alias("eligible_customers"),
            F.zeroifnull(
                sum_if(cell_offset == F.col("month_offset"), "active_customers")
            ).alias("active_customers"),
        )
        .withColumn("retention_pct", percent("active_customers", "eligible_customers"))
        .orderBy("month_offset")
    )
