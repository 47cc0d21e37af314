"""Revenue and margin by category and by discount band.

These queries use the lines of known products in completed orders of any customer. Sums are exact and rounded once at
the end, so they can differ by cents from the reporting views, which sum lines as invoiced.
"""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillbook.functions.dates import month_start
from tillbook.functions.measures import sum_line_discounts, line_cost, sum_line_values
from tillbook.functions.money import (
    BASIS_POINTS,
    money,
    money_or_zero,
    money_sum,
    percent,
    ratio,
)
from tillbook.operators.task_sizes import in_bounded_tasks
from tillbook.plans import facts
from tillbook.sources.tables import Source
from tillbook.sources.warehouse import open_tables

# Maps each band's label to its inclusive upper bound; larger discounts fall into DEEPEST_DISCOUNT_BAND.
DISCOUNT_BANDS = {
    "0% (full price)": Decimal("0"),
    "1-5%": Decimal("0.05"),
    "6-10%": Decimal("0.10"),
    "11-15%": Decimal("0.15"),
}
DEEPEST_DISCOUNT_BAND = "16%+"


def category_revenue(spark: SparkSession, source: Source) -> DataFrame:
    """Return only revenue per category, which allows joining the catalogue once per product rather than per line."""
    sales = facts.product_sales(open_tables(spark, source))
    return sales.groupBy("category").agg(money(F.sum("revenue")).alias("revenue"))


def category_margin(spark: SparkSession, source: Source) -> DataFrame:
    """Return orders, units, revenue, cost of goods and gross margin per category."""
    tables = open_tables(spark, source)
    revenue = sum_line_values()
    cost = money_sum(line_cost())
    lines = facts.filter_completed_lines(facts.catalogued_lines(tables), tables)
    return (
        in_bounded_tasks(lines, tables.order_items.count(), "order_id", "category")
        .groupBy("category")
        .agg(
            F.count_distinct("order_id").alias("orders"),
            F.sum("quantity").alias("units_sold"),
            money(revenue).alias("revenue"),
            money(cost).alias("cost_of_goods"),
            money(revenue - cost).alias("gross_profit"),
            percent(revenue - cost, revenue).alias("gross_margin_pct"),
        )
    )


def category_month_grid(
    spark: SparkSession, source: Source, *, since: date = date(2026, 1, 1)
) -> DataFrame:
    """Return revenue for every category in every month with orders on or after ``since``, zero-filled for charts."""
    tables = open_tables(spark, source)
    month = month_start("order_date").alias("month")
    months = (
        tables.order_headers.where(F.col("order_date") >= since)
        .select(month)
        .distinct()
    )
    month_array = months.agg(F.collect_list("month")).scalar()
    grid = (
        tables.products.select("category")
        .distinct()
        .select(month_array.alias("months"), "category")
    )
    sales = (
        facts.completed_orders(tables)
        .where(F.col("order_date") >= since.replace(day=1))
        .join(tables.order_items, "order_id")
        .join(tables.products, "product_id")
        .groupBy(month, "category")
        .agg(sum_line_values().alias("revenue"))
    )
    return (
        grid.select(F.explode("months").alias("month"), "category")
        .join(sales, ["month", "category"], "left")
        .withColumn("revenue", money_or_zero("revenue"))
    )


def revenue_subtotals(spark: SparkSession, source: Source) -> DataFrame:
    """Roll up orders and revenue by year and category (level 0), by year (level 1) and in total (level 2)."""
    tables = open_tables(spark, source)
    # An order counts in each of its categories but once in a subtotal, so subtotals count only its first category.
    is_first_category = (
        F.row_number().over(Window.partitionBy("order_id").orderBy("category")) == 1
    )
    lines = facts.catalogued_lines(tables).join(
        facts.completed_orders(tables), "order_id"
    )
    details = (
        in_bounded_tasks(lines, tables.order_items.count(), "order_id")
        .groupBy("order_id", F.year("order_date").alias("year"), "category")
        .agg(sum_line_values().alias("revenue"))
        .withColumn("stands_for_order", is_first_category)
        .groupBy("year", "category")
        .agg(
            F.count("*").alias("category_orders"),
            F.count_if("stands_for_order").alias("whole_orders"),
            F.sum("revenue").alias("revenue"),
        )
    )
    # A rollup of empty input has no grand total, so always add a placeholder row that doesn't affect the sums.
    placeholder_df = spark.range(0, 1, 1, 1).select(F.col("id").alias("whole_orders"))
    level = F.col("total_level")
    return (
        details.unionByName(placeholder_df, allowMissingColumns=True)
        .rollup("year", "category")
        .agg(
            (F.grouping("year") + F.grouping("category"))
            .cast("int")
            .alias("total_level"),
            *[
                F.sum(measure).alias(measure)
                for measure in ("category_orders", "whole_orders", "revenue")
            ],
        )
        .where(F.col("year").isNotNull() | (level == 2))
        .select(
            level,
            F.when(level == 2, "ALL YEARS")
            .otherwise(F.col("year").cast("string"))
            .alias("year"),
            F.when(level > 0, "ALL CATEGORIES")
            .otherwise(F.col("category"))
            .alias("category"),
            F.when(level > 0, F.col("whole_orders"))
            .otherwise(F.col("category_orders"))
            .alias("orders"),
            money("revenue").alias("revenue"),
        )
    )


def discount_bands(spark: SparkSession, source: Source) -> DataFrame:
    """Return sales volume, revenue and margin per discount band."""
    tables = open_tables(spark, source)
    bands = [
        F.when(F.col("discount_pct") <= upper_bound, label)
        for label, upper_bound in DISCOUNT_BANDS.items()
    ]
    revenue = sum_line_values()
    return (
        facts.filter_completed_lines(tables.order_items, tables)
        .join(tables.products, "product_id")
        .groupBy(
            F.coalesce(*bands, F.lit(DEEPEST_DISCOUNT_BAND)).alias("discount_band")
        )
        .agg(
            F.count("*").alias("order_lines"),
            F.sum("quantity").alias("units_sold"),
            ratio(F.sum("quantity"), F.count("*"), 2).alias("avg_units_per_line"),
            money(revenue).alias("revenue"),
            money(sum_line_discounts()).alias("discount_given"),
            percent(revenue - money_sum(line_cost()), revenue).alias(
                "gross_margin_pct"
            ),
        )
    )


def discounted_share(spark: SparkSession, source: Source) -> DataFrame:
    """Return revenue from discounted lines, its share of total revenue, and the total discount amount."""
    revenue = F.sum("revenue")
    discounted_revenue = F.zeroifnull(F.sum("discounted_revenue"))
    return facts.product_sales(open_tables(spark, source)).agg(
        money_or_zero(revenue).alias("revenue"),
        money(discounted_revenue).alias("discounted_revenue"),
        percent(discounted_revenue, revenue).alias("discounted_share_pct"),
        money_or_zero(F.sum("discount_given")).alias("discount_given"),
    )


def discount_effect(spark: SparkSession, source: Source) -> DataFrame:
    """Return the least-squares slope of units per line on the discount fraction, per category.

    ``pooled_slope`` also reflects which products get discounted; ``within_product_slope`` controls for product
    fixed effects. Both use integer sums per product, which avoids floating-point cancellation, and a slope is null
    exactly when the discounts have zero variance.
    """
    tables = open_tables(spark, source)
    x = (F.col("discount_pct") * BASIS_POINTS).cast("bigint")
    y = F.col("quantity")
    terms = {"n": F.lit(1), "x": x, "y": y, "xx": x * x, "xy": x * y}
    product_sums = (
        facts.filter_completed_lines(tables.order_items, tables)
        .groupBy("product_id")
        .agg(
            *[
                F.sum(term.cast("decimal(18,0)")).alias(name)
                for name, term in terms.items()
            ]
        )
    )
    pooled_sql = "try_divide(double(sum(n) * sum(xy) - sum(x) * sum(y)), double(sum(n) * sum(xx) - sum(x) * sum(x)))"
    within_product_sql = (
        "try_divide(sum(double(n * xy - x * y) / n), sum(double(n * xx - x * x) / n))"
    )
    return (
        product_sums.join(tables.products, "product_id")
        .groupBy("category")
        .agg(
            F.sum("n").cast("bigint").alias("order_lines"),
            (F.expr(pooled_sql) * BASIS_POINTS).alias("pooled_slope"),
            (F.expr(within_product_sql) * BASIS_POINTS).alias("within_product_slope"),
        )
    )
