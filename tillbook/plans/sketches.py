"""Approximate dashboard metrics from fixed-size sketches, with one scan and no per-customer or per-order shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.dates import month_start
from tillbook.plans import facts
from tillbook.sources.tables import Source
from tillbook.sources.warehouse import open_tables


def approx_active_customers(
    spark: SparkSession, source: Source, *, precision: int = 14
) -> DataFrame:
    """Estimate distinct buyers by month and channel, with all subtotals.

    Each group gets a HyperLogLog sketch of ``2 ** precision`` registers, whose standard error is 0.8% by default.
    Subtotals merge these sketches instead of rescanning the orders.
    """
    sketches = (
        facts.completed_orders(open_tables(spark, source))
        .groupBy(month_start("order_date").alias("month"), "channel")
        .agg(
            F.count("*").alias("orders"),
            F.hll_sketch_agg("customer_id", precision).alias("sketch"),
        )
    )
    # A cube over empty input has no grand total, so always add a placeholder row with zero orders.
    placeholder = spark.range(0, 1, 1, 1).select(F.col("id").alias("orders"))
    return (
        sketches.unionByName(placeholder, allowMissingColumns=True)
        .cube("month", "channel")
        .agg(
            (F.grouping("month") + F.grouping("channel") == 2).alias("is_grand_total"),
            F.sum("orders").alias("orders"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("customers"),
        )
        .where((F.col("orders") > 0) | F.col("is_grand_total"))
        .select(
            F.coalesce(F.date_format("month", "yyyy-MM"), F.lit("ALL")).alias(
                "order_month"
            ),
            F.coalesce("channel", F.lit("ALL")).alias("channel"),
            "orders",
            "customers",
        )
    )


def approx_order_value_percentiles(
    spark: SparkSession,
    source: Source,
    *,
    percentiles: Sequence[int] = (25, 50, 75, 90, 99),
    accuracy: int = 2000,
) -> DataFrame:
    """Estimate monthly order value percentiles, to show whether typical or only large orders are shrinking.

    Each value is an actual order total, with a relative rank error of at most ``1 / accuracy`` within its month.
    """
    quantiles = F.percentile_approx(
        "total_amount", [percentile / 100 for percentile in percentiles], accuracy
    )
    return (
        facts.completed_orders(open_tables(spark, source))
        .groupBy(month_start("order_date").alias("order_month"))
        .agg(
            F.count("*").alias("orders"),
            F.map_from_arrays(F.lit(list(percentiles)), quantiles).alias("found"),
        )
        .select("*", F.explode("found").alias("percentile", "order_value"))
        .select("order_month", "percentile", "orders", "order_value")
    )
