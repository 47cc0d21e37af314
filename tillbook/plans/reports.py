"""Business reports that follow the reporting view definitions, sorted for presentation."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.measures import (
    is_completed,
    line_total,
    orders_and_revenue,
    sum_if,
)
from tillbook.functions.money import money, money_per, money_sum, percent, ratio
from tillbook.plans import facts
from tillbook.schema import ANALYSIS_DATE
from tillbook.sources.scratch import stage
from tillbook.sources.tables import Source
from tillbook.sources.warehouse import open_tables

RECENT_PERIOD = timedelta(days=90)
WEEKS_IN_RECENT_PERIOD = 13
STALE_AFTER = timedelta(days=180)

# Sentinel weeks-of-cover value used to sort products without recent demand in the reorder alert.
COVER_WITHOUT_DEMAND = 9999


def executive_kpis(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row of KPIs: orders, revenue, profit, cancellation and return rates, and net cash."""
    tables = open_tables(spark, source)
    order_count = F.count("*")
    completed_count = F.count_if(is_completed())
    revenue = money_sum("total_amount", where=is_completed())
    profit = money_sum("gross_profit", where=is_completed())
    return facts.with_payments(facts.order_facts(tables), tables).agg(
        order_count.alias("total_orders"),
        completed_count.alias("completed_orders"),
        F.count_distinct("customer_id").alias("buying_customers"),
        revenue.alias("revenue"),
        profit.alias("gross_profit"),
        percent(profit, revenue).alias("gross_margin_pct"),
        money_per(revenue, completed_count).alias("avg_order_value"),
        percent(F.count_if(F.col("status") == "CANCELLED"), order_count, 2).alias(
            "cancellation_rate_pct"
        ),
        percent(F.count_if(F.col("status") == "RETURNED"), order_count, 2).alias(
            "return_rate_pct"
        ),
        money_sum("net_collected").alias("net_cash_collected"),
    )


def category_scorecard(spark: SparkSession, source: Source) -> DataFrame:
    """Return product count, units, revenue, margin and revenue share per category, including those without sales."""
    return (
        facts.product_totals(open_tables(spark, source))
        .groupBy("category")
        .agg(
            F.count("*").alias("products"),
            F.count_if(F.col("units_sold") > 0).alias("products_with_sales"),
            F.sum("units_sold").alias("units_sold"),
            money_sum("revenue").alias("revenue"),
            money_sum("gross_profit").alias("gross_profit"),
        )
        .withColumn("gross_margin_pct", percent("gross_profit", "revenue"))
        .withColumn("revenue_share_pct", facts.share_of_total("revenue"))
        .orderBy(F.desc("revenue"), "category")
    )


def top_products(spark: SparkSession, source: Source, *, limit: int = 15) -> DataFrame:
    """Return the top products by revenue, with their units, buyers, margin and average discount."""

    def get_top_by_revenue(products: DataFrame) -> DataFrame:
        return (
            products.where(F.col("units_sold") > 0)
            .orderBy(F.desc("revenue"), "product_id")
            .limit(limit)
        )

    tables = open_tables(spark, source)
    products = facts.product_facts(tables).drop(
        "price", "cost_price", "stock", "is_active"
    )
    if facts.product_totals in tables.shared:
        # Use the shared totals to find the top products, so only their orders and buyers need counting.
        top_rows = (
            get_top_by_revenue(facts.product_totals(tables))
            .select("product_id")
            .collect()
        )
        products = products.where(
            F.col("product_id").isin([row.product_id for row in top_rows])
        )
    return get_top_by_revenue(products)


def profit_contribution(spark: SparkSession, source: Source) -> DataFrame:
    """Return the revenue and profit shares of each product with sales, to identify low-margin best sellers."""
    products = facts.product_facts(open_tables(spark, source)).where(
        F.col("units_sold") > 0
    )
    products = stage(
        products.select(
            "product_id", "product_name", "category", "revenue", "gross_profit"
        )
    )
    revenue, profit = map(
        F.lit, products.agg(money_sum("revenue"), money_sum("gross_profit")).first()
    )
    return products.withColumns(
        {
            "revenue_share_pct": percent("revenue", revenue, 2),
            "profit_share_pct": percent("gross_profit", profit, 2),
        }
    )


def underperforming_stock(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = ANALYSIS_DATE,
    units_below: int = 25,
) -> DataFrame:
    """Return clearance candidates: products with little or no demand, sorted by inventory value at cost."""
    flag = (
        F.when(F.col("units_sold") == 0, "NEVER SOLD")
        .when(
            F.col("last_sold_on") < as_of - STALE_AFTER, "STALE - no sale in 6 months"
        )
        .otherwise("LOW VELOCITY")
    )
    return (
        facts.product_totals(open_tables(spark, source))
        .where(F.col("units_sold") < units_below)
        .select(
            "product_id",
            "product_name",
            "category",
            "price",
            "stock",
            "is_active",
            "units_sold",
            "revenue",
            "last_sold_on",
            money(F.col("stock") * F.col("cost_price")).alias("capital_tied_up"),
            flag.alias("flag"),
        )
        .orderBy(F.desc("capital_tied_up"), "units_sold", "product_id")
    )


def customer_segments(
    spark: SparkSession, source: Source, *, as_of: date = ANALYSIS_DATE
) -> DataFrame:
    """Aggregate customers and revenue by buyer type: never, one-time, occasional and repeat."""
    return (
        facts.customer_facts_as_of(open_tables(spark, source), as_of)
        .groupBy("buyer_type")
        .agg(
            F.count("*").alias("customers"),
            F.sum("completed_orders").alias("orders"),
            money_sum("lifetime_revenue").alias("revenue"),
            F.sum("days_since_last_order").alias("idle_days"),
        )
        .select(
            "buyer_type",
            "customers",
            facts.share_of_total("customers").alias("pct_of_customers"),
            "orders",
            "revenue",
            facts.share_of_total("revenue").alias("revenue_share_pct"),
            money_per("revenue", "customers").alias("avg_lifetime_value"),
            ratio("idle_days", "customers", 0).alias("avg_days_since_last_order"),
        )
        .orderBy(F.desc("revenue"), "buyer_type")
    )


def top_customers(
    spark: SparkSession, source: Source, *, as_of: date = ANALYSIS_DATE, limit: int = 20
) -> DataFrame:
    """Return the top customers by lifetime revenue, with their recency and buyer type."""
    return (
        facts.customer_facts_as_of(open_tables(spark, source), as_of)
        .where(F.col("completed_orders") > 0)
        .drop("email", "total_orders", "cancelled_orders", "returned_orders")
        .orderBy(F.desc("lifetime_revenue"), "customer_id")
        .limit(limit)
    )


def city_performance(spark: SparkSession, source: Source) -> DataFrame:
    """Return revenue for each city with sales: total, per order and per registered customer, including non-buyers."""
    return (
        facts.customer_facts(open_tables(spark, source))
        .groupBy("state", "city")
        .agg(
            F.count("*").alias("customers"),
            F.sum("completed_orders").alias("orders"),
            money_sum("lifetime_revenue").alias("revenue"),
        )
        .where(F.col("orders") > 0)
        .withColumn("avg_order_value", money_per("revenue", "orders"))
        .withColumn("revenue_per_customer", money_per("revenue", "customers"))
        .orderBy(F.desc("revenue"), "state", "city")
    )


def channel_performance(spark: SparkSession, source: Source) -> DataFrame:
    """Return orders, customers, revenue, margin and revenue share per sales channel."""
    revenue = money_sum("total_amount")
    profit = money_sum("gross_profit")
    return (
        facts.order_facts(open_tables(spark, source))
        .where(is_completed())
        .groupBy("channel")
        .agg(
            F.count("*").alias("orders"),
            F.count_distinct("customer_id").alias("customers"),
            revenue.alias("revenue"),
            money_per(revenue, F.count("*")).alias("avg_order_value"),
            profit.alias("gross_profit"),
            percent(profit, revenue).alias("gross_margin_pct"),
        )
        .withColumn("revenue_share_pct", facts.share_of_total("revenue"))
        .orderBy(F.desc("revenue"), "channel")
    )


def loss_analysis(spark: SparkSession, source: Source) -> DataFrame:
    """Return the value lost to cancellations and returns per category, and its share of the category's order value."""
    tables = open_tables(spark, source)
    is_cancelled = F.col("status") == "CANCELLED"
    is_returned = F.col("status") == "RETURNED"
    lost_value = money_sum("value", where=is_cancelled | is_returned)
    return (
        facts.costed_lines(tables)
        .join(facts.known_orders(tables), "order_id")
        # Only cancelled and returned orders need per-order groups; the rest are partially aggregated before the shuffle.
        .groupBy(
            "category", "status", F.when(is_cancelled | is_returned, F.col("order_id"))
        )
        .agg(money_sum(line_total()).alias("value"))
        .groupBy("category")
        .agg(
            F.count_if(is_cancelled).alias("cancelled_orders"),
            F.count_if(is_returned).alias("returned_orders"),
            money_sum("value", where=is_cancelled).alias("cancelled_value"),
            money_sum("value", where=is_returned).alias("returned_value"),
            lost_value.alias("total_lost_value"),
            percent(lost_value, money_sum("value")).alias("loss_rate_pct"),
        )
        .orderBy(F.desc_nulls_last("total_lost_value"), "category")
    )


def recent_90_days(
    spark: SparkSession, source: Source, *, as_of: date = ANALYSIS_DATE
) -> DataFrame:
    """Aggregate placed, shipped and completed orders dated from 90 days before ``as_of`` onwards."""
    tables = open_tables(spark, source)
    window_start = as_of - RECENT_PERIOD
    is_current = (F.col("order_date") >= window_start) & F.col("status").isin(
        "PLACED", "SHIPPED", "COMPLETED"
    )
    return (
        facts.filtered_order_facts(tables, is_current)
        .agg(
            *orders_and_revenue(),
            F.count_distinct("customer_id").alias("active_customers"),
            money_sum("gross_profit").alias("gross_profit"),
        )
        .select(
            F.lit(window_start).alias("window_start"),
            F.lit(as_of).alias("window_end"),
            "orders",
            "active_customers",
            "revenue",
            money_per("revenue", "orders").alias("avg_order_value"),
            "gross_profit",
        )
    )


def reorder_alert(
    spark: SparkSession, source: Source, *, as_of: date = ANALYSIS_DATE
) -> DataFrame:
    """Return each active product's weeks of stock cover at its recent sales rate, most urgent first."""
    tables = open_tables(spark, source)
    recent_orders = facts.known_orders(tables).where(
        is_completed() & (F.col("order_date") >= as_of - RECENT_PERIOD)
    )
    demand = (
        tables.order_items.join(recent_orders, "order_id", "left_semi")
        .groupBy("product_id")
        .agg(F.sum("quantity").alias("units"))
    )
    units = F.zeroifnull("units")
    stock_weeks = F.col("stock").cast("bigint") * WEEKS_IN_RECENT_PERIOD
    action = (
        F.when(units == 0, "NO RECENT DEMAND")
        .when(F.col("stock") == 0, "STOCKOUT - reorder now")
        .when(stock_weeks < 4 * units, "REORDER")
        .when(stock_weeks < 12 * units, "MONITOR")
        .otherwise("SUFFICIENT")
    )
    cover_sort_key = F.coalesce(
        F.try_divide(stock_weeks, "units_last_90d"), F.lit(COVER_WITHOUT_DEMAND)
    )
    return (
        tables.products.where("is_active")
        .join(demand, "product_id", "left")
        .select(
            "product_id",
            "product_name",
            "category",
            "stock",
            units.alias("units_last_90d"),
            ratio(units, F.lit(WEEKS_IN_RECENT_PERIOD), 2).alias("units_per_week"),
            ratio(stock_weeks, units, 1).alias("weeks_of_cover"),
            action.alias("action"),
        )
        .orderBy(cover_sort_key, "product_name", "product_id")
    )


def stockout_exposure(
    spark: SparkSession, source: Source, *, as_of: date = ANALYSIS_DATE
) -> DataFrame:
    """Return active, out-of-stock products with recent sales, and their share of total revenue."""
    tables = open_tables(spark, source)
    sales = (
        tables.order_items.join(
            facts.filter_known_customers(facts.completed_orders(tables), tables),
            "order_id",
        )
        .groupBy("product_id")
        .agg(
            sum_if(F.col("order_date") >= as_of - RECENT_PERIOD, "quantity").alias(
                "units_last_90d"
            ),
            money_sum(line_total()).alias("revenue"),
        )
    )
    is_exposed = (
        F.col("is_active") & (F.col("stock") == 0) & (F.col("units_last_90d") > 0)
    )
    columns = ("product_id", "product_name", "units_last_90d", "revenue")
    products = stage(
        sales.join(tables.products, "product_id").select(
            *columns, is_exposed.alias("exposed")
        )
    )
    total_revenue, exposed_revenue = products.agg(
        F.sum("revenue"), sum_if(F.col("exposed"), "revenue")
    ).first()
    return products.where("exposed").select(
        *columns,
        percent("revenue", F.lit(total_revenue)).alias("revenue_share_pct"),
        percent(F.lit(exposed_revenue), F.lit(total_revenue)).alias(
            "exposed_share_pct"
        ),
    )
