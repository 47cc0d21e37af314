"""Joins and aggregates shared by the queries, at line, order, product and customer grain."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date
from functools import wraps

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.dates import days_since, month_start
from tillbook.functions.measures import (
    sum_line_discounts,
    is_completed,
    line_cost,
    line_profit,
    line_total,
    orders_and_revenue,
    payment_outcome,
    payment_totals,
    sum_line_values,
)
from tillbook.functions.money import money, money_or_zero, money_per, money_sum, percent
from tillbook.sources.tables import Tables


def _reuse_if_shared(
    build: Callable[[Tables], DataFrame],
) -> Callable[[Tables], DataFrame]:
    """Decorate a fact builder to reuse its DataFrame from ``Tables.shared`` when present."""

    @wraps(build)
    def wrapper(tables: Tables) -> DataFrame:
        return tables.shared[wrapper] if wrapper in tables.shared else build(tables)

    return wrapper


def share_of_total(column: str, scale: int = 1) -> Column:
    """Return each row's percentage of the column total. Uses an unpartitioned window, so only for small results."""
    return percent(column, F.sum(column).over(Window.partitionBy()), scale)


def completed_orders(tables: Tables) -> DataFrame:
    """Return the headers of completed orders, which count as revenue."""
    return tables.order_headers.where(is_completed())


def filter_tables_by_orders(orders: DataFrame, tables: Tables) -> Tables:
    """Restrict the tables to ``orders`` and their lines and payments, so downstream joins and sums skip the rest."""

    def read_table(name: str) -> DataFrame:
        if name in ("order_items", "payments"):
            return tables.read(name).join(orders, "order_id", "left_semi")
        return orders if name == "order_headers" else tables.read(name)

    return Tables(read_table)


def filter_known_customers(df: DataFrame, tables: Tables) -> DataFrame:
    """Keep the rows whose ``customer_id`` exists in the customers table."""
    return df.join(tables.customers, "customer_id", "left_semi")


@_reuse_if_shared
def known_orders(tables: Tables) -> DataFrame:
    """Return the order headers of known customers."""
    return filter_known_customers(tables.order_headers, tables)


def with_customer(orders: DataFrame, tables: Tables) -> DataFrame:
    """Add ``customer_name``, ``city`` and ``state``, dropping orders of unknown customers."""
    customers = tables.customers.select(
        "customer_id", F.col("name").alias("customer_name"), "city", "state"
    )
    return orders.join(customers, "customer_id")


def catalogued_lines(tables: Tables) -> DataFrame:
    """Join order lines to products, dropping lines of unknown products.

    Per-product totals apply this join first rather than last. Spark tends not to split a best seller's skewed join
    partition when the next step groups by product, but does when that step is keyed by order.
    """
    return tables.order_items.join(tables.products, "product_id")


@_reuse_if_shared
def costed_lines(tables: Tables) -> DataFrame:
    """Prune ``catalogued_lines`` to the columns needed for totals: line amounts and product category and cost."""
    return catalogued_lines(tables).drop(
        "order_item_id", "product_name", "price", "stock", "is_active"
    )


@_reuse_if_shared
def payment_amounts(tables: Tables) -> DataFrame:
    """Select the payment columns needed to compute ``payment_totals`` per order."""
    return tables.payments.select("order_id", "amount", "payment_status")


def filter_completed_lines(lines: DataFrame, tables: Tables) -> DataFrame:
    """Keep the lines of completed orders, which count as revenue."""
    return lines.join(completed_orders(tables), "order_id", "left_semi")


def with_line_costs(orders: DataFrame, tables: Tables) -> DataFrame:
    """Add line count, units, cost and gross profit using the lines of known products, dropping orders with none."""
    order_costs = (
        costed_lines(tables)
        .groupBy("order_id")
        .agg(
            F.count("*").alias("line_count"),
            F.sum("quantity").alias("units"),
            money_sum(line_cost()).alias("cost"),
        )
    )
    return orders.join(order_costs, "order_id").withColumn(
        "gross_profit", money(F.col("total_amount") - F.col("cost"))
    )


def with_payments(orders: DataFrame, tables: Tables) -> DataFrame:
    """Add the ``payment_outcome`` columns. Payments are aggregated per order first to avoid join fan-out."""
    payments = payment_amounts(tables).groupBy("order_id").agg(*payment_totals())
    return orders.join(payments, "order_id", "left").select(
        *orders.columns, *payment_outcome()
    )


@_reuse_if_shared
def order_facts(tables: Tables) -> DataFrame:
    """Return one row per order that has a known customer and a line with a known product."""
    return with_line_costs(known_orders(tables), tables)


def filtered_order_facts(tables: Tables, condition: Column) -> DataFrame:
    """Return ``order_facts`` for the headers matching ``condition``, without computing facts for other orders."""
    if order_facts in tables.shared:
        return order_facts(tables).where(condition)
    return order_facts(
        filter_tables_by_orders(tables.order_headers.where(condition), tables)
    )


def product_facts(tables: Tables) -> DataFrame:
    """Return one row per product with its completed sales to known customers, summed from rounded lines."""
    # A second distinct count would make Spark duplicate every line, so count each order's first line per product.
    line_number = F.row_number().over(
        Window.partitionBy("order_id", "product_id").orderBy("quantity")
    )
    sales = (
        costed_lines(tables)
        .join(known_orders(tables).where(is_completed()), "order_id")
        .withColumn("place_in_order", line_number)
        .groupBy("product_id")
        .agg(
            F.sum("quantity").alias("units_sold"),
            F.count_if(F.col("place_in_order") == 1).alias("orders"),
            F.count_distinct("customer_id").alias("distinct_buyers"),
            money_sum(line_total()).alias("revenue"),
            money_sum(line_profit()).alias("gross_profit"),
            percent(F.sum("discount_pct"), F.count("*")).alias("avg_discount_pct"),
            F.max("order_date").alias("last_sold_on"),
        )
    )
    products = tables.products
    return products.join(sales, "product_id", "left").select(
        *products.columns,
        *[
            F.zeroifnull(column).alias(column)
            for column in ("units_sold", "orders", "distinct_buyers")
        ],
        money_or_zero("revenue").alias("revenue"),
        money_or_zero("gross_profit").alias("gross_profit"),
        percent("gross_profit", "revenue").alias("gross_margin_pct"),
        F.zeroifnull("avg_discount_pct").alias("avg_discount_pct"),
        "last_sold_on",
    )


@_reuse_if_shared
def product_totals(tables: Tables) -> DataFrame:
    """Return ``product_facts`` without the two distinct counts, which require shuffling nearly every line."""
    return product_facts(tables).drop("orders", "distinct_buyers")


@_reuse_if_shared
def customer_facts(tables: Tables) -> DataFrame:
    """Return one row per customer, aggregating their orders that have a line with a known product."""
    completed_order_date = F.when(is_completed(), F.col("order_date"))
    # The final join drops unknown customers, so either source of orders gives the same result.
    orders = tables.shared.get(known_orders, tables.order_headers)
    order_stats = (
        orders.join(
            costed_lines(tables).select("order_id").distinct(), "order_id", "left_semi"
        )
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("total_orders"),
            F.count_if(is_completed()).alias("completed_orders"),
            F.count_if(F.col("status") == "CANCELLED").alias("cancelled_orders"),
            F.count_if(F.col("status") == "RETURNED").alias("returned_orders"),
            money_sum("total_amount", where=is_completed()).alias("revenue"),
            F.min(completed_order_date).alias("first_order_date"),
            F.max(completed_order_date).alias("last_order_date"),
        )
    )
    count_cols = (
        "total_orders",
        "completed_orders",
        "cancelled_orders",
        "returned_orders",
    )
    purchase_count = F.zeroifnull("completed_orders")
    buyer_type = (
        F.when(purchase_count == 0, "NEVER_PURCHASED")
        .when(purchase_count == 1, "ONE_TIME")
        .when(purchase_count <= 4, "OCCASIONAL")
        .otherwise("REPEAT")
    )
    return tables.customers.join(order_stats, "customer_id", "left").select(
        "customer_id",
        "name",
        "email",
        "city",
        "state",
        "signup_date",
        *[F.zeroifnull(column).alias(column) for column in count_cols],
        money_or_zero("revenue").alias("lifetime_revenue"),
        money_or_zero(money_per("revenue", purchase_count)).alias("avg_order_value"),
        "first_order_date",
        "last_order_date",
        buyer_type.alias("buyer_type"),
    )


def customer_facts_as_of(tables: Tables, as_of: date) -> DataFrame:
    """Return ``customer_facts`` with the days since each customer's last completed order."""
    customers = customer_facts(tables)
    recency = days_since("last_order_date", as_of).alias("days_since_last_order")
    return customers.select(
        *customers.drop("buyer_type").columns, recency, "buyer_type"
    )


def product_sales(tables: Tables) -> DataFrame:
    """Return unrounded sales totals for each known product that appears in a completed order of any customer."""
    sales = (
        filter_completed_lines(tables.order_items, tables)
        .groupBy("product_id")
        .agg(
            F.sum("quantity").alias("units_sold"),
            sum_line_values().alias("revenue"),
            sum_line_values(where=F.col("discount_pct") > 0).alias(
                "discounted_revenue"
            ),
            sum_line_discounts().alias("discount_given"),
        )
    )
    return sales.join(tables.products, "product_id")


def customer_purchases(tables: Tables) -> DataFrame:
    """Aggregate completed orders per ``customer_id``, including unknown customers. Reads only the order headers."""
    return (
        completed_orders(tables)
        .groupBy("customer_id")
        .agg(
            *orders_and_revenue(),
            F.max("total_amount").alias("biggest_order"),
            F.min("order_date").alias("first_order_date"),
            F.max("order_date").alias("last_order_date"),
        )
    )


def monthly_revenue(orders: DataFrame) -> DataFrame:
    """Aggregate order headers into the dashboard summary: completed orders, buyers and revenue per month."""
    return (
        orders.where(is_completed())
        .groupBy(month_start("order_date").alias("order_month"))
        .agg(*orders_and_revenue(), F.count_distinct("customer_id").alias("customers"))
        .select("order_month", "orders", "customers", "revenue")
        .withColumn("avg_order_value", money_per("revenue", "orders"))
    )


def line_sums(lines: DataFrame) -> DataFrame:
    """Return ``line_count`` and ``line_sum`` per ``order_id``. The stored order total should equal ``line_sum``."""
    return lines.groupBy("order_id").agg(
        F.count("*").alias("line_count"), money_sum(line_total()).alias("line_sum")
    )
