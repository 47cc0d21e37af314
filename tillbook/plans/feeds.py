"""Validation of the change feeds, and queries computed directly from them.

Feeds are unvalidated, unordered and delivered at least once. Validation deduplicates the messages and adds a
``reject_reason`` column, which is null for accepted messages.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillbook.functions.conditions import is_false_or_null
from tillbook.functions.dates import day_diff, month_start, utc_date
from tillbook.functions.money import money
from tillbook.operators.combine import (
    look_up,
    run_concurrently,
    without_broadcast,
    union_all,
)
from tillbook.operators.latest import latest_per_key
from tillbook.operators.ordered import scan_in_order
from tillbook.schema import (
    FRACTION,
    ORDER_ITEMS,
    ORDER_STATUSES,
    PRICE_HISTORY,
    STATUS_HISTORY,
    STATUS_LOG,
)
from tillbook.sources.scratch import stage
from tillbook.sources.tables import Source, Tables
from tillbook.sources.warehouse import open_tables

# Start of the price history: the earliest date on which the catalogue's stored prices are known to be effective.
PRICES_KNOWN_FROM = date(2024, 1, 1)


def filter_accepted(validated: DataFrame) -> DataFrame:
    """Return the messages that passed validation, without the ``reject_reason`` column."""
    return validated.where(F.isnull("reject_reason")).drop("reject_reason")


def screen_status_updates(updates: DataFrame, tables: Tables) -> DataFrame:
    """Deduplicate status updates, flag unknown orders and invalid statuses, and add ``stored_status``."""
    statuses = tables.order_headers.select(
        "order_id", F.col("status").alias("stored_status")
    )
    reason = F.when(F.isnull("stored_status"), "UNKNOWN_ORDER")
    reason = reason.when(
        is_false_or_null(F.col("new_status").isin(*ORDER_STATUSES)), "BAD_STATUS"
    )
    return (
        updates.join(
            without_broadcast(look_up(statuses, updates, "order_id")),
            "order_id",
            "left",
        )
        .dropDuplicates(["update_id"])
        .withColumn("reject_reason", reason)
    )


def screen_item_changes(changes: DataFrame, tables: Tables) -> DataFrame:
    """Deduplicate and validate order item changes.

    Deletes are always accepted. Inserts and updates must have valid values and reference a known order and product.
    """
    orders, products = run_concurrently(
        changes.sparkSession,
        lambda: look_up(tables.order_headers.select("order_id"), changes, "order_id"),
        lambda: look_up(tables.products.select("product_id"), changes, "product_id"),
    )
    reason = (
        F.when(F.col("change_type") == "DELETE", None)
        .when(
            is_false_or_null(F.col("change_type").isin("INSERT", "UPDATE")),
            "BAD_CHANGE_TYPE",
        )
        .when(F.isnull("order_known"), "UNKNOWN_ORDER")
        .when(F.isnull("product_known"), "UNKNOWN_PRODUCT")
        .when(
            is_false_or_null(F.expr(" AND ".join(ORDER_ITEMS.rules.values()))),
            "BAD_VALUE",
        )
    )
    return (
        changes.dropDuplicates(["item_change_id"])
        .withColumn("discount_pct", F.zeroifnull("discount_pct").cast(FRACTION))
        .join(
            without_broadcast(orders).withColumn("order_known", F.lit(True)),
            "order_id",
            "left",
        )
        .join(
            without_broadcast(products).withColumn("product_known", F.lit(True)),
            "product_id",
            "left",
        )
        .select(*changes.columns, reason.alias("reject_reason"))
    )


def screen_price_changes(changes: DataFrame, tables: Tables) -> DataFrame:
    """Deduplicate and validate price changes, adding ``valid_from`` and the product's name, category and cost.

    A change is accepted if its product is known, its price is positive and not below cost, and it doesn't predate
    ``PRICES_KNOWN_FROM``.
    """
    products = tables.products.select(
        "product_id", "product_name", "category", "cost_price"
    )
    reason = (
        F.when(F.isnull("cost_price"), "UNKNOWN_PRODUCT")
        .when(is_false_or_null(F.col("new_price") > 0), "BAD_PRICE")
        .when(F.col("new_price") < F.col("cost_price"), "BELOW_COST")
        .when(F.col("valid_from") < PRICES_KNOWN_FROM, "BEFORE_HISTORY")
    )
    return (
        changes.join(
            without_broadcast(look_up(products, changes, "product_id")),
            "product_id",
            "left",
        )
        .dropDuplicates(["price_change_id"])
        .withColumn("valid_from", utc_date("changed_at"))
        .withColumn("reject_reason", reason)
    )


def latest_statuses(validated: DataFrame) -> DataFrame:
    """Return the latest accepted update for each order by ``changed_at``, breaking ties by ``update_id``."""
    return latest_per_key(
        filter_accepted(validated), ["order_id"], ["changed_at", "update_id"]
    )


def with_old_status(updates: DataFrame) -> DataFrame:
    """Add ``old_status`` to accepted updates: the previous update's status, or ``stored_status`` for an order's first."""
    sort_keys = [F.unix_micros("changed_at"), F.col("update_id")]
    lagged = scan_in_order(
        updates, sort_keys, key="order_id", previous={"old_status": F.col("new_status")}
    )
    return lagged.withColumn("old_status", F.coalesce("old_status", "stored_status"))


def is_status_change() -> Column:
    """Return a predicate for updates that change the status. Many updates are no-ops that repeat the current one."""
    return F.col("new_status") != F.col("old_status")


def _status_changes(tables: Tables) -> DataFrame:
    """Union the stored status history, if any, with the status changes from unprocessed updates."""
    updates = tables.status_updates
    columns = ["order_id", "changed_at", "update_id", "new_status"]
    if tables.has(STATUS_LOG):
        updates = updates.join(tables.read(STATUS_LOG), "update_id", "left_anti")
    changes = with_old_status(
        stage(filter_accepted(screen_status_updates(updates, tables)))
    ).where(is_status_change())
    history = [tables.read(STATUS_HISTORY)] if tables.has(STATUS_HISTORY) else []
    return union_all(df.select(columns) for df in (changes, *history))


def _price_versions(tables: Tables) -> DataFrame:
    """Return each product's initial price and subsequent price changes.

    Once changes have been merged, the initial price is only available from the price history.
    """
    columns = ["product_id", "valid_from", "changed_at", "price_change_id", "price"]
    changes = filter_accepted(
        screen_price_changes(tables.price_changes, tables)
    ).withColumnRenamed("new_price", "price")
    versions = changes.select(columns)
    products = tables.products
    if tables.has(PRICE_HISTORY):
        history = tables.read(PRICE_HISTORY)
        versions = versions.union(history.select(columns))
        products = products.join(
            history.where("version_no = 1"), "product_id", "left_anti"
        )
    initial_prices = products.select(
        "product_id", "price", F.lit(PRICES_KNOWN_FROM).alias("valid_from")
    )
    return versions.unionByName(initial_prices, allowMissingColumns=True)


def shipping_times(spark: SparkSession, source: Source) -> DataFrame:
    """Return each shipped order's first shipment time, days to ship, next completion time and time in transit."""
    tables = open_tables(spark, source)
    changes = stage(_status_changes(tables))
    sort_key = F.struct("changed_at", "update_id")
    shipments = stage(
        changes.where("new_status = 'SHIPPED'")
        .groupBy("order_id")
        .agg(F.min(sort_key).alias("shipment"))
    )
    completions = (
        changes.where(F.col("new_status") == "COMPLETED")
        .join(shipments, "order_id")
        .where(sort_key > F.col("shipment"))
        .select("order_id", F.col("changed_at").alias("completed_at"))
    )
    transit_micros = F.unix_micros("completed_at") - F.unix_micros("shipped_at")
    return (
        shipments.unionByName(completions, allowMissingColumns=True)
        .groupBy("order_id")
        .agg(
            F.min("shipment.changed_at").alias("shipped_at"),
            F.min("completed_at").alias("completed_at"),
        )
        .join(look_up(tables.order_headers, shipments, "order_id"), "order_id")
        .select(
            "order_id",
            "channel",
            "shipped_at",
            day_diff(utc_date("shipped_at"), "order_date").alias("days_to_ship"),
            "completed_at",
            F.call_function("div", transit_micros, F.lit(1_000_000)).alias(
                "seconds_in_transit"
            ),
        )
    )


def price_as_of(spark: SparkSession, source: Source) -> DataFrame:
    """Return order lines with the list price effective on the order date and its difference from the unit price.

    Lines with an unknown order or product are excluded.

    The range join is binned into an equi-join on product and month. Each price version is exploded into the months
    it overlaps, up to the last order date, so a line has at most 31 candidates however often its product is repriced.
    """
    tables = open_tables(spark, source)
    # Clamp the date so that earlier orders of known products match the initial price. Their list price is nulled below.
    lookup_date = F.greatest("order_date", F.lit(PRICES_KNOWN_FROM))
    next_valid_from = F.lead("valid_from").over(
        Window.partitionBy("product_id").orderBy("valid_from")
    )
    last_order_date = F.lit(
        tables.order_headers.agg(F.max(lookup_date)).first()[0]
    ).cast("date")
    months = F.sequence(
        month_start("valid_from"), month_start("valid_to"), F.expr("INTERVAL 1 MONTH")
    )
    prices = (
        latest_per_key(
            _price_versions(tables),
            ["product_id", "valid_from"],
            ["changed_at", "price_change_id"],
        )
        .withColumn("valid_to", F.least(next_valid_from - 1, last_order_date))
        .where(F.col("valid_from") <= F.col("valid_to"))
        .select(
            F.col("product_id").alias("priced_id"), "price", "valid_from", "valid_to"
        )
        .withColumn("month", F.explode(months))
    )
    join_condition = (
        (F.col("product_id") == F.col("priced_id"))
        & (month_start(lookup_date) == F.col("month"))
        & lookup_date.between(F.col("valid_from"), F.col("valid_to"))
    )
    has_price = F.col("order_date") >= PRICES_KNOWN_FROM
    return (
        tables.order_items.join(tables.order_headers, "order_id")
        .join(prices, join_condition)
        .select(
            "order_item_id",
            "product_id",
            "order_date",
            "unit_price",
            F.when(has_price, F.col("price")).alias("list_price"),
            F.when(has_price, F.col("valid_from")).alias("valid_from"),
        )
        .withColumn("price_gap", money(F.col("unit_price") - F.col("list_price")))
    )
