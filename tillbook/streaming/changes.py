"""Streaming jobs that apply change feeds using the same merge functions as the batch jobs.

State is stored in the warehouse. Processing a request or a late edit involves many keys and several tables, which
per-key streaming state cannot read or update together.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.money import money
from tillbook.jobs import lines, ordering, prices, statuses
from tillbook.sources.scratch import stage
from tillbook.sources.warehouse import Warehouse
from tillbook.streaming.runner import BatchHandler, read_stream, run_stream


def _merge_feed(
    feed: DataFrame,
    merge_fn: BatchHandler,
    table: str,
    data_dir: str,
    output_dir: str | None,
    every: str | None,
) -> Warehouse:
    def merge_batch(warehouse: Warehouse, batch_df: DataFrame) -> None:
        # Stage the batch: the merge reads it many times and runs in the caller's session with adaptive query execution.
        merge_fn(warehouse, stage(batch_df, reader=warehouse.spark))

    return run_stream(feed, merge_batch, table, data_dir, output_dir, every)


def stream_place_orders(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Place orders as requests arrive, without overselling or placing a request twice.

    Limited stock is allocated to earlier batches first, and within a batch to earlier requests. Returns every request.
    Valid requests include their quoted total, even if stock was insufficient.
    """
    feed = read_stream(spark, data_dir, "order_requests", files_per_batch)
    warehouse = _merge_feed(
        feed, ordering.place_requests, ordering.DECISIONS, data_dir, output_dir, every
    )
    return warehouse.read(ordering.DECISIONS).select(
        "request_id",
        F.col("outcome").isin("PLACED", "OUT_OF_STOCK", "TOO_LARGE").alias("is_valid"),
        (F.col("outcome") == "PLACED").alias("placed"),
        "order_id",
        F.col("quoted_total").alias("total_amount"),
    )


def stream_status_audit(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
    user: str = statuses.JOB_USER,
) -> DataFrame:
    """Apply status updates to orders and their audit history, and return the current state of each updated order."""
    merge_fn = partial(statuses.merge_statuses, user=user)
    feed = read_stream(spark, data_dir, "status_updates", files_per_batch)
    warehouse = _merge_feed(
        feed, merge_fn, statuses.PROGRESS, data_dir, output_dir, every
    )
    return warehouse.read(statuses.PROGRESS).drop(
        "opening_status", "earlier_changes", "opened_at"
    )


def stream_order_totals(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Apply line item changes as they arrive and recompute the totals of the affected orders.

    Returns every order's total and whether a change affected it. A total that overflows the order header's column is
    returned and quarantined without failing the stream.
    """
    feed = read_stream(spark, data_dir, "item_changes", files_per_batch)
    warehouse = _merge_feed(
        feed,
        lines.merge_lines_and_totals,
        lines.REFRESHED_TOTALS,
        data_dir,
        output_dir,
        every,
    )
    is_affected = F.isnotnull("line_count")
    total = F.when(is_affected, F.col("new_total")).otherwise(money("total_amount"))
    orders = warehouse.order_headers.join(
        warehouse.read(lines.REFRESHED_TOTALS), "order_id", "left"
    )
    return orders.select(
        "order_id", is_affected.alias("touched"), total.alias("total_amount")
    )


def stream_price_history(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Apply price changes to the catalogue and price history, and return each product's current and previous price."""
    feed = read_stream(spark, data_dir, "price_changes", files_per_batch)
    warehouse = _merge_feed(
        feed, prices.merge_price_changes, prices.HISTORY, data_dir, output_dir, every
    )
    current_prices = warehouse.read(prices.HISTORY).where("is_current")
    previous_prices = warehouse.read(prices.HISTORY).select(
        "product_id",
        (F.col("version_no") + 1).alias("version_no"),
        F.col("price").alias("previous_price"),
    )
    return current_prices.join(
        previous_prices, ["product_id", "version_no"], "left"
    ).select(
        "product_id",
        F.col("version_no").alias("versions"),
        "price",
        "valid_from",
        "previous_price",
    )
