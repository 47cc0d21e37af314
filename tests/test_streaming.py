"""Tests for streaming jobs across multiple micro-batches, a restart and a replayed batch."""

from __future__ import annotations

import os
from concurrent.futures import wait
from functools import partial
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException

from tests import one_by_one
from tests.awkward_shop import generate_edge_case_tables
from tests.support import (
    add_file,
    assert_same_rows,
    read_input_rows,
    make_payment,
    collect_rows,
    started_together,
    run_reference_query,
)
from tillbook import Warehouse
from tillbook.registry import find_queries
from tillbook.sources.warehouse import changing
from tillbook.streaming.aggregates import stream_daily_cash

STREAMED_TABLES = {
    "stream_place_orders": ["order_requests"],
    "stream_status_audit": ["status_updates"],
    "stream_order_totals": ["item_changes"],
    "stream_price_history": ["price_changes"],
    "stream_monthly_revenue": ["order_headers"],
    "stream_payment_state": ["order_headers", "payments"],
    "stream_daily_cash": ["payments"],
}


@pytest.fixture(scope="module")
def interrupted(spark, tmp_path_factory):
    """Run each stream over three micro-batches, with a failure and restart right after the second commit.

    Returns a future of ``(result_df, warehouse)`` for each stream name.
    """
    root = tmp_path_factory.mktemp("streams")
    tables = generate_edge_case_tables()
    original_commit = Warehouse.commit

    def fail_after_second_commit(warehouse: Warehouse) -> None:
        original_commit(warehouse)
        if warehouse.commits == 2:
            raise RuntimeError("stopped for the test")

    def run_with_restart(name: str):
        input_dir = str(root / name / "input")
        output_dir = str(root / name / "output")
        job = partial(
            find_queries()[name],
            spark,
            input_dir,
            output_dir=output_dir,
            files_per_batch=1,
        )
        for table, rows in tables.items():
            for batch in (
                (rows[2::3], rows[::3]) if table in STREAMED_TABLES[name] else (rows,)
            ):
                add_file(input_dir, table, batch)
        with pytest.raises(StreamingQueryException, match="stopped for the test"):
            job()
        for table in STREAMED_TABLES[name]:
            add_file(input_dir, table, tables[table][1::3])
        result_df = job()
        warehouse = Warehouse(spark, output_dir)
        assert warehouse.commits == 4
        return result_df, warehouse

    with patch.object(Warehouse, "commit", fail_after_second_commit), started_together(
        run_with_restart, STREAMED_TABLES
    ) as futures:
        wait(futures.values())
    return futures


def test_late_item_changes_do_not_overwrite_newer_changes(interrupted, awkward_dir):
    result_df, warehouse = interrupted["stream_order_totals"].result()
    assert_same_rows(result_df, run_reference_query(awkward_dir, "stream_order_totals"))
    assert_same_rows(
        warehouse.order_items, run_reference_query(awkward_dir, "edited_lines")
    )


def test_stream_never_oversells_or_rejects_fulfillable_orders(interrupted, awkward_dir):
    decisions_df, warehouse = interrupted["stream_place_orders"].result()
    decisions = collect_rows(decisions_df)
    requests = {
        row.request_id: row for row in read_input_rows(awkward_dir, "order_requests")
    }
    customer_ids = {
        row.customer_id for row in read_input_rows(awkward_dir, "customers")
    }
    products = {row.product_id: row for row in read_input_rows(awkward_dir, "products")}
    assert sorted(row.request_id for row in decisions) == sorted(requests)

    remaining_stock = {product_id: row.stock for product_id, row in products.items()}
    rejected_orders = []
    expected_items = []
    for row in decisions:
        request = requests[row.request_id]
        assert row.is_valid == (
            one_by_one.get_reject_reason(request, customer_ids, products) is None
        )
        assert row.placed == (row.order_id is not None)
        if not row.is_valid:
            assert not row.placed and row.total_amount is None
            continue
        requested_items = list(zip(request.product_ids, request.quantities))
        assert row.total_amount == sum(
            quantity * products[product_id].price
            for product_id, quantity in requested_items
        )
        if not row.placed:
            rejected_orders.append(requested_items)
            continue
        for product_id, quantity in requested_items:
            remaining_stock[product_id] -= quantity
            expected_items.append((row.order_id, product_id, quantity))
    assert min(remaining_stock.values()) >= 0
    assert rejected_orders and all(
        any(
            quantity > remaining_stock[product_id]
            for product_id, quantity in requested_items
        )
        for requested_items in rejected_orders
    )

    new_ids = [row.order_id for row in decisions if row.placed]
    existing_ids = [
        row.order_id for row in read_input_rows(awkward_dir, "order_headers")
    ]
    assert len(set(new_ids)) == len(new_ids) and min(new_ids) > max(existing_ids)
    assert_same_rows(
        warehouse.order_headers.select("order_id"),
        [(order_id,) for order_id in existing_ids + new_ids],
    )
    new_items_df = warehouse.order_items.where(
        f"order_item_id > {len(read_input_rows(awkward_dir, 'order_items'))}"
    )
    assert_same_rows(
        new_items_df.select("order_id", "product_id", "quantity"), expected_items
    )
    assert_same_rows(
        warehouse.products.select("product_id", "stock"), list(remaining_stock.items())
    )


def test_stream_processes_backdated_files_and_replays_after_reset(spark, shop, output):
    def run_and_count_attempts() -> int:
        return stream_daily_cash(spark, input_dir, output_dir=output).first().attempts

    input_dir = shop(payments=[make_payment(1, 1)])
    assert run_and_count_attempts() == 1
    add_file(input_dir, "payments", [make_payment(2, 1)])
    os.utime(Path(input_dir, "payments.parquet", "part-001.parquet"), (1e9, 1e9))
    assert run_and_count_attempts() == 2
    with changing(spark, input_dir, output) as warehouse:
        warehouse.start_from(input_dir)
    assert run_and_count_attempts() == 2
