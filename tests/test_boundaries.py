"""Test both sides of every band boundary against hand-computed results."""

from __future__ import annotations

import pytest

from tests.support import (
    make_customer,
    make_order_item,
    order,
    make_product,
    collect_sorted_rows,
)
from tillbook.registry import find_queries

QUERIES = find_queries()


@pytest.fixture
def labels(spark, shop):
    """Return a function that runs a query on the given tables and maps one result column to another."""

    def run_query(
        query_name: str, key_col: str, value_col: str, **tables: list[tuple]
    ) -> dict:
        return dict(
            collect_sorted_rows(
                QUERIES[query_name](spark, shop(**tables)).select(key_col, value_col)
            )
        )

    return run_query


def test_reorder_actions_use_unrounded_weeks_of_cover(labels):
    # At 1,300 units sold in 13 weeks, 100 units of stock is one week of cover.
    actions = {
        0: "STOCKOUT - reorder now",
        399: "REORDER",
        400: "MONITOR",
        1199: "MONITOR",
        1200: "SUFFICIENT",
    }
    result = labels(
        "reorder_alert",
        "product_id",
        "action",
        customers=[make_customer(1)],
        products=[
            *(make_product(stock, stock=stock) for stock in actions),
            make_product(7, stock=0),
        ],
        order_headers=[order(1, day="2026-06-06"), order(2, day="2026-06-05")],
        order_items=[
            *(make_order_item(stock, 1, stock, quantity=1300) for stock in actions),
            make_order_item(7, 2, 7),
        ],
    )
    assert result == actions | {7: "NO RECENT DEMAND"}


def test_discount_band_upper_bounds_are_inclusive(labels):
    discounts = ["0", "0.0001", "0.05", "0.0501", "0.10", "0.1001", "0.15", "0.1501"]
    result = labels(
        "discount_bands",
        "discount_band",
        "units_sold",
        products=[make_product(n) for n in range(len(discounts))],
        order_headers=[order(1)],
        order_items=[
            make_order_item(n, 1, n, quantity=2**n, discount=discount)
            for n, discount in enumerate(discounts)
        ],
    )
    assert result == {
        "0% (full price)": 1,
        "1-5%": 2 + 4,
        "6-10%": 8 + 16,
        "11-15%": 32 + 64,
        "16%+": 128,
    }
