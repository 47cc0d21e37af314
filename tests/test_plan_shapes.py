"""Tests for the physical plan properties that queries depend on at scale."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from tests.support import executed_plan
from tillbook import Tables, Warehouse
from tillbook.operators.ordered import MAX_SLICES, scan_in_order
from tillbook.plans import feeds
from tillbook.registry import find_queries
from tillbook.session import SKEW_JOIN_CONFIG

QUERIES = find_queries()


@pytest.fixture
def plan_of(spark, sample_dir, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    return lambda name: executed_plan(QUERIES[name](spark, sample_dir))


@pytest.mark.parametrize(
    ("name", "pushed"),
    [
        ("orders_in_year", "GreaterThanOrEqual(order_date,2026-01-01)"),
        ("revenue_between", "LessThanOrEqual(order_date,2026-08-31)"),
        ("recent_90_days", "GreaterThanOrEqual(order_date,2026-06-06)"),
        ("unusually_large_orders", "GreaterThan(total_amount,"),
        (
            "cancelled_or_on_date",
            "Or(EqualTo(status,CANCELLED),EqualTo(order_date,2026-08-15))",
        ),
    ],
)
def test_filters_are_pushed_down_to_scan(plan_of, name, pushed):
    assert pushed in plan_of(name)


def test_order_readback_pushes_down_order_id_filter_to_all_order_tables(
    spark, awkward_dir, configure
):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    plan = executed_plan(
        QUERIES["order_readback"](spark, awkward_dir).where("order_id = 5")
    )
    scans = [
        scan for scan in plan.splitlines() if "FileScan" in scan and "order_id:" in scan
    ]
    assert len(scans) >= 3 and all("EqualTo(order_id,5)" in scan for scan in scans)


def test_unused_measures_are_pruned(plan_of):
    plan = plan_of("underperforming_stock")
    assert "distinct" not in plan and "Window" not in plan and "email" not in plan


def test_short_date_range_filters_order_items_before_product_join(spark, sample_dir):
    plan = (
        QUERIES["recent_90_days"](spark, sample_dir)
        ._jdf.queryExecution()
        .optimizedPlan()
        .toString()
    )
    assert re.search(
        r"Join Inner, \(product_id.*Join LeftSemi, \(order_id", plan, re.DOTALL
    )


def test_price_as_of_joins_order_items_only_twice(plan_of, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert (
        len(re.findall(r"Project \[order_item_id.*\n.*Join", plan_of("price_as_of")))
        == 2
    )


@pytest.mark.parametrize(
    "name", ["category_month_grid", "price_as_of", "bought_together"]
)
def test_no_cartesian_or_nested_loop_joins(plan_of, name):
    assert not re.search("CartesianProduct|NestedLoop", plan_of(name))


def test_scan_in_order_supports_max_slices(spark):
    numbered_df = scan_in_order(
        spark.range(100_000),
        [-F.col("id")],
        running={"place": F.lit(1)},
        slices=MAX_SLICES,
    )
    assert numbered_df.where("place + id <> 100000").count() == 0


def test_skew_join_applies_to_products_and_customers_when_broadcast_is_disabled(
    spark, configure
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        }
    )
    df = spark.range(0, 60_000, 1, 8)
    skewed_key = "if(id % 3 = 0, 0, id)"
    amount = "CAST(abs(hash(id)) / 100 AS DECIMAL(12, 2))"
    tables = {
        "customers": df.selectExpr("id AS customer_id"),
        "products": df.selectExpr("id AS product_id", f"{amount} AS cost_price"),
        "order_items": df.selectExpr(
            "id AS order_id", f"{skewed_key} AS product_id", "int(id % 99) AS quantity"
        ),
        "order_headers": df.selectExpr(
            "id AS order_id",
            f"{skewed_key} AS customer_id",
            "'COMPLETED' AS status",
            f"{amount} AS total_amount",
        ).withColumn("channel", F.lit("WEB")),
    }
    plan = executed_plan(QUERIES["channel_performance"](spark, Tables(tables.get)))
    assert set(re.findall(r"Join\(skew=true\) \[(\w+)#", plan)) == {
        "customer_id",
        "product_id",
    }


@pytest.fixture
def plain_session(spark):
    """Return a session without the library's config, with auto-broadcast disabled and a 16 KB skew threshold."""
    session = spark.newSession()
    assert all(
        session.conf.get(config_key, None) is None for config_key in SKEW_JOIN_CONFIG
    )
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "16k"
    )
    return session


def skewed_shop(spark) -> Tables:
    """Build tables with skewed join keys.

    One order and one product each have a third of the order items, and one customer has a third of the orders.
    """
    df = spark.range(0, 60_000, 1, 8)
    amount = "CAST(abs(hash(id)) / 1000 AS DECIMAL(12, 2))"
    tables = {
        "customers": df.selectExpr("id AS customer_id"),
        "products": df.selectExpr(
            "id AS product_id",
            "'Kite' AS product_name",
            "'Toys' AS category",
            f"{amount} AS price",
            f"{amount} AS cost_price",
            "1 AS stock",
            "true AS is_active",
        ),
        "order_items": df.selectExpr(
            "if(id % 3 = 1, 1, id) AS order_id",
            "if(id % 3 = 2, 2, id) AS product_id",
            "int(id % 99) AS quantity",
            f"{amount} AS unit_price",
            "CAST(0 AS DECIMAL(5, 4)) AS discount_pct",
        ),
        "order_headers": df.selectExpr(
            "id AS order_id",
            "if(id % 3 = 0, 0, id) AS customer_id",
            "date_add(DATE '2024-01-01', pmod(hash(id), 700)) AS order_date",
            "'COMPLETED' AS status",
        ),
    }
    return Tables(tables.get)


@pytest.mark.parametrize(
    ("name", "keys"),
    [
        ("revenue_subtotals", {"product_id", "order_id"}),
        ("category_margin", {"product_id", "order_id"}),
        ("cross_sell_recommendations", {"product_id"}),
    ],
)
def test_skew_join_applies_in_session_without_library_config(plain_session, name, keys):
    plan = executed_plan(QUERIES[name](plain_session, skewed_shop(plain_session)))
    assert set(re.findall(r"Join\(skew=true\) \[(\w+)#", plan)) >= keys


def test_explicit_skew_join_config_is_not_overridden(plain_session):
    (config_key,) = SKEW_JOIN_CONFIG
    plain_session.conf.set(config_key, "false")
    QUERIES["category_margin"](plain_session, skewed_shop(plain_session))
    assert plain_session.conf.get(config_key) == "false"


@pytest.mark.parametrize("feed", ["status_updates", "item_changes", "price_changes"])
def test_feed_lookups_are_not_broadcast(spark, awkward_dir, feed):
    tables = Warehouse(spark, awkward_dir)
    validated_df = getattr(feeds, f"screen_{feed}")(tables.read(feed), tables)
    assert "Broadcast" not in executed_plan(validated_df)
