"""Market-basket analysis. A basket is the known products that share an ``order_id``, regardless of order status."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.money import percent
from tillbook.operators.components import connected_components
from tillbook.operators.itemsets import Baskets
from tillbook.operators.latest import latest_per_key
from tillbook.plans import facts
from tillbook.sources.scratch import stage
from tillbook.sources.tables import Source, Tables
from tillbook.sources.warehouse import open_tables


def _support_counts(tables: Tables) -> DataFrame:
    """Count the baskets containing each known product, omitting products that were never ordered."""
    counts = tables.order_items.groupBy("product_id").agg(
        F.count_distinct("order_id").alias("support")
    )
    return stage(counts.join(tables.products, "product_id", "left_semi"))


def _rank_by_ascending_support(supports: DataFrame) -> DataFrame:
    """Rank products so that the less frequent one in a pair is the anchor, which avoids skew from best sellers."""
    return supports.select(
        "product_id", F.struct("support", "product_id").alias("rank")
    )


def bought_together(
    spark: SparkSession, source: Source, *, min_count: int = 4
) -> DataFrame:
    """Return the product pairs whose lines co-occur in an order at least ``min_count`` times."""
    tables = open_tables(spark, source)
    line_counts = tables.order_items.groupBy("product_id").agg(
        F.count("*").alias("support")
    )
    ranks = _rank_by_ascending_support(
        line_counts.join(tables.products, "product_id", "left_semi")
    )
    product_names = tables.products.select("product_id", "product_name")
    return (
        Baskets(tables.order_items, ranks, min_count, count_repeats=True)
        .frequent_pairs()
        .select(
            F.least("anchor", "partner").alias("product_a_id"),
            F.greatest("anchor", "partner").alias("product_b_id"),
            F.col("together").alias("times_bought_together"),
        )
        .join(product_names.toDF("product_a_id", "product_a"), "product_a_id")
        .join(product_names.toDF("product_b_id", "product_b"), "product_b_id")
        .select(
            "product_a_id",
            "product_b_id",
            "product_a",
            "product_b",
            "times_bought_together",
        )
    )


def attach_offers(
    spark: SparkSession,
    source: Source,
    *,
    category: str = "Electronics",
    min_orders: int = 4,
) -> DataFrame:
    """Return the add-on most often bought with each active product in ``category``.

    An add-on is active, in stock, from another category, and has a higher margin.
    """
    tables = open_tables(spark, source)
    is_anchor = F.col("category") == category
    products = tables.products.where(
        F.col("is_active") & (F.col("price") > 0) & (is_anchor | (F.col("stock") > 0))
    )
    ranks = products.select(
        "product_id", F.when(is_anchor, 0).otherwise(1).alias("rank")
    )
    prices = products.select("product_id", "price", "cost_price")
    candidates = (
        Baskets(tables.order_items, ranks, min_orders)
        .frequent_pairs()
        .join(prices.toDF("anchor", "anchor_price", "anchor_cost"), "anchor")
        .join(prices.toDF("partner", "price", "cost"), "partner")
        .where(
            F.col("cost") * F.col("anchor_price")
            < F.col("anchor_cost") * F.col("price")
        )
        .select(
            F.col("anchor").alias("product_id"),
            F.col("partner").alias("offer_id"),
            F.col("together").alias("times_bought_together"),
            percent(F.col("price") - F.col("cost"), "price").alias("offer_margin_pct"),
            F.bitwise_not("partner").alias("smallest_id_last"),
        )
    )
    top_offers = latest_per_key(
        candidates, ["product_id"], ["times_bought_together", "smallest_id_last"]
    )
    return top_offers.drop("smallest_id_last")


def product_bundles(
    spark: SparkSession, source: Source, *, max_products: int = 4, min_orders: int = 4
) -> DataFrame:
    """Return frequent product itemsets, each with its lift over independent purchases."""
    tables = open_tables(spark, source)
    supports = _support_counts(tables).where(F.col("support") >= min_orders)
    basket_count = facts.catalogued_lines(tables).select("order_id").distinct().count()
    lift = F.aggregate(
        F.sort_array("shares"),
        F.col("orders") / basket_count,
        lambda acc, share: acc / share,
    )
    return (
        Baskets(tables.order_items, _rank_by_ascending_support(supports), min_orders)
        .frequent_sets(max_products)
        .select(
            F.array_join(F.sort_array("members").cast("array<string>"), ",").alias(
                "bundle"
            ),
            F.explode("members").alias("product_id"),
            "orders",
        )
        .join(supports, "product_id")
        .groupBy("bundle", "orders")
        .agg(
            F.count("*").alias("products"),
            F.collect_list(F.col("support") / basket_count).alias("shares"),
        )
        .select("bundle", "products", "orders", lift.alias("lift"))
    )


def product_affinity_groups(
    spark: SparkSession,
    source: Source,
    *,
    min_orders: int = 4,
    min_share: Decimal = Decimal("0.05"),
) -> DataFrame:
    """Group products into the connected components of the co-purchase graph.

    Two products have an edge if they co-occur in at least ``min_orders`` baskets and ``min_share`` of each one's
    baskets. A group's id is its smallest product id; a product without edges forms a singleton group.
    """
    tables = open_tables(spark, source)
    supports = _support_counts(tables).where(F.col("support") >= min_orders)
    # The partner's support is at least the anchor's, so only the partner needs checking against min_share.
    edges = (
        Baskets(tables.order_items, _rank_by_ascending_support(supports), min_orders)
        .frequent_pairs()
        .join(supports.withColumnRenamed("product_id", "partner"), "partner")
        .where(F.col("together") >= F.col("support") * min_share)
        .select("anchor", "partner")
    )
    components = connected_components(edges).withColumnRenamed("node", "product_id")
    return tables.products.join(components, "product_id", "left").select(
        "product_id",
        F.coalesce("component", "product_id").alias("group_id"),
        F.coalesce("size", F.lit(1)).alias("group_size"),
    )
