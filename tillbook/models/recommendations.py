"""Cross-sell recommendations based on products that are frequently bought together."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillbook.operators.combine import run_concurrently
from tillbook.operators.itemsets import Baskets
from tillbook.operators.ranking import number_rows
from tillbook.operators.task_sizes import in_bounded_tasks
from tillbook.plans import facts
from tillbook.sources.scratch import stage
from tillbook.sources.tables import Source
from tillbook.sources.warehouse import open_tables

# Pseudo-count added to each product's order count to shrink the confidence of rules from low-support products.
SHRINKAGE_ORDERS = 10


def cross_sell_recommendations(
    spark: SparkSession,
    source: Source,
    *,
    cutoff: date = date(2026, 6, 6),
    top_k: int = 5,
    min_shared_orders: int = 4,
    min_confidence: float = 0.05,
) -> DataFrame:
    """Rank the active products that each customer hasn't bought, training only on purchases before ``cutoff``.

    A product's score is its prior probability of appearing in an order, plus its mean rule confidence over the
    customer's purchased products. The list is padded with best sellers, so it has fewer than ``top_k`` entries only
    if the catalogue has too few eligible products.

    The model is a set of association rules mined from all purchases. A rule A -> B is kept if the products co-occur
    in at least ``min_shared_orders`` orders and its confidence is at least ``min_confidence``.
    """
    tables = open_tables(spark, source)
    orders = facts.filter_known_customers(
        facts.completed_orders(tables).where(F.col("order_date") < cutoff), tables
    )
    purchases = facts.catalogued_lines(tables).join(orders, "order_id")
    purchases = stage(purchases.select("order_id", "customer_id", "product_id"))
    (popularity, neighbours), customer_products = run_concurrently(
        spark,
        lambda: _fit_model(
            purchases, tables.products, min_shared_orders, min_confidence
        ),
        lambda: stage(purchases.select("customer_id", "product_id").distinct()),
    )
    return _recommend(customer_products, popularity, neighbours, top_k)


def _fit_model(
    purchases: DataFrame,
    catalogue: DataFrame,
    min_shared_orders: int,
    min_confidence: float,
) -> list[DataFrame]:
    """Compute the popularity ranking and each product's neighbours."""
    sales = purchases.groupBy("product_id").agg(
        F.count("*").alias("support"), F.count_distinct("customer_id").alias("buyers")
    )
    products = stage(
        catalogue.select("product_id", "is_active")
        .join(sales, "product_id", "left")
        .fillna(0)
    )
    return run_concurrently(
        purchases.sparkSession,
        lambda: stage(_rank_by_popularity(purchases, products)),
        lambda: stage(
            _find_neighbours(purchases, products, min_shared_orders, min_confidence)
        ),
    )


def _recommend(
    customer_products: DataFrame,
    popularity: DataFrame,
    neighbours: DataFrame,
    top_k: int,
) -> DataFrame:
    product_counts = stage(
        customer_products.groupBy("customer_id").agg(
            F.count("*").alias("products_owned")
        )
    )
    history = customer_products.join(product_counts, "customer_id")
    rule_candidates = history.join(neighbours, "product_id").select(
        "customer_id",
        F.col("neighbour").alias("product_id"),
        F.expr("affinity div products_owned").alias("affinity"),
    )
    candidates = rule_candidates.unionByName(
        _best_seller_candidates(history, product_counts, popularity, top_k),
        allowMissingColumns=True,
    )
    candidates = candidates.unionByName(
        customer_products.withColumn("owned", F.lit(True)), allowMissingColumns=True
    )
    # Each rule generates one candidate row per buyer of its antecedent product.
    rule_candidate_count = neighbours.agg(F.zeroifnull(F.sum("buyers"))).first()[0]
    row_count = (
        rule_candidate_count
        + top_k * product_counts.count()
        + customer_products.count()
    )
    score_window = Window.partitionBy("customer_id").orderBy(
        F.desc(F.col("affinity") + F.col("prior")), "product_id"
    )
    return (
        in_bounded_tasks(candidates, row_count, "customer_id", "product_id")
        .groupBy("customer_id", "product_id")
        .agg(
            F.zeroifnull(F.sum("affinity")).alias("affinity"),
            F.max("owned").alias("owned"),
        )
        .where(F.isnull("owned"))
        .join(popularity, "product_id")
        .select(
            "customer_id", F.row_number().over(score_window).alias("rank"), "product_id"
        )
        .where(F.col("rank") <= top_k)
    )


def _scaled_probability(successes: Column, trials: Column) -> Column:
    """Return a probability in integer parts per trillion, so that sums and ties don't depend on row order."""
    return F.floor(successes / trials * 1e12)


def _rank_by_popularity(purchases: DataFrame, products: DataFrame) -> DataFrame:
    """Rank active products by buyer count, with the probability of appearing in an order as ``prior``."""
    order_count = max(purchases.select("order_id").distinct().count(), 1)
    ranked = number_rows(
        products.where("is_active"),
        "chart_place",
        [-F.col("buyers"), F.col("product_id")],
    )
    return ranked.select(
        "product_id",
        "chart_place",
        _scaled_probability(F.col("support"), F.lit(order_count)).alias("prior"),
    )


def _find_neighbours(
    purchases: DataFrame,
    products: DataFrame,
    min_shared_orders: int,
    min_confidence: float,
) -> DataFrame:
    """Find the products frequently bought with each product, with the rule confidence as ``affinity``."""
    ranks = products.select(
        "product_id", F.struct("support", "product_id").alias("rank")
    )
    pairs = Baskets(purchases, ranks, min_shared_orders).frequent_pairs()
    both_directions = F.stack(F.lit(2), "anchor", "partner", "partner", "anchor").alias(
        "product_id", "neighbour"
    )
    smoothed_support = F.col("support") + SHRINKAGE_ORDERS
    return (
        pairs.select(both_directions, "together")
        .join(products, "product_id")
        .where(F.col("together") / smoothed_support >= min_confidence)
        .select(
            "product_id",
            "buyers",
            "neighbour",
            _scaled_probability(F.col("together"), smoothed_support).alias("affinity"),
        )
    )


def _best_seller_candidates(
    history: DataFrame, product_counts: DataFrame, popularity: DataFrame, top_k: int
) -> DataFrame:
    """Generate candidates that include each customer's ``top_k`` most popular unpurchased products.

    Each such product is in the overall top ``top_k`` or at most ``top_k`` ranks below a product the customer bought,
    which avoids cross joining customers with the full ranking. The overall top products apply to every customer,
    so they are added as a literal array rather than joined on a skewed key.
    """
    purchased_ranks = history.join(popularity, "product_id").where(
        F.col("chart_place") < F.col("products_owned") + top_k
    )
    next_ranks = F.explode(
        F.sequence(F.col("chart_place") + 1, F.col("chart_place") + top_k)
    ).alias("chart_place")
    next_candidates = purchased_ranks.select("customer_id", next_ranks).join(
        popularity, "chart_place"
    )
    top_product_ids = [
        row.product_id
        for row in popularity.where(F.col("chart_place") <= top_k).collect()
    ]
    top_candidates = product_counts.select(
        "customer_id",
        F.explode(F.lit(top_product_ids).cast("array<bigint>")).alias("product_id"),
    )
    return top_candidates.union(next_candidates.select("customer_id", "product_id"))
