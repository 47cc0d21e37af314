from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support import assert_same_rows, collect_rows
from tillbook.operators import ordered
from tillbook.operators.combine import skew_safe_left_join
from tillbook.operators.components import connected_components
from tillbook.operators.itemsets import Baskets
from tillbook.operators.ordered import scan_in_order
from tillbook.operators.ranking import rank_descending, with_ntiles


@pytest.fixture(scope="module")
def skewed(spark):
    """Return skewed data: one key and one value each cover a third of the rows, and IDs exceed double precision."""
    return spark.range(3000).selectExpr(
        "9000000000000000000 + id AS id",
        "if(id % 3 = 0, 7, pmod(hash(id), 400)) AS key",
        "CAST(if(pmod(hash(id, 1), 3) = 0, 0, hash(id, 2) % 500 / 8) AS DECIMAL(30, 6)) AS value",
    )


@pytest.mark.parametrize("key", ["key", None])
@pytest.mark.parametrize("slices", [None, 1, 2, 37, 2000])
def test_scan_in_order_matches_window_functions(skewed, key, slices):
    order_by = [-F.col("value"), F.col("id")]
    window = Window.partitionBy([key] if key else []).orderBy(order_by)
    expected = skewed.select(
        "*",
        F.row_number().over(window).alias("place"),
        F.sum("value").over(window).alias("total"),
        F.lag("id").over(window).alias("before"),
        F.lead("id").over(window).alias("after"),
    )
    actual = scan_in_order(
        skewed,
        order_by,
        key=key,
        running={"place": F.lit(1), "total": F.col("value")},
        previous={"before": F.col("id")},
        following={"after": F.col("id")},
        slices=slices,
    )
    assert_same_rows(actual, expected)


def test_only_hot_keys_are_split_into_balanced_slices(skewed):
    positioned_df = skewed.withColumn(
        "_position", F.expr("struct(key AS part0, id AS part1)")
    )
    sliced_df = ordered._assign_slices(
        positioned_df, ordered._cut_points(positioned_df, slices=30, keyed=True)
    )
    groups = collect_rows(
        sliced_df.groupBy("key", "_slice").count().toDF("key", "slice", "rows")
    )
    assert max(group.rows for group in groups) <= 3 * 3000 / 30
    assert {
        key
        for key, num_slices in Counter(group.key for group in groups).items()
        if num_slices > 1
    } == {7}


def test_rank_descending_matches_sql_ranking_functions(skewed):
    value_window = Window.orderBy(F.desc("value"))
    expected = skewed.select(
        "id",
        F.rank().over(value_window).alias("rank"),
        F.dense_rank().over(value_window).alias("dense_rank"),
        F.row_number().over(Window.orderBy(F.desc("value"), "id")).alias("row_num"),
        F.count("*").over(value_window).alias("cumulative_rows"),
        F.sum("value").over(value_window).alias("cumulative_value"),
    )
    assert_same_rows(
        rank_descending(skewed, "value", "id").select(expected.columns), expected
    )


@pytest.mark.parametrize("count", [1, 3, 5, 8, 2999])
def test_with_ntiles_matches_sql_ntile(skewed, count):
    df = skewed.where(F.col("id") < 9000000000000000000 + count)
    measures = {"by_value": F.col("value"), "by_key": -F.col("key")}
    expected = df.withColumns(
        {
            name: F.ntile(5).over(Window.orderBy(expr, "id"))
            for name, expr in measures.items()
        }
    )
    assert_same_rows(with_ntiles(df, measures, "id", 5), expected)


def test_skew_safe_left_join_matches_standard_left_join(spark, skewed):
    left_df = spark.range(0, 600, 7).toDF("key")
    assert_same_rows(
        skew_safe_left_join(left_df, skewed, "key"), left_df.join(skewed, "key", "left")
    )


def random_baskets(repeats: bool) -> list[list[int]]:
    rng = random.Random(5)
    sizes = [1, 2, 3, 4] * 20 + [7, 9, 12, 12, 15, 20, 25, 25]
    return [
        rng.choices(range(25), k=size) if repeats else rng.sample(range(25), size)
        for size in sizes
    ]


def build_baskets(
    spark, baskets: list[list[int]], min_count: int, **options
) -> Baskets:
    rows = [
        (order_id, product_id)
        for order_id, basket in enumerate(baskets)
        for product_id in basket
    ]
    items_df = spark.createDataFrame(rows, "order_id bigint, product_id bigint")
    return Baskets(
        items_df,
        items_df.selectExpr("product_id", "product_id AS rank").distinct(),
        min_count,
        **options,
    )


@pytest.mark.parametrize(
    ("min_count", "repeats"), [(1, False), (4, False), (4, True), (7, True)]
)
def test_frequent_pairs_match_brute_force_counts(spark, min_count, repeats):
    baskets = random_baskets(repeats)
    counts = Counter(
        (a, b)
        for basket in baskets
        for a, b in combinations(sorted(basket), 2)
        if a != b
    )
    actual = build_baskets(
        spark, baskets, min_count, count_repeats=repeats, tile_lines=4
    ).frequent_pairs()
    assert_same_rows(
        actual, [(*pair, count) for pair, count in counts.items() if count >= min_count]
    )


def test_frequent_sets_match_brute_force_counts(spark):
    baskets = random_baskets(repeats=True)
    counts = Counter(
        subset
        for basket in baskets
        for size in (2, 3, 4)
        for subset in combinations(sorted(set(basket)), size)
    )
    expected = [(list(subset), count) for subset, count in counts.items() if count >= 3]
    assert any(len(subset) == 4 for subset, _ in expected)
    assert_same_rows(
        build_baskets(spark, baskets, 3, tile_lines=4).frequent_sets(4), expected
    )


def test_full_catalogue_orders_do_not_cause_pair_explosion(spark):
    baskets = build_baskets(spark, [list(range(20_000))] * 3 + [[1, 2], [5, 6, 7]], 4)
    assert baskets._meetings().count() == 4
    assert_same_rows(
        baskets.frequent_pairs(), [(1, 2, 4), (5, 6, 4), (5, 7, 4), (6, 7, 4)]
    )


def test_connected_components_handles_chains_stars_and_cycles(spark):
    chain = [(node, node + 1) for node in range(100, 400)]
    star = [(1000, leaf) for leaf in range(500, 600)]
    edges_df = spark.createDataFrame(
        [*chain, *star, *star[:5], (7, 7), (2, 1), (1, 2)], "a bigint, b bigint"
    )
    components = [range(100, 401), [*range(500, 600), 1000], [7], [1, 2]]
    assert_same_rows(
        connected_components(edges_df),
        [(node, nodes[0], len(nodes)) for nodes in components for node in nodes],
    )
