"""Exact frequent itemset mining that avoids enumerating every product pair in very large orders.

Orders are first split by size. A narrow order has at most ``TILE_LINES`` lines, so it fits in one row and yields a
bounded number of pairs per line. Wide orders use prefix filtering, as in set-similarity joins: a pair that co-occurs
in ``min_count`` orders is still found when any ``min_count - 1`` of them are skipped. Each product therefore defers
up to that many of its widest orders and generates no candidates from them. Only candidate pairs found in other orders
that can still reach ``min_count`` are then looked up in the deferred orders. An order containing the entire catalogue
thus costs one lookup per candidate pair. The remaining wide orders are split into tiles processed by separate tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.operators.combine import run_concurrently, union_all
from tillbook.sources.scratch import stage

# Orders with more lines than this are considered wide and are split into tiles of roughly this size.
TILE_LINES = 64

_COOCCURRENCE_COLUMNS = ("order_id", "anchor", "partner", "partner_rank")


class Baskets:
    """Order lines prepared for mining itemsets with a minimum support of ``min_count`` orders.

    ``ranks`` holds the ``product_id`` of every product to include and a ``rank`` of any orderable type. In each
    pair, the *anchor* has a lower rank than its *partner*; products of equal rank are not paired. With
    ``count_repeats``, a product that appears twice in an order counts twice towards its pairs.
    """

    def __init__(
        self,
        items: DataFrame,
        ranks: DataFrame,
        min_count: int,
        count_repeats: bool = False,
        tile_lines: int = TILE_LINES,
    ):
        self.min_count = min_count
        tile_counts = items.groupBy("order_id").agg(
            F.ceil(F.count("*") / tile_lines).alias("tiles")
        )
        staged_ranks, wide_orders = run_concurrently(
            items.sparkSession,
            lambda: stage(ranks),
            lambda: stage(tile_counts.where(F.col("tiles") > 1)),
        )

        collect_fn = F.collect_list if count_repeats else F.collect_set
        self._narrow_baskets = (
            items.join(wide_orders, "order_id", "left_anti")
            .join(staged_ranks, "product_id")
            .groupBy("order_id")
            .agg(collect_fn(F.struct("product_id", "rank")).alias("basket"))
            .where(F.size("basket") > 1)
        )

        # Lines with weight > 1 count more than once, so they go in tile 0, which is never deferred.
        tile = F.when(F.col("weight") > 1, 0).otherwise(
            1 + F.pmod(F.hash("product_id"), "tiles")
        )
        self._wide_lines = stage(
            items.join(wide_orders, "order_id")
            .groupBy("order_id", "tiles", "product_id")
            .agg((F.count("*") if count_repeats else F.lit(1)).alias("weight"))
            .join(staged_ranks, "product_id")
            .withColumn("tile", tile)
        )
        order_size_window = Window.partitionBy("product_id").orderBy(
            F.desc("tiles"), "order_id"
        )
        self._set_aside = stage(
            self._wide_lines.where(F.col("tile") > 0)
            .withColumn("place", F.row_number().over(order_size_window))
            .where(F.col("place") < min_count)
            .groupBy(F.col("product_id").alias("anchor"))
            .agg(F.collect_list("order_id").alias("set_aside"))
        )

    def frequent_pairs(self) -> DataFrame:
        """Return the ``anchor``/``partner`` pairs whose co-occurrence count ``together`` is at least ``min_count``."""
        return self._count_pairs(self._meetings())

    def frequent_sets(self, max_size: int) -> DataFrame:
        """Return all itemsets (``members``) of 2 to ``max_size`` products found in at least ``min_count`` ``orders``.

        Itemsets are grown level by level, as in Eclat: within an order, two frequent itemsets that differ only in
        their last item form a candidate for the next level. Ranking rare products first keeps the number of possible
        extensions small regardless of order size. Ranks must be distinct.
        """
        cooccurrences = stage(self._meetings())
        pairs = stage(self._count_pairs(cooccurrences))
        deferred_cooccurrences = (
            pairs.join(self._set_aside, "anchor")
            .withColumn("order_id", F.explode("set_aside"))
            .join(
                self._wide_partners().where(F.col("tile") > 0), ["order_id", "partner"]
            )
        )
        itemset_columns = [
            F.array("anchor").alias("stem"),
            F.col("partner").alias("last"),
        ]
        occurrences = union_all(
            df.select(*_COOCCURRENCE_COLUMNS)
            for df in (cooccurrences, deferred_cooccurrences)
        )
        occurrences = occurrences.select(
            "order_id", *itemset_columns, F.col("partner_rank").alias("rank")
        )
        levels = [pairs.select(*itemset_columns, F.col("together").alias("orders"))]
        for _ in range(2, max_size):
            frequent = stage(
                occurrences.join(levels[-1], ["stem", "last"], "left_semi")
            )
            extensions = frequent.withColumnsRenamed(
                {"last": "added", "rank": "added_rank"}
            )
            occurrences = (
                frequent.join(extensions, ["order_id", "stem"])
                .where(F.col("rank") < F.col("added_rank"))
                .select(
                    "order_id",
                    F.array_append("stem", F.col("last")),
                    "added",
                    "added_rank",
                )
                .toDF("order_id", "stem", "last", "rank")
            )
            support_counts = occurrences.groupBy("stem", "last").agg(
                F.count("*").alias("orders")
            )
            levels.append(
                stage(support_counts.where(F.col("orders") >= self.min_count))
            )
        return union_all(levels).select(
            F.array_append("stem", F.col("last")).alias("members"), "orders"
        )

    def _wide_partners(self) -> DataFrame:
        partners = self._wide_lines.select(
            "order_id", "tile", "product_id", "rank", "weight"
        )
        return partners.toDF(
            "order_id", "tile", "partner", "partner_rank", "partner_weight"
        )

    def _meetings(self) -> DataFrame:
        """Return per-order anchor/partner co-occurrences with a ``weight``, except those deferred for the anchor."""
        narrow_pairs = (
            self._narrow_baskets.select(
                "order_id", "basket", F.inline("basket").alias("anchor", "rank")
            )
            .select(
                "order_id",
                "anchor",
                "rank",
                F.inline("basket").alias("partner", "partner_rank"),
            )
            .withColumn("weight", F.lit(1))
        )
        is_deferred = F.array_contains("set_aside", F.col("order_id"))
        wide_pairs = (
            self._wide_lines.withColumnRenamed("product_id", "anchor")
            .join(self._set_aside, "anchor", "left")
            .withColumn(
                "tile",
                F.explode(
                    F.sequence(
                        F.lit(0), F.when(is_deferred, 0).otherwise(F.col("tiles"))
                    )
                ),
            )
            .join(self._wide_partners(), ["order_id", "tile"])
            .withColumn("weight", F.col("weight") * F.col("partner_weight"))
        )
        return union_all(
            df.where(F.col("rank") < F.col("partner_rank")).select(
                *_COOCCURRENCE_COLUMNS, "weight"
            )
            for df in (narrow_pairs, wide_pairs)
        )

    def _count_pairs(self, cooccurrences: DataFrame) -> DataFrame:
        partial_counts = cooccurrences.groupBy("anchor", "partner").agg(
            F.sum("weight").alias("met")
        )
        return (
            partial_counts.join(self._set_aside, "anchor", "left")
            .where(
                F.col("met") + F.zeroifnull(F.array_size("set_aside")) >= self.min_count
            )
            .withColumn("order_id", F.explode_outer("set_aside"))
            .join(
                self._wide_partners().where(F.col("tile") > 0),
                ["order_id", "partner"],
                "left",
            )
            .groupBy("anchor", "partner")
            .agg((F.max("met") + F.count("tile")).alias("together"))
            .where(F.col("together") >= self.min_count)
        )
