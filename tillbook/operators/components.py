"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.sources.scratch import checkpoint, stage


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of a two-column edge list with its ``component`` (smallest node id) and component ``size``.

    Each iteration merges every node into the neighbour with the smallest hash, including itself. This shrinks any
    graph by a constant factor on average, so the number of iterations is logarithmic even for a long chain.
    """
    edges = checkpoint(edges.toDF("a", "b"))
    contractions = []
    while not contractions or not edges.isEmpty():
        contraction = stage(_merge_targets(edges, seed=len(contractions)))
        contractions.append(contraction)
        edges = checkpoint(
            edges.join(contraction.toDF("a", "new_a"), "a")
            .join(contraction.toDF("b", "new_b"), "b")
            .where(F.col("new_a") != F.col("new_b"))
            .select(
                F.least("new_a", "new_b").alias("a"),
                F.greatest("new_a", "new_b").alias("b"),
            )
            .distinct()
        )

    # Propagate labels from the last (smallest) contraction back to the original nodes.
    labels = contractions.pop()
    for contraction in reversed(contractions):
        propagated = contraction.join(labels.toDF("label", "final"), "label", "left")
        labels = propagated.select("node", F.coalesce("final", "label").alias("label"))
    labels = stage(labels)
    components = stage(
        labels.groupBy("label").agg(
            F.min("node").alias("component"), F.count("*").alias("size")
        )
    )
    return labels.join(components, "label").drop("label")


def _merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    """Map each ``node`` to the ``label`` of the representative it merges into."""
    a, b = F.col("a"), F.col("b")
    min_hash_node = F.when(
        F.xxhash64(a, F.lit(seed)) <= F.xxhash64(b, F.lit(seed)), a
    ).otherwise(b)
    return (
        edges.select(
            F.explode(F.array(a, b)).alias("node"), min_hash_node.alias("label")
        )
        .groupBy("node")
        .agg(F.min_by("label", F.xxhash64("label", F.lit(seed))).alias("label"))
    )
