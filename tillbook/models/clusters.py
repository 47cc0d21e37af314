"""Customer segmentation using k-means clustering instead of fixed rules."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.plans.rfm import buyer_measures
from tillbook.schema import ANALYSIS_DATE
from tillbook.sources.scratch import checkpoint
from tillbook.sources.tables import Source
from tillbook.sources.warehouse import open_tables


def customer_clusters(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = ANALYSIS_DATE,
    num_clusters: int = 7,
    seed: int = 1,
) -> DataFrame:
    """Assign every buyer to a cluster by standardised recency, log frequency and log monetary value.

    K-means is fitted on all buyers. Identical feature vectors are deduplicated and weighted by their buyer count.
    """
    buyers = buyer_measures(open_tables(spark, source), as_of)
    features = _standardise(
        buyers,
        [
            F.col("recency_days"),
            F.log1p("frequency"),
            F.log1p(F.greatest("monetary", F.lit(0))),
        ],
    )
    squared_distances = [
        sum(
            F.pow(feature - float(coordinate), 2)
            for feature, coordinate in zip(features, centroid)
        )
        for centroid in _fit_centroids(buyers, features, num_clusters, seed)
    ]
    nearest_cluster = F.array_position("distances", F.array_min("distances")) - 1
    return buyers.withColumn("distances", F.array(*squared_distances)).select(
        *buyers.columns, nearest_cluster.cast("int").alias("cluster")
    )


def _standardise(df: DataFrame, features: Sequence[Column]) -> list[Column]:
    """Scale each feature to zero mean and unit variance over ``df``. Constant features become 0."""
    stats = [
        F.struct(F.avg(feature), F.stddev_pop(feature), F.min(feature) < F.max(feature))
        for feature in features
    ]
    return [
        (feature - mean) / stddev if has_variance else F.lit(0.0)
        for feature, (mean, stddev, has_variance) in zip(
            features, df.agg(*stats).first()
        )
    ]


def _fit_centroids(
    df: DataFrame, features: Sequence[Column], num_clusters: int, seed: int
) -> list[Sequence[float]]:
    point_counts = df.groupBy(F.array(*features).alias("point")).agg(
        F.count("*").alias("customers")
    )
    points = checkpoint(
        point_counts.select(array_to_vector("point").alias("features"), "customers")
    )
    head_rows = points.head(num_clusters + 1)
    if len(head_rows) <= num_clusters:
        return sorted(row.features.tolist() for row in head_rows) or [
            [0.0] * len(features)
        ]
    model = KMeans(
        k=num_clusters, weightCol="customers", seed=seed, maxIter=50, tol=0.01
    ).fit(points)
    return sorted(centroid.tolist() for centroid in model.clusterCenters())
