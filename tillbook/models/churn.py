"""Customer churn prediction."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.dates import days_since
from tillbook.plans import facts
from tillbook.schema import ANALYSIS_DATE
from tillbook.sources.scratch import stage
from tillbook.sources.tables import Source, Tables
from tillbook.sources.warehouse import open_tables

# Round coefficients so that scores don't depend on task completion order.
COEFFICIENT_DIGITS = 4


def churn_scores(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = ANALYSIS_DATE,
    horizon_days: int = 90,
) -> DataFrame:
    """Return each buyer's churn probability one horizon before ``as_of``, along with the actual outcome.

    A logistic regression is trained on the preceding horizon, so no orders leak in from the test period.
    To score current customers, pass an ``as_of`` one horizon in the future and ignore ``churned``.
    """
    tables = open_tables(spark, source)
    horizon = timedelta(days=horizon_days)
    cutoff = as_of - horizon
    probability = _fit_model(
        _build_snapshot(tables, cutoff - horizon - timedelta(days=1), horizon)
    )
    return _build_snapshot(tables, cutoff, horizon).select(
        "customer_id", "recency_days", "churned", probability.alias("churn_probability")
    )


def _build_snapshot(tables: Tables, cutoff: date, horizon: timedelta) -> DataFrame:
    """Build features from known buyers' orders before ``cutoff``, plus a churn label.

    A buyer has churned if they have no completed orders from ``cutoff`` to the end of the horizon.
    """
    age_days = days_since("order_date", cutoff)
    buyers = (
        facts.completed_orders(tables)
        .where(F.col("order_date") <= cutoff + horizon)
        .groupBy("customer_id")
        .agg(
            F.min(F.when(age_days > 0, age_days)).alias("recency_days"),
            F.max(age_days).alias("tenure_days"),
            F.count_if(age_days > 0).alias("orders"),
            F.count_if(age_days.between(1, 91)).alias("orders_last_quarter"),
            F.count_if(age_days.between(1, 365)).alias("orders_last_year"),
            (F.min(age_days) > 0).alias("churned"),
        )
    )
    return facts.filter_known_customers(buyers.where(F.col("orders") > 0), tables)


def _feature_columns() -> list[Column]:
    skewed_columns = (
        "recency_days",
        "tenure_days",
        "orders",
        "orders_last_quarter",
        "orders_last_year",
    )
    return [F.col("recency_days") / 365, *map(F.log1p, skewed_columns)]


def _fit_model(snapshot: DataFrame) -> Column:
    """Fit the model and return the churn probability as an expression over a snapshot's columns."""
    examples = stage(
        snapshot.select(
            F.array(*_feature_columns()).alias("features"),
            F.col("churned").cast("double").alias("label"),
        )
    )
    total_count, churned_count = examples.agg(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).first()
    if churned_count in (0, total_count):
        # Fall back to a smoothed base rate if the training set is empty or has only one class.
        return F.lit((churned_count + 1) / (total_count + 2))
    estimator = LogisticRegression(regParam=1e-3, maxIter=30, tol=1e-4)
    model = estimator.fit(examples.withColumn("features", array_to_vector("features")))
    terms = zip(
        [model.intercept, *model.coefficients], [F.lit(1.0), *_feature_columns()]
    )
    return 1 / (
        1
        + F.exp(
            -sum(
                round(float(weight), COEFFICIENT_DIGITS) * feature
                for weight, feature in terms
            )
        )
    )
