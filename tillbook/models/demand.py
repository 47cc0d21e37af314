"""Per-product demand forecasting over a 13-week horizon."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.dates import days_since
from tillbook.plans import facts
from tillbook.sources.scratch import stage
from tillbook.sources.tables import Source
from tillbook.sources.warehouse import open_tables

PERIOD = timedelta(weeks=13)

# Candidate decay factors (a period's weight relative to the next): 0 repeats the last period, 1 averages all periods.
DECAYS = (0.0, 0.3, 0.5, 0.7, 0.85, 1.0)


def demand_forecast(
    spark: SparkSession, source: Source, *, cutoff: date = date(2026, 5, 1)
) -> DataFrame:
    """Forecast each active product's units for the 13 weeks from ``cutoff``, along with previous and actual units.

    Most products' sales are too sparse for a single period to be reliable, so the forecast is an exponentially
    weighted mean of all earlier periods. The decay is chosen by backtesting on the last period before ``cutoff``.
    """
    tables = open_tables(spark, source)
    # Periods are numbered backwards: period 0 starts at the cutoff, period 1 ends the day before it, and so on.
    period = F.ceil(days_since("order_date", cutoff) / PERIOD.days)
    sales = (
        facts.completed_orders(tables)
        .where(F.col("order_date") < cutoff + PERIOD)
        .select("order_id", period.alias("period"))
        .join(tables.order_items, "order_id")
        .groupBy("product_id", "period")
        .agg(F.sum("quantity").alias("units"))
        .groupBy("product_id")
        .agg(F.sort_array(F.collect_list(F.struct("period", "units"))).alias("sales"))
    )
    active_products = tables.products.where("is_active").select("product_id")
    demand = stage(
        active_products.join(sales, "product_id", "left").withColumn(
            "sales", F.coalesce("sales", F.array())
        )
    )

    # Skip periods with no sales at all, since they carry no information about demand.
    periods_with_sales = (
        demand.select(F.explode("sales.period").alias("period"))
        .where("period > 0")
        .distinct()
    )
    history_periods = sorted(
        period_index for (period_index,) in periods_with_sales.collect()
    ) or [1]
    return demand.select(
        "product_id",
        _units_in_period(1).alias("previous_units"),
        _units_in_period(0).alias("actual_units"),
        _weighted_mean(
            history_periods, _select_best_decay(demand, history_periods)
        ).alias("forecast_units"),
    )


def _units_in_period(period: int) -> Column:
    return F.zeroifnull(
        F.get(F.filter("sales", lambda sale: sale["period"] == period)["units"], 0)
    )


def _weighted_mean(periods: list[int], decay: float) -> Column:
    """Return a product's mean units over ``periods`` (most recent first), weighting each by ``decay ** age``."""
    latest_period = periods[0]
    sales = F.filter("sales", lambda sale: sale["period"] >= latest_period)
    weighted_sum = F.aggregate(
        sales,
        F.lit(0.0),
        lambda acc, sale: acc + sale.units * decay ** (sale.period - latest_period),
    )
    return weighted_sum / sum(decay ** (period - latest_period) for period in periods)


def _select_best_decay(demand: DataFrame, periods: list[int]) -> float:
    holdout_period, *training_periods = periods
    if not training_periods:
        return DECAYS[0]
    errors = demand.agg(
        *[
            F.sum(
                F.abs(
                    _units_in_period(holdout_period)
                    - _weighted_mean(training_periods, decay)
                )
            )
            for decay in DECAYS
        ]
    ).first()
    return min(zip(errors, DECAYS))[1]
