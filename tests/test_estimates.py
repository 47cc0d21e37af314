"""Test sketches against exact counts, and models against held-out periods and simple baselines."""

from __future__ import annotations

from collections import defaultdict
from datetime import date
from itertools import product as combinations_of

import numpy as np
import pandas as pd
import pytest

from tests.support import (
    assert_same_rows,
    read_input_rows,
    make_order_item,
    order,
    make_product,
    collect_rows,
    run_sql,
    write_tables,
)
from tillbook.models.churn import churn_scores
from tillbook.models.clusters import customer_clusters
from tillbook.models.demand import demand_forecast
from tillbook.models.recommendations import cross_sell_recommendations
from tillbook.plans.sketches import (
    approx_active_customers,
    approx_order_value_percentiles,
)
from tillbook.registry import find_queries

CUTOFF = date(2026, 6, 6)
MEASURES = ["customer_id", "recency_days", "frequency", "monetary"]


@pytest.fixture(params=["larger_sample_dir", "awkward_dir"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def completed_orders(folder: str) -> list[tuple]:
    return [
        row
        for row in read_input_rows(folder, "order_headers")
        if row.status == "COMPLETED"
    ]


def test_approx_active_customers_are_within_five_percent(spark, folder):
    customer_ids_by_group = defaultdict(list)
    for row in completed_orders(folder):
        for group_key in combinations_of(
            (f"{row.order_date:%Y-%m}", "ALL"), (row.channel, "ALL")
        ):
            customer_ids_by_group[group_key].append(row.customer_id)
    result = collect_rows(approx_active_customers(spark, folder))
    assert_same_rows(
        [row[:3] for row in result],
        [(*group_key, len(ids)) for group_key, ids in customer_ids_by_group.items()],
    )
    for row in result:
        assert row.customers == pytest.approx(
            len(set(customer_ids_by_group[row[:2]])), rel=0.05, abs=2
        )


def test_approx_percentiles_are_observed_totals_within_rank_tolerance(spark, folder):
    totals_by_month = defaultdict(list)
    for row in completed_orders(folder):
        totals_by_month[row.order_date.replace(day=1)].append(row.total_amount)
    result = collect_rows(approx_order_value_percentiles(spark, folder))
    assert_same_rows(
        [row[:2] for row in result],
        list(combinations_of(totals_by_month, (25, 50, 75, 90, 99))),
    )
    for row in result:
        values = np.array(totals_by_month[row.order_month])
        assert row.orders == len(values) and row.order_value in values
        assert 100 * np.mean(values < row.order_value) <= row.percentile + 0.5
        assert 100 * np.mean(values <= row.order_value) >= row.percentile - 0.5


def test_churn_model_beats_recency_and_constant_baselines(spark, larger_sample_dir):
    result = churn_scores(spark, larger_sample_dir).toArrow()
    outcomes_sql = f"""
        SELECT customer_id, DATE '{CUTOFF}' - max(order_date) FILTER (order_date < '{CUTOFF}') AS recency_days,
               NOT bool_or(order_date BETWEEN '{CUTOFF}' AND '2026-09-04') AS churned
        FROM order_headers SEMI JOIN customers USING (customer_id)
        WHERE status = 'COMPLETED' GROUP BY customer_id HAVING recency_days IS NOT NULL
    """
    assert_same_rows(
        result.drop_columns("churn_probability"),
        run_sql(larger_sample_dir, outcomes_sql),
    )
    pdf = result.to_pandas()

    def compute_roc_auc(score: pd.Series) -> float:
        return (score.rank()[pdf.churned].mean() - (pdf.churned.sum() + 1) / 2) / (
            ~pdf.churned
        ).sum()

    assert pdf.churn_probability.between(0, 1).all()
    assert compute_roc_auc(pdf.churn_probability) > compute_roc_auc(pdf.recency_days)
    assert ((pdf.churn_probability - pdf.churned) ** 2).mean() < pdf.churned.var(ddof=0)


def test_forecast_beats_previous_period_baseline(spark, larger_sample_dir):
    result = demand_forecast(spark, larger_sample_dir).toArrow()
    units_sql = """
        SELECT product_id, sum(if(order_date BETWEEN '2026-01-30' AND '2026-04-30', quantity, 0)) AS previous_units,
               sum(if(order_date BETWEEN '2026-05-01' AND '2026-07-30', quantity, 0)) AS actual_units
        FROM products
        LEFT JOIN (FROM order_items JOIN order_headers USING (order_id) WHERE status = 'COMPLETED') USING (product_id)
        WHERE is_active GROUP BY product_id
    """
    assert_same_rows(
        result.drop_columns("forecast_units"), run_sql(larger_sample_dir, units_sql)
    )
    pdf = result.to_pandas()
    errors = (
        pdf[["forecast_units", "previous_units"]]
        .sub(pdf.actual_units, axis=0)
        .abs()
        .sum()
    )
    assert pdf.forecast_units.between(0, 1e9).all()
    assert errors.forecast_units <= 0.95 * errors.previous_units


def test_forecast_includes_orders_from_years_before_cutoff(spark, shop):
    order_dates = ["2023-04-01", "2026-01-15", "2026-04-01"]
    folder = shop(
        products=[make_product(1), make_product(2)],
        order_headers=[
            order(order_id, day=day) for order_id, day in enumerate(order_dates)
        ],
        order_items=[
            make_order_item(*row)
            for row in [(1, 0, 1, 20), (2, 1, 2, 2), (3, 2, 1, 10), (4, 2, 2, 1)]
        ],
    )
    assert_same_rows(
        demand_forecast(spark, folder),
        [(1, 10, 0, (20 + 0 + 10) / 3), (2, 1, 0, (0 + 2 + 1) / 3)],
    )


@pytest.mark.parametrize(
    ("name", "cutoff", "hindsight"),
    [
        ("churn_scores", CUTOFF, ["churned"]),
        ("demand_forecast", date(2026, 5, 1), ["actual_units"]),
        ("cross_sell_recommendations", CUTOFF, []),
    ],
)
def test_orders_on_or_after_cutoff_do_not_leak_into_predictions(
    spark, awkward_dir, tmp_path, name, cutoff, hindsight
):
    tables = {
        table: read_input_rows(awkward_dir, table)
        for table in ("customers", "products", "order_items")
    }
    orders_before_cutoff = [
        row
        for row in read_input_rows(awkward_dir, "order_headers")
        if row.order_date < cutoff
    ]
    folders = awkward_dir, write_tables(
        tmp_path, order_headers=orders_before_cutoff, **tables
    )
    with_future, without_future = (
        sorted(collect_rows(find_queries()[name](spark, path).drop(*hindsight)))
        for path in folders
    )
    assert with_future and with_future == without_future
