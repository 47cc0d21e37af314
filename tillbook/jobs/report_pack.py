"""The pack of 13 business reports, exported as CSV."""

from __future__ import annotations

import inspect
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager, suppress
from datetime import date
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.operators.combine import run_concurrently, union_all
from tillbook.operators.task_sizes import in_bounded_tasks
from tillbook.plans import customers, facts, products, reports, rfm, views
from tillbook.schema import ANALYSIS_DATE
from tillbook.sources.csv_reports import read_report, write_report
from tillbook.sources.tables import Source, Tables
from tillbook.sources.warehouse import EXPORT_VERSIONS, Warehouse, changing

Report = Callable[[SparkSession, Source], DataFrame]

# The long listings, which are only sorted when someone is to read them, and the expressions to sort them by.
DISPLAY_SORT_KEYS = {
    products.product_pareto: ("rank",),
    rfm.win_back_list: ("call_order",),
    customers.repeat_gaps: ("avg_days_between_orders", "customer_id"),
    products.product_margin_bands: ("-margin_pct", "-price", "product_id"),
}


def sort_for_display(query: Callable[..., DataFrame], rows: DataFrame) -> DataFrame:
    """A query's result in the order to show it in."""
    return (
        rows.orderBy(*map(F.expr, DISPLAY_SORT_KEYS[query]))
        if query in DISPLAY_SORT_KEYS
        else rows
    )


def listing_builders(as_of: date = ANALYSIS_DATE) -> dict[str, Report]:
    """The listings by name, each in its reading order."""

    def build(
        query: Callable[..., DataFrame], spark: SparkSession, source: Source
    ) -> DataFrame:
        dated = (
            {"as_of": as_of} if "as_of" in inspect.signature(query).parameters else {}
        )
        return sort_for_display(query, query(spark, source, **dated))

    return {query.__name__: partial(build, query) for query in DISPLAY_SORT_KEYS}


def report_builders(as_of: date = ANALYSIS_DATE) -> dict[str, Report]:
    """The reports by the name they are exported under."""
    return {
        "r01_executive_kpis": reports.executive_kpis,
        "r02_monthly_trend": views.monthly_trend,
        "r03_category_scorecard": reports.category_scorecard,
        "r04_top_products": reports.top_products,
        "r05_underperforming_stock": partial(
            reports.underperforming_stock, as_of=as_of
        ),
        "r06_customer_segments": partial(reports.customer_segments, as_of=as_of),
        "r07_top_customers": partial(reports.top_customers, as_of=as_of),
        "r08_city_performance": reports.city_performance,
        "r09_channel_performance": reports.channel_performance,
        "r10_payment_reconciliation": views.payment_reconciliation,
        "r11_loss_analysis": reports.loss_analysis,
        "r12_recent_90_days": partial(reports.recent_90_days, as_of=as_of),
        "r13_reorder_alert": partial(reports.reorder_alert, as_of=as_of),
    }


def export_report_pack(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    as_of: date = ANALYSIS_DATE,
) -> DataFrame:
    """Export all reports; returns each one's header and the number of rows read back from its files.

    Each report lies in ``reports/<name>`` in the output folder. Only when all are written do they take the place of
    an earlier pack, so a plain CSV reader finds one complete copy there.
    """
    with changing(spark, data_dir, output_dir) as warehouse, shared_facts(warehouse):
        builders = report_builders(as_of)
        drafts = run_concurrently(
            spark,
            *[
                partial(export_report, warehouse, *report)
                for report in builders.items()
            ],
        )
    exported = [
        read_report(spark, warehouse.exports[name], rows.schema)
        for name, rows in zip(builders, drafts)
    ]
    return union_all(
        rows.agg(
            F.lit(name).alias("report"),
            F.lit(",".join(rows.columns)).alias("header"),
            F.count("*").alias("row_count"),
        )
        for name, rows in zip(builders, exported)
    )


def export_report(warehouse: Warehouse, name: str, build: Report) -> DataFrame:
    """Write one report as the warehouse's export of that name; returns it read back, valid until the commit."""
    rows = build(warehouse.spark, warehouse)
    folder = warehouse.new_folder(EXPORT_VERSIONS)
    write_report(rows, folder)
    warehouse.export(name, folder)
    return read_report(warehouse.spark, folder, rows.schema)


@contextmanager
def shared_facts(warehouse: Warehouse) -> Iterator[None]:
    """Cache the facts that several reports are built on, so their joins run once for the whole pack.

    Lines, orders and payments are first dealt to the same tasks by order, so nothing per order shuffles them again.
    """
    # A table that is missing or unreadable is left for the reports that need it to raise.
    if_readable = partial(suppress, PySparkException, Py4JJavaError)
    line_count = 0
    with if_readable():
        line_count = warehouse.order_items.count()

    def cache(build: Callable[[Tables], DataFrame], *key: str) -> None:
        with if_readable():
            rows = build(warehouse)
            rows = (in_bounded_tasks(rows, line_count, *key) if key else rows).persist()
            cached.callback(rows.unpersist)
            rows.count()
            warehouse.shared[build] = rows

    with ExitStack() as cached:
        cached.callback(warehouse.shared.clear)
        sources = (facts.costed_lines, facts.known_orders, facts.payment_amounts)
        run_concurrently(
            warehouse.spark, *[partial(cache, build, "order_id") for build in sources]
        )
        totals = (facts.order_facts, facts.product_totals, facts.customer_facts)
        run_concurrently(warehouse.spark, *[partial(cache, build) for build in totals])
        yield
