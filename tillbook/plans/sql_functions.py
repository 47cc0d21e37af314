"""User-defined functions for SQL users. They are written in SQL, so Spark inlines them into the calling query.

::

    SELECT * FROM revenue_between(DATE '2026-01-01', DATE '2026-03-31');
    SELECT customer_lifetime_value(17);
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from tillbook.functions.money import MONEY_TYPE
from tillbook.plans import facts
from tillbook.sources.tables import Source
from tillbook.sources.warehouse import open_tables

REVENUE_BETWEEN = f"""
CREATE OR REPLACE TEMPORARY FUNCTION revenue_between(first_day DATE, last_day DATE)
RETURNS TABLE (month DATE, orders BIGINT, revenue {MONEY_TYPE}, avg_order {MONEY_TYPE})
RETURN
    SELECT month, orders, revenue, CAST(revenue / orders AS {MONEY_TYPE})
    FROM (
        SELECT trunc(order_date, 'month') AS month, count(*) AS orders, CAST(sum(total_amount) AS {MONEY_TYPE}) AS revenue
        FROM completed_orders
        WHERE order_date >= first_day AND order_date <= last_day
        GROUP BY ALL
    )
"""

CUSTOMER_LIFETIME_VALUE = f"""
CREATE OR REPLACE TEMPORARY FUNCTION customer_lifetime_value(account BIGINT)
RETURNS {MONEY_TYPE}
RETURN CAST(zeroifnull((SELECT sum(total_amount) FROM completed_orders WHERE customer_id = account)) AS {MONEY_TYPE})
"""


def register_sql_functions(spark: SparkSession, source: Source) -> None:
    """Register both SQL UDFs and the ``completed_orders`` temporary view they read in this session."""
    facts.completed_orders(open_tables(spark, source)).createOrReplaceTempView(
        "completed_orders"
    )
    spark.sql(REVENUE_BETWEEN)
    spark.sql(CUSTOMER_LIFETIME_VALUE)
