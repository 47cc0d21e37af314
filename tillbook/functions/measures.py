"""Column expressions for line item amounts, revenue and order payment totals."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillbook.functions.money import (
    to_cents,
    exact_sum,
    money,
    money_or_zero,
    money_sum,
)


def is_completed() -> Column:
    """Return whether an order is completed and counts as revenue. Placed and shipped orders may never complete."""
    return F.col("status") == "COMPLETED"


def line_value() -> Column:
    """Return a line item's unrounded value after discount."""
    return F.expr("quantity * unit_price * (1 - discount_pct)")


def line_total() -> Column:
    """Return a line item's invoiced amount. Order totals round each line item to cents before summing."""
    return money(line_value())


def line_discount() -> Column:
    """Return a line item's unrounded discount amount."""
    return F.expr("quantity * unit_price * discount_pct")


def line_cost() -> Column:
    """Return a line item's cost of goods sold."""
    return F.expr("quantity * cost_price")


def line_profit() -> Column:
    """Subtract a line item's cost from its unrounded value and round the result to cents."""
    return money(line_value() - line_cost())


def sum_line_values(where: Column | None = None) -> Column:
    """Sum the unrounded values of the line items matching ``where``."""
    net_fraction = 1 - F.col("discount_pct")
    return exact_sum(
        _gross_line_cents(),
        net_fraction if where is None else F.when(where, net_fraction),
    )


def sum_line_discounts() -> Column:
    """Sum the unrounded line item discounts."""
    return exact_sum(_gross_line_cents(), F.col("discount_pct"))


def _gross_line_cents() -> Column:
    return F.col("quantity") * to_cents("unit_price")


def sum_if(condition: Column, column: str) -> Column:
    """Sum a column over the rows matching ``condition``; null if no rows match."""
    return F.sum(F.when(condition, F.col(column)))


def orders_and_revenue() -> list[Column]:
    """Return order header aggregates: ``orders`` (row count) and ``revenue`` (sum of order totals)."""
    return [F.count("*").alias("orders"), money_sum("total_amount").alias("revenue")]


def has_payment_status(status: str) -> Column:
    """Return whether a payment has the given status."""
    return F.col("payment_status") == status


def payment_totals() -> list[Column]:
    """Return the payment aggregates used to derive ``net_collected`` and ``payment_state``."""
    return [
        money_or_zero(money_sum("amount", where=has_payment_status("PAID"))).alias(
            "paid_amount"
        ),
        money_or_zero(money_sum("amount", where=has_payment_status("REFUNDED"))).alias(
            "refunded_amount"
        ),
        F.bool_or(has_payment_status("PENDING")).alias("any_pending"),
        F.bool_or(has_payment_status("FAILED")).alias("any_failed"),
    ]


def payment_outcome() -> list[Column]:
    """Derive amounts and payment state from the ``payment_totals`` columns (null for orders without payments)."""
    paid = money_or_zero("paid_amount")
    refunded = money_or_zero("refunded_amount")
    state = (
        F.when(refunded > 0, "REFUNDED")
        .when(paid > 0, "COLLECTED")
        .when(F.col("any_pending"), "AWAITING_PAYMENT")
        .when(F.col("any_failed"), "PAYMENT_FAILED")
        .otherwise("NO_PAYMENT_RECORD")
    )
    return [
        paid.alias("paid_amount"),
        refunded.alias("refunded_amount"),
        money(paid - refunded).alias("net_collected"),
        state.alias("payment_state"),
    ]
