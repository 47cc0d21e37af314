"""Exact decimal arithmetic. Results are rounded only once, half away from zero (HALF_UP), to match invoices."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(18,2)"
CENT = Decimal("0.01")
BASIS_POINTS = 10_000

# Maximum value of a money column in a stored table.
MAX_STORED_AMOUNT = Decimal("9999999999.99")

# Fits any sum of unrounded line values, with enough spare precision for Spark to scale it up without rounding.
EXACT_DECIMAL_TYPE = "decimal(30,6)"


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def money(value: Column | str) -> Column:
    """Round to cents."""
    return _to_column(value).cast(MONEY_TYPE)


def money_or_zero(value: Column | str) -> Column:
    """Round to cents, treating null as 0."""
    return money(F.zeroifnull(value))


def to_cents(amount: Column | str) -> Column:
    """Convert a whole-cent amount to cents as a bigint, which fits any ``MONEY_TYPE`` value and sums twice as fast."""
    return (_to_column(amount) * 100).cast("bigint")


def money_sum(amount: Column | str, where: Column | None = None) -> Column:
    """Sum whole-cent amounts over the rows matching ``where``; null if no rows match."""
    return money(
        F.sum(to_cents(amount) if where is None else F.when(where, to_cents(amount)))
        * CENT
    )


def exact_sum(amount_cents: Column, fraction: Column) -> Column:
    """Sum ``amount_cents * fraction`` in currency units without rounding. ``fraction`` has four decimal places.

    Whole and fractional cents are summed separately because the full products would overflow a bigint.
    """
    basis_points = (fraction * BASIS_POINTS).cast("bigint")
    scaled_remainder = amount_cents % BASIS_POINTS * basis_points
    integral_cents = _div(amount_cents, BASIS_POINTS) * basis_points + _div(
        scaled_remainder, BASIS_POINTS
    )
    return (
        F.sum(integral_cents) * CENT
        + F.sum(scaled_remainder % BASIS_POINTS) * (CENT / BASIS_POINTS)
    ).cast(EXACT_DECIMAL_TYPE)


def _div(dividend: Column, divisor: Column | int) -> Column:
    return F.call_function("div", dividend, F.lit(divisor))


def _rounded_quotient(
    dividend: Column | str, divisor: Column | str, places: int, factor: int = 1
) -> Column:
    """Return ``factor * dividend / divisor`` rounded to ``places`` decimal places; null if the divisor is 0.

    Spark's decimal division already rounds to as few as six places, so double rounding can turn 0.04999996 into 0.1.
    Integer division truncates instead, and one digit beyond ``places`` is enough to round correctly.
    """
    scale = places + 1
    scaled_dividend = _to_column(dividend).cast(EXACT_DECIMAL_TYPE) * (
        factor * 10**scale
    )
    truncated = _div(scaled_dividend, F.nullifzero(divisor))
    return F.round(truncated * Decimal(1).scaleb(-scale), places)


def money_per(amount: Column | str, count: Column | str) -> Column:
    """Divide an amount by a count (e.g. of orders or customers) and round to cents; null if the count is 0."""
    return money(_rounded_quotient(amount, count, 2))


def ratio(dividend: Column | str, divisor: Column | str, places: int) -> Column:
    """Return the rounded quotient as a double; null if the divisor is 0."""
    return _rounded_quotient(dividend, divisor, places).cast("double")


def percent(part: Column | str, total: Column | str, places: int = 1) -> Column:
    """Return ``part`` as a rounded percentage of ``total``; null if ``total`` is 0."""
    return _rounded_quotient(part, total, places, factor=100).cast("double")


def growth_percent(current: Column | str, previous: Column | str) -> Column:
    """Return the percentage change from ``previous`` to ``current``; null if ``previous`` is null or 0."""
    return percent(_to_column(current) - _to_column(previous), previous)
