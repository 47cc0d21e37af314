from __future__ import annotations

import math
import random
from datetime import date
from decimal import Decimal
from fractions import Fraction

from tests.support import at, make_order_item, order
from tillbook.functions.dates import utc_date
from tillbook.functions.measures import sum_line_discounts, sum_line_values
from tillbook.functions.money import money_per, percent, ratio
from tillbook.schema import INPUT_SCHEMAS


def round_half_away_from_zero(value: Fraction, places: int) -> Decimal:
    units = math.floor(abs(value) * 10**places + Fraction(1, 2))
    return Decimal(units if value >= 0 else -units).scaleb(-places)


def test_quotients_are_rounded_once_from_the_exact_value(spark):
    rng = random.Random(1)
    edge_cases = [
        ("1.005", "1"),
        ("-1.005", "1"),
        ("0.05", "-10"),
        ("49999999999999.999999", "100000000000000000"),
    ]
    pairs = [tuple(map(Decimal, pair)) for pair in edge_cases] + [
        (
            Decimal(rng.randint(-(10**exponent), 10**exponent)) / 1000,
            Decimal(rng.randint(1, 10**exponent)) / 100,
        )
        for exponent in range(1, 19)
        for _ in range(40)
    ]
    df = spark.createDataFrame(pairs, "a decimal(38,6), b decimal(38,6)")
    actual = df.select(
        money_per("a", "b"), ratio("a", "b", 0), percent("a", "b"), percent("a", "b", 2)
    ).collect()
    for (a, b), row in zip(pairs, actual, strict=True):
        exact = Fraction(a) / Fraction(b)
        expected_ratios = (
            round_half_away_from_zero(exact, 0),
            round_half_away_from_zero(100 * exact, 1),
            round_half_away_from_zero(100 * exact, 2),
        )
        assert tuple(row) == (
            round_half_away_from_zero(exact, 2),
            *map(float, expected_ratios),
        )


def test_unrounded_sums_are_exact_for_large_line_values(spark):
    items = [
        make_order_item(
            1, 1, 1, quantity=2**31 - 1, price="999999.99", discount="0.0001"
        ),
        make_order_item(2, 1, 2, quantity=7, price="9999999999.99", discount="0.3333"),
        *[
            make_order_item(i, 2, i, quantity=i, price="0.07", discount="0.9999")
            for i in range(3, 200)
        ],
    ]
    total_discount = sum(
        quantity * price * discount for *_, quantity, price, discount in items
    )
    gross_total = sum(quantity * price for *_, quantity, price, _ in items)
    sums_df = spark.createDataFrame(items, INPUT_SCHEMAS["order_items"]).agg(
        sum_line_values(), sum_line_discounts()
    )
    assert tuple(sums_df.first()) == (gross_total - total_discount, total_discount)


def test_zero_or_null_divisor_returns_null(spark):
    df = spark.createDataFrame([(1, 0), (1, None), (None, 1)], "a bigint, b bigint")
    assert {
        tuple(row)
        for row in df.select(money_per("a", "b"), percent("a", "b")).collect()
    } == {(None, None)}


def test_utc_date_ignores_session_time_zone(spark):
    timestamps_df = spark.createDataFrame(
        [(at(-0.000001),), (at(0),)], "instant timestamp"
    )
    assert [row[0] for row in timestamps_df.select(utc_date("instant")).collect()] == [
        date(2026, 8, 31),
        date(2026, 9, 1),
    ]
