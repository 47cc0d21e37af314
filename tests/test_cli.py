from __future__ import annotations

from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from tests.support import (
    assert_same_rows,
    make_customer,
    order,
    make_product,
    collect_rows,
)
from tillbook.cli import main
from tillbook.registry import find_queries


@pytest.fixture
def run(spark, shop, tmp_path_factory):
    folder = shop(
        customers=[make_customer(1), make_customer(2)],
        products=[
            make_product(1, category="Toys"),
            make_product(2, category="Crafts, Décor"),
            make_product(3, category="Garden"),
        ],
        order_headers=[
            order(1, day="2026-01-09", total="1.00"),
            order(2, day="2026-01-10", total="0.02"),
            order(3, day="2026-01-20", total="0.03"),
            order(4, day="2026-01-15", status="RETURNED"),
            order(5, customer_id=9, day="2026-01-21"),
        ],
    )

    def run_command(*args: str) -> list[tuple]:
        output_path = tmp_path_factory.mktemp("result") / "rows"
        assert (
            main([*args, "--input", folder, "--parquet", str(output_path)], spark) == 0
        )
        return collect_rows(pq.read_table(output_path))

    return run_command


def test_help_lists_every_query(capsys):
    with pytest.raises(SystemExit):
        main(["query", "--help"])
    assert set(find_queries()) <= set(capsys.readouterr().out.split())


def test_functions_and_views_are_callable_from_sql(run):
    assert (
        run(
            "sql", "SELECT * FROM revenue_between(DATE '2026-01-31', DATE '2026-01-01')"
        )
        == []
    )
    assert run(
        "sql",
        "SELECT customer_lifetime_value(9) AS known, customer_lifetime_value(77) AS other",
    ) == [(10, 0)]
    values = run(
        "sql",
        "SELECT customer_id, customer_lifetime_value(customer_id) AS value FROM customer_value",
    )
    assert_same_rows(values, [(1, Decimal("1.05")), (2, 0)])


def test_session_preserves_existing_config_and_applies_defaults(spark):
    assert spark.conf.get("spark.sql.session.timeZone") == "Pacific/Honolulu"
    assert spark.conf.get("spark.sql.adaptive.forceOptimizeSkewedJoin") == "true"
