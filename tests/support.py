"""Test helpers for building small input tables and comparing results."""

from __future__ import annotations

import csv
from collections import namedtuple
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal
from pathlib import Path
from urllib.parse import urlparse

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from tillbook.schema import INPUT_SCHEMAS
from tillbook.sql_statements import statement

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "decimal(12,2)": pa.decimal128(12, 2),
    "decimal(5,4)": pa.decimal128(5, 4),
    "array<bigint>": pa.list_(pa.int64()),
    "array<int>": pa.list_(pa.int32()),
}


def at(seconds: float) -> datetime:
    """Return the timestamp ``seconds`` after 2026-09-01 00:00:00 UTC."""
    return datetime(2026, 9, 1, tzinfo=timezone.utc) + timedelta(seconds=seconds)


# The people, addresses and products in these builders are synthetic test data.
def make_customer(customer_id, name="Ada", email=None, city="Northam", state="Uplands"):
    return (
        customer_id,
        name,
        email or f"c{customer_id}@shop.example",
        None,
        city,
        state,
        date(2023, 1, 1),
    )


def make_product(
    product_id,
    price="10.00",
    cost="4.00",
    stock=10,
    active=True,
    category="Toys",
    name="Kite",
):
    return product_id, name, category, Decimal(price), Decimal(cost), stock, active


def order(
    order_id,
    customer_id=1,
    day="2026-01-15",
    status="COMPLETED",
    total="10.00",
    channel="WEB",
):
    return (
        order_id,
        customer_id,
        date.fromisoformat(day),
        status,
        channel,
        Decimal(total),
    )


def make_order_item(
    item_id, order_id, product_id, quantity=1, price="10.00", discount="0"
):
    return item_id, order_id, product_id, quantity, Decimal(price), Decimal(discount)


def make_payment(
    payment_id, order_id, amount="10.00", status="PAID", day="2026-01-15", method="UPI"
):
    return (
        payment_id,
        order_id,
        date.fromisoformat(day),
        Decimal(amount),
        method,
        status,
    )


def add_file(folder: str | Path, table_name: str, rows: list[tuple]) -> None:
    """Append rows to an input table as a new Parquet part file."""
    columns = [column.split() for column in INPUT_SCHEMAS[table_name].split(", ")]
    schema = pa.schema({column: ARROW_TYPES[dtype] for column, dtype in columns})
    table_folder = Path(folder, f"{table_name}.parquet")
    table_folder.mkdir(parents=True, exist_ok=True)
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )
    pq.write_table(
        table, table_folder / f"part-{len(list(table_folder.iterdir())):03d}.parquet"
    )


def write_tables(folder: str | Path, **tables: list[tuple]) -> str:
    assert set(tables) <= set(INPUT_SCHEMAS)
    for name in INPUT_SCHEMAS:
        add_file(folder, name, tables.get(name, []))
    return str(folder)


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect a DataFrame or Arrow table as named tuples, preserving row order."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    record_type = namedtuple("Record", table.column_names)
    return [
        record_type(*values)
        for values in zip(*[column.to_pylist() for column in table.columns])
    ]


def collect_sorted_rows(result: DataFrame | pa.Table | list[tuple]) -> list[tuple]:
    rows = result if isinstance(result, list) else collect_rows(result)
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def read_input_rows(folder: str, table_name: str) -> list[tuple]:
    return collect_rows(pq.read_table(f"{folder}/{table_name}.parquet"))


def read_csv_rows(folder: str) -> list[dict]:
    """Read a CSV export without Spark, as an external consumer would."""
    rows = []
    for part in sorted(Path(urlparse(folder).path).glob("*.csv")):
        with part.open(encoding="utf-8", newline="") as csv_file:
            rows += csv.DictReader(csv_file)
    return rows


def run_sql(folder: str, sql: str) -> pa.Table:
    """Run SQL in DuckDB over an input folder."""
    with duckdb.connect() as connection:
        for name in INPUT_SCHEMAS:
            connection.register(name, pq.read_table(f"{folder}/{name}.parquet"))
        return connection.sql(sql).to_arrow_table()


def run_reference_query(folder: str, query_name: str) -> pa.Table:
    """Run a query's reference SQL in DuckDB to get its expected result."""
    return run_sql(folder, statement(query_name))


def assert_same_rows(actual, expected) -> None:
    """Assert that rows are equal, ignoring order. Floats use a relative tolerance; other values must match exactly."""

    def approx_row(row):
        return tuple(
            pytest.approx(value, rel=1e-9) if isinstance(value, float) else value
            for value in row
        )

    assert list(map(tuple, collect_sorted_rows(actual))) == list(
        map(approx_row, collect_sorted_rows(expected))
    )


def executed_plan(df: DataFrame) -> str:
    """Execute a DataFrame and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def started_together(
    scenario: Callable[[str], object], names: Iterable[str]
) -> Iterator[dict[str, Future]]:
    """Run a scenario concurrently for each name, since jobs on small tables leave most cores idle."""
    pool = ThreadPoolExecutor(7)
    try:
        yield {name: pool.submit(scenario, name) for name in names}
    finally:
        pool.shutdown(cancel_futures=True)


def selected_names(request: pytest.FixtureRequest, test_name: str) -> list[str]:
    """Return the values of a test's ``name`` parameter selected in this pytest session."""
    items = [item for item in request.session.items if item.originalname == test_name]
    return list(dict.fromkeys(item.callspec.params["name"] for item in items))
