"""Table layouts sorted by lookup key to enable data skipping with Parquet statistics."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.operators.combine import run_concurrently, union_all
from tillbook.schema import STORED_TABLES
from tillbook.sources.warehouse import Warehouse, changing, fingerprint

STATISTICS_TABLE = "access_path_statistics"

# Each base table is sorted by its first key and has a sorted copy for each additional key.
ACCESS_PATHS = {
    "order_headers": [("order_date",), ("customer_id",), ("status", "order_date")],
    "order_items": [("order_id",), ("product_id",)],
    "payments": [("order_id",), ("payment_status", "payment_date")],
    "customers": [("city",)],
    "products": [("category",)],
}


def lay_out_tables(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Rewrite the five tables sorted by their nine lookup keys, then store and return per-key statistics.

    Every query can run on the output. Orders are partitioned by year so that date range filters skip other years,
    and order items and payments are clustered by order ID. The statistics include each table's row count and each
    key's distinct count, most frequent value (the smallest on ties) and that value's row count.
    """
    with changing(spark, data_dir, output_dir) as warehouse:
        run_concurrently(
            spark,
            *[partial(_write_sorted_layouts, warehouse, name) for name in ACCESS_PATHS],
        )
        key_stats = (
            _compute_key_statistics(warehouse, name, key)
            for name, keys in ACCESS_PATHS.items()
            for key in keys
        )
        stats_df = warehouse.replace(STATISTICS_TABLE, union_all(key_stats))
    return stats_df


def find_rows(warehouse: Warehouse, name: str, **filters: object) -> DataFrame:
    """Return a table's current rows matching ``filters``, using the layout sorted by those columns if one exists.

    A tuple specifies an inclusive range, as in ``find_rows(warehouse, "order_headers", order_date=(start, end))``.
    """
    df = _read_sorted_by(
        warehouse,
        name,
        next((key for key in ACCESS_PATHS[name] if set(key) == set(filters)), ()),
    )
    for column, value in filters.items():
        df = df.where(
            F.col(column).between(*value)
            if isinstance(value, tuple)
            else F.col(column) == value
        )
    return df


def _copy_name(name: str, key: Sequence[str]) -> str:
    return f"{name}_by_{'_'.join(key)}"


def _read_sorted_by(warehouse: Warehouse, name: str, key: Sequence[str]) -> DataFrame:
    """Read the copy sorted by ``key``, including later appends and patches.

    Falls back to the base table if there is no copy or the base table was rewritten after the copy was created.
    """
    copy_table = _copy_name(name, key)
    base_fingerprint = fingerprint(warehouse.tables[name].folders[0])
    is_copy_valid = (
        warehouse.has(copy_table)
        and warehouse.tables[copy_table].properties["base"] == base_fingerprint
    )
    return (
        warehouse.read_through(name, copy_table)
        if is_copy_valid
        else warehouse.read(name)
    )


def _write_sorted_layouts(warehouse: Warehouse, name: str) -> None:
    def cluster_by(df: DataFrame, *key: str) -> DataFrame:
        # Use the table's ID as a tiebreaker so that a hot key can be split across multiple files.
        return df.repartitionByRange(*key, STORED_TABLES[name].id).sortWithinPartitions(
            *key
        )

    (base_key, *secondary_keys), df = ACCESS_PATHS[name], warehouse.read(name)
    if name == "order_headers":
        clustered_df = cluster_by(
            df.withColumn("order_year", F.year("order_date")), "order_year", *base_key
        )
        df = warehouse.replace(name, clustered_df, "order_year")
    else:
        df = warehouse.replace(name, cluster_by(df, *base_key))
    base_fingerprint = fingerprint(warehouse.tables[name].folders[0])
    for key in secondary_keys:
        warehouse.replace(
            _copy_name(name, key), cluster_by(df, *key), base=base_fingerprint
        )


def _compute_key_statistics(
    warehouse: Warehouse, name: str, key: Sequence[str]
) -> DataFrame:
    key_string = F.concat_ws(",", *[F.col(column).cast("string") for column in key])
    return (
        _read_sorted_by(warehouse, name, key)
        .groupBy(*key)
        .count()
        .agg(
            F.lit(name).alias("table_name"),
            F.lit(",".join(key)).alias("access_key"),
            F.zeroifnull(F.sum("count")).alias("row_count"),
            F.count("*").alias("distinct_keys"),
            F.min_by(key_string, F.struct(-F.col("count"), *key)).alias("top_key"),
            F.zeroifnull(F.max("count")).alias("top_rows"),
        )
    )
