"""Quarantine and deduplication helpers for feeds with late, duplicate or partial deliveries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillbook.operators.combine import look_up
from tillbook.schema import FEED_SCHEMAS
from tillbook.sources.scratch import stage
from tillbook.sources.warehouse import Warehouse


def quarantine(warehouse: Warehouse, feed: str, validated_df: DataFrame) -> None:
    """Append messages with a ``reject_reason`` to ``<feed>_quarantine``, skipping those already quarantined."""
    table = f"{feed}_quarantine"
    columns = StructType.fromDDL(FEED_SCHEMAS[feed]).names
    rejected_df = validated_df.where(F.isnotnull("reject_reason")).select(
        *columns, "reject_reason"
    )
    warehouse.append(table, warehouse.unseen(rejected_df, table, columns[0]))


def quarantine_overflows(
    warehouse: Warehouse, table: str, df: DataFrame, key: str, is_in_range: Column
) -> None:
    """Upsert rows with overflowing values into the quarantine table, and delete entries that are now in range."""
    if warehouse.has(table) or not df.where(~is_in_range).isEmpty():
        warehouse.upsert(
            table,
            df.withColumn("reject_reason", F.lit("TOO_LARGE")),
            [key],
            delete_if=is_in_range,
        )


def drop_superseded(
    warehouse: Warehouse,
    messages_df: DataFrame,
    state_table: str,
    key: str,
    message_id_col: str,
) -> DataFrame:
    """Drop messages that are not newer than the last applied message for their ``key`` in ``state_table``."""
    if not warehouse.has(state_table):
        return messages_df
    version = F.struct("changed_at", message_id_col)
    last_applied_df = look_up(warehouse.read(state_table), messages_df, key).select(
        key, version.alias("applied")
    )
    is_newer = F.isnull("applied") | (version > F.col("applied"))
    return stage(
        messages_df.join(last_applied_df, key, "left").where(is_newer).drop("applied")
    )
