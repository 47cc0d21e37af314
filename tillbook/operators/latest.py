"""Deduplication to the latest row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate on ``key_cols``, keeping the row that sorts last by ``order_cols``.

    Uses an aggregate rather than a window, so partial aggregation shuffles only one row per key from each task.
    """
    value_cols = [name for name in df.columns if name not in (*key_cols, *order_cols)]
    latest = df.groupBy(*key_cols).agg(
        F.max(F.struct(*order_cols, *value_cols)).alias("_latest")
    )
    return latest.select(*key_cols, "_latest.*").select(df.columns)
