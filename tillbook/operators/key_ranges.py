"""Key range filters for data skipping on large tables.

Ids increase over time, so each of a table's files holds a narrow id range, and most messages refer to recent rows. A
join cannot exploit that, but a range filter is pushed down to the scan, where Parquet statistics prune row groups and
pages.
"""

from __future__ import annotations

from heapq import nlargest
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

MAX_RANGES = 16

# Keys are bucketed by magnitude plus this many leading bits, which gives under 30,000 buckets for any input.
_POOL_BITS = 8


def in_key_ranges(keys_df: DataFrame, key: str) -> Column:
    """Build a range predicate on ``key`` that matches all its values in ``keys_df`` and few other integers.

    The predicate has at most ``MAX_RANGES`` ranges, split at the widest gaps between keys, and never matches nulls.
    Non-integer keys, such as email addresses, don't increase over time, so they only get a not-null check.
    """
    if not isinstance(keys_df.schema[key].dataType, IntegralType):
        return F.isnotnull(key)
    shift = f"CAST(greatest(log2(abs(CAST(`{key}` AS DOUBLE)) + 1) - {_POOL_BITS}, 0) AS INT)"
    grouped = keys_df.where(F.isnotnull(key)).groupBy(
        F.expr(shift), F.expr(f"shiftright(`{key}`, {shift})")
    )
    buckets = grouped.agg(F.min(key).alias("low"), F.max(key).alias("high"))
    bounds = buckets.select("low", "high").toArrow().sort_by("low")
    lows = bounds["low"].to_pylist()
    highs = bounds["high"].to_pylist()
    if not lows:
        return F.lit(False)
    split_indices = nlargest(
        MAX_RANGES - 1, range(1, len(lows)), key=lambda i: lows[i] - highs[i - 1]
    )
    ranges = pairwise([0, *sorted(split_indices), len(lows)])
    return F.expr(
        " OR ".join(
            f"`{key}` >= {lows[start]} AND `{key}` <= {highs[end - 1]}"
            for start, end in ranges
        )
    )
