"""Skew-tolerant running totals, lag and lead over groups of any size.

A Spark window sorts each group in one task, which stalls on a hot key and on a global ranking. Here an oversized
group is range-partitioned into slices. The window runs within each slice, and values that cross slice boundaries
come from a one-row-per-slice summary. The rows themselves are still shuffled only once.

The cut points are sampled once and embedded in the plan as literals. A row's slice therefore depends only on its
values and is deterministic across task retries. A poor sample can cause skew, but never incorrect results.
"""

from __future__ import annotations

import json
from bisect import bisect_left
from collections import Counter
from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

# Caps the size of the sample, the cut points and the broadcast summary, regardless of input size.
MAX_SLICES = 16_384
SAMPLES_PER_SLICE = 24

# Slices are hash-partitioned, so several per partition balance the load. The default slice count avoids tiny slices.
SLICES_PER_PARTITION = 4
MIN_SLICE_ROWS = 256


def scan_in_order(
    df: DataFrame,
    order_cols: Sequence[Column],
    *,
    key: str | None = None,
    running: Mapping[str, Column] | None = None,
    previous: Mapping[str, Column] | None = None,
    following: Mapping[str, Column] | None = None,
    slices: int | None = None,
) -> DataFrame:
    """Add window columns in ascending ``order_cols`` order, partitioned by ``key`` if given.

    ``running`` defines cumulative sums including the current row, so summing 1 gives a row number. ``previous`` and
    ``following`` define lag and lead columns, which are null at group boundaries. The key, order columns and values
    must not be null, and the key and order columns must be numeric and together unique.

    ``df`` is scanned several times, mostly for its order columns only; stage it if it is expensive to compute.
    """
    running, previous, following = running or {}, previous or {}, following or {}
    key_cols = [key] if key else []
    positioned = _with_position(df, [*map(F.col, key_cols), *order_cols])
    cut_points = _cut_points(positioned, slices, keyed=bool(key_cols))
    sliced = _assign_slices(positioned, cut_points)

    slice_window = Window.partitionBy(*key_cols, "_slice").orderBy(*order_cols)
    windowed = sliced.withColumns(
        {
            name: F.sum(value).over(_cumulative_frame(slice_window, 0))
            for name, value in running.items()
        }
        | {name: F.lag(value).over(slice_window) for name, value in previous.items()}
        | {name: F.lead(value).over(slice_window) for name, value in following.items()}
    )
    added_cols = [*running, *previous, *following]
    if not cut_points:
        return windowed.select(*df.columns, *added_cols)

    if key:
        key_type = df.schema[key].dataType
        hot_keys = sorted({point["part0"] for point in cut_points})
        sliced = sliced.where(
            F.col(key).isin([F.lit(value).cast(key_type) for value in hot_keys])
        )
    summary_window = Window.partitionBy(*key_cols).orderBy("_slice")
    summaries = sliced.groupBy(*key_cols, "_slice").agg(
        *[F.sum(value).alias(name) for name, value in running.items()],
        *[F.max_by(value, "_position").alias(name) for name, value in previous.items()],
        *[
            F.min_by(value, "_position").alias(name)
            for name, value in following.items()
        ],
    )
    carryover = F.struct(
        *[
            F.zeroifnull(F.sum(name).over(_cumulative_frame(summary_window, -1))).alias(
                name
            )
            for name in running
        ],
        *[F.lag(name).over(summary_window).alias(name) for name in previous],
        *[F.lead(name).over(summary_window).alias(name) for name in following],
    )
    # Safe to broadcast: one row per slice of a split group, so fewer than 2 * MAX_SLICES rows.
    carryover_df = F.broadcast(
        summaries.select(*key_cols, "_slice", carryover.alias("_carried"))
    )
    return windowed.join(carryover_df, [*key_cols, "_slice"], "left").select(
        *df.columns,
        *[
            (F.col(name) + F.zeroifnull(f"_carried.{name}")).alias(name)
            for name in running
        ],
        *[
            F.coalesce(name, f"_carried.{name}").alias(name)
            for name in (*previous, *following)
        ],
    )


def get_rows_at_ranks(
    df: DataFrame, order_cols: Sequence[Column], ranks: Sequence[int]
) -> list[Row]:
    """Collect the rows at a few 1-based ``ranks``. ``order_cols`` must be numeric and together unique.

    Row counts per slice identify the slices containing those ranks, and only these are shuffled and sorted.
    """
    if not ranks:
        return []
    positioned = _with_position(df, order_cols)
    sliced = _assign_slices(
        positioned, _cut_points(positioned, slices=None, keyed=False)
    )
    slice_ids, sizes = zip(*sorted(sliced.groupBy("_slice").count().collect()))
    offsets = list(accumulate(sizes, initial=0))
    slice_indices = [bisect_left(offsets, rank) - 1 for rank in ranks]
    locations = [
        (slice_ids[index], rank - offsets[index])
        for index, rank in zip(slice_indices, ranks)
    ]
    matched = (
        sliced.where(F.col("_slice").isin([slice_id for slice_id, _ in locations]))
        .withColumn(
            "_spot",
            F.array(
                "_slice",
                F.row_number().over(Window.partitionBy("_slice").orderBy(*order_cols)),
            ),
        )
        .where(F.col("_spot").isin([F.lit(list(loc)) for loc in locations]))
    )
    rows_by_location = {
        tuple(loc): row
        for loc, row in matched.select("_spot", F.struct(*df.columns)).collect()
    }
    return [rows_by_location[loc] for loc in locations]


def _with_position(df: DataFrame, order_cols: Sequence[Column]) -> DataFrame:
    return df.withColumn(
        "_position",
        F.struct(*[col.alias(f"part{index}") for index, col in enumerate(order_cols)]),
    )


def _cumulative_frame(window: WindowSpec, offset: int) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, offset)


def _cut_points(
    positioned: DataFrame, slices: int | None, keyed: bool
) -> list[dict[str, str]]:
    """Sample ascending cut points that split the rows about evenly. Values are strings to preserve precision."""
    row_count = positioned.count()
    if slices is None:
        shuffle_partitions = int(
            positioned.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        slices = min(
            SLICES_PER_PARTITION * shuffle_partitions, row_count // MIN_SLICE_ROWS
        )
    slices = min(slices, MAX_SLICES)
    if slices < 2 or row_count == 0:
        return []
    sample = positioned.select("_position").sample(
        min(1.0, slices * SAMPLES_PER_SLICE / row_count), seed=0
    )
    step = F.ceil(F.size("positions") / slices)
    quantiles = F.filter(
        "positions", lambda _, index: (index > 0) & (index % step == 0)
    )
    json_df = sample.agg(
        F.sort_array(F.collect_list("_position")).alias("positions")
    ).select(F.to_json(quantiles))
    cut_points = json.loads(json_df.first()[0], parse_int=str, parse_float=str)
    if not keyed:
        return cut_points
    # A key with only one cut point is no larger than two slices, so it is not split.
    counts_by_key = Counter(point["part0"] for point in cut_points)
    return [point for point in cut_points if counts_by_key[point["part0"]] > 1]


def _assign_slices(
    positioned: DataFrame, cut_points: list[dict[str, str]]
) -> DataFrame:
    """Add ``_slice``, the number of cut points at or before the row, found by binary search."""
    position_type = positioned.schema["_position"].dataType
    json_schema = (
        f"array<struct<{', '.join(f'{name}: string' for name in position_type.names)}>>"
    )
    cut_array = F.from_json(F.lit(json.dumps(cut_points)), json_schema).cast(
        ArrayType(position_type.toNullable())
    )
    slice_id = F.col("_slice")
    sliced = positioned.withColumn("_slice", F.lit(0))
    for power in reversed(range(len(cut_points).bit_length())):
        at_or_after_cut = F.get(cut_array, slice_id + (2**power - 1)) <= F.col(
            "_position"
        )
        sliced = sliced.withColumn(
            "_slice", F.when(at_or_after_cut, slice_id + 2**power).otherwise(slice_id)
        )
    # The optimiser expands a join key through projections, tripling the expression each time. A generator stops this.
    return (
        sliced.withColumn("_slice", F.explode(F.array(slice_id)))
        if cut_points
        else sliced
    )
