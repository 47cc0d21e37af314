"""Exact global rankings that avoid a single-partition sort."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.operators.combine import run_concurrently
from tillbook.operators.ordered import get_rows_at_ranks, scan_in_order
from tillbook.sources.scratch import stage


def number_rows(
    df: DataFrame, name: str, order_cols: Sequence[Column], offset: int = 0
) -> DataFrame:
    """Add consecutive row numbers starting at ``offset + 1``. ``order_cols`` must be numeric and together unique."""
    return scan_in_order(df, order_cols, running={name: F.lit(1)}).withColumn(
        name, F.col(name) + offset
    )


def get_max_id(df: DataFrame, id_col: str) -> int:
    """Return the maximum id, or 0 if there are no rows, for use as the offset for new ids."""
    return df.agg(F.max(id_col)).first()[0] or 0


def rank_distinct_values(df: DataFrame, value_col: str) -> DataFrame:
    """Return one row per distinct value of ``value_col``, with its row count as ``peers``.

    ``dense_rank`` ranks the values in descending order. ``cumulative_rows`` and ``cumulative_value`` are the
    count and the sum of all rows with at least this value.
    """
    value_counts = stage(
        df.groupBy(value_col).agg(
            F.count("*").alias("peers"), F.sum(value_col).alias("_sum")
        )
    )
    running = {
        "dense_rank": F.lit(1),
        "cumulative_rows": F.col("peers"),
        "cumulative_value": F.col("_sum"),
    }
    return scan_in_order(value_counts, [-F.col(value_col)], running=running).drop(
        "_sum"
    )


def rank_descending(df: DataFrame, value_col: str, tiebreaker: str) -> DataFrame:
    """Rank all rows by descending ``value_col``. ``df`` should be cheap to rescan.

    Adds the columns of ``rank_distinct_values``, ``rank`` as in SQL, and ``row_num``, which breaks ties by
    ascending ``tiebreaker``. A heavily skewed value is split across tasks like any hot key.
    """
    numbered_ties, value_ranks = run_concurrently(
        df.sparkSession,
        lambda: scan_in_order(
            df, [F.col(tiebreaker)], key=value_col, running={"_place": F.lit(1)}
        ),
        lambda: rank_distinct_values(df, value_col),
    )
    rank_offset = F.col("cumulative_rows") - F.col("peers")
    return (
        numbered_ties.join(value_ranks, value_col)
        .withColumns(
            {"rank": rank_offset + 1, "row_num": rank_offset + F.col("_place")}
        )
        .drop("_place")
    )


def tile_boundaries(row_count: int, num_tiles: int) -> list[int]:
    """Return the last row number of every tile but the final one. Sizes differ by at most one, larger tiles first."""
    size, remainder = divmod(row_count, num_tiles)
    return [tile * size + min(tile, remainder) for tile in range(1, num_tiles)]


def tile_number(boundary_flags: Sequence[Column]) -> Column:
    """Return a row's 1-based tile number, given one flag per tile boundary that is true if the row sorts after it."""
    return sum(
        (flag.cast("bigint") for flag in boundary_flags), F.lit(1).cast("bigint")
    )


def ntile(row_number: Column, row_count: int, num_tiles: int) -> Column:
    """Compute SQL's NTILE from an existing 1-based row number."""
    return tile_number(
        [row_number > end for end in tile_boundaries(row_count, num_tiles)]
    )


def with_ntiles(
    df: DataFrame, measures: Mapping[str, Column], tiebreaker: str, num_tiles: int
) -> DataFrame:
    """Add an exact SQL NTILE column for each numeric measure, in ascending order. ``df`` should be cheap to rescan.

    Only the tile boundary rows are collected. Every row is then compared with those few boundaries, so the
    table is neither sorted nor joined.
    """
    row_count = df.count()
    tile_ends = tile_boundaries(row_count, num_tiles) if row_count else []
    unpivoted = df.select(
        tiebreaker, F.posexplode(F.array(*measures.values())).alias("measure", "value")
    )
    ranks = [
        index * row_count + end for index in range(len(measures)) for end in tile_ends
    ]
    boundaries = get_rows_at_ranks(
        unpivoted, [F.col("measure"), F.col("value"), F.col(tiebreaker)], ranks
    )

    def assign_tile(index: int, measure: Column) -> Column:
        boundary_flags = [
            (measure > boundary.value)
            | ((measure == boundary.value) & (F.col(tiebreaker) > boundary[tiebreaker]))
            for boundary in boundaries
            if boundary.measure == index
        ]
        return tile_number(boundary_flags)

    return df.withColumns(
        {
            name: assign_tile(index, measures[name])
            for index, name in enumerate(measures)
        }
    )
