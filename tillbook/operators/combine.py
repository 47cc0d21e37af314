"""Helpers for unions, joins and concurrent Spark actions."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from functools import reduce
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tillbook.operators.key_ranges import in_key_ranges
from tillbook.sources.scratch import stage

Result = TypeVar("Result")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name. All inputs must have the same columns."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def skew_safe_left_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Left join two DataFrames without losing parallelism when ``right`` is skewed on the join key.

    Spark can split a skewed partition on either side of an inner join, but not on the nullable side of an outer join.
    """
    unmatched = left.join(right.select(key).distinct(), key, "left_anti")
    return left.join(right, key).unionByName(unmatched, allowMissingColumns=True)


def look_up(table: DataFrame, lookup_keys: DataFrame, *key_columns: str) -> DataFrame:
    """Stage the rows of a large ``table`` that match ``lookup_keys`` on ``key_columns``.

    An outer or anti join of a few rows to a large table shuffles the entire table. Joining to this subset instead
    costs one scan of the relevant key ranges, provided there are few enough keys for Spark to broadcast.
    """
    pruned = table.where(in_key_ranges(lookup_keys, key_columns[0]))
    return stage(
        pruned.join(
            lookup_keys.select(*key_columns).distinct(), list(key_columns), "left_semi"
        )
    )


def without_broadcast(df: DataFrame) -> DataFrame:
    """Hint that the next join should be a sort-merge join. Use this when both sides are of similar size.

    Broadcasting would collect the rows on the driver without avoiding the shuffle of any large table.
    """
    return df.hint("merge")


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run independent Spark actions concurrently, so that straggler tasks don't leave the cluster idle.

    Waits for all actions to finish, then returns their results in order or raises the first failure.
    """
    with ThreadPoolExecutor(len(actions) or 1) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]
