"""Storage-independent access to the retail tables by name."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from tillbook.schema import INPUT_SCHEMAS


class Tables:
    """Exposes each input table as an attribute, such as ``tables.order_headers``.

    ``read`` maps a table name to a DataFrame with the declared columns, so ``Tables(spark.table)`` runs queries
    against a catalog and ``Tables(frames.get)`` against a dictionary of DataFrames. ``shared`` caches the fact tables
    that a job reuses across queries, keyed by the function that builds them.
    """

    def __init__(self, read: Callable[[str], DataFrame]):
        self.read = read
        self.shared: dict[Callable[[Tables], DataFrame], DataFrame] = {}

    def has(self, name: str) -> bool:
        """Return whether the table can be read."""
        return name in INPUT_SCHEMAS

    def __getattr__(self, name: str) -> DataFrame:
        if name not in INPUT_SCHEMAS:
            raise AttributeError(name)
        return self.read(name)


# Query input: a directory of Parquet tables, a job's output directory, or an existing Tables instance.
Source = str | Tables
