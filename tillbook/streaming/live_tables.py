"""Incrementally maintained aggregates over raw input files or tables modified by jobs."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.operators.combine import union_all
from tillbook.operators.key_ranges import in_key_ranges
from tillbook.sources import files
from tillbook.sources.scratch import stage
from tillbook.sources.tables import Tables
from tillbook.sources.warehouse import Warehouse, fingerprint
from tillbook.streaming.runner import read_commits, read_stream, run_stream


@dataclass(frozen=True)
class LiveTable:
    """A materialized ``aggregate`` of the ``inputs`` tables, with one row per ``key`` value.

    The key is defined by expressions over an input row, whose values no job changes for an existing row. ``witness``
    names a non-key result column that is never null, so a null in it marks a group to delete.
    """

    name: str
    inputs: Sequence[str]
    key: Mapping[str, Column]
    aggregate: Callable[[Tables], DataFrame]
    witness: str

    def maintain(
        self,
        spark: SparkSession,
        data_dir: str,
        output_dir: str | None,
        files_per_batch: int | None,
        every: str | None,
    ) -> DataFrame:
        """Refresh the table from ``data_dir``, once or on a trigger interval, and return it.

        Raw input tables are append-only, so they are aggregated in Spark's state store. A job's output also has
        updates and deletes, so the groups affected by each commit are recomputed instead.
        """
        source = Warehouse(spark, data_dir)
        if all(map(source.is_as_delivered, self.inputs)):
            agg_df = self.aggregate(
                Tables(lambda name: read_stream(spark, data_dir, name, files_per_batch))
            )
            return run_stream(
                agg_df, self._upsert, self.name, data_dir, output_dir, every
            ).read(self.name)

        if (
            every
            and output_dir
            and files.qualify_path(spark, str(output_dir)) == source.folder
        ):
            raise ValueError(
                "A stream that keeps following a job's output needs an output folder of its own."
            )

        def refresh_table(warehouse: Warehouse, _commits: DataFrame) -> None:
            self._catch_up(warehouse, Warehouse(spark, data_dir))

        commits = read_commits(source)
        stream_name = f"{self.name}-after-{fingerprint(source.folder)}"
        return run_stream(
            commits, refresh_table, self.name, data_dir, output_dir, every, stream_name
        ).read(self.name)

    def _upsert(self, warehouse: Warehouse, updates_df: DataFrame) -> None:
        warehouse.upsert(
            self.name, updates_df, list(self.key), delete_if=F.isnull(self.witness)
        )

    def _catch_up(self, warehouse: Warehouse, source: Warehouse) -> None:
        """Recompute groups changed since the last processed commit, or all groups if an input was rewritten."""
        properties = (
            warehouse.tables[self.name].properties if warehouse.has(self.name) else {}
        )
        base_version = source.base_version(*self.inputs)
        if properties.get("source_base") == base_version:
            self._upsert(
                warehouse, self._touched_groups(source, properties["source_commits"])
            )
        else:
            warehouse.replace(self.name, self.aggregate(source))
        warehouse.remember(
            self.name, source_base=base_version, source_commits=source.commits
        )

    def _touched_groups(self, source: Warehouse, last_commit: int) -> DataFrame:
        """Recompute the groups changed since ``last_commit``. Groups with no remaining rows have null aggregates."""
        keys = list(self.key)
        changed_dfs = (source.written_since(name, last_commit) for name in self.inputs)
        groups = stage(
            union_all(
                df.withColumns(dict(self.key)).select(keys) for df in changed_dfs
            ).distinct()
        )
        range_filter = (
            in_key_ranges(groups, keys[0])
            if groups.dtypes[0][1] == "bigint"
            else F.lit(True)
        )

        def read_group_rows(name: str) -> DataFrame:
            df = source.read(name)
            return (
                df.withColumns(dict(self.key))
                .where(range_filter)
                .join(groups, keys, "left_semi")
                .select(df.columns)
            )

        return groups.join(self.aggregate(Tables(read_group_rows)), keys, "left")
