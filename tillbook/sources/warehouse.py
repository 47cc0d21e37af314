"""A directory of Parquet tables with atomic multi-table commits.

Data is never overwritten. A job writes new Parquet directories, then commits them by creating a numbered manifest
that lists the directories of each table. Readers use the latest manifest, so they never see the partial writes of
a failed job::

    <folder>/<table>.parquet          an original input table
    <folder>/<table>/<write id>/      rows written by a job
    <folder>/_manifests/<n>.json      the table snapshot after the n-th commit
    <folder>/reports/<name>/          the current version of a CSV export

A manifest can reference directories in any location, so appends and upserts write only the affected rows.
"""

from __future__ import annotations

import dataclasses
import hashlib
import json
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.operators.combine import look_up
from tillbook.operators.latest import latest_per_key
from tillbook.schema import INPUT_SCHEMAS, STORED_TABLES
from tillbook.session import SKEW_JOIN_CONFIG, apply_config_defaults
from tillbook.sources import files, scratch
from tillbook.sources.tables import Source, Tables

# Above this count, a table's newest patches or appends are compacted to keep reads cheap under streaming writes.
MAX_INCREMENTS = 16

# Directory where exports are staged before publishing and archived once superseded.
EXPORT_VERSIONS = "_report_versions"


@dataclass(frozen=True)
class TableFiles:
    """A table's manifest entry. Rows in ``patches`` override rows in ``folders`` that have the same ``key``.

    ``revision`` increments on each change; ``properties`` holds metadata for the job that owns the table.
    """

    ddl: str
    folders: Sequence[str] = ()
    patches: Sequence[str] = ()
    key: Sequence[str] = ()
    revision: int = 0
    properties: dict[str, int] = field(default_factory=dict)
    partition_by: str | None = None


class Warehouse(Tables):
    """The latest committed snapshot of a directory's tables, plus this instance's uncommitted changes.

    Changes become visible to other readers on ``commit``. Only one writer per directory is supported at a time: a
    conflicting commit raises ``FileExistsError``, and the job can be safely retried. ``started_at`` is the commit
    count when the warehouse was last reset.
    """

    def __init__(self, spark: SparkSession, root_dir: str):
        super().__init__(self._read)
        self.spark = spark
        self.folder = files.qualify_path(spark, str(root_dir))
        self.tables = {
            name: TableFiles(ddl, [f"{self.folder}/{name}.parquet"])
            for name, ddl in INPUT_SCHEMAS.items()
        }
        self.exports: dict[str, str] = {}
        self.commits = self.started_at = 0
        self.manifests = f"{self.folder}/_manifests/*.json"
        latest_manifest_path = files.last_glob_path(spark, self.manifests)
        if latest_manifest_path:
            manifest = json.loads(files.read_text(spark, latest_manifest_path))
            self.commits = _commit_number(latest_manifest_path)
            self.tables = {
                name: TableFiles(**entry) for name, entry in manifest["tables"].items()
            }
            self.exports = manifest["exports"]
            self.started_at = manifest["started_at"]
        # Pending export changes for the next commit: export name to staging directory, or None to unpublish it.
        self._drafts: dict[str, str | None] = {}

    def start_from(self, data_dir: str) -> None:
        """Reset to a shallow clone of the tables in ``data_dir``, dropping the current tables and exports."""
        self.tables = Warehouse(self.spark, data_dir).tables
        self._drafts, self.exports = dict.fromkeys(self.exports), {}
        self.started_at = self.commits

    def has(self, name: str) -> bool:
        """Return whether the table is an input or has been written by a job."""
        return name in self.tables

    def version(self, name: str) -> int:
        """Return a fingerprint of a table's files, used to detect stale derived data."""
        entry = self.tables[name]
        return fingerprint(*sorted(self._scan(entry).inputFiles()), *entry.patches)

    def is_as_delivered(self, name: str) -> bool:
        """Return whether a table consists only of this directory's original ``<name>.parquet``."""
        entry = self.tables[name]
        return (
            list(entry.folders) == [f"{self.folder}/{name}.parquet"]
            and not entry.patches
        )

    def base_version(self, *names: str) -> int:
        """Return a fingerprint of the tables' base files that is stable across appends and upserts."""
        bases = (
            dataclasses.replace(
                self.tables[name], folders=self.tables[name].folders[:1]
            )
            for name in names
        )
        paths = sorted(
            path
            for base in bases
            for path in (*base.folders, *self._scan(base).inputFiles())
        )
        return fingerprint(self._manifest_path(self.started_at), *paths)

    def written_since(self, name: str, commit_number: int) -> DataFrame:
        """Return rows appended, upserted or deleted after a commit, plus any older rows compacted with them."""
        entry = self.tables[name]
        increments = [
            path
            for path in (*entry.folders[1:], *entry.patches)
            if _commit_number(path) > commit_number
        ]
        return (
            self._scan(TableFiles(entry.ddl, increments))
            if increments
            else self._scan(entry).limit(0)
        )

    def remember(self, name: str, **properties: int) -> None:
        """Add or update table properties."""
        entry = self.tables[name]
        self.tables[name] = dataclasses.replace(
            entry, properties=entry.properties | properties
        )

    def read_through(self, name: str, copy_name: str) -> DataFrame:
        """Read a table's current rows, substituting the re-sorted copy ``copy_name`` for its base directory."""
        entry = self.tables[name]
        return self._rows(
            dataclasses.replace(
                entry, folders=[*self.tables[copy_name].folders, *entry.folders[1:]]
            )
        )

    def unseen(self, df: DataFrame, name: str, key: str) -> DataFrame:
        """Return the rows of ``df`` whose ``key`` is not in the table, or all rows if the table does not exist."""
        if not self.has(name):
            return df
        return df.join(look_up(self.read(name).select(key), df, key), key, "left_anti")

    def new_folder(self, name: str) -> str:
        """Return a unique path for a new version of a table or export."""
        return f"{self.folder}/{name}/{self.commits + 1:08d}-{uuid.uuid4().hex[:12]}"

    def replace(
        self,
        name: str,
        df: DataFrame,
        partition_by: str | None = None,
        **properties: int,
    ) -> DataFrame:
        """Replace a table's contents with ``df`` and return the written table."""
        # A stored table can be partitioned by a column outside its schema, which appears only in directory names.
        partition_cols = (
            [partition_by] if partition_by and name in STORED_TABLES else []
        )
        df = _enforce_schema(name, df, *map(F.col, partition_cols))
        self.tables[name] = TableFiles(
            _schema_ddl(df.drop(*partition_cols)),
            [self._write(name, df, partition_by)],
            revision=self._entry(name, df).revision + 1,
            properties=properties,
            partition_by=partition_by,
        )
        return self.read(name)

    def append(self, name: str, df: DataFrame) -> None:
        """Append rows to a table, creating it if it does not exist."""
        entry = self._entry(name, df)
        if entry.patches:
            # A patch may hold a tombstone for the same key, which would also hide the appended row.
            self.upsert(name, df, entry.key)
            return
        df = _enforce_schema(name, df)
        data_dirs = entry.folders
        if len(data_dirs) > MAX_INCREMENTS:
            to_compact = self._newest_alike(data_dirs[1:])
            df = self._scan(TableFiles(entry.ddl, to_compact)).unionByName(df)
            data_dirs = data_dirs[: -len(to_compact)]
        self._change(name, entry, folders=[*data_dirs, self._write(name, df)])

    def upsert(
        self,
        name: str,
        df: DataFrame,
        key: Sequence[str],
        delete_if: Column | None = None,
    ) -> None:
        """Insert or replace rows by ``key``, which must be unique and non-null in ``df``.

        Rows matching ``delete_if`` delete their key from the table instead.
        """
        if not self.has(name):
            self.replace(name, df if delete_if is None else df.where(~delete_if))
            return
        entry = self.tables[name]
        tombstone_cols = [
            (F.lit(False) if delete_if is None else delete_if).alias("_deleted")
        ]
        patch_df = _enforce_schema(
            name,
            df,
            *tombstone_cols,
            F.lit(entry.revision).cast("bigint").alias("_revision"),
        )
        patch_dirs = entry.patches
        if len(patch_dirs) >= MAX_INCREMENTS:
            to_compact = self._newest_alike(patch_dirs)
            patch_df = self._read_patches(
                dataclasses.replace(entry, patches=to_compact)
            ).unionByName(patch_df)
            patch_df = latest_per_key(patch_df, key, ["_revision"])
            patch_dirs = patch_dirs[: -len(to_compact)]
        self._change(
            name,
            entry,
            patches=[*patch_dirs, self._write(name, patch_df)],
            key=list(key),
        )

    def export(self, name: str, staging_dir: str) -> None:
        """Register ``staging_dir`` for the next commit to move to the export path, which is stable across runs."""
        self._drafts[name], self.exports[name] = staging_dir, self._export_path(name)

    def commit(self) -> None:
        """Commit all table changes atomically, then archive the old exports and publish the new ones."""
        archive_dirs = {name: self.new_folder(EXPORT_VERSIONS) for name in self._drafts}
        tables = {
            name: dataclasses.asdict(entry) for name, entry in self.tables.items()
        }
        manifest = {
            "started_at": self.started_at,
            "exports": self.exports,
            "tables": tables,
        }
        files.create(
            self.spark,
            self._manifest_path(self.commits + 1),
            json.dumps(manifest, indent=1).encode(),
        )
        self.commits += 1
        for name, archive_dir in archive_dirs.items():
            files.move(self.spark, self._export_path(name), archive_dir)
            if staging_dir := self._drafts.pop(name):
                files.move(self.spark, staging_dir, self._export_path(name))

    def superseded_paths(self) -> list[str]:
        """List this warehouse's directories and manifests that the latest commit no longer references.

        They are never deleted automatically. Directories of an in-progress commit are excluded.
        """
        in_use = {
            path
            for entry in self.tables.values()
            for path in (*entry.folders, *entry.patches)
        }
        in_use.update([*self.exports.values(), self._manifest_path(self.commits)])
        written_paths = files.glob_paths(
            self.spark, f"{self.folder}/*/{'[0-9]' * 8}{{-{'[0-9a-f]' * 12},.json}}"
        )
        return [
            path
            for path in written_paths
            if path not in in_use and _commit_number(path) <= self.commits
        ]

    def _read(self, name: str) -> DataFrame:
        return self._rows(self.tables[name])

    def _scan(self, entry: TableFiles) -> DataFrame:
        skip_partition_discovery = (
            entry.partition_by is not None and f"{entry.partition_by} " not in entry.ddl
        )
        return self.spark.read.schema(entry.ddl).parquet(
            *entry.folders, recursiveFileLookup=skip_partition_discovery
        )

    def _rows(self, entry: TableFiles) -> DataFrame:
        df = self._scan(entry)
        if not entry.patches:
            return df
        key = list(entry.key)
        patch_df = self._read_patches(entry)
        if len(entry.patches) > 1:
            patch_df = latest_per_key(patch_df, key, ["_revision"])
        unchanged_df = df.join(
            self._read_patches(entry).select(key), key, "left_anti"
        ).select(df.columns)
        return unchanged_df.unionByName(
            patch_df.where(~F.col("_deleted")).select(df.columns)
        )

    def _read_patches(self, entry: TableFiles) -> DataFrame:
        return self.spark.read.schema(
            f"{entry.ddl}, _deleted boolean, _revision bigint"
        ).parquet(*entry.patches)

    def _newest_alike(self, paths: Sequence[str]) -> Sequence[str]:
        """Select the newest directories for size-tiered compaction, which limits write amplification."""
        count = 1
        total_size = files.size(self.spark, paths[-1])
        while (
            count < len(paths)
            and (size := files.size(self.spark, paths[-count - 1])) <= 2 * total_size
        ):
            count, total_size = count + 1, total_size + size
        return paths[-count:]

    def _export_path(self, name: str) -> str:
        return f"{self.folder}/reports/{name}"

    def _write(self, name: str, df: DataFrame, partition_by: str | None = None) -> str:
        path = self.new_folder(name)
        df.write.parquet(path, partitionBy=partition_by)
        return path

    def _entry(self, name: str, df: DataFrame) -> TableFiles:
        return self.tables.get(name) or TableFiles(_schema_ddl(df))

    def _change(self, name: str, entry: TableFiles, **changes: Sequence[str]) -> None:
        self.tables[name] = dataclasses.replace(
            entry, revision=entry.revision + 1, **changes
        )

    def _manifest_path(self, commit_number: int) -> str:
        return f"{self.folder}/_manifests/{commit_number:08d}.json"


def fingerprint(*paths: str) -> int:
    """Hash a list of paths to an integer that can be stored in table properties."""
    return int(hashlib.sha256("\n".join(paths).encode()).hexdigest()[:15], 16)


def _commit_number(path: str) -> int:
    """Parse the commit number from the prefix of a manifest or data directory name."""
    return int(path.rpartition("/")[2][:8])


def _schema_ddl(df: DataFrame) -> str:
    return ", ".join(f"{name} {data_type}" for name, data_type in df.dtypes)


def _enforce_schema(name: str, df: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select and cast a stored table's declared columns, then add ``extra_cols``. An invalid cast fails the write."""
    if name not in STORED_TABLES:
        return df.select("*", *extra_cols)
    return df.select(
        *[
            F.col(column.name).cast(column.type)
            for column in STORED_TABLES[name].fields
        ],
        *extra_cols,
    )


def open_tables(spark: SparkSession, source: Source) -> Tables:
    """Open a query's source tables. Queries run lazily, so skew join handling is configured on the session."""
    apply_config_defaults(spark, SKEW_JOIN_CONFIG)
    return source if isinstance(source, Tables) else Warehouse(spark, source)


@contextmanager
def changing(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> Iterator[Warehouse]:
    """Open a job's output warehouse and commit on success. Results staged inside the block are deleted on exit.

    A new ``output_dir`` is initialized with the tables of ``data_dir``. Without one, the job is a dry run that writes
    to a new directory under ``spark.checkpoint.dir``.
    """
    warehouse = Warehouse(spark, output_dir or scratch.new_folder(spark, "output"))
    if not warehouse.commits:
        warehouse.start_from(data_dir)
    with scratch.temporary_stages(spark):
        yield warehouse
        warehouse.commit()
