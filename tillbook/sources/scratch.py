"""Materialize intermediate results in the shared checkpoint directory so they survive executor loss."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from tillbook.sources import files

_temporary_stages: ContextVar[list[str]] = ContextVar("temporary_stages")
_stage_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def _get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the configured checkpoint directory. Only local sessions fall back to a temporary directory."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if not re.fullmatch(r"local(\[.*])?", sc.master):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="tillbook-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared checkpoint directory without creating it."""
    return f"{_get_checkpoint_dir(spark).rstrip('/')}/tillbook-{purpose}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize ``df`` and truncate its lineage. Use for state carried between loop iterations."""
    _get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def stage(df: DataFrame, reader: SparkSession | None = None) -> DataFrame:
    """Materialize ``df`` as Parquet. Use for results that are read repeatedly or joined to large tables.

    Later reads benefit from column pruning and accurate size statistics. Spark broadcasts the result if it is under
    the broadcast threshold, which avoids shuffling the other side of a join, and otherwise plans a shuffle join
    whose skewed partitions it can split. It can do neither for an aggregate that feeds a join directly.
    """
    staging_dir = new_folder(df.sparkSession, "stage")
    df.write.parquet(staging_dir)
    _temporary_stages.get([]).append(staging_dir)
    staged_df = (reader or df.sparkSession).read.schema(df.schema).parquet(staging_dir)
    _stage_folders[staged_df] = staging_dir
    return staged_df


def discard(*staged_dfs: DataFrame) -> None:
    """Delete the directories that ``stage`` created for these DataFrames, which must not be read afterwards."""
    for df in staged_dfs:
        fs, hadoop_path = files.get_fs_and_path(df.sparkSession, _stage_folders.pop(df))
        fs.delete(hadoop_path, True)


@contextmanager
def temporary_stages(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the directories that ``stage`` created inside the block."""
    staging_dirs: list[str] = []
    token = _temporary_stages.set(staging_dirs)
    try:
        yield
    finally:
        _temporary_stages.reset(token)
        for staging_dir in staging_dirs:
            fs, hadoop_path = files.get_fs_and_path(spark, staging_dir)
            fs.delete(hadoop_path, True)
