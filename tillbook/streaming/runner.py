"""Helpers for reading an input table as a stream and applying its micro-batches to a warehouse."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillbook.schema import INPUT_SCHEMAS
from tillbook.session import ROCKSDB_STATE_CONFIG, preferring
from tillbook.sources import files, scratch
from tillbook.sources.warehouse import Warehouse, changing

BatchHandler = Callable[[Warehouse, DataFrame], None]

# By default Spark silently skips files more than a week older than the newest file.
_MAX_FILE_AGE_OPTIONS = {"maxFileAge": "36500d"}


def read_stream(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream ``<data_dir>/<name>.parquet``, which is either a directory of incoming files or a single file."""
    reader = spark.readStream.schema(INPUT_SCHEMAS[name]).options(
        **_MAX_FILE_AGE_OPTIONS
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    path = f"{data_dir}/{name}.parquet"
    # The file source only accepts directories and glob patterns, so match a single file with a glob.
    return reader.parquet(
        f"{data_dir}/{{{name}}}.parquet" if files.is_file(spark, path) else path
    )


def read_commits(source: Warehouse) -> DataFrame:
    """Stream the manifests of a job's output, one row per commit."""
    return source.spark.readStream.options(**_MAX_FILE_AGE_OPTIONS).text(
        source.manifests, wholetext=True
    )


def run_stream(
    stream_df: DataFrame,
    batch_handler: BatchHandler,
    table: str,
    data_dir: str,
    output_dir: str | None,
    every: str | None,
    stream_name: str | None = None,
) -> Warehouse:
    """Call ``batch_handler`` and commit for each micro-batch, then return the warehouse.

    ``table`` is the handler's main target table, and names the checkpoint unless ``stream_name`` is given. Spark
    replays a batch if the job stops between the warehouse commit and the checkpoint commit, so ``batch_handler`` must
    be idempotent.
    """
    spark = stream_df.sparkSession
    output_path = str(output_dir or scratch.new_folder(spark, "output"))

    def commit_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with changing(spark, data_dir, output_path) as warehouse:
            batch_handler(warehouse, batch_df)

    # Reinitializing the warehouse discards its ingested data, so the stream must restart from a new checkpoint.
    checkpoint_path = f"{output_path}/_streams/{stream_name or table}-{Warehouse(spark, output_path).started_at}"
    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(commit_batch)
        .option("checkpointLocation", checkpoint_path)
        .trigger(**({"processingTime": every} if every else {"availableNow": True}))
    )
    with preferring(spark, ROCKSDB_STATE_CONFIG):
        query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if not Warehouse(spark, output_path).has(table):
        commit_batch(spark.createDataFrame([], stream_df.schema), 0)
    return Warehouse(spark, output_path)
