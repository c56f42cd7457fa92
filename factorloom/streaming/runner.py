"""Helpers for running streaming queries with the ``availableNow`` trigger."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from factorloom.sources.files import HadoopPath
from factorloom.sources.store import Store


def process_available_batches(
    stream_df: DataFrame,
    store: Store,
    name: str,
    process_batch: Callable[[DataFrame, int], None],
    output_mode: str = "append",
) -> None:
    """Call `process_batch` on each micro-batch that the job `name` has not yet committed."""
    _run_query(
        stream_df.writeStream.foreachBatch(process_batch).outputMode(output_mode),
        store,
        name,
    )


def append_new_rows(
    stream_df: DataFrame, store: Store, name: str, partition_by: str
) -> DataFrame:
    """Append a stream's new rows exactly once to a Parquet log in the store, and return the log."""
    path = get_log_path(store, name)
    writer = (
        stream_df.writeStream.format("parquet")
        .option("path", path)
        .partitionBy(partition_by)
    )
    _run_query(writer, store, name)
    return store.spark.read.schema(stream_df.schema).parquet(path)


def get_log_path(store: Store, name: str) -> str:
    return f"{store.folder}/logs/{name}"


def read_log_stream(store: Store, name: str, schema: StructType | str) -> DataFrame:
    """Read a Parquet log in the store as a file stream, creating its directory if needed."""
    HadoopPath(store.spark, get_log_path(store, name)).make_folder()
    return store.spark.readStream.schema(schema).parquet(get_log_path(store, name))


def quarantine_rows(
    store: Store, name: str, rejected_df: DataFrame, batch_id: int
) -> None:
    """Write a batch's rejected rows to a report. A replayed batch overwrites its own partition."""
    store.report(name, "batch_id").replace_partitions(
        rejected_df.withColumn("batch_id", F.lit(batch_id))
    )


def _run_query(writer: DataStreamWriter, store: Store, name: str) -> None:
    checkpointed_writer = writer.option("checkpointLocation", store.progress_path(name))
    query = checkpointed_writer.trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
