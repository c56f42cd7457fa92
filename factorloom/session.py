"""Spark session setup, shared scratch directories and persistence of intermediate results."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import Any
from weakref import WeakKeyDictionary

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from factorloom.sources.files import HadoopPath

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Only tables with one row per date, run or partition are collected. The default limit covers
# 270 years of dates.
MAX_COLLECTED_ROWS_KEY = "spark.factorloom.maxCollectedRows"
DEFAULT_MAX_COLLECTED_ROWS = 100_000

MAX_OPEN_FILES_KEY = "spark.sql.maxConcurrentOutputFileWriters"
DEFAULT_MAX_OPEN_FILES = 16

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "32",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Keep streaming state on disk and checkpoint only the changes from each micro-batch.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_checkpoint_lock = threading.Lock()
_spool_dirs: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_intermediate_dirs: ContextVar[list[str]] = ContextVar("byproducts")


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Create a session tuned for these jobs. Results are the same with any other session."""
    builder = SparkSession.builder.appName("factorloom")
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**SESSION_DEFAULTS, **(settings or {})}).getOrCreate()
    # The first thread to run codegen sizes the codegen cache, and only this one sees the setting.
    spark.range(1).collect()
    return spark


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return this application's directory under ``spark.checkpoint.dir``.

    In local mode, fall back to a temporary directory if the setting is missing. On a cluster the
    setting is required because executors would not share a temporary directory.
    """
    sc = spark.sparkContext
    with _checkpoint_lock:
        if sc.getCheckpointDir() is None:
            configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
            if not configured_dir and not sc.master.startswith("local"):
                raise RuntimeError(
                    f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
                )
            sc.setCheckpointDir(
                configured_dir or tempfile.mkdtemp(prefix="factorloom-")
            )
        return sc.getCheckpointDir()


def new_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def new_scoped_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Like `new_scratch_dir`, but deleted when the enclosing `scratch_scope`, if any, exits."""
    path = new_scratch_dir(spark, prefix)
    _intermediate_dirs.get([]).append(path)
    return path


def materialize(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared directory so it survives executor loss."""
    get_checkpoint_dir(frame.sparkSession)
    return frame.checkpoint()


def spool(frame: DataFrame) -> DataFrame:
    """Like `materialize`, but round-trip through Parquet so the optimizer knows the actual size.

    Iterative joins need this: checkpoints inherit size estimates, which multiply each iteration.
    """
    spark = frame.sparkSession
    path = new_scoped_scratch_dir(spark, "spool")
    frame.write.parquet(path)
    spooled_df = spark.read.schema(frame.schema).parquet(path)
    _spool_dirs[spooled_df] = path
    return spooled_df


def delete_spooled(*spooled_dfs: DataFrame) -> None:
    """Delete the files backing DataFrames returned by `spool`. They must not be read again."""
    for frame in spooled_dfs:
        HadoopPath(frame.sparkSession, _spool_dirs.pop(frame)).remove()


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[list[str]]:
    """Yield the list of scoped scratch directories created in the block and delete them on exit."""
    scratch_dirs: list[str] = []
    token = _intermediate_dirs.set(scratch_dirs)
    try:
        yield scratch_dirs
    finally:
        _intermediate_dirs.reset(token)
        for path in scratch_dirs:
            HadoopPath(spark, path).remove()


def run_with_spool_cleanup(
    spark: SparkSession, job: Callable[[], DataFrame]
) -> DataFrame:
    """Run a job that returns a spooled DataFrame, then delete its intermediate spool files."""
    with scratch_scope(spark) as scratch_dirs:
        result_df = job()
        scratch_dirs.remove(_spool_dirs[result_df])
    _intermediate_dirs.get([]).append(_spool_dirs[result_df])
    return result_df


def spool_partitions(
    frame: DataFrame, partition_expr: str
) -> Callable[[int], DataFrame]:
    """Spool rows partitioned by an integer SQL expression and return a per-partition reader."""
    spark = frame.sparkSession
    spool_dir = HadoopPath(spark, new_scoped_scratch_dir(spark, "parts"))
    keyed_df = frame.withColumn("spooled_part", F.expr(partition_expr))
    keyed_df.write.parquet(spool_dir.path, partitionBy="spooled_part")

    def read_partition(partition_id: int) -> DataFrame:
        partition_dir = spool_dir.child(f"spooled_part={partition_id}")
        paths = [partition_dir.path] if partition_dir.exists() else []
        return spark.read.schema(frame.schema).parquet(*paths)

    return read_partition


def spool_bucketed(frame: DataFrame, key: str, n_buckets: int) -> DataFrame:
    """Like `spool`, but bucketed so windows, aggregations and joins on `key` avoid a shuffle.

    Input already hash-partitioned by `key` into `n_buckets` partitions keeps its layout.
    """
    spark = frame.sparkSession
    table_name = f"spark_catalog.default.factorloom_{uuid.uuid4().hex}"
    writer = frame.write.bucketBy(n_buckets, key).option(
        "path", new_scoped_scratch_dir(spark, "buckets")
    )
    writer.saveAsTable(table_name, "parquet")
    try:
        return spark.table(table_name)
    finally:
        # Bucketing requires a catalog table. After the drop, the DataFrame retains the bucket
        # spec and the files remain.
        spark.sql(f"DROP TABLE {table_name}")


@contextmanager
def unsorted_writes(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable concurrent file writers so partitioned writes can skip sorting.

    Each task keeps one file open per table partition and only sorts its remaining rows if it
    exceeds the open file limit. A limit already set on the session is left unchanged.
    """
    if spark.conf.get(MAX_OPEN_FILES_KEY, None) is not None:
        yield
        return
    spark.conf.set(MAX_OPEN_FILES_KEY, DEFAULT_MAX_OPEN_FILES)
    try:
        yield
    finally:
        spark.conf.unset(MAX_OPEN_FILES_KEY)


def write_with_metrics[T](
    frame: DataFrame, write_fn: Callable[[DataFrame], T], **aggregates: str
) -> tuple[T, dict[str, Any]]:
    """Return the result of `write_fn` and the SQL aggregates observed during the write."""
    observation = Observation()
    metrics = [F.expr(sql).alias(name) for name, sql in aggregates.items()]
    return write_fn(frame.observe(observation, *metrics)), observation.get


def collect_small(frame: DataFrame) -> pa.Table:
    """Collect a DataFrame as an Arrow table, raising an error if it exceeds the row limit.

    Use only for results whose size does not grow with the number of symbols.
    """
    limit = int(
        frame.sparkSession.conf.get(
            MAX_COLLECTED_ROWS_KEY, str(DEFAULT_MAX_COLLECTED_ROWS)
        )
    )
    table = frame.limit(limit + 1).toArrow()
    if table.num_rows > limit:
        raise ValueError(
            f"{MAX_COLLECTED_ROWS_KEY} allows at most {limit} rows of {frame.columns}"
        )
    return table


def collect_distinct_values(frame: DataFrame) -> list[Any]:
    """Collect sorted, distinct, non-null values from one column of dates, run or partition IDs."""
    return sorted(collect_small(frame.distinct()).column(0).drop_null().to_pylist())


def run_in_parallel(
    spark: SparkSession, *actions: Callable[[], Any], max_workers: int | None = None
) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in input order.

    All actions run at once unless `max_workers` is set. Exceptions propagate only after every
    action has finished.
    """
    with ThreadPoolExecutor(max_workers or len(actions)) as pool:
        targets = [inheritable_thread_target(spark)(action) for action in actions]
        futures = [pool.submit(copy_context().run, target) for target in targets]
        return [future.result() for future in futures]
