"""Column expressions and DataFrame helpers shared by the text operators."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from factorloom.operators.joins import LookupTable
from factorloom.session import spool

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_cleanup_lock = threading.Lock()
_cleanup_users: WeakKeyDictionary[SparkSession, list[str]] = WeakKeyDictionary()


def null_to_empty(column: str | Column) -> Column:
    return F.coalesce(column, F.lit(""))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once, even if `body` references it repeatedly or inside loops."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def document_key(*columns: str) -> Column:
    """Return a join key that identifies a document even if its id is null or not unique."""
    version = F.xxhash64(F.col("text").isNull(), "text", *columns)
    return F.struct(
        F.col("doc_id").cast("long").alias("doc_id"), version.alias("version")
    )


def deduplicate_by_key(df: DataFrame, key: str, keys: DataFrame) -> DataFrame:
    """Deduplicate `df` on column `key`, given `keys` with the key value of every row in `df`.

    Duplicates are counted in the narrow `keys` table. If few keys are duplicated, only their rows
    are shuffled.
    """
    duplicate_keys = LookupTable.of(
        keys.toDF(key).groupBy(key).count().filter("count > 1").select(key)
    )
    if duplicate_keys.is_empty():
        return df
    if not duplicate_keys.is_small():
        return df.dropDuplicates([key])
    unique_df, duplicate_df = (
        df.join(duplicate_keys.join_side(), key, how) for how in ("anti", "semi")
    )
    return unique_df.unionByName(duplicate_df.dropDuplicates([key]))


def settle(frame: DataFrame) -> DataFrame:
    """Materialize a DataFrame to the shared directory and delete its shuffle files immediately.

    Otherwise they remain until the next garbage collection and accumulate on disk across steps.
    """
    with _shuffle_cleanup_enabled(frame.sparkSession):
        return spool(frame)


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup while any thread needs it, then restore the caller's setting."""
    with _cleanup_lock:
        saved_settings = _cleanup_users.setdefault(spark, [])
        saved_settings.append(spark.conf.get(_SHUFFLE_CLEANUP_KEY))
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        with _cleanup_lock:
            spark.conf.set(_SHUFFLE_CLEANUP_KEY, saved_settings.pop())
