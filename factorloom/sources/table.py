"""A versioned Parquet table with copy-on-write updates and atomic commits.

Spark's overwrite mode deletes the old files before the new ones are committed, and cannot read
from the path it writes to. Here each write goes to a new directory, and a small commit file then
lists the directories that make up the table. A job that fails midway leaves the table unchanged.
A job can `expire` its own obsolete output; `superseded` lists what a retention job may delete.
"""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from collections.abc import Callable, Iterable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorloom.session import collect_distinct_values, materialize
from factorloom.sources.files import HadoopPath

PARTITION_BY_SECTOR = "xxhash64(sector)"
PARTITION_BY_MONTH = "year(trade_date) * 100 + month(trade_date)"
PARTITION_BY_DAY = "unix_date(trade_date)"

_PARTITION_COLUMN = "part"
_UNPARTITIONED = "all"


@dataclass(frozen=True)
class _Commit:
    version: int = 0
    schema: str | None = None
    folders: dict[str, str] = field(default_factory=dict)
    partition_by: str | None = None


@dataclass(frozen=True)
class Table:
    """A versioned table that supports a single writer and concurrent readers.

    Attributes:
        partition_by: SQL expression for an integer partition key. Each partition is overwritten as
            a unit. The source columns stay in the data files, so strings never have to round-trip
            through directory names. The first write fixes the table's partitioning.
        schema: Schema of the empty DataFrame that `read` returns before the first write.
    """

    spark: SparkSession
    path: str
    partition_by: str | None = None
    schema: str | None = None
    _written: set[str] = field(
        default_factory=set, init=False, repr=False, compare=False
    )

    def version(self) -> int:
        """Return the latest commit version, or 0 if the table has never been written.

        Versions are contiguous, so an exponential search finds the latest without listing them all.
        """

        def is_missing(version: int) -> bool:
            return not self._commit_file(version).exists()

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )

    def folders(self) -> list[str]:
        """Return the data directories referenced by the latest commit."""
        return [f"{self.path}/{folder}" for folder in self._latest().folders.values()]

    def superseded(self) -> list[str]:
        """Return directories of earlier writes, committed or not, that are entirely unreferenced."""
        latest_commit = self._latest()
        referenced = {folder.split("/")[0] for folder in latest_commit.folders.values()}
        return [
            f"{self.path}/{name}"
            for name in HadoopPath(self.spark, self.path).children()
            if "v" < name < f"v{latest_commit.version + 1:010d}"
            and name not in referenced
        ]

    def read(self, partitions: Iterable[int] | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions."""
        latest_commit = self._latest()
        schema = latest_commit.schema or self.schema
        if schema is None:
            raise FileNotFoundError(f"no table has been written at {self.path}")
        keys = latest_commit.folders if partitions is None else map(str, partitions)
        paths = [
            f"{self.path}/{latest_commit.folders[key]}"
            for key in keys
            if key in latest_commit.folders
        ]
        if not paths:
            return self.spark.createDataFrame([], schema).limit(0)
        return self.spark.read.schema(schema).parquet(*paths)

    def replace(self, df: DataFrame) -> list[int]:
        """Overwrite the whole table with `df` and return the partitions written."""
        return self._commit(df, self._latest(), kept={})

    def replace_partitions(
        self, df: DataFrame, clear: Iterable[int] = (), gather: bool = False
    ) -> list[int]:
        """Overwrite the partitions present in `df`, and drop any others listed in `clear`.

        If `gather` is set, rebalance by partition key before writing to avoid small files.
        """
        latest_commit = self._latest()
        if gather:
            keyed_df = df.withColumn(
                _PARTITION_COLUMN, F.expr(latest_commit.partition_by)
            )
            df = keyed_df.hint("rebalance", _PARTITION_COLUMN).drop(_PARTITION_COLUMN)
        cleared_keys = set(map(str, clear))
        kept = {
            key: folder
            for key, folder in latest_commit.folders.items()
            if key not in cleared_keys
        }
        return self._commit(df, latest_commit, kept)

    def merge(
        self,
        updates_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> list[int]:
        """Rewrite the partitions affected by `updates_df` as ``merge_fn(existing_df, updates_df)``.

        The first write to a table stores `updates_df` as is. Returns the affected partitions.
        """
        if self.version() == 0:
            return self.replace(updates_df)
        updates_df = materialize(updates_df)
        partitions = self.partitions_of(updates_df)
        if partitions:
            self.replace_partitions(
                merge_fn(self.read(partitions), updates_df), clear=partitions
            )
        return partitions

    def partitions_of(self, df: DataFrame) -> list[int]:
        """Return the distinct partition keys of the rows in `df`."""
        return collect_distinct_values(df.selectExpr(self._latest().partition_by))

    def expire(self) -> None:
        """Delete the directories written by this instance that the table no longer references."""
        for folder in self._written - set(self._latest().folders.values()):
            HadoopPath(self.spark, f"{self.path}/{folder}").remove()
            self._written.remove(folder)

    def _latest(self) -> _Commit:
        version = self.version()
        metadata = json.loads(self._commit_file(version).read_text()) if version else {}
        return _Commit(**{"partition_by": self.partition_by, **metadata})

    def _commit_file(self, version: int) -> HadoopPath:
        return HadoopPath(self.spark, f"{self.path}/_commits/{version:010d}.json")

    def _commit(
        self, df: DataFrame, latest_commit: _Commit, kept: dict[str, str]
    ) -> list[int]:
        version = latest_commit.version + 1
        written = self._write(
            df, f"v{version:010d}-{uuid.uuid4().hex[:8]}", latest_commit.partition_by
        )
        self._written.update(written.values())
        schema = ", ".join(f"`{name}` {data_type}" for name, data_type in df.dtypes)
        commit = _Commit(
            version, schema, {**kept, **written}, latest_commit.partition_by
        )
        self._commit_file(version).create(json.dumps(vars(commit), indent=1))
        return [int(key) for key in written if key != _UNPARTITIONED]

    def _write(
        self, df: DataFrame, folder: str, partition_by: str | None
    ) -> dict[str, str]:
        output_path = f"{self.path}/{folder}"
        if partition_by is None:
            df.write.parquet(output_path)
            return {_UNPARTITIONED: folder}
        keyed_df = df.withColumn(_PARTITION_COLUMN, F.expr(partition_by))
        keyed_df.write.parquet(output_path, partitionBy=_PARTITION_COLUMN)
        prefix = f"{_PARTITION_COLUMN}="
        return {
            name.removeprefix(prefix): f"{folder}/{name}"
            for name in HadoopPath(self.spark, output_path).children()
            if name.startswith(prefix)
        }
