"""Readers for the landing directory, where upstream fetchers deliver raw inputs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from factorloom.sources.files import HadoopPath
from factorloom.sources.schemas import LANDING_SCHEMAS


@dataclass(frozen=True)
class Landing:
    """Reads each input from ``<folder>/<name>.parquet``, which can be a file or a directory.

    Batch jobs also accept ``<name>.csv`` with a header, the usual format of downloaded index
    levels and rates.

    Attributes:
        universe_csv: Optional path to a manually maintained ticker CSV outside `folder`.
        max_batch_bytes: Maximum input size per streaming micro-batch.
    """

    spark: SparkSession
    folder: str
    universe_csv: str | None = None
    max_batch_bytes: int = 256 * 2**30

    def table(self, name: str) -> DataFrame:
        """Read a landing table with its declared schema."""
        path = self._path(name)
        if path.endswith(".csv"):
            return read_csv(self.spark, path, LANDING_SCHEMAS[name])
        return self.spark.read.schema(LANDING_SCHEMAS[name]).parquet(path)

    def fingerprint(self, *names: str) -> int | None:
        """Hash the input files' paths, sizes and modification times without reading their data."""
        path_overrides = {"asset_universe": self.universe_csv}
        paths = [path_overrides.get(name) or self._path(name) for name in names]
        files_df = self.spark.read.load(paths, "binaryFile", recursiveFileLookup=True)
        return files_df.selectExpr(
            "bit_xor(xxhash64(path, length, modificationTime))"
        ).first()[0]

    def stream(self, name: str) -> DataFrame:
        """Read a landing table as a file stream with its declared schema."""
        path = f"{self.folder}/{name}.parquet"
        if HadoopPath(self.spark, path).is_file():
            # The file source accepts a directory or a glob pattern, but not a single file path.
            path = f"{self.folder}/{{{name}.parquet}}"
        reader = self.spark.readStream.schema(LANDING_SCHEMAS[name])
        return reader.option("maxBytesPerTrigger", self.max_batch_bytes).parquet(path)

    def universe(self) -> DataFrame:
        """Read the raw ticker list, with columns ``symbol`` and ``sector``."""
        if self.universe_csv is None:
            return self.table("asset_universe")
        return read_csv(
            self.spark, self.universe_csv, LANDING_SCHEMAS["asset_universe"]
        )

    def _path(self, name: str) -> str:
        parquet_path = f"{self.folder}/{name}.parquet"
        csv_path = f"{self.folder}/{name}.csv"
        only_csv = (
            not HadoopPath(self.spark, parquet_path).exists()
            and HadoopPath(self.spark, csv_path).exists()
        )
        return csv_path if only_csv else parquet_path


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read CSV columns by header name and cast them to `schema`. Invalid values become null.

    Schema inference is disabled, so tickers such as ``NA`` and ``007`` are preserved.
    """
    raw_df = spark.read.csv(
        path, header=True, multiLine=True, escape='"', enforceSchema=False
    )
    fields = StructType.fromDDL(schema)
    return raw_df.select(
        *[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in fields]
    )
