"""The store: a single directory for the tables, reports and exports that jobs produce."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from factorloom.session import new_scratch_dir
from factorloom.sources.exports import Export
from factorloom.sources.files import HadoopPath
from factorloom.sources.schemas import STORE_FUNDAMENTALS_SCHEMA, STORE_PRICES_SCHEMA
from factorloom.sources.table import PARTITION_BY_SECTOR, Table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Store:
    """Defines the layout under `folder`: ``tables``, ``reports``, ``exports`` and ``progress``."""

    spark: SparkSession
    folder: str

    @classmethod
    def scratch(cls, spark: SparkSession) -> Store:
        """Create an empty store in the shared checkpoint directory for one-off results."""
        return cls(spark, new_scratch_dir(spark, "store"))

    @property
    def fundamentals(self) -> Table:
        """Fundamentals for each listed company, from the latest refresh run that returned any."""
        return self.table("fundamentals", schema=STORE_FUNDAMENTALS_SCHEMA)

    @property
    def prices(self) -> Table:
        """Daily closes, replaced per sector partition; ``snapshot_id`` is the source refresh run."""
        return self.table("prices", PARTITION_BY_SECTOR, STORE_PRICES_SCHEMA)

    @property
    def scored_results(self) -> Table:
        """Fitted series and their objective scores, excluding outliers."""
        return self.table("scored_results")

    def table(
        self, name: str, partition_by: str | None = None, schema: str | None = None
    ) -> Table:
        """Return a Parquet table for use by downstream jobs."""
        return Table(self.spark, f"{self.folder}/tables/{name}", partition_by, schema)

    def report(self, name: str, partition_by: str | None = None) -> Table:
        """Return a Parquet table of rows rejected by a job, each with its rejection reason."""
        return Table(self.spark, f"{self.folder}/reports/{name}", partition_by)

    def export(self, name: str) -> Export:
        """Return the export at ``exports/<name>``: CSV with a header, for external consumers."""
        return Export(self.spark, f"{self.folder}/exports", name)

    def require_exists(self) -> None:
        """Raise if no job has written to this store, so a mistyped path is not read as empty."""
        if not {"tables", "reports"} & set(
            HadoopPath(self.spark, self.folder).children()
        ):
            raise FileNotFoundError(f"there is no store at {self.folder}")

    def progress_path(self, name: str) -> str:
        """Return the checkpoint location for a streaming query or multi-stage job."""
        return f"{self.folder}/progress/{name}"

    def write_table(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Replace a table and read it back."""
        table = self.table(name, partition_by)
        table.replace(df)
        return table.read()

    def write_report(self, name: str, df: DataFrame) -> None:
        """Replace a report."""
        report = self.report(name)
        report.replace(df)
        log.info("report written: %s", report.path)

    def write_export(self, name: str, df: DataFrame) -> DataFrame:
        """Replace an export and read it back."""
        export = self.export(name)
        export.replace(df)
        log.info("export written: %s", export.path)
        return self.read_export(name)

    def read_export(self, name: str) -> DataFrame:
        """Read an export. Exported strings are never null, so blank ones become empty strings."""
        return self.export(name).read().fillna("")
