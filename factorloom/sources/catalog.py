"""A store whose main tables are registered in the session catalog and can be queried by name.

Each write goes to a new directory, and the catalog location of the table or sector partition is
then updated to point to it. Files are never overwritten, so a failed write leaves the table
unchanged and active readers are unaffected.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from factorloom.session import collect_small, collect_distinct_values
from factorloom.sources.files import HadoopPath
from factorloom.sources.schemas import STORE_FUNDAMENTALS_SCHEMA, STORE_PRICES_SCHEMA
from factorloom.sources.store import Store
from factorloom.sources.table import PARTITION_BY_SECTOR


@dataclass(frozen=True)
class CatalogTable:
    """A Parquet table in the catalog, created on first write if it does not exist.

    Any table or view with the required columns can be read. A missing ``snapshot_id`` column is
    filled with nulls.

    Attributes:
        folder: Base directory for new data files.
        schema: Schema returned by `read`, even before the first write. Defaults to all columns.
    """

    spark: SparkSession
    name: str
    folder: str
    schema: str | None = None

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(self.name)

    def version(self) -> int:
        """Return a checksum of the table's file paths, or 0 if the table does not exist."""
        files = self.spark.table(self.name).inputFiles() if self.exists() else []
        return zlib.crc32("".join(sorted(files)).encode())

    def read(self) -> DataFrame:
        if self.schema is None:
            return self.spark.table(self.name)
        if not self.exists():
            return self.spark.createDataFrame([], self.schema).limit(0)
        df = self.spark.table(self.name)
        if "snapshot_id" not in df.columns:
            df = df.withColumn("snapshot_id", F.lit(None))
        fields = StructType.fromDDL(self.schema)
        return df.select(*[F.col(field.name).cast(field.dataType) for field in fields])

    def replace(self, df: DataFrame) -> None:
        """Replace the table's contents with `df` in a single catalog update."""
        path = self._new_path()
        df.write.parquet(path)
        if not self._create(df, path):
            self._alter(f"SET LOCATION {_to_sql_literal(path)}")

    def _new_path(self) -> str:
        return HadoopPath(self.spark, f"{self.folder}/{uuid.uuid4().hex}").qualified()

    def _create(self, df: DataFrame, path: str, partition_clause: str = "") -> bool:
        """Make the table unless it exists, in which case it must have the columns of `rows`."""
        if not self.exists():
            columns = ", ".join(
                f"`{name}` {data_type}" for name, data_type in df.dtypes
            )
            self.spark.sql(
                f"CREATE TABLE IDENTIFIER({_to_sql_literal(self.name)}) ({columns}) "
                f"USING parquet {partition_clause} LOCATION {_to_sql_literal(path)}"
            )
            return True
        if dict(self.spark.table(self.name).dtypes) != dict(df.dtypes):
            raise ValueError(f"table {self.name} must have the columns {df.dtypes}")
        return False

    def _alter(self, *clauses: str) -> None:
        for clause in clauses:
            self.spark.sql(
                f"ALTER TABLE IDENTIFIER({_to_sql_literal(self.name)}) {clause}"
            )
        self.spark.catalog.refreshTable(self.name)


class SectorPartitionedTable(CatalogTable):
    """A catalog table partitioned by ``sector`` and updated one partition at a time.

    As in a `Store`, callers identify a partition by the hash of its sector.
    """

    def replace(self, df: DataFrame) -> list[int]:
        """Replace the table's contents with `df` and return the partition keys written."""
        return self.replace_partitions(df, clear=self.partitions_of(self.read()))

    def replace_partitions(self, df: DataFrame, clear: Iterable[int] = ()) -> list[int]:
        """Replace the sector partitions present in `df` and truncate any others in `clear`."""
        path = self._new_path()
        df.withColumn("part", F.expr(PARTITION_BY_SECTOR)).write.parquet(
            path, partitionBy="part"
        )
        written_sectors = _collect_sectors_by_hash(
            self.spark.read.schema("sector string").parquet(path)
        )
        keys_to_clear = set(clear) - set(written_sectors)
        existing_sectors = (
            _collect_sectors_by_hash(self.read()) if keys_to_clear else {}
        )
        locations = {
            f"PARTITION (sector = {_to_sql_literal(sector)})": f"{path}/part={key}"
            for key, sector in (existing_sectors | written_sectors).items()
            if key in written_sectors or key in keys_to_clear
        }
        for key in keys_to_clear:
            HadoopPath(self.spark, f"{path}/part={key}").make_folder()

        is_new = self._create(df, self._new_path(), "PARTITIONED BY (sector)")
        add_specs = " ".join(
            f"{spec} LOCATION {_to_sql_literal(uri)}" for spec, uri in locations.items()
        )
        set_clauses = [
            f"{spec} SET LOCATION {_to_sql_literal(uri)}"
            for spec, uri in locations.items()
        ]
        if locations:
            self._alter(
                f"ADD IF NOT EXISTS {add_specs}", *([] if is_new else set_clauses)
            )
        return sorted(written_sectors)

    def partitions_of(self, df: DataFrame) -> list[int]:
        """Return the distinct partition keys of the rows in `df`."""
        return collect_distinct_values(df.selectExpr(PARTITION_BY_SECTOR))


@dataclass(frozen=True)
class CatalogStore(Store):
    """A store that keeps fundamentals, prices and scored results in the named catalog tables.

    Their new data files, and all reports, exports and other tables, are written under `folder`.
    """

    fundamentals_name: str
    prices_name: str
    scored_results_name: str

    @classmethod
    def in_database(
        cls, spark: SparkSession, base_dir: str, database: str
    ) -> CatalogStore:
        """Create a store using ``fundamentals``, ``prices`` and ``scored_results`` in `database`."""
        table_names = [
            f"{database}.{name}"
            for name in ("fundamentals", "prices", "scored_results")
        ]
        return cls(spark, base_dir, *table_names)

    @property
    def fundamentals(self) -> CatalogTable:
        table_dir = f"{self.folder}/catalog/fundamentals"
        return CatalogTable(
            self.spark, self.fundamentals_name, table_dir, STORE_FUNDAMENTALS_SCHEMA
        )

    @property
    def prices(self) -> SectorPartitionedTable:
        table_dir = f"{self.folder}/catalog/prices"
        return SectorPartitionedTable(
            self.spark, self.prices_name, table_dir, STORE_PRICES_SCHEMA
        )

    @property
    def scored_results(self) -> CatalogTable:
        table_dir = f"{self.folder}/catalog/scored_results"
        return CatalogTable(self.spark, self.scored_results_name, table_dir)

    def require_exists(self) -> None:
        """Raise if the prices table is missing, so a mistyped name is not read as an empty table."""
        if not self.prices.exists():
            raise LookupError(f"the catalog has no table {self.prices_name}")


def _collect_sectors_by_hash(df: DataFrame) -> dict[int, str]:
    sectors = collect_small(
        df.select("sector").distinct().selectExpr(PARTITION_BY_SECTOR, "sector")
    )
    return dict(zip(*sectors.to_pydict().values(), strict=True))


def _to_sql_literal(text: str) -> str:
    """Return a SQL string literal with quotes, backslashes and ``${variable}`` syntax escaped."""
    return f"""'{"".join(c if c.isalnum() else f"\\U{ord(c):08X}" for c in text)}'"""
