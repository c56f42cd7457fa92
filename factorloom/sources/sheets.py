"""Wide-format CSV sheets, stored as one file per sector and sheet number, plus an index."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factorloom.sources.exports import CSV_OPTIONS, Export

_INDEX_SCHEMA = "sheet string, sector string, sheet_no int, header string"


@dataclass(frozen=True)
class SheetExport:
    """An export with one directory per sheet under ``sheets`` and a CSV index under ``index``."""

    export: Export

    def replace(self, lines_df: DataFrame) -> None:
        """Write each sheet's lines in ``trade_date`` order, with the header (null date) first.

        `lines_df` is evaluated twice.
        """
        named_df = lines_df.withColumn("sheet", _build_sheet_name())
        headers_df = named_df.filter("trade_date IS NULL").withColumnRenamed(
            "line", "header"
        )
        sorted_df = named_df.repartition("sheet").sortWithinPartitions(
            "sheet", "trade_date"
        )

        def write_sheets(output_dir: str) -> None:
            writer = sorted_df.select("sheet", "line").write.partitionBy("sheet")
            writer.option("maxRecordsPerFile", 0).text(f"{output_dir}/sheets")
            index_df = headers_df.select("sheet", "sector", "sheet_no", "header")
            index_df.write.options(**CSV_OPTIONS).csv(f"{output_dir}/index")

        self.export.replace_files(write_sheets)

    def index(self) -> DataFrame:
        """Read the index, with columns ``sheet``, ``sector``, ``sheet_no`` and ``header``."""
        index_df = self.export.spark.read.csv(
            f"{self.export.path}/index", _INDEX_SCHEMA, **CSV_OPTIONS
        )
        return index_df.fillna("")

    def lines(self) -> DataFrame:
        """Read every physical ``line`` of every ``sheet``. Row order is not guaranteed."""
        reader = self.export.spark.read.schema("line string, sheet string")
        return reader.text(f"{self.export.path}/sheets", lineSep="\n")


def _build_sheet_name() -> Column:
    """Build a human-readable directory name that is file-system safe for any sector value."""
    sector_slug = F.left(F.regexp_replace("sector", "[^A-Za-z0-9]+", "_"), F.lit(40))
    return F.concat_ws("-", sector_slug, F.hex(F.xxhash64("sector")), F.col("sheet_no"))
