"""Plain-file exports published at a fixed path for users and external systems to read directly."""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from factorloom.sources.files import HadoopPath

CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# The leading underscore makes readers skip this file when loading the directory.
_MANIFEST_FILE = "_export.json"


@dataclass(frozen=True)
class _Manifest:
    version: int = 0
    schema: str | None = None
    names: list[str] = field(default_factory=list)


@dataclass(frozen=True)
class Export:
    """An export directory, ``<parent>/<name>``, that holds only the latest version.

    Each version is written to a staging directory and renamed into place once complete. The
    previous version is archived under ``<parent>/_superseded``. Files added by others stay in the
    export directory.
    """

    spark: SparkSession
    parent: str
    name: str

    @property
    def path(self) -> str:
        return f"{self.parent}/{self.name}"

    def version(self) -> int:
        """Return the number of versions published so far."""
        return self._manifest().version

    def read(self) -> DataFrame:
        """Read a CSV export using the schema it was written with."""
        schema = self._manifest().schema
        if schema is None:
            raise FileNotFoundError(f"no rows have been exported to {self.path}")
        return self.spark.read.csv(self.path, schema, **CSV_OPTIONS)

    def replace(self, df: DataFrame) -> None:
        """Export `df` as CSV files, each with a header row."""
        schema = ", ".join(f"`{name}` {data_type}" for name, data_type in df.dtypes)
        self.replace_files(df.write.options(**CSV_OPTIONS).csv, schema)

    def replace_files(
        self, write_fn: Callable[[str], None], schema: str | None = None
    ) -> None:
        """Call `write_fn` with a new staging directory and publish the files it writes."""
        old_manifest = self._manifest()
        suffix = uuid.uuid4().hex[:8]
        staging_dir = HadoopPath(
            self.spark, f"{self.parent}/_drafts/{self.name}-{suffix}"
        )
        write_fn(staging_dir.path)
        new_manifest = _Manifest(
            old_manifest.version + 1, schema, [*staging_dir.children(), _MANIFEST_FILE]
        )
        staging_dir.child(_MANIFEST_FILE).create(
            json.dumps(vars(new_manifest), indent=1)
        )

        export_dir = HadoopPath(self.spark, self.path)
        unmanaged_files = set(export_dir.children()) - {
            *old_manifest.names,
            *new_manifest.names,
        }
        archive_dir = HadoopPath(
            self.spark,
            f"{self.parent}/_superseded/{self.name}-{old_manifest.version}-{suffix}",
        )
        if export_dir.exists():
            export_dir.move_to(archive_dir)
        staging_dir.move_to(export_dir)
        for name in unmanaged_files:
            archive_dir.child(name).move_to(export_dir.child(name))

    def _manifest(self) -> _Manifest:
        manifest_file = HadoopPath(self.spark, self.path).child(_MANIFEST_FILE)
        return (
            _Manifest(**json.loads(manifest_file.read_text()))
            if manifest_file.exists()
            else _Manifest()
        )
