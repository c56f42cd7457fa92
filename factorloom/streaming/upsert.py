"""Upsert a batch into a stored table, rewriting only the partitions that change."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorloom.operators.joins import LookupTable
from factorloom.session import materialize
from factorloom.sources.table import Table

ReduceFn = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Upsert:
    """A staged upsert into a table. Nothing is written to the table until `commit`.

    Write downstream tables before committing this one. After a failure, the replayed batch then
    still detects its changes and rewrites those tables.

    Attributes:
        rows: All rows for the changed keys.
        keys: The changed keys, or None if the table is new. A key must not span partitions.
    """

    table: Table
    rows: DataFrame
    keys: LookupTable | None

    @classmethod
    def replacing(cls, table: Table, df: DataFrame, keys: Sequence[str]) -> Upsert:
        """Stage an upsert in which `df` replaces all existing rows with matching `keys`."""
        df = materialize(df)
        is_new_table = table.version() == 0
        return cls(
            table,
            df,
            None if is_new_table else LookupTable.of(df.select(*keys).distinct()),
        )

    @classmethod
    def reducing(
        cls, table: Table, batch_df: DataFrame, keys: Sequence[str], reduce_fn: ReduceFn
    ) -> Upsert | None:
        """Stage an upsert that merges `batch_df` with the existing rows using `reduce_fn`.

        `reduce_fn` must reduce per key and be insensitive to row order and duplicates. Only the
        existing rows for the batch's keys are compared. Returns None if the batch changes nothing.
        """
        incoming = cls.replacing(table, reduce_fn(batch_df), keys)
        if incoming.keys is None:
            return incoming
        existing_df = materialize(
            filter_by_keys(table.read(incoming.partitions()), incoming.keys)
        )
        merged_df = materialize(
            reduce_fn(existing_df.unionByName(incoming.rows)).select(
                *existing_df.columns
            )
        )
        changed_keys = LookupTable.of(
            merged_df.subtract(existing_df).select(*keys).distinct()
        )
        return (
            None
            if changed_keys.is_empty()
            else cls(table, filter_by_keys(merged_df, changed_keys), changed_keys)
        )

    def partitions(self) -> list[int]:
        return self.table.partitions_of(self.rows)

    def contents(self) -> DataFrame:
        """Return the full contents of the affected partitions after the upsert."""
        if self.keys is None:
            return self.rows
        unchanged_df = filter_by_keys(
            self.table.read(self.partitions()), self.keys, present=False
        )
        return unchanged_df.unionByName(self.rows)

    def commit(self) -> None:
        """Delete this run's already superseded files, then rewrite the affected partitions."""
        self.table.expire()
        self.table.replace_partitions(self.contents(), gather=True)


def upsert_batch(
    table: Table, batch_df: DataFrame, keys: Sequence[str], reduce_fn: ReduceFn
) -> None:
    """Stage and commit `Upsert.reducing` for a table that has no downstream tables."""
    if table.version() == 0:
        Upsert(table, reduce_fn(batch_df), None).commit()
    elif upsert := Upsert.reducing(table, batch_df, keys, reduce_fn):
        upsert.commit()


def filter_by_keys(df: DataFrame, keys: LookupTable, present: bool = True) -> DataFrame:
    """Semi-join `df` to `keys`, or anti-join if `present` is False. Handles skewed keys."""
    flagged_keys = LookupTable(
        keys.rows.withColumn("_present", F.lit(True)), keys.n_bytes
    )
    salted_df = df.withColumn("_row", F.xxhash64(*df.columns))
    joined_df = flagged_keys.attach_to(salted_df, keys.rows.columns, "_row", "left")
    return joined_df.filter(F.col("_present").isNotNull() == present).select(
        *df.columns
    )
