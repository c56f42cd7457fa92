"""Merge-on-read tables to which a stream appends only changed rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorloom.operators.ranking import deduplicate_by_max
from factorloom.session import delete_spooled, write_with_metrics, spool
from factorloom.sources.store import Store

MAX_APPENDED_BATCHES = 256

_COMPACTED_PARTITION = -1


class ChangeLog:
    """A changelog table in which each key's current row is the one with the greatest `order_by`.

    The table is compacted to one row per key once it has as many appended rows as compacted rows.
    This keeps it below twice its compacted size, with a write amplification of about three.
    """

    def __init__(
        self,
        store: Store,
        name: str,
        schema: str,
        keys: Sequence[str],
        order_by: Sequence[str] = ("batch_id",),
    ) -> None:
        self._table = store.table(name, "batch_id", f"{schema}, batch_id bigint")
        self._keys, self._order = keys, order_by

    def is_empty(self) -> bool:
        return not self._table.folders()

    def read(self) -> DataFrame:
        """Return the current row for each key. Key filters are pushed down to the file scan."""
        df = self._table.read()
        is_compacted = len(self._table.folders()) <= 1
        return df.drop("batch_id") if is_compacted else self._current(df)

    def append(self, updates_df: DataFrame, batch_id: int) -> None:
        """Append a batch with one row per changed key. Replaying a batch is idempotent."""
        existing_df = self._table.read()

        def with_batch_id(df: DataFrame, value: int) -> DataFrame:
            return df.withColumn("batch_id", F.lit(value).cast("long")).select(
                *existing_df.columns
            )

        if self.is_empty():
            self._table.replace(with_batch_id(updates_df, _COMPACTED_PARTITION))
            return
        new_df, metrics = write_with_metrics(
            with_batch_id(updates_df, batch_id), spool, n_rows="count(*)"
        )
        if metrics["n_rows"]:
            self._table.expire()
            if self._is_due(metrics["n_rows"]):
                self._table.replace(
                    with_batch_id(
                        self._current(existing_df.union(new_df)), _COMPACTED_PARTITION
                    )
                )
            else:
                self._table.replace_partitions(new_df)
        delete_spooled(new_df)

    def _is_due(self, n_new: int) -> bool:
        """Return whether compaction is due. Row counts come from the Parquet footers."""
        n_compacted = self._table.read([_COMPACTED_PARTITION]).count()
        n_total = self._table.read().count()
        return (
            n_total + n_new >= 2 * n_compacted
            or len(self._table.folders()) > MAX_APPENDED_BATCHES
        )

    def _current(self, df: DataFrame) -> DataFrame:
        return deduplicate_by_max(df, self._keys, self._order).drop("batch_id")
