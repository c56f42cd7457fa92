"""A calendar of dates shared by many time series.

Market data scales with the number of symbols rather than dates, so the dates are collected to the
driver, subject to a size check, and broadcast to every task.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterable
from datetime import date

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from factorloom.session import collect_distinct_values


class Calendar:
    """Distinct dates in ascending order."""

    def __init__(self, spark: SparkSession, dates: Iterable[date]) -> None:
        self.spark = spark
        self.dates = sorted(set(dates))

    @classmethod
    def of(cls, df: DataFrame, column: str | Column = "trade_date") -> Calendar:
        """Build a calendar from the distinct dates in a column."""
        return cls(df.sparkSession, collect_distinct_values(df.select(column)))

    def __len__(self) -> int:
        return len(self.dates)

    def first(self) -> date | None:
        return self.dates[0] if self.dates else None

    def last(self) -> date | None:
        return self.dates[-1] if self.dates else None

    def after(self, day: date | None) -> date | None:
        """Return the earliest date strictly after `day`, if any."""
        position = len(self) if day is None else bisect_right(self.dates, day)
        return self.dates[position] if position < len(self) else None

    def before(self, day: date) -> date | None:
        """Return the latest date strictly before `day`, if any."""
        position = bisect_left(self.dates, day)
        return self.dates[position - 1] if position else None

    def months(self) -> Calendar:
        """Return a calendar of these dates truncated to the first of the month."""
        return Calendar(self.spark, (day.replace(day=1) for day in self.dates))

    def as_array(self) -> Column:
        """Return all dates as a constant array column."""
        date_strings = (
            F.split(F.lit(",".join(map(str, self.dates))), ",")
            if self.dates
            else F.array()
        )
        return date_strings.cast("array<date>")

    def positions(self) -> DataFrame:
        """Return each ``trade_date`` with its 0-based ``position``, marked for broadcast."""
        return self._table(
            "trade_date", position=pa.array(range(len(self)), pa.int32())
        )

    def snapshots_in_force(self, snapshots: Calendar, date_col: str) -> DataFrame:
        """Map each date (`date_col`) to the latest snapshot strictly before it (``as_of``)."""
        as_of = pa.array([snapshots.before(day) for day in self.dates], pa.date32())
        return self._table(date_col, as_of=as_of)

    def _table(self, date_col: str, **columns: pa.Array) -> DataFrame:
        table = pa.table({date_col: pa.array(self.dates, pa.date32()), **columns})
        return F.broadcast(self.spark.createDataFrame(table))
