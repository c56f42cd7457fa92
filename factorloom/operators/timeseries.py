"""Operators for collections of daily time series.

A series has two representations. In *long* format it is one row per date. As a *history* it is one
row with the parallel arrays ``dates`` and ``values``, which is far cheaper to store, join and
shuffle. Both have at most one entry per date, so a series' size is bounded by the calendar
regardless of skew in the raw records, and windows partitioned by series are safe.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from factorloom.operators.calendar import Calendar

# A task can sort this many long-format rows several times without spilling.
ROWS_PER_TASK_KEY = "spark.factorloom.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 1_000_000


def pack_histories(
    df: DataFrame, keys: Sequence[str], value_col: str = "close_price"
) -> DataFrame:
    """Pack long-format rows, one per key and ``trade_date``, into histories sorted by date."""
    entries = F.expr(
        f"sort_array(collect_list(struct(trade_date, {value_col}))) AS entries"
    )
    packed = df.groupBy(*keys).agg(entries)
    return packed.selectExpr(
        *keys, "entries.trade_date AS dates", f"entries.{value_col} AS values"
    )


def unpack_histories(
    histories: DataFrame, keys: Sequence[str], calendar: Column | None = None
) -> DataFrame:
    """Explode histories into long-format rows of ``trade_date`` and ``close_price``.

    If `calendar`, an array of dates, is given, each date missing from a series gets a row with a
    null price. The input partitioning is preserved.
    """
    dates = F.col("dates")
    if calendar is not None:
        dates = F.concat(dates, F.array_except(calendar, dates))
    entries = F.inline(F.arrays_zip(dates, "values")).alias("trade_date", "close_price")
    return histories.select(*keys, entries)


def num_partitions_for_rows(spark: SparkSession, n_rows: float) -> int:
    """Return a partition count that bounds the rows per task and is a multiple of the core count."""
    cores = spark.sparkContext.defaultParallelism
    rows_per_task = int(spark.conf.get(ROWS_PER_TASK_KEY, str(DEFAULT_ROWS_PER_TASK)))
    return cores * max(math.ceil(n_rows / (rows_per_task * cores)), 1)


def num_partitions_for_unpack(histories: DataFrame, array_col: str = "dates") -> int:
    """Return the shuffle partition count for stored histories that are unpacked after the shuffle.

    By default Spark would size partitions by the packed bytes and create far too few.
    `array_col` is scanned once to count the rows it will explode into.
    """
    (n_rows,) = histories.agg(F.sum(F.array_size(array_col))).first()
    return num_partitions_for_rows(histories.sparkSession, n_rows or 0)


def num_partitions_for_scan(df: DataFrame) -> int:
    """Return one partition per input split, and at least one per core.

    `df` must be a plain scan, since getting its partition count would execute any shuffle in it.
    """
    return max(
        df.rdd.getNumPartitions(), df.sparkSession.sparkContext.defaultParallelism
    )


def latest_value(before: Column | None = None) -> Column:
    """Return a history's last non-null value, optionally limited to dates strictly before `before`."""
    values = F.col("values")
    if before is not None:
        values = F.slice(values, 1, F.size(F.filter("dates", lambda day: day < before)))
    return F.try_element_at(F.array_compact(values), F.lit(-1))


def with_returns(
    df: DataFrame,
    keys: Sequence[str],
    price_col: str = "close_price",
    order_col: str = "trade_date",
) -> DataFrame:
    """Add ``filled_price``, the forward-filled price, and ``ret``, its simple return.

    The return is 0 during a gap, and the full move is attributed to the next observed price. Both
    columns are null before the first price.
    """
    previous = (
        f"last({price_col}, true) OVER (PARTITION BY {', '.join(keys)} ORDER BY {order_col} "
        "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    filled = f"coalesce({price_col}, _previous)"
    return df.selectExpr("*", f"{previous} AS _previous").selectExpr(
        *df.columns,
        f"{filled} AS filled_price",
        f"try_divide({filled}, _previous) - 1 AS ret",
    )


def interpolate(
    df: DataFrame, keys: Sequence[str], value_col: str, calendar: Calendar
) -> DataFrame:
    """Interpolate each series onto every calendar ``position`` from its first value onward.

    Gaps are filled linearly by position, not by elapsed days, and the last value is forward-filled
    to the end. Each observation generates the positions up to the next, so no empty grid is built.
    """
    window = f"(PARTITION BY {', '.join(keys)} ORDER BY trade_date)"
    observed = df.filter(f"{value_col} IS NOT NULL").join(
        calendar.positions(), "trade_date"
    )
    spans = observed.selectExpr(
        *keys,
        value_col,
        "position AS _start",
        f"lead(position, 1, {len(calendar)}) OVER {window} AS _end",
        f"coalesce(lead({value_col}) OVER {window} - {value_col}, 0) AS _rise",
    )
    return spans.selectExpr(
        "*", "explode(sequence(_start, _end - 1)) AS position"
    ).selectExpr(
        *keys,
        "position",
        f"{value_col} + _rise / (_end - _start) * (position - _start) AS {value_col}",
    )
