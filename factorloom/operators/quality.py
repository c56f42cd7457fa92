"""Data quality checks for the completeness and freshness of stored prices."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factorloom.config import EXCHANGE_TIME_ZONE, MAX_MISSING_DATES
from factorloom.functions.dates import date_to_epoch
from factorloom.operators.closes import symbol_profiles, filter_valid_records
from factorloom.operators.joins import LookupTable
from factorloom.operators.timeseries import unpack_histories

# 2^14 sketch buckets give distinct counts a standard error of about 0.8 percent.
SKETCH_BITS = 14


class InvalidRowsError(ValueError):
    """Raised when new rows fail validation and must not overwrite the stored ones."""


def require_unique(df: DataFrame, key: str) -> int:
    """Validate that the string column `key` is non-empty and unique, and return the row count."""
    key_counts = df.groupBy(key).agg(F.count("*").alias("copies"))
    (stats,) = key_counts.selectExpr(
        "count(*) AS n_keys",
        f"count_if(copies > 1 OR coalesce({key}, '') = '') AS n_bad",
    ).collect()
    if stats.n_bad:
        raise InvalidRowsError(f"{stats.n_bad} values of {key} are empty or repeated")
    return stats.n_keys


def build_sector_calendars(
    histories: DataFrame, by: Sequence[str] = ("sector",)
) -> LookupTable:
    """Build each sector's ``calendar``: the dates on which any of its histories has a close."""
    dates = histories.select(*by, F.explode("dates").alias("trade_date")).distinct()
    calendar = F.expr("sort_array(collect_list(trade_date)) AS calendar")
    return LookupTable.of(dates.groupBy(*by).agg(calendar))


def screen_histories(
    histories: DataFrame,
    max_missing: int = MAX_MISSING_DATES,
    calendars: LookupTable | None = None,
) -> DataFrame:
    """Check each history for dates missing from its calendar (default: `build_sector_calendars`).

    Adds ``calendar``, ``calendar_dates``, ``missing_dates`` and ``kept``. Symbols that fail still
    contribute their dates to the calendar. The histories are read twice.
    """
    calendars = calendars or build_sector_calendars(histories)
    join_keys = [name for name in calendars.rows.columns if name != "calendar"]
    return calendars.attach_to(histories, join_keys, spread_by="symbol").selectExpr(
        "*",
        "bigint(size(calendar)) AS calendar_dates",
        "bigint(size(calendar) - size(dates)) AS missing_dates",
        f"size(calendar) - size(dates) <= {max_missing} AS kept",
    )


def find_date_gaps(screened: DataFrame) -> DataFrame:
    """Return each run of consecutive sector calendar dates on which a symbol has no close."""
    incomplete = screened.filter("missing_dates > 0").withColumn(
        "n_closes", F.size("dates")
    )
    aligned = unpack_histories(
        incomplete.repartition("symbol"),
        ["symbol", "sector", "n_closes"],
        F.col("calendar"),
    )
    # Gaps and islands: all dates in one gap have the same number of preceding closes.
    missing_closes = aligned.selectExpr(
        "*",
        "count(close_price) OVER (PARTITION BY symbol ORDER BY trade_date) AS closes_before",
    ).filter("close_price IS NULL")
    gaps = missing_closes.groupBy("symbol", "sector", "n_closes", "closes_before").agg(
        F.expr("min(trade_date) AS first_date"),
        F.expr("max(trade_date) AS last_date"),
        F.expr("count(*) AS n_dates"),
    )
    gap_position = (
        F.when(F.col("closes_before") == 0, "leading")
        .when(F.col("closes_before") == F.col("n_closes"), "trailing")
        .otherwise("interior")
        .alias("place")
    )
    return gaps.select(
        "symbol", "first_date", "last_date", "sector", "n_dates", gap_position
    )


def sector_freshness(
    price_log: DataFrame, time_zone: str = EXCHANGE_TIME_ZONE
) -> DataFrame:
    """Return each sector's latest date, its epoch time, and how many symbols lag behind it."""
    symbol_counts = (
        symbol_profiles(price_log)
        .groupBy("sector", "last_date")
        .agg(F.count("*").alias("n"))
    )
    sectors = symbol_counts.groupBy("sector").agg(
        F.expr("sum(n) AS n_symbols"),
        F.expr("max(last_date) AS latest_date"),
        F.expr("sum(n) - max_by(n, last_date) AS n_stale"),
    )
    return sectors.withColumn(
        "latest_epoch_ms", date_to_epoch(F.col("latest_date"), time_zone)
    )


def symbol_coverage(price_log: DataFrame) -> DataFrame:
    """Count valid records and estimate distinct symbols per sector and month, with all totals.

    The log is scanned once to build HyperLogLog sketches, which are then merged for the totals.
    """
    monthly_sketches = (
        filter_valid_records(price_log)
        .groupBy("sector", F.trunc("trade_date", "month").alias("month_start"))
        .agg(
            F.count("*").alias("n_rows"),
            F.hll_sketch_agg(F.xxhash64("symbol"), SKETCH_BITS).alias("sketch"),
        )
        .withColumn("month_label", F.date_format("month_start", "yyyy-MM"))
    )
    return aggregate_with_totals(
        monthly_sketches,
        ["sector", "month_label"],
        F.sum("n_rows").alias("n_rows"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("n_symbols"),
    )


def aggregate_with_totals(
    df: DataFrame, dimensions: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate a cube over the non-null string `dimensions`; ``*`` marks a rolled-up dimension."""
    return df.cube(*dimensions).agg(*aggregates).fillna("*", subset=list(dimensions))
