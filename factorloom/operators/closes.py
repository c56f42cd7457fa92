"""Deduplicate the raw price log to one close per symbol and date.

The log may contain any number of records per symbol and date. Functions that aggregate it do so
map-side first, so a symbol with many intraday records does not skew the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorloom.functions.numeric import is_price
from factorloom.operators.ranking import deduplicate_by_max
from factorloom.operators.record_shards import (
    build_partial_histories,
    shard_histories,
    build_shard_payloads,
)
from factorloom.operators.timeseries import (
    latest_value,
    unpack_histories,
    num_partitions_for_unpack,
    with_returns,
)

CLOSE_KEY = ("symbol", "trade_date")

# The close is the valid record that sorts last by these columns within a symbol and date.
CLOSE_PRECEDENCE = ("recorded_at", "close_price")

# A full input split holds about 20 million records, and each shard is reduced in memory.
SHARDS_PER_SPLIT = 24
SHARDS_PER_TASK = 8


def filter_valid_records(log: DataFrame) -> DataFrame:
    """Return the records with a finite, positive price."""
    return log.filter(is_price(F.col("close_price")))


def filter_invalid_records(log: DataFrame) -> DataFrame:
    """Return the records whose price is null, NaN, infinite, zero or negative."""
    return log.filter(~is_price(F.col("close_price")).eqNullSafe(True))


def latest_closes(log: DataFrame) -> DataFrame:
    """Return the latest valid record per symbol and date, breaking ties by highest price."""
    return deduplicate_by_max(
        filter_valid_records(log).select(*CLOSE_KEY, *CLOSE_PRECEDENCE),
        CLOSE_KEY,
        CLOSE_PRECEDENCE,
    )


def symbol_profiles(log: DataFrame) -> DataFrame:
    """Return each symbol's ``last_date`` and the ``sector`` of its latest valid record.

    Ties go to the sector that sorts first.
    """
    symbol_sectors = (
        filter_valid_records(log)
        .groupBy("symbol", "sector")
        .agg(
            F.expr("max(recorded_at) AS last_seen"),
            F.expr("max(trade_date) AS last_date"),
        )
    )
    return symbol_sectors.groupBy("symbol").agg(
        F.expr("min_by(sector, struct(-unix_micros(last_seen), sector)) AS sector"),
        F.expr("max(last_date) AS last_date"),
    )


def build_price_histories(log: DataFrame, n_partitions: int | None = None) -> DataFrame:
    """Build one history of closes per symbol with its current sector, partitioned by symbol.

    The log is read once. The first shuffle moves closes in multi-symbol shard payloads, and the
    second moves the assembled histories.
    """
    return _build_histories(log, n_partitions, with_sector=True)


def bucketed_histories(log: DataFrame, n_buckets: int) -> DataFrame:
    """Like `build_price_histories`, but with one partition per bucket of a symbol-bucketed table.

    Payloads go directly to the task that writes their bucket, so closes are shuffled only once.
    Each bucket is reduced in memory, so `n_buckets` must scale with the number of records.
    """
    payloads = build_shard_payloads(
        filter_valid_records(log), n_buckets, with_sector=True
    )
    return _merge_shard_payloads(
        payloads.repartitionById(n_buckets, "shard"), with_sector=True
    )


def stored_histories(prices: DataFrame, n_partitions: int) -> DataFrame:
    """Build one history per symbol from stored price rows, partitioned by symbol.

    A stock that changed sector may still have stale prices under its old one, so the newest
    (snapshot, sector) version with a close is used. ``other_dates`` lists the symbol's stored dates
    that are not in that history, which avoids a second scan to build the calendar. A symbol with
    no closes has an empty history.

    Stored prices compress so well that a split holds far more rows than a task can sort. They are
    therefore packed batch by batch and sorted only after the single shuffle.
    """
    keys = ["symbol", "snapshot_id", "sector"]
    packed = (
        build_partial_histories(prices, keys)
        .repartition(n_partitions, "symbol")
        .groupBy(*keys)
        .agg(
            F.expr(
                "sort_array(flatten(collect_list(arrays_zip(dates, values)))) AS entries"
            )
        )
    )
    versions = packed.selectExpr(
        "symbol",
        "entries.dates AS dates",
        """struct(array_max(entries.values) IS NOT NULL, snapshot_id, sector,
                  filter(entries, entry -> entry.values IS NOT NULL).dates AS dates,
                  array_compact(entries.values) AS values) AS stay""",
    )
    return (
        versions.groupBy("symbol")
        .agg(
            F.max("stay").alias("stay"),
            F.expr("flatten(collect_list(dates)) AS all_dates"),
        )
        .selectExpr(
            "symbol",
            "stay.dates",
            "stay.values",
            "stay.sector",
            "array_except(all_dates, stay.dates) AS other_dates",
        )
    )


def build_histories_without_sector(log: DataFrame) -> DataFrame:
    """Like `build_price_histories`, but without reading or returning the sector column."""
    return _build_histories(log, None, with_sector=False)


def closes_by_symbol(log: DataFrame) -> DataFrame:
    """Return one close per symbol and date, partitioned by symbol to avoid further shuffles."""
    return unpack_histories(build_histories_without_sector(log), ["symbol"])


def daily_closes(log: DataFrame) -> DataFrame:
    """Return one close per symbol and date, with the symbol's current sector on every row."""
    closes = unpack_histories(build_price_histories(log), ["symbol", "sector"])
    return closes.select(*CLOSE_KEY, "sector", "close_price")


def close_to_close_returns(closes: DataFrame) -> DataFrame:
    """Add ``ret``, the simple return since the symbol's previous close, regardless of date gaps."""
    return with_returns(closes, ["symbol"]).drop("filled_price")


def history_returns(histories: DataFrame) -> DataFrame:
    """Compute `close_to_close_returns` from histories, shuffling them before they are unpacked."""
    by_symbol = histories.repartition(num_partitions_for_unpack(histories), "symbol")
    return close_to_close_returns(unpack_histories(by_symbol, ["symbol"]))


def current_prices(histories: DataFrame) -> DataFrame:
    """Replace each history's date and value arrays with its last close, as ``current_price``."""
    return histories.withColumn("current_price", latest_value()).drop("dates", "values")


def _build_histories(
    log: DataFrame, n_partitions: int | None, with_sector: bool
) -> DataFrame:
    n_shards = SHARDS_PER_SPLIT * max(log.rdd.getNumPartitions(), 1)
    n_tasks = max(
        n_shards // SHARDS_PER_TASK, log.sparkSession.sparkContext.defaultParallelism
    )
    repartition_args = (n_partitions, "symbol") if n_partitions else ("symbol",)
    payloads = build_shard_payloads(filter_valid_records(log), n_shards, with_sector)
    return _merge_shard_payloads(
        payloads.repartition(n_tasks, "shard"), with_sector
    ).repartition(*repartition_args)


def _merge_shard_payloads(payloads: DataFrame, with_sector: bool) -> DataFrame:
    base_schema = "symbol string, dates array<date>, values array<double>"
    schema = f"{base_schema}, sector string" if with_sector else base_schema
    return payloads.groupBy("shard").applyInArrow(shard_histories, schema)
