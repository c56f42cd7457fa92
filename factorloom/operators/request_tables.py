"""Build price bars for a table of requests, each with its own symbol, window and bar length.

Each symbol's prices are packed into array blocks: one for its daily closes, and one per date for
its minute prices. Block size is bounded regardless of how many records a symbol has, and a salted
join spreads frequently requested symbols across tasks. All blocks for a request are joined and
aggregated in a single task, so neither the request's prices nor its bars are ever shuffled.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factorloom.functions.dates import date_literal, date_to_epoch
from factorloom.functions.symbols import clean_symbol
from factorloom.operators.bar_requests import (
    BAR_UNITS,
    DAYS_PER_UNIT,
    LOOK_BACK_UNITS,
    MILLIS_PER_MINUTE,
    MONTHS_PER_UNIT,
    bar_start,
    instant_prices,
)
from factorloom.operators.closes import (
    build_histories_without_sector,
    filter_valid_records,
)
from factorloom.operators.joins import LookupTable, salted_join
from factorloom.operators.timeseries import num_partitions_for_rows
from factorloom.session import run_in_parallel, spool

REQUESTS_SCHEMA = (
    "request_id bigint, symbol string, look_back int, look_back_unit string, "
    "bar_length int, bar_unit string, end_date date"
)
REQUEST_DEFAULTS = {
    "look_back": 1,
    "look_back_unit": "year",
    "bar_length": 1,
    "bar_unit": "day",
}

# Upper bound on look-back and bar lengths. Even in years, it does not overflow a timestamp.
MAX_LENGTH = 100_000

_SERIES_KEY = ["symbol", "within_day"]


def validate_requests(requests_df: DataFrame, log_df: DataFrame) -> DataFrame:
    """Return one row per ``request_id`` with its window's ``first_date``, or a ``defect`` if invalid.

    Symbols are normalized. Null parameters are filled from `REQUEST_DEFAULTS`, and a null
    ``end_date`` defaults to the latest date with a close. Identical requests are deduplicated;
    conflicting requests with the same ID are flagged as a defect.
    """
    latest_date = filter_valid_records(log_df).agg(F.max("trade_date")).collect()[0][0]
    filled_df = requests_df.fillna(REQUEST_DEFAULTS).withColumns(
        {
            "symbol": clean_symbol(F.col("symbol")),
            "end_date": F.coalesce("end_date", date_literal(latest_date)),
        }
    )
    params = F.struct("symbol", *REQUEST_DEFAULTS, "end_date")
    deduped_df = filled_df.groupBy("request_id").agg(
        F.min(params).alias("wish"), F.max(params).alias("other")
    )

    def is_valid_duration(
        length_col: str, unit_col: str, allowed_units: tuple[str, ...]
    ) -> Column:
        return F.col(length_col).between(1, MAX_LENGTH) & F.col(unit_col).isin(
            *allowed_units
        )

    defect = (
        F.when(F.col("wish") != F.col("other"), "conflicting_rows")
        .when(F.coalesce("symbol", F.lit("")) == "", "no_symbol")
        .when(
            ~is_valid_duration("look_back", "look_back_unit", LOOK_BACK_UNITS),
            "invalid_look_back",
        )
        .when(~is_valid_duration("bar_length", "bar_unit", BAR_UNITS), "invalid_bar")
    )
    validated_df = (
        deduped_df.select("*", "wish.*")
        .withColumn("defect", defect)
        .drop("wish", "other")
    )
    return validated_df.withColumn(
        "first_date", F.when(F.col("defect").isNull(), _window_start_date())
    )


def requested_bars(validated_df: DataFrame, log_df: DataFrame) -> DataFrame:
    """Return the last in-window price and the price count per ``request_id`` and ``bar_start``.

    Bars are defined as in `build_bars`. `validated_df` is read multiple times.
    """
    spark = log_df.sparkSession
    requests_df = validated_df.filter(
        "defect IS NULL AND first_date <= end_date"
    ).withColumn("within_day", F.col("bar_unit") == "minute")
    minute_blocks_df, daily_blocks_df = run_in_parallel(
        spark,
        lambda: spool(
            _build_minute_blocks(
                _filter_requested_records(log_df, requests_df.filter("within_day"))
            )
        ),
        lambda: spool(
            _build_daily_blocks(
                _filter_requested_records(log_df, requests_df.filter("NOT within_day"))
            )
        ),
    )
    blocks_df = minute_blocks_df.unionByName(daily_blocks_df)
    num_partitions = num_partitions_for_rows(
        spark, _estimate_price_count(requests_df, blocks_df)
    )
    bar_start_col = bar_start(*map(F.col, ("first_date", "bar_length", "bar_unit")))
    exploded_prices = F.inline(F.arrays_zip("dates", "values", "moments", "counts"))
    return (
        salted_join(requests_df, blocks_df, _SERIES_KEY, "request_id", num_partitions)
        .filter("get(dates, 0) <= end_date AND try_element_at(dates, -1) >= first_date")
        .select(
            *requests_df.columns,
            "lane",
            exploded_prices.alias("trade_date", "price", "moment", "n"),
        )
        .filter("trade_date BETWEEN first_date AND end_date")
        .groupBy("request_id", *_SERIES_KEY, "lane", bar_start_col.alias("bar_start"))
        .agg(
            F.expr(
                "max_by(price, nvl(unix_micros(moment), unix_date(trade_date))) AS close_price"
            ),
            F.expr("sum(nvl(n, 1)) AS n_prices"),
        )
        .drop("within_day", "lane")
    )


def unanswered_requests(validated_df: DataFrame, bars_df: DataFrame) -> DataFrame:
    """Return requests that produced no bars, with their defect or ``no_prices`` as the ``reason``."""
    unmatched_df = validated_df.join(
        bars_df.select("request_id").distinct(), "request_id", "left_anti"
    )
    return unmatched_df.selectExpr(
        "* EXCEPT (defect)", "coalesce(defect, 'no_prices') AS reason"
    )


def _window_start_date() -> Column:
    unit, length, end_date = map(F.col, ("look_back_unit", "look_back", "end_date"))
    start_date = F.add_months(
        F.trunc(end_date, "year"), MONTHS_PER_UNIT["year"] * (1 - length)
    )
    for name, days in DAYS_PER_UNIT.items():
        start_date = F.when(
            unit == name, F.date_sub(end_date, days * length - 1)
        ).otherwise(start_date)
    for name, months in MONTHS_PER_UNIT.items():
        start_date = F.when(
            unit == name, F.add_months(end_date, -months * length) + 1
        ).otherwise(start_date)
    return start_date


def _estimate_price_count(requests_df: DataFrame, blocks_df: DataFrame) -> float:
    """Estimate the total price count of all request windows, assuming evenly spaced prices."""
    series_stats_df = blocks_df.groupBy(_SERIES_KEY).agg(
        F.expr("sum(size(dates)) AS n_prices"),
        F.expr("min(array_min(dates)) AS earliest"),
        F.expr("max(array_max(dates)) AS latest"),
    )
    windows_df = requests_df.groupBy(*_SERIES_KEY, "first_date", "end_date").count()
    overlap_days = "greatest(datediff(least(end_date, latest), greatest(first_date, earliest)) + 1, 0)"
    total_sql = (
        f"sum({overlap_days} / (datediff(latest, earliest) + 1) * n_prices * count)"
    )
    return (
        windows_df.join(series_stats_df, _SERIES_KEY).selectExpr(total_sql).first()[0]
        or 0
    )


def _filter_requested_records(log_df: DataFrame, requests_df: DataFrame) -> DataFrame:
    """Filter the log to the requested date range, and symbols if they are few enough to broadcast."""
    windows_df = requests_df.groupBy("symbol").agg(
        F.min("first_date"), F.max("end_date")
    )
    symbol_lookup = LookupTable.of(windows_df.toDF("symbol", "first", "last"))
    min_date = F.min(F.greatest("first", date_literal(date.min)))
    date_range = symbol_lookup.rows.agg(
        min_date, F.max(F.least("last", date_literal(date.max)))
    ).first()
    in_range_df = log_df.filter(
        F.col("trade_date").between(*map(date_literal, date_range))
    )
    return (
        in_range_df.join(symbol_lookup.join_side(), "symbol", "left_semi")
        if symbol_lookup.is_small()
        else in_range_df
    )


def _build_minute_blocks(log_df: DataFrame) -> DataFrame:
    """Pack the last price and price count of each minute into one block per symbol and date.

    Bars span whole minutes from midnight, so these pre-aggregates support any bar length.
    """
    millis_since_midnight = F.unix_millis("moment") - date_to_epoch(F.col("trade_date"))
    minute = F.floor(millis_since_midnight / MILLIS_PER_MINUTE)
    partitioned_df = log_df.repartition(
        num_partitions_for_rows(log_df.sparkSession, log_df.count()),
        "symbol",
        "trade_date",
    )
    return (
        instant_prices(partitioned_df)
        .groupBy("symbol", "trade_date", minute)
        .agg(
            F.expr("max(moment) AS moment"),
            F.expr("max_by(close_price, moment) AS close_price"),
            F.expr("count(*) AS n_prices"),
        )
        .groupBy("symbol", "trade_date")
        .agg(F.expr("collect_list(struct(moment, close_price, n_prices)) AS prices"))
        .selectExpr(
            "symbol",
            "true AS within_day",
            "array_repeat(trade_date, size(prices)) AS dates",
            "prices.close_price AS values",
            "prices.moment AS moments",
            "prices.n_prices AS counts",
        )
    )


def _build_daily_blocks(log_df: DataFrame) -> DataFrame:
    return build_histories_without_sector(log_df).selectExpr(
        "*",
        "false AS within_day",
        "CAST(array() AS array<timestamp>) AS moments",
        "CAST(array() AS array<bigint>) AS counts",
    )
