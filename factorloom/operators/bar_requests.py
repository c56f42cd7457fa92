"""Resample prices into bars for any look-back, end date and bar length, from minutes to months."""

from __future__ import annotations

from calendar import monthrange
from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factorloom.config import DAYS_PER_WEEK
from factorloom.functions.dates import date_literal, date_to_epoch, epoch_to_date
from factorloom.functions.symbols import clean_symbol
from factorloom.operators.closes import closes_by_symbol, filter_valid_records

MILLIS_PER_MINUTE = 60_000
DAYS_PER_UNIT = {"day": 1, "week": DAYS_PER_WEEK}
MONTHS_PER_UNIT = {"month": 1, "year": 12}
LOOK_BACK_UNITS = (*DAYS_PER_UNIT, *MONTHS_PER_UNIT, "year_to_date")
BAR_UNITS = ("minute", "day", "week", "month")


@dataclass(frozen=True)
class BarRequest:
    """A request for bars of `bar_length` units over `look_back` calendar units ending on `end`.

    A look-back of one ``year_to_date`` starts on 1 January. `end` defaults to the latest date with
    a close. If `symbol` is omitted, the request covers all stocks.
    """

    look_back: int
    look_back_unit: str
    bar_length: int
    bar_unit: str
    end: date | None = None
    symbol: str | None = None

    def __post_init__(self) -> None:
        if self.look_back < 1 or self.look_back_unit not in LOOK_BACK_UNITS:
            raise ValueError(
                f"look_back must be a positive number of one of {LOOK_BACK_UNITS}"
            )
        if self.bar_length < 1 or self.bar_unit not in BAR_UNITS:
            raise ValueError(
                f"bar_length must be a positive number of one of {BAR_UNITS}"
            )

    def first_date(self) -> date:
        if self.look_back_unit in DAYS_PER_UNIT:
            return self.end - timedelta(
                self.look_back * DAYS_PER_UNIT[self.look_back_unit] - 1
            )
        if self.look_back_unit not in MONTHS_PER_UNIT:
            return date(self.end.year - self.look_back + 1, 1, 1)
        months = self.look_back * MONTHS_PER_UNIT[self.look_back_unit]
        year, month = divmod(12 * self.end.year + self.end.month - 1 - months, 12)
        day = min(self.end.day, monthrange(year, month + 1)[1])
        return date(year, month + 1, day) + timedelta(1)

    def covers(self) -> Column:
        in_window = F.col("trade_date").between(
            date_literal(self.first_date()), date_literal(self.end)
        )
        if self.symbol is None:
            return in_window
        return in_window & (F.col("symbol") == clean_symbol(F.lit(self.symbol)))

    def bar_start(self) -> Column:
        window_start = date_literal(self.first_date())
        return bar_start(window_start, F.lit(self.bar_length), F.lit(self.bar_unit))


def bar_start(window_start: Column, length: Column, unit: Column) -> Column:
    """Return the start timestamp of the bar containing a row's ``trade_date`` or ``moment``.

    Bars are aligned to `window_start`, or to the start of its week or month for those units.
    """
    day = F.col("trade_date")
    millis = F.unix_millis(F.col("moment").cast("timestamp"))
    minute_start = millis - (millis - date_to_epoch(window_start)) % (
        length.cast("long") * MILLIS_PER_MINUTE
    )
    n_months = (
        MONTHS_PER_UNIT["year"] * (F.year(day) - F.year(window_start))
        + F.month(day)
        - F.month(window_start)
    )
    n_days = F.datediff(day, window_start)
    start_date = (
        F.when(
            unit == "month", F.add_months(F.trunc(day, "month"), -(n_months % length))
        )
        .when(
            unit == "week",
            day - (n_days + F.weekday(window_start)) % (length * DAYS_PER_WEEK),
        )
        .otherwise(day - n_days % length)
    )
    return F.timestamp_millis(
        F.when(unit == "minute", minute_start).otherwise(date_to_epoch(start_date))
    )


STANDARD_REQUESTS = (
    BarRequest(10, "day", 30, "minute"),
    BarRequest(45, "day", 3, "day"),
    BarRequest(1, "year_to_date", 2, "week", end=date(2021, 10, 19)),
    BarRequest(1, "year", 3, "month"),
)


def build_bars(
    log: DataFrame, requests: Sequence[BarRequest] = STANDARD_REQUESTS
) -> DataFrame:
    """Return the last price and price count per ``request_no`` (1-based), symbol and ``bar_start``.

    Minute bars use records captured on their trade date, keeping the highest price per timestamp.
    All other bars use daily closes. Each of the two groups takes one scan, filtered to its windows.
    """
    latest_date = (
        filter_valid_records(log).agg(F.max("trade_date")).collect()[0][0] or date.max
    )
    numbered_requests = list(
        enumerate(
            (replace(req, end=req.end or latest_date) for req in requests), start=1
        )
    )
    bar_dfs = []
    for is_intraday, get_prices in ((True, instant_prices), (False, _closing_prices)):
        group = {
            number: req
            for number, req in numbered_requests
            if (req.bar_unit == "minute") == is_intraday
        }
        if group:
            predicate = reduce(
                lambda acc, req: acc | req.covers(), group.values(), F.lit(False)
            )
            bar_dfs.append(_aggregate_bars(get_prices(log.filter(predicate)), group))
    return reduce(DataFrame.unionByName, bar_dfs)


def instant_prices(log: DataFrame) -> DataFrame:
    """Return the highest price per symbol and ``moment``, among records from their trade date."""
    is_same_day = epoch_to_date(F.unix_millis("recorded_at")) == F.col("trade_date")
    return (
        filter_valid_records(log)
        .filter(is_same_day)
        .groupBy("symbol", "trade_date", F.col("recorded_at").alias("moment"))
        .agg(F.max("close_price").alias("close_price"))
    )


def _closing_prices(log: DataFrame) -> DataFrame:
    return closes_by_symbol(log).withColumn("moment", F.col("trade_date"))


def _aggregate_bars(prices: DataFrame, requests: dict[int, BarRequest]) -> DataFrame:
    bars = [
        F.struct(
            F.lit(number).alias("request_no"),
            F.when(request.covers(), request.bar_start()).alias("bar_start"),
        )
        for number, request in requests.items()
    ]
    return (
        prices.select("*", F.inline(F.array(*bars)))
        .dropna(subset="bar_start")
        .groupBy("request_no", "symbol", "bar_start")
        .agg(
            F.expr("max_by(close_price, moment) AS close_price"),
            F.expr("count(*) AS n_prices"),
        )
    )
