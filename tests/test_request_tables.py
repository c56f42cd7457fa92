"""Test price history request tables against a pandas reference. All tickers and prices are synthetic."""

import random
from collections import defaultdict
from datetime import UTC, date, datetime, time, timedelta
from zoneinfo import ZoneInfo

import pandas as pd

from factorloom.cli import main
from factorloom.operators.request_tables import (
    REQUESTS_SCHEMA,
    validate_requests,
    requested_bars,
)
from factorloom.operators.timeseries import ROWS_PER_TASK_KEY
from tests.helpers import (
    PRICE_LOG_SCHEMA,
    NAN,
    day,
    make_df,
    timestamp_at_minute,
    get_physical_plan,
    count_rows_per_task,
    setting,
    collect_tuples,
)

MARKET_TIMEZONE = ZoneInfo("America/New_York")
SYMBOLS = ["HOT"] * 10 + [f"S{n}" for n in range(20)]


def price_log():
    rng = random.Random(1)
    return [
        (
            symbol,
            "S",
            day(n),
            rng.choice([1, 2, 3, 4, NAN]),
            timestamp_at_minute(1440 * n + half_minutes / 2),
        )
        for symbol in SYMBOLS
        for n in rng.sample(range(-80, 30), 25)
        for half_minutes in rng.choices([*range(1800, 1808), 2000, 3400, 4000], k=3)
    ]


def compute_reference_prices(log_rows):
    """Return sorted (date, time, price) intraday prices and daily closes, keyed by (symbol, is_intraday)."""
    valid_pdf = pd.DataFrame(
        log_rows, columns=["symbol", "sector", "day", "price", "time"]
    ).dropna()
    valid_pdf = valid_pdf.sort_values(["day", "time", "price"])
    intraday_pdf = valid_pdf[
        valid_pdf.time.dt.tz_convert(MARKET_TIMEZONE).dt.date == valid_pdf.day
    ]
    prices = defaultdict(list)
    for is_intraday, pdf, dedup_key in (
        (True, intraday_pdf, "time"),
        (False, valid_pdf, "day"),
    ):
        for row in pdf.drop_duplicates(["symbol", dedup_key], keep="last").itertuples():
            prices[row.symbol, is_intraday].append(
                (row.day, row.time.to_pydatetime(), row.price)
            )
    return prices


def compute_reference_bars(
    prices,
    request_id,
    symbol,
    look_back,
    look_back_unit,
    bar_length,
    bar_unit,
    end_date,
):
    def get_day_start_utc(local_date):
        return datetime.combine(local_date, time(), MARKET_TIMEZONE).astimezone(UTC)

    if look_back_unit == "year_to_date":
        start_date = date(end_date.year - look_back + 1, 1, 1)
    else:
        start_date = (
            end_date - pd.DateOffset(**{f"{look_back_unit}s": look_back})
        ).date() + timedelta(1)
    bars = defaultdict(list)
    for trade_date, recorded_at, price in prices[symbol, bar_unit == "minute"]:
        if not start_date <= trade_date <= end_date:
            continue
        if bar_unit == "minute":
            bar_start = recorded_at - (
                recorded_at - get_day_start_utc(start_date)
            ) % timedelta(minutes=bar_length)
        elif bar_unit == "month":
            months = 12 * trade_date.year + trade_date.month - 1
            months -= (
                months - (12 * start_date.year + start_date.month - 1)
            ) % bar_length
            bar_start = get_day_start_utc(date(months // 12, months % 12 + 1, 1))
        else:
            origin = start_date - timedelta(start_date.weekday() * (bar_unit == "week"))
            bar_start = get_day_start_utc(
                trade_date
                - (trade_date - origin) % timedelta(**{f"{bar_unit}s": bar_length})
            )
        bars[bar_start].append(price)
    return [
        (request_id, symbol, bar_start, bar_prices[-1], len(bar_prices))
        for bar_start, bar_prices in bars.items()
    ]


def test_bulk_requests_match_pandas_without_nested_loop_join(spark, nothing_is_small):
    choice = random.Random(2).choice
    look_back_units = ["day", "day", "week", "week", "month", "year", "year_to_date"]
    bar_intervals = [
        (1, "minute"),
        (7, "minute"),
        (1, "day"),
        (3, "day"),
        (2, "week"),
        (2, "month"),
    ]
    end_dates = [day(n) for n in range(-90, 40)]
    requests = [
        (
            n,
            choice(SYMBOLS),
            choice([1, 2, 9]),
            choice(look_back_units),
            *choice(bar_intervals),
            choice(end_dates),
        )
        for n in range(10_000)
    ]
    log_df = make_df(spark, PRICE_LOG_SCHEMA, price_log())
    bars_df = requested_bars(
        validate_requests(make_df(spark, REQUESTS_SCHEMA, requests * 2), log_df), log_df
    )
    plan = get_physical_plan(bars_df)
    prices = compute_reference_prices(price_log())
    assert "NestedLoop" not in plan and "Cartesian" not in plan
    assert collect_tuples(bars_df) == sorted(
        bar for request in requests for bar in compute_reference_bars(prices, *request)
    )


def test_applies_defaults_and_reports_reasons_for_unanswered_requests(
    folder, store, tmp_path
):
    folder.land(
        "stock_prices",
        [
            ("X.B", "S", day(n), n + 400, timestamp_at_minute(0))
            for n in (-365, -364, 0)
        ],
    )
    reason_by_line = {
        "1, x/b,,,,,": None,
        "2,,,,,,": "no_symbol",
        "3,X.B,0,day,,,": "invalid_look_back",
        "4,X.B,,,1,year,": "invalid_bar",
        "5,X.B,1,day,,,\n5,X.B,2,day,,,": "conflicting_rows",
        "6,OTHER,,,,,": "no_prices",
        "7,X.B,100000,year,5,minute,": "no_prices",
    }
    header = "request_id,symbol,look_back,look_back_unit,bar_length,bar_unit,end_date"
    (requests_path := tmp_path / "requests.csv").write_text(
        "\n".join([header, *reason_by_line])
    )
    path_args = ["--landing", folder.landing.folder, "--store", store.folder]
    main(["serve-requests", str(requests_path), *path_args])
    bars = collect_tuples(
        store.table("requested_bars").read(), "request_id", "symbol", "close_price"
    )
    assert bars == [(1, "X.B", 36), (1, "X.B", 400)]
    reasons = collect_tuples(
        store.report("unanswered_requests").read(), "request_id", "reason"
    )
    assert reasons == list(enumerate(reason_by_line.values(), start=1))[1:]


def test_bars_for_skewed_symbol_are_spread_across_tasks_and_not_shuffled(spark):
    log_df = make_df(
        spark,
        PRICE_LOG_SCHEMA,
        [("HOT", "S", day(n), n + 1, timestamp_at_minute(n)) for n in range(40)],
    )
    requests_df = make_df(
        spark,
        REQUESTS_SCHEMA,
        [(n, "HOT", 1, "year", 1, "day", None) for n in range(5000)],
    )
    with setting(spark, ROWS_PER_TASK_KEY, "5000"):
        bars_df = requested_bars(validate_requests(requests_df, log_df), log_df)
    plan_after_explode = get_physical_plan(bars_df).split("Generate")[0]
    assert "Aggregate" in plan_after_explode and "Exchange" not in plan_after_explode
    row_counts = count_rows_per_task(bars_df)
    assert sum(row_counts) == 5000 * 40 and max(row_counts) < sum(row_counts) / 4
