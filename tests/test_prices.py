import math
from datetime import date

import numpy as np
import pytest

from factorloom.operators import bars, closes, quality, risk
from factorloom.session import materialize
from tests.helpers import (
    INF,
    PRICE_LOG_SCHEMA,
    NAN,
    day,
    make_df,
    timestamp_at_minute,
    collect_tuples,
)


def make_price_log(spark, histories, sector="S"):
    """Build a price log DataFrame from a {symbol: {day offset: close}} mapping."""
    rows = [
        (symbol, sector, day(n), close, timestamp_at_minute(n))
        for symbol, history in histories.items()
        for n, close in history.items()
    ]
    return make_df(spark, PRICE_LOG_SCHEMA, rows)


def screen_price_log(log_df):
    return quality.screen_histories(materialize(closes.build_price_histories(log_df)))


def test_daily_close_uses_latest_valid_record(spark):
    records = [
        (9, 0),
        (5, 1),
        (6, 1),
        (6, 1),
        *[(invalid_price, 2) for invalid_price in (None, NAN, INF, 0, -1)],
    ]
    rows = [
        ("A", "S", day(0), price, timestamp_at_minute(minute))
        for price, minute in records
    ]
    log_df = make_df(
        spark,
        PRICE_LOG_SCHEMA,
        [*rows, ("A", "S", day(1), NAN, timestamp_at_minute(3))],
    )
    assert collect_tuples(closes.daily_closes(log_df)) == [("A", day(0), "S", 6)]
    assert closes.filter_invalid_records(log_df).count() == 6


def test_histories_include_all_days_of_week_sorted_by_date(spark, many_partitions):
    days = [*range(-20_000, -19_990), *range(0, 60, 2)]
    log_df = make_price_log(spark, {"A": {n: abs(n) + 1 for n in reversed(days)}})
    expected = [("A", [day(n) for n in days], [abs(n) + 1 for n in days])]
    assert (
        collect_tuples(closes.build_price_histories(log_df).drop("sector")) == expected
    )


def test_sector_comes_from_latest_valid_record(spark):
    rows = [
        ("A", "Old", day(5), 1, timestamp_at_minute(0)),
        ("A", "b", day(0), 2, timestamp_at_minute(1)),
        ("A", "Z", day(0), 1, timestamp_at_minute(1)),
        ("A", "Broken", day(6), 0, timestamp_at_minute(2)),
        ("a", "Own", day(0), 3, timestamp_at_minute(0)),
    ]
    actual = collect_tuples(
        closes.daily_closes(make_df(spark, PRICE_LOG_SCHEMA, rows)),
        "symbol",
        "sector",
        "close_price",
    )
    assert actual == [("A", "Z", 1), ("A", "Z", 2), ("a", "Own", 3)]


def test_screening_allows_at_most_ten_missing_sector_dates(spark, nothing_is_small):
    histories = {
        "TEN": dict.fromkeys(range(10, 20), 1),
        "ELEVEN": dict.fromkeys(range(9), 1),
    }
    histories["ONE"] = {9: 1}
    log_df = make_price_log(spark, histories).union(
        make_price_log(spark, {"ABROAD": {50: 1}}, sector="Other")
    )
    assert collect_tuples(
        screen_price_log(log_df), "symbol", "calendar_dates", "missing_dates", "kept"
    ) == [
        ("ABROAD", 1, 0, True),
        ("ELEVEN", 20, 11, False),
        ("ONE", 20, 19, False),
        ("TEN", 20, 10, True),
    ]


def test_date_gaps_span_non_trading_days(spark):
    log_df = make_price_log(
        spark, {"FULL": dict.fromkeys([0, 1, 2, 3, 7, 8, 9], 1), "HOLES": {2: 1, 8: 1}}
    )
    assert collect_tuples(quality.find_date_gaps(screen_price_log(log_df))) == [
        ("HOLES", day(0), day(1), "S", 2, "leading"),
        ("HOLES", day(3), day(7), "S", 2, "interior"),
        ("HOLES", day(9), day(9), "S", 1, "trailing"),
    ]


def test_symbols_without_close_on_latest_date_are_stale(spark):
    log_df = make_price_log(
        spark, {"A": {0: 1, 92: 1}, "B": {91: 1, 92: NAN}, "C": {93: 0}}
    )
    assert collect_tuples(quality.sector_freshness(log_df)) == [
        ("S", 2, date(2021, 6, 1), 1, 1622520000000)
    ]


def test_trailing_window_from_month_end_starts_after_shorter_month_end(spark):
    log_df = make_price_log(spark, {"A": {-2: 1, -1: 2, 0: 3, 1: 4, 30: 5, 31: 6}})
    bars_df = bars.build_trailing_bars(
        log_df, {"weekly": 1, "monthly": 2}, end=date(2021, 3, 31)
    )
    assert collect_tuples(
        bars_df, "frequency", "bar_start", "last_date", "close_price", "n_closes"
    ) == [
        ("monthly", date(2021, 2, 1), day(-1), 2, 2),
        ("monthly", day(0), day(30), 5, 3),
        ("weekly", day(0), day(1), 4, 2),
        ("weekly", day(28), day(30), 5, 1),
    ]


def test_drawdown_ties_resolve_to_earliest_peak_and_trough(spark):
    histories = {
        "TWICE": dict(enumerate([10, 10, 5, 20, 10])),
        "RISING": {0: 1, 1: 1, 2: 3},
    }
    assert collect_tuples(
        bars.compute_drawdowns(closes.latest_closes(make_price_log(spark, histories)))
    ) == [
        ("RISING", 2, 0, None, None),
        ("TWICE", 0, 0.5, day(0), day(2)),
    ]


def test_approx_symbol_counts_are_within_tolerance_and_distinct_in_totals(spark):
    log_df = spark.range(240_000).selectExpr(
        "string(id % 60000) AS symbol",
        "if(id % 60000 < 20000 OR id >= 180000, 'A', 'B') AS sector",
        "add_months(DATE '2021-01-31', int(id DIV 120000)) AS trade_date",
        "1D AS close_price",
    )
    exact_counts = {
        ("*", "*"): (240_000, 60_000),
        ("*", "2021-01"): (120_000, 60_000),
        ("*", "2021-02"): (120_000, 60_000),
        ("A", "*"): (120_000, 60_000),
        ("A", "2021-01"): (40_000, 20_000),
        ("A", "2021-02"): (80_000, 60_000),
        ("B", "*"): (120_000, 40_000),
        ("B", "2021-01"): (80_000, 40_000),
        ("B", "2021-02"): (40_000, 40_000),
    }
    assert collect_tuples(quality.symbol_coverage(log_df)) == [
        (*key, n_rows, pytest.approx(n_symbols, rel=0.03))
        for key, (n_rows, n_symbols) in exact_counts.items()
    ]


def test_estimated_return_quantiles_are_within_rank_tolerance(spark):
    returns_df = spark.range(0, 100_000, 1, 8).selectExpr(
        "if(id < 3, 'Tiny', 'Large') AS sector",
        "DATE '2021-03-09' AS trade_date",
        "CASE WHEN id % 100 = 99 THEN NULL WHEN id % 7 = 6 THEN 0 ELSE pow(randn(1), 3) END AS ret",
    )
    actual = collect_tuples(risk.estimate_return_quantiles(returns_df))
    assert [row[:2] for row in actual] == [("Large", day(0)), ("Tiny", day(0))]
    for sector, _, n, *estimates in actual:
        sorted_returns = np.sort(
            returns_df.filter(returns_df.sector == sector).dropna().toArrow()["ret"]
        )
        assert n == len(sorted_returns)
        for percentile, estimate in zip(
            risk.RETURN_PERCENTILES, estimates, strict=True
        ):
            low = max(math.floor((percentile / 100 - 0.001) * n) - 1, 0)
            high = min(math.ceil((percentile / 100 + 0.001) * n), n - 1)
            assert sorted_returns[low] <= estimate <= sorted_returns[high]


@pytest.mark.parametrize("symbols", [["A", "A"], ["A", ""], [None]])
def test_duplicate_empty_or_null_keys_fail_validation(spark, symbols):
    with pytest.raises(quality.InvalidRowsError):
        quality.require_unique(make_df(spark, "symbol string", zip(symbols)), "symbol")
