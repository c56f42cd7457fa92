import numpy as np
import pytest

from factorloom.operators import splits
from factorloom.operators.timeseries import pack_histories
from tests.helpers import day, make_df, collect_tuples

N_DAYS = 40
TRUE_PRICES = 50 * np.cumprod(1 + np.random.default_rng(3).normal(0, 0.008, N_DAYS))


def scale_prices(*spans):
    """Return TRUE_PRICES scaled over each (start, end, factor) span; the end day is exclusive."""
    prices = TRUE_PRICES.copy()
    for start, end, factor in spans:
        prices[start:end] *= factor
    return prices


def adjust_for_splits(spark, raw_prices, share_counts=(), **options):
    rows = [
        (s, day(n), price)
        for s, prices in raw_prices.items()
        for n, price in enumerate(prices)
    ]
    closes_df = make_df(
        spark, "symbol string, trade_date date, close_price double", rows
    )
    fundamentals_df = make_df(
        spark, "symbol string, as_of date, shares_outstanding double", share_counts
    )
    # Book equity is unchanged by a split but grows with a new share issue.
    book_value_expr = (
        "if(symbol = 'ISSUE', 9, 900 / shares_outstanding) AS book_value_per_share"
    )
    histories_df = pack_histories(closes_df, ["symbol"])
    splits_df = splits.detect_splits(
        histories_df, fundamentals_df.selectExpr("*", book_value_expr), **options
    )
    return splits.split_adjusted_closes(histories_df, splits_df)


def test_injected_splits_are_detected_and_adjusted(spark):
    raw_prices = {
        "HALVED": scale_prices((0, 20, 2)),
        "REVERSE": scale_prices((0, 3, 0.1)),
        "SMALL": scale_prices((0, 20, 1.5)),
        "TWICE": scale_prices((0, 10, 3), (0, 37, 0.2)),
    }
    share_counts = [
        ("SMALL", day(15), 100),
        ("SMALL", day(22), None),
        ("SMALL", day(30), 151),
    ]
    adjusted_df = adjust_for_splits(spark, raw_prices, share_counts)
    detected = collect_tuples(
        adjusted_df.dropna(), "symbol", "trade_date", "split_ratio", "evidence"
    )
    assert detected == [
        ("HALVED", day(20), 2, "price_only"),
        ("REVERSE", day(3), 0.1, "price_only"),
        ("SMALL", day(20), 1.5, "share_count"),
        ("TWICE", day(10), 3, "price_only"),
        ("TWICE", day(37), 0.2, "price_only"),
    ]
    adjusted_closes = [
        row[2]
        for row in collect_tuples(adjusted_df, "symbol", "trade_date", "adjusted_close")
    ]
    assert adjusted_closes == pytest.approx(np.tile(TRUE_PRICES, len(raw_prices)))


def test_crashes_bad_ticks_and_short_histories_are_not_adjusted(spark):
    raw_prices = {
        "CRASH": scale_prices((20, N_DAYS, 0.42)),
        "THIRD_OFF": scale_prices((0, 20, 1.5)),
        "STRAY": scale_prices((0, 1, 10), (20, 22, 10), (N_DAYS - 1, N_DAYS, 0.5)),
        "ONE_CLOSE": [5.0],
    }
    adjusted_df = adjust_for_splits(
        spark, raw_prices, [("THIRD_OFF", day(15), 100), ("THIRD_OFF", day(30), 100)]
    )
    rows = collect_tuples(adjusted_df, "close_price", "adjusted_close", "evidence")
    assert len(rows) == 3 * N_DAYS + 1
    assert all(
        close == adjusted and evidence is None for close, adjusted, evidence in rows
    )
    flagged = collect_tuples(adjusted_df.filter("is_doubtful"), "symbol", "trade_date")
    assert flagged == [("CRASH", day(20)), ("THIRD_OFF", day(20))]


def test_detects_splits_and_ignores_bad_ticks_in_volatile_stocks(spark):
    rng = np.random.default_rng(5)
    raw_prices = {}
    injected = set()
    for stock in range(300):
        prices = 50 * np.exp(np.cumsum(rng.normal(0, 0.03, 120)))
        ratio = [2, 2, 2, 3, 4, 0.1][stock % 6]
        prices[:60] *= ratio
        prices[30] *= 2
        raw_prices[f"S{stock}"] = prices
        injected.add((f"S{stock}", day(60), ratio))
    detected = set(
        collect_tuples(
            adjust_for_splits(spark, raw_prices).dropna(),
            "symbol",
            "trade_date",
            "split_ratio",
        )
    )
    assert len(detected & injected) >= 0.98 * len(injected)
    assert {date for _, date, _ in detected} == {day(60)}


def test_share_counts_distinguish_splits_from_crashes_and_new_issues(spark):
    halved = scale_prices((0, 20, 2))
    raw_prices = {
        "CRASH": halved,
        "LAGGING": halved,
        "UNKNOWN": halved,
        "ISSUE": scale_prices((0, 20, 1.5)),
    }
    raw_prices |= {
        "LAST_DAY": scale_prices((0, N_DAYS - 1, 16)),
        "RARE": scale_prices((0, 20, 2.5)),
    }
    later_counts = {
        "CRASH": (1, 1),
        "LAGGING": (1, 2),
        "ISSUE": (1.5, 1.5),
        "LAST_DAY": (1, 16),
    }
    share_counts = [
        (s, day(n), x)
        for s, counts in later_counts.items()
        for n, x in zip((15, 30, 60), (1, *counts))
    ]
    adjusted_df = adjust_for_splits(
        spark, raw_prices, share_counts, counts_follow_splits=True
    )
    assert collect_tuples(
        adjusted_df.dropna(), "symbol", "split_ratio", "evidence"
    ) == [
        ("LAGGING", 2, "share_count"),
        ("LAST_DAY", 16, "share_count"),
        ("RARE", 2.5, "price_only"),
        ("UNKNOWN", 2, "price_only"),
    ]
    assert collect_tuples(adjusted_df.filter("is_doubtful"), "symbol") == [
        ("CRASH",),
        ("ISSUE",),
    ]
