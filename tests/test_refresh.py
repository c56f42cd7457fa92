"""Refresh tests. All listings and responses, including the malformed ones, are synthetic."""

from dataclasses import replace

import pytest

from factorloom import Landing
from factorloom.operators.quality import InvalidRowsError
from factorloom.operators.timeseries import ROWS_PER_TASK_KEY
from factorloom.plans import end_to_end, history
from factorloom.streaming.refresh import recurring_refresh
from tests import market
from tests.helpers import (
    make_candles_payload,
    day,
    make_fundamentals_payload,
    make_df,
    timestamp_at_minute,
    response,
    setting,
    collect_tuples,
)

CLOSES_SCHEMA = "symbol string, trade_date date, close_price double"


def raise_invalid_rows(*_):
    raise InvalidRowsError("stopped by the test")


@pytest.fixture
def landing(folder):
    """Return landing data whose latest finished run (2) failed every request for sector Down."""
    folder.set_runs(finished=[1, 2], stopped=[3])
    listings = [
        ("a/b", "Oil-Gas"),
        ("GAP", "Oil Gas"),
        ("THIN", "Oil Gas"),
        ("DOWN", "Down"),
    ]
    folder.land("asset_universe", [*listings, ("NOSECTOR", " ")])
    folder.land(
        "fundamentals_payloads",
        [
            response(1, "DOWN", make_fundamentals_payload("DOWN")),
            response(2, "A.B", make_fundamentals_payload("A.B", 1)),
            response(2, "a/b", make_fundamentals_payload("a/b", 50)),
            response(2, "a/b", "{}"),
            response(2, "GAP", make_fundamentals_payload("GAP", 0)),
            response(2, "NOSECTOR", make_fundamentals_payload("NOSECTOR")),
            response(3, "a/b", make_fundamentals_payload("a/b", 7)),
            response(3, "A.B", None),
        ],
    )
    duplicate_response = response(3, "GAP", '{"candles":[],"empty":true}')
    folder.land(
        "price_payloads",
        [
            response(1, "DOWN", make_candles_payload({0: 5})),
            response(2, "a/b", make_candles_payload({40: 1})),
            response(2, "a/b", make_candles_payload(dict.fromkeys(range(11), 2))),
            response(2, "a/b", "<html>"),
            response(2, "GAP", make_candles_payload({0: 3, 1: 3})),
            response(2, "THIN", make_candles_payload({11: 4})),
            response(2, "DOWN", None),
            duplicate_response,
            duplicate_response,
            response(3, "GAP", "{"),
        ],
    )
    existing_stocks = [("DOWN", "Down"), ("GONE", "Unlisted"), ("MOVED", "Oil_Gas")]
    folder.land(
        "stock_prices",
        [(*stock, day(-9), 1, timestamp_at_minute(0)) for stock in existing_stocks],
    )
    folder.land("stored_fundamentals", [(1, "OLD", day(-9), None, 1, 1)])
    return folder.landing


def test_landing_table_can_be_read_from_csv(spark, tmp_path):
    lines = [
        "Trade_Date,Open,Close_Price,Symbol",
        "2021-03-01,1,2.5,^NDX",
        "2021-03-02,1,n/a,^NDX",
    ]
    (tmp_path / "index_prices.csv").write_text("\n".join(lines))
    index_prices_df = Landing(spark, str(tmp_path)).table("index_prices")
    assert collect_tuples(index_prices_df) == [
        ("^NDX", day(0), 2.5),
        ("^NDX", day(1), None),
    ]


def test_price_history_merge_is_idempotent(spark, store):
    price_history = history.PriceHistory(store)
    price_history.start(
        make_df(spark, CLOSES_SCHEMA, [("A", day(n), 1) for n in (-1, 0, 1, 2)])
    )
    updates_df = make_df(
        spark, CLOSES_SCHEMA, [("A", day(1), 1), ("A", day(2), 5), ("A", day(40), 6)]
    )
    assert [row[2:] for row in collect_tuples(price_history.merge(updates_df))] == [
        (1, "kept", None),
        (1, "kept", None),
        (1, "unchanged", None),
        (5, "updated", 1),
        (6, "inserted", None),
    ]
    expected_on_rerun = [(1, "kept", None)] * 2 + [
        (close, "unchanged", None) for close in (1, 5, 6)
    ]
    assert [
        row[2:] for row in collect_tuples(price_history.merge(updates_df))
    ] == expected_on_rerun


def test_pipeline_reruns_only_stages_with_changed_inputs(folder, store):
    market.land_responses(folder)
    market.land_indices_and_rates(folder)
    tables = [store.prices, store.table("model"), store.export("buy_list")]

    def run_and_get_versions():
        end_to_end.run_pipeline(folder.landing, store)
        return [table.version() for table in tables]

    assert run_and_get_versions() == [1, 1, 1]
    folder.land("bill_rates", [(day(market.NO_RATE), None, None, None, 0.3)])
    assert run_and_get_versions() == [1, 2, 2]
    revised_closes = dict.fromkeys(market.TRADING_DAYS, 9)
    folder.land(
        "price_payloads", [response(1, "FLAT", make_candles_payload(revised_closes))]
    )
    assert run_and_get_versions() == [2, 3, 3]
    assert ("stock", "FLAT", 9) in collect_tuples(store.table("model_prices").read())


@pytest.mark.parametrize("job", [recurring_refresh])
def test_price_writes_are_balanced_across_tasks(spark, folder, store, job):
    symbols = [f"S{n}" for n in range(240)]
    payload = make_candles_payload(dict.fromkeys(range(10), 1.5))
    folder.set_runs(finished=[1])
    folder.land("asset_universe", [(symbol, "Large") for symbol in symbols])
    folder.land("price_payloads", [response(1, symbol, payload) for symbol in symbols])
    with setting(spark, ROWS_PER_TASK_KEY, "100"):
        job(folder.landing, store)
    rows_per_file_df = store.prices.read().groupBy("_metadata.file_path").count()
    row_counts = [n for (n,) in collect_tuples(rows_per_file_df, "count")]
    assert sum(row_counts) == 2400 and max(row_counts) <= 200
