"""Streaming results must not depend on input order, batching, duplicates or restarts."""

from dataclasses import replace
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import StreamingQuery

from factorloom import FactorModel, Landing
from factorloom.queries.sql import load_statement
from factorloom.session import MAX_OPEN_FILES_KEY
from factorloom.sources.table import Table
from factorloom.streaming import changes, fits, jobs, prices, responses, state
from factorloom.streaming.refresh import recurring_refresh
from tests import market
from tests.compare import assert_same_table, run_sql
from tests.helpers import (
    PRICE_LOG_SCHEMA,
    make_candles_payload,
    day,
    get_peak_execution_memory,
    make_fundamentals_payload,
    make_df,
    fit_least_squares,
    timestamp_at_minute,
    response,
    collect_tuples,
)

PRICE_LOG_TABLES = ["stock_prices"]
PAYLOAD_TABLES = ["fundamentals_payloads", "price_payloads"]


@pytest.fixture(scope="module")
def small_dir(sample_dir):
    return str(Path(sample_dir).with_name("sf0.001"))


@pytest.fixture(scope="module")
def model(spark, small_dir):
    return FactorModel.from_archive(Landing(spark, small_dir))


@pytest.fixture
def replay(folder, store, small_dir, monkeypatch):
    """Return a function that checks a streaming job against its reference SQL.

    The input lands as two shuffled, overlapping halves. During the second half, a failure is
    injected right after a table commit and the job is restarted.
    """

    def land_half(table_names, half):
        for name in table_names:
            rows = pq.read_table(f"{small_dir}/{name}.parquet")
            order = np.random.default_rng(0).permutation(rows.num_rows)
            indices = (
                order[: len(order) * 6 // 10] if half == 0 else order[len(order) // 2 :]
            )
            pq.write_table(
                rows.take(indices), folder.path / f"{name}.parquet" / f"{half}.parquet"
            )

    original_commit = Table._commit

    def commit_and_fail(*args, **kwargs):
        original_commit(*args, **kwargs)
        raise RuntimeError("stopped by the test")

    def assert_matches_sql(query_name, job, input_tables, *static_inputs):
        def run_job():
            return job(*map(folder.landing.stream, input_tables), *static_inputs, store)

        land_half(input_tables, 0)
        run_job()
        land_half(input_tables, 1)
        with monkeypatch.context() as patch:
            patch.setattr(Table, "_commit", commit_and_fail)
            with pytest.raises(StreamingQueryException, match="stopped"):
                run_job()
        run_job()
        commits = set(Path(store.folder).rglob("_commits/*"))
        assert_same_table(
            run_job().toArrow(), run_sql(load_statement(query_name), small_dir)
        )
        assert set(Path(store.folder).rglob("_commits/*")) == commits

    return assert_matches_sql


def test_daily_closes(replay, store, small_dir):
    replay("stream_daily_closes", prices.follow_daily_closes, PRICE_LOG_TABLES)
    invalid_predicate = "(isfinite(close_price) AND close_price > 0) IS NOT TRUE"
    expected = run_sql(
        f"SELECT DISTINCT * FROM stock_prices WHERE {invalid_predicate}", small_dir
    )
    reported_df = (
        store.report("unusable_price_records").read().drop("batch_id").distinct()
    )
    assert reported_df.count() == expected.num_rows > 0


def test_current_prices(replay):
    replay("stream_current_prices", prices.follow_current_prices, PRICE_LOG_TABLES)


def test_portfolio_prices(replay, model):
    members_df = model.panel.priced_members()
    replay(
        "stream_portfolio_prices",
        prices.follow_portfolio_prices,
        PRICE_LOG_TABLES,
        members_df,
    )


def test_factor_fits(replay, model):
    replay(
        "stream_factor_fit",
        fits.follow_factor_fits,
        PRICE_LOG_TABLES,
        model.observed_factors(),
    )


def test_feed_health(replay):
    replay("stream_payload_health", responses.follow_feed_health, PAYLOAD_TABLES)


def test_matched_responses(replay):
    replay(
        "stream_matched_responses", responses.follow_matched_responses, PAYLOAD_TABLES
    )


def test_latest_fundamentals(replay):
    replay(
        "stream_fundamentals_upsert", responses.follow_fundamentals, PAYLOAD_TABLES[:1]
    )


def test_recurring_refresh_applies_finished_runs_in_any_order(folder, store):
    landing = replace(folder.landing, max_batch_bytes=1)

    def land_responses(snapshot_id, symbol, closes):
        folder.land(
            "price_payloads",
            [response(snapshot_id, symbol, make_candles_payload(closes))],
        )
        payload = make_fundamentals_payload(symbol, cap=20 / snapshot_id)
        folder.land("fundamentals_payloads", [response(snapshot_id, symbol, payload)])

    def run_refresh():
        summary_df = recurring_refresh(landing, store)
        return collect_tuples(
            summary_df, "symbol", "snapshot_id", "last_date", "book_to_market"
        )

    folder.land(
        "asset_universe", [("A", "One"), ("A2", "One"), ("B", "Two"), ("B2", "Two")]
    )
    folder.set_runs(finished=[1, 2], stopped=[3])
    assert run_refresh() == []

    land_responses(2, "A", {2: 1})
    land_responses(3, "A", dict.fromkeys(range(11), 1))
    land_responses(1, "B", dict.fromkeys(range(11), 1))
    assert run_refresh() == [("A", 2, day(2), 2), ("B", 1, day(10), None)]

    # The incomplete run finishes, and a response from an older run arrives late.
    folder.set_runs(finished=[1, 2, 3])
    land_responses(1, "A", {1: 1})
    current = run_refresh()
    assert current == [("A", 3, day(10), 3), ("B", 1, day(10), None)]

    versions = store.prices.version(), store.fundamentals.version()
    assert run_refresh() == current
    assert (store.prices.version(), store.fundamentals.version()) == versions

    # Late responses add new dates, pushing every symbol in these runs over the missing-date limit.
    land_responses(3, "A2", dict.fromkeys(range(20, 31), 1))
    land_responses(1, "B2", dict.fromkeys(range(20, 31), 1))
    assert run_refresh() == [("A", 2, day(2), 3)]


def test_batch_rewrites_only_changed_partitions(folder, store):
    def ingest_and_list_files(records):
        folder.land("stock_prices", records)
        jobs.daily_closes(folder.landing, store)
        return set(Path(store.folder, "tables").rglob("*.parquet"))

    price_log = [
        (symbol, "S", day(n), 5, timestamp_at_minute(n))
        for symbol in "ABC"
        for n in range(10)
    ]
    initial_files = ingest_and_list_files(price_log)
    assert ingest_and_list_files(price_log) == initial_files
    (rewritten_file,) = (
        ingest_and_list_files(
            [*price_log, ("B", "S", day(4), 6, timestamp_at_minute(99))]
        )
        - initial_files
    )
    assert pq.read_table(rewritten_file)["trade_date"].to_pylist() == [day(4)] * 3


def test_disk_usage_stays_bounded_over_many_batches(folder, store):
    for n in range(20):
        folder.land(
            "stock_prices",
            [("A", "S", day(n), n + 1, timestamp_at_minute(n))],
            f"{n:02d}",
        )
    current_df = jobs.current_prices(replace(folder.landing, max_batch_bytes=1), store)
    assert collect_tuples(current_df, "current_price", "previous_price") == [(20, 19)]
    assert store.table("current_prices").version() > 2
    assert len(list(Path(store.folder, "tables").rglob("*.parquet"))) == 2


def test_streaming_fits_include_new_dates_after_factors_are_extended(folder, store):
    initial_closes = {
        s: {n: closes[n] for n in closes if n < 70}
        for s, closes in market.closes().items()
    }
    market.land_archive(folder, initial_closes)
    market.land_indices_and_rates(folder)
    initial_n_obs = dict(
        collect_tuples(jobs.factor_fits(folder.landing, store), "symbol", "n_obs")
    )
    market.land_archive(folder)
    extended_df = jobs.extend_factor_fits(folder.landing, store)
    assert (
        dict(collect_tuples(extended_df, "symbol", "n_obs"))["S05"]
        == initial_n_obs["S05"] + 30
    )
    expected_df = FactorModel.from_archive(folder.landing).own_date_fits()
    assert_same_table(extended_df.toArrow(), expected_df.toArrow())


def run_and_count_written_rows(store, run_job):
    """Run a job and return its result and the number of rows it wrote to the store's tables."""
    files_before = set(Path(store.folder, "tables").rglob("*.parquet"))
    result = run_job()
    new_files = set(Path(store.folder, "tables").rglob("*.parquet")) - files_before
    return result, sum(pq.read_metadata(file).num_rows for file in new_files)


def test_current_prices_writes_only_changed_symbols(folder, store):
    def run_job():
        return jobs.current_prices(folder.landing, store)

    price_log = [
        (f"S{n:03d}", "S", day(d), d + 1, timestamp_at_minute(d))
        for n in range(800)
        for d in range(3)
    ]
    folder.land("stock_prices", price_log)
    run_job()
    late_records = [
        (f"S{n:03d}", "S", day(1 if n < 50 else 0), 6, timestamp_at_minute(99))
        for n in range(100)
    ]
    folder.land("stock_prices", price_log + late_records)
    current_df, n_rows = run_and_count_written_rows(store, run_job)
    assert n_rows == 50
    assert (
        collect_tuples(current_df, "previous_price", "last_return")
        == [(2, 0.5)] * 750 + [(6, -0.5)] * 50
    )


def test_price_correction_updates_state_and_fit_of_only_one_symbol(
    spark, folder, store, monkeypatch
):
    def run_job():
        return fits.follow_factor_fits(
            folder.landing.stream("stock_prices"), factors_df, store
        )

    rng = np.random.default_rng(2)
    factor_returns = rng.normal(0, 0.01, (90, 3))
    closes = rng.uniform(9, 11, (40, 90))
    schema = "trade_date date, mkt_rf double, smb double, hml double"
    factors_df = make_df(
        spark, schema, [(day(d), *row) for d, row in enumerate(factor_returns)]
    )
    price_log = [
        (f"S{n}", "S", day(d), close, timestamp_at_minute(0))
        for (n, d), close in np.ndenumerate(closes)
    ]
    folder.land("stock_prices", price_log)
    run_job()

    # Correcting the last close of March also affects the first return of April.
    closes[7, 30], progress_reports, original_stop = 20, [], StreamingQuery.stop
    folder.land("stock_prices", [("S7", "S", day(30), 20, timestamp_at_minute(1))])
    monkeypatch.setattr(
        StreamingQuery,
        "stop",
        lambda q: (progress_reports.append(q.lastProgress), original_stop(q)),
    )
    fits_df, n_rows = run_and_count_written_rows(store, run_job)
    (state_operator,) = progress_reports[0].stateOperators
    assert (n_rows, state_operator.numRowsUpdated, fits_df.count()) == (1, 1, 40)
    (fit,) = collect_tuples(
        fits_df.filter("symbol = 'S7'"), "alpha", "beta_market", "beta_smb", "beta_hml"
    )
    assert fit == pytest.approx(
        fit_least_squares(closes[7, 1:] / closes[7, :-1] - 1, factor_returns[1:])
    )


def test_hot_symbol_is_deduplicated_to_one_close_per_day_before_shuffle(spark):
    price_log_df = make_df(
        spark,
        PRICE_LOG_SCHEMA,
        [
            ("HOT", "S", day(n % 3), n + 1, timestamp_at_minute(n))
            for n in range(30_000)
        ],
    )
    ((_, packed),) = collect_tuples(state._pack_records(price_log_df.coalesce(1)))
    assert np.frombuffer(packed, state._CLOSE_DTYPE)["price"].tolist() == [
        29_998,
        29_999,
        30_000,
    ]


@pytest.mark.parametrize(
    ("job", "n_rows"), [("latest_fundamentals", 1), ("matched_responses", 3)]
)
def test_new_response_writes_only_rows_for_its_symbol(folder, store, job, n_rows):
    def run_job():
        return getattr(jobs, job)(folder.landing, store)

    symbols = [f"S{n}" for n in range(50)]
    folder.land(
        "fundamentals_payloads",
        [response(1, s, make_fundamentals_payload(s)) for s in symbols],
    )
    run_job()
    folder.land(
        "fundamentals_payloads",
        [response(1, "S7", make_fundamentals_payload("S7", cap=5))],
    )
    assert run_and_count_written_rows(store, run_job)[1] == n_rows


def test_change_log_compacts_and_handles_replayed_batch(spark, store):
    change_log = changes.ChangeLog(store, "log", "key int, value int", ["key"])
    expected = {}
    batches = [(0, range(4), 1), (1, [0], 2), (2, [0, 1, 9], 1), (2, [0, 1, 9], 2)]
    for batch_id, keys, n_folders in batches:
        updates = dict.fromkeys(keys, -batch_id)
        change_log.append(
            make_df(spark, "key int, value int", updates.items()), batch_id
        )
        expected |= updates
        assert collect_tuples(change_log.read()) == sorted(expected.items())
        assert len(store.table("log").folders()) == n_folders


def test_refresh_reads_older_runs_only_on_sector_fallback(folder, store):
    def land_run(snapshot_id, symbols, close=1):
        folder.set_runs(finished=range(1, snapshot_id + 1))
        folder.land(
            "price_payloads",
            [
                response(snapshot_id, s, make_candles_payload({0: close}))
                for s in symbols
            ],
        )
        folder.land(
            "fundamentals_payloads",
            [response(snapshot_id, s, make_fundamentals_payload(s)) for s in symbols],
        )

    def run_refresh():
        return collect_tuples(
            recurring_refresh(folder.landing, store), "symbol", "snapshot_id"
        )

    folder.land("asset_universe", [("A", "One"), ("B", "Two"), ("N", "Never")])
    land_run(1, "ABC")
    assert run_refresh() == [("A", 1), ("B", 1)]
    # Deliberately corrupt the older run's files so that any attempt to read them fails.
    original_contents = {
        f: f.read_bytes()
        for f in Path(store.folder).glob("logs/*/snapshot_id=1/*.parquet")
    }
    for file, content in original_contents.items():
        file.write_bytes(bytes(len(content)))
    land_run(2, "A")
    land_run(2, "B", close=0)
    assert len(original_contents) == 2 and run_refresh() == [("A", 2), ("B", 1)]

    for file, content in original_contents.items():
        file.write_bytes(content)
    folder.land("asset_universe", [("C", "Three")])
    assert run_refresh() == [("A", 2), ("B", 1), ("C", 1)]


def test_records_are_packed_into_one_row_per_symbol_across_partitions(spark):
    price_log = [
        (f"S{stock}", "S", day(n), 1 + n, timestamp_at_minute(n))
        for stock in range(5)
        for n in range(12)
    ]
    packed_df = state._pack_records(
        make_df(spark, PRICE_LOG_SCHEMA, price_log).repartition(6, "trade_date")
    )
    assert collect_tuples(packed_df, "symbol") == [(f"S{stock}",) for stock in range(5)]


def test_responses_are_written_to_file_sink_without_sorting(
    spark, folder, store, monkeypatch
):
    peak_memory_per_query = []
    original_await = StreamingQuery.awaitTermination

    def await_and_record_memory(query):
        original_await(query)
        if query.lastProgress.sink.description.startswith("FileSink"):
            peak_memory_per_query.append(
                get_peak_execution_memory(spark, str(query.runId))
            )

    folder.land("asset_universe", [("A", "One")])
    folder.set_runs(finished=[1, 2])
    folder.land(
        "price_payloads",
        [
            response(snapshot_id, "A", make_candles_payload({0: snapshot_id}))
            for snapshot_id in (2, 1, 2)
        ],
    )
    folder.land(
        "fundamentals_payloads",
        [
            response(snapshot_id, "A", make_fundamentals_payload("A"))
            for snapshot_id in (2, 1)
        ],
    )
    monkeypatch.setattr(StreamingQuery, "awaitTermination", await_and_record_memory)
    summary_df = recurring_refresh(folder.landing, store)
    assert collect_tuples(summary_df, "symbol", "snapshot_id", "last_close") == [
        ("A", 2, 2)
    ]
    assert peak_memory_per_query == [0, 0]
    assert spark.conf.get(MAX_OPEN_FILES_KEY, None) is None
