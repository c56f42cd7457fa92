"""Test histories built from shard payloads against plain Python. All tickers and prices are synthetic."""

import random

from factorloom.operators import closes, record_shards
from tests.helpers import (
    PRICE_LOG_SCHEMA,
    NAN,
    day,
    make_df,
    timestamp_at_minute,
    get_physical_plan,
    setting,
    collect_tuples,
)


def test_histories_match_reference_with_small_batch_size(spark, monkeypatch):
    choice = random.Random(3).choice
    days = [day(n) for n in (-20_000, 0, 1, 9)]
    timestamps = [timestamp_at_minute(n) for n in range(4)]
    rows = [
        (
            choice("ABCDÉ"),
            choice("Zaé"),
            choice(days),
            choice([1.0, 2.0, 3.0, 0.0, NAN]),
            choice(timestamps),
        )
        for _ in range(200)
    ]
    expected = []
    for symbol in "ABCDÉ":
        valid_rows = [row for row in rows if row[0] == symbol and row[3] > 0]
        dates = sorted({row[2] for row in valid_rows})
        values = [
            max((row[4], row[3]) for row in valid_rows if row[2] == trade_date)[1]
            for trade_date in dates
        ]
        sector = min((-row[4].timestamp(), row[1]) for row in valid_rows)[1]
        expected.append((symbol, dates, values, sector))
    monkeypatch.setattr(record_shards, "RECORDS_AT_ONCE", 1)
    with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "7"):
        assert (
            collect_tuples(
                closes.build_price_histories(make_df(spark, PRICE_LOG_SCHEMA, rows))
            )
            == expected
        )


def test_symbols_with_null_fields_are_retained(spark):
    rows = [
        (None, "S", day(0), 1, timestamp_at_minute(0)),
        ("NO_DATE", "S", None, 1, timestamp_at_minute(0)),
        ("NO_SECTOR", None, day(0), 1, timestamp_at_minute(0)),
        ("NO_SECTOR", "S", day(1), 2, timestamp_at_minute(0)),
        ("NO_TIME", "T", day(0), 5, None),
        ("NO_TIME", "S", day(0), 1, timestamp_at_minute(0)),
    ]
    assert collect_tuples(
        closes.build_price_histories(make_df(spark, PRICE_LOG_SCHEMA, rows))
    ) == [
        (None, [day(0)], [1], "S"),
        ("NO_DATE", [], [], "S"),
        ("NO_SECTOR", [day(0), day(1)], [1, 2], None),
        ("NO_TIME", [day(0)], [1], "T"),
    ]


def test_scan_stage_has_no_sort(spark):
    log_df = make_df(
        spark, PRICE_LOG_SCHEMA, [("A", "S", day(0), 1, timestamp_at_minute(0))]
    )
    plan_tree = get_physical_plan(closes.build_price_histories(log_df)).split("\n\n")[0]
    assert "Sort" not in plan_tree.split("Exchange")[-1]


def test_stored_prices_are_packed_in_batches_and_merged_after_shuffle(
    spark, monkeypatch
):
    rows = [
        *[("A", 2, "New", day(n), float(n) if n != 3 else None) for n in range(1, 7)],
        *[("A", 1, "Old", day(n), 9.0) for n in range(3)],
        *[("TWICE", None, None, day(0), 1.0)] * 2,
        ("UNPRICED", 1, "Old", day(0), None),
        (None, 1, "Old", day(0), 1.0),
    ]
    random.Random(4).shuffle(rows)
    schema = "symbol string, snapshot_id bigint, sector string, trade_date date, close_price double"
    monkeypatch.setattr(record_shards, "RECORDS_AT_ONCE", 1)
    with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "4"):
        histories_df = closes.stored_histories(make_df(spark, schema, rows), 3)
        scan_stage = (
            get_physical_plan(histories_df).split("\n\n")[0].split("Exchange")[-1]
        )
        normalized_df = histories_df.selectExpr(
            "* EXCEPT (other_dates)", "sort_array(other_dates) AS rest"
        )
        assert collect_tuples(normalized_df) == [
            (None, [day(0)], [1], "Old", []),
            (
                "A",
                [day(n) for n in (1, 2, 4, 5, 6)],
                [1, 2, 4, 5, 6],
                "New",
                [day(0), day(3)],
            ),
            ("TWICE", [day(0)] * 2, [1, 1], None, []),
            ("UNPRICED", [], [], "Old", [day(0)]),
        ]
    assert "Sort" not in scan_stage and "Aggregate" not in scan_stage


def make_time_ordered_log(spark, n_symbols, n_days):
    return spark.range(0, n_symbols * n_days, 1, 1).selectExpr(
        f"concat('S', id % {n_symbols}) AS symbol",
        f"concat('Sector number ', id % {n_symbols} % 11) AS sector",
        f"date_add(DATE'2021-03-01', int(id DIV {n_symbols})) AS trade_date",
        "10D + pmod(hash(id), 4) AS close_price",
        f"timestamp_seconds(id DIV {n_symbols}) AS recorded_at",
    )


def get_packed_row_sizes(log_df, n_shards):
    payloads_df = record_shards.build_shard_payloads(log_df, n_shards, with_sector=True)
    return [
        size for (size,) in collect_tuples(payloads_df.selectExpr("length(parcel)"))
    ]


def test_payloads_do_not_repeat_symbol_and_sector_per_close(spark):
    assert (
        sum(get_packed_row_sizes(make_time_ordered_log(spark, 400, 100), 8))
        < 3 * 400 * 100
    )


def test_payload_count_is_stable_as_shards_increase_until_buffer_limit(
    spark, monkeypatch
):
    monkeypatch.setattr(record_shards, "RECORDS_AT_ONCE", 10_000)
    log_df = make_time_ordered_log(spark, 20_000, 4)
    count_64, count_256, count_1024 = (
        len(get_packed_row_sizes(log_df, n_shards)) for n_shards in (64, 256, 1024)
    )
    assert count_64 == count_256 and count_1024 == 4 * count_256


def test_latest_sector_is_used_after_multiple_sector_changes(spark):
    rows = [
        ("A", "First", day(0), 1, timestamp_at_minute(0)),
        ("A", "Second", day(1), 3, timestamp_at_minute(5)),
        ("A", "Latest", day(1), 2, timestamp_at_minute(5)),
        ("A", "First", day(2), 4, timestamp_at_minute(2)),
        ("B", "First", day(2), 5, timestamp_at_minute(2)),
    ]
    assert collect_tuples(
        closes.bucketed_histories(make_df(spark, PRICE_LOG_SCHEMA, rows).coalesce(1), 1)
    ) == [
        ("A", [day(0), day(1), day(2)], [1, 3, 4], "Latest"),
        ("B", [day(2)], [5], "First"),
    ]
