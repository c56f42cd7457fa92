"""All payloads in this file, including the deliberately malformed ones, are synthetic."""

import json
import random
from datetime import date, timedelta

from factorloom.operators import responses
from factorloom.operators.timeseries import ROWS_PER_TASK_KEY
from factorloom.session import materialize
from tests.helpers import (
    RESPONSE_SCHEMA,
    make_candles_payload,
    day,
    make_fundamentals_payload,
    make_df,
    timestamp_at_minute,
    response,
    count_rows_per_task,
    setting,
    collect_tuples,
)

UNREADABLE_CASES = [
    (None, "no_response"),
    ("", "malformed"),
    ("  ", "malformed"),
    ("<html>busy</html>", "malformed"),
    ("null", "malformed"),
    ("[{}]", "malformed"),
    ("{} trailing", "malformed"),
    ("{},{}", "malformed"),
    ("{}]", "malformed"),
    ("{'a':1}", "malformed"),
    ('{"a":1,}', "malformed"),
    ('{"a":NaN}', "malformed"),
    ('{"a":[{"b":1}', "malformed"),
    ('{"a":"cut', "malformed"),
    ("{}", "unknown"),
    ('{"error":"slow down"}', "unknown"),
    ('{"seal":[1]}', "unknown"),
]
FUNDAMENTALS_CASES = [
    ('{"X":{"fundamental":{}}}', "ok"),
    ('\n {"note":5, "X" : {"fundamental":{"marketCap":"n/a"}}, "more":[1]}\r\n', "ok"),
    ('{"X":{"a":1,"a":2,"fundamental":{}}}', "ok"),
    ('{"X":{"fundamental":{}}', "malformed"),
    ('{"x":{"fundamental":{}}}', "unknown"),
    ('{"X":{"Fundamental":{}}}', "unknown"),
    ('{"X":{"fundamental":null}}', "unknown"),
    ('{"X":{"fundamental":[{}]}}', "unknown"),
    ('{"X":{"fundamental":"{}"}}', "unknown"),
    ('{"X":{"fundamental":""}}', "unknown"),
    ('{"X":[{"fundamental":{}}]}', "unknown"),
    (json.dumps({"X": '{"fundamental":{}}'}), "unknown"),
    ('{"keys":""}', "unknown"),
]
PRICE_CASES = [
    ('{"candles":[{}],"empty":false}', "ok"),
    ('{"empty":false,"candles":[5,"x",null,[1]]}', "ok"),
    ('{"candles":[5,{"empty":true}],"empty":false}', "ok"),
    ('{"candles":[null],"empty":false}', "ok"),
    ('{"candles":[{"close":NaN}],"empty":false}', "malformed"),
    ('{"candles":[],"empty":false}', "empty"),
    ('{"candles":[]}', "empty"),
    ('{"candles":[{}],"empty":true}', "empty"),
    ('{"candles":7,"empty":true}', "empty"),
    ('{"candles":[{}]}', "unknown"),
    ('{"candles":[{}],"empty":"false"}', "unknown"),
    ('{"candles":[{}],"empty":0}', "unknown"),
    ('{"candles":{"close":1},"empty":false}', "unknown"),
    ('{"candles":"[{}]","empty":false}', "unknown"),
]


def make_responses_df(spark, payloads):
    return make_df(
        spark,
        RESPONSE_SCHEMA,
        [
            (i, 1, "X", timestamp_at_minute(0), payload)
            for i, payload in enumerate(payloads)
        ],
    )


def collect_statuses(status_df, cases):
    return [
        (cases[i][0], status)
        for i, status in collect_tuples(status_df, "request_id", "status")
    ]


def parse_accepted_responses(spark, rows):
    return responses.accepted_responses(
        materialize(responses.parse_prices(make_df(spark, RESPONSE_SCHEMA, rows)))
    )


def parse_usable_candles(spark, rows):
    return responses.explode_valid_candles(parse_accepted_responses(spark, rows))


def parse_latest_closes(spark, rows, **options):
    return responses.latest_closes(parse_accepted_responses(spark, rows), **options)


def test_fundamentals_response_statuses(spark):
    cases = UNREADABLE_CASES + FUNDAMENTALS_CASES
    parsed_df = responses.parse_fundamentals(
        make_responses_df(spark, [payload for payload, _ in cases])
    )
    assert collect_statuses(parsed_df, cases) == cases


def test_price_response_statuses_with_and_without_parsing_candles(spark):
    cases = UNREADABLE_CASES + PRICE_CASES
    responses_df = make_responses_df(spark, [payload for payload, _ in cases])
    assert collect_statuses(responses.parse_prices(responses_df), cases) == cases
    assert (
        collect_statuses(
            responses.response_statuses(make_responses_df(spark, []), responses_df),
            cases,
        )
        == cases
    )


def test_non_numeric_metrics_parse_as_null(spark):
    payloads = [
        make_fundamentals_payload("X", 5000, 0.5, -1e2),
        make_fundamentals_payload("X", "12", True, "NaN"),
    ]
    payloads.append(make_fundamentals_payload("X", {"value": 1}, [2], 3))
    parsed_df = responses.parse_fundamentals(make_responses_df(spark, payloads))
    assert collect_tuples(parsed_df, "request_id", *responses.METRIC_JSON_FIELDS) == [
        (0, 5000, 0.5, -100),
        (1, None, None, None),
        (2, None, None, 3),
    ]


def test_json_key_lookup_handles_special_characters(spark):
    tickers = ["brk/b ", "A.B", "it's", 'q"', "*", "é"]
    responses_df = make_df(
        spark,
        RESPONSE_SCHEMA,
        [response(1, t, make_fundamentals_payload(t)) for t in tickers],
    )
    assert collect_tuples(responses.parse_fundamentals(responses_df), "status") == [
        ("ok",)
    ] * len(tickers)


def test_rejected_responses_keep_raw_payload_and_are_deduplicated(spark):
    malformed = response(1, "X", "<html>")
    responses_df = make_df(
        spark,
        RESPONSE_SCHEMA,
        [malformed, malformed, response(1, "X", make_candles_payload({0: 1}))],
    )
    rejected_df = responses.rejected_responses(responses.parse_prices(responses_df))
    assert collect_tuples(rejected_df, "feed", "status", "payload") == [
        ("prices", "malformed", "<html>")
    ]


def test_invalid_candles_are_dropped_without_affecting_valid_ones(spark):
    midnight_ms, hour_ms = 1634616000000, 3_600_000
    invalid = [
        5,
        None,
        {"close": 9},
        {"datetime": midnight_ms},
        {"close": 9, "datetime": 10**30},
    ]
    invalid += [
        {"close": x, "datetime": midnight_ms + 9 * hour_ms}
        for x in (0, -1, "9", "NaN", True)
    ]
    invalid += [
        {"close": 9, "datetime": ts}
        for ts in (str(midnight_ms), midnight_ms + 0.5, 2**62)
    ]
    valid = [
        (3, midnight_ms + 2 * hour_ms),
        (7, midnight_ms + hour_ms),
        (4, midnight_ms + 2 * hour_ms),
    ]
    valid.append((1, midnight_ms - 1))
    candles = [*invalid, *({"close": close, "datetime": ts} for close, ts in valid)]
    payload = json.dumps({"candles": candles, "empty": False})
    closes_df = parse_latest_closes(spark, [response(1, "x/b", payload)])
    assert collect_tuples(closes_df, "symbol", "trade_date", "close_price") == [
        ("X.B", date(2021, 10, 18), 1),
        ("X.B", date(2021, 10, 19), 4),
    ]


def test_latest_snapshot_overrides_overlapping_dates_and_keeps_older_dates(spark):
    rows = [
        response(2, "X", make_candles_payload({1: 20, 2: 21})),
        response(2, "X", make_candles_payload({2: 22})),
        response(1, "X", make_candles_payload({0: 10, 1: 11})),
    ]
    for max_packed in (1, 9):
        closes_df = parse_latest_closes(spark, rows, max_packed=max_packed)
        actual = collect_tuples(closes_df, "trade_date", "close_price", "snapshot_id")
        assert actual == [(day(0), 10, 1), (day(1), 20, 2), (day(2), 22, 2)]


def test_median_price_ratio_between_snapshots_reflects_stock_split(spark):
    rows = [
        response(1, "SPLIT", make_candles_payload({0: 8, 1: 10, 2: 12, 3: 14, 4: 16})),
        response(
            2, "SPLIT", make_candles_payload({1: 5, 2: 6, 3: 7, 4: 16, 5: 17, 6: 18})
        ),
        response(2, "NEW", make_candles_payload({6: 1})),
    ]
    revisions_df = responses.find_price_revisions(
        parse_usable_candles(spark, rows), 1, 2
    )
    assert collect_tuples(revisions_df) == [
        ("NEW", 1, 0, 0, 0, None, None),
        ("SPLIT", 2, 1, 4, 3, 0.5, 0.5),
    ]


def test_match_responses_agrees_with_brute_force(spark, many_partitions):
    rng = random.Random(1)
    rows = [
        (
            feed,
            i,
            rng.choice([1, 2]),
            rng.choice(["HOT"] * 30 + list("abAB")),
            timestamp_at_minute(minute),
        )
        for feed, n in (("fundamentals", 400), ("prices", 60))
        for i, minute in enumerate(rng.choices(range(0, 12_000, 120), k=n))
    ]
    arrivals_df = make_df(
        spark, f"feed string, {RESPONSE_SCHEMA.removesuffix(', payload string')}", rows
    )
    fundamentals, prices = rows[:400], rows[400:]

    def find_first_match(snapshot_id, symbol, start):
        end = start + timedelta(hours=6)
        candidates = [
            (ts, i) for _, i, *key, ts in prices if key == [snapshot_id, symbol]
        ]
        return min(
            (c for c in candidates if start <= c[0] <= end), default=(None, None)
        )[::-1]

    expected = [(*row[1:4], *find_first_match(*row[2:])) for row in fundamentals]
    assert collect_tuples(responses.match_responses(arrivals_df, 6)) == expected


def test_merge_parallelism_scales_with_candle_count(spark):
    n_cores = spark.sparkContext.defaultParallelism
    payload = make_candles_payload(dict.fromkeys(range(10), 1.5))
    responses_df = make_df(
        spark,
        RESPONSE_SCHEMA,
        [response(1, f"S{n}", payload) for n in range(40 * n_cores)],
    )
    accepted_df = responses.accepted_responses(
        materialize(responses.parse_prices(responses_df))
    )
    with setting(spark, ROWS_PER_TASK_KEY, "100"):
        task_sizes = count_rows_per_task(responses.latest_closes(accepted_df))
    assert (
        sum(task_sizes) == 400 * n_cores
        and len(task_sizes) > 3 * n_cores
        and max(task_sizes) < 300
    )
