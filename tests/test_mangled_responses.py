"""Fuzz tests checking that response parsing matches Python's JSON parser on synthetic payloads."""

import json
import math
import random

from factorloom.operators import responses
from factorloom.session import materialize
from tests.helpers import RESPONSE_SCHEMA, make_df, timestamp_at_minute, collect_tuples

FUZZ_TOKENS = [
    *'{}[],:"\\ \n0-.e',
    "null",
    "true",
    "false",
    "{}",
    "[]",
    '""',
    "[1]",
    "NaN",
    "é",
    '"a":',
]
FUZZ_VALUES = [
    None,
    True,
    False,
    0,
    -1,
    2.5,
    7,
    "",
    "7",
    "NaN",
    [],
    [3],
    {},
    {"close": 1},
]
FUZZ_VALUES.append('{"close":4,"datetime":5}')


def fuzz_document(document, num_samples):
    """Yield serialized copies of the document with random value and character mutations."""
    rng = random.Random(0)

    def mutate_values(value):
        if rng.random() < 0.06:
            return rng.choice(FUZZ_VALUES)
        if isinstance(value, dict):
            return {
                key: mutate_values(value[key])
                for key in rng.sample(list(value), len(value))
            }
        return (
            [mutate_values(item) for item in value]
            if isinstance(value, list)
            else value
        )

    for _ in range(num_samples):
        text = json.dumps(mutate_values(document))
        for _ in range(rng.choice([0, 0, 1, 1, 2])):
            offset = rng.randrange(len(text) + 1)
            text = (
                text[:offset]
                + rng.choice(["", *FUZZ_TOKENS])
                + text[offset + rng.choice([0, 1, 3, 999]) :]
            )
        yield text


def parse_strict_json_object(text):
    """Parse a JSON object or return None. Rejects NaN, which `json.loads` accepts by default."""
    try:
        value = json.loads(text, parse_constant=int)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def get_typed_field(obj, name, *types):
    value = obj.get(name) if isinstance(obj, dict) else None
    return value if type(value) in types else None


def get_finite_number(obj, name):
    value = get_typed_field(obj, name, int, float)
    return value if value is not None and math.isfinite(value) else None


def make_responses_df(spark, payloads):
    return make_df(
        spark,
        RESPONSE_SCHEMA,
        [
            (i, i, "X", timestamp_at_minute(0), payload)
            for i, payload in enumerate(payloads)
        ],
    )


def test_parse_fundamentals_matches_reference_parser(spark):
    metrics = {
        "marketCap": 10.5,
        "bookValuePerShare": -2,
        "sharesOutstanding": 3,
        "more": [1],
    }
    payloads = list(
        fuzz_document({"Y": {"a": 1}, "X": {"fundamental": metrics, "name": "x"}}, 5000)
    )

    def parse_reference(payload):
        body = parse_strict_json_object(payload)
        entry = get_typed_field(get_typed_field(body, "X", dict), "fundamental", dict)
        if entry is None:
            return ("malformed" if body is None else "unknown",)
        return (
            "ok",
            *(
                get_finite_number(entry, name)
                for name in responses.METRIC_JSON_FIELDS.values()
            ),
        )

    parsed_df = responses.parse_fundamentals(make_responses_df(spark, payloads))
    rows = collect_tuples(
        parsed_df, "request_id", "status", *responses.METRIC_JSON_FIELDS
    )
    for payload, (_, status, *actual) in zip(payloads, rows, strict=True):
        assert (status, *(actual if status == "ok" else [])) == parse_reference(
            payload
        ), payload


def test_parse_prices_matches_reference_parser(spark):
    candles = [
        {"close": 1.5 + i, "datetime": 10**9 * (i + 1), "open": 1} for i in range(3)
    ]
    payloads = list(
        fuzz_document({"candles": candles, "symbol": "X", "empty": False}, 5000)
    )

    def filter_valid_quotes(quotes):
        return [
            (ts, price)
            for ts, price in quotes
            if ts is not None and 0 < (price or 0) < math.inf
        ]

    def parse_reference(payload):
        body = parse_strict_json_object(payload)
        raw_candles = get_typed_field(body, "candles", list)
        is_empty = get_typed_field(body, "empty", bool)
        if is_empty is False and raw_candles:
            return "ok", filter_valid_quotes(
                (get_typed_field(c, "datetime", int), get_finite_number(c, "close"))
                for c in raw_candles
            )
        return (
            "malformed"
            if body is None
            else "empty" if is_empty or raw_candles == [] else "unknown"
        ), []

    parsed_df = materialize(responses.parse_prices(make_responses_df(spark, payloads)))
    rows = collect_tuples(parsed_df, "request_id", "status", "instants", "closes")
    for payload, (_, status, timestamps, closes) in zip(payloads, rows, strict=True):
        actual = filter_valid_quotes(zip(timestamps, closes)) if status == "ok" else []
        assert (status, actual) == parse_reference(payload), payload
    statuses_df = responses.response_statuses(
        make_responses_df(spark, []), make_responses_df(spark, payloads)
    )
    assert collect_tuples(statuses_df, "request_id", "status") == [
        row[:2] for row in rows
    ]
