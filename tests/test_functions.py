from datetime import date

import pytest
from pyspark.sql import functions as F

from factorloom.functions import dates, numeric, symbols
from tests.helpers import INF, NAN, make_df


def apply(spark, function, data_type, values):
    input_df = make_df(spark, f"x {data_type}", [(value,) for value in values])
    return [row[0] for row in input_df.select(function(F.col("x"))).collect()]


def test_clean_symbol_normalizes_tickers(spark):
    raw = [" brk/b ", "BRK.B", "na", "\tx", "", None]
    cleaned = ["BRK.B", "BRK.B", "NA", "\tX", "", None]
    assert apply(spark, symbols.clean_symbol, "string", raw) == cleaned


def test_normalize_sector_replaces_only_spaces_and_hyphens(spark):
    raw = ["Metals - Mining", " Oil/Gas", "Cafés"]
    normalized = ["Metals___Mining", "_Oil/Gas", "Cafés"]
    assert apply(spark, symbols.normalize_sector, "string", raw) == normalized


def test_column_names_escape_sql_keywords_and_round_trip(spark):
    tickers = ["ALL", "ON", "ONE", "BRK.B", "_X_"]
    column_names = ["_all_", "_on_", "one", "brk.b", "_x_"]
    assert (
        apply(spark, symbols.symbol_to_column_name, "string", tickers) == column_names
    )
    assert (
        apply(spark, symbols.column_name_to_symbol, "string", column_names) == tickers
    )


def test_date_boundary_is_new_york_midnight_in_daylight_and_standard_time(spark):
    midnights = {date(2021, 10, 19): 1634616000000, date(2021, 1, 15): 1610686800000}
    assert apply(spark, dates.date_to_epoch, "date", midnights) == list(
        midnights.values()
    )
    assert apply(spark, dates.epoch_to_date, "bigint", midnights.values()) == list(
        midnights
    )
    before_midnight = [epoch_ms - 1 for epoch_ms in midnights.values()]
    previous_dates = [date(2021, 10, 18), date(2021, 1, 14)]
    assert (
        apply(spark, dates.epoch_to_date, "bigint", before_midnight) == previous_dates
    )


def test_epoch_to_date_returns_null_when_out_of_range(spark):
    epochs_ms = [2**63 - 1, -(2**63), None, 0]
    actual = apply(spark, dates.epoch_to_date, "bigint", epochs_ms)
    assert actual == [None, None, None, date(1969, 12, 31)]


def test_parse_iso_date_accepts_only_valid_dates_in_strict_format(spark):
    invalid = ["2021-02-29", "2020-1-05", " 2020-01-05", "2020-01-05\n", "2020-01-05T"]
    invalid += ["0000-01-01", ""]
    actual = apply(spark, dates.parse_iso_date, "string", ["2020-02-29", *invalid])
    assert actual == [date(2020, 2, 29), *[None] * len(invalid)]


def test_finite_and_is_price_reject_nan_and_infinity(spark):
    values = [1.5, 0.0, -2.0, NAN, INF, -INF, None]
    assert apply(spark, numeric.finite, "double", values) == [
        1.5,
        0,
        -2,
        None,
        None,
        None,
        None,
    ]
    assert apply(spark, numeric.is_price, "double", values) == [
        True,
        *[False] * 5,
        None,
    ]


def test_round_half_even_uses_binary_float_value(spark):
    actual = apply(
        spark, lambda x: numeric.round_half_even(x, 2), "double", [0.125, 0.375, 1.015]
    )
    assert actual == [0.12, 0.38, 1.01]


def test_period_return_compounds_annual_rate_over_360_days(spark):
    actual = apply(spark, numeric.period_return, "double", [0.4, 0.004, 0.0])
    assert actual == pytest.approx([9.350820e-4, 1.108901e-5, 0])
