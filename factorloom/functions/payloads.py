"""Strict, typed parsing of JSON response bodies from the market data service."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

CANDLE_SCHEMA = "struct<datetime: bigint, close: double>"
EMPTY_CANDLE_SCHEMA = "struct<>"
INSTRUMENT_SCHEMA = "fundamental struct<marketCap: double, bookValuePerShare: double, sharesOutstanding: double>"
FUNDAMENTALS_BODY_SCHEMA = f"map<string, struct<{INSTRUMENT_SCHEMA}>>"


def price_body_schema(candle_schema: str = CANDLE_SCHEMA) -> str:
    return f"struct<candles: array<{candle_schema}>, empty: boolean>"


def parse_body_strict(payload: Column, body_schema: str) -> Column:
    """Parse the body in one pass, returning null unless it is a complete object matching the schema.

    On null, use the slower parsers below to diagnose the error and recover any valid data. The
    payload is wrapped in a single-element array inside an object, so trailing text either fails the
    parse, adds an element, or corrupts the sentinel hash that follows the array.
    """
    sentinel = F.xxhash64(payload).cast("string")
    wrapped = F.concat(
        F.lit('{"sealed_bodies":['), payload, F.lit('],"seal":"'), sentinel, F.lit('"}')
    )
    schema = f"sealed_bodies array<{body_schema}>, seal string, flaw string"
    parsed = F.from_json(
        wrapped, schema, {**STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "flaw"}
    )

    def extract_body(wrapper: Column) -> Column:
        bodies = wrapper["sealed_bodies"]
        is_valid = (
            wrapper["flaw"].isNull()
            & (wrapper["seal"] == sentinel)
            & (F.size(bodies) == 1)
        )
        return F.when(is_valid, bodies[0])

    return F.transform(F.array(parsed), extract_body)[0]


def is_json_object(payload: Column) -> Column:
    """Check whether the payload is exactly one complete JSON object.

    `from_json` stops after the first value and ignores trailing text. To detect it, the payload is
    wrapped in an array whose second element is a sentinel hash that must parse back unchanged.
    """
    sentinel = F.xxhash64(payload).cast("string")
    wrapped = F.concat(F.lit("["), payload, F.lit(',{"seal":"'), sentinel, F.lit('"}]'))
    elements = F.from_json(wrapped, "array<struct<seal: string>>", STRICT_JSON_OPTIONS)
    return payload.rlike(r"\A\s*\{") & F.get(elements, 1)["seal"].eqNullSafe(sentinel)


def fundamental_figures(payload: Column, symbol: Column) -> Column:
    """Extract the ``fundamental`` object under the exact key `symbol`, or null if it is missing.

    Values that are not JSON numbers become null.
    """
    instrument_json = F.try_element_at(
        F.from_json(payload, "map<string, string>", STRICT_JSON_OPTIONS), symbol
    )
    variant = F.try_element_at(
        F.try_parse_json(payload).try_cast("map<string, variant>"), symbol
    )
    return _parse_object(instrument_json, variant, INSTRUMENT_SCHEMA)["fundamental"]


def parse_price_body(payload: Column, candle_schema: str = CANDLE_SCHEMA) -> Column:
    """Parse a price response as ``struct<candles, empty>``; fields of the wrong type become null."""
    return F.from_json(payload, price_body_schema(candle_schema), STRICT_JSON_OPTIONS)


def parse_candles_lenient(
    payload: Column, candle_schema: str = CANDLE_SCHEMA
) -> Column:
    """Parse each candle separately. Slower, but a non-object element does not affect the others."""
    json_strings = parse_price_body(payload, "string")["candles"]
    variants = F.try_variant_get(
        F.try_parse_json(payload), "$.candles", "array<variant>"
    )
    return F.zip_with(
        json_strings,
        F.coalesce(variants, F.array()),
        lambda a, b: _parse_object(a, b, candle_schema),
    )


def _parse_object(json_string: Column, variant: Column, schema: str) -> Column:
    """Parse a nested JSON object, using its variant to reject strings that contain encoded JSON."""
    is_string = F.schema_of_variant(variant).eqNullSafe("STRING")
    return F.when(~is_string, F.from_json(json_string, schema, STRICT_JSON_OPTIONS))
