"""Conversions between timestamps, strings and trading dates, independent of session time zone."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from factorloom.config import EXCHANGE_TIME_ZONE

MILLIS_PER_DAY = 86_400_000

# Epoch milliseconds of 0001-01-02 and 9999-12-31 UTC. This range is valid in every time zone.
EARLIEST_EPOCH_MS = -62_135_510_400_000
LATEST_EPOCH_MS = 253_402_214_400_000


def date_literal(day: date | None) -> Column:
    """Return a date literal for any year. None becomes null, so comparisons with it are never true."""
    return F.lit(day and day.isoformat()).cast("date")


def is_valid_epoch_ms(epoch_ms: Column) -> Column:
    """Check whether epoch milliseconds fall within the years 1 to 9999."""
    return epoch_ms.between(EARLIEST_EPOCH_MS, LATEST_EPOCH_MS)


def epoch_to_date(epoch_ms: Column, time_zone: str = EXCHANGE_TIME_ZONE) -> Column:
    """Convert epoch milliseconds to a date in `time_zone`, or null outside the years 1 to 9999."""
    valid_epoch_ms = F.when(is_valid_epoch_ms(epoch_ms), epoch_ms)
    local_ms = F.unix_millis(
        F.from_utc_timestamp(F.timestamp_millis(valid_epoch_ms), time_zone)
    )
    return F.date_from_unix_date(F.floor(local_ms / MILLIS_PER_DAY).cast("int"))


def date_to_epoch(day: Column, time_zone: str = EXCHANGE_TIME_ZONE) -> Column:
    """Return the start of `day` in `time_zone` as epoch milliseconds."""
    local_midnight = F.timestamp_millis(F.unix_date(day).cast("long") * MILLIS_PER_DAY)
    return F.unix_millis(F.to_utc_timestamp(local_midnight, time_zone))


def parse_iso_date(text: Column) -> Column:
    """Parse a strict YYYY-MM-DD string, returning null for other formats and invalid dates."""
    return F.when(text.rlike(r"\A(?!0000)\d{4}-\d\d-\d\d\z"), text.try_cast("date"))
