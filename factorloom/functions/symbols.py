"""Normalization of ticker symbols and sector names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tickers that are SQL reserved words and must be escaped when used as wide-table column names.
RESERVED_TICKERS = ("ALL", "ASC", "ELSE", "FOR", "ON")


def clean_symbol(symbol: Column) -> Column:
    """Normalize a ticker by trimming it, uppercasing it and formatting share classes as ``X.B``."""
    return F.translate(F.upper(F.trim(symbol)), "/", ".")


def normalize_sector(sector: Column) -> Column:
    """Replace spaces and hyphens in a sector name with underscores."""
    return F.translate(sector, " -", "__")


def is_blank(text: Column) -> Column:
    """Check whether text is null, empty or only spaces."""
    return text.isNull() | (F.trim(text) == "")


def symbol_to_column_name(symbol: Column) -> Column:
    """Convert a ticker to a lowercase column name, escaping reserved words (``ALL`` to ``_all_``)."""
    escaped = F.concat(F.lit("_"), symbol, F.lit("_"))
    return F.lower(F.when(symbol.isin(*RESERVED_TICKERS), escaped).otherwise(symbol))


def column_name_to_symbol(name: Column) -> Column:
    """Convert a wide-table column name back to its ticker."""
    return F.regexp_replace(
        F.upper(name), rf"\A_({'|'.join(RESERVED_TICKERS)})_\z", "$1"
    )
