"""Company fundamentals: the snapshot archive, derived ratios and eligibility for ranking."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from factorloom.functions.numeric import finite
from factorloom.functions.symbols import clean_symbol
from factorloom.operators.ranking import deduplicate_by_max

METRIC_COLUMNS = ("market_cap", "book_value_per_share", "shares_outstanding")

# Values at or below these magnitudes are placeholders for "not reported".
MIN_MARKET_CAP = 0.0001
MIN_BOOK_TO_MARKET = 0.00001


def latest_snapshot(archive: DataFrame) -> DataFrame:
    """Return the records with the latest ``as_of``, using a filter that is pushed down to the scan."""
    as_of = archive.agg(F.max("as_of")).collect()[0][0]
    return archive.filter(F.col("as_of") == as_of)


def deduplicate_snapshots(archive: DataFrame) -> DataFrame:
    """Keep the last record's metrics per ``as_of`` and cleaned symbol, nulling non-finite values."""
    return archive.groupBy("as_of", clean_symbol(F.col("symbol")).alias("symbol")).agg(
        *[finite(F.max_by(name, "record_id")).alias(name) for name in METRIC_COLUMNS]
    )


def current_figures(fundamentals: DataFrame) -> DataFrame:
    """Normalize a store's fundamentals to one row of finite metrics and ratios per cleaned symbol.

    A refresh already writes the table in this form. A table loaded from the archive may contain
    duplicate symbols, in which case the row with the highest metrics is kept.
    """
    cleaned = fundamentals.select(
        clean_symbol(F.col("symbol")).alias("symbol"),
        *[finite(F.col(name)).alias(name) for name in METRIC_COLUMNS],
    )
    return with_book_to_market(deduplicate_by_max(cleaned, ["symbol"], METRIC_COLUMNS))


def with_book_to_market(fundamentals: DataFrame) -> DataFrame:
    """Add book ``equity`` and ``book_to_market``, which is null for a zero market cap."""
    return fundamentals.selectExpr(
        "*",
        "book_value_per_share * shares_outstanding AS equity",
        "try_divide(book_value_per_share * shares_outstanding, market_cap) AS book_to_market",
    )


def filter_eligible_stocks(fundamentals: DataFrame) -> DataFrame:
    """Keep rows with a valid market cap and book-to-market. Negative book values are allowed."""
    return fundamentals.filter(
        (F.col("market_cap") > MIN_MARKET_CAP)
        & (F.abs("book_to_market") > MIN_BOOK_TO_MARKET)
        & ~F.isnan("book_to_market")
    )


def eligible_snapshots(archive: DataFrame) -> DataFrame:
    """Return the stocks eligible for ranking at each ``as_of`` in the archive."""
    return filter_eligible_stocks(with_book_to_market(deduplicate_snapshots(archive)))


def build_change_history(archive: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each company's book value per share and shares outstanding.

    ``valid_to`` is the next version's ``valid_from``, or null for the current version.
    """
    tracked_cols = ["book_value_per_share", "shares_outstanding"]
    state = F.struct(*tracked_cols)
    snapshot_window = Window.partitionBy("symbol").orderBy("as_of")
    versions = (
        deduplicate_snapshots(archive)
        .withColumn("changed", ~state.eqNullSafe(F.lag(state).over(snapshot_window)))
        .withColumn("version", F.count_if("changed").over(snapshot_window))
        .groupBy("symbol", "version", *tracked_cols)
        .agg(F.min("as_of").alias("valid_from"), F.count("*").alias("n_snapshots"))
    )
    version_window = Window.partitionBy("symbol").orderBy("version")
    valid_to = F.lead("valid_from").over(version_window).alias("valid_to")
    return versions.select(
        "symbol", "valid_from", valid_to, *tracked_cols, "n_snapshots"
    )
