"""Tables updated incrementally from the stream of price records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorloom.operators.closes import (
    CLOSE_KEY,
    latest_closes,
    filter_invalid_records,
    filter_valid_records,
)
from factorloom.operators.joins import LookupTable
from factorloom.operators.portfolios import basket_prices
from factorloom.session import run_in_parallel
from factorloom.sources.store import Store
from factorloom.sources.table import PARTITION_BY_DAY, PARTITION_BY_MONTH
from factorloom.streaming.changes import ChangeLog
from factorloom.streaming.runner import process_available_batches, quarantine_rows
from factorloom.streaming.state import stream_quote_updates
from factorloom.streaming.upsert import Upsert, upsert_batch

_QUOTES_SCHEMA = (
    "symbol string, price_date date, current_price double, previous_date date, "
    "previous_price double, last_return double"
)
_DAILY_RANGES_SCHEMA = (
    "symbol string, trade_date date, close_price double, recorded_at timestamp, "
    "low_price double, high_price double"
)
_PORTFOLIO_PRICES_SCHEMA = "portfolio string, trade_date date, n_members bigint, n_quoted bigint, portfolio_price double"


def follow_daily_closes(records: DataFrame, store: Store) -> DataFrame:
    """Update ``daily_closes`` with each symbol's daily close, low and high from valid records."""
    table = store.table("daily_closes", PARTITION_BY_DAY, _DAILY_RANGES_SCHEMA)

    def aggregate_daily_ranges(ranges_df: DataFrame) -> DataFrame:
        daily_df = ranges_df.groupBy(*CLOSE_KEY).agg(
            F.expr("max(struct(recorded_at, close_price)) AS last"),
            F.expr("min(low_price) AS low_price"),
            F.expr("max(high_price) AS high_price"),
        )
        close_columns = ["last.close_price", "last.recorded_at"]
        return daily_df.select(*CLOSE_KEY, *close_columns, "low_price", "high_price")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        price = F.col("close_price")
        ranges_df = filter_valid_records(batch_df).withColumns(
            {"low_price": price, "high_price": price}
        )
        run_in_parallel(
            store.spark,
            lambda: upsert_batch(table, ranges_df, CLOSE_KEY, aggregate_daily_ranges),
            lambda: quarantine_rows(
                store,
                "unusable_price_records",
                filter_invalid_records(batch_df),
                batch_id,
            ),
        )

    process_available_batches(records, store, "daily_closes", process_batch)
    return table.read()


def follow_current_prices(records: DataFrame, store: Store) -> DataFrame:
    """Update ``current_prices`` with each symbol's last two closes and the return between them.

    The closes are held in Spark's state store, and each micro-batch appends only changed symbols.
    """
    changelog = ChangeLog(store, "current_prices", _QUOTES_SCHEMA, ["symbol"])
    quotes_df = stream_quote_updates(records).selectExpr(
        "symbol",
        "date_from_unix_date(element_at(days, -1)) AS price_date",
        "element_at(prices, -1) AS current_price",
        "date_from_unix_date(try_element_at(days, -2)) AS previous_date",
        "try_element_at(prices, -2) AS previous_price",
    )
    returns_df = quotes_df.withColumn(
        "last_return", F.expr("current_price / previous_price - 1")
    )
    process_available_batches(returns_df, store, "current_prices", changelog.append)
    return changelog.read()


def follow_portfolio_prices(
    records: DataFrame, members: DataFrame, store: Store
) -> DataFrame:
    """Update ``portfolio_prices`` for a static mapping of ``symbol`` to ``portfolio``.

    Member closes are also stored, and any date with a changed close is re-aggregated from them.
    Applying deltas to the sums instead would accumulate rounding errors.
    """
    closes_table = store.table("member_closes", PARTITION_BY_DAY)
    prices_table = store.table(
        "portfolio_prices", PARTITION_BY_MONTH, _PORTFOLIO_PRICES_SCHEMA
    )
    membership = LookupTable.of(members.select("symbol", "portfolio"))
    member_counts = dict(membership.rows.groupBy("portfolio").count().collect())

    def process_batch(batch_df: DataFrame, _: int) -> None:
        # Spark pushes a broadcast semi-join below the aggregation, but not a shuffle semi-join.
        incoming_df = latest_closes(batch_df).join(
            membership.join_side(), "symbol", "left_semi"
        )
        if upsert := Upsert.reducing(
            closes_table, incoming_df, CLOSE_KEY, latest_closes
        ):
            member_closes_df = upsert.contents().join(membership.join_side(), "symbol")
            portfolio_prices_df = basket_prices(member_closes_df, member_counts)
            Upsert.replacing(prices_table, portfolio_prices_df, ["trade_date"]).commit()
            upsert.commit()

    process_available_batches(records, store, "portfolio_prices", process_batch)
    return prices_table.read()
