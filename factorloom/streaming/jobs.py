"""Entry points for the streaming jobs, which read from a landing zone and write to a store."""

from __future__ import annotations

from pyspark.sql import DataFrame

from factorloom.plans.model import FactorModel
from factorloom.sources.landing import Landing
from factorloom.sources.store import Store
from factorloom.streaming import fits, prices, responses


def daily_closes(landing: Landing, store: Store) -> DataFrame:
    """Update daily closes and price ranges from the price log."""
    return prices.follow_daily_closes(landing.stream("stock_prices"), store)


def current_prices(landing: Landing, store: Store) -> DataFrame:
    """Update each symbol's current price from the price log."""
    return prices.follow_current_prices(landing.stream("stock_prices"), store)


def portfolio_prices(landing: Landing, store: Store) -> DataFrame:
    """Update portfolio prices from the price log, with membership fixed at the first call."""
    members_table = store.table("followed_members")
    if members_table.version() == 0:
        panel = FactorModel.from_archive(landing).panel
        members_table.replace(panel.priced_members().select("symbol", "portfolio"))
    return prices.follow_portfolio_prices(
        landing.stream("stock_prices"), members_table.read(), store
    )


def factor_fits(landing: Landing, store: Store) -> DataFrame:
    """Update factor fits from the price log, creating ``daily_factors`` if it does not exist."""
    factors_table = store.table("daily_factors")
    if factors_table.version() == 0:
        factors_table.replace(FactorModel.from_archive(landing).daily_factors())
    return fits.follow_factor_fits(
        landing.stream("stock_prices"), factors_table.read(), store
    )


def extend_factor_fits(landing: Landing, store: Store) -> DataFrame:
    """Recompute ``daily_factors`` to cover newer dates, refit all symbols and resume the stream."""
    store.write_table(
        "daily_factors", FactorModel.from_archive(landing).daily_factors()
    )
    fits.request_refits(store)
    return factor_fits(landing, store)


def feed_health(landing: Landing, store: Store) -> DataFrame:
    """Update the failure rates of the fundamentals and price feeds."""
    return responses.follow_feed_health(*_read_payload_streams(landing), store)


def matched_responses(landing: Landing, store: Store) -> DataFrame:
    """Incrementally match each fundamentals response to the price response that follows it."""
    return responses.follow_matched_responses(*_read_payload_streams(landing), store)


def latest_fundamentals(landing: Landing, store: Store) -> DataFrame:
    """Update each company's latest metrics from the fundamentals feed."""
    return responses.follow_fundamentals(landing.stream("fundamentals_payloads"), store)


def _read_payload_streams(landing: Landing) -> tuple[DataFrame, DataFrame]:
    return landing.stream("fundamentals_payloads"), landing.stream("price_payloads")
