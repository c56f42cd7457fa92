"""Queries that run the streaming jobs over all landing data, starting from an empty store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from factorloom.queries.market import MarketSource, Market
from factorloom.sources.store import Store
from factorloom.streaming import jobs, refresh


def recurring_refresh(spark: SparkSession, data: MarketSource) -> DataFrame:
    """Process all completed refresh runs and return the store's state for each symbol."""
    return refresh.recurring_refresh(
        Market.of(spark, data).landing, Store.scratch(spark)
    )


def stream_daily_closes(spark: SparkSession, data: MarketSource) -> DataFrame:
    """Maintain daily closes and price ranges, applying late-arriving corrections."""
    return jobs.daily_closes(Market.of(spark, data).landing, Store.scratch(spark))


def stream_current_prices(spark: SparkSession, data: MarketSource) -> DataFrame:
    """Track each symbol's current price and latest price change for order sizing."""
    return jobs.current_prices(Market.of(spark, data).landing, Store.scratch(spark))


def stream_portfolio_prices(spark: SparkSession, data: MarketSource) -> DataFrame:
    """Update the six portfolios' daily prices as their constituents' closes arrive."""
    return jobs.portfolio_prices(Market.of(spark, data).landing, Store.scratch(spark))


def stream_factor_fit(spark: SparkSession, data: MarketSource) -> DataFrame:
    """Update each stock's alpha and betas as new and corrected closes arrive."""
    return jobs.factor_fits(Market.of(spark, data).landing, Store.scratch(spark))


def stream_payload_health(spark: SparkSession, data: MarketSource) -> DataFrame:
    """Compute both feeds' failure rates over 30-minute windows that slide every 10 minutes."""
    return jobs.feed_health(Market.of(spark, data).landing, Store.scratch(spark))


def stream_matched_responses(spark: SparkSession, data: MarketSource) -> DataFrame:
    """Left-join each fundamentals response to the price response that follows within six hours."""
    return jobs.matched_responses(Market.of(spark, data).landing, Store.scratch(spark))


def stream_fundamentals_upsert(spark: SparkSession, data: MarketSource) -> DataFrame:
    """Upsert each company's latest fundamentals, keeping existing values if a request fails."""
    return jobs.latest_fundamentals(
        Market.of(spark, data).landing, Store.scratch(spark)
    )
