"""Queries on fundamentals, the six size and value portfolios, and the factors derived from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from factorloom.config import LOW_VOLATILITY, ModelConfig
from factorloom.operators import (
    closes,
    factors,
    fundamentals,
    market,
    panel,
    portfolios,
)
from factorloom.operators.calendar import Calendar
from factorloom.plans import research
from factorloom.queries.market import MarketSource, Market
from factorloom.session import run_in_parallel, materialize
from factorloom.sources.store import Store


def fundamentals_change_history(spark: SparkSession, data: MarketSource) -> DataFrame:
    """Return the validity periods of each company's book value and share count."""
    periods = fundamentals.build_change_history(_read_stored_fundamentals(spark, data))
    return Store.scratch(spark).write_table("fundamentals_history", periods)


def six_portfolios(spark: SparkSession, data: MarketSource) -> DataFrame:
    """Assign size and value buckets and a portfolio to eligible stocks in the latest snapshot."""
    eligible = fundamentals.filter_eligible_stocks(
        Market.of(spark, data).current_figures()
    )
    return portfolios.assign_portfolios(
        eligible.select("symbol", "market_cap", "shares_outstanding", "book_to_market")
    )


def point_in_time_portfolios(spark: SparkSession, data: MarketSource) -> DataFrame:
    """Build the six portfolios for each archived snapshot from point-in-time fundamentals."""
    return research.point_in_time_portfolios(Market.of(spark, data).landing)


def portfolio_migration(spark: SparkSession, data: MarketSource) -> DataFrame:
    """Count stock migrations between portfolios across consecutive snapshots."""
    assignments = materialize(point_in_time_portfolios(spark, data))
    return portfolios.count_portfolio_migrations(
        assignments, Calendar.of(assignments, "as_of")
    )


def rank_breakpoints(spark: SparkSession, data: MarketSource) -> DataFrame:
    """Compute each snapshot's exact size and value breakpoints, as stock counts and as values."""
    return portfolios.exact_breakpoints(point_in_time_portfolios(spark, data))


def approx_breakpoints(spark: SparkSession, data: MarketSource) -> DataFrame:
    """Compute approximate size and value breakpoints for each snapshot."""
    eligible = fundamentals.eligible_snapshots(_read_stored_fundamentals(spark, data))
    return portfolios.estimated_breakpoints(eligible)


def market_composite(spark: SparkSession, data: MarketSource) -> DataFrame:
    """Return the three index levels and their sum (the market) per date in the model window."""
    config = Market.of(spark, data).config
    index_levels = Market.of(spark, data).landing.table("index_prices")
    return market.build_market_composite(index_levels, config.start, config.end)


def risk_free_rates(spark: SparkSession, data: MarketSource) -> DataFrame:
    """Convert the latest one-year bill rates to daily risk-free returns."""
    config = Market.of(spark, data).config
    quotes = Market.of(spark, data).landing.table("bill_rates")
    if config.rate_rows is not None:
        quotes = market.latest_rates(quotes, config.rate_rows)
    return market.risk_free_rates(quotes, config.rate_column)


def price_panel(spark: SparkSession, data: MarketSource) -> DataFrame:
    """Return closes for stocks, indices, the market and the six portfolios on one calendar."""
    return Market.of(spark, data).model().panel.prices()


def panel_returns(spark: SparkSession, data: MarketSource) -> DataFrame:
    """Compute daily returns for every series, forward-filling missing prices."""
    return Market.of(spark, data).model().panel.returns()


def late_starting_series(spark: SparkSession, data: MarketSource) -> DataFrame:
    """Find the series whose late first close shortens the common regression sample."""
    return panel.find_late_starting_series(panel_returns(spark, data))


def volatility_screen(spark: SparkSession, data: MarketSource) -> DataFrame:
    """Compute each series' annualized volatility and flag the stocks below 20 percent."""
    return panel.volatility_screen(panel_returns(spark, data), LOW_VOLATILITY)


def daily_factors(spark: SparkSession, data: MarketSource) -> DataFrame:
    """Compute the risk-free return and the market, size and value factors per date."""
    return Market.of(spark, data).model().daily_factors()


def cap_weighted_factors(spark: SparkSession, data: MarketSource) -> DataFrame:
    """Compute the six portfolio returns, SMB and HML using market-cap weights."""
    model = Market.of(spark, data).model(ModelConfig(cap_weighted=True))
    return factors.portfolio_spreads(model.panel.returns(["market", "portfolio"]))


def rebalanced_factors(spark: SparkSession, data: MarketSource) -> DataFrame:
    """Compute SMB and HML without look-ahead bias by rebalancing portfolios at each snapshot."""
    source = Market.of(spark, data)
    histories, assignments = run_in_parallel(
        spark,
        lambda: materialize(closes.build_price_histories(source.price_log())),
        lambda: materialize(research.point_in_time_portfolios(source.landing)),
    )
    return research.rebalanced_factors(histories, assignments)


def factor_statistics(spark: SparkSession, data: MarketSource) -> DataFrame:
    """Compute the factors' annualized means and covariances, and their correlations."""
    return factors.factor_statistics(Market.of(spark, data).model().sample_factors())


def _read_stored_fundamentals(spark: SparkSession, data: MarketSource) -> DataFrame:
    return Market.of(spark, data).landing.table("stored_fundamentals")
