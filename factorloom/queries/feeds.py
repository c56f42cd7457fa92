"""Queries on the raw responses in the landing zone and the ticker list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from factorloom.operators import closes, fundamentals, portfolios, quality, universe
from factorloom.plans import history, refresh
from factorloom.queries.market import MarketSource, Market
from factorloom.session import run_in_parallel, materialize
from factorloom.sources.store import Store


def sector_list(spark: SparkSession, data: MarketSource) -> DataFrame:
    """Return the ticker list's normalized sectors and the number of symbols to refresh in each."""
    listings = Market.of(spark, data).landing.universe()
    return universe.listed_sectors(universe.listed_stocks(listings))


def payload_validation(spark: SparkSession, data: MarketSource) -> DataFrame:
    """Validate each landed response, report any failure reason, and quarantine invalid ones."""
    return history.validate_responses(
        Market.of(spark, data).landing, Store.scratch(spark)
    )


def price_ingest(spark: SparkSession, data: MarketSource) -> DataFrame:
    """Ingest daily closes from all price responses, deduplicating to the latest response."""
    return history.ingest_prices(Market.of(spark, data).landing, Store.scratch(spark))


def snapshot_price_revisions(spark: SparkSession, data: MarketSource) -> DataFrame:
    """Report which histories the latest completed run extended, repriced or split-adjusted."""
    return history.compare_latest_runs(Market.of(spark, data).landing)


def resume_stopped_refresh(spark: SparkSession, data: MarketSource) -> DataFrame:
    """List the pending requests of interrupted runs, so they can resume without refetching."""
    return refresh.list_owed_requests(
        Market.of(spark, data).landing, Store.scratch(spark)
    )


def upsert_price_history(spark: SparkSession, data: MarketSource) -> DataFrame:
    """Upsert fetched closes into the logged closes and return each row with its merge action."""
    landing = Market.of(spark, data).landing
    store = Store.scratch(spark)
    price_history = history.PriceHistory(store)
    _, fetched_closes = run_in_parallel(
        spark,
        lambda: price_history.start(
            closes.latest_closes(landing.table("stock_prices"))
        ),
        lambda: history.ingest_prices(landing, store),
    )
    return price_history.merge(fetched_closes)


def universe_coverage(spark: SparkSession, data: MarketSource) -> DataFrame:
    """Report why stocks are not modelled: unlisted, no fundamentals, no prices or screened out."""
    market = Market.of(spark, data)
    fundamentals_df = market.current_figures()
    screen_results, ranked = run_in_parallel(
        spark,
        lambda: quality.screen_histories(
            materialize(closes.build_price_histories(market.price_log()))
        ),
        lambda: portfolios.assign_portfolios(
            fundamentals.filter_eligible_stocks(fundamentals_df)
        ),
    )
    listed_df = universe.listed_stocks(market.landing.universe())
    return universe.coverage(listed_df, fundamentals_df, ranked, screen_results)
