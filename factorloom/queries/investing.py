"""Investment queries: scores, shortlists, portfolios, orders, risk and similar stocks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from factorloom.config import CONSERVATIVE_SELECTION, TEXTBOOK_MODEL
from factorloom.operators import allocation, clustering, neighbors, risk, scoring
from factorloom.operators.ranking import top_k
from factorloom.plans import research, selection
from factorloom.queries.market import MarketSource, Market
from factorloom.session import materialize
from factorloom.sources.store import Store


def model_summary_stats(spark: SparkSession, data: MarketSource) -> DataFrame:
    """Return the alpha mean and spread used for outlier detection, and the scoring targets."""
    return scoring.summary_statistics(Market.of(spark, data).model().fits())


def score_model_results(spark: SparkSession, data: MarketSource) -> DataFrame:
    """Score fitted series on alpha and fit, excluding alpha outliers, and return the export."""
    return selection.export_scores(
        _get_scored_candidates(spark, data), Store.scratch(spark)
    )


def build_portfolio(spark: SparkSession, data: MarketSource) -> DataFrame:
    """Build a buy list by allocating the budget across the top-scoring series in whole shares."""
    market = Market.of(spark, data)
    return selection.build_portfolio(
        market.model(), Store.scratch(spark), market.selection
    )


def low_volatility_portfolio(spark: SparkSession, data: MarketSource) -> DataFrame:
    """Build a low-volatility buy list within budget, excluding outliers from scoring targets."""
    model = Market.of(spark, data).model(TEXTBOOK_MODEL)
    scored_df = selection.scored_candidates(model, CONSERVATIVE_SELECTION)
    return selection.choose(
        scored_df, model.current_prices(), CONSERVATIVE_SELECTION
    ).drop("kind")


def diversified_portfolio(spark: SparkSession, data: MarketSource) -> DataFrame:
    """Build a buy list with at most one stock from each group of highly correlated stocks."""
    market = Market.of(spark, data)
    return research.build_diversified_buy_list(market.model(), market.selection)


def sector_shortlists(spark: SparkSession, data: MarketSource) -> DataFrame:
    """Return the top-scoring stocks in each sector (ten by default)."""
    market = Market.of(spark, data)
    model = market.model()
    stocks_df = model.with_stock_details(
        selection.scored_candidates(model, market.selection)
    )
    picks_df = top_k(
        stocks_df,
        market.selection.n_picks,
        scoring.shortlist_order("symbol"),
        by=["sector"],
    )
    return picks_df.select(
        "sector", "pick_no", "symbol", "objective", "alpha", "rsquared"
    )


def objective_weight_sweep(spark: SparkSession, data: MarketSource) -> DataFrame:
    """Show how the shortlist changes as the objective weight shifts from alpha to fit."""
    return scoring.sweep_fit_weights(
        _get_scored_candidates(spark, data), Market.of(spark, data).selection
    )


def alpha_fit_frontier(spark: SparkSession, data: MarketSource) -> DataFrame:
    """Return the Pareto frontier of alpha and fit, which has the best series for any weighting."""
    return scoring.pareto_frontier(_get_scored_candidates(spark, data))


def iterated_alpha_clipping(spark: SparkSession, data: MarketSource) -> DataFrame:
    """Sigma-clip alpha until convergence to catch outliers masked by larger ones."""
    fits_df = materialize(Market.of(spark, data).model().fits())
    return scoring.iterative_sigma_clip(
        fits_df, Market.of(spark, data).selection.outlier_limit
    )


def walk_forward_backtest(spark: SparkSession, data: MarketSource) -> DataFrame:
    """Return each month's picks, based only on prior data, and their subsequent returns."""
    market = Market.of(spark, data)
    return research.walk_forward_backtest(
        market.model(), market.landing, market.selection
    )


def simulate_account_growth(spark: SparkSession, data: MarketSource) -> DataFrame:
    """Simulate each account's value, cash and turnover under monthly rebalancing."""
    market = Market.of(spark, data)
    store = Store.scratch(spark)
    return research.simulate_accounts(
        market.model(), market.landing, store, market.selection
    )


def allocate_accounts(spark: SparkSession, data: MarketSource) -> DataFrame:
    """Build a buy list for each account using its budget, number of stocks and sector."""
    market = Market.of(spark, data)
    store = Store.scratch(spark)
    accounts_df = market.landing.table("investor_accounts")
    return selection.allocate_accounts(
        market.model(), accounts_df, store, market.selection
    )


def rebalance_orders(spark: SparkSession, data: MarketSource) -> DataFrame:
    """Return the orders that rebalance each account from its holdings to its buy list."""
    market = Market.of(spark, data)
    store = Store.scratch(spark)
    accounts_df, lots_df = map(
        market.landing.table, ("investor_accounts", "account_holdings")
    )
    return selection.rebalance_accounts(
        market.model(), accounts_df, lots_df, store, market.selection
    )


def account_factor_risk(spark: SparkSession, data: MarketSource) -> DataFrame:
    """Compute the alpha, factor exposures and expected volatility of each account's holdings."""
    model = Market.of(spark, data).model()
    positions_df = allocation.positions(
        Market.of(spark, data).landing.table("account_holdings")
    )
    return risk.account_risk(
        positions_df, model.stock_risks(), model.factor_covariance()
    )


def account_value_at_risk(spark: SparkSession, data: MarketSource) -> DataFrame:
    """Compute each account's one-day value at risk (VaR) by historical simulation."""
    market = Market.of(spark, data)
    return research.compute_account_value_at_risk(
        market.model(), market.landing.table("account_holdings")
    )


def minimum_variance_weights(spark: SparkSession, data: MarketSource) -> DataFrame:
    """Compute long-only minimum-variance portfolio weights over all fitted stocks."""
    model = Market.of(spark, data).model()
    return risk.minimum_variance_weights(model.stock_risks(), model.factor_covariance())


def correlated_stock_pairs(spark: SparkSession, data: MarketSource) -> DataFrame:
    """Find highly correlated stock pairs, such as share classes of the same company."""
    return research.correlated_pairs(Market.of(spark, data).model())


def comoving_stock_groups(spark: SparkSession, data: MarketSource) -> DataFrame:
    """Find groups of highly correlated stocks and the top-scoring stock in each."""
    return research.find_comoving_groups(Market.of(spark, data).model())


def similar_exposure_stocks(spark: SparkSession, data: MarketSource) -> DataFrame:
    """Find each stock's five nearest neighbors by factor exposure, for use as substitutes."""
    return neighbors.nearest_neighbors(
        Market.of(spark, data).model().fits(stocks_only=True)
    )


def exposure_clusters(spark: SparkSession, data: MarketSource) -> DataFrame:
    """Group stocks into eight style clusters by factor exposure, to help diversify a buy list."""
    return clustering.cluster_by_exposure(
        _get_scored_candidates(spark, data).filter("kind = 'stock'")
    )


def _get_scored_candidates(spark: SparkSession, data: MarketSource) -> DataFrame:
    market = Market.of(spark, data)
    return selection.scored_candidates(market.model(), market.selection)
