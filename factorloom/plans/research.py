"""Research analyses that combine the factor model with point-in-time data or other searches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorloom.config import SelectionConfig
from factorloom.operators import (
    allocation,
    backtests,
    diagnostics,
    events,
    factors,
    joint_test,
    risk,
    scoring,
    similarity,
)
from factorloom.operators.calendar import Calendar
from factorloom.operators.closes import (
    closes_by_symbol,
    current_prices,
    history_returns,
)
from factorloom.operators.estimators import build_return_vectors
from factorloom.operators.fundamentals import build_change_history, eligible_snapshots
from factorloom.operators.ledger import build_account_ledger
from factorloom.operators.portfolios import assign_portfolios
from factorloom.plans.model import FactorModel
from factorloom.plans.selection import choose, scored_candidates
from factorloom.session import collect_small, run_in_parallel, materialize
from factorloom.sources.landing import Landing
from factorloom.sources.store import Store


def point_in_time_portfolios(landing: Landing) -> DataFrame:
    """Assign size and value buckets to the eligible stocks in each archived snapshot."""
    eligible = eligible_snapshots(landing.table("stored_fundamentals"))
    ranking_inputs = eligible.select("as_of", "symbol", "market_cap", "book_to_market")
    return assign_portfolios(ranking_inputs, by=["as_of"])


def rebalanced_factors(histories: DataFrame, assignments: DataFrame) -> DataFrame:
    """Compute SMB and HML from materialized histories and point-in-time portfolio assignments.

    Using point-in-time assignments avoids look-ahead bias.
    """
    trade_calendar, snapshot_calendar = run_in_parallel(
        histories.sparkSession,
        lambda: Calendar.of(histories, F.explode("dates")),
        lambda: Calendar.of(assignments, "as_of"),
    )
    effective_snapshots = trade_calendar.snapshots_in_force(
        snapshot_calendar, "trade_date"
    )
    return factors.rebalanced_factors(
        history_returns(histories), assignments, effective_snapshots
    )


def walk_forward_backtest(
    model: FactorModel, landing: Landing, config: SelectionConfig = SelectionConfig()
) -> DataFrame:
    """Backtest the stock selection month by month using point-in-time size and value factors."""
    scored, _ = _get_monthly_candidates(model, landing, config)
    return backtests.walk_forward(scored, model.histories, config)


def simulate_accounts(
    model: FactorModel,
    landing: Landing,
    store: Store,
    config: SelectionConfig = SelectionConfig(),
) -> DataFrame:
    """Backtest the monthly selection per account, then write and return ``account_ledger``.

    Accounts that fail validation are written to the ``invalid_accounts`` report.
    """
    checked_accounts = allocation.checked_accounts(
        landing.table("investor_accounts"), config
    )
    (scored, months), _ = run_in_parallel(
        landing.spark,
        lambda: _get_monthly_candidates(model, landing, config),
        lambda: store.write_report(
            "invalid_accounts", checked_accounts.filter("defect IS NOT NULL")
        ),
    )
    price_columns = backtests.month_price_columns()
    valid_accounts = checked_accounts.filter("defect IS NULL")
    candidates = (
        model.histories.join(scored, "symbol")
        .withColumns(price_columns)
        .drop("dates", "values")
    )
    picks = allocation.account_picks(
        valid_accounts, materialize(candidates), ["month_start"], list(price_columns)
    )
    return store.write_table(
        "account_ledger", build_account_ledger(valid_accounts, picks, months.dates)
    )


def book_value_event_study(
    model: FactorModel,
    landing: Landing,
    window: events.EventWindow = events.EventWindow(),
) -> DataFrame:
    """Compute each stock's abnormal return around changes in its reported book value per share."""
    changes = events.book_value_changes(
        build_change_history(landing.table("stored_fundamentals"))
    )
    calendar = Calendar(landing.spark, model.sample_dates())
    positions = model.sample_positions()
    return events.event_study(
        changes, model.sample(["stock"]), calendar, positions, window
    )


def _get_monthly_candidates(
    model: FactorModel, landing: Landing, config: SelectionConfig
) -> tuple[DataFrame, Calendar]:
    """Return the scored stocks for each month with a full lookback period, and those months."""
    spark = landing.spark
    assignments = materialize(point_in_time_portfolios(landing))
    market_factor, style_factors, calendar = run_in_parallel(
        spark,
        lambda: collect_small(model.daily_factors().select("trade_date", "mkt_rf")),
        lambda: collect_small(rebalanced_factors(model.histories, assignments)),
        lambda: Calendar.of(model.histories, F.explode("dates")),
    )
    broadcast_factors = F.broadcast(
        spark.createDataFrame(market_factor.join(style_factors, "trade_date"))
    )
    observations = model.without_excluded(model.own_returns()).join(
        broadcast_factors, "trade_date"
    )
    backtest_months = Calendar(
        spark, calendar.months().dates[backtests.LOOK_BACK_MONTHS :]
    )
    return (
        backtests.monthly_candidates(observations, backtest_months, config),
        backtest_months,
    )


def monthly_forecasts(price_log: DataFrame, landing: Landing) -> DataFrame:
    """Forecast each month's stock returns using only data available before that month."""
    closes = closes_by_symbol(price_log)
    returns, eligible = run_in_parallel(
        landing.spark,
        lambda: materialize(backtests.monthly_returns(closes)),
        lambda: materialize(eligible_snapshots(landing.table("stored_fundamentals"))),
    )
    return backtests.monthly_forecasts(returns, eligible)


def shrunk_alphas(
    model: FactorModel, config: SelectionConfig = SelectionConfig()
) -> DataFrame:
    """Shrink the alphas of non-outlier stocks towards their sector means."""
    std_errors = diagnostics.standard_errors(
        diagnostics.with_fit_results(model.candidate_sample())
    )
    estimates = std_errors.selectExpr(
        "kind", "symbol", "alpha", "rsquared", "alpha_error AS std_error"
    )
    stocks = model.with_stock_details(scoring.score(materialize(estimates), config))
    return scoring.shrink_towards_sector(materialize(stocks))


def joint_alpha_test(model: FactorModel) -> DataFrame:
    """Fit a 5x5 grid of size and value portfolios and jointly test their alphas."""
    included_stocks = model.without_excluded(model.panel.stocks)
    quintiles = joint_test.assign_quintiles(
        model.ranked.join(included_stocks, "symbol", "left_semi")
    )
    sample = model.candidate_sample(stocks_only=True)
    return joint_test.joint_alpha_test(sample, quintiles, model.factor_matrix())


def compute_account_value_at_risk(model: FactorModel, lots: DataFrame) -> DataFrame:
    """Compute historical VaR of each account's holdings on dates where all stocks have a return."""
    return_vectors = build_return_vectors(model.panel.common_returns(), ["symbol"])
    stocks = (
        current_prices(model.panel.stocks)
        .drop("sector")
        .join(return_vectors, "symbol", "left")
    )
    empty_returns = F.array().cast("array<double>")
    stocks = stocks.withColumn("values", F.coalesce("values", empty_returns))
    return risk.value_at_risk(allocation.positions(lots), stocks)


def correlated_pairs(model: FactorModel, threshold: float = 0.9) -> DataFrame:
    """Find pairs of stocks whose daily return correlation is at least `threshold`."""
    return similarity.find_correlated_pairs(
        *_prepare_correlation_search(model, threshold)
    )


def find_comoving_groups(model: FactorModel, threshold: float = 0.9) -> DataFrame:
    """Find connected components of correlated stocks and flag the best-scoring stock in each."""
    groups, _ = _get_groups_and_scores(model, SelectionConfig(), threshold)
    return groups


def build_diversified_buy_list(
    model: FactorModel,
    config: SelectionConfig = SelectionConfig(),
    threshold: float = 0.9,
) -> DataFrame:
    """Build a buy list using only the best-scoring stock from each comoving group."""
    groups, scored = _get_groups_and_scores(model, config, threshold)
    preferred = scored.join(groups.filter("preferred"), "symbol", "left_semi")
    return choose(preferred, model.current_prices(), config).drop("kind")


def _get_groups_and_scores(
    model: FactorModel, config: SelectionConfig, threshold: float
) -> tuple[DataFrame, DataFrame]:
    returns, search = _prepare_correlation_search(model, threshold)
    components, scored = run_in_parallel(
        returns.sparkSession,
        lambda: similarity.find_correlated_components(returns, search),
        lambda: scored_candidates(model, config).filter("kind = 'stock'"),
    )
    stocks = model.panel.stocks.select("symbol").join(scored, "symbol", "left")
    return similarity.describe_groups(stocks, components), scored


def _prepare_correlation_search(
    model: FactorModel, threshold: float
) -> tuple[DataFrame, similarity.CorrelationSearch]:
    """Return the returns on dates common to all stocks and a search sized for the stock count."""
    search = similarity.CorrelationSearch(model.panel.n_stocks(), threshold)
    return model.panel.common_returns(), search
