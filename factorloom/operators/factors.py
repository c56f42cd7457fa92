"""The market, size (small minus big) and value (high minus low) factors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factorloom.config import TRADING_DAYS_PER_YEAR
from factorloom.operators.calendar import Calendar
from factorloom.operators.joins import LookupTable
from factorloom.operators.portfolios import PORTFOLIOS
from factorloom.operators.timeseries import interpolate

FACTORS = ("mkt_rf", "smb", "hml")

_SPREAD_EXPRS = (
    "(sg + sn + sv) / 3 - (bg + bn + bv) / 3 AS smb",
    "(sv + bv) / 2 - (sg + bg) / 2 AS hml",
)


def portfolio_spreads(returns: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Pivot the six portfolios' returns to one row per date, with any `extra_aggs`, SMB and HML.

    In `returns`, ``symbol`` holds the portfolio name. A factor is null if any of its inputs is null.
    """
    pivoted = returns.groupBy("trade_date").agg(
        *_pivot_columns("ret", PORTFOLIOS), *extra_aggs
    )
    return pivoted.selectExpr("*", *_SPREAD_EXPRS)


def derive_factors(returns: DataFrame, rates: DataFrame) -> DataFrame:
    """Compute ``rf`` and the three factors for each date with a return or rate, without filling gaps.

    `returns` holds the market and portfolio series; `rates` has ``trade_date`` and ``rf``.
    """
    series = returns.select("symbol", "trade_date", "ret").unionByName(
        rates.selectExpr("'rf' AS symbol", "trade_date", "rf AS ret")
    )
    spreads = portfolio_spreads(series, *_pivot_columns("ret", ("market", "rf")))
    return spreads.selectExpr("trade_date", "rf", "market - rf AS mkt_rf", "smb", "hml")


def interpolate_factors(factors: DataFrame, calendar: Calendar) -> DataFrame:
    """Interpolate ``rf`` and each factor independently, then drop dates where any is still null."""
    value_cols = ("rf", *FACTORS)
    series = factors.unpivot("trade_date", list(value_cols), "symbol", "value")
    filled = interpolate(series, ["symbol"], "value", calendar)
    complete = (
        filled.groupBy("position").agg(*_pivot_columns("value", value_cols)).dropna()
    )
    return complete.join(calendar.positions(), "position")


def rebalanced_factors(
    returns: DataFrame, assignments: DataFrame, as_of_by_date: DataFrame
) -> DataFrame:
    """Compute SMB and HML from the point-in-time cap-weighted portfolios formed before each date.

    Args:
        returns: Stock returns by ``symbol`` and ``trade_date``.
        assignments: Portfolio assignments by ``as_of`` and ``symbol``.
        as_of_by_date: The ``as_of`` in effect on each ``trade_date``.
    """
    memberships = (
        assignments.dropna(subset="portfolio")
        .groupBy("symbol")
        .agg(
            F.expr(
                "collect_list(struct(as_of, struct(portfolio, market_cap))) AS entries"
            )
        )
        .selectExpr("symbol", "map_from_entries(entries) AS memberships")
    )
    # Joining one membership row per symbol keeps the returns partitioned by symbol.
    member_returns = (
        returns.dropna(subset="ret")
        .join(as_of_by_date.dropna(), "trade_date")
        .join(LookupTable.of(memberships).join_side(), "symbol", "left")
        .selectExpr(
            "trade_date", "as_of", "ret", "try_element_at(memberships, as_of) AS member"
        )
    )
    portfolio_returns = member_returns.groupBy(
        "trade_date", "as_of", F.col("member.portfolio").alias("symbol")
    ).agg(
        F.expr("sum(ret * member.market_cap) / sum(member.market_cap) AS ret"),
        F.expr("count(member) AS n_stocks"),
    )
    extra_aggs = [F.expr("max(as_of) AS as_of"), F.expr("sum(n_stocks) AS n_stocks")]
    return portfolio_spreads(portfolio_returns, *extra_aggs).select(
        "trade_date", "as_of", "n_stocks", "smb", "hml"
    )


def factor_statistics(factors: DataFrame) -> DataFrame:
    """Compute annualized mean, annualized covariance and correlation for each ordered factor pair."""

    def pair_stats_sql(a: str, b: str) -> str:
        first, second = sorted((a, b))
        covariance = f"covar_samp({first}, {second})"
        both_vary = f"min({a}) < max({a}) AND min({b}) < max({b})"
        stddev_product = (
            f"sqrt(covar_samp({first}, {first}) * covar_samp({second}, {second}))"
        )
        return f"""struct(
            '{a}' AS factor_a,
            '{b}' AS factor_b,
            count(*) AS n_dates,
            {TRADING_DAYS_PER_YEAR} * avg({a}) AS annual_mean_a,
            {TRADING_DAYS_PER_YEAR} * {covariance} AS annual_covariance,
            if({both_vary}, try_divide({covariance}, {stddev_product}), NULL) AS correlation)"""

    pair_exprs = ", ".join(pair_stats_sql(a, b) for a in FACTORS for b in FACTORS)
    return factors.selectExpr(f"array({pair_exprs}) AS pairs").selectExpr(
        "inline(pairs)"
    )


def _pivot_columns(value_col: str, symbols: tuple[str, ...]) -> list[Column]:
    """Build conditional aggregates that pivot on ``symbol`` in one shuffle; `pivot` needs two."""
    return [
        F.expr(f"max(if(symbol = '{name}', {value_col}, NULL)) AS {name}")
        for name in symbols
    ]
