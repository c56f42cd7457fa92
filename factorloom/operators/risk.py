"""Risk analytics: return quantiles, account risk, value at risk and minimum-variance portfolios."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factorloom.functions.numeric import double_sql, weighted_sum_sql
from factorloom.operators.joins import LookupTable, salted_join, with_group_aggregates
from factorloom.operators.portfolios import QUANTILE_ACCURACY
from factorloom.operators.regression import BETAS, THREE_FACTOR_MODEL
from factorloom.operators.timeseries import num_partitions_for_rows
from factorloom.session import materialize, write_with_metrics

# Stocks below this specific volatility have stale prices and would dominate the portfolio weights.
MIN_SPECIFIC_VOLATILITY = 0.01
RETURN_PERCENTILES = (1, 5, 50, 95, 99)
MAX_NEWTON_STEPS = 200
POSITIONS_PER_BLOCK = 256

# Number of returns in an array that take up as much space as one long-format row.
RETURNS_PER_ROW = 8


def estimate_return_quantiles(returns_df: DataFrame) -> DataFrame:
    """Estimate tail percentiles and the median of ``ret`` per sector and month with mergeable sketches."""
    probabilities = [percentile / 100 for percentile in RETURN_PERCENTILES]
    quantiles_df = (
        returns_df.filter("ret IS NOT NULL")
        .groupBy("sector", F.trunc("trade_date", "month").alias("month_start"))
        .agg(
            F.count("*").alias("n_returns"),
            F.percentile_approx("ret", probabilities, QUANTILE_ACCURACY).alias("found"),
        )
    )
    quantile_exprs = [
        f"found[{i}] AS p{percentile:02d}"
        for i, percentile in enumerate(RETURN_PERCENTILES)
    ]
    return quantiles_df.selectExpr(
        "sector", "month_start", "n_returns", *quantile_exprs
    )


def account_risk(
    positions_df: DataFrame, stocks_df: DataFrame, covariance: np.ndarray
) -> DataFrame:
    """Compute each account's value-weighted alpha and betas, and its factor and specific variance.

    Args:
        positions_df: ``shares`` by ``account_id`` and ``symbol``.
        stocks_df: Coefficients, ``specific_volatility`` and ``current_price`` by ``symbol``.
        covariance: Annualized factor covariance matrix.
    """
    stock_lookup = LookupTable.of(stocks_df)
    if stock_lookup.is_small():
        priced_df = positions_df.join(stock_lookup.join_side(), "symbol")
    else:
        # Most stocks have few holders, so salting every key would replicate a stock row for
        # nearly every position.
        materialized_df, metrics = write_with_metrics(
            positions_df, materialize, n_rows="count(*)"
        )
        num_partitions = num_partitions_for_rows(
            materialized_df.sparkSession, metrics["n_rows"]
        )
        priced_df = salted_join(
            materialized_df, stock_lookup.rows, ["symbol"], "account_id", num_partitions
        )
    exposures_df = (
        priced_df.selectExpr("*", "shares * current_price AS worth")
        .groupBy("account_id")
        .agg(
            F.expr("count(*) AS n_positions"),
            F.expr("sum(worth) AS market_value"),
            *[
                F.expr(f"sum(worth * {c}) / sum(worth) AS {c}")
                for c in THREE_FACTOR_MODEL.coefficients
            ],
            F.expr(
                "sum(pow(worth * specific_volatility, 2)) / pow(sum(worth), 2) AS specific"
            ),
        )
    )
    factor_variance = " + ".join(
        f"{beta} * {weighted_sum_sql(row, BETAS)}"
        for beta, row in zip(BETAS, covariance)
    )
    return exposures_df.selectExpr(
        "* EXCEPT (specific)",
        f"{factor_variance} AS factor_variance",
        "specific AS specific_variance",
        f"sqrt({factor_variance} + specific) AS volatility",
    )


def value_at_risk(
    positions_df: DataFrame, stocks_df: DataFrame, return_period: int = 20
) -> DataFrame:
    """Compute each account's historical value at risk (VaR), expected shortfall and worst loss.

    Returns are shuffled as one array per position and summed in blocks, so an account may hold any
    number of stocks.

    Args:
        positions_df: ``shares`` by ``account_id`` and ``symbol``.
        stocks_df: ``current_price`` and a ``values`` array of returns, aligned on common dates.
        return_period: The tail is the worst one in this many days, so 20 gives 95% VaR.
    """
    materialized_df = materialize(positions_df)
    with_counts_df = with_group_aggregates(
        materialized_df, ["account_id"], "symbol", n_held="count(*)"
    )
    block_id = F.expr(f"pmod(xxhash64(symbol), ceil(n_held / {POSITIONS_PER_BLOCK}))")
    tail_losses_sql = f"slice(sort_array(losses, false), 1, int(ceil(size(losses) / {return_period})))"
    vectors_df, metrics = write_with_metrics(
        stocks_df, materialize, n_dates="max(array_size(values))"
    )
    num_returns = materialized_df.count() * (metrics["n_dates"] or 0)
    num_partitions = num_partitions_for_rows(
        materialized_df.sparkSession, num_returns / RETURNS_PER_ROW
    )
    return (
        salted_join(
            with_counts_df, vectors_df, ["symbol"], "account_id", num_partitions
        )
        .withColumns({"worth": F.expr("shares * current_price"), "block": block_id})
        .repartition(num_partitions, "account_id", "block")
        .groupBy("account_id", "n_held", "block")
        .agg(
            F.expr("sum(worth) AS worth"),
            F.expr("count(*) AS n_covered"),
            _weighted_vector_sum("-worth", "values").alias("losses"),
        )
        .groupBy("account_id", "n_held")
        .agg(
            F.expr("sum(worth) AS market_value"),
            F.expr("n_held - sum(n_covered) AS n_uncovered"),
            _weighted_vector_sum("1D", "losses").alias("losses"),
        )
        .selectExpr(
            "account_id", "market_value", "n_uncovered", f"{tail_losses_sql} AS worst"
        )
        .selectExpr(
            "* EXCEPT (worst)",
            "array_min(worst) AS value_at_risk",
            "try_divide(aggregate(worst, 0D, (a, b) -> a + b), size(worst)) AS expected_shortfall",
            "array_max(worst) AS worst_loss",
        )
    )


def minimum_variance_weights(stocks_df: DataFrame, covariance: np.ndarray) -> DataFrame:
    """Compute the long-only minimum-variance portfolio's volatility and each stock's ``weight``.

    At the optimum a weight is proportional to max(0, 1 - g.y) / specific variance, where g is the
    stock's betas times a square root of the covariance matrix, and y is a vector shared by all
    stocks (for the single-factor case see Clarke, de Silva and Thorley, 2011). That y minimizes the
    convex objective

        |y|^2 + sum of max(0, 1 - g.y)^2 / specific variance,

    so Newton's method runs in three dimensions, and each step is one aggregation over `stocks_df`.
    """
    stocks_df = materialize(stocks_df).filter(
        F.col("specific_volatility") >= MIN_SPECIFIC_VOLATILITY
    )
    eigenvalues, eigenvectors = np.linalg.eigh(covariance)
    cov_sqrt = eigenvectors * np.sqrt(eigenvalues.clip(min=0))

    point = _DualPoint.at(np.zeros(len(BETAS)), stocks_df, cov_sqrt)
    for _ in range(MAX_NEWTON_STEPS):
        next_point = point.improve(stocks_df, cov_sqrt)
        if next_point is None:
            return _with_slack(stocks_df, cov_sqrt @ point.y).selectExpr(
                "symbol",
                f"try_divide(greatest(slack, 0D) * precision, {double_sql(point.total)}) AS weight",
                f"pow({double_sql(point.total)}, -0.5) AS portfolio_volatility",
            )
        point = next_point
    raise ArithmeticError(
        f"no minimum-variance portfolio after {MAX_NEWTON_STEPS} steps"
    )


@dataclass(frozen=True)
class _DualPoint:
    """The objective value, Newton step and sum of unnormalized weights at a given y."""

    y: np.ndarray
    value: float
    step: np.ndarray
    promised_gain: float
    total: float

    @classmethod
    def at(
        cls, y: np.ndarray, stocks_df: DataFrame, cov_sqrt: np.ndarray
    ) -> _DualPoint:
        terms = ["1D", "slack", *BETAS]
        product_exprs = [
            f"coalesce(sum({a} * {b} * precision), 0D)" for a in terms for b in terms
        ]
        active_df = _with_slack(stocks_df, cov_sqrt @ y).filter("slack > 0")
        sums = np.reshape(
            active_df.selectExpr(*product_exprs).collect(), (len(terms), len(terms))
        )
        gradient = y - cov_sqrt.T @ sums[1, 2:]
        step = -np.linalg.solve(
            np.eye(len(y)) + cov_sqrt.T @ sums[2:, 2:] @ cov_sqrt, gradient
        )
        return cls(y, y @ y + sums[1, 1], step, -gradient @ step, sums[0, 1])

    def improve(self, stocks_df: DataFrame, cov_sqrt: np.ndarray) -> _DualPoint | None:
        """Return the next point by backtracking line search, or None if only rounding error remains."""
        step_size = 1.0
        while step_size * self.promised_gain > 1e-14 * self.value:
            candidate = self.at(self.y + step_size * self.step, stocks_df, cov_sqrt)
            if candidate.value < self.value - 1e-4 * step_size * self.promised_gain:
                return candidate
            step_size /= 2
        return None


def _weighted_vector_sum(weight_sql: str, vector_sql: str) -> Column:
    """Return an aggregate expression for the element-wise weighted sum of a group's vectors."""
    terms_sql = f"collect_list(struct({weight_sql} AS weight, {vector_sql} AS vector))"
    merge_sql = "(total, term) -> zip_with(total, term.vector, (a, b) -> nvl(a, 0D) + term.weight * b)"
    return F.expr(
        f"aggregate({terms_sql}, CAST(array() AS array<double>), {merge_sql})"
    )


def _with_slack(stocks_df: DataFrame, beta_penalties: np.ndarray) -> DataFrame:
    return stocks_df.selectExpr(
        "*",
        f"1 - {weighted_sum_sql(beta_penalties, BETAS)} AS slack",
        "pow(specific_volatility, -2) AS precision",
    )
