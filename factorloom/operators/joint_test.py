"""Gibbons-Ross-Shanken (GRS) test of whether the alphas of a portfolio grid are jointly zero."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorloom.operators.factors import FACTORS
from factorloom.operators.joins import LookupTable
from factorloom.operators.ranking import with_exact_rank
from factorloom.operators.regression import THREE_FACTOR_MODEL
from factorloom.session import collect_small, materialize

N_QUINTILES = 5
GRID_CELL_KEY = ("size_quintile", "value_quintile")

# The residual covariance matrix is treated as singular if any eigenvalue is below this threshold.
MIN_RESIDUAL_VARIANCE = 1e-14


def assign_quintiles(stocks: DataFrame) -> DataFrame:
    """Assign each ``symbol`` to independent ``market_cap`` and ``book_to_market`` quintiles."""
    df = stocks.select("symbol", "market_cap", "book_to_market")
    for quintile_col, sort_col in zip(
        GRID_CELL_KEY, ("market_cap", "book_to_market"), strict=True
    ):
        quintile_expr = (
            f"int({N_QUINTILES} * (rank - 1) DIV group_size) + 1 AS {quintile_col}"
        )
        df = with_exact_rank(df, [], [sort_col, "symbol"]).selectExpr(
            *df.columns, quintile_expr
        )
    return df


def joint_alpha_test(
    sample: DataFrame, grid: DataFrame, factors: np.ndarray
) -> DataFrame:
    """Fit each grid cell's cap-weighted returns and add the GRS statistic to every row as ``joint_f``.

    Stocks are aggregated to one return per cell and date before anything is collected to the driver.
    """
    returns = (
        sample.join(LookupTable.of(grid).join_side(), "symbol")
        .groupBy(*GRID_CELL_KEY, "position", *FACTORS)
        .agg(
            F.expr("sum(ret * market_cap) / sum(market_cap) ret"),
            F.expr("count(*) AS n_stocks"),
        )
    )
    fitted_df = THREE_FACTOR_MODEL.fit_alongside(returns, GRID_CELL_KEY)
    columns = [*GRID_CELL_KEY, "n_stocks", *THREE_FACTOR_MODEL.coefficients, "rsquared"]
    residual = (F.col("ret") - THREE_FACTOR_MODEL.prediction()).alias("residual")
    ordered_residuals = F.sort_array(F.collect_list(F.struct("position", residual)))[
        "residual"
    ]
    cells = materialize(
        fitted_df.groupBy(*columns).agg(ordered_residuals.alias("residuals"))
    )
    cell_fits = collect_small(cells.select("alpha", "residuals"))
    statistic = None
    if cell_fits.num_rows and not cell_fits["alpha"].null_count:
        residuals = np.vstack(cell_fits["residuals"].to_numpy())
        statistic = joint_f(cell_fits["alpha"].to_numpy(), residuals, factors)
    return cells.select(*columns, F.lit(statistic).cast("double").alias("joint_f"))


def joint_f(
    alphas: np.ndarray, residuals: np.ndarray, factors: np.ndarray
) -> float | None:
    """Return the Gibbons, Ross and Shanken (1989) F statistic, or None if undefined for the sample."""
    (n_cells, n_dates), n_factors = residuals.shape, factors.shape[1]
    covariance = np.atleast_2d(np.cov(residuals, bias=True))
    if (
        n_dates <= n_cells + n_factors
        or np.linalg.eigvalsh(covariance)[0] < MIN_RESIDUAL_VARIANCE
    ):
        return None
    means = factors.mean(axis=0)
    squared_sharpe = means @ np.linalg.solve(np.cov(factors.T, bias=True), means)
    mispricing = alphas @ np.linalg.solve(covariance, alphas)
    return float(
        (n_dates - n_cells - n_factors) / n_cells * mispricing / (1 + squared_sharpe)
    )
