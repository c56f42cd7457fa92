"""Out-of-sample backtests that fit on earlier dates and evaluate on later ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factorloom.config import SelectionConfig
from factorloom.functions.numeric import NOISE_TOLERANCE
from factorloom.operators.calendar import Calendar
from factorloom.operators.diagnostics import with_fit_results
from factorloom.operators.joins import LookupTable
from factorloom.operators.ranking import with_exact_rank, top_k
from factorloom.operators.regression import THREE_FACTOR_MODEL, LinearModel
from factorloom.operators.scoring import shortlist_order, score
from factorloom.operators.timeseries import latest_value
from factorloom.session import materialize

BOOK_TO_MARKET_LIMIT = 5
LOOK_BACK_MONTHS = 6

_FORECAST_MODEL = LinearModel(
    "actual_return",
    {"last_return": "on_last_return", "log_cap": "on_size", "cheapness": "on_value"},
    "baseline",
)


def alpha_persistence(sample: DataFrame, positions: range) -> DataFrame:
    """Compare alpha across the two halves of `positions`, by decile of first-half alpha."""
    is_first_half = F.col("position") < positions.start + len(positions) // 2
    alphas = (
        THREE_FACTOR_MODEL.fit(
            sample.withColumn("is_first", is_first_half), ["symbol", "is_first"]
        )
        .groupBy("symbol")
        .agg(
            F.expr("max(if(is_first, alpha, NULL)) AS first_alpha"),
            F.expr("max(if(is_first, NULL, alpha)) AS second_alpha"),
        )
    )
    ranked = with_exact_rank(
        materialize(alphas.dropna()), [], ["first_alpha", "symbol"]
    )
    return ranked.groupBy(
        F.expr("int(10 * (rank - 1) DIV group_size + 1)").alias("decile")
    ).agg(
        F.expr("count(*) AS n_stocks"),
        F.expr("avg(first_alpha) AS mean_alpha_first"),
        F.expr("avg(second_alpha) AS mean_alpha_second"),
        F.expr(f"count_if(second_alpha > {NOISE_TOLERANCE}) AS n_positive_second"),
    )


def holdout_errors(
    sample: DataFrame, positions: range, train_percent: int = 80
) -> DataFrame:
    """Compute per-stock prediction errors, training on earlier `positions` and testing on the rest.

    ``skill`` is the relative reduction in squared error compared with predicting the training mean.
    """
    train_condition = (
        f"position < {positions.start + len(positions) * train_percent // 100}"
    )
    test_filter = f"FILTER (WHERE solvable AND NOT {train_condition})"
    errors = (
        with_fit_results(sample, train_condition)
        .groupBy("symbol")
        .agg(
            F.expr("max(n_obs) AS n_train"),
            F.expr(f"count(*) {test_filter} AS n_test"),
            F.expr(f"avg(residual) {test_filter} AS mean_error"),
            F.expr(f"sqrt(avg(residual * residual) {test_filter}) AS rmse"),
            F.expr(
                f"sqrt(avg(pow(ret - sum_ret / n_obs, 2)) {test_filter}) AS rmse_baseline"
            ),
        )
    )
    skill = f"CASE WHEN rmse_baseline >= {NOISE_TOLERANCE} THEN 1 - pow(rmse / rmse_baseline, 2) END AS skill"
    return errors.filter("n_test > 0").selectExpr("*", skill)


def monthly_candidates(
    observations: DataFrame,
    months: Calendar,
    config: SelectionConfig,
    look_back: int = LOOK_BACK_MONTHS,
    min_observations: int = 100,
) -> DataFrame:
    """Score stocks for each month using a model fitted on the preceding `look_back` months.

    Returns are aggregated into moments once per stock and month, then pooled for each window.
    """
    test_months = months.as_array()
    monthly_moments = THREE_FACTOR_MODEL.moments(
        observations.withColumn("seen_in", F.trunc("trade_date", "month")),
        ["symbol", "seen_in"],
    )
    next_months = F.array(
        *[F.add_months("seen_in", offset + 1) for offset in range(look_back)]
    )
    exploded = monthly_moments.withColumn(
        "month_start", F.explode(F.array_intersect(next_months, test_months))
    )
    pooled = THREE_FACTOR_MODEL.pool(exploded, ["symbol", "month_start"])
    fits = THREE_FACTOR_MODEL.solve(pooled.filter(F.col("n_obs") >= min_observations))
    candidates = materialize(fits.select("month_start", "symbol", "alpha", "rsquared"))
    return score(candidates, config, by=["month_start"])


def month_price_columns() -> dict[str, Column]:
    """Return columns for a history's last close before ``month_start`` and as of month end."""
    return {
        "first_price": latest_value(before=F.col("month_start")),
        "last_price": latest_value(before=F.add_months("month_start", 1)),
    }


def walk_forward(
    scored: DataFrame, histories: DataFrame, config: SelectionConfig
) -> DataFrame:
    """Select the top `monthly_candidates` for each month and compute their realized returns."""
    picks = LookupTable.of(
        top_k(scored, config.n_picks, shortlist_order("symbol"), by=["month_start"])
    )
    entry_price, exit_price = month_price_columns().values()
    holdings = histories.join(picks.join_side(), "symbol").select(
        "month_start",
        "pick_no",
        "symbol",
        "alpha",
        (exit_price / entry_price - 1).alias("held_return"),
    )
    return holdings.selectExpr(
        "*", "avg(held_return) OVER (PARTITION BY month_start) AS month_return"
    )


def monthly_returns(closes: DataFrame) -> DataFrame:
    """Compute ``actual_return`` and the prior month's ``last_return`` per symbol and month.

    Months without a prior-month return are dropped.
    """
    month_ends = closes.groupBy(
        "symbol", F.trunc("trade_date", "month").alias("closed_in")
    ).agg(F.max_by("close_price", "trade_date").alias("price"))
    window = "OVER (PARTITION BY symbol ORDER BY closed_in)"

    def adjacent_price_sql(window_func: str, month_offset: int) -> str:
        is_adjacent = (
            f"{window_func}(closed_in) {window} = add_months(closed_in, {month_offset})"
        )
        return f"if({is_adjacent}, {window_func}(price) {window}, NULL)"

    returns = month_ends.selectExpr(
        "symbol",
        "add_months(closed_in, 1) AS month_start",
        f"price / {adjacent_price_sql('lag', -1)} - 1 AS last_return",
        f"{adjacent_price_sql('lead', 1)} / price - 1 AS actual_return",
    )
    return returns.filter("last_return IS NOT NULL")


def monthly_forecasts(returns: DataFrame, eligible: DataFrame) -> DataFrame:
    """Forecast each stock's monthly return from its previous return, size and book-to-market.

    Each month has its own model, fitted on all stocks over all earlier months (expanding window).
    `returns` is the output of `monthly_returns`, and `eligible` holds the fundamentals by
    ``as_of``. Both inputs are read twice.
    """
    months = Calendar.of(returns, "month_start")
    snapshot_dates = months.snapshots_in_force(
        Calendar.of(eligible, "as_of"), "month_start"
    )
    limit = BOOK_TO_MARKET_LIMIT
    features = materialize(
        returns.join(snapshot_dates, "month_start")
        .join(eligible, ["as_of", "symbol"])
        .selectExpr(
            *returns.columns,
            "ln(market_cap) AS log_cap",
            f"greatest(least(book_to_market, {limit}), -{limit}) AS cheapness",
        )
    )
    later_months = F.filter(
        months.as_array(), lambda month: month > F.col("month_start")
    )
    monthly_moments = _FORECAST_MODEL.moments(features, ["month_start"])
    exploded = monthly_moments.withColumn("month_start", F.explode(later_months))
    fits = _FORECAST_MODEL.solve(
        _FORECAST_MODEL.pool(exploded, ["month_start"])
    ).filter("solvable")
    monthly_coefficients = F.broadcast(
        fits.select("month_start", *_FORECAST_MODEL.coefficients)
    )
    return features.join(monthly_coefficients, "month_start").select(
        "month_start",
        "symbol",
        _FORECAST_MODEL.prediction().alias("predicted_return"),
        "actual_return",
    )
