"""Queries for factor model fits, model variants and regression diagnostics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from factorloom.config import TEXTBOOK_MODEL, ModelConfig
from factorloom.operators import backtests, diagnostics, estimators, scoring
from factorloom.operators.discoveries import find_significant_alphas
from factorloom.operators.factors import FACTORS
from factorloom.operators.regression import THREE_FACTOR_MODEL
from factorloom.plans import research
from factorloom.queries.market import MarketSource, Market
from factorloom.sources.store import Store

ROLLING_WINDOW_DAYS = 60


def regression_sample(spark: SparkSession, data: MarketSource) -> DataFrame:
    """Return the interpolated returns and factors on dates where every series is complete."""
    sample = Market.of(spark, data).model().sample()
    return sample.select("kind", "symbol", "trade_date", "ret", *FACTORS)


def fit_factor_model(spark: SparkSession, data: MarketSource) -> DataFrame:
    """Estimate alpha, the three betas and R-squared for every stock and index."""
    return Store.scratch(spark).write_table(
        "model", Market.of(spark, data).model().fits()
    )


def fit_excess_return_model(spark: SparkSession, data: MarketSource) -> DataFrame:
    """Fit the textbook model on excess stock returns, treating rates as percentages."""
    return Market.of(spark, data).model(TEXTBOOK_MODEL).fits().drop("kind")


def fit_split_adjusted_model(spark: SparkSession, data: MarketSource) -> DataFrame:
    """Fit the model after correcting unadjusted splits in stock prices, and hence the factors."""
    config = ModelConfig(repair_splits=True)
    return Market.of(spark, data).model(config).fits()


def fit_per_stock_sample(spark: SparkSession, data: MarketSource) -> DataFrame:
    """Fit each symbol on its own dates, so new listings and incomplete histories are included."""
    return Market.of(spark, data).model().own_date_fits()


def fit_weekly_model(spark: SparkSession, data: MarketSource) -> DataFrame:
    """Fit the three-factor model on weekly returns."""
    return Market.of(spark, data).model().weekly_fits()


def fit_market_model(spark: SparkSession, data: MarketSource) -> DataFrame:
    """Fit the market-only model and measure the improvement from the size and value factors."""
    return diagnostics.compare_with_market_model(
        Market.of(spark, data).model().candidate_sample()
    )


def rolling_factor_betas(spark: SparkSession, data: MarketSource) -> DataFrame:
    """Fit each stock over a rolling window of 60 sample dates to track exposure drift."""
    model = Market.of(spark, data).model()
    sample = model.sample(["stock"])
    factors = model.sample_factors()
    fits = THREE_FACTOR_MODEL.fit_rolling(
        sample, ["symbol"], factors, ROLLING_WINDOW_DAYS
    )
    return fits.select(
        "symbol", "trade_date", *THREE_FACTOR_MODEL.coefficients, "rsquared"
    )


def robust_factor_fit(spark: SparkSession, data: MarketSource) -> DataFrame:
    """Fit a Huber regression per series to limit the influence of outlier days on alpha."""
    model = Market.of(spark, data).model()
    return estimators.fit_huber_regressions(
        model.candidate_sample(), model.factor_matrix()
    )


def regression_residuals(spark: SparkSession, data: MarketSource) -> DataFrame:
    """Return the daily return, fitted value and residual for each fitted series."""
    fitted_df = _get_fitted_rows(spark, data)
    return fitted_df.select("kind", "symbol", "trade_date", "ret", "fitted", "residual")


def coefficient_significance(spark: SparkSession, data: MarketSource) -> DataFrame:
    """Compute the standard error and t-statistic of every alpha and beta."""
    return diagnostics.coefficient_significance(_get_fitted_rows(spark, data))


def alpha_false_discoveries(spark: SparkSession, data: MarketSource) -> DataFrame:
    """Identify significant textbook alphas, correcting for multiple testing across all stocks."""
    sample = Market.of(spark, data).model(TEXTBOOK_MODEL).candidate_sample()
    return find_significant_alphas(
        diagnostics.standard_errors(diagnostics.with_fit_results(sample))
    )


def book_value_event_study(spark: SparkSession, data: MarketSource) -> DataFrame:
    """Compute each stock's abnormal return around changes in its reported book value."""
    market = Market.of(spark, data)
    return research.book_value_event_study(market.model(), market.landing)


def bootstrap_alpha_errors(spark: SparkSession, data: MarketSource) -> DataFrame:
    """Estimate each alpha's uncertainty by bootstrapping dates, without assuming normal errors."""
    model = Market.of(spark, data).model()
    return estimators.bootstrap_alphas(model.candidate_sample(), model.factor_matrix())


def shrink_alphas(spark: SparkSession, data: MarketSource) -> DataFrame:
    """Shrink noisy alpha estimates towards their sector mean."""
    return research.shrunk_alphas(Market.of(spark, data).model())


def residual_diagnostics(spark: SparkSession, data: MarketSource) -> DataFrame:
    """Summarize each fit's residuals: magnitude, autocorrelation, skewness and outlier days."""
    residual_stats = diagnostics.residual_checks(_get_fitted_rows(spark, data))
    return residual_stats.drop(*THREE_FACTOR_MODEL.coefficients)


def return_attribution(spark: SparkSession, data: MarketSource) -> DataFrame:
    """Decompose each series' monthly return into alpha, the three factors and a residual."""
    return diagnostics.monthly_attribution(_get_fitted_rows(spark, data))


def sector_model_summary(spark: SparkSession, data: MarketSource) -> DataFrame:
    """Summarize alpha, betas and fit by sector and value style, with subtotals and a grand total."""
    model = Market.of(spark, data).model()
    stocks = model.with_stock_details(model.fits(stocks_only=True))
    value_buckets = model.ranked.select("symbol", "value_bucket")
    return scoring.style_summary(stocks.join(value_buckets, "symbol", "left"))


def factor_risk_premia(spark: SparkSession, data: MarketSource) -> DataFrame:
    """Estimate each factor's risk premium from daily cross-sectional regressions."""
    sample = Market.of(spark, data).model().candidate_sample(stocks_only=True)
    return diagnostics.estimate_risk_premia(diagnostics.with_fit_results(sample))


def joint_alpha_test(spark: SparkSession, data: MarketSource) -> DataFrame:
    """Test the null hypothesis that the alphas of 25 size and value portfolios are jointly zero."""
    return research.joint_alpha_test(Market.of(spark, data).model(TEXTBOOK_MODEL))


def statistical_factors(spark: SparkSession, data: MarketSource) -> DataFrame:
    """Extract the top three principal components of stock returns, without using fundamentals."""
    model = Market.of(spark, data).model()
    return estimators.principal_components(
        model.sample(["stock"]), model.sample_dates()
    )


def alpha_persistence(spark: SparkSession, data: MarketSource) -> DataFrame:
    """Measure whether high alphas in the first half of the sample persist in the second half."""
    model = Market.of(spark, data).model()
    sample = model.without_excluded(model.sample(["stock"]))
    return backtests.alpha_persistence(sample, model.sample_positions())


def predict_holdout_returns(spark: SparkSession, data: MarketSource) -> DataFrame:
    """Fit each stock on the first 80% of dates and measure prediction error on the holdout set."""
    model = Market.of(spark, data).model()
    return backtests.holdout_errors(model.sample(["stock"]), model.sample_positions())


def forecast_monthly_returns(spark: SparkSession, data: MarketSource) -> DataFrame:
    """Forecast monthly stock returns from size, value and the previous month's return."""
    market = Market.of(spark, data)
    return research.monthly_forecasts(market.price_log(), market.landing)


def _get_fitted_rows(spark: SparkSession, data: MarketSource) -> DataFrame:
    return diagnostics.with_fit_results(
        Market.of(spark, data).model().candidate_sample()
    )
