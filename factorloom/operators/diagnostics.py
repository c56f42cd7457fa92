"""Residual diagnostics for the per-series regressions.

Most functions take ``fitted_df``: the sample with each series' fit results, ``fitted`` and
``residual`` added. It stays partitioned by symbol, so the reports do not shuffle the sample
again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorloom.functions.numeric import NOISE_TOLERANCE, annualize_volatility, t_value
from factorloom.operators.panel import SERIES_KEY
from factorloom.operators.regression import BETAS, THREE_FACTOR_MODEL, LinearModel

OUTLIER_STD_THRESHOLD = 3

_N_TERMS = len(THREE_FACTOR_MODEL.coefficients)
_MARKET_MODEL = LinearModel("ret", {"mkt_rf": "beta"})
_CROSS_SECTIONAL_MODEL = LinearModel(
    "ret", dict(zip(BETAS, ("market", "smb", "hml"))), "intercept"
)


def with_fit_results(sample: DataFrame, train_condition: str = "true") -> DataFrame:
    """Fit each series on the rows matching `train_condition` and add the results to all its rows."""
    with_coefficients = THREE_FACTOR_MODEL.fit_alongside(
        sample, SERIES_KEY, train_condition
    )
    fitted_df = with_coefficients.withColumn("fitted", THREE_FACTOR_MODEL.prediction())
    return fitted_df.selectExpr("*", "ret - fitted AS residual")


def standard_errors(fitted_df: DataFrame) -> DataFrame:
    """Return each series' fit, with each coefficient's OLS standard error as ``<name>_error``."""
    residual_variance = F.expr(
        f"try_divide(sum(residual * residual), count(*) - {_N_TERMS})"
    )
    error_cols = [
        F.sqrt(residual_variance * F.first(scale)).alias(f"{term}_error")
        for term, scale in THREE_FACTOR_MODEL.error_scales().items()
    ]
    fit_cols = [
        F.first(name).alias(name)
        for name in (*THREE_FACTOR_MODEL.coefficients, "rsquared", "n_obs")
    ]
    return fitted_df.groupBy("kind", "symbol").agg(*fit_cols, *error_cols)


def coefficient_significance(fitted_df: DataFrame) -> DataFrame:
    """Return the estimate, standard error and t-value for each series and ``term``."""
    stack_args = ", ".join(
        f"'{term}', {term}, {term}_error" for term in THREE_FACTOR_MODEL.coefficients
    )
    estimates = standard_errors(fitted_df).selectExpr(
        "kind",
        "symbol",
        f"stack({_N_TERMS}, {stack_args}) AS (term, estimate, std_error)",
    )
    return estimates.withColumn(
        "t_value", t_value(F.col("estimate"), F.col("std_error"))
    )


def residual_checks(fitted_df: DataFrame) -> DataFrame:
    """Return each fit's coefficients and residual volatility, autocorrelation, skew and outlier count."""
    ordered_window = f"PARTITION BY {', '.join(SERIES_KEY)} ORDER BY position"
    full_window = (
        f"{ordered_window} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    )
    residuals = fitted_df.selectExpr(
        *SERIES_KEY,
        *THREE_FACTOR_MODEL.coefficients,
        "residual",
        f"residual - lag(residual) OVER ({ordered_window}) AS step",
        f"sqrt(try_divide(sum(residual * residual) OVER ({full_window}), n_obs - {_N_TERMS})) AS s",
    )
    sums = residuals.groupBy("kind", "symbol").agg(
        *[
            F.first(name).alias(name)
            for name in (*THREE_FACTOR_MODEL.coefficients, "s")
        ],
        F.expr("count(residual) AS n"),
        F.expr("sum(residual * residual) AS squares"),
        F.expr("sum(residual * residual * residual) AS cubes"),
        F.expr("sum(step * step) AS steps"),
        F.expr(f"count_if(abs(residual) > {OUTLIER_STD_THRESHOLD} * s) AS n_extreme"),
    )
    has_variance = F.col("s") >= NOISE_TOLERANCE
    return sums.filter(F.col("n") > _N_TERMS).select(
        "kind",
        "symbol",
        *THREE_FACTOR_MODEL.coefficients,
        F.when(has_variance, annualize_volatility(F.col("s")))
        .otherwise(0.0)
        .alias("specific_volatility"),
        F.when(has_variance, F.expr("steps / squares")).alias("durbin_watson"),
        F.when(has_variance, F.expr("cubes / n / pow(squares / n, 1.5)")).alias(
            "residual_skew"
        ),
        F.when(has_variance, F.col("n_extreme")).otherwise(0).alias("n_extreme"),
    )


def monthly_attribution(fitted_df: DataFrame) -> DataFrame:
    """Decompose each fitted series' summed monthly return into alpha, factor and residual parts."""
    month_start = F.trunc("trade_date", "month").alias("month_start")
    monthly_totals = fitted_df.groupBy("kind", "symbol", month_start).agg(
        F.expr("count(*) AS n_days"),
        F.expr("sum(ret) AS total_return"),
        F.expr("sum(alpha) AS from_alpha"),
        F.expr("sum(beta_market * mkt_rf) AS from_market"),
        F.expr("sum(beta_smb * smb) AS from_smb"),
        F.expr("sum(beta_hml * hml) AS from_hml"),
        F.expr("sum(residual) AS unexplained"),
    )
    return monthly_totals.filter("from_alpha IS NOT NULL")


def estimate_risk_premia(fitted_df: DataFrame) -> DataFrame:
    """Estimate mean daily risk premia by regressing each day's returns on the betas (Fama-MacBeth)."""
    daily_fits = _CROSS_SECTIONAL_MODEL.fit(
        fitted_df.select("trade_date", "ret", *BETAS), ["trade_date"]
    )
    daily_premia = daily_fits.unpivot(
        "trade_date", _CROSS_SECTIONAL_MODEL.coefficients, "term", "reward"
    )
    premia = daily_premia.groupBy("term").agg(
        F.expr("count(reward) AS n_dates"),
        F.expr("avg(reward) AS premium"),
        F.expr("try_divide(stddev_samp(reward), sqrt(count(reward))) AS std_error"),
    )
    t_statistic = t_value(F.col("premium"), F.col("std_error"))
    return premia.filter("n_dates > 0").withColumn("t_value", t_statistic)


def compare_with_market_model(sample: DataFrame) -> DataFrame:
    """Return each series' market-model fit and the F-value for adding the size and value factors.

    Both models are solved from the same moments, so the sample is aggregated once.
    """
    moments = THREE_FACTOR_MODEL.moments(sample, SERIES_KEY)
    full_fit = THREE_FACTOR_MODEL.solve(moments).selectExpr(
        *moments.columns, "rsquared AS rsquared_full"
    )
    n_added = len(THREE_FACTOR_MODEL.slopes) - len(_MARKET_MODEL.slopes)
    numerator = f"(rsquared_full - rsquared_market) / {n_added}"
    denominator = f"(1 - rsquared_full) / (n_obs - {_N_TERMS})"
    return (
        _MARKET_MODEL.solve(full_fit)
        .selectExpr(
            "*",
            "if(rsquared > rsquared_full, rsquared_full, rsquared) AS rsquared_market",
        )
        .selectExpr(
            "kind",
            "symbol",
            "alpha",
            "beta",
            "rsquared_market",
            "rsquared_full",
            f"""CASE WHEN n_obs > {_N_TERMS} AND 1 - rsquared_full >= {NOISE_TOLERANCE}
                     THEN ({numerator}) / ({denominator}) END AS f_value""",
        )
    )
