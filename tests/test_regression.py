import numpy as np
import pytest

from factorloom.operators import backtests, diagnostics
from factorloom.operators.regression import THREE_FACTOR_MODEL, LinearModel
from tests.helpers import (
    make_df,
    fit_least_squares,
    make_sample_df,
    collect_tuples,
    add_intercept,
)

RNG = np.random.default_rng(0)
FACTORS = RNG.normal(0, 0.01, (50, 3))
RETURNS = RNG.normal(1, 0.5, (6, 3)) @ FACTORS.T + RNG.normal(0.001, 0.01, (6, 50))
FIT_COLUMNS = (*THREE_FACTOR_MODEL.coefficients, "rsquared")


def expected_fit(y, x):
    coefficients = fit_least_squares(y, x)
    rsquared = 1 - np.var(y - add_intercept(x) @ coefficients) / np.var(y)
    return pytest.approx((*coefficients, rsquared), rel=1e-9, abs=1e-12)


def fit_single_series(spark, y, x):
    return collect_tuples(
        THREE_FACTOR_MODEL.fit(make_sample_df(spark, [y], x), ["symbol"]),
        *FIT_COLUMNS,
        "n_obs",
    )[0]


def test_fits_match_numpy(spark, many_partitions):
    fits_df = THREE_FACTOR_MODEL.fit(
        make_sample_df(spark, RETURNS, FACTORS).repartition(5), ["symbol"]
    )
    actual = [row[1:] for row in collect_tuples(fits_df, "symbol", *FIT_COLUMNS)]
    assert actual == [expected_fit(y, FACTORS) for y in RETURNS]


@pytest.mark.parametrize("n_predictors", [1, 2, 4])
def test_fit_supports_varying_predictor_counts(spark, n_predictors):
    data = np.random.default_rng(1).normal(3, 1, (30, n_predictors + 1))
    model = LinearModel("y", {f"x{i}": f"b{i}" for i in range(n_predictors)})
    df = make_df(
        spark, ", ".join(f"{name} double" for name in ["y", *model.predictors]), data
    )
    assert collect_tuples(model.fit(df, []))[0][:-1] == expected_fit(
        data[:, 0], data[:, 1:]
    )


def test_fit_is_numerically_stable_with_nearly_collinear_factors(spark):
    x = FACTORS[:, :1] + 0.002 * FACTORS
    actual = fit_single_series(spark, RETURNS[0], x)[:4]
    assert actual == pytest.approx(fit_least_squares(RETURNS[0], x), rel=1e-8)


def test_fit_excludes_rows_with_nulls(spark):
    y = RETURNS[0].astype(object)
    x = FACTORS.astype(object)
    y[0], x[1, 2] = None, None
    *fit, n_obs = fit_single_series(spark, y, x)
    assert (tuple(fit), n_obs) == (expected_fit(RETURNS[0, 2:], FACTORS[2:]), 48)


def test_constant_return_yields_alpha_with_zero_betas(spark):
    assert fit_single_series(spark, np.full(50, 0.003), FACTORS) == (
        0.003,
        0,
        0,
        0,
        None,
        50,
    )


@pytest.mark.parametrize(
    "x",
    [
        FACTORS[:3],
        FACTORS * [1, 0, 1] + [0, 0.007, 0],
        np.column_stack([FACTORS[:, :2], FACTORS[:, 0] - 2 * FACTORS[:, 1] + 0.01]),
    ],
    ids=["too few dates", "constant factor", "collinear factors"],
)
def test_rank_deficient_fit_returns_nulls(spark, x):
    assert fit_single_series(spark, RETURNS[0, : len(x)], x) == (
        None,
        None,
        None,
        None,
        None,
        len(x),
    )


def test_pooled_moments_match_full_sample_fit(spark):
    sample_df = make_sample_df(spark, RETURNS[:1], FACTORS).selectExpr(
        "*", "position % 7 AS part"
    )
    pooled_df = THREE_FACTOR_MODEL.pool(
        THREE_FACTOR_MODEL.moments(sample_df, ["part"]), []
    )
    assert collect_tuples(THREE_FACTOR_MODEL.solve(pooled_df), *FIT_COLUMNS) == [
        expected_fit(RETURNS[0], FACTORS)
    ]


@pytest.mark.parametrize("length", [12, 13])
def test_rolling_fits_recover_after_outlier_and_detect_constant_windows(spark, length):
    y = RETURNS[0].copy()
    y[2], y[35:] = 1e9, 0
    sample_df = make_sample_df(spark, [y], FACTORS)
    fits_df = THREE_FACTOR_MODEL.fit_rolling(
        sample_df, ["symbol"], sample_df.drop("ret"), length
    )
    fits_by_position = {
        position: tuple(fit)
        for position, *fit in collect_tuples(fits_df, "position", *FIT_COLUMNS)
    }
    assert list(fits_by_position) == list(range(length - 1, 50))
    for end, fit in fits_by_position.items():
        window = slice(end - length + 1, end + 1)
        is_constant = window.start >= 35
        assert fit == (
            (0, 0, 0, 0, None)
            if is_constant
            else expected_fit(y[window], FACTORS[window])
        )


def test_standard_errors_match_classical_ols(spark):
    design_matrix = add_intercept(FACTORS)
    noiseless_returns = design_matrix @ [0.001, 1.2, -0.5, 0.3]
    fitted_df = diagnostics.with_fit_results(
        make_sample_df(spark, [RETURNS[0], noiseless_returns], FACTORS)
    )
    significance_df = diagnostics.coefficient_significance(fitted_df)
    actual = {
        row[:2]: row[2:]
        for row in collect_tuples(
            significance_df, "symbol", "term", "std_error", "t_value"
        )
    }
    coefficients = fit_least_squares(RETURNS[0], FACTORS)
    residual_variance = np.sum((RETURNS[0] - design_matrix @ coefficients) ** 2) / 46
    std_errors = np.sqrt(
        residual_variance * np.diag(np.linalg.inv(design_matrix.T @ design_matrix))
    )
    for term, estimate, std_error in zip(
        THREE_FACTOR_MODEL.coefficients, coefficients, std_errors
    ):
        assert actual["S000", term] == pytest.approx((std_error, estimate / std_error))
        assert actual["S001", term] == (pytest.approx(0, abs=1e-12), None)


def test_residual_checks_for_noisy_and_constant_series(spark):
    y = RETURNS[0] + 0.2 * (np.arange(50) == 7)
    fitted_df = diagnostics.with_fit_results(
        make_sample_df(spark, [y, np.zeros(50)], FACTORS)
    )
    noisy_stats, constant_stats = [
        row[-4:] for row in collect_tuples(diagnostics.residual_checks(fitted_df))
    ]
    resid = y - add_intercept(FACTORS) @ fit_least_squares(y, FACTORS)
    durbin_watson = np.sum(np.diff(resid) ** 2) / (resid @ resid)
    skewness = np.mean(resid**3) / np.mean(resid**2) ** 1.5
    assert noisy_stats == pytest.approx(
        (np.sqrt(252 * resid @ resid / 46), durbin_watson, skewness, 1)
    )
    assert constant_stats == (0, None, None, 0)


def test_zero_degrees_of_freedom_yields_fit_without_standard_errors(spark):
    fitted_df = diagnostics.with_fit_results(
        make_sample_df(spark, RETURNS[:1, :4], FACTORS[:4])
    )
    assert (
        collect_tuples(diagnostics.coefficient_significance(fitted_df), "std_error")
        == [(None,)] * 4
    )
    assert collect_tuples(diagnostics.residual_checks(fitted_df)) == []


def test_holdout_dates_are_excluded_from_training(spark):
    y = add_intercept(FACTORS) @ [0.001, 1.2, -0.5, 0.3] + 0.05 * (np.arange(50) >= 40)
    errors_df = backtests.holdout_errors(make_sample_df(spark, [y], FACTORS), range(50))
    assert collect_tuples(errors_df, "n_train", "n_test", "mean_error", "rmse") == [
        pytest.approx((40, 10, 0.05, 0.05))
    ]


def test_risk_premia_require_more_stocks_than_exposures(spark):
    fitted_df = diagnostics.with_fit_results(
        make_sample_df(spark, RETURNS[:3], FACTORS)
    )
    assert collect_tuples(diagnostics.estimate_risk_premia(fitted_df)) == []
