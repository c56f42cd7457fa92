import numpy as np
import pyarrow as pa
import pytest

from factorloom.functions import kernels
from factorloom.operators import estimators
from factorloom.operators.regression import THREE_FACTOR_MODEL
from tests.helpers import (
    day,
    fit_least_squares,
    make_sample_df,
    collect_tuples,
    add_intercept,
)

N_DATES = 60
RNG = np.random.default_rng(5)
FACTORS = RNG.normal(0, 0.01, (N_DATES, 3))
DATES = [day(n) for n in range(N_DATES)]


def make_edge_case_returns():
    """Return typical series, then one with a stock split, one thinly traded and one constant."""
    rng = np.random.default_rng(6)
    returns = (
        rng.normal(1, 0.5, (12, 3)) @ FACTORS.T + rng.standard_t(4, (12, N_DATES)) / 100
    )
    returns[-3, 17] = 9
    returns[-2, rng.random(N_DATES) < 0.9] = 0
    returns[-1] = 0
    return returns


def test_bootstrap_matches_refitting_each_resample(spark, many_partitions):
    returns = make_edge_case_returns()
    draws = np.random.default_rng(7).integers(N_DATES, size=(6000, N_DATES))
    alphas = np.array(
        [
            fit_least_squares(returns.T[indices], FACTORS[indices])[0]
            for indices in draws
        ]
    )
    sample_df = make_sample_df(spark, returns, FACTORS)
    rows = collect_tuples(estimators.bootstrap_alphas(sample_df, FACTORS))
    _, _, alpha, std_error, prob_positive = zip(*rows)
    assert alpha == pytest.approx(fit_least_squares(returns.T, FACTORS)[0])
    assert std_error == pytest.approx(alphas.std(axis=0), rel=0.08)
    assert prob_positive == pytest.approx((alphas > 1e-12).mean(axis=0), abs=0.04)
    assert rows[-1][2:] == (0, 0, 0)
    repartitioned = collect_tuples(
        estimators.bootstrap_alphas(sample_df.repartition(3, "symbol"), FACTORS)
    )
    assert [row[:2] for row in repartitioned] == [row[:2] for row in rows]
    assert [row[2:] for row in repartitioned] == [
        pytest.approx(row[2:], rel=1e-12) for row in rows
    ]


def test_huber_fits_match_iteratively_reweighted_least_squares(spark):
    returns = make_edge_case_returns()
    design = add_intercept(FACTORS)
    fits_df = estimators.fit_huber_regressions(
        make_sample_df(spark, returns, FACTORS), FACTORS
    )
    *rows, constant_row = collect_tuples(
        fits_df, "symbol", "threshold", *THREE_FACTOR_MODEL.coefficients
    )
    assert constant_row[1:] == (0, 0, 0, 0, 0)
    for y, (_, threshold, *actual) in zip(returns[:-1], rows, strict=True):
        fit = fit_least_squares(y, FACTORS)
        assert threshold == pytest.approx(
            1.345 * np.median(np.abs(y - design @ fit)) / 0.6745
        )
        for _ in range(500):
            sqrt_weights = np.sqrt(
                threshold / np.maximum(np.abs(y - design @ fit), threshold)
            )
            fit = np.linalg.lstsq(
                design * sqrt_weights[:, None], y * sqrt_weights, rcond=None
            )[0]
        assert actual == pytest.approx(fit, abs=1e-6)


@pytest.mark.parametrize("n_dates", [5, 8, 250])
def test_huber_loss_gradient_is_zero_at_fits_of_heavy_tailed_series(n_dates):
    rng = np.random.default_rng(n_dates)
    design = add_intercept(rng.standard_t(1.5, (n_dates, 3)) / 100)
    returns = (
        rng.standard_cauchy((2000, n_dates)) * (rng.random((2000, n_dates)) < 0.4) / 100
    )
    returns[:100, 2] = 1500
    fits = kernels.huber_fits(design, 1e-12, returns)
    is_robust = fits["threshold"] >= 1e-12
    scaled_residuals = (returns - fits["coefficients"] @ design.T)[is_robust] / fits[
        "threshold"
    ][is_robust, None]
    assert np.abs(scaled_residuals.clip(-1, 1) @ np.linalg.qr(design)[0]).max() < 1e-5


def test_collinear_factors_give_no_estimates(spark):
    collinear = FACTORS[:, [0, 1, 0]]
    sample_df = make_sample_df(spark, make_edge_case_returns(), collinear)
    assert collect_tuples(estimators.fit_huber_regressions(sample_df, collinear)) == []
    assert collect_tuples(estimators.bootstrap_alphas(sample_df, collinear)) == []


def test_principal_components_match_svd_of_standardized_panel(spark, many_partitions):
    returns = make_edge_case_returns()
    non_constant = returns[:-1].T
    vectors, singular_values, _ = np.linalg.svd(
        (non_constant - non_constant.mean(0)) / non_constant.std(0, ddof=1)
    )
    rows = collect_tuples(
        estimators.principal_components(make_sample_df(spark, returns, FACTORS), DATES)
    )
    assert [row[:2] for row in rows] == [(k, d) for k in (1, 2, 3) for d in DATES]
    for k, vector in enumerate(vectors.T[:3]):
        component_rows = rows[k * N_DATES : (k + 1) * N_DATES]
        expected = vector * np.sign(vector[np.abs(vector).argmax()])
        assert [row[2] for row in component_rows] == pytest.approx(expected, abs=1e-9)
        assert component_rows[0][3] == pytest.approx(
            singular_values[k] ** 2 / np.sum(singular_values**2)
        )


@pytest.mark.parametrize(
    ("stocks", "n_components"), [([0, 0, 1, 1], 2), ([-1], 0), ([], 0)]
)
def test_component_count_is_limited_by_matrix_rank(spark, stocks, n_components):
    sample_df = make_sample_df(spark, make_edge_case_returns()[stocks], FACTORS)
    assert (
        estimators.principal_components(sample_df, DATES).count()
        == n_components * N_DATES
    )


def test_principal_components_scale_to_six_thousand_dates(spark):
    rng = np.random.default_rng(1)
    dates = [day(n) for n in range(6000)]
    returns = rng.normal(size=(6000, 2)) @ rng.normal(size=(2, 70))
    returns += 2 * rng.normal(size=returns.shape)
    columns = {
        "trade_date": np.repeat(dates, 70),
        "symbol": [*map(str, range(70))] * 6000,
    }
    sample_df = spark.createDataFrame(pa.table({**columns, "ret": returns.ravel()}))
    vectors = np.linalg.svd(
        (returns - returns.mean(0)) / returns.std(0), full_matrices=False
    ).U
    expected = [
        vector * np.sign(vector[np.abs(vector).argmax()]) for vector in vectors.T[:3]
    ]
    scores = [
        row[2]
        for row in collect_tuples(estimators.principal_components(sample_df, dates))
    ]
    np.testing.assert_allclose(scores, np.concatenate(expected), atol=1e-8)
