"""Compare queries that have no SQL equivalent with brute-force results on SQL-prepared inputs."""

import math
from functools import cache

import numpy as np
import pytest

from factorloom.cli import get_named_queries
from factorloom.operators.factors import FACTORS
from factorloom.operators.regression import BETAS, THREE_FACTOR_MODEL
from factorloom.queries.sql import load_statement
from tests.compare import run_sql
from tests.helpers import fit_least_squares, add_intercept

pytestmark = pytest.mark.usefixtures("one_model_per_market")

SERIES_KEYS = ["kind", "symbol"]


@pytest.fixture(scope="module")
def sql(sample_dir):
    return cache(lambda name: run_sql(load_statement(name), sample_dir).to_pandas())


@pytest.fixture(scope="module")
def query(spark, sample_dir):
    return cache(
        lambda name: get_named_queries()[name](spark, sample_dir).toArrow().to_pandas()
    )


@pytest.fixture(scope="module")
def sample(sql):
    """Return the regression sample's returns, pivoted to one column per series, and its factors."""
    df = sql("regression_sample")
    factors = df.groupby("trade_date")[list(FACTORS)].first().to_numpy()
    return df.pivot(index="trade_date", columns=SERIES_KEYS, values="ret"), factors


def stocks(df):
    return df[df.kind == "stock"].set_index("symbol").sort_index()


def assert_within_rank_error(estimate, values, quantile):
    sorted_values, n = np.sort(values), len(values)
    low = math.floor((quantile - 0.002) * n) - 1
    high = math.ceil((quantile + 0.002) * n)
    assert sorted_values[max(low, 0)] <= estimate <= sorted_values[min(high, n - 1)]


def test_approx_breakpoints(sql, query):
    actual = query("approx_breakpoints").set_index("as_of")
    for as_of, eligible in sql("point_in_time_portfolios").groupby("as_of"):
        row = actual.loc[as_of]
        assert row.n_eligible == len(eligible)
        assert_within_rank_error(row.cap_p10, eligible.market_cap, 0.1)
        assert_within_rank_error(row.cap_p90, eligible.market_cap, 0.9)
        assert_within_rank_error(row.ratio_p30, eligible.book_to_market, 0.3)
        assert_within_rank_error(row.ratio_p70, eligible.book_to_market, 0.7)


def test_iterated_clipping_matches_scoring_on_first_pass_and_removes_all_outliers(
    sql, query
):
    clipped = query("iterated_alpha_clipping").set_index(SERIES_KEYS)
    scored = sql("score_model_results").set_index(SERIES_KEYS)
    assert set(clipped.index[clipped.removed_in != 1]) == set(scored.index)
    inliers = clipped[clipped.removed_in.isna()]
    abs_z_scores = (
        (inliers.alpha - inliers.alpha.mean()).abs() / inliers.alpha.std()
    ).round(2)
    assert inliers.std_from_mean.equals(abs_z_scores)
    assert abs_z_scores.max() < 6


def test_bootstrap_alpha_errors(sample, query):
    actual = query("bootstrap_alpha_errors").set_index(SERIES_KEYS)
    returns = sample[0][actual.index].to_numpy()
    factors = sample[1]
    draws = np.random.default_rng(1).integers(len(factors), size=(5000, len(factors)))
    alphas = np.array(
        [np.linalg.pinv(add_intercept(factors[d]))[0] @ returns[d] for d in draws]
    )
    assert actual.alpha_error.to_numpy() == pytest.approx(alphas.std(axis=0), rel=0.1)
    assert actual.prob_positive.to_numpy() == pytest.approx(
        (alphas > 1e-12).mean(axis=0), abs=0.06
    )


def test_huber_loss_gradient_is_zero_at_robust_fits(sample, query):
    actual = query("robust_factor_fit").set_index(SERIES_KEYS)
    returns = sample[0][actual.index].to_numpy()
    design = add_intercept(sample[1])
    ols_residuals = returns - design @ fit_least_squares(returns, sample[1])
    thresholds = 1.345 * np.median(np.abs(ols_residuals), axis=0) / 0.6745
    assert actual.threshold.to_numpy() == pytest.approx(thresholds, abs=1e-12)
    residuals = returns - design @ actual[THREE_FACTOR_MODEL.coefficients].to_numpy().T
    assert (
        np.abs(
            fit_least_squares(residuals.clip(-thresholds, thresholds), sample[1])
        ).max()
        < 1e-7
    )


def test_statistical_factors(sample, query):
    returns = sample[0]["stock"]
    standardized = ((returns - returns.mean()) / returns.std()).dropna(axis=1)
    vectors, singular_values, _ = np.linalg.svd(standardized, full_matrices=False)
    actual = query("statistical_factors")
    scores = actual.pivot(
        index="trade_date", columns="component", values="score"
    ).to_numpy()
    signs = np.sign(vectors[np.abs(vectors[:, :3]).argmax(axis=0), range(3)])
    assert scores == pytest.approx(vectors[:, :3] * signs, abs=1e-9)
    explained_fractions = (
        actual.groupby("component").explained_fraction.first().to_numpy()
    )
    assert explained_fractions == pytest.approx(
        singular_values[:3] ** 2 / np.sum(singular_values**2)
    )


def test_minimum_variance_weights_satisfy_optimality_conditions(sample, sql, query):
    actual = query("minimum_variance_weights").set_index("symbol").sort_index()
    volatilities = stocks(sql("residual_diagnostics")).specific_volatility
    assert list(actual.index) == list(volatilities.index[volatilities >= 0.01])
    betas = stocks(sql("fit_factor_model")).loc[actual.index, list(BETAS)].to_numpy()
    weights = actual.weight.to_numpy()
    variance = actual.portfolio_volatility.iloc[0] ** 2
    marginal_variance = betas @ (252 * np.cov(sample[1].T)) @ (weights @ betas)
    marginal_variance += volatilities[actual.index].to_numpy() ** 2 * weights
    assert (weights.min(), weights.sum()) == (0, pytest.approx(1))
    assert marginal_variance[weights > 0] == pytest.approx(variance)
    assert marginal_variance.min() == pytest.approx(variance)


def test_correlated_pairs_and_connected_components(sql, query):
    df = stocks(sql("panel_returns")).reset_index()
    returns = df.pivot(index="trade_date", columns="symbol", values="ret").dropna()
    non_constant = returns.loc[:, returns.std() > 0]
    correlations = np.corrcoef(non_constant.T)
    symbols = non_constant.columns
    expected = {
        (symbols[a], symbols[b]): correlations[a, b]
        for a, b in np.argwhere(np.triu(correlations, 1) >= 0.9)
    }
    actual = (
        query("correlated_stock_pairs").set_index(["symbol_a", "symbol_b"]).correlation
    )
    assert actual.index.is_unique
    assert actual.to_dict() == pytest.approx(
        {pair: expected[pair] for pair in actual.index}
    )
    assert len(actual) >= 0.95 * len(expected)

    labels = {symbol: symbol for symbol in returns.columns}
    while any(labels[a] != labels[b] for a, b in actual.index):
        for a, b in actual.index:
            labels[a] = labels[b] = min(labels[a], labels[b])
    assert (
        query("comoving_stock_groups").set_index("symbol").group_symbol.to_dict()
        == labels
    )


def test_similar_exposure_stocks(sql, query):
    points = stocks(sql("fit_factor_model"))[list(BETAS)].to_numpy()
    nearest_distances = [
        np.sort(np.linalg.norm(points - point, axis=1))[1:6] for point in points
    ]
    actual = query("similar_exposure_stocks").sort_values(["symbol", "neighbor_no"])
    assert actual.distance.to_numpy() == pytest.approx(
        np.ravel(nearest_distances), abs=1e-9
    )


def test_exposure_clusters(sql, query):
    points = stocks(sql("score_model_results"))[list(BETAS)]
    actual = query("exposure_clusters").set_index("symbol").sort_index()
    assert list(actual.index) == list(points.index)
    centers = points.groupby(actual.cluster_no).mean().to_numpy()
    distances = np.linalg.norm(points.to_numpy()[:, None] - centers, axis=2)
    assert len(centers) == 8
    assert np.mean(distances.argmin(axis=1) + 1 == actual.cluster_no) >= 0.99
    baseline = points - points.groupby(
        (points > points.median()) @ [1, 2, 4]
    ).transform("mean")
    assert np.sum(actual.distance**2) <= np.sum(baseline.to_numpy() ** 2)
