"""Compare queries with pandas and NumPy on a nine-month synthetic market with three snapshots."""

import numpy as np
import pandas as pd
import pytest

from factorloom.cli import get_named_queries
from tests import by_hand
from tests.by_hand import (
    COEFFICIENTS,
    FACTORS,
    PORTFOLIOS,
    WideMarket,
    compute_returns,
    fit,
    score,
)
from tests.helpers import (
    LandingFolder,
    fit_least_squares,
    timestamp_at_minute,
    add_intercept,
)

pytestmark = pytest.mark.usefixtures("one_model_per_market")

FIT_COLUMNS = [*COEFFICIENTS, "rsquared", "n_obs"]
DATES = pd.bdate_range("2021-02-01", "2021-10-20")
SYMBOLS = [*(f"S{i:03d}" for i in range(97)), "QQQ", "LATE", "THIN"]


def generate_market():
    rng = np.random.default_rng(21)
    market_returns = rng.normal(0, 0.006, (len(DATES), 1))

    def generate_prices(symbols, noise_std):
        returns = market_returns * rng.uniform(0.5, 1.5, len(symbols))
        returns += rng.normal(0.0005, noise_std, (len(DATES), len(symbols)))
        return pd.DataFrame(40 * np.cumprod(1 + returns, axis=0), DATES, symbols)

    def generate_snapshot():
        caps = 100.0 + 10 * rng.permutation(len(SYMBOLS))
        ratios = np.array([0.2, 1, 6])[caps.astype(int) % 3] + rng.uniform(
            0, 0.1, len(SYMBOLS)
        )
        shares = rng.uniform(1, 9, len(SYMBOLS))
        return pd.DataFrame(
            dict(cap=caps, book=ratios * caps / shares, shares=shares), SYMBOLS
        )

    closes = generate_prices(SYMBOLS, np.linspace(0.004, 0.02, len(SYMBOLS)))
    closes = closes.mask(rng.random(closes.shape) < 0.01)
    closes.iloc[:4, -2] = closes.iloc[1::2, -1] = np.nan
    rates = pd.Series(np.linspace(0.05, 0.3, len(DATES)), DATES).drop(DATES[[0, 50]])
    fundamentals = {
        pd.Timestamp(day): generate_snapshot()
        for day in ("2021-01-15", "2021-05-03", "2021-09-01")
    }
    sectors = pd.Series([f"Sector_{i % 3}" for i in range(len(SYMBOLS))], SYMBOLS)
    return WideMarket(
        closes,
        generate_prices(["NDX", "NYA", "XMI"], 0.002),
        rates,
        fundamentals,
        sectors,
    )


def land(folder, market):
    closes = market.closes.stack().dropna().items()
    levels = market.indices.stack().items()
    price_rows = [
        (s, market.sectors[s], d.date(), x, timestamp_at_minute(0))
        for (d, s), x in closes
    ]
    folder.land("stock_prices", price_rows)
    folder.land("index_prices", [(f"^{s}", d.date(), x) for (d, s), x in levels])
    folder.land(
        "bill_rates", [(d.date(), None, None, None, x) for d, x in market.rates.items()]
    )
    records = enumerate(pd.concat(market.figures).itertuples())
    folder.land(
        "stored_fundamentals",
        [(i, s, d.date(), *values) for i, ((d, s), *values) in records],
    )
    listings = market.sectors.drop("S000").str.replace("_", " ")
    folder.land("asset_universe", [*listings.items(), ("new/a", "Sector-0")])


MARKET = generate_market()


def make_query_runner(spark, path, market):
    land(LandingFolder(spark, path), market)

    def run_query(name, *keys):
        result = (
            get_named_queries()[name](spark, str(path))
            .toArrow()
            .to_pandas(date_as_object=False)
        )
        return result.set_index(list(keys)).sort_index() if keys else result

    return run_query


@pytest.fixture(scope="module")
def ask(spark, tmp_path_factory):
    return make_query_runner(spark, tmp_path_factory.mktemp("by_hand"), MARKET)


@pytest.fixture(scope="module")
def fits():
    return MARKET.fits()


@pytest.fixture(scope="module")
def stocks(fits):
    return score(fits).assign(sector=MARKET.sectors).dropna()


def assert_close(actual, expected):
    """Assert that the indexes match and all expected columns are equal within tolerance."""
    expected = expected.sort_index()
    assert list(actual.index) == list(expected.index) != []
    values = actual[expected.columns].astype(float)
    np.testing.assert_allclose(values, expected.astype(float), rtol=1e-7, atol=1e-11)


def test_fit_excess_return_model(ask):
    assert_close(
        ask("fit_excess_return_model", "symbol"),
        fit(*MARKET.excess_returns())[FIT_COLUMNS],
    )


def test_fit_per_stock_sample(ask):
    expected = fit(MARKET.own_returns(), MARKET.daily_factors()[FACTORS])
    assert_close(ask("fit_per_stock_sample", "symbol"), expected[FIT_COLUMNS])


def test_fit_weekly_model(ask):
    returns = compute_returns(MARKET.panel().resample("W").last())
    factors = MARKET.factors(
        returns, (1 + MARKET.rates.resample("W").last()) ** (7 / 360) - 1
    )
    expected = fit(returns[MARKET.stocks], factors[FACTORS])
    assert_close(ask("fit_weekly_model", "symbol"), expected[FIT_COLUMNS])


def test_fit_market_model(ask, fits):
    market_fits = fit(MARKET.sample()[fits.index], MARKET.sample()[["mkt_rf"]])
    f_value = (
        (fits.rsquared - market_fits.rsquared)
        / 2
        / ((1 - fits.rsquared) / (fits.n_obs - 4))
    )
    expected = {
        "alpha": market_fits.alpha,
        "beta": market_fits.beta_market,
        "f_value": f_value,
    }
    assert_close(ask("fit_market_model", "symbol"), pd.DataFrame(expected))


def test_cap_weighted_factors(ask):
    legs = compute_returns(MARKET.panel(cap_weighted=True))[PORTFOLIOS]
    assert_close(
        ask("cap_weighted_factors", "trade_date"),
        legs.join(by_hand.compute_factor_spreads(legs)),
    )


def test_rebalanced_factors(ask):
    assert_close(ask("rebalanced_factors", "trade_date"), MARKET.rebalanced())


def test_factor_statistics(ask):
    factors = MARKET.sample()[FACTORS]
    expected = {
        "annual_covariance": 252 * factors.cov().stack(),
        "n_dates": len(factors),
    }
    expected["correlation"] = factors.corr().stack()
    expected["annual_mean_a"] = np.repeat(252 * factors.mean().values, 3)
    assert_close(
        ask("factor_statistics", "factor_a", "factor_b"), pd.DataFrame(expected)
    )


def test_volatility_screen_and_late_starting_series(ask):
    returns = compute_returns(MARKET.panel())
    expected = pd.DataFrame(
        {"n_returns": returns.count(), "volatility": returns.std() * 252**0.5}
    )
    expected["passes"] = (expected.volatility < 0.2) | ~expected.index.isin(SYMBOLS)
    assert_close(ask("volatility_screen", "symbol"), expected)
    null_counts = returns.isna().sum().to_frame("n_dates_lost")
    assert_close(
        ask("late_starting_series", "symbol"), null_counts[null_counts.n_dates_lost > 0]
    )


def test_low_volatility_portfolio(ask):
    returns, factors = MARKET.excess_returns()
    low_vol_returns = returns.loc[
        :, compute_returns(MARKET.panel()).std() * 252**0.5 < 0.2
    ]
    prices = MARKET.closes.ffill().iloc[-1][
        score(fit(low_vol_returns, factors)).index[:10]
    ]
    expected = pd.DataFrame({"pick_no": range(1, 11), "shares": 1000 // prices})
    expected["total_cost"] = round(expected.shares @ prices, 2)
    assert_close(ask("low_volatility_portfolio", "symbol"), expected)


def test_alpha_persistence(ask):
    sample = MARKET.sample()
    halves = sample.iloc[: len(sample) // 2], sample.iloc[len(sample) // 2 :]
    first, second = (
        fit(half[MARKET.candidates], half[FACTORS]).alpha for half in halves
    )
    decile = 10 * (first.rank() - 1) // len(first) + 1
    alphas = pd.DataFrame({"mean_alpha_first": first, "mean_alpha_second": second})
    expected = alphas.groupby(decile).mean()
    expected["n_positive_second"] = (second > 0).groupby(decile).sum()
    assert_close(ask("alpha_persistence", "decile"), expected)


def test_shrink_alphas(ask, stocks):
    by_sector = stocks.groupby("sector")
    signal = (
        by_sector.alpha.transform("var") - by_sector.variance.transform("mean")
    ).clip(lower=0)
    reliability = signal / (signal + stocks.variance)
    mean = by_sector.alpha.transform("mean")
    shrunk_alpha = mean + reliability * (stocks.alpha - mean)
    expected = {"reliability": reliability, "shrunk_alpha": shrunk_alpha}
    assert reliability.max() > 0
    assert_close(ask("shrink_alphas", "symbol"), pd.DataFrame(expected))


def test_return_attribution(ask, fits):
    monthly = MARKET.sample().assign(n_days=1).resample("MS").sum()
    contributions = (
        monthly[["n_days", *FACTORS]] * fits.loc["S007", COEFFICIENTS].values
    )
    contributions.columns = ["from_alpha", "from_market", "from_smb", "from_hml"]
    expected = contributions.assign(
        total_return=monthly.S007, unexplained=monthly.S007 - contributions.sum(axis=1)
    )
    assert_close(
        ask("return_attribution", "symbol", "month_start").loc["S007"], expected
    )


def test_sector_model_summary(ask, stocks):
    bucketed = stocks.assign(value_bucket=MARKET.ranked().value_bucket)
    bucketed = pd.concat([bucketed, bucketed.assign(sector="*")])
    groups = pd.concat([bucketed, bucketed.assign(value_bucket="*")]).groupby(
        ["sector", "value_bucket"]
    )
    expected = groups[COEFFICIENTS].mean().add_prefix("mean_")
    expected = expected.assign(n_stocks=groups.size(), std_alpha=groups.alpha.std())
    expected = expected.join(groups[["alpha", "rsquared"]].max().add_prefix("max_"))
    assert_close(ask("sector_model_summary", "sector", "value_bucket"), expected)


def test_sector_shortlists(ask, stocks):
    ranked = stocks.assign(pick_no=stocks.groupby("sector").cumcount() + 1).query(
        "pick_no <= 10"
    )
    assert_close(ask("sector_shortlists", "symbol"), ranked[["pick_no", "objective"]])


def test_objective_weight_sweep(ask, fits):
    actual = ask("objective_weight_sweep", "fit_weight_bp", "symbol")
    for weight_bp in (0, 2, 8, 32, 128, 1000, 10_000):
        top_picks = (
            score(fits, weight_bp / 10_000)[["objective"]]
            .head(10)
            .assign(pick_no=range(1, 11))
        )
        top_picks["in_default"] = top_picks.index.isin(score(fits).index[:10])
        assert_close(actual.loc[weight_bp], top_picks)


def test_model_summary_stats(ask, fits):
    expected = [
        len(fits),
        fits.alpha.mean(),
        fits.alpha.std(),
        *fits[["rsquared", "alpha"]].max(),
    ]
    assert ask("model_summary_stats").iloc[0].tolist() == pytest.approx(expected)


def test_rank_breakpoints(ask):
    caps = np.sort(MARKET.ranked().cap)
    ratios = np.sort(MARKET.ranked().ratio)
    expected = [100, 10, 10, 30, 30, caps[9], caps[90], ratios[29], ratios[70]]
    assert ask("rank_breakpoints", "as_of").iloc[-1].tolist() == pytest.approx(expected)


def test_sector_list_and_universe_coverage(ask):
    sizes = ask("sector_list", "sector").n_symbols.to_dict()
    assert sizes == {"Sector_0": 34, "Sector_1": 33, "Sector_2": 33}
    flag_columns = [
        "in_universe",
        "has_fundamentals",
        "eligible",
        "has_prices",
        "passes_screen",
    ]
    passed = ask("universe_coverage", "symbol")[flag_columns]
    assert passed[~passed.all(axis=1)].astype(int).T.to_dict("list") == {
        "NEW.A": [1, 0, 0, 0, 0],
        "S000": [0, 1, 1, 1, 1],
        "THIN": [1, 1, 1, 1, 0],
    }


def test_joint_alpha_test(ask):
    returns, factors = MARKET.excess_returns()
    ranked = MARKET.ranked().loc[returns.columns]
    quintiles = [
        5 * (ranked[name].rank() - 1) // len(ranked) + 1 for name in ("cap", "ratio")
    ]
    weights = ranked.cap / ranked.cap.groupby(quintiles).transform("sum")
    portfolios = (returns * weights).T.groupby(quintiles).sum()

    # Derive the GRS statistic from the ratio of residual determinants without and with an intercept.
    def residual_determinant(design):
        residuals = (
            portfolios.T.values
            - design @ np.linalg.lstsq(design, portfolios.T.values, rcond=None)[0]
        )
        return np.linalg.det(residuals.T @ residuals)

    ratio = residual_determinant(factors.values) / residual_determinant(
        add_intercept(factors.values)
    )
    expected = pd.DataFrame(
        fit_least_squares(portfolios.T, factors).T, portfolios.index, COEFFICIENTS
    )
    expected["joint_f"] = (
        (len(factors) - len(portfolios) - 3) / len(portfolios) * (ratio - 1)
    )
    expected["n_stocks"] = ranked.groupby(quintiles).size()
    assert_close(ask("joint_alpha_test", "size_quintile", "value_quintile"), expected)


def test_walk_forward_backtest(ask):
    actual = ask("walk_forward_backtest", "month_start", "symbol")
    closes = MARKET.closes.ffill()
    factors = MARKET.daily_factors()[["mkt_rf"]].join(MARKET.rebalanced()).dropna()
    assert len(actual) == 30
    for start in pd.date_range("2021-08-01", periods=3, freq="MS"):
        lookback = factors[
            (factors.index >= start - pd.DateOffset(months=6)) & (factors.index < start)
        ]
        returns = MARKET.own_returns().loc[lookback.index].drop(columns="QQQ")
        returns = returns.dropna(axis=1, thresh=100)
        picks = (
            score(fit(returns, lookback))[["alpha"]]
            .head(10)
            .assign(pick_no=range(1, 11))
        )
        before, after = (
            closes[closes.index < start + pd.DateOffset(months=n)] for n in (0, 1)
        )
        picks["held_return"] = after.iloc[-1] / before.iloc[-1] - 1
        assert_close(
            actual.loc[start], picks.assign(month_return=picks.held_return.mean())
        )


def test_forecast_monthly_returns(ask):
    actual = ask("forecast_monthly_returns", "month_start", "symbol")
    months = pd.date_range("2021-03-01", "2021-11-01", freq="MS")
    returns = compute_returns(MARKET.closes.resample("MS").last()).reindex(months)
    history = []
    for start in months[1:]:
        fundamentals = MARKET.ranked(before=start)
        features = [
            returns.shift().loc[start],
            np.log(fundamentals.cap),
            fundamentals.ratio.clip(-5, 5),
        ]
        month_df = pd.concat(
            [*features, returns.loc[start]], axis=1, keys=[*"xyz", "actual_return"]
        )
        if history:
            train_df = pd.concat(history)
            coefficients = fit_least_squares(train_df.actual_return, train_df[[*"xyz"]])
            expected = month_df.assign(
                predicted_return=add_intercept(month_df[[*"xyz"]]) @ coefficients
            )
            assert_close(
                actual.loc[start], expected[["predicted_return", "actual_return"]]
            )
        history.append(month_df)


def test_backtest_and_forecast_have_no_lookahead_bias(spark, ask, tmp_path):
    perturbed = generate_market()
    perturbed.closes.loc["2021-09-01":] *= np.random.default_rng(0).uniform(
        0.5, 2, len(SYMBOLS)
    )
    perturbed.figures[pd.Timestamp("2021-09-01")]["book"] *= -1
    query_perturbed = make_query_runner(spark, tmp_path, perturbed)
    for name, column in [
        ("walk_forward_backtest", "alpha"),
        ("forecast_monthly_returns", "predicted_return"),
    ]:
        before, after = (
            run(name, "month_start", "symbol")[[column]]
            for run in (ask, query_perturbed)
        )
        assert_close(after.loc[:"2021-09-01"], before.loc[:"2021-09-01"])
        assert not np.allclose(after.loc["2021-10-01":], before.loc["2021-10-01":])
