"""Reference implementation of the model on wide pandas DataFrames, independent of the library.

Expects clean input: one record per close, and one row per symbol and snapshot.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd

from tests.helpers import fit_least_squares, add_intercept

FACTORS = ["mkt_rf", "smb", "hml"]
COEFFICIENTS = ["alpha", "beta_market", "beta_smb", "beta_hml"]
PORTFOLIOS = ["sg", "sn", "sv", "bg", "bn", "bv"]


def fit(returns: pd.DataFrame, factors: pd.DataFrame) -> pd.DataFrame:
    """Regress each return column on the factors, skipping dates with any missing value."""

    def fit_single_series(series: pd.Series) -> pd.Series:
        observations = factors.assign(ret=series).dropna()
        y = observations.ret.to_numpy()
        x = observations.drop(columns="ret").to_numpy()
        coefficients = fit_least_squares(y, x)
        residuals = y - add_intercept(x) @ coefficients
        residual_variance = residuals @ residuals / (len(y) - len(coefficients))
        scale = np.linalg.inv(add_intercept(x).T @ add_intercept(x))[0, 0]
        diagnostics = dict(
            rsquared=1 - residuals.var() / y.var(),
            n_obs=len(y),
            variance=residual_variance * scale,
        )
        return pd.Series({**dict(zip(COEFFICIENTS, coefficients)), **diagnostics})

    return returns.apply(fit_single_series).T.rename_axis("symbol")


def score(fits: pd.DataFrame, weight: float = 0.0008) -> pd.DataFrame:
    """Score the fits, drop alpha outliers and sort by objective, best first."""
    squared_gaps = (
        fits[["rsquared", "alpha"]] - fits[["rsquared", "alpha"]].max()
    ) ** 2
    abs_z_score = ((fits.alpha - fits.alpha.mean()) / fits.alpha.std()).abs().round(2)
    scored = fits.assign(objective=squared_gaps @ [weight, 1 - weight])
    return scored[abs_z_score < 6].sort_values("objective")


def compute_factor_spreads(legs: pd.DataFrame) -> pd.DataFrame:
    smb = (legs.sg + legs.sn + legs.sv - legs.bg - legs.bn - legs.bv) / 3
    return pd.DataFrame(
        {"smb": smb, "hml": (legs.sv + legs.bv - legs.sg - legs.bg) / 2}
    )


def compute_returns(prices: pd.DataFrame) -> pd.DataFrame:
    return (prices.ffill() / prices.ffill().shift() - 1).iloc[1:]


@dataclass(frozen=True)
class WideMarket:
    """Closes, index levels and rates indexed by date, and fundamentals by snapshot and symbol."""

    closes: pd.DataFrame
    indices: pd.DataFrame
    rates: pd.Series
    figures: dict[pd.Timestamp, pd.DataFrame]
    sectors: pd.Series

    @property
    def stocks(self) -> list[str]:
        return list(self.closes.columns[self.closes.isna().sum() <= 10])

    @property
    def candidates(self) -> list[str]:
        return [symbol for symbol in self.stocks if symbol != "QQQ"]

    def own_returns(self) -> pd.DataFrame:
        return self.closes / self.closes.ffill().shift() - 1

    def ranked(self, before: pd.Timestamp = pd.Timestamp.max) -> pd.DataFrame:
        snapshot = self.figures[
            max(as_of for as_of in self.figures if as_of < before)
        ].copy()
        snapshot["ratio"], decile_size = (
            snapshot.book * snapshot.shares / snapshot.cap,
            len(snapshot) // 10,
        )
        size_bucket = np.select(
            [snapshot.cap.rank() <= decile_size, snapshot.cap.rank() > 9 * decile_size],
            ["s", "b"],
            "-",
        )
        conditions = [
            snapshot.ratio.rank() <= 3 * decile_size,
            snapshot.ratio.rank() > 7 * decile_size,
        ]
        snapshot["value_bucket"] = np.select(conditions, ["growth", "value"], "neutral")
        return snapshot.assign(portfolio=size_bucket + snapshot.value_bucket.str[0])

    def panel(self, cap_weighted: bool = False) -> pd.DataFrame:
        holdings = self.closes * self.ranked().shares if cap_weighted else self.closes
        members = self.ranked().reindex(self.stocks).groupby("portfolio").groups
        portfolio_values = {
            name: holdings[members[name]].sum(axis=1, skipna=False)
            for name in PORTFOLIOS
        }
        prices = self.closes[self.stocks].join(self.indices)
        return prices.assign(market=self.indices.sum(axis=1), **portfolio_values)

    def factors(self, returns: pd.DataFrame, rf: pd.Series) -> pd.DataFrame:
        return pd.DataFrame({"rf": rf, "mkt_rf": returns.market - rf}).join(
            compute_factor_spreads(returns)
        )

    def daily_factors(self, rate_divisor: float = 1) -> pd.DataFrame:
        return self.factors(
            compute_returns(self.panel()),
            (1 + self.rates / rate_divisor) ** (1 / 360) - 1,
        )

    def sample(self, rate_divisor: float = 1) -> pd.DataFrame:
        return (
            self.daily_factors(rate_divisor)
            .join(compute_returns(self.panel()))
            .interpolate()
            .dropna()
        )

    def fits(self) -> pd.DataFrame:
        return fit(
            self.sample()[[*self.candidates, *self.indices]], self.sample()[FACTORS]
        )

    def excess_returns(self) -> tuple[pd.DataFrame, pd.DataFrame]:
        sample = self.sample(rate_divisor=100)
        return sample[self.candidates].sub(sample.rf, axis=0), sample[FACTORS]

    def rebalanced(self) -> pd.DataFrame:
        legs = {}
        for date, returns in self.own_returns().iloc[1:].iterrows():
            members = self.ranked(before=date).assign(ret=returns).dropna()
            sums = (
                members.assign(gain=members.ret * members.cap)
                .groupby("portfolio")
                .sum()
            )
            legs[date] = sums.gain / sums.cap
        return compute_factor_spreads(pd.DataFrame(legs).T)
