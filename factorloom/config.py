"""Configuration for the three pipeline stages: store refresh, model fitting and stock selection."""

from __future__ import annotations

import math
from dataclasses import dataclass
from datetime import date

EXCHANGE_TIME_ZONE = "America/New_York"
DAYS_PER_WEEK = 7
TRADING_DAYS_PER_YEAR = 252
MONEY_MARKET_DAYS_PER_YEAR = 360
MAX_MISSING_DATES = 10
LOW_VOLATILITY = 0.2

# Index funds are priced like stocks but are never candidates for selection.
INDEX_FUNDS = ("QQQ", "ONEQ", "DIA")


@dataclass(frozen=True)
class RefreshConfig:
    """Settings for loading closing prices from landed responses into the store.

    Attributes:
        time_zone: Time zone used to convert candle timestamps to trading dates.
        max_missing_dates: Drop symbols missing more than this many dates of their sector's calendar.
        max_failure_rate: Abort a batch refresh if a feed's response failure rate exceeds this.
    """

    time_zone: str = EXCHANGE_TIME_ZONE
    max_missing_dates: int = MAX_MISSING_DATES
    max_failure_rate: float = 1.0


@dataclass(frozen=True)
class ModelConfig:
    """Settings for constructing the factors and regressing returns on them.

    Attributes:
        start: Start date of the index window (inclusive).
        end: End date of the index window (exclusive).
        clip_inputs: Also filter stock prices and T-bill rates to the index window.
        max_missing_dates: Skip stocks missing more than this many dates of their sector's calendar.
        repair_splits: Back-adjust closing prices for unadjusted stock splits before fitting.
        cap_weighted: Weight portfolios by market cap instead of holding one share of each stock.
        rate_column: Column of the T-bill maturity used as the risk-free rate.
        rate_rows: Number of most recent rates to use; None uses the return panel's date range.
        rates_in_percent: Interpret a quote of 0.4 as 0.4 percent a year instead of 40 percent.
        excess_returns: Fit returns in excess of the risk-free return.
        fit_indices: Also fit the market indices, which makes them eligible for buy lists.
        common_sample: Fit all series on their common dates instead of each from its first return.
        excluded_symbols: Symbols to exclude from fitting.
    """

    start: date = date(2021, 1, 7)
    end: date = date(2022, 1, 7)
    clip_inputs: bool = False
    max_missing_dates: int = MAX_MISSING_DATES
    repair_splits: bool = False
    cap_weighted: bool = False
    rate_column: str = "rate_52wk"
    rate_rows: int | None = 250
    rates_in_percent: bool = False
    excess_returns: bool = False
    fit_indices: bool = True
    common_sample: bool = True
    excluded_symbols: tuple[str, ...] = INDEX_FUNDS

    def __post_init__(self) -> None:
        if self.start >= self.end:
            raise ValueError(f"start {self.start} must lie before end {self.end}")


@dataclass(frozen=True)
class SelectionConfig:
    """Settings for scoring fitted series and allocating capital to the top-ranked ones.

    Attributes:
        amount: Dollars to invest.
        n_picks: Length of the buy list; each pick's target allocation is amount / n_picks.
        fit_weight: Weight of R-squared in the objective; alpha is weighted 1 - fit_weight.
        outlier_limit: Alphas this many standard deviations from the mean are dropped.
        maxima_after_outliers: Compute the target (maximum) alpha and R-squared after outlier removal.
        max_volatility: Consider only stocks whose annualized volatility is below this.
        round_down: Round share counts down instead of half to even, to stay within budget.
    """

    amount: float = 10_000.0
    n_picks: int = 10
    fit_weight: float = 0.0008
    outlier_limit: float = 6.0
    maxima_after_outliers: bool = False
    max_volatility: float | None = None
    round_down: bool = False

    def __post_init__(self) -> None:
        if not (math.isfinite(self.amount) and self.amount > 0):
            raise ValueError(f"amount must be finite and positive, got {self.amount}")
        if self.n_picks < 1:
            raise ValueError(f"n_picks must be positive, got {self.n_picks}")
        if not 0 <= self.fit_weight <= 1:
            raise ValueError(
                f"fit_weight must lie between 0 and 1, got {self.fit_weight}"
            )


TEXTBOOK_MODEL = ModelConfig(
    rate_rows=None, rates_in_percent=True, excess_returns=True, fit_indices=False
)
CONSERVATIVE_SELECTION = SelectionConfig(
    max_volatility=LOW_VOLATILITY, maxima_after_outliers=True, round_down=True
)
