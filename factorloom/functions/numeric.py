"""Column and SQL expressions for prices, rates and other floating-point values."""

from __future__ import annotations

import math
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from factorloom.config import MONEY_MARKET_DAYS_PER_YEAR, TRADING_DAYS_PER_YEAR

# Daily returns, errors and alphas below this are treated as floating-point noise.
NOISE_TOLERANCE = 1e-12


def finite(value: Column) -> Column:
    """Replace NaN and infinities with null. Relies on Spark ordering NaN above infinity."""
    return F.when(F.abs(value) < math.inf, value)


def is_price(value: Column) -> Column:
    """Check whether a value is finite and positive. Both predicates push down to Parquet scans."""
    return (value > 0) & (value < math.inf)


def round_half_even(value: Column, decimals: int) -> Column:
    """Round the binary value as NumPy does; `bround` would round its decimal representation."""
    scale = 10**decimals
    return F.rint(value * scale) / scale


def period_return(annual_rate: Column, days: int = 1) -> Column:
    """Convert an annual rate, given as a fraction, to a return over `days` of a 360-day year."""
    return F.pow(1 + annual_rate, days / MONEY_MARKET_DAYS_PER_YEAR) - 1


def annualize_volatility(daily_stddev: Column) -> Column:
    """Scale the standard deviation of daily returns to a trading year."""
    return daily_stddev * math.sqrt(TRADING_DAYS_PER_YEAR)


def t_value(estimate: Column, std_error: Column) -> Column:
    """Return the t-statistic, or null if the standard error is below `NOISE_TOLERANCE`."""
    return F.when(std_error >= NOISE_TOLERANCE, F.try_divide(estimate, std_error))


def double_sql(value: float) -> str:
    """Format a finite number as a SQL double literal without losing precision."""
    return f"({float(value)!r}D)"


def weighted_sum_sql(weights: Iterable[float], columns: Iterable[str]) -> str:
    """Build a SQL expression for the weighted sum of `columns`."""
    terms = [
        f"{double_sql(w)} * {name}" for w, name in zip(weights, columns, strict=True)
    ]
    return f"({' + '.join(terms)})"
