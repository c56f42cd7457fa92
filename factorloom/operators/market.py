"""Market-wide inputs: index levels and Treasury bill rates."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorloom.functions.numeric import finite, is_price, period_return

# Indices summed to form the market composite. The feed prefixes each symbol with a caret.
MARKET_INDICES = ("NDX", "NYA", "XMI")


def build_market_composite(
    index_prices: DataFrame, start: date, end: date
) -> DataFrame:
    """Return each index's level and their sum per date, from `start` (inclusive) to `end` (exclusive).

    Duplicate dates resolve to the highest valid close. ``market`` is null if any level is null.
    """
    symbol = F.col("symbol")
    close = F.col("close_price")
    feed_symbols = {name.lower(): f"^{name}" for name in MARKET_INDICES}
    in_date_range = (F.col("trade_date") >= start) & (F.col("trade_date") < end)
    level_cols = [
        F.max(F.when((symbol == feed_symbol) & is_price(close), close)).alias(column)
        for column, feed_symbol in feed_symbols.items()
    ]
    return (
        index_prices.filter(symbol.isin(*feed_symbols.values()) & in_date_range)
        .groupBy("trade_date")
        .agg(*level_cols)
        .selectExpr("*", f"{' + '.join(feed_symbols)} AS market")
    )


def build_market_histories(composite: DataFrame) -> DataFrame:
    """Pack the composite into ``index`` and ``market`` history rows, even if it has no dates."""
    stack_args = [f"'index', '{name}', days.{name.lower()}" for name in MARKET_INDICES]
    stack_args.append("'market', 'market', days.market")
    packed = composite.selectExpr("sort_array(collect_list(struct(*))) AS days")
    return packed.selectExpr(
        f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (kind, symbol, values)",
        "days.trade_date AS dates",
    )


def latest_rates(bill_rates: DataFrame, n_dates: int) -> DataFrame:
    """Return the latest `n_dates` rows of the rate feed, including rows with a missing rate."""
    return bill_rates.orderBy(F.desc("rate_date")).limit(n_dates)


def risk_free_rates(bill_rates: DataFrame, rate_column: str) -> DataFrame:
    """Add daily returns: ``rf`` treats the quote as a fraction, ``rf_from_percent`` as a percentage."""
    quote = F.col(rate_column)
    annual_rate = F.col("annual_rate")
    quotes = bill_rates.select(
        "rate_date", F.when(quote > -1, finite(quote)).alias("annual_rate")
    )
    return quotes.withColumns(
        {
            "rf": period_return(annual_rate),
            "rf_from_percent": period_return(annual_rate / 100),
        }
    )
