"""Compute trailing price bars and drawdowns from price histories."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factorloom.functions.dates import date_literal
from factorloom.functions.numeric import NOISE_TOLERANCE
from factorloom.operators.closes import closes_by_symbol, filter_valid_records

# Default look-back in months for each bar frequency.
LOOK_BACK_MONTHS = {"daily": 1, "weekly": 6, "monthly": 12}


def bar_start(frequency: str) -> Column:
    """Truncate ``trade_date`` to the start of its daily, weekly (Monday) or monthly bar."""
    if frequency == "daily":
        return F.col("trade_date")
    return F.trunc("trade_date", {"weekly": "week", "monthly": "month"}[frequency])


def build_trailing_bars(
    log: DataFrame,
    look_back: Mapping[str, int] = LOOK_BACK_MONTHS,
    end: date | None = None,
) -> DataFrame:
    """Build closing-price bars per symbol and frequency, over each frequency's look-back months.

    All windows end on `end`, which defaults to the latest date with a close. The scan is filtered
    to the longest window.
    """
    if end is None:
        end = filter_valid_records(log).agg(F.max("trade_date")).collect()[0][0]
    end_date = date_literal(end)
    trade_date = F.col("trade_date")

    def in_window(months: int) -> Column:
        return (trade_date > F.add_months(end_date, -months)) & (trade_date <= end_date)

    bars = [
        F.struct(
            F.lit(frequency).alias("frequency"),
            F.when(in_window(months), bar_start(frequency)).alias("bar_start"),
        )
        for frequency, months in look_back.items()
    ]
    return (
        closes_by_symbol(log.filter(in_window(max(look_back.values()))))
        .select("*", F.inline(F.array(*bars)))
        .dropna(subset="bar_start")
        .groupBy("frequency", "symbol", "bar_start")
        .agg(
            F.expr("max(trade_date) AS last_date"),
            F.expr("max_by(close_price, trade_date) AS close_price"),
            F.expr("count(*) AS n_closes"),
        )
    )


def compute_drawdowns(closes: DataFrame) -> DataFrame:
    """Compute each symbol's total return and maximum drawdown, with its peak and trough dates."""
    running_window = (
        "(PARTITION BY symbol ORDER BY trade_date ROWS UNBOUNDED PRECEDING)"
    )
    full_window = (
        "(PARTITION BY symbol ORDER BY trade_date "
        "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"
    )
    # Minimizing (negated price, date) selects the highest price, breaking ties by earliest date.
    peak = f"min(struct(-close_price AS negated, trade_date)) OVER {running_window}"
    is_max_drawdown = f"worst > 0 AND worst - drawdown <= {NOISE_TOLERANCE}"
    gross_return = "max_by(close_price, trade_date) / min_by(close_price, trade_date)"
    drawdowns = (
        closes.selectExpr("symbol", "trade_date", "close_price", f"{peak} AS peak")
        .selectExpr("*", "1 + close_price / peak.negated AS drawdown")
        .selectExpr("*", f"max(drawdown) OVER {full_window} AS worst")
        .selectExpr("*", f"if({is_max_drawdown}, trade_date, NULL) AS trough")
    )
    return drawdowns.groupBy("symbol").agg(
        F.expr(f"{gross_return} - 1 AS total_return"),
        F.expr("max(drawdown) AS max_drawdown"),
        F.expr("min_by(peak.trade_date, trough) AS peak_date"),
        F.expr("min(trough) AS trough_date"),
    )
