"""Account simulation with monthly rebalancing in whole shares.

Each month's positions depend on the previous month's closing value, so months run sequentially.
Within a month, accounts and positions are distributed across the cluster, so an account can hold
any number of positions.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorloom.functions.dates import date_literal
from factorloom.operators.joins import LookupTable
from factorloom.session import spool, spool_partitions

# Round share counts to this many decimals first, so summation order cannot affect rounding ties.
SHARE_DECIMALS = 6

_LEDGER_SCHEMA = (
    "account_id bigint, month_start date, start_value double, n_positions bigint, "
    "traded_value double, cash double, end_value double"
)


def build_account_ledger(
    accounts: DataFrame, picks: DataFrame, months: Sequence[date]
) -> DataFrame:
    """Compute each account's value, positions, turnover and cash for `months`, in ascending order.

    An account starts with its ``amount`` in cash. Each month it holds only its `picks` for that
    ``month_start``, buying each at ``first_price`` with a weight of 1 / ``n_stocks``. Positions are
    valued, and sold the next month, at ``last_price``. Rounding may result in negative cash, and
    accounts with a non-positive value buy nothing.
    """
    read_picks_partition = spool_partitions(
        picks, "year(month_start) * 12 + month(month_start)"
    )
    entries = [accounts.sparkSession.createDataFrame([], _LEDGER_SCHEMA).limit(0)]
    closing_values = LookupTable.of(
        accounts.selectExpr("account_id", "amount AS end_value"), spool
    )
    prev_positions = None
    for month in months:
        start_values = closing_values.rows.selectExpr(
            "account_id", "end_value AS start_value"
        )
        month_picks = read_picks_partition(month.year * 12 + month.month)
        positions = _build_positions(
            month_picks, LookupTable(start_values, closing_values.n_bytes)
        )
        entry = start_values.join(
            _aggregate_account_totals(positions, prev_positions), "account_id", "left"
        ).select(
            "account_id",
            date_literal(month).alias("month_start"),
            "start_value",
            F.expr("coalesce(n_positions, 0) AS n_positions"),
            F.expr("coalesce(traded_value, 0) AS traded_value"),
            F.expr("start_value - coalesce(cost, 0) AS cash"),
            F.expr("start_value - coalesce(cost, 0) + coalesce(worth, 0) AS end_value"),
        )
        closing_values = LookupTable.of(entry, spool)
        prev_positions = positions
        entries.append(closing_values.rows)
    return reduce(DataFrame.union, entries)


def _build_positions(picks: DataFrame, start_values: LookupTable) -> DataFrame:
    shares_expr = (
        f"rint(round(start_value / n_stocks / first_price, {SHARE_DECIMALS})) AS shares"
    )
    funded_picks = start_values.attach_to(picks, ["account_id"], "symbol").filter(
        "start_value > 0"
    )
    return funded_picks.selectExpr(
        "account_id", "symbol", shares_expr, "first_price", "last_price"
    )


def _aggregate_account_totals(
    positions: DataFrame, prev_positions: DataFrame | None
) -> DataFrame:
    """Aggregate each account's position count, cost, closing value and net traded value."""
    trade_legs = positions.selectExpr("*", "shares AS change")
    if prev_positions is not None:
        sell_legs = prev_positions.selectExpr(
            "account_id", "symbol", "-shares change", "last_price first_price"
        )
        trade_legs = trade_legs.unionByName(sell_legs, allowMissingColumns=True)
    net_trades = trade_legs.groupBy("account_id", "symbol").agg(
        F.sum("change").alias("change"),
        *[F.max(name).alias(name) for name in ("shares", "first_price", "last_price")],
    )
    return net_trades.groupBy("account_id").agg(
        F.expr("count_if(shares > 0) AS n_positions"),
        F.expr("sum(abs(change) * first_price) AS traded_value"),
        F.expr("sum(shares * first_price) AS cost"),
        F.expr("sum(shares * last_price) AS worth"),
    )
