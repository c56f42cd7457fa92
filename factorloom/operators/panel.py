"""Panel data for stocks, indices, the market and the six portfolios, aligned to one calendar."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass
from datetime import date
from functools import cached_property, reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorloom.functions.dates import date_literal
from factorloom.functions.numeric import annualize_volatility
from factorloom.operators.calendar import Calendar
from factorloom.operators.portfolios import PORTFOLIOS, build_portfolio_histories
from factorloom.operators.timeseries import unpack_histories, with_returns
from factorloom.session import collect_small

# The key is composite so that a ticker such as BG never collides with a portfolio name.
# The symbol comes first because sorts compare the first key fastest.
SERIES_KEY = ("symbol", "kind")
ALL_KINDS = ("stock", "index", "market", "portfolio")


class EmptyPortfolioError(ValueError):
    """Raised when a size and value portfolio has no priced member, so the factors are undefined."""


@dataclass(frozen=True)
class Panel:
    """A market's price series. All DataFrames are read several times and should be cheap to scan.

    Attributes:
        stocks: Histories of the stocks to model with their ``sector``, bucketed by ``symbol``.
        members: ``symbol``, ``portfolio`` and ``shares_outstanding`` of the portfolios' members.
        indices: Histories of the indices and of the market, keyed by ``kind`` and ``symbol``.
        calendar: Every date on which any series may have a close.
        n_buckets: Number of buckets in `stocks`.
        cap_weighted: Whether portfolios hold all outstanding shares of a member instead of one.
    """

    stocks: DataFrame
    members: DataFrame
    indices: DataFrame
    calendar: Calendar
    n_buckets: int
    cap_weighted: bool = False

    def n_stocks(self) -> int:
        return sum(self._portfolios["n_stocks"].to_pylist())

    def first_common_return(self) -> date | None:
        """Return the date from which every stock has a return, or None if there is no such date."""
        start_dates = self._portfolios["latest_start"].to_pylist()
        return self.calendar.after(max(start_dates, default=self.calendar.first()))

    def require_all_portfolios(self) -> None:
        """Raise `EmptyPortfolioError` listing the portfolios without a priced member, if any."""
        priced = self._portfolios["portfolio"].to_pylist()
        empty = [name for name in PORTFOLIOS if name not in priced]
        if empty:
            raise EmptyPortfolioError(
                f"portfolios without a priced member: {', '.join(empty)}"
            )

    def priced_members(self) -> DataFrame:
        """Return the histories of portfolio members, joined with their membership columns."""
        return self.stocks.join(self.members, "symbol")

    def histories(self, kinds: Collection[str] = ALL_KINDS) -> DataFrame:
        """Return one history per series of the given kinds."""
        return reduce(DataFrame.unionByName, self._stocks(kinds) + self._others(kinds))

    def prices(self, kinds: Collection[str] = ALL_KINDS) -> DataFrame:
        """Return one row per series and calendar date; ``close_price`` is null in gaps."""
        return unpack_histories(
            self.histories(kinds), ["kind", "symbol"], self.calendar.as_array()
        )

    def prices_by_symbol(self, kinds: Collection[str]) -> DataFrame:
        """Return `prices` partitioned so that per-series windows and aggregates need no shuffle.

        The stocks keep their bucketing; only the few other series are repartitioned to match.
        """
        dfs = self._stocks(kinds)
        if other_dfs := self._others(kinds):
            n_partitions = self.n_buckets if dfs else len(kinds)
            # Spark detects that both sides of the union are co-partitioned only in this order.
            non_stocks = reduce(DataFrame.unionByName, other_dfs)
            dfs = [non_stocks.repartition(n_partitions, "symbol"), *dfs]
        histories = reduce(DataFrame.unionByName, dfs)
        return unpack_histories(histories, ["kind", "symbol"], self.calendar.as_array())

    def returns(self, kinds: Collection[str] = ALL_KINDS) -> DataFrame:
        """Return ``filled_price`` and ``ret`` per series on every calendar date but the first."""
        returns = with_returns(self.prices_by_symbol(kinds), SERIES_KEY).drop(
            "close_price"
        )
        return returns.filter(F.col("trade_date") > date_literal(self.calendar.first()))

    def common_returns(self) -> DataFrame:
        """Return the stocks' `returns`, limited to the dates on which every stock has one."""
        is_common = F.col("trade_date") >= date_literal(self.first_common_return())
        return self.returns(["stock"]).filter(is_common)

    def _stocks(self, kinds: Collection[str]) -> list[DataFrame]:
        if "stock" not in kinds:
            return []
        return [self.stocks.selectExpr("'stock' AS kind", "symbol", "dates", "values")]

    def _others(self, kinds: Collection[str]) -> list[DataFrame]:
        dfs = []
        if "index" in kinds or "market" in kinds:
            dfs.append(self.indices.filter(F.col("kind").isin(*kinds)))
        if "portfolio" in kinds:
            portfolios = self.calendar.spark.createDataFrame(
                self._portfolios.drop_null()
            )
            dfs.append(
                portfolios.selectExpr(
                    "'portfolio' AS kind", "portfolio AS symbol", "dates", "values"
                )
            )
        return dfs

    @cached_property
    def _portfolios(self) -> pa.Table:
        """Portfolio histories. At most seven rows: one per portfolio, one for unassigned stocks."""
        shares_held = "shares_outstanding" if self.cap_weighted else "1"
        with_membership = self.stocks.join(self.members, "symbol", "left")
        return collect_small(build_portfolio_histories(with_membership, shares_held))


def find_late_starting_series(returns: DataFrame) -> DataFrame:
    """Return the series with leading null returns and the dates each drops from a common sample."""
    first_returns = returns.groupBy("kind", "symbol").agg(
        F.expr("min(trade_date) FILTER (WHERE ret IS NOT NULL) AS first_return"),
        F.expr("count_if(ret IS NULL) AS n_dates_lost"),
    )
    return first_returns.filter("n_dates_lost > 0")


def volatility_screen(returns: DataFrame, max_volatility: float) -> DataFrame:
    """Compute annualized volatility. A stock ``passes`` below the limit; other kinds always do."""
    stats = returns.groupBy("kind", "symbol").agg(
        F.count("ret").alias("n_returns"),
        annualize_volatility(F.stddev_samp("ret")).alias("volatility"),
    )
    is_below_limit = (F.col("volatility") < max_volatility).eqNullSafe(True)
    return stats.withColumn("passes", (F.col("kind") != "stock") | is_below_limit)
