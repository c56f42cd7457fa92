"""Build a market's three-factor model from stored data and fit it to every series.

Prices are read and aggregated once into a Parquet table with one price history per stock. The table
is bucketed by symbol, so per-series work needs no shuffle, and column pruning lets steps that need
only dates or sectors skip the prices. Only tables with one row per date are collected to the
driver: the calendar, the index levels, the rates and the factors.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection
from dataclasses import dataclass
from datetime import date
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorloom.config import DAYS_PER_WEEK, TRADING_DAYS_PER_YEAR, ModelConfig
from factorloom.functions.dates import date_literal
from factorloom.functions.numeric import period_return
from factorloom.operators import factors, fundamentals, market, splits
from factorloom.operators.bars import bar_start
from factorloom.operators.calendar import Calendar
from factorloom.operators.closes import (
    bucketed_histories,
    close_to_close_returns,
    current_prices,
    stored_histories,
)
from factorloom.operators.diagnostics import with_fit_results, residual_checks
from factorloom.operators.joins import LookupTable
from factorloom.operators.panel import SERIES_KEY, Panel
from factorloom.operators.portfolios import assign_portfolios
from factorloom.operators.quality import screen_histories, build_sector_calendars
from factorloom.operators.regression import THREE_FACTOR_MODEL
from factorloom.operators.timeseries import (
    interpolate,
    num_partitions_for_rows,
    unpack_histories,
    with_returns,
)
from factorloom.operators.universe import listed_stocks
from factorloom.session import (
    collect_small,
    delete_spooled,
    collect_distinct_values,
    run_in_parallel,
    spool,
    spool_bucketed,
)
from factorloom.sources.landing import Landing
from factorloom.sources.store import Store

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class _PriceData:
    """Price histories for all symbols, the subset to model, and a calendar of all their dates."""

    histories: DataFrame
    stocks: DataFrame
    calendar: Calendar
    n_buckets: int


@dataclass(frozen=True)
class FactorModel:
    """A market's price panel and the results derived from it. Each stage is evaluated lazily.

    Attributes:
        panel: The screened stocks, indices and portfolios, aligned to one calendar.
        histories: Closing prices for all symbols, even screened-out ones, bucketed by symbol.
        ranked: The eligible stocks with their size and value buckets.
        rates: The risk-free rates in use, keyed by ``trade_date``, as an annual ``fraction``.
    """

    config: ModelConfig
    panel: Panel
    histories: DataFrame
    ranked: DataFrame
    rates: pa.Table

    @classmethod
    def from_archive(
        cls, landing: Landing, config: ModelConfig = ModelConfig()
    ) -> FactorModel:
        """Build a model from the price log and the latest archived fundamentals."""

        def load_prices() -> _PriceData:
            records = _filter_date_range(landing.table("stock_prices"), config)
            histories, n_buckets = _write_bucketed_histories(
                bucketed_histories, records, landing, config
            )
            calendars = build_sector_calendars(histories)
            valid_df = screen_histories(
                histories, config.max_missing_dates, calendars
            ).filter("kept")
            calendar = Calendar.of(calendars.rows, F.explode("calendar"))
            return _PriceData(
                histories, valid_df.select(*histories.columns), calendar, n_buckets
            )

        def load_fundamentals() -> DataFrame:
            archive = landing.table("stored_fundamentals")
            return fundamentals.eligible_snapshots(
                fundamentals.latest_snapshot(archive)
            )

        return cls._assemble(landing, config, load_prices, load_fundamentals)

    @classmethod
    def from_store(
        cls, store: Store, landing: Landing, config: ModelConfig = ModelConfig()
    ) -> FactorModel:
        """Build a model from a refreshed store (prices already screened) and the landed indices."""
        store.require_exists()
        return cls.from_tables(
            store.fundamentals.read(), store.prices.read(), landing, config
        )

    @classmethod
    def from_tables(
        cls,
        fundamentals_df: DataFrame,
        closes: DataFrame,
        landing: Landing,
        config: ModelConfig,
    ) -> FactorModel:
        """Build a model from any DataFrames with the store's fundamentals and prices schemas."""

        def load_prices() -> _PriceData:
            prices = _filter_date_range(closes, config)
            bucketed_df, n_buckets = _write_bucketed_histories(
                stored_histories, prices, landing, config
            )
            calendar = Calendar.of(
                bucketed_df, F.explode(F.concat("dates", "other_dates"))
            )
            histories = bucketed_df.filter("size(dates) > 0").drop("other_dates")
            return _PriceData(histories, histories, calendar, n_buckets)

        def load_fundamentals() -> DataFrame:
            return fundamentals.filter_eligible_stocks(
                fundamentals.current_figures(fundamentals_df)
            )

        return cls._assemble(landing, config, load_prices, load_fundamentals)

    @classmethod
    def _assemble(
        cls,
        landing: Landing,
        config: ModelConfig,
        load_prices: Callable[[], _PriceData],
        load_fundamentals: Callable[[], DataFrame],
    ) -> FactorModel:
        def rank_stocks() -> tuple[DataFrame, DataFrame]:
            ranked = assign_portfolios(load_fundamentals())
            members = ranked.select(
                "symbol", "portfolio", "shares_outstanding"
            ).dropna()
            return ranked, LookupTable.of(members).join_side()

        def load_market() -> tuple[pa.Table, pa.Table]:
            index_levels = landing.table("index_prices")
            composite = market.build_market_composite(
                index_levels, config.start, config.end
            )
            return collect_small(market.build_market_histories(composite)), _load_rates(
                landing, config
            )

        spark = landing.spark
        prices, (ranked, members), (indices, rates) = run_in_parallel(
            spark, load_prices, rank_stocks, load_market
        )
        calendar = Calendar(
            spark, [*prices.calendar.dates, *indices["dates"][0].as_py()]
        )
        if config.rate_rows is None:
            rates = _trim_rates_to_dates(rates, calendar.dates[1:])
        panel = Panel(
            stocks=prices.stocks,
            members=members,
            indices=spark.createDataFrame(indices),
            calendar=calendar,
            n_buckets=prices.n_buckets,
            cap_weighted=config.cap_weighted,
        )
        return cls(config, panel, prices.histories, ranked, rates)

    def daily_factors(self) -> DataFrame:
        """Return ``rf`` and the three factors for each date with a return or rate, gaps unfilled."""
        rates = self._frame(self.rates).withColumn(
            "rf", period_return(F.col("fraction"))
        )
        return factors.derive_factors(
            self.panel.returns(["market", "portfolio"]), rates
        )

    def observed_factors(self) -> DataFrame:
        """Materialize `daily_factors` and return it with a broadcast hint."""
        return F.broadcast(self._frame(collect_small(self.daily_factors())))

    def sample_factors(self) -> DataFrame:
        """Return the interpolated factors and calendar ``position`` for each sample date."""
        return self._frame(self._sample_factors)

    def sample_dates(self) -> list[date]:
        return self._sample_factors["trade_date"].to_pylist()

    def sample_positions(self) -> range:
        """Return the sample's positions, a contiguous range through the model calendar's end."""
        return range(
            len(self._calendar) - self._sample_factors.num_rows, len(self._calendar)
        )

    def factor_matrix(self) -> np.ndarray:
        """Return the interpolated factors as a matrix with one row per sample date."""
        return np.column_stack([self._sample_factors[name] for name in factors.FACTORS])

    def factor_covariance(self) -> np.ndarray:
        """Return the annualized factor covariance matrix, or zeros with fewer than two dates."""
        matrix = self.factor_matrix()
        if len(matrix) < 2:
            return np.zeros((len(factors.FACTORS), len(factors.FACTORS)))
        return TRADING_DAYS_PER_YEAR * np.cov(matrix.T)

    def sample(self, kinds: Collection[str] = ("stock", "index")) -> DataFrame:
        """Join each series' interpolated returns to the interpolated factors on the sample dates."""
        interpolated_df = interpolate(
            self.panel.returns(kinds), SERIES_KEY, "ret", self._calendar
        )
        df = interpolated_df.join(F.broadcast(self.sample_factors()), "position")
        return (
            df.withColumn("ret", F.expr("ret - rf"))
            if self.config.excess_returns
            else df
        )

    def candidate_sample(self, stocks_only: bool = False) -> DataFrame:
        """Return the sample for the series to fit. Raises if a portfolio has no priced member."""
        self.panel.require_all_portfolios()
        include_indices = self.config.fit_indices and not stocks_only
        return self.without_excluded(
            self.sample(["stock", "index"] if include_indices else ["stock"])
        )

    def without_excluded(self, df: DataFrame) -> DataFrame:
        return df.filter(~F.col("symbol").isin(*self.config.excluded_symbols))

    def fits(self, stocks_only: bool = False) -> DataFrame:
        """Return alpha, the three betas, ``rsquared`` and ``n_obs`` for each candidate series."""
        return THREE_FACTOR_MODEL.fit(
            self.candidate_sample(stocks_only), ["kind", "symbol"]
        )

    def own_returns(self) -> DataFrame:
        """Compute close-to-close returns for each symbol on its own trading dates."""
        return close_to_close_returns(unpack_histories(self.histories, ["symbol"]))

    def own_date_fits(self) -> DataFrame:
        """Fit each symbol on its close-to-close returns, without interpolation or screening."""
        return fit_on_available_dates(self.own_returns(), self.observed_factors())

    def weekly_fits(self) -> DataFrame:
        """Fit each stock on weekly returns, using the weeks in which all factors are available."""
        week = bar_start("weekly").alias("trade_date")

        def compute_weekly_returns(kinds: Collection[str]) -> DataFrame:
            last_close = F.expr(
                "max_by(close_price, if(close_price IS NULL, NULL, trade_date))"
            )
            bars = self.panel.prices_by_symbol(kinds).groupBy(*SERIES_KEY, week)
            return with_returns(bars.agg(last_close.alias("close_price")), SERIES_KEY)

        last_rate = F.max_by("fraction", "trade_date")
        quotes_by_week = self._frame(self.rates).dropna().groupBy(week)
        rates = quotes_by_week.agg(period_return(last_rate, DAYS_PER_WEEK).alias("rf"))
        weekly_factors = factors.derive_factors(
            compute_weekly_returns(["market", "portfolio"]), rates
        )
        broadcast_factors = F.broadcast(self._frame(collect_small(weekly_factors)))
        return fit_on_available_dates(
            compute_weekly_returns(["stock"]), broadcast_factors
        )

    def current_prices(self) -> DataFrame:
        """Return the latest close of each stock and index, keyed by ``kind`` and ``symbol``."""
        return current_prices(self.panel.histories(["stock", "index"]))

    def with_sectors(self, df: DataFrame) -> DataFrame:
        """Add ``sector`` (null for non-stocks). Intended for inputs with few rows per series."""
        joined_df = df.join(self.histories.select("symbol", "sector"), "symbol", "left")
        return joined_df.withColumn(
            "sector", F.expr("if(kind = 'stock', sector, NULL)")
        )

    def with_stock_details(self, df: DataFrame) -> DataFrame:
        """Filter to rows of kind ``stock`` and add ``sector`` and ``current_price``."""
        stocks = df.filter("kind = 'stock'").drop("kind")
        return stocks.join(current_prices(self.histories), "symbol")

    def stock_risks(self) -> DataFrame:
        """Return coefficients, ``specific_volatility`` and ``current_price`` per fitted stock."""
        residual_stats = residual_checks(
            with_fit_results(self.candidate_sample(stocks_only=True))
        )
        columns = [
            "symbol",
            *THREE_FACTOR_MODEL.coefficients,
            "specific_volatility",
            "current_price",
        ]
        return self.with_stock_details(residual_stats).select(*columns)

    @cached_property
    def _calendar(self) -> Calendar:
        """The model calendar: the union of return dates and rate dates."""
        price_calendar = self.panel.calendar
        return Calendar(
            price_calendar.spark,
            [*price_calendar.dates[1:], *self.rates["trade_date"].to_pylist()],
        )

    @cached_property
    def _sample_factors(self) -> pa.Table:
        """The interpolated factors on the sample dates, sorted by position.

        Interpolation leaves only leading gaps, so a common sample begins with the latest-starting
        series. The factors themselves start only once the indices and portfolios have returns.
        """
        interpolated_df = factors.interpolate_factors(
            self.daily_factors(), self._calendar
        )
        if self.config.common_sample:
            start = date_literal(self.panel.first_common_return())
            interpolated_df = interpolated_df.filter(F.col("trade_date") >= start)
        return collect_small(interpolated_df).sort_by("position")

    def _frame(self, table: pa.Table) -> DataFrame:
        return self.histories.sparkSession.createDataFrame(table)


def analyse_store(
    store: Store, landing: Landing, config: ModelConfig = ModelConfig()
) -> DataFrame:
    """Fit a refreshed store, write the ``model`` and ``residuals`` tables, and return the latter.

    The sample is built and fitted once, and each table selects its columns from that result.
    Sectors are joined while the series are still bucketed by symbol, to avoid shuffling daily rows.
    """
    model = FactorModel.from_store(store, landing, config)
    warn_on_empty_sectors(listed_stocks(landing.universe()), model.histories, store)
    fit_columns = [
        "kind",
        "symbol",
        *THREE_FACTOR_MODEL.coefficients,
        "rsquared",
        "n_obs",
    ]
    sample = model.candidate_sample().drop("position", "rf")
    fits_with_rows = THREE_FACTOR_MODEL.fit_gathered(sample, SERIES_KEY).select(
        *fit_columns, "_rows"
    )
    series_fits = spool(model.with_sectors(fits_with_rows))
    residuals = (
        series_fits.selectExpr("*", "inline(_rows)")
        .withColumn("fitted", THREE_FACTOR_MODEL.prediction())
        .select("kind", "symbol", "trade_date", "sector", "ret", "fitted")
        .withColumn("residual", F.expr("ret - fitted"))
    )
    stored_residuals, _ = run_in_parallel(
        store.spark,
        lambda: store.write_table("residuals", residuals),
        lambda: store.write_table("model", series_fits.select(*fit_columns)),
    )
    delete_spooled(series_fits)
    return stored_residuals


def warn_on_empty_sectors(
    listed_df: DataFrame, prices_df: DataFrame, store: Store
) -> None:
    """Warn about listed sectors with no prices and write them to ``sectors_without_prices``."""
    empty_sectors = listed_df.select("sector").subtract(
        prices_df.select("sector").distinct()
    )
    store.write_report("sectors_without_prices", empty_sectors)
    for sector in collect_distinct_values(
        store.report("sectors_without_prices").read()
    ):
        log.warning("sector %s has no prices and is left out of the model", sector)


def model_input_tables(config: ModelConfig) -> list[str]:
    """Return the names of the landing tables needed to build a model from a store."""
    split_repair_tables = ["stored_fundamentals"] if config.repair_splits else []
    return ["index_prices", "bill_rates", *split_repair_tables]


def fit_on_available_dates(
    returns: DataFrame, observed_factors: DataFrame
) -> DataFrame:
    """Fit each symbol on dates with a return and all factors, retaining symbols that have none."""
    return THREE_FACTOR_MODEL.fit(
        returns.join(observed_factors, "trade_date", "left"), ["symbol"]
    )


def _write_bucketed_histories(
    build_histories: Callable[[DataFrame, int], DataFrame],
    prices: DataFrame,
    landing: Landing,
    config: ModelConfig,
) -> tuple[DataFrame, int]:
    """Write price histories bucketed by symbol and return them with the bucket count.

    Each task unpacks and sorts a whole bucket, so the count is based on rows rather than bytes.
    """
    max_buckets = int(landing.spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    n_buckets = min(num_partitions_for_rows(landing.spark, prices.count()), max_buckets)
    histories = spool_bucketed(build_histories(prices, n_buckets), "symbol", n_buckets)
    if config.repair_splits:
        fundamentals_df = fundamentals.deduplicate_snapshots(
            landing.table("stored_fundamentals")
        )
        detected_splits = splits.detect_splits(
            histories.filter("size(dates) > 0"), fundamentals_df
        )
        adjusted = splits.split_adjusted_histories(
            histories, detected_splits
        ).repartition(n_buckets, "symbol")
        histories = spool_bucketed(adjusted, "symbol", n_buckets)
    return histories, n_buckets


def _filter_date_range(
    df: DataFrame, config: ModelConfig, date_column: str = "trade_date"
) -> DataFrame:
    if not config.clip_inputs:
        return df
    return df.filter(
        (F.col(date_column) >= config.start) & (F.col(date_column) < config.end)
    )


def _load_rates(landing: Landing, config: ModelConfig) -> pa.Table:
    quotes = _filter_date_range(landing.table("bill_rates"), config, "rate_date")
    if config.rate_rows is not None:
        quotes = market.latest_rates(quotes, config.rate_rows)
    fraction_expr = "annual_rate / 100" if config.rates_in_percent else "annual_rate"
    rates = market.risk_free_rates(quotes, config.rate_column)
    return collect_small(
        rates.selectExpr("rate_date AS trade_date", f"{fraction_expr} AS fraction")
    )


def _trim_rates_to_dates(rates: pa.Table, dates: list[date]) -> pa.Table:
    """Filter rates to the inclusive range spanned by `dates`, which must be sorted ascending."""
    rate_dates = rates["trade_date"].to_pylist()
    in_range = [bool(dates) and dates[0] <= day <= dates[-1] for day in rate_dates]
    return rates.filter(pa.array(in_range, pa.bool_()))
