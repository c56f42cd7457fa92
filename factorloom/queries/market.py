"""Input data and configuration for the built-in queries."""

from __future__ import annotations

from dataclasses import dataclass, fields, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorloom.config import ModelConfig, SelectionConfig
from factorloom.operators import fundamentals
from factorloom.plans.model import FactorModel
from factorloom.sources.landing import Landing
from factorloom.sources.store import Store


@dataclass(frozen=True)
class Market:
    """A landing directory and the configuration used to analyze it.

    Attributes:
        store: A refreshed store whose prices and current fundamentals replace the price log and
            the latest archived snapshot. Earlier snapshots are always read from the archive.
    """

    landing: Landing
    store: Store | None = None
    config: ModelConfig = ModelConfig()
    selection: SelectionConfig = SelectionConfig()

    @classmethod
    def of(cls, spark: SparkSession, source: MarketSource) -> Market:
        """Return a `Market` unchanged, or create one with default settings from a landing path."""
        return source if isinstance(source, Market) else cls(Landing(spark, source))

    def model(self, variant: ModelConfig = ModelConfig()) -> FactorModel:
        """Build the factor model, overriding `config` with the non-default fields of `variant`."""
        overrides = {
            field.name: value
            for field in fields(variant)
            if (value := getattr(variant, field.name)) != field.default
        }
        config = replace(self.config, **overrides)
        if self.store is None:
            return FactorModel.from_archive(self.landing, config)
        return FactorModel.from_store(self.store, self.landing, config)

    def price_log(self) -> DataFrame:
        """Return price records. For a store, ``recorded_at`` is derived from refresh run order."""
        if self.store is None:
            return self.landing.table("stock_prices")
        self.store.require_exists()
        recorded_at = F.timestamp_micros(F.coalesce("snapshot_id", F.lit(0)))
        return (
            self.store.prices.read()
            .withColumn("recorded_at", recorded_at)
            .drop("snapshot_id")
        )

    def current_figures(self) -> DataFrame:
        """Return the latest fundamentals and ratios, one row per symbol."""
        if self.store is not None:
            self.store.require_exists()
            return fundamentals.current_figures(self.store.fundamentals.read())
        snapshot_df = fundamentals.latest_snapshot(
            self.landing.table("stored_fundamentals")
        )
        return fundamentals.with_book_to_market(
            fundamentals.deduplicate_snapshots(snapshot_df)
        )


MarketSource = str | Market
