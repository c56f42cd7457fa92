"""Equity factor analytics on Spark: from landed market data to three-factor fits and buy lists."""

from factorloom.config import ModelConfig, RefreshConfig, SelectionConfig
from factorloom.plans.model import FactorModel
from factorloom.queries.market import Market
from factorloom.session import build_session
from factorloom.sources.catalog import CatalogStore
from factorloom.sources.landing import Landing
from factorloom.sources.store import Store

__all__ = [
    "CatalogStore",
    "FactorModel",
    "Landing",
    "Market",
    "ModelConfig",
    "RefreshConfig",
    "SelectionConfig",
    "Store",
    "build_session",
]
