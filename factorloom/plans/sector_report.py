"""Per-sector summary of the factor model fitted on a store."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorloom.config import ModelConfig, SelectionConfig
from factorloom.operators.scoring import score
from factorloom.operators.universe import listed_sectors, listed_stocks
from factorloom.plans import selection
from factorloom.plans.model import FactorModel, warn_on_empty_sectors
from factorloom.session import materialize
from factorloom.sources.landing import Landing
from factorloom.sources.store import Store

_COUNT_AGGREGATES = {
    "n_stored": "count(*)",
    "n_closes": "sum(size(dates))",
    "n_fitted": "count(alpha)",
    "n_scored": "count(objective)",
}


def build_sector_report(
    store: Store,
    landing: Landing,
    model_config: ModelConfig = ModelConfig(),
    selection_config: SelectionConfig = SelectionConfig(),
) -> DataFrame:
    """Fit the store's current data, overwrite its scored results, and summarize each listed sector.

    Each row has the sector's counts of listed, stored, fitted and scored stocks, its number of
    closes, its ``mean_alpha`` (including outliers) and the ``best_symbol`` by objective. A sector
    without prices is flagged ``is_empty`` and logs a warning, but does not fail the fit.
    """
    model = FactorModel.from_store(store, landing, model_config)
    listed_df = listed_sectors(listed_stocks(landing.universe()))
    warn_on_empty_sectors(listed_df, model.histories, store)
    fits = materialize(selection.candidates(model, selection_config))
    store.scored_results.replace(selection.score_rows(score(fits, selection_config)))

    alphas = fits.filter("kind = 'stock'").select("symbol", "alpha")
    objectives = (
        store.scored_results.read()
        .filter("kind = 'stock'")
        .select("symbol", "objective")
    )
    stocks = model.histories.join(alphas, "symbol", "left").join(
        objectives, "symbol", "left"
    )
    best_symbol_expr = (
        "min(struct(objective, symbol)) FILTER (WHERE objective IS NOT NULL).symbol"
    )
    sector_stats = stocks.groupBy("sector").agg(
        *[F.expr(sql).alias(name) for name, sql in _COUNT_AGGREGATES.items()],
        F.avg("alpha").alias("mean_alpha"),
        F.expr(best_symbol_expr).alias("best_symbol"),
    )
    return listed_df.join(sector_stats, "sector", "left").selectExpr(
        "sector",
        "n_symbols AS n_listed",
        *[f"coalesce({name}, 0) AS {name}" for name in _COUNT_AGGREGATES],
        "n_stored IS NULL AS is_empty",
        "mean_alpha",
        "best_symbol",
    )
