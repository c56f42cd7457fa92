"""Resumable end-to-end pipeline: refresh, fit and selection."""

from __future__ import annotations

import hashlib
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from factorloom.config import ModelConfig, RefreshConfig, SelectionConfig
from factorloom.operators.scoring import score
from factorloom.plans import selection
from factorloom.plans.model import FactorModel, model_input_tables
from factorloom.plans.refresh import REFRESH_INPUTS, Refresh
from factorloom.session import run_in_parallel
from factorloom.sources.exports import Export
from factorloom.sources.files import HadoopPath
from factorloom.sources.landing import Landing
from factorloom.sources.store import Store
from factorloom.sources.table import Table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class _StageTracker:
    """Tracks completed stages with marker files in the store, keyed by settings and table versions."""

    store: Store
    label: str

    def run(
        self,
        name: str,
        settings: object,
        tables: Sequence[Table | Export],
        stage_fn: Callable[[], object],
    ) -> None:
        """Run `stage_fn`, unless it completed with these settings and `tables` are unchanged since."""
        if self._marker(name, settings, tables).exists():
            log.info("stage %s of %s is already done", name, self.label)
            return
        stage_fn()
        self._marker(name, settings, tables).create(
            json.dumps({self.label: repr(settings)})
        )

    def _marker(
        self, name: str, settings: object, tables: Sequence[Table]
    ) -> HadoopPath:
        state = repr((self.label, settings, [table.version() for table in tables]))
        digest = hashlib.sha256(state.encode()).hexdigest()[:16]
        return HadoopPath(
            self.store.spark, self.store.progress_path(f"stages/{name}-{digest}.json")
        )


def run_pipeline(
    landing: Landing,
    store: Store,
    refresh_config: RefreshConfig = RefreshConfig(),
    model_config: ModelConfig = ModelConfig(),
    selection_config: SelectionConfig = SelectionConfig(),
    label: str = "latest",
) -> DataFrame:
    """Refresh the store, fit the model, export the scores and buy list, and return the buy list.

    Stages that already completed with the same settings and landing files are skipped. A
    late-arriving response therefore reruns every stage, while new rates rerun only fit and
    selection. Pass a new `label` to force a full rerun.
    """
    stages = _StageTracker(store, label)
    refresh_fingerprint, model_fingerprint = run_in_parallel(
        store.spark,
        lambda: landing.fingerprint(*REFRESH_INPUTS),
        lambda: landing.fingerprint(*model_input_tables(model_config)),
    )
    market_tables = [store.fundamentals, store.prices]
    fits = store.table("model")
    prices = store.table("model_prices")
    exports = [store.export("scored_results"), store.export("buy_list")]

    def refresh() -> None:
        Refresh.of_newest_run(landing, store, refresh_config).run()

    def fit() -> None:
        model = FactorModel.from_store(store, landing, model_config)
        fitted = selection.candidates(model, selection_config)
        latest_prices = model.current_prices()
        run_in_parallel(
            store.spark,
            lambda: fits.replace(fitted),
            lambda: prices.replace(latest_prices),
        )

    def select() -> None:
        scored = score(fits.read(), selection_config)
        selection.export_selection(scored, prices.read(), store, selection_config)

    fit_settings = (model_config, selection_config.max_volatility, model_fingerprint)
    stages.run("refresh", (refresh_config, refresh_fingerprint), market_tables, refresh)
    stages.run("fit", fit_settings, [*market_tables, fits, prices], fit)
    stages.run("select", selection_config, [fits, prices, *exports], select)
    return store.read_export("buy_list")
