"""Jobs for historical data: responses and closes across all runs, and legacy and wide tables."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorloom.config import RefreshConfig
from factorloom.operators import request_tables, responses, wide
from factorloom.operators.closes import CLOSE_KEY, build_price_histories
from factorloom.operators.quality import screen_histories
from factorloom.plans.refresh import finished_runs
from factorloom.session import run_in_parallel, materialize, spool
from factorloom.sources.landing import Landing
from factorloom.sources.sheets import SheetExport
from factorloom.sources.store import Store
from factorloom.sources.table import PARTITION_BY_MONTH, PARTITION_BY_SECTOR

log = logging.getLogger(__name__)


def validate_responses(landing: Landing, store: Store) -> DataFrame:
    """Return each request's status and write rejects, with payloads, to the ``quarantine`` report."""
    classified = responses.response_statuses(
        landing.table("fundamentals_payloads"), landing.table("price_payloads")
    )
    statuses, counts = responses.materialize_with_status_counts(
        classified.distinct(), materialize
    )
    log.info("responses by status: %s", counts)
    store.write_report("quarantine", statuses.filter("status != 'ok'"))
    return statuses.drop("payload")


def ingest_prices(
    landing: Landing, store: Store, config: RefreshConfig = RefreshConfig()
) -> DataFrame:
    """Return the latest close per symbol and date across all runs, and report rejected records."""
    parsed = spool(responses.parse_prices(landing.table("price_payloads")))
    closes, *_ = run_in_parallel(
        landing.spark,
        lambda: responses.latest_closes(
            responses.accepted_responses(parsed), config.time_zone
        ),
        lambda: store.write_report(
            "rejected_at_ingest", responses.rejected_responses(parsed)
        ),
        lambda: store.write_report(
            "undated_at_ingest", responses.out_of_range_candles(parsed)
        ),
    )
    return closes


def compare_latest_runs(
    landing: Landing, config: RefreshConfig = RefreshConfig()
) -> DataFrame:
    """Diff each symbol's closes between the two latest finished runs; empty if there are fewer."""
    runs = finished_runs(landing)
    old_run, new_run = runs[-2:] if len(runs) >= 2 else (None, None)
    payloads = landing.table("price_payloads").filter(
        F.col("snapshot_id").isin(old_run, new_run)
    )
    accepted = responses.accepted_responses(
        materialize(responses.parse_prices(payloads))
    )
    candles = responses.explode_valid_candles(accepted, config.time_zone)
    return responses.find_price_revisions(candles, old_run, new_run)


class PriceHistory:
    """The ``price_history`` table. Merges never delete rows and rewrite only the affected months."""

    def __init__(self, store: Store) -> None:
        self.table = store.table("price_history", PARTITION_BY_MONTH)

    def start(self, closes: DataFrame) -> None:
        """Overwrite the table with `closes`, which must have one row per symbol and date."""
        self.table.replace(self._rows(closes, "kept"))

    def merge(self, updates: DataFrame) -> DataFrame:
        """Atomically upsert closes and return the updated table.

        ``outcome`` records this merge's effect on a row, and ``previous_close`` the replaced value.
        """
        affected_partitions = self.table.merge(
            self._rows(updates, "inserted"), self._combine
        )
        is_affected = F.expr(PARTITION_BY_MONTH).isin(affected_partitions)
        return self.table.read().withColumns(
            {
                "outcome": F.when(is_affected, F.col("outcome")).otherwise("kept"),
                "previous_close": F.when(is_affected, F.col("previous_close")),
            }
        )

    @staticmethod
    def _rows(closes: DataFrame, outcome: str) -> DataFrame:
        return closes.selectExpr(
            *CLOSE_KEY,
            "close_price",
            f"'{outcome}' AS outcome",
            "double(NULL) AS previous_close",
        )

    @staticmethod
    def _combine(existing: DataFrame, updates: DataFrame) -> DataFrame:
        joined = existing.selectExpr(*CLOSE_KEY, "close_price AS old").join(
            updates.selectExpr(*CLOSE_KEY, "close_price AS new"),
            list(CLOSE_KEY),
            "full",
        )
        return joined.selectExpr(
            *CLOSE_KEY,
            "coalesce(new, old) AS close_price",
            """CASE WHEN old IS NULL THEN 'inserted'
                    WHEN new IS NULL THEN 'kept'
                    WHEN new = old THEN 'unchanged'
                    ELSE 'updated' END AS outcome""",
            "if(new != old, old, NULL) AS previous_close",
        )


def serve_requests(records: DataFrame, requests: DataFrame, store: Store) -> DataFrame:
    """Build bars from price records for each history request and write ``requested_bars``.

    Requests that are invalid or match no prices are written to the ``unanswered_requests`` report.
    """
    validated = spool(request_tables.validate_requests(requests, records))
    bars = store.write_table(
        "requested_bars", request_tables.requested_bars(validated, records)
    )
    store.write_report(
        "unanswered_requests", request_tables.unanswered_requests(validated, bars)
    )
    return bars


def export_wide_sheets(
    price_log: DataFrame, store: Store, width: int = wide.SHEET_COLUMNS
) -> DataFrame:
    """Export the screened closes as wide sheets to ``exports/wide_prices``; read the cells back."""
    histories = materialize(build_price_histories(price_log))
    stocks = screen_histories(histories).filter("kept")
    export = SheetExport(store.export("wide_prices"))
    export.replace(spool(wide.sheet_lines(stocks, wide.sheet_layout(stocks, width))))
    return wide.sheet_cells(export.lines(), export.index())


def import_wide_dumps(landing: Landing, store: Store) -> DataFrame:
    """Unpivot the wide dumps into ``imported_prices``, partitioned by sector, and return the table."""
    lines = landing.table("wide_price_lines")
    closes = wide.dumps_to_closes(lines).repartitionByRange(
        "sector", "symbol", "trade_date"
    )
    imported, _ = run_in_parallel(
        landing.spark,
        lambda: store.write_table("imported_prices", closes, PARTITION_BY_SECTOR),
        lambda: store.write_report(
            "lines_with_bad_dates", wide.lines_with_bad_dates(lines)
        ),
    )
    return imported
