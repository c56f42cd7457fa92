"""The recurring refresh, which syncs the store with refresh runs as their responses land.

Each call has three steps per feed. One stream parses new responses exactly once into an inbox
partitioned by run. A second stream reads the inbox and adds each micro-batch to the counts of
valid responses per run and sector. The store is then updated wherever those counts differ from
the last recorded sync state. An older run is therefore read only if a sector must fall back to it.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorloom.config import RefreshConfig
from factorloom.operators import responses
from factorloom.operators.quality import require_unique
from factorloom.operators.universe import listed_stocks
from factorloom.plans import refresh
from factorloom.session import (
    collect_small,
    collect_distinct_values,
    run_in_parallel,
    materialize,
    unsorted_writes,
)
from factorloom.sources.landing import Landing
from factorloom.sources.store import Store
from factorloom.sources.table import Table
from factorloom.streaming.runner import (
    append_new_rows,
    process_available_batches,
    read_log_stream,
    quarantine_rows,
)

_RESPONSE_COUNTS_SCHEMA = (
    "snapshot_id bigint, sector string, n_responses bigint, last_batch bigint"
)
_SYNC_STATE_SCHEMA = (
    "sector string, members_hash bigint, n_responses map<bigint, bigint>"
)


def recurring_refresh(
    landing: Landing, store: Store, config: RefreshConfig = RefreshConfig()
) -> DataFrame:
    """Ingest new responses, apply the finished runs, and return a summary of each stored symbol.

    Each sector, and the fundamentals table, gets its rows from the latest finished run that yields
    any. Existing rows from a newer run are preserved, as are rows that another job wrote for a
    sector that no run covers. Rejected responses remain in the inbox with their status and payload.
    """
    listed_df, finished_runs = run_in_parallel(
        landing.spark,
        lambda: materialize(listed_stocks(landing.universe()).drop("n_listings")),
        lambda: refresh.finished_runs(landing),
    )

    def ingest_feed(name: str, parse_fn: Callable[[DataFrame], DataFrame]) -> _Backlog:
        parsed_df = parse_fn(landing.stream(name))
        inbox_df = append_new_rows(parsed_df, store, f"{name}_inbox", "snapshot_id")
        counts_df = _update_response_counts(
            read_log_stream(store, f"{name}_inbox", inbox_df.schema),
            listed_df,
            store,
            name,
        )
        sync_state_table = store.table(f"{name}_applied", schema=_SYNC_STATE_SCHEMA)
        finished_counts_df = counts_df.filter(F.col("snapshot_id").isin(finished_runs))
        return _Backlog.measure(
            inbox_df, listed_df, finished_counts_df, sync_state_table
        )

    def sync_fundamentals() -> None:
        _update_fundamentals(
            ingest_feed("fundamentals_payloads", responses.parse_fundamentals), store
        )

    def sync_prices() -> None:
        _update_prices(
            ingest_feed("price_payloads", responses.parse_prices), store, config
        )

    # Sorting by run would buffer all candles of an input split, at ten times its on-disk size.
    with unsorted_writes(landing.spark):
        run_in_parallel(landing.spark, sync_fundamentals, sync_prices)
    return summarize_symbols(store)


def summarize_symbols(store: Store) -> DataFrame:
    """Return the run, close count, last close and book-to-market of each symbol with prices."""
    closes_df = store.prices.read().dropna(subset="close_price")
    summary_df = closes_df.groupBy("symbol", "sector", "snapshot_id").agg(
        F.expr("count(*) AS n_closes"),
        F.expr("max(trade_date) AS last_date"),
        F.expr("max_by(close_price, trade_date) AS last_close"),
    )
    ratios_df = store.fundamentals.read().select("symbol", "book_to_market")
    return summary_df.join(ratios_df, "symbol", "left")


def _update_response_counts(
    inbox_df: DataFrame, listed_df: DataFrame, store: Store, name: str
) -> DataFrame:
    """Add new valid responses to the counts by run and sector (null for unlisted symbols).

    Each row records the last batch applied to it, so a replayed batch is not double-counted.
    """
    counts_table = store.table(f"{name}_tally", schema=_RESPONSE_COUNTS_SCHEMA)
    keys = ["snapshot_id", "sector"]

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if "has_undated" in batch_df.columns:
            quarantine_rows(
                store,
                "undated_in_inbox",
                responses.out_of_range_candles(batch_df),
                batch_id,
            )
        symbol_counts_df = (
            responses.accepted_responses(batch_df)
            .groupBy("snapshot_id", "symbol")
            .count()
        )
        incoming_df = symbol_counts_df.join(listed_df, "symbol", "left").select(
            *keys, "count"
        )
        is_new = f"count(count) > 0 AND (max(last_batch) = {batch_id}) IS NOT TRUE"
        grouped = (
            counts_table.read()
            .unionByName(incoming_df, allowMissingColumns=True)
            .groupBy(*keys)
        )
        counts_table.expire()
        counts_table.replace(
            grouped.agg(
                F.expr(
                    f"coalesce(max(n_responses), 0) + if({is_new}, sum(count), 0) n_responses"
                ),
                F.expr(f"if({is_new}, {batch_id}, max(last_batch)) AS last_batch"),
            )
        )

    process_available_batches(
        inbox_df.drop("payload"), store, f"{name}_tally", process_batch
    )
    return counts_table.read()


@dataclass(frozen=True)
class _Backlog:
    """Changes from a feed's finished runs that have not yet been applied to the store.

    Attributes:
        runs: Finished runs with valid responses, newest first.
        entries: Sync state to write to the `ledger` table once the store is up to date.
        applied: Response counts by sector and run, as currently recorded in `ledger`.
        changed: For each stale sector, the runs whose output may have changed. This includes
            every run if the sector's membership in the ticker list has changed.
    """

    inbox: DataFrame
    listed: DataFrame
    runs: list[int]
    ledger: Table
    entries: DataFrame
    applied: dict[str, dict[int, int]]
    changed: dict[str, set[int]]

    @classmethod
    def measure(
        cls,
        inbox_df: DataFrame,
        listed_df: DataFrame,
        counts_df: DataFrame,
        sync_state_table: Table,
    ) -> _Backlog:
        spark = listed_df.sparkSession
        counts_by_run = "map_from_entries(collect_list(struct(snapshot_id, n_responses))) AS n_responses"
        sectors_df = listed_df.groupBy("sector").agg(
            F.expr("bit_xor(xxhash64(symbol)) AS members_hash")
        )
        new_state_df = sectors_df.join(
            counts_df.groupBy("sector").agg(F.expr(counts_by_run)), "sector", "left"
        )
        runs, old_state, new_state = run_in_parallel(
            spark,
            lambda: collect_distinct_values(counts_df.select("snapshot_id"))[::-1],
            lambda: _collect_entries_by_sector(sync_state_table.read()),
            lambda: _collect_entries_by_sector(new_state_df),
        )

        def find_changed_runs(sector: str) -> set[int]:
            (old_hash, old_counts), (new_hash, new_counts) = (
                state.get(sector, (None, {})) for state in (old_state, new_state)
            )
            return {
                run
                for run in runs
                if old_hash != new_hash or old_counts.get(run) != new_counts.get(run)
            }

        changed = {
            sector: changed_runs
            for sector in old_state | new_state
            if (changed_runs := find_changed_runs(sector))
        }
        applied = {sector: old_state.get(sector, (None, {}))[1] for sector in new_state}
        return cls(
            inbox_df, listed_df, runs, sync_state_table, new_state_df, applied, changed
        )

    def usable(self, run: int) -> DataFrame:
        """Return the accepted responses of one run. Other runs' partitions are pruned."""
        return responses.accepted_responses(
            self.inbox.filter(F.col("snapshot_id") == run)
        )

    def settle(self) -> None:
        """Mark the responses as applied. Call this last, so an earlier failure causes a retry."""
        self.ledger.replace(self.entries)


def _collect_entries_by_sector(
    entries_df: DataFrame,
) -> dict[str, tuple[int, dict[int, int]]]:
    return {
        entry["sector"]: (entry["members_hash"], dict(entry["n_responses"] or ()))
        for entry in collect_small(entries_df).to_pylist()
    }


def _update_fundamentals(backlog: _Backlog, store: Store) -> None:
    if not backlog.changed:
        return
    stored_run = store.fundamentals.read().agg(F.max("snapshot_id")).collect()[0][0]
    for run in sorted(set().union(*backlog.changed.values()), reverse=True):
        if stored_run is not None and run < stored_run:
            break
        latest_df = responses.latest_response_per_symbol(backlog.usable(run))
        fundamentals_df = materialize(
            refresh.fundamentals_rows(latest_df, backlog.listed)
        )
        if require_unique(fundamentals_df, "symbol"):
            store.fundamentals.replace(fundamentals_df)
            break
    backlog.settle()


def _update_prices(backlog: _Backlog, store: Store, config: RefreshConfig) -> None:
    """Update each stale sector from the newest of its changed runs that yields rows.

    A late response can extend a sector's calendar so that none of its symbols passes the screen.
    Only then, and only if this job wrote its rows, is a sector reverted to an older run or cleared.
    """
    if not backlog.changed:
        return
    latest_runs = collect_small(
        store.prices.read().groupBy("sector").agg(F.max("snapshot_id"))
    )
    stored_runs = dict(zip(*latest_runs.to_pydict().values(), strict=True))
    pending_sectors = backlog.changed.keys() & backlog.applied.keys()
    revised_sectors = {
        s
        for s in pending_sectors
        if stored_runs.get(s) in backlog.changed[s] & backlog.applied[s].keys()
    }

    def is_candidate_run(sector: str, run: int) -> bool:
        is_older = stored_runs.get(sector) is not None and run < stored_runs[sector]
        return sector in revised_sectors if is_older else run in backlog.changed[sector]

    selected_df = None
    for run in backlog.runs:
        if sectors := [
            sector for sector in pending_sectors if is_candidate_run(sector, run)
        ]:
            members_df = backlog.listed.filter(F.col("sector").isin(sectors))
            screened_df = refresh.screened_responses(
                backlog.usable(run), members_df, config
            ).filter("kept")
            pending_sectors -= set(
                collect_distinct_values(screened_df.select("sector"))
            )
            selected_df = (
                screened_df
                if selected_df is None
                else selected_df.unionByName(screened_df)
            )
    if selected_df is not None:
        to_clear_df = backlog.listed.filter(
            F.col("sector").isin(revised_sectors & pending_sectors)
        )
        store.prices.replace_partitions(
            refresh.price_rows(selected_df),
            clear=store.prices.partitions_of(to_clear_df),
        )
    backlog.settle()
