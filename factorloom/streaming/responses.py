"""Tables updated incrementally from the streams of landed responses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorloom.operators import responses
from factorloom.operators.fundamentals import METRIC_COLUMNS, with_book_to_market
from factorloom.operators.joins import LookupTable
from factorloom.session import collect_distinct_values, run_in_parallel, materialize
from factorloom.sources.store import Store
from factorloom.streaming.changes import ChangeLog
from factorloom.streaming.runner import process_available_batches, quarantine_rows
from factorloom.streaming.upsert import Upsert, filter_by_keys

WINDOWS_PER_PARTITION = 144

_WINDOW_COUNTS_SCHEMA = (
    "feed string, slot timestamp, n_responses bigint, n_failed bigint"
)
_ARRIVALS_SCHEMA = "feed string, request_id bigint, snapshot_id bigint, symbol string, fetched_at timestamp"
_MATCHES_SCHEMA = (
    "fundamentals_request_id bigint, snapshot_id bigint, symbol string, "
    "price_request_id bigint, price_fetched_at timestamp"
)
_LATEST_FUNDAMENTALS_SCHEMA = (
    "request_id bigint, snapshot_id bigint, symbol string, market_cap double, "
    "book_value_per_share double, shares_outstanding double, equity double, book_to_market double"
)


def follow_feed_health(
    fundamentals: DataFrame,
    prices: DataFrame,
    store: Store,
    slide_minutes: int = 10,
    slides_per_window: int = 3,
) -> DataFrame:
    """Update the tumbling-window counts in ``feed_health`` and return them per sliding window.

    Duplicate responses can arrive arbitrarily late. Streaming deduplication would keep every ID in
    executor state forever, and shuffle all duplicates of an ID to a single task. Instead, the IDs
    are stored in a time-partitioned table, and only the partitions a batch affects are recounted.
    """
    slide_duration = f"{slide_minutes} minutes"
    window_duration = f"{slides_per_window * slide_minutes} minutes"
    partition_seconds = WINDOWS_PER_PARTITION * slide_minutes * 60
    requests_table = store.table(
        "judged_requests", f"floor(double(fetched_at) / {partition_seconds})"
    )
    counts_table = store.table(
        "feed_health",
        f"floor(double(slot) / {partition_seconds})",
        _WINDOW_COUNTS_SCHEMA,
    )
    slot = F.window("fetched_at", slide_duration)["start"].alias("slot")
    statuses_df = responses.response_statuses(fundamentals, prices)

    def process_batch(batch_df: DataFrame, _: int) -> None:
        if upsert := Upsert.reducing(
            requests_table, batch_df, batch_df.columns, DataFrame.distinct
        ):
            by_slot = (
                upsert.contents().select("feed", slot, "status").groupBy("feed", "slot")
            )
            n_failed = F.expr("count_if(status != 'ok') AS n_failed")
            counts_table.expire()
            counts_table.replace_partitions(
                by_slot.agg(F.expr("count(*) AS n_responses"), n_failed)
            )
            upsert.commit()

    requests_df = statuses_df.select("feed", "request_id", "fetched_at", "status")
    process_available_batches(requests_df, store, "feed_health", process_batch)
    return (
        counts_table.read()
        .groupBy("feed", F.window("slot", window_duration, slide_duration))
        .agg(
            F.expr("sum(n_responses) AS n_responses"),
            F.expr("sum(n_failed) AS n_failed"),
        )
        .selectExpr("feed", "window.start AS window_start", "n_responses", "n_failed")
        .selectExpr("*", "n_failed / n_responses AS failure_rate")
    )


def follow_matched_responses(
    fundamentals: DataFrame, prices: DataFrame, store: Store, max_wait_hours: float = 6
) -> DataFrame:
    """Update ``matched_responses``, pairing fundamentals responses with subsequent price responses.

    A stream-stream outer join would emit unmatched responses only after the watermark passes, and
    would produce every pair for a heavily retried symbol. Instead, the IDs and timestamps of valid
    responses are stored, and only symbols with new responses in a batch are rematched and appended.
    """
    arrivals_log = ChangeLog(
        store,
        "usable_responses",
        _ARRIVALS_SCHEMA,
        ["feed", *responses.ENVELOPE_COLUMNS],
    )
    matches_log = ChangeLog(
        store, "matched_responses", _MATCHES_SCHEMA, ["fundamentals_request_id"]
    )
    statuses_df = responses.response_statuses(fundamentals, prices).drop("payload")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_df = candidates_df = materialize(
            batch_df.filter("status = 'ok'").drop("status").distinct()
        )
        if not arrivals_log.is_empty():
            keys = LookupTable.of(new_df.select("snapshot_id", "symbol").distinct())
            run_filter = F.col("snapshot_id").isin(
                collect_distinct_values(keys.rows.select("snapshot_id"))
            )
            candidates_df = (
                filter_by_keys(arrivals_log.read().filter(run_filter), keys)
                .unionByName(new_df)
                .distinct()
            )
        matches_log.append(
            responses.match_responses(candidates_df, max_wait_hours), batch_id
        )
        arrivals_log.append(new_df, batch_id)

    process_available_batches(statuses_df, store, "matched_responses", process_batch)
    return matches_log.read()


def follow_fundamentals(fundamentals: DataFrame, store: Store) -> DataFrame:
    """Update ``latest_fundamentals`` with each company's latest valid metrics across all runs."""
    order_by = ["snapshot_id", "request_id"]
    changelog = ChangeLog(
        store, "latest_fundamentals", _LATEST_FUNDAMENTALS_SCHEMA, ["symbol"], order_by
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        parsed_df = materialize(responses.parse_fundamentals(batch_df))
        metrics_df = with_book_to_market(responses.accepted_responses(parsed_df))
        run_in_parallel(
            store.spark,
            lambda: changelog.append(
                responses.latest_response_per_symbol(metrics_df), batch_id
            ),
            lambda: quarantine_rows(
                store,
                "invalid_fundamentals",
                responses.rejected_responses(parsed_df),
                batch_id,
            ),
        )

    process_available_batches(fundamentals, store, "latest_fundamentals", process_batch)
    return changelog.read().select(
        "symbol", "snapshot_id", *METRIC_COLUMNS, "book_to_market"
    )
