"""Classify raw fundamentals and price responses, and extract their metrics and closing prices.

A response's ``status`` is the first of these that applies:

- ``no_response``: the request returned no body.
- ``malformed``: the body is not a single complete JSON object.
- ``ok``: it has metrics for the requested symbol, or candles and ``"empty": false``.
- ``empty``: the service reports that there is no price history.
- ``unknown``: anything else, such as an error object or an entry for another ticker.

A body that passes strict parsing is parsed once; only the rest go through the slower fallback
checks. The parsers keep the raw payload only for rejected responses. Materialize their output
before filtering it, or predicate pushdown duplicates the JSON parsing in the filter.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factorloom.config import EXCHANGE_TIME_ZONE
from factorloom.functions import payloads
from factorloom.functions.dates import epoch_to_date, is_valid_epoch_ms
from factorloom.functions.numeric import finite, is_price
from factorloom.functions.symbols import clean_symbol
from factorloom.operators.joins import LookupTable
from factorloom.operators.ranking import deduplicate_by_max, with_running_extreme
from factorloom.operators.timeseries import unpack_histories, num_partitions_for_unpack
from factorloom.session import materialize, write_with_metrics

FUNDAMENTALS_FEED = "fundamentals"
PRICES_FEED = "prices"
STATUSES = ("ok", "no_response", "malformed", "empty", "unknown")
ENVELOPE_COLUMNS = ("request_id", "snapshot_id", "symbol", "fetched_at")

# Deduplication order for a date's candles: latest run, request and timestamp, then highest close.
CANDLE_PRECEDENCE = ("snapshot_id", "request_id", "instant", "close_price")

# Maps each metric's column name to its JSON field in the response.
METRIC_JSON_FIELDS = {
    "market_cap": "marketCap",
    "book_value_per_share": "bookValuePerShare",
    "shares_outstanding": "sharesOutstanding",
}

# Symbols with more distinct histories than this are skewed keys, so their histories are exploded
# before the shuffle and deduplicated across all tasks.
MAX_PACKED_RESPONSES = 256

_EXPLODE_CANDLES_SQL = "inline(arrays_zip(instants, closes)) AS (instant, close_price)"


def parse_fundamentals(responses: DataFrame) -> DataFrame:
    """Parse fundamentals responses into a ``status`` and three metric columns."""
    metrics = F.col("figures")
    strict_body = F.col("flawless")
    symbol = F.col("symbol")
    strict_metrics = F.when(
        strict_body.isNotNull(), F.try_element_at(strict_body, symbol)["fundamental"]
    )
    parsed_df = _with_strictly_parsed_body(
        responses, payloads.FUNDAMENTALS_BODY_SCHEMA
    ).withColumn(
        "figures",
        strict_metrics.otherwise(
            payloads.fundamental_figures(F.col("payload"), symbol)
        ),
    )
    status = _parse_error_status().when(metrics.isNotNull(), "ok").otherwise("unknown")
    value_cols = [
        finite(metrics[field]).alias(name) for name, field in METRIC_JSON_FIELDS.items()
    ]
    return _select_with_status(parsed_df, FUNDAMENTALS_FEED, status, value_cols)


def parse_prices(responses: DataFrame) -> DataFrame:
    """Parse price responses into a ``status`` and the candle arrays ``instants`` and ``closes``.

    ``has_undated`` flags responses with a timestamp outside the supported date range.
    """
    value_cols = [
        F.expr("candles.datetime AS instants"),
        F.expr("candles.close AS closes"),
    ]
    all_in_range = is_valid_epoch_ms(F.array_min("instants")) & is_valid_epoch_ms(
        F.array_max("instants")
    )
    classified_df = _classify_price_responses(
        responses, payloads.CANDLE_SCHEMA, value_cols
    )
    return classified_df.withColumn("has_undated", ~all_in_range)


def response_statuses(fundamentals_df: DataFrame, prices_df: DataFrame) -> DataFrame:
    """Union both feeds with a ``status`` for each response, without parsing candle values."""
    price_statuses_df = _classify_price_responses(
        prices_df, payloads.EMPTY_CANDLE_SCHEMA, []
    )
    return (
        parse_fundamentals(fundamentals_df)
        .drop(*METRIC_JSON_FIELDS)
        .unionByName(price_statuses_df)
    )


def materialize_with_status_counts(
    classified_df: DataFrame, materialize_fn: Callable[[DataFrame], DataFrame]
) -> tuple[DataFrame, dict[str, int]]:
    """Materialize responses with `materialize_fn` and count the rows per status in the same pass."""
    return write_with_metrics(
        classified_df,
        materialize_fn,
        **{name: f"count_if(status = '{name}')" for name in STATUSES},
    )


def rejected_responses(parsed_df: DataFrame) -> DataFrame:
    """Return the distinct non-``ok`` responses with their status and raw payload."""
    rejected_df = parsed_df.filter("status != 'ok'").select(
        "feed", *ENVELOPE_COLUMNS, "status", "payload"
    )
    return rejected_df.distinct()


def out_of_range_candles(parsed_df: DataFrame) -> DataFrame:
    """Return candles of ``ok`` responses that fall outside the years 1 to 9999 and yield no close.

    This catches a feed that sends microseconds instead of milliseconds.
    """
    candles_df = parsed_df.filter("status = 'ok' AND has_undated").selectExpr(
        *ENVELOPE_COLUMNS, _EXPLODE_CANDLES_SQL
    )
    return candles_df.filter(~is_valid_epoch_ms(F.col("instant"))).distinct()


def accepted_responses(parsed_df: DataFrame) -> DataFrame:
    """Return the ``ok`` responses with normalized symbols."""
    accepted_df = parsed_df.filter("status = 'ok'").withColumn(
        "symbol", clean_symbol(F.col("symbol"))
    )
    return accepted_df.drop("feed", "fetched_at", "status", "payload", "has_undated")


def latest_response_per_symbol(accepted_df: DataFrame) -> DataFrame:
    """Return the latest accepted response for each symbol, ordered by run and then request."""
    return deduplicate_by_max(accepted_df, ["symbol"], ["snapshot_id", "request_id"])


def explode_valid_candles(
    responses: DataFrame, time_zone: str = EXCHANGE_TIME_ZONE
) -> DataFrame:
    """Explode accepted price responses into candles with a valid timestamp and a positive close."""
    return (
        responses.selectExpr("* EXCEPT (instants, closes)", _EXPLODE_CANDLES_SQL)
        .filter(is_price(F.col("close_price")) & is_valid_epoch_ms(F.col("instant")))
        .withColumn("trade_date", epoch_to_date(F.col("instant"), time_zone))
    )


def build_close_histories(
    responses: DataFrame, time_zone: str = EXCHANGE_TIME_ZONE
) -> DataFrame:
    """Convert each accepted price response into a history with one close per date.

    Keeps the latest candle of each date, breaking ties by highest close. Uses only array functions,
    so there is no shuffle. Most responses already have one valid candle per date in date order,
    and those skip the sort.
    """
    trade_dates = F.transform(
        "instants", lambda instant: epoch_to_date(instant, time_zone)
    )
    is_clean = F.expr(
        """days = sort_array(array_distinct(array_compact(days))) AND array_min(closes) > 0
           AND array_max(closes) < double('inf') AND closes = array_compact(closes)"""
    )
    valid_candles = F.filter(
        F.arrays_zip("days", "instants", "closes"),
        lambda candle: candle["days"].isNotNull() & is_price(candle["closes"]),
    )
    last_per_day_sql = (
        "filter(sorted, (candle, i) -> NOT candle.days <=> get(sorted, i + 1).days)"
    )
    return (
        responses.withColumn("days", trade_dates)
        .withColumn(
            "sorted", F.when(~is_clean.eqNullSafe(True), F.sort_array(valid_candles))
        )
        .withColumn("last", F.expr(last_per_day_sql))
        .selectExpr(
            *responses.drop("instants", "closes").columns,
            "coalesce(last.days, days) AS dates",
            "coalesce(last.closes, closes) AS values",
        )
        # Drop empty histories with a generator. A filter would be pushed down through the
        # projections above and re-evaluate them in every array iteration.
        .selectExpr("inline(if(size(dates) > 0, array(struct(*)), NULL))")
    )


def latest_closes(
    responses: DataFrame,
    time_zone: str = EXCHANGE_TIME_ZONE,
    max_packed: int = MAX_PACKED_RESPONSES,
) -> DataFrame:
    """Return the close and ``snapshot_id`` from the latest accepted response per symbol and date.

    Retries with the same dates are deduplicated before the shuffle, and histories are shuffled as
    packed arrays.
    """
    order_cols = ["snapshot_id", "request_id"]
    histories_df = deduplicate_by_max(
        build_close_histories(responses, time_zone), ["symbol", "dates"], order_cols
    )
    histories_df = materialize(histories_df)
    skewed_symbols = LookupTable.of(
        histories_df.groupBy("symbol").count().filter(F.col("count") > max_packed)
    )
    flagged_df = skewed_symbols.attach_to(
        histories_df, ["symbol"], "request_id", "left"
    )

    def unpack_and_deduplicate(df: DataFrame) -> DataFrame:
        return deduplicate_by_max(
            unpack_histories(df, ["symbol", *order_cols]),
            ["symbol", "trade_date"],
            order_cols,
        )

    non_skewed_df = flagged_df.filter("count IS NULL").repartition(
        num_partitions_for_unpack(histories_df), "symbol"
    )
    closes_df = unpack_and_deduplicate(non_skewed_df).unionByName(
        unpack_and_deduplicate(flagged_df.filter("count IS NOT NULL"))
    )
    return closes_df.select("symbol", "trade_date", "close_price", "snapshot_id")


def find_price_revisions(
    candles_df: DataFrame, old_run_id: int | None, new_run_id: int | None
) -> DataFrame:
    """Summarize, per symbol, the closes added, removed or revised between two runs.

    A two-for-one split appears as a ``median_ratio`` of new to old closes near 0.5.
    """

    def close_for_run(run_id: int | None) -> Column:
        run_candle = F.when(
            F.col("snapshot_id") == run_id, F.struct(*CANDLE_PRECEDENCE)
        )
        return F.max(run_candle)["close_price"]

    paired_df = (
        candles_df.groupBy("symbol", "trade_date")
        .agg(
            close_for_run(old_run_id).alias("old"),
            close_for_run(new_run_id).alias("new"),
        )
        .repartition("symbol")
    )
    return paired_df.groupBy("symbol").agg(
        F.expr("count_if(old IS NULL) AS n_added"),
        F.expr("count_if(new IS NULL) AS n_removed"),
        F.expr("count(new / old) AS n_common"),
        F.expr("count_if(new != old) AS n_revised"),
        F.expr("max(abs(new / old - 1)) AS max_change"),
        F.expr("median(new / old) AS median_ratio"),
    )


def find_pending_requests(
    listings_df: DataFrame, statuses_df: DataFrame, run_ids: Sequence[int]
) -> DataFrame:
    """Return each combination of run, feed and listed symbol that has no ``ok`` response yet."""
    keys = ["snapshot_id", "feed", "symbol"]
    outcomes_df = (
        statuses_df.withColumn("symbol", clean_symbol(F.col("symbol")))
        .select(*keys, "request_id", "status")
        .distinct()
        .groupBy(*keys)
        .agg(
            F.expr("count(*) AS attempts"),
            F.expr("max_by(status, request_id) AS last_status"),
            F.expr("bool_or(status = 'ok') AS succeeded"),
        )
    )
    expected_df = listings_df.withColumn(
        "snapshot_id", F.explode(F.lit(list(run_ids)).cast("array<bigint>"))
    ).withColumn("feed", F.explode(F.lit([FUNDAMENTALS_FEED, PRICES_FEED])))
    return (
        expected_df.join(outcomes_df, keys, "left")
        .filter("succeeded IS NOT TRUE")
        .select(*keys, "sector", "attempts", "last_status")
        .fillna({"attempts": 0, "last_status": "not_requested"})
    )


def match_responses(responses: DataFrame, max_wait_hours: float) -> DataFrame:
    """As-of join each fundamentals response to the next price response of the same run and symbol.

    `responses` must contain each accepted response of both feeds exactly once. A running minimum
    over the price responses, ordered newest to oldest, finds every match without a range join.
    """
    is_price_response = F.col("feed") == PRICES_FEED
    candidates_df = responses.withColumn(
        "offer", F.when(is_price_response, F.struct("fetched_at", "request_id"))
    )
    newest_first = [
        F.desc("fetched_at"),
        is_price_response.desc(),
        F.desc("request_id"),
    ]
    partition_cols = ["snapshot_id", "symbol"]
    running_min_df = with_running_extreme(
        candidates_df, partition_cols, newest_first, "offer", greatest=False
    )
    wait_micros = F.unix_micros("extreme.fetched_at") - F.unix_micros("fetched_at")
    match = F.when(
        wait_micros <= round(max_wait_hours * 3_600_000_000), F.col("extreme")
    )
    return running_min_df.filter(~is_price_response).select(
        F.col("request_id").alias("fundamentals_request_id"),
        "snapshot_id",
        "symbol",
        match["request_id"].alias("price_request_id"),
        match["fetched_at"].alias("price_fetched_at"),
    )


def _classify_price_responses(
    responses: DataFrame, candle_schema: str, value_cols: Sequence[Column]
) -> DataFrame:
    fallback_candles = payloads.parse_candles_lenient(F.col("payload"), candle_schema)
    parsed_df = (
        _with_strictly_parsed_body(responses, payloads.price_body_schema(candle_schema))
        .withColumn(
            "body",
            F.coalesce(
                "flawless", payloads.parse_price_body(F.col("payload"), candle_schema)
            ),
        )
        .withColumn("candles", F.coalesce("body.candles", fallback_candles))
    )
    status = (
        _parse_error_status()
        .when(F.expr("NOT body.empty AND array_size(candles) > 0"), "ok")
        .when(F.expr("body.empty OR array_size(candles) = 0"), "empty")
        .otherwise("unknown")
    )
    return _select_with_status(parsed_df, PRICES_FEED, status, value_cols)


def _with_strictly_parsed_body(responses: DataFrame, body_schema: str) -> DataFrame:
    strict_body = payloads.parse_body_strict(F.col("payload"), body_schema)
    return _ensure_min_partitions(responses).withColumn("flawless", strict_body)


def _parse_error_status() -> Column:
    payload = F.col("payload")
    is_malformed = F.col("flawless").isNull() & ~payloads.is_json_object(payload)
    return F.when(payload.isNull(), "no_response").when(is_malformed, "malformed")


def _select_with_status(
    parsed_df: DataFrame, feed: str, status: Column, value_cols: Sequence[Column]
) -> DataFrame:
    return parsed_df.withColumn("status", status).select(
        F.lit(feed).alias("feed"),
        *ENVELOPE_COLUMNS,
        "status",
        F.expr("if(status = 'ok', NULL, payload) AS payload"),
        *value_cols,
    )


def _ensure_min_partitions(responses: DataFrame) -> DataFrame:
    """Repartition a batch input that has fewer partitions than there are cores.

    JSON compresses so well that a scan can produce too few splits to use every core.
    """
    num_cores = responses.sparkSession.sparkContext.defaultParallelism
    if responses.isStreaming or responses.rdd.getNumPartitions() >= num_cores:
        return responses
    return responses.repartition(num_cores)
