"""Detect unadjusted stock splits in stored closes and back-adjust the prices."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factorloom.functions.kernels import NORMAL_MAD
from factorloom.operators.joins import LookupTable
from factorloom.operators.timeseries import unpack_histories
from factorloom.session import materialize

# New shares per old share in standard splits. Their reciprocals are the reverse splits.
SPLIT_RATIOS = (1.25, 1.5, 2, 3, 4, 5, 6, 8, 10, 12, 15, 20, 25, 30, 40, 50, 100)
RARE_SPLIT_RATIOS = (
    4 / 3,
    2.5,
    3.5,
    7,
    9,
    11,
    13,
    14,
    16,
    18,
    35,
    60,
    75,
    80,
    150,
    200,
)

# A price level is the median of three to five closes, so a single bad tick cannot set it.
LEVEL_WINDOW_SIZE = 5
MIN_LEVEL_CLOSES = 3

# Allowed log error between each signal and a standard ratio for low-volatility stocks. For more
# volatile stocks, the price tolerances widen to TOLERANCE_STD_DEVS standard deviations.
SHARE_COUNT_TOLERANCE = 0.04
UNCONFIRMED_JUMP_TOLERANCE = 0.03
CONFIRMED_JUMP_TOLERANCE = 0.08
LEVEL_TOLERANCE = 0.2
TOLERANCE_STD_DEVS = 3.5

# Reported share counts may lag a split by up to this many days.
SHARE_COUNT_LAG_DAYS = 35

_SPLIT_KEY = ("symbol", "trade_date")


def detect_splits(
    histories: DataFrame, fundamentals: DataFrame, counts_follow_splits: bool = False
) -> DataFrame:
    """Return persistent price jumps by ``symbol`` and ``trade_date``, with any ``split_ratio``.

    A split compounds with the day's normal return, so tolerances scale with the stock's volatility
    and the length of any gap. ``evidence`` is null for an unconfirmed jump, and otherwise one of:

    - ``share_count``: shares outstanding in `fundamentals` changed by the ratio soon after, and
      book value per share moved inversely, which rules out a new issue.
    - ``price_only``: the jump is at least twofold, matches the ratio, and the new level persists.
      With `counts_follow_splits` this is not enough if later share counts are known.
    """
    jumps = materialize(_detect_price_jumps(histories))
    share_changes = materialize(
        _share_count_changes(fundamentals.join(jumps, "symbol", "left_semi"))
    )
    coverage = share_changes.groupBy("symbol").agg(
        F.expr("min(since) since"), F.expr("max(as_of) until")
    )
    has_share_counts = F.expr(
        f"since < trade_date AND until >= trade_date + {SHARE_COUNT_LAG_DAYS}"
    )
    is_refuted = has_share_counts.eqNullSafe(True) & F.lit(counts_follow_splits)

    def infer_ratio(ratios: Sequence[float]) -> Column:
        ratio = _nearest_ratio("fall", [ratio for ratio in ratios if ratio >= 2])
        jump_matches = _is_near_ratio(
            "fall", ratio, UNCONFIRMED_JUMP_TOLERANCE, "spread"
        )
        level_matches = _is_near_ratio(
            "level_fall", ratio, LEVEL_TOLERANCE, "level_spread"
        )
        return F.when(jump_matches & level_matches & ~is_refuted, ratio)

    is_persistent = f"abs(ln(fall)) > {TOLERANCE_STD_DEVS} * spread AND abs(ln(level_fall / fall)) < abs(ln(fall)) / 2"
    return (
        jumps.join(_confirm_jumps(jumps, share_changes), list(_SPLIT_KEY), "left")
        .join(coverage, "symbol", "left")
        .withColumn(
            "guessed",
            F.coalesce(infer_ratio(SPLIT_RATIOS), infer_ratio(RARE_SPLIT_RATIOS)),
        )
        .filter(f"ratio IS NOT NULL OR {is_persistent}")
        .selectExpr(
            *_SPLIT_KEY,
            "coalesce(ratio, guessed) AS split_ratio",
            "nvl2(ratio, 'share_count', nvl2(guessed, 'price_only', NULL)) AS evidence",
        )
    )


def split_adjusted_histories(histories: DataFrame, splits: DataFrame) -> DataFrame:
    """Return the histories with every close adjusted to the symbol's latest share basis."""
    values = f"zip_with(dates, values, (day, price) -> {_adjusted_price_sql('price', 'day')})"
    adjusted = F.expr(f"if(splits IS NULL, values, {values})")
    return _with_splits(histories, splits).withColumn("values", adjusted).drop("splits")


def split_adjusted_closes(histories: DataFrame, splits: DataFrame) -> DataFrame:
    """Return each ``close_price`` with its ``adjusted_close``, so the adjustment can be audited.

    ``split_ratio`` and ``evidence`` are set on the first date after a split and null elsewhere.
    ``is_doubtful`` flags a persistent jump that was not adjusted and needs manual review.
    """
    current_split = "get(filter(splits, s -> s.trade_date = trade_date), 0)"
    return unpack_histories(
        _with_splits(histories, splits), ["symbol", "splits"]
    ).selectExpr(
        "symbol",
        "trade_date",
        "close_price",
        f"{_adjusted_price_sql('close_price', 'trade_date')} AS adjusted_close",
        f"{current_split}.split_ratio AS split_ratio",
        f"{current_split}.evidence AS evidence",
        f"{current_split} IS NOT NULL AND {current_split}.evidence IS NULL AS is_doubtful",
    )


def _detect_price_jumps(histories: DataFrame) -> DataFrame:
    """Return each large price move with its before/after ratios and their expected volatility.

    ``fall`` is the ratio of consecutive closes and ``level_fall`` that of the median price levels.
    """
    min_log_move = math.log(min(SPLIT_RATIOS)) - CONFIRMED_JUMP_TOLERANCE
    moves = "transform(values, (price, i) -> abs(ln(get(values, i - 1) / price)))"
    median = "get(sort_array(array_compact(moves)), int((size(moves) - 1) / 2))"
    before = f"slice(values, greatest(i - {LEVEL_WINDOW_SIZE}, 0) + 1, least(i, {LEVEL_WINDOW_SIZE}))"
    after = f"slice(values, i + 1, {LEVEL_WINDOW_SIZE})"
    weekends = "datediff(trunc(trade_date, 'week'), trunc(previous_date, 'week')) / 7"
    n_days = f"greatest(datediff(trade_date, previous_date) - 2 * {weekends}, 1)"
    return (
        histories.selectExpr("*", f"{moves} AS moves")
        .selectExpr("*", f"{median} / {NORMAL_MAD} AS volatility")
        .selectExpr(
            "symbol",
            "volatility",
            f"""inline(array_compact(transform(moves, (move, i) ->
                    CASE WHEN move >= {min_log_move} THEN struct(
                        dates[i] AS trade_date,
                        dates[i - 1] AS previous_date,
                        values[i - 1] / values[i] AS fall,
                        {_median_price_sql(before)} / {_median_price_sql(after)} AS level_fall) END)))""",
        )
        .selectExpr(
            *_SPLIT_KEY,
            "fall",
            "level_fall",
            f"volatility * sqrt({n_days}) AS spread",
            f"volatility * sqrt({n_days} + {LEVEL_WINDOW_SIZE - 1}) AS level_spread",
        )
    )


def _share_count_changes(fundamentals: DataFrame) -> DataFrame:
    """Return the change in share count and book value per share between consecutive snapshots."""
    window = "OVER (PARTITION BY symbol ORDER BY as_of)"
    return fundamentals.filter("shares_outstanding > 0").selectExpr(
        "symbol",
        "as_of",
        f"lag(as_of) {window} AS since",
        f"shares_outstanding / lag(shares_outstanding) {window} AS growth",
        f"try_divide(lag(book_value_per_share) {window}, book_value_per_share) AS book_fall",
    )


def _confirm_jumps(jumps: DataFrame, share_changes: DataFrame) -> DataFrame:
    """Return the jumps confirmed by a share count change, with its ``ratio``; one per change."""
    ratio = F.col("ratio")
    is_new_issue = F.expr("abs(ln(book_fall)) < abs(ln(ratio)) / 2").eqNullSafe(True)
    splits = share_changes.withColumn(
        "ratio", _nearest_ratio("growth", SPLIT_RATIOS + RARE_SPLIT_RATIOS)
    ).filter((_abs_log_error("growth", ratio) <= SHARE_COUNT_TOLERANCE) & ~is_new_issue)
    # The level is null when one side has too few closes, which does not rule out a split.
    level_matches = ~_is_near_ratio(
        "level_fall", ratio, LEVEL_TOLERANCE, "level_spread"
    ).eqNullSafe(False)
    return (
        jumps.join(splits, "symbol")
        .filter(f"trade_date <= as_of AND since <= trade_date + {SHARE_COUNT_LAG_DAYS}")
        .filter(
            _is_near_ratio("fall", ratio, CONFIRMED_JUMP_TOLERANCE, "level_spread")
            & level_matches
        )
        .groupBy("symbol", "as_of", "ratio")
        .agg(F.expr("max(trade_date) AS trade_date"))
        .groupBy(*_SPLIT_KEY)
        .agg(F.expr("min_by(ratio, as_of) AS ratio"))
    )


def _with_splits(histories: DataFrame, splits: DataFrame) -> DataFrame:
    by_symbol = splits.groupBy("symbol").agg(
        F.expr(
            "sort_array(collect_list(struct(trade_date, split_ratio, evidence))) AS splits"
        )
    )
    return histories.join(LookupTable.of(by_symbol).join_side(), "symbol", "left")


def _adjusted_price_sql(price: str, day: str) -> str:
    ratio = f"if(s.trade_date > {day}, s.split_ratio, 1)"
    adjustment_factor = f"aggregate(splits, 1D, (r, s) -> r * nvl({ratio}, 1))"
    return f"{price} / coalesce({adjustment_factor}, 1)"


def _median_price_sql(closes: str) -> str:
    median = f"sort_array({closes})[int(size({closes}) / 2)]"
    return f"if(size({closes}) < {MIN_LEVEL_CLOSES}, NULL, {median})"


def _abs_log_error(observed_col: str, ratio: Column) -> Column:
    return F.abs(F.log(F.col(observed_col) / ratio))


def _nearest_ratio(observed_col: str, ratios: Sequence[float]) -> Column:
    candidates = F.lit([float(ratio) ** power for ratio in ratios for power in (1, -1)])
    with_errors = F.transform(
        candidates,
        lambda r: F.struct(_abs_log_error(observed_col, r), r.alias("ratio")),
    )
    return F.array_min(with_errors)["ratio"]


def _is_near_ratio(
    observed_col: str, ratio: Column, min_tolerance: float, stddev_col: str
) -> Column:
    """Check whether the observed move matches `ratio` within a volatility-scaled tolerance.

    The tolerance is capped, so the move must always be closer to the ratio than to no change.
    """
    tolerance = F.greatest(F.lit(min_tolerance), TOLERANCE_STD_DEVS * F.col(stddev_col))
    return _abs_log_error(observed_col, ratio) <= F.least(
        tolerance, F.abs(F.log(ratio)) / 2
    )
