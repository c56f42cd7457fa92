"""Event studies: abnormal returns relative to the factor model around company events."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorloom.functions.numeric import NOISE_TOLERANCE
from factorloom.operators.calendar import Calendar
from factorloom.operators.regression import THREE_FACTOR_MODEL


@dataclass(frozen=True)
class EventWindow:
    """Window lengths around day 0, the first sample date on or after an event.

    Attributes:
        n_fitted: Days in the estimation window, which ends where the pre-event window begins.
        n_before: Days before day 0, used to detect information leakage.
        n_after: Days after day 0, used together with day 0 to measure the market reaction.
    """

    n_fitted: int = 60
    n_before: int = 5
    n_after: int = 5

    def __post_init__(self) -> None:
        if (
            self.n_fitted <= len(THREE_FACTOR_MODEL.coefficients)
            or min(self.n_before, self.n_after) < 0
        ):
            raise ValueError(
                "a window needs more fitted days than coefficients, and no negative"
            )


def book_value_changes(versions: DataFrame) -> DataFrame:
    """Return ``event_date`` and ``book_change`` for each version that changes a non-null book value."""
    previous_value = (
        "lag(book_value_per_share) OVER (PARTITION BY symbol ORDER BY valid_from)"
    )
    return versions.selectExpr(
        "symbol",
        "valid_from AS event_date",
        f"book_value_per_share - {previous_value} AS book_change",
    ).filter("book_change != 0")


def event_study(
    events: DataFrame,
    sample: DataFrame,
    calendar: Calendar,
    positions: range,
    window: EventWindow = EventWindow(),
) -> DataFrame:
    """Add each event's cumulative abnormal returns before and from day 0, and their ``standardized`` sum.

    `events` has one row per ``symbol`` and ``event_date``. `calendar` and `positions` give the dates
    and positions of the stock `sample`. Events with an incomplete window or an unsolvable fit are
    dropped. Events are shuffled to the sample, which stays partitioned by symbol.
    """
    start_offset = -window.n_fitted - window.n_before
    keys = ["symbol", "event_date"]
    n_event_days = window.n_before + 1 + window.n_after
    n_prior_dates = F.size(
        F.filter(calendar.as_array(), lambda day: day < F.col("event_date"))
    )
    events_by_symbol = (
        events.withColumn("day_zero", n_prior_dates + positions.start)
        .groupBy("symbol")
        .agg(F.expr("collect_list(struct(* EXCEPT (symbol))) AS events"))
    )
    matching_events = f"filter(events, e -> position - e.day_zero BETWEEN {start_offset} AND {window.n_after})"
    window_returns = (
        sample.join(events_by_symbol.hint("merge"), "symbol")
        .selectExpr("*", f"inline({matching_events})")
        .selectExpr(
            *events.columns,
            "position - day_zero AS day",
            "ret",
            *THREE_FACTOR_MODEL.predictors,
        )
    )
    is_estimation_day = f"day < {-window.n_before}"
    passthrough_cols = [name for name in events.columns if name not in keys]
    dof = window.n_fitted - len(THREE_FACTOR_MODEL.coefficients)
    event_totals = (
        THREE_FACTOR_MODEL.fit_alongside(window_returns, keys, is_estimation_day)
        .withColumn("abnormal", F.col("ret") - THREE_FACTOR_MODEL.prediction())
        .groupBy(*keys)
        .agg(
            *[F.first(name).alias(name) for name in passthrough_cols],
            F.expr(
                f"sum(if(day < 0 AND NOT {is_estimation_day}, abnormal, 0)) AS abnormal_before"
            ),
            F.expr("sum(if(day >= 0, abnormal, 0)) AS abnormal_after"),
            F.expr(
                f"sqrt(sum(if({is_estimation_day}, abnormal * abnormal, 0)) / {dof}) AS noise"
            ),
            F.expr("count(abnormal) AS n_days"),
        )
    )
    standardized = (
        f"(abnormal_before + abnormal_after) / (noise * sqrt({n_event_days}))"
    )
    return event_totals.filter(
        F.col("n_days") == window.n_fitted + n_event_days
    ).selectExpr(
        "* EXCEPT (noise, n_days)",
        f"if(noise >= {NOISE_TOLERANCE}, {standardized}, NULL) AS standardized",
    )
