"""Membership and pricing of the six size and value portfolios."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from factorloom.functions.dates import date_literal
from factorloom.operators.calendar import Calendar
from factorloom.operators.ranking import with_exact_rank

# First letter: small or big. Second letter: growth, neutral or value.
PORTFOLIOS = ("sg", "sn", "sv", "bg", "bn", "bv")

# The relative rank error of approximate quantiles is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 5000


def rank_by_size_and_value(eligible: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add exact ascending ranks, with ties broken by symbol, and ``tenth`` (group size DIV 10).

    ``size_rank`` orders by market cap and ``value_rank`` by book-to-market. Both share one sort.
    """
    unpivoted = eligible.selectExpr(
        "*",
        "stack(2, 'size', market_cap, 'value', book_to_market) AS (measure, figure)",
    )
    ranked = with_exact_rank(unpivoted, [*by, "measure"], ["figure", "symbol"])
    return ranked.groupBy(*eligible.columns).agg(
        F.expr("max(if(measure = 'size', rank, NULL)) AS size_rank"),
        F.expr("max(if(measure = 'value', rank, NULL)) AS value_rank"),
        F.expr("max(group_size) DIV 10 AS tenth"),
    )


def assign_portfolios(eligible: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add ``size_bucket``, ``value_bucket`` and ``portfolio``, which is null for middle sizes.

    Breakpoints are multiples of the rounded-down decile size, so any remainder goes to the big and
    value buckets.
    """
    buckets = rank_by_size_and_value(eligible, by).selectExpr(
        *eligible.columns,
        """CASE WHEN size_rank <= tenth THEN 'small'
                WHEN size_rank > 9 * tenth THEN 'big'
                ELSE 'middle' END AS size_bucket""",
        """CASE WHEN value_rank <= 3 * tenth THEN 'growth'
                WHEN value_rank <= 7 * tenth THEN 'neutral'
                ELSE 'value' END AS value_bucket""",
    )
    portfolio_code = "left(size_bucket, 1) || left(value_bucket, 1)"
    return buckets.selectExpr(
        "*", f"if(size_bucket = 'middle', NULL, {portfolio_code}) AS portfolio"
    )


def exact_breakpoints(assigned: DataFrame) -> DataFrame:
    """Return the stock count and breakpoint of each outer bucket per ``as_of``."""
    return assigned.groupBy("as_of").agg(
        F.expr("count(*) AS n_eligible"),
        F.expr("count_if(size_bucket = 'small') AS n_small"),
        F.expr("count_if(size_bucket = 'big') AS n_big"),
        F.expr("count_if(value_bucket = 'growth') AS n_growth"),
        F.expr("count_if(value_bucket = 'value') AS n_value"),
        F.expr("max(market_cap) FILTER (WHERE size_bucket = 'small') AS small_up_to"),
        F.expr("min(market_cap) FILTER (WHERE size_bucket = 'big') AS big_from"),
        F.expr(
            "max(book_to_market) FILTER (WHERE value_bucket = 'growth') AS growth_up_to"
        ),
        F.expr(
            "min(book_to_market) FILTER (WHERE value_bucket = 'value') AS value_from"
        ),
    )


def estimated_breakpoints(eligible: DataFrame) -> DataFrame:
    """Estimate size and value breakpoints per ``as_of`` from mergeable sketches, without a sort."""
    quantiles = eligible.groupBy("as_of").agg(
        F.count("*").alias("n_eligible"),
        F.percentile_approx("market_cap", [0.1, 0.9], QUANTILE_ACCURACY).alias("caps"),
        F.percentile_approx("book_to_market", [0.3, 0.7], QUANTILE_ACCURACY).alias(
            "ratios"
        ),
    )
    return quantiles.selectExpr(
        "as_of",
        "n_eligible",
        "caps[0] AS cap_p10",
        "caps[1] AS cap_p90",
        "ratios[0] AS ratio_p30",
        "ratios[1] AS ratio_p70",
    )


def build_portfolio_histories(stocks: DataFrame, shares_held: str = "1") -> DataFrame:
    """Return each ``portfolio``'s price history, ``n_stocks`` and its members' ``latest_start``.

    A price is the sum of the members' closes times `shares_held`, and is null if any member has no
    close on that date. Stocks with a null portfolio are counted in a separate row, but not priced.
    """
    slice_length = "if(portfolio IS NULL, 1, size(dates))"
    closes = stocks.selectExpr(
        "portfolio",
        f"{shares_held} AS held",
        "dates[0] AS first_close",
        f"""inline(arrays_zip(slice(dates, 1, {slice_length}), slice(values, 1, {slice_length})))
            AS (trade_date, close_price)""",
    )
    daily_totals = closes.groupBy("portfolio", "trade_date").agg(
        F.expr("count(*) AS n_quoted"),
        F.expr("count_if(trade_date = first_close) AS n_starting"),
        F.expr("sum(close_price * held) AS total"),
    )
    portfolios = daily_totals.groupBy("portfolio").agg(
        F.expr("sum(n_starting) AS n_stocks"),
        F.expr("max(if(n_starting > 0, trade_date, NULL)) AS latest_start"),
        F.expr("sort_array(collect_list(struct(trade_date, n_quoted, total))) AS days"),
    )
    return portfolios.selectExpr(
        "* EXCEPT (days)",
        "days.trade_date AS dates",
        "transform(days, day -> if(day.n_quoted = n_stocks, day.total, NULL)) AS values",
    )


def basket_prices(member_closes: DataFrame, n_members: Mapping[str, int]) -> DataFrame:
    """Price each portfolio at one share per member over any date range, given its member count."""
    map_entries = ", ".join(
        f"'{name}', {n_members.get(name, 0)}L" for name in PORTFOLIOS
    )
    member_count = f"map({map_entries})[portfolio]"
    return member_closes.groupBy("portfolio", "trade_date").agg(
        F.expr(f"{member_count} AS n_members"),
        F.expr("count(*) AS n_quoted"),
        F.expr(
            f"if(count(*) = {member_count}, sum(close_price), NULL) AS portfolio_price"
        ),
    )


def count_portfolio_migrations(assigned: DataFrame, snapshots: Calendar) -> DataFrame:
    """Count stock transitions for each pair of groups between consecutive snapshots.

    A group is a portfolio, ``middle``, or ``none`` for a stock that was not ranked.
    """
    snapshot_pairs = snapshots.snapshots_in_force(snapshots, "later").dropna()
    groups = assigned.selectExpr(
        "as_of", "symbol", "coalesce(portfolio, 'middle') AS label"
    )
    # A stock's group is the target of one transition and the origin of the next.
    endpoints = groups.join(snapshot_pairs, "as_of", "left").selectExpr(
        "symbol",
        "stack(2, as_of, NULL, label, later, label, NULL) AS (as_of, origin, target)",
    )
    transitions = (
        endpoints.filter(F.col("as_of") > date_literal(snapshots.first()))
        .groupBy("as_of", "symbol")
        .agg(
            F.expr("coalesce(max(origin), 'none') AS from_group"),
            F.expr("coalesce(max(target), 'none') AS to_group"),
        )
    )
    counts = transitions.groupBy("as_of", "from_group", "to_group").agg(
        F.count("*").alias("n_stocks")
    )
    origin_total = F.sum("n_stocks").over(Window.partitionBy("as_of", "from_group"))
    return counts.withColumn("fraction", F.col("n_stocks") / origin_total)
