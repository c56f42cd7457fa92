from collections import Counter

import pytest

from factorloom.operators import factors, fundamentals, market, portfolios
from factorloom.operators.calendar import Calendar
from factorloom.sources.schemas import LANDING_SCHEMAS
from tests.helpers import INF, NAN, day, make_df, collect_tuples


def make_fundamentals_archive(spark, rows):
    """Build an archive from (symbol, day offset, market cap, book value per share, shares) rows, oldest first."""
    records = [
        (i, symbol, day(n), *metrics) for i, (symbol, n, *metrics) in enumerate(rows)
    ]
    return make_df(spark, LANDING_SCHEMAS["stored_fundamentals"], records)


def test_eligible_snapshots_excludes_invalid_fundamentals(spark):
    rows = [
        ("NEGATIVE", 0, 10, -1, 5),
        ("x/b ", 0, 0, 1, 1),
        ("X.B", 0, 10, 1, 1),
        ("SPOILT", 0, 10, 1, 1),
        ("SPOILT", 0, 10, None, 1),
        ("NAN", 0, NAN, 1, 1),
        ("INF", 0, 10, 1, INF),
        ("TINY_CAP", 0, 0.0001, 1, 1),
        ("TINY_RATIO", 0, 1, 0.00001, 1),
    ]
    eligible_df = fundamentals.eligible_snapshots(
        make_fundamentals_archive(spark, rows)
    )
    assert collect_tuples(eligible_df, "symbol", "book_to_market") == [
        ("NEGATIVE", -0.5),
        ("X.B", 0.1),
    ]


@pytest.mark.parametrize(
    ("n", "sizes", "values"),
    [
        (
            25,
            {"small": 2, "middle": 16, "big": 7},
            {"growth": 6, "neutral": 8, "value": 11},
        ),
        (9, {"big": 9}, {"value": 9}),
    ],
)
def test_breakpoints_use_whole_deciles_and_break_ties_by_symbol(
    spark, many_partitions, n, sizes, values
):
    tied_stocks_df = make_fundamentals_archive(
        spark, [(f"S{i:02d}", 0, 10, 1, 1) for i in reversed(range(n))]
    )
    assigned_df = portfolios.assign_portfolios(
        fundamentals.eligible_snapshots(tied_stocks_df)
    )
    rows = collect_tuples(
        assigned_df, "symbol", "size_bucket", "value_bucket", "portfolio"
    )
    assert [row[1] for row in rows] == list(Counter(sizes).elements())
    assert [row[2] for row in rows] == list(Counter(values).elements())
    assert all(
        name == (None if size == "middle" else size[0] + value[0])
        for _, size, value, name in rows
    )


def test_estimated_breakpoints_are_within_rank_tolerance(spark):
    eligible_df = spark.range(0, 200_000, 1, 8).selectExpr(
        "DATE '2021-03-01' AS as_of",
        "double(id * 7919 % 200000) AS market_cap",
        "double(id * 104729 % 200000) AS book_to_market",
    )
    ((_, n, *breakpoints),) = collect_tuples(
        portfolios.estimated_breakpoints(eligible_df)
    )
    assert n == 200_000
    assert breakpoints == pytest.approx(
        [0.1 * n, 0.9 * n, 0.3 * n, 0.7 * n], abs=0.001 * n
    )


def test_portfolio_price_is_null_when_any_member_price_is_missing(spark):
    rows = [
        ("sg", 1, [day(0), day(1), day(2)], [10, 11, 12]),
        ("sg", 3, [day(1)], [20]),
        (None, None, [day(2), day(3)], [1, 1]),
    ]
    schema = "portfolio string, n double, dates array<date>, values array<double>"
    stocks_df = make_df(spark, schema, rows)
    histories_df = portfolios.build_portfolio_histories(stocks_df)
    actual = collect_tuples(
        histories_df, "portfolio", "n_stocks", "latest_start", "values"
    )
    assert [row[:3] for row in actual] == [(None, 1, day(2)), ("sg", 2, day(1))]
    assert actual[1][3] == [None, 31, None]
    weighted_df = portfolios.build_portfolio_histories(stocks_df, "n").dropna()
    assert collect_tuples(weighted_df, "values") == [([None, 71, None],)]


def test_factor_is_null_when_a_required_leg_is_missing(spark):
    leg_returns = dict(
        zip(portfolios.PORTFOLIOS, [0.01, 0.02, 0.06, 0, 0.01, 0.02]), market=0.03
    )
    rows = [(name, day(0), ret) for name, ret in leg_returns.items()]
    rows += [(name, day(1), ret) for name, ret in leg_returns.items() if name != "sn"]
    returns_df = make_df(spark, "symbol string, trade_date date, ret double", rows)
    rates_df = make_df(
        spark, "trade_date date, rf double", [(day(0), 0.001), (day(2), 0.002)]
    )
    assert [
        row[1:] for row in collect_tuples(factors.derive_factors(returns_df, rates_df))
    ] == [
        pytest.approx((0.001, 0.029, 0.02, 0.035)),
        (None, None, None, pytest.approx(0.035)),
        (0.002, None, None, None),
    ]


def test_market_composite_requires_all_indices_and_excludes_end_date(spark):
    rows = [(name, day(n), 10) for name in ("^NDX", "^NYA") for n in (-1, 0, 1, 3)]
    rows += [("^XMI", day(0), close) for close in (1, 2, NAN, INF)]
    rows += [("^XMI", day(2), None), ("XMI", day(1), 5), ("^OTHER", day(1), 5)]
    index_prices_df = make_df(spark, LANDING_SCHEMAS["index_prices"], rows)
    assert collect_tuples(
        market.build_market_composite(index_prices_df, day(0), day(3))
    ) == [
        (day(0), 10, 10, 2, 22),
        (day(1), 10, 10, None, None),
        (day(2), None, None, None, None),
    ]


def test_invalid_rates_count_toward_latest_rates_limit(spark):
    rows = [(day(n), rate) for n, rate in enumerate([0.1, 0.4, -1, NAN, INF, None])]
    quotes_df = market.latest_rates(
        make_df(spark, "rate_date date, quote double", rows), 5
    )
    actual = [
        row[1:] for row in collect_tuples(market.risk_free_rates(quotes_df, "quote"))
    ]
    assert actual == [
        pytest.approx((0.4, 9.350820e-4, 1.108901e-5)),
        *[(None, None, None)] * 4,
    ]


def test_change_history_spans_missing_snapshots_and_opens_new_version_on_revert(spark):
    rows = [
        ("A", 0, 1, None, NAN),
        ("a", 1, 2, NAN, None),
        ("A", 2, 1, 5, 9),
        ("A", 4, 7, 5, 9),
    ]
    rows += [("A", 5, 1, 6, 9), ("A", 6, 1, 8, 8), ("A", 6, 1, 5, 9)]
    assert collect_tuples(
        fundamentals.build_change_history(make_fundamentals_archive(spark, rows))
    ) == [
        ("A", day(0), day(2), None, None, 2),
        ("A", day(2), day(5), 5, 9, 2),
        ("A", day(5), day(6), 6, 9, 1),
        ("A", day(6), None, 5, 9, 1),
    ]


def test_migrations_use_none_group_for_entries_and_exits(spark):
    rows = [
        (0, "A", "sg"),
        (0, "B", "sg"),
        (1, "A", None),
        (2, "A", None),
        (2, "B", "bv"),
    ]
    schema = "as_of date, symbol string, portfolio string"
    assigned_df = make_df(spark, schema, [(day(n), *rest) for n, *rest in rows])
    assert collect_tuples(
        portfolios.count_portfolio_migrations(
            assigned_df, Calendar.of(assigned_df, "as_of")
        )
    ) == [
        (day(1), "sg", "middle", 1, 0.5),
        (day(1), "sg", "none", 1, 0.5),
        (day(2), "middle", "middle", 1, 1),
        (day(2), "none", "bv", 1, 1),
    ]
