"""Check the account ledger, value at risk and false discovery test against Python references."""

import math
from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pytest

from factorloom import FactorModel, Landing
from factorloom.config import TEXTBOOK_MODEL
from factorloom.functions.kernels import student_t_tails
from factorloom.operators.discoveries import with_q_values
from factorloom.operators.ledger import build_account_ledger
from factorloom.queries.fits import alpha_false_discoveries
from factorloom.queries.investing import account_value_at_risk, simulate_account_growth
from factorloom.queries.sql import load_statement
from tests.compare import assert_same_table, run_sql
from tests.helpers import make_df, table, collect_tuples, add_intercept

pytestmark = pytest.mark.usefixtures("one_model_per_market")


def collect_sql_rows(sql, data_dir):
    return [tuple(row.values()) for row in run_sql(sql, data_dir).to_pylist()]


def integrate_t_tail(t, dof):
    """Compute the two-sided tail probability of Student's t by Gauss-Legendre quadrature.

    Substituting t = sqrt(dof) / tan(angle) makes the density a power of sin(angle).
    """
    nodes, weights = np.polynomial.legendre.leggauss(200)

    def integrate_to(angle):
        return angle * weights @ np.sin((nodes + 1) * angle / 2) ** (dof - 1)

    return integrate_to(math.atan2(math.sqrt(dof), abs(t))) / integrate_to(math.pi / 2)


def compute_reference_q_values(p_values):
    rates = [
        (p, p * len(p_values) / rank)
        for rank, p in enumerate(sorted(p_values), start=1)
    ]
    return [min(rate for other_p, rate in rates if other_p >= p) for p in p_values]


def test_insolvent_account_liquidates_and_stops_buying(spark, nothing_is_small):
    months = [date(2021, month, 1) for month in (7, 8, 10)]
    picks_df = make_df(
        spark,
        "account_id long, n_stocks int, month_start date, symbol string, "
        "first_price double, last_price double",
        [(1, 1, months[0], "A", 150, 20), (1, 1, months[1], "A", 20, 90)],
    )
    accounts_df = make_df(spark, "account_id long, amount double", [(1, 100), (2, 7)])
    assert collect_tuples(
        build_account_ledger(accounts_df, picks_df, months).drop("month_start")
    ) == [
        (1, -30, 0, 0, -30, -30),
        (1, -30, 0, 20, -30, -30),
        (1, 100, 1, 150, -50, -30),
        *[(2, 7, 0, 0, 7, 7)] * 3,
    ]


def test_value_at_risk_matches_reference_historical_simulation(spark, sample_dir):
    panel = (
        run_sql(load_statement("price_panel"), sample_dir)
        .to_pandas()
        .query("kind == 'stock'")
    )
    prices = panel.pivot(
        index="trade_date", columns="symbol", values="close_price"
    ).ffill()
    returns = prices.pct_change().dropna()
    holdings = defaultdict(Counter)
    expected = []
    for _, account, symbol, shares in set(
        collect_sql_rows("FROM account_holdings", sample_dir)
    ):
        if (symbol := (symbol or "").strip(" ").upper().replace("/", ".")) and (
            shares or 0
        ) > 0:
            holdings[account][symbol] += shares
    for account, positions in holdings.items():
        if market_values := {
            s: shares * prices[s].iloc[-1]
            for s, shares in positions.items()
            if s in prices
        }:
            losses = sorted(
                -returns[list(market_values)] @ list(market_values.values()),
                reverse=True,
            )
            tail_losses = losses[: math.ceil(len(losses) / 20)]
            metrics = (
                len(positions) - len(market_values),
                tail_losses[-1],
                np.mean(tail_losses),
                tail_losses[0],
            )
            expected.append((account, sum(market_values.values()), *metrics))
    risk_df = account_value_at_risk(spark, sample_dir)
    assert_same_table(
        risk_df.toArrow(), table(risk_df.schema.toDDL(), expected), tolerance=1e-6
    )


@pytest.mark.parametrize("freedom", [1, 2, 7, 240, 5000])
def test_student_t_tails_are_accurate_even_for_tiny_probabilities(freedom):
    t_values = np.array([0, 1e-9, -0.3, 1.7, 1.75, -4, 25])
    tails = student_t_tails(t_values, np.full(len(t_values), freedom))
    np.testing.assert_allclose(
        tails, [integrate_t_tail(t, freedom) for t in t_values], 1e-9
    )


def test_q_values_match_reference_across_range_partitions_with_ties_and_nulls(
    spark, many_partitions
):
    p_values = (np.random.default_rng(4).integers(0, 61, 300) / 60) ** 3
    p_values_df = make_df(
        spark, "key int, p_value double", enumerate([*p_values, None])
    )
    *actual, (_, untested_q_value) = collect_tuples(
        with_q_values(p_values_df, "key"), "key", "q_value"
    )
    assert [q for _, q in actual] == pytest.approx(
        compute_reference_q_values(p_values)
    ) and untested_q_value is None


def test_alpha_false_discoveries_match_numpy_reference(spark, sample_dir):
    actual = alpha_false_discoveries(spark, sample_dir).toPandas().set_index("symbol")
    sample_df = FactorModel.from_archive(
        Landing(spark, sample_dir), TEXTBOOK_MODEL
    ).candidate_sample()
    t_values = {}
    for symbol, rows in sample_df.toArrow().to_pandas().groupby("symbol"):
        x = add_intercept(rows[["mkt_rf", "smb", "hml"]].to_numpy())
        y = rows.ret.to_numpy()
        coefficients = np.linalg.lstsq(x, y)[0]
        dof = len(y) - 4
        alpha_variance = (
            np.sum((y - x @ coefficients) ** 2) / dof * np.linalg.inv(x.T @ x)[0, 0]
        )
        t_values[symbol] = coefficients[0] / math.sqrt(alpha_variance)
    assert sorted(actual.index) == list(t_values)
    actual = actual.loc[list(t_values)]
    t_values = np.array(list(t_values.values()))
    p_values = student_t_tails(t_values, np.full(len(t_values), dof))
    expected = np.column_stack(
        [t_values, p_values, compute_reference_q_values(p_values)]
    )
    np.testing.assert_allclose(
        actual[["t_value", "p_value", "q_value"]], expected, 1e-7, 1e-10
    )
    directions = np.where(t_values > 0, "outperforms", "underperforms")
    assert (
        actual.verdict.tolist()
        == np.where(expected[:, 2] <= 0.05, directions, "unproven").tolist()
    )
