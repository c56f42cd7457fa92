import re
from dataclasses import replace
from functools import partial

import numpy as np
import pytest

from factorloom import FactorModel, ModelConfig
from factorloom.operators import calendar
from factorloom.operators.panel import EmptyPortfolioError
from factorloom.operators.regression import THREE_FACTOR_MODEL
from factorloom.queries.fits import fit_split_adjusted_model
from factorloom.queries.investing import diversified_portfolio
from factorloom.queries.sql import load_statement
from factorloom.session import spool, spool_bucketed
from tests import market
from tests.compare import assert_same_table, run_sql
from tests.helpers import (
    LandingFolder,
    day,
    fit_least_squares,
    get_physical_plan,
    collect_tuples,
)


@pytest.fixture(scope="module")
def landing(spark, tmp_path_factory):
    folder = LandingFolder(spark, tmp_path_factory.mktemp("market"))
    market.land_archive(folder)
    market.land_responses(folder)
    market.land_indices_and_rates(folder)
    return folder.landing


@pytest.fixture(scope="module")
def model(landing):
    return FactorModel.from_archive(landing)


@pytest.fixture(scope="module")
def fits(model):
    return model.fits().toArrow()


def test_model_matches_reference_sql_on_edge_case_data(landing, model, fits):
    prices = model.panel.prices().toArrow()
    assert_same_table(prices, run_sql(load_statement("price_panel"), landing.folder))
    assert_same_table(fits, run_sql(load_statement("fit_factor_model"), landing.folder))


def test_single_fit_matches_numpy_from_raw_closes(model, fits):
    history = market.closes()["S00"]
    calendar_days = [n for n in market.WEEKDAYS if n != market.RATE_ONLY]
    filled_closes = np.array(
        [history[max(k for k in history if k <= n)] for n in calendar_days]
    )
    dates = [-3, *market.WEEKDAYS, 115]
    positions = [dates.index(n) for n in calendar_days[1:]]
    start_index = dates.index(min(market.closes()["LATE"])) + 1
    returns = np.interp(
        range(start_index, len(dates)),
        positions,
        filled_closes[1:] / filled_closes[:-1] - 1,
    )
    assert model.sample_dates() == [day(n) for n in dates[start_index:]]
    (fit,) = [row for row in fits.to_pylist() if row["symbol"] == "S00"]
    actual = [fit[name] for name in THREE_FACTOR_MODEL.coefficients]
    assert actual == pytest.approx(
        fit_least_squares(returns, model.factor_matrix()), abs=1e-12
    )


def test_fits_cover_expected_stocks_and_indices(fits):
    fitted_keys = set(zip(fits["kind"].to_pylist(), fits["symbol"].to_pylist()))
    stock_keys = {
        ("stock", symbol) for symbol in market.SYMBOLS if symbol not in ("QQQ", "S21")
    }
    assert fitted_keys == stock_keys | {
        ("index", "NDX"),
        ("index", "NYA"),
        ("index", "XMI"),
    }


def test_current_price_falls_back_to_previous_close(model):
    price_df = model.current_prices().filter("symbol = 'S20'")
    assert collect_tuples(price_df) == [
        ("stock", "S20", market.closes()["S20"][market.TRADING_DAYS[-2]])
    ]


def test_late_listing_shortens_only_its_own_sample_without_common_sample(model, fits):
    per_stock_model = replace(model, config=ModelConfig(common_sample=False))
    n_obs = dict(
        collect_tuples(per_stock_model.fits(stocks_only=True), "symbol", "n_obs")
    )
    assert {n_obs.pop("LATE")} == set(fits["n_obs"].to_pylist())
    assert set(n_obs.values()) == {fits["n_obs"][0].as_py() + 6}


def test_clip_inputs_restricts_sample_to_date_window(landing):
    config = ModelConfig(start=day(21), end=day(70), clip_inputs=True)
    dates = FactorModel.from_archive(landing, config).sample_dates()
    assert dates == [day(n) for n in market.WEEKDAYS if 21 < n < 70]


def test_large_scale_plans_produce_same_fits(
    landing, fits, many_partitions, nothing_is_small
):
    assert_same_table(FactorModel.from_archive(landing).fits().toArrow(), fits)


def test_split_adjustment_recovers_original_fits(spark, folder, fits):
    unadjusted_closes = market.closes()
    for symbol, ratio in {"S01": 4, "S09": 0.1}.items():
        unadjusted_closes[symbol] = {
            n: price * (ratio if n < 50 else 1)
            for n, price in unadjusted_closes[symbol].items()
        }
    market.land_archive(folder, unadjusted_closes)
    market.land_indices_and_rates(folder)
    assert_same_table(
        fit_split_adjusted_model(spark, folder.landing.folder).toArrow(), fits
    )


def test_empty_portfolio_error_includes_portfolio_name(landing):
    model = FactorModel.from_archive(landing, ModelConfig(max_missing_dates=1))
    with pytest.raises(EmptyPortfolioError, match="member: sg$"):
        model.fits()
    assert model.sample().count() == 0
    assert set(collect_tuples(model.own_date_fits(), "alpha", "n_obs")) == {(None, 0)}


def test_stock_fits_use_bucketed_scan_without_shuffle(model):
    for fits_df in (model.fits(stocks_only=True), model.own_date_fits()):
        plan = get_physical_plan(fits_df)
        assert "Bucketed: true" in plan and ") Exchange" not in plan
    # Only the indices, which come from a local table, are shuffled.
    (exchange_child,) = re.findall(
        r"- Exchange \(\d+\)\n\W*(\w+)", get_physical_plan(model.fits())
    )
    assert exchange_child == "LocalTableScan"


def count_shuffles_before_bucketing(monkeypatch, build_model):
    """Return the model from `build_model` and the number of shuffles before its bucketed writes."""
    shuffle_counts = []

    def spy_spool_bucketed(df, *bucket_args):
        shuffle_counts.append(get_physical_plan(df).count(") Exchange"))
        return spool_bucketed(df, *bucket_args)

    monkeypatch.setattr("factorloom.plans.model.spool_bucketed", spy_spool_bucketed)
    return build_model(), sum(shuffle_counts)


def test_bucketing_price_log_shuffles_once_and_writes_one_file_per_bucket(
    landing, monkeypatch
):
    build_model = partial(FactorModel.from_archive, landing)
    built_model, n_shuffles = count_shuffles_before_bucketing(monkeypatch, build_model)
    assert n_shuffles == 1
    bucket_ids = [
        re.search(r"_(\d+)\.c000", path)[1]
        for path in built_model.histories.inputFiles()
    ]
    assert bucket_ids and len(bucket_ids) == len(set(bucket_ids))
    assert collect_tuples(built_model.histories, "symbol", "values") == sorted(
        (symbol, list(history.values())) for symbol, history in market.closes().items()
    )
