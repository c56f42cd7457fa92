"""Tests for the store backed by catalog tables. All sectors, tickers and prices are synthetic."""

import re
import uuid

import pytest
from pyspark.sql import functions as F

from factorloom import CatalogStore, FactorModel
from factorloom.cli import main
from factorloom.plans.sector_report import build_sector_report
from factorloom.sources.schemas import STORE_FUNDAMENTALS_SCHEMA, STORE_PRICES_SCHEMA
from tests import market
from tests.compare import assert_same_table
from tests.helpers import day, make_df, get_physical_plan, collect_tuples


@pytest.fixture
def named(spark, store, tmp_path):
    database = f"market_{uuid.uuid4().hex}"
    spark.sql(f"CREATE DATABASE {database} LOCATION '{tmp_path}/warehouse'")
    return CatalogStore.in_database(spark, store.folder, database)


def closes(spark, snapshot_id, sectors):
    return make_df(
        spark,
        STORE_PRICES_SCHEMA,
        [(sector, "A", day(0), 1, snapshot_id) for sector in sectors],
    )


def test_overwrites_only_target_partitions_for_any_sector_name(spark, named):
    sectors = ["Oil/Gas", "oil/gas", "it's \\ ${x}\n", "Cafés🙂" * 60, "007", "Gone"]
    named.prices.replace_partitions(closes(spark, 1, sectors))
    stale_partitions = named.prices.partitions_of(closes(spark, 1, ["Gone"]))
    named.prices.replace_partitions(
        closes(spark, 2, ["Oil/Gas", "New"]), clear=stale_partitions
    )
    expected = dict.fromkeys(sectors[:-1], 1) | {"Oil/Gas": 2, "New": 2}
    prices_df = spark.table(named.prices_name)
    assert collect_tuples(prices_df, "sector", "snapshot_id") == sorted(
        expected.items()
    )
    assert re.search(
        "PartitionFilters: .*= New",
        get_physical_plan(prices_df.filter("sector = 'New'")),
    )
    named.prices.replace(closes(spark, 3, ["007"]))
    assert collect_tuples(named.prices.read()) == [("007", "A", day(0), 1, 3)]


def test_existing_table_is_populated_and_unchanged_by_failed_write(spark, named):
    spark.sql(
        f"CREATE TABLE {named.fundamentals_name} ({STORE_FUNDAMENTALS_SCHEMA}) USING parquet"
    )
    df = make_df(spark, STORE_FUNDAMENTALS_SCHEMA, [("A", 1, 2, 3, 6, 6, 1)])
    named.fundamentals.replace(df)
    version = named.fundamentals.version()
    failing_df = df.withColumn(
        "symbol", F.raise_error("stopped by the test").cast("string")
    )
    with pytest.raises(Exception, match="stopped"):
        named.fundamentals.replace(failing_df)
    with pytest.raises(ValueError, match="must have the columns"):
        named.fundamentals.replace(df.drop("equity"))
    assert collect_tuples(spark.table(named.fundamentals_name)) == collect_tuples(df)
    assert named.fundamentals.version() == version != 0


def test_builds_model_and_sector_report_from_catalog_tables(
    spark, folder, named, tmp_path, caplog
):
    market.land_responses(folder)
    market.land_archive(folder)
    market.land_indices_and_rates(folder)
    folder.land("asset_universe", [("NOBODY", "Unpriced")])
    with pytest.raises(LookupError, match="no table"):
        build_sector_report(named, folder.landing)
    database = named.prices_name.split(".")[0]
    path_args = ["--landing", folder.landing.folder, "--store", named.folder]
    main(["refresh", *path_args, "--catalog", database])

    # The report depends only on table names, so a view without snapshot_id also works.
    spark.table(named.prices_name).drop("snapshot_id").createTempView(
        view := f"{database}_view"
    )
    table_names = named.fundamentals_name, view, named.scored_results_name
    report_df = build_sector_report(
        CatalogStore(spark, str(tmp_path / "other"), *table_names), folder.landing
    )
    fits_df = FactorModel.from_archive(folder.landing).fits().drop("n_obs")
    scored_df = spark.table(named.scored_results_name)
    assert_same_table(scored_df.select(*fits_df.columns).toArrow(), fits_df.toArrow())

    stocks = {row.symbol: row for row in scored_df.filter("kind = 'stock'").collect()}
    expected = []
    for sector, symbols in (
        ("Cafés", market.SYMBOLS[1::2]),
        ("Oil/Gas", market.SYMBOLS[::2]),
    ):
        histories = [market.closes()[symbol] for symbol in symbols if symbol != "S21"]
        sector_rows = [stocks[symbol] for symbol in symbols if symbol in stocks]
        ranked = sorted(
            (row.objective, row.symbol)
            for row in sector_rows
            if row.objective is not None
        )
        counts = (
            len(symbols),
            len(histories),
            sum(map(len, histories)),
            len(sector_rows),
            len(ranked),
        )
        mean_alpha = pytest.approx(
            sum(row.alpha for row in sector_rows) / len(sector_rows)
        )
        expected.append((sector, *counts, False, mean_alpha, ranked[0][1]))
    assert collect_tuples(report_df) == [
        *expected,
        ("Unpriced", 1, 0, 0, 0, 0, True, None, None),
    ]
    assert "sector Unpriced has no prices" in caplog.text
