"""Command-line interface: ``python -m factorloom COMMAND --landing FOLDER --store FOLDER``."""

from __future__ import annotations

import argparse
import inspect
import logging
import os
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from factorloom.config import (
    CONSERVATIVE_SELECTION,
    TEXTBOOK_MODEL,
    ModelConfig,
    RefreshConfig,
    SelectionConfig,
)
from factorloom.operators.bar_requests import BarRequest, build_bars
from factorloom.operators.request_tables import REQUESTS_SCHEMA
from factorloom.plans import (
    end_to_end,
    from_database,
    history,
    publish,
    refresh,
    selection,
)
from factorloom.plans.model import analyse_store
from factorloom.plans.sector_report import build_sector_report
from factorloom.queries import factors, feeds, fits, investing, prices, streams
from factorloom.queries.market import MarketSource, Market
from factorloom.session import build_session, scratch_scope
from factorloom.sources.catalog import CatalogStore
from factorloom.sources.database import Database
from factorloom.sources.landing import Landing, read_csv
from factorloom.sources.store import Store
from factorloom.streaming import jobs
from factorloom.streaming.refresh import recurring_refresh

# Read credentials from environment variables so they never appear in the process list.
CREDENTIAL_ENV_VARS = {
    "user": "FACTORLOOM_DB_USER",
    "password": "FACTORLOOM_DB_PASSWORD",
}

STREAMING_JOBS = {
    "refresh": recurring_refresh,
    "daily-closes": jobs.daily_closes,
    "current-prices": jobs.current_prices,
    "portfolio-prices": jobs.portfolio_prices,
    "factor-fits": jobs.factor_fits,
    "extended-factor-fits": jobs.extend_factor_fits,
    "feed-health": jobs.feed_health,
    "matched-responses": jobs.matched_responses,
    "latest-fundamentals": jobs.latest_fundamentals,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and show the first rows of its result."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("factorloom").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    landing = Landing(spark, options.landing, options.universe_csv)
    store = Store(spark, options.store)
    if options.catalog:
        store = CatalogStore.in_database(spark, options.store, options.catalog)
    with scratch_scope(spark):
        options.command(landing, store, options).show(options.show, False)


def get_named_queries() -> dict[str, Callable[[SparkSession, MarketSource], DataFrame]]:
    """Return the public functions of `factorloom.queries`, keyed by name."""
    return {
        name: function
        for module in (feeds, prices, factors, fits, investing, streams)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _load_archive(landing: Landing, store: Store, _: argparse.Namespace) -> DataFrame:
    """Initialize the store from the price log and the archived fundamentals."""
    return refresh.describe_store(store, refresh.load_archive(landing, store))


def _refresh(landing: Landing, store: Store, options: argparse.Namespace) -> DataFrame:
    """Overwrite the store's fundamentals and prices with those of the latest completed run."""
    config = RefreshConfig(max_failure_rate=options.max_failure_rate)
    return refresh.refresh_market_data(landing, store, config)


def _owed_requests(landing: Landing, store: Store, _: argparse.Namespace) -> DataFrame:
    """Write the pending requests of interrupted runs for the fetcher to process."""
    return refresh.list_owed_requests(landing, store)


def _merge_history(landing: Landing, store: Store, _: argparse.Namespace) -> DataFrame:
    """Merge closing prices from all landed responses into the cumulative price history."""
    return history.PriceHistory(store).merge(history.ingest_prices(landing, store))


def _import_wide(landing: Landing, store: Store, _: argparse.Namespace) -> DataFrame:
    """Unpivot legacy wide-format dumps (one column per ticker) into a long-format table."""
    return history.import_wide_dumps(landing, store)


def _export_wide(landing: Landing, store: Store, _: argparse.Namespace) -> DataFrame:
    """Export the price log's screened closing prices in wide format (one column per ticker)."""
    return history.export_wide_sheets(landing.table("stock_prices"), store)


def _follow(landing: Landing, store: Store, options: argparse.Namespace) -> DataFrame:
    """Run a streaming job on the data that has landed since its last run."""
    return STREAMING_JOBS[options.job](landing, store)


def _run(landing: Landing, store: Store, options: argparse.Namespace) -> DataFrame:
    """Refresh, fit and export a buy list, resuming after the last completed stage."""
    return end_to_end.run_pipeline(
        landing,
        store,
        model_config=_build_model_config(options),
        selection_config=_build_selection_config(options),
        label=options.label,
    )


def _buy_list(landing: Landing, store: Store, options: argparse.Namespace) -> DataFrame:
    """Fit the model and export the scores and a buy list."""
    model = _build_market(landing, store, options).model()
    return selection.build_portfolio(model, store, _build_selection_config(options))


def _orders(landing: Landing, store: Store, options: argparse.Namespace) -> DataFrame:
    """Fit the model and export each account's buy list and rebalancing orders."""
    accounts_df = landing.table("investor_accounts")
    lots_df = landing.table("account_holdings")
    model = _build_market(landing, store, options).model()
    return selection.rebalance_accounts(
        model, accounts_df, lots_df, store, _build_selection_config(options)
    )


def _analyse(landing: Landing, store: Store, options: argparse.Namespace) -> DataFrame:
    """Fit the model on the store's current data, and save it with its daily residuals."""
    return analyse_store(store, landing, _build_model_config(options))


def _bars(landing: Landing, store: Store, options: argparse.Namespace) -> DataFrame:
    """Export bars from the price log for a given look-back period, end date and bar length."""
    (look_back, look_back_unit), (bar_length, bar_unit) = options.look_back, options.bar
    request = BarRequest(
        int(look_back), look_back_unit, int(bar_length), bar_unit, options.end
    )
    bars_df = build_bars(
        landing.table("stock_prices"), [replace(request, symbol=options.symbol)]
    )
    return store.write_export("bars", bars_df)


def _serve_requests(
    landing: Landing, store: Store, options: argparse.Namespace
) -> DataFrame:
    """Process a table of price history requests, each with its own symbol, window and bar length."""
    if options.requests.endswith(".csv"):
        requests_df = read_csv(landing.spark, options.requests, REQUESTS_SCHEMA)
    else:
        requests_df = landing.spark.read.schema(REQUESTS_SCHEMA).parquet(
            options.requests
        )
    return history.serve_requests(landing.table("stock_prices"), requests_df, store)


def _sector_report(
    landing: Landing, store: Store, options: argparse.Namespace
) -> DataFrame:
    """Fit and score the store's current data, and report each listed sector's contribution."""
    return build_sector_report(
        store, landing, _build_model_config(options), _build_selection_config(options)
    )


def _publish(_: Landing, store: Store, options: argparse.Namespace) -> DataFrame:
    """Overwrite a database's fundamentals, and optionally its wide price tables, from the store."""
    job = publish.publish_store if options.prices else publish.publish_fundamentals
    return job(store, _build_database(store, options))


def _fit_database(
    landing: Landing, store: Store, options: argparse.Namespace
) -> DataFrame:
    """Fit the model from a database's tables and save it to the store."""
    database = _build_database(store, options)
    return from_database.fit_from_database(
        database, landing, store, _build_model_config(options)
    )


def _database_buy_list(
    landing: Landing, store: Store, options: argparse.Namespace
) -> DataFrame:
    """Export scores and a buy list from a database, which may be populated by another program."""
    configs = _build_model_config(options), _build_selection_config(options)
    database = _build_database(store, options)
    return from_database.buy_list_from_database(database, landing, store, *configs)


def _query(landing: Landing, store: Store, options: argparse.Namespace) -> DataFrame:
    """Run a predefined query and save the result to the table answers/NAME."""
    result_df = get_named_queries()[options.name](
        landing.spark, _build_market(landing, store, options)
    )
    return store.write_table(f"answers/{options.name}", result_df)


def _build_database(store: Store, options: argparse.Namespace) -> Database:
    env_values = {
        key: os.environ.get(env_var) for key, env_var in CREDENTIAL_ENV_VARS.items()
    }
    credentials = {key: value for key, value in env_values.items() if value is not None}
    return Database(store.spark, options.jdbc_url, options.schema, credentials)


def _build_market(
    landing: Landing, store: Store, options: argparse.Namespace
) -> Market:
    source = None if options.from_archive else store
    return Market(
        landing, source, _build_model_config(options), _build_selection_config(options)
    )


def _build_model_config(options: argparse.Namespace) -> ModelConfig:
    config = TEXTBOOK_MODEL if options.textbook else ModelConfig()
    if options.window:
        config = replace(
            config, start=options.window[0], end=options.window[1], clip_inputs=True
        )
    return replace(
        config, cap_weighted=options.cap_weighted, repair_splits=options.repair_splits
    )


def _build_selection_config(options: argparse.Namespace) -> SelectionConfig:
    config = CONSERVATIVE_SELECTION if options.cautious else SelectionConfig()
    return replace(config, amount=options.amount, n_picks=options.picks)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "factorloom", description="Equity factor analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable[..., DataFrame]
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        subparser.add_argument(
            "--landing", required=handler is not _publish, help="folder of the inputs"
        )
        subparser.add_argument(
            "--store", required=True, help="folder of tables, reports and exports"
        )
        subparser.add_argument(
            "--catalog", metavar="DATABASE", help="keep the main tables there by name"
        )
        subparser.add_argument(
            "--universe-csv", help="the ticker list, if it is a CSV file elsewhere"
        )
        subparser.add_argument(
            "--show", type=int, default=30, help="rows of the result to print"
        )
        return subparser

    add_command("load-archive", _load_archive)
    add_command("refresh", _refresh).add_argument(
        "--max-failure-rate",
        type=float,
        default=RefreshConfig.max_failure_rate,
        help="leave the store as it is if a larger share of a feed's responses failed",
    )
    add_command("owed-requests", _owed_requests)
    add_command("merge-history", _merge_history)
    add_command("import-wide", _import_wide)
    add_command("export-wide", _export_wide)
    add_command("follow", _follow).add_argument("job", choices=STREAMING_JOBS)
    run_parser = _add_model_options(add_command("run", _run))
    run_parser.add_argument(
        "--label", default="latest", help="a new label redoes all stages"
    )
    _add_model_options(add_command("analyse", _analyse))
    _add_model_options(add_command("sector-report", _sector_report))
    query_parser = add_command("query", _query)
    query_parser.add_argument(
        "name",
        choices=sorted(get_named_queries()),
        metavar="NAME",
        help="one of: %(choices)s",
    )
    for subparser in (
        add_command("buy-list", _buy_list),
        add_command("orders", _orders),
        query_parser,
    ):
        _add_model_options(subparser).add_argument(
            "--from-archive",
            action="store_true",
            help="use the price log, not the store",
        )
    bars_parser = add_command("bars", _bars)
    bars_parser.add_argument(
        "--look-back", nargs=2, default=["1", "year"], metavar=("N", "UNIT")
    )
    bars_parser.add_argument(
        "--bar", nargs=2, default=["1", "day"], metavar=("N", "UNIT")
    )
    bars_parser.add_argument(
        "--end", type=date.fromisoformat, help="by default the latest date"
    )
    bars_parser.add_argument("--symbol", help="by default all stocks")
    add_command("serve-requests", _serve_requests).add_argument(
        "requests", help="CSV or Parquet"
    )
    publish_parser = add_command("publish", _publish)
    publish_parser.add_argument(
        "--prices", action="store_true", help="publish the prices too"
    )
    db_fit_parser = _add_model_options(add_command("fit-database", _fit_database))
    db_buy_list_parser = _add_model_options(
        add_command("database-buy-list", _database_buy_list)
    )
    for subparser in (publish_parser, db_fit_parser, db_buy_list_parser):
        subparser.add_argument("--jdbc-url", required=True)
        subparser.add_argument("--schema", default=Database.schema)
    return parser


def _add_model_options(parser: argparse.ArgumentParser) -> argparse.ArgumentParser:
    add = parser.add_argument
    add(
        "--amount", type=float, default=SelectionConfig.amount, help="dollars to invest"
    )
    add(
        "--picks",
        type=int,
        default=SelectionConfig.n_picks,
        help="length of the buy list",
    )
    add(
        "--window",
        nargs=2,
        type=date.fromisoformat,
        metavar=("START", "END"),
        help="use only the dates from START until just before END",
    )
    add(
        "--textbook",
        action="store_true",
        help="fit stocks' excess returns; rates are percent",
    )
    add(
        "--repair-splits",
        action="store_true",
        help="rescale closes before unadjusted splits",
    )
    add(
        "--cap-weighted",
        action="store_true",
        help="weight portfolios by capitalization",
    )
    add(
        "--cautious",
        action="store_true",
        help="buy only calm stocks, and never overspend",
    )
    return parser
