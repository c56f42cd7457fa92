import pytest

from factorloom.cli import main
from tests import market
from tests.helpers import day, timestamp_at_minute, collect_tuples


def test_loads_archive_and_exports_buy_list(folder, store, capsys):
    market.land_archive(folder)
    market.land_indices_and_rates(folder)
    path_args = ["--landing", folder.landing.folder, "--store", store.folder]
    main(["load-archive", *path_args])
    assert "Oil/Gas" in capsys.readouterr().out
    main(
        [
            "buy-list",
            *path_args,
            "--amount",
            "900",
            "--picks",
            "3",
            "--textbook",
            "--cautious",
        ]
    )
    picks = collect_tuples(
        store.read_export("buy_list"), "pick_no", "kind", "subtotal", "volatility"
    )
    assert [pick[:2] for pick in picks] == [(1, "stock"), (2, "stock"), (3, "stock")]
    assert all(
        subtotal <= 300 and volatility < 0.2 for *_, subtotal, volatility in picks
    )


def test_query_result_is_saved_as_table(folder, store):
    market.land_indices_and_rates(folder)
    main(
        [
            "query",
            "risk_free_rates",
            "--landing",
            folder.landing.folder,
            "--store",
            store.folder,
        ]
    )
    assert (
        store.table("answers/risk_free_rates").read().count()
        == len(market.WEEKDAYS) + 1
    )


def test_follow_ingests_new_prices_without_changing_portfolio_membership(folder, store):
    market.land_archive(folder)
    market.land_indices_and_rates(folder)
    path_args = ["--landing", folder.landing.folder, "--store", store.folder]
    main(["follow", "portfolio-prices", *path_args])
    folder.land("stored_fundamentals", [(99, "S05", day(199), 1, 1, 1)])
    folder.land(
        "stock_prices",
        [(s, "Cafés", day(200), 5, timestamp_at_minute(200)) for s in ("S00", "S05")],
    )
    main(["follow", "portfolio-prices", *path_args])
    latest = [
        row
        for row in collect_tuples(store.table("portfolio_prices").read())
        if row[1] == day(200)
    ]
    assert latest == [("sg", day(200), 1, 1, 5)]
