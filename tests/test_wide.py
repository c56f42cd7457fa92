import csv
from pathlib import Path

from factorloom.plans import history
from tests.helpers import day, timestamp_at_minute, collect_tuples


def test_wide_export_writes_valid_csv_and_round_trips_close_prices(folder, store):
    symbols = ["ALL", "BRK.B", 'Q,"\nX', "abc", "ABC", "DATE"]
    rows = [
        (s, "Oil/Gas", day(0), 0.1 + 0.2 + i, timestamp_at_minute(0))
        for i, s in enumerate(symbols)
    ]
    rows += [
        ("ALL", "Oil/Gas", day(1), 1e-9, timestamp_at_minute(0)),
        ("", "", day(5), 2, timestamp_at_minute(0)),
    ]
    folder.land("stock_prices", rows)
    price_log = folder.landing.table("stock_prices")
    history.export_wide_sheets(price_log, store, width=2)
    cells = collect_tuples(history.export_wide_sheets(price_log, store, width=3))
    expected_columns = [
        (1, "_all_", 0),
        (1, "abc", 4),
        (1, "brk.b", 1),
        (2, "date", 5),
        (2, 'q,"\nx', 2),
    ]
    assert cells == [("", 1, "", day(5), 2)] + [
        ("Oil/Gas", sheet, name, day(n), close)
        for sheet, name, i in expected_columns
        for n, close in enumerate([0.1 + 0.2 + i, 1e-9 if name == "_all_" else None])
    ]
    files = Path(store.folder, "exports", "wide_prices").rglob("part-*.txt")
    sheets = [list(csv.reader(file.open())) for file in files]
    assert len(sheets) == 3
    assert ["date", "date", 'q,"\nx'] in [sheet[0] for sheet in sheets]
    assert ["2021-03-02", "1.0E-9", "", ""] in [sheet[-1] for sheet in sheets]


def test_wide_import_unpivots_dumps_with_different_schemas(folder, store):
    # The malformed cells and dates are synthetic test data.
    dumps = {
        1: [
            "date,_all_,x.b,_x_",
            "2021-03-01,1,2,3,surplus",
            "2021-03-02,NaN, 4",
            "total,5,6,7",
        ],
        2: [
            "date,x.b,x.b,z",
            "2021-03-01,8,,1e1",
            "2021-02-30,1,1,1",
            "2021-03-03,1,-2,3d",
        ],
    }
    rows = [
        (file_id, i, "S", line)
        for file_id, lines in dumps.items()
        for i, line in enumerate(lines)
    ]
    folder.land("wide_price_lines", [*rows, (3, 1, "S", "2021-03-01,9")])
    closes_df = history.import_wide_dumps(folder.landing, store)
    assert [row[1:] for row in collect_tuples(closes_df)] == [
        ("ALL", day(0), 1),
        ("ALL", day(1), None),
        ("X.B", day(0), None),
        ("X.B", day(1), None),
        ("X.B", day(2), None),
        ("Z", day(0), 10),
        ("Z", day(2), None),
        ("_X_", day(0), 3),
        ("_X_", day(1), None),
    ]
    quarantined_df = store.report("lines_with_bad_dates").read()
    assert collect_tuples(quarantined_df, "file_id", "line_no") == [(1, 3), (2, 2)]
