from pathlib import Path

import pytest
from pyspark.sql import DataFrame

from factorloom.sources.files import HadoopPath
from factorloom.sources.table import PARTITION_BY_SECTOR
from factorloom.streaming.upsert import upsert_batch
from tests.helpers import INF, make_df, collect_tuples

SCHEMA = "sector string, n int"


def test_sector_partitions_preserve_any_name_and_are_replaced_independently(
    spark, store
):
    names = [
        "Oil/Gas",
        "oil/gas",
        "Cafés",
        "",
        " ",
        "007",
        "a=b%20",
        "__HIVE_DEFAULT_PARTITION__",
    ]
    names.append("long" * 200)
    table = store.table("t", PARTITION_BY_SECTOR)
    table.replace(make_df(spark, SCHEMA, [(name, 1) for name in names]))
    table.replace_partitions(make_df(spark, SCHEMA, [("Oil/Gas", 2), ("New", 2)]))
    assert dict(collect_tuples(table.read())) == {
        **dict.fromkeys(names, 1),
        "Oil/Gas": 2,
        "New": 2,
    }


def test_partial_write_failure_leaves_table_unchanged(spark, store):
    table = store.table("t", PARTITION_BY_SECTOR)
    table.replace(make_df(spark, SCHEMA, [("A", 1)]))
    failing_df = spark.range(0, 8, 1, 8).selectExpr(
        "'A' AS sector", "int(if(id = 7, raise_error('lost'), id)) AS n"
    )
    with pytest.raises(Exception, match="lost"):
        table.replace_partitions(failing_df)
    assert collect_tuples(table.read()) == [("A", 1)]
    table.replace_partitions(make_df(spark, SCHEMA, [("A", 2)]))
    assert collect_tuples(table.read()) == [("A", 2)]


def test_upsert_rewrites_only_changed_partitions(spark, store):
    table = store.table("t", PARTITION_BY_SECTOR)

    def upsert_rows(rows):
        upsert_batch(
            table, make_df(spark, SCHEMA, rows), ["sector"], DataFrame.distinct
        )

    upsert_rows([("A", 1), ("B", 1)])
    initial_dirs = set(table.folders())
    upsert_rows([("A", 1), ("A", 2), ("B", 1)])
    assert collect_tuples(table.read()) == [("A", 1), ("A", 2), ("B", 1)]
    assert len(initial_dirs & set(table.folders())) == 1
    upsert_rows([])
    upsert_rows([("A", 2)])
    assert table.version() == 2


def test_table_keeps_original_bucket_count(spark, store):
    df = spark.range(200).selectExpr("string(id) AS symbol")
    assert sorted(store.table("t", "pmod(xxhash64(symbol), 3)").replace(df)) == [
        0,
        1,
        2,
    ]
    assert store.table("t", "pmod(xxhash64(symbol), 16)").partitions_of(df) == [0, 1, 2]


def test_expire_removes_only_data_written_by_current_job(spark, store):
    previous_writer = store.table("t")
    current_writer = store.table("t")
    previous_writer.replace(make_df(spark, SCHEMA, [("A", 0)]))
    existing_dirs = current_writer.folders()
    for n in (1, 2):
        current_writer.replace(make_df(spark, SCHEMA, [("A", n)]))
    current_writer.expire()
    assert (current_writer.superseded(), collect_tuples(current_writer.read())) == (
        existing_dirs,
        [("A", 2)],
    )


def test_replace_preserves_reader_snapshot_and_lists_superseded_dirs(spark, store):
    table = store.table("t")
    table.replace(make_df(spark, SCHEMA, [("A", 1)]))
    snapshot_df = table.read()
    snapshot_dirs = table.folders()
    table.replace(make_df(spark, SCHEMA, []))
    assert (collect_tuples(snapshot_df), collect_tuples(table.read())) == (
        [("A", 1)],
        [],
    )
    assert table.superseded() == snapshot_dirs


def test_each_write_increments_version(spark, store):
    table = store.table("t")
    for n in range(1, 10):
        table.replace(make_df(spark, SCHEMA, [("A", n)]))
        assert table.version() == n
    assert collect_tuples(table.read()) == [("A", 9)]


def test_reading_missing_table_requires_schema(store):
    assert store.table("t", schema=SCHEMA).read().dtypes == [
        ("sector", "string"),
        ("n", "int"),
    ]
    with pytest.raises(FileNotFoundError):
        store.table("t").read()


def test_export_writes_header_preserves_values_and_overwrites_previous_export(
    spark, store
):
    rows = [("", 0.1 + 0.2), (" NA ", None), ('a,"b"\nc\\', -1e-300), ("#é", INF)]
    store.write_export("e", make_df(spark, "symbol string, x double", [("OLD", 1)]))
    exported_df = store.write_export(
        "e", make_df(spark, "symbol string, x double", rows)
    )
    assert collect_tuples(exported_df) == sorted(rows)
    files = list(Path(store.folder, "exports", "e").glob("*.csv"))
    assert {file.read_text().splitlines()[0] for file in files} == {"symbol,x"}


def test_export_exposes_only_latest_successful_write_and_preserves_external_files(
    spark, store
):
    export_dir = Path(store.folder, "exports", "orders")
    store.write_export("orders", make_df(spark, SCHEMA, [("Old", 1)]))
    external_files = [export_dir / "_seen-by-broker", export_dir.parent / "notes.txt"]
    for file in external_files:
        file.write_text("mine")
    store.write_export("orders", make_df(spark, SCHEMA, [("New", 2)]))
    with pytest.raises(Exception, match="lost"):
        store.write_export(
            "orders", spark.range(1).selectExpr("string(raise_error('lost')) AS n")
        )
    csv_df = spark.read.csv(str(export_dir), header=True, recursiveFileLookup=True)
    assert collect_tuples(csv_df) == [("New", "2")]
    assert [file.read_text() for file in external_files] == ["mine", "mine"]


def test_second_writer_cannot_overwrite_commit_file(spark, tmp_path):
    commit_path = HadoopPath(spark, str(tmp_path / "note"))
    commit_path.create("first")
    with pytest.raises(FileExistsError):
        commit_path.create("second")
    assert commit_path.read_text() == "first"
