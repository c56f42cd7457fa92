from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from factorloom import session
from tests.helpers import get_physical_plan, setting


def make_fake_cluster_session(conf):
    """Return a fake cluster session whose checkpoint directory is not set yet."""
    checkpoint_dirs = []
    context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: checkpoint_dirs[-1] if checkpoint_dirs else None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_cluster_uses_shared_checkpoint_dir_without_temp_fallback():
    cluster_session = make_fake_cluster_session(
        {session.CHECKPOINT_DIR_KEY: "hdfs:///shared"}
    )
    assert session.new_scratch_dir(cluster_session, "store").startswith(
        "hdfs:///shared/store-"
    )
    with pytest.raises(RuntimeError, match=session.CHECKPOINT_DIR_KEY):
        session.get_checkpoint_dir(make_fake_cluster_session({}))


def test_collect_small_enforces_configurable_row_limit(spark):
    large_df = spark.range(session.DEFAULT_MAX_COLLECTED_ROWS + 1)
    with pytest.raises(ValueError, match="at most"):
        session.collect_small(large_df)
    with setting(spark, session.MAX_COLLECTED_ROWS_KEY, str(10**6)):
        assert session.collect_small(large_df).num_rows == large_df.count()


def test_run_in_parallel_preserves_order_and_propagates_errors(spark):
    assert session.run_in_parallel(spark, spark.range(3).count, lambda: "second") == [
        3,
        "second",
    ]
    with pytest.raises(ZeroDivisionError):
        session.run_in_parallel(spark, lambda: None, lambda: 1 / 0)


def test_spool_cleanup_keeps_only_the_result_until_it_is_deleted(spark):
    def list_spool_dirs():
        return set(
            Path(urlparse(session.get_checkpoint_dir(spark)).path).glob("spool-*")
        )

    def job():
        intermediate_dfs = session.run_in_parallel(
            spark, *[lambda: session.spool(input_df)] * 2
        )
        return session.spool(intermediate_dfs[0].union(intermediate_dfs[1]))

    input_df = session.spool(spark.range(3))
    dirs_before = list_spool_dirs()
    result_df = session.run_with_spool_cleanup(spark, job)
    assert (result_df.count(), len(list_spool_dirs() - dirs_before)) == (6, 1)
    session.delete_spooled(result_df)
    assert list_spool_dirs() == dirs_before


def test_delete_spooled_rejects_non_spooled_dataframes(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "own"))
    with pytest.raises(KeyError):
        session.delete_spooled(spark.read.parquet(str(tmp_path / "own")))


def test_bucketed_spool_avoids_shuffle_and_leaves_no_catalog_entry(spark):
    tables_before = spark.catalog.listTables()
    bucketed_df = session.spool_bucketed(
        spark.range(100).selectExpr("id % 10 AS key"), "key", 4
    )
    assert spark.catalog.listTables() == tables_before
    counts_df = bucketed_df.groupBy("key").count()
    assert "Exchange" not in get_physical_plan(counts_df)
    assert [row["count"] for row in counts_df.collect()] == [10] * 10


@pytest.mark.parametrize("write", [session.spool, session.materialize])
def test_write_with_metrics_counts_rows_even_for_empty_input(spark, write):
    for df, n_rows in (
        (spark.range(5), 5),
        (spark.range(5).filter("id < 0").distinct(), 0),
    ):
        written_df, metrics = session.write_with_metrics(df, write, n="count(*)")
        assert written_df.count() == metrics["n"] == n_rows
