import pytest
from pyspark.sql import functions as F

from factorloom.operators.joins import (
    BROADCAST_THRESHOLD_KEY,
    LookupTable,
    block_join,
    with_group_aggregates,
)
from tests.helpers import count_jobs, make_df, setting, collect_tuples

FACT_ROWS = [("hot" if i % 10 else f"k{i % 70}", i) for i in range(2000)] + [(None, -1)]
NAME_LOOKUP = {"hot": "Hot", "k10": "Ten", "unused": "Unused"}


def get_largest_task_share(df):
    partition_sizes = [
        n
        for (n,) in collect_tuples(df.groupBy(F.spark_partition_id()).count(), "count")
    ]
    return max(partition_sizes) / sum(partition_sizes)


def join_names(spark, how):
    lookup = LookupTable.of(
        make_df(spark, "key string, name string", NAME_LOOKUP.items())
    )
    return lookup.attach_to(
        make_df(spark, "key string, id int", FACT_ROWS), ["key"], "id", how
    )


@pytest.mark.parametrize("limit", ["0", "1000000"])
@pytest.mark.parametrize("how", ["inner", "left"])
def test_broadcast_and_salted_joins_match_regular_join(spark, how, limit):
    with setting(spark, BROADCAST_THRESHOLD_KEY, limit):
        joined_df = join_names(spark, how)
    expected = [
        (i, key, NAME_LOOKUP.get(key))
        for key, i in FACT_ROWS
        if how == "left" or key in NAME_LOOKUP
    ]
    assert collect_tuples(joined_df, "id", "key", "name") == sorted(expected)


def test_salting_spreads_hot_key_across_partitions(
    spark, many_partitions, nothing_is_small
):
    assert get_largest_task_share(join_names(spark, "inner")) < 0.5


def test_lookup_size_is_estimated_from_contents(spark):
    schema = "words array<string>, numbers array<double>"
    assert LookupTable.of(make_df(spark, schema, [])).is_empty()
    assert not LookupTable.of(make_df(spark, schema, [(None, None)])).is_empty()
    large_lookup = LookupTable.of(
        make_df(spark, schema, [(["x" * 5000], [1.0] * 1000)])
    )
    assert 13_000 <= large_lookup.n_bytes < 14_000
    with setting(spark, BROADCAST_THRESHOLD_KEY, "10000"):
        assert not large_lookup.is_small()


def test_block_join_returns_each_match_once_and_avoids_skew(spark, many_partitions):
    right_rows = [(key, i) for key, i in FACT_ROWS if i < 60]
    left_df = make_df(spark, "key string, a int", FACT_ROWS)
    right_df = make_df(spark, "key string, b int", right_rows)
    joined_df = block_join(left_df, right_df, ["key"], ("a", "b"), block_rows=25)
    expected = [
        (key, a, b)
        for key, a in FACT_ROWS
        for right_key, b in right_rows
        if key and key == right_key
    ]
    assert collect_tuples(joined_df, "key", "a", "b") == sorted(expected)
    assert get_largest_task_share(joined_df) < 0.25


def test_group_aggregates_are_joined_to_every_row(spark):
    df = make_df(spark, "key string, id int", [("a", 1), ("a", 3), ("b", 8)])
    by_key_df = with_group_aggregates(df, ["key"], "id", mean="avg(id)")
    overall_df = with_group_aggregates(df, [], "id", mean="avg(id)")
    assert collect_tuples(by_key_df, "id", "mean") == [(1, 2), (3, 2), (8, 8)]
    assert collect_tuples(overall_df, "id", "mean") == [(1, 4), (3, 4), (8, 4)]


@pytest.mark.parametrize(
    "value", ["binary(repeat('x', 5000))", "map(1, repeat('x', 5000))"]
)
def test_binary_and_map_sizes_are_estimated_from_length(spark, value):
    assert (
        10_000
        <= LookupTable.of(spark.range(2).selectExpr(f"{value} AS value")).n_bytes
        < 11_000
    )


@pytest.mark.parametrize("limit", ["0", "1000000"])
def test_broadcast_and_salted_joins_preserve_columns_colliding_with_salt_name(
    spark, limit
):
    facts_df = make_df(spark, "key string, id int, _SALT string", [("a", 1, "own")])
    with setting(spark, BROADCAST_THRESHOLD_KEY, limit):
        lookup = LookupTable.of(
            make_df(spark, "key string, _salt_ string", [("a", "looked up")])
        )
        assert collect_tuples(lookup.attach_to(facts_df, ["key"], "id")) == [
            ("a", 1, "own", "looked up")
        ]


def test_lookup_is_materialized_and_sized_in_one_job(spark):
    assert count_jobs(spark, lambda: LookupTable.of(spark.range(100))) == 1
