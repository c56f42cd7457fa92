"""Test the pair-value join against dictionary lookups, and its handling of skewed keys."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from factorloom.llm.pair_values import join_pair_values
from tests.helpers import make_df, collect_tuples

PAIRS_SCHEMA = "a bigint, b bigint, hub string"
VALUES_SCHEMA = "node bigint, value string"


@pytest.fixture(params=["broadcast", "shuffled"])
def either_join(request):
    if request.param == "shuffled":
        request.getfixturevalue("nothing_is_small")


def test_joins_values_for_both_endpoints(spark, either_join):
    rng = random.Random(1)
    values = {node: f"text {node}" for node in range(300)} | {
        0: None,
        7: "",
        8: "long " * 50_000,
    }
    endpoints = [(0, node) for node in range(200)] + [
        (node, 299) for node in range(100, 299)
    ]
    endpoints += [(rng.randrange(300), rng.randrange(300)) for _ in range(200)] + [
        (7, 8)
    ] * 2
    pairs = [(a, b, "the caller's") for a, b in endpoints]
    joined_df = join_pair_values(
        make_df(spark, PAIRS_SCHEMA, pairs),
        make_df(spark, VALUES_SCHEMA, values.items()),
    )
    assert joined_df.columns == ["a", "b", "hub", "of_a", "of_b"]
    expected = [(a, b, hub, values[a], values[b]) for a, b, hub in pairs]
    assert Counter(map(tuple, joined_df.collect())) == Counter(expected)


@pytest.mark.parametrize("ends", [("0L AS a", "id AS b"), ("id AS a", "0L AS b")])
def test_skewed_key_is_spread_across_partitions_with_one_shuffle(spark, ends):
    values_df = spark.range(5000).selectExpr("id AS node", "string(id) AS value")
    joined_df = join_pair_values(spark.range(1, 5000).selectExpr(*ends), values_df)
    partition_sizes = [
        n
        for _, n in collect_tuples(
            joined_df.groupBy(F.spark_partition_id().alias("task")).count()
        )
    ]
    assert sum(partition_sizes) == 4999 and max(partition_sizes) < 2500
    assert (
        joined_df._jdf.queryExecution().executedPlan().toString().count("Exchange hash")
        == 1
    )


def test_empty_pairs_produce_no_rows(spark):
    assert join_pair_values(
        make_df(spark, PAIRS_SCHEMA, []), make_df(spark, VALUES_SCHEMA, [(1, "a")])
    ).isEmpty()
