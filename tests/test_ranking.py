import random
from itertools import accumulate, groupby

import pytest
from pyspark.sql import functions as F

from factorloom.operators import ranking
from tests.helpers import make_df, collect_tuples

SCHEMA = "team string, score int, name int"


@pytest.fixture
def rows():
    """Return skewed data: most rows belong to one team, and most of its scores are tied."""
    rng = random.Random(0)
    teams = ["hot"] * 12 + list("abcdef")
    scores = [7] * 20 + list(range(15))
    return [(rng.choice(teams), rng.choice(scores), name) for name in range(3000)]


def group_by_team(rows):
    return [
        list(members) for _, members in groupby(sorted(rows), key=lambda row: row[0])
    ]


def test_exact_ranks_within_groups(spark, rows, many_partitions, nothing_is_small):
    ranked_df = ranking.with_exact_rank(
        make_df(spark, SCHEMA, rows), ["team"], ["score", "name"]
    )
    expected = [
        (*row, i + 1, len(team))
        for team in group_by_team(rows)
        for i, row in enumerate(team)
    ]
    assert collect_tuples(ranked_df) == expected


def test_running_totals_carry_across_partitions(spark, rows, many_partitions):
    totals_df = ranking.with_running_total(
        make_df(spark, SCHEMA, rows), ["team"], ["score", "name"], "score"
    )
    assert collect_tuples(totals_df) == [
        (*row, total)
        for team in group_by_team(rows)
        for row, total in zip(team, accumulate(score for _, score, _ in team))
    ]


def test_exact_global_ranks_in_descending_order(spark, rows, many_partitions):
    ranked_df = ranking.with_exact_rank(
        make_df(spark, SCHEMA, rows), [], [F.desc("score"), "name"]
    )
    sorted_rows = sorted(rows, key=lambda row: (-row[1], row[2]))
    assert collect_tuples(ranked_df, "rank", "name") == [
        (i + 1, row[2]) for i, row in enumerate(sorted_rows)
    ]


def test_skewed_group_with_tied_scores_is_spread_across_partitions(
    spark, rows, many_partitions
):
    ranked_df = ranking.with_exact_rank(
        make_df(spark, SCHEMA, rows), ["team"], ["score", "name"]
    )
    partition_sizes_df = ranked_df.groupBy(F.spark_partition_id()).count()
    assert (
        max(size for (size,) in collect_tuples(partition_sizes_df, "count"))
        < len(rows) / 4
    )


@pytest.mark.parametrize("greatest", [True, False])
def test_running_min_and_max_carry_across_partitions(
    spark, rows, many_partitions, greatest
):
    extremes_df = ranking.with_running_extreme(
        make_df(spark, SCHEMA, rows),
        ["team"],
        ["score", "name"],
        "name",
        greatest=greatest,
    )
    expected = [
        (*row, extreme)
        for team in group_by_team(rows)
        for row, extreme in zip(
            team, accumulate((r[2] for r in team), max if greatest else min)
        )
    ]
    assert collect_tuples(extremes_df) == expected


@pytest.mark.parametrize("k", [3, 1500])
@pytest.mark.parametrize("by", [[], ["team"]])
def test_top_k_with_small_and_large_k(spark, rows, many_partitions, k, by):
    top_df = ranking.top_k(make_df(spark, SCHEMA, rows), k, ["score", "name"], by)
    groups = group_by_team(rows) if by else [sorted(rows, key=lambda row: row[1:])]
    assert collect_tuples(top_df) == sorted(
        (i + 1, *row) for group in groups for i, row in enumerate(group[:k])
    )


def test_top_k_ranks_are_consecutive_when_k_exceeds_row_count(
    spark, rows, many_partitions
):
    top_df = ranking.top_k(make_df(spark, SCHEMA, rows[:9]), 10, ["name"])
    assert collect_tuples(top_df, "pick_no", "name") == [(i + 1, i) for i in range(9)]


def test_deduplicate_by_max_keeps_entire_row(spark):
    rows = [("a", 1, 9), ("a", 2, None), ("a", 2, None), ("b", None, 4), ("b", 0, 3)]
    deduplicated_df = ranking.deduplicate_by_max(
        make_df(spark, SCHEMA, rows), ["team"], ["score"]
    )
    assert collect_tuples(deduplicated_df) == [("a", 2, None), ("b", 0, 3)]


def test_exact_rank_handles_empty_input(spark):
    assert (
        collect_tuples(
            ranking.with_exact_rank(make_df(spark, SCHEMA, []), [], ["name"])
        )
        == []
    )
