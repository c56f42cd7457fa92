"""Test source mixing against a sequential weighted fair queuing reference."""

import random
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from factorloom.llm.mixing import assign_round_robin_weights, plan_mix
from tests.helpers import NAN, make_df, collect_tuples
from tests.llm.corpus import (
    DOCS_SCHEMA,
    assert_extra_columns_unchanged,
    documents,
    make_edge_case_documents,
    get_executed_plan,
)

DOCS_WITH_SOURCE_SCHEMA = f"{DOCS_SCHEMA}, source string"
WEIGHTS_SCHEMA = "source string, weight double"


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    sources = ["hot"] * 300 + ["mid"] * 80 + [None] * 40 + ["tiny"] * 3
    return [
        (doc_id, "w " * rng.randint(1, 30), source)
        for doc_id, source in enumerate(sources)
    ]


def test_order_matches_weighted_fair_queuing(spark, rows, many_partitions):
    docs_df = documents(spark, rows, DOCS_WITH_SOURCE_SCHEMA)
    mix = plan_mix(docs_df, assign_round_robin_weights(docs_df, (1, 2, 3)))
    shuffled = mix.sized.orderBy(F.xxhash64(F.lit(0), "key")).collect()
    schedule = []
    for queue in {row.queue for row in shuffled}:
        queue_rows = [row for row in shuffled if row.queue == queue] * 3
        cumulative_words = accumulate(row.size for row in queue_rows)
        schedule += [
            (words / row.target, row.key, row.size)
            for row, words in zip(queue_rows, cumulative_words)
        ]
    schedule.sort()
    budget = sum(row.size for row in shuffled)
    end_offsets = accumulate(size for _, _, size in schedule)
    expected = [
        (end - size, key.doc_id)
        for (_, key, size), end in zip(schedule, end_offsets)
        if end <= budget
    ]
    assert collect_tuples(mix.documents("place"), "place", "doc_id") == expected

    usage_df = mix.usage()
    assert "Python" not in get_executed_plan(usage_df)
    assert usage_df.filter("taken > 3 * size OR taken % size != 0").isEmpty()
    for target, sampled_words in collect_tuples(
        usage_df.groupBy("source", "target").sum("taken").drop("source")
    ):
        assert sampled_words == pytest.approx(target, abs=30)


def test_redistributes_excess_until_no_source_exceeds_its_cap(spark):
    sizes = {"a": 940, "b": 50, "c": 10}
    docs_df = documents(
        spark,
        [(n, "w " * n, source) for source, n in sizes.items()],
        DOCS_WITH_SOURCE_SCHEMA,
    )
    weights_df = make_df(spark, WEIGHTS_SCHEMA, [("a", 4.0), ("b", 1.0), ("c", 5.0)])
    targets = dict(
        collect_tuples(plan_mix(docs_df, weights_df).usage(), "source", "target")
    )
    assert targets == pytest.approx({"a": 820, "b": 150, "c": 30})


def test_mix_depends_on_seed_but_not_partitioning(spark, rows):
    def collect_usage(n_partitions, seed):
        docs_df = make_df(spark, DOCS_WITH_SOURCE_SCHEMA, rows).repartition(
            n_partitions
        )
        weights_df = make_df(spark, WEIGHTS_SCHEMA, [("hot", 1.0), (None, 1.0)])
        return collect_tuples(
            plan_mix(docs_df, weights_df, budget=900, seed=seed).usage(),
            "doc_id",
            "taken",
        )

    assert (
        collect_usage(1, seed=0) == collect_usage(7, seed=0) != collect_usage(7, seed=1)
    )


def test_assigns_weights_round_robin_in_code_point_order_with_nulls_last(spark):
    sources = [None, "\U0001f600", "Ａ", "b", "B", "b"]
    docs_df = documents(
        spark, [(1, "w", source) for source in sources], DOCS_WITH_SOURCE_SCHEMA
    )
    weights = dict(collect_tuples(assign_round_robin_weights(docs_df, (1, 2, 3))))
    assert weights == {"B": 1, "b": 2, "Ａ": 3, "\U0001f600": 1, None: 2}


def test_handles_edge_cases_when_budget_exhausts_all_epochs(spark, nothing_is_small):
    rows = [(*row, None) for row in make_edge_case_documents()] + [
        (20, "w", "nan"),
        (21, "w", "unnamed"),
    ]
    docs_df = documents(spark, rows, DOCS_WITH_SOURCE_SCHEMA)
    weights_df = make_df(
        spark,
        WEIGHTS_SCHEMA,
        [(None, 1.0), (None, None), ("nan", NAN), ("absent", 9.0)],
    )
    mix = plan_mix(docs_df, weights_df, budget=10**9, max_epochs=2)
    mixed_df = mix.documents()
    non_blank_rows = [
        row for row in make_edge_case_documents() if (row[1] or "").encode().split()
    ]
    assert Counter(collect_tuples(mixed_df, "doc_id", "text")) == Counter(
        non_blank_rows * 2
    )
    assert mixed_df.columns == docs_df.columns
    assert_extra_columns_unchanged(mixed_df)
    assert mix.usage().count() == len(rows)


@pytest.mark.parametrize("rows", [[], [(1, None, "a"), (2, " ", "b")]])
def test_empty_or_blank_input_produces_empty_mix(spark, rows):
    docs_df = documents(spark, rows, DOCS_WITH_SOURCE_SCHEMA)
    mix = plan_mix(docs_df, assign_round_robin_weights(docs_df, (1, 2)))
    assert collect_tuples(mix.usage(), "target", "taken") == [(0.0, 0)] * len(rows)
    assert mix.documents().isEmpty()
