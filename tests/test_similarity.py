import re
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from factorloom.functions import kernels
from factorloom.operators import similarity
from factorloom.operators.components import connected_components
from tests.helpers import (
    make_df,
    get_physical_plan,
    make_sample_df,
    setting,
    collect_tuples,
)

N_DATES = 80
EDGES_SCHEMA = "symbol_a string, symbol_b string"


def market():
    """Generate synthetic returns with a mix of correlation structures.

    Includes weakly correlated stocks, pairs near the threshold, a dense cluster of
    near-duplicates, linear copies, a chain of correlated stocks and a zero-variance stock.
    """
    rng = np.random.default_rng(4)
    base = rng.normal(size=(100, N_DATES)) + 0.6 * rng.normal(size=N_DATES)
    near_threshold = base[:50] + rng.uniform(0.3, 0.7, (50, 1)) * rng.normal(
        size=(50, N_DATES)
    )
    dense_cluster = base[60] + 0.15 * rng.normal(size=(70, N_DATES))
    copies = np.array([base[61], 3 * base[61] + 1, -base[61]])
    chain = [
        np.cos(angle) * base[62] + np.sin(angle) * base[63]
        for angle in np.arange(1, 9) / 3
    ]
    return (
        np.vstack(
            [base, near_threshold, dense_cluster, copies, chain, np.zeros(N_DATES)]
        )
        / 100
    )


def compute_exact_pairs(returns):
    correlations = np.corrcoef(returns[:-1])
    pairs = np.argwhere(np.triu(correlations, 1) >= 0.9)
    return {(f"S{a:03d}", f"S{b:03d}"): correlations[a, b] for a, b in pairs}


def compute_reference_components(edges):
    groups = []
    for edge in map(set, edges):
        overlapping = [group for group in groups if group & edge]
        groups = [group for group in groups if not group & edge] + [
            edge.union(*overlapping)
        ]
    return sorted(map(sorted, groups))


def collect_components(components_df):
    members = {}
    for symbol, component in collect_tuples(components_df, "symbol", "component"):
        members.setdefault(component, []).append(symbol)
    return sorted(members.values())


def make_returns_df(spark, returns):
    return make_sample_df(spark, returns, np.zeros((N_DATES, 3)))


def test_singleton_buckets_are_excluded_from_join(spark):
    search = similarity.CorrelationSearch(200)
    uncorrelated_df = make_returns_df(
        spark, np.random.default_rng(1).normal(size=(200, N_DATES))
    )
    collisions_df = similarity.find_bucket_collisions(
        search.sign(uncorrelated_df), "symbol"
    )
    bucket_sizes = [
        n for _, n in collect_tuples(collisions_df.groupBy("bucket").count())
    ]
    assert min(bucket_sizes) == 2 and sum(bucket_sizes) < 0.3 * 200 * search.n_bands


def test_pair_search_has_high_recall_and_no_false_positives(spark):
    returns = market()
    search = similarity.CorrelationSearch(len(returns))
    rows = collect_tuples(
        similarity.find_correlated_pairs(make_returns_df(spark, returns), search)
    )
    actual = {row[:2]: row[2] for row in rows}
    expected = compute_exact_pairs(returns)
    assert len(rows) == len(actual)
    assert actual == pytest.approx({pair: expected[pair] for pair in actual})
    near_threshold = {
        pair for pair, correlation in expected.items() if correlation < 0.95
    }
    assert len(near_threshold) > 20
    assert len(expected.keys() - actual.keys()) <= 0.05 * len(near_threshold)


@pytest.mark.parametrize("crowded", [10, 1000], ids=["through hubs", "pair by pair"])
def test_correlated_components_match_brute_force(spark, crowded):
    returns = market()
    search = similarity.CorrelationSearch(len(returns), miss_rate=1e-6)
    components_df = similarity.find_correlated_components(
        make_returns_df(spark, returns), search, crowded
    )
    assert collect_components(components_df) == compute_reference_components(
        compute_exact_pairs(returns)
    )


def test_connected_components_of_chain_star_and_pair(spark):
    chain = pairwise(f"C{i:03d}" for i in range(200))
    edges = [*chain, *(("HUB", f"T{i}") for i in range(100)), ("X", "Y"), ("Y", "X")]
    assert collect_components(
        connected_components(make_df(spark, EDGES_SCHEMA, edges))
    ) == compute_reference_components(edges)


def test_empty_graph_has_no_components(spark):
    assert collect_tuples(connected_components(make_df(spark, EDGES_SCHEMA, []))) == []


def test_best_scoring_stock_in_each_group_is_preferred(spark):
    objectives = {"A": None, "B": 0.2, "C": 0.2, "D": None, "E": None, "F": 0.9}
    stocks_df = make_df(spark, "symbol string, objective double", objectives.items())
    components_df = make_df(
        spark, "symbol string, component string", zip("ABCDE", "CCCEE")
    )
    assert collect_tuples(similarity.describe_groups(stocks_df, components_df)) == [
        ("A", "A", 3, False),
        ("B", "A", 3, True),
        ("C", "A", 3, False),
        ("D", "D", 2, False),
        ("E", "D", 2, False),
        ("F", "F", 1, True),
    ]


def test_band_count_stays_nearly_constant_with_100x_more_stocks():
    small_n_bands, large_n_bands = (
        similarity.CorrelationSearch(n).n_bands for n in (30_000, 3_000_000)
    )
    assert large_n_bands <= 1.15 * small_n_bands and large_n_bands < 40


def test_search_sized_for_millions_of_stocks_finds_pairs_at_threshold(spark):
    noise = np.random.default_rng(5).normal(size=(300, N_DATES, 2))
    base, orthogonal = np.linalg.qr(
        noise - noise.mean(axis=1, keepdims=True)
    ).Q.transpose(2, 0, 1)
    correlated = 0.9001 * base + np.sqrt(1 - 0.9001**2) * orthogonal
    returns = np.vstack([base, correlated, np.zeros(N_DATES)])
    search = similarity.CorrelationSearch(2_000_000)
    actual = collect_tuples(
        similarity.find_correlated_pairs(make_returns_df(spark, returns), search)
    )
    assert {row[:2] for row in actual} <= compute_exact_pairs(returns).keys() and len(
        actual
    ) >= 294


def test_pairs_in_oversized_buckets_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(similarity, "CROWDED_BUCKET", 3)
    returns = market()
    search = similarity.CorrelationSearch(len(returns), miss_rate=1e-6)
    pairs_df = similarity.find_correlated_pairs(make_returns_df(spark, returns), search)
    assert collect_tuples(pairs_df, "symbol_a", "symbol_b") == sorted(
        compute_exact_pairs(returns)
    )


def test_returns_of_stocks_without_candidates_are_not_shuffled(spark, monkeypatch):
    plans, original_of = [], similarity.LookupTable.of

    def capture_plan(df):
        plans.append(get_physical_plan(df))
        return original_of(df)

    monkeypatch.setattr(similarity.LookupTable, "of", capture_plan)
    returns = market()[[*range(20), 0, -1]]
    search = similarity.CorrelationSearch(len(returns))
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        components_df = similarity.find_correlated_components(
            make_returns_df(spark, returns), search
        )
    assert collect_components(components_df) == [["S000", "S020"]]
    shuffle_inputs = re.findall(r"\) Exchange\nInput (.*)", "".join(plans))
    assert shuffle_inputs and not any("unit" in columns for columns in shuffle_inputs)


def test_cluster_sharing_an_outlier_day_needs_few_comparisons_per_stock(
    spark, monkeypatch
):
    candidate_counts = []
    original_confirm = similarity.CorrelationSearch.confirm

    def count_and_confirm(search, candidates_df):
        candidate_counts.append(candidates_df.count())
        return original_confirm(search, candidates_df)

    monkeypatch.setattr(similarity.CorrelationSearch, "confirm", count_and_confirm)
    returns = np.random.default_rng(6).normal(size=(300, N_DATES)) / 100
    returns[:, 7] = 5
    search = similarity.CorrelationSearch(400_000)
    components_df = similarity.find_correlated_components(
        make_returns_df(spark, returns), search
    )
    assert collect_components(components_df) == [[f"S{n:03d}" for n in range(300)]]
    assert sum(candidate_counts) < 20 * 300


def test_oversized_sub_bucket_is_dropped_only_if_subset_of_another():
    sketches = {
        "A": 0b0000,
        "B": 0b0000,
        "C": 0b0000,
        "D": 0b0011,
        "E": 0b0111,
        "F": 0b1101,
    }
    entries = pa.table(
        {"bucket": [64] * 6, "member": [*sketches], "word": [*sketches.values()]}
    )
    masks = np.array([1, 2, 4, 8, 8], np.uint64).reshape(-1, 1, 1)
    sub_buckets = (
        kernels.alike_sketches(masks, 64, 2, entries)
        .drop_columns("partner")
        .drop_null()
    )
    member_lists = (
        sub_buckets.group_by("bucket")
        .aggregate([("member", "list")])["member_list"]
        .to_pylist()
    )
    assert sorted("".join(sorted(members)) for members in member_lists) == [
        "ABCDE",
        "ABCF",
        "DEF",
    ]
