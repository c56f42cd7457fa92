import numpy as np
import pytest

from factorloom.operators import neighbors
from factorloom.operators.clustering import cluster_by_exposure
from factorloom.session import materialize
from tests.helpers import make_df, collect_tuples


def make_exposures_df(spark, points):
    rows = [(f"S{i:04d}", *point) for i, point in enumerate(points)]
    schema = "symbol string, beta_market double, beta_smb double, beta_hml double"
    return make_df(spark, schema, [*rows, ("UNFITTED", None, None, None)])


def make_edge_case_points():
    """Return Gaussian points, duplicates (a third of all), a tight cluster and extreme outliers."""
    rng = np.random.default_rng(8)
    gaussian_points = rng.normal([1, 0, 0], 0.5, (500, 3))
    tight_cluster = rng.normal(0.5, 1e-7, (90, 3))
    return np.vstack(
        [
            gaussian_points,
            np.zeros((300, 3)),
            tight_cluster,
            [[80, -3, 2], [-1e12, 0, 1e10]],
        ]
    )


@pytest.mark.parametrize("n_points", [892, 4, 1, 0])
def test_nearest_neighbors_match_brute_force(
    spark, many_partitions, monkeypatch, n_points
):
    monkeypatch.setattr(neighbors, "CURVE_STRETCH", 89)
    points = make_edge_case_points()[:n_points]
    distances = np.linalg.norm(points[:, None] - points, axis=2)
    rows = collect_tuples(neighbors.nearest_neighbors(make_exposures_df(spark, points)))
    k = min(5, n_points - 1)
    assert [row[:2] for row in rows] == [
        (f"S{i:04d}", n + 1) for i in range(n_points) for n in range(k)
    ]
    assert len({(row[0], row[2]) for row in rows if row[0] != row[2]}) == len(rows)
    actual = [row[3] for row in rows]
    assert actual == pytest.approx(
        [distances[int(a[1:]), int(b[1:])] for a, _, b, _ in rows]
    )
    assert actual == pytest.approx(np.sort(distances)[:, 1 : k + 1].ravel(), rel=1e-12)


def test_candidate_pairs_per_stock_are_bounded(spark):
    rng = np.random.default_rng(2)
    points = np.vstack([rng.normal(1, 0.5, (4000, 3)), rng.normal(1, 4, (25, 3))])
    points_df = make_exposures_df(spark, points).dropna().toDF("symbol", "x", "y", "z")
    query_points_df = materialize(neighbors._with_search_radius(points_df, 5))
    pairs_df = neighbors.generate_candidate_pairs(query_points_df, points_df, 5)
    candidate_counts = [
        n for _, n in collect_tuples(pairs_df.groupBy("symbol").count())
    ]
    assert max(candidate_counts) < len(points) / 4 and np.mean(candidate_counts) < 120


def compute_inertia(points, labels):
    clusters = [points[labels == label] for label in set(labels)]
    return sum(len(cluster) * cluster.var(axis=0).sum() for cluster in clusters)


def test_clusters_converge_and_beat_median_split_baseline(spark):
    points = make_edge_case_points()[:-1]
    rows = collect_tuples(cluster_by_exposure(make_exposures_df(spark, points)))
    labels = np.array([row[1] for row in rows])
    assert list(dict.fromkeys(labels)) == list(range(1, 9))
    centers = np.array([points[labels == label].mean(axis=0) for label in range(1, 9)])
    distances = np.linalg.norm(points[:, None] - centers, axis=2)
    expected = np.column_stack(
        [centers[labels - 1], distances[np.arange(len(points)), labels - 1]]
    )
    assert np.array([row[2:] for row in rows]) == pytest.approx(expected, abs=1e-9)
    assert np.mean(distances.argmin(axis=1) + 1 == labels) >= 0.99
    octants = (points > np.median(points, axis=0)) @ [1, 2, 4]
    assert compute_inertia(points, labels) <= compute_inertia(points, octants)
    repartitioned_df = cluster_by_exposure(
        make_exposures_df(spark, points).repartition(3)
    )
    assert collect_tuples(repartitioned_df, "symbol", "cluster_no") == [
        row[:2] for row in rows
    ]


@pytest.mark.parametrize(("n_distinct", "n_styles"), [(9, 8), (3, 3), (0, 0)])
def test_uses_as_many_clusters_as_distinct_points_allow(spark, n_distinct, n_styles):
    collinear_points = [[0.1 * i] * 3 for i in range(n_distinct)] * 3
    clusters_df = cluster_by_exposure(make_exposures_df(spark, collinear_points))
    assert {label for (label,) in collect_tuples(clusters_df, "cluster_no")} == set(
        range(1, n_styles + 1)
    )
