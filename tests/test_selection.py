import random

import numpy as np
import pytest

from factorloom import SelectionConfig
from factorloom.operators import scoring
from tests.helpers import NAN, make_df, collect_tuples

DEFAULT_CONFIG = SelectionConfig()


def make_fits_df(spark, points):
    rows = [("stock", f"S{i:03d}", *point) for i, point in enumerate(points)]
    return make_df(
        spark, "kind string, symbol string, alpha double, rsquared double", rows
    )


@pytest.mark.parametrize(("n_zeros", "distances"), [(36, {0.16, 5.92}), (37, {0.16})])
def test_alpha_outliers_are_dropped_at_six_standard_deviations(
    spark, n_zeros, distances
):
    scored_df = scoring.score(
        make_fits_df(spark, [(1, 0.5)] + [(0, 0.5)] * n_zeros), DEFAULT_CONFIG
    )
    assert {
        distance for (distance,) in collect_tuples(scored_df, "std_from_mean")
    } == distances


def test_objective_is_weighted_distance_to_max_alpha_and_rsquared(spark):
    fits_df = make_fits_df(spark, [(0.002, 0.4), (0.01, 0.9), (0, None), (None, None)])
    objectives = [
        row[1]
        for row in collect_tuples(
            scoring.score(fits_df, DEFAULT_CONFIG), "symbol", "objective"
        )
    ]
    assert objectives == [pytest.approx(2.639488e-4), 0, None, None]


@pytest.mark.parametrize(("after_outliers", "objective"), [(False, 0.9992), (True, 0)])
def test_config_controls_whether_maxima_include_outliers(
    spark, after_outliers, objective
):
    config = SelectionConfig(maxima_after_outliers=after_outliers)
    scored_df = scoring.score(make_fits_df(spark, [(1, 0.5)] + [(0, 0.5)] * 50), config)
    assert collect_tuples(scored_df, "objective") == [pytest.approx((objective,))] * 50


def test_identical_alphas_have_null_z_score_and_are_kept(spark):
    scored_df = scoring.score(
        make_fits_df(spark, [(0.1, 0.5)] * 50).repartition(7), DEFAULT_CONFIG
    )
    assert collect_tuples(scored_df, "std_from_mean") == [(None,)] * 50


def test_iterative_sigma_clip_matches_numpy_reference(spark):
    alphas = np.array([1e4, -1e2, 1, *np.random.default_rng(0).normal(0, 0.001, 97)])
    removed_in = np.zeros(100, int)
    z_scores = np.zeros(100)
    for iteration in range(1, 5):
        remaining = alphas[removed_in == 0]
        z_scores[removed_in == 0] = np.round(
            np.abs(remaining - remaining.mean()) / remaining.std(ddof=1), 2
        )
        removed_in[(removed_in == 0) & (z_scores >= 6)] = iteration
    assert list(removed_in[:4]) == [1, 2, 3, 0]
    fits_df = make_fits_df(spark, [*((alpha, None) for alpha in alphas), (None, None)])
    clipped = collect_tuples(
        scoring.iterative_sigma_clip(fits_df, 6),
        "symbol",
        "removed_in",
        "std_from_mean",
    )
    assert [row[1:] for row in clipped] == [
        (n or None, z) for n, z in zip(removed_in, z_scores)
    ]


def test_pareto_frontier_matches_brute_force(spark, many_partitions):
    rng = random.Random(2)
    points = [(a, 30 - a - rng.randrange(6)) for a in rng.choices(range(30), k=150)]

    def is_dominated(alpha, rsquared):
        return any(
            a >= alpha and r >= rsquared and (a, r) != (alpha, rsquared)
            for a, r in points
        )

    fits_df = make_fits_df(spark, [*points, (99, None)]).selectExpr(
        "*", "alpha * rsquared AS objective"
    )
    expected = [
        (f"S{i:03d}",) for i, point in enumerate(points) if not is_dominated(*point)
    ]
    assert collect_tuples(scoring.pareto_frontier(fits_df), "symbol") == expected


@pytest.mark.parametrize("wrong", [{"amount": NAN}, {"n_picks": 0}, {"fit_weight": 2}])
def test_invalid_config_is_rejected(wrong):
    with pytest.raises(ValueError, match=next(iter(wrong))):
        SelectionConfig(**wrong)
