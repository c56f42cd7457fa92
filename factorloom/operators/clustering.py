"""Cluster stocks into investment styles using k-means on the three factor exposures."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from factorloom.functions.numeric import double_sql
from factorloom.operators.ranking import with_exact_rank
from factorloom.operators.regression import BETAS
from factorloom.session import materialize

N_STYLES = 2 ** len(BETAS)
MAX_ITERATIONS = 1000

Centroids = dict[int, Sequence[float]]


def cluster_by_exposure(stocks: DataFrame, tolerance: float = 0.008) -> DataFrame:
    """Return each stock's ``cluster_no``, its cluster's centroid and its ``distance`` to it.

    Lloyd's algorithm is initialized with the eight styles defined by high or low exposure to each
    factor, and can only improve on them. The initialization is deterministic, so results do not
    depend on partitioning. Each iteration is one aggregation with a row per cluster. The algorithm
    converges when the fraction of stocks that would be reassigned is at most `tolerance`.
    """
    points = materialize(stocks.select("symbol", *BETAS)).dropna()
    assignment = _median_split_sql(points)
    centroids = _extract_centroids(_summarize_clusters(points, assignment, assignment))
    for _ in range(MAX_ITERATIONS):
        reseeded = _reseed_empty_cluster(points, centroids)
        next_assignment = _nearest_centroid_sql({**centroids, **reseeded})
        clusters = _summarize_clusters(points, next_assignment, assignment)
        n_moved = sum(c.n_moved for c in clusters)
        n_stocks = sum(c.n_stocks for c in clusters)
        if not reseeded and n_moved <= tolerance * n_stocks:
            return _with_cluster_details(
                points.selectExpr("*", f"{assignment} AS label"), centroids
            )
        assignment = next_assignment
        centroids = _extract_centroids(clusters)
    raise ArithmeticError(f"the clusters did not settle in {MAX_ITERATIONS} steps")


def _median_split_sql(points: DataFrame) -> str:
    """Return SQL for a bitmask label (0 to 7) of which betas exceed their medians."""
    exposures = points.unpivot("symbol", list(BETAS), "beta", "value")
    ranked = with_exact_rank(exposures, ["beta"], ["value", "symbol"])
    medians = dict(
        ranked.filter("rank = (group_size + 1) DIV 2").select("beta", "value").collect()
    )
    return " + ".join(
        f"if({beta} > {double_sql(medians.get(beta, 0))}, {2**bit}, 0)"
        for bit, beta in enumerate(BETAS)
    )


def _summarize_clusters(
    points: DataFrame, assignment: str, previous_assignment: str
) -> list[Row]:
    """Collect each cluster's size, centroid and number of newly assigned stocks."""
    labelled = points.selectExpr(
        "*", f"{assignment} AS label", f"{previous_assignment} AS previous"
    )
    # Clamp to [min, max] so that rounding error cannot shift the mean of identical points.
    means = [
        f"least(greatest(avg({beta}), min({beta})), max({beta}))" for beta in BETAS
    ]
    clusters = labelled.groupBy("label").agg(
        F.expr("count(*) AS n_stocks"),
        F.expr("count_if(label != previous) AS n_moved"),
        F.expr(f"array({', '.join(means)}) AS center"),
    )
    return clusters.collect()


def _extract_centroids(clusters: list[Row]) -> Centroids:
    return {cluster.label: cluster.center for cluster in clusters}


def _reseed_empty_cluster(points: DataFrame, centroids: Centroids) -> Centroids:
    """Reseed one empty cluster with the point farthest from its nearest centroid.

    Returns an empty dict if no cluster is empty or every point coincides with a centroid.
    """
    unused_labels = [label for label in range(N_STYLES) if label not in centroids]
    if not unused_labels:
        return {}
    distances = points.selectExpr(
        "*", f"array_min({_squared_distances_sql(centroids)}) AS gap"
    )
    farthest = (
        distances.filter("gap > 0")
        .orderBy(F.desc("gap"), "symbol")
        .select(*BETAS)
        .first()
    )
    return {unused_labels[0]: tuple(farthest)} if farthest else {}


def _with_cluster_details(labelled: DataFrame, centroids: Centroids) -> DataFrame:
    """Number clusters by their minimum symbol, and add each stock's centroid and distance."""
    min_symbols = (
        labelled.groupBy("label").agg(F.min("symbol").alias("symbol")).collect()
    )
    sorted_labels = [
        str(row.label) for row in sorted(min_symbols, key=lambda row: row.symbol)
    ]
    with_centroid = labelled.selectExpr("*", f"{_table(centroids)}[label] AS center")
    return with_centroid.selectExpr(
        "symbol",
        f"int(array_position(array({', '.join(sorted_labels)}), label)) AS cluster_no",
        *[
            f"center[{i}] AS {beta.replace('beta', 'center')}"
            for i, beta in enumerate(BETAS)
        ],
        f"sqrt({_squared_distance_sql('center')}) AS distance",
    )


def _nearest_centroid_sql(centroids: Centroids) -> str:
    distances = _squared_distances_sql(centroids)
    return f"int(array_position({distances}, array_min({distances})) - 1)"


def _squared_distances_sql(centroids: Centroids) -> str:
    """Return SQL for an array of squared distances to each centroid, null for unused labels."""
    return (
        f"transform({_table(centroids)}, center -> {_squared_distance_sql('center')})"
    )


def _squared_distance_sql(centroid: str) -> str:
    return " + ".join(
        f"pow({beta} - {centroid}[{i}], 2)" for i, beta in enumerate(BETAS)
    )


def _table(centroids: Centroids) -> str:
    """Return SQL for the centroids as one constant array, so iterations reuse generated code."""
    rows = [
        (
            f"array({', '.join(map(double_sql, centroids[label]))})"
            if label in centroids
            else "NULL"
        )
        for label in range(N_STYLES)
    ]
    return f"CAST(array({', '.join(rows)}) AS array<array<double>>)"
