"""Exact nearest neighbors in the space of the three factor exposures.

Any k other stocks give an upper bound on the distance to the k nearest, and stocks adjacent on a
space-filling curve give a tight bound. Each stock then searches a grid whose cells are about as
wide as its own bound. Dense regions get fine cells and outliers coarse ones, so the work grows
linearly with the number of stocks and no neighbor is missed.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorloom.operators.joins import LookupTable, block_join, with_group_aggregates
from factorloom.operators.ranking import with_exact_rank, top_k
from factorloom.operators.regression import BETAS
from factorloom.session import collect_distinct_values, materialize, spool

# Width of the finest grid cell; stocks in the same cell are treated as equidistant.
RESOLUTION = 1e-10
CURVE_STRETCH = 4096

# A cell with more reference points than this is split into subcells.
POINTS_PER_CELL = 128
SPLITS_PER_AXIS = 6

_GRID_BITS = 62
_WORD_BITS = 21
_AXES = ("x", "y", "z")


def nearest_neighbors(stocks: DataFrame, k: int = 5) -> DataFrame:
    """Return the `k` nearest other stocks per ``symbol``, by Euclidean distance of the betas."""
    points = materialize(
        stocks.select("symbol", *BETAS).toDF("symbol", *_AXES)
    ).dropna()
    # However many stocks share a location, k + 1 of them are enough to answer any query.
    quantized = points.withColumn(
        "spot", F.expr(f"struct({', '.join(map(_grid_index_sql, _AXES))})")
    )
    ref_points = materialize(
        top_k(quantized, k + 1, ["symbol"], by=["spot"]).select(*points.columns)
    )
    within_radius = (
        generate_candidate_pairs(
            materialize(_with_search_radius(points, k)), ref_points, k
        )
        .withColumn("distance", F.expr(_distance_sql("other_")))
        .filter("distance <= radius AND symbol != neighbor")
        .select("symbol", "neighbor", "distance")
    )
    nearest = top_k(within_radius, k, ["distance", "neighbor"], by=["symbol"])
    return nearest.selectExpr(
        "symbol", "pick_no AS neighbor_no", "neighbor", "distance"
    )


def generate_candidate_pairs(
    query_points: DataFrame, ref_points: DataFrame, k: int
) -> DataFrame:
    """Pair each query point with the reference points that may be among its `k` nearest.

    Reference points are kept only in cells that are probed. Dense cells are split recursively, and
    a query probes only the subcells within its radius. An outlier is therefore compared with the
    nearest edge of the market rather than with every stock.
    """
    probes, ref_cells = _assign_grid_cells(query_points, ref_points)
    extents = {
        f"{agg}_{a}": f"{agg}(other_{a})" for agg in ("min", "max") for a in _AXES
    }
    width = f"greatest({', '.join(f'max_{axis} - min_{axis}' for axis in _AXES)})"
    subcell_sql = ", ".join(
        f"floor((other_{a} - min_{a}) / {width} * {SPLITS_PER_AXIS})" for a in _AXES
    )
    is_dense = F.col("n_sites") > max(POINTS_PER_CELL, k + 1)
    pair_dfs = []
    while True:
        probed_cells = LookupTable.of(probes.select("cell").distinct())
        matched = materialize(probed_cells.attach_to(ref_cells, ["cell"], "neighbor"))
        with_stats = with_group_aggregates(
            matched, ["cell"], "neighbor", n_sites="count(*)", **extents
        )
        sparse = with_stats.filter(~is_dense).select(*matched.columns)
        pair_dfs.append(block_join(probes, sparse, ["cell"], ("symbol", "neighbor")))

        with_subcell = with_stats.withColumn(
            "part", F.expr(f"xxhash64(cell, {subcell_sql})")
        )
        dense = with_subcell.filter(is_dense).select(*matched.columns, "part")
        extent_aggs = [F.expr(f"{sql} AS {name}") for name, sql in extents.items()]
        subcells = materialize(
            dense.groupBy("cell", "part").agg(F.expr("count(*) n"), *extent_aggs)
        )
        if subcells.isEmpty():
            return reduce(DataFrame.unionByName, pair_dfs)
        probes = spool(_assign_probes_to_subcells(probes, subcells, k))
        ref_cells = spool(dense.withColumn("cell", F.col("part")).drop("part"))


def _assign_grid_cells(
    query_points: DataFrame, ref_points: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Assign queries to every ``cell`` in their radius, and reference points to one per level."""
    probes = query_points
    for axis in _AXES:
        low, high = (
            f"shiftright({_grid_index_sql(f'{axis} {sign} radius')}, level)"
            for sign in "-+"
        )
        probes = probes.selectExpr(
            "*", f"explode(sequence({low}, {high})) AS cell_{axis}"
        )
    probe_cell_sql = (
        f"xxhash64(level, {', '.join(f'cell_{axis}' for axis in _AXES)}) AS cell"
    )
    ref_cell_sql = f"xxhash64(level, {', '.join(f'shiftright({_grid_index_sql(a)}, level)' for a in _AXES)}) AS cell"
    levels = F.lit(collect_distinct_values(query_points.select("level"))).cast(
        "array<int>"
    )
    ref_cells = ref_points.withColumn("level", F.explode(levels)).selectExpr(
        ref_cell_sql,
        "symbol AS neighbor",
        *[f"{axis} AS other_{axis}" for axis in _AXES],
    )
    return probes.selectExpr(probe_cell_sql, "symbol", *_AXES, "radius"), ref_cells


def _assign_probes_to_subcells(
    probes: DataFrame, subcells: DataFrame, k: int
) -> DataFrame:
    """Assign probes to subcells in range. A subcell with over `k` points may shrink the radius."""
    min_distance = _euclidean_norm_sql(
        f"greatest(min_{a} - {a}, {a} - max_{a}, 0)" for a in _AXES
    )
    max_distance = _euclidean_norm_sql(
        f"greatest({a} - min_{a}, max_{a} - {a})" for a in _AXES
    )
    radius_bound = (
        f"min(if(n > {k}, {max_distance}, NULL)) OVER (PARTITION BY symbol) * 1.000001D"
    )
    return (
        block_join(probes, subcells, ["cell"], ("symbol", "part"))
        .withColumns(
            {"radius": F.expr(f"least(radius, {radius_bound})"), "cell": F.col("part")}
        )
        .filter(f"{min_distance} <= radius")
        .select(*probes.columns)
    )


def _with_search_radius(points: DataFrame, k: int) -> DataFrame:
    """Add a ``radius`` covering `k` other points, and the grid ``level`` with cells that wide."""
    segment_size = max(CURVE_STRETCH, k + 1)
    # The last curve segment takes the remainder, so that none is too short for k other points.
    segment_id = f"least((rank - 1) DIV {segment_size}, greatest(group_size DIV {segment_size} - 1, 0))"
    window_frame = f"ROWS BETWEEN {2 * k} PRECEDING AND {2 * k} FOLLOWING"
    nearby = f"collect_list(struct(x, y, z)) OVER (PARTITION BY {segment_id} ORDER BY rank {window_frame})"
    distances = f"sort_array(transform(nearby, other -> {_distance_sql('other.')}))"
    level = f"least(ceil(log2(greatest(radius / {RESOLUTION}, 1))), {_GRID_BITS})"
    z_order_cols = {f"curve_{i}": F.expr(word) for i, word in enumerate(_z_order_sql())}
    return (
        with_exact_rank(points.withColumns(z_order_cols), [], [*z_order_cols, "symbol"])
        .selectExpr("*", f"{nearby} AS nearby")
        .selectExpr(
            "*", f"array_max(slice({distances}, 1, {k + 1})) * 1.000001D AS radius"
        )
        .selectExpr(*points.columns, "radius", f"int({level}) AS level")
    )


def _grid_index_sql(coordinate: str) -> str:
    """Return SQL for a coordinate's non-negative index on the finest grid, clamped to its range."""
    offset = 2 ** (_GRID_BITS - 1)
    cell = f"floor(({coordinate}) / {RESOLUTION})"
    return f"(greatest(least({cell}, {offset - 1}L), -{offset}L) + {offset}L)"


def _z_order_sql() -> list[str]:
    """Return SQL for the Z-order key of a point as three words, the most significant first.

    Parsing binary digits as octal spreads them three bits apart, which interleaves the axes.
    """

    def spread_bits(axis: str, shift: int) -> str:
        word = f"shiftright({_grid_index_sql(axis)}, {shift}) & {2**_WORD_BITS - 1}"
        return f"shiftleft(bigint(conv(bin({word}), 8, 10)), {_AXES.index(axis)})"

    shifts = (2 * _WORD_BITS, _WORD_BITS, 0)
    return [" | ".join(spread_bits(axis, shift) for axis in _AXES) for shift in shifts]


def _distance_sql(prefix: str) -> str:
    return _euclidean_norm_sql(f"{axis} - {prefix}{axis}" for axis in _AXES)


def _euclidean_norm_sql(components: Iterable[str]) -> str:
    return f"sqrt({' + '.join(f'({component}) * ({component})' for component in components)})"
