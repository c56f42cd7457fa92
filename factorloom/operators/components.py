"""Connected components of a graph of symbols."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorloom.operators.joins import LookupTable
from factorloom.session import delete_spooled, spool


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``symbol`` in `edges` with its ``component``, identified by one member symbol.

    Each iteration merges every node into the node with the lowest hash in its neighborhood and
    drops the resulting self-loops. Rehashing on each iteration eliminates a constant fraction of
    the nodes, so a path takes a logarithmic number of iterations and a clique takes one
    (randomised contraction: Bögeholz, Brand and Todor, 2020).
    """
    edges = spool(edges.select("symbol_a", "symbol_b"))
    labels = None
    for iteration in count():
        endpoints = edges.selectExpr(
            "explode(array(symbol_a, symbol_b)) AS node",
            f"least({_hash_priority_sql('symbol_a', iteration)}, {_hash_priority_sql('symbol_b', iteration)}) AS leader",
        )
        merge_targets = LookupTable.of(
            endpoints.groupBy("node").agg(F.expr("min(leader).node AS target"))
        )
        stale_dfs = [edges, labels] if iteration > 1 else [edges]
        if labels is None:
            labels = merge_targets.rows.toDF("symbol", "component")
        else:
            labels = spool(
                _relabel_nodes(labels, merge_targets, "component", spread_by="symbol")
            )
        edges = edges.withColumn("link_id", F.xxhash64("symbol_a", "symbol_b"))
        for endpoint_col in ("symbol_a", "symbol_b"):
            edges = _relabel_nodes(
                edges, merge_targets, endpoint_col, spread_by="link_id"
            )
        edges = spool(edges.filter("symbol_a != symbol_b").drop("link_id").distinct())
        delete_spooled(*stale_dfs)
        if edges.isEmpty():
            break
    return labels


def _hash_priority_sql(node_col: str, iteration: int) -> str:
    return f"struct(xxhash64({node_col}, {iteration}) AS priority, {node_col} AS node)"


def _relabel_nodes(
    df: DataFrame, merge_targets: LookupTable, column: str, spread_by: str
) -> DataFrame:
    """Replace each node in `column` with the node it was merged into."""
    joined = merge_targets.renamed(column, "target").attach_to(
        df, [column], spread_by, "left"
    )
    return joined.withColumn(column, F.coalesce("target", column)).select(*df.columns)
