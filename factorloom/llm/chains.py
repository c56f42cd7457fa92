"""Traverse chains of any length in a logarithmic number of self-joins using pointer jumping."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorloom.llm.frames import settle
from factorloom.operators.joins import LookupTable


@dataclass(frozen=True)
class Chains:
    """A directed graph in which each node has at most one outgoing edge.

    Attributes:
        jumps: Table ``k`` maps each ``node`` to the ``target`` that is ``2**k`` steps ahead.
        totals: The ``length`` in nodes and the total ``weight`` of the chain from each ``node``
            to its end. Nodes whose chain reaches a cycle are omitted.
    """

    jumps: list[DataFrame]
    totals: DataFrame

    @classmethod
    def of(cls, edges: DataFrame) -> Chains:
        """Build the chains from one row per ``node`` with its ``target`` and ``weight``.

        A chain ends at a target that is null or not a known node. Nodes may share a target.
        """
        state = LookupTable.of(
            edges.selectExpr("node", "target", "weight", "1L AS length"), settle
        )
        jumps, prev_n_active = [], None
        while True:
            active = state.rows.filter("target IS NOT NULL")
            finished = state.rows.filter("target IS NULL")
            n_active = active.count()
            # At least one chain finishes in each iteration, unless only cycles remain.
            if n_active in (0, prev_n_active):
                return cls(jumps, finished.drop("target"))
            jumps.append(active.select("node", "target"))
            successors = state.renamed(
                "target", "next_target", "more_weight", "more_length"
            )
            doubled = successors.attach_to(
                active, ["target"], "node", "left"
            ).selectExpr(
                "node",
                "next_target AS target",
                "weight + coalesce(more_weight, 0) AS weight",
                "length + coalesce(more_length, 0) AS length",
            )
            state = LookupTable.of(finished.unionByName(doubled), settle)
            prev_n_active = n_active

    def walk(self, start_nodes: DataFrame) -> DataFrame:
        """Expand each row to one row per ``node`` on its chain, with the distance in ``steps``.

        A final target that is not a known node is included. The longest jumps are applied first,
        so the result only reaches its full size in the last join.
        """
        passthrough_cols = [name for name in start_nodes.columns if name != "node"]
        visited = start_nodes.withColumn("steps", F.expr("0L"))
        for level, jump in reversed(list(enumerate(self.jumps))):
            node_sql = "struct(node, steps)"
            target_sql = f"struct(target AS node, steps + {2**level} AS steps)"
            visited = visited.join(jump, "node", "left").selectExpr(
                *passthrough_cols,
                f"inline(if(target IS NULL, array({node_sql}), array({node_sql}, {target_sql})))",
            )
        return visited
