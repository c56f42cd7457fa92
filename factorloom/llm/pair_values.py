"""Join wide values onto both endpoints of each pair, tolerating skewed node degrees.

Joining on one endpoint and then the other carries the first value through the second shuffle and
requires salting twice. Instead, each pair is assigned to its higher-degree endpoint, the hub, while
the rows are still narrow. Each value is then fetched in one join and shuffled directly to the hub
blocks that need it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from factorloom.operators.joins import LookupTable

PAIRS_PER_BLOCK = 64


def join_pair_values(pairs: DataFrame, values: DataFrame) -> DataFrame:
    """Add ``of_a`` and ``of_b``, the ``value`` of the ``node`` referenced by ``a`` and by ``b``.

    `values` must have one row for every node in `pairs`, and values may be null. Duplicate pairs
    and other columns are preserved, and empty input returns no rows. `pairs` is read several times.

    A hub's pairs are split into blocks, at most one per shuffle partition, and its value is sent
    once to each block. Out of ``m`` distinct pairs, at most ``sqrt(2 * m)`` share the same
    lower-degree endpoint, so the join has no hot keys (degree ordering: Chiba and Nishizeki, 1985).
    """
    n_partitions = int(pairs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    assigned_pairs = _assign_hub_blocks(pairs, n_partitions)
    hubs = assigned_pairs.selectExpr("hub", "block", "hub AS node").distinct()
    value_requests = LookupTable.of(
        assigned_pairs.unionByName(hubs, allowMissingColumns=True)
    )
    hub_first_window = (
        Window.partitionBy("hub", "block")
        .orderBy(F.col("pair").isNotNull())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        values.select("node", "value")
        .join(value_requests.join_side(), "node")
        # Pairs can be small but expensive to verify, so data size must not set the task count.
        .repartition(n_partitions, "hub", "block")
        .withColumn("of_hub", F.first("value").over(hub_first_window))
        .filter("pair IS NOT NULL")
        .selectExpr(
            "pair.*",
            "if(pair.a = hub, of_hub, value) AS of_a",
            "if(pair.a = hub, value, of_hub) AS of_b",
        )
    )


def _assign_hub_blocks(pairs: DataFrame, max_blocks: int) -> DataFrame:
    """Return each ``pair`` with its ``hub``, its ``block`` in that hub, and its other ``node``."""
    degrees = LookupTable.of(
        pairs.selectExpr("explode(array(a, b)) AS node").groupBy("node").count()
    )
    df = pairs.selectExpr("a", "b", "struct(*) AS pair")
    for endpoint, other_endpoint in ("ab", "ba"):
        df = degrees.renamed(endpoint, f"n_{endpoint}").attach_to(
            df, [endpoint], other_endpoint
        )
    n_blocks_sql = f"least(ceil(greatest(n_a, n_b) / {PAIRS_PER_BLOCK}), {max_blocks})"
    return df.selectExpr(
        "pair",
        "if(n_a >= n_b, a, b) AS hub",
        f"pmod(xxhash64(a, b), {n_blocks_sql}) AS block",
        "if(n_a >= n_b, b, a) AS node",
    )
