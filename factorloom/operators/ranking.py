"""Deduplication, exact ranks, running aggregates and top-k for groups of any size.

A window would sort a whole group in one task. Here a group is either pre-aggregated before the
shuffle or range-partitioned, so that the group-wide window sees one summary row per partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from factorloom.operators.joins import LookupTable
from factorloom.session import materialize

SortOrder = Sequence[str | Column]

_RANGE_KEY = ["_group", "_slice"]


def deduplicate_by_max(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Keep the greatest row per key by the `order` columns, pre-aggregating before the shuffle."""
    other_cols = [name for name in df.columns if name not in (*keys, *order)]
    max_rows = df.groupBy(*keys).agg(
        F.max(F.struct(*order, *other_cols)).alias("_winner")
    )
    return max_rows.selectExpr(
        *[n if n in keys else f"_winner.{n}" for n in df.columns]
    )


def with_exact_rank(df: DataFrame, by: Sequence[str], order: SortOrder) -> DataFrame:
    """Add ``group_size`` and a 1-based ``rank`` within each group, given a total `order`."""
    partitioned = _sort_into_ranges(df, by, order)
    offsets = (
        partitioned.groupBy(_RANGE_KEY)
        .agg(F.expr("count(*) AS n"), F.expr("min(_serial) AS first"))
        .selectExpr(
            *_RANGE_KEY,
            "sum(n) OVER (PARTITION BY _group ORDER BY _slice) - n - first + 1 AS _offset",
            "sum(n) OVER (PARTITION BY _group) AS group_size",
        )
    )
    ranked = partitioned.join(LookupTable.of(offsets).join_side(), _RANGE_KEY)
    return ranked.selectExpr(*df.columns, "_serial + _offset AS rank", "group_size")


def with_running_total(
    df: DataFrame, by: Sequence[str], order: SortOrder, value_col: str
) -> DataFrame:
    """Add ``total``: the group's running sum of a non-null `value_col`, given a total `order`."""
    partitioned = _sort_into_ranges(df, by, order)
    offsets = (
        partitioned.groupBy(_RANGE_KEY)
        .agg(F.sum(value_col).alias("own"))
        .selectExpr(
            *_RANGE_KEY,
            "sum(own) OVER (PARTITION BY _group ORDER BY _slice) - own AS _before",
        )
    )
    running_window = Window.partitionBy(_RANGE_KEY).orderBy("_serial")
    return partitioned.join(LookupTable.of(offsets).join_side(), _RANGE_KEY).select(
        *df.columns,
        (F.col("_before") + F.sum(value_col).over(running_window)).alias("total"),
    )


def with_running_extreme(
    df: DataFrame,
    by: Sequence[str],
    order: SortOrder,
    value_col: str,
    *,
    greatest: bool,
) -> DataFrame:
    """Add ``extreme``: the group's running max or min of non-null `value_col` values in `order`."""
    agg_fn, combine_fn = (F.max, F.greatest) if greatest else (F.min, F.least)
    partitioned = _sort_into_ranges(df, by, order)
    group_window = Window.partitionBy("_group").orderBy("_slice")
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    prior_extremes = (
        partitioned.groupBy(_RANGE_KEY)
        .agg(agg_fn(value_col).alias("_own"))
        .select(*_RANGE_KEY, agg_fn("_own").over(preceding_window).alias("_carried"))
        .dropna(subset="_carried")
    )
    running_window = Window.partitionBy(_RANGE_KEY).orderBy("_serial")
    return partitioned.join(prior_extremes, _RANGE_KEY, "left").select(
        *df.columns,
        combine_fn("_carried", agg_fn(value_col).over(running_window)).alias("extreme"),
    )


def top_k(df: DataFrame, k: int, order: SortOrder, by: Sequence[str] = ()) -> DataFrame:
    """Return the first `k` rows per group, or overall, numbered from 1 in ``pick_no``.

    Below its window group limit threshold, Spark limits each task's output to `k` rows per group
    before the shuffle. Larger values of `k` fall back to exact ranks.
    """
    group_limit_threshold = int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )
    if k >= group_limit_threshold:
        ranked = with_exact_rank(df, by, order)
    else:
        candidates = df if by else df.orderBy(*order).limit(k)
        rank_window = Window.partitionBy(*by).orderBy(*order)
        ranked = candidates.withColumn("rank", F.row_number().over(rank_window))
    return ranked.filter(f"rank <= {k}").selectExpr("int(rank) AS pick_no", *df.columns)


def _sort_into_ranges(df: DataFrame, by: Sequence[str], order: SortOrder) -> DataFrame:
    """Sort into numbered range partitions, with consecutive ``_serial`` values within each.

    The range bounds come from a sample, so the result is materialized to keep repeated reads
    consistent.
    """
    sorted_df = df.repartitionByRange(*by, *order).sortWithinPartitions(*by, *order)
    return materialize(
        sorted_df.selectExpr(
            "*",
            f"struct({', '.join(by) or 'true'}) AS _group",
            "spark_partition_id() AS _slice",
            "monotonically_increasing_id() AS _serial",
        )
    )
