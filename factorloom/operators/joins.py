"""Skew-resistant joins for data where one sector, symbol or bucket has a large share of the rows."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from factorloom.session import materialize, write_with_metrics

BROADCAST_THRESHOLD_KEY = "spark.factorloom.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 32 * 2**20
BLOCK_ROWS = 128
ROWS_PER_SALT = 256


@dataclass(frozen=True)
class LookupTable:
    """A materialized table with no hot keys, whose estimated size determines the join strategy."""

    rows: DataFrame
    n_bytes: int

    @classmethod
    def of(
        cls, df: DataFrame, materializer: Callable[[DataFrame], DataFrame] = materialize
    ) -> LookupTable:
        """Compute `df` once using `materializer` and estimate its size in the same pass."""
        size_exprs = [
            _estimate_bytes_sql(f"`{field.name}`", field.dataType)
            for field in df.schema
        ]
        rows, metrics = write_with_metrics(
            df, materializer, n_bytes=f"sum({' + '.join(size_exprs)})"
        )
        return cls(rows, metrics["n_bytes"] or 0)

    def is_empty(self) -> bool:
        return self.n_bytes == 0

    def is_small(self) -> bool:
        """Return whether the table is within the session's broadcast threshold."""
        threshold = self.rows.sparkSession.conf.get(
            BROADCAST_THRESHOLD_KEY, str(DEFAULT_BROADCAST_BYTES)
        )
        return self.n_bytes <= int(threshold)

    def renamed(self, *names: str) -> LookupTable:
        return LookupTable(self.rows.toDF(*names), self.n_bytes)

    def join_side(self) -> DataFrame:
        """Return the table for a join with no hot keys, adding a broadcast hint if it is small."""
        return F.broadcast(self.rows) if self.is_small() else self.rows

    def attach_to(
        self, facts: DataFrame, keys: Sequence[str], spread_by: str, how: str = "inner"
    ) -> DataFrame:
        """Inner or left join `facts`, which may have hot keys, with this table.

        A small table is broadcast. Otherwise `facts` is salted by the `spread_by` column, and each
        lookup row is replicated only for the salts that occur with its key.
        """
        if self.is_small():
            return facts.join(F.broadcast(self.rows), list(keys), how)
        n_salts = int(facts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        salt_col = unique_column_name("_salt", facts, self.rows)
        salted = facts.withColumn(
            salt_col, F.pmod(F.xxhash64(spread_by), F.lit(n_salts))
        )
        replicated = (
            salted.select(*keys, salt_col).distinct().join(self.rows, list(keys))
        )
        return salted.join(replicated, [*keys, salt_col], how).drop(salt_col)


def unique_column_name(name: str, *dfs: DataFrame) -> str:
    """Return a temporary column name, based on lower-case `name`, that is unused in all of `dfs`."""
    existing_names = {column.lower() for df in dfs for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def block_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    spread_by: tuple[str, str],
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Perform a many-to-many inner join where either side may have hot keys.

    Each side of a hot key is hashed into blocks by its `spread_by` column, and each left/right pair
    of blocks gets its own join key, so all matches are preserved. Both sides are read twice.
    """
    tagged_keys = left.select(*keys, F.lit(True).alias("_is_left")).unionByName(
        right.select(*keys, F.lit(False).alias("_is_left"))
    )
    hot_keys = LookupTable.of(
        tagged_keys.groupBy(*keys)
        .agg(
            F.expr(f"ceil(count_if(_is_left) / {block_rows}) AS _left_blocks"),
            F.expr(f"ceil(count_if(NOT _is_left) / {block_rows}) AS _right_blocks"),
        )
        .filter("_left_blocks * _right_blocks > 1")
    )
    if hot_keys.is_empty():
        return left.join(right.hint("merge"), list(keys))

    def with_block_ids(
        df: DataFrame, hash_col: str, side: str, other_side: str
    ) -> DataFrame:
        return hot_keys.attach_to(df, keys, hash_col, "left").select(
            *df.columns,
            F.expr(
                f"pmod(xxhash64({hash_col}), coalesce(_{side}_blocks, 1)) AS _{side}"
            ),
            F.expr(
                f"explode(sequence(0, coalesce(_{other_side}_blocks, 1) - 1)) AS _{other_side}"
            ),
        )

    left_blocks = with_block_ids(left, spread_by[0], "left", "right")
    right_blocks = with_block_ids(right, spread_by[1], "right", "left").hint("merge")
    return left_blocks.join(right_blocks, [*keys, "_left", "_right"]).drop(
        "_left", "_right"
    )


def salted_join(
    facts: DataFrame,
    wide_df: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    n_partitions: int,
) -> DataFrame:
    """Inner join `facts`, which may have hot keys, with rows that are expensive to replicate.

    Only hot keys are salted, by hashing `spread_by`, and only their `wide_df` rows are replicated.
    The result has `n_partitions` partitions, hashed on the keys and the salt column ``lane``.
    `facts` is read several times.
    """
    n_salts = F.expr(f"ceil(count(*) / {ROWS_PER_SALT}) AS _n_lanes")
    hot_keys = LookupTable.of(facts.groupBy(*keys).agg(n_salts).filter("_n_lanes > 1"))
    salted = hot_keys.attach_to(facts, keys, spread_by, "left").select(
        *facts.columns,
        F.expr(f"pmod(xxhash64({spread_by}), coalesce(_n_lanes, 1)) AS lane"),
    )
    replicated = wide_df.join(hot_keys.join_side(), list(keys), "left").select(
        *wide_df.columns,
        F.expr("explode(sequence(0L, coalesce(_n_lanes, 1) - 1)) AS lane"),
    )
    join_keys = [*keys, "lane"]
    left, right = (
        df.repartition(n_partitions, *join_keys) for df in (salted, replicated)
    )
    return left.join(right.hint("merge"), join_keys)


def with_group_aggregates(
    df: DataFrame, by: Sequence[str], spread_by: str, **aggregates: str
) -> DataFrame:
    """Add per-group or global SQL aggregates to every row without moving a group to one partition.

    This is a scalable alternative to an aggregate over an unbounded window. `df` is read twice.
    """
    summary = df.groupBy(*by).agg(
        *[F.expr(sql).alias(name) for name, sql in aggregates.items()]
    )
    if by:
        return LookupTable.of(summary).attach_to(df, by, spread_by)
    (totals,) = summary.collect()
    return df.withColumns(
        {name: F.lit(totals[name]).cast(dtype) for name, dtype in summary.dtypes}
    )


def _estimate_bytes_sql(expr: str, data_type: DataType) -> str:
    if isinstance(data_type, StringType | BinaryType):
        return f"16L + coalesce(octet_length({expr}), 0)"
    if isinstance(data_type, MapType):
        keys_size = _estimate_bytes_sql(
            f"map_keys({expr})", ArrayType(data_type.keyType)
        )
        return f"{keys_size} + {_estimate_bytes_sql(f'map_values({expr})', ArrayType(data_type.valueType))}"
    if isinstance(data_type, StructType):
        return " + ".join(
            _estimate_bytes_sql(f"{expr}.`{field.name}`", field.dataType)
            for field in data_type
        )
    if not isinstance(data_type, ArrayType):
        return "8L"
    element_size = _estimate_bytes_sql("item", data_type.elementType)
    if "item" in element_size:
        return f"16L + coalesce(aggregate({expr}, 0L, (total, item) -> total + {element_size}), 0)"
    return f"16L + coalesce(array_size({expr}), 0) * ({element_size})"
