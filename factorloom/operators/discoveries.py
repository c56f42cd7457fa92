"""Multiple hypothesis testing of alphas with false discovery rate (FDR) control."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorloom.functions.kernels import student_t_tails
from factorloom.functions.numeric import t_value
from factorloom.operators.ranking import with_exact_rank, with_running_extreme
from factorloom.operators.regression import THREE_FACTOR_MODEL
from factorloom.session import materialize


def find_significant_alphas(estimates: DataFrame, max_fdr: float = 0.05) -> DataFrame:
    """Return each ``alpha`` with its t-value, p-value, q-value and ``verdict``.

    `estimates` must also contain each symbol's ``alpha_error`` and ``n_obs``. Among stocks labeled
    as outperforming or underperforming, the expected share of false positives is at most `max_fdr`.
    """

    @F.arrow_udf("double")
    def two_sided_p_value(t_values: pa.Array, dof: pa.Array) -> pa.Array:
        is_valid = t_values.is_valid().to_numpy(zero_copy_only=False)
        p_values = student_t_tails(
            t_values.fill_null(0).to_numpy(), dof.to_numpy().clip(min=1)
        )
        return pa.array(p_values, mask=~is_valid)

    with_t_values = estimates.withColumn(
        "t_value", t_value(F.col("alpha"), F.col("alpha_error"))
    )
    p_value = two_sided_p_value(
        "t_value", F.col("n_obs") - len(THREE_FACTOR_MODEL.coefficients)
    )
    tests = materialize(
        with_t_values.select("symbol", "alpha", "t_value", p_value.alias("p_value"))
    )
    is_significant = F.col("q_value") <= max_fdr
    verdict = (
        F.when(is_significant & (F.col("alpha") > 0), "outperforms")
        .when(is_significant & (F.col("alpha") < 0), "underperforms")
        .otherwise("unproven")
    )
    return with_q_values(tests, "symbol").withColumn("verdict", verdict)


def with_q_values(tests: DataFrame, key: str) -> DataFrame:
    """Add ``q_value``, the minimum false discovery rate at which each ``p_value`` is significant.

    Uses the Benjamini-Hochberg (1995) procedure. Both passes are range-partitioned, so no single
    task processes all tests. Null p-values do not count as tests. `tests` is read twice.
    """
    ranked = with_exact_rank(tests.filter("p_value IS NOT NULL"), [], ["p_value", key])
    scaled = ranked.withColumn("rate", F.expr("p_value * (group_size / rank)"))
    running_min = with_running_extreme(
        scaled, [], [F.desc("rank")], "rate", greatest=False
    )
    adjusted = running_min.select(*tests.columns, F.col("extreme").alias("q_value"))
    return adjusted.unionByName(
        tests.filter("p_value IS NULL"), allowMissingColumns=True
    )
