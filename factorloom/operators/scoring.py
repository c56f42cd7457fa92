"""Score fitted series on alpha and R-squared, then rank, filter and summarize them."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from factorloom.config import SelectionConfig
from factorloom.functions.numeric import NOISE_TOLERANCE, round_half_even
from factorloom.operators.joins import with_group_aggregates
from factorloom.operators.quality import aggregate_with_totals
from factorloom.operators.ranking import with_running_extreme, top_k
from factorloom.operators.regression import BETAS
from factorloom.session import materialize

BASIS_POINTS = 10_000
SWEPT_FIT_WEIGHTS_BP = (0, 2, 8, 32, 128, 1000, 10_000)

# Merging partial variances adds floating-point error, so detect constant alphas with min and max.
_ALPHA_STATS_EXPRS = {
    "mean_alpha": "avg(alpha)",
    "std_alpha": "stddev_samp(alpha) * int(min(alpha) < max(alpha))",
}
_MAX_EXPRS = {"max_fit": "max(rsquared)", "max_alpha": "max(alpha)"}


def shortlist_order(*tie_breakers: str) -> list[Column]:
    """Return the sort order for shortlists: ascending objective, nulls last."""
    return [F.asc_nulls_last("objective"), *map(F.asc, tie_breakers)]


def summary_statistics(fits: DataFrame) -> DataFrame:
    """Return one row with the series count, alpha mean and stddev, and max R-squared and alpha."""
    agg_exprs = [
        f"{sql} AS {name}" for name, sql in (_ALPHA_STATS_EXPRS | _MAX_EXPRS).items()
    ]
    return fits.selectExpr("count(*) AS n_series", *agg_exprs)


def score(
    fits: DataFrame, config: SelectionConfig, by: Sequence[str] = ()
) -> DataFrame:
    """Drop alpha outliers in one pass and add ``std_from_mean`` and ``objective``.

    The objective is the weighted squared distance to the best R-squared (``max_fit``) and the best
    alpha (``max_alpha``); lower is better. `fits` is read more than once.
    """
    pre_filter_aggs = (
        _ALPHA_STATS_EXPRS
        if config.maxima_after_outliers
        else _ALPHA_STATS_EXPRS | _MAX_EXPRS
    )
    inliers = (
        with_group_aggregates(fits, by, "symbol", **pre_filter_aggs)
        .withColumn(
            "std_from_mean", _abs_z_score(F.col("mean_alpha"), F.col("std_alpha"))
        )
        .filter(F.coalesce(F.col("std_from_mean") < config.outlier_limit, F.lit(True)))
    )
    if config.maxima_after_outliers:
        inliers = with_group_aggregates(inliers, by, "symbol", **_MAX_EXPRS)
    return inliers.withColumn("objective", _objective(F.lit(config.fit_weight))).drop(
        *_ALPHA_STATS_EXPRS
    )


def sweep_fit_weights(
    scored: DataFrame,
    config: SelectionConfig,
    weights_bp: Sequence[int] = SWEPT_FIT_WEIGHTS_BP,
) -> DataFrame:
    """Return the shortlist for each fit weight, flagging series the configured weight selects."""
    default_bp = round(config.fit_weight * BASIS_POINTS)
    weights = F.lit(sorted({default_bp, *weights_bp}))
    rescored = scored.withColumn("fit_weight_bp", F.explode(weights)).select(
        "fit_weight_bp",
        "kind",
        "symbol",
        _objective(F.col("fit_weight_bp") / BASIS_POINTS).alias("objective"),
    )
    picks = top_k(
        rescored,
        config.n_picks,
        shortlist_order("symbol", "kind"),
        by=["fit_weight_bp"],
    )
    is_default = F.bool_or(F.col("fit_weight_bp") == default_bp)
    in_default = is_default.over(Window.partitionBy("kind", "symbol")).alias(
        "in_default"
    )
    return picks.select(
        "fit_weight_bp", "pick_no", "kind", "symbol", "objective", in_default
    )


def pareto_frontier(scored: DataFrame) -> DataFrame:
    """Return the series that are not Pareto-dominated on alpha and R-squared.

    Sorted by descending alpha, a series is on the frontier if and only if its (R-squared, alpha)
    equals the running maximum.
    """
    points = scored.select("kind", "symbol", "alpha", "rsquared", "objective").dropna()
    order = [F.desc("alpha"), F.desc("rsquared"), "symbol", "kind"]
    with_merit = points.withColumn("merit", F.struct("rsquared", "alpha"))
    with_running_max = with_running_extreme(
        with_merit, [], order, "merit", greatest=True
    )
    return with_running_max.filter("merit = extreme").select(*points.columns)


def iterative_sigma_clip(fits: DataFrame, outlier_limit: float) -> DataFrame:
    """Repeat the outlier filter until a pass removes nothing. `fits` is read twice.

    Adds ``removed_in``, the pass that removed a series, and ``std_from_mean`` in its last pass.
    """
    state = fits.filter("alpha IS NOT NULL").selectExpr(
        "kind",
        "symbol",
        "alpha",
        "int(NULL) AS removed_in",
        "double(NULL) AS std_from_mean",
    )
    is_inlier = F.col("removed_in").isNull()
    for pass_no in count(1):
        (alpha_stats,) = (
            state.filter(is_inlier).selectExpr(*_ALPHA_STATS_EXPRS.values()).collect()
        )
        z_score = _abs_z_score(*[F.lit(stat).cast("double") for stat in alpha_stats])
        updates = {
            "std_from_mean": F.when(is_inlier, z_score).otherwise(
                F.col("std_from_mean")
            ),
            "removed_in": F.coalesce(
                "removed_in", F.when(z_score >= outlier_limit, pass_no)
            ),
        }
        state = materialize(state.withColumns(updates))
        if state.filter(F.col("removed_in") == pass_no).isEmpty():
            break
    return state


def shrink_towards_sector(estimates: DataFrame) -> DataFrame:
    """Shrink each ``alpha`` towards its sector mean; a larger ``std_error`` means more shrinkage.

    A sector's true alpha variance is estimated as the observed variance minus the mean sampling
    variance, floored at zero. `estimates` is read twice.
    """
    with_prior = with_group_aggregates(
        estimates.filter(F.col("std_error") >= NOISE_TOLERANCE),
        ["sector"],
        "symbol",
        sector_alpha="avg(alpha)",
        true_variance="greatest(var_samp(alpha) - avg(std_error * std_error), 0D)",
    )
    reliability = "true_variance / (true_variance + std_error * std_error)"
    return with_prior.selectExpr(
        "symbol",
        "sector",
        "alpha",
        "sector_alpha",
        f"{reliability} AS reliability",
        f"sector_alpha + {reliability} * (alpha - sector_alpha) AS shrunk_alpha",
    )


def style_summary(fits: DataFrame) -> DataFrame:
    """Aggregate alpha, betas and R-squared by ``sector`` and ``value_bucket``, with all totals."""
    return aggregate_with_totals(
        fits.fillna({"value_bucket": "unranked"}),
        ["sector", "value_bucket"],
        F.expr("count(*) AS n_stocks"),
        F.expr("avg(alpha) AS mean_alpha"),
        F.expr("stddev_samp(alpha) AS std_alpha"),
        F.expr("max(alpha) AS max_alpha"),
        F.expr("max(rsquared) AS max_rsquared"),
        *[F.expr(f"avg({beta}) AS mean_{beta}") for beta in BETAS],
    )


def _abs_z_score(mean: Column, stddev: Column) -> Column:
    return round_half_even(F.try_divide(F.abs(F.col("alpha") - mean), stddev), 2)


def _objective(fit_weight: Column) -> Column:
    fit_gap = F.expr("rsquared - max_fit")
    alpha_gap = F.expr("alpha - max_alpha")
    return fit_weight * (fit_gap * fit_gap) + (1 - fit_weight) * (alpha_gap * alpha_gap)
