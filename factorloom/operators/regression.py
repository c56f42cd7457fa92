"""Grouped ordinary least squares (OLS) regression using one aggregation and a few projections.

A fit needs only the count, sums, cross products and min/max of its columns. These sufficient
statistics (*moments*) support partial aggregation before a shuffle, merging across periods and
rolling windows. The normal equations are then solved with the sweep operator (Goodnight, 1979),
using one projection per predictor.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Predictors are treated as collinear if their correlation matrix has at most this determinant.
MIN_DETERMINANT = 1e-12


@dataclass(frozen=True)
class _Moment:
    """A moment column, with the aggregates that compute it and merge its partial results."""

    name: str
    sql: str
    pooled_by: str = "sum"

    def of_rows(self) -> Column:
        return F.expr(f"{self.sql} AS {self.name}")

    def of_window(self, window_spec: str) -> str:
        return f"{self.sql} OVER ({window_spec}) AS {self.name}"

    def of_groups(self) -> Column:
        return F.expr(f"{self.pooled_by}({self.name}) AS {self.name}")

    def of_earlier_rows(self, window_spec: str, offsets: Iterable[int]) -> str:
        """Return SQL that merges the current row's moment with its lagged values at `offsets`."""
        terms = [
            self.name,
            *(f"lag({self.name}, {offset}) OVER ({window_spec})" for offset in offsets),
        ]
        if self.pooled_by == "sum":
            return f"{' + '.join(terms)} AS {self.name}"
        return f"array_{self.pooled_by}(array({', '.join(terms)})) AS {self.name}"


@dataclass(frozen=True)
class LinearModel:
    """A linear regression of a response column on an intercept and a set of predictors.

    Coefficients and ``rsquared`` are null, and ``solvable`` is false, if there are fewer rows than
    coefficients or the predictors are constant or collinear. A constant response yields that
    constant as the intercept, zero slopes and a null ``rsquared``. Rows with a null predictor or
    response are excluded from the fit.

    Attributes:
        response: Name of the dependent variable column.
        slopes: Mapping from each predictor column to the name of its coefficient column.
        intercept: Name of the intercept column.
    """

    response: str
    slopes: Mapping[str, str]
    intercept: str = "alpha"

    @property
    def predictors(self) -> list[str]:
        return list(self.slopes)

    @property
    def coefficients(self) -> list[str]:
        return [self.intercept, *self.slopes.values()]

    def prediction(self) -> Column:
        """Return the fitted value for rows that contain both predictors and coefficients."""
        terms = [f"{slope} * {predictor}" for predictor, slope in self.slopes.items()]
        return F.expr(" + ".join([self.intercept, *terms]))

    def fit(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return one row per group with its coefficients, ``rsquared`` and ``n_obs``."""
        solved_df = self.solve(self.moments(df, keys))
        return solved_df.selectExpr(*keys, *self.coefficients, "rsquared", "n_obs")

    def fit_alongside(
        self, df: DataFrame, keys: Sequence[str], train_filter: str = "true"
    ) -> DataFrame:
        """Fit each group on the rows matching `train_filter` and add the fit to all of its rows."""
        return self.fit_gathered(df, keys, train_filter).selectExpr(
            "* EXCEPT (_rows)", "inline(_rows)"
        )

    def fit_gathered(
        self, df: DataFrame, keys: Sequence[str], train_filter: str = "true"
    ) -> DataFrame:
        """Return one row per group with its fit and its input rows collected in the ``_rows`` array.

        The input is computed once and each group is solved once. Group size must be bounded, as it
        is for a single time series with one row per date.
        """
        non_key_cols = ", ".join(name for name in df.columns if name not in keys)
        collected_rows = F.expr(f"collect_list(struct({non_key_cols})) AS _rows")
        moment_aggs = [moment.of_rows() for moment in self._moments()]
        grouped_df = (
            self._observed(df, train_filter)
            .groupBy(*keys)
            .agg(collected_rows, *moment_aggs)
        )
        return self.solve(grouped_df)

    def fit_rolling(
        self,
        df: DataFrame,
        keys: Sequence[str],
        predictors_df: DataFrame,
        window_size: int,
    ) -> DataFrame:
        """Fit each series over a rolling window of `window_size` rows ending at each ``position``.

        The series must have no gaps and must all use the predictors in `predictors_df`, a
        calendar-sized table with one row per position. The predictor matrix is therefore inverted
        only once per window. The response moments of a window are merged from a few short chunks.
        This is several times faster than a full-length sliding window and, unlike a difference of
        cumulative sums, keeps an outlier's rounding error out of later windows.
        """
        window_ends = F.expr(
            f"explode(sequence(position, position + {window_size - 1}))"
        )
        window_inverses_df = self._invert(
            _with_masked_columns(predictors_df, self.predictors)
            .withColumn("position", window_ends)
            .groupBy("position")
            .agg(*[moment.of_rows() for moment in self._predictor_moments()])
            .filter(f"n_obs = {window_size}")
        )
        chunk_size = next(
            n
            for n in range(math.isqrt(window_size), window_size + 1)
            if window_size % n == 0
        )
        window_spec = f"PARTITION BY {', '.join(keys)} ORDER BY position"
        y_moments = self._response_moments()
        chunks_df = self._observed(df).selectExpr(
            *df.columns,
            *[
                m.of_window(f"{window_spec} ROWS {chunk_size - 1} PRECEDING")
                for m in y_moments
            ],
        )
        windows_df = chunks_df.selectExpr(
            *df.columns,
            *[
                m.of_earlier_rows(
                    window_spec, range(chunk_size, window_size, chunk_size)
                )
                for m in y_moments
            ],
        )
        return self._apply_inverse(
            windows_df.join(F.broadcast(window_inverses_df), "position")
        )

    def moments(
        self, df: DataFrame, keys: Sequence[str], *extra_aggs: Column
    ) -> DataFrame:
        """Return one row per group with its moments and any `extra_aggs`."""
        moment_aggs = [moment.of_rows() for moment in self._moments()]
        return self._observed(df).groupBy(*keys).agg(*moment_aggs, *extra_aggs)

    def from_arrays(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Extract moments from the ``minima`` and ``maxima`` arrays and flattened ``products`` matrix.

        All three are indexed by the constant term, the predictors and the response, in that order.
        """
        columns = dict(enumerate([*self.predictors, self.response], start=1))
        sql_by_name = {}
        for i, a in columns.items():
            sql_by_name |= {f"sum_{a}": f"products[{i}]", f"min_{a}": f"minima[{i}]"}
            sql_by_name[f"max_{a}"] = f"maxima[{i}]"
            for j, b in columns.items():
                sql_by_name[_entry_name("sum", a, b)] = (
                    f"products[{i * (len(columns) + 1) + j}]"
                )
        moment_exprs = [
            f"if(products[0] > 0, {sql}, NULL) AS {name}"
            for name, sql in sql_by_name.items()
        ]
        return df.selectExpr(*keys, "bigint(products[0]) AS n_obs", *moment_exprs)

    def pool(self, moments_df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Merge partial moments into one row per group that covers all of their observations."""
        return moments_df.groupBy(*keys).agg(
            *[moment.of_groups() for moment in self._moments()]
        )

    def solve(self, moments_df: DataFrame) -> DataFrame:
        """Add the coefficient, ``rsquared`` and ``solvable`` columns to a DataFrame of moments.

        The moments may come from a model with additional predictors.
        """
        return self._apply_inverse(self._invert(moments_df))

    def error_scales(self) -> dict[str, Column]:
        """Return each coefficient's variance per unit of residual variance, for use on solved rows.

        These are the diagonal of the inverse of X'X, where X is the design matrix with an intercept.
        """
        xs = self.predictors
        quadratic_form = " + ".join(
            f"sum_{a} * {_inverse_name(a, b)} * sum_{b}" for a in xs for b in xs
        )
        scales = {self.intercept: f"(1 + ({quadratic_form}) / n_obs) / n_obs"}
        scales |= {slope: _inverse_name(x, x) for x, slope in self.slopes.items()}
        return {
            name: F.expr(f"if(solvable, {sql}, NULL)") for name, sql in scales.items()
        }

    def _invert(self, moments_df: DataFrame) -> DataFrame:
        """Add the inverse of the predictors' centered cross-product matrix and a ``solvable`` flag."""
        xs = self.predictors
        pairs = list(combinations_with_replacement(xs, 2))
        swept_df = moments_df.selectExpr("*", *[_centering_sql(a, b) for a, b in pairs])
        for n_done, pivot in enumerate(xs):
            swept_df = swept_df.selectExpr(
                "*", *[_sweep_sql(n_done, pivot, a, b) for a, b in pairs]
            )
        determinant = " * ".join(
            _swept_name(n_done, x, x) for n_done, x in enumerate(xs)
        )
        conditions = [
            f"n_obs > {len(xs)}",
            *(f"min_{x} < max_{x} AND {_centered_name(x, x)} > 0" for x in xs),
            f"{determinant} > {MIN_DETERMINANT} * {' * '.join(_centered_name(x, x) for x in xs)}",
        ]
        output_exprs = [
            f"-{_swept_name(len(xs), a, b)} AS {_inverse_name(a, b)}" for a, b in pairs
        ]
        output_exprs.append(f"({' AND '.join(conditions)}) IS TRUE AS solvable")
        # The generator blocks predicate pushdown, which would otherwise inline every sweep into
        # a downstream filter on a coefficient.
        return swept_df.selectExpr(
            *moments_df.columns, f"inline(array(struct({', '.join(output_exprs)})))"
        )

    def _apply_inverse(self, inverted_df: DataFrame) -> DataFrame:
        y, xs = self.response, self.predictors

        def estimate_sql(name: str, if_constant: str, otherwise: str) -> str:
            return (
                f"CASE WHEN NOT solvable THEN NULL WHEN min_{y} = max_{y} THEN {if_constant} "
                f"ELSE {otherwise} END AS {name}"
            )

        def slope_sql(a: str) -> str:
            slope = " + ".join(
                f"{_inverse_name(a, b)} * {_centered_name(b, y)}" for b in xs
            )
            return estimate_sql(self.slopes[a], "0D", slope)

        weighted_x_sum = " + ".join(
            f"{slope} * sum_{x}" for x, slope in self.slopes.items()
        )
        explained_ss = " + ".join(
            f"{slope} * {_centered_name(x, y)}" for x, slope in self.slopes.items()
        )
        rsquared = f"try_divide({explained_ss}, {_centered_name(y, y)})"
        return (
            inverted_df.selectExpr("*", *[_centering_sql(x, y) for x in (*xs, y)])
            .selectExpr("*", *map(slope_sql, xs))
            .selectExpr(
                "*",
                estimate_sql(
                    self.intercept,
                    f"min_{y}",
                    f"(sum_{y} - ({weighted_x_sum})) / n_obs",
                ),
                estimate_sql(
                    "rsquared", "NULL", f"least(greatest({rsquared}, 0D), 1D)"
                ),
            )
        )

    def _observed(self, df: DataFrame, condition: str = "true") -> DataFrame:
        return _with_masked_columns(df, [*self.predictors, self.response], condition)

    def _moments(self) -> list[_Moment]:
        return [*self._predictor_moments(), *self._response_moments()]

    def _predictor_moments(self) -> list[_Moment]:
        xs = self.predictors
        x_moments = [
            moment for i, x in enumerate(xs) for moment in _column_moments(x, xs[i:])
        ]
        return [_Moment("n_obs", f"count(_{xs[0]})"), *x_moments]

    def _response_moments(self) -> list[_Moment]:
        return _column_moments(self.response, [*self.predictors, self.response])


THREE_FACTOR_MODEL = LinearModel(
    "ret", {"mkt_rf": "beta_market", "smb": "beta_smb", "hml": "beta_hml"}
)
BETAS = tuple(THREE_FACTOR_MODEL.slopes.values())


def _with_masked_columns(
    df: DataFrame, columns: Sequence[str], condition: str = "true"
) -> DataFrame:
    """Add a ``_<name>`` copy of each column, null unless `condition` holds and all are non-null."""
    is_included = " AND ".join(
        [f"({condition})", *(f"{name} IS NOT NULL" for name in columns)]
    )
    return df.selectExpr(
        "*", *[f"if({is_included}, {name}, NULL) AS _{name}" for name in columns]
    )


def _column_moments(column: str, cross_cols: Sequence[str]) -> list[_Moment]:
    univariate = [
        _Moment(f"{agg}_{column}", f"{agg}(_{column})", agg)
        for agg in ("sum", "min", "max")
    ]
    return univariate + [
        _Moment(_entry_name("sum", column, b), f"sum(_{column} * _{b})")
        for b in cross_cols
    ]


def _entry_name(matrix: str, a: str, b: str) -> str:
    """Return the column name for an entry of a symmetric matrix."""
    return f"{matrix}_{'_by_'.join(sorted((a, b)))}"


def _swept_name(n_done: int, a: str, b: str) -> str:
    """Return the column name for a centered cross product after `n_done` sweeps."""
    return _entry_name(f"swept{n_done}", a, b)


def _centered_name(a: str, b: str) -> str:
    return _swept_name(0, a, b)


def _inverse_name(a: str, b: str) -> str:
    return _entry_name("inverse", a, b)


def _centering_sql(a: str, b: str) -> str:
    return f"{_entry_name('sum', a, b)} - sum_{a} * sum_{b} / n_obs AS {_centered_name(a, b)}"


def _sweep_sql(n_done: int, pivot: str, a: str, b: str) -> str:
    """Return SQL for a matrix entry after the next sweep, on `pivot`."""
    prev = partial(_swept_name, n_done)
    if a == b == pivot:
        entry_sql = f"try_divide(-1D, {prev(pivot, pivot)})"
    elif pivot in (a, b):
        entry_sql = f"try_divide({prev(a, b)}, {prev(pivot, pivot)})"
    else:
        entry_sql = f"{prev(a, b)} - try_divide({prev(a, pivot)} * {prev(pivot, b)}, {prev(pivot, pivot)})"
    return f"{entry_sql} AS {_swept_name(n_done + 1, a, b)}"
