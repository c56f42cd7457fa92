"""Estimators that operate on return vectors: bootstrap, robust regression and PCA.

The sample stays partitioned by symbol. Each series is packed into one row with a value per date,
and tasks process batches of these rows with NumPy. All series must share the same dates.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorloom.functions import kernels
from factorloom.functions.numeric import NOISE_TOLERANCE
from factorloom.operators.regression import MIN_DETERMINANT, THREE_FACTOR_MODEL
from factorloom.operators.timeseries import pack_histories
from factorloom.session import collect_small, materialize

_COMPONENTS_SCHEMA = pa.schema(
    {
        "component": pa.int32(),
        "trade_date": pa.date32(),
        "score": pa.float64(),
        "explained_fraction": pa.float64(),
    }
)


def build_return_vectors(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per series, with its returns in date order as ``values``."""
    return pack_histories(df, keys, "ret").drop("dates")


def drop_constant_series(vectors: DataFrame) -> DataFrame:
    """Drop series whose values are all equal."""
    return vectors.filter("array_min(values) < array_max(values)")


def map_vectors(
    vectors: DataFrame, kernel: kernels.Kernel, result_schema: str
) -> DataFrame:
    """Replace ``values`` with the kernel's output columns, declared as DDL in `result_schema`."""
    passthrough_fields = [
        f"{name} {dtype}" for name, dtype in vectors.dtypes if name != "values"
    ]
    schema = ", ".join([*passthrough_fields, result_schema])
    return vectors.mapInArrow(partial(kernels.apply_to_blocks, kernel), schema)


def bootstrap_alphas(
    sample: DataFrame, factors: np.ndarray, n_resamples: int = 2000, seed: int = 0
) -> DataFrame:
    """Resample dates to get each fitted alpha's standard error and probability of being positive."""
    kernel = partial(
        kernels.resampled_alphas,
        _design_matrix(factors),
        n_resamples,
        seed,
        NOISE_TOLERANCE,
    )
    result_schema = "alpha double, alpha_error double, prob_positive double"
    return map_vectors(_fittable_vectors(sample, factors), kernel, result_schema)


def fit_huber_regressions(sample: DataFrame, factors: np.ndarray) -> DataFrame:
    """Return each fitted series' Huber ``threshold`` and the coefficients minimizing its Huber loss."""
    kernel = partial(kernels.huber_fits, _design_matrix(factors), NOISE_TOLERANCE)
    result_schema = "threshold double, coefficients array<double>"
    fits = map_vectors(_fittable_vectors(sample, factors), kernel, result_schema)
    coef_exprs = [
        f"coefficients[{i}] AS {name}"
        for i, name in enumerate(THREE_FACTOR_MODEL.coefficients)
    ]
    return fits.selectExpr("kind", "symbol", "threshold", *coef_exprs)


def principal_components(
    sample: DataFrame, dates: Sequence[date], n_components: int = 3
) -> DataFrame:
    """Return the top principal components of the standardized returns as unit ``score`` vectors.

    These are the left singular vectors of the full panel, computed by subspace iteration. Each
    pass over the stocks aggregates only a few values per date, regardless of the panel's size.
    """
    vectors = materialize(
        drop_constant_series(build_return_vectors(sample, ["symbol"])).select("values")
    )
    n_stocks, rows = vectors.count(), []
    if n_stocks:
        multiply = partial(_compute_date_products, vectors)
        eigenvalues, eigenvectors = kernels.leading_eigenvectors(
            multiply, len(dates), n_components
        )
        for index in np.flatnonzero(eigenvalues > NOISE_TOLERANCE * eigenvalues[0]):
            scores = eigenvectors[:, index]
            dominant_score = scores[
                np.argmax(np.abs(scores) >= np.abs(scores).max() - NOISE_TOLERANCE)
            ]
            variance_ratio = eigenvalues[index] / n_stocks
            rows += [
                (index + 1, *entry, variance_ratio)
                for entry in zip(dates, scores * np.sign(dominant_score))
            ]
    table = pa.Table.from_struct_array(pa.array(rows, pa.struct(_COMPONENTS_SCHEMA)))
    return sample.sparkSession.createDataFrame(table)


def _compute_date_products(vectors: DataFrame, directions: np.ndarray) -> np.ndarray:
    partial_products = vectors.mapInArrow(
        partial(kernels.date_products, directions), "row bigint, products array<double>"
    )
    sum_exprs = ", ".join(
        f"sum(products[{column}])" for column in range(directions.shape[1])
    )
    by_date = collect_small(
        partial_products.groupBy("row").agg(F.expr(f"array({sum_exprs}) AS products"))
    )
    return np.vstack(by_date.sort_by("row")["products"].to_numpy())


def _design_matrix(factors: np.ndarray) -> np.ndarray:
    return np.column_stack([np.ones(len(factors)), factors])


def _fittable_vectors(sample: DataFrame, factors: np.ndarray) -> DataFrame:
    """Return the sample's return vectors, or no rows if the regression has no unique solution."""
    n_dates, n_factors = factors.shape
    is_solvable = (
        n_dates > n_factors
        and np.ptp(factors, axis=0).all()
        and np.linalg.det(np.corrcoef(factors.T)) > MIN_DETERMINANT
    )
    return build_return_vectors(sample, ["kind", "symbol"]).filter(
        F.lit(bool(is_solvable))
    )
