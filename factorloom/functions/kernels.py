"""NumPy kernels for the linear algebra steps.

Spark partitions the series, and each kernel processes one block as a matrix with one row per series
and one column per date. The `design` matrix has one row per date, with an intercept column followed
by the factors.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Callable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SERIES_PER_BLOCK = 1024

# Huber threshold in standard deviations, and the median absolute deviation of a standard normal.
HUBER_TUNING = 1.345
NORMAL_MAD = 0.6745
MAX_HUBER_STEPS = 5000

# Oversampling adds little cost per pass and reduces the number of passes over the data.
SUBSPACE_OVERSAMPLING = 29
SUBSPACE_BLOCKS = 8
SUBSPACE_TOLERANCE = 1e-11
MAX_SUBSPACE_PASSES = 500

Kernel = Callable[[np.ndarray], dict[str, np.ndarray]]


def iter_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Split batches into blocks, yielding each block's other columns and its ``values`` matrix.

    All ``values`` arrays must have the same length.
    """
    for batch in batches:
        for start in range(0, batch.num_rows, SERIES_PER_BLOCK):
            block = batch.slice(start, SERIES_PER_BLOCK)
            values = block["values"].flatten().to_numpy().reshape(block.num_rows, -1)
            yield block.drop_columns("values"), values


def apply_to_blocks(
    kernel: Kernel, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Replace ``values`` with the kernel's outputs; 2-D outputs become array columns."""
    for block, values in iter_blocks(batches):
        for name, result in kernel(values).items():
            block = block.append_column(name, _to_arrow(result))
        yield block


def date_products(
    directions: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one partition's partial sum of ``U.T @ U @ directions`` for standardized series U."""
    total = None
    for _, values in iter_blocks(batches):
        unit_vectors = standardize_series(values)
        total = unit_vectors.T @ (unit_vectors @ directions) + (
            0 if total is None else total
        )
    if total is not None:
        yield pa.record_batch(
            {"row": np.arange(len(total)), "products": _to_arrow(total)}
        )


def leading_eigenvectors(
    matmul: Callable[[np.ndarray], np.ndarray], dimension: int, n_components: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the largest eigenvalues and their eigenvectors using only matrix products.

    The matrix must be positive semi-definite. Each block Lanczos pass expands the subspace with the
    residuals of the leading Ritz vectors. When the subspace reaches its size limit, the iteration
    restarts from the top half of the Ritz vectors.
    """
    block_size = min(dimension, n_components + SUBSPACE_OVERSAMPLING)
    basis = np.empty((dimension, 0))
    products = np.empty((dimension, 0))
    residuals = np.random.default_rng(0).standard_normal((dimension, block_size))
    for _ in range(MAX_SUBSPACE_PASSES):
        new_vectors = np.linalg.qr(np.hstack([basis, residuals])).Q[:, basis.shape[1] :]
        basis = np.hstack([basis, new_vectors])
        products = np.hstack([products, matmul(new_vectors)])
        eigvals, rotation = np.linalg.eigh(basis.T @ products)
        eigvals = eigvals[::-1]
        rotation = rotation[:, ::-1]
        if len(eigvals) >= SUBSPACE_BLOCKS * block_size:
            rotation = rotation[:, : len(eigvals) // 2]
        basis = basis @ rotation
        products = products @ rotation
        residuals = (
            products[:, :block_size] - basis[:, :block_size] * eigvals[:block_size]
        )
        if (
            np.linalg.norm(residuals[:, :n_components], axis=0).max()
            <= SUBSPACE_TOLERANCE * eigvals[0]
        ):
            return eigvals[:n_components], basis[:, :n_components]
    raise ArithmeticError(
        f"the components did not settle in {MAX_SUBSPACE_PASSES} passes"
    )


def standardize_series(returns: np.ndarray) -> np.ndarray:
    """Center and scale non-constant series so that their inner products are correlations."""
    centered = returns - returns.mean(axis=1, keepdims=True)
    return centered / np.linalg.norm(centered, axis=1, keepdims=True)


def pair_correlations(pairs: np.ndarray) -> dict[str, np.ndarray]:
    """Compute the correlation of the two unit vectors concatenated in each row."""
    return {"correlation": np.einsum("ij,ij->i", *np.hsplit(pairs, 2)).clip(-1, 1)}


def hyperplane_signatures(
    n_bands: int, band_bits: int, sketch_words: int, seed: int, returns: np.ndarray
) -> dict[str, np.ndarray]:
    """Compute each series' unit vector, random-hyperplane LSH band keys and bit sketch."""
    unit_vectors = standardize_series(returns)
    rng = np.random.default_rng(seed)

    def hash_to_words(n_words: int, n_bits: int) -> np.ndarray:
        hyperplanes = (
            rng.standard_normal((unit_vectors.shape[1], n_bits)) for _ in range(n_words)
        )
        return np.column_stack(
            [
                (unit_vectors @ normals > 0) @ (1 << np.arange(n_bits))
                for normals in hyperplanes
            ]
        )

    return {
        "unit": unit_vectors,
        "bands": hash_to_words(n_bands, band_bits),
        "sketch": hash_to_words(sketch_words, 64),
    }


def alike_sketches(
    masks: np.ndarray, max_distance: float, crowded: int, entries: pa.Table
) -> pa.Table:
    """Find similar sketches by splitting buckets with each set of `masks` and comparing within groups.

    `entries` must contain complete buckets, with columns ``bucket``, ``member`` and the sketch words.
    Pairs within Hamming distance `max_distance` are returned as ``member`` and ``partner``. Groups
    with more than `crowded` members are not compared. Their members are returned with the group key
    as ``bucket`` instead, unless a larger returned group contains all of them.
    """
    buckets = entries["bucket"].to_numpy()
    n_rows = entries.num_rows
    words = [
        word.to_numpy().view(np.uint64)
        for word in entries.drop_columns(["bucket", "member"])
    ]
    mask_indices = buckets % masks.shape[2]
    pairs = np.empty(0, np.int64)
    oversized_rows = []
    oversized_keys = []
    for round_index, round_masks in enumerate(masks):
        keys = buckets.view(np.uint64) * np.uint64(2 * round_index + 1)
        for word, word_masks in zip(words, round_masks, strict=True):
            keys ^= word & word_masks[mask_indices]
        order = np.argsort(keys)
        keys = keys[order]
        sizes = np.diff(np.flatnonzero(np.r_[True, keys[1:] != keys[:-1], True]))
        group_ends = np.repeat(sizes.cumsum(), sizes)
        is_oversized = np.repeat(sizes > crowded, sizes)
        oversized_rows.append(order[is_oversized])
        oversized_keys.append(keys[is_oversized].view(np.int64))
        positions = np.flatnonzero(~is_oversized)
        matches = [pairs]
        for offset in range(1, min(sizes.max(), crowded)):
            positions = positions[positions + offset < group_ends[positions]]
            a, b = order[positions], order[positions + offset]
            distances = sum(
                np.bitwise_count(word[a] ^ word[b]).astype(np.int16) for word in words
            )
            matches.append(
                (np.minimum(a, b) * n_rows + np.maximum(a, b))[
                    distances <= max_distance
                ]
            )
        pairs = np.unique(np.concatenate(matches))
    members = entries["member"]
    similar_pairs = {
        "member": members.take(pairs // n_rows),
        "partner": members.take(pairs % n_rows),
    }
    rows = np.concatenate(oversized_rows)
    keys = np.concatenate(oversized_keys)
    is_uncovered = ~_in_covered_group(rows, keys, n_rows)
    oversized_groups = {
        "member": members.take(rows[is_uncovered]),
        "bucket": keys[is_uncovered],
    }
    return pa.concat_tables(
        [pa.table(similar_pairs), pa.table(oversized_groups)], promote_options="default"
    )


def _in_covered_group(rows: np.ndarray, keys: np.ndarray, n_rows: int) -> np.ndarray:
    """Flag entries of redundant groups, whose `rows` all have the same other group as their largest.

    Groups are identified by `keys`.
    """
    _, first_indices, group_ids, sizes = np.unique_all(keys)
    ranks = sizes[group_ids] * len(sizes) + group_ids
    max_ranks = np.zeros(n_rows, np.int64)
    np.maximum.at(max_ranks, rows, ranks)
    covering_ranks = max_ranks[rows[first_indices]][group_ids]
    return (covering_ranks != ranks) & ~np.isin(
        group_ids, group_ids[max_ranks[rows] != covering_ranks]
    )


def resampled_alphas(
    design: np.ndarray, n_resamples: int, seed: int, noise: float, returns: np.ndarray
) -> dict[str, np.ndarray]:
    """Estimate alpha, its bootstrap standard error and the fraction of resamples above `noise`.

    Dates are resampled with replacement. A resample's alpha is a weighted sum of the returns whose
    weights depend only on the factors, so one matrix product covers all series and resamples. Every
    block draws the same resamples.
    """
    rng = np.random.default_rng(seed)
    n_dates, n_terms = design.shape
    basis, r_factor = np.linalg.qr(design)
    alpha_projection = np.linalg.inv(r_factor)[0]
    weights = np.empty((0, n_dates))
    while len(weights) < n_resamples:
        draws = rng.multinomial(n_dates, np.full(n_dates, 1 / n_dates), n_resamples)
        gram_matrices = (draws @ _outer_products(basis)).reshape(-1, n_terms, n_terms)
        is_full_rank = np.linalg.eigvalsh(gram_matrices)[:, 0] > noise
        new_weights = (
            alpha_projection
            @ np.linalg.inv(gram_matrices[is_full_rank])
            @ basis.T
            * draws[is_full_rank]
        )
        weights = np.vstack([weights, new_weights])
    alphas = returns @ weights[:n_resamples].T
    return {
        "alpha": returns @ basis @ alpha_projection,
        "alpha_error": alphas.std(axis=1, ddof=1),
        "prob_positive": (alphas > noise).mean(axis=1),
    }


def huber_fits(
    design: np.ndarray, noise: float, returns: np.ndarray
) -> dict[str, np.ndarray]:
    """Fit a Huber regression per series, with a threshold derived from the least-squares residuals.

    Series whose threshold is below `noise` keep their least-squares coefficients.
    """
    basis, r_factor = np.linalg.qr(design)
    coefs = returns @ basis
    median_abs_residuals = np.median(np.abs(returns - coefs @ basis.T), axis=1)
    thresholds = HUBER_TUNING * median_abs_residuals / NORMAL_MAD
    unconverged = np.flatnonzero(thresholds >= noise)
    for _ in range(MAX_HUBER_STEPS):
        if not len(unconverged):
            return {
                "threshold": thresholds,
                "coefficients": np.linalg.solve(r_factor, coefs.T).T,
            }
        active_thresholds = thresholds[unconverged, None]
        residuals = returns[unconverged] - coefs[unconverged] @ basis.T
        steps = active_thresholds * _best_huber_steps(
            basis, residuals / active_thresholds
        )
        coefs[unconverged] += steps
        tolerance = 1e-10 * active_thresholds + 1e-14 * np.abs(coefs[unconverged]).max(
            axis=1, keepdims=True
        )
        unconverged = unconverged[(np.abs(steps) > tolerance).any(axis=1)]
    raise ArithmeticError(
        f"{len(unconverged)} robust fits did not settle in {MAX_HUBER_STEPS} steps"
    )


def _best_huber_steps(basis: np.ndarray, residuals: np.ndarray) -> np.ndarray:
    """Return the candidate step with the lowest Huber loss for each series.

    `residuals` are in units of their threshold. An outlier weight of 1 gives iteratively reweighted
    least squares (IRLS), which always reduces the loss but can converge slowly. A near-zero weight
    gives Newton's step, which reaches the minimum once the outliers are correctly identified.
    """
    abs_residuals = np.abs(residuals)
    influence = residuals.clip(-1, 1)
    neg_gradient = (influence @ basis)[:, :, None]
    outer_products = _outer_products(basis)
    n_terms = basis.shape[1]
    steps = np.zeros((4, len(residuals), n_terms))
    for candidate, outlier_weight in enumerate((1e-9, 1e-2, 1.0), start=1):
        weights = np.where(
            abs_residuals <= 1, 1, outlier_weight / abs_residuals.clip(min=1)
        )
        hessian = (weights @ outer_products).reshape(
            -1, n_terms, n_terms
        ) + 1e-14 * np.eye(n_terms)
        steps[candidate] = np.linalg.solve(hessian, neg_gradient)[:, :, 0]
    # Sum per-date loss changes; subtracting total losses would lose precision with a large outlier.
    fitted_delta = steps @ basis.T
    new_influence = (residuals - fitted_delta).clip(-1, 1)
    loss_delta = (new_influence - influence) * (
        residuals - (new_influence + influence) / 2
    ) - new_influence * fitted_delta
    return steps[loss_delta.sum(axis=2).argmin(axis=0), np.arange(len(residuals))]


def _outer_products(rows: np.ndarray) -> np.ndarray:
    return np.einsum("ti,tj->tij", rows, rows).reshape(len(rows), -1)


def _to_arrow(result: np.ndarray) -> pa.Array:
    if result.ndim == 1:
        return pa.array(result)
    offsets = np.arange(len(result) + 1, dtype=np.int32) * result.shape[1]
    return pa.ListArray.from_arrays(offsets, result.ravel())


def student_t_tails(t_values: np.ndarray, dof: np.ndarray) -> np.ndarray:
    """Compute two-sided Student's t p-values, with full relative precision even for tiny values.

    Evaluates the regularized incomplete beta function at ``dof / (dof + t**2)`` by its continued
    fraction (Abramowitz and Stegun, 26.5.8), using the complement where that converges faster.
    """
    ratio, ones = t_values**2 / dof, np.ones(len(dof))
    use_complement = ratio * (dof + 2) < 3
    a, b = np.where(use_complement, [ones, dof], [dof, ones]) / 2
    x, one_minus_x = np.where(use_complement, [ratio, ones], [ones, ratio]) / (
        1 + ratio
    )
    log_gamma = np.vectorize(math.lgamma, otypes=[float])
    scale = (
        x**a
        * one_minus_x**b
        * np.exp(log_gamma(a + b) - log_gamma(a) - log_gamma(b))
        / a
    )

    fraction = ones.copy()
    lentz_c = 1.0
    lentz_d = 0.0
    unconverged = ones.astype(bool)
    for step in count(1):
        m = step // 2
        numerator = -(a + m) * (a + b + m) if step % 2 else m * (b - m)
        term = numerator * x / ((a + step - 1) * (a + step))
        lentz_c = 1 + term / lentz_c
        lentz_d = 1 / (1 + term * lentz_d)
        fraction *= np.where(unconverged, lentz_c * lentz_d, 1)
        unconverged &= np.abs(lentz_c * lentz_d - 1) > 1e-15
        if not unconverged.any():
            return np.where(use_complement, 1 - scale / fraction, scale / fraction)
