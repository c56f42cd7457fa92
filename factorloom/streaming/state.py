"""Per-symbol closes in Spark's state store, so a micro-batch touches only the symbols it contains.

A symbol has at most one close per date, so its state is bounded without a watermark and late
records are never dropped. Records are pre-aggregated to closes within each task before the
shuffle, so a frequently recorded symbol does not cause skew.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from factorloom.operators.closes import filter_valid_records
from factorloom.operators.record_shards import (
    closing_row_indices,
    coalesce_batches,
    dictionary_encode,
    deserialize_payloads,
    build_shard_payloads,
)

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

N_SHARDS = 512

_CLOSE_DTYPE = np.dtype([("day", "<i4"), ("recorded", "<i8"), ("price", "<f8")])

_StateUpdateFn = Callable[
    [tuple[str], Iterator[pd.DataFrame], GroupState], Iterator[pd.DataFrame]
]


def stream_quote_updates(records_df: DataFrame) -> DataFrame:
    """Emit the ``days`` and ``prices`` of a symbol's last two closes whenever they change.

    An older date can never become one of the last two again, so only those two are kept in state.
    """
    output_schema = "symbol string, days array<int>, prices array<double>"
    return _apply_with_state_by_symbol(
        _pack_records(records_df, n_latest=2),
        _update_quote,
        output_schema,
        "closes binary",
    )


def stream_moment_updates(
    records_df: DataFrame,
    refit_requests_df: DataFrame,
    days: np.ndarray,
    factors: np.ndarray,
) -> DataFrame:
    """Emit the regression moments of a symbol's returns whenever they change.

    The moments are the summed pairwise ``products`` of the intercept term, the factors and the
    return, along with their ``minima`` and ``maxima``. State is kept per month, and only months
    with changed returns are recomputed. A ``symbol`` in the `refit_requests_df` stream has all
    of its months recomputed.

    `days` must be sorted ascending, and `factors` must have one row without nulls per day.
    """
    packed_df = _pack_records(records_df).union(
        refit_requests_df.selectExpr("symbol", "binary('')")
    )
    output_schema = "symbol string, products array<double>, minima array<double>, maxima array<double>"
    update_fn = partial(_update_moments, days, factors)
    return _apply_with_state_by_symbol(
        packed_df, update_fn, output_schema, "closes binary, months binary"
    )


def _pack_records(records_df: DataFrame, n_latest: int = sys.maxsize) -> DataFrame:
    """Serialize a batch's closes into a few rows per symbol, regardless of input partitioning."""

    def pack_shard(parcels: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = (
            batch
            for payloads in parcels
            for batch in deserialize_payloads(payloads["parcel"])
        )
        yield from _pack_closes(n_latest, batches)

    by_shard = build_shard_payloads(filter_valid_records(records_df), N_SHARDS).groupBy(
        "shard"
    )
    return by_shard.applyInArrow(pack_shard, "symbol string, closes binary")


def _apply_with_state_by_symbol(
    parcels: DataFrame, update_fn: _StateUpdateFn, output_schema: str, state: str
) -> DataFrame:
    no_timeout = GroupStateTimeout.NoTimeout
    return parcels.groupBy("symbol").applyInPandasWithState(
        update_fn, output_schema, state, "append", no_timeout
    )


def _pack_closes(
    n_latest: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for records in coalesce_batches(batches):
        symbols, symbol_codes = dictionary_encode(records["symbol"])
        close_indices = closing_row_indices(records, symbol_codes)
        columns = [
            records[name].to_numpy()[close_indices] for name in _CLOSE_DTYPE.names
        ]
        closes = np.rec.fromarrays(columns, _CLOSE_DTYPE).view(np.ndarray)
        offsets = np.searchsorted(
            symbol_codes[close_indices], np.arange(len(symbols) + 1)
        )
        packed = [
            closes[start:end][-n_latest:].tobytes() for start, end in pairwise(offsets)
        ]
        yield pa.record_batch({"symbol": symbols, "closes": packed})


def _get_latest_record_indices(records: np.ndarray) -> np.ndarray:
    """Return the index of each day's latest record, in day order. Ties go to the highest price."""
    order = np.lexsort([records["price"], records["recorded"], records["day"]])
    is_last = np.ones(len(order), bool)
    is_last[:-1] = np.diff(records["day"][order]) != 0
    return order[is_last]


def _merge_closes(
    stored_closes: bytes, parcels: Iterator[pd.DataFrame]
) -> tuple[np.ndarray, bool]:
    """Return a symbol's stored closes merged with a batch's, and whether any payload was empty."""
    closes = np.frombuffer(stored_closes, _CLOSE_DTYPE)
    has_empty = False
    for pdf in parcels:
        payloads = pdf["closes"].tolist()
        records = np.frombuffer(b"".join([closes.tobytes(), *payloads]), _CLOSE_DTYPE)
        closes = records[_get_latest_record_indices(records)]
        has_empty = has_empty or not all(payloads)
    return closes, has_empty


def _update_quote(
    key: tuple[str], parcels: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    (stored_closes,) = state.getOption or (b"",)
    closes = _merge_closes(stored_closes, parcels)[0][-2:]
    if closes.tobytes() != stored_closes:
        state.update((closes.tobytes(),))
        days = closes["day"].tolist()
        prices = closes["price"].tolist()
        yield pd.DataFrame([{"symbol": key[0], "days": days, "prices": prices}])


def _update_moments(
    days: np.ndarray,
    factors: np.ndarray,
    key: tuple[str],
    parcels: Iterator[pd.DataFrame],
    state: GroupState,
) -> Iterator[pd.DataFrame]:
    stored_closes, stored_moments = state.getOption or (b"", b"")
    closes, refit_requested = _merge_closes(stored_closes, parcels)
    old_closes = np.frombuffer(stored_closes, _CLOSE_DTYPE)
    old_prices = np.zeros(len(closes))
    old_prices[np.searchsorted(closes["day"], old_closes["day"])] = old_closes["price"]
    # A changed close invalidates both its own day's return and the next close's return.
    is_stale = (closes["price"] != old_prices) | refit_requested
    is_stale[1:] |= is_stale[:-1].copy()

    if is_stale.any():
        months = (
            closes["day"]
            .astype("datetime64[D]")
            .astype("datetime64[M]")
            .astype(np.int64)
        )
        stale_months = np.unique(months[is_stale])
        indices = 1 + np.flatnonzero(
            (np.isin(months, stale_months) & np.isin(closes["day"], days))[1:]
        )
        returns = closes["price"][indices] / closes["price"][indices - 1] - 1
        aligned_factors = factors[np.searchsorted(days, closes["day"][indices])]
        new_moments = _compute_monthly_moments(
            months[indices],
            np.column_stack([np.ones(len(indices)), aligned_factors, returns]),
        )
        old_moments = np.frombuffer(stored_moments, new_moments.dtype)
        monthly_moments = np.concatenate(
            [old_moments[~np.isin(old_moments["month"], stale_months)], new_moments]
        )
        monthly_moments = monthly_moments[np.argsort(monthly_moments["month"])]
        stored_moments = monthly_moments.tobytes()
        total_moments = {
            "symbol": key[0],
            "products": monthly_moments["products"].sum(axis=0).ravel(),
            "minima": monthly_moments["minima"].min(axis=0, initial=np.inf),
            "maxima": monthly_moments["maxima"].max(axis=0, initial=-np.inf),
        }
        yield pd.DataFrame([total_moments])
    if is_stale.any() or closes.tobytes() != stored_closes:
        state.update((closes.tobytes(), stored_moments))


def _compute_monthly_moments(
    months: np.ndarray, observations: np.ndarray
) -> np.ndarray:
    """Aggregate `observations` into one record of moments per month. `months` must be ascending."""
    unique_months, start_indices = np.unique(months, return_index=True)
    fields = {
        "month": unique_months,
        "products": np.add.reduceat(
            observations[:, :, None] * observations[:, None], start_indices
        ),
        "minima": np.minimum.reduceat(observations, start_indices),
        "maxima": np.maximum.reduceat(observations, start_indices),
    }
    dtype = [(name, values.dtype, values.shape[1:]) for name, values in fields.items()]
    return np.array(list(zip(*fields.values(), strict=True)), dtype)
