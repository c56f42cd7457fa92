"""Flat NumPy views of Arrow batches, for the steps that run inside tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to 64 well-mixed bits, the same on every machine."""
    mixed = values.astype(np.uint64) + GOLDEN_GAMMA
    mixed = (mixed ^ (mixed >> 30)) * _MIX_MULTIPLIER_1
    mixed = (mixed ^ (mixed >> 27)) * _MIX_MULTIPLIER_2
    return mixed ^ (mixed >> 31)


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Log-odds as probabilities, without overflow."""
    return 0.5 + 0.5 * np.tanh(margins / 2)


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of strings or binaries end to end, and the bounds of each. Null is empty."""
    filled = values.cast(pa.large_binary()).fill_null(b"")
    _, bounds, data = filled.buffers()
    bounds = np.frombuffer(bounds, np.int64)[
        filled.offset : filled.offset + len(filled) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def to_binary_array(items: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The memory of `items`, cut into one binary value between every two `bounds`."""
    offsets = pa.array(bounds * items.itemsize, pa.int32()).buffers()[1]
    data = pa.py_buffer(np.ascontiguousarray(items).view(np.uint8))
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, offsets, data])


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where items of these lengths begin when laid end to end, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_offsets(*keys: np.ndarray) -> np.ndarray:
    """The bounds of the runs in which all `keys` stay the same."""
    changes = np.ones(len(keys[0]) + 1, bool)
    changes[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(changes)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``start, start + 1, ...`` for each start and length, end to end."""
    bounds = lengths_to_offsets(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def slices_by_size(sizes: np.ndarray, limit: int) -> list[slice]:
    """Cut a sequence into stretches that exceed `limit` by less than their last item."""
    return [
        slice(*pair)
        for pair in pairwise(
            run_offsets(lengths_to_offsets(sizes)[:-1] // limit).tolist()
        )
    ]


def slice_texts(texts: pa.Array, limit: int) -> list[slice]:
    """Stretches of about `limit` bytes, so that working arrays stay small. No text is cut."""
    return slices_by_size(pc.binary_length(texts).fill_null(0).to_numpy(), limit)


def split_batches(
    batches: Iterable[pa.RecordBatch], limit: int
) -> Iterator[pa.RecordBatch]:
    """Cut batches to about `limit` bytes of ``text`` each."""
    for batch in batches:
        for rows in slice_texts(batch["text"], limit):
            yield batch[rows]


def merge_intervals(
    groups: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Join the intervals that touch or overlap within each group.

    They come sorted by group and start, all of which are below 2**31. Gives the bounds of the
    stretches that became one interval, and the end of each.
    """
    base = groups.astype(np.int64) << 32
    reach = np.maximum.accumulate(base + ends)
    apart = np.ones(len(groups) + 1, bool)
    apart[1:-1] = (base + starts)[1:] > reach[:-1]
    bounds = np.flatnonzero(apart)
    return bounds, (reach - base)[bounds[1:] - 1]
