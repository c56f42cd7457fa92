"""LSH bands from short anchored random walks, which near-duplicates share wherever edits occur.

Walks from the start of two texts rarely realign after a whole-line shift, or between dense typos.
A new walk therefore starts at every anchor, a position selected only by the characters after it
(open syncmers: Edgar, 2021). All walks use the same random bits, and a hash of the characters one
walk samples is a band. A longer text has more unedited spans, so it can use longer walks, which
collide less often between unrelated texts. Its band count still grows, which keeps recall stable.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from factorloom.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    mix64,
    slices_by_size,
)
from factorloom.llm.edit_embedding import code_points

WALK_BATCH_SIZE = 2**17

# Number of trigrams sketched on each side of a walk. Each sets one bit of a 64-bit sketch.
FLANK_WIDTH = 32

BAND_DTYPE = np.dtype(
    [(name, "<i8") for name in ("band", "row", "place", "before", "after")]
)


class Stride(NamedTuple):
    """Walk settings for texts of at least `min_chars`: `n_steps` per walk, about `spacing` apart.

    A walk advances every second step on average. `spacing` must be a power of two.
    """

    min_chars: int
    n_steps: int
    spacing: int


# Tuned so that a copy with a typo every seven characters still shares about seven bands or more.
STRIDES = (
    Stride(0, 4, 1),
    Stride(24, 10, 1),
    Stride(96, 18, 2),
    Stride(256, 26, 4),
    Stride(640, 30, 8),
    Stride(1600, 36, 16),
    Stride(4000, 40, 32),
    Stride(12_000, 52, 32),
    Stride(40_000, 60, 64),
)


@dataclass(frozen=True)
class EditAnchors:
    """Computes bands from anchored walks. Bands are only comparable under identical settings.

    Attributes:
        strides: Sorted by `min_chars`, starting at 0. The defaults suit a similarity of 0.8.
    """

    strides: tuple[Stride, ...] = STRIDES
    seed: int = 0

    def bands(
        self, texts: pa.Array, min_similarity: float, stride_slice: slice = slice(None)
    ) -> np.ndarray:
        """Return a `BAND_DTYPE` record per distinct band of each text. Null or empty texts have none.

        ``before`` and ``after`` are sketches of the context on each side of the walk. A record
        depends only on its own text. Each text is walked with its own stride and with that of any
        longer near-duplicate it could have, limited to the strides selected by `stride_slice`.
        """
        return np.concatenate(
            [
                np.zeros(0, BAND_DTYPE),
                *self._pieces(texts, min_similarity, stride_slice),
            ]
        )

    def _pieces(
        self, texts: pa.Array, min_similarity: float, stride_slice: slice
    ) -> Iterator[np.ndarray]:
        lengths = pc.utf8_length(texts).fill_null(0).to_numpy()
        upper_bounds = [*(stride.min_chars for stride in self.strides[1:]), np.inf]
        for stride, upper_bound in zip(
            self.strides[stride_slice], upper_bounds[stride_slice], strict=True
        ):
            min_length = max(int(stride.min_chars * min_similarity), 1)
            rows = np.flatnonzero((lengths >= min_length) & (lengths < upper_bound))
            for batch_slice in slices_by_size(
                lengths[rows] + 2 * FLANK_WIDTH, WALK_BATCH_SIZE
            ):
                records = self._walk_texts(
                    texts.take(rows[batch_slice]).to_pylist(), stride
                )
                records["row"] = rows[batch_slice][records["row"]]
                yield records

    def _walk_texts(self, texts: list[str], stride: Stride) -> np.ndarray:
        padding = "\0" * (max(stride.n_steps, stride.spacing) + FLANK_WIDTH + 2)
        encoded = 2 * code_points(padding.join(["", *texts, ""])) + np.uint32(2**24 + 1)
        lengths = np.array([len(text) for text in texts])
        starts = lengths_to_offsets(lengths + len(padding))[:-1] + len(padding)

        trigrams = _hash_trigrams(encoded)
        window_min = _sliding_reduce(np.minimum, trigrams, stride.spacing)
        anchors = len(padding) + np.flatnonzero(
            (trigrams[: len(window_min)] == window_min)[len(padding) :]
        )
        rows = np.searchsorted(starts, anchors, "right") - 1
        in_bounds = anchors < (starts + lengths)[rows]
        anchors = anchors[in_bounds]
        rows = rows[in_bounds]

        bands, end_positions = self._walk(encoded, anchors, stride)
        unique_idx = np.unique(bands + rows.astype(np.uint64), return_index=True)[1]
        sketches = _sliding_reduce(
            np.bitwise_or, np.int64(1) << (trigrams & 63), FLANK_WIDTH
        )
        records = np.empty(len(unique_idx), BAND_DTYPE)
        records["band"], records["row"] = (
            bands[unique_idx].view(np.int64),
            rows[unique_idx],
        )
        records["place"] = anchors[unique_idx] - starts[rows[unique_idx]]
        records["before"] = sketches[anchors[unique_idx] - FLANK_WIDTH - 2]
        records["after"] = sketches[end_positions[unique_idx]]
        return records

    def _walk(
        self, encoded: np.ndarray, anchors: np.ndarray, stride: Stride
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each walk's hash of the characters at every second step, and its end position."""
        seed_hash = mix64(np.array([self.seed << 32 | stride.min_chars]))
        multipliers = mix64(
            seed_hash + np.arange(stride.n_steps, dtype=np.uint64)
        ).astype(np.uint32)
        positions = anchors.copy()
        bands = np.repeat(seed_hash, len(anchors))
        for step, multiplier in enumerate(multipliers):
            chars = encoded.take(positions)
            if step % 2:
                bands *= GOLDEN_GAMMA
                bands += chars
            positions += chars * multiplier >> 31
        return mix64(bands), positions


def _hash_trigrams(encoded: np.ndarray) -> np.ndarray:
    """Return a 32-bit hash of the trigram starting at each position."""
    hashes = np.zeros(len(encoded) - 2, np.uint64)
    for offset in range(3):
        hashes += encoded[offset : offset + len(hashes)]
        hashes *= GOLDEN_GAMMA
    return (hashes >> 32).astype(np.uint32)


def _sliding_reduce(combine: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """Reduce each sliding window of `width` values. `width` must be a power of two."""
    for level in range(width.bit_length() - 1):
        values = combine(values[: -(2**level)], values[2**level :])
    return values
