"""Text fingerprints that embed edit distance into Hamming distance (the CGK embedding).

At each step, a walk over a text advances or stays according to a random bit that depends on the
step and the character. All texts use the same bits. After an insertion or deletion two walks
diverge until they realign, and then stay in sync, so their outputs differ only temporarily
(Chakraborty, Goldenberg and Koucký, 2016). A fingerprint samples the outputs of several walks.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from factorloom.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    mix64,
    slices_by_size,
)
from factorloom.llm.frames import let

SAMPLE_BYTES = 2
CHARACTERS_AT_ONCE = 2**23

# Characters hashed per sample, from the walk's position. Single characters would match by chance.
CONTEXT = 8

# A sample is replaced about ln(steps) times, so this many replacements cover any text length.
_REPLACEMENTS = 96
_STEP_BATCH_SIZE = 128


@dataclass(frozen=True)
class EditEmbedding:
    """Computes random-walk fingerprints, which are only comparable under identical settings.

    Attributes:
        band_samples: Samples per LSH band. All must match for two texts to share the band.
    """

    n_walks: int = 4
    bands_per_walk: int = 8
    band_samples: int = 3
    seed: int = 0

    @property
    def n_samples(self) -> int:
        return self.n_walks * self.bands_per_walk * self.band_samples

    def fingerprint(self, text: str | Column = "text") -> Column:
        """Return `n_samples` samples as binary, each drawn uniformly from a walk of the whole text.

        The result depends only on the text. A null or empty text has an all-zero fingerprint.
        """

        @F.arrow_udf("binary")
        def edit_fingerprint(texts: pa.Array) -> pa.Array:
            return pa.array([row.tobytes() for row in self.samples(texts)], pa.binary())

        return edit_fingerprint(text)

    def likeness(self, first: Column, second: Column) -> Column:
        """Return the fraction of equal samples, which estimates the fraction of matching steps."""
        matches = F.zip_with(
            self._parts(first, 1), self._parts(second, 1), lambda a, b: a == b
        )
        return F.size(F.array_remove(matches, False)) / self.n_samples

    def bands(self, fingerprint: Column) -> Column:
        """Return an array of LSH bucket keys. Texts sharing one are candidates for verification."""
        parts = self._parts(fingerprint, self.band_samples)
        return F.transform(parts, lambda band, index: F.xxhash64(index, band))

    def samples(self, texts: pa.Array) -> np.ndarray:
        """Return the fingerprints as a matrix with one row per text. Texts are batched by length."""
        texts = texts.fill_null("")
        lengths = pc.utf8_length(texts).to_numpy()
        longest_first = np.argsort(-lengths)[: np.count_nonzero(lengths)]
        samples = np.zeros((len(texts), self.n_samples), f">u{SAMPLE_BYTES}")
        for batch_slice in slices_by_size(lengths[longest_first], CHARACTERS_AT_ONCE):
            rows = longest_first[batch_slice]
            samples[rows] = self._sample_walks(
                *_encode_texts(texts.take(rows), lengths[rows])
            ).T
        return samples

    def _parts(self, fingerprint: Column, n_samples: int) -> Column:
        width = n_samples * SAMPLE_BYTES
        starts = F.sequence(
            F.lit(1), F.lit(self.n_samples * SAMPLE_BYTES), F.lit(width)
        )
        return let(
            fingerprint,
            lambda value: F.transform(
                starts, lambda pos: F.substring(value, pos, width)
            ),
        )

    def _sample_walks(self, encoded: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Walk all texts together and return a matrix with a row per sample and a column per text."""
        positions = np.tile(starts, (self.n_walks, 1))
        sampled_positions = np.zeros((self.n_samples, len(starts)), np.int64)
        hashes = np.zeros(sampled_positions.shape, np.uint64)
        step = 0
        for sample_step, sample_idx in self._schedule():
            while step < sample_step and positions.size:
                end_step = min(sample_step, step + _STEP_BATCH_SIZE)
                positions = self._advance(encoded, positions, step, end_step)
                step = end_step
            if not positions.size:
                break
            walk_positions = positions[sample_idx * self.n_walks // self.n_samples]
            active = np.flatnonzero(encoded[walk_positions])
            sampled_positions[sample_idx, active], hashes[sample_idx, active] = (
                walk_positions[active],
                step,
            )
        for offset in range(CONTEXT):
            hashes = hashes * GOLDEN_GAMMA + encoded[sampled_positions + offset]
        return mix64(hashes) % (256**SAMPLE_BYTES - 1) + 1

    def _advance(
        self, encoded: np.ndarray, positions: np.ndarray, step: int, end_step: int
    ) -> np.ndarray:
        """Advance the walks to `end_step`, and drop trailing texts whose walks have all ended."""
        multipliers = self._random(
            0, step * self.n_walks, end_step * self.n_walks
        ).astype(np.uint32)
        for multiplier in multipliers.reshape(-1, self.n_walks, 1):
            increments = encoded.take(positions)
            increments *= multiplier
            increments >>= 31
            positions += increments
        active = np.flatnonzero(encoded.take(positions).any(axis=0))
        return np.ascontiguousarray(positions[:, : active.max(initial=-1) + 1])

    def _schedule(self) -> list[tuple[int, int]]:
        """Return the sorted (step, sample index) pairs at which reservoir sampling redraws a sample.

        Each final sample is then uniform over a walk of any length, and walks of nearly equal
        length usually sample the same step.
        """
        draws = self._random(1, 0, _REPLACEMENTS * self.n_samples).reshape(
            _REPLACEMENTS, -1
        )
        next_steps, schedule = np.zeros(self.n_samples), []
        for uniform in (draws + 1.0) / 2.0**64:
            schedule += [
                (int(step), sample_idx)
                for sample_idx, step in enumerate(next_steps.tolist())
            ]
            next_steps = np.floor((next_steps + 1) / uniform)
        return sorted(schedule)

    def _random(self, stream: int, start: int, end: int) -> np.ndarray:
        seed_hash = mix64(np.array([2 * self.seed + stream]))
        return mix64(seed_hash + np.arange(start, end, dtype=np.uint64))


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def _encode_texts(
    texts: pa.Array, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return all characters as large odd integers, zero-padded after each text, and start offsets.

    The top bit of such an integer times a random multiplier is unbiased, and a zero stops a walk.
    """
    offsets = lengths_to_offsets(lengths + CONTEXT)
    encoded = np.zeros(offsets[-1], np.uint32)
    for text, start, length in zip(
        texts, offsets[:-1].tolist(), lengths.tolist(), strict=True
    ):
        encoded[start : start + length] = 2 * code_points(text.as_py()) + (2**24 + 1)
    return encoded, offsets[:-1]
