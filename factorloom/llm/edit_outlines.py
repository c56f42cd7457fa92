"""Compact MinHash sketches that distinguish near-duplicates from texts that only share a passage.

A text's shingles are hashed into slots, and each slot keeps its minimum hash and that shingle's
position (one permutation hashing: Li, Owen and Zhang, 2012). Near-duplicates match in slots from
across the whole text, at positions that can be aligned with few edits.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from factorloom.llm.arrays import GOLDEN_GAMMA, flatten_bytes
from factorloom.llm.edit_embedding import code_points

N_SLOTS = 256
SHINGLE_CHARS = 8
PAIR_BATCH_SIZE = 1024

# The shorter text is split into parts. A pair is rejected if too many have no match in the other.
N_PARTS = 8
MISMATCHED_PARTS_THRESHOLD = 4

# With fewer characters per text, or samples per part, typos alone can make a whole part mismatch.
MIN_CHARS = 640
MIN_SAMPLES = 16

# A tag is a secondary hash, or zero for an empty slot. Positions are in 256ths of the text length.
_SKETCH_DTYPE = np.dtype(
    [("n_chars", "<i8"), ("tags", "u1", N_SLOTS), ("places", "u1", N_SLOTS)]
)
_EMPTY_SLOT = np.uint64(2**64 - 1)


def text_sketch(text: str | Column = "text") -> Column:
    """Return a binary sketch of about half a kilobyte, or null if the text is null or too short."""

    @F.arrow_udf("binary")
    def text_outline(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_sketch(text.as_py() or "") for text in texts], pa.binary()
        )

    return text_outline(text)


def outlines_agree(first: Column, second: Column, min_similarity: float) -> Column:
    """Check whether two sketches could belong to near-duplicates. True if either is null."""

    @F.arrow_udf("boolean")
    def agree(left: pa.Array, right: pa.Array) -> pa.Array:
        is_candidate = np.ones(len(left), bool)
        non_null_rows = np.flatnonzero(
            np.asarray(left.is_valid()) & np.asarray(right.is_valid())
        )
        for start in range(0, len(non_null_rows), PAIR_BATCH_SIZE):
            rows = non_null_rows[start : start + PAIR_BATCH_SIZE]
            sketches = (
                flatten_bytes(side.take(rows))[0].view(_SKETCH_DTYPE)
                for side in (left, right)
            )
            is_candidate[rows] = (
                _count_mismatched_parts(*sketches, min_similarity)
                < MISMATCHED_PARTS_THRESHOLD
            )
        return pa.array(is_candidate)

    return agree(first, second)


def min_alignment_edits(shift: np.ndarray, length_diff: np.ndarray) -> np.ndarray:
    """Return the minimum edits to align positions `shift` apart, given the texts' `length_diff`."""
    return np.abs(shift) + np.abs(length_diff - shift)


def _compute_sketch(text: str) -> bytes | None:
    if len(text) < MIN_CHARS:
        return None
    hashes = code_points(text).astype(np.uint64)
    for level in range(SHINGLE_CHARS.bit_length() - 1):
        mixed = hashes[: -(2**level)] * GOLDEN_GAMMA
        hashes = (mixed ^ mixed >> 29) + hashes[2**level :]
    hashes *= GOLDEN_GAMMA
    min_hashes = np.full(N_SLOTS, _EMPTY_SLOT)
    slots = ((hashes >> 32) * N_SLOTS >> 32).view(np.int64)
    np.minimum.at(
        min_hashes, slots, hashes >> 24 << 32 | np.arange(len(hashes), dtype=np.uint64)
    )
    tags = ((min_hashes >> 32) % 255 + 1) * (min_hashes != _EMPTY_SLOT)
    positions = min_hashes % 2**32 * 256 // len(text) % 256
    return np.array((len(text), tags, positions), _SKETCH_DTYPE).tobytes()


def _count_mismatched_parts(
    first: np.ndarray, second: np.ndarray, min_similarity: float
) -> np.ndarray:
    """For each pair, count the shorter text's parts with enough samples but no matching slot."""
    is_shorter = first["n_chars"] <= second["n_chars"]
    shorter = np.where(is_shorter, first, second)
    longer = np.where(is_shorter, second, first)
    length_ratio = (shorter["n_chars"] / longer["n_chars"])[:, None]
    min_edit_rate = min_alignment_edits(
        (longer["places"] - shorter["places"] * length_ratio) / 256, 1 - length_ratio
    )
    is_sample = shorter["tags"] > 0
    is_match = (
        is_sample
        & (shorter["tags"] == longer["tags"])
        & (min_edit_rate <= 1 - min_similarity + 2 / 256)
    )
    part_ids = (
        shorter["places"] // (256 // N_PARTS)
        + N_PARTS * np.arange(len(shorter))[:, None]
    )
    n_samples, n_matches = (
        np.bincount(part_ids[mask], minlength=N_PARTS * len(shorter)).reshape(
            -1, N_PARTS
        )
        for mask in (is_sample, is_match)
    )
    return ((n_samples >= MIN_SAMPLES) & (n_matches == 0)).sum(axis=1)
