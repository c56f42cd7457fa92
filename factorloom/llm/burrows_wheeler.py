"""Find duplicate windows in a block of bytes using the Burrows-Wheeler transform.

The block is treated as cyclic, so it needs no terminator and may contain any byte value. Callers
ignore windows that cross a passage boundary.
"""

from __future__ import annotations

import numpy as np

from factorloom.llm.arrays import concat_ranges, run_offsets


def build_suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Return the start offsets of all rotations, sorted by at least their first `depth` bytes.

    Each round sorts by the ranks of as many adjacent prefixes as fit into one integer key.
    """
    size = len(data)
    index_bits = max(size - 1, 1).bit_length()
    ranks = data.astype(np.uint64)
    rank_bits = 8
    prefix_len = 1
    while True:
        n_ranks = max(2, (64 - index_bits) // rank_bits)
        keys = ranks.copy()
        for step in range(1, n_ranks):
            keys <<= rank_bits
            keys |= np.roll(ranks, -step * prefix_len)
        order, keys = _sort_keys(keys, n_ranks * rank_bits, index_bits)
        prefix_len *= n_ranks
        if prefix_len >= depth:
            return order
        ranks[order[0]] = 0
        ranks[order[1:]] = np.cumsum(keys[1:] != keys[:-1], dtype=np.uint64)
        rank_bits = max(int(ranks[order[-1]]), 1).bit_length()


def compute_lcp_array(
    data: np.ndarray, suffix_array: np.ndarray, threshold: int
) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each sorted rotation and its predecessor.

    Rows with a common prefix form an interval. Intervals are extended backwards by one byte per
    level, breadth first. When an interval first ends at a row, at level ``n``, that row's LCP is
    exactly ``n``; other intervals yield no new values and are pruned (Beller, Gog, Ohlebusch and
    Schnattinger, 2013). Values are therefore found in increasing order. Rows still unresolved after
    `threshold` levels have an LCP of at least `threshold` and are capped at that value.
    """
    size = len(data)
    bwt = data[suffix_array - 1]
    byte_order = np.argsort(bwt, kind="stable")
    byte_offsets = run_offsets(bwt[byte_order])

    # The LF mapping (backward extension), and the previous and next rows with the same BWT byte.
    lf_map, prev_row, next_row = (np.empty(size, np.int32) for _ in range(3))
    lf_map[byte_order] = np.arange(size)
    prev_row[byte_order[1:]], next_row[byte_order[:-1]] = (
        byte_order[:-1],
        byte_order[1:],
    )
    (
        prev_row[byte_order[byte_offsets[:-1]]],
        next_row[byte_order[byte_offsets[1:] - 1]],
    ) = (-1, size)

    lcp = np.full(size + 1, threshold, np.int32)
    lcp[byte_offsets] = 0
    starts = byte_offsets[:-1].astype(np.int32)
    ends = byte_offsets[1:].astype(np.int32)
    for level in range(1, threshold):
        widths = ends - starts
        rows = concat_ranges(starts, widths)
        # The intervals of a level are disjoint, so their sorted starts and ends pair up.
        starts = np.sort(lf_map[rows[prev_row[rows] < np.repeat(starts, widths)]])
        ends = np.sort(lf_map[rows[next_row[rows] >= np.repeat(ends, widths)]]) + 1
        is_new = lcp[ends] == threshold
        starts, ends = starts[is_new], ends[is_new]
        if not len(ends):
            break
        lcp[ends] = level
    return lcp[:-1]


def _sort_keys(
    keys: np.ndarray, key_bits: int, index_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sort order and sorted keys. Faster when a key and its index fit in 64 bits."""
    if key_bits + index_bits > 64:
        order = np.argsort(keys)
        return order, keys[order]
    packed = keys << index_bits | np.arange(len(keys), dtype=np.uint64)
    packed.sort()
    return (packed & (2**index_bits - 1)).view(np.int64), packed >> index_bits
