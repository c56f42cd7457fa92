"""Generate near-duplicate candidates from LSH buckets, at a cost linear in the number of bands.

Most bands belong to a single text, so they are shuffled as packed binary and never become rows.
Chance collisions are filtered out by band position and flank sketches, before any text is joined.
A bucket emits its pairs only if there are few. An oversized ("crowded") bucket, caused by a large
duplicate cluster, boilerplate or a common phrase, emits its members instead.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factorloom.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    concat_ranges,
    run_offsets,
    mix64,
    slices_by_size,
    split_batches,
)
from factorloom.llm.edit_anchors import EditAnchors
from factorloom.llm.edit_outlines import min_alignment_edits
from factorloom.llm.frames import settle

BANDING_BATCH_BYTES = 2**22
COMPARISON_BATCH_SIZE = 2**18

# Characters of input text per shard. A task sorts the bands of one shard in memory.
SHARD_CHARS = 2**22

# Maximum destinations per batch. With more shards than this, entries take a multi-stage shuffle.
FAN_OUT = 512

# Bands of different strides never match, so they are shuffled in separate passes to save disk.
N_WAVES = 3

# A bucket is oversized if it exceeds either limit: members, or candidate pairs per member.
MAX_BUCKET_SIZE = 64
PAIRS_PER_MEMBER = 2

# Flank sketches match if they share half their set bits, with this tolerance for very short texts.
SPARE_BITS = 5

_MEMBER_DTYPE = np.dtype(
    [(name, "<i8") for name in ("band", "node", "before", "after")]
    + [(name, "<i4") for name in ("place", "n_chars", "n_bands")]
)
_ENTRY_DTYPE = np.dtype([*_MEMBER_DTYPE.descr, ("is_crowded", "?")])
_PACKED_SCHEMA = "shard long, entries binary"
_CANDIDATES_SCHEMA = (
    "band long, node long, before long, after long, place int, n_chars int, n_bands int, "
    "partner long"
)


class BucketCandidates(NamedTuple):
    """The near-duplicate candidates found by bucketing.

    Attributes:
        pairs: Candidate pairs of nodes ``a`` < ``b``, from buckets that are not oversized.
        crowds: Each ``node`` of each oversized ``band``, with the fields `is_candidate_pair` needs.
    """

    pairs: DataFrame
    crowds: DataFrame


def find_bucket_candidates(
    nodes: DataFrame, anchors: EditAnchors, min_similarity: float
) -> BucketCandidates:
    """Bucket distinct texts by band. `nodes` must have ``node``, ``text`` and ``n_chars``."""
    n_shards = 1 + (nodes.agg(F.sum("n_chars")).first()[0] or 0) // SHARD_CHARS
    spans = [1]
    while spans[0] * FAN_OUT < n_shards:
        spans.insert(0, spans[0] * FAN_OUT)

    def reshuffle(packed_df: DataFrame, span: int) -> DataFrame:
        return packed_df.groupBy("shard").applyInArrow(
            lambda group: pa.table(
                _route_entries(_unpack_entries(group), n_shards, span)
            ),
            _PACKED_SCHEMA,
        )

    def run_pass(pass_index: int) -> DataFrame:
        strides = slice(pass_index, None, N_WAVES)
        pack = partial(
            _pack_bands, anchors, strides, min_similarity, n_shards, spans[0]
        )
        packed_df = nodes.select("node", "text").mapInArrow(pack, _PACKED_SCHEMA)
        shards = reduce(reshuffle, spans[1:], packed_df).groupBy("shard")
        return settle(
            shards.applyInArrow(
                lambda group: _emit_candidates(_unpack_entries(group), min_similarity),
                _CANDIDATES_SCHEMA,
            )
        )

    candidates = reduce(DataFrame.union, map(run_pass, range(N_WAVES)))
    pairs = (
        candidates.dropna(subset="partner")
        .selectExpr("node AS a", "partner AS b")
        .distinct()
    )
    return BucketCandidates(
        settle(pairs), candidates.filter("partner IS NULL").drop("partner")
    )


def is_candidate_pair(first: Column, second: Column, min_similarity: float) -> Column:
    """Check whether two bucket members (structs) have similar flanks and compatible positions."""
    flanks = [(first[side], second[side]) for side in ("before", "after")]
    xor_bits = sum(F.bit_count(a.bitwiseXOR(b)) for a, b in flanks)
    union_bits = sum(F.bit_count(a.bitwiseOR(b)) for a, b in flanks)
    lengths = first["n_chars"], second["n_chars"]
    shift = (first["place"] - second["place"]).cast("long")
    min_edits = F.abs(shift) + F.abs(lengths[0] - lengths[1] - shift)
    within_limit = min_edits <= F.ceil(F.greatest(*lengths) * (1 - min_similarity))
    return within_limit & (2 * xor_bits <= union_bits + 2 * SPARE_BITS)


def _candidate_pair_mask(
    first: np.ndarray, second: np.ndarray, min_similarity: float
) -> np.ndarray:
    """NumPy equivalent of `is_candidate_pair`, for arrays of entries."""
    flanks = [
        (first[side].view("<u8"), second[side].view("<u8"))
        for side in ("before", "after")
    ]
    xor_bits = sum(np.bitwise_count(a ^ b).astype(int) for a, b in flanks)
    union_bits = sum(np.bitwise_count(a | b).astype(int) for a, b in flanks)
    lengths = first["n_chars"], second["n_chars"]
    min_edits = min_alignment_edits(
        first["place"].astype(int) - second["place"], lengths[0] - lengths[1]
    )
    within_limit = min_edits <= np.ceil(np.maximum(*lengths) * (1 - min_similarity))
    return within_limit & (2 * xor_bits <= union_bits + 2 * SPARE_BITS)


def _pack_bands(
    anchors: EditAnchors,
    strides: slice,
    min_similarity: float,
    n_shards: int,
    span: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, BANDING_BATCH_BYTES):
        bands = anchors.bands(batch["text"], min_similarity, strides)
        rows = bands["row"]
        entries = np.zeros(len(bands), _ENTRY_DTYPE)
        for name in ("band", "place", "before", "after"):
            entries[name] = bands[name]
        entries["node"] = batch["node"].to_numpy()[rows]
        entries["n_chars"] = pc.utf8_length(batch["text"]).to_numpy()[rows]
        entries["n_bands"] = np.bincount(rows)[rows]
        if len(entries):
            yield _route_entries(entries, n_shards, span)


def _route_entries(entries: np.ndarray, n_shards: int, span: int) -> pa.RecordBatch:
    """Pack entries into one row per range of `span` shards, keyed by any shard in that range.

    If a band is already known to be oversized, its lowest node carries that flag to the band's
    shard and the others are salted, so a large duplicate cluster does not skew one shard. Routing
    does not depend on the order of the entries, so it is deterministic across task retries.
    """
    entries = entries.take(np.argsort(entries["band"]))
    bucket_offsets = run_offsets(entries["band"])
    nodes = entries["node"]
    sizes = np.diff(bucket_offsets)
    entries["is_crowded"] = np.repeat(
        _oversized_bucket_mask(entries, bucket_offsets), sizes
    )
    is_min_node = nodes == np.repeat(
        np.minimum.reduceat(nodes, bucket_offsets[:-1]), sizes
    )
    salts = nodes * (entries["is_crowded"] & ~is_min_node)
    target_shards = (mix64(entries["band"] ^ salts) % n_shards).astype(np.int64)
    shards = target_shards - target_shards % span + int(mix64(nodes).sum()) % span
    order = np.argsort(shards)
    shard_offsets = run_offsets(shards[order])
    payloads = to_binary_array(entries.take(order), shard_offsets)
    return pa.record_batch(
        [shards[order[shard_offsets[:-1]]], payloads], ["shard", "entries"]
    )


def _unpack_entries(packed: pa.Table) -> np.ndarray:
    return flatten_bytes(packed["entries"].combine_chunks())[0].view(_ENTRY_DTYPE)


def _oversized_bucket_mask(
    entries: np.ndarray, bucket_offsets: np.ndarray
) -> np.ndarray:
    is_flagged = np.logical_or.reduceat(entries["is_crowded"], bucket_offsets[:-1])
    return is_flagged | (np.diff(bucket_offsets) > MAX_BUCKET_SIZE)


def _emit_candidates(entries: np.ndarray, min_similarity: float) -> pa.Table:
    """Return the members of a shard's oversized buckets and distinct candidate pairs of the rest."""
    entries = entries.take(np.argsort(entries["band"]))
    bucket_offsets = run_offsets(entries["band"])
    sizes = np.diff(bucket_offsets)
    is_oversized = _oversized_bucket_mask(entries, bucket_offsets)
    bucket_ids = np.repeat(np.arange(len(sizes)), sizes)
    pair_counts = (
        bucket_offsets[1:][bucket_ids] - np.arange(len(entries)) - 1
    ) * ~is_oversized[bucket_ids]

    candidate_batches = []
    for batch_slice in slices_by_size(pair_counts, COMPARISON_BATCH_SIZE):
        indices = np.arange(batch_slice.start, batch_slice.stop)
        pair_idx = np.array(
            [
                np.repeat(indices, pair_counts[batch_slice]),
                concat_ranges(indices + 1, pair_counts[batch_slice]),
            ]
        )
        candidate_batches.append(
            pair_idx[:, _candidate_pair_mask(*entries.take(pair_idx), min_similarity)]
        )
    candidate_idx = np.concatenate(candidate_batches, axis=1)
    is_oversized |= (
        np.bincount(bucket_ids[candidate_idx[0]], minlength=len(sizes))
        > PAIRS_PER_MEMBER * sizes
    )

    node_pairs = entries["node"][
        candidate_idx[:, ~is_oversized[bucket_ids[candidate_idx[0]]]]
    ]
    min_nodes, max_nodes = np.unique(np.sort(node_pairs, axis=0), axis=1)
    members = entries[is_oversized[bucket_ids]]
    members_table = pa.table(
        {name: members[name].copy() for name in _MEMBER_DTYPE.names}
    )
    pairs_table = pa.table({"node": min_nodes.copy(), "partner": max_nodes.copy()})
    return pa.concat_tables([members_table, pairs_table], promote_options="default")
