"""Shard a corpus so that identical byte windows always land in the same shard.

A window's anchor is the minimum hash over its fixed-length substrings, so identical windows have
the same anchor (Schleimer, Wilkerson and Aiken, 2003). An anchor unique to one document cannot be
part of a duplicate, which filters out most of a corpus without shuffling any text.

All other windows are routed to the shard of their anchor's first occurrence. The first occurrences
of a duplicated passage's anchors are adjacent, so the passage is shuffled as a contiguous range.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from factorloom.llm.arrays import (
    GOLDEN_GAMMA,
    flatten_bytes,
    merge_intervals,
    concat_ranges,
    run_offsets,
    mix64,
    split_batches,
)
from factorloom.llm.frames import document_key, settle

# Bytes of text per anchor bucket, and per batch of anchors packed for the shuffle.
BUCKET_TEXT_BYTES = 4 * 2**20
HASH_BATCH_BYTES = 2**15

# Maximum number of packed rows per batch. Higher bucket counts require extra relay shuffles.
FAN_OUT = 512

# A shard owns the anchors first seen in a document range of this size. Passages split on it too.
SHARD_SPAN = 4096
MAX_SEGMENT_WINDOWS = 128

# A segment is a run of consecutive windows with the same anchor.
_SEGMENT_DTYPE = [("doc_id", "<i8"), ("start", "<i4"), ("n_windows", "u1")]
_ANCHORED_DTYPE = np.dtype([*_SEGMENT_DTYPE, ("anchor", "<u4"), ("is_frequent", "?")])
_ROUTED_DTYPE = np.dtype([*_SEGMENT_DTYPE, ("shard", "<i8")])
_FREQUENT_SHARD = 0

_PACKED_SCHEMA = "bucket int, planes binary"
_CUTS_SCHEMA = "doc_id long, cuts array<struct<shard: long, start: long, end: long>>"
_PASSAGES_SCHEMA = (
    "shard long, key struct<doc_id: long, version: long>, start long, bytes binary"
)


def find_shared_passages(
    docs: DataFrame, window: int, frequent_from: int = 32
) -> DataFrame:
    """Return passages that cover every window occurring in more than one document.

    Each row has the ``shard``, the document ``key``, and the passage's ``start`` byte offset and
    ``bytes``. An anchor that occurs at least `frequent_from` times in a batch is salted across all
    buckets and routed to a fixed shard, so heavily duplicated text does not skew any bucket.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text").filter(
        F.col("doc_id").isNotNull() & (F.octet_length("text") >= window)
    )
    n_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_buckets = max(
        n_bytes // BUCKET_TEXT_BYTES, docs.sparkSession.sparkContext.defaultParallelism
    )
    anchored = texts.mapInArrow(
        partial(_pack_anchors, window, n_buckets, frequent_from), _PACKED_SCHEMA
    )
    by_anchor = _shuffle_to_buckets(anchored, _ANCHORED_DTYPE, n_buckets)
    routed = by_anchor.applyInArrow(
        lambda group: _route_shared_anchors(group, n_buckets), _PACKED_SCHEMA
    )
    by_document = _shuffle_to_buckets(routed, _ROUTED_DTYPE, n_buckets)
    cuts = settle(
        by_document.applyInArrow(
            lambda group: _merge_segments(group, window), _CUTS_SCHEMA
        )
    )
    candidates = texts.join(cuts, "doc_id").select(
        document_key().alias("key"), "text", "cuts"
    )
    return candidates.mapInArrow(_extract_passages, _PASSAGES_SCHEMA)


def compute_window_anchors(data: np.ndarray, window: int) -> np.ndarray:
    """Return the anchor of every full window in `data`, indexed by start offset."""
    hashes = data.astype(np.uint64)
    width = 1
    factor = int(GOLDEN_GAMMA)
    # Longer substrings have fewer chance matches; shorter ones are shared by more windows.
    while 3 * width <= window:
        hashes = hashes[:-width] * np.uint64(factor) + hashes[width:]
        width, factor = 2 * width, factor**2 % 2**64
    hashes *= GOLDEN_GAMMA
    n_covered, n_substrings = 1, window - width + 1
    while step := min(n_covered, n_substrings - n_covered):
        hashes = np.minimum(hashes[:-step], hashes[step:])
        n_covered += step
    return hashes


def _compute_segments(
    batch: pa.RecordBatch, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return segments and their 64-bit mixed anchors. Each text needs at least `window` bytes."""
    data, offsets = flatten_bytes(batch["text"])
    ends = offsets[1:] - window + 1
    n_splits = -(-(ends - offsets[:-1]) // MAX_SEGMENT_WINDOWS)
    split_offsets = (
        concat_ranges(np.zeros_like(n_splits), n_splits) * MAX_SEGMENT_WINDOWS
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[np.repeat(offsets[:-1], n_splits) + split_offsets] = is_boundary[
        ends
    ] = True

    anchor_chunks = []
    for start in range(0, ends[-1], HASH_BATCH_BYTES):
        anchors = compute_window_anchors(
            data[start : start + HASH_BATCH_BYTES + window], window
        )
        is_boundary[start + 1 : start + len(anchors)] |= anchors[1:] != anchors[:-1]
        chunk = anchors[:HASH_BATCH_BYTES]
        anchor_chunks.append(mix64(chunk[is_boundary[start : start + len(chunk)]]))

    boundaries = np.flatnonzero(is_boundary)
    first, last = np.searchsorted(boundaries, [offsets[:-1], ends])
    segment_idx = concat_ranges(first, last - first)
    segments = np.zeros(len(segment_idx), _ANCHORED_DTYPE)
    segments["doc_id"] = np.repeat(batch["doc_id"].to_numpy(), last - first)
    segments["start"] = boundaries[segment_idx] - np.repeat(offsets[:-1], last - first)
    segments["n_windows"] = np.diff(boundaries)[segment_idx]
    return segments, np.concatenate(anchor_chunks)[segment_idx]


def _pack_anchors(
    window: int, n_buckets: int, frequent_from: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Bucket segments by the high 32 bits of their anchor and store the low 32 bits.

    Hash collisions only add candidates.
    """
    for batch in split_batches(batches, BUCKET_TEXT_BYTES):
        segments, anchors = _compute_segments(batch, window)
        segments["anchor"] = anchors.astype(np.uint32)
        buckets = anchors >> 32

        order = np.argsort(anchors)
        offsets = run_offsets(anchors[order])
        is_frequent = np.diff(offsets) >= frequent_from
        run_starts = offsets[:-1][is_frequent]
        counts = np.diff(offsets)[is_frequent]
        segments["is_frequent"][order[concat_ranges(run_starts, counts)]] = True
        # Leave one occurrence unsalted so that occurrences from other batches are flagged too.
        salted_idx = order[concat_ranges(run_starts + 1, counts - 1)]
        buckets[salted_idx] = mix64(segments["doc_id"][salted_idx])
        yield _pack_for_relay(
            segments, buckets % n_buckets, _initial_bucket_span(n_buckets)
        )


def _route_shared_anchors(packed: pa.Table, n_buckets: int) -> pa.Table:
    """Assign shards to segments with a frequent or cross-document anchor; rebucket by document."""
    segments = _unpack_records(packed, _ANCHORED_DTYPE)
    order = np.argsort(segments["anchor"])
    counts = np.diff(run_offsets(segments["anchor"][order]))
    is_repeated = np.repeat(counts > 1, counts) | segments["is_frequent"][order]
    segments = segments.take(order[is_repeated])
    segments = segments.take(
        np.lexsort([segments[name] for name in ("start", "doc_id", "anchor")])
    )

    offsets = run_offsets(segments["anchor"])
    first = segments.take(offsets[:-1])
    last = segments.take(offsets[1:] - 1)
    is_frequent = np.logical_or.reduceat(segments["is_frequent"], offsets[:-1])
    shards = mix64(first["doc_id"]).view(np.int64) + first["start"] // SHARD_SPAN

    routed = np.empty(len(segments), _ROUTED_DTYPE)
    for name, _ in _SEGMENT_DTYPE:
        routed[name] = segments[name]
    routed["shard"] = np.repeat(
        np.where(is_frequent, _FREQUENT_SHARD, shards), np.diff(offsets)
    )
    shared = routed[
        np.repeat(is_frequent | (first["doc_id"] != last["doc_id"]), np.diff(offsets))
    ]
    buckets = mix64(shared["doc_id"]) % n_buckets
    return pa.table(_pack_for_relay(shared, buckets, _initial_bucket_span(n_buckets)))


def _merge_segments(packed: pa.Table, window: int) -> pa.Table:
    """Merge adjacent segments of the same shard into passage byte ranges for each document."""
    segments = _unpack_records(packed, _ROUTED_DTYPE)
    segments = segments.take(
        np.lexsort([segments[name] for name in ("start", "shard", "doc_id")])
    )
    starts = segments["start"].astype(np.int64)
    sizes = np.diff(
        run_offsets(segments["doc_id"], segments["shard"], starts // SHARD_SPAN)
    )
    group_ids = np.repeat(np.arange(len(sizes)), sizes)
    offsets, ends = merge_intervals(group_ids, starts, starts + segments["n_windows"])

    first_idx = offsets[:-1]
    fields = [segments["shard"][first_idx], starts[first_idx], ends + window - 1]
    cuts = pa.StructArray.from_arrays(fields, ["shard", "start", "end"])
    doc_ids = segments["doc_id"][first_idx]
    doc_offsets = run_offsets(doc_ids).astype(np.int32)
    cuts_by_doc = pa.ListArray.from_arrays(doc_offsets, cuts)
    return pa.table({"doc_id": doc_ids[doc_offsets[:-1]], "cuts": cuts_by_doc})


def _extract_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Slice each text into passages using the byte ranges in ``cuts``.

    Texts with the same id also get each other's ranges, which only adds candidates.
    """
    for batch in split_batches(batches, BUCKET_TEXT_BYTES):
        texts = batch["text"].cast(pa.large_binary()).to_pylist()
        rows = np.repeat(np.arange(len(batch)), batch["cuts"].value_lengths())
        shards, starts, ends = batch["cuts"].flatten().flatten()
        cuts = zip(rows.tolist(), starts.to_pylist(), ends.to_pylist(), strict=True)
        passages = [texts[row][start:end] for row, start, end in cuts]
        yield pa.record_batch(
            {
                "shard": shards,
                "key": batch["key"].take(rows),
                "start": starts,
                "bytes": passages,
            }
        )


def _initial_bucket_span(n_buckets: int) -> int:
    """Return the number of buckets that share a packed row in the first shuffle."""
    span = 1
    while span * FAN_OUT < n_buckets:
        span *= FAN_OUT
    return span


def _pack_for_relay(
    records: np.ndarray, buckets: np.ndarray, span: int
) -> pa.RecordBatch:
    """Pack one row per range of `span` buckets, keyed by a relay bucket within that range.

    The relay varies by batch, so each relay receives about as many records as a final bucket.
    """
    if span == 1:
        return _pack_records(records, buckets)
    bucketed = np.empty(len(records), _bucketed_dtype(records.dtype))
    bucketed["record"], bucketed["bucket"] = records, buckets
    salt = int(mix64(records["doc_id"] + records["start"]).sum()) % span
    return _pack_records(bucketed, buckets // span * span + salt)


def _shuffle_to_buckets(
    packed: DataFrame, dtype: np.dtype, n_buckets: int
) -> GroupedData:
    """Group packed rows by final bucket, adding as many relay shuffles as needed."""

    def add_relay_stage(df: DataFrame, span: int) -> DataFrame:
        def repack(group: pa.Table) -> pa.Table:
            bucketed = _unpack_records(group, _bucketed_dtype(dtype))
            return pa.table(
                _pack_for_relay(bucketed["record"].copy(), bucketed["bucket"], span)
            )

        return df.groupBy("bucket").applyInArrow(
            lambda group: repack(group), _PACKED_SCHEMA
        )

    span = _initial_bucket_span(n_buckets)
    while span := span // FAN_OUT:
        packed = add_relay_stage(packed, span)
    return packed.groupBy("bucket")


def _bucketed_dtype(dtype: np.dtype) -> np.dtype:
    return np.dtype([("record", dtype), ("bucket", "<u4")])


def _pack_records(records: np.ndarray, buckets: np.ndarray) -> pa.RecordBatch:
    """Serialize records to one row per bucket as byte planes, which compress well in a shuffle."""
    buckets = buckets.astype(np.min_scalar_type(buckets.max(initial=0)))
    order = np.argsort(buckets, kind="stable")
    offsets = run_offsets(buckets[order])
    raw = records.view(np.uint8).reshape(-1, records.itemsize)
    planes = [
        raw.take(order[start:end], axis=0).T.tobytes()
        for start, end in pairwise(offsets)
    ]
    bucket_ids = buckets[order[offsets[:-1]]].astype(np.int32)
    return pa.record_batch(
        {"bucket": bucket_ids, "planes": pa.array(planes, pa.binary())}
    )


def _unpack_records(packed: pa.Table, dtype: np.dtype) -> np.ndarray:
    planes = [
        np.frombuffer(payload.as_buffer(), np.uint8) for payload in packed["planes"]
    ]
    raw = np.concatenate(
        [chunk.reshape(dtype.itemsize, -1).T.ravel() for chunk in planes]
    )
    return raw.view(dtype)
