"""Remove passages that already appear in an earlier document, using suffix arrays.

This is exact substring deduplication (Lee et al., 2022) without a global index over the corpus:

1. `anchors.find_shared_passages` partitions the candidate passages into shards.
2. A suffix array is built for each block of shards, and `burrows_wheeler.compute_lcp_array` finds
   the runs of suffixes that share a prefix of the minimum length. Within a run, occurrences
   outside the document with the smallest id are duplicates.
3. An oversized shard, such as that of a heavily duplicated text, is split into several blocks. The
   first occurrences of each window in each block are then compared across blocks by aggregation.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from factorloom.llm.anchors import find_shared_passages
from factorloom.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    merge_intervals,
    concat_ranges,
    run_offsets,
)
from factorloom.llm.burrows_wheeler import compute_lcp_array, build_suffix_array
from factorloom.llm.frames import document_key, settle
from factorloom.operators.joins import LookupTable, unique_column_name

# Small shards are indexed together up to this size, at which the arrays still fit in the CPU cache.
BLOCK_BYTES = 56 * 2**10

_SPANS_SCHEMA = "array<struct<start: long, end: long>>"
_MATCHES_SCHEMA = pa.schema(
    {
        "key": pa.struct({"doc_id": pa.int64(), "version": pa.int64()}),
        "window": pa.binary(),
        "spans": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
    }
)


@dataclass(frozen=True)
class RepeatConfig:
    """Substring deduplication settings. Only `min_bytes` affects the result; the rest tune skew.

    Attributes:
        min_bytes: Minimum length of a duplicate substring, in bytes.
        max_shard_bytes: Larger shards are split into blocks of about this size.
        frequent_from: See `anchors.find_shared_passages`.
    """

    min_bytes: int = 50
    max_shard_bytes: int = 2**19
    frequent_from: int = 32

    def __post_init__(self) -> None:
        if self.min_bytes < 1:
            raise ValueError("min_bytes must be positive")


def mark_repeats(docs: DataFrame, config: RepeatConfig = RepeatConfig()) -> DataFrame:
    """Mark bytes covered by a `min_bytes` substring that also occurs under a smaller ``doc_id``.

    Texts are compared as unnormalised UTF-8, and repeats within one document are ignored.
    Adds or replaces the maximal half-open ``repeated_spans`` and the ``kept_bytes`` outside them.

    Every input row is returned once, and null text is treated as empty. Rows with the same id are
    not deduplicated against each other, and rows with a null id are excluded from matching. Long
    texts are searched without truncation, and empty input gives empty output.
    """
    with_spans, spans_col = _with_spans(docs, config)
    text_bytes = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    return with_spans.withColumns(
        {
            "repeated_spans": F.coalesce(spans_col, F.array().cast(_SPANS_SCHEMA)),
            "kept_bytes": _remove_spans(
                text_bytes, F.col(spans_col), _remove_spans_from_bytes, "binary"
            ),
        }
    ).drop(spans_col)


def remove_repeats(docs: DataFrame, config: RepeatConfig = RepeatConfig()) -> DataFrame:
    """Remove the spans found by `mark_repeats` from each document's ``text``.

    Partial UTF-8 characters left at span boundaries are removed, and fully duplicated rows are
    dropped. All other rows are kept, including those with null or empty text.
    """
    with_spans, spans_col = _with_spans(docs, config)
    first_span = F.col(spans_col)[0]
    keep_row = first_span.isNull() | (
        first_span["end"] - first_span["start"] < F.octet_length("text")
    )
    deduped_text = _remove_spans(
        F.col("text"), F.col(spans_col), _remove_spans_from_text, "string"
    )
    return with_spans.where(keep_row).withColumn("text", deduped_text).drop(spans_col)


def _with_spans(docs: DataFrame, config: RepeatConfig) -> tuple[DataFrame, str]:
    """Return `docs` with a column of duplicate spans (null if none), and that column's name."""
    key_col = unique_column_name("key", docs)
    spans_col = unique_column_name("spans", docs)
    spans_df = (
        _find_repeated_spans(docs, config).renamed(key_col, spans_col).join_side()
    )
    return (
        docs.withColumn(key_col, document_key())
        .join(spans_df, key_col, "left")
        .drop(key_col),
        spans_col,
    )


def _remove_spans(
    text: Column, spans: Column, remove_fn: Callable[..., pa.Array], result_type: str
) -> Column:
    """Apply `remove_fn` as an Arrow UDF, sending only texts that have spans to Python."""
    has_spans = spans.isNotNull()
    retained = F.arrow_udf(remove_fn, result_type)(
        F.when(has_spans, text.cast("binary")), spans
    )
    return F.when(has_spans, retained).otherwise(text)


def _find_repeated_spans(docs: DataFrame, config: RepeatConfig) -> LookupTable:
    """Return the ``key`` and merged ``spans`` of each document that contains duplicate text."""
    passages = settle(
        find_shared_passages(docs, config.min_bytes, config.frequent_from).withColumn(
            "n_bytes", F.length("bytes")
        )
    )
    large_shards = LookupTable.of(
        passages.groupBy("shard")
        .agg((F.sum("n_bytes") > config.max_shard_bytes).alias("is_split"))
        .where("is_split")
    )
    # Only large shards get a secondary sort key, so only they can span partitions. Sorting by
    # content hash keeps identical passages adjacent.
    sort_key = F.when(F.col("is_split"), F.struct(F.xxhash64("bytes"), "key", "start"))
    matches = settle(
        large_shards.attach_to(passages, ["shard"], "key", "left")
        .fillna({"is_split": False})
        .withColumn("place", sort_key)
        .repartitionByRange("shard", "place")
        .sortWithinPartitions("shard", "place")
        .drop("place")
        .mapInArrow(partial(_search_blocks, config), from_arrow_schema(_MATCHES_SCHEMA))
    )

    first_occurrences = matches.where("window IS NOT NULL")
    shared_windows = LookupTable.of(
        first_occurrences.groupBy("window")
        .agg(F.min("key.doc_id").alias("least"), F.max("key.doc_id").alias("greatest"))
        .where("least < greatest")
    )
    cross_block_duplicates = shared_windows.attach_to(
        first_occurrences, ["window"], "key"
    ).where("key.doc_id > least")
    return LookupTable.of(
        matches.where("window IS NULL")
        .select("key", "spans")
        .union(cross_block_duplicates.select("key", "spans"))
        .groupBy("key")
        .agg(F.flatten(F.collect_set("spans")).alias("spans"))
        .withColumn("spans", F.arrow_udf(_merge_spans, _SPANS_SCHEMA)("spans"))
    )


def _search_blocks(
    config: RepeatConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in _regroup_into_blocks(batches, config.max_shard_bytes):
        yield from _search_block(block, config.min_bytes)


def _regroup_into_blocks(
    batches: Iterator[pa.RecordBatch], max_shard_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Regroup sorted passages into blocks that end at a shard boundary or inside a split shard."""
    buffer, buffered_bytes, prev_shard = [], 0, None
    for batch in batches:
        start = 0
        columns = [batch[name].to_pylist() for name in ("shard", "is_split", "n_bytes")]
        for row, (shard, is_split, n_bytes) in enumerate(zip(*columns, strict=True)):
            flush_at_boundary = shard != prev_shard and buffered_bytes >= min(
                BLOCK_BYTES, max_shard_bytes
            )
            if flush_at_boundary or (is_split and buffered_bytes >= max_shard_bytes):
                yield pa.concat_batches([*buffer, batch[start:row]])
                buffer, buffered_bytes, start = [], 0, row
            buffered_bytes = buffered_bytes + n_bytes
            prev_shard = shard
        buffer.append(batch[start:])
    if buffered_bytes:
        yield pa.concat_batches(buffer)


def _search_block(block: pa.RecordBatch, window_size: int) -> Iterator[pa.RecordBatch]:
    """Yield a block's duplicate spans (null ``window``), then first occurrences in split shards."""
    data, bounds = flatten_bytes(block["bytes"])
    sizes = np.diff(bounds)
    suffix_array = build_suffix_array(data, window_size)
    run_ids = np.cumsum(
        compute_lcp_array(data, suffix_array, window_size) < window_size
    )

    passage_ids = np.repeat(np.arange(len(block), dtype=np.int32), sizes)
    fits_in_passage = (
        suffix_array + window_size <= bounds[1:][passage_ids[suffix_array]]
    )
    suffix_array = suffix_array[fits_in_passage]
    run_ids = run_ids[fits_in_passage]
    doc_ids = block["key"].field("doc_id").to_numpy()[passage_ids[suffix_array]]
    run_bounds = run_offsets(run_ids)
    min_doc_ids = np.repeat(
        np.minimum.reduceat(doc_ids, run_bounds[:-1]), np.diff(run_bounds)
    )
    block_to_doc_offsets = block["start"].to_numpy() - bounds[:-1]

    def build_matches(
        groups: np.ndarray, positions: np.ndarray, *, with_window: bool
    ) -> pa.RecordBatch:
        """Build one row per run of `groups`. A run's `positions` must ascend within one passage."""
        starts = positions + block_to_doc_offsets[passage_ids[positions]]
        first_positions = positions[run_offsets(groups)[:-1]]
        windows = pa.nulls(len(first_positions), pa.binary())
        if with_window:
            window_bytes = data[
                concat_ranges(
                    first_positions, np.full(len(first_positions), window_size)
                )
            ]
            windows = to_binary_array(
                window_bytes, np.arange(len(first_positions) + 1) * window_size
            )
        keys = block["key"].take(passage_ids[first_positions])
        spans = _build_span_lists(groups, starts, starts + window_size)
        return pa.record_batch([keys, windows, spans], _MATCHES_SCHEMA)

    duplicate_positions = np.sort(suffix_array[doc_ids > min_doc_ids])
    yield build_matches(
        passage_ids[duplicate_positions], duplicate_positions, with_window=False
    )

    is_split = block["is_split"].to_numpy(zero_copy_only=False)
    if is_split.any():
        is_first = (doc_ids == min_doc_ids) & is_split[passage_ids[suffix_array]]
        run_ids, positions = np.divmod(
            np.sort(run_ids[is_first] * len(data) + suffix_array[is_first]), len(data)
        )
        counts = np.diff(run_offsets(run_ids, passage_ids[positions]))
        yield build_matches(
            np.repeat(np.arange(len(counts)), counts), positions, with_window=True
        )


def _build_span_lists(
    groups: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.ListArray:
    """Merge sorted intervals into one list of spans per group."""
    bounds, ends = merge_intervals(groups, starts, ends)
    spans = pa.StructArray.from_arrays([starts[bounds[:-1]], ends], ["start", "end"])
    return pa.ListArray.from_arrays(
        run_offsets(groups[bounds[:-1]]).astype(np.int32), spans
    )


def _merge_spans(lists: pa.Array) -> pa.Array:
    row_ids = pc.list_parent_indices(lists).to_numpy()
    starts, ends = (field.to_numpy() for field in lists.flatten().flatten())
    order = np.lexsort([starts, row_ids])
    return _build_span_lists(row_ids[order], starts[order], ends[order])


def _iter_retained_pieces(
    texts: pa.Array, span_lists: pa.Array
) -> Iterator[list[bytes]]:
    for text, spans in zip(texts, span_lists.to_pylist(), strict=True):
        data = text.as_py() or b""
        bounds = [
            0,
            *(span[field] for span in spans or () for field in ("start", "end")),
            len(data),
        ]
        yield [
            data[start:end]
            for start, end in zip(bounds[::2], bounds[1::2], strict=True)
        ]


def _remove_spans_from_bytes(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
    return pa.array(
        map(b"".join, _iter_retained_pieces(texts, span_lists)), pa.binary()
    )


def _remove_spans_from_text(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
    decoded = (
        "".join(piece.decode(errors="ignore") for piece in pieces)
        for pieces in _iter_retained_pieces(texts, span_lists)
    )
    return pa.array(decoded, pa.string())
