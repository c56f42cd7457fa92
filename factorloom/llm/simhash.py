"""Near-duplicate detection with 64-bit SimHash fingerprints and pigeonring filtering.

Fingerprints are split into a ring of ``d + 1`` segments. If two differ in at most ``d`` bits, there
is a starting segment from which every chain of ``n`` consecutive segments differs in at most
``n * d / (d + 1)``, that is ``n - 1`` bits (Qin and Xiao, 2018). The first segments of the chain
form the bucket keys, the next ones prune the candidate pairs in a bucket, and only the remaining
pairs get the full Hamming distance check. There are no false negatives.

Identical fingerprints collapse into one node. Skewed buckets are split into blocks, and each task
emits only a spanning forest of its edges, so large duplicate groups never cause a quadratic shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations, count, islice, pairwise, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factorloom.llm.arrays import lengths_to_offsets, slices_by_size
from factorloom.llm.frames import document_key, deduplicate_by_key, settle
from factorloom.operators.components import connected_components
from factorloom.operators.joins import LookupTable, unique_column_name

FINGERPRINT_BITS = 64
SEED = 42
SHINGLE_BATCH_SIZE = 2**16 - 1
FINGERPRINT_BATCH_SIZE = 2**16

# Bucket keys are made long enough that a bucket averages at most this many unrelated fingerprints.
MEAN_BUCKET_SIZE = 64


@dataclass(frozen=True)
class SimHashConfig:
    """Near-duplicate criteria and search tuning parameters.

    Attributes:
        indexed_segments: Length of the chain that bucket keys cover. By default it grows with the
            number of fingerprints. Like `block_size`, it affects performance but never the result.
        block_size: Oversized buckets are split into blocks of about this many fingerprints.
    """

    shingle_words: int = 4
    max_distance: int = 4
    indexed_segments: int | None = None
    block_size: int = 1024


def simhash(text: str | Column = "text", shingle_words: int = 4) -> Column:
    """Compute the fingerprint as a signed long: the bitwise majority of the shingles' XXH64 hashes.

    Shingles are space-joined words with A-Z lowercased. Duplicates count, and a tie gives 0.
    A text shorter than `shingle_words` is one shingle; long texts are processed in full, in batches.
    A text that is null or has no words has fingerprint 0.
    """

    @F.arrow_udf("long")
    def fingerprint(texts: pa.Array) -> pa.Array:
        encoded = texts.cast(pa.large_binary()).fill_null(b"")
        return pa.array(
            [_compute_fingerprint(item.as_py(), shingle_words) for item in encoded],
            pa.int64(),
        )

    return fingerprint(text)


def group_near_duplicates(
    docs: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (its group's minimum id).

    Groups are connected components, so matches are transitive. Duplicate rows are preserved. A row
    with a null id is matched like any other but never supplies the group's id. Other columns are
    ignored, and empty input gives empty output.
    """
    grouped = _with_group_representatives(docs, config)
    return grouped.selectExpr(
        "key.doc_id", "fingerprint", "leader.doc_id AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Keep exactly one unchanged row, with the minimum id, per `group_near_duplicates` group."""
    key_col = unique_column_name("key", docs)
    grouped = settle(_with_group_representatives(docs, config))
    duplicate_keys = LookupTable.of(
        grouped.filter("key != leader").select(F.col("key").alias(key_col)).distinct()
    )
    distinct_docs = deduplicate_by_key(
        docs.withColumn(key_col, document_key()), key_col, grouped.select("key")
    )
    return distinct_docs.join(duplicate_keys.join_side(), key_col, "left_anti").drop(
        key_col
    )


def find_spanning_edges(
    fingerprints: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return edges ``a``, ``b`` between distinct ``fingerprint`` values.

    The edges produce the same connected components as the full set of near-duplicate pairs.
    """
    chain_length = config.indexed_segments or _choose_chain_length(
        fingerprints.count(), config.max_distance
    )
    bucket_exprs = [
        f"struct({mask_id} AS mask, {first_segment} AS first_segment, fingerprint & {mask}L AS bits)"
        for mask_id, (first_segment, mask) in enumerate(
            bucket_masks(config.max_distance, chain_length)
        )
    ]
    entries = fingerprints.selectExpr(
        "fingerprint", f"explode(array({', '.join(bucket_exprs)})) bucket"
    )
    skewed_buckets = LookupTable.of(
        entries.groupBy("bucket")
        .agg(F.expr(f"ceil(count(*) / {config.block_size}) AS n_blocks"))
        .filter("n_blocks > 2")
    )
    # A cell is one comparison group: a pair of blocks from a skewed bucket, or any other bucket.
    cells = (
        skewed_buckets.attach_to(entries, ["bucket"], "fingerprint", "left")
        .selectExpr(
            "fingerprint",
            "bucket",
            "coalesce(pmod(xxhash64(fingerprint), n_blocks), -1) AS own",
            "explode(sequence(0, coalesce(n_blocks, 1) - 1)) AS other",
        )
        .filter("own != other")
        .groupBy("bucket", F.least("own", "other"), F.greatest("own", "other"))
        .agg(F.collect_list("fingerprint").alias("members"))
        .filter("size(members) > 1")
        .select("bucket.first_segment", "members")
    )
    return cells.mapInArrow(
        partial(_find_cell_edges, config.max_distance, chain_length), "a long, b long"
    )


def segment_masks(max_distance: int) -> list[int]:
    """Return the bit masks of ``max_distance + 1`` segments of nearly equal width."""
    if not 0 <= max_distance < FINGERPRINT_BITS // 2:
        raise ValueError(
            f"max_distance must be at least 0 and below {FINGERPRINT_BITS // 2}"
        )
    bounds = [
        FINGERPRINT_BITS * index // (max_distance + 1)
        for index in range(max_distance + 2)
    ]
    return [2**high - 2**low for low, high in pairwise(bounds)]


def bucket_masks(max_distance: int, chain_length: int) -> list[tuple[int, int]]:
    """Return (first segment, signed mask) tuples; any near-duplicate pair is equal under some mask.

    In a viable chain the first segment matches exactly and the next ``n`` differ in at most ``n``
    bits, so at most ``n`` of their halves differ. Each choice of differing halves gives one mask
    that covers the remaining bits.
    """
    segments = segment_masks(max_distance)
    masks = []
    for first_segment, segment in enumerate(segments):
        next_segments = (segments[first_segment + 1 :] + segments[:first_segment])[
            : chain_length - 1
        ]
        halves = [
            half
            for next_segment in next_segments
            for half in _split_segment(next_segment)
        ]
        for differing in combinations(range(len(halves)), len(next_segments)):
            if all(half >= 2 * n_before for n_before, half in enumerate(differing)):
                mask = segment + sum(halves) - sum(halves[half] for half in differing)
                masks.append((first_segment, int(np.uint64(mask).astype(np.int64))))
    return masks


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(SEED)), ">u8"
    )
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    for start in range(0, len(hashes), SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, FINGERPRINT_BITS).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), signed=True
    )


def _with_group_representatives(docs: DataFrame, config: SimHashConfig) -> DataFrame:
    """Return each row's ``key``, ``fingerprint`` and group representative key (``leader``)."""
    fingerprint = simhash("text", config.shingle_words)
    doc_fingerprints = settle(
        docs.select(document_key().alias("key"), fingerprint.alias("fingerprint"))
    )
    min_key = F.expr("min(struct(key.doc_id IS NULL AS has_no_id, key)) AS least")
    nodes = settle(doc_fingerprints.groupBy("fingerprint").agg(min_key))

    edges = find_spanning_edges(nodes.select("fingerprint"), config).distinct()
    components = connected_components(edges.toDF("symbol_a", "symbol_b"))
    connected_nodes = components.toDF("fingerprint", "component").join(
        nodes, "fingerprint"
    )
    representatives = LookupTable.of(
        connected_nodes.groupBy("component").agg(F.expr("min(least).key AS leader"))
    )
    assignments = representatives.attach_to(
        connected_nodes, ["component"], "fingerprint"
    ).select("fingerprint", "leader")
    all_assignments = nodes.join(assignments, "fingerprint", "left").selectExpr(
        "fingerprint", "coalesce(leader, least.key) AS leader"
    )
    return LookupTable.of(all_assignments).attach_to(
        doc_fingerprints, ["fingerprint"], "key"
    )


def _split_segment(segment: int) -> tuple[int, int]:
    lower = segment & (segment >> (segment.bit_count() // 2))
    return lower, segment - lower


def _choose_chain_length(n_fingerprints: int, max_distance: int) -> int:
    n_segments = max_distance + 1
    for chain_length in range(2, n_segments):
        key_bits = FINGERPRINT_BITS / n_segments * (chain_length + 1) / 2
        if n_fingerprints <= MEAN_BUCKET_SIZE * 2**key_bits:
            return chain_length
    return n_segments


def _find_cell_edges(
    max_distance: int, indexed: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = batch["members"].value_lengths().to_numpy()
        for rows in slices_by_size(sizes, FINGERPRINT_BATCH_SIZE):
            members = batch["members"][rows].flatten().to_numpy()
            fingerprints, node_ids = np.unique(members, return_inverse=True)
            roots = np.arange(len(fingerprints))
            for left, right in _find_close_pairs(batch[rows], max_distance, indexed):
                roots = _union_sets(roots, node_ids[left], node_ids[right])
            is_child = roots != np.arange(len(fingerprints))
            yield pa.record_batch(
                {"a": fingerprints[roots[is_child]], "b": fingerprints[is_child]}
            )


def _find_close_pairs(
    cells: pa.RecordBatch, max_distance: int, indexed: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices of near-duplicate pairs within each cell, by increasing index offset."""
    segments = np.array(segment_masks(max_distance), np.uint64)
    chain_masks = np.array(
        [np.cumsum(np.roll(segments, -start)) for start in range(len(segments))]
    )
    sizes = cells["members"].value_lengths().to_numpy()
    members = cells["members"].flatten().to_numpy().view(np.uint64)
    first_segments = np.repeat(cells["first_segment"].to_numpy(), sizes)
    cell_ends = np.repeat(lengths_to_offsets(sizes)[1:], sizes)

    active = np.arange(len(members))
    for offset in count(1):
        left = active = active[active + offset < cell_ends[active]]
        if not len(left):
            return
        diff_bits = members[left] ^ members[left + offset]
        for length in range(indexed, len(segments)):
            chain_distance = np.bitwise_count(
                diff_bits & chain_masks[first_segments[left], length - 1]
            )
            is_viable = chain_distance <= length * max_distance // len(segments)
            left = left[is_viable]
            diff_bits = diff_bits[is_viable]
        left = left[np.bitwise_count(diff_bits) <= max_distance]
        yield left, left + offset


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge each pair's sets (union-find). `roots` maps each node to the minimum of its set."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots
