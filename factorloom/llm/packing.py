"""Pack tokenized documents into as few training sequences as possible, without needless splits.

Each task tokenizes its documents and numbers the pieces of each length. One bin-packing plan is
computed for the whole corpus from the length histogram, and a piece's rank then determines its
sequence and offset. The packing is therefore as tight as on a single machine, and no tokens are
shuffled until sequences are assembled.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorloom.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    concat_ranges,
    split_batches,
)
from factorloom.llm.bin_plan import BinGroup, plan_bins
from factorloom.llm.frames import settle
from factorloom.llm.tokens import WordCachingEncoder
from factorloom.operators.joins import LookupTable

TEXT_BATCH_BYTES = 4 * 2**20

_PIECES_SCHEMA = (
    "doc_id long, piece int, start long, length long, serial long, ids binary"
)
_SLOT_COLUMNS = (
    "length",
    "first_rank",
    "end_rank",
    "each",
    "first_sequence",
    "first_offset",
)


def pack_documents(
    docs: DataFrame, tokenizer_file: str, end_id: int, capacity: int = 1024
) -> DataFrame:
    """Assign every document piece to a position in a sequence of at most `capacity` tokens.

    A document is encoded as its token ids followed by `end_id`. It is split only if it exceeds
    `capacity`, and then every piece but the first is full. Returns ``doc_id``, the zero-based
    ``piece``, its ``start`` in the document, ``length``, ``ids`` as little-endian 32-bit integers,
    ``sequence_id`` and the ``offset`` in that sequence. `tokenizer_file` is read on the driver and
    broadcast to the executors.

    A null or empty text is encoded as just `end_id`. Every row is packed, including duplicates and
    rows with a null id. Pieces of equal length are assigned in input order. Other columns are
    ignored, and empty input returns no rows.
    """
    spark = docs.sparkSession
    definition = spark.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )
    pieces = settle(
        docs.select(F.col("doc_id").cast("long"), "text")
        .mapInArrow(
            partial(_tokenize_and_split, definition, end_id, capacity), _PIECES_SCHEMA
        )
        .withColumn("task", F.spark_partition_id())
    )
    piece_counts = LookupTable.of(
        pieces.groupBy("length", "task")
        .count()
        .selectExpr(
            "*",
            "sum(count) OVER (PARTITION BY length ORDER BY task) - count AS earlier",
        )
    )
    # Safe to collect: the histogram has at most `capacity` rows.
    histogram = dict(piece_counts.rows.groupBy("length").agg(F.sum("count")).collect())
    slots = LookupTable.of(
        spark.createDataFrame(_build_slot_table(plan_bins(histogram, capacity)))
    )

    ranked = piece_counts.attach_to(pieces, ["length", "task"], "serial").withColumn(
        "rank", F.expr("earlier + serial")
    )
    return (
        slots.attach_to(ranked, ["length"], "rank")
        .filter("rank >= first_rank AND rank < end_rank")
        .selectExpr(
            "doc_id",
            "piece",
            "start",
            "length",
            "ids",
            "first_sequence + (rank - first_rank) DIV each AS sequence_id",
            "first_offset + (rank - first_rank) % each * length AS offset",
        )
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``length``, ``ids``, ``doc_ids`` and ``offsets``.

    The offsets mark where attention masks and position ids should reset.
    """
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (
        pieces.groupBy("sequence_id")
        .agg(F.sum("length").alias("length"), sorted_pieces.alias("pieces"))
        .selectExpr(
            "sequence_id",
            "length",
            "aggregate(pieces.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
        )
    )


def _tokenize_and_split(
    definition: Broadcast[str],
    end_id: int,
    capacity: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Tokenize documents and split them into pieces of at most `capacity` tokens.

    ``serial`` is the zero-based index of a piece among the task's pieces of the same length.
    """
    encoder = None
    running_counts = np.zeros(capacity + 1, np.int64)
    for batch in split_batches(batches, TEXT_BATCH_BYTES):
        encoder = encoder or WordCachingEncoder(definition.value)
        ids, offsets = encoder.encode(batch["text"])
        ids = np.insert(ids, offsets[1:], end_id).astype("<u4")
        doc_lengths = np.diff(offsets) + 1
        n_pieces = -(-doc_lengths // capacity)
        doc_index = np.repeat(np.arange(len(doc_lengths)), n_pieces)
        piece_index = concat_ranges(np.zeros_like(n_pieces), n_pieces)
        end = (
            doc_lengths[doc_index] - (n_pieces[doc_index] - 1 - piece_index) * capacity
        )
        length = np.minimum(end, capacity)

        batch_counts = np.bincount(length, minlength=capacity + 1)
        serial = np.empty_like(length)
        serial[np.argsort(length, kind="stable")] = concat_ranges(
            running_counts, batch_counts
        )
        running_counts += batch_counts
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_index),
                "piece": piece_index.astype(np.int32),
                "start": end - length,
                "length": length,
                "serial": serial,
                "ids": to_binary_array(ids, lengths_to_offsets(length)),
            }
        )


def _build_slot_table(plan: list[BinGroup]) -> pa.Table:
    """Map rank ranges of each piece length to bins, with ``each`` pieces per bin."""
    rows, next_rank, sequence_id = [], {}, 0
    for contents, n_bins in plan:
        offset = 0
        for length, pieces_per_bin in sorted(contents.items(), reverse=True):
            rank = next_rank.get(length, 0)
            next_rank[length] = rank + n_bins * pieces_per_bin
            rows.append(
                (length, rank, next_rank[length], pieces_per_bin, sequence_id, offset)
            )
            offset += length * pieces_per_bin
        sequence_id += n_bins
    columns = np.array(rows, np.int64).reshape(-1, len(_SLOT_COLUMNS)).T
    return pa.table(dict(zip(_SLOT_COLUMNS, columns, strict=True)))
