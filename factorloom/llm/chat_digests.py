"""Compute round-trip checksums to verify that formatting preserves turns and loss-span text."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import sha256
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from factorloom.llm.chat import format_log, parse_turns, unescape

DIGEST_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)


def compute_conversation_digests(turns: DataFrame) -> DataFrame:
    """Format a log, then hash the turns and loss-span text parsed back from each conversation.

    Nulls, duplicates and other edge cases are handled as in `format_log`.
    """
    parts = format_log(turns)
    split_parts = parts.where("NOT is_whole")
    sorted_parts = split_parts.repartition("tree_id").sortWithinPartitions(
        "tree_id", "part"
    )
    schema = from_arrow_schema(DIGEST_SCHEMA)
    whole_digests = parts.where("is_whole").mapInArrow(_digest_batches, schema)
    return whole_digests.unionByName(sorted_parts.mapInArrow(_digest_batches, schema))


def _digest_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute one digest row per conversation.

    SHA-256 is sequential, so a conversation's parts must stream through a single task in order.
    """
    parts = (row for batch in batches for row in batch.to_pylist())
    digests = (
        _digest_conversation(*group) for group in groupby(parts, itemgetter("tree_id"))
    )
    for rows in batched(digests, 4096):
        yield pa.RecordBatch.from_pylist(list(rows), DIGEST_SCHEMA)


def _digest_conversation(conv_id: int | None, parts: Iterable[dict]) -> dict:
    turns_hash, loss_hash = sha256(), sha256()
    n_turns = loss_chars = formatted_chars = 0
    for part in parts:
        formatted = part["formatted"]
        formatted_chars += len(formatted)
        for role, text in parse_turns(formatted):
            turns_hash.update(f"{role}\n{text}\n".encode())
            n_turns += 1
        for span in part["loss_spans"]:
            text = unescape(formatted[span["start"] : span["end"]])
            loss_hash.update(text.encode())
            loss_chars += len(text)
    values = (
        conv_id,
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
    )
    return dict(zip(DIGEST_SCHEMA.names, values, strict=True))
