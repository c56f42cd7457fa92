"""Evaluate fingerprints on a corpus by comparing each text with an edited and an unrelated one."""

from __future__ import annotations

import zlib
from collections.abc import Callable
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from factorloom.llm.edit_copies import verified_similarity
from factorloom.llm.edit_embedding import EditEmbedding
from factorloom.llm.frames import null_to_empty

RANGES_PER_PARTITION = 8


def run_edit_trials(
    docs: DataFrame,
    edit: Callable[[str, str], str],
    embedding: EditEmbedding = EditEmbedding(),
) -> DataFrame:
    """Return each text's fingerprint and its similarity to the edited text and the next document.

    `edit` receives a text and the text with the next id, wrapping from the last to the first. The
    last three columns report banding and verification: whether each pair shares a band, and the
    exact edit similarity of the next document if it shares a band and is a near-duplicate.

    Null texts are treated as empty, and long texts are not truncated. Null ids sort first, and rows
    with the same id are ordered deterministically. Other columns are ignored, and empty input
    returns no rows.
    """

    @F.arrow_udf("sha256 string, fingerprint binary")
    def edit_and_fingerprint(packed: pa.Array, next_packed: pa.Array) -> pa.Array:
        texts = [
            edit(*map(_decompress_text, pair)).encode()
            for pair in zip(packed, next_packed, strict=True)
        ]
        digests = [sha256(text).hexdigest() for text in texts]
        fingerprints = [
            row.tobytes() for row in embedding.samples(pa.array(texts, pa.string()))
        ]
        return pa.StructArray.from_arrays(
            [digests, fingerprints], ["sha256", "fingerprint"]
        )

    text = null_to_empty("text")
    docs = docs.select(
        "doc_id",
        F.length(text).cast("long").alias("n_chars"),
        embedding.fingerprint(text).alias("own"),
        F.arrow_udf(_compress, "binary")(text).alias("packed"),
    )
    trials = _with_next_document(docs).withColumn(
        "edited", edit_and_fingerprint("packed", "next.packed")
    )
    original_fp = F.col("own")
    edited_fp = F.col("edited.fingerprint")
    next_fp = F.col("next.own")

    def shares_band(other_fp: Column) -> Column:
        return F.arrays_overlap(embedding.bands(original_fp), embedding.bands(other_fp))

    candidate_texts = [
        F.arrow_udf(_decompress, "string")(
            F.when(F.col("next_shares_band"), F.col(column))
        )
        for column in ("packed", "next.packed")
    ]
    return trials.withColumn("next_shares_band", shares_band(next_fp)).select(
        "doc_id",
        "n_chars",
        F.col("edited.sha256").alias("edited_sha256"),
        F.lower(F.hex(original_fp)).alias("fingerprint"),
        F.lower(F.hex(edited_fp)).alias("edited_fingerprint"),
        embedding.likeness(original_fp, edited_fp).alias("near_edited"),
        embedding.likeness(original_fp, next_fp).alias("near_next"),
        shares_band(edited_fp).alias("edited_shares_band"),
        "next_shares_band",
        verified_similarity(*candidate_texts).alias("next_similarity"),
    )


def _compress(texts: pa.Array) -> pa.Array:
    """Compress texts with zlib, as all are shuffled and the shuffle codec barely shrinks prose."""
    return pa.array([zlib.compress(text.as_buffer(), 1) for text in texts], pa.binary())


def _decompress(packed: pa.Array) -> pa.Array:
    return pa.array(
        [_decompress_text(item) if item.is_valid else None for item in packed],
        pa.string(),
    )


def _decompress_text(packed: pa.Scalar) -> str:
    return zlib.decompress(packed.as_buffer()).decode()


def _with_next_document(docs: DataFrame) -> DataFrame:
    """Add ``next``, the row with the next id (wrapping around to the first), in one shuffle.

    Ids are range-partitioned at quantiles, so every boundary is an existing id. The first row of
    each range is also replicated to the previous range. Null ids sort first.
    """
    sort_key = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63)))
    n_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_ranges = RANGES_PER_PARTITION * n_partitions
    fractions_sql = ", ".join(f"{i}D / {n_ranges}" for i in range(n_ranges))
    quantiles = F.percentile_approx(
        sort_key, F.expr(f"array({fractions_sql})"), 10 * n_ranges
    )
    boundaries = np.unique(np.array(docs.agg(quantiles).first()[0] or [0], np.int64))

    @F.arrow_udf("long")
    def encode_range_index(sort_keys: pa.Array) -> pa.Array:
        """Return twice the range index, plus one unless the id is the first of its range."""
        ids = sort_keys.to_numpy()
        return pa.array(
            np.searchsorted(boundaries, ids)
            + np.searchsorted(boundaries, ids, "right")
            - 1
        )

    original = "struct(half_step DIV 2 AS range, false AS is_lent)"
    replica = f"struct(pmod(half_step DIV 2 - 1, {len(boundaries)}) AS range, true AS is_lent)"
    range_window = Window.partitionBy("range").orderBy("is_lent", "doc_id", "packed")
    return (
        docs.withColumn("half_step", encode_range_index(sort_key))
        .selectExpr(
            "*",
            f"inline(if(half_step % 2 = 0, array({original}, {replica}), array({original})))",
        )
        .withColumn("next", F.lead(F.struct(*docs.columns)).over(range_window))
        .filter("NOT is_lent")
    )
