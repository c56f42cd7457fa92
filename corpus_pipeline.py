"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage is a function of ``(spark, docs, sf_dir)``, where `sf_dir` contains ``documents.parquet``
and ``labels.parquet``. Every stage except the last preserves its input columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorloom.llm.frames import settle
from factorloom.llm.queries import (
    fit_classifier,
    mix_sources,
    pack_with_checksums,
    read_table,
)
from factorloom.llm.repeats import remove_repeats
from factorloom.llm.simhash import drop_near_duplicates
from factorloom.session import delete_spooled, run_with_spool_cleanup


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labels and drop the documents it rejects.

    Null text is scored as empty text, and all documents are kept if there are no usable labels.
    Long texts are not truncated, duplicate rows are kept or dropped together, and empty input
    returns an empty result.
    """
    return fit_classifier(docs, read_table(spark, sf_dir, "labels")).keep_accepted(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate with SimHash, keeping the lowest document id in each near-duplicate cluster.

    Exact duplicate rows are also removed, and all texts with no words form one cluster. Long texts
    are fingerprinted in full, and empty input returns an empty result.
    """
    return drop_near_duplicates(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove substrings of 50 bytes or more found in an earlier document, and update ``n_chars``.

    Documents whose entire text is removed are dropped. Null texts, empty texts and duplicate rows
    are kept. Long texts are searched in full, and empty input returns an empty result.
    """
    deduplicated_df = remove_repeats(docs)
    if "n_chars" not in docs.columns:
        return deduplicated_df
    return deduplicated_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample the sources to their target weights, emitting each row zero to three times.

    A null source is weighted like any other, and texts with no words are dropped. Long texts are
    never split, duplicate rows count separately, and empty input returns an empty result.
    """
    return mix_sources(docs).documents()


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including duplicates, and pack the chunks into 1,024-token sequences.

    Null or empty text yields only the end-of-document token. Long texts are split into chunks, and
    empty input returns an empty result.
    """
    return pack_with_checksums(docs)


STAGES = [
    ("quality_classifier", filter_quality),
    ("simhash_near_dedup", drop_copies),
    ("suffix_array_dedup", cut_repeats),
    ("source_mixing", mix),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages, materializing intermediate results as Parquet in the shared directory.

    A stage's temporary tables and intermediate input are deleted once its output is written.
    """
    docs, previous_outputs = read_table(spark, sf_dir, "documents"), []
    for _, stage in STAGES[:-1]:
        docs = run_with_spool_cleanup(spark, lambda: settle(stage(spark, docs, sf_dir)))
        delete_spooled(*previous_outputs)
        previous_outputs = [docs]
    return STAGES[-1][1](spark, docs, sf_dir)
