"""Predefined queries that run the text operators on full tables, each taking (spark, data_dir).

`data_dir` contains ``documents.parquet``, ``labels.parquet`` and ``pages.parquet``.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from factorloom.llm.collocations import top_collocations
from factorloom.llm.edit_copies import cluster_by_edit_distance
from factorloom.llm.manifest import build_manifest, proof_digest
from factorloom.llm.mixing import MixPlan, assign_round_robin_weights, plan_mix
from factorloom.llm.packing import pack_documents
from factorloom.llm.personal_data import (
    PersonalDataTagger,
    find_personal_data,
    format_spans,
)
from factorloom.llm.personal_examples import generate_labelled_examples
from factorloom.llm.personal_patterns import PATTERNS
from factorloom.llm.quality_classifier import QualityClassifier
from factorloom.llm.quality_rules import assess_quality
from factorloom.llm.repeats import mark_repeats
from factorloom.llm.simhash import group_near_duplicates
from factorloom.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlModel,
    UrlRule,
    classify_urls,
    labels_from_rules,
)
from factorloom.llm.warc import build_page_index, read_warc, write_warc
from factorloom.session import new_scratch_dir

SOURCE_WEIGHTS = (1, 2, 3)
TOKENIZER_FILE = "byte_bpe_50k.json"
END_OF_DOCUMENT_ID = 2
SEQUENCE_TOKENS = 1024
PHRASES_PER_LANGUAGE = 2000
PRESUMED_ALLOWED_PERCENT = 50
URL_RULES = (
    UrlRule(ALLOW, "com", "/"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a corpus-sized data mix."""
    return mix_sources(read_table(spark, data_dir, "documents")).usage()


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sequence, offset and token id checksum of every packed document piece."""
    return pack_with_checksums(read_table(spark, data_dir, "documents")).drop("ids")


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts, whether it is too short or repetitive, and failed rules."""
    docs = read_table(spark, data_dir, "documents")
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return (
        docs.select("doc_id", assess_quality("text").alias("report"))
        .select("doc_id", "report.counts.*", "report.kept", "report.failed")
        .selectExpr(
            "doc_id",
            *count_columns,
            "n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed",
            "kept",
            "array_join(failed, ',') AS failed_rules",
        )
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, read them back, and return the page index."""
    archive_dir = new_scratch_dir(spark, "archives")
    write_warc(read_table(spark, data_dir, "pages"), archive_dir)
    return build_page_index(read_warc(spark, archive_dir)).drop("url")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted quality score and whether it is in the holdout set."""
    docs = read_table(spark, data_dir, "documents")
    classifier = fit_classifier(docs, read_table(spark, data_dir, "labels"))
    return docs.select(
        "doc_id",
        is_held_out().alias("held_out"),
        classifier.score("text").alias("score"),
    ).withColumn("predicted", F.expr("int(score >= 0.5)"))


def edit_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose texts are at least 80 percent similar by edit distance."""
    return cluster_by_edit_distance(read_table(spark, data_dir, "documents"))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex-encoded SimHash fingerprint and its near-duplicate group."""
    groups = group_near_duplicates(read_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.expr("lower(lpad(hex(fingerprint), 16, '0'))")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document substring deduplication counts and a digest of the retained bytes."""
    return mark_repeats(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "bigint(coalesce(octet_length(text), 0)) AS n_bytes",
        "aggregate(repeated_spans, 0L, (n, span) -> n + span.end - span.start) AS n_removed",
        "bigint(size(repeated_spans)) AS n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL by rule, falling back to a tree model trained on the rule labels."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    model = UrlModel.fit(labels_from_rules(pages, URL_RULES, PRESUMED_ALLOWED_PERCENT))
    classified = classify_urls(pages, URL_RULES, model)
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "block_score"
    )


def best_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return top collocations per language, with phrase count ``a``, part counts ``l``, ``r``."""
    top_phrases = top_collocations(
        read_table(spark, data_dir, "documents"), PHRASES_PER_LANGUAGE
    )
    return top_phrases.selectExpr(
        "lang",
        "rank",
        "phrase",
        "count AS a",
        "left_count AS l",
        "right_count AS r",
        "lang_words AS n",
        "score",
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII pattern match counts and digest, plus pattern and tagger spans."""
    docs = read_table(spark, data_dir, "documents")
    detections = find_personal_data(
        docs, PersonalDataTagger.fit(generate_labelled_examples(docs))
    )
    count_columns = [
        F.expr(
            f"bigint(size(filter(pattern_spans, span -> span.kind = '{kind}'))) AS n_{kind}"
        )
        for kind in PATTERNS
    ]
    return detections.select(
        "doc_id",
        *count_columns,
        F.sha2(format_spans(F.col("pattern_spans")), 256).alias("base_sha256"),
        format_spans(F.concat("pattern_spans", "tagged_spans")).alias("spans"),
    )


def build_audit_report(originals: DataFrame, copies: DataFrame) -> DataFrame:
    """Return each original's manifest entry and whether its copy verifies against the root hash."""
    return (
        build_manifest(originals)
        .verify(copies)
        .select(
            "doc_id",
            "leaf",
            "subroot",
            "root",
            proof_digest(F.col("proof")).alias("proof_sha256"),
            "folded_root",
            "verified",
        )
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out() -> Column:
    """Flag a deterministic third of the ids as the holdout set for evaluating the classifier."""
    return F.expr("crc32(string(doc_id)) % 3 <=> 1")


def fit_classifier(docs: DataFrame, labels: DataFrame) -> QualityClassifier:
    """Train a classifier to predict ``labels.quality``, excluding the holdout set."""
    train_labels = labels.filter(~is_held_out()).selectExpr(
        "doc_id", "quality AS label"
    )
    return QualityClassifier.fit(docs, train_labels)


def mix_sources(docs: DataFrame) -> MixPlan:
    """Plan a corpus-sized data mix, assigning `SOURCE_WEIGHTS` to the sources round-robin."""
    return plan_mix(docs, assign_round_robin_weights(docs, SOURCE_WEIGHTS))


def pack_with_checksums(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return packed pieces with checksums. `tokenizer_dir` defaults to ``$TOKENIZER_DIR``."""
    tokenizer_file = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    pieces = pack_documents(
        docs, str(tokenizer_file), END_OF_DOCUMENT_ID, SEQUENCE_TOKENS
    )
    return pieces.selectExpr(
        "doc_id",
        "piece",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "sequence_id",
        "offset",
        "ids",
    )
