"""Test the classifier against reference FTRL updates and on synthetic held-out texts."""

import math
from collections import defaultdict
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from factorloom.llm.quality_classifier import (
    ClassifierConfig,
    QualityClassifier,
    hash_ngrams,
)
from tests.helpers import make_df, collect_tuples
from tests.llm.corpus import (
    assert_extra_columns_unchanged,
    documents,
    make_edge_case_documents,
    generate_text,
)

CONFIG = ClassifierConfig(hash_bits=16, n_shards=3)
LABELS_SCHEMA = "doc_id bigint, label int"


def example(number):
    """Return a (doc_id, text) row: prose if even; all caps, repeated words or a link list if odd."""
    words = generate_text(number, 40 + number % 90).split()
    low_quality_texts = [
        "!! ".join(words).upper(),
        " ".join(sorted(words[:5] * 20)),
        " | ".join(words),
    ]
    return number, low_quality_texts[number % 3] if number % 2 else " ".join(words)


def make_labels_df(spark, doc_ids):
    return make_df(
        spark, LABELS_SCHEMA, [(doc_id, 1 - doc_id % 2) for doc_id in doc_ids]
    )


@pytest.fixture(scope="module")
def classifier(spark):
    docs_df = documents(spark, map(example, range(300)))
    return QualityClassifier.fit(docs_df, make_labels_df(spark, range(300)), CONFIG)


def test_classifies_held_out_texts_correctly(spark, classifier):
    accepted_df = classifier.keep_accepted(
        documents(spark, map(example, range(1000, 1200)))
    )
    assert collect_tuples(accepted_df, "doc_id") == [
        (doc_id,) for doc_id in range(1000, 1200, 2)
    ]
    assert_extra_columns_unchanged(accepted_df)


def test_single_shard_training_matches_reference_ftrl_proximal(spark):
    config = replace(CONFIG, n_shards=1, epochs=1, hash_bits=20)
    docs_df = documents(spark, map(example, range(12)))
    z, n = defaultdict(float), defaultdict(float)

    def compute_weight(i):
        denominator = (config.beta + math.sqrt(n[i])) / config.alpha + config.l2
        return (
            0.0
            if abs(z[i]) <= config.l1
            else (math.copysign(config.l1, z[i]) - z[i]) / denominator
        )

    for row in docs_df.orderBy(F.xxhash64(F.lit(0), "doc_id")).collect():
        _, features, values = hash_ngrams(pa.array([row.text]), config)
        terms = [(i, x, compute_weight(i)) for i, x in zip(features, values)]
        error = 1 / (1 + math.exp(-sum(x * w for _, x, w in terms))) - (
            1 - row.doc_id % 2
        )
        for i, x, w in terms:
            sigma = (
                math.sqrt(n[i] + (error * x) ** 2) - math.sqrt(n[i])
            ) / config.alpha
            z[i] += error * x - sigma * w
            n[i] += (error * x) ** 2

    model = QualityClassifier.fit(docs_df, make_labels_df(spark, range(12)), config)
    np.testing.assert_allclose(
        model.weights[list(z)], [compute_weight(i) for i in list(z)], atol=1e-6
    )


def test_score_uses_full_text_and_is_independent_of_other_rows(spark, classifier):
    text_with_junk_suffix = generate_text(6, 30_000) + " | ".join(
        generate_text(9, 120_000).split()
    )
    docs_df = documents(
        spark, [*make_edge_case_documents(), (9, text_with_junk_suffix)]
    )
    scores = collect_tuples(docs_df.select("text", classifier.score().alias("score")))
    for text, score in scores:
        _, features, values = hash_ngrams(pa.array([text or ""]), CONFIG)
        assert score == pytest.approx(
            1 / (1 + math.exp(-classifier.weights[features] @ values))
        )
    assert len(scores) == len(make_edge_case_documents()) + 1
    assert (
        dict(scores)[text_with_junk_suffix]
        < 0.5
        < dict(scores)[generate_text(6, 30_000)]
    )


def test_fit_handles_edge_case_documents_and_labels(spark, nothing_is_small):
    labels = [
        (1, 0),
        (2, 0),
        (3, None),
        (4, 7),
        (6, 1),
        (7, 1),
        (7, 1),
        (8, 0),
        (8, 1),
        (None, 1),
    ]
    docs_df = documents(spark, make_edge_case_documents())
    model = QualityClassifier.fit(
        docs_df, make_df(spark, LABELS_SCHEMA, labels), replace(CONFIG, epochs=1)
    )
    scores = dict(
        collect_tuples(docs_df.select("doc_id", model.score().alias("score")))
    )
    assert scores[1] == scores[2] < 0.5 < scores[7]


@pytest.mark.parametrize("rows", [[], [(1, "unlabelled")]])
def test_accepts_all_documents_without_training_labels(spark, rows):
    docs_df = documents(spark, rows)
    model = QualityClassifier.fit(
        docs_df, make_labels_df(spark, []), replace(CONFIG, epochs=1)
    )
    scores_df = model.keep_accepted(docs_df).select(model.score().alias("score"))
    assert collect_tuples(scores_df) == [(0.5,)] * len(rows)
