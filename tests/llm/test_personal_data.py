"""Test the PII patterns and tagger. All names, addresses, numbers and secrets are synthetic."""

import random
import re
from hashlib import sha256
from itertools import product

import numpy as np
import pytest

from factorloom.llm import queries
from factorloom.llm.crf import LinearChainCrf, TokenSequences
from factorloom.llm.personal_data import PersonalDataTagger, find_personal_data, redact
from factorloom.llm.personal_examples import generate_labelled_examples
from factorloom.llm.personal_patterns import PATTERNS
from factorloom.llm.word_shapes import Tokens
from tests.helpers import make_df, collect_tuples
from tests.llm.corpus import (
    assert_extra_columns_unchanged,
    documents,
    sort_rows,
    make_edge_case_documents,
    generate_text,
)

LABELLED_SCHEMA = (
    "text string, spans array<struct<kind: string, start: long, end: long>>"
)


def find_reference_spans(text):
    def extract_digits(match):
        return [int(character) for character in match if character.isdigit()]

    def is_valid_card(match):
        reversed_digits = extract_digits(match)[::-1]
        luhn_sum = sum(reversed_digits[::2]) + sum(
            2 * d - 9 * (d > 4) for d in reversed_digits[1::2]
        )
        return 16 <= len(reversed_digits) <= 19 and luhn_sum % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda match: max(map(int, match.split("."))) <= 255,
        ),
        "card": (r"[0-9]([\x20-]?[0-9])+", is_valid_card),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda match: 8 <= len(extract_digits(match)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def pattern_spans(text):
    return [(kind, *span) for kind, search in PATTERNS.items() for span in search(text)]


@pytest.fixture(scope="module")
def corpus(spark):
    return documents(spark, [(n, generate_text(n, 80)) for n in range(300)])


@pytest.fixture(scope="module")
def tagger(corpus):
    return PersonalDataTagger.fit(generate_labelled_examples(corpus))


@pytest.fixture
def tiny_field():
    rng = np.random.default_rng(3)
    lengths = np.array([3, 1, 5, 2, 5])
    sequences = TokenSequences(
        lengths, rng.integers(4, size=(2, 16)), rng.integers(5, size=(4, 2))
    )
    return (
        LinearChainCrf(rng.normal(size=(2, 5, 3)), rng.normal(size=(3, 3))),
        sequences,
    )


def score_all_paths(crf, sequences):
    """Yield a mapping from every possible label path to its score for each token sequence."""
    for token_indices in np.split(
        np.arange(sequences.lengths.sum()), sequences.lengths.cumsum()[:-1]
    ):
        yield {
            path: sum(
                crf.transitions[prev_label, label]
                + sum(
                    crf.weights[position, sequences.features[token_type], label].sum()
                    for position, token_type in enumerate(
                        sequences.windows[:, token_index]
                    )
                )
                for token_index, prev_label, label in zip(
                    token_indices, (0, *path), path
                )
            )
            for path in product(range(3), repeat=len(token_indices))
        }


def test_patterns_match_reference_regexes():
    rng = random.Random(5)
    fragments = [
        *"a_.@-+ ()1é\n",
        "@b.c",
        "255.",
        "256.",
        "0007.",
        "4242 ",
        "4242",
        "+12",
        "٣",
    ]
    texts = ["".join(rng.choices(fragments, k=40)) for _ in range(20_000)]
    actual = [pattern_spans(text) for text in texts]
    assert actual == [find_reference_spans(text) for text in texts]
    assert {kind for spans in actual for kind, _, _ in spans} == set(PATTERNS)


def test_long_runs_do_not_cause_catastrophic_backtracking():
    n = 500_000
    assert pattern_spans(f"{'a' * n} @ {'7' * n} +1{'(' * n} {'@a' * n}") == []
    assert pattern_spans(f"{'0' * n}.1.2.3 {'9' * n}.1.2.3") == [("ip", 0, n + 6)]


def test_tokens_keep_connectors_and_use_code_point_offsets():
    texts = ["🙂 Éa-1. x", "", "b\nc"]
    tokens = Tokens.of(texts)
    assert tokens.shapes.to_pylist() == [b"~", b"Xx-d", b".", b"x", b"x", b"x"]
    assert tokens.starts.tolist() == [0, 2, 6, 8, 11, 13]
    assert tokens.gaps.tolist() == [2, 1, 0, 1, 2, 2]


def test_viterbi_finds_highest_scoring_path(tiny_field):
    best_labels = [
        label
        for scores in score_all_paths(*tiny_field)
        for label in max(scores, key=scores.get)
    ]
    assert LinearChainCrf.decode(*tiny_field).tolist() == best_labels


def test_loss_matches_brute_force_and_gradient_matches_finite_differences(tiny_field):
    crf, sequences = tiny_field
    labels = np.arange(16) % 3
    true_paths = map(tuple, np.split(labels, sequences.lengths.cumsum()[:-1]))
    expected = sum(
        np.logaddexp.reduce(list(scores.values())) - scores[true_path]
        for scores, true_path in zip(
            score_all_paths(crf, sequences), true_paths, strict=True
        )
    )
    loss, *gradients = crf.loss(sequences, labels)
    assert loss == pytest.approx(expected)
    for params, gradient in zip((crf.weights, crf.transitions), gradients, strict=True):
        for index in np.ndindex(params.shape):
            params[index] += 1e-6
            numerical_gradient = (crf.loss(sequences, labels)[0] - loss) / 1e-6
            params[index] -= 1e-6
            assert gradient[index] == pytest.approx(numerical_gradient, abs=1e-4)


def test_tagger_has_high_precision_and_recall_on_held_out_examples(spark, tagger):
    held_out_df = documents(
        spark, [(n, generate_text(n, 80)) for n in range(1000, 1300)]
    )
    rows = generate_labelled_examples(held_out_df, 900, seed=1).collect()
    true_spans = {(n, *span) for n, row in enumerate(rows) for span in row.spans}
    predictions = tagger.tag([row.text for row in rows])
    predicted_spans = {
        (n, *span) for n, spans in enumerate(predictions) for span in spans
    }
    assert len(true_spans & predicted_spans) > 0.96 * max(
        len(true_spans), len(predicted_spans)
    )


def test_redact_masks_pattern_and_tagged_spans_and_preserves_non_pii(spark, tagger):
    expected_by_text = {
        "🙂 ask Dr. Mara Quill at mq@example.org": "🙂 ask Dr. <PERSON> at <EMAIL>",
        "of 12 Alder Street, or +1 (555) 555-0100 then": "of <ADDRESS>, or <PHONE> then",
        "pay 4242 4242 4242 4242 or 4242424242424241.": "pay <CARD> or <ACCOUNT>.",
        "id 000-12-3456 on 192.0.2.7": "id <NATIONAL_ID> on <IP>",
    }
    expected_by_text |= {
        text: text for text in ["Public License, Version 2.0, of 2004-01-31", "", None]
    }
    redacted_df = redact(documents(spark, enumerate(expected_by_text)), tagger)
    assert collect_tuples(redacted_df, "doc_id", "text") == list(
        enumerate(expected_by_text.values())
    )
    assert_extra_columns_unchanged(redacted_df)


def test_edge_cases_have_no_spans_and_long_lines_are_fully_scanned(spark, tagger):
    line = generate_text(1, 30_000).replace("\n", " ") + " SSN: 000-12-3456"
    spans_df = find_personal_data(
        documents(spark, [*make_edge_case_documents(), (9, line)]), tagger
    )
    span = {"kind": "national_id", "start": len(line) - 11, "end": len(line)}
    expected = [(doc_id, [], []) for doc_id, _ in make_edge_case_documents()] + [
        (9, [], [span])
    ]
    assert collect_tuples(
        spans_df, "doc_id", "pattern_spans", "tagged_spans"
    ) == sort_rows(expected)
    assert_extra_columns_unchanged(spans_df)


def test_fit_learns_custom_entity_types_despite_null_and_invalid_rows(spark):
    rows = [
        (f"a badge B{n:03d}\n{n} here", [("badge", 8, 13 + len(str(n)))])
        for n in range(30)
    ]
    rows += [
        (None, None),
        ("clean", None),
        ("", []),
        ("x", [None, (None, 0, 1), ("badge", 5, 9)]),
    ]
    custom_tagger = PersonalDataTagger.fit(make_df(spark, LABELLED_SCHEMA, rows))
    assert custom_tagger.tag(["", "a badge B777"]) == [[], [("badge", 8, 12)]]


def test_untrained_tagger_uses_only_patterns_and_empty_inputs_are_handled(spark):
    untrained_tagger = PersonalDataTagger.fit(make_df(spark, LABELLED_SCHEMA, []))
    redacted_df = redact(
        documents(spark, [(1, "Mr. Oak, a@b.example")]), untrained_tagger
    )
    assert collect_tuples(redacted_df, "text") == [("Mr. Oak, <EMAIL>",)]
    assert find_personal_data(documents(spark, []), untrained_tagger).isEmpty()
    assert generate_labelled_examples(documents(spark, []), 9).count() == 9


def test_query_includes_all_reference_spans_with_few_false_positives(spark, sample_dir):
    texts = dict(
        collect_tuples(
            queries.read_table(spark, sample_dir, "documents"), "doc_id", "text"
        )
    )
    rows = collect_tuples(queries.personal_data_spans(spark, sample_dir))
    assert [row[0] for row in rows] == list(texts)
    n_false_positives = 0
    for doc_id, *counts, digest, spans in rows:
        reference_spans = find_reference_spans(texts[doc_id] or "")
        serialized = ",".join(":".join(map(str, span)) for span in reference_spans)
        assert counts == [
            sum(span[0] == kind for span in reference_spans) for kind in PATTERNS
        ]
        assert digest == sha256(serialized.encode()).hexdigest() and spans.startswith(
            serialized
        )
        n_false_positives += bool(spans) and not re.search(r"[\d@]", texts[doc_id])
    assert n_false_positives <= len(rows) // 200
