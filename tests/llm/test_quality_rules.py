"""Test quality rules against a pure Python reference. The low-quality texts are synthetic."""

import random
import re
from collections import Counter

import pytest

from factorloom.llm.quality_rules import (
    Threshold,
    assess_quality,
    filter_by_quality_rules,
)
from tests.helpers import make_df, collect_tuples
from tests.llm.corpus import (
    assert_extra_columns_unchanged,
    documents,
    sort_rows,
    make_edge_case_documents,
    get_executed_plan,
    generate_text,
)

COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def count(text):
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\x0b\x0c\r")]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + n
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for n in range(3)
    }
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_counts_match_python_reference(spark):
    rng = random.Random(7)
    fragments = [
        "a ",
        "b ",
        "a b ",
        "ab ",
        "\n",
        "\r\n",
        "\t",
        "\x0b",
        "#|",
        "é🙂",
        " ",
        " ",
    ]
    rows = make_edge_case_documents() + [
        (n, "".join(rng.choices(fragments, k=n % 40))) for n in range(400)
    ]
    counts_df = documents(spark, rows).select(
        "doc_id", assess_quality()["counts"].alias("counts")
    )
    actual = collect_tuples(
        counts_df.select("doc_id", "counts.*"), "doc_id", *COUNT_COLUMNS
    )
    assert actual == sort_rows((doc_id, *count(text or "")) for doc_id, text in rows)


def test_each_low_quality_text_fails_only_its_target_rule(spark):
    words = generate_text(1, 120).split()
    lines = [" ".join(words[start : start + 10]) for start in range(0, 120, 10)]
    text_by_rule = {
        "": " ".join(words),
        "n_words": " ".join(words[:49]),
        "mean_word_length": " ".join(
            word * 4 if len(word) > 3 else word for word in words
        ),
        "symbol_ratio": " ### ".join(lines),
        "stop_word_ratio": " ".join(word for word in words if len(word) > 3),
        "repeat_word_ratio": " ".join(words * 2),
        "duplicate_line_ratio": "\nmenu\nmenu\n".join(lines),
        "bullet_line_ratio": "\n".join(f"• {line}" for line in lines),
        "ellipsis_line_ratio": "...\n".join(lines),
    }
    texts_df = make_df(spark, "kind string, text string", text_by_rule.items())
    failures_df = texts_df.select("kind", assess_quality()["failed"])
    assert {kind: ",".join(failed) for kind, failed in failures_df.collect()} == {
        k: k for k in text_by_rule
    }


def test_thresholds_are_inclusive_and_reject_unknown_metrics(spark):
    docs_df = documents(spark, [(n, "w " * n) for n in range(6)])
    assert collect_tuples(
        filter_by_quality_rules(docs_df, [Threshold("n_words", 2, 3)]), "doc_id"
    ) == [(2,), (3,)]
    assert filter_by_quality_rules(docs_df, []).count() == 6
    with pytest.raises(ValueError, match="n_words"):
        Threshold("words")


def test_filter_preserves_rows_without_shuffle_or_python_udf(spark):
    docs_df = documents(spark, make_edge_case_documents())
    filtered_df = filter_by_quality_rules(docs_df)
    expected = [
        row for row in make_edge_case_documents() if len((row[1] or "").split()) >= 50
    ]
    assert collect_tuples(filtered_df, "doc_id", "text") == sort_rows(expected)
    assert_extra_columns_unchanged(filtered_df)
    plan = get_executed_plan(
        filter_by_quality_rules(spark.range(3).selectExpr("string(id) AS text"))
    )
    assert "Exchange" not in plan and "Python" not in plan
    assert filter_by_quality_rules(documents(spark, [])).isEmpty()
