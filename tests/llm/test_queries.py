"""Test the built-in queries and the pipeline on sample tables, edge cases and empty input."""

import re
import zlib
from collections import Counter
from itertools import combinations

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from factorloom.llm import queries, sql
from factorloom.llm.edit_copies import edit_distance
from factorloom.llm.frames import settle
from tests.compare import assert_same_table
from tests.helpers import table, collect_tuples
from tests.llm.corpus import (
    assert_extra_columns_unchanged,
    documents,
    make_edge_case_documents,
    generate_text,
    add_typos,
)

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
LABELS_SCHEMA = "doc_id bigint, quality int"
EDGE_CASE_TEXTS = [text and text[:9000] for _, text in make_edge_case_documents()]


@pytest.fixture
def odd_folder(tmp_path):
    rows = [
        (n, text, None, ["a", "é", None][n % 3], None)
        for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    pq.write_table(table(DOCUMENTS_SCHEMA, rows), tmp_path / "documents.parquet")
    return str(tmp_path)


def tokenize(text):
    return re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())


def run_stages(spark, docs_df, data_dir):
    results = []
    for _, stage in corpus_pipeline.STAGES:
        results.append(docs_df := settle(stage(spark, docs_df, data_dir)))
    return results


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.rule_verdicts, sql.RULE_VERDICTS_SQL),
        (queries.archived_pages, sql.ARCHIVED_PAGES_SQL),
        (queries.repeated_passages, sql.REPEATED_PASSAGES_SQL),
        (queries.best_collocations, sql.BEST_COLLOCATIONS_SQL),
    ],
    ids=["rule_verdicts", "archived_pages", "repeated_passages", "best_collocations"],
)
def test_queries_match_reference_sql(spark, sample_dir, query, statement):
    with duckdb.connect() as connection:
        for name in ("documents", "pages"):
            connection.read_parquet(f"{sample_dir}/{name}.parquet").create_view(name)
        assert_same_table(
            query(spark, sample_dir).toArrow(), pa.table(connection.sql(statement))
        )


def test_classifier_has_high_recall_on_held_out_labels(spark, sample_dir):
    labels_df = queries.read_table(spark, sample_dir, "labels")
    held_out_df = (
        queries.quality_scores(spark, sample_dir)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    recall_df = held_out_df.groupBy("quality").agg(
        F.expr("avg(int(predicted = quality))")
    )
    assert [recall > 0.85 for _, recall in collect_tuples(recall_df)] == [True, True]


def test_each_pipeline_stage_produces_expected_output(spark, tmp_path, tokenizer_dir):
    # Synthetic prose and link lists, one exact duplicate, and one text that quotes another.
    texts = [
        generate_text(n, 120) if n % 4 else " | ".join(generate_text(n, 120).split())
        for n in range(160)
    ]
    texts += [texts[1], generate_text(900, 120) + "\n" + texts[2][:300]]
    rows = [
        (n, text, "en", "ab"[n % 3 == 0], len(text)) for n, text in enumerate(texts)
    ]
    labels = [(n, int(n % 4 > 0)) for n in range(100)]
    pq.write_table(table(LABELS_SCHEMA, labels), tmp_path / "labels.parquet")
    docs_df = documents(spark, rows, DOCUMENTS_SCHEMA)
    *intermediate_dfs, packed_df = run_stages(spark, docs_df, str(tmp_path))
    filtered_df, deduplicated_df, trimmed_df, mixed_df = intermediate_dfs

    assert [df.dtypes for df in intermediate_dfs] == [docs_df.dtypes] * 4
    prose_ids = [(n,) for n in range(160) if n % 4]
    assert collect_tuples(filtered_df, "doc_id") == [*prose_ids, (160,), (161,)]
    assert collect_tuples(deduplicated_df, "doc_id") == [*prose_ids, (161,)]
    expected = [texts[n] for (n,) in prose_ids] + [generate_text(900, 120) + "\n"]
    assert [
        row[1:] for row in collect_tuples(trimmed_df, "doc_id", "text", "n_chars")
    ] == [(text, len(text)) for text in expected]
    assert Counter(collect_tuples(mixed_df, "source")) == pytest.approx(
        {("a",): 40, ("b",): 81}, abs=1
    )
    assert collect_tuples(packed_df, "doc_id") == collect_tuples(mixed_df, "doc_id")
    assert_extra_columns_unchanged(mixed_df)


def test_all_pipeline_stages_handle_edge_cases(spark, tmp_path, tokenizer_dir):
    pq.write_table(
        table(LABELS_SCHEMA, [(None, 1), (4, None)]), tmp_path / "labels.parquet"
    )
    docs_df = documents(
        spark,
        [(*row, None, None, None) for row in make_edge_case_documents()],
        DOCUMENTS_SCHEMA,
    )
    filtered_df, deduplicated_df, trimmed_df, mixed_df, packed_df = run_stages(
        spark, docs_df, str(tmp_path)
    )
    assert filtered_df.count() == len(make_edge_case_documents())
    expected_ids = [(doc_id,) for doc_id in (-(2**63), 1, 4, 5, 6, 7, 8, 8)]
    assert (
        collect_tuples(deduplicated_df, "doc_id")
        == collect_tuples(trimmed_df, "doc_id")
        == expected_ids
    )
    expected_ids.remove((1,))
    assert (
        collect_tuples(mixed_df, "doc_id")
        == collect_tuples(packed_df.filter("piece = 0"), "doc_id")
        == expected_ids
    )


def test_pipeline_handles_empty_tables(spark, tmp_path, tokenizer_dir):
    for name, schema in {
        "documents": DOCUMENTS_SCHEMA,
        "labels": LABELS_SCHEMA,
    }.items():
        pq.write_table(table(schema, []), tmp_path / f"{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()


def test_source_mix_meets_reference_targets_on_edge_cases(spark, odd_folder):
    sizes = [len(tokenize(text)) for text in EDGE_CASE_TEXTS]
    totals = np.array([sum(sizes[n::3]) for n in range(3)])
    weights = np.array([1, 2, 3])
    targets = np.zeros(3)
    for _ in weights:
        active_weights = weights * (targets < 3 * totals)
        allocations = (
            (totals.sum() - targets.sum()) * active_weights / active_weights.sum()
        )
        targets = np.minimum(targets + allocations, 3 * totals)
    rows = collect_tuples(queries.source_mix(spark, odd_folder))
    expected = [
        (n, size, totals[n % 3], pytest.approx(targets[n % 3]))
        for n, size in enumerate(sizes)
    ]
    assert [row[:4] for row in rows] == expected
    assert all(
        sampled_size in (0, size, 2 * size, 3 * size)
        for _, size, _, _, sampled_size, _ in rows
    )
    for n, target in enumerate(targets):
        assert abs(sum(row[4] for row in rows[n::3]) - target) <= max(sizes[n::3])


def test_packed_pieces_contain_all_token_ids_on_edge_cases(
    spark, odd_folder, tokenizer_dir
):
    tokenizer = Tokenizer.from_file(str(tokenizer_dir / queries.TOKENIZER_FILE))
    ids = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for text in EDGE_CASE_TEXTS
    ]
    pieces = collect_tuples(queries.packed_pieces(spark, odd_folder))
    doc_lengths = Counter()
    sequence_lengths = Counter()
    for doc_id, _, start, length, checksum, *_ in pieces:
        piece_ids = np.array(ids[doc_id][start : start + length], "<u4")
        assert (start, checksum) == (doc_lengths[doc_id], zlib.crc32(piece_ids))
        doc_lengths[doc_id] += length
    for sequence_id, offset, length in sorted(
        (*piece[5:7], piece[3]) for piece in pieces
    ):
        assert offset == sequence_lengths[sequence_id] <= 1024 - length
        sequence_lengths[sequence_id] += length
    assert list(doc_lengths.values()) == list(map(len, ids))


def test_simhash_groups_match_reference_on_edge_cases(spark, odd_folder):
    def compute_simhash(words):
        shingles = [words[n : n + 4] for n in range(max(len(words) - 3, bool(words)))]
        hashes = [
            xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles
        ]
        return sum(
            (2 * sum(h >> b & 1 for h in hashes) > len(hashes)) << b for b in range(64)
        )

    fingerprints = [compute_simhash(tokenize(text)) for text in EDGE_CASE_TEXTS]
    group_ids = [
        [(value ^ other).bit_count() <= 4 for other in fingerprints].index(True)
        for value in fingerprints
    ]
    expected = [
        (n, f"{value:016x}", group_ids[n]) for n, value in enumerate(fingerprints)
    ]
    assert collect_tuples(queries.simhash_groups(spark, odd_folder)) == expected


def test_edit_distance_near_duplicates_match_brute_force_on_edge_cases(spark, tmp_path):
    # The last texts are deliberately corrupted copies.
    texts = [text and text[:1500] for text in EDGE_CASE_TEXTS]
    texts += [add_typos(text, 1, len(text) // 10) for text in texts[5:10]]
    rows = [(n, text, None, None, None) for n, text in enumerate(texts)]
    pq.write_table(table(DOCUMENTS_SCHEMA, rows), tmp_path / "documents.parquet")
    component_ids = list(range(len(texts)))
    for (i, a), (j, b) in combinations(enumerate(text or "" for text in texts), 2):
        if edit_distance(a, b, max(len(a), len(b)) // 5) is not None:
            min_id, max_id = sorted((component_ids[i], component_ids[j]))
            component_ids = [
                min_id if component_id == max_id else component_id
                for component_id in component_ids
            ]
    assert collect_tuples(queries.edit_near_copies(spark, str(tmp_path))) == list(
        enumerate(component_ids)
    )
