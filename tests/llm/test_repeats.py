"""Test repeat detection against brute force, and the suffix array against sorted rotations."""

import random
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pytest

from factorloom.llm import anchors
from factorloom.llm.burrows_wheeler import compute_lcp_array, build_suffix_array
from factorloom.llm.repeats import RepeatConfig, mark_repeats, remove_repeats
from tests.helpers import collect_tuples
from tests.llm.corpus import (
    assert_extra_columns_unchanged,
    documents,
    sort_rows,
    make_edge_case_documents,
    generate_text,
    add_typos,
)


def brute_force_repeats(rows, window_size):
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    min_doc_id_by_window = {}
    for doc_id, data in sorted(row for row in encoded if row[0] is not None):
        for start in range(len(data) - window_size + 1):
            min_doc_id_by_window.setdefault(data[start : start + window_size], doc_id)
    for doc_id, data in encoded:
        repeat_mask = np.zeros(len(data), bool)
        for start in range(len(data) - window_size + 1 if doc_id is not None else 0):
            if min_doc_id_by_window[data[start : start + window_size]] < doc_id:
                repeat_mask[start : start + window_size] = True
        boundaries = np.flatnonzero(
            np.diff(repeat_mask, prepend=False, append=False)
        ).tolist()
        yield doc_id, np.frombuffer(data, np.uint8)[~repeat_mask].tobytes(), boundaries[
            ::2
        ], boundaries[1::2]


def collect_marked_repeats(docs_df, config):
    columns = ["doc_id", "kept_bytes", "repeated_spans.start", "repeated_spans.end"]
    return collect_tuples(mark_repeats(docs_df, config), *columns)


@pytest.mark.parametrize("threshold", [1, 7, 50])
def test_suffix_and_lcp_arrays_match_sorted_rotations(threshold):
    rng = random.Random(10)
    samples = [
        b"a",
        b"\x00" * 70,
        b"ab" * 60 + b"\xff",
        generate_text(1, 40).encode() * 3,
    ]
    samples += [bytes(rng.choices(b"ab\x00", k=rng.randint(2, 200))) for _ in range(60)]
    for raw in samples:
        data = np.frombuffer(raw, np.uint8)
        suffix_array = build_suffix_array(data, threshold)
        rotations = [
            (raw * (threshold + 1))[start : start + threshold] for start in suffix_array
        ]
        assert sorted(suffix_array) == list(range(len(raw))) and rotations == sorted(
            rotations
        )
        expected = [
            len(commonprefix(pair)) for pair in zip([b"", *rotations], rotations)
        ]
        assert compute_lcp_array(data, suffix_array, threshold).tolist() == expected


def test_suffix_array_sorts_input_too_large_for_packed_keys():
    data = np.random.default_rng(0).integers(0, 256, 2**21 + 2**16, np.uint8)
    suffix_array = build_suffix_array(data, 8)
    raw = data.tobytes() * 2
    rotations = [raw[start : start + 8] for start in suffix_array[::997]]
    assert rotations == sorted(rotations)


@pytest.mark.parametrize(
    ("config", "joins"),
    [
        (RepeatConfig(), "spark"),
        (RepeatConfig(max_shard_bytes=2000, frequent_from=3), "nothing_is_small"),
        (RepeatConfig(min_bytes=13, max_shard_bytes=20_000), "many_partitions"),
    ],
)
def test_mark_repeats_matches_brute_force(spark, request, config, joins):
    request.getfixturevalue(joins)
    rng = random.Random(11)
    long_text = generate_text(6, 30_000)
    footer = generate_text(20, 12)
    source_text = generate_text(21, 400)
    texts = [add_typos(generate_text(22, 90), n, n % 4) for n in range(60)]
    texts += [
        generate_text(100 + n, 15) + footer + generate_text(200 + n, n % 3)
        for n in range(80)
    ]
    texts += [
        source_text[start : start + rng.randrange(40, 90)]
        for start in range(0, 2000, 17)
    ]
    texts += [
        "la " * 3000,
        "x" + "la " * 40,
        "a" * 49,
        "a" * 50,
        "a" * 5000,
        long_text[3000:60_000],
    ]
    rng.shuffle(texts)
    rows = make_edge_case_documents() + list(enumerate(texts, start=100))
    assert collect_marked_repeats(documents(spark, rows), config) == sort_rows(
        brute_force_repeats(rows, config.min_bytes)
    )


def test_repeats_require_fifty_bytes_and_do_not_cross_document_boundaries(spark):
    text = "".join(map(chr, range(33, 127)))
    rows = [
        (1, text[:60]),
        (2, text[60:]),
        (3, text[:49]),
        (4, text[10:60]),
        (5, text[30:90]),
    ]
    marked_rows = collect_marked_repeats(documents(spark, rows), RepeatConfig())
    actual = [(doc_id, starts, ends) for doc_id, _, starts, ends in marked_rows]
    assert actual == [
        (1, [], []),
        (2, [], []),
        (3, [], []),
        (4, [0], [50]),
        (5, [], []),
    ]


def test_text_unique_to_one_document_is_not_indexed(spark):
    rows = [(n, generate_text(n, 300) + " again and again" * 9) for n in (1, 2)] + [
        (3, generate_text(3, 300) * 2)
    ]
    passages = collect_tuples(
        anchors.find_shared_passages(documents(spark, rows), 50), "key.doc_id", "bytes"
    )
    assert [doc_id for doc_id, _ in passages] == [1, 2]
    assert all(len(passage) < 200 for _, passage in passages)


def test_remove_repeats_keeps_valid_utf8_and_drops_fully_repeated_documents(spark):
    shared_text = "x" * 60
    rows = [(1, f"©{shared_text}ä"), (2, f"<é{shared_text}ü>"), (3, shared_text)]
    rows += [(4, None), (5, ""), (None, shared_text)]
    docs_df = documents(spark, rows)
    cleaned_df = remove_repeats(docs_df)
    assert collect_tuples(cleaned_df, "doc_id", "text") == [
        rows[5],
        rows[0],
        (2, "<>"),
        (4, None),
        (5, ""),
    ]
    assert cleaned_df.columns == docs_df.columns
    assert_extra_columns_unchanged(cleaned_df)


@pytest.mark.parametrize("rows", [[], [(1, "short"), (2, generate_text(1, 50))]])
def test_input_without_repeats_is_unchanged(spark, rows):
    assert (
        collect_tuples(remove_repeats(documents(spark, rows)), "doc_id", "text") == rows
    )


def test_packed_anchor_rows_per_batch_are_bounded_by_fan_out():
    batch = pa.record_batch(
        {"doc_id": range(40), "text": [generate_text(n, 2000) for n in range(40)]}
    )
    (packed_batch,) = anchors._pack_anchors(50, 250_000, 32, iter([batch]))
    assert 400 < len(packed_batch) <= anchors.FAN_OUT


def test_multi_stage_shuffle_does_not_change_marked_repeats(spark, monkeypatch):
    monkeypatch.setattr(anchors, "FAN_OUT", 3)
    monkeypatch.setattr(anchors, "BUCKET_TEXT_BYTES", 2000)
    rows = [
        (n, generate_text(n, 30) + add_typos(generate_text(n % 7, 60), n, 3))
        for n in range(70)
    ]
    assert collect_marked_repeats(documents(spark, rows), RepeatConfig()) == sort_rows(
        brute_force_repeats(rows, 50)
    )
