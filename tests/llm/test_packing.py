"""Test tokenization, bin packing and sequence assembly against reference implementations."""

import random
from collections import Counter
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from factorloom.llm import tokens
from factorloom.llm.bin_plan import best_fit_decreasing, plan_bins, reduce_by_dominance
from factorloom.llm.packing import assemble_sequences, pack_documents
from tests.helpers import collect_tuples
from tests.llm.corpus import documents, make_edge_case_documents, generate_text


@cache
def fewest_bins(sizes, capacity, rooms=()):
    if not sizes:
        return len(rooms)
    options = [(*rooms, capacity - sizes[0])] + [
        (*rooms[:i], free_space - sizes[0], *rooms[i + 1 :])
        for i, free_space in enumerate(rooms)
        if free_space >= sizes[0]
    ]
    return min(
        fewest_bins(sizes[1:], capacity, tuple(sorted(option))) for option in options
    )


def contents(plan):
    return [list(bins.contents.elements()) for bins in plan for _ in range(bins.count)]


def test_dominance_reduction_preserves_optimal_bin_count():
    rng = random.Random(4)
    items_per_bin_counts = Counter()
    for _ in range(1500):
        min_size = rng.choice([1, 5, 8])
        sizes = [rng.randint(min_size, 24) for _ in range(rng.randint(0, 9))]
        fixed_bins, remaining = reduce_by_dominance(Counter(sizes), 30)
        assert sorted(sum(contents(fixed_bins), list(remaining.elements()))) == sorted(
            sizes
        )
        assert all(sum(items) <= 30 for items in contents(fixed_bins))
        remaining_optimum = fewest_bins(
            tuple(sorted(remaining.elements(), reverse=True)), 30
        )
        assert len(contents(fixed_bins)) + remaining_optimum == fewest_bins(
            tuple(sorted(sizes)[::-1]), 30
        )
        items_per_bin_counts.update(map(len, contents(fixed_bins)))
    assert set(items_per_bin_counts) == {1, 2, 3}


def test_histogram_best_fit_matches_per_item_best_fit():
    rng = random.Random(5)
    for _ in range(200):
        sizes, loads = [rng.randint(1, rng.choice([6, 20])) for _ in range(80)], []
        for size in sorted(sizes, reverse=True):
            best_load = max((load for load in loads if load + size <= 20), default=0)
            if best_load:
                loads.remove(best_load)
            loads.append(best_load + size)
        assert sorted(
            map(sum, contents(best_fit_decreasing(Counter(sizes), 20)))
        ) == sorted(loads)


def test_plan_for_trillions_of_items_is_compact_and_near_optimal():
    histogram = {size: 10**12 // size + size for size in range(1, 1025)}
    plan = plan_bins(histogram, 1024)
    assert len(plan) < 4 * 1024
    total_size = sum(size * n for size, n in histogram.items())
    assert total_size <= 1024 * sum(bins.count for bins in plan) < 1.0001 * total_size


@pytest.mark.parametrize("file", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_cached_encoding_matches_reference_tokenizer(tokenizer_dir, monkeypatch, file):
    monkeypatch.setattr(tokens, "REMEMBERED_BYTES", 40_000)
    tokenizer = Tokenizer.from_file(str(tokenizer_dir / file))
    encoder = tokens.WordCachingEncoder(tokenizer.to_str())
    rng = random.Random(6)
    fragments = [
        *"   \n\t\r'.,<|>a1é字🙂\x00\x1c\x85  　",
        "'s",
        "'ll",
        "the",
        "<|endoftext|>",
    ]
    for _ in range(6):
        texts = [
            "".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(2000)
        ]
        ids, offsets = encoder.encode(pa.array([None, *texts]))
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids
            for text in ["", *texts]
        ]
        assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected


@pytest.mark.parametrize("joins", ["spark", "nothing_is_small"])
def test_sequences_contain_every_token_once_without_gaps(
    spark, tokenizer_dir, request, joins
):
    request.getfixturevalue(joins)
    tokenizer_path = str(tokenizer_dir / "byte_bpe_50k.json")
    capacity = 64
    rows = make_edge_case_documents() + [
        (100 + n, generate_text(n, n % 25)) for n in range(300)
    ]
    rows += [(500 + n, " a" * n) for n in (62, 63, 64, 127, 128)]
    pieces_df = pack_documents(
        documents(spark, rows), tokenizer_path, end_id=2, capacity=capacity
    )

    tokenizer = Tokenizer.from_file(tokenizer_path)
    expected = Counter()
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
        )
        for piece, end in enumerate(
            range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)
        ):
            start = max(end - capacity, 0)
            expected[doc_id, piece, start, end - start, ids[start:end].tobytes()] += 1
    assert (
        Counter(collect_tuples(pieces_df, "doc_id", "piece", "start", "length", "ids"))
        == expected
    )

    sequences = {
        row.sequence_id: row for row in assemble_sequences(pieces_df).collect()
    }
    sequence_lengths = Counter()
    placements = collect_tuples(pieces_df, "sequence_id", "offset", "length", "ids")
    for sequence_id, offset, length, ids in placements:
        assert offset == sequence_lengths[sequence_id]
        assert sequences[sequence_id].ids[4 * offset : 4 * (offset + length)] == ids
        sequence_lengths[sequence_id] += length
    assert max(sequence_lengths.values()) == capacity
    assert len(sequences) <= 1.01 * sequence_lengths.total() / capacity


def test_empty_input_produces_no_sequences(spark, tokenizer_dir):
    pieces_df = pack_documents(
        documents(spark, []), str(tokenizer_dir / "byte_bpe_50k.json"), 2
    )
    assert assemble_sequences(pieces_df).isEmpty()
