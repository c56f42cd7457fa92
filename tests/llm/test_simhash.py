"""Test SimHash fingerprints and near-duplicate groups against brute-force pairwise comparison."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from factorloom.llm import simhash
from factorloom.llm.simhash import SimHashConfig
from tests.helpers import make_df, collect_tuples
from tests.llm.corpus import (
    assert_extra_columns_unchanged,
    documents,
    sort_rows,
    make_edge_case_documents,
    generate_text,
    add_typos,
)


def to_signed_int64(unsigned):
    return unsigned - (unsigned >> 63 << 64)


def fingerprint(text):
    words = re.findall(
        r"[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = [words[i : i + 4] for i in range(max(len(words) - 3, bool(words)))]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    majority_bits = [
        bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    ]
    return to_signed_int64(sum(1 << bit for bit in majority_bits))


def brute_force_close_pairs(values, max_distance):
    pairs = combinations(values, 2)
    return {(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= max_distance}


def groups(values, edges):
    component_by_value = {value: frozenset([value]) for value in values}
    for a, b in edges:
        if b not in component_by_value[a]:
            merged = component_by_value[a] | component_by_value[b]
            component_by_value |= dict.fromkeys(merged, merged)
    return component_by_value


@pytest.mark.parametrize("chain", range(1, 6))
def test_every_four_bit_difference_shares_a_bucket_and_passes_chain_filter(chain):
    differences = (
        np.uint64(1) << np.array(list(combinations(range(64), 4)), np.uint64)
    ).sum(1)
    segments = simhash.segment_masks(4)
    is_covered = np.zeros(len(differences), bool)
    for first_segment, mask in simhash.bucket_masks(4, chain):
        candidates = np.flatnonzero(differences & np.uint64(mask % 2**64) == 0)
        for length in range(1, 6):
            chain_mask = np.uint64(
                sum((segments * 2)[first_segment : first_segment + length])
            )
            candidates = candidates[
                np.bitwise_count(differences[candidates] & chain_mask) < length
            ]
        is_covered[candidates] = True
    assert is_covered.all()


@pytest.mark.parametrize(
    "config",
    [
        SimHashConfig(),
        SimHashConfig(block_size=8),
        SimHashConfig(max_distance=3, indexed_segments=1),
        SimHashConfig(max_distance=6, indexed_segments=3),
        SimHashConfig(max_distance=0),
    ],
)
def test_spanning_edges_produce_same_components_as_brute_force(spark, config):
    rng, values = random.Random(9), set()
    for n_copies, n_variable_bits in [(300, 14)] + [(4, 64)] * 80:
        base_value = rng.getrandbits(64)
        variable_bits = rng.sample(range(64), n_variable_bits)
        for _ in range(n_copies):
            flipped_bits = rng.sample(variable_bits, rng.randrange(6))
            values.add(
                to_signed_int64(base_value ^ sum(1 << bit for bit in flipped_bits))
            )
    fingerprints_df = make_df(
        spark, "fingerprint bigint", [(value,) for value in values]
    )
    edges = collect_tuples(simhash.find_spanning_edges(fingerprints_df, config))
    assert groups(values, edges) == groups(
        values, brute_force_close_pairs(values, config.max_distance)
    )
    assert len(edges) < 3 * len(values)


@pytest.mark.parametrize("joins", ["spark", "nothing_is_small"])
def test_groups_near_duplicates_and_keeps_lowest_doc_id(spark, request, joins):
    request.getfixturevalue(joins)
    rows = make_edge_case_documents() + [
        (100 + n, add_typos(generate_text(n % 5, 400), n, n % 4)) for n in range(40)
    ]
    rows += [(200, "Ab  CD\tÉ"), (201, "ab cd É"), (202, "ab cd é")]
    fingerprints = [(doc_id, fingerprint(text)) for doc_id, text in rows]
    values = {value for _, value in fingerprints}
    component_by_value = groups(values, brute_force_close_pairs(values, 4))
    expected = [
        (
            doc_id,
            value,
            min(
                i
                for i, other in fingerprints
                if i and other in component_by_value[value]
            ),
        )
        for doc_id, value in fingerprints
    ]
    docs_df = documents(spark, rows)
    assert collect_tuples(simhash.group_near_duplicates(docs_df)) == sort_rows(expected)
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    representatives = {
        component_by_value[value]: (min_doc_id,) for _, value, min_doc_id in expected
    }
    assert collect_tuples(deduplicated_df, "doc_id") == sorted(representatives.values())
    assert deduplicated_df.columns == docs_df.columns
    assert_extra_columns_unchanged(deduplicated_df)


@pytest.mark.parametrize("rows", [[], [(None, "alone")]])
def test_handles_empty_input_and_group_with_only_null_id(spark, rows):
    docs_df = documents(spark, rows)
    assert collect_tuples(simhash.group_near_duplicates(docs_df), "component_id") == [
        (None,)
    ] * len(rows)
    assert (
        collect_tuples(simhash.drop_near_duplicates(docs_df), "doc_id", "text") == rows
    )
