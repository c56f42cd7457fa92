"""Test edit fingerprints against a reference random walk, and clusters against all-pairs search."""

import random
from collections import Counter
from itertools import combinations, product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from factorloom.llm import edit_buckets, edit_copies, edit_embedding
from factorloom.llm.edit_anchors import EditAnchors
from factorloom.llm.edit_copies import (
    cluster_by_edit_distance,
    edit_distance,
    is_within_distance,
)
from factorloom.llm.edit_embedding import CONTEXT, EditEmbedding
from factorloom.llm.edit_outlines import text_sketch, outlines_agree
from tests.helpers import make_df, collect_tuples
from tests.llm.corpus import (
    documents,
    sort_rows,
    make_edge_case_documents,
    generate_text,
    add_typos,
)

EMBEDDING = EditEmbedding()


def levenshtein(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, start=1):
        prev_row, row = row, [i]
        for j, y in enumerate(b, start=1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (x != y)))
    return row[-1]


def walk(text, walk_index):
    """Return the full embedding for one random walk: the n-gram read at every step."""
    multipliers = EMBEDDING._random(0, 0, 40 * len(text))[
        walk_index :: EMBEDDING.n_walks
    ].tolist()
    position, ngrams = 0, []
    while position < len(text):
        hash_bit = (2 * ord(text[position]) + 2**24 + 1) * multipliers[
            len(ngrams)
        ] % 2**32 >> 31
        ngrams.append(text[position : position + CONTEXT])
        position += hash_bit
    return ngrams


def likeness(first, second):
    samples = EMBEDDING.samples(pa.array([first, second]))
    return np.mean(samples[0] == samples[1])


def test_bounded_edit_distance_matches_reference():
    rng = random.Random(8)
    for _ in range(1500):
        a, b = ("".join(rng.choices("ab🙂", k=rng.randrange(12))) for _ in range(2))
        limit = rng.randrange(14)
        distance = levenshtein(a, b)
        assert edit_distance(a, b, limit) == (distance if distance <= limit else None)
    long_text = generate_text(1, 50_000)
    assert (
        edit_distance(long_text, "¡" + long_text[:200_000] + long_text[200_003:], 10**5)
        == 4
    )


def test_all_edit_distance_implementations_match_reference():
    rng = random.Random(9)
    for seed in range(300):
        text = "".join(rng.choices("ab🙂\0", k=rng.randrange(1, 120)))
        a, b = sorted(
            (text, add_typos(text, seed, rng.randrange(len(text) + 1))), key=len
        )
        distance = levenshtein(a, b)
        for distance_fn in (edit_copies._myers_distance, edit_distance):
            assert (
                distance_fn(b, a, distance)
                == distance_fn(b, a, distance + 9)
                == distance
            )
            assert distance_fn(b, a, distance - 1) is None
        assert is_within_distance(a, b, distance) and not is_within_distance(
            a, b, distance - 1
        )


def test_samples_match_exactly_where_reference_walks_match():
    texts = [generate_text(2, 60), add_typos(generate_text(2, 60), 1, 4)]

    def compute_reference_samples(text):
        walks = [walk(text, walk_index) for walk_index in range(EMBEDDING.n_walks)]
        samples = {}
        for step, sample_index in EMBEDDING._schedule():
            ngrams = walks[sample_index * EMBEDDING.n_walks // EMBEDDING.n_samples]
            if step < len(ngrams):
                samples[sample_index] = step, ngrams[step]
        return [samples[sample_index] for sample_index in range(EMBEDDING.n_samples)]

    expected = [a == b for a, b in zip(*map(compute_reference_samples, texts))]
    assert np.equal(*EMBEDDING.samples(pa.array(texts))).tolist() == expected
    assert 0 < sum(expected) < len(expected)


def test_similarity_decreases_with_edit_distance_and_covers_full_text():
    texts = [generate_text(seed, 300) for seed in range(8)]
    means = [
        np.mean([likeness(t, add_typos(t, 1, n)) for t in texts])
        for n in (0, 2, 20, 200)
    ]
    assert means[0] == 1 > means[1] > 0.8 > means[2] > means[3]
    assert likeness(texts[0], texts[1]) < 0.03
    long_text = generate_text(3, 6000)
    assert likeness(
        long_text, long_text[:30_000] + generate_text(4, 6000)[30_000:]
    ) == pytest.approx(0.75, abs=0.15)


def test_fingerprints_are_independent_of_batching(spark, monkeypatch):
    docs_df = documents(spark, make_edge_case_documents())
    rows = collect_tuples(
        docs_df.select("text", EMBEDDING.fingerprint().alias("fingerprint"))
    )
    monkeypatch.setattr(edit_embedding, "CHARACTERS_AT_ONCE", 1)
    unbatched = EMBEDDING.samples(pa.array([text for text, _ in rows]))
    assert [fingerprint for _, fingerprint in rows] == [
        row.tobytes() for row in unbatched
    ]
    assert dict(rows)[None] == dict(rows)[""] == bytes(2 * EMBEDDING.n_samples)


def test_similarity_column_expression(spark):
    pairs = [
        (generate_text(1, 90), add_typos(generate_text(1, 90), 1, 5)),
        ("", "a"),
        ("", ""),
    ]
    fingerprints = EMBEDDING.fingerprint("a"), EMBEDDING.fingerprint(F.col("b"))
    similarity = EMBEDDING.likeness(*fingerprints).alias("near")
    result_df = make_df(spark, "a string, b string", pairs).select(similarity)
    assert collect_tuples(result_df) == [
        (0.0,),
        (pytest.approx(likeness(*pairs[0])),),
        (1.0,),
    ]


def test_clusters_match_all_pairs_verification(spark, nothing_is_small):
    # Two clusters have a common prefix, so they share LSH bands but fail verification.
    prefix = generate_text(0, 40)
    originals = [
        prefix + generate_text(1, 30),
        prefix + generate_text(2, 30),
        generate_text(3, 70),
        generate_text(4, 70),
    ]
    texts = [add_typos(text, seed, seed % 3) for text in originals for seed in range(6)]
    cluster_ids = list(range(len(texts)))
    for a, b in combinations(cluster_ids[:], 2):
        if (
            edit_distance(texts[a], texts[b], max(len(texts[a]), len(texts[b])) // 5)
            is not None
        ):
            cluster_ids[b] = min(cluster_ids[a], cluster_ids[b])
    assert len(set(cluster_ids)) == 4
    assert collect_tuples(
        cluster_by_edit_distance(documents(spark, enumerate(texts)))
    ) == list(enumerate(cluster_ids))


def test_clusters_near_duplicates_with_headers_footers_or_replaced_words(spark):
    # Each synthetic text has exactly one near-duplicate, so the pair cannot be linked transitively.
    rng, texts = random.Random(3), []
    for seed in range(120):
        text, other = (
            generate_text(2 * seed + n, (20, 100, 400, 1500)[seed % 4]) for n in (0, 1)
        )
        line = other[: len(text) // 4 - 1] + "\n"
        words = text.split(" ")
        for index in rng.sample(range(len(words)), len(words) // 8):
            words[index] = rng.choice(other.split())
        variants = (
            line + text,
            text[len(text) // 5 :],
            text + line,
            text[:9] + line + text[9:],
        )
        variant = (*variants, " ".join(words))[seed % 5]
        assert (
            edit_distance(text, variant, max(len(text), len(variant)) // 5) is not None
        )
        texts += [text, variant]
    actual = collect_tuples(
        cluster_by_edit_distance(documents(spark, enumerate(texts)))
    )
    assert actual == [(i, i - i % 2) for i in range(len(texts))]


def test_anchor_bands_are_independent_of_batching():
    texts = pa.array(
        [text for _, text in make_edge_case_documents()]
        + [generate_text(n, n) for n in range(40)]
    )
    all_bands = EditAnchors().bands(texts, 0.8)
    fields = ["band", "before", "after"]
    for row in range(len(texts)):
        unbatched = EditAnchors().bands(texts[row : row + 1], 0.8)
        batched = all_bands[all_bands["row"] == row]
        assert sorted(unbatched[fields].tolist()) == sorted(batched[fields].tolist())


def test_finds_near_duplicates_with_dense_typos_at_every_length(spark):
    # Each synthetic text has one deliberately corrupted copy within the edit distance threshold.
    cases = list(product((40, 300, 2000, 10_000), (0.05, 0.1, 0.15), range(30)))
    texts = []
    for seed, (n_chars, typo_rate, _) in enumerate(cases):
        text = generate_text(seed, n_chars // 4)[:n_chars]
        texts += [text, add_typos(text, seed, int(typo_rate * n_chars))]
    cluster_ids = dict(
        collect_tuples(cluster_by_edit_distance(documents(spark, enumerate(texts))))
    )
    assert all(
        cluster_id // 2 == doc_id // 2 for doc_id, cluster_id in cluster_ids.items()
    )
    false_negatives = Counter(
        case[:2] for n, case in enumerate(cases) if cluster_ids[2 * n + 1] != 2 * n
    )
    assert max(false_negatives.values(), default=0) <= 1


@pytest.fixture
def n_checked(monkeypatch):
    """Record the number of candidate pairs passed to each verification call."""
    counts = []
    original_verify = edit_copies._verified

    def count_and_verify(pairs_df, *args):
        counts.append(pairs_df.count())
        return original_verify(pairs_df, *args)

    monkeypatch.setattr(edit_copies, "_verified", count_and_verify)
    return counts


def test_verification_count_scales_linearly_with_shared_prefix(spark, n_checked):
    totals = []
    for n_texts in (500, 2000):
        texts = [
            generate_text(0, 80) + generate_text(1 + seed, 80)
            for seed in range(n_texts)
        ]
        texts += [add_typos(text, 1, len(text) // 10) for text in texts[100:120]]
        actual = collect_tuples(
            cluster_by_edit_distance(documents(spark, enumerate(texts)))
        )
        assert actual == list(enumerate([*range(n_texts), *range(100, 120)]))
        totals.append(sum(n_checked) - sum(totals))
    assert totals[1] <= 5 * totals[0] and totals[1] <= 5 * 2000


def test_finds_boilerplate_only_near_duplicates_in_hot_buckets(spark):
    # Pad with dashes so that the bands of one passage do not extend into the next.
    passages = [
        "-" * 70 + generate_text(seed, 60)[:300] + "-" * 70 for seed in range(12)
    ]
    texts = [
        a + b + suffix for a, b in combinations(passages, 2) for suffix in ("", "-")
    ]
    actual = collect_tuples(
        cluster_by_edit_distance(documents(spark, enumerate(texts)))
    )
    assert actual == [(i, i - i % 2) for i in range(len(texts))]


def test_candidate_pairs_are_independent_of_routing_and_sharding(spark, monkeypatch):
    large_cluster = [add_typos(generate_text(0, 60), seed, 2) for seed in range(300)]
    paired_texts = [
        add_typos(generate_text(1 + seed // 2, 60), seed, 5) for seed in range(40)
    ]
    texts_df = make_df(
        spark, "node bigint, text string", enumerate(large_cluster + paired_texts)
    )
    nodes_df = texts_df.repartition(3).withColumn("n_chars", F.length("text"))
    baseline = [
        collect_tuples(df)
        for df in edit_buckets.find_bucket_candidates(nodes_df, EditAnchors(), 0.8)
    ]
    monkeypatch.setattr(edit_buckets, "SHARD_CHARS", 5000)
    monkeypatch.setattr(edit_buckets, "FAN_OUT", 4)
    assert [
        collect_tuples(df)
        for df in edit_buckets.find_bucket_candidates(nodes_df, EditAnchors(), 0.8)
    ] == baseline
    assert {(node, node + 1) for node in range(300, 340, 2)} <= set(baseline[0])


def test_shard_routing_is_independent_of_entry_order():
    entries = np.zeros(900, edit_buckets._ENTRY_DTYPE)
    entries["node"], entries["band"] = np.arange(900), np.arange(900) % 5

    def get_shard_assignments(input_entries):
        batches = edit_buckets._route_entries(
            input_entries, n_shards=64, span=4
        ).to_pylist()
        return {
            node: batch["shard"]
            for batch in batches
            for node in np.frombuffer(batch["entries"], entries.dtype)["node"].tolist()
        }

    assert get_shard_assignments(entries) == get_shard_assignments(
        np.random.default_rng(1).permutation(entries)
    )


def test_sketch_filter_rejects_partial_overlaps_and_keeps_near_duplicates(spark):
    duplicate_pairs = [("", None), ("ab " * 900, "x" + add_typos("ab " * 900, 1, 300))]
    overlap_pairs = []
    for seed in range(100):
        text, other = generate_text(2 * seed, 100 + 20 * seed), generate_text(
            2 * seed + 1, 100 + 20 * seed
        )
        prefix_len = len(text) // 5
        variants = (
            add_typos(text, seed, len(text) // 7),
            text[prefix_len:],
            other[:prefix_len] + text[prefix_len:],
        )
        duplicate_pairs += [(text, variant) for variant in variants]
        overlap_pairs.append((text, text[:prefix_len] + other[prefix_len:]))

    def count_matches(pairs):
        is_match = outlines_agree(text_sketch("a"), text_sketch("b"), 0.8)
        return make_df(spark, "a string, b string", pairs).filter(is_match).count()

    assert (
        count_matches(duplicate_pairs) == len(duplicate_pairs)
        and count_matches(overlap_pairs) <= 20
    )


def test_clustering_handles_edge_cases_and_empty_input(spark):
    cluster_ids = {2: 1, 2**63 - 1: -(2**63)}
    expected = [
        (i, cluster_ids.get(i, i)) for i, _ in make_edge_case_documents() if i
    ] + [(None, 8), (None, 1)]
    assert collect_tuples(
        cluster_by_edit_distance(documents(spark, make_edge_case_documents()))
    ) == sort_rows(expected)
    assert cluster_by_edit_distance(documents(spark, [])).isEmpty()
