"""Test the Merkle manifest against a pure Python reference. All documents are synthetic."""

from hashlib import sha256
from itertools import batched

import pytest
from pyspark.sql import functions as F

from factorloom.llm.manifest import Manifest, build_manifest
from factorloom.llm.queries import build_audit_report
from factorloom.session import scratch_scope
from tests.helpers import collect_tuples
from tests.llm.corpus import documents, sort_rows, make_edge_case_documents

DOCS_SCHEMA = "doc_id bigint, source string, lang string, n_chars bigint, text string"
SOURCES = [None, "", "web", "web", "web", "web", "Ａ", "𝒜"]


def hash_parts(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf_of(row):
    return hash_parts(
        *("-" if x is None else f"{len(str(x).encode())}:{x}" for x in row)
    )


def build_reference_merkle_tree(nodes, fan_out):
    """Return the root hash and each leaf's proof: its left and right siblings at every level."""
    proofs, positions = [[] for _ in nodes], range(len(nodes))
    while len(nodes) > 1:
        groups = list(batched(nodes, fan_out))
        for proof, position in zip(proofs, positions, strict=True):
            group, offset = groups[position // fan_out], position % fan_out
            proof.append(("".join(group[:offset]), "".join(group[offset + 1 :])))
        nodes, positions = [hash_parts(*group) for group in groups], [
            position // fan_out for position in positions
        ]
    return nodes[0], proofs


def build_reference_manifest(rows, fan_out=16):
    """Return each row with its leaf hash, subroot, root and Merkle proof."""
    rows_by_source = [
        [
            row
            for *_, row in sort_rows(
                (row[0], leaf_of(row), row) for row in rows if row[1] == source
            )
        ]
        for (source,) in sort_rows({(row[1],) for row in rows})
    ]
    subtrees = [
        build_reference_merkle_tree([*map(leaf_of, source_rows)], fan_out)
        for source_rows in rows_by_source
    ]
    root, subroot_proofs = build_reference_merkle_tree(
        [subroot for subroot, _ in subtrees], fan_out
    )
    return [
        (row, leaf_of(row), subroot, root, proof + subroot_proof)
        for source_rows, (subroot, proofs), subroot_proof in zip(
            rows_by_source, subtrees, subroot_proofs, strict=True
        )
        for row, proof in zip(source_rows, proofs, strict=True)
    ]


def build_reference_audit(rows, transform_row):
    report = []
    for row, leaf, subroot, root, proof in build_reference_manifest(rows):
        computed_hash = leaf_of(transform_row(row))
        for left, right in proof:
            computed_hash = hash_parts(left, computed_hash, right)
        siblings_hash = hash_parts(*sum(proof, ()))
        report.append(
            (
                row[0],
                leaf,
                subroot,
                root,
                siblings_hash,
                computed_hash,
                computed_hash == root,
            )
        )
    return sort_rows(report)


def assert_proofs_match_reference(spark, rows, fan_out):
    manifest = build_manifest(documents(spark, rows, DOCS_SCHEMA), fan_out=fan_out)
    actual = (
        manifest.proofs().select("doc_id", "leaf", "subroot", "root", "proof").collect()
    )
    expected = [
        (row[0], *rest) for row, *rest in build_reference_manifest(rows, fan_out)
    ]
    assert sort_rows(
        (*row[:-1], [*map(tuple, row.proof)]) for row in actual
    ) == sort_rows(expected)
    return manifest


def test_audit_flags_exactly_the_modified_documents(spark):
    rows = [(n * 7 - 99, SOURCES[n % 8], "en", n, f"Text é {n}") for n in range(600)]
    rows += [(10**6 + n, f"lone{n}", None, None, None) for n in range(12)]
    rows += [(10**7 + n, "seventeen", "de", 0, "") for n in range(17)]
    docs_df = documents(spark, rows, DOCS_SCHEMA)
    modified_df = docs_df.withColumn(
        "text", F.expr("if(doc_id % 5 = 0, upper(text), text)")
    )

    def modify_row(row):
        return (*row[:4], row[4].upper()) if row[0] % 5 == 0 and row[4] else row

    assert collect_tuples(
        build_audit_report(docs_df, modified_df)
    ) == build_reference_audit(rows, modify_row)


def test_deep_trees_handle_edge_cases_without_broadcast(
    spark, many_partitions, nothing_is_small
):
    rows = [
        (doc_id, None, None, 1, text) for doc_id, text in make_edge_case_documents()
    ]
    rows += [(n, "hot" if n % 9 else f"s{n}", "en", 1, "same") for n in range(45)]
    manifest = assert_proofs_match_reference(spark, rows, fan_out=2)
    verification_df = manifest.verify(documents(spark, rows, DOCS_SCHEMA))
    assert collect_tuples(verification_df, "verified") == [(True,)] * len(rows)


def test_single_document_is_root_and_fails_verification_when_missing(spark):
    row = (1, "web", "en", 2, "hi")
    manifest = assert_proofs_match_reference(spark, [row], fan_out=16)
    assert manifest.root == leaf_of(row)
    other_df = documents(spark, [(2, *row[1:])], DOCS_SCHEMA)
    assert collect_tuples(
        manifest.verify(other_df), "doc_id", "folded_root", "verified"
    ) == [(1, None, False)]


def test_empty_input_has_no_root(spark):
    docs_df = documents(spark, [], DOCS_SCHEMA)
    manifest = build_manifest(docs_df)
    assert manifest.root is None and manifest.verify(docs_df).isEmpty()
    with pytest.raises(ValueError, match="fan_out"):
        build_manifest(docs_df, fan_out=1)


def test_written_manifest_is_usable_after_scratch_cleanup(spark, tmp_path):
    rows = [(n, SOURCES[n % 8], "en", n, f"Text {n}") for n in range(30)]
    path = str(tmp_path / "manifest")
    with scratch_scope(spark):
        original_manifest = build_manifest(documents(spark, rows, DOCS_SCHEMA))
        original_manifest.write(path)
    manifest = Manifest.read(
        spark, path, trusted_root=build_reference_manifest(rows)[0][3]
    )

    modified_row = (*rows[0][:4], "Other")
    added_row = (None,) * 5
    current_df = documents(
        spark, [modified_row, *rows[2:], rows[5], added_row, added_row], DOCS_SCHEMA
    )
    assert collect_tuples(
        manifest.verify(current_df).filter("NOT verified"), "doc_id"
    ) == [(0,), (1,)]
    unlisted_counts = [(added_row, 2), (modified_row, 1), (rows[5], 1)]
    assert collect_tuples(manifest.unlisted(current_df)) == [
        (*row[:2], leaf_of(row), n) for row, n in unlisted_counts
    ]
    with pytest.raises(ValueError, match="another root"):
        Manifest.read(spark, path, trusted_root=hash_parts("other"))
    with pytest.raises(Exception, match="already exists"):
        manifest.write(path)


def test_empty_manifest_round_trips_with_its_fields(spark, tmp_path):
    docs_df = documents(spark, [], DOCS_SCHEMA)
    path = str(tmp_path / "manifest")
    build_manifest(docs_df, fields=["text"]).write(path)
    manifest = Manifest.read(spark, path)
    assert (manifest.root, manifest.fields) == (None, ("text",))
    assert manifest.unlisted(docs_df).isEmpty()
