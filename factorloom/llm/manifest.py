"""A Merkle manifest: one root digest for a corpus and an inclusion proof for each document.

Each source has a tree over its documents, and a top tree combines the sources' subroots. Proofs are
built by pointer jumping. A node starts with a pointer to its parent and the siblings for that step.
Each self-join advances the pointer to the ancestor's ancestor and appends the ancestor's proof, so
the distance covered doubles until it reaches the root. Nothing points to a leaf, so the leaves are
joined only in the last step and their long proofs are never shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from factorloom.llm.frames import settle
from factorloom.operators.joins import LookupTable
from factorloom.operators.ranking import with_exact_rank
from factorloom.session import delete_spooled

LEAF_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
DIGEST_CHARS = 64

# Sources form the bottom level of the top tree, numbered above every level of a document tree.
_SOURCE_LEVEL = 64
_NODE_SCHEMA = "struct<level: int, source: string, position: long>"
_EMPTY_PROOF_SQL = "CAST(array() AS array<struct<before: string, after: string>>)"


@dataclass(frozen=True)
class Manifest:
    """The Merkle trees of a corpus.

    Attributes:
        leaves: Each document's ``doc_id``, ``source``, ``leaf`` and position in the tree.
        paths: Each non-leaf node's ``children``, ``subroot`` and complete ``proof``.
        root: The root digest, or None for an empty corpus.
    """

    leaves: DataFrame
    paths: DataFrame
    root: str | None
    fields: Sequence[str]

    @classmethod
    def read(
        cls, spark: SparkSession, path: str, trusted_root: str | None = None
    ) -> Manifest:
        """Load the manifest at `path`, raising if `trusted_root` is given and does not match.

        Anyone who can alter a corpus may also be able to rebuild its manifest, so store the root
        separately.
        """
        summary = spark.read.parquet(f"{path}/summary").first()
        if trusted_root not in (None, summary.root):
            raise ValueError(f"the manifest at {path} has another root: {summary.root}")
        leaves, paths = (
            spark.read.parquet(f"{path}/{name}") for name in ("leaves", "paths")
        )
        return cls(leaves, paths, summary.root, tuple(summary.fields))

    def write(self, path: str) -> None:
        """Save the manifest as Parquet under `path` without overwriting existing data.

        The summary is written last, so a partial write cannot be read.
        """
        self.leaves.write.parquet(f"{path}/leaves")
        self.paths.write.parquet(f"{path}/paths")
        root = F.lit(self.root).cast("string")
        fields = F.lit(list(self.fields))
        summary = self.leaves.sparkSession.range(1, numPartitions=1).select(
            root, fields
        )
        summary.toDF("root", "fields").write.parquet(f"{path}/summary")

    def proofs(self) -> DataFrame:
        """Return the inclusion proof of each document.

        The columns are ``doc_id``, ``source``, ``leaf``, ``subroot``, ``root`` and ``proof``. A
        proof has one step per ancestor, with the sibling digests ``before`` and ``after`` the node.
        """
        return self._with_proofs(self.leaves)

    def verify(self, docs: DataFrame) -> DataFrame:
        """Return the `proofs` with a ``folded_root`` recomputed from `docs` and ``verified``.

        For a listed document that is unchanged in `docs`, the root is recomputed from its own leaf.
        Otherwise it is recomputed from the smallest unlisted leaf with the same id, or is null if
        there is none. Use `unlisted` to find rows that are not in the manifest.
        """
        key = F.struct("doc_id").alias("key")
        expected = self.leaves.select(key, "leaf", F.lit(True).alias("is_listed"))
        actual = docs.select(key, leaf_digest(self.fields), F.lit(False))
        differences = settle(
            expected.union(actual)
            .groupBy("key", "leaf")
            .agg(
                F.expr("every(is_listed) AS is_gone"),
                F.expr("every(NOT is_listed) AS is_new"),
            )
            .filter("is_gone OR is_new")
        )
        replacements = (
            differences.filter("is_new")
            .groupBy("key")
            .agg(F.min("leaf").alias("stand_in"))
        )
        missing = LookupTable.of(
            differences.filter("is_gone")
            .drop("is_new")
            .join(replacements, "key", "left")
        )
        flagged = missing.attach_to(
            self.leaves.select("*", key), ["key", "leaf"], "parent", "left"
        )
        current_leaf = F.expr("if(is_gone, stand_in, leaf)")
        return (
            self._with_proofs(flagged)
            .withColumn("folded_root", root_from_proof(current_leaf, F.col("proof")))
            .withColumn("verified", F.expr("folded_root <=> root"))
            .drop("key", "is_gone", "stand_in")
        )

    def unlisted(self, docs: DataFrame) -> DataFrame:
        """Return the ``doc_id``, ``source`` and ``leaf`` of added or modified rows.

        ``n_rows`` is how many more such rows `docs` has than the manifest, so an extra duplicate of
        a listed row is reported too. Comparison is null-safe, and empty input returns no rows.
        """
        actual = docs.select("doc_id", "source", leaf_digest(self.fields), F.lit(1))
        return (
            self.leaves.selectExpr("doc_id", "source", "leaf", "-1 AS n_rows")
            .union(actual)
            .groupBy("doc_id", "source", "leaf")
            .agg(F.sum("n_rows").alias("n_rows"))
            .filter("n_rows > 0")
        )

    def _with_proofs(self, leaves: DataFrame) -> DataFrame:
        parents = self.paths.withColumnRenamed("node", "parent").hint("merge")
        return leaves.join(parents, "parent").select(
            *leaves.drop("parent", "place").columns,
            "subroot",
            F.lit(self.root).cast("string").alias("root"),
            F.concat(_parent_proof_step(), "proof").alias("proof"),
        )


def build_manifest(
    docs: DataFrame, fields: Sequence[str] = LEAF_FIELDS, fan_out: int = 16
) -> Manifest:
    """Hash each row into a leaf, and every `fan_out` consecutive nodes into their parent.

    The last group of a level may be smaller, even a single node, and a level with only one node is
    the root of its tree. Leaves are sorted by ``doc_id`` within their ``source``, and sources by
    their UTF-8 bytes.

    Nulls sort first, ties on id are broken by leaf digest, and duplicate rows produce duplicate
    leaves. Texts are hashed in full, and null is distinct from empty. Only `fields` are hashed. A
    source may be of any size, and empty input produces no leaves and no root.
    """
    if fan_out < 2:
        raise ValueError("fan_out must be at least 2")
    hashed = settle(
        docs.select("doc_id", "source", leaf_digest(fields).alias("digest"))
    )
    source_node_sql = (
        f"named_struct('level', {_SOURCE_LEVEL}, 'source', source, 'position', 0L)"
    )
    leaves, *inner_levels = _build_levels(
        with_exact_rank(hashed, ["source"], ["doc_id", "digest"]), 0, fan_out
    )
    delete_spooled(hashed)

    subroots = _union_by_name(
        [level.filter("width = 1") for level in (leaves, *inner_levels)],
        "source",
        "digest",
    )
    sources = with_exact_rank(subroots, [], ["source"]).selectExpr(
        "* EXCEPT (source)",
        f"{source_node_sql} AS node",
        "digest AS subroot",
        "string(NULL) AS children",
        "string(NULL) AS source",
    )
    top_levels = _build_levels(sources, _SOURCE_LEVEL, fan_out)
    root = top_levels[-1].agg(F.max("digest")).first()[0]

    leaves, *inner_levels = (
        level.withColumn("parent", F.expr(f"coalesce(parent, {source_node_sql})"))
        for level in (leaves, *inner_levels)
    )
    nodes = _union_by_name(
        [*inner_levels, *top_levels], "node", "parent", "place", "children", "subroot"
    )
    paths = _with_root_proofs(nodes, len(inner_levels) + len(top_levels))
    leaves = leaves.selectExpr("doc_id", "source", "digest AS leaf", "parent", "place")
    return Manifest(leaves, paths, root, fields)


def leaf_digest(fields: Sequence[str] = LEAF_FIELDS) -> Column:
    """Return the SHA-256 of a row's fields, each encoded as ``<bytes>:<value>``, or ``-`` if null."""

    def encode_field(name: str) -> Column:
        value = F.col(name).cast("string")
        return F.coalesce(
            F.concat(F.octet_length(value), F.lit(":"), value), F.lit("-")
        )

    return F.sha2(F.concat(*map(encode_field, fields)), 256)


def root_from_proof(leaf: Column, proof: Column) -> Column:
    """Recompute the root digest from a leaf and its proof."""
    return F.aggregate(
        proof,
        leaf,
        lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256),
    )


def proof_digest(proof: Column) -> Column:
    """Return the SHA-256 of all siblings in a proof, level by level and from left to right."""
    siblings = F.transform(proof, lambda step: F.concat(step["before"], step["after"]))
    return F.sha2(F.array_join(siblings, ""), 256)


def _build_levels(ranked: DataFrame, level: int, fan_out: int) -> list[DataFrame]:
    """Build the levels of one tree per ``source``, bottom-up from the ranked nodes.

    Each node has the ``width`` of its level, a ``parent`` (null at the root) and its index under
    that parent, ``place``. ``children`` holds the concatenated digests of the node's children.
    """

    def with_parents(nodes: DataFrame) -> DataFrame:
        parent_sql = f"CAST(struct({level + 1}, source, position DIV {fan_out}) AS {_NODE_SCHEMA})"
        return nodes.selectExpr(
            "* EXCEPT (position)",
            f"if(width > 1, {parent_sql}, NULL) AS parent",
            f"int(position % {fan_out}) AS place",
        )

    max_width = ranked.agg(F.max("group_size")).first()[0] or 0
    bottom_level = ranked.selectExpr(
        "* EXCEPT (rank, group_size)", "rank - 1 AS position", "group_size AS width"
    )
    levels = [settle(with_parents(bottom_level))]
    children_sql = (
        "array_join(sort_array(collect_list(struct(place, digest))).digest, '')"
    )
    while max_width > 1:
        level, max_width = level + 1, -(-max_width // fan_out)
        parents = (
            levels[-1]
            .filter("width > 1")
            .groupBy(F.col("parent").alias("node"), "width")
            .agg(F.expr(f"{children_sql} AS children"))
            .selectExpr(
                "node",
                "node.source",
                "node.position",
                f"(width + {fan_out - 1}) DIV {fan_out} AS width",
                "children",
                "sha2(children, 256) AS digest",
            )
        )
        levels.append(settle(with_parents(parents)))
    return levels


def _with_root_proofs(nodes: DataFrame, height: int) -> DataFrame:
    """Add each node's ``proof`` up to the root, and the ``subroot`` on that path."""
    parents = nodes.selectExpr("node AS parent", "children").hint("merge")
    state = settle(
        nodes.withColumnRenamed("children", "own_children")
        .join(parents, "parent", "left")
        .withColumns({"ancestor": F.col("parent"), "proof": _parent_proof_step()})
        .selectExpr("node", "ancestor", "proof", "subroot", "own_children AS children")
    )
    distance = 1
    while distance < height:
        # Only nodes above this level can be ancestors. The join key may be heavily skewed, since
        # one node can be the ancestor of most others.
        upper_nodes = state.filter(F.col("node.level") > distance).drop("children")
        ancestors = LookupTable.of(upper_nodes, settle)
        lookup = ancestors.renamed(
            "ancestor", "next_ancestor", "more_proof", "passed_subroot"
        )
        next_state = lookup.attach_to(state, ["ancestor"], "node", "left").selectExpr(
            "node",
            "next_ancestor AS ancestor",
            f"concat(proof, coalesce(more_proof, {_EMPTY_PROOF_SQL})) AS proof",
            "coalesce(subroot, passed_subroot) AS subroot",
            "children",
        )
        previous_state = state
        state = settle(next_state)
        distance = 2 * distance
        delete_spooled(previous_state, ancestors.rows)
    return state.drop("ancestor")


def _parent_proof_step() -> Column:
    """Return the one-step proof for index ``place`` in ``children``, or an empty one if null."""
    before = f"left(children, {DIGEST_CHARS} * place) AS before"
    after = f"substring(children, {DIGEST_CHARS} * (place + 1) + 1) AS after"
    return F.expr(
        f"if(children IS NULL, {_EMPTY_PROOF_SQL}, array(struct({before}, {after})))"
    )


def _union_by_name(dfs: Sequence[DataFrame], *columns: str) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs).select(
        *columns
    )
