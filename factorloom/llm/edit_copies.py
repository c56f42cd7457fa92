"""Cluster near-duplicates: generate candidates by LSH, then verify them by exact edit distance."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from factorloom.llm.edit_anchors import EditAnchors
from factorloom.llm.edit_buckets import is_candidate_pair, find_bucket_candidates
from factorloom.llm.edit_embedding import code_points
from factorloom.llm.edit_outlines import text_sketch, outlines_agree
from factorloom.llm.frames import null_to_empty, settle
from factorloom.llm.pair_values import join_pair_values
from factorloom.operators.components import connected_components
from factorloom.operators.joins import LookupTable, block_join, with_group_aggregates
from factorloom.session import delete_spooled

COMPARISON_BATCH_SIZE = 2**20
COLUMN_BATCH_SIZE = 32

# Chunks of this length rarely match by chance, and usually fit between two edits.
MATCH_CHUNK_CHARS = 16

# With at most one edit per this many characters, Ukkonen's algorithm is cheaper than Myers'.
SPARSE_EDITS = 128

# Unrelated prose texts differ by more than this many edits per character.
UNRELATED_EDIT_RATE = 0.6


def cluster_by_edit_distance(
    docs: DataFrame, min_similarity: float = 0.8, anchors: EditAnchors = EditAnchors()
) -> DataFrame:
    """Return each row's ``doc_id`` and ``class_id``, the lowest id in its near-duplicate cluster.

    Clusters are connected components. Two texts have an edge if they share a band, their sketches
    match and they reach `min_similarity`. There are no false positive edges, and few false
    negatives at any text length. Identical texts are deduplicated into one node. Each text is first
    verified against one candidate and the pivots of its oversized buckets, then against its
    remaining candidates in other clusters. Oversized buckets are searched for those only if the
    text has too few rarer bands, so sharing half a text with many others costs few comparisons.

    Null texts are treated as empty, long texts are not truncated, duplicate rows are preserved, and
    null ids are skipped when choosing ``class_id``. Other columns are ignored, and empty input
    gives empty output.
    """
    hashed_docs = docs.select("doc_id", null_to_empty("text").alias("text")).withColumn(
        "digest", F.unhex(F.sha2("text", 256))
    )
    nodes = settle(
        hashed_docs.groupBy("digest")
        .agg(F.min("doc_id").alias("least_id"), F.any_value("text").alias("text"))
        .withColumns({"n_chars": F.length("text"), "outline": text_sketch("text")})
        .withColumn("node", F.monotonically_increasing_id())
    )
    pairs, oversized_buckets = find_bucket_candidates(nodes, anchors, min_similarity)
    member_struct = F.struct("before", "after", "place", "n_chars").alias("own")
    members = settle(
        with_group_aggregates(
            oversized_buckets.select("band", "node", "n_bands", member_struct),
            ["band"],
            "node",
            pivot="min(node)",
            of_pivot="min_by(own, node)",
            n_members="count(*)",
        )
    )
    pivot_candidates = members.filter(
        is_candidate_pair(F.col("own"), F.col("of_pivot"), min_similarity)
    )
    initial_pairs = settle(
        pivot_candidates.filter("node != pivot")
        .selectExpr("pivot AS a", "node AS b")
        .unionByName(pairs.groupBy("b").agg(F.min("a").alias("a")))
        .distinct()
    )
    clusters = _build_cluster_lookup(_verified(initial_pairs, nodes, min_similarity))

    remaining_pairs = pairs.union(
        _pair_oversized_buckets(members, clusters, min_similarity)
    ).subtract(initial_pairs)
    cross_cluster_pairs = _with_pair_cluster_ids(
        settle(remaining_pairs), clusters, "a", "b"
    ).filter("a_class != b_class")
    cluster_edges = _verified(cross_cluster_pairs, nodes, min_similarity).select(
        "a_class", "b_class"
    )

    clustered_nodes = _with_cluster_id(
        nodes.drop("text", "outline"), clusters, "node", "node"
    )
    merged_nodes = _with_cluster_id(
        clustered_nodes, _build_cluster_lookup(cluster_edges), "node_class", "node"
    )
    labelled_nodes = with_group_aggregates(
        merged_nodes, ["node_class_class"], "node", class_id="min(least_id)"
    )
    class_id_lookup = LookupTable.of(labelled_nodes.select("digest", "class_id"))
    return class_id_lookup.attach_to(
        hashed_docs.drop("text"), ["digest"], "doc_id"
    ).select("doc_id", "class_id")


def verified_similarity(
    first: Column, second: Column, min_similarity: float = 0.8
) -> Column:
    """Return the normalised edit similarity: 1 - distance / length of the longer text.

    The result is null if it is below `min_similarity` or a text is null. Two empty texts give 1.
    """

    def compute_similarity(a: str | None, b: str | None) -> float | None:
        if a is None or b is None:
            return None
        max_length = max(len(a), len(b), 1)
        distance = _exact_distance(
            a, b, limit=int(round((1 - min_similarity) * max_length, 6))
        )
        return None if distance is None else 1 - distance / max_length

    @F.arrow_udf("double")
    def edit_similarity(left: pa.Array, right: pa.Array) -> pa.Array:
        pairs = zip(left, right, strict=True)
        return pa.array(
            [compute_similarity(a.as_py(), b.as_py()) for a, b in pairs], pa.float64()
        )

    return edit_similarity(first, second)


def edit_distance(first: str, second: str, limit: int) -> int | None:
    """Return the Levenshtein distance in code points, or None if it exceeds `limit`.

    Tracks the furthest row that each diagonal reaches with 0, 1, 2, ... edits, so near-duplicates
    are cheap to compare regardless of length (Ukkonen, 1985).
    """
    target_diagonal = len(second) - len(first)
    if abs(target_diagonal) > limit:
        return None
    # Distinct sentinels terminate every run of matches.
    a = np.append(code_points(first), -1)
    b = np.append(code_points(second), -2)
    furthest_rows = np.zeros(1, np.int64)
    for edits in range(limit + 1):
        diagonals = np.arange(-edits, edits + 1)
        furthest_rows = np.minimum(
            furthest_rows, np.minimum(len(first), len(second) - diagonals)
        )
        _extend_diagonals(a, b, furthest_rows, diagonals)
        if abs(target_diagonal) <= edits and furthest_rows[
            edits + target_diagonal
        ] == len(first):
            return edits
        padded = np.concatenate([[-1, -1], furthest_rows, [-1, -1]])
        furthest_rows = np.maximum(
            padded[:-2], np.maximum(padded[1:-1], padded[2:]) + 1
        )
    return None


def is_within_distance(first: str, second: str, limit: int) -> bool:
    """Check whether the Levenshtein distance is at most `limit`, trying a cheap bound first."""
    shorter, longer = sorted((first, second), key=len)
    if _distance_upper_bound(longer, shorter, limit) <= limit:
        return True
    return _exact_distance(longer, shorter, limit) is not None


def _exact_distance(first: str, second: str, limit: int) -> int | None:
    """Strip common affixes, then use `edit_distance` if edits are sparse and Myers' otherwise."""
    shorter, longer = sorted(_strip_common_affixes(first, second), key=len)
    sparse_distance = edit_distance(
        longer, shorter, min(limit, len(longer) // SPARSE_EDITS)
    )
    return (
        _myers_distance(longer, shorter, limit)
        if sparse_distance is None
        else sparse_distance
    )


def _distance_upper_bound(first: str, second: str, limit: int) -> int:
    """Bound the distance from above by greedily matching chunks in order and replacing the gaps."""
    edits = first_pos = second_pos = 0
    for start in range(0, len(first) - MATCH_CHUNK_CHARS + 1, MATCH_CHUNK_CHARS):
        if edits + start - first_pos > limit + MATCH_CHUNK_CHARS:
            break
        # Widen the search window only after misses, so a repeated line does not cause misalignment.
        search_end = second_pos + 4 * (start - first_pos + MATCH_CHUNK_CHARS)
        match_pos = second.find(
            first[start : start + MATCH_CHUNK_CHARS], second_pos, search_end
        )
        if match_pos >= 0:
            if start > first_pos or match_pos > second_pos:
                edits += _replacement_cost(
                    first[first_pos:start], second[second_pos:match_pos]
                )
            first_pos = start + MATCH_CHUNK_CHARS
            second_pos = match_pos + MATCH_CHUNK_CHARS
    return edits + _replacement_cost(first[first_pos:], second[second_pos:])


def _replacement_cost(old: str, new: str) -> int:
    return max(map(len, _strip_common_affixes(old, new)))


def _strip_common_affixes(old: str, new: str) -> tuple[str, str]:
    prefix_len = len(commonprefix([old, new]))
    suffix_len = len(commonprefix([old[prefix_len:][::-1], new[prefix_len:][::-1]]))
    return (
        old[prefix_len : len(old) - suffix_len],
        new[prefix_len : len(new) - suffix_len],
    )


def _myers_distance(longer: str, shorter: str, limit: int) -> int | None:
    """Return the bit-parallel edit distance (Myers, 1999), or None if it exceeds `limit`.

    A column of the DP table is stored as bit vectors of its +1 (`vp`) and -1 (`vn`) vertical deltas.
    Values never decrease along a diagonal, so the search stops once the last cell's diagonal
    exceeds `limit`. Only the band of rows reachable by a path within `limit` is kept.
    """
    distance = length_diff = len(longer) - len(shorter)
    char_masks = _char_bitmasks("".join(set(shorter)), longer)
    slack = (limit - length_diff) // 2 + 1
    batch_size = max(COLUMN_BATCH_SIZE, len(shorter) // 256)
    vp = vn = column = top = height = top_distance = 0
    while column < len(shorter) and distance <= limit:
        chunk = shorter[column : column + batch_size]
        n_dropped = max(column - slack - top, 0)
        top, top_distance = top + n_dropped, top_distance + _column_delta(
            vp, vn, n_dropped
        )
        n_kept = height - n_dropped
        height = column + len(chunk) + length_diff + slack - top
        band_mask = (1 << height) - 1
        vp = vp >> n_dropped | band_mask >> n_kept << n_kept
        vn = vn >> n_dropped
        match_masks = {
            character: char_masks[character] >> top & band_mask
            for character in set(chunk)
        }
        for character in chunk:
            matches = match_masks[character] | vn
            d0 = ((((matches & vp) + vp) ^ vp) | matches) & band_mask
            hp = (vn | (band_mask ^ (d0 | vp))) << 1 | 1
            vp = ((d0 & vp) << 1 | (band_mask ^ (d0 | hp))) & band_mask
            vn = d0 & hp
        column = column + len(chunk)
        top_distance = top_distance + len(chunk)
        distance = top_distance + _column_delta(vp, vn, column + length_diff - top)
    return distance if distance <= limit else None


def _column_delta(vp: int, vn: int, n_rows: int) -> int:
    """Sum the vertical deltas over the first `n_rows` rows of a DP column."""
    mask = (1 << n_rows) - 1
    return (vp & mask).bit_count() - (vn & mask).bit_count()


def _char_bitmasks(alphabet: str, text: str) -> dict[str, int]:
    """Map each character of `alphabet` to a bitmask of its positions in `text`."""
    text_codes, masks = code_points(text), []
    batch_size = COMPARISON_BATCH_SIZE // (len(text) + 1) + 1
    for start in range(0, len(alphabet), batch_size):
        matches = (
            code_points(alphabet[start : start + batch_size])[:, None] == text_codes
        )
        masks += [
            int.from_bytes(row, "little") for row in np.packbits(matches, 1, "little")
        ]
    return dict(zip(alphabet, masks, strict=True))


def _extend_diagonals(
    a: np.ndarray, b: np.ndarray, furthest_rows: np.ndarray, diagonals: np.ndarray
) -> None:
    """Advance `furthest_rows` in place past matching characters, using a growing lookahead."""
    active = np.flatnonzero((furthest_rows >= 0) & (furthest_rows + diagonals >= 0))
    lookahead = 2
    while len(active):
        rows = furthest_rows[active, None] + np.arange(lookahead)
        mismatches = a.take(rows, mode="clip") != b.take(
            rows + diagonals[active, None], mode="clip"
        )
        has_mismatch = mismatches.any(axis=1)
        furthest_rows[active] += np.where(
            has_mismatch, mismatches.argmax(axis=1), lookahead
        )
        active = active[~has_mismatch]
        lookahead = max(
            2, min(8 * lookahead, COMPARISON_BATCH_SIZE // max(len(active), 1))
        )


def _pair_oversized_buckets(
    members: DataFrame, clusters: LookupTable, min_similarity: float
) -> DataFrame:
    """Pair texts that consist mostly of common passages with the texts sharing their rarest bands.

    A near-duplicate cannot differ in all of a large enough fraction of a text, so it is enough to
    probe that fraction's buckets, and the smallest are cheapest (prefix filtering: Chaudhuri, Ganti
    and Kaushik, 2006). Bands that are not oversized rank first. Texts already in the pivot's
    cluster do not probe its bucket.
    """
    prefix_fraction = min((1 - min_similarity) / UNRELATED_EDIT_RATE, 1)
    # A text walked with two strides has a separate set of bands, and band count, for each.
    node_window = Window.partitionBy("node", "n_bands")
    n_rare = F.col("n_bands") - F.count("*").over(node_window)
    rank = n_rare + F.row_number().over(node_window.orderBy("n_members", "band"))
    flagged_members = members.withColumn(
        "is_needed", rank <= F.ceil(prefix_fraction * F.col("n_bands"))
    )
    probes = settle(
        _with_pair_cluster_ids(
            flagged_members.filter("is_needed"), clusters, "node", "pivot"
        )
        .filter("node_class != pivot_class")
        .selectExpr(
            "band", "node AS stray", "node_class AS stray_class", "own AS of_stray"
        )
    )
    clustered_members = _with_cluster_id(
        members.select("band", "node", "own"), clusters, "node", "band"
    )
    return (
        block_join(probes, clustered_members, ["band"], spread_by=("stray", "node"))
        .filter("stray_class != node_class")
        .filter(is_candidate_pair(F.col("of_stray"), F.col("own"), min_similarity))
        .selectExpr("least(stray, node) AS a", "greatest(stray, node) AS b")
    )


def _verified(pairs: DataFrame, nodes: DataFrame, min_similarity: float) -> DataFrame:
    """Keep the pairs whose nodes ``a`` and ``b`` reach `min_similarity`. Either may be a hot key."""

    def is_similar(a: str, b: str) -> bool:
        return is_within_distance(
            a, b, int(round((1 - min_similarity) * max(len(a), len(b)), 6))
        )

    @F.arrow_udf("boolean")
    def are_similar(left: pa.Array, right: pa.Array) -> pa.Array:
        text_pairs = zip(left, right, strict=True)
        return pa.array(
            [is_similar(a.as_py(), b.as_py()) for a, b in text_pairs], pa.bool_()
        )

    sketches_match = partial(outlines_agree, min_similarity=min_similarity)
    return _filter_pairs(
        _filter_pairs(pairs, nodes, "outline", sketches_match),
        nodes,
        "text",
        are_similar,
    )


def _filter_pairs(
    pairs: DataFrame,
    nodes: DataFrame,
    column: str,
    predicate: Callable[[Column, Column], Column],
) -> DataFrame:
    """Keep the pairs for which the `column` values of nodes ``a`` and ``b`` satisfy `predicate`."""
    pairs = settle(pairs)
    if pairs.isEmpty():
        return pairs
    joined = join_pair_values(pairs, nodes.withColumnRenamed(column, "value"))
    passes = predicate(F.col("of_a"), F.col("of_b")).alias("passes")
    checked = settle(joined.select(*pairs.columns, passes))
    delete_spooled(pairs)
    return checked.filter("passes").drop("passes")


def _build_cluster_lookup(edges: DataFrame) -> LookupTable:
    return LookupTable.of(connected_components(edges.toDF("symbol_a", "symbol_b")))


def _with_cluster_id(
    df: DataFrame, clusters: LookupTable, column: str, spread_by: str
) -> DataFrame:
    """Add the cluster id of the node in `column`, defaulting to its own id if it has no edges."""
    cluster_col = f"{column}_class"
    joined = clusters.renamed(column, cluster_col).attach_to(
        df, [column], spread_by, "left"
    )
    return joined.withColumn(cluster_col, F.coalesce(cluster_col, column))


def _with_pair_cluster_ids(
    df: DataFrame, clusters: LookupTable, first: str, second: str
) -> DataFrame:
    return _with_cluster_id(
        _with_cluster_id(df, clusters, first, second), clusters, second, first
    )
