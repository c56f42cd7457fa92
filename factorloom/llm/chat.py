"""Convert reply trees into formatted conversations with a loss mask.

The messages table has ``tree_id``, ``message_id``, ``parent_id``, ``role``, ``text`` and
``score``. Root-to-leaf paths are found and scored with self-joins on the ids alone. Only the
selected paths are then expanded and joined with their texts.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from factorloom.llm.chains import Chains
from factorloom.llm.frames import null_to_empty, settle
from factorloom.operators.joins import LookupTable
from factorloom.operators.ranking import with_exact_rank, deduplicate_by_max, top_k

BOS_TOKEN = "<s>"
TRAINED_ROLE = "assistant"
TURN_MARKERS = {
    "system": ("[SYSTEM]", "[/SYSTEM]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[REPLY]", "</s>"),
}
# Turns with any other role are formatted as [ROLE]name[/ROLE]text[/TURN].
OPEN_ROLE = "[ROLE]"
CLOSE_ROLE = "[/ROLE]"
CLOSE_TURN = "[/TURN]"
CONTROL_STRINGS = (
    BOS_TOKEN,
    *sum(TURN_MARKERS.values(), ()),
    OPEN_ROLE,
    CLOSE_ROLE,
    CLOSE_TURN,
)

# Escape a control string by replacing its first character with a numeric character reference.
# The reference prefix "&#" is itself escaped first, which makes the escaping reversible.
ESCAPES = [
    (literal, f"&#{ord(literal[0])};{literal[1:]}")
    for literal in ("&#", *CONTROL_STRINGS)
]

_MARKER_PATTERN = re.compile(f"({'|'.join(map(re.escape, CONTROL_STRINGS))})")
_ROLE_BY_OPENING_MARKER = {opening: role for role, (opening, _) in TURN_MARKERS.items()}


def format_reply_trees(
    messages: DataFrame, n_branches: int = 1, turns_per_part: int = 1024
) -> DataFrame:
    """Format each path from `select_best_paths` as one conversation.

    Returns ``tree_id``, ``branch``, ``part``, ``branch_score``, ``n_turns``, ``formatted``,
    ``loss_spans`` and ``is_whole``. Loss spans are the half-open code point ranges of assistant
    texts. A path is only guaranteed to fit in one row if its tree has at most `turns_per_part`
    rows. Longer paths are split across rows, with ``part`` numbered from 0, and can be recombined
    with `assemble_conversations`.

    A null role or text is treated as empty. Duplicate message ids resolve to the maximum
    (role, text) pair. Extra columns are ignored, and empty input returns no rows.
    """
    return _format_paths(
        select_best_paths(messages, n_branches), messages, turns_per_part
    )


def format_log(turns: DataFrame, turns_per_part: int = 1024) -> DataFrame:
    """Format a log of ``conv_id``, ``turn``, ``role`` and ``text`` like `format_reply_trees`.

    Each row is a reply to the previous one. Null turn numbers sort last, ties are broken by role
    and text, and duplicate rows are kept as separate turns. Rows with a null ``conv_id`` form one
    conversation. Long texts are never split across turns, and empty input returns no rows.
    """
    rows = turns.select(
        F.struct(F.col("conv_id").alias("tree_id"), "turn", "role").alias("slot"),
        F.struct("turn", "role", F.xxhash64(null_to_empty("text"))).alias("content_id"),
        "text",
    )
    tied_slots = LookupTable.of(rows.groupBy("slot").count().filter("count > 1"))
    # Include the text in the sort key only where it is needed as a tiebreaker.
    sort_keys = tied_slots.attach_to(rows, ["slot"], "content_id", "left").selectExpr(
        "slot.*", "content_id", "if(count > 1, text, NULL) AS tie"
    )
    ranked = with_exact_rank(
        sort_keys, ["tree_id"], [F.asc_nulls_last("turn"), "role", "tie"]
    )
    nodes = ranked.selectExpr("tree_id", "rank AS message_id", "content_id")
    paths = select_best_paths(
        nodes.selectExpr("*", "nullif(message_id - 1, 0) parent_id", "0D score")
    )
    paths = paths.withColumn("node", _node_key("message_id")).join(
        nodes.select(_node_key("message_id").alias("node"), "content_id"), "node"
    )
    contents = rows.selectExpr("slot.*", "content_id AS message_id", "text")
    return _format_paths(
        paths.withColumn("message_id", F.col("content_id")), contents, turns_per_part
    )


def assemble_conversations(parts: DataFrame) -> DataFrame:
    """Concatenate parts into exactly one row per path, shifting the loss spans to match.

    Each conversation must fit in a single row; stream the parts instead for longer ones. `parts` is
    scanned twice, and paths that are already whole are not shuffled.
    """
    path_cols = ["tree_id", "branch", "branch_score"]
    running_length = (
        "sum(length(formatted)) OVER (PARTITION BY tree_id, branch ORDER BY part)"
    )
    shifted_spans = "transform(loss_spans, s -> struct(s.start + shift AS start, s.end + shift AS end))"
    assembled = (
        parts.filter("NOT is_whole")
        .withColumn("shift", F.expr(f"{running_length} - length(formatted)"))
        .groupBy(*path_cols)
        .agg(
            F.sum("n_turns"),
            F.expr(
                "array_join(sort_array(collect_list(struct(part, formatted))).formatted, '')"
            ),
            F.expr(f"sort_array(flatten(collect_list({shifted_spans})))"),
        )
    )
    return (
        parts.filter("is_whole")
        .select(*path_cols, "n_turns", "formatted", "loss_spans")
        .union(assembled)
    )


def select_best_paths(messages: DataFrame, n_branches: int = 1) -> DataFrame:
    """Return one row per message on each tree's highest-scoring root-to-leaf paths.

    Output columns are ``tree_id``, ``branch`` (from 1), ``branch_score``, ``position`` (0 at the
    root) and ``message_id``. A branch's score is the mean of its message scores, treating null and
    NaN as 0. Ties are broken by the longer branch, then by the smaller leaf id.

    A message with a null or missing parent is a root. Messages in or below a cycle are excluded.
    Duplicate message ids are deduplicated by keeping the maximum (score, parent) pair.
    """
    edges = messages.select(
        _node_key("message_id").alias("node"),
        F.when(F.col("parent_id").isNotNull(), _node_key("parent_id")).alias("target"),
        F.expr("nanvl(coalesce(double(score), 0), 0) AS weight"),
    )
    chains = Chains.of(deduplicate_by_max(edges, ["node"], ["weight", "target"]))
    leaves = chains.totals.selectExpr(
        "node.tree_id", "node", "length", "weight / length AS branch_score"
    )
    if chains.jumps:
        parents = chains.jumps[0].selectExpr("target AS node").distinct()
        leaves = leaves.join(parents, "node", "left_anti")
    order = [F.desc("branch_score"), F.desc("length"), "node"]
    return (
        chains.walk(top_k(leaves, n_branches, order, by=["tree_id"]))
        .filter("steps < length")
        .selectExpr(
            "tree_id",
            "pick_no AS branch",
            "branch_score",
            "length - 1 - steps AS position",
            "node.message_id",
        )
    )


def escape(text: Column) -> Column:
    """Escape all control strings in a text column."""
    return reduce(lambda acc, pair: F.replace(acc, *map(F.lit, pair)), ESCAPES, text)


def unescape(text: str) -> str:
    """Reverse `escape` and return the original text."""
    return reduce(
        lambda acc, pair: acc.replace(pair[1], pair[0]), reversed(ESCAPES), text
    )


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    """Parse a formatted conversation, or one of its parts, into (role, unescaped text) pairs."""
    tokens = _MARKER_PATTERN.split(formatted)
    turns, custom_role = [], ""
    for marker, content in zip(tokens[1::2], tokens[2::2], strict=True):
        if marker == OPEN_ROLE:
            custom_role = unescape(content)
        elif marker == CLOSE_ROLE or marker in _ROLE_BY_OPENING_MARKER:
            turns.append(
                (_ROLE_BY_OPENING_MARKER.get(marker, custom_role), unescape(content))
            )
    return turns


def _format_paths(
    paths: DataFrame, messages: DataFrame, turns_per_part: int
) -> DataFrame:
    """Attach message texts to paths and format them.

    Texts of small trees are shuffled once. Large trees are partitioned by message, then by part.
    """
    content = F.struct(
        null_to_empty("role").alias("role"), null_to_empty("text").alias("text")
    )
    path_ref = F.struct("branch", "branch_score", "position")
    tree = F.struct("tree_id").alias("tree")
    contents = messages.select(tree, "message_id", content.alias("content"))
    path_refs = settle(paths.select(tree, "message_id", path_ref.alias("use")))
    large_trees = LookupTable.of(
        contents.groupBy("tree").count().filter(F.col("count") > turns_per_part)
    )
    combined = contents.unionByName(path_refs, allowMissingColumns=True)
    with_counts = large_trees.attach_to(combined, ["tree"], "message_id", "left")

    def build_parts(df: DataFrame, is_whole: bool) -> DataFrame:
        return _parts(df, turns_per_part).withColumn("is_whole", F.lit(is_whole))

    whole_paths = build_parts(
        with_counts.filter("count IS NULL").repartition("tree"), is_whole=True
    )
    if large_trees.is_empty():
        return whole_paths
    return whole_paths.unionByName(
        build_parts(with_counts.filter("count IS NOT NULL"), is_whole=False)
    )


def _parts(contents_and_refs: DataFrame, turns_per_part: int) -> DataFrame:
    """Format turns into parts, matching texts to their path positions with an aggregation.

    Unlike a join, the aggregation preserves partitioning by tree.
    """
    part_cols = ["tree", "branch", "part"]
    part_window = Window.partitionBy(part_cols).orderBy("position")
    turns = (
        contents_and_refs.groupBy("tree", "message_id")
        .agg(F.max("content").alias("content"), F.collect_list("use").alias("uses"))
        .select("tree", "content.*", F.inline("uses"))
        .withColumns(
            {"part": F.expr(f"position DIV {turns_per_part}"), **_turn_columns()}
        )
        .withColumn("turn", F.concat("opening", "text", "closing"))
        .withColumn("text_length", F.length("text"))
        .withColumn(
            "text_end", F.sum(F.length("turn")).over(part_window) - F.length("closing")
        )
    )
    span = F.expr("struct(text_end - text_length AS start, text_end AS end)")
    loss_spans = F.collect_list(F.when(F.col("role") == TRAINED_ROLE, span))
    sorted_turns = F.sort_array(F.collect_list(F.struct("position", "turn")))["turn"]
    formatted = turns.groupBy(part_cols).agg(
        F.max("branch_score").alias("branch_score"),
        F.count("*").alias("n_turns"),
        F.array_join(sorted_turns, "").alias("formatted"),
        F.sort_array(loss_spans).alias("loss_spans"),
    )
    return formatted.selectExpr("tree.tree_id", "* EXCEPT (tree)")


def _node_key(id_col: str) -> Column:
    return F.struct("tree_id", F.col(id_col).alias("message_id"))


def _turn_columns() -> dict[str, Column]:
    role = F.col("role")
    opening = F.concat(F.lit(OPEN_ROLE), escape(role), F.lit(CLOSE_ROLE))
    closing = F.lit(CLOSE_TURN)
    for name, markers in TURN_MARKERS.items():
        opening = F.when(role == name, markers[0]).otherwise(opening)
        closing = F.when(role == name, markers[1]).otherwise(closing)
    bos = F.when(F.col("position") == 0, BOS_TOKEN).otherwise("")
    return {
        "opening": F.concat(bos, opening),
        "text": escape(F.col("text")),
        "closing": closing,
    }
