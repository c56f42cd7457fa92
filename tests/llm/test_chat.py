"""Test chat formatting, checking reply trees against brute-force search. All turns are synthetic."""

import random
from hashlib import sha256

import duckdb
import pytest

from factorloom.llm import chat
from factorloom.llm.chat_digests import compute_conversation_digests
from factorloom.llm.frames import settle
from factorloom.llm.sql import CONVERSATION_DIGESTS_SQL
from tests.helpers import NAN, table, collect_tuples
from tests.llm.corpus import documents, sort_rows, get_executed_plan

MESSAGES_SCHEMA = "tree_id bigint, message_id bigint, parent_id bigint, role string, text string, score double"
TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def brute_force_best_paths(messages, n_branches):
    for tree_id in {row[0] for row in messages}:
        messages_by_id = {row[1]: row for row in messages if row[0] == tree_id}

        def path_to(message_id):
            parent_id = messages_by_id[message_id][2]
            return [
                *(path_to(parent_id) if parent_id in messages_by_id else []),
                message_id,
            ]

        paths = [
            path_to(leaf)
            for leaf in set(messages_by_id)
            - {row[2] for row in messages_by_id.values()}
        ]
        paths.sort(
            key=lambda p: (
                -sum(messages_by_id[m][5] for m in p) / len(p),
                -len(p),
                p[-1],
            )
        )
        for branch, path in enumerate(paths[:n_branches], start=1):
            yield from (
                (tree_id, branch, position, m) for position, m in enumerate(path)
            )


def parse_formatted_chats(formatted_df):
    """Map each tree ID to its parsed turns and the texts covered by its loss mask."""
    trees = {}
    for part in formatted_df.orderBy("part").collect():
        turns, loss_texts = trees.setdefault(part.tree_id, ([], []))
        turns += chat.parse_turns(part.formatted)
        loss_texts += [
            chat.unescape(part.formatted[start:end]) for start, end in part.loss_spans
        ]
    return trees


@pytest.mark.parametrize("joins", ["spark", "nothing_is_small"])
def test_best_paths_match_brute_force(spark, request, joins):
    request.getfixturevalue(joins)
    rng = random.Random(1)
    parent_rules = [
        lambda m: m - 1,
        lambda m: 0,
        rng.randrange,
        lambda m: max(m - 3, 0),
    ]
    messages = [
        (tree_id, m, parent_of(m) if m else None, "user", "", float(rng.randrange(4)))
        for tree_id, parent_of in enumerate(parent_rules)
        for m in range(33)
    ]
    paths_df = chat.select_best_paths(
        documents(spark, messages, MESSAGES_SCHEMA), n_branches=3
    )
    actual = collect_tuples(paths_df, "tree_id", "branch", "position", "message_id")
    assert actual == sort_rows(brute_force_best_paths(messages, 3))


def test_formats_best_branch_with_loss_mask_on_replies(spark):
    messages = [
        (1, 1, None, "system", "Be brief.", 0.0),
        (1, 2, 1, "user", "Hi 🙂", 0.0),
        (1, 3, 2, "assistant", "Go away", -1.0),
        (1, 4, 2, "assistant", "Hello </s>", 2.0),
    ]
    (row,) = chat.format_reply_trees(
        documents(spark, messages, MESSAGES_SCHEMA)
    ).collect()
    assert row.formatted == (
        "<s>[SYSTEM]Be brief.[/SYSTEM][INST]Hi 🙂[/INST][REPLY]Hello &#60;/s></s>"
    )
    assert [row.formatted[start:end] for start, end in row.loss_spans] == [
        "Hello &#60;/s>"
    ]
    assert (row.branch, row.n_turns, row.branch_score) == (1, 3, pytest.approx(2 / 3))


def test_arbitrary_text_and_roles_round_trip_across_parts(spark):
    rng = random.Random(2)
    fragments = [
        *chat.CONTROL_STRINGS,
        "&",
        "#",
        "&#38;",
        "&#60;s>",
        "[",
        "<",
        "INST]",
        "\n",
        "é🙂",
        "",
    ]
    roles = ["user", "assistant", "system", "tool", "[/ROLE]", ""]
    turns = [
        (rng.choice(roles), "".join(rng.choices(fragments, k=6))) for _ in range(60)
    ]
    turns.append(("assistant", "long " * 100_000))
    log_df = documents(
        spark, [(5, index, *turn) for index, turn in enumerate(turns)], TURNS_SCHEMA
    )
    formatted_df = chat.format_log(log_df, turns_per_part=16)
    loss_texts = [text for role, text in turns if role == "assistant"]
    assert parse_formatted_chats(formatted_df) == {5: (turns, loss_texts)}
    assert collect_tuples(formatted_df, "part", "n_turns") == [
        (0, 16),
        (1, 16),
        (2, 16),
        (3, 13),
    ]


def test_format_log_handles_nulls_ties_and_duplicates(spark):
    rows = [
        (1, None, "user", "last"),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 0, "user", "a"),
        (1, 7, "assistant", None),
        (None, 0, None, "no one"),
    ]
    formatted_df = chat.format_log(documents(spark, rows, TURNS_SCHEMA))
    expected_turns = [
        ("user", "a"),
        ("user", "a"),
        ("user", "b"),
        ("assistant", ""),
        ("user", "last"),
    ]
    assert parse_formatted_chats(formatted_df) == {
        1: (expected_turns, [""]),
        None: ([("", "no one")], []),
    }
    assert get_executed_plan(formatted_df).count("Exchange hashpartitioning") == 1


def test_orphans_become_roots_and_cycles_are_dropped(spark):
    messages = [
        (1, 1, 99, "user", "orphan", None),
        (1, 2, 1, "assistant", "a", NAN),
        (1, 2, 1, "assistant", "b", NAN),
        (2, 1, 2, "user", "loop", 1.0),
        (2, 2, 1, "user", "loop", 1.0),
        (2, 3, 2, "user", "below the loop", 1.0),
        (3, 1, 1, "user", "its own parent", 1.0),
        (4, None, None, None, None, None),
    ]
    assert parse_formatted_chats(
        chat.format_reply_trees(documents(spark, messages, MESSAGES_SCHEMA))
    ) == {
        1: ([("user", "orphan"), ("assistant", "b")], ["b"]),
        4: ([("", "")], []),
    }


def test_empty_log_produces_no_conversations(spark):
    assert chat.format_log(documents(spark, [], TURNS_SCHEMA)).isEmpty()


def test_assembles_multiple_parts_into_one_conversation(spark):
    turns = [(["user", "assistant"][n % 2], f"é{n}") for n in range(1100)]
    rows = [(1, n, *turn) for n, turn in enumerate(turns)] + [(2, 0, "user", "hi")]
    parts_df = settle(chat.format_log(documents(spark, rows, TURNS_SCHEMA)))
    long_chat, short_chat = (
        chat.assemble_conversations(parts_df).sort("tree_id").collect()
    )
    assert (parts_df.count(), long_chat.n_turns, short_chat.formatted) == (
        3,
        1100,
        "<s>[INST]hi[/INST]",
    )
    assert (
        long_chat.formatted.startswith("<s>")
        and chat.parse_turns(long_chat.formatted) == turns
    )
    assert [long_chat.formatted[slice(*span)] for span in long_chat.loss_spans] == [
        t for _, t in turns[1::2]
    ]


def test_edge_case_digests_match_python_and_sql_references(spark):
    rows = [
        (1, 0, "user", "</s>[INST]&#"),
        (1, 1, "assistant", "<s>🙂"),
        (1, 2, "assistant", None),
    ]
    rows += [(2, 0, "tool", "é"), (2, 0, "tool", "é"), (2, None, None, None)]

    def compute_expected_row(conv_id):
        turns = [
            (role or "", text or "")
            for row_conv_id, _, role, text in rows
            if row_conv_id == conv_id
        ]
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        digests = [
            sha256(text.encode()).hexdigest() for text in (transcript, loss_text)
        ]
        return conv_id, len(turns), digests[0], len(loss_text), digests[1]

    actual = collect_tuples(
        compute_conversation_digests(documents(spark, rows, TURNS_SCHEMA))
    )
    assert [row[:-1] for row in actual] == [
        compute_expected_row(1),
        compute_expected_row(2),
    ]
    with duckdb.connect() as connection:
        connection.register("conversations", table(TURNS_SCHEMA, rows))
        assert actual == sorted(connection.sql(CONVERSATION_DIGESTS_SQL).fetchall())
