"""Small synthetic corpora for testing the text operators."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.helpers import make_df

DOCS_SCHEMA = "doc_id bigint, text string"

# Column names that collide with the operators' intermediate columns.
CONFLICTING_COLUMNS = (
    "key KEY_ spans size rank total target weight length count task serial label shard window "
    "node parts features suffix n digest page payload original fingerprint use_offset a.b "
    "_salt group phrase leaf parent place proof root luck scrap"
).split()

_SYLLABLES = "ta ri mo ke lu sa né vo di pü an or el ish un ble".split()
_FUNCTION_WORDS = "the of and to in".split()


def generate_text(seed: int, n_words: int) -> str:
    """Generate sentences of random pseudo-words mixed with English function words."""
    rng = random.Random(seed)

    def generate_word() -> str:
        if rng.random() < 0.3:
            return rng.choice(_FUNCTION_WORDS) + " "
        stem = "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
        return stem + rng.choices([" ", ", ", ". ", ".\n"], [20, 2, 2, 1])[0]

    return "".join(generate_word() for _ in range(n_words)).rstrip()


def add_typos(text: str, seed: int, n_edits: int) -> str:
    """Apply `n_edits` random character insertions, deletions or substitutions to the text."""
    rng, characters = random.Random(seed), list(text)
    for _ in range(n_edits):
        index = rng.randrange(len(characters))
        characters[index : index + 1] = rng.choice(["", "x", "x" + characters[index]])
    return "".join(characters)


def make_edge_case_documents() -> list[tuple[int | None, str | None]]:
    """Return rows covering nulls, blanks, control characters, long text, and duplicate rows and IDs."""
    return [
        (1, None),
        (2, ""),
        (3, " \t\n\x0b\x0c\r"),
        (4, "one"),
        (5, "\x00 NUL and odd 🙂 spaces ÄÖ \x1c 字字字\n"),
        (6, generate_text(6, 30_000)),
        (7, generate_text(7, 80)),
        (7, generate_text(7, 80)),
        (8, generate_text(8, 70)),
        (8, generate_text(7, 80) + " " + generate_text(9, 60)),
        (-(2**63), generate_text(10, 60)),
        (2**63 - 1, generate_text(10, 60)),
        (None, generate_text(8, 70)),
        (None, None),
    ]


def documents(
    spark: SparkSession, rows: Iterable[Sequence], schema: str = DOCS_SCHEMA
) -> DataFrame:
    """Build a multi-partition DataFrame from the rows, with `CONFLICTING_COLUMNS` added."""
    extra_columns = {name: F.lit("extra") for name in CONFLICTING_COLUMNS}
    return make_df(spark, schema, rows).repartition(3).withColumns(extra_columns)


def assert_extra_columns_unchanged(df: DataFrame) -> None:
    distinct_rows = (
        df.select(*[f"`{name}`" for name in CONFLICTING_COLUMNS]).distinct().collect()
    )
    assert [tuple(row) for row in distinct_rows] == [
        ("extra",) * len(CONFLICTING_COLUMNS)
    ]


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows with nulls first, matching `tests.helpers.collect_tuples`."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
