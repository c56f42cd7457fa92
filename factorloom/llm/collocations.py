"""Extract collocations: phrases whose parts rarely occur separately."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorloom.llm.frames import settle
from factorloom.llm.suffix_subtrees import count_phrases
from factorloom.operators.joins import LookupTable
from factorloom.operators.ranking import top_k

SCORE_SCALE = 1_000_000


@dataclass(frozen=True)
class CollocationConfig:
    """Settings for selecting candidate phrases.

    Attributes:
        absorbed_percent: Drop a phrase if a single longer candidate containing it accounts for at
            least this percentage of its occurrences.
        memory_bytes: Memory budget per group of suffix subtrees. Does not affect the result.
    """

    max_words: int = 3
    min_count: int = 10
    absorbed_percent: int = 50
    memory_bytes: int = 2**28

    def __post_init__(self) -> None:
        if self.max_words < 2 or self.min_count < 1:
            raise ValueError("max_words must be at least 2 and min_count at least 1")


def find_collocations(
    docs: DataFrame, config: CollocationConfig = CollocationConfig()
) -> DataFrame:
    """Return each frequent multi-word ``phrase`` per ``lang``, with its ``count`` and ``score``.

    Each split into a left and a right part scores ``count**2 / (left_count * right_count)`` in
    millionths, using exact floor division. The lowest-scoring split is used, taking the first on
    ties. ``lang_words`` is the total word count for the language.

    See `count_phrases` for the definition of a phrase. Input is handled the same way: a null
    language becomes ``und``, null and empty texts have no words, long texts are not truncated,
    duplicate rows are each counted, extra columns are ignored, and empty input returns no rows.
    """
    counts = settle(
        count_phrases(docs, config.max_words, config.min_count, config.memory_bytes)
    )
    candidates = _drop_absorbed_phrases(
        counts.filter("n_words > 1"), config.absorbed_percent
    )
    lang_totals = LookupTable.of(
        counts.filter("n_words = 0").selectExpr("lang", "count AS lang_words")
    )
    lengths = range(1, config.max_words)
    for length in lengths:
        candidates = _with_prefix_suffix_counts(candidates, counts, length)

    def build_split_sql(k: int) -> str:
        suffix_cases = " ".join(
            f"WHEN {k + length} THEN last_{length}" for length in lengths
        )
        left = f"first_{k}"
        right = f"CASE n_words {suffix_cases} END"
        score = (
            f"CAST(count AS decimal(19)) * count * {SCORE_SCALE} "
            f"DIV (CAST({left} AS decimal(19)) * {right})"
        )
        fields = (
            f"{score} AS score, {k} AS k, {left} AS left_count, {right} AS right_count"
        )
        return f"if(n_words > {k}, struct({fields}), NULL)"

    min_split_sql = f"array_min(array({', '.join(map(build_split_sql, lengths))}))"
    splits = candidates.select(
        "lang", "phrase", "count", F.expr(min_split_sql).alias("cut")
    )
    scored = settle(
        splits.select(
            "lang", "phrase", "count", "cut.left_count", "cut.right_count", "cut.score"
        )
    )
    return lang_totals.attach_to(scored, ["lang"], "phrase")


def top_collocations(
    docs: DataFrame, top_n: int, config: CollocationConfig = CollocationConfig()
) -> DataFrame:
    """Return the `top_n` rows of `find_collocations` per language, with a 1-based ``rank``.

    Ties on score are broken by descending count, then by the phrase's UTF-8 bytes.
    """
    order = [F.desc("score"), F.desc("count"), "phrase"]
    ranked = top_k(find_collocations(docs, config), top_n, order, by=["lang"])
    return ranked.selectExpr("bigint(pick_no) AS rank", "* EXCEPT (pick_no)")


def _with_prefix_suffix_counts(
    phrases: DataFrame, counts: DataFrame, length: int
) -> DataFrame:
    """Add ``first_<length>`` and ``last_<length>``: the prefix and suffix n-gram counts."""
    ngram_counts = counts.filter(F.col("n_words") == length).select(
        "lang", "phrase", "count"
    )
    lookup = LookupTable.of(ngram_counts, settle)
    for side, n_words in (("first", length), ("last", -length)):
        # If the lookup table is too large to broadcast, the join scans the phrases twice.
        phrases = phrases if lookup.is_small() else settle(phrases)
        keyed_phrases = phrases.withColumn(
            "part", F.substring_index("phrase", " ", n_words)
        )
        side_lookup = lookup.renamed("lang", "part", f"{side}_{length}")
        phrases = side_lookup.attach_to(
            keyed_phrases, ["lang", "part"], "phrase", "left"
        ).drop("part")
    return phrases


def _drop_absorbed_phrases(candidates: DataFrame, percent: int) -> DataFrame:
    """Drop candidates with at least `percent` percent of their occurrences in one longer one."""
    subphrases_sql = """flatten(transform(sequence(2, n_words - 1), size -> transform(
        sequence(1, n_words - size + 1), start -> array_join(slice(words, start, size), ' '))))"""
    longer_counts = (
        candidates.filter("n_words > 2")
        .withColumn("words", F.split("phrase", " "))
        .selectExpr("lang", f"explode({subphrases_sql}) AS phrase", "count")
        .groupBy("lang", "phrase")
        .agg(F.max("count").alias("longer_count"))
    )
    return (
        candidates.join(longer_counts, ["lang", "phrase"], "left")
        .filter(f"(100 * longer_count >= {percent} * count) IS NOT TRUE")
        .drop("longer_count")
    )
