"""Rule-based quality filtering: a table of thresholds compiled into a single projection.

The rules follow Rae et al. (2021) and need no shuffle or UDF.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from math import inf

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factorloom.llm.frames import WORD_PATTERN, let, null_to_empty

SYMBOL_PATTERN = r"[#*$%&|<>]"
BULLET_LINE_PATTERN = r"^\s*[-*•]\s"
ELLIPSIS_LINE_PATTERN = r"(\.\.\.|…)\s*$"
WINDOW_WORDS = 3

# The most frequent function words of English, German, French and Spanish.
STOP_WORDS = {
    "en": "the of and to a in is that it for was on with as be by are this at from",
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als",
    "fr": "de la le et les des en un du une que est pour qui dans par pas au sur avec",
    "es": "de la que el en y los del se las por un para con no una su al lo es",
}
ALL_STOP_WORDS = tuple(
    sorted({word for words in STOP_WORDS.values() for word in words.split()})
)

# Metric name -> (numerator, denominator). A metric without a denominator is a raw count.
METRICS = {
    "n_words": ("n_words", None),
    "mean_word_length": ("word_chars", "n_words"),
    "symbol_ratio": ("n_symbols", "n_words"),
    "stop_word_ratio": ("n_stop_words", "n_words"),
    "repeat_word_ratio": ("n_repeat_words", "n_words"),
    "duplicate_line_ratio": ("n_dup_lines", "n_lines"),
    "bullet_line_ratio": ("n_bullet_lines", "n_lines"),
    "ellipsis_line_ratio": ("n_ellipsis_lines", "n_lines"),
}


@dataclass(frozen=True)
class Threshold:
    """Inclusive lower and upper bounds for one of the `METRICS`."""

    measure: str
    low: float = -inf
    high: float = inf

    def __post_init__(self) -> None:
        if self.measure not in METRICS:
            raise ValueError(f"{self.measure!r} is not one of {', '.join(METRICS)}")

    def holds(self, counts: Column) -> Column:
        numerator, denominator = METRICS[self.measure]
        value = (
            counts[numerator] / F.greatest(counts[denominator], F.lit(1))
            if denominator
            else counts[numerator]
        )
        return value.between(self.low, self.high)


DEFAULT_THRESHOLDS = (
    Threshold("n_words", low=50),
    Threshold("mean_word_length", low=3, high=12),
    Threshold("symbol_ratio", high=0.1),
    Threshold("stop_word_ratio", low=0.06),
    Threshold("repeat_word_ratio", high=0.5),
    Threshold("duplicate_line_ratio", high=0.5),
    Threshold("bullet_line_ratio", high=0.9),
    Threshold("ellipsis_line_ratio", high=0.3),
)


def assess_quality(
    text: str | Column = "text",
    thresholds: Sequence[Threshold] = DEFAULT_THRESHOLDS,
    stop_words: Sequence[str] = ALL_STOP_WORDS,
) -> Column:
    """Return a struct of a text's ``counts``, its ``failed`` metrics, and a ``kept`` flag.

    Null is treated as empty, with all counts and ratios 0. Only lines containing a word count.
    Each row is evaluated independently on its full text, in O(n log n) time.
    """

    def build_report(counts: Column) -> Column:
        violations = [F.when(~rule.holds(counts), rule.measure) for rule in thresholds]
        failed_metrics = F.array_compact(F.array(*violations).cast("array<string>"))
        passed = F.size(failed_metrics) == 0
        return F.struct(
            counts.alias("counts"), failed_metrics.alias("failed"), passed.alias("kept")
        )

    full_text = null_to_empty(text)
    tokenized = F.struct(
        full_text.alias("text"),
        F.regexp_extract_all(full_text, F.lit(WORD_PATTERN), 0).alias("words"),
        F.filter(F.split(full_text, "\n"), lambda line: line.rlike(WORD_PATTERN)).alias(
            "lines"
        ),
    )
    return let(
        let(tokenized, lambda fields: _compute_counts(fields, stop_words)), build_report
    )


def filter_by_quality_rules(
    docs: DataFrame,
    thresholds: Sequence[Threshold] = DEFAULT_THRESHOLDS,
    stop_words: Sequence[str] = ALL_STOP_WORDS,
) -> DataFrame:
    """Return rows whose ``text`` meets every threshold, unchanged and with duplicates."""
    return docs.filter(assess_quality("text", thresholds, stop_words)["kept"])


def _compute_counts(tokenized: Column, stop_words: Sequence[str]) -> Column:
    words = tokenized["words"]
    lines = tokenized["lines"]
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.array_join(words, "")),
        "n_symbols": F.regexp_count(tokenized["text"], F.lit(SYMBOL_PATTERN)),
        "n_stop_words": F.size(
            F.filter(words, lambda word: F.lower(word).isin(*stop_words))
        ),
        "n_repeat_words": _count_words_in_repeated_windows(words),
        "n_lines": F.size(lines),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_bullet_lines": F.size(
            F.filter(lines, lambda line: line.rlike(BULLET_LINE_PATTERN))
        ),
        "n_ellipsis_lines": F.size(
            F.filter(lines, lambda line: line.rlike(ELLIPSIS_LINE_PATTERN))
        ),
    }
    return F.struct(*[count.cast("long").alias(name) for name, count in counts.items()])


def _count_words_in_repeated_windows(words: Column) -> Column:
    """Count the words covered by a window of `WINDOW_WORDS` words that occurs more than once.

    Each window is packed into a long, with its hash in the high bits and its start index in the low
    bits, so sorting makes duplicates adjacent. Only windows that share a hash are then converted
    to strings and compared exactly.
    """

    def window_at(start: Column) -> list[Column]:
        return [F.get(words, start + offset) for offset in range(WINDOW_WORDS)]

    def pack_window(start: Column) -> Column:
        return F.shiftleft(F.xxhash64(*window_at(start)), 32).bitwiseOR(start)

    def unpack_window(packed: Column) -> Column:
        start = packed.bitwiseAND(2**31 - 1).cast("int")
        return F.struct(
            F.concat_ws(" ", *window_at(start)).alias("phrase"), start.alias("start")
        )

    last_start = F.size(words) - WINDOW_WORDS
    packed_windows = F.transform(F.sequence(F.lit(0), last_start), pack_window)
    candidates = _filter_duplicates_by_key(
        packed_windows, lambda packed: F.shiftright(packed, 32)
    )
    starts = _filter_duplicates_by_key(
        F.transform(candidates, unpack_window), lambda window: window["phrase"]
    )["start"]
    positions = F.transform(
        starts, lambda start: F.array(*[start + n for n in range(WINDOW_WORDS)])
    )
    return F.when(
        last_start > 0, F.size(F.array_distinct(F.flatten(positions)))
    ).otherwise(0)


def _filter_duplicates_by_key(
    items: Column, key_fn: Callable[[Column], Column]
) -> Column:
    """Return the items whose key is not unique. The key must be a prefix of the sort order."""

    def keep_duplicates(sorted_items: Column) -> Column:
        def is_duplicate(item: Column, index: Column) -> Column:
            neighbours = (F.get(sorted_items, index + offset) for offset in (-1, 1))
            return key_fn(item).isin(*map(key_fn, neighbours))

        return F.filter(sorted_items, is_duplicate)

    return let(F.sort_array(items), keep_duplicates)
