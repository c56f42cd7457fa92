"""Count word n-grams with a distributed suffix tree that need not fit on a single machine.

The word-level suffix tree is partitioned vertically, as in ERA (Mansour et al., 2011):

1. A prefix whose suffixes would exceed the memory budget is split into its one-word extensions.
2. The prefixes that fit are bin-packed into groups up to the budget.
3. Each group's subtrees are built independently, down to the maximum phrase length. A phrase's
   count is the sum of the leaf counts below its node.

Planning and routing use prefix hashes, but the trees store the actual words, so counts are exact.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorloom.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    flatten_bytes,
    concat_ranges,
    run_offsets,
    mix64,
    split_batches,
)
from factorloom.llm.frames import settle
from factorloom.session import delete_spooled, write_with_metrics

WORD_SEPARATORS = b" \t"
PHRASE_DELIMITERS = b".,;:!?\n\x0b\x0c\r"
UNKNOWN_LANGUAGE = "und"

# Working memory needed per suffix when building a subtree.
BYTES_PER_SUFFIX = 256
TEXT_BATCH_BYTES = 2**22

# The plan is sent to every task, so cap it at roughly this many keys per prefix length.
MAX_GROUPS = 2**22

_IN_WORD, _BLANK, _BREAK = range(3)
_BYTE_CLASSES = bytes(
    _BREAK if b in PHRASE_DELIMITERS else _BLANK if b in WORD_SEPARATORS else _IN_WORD
    for b in range(256)
)
_BRANCHES_SCHEMA = (
    "group long, lang string, prefix_words byte, suffixes binary, counts binary"
)
_NODES_SCHEMA = "lang string, phrase binary, n_words int, count long"

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class VerticalPartitionPlan:
    """Assignment of subtrees to the groups in which they are built.

    Attributes:
        extended: Sorted keys of the prefixes that exceed the budget, per prefix length 1, 2, ...
        group_starts: Sorted keys marking the start of each group of the remaining prefixes.
    """

    depth: int
    extended: Sequence[np.ndarray]
    group_starts: np.ndarray

    def branches(self, texts: DataFrame) -> DataFrame:
        """Return the distinct ``suffixes`` per batch and prefix, with their assigned ``group``."""
        return texts.mapInArrow(partial(_partition_suffixes, self), _BRANCHES_SCHEMA)


def plan_subtrees(
    texts: DataFrame, depth: int, memory_bytes: int
) -> VerticalPartitionPlan:
    """Build a partition plan from prefix counts, with one pass per required prefix length.

    A single prefix and the interval between group starts are each limited to half the budget, so
    no group exceeds it. The budget is raised if the corpus needs more than `MAX_GROUPS` groups.
    """
    half_budget = max(memory_bytes // BYTES_PER_SUFFIX // 2, 1)
    extended = []
    level_dfs = []
    while len(extended) < depth and (not extended or len(extended[-1])):
        count_fn = partial(_count_prefixes, depth, tuple(extended))
        partial_counts = texts.mapInArrow(count_fn, "key long, n long")
        frequencies = partial_counts.groupBy("key").agg(F.sum("n").alias("n"))
        level_df, metrics = write_with_metrics(
            frequencies, settle, n_suffixes="coalesce(sum(n), 0)"
        )
        if not level_dfs:
            n_words = metrics["n_suffixes"]
        if n_words > half_budget * MAX_GROUPS:
            half_budget = -(-n_words // MAX_GROUPS)
            log.warning(
                "subtrees may take %d bytes each", 2 * half_budget * BYTES_PER_SUFFIX
            )
        level_dfs.append(level_df)
        extended.append(_collect_sorted_keys(level_df.filter(F.col("n") > half_budget)))

    # Each key range is packed independently and holds the prefixes of about 32 groups.
    range_bits = min((n_words // (32 * half_budget)).bit_length(), 62)
    running_total = (
        "sum(n) OVER (PARTITION BY range ORDER BY key ROWS UNBOUNDED PRECEDING) - n"
    )
    group_starts = _collect_sorted_keys(
        reduce(DataFrame.union, level_dfs)
        .filter(F.col("n") <= half_budget)
        .withColumn("range", F.shiftright("key", 63 - range_bits))
        .selectExpr("key", "range", f"({running_total}) DIV {half_budget} AS group")
        .groupBy("range", "group")
        .agg(F.min("key").alias("key"))
    )
    delete_spooled(*level_dfs)
    return VerticalPartitionPlan(depth, extended, group_starts)


def count_phrases(
    docs: DataFrame, max_words: int = 3, min_count: int = 10, memory_bytes: int = 2**28
) -> DataFrame:
    """Count each ``phrase`` of up to `max_words` words per ``lang``, filtered by `min_count`.

    Only A-Z is lowercased. Words are split on `WORD_SEPARATORS`, phrases never span
    `PHRASE_DELIMITERS`, and overlapping occurrences are counted. The row with ``n_words`` 0 is
    always returned; its ``count`` is the language's total word count. `memory_bytes` is the budget
    per group and does not affect the result.

    A null language becomes `UNKNOWN_LANGUAGE`, null and empty texts are skipped, and duplicate rows
    are each counted. Long texts are not truncated. Other columns are ignored, and empty input
    returns an empty DataFrame.
    """
    texts = docs.filter("text != ''").select(
        F.coalesce("lang", F.lit(UNKNOWN_LANGUAGE)).alias("lang"), "text"
    )
    nodes = (
        plan_subtrees(texts, max_words, memory_bytes)
        .branches(texts)
        .groupBy("group")
        .applyInArrow(
            lambda branches: _frequent_subtree_nodes(branches, max_words, min_count),
            _NODES_SCHEMA,
        )
    )
    return (
        nodes.groupBy("lang", F.col("phrase").cast("string").alias("phrase"), "n_words")
        .agg(F.sum("count").alias("count"))
        .filter((F.col("count") >= min_count) | (F.col("n_words") == 0))
    )


@dataclass(frozen=True)
class _Suffixes:
    """Truncated suffixes stored as paths from the root: a language, then one word per level.

    Attributes:
        words: Words with a trailing space. A lone space pads the levels after a phrase delimiter.
        paths: One array per level, holding each suffix's index into `langs` or `words`.
    """

    langs: pa.Array
    words: pa.Array
    paths: list[np.ndarray]
    counts: np.ndarray

    @classmethod
    def of_texts(cls, batch: pa.RecordBatch, depth: int) -> _Suffixes:
        lowercased = pc.ascii_lower(batch["text"]).cast(pa.binary())
        data, offsets = flatten_bytes(
            pc.binary_join_element_wise(lowercased, b"", b"\n")
        )
        byte_classes = np.frombuffer(data.tobytes().translate(_BYTE_CLASSES), np.uint8)
        in_word = byte_classes == _IN_WORD
        starts, ends = (
            np.flatnonzero(np.diff(in_word, prepend=False)).reshape(-1, 2).T.copy()
        )
        words = to_binary_array(
            data[in_word], lengths_to_offsets(ends - starts)
        ).dictionary_encode()
        continues_phrase = np.ones(len(starts) + 1, bool)
        continues_phrase[
            np.searchsorted(starts, np.flatnonzero(byte_classes == _BREAK))
        ] = False

        langs = batch["lang"].dictionary_encode()
        n_words = np.diff(np.searchsorted(starts, offsets))
        paths = [
            np.repeat(langs.indices.to_numpy(), n_words),
            words.indices.to_numpy() + 1,
        ]
        while len(paths) <= depth:
            paths.append(np.roll(paths[-1], -1) * continues_phrase[1:])
        vocabulary = pa.concat_arrays([pa.array([b""]), words.dictionary])
        terminated_words = pc.binary_join_element_wise(vocabulary, b"", b" ")
        return cls(
            langs.dictionary, terminated_words, paths, np.ones(len(starts), np.int32)
        )

    @classmethod
    def of_branches(cls, branches: pa.Table, depth: int) -> _Suffixes:
        """Deserialize branches, appending each suffix's routing prefix length as an extra level."""
        data, _ = flatten_bytes(branches["suffixes"].combine_chunks())
        counts, offsets = flatten_bytes(branches["counts"].combine_chunks())
        counts = counts.view(np.int32)
        ends = np.flatnonzero(data == ord(" ")) + 1
        words = to_binary_array(data, np.append(0, ends)).dictionary_encode()
        langs = branches["lang"].combine_chunks().dictionary_encode()
        lang_indices, prefix_lengths = (
            np.repeat(column.to_numpy(), np.diff(offsets) // counts.itemsize)
            for column in (langs.indices, branches["prefix_words"])
        )
        paths = [
            lang_indices,
            *words.indices.to_numpy().reshape(-1, depth).T,
            prefix_lengths,
        ]
        return cls(langs.dictionary, words.dictionary, paths, counts)

    def leaves(self) -> _Suffixes:
        """Merge duplicate paths and sort them so that the leaves below any node are contiguous."""
        codes = np.zeros(len(self.counts), np.int64)
        n_codes = 1
        for level in self.paths:
            radix = int(level.max(initial=0)) + 1
            if n_codes * radix >= 2**63:
                codes, n_codes = np.unique(codes, return_inverse=True)[1], len(codes)
            codes = codes * radix + level
            n_codes = n_codes * radix
        order = np.argsort(codes)
        run_starts = run_offsets(codes[order])[:-1]
        counts = np.add.reduceat(self.counts[order], run_starts, dtype=np.int64)
        unique_rows = order[run_starts]
        return replace(
            self, paths=[level[unique_rows] for level in self.paths], counts=counts
        )

    def prefixes(self, extended: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Return the key and length of each suffix's shortest prefix that is not in `extended`."""
        hashes = _hash_values(self.words)
        keys = mix64(
            _hash_values(self.langs)[self.paths[0]] * 3 + hashes[self.paths[1]]
        )
        lengths = np.ones(len(keys), np.int8)
        rows = np.arange(len(keys))
        for length, hot_keys in enumerate(filter(len, extended), start=2):
            row_keys = keys[rows].view(np.int64)
            rows = rows[
                hot_keys.take(np.searchsorted(hot_keys, row_keys), mode="clip")
                == row_keys
            ]
            lengths[rows] = length
            if length < len(self.paths):
                keys[rows] = mix64(keys[rows] + hashes[self.paths[length][rows]])
        return keys.view(np.int64), lengths


def _hash_values(values: pa.Array) -> np.ndarray:
    data, offsets = flatten_bytes(values)
    positions = concat_ranges(np.zeros(len(values), np.int64), np.diff(offsets))
    return np.diff(
        np.append(np.uint64(0), mix64(256 * positions + data).cumsum())[offsets]
    )


def _collect_sorted_keys(prefixes: DataFrame) -> np.ndarray:
    return np.sort(prefixes.select("key").toArrow()["key"].to_numpy())


def _count_prefixes(
    depth: int, extended: Sequence[np.ndarray], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield per-batch counts of the one-word extensions of the last level of `extended`."""
    for batch in split_batches(batches, TEXT_BATCH_BYTES):
        keys, lengths = _Suffixes.of_texts(batch, depth).prefixes(extended)
        frequencies = np.unique(keys[lengths > len(extended)], return_counts=True)
        yield pa.record_batch(list(frequencies), ["key", "n"])


def _partition_suffixes(
    plan: VerticalPartitionPlan, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Assign suffixes to groups. A full-depth hot prefix is one leaf and is grouped by batch."""
    for batch in split_batches(batches, TEXT_BATCH_BYTES):
        leaves = _Suffixes.of_texts(batch, plan.depth).leaves()
        keys, lengths = leaves.prefixes(plan.extended)
        offsets = run_offsets(leaves.paths[0], keys, lengths)
        run_starts = offsets[:-1]
        groups = np.searchsorted(plan.group_starts, keys[run_starts], "right")
        groups[lengths[run_starts] > plan.depth] = (keys * leaves.counts).sum() | -(
            2**63
        )
        data, word_offsets = flatten_bytes(
            leaves.words.take(np.stack(leaves.paths[1:], 1).ravel())
        )
        yield pa.record_batch(
            {
                "group": groups,
                "lang": leaves.langs.take(leaves.paths[0][run_starts]),
                "prefix_words": lengths[run_starts],
                "suffixes": to_binary_array(data, word_offsets[offsets * plan.depth]),
                "counts": to_binary_array(leaves.counts.astype(np.int32), offsets),
            }
        )


def _frequent_subtree_nodes(branches: pa.Table, depth: int, min_count: int) -> pa.Table:
    """Return the frequent nodes of a group's subtrees and partial counts for their ancestors."""
    tree = _Suffixes.of_branches(branches, depth).leaves()
    nodes = []
    langs, *levels, prefix_lengths = tree.paths
    words = pc.binary_slice(tree.words, 0, -1)
    is_word = pc.binary_length(words).to_numpy() > 0
    for n_words in range(depth + 1):
        run_starts = run_offsets(langs, *levels[:n_words])[:-1]
        totals = np.add.reduceat(tree.counts, run_starts)
        keep_mask = (totals >= min_count) | (prefix_lengths[run_starts] > n_words)
        if n_words:
            keep_mask &= is_word[levels[n_words - 1][run_starts]]
        run_starts = run_starts[keep_mask]
        parts = [words.take(level[run_starts]) for level in levels[:n_words]]
        columns = {
            "lang": tree.langs.take(langs[run_starts]),
            "phrase": pc.binary_join_element_wise(
                *parts or [pa.repeat(b"", len(run_starts))], b" "
            ),
            "n_words": np.full(len(run_starts), n_words, np.int32),
            "count": totals[keep_mask],
        }
        nodes.append(pa.table(columns))
    return pa.concat_tables(nodes)
