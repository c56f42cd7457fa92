"""Mix sources to target weights by weighted fair queueing, using only DataFrame operations.

Each source is a queue of its documents in random order, repeated for a few epochs. A document's
virtual finish time is the cumulative word count of its source, including the document itself,
divided by the source's target. Sorting all queues by that time interleaves them so that every
segment of the mix has the target proportions, and the mix is truncated at the budget (Demers,
Keshav and Shenker, 1989).

Only sizes are sorted, and running totals are computed over sorted ranges, so a source may be of any
size.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorloom.llm.frames import (
    WORD_PATTERN,
    document_key,
    deduplicate_by_key,
    null_to_empty,
    settle,
)
from factorloom.operators.joins import LookupTable, unique_column_name
from factorloom.operators.ranking import with_exact_rank, with_running_total


@dataclass(frozen=True)
class MixPlan:
    """A planned mix of `docs`.

    Attributes:
        sized: Each input row's ``row_id``, ``size``, and its source's size and ``target``.
        order: One row per occurrence of a document in the mix, with its ``mix_offset`` in words.
    """

    docs: DataFrame
    sized: DataFrame
    order: DataFrame

    def usage(self) -> DataFrame:
        """Return how much of each input row the mix uses.

        The columns are ``doc_id``, ``size``, ``source_size``, ``target``, ``taken`` and ``source``.
        ``taken`` is the number of words the row contributes to the mix, including repeats.
        """
        words_used = self.order.groupBy("row_id").agg(F.sum("size").alias("taken"))
        return self.sized.join(words_used, "row_id", "left").selectExpr(
            "key.doc_id",
            "size",
            "source_size",
            "target",
            "coalesce(taken, 0) AS taken",
            "queue.source",
        )

    def documents(self, offset_column: str | None = None) -> DataFrame:
        """Return the unchanged documents, one row per occurrence in the mix.

        If `offset_column` is given, it is added or replaced, and sorting by it gives the mix order.
        Among rows with the same id, text and source, an arbitrary one represents them all.
        """
        key = unique_column_name("key", self.docs)
        offset = unique_column_name("use_offset", self.docs)
        keyed = self.docs.withColumn(key, document_key("source"))
        offsets = LookupTable.of(
            self.order.select("key", "mix_offset").toDF(key, offset)
        )
        mixed = deduplicate_by_key(keyed, key, self.sized.select("key")).join(
            offsets.join_side(), key
        )
        if offset_column:
            mixed = mixed.withColumn(offset_column, F.col(offset))
        return mixed.drop(*{key, offset} - {offset_column})


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget: int | None = None,
    max_epochs: int = 3,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of `budget` words, which defaults to the total word count of `docs`.

    `weights` has ``source`` and ``weight`` columns. The budget is split between sources by weight,
    with each target capped at `max_epochs` times the source's size and the excess redistributed to
    the others. Documents are never split, so a source misses its target by about one document.

    A null source is treated like any other. Sources without a positive weight are excluded, and if
    a source has several weights the largest is used. Null and empty texts have size 0 and are never
    selected. Duplicate rows count as separate documents. The same `seed` gives the same mix under
    any partitioning. Long texts are not truncated, and empty input produces an empty mix.
    """
    sizes = settle(
        docs.select(
            F.monotonically_increasing_id().alias("row_id"),
            document_key("source").alias("key"),
            F.struct("source").alias("queue"),
            F.regexp_count(null_to_empty("text"), F.lit(WORD_PATTERN))
            .cast("long")
            .alias("size"),
        )
    )
    sources = _join_source_weights(sizes, weights, max_epochs)
    if budget is None:
        budget = sources.agg(F.sum("source_size")).first()[0] or 0
    target = F.least("cap", F.col("weight") * _solve_words_per_weight(sources, budget))
    targets = LookupTable.of(
        sources.select("queue", "source_size", target.alias("target"))
    )
    sized = targets.attach_to(sizes, ["queue"], "row_id")

    random_order = [F.xxhash64(F.lit(seed), "key"), "key", "row_id"]
    queued = with_running_total(
        sized.filter("size > 0 AND target > 0"), ["queue"], random_order, "size"
    )
    epochs = F.explode(F.sequence(F.lit(0), F.lit(max_epochs - 1)))
    finish_times = queued.withColumn("epoch", epochs).selectExpr(
        "row_id", "key", "size", "(epoch * source_size + total) / target AS finish_time"
    )
    scheduled = with_running_total(finish_times, [], ["finish_time", "key"], "size")
    order = scheduled.filter(F.col("total") <= budget).withColumn(
        "mix_offset", F.expr("total - size")
    )
    return MixPlan(docs, sized, order)


def assign_round_robin_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign the weights in `cycle` to sources round-robin, in code point order with null last."""
    ranked = with_exact_rank(
        docs.select("source").distinct(), [], [F.asc_nulls_last("source")]
    )
    weight_index = ((F.col("rank") - 1) % len(cycle)).cast("int")
    return ranked.select("source", F.lit(list(cycle))[weight_index].alias("weight"))


def _join_source_weights(
    sizes: DataFrame, weights: DataFrame, max_epochs: int
) -> DataFrame:
    valid_weights = weights.selectExpr(
        "struct(source) AS queue", "double(weight) AS weight"
    ).filter("weight > 0 AND weight < double('inf')")
    return settle(
        sizes.select("queue", "size")
        .unionByName(valid_weights, allowMissingColumns=True)
        .groupBy("queue")
        .agg(
            F.expr("sum(size) AS source_size"),
            F.expr("coalesce(max(weight), 0) AS weight"),
        )
        .filter("source_size IS NOT NULL")
        .withColumn("cap", F.col("source_size") * max_epochs)
    )


def _solve_words_per_weight(sources: DataFrame, budget: int) -> float:
    """Solve for the words per unit of weight by water-filling until no more sources are capped."""
    words_per_weight, prev_n_capped = 0.0, None
    while True:
        is_capped = F.col("cap") <= F.col("weight") * words_per_weight
        n_capped, capped_words, uncapped_weight = (
            sources.filter("weight > 0")
            .agg(
                F.count_if(is_capped),
                F.sum(F.when(is_capped, F.col("cap")).otherwise(0)),
                F.sum(F.when(~is_capped, F.col("weight"))),
            )
            .first()
        )
        if n_capped == prev_n_capped or not uncapped_weight:
            return words_per_weight
        words_per_weight = max(
            words_per_weight, (budget - capped_words) / uncapped_weight
        )
        prev_n_capped = n_capped
