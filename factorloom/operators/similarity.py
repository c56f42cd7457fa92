"""Find stocks with highly correlated returns using locality-sensitive hashing (LSH).

Two standardized return series fall on the same side of a random hyperplane with probability
1 - arccos(correlation) / pi (Charikar, 2002). A *band* of such bits hashes stocks into buckets, and
only stocks that share a bucket are compared: first by the Hamming distance of a short bit sketch,
then, if that is small, by exact correlation. There are therefore no false positives, and only the
sketches are shuffled once per band.

A larger market needs finer buckets, and so more hash trials for a pair to collide. Those trials run
inside the tasks, which split each bucket several times by samples of the sketch bits. This keeps
the bands short and few, so shuffle volume per stock is roughly independent of market size.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factorloom.functions import kernels
from factorloom.operators.components import connected_components
from factorloom.operators.estimators import (
    map_vectors,
    build_return_vectors,
    drop_constant_series,
)
from factorloom.operators.joins import LookupTable, block_join, with_group_aggregates
from factorloom.operators.timeseries import num_partitions_for_rows
from factorloom.session import materialize

SKETCH_WORDS = 8
SKETCH_BITS = 64 * SKETCH_WORDS
CROWDED_BUCKET = 256

MIN_BAND_BITS = 10
MAX_MEAN_BUCKET_SIZE = 2**12
ENTRIES_PER_BATCH = 2**16

# Each bucket uses one of this many bit masks, so a pair is split on different bits across bands.
MASK_CHOICES = 251

# Each bucket picks its hub by one of this many hash orderings, so a large cluster has few distinct
# hubs across all its buckets.
HUB_CHOICES = 4

_SKETCH_COLUMNS = [f"sketch_{word}" for word in range(SKETCH_WORDS)]
_ORDERED_PAIR_EXPRS = (
    "least(symbol_a, symbol_b) AS symbol_a",
    "greatest(symbol_a, symbol_b) AS symbol_b",
)


@dataclass(frozen=True)
class CorrelationSearch:
    """LSH parameters for finding correlated pairs among `n_stocks` stocks.

    Attributes:
        threshold: Minimum Pearson correlation of a reported pair.
        miss_rate: Probability that a pair exactly at the threshold shares no bucket.
    """

    n_stocks: int
    threshold: float = 0.9
    miss_rate: float = 0.005
    seed: int = 0

    def __post_init__(self) -> None:
        if self.miss_rate <= 0:
            raise ValueError("miss_rate must be positive")

    @property
    def bit_disagreement(self) -> float:
        """Probability that a hyperplane separates a pair exactly at the threshold."""
        return math.acos(self.threshold) / math.pi

    @property
    def band_bits(self) -> int:
        """Bits per band, increased only when buckets would be too large for a task."""
        return max(MIN_BAND_BITS, (self.n_stocks // MAX_MEAN_BUCKET_SIZE).bit_length())

    @property
    def split_bits(self) -> int:
        """Bits per bucket split, increased with market size to keep random collisions rare."""
        total_bits = min(math.ceil(1.3 * math.log2(max(self.n_stocks, 16))), 62)
        return max(total_bits - self.band_bits, 0)

    @property
    def n_splits(self) -> int:
        """Splits per bucket, chosen so a pair at the threshold collides in two on average."""
        collision_prob = (1 - self.bit_disagreement) ** self.split_bits
        return math.ceil(2 / collision_prob) if self.split_bits else 1

    @cached_property
    def n_bands(self) -> int:
        """Minimum number of bands that meets the miss rate, averaged over sketch Hamming distances.

        All splits sample the same two sketches, so they are independent only at a given distance.
        """
        p = self.bit_disagreement
        n = SKETCH_BITS
        bits = self.split_bits
        distance_pmf = np.array(
            [math.comb(n, d) * p**d * (1 - p) ** (n - d) for d in range(n + 1)]
        )
        collision_prob = np.array(
            [math.comb(n - d, bits) / math.comb(n, bits) for d in range(n + 1)]
        )
        miss_prob = 1 - (1 - p) ** self.band_bits * (
            1 - (1 - collision_prob) ** self.n_splits
        )
        return next(
            bands
            for bands in count(1)
            if distance_pmf @ miss_prob**bands <= self.miss_rate
        )

    @property
    def max_distance(self) -> float:
        """Hamming distance cutoff: four standard deviations above the mean at the threshold."""
        expected = SKETCH_BITS * self.bit_disagreement
        return expected + 4 * math.sqrt(expected * (1 - self.bit_disagreement))

    def split_masks(self) -> np.ndarray:
        """Return random sketch bit masks, indexed by split, word and choice.

        Within a mask, no two words use the same bit position.
        """
        rng = np.random.default_rng(self.seed)
        shape = (self.n_splits, 1, MASK_CHOICES)
        bit_positions = (
            rng.random((*shape, 64)).argsort()[..., : self.split_bits].astype(np.uint64)
        )
        word_indices = rng.integers(SKETCH_WORDS, size=bit_positions.shape)
        is_in_word = word_indices == np.arange(SKETCH_WORDS)[:, None, None]
        return (is_in_word.astype(np.uint64) << bit_positions).sum(axis=-1)

    def sign(self, returns: DataFrame) -> DataFrame:
        """Compute and materialize each non-constant stock's ``unit`` vector, ``bands`` and sketch."""
        kernel = partial(
            kernels.hyperplane_signatures,
            self.n_bands,
            self.band_bits,
            SKETCH_WORDS,
            self.seed,
        )
        schema = "unit array<double>, bands array<bigint>, sketch array<bigint>"
        signed = map_vectors(
            drop_constant_series(build_return_vectors(returns, ["symbol"])),
            kernel,
            schema,
        )
        sketch_exprs = [
            f"sketch[{word}] AS {name}" for word, name in enumerate(_SKETCH_COLUMNS)
        ]
        return materialize(signed.selectExpr("symbol", "unit", "bands", *sketch_exprs))

    def look_alike(self) -> Column:
        """Return a predicate for two sketches being within Hamming distance `max_distance`."""
        distance = " + ".join(
            f"bit_count({word}_a ^ {word}_b)" for word in _SKETCH_COLUMNS
        )
        return F.expr(distance) <= self.max_distance

    def confirm(self, candidates: DataFrame) -> DataFrame:
        """Return the candidates whose exact correlation meets the threshold, lower symbol first."""
        pair_vectors = candidates.selectExpr(
            *_ORDERED_PAIR_EXPRS, "concat(unit_a, unit_b) AS values"
        )
        correlations = map_vectors(
            pair_vectors, kernels.pair_correlations, "correlation double"
        )
        return correlations.filter(F.col("correlation").between(self.threshold, 1))


def find_correlated_pairs(returns: DataFrame, search: CorrelationSearch) -> DataFrame:
    """Return the stock pairs whose return correlation meets the threshold.

    Returns must be aligned on common dates. Stocks with the same signature, such as duplicate
    series, are paired directly and deduplicated before bucketing.
    """
    signed = search.sign(returns).withColumn(
        "signature", F.xxhash64("bands", *_SKETCH_COLUMNS)
    )
    signatures = materialize(
        signed.groupBy("signature", "bands", *_SKETCH_COLUMNS).count()
    )
    similar_pairs, crowded_entries = _search_buckets(
        signatures, "signature", search, CROWDED_BUCKET
    )
    if crowded_entries is not None:
        pairs = _join_on_bucket(crowded_entries, crowded_entries, "signature")
        pairs = pairs.filter(F.expr("signature_a < signature_b") & search.look_alike())
        similar_pairs = similar_pairs.union(pairs.select(*similar_pairs.columns))
    self_pairs = signatures.filter("count > 1").select("signature", "signature")
    signature_pairs = materialize(similar_pairs.distinct().union(self_pairs))
    endpoints = signature_pairs.selectExpr(
        "explode(array(signature_a, signature_b)) AS signature"
    )
    paired_signatures = LookupTable.of(endpoints.distinct())
    stocks = signed.select("signature", "symbol", "unit")
    if paired_signatures.is_small():
        stocks = stocks.join(paired_signatures.join_side(), "signature", "left_semi")
    with_stock_a = block_join(
        signature_pairs,
        _add_column_suffix(stocks, "a"),
        ["signature_a"],
        ("signature_b", "symbol_a"),
    )
    candidates = block_join(
        with_stock_a,
        _add_column_suffix(stocks, "b"),
        ["signature_b"],
        ("symbol_a", "symbol_b"),
    )
    return search.confirm(
        candidates.filter("signature_a < signature_b OR symbol_a < symbol_b")
    )


def find_correlated_components(
    returns: DataFrame,
    search: CorrelationSearch,
    crowded_threshold: int = CROWDED_BUCKET,
) -> DataFrame:
    """Return the connected ``component`` of each stock that is correlated with at least one other.

    A large component needs only a spanning set of edges, not all of its pairs. In a crowded bucket,
    every stock is therefore first compared with a single hub. The bucket's largest resulting
    component is then compared with the bucket's other stocks, but not with itself. Return vectors
    are joined only to the remaining pairs that could still merge two components.
    """
    signed = search.sign(returns)
    similar_pairs, crowded_entries = _search_buckets(
        signed, "symbol", search, crowded_threshold
    )
    verify_pairs = partial(_verify_candidate_pairs, signed, search)
    if crowded_entries is None:
        return connected_components(verify_pairs(similar_pairs))
    hub_edges = materialize(
        verify_pairs(_pair_with_hub(crowded_entries).filter(search.look_alike()))
    )
    hub_components = LookupTable.of(connected_components(hub_edges))
    remaining_entries = _exclude_largest_component(crowded_entries, hub_components.rows)
    crowded_pairs = _join_on_bucket(
        remaining_entries, crowded_entries, "symbol"
    ).filter(search.look_alike())
    other_edges = verify_pairs(
        _exclude_connected_pairs(
            similar_pairs.union(crowded_pairs.select(*similar_pairs.columns)),
            hub_components,
        )
    )
    return connected_components(hub_edges.unionByName(other_edges))


def describe_groups(stocks: DataFrame, components: DataFrame) -> DataFrame:
    """Return each stock's group, its size, and whether the stock has the group's best objective.

    A group is identified by its lowest symbol.
    """
    members = stocks.join(components, "symbol", "left").selectExpr(
        "symbol", "objective", "coalesce(component, symbol) AS component"
    )
    groups = with_group_aggregates(
        materialize(members),
        ["component"],
        "symbol",
        group_symbol="min(symbol)",
        group_size="count(*)",
        best="min(if(objective IS NULL, NULL, struct(objective, symbol))).symbol",
    )
    return groups.selectExpr(
        "symbol", "group_symbol", "group_size", "symbol <=> best AS preferred"
    )


def find_bucket_collisions(signed: DataFrame, id_col: str) -> DataFrame:
    """Return the ``bucket``, `id_col` and sketch of each entry in a bucket with multiple members.

    Bucket sizes are counted on the keys alone, so singleton buckets are filtered out early.
    """
    banded = signed.selectExpr(
        id_col, *_SKETCH_COLUMNS, "posexplode(bands) AS (band, bits)"
    )
    entries = banded.selectExpr(
        "xxhash64(band, bits) AS bucket", id_col, *_SKETCH_COLUMNS
    )
    shared_buckets = LookupTable.of(
        entries.groupBy("bucket").count().filter("count > 1").select("bucket")
    )
    return shared_buckets.attach_to(entries, ["bucket"], id_col)


def _search_buckets(
    signed: DataFrame, id_col: str, search: CorrelationSearch, crowded_threshold: int
) -> tuple[DataFrame, DataFrame | None]:
    """Return similar pairs from small sub-buckets, and the entries of crowded ones (or None)."""
    masks = search.split_masks()
    max_distance = search.max_distance
    kernel = kernels.alike_sketches

    def compare_sketches(entries: pa.Table) -> pa.Table:
        return kernel(
            masks, max_distance, crowded_threshold, entries.drop_columns("shard")
        )

    id_type = dict(signed.dtypes)[id_col]
    cores = signed.sparkSession.sparkContext.defaultParallelism
    n_entries = search.n_stocks * search.n_bands
    n_shards = max(n_entries // ENTRIES_PER_BATCH, 4 * cores)
    results = materialize(
        find_bucket_collisions(signed, id_col)
        .withColumnRenamed(id_col, "member")
        .withColumn("shard", F.pmod(F.xxhash64("bucket"), F.lit(n_shards)))
        .repartition(num_partitions_for_rows(signed.sparkSession, n_entries), "shard")
        .groupBy("shard")
        .applyInArrow(
            compare_sketches, f"member {id_type}, partner {id_type}, bucket bigint"
        )
    )
    similar_pairs = results.filter("bucket IS NULL").selectExpr(
        f"least(member, partner) AS {id_col}_a",
        f"greatest(member, partner) AS {id_col}_b",
    )
    crowded_entries = results.filter("bucket IS NOT NULL").selectExpr(
        "bucket", f"member AS {id_col}"
    )
    if crowded_entries.isEmpty():
        return similar_pairs, None
    return similar_pairs, materialize(
        crowded_entries.join(signed.select(id_col, *_SKETCH_COLUMNS), id_col)
    )


def _verify_candidate_pairs(
    signed: DataFrame, search: CorrelationSearch, pairs: DataFrame
) -> DataFrame:
    non_self_pairs = pairs.filter("symbol_a != symbol_b")
    candidates = materialize(non_self_pairs.selectExpr(*_ORDERED_PAIR_EXPRS).distinct())
    endpoints = candidates.selectExpr("explode(array(symbol_a, symbol_b)) AS symbol")
    paired_symbols = LookupTable.of(endpoints.distinct()).join_side()
    unit_vectors = LookupTable.of(
        signed.select("symbol", "unit").join(paired_symbols, "symbol", "left_semi")
    )
    with_unit_a = unit_vectors.renamed("symbol_a", "unit_a").attach_to(
        candidates, ["symbol_a"], "symbol_b"
    )
    with_units = unit_vectors.renamed("symbol_b", "unit_b").attach_to(
        with_unit_a, ["symbol_b"], "symbol_a"
    )
    return search.confirm(with_units)


def _pair_with_hub(entries: DataFrame) -> DataFrame:
    """Pair each entry with its bucket's hub, the first member in the bucket's hash ordering."""
    order = F.expr(f"xxhash64(symbol, pmod(xxhash64(bucket), {HUB_CHOICES}))")
    hub = F.min_by(F.struct("symbol", *_SKETCH_COLUMNS), order)
    hubs = entries.groupBy("bucket").agg(hub.alias("hub")).select("bucket", "hub.*")
    return LookupTable.of(_add_column_suffix(hubs, "b")).attach_to(
        _add_column_suffix(entries, "a"), ["bucket"], "symbol_a"
    )


def _exclude_largest_component(entries: DataFrame, components: DataFrame) -> DataFrame:
    """Drop the entries that belong to their bucket's most frequent component."""
    sizes = entries.join(components, "symbol").groupBy("bucket", "component").count()
    largest = sizes.groupBy("bucket").agg(
        F.expr("max(struct(count, component)).component AS main")
    )
    with_component = entries.join(components, "symbol", "left")
    with_largest = LookupTable.of(largest).attach_to(
        with_component, ["bucket"], "symbol", "left"
    )
    return with_largest.filter("(component = main) IS NOT TRUE").select(
        *entries.columns
    )


def _exclude_connected_pairs(pairs: DataFrame, components: LookupTable) -> DataFrame:
    """Drop the pairs whose stocks are already in the same component."""
    left, right = (
        components.renamed(f"symbol_{side}", f"component_{side}") for side in "ab"
    )
    with_component_a = left.attach_to(pairs, ["symbol_a"], "symbol_b", "left")
    with_components = right.attach_to(
        with_component_a, ["symbol_b"], "symbol_a", "left"
    )
    return with_components.filter("(component_a = component_b) IS NOT TRUE").select(
        *pairs.columns
    )


def _join_on_bucket(left: DataFrame, right: DataFrame, id_col: str) -> DataFrame:
    salt_cols = (f"{id_col}_a", f"{id_col}_b")
    return block_join(
        _add_column_suffix(left, "a"),
        _add_column_suffix(right, "b"),
        ["bucket"],
        salt_cols,
    )


def _add_column_suffix(df: DataFrame, suffix: str) -> DataFrame:
    return df.toDF(
        *[name if name == "bucket" else f"{name}_{suffix}" for name in df.columns]
    )
