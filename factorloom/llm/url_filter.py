"""Filter pages by URL using explicit rules, falling back to boosted trees on URL features."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factorloom.llm.boosting import BoostedTrees, BoostingConfig
from factorloom.llm.frames import let, null_to_empty, settle
from factorloom.operators.joins import LookupTable, unique_column_name

ALLOW, BLOCK = "allow", "block"

# URL component and regex for each suffix type that is target-encoded by its block rate.
SUFFIX_PATTERNS = {
    "top_level": ("host", r"(?:^|\.)([^.]*)\z"),
    "domain": ("host", r"(?:^|\.)([^.]*\.[^.]*)\z"),
    "extension": ("path", r"\.([^./]*)\z"),
}


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for a lowercase host and its subdomains, under the prefix `path`."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(
                f"a verdict is {ALLOW!r} or {BLOCK!r}, not {self.verdict!r}"
            )

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, parts: Column) -> Column:
        host_matches = (parts["host"] == self.host) | parts["host"].endswith(
            f".{self.host}"
        )
        return host_matches & parts["path"].startswith(self.path)


@dataclass(frozen=True)
class UrlModel:
    """A boosted-tree URL classifier using lexical features and the block rates of common suffixes.

    Attributes:
        max_score: The score threshold above which a URL is blocked.
    """

    trees: BoostedTrees
    suffix_shares: dict[str, LookupTable]
    max_score: float

    @classmethod
    def fit(
        cls,
        labelled: DataFrame,
        max_examples: int = 100_000,
        min_suffix_urls: int = 20,
        config: BoostingConfig = BoostingConfig(),
        false_block_rate: float = 0.02,
    ) -> UrlModel:
        """Train the model on rows with a ``url`` and a boolean ``blocked`` label.

        Suffix block rates are computed over all rows. Suffixes with fewer than `min_suffix_urls`
        URLs are treated as unknown to avoid target leakage. The trees are trained on at most
        `max_examples` URLs, sampled by hash. Rows with nulls are dropped, and URLs are deduplicated
        and labelled blocked if any of their rows is. With no training data, every score is 0.5.

        The threshold is calibrated on a preliminary fit that holds out 20% of the hosts. It is the
        lowest score, at least 0.5, that blocks at most `false_block_rate` of their allowed URLs.
        """
        parts = F.col("parts")
        urls = settle(
            labelled.select("url", "blocked")
            .dropna()
            .groupBy("url")
            .agg(F.max("blocked").cast("double").alias("label"))
            .select("label", parse_url("url").alias("parts"))
        )
        block_rates = {
            suffix_type: LookupTable.of(
                urls.groupBy(_extract_suffix(parts, suffix_type).alias("suffix"))
                .agg(F.avg("label").alias("share"), F.count("*").alias("n_urls"))
                .filter(F.col("n_urls") >= min_suffix_urls)
                .drop("n_urls")
            )
            for suffix_type in SUFFIX_PATTERNS
        }
        sampled = urls.orderBy(F.xxhash64("parts.url"), "parts.url").limit(max_examples)
        repartitioned = sampled.repartition(
            urls.sparkSession.sparkContext.defaultParallelism
        )
        is_held_out = (F.pmod(F.xxhash64("parts.host"), 5) == 0).alias("is_held_out")
        featurized = _with_features(repartitioned, "parts", "features", block_rates)
        examples = featurized.select("label", "features", is_held_out).toArrow()
        y = examples["label"].to_numpy()
        x = (
            examples["features"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(max(len(y), 1), -1)
        )
        held_out = examples["is_held_out"].to_numpy()
        max_score = 0.5
        if (allowed := held_out & (y == 0)).any():
            scores = BoostedTrees.fit(x[~held_out], y[~held_out], config).predict(
                x[allowed]
            )
            max_score = max(
                max_score, np.quantile(scores, 1 - false_block_rate, method="higher")
            )
        return cls(BoostedTrees.fit(x, y, config), block_rates, float(max_score))

    def with_scores(self, pages: DataFrame) -> DataFrame:
        """Add or replace ``block_score``, the probability that the ``url`` should be blocked."""
        parts_col = unique_column_name("parts", pages)
        features_col = unique_column_name("features", pages)
        parsed = pages.withColumn(parts_col, parse_url("url"))
        featurized = _with_features(parsed, parts_col, features_col, self.suffix_shares)
        scored = featurized.withColumn(
            "block_score", self.trees.score(F.col(features_col))
        )
        return scored.drop(parts_col, features_col)


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    model: UrlModel,
    max_score: float | None = None,
) -> DataFrame:
    """Add or replace ``block_score``, ``host``, ``path``, ``rule`` and ``verdict`` on every row.

    The `matching_rule` takes precedence. If no rule matches, a ``url`` is blocked when its score
    exceeds `max_score`, which defaults to the model's threshold. Null URLs are treated as empty and
    long URLs are not truncated. Duplicate rows get the same verdict, and empty input returns an
    empty DataFrame.
    """
    max_score = model.max_score if max_score is None else max_score
    parts = parse_url("url")
    rule = matching_rule(parts, rules)
    model_verdict = F.when(F.col("block_score") > max_score, BLOCK).otherwise(ALLOW)
    return model.with_scores(pages).withColumns(
        {
            "host": parts["host"],
            "path": parts["path"],
            "rule": rule["name"],
            "verdict": F.coalesce(rule["verdict"], model_verdict),
        }
    )


def labels_from_rules(
    pages: DataFrame, rules: Sequence[UrlRule], presumed_percent: int = 0
) -> DataFrame:
    """Derive a training label for each ``url`` from the rules, or null if it is unlabelled.

    A model trained on rule labels alone would block any domain that only has block rules. To offset
    this, `presumed_percent` of the unmatched URLs, sampled by hash, are weakly labelled as allowed.
    """
    verdict = matching_rule(parse_url("url"), rules)["verdict"]
    weak_label = F.when(F.pmod(F.xxhash64("url"), 100) < presumed_percent, ALLOW)
    return pages.select(
        "url", (F.coalesce(verdict, weak_label) == BLOCK).alias("blocked")
    )


def parse_url(url: str | Column) -> Column:
    """Parse a URL into a struct of ``url``, ``host`` (A-Z lowercased), ``path`` and ``query``.

    The host starts after the first ``://``. Without one, the host, path and query are empty.
    """
    full_url = null_to_empty(url)
    pattern = r"://([^/?#]*)([^?#]*)\??([^#]*)"
    host, path, query = (
        F.regexp_extract(full_url, pattern, group) for group in (1, 2, 3)
    )
    host = F.translate(host, ascii_uppercase, ascii_lowercase)
    parts = {"url": full_url, "host": host, "path": path, "query": query}
    return F.struct(*[part.alias(name) for name, part in parts.items()])


def matching_rule(parts: Column, rules: Sequence[UrlRule]) -> Column:
    """Return the ``name`` and ``verdict`` of the longest matching rule, or null. Ties block."""
    ranked = sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK, rule.name)
    )
    no_match = F.lit(None).cast("struct<name: string, verdict: string>")

    def to_struct(rule: UrlRule) -> Column:
        return F.struct(
            F.lit(rule.name).alias("name"), F.lit(rule.verdict).alias("verdict")
        )

    return let(
        parts,
        lambda url: F.coalesce(
            *[F.when(rule.fits(url), to_struct(rule)) for rule in ranked], no_match
        ),
    )


def lexical_features(parts: Column) -> Column:
    """Build an array of lengths, depths, digit ratios, entropies and counts from a parsed URL."""
    url, host, path, query = (parts[name] for name in ("url", "host", "path", "query"))

    def count_matches(text: Column, pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern))

    def digit_ratio(text: Column) -> Column:
        return count_matches(text, "[0-9]") / F.greatest(F.length(text), F.lit(1))

    features = [
        *map(F.length, (url, host, path, query)),
        *map(digit_ratio, (url, host, path)),
        *map(entropy, (url, host)),
        count_matches(host, "[^.]+"),
        count_matches(host, "-"),
        count_matches(path, "[^/]+"),
        count_matches(query, "[^&]+"),
        count_matches(url, "%[0-9A-Fa-f]{2}"),
    ]
    return F.array(*[feature.cast("double") for feature in features])


def entropy(text: Column) -> Column:
    """Return the character-level Shannon entropy in bits, or 0 for an empty string."""

    def compute_entropy(value: Column) -> Column:
        def add_term(acc: Column, character: Column) -> Column:
            probability = 1 - F.length(F.replace(value, character)) / F.length(value)
            return acc - let(probability, lambda p: p * F.log2(p))

        characters = F.array_remove(F.array_distinct(F.split(value, "")), "")
        return F.aggregate(characters, F.lit(0.0), add_term)

    return let(text, compute_entropy)


def _extract_suffix(parts: Column, suffix_type: str) -> Column:
    part, pattern = SUFFIX_PATTERNS[suffix_type]
    return F.regexp_extract(parts[part], pattern, 1)


def _with_features(
    df: DataFrame, parts_col: str, output_col: str, block_rates: dict[str, LookupTable]
) -> DataFrame:
    """Add the lexical features and suffix block rates of `parts_col`, using 0.5 if unknown."""
    df = df.withColumn(output_col, lexical_features(F.col(parts_col)))
    suffix_col = unique_column_name("suffix", df)
    rate_col = unique_column_name("share", df)
    for suffix_type, lookup in block_rates.items():
        keyed = df.withColumn(
            suffix_col, _extract_suffix(F.col(parts_col), suffix_type)
        )
        joined = lookup.renamed(suffix_col, rate_col).attach_to(
            keyed, [suffix_col], parts_col, "left"
        )
        features = F.array_append(output_col, F.coalesce(rate_col, F.lit(0.5)))
        df = joined.withColumn(output_col, features).drop(suffix_col, rate_col)
    return df
