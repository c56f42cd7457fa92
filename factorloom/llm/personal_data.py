"""Detect and redact personal data (PII) with fixed patterns, plus a tagger for what they miss.

The tagger is a linear-chain conditional random field over word shapes. It learns its entity kinds,
such as names, addresses or secrets, from a small labelled table.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from factorloom.llm.arrays import slice_texts
from factorloom.llm.crf import LinearChainCrf
from factorloom.llm.personal_patterns import PATTERNS
from factorloom.llm.word_shapes import ShapeFeatures, Tokens

TEXT_BATCH_SIZE = 2**20

# A finding is an entity kind and a half-open range of code points.
Finding = tuple[str, int, int]
FINDINGS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)


@dataclass(frozen=True)
class PersonalDataTagger:
    """A CRF tagger for personal data, using BIO labels.

    Label 0 is outside any span, ``2k + 1`` begins a span of kind ``k``, ``2k + 2`` continues it.
    """

    kinds: Sequence[str]
    features: ShapeFeatures
    crf: LinearChainCrf

    @classmethod
    def fit(
        cls, labelled: DataFrame, max_examples: int = 5000, max_chars: int = 2000
    ) -> PersonalDataTagger:
        """Train on rows with a ``text`` and its ``spans`` of ``kind``, ``start`` and ``end``.

        At most `max_examples` rows are sampled by hash from those with up to `max_chars`
        characters. Null ``spans`` mean the text has no personal data. Null texts and spans with a
        null field are ignored, and duplicate rows are kept. Without examples, nothing is tagged.
        """
        eligible = labelled.where(F.length("text") <= max_chars).select("text", "spans")
        rows = (
            eligible.orderBy(F.xxhash64("text"), "text", "spans")
            .limit(max_examples)
            .collect()
        )
        tokens = Tokens.of([row.text for row in rows])
        spans = [
            (
                span.kind,
                offset + max(span.start, 0),
                offset + min(span.end, len(row.text)),
            )
            for row, offset in zip(rows, tokens.text_starts.tolist(), strict=True)
            for span in row.spans or ()
            if span and None not in tuple(span)
        ]
        kinds = sorted({kind for kind, _, _ in spans})
        labels = np.zeros(len(tokens.starts), np.intp)
        for kind, start, end in spans:
            span_labels = labels[
                tokens.ends.searchsorted(start, "right") : tokens.starts.searchsorted(
                    end
                )
            ]
            span_labels[:1], span_labels[1:] = (
                2 * kinds.index(kind) + 1,
                2 * kinds.index(kind) + 2,
            )

        features = ShapeFeatures.of(tokens, labels > 0)
        chains = features.chains(tokens)
        allowed = _allowed_transitions(len(kinds))
        # Restart a span with a begin label after a line break or a nested span.
        prev_labels = np.roll(labels, 1)
        prev_labels[chains.lengths.cumsum() - chains.lengths] = 0
        labels -= ~allowed[prev_labels, labels]
        return cls(kinds, features, LinearChainCrf.fit(chains, labels, allowed))

    def tag(self, texts: Sequence[str]) -> list[list[Finding]]:
        """Return each text's spans in order, from the most likely label sequence of each line."""
        tokens = Tokens.of(texts)
        labels = self.crf.decode(self.features.chains(tokens))
        is_continuation = np.append((labels > 0) & (labels % 2 == 0), False)
        first_tokens = np.flatnonzero(labels % 2)
        last_tokens = np.flatnonzero((labels > 0) & ~is_continuation[1:])
        rows = tokens.text_starts.searchsorted(tokens.starts[first_tokens], "right") - 1
        offsets = (
            np.stack([tokens.starts[first_tokens], tokens.ends[last_tokens]])
            - tokens.text_starts[rows]
        )
        findings = [[] for _ in texts]
        for row, label, span in zip(
            rows, labels[first_tokens], offsets.T.tolist(), strict=True
        ):
            findings[row].append((self.kinds[label // 2], *span))
        return findings


def find_personal_data(docs: DataFrame, tagger: PersonalDataTagger) -> DataFrame:
    """Add or replace ``pattern_spans`` and ``tagged_spans``, both of ``kind``, ``start``, ``end``.

    ``pattern_spans`` holds the matches of `PATTERNS`, in pattern order and then by start.
    ``tagged_spans`` holds the tagger's spans that are not contained in a pattern span, sorted by
    kind and then by start. Offsets are in code points, and ends are exclusive.

    A row's result depends only on its text, so duplicate rows get the same spans. Null and empty
    texts have no spans, and long texts are not truncated. Every input row is returned, and empty
    input returns no rows.
    """
    result_type = pa.list_(FINDINGS_TYPE)

    @F.arrow_udf(from_arrow_type(result_type))
    def detect_spans(texts: pa.Array) -> pa.Array:
        findings = []
        for batch_slice in slice_texts(texts, TEXT_BATCH_SIZE):
            batch = texts[batch_slice].fill_null("").to_pylist()
            findings += map(_combine_with_pattern_spans, batch, tagger.tag(batch))
        return pa.array(findings, result_type)

    annotated = docs.withColumn("tagged_spans", detect_spans("text"))
    span_lists = F.col("tagged_spans")
    return annotated.withColumns(
        {"pattern_spans": span_lists[0], "tagged_spans": span_lists[1]}
    )


def redact(docs: DataFrame, tagger: PersonalDataTagger) -> DataFrame:
    """Replace each span that `find_personal_data` detects with its kind, such as ``<EMAIL>``.

    Overlapping spans are merged and take the kind of the first. Null texts and all other columns
    are unchanged.
    """

    @F.arrow_udf("string")
    def redact_texts(texts: pa.Array) -> pa.Array:
        redacted = []
        for batch_slice in slice_texts(texts, TEXT_BATCH_SIZE):
            batch = texts[batch_slice].to_pylist()
            redacted += map(
                _redact_text, batch, tagger.tag([text or "" for text in batch])
            )
        return pa.array(redacted, pa.string())

    return docs.withColumn("text", redact_texts("text"))


def format_spans(spans: Column) -> Column:
    """Format spans as comma-separated ``kind:start:end`` entries."""
    formatted = F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
    )
    return F.array_join(formatted, ",")


def _allowed_transitions(n_kinds: int) -> np.ndarray:
    """Return the BIO transition mask: a continuation must follow a label of the same kind."""
    labels = np.arange(2 * n_kinds + 1)
    kinds = (labels + 1) // 2
    return (labels == 0) | (labels % 2 == 1) | (kinds[:, None] == kinds)


def _combine_with_pattern_spans(
    text: str, tagged: list[Finding]
) -> tuple[list[Finding], list[Finding]]:
    pattern_spans = [
        (kind, *span) for kind, search in PATTERNS.items() for span in search(text)
    ]
    all_spans = [(start, -end, False, kind) for kind, start, end in pattern_spans]
    all_spans += [(start, -end, True, kind) for kind, start, end in tagged]
    tagged_spans, max_pattern_end = [], 0
    for start, negated_end, is_tagged, kind in sorted(all_spans):
        if not is_tagged:
            max_pattern_end = max(max_pattern_end, -negated_end)
        elif -negated_end > max_pattern_end:
            tagged_spans.append((kind, start, -negated_end))
    return pattern_spans, sorted(tagged_spans)


def _redact_text(text: str | None, tagged: list[Finding]) -> str | None:
    if text is None:
        return None
    pattern_spans, tagged_spans = _combine_with_pattern_spans(text, tagged)
    parts, cursor = [], 0
    for kind, start, end in sorted(
        pattern_spans + tagged_spans, key=lambda span: span[1]
    ):
        if start >= cursor:
            parts += [text[cursor:start], f"<{kind.upper()}>"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
