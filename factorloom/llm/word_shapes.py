"""Tokenize batches of text and extract word-shape features.

A word shape maps uppercase letters to ``X``, other letters to ``x`` and digits to ``d``, so
``AB-12`` becomes ``XX-dd``. A token is either an alphanumeric run, optionally joined by single
`CONNECTORS`, or a single symbol.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from factorloom.llm.arrays import to_binary_array, lengths_to_offsets
from factorloom.llm.crf import TokenSequences

CONNECTORS = b"-./_@+'"
CONTEXT_OFFSETS = (-3, -2, -1, 0, 1, 2)

_MAX_CONTEXT_OFFSET = max(map(abs, CONTEXT_OFFSETS))
_GAP_TYPES = ("none", "blank", "line")
_BOUNDARY_FEATURES = ("edge", "", "", "", "", "")
_BLANK, _SYMBOL, _CONNECTOR, _ALPHANUMERIC = range(4)
_SHAPES_BY_ROLE = {_BLANK: b" \n", _CONNECTOR: CONNECTORS, _ALPHANUMERIC: b"Xxd"}
_ROLE_BY_SHAPE = bytes(
    next(
        (role for role, role_shapes in _SHAPES_BY_ROLE.items() if shape in role_shapes),
        _SYMBOL,
    )
    for shape in range(256)
)


@dataclass(frozen=True)
class Tokens:
    """Tokens of a batch of texts, concatenated with a newline after each text.

    Attributes:
        text_starts: Start offset of each text, in code points like `starts` and `ends`.
        gaps: Separator before each token: 0 for none, 1 for whitespace and 2 for a line start.
        words: Lowercased tokens, with each non-ASCII character replaced by ``?``.
    """

    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    gaps: np.ndarray
    shapes: pa.DictionaryArray
    words: pa.Array

    @classmethod
    def of(cls, texts: Sequence[str]) -> Tokens:
        joined = "\n".join([*texts, ""])
        ascii_bytes = joined.encode("ascii", "replace")
        shapes = _character_shapes(joined, ascii_bytes)
        roles = np.frombuffer(shapes.tobytes().translate(_ROLE_BY_SHAPE), np.uint8)
        in_token = roles != _BLANK
        in_word = roles == _ALPHANUMERIC
        in_word[1:-1] |= (roles[1:-1] == _CONNECTOR) & in_word[:-2] & in_word[2:]
        is_boundary = np.ones(len(roles) + 1, bool)
        is_boundary[1:-1] = ~(in_word[:-1] & in_word[1:])
        starts = np.flatnonzero(in_token & is_boundary[:-1])
        ends = np.flatnonzero(in_token & is_boundary[1:]) + 1

        gaps = np.full(len(starts) + 1, _GAP_TYPES.index("line"))
        gaps[1:-1] = starts[1:] > ends[:-1]
        gaps[np.searchsorted(starts, np.flatnonzero(shapes == ord("\n")))] = (
            _GAP_TYPES.index("line")
        )
        offsets = lengths_to_offsets(ends - starts)
        return cls(
            text_starts=lengths_to_offsets(
                np.array([len(text) + 1 for text in texts], np.int64)
            )[:-1],
            starts=starts,
            ends=ends,
            gaps=gaps[:-1],
            shapes=to_binary_array(shapes[in_token], offsets).dictionary_encode(),
            words=to_binary_array(
                np.frombuffer(ascii_bytes.lower(), np.uint8)[in_token], offsets
            ),
        )


@dataclass(frozen=True)
class ShapeFeatures:
    """A model's feature vocabulary.

    Attributes:
        cues: The few words also used as lexical features, such as titles before a name.
        numbers: Mapping from feature name to 1-based ID. Unknown features map to 0.
    """

    cues: Sequence[bytes]
    numbers: Mapping[str, int]

    @classmethod
    def of(
        cls, tokens: Tokens, in_span: np.ndarray, min_count: int = 6
    ) -> ShapeFeatures:
        """Build a vocabulary of the features that occur in at least `min_count` tokens.

        A cue word must occur at least `min_count` times in or near a span.
        """
        near_span = np.logical_or.reduce(
            [np.roll(in_span, offset) for offset in CONTEXT_OFFSETS]
        )
        word_counts = Counter(tokens.words.filter(near_span).to_pylist())
        is_alphabetic = re.compile(rb"[a-z?_]+").fullmatch
        cues = sorted(
            word
            for word, n in word_counts.items()
            if n >= min_count and is_alphabetic(word)
        )
        type_ids, type_features = _assign_token_types(tokens, cues)
        feature_counts = Counter(
            name for type_id in type_ids.tolist() for name in type_features[type_id]
        )
        names = [
            _BOUNDARY_FEATURES[0],
            *sorted(name for name, n in feature_counts.items() if n >= min_count),
        ]
        return cls(
            cues, {name: feature_id for feature_id, name in enumerate(names, start=1)}
        )

    def chains(self, tokens: Tokens) -> TokenSequences:
        """Build one token sequence per non-blank line. Context windows never cross lines."""
        type_ids, type_features = _assign_token_types(tokens, self.cues)
        feature_ids = [
            [self.numbers.get(name, 0) for name in names] for names in type_features
        ]
        features, row_by_type = np.unique(feature_ids, axis=0, return_inverse=True)
        is_line_start = tokens.gaps == _GAP_TYPES.index("line")
        positions = (
            np.arange(len(type_ids)) + _MAX_CONTEXT_OFFSET * is_line_start.cumsum()
        )
        padded = np.full(
            positions.max(initial=0) + _MAX_CONTEXT_OFFSET + 1, row_by_type[0]
        )
        padded[positions] = row_by_type[type_ids]
        return TokenSequences(
            lengths=np.diff(np.flatnonzero(is_line_start), append=len(type_ids)),
            windows=np.stack(
                [padded[positions + offset] for offset in CONTEXT_OFFSETS]
            ),
            features=features,
        )


def shape_features(shape: str) -> tuple[str, ...]:
    """Return the features of a word shape.

    These are the shape with repeats collapsed, the shape with only letter runs shortened, its
    character classes with a length bucket, and its bucketed number of runs with a digit flag.
    """
    short_shape = re.sub(r"(.)\1+", r"\1", shape)
    digit_groups = re.sub(r"([Xx])\1+", r"\1\1", shape)
    length_bucket = (
        len(shape) if len(shape) <= 6 else 6 + (len(shape) ** 2).bit_length()
    )
    return (
        f"outline={short_shape[:8]}",
        f"groups={digit_groups[:24]}",
        f"mix={''.join(sorted(set(short_shape)))}{min(length_bucket, 17)}",
        f"switches={min(len(short_shape).bit_length(), 4)}{'d' in short_shape}",
    )


def _assign_token_types(
    tokens: Tokens, cues: Sequence[bytes]
) -> tuple[np.ndarray, list[tuple[str, ...]]]:
    """Return each token's type ID and each type's features. Type 0 pads line boundaries."""
    cue = pc.index_in(tokens.words, pa.array(cues, pa.binary())).fill_null(len(cues))
    multi_index = tokens.shapes.indices.to_numpy(), cue.to_numpy(), tokens.gaps
    dims = len(tokens.shapes.dictionary) + 1, len(cues) + 1, len(_GAP_TYPES)
    types = pa.array(np.ravel_multi_index(multi_index, dims)).dictionary_encode()
    features_by_shape = [
        shape_features(shape.decode()) for shape in tokens.shapes.dictionary.to_pylist()
    ]
    distinct_types = zip(
        *np.unravel_index(types.dictionary.to_numpy(), dims), strict=True
    )
    type_features = [
        (*features_by_shape[shape], f"cue={cue}", f"gap={gap}")
        for shape, cue, gap in distinct_types
    ]
    return types.indices.to_numpy() + 1, [_BOUNDARY_FEATURES, *type_features]


def _character_shapes(text: str, ascii_bytes: bytes) -> np.ndarray:
    """Return one shape byte per code point. `ascii_bytes` is `text` with ``?`` for non-ASCII."""
    shapes = np.frombuffer(
        ascii_bytes.translate(bytes(map(_code_point_shape, range(256)))), np.uint8
    ).copy()
    unknown_indices = np.flatnonzero(shapes == ord("?"))
    code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")[unknown_indices]
    distinct, inverse = np.unique(code_points, return_inverse=True)
    shapes[unknown_indices] = np.array(
        [*map(_code_point_shape, distinct.tolist())], np.uint8
    )[inverse]
    return shapes


def _code_point_shape(code_point: int) -> int:
    character = chr(code_point)
    if character.isalpha():
        return ord("X" if character.isupper() else "x")
    if character.isdigit():
        return ord("d")
    if character.isspace():
        return ord("\n" if character == "\n" else " ")
    return code_point if character.isascii() else ord("~")
