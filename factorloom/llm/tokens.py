"""Encoding batches of texts with a byte-level BPE tokenizer, each distinct word only once.

Such a tokenizer first splits a text by a fixed pattern and never merges across the splits. Texts
are therefore cut wherever two bytes prove that the pattern splits too, and the ids of the chunks
are remembered. The result equals encoding each text whole, at a fraction of the cost.
"""

from __future__ import annotations

from itertools import batched, chain
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from factorloom.llm.arrays import to_binary_array, lengths_to_offsets, flatten_bytes

REMEMBERED_BYTES = 32 * 2**20
CHUNKS_PER_CALL = 256

# In UTF-8, every white-space character starts with an ASCII control, a space or one of these.
WHITESPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"


class WordCachingEncoder:
    """A tokenizer, given as the text of its JSON file, and the ids of the chunks it has seen."""

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        added = list(self._tokenizer.get_added_tokens_decoder().values())
        splitter = self._tokenizer.pre_tokenizer
        self._can_cut = (
            self._tokenizer.normalizer is None
            and isinstance(splitter, ByteLevel)
            and splitter.use_regex
            and not splitter.add_prefix_space
            and not any(
                token.lstrip or token.rstrip or token.single_word for token in added
            )
            and not any(" " in token.content for token in added)
        )

        # Added tokens are matched before the pattern, so no cut may touch one of their bytes.
        reserved = b"".join(token.content.encode() for token in added)
        byte = np.arange(256)
        self._is_letter = np.isin(byte, list(ascii_letters.encode()))
        self._ends_letters = (
            (byte < 128) & ~self._is_letter & ~np.isin(byte, list(reserved))
        )
        openings = [token.content.encode()[0] for token in added]
        self._takes_space = (byte > 32) & ~np.isin(
            byte, [*WHITESPACE_LEAD_BYTES, *openings]
        )

        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        for token in added:
            self._token_bytes[vocabulary[token.content]] = len(token.content.encode())
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts end to end, and the bounds of each text's. Null is empty.

        Tokenizers of other kinds encode every text whole.
        """
        if not self._can_cut:
            encoded = self._ids(texts.fill_null("").to_pylist(), is_pretokenized=False)
            return np.fromiter(chain(*encoded), np.uint32), lengths_to_offsets(
                list(map(len, encoded))
            )
        data, text_bounds = flatten_bytes(texts)
        cuts = self._cuts(data, text_bounds)
        chunks = to_binary_array(data, cuts).dictionary_encode()
        ids = self._look_up(chunks.dictionary).take(chunks.indices)
        id_bounds = ids.offsets.to_numpy()[np.searchsorted(cuts, text_bounds)]
        return ids.flatten().to_numpy(), id_bounds.astype(np.int64)

    def _cuts(self, data: np.ndarray, text_bounds: np.ndarray) -> np.ndarray:
        """Cut before a space that opens a word, and between a letter and an ASCII non-letter."""
        cut = np.zeros(len(data) + 1, bool)
        cut[:-2] = (data[:-1] == ord(" ")) & self._takes_space[data[1:]]
        cut[text_bounds - 1] = False
        cut[1:-1] |= self._is_letter[data[:-1]] & self._ends_letters[data[1:]]
        cut[text_bounds] = True
        return np.flatnonzero(cut)

    def _look_up(self, chunks: pa.Array) -> pa.ListArray:
        if self._chunks.nbytes > REMEMBERED_BYTES:
            self._forget()
        # Hashing the few chunks and probing with the many is cheaper than the reverse.
        asked = pc.index_in(self._chunks, chunks).fill_null(-1).to_numpy()
        places = np.full(len(chunks), -1)
        places[asked[asked >= 0]] = np.flatnonzero(asked >= 0)
        unseen = np.flatnonzero(places < 0)
        places[unseen] = len(self._chunks) + np.arange(len(unseen))
        self._remember(chunks.take(unseen))
        return self._chunk_ids.take(places)

    def _remember(self, chunks: pa.Array) -> None:
        groups = list(batched(chunks.cast(pa.string()).to_pylist(), CHUNKS_PER_CALL))
        ids = np.fromiter(chain(*self._ids(groups, is_pretokenized=True)), np.uint32)
        bounds = np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]), flatten_bytes(chunks)[1]
        )
        lists = pa.ListArray.from_arrays(bounds.astype(np.int32), ids)
        self._chunks = pa.concat_arrays([self._chunks, chunks])
        self._chunk_ids = pa.concat_arrays([self._chunk_ids, lists])

    def _forget(self) -> None:
        self._chunks = pa.array([], pa.binary())
        self._chunk_ids = pa.array([], pa.list_(pa.uint32()))

    def _ids(self, inputs: list, *, is_pretokenized: bool) -> list[list[int]]:
        # One input per call keeps the tokenizer on the task's own core.
        encode = self._tokenizer.encode_batch_fast
        return [
            encode([item], is_pretokenized, add_special_tokens=False)[0].ids
            for item in inputs
        ]
