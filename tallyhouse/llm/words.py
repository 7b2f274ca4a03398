"""Batch tokenization into dictionary-encoded words, so expensive operations run once per distinct word."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Limits the cache to about 50 MB, which stays in worker memory between tasks.
CACHED_WORDS = 340_000
MAX_CACHED_WORD_BYTES = 40


def byte_lookup_table(byte_values: bytes) -> np.ndarray:
    """Build a 256-entry boolean lookup table that is true for the given byte values."""
    return np.isin(np.arange(256), list(byte_values))


WHITESPACE = byte_lookup_table(b" \t\n\v\f\r")
_VISIBLE_ASCII = byte_lookup_table(bytes(range(0x21, 0x7F)))
# In UTF-8, non-ASCII whitespace has the lead byte C2, E1, E2 or E3.
_NON_SPACE_LEAD_BYTES = _VISIBLE_ASCII | byte_lookup_table(
    bytes([*range(0xC3, 0xE1), *range(0xE4, 0xF5)])
)


@dataclass(frozen=True)
class Words:
    """The words of a batch in order, as ``indices`` into ``vocabulary`` and byte offsets relative to each text.

    ``lengths`` holds the word count of each text.
    """

    vocabulary: list[bytes]
    indices: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    lengths: np.ndarray

    def text_numbers(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.lengths)), self.lengths)


def split_words(
    texts: pa.Array, lower: bool = False, separators: np.ndarray = WHITESPACE
) -> Words:
    """Split a binary array of texts on ``separators``, which must include the space byte. ``lower`` lowercases A-Z."""
    joined = b" ".join([b"", *texts.to_pylist(), b""])
    data = np.frombuffer(joined.lower() if lower else joined, np.uint8)
    in_word = np.frombuffer(joined.translate((~separators).tobytes()), bool)
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
    starts, ends = boundaries[::2], boundaries[1::2]
    words = _dictionary_encode_slices(
        data[in_word], np.append(0, (ends - starts).cumsum())
    )
    text_starts = np.append(0, (pc.binary_length(texts).to_numpy() + 1).cumsum())
    lengths = np.diff(starts.searchsorted(text_starts))
    base_offsets = np.repeat(text_starts[:-1], lengths)
    vocabulary = words.dictionary.to_numpy(zero_copy_only=False).tolist()
    return Words(
        vocabulary,
        words.indices.to_numpy(),
        starts - base_offsets,
        ends - base_offsets,
        lengths,
    )


class WordCache(dict):
    """A bounded, lazily populated cache of each word's token ids, packed as little-endian 32-bit integers.

    Words include their leading whitespace. Texts are split only before whitespace that follows a visible character
    and before a space that precedes one, where common tokenizers already start a new token.
    """

    def __init__(self, encode_word: Callable[[bytes], bytes]) -> None:
        super().__init__()
        self._encode_word = encode_word

    def __missing__(self, word: bytes) -> bytes:
        ids = self._encode_word(word)
        if len(self) < CACHED_WORDS and len(word) <= MAX_CACHED_WORD_BYTES:
            self[word] = ids
        return ids

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text in a binary array."""
        joined = b"".join(texts.to_pylist())
        data = np.frombuffer(joined, np.uint8)
        ws_idx = (
            np.flatnonzero(
                np.frombuffer(joined.translate(WHITESPACE.tobytes()), bool)[1:-1]
            )
            + 1
        )
        mask = (
            _VISIBLE_ASCII[data[ws_idx - 1]]
            | (data[ws_idx] == ord(" ")) & _NON_SPACE_LEAD_BYTES[data[ws_idx + 1]]
        )
        text_starts = np.append(0, pc.binary_length(texts).to_numpy().cumsum())
        boundaries = np.sort(np.append(ws_idx[mask], text_starts), kind="stable")
        words = _dictionary_encode_slices(data, boundaries)
        encoded = pa.array(
            [self[word] for word in words.dictionary.to_numpy(zero_copy_only=False)],
            pa.large_binary(),
        )
        _, byte_offsets, ids = encoded.take(words.indices).buffers()
        id_offsets = (
            np.frombuffer(byte_offsets, np.int64, len(boundaries))[
                boundaries.searchsorted(text_starts)
            ]
            // 4
        )
        return pa.ListArray.from_arrays(
            pa.array(id_offsets, pa.int32()), np.frombuffer(ids, "<i4", id_offsets[-1])
        )


def _dictionary_encode_slices(
    data: np.ndarray, offsets: np.ndarray
) -> pa.DictionaryArray:
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, buffers
    ).dictionary_encode()
