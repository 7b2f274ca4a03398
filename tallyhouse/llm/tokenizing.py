"""Tokenization with the ``tokenizers`` library, caching token ids per distinct word."""

from __future__ import annotations

import re
from array import array
from functools import lru_cache

import pyarrow as pa
from tokenizers import Tokenizer

from tallyhouse.llm.words import WordCache

# Latin letters that are unchanged by NFC and NFKC normalization, and punctuation that may end a word.
_LETTERS = "".join(filter(str.isalpha, map(chr, [*range(0x80), *range(0xC0, 0x100)])))
_PUNCTUATION = "!#$%&*,.:;?"
_PLAIN_WORD_PATTERN = re.compile(f"[ \n]?([{_LETTERS}]+)([{_PUNCTUATION}]*)")
_PROBE_TEXT = f"{_LETTERS} {_LETTERS}{_PUNCTUATION}\nIt's  the 12th,\t(e\u0301) e \u0301 of.\n\n x_y! "


@lru_cache(maxsize=1)
def tokenizer_of(definition: str) -> WordTokenizer:
    """Build a tokenizer from its JSON definition, cached per worker."""
    return WordTokenizer(Tokenizer.from_str(definition))


class WordTokenizer:
    """Produces the same token ids as encoding the full text, without adding special tokens.

    The library spends most of its time on normalization and pre-tokenization. Words of plain letters skip both and go
    straight to the model. This fast path suits tokenizers that drop whitespace. If it gives different ids for a probe
    text, encoding falls back to full texts.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenizer = tokenizer
        self._model = tokenizer.model
        self._spelling = str.maketrans(
            {letter: self._as_the_model_reads(letter) for letter in _LETTERS}
        )
        self._words = WordCache(self._encode_word)
        self.works_by_word = self._words.encode(
            pa.array([_PROBE_TEXT.encode()])
        ).to_pylist() == [self._ids(_PROBE_TEXT)]

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids for each text in a binary array."""
        if self.works_by_word:
            return self._words.encode(texts)
        return pa.array(
            [self._ids(data.decode(errors="replace")) for data in texts.to_pylist()],
            pa.list_(pa.int32()),
        )

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _encode_word(self, word: bytes) -> bytes:
        text = word.decode(errors="replace")
        word_match = _PLAIN_WORD_PATTERN.fullmatch(text)
        if not word_match:
            return array("i", self._ids(text)).tobytes()
        letters, punctuation = word_match.groups()
        if punctuation:
            return (
                self._words[word[: -len(punctuation)]]
                + self._words[word[-len(punctuation) :]]
            )
        return array(
            "i",
            [
                token.id
                for token in self._model.tokenize(letters.translate(self._spelling))
            ],
        ).tobytes()

    def _as_the_model_reads(self, letter: str) -> str:
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        text = letter if normalizer is None else normalizer.normalize_str(letter)
        return (
            text
            if pre_tokenizer is None
            else "".join(piece for piece, _ in pre_tokenizer.pre_tokenize_str(text))
        )
