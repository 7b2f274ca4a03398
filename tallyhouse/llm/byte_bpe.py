"""Byte-level BPE tokenizer that loads a rank file and encodes in linear time without replaying merges.

A token sequence is a valid BPE encoding if and only if every adjacent pair is the BPE encoding of its own bytes
(Berglund and van der Merwe, 2023). The encoder therefore finds the longest token at each position with an
Aho-Corasick automaton, and backtracks to shorter tokens while the candidate is incompatible with the previous token.
"""

from __future__ import annotations

import base64
import math
from array import array
from functools import lru_cache
from pathlib import Path

import ahocorasick
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Regex, pre_tokenizers

from tallyhouse.llm.corpus import document_id, text_bytes
from tallyhouse.llm.tasks import map_column
from tallyhouse.llm.words import WordCache

# Pre-tokenization pattern used by the public byte-level vocabularies. Tokens never cross a match boundary.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
PAIR_CACHE_SIZE = 2**18

# This regex engine matches the same Unicode letters and digits as tiktoken's; the regex module matches more.
_SPLITTER = pre_tokenizers.Split(Regex(SPLIT_PATTERN), "isolated")


def encode_documents(
    documents: DataFrame, ranks_path: str, round_trip: bool = False
) -> DataFrame:
    """Tokenize each row, returning its ``doc_id`` and token ``ids``. The rank file is read on the driver.

    Special-token strings are encoded as ordinary text. Null or empty text produces no token ids. Null or duplicate
    document ids and duplicate rows are preserved, other columns are ignored, and empty input gives an empty result.
    ``round_trip`` adds the same column as ``with_decoded``, without needing a second worker and vocabulary per task.
    """
    ranks = documents.sparkSession.sparkContext.broadcast(Path(ranks_path).read_bytes())

    def encode_batch(batch: pa.Array) -> list[pa.Array]:
        vocabulary = vocabulary_of(ranks.value)
        ids = vocabulary.encode(batch)
        return [ids, vocabulary.decode(ids)] if round_trip else [ids]

    texts = documents.select(document_id(), text_bytes().alias("data"))
    return map_column(
        texts,
        "data",
        encode_batch,
        "ids array<int>, decoded binary" if round_trip else "ids array<int>",
    )


def with_decoded(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """Decode ``ids`` into a binary ``decoded`` column, preserving nulls. Out-of-vocabulary ids raise an error."""
    ranks = encoded.sparkSession.sparkContext.broadcast(Path(ranks_path).read_bytes())
    return map_column(
        encoded,
        "ids",
        lambda ids: [vocabulary_of(ranks.value).decode(ids)],
        "decoded binary",
        keep=True,
    )


@lru_cache(maxsize=1)
def vocabulary_of(rank_file: bytes) -> Vocabulary:
    """Parse a file of base64 tokens and their ranks into a vocabulary, cached per worker."""
    lines = map(bytes.split, rank_file.splitlines())
    return Vocabulary(
        {base64.b64decode(token): int(rank) for token, rank in filter(None, lines)}
    )


class Vocabulary:
    """Ranked BPE tokens, stored as Latin-1 (one character per byte) because the automaton requires strings."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary needs a token for each byte")
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        self._bytes = pa.array(
            [tokens_by_rank.get(rank) for rank in range(max(tokens_by_rank) + 1)],
            pa.binary(),
        )
        self._ranks = {
            token.decode("latin-1"): rank for token, rank in ranks.items() if token
        }
        self._automaton = ahocorasick.Automaton()
        for token in self._ranks:
            self._automaton.add_word(token, token)
        self._automaton.make_automaton()
        self._reach = max(map(len, self._ranks))
        self._shorter = {
            token: self._longest_token(token[:-1], 0) for token in self._ranks
        }
        self._compatible = lru_cache(PAIR_CACHE_SIZE)(self._survive_merging)
        self._words = WordCache(self._encode_word)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each binary text as a list of token ids."""
        return self._words.encode(texts)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to bytes."""
        offsets = pc.subtract(ids.offsets, ids.offsets[0])
        flat_ids = ids.values[ids.offsets[0].as_py() : ids.offsets[-1].as_py()]
        return pc.binary_join(
            pa.ListArray.from_arrays(
                offsets, self._bytes.take(flat_ids), mask=ids.is_null()
            ),
            b"",
        )

    def tokens_of(self, piece: str) -> list[str]:
        """Tokenize one match of the split pattern, given as a Latin-1 string.

        Each prefix has only one valid encoding, so a position that failed once will always fail. Failed positions
        are never revisited, which keeps the backtracking search linear in time.
        """
        if piece in self._ranks:
            return [piece]
        tokens, failed_positions, pos = [""], set(), 0
        token = self._longest_token(piece, 0)
        while pos < len(piece):
            if not token:
                failed_positions.add(pos)
                pos -= len(tokens[-1])
                token = self._shorter[tokens.pop()]
            elif pos + len(token) in failed_positions or not self._compatible(
                tokens[-1], token
            ):
                token = self._shorter[token]
            else:
                tokens.append(token)
                pos += len(token)
                token = self._longest_token(piece, pos)
        return tokens[1:]

    def _encode_word(self, word: bytes) -> bytes:
        text = word.decode(errors="surrogateescape")
        if not text.removeprefix(" ").isalpha():
            matches = _SPLITTER.pre_tokenize_str(text.encode(errors="replace").decode())
            if len(matches) > 1:
                pieces = [
                    text[start:end].encode(errors="surrogateescape")
                    for _, (start, end) in matches
                ]
                return b"".join([self._words[piece] for piece in pieces])
        return array(
            "i", map(self._ranks.__getitem__, self.tokens_of(word.decode("latin-1")))
        ).tobytes()

    def _longest_token(self, text: str, pos: int) -> str:
        for _, token in self._automaton.iter_long(text[pos : pos + self._reach]):
            return token
        return ""

    def _survive_merging(self, left: str, right: str) -> bool:
        """Check whether BPE-merging a token pair's bytes reproduces the pair. ``left`` is empty for the first token."""
        parts = list(left + right)
        while len(parts) > 1:
            ranks = [
                self._ranks.get(first + second, math.inf)
                for first, second in zip(parts, parts[1:])
            ]
            pos = ranks.index(min(ranks))
            if ranks[pos] == math.inf:
                break
            parts[pos : pos + 2] = [parts[pos] + parts[pos + 1]]
        return parts == ([left, right] if left else [right])
