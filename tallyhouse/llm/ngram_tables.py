"""Key hashing, aggregation and joins for n-gram count tables packed in blocks.

A corpus has several n-grams per word, so one Spark row per n-gram would take many times the space of the text.
Instead, each Spark row holds a ``block``: the sorted keys and counts from one ``sender`` to one ``receiver``.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tallyhouse.llm.blocks import pack_integers, unpack_integers
from tallyhouse.llm.exchange import ShuffleStage

BLOCKS_SCHEMA = "receiver int, sender int, block binary"
_BLOCKS_ARROW_SCHEMA = pa.schema(
    {"receiver": pa.int32(), "sender": pa.int32(), "block": pa.binary()}
)
# The 64-bit golden-ratio multiplier of Fibonacci hashing.
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class NgramKeys:
    """Key layout for n-grams up to ``order``: ``bits``-bit hashes whose top ``partition_bits`` select the partition."""

    order: int
    bits: int
    partition_bits: int

    @property
    def partitions(self) -> int:
        """The number of hash partitions."""
        return 2**self.partition_bits

    def explode(
        self, word_hashes: np.ndarray, doc_lengths: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the end positions and keys of the n-grams within each document, for n from 0 to ``order``.

        The empty n-gram ends at every word, so its count equals the corpus word count.
        """
        offsets_in_doc = np.arange(len(word_hashes)) - np.repeat(
            doc_lengths.cumsum() - doc_lengths, doc_lengths
        )
        hashes = np.zeros_like(word_hashes)
        for n in range(self.order + 1):
            if n:
                prefix_hashes = np.roll(hashes, 1) * _MULTIPLIER
                hashes = (
                    prefix_hashes ^ prefix_hashes >> np.uint64(29)
                ) * _MULTIPLIER + word_hashes
            positions = np.flatnonzero(offsets_in_doc >= n - 1)
            yield positions, hashes[positions].view(np.int64) >> (64 - self.bits)

    def count(
        self, word_hashes: np.ndarray, doc_lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted distinct keys across all n-gram orders, and their counts."""
        return np.unique_counts(
            np.concatenate([keys for _, keys in self.explode(word_hashes, doc_lengths)])
        )

    def in_blocks(
        self, keys: np.ndarray, counts: np.ndarray, stage: ShuffleStage, sender: int
    ) -> pa.Table:
        """Pack sorted keys and their counts into one block per range of hash partitions."""
        range_indices = (
            (keys >> (self.bits - self.partition_bits)) + self.partitions // 2
        ) // stage.width
        bounds = np.flatnonzero(np.diff(range_indices, prepend=-1, append=-1)).tolist()
        spans = list(map(slice, bounds, bounds[1:]))
        receivers = [
            stage.receiver(int(range_indices[span.start]), sender) for span in spans
        ]
        blocks = [
            pack_integers(np.diff(keys[span], prepend=0), counts[span])
            for span in spans
        ]
        return pa.table(
            [receivers, [sender] * len(spans), blocks], schema=_BLOCKS_ARROW_SCHEMA
        )


def sum_counts_by_key(blocks: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys in the blocks and the total count for each."""
    keys, counts = np.concatenate(
        [np.empty((2, 0), np.int64), *map(_unpack_block, blocks["block"])], axis=1
    )
    sort_order = keys.argsort(kind="stable")
    keys = keys[sort_order]
    group_starts = np.flatnonzero(np.diff(keys, prepend=keys[:1] - 1))
    return keys[group_starts], np.add.reduceat(counts[sort_order], group_starts)


def join_block_totals(
    blocks: pa.Table, keys: np.ndarray, totals: np.ndarray
) -> pa.Table:
    """Left join blocks to the sorted ``keys``, replacing each block with its keys' totals (0 if unmatched)."""
    keys = np.append(keys, np.iinfo(np.int64).max)
    totals = np.append(totals, 0)
    matches = []
    for lookup_keys, _ in map(_unpack_block, blocks["block"]):
        positions = keys.searchsorted(lookup_keys)
        matches.append(
            pack_integers(
                np.where(keys[positions] == lookup_keys, totals[positions], 0)
            )
        )
    return pa.table(
        [blocks["receiver"], blocks["sender"], matches], schema=_BLOCKS_ARROW_SCHEMA
    )


def collect_totals(matches: pa.Table) -> np.ndarray:
    """Concatenate one sender's totals from ``join_block_totals``, in ascending key order."""
    block_totals = [
        unpack_integers(block.as_py(), 1)[0]
        for block in matches.sort_by("receiver")["block"]
    ]
    return np.concatenate([np.empty(0, np.int64), *block_totals])


def _unpack_block(block: pa.BinaryScalar) -> np.ndarray:
    columns = unpack_integers(block.as_py(), 2)
    columns[0] = columns[0].cumsum()
    return columns
