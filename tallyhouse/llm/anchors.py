"""Minimizer-based sampling of suffixes to cover every sliding window of a text (Roberts et al., 2004).

A window's anchor is the start of its lowest-ranked seed (a fixed-length substring). Selection depends only on the
window's bytes, so identical windows have the same anchor offset and adjacent windows usually share an anchor.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

_TABLE_BITS = 20
# 32-bit golden-ratio multiplier for Fibonacci hashing.
_MULTIPLIER = 0x9E3779B1


def compute_seed_hashes(data: bytes, seed_length: int) -> np.ndarray:
    """Compute a 32-bit hash of the seed at each position."""
    hashes = np.frombuffer(data, np.uint8).astype(np.uint32)
    for level, step in enumerate(_doubling_steps(seed_length)):
        hashes = (
            hashes[:-step] * np.uint32(pow(_MULTIPLIER, 2**level, 2**32))
            + hashes[step:]
        )
    return (hashes ^ (hashes >> 15)) * np.uint32(_MULTIPLIER)


class AnchorSelector:
    """Selects anchors, ranking the seeds in ``frequent_hashes`` last.

    A window containing both boilerplate and rarer text is anchored in the rarer text, which distributes occurrences
    of a common line across tasks. The ranking only affects data skew, never which duplicates are found.
    """

    def __init__(
        self, window_size: int, seed_length: int, frequent_hashes: Sequence[int]
    ) -> None:
        self.window = window_size
        self.seed_length = seed_length
        self._is_frequent = np.zeros(2**_TABLE_BITS, np.uint8)
        self._is_frequent[np.array(frequent_hashes, np.int64) >> (32 - _TABLE_BITS)] = 1

    def of(self, data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return arrays of (first window start, anchor position, last window end), with one entry per anchor."""
        hashes = compute_seed_hashes(data, self.seed_length)
        is_frequent = self._is_frequent.take(hashes >> (32 - _TABLE_BITS)).astype(
            np.uint32
        )
        minimizers = (
            (is_frequent << 30 | hashes >> 2).astype(np.int64) << 32
        ) | np.arange(len(hashes))
        for step in _doubling_steps(self.window - self.seed_length + 1):
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        bounds = np.concatenate(
            (
                [0],
                np.flatnonzero(minimizers[1:] != minimizers[:-1]) + 1,
                [len(minimizers)],
            )
        )
        return (
            bounds[:-1],
            minimizers[bounds[:-1]] & 0xFFFFFFFF,
            bounds[1:] + (self.window - 1),
        )


def _doubling_steps(width: int) -> Iterator[int]:
    """Yield the shifts that grow a window from one element to ``width`` by combining it with a shifted copy."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        yield step
        current_width += step
