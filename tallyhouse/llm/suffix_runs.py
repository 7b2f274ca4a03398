"""Front coding and k-way merging for sorted runs of byte strings.

The merge tracks longest common prefix (LCP) lengths so that it never compares a known prefix again. It uses the
LCP-aware loser tree of Bingmann, Eberle and Sanders, "Engineering Parallel String Sorting".
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

_EXHAUSTED = -1
_VACANT = 2**29


def common_prefix_length(first: bytes, second: bytes) -> int:
    """Return the number of leading bytes that two strings share."""
    length = min(len(first), len(second))
    difference = int.from_bytes(first[:length], "big") ^ int.from_bytes(
        second[:length], "big"
    )
    return length - (difference.bit_length() + 7) // 8


def front_encode(strings: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray, bytes]:
    """Front-code strings as (LCP lengths with the previous string, tail lengths, concatenated tails)."""
    lengths = np.fromiter(map(len, strings), np.int64, len(strings))
    padded = (
        np.array(strings, dtype=f"S{lengths.max() + 1}")
        .view(np.uint8)
        .reshape(len(strings), -1)
    )
    mismatches = padded[1:] != padded[:-1]
    mismatches[:, -1] = True
    lcps = np.append(
        0, np.minimum(mismatches.argmax(axis=1), np.minimum(lengths[1:], lengths[:-1]))
    )
    return (
        lcps,
        lengths - lcps,
        b"".join([string[lcp:] for string, lcp in zip(strings, lcps.tolist())]),
    )


def front_decode(
    lcps: np.ndarray, tail_lengths: np.ndarray, tails: bytes
) -> Iterator[tuple[int, bytes, int]]:
    """Decode a front-coded run, yielding (LCP length with the previous string, string, index in the run)."""
    string, start = b"", 0
    for index, (lcp, end) in enumerate(
        zip(lcps.tolist(), tail_lengths.cumsum().tolist())
    ):
        string = string[:lcp] + tails[start:end]
        start = end
        yield lcp, string, index


def merge_runs(
    runs: Sequence[Iterator[tuple[int, bytes, int]]],
) -> Iterator[tuple[int, bytes, int, int]]:
    """Merge decoded runs, yielding (LCP length with the previous string, string, run id, index in that run).

    Each tree node stores the loser of its comparison and the loser's LCP with the winner. Along the path of the last
    emitted string, both candidates therefore have a known LCP with that string. The longer LCP wins without a byte
    comparison. Bytes are compared only on a tie, starting after the common prefix.
    """
    num_runs = len(runs)
    if not num_runs:
        return
    heads = [b""] * num_runs
    head_indices = [0] * num_runs
    losers = [0] * num_runs
    loser_lcps = [_VACANT] * num_runs
    *unstarted, run_id = range(num_runs)
    while True:
        lcp, heads[run_id], head_indices[run_id] = next(
            runs[run_id], (_EXHAUSTED, b"", 0)
        )
        node = (num_runs + run_id) >> 1
        while node:
            other_lcp = loser_lcps[node]
            if other_lcp > lcp:
                losers[node], run_id = run_id, losers[node]
                loser_lcps[node], lcp = lcp, other_lcp
            elif other_lcp == lcp and _EXHAUSTED < lcp < _VACANT:
                current = heads[run_id]
                other = heads[losers[node]]
                offset = lcp
                try:
                    while current[offset] == other[offset]:
                        offset += 1
                    other_wins = other[offset] < current[offset]
                except IndexError:
                    other_wins = len(other) < len(current)
                loser_lcps[node] = offset
                if other_wins:
                    losers[node], run_id = run_id, losers[node]
            node >>= 1
        if unstarted:
            run_id = unstarted.pop()
        elif lcp == _EXHAUSTED:
            return
        else:
            yield lcp, heads[run_id], run_id, head_indices[run_id]
