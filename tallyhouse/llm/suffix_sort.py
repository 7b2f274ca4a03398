"""Executor-side steps of the distributed suffix sort described in ``suffix_dedup``."""

from __future__ import annotations

import zlib
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext

from tallyhouse.llm.anchors import AnchorSelector
from tallyhouse.llm.blocks import (
    pack_bytes,
    pack_integers,
    unpack_bytes,
    unpack_integers,
)
from tallyhouse.llm.exchange import ShuffleStage
from tallyhouse.llm.suffix_runs import (
    common_prefix_length,
    front_encode,
    front_decode,
    merge_runs,
)
from tallyhouse.llm.tasks import to_column_batches

SUFFIXES_PER_RUN = 80_000
SCAN_BYTES = 2**16

# A sorted, front-coded run with each suffix's left context. A row with null tails lists known repeated spans.
RUNS_SCHEMA = "receiver int, numbers binary, tails binary, befores binary"
# A repeated span or, if data is not null, a text segment that needs another sort pass.
SPANS_SCHEMA = "owner long, text_hash long, start long, end long, data binary"

# (suffix, left context, metadata), where metadata is [owner, text hash, position, whether it has duplicates].
_Entry = tuple[bytes, bytes, list]


@dataclass(frozen=True)
class SuffixSort:
    """Finds the repeated windows whose anchors share a seed with at most ``max_group`` others."""

    window: int
    seed_length: int
    frequent_seeds: np.ndarray
    max_group: int

    def form_runs(
        self, stage: ShuffleStage, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[list]:
        """Build sorted runs from batches of text segments."""
        return self._runs_of(
            self._anchored(batches), stage, TaskContext.get().partitionId()
        )

    def pass_on(
        self, stage: ShuffleStage, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[list]:
        """Merge the runs of a bucket range and repartition them into runs for narrower ranges."""
        for receiver, runs, repeats in _group_runs_by_receiver(batches):
            yield from to_column_batches(
                (receiver, packed_spans, None, None) for packed_spans in repeats
            )
            merged = merge_runs([run.decoded for run in runs])
            yield from self._runs_of(
                (runs[run_id].entry(text, index) for _, text, run_id, index in merged),
                stage,
                receiver,
            )

    def find_repeats(self, batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        """Merge the runs of each bucket, yielding repeated spans and the segments that need a longer seed."""
        for _, runs, repeats in _group_runs_by_receiver(batches):
            for packed_spans in repeats:
                span_columns = unpack_integers(packed_spans, 4)
                yield [*span_columns, pa.nulls(span_columns.shape[1], pa.binary())]
            yield from to_column_batches(self._matches(runs))

    def _anchored(self, batches: Iterator[pa.RecordBatch]) -> Iterator[_Entry]:
        """Yield the suffix at each anchor. Long texts are scanned in chunks, with each window in exactly one chunk."""
        selector = AnchorSelector(self.window, self.seed_length, self.frequent_seeds)
        for batch in batches:
            for owner, text_hash, offset, text in zip(
                *[column.to_pylist() for column in batch.columns]
            ):
                for chunk_start in range(0, len(text) - self.window + 1, SCAN_BYTES):
                    chunk = text[
                        chunk_start : chunk_start + SCAN_BYTES + self.window - 1
                    ]
                    for start, anchor, end in zip(
                        *[positions.tolist() for positions in selector.of(chunk)]
                    ):
                        yield chunk[anchor:end], chunk[start:anchor], [
                            owner,
                            text_hash,
                            offset + chunk_start + anchor,
                            False,
                        ]

    def _runs_of(
        self, entries: Iterator[_Entry], stage: ShuffleStage, sender: int
    ) -> Iterator[list]:
        """Deduplicate entries, recording duplicates as repeated spans, and flush encoded runs when the buffer fills."""
        first_seen = {}
        duplicate_spans = defaultdict(list)
        num_spans = 0
        for suffix, left_context, metadata in entries:
            first_metadata = first_seen.setdefault((suffix, left_context), metadata)
            if first_metadata is not metadata:
                first_metadata[3], start, end = (
                    True,
                    metadata[2] - len(left_context),
                    metadata[2] + len(suffix),
                )
                spans = duplicate_spans[suffix[: self.seed_length]]
                if (
                    spans
                    and (last := spans[-1])[:2] == metadata[:2]
                    and last[2] <= start <= last[3] <= end
                ):
                    last[3] = end
                else:
                    spans.append([*metadata[:2], start, end])
                    num_spans += 1
            if len(first_seen) + num_spans >= SUFFIXES_PER_RUN:
                yield from to_column_batches(
                    self._coded(first_seen, duplicate_spans, stage, sender)
                )
                first_seen = {}
                duplicate_spans = defaultdict(list)
                num_spans = 0
        yield from to_column_batches(
            self._coded(first_seen, duplicate_spans, stage, sender)
        )

    def _coded(
        self, first_seen: dict, duplicate_spans: dict, stage: ShuffleStage, sender: int
    ) -> Iterator[tuple]:
        """Partition the buffered entries and duplicate spans by seed, and encode them as rows.

        Duplicates go to the same receiver as their first occurrence: a task retry may pick a different first
        occurrence, and each receiver needs all of them.
        """
        entries = defaultdict(list)
        repeats = defaultdict(list)
        for (suffix, left_context), metadata in first_seen.items():
            entries[
                zlib.crc32(suffix[: self.seed_length]) % stage.buckets // stage.width
            ].append((suffix, left_context, metadata))
        for seed, spans in duplicate_spans.items():
            repeats[zlib.crc32(seed) % stage.buckets // stage.width] += spans
        for range_index, run in entries.items():
            suffixes, left_contexts, metadata_rows = zip(
                *sorted(run, key=itemgetter(0))
            )
            lcps, tail_lengths, tails = front_encode(suffixes)
            numbers = pack_integers(
                lcps, tail_lengths, list(map(len, left_contexts)), *zip(*metadata_rows)
            )
            yield stage.receiver(range_index, sender), numbers, pack_bytes(
                tails
            ), pack_bytes(b"".join(left_contexts))
        for range_index, spans in repeats.items():
            yield stage.receiver(range_index, sender), pack_integers(
                *zip(*spans)
            ), None, None

    def _matches(self, runs: list[_Run]) -> Iterator[tuple]:
        for group, is_complete in self._groups(runs):
            _extend_matches(group, self.window)
            yield from (suffix.repeated_stretch() for suffix in group if suffix.ahead)
            if not is_complete:
                yield from (suffix.whole_stretch() for suffix in group)

    def _groups(self, runs: list[_Run]) -> Iterator[tuple[list[_Suffix], bool]]:
        """Group suffixes by seed, skipping those with a unique seed and no duplicates.

        Yields (group, is_complete). An incomplete group needs another pass with a longer seed.
        """
        group, is_complete, previous = [], True, None
        for current in merge_runs([run.decoded for run in runs]):
            lcp, text, run_id, index = current
            if lcp < self.seed_length:
                if group:
                    yield group, is_complete
                    group, is_complete = [], True
                if runs[run_id].has_copies[index]:
                    group.append(_Suffix.of(lcp, runs[run_id].entry(text, index)))
            else:
                if not group:
                    group.append(
                        _Suffix.of(0, runs[previous[2]].entry(previous[1], previous[3]))
                    )
                elif len(group) == self.max_group:
                    is_complete = self.seed_length == self.window
                    yield group, is_complete
                    group = group[-1:] if is_complete else []
                group.append(_Suffix.of(lcp, runs[run_id].entry(text, index)))
            previous = current
        if group:
            yield group, is_complete


def _group_runs_by_receiver(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, list[_Run], list[bytes]]]:
    """Yield each receiver with its runs and packed lists of known repeats. Rows must be sorted by receiver."""
    for receiver, rows in groupby(
        (row for batch in batches for row in batch.to_pylist()), itemgetter("receiver")
    ):
        runs, repeats = [], []
        for row in rows:
            if row["tails"] is None:
                repeats.append(row["numbers"])
            else:
                runs.append(_Run(row["numbers"], row["tails"], row["befores"]))
        yield receiver, runs, repeats


class _Run:
    """A run read from the shuffle. Entries are built on demand, since most suffixes only need their text decoded."""

    def __init__(self, numbers: bytes, tails: bytes, left_contexts: bytes) -> None:
        columns = unpack_integers(numbers, 7)
        self.decoded = front_decode(columns[0], columns[1], unpack_bytes(tails))
        self.has_copies = columns[6].tolist()
        self._befores = unpack_bytes(left_contexts)
        self._fields = np.stack([columns[2].cumsum(), *columns[2:]], axis=1)

    def entry(self, text: bytes, index: int) -> _Entry:
        end, length, *metadata = self._fields[index].tolist()
        return text, self._befores[end - length : end], metadata


@dataclass(slots=True)
class _Suffix:
    """A suffix with its reversed left context (``backwards``) and match lengths (``behind`` and ``ahead``)."""

    shared: int
    text: bytes
    backwards: bytes
    owner: int
    text_hash: int
    position: int
    behind: int
    ahead: int

    @classmethod
    def of(cls, lcp: int, entry: _Entry) -> _Suffix:
        text, left_context, (*location, has_duplicates) = entry
        return cls(
            lcp,
            text,
            left_context[::-1],
            *location,
            has_duplicates * len(left_context),
            has_duplicates * len(text),
        )

    def repeated_stretch(self) -> tuple:
        return (
            self.owner,
            self.text_hash,
            self.position - self.behind,
            self.position + self.ahead,
            None,
        )

    def whole_stretch(self) -> tuple:
        start = self.position - len(self.backwards)
        end = self.position + len(self.text)
        return self.owner, self.text_hash, start, end, self.backwards[::-1] + self.text


def _extend_matches(group: list[_Suffix], window: int) -> None:
    """Update each sorted suffix in place with the extent of its matches of at least ``window`` bytes.

    Adjacent intervals are merged in decreasing order of common prefix length, smaller into larger, and kept sorted by
    reversed left context. A suffix's best match at that prefix length is then an immediate neighbour, so no other
    pairs are compared.
    """
    open_intervals: list[tuple[int, list]] = []
    for index, suffix in enumerate(group):
        members = [(suffix.backwards, index)]
        next_lcp = group[index + 1].shared if index + 1 < len(group) else 0
        while open_intervals and open_intervals[-1][0] >= next_lcp:
            right_length, other_members = open_intervals.pop()
            if len(other_members) > len(members):
                members, other_members = other_members, members
            for member in other_members:
                insert_index = bisect_left(members, member)
                for neighbour in members[max(insert_index - 1, 0) : insert_index + 1]:
                    left_length = common_prefix_length(member[0], neighbour[0])
                    if left_length + right_length >= window:
                        for matched in group[member[1]], group[neighbour[1]]:
                            matched.behind, matched.ahead = max(
                                matched.behind, left_length
                            ), max(matched.ahead, right_length)
                members.insert(insert_index, member)
        open_intervals.append((next_lcp, members))
