"""Bin packing of documents into training sequences using best-two-fit (Friesen and Langston, 1991).

Pieces of equal length are interchangeable, so packing is planned on the length histogram, which has at most
``capacity`` entries regardless of corpus size. The plan is identical to packing the whole corpus piece by piece. Each
piece is then assigned a slot based on its rank among pieces of the same length.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tallyhouse.llm.corpus import document_id, text_bytes
from tallyhouse.llm.tasks import to_column_batches, map_batches
from tallyhouse.llm.tokenizing import tokenizer_of
from tallyhouse.plans.lineage import materialize

SEQUENCE_TOKENS = 2048
END_TOKEN_ID = 0
# Pieces of one length are ranked in at least MIN_SHARDS shards, each holding up to roughly PIECES_PER_SHARD pieces.
MIN_SHARDS = 64
PIECES_PER_SHARD = 1_000_000


def tokenize_and_split(
    documents: DataFrame,
    tokenizer_path: str,
    capacity: int = SEQUENCE_TOKENS,
    end_token_id: int = END_TOKEN_ID,
) -> DataFrame:
    """Tokenize each row, append ``end_token_id``, and split into pieces of ``capacity`` tokens plus a remainder.

    Returns ``doc_id``, ``piece`` (0-based), ``start``, ``length`` and ``ids`` as little-endian 32-bit integers. Null or
    blank text yields one piece containing only the end token. Null ids, duplicate ids and duplicate rows are preserved,
    other columns are ignored, and empty input produces an empty result. The tokenizer file is read on the driver.
    """
    tokenizer_broadcast = documents.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            rows = []
            for doc_id, token_ids in zip(
                batch["doc_id"].to_pylist(),
                tokenizer_of(tokenizer_broadcast.value).encode(batch["data"]),
            ):
                token_bytes = (
                    token_ids.values.to_numpy().tobytes()
                    + end_token_id.to_bytes(4, "little")
                )
                for piece_index, start in enumerate(
                    range(0, len(token_bytes) // 4, capacity)
                ):
                    piece_bytes = token_bytes[4 * start : 4 * (start + capacity)]
                    rows.append(
                        (doc_id, piece_index, start, len(piece_bytes) // 4, piece_bytes)
                    )
            yield from to_column_batches(rows)

    texts = documents.select(document_id(), text_bytes().alias("data"))
    return map_batches(
        texts,
        tokenize_batches,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Assign each row a ``sequence_id`` and a contiguous ``offset`` based on its ``length``, preserving other columns.

    Rows of equal length, including duplicates, each get their own slot. Raises ``ValueError`` if a length is null,
    below 1 or above ``capacity``. Empty input produces an empty result.
    """
    row_struct = struct("*").dropFields("sequence_id", "offset")
    rows = materialize(
        pieces.select(
            col("length").cast("long").alias("length"), row_struct.alias("row")
        )
    )
    valid_length = when(col("length").between(1, capacity), col("length"))
    length_counts = dict(rows.groupBy(valid_length).count().collect())
    if None in length_counts:
        raise ValueError(
            f"{length_counts[None]} pieces have no length from 1 to {capacity}"
        )
    slots = pieces.sparkSession.createDataFrame(
        _build_slot_table(length_counts, capacity)
    )
    relative_rank = col("rank") - col("first_rank")
    joined_df = _with_rank_within_length(
        rows, max(length_counts.values(), default=0)
    ).join(broadcast(slots), "length")
    return joined_df.filter(
        (relative_rank >= 0) & (relative_rank < col("ranks"))
    ).select(
        "row.*",
        (
            col("first_sequence") + call_function("div", relative_rank, col("each"))
        ).alias("sequence_id"),
        (col("first_offset") + relative_rank % col("each") * col("length")).alias(
            "offset"
        ),
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Aggregate packed pieces into one row per ``sequence_id``, with its ``ids``, ``doc_ids`` and ``offsets``."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    return (
        packed_df.groupBy("sequence_id")
        .agg(sorted_pieces.alias("parts"))
        .select(
            "sequence_id",
            aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
        )
    )


def best_two_fit(
    length_counts: Mapping[int, int], capacity: int
) -> Iterator[tuple[dict[int, int], int]]:
    """Yield each packing pattern (piece count by length) and the number of consecutive bins that use it.

    A bin is filled greedily with the longest piece that fits. Its smallest piece, unless it is the only one, is then
    swapped for the best-fitting pair of unpacked pieces if that leaves less free space. A pattern repeats until it has
    at least halved the remaining count of some length, so there are at most 64 patterns per length.
    """
    remaining = np.zeros(capacity + 1, np.int64)
    remaining[list(length_counts)] = list(length_counts.values())
    while remaining.any():
        pattern = np.zeros_like(remaining)
        available = remaining.copy()
        free_space = capacity
        while (
            candidate_lengths := np.flatnonzero((remaining > pattern)[: free_space + 1])
        ).size:
            smallest = candidate_lengths[-1]
            pattern[smallest] = min(remaining[smallest], free_space // smallest)
            free_space -= pattern[smallest] * smallest
        if (
            free_space
            and pattern.sum() > 1
            and sum(
                pair := _find_best_fit_pair(remaining - pattern, free_space + smallest)
            )
            > smallest
        ):
            pattern[smallest] -= 1
            np.add.at(pattern, pair, 1)
            # The next bin repeats this pattern only if the swapped-out piece is still available, so reserve it.
            available[smallest] -= 1
        lengths = np.flatnonzero(pattern)[::-1]
        num_bins = int((available[lengths] // pattern[lengths]).min())
        remaining -= num_bins * pattern
        yield dict(zip(lengths.tolist(), pattern[lengths].tolist())), num_bins


def _find_best_fit_pair(remaining: np.ndarray, free_space: int) -> list[int]:
    """Return the two lengths that best fill ``free_space``; ties go to the most even pair to conserve short pieces."""
    lengths = np.flatnonzero(remaining[:free_space])
    shorter = lengths[lengths <= free_space // 2][::-1]
    longer = lengths[lengths.searchsorted(free_space - shorter, side="right") - 1]
    pair_sums = np.where(
        (longer > shorter) | (remaining[shorter] > 1), shorter + longer, 0
    )
    return (
        [shorter[pair_sums.argmax()], longer[pair_sums.argmax()]]
        if pair_sums.any()
        else []
    )


def _build_slot_table(length_counts: Mapping[int, int], capacity: int) -> pa.Table:
    """Build one row per pattern and length, with its rank range, pieces per sequence, and first sequence and offset."""
    slots, next_rank, sequence_id = [], Counter(), 0
    for pattern, num_bins in best_two_fit(length_counts, capacity):
        offset = 0
        for length, pieces_per_bin in pattern.items():
            slots.append(
                (
                    length,
                    next_rank[length],
                    pieces_per_bin * num_bins,
                    pieces_per_bin,
                    sequence_id,
                    offset,
                )
            )
            next_rank[length] += pieces_per_bin * num_bins
            offset += pieces_per_bin * length
        sequence_id += num_bins
    column_names = [
        "length",
        "first_rank",
        "ranks",
        "each",
        "first_sequence",
        "first_offset",
    ]
    return pa.table(
        list(np.array(slots, np.int64).reshape(-1, len(column_names)).T), column_names
    )


def _with_rank_within_length(rows: DataFrame, max_count: int) -> DataFrame:
    """Add a 0-based ``rank`` within each length, sharded to avoid sending all rows of one length to a single task."""
    num_shards = max(MIN_SHARDS, max_count // PIECES_PER_SHARD)
    rows = rows.withColumn("order", xxhash64("row")).withColumn(
        "share", pmod("order", lit(num_shards))
    )
    preceding_count = F.sum("count").over(
        Window.partitionBy("length").orderBy("share")
    ) - col("count")
    shard_offsets = (
        rows.groupBy("length", "share")
        .count()
        .select("length", "share", preceding_count.alias("before"))
    )
    rank_in_shard = (
        row_number().over(Window.partitionBy("length", "share").orderBy("order")) - 1
    )
    return rows.join(shard_offsets, ["length", "share"]).withColumn(
        "rank", col("before") + rank_in_shard
    )
