"""Exact substring deduplication, using a sparse suffix array built by distributed merge sort.

1. Each task extracts the suffixes at the anchors of its texts (see ``anchors``). A suffix is truncated after the last
   window its anchor covers and carries left context back to the start of the first. The task deduplicates these
   entries, sorts them and front-codes the runs.
2. The runs are shuffled by a hash of each suffix's seed, so suffixes that could match go to the same task. A large
   corpus uses several shuffle stages, with a merge at each one (see ``exchange``).
3. That task merges its runs with a loser tree, which also yields the longest common prefix (LCP) of adjacent suffixes.
   Two suffixes are part of a repeat if their LCP and common left context add up to the minimum length.

To limit skew, frequent seeds are avoided as anchors and duplicates are collapsed before the shuffle. If a seed still
has more suffixes than a task may hold, they are sorted again with a longer seed, which splits the group. Once the seed
reaches the window length, suffixes with the same seed are equal and do not need to be buffered.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    desc,
    explode,
    length,
    lit,
    struct,
    substring,
    xxhash64,
)

from tallyhouse.llm.anchors import compute_seed_hashes
from tallyhouse.llm.corpus import document_id, split_by_ids, text_bytes, compute_total
from tallyhouse.llm.exchange import repartition_evenly, plan_shuffle_stages
from tallyhouse.llm.suffix_sort import RUNS_SCHEMA, SPANS_SCHEMA, SuffixSort
from tallyhouse.llm.tasks import (
    map_batches,
    map_column,
    compute_num_partitions,
    releasing_shuffles,
)
from tallyhouse.operators.joins import lookup, union_all
from tallyhouse.plans.lineage import materialize_with_metrics

MIN_REPEAT_BYTES = 200
FIRST_SEED_BYTES = 24
MAX_GROUP_SIZE = 50_000
TEXT_BYTES_PER_MERGE = 16 * 2**20
# Frequent-seed sampling: the sample size, the minimum document frequency, and the maximum number of seeds to collect.
SAMPLE_BYTES = 2 * 2**20
FREQUENT_SEED_DOC_THRESHOLD = 4
MAX_FREQUENT_SEEDS = 2**16

_SPANS_TYPE = "array<struct<start: long, end: long>>"


def remove_repeats(
    documents: DataFrame,
    min_length: int = MIN_REPEAT_BYTES,
    max_group: int = MAX_GROUP_SIZE,
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_length`` bytes that also occurs elsewhere in the corpus.

    Returns, for each row, ``doc_id``, ``n_bytes``, the maximal removed ``spans`` (byte offsets, end exclusive) and
    the ``kept`` bytes. All occurrences are removed, including overlapping ones in the same text. Matches never cross
    document boundaries. A null text is treated as empty and has no spans. Duplicate rows count as repeats of each
    other, null or duplicate ids are passed through, other columns are ignored, and empty input returns an empty result.
    """
    deduplicated = _remove_repeats_from_rows(
        documents.select(document_id(), "text"),
        col("doc_id"),
        min_length,
        max_group,
        False,
    )
    return deduplicated.select(col("row").alias("doc_id"), "n_bytes", "spans", "kept")


def strip_repeats(
    documents: DataFrame, min_length: int = MIN_REPEAT_BYTES
) -> DataFrame:
    """Remove repeated passages from ``text`` as in ``remove_repeats``, preserving all other columns.

    Spans are extended to UTF-8 character boundaries. A document whose text is entirely removed is dropped, and one
    without repeats is unchanged, even if its text is empty or null.
    """
    row_without_text = struct("*").withField("text", substring("text", 1, 0))
    deduplicated = _remove_repeats_from_rows(
        documents, row_without_text, min_length, MAX_GROUP_SIZE, True
    )
    deduplicated = deduplicated.filter((col("n_bytes") == 0) | (length("kept") > 0))
    text = concat("row.text", col("kept").cast("string"))
    return deduplicated.select(col("row").withField("text", text).alias("row")).select(
        "row.*"
    )


def _text_key_columns() -> list[Column]:
    """Return the two long columns of a text's join key. Rows with the same key have the same text and repeats."""
    return [
        coalesce(document_id(), lit(0)).alias("owner"),
        xxhash64(text_bytes()).alias("text_hash"),
    ]


def _remove_repeats_from_rows(
    documents: DataFrame,
    row: Column,
    min_length: int,
    max_group: int,
    whole_characters: bool,
) -> DataFrame:
    """Return each ``row`` with its removed spans and remaining bytes. Only candidate texts are shuffled for the join."""
    spans = _find_repeated_spans(documents, min_length, max_group)
    spans_by_text = spans.groupBy("owner", "text_hash").agg(
        collect_set(struct("start", "end")).alias("found")
    )
    texts = documents.select(
        *_text_key_columns(), row.alias("row"), text_bytes().alias("data")
    )
    candidates, unaffected = split_by_ids(texts, spans, "owner")
    marked = lookup(candidates, spans_by_text, ["owner", "text_hash"]).select(
        "row", struct("data", "found").alias("marked")
    )
    deduplicated = map_column(
        marked,
        "marked",
        partial(_remove_spans, whole_characters),
        f"n_bytes long, spans {_SPANS_TYPE}, kept binary",
    )
    return deduplicated.union(
        unaffected.select(
            "row", length("data").cast("long"), array().cast(_SPANS_TYPE), "data"
        )
    )


def _remove_spans(whole_characters: bool, marked: pa.StructArray) -> list[list]:
    results = []
    for data, raw_spans in zip(
        marked.field("data").to_pylist(), marked.field("found").to_pylist()
    ):
        spans = []
        for start, end in sorted(
            (span["start"], span["end"]) for span in raw_spans or ()
        ):
            while whole_characters and start and data[start] & 0xC0 == 0x80:
                start -= 1
            while whole_characters and end < len(data) and data[end] & 0xC0 == 0x80:
                end += 1
            if spans and start <= spans[-1][1]:
                spans[-1] = spans[-1][0], max(end, spans[-1][1])
            else:
                spans.append((start, end))
        boundaries = [0, *(offset for span in spans for offset in span), len(data)]
        results.append(
            (
                len(data),
                spans,
                b"".join(
                    data[start:end]
                    for start, end in zip(boundaries[::2], boundaries[1::2])
                ),
            )
        )
    return [list(column) for column in zip(*results)]


def _find_repeated_spans(
    documents: DataFrame, window: int, max_group: int
) -> DataFrame:
    """Find the possibly overlapping spans that together cover exactly the repeated windows."""
    if window < 1 or max_group < 2:
        raise ValueError("min_length must be at least 1 and max_group at least 2")
    segments = documents.select(
        *_text_key_columns(),
        lit(0).cast("long").alias("start"),
        text_bytes().alias("data"),
    )
    pending_bytes = compute_total(segments, length("data"))
    seed_length = min(FIRST_SEED_BYTES, (window + 1) // 2)
    span_dfs = []
    while pending_bytes or not span_dfs:
        sorter = SuffixSort(
            window,
            seed_length,
            _find_frequent_seeds(segments, pending_bytes, seed_length),
            max_group,
        )
        merged = _merge_sorted(
            segments,
            sorter,
            compute_num_partitions(
                documents.sparkSession, pending_bytes, TEXT_BYTES_PER_MERGE
            ),
        )
        with releasing_shuffles(documents.sparkSession):
            merged, metrics = materialize_with_metrics(
                merged, size=F.sum(length("data"))
            )
        span_dfs.append(merged.filter(col("data").isNull()))
        segments = merged.filter(col("data").isNotNull()).drop("end")
        pending_bytes = metrics["size"]
        seed_length = min(2 * seed_length, window)
    return union_all(span_dfs)


def _merge_sorted(
    segments: DataFrame, sorter: SuffixSort, num_buckets: int
) -> DataFrame:
    df, stage_func = segments, sorter.form_runs
    for stage in plan_shuffle_stages(num_buckets):
        runs = map_batches(df, partial(stage_func, stage), RUNS_SCHEMA)
        df = repartition_evenly(runs, "receiver", num_buckets).sortWithinPartitions(
            "receiver"
        )
        stage_func = sorter.pass_on
    return map_batches(df, sorter.find_repeats, SPANS_SCHEMA)


def _find_frequent_seeds(
    segments: DataFrame, total_bytes: int, seed_length: int
) -> np.ndarray:
    def extract_distinct_seeds(texts: pa.Array) -> list[list]:
        return [
            [
                np.unique_counts(compute_seed_hashes(data, seed_length))[0].astype(
                    np.int64
                )
                for data in texts.to_pylist()
            ]
        ]

    eligible = segments.select("data").filter(length("data") <= SAMPLE_BYTES)
    sample = eligible.sample(min(1.0, SAMPLE_BYTES / max(total_bytes, 1)), seed=0)
    seeds = map_column(
        sample, "data", extract_distinct_seeds, "seeds array<long>"
    ).select(explode("seeds").alias("seed"))
    frequent_seeds = (
        seeds.groupBy("seed")
        .count()
        .filter(col("count") >= FREQUENT_SEED_DOC_THRESHOLD)
    )
    top_seeds = (
        frequent_seeds.orderBy(desc("count"), "seed")
        .limit(MAX_FREQUENT_SEEDS)
        .agg(collect_list("seed"))
    )
    return np.array(top_seeds.first()[0], np.uint32)
