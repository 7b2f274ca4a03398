"""Document scoring with a stupid-backoff n-gram model (Brants et al., 2007), as a join and two aggregations.

    ngrams  = the documents exploded into n-grams of every order, partitioned by hash
    counts  = ngrams grouped by n-gram
    matches = ngrams joined to counts, partition by partition
    scores  = the log score of each word's longest match, summed per document

The rows of these relations are packed in blocks (see ``ngram_tables``). Every sender pre-aggregates its counts, so even
the most frequent n-gram reaches its partition only a few hundred times. N-grams are compared by hash, using the
partition bits plus 48 more, up to 64 bits in total.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import exp, length, lit, pmod, try_divide

from tallyhouse.llm.blocks import pack_bytes, unpack_bytes
from tallyhouse.llm.corpus import document_id, text_bytes, compute_total
from tallyhouse.llm.exchange import (
    ShuffleStage,
    repartition_evenly,
    plan_shuffle_stages,
)
from tallyhouse.llm.ngram_tables import (
    BLOCKS_SCHEMA,
    NgramKeys,
    sum_counts_by_key,
    join_block_totals,
    collect_totals,
)
from tallyhouse.llm.tasks import map_column, compute_num_partitions
from tallyhouse.llm.words import split_words

ORDER = 3
BACKOFF = 0.4
CHUNK_BYTES = 8 * 2**20
ROW_OVERHEAD_BYTES = 32
KEY_BITS_IN_PARTITION = 48


@dataclass(frozen=True)
class NgramModel:
    """The count table of a corpus, with one block per hash partition. It can be written and read like any table."""

    counts: DataFrame
    keys: NgramKeys


def count_ngrams(corpus: DataFrame, order: int = ORDER) -> NgramModel:
    """Count every n-gram of up to ``order`` words. Words are split on ASCII whitespace, with A-Z lowercased."""
    chunks = _Chunks.of(corpus)
    keys = chunks.keys(order)
    return NgramModel(_build_count_table(_explode_ngrams(chunks, keys)[-1], keys), keys)


def score_documents(
    documents: DataFrame, model: NgramModel, backoff: float = BACKOFF
) -> DataFrame:
    """Score each row with a model built from another corpus.

    A word's score is the count of its longest known n-gram divided by the count of that n-gram's context, multiplied
    by ``backoff`` for each longer, unknown n-gram. An unknown word backs off once more, to 1 / (corpus word count + 1).
    Returns ``doc_id``, ``n_words``, ``n_backoffs``, ``log_score`` (the sum of natural logarithms) and ``perplexity``.
    Null or blank text has no words, score 0 and null perplexity. Null and duplicate ids are preserved, other columns
    are ignored, and empty input produces an empty result.
    """
    chunks = _Chunks.of(documents)
    target_keys = replace(
        model.keys, partition_bits=chunks.keys(model.keys.order).partition_bits
    )
    if target_keys.partitions > model.keys.partitions:
        model = NgramModel(_build_count_table(model.counts, target_keys), target_keys)
    return _compute_scores(
        chunks,
        _matches(_explode_ngrams(chunks, model.keys), model),
        model.keys,
        backoff,
        leave_out=False,
    )


def score_leave_one_out(
    documents: DataFrame, order: int = ORDER, backoff: float = BACKOFF
) -> DataFrame:
    """Score each row as in ``score_documents``, using the counts from all other rows of the same table.

    If its own counts were included, a document would match all of its n-grams and never back off. Duplicates count as
    separate rows, so they contribute to each other's scores.
    """
    chunks = _Chunks.of(documents)
    keys = chunks.keys(order)
    ngrams_by_stage = _explode_ngrams(chunks, keys)
    # An n-gram with count 1 appears in no other document, so pruning it does not affect the scores.
    model = NgramModel(_build_count_table(ngrams_by_stage[-1], keys, min_count=2), keys)
    return _compute_scores(
        chunks, _matches(ngrams_by_stage, model), keys, backoff, leave_out=True
    )


@dataclass(frozen=True)
class _Chunks:
    """Compressed texts, hash-partitioned into ``count`` chunks so that a retried task reads the same chunk.

    The shuffle output is read twice: to explode the n-grams, and to join their counts back to the documents.
    """

    rows: DataFrame
    count: int

    @classmethod
    def of(cls, documents: DataFrame) -> _Chunks:
        texts = documents.select(document_id(), text_bytes().alias("data"))
        num_chunks = compute_num_partitions(
            documents.sparkSession,
            compute_total(texts, length("data") + ROW_OVERHEAD_BYTES),
            CHUNK_BYTES,
        )
        chunked_df = texts.withColumn(
            "chunk", pmod(F.hash("doc_id", "data"), lit(num_chunks))
        )
        packed_df = map_column(
            chunked_df,
            "data",
            lambda data: [list(map(pack_bytes, data.to_pylist()))],
            "packed binary",
        )
        return cls(repartition_evenly(packed_df, "chunk", num_chunks), num_chunks)

    def keys(self, order: int) -> NgramKeys:
        """Return a key layout sized so that each partition holds about as many n-grams as one chunk at order 3."""
        if order < 1:
            raise ValueError("order must be at least 1")
        partition_bits = max(1, (self.count * order // 3 - 1).bit_length())
        return NgramKeys(
            order, min(64, partition_bits + KEY_BITS_IN_PARTITION), partition_bits
        )


def _explode_ngrams(chunks: _Chunks, keys: NgramKeys) -> list[DataFrame]:
    """Explode chunks into n-grams and return each shuffle stage's output; the last is fully hash-partitioned."""
    first_stage, *later_stages = plan_shuffle_stages(keys.partitions)

    def explode_chunk(chunk: pa.Table) -> pa.Table:
        return keys.in_blocks(
            *keys.count(*_hash_chunk_words(chunk)),
            first_stage,
            chunk["chunk"][0].as_py(),
        )

    ngrams_by_stage = [
        repartition_evenly(
            chunks.rows.groupBy("chunk").applyInArrow(explode_chunk, BLOCKS_SCHEMA),
            "receiver",
            keys.partitions,
        )
    ]
    for stage in later_stages:
        ngrams_by_stage.append(
            repartition_evenly(
                _regroup_ngrams(ngrams_by_stage[-1], keys, stage),
                "receiver",
                keys.partitions,
            )
        )
    return ngrams_by_stage


def _build_count_table(
    ngrams: DataFrame, keys: NgramKeys, min_count: int = 1
) -> DataFrame:
    return _regroup_ngrams(
        ngrams, keys, ShuffleStage(keys.partitions, width=1), min_count
    )


def _regroup_ngrams(
    ngrams: DataFrame, keys: NgramKeys, stage: ShuffleStage, min_count: int = 1
) -> DataFrame:
    """Aggregate each receiver's n-gram counts and repack them into blocks for the next shuffle stage."""

    def merge_blocks(blocks: pa.Table) -> pa.Table:
        distinct_keys, totals = sum_counts_by_key(blocks)
        meets_min_count = totals >= min_count
        return keys.in_blocks(
            distinct_keys[meets_min_count],
            totals[meets_min_count],
            stage,
            blocks["receiver"][0].as_py(),
        )

    return ngrams.groupBy("receiver").applyInArrow(merge_blocks, BLOCKS_SCHEMA)


def _matches(ngrams_by_stage: list[DataFrame], model: NgramModel) -> DataFrame:
    """Join n-grams to the count table per partition, then propagate the totals back through the shuffle stages."""
    *intermediate_dfs, partitioned_df = ngrams_by_stage
    grouped_counts = repartition_evenly(
        model.counts, "receiver", model.keys.partitions
    ).groupBy("receiver")
    cogrouped = partitioned_df.groupBy("receiver").cogroup(grouped_counts)
    matches = cogrouped.applyInArrow(
        lambda blocks, count_blocks: join_block_totals(
            blocks, *sum_counts_by_key(count_blocks)
        ),
        BLOCKS_SCHEMA,
    )
    for stage_df in reversed(intermediate_dfs):
        cogrouped = stage_df.groupBy("receiver").cogroup(
            repartition_evenly(matches, "sender", model.keys.partitions).groupBy(
                "sender"
            )
        )
        matches = cogrouped.applyInArrow(
            lambda blocks, match_blocks: join_block_totals(
                blocks, sum_counts_by_key(blocks)[0], collect_totals(match_blocks)
            ),
            BLOCKS_SCHEMA,
        )
    return matches


def _compute_scores(
    chunks: _Chunks,
    matches: DataFrame,
    keys: NgramKeys,
    backoff: float,
    leave_out: bool,
) -> DataFrame:
    cogrouped = chunks.rows.groupBy("chunk").cogroup(
        repartition_evenly(matches, "sender", chunks.count).groupBy("sender")
    )
    scores = cogrouped.applyInArrow(
        lambda chunk, match_blocks: _sum_per_document(
            chunk, collect_totals(match_blocks), keys, backoff, leave_out
        ),
        "doc_id long, n_words long, n_backoffs long, log_score double",
    )
    return scores.withColumn("perplexity", exp(-try_divide("log_score", "n_words")))


def _hash_chunk_words(chunk: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all words in a chunk and the word count of each document."""
    words = split_words(
        pa.array(map(unpack_bytes, chunk["packed"].to_pylist()), pa.binary()),
        lower=True,
    )
    return (
        np.fromiter(map(xxhash.xxh64_intdigest, words.vocabulary), np.uint64)[
            words.indices
        ],
        words.lengths,
    )


def _sum_per_document(
    chunk: pa.Table,
    totals: np.ndarray,
    keys: NgramKeys,
    backoff: float,
    leave_out: bool,
) -> pa.Table:
    word_hashes, doc_lengths = _hash_chunk_words(chunk)
    doc_indices = np.repeat(np.arange(len(doc_lengths)), doc_lengths)
    distinct_keys = keys.count(word_hashes, doc_lengths)[0]
    backoff_counts = np.zeros(len(word_hashes))
    for n, (positions, ngrams) in enumerate(keys.explode(word_hashes, doc_lengths)):
        sort_order = ngrams.argsort(kind="stable")
        positions = positions[sort_order]
        ngrams = ngrams[sort_order]
        counts = np.zeros(len(word_hashes))
        in_doc_counts = _run_lengths(ngrams, doc_indices[positions]) if leave_out else 0
        counts[positions] = np.maximum(
            totals[distinct_keys.searchsorted(ngrams)] - in_doc_counts, 0
        )
        if n == 0:
            ratios, context_counts = 1 / (counts + 1), counts
        else:
            np.divide(
                counts, np.maximum(context_counts, counts), out=ratios, where=counts > 0
            )
            backoff_counts[positions] += counts[positions] == 0
            context_counts = np.roll(counts, 1)
    log_scores = np.log(ratios) + backoff_counts * np.log(backoff)
    return pa.table(
        {
            "doc_id": chunk["doc_id"],
            "n_words": doc_lengths,
            "n_backoffs": np.bincount(
                doc_indices, backoff_counts, len(doc_lengths)
            ).astype(np.int64),
            "log_score": np.bincount(doc_indices, log_scores, len(doc_lengths)).astype(
                np.float64
            ),
        }
    )


def _run_lengths(ngrams: np.ndarray, doc_indices: np.ndarray) -> np.ndarray:
    """Return each occurrence's n-gram count within its document. Input must be sorted by n-gram and document."""
    run_ids = (
        (np.diff(ngrams, prepend=0) != 0) | (np.diff(doc_indices, prepend=0) != 0)
    ).cumsum()
    return np.bincount(run_ids)[run_ids]
