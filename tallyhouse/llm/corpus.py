"""Shared helpers for the corpus schema: ``doc_id`` and ``text``, both nullable and not necessarily unique."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    bit_get,
    bitmap_construct_agg,
    broadcast,
    coalesce,
    col,
    conv,
    count_if,
    floor,
    lit,
    pmod,
    shiftright,
    struct,
    substring,
    xxhash64,
)

from tallyhouse.operators.joins import lookup
from tallyhouse.plans.lineage import materialize_result

# The bitmap is sized per distinct id and capped at 128 MB to limit the broadcast size. Each bitmap row holds 4 KB.
BITS_PER_ID = 32
MAX_BITMAP_BITS = 2**30
_BLOCK_BITS = 2**15


def text_or_empty() -> Column:
    """Return ``text``, replacing null with an empty string."""
    return coalesce(col("text"), lit(""))


def text_bytes() -> Column:
    """Return ``text`` as UTF-8 bytes."""
    return text_or_empty().cast("binary")


def document_id() -> Column:
    """Return ``doc_id`` cast to long."""
    return col("doc_id").cast("long").alias("doc_id")


def row_key() -> Column:
    """Build a compact, non-null key that distinguishes rows with the same id by text hash. Sorts by id, nulls last."""
    fields = col("doc_id").isNull(), document_id(), xxhash64(text_or_empty())
    # Match the type the key has when read from a file, so joins need no cast and their partitioning can be reused.
    return (
        struct(*fields)
        .cast("struct<lacks_id: boolean, doc_id: long, text_hash: long>")
        .alias("row_key")
    )


def filter_kept_documents(
    documents: DataFrame, compute_flags: Callable[[], DataFrame]
) -> DataFrame:
    """Return one full row per ``row_key`` flagged as ``kept``. ``compute_flags`` must return one row per document.

    Only candidates for removal are shuffled. Any files written while computing the flags are cleaned up.
    """

    def find_removal_keys() -> DataFrame:
        return (
            compute_flags()
            .groupBy("row_key")
            .agg(count_if("kept").alias("kept"))
            .filter(col("kept") != 1)
        )

    removal_keys = materialize_result(documents.sparkSession, find_removal_keys)
    candidates, unaffected = split_by_ids(
        documents, removal_keys.select("row_key.doc_id")
    )
    keyed = candidates.select(row_key(), struct("*").alias("row"))
    retained = keyed.join(removal_keys.filter(col("kept") == 0), "row_key", "left_anti")
    return retained.dropDuplicates(["row_key"]).select("row.*").union(unaffected)


def split_by_ids(
    rows: DataFrame, ids: DataFrame, column: str = "doc_id"
) -> tuple[DataFrame, DataFrame]:
    """Split rows into possible matches and definite non-matches against ``ids``. Null is treated as a regular id.

    A bitmap with one bit set per id (a single-hash Bloom filter) is applied during the scan, so only possible matches
    need to be shuffled for an exact join. The false positive rate is 3%, rising once the bitmap reaches its size cap.
    """
    id_hash = xxhash64(col(column).cast("long"))
    num_bits = min(
        BITS_PER_ID * ids.agg(approx_count_distinct(id_hash)).first()[0] + 1,
        MAX_BITMAP_BITS,
    )
    bit_index = pmod(id_hash, lit(num_bits))
    block = floor(bit_index / _BLOCK_BITS)
    bit = (bit_index % _BLOCK_BITS).cast("int")
    set_bits = (
        ids.select(block.alias("block"), bit.alias("bit"))
        .distinct()
        .repartition("block")
    )
    bitmap = broadcast(
        set_bits.groupBy("block").agg(bitmap_construct_agg("bit").alias("marks"))
    )
    byte = conv(
        F.hex(substring(bitmap["marks"], shiftright(bit, 3) + 1, 1)), 16, 10
    ).cast("int")
    is_bit_set = (block == bitmap["block"]) & (bit_get(byte, bit % 8) == 1)
    return rows.join(bitmap, is_bit_set, "left_semi"), rows.join(
        bitmap, is_bit_set, "left_anti"
    )


def prefilter_labelled_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text`` for all labelled documents without shuffling them. May include false positives."""
    return split_by_ids(documents.select("doc_id", "text"), labels)[0]


def with_labels(rows: DataFrame, labels: DataFrame) -> DataFrame:
    """Inner join rows to their ``label`` (0 or 1 only) on ``row_key.doc_id``. Conflicting labels resolve to 1."""
    valid_labels = labels.filter(col("label").isin(0, 1))
    deduplicated_labels = valid_labels.groupBy(document_id()).agg(
        F.max("label").cast("int").alias("label")
    )
    return lookup(rows, deduplicated_labels, {"row_key.doc_id": "doc_id"}, "inner")


def compute_total(rows: DataFrame, amount: Column) -> int:
    """Sum ``amount`` over all rows, returning 0 for empty input."""
    return rows.agg(F.sum(amount)).first()[0] or 0
