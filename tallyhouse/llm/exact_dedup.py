"""Exact deduplication using an extendible hash index (Fagin et al., 1979) on shared storage.

The leading bits of a text's hash select a directory slot, which points to a bucket. A bucket over capacity is split
on the next bit, doubling the directory if its local depth equals the global depth. Each bucket covers a key range
and is processed by one task, which resolves hash collisions by chaining and byte comparison and writes the bucket's
file. Incremental inserts split and rewrite only the affected buckets.

Duplicates share a hash and cannot be separated by splitting, so a bucket that remains over capacity gets overflow
pages. Each page is processed by its own task, and only their aggregates are merged. All row processing uses
DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    broadcast,
    col,
    collect_list,
    explode,
    from_csv,
    inline,
    lit,
    octet_length,
    pmod,
    posexplode,
    regexp_replace,
    shiftrightunsigned,
    size,
    split,
    struct,
    xxhash64,
)

from tallyhouse.llm.corpus import (
    filter_kept_documents,
    row_key,
    text_or_empty,
    compute_total,
)
from tallyhouse.llm.exchange import repartition_evenly
from tallyhouse.operators.joins import lookup
from tallyhouse.plans.lineage import materialize

BUCKET_BYTES = 16 * 2**20
# The directory has at most 2 ** MAX_DEPTH slots; data that still exceeds bucket capacity goes to overflow pages.
MAX_DEPTH = 20
SPARE_DEPTH = 4
ENTRY_OVERHEAD_BYTES = 64


@dataclass(frozen=True)
class Bucket:
    """Hash bucket for keys whose leading ``depth`` bits equal ``prefix``. ``load`` is its size in bytes."""

    prefix: int
    depth: int
    load: int


@dataclass(frozen=True)
class HashIndex:
    """Hash index stored as two DataFrames that can be saved and reloaded like any other table.

    ``directory`` maps each ``slot`` to a bucket. Each row of ``pages`` holds a hash ``key`` in a bucket and its
    ``chain`` of distinct normalised texts, each with the row keys of its ``members``. ``overflows`` flags pages that
    belong to a multi-page bucket.
    """

    directory: DataFrame
    pages: DataFrame


EMPTY_DIRECTORY = (Bucket(prefix=0, depth=0, load=0),)
_BUCKET_KEY_COLUMNS = ["prefix", "depth"]


def normalise_whitespace(text: Column) -> Column:
    """Collapse each run of ASCII whitespace to one space. The pattern skips runs that are already a single space."""
    return regexp_replace(text, r"[\x09-\x0D\x20](?:[\x09-\x0D\x20]+|(?<!\x20))", " ")


def grow_directory(
    prefix_bytes: Mapping[int, int],
    max_depth: int,
    capacity: int,
    old_buckets: Sequence[Bucket] = EMPTY_DIRECTORY,
) -> list[Bucket]:
    """Split buckets that exceed ``capacity`` and return the bucket for each directory slot.

    ``prefix_bytes`` maps each ``max_depth``-bit key prefix in the buckets that grew to its total size in bytes.
    """
    cumulative_bytes = [
        0,
        *accumulate(prefix_bytes.get(prefix, 0) for prefix in range(2**max_depth)),
    ]

    def build_bucket(prefix: int, depth: int) -> Bucket:
        shift = max_depth - depth
        return Bucket(
            prefix,
            depth,
            cumulative_bytes[prefix + 1 << shift] - cumulative_bytes[prefix << shift],
        )

    directory = [
        updated if (updated := build_bucket(old.prefix, old.depth)).load else old
        for old in old_buckets
    ]
    pending = list(set(directory) - set(old_buckets))
    while pending:
        bucket = pending.pop()
        if bucket.load <= capacity or bucket.depth == max_depth:
            continue
        if len(directory) == 2**bucket.depth:
            directory = [entry for entry in directory for _ in range(2)]
        num_slots = len(directory) >> (bucket.depth + 1)
        for child in build_bucket(2 * bucket.prefix, bucket.depth + 1), build_bucket(
            2 * bucket.prefix + 1, bucket.depth + 1
        ):
            directory[child.prefix * num_slots : (child.prefix + 1) * num_slots] = [
                child
            ] * num_slots
            pending.append(child)
    return directory


def build_index(
    documents: DataFrame,
    bucket_bytes: int = BUCKET_BYTES,
    hash_fn: Callable[[Column], Column] = xxhash64,
    earlier: HashIndex | None = None,
) -> HashIndex:
    """Insert documents into an empty index, or into a new version of ``earlier``, which must use the same ``hash_fn``.

    Each page is written to a single file. The ``earlier`` index is not modified, and its unaffected pages are reused.
    """
    content = normalise_whitespace(text_or_empty())
    entries = documents.select(row_key(), content.alias("content")).withColumn(
        "key", hash_fn(col("content"))
    )
    added_bytes = compute_total(
        documents, octet_length(text_or_empty()) + ENTRY_OVERHEAD_BYTES
    )
    if earlier is None:
        return _write_buckets(entries, added_bytes, EMPTY_DIRECTORY, bucket_bytes)
    old_buckets = [
        Bucket(row.prefix, row.depth, row.load)
        for row in earlier.directory.orderBy("slot").collect()
    ]
    affected = broadcast(
        materialize(
            _assign_buckets(entries, earlier.directory, len(old_buckets))
            .select(_BUCKET_KEY_COLUMNS)
            .distinct()
        )
    )
    chains = earlier.pages.join(affected, _BUCKET_KEY_COLUMNS, "left_semi").select(
        "key", inline("chain")
    )
    existing_entries = chains.select(
        "key", "content", explode("members").alias("row_key")
    )
    updated = _write_buckets(
        entries.unionByName(existing_entries), added_bytes, old_buckets, bucket_bytes
    )
    return HashIndex(
        updated.directory,
        updated.pages.unionByName(
            earlier.pages.join(affected, _BUCKET_KEY_COLUMNS, "left_anti")
        ),
    )


def find_duplicates_in_index(index: HashIndex) -> DataFrame:
    """Return ``doc_id``, ``row_key``, ``keep_id``, ``group_size``, ``kept`` and ``content`` for each indexed row."""
    groups = index.pages.select("overflows", "key", inline("chain"))
    groups = groups.withColumns(
        {"keeper": array_min("members"), "group_size": size("members").cast("long")}
    )
    overflow_groups = groups.filter("overflows")
    totals = overflow_groups.groupBy("key", "content").agg(
        F.min("keeper").alias("keeper"), F.sum("group_size").alias("group_size")
    )
    merged = lookup(
        overflow_groups.drop("keeper", "group_size"), totals, ["key", "content"]
    )
    rows = (
        groups.filter(~col("overflows"))
        .unionByName(merged)
        .withColumn("row_key", explode("members"))
    )
    return rows.select(
        "row_key.doc_id",
        "row_key",
        col("keeper.doc_id").alias("keep_id"),
        "group_size",
        (col("row_key") == col("keeper")).alias("kept"),
        "content",
    )


def find_exact_duplicates(
    documents: DataFrame, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Group rows by whitespace-normalised text and flag the smallest id in each group as ``kept``.

    Null text is treated as empty. A null id is kept only if its group has no other id. Duplicate rows each count
    towards the group size and get the same result. Other columns are ignored, and empty input gives an empty result.
    See ``find_duplicates_in_index`` for the output schema.
    """
    return find_duplicates_in_index(build_index(documents, bucket_bytes))


def drop_exact_duplicates(
    documents: DataFrame, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Deduplicate documents, keeping the original row with the smallest id in each ``find_exact_duplicates`` group."""
    return filter_kept_documents(
        documents, lambda: find_exact_duplicates(documents, bucket_bytes)
    )


def _write_buckets(
    entries: DataFrame, added_bytes: int, old_buckets: Sequence[Bucket], capacity: int
) -> HashIndex:
    """Write the updated directory and pages. ``entries`` must contain the full contents of every affected bucket."""
    total = added_bytes + sum(bucket.load for bucket in set(old_buckets))
    max_depth = max(
        min(MAX_DEPTH, (total // capacity).bit_length() + SPARE_DEPTH),
        len(old_buckets).bit_length() - 1,
    )
    sizes = entries.groupBy(_leading_bits(max_depth)).agg(
        F.sum(octet_length("content") + ENTRY_OVERHEAD_BYTES)
    )
    directory = grow_directory(dict(sizes.collect()), max_depth, capacity, old_buckets)
    slots, num_pages = _write_slot_table(entries.sparkSession, directory, capacity)
    page = (col("first_page") + pmod(F.hash("row_key"), col("pages"))).alias("page")
    overflows = (col("pages") > 1).alias("overflows")
    bucketed = _assign_buckets(entries, slots, len(directory)).select(
        *_BUCKET_KEY_COLUMNS, page, overflows, "key", "content", "row_key"
    )
    pages = (
        repartition_evenly(bucketed, "page", num_pages)
        .groupBy("key", *_BUCKET_KEY_COLUMNS, "page", "overflows", "content")
        .agg(collect_list("row_key").alias("members"))
        .groupBy("key", *_BUCKET_KEY_COLUMNS, "page", "overflows")
        .agg(collect_list(struct("content", "members")).alias("chain"))
    )
    return HashIndex(
        slots.select("slot", *_BUCKET_KEY_COLUMNS, "load"),
        materialize(pages.drop("page")),
    )


def _assign_buckets(entries: DataFrame, slots: DataFrame, num_slots: int) -> DataFrame:
    return entries.join(
        broadcast(slots),
        _leading_bits(num_slots.bit_length() - 1) == col("slot"),
        "left",
    )


def _leading_bits(depth: int) -> Column:
    # Shift in two steps because shifting a long by 64 bits (depth 0) is a no-op.
    return shiftrightunsigned(shiftrightunsigned("key", 1), 63 - depth)


def _write_slot_table(
    spark: SparkSession, directory: list[Bucket], capacity: int
) -> tuple[DataFrame, int]:
    """Write each ``slot`` with its bucket, ``first_page`` and ``pages``. Return the table and the total page count."""
    page_counts = {bucket: max(1, -(-bucket.load // capacity)) for bucket in directory}
    first_pages = dict(zip(page_counts, accumulate(page_counts.values(), initial=0)))
    lines = " ".join(
        f"{b.prefix},{b.depth},{b.load},{first_pages[b]},{page_counts[b]}"
        for b in directory
    )
    slots = spark.range(1, numPartitions=1).select(
        posexplode(split(lit(lines), " ")).alias("slot", "line")
    )
    entry = from_csv(
        "line", "prefix int, depth int, load long, first_page int, pages int"
    )
    return materialize(slots.withColumn("entry", entry).select("slot", "entry.*")), sum(
        page_counts.values()
    )
