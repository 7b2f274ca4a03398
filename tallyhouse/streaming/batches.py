"""Exactly-once micro-batch writes from a stream to a store.

Arbitrarily late rows must be counted, so no watermark could ever evict Spark's own streaming state.
State is kept in the stored tables instead: each batch reads the affected ranges and writes only the
changed rows, so executors hold no state between batches.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tallyhouse.operators.joins import lookup, within_range
from tallyhouse.plans.lineage import materialize, scratch_scope
from tallyhouse.sources import files
from tallyhouse.sources.store import Store

# Each batch adds a folder to every table it writes. New folders are compacted once they exceed this count.
MAX_FOLDERS = 64


def start(
    writer: DataStreamWriter, store: Store, name: str, poll_seconds: int | None
) -> StreamingQuery:
    """Start a streaming query with its checkpoint under the store's root directory."""
    trigger = (
        {"processingTime": f"{poll_seconds} seconds"}
        if poll_seconds
        else {"availableNow": True}
    )
    return (
        writer.option("checkpointLocation", files.join(store.root, "_streams", name))
        .trigger(**trigger)
        .start()
    )


def apply_batches(
    store: Store,
    name: str,
    rows: DataFrame,
    apply_batch: Callable[[Store, DataFrame], None],
    poll_seconds: int | None = None,
    lookup_cols: Mapping[str, str] | None = None,
) -> Store:
    """Run ``apply_batch`` on each micro-batch, commit its writes, and return the updated store.

    Each commit records the batch ID, so a committed batch that Spark replays after a restart is skipped.
    ``lookup_cols`` maps a table to the column that batches filter it by, if not its key or first column.
    """

    def commit_once(batch: DataFrame, batch_id: int) -> None:
        batch_store = Store(batch.sparkSession, store.root, store.input_dir)
        if not batch_store.is_done(name, batch_id):
            with scratch_scope(batch.sparkSession):
                apply_batch(batch_store, batch)
            for table in batch_store.tables:
                batch_store.compact(table, MAX_FOLDERS, (lookup_cols or {}).get(table))
            batch_store.commit(name, batch_id)

    query = start(rows.writeStream.foreachBatch(commit_once), store, name, poll_seconds)
    try:
        query.awaitTermination()
    finally:
        query.stop()
    final_store = Store(store.spark, store.root, store.input_dir)
    if not final_store.is_done(name):
        # No batch runs when there are no input files, but readers still expect the tables to exist.
        apply_batch(final_store, store.spark.createDataFrame([], rows.schema))
        final_store.commit()
    return final_store


def merge_totals(
    store: Store,
    table: str,
    totals: DataFrame,
    keys: Sequence[str],
    agg_funcs: Mapping[str, Callable[[str], Column]],
) -> DataFrame:
    """Merge a batch's totals with the stored totals for the same keys. The first key column must be a date."""
    if table not in store.tables:
        return totals
    totals = materialize(totals)
    stored = within_range(store.read(table), totals, keys[0]).select(*totals.columns)
    matched = lookup(stored, totals.select(*keys), keys, "left_semi", nulls_match=True)
    return (
        totals.union(matched)
        .groupBy(*keys)
        .agg(*[func(name).alias(name) for name, func in agg_funcs.items()])
    )
