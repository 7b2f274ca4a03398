"""Streaming jobs that maintain tables derived from the statement log and the audit log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tallyhouse.bank.changelog import get_committed_changes
from tallyhouse.functions.dates import day_of, truncate_to_hour
from tallyhouse.operators.joins import lookup, within_range
from tallyhouse.plans.lineage import materialize
from tallyhouse.sources import files
from tallyhouse.sources.extracts import stream_extract
from tallyhouse.sources.store import Store, open_store
from tallyhouse.streaming.batches import apply_batches, merge_totals, start

AUDIT_ARCHIVE = "audit_by_date"


def _update_change_feed(store: Store, batch: DataFrame) -> None:
    """Recompute committed changes for each transaction in the batch from its full statement history.

    A late rollback or savepoint can invalidate changes that were already emitted. Those are retracted by
    setting ``is_released`` to false.
    """
    keys = ["txn_id", "seq"]
    if "change_feed" in store.tables:
        txn_ids = materialize(batch.select("txn_id").distinct())

        def read_affected_rows(table: str) -> DataFrame:
            return lookup(
                within_range(store.read(table), txn_ids, "txn_id"),
                txn_ids,
                "txn_id",
                "left_semi",
            )

        committed = materialize(
            get_committed_changes(batch.unionByName(read_affected_rows("statements")))
        )
        retracted = (
            read_affected_rows("change_feed")
            .filter("is_released")
            .join(committed, keys, "left_anti")
        )
        changes = committed.withColumn("is_released", lit(True))
        changes = changes.unionByName(retracted.withColumn("is_released", lit(False)))
    else:
        changes = get_committed_changes(batch).withColumn("is_released", lit(True))
    store.upsert("change_feed", changes, keys)
    store.append("statements", batch)


def stream_committed_changes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Build a feed of committed changes from the statement log, buffering open transactions across batches."""
    log = stream_extract(spark, data_dir, "change_log", files_per_batch)
    store = open_store(spark, data_dir, output_dir)
    store = apply_batches(
        store,
        "change_feed",
        log,
        _update_change_feed,
        poll_seconds,
        {"statements": "txn_id"},
    )
    return store.read("change_feed").filter("is_released").drop("is_released")


def _update_hourly_failures(store: Store, batch: DataFrame) -> None:
    keys = ["day", "hour_start", "action"]
    action = col("action")
    counts = (
        batch.filter(action.startswith("FAILED_") | (action == "EXCEPTION"))
        .groupBy(
            day_of("changed_at").alias("day"),
            truncate_to_hour("changed_at").alias("hour_start"),
            action,
        )
        .agg(
            count("*").alias("failure_count"),
            F.min("log_id").alias("first_log_id"),
            F.max("log_id").alias("last_log_id"),
        )
    )
    agg_funcs = {"failure_count": F.sum, "first_log_id": F.min, "last_log_id": F.max}
    store.upsert(
        "hourly_failures",
        merge_totals(store, "hourly_failures", counts, keys, agg_funcs),
        keys,
    )


def stream_audit_failures(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Archive the audit log to ``audit_by_date``, partitioned by day, and maintain hourly failure counts."""
    log = stream_extract(spark, data_dir, "audit_log", files_per_batch)
    store = open_store(spark, data_dir, output_dir)
    writer = (
        log.withColumn("day", day_of("changed_at"))
        .writeStream.format("parquet")
        .partitionBy("day")
    )
    archiver = start(
        writer.option("path", files.join(store.root, AUDIT_ARCHIVE)),
        store,
        AUDIT_ARCHIVE,
        poll_seconds,
    )

    def count_failures(batch_store: Store, batch: DataFrame) -> None:
        if error := archiver.exception():
            raise error
        _update_hourly_failures(batch_store, batch)

    try:
        store = apply_batches(
            store, "hourly_failures", log, count_failures, poll_seconds
        )
        archiver.awaitTermination()
    finally:
        archiver.stop()
    return store.read("hourly_failures").drop("day")
