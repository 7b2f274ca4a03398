"""Streaming ingestion and settlement of payment requests. Redeliveries are deduplicated however late they arrive."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, isnotnull, least, when

from tallyhouse.bank.accounts import build_account_lookup
from tallyhouse.bank.lookups import with_day
from tallyhouse.bank.outcomes import SALARY_BATCH, TRANSFER
from tallyhouse.bank.queue import JOURNAL_TABLE, settle_requests
from tallyhouse.errors import OutOfOrder
from tallyhouse.functions import documents
from tallyhouse.functions.dates import timestamp_ntz_literal
from tallyhouse.functions.money import total
from tallyhouse.operators.changes import filter_new_rows
from tallyhouse.operators.joins import lookup, union_all
from tallyhouse.sources import files
from tallyhouse.sources.extracts import stream_extract
from tallyhouse.sources.layout import cluster_by_range
from tallyhouse.sources.store import Store, open_store
from tallyhouse.streaming.batches import apply_batches

ROUTES = ("transfers", "payroll", "dead_letter")
LEDGER = "bank_transactions"
SENT_PER_DAY = "sent_per_day"


def _route_requests(store: Store, batch: DataFrame) -> None:
    requests = batch.distinct()
    if ROUTES[0] in store.tables:
        requests = filter_new_rows(union_all(map(store.read, ROUTES)), requests, "seq")
    kind = col("kind")
    payment_count = array_size(documents.elements("listed"))
    is_complete = least(
        *map(isnotnull, ("from_account", "to_account", "amount", "currency"))
    )
    is_transfer = (kind == TRANSFER) & is_complete
    is_payroll = (
        (kind == SALARY_BATCH)
        & col("from_account").isNotNull()
        & payment_count.isNotNull()
    )
    routed = documents.with_parsed_json(requests, listed="payments").select(
        *batch.columns,
        when(is_transfer, "transfers")
        .when(is_payroll, "payroll")
        .otherwise("dead_letter")
        .alias("route"),
        when(is_transfer, 1).when(is_payroll, payment_count).alias("payment_count"),
    )
    source_accounts = build_account_lookup(
        store.read("bank_accounts").filter("is_active"), source_account_id="account_id"
    )
    routed = lookup(routed, source_accounts, {"from_account": "account_number"})
    store.route(
        routed.withColumn("destination", col("route")),
        "destination",
        dict.fromkeys(ROUTES, routed.columns),
    )


def stream_request_intake(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Enrich each new request with its source account and route it to the transfers, payroll or dead-letter table."""
    requests = stream_extract(spark, data_dir, "payment_requests", files_per_batch)
    store = open_store(spark, data_dir, output_dir)
    store = apply_batches(
        store, "request_intake", requests, _route_requests, poll_seconds
    )
    return union_all(map(store.read, ROUTES)).select(
        "seq", "route", "payment_count", "source_account_id"
    )


def _has_late_transfers(journal: DataFrame, transfers: DataFrame) -> bool:
    """Return whether any pending transfer precedes a settled request in ``(requested_at, seq)`` order."""
    earliest = (
        filter_new_rows(journal, transfers, "seq")
        .orderBy("requested_at", "seq")
        .first()
    )
    if earliest is None:
        return False
    requested_at = col("requested_at")
    earliest_at = timestamp_ntz_literal(earliest.requested_at)
    recent = journal.filter(col("day") >= earliest.requested_at.date())
    return not recent.filter(
        (requested_at > earliest_at)
        | ((requested_at == earliest_at) & (col("seq") > earliest.seq))
    ).isEmpty()


def _settle_batch(store: Store, batch: DataFrame, settle_late: bool) -> None:
    transfers = batch.filter(col("kind") == TRANSFER)
    if (
        store.has(JOURNAL_TABLE)
        and not settle_late
        and _has_late_transfers(store.read(JOURNAL_TABLE), transfers)
    ):
        raise OutOfOrder(
            "a transfer arrived after later ones were settled; set settle_late to accept it"
        )
    # Build the daily ledger totals once and rebuild only after an external change. Each batch reads only its own days.
    input_fingerprint = files.fingerprint_files(
        store.spark, store.input_locations(LEDGER)
    )
    if store.notes.get(SENT_PER_DAY) != {
        "input_files": input_fingerprint,
        "stamp": store.stamp(LEDGER),
    }:
        store.replace(
            SENT_PER_DAY, cluster_by_range(_sent_per_day(store.read(LEDGER)), ["day"])
        )
    if settle_requests(store, transfers, [TRANSFER], sent_table=SENT_PER_DAY):
        store.append(
            SENT_PER_DAY,
            _sent_per_day(store.spark.read.parquet(store.location(LEDGER))),
        )
    store.notes[SENT_PER_DAY] = {
        "input_files": input_fingerprint,
        "stamp": store.stamp(LEDGER),
    }


def _sent_per_day(ledger: DataFrame) -> DataFrame:
    return (
        with_day(ledger)
        .groupBy("from_account_id", "day")
        .agg(total("amount_kzt").alias("amount_kzt"))
    )


def stream_process_transfers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
    settle_late: bool = False,
) -> DataFrame:
    """Settle transfers as they arrive, committing each micro-batch's balances, ledger and audit rows together.

    Each batch starts from the previous batch's balances and ledger, so the outcomes match ``process_transfers``
    as long as files arrive in queue order. File order does not matter within a batch, which is limited by size
    or by ``files_per_batch``. Settlement cannot be rolled back, so an out-of-order transfer fails the stream
    unless ``settle_late`` is set, in which case it is settled on arrival.
    """
    requests = stream_extract(spark, data_dir, "payment_requests", files_per_batch)
    store = open_store(spark, data_dir, output_dir)
    settle_batch = partial(_settle_batch, settle_late=settle_late)
    store = apply_batches(
        store, "transfers", requests, settle_batch, poll_seconds, {SENT_PER_DAY: "day"}
    )
    return (
        store.read(JOURNAL_TABLE)
        .filter(col("kind") == TRANSFER)
        .select("seq", "outcome")
    )
