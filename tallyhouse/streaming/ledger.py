"""Streaming totals and alerts over the ledger. Results are independent of arrival order and batch boundaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, explode, lit, make_dt_interval

from tallyhouse.bank.lookups import with_day
from tallyhouse.bank.surveillance import (
    FLAG_COLUMNS,
    MONITORED_COLUMNS,
    is_flagged,
    with_flags,
)
from tallyhouse.functions import is_true, or_zero
from tallyhouse.functions.dates import day_of, truncate_to_hour
from tallyhouse.functions.money import safe_divide, total
from tallyhouse.operators.joins import lookup, within_range
from tallyhouse.plans.lineage import materialize
from tallyhouse.sources.extracts import stream_extract
from tallyhouse.sources.store import Store, open_store
from tallyhouse.streaming.batches import apply_batches, merge_totals


def _update_daily_totals(store: Store, batch: DataFrame) -> None:
    keys = ["day", "type"]
    totals = batch.groupBy(day_of("created_at").alias("day"), "type").agg(
        count("*").alias("tx_count"),
        total("amount_kzt").alias("total_volume"),
        count("amount_kzt").alias("amount_count"),
    )
    agg_funcs = {"tx_count": F.sum, "total_volume": total, "amount_count": F.sum}
    totals = merge_totals(store, "daily_totals", totals, keys, agg_funcs)
    store.upsert(
        "daily_totals",
        totals.withColumn("avg_amount", safe_divide("total_volume", "amount_count")),
        keys,
    )


def stream_daily_totals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Maintain the count and volume per day and transaction type, including late-arriving rows."""
    ledger = stream_extract(spark, data_dir, "bank_transactions", files_per_batch)
    store = open_store(spark, data_dir, output_dir)
    store = apply_batches(
        store, "daily_totals", ledger, _update_daily_totals, poll_seconds
    )
    return store.read("daily_totals").drop("amount_count")


def _update_limit_usage(store: Store, batch: DataFrame) -> None:
    keys = ["day", "account_id"]
    sent_totals = (
        batch.dropna(subset=["from_account_id", "created_at"])
        .groupBy(
            day_of("created_at").alias("day"),
            col("from_account_id").alias("account_id"),
        )
        .agg(
            count("*").alias("tx_count"), or_zero(total("amount_kzt")).alias("sent_kzt")
        )
    )
    usage = merge_totals(
        store, "limit_usage", sent_totals, keys, {"tx_count": F.sum, "sent_kzt": total}
    )
    usage = lookup(
        usage,
        store.read("bank_accounts").select("account_id", "customer_id"),
        "account_id",
    )
    usage = lookup(
        usage,
        store.read("bank_customers").select("customer_id", "daily_limit_kzt"),
        "customer_id",
    )
    over_limit = is_true(col("sent_kzt") > col("daily_limit_kzt")).alias("over_limit")
    store.upsert(
        "limit_usage",
        usage.select(
            "account_id", "day", "tx_count", "sent_kzt", "daily_limit_kzt", over_limit
        ),
        keys,
    )


def stream_daily_limit_usage(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Track the amount each account sends per day and whether it exceeds the customer's daily limit."""
    ledger = stream_extract(spark, data_dir, "bank_transactions", files_per_batch)
    store = open_store(spark, data_dir, output_dir)
    return apply_batches(
        store, "limit_usage", ledger, _update_limit_usage, poll_seconds
    ).read("limit_usage")


def _update_alerts(store: Store, batch: DataFrame) -> None:
    """Flag new rows and recompute flags for stored rows up to an hour after them.

    Affected rows fall in the same or next hourly bucket for the account, and evaluating them also requires
    the previous bucket. A new row can set flags but never clear them, so alerts never need to be retracted.
    """
    new_rows = batch.select(
        *MONITORED_COLUMNS, truncate_to_hour("created_at").alias("hour")
    )
    rows = new_rows.withColumn("is_affected", lit(True))
    if "watched_transactions" in store.tables:
        bucket_keys = ["from_account_id", "hour"]
        hour_offset = col("shift")
        buckets = materialize(
            new_rows.dropna(subset=bucket_keys)
            .withColumn("shift", explode(lit([-1, 0, 1])))
            .groupBy(
                "from_account_id",
                (col("hour") + make_dt_interval(hours=hour_offset)).alias("hour"),
            )
            .agg(bool_or(hour_offset >= 0).alias("is_affected"))
        )
        history = within_range(
            store.read("watched_transactions"),
            buckets.select(day_of("hour").alias("day")),
            "day",
        )
        rows = rows.unionByName(
            lookup(history.drop("day"), buckets, bucket_keys, "inner")
        )
    alerts = with_flags(rows).filter(col("is_affected") & is_flagged())
    store.upsert(
        "alerts",
        alerts.select("transaction_id", "from_account_id", *FLAG_COLUMNS),
        ["transaction_id"],
    )
    store.append(
        "watched_transactions",
        with_day(new_rows.dropna(subset=["from_account_id", "hour"])),
    )


def stream_suspicious_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Raise alerts for large, frequent and rapid transactions, updating the alerts when late rows arrive."""
    ledger = stream_extract(spark, data_dir, "bank_transactions", files_per_batch)
    store = open_store(spark, data_dir, output_dir)
    store = apply_batches(
        store,
        "alerts",
        ledger,
        _update_alerts,
        poll_seconds,
        {"watched_transactions": "day"},
    )
    return store.read("alerts")
