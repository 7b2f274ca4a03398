"""Rule-based transaction monitoring: suspicious transactions, their senders and linked accounts."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, lit

from tallyhouse.functions import is_true, or_zero
from tallyhouse.functions.dates import day_of
from tallyhouse.functions.money import total
from tallyhouse.operators.graphs import connected_groups
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.ordered import with_trailing_counts
from tallyhouse.plans.views import named_view
from tallyhouse.sources.store import read_table, read_tables

MONITORED_COLUMNS = ("transaction_id", "from_account_id", "created_at", "amount_kzt")
FLAG_COLUMNS = ("is_large", "is_frequent", "is_rapid")

# The extra microsecond makes the trailing one-hour window inclusive at both ends.
_INCLUSIVE_HOUR_WINDOW = timedelta(hours=1, microseconds=1)


@dataclass(frozen=True)
class AlertThresholds:
    """Thresholds for flagging a transaction as suspicious.

    A transaction is large above ``large_kzt``, frequent if its account sent more than ``per_hour`` transactions in the
    trailing hour, and rapid if the account sent another at the same time or less than ``rapid_seconds`` earlier.
    """

    large_kzt: int = 5_000_000
    per_hour: int = 10
    rapid_seconds: int = 60


def with_flags(
    ledger: DataFrame, thresholds: AlertThresholds = AlertThresholds()
) -> DataFrame:
    """Add ``hour_count`` and one flag per rule. A row with a null sender or timestamp can only be flagged as large."""
    windows = {
        "hour_count": _INCLUSIVE_HOUR_WINDOW,
        "rapid_count": timedelta(seconds=thresholds.rapid_seconds),
    }
    counts_df = with_trailing_counts(
        ledger, "from_account_id", "created_at", "transaction_id", windows
    )
    return counts_df.withColumns(
        {
            "is_large": is_true(col("amount_kzt") > thresholds.large_kzt),
            "is_frequent": col("hour_count") > thresholds.per_hour,
            "is_rapid": col("rapid_count") > 1,
        }
    ).drop("rapid_count")


def is_flagged() -> Column:
    """Return whether any of the three alert flags is set."""
    return greatest(*FLAG_COLUMNS)


def activity_report(
    ledger: DataFrame,
    thresholds: AlertThresholds = AlertThresholds(),
    flagged_only: bool = False,
) -> DataFrame:
    """Return the transactions to report. By the report's definition, a transaction matches itself as recent
    activity, so every row with a sender and a timestamp is included unless ``flagged_only`` is set.
    """
    has_sender_and_time = (
        col("from_account_id").isNotNull() & col("created_at").isNotNull()
    )
    flags_df = with_flags(ledger.select(*MONITORED_COLUMNS), thresholds)
    return flags_df.filter(
        is_flagged() if flagged_only else is_flagged() | has_sender_and_time
    )


@named_view
def suspicious_activity(
    spark: SparkSession,
    data_dir: str,
    large_kzt: int = AlertThresholds.large_kzt,
    per_hour: int = AlertThresholds.per_hour,
    rapid_seconds: int = AlertThresholds.rapid_seconds,
    flagged_only: bool = False,
) -> DataFrame:
    """Publish the report of large, frequent and rapid transactions, with one flag per rule."""
    ledger = read_table(spark, data_dir, "bank_transactions")
    return activity_report(
        ledger, AlertThresholds(large_kzt, per_hour, rapid_seconds), flagged_only
    )


def suspicious_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate flagged transactions by sending customer, as a case list for compliance."""
    ledger, accounts, customers = read_tables(
        spark, data_dir, "bank_transactions", "bank_accounts", "bank_customers"
    )
    agg_exprs = {
        "flagged_count": count("*"),
        "large_count": count_if("is_large"),
        "frequent_count": count_if("is_frequent"),
        "rapid_count": count_if("is_rapid"),
        "flagged_accounts": lit(1),
        "flagged_kzt": or_zero(total("amount_kzt")),
    }
    account_stats = (
        with_flags(
            ledger.select(*MONITORED_COLUMNS).filter(col("from_account_id").isNotNull())
        )
        .filter(is_flagged())
        .groupBy(col("from_account_id").alias("account_id"))
        .agg(*[expr.alias(name) for name, expr in agg_exprs.items()])
    )
    customer_stats = (
        account_stats.join(accounts, "account_id")
        .groupBy("customer_id")
        .agg(*[F.sum(name).alias(name) for name in agg_exprs])
    )
    return customers.select("customer_id", "status").join(customer_stats, "customer_id")


def linked_account_groups(
    spark: SparkSession, data_dir: str, large_kzt: int = AlertThresholds.large_kzt
) -> DataFrame:
    """Find connected components of accounts linked by large transactions, so that related alerts form one case."""
    large_df = read_table(spark, data_dir, "bank_transactions").filter(
        col("amount_kzt") > large_kzt
    )
    edges = large_df.select(
        col("from_account_id").alias("source"), col("to_account_id").alias("target")
    )
    components = connected_groups(edges).toDF("account_id", "group_id")
    return lookup(
        components,
        components.groupBy("group_id").agg(count("*").alias("group_size")),
        "group_id",
    )


def reciprocal_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List account pairs with completed payments in both directions, the simplest form of round-tripping."""
    sender = col("from_account_id")
    receiver = col("to_account_id")
    completed_df = read_table(spark, data_dir, "bank_transactions").filter(
        col("status") == "completed"
    )
    low_to_high = completed_df.filter(sender < receiver).select(sender, receiver)
    high_to_low = completed_df.filter(receiver < sender).select(receiver, sender)
    # Deduplicate first so that a high-volume pair does not skew the join.
    return (
        low_to_high.distinct()
        .intersect(high_to_low.distinct())
        .toDF("lower_account_id", "higher_account_id")
    )


def dormant_accounts(
    spark: SparkSession, data_dir: str, since: date = date(2025, 6, 1)
) -> DataFrame:
    """List active accounts with no incoming or outgoing transactions on or after ``since``."""
    ledger, accounts = read_tables(
        spark, data_dir, "bank_transactions", "bank_accounts"
    )
    recent_df = ledger.filter(day_of("created_at") >= since)
    used_ids = (
        recent_df.select("from_account_id")
        .union(recent_df.select("to_account_id"))
        .distinct()
        .toDF("account_id")
    )
    dormant_df = accounts.filter("is_active").join(used_ids, "account_id", "left_anti")
    return dormant_df.select("account_id", "customer_id", "currency", "balance")
