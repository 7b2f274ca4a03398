"""Materialized copies of the bank tables, each with a storage layout optimized for one access pattern."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    lit,
    struct,
)

from tallyhouse.bank.accounts import (
    build_account_lookup,
    with_source_and_target_accounts,
)
from tallyhouse.bank.lookups import (
    filter_transactions_by_day,
    with_day,
    with_email_key,
    with_is_open,
)
from tallyhouse.bank.outcomes import TRANSFER
from tallyhouse.functions import or_zero
from tallyhouse.functions.money import total
from tallyhouse.functions.text import lower_case
from tallyhouse.operators.joins import lookup, union_all
from tallyhouse.operators.profiles import require_same_rows
from tallyhouse.plans.actions import run_concurrently
from tallyhouse.sources.layout import (
    Layout,
    bucket_count,
    cluster_by_range,
    read_bucketed,
    storage_summary,
    write_bucketed,
)
from tallyhouse.sources.schemas import BANK_TABLES
from tallyhouse.sources.store import open_store, read_tables, table_locations

LEDGER_BY_PAIR = Layout(
    "ledger_by_pair", "bank_transactions", ("from_account_id", "to_account_id")
)
ACCOUNTS_BY_NUMBER = Layout(
    "accounts_by_number",
    "bank_accounts",
    ("is_open", "account_number"),
    with_is_open,
    partition_by=("is_open",),
)
CUSTOMERS_BY_EMAIL = Layout(
    "customers_by_email", "bank_customers", ("email_key",), with_email_key
)


def ledger_day_layout(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    day: date = date(2025, 6, 30),
    transaction_type: str = "transfer",
) -> DataFrame:
    """Write the ledger partitioned by day, verify the copy, and return the rows for the given day and type."""
    store = open_store(spark, data_dir, output_dir)
    ledger = store.read("bank_transactions")
    clustered = cluster_by_range(
        with_day(ledger), ["day", "created_at", "type", "amount_kzt"]
    )
    ledger_by_day = store.replace("ledger_by_day", clustered, partition_by=["day"])
    require_same_rows(ledger, ledger_by_day.drop("day"), "bank_transactions")
    store.commit()
    return filter_transactions_by_day(ledger_by_day, day, transaction_type).select(
        "transaction_id",
        "created_at",
        "from_account_id",
        "to_account_id",
        "amount_kzt",
        "description",
    )


def account_pair_lookup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the ledger sorted by sender and receiver, and aggregate the history of each account pair in the queue."""
    store = open_store(spark, data_dir, output_dir)
    ledger = LEDGER_BY_PAIR.update(store)
    keys = list(LEDGER_BY_PAIR.order)
    transfers = store.read("payment_requests").filter(col("kind") == TRANSFER)
    resolved = with_source_and_target_accounts(
        transfers.select("from_account", "to_account").distinct(),
        store.read("bank_accounts"),
    )
    history = ledger.groupBy(*keys).agg(
        count("*").alias("tx_count"),
        total("amount_kzt").alias("total_kzt"),
        F.max("created_at").alias("last_created_at"),
    )
    pairs = resolved.select("source_id", "target_id").dropna().toDF(*keys)
    return pairs.join(history, keys, "left").withColumns(
        {name: or_zero(name) for name in ("tx_count", "total_kzt")}
    )


def active_account_lookup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write active accounts to their own partition, and resolve every account number in the queue against it."""
    store = open_store(spark, data_dir, output_dir)
    accounts = ACCOUNTS_BY_NUMBER.update(store)
    account_numbers = explode(array("from_account", "to_account")).alias(
        "account_number"
    )
    lookup_keys = (
        store.read("payment_requests").select(account_numbers).dropna().distinct()
    )
    columns = {
        name: name for name in ("account_id", "customer_id", "currency", "balance")
    }
    return lookup_keys.join(
        build_account_lookup(accounts.filter("is_open"), **columns),
        "account_number",
        "left",
    )


def customer_email_lookup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write customers sorted by lowercase email, and match the logged sign-ins to them."""
    store = open_store(spark, data_dir, output_dir)
    customers = CUSTOMERS_BY_EMAIL.update(store)
    sign_ins = store.read("audit_log").filter(col("changed_by").contains("@"))
    emails = sign_ins.select(lower_case("changed_by").alias("email_key")).distinct()
    # Shared emails can skew the join key. Spark can split skewed partitions in an inner join, but not on
    # the nullable side of an outer join, so unmatched emails are unioned in separately.
    matched = lookup(
        emails,
        customers.select("email_key", "customer_id", "full_name", "email"),
        "email_key",
        "inner",
    )
    return union_all(
        [
            matched,
            emails.join(
                customers.select("email_key").distinct(), "email_key", "left_anti"
            ),
        ]
    )


def account_bucket_layout(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Write accounts and ledger as co-bucketed tables, and use them to total each account's outgoing transactions.

    By default the bucket count scales with the size of the ledger.
    """
    store = open_store(spark, data_dir, output_dir)
    buckets = buckets or bucket_count(store.read("bank_transactions"))
    layouts = [
        ("account_buckets", store.read("bank_accounts"), "account_id"),
        ("ledger_buckets", store.read("bank_transactions"), "from_account_id"),
    ]
    run_concurrently(
        spark, [partial(write_bucketed, store, *layout, buckets) for layout in layouts]
    )
    store.commit()

    def aggregate_by_sender(ledger: DataFrame, alias: str) -> DataFrame:
        metrics = struct(count("*").alias("count"), total("amount_kzt").alias("kzt"))
        return ledger.groupBy(col("from_account_id").alias("account_id")).agg(
            metrics.alias(alias)
        )

    # Regular senders are aggregated and joined within their buckets. Each bucket is read by a single task, so
    # skewed senders use a non-bucketed scan; the layout caps their number, so their totals are safe to broadcast.
    regular_totals = aggregate_by_sender(
        read_bucketed(store, "ledger_buckets").filter(~col("is_heavy")), "ordinary"
    )
    skewed_totals = aggregate_by_sender(
        store.read("ledger_buckets").filter("is_heavy"), "heavy"
    )
    metrics = coalesce("ordinary", "heavy")
    return (
        read_bucketed(store, "account_buckets")
        .join(regular_totals, "account_id", "left")
        .join(broadcast(skewed_totals), "account_id", "left")
        .select(
            "account_id",
            "account_number",
            or_zero(metrics["count"]).alias("sent_count"),
            or_zero(metrics["kzt"]).alias("sent_kzt"),
        )
    )


def storage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the row count, data file count and size of each bank table."""
    return union_all(
        storage_summary(df, table_locations(spark, data_dir, name)).select(
            lit(name).alias("table_name"), "*"
        )
        for name, df in zip(BANK_TABLES, read_tables(spark, data_dir, *BANK_TABLES))
    )
