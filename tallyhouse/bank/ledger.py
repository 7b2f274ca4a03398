"""Ledger jobs: balance posting, transaction appends, account statements and reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from tallyhouse.bank.accounts import (
    apply_balance_movements,
    with_source_and_target_accounts,
)
from tallyhouse.bank.rates import with_exchange_rate
from tallyhouse.bank.transfers import get_unprocessed_transfers
from tallyhouse.functions.money import TOTAL_TYPE, round_to_cents
from tallyhouse.operators.changes import (
    find_blocking_references,
    delete,
    with_sequential_ids,
)
from tallyhouse.operators.ordered import RunningAggregate, accumulate, nulls_last
from tallyhouse.plans.lineage import materialize, scratch_scope
from tallyhouse.sources.store import open_store, read_table, read_tables


def post_balances(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Post completed ledger rows to the account balances, without currency conversion or validation."""
    store = open_store(spark, data_dir, output_dir)
    if store.begin(
        "post_balances",
        store.input_locations("bank_accounts") + store.locations("bank_transactions"),
    ):
        accounts = store.read("bank_accounts")
        completed = store.read("bank_transactions").filter(col("status") == "completed")
        movements = completed.select(
            "from_account_id", "to_account_id", "amount", "amount"
        )
        movements = movements.toDF("source_id", "target_id", "debit", "credit")
        postings = store.replace(
            "postings", apply_balance_movements(accounts, movements)
        )
        store.replace("bank_accounts", postings.select(*accounts.columns))
        store.commit("post_balances")
    return store.read("postings").select(
        "account_id", "debits", "credits", col("balance").alias("new_balance")
    )


def append_ledger_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append transfers between known accounts to the ledger as pending rows with sequential ids.

    Reruns are incremental and skip transfers that were already appended.
    """
    store = open_store(spark, data_dir, output_dir)
    transfers = get_unprocessed_transfers(
        store,
        "pending_transfers",
        "from_account",
        "to_account",
        "amount",
        "currency",
        "description",
    )
    if transfers is not None:
        pending = (
            with_source_and_target_accounts(transfers, store.read("bank_accounts"))
            .dropna(subset=["source_id", "target_id"])
            .select(
                "seq",
                col("source_id").alias("from_account_id"),
                col("target_id").alias("to_account_id"),
                "amount",
                "currency",
                "description",
                col("requested_at").alias("created_at"),
                lit("transfer").alias("type"),
                lit("pending").alias("status"),
            )
        )
        with scratch_scope(spark):
            pending = with_sequential_ids(
                materialize(pending),
                store.read("bank_transactions"),
                ["created_at", "seq"],
            )
            pending = store.append("pending_transfers", pending)
        store.append("bank_transactions", pending.drop("seq"))
        store.commit()
    return store.read("pending_transfers").select(
        "seq",
        "transaction_id",
        "from_account_id",
        "to_account_id",
        "amount",
        "created_at",
        "status",
    )


def account_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every completed debit and credit with its account's running net flow in the base currency."""
    legs = (
        read_table(spark, data_dir, "bank_transactions")
        .filter((col("status") == "completed") & col("amount_kzt").isNotNull())
        .selectExpr(
            "transaction_id",
            "created_at",
            "stack(2, 'debit', from_account_id, -amount_kzt, 'credit', to_account_id, amount_kzt)"
            " AS (leg, account_id, signed_kzt)",
        )
        .filter(col("account_id").isNotNull())
        .select("transaction_id", "leg", "account_id", "created_at", "signed_kzt")
    )
    order_by = [nulls_last("created_at"), "transaction_id", col("leg") == "credit"]
    statement = accumulate(
        legs, ["account_id"], order_by, {"running_kzt": RunningAggregate("signed_kzt")}
    )
    return statement.withColumn("running_kzt", col("running_kzt").cast(TOTAL_TYPE))


def ledger_rate_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ledger rows whose booked rate or converted amount does not match the exchange rate as of ``created_at``."""
    ledger, rates = read_tables(spark, data_dir, "bank_transactions", "exchange_rates")
    rate = col("expected_rate")
    expected_kzt = col("expected_kzt")
    finding = (
        when(rate.isNull(), "no_rate")
        .when(~rate.eqNullSafe(col("exchange_rate")), "rate_differs")
        .when(~expected_kzt.eqNullSafe(col("amount_kzt")), "amount_differs")
    )
    return (
        with_exchange_rate(ledger, rates, "created_at", name="expected_rate")
        .withColumn("expected_kzt", round_to_cents(col("amount") * rate))
        .select("transaction_id", finding.alias("finding"), rate, expected_kzt)
        .filter(col("finding").isNotNull())
    )


def delete_restrict_accounts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Delete all closed accounts, or none if the ledger still references any, and report the blocking references."""
    store = open_store(spark, data_dir, output_dir)
    if store.begin(
        "delete_restrict_accounts",
        store.input_locations("bank_accounts", "bank_transactions"),
    ):
        accounts = store.read("bank_accounts")
        is_closed = ~col("is_active")
        foreign_keys = ["from_account_id", "to_account_id"]
        blockers = find_blocking_references(
            accounts.filter(is_closed), store.read("bank_transactions"), foreign_keys
        )
        if (
            store.replace("closed_account_blockers", blockers)
            .filter(col("blocking_rows") > 0)
            .isEmpty()
        ):
            store.replace("bank_accounts", delete(accounts, is_closed))
            store.commit("delete_restrict_accounts")
        else:
            store.commit()
    blockers = store.read("closed_account_blockers")
    return blockers.withColumn(
        "deleted", blockers.select(F.max("blocking_rows")).scalar() == 0
    )
