"""Resolve the accounts referenced by requests. Strings are matched exactly, and ties resolve to the lowest id."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, min_by

from tallyhouse.functions import or_zero
from tallyhouse.functions.money import TOTAL_TYPE, total
from tallyhouse.operators.joins import lookup


def build_account_lookup(accounts: DataFrame, **columns: str) -> DataFrame:
    """Return one row per ``account_number`` with the requested columns, passed as ``alias=source_column``."""
    agg_exprs = [
        min_by(column, "account_id").alias(name) for name, column in columns.items()
    ]
    return accounts.groupBy("account_number").agg(*agg_exprs)


def with_source_and_target_accounts(
    requests: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Add ``source_id``, the source ``balance`` and ``target_id``, matching both active and inactive accounts."""
    sources = build_account_lookup(accounts, source_id="account_id", balance="balance")
    with_source = lookup(requests, sources, {"from_account": "account_number"})
    return lookup(
        with_source,
        build_account_lookup(accounts, target_id="account_id"),
        {"to_account": "account_number"},
    )


def with_sender(
    requests: DataFrame, accounts: DataFrame, customers: DataFrame
) -> DataFrame:
    """Add the active account matching ``from_account``, along with its customer's status and daily limit."""
    sources = build_account_lookup(
        accounts.filter("is_active"),
        source_id="account_id",
        customer_id="customer_id",
        balance="balance",
    )
    senders = lookup(
        sources,
        customers.select("customer_id", "status", "daily_limit_kzt"),
        "customer_id",
    )
    return lookup(requests, senders, {"from_account": "account_number"})


def with_receiver(requests: DataFrame, accounts: DataFrame) -> DataFrame:
    """Add ``target_id``, the id of the active account matching ``to_account``."""
    targets = build_account_lookup(accounts.filter("is_active"), target_id="account_id")
    return lookup(requests, targets, {"to_account": "account_number"})


def with_payee(
    lines: DataFrame, accounts: DataFrame, customers: DataFrame
) -> DataFrame:
    """Add ``target_id``, the lowest active account id for the payment line's national id (``iin``)."""
    active_accounts = lookup(
        accounts.filter("is_active"),
        customers.select("customer_id", "iin"),
        "customer_id",
        "inner",
    )
    return lookup(
        lines,
        active_accounts.groupBy("iin").agg(F.min("account_id").alias("target_id")),
        "iin",
    )


def apply_balance_movements(accounts: DataFrame, movements: DataFrame) -> DataFrame:
    """Post each ``debit`` to its ``source_id`` account and each ``credit`` to its ``target_id`` account.

    Returns the accounts with their updated ``balance`` (null balances stay null) and their total ``debits``
    and ``credits``. A leg with an unknown account is dropped, but the other leg is still posted.
    """
    legs = movements.selectExpr(
        "stack(2, source_id, debit, NULL, target_id, NULL, credit) AS (account_id, debit, credit)"
    )
    totals = legs.groupBy("account_id").agg(
        total("debit").alias("debits"), total("credit").alias("credits")
    )
    debits = or_zero("debits")
    credits = or_zero("credits")
    return accounts.join(totals, "account_id", "left").withColumns(
        {
            "balance": (col("balance") - debits + credits).cast(TOTAL_TYPE),
            "debits": debits,
            "credits": credits,
        }
    )
