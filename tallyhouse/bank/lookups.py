"""Selective lookups. Each works on the base table, and skips most files on the optimized copy from ``layouts``."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from tallyhouse.functions import documents, is_true
from tallyhouse.functions.dates import day_of
from tallyhouse.functions.text import lower_case


def _with_column_if_missing(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Derive a column only if it is missing, because predicate pushdown requires a stored column."""
    return rows if name in rows.columns else rows.withColumn(name, value)


def with_day(ledger: DataFrame) -> DataFrame:
    """Add ``day``, the date on which a transaction was created."""
    return _with_column_if_missing(ledger, "day", day_of("created_at"))


def with_is_open(accounts: DataFrame) -> DataFrame:
    """Add ``is_open``, which is ``is_active`` with nulls treated as false."""
    return _with_column_if_missing(accounts, "is_open", is_true("is_active"))


def with_email_key(customers: DataFrame) -> DataFrame:
    """Add ``email_key``, the lowercased email address."""
    return _with_column_if_missing(customers, "email_key", lower_case("email"))


def filter_transactions_by_day(
    ledger: DataFrame, day: date, transaction_type: str
) -> DataFrame:
    """Return the transactions for the given day and type. Optimized layout: ``ledger_by_day``."""
    return (
        with_day(ledger)
        .filter((col("day") == day) & (col("type") == transaction_type))
        .drop("day")
    )


def filter_transactions_by_account_pair(
    ledger: DataFrame, from_account_id: int, to_account_id: int
) -> DataFrame:
    """Return all transactions from one account to another. Optimized layout: ``ledger_by_pair``."""
    return ledger.filter(
        (col("from_account_id") == from_account_id)
        & (col("to_account_id") == to_account_id)
    )


def active_accounts(accounts: DataFrame, account_number: str) -> DataFrame:
    """Return the active accounts with the given account number. Optimized layout: ``accounts_by_number``."""
    return (
        with_is_open(accounts)
        .filter(col("is_open") & (col("account_number") == account_number))
        .drop("is_open")
    )


def filter_customers_by_email(customers: DataFrame, email: str) -> DataFrame:
    """Return the customers with the given email, ignoring case. Optimized layout: ``customers_by_email``."""
    return (
        with_email_key(customers)
        .filter(col("email_key") == lower_case(lit(email)))
        .drop("email_key")
    )


def filter_audit_rows_by_pattern(audit_log: DataFrame, pattern: str) -> DataFrame:
    """Return the audit rows whose ``new_values`` contain a flat JSON object. Optimized layout: ``audit_entries``.

    That layout limits JSON parsing to rows indexed by the pattern's first key and value, plus the few with a null key.
    """
    if "audit_row" in audit_log.columns:
        key = col("json_key")
        predicates = [
            (key == name) & _matches_value(value)
            for name, value in documents.parse_flat_pattern(pattern).items()
        ]
        candidates = audit_log.filter(
            key.isNull() | (predicates[0] if predicates else col("key_no") == 0)
        )
        audit_log = candidates.select("audit_row.*")
    return documents.filter_json_contains(audit_log, "new_values", pattern)


def _matches_value(value: str | float | bool | None) -> Column:
    if value is None:
        return col("value_type") == "null"
    if isinstance(value, str | bool):
        return col("text_value") == lit(value).cast("string")
    return col("number_value") == float(value)
