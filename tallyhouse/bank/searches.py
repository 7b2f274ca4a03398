"""Point lookups on precomputed layouts. Each search is read-only and scans only its own layout."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallyhouse.bank import lookups
from tallyhouse.bank.audit import AUDIT_ENTRIES
from tallyhouse.bank.layouts import (
    ACCOUNTS_BY_NUMBER,
    CUSTOMERS_BY_EMAIL,
    LEDGER_BY_PAIR,
)
from tallyhouse.operators.joins import union_all
from tallyhouse.plans.actions import run_concurrently
from tallyhouse.sources.store import Store, open_store

SEARCH_LAYOUTS = (ACCOUNTS_BY_NUMBER, CUSTOMERS_BY_EMAIL, LEDGER_BY_PAIR, AUDIT_ENTRIES)


def write_search_layouts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> str:
    """Write any search layout that is missing or whose source table has changed, and return the store directory."""
    store = open_store(spark, data_dir, output_dir)
    for layout in SEARCH_LAYOUTS:
        layout.update(store)
    return store.root


def find_account(spark: SparkSession, data_dir: str, account_number: str) -> DataFrame:
    """Look up active accounts by account number in a directory of search layouts."""
    return lookups.active_accounts(
        ACCOUNTS_BY_NUMBER.read(spark, data_dir), account_number
    )


def find_customer(spark: SparkSession, data_dir: str, email: str) -> DataFrame:
    """Look up customers by email address (case-insensitive) in a directory of search layouts."""
    return lookups.filter_customers_by_email(
        CUSTOMERS_BY_EMAIL.read(spark, data_dir), email
    )


def find_transactions(
    spark: SparkSession, data_dir: str, from_account_id: int, to_account_id: int
) -> DataFrame:
    """Look up all transactions from one account to another in a directory of search layouts."""
    return lookups.filter_transactions_by_account_pair(
        LEDGER_BY_PAIR.read(spark, data_dir), from_account_id, to_account_id
    )


def find_audit_rows(spark: SparkSession, data_dir: str, pattern: str) -> DataFrame:
    """Look up audit rows whose new values contain a flat JSON object in a directory of search layouts."""
    return lookups.filter_audit_rows_by_pattern(
        AUDIT_ENTRIES.read(spark, data_dir), pattern
    )


def stored_layout_search(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pattern: str = '{"customer_id":1}',
) -> DataFrame:
    """Refresh the search layouts and query each with the key of its table's first row or with ``pattern``."""
    layout_dir = write_search_layouts(spark, data_dir, output_dir)
    store = Store(spark, layout_dir)

    def get_first_key(df: DataFrame, *key_cols: str) -> tuple | None:
        return (
            df.dropna(subset=key_cols).orderBy(df.columns[0]).select(*key_cols).first()
        )

    keys = run_concurrently(
        spark,
        [
            partial(
                get_first_key,
                store.read("bank_accounts").filter("is_active"),
                "account_number",
            ),
            partial(get_first_key, store.read("bank_customers"), "email"),
            partial(
                get_first_key,
                store.read("bank_transactions"),
                "from_account_id",
                "to_account_id",
            ),
        ],
    )
    # Map each search name to its lookup function and output columns.
    searches = {
        "account": (find_account, "account_id", "account_number", "opened_at"),
        "email": (find_customer, "customer_id", "email", "created_at"),
        "pair": (find_transactions, "transaction_id", "description", "created_at"),
        "audit": (find_audit_rows, "log_id", "new_values", "changed_at"),
    }
    return union_all(
        find(spark, layout_dir, *key)
        .select(lit(name), *columns)
        .toDF("search_name", "row_id", "row_text", "row_time")
        for (name, (find, *columns)), key in zip(searches.items(), [*keys, (pattern,)])
        if key
    )
