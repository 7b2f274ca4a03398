"""Payment outcome codes, with their error messages and audit log entries."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    map_from_arrays,
    replace,
    struct,
    try_element_at,
    when,
)

from tallyhouse.bank.rates import BASE_CURRENCY
from tallyhouse.functions import ColumnOrName, documents

TRANSFER = "transfer"
SALARY_BATCH = "salary_batch"
SALARY_LINE = "salary_line"

SUCCESS = "SUCCESS"
INVALID_AMOUNT = "INVALID_AMOUNT"
SELF_TRANSFER = "SELF_TRANSFER"
NO_SOURCE = "A001"
NO_DESTINATION = "A002"
SENDER_INACTIVE = "A003"
INSUFFICIENT_FUNDS = "A004"
LIMIT_EXCEEDED = "A005"
NO_RATE = "A006"
NO_PAYEE = "NO_PAYEE"
TOO_LARGE = "TOO_LARGE"

BATCH_DONE = "DONE"
BATCH_NO_ACCOUNT = "NO_ACCOUNT"
BATCH_BAD_PAYMENTS = "BAD_PAYMENTS"
BATCH_INSUFFICIENT_FUNDS = "NO_FUNDS"

# Client-facing error messages; {0} is a placeholder for the payment's currency or the payee's national ID.
ERROR_MESSAGES = {
    INVALID_AMOUNT: "Invalid amount",
    SELF_TRANSFER: "Source and destination are the same account",
    SENDER_INACTIVE: "Customer not active",
    INSUFFICIENT_FUNDS: "Insufficient funds",
    TOO_LARGE: "numeric field overflow",
    NO_RATE: "No exchange rate for {0} to " + BASE_CURRENCY,
    NO_PAYEE: "No active account for IIN {0}",
}


def error_message() -> Column:
    """Return the error message for a payment's ``outcome``, or null if it has none."""
    messages = map_from_arrays(
        lit(list(ERROR_MESSAGES)), lit(list(ERROR_MESSAGES.values()))
    )
    placeholder_value = when(col("outcome") == NO_PAYEE, col("iin")).otherwise(
        col("currency")
    )
    return replace(
        try_element_at(messages, "outcome"),
        lit("{0}"),
        coalesce(placeholder_value, lit("<NULL>")),
    )


def build_audit_entry(possible_outcomes: Collection[str] | None = None) -> Column:
    """Build a struct of the audit log's ``table_name``, ``action``, ``record_id`` and ``new_values``.

    The entry records a payment's ``outcome`` and the inputs to the check that determined it. If
    ``possible_outcomes`` is given, the input only needs the columns used by those outcomes.
    """

    def build_entry(
        table: str,
        action: str,
        record_id_column: str | None,
        /,
        **payload: ColumnOrName,
    ) -> Column:
        return struct(
            lit(table).alias("table_name"),
            lit(action).alias("action"),
            (
                col(record_id_column) if record_id_column else lit(None).cast("bigint")
            ).alias("record_id"),
            documents.build_json_object(**payload).alias("new_values"),
        )

    success_payload = {
        "transaction_id": "transaction_id",
        "from": "source_id",
        "to": "target_id",
        "amount": "amount",
    }
    limit_payload = {
        "today_total": "day_total",
        "current": "value_kzt",
        "limit": "daily_limit_kzt",
    }
    error_payload = {
        "from": "from_account",
        "to": "to_account",
        "error": error_message(),
    }
    # Map each outcome to its audited table, action, record ID column and payload.
    entries = {
        (SUCCESS,): build_entry(
            "transactions", "INSERT", "transaction_id", **success_payload
        ),
        (NO_SOURCE,): build_entry(
            "accounts", "FAILED_FROM", None, from_account="from_account"
        ),
        (NO_DESTINATION,): build_entry(
            "accounts", "FAILED_TO", None, to_account="to_account"
        ),
        (SENDER_INACTIVE,): build_entry(
            "customers", "FAILED_STATUS", "customer_id", status="status"
        ),
        (INSUFFICIENT_FUNDS,): build_entry(
            "accounts", "FAILED_FUNDS", "source_id", balance="balance", need="need"
        ),
        (LIMIT_EXCEEDED,): build_entry(
            "customers", "FAILED_LIMIT", "customer_id", **limit_payload
        ),
        (NO_RATE, INVALID_AMOUNT, SELF_TRANSFER, TOO_LARGE): build_entry(
            "transactions", "EXCEPTION", None, **error_payload
        ),
    }
    applicable_codes = [
        codes
        for codes in entries
        if possible_outcomes is None or not set(codes).isdisjoint(possible_outcomes)
    ]
    return coalesce(
        *[
            when(col("outcome").isin(*codes), entries[codes])
            for codes in applicable_codes
        ]
    )
