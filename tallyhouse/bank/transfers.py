"""Transfer requests: validation, currency conversion, and a standalone job for each settlement rule.

Requests are applied in order of ``requested_at``, then ``seq``. Redelivered requests are deduplicated.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import ceil, coalesce, col, count_if, lit, try_divide, when

from tallyhouse.bank import outcomes
from tallyhouse.bank.accounts import (
    build_account_lookup,
    apply_balance_movements,
    with_source_and_target_accounts,
    with_receiver,
    with_sender,
)
from tallyhouse.bank.lookups import with_day
from tallyhouse.bank.rates import with_exchange_rate
from tallyhouse.functions import is_true, or_zero
from tallyhouse.functions.dates import day_of
from tallyhouse.functions.money import TOTAL_TYPE, round_to_cents, total
from tallyhouse.operators.changes import filter_new_rows, with_sequential_ids
from tallyhouse.operators.joins import lookup, within_range
from tallyhouse.operators.replay import ACCEPTED
from tallyhouse.operators.settlement import VERDICTS, settle
from tallyhouse.plans.lineage import materialize, materialize_result, scratch_scope
from tallyhouse.sources.schemas import schema_of
from tallyhouse.sources.store import Store, open_store, read_tables


@dataclass(frozen=True)
class TransferPolicy:
    """Options that enable stricter transfer rules.

    ``strict`` rejects self-transfers and non-positive amounts. ``convert_legs`` converts each leg to its
    account's currency; otherwise both balances change by the requested amount, regardless of currency.
    """

    strict: bool = False
    convert_legs: bool = False


def get_transfer_requests(requests: DataFrame, *columns: str) -> DataFrame:
    """Return deduplicated transfer requests with ``seq``, ``requested_at`` and the given columns."""
    return (
        requests.filter(col("kind") == outcomes.TRANSFER)
        .select("seq", "requested_at", *columns)
        .distinct()
    )


def party_rejection_reason() -> Column:
    """Return the rejection reason from the account and sender checks, or null if they pass. A null status passes."""
    return (
        when(col("source_id").isNull(), outcomes.NO_SOURCE)
        .when(col("target_id").isNull(), outcomes.NO_DESTINATION)
        .when(col("status") != "active", outcomes.SENDER_INACTIVE)
    )


def with_daily_limit_columns(
    transfers: DataFrame, ledger: DataFrame, requests: DataFrame
) -> DataFrame:
    """Add ``value_kzt``, ``day_total`` (the total already in the ledger), ``spend`` and ``limit_margin``.

    Only ledger rows within the date range of ``requests`` are read.
    """
    daily_totals = (
        within_range(
            with_day(ledger),
            requests.select(day_of("requested_at").alias("day")),
            "day",
        )
        .groupBy(col("from_account_id").alias("source_id"), "day")
        .agg(total("amount_kzt").alias("day_total"))
    )
    value_kzt = col("amount") * col("rate")
    day_total = or_zero("day_total")
    # The limit and total are whole cents, so the unrounded value is within the limit if and only if its ceiling is.
    margin = col("daily_limit_kzt") - day_total - ceil(value_kzt, 2)
    return lookup(
        transfers.withColumn("day", day_of("requested_at")),
        daily_totals,
        ["source_id", "day"],
    ).withColumns(
        {
            "value_kzt": value_kzt,
            "day_total": day_total,
            "spend": round_to_cents(value_kzt),
            "limit_margin": when(~col("ignore_daily_limit"), margin),
        }
    )


def prepare_transfer_payments(
    requests: DataFrame,
    store: Store,
    policy: TransferPolicy,
    spend_table: str = "bank_transactions",
) -> DataFrame:
    """Prepare transfer requests for settlement, adding any ``refusal``, the required funds and the leg amounts.

    Prior spend per account is read from ``spend_table``: either the ledger or its totals per ``day``.
    """
    accounts = store.read("bank_accounts")
    rates = store.read("exchange_rates")
    transfers = get_transfer_requests(
        requests,
        "kind",
        "from_account",
        "to_account",
        "amount",
        "currency",
        "description",
        "ignore_daily_limit",
    )
    transfers = with_receiver(
        with_sender(transfers, accounts, store.read("bank_customers")), accounts
    )
    transfers = with_exchange_rate(transfers, rates, "requested_at")
    transfers = with_daily_limit_columns(transfers, store.read(spend_table), requests)
    amount = col("amount")
    for account_col, leg_col in (("source_id", "debit"), ("target_id", "credit")):
        if policy.convert_legs:
            transfers = _with_converted_leg(
                transfers, accounts, rates, account_col, leg_col
            )
        else:
            transfers = transfers.withColumn(leg_col, amount)
    is_strict = lit(policy.strict)
    rejection_reason = coalesce(
        when(amount.isNull() | (is_strict & (amount <= 0)), outcomes.INVALID_AMOUNT),
        party_rejection_reason(),
        when(
            is_strict & (col("source_id") == col("target_id")), outcomes.SELF_TRANSFER
        ),
    )
    is_rate_missing = (
        col("rate").isNull() | col("debit").isNull() | col("credit").isNull()
    )
    late_rejection_reason = when(is_rate_missing, outcomes.NO_RATE)
    return transfers.withColumns(
        {
            "line_no": lit(0),
            "refusal": rejection_reason,
            "need": col("debit"),
            "late_refusal": late_rejection_reason,
        }
    ).drop("day", "rate_id", "ignore_daily_limit")


def _with_converted_leg(
    transfers: DataFrame,
    accounts: DataFrame,
    rates: DataFrame,
    account_col: str,
    leg_col: str,
) -> DataFrame:
    currencies = accounts.select(
        col("account_id").alias(account_col), col("currency").alias("held")
    )
    priced_df = with_exchange_rate(
        lookup(transfers, currencies, account_col),
        rates,
        "requested_at",
        "held",
        "held_rate",
    )
    converted_amount = round_to_cents(try_divide("value_kzt", "held_rate"))
    leg_amount = when(col("held") == col("currency"), col("amount")).otherwise(
        converted_amount
    )
    return priced_df.select(*transfers.columns, leg_amount.alias(leg_col))


def get_unprocessed_transfers(
    store: Store, processed_table: str, *columns: str
) -> DataFrame | None:
    """Return the transfer requests not yet in ``processed_table``, or None if it exists and contains them all."""
    transfers = get_transfer_requests(store.read("payment_requests"), *columns)
    if not store.has(processed_table):
        return transfers
    transfers = filter_new_rows(store.read(processed_table), transfers, "seq")
    return None if transfers.isEmpty() else transfers


def validate_transfers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Screen transfers for unknown or inactive accounts and inactive senders, auditing each rejection.

    Runs are incremental: each processes only the transfers that have arrived since the last.
    """
    store = open_store(spark, data_dir, output_dir)
    audit_cols = ["table_name", "action", "record_id", "new_values"]
    transfers = get_unprocessed_transfers(
        store, "transfer_screening", "from_account", "to_account"
    )
    if transfers is not None:
        accounts = store.read("bank_accounts")
        audit_entry = outcomes.build_audit_entry(
            [outcomes.NO_SOURCE, outcomes.NO_DESTINATION, outcomes.SENDER_INACTIVE]
        )
        screened_df = store.append(
            "transfer_screening",
            with_receiver(
                with_sender(transfers, accounts, store.read("bank_customers")), accounts
            )
            .withColumn("outcome", coalesce(party_rejection_reason(), lit("OK")))
            .withColumn("entry", audit_entry)
            .select(
                "seq", "outcome", col("requested_at").alias("changed_at"), "entry.*"
            ),
        )
        rejected_df = screened_df.filter(col("outcome") != "OK").withColumn(
            "changed_by", lit("validate_transfers")
        )
        store.create("audit_log", schema_of("audit_log"))
        audit_entries = with_sequential_ids(
            rejected_df, store.read("audit_log"), ["changed_at", "seq"]
        )
        store.append("audit_log", audit_entries.drop("seq", "outcome"))
        store.commit()
    return store.read("transfer_screening").select("seq", "outcome", *audit_cols)


def convert_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each transfer to the base currency at the exchange rate in effect when it was requested."""
    requests, rates = read_tables(spark, data_dir, "payment_requests", "exchange_rates")
    priced_df = with_exchange_rate(
        get_transfer_requests(requests, "amount", "currency"), rates, "requested_at"
    )
    return priced_df.select(
        "seq",
        "rate_id",
        "rate",
        round_to_cents(col("amount") * col("rate")).alias("amount_kzt"),
    )


def guarded_debits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply each account's debits in order, rejecting those with insufficient funds and ignoring credits.

    A rejected debit consumes no funds: from 100, debits of 80, 30 and 20 are accepted, rejected and accepted.
    """
    tables = read_tables(spark, data_dir, "payment_requests", "bank_accounts")
    return materialize_result(spark, lambda: _validate_debits(*tables))


def _validate_debits(requests: DataFrame, accounts: DataFrame) -> DataFrame:
    source_accounts = build_account_lookup(
        accounts, source_id="account_id", balance="balance"
    )
    debits = get_transfer_requests(requests, "from_account", "amount")
    debits = materialize(
        lookup(debits, source_accounts, {"from_account": "account_number"}).drop(
            "from_account"
        )
    )
    is_accepted = is_true(col("verdict") == ACCEPTED)
    balance_after = (
        col("balance") + col("moved_before") - or_zero(when(is_accepted, col("amount")))
    )
    # A debit with a null amount has no effect, but is still settled in order to get its running balance.
    steps = debits.filter(col("balance").isNotNull()).withColumns(
        {"debit": or_zero("amount"), "funds_margin": col("balance") - col("amount")}
    )
    return (
        settle(steps)
        .annotate(debits, positions_of=VERDICTS)
        .select(
            "seq",
            col("source_id").alias("account_id"),
            (is_accepted & col("amount").isNotNull()).alias("accepted"),
            balance_after.cast(TOTAL_TYPE).alias("balance_after"),
        )
    )


def daily_limit_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check transfers against the daily limit only, given what the account has already sent that day.

    The limit is inclusive. A transfer that bypasses the limit still counts toward it for later transfers.
    """
    tables = read_tables(
        spark,
        data_dir,
        "payment_requests",
        "bank_accounts",
        "bank_customers",
        "exchange_rates",
        "bank_transactions",
    )
    return materialize_result(spark, lambda: _check_limits(*tables))


def _check_limits(
    requests: DataFrame,
    accounts: DataFrame,
    customers: DataFrame,
    rates: DataFrame,
    ledger: DataFrame,
) -> DataFrame:
    transfers = get_transfer_requests(
        requests, "from_account", "amount", "currency", "ignore_daily_limit"
    )
    priced_df = with_exchange_rate(
        with_sender(transfers, accounts, customers), rates, "requested_at"
    )
    steps = materialize(
        with_daily_limit_columns(priced_df, ledger, requests)
        .filter(col("source_id").isNotNull() & col("value_kzt").isNotNull())
        .select(
            "seq", "requested_at", "source_id", "day_total", "spend", "limit_margin"
        )
    )
    return (
        settle(steps)
        .annotate(steps, positions_of=VERDICTS)
        .select(
            "seq",
            col("source_id").alias("account_id"),
            (col("day_total") + col("spent_before"))
            .cast(TOTAL_TYPE)
            .alias("total_before"),
            (col("verdict") == ACCEPTED).alias("allowed"),
        )
    )


def transfer_if_sufficient(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Settle transfers with only the sufficient-funds check, and return every account's closing balance.

    Credits can fund later debits. A transfer to an unknown account still debits the source. The updated
    accounts are committed together with ``refused_transfers``, which records each rejection reason.
    """
    store = open_store(spark, data_dir, output_dir)
    input_locations = store.input_locations("bank_accounts") + store.locations(
        "payment_requests"
    )
    if store.begin("transfer_if_sufficient", input_locations):
        with scratch_scope(spark):
            _settle_with_balance_check(store)
        store.commit("transfer_if_sufficient")
    counts = store.read("transfer_counts")
    return (
        store.read("bank_accounts")
        .join(counts, "account_id", "left")
        .select(
            "account_id",
            col("balance").alias("closing_balance"),
            *[
                or_zero(name).alias(name)
                for name in ("accepted_count", "refused_count")
            ],
        )
    )


def _settle_with_balance_check(store: Store) -> None:
    accounts = store.read("bank_accounts")
    requests = get_transfer_requests(
        store.read("payment_requests"), "from_account", "to_account", "amount"
    )
    amount = col("amount")
    transfers = materialize(
        with_source_and_target_accounts(requests, accounts)
    ).withColumns(
        {"debit": amount, "credit": amount, "funds_margin": col("balance") - amount}
    )
    rejection_reason = (
        when(amount.isNull(), "invalid_amount")
        .when(col("source_id").isNull(), "unknown_source")
        .when(col("balance").isNull(), "unknown_balance")
        .when(col("verdict") != ACCEPTED, "insufficient_funds")
    )
    settlement = settle(transfers.filter(col("funds_margin").isNotNull()))
    settled_df = materialize(
        settlement.annotate(transfers).withColumn("reason", rejection_reason)
    )
    is_rejected = col("reason").isNotNull()
    store.write(
        replace={
            "bank_accounts": apply_balance_movements(
                accounts, settled_df.filter(~is_rejected)
            ).select(*accounts.columns),
            "refused_transfers": settled_df.filter(is_rejected).select(
                *requests.columns, "reason"
            ),
            "transfer_counts": settled_df.groupBy(
                col("source_id").alias("account_id")
            ).agg(
                count_if(~is_rejected).alias("accepted_count"),
                count_if(is_rejected).alias("refused_count"),
            ),
        }
    )
