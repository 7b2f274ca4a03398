"""Settle the payment queue and atomically publish the balances, ledger and audit log.

Every settled request and payroll line gets a row in ``payment_journal``, from which the other outputs are derived.
Requests already in the journal are skipped, so runs are idempotent and can process new requests incrementally.
"""

from __future__ import annotations

from collections.abc import Collection
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, min_by, when
from pyspark.sql.types import StructType

from tallyhouse.bank import outcomes
from tallyhouse.bank.accounts import apply_balance_movements
from tallyhouse.bank.outcomes import SALARY_BATCH, SUCCESS, TRANSFER
from tallyhouse.bank.payroll import (
    build_batch_results,
    compute_rounding_corrections,
    prepare_payroll_payments,
)
from tallyhouse.bank.reports import REPORT_TIME, SALARY_SUMMARY, stage_reports
from tallyhouse.bank.transfers import TransferPolicy, prepare_transfer_payments
from tallyhouse.errors import NotConverged
from tallyhouse.functions import is_true, or_zero
from tallyhouse.functions.dates import day_of
from tallyhouse.functions.money import MONEY_TYPE, TOTAL_TYPE
from tallyhouse.operators import replay
from tallyhouse.operators.changes import filter_new_rows, update_by_key
from tallyhouse.operators.columns import conform_to_schema
from tallyhouse.operators.joins import union_all, within_range
from tallyhouse.operators.ordered import RunningAggregate, RangeSlicer
from tallyhouse.operators.settlement import (
    MAX_ITERATIONS,
    QUEUE_ORDER,
    REJECTION_VERDICTS,
    Settlement,
    settle,
)
from tallyhouse.plans.actions import run_concurrently
from tallyhouse.plans.lineage import (
    materialize,
    materialize_with_metrics,
    scratch_scope,
)
from tallyhouse.sources.schemas import schema_of
from tallyhouse.sources.serials import IdSequence
from tallyhouse.sources.store import Store, open_store

JOURNAL_TABLE = "payment_journal"
BATCH_RESULTS_TABLE = "payroll_results"
_TABLE_BY_ID_COLUMN = {"transaction_id": "bank_transactions", "log_id": "audit_log"}

# Schema of a transfer, batch or payroll line before settlement. In the journal, ``balance`` and ``day_total`` hold
# the values at the time of rejection for payments that failed the funds or limit check, and are null otherwise.
_PAYMENT_SCHEMA = """
    seq bigint, line_no int, kind string, requested_at timestamp_ntz, from_account string, to_account string,
    iin string, amount decimal(18,2), currency string, description string, source_id bigint,
    target_id bigint, customer_id bigint, status string, balance decimal(38,2), day_total decimal(38,2),
    daily_limit_kzt decimal(18,2), rate decimal(18,6), value_kzt decimal(38,8), need decimal(38,2),
    debit decimal(18,2), credit decimal(18,2), spend decimal(38,2), limit_margin decimal(38,2),
    refusal string, late_refusal string, is_half_cent boolean"""


def settle_requests(
    store: Store,
    requests: DataFrame,
    kinds: Collection[str] = (TRANSFER, SALARY_BATCH),
    policy: TransferPolicy = TransferPolicy(),
    sent_table: str = "bank_transactions",
) -> bool:
    """Settle new requests of the given kinds and stage all outputs for the store's next commit.

    Return ``False`` without writing anything if all requests are already in the journal.
    """
    requests = requests.filter(col("kind").isin(*kinds))
    accounts = store.read("bank_accounts")
    with scratch_scope(store.spark):
        if store.has(JOURNAL_TABLE):
            requests = materialize(
                filter_new_rows(
                    store.read(JOURNAL_TABLE).filter(col("line_no") == 0),
                    requests,
                    "seq",
                )
            )
            if requests.isEmpty():
                return False
        store.create("audit_log", schema_of("audit_log"))
        prepared_payments = (
            [prepare_transfer_payments(requests, store, policy, sent_table)]
            if TRANSFER in kinds
            else []
        )
        prepared_payments += (
            [prepare_payroll_payments(requests, store)] if SALARY_BATCH in kinds else []
        )
        payments = union_all(
            conform_to_schema(rows, StructType.fromDDL(_PAYMENT_SCHEMA))
            for rows in prepared_payments
        )
        payments, settlement = _settle_payments(payments, accounts)
        id_lookups = [
            partial(IdSequence, store, table) for table in _TABLE_BY_ID_COLUMN.values()
        ]
        slicer, *id_sequences = run_concurrently(
            store.spark, [partial(RangeSlicer, payments, [], QUEUE_ORDER), *id_lookups]
        )
        _write_settled_payments(
            store,
            _with_ids(_with_outcome(payments, settlement), slicer, id_sequences),
            id_sequences,
            SALARY_BATCH in kinds,
        )
    return True


def _write_settled_payments(
    store: Store,
    settled_payments: DataFrame,
    id_sequences: list[IdSequence],
    has_batches: bool,
) -> None:
    """Append settled payments to the journal, then write the resulting balance updates, ledger rows and audit rows."""
    observation = Observation()
    accounts = store.read("bank_accounts")
    has_overflow = count("amount_kzt") > count(col("amount_kzt").try_cast(MONEY_TYPE))
    metrics = [
        has_overflow.alias("too_wide"),
        *(F.max(name).alias(name) for name in _TABLE_BY_ID_COLUMN),
    ]
    journal = store.append(
        JOURNAL_TABLE, settled_payments.observe(observation, *metrics)
    )
    successful_payments = journal.filter(col("outcome") == SUCCESS)
    # Widen the ledger's declared decimal type only if a converted amount would overflow it.
    ledger_rows = build_ledger_rows(
        successful_payments, TOTAL_TYPE if observation.get["too_wide"] else MONEY_TYPE
    )
    rows_to_append = {
        "bank_transactions": ledger_rows,
        "audit_log": build_audit_rows(journal).drop("seq"),
    }
    if has_batches:
        rows_to_append[BATCH_RESULTS_TABLE] = build_batch_results(journal)
    updated_accounts = (
        apply_balance_movements(accounts, successful_payments)
        .filter(col("debits") != col("credits"))
        .select(*accounts.columns)
    )
    store.create("bank_accounts", accounts.schema)
    writes = [
        partial(store.upsert, "bank_accounts", updated_accounts, ["account_id"]),
        partial(store.write, append=rows_to_append),
    ]
    run_concurrently(store.spark, writes)
    for name, id_sequence in zip(_TABLE_BY_ID_COLUMN, id_sequences):
        id_sequence.save(observation.get[name])


def _build_settlement_steps(payments: DataFrame) -> DataFrame:
    """Convert payments to settlement steps.

    Rejected payroll lines are included to determine whether their batch ran. Payments with a ``late_refusal``
    are included because an insufficient-funds rejection takes precedence. Neither affects any balance.
    """
    passed_prechecks = col("refusal").isNull()
    can_move_funds = passed_prechecks & col("late_refusal").isNull()
    return payments.filter(passed_prechecks | (col("line_no") > 0)).select(
        *QUEUE_ORDER,
        "source_id",
        when(passed_prechecks, col("balance") - col("need")).alias("funds_margin"),
        *[
            when(can_move_funds, col(name)).alias(name)
            for name in ("target_id", "limit_margin")
        ],
        *[
            or_zero(when(can_move_funds, col(name))).alias(name)
            for name in ("debit", "credit", "spend")
        ],
    )


def _settle_payments(
    payments: DataFrame, accounts: DataFrame
) -> tuple[DataFrame, Settlement]:
    """Settle the payments and return them with rounding-corrected credits, along with the settlement."""
    payments, payment_metrics = materialize_with_metrics(
        payments,
        lines=count_if(col("line_no") > 0),
        half_cents=count_if("is_half_cent"),
    )
    settlement = settle(
        _build_settlement_steps(payments)
        if payment_metrics["lines"]
        else _build_settlement_steps(payments).drop("line_no")
    )
    if not payment_metrics["half_cents"]:
        return payments, settlement
    # Each iteration permanently fixes the earliest incorrectly rounded credit in each group of accounts.
    for _ in range(MAX_ITERATIONS):
        corrections = compute_rounding_corrections(
            payments, settlement.credits(), accounts
        )
        materialized_corrections, correction_metrics = materialize_with_metrics(
            corrections, count=count("*")
        )
        if not correction_metrics["count"]:
            return payments, settlement
        payments = materialize(
            update_by_key(
                payments,
                materialized_corrections.drop("account_id"),
                ["seq", "line_no"],
            )
        )
        settlement = settlement.revised(
            _build_settlement_steps(payments), materialized_corrections
        )
    raise NotConverged(
        f"half cents are still rounded wrongly after {MAX_ITERATIONS} passes"
    )


def _with_ids(
    settled_payments: DataFrame, slicer: RangeSlicer, id_sequences: list[IdSequence]
) -> DataFrame:
    """Assign a ``transaction_id`` to each successful payment and a ``log_id`` to each attempt, in queue order."""
    needs_id = {
        "transaction_id": col("outcome") == SUCCESS,
        "log_id": (col("kind") != SALARY_BATCH) & (col("outcome") != outcomes.NO_PAYEE),
    }
    running_counts = {
        name: RunningAggregate(condition.cast("int"))
        for name, condition in needs_id.items()
    }
    return slicer.accumulate(settled_payments, running_counts).withColumns(
        {
            name: when(needs_id[name], col(name) + id_sequence.last)
            for name, id_sequence in zip(_TABLE_BY_ID_COLUMN, id_sequences)
        }
    )


def _with_outcome(payments: DataFrame, settlement: Settlement) -> DataFrame:
    """Add each payment's ``outcome`` and drop the lines of batches that did not run."""
    verdict = col("verdict")
    is_batch = col("kind") == SALARY_BATCH
    outcome = (
        when(col("refusal").isNotNull(), col("refusal"))
        .when(
            is_batch & (verdict == replay.NO_FUNDS), outcomes.BATCH_INSUFFICIENT_FUNDS
        )
        .when(is_batch, outcomes.BATCH_DONE)
        .when(verdict == replay.NO_FUNDS, outcomes.INSUFFICIENT_FUNDS)
        .when(col("late_refusal").isNotNull(), col("late_refusal"))
        .when(verdict == replay.OVER_LIMIT, outcomes.LIMIT_EXCEEDED)
        .otherwise(SUCCESS)
    )
    return (
        settlement.annotate(payments, positions_of=REJECTION_VERDICTS)
        .filter(~is_true(verdict == replay.SKIPPED))
        .withColumns(
            {
                "outcome": outcome,
                "day": day_of("requested_at"),
                "amount_kzt": when(outcome == SUCCESS, col("spend")),
                "balance": col("balance") + col("moved_before"),
                "day_total": col("day_total") + col("spent_before"),
            }
        )
        .drop("verdict", "moved_before", "spent_before")
        .drop("spend", "limit_margin", "refusal", "late_refusal", "is_half_cent")
    )


def build_ledger_rows(successful_payments: DataFrame, money_type: str) -> DataFrame:
    """Build a ledger row for each successful payment in the journal, timestamped with its request time."""
    return successful_payments.select(
        "transaction_id",
        col("source_id").alias("from_account_id"),
        col("target_id").alias("to_account_id"),
        "amount",
        "currency",
        col("rate").alias("exchange_rate"),
        col("amount_kzt").cast(money_type),
        lit("transfer").alias("type"),
        lit("completed").alias("status"),
        col("requested_at").alias("created_at"),
        col("requested_at").alias("completed_at"),
        "description",
    )


def build_audit_rows(journal: DataFrame) -> DataFrame:
    """Build an audit row, including ``seq``, for each successful or failed transfer attempt in the journal."""
    return (
        journal.filter(col("log_id").isNotNull())
        .withColumn("entry", outcomes.build_audit_entry())
        .select(
            "seq",
            "log_id",
            "entry.*",
            lit("process_transfer").alias("changed_by"),
            col("requested_at").alias("changed_at"),
        )
    )


def _run_queue(
    store: Store, kinds: Collection[str], policy: TransferPolicy = TransferPolicy()
) -> int:
    """Settle and commit new requests in the queue, and return the latest settlement number."""
    if settle_requests(store, store.read("payment_requests"), kinds, policy):
        store.commit("settlement", store.version)
    return store.steps.get("settlement", 0)


def process_transfers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
    convert_legs: bool = False,
) -> DataFrame:
    """Settle queued transfers in order and atomically publish balances, ledger rows and audit rows.

    The first failed check determines the outcome: missing amount, no active source (A001) or destination (A002),
    inactive sender (A003), insufficient funds (A004), no exchange rate (A006), daily limit exceeded (A005). A null
    status, balance or limit passes its check. See ``TransferPolicy`` for ``strict`` and ``convert_legs``.
    """
    store = open_store(spark, data_dir, output_dir)
    _run_queue(store, [TRANSFER], TransferPolicy(strict, convert_legs))
    return (
        store.read(JOURNAL_TABLE)
        .filter(col("kind") == TRANSFER)
        .select("seq", "outcome", "amount_kzt")
    )


def transfer_audit_trail(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Settle queued transfers and return the audit log row for each.

    Each row records either the new ledger entry or the failed check and the balance, total or status it evaluated.
    """
    store = open_store(spark, data_dir, output_dir)
    _run_queue(store, [TRANSFER])
    settled_transfers = (
        store.read(JOURNAL_TABLE)
        .filter(col("kind") == TRANSFER)
        .select("log_id", "seq", "outcome")
    )
    return settled_transfers.join(
        within_range(store.read("audit_log"), settled_transfers, "log_id"), "log_id"
    )


def process_salary_batches(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Process queued payroll batches in order and report the failed payments.

    An entire batch is rejected if it has no active source account, its payments are malformed, or its total
    exceeds the balance. Otherwise its payments succeed or fail individually. Balances, ledger, audit log,
    results and the refreshed salary summary are published atomically.
    """
    store = open_store(spark, data_dir, output_dir)
    if settle_requests(store, store.read("payment_requests"), [SALARY_BATCH]):
        SALARY_SUMMARY.stage(store)
        store.commit("settlement", store.version)
    results = (
        store.read(BATCH_RESULTS_TABLE)
        if store.has(BATCH_RESULTS_TABLE)
        else build_batch_results(store.read(JOURNAL_TABLE))
    )
    return results.drop("result")


def process_payment_queue(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = REPORT_TIME,
) -> DataFrame:
    """Run the full pipeline: settle transfers and payroll together in queue order, then refresh the four reports.

    Return each request's outcome, successful and failed payment counts, and total paid. A run interrupted
    after settlement resumes at the report refresh.
    """
    store = open_store(spark, data_dir, output_dir)
    settlement_number = _run_queue(store, [TRANSFER, SALARY_BATCH])
    if not store.is_done("reports", settlement_number):
        with scratch_scope(spark):
            stage_reports(store, as_of)
        store.commit("reports", settlement_number)
    is_payment = col("kind") != SALARY_BATCH
    is_successful = col("outcome") == SUCCESS
    return (
        store.read(JOURNAL_TABLE)
        .groupBy("seq")
        .agg(
            min_by("kind", "line_no").alias("kind"),
            min_by("outcome", "line_no").alias("outcome"),
            count_if(is_successful).alias("successful_count"),
            count_if(is_payment & ~is_successful).alias("failed_count"),
            F.sum("amount_kzt").alias("amount_kzt"),
        )
    )
