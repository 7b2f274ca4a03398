"""Customer status history (SCD Type 2) rebuilt from the audit log, with outgoing payment totals per period."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, max_by, struct, when

from tallyhouse.functions import documents, or_zero
from tallyhouse.functions.money import total
from tallyhouse.operators.joins import lookup, union_all
from tallyhouse.operators.ordered import RunningAggregate, accumulate
from tallyhouse.plans.lineage import materialize, materialize_result
from tallyhouse.sources.store import read_tables


def extract_status_changes(audit_log: DataFrame) -> DataFrame:
    """Return the ``customer_id``, ``valid_from`` and ``status`` of each audit event that changes a status.

    A delete sets the status to 'deleted'. Events are deduplicated per customer and timestamp by highest ``log_id``.
    """
    action = col("action")
    raw_status = documents.field("payload", "status")
    status = when(action == "DELETE", "deleted").when(
        documents.kind(raw_status) == "string", documents.variant_to_text(raw_status)
    )
    entries = audit_log.filter(
        (col("table_name") == "customers") & action.isin("INSERT", "UPDATE", "DELETE")
    )
    events = materialize(
        documents.with_parsed_json(
            entries.dropna(subset=["record_id", "changed_at"]), payload="new_values"
        )
        .withColumn("status", status)
        .dropna(subset="status")
        .groupBy(
            col("record_id").alias("customer_id"), col("changed_at").alias("valid_from")
        )
        .agg(max_by("status", "log_id").alias("status"))
    )
    running_aggs = {"previous": RunningAggregate(struct("valid_from", "status"), "max")}
    lagged_df = accumulate(
        events, ["customer_id"], ["valid_from"], running_aggs, inclusive=False
    )
    return lagged_df.filter(~col("status").eqNullSafe(col("previous.status"))).drop(
        "previous"
    )


def build_status_periods(
    audit_log: DataFrame, accounts: DataFrame, ledger: DataFrame
) -> DataFrame:
    """Return one row per status period, with the count and sum of the customer's outgoing payments in it.

    Status changes and payments are unioned into one timeline per customer to avoid a range join. The most recent
    change before a row identifies the period that a payment belongs to or that a change closes.
    """
    changes = materialize(extract_status_changes(audit_log))
    customer_ids = changes.select("customer_id").distinct()
    account_owners = lookup(
        accounts.select("account_id", "customer_id"),
        customer_ids,
        "customer_id",
        "left_semi",
    )
    completed_df = ledger.filter(col("status") == "completed").dropna(
        subset="created_at"
    )
    payments = lookup(
        completed_df, account_owners, {"from_account_id": "account_id"}, "inner"
    )
    timeline = materialize(
        union_all(
            [
                changes.select(
                    "customer_id",
                    col("valid_from").alias("at"),
                    col("valid_from").alias("changed_at"),
                ),
                payments.select(
                    "customer_id",
                    col("created_at").alias("at"),
                    "transaction_id",
                    "amount_kzt",
                ),
            ]
        )
    )
    running_aggs = {"valid_from": RunningAggregate("changed_at", "max")}
    period_stats = (
        accumulate(
            timeline,
            ["customer_id"],
            ["at", "transaction_id"],
            running_aggs,
            inclusive=False,
        )
        .groupBy("customer_id", "valid_from")
        .agg(
            F.max("changed_at").alias("valid_to"),
            count("transaction_id").alias("sent_count"),
            total("amount_kzt").alias("sent_kzt"),
        )
    )
    return changes.join(period_stats, ["customer_id", "valid_from"], "left").select(
        "customer_id",
        "valid_from",
        "valid_to",
        "status",
        *[or_zero(c).alias(c) for c in ("sent_count", "sent_kzt")],
    )


def customer_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild each customer's status periods from the audit log, and flag payments sent while not active."""
    tables = read_tables(
        spark, data_dir, "audit_log", "bank_accounts", "bank_transactions"
    )
    periods = materialize_result(spark, lambda: build_status_periods(*tables))
    return periods.withColumn(
        "is_breach", (col("status") != "active") & (col("sent_count") > 0)
    )
