"""Replay a log of interleaved database transactions, applying only committed changes that were not rolled back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    bool_or,
    coalesce,
    col,
    count_if,
    greatest,
    isnull,
    lit,
    min_by,
    struct,
    when,
)

from tallyhouse.functions import is_true, or_zero
from tallyhouse.functions.money import TOTAL_TYPE
from tallyhouse.operators.joins import lookup, union_all
from tallyhouse.operators.ordered import RunningAggregate, RangeSlicer, accumulate
from tallyhouse.plans.lineage import materialize, scratch_scope
from tallyhouse.sources.store import open_store, read_table

CHANGE_OPERATIONS = ("insert", "set", "add", "delete")

_MIN_SEQ = -(2**63)


def get_committed_changes(log: DataFrame) -> DataFrame:
    """Return the committed changes, each with the ``commit_seq`` of its transaction.

    A transaction ends at its first commit or rollback. 'rollback_to' reverts all changes since the latest
    preceding savepoint with that name, and aborts the whole transaction if there is none.
    """
    op, seq = col("op"), col("seq")
    commits = (
        log.filter(op.isin("commit", "rollback"))
        .groupBy("txn_id")
        .agg(
            F.min(seq).alias("commit_seq"),
            min_by(op == "commit", seq).alias("is_commit"),
        )
        .filter("is_commit")
    )
    statements = log.select(
        "seq", "txn_id", "op", "savepoint_name", "account_id", "amount"
    ).distinct()
    statements = materialize(
        lookup(statements, commits.drop("is_commit"), "txn_id", "inner").filter(
            seq < col("commit_seq")
        )
    )

    savepoint_seq = when((op == "savepoint") & col("savepoint_name").isNotNull(), seq)
    savepoint_ops = statements.filter(op.isin("savepoint", "rollback_to"))
    savepoint_ops = accumulate(
        savepoint_ops,
        ["txn_id", "savepoint_name"],
        [seq],
        {"back_to": RunningAggregate(savepoint_seq, "max")},
    )
    # Aborting a transaction is equivalent to rolling back from its commit to its start.
    rollback_ranges = (
        savepoint_ops.filter(op == "rollback_to")
        .select(
            "txn_id",
            when(col("back_to").isNull(), col("commit_seq"))
            .otherwise(seq)
            .alias("seq"),
            coalesce("back_to", lit(_MIN_SEQ)).alias("back_to"),
        )
        .distinct()
    )

    descending_slicer = RangeSlicer(statements, ["txn_id"], [bitwise_not(seq)])
    with_rollback_bounds = descending_slicer.accumulate(
        union_all([statements.filter(op.isin(*CHANGE_OPERATIONS)), rollback_ranges]),
        {"undone_from": RunningAggregate("back_to", "min")},
    )
    committed_changes = with_rollback_bounds.filter(
        op.isNotNull() & ~is_true(col("undone_from") <= seq)
    )
    return committed_changes.select(
        "seq", "txn_id", "op", "account_id", "amount", "commit_seq"
    )


def apply_changes(accounts: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply ``changes`` to ``accounts`` in ``seq`` order. Inserted accounts have only an id and a balance.

    Uses aggregates instead of a row-by-row replay. An account's current record starts at the first insert after
    its latest delete, and its balance is the latest value set from that point on plus any amounts added afterwards.
    """
    op, seq = col("op"), col("seq")
    opening_balances = accounts.select(
        "account_id",
        col("balance").alias("amount"),
        lit("insert").alias("op"),
        lit(_MIN_SEQ).alias("seq"),
    )
    assignment = struct("seq", "amount")
    latest_changes = (
        changes.filter(op.isin("delete", "set"))
        .groupBy("account_id")
        .agg(
            F.max(when(op == "delete", seq)).alias("deleted_at"),
            F.max(when(op == "set", assignment)).alias("set"),
        )
    )
    base_balances = (
        lookup(
            union_all([opening_balances, changes.filter(op == "insert")]),
            latest_changes,
            "account_id",
        )
        .filter(col("account_id").isNotNull() & ~is_true(seq < col("deleted_at")))
        .groupBy("account_id")
        .agg(
            greatest(F.min(assignment), F.max("set")).alias("anchor"),
            F.min(seq).alias("inserted_at"),
        )
    )
    deltas = (
        lookup(changes.filter(op == "add"), base_balances, "account_id", "inner")
        .filter(seq > col("anchor.seq"))
        .groupBy("account_id")
        .agg(
            F.sum("amount").alias("added"),
            bool_or(isnull("amount")).alias("is_unknown"),
        )
    )
    balance = when(~is_true("is_unknown"), col("anchor.amount") + or_zero("added"))
    attribute_columns = [
        name for name in accounts.columns if name not in ("account_id", "balance")
    ]
    retained_attributes = {
        name: when(col("inserted_at") == _MIN_SEQ, col(name))
        for name in attribute_columns
    }
    return (
        base_balances.join(deltas, "account_id", "left")
        .join(accounts, "account_id", "left")
        .withColumns({**retained_attributes, "balance": balance.cast(TOTAL_TYPE)})
        .select(*accounts.columns)
    )


def apply_committed_changes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the statement log onto the account balances, honouring rollbacks and savepoints."""
    store = open_store(spark, data_dir, output_dir)
    if store.begin(
        "apply_committed_changes",
        store.input_locations("bank_accounts") + store.locations("change_log"),
    ):
        with scratch_scope(spark):
            changes = materialize(get_committed_changes(store.read("change_log")))
            store.replace(
                "bank_accounts", apply_changes(store.read("bank_accounts"), changes)
            )
        store.commit("apply_committed_changes")
    return store.read("bank_accounts").select("account_id", "balance")


def find_write_contention(log: DataFrame) -> DataFrame:
    """Find accounts that a transaction started writing to while another writer's transaction was still open.

    Avoids a self-join by keeping a running count per account: +1 at a transaction's first write and -1 at its end.
    """
    op, seq = col("op"), col("seq")
    txn_ends = (
        log.filter(op.isin("commit", "rollback"))
        .groupBy("txn_id")
        .agg(F.min(seq).alias("ended"))
    )
    writes = log.filter(op.isin(*CHANGE_OPERATIONS)).dropna(subset="account_id")
    writers = lookup(
        writes.groupBy("txn_id", "account_id").agg(F.min(seq).alias("started")),
        txn_ends,
        "txn_id",
    )
    events = materialize(
        writers.filter(~is_true(col("started") > col("ended")))
        .selectExpr("account_id", "stack(2, started, 1, ended, -1) AS (seq, change)")
        .dropna(subset="seq")
    )
    is_start = col("change") == 1
    is_contended = is_start & (col("open_writers") > 1)
    return (
        accumulate(
            events, ["account_id"], [seq], {"open_writers": RunningAggregate("change")}
        )
        .groupBy("account_id")
        .agg(
            count_if(is_start).alias("writer_count"),
            count_if(is_contended).alias("contended_count"),
            F.sum("change").alias("unfinished_count"),
            F.max("open_writers").alias("peak_writers"),
            F.min(when(is_contended, seq)).alias("first_conflict_seq"),
        )
        .filter(col("contended_count") > 0)
    )


def account_write_contention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts written by concurrent transactions, which risk lock waits or lost updates."""
    return find_write_contention(read_table(spark, data_dir, "change_log"))
