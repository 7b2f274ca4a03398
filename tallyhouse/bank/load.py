"""Load the bank's raw extracts, enforcing their declared schemas and validation rules."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tallyhouse.errors import InputChanged
from tallyhouse.operators.constraints import (
    Check,
    ForeignKey,
    Tables,
    Unique,
    ValidJson,
    max_length,
    one_of,
)
from tallyhouse.operators.joins import union_all
from tallyhouse.operators.profiles import checksum
from tallyhouse.plans.actions import run_concurrently
from tallyhouse.plans.lineage import scratch_scope
from tallyhouse.sources.loading import (
    validate_and_insert,
    validate_and_load,
    quarantine_table_name,
)
from tallyhouse.sources.schemas import BANK_TABLES
from tallyhouse.sources.store import (
    Store,
    has_table,
    open_store,
    read_verified_tables,
    table_locations,
)

# Allowed values for customer status and account currency.
CUSTOMER_STATUSES = ("active", "blocked", "frozen")
ACCOUNT_CURRENCIES = ("KZT", "USD", "EUR", "RUB")

# Validation rules per table. Order matters: a row's verdict is the first rule it violates.
RULES = {
    "bank_customers": [
        max_length("bad_iin", 12, "iin"),
        one_of("bad_status", "status", CUSTOMER_STATUSES),
        Unique("duplicate_iin", ("iin",)),
    ],
    "bank_accounts": [
        one_of("bad_currency", "currency", ACCOUNT_CURRENCIES),
        Unique("duplicate_number", ("account_number",)),
        ForeignKey("orphan", "customer_id", "bank_customers"),
    ],
    "bank_transactions": [
        ForeignKey("orphan", "from_account_id", "bank_accounts"),
        ForeignKey("orphan", "to_account_id", "bank_accounts"),
    ],
    "audit_log": [
        ValidJson("bad_json", "old_values"),
        ValidJson("bad_json", "new_values"),
    ],
}
# Incremental deliveries use the same rules, but report every check constraint violation as "bad_value".
DELIVERY_RULES = {
    table: [
        replace(rule, name="bad_value") if isinstance(rule, Check) else rule
        for rule in rules
    ]
    for table, rules in RULES.items()
}


def bank_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the five bank tables, quarantine invalid rows, and return row counts per table and verdict."""
    store = open_store(spark, None, output_dir)
    if store.begin("bank_load", table_locations(spark, data_dir, *BANK_TABLES)):
        validate_and_load(
            store,
            read_verified_tables(spark, data_dir, BANK_TABLES),
            RULES,
            "quarantine",
        )
        store.commit("bank_load")
    verdicts = []
    for table in BANK_TABLES:
        for rows in (
            store.read(table).withColumn("verdict", lit("loaded")),
            store.read(quarantine_table_name(table)),
        ):
            verdicts.append(
                rows.select(
                    lit(table).alias("table_name"), "verdict", rows[0].alias("id")
                )
            )
    return (
        union_all(verdicts)
        .groupBy("table_name", "verdict")
        .agg(
            count("*").alias("row_count"),
            F.min("id").alias("min_id"),
            F.max("id").alias("max_id"),
        )
    )


def insert_delivery(
    store: Store, number: int, incoming_tables: Tables, reject_whole: bool = False
) -> DataFrame:
    """Atomically insert a numbered delivery into the stored tables and return each row's verdict.

    See ``validate_and_insert`` for the possible verdicts. Idempotent: rerunning a delivery only returns its stored
    verdicts. Reusing a delivery number with different rows raises ``InputChanged``.
    """
    step = f"delivery_{number}"
    if store.is_done(step):
        checksums = dict(
            zip(
                incoming_tables,
                run_concurrently(
                    store.spark,
                    [partial(checksum, rows) for rows in incoming_tables.values()],
                ),
            )
        )
        if store.notes.setdefault(step, checksums) != checksums:
            raise InputChanged(
                f"delivery {number} was inserted with other rows; give this one a new number"
            )
    else:
        checksums = store.notes[step] = {}
        with scratch_scope(store.spark):
            verdicts = union_all(
                rows.select(
                    lit(number).alias("delivery"), lit(table).alias("table_name"), "*"
                )
                for table, rows in validate_and_insert(
                    store, incoming_tables, DELIVERY_RULES, reject_whole, checksums
                ).items()
            )
            store.append("delivery_verdicts", verdicts)
        store.commit(step)
    return store.read("delivery_verdicts").filter(col("delivery") == number)


def load_delivery(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    number: int,
    reject_whole: bool = False,
) -> DataFrame:
    """Insert the bank tables of a further delivery into an output folder, checking them against what it holds."""
    delivered_tables = [
        table for table in BANK_TABLES if has_table(spark, data_dir, table)
    ]
    if not delivered_tables:
        raise FileNotFoundError(f"{data_dir} holds none of the tables {BANK_TABLES}")
    incoming_tables = read_verified_tables(spark, data_dir, delivered_tables)
    return insert_delivery(
        Store(spark, output_dir), number, incoming_tables, reject_whole
    )
