"""Search, flatten, reconcile and replay the audit log's JSON payloads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_size,
    array_union,
    col,
    count,
    count_if,
    explode,
    lit,
    map_entries,
    map_keys,
    posexplode,
    struct,
    transform,
    try_element_at,
    when,
)

from tallyhouse.functions import documents, is_true, or_zero
from tallyhouse.functions.money import TOTAL_TYPE, parse_exact_money
from tallyhouse.plans.lineage import materialize
from tallyhouse.sources.layout import Layout
from tallyhouse.sources.store import open_store, read_table, read_tables

MERGED_FIELDS = ("status", "email", "phone")
# Maximum number of payload keys for which the audit row is denormalized onto every entry.
MAX_ROW_COPIES = 16


def audit_json_search(
    spark: SparkSession, data_dir: str, pattern: str = '{"customer_id":1}'
) -> DataFrame:
    """Find audit rows whose ``new_values`` contain every key-value pair in ``pattern``, a flat JSON object."""
    matches = documents.filter_json_contains(
        read_table(spark, data_dir, "audit_log"), "new_values", pattern
    )
    return matches.select("log_id", "table_name", "action", "changed_at", "new_values")


def payload_entries(log: DataFrame) -> DataFrame:
    """Explode ``new_values`` into one row per top-level key, with the value in a type-specific column.

    Each entry includes the full ``audit_row``, so searches need no join back to the log. For objects with no keys or
    more than ``MAX_ROW_COPIES``, the row is instead stored once, in an extra entry with a null key.

    Range partitioning scans the entries twice, so the parsed payloads are materialized to parse the JSON only
    once. This happens before the explode, to avoid writing multiple copies of each audit row.
    """
    payloads = materialize(_parse_payloads(log))
    entry_array = col("listed")
    is_copied = array_size(entry_array).between(1, MAX_ROW_COPIES)
    entries = posexplode(
        when(is_copied, entry_array).otherwise(array_append(entry_array, None))
    ).alias("key_no", "entry")
    return (
        payloads.withColumn("is_copied", is_copied)
        .select("audit_row", "is_copied", entries)
        .select(
            "audit_row.log_id",
            "entry.*",
            "key_no",
            when(col("is_copied") | col("entry").isNull(), col("audit_row")).alias(
                "audit_row"
            ),
        )
    )


def _parse_payloads(log: DataFrame) -> DataFrame:
    """Return each candidate ``audit_row`` with its typed key-value entries in ``listed`` (null for non-objects)."""

    def to_typed_entry(field: Column) -> Column:
        value_type, value = field["kind"], field["value"]
        return struct(
            field["key"].alias("json_key"),
            value_type.alias("value_type"),
            when(
                value_type.isin("string", "boolean"), documents.variant_to_text(value)
            ).alias("text_value"),
            when(value_type == "number", value.cast("double")).alias("number_value"),
        )

    # A string without a brace cannot be a JSON object, so skip parsing and materializing it.
    candidates = log.filter(col("new_values").contains("{")).select(
        struct("*").alias("audit_row")
    )
    parsed = documents.with_parsed_json(candidates, payload="audit_row.new_values")
    fields = map_entries(documents.fields("payload"))
    typed_fields = transform(
        fields, lambda field: field.withField("kind", documents.kind(field["value"]))
    )
    return parsed.select(
        "audit_row", transform(typed_fields, to_typed_entry).alias("listed")
    )


AUDIT_ENTRIES = Layout(
    "audit_entries",
    "audit_log",
    ("json_key", "text_value", "number_value"),
    payload_entries,
)


def audit_key_value_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the flattened audit payloads sorted by key and value, so searches benefit from data skipping."""
    entries = AUDIT_ENTRIES.update(open_store(spark, data_dir, output_dir))
    return entries.dropna(subset="json_key").drop("key_no", "audit_row")


def audit_field_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per table and field, the logged updates in which the field was added, removed, changed or unchanged."""
    updates = read_table(spark, data_dir, "audit_log").filter(col("action") == "UPDATE")
    payloads = documents.with_parsed_json(
        updates, old="old_values", new="new_values"
    ).select(
        "table_name",
        documents.fields("old").alias("old"),
        documents.fields("new").alias("new"),
    )
    old_value = try_element_at("old", "json_key")
    new_value = try_element_at("new", "json_key")
    change_type = (
        when(old_value.isNull(), "added")
        .when(new_value.isNull(), "removed")
        .when(documents.json_equals(old_value, new_value), "unchanged")
        .otherwise("changed")
    )
    change_types = ("added", "removed", "changed", "unchanged")
    return (
        payloads.withColumn(
            "json_key", explode(array_union(map_keys("old"), map_keys("new")))
        )
        .select("table_name", "json_key", change_type.alias("effect"))
        .groupBy("table_name", "json_key")
        .agg(
            *[
                count_if(col("effect") == name).alias(f"{name}_count")
                for name in change_types
            ]
        )
    )


def ledger_audit_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each completed transfer has exactly one audit entry with a matching amount, and vice versa."""
    ledger, log = read_tables(spark, data_dir, "bank_transactions", "audit_log")
    transfers = ledger.filter(
        (col("type") == "transfer") & (col("status") == "completed")
    )
    transfers = transfers.select(
        "transaction_id", "amount", lit(True).alias("is_transfer")
    )
    inserts = log.filter(
        (col("table_name") == "transactions") & (col("action") == "INSERT")
    )
    logged_amount = col("logged")
    amount = col("amount")
    payload = documents.preserve_number_text("new_values", "amount")
    entries = (
        documents.with_parsed_json(inserts.dropna(subset="record_id"), payload=payload)
        .groupBy(col("record_id").alias("transaction_id"))
        .agg(
            count("*").alias("entry_count"),
            F.max(documents.get_number_text("payload", "amount")).alias("logged"),
        )
    )
    entry_count = or_zero("entry_count")
    amounts_match = is_true(parse_exact_money(logged_amount, TOTAL_TYPE) == amount) | (
        logged_amount.isNull() & amount.isNull()
    )
    finding = (
        when(entry_count == 0, "not_audited")
        .when(col("is_transfer").isNull(), "no_transfer")
        .when(entry_count > 1, "audited_twice")
        .when(~amounts_match, "amount_differs")
    )
    return (
        transfers.join(entries, "transaction_id", "full")
        .select(
            "transaction_id", finding.alias("finding"), entry_count.alias("entry_count")
        )
        .filter(col("finding").isNotNull())
    )


def merge_logged_changes(customers: DataFrame, log: DataFrame) -> DataFrame:
    """Apply the logged inserts, partial updates and deletes to ``customers`` in ``log_id`` order.

    A string sets a field and JSON null clears it; a missing key or any other value leaves it unchanged. Each
    customer's entries are aggregated to the latest delete and the latest write per field, which avoids a sort.
    """
    action, log_id = col("action"), col("log_id")
    entries = log.filter(
        (col("table_name") == "customers") & action.isin("INSERT", "UPDATE", "DELETE")
    )
    is_upsert = (action != "DELETE") & documents.fields("payload").isNotNull()
    latest_writes = []
    for name in MERGED_FIELDS:
        value = documents.field("payload", name)
        write = struct(log_id, documents.variant_to_text(value).alias("value"))
        latest_writes.append(
            F.max(
                when(is_upsert & documents.kind(value).isin("string", "null"), write)
            ).alias(name)
        )
    changes = (
        documents.with_parsed_json(
            entries.dropna(subset="record_id"), payload="new_values"
        )
        .groupBy(col("record_id").alias("customer_id"))
        .agg(
            F.max(when(action == "DELETE", log_id)).alias("deleted_at"),
            F.max(when(is_upsert, log_id)).alias("written_at"),
            struct(*latest_writes).alias("last"),
        )
    )

    def is_after_delete(log_id_column: str) -> Column:
        return col(log_id_column).isNotNull() & ~is_true(
            col(log_id_column) < col("deleted_at")
        )

    is_retained = col("existed") & col("deleted_at").isNull()
    merged = {
        name: when(is_retained, col(name))
        for name in customers.columns
        if name != "customer_id"
    }
    for name in MERGED_FIELDS:
        merged[name] = when(
            is_after_delete(f"last.{name}.log_id"), col(f"last.{name}.value")
        ).otherwise(merged[name])
    return (
        customers.withColumn("existed", lit(True))
        .join(changes, "customer_id", "full")
        .filter(is_retained | is_after_delete("written_at"))
        .withColumns(merged)
        .select(*customers.columns)
    )


def merge_customer_changes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge logged status, email and phone changes into a new version of the customers table."""
    store = open_store(spark, data_dir, output_dir)
    merged = merge_logged_changes(store.read("bank_customers"), store.read("audit_log"))
    customers = store.replace("bank_customers", merged)
    store.commit()
    return customers.select("customer_id", *MERGED_FIELDS)
