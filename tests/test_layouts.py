"""Tests for storage layouts, including partition pruning, predicate pushdown and column pruning."""

import re
from datetime import date
from pathlib import Path

import pytest

from tallyhouse import bank, staff
from tallyhouse.bank import lookups, searches
from tallyhouse.bank.audit import AUDIT_ENTRIES
from tallyhouse.bank.transfers import TransferPolicy, prepare_transfer_payments
from tallyhouse.errors import NotPopulated
from tallyhouse.sources.layout import cluster_by_range, read_bucketed
from tallyhouse.sources.store import Store, read_table
from tests.support.compare import get_physical_plan, collect_sorted
from tests.support.scenarios import START, account
from tests.support.tables import add_file, read_rows, write_tables


def test_day_lookup_prunes_partitions(spark, sample_dir):
    assert re.search(
        r"PartitionFilters: .*day#\d+ = 2025-06-30",
        get_physical_plan(bank.ledger_day_layout(spark, sample_dir)),
    )


def test_active_account_lookup_prunes_partitions(spark, sample_dir):
    assert re.search(
        r"PartitionFilters: .*is_open",
        get_physical_plan(bank.active_account_lookup(spark, sample_dir)),
    )


@pytest.mark.parametrize(
    "job, table, copy, search, pushed",
    [
        (
            bank.ledger_day_layout,
            "bank_transactions",
            "ledger_by_day",
            lambda df: lookups.filter_transactions_by_day(df, date(2025, 6, 24), "fee"),
            "EqualTo(type,fee)",
        ),
        (
            bank.account_pair_lookup,
            "bank_transactions",
            "ledger_by_pair",
            lambda df: lookups.filter_transactions_by_account_pair(df, 5, 6),
            "EqualTo(to_account_id,6)",
        ),
        (
            bank.active_account_lookup,
            "bank_accounts",
            "accounts_by_number",
            lambda df: lookups.active_accounts(df, "N1"),
            "EqualTo(account_number,N1)",
        ),
        (
            bank.customer_email_lookup,
            "bank_customers",
            "customers_by_email",
            lambda df: lookups.filter_customers_by_email(df, "ӘN@example.test"),
            "EqualTo(email_key,әn@example.test)",
        ),
    ],
)
def test_layout_lookup_matches_source_table_and_pushes_down_filter(
    spark, tmp_path, output_dir, job, table, copy, search, pushed
):
    data_dir = write_tables(
        tmp_path,
        bank_transactions=[
            {
                "transaction_id": 1,
                "from_account_id": 5,
                "to_account_id": 6,
                "type": "fee",
                "created_at": START,
            },
            {
                "transaction_id": 2,
                "from_account_id": 6,
                "to_account_id": 5,
                "type": "fee",
            },
        ],
        bank_accounts=[
            account(1, 0),
            account(2, 0, account_number="N1", is_active=None),
        ],
        bank_customers=[
            {"customer_id": 1, "email": "әn@Example.test"},
            {"customer_id": 2},
        ],
    )
    job(spark, data_dir, output_dir)
    source_df, layout_df = (
        search(Store(spark, output_dir).read(name)) for name in (table, copy)
    )
    assert collect_sorted(source_df) == collect_sorted(layout_df) and [
        row[0] for row in collect_sorted(layout_df)
    ] == [1]
    assert pushed in get_physical_plan(layout_df)


def test_audit_entries_enable_pushdown_without_changing_results(
    spark, tmp_path, output_dir
):
    pattern = '{"id": 9007199254740993, "on": true, "note": "x", "gone": null}'
    wide_payload = pattern[:-1] + "".join(f', "key {n}": {n}' for n in range(40)) + "}"
    payloads = [
        pattern,
        pattern.replace("993", "992"),
        pattern.replace("true", '"true"'),
        "{}",
        wide_payload,
        "[]",
        None,
    ]
    data_dir = write_tables(
        tmp_path,
        audit_log=[
            {"log_id": n, "new_values": text} for n, text in enumerate(payloads)
        ],
    )
    bank.audit_key_value_table(spark, data_dir, output_dir)
    audit_rows = collect_sorted(read_table(spark, data_dir, "audit_log"))
    assert (
        collect_sorted(searches.find_audit_rows(spark, output_dir, "{}"))
        == audit_rows[:5]
    )
    result_df = searches.find_audit_rows(spark, output_dir, pattern)
    assert collect_sorted(result_df) == [audit_rows[0], audit_rows[4]]
    assert "EqualTo(json_key,id)" in get_physical_plan(result_df) and all(
        "audit_entries" in path for path in result_df.inputFiles()
    )


def test_audit_entries_materialize_one_row_per_payload_before_sorting(spark, tmp_path):
    payloads = ['{"a": 1, "b": "x", "c": true}', '{"a": 2, "b": null}', "7", None]
    data_dir = write_tables(
        tmp_path,
        audit_log=[
            {"log_id": n, "new_values": text} for n, text in enumerate(payloads)
        ],
    )
    entries_df = AUDIT_ENTRIES.derive(read_table(spark, data_dir, "audit_log"))
    assert (
        entries_df.count() == 5
        and "variant" not in get_physical_plan(entries_df).lower()
    )
    assert spark.read.parquet(*entries_df.inputFiles()).count() == 2


def test_audit_entries_handle_irregular_payloads_and_null_or_duplicate_ids(
    spark, tmp_path, output_dir
):
    # The malformed JSON is synthetic test data.
    audit_rows = [
        *[
            (1, text)
            for text in (None, "", '{"a": ', '{"a": 1} x', '[{"a": 1}]', '"{"', " {}")
        ],
        (None, '{"a": 1, "a": 2.5}'),
        *[(2, '{"a": "1"}')] * 2,
        (3, '{"": null, "b": false, "c": [1], "d": {}}'),
    ]
    data_dir = write_tables(
        tmp_path,
        audit_log=[{"log_id": n, "new_values": text} for n, text in audit_rows],
    )
    entries_df = AUDIT_ENTRIES.update(Store(spark, output_dir, data_dir))
    assert collect_sorted(entries_df.drop("audit_row")) == [
        (None, "a", "number", None, 2.5, 0),
        (1, None, None, None, None, 0),
        *[(2, "a", "string", "1", None, 0)] * 2,
        (3, "", "null", None, None, 0),
        (3, "b", "boolean", "false", None, 1),
        (3, "c", "array", None, None, 2),
        (3, "d", "object", None, None, 3),
    ]
    assert [
        row[0]
        for row in collect_sorted(searches.find_audit_rows(spark, output_dir, "{}"))
    ] == [None, 1, 2, 2, 3]


def test_only_layouts_of_changed_tables_are_rewritten(spark, tmp_path, output_dir):
    data_dir = write_tables(tmp_path, bank_accounts=[account(1, 0)])
    with pytest.raises(NotPopulated):
        searches.find_account(spark, output_dir, "N1")
    searches.write_search_layouts(spark, data_dir, output_dir)
    tables_before = Store(spark, output_dir).tables
    add_file(data_dir, "bank_accounts", [account(2, 0)])
    assert searches.find_account(spark, output_dir, "N2").isEmpty()
    searches.write_search_layouts(spark, data_dir, output_dir)
    assert (
        searches.find_account(spark, output_dir, "N2").first().asDict()
        == read_rows(data_dir, "bank_accounts")[1]
    )
    assert [
        name
        for name, table in Store(spark, output_dir).tables.items()
        if table != tables_before[name]
    ] == ["accounts_by_number"]


def test_case_conversion_is_locale_independent(spark, tmp_path, output_dir):
    data_dir = write_tables(
        tmp_path,
        bank_customers=[{"customer_id": 1, "email": "Ivan.ә@example.test"}],
        audit_log=[{"log_id": 1, "changed_by": "IVAN.Ә@EXAMPLE.TEST"}],
        employees=[{"emp_id": 1, "first_name": "Émilie", "last_name": "Li"}],
    )
    locale_class = spark._jvm.java.util.Locale
    original_locale = locale_class.getDefault()
    locale_class.setDefault(locale_class.forLanguageTag("tr-TR"))
    try:
        assert bank.customer_email_lookup(spark, data_dir, output_dir).first()[:2] == (
            "ivan.ә@example.test",
            1,
        )
        assert (
            staff.employee_directory(spark, data_dir).first().upper_name == "ÉMILIE LI"
        )
        result_df = searches.find_customer(spark, output_dir, "IVAN.Ә@example.test")
        assert (
            result_df.count() == 1
            and "EqualTo(email_key,ivan.ә@example.test)" in get_physical_plan(result_df)
        )
    finally:
        locale_class.setDefault(original_locale)


def test_filter_on_precomputed_key_is_pushed_down(spark, sample_dir):
    assert "GreaterThanOrEqual(hire_year,2020)" in get_physical_plan(
        staff.hiring_cohorts(spark, sample_dir)
    )


def test_settlement_pushes_request_date_range_down_to_ledger_scan(
    spark, sample_dir, output_dir
):
    store = Store(spark, output_dir, sample_dir)
    plan = get_physical_plan(
        prepare_transfer_payments(
            store.read("payment_requests"), store, TransferPolicy()
        )
    )
    assert (
        "GreaterThanOrEqual(created_at,2025-06-2" in plan
        and "LessThan(created_at,2025-07-01" in plan
    )


def test_report_prunes_unused_columns(spark, sample_dir):
    plan = get_physical_plan(bank.daily_transaction_report(spark, sample_dir))
    assert (
        "ReadSchema: struct<amount_kzt:decimal(18,2),type:string,created_at:timestamp_ntz>"
        in plan
    )


def test_bucketed_join_avoids_shuffle_after_catalog_reset(spark, rough_dir, output_dir):
    bank.account_bucket_layout(spark, rough_dir, output_dir, buckets=3)
    for table in spark.catalog.listTables(pattern="tallyhouse_buckets_*"):
        spark.sql(f"DROP TABLE {table.name}")
    store = Store(spark, output_dir)
    accounts_df = read_bucketed(store, "account_buckets")
    ledger_df = read_bucketed(store, "ledger_buckets")
    joined_df = accounts_df.hint("merge").join(
        ledger_df, accounts_df.account_id == ledger_df.from_account_id
    )
    assert "Exchange" not in get_physical_plan(joined_df)
    account_ids = {row["account_id"] for row in read_rows(rough_dir, "bank_accounts")}
    assert joined_df.count() == sum(
        row["from_account_id"] in account_ids
        for row in read_rows(rough_dir, "bank_transactions")
    )


def test_range_clustering_distributes_hot_key_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    clustered_df = cluster_by_range(
        session.range(8_000).selectExpr("id", "0 AS same"), ["same"]
    )
    assert clustered_df.selectExpr("spark_partition_id()").distinct().count() == 8


def test_storage_report_counts_each_data_file_once(spark, rough_dir):
    report = bank.storage_report(spark, rough_dir).collect()
    assert len(report) == 5
    for table, row_count, file_count, size_bytes, size_pretty in report:
        sizes = [
            file.stat().st_size
            for file in Path(rough_dir, f"{table}.parquet").iterdir()
        ]
        assert (row_count, file_count, size_bytes) == (
            len(read_rows(rough_dir, table)),
            len(sizes),
            sum(sizes),
        )
        assert size_pretty in (
            f"{size_bytes} bytes",
            f"{(size_bytes + 512) // 1024} kB",
        )
