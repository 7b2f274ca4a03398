"""What the jobs leave in their output folder, and that running one again changes nothing."""

from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size

from tallyhouse import access, bank, shop, staff
from tallyhouse.errors import IntegrityError, SchemaMismatch
from tallyhouse.jobs import get_all_jobs, plain_sql
from tallyhouse.operators.changes import CheckedView
from tallyhouse.operators.constraints import with_rule_violations
from tallyhouse.operators.profiles import require_same_rows
from tallyhouse.shop.orders import RULES
from tallyhouse.sources.layout import storage_summary
from tallyhouse.sources.store import Store, read_table
from tallyhouse.staff import hiring
from tests.support.compare import assert_matches_sql, collect_sorted
from tests.support.scenarios import account, transfer
from tests.support.tables import add_file, write_tables

# Update jobs: job name -> (target table, updated column, result column holding the new value).
CHANGED_COLUMNS = {
    "post_balances": ("bank_accounts", "balance", "new_balance"),
    "department_raises_returning": ("employees", "salary", "new_salary"),
    "raise_by_department_budget": ("employees", "salary", "new_salary"),
    "budgets_from_salaries": ("departments", "budget", "new_budget"),
    "extend_project_deadlines": ("projects", "end_date", "end_date"),
    "reassign_stranded_reports": ("employees", "manager_id", "new_manager_id"),
}
# Jobs that remove rows: job name -> (source table, destination table for the removed rows).
MOVED_ROWS = {
    "archive_inactive_employees": ("employees", "employee_archive"),
    "delete_unused_departments": ("departments", "deleted_departments"),
    "purge_ended_projects": ("projects", "deleted_projects"),
    "delete_cascade_customers": ("lineitem", "deleted_lineitem"),
    "bank_load": ("bank_transactions", "bank_transactions_quarantine"),
}


def run_twice(spark, name, data_dir, output_dir):
    get_all_jobs()[name](spark, data_dir, output_dir)
    result = get_all_jobs()[name](spark, data_dir, output_dir)
    assert_matches_sql(result, plain_sql()[name], data_dir)
    return result


@pytest.mark.parametrize("name", CHANGED_COLUMNS)
def test_update_is_idempotent_and_preserves_other_rows(
    spark, rough_dir, output_dir, name
):
    table, column, result_column = CHANGED_COLUMNS[name]
    before = read_table(spark, rough_dir, table)
    key = before.columns[0]
    updates = dict(
        run_twice(spark, name, rough_dir, output_dir)
        .select(key, result_column)
        .collect()
    )
    after = read_table(spark, output_dir, table)
    assert updates and after.columns == before.columns
    assert (
        dict(after.select(key, column).collect())
        == dict(before.select(key, column).collect()) | updates
    )


@pytest.mark.parametrize("name", MOVED_ROWS)
def test_moving_rows_does_not_lose_or_duplicate_any(spark, rough_dir, output_dir, name):
    run_twice(spark, name, rough_dir, output_dir)
    retained_df, moved_df = (
        read_table(spark, output_dir, table) for table in MOVED_ROWS[name]
    )
    require_same_rows(
        read_table(spark, rough_dir, MOVED_ROWS[name][0]),
        retained_df.union(moved_df.select(retained_df.columns)),
        name,
    )


@pytest.mark.parametrize(
    "name",
    [
        "staff_maintenance_run",
        "truncate_reload_projects",
        "salary_batch_summary",
        "merge_customer_changes",
    ],
)
def test_job_is_idempotent(spark, rough_dir, output_dir, name):
    run_twice(spark, name, rough_dir, output_dir)


def test_pending_rows_are_appended_once(spark, rough_dir, output_dir):
    appended_df = run_twice(spark, "append_ledger_rows", rough_dir, output_dir)
    before, after = (
        read_table(spark, directory, "bank_transactions")
        for directory in (rough_dir, output_dir)
    )
    assert (
        after.count()
        == after.select("transaction_id").distinct().count()
        == before.count() + appended_df.count()
    )


def test_each_rejected_transfer_is_audited_once(spark, rough_dir, output_dir):
    result = run_twice(spark, "validate_transfers", rough_dir, output_dir)
    rejected_df = result.filter("outcome != 'OK'").drop("seq", "outcome")
    audit_df = read_table(spark, output_dir, "audit_log").filter(
        "changed_by = 'validate_transfers'"
    )
    assert collect_sorted(audit_df.select(rejected_df.columns)) == collect_sorted(
        rejected_df
    )


def test_jobs_and_reports_see_earlier_writes_to_shared_output_dir(
    spark, tmp_path, output_dir
):
    data_dir = write_tables(
        tmp_path, employees=[{"emp_id": 1, "department": "IT", "salary": 45_000}]
    )
    staff.department_raises_returning(spark, data_dir, output_dir)
    staff.staff_maintenance_run(spark, data_dir, output_dir)
    assert staff.payroll_totals(spark, output_dir).first().total_payroll == 55_000


def test_schema_migration_preserves_previous_version_and_records_defaults(
    spark, tmp_path, output_dir
):
    data_dir = write_tables(tmp_path, employees=[{"emp_id": 1, "age": 40_000}])
    run_twice(spark, "schema_migration", data_dir, output_dir)
    assert Store(spark, output_dir, version=1).read("employees").first().age == 40_000
    store = Store(spark, output_dir)
    assert collect_sorted(store.read("migration_misfits")) == [(1, "age", "40000")]
    store.append("employees", spark.sql("SELECT 2 AS emp_id"))
    assert collect_sorted(store.read("employees").select("status", "is_remote")) == [
        (None, False),
        ("Active", False),
    ]


def test_backup_is_marked_complete_only_after_verification(
    spark, rough_dir, output_dir, monkeypatch
):
    original_replace = Store.replace
    with monkeypatch.context() as patch, pytest.raises(IntegrityError):
        patch.setattr(
            Store,
            "replace",
            lambda store, name, df: original_replace(store, name, df.distinct()),
        )
        staff.database_backup(spark, rough_dir, output_dir)
    partial_store = Store(spark, output_dir)
    assert not partial_store.is_done("backup") and not partial_store.has("assignments")
    run_twice(spark, "database_backup", rough_dir, output_dir)
    final_store = Store(spark, output_dir)
    assert final_store.is_done("backup") and final_store.location(
        "employees"
    ) == partial_store.location("employees")
    assert all(
        output_dir in path
        for path in read_table(spark, output_dir, "employees").inputFiles()
    )


def test_load_fails_on_schema_mismatch(spark, tmp_path, output_dir):
    data_dir = write_tables(tmp_path)
    pq.write_table(
        pa.table({"rate_id": [1], "spread": [0.5]}),
        f"{data_dir}/exchange_rates.parquet/other.parquet",
    )
    with pytest.raises(SchemaMismatch, match="spread"):
        bank.bank_load(spark, data_dir, output_dir)
    assert not Store(spark, output_dir).tables


def test_loaded_shop_tables_have_no_rule_violations(spark, rough_dir, output_dir):
    shop.shop_validated_load(spark, rough_dir, output_dir)
    store = Store(spark, f"{output_dir}/quarantine")
    tables = {table: store.read(table) for table in RULES}
    for table, rules in RULES.items():
        assert (
            with_rule_violations(tables[table], rules, tables)
            .agg(F.max(size("broken_rules")))
            .first()[0]
            == 0
        )
        assert (
            store.read(f"{table}_quarantine")
            .agg(F.min(size("broken_rules")))
            .first()[0]
            == 1
        )


@pytest.mark.parametrize("receiver, remaining", [(1, [1, 3]), (2, [1, 2, 3, 4])])
def test_closed_accounts_are_deleted_atomically(
    spark, tmp_path, output_dir, receiver, remaining
):
    accounts = [
        account(n, 0, is_active=is_active)
        for n, is_active in enumerate([True, False, None, False], start=1)
    ]
    ledger = [{"transaction_id": 7, "to_account_id": receiver}]
    data_dir = write_tables(tmp_path, bank_accounts=accounts, bank_transactions=ledger)
    run_twice(spark, "delete_restrict_accounts", data_dir, output_dir)
    assert [
        row[0] for row in collect_sorted(read_table(spark, output_dir, "bank_accounts"))
    ] == remaining


def test_reassign_owned_transfers_ownership_and_removes_grants(
    spark, tmp_path, output_dir
):
    event_specs = [
        ("create_object", "old", "t"),
        ("grant", "old", "t"),
        ("grant", "old", "*"),
        ("revoke", None, "t"),
    ]
    events = [
        {
            "seq": seq,
            "action": action,
            "principal": principal,
            "schema_name": "s",
            "object_name": name,
        }
        for seq, (action, principal, name) in enumerate(event_specs)
    ]
    owners = access.reassign_owned(
        spark,
        write_tables(tmp_path, access_events=events * 2),
        output_dir,
        "old",
        "new",
    )
    assert collect_sorted(owners) == [("s", "t", "old", "new", 1)]
    assert collect_sorted(
        read_table(spark, output_dir, "privilege_events").select("seq")
    ) == [(3,)]


@pytest.fixture
def staff_store(spark, tmp_path, output_dir):
    employees = [
        {
            "emp_id": 7,
            "first_name": "A",
            "last_name": "B",
            "email": "a@example.test",
            "department": "IT",
            "salary": 10,
        },
        {"emp_id": 3, "first_name": "C", "hire_date": date(2020, 1, 1)},
    ]
    return Store(spark, output_dir, write_tables(tmp_path, employees=employees))


def test_insert_new_applicants_skips_existing_names(spark, staff_store):
    applicants = spark.sql(
        "VALUES (1, 'A', 'B'), (2, 'C', NULL), (3, 'A', 'b') AS rows(form, first_name, last_name)"
    )
    for _ in range(2):
        hires = hiring.insert_new_applicants(
            staff_store, "june_hires", applicants, ["form"]
        )
        assert collect_sorted(hires.select("form", "emp_id", "status")) == [
            (2, 8, "Active"),
            (3, 9, "Active"),
        ]
    assert staff_store.read("employees").count() == 4


def test_insert_unique_emails_skips_duplicates(spark, staff_store):
    df = spark.sql(
        "VALUES (1L, 'a@example.test'), (2L, 'A@example.test'), (4L, NULL) AS rows(emp_id, email)"
    )
    result = hiring.insert_unique_emails(staff_store, "first", df)
    assert collect_sorted(result) == [(1, False, 7), (2, True, None), (4, True, None)]
    assert staff_store.read("employees").count() == 4


def test_write_through_view_quarantines_rejected_rows(spark, staff_store):
    df = spark.sql(
        "VALUES (8L, 'IT', 1), (9L, NULL, 2) AS rows(emp_id, department, salary)"
    )
    view = CheckedView("department = 'IT'")
    updates = {"salary": col("salary") * 2}
    result = hiring.write_through_view(staff_store, "it", view, updates, df).select(
        "emp_id", "outcome", "salary"
    )
    assert collect_sorted(result) == [
        (3, "hidden", None),
        (7, "updated", 20),
        (8, "inserted", 1),
        (9, "refused", None),
    ]
    assert collect_sorted(
        staff_store.read("it_refused").select("emp_id", "salary")
    ) == [(9, 2)]


def test_missing_audit_log_is_created_in_path_with_spaces(spark, tmp_path):
    data_dir = str(tmp_path / "raw tables")
    output_dir = str(tmp_path / "new tables")
    for table, rows in {
        "bank_accounts": [],
        "bank_customers": [],
        "payment_requests": [transfer(1, 1, 2, 3)],
    }.items():
        add_file(data_dir, table, rows)
    bank.validate_transfers(spark, data_dir, output_dir)
    audit_df = read_table(spark, output_dir, "audit_log")
    assert collect_sorted(audit_df.select("log_id", "new_values")) == [
        (1, '{"from_account":"N1"}')
    ]
    assert (
        storage_summary(audit_df, Store(spark, output_dir).locations("audit_log"))
        .first()
        .size_bytes
        > 0
    )
