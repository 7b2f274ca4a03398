"""Tests on small datasets with hand-calculated expected results."""

from datetime import timedelta
from decimal import Decimal

from tallyhouse import access, bank, staff
from tallyhouse.sources.store import read_table
from tests.support.compare import collect_sorted
from tests.support.scenarios import START, account
from tests.support.tables import write_tables


def test_daily_report_computes_running_total_by_day_and_growth_over_previous_row(
    spark, tmp_path
):
    transactions = [
        (0, "fee", 0),
        (0, "transfer", 100),
        (0, "transfer", 50),
        (3, "transfer", 90),
        (3, None, None),
    ]
    ledger = [
        {
            "transaction_id": txn_id,
            "created_at": START + timedelta(day_offset),
            "type": txn_type,
            "amount_kzt": amount,
        }
        for txn_id, (day_offset, txn_type, amount) in enumerate(transactions)
    ]
    report = bank.daily_transaction_report(
        spark, write_tables(tmp_path, bank_transactions=ledger)
    )
    assert [row[1:] for row in collect_sorted(report)] == [
        ("fee", 1, 0, 0.0, 150, None, None),
        ("transfer", 2, 150, 75.0, 150, 0, None),
        (None, 1, None, None, 240, 90, None),
        ("transfer", 1, 90, 90.0, 240, 150, -40.0),
    ]


def test_employee_project_join_fanout_inflates_department_totals(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        departments=[{"dept_id": 1}, {"dept_id": 2}],
        employees=[
            {"emp_id": n, "dept_id": 1, "salary": salary}
            for n, salary in enumerate([52_000, 55_000, 54_000])
        ],
        projects=[
            {"project_id": n, "dept_id": 1, "budget": budget}
            for n, budget in enumerate([100_000, 150_000])
        ],
    )
    assert [
        row[2:] for row in collect_sorted(staff.dept_summary_refresh(spark, data_dir))
    ] == [
        (6, 322_000, 6, 750_000, 3, 161_000, 2, 250_000),
        (0,) * 8,
    ]
    assert [
        row[-2:] for row in collect_sorted(staff.dept_dashboard(spark, data_dir))
    ] == [
        (125_000, Decimal("83333.33")),
        (0, 0),
    ]


def test_rollback_to_savepoint_discards_credit_and_applies_later_changes(
    spark, tmp_path, output_dir
):
    transactions = [
        [("add", 1, -100), ("add", 2, 100), ("commit",)],
        [("add", 1, -500), ("rollback",)],
        [
            ("add", 1, -100),
            ("savepoint",),
            ("add", 2, 100),
            ("rollback_to",),
            ("add", 3, 100),
            ("commit",),
        ],
        [("delete", 4), ("insert", 4, 5), ("insert", 4, 6), ("commit",)],
    ]
    statements = [
        (txn_id, *statement)
        for txn_id, txn in enumerate(transactions)
        for statement in txn
    ]
    log = [
        dict(
            zip(("txn_id", "op", "account_id", "amount"), statement),
            seq=seq,
            savepoint_name="s",
            logged_at=START,
        )
        for seq, statement in enumerate(statements)
    ]
    accounts = [account(1, 1_000), account(2, 500), account(3, 750), account(4, 0)]
    bank.apply_committed_changes(
        spark,
        write_tables(tmp_path, change_log=log, bank_accounts=accounts),
        output_dir,
    )
    accounts_df = read_table(spark, output_dir, "bank_accounts").select(
        "account_id", "account_number", "balance"
    )
    assert collect_sorted(accounts_df) == [
        (1, "N1", 800),
        (2, "N2", 600),
        (3, "N3", 850),
        (4, None, 5),
    ]


def test_wildcard_grants_exclude_future_objects_and_revokes_preserve_inherited_privileges(
    spark, tmp_path
):
    event_specs = [
        ("create_object", "owner", None, None, "old"),
        ("grant", "readers", None, "SELECT", "*"),
        ("create_object", "owner", None, None, "new"),
        ("grant_role", "writers", "readers"),
        ("grant_role", "user", "writers"),
        ("grant", "user", None, "ALL", "old"),
        ("revoke", "user", None, "ALL", "*"),
        ("grant", "user", None, "UPDATE", "new"),
        ("grant_role", "leaver", "writers"),
        ("revoke_role", "leaver", "writers"),
    ]
    columns = ("action", "principal", "role_name", "privilege", "object_name")
    events = [
        dict(zip(columns, event), seq=seq, schema_name="s")
        for seq, event in enumerate(event_specs)
    ]
    report = access.effective_privileges(
        spark, write_tables(tmp_path, access_events=events)
    )
    assert collect_sorted(report.drop("schema_name")) == [
        ("readers", "old", "SELECT", True),
        ("user", "new", "UPDATE", True),
        ("user", "old", "SELECT", False),
        ("writers", "old", "SELECT", False),
    ]
