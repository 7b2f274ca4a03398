"""Compare reports on synthetic company and bank data with manually calculated results.

The test data covers threshold boundaries, ties and nulls in nullable columns.
"""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from tallyhouse.jobs import get_all_jobs
from tests.support.compare import sort_rows, collect_sorted
from tests.support.scenarios import START, account, customer, rate, transfer
from tests.support.side_by_side import submit_checks
from tests.support.tables import write_tables

D = Decimal
SECOND = timedelta(seconds=1)
DAY = timedelta(days=1)


def table(columns, *rows):
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


COMPANY = {
    "departments": table(
        "dept_id dept_name location manager_id",
        (10, "IT", "Building A", 1),
        (20, "Sales", "building a", 99),
        (30, None, None, None),
    ),
    "employees": table(
        "emp_id first_name last_name email phone age dept_id department salary hire_date manager_id",
        (
            1,
            "Ann",
            "Smith",
            "ann@x.test",
            "1",
            65,
            10,
            "IT",
            70_000,
            date(2020, 1, 1),
            None,
        ),
        (
            2,
            "Bo",
            "Jones",
            "ann@x.test",
            "2",
            18,
            10,
            "IT",
            70_000,
            date(2020, 6, 30),
            1,
        ),
        (3, "Cy", "smith", None, "1", 66, 20, "Sales", 60_000, date(2020, 7, 1), 2),
        (4, "Di", None, "", None, None, 20, "Sales", None, None, 5),
        (5, "Ed", "Ng", "Ann@x.test", None, 17, 77, "HR", 52_000, date(2026, 7, 1), 4),
        (6, "Flo", "Ox", "f@x.test", "3", 30, None, None, 0, date(2012, 2, 29), 88),
    ),
    "projects": table(
        "project_id project_name dept_id budget start_date end_date status",
        (100, "Web", 10, 150_000, date(2024, 1, 1), date(2024, 1, 1), "Active"),
        (101, "Web", 10, D("150000.01"), date(2024, 1, 1), date(2024, 1, 2), "active"),
        (102, None, 77, 100_000, None, None, None),
        (103, "Old", None, 75_000, None, None, "Paused"),
        (104, "Idea", 30, None, None, None, "Active"),
    ),
    "assignments": table(
        "assignment_id emp_id project_id hours_worked emp_name emp_department project_name supervisor_id",
        *[(1, 1, 100, 100, "Ann Smith", "IT", "Web", 1)] * 2,
        (2, 1, 101, 50, "Ann Old", "IT", "Web", 1),
        (3, 3, 101, D("0.1"), "Cy smith", "Sales", "Site", 1),
        (4, 3, 101, None, "Cy smith", "Sales", "Site", 1),
        (5, None, 103, 150, None, None, "Old", None),
        (6, 9, 999, 0, "Nobody", None, None, None),
    ),
    "access_events": table(
        "seq action principal role_name",
        (1, "grant_role", "ann", "dev"),
        (2, "grant_role", "dev", "staff"),
        (3, "grant_role", "staff", "dev"),
        (4, "grant_role", "bo", "dev"),
        (5, "revoke_role", "bo", "dev"),
        (6, "grant_role", None, "dev"),
    ),
}

BANK = {
    "bank_customers": [customer(1), customer(2, status=None)],
    "bank_accounts": [
        account(1, 0),
        account(2, 0),
        account(3, 7, customer_id=1),
        account(5, 0, is_active=None),
    ],
    "exchange_rates": [
        rate(1, "USD", "500", -1, 0),
        rate(2, "USD", "500.5", 0, 1),
        rate(3, "EUR", None),
    ],
    "payment_requests": [
        *[transfer(1, 1, 2, "-0.01", currency="USD")] * 2,
        transfer(2, 1, 2, 2, currency="USD", requested_at=START - SECOND),
        transfer(3, 1, 2, 2, currency="USD", requested_at=START + DAY + SECOND),
        transfer(4, 1, 2, 2, currency="EUR"),
        transfer(5, 1, 2, None),
        transfer(6, 1, 2, 2, currency="kzt"),
    ],
    "bank_transactions": table(
        "transaction_id from_account_id to_account_id amount currency exchange_rate amount_kzt type status created_at",
        (1, 1, 2, 5, "KZT", 1, 5, "transfer", "completed", START),
        (2, 1, 1, 1, "USD", 500, 500, "transfer", "completed", START),
        (3, 2, 1, 3, "KZT", 1, 4, "transfer", "completed", None),
        (
            4,
            1,
            None,
            None,
            "KZT",
            1,
            None,
            "transfer",
            "completed",
            START + 60 * SECOND,
        ),
        (5, 2, 8, 1, None, 1, D("5000000.01"), "transfer", "failed", START),
        (6, 9, 8, 6_000_000, "KZT", 1, 6_000_000, "fee", "pending", START),
        (7, 9, 1, 5_000_000, "KZT", 1, 5_000_000, "fee", "pending", START),
        (
            8,
            None,
            3,
            2,
            "KZT",
            1,
            2,
            "transfer",
            "completed",
            datetime(2025, 5, 31, 23, 59),
        ),
    ),
    "audit_log": table(
        "log_id table_name record_id action old_values new_values changed_at",
        (
            1,
            "transactions",
            1,
            "INSERT",
            None,
            '{"amount": 5.0000000000000000001}',
            None,
        ),
        (2, "transactions", 2, "INSERT", None, '{"amount": 0.1e1}', None),
        *[
            (log_id, "transactions", 3, "INSERT", None, '{"amount": 3}', None)
            for log_id in (3, 4)
        ],
        (5, "transactions", 4, "INSERT", None, '{"amount": "1"}', None),
        (6, "transactions", 5, "INSERT", None, None, None),
        (7, "customers", 1, "INSERT", None, '{"status": "active"}', START - 2 * DAY),
        (
            8,
            "customers",
            1,
            "UPDATE",
            '{"status": "active", "n": 5}',
            '{"n": 5.0, "status": "active"}',
            START - DAY,
        ),
        (
            9,
            "customers",
            1,
            "UPDATE",
            '{"n": 5}',
            '{"status": "blocked", "n": "5"}',
            START,
        ),
        (10, "customers", 1, "UPDATE", '{"n": null}', '{"status": "frozen"}', START),
        (11, "customers", 1, "UPDATE", "[]", '{"status": null}', START),
        (12, "customers", 1, "DELETE", None, None, START + 60 * SECOND),
    ),
    "change_log": table(
        "seq txn_id op account_id",
        *[
            (1, 1, "add", 1),
            (2, 2, "set", 1),
            (2, 2, "set", 1),
            (3, 1, "add", 1),
            (4, 3, "delete", 1),
        ],
        *[
            (5, 1, "commit", None),
            (6, 2, "rollback", None),
            (7, 1, "add", 2),
            (8, 3, "add", 2),
            (9, 4, "add", 1),
        ],
    ),
}

RUN_TIME = datetime(2025, 6, 30, 18)
EXPECTED_COMPANY_RESULTS = {
    "building_staff": [
        *[
            (variant, 1, "Ann Smith", "IT", 70_000)
            for variant in ("all_staff", "located_only")
        ],
        *[
            (variant, 2, "Bo Jones", "IT", 70_000)
            for variant in ("all_staff", "located_only")
        ],
        ("all_staff", 3, "Cy smith", None, 60_000),
        ("all_staff", 4, None, None, None),
        ("all_staff", 5, "Ed Ng", None, 52_000),
        ("all_staff", 6, "Flo Ox", None, 0),
    ],
    "cross_department_work": [(20, 10, 2, 1, D("0.1"))],
    "department_grade_grid": [
        *[
            (10, "High", "IT", 2, 140_000),
            (10, "Medium", "IT", 0, 0),
            (10, "Standard", "IT", 0, 0),
        ],
        *[
            (20, "High", "Sales", 0, 0),
            (20, "Medium", "Sales", 1, 60_000),
            (20, "Standard", "Sales", 1, 0),
        ],
        *[(30, grade, None, 0, 0) for grade in ("High", "Medium", "Standard")],
    ],
    "department_portfolio": [
        (100, "Web", 150_000, 10, "IT"),
        (101, "Web", D("150000.01"), 10, "IT"),
        (102, None, 100_000, 77, None),
        (103, "Old", 75_000, None, None),
        (104, "Idea", None, 30, None),
        (None, None, None, 20, "Sales"),
    ],
    "department_roster": [
        (1, 10, "IT", 1, "Ann Smith", 70_000, 100, "Web", 150_000),
        (2, 10, "IT", 1, "Ann Smith", 70_000, 101, "Web", D("150000.01")),
        (3, 10, "IT", 2, "Bo Jones", 70_000, 100, "Web", 150_000),
        (4, 10, "IT", 2, "Bo Jones", 70_000, 101, "Web", D("150000.01")),
        (5, 20, "Sales", 3, "Cy smith", 60_000, None, None, None),
        (6, 20, "Sales", 4, None, None, None, None, None),
        (7, 30, None, None, None, None, 104, "Idea", None),
    ],
    "department_size_ranking": [
        (10, "IT", 2, 1),
        (20, "Sales", 2, 2),
        (30, None, 0, 3),
    ],
    "department_top_earner": [
        ("IT", 2, 70_000.0, 1, "Ann Smith", 70_000, 70_000),
        ("Sales", 2, 60_000.0, 4, None, 60_000, 60_000),
        ("HR", 1, 52_000.0, 5, "Ed Ng", 52_000, 52_000),
        (None, 1, 0.0, None, None, 0, 0),
    ],
    "dependency_violations": [
        ("person", 1, None, 2, 2),
        ("project", 101, None, 2, 3),
        ("work", 3, 101, 2, 2),
    ],
    "dept_statistics": [
        (10, "IT", 2, 70_000, 70_000, 70_000),
        (20, "Sales", 2, 60_000, 60_000, 60_000),
        (30, None, 0, 0, 0, 0),
    ],
    "duplicate_keys": [
        *[("employee_email", row_id, "duplicate", 2, 1) for row_id in (1, 2)],
        *[("assignment_pair", row_id, "duplicate", 2, 3) for row_id in (3, 4)],
        ("assignment_pair", 5, "null_key", None, None),
    ],
    "employee_assignment_flags": [
        (1, True, True, False, False),
        (3, True, False, False, False),
        *[(emp_id, False, False, True, None) for emp_id in (2, 4, 5, 6)],
    ],
    "employee_details": [
        (1, "Ann Smith", 70_000, "IT", "Building A", "High"),
        (2, "Bo Jones", 70_000, "IT", "Building A", "High"),
        (3, "Cy smith", 60_000, "Sales", "building a", "Medium"),
        (4, None, None, "Sales", "building a", "Standard"),
    ],
    "employee_directory": [
        (
            1,
            "Ann Smith",
            "ANN SMITH",
            5,
            "ann@x.test",
            "ann",
            D("5833.33"),
            7_000,
            2020,
            5,
            None,
        ),
        (
            2,
            "Bo Jones",
            "BO JONES",
            5,
            "ann@x.test",
            "ann",
            D("5833.33"),
            7_000,
            2020,
            5,
            "Ann Smith",
        ),
        (
            3,
            "Cy smith",
            "CY SMITH",
            5,
            "No email provided",
            None,
            5_000,
            6_000,
            2020,
            4,
            "Bo Jones",
        ),
        (4, None, None, None, "", "", None, None, None, None, "Ed Ng"),
        (
            5,
            "Ed Ng",
            "ED NG",
            2,
            "Ann@x.test",
            "Ann",
            D("4333.33"),
            5_200,
            2026,
            -1,
            None,
        ),
        (6, "Flo Ox", "FLO OX", 2, "f@x.test", "f@x", 0, 0, 2012, 13, None),
    ],
    "employee_lists": [
        *[
            (name, 1, 70_000)
            for name in (
                "mid_salary",
                "s_or_j",
                "high_or_recent",
                "it_and_high",
                "above_any_sales",
            )
        ],
        *[
            (name, 2, 70_000)
            for name in (
                "mid_salary",
                "s_or_j",
                "high_or_recent",
                "it_and_high",
                "above_any_sales",
            )
        ],
        *[(name, 2, 70_000) for name in ("recent_hires", "managed_it")],
        *[
            (name, 3, 60_000)
            for name in ("recent_hires", "high_or_recent", "mid_salary")
        ],
        *[(name, 5, 52_000) for name in ("recent_hires", "high_or_recent")],
    ],
    "high_budget_projects": [
        (100, "Web", 150_000, "IT", RUN_TIME, "Management Approval Needed"),
        (101, "Web", D("150000.01"), "IT", RUN_TIME, "Critical Review Required"),
        (102, None, 100_000, None, RUN_TIME, "Standard Process"),
    ],
    "lossless_join_check": [(6, 12, 0, 6, False)],
    "management_chain": [
        *[(1, 1, 0, False, 2), (2, 1, 1, False, 1), (3, 1, 2, False, 0)],
        *[(4, None, None, True, 1), (5, None, None, True, 1), (6, 6, 0, False, 0)],
    ],
    "normalize_assignments": [
        ("person", 5, 4, 1),
        ("project", 5, 4, 1),
        ("supervisor", 2, 2, 0),
        ("work", 6, 5, 1),
    ],
    "orphan_references": [
        ("employees", "dept_id", 5, 77),
        ("employees", "manager_id", 6, 88),
        ("departments", "manager_id", 20, 99),
        ("projects", "dept_id", 102, 77),
        ("assignments", "emp_id", 6, 9),
        ("assignments", "project_id", 6, 999),
    ],
    "profile_keys": [
        ("employees", "emp_id", 6, 6, True, True),
        ("employees", "email", 6, 5, False, False),
        ("employees", "phone", 6, 4, False, False),
        ("employees", "emp_id,last_name", 6, 6, True, False),
        ("employees", "emp_id,department", 6, 6, True, False),
        ("employees", "phone,department", 6, 6, True, True),
        ("assignments", "assignment_id", 6, 6, True, True),
        ("assignments", "emp_id,project_id", 6, 5, False, False),
        ("assignments", "emp_id,project_id,assignment_date", 6, 5, False, False),
    ],
    "project_hours": [("Web", D("150.1"), 2)],
    "project_labels": [
        (100, "Medium", "Project: Web - Budget: $150000.00 - Status: Active"),
        (101, "Large", "Project: Web - Budget: $150000.01 - Status: active"),
        (102, "Medium", "Project:  - Budget: $100000.00 - Status: "),
        (103, "Small", "Project: Old - Budget: $75000.00 - Status: Paused"),
        (104, "Small", "Project: Idea - Budget: $ - Status: Active"),
    ],
    "project_overview": [
        (100, "Web", 150_000, "IT", "Building A", 2),
        (101, "Web", D("150000.01"), "IT", "Building A", 2),
        (102, None, 100_000, None, None, 1),
        (103, "Old", 75_000, None, None, 0),
        (104, "Idea", None, None, None, 0),
    ],
    "project_stats_refresh": [
        (100, "Web", 150_000, "IT", 2),
        (101, "Web", D("150000.01"), "IT", 2),
        (102, None, 100_000, None, 1),
        (103, "Old", 75_000, None, 0),
        (104, "Idea", None, None, 0),
    ],
    "redundancy_report": [
        ("work", "full", 6, 5, 1, False, True),
        ("person", "partial", 6, 4, 2, False, True),
        ("project", "partial", 6, 4, 2, False, True),
        ("supervisor", "transitive", 6, 2, 4, True, True),
    ],
    "restricted_views": [
        *[
            ("it", 1, "Ann Smith", 10, 70_000),
            ("it", 2, "Bo Jones", 10, 70_000),
            ("hr", 5, "Ed Ng", 77, 52_000),
        ],
        *[
            ("finance", 1, "Ann Smith", None, 70_000),
            ("finance", 2, "Bo Jones", None, 70_000),
        ],
        *[("finance", 3, "Cy smith", None, 60_000), ("finance", 4, None, None, None)],
        *[("finance", 5, "Ed Ng", None, 52_000), ("finance", 6, "Flo Ox", None, 0)],
    ],
    "role_closure": [
        ("ann", "dev", 1),
        ("ann", "staff", 2),
        ("dev", "staff", 1),
        ("staff", "dev", 1),
    ],
    "rule_violations": [
        *[
            ("employees", 3, "email_required"),
            ("employees", 3, "age_range"),
            ("employees", 4, "name_required"),
        ],
        *[("employees", 5, "age_range"), ("employees", 6, "salary_positive")],
        *[("projects", 100, "dates_ordered"), ("assignments", 6, "hours_positive")],
    ],
    "salary_range_lookup": [
        (1, "Ann Smith", 10, 70_000),
        (2, "Bo Jones", 10, 70_000),
        (3, "Cy smith", 20, 60_000),
    ],
    "salary_rank_with_hours": [
        *[
            (1, "Ann Smith", "IT", 75.0, 1),
            (2, "Bo Jones", "IT", None, 1),
            (3, "Cy smith", "Sales", 0.1, 2),
        ],
        *[
            (4, None, "Sales", None, 1),
            (5, "Ed Ng", "HR", None, 1),
            (6, "Flo Ox", None, None, 1),
        ],
    ],
    "staff_department_reconcile": [
        ("Employee without department", 5, "Ed Ng", 77, None),
        ("Employee without department", 6, "Flo Ox", None, None),
        ("Department without employees", None, None, 30, None),
    ],
    "stale_sheet_copies": [
        ("emp_name", 1, "Ann Old", 1, "Ann Smith"),
        ("project_name", 101, "Site", 2, "Web"),
    ],
    "well_paid_departments": [(10, "IT", 2, 70_000), (20, "Sales", 1, 60_000)],
}
EXPECTED_BANK_RESULTS = {
    "account_statement": [
        (1, "debit", 1, START, -5, -5),
        (2, "debit", 1, START, -500, -505),
        (2, "credit", 1, START, 500, -5),
        (3, "credit", 1, None, 4, -1),
        (1, "credit", 2, START, 5, 5),
        (3, "debit", 2, None, -4, 1),
        (8, "credit", 3, datetime(2025, 5, 31, 23, 59), 2, 2),
    ],
    "account_write_contention": [(1, 4, 3, 2, 3, 2)],
    "audit_field_changes": [
        ("customers", "status", 2, 0, 0, 1),
        ("customers", "n", 0, 1, 1, 1),
    ],
    "convert_currency": [
        *[(1, 2, D("500.5"), D("-5.01")), (2, 1, 500, 1_000), (3, None, None, None)],
        *[(4, 3, None, None), (5, None, 1, None), (6, None, None, None)],
    ],
    "customer_status_history": [
        (1, START - 2 * DAY, START, "active", 0, 0, False),
        (1, START, START + 60 * SECOND, "frozen", 2, 505, True),
        (1, START + 60 * SECOND, None, "deleted", 1, 0, True),
    ],
    "dormant_accounts": [(3, 1, "KZT", 7)],
    "ledger_audit_reconciliation": [
        *[(1, "amount_differs", 1), (3, "audited_twice", 2)],
        *[(5, "no_transfer", 1), (8, "not_audited", 0)],
    ],
    "ledger_rate_reconciliation": [
        (2, "rate_differs", D("500.5"), D("500.5")),
        (3, "amount_differs", 1, 3),
        (5, "no_rate", None, None),
    ],
    "linked_account_groups": [(2, 2, 3), (8, 2, 3), (9, 2, 3)],
    "reciprocal_transfers": [(1, 2)],
    "suspicious_customers": [
        (1, "active", 2, 0, 0, 2, 1, 505),
        (2, None, 1, 1, 0, 0, 1, D("5000000.01")),
    ],
}


@pytest.fixture(scope="module")
def checks(request, spark, tmp_path_factory):
    company_dir, bank_dir = (
        write_tables(tmp_path_factory.mktemp("by_hand"), **tables)
        for tables in (COMPANY, BANK)
    )

    def assert_job_result(name):
        result_df = get_all_jobs()[name](
            spark.newSession(),
            company_dir if name in EXPECTED_COMPANY_RESULTS else bank_dir,
        )
        assert collect_sorted(result_df) == sort_rows(
            (EXPECTED_COMPANY_RESULTS | EXPECTED_BANK_RESULTS)[name]
        )

    yield from submit_checks(request, assert_job_result)


@pytest.mark.parametrize("name", [*EXPECTED_COMPANY_RESULTS, *EXPECTED_BANK_RESULTS])
def test_job_returns_expected_rows(checks, name):
    checks[name].result()
