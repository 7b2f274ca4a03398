"""Schemas for all input tables. The first column of each table is its row identifier."""

from __future__ import annotations

from functools import cache

from pyspark.sql.types import StructType

TABLE_SCHEMAS = {
    "bank_customers": """
        customer_id bigint, iin string, full_name string, phone string, email string, status string,
        created_at timestamp_ntz, daily_limit_kzt decimal(18,2)""",
    "bank_accounts": """
        account_id bigint, customer_id bigint, account_number string, currency string,
        balance decimal(18,2), is_active boolean, opened_at timestamp_ntz, closed_at timestamp_ntz""",
    "exchange_rates": """
        rate_id bigint, from_currency string, to_currency string, rate decimal(18,6),
        valid_from timestamp_ntz, valid_to timestamp_ntz""",
    "bank_transactions": """
        transaction_id bigint, from_account_id bigint, to_account_id bigint, amount decimal(18,2),
        currency string, exchange_rate decimal(18,6), amount_kzt decimal(18,2), type string, status string,
        created_at timestamp_ntz, completed_at timestamp_ntz, description string""",
    "audit_log": """
        log_id bigint, table_name string, record_id bigint, action string, old_values string,
        new_values string, changed_by string, changed_at timestamp_ntz, ip_address string""",
    "payment_requests": """
        seq bigint, requested_at timestamp_ntz, kind string, from_account string, to_account string,
        amount decimal(18,2), currency string, description string, ignore_daily_limit boolean,
        payments string""",
    "change_log": """
        seq bigint, txn_id bigint, op string, savepoint_name string, account_id bigint,
        amount decimal(18,2), logged_at timestamp_ntz""",
    "departments": """
        dept_id bigint, dept_name string, location string, budget decimal(12,2), manager_id bigint""",
    "employees": """
        emp_id bigint, first_name string, last_name string, email string, phone string, age int,
        dept_id bigint, department string, salary decimal(10,2), hire_date date, manager_id bigint,
        status string""",
    "projects": """
        project_id bigint, project_name string, dept_id bigint, budget decimal(12,2), start_date date,
        end_date date, status string""",
    "assignments": """
        assignment_id bigint, emp_id bigint, project_id bigint, job_role string, hours_worked decimal(5,1),
        assignment_date date, emp_name string, emp_department string, project_name string,
        supervisor_id bigint, supervisor_name string, supervisor_dept string""",
    "access_events": """
        seq bigint, action string, principal string, role_name string, privilege string,
        schema_name string, object_name string""",
    "customer": """
        c_custkey bigint, c_name string, c_nationkey int, c_acctbal double, c_mktsegment string""",
    "part": """
        p_partkey bigint, p_name string, p_brand string, p_type string, p_size int, p_retailprice double""",
    "orders": """
        o_orderkey bigint, o_custkey bigint, o_orderstatus string, o_totalprice double,
        o_orderdate timestamp_ntz, o_orderpriority string""",
    "lineitem": """
        l_orderkey bigint, l_partkey bigint, l_suppkey bigint, l_linenumber int, l_quantity double,
        l_extendedprice double, l_discount double, l_tax double, l_returnflag string, l_linestatus string,
        l_shipdate timestamp_ntz""",
}

BANK_TABLES = (
    "bank_customers",
    "bank_accounts",
    "exchange_rates",
    "bank_transactions",
    "audit_log",
)
STAFF_TABLES = ("employees", "departments", "projects", "assignments")

# Tables with at-least-once delivery: rows with the same first column are exact duplicates and count once.
AT_LEAST_ONCE_TABLES = frozenset(
    {"payment_requests", "change_log", "assignments", "access_events"}
)


@cache
def schema_of(table: str) -> StructType:
    """Return the declared schema of a table."""
    return StructType.fromDDL(TABLE_SCHEMAS[table])
