"""Tests that views reflect committed changes without a refresh and that saved views persist across sessions."""

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import lit

from tallyhouse import bank, staff
from tallyhouse.operators.changes import update
from tallyhouse.plans.saved_views import (
    drop_saved_view,
    register_tables_and_views,
    rename_saved_view,
    save_view,
)
from tallyhouse.plans.views import LIBRARY_VIEWS
from tallyhouse.sources.store import Store
from tests.support.compare import collect_sorted
from tests.support.scenarios import START, account, customer, rate
from tests.support.tables import write_tables


@pytest.fixture
def folder(spark, tmp_path, output_dir):
    data_dir = write_tables(
        tmp_path,
        employees=[{"emp_id": 1, "dept_id": 7, "department": "IT", "salary": 50_000}],
        departments=[{"dept_id": 7}],
        bank_customers=[customer(1)],
        bank_accounts=[account(1, 2, currency="USD")],
        exchange_rates=[rate(1, "USD", "500", 0, 1)],
    )
    Store(spark, output_dir, data_dir).commit()
    return output_dir


def test_views_reflect_committed_changes_in_existing_and_new_sessions(spark, folder):
    existing_session = spark.newSession()
    new_session = spark.newSession()
    staff.employee_details(existing_session, folder)
    bank.customer_balance_summary(existing_session, folder, START)
    staff.top_performers(existing_session, folder)
    save_view(existing_session, folder, "employee_details")
    save_view(existing_session, folder, "customer_balance_summary", as_of=START)

    staff.department_raises_returning(spark, folder, folder)
    store = Store(spark, folder)
    store.replace(
        "bank_accounts", update(store.read("bank_accounts"), {"balance": lit(3)})
    )
    store.commit()
    assert register_tables_and_views(new_session, folder) == [
        "customer_balance_summary",
        "employee_details",
    ]
    for session in existing_session, new_session:
        assert collect_sorted(
            session.sql("SELECT salary, salary_grade FROM employee_details")
        ) == [(55_000, "Medium")]
        assert collect_sorted(
            session.sql("SELECT total_kzt FROM customer_balance_summary")
        ) == [(1_500,)]


def test_replace_rename_and_drop_persist_without_breaking_dependent_views(
    spark, folder
):
    save_view(spark, folder, "pay", "SELECT 0 AS amount")
    save_view(
        spark,
        folder,
        "labels",
        "WITH p AS (SELECT * FROM Pay) SELECT '{' || amount || '}' AS label FROM p;",
    )
    save_view(
        spark, folder, "pay", "SELECT int(salary) AS amount FROM employees -- replaced"
    )
    save_view(spark, folder, "unused", "SELECT 1")
    with pytest.raises(AnalysisException):
        drop_saved_view(spark, folder, "pay")
    rename_saved_view(spark, folder, "labels", "tags")
    assert collect_sorted(drop_saved_view(spark, folder, "unused")) == [
        ("pay",),
        ("tags",),
    ]
    session = spark.newSession()
    assert register_tables_and_views(session, folder) == ["pay", "tags"]
    assert collect_sorted(session.sql("SELECT * FROM tags")) == [("{50000}",)]
    drop_saved_view(spark, folder, "tags")
    assert not session.catalog.tableExists("tags")
    assert drop_saved_view(spark, folder, "pay").isEmpty()


def test_save_view_rejects_input_directory(spark, empty_dir):
    with pytest.raises(ValueError, match="output folder"):
        save_view(spark, empty_dir, "employee_details")


def test_library_views_read_source_files_directly(spark, sample_dir):
    for query in LIBRARY_VIEWS.values():
        assert all(sample_dir in path for path in query(spark, sample_dir).inputFiles())
