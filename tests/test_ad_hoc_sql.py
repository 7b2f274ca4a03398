"""Test that common SQL queries over published tables return the same results in Spark and DuckDB."""

import pytest

from tallyhouse import staff
from tallyhouse.cli import sql
from tallyhouse.plans.views import register_tables
from tests.support.compare import connect, sort_rows, collect_sorted

QUERIES = {
    "natural join": "SELECT assignment_id, status FROM assignments NATURAL JOIN projects",
    "right join": "SELECT dept_id, emp_id FROM employees RIGHT JOIN departments USING (dept_id)",
    "full join": "SELECT dept_id, project_id FROM departments FULL JOIN projects USING (dept_id)",
    "three tables": """
        SELECT assignment_id, location FROM assignments JOIN projects USING (project_id)
        JOIN departments USING (dept_id)""",
    "condition in an outer join": """
        SELECT project_id, location FROM projects
        LEFT JOIN departments ON departments.dept_id = projects.dept_id AND location ILIKE '%a'""",
    "literal rows": "SELECT emp_id, n FROM employees JOIN (VALUES ('Active', 1 + 1)) AS t(status, n) USING (status)",
    "not in with nulls": "SELECT count(*) FROM employees WHERE emp_id NOT IN (SELECT manager_id FROM employees)",
    "not exists": """
        SELECT project_id FROM projects
        WHERE NOT EXISTS (SELECT * FROM assignments WHERE assignments.project_id = projects.project_id)""",
    "correlated aggregate": """
        SELECT dept_id, (SELECT max(age) FROM employees WHERE department = dept_name) FROM departments""",
    "union": "SELECT manager_id FROM employees UNION SELECT manager_id FROM departments",
    "intersect": "SELECT dept_id, status FROM employees INTERSECT SELECT dept_id, status FROM projects",
    "named subquery": """
        WITH sizes AS (SELECT status, count(*) AS n FROM employees GROUP BY status HAVING count(*) > 1)
        SELECT status, rank() OVER (ORDER BY n DESC) FROM sizes""",
}


@pytest.fixture(scope="module")
def session(spark, rough_dir):
    session = spark.newSession()
    register_tables(session, rough_dir)
    return session


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_duckdb(session, rough_dir, name):
    assert collect_sorted(session.sql(QUERIES[name])) == sort_rows(
        connect(rough_dir).sql(QUERIES[name]).fetchall()
    )


def test_output_dir_exposes_both_output_and_input_tables(spark, sample_dir, output_dir):
    staff.dept_summary_refresh(spark, sample_dir, output_dir)
    assert sql(
        spark,
        output_dir,
        "SELECT dept_id FROM departments EXCEPT SELECT dept_id FROM dept_summary",
    ).isEmpty()
