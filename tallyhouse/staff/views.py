"""Named and materialized views for the staff database."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, greatest, lit, when

from tallyhouse.functions import or_zero
from tallyhouse.functions.money import TOTAL_TYPE, divide
from tallyhouse.functions.text import full_name, assign_tier
from tallyhouse.operators.columns import add_column
from tallyhouse.operators.joins import lookup, union_all
from tallyhouse.plans.views import MaterializedView, named_view
from tallyhouse.sources.store import open_store, read_table, read_tables
from tallyhouse.staff.departments import (
    salary_grade,
    with_project_metrics,
    with_staff_metrics,
)

# Budget above which each approval level is required, and the default level for the view's other projects.
APPROVAL_THRESHOLDS = {
    "Critical Review Required": 150_000,
    "Management Approval Needed": 100_000,
}
LOWEST_APPROVAL = "Standard Process"


@named_view
def employee_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish employees that have a matching department, with department name, location and salary grade."""
    employees, departments = read_tables(spark, data_dir, "employees", "departments")
    joined = lookup(
        employees,
        departments.select("dept_id", "dept_name", "location"),
        "dept_id",
        "inner",
    )
    return joined.select(
        "emp_id",
        full_name().alias("emp_name"),
        "salary",
        "dept_name",
        "location",
        salary_grade().alias("salary_grade"),
    )


@named_view
def top_performers(
    spark: SparkSession, data_dir: str, above_salary: int = 55_000
) -> DataFrame:
    """Publish employees who earn more than ``above_salary``, including those without a department."""
    employees, departments = read_tables(spark, data_dir, "employees", "departments")
    high_earners = employees.filter(col("salary") > above_salary)
    high_earners = lookup(
        high_earners, departments.select("dept_id", "dept_name"), "dept_id"
    )
    return high_earners.select(
        "emp_id", full_name().alias("emp_name"), "salary", "dept_name"
    )


def _pay_details(employees: DataFrame) -> DataFrame:
    return employees.select(
        "emp_id", full_name().alias("emp_name"), "dept_id", "salary"
    )


@named_view
def hr_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish pay details for HR employees."""
    return _pay_details(
        read_table(spark, data_dir, "employees").filter(col("department") == "HR")
    )


@named_view
def it_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish pay details for IT employees."""
    return _pay_details(
        read_table(spark, data_dir, "employees").filter(col("department") == "IT")
    )


@named_view
def finance_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish pay details for all employees, excluding the ``dept_id`` column."""
    return _pay_details(read_table(spark, data_dir, "employees")).drop("dept_id")


def restricted_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish ``hr_employees``, ``it_employees`` and ``finance_employees``, each limited to its role's data."""
    views_by_role = {
        "hr": hr_employees,
        "it": it_employees,
        "finance": finance_employees,
    }
    return union_all(
        view(spark, data_dir).select(lit(role).alias("view_name"), "*")
        for role, view in views_by_role.items()
    )


@named_view
def dept_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish headcount and average, maximum and minimum salary per department, including empty departments."""
    metrics = with_staff_metrics(
        *read_tables(spark, data_dir, "departments", "employees")
    )
    return metrics.select(
        "dept_id",
        "dept_name",
        "employee_count",
        "avg_salary",
        "max_salary",
        "min_salary",
    )


def _scale_by_join_fanout(metric_col: str, fanout_col: str) -> Column:
    """Scale a department metric as if summed over the employee-project join, without performing the join."""
    return col(metric_col) * greatest(fanout_col, lit(1))


@named_view
def dept_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish headcount, average salary, project count, budget and budget per employee for each department.

    The dashboard is defined over all employee-project pairs, so join fan-out inflates its counts and
    budget. ``true_budget_per_employee`` is not affected.
    """
    departments, employees, projects = read_tables(
        spark, data_dir, "departments", "employees", "projects"
    )
    # With join fan-out, the headcount cancels out of the ratio, leaving the budget per project.
    budget_per_pair = when(
        col("employee_count") > 0, divide("budget_sum", "project_count")
    )
    return with_project_metrics(
        with_staff_metrics(departments, employees), projects
    ).select(
        "dept_id",
        "dept_name",
        "location",
        _scale_by_join_fanout("employee_count", "project_count").alias(
            "employee_count"
        ),
        "avg_salary",
        _scale_by_join_fanout("project_count", "employee_count").alias(
            "active_projects"
        ),
        _scale_by_join_fanout("budget_sum", "employee_count").alias(
            "total_project_budget"
        ),
        or_zero(budget_per_pair).cast(TOTAL_TYPE).alias("budget_per_employee"),
        or_zero(divide("budget_sum", "employee_count"))
        .cast(TOTAL_TYPE)
        .alias("true_budget_per_employee"),
    )


def project_teams(
    projects: DataFrame, departments: DataFrame, employees: DataFrame
) -> DataFrame:
    """Return each project with its department's name, location and ``team_size`` (headcount by ``dept_id``)."""
    team_sizes = employees.groupBy("dept_id").agg(count("*").alias("team_size"))
    dept_details = departments.select("dept_id", "dept_name", "location").join(
        team_sizes, "dept_id", "full"
    )
    return lookup(projects, dept_details, "dept_id").select(
        "project_id",
        "project_name",
        "budget",
        "dept_name",
        "location",
        or_zero("team_size").alias("team_size"),
    )


@named_view
def project_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish projects with their department's name, location and team size."""
    return project_teams(
        *read_tables(spark, data_dir, "projects", "departments", "employees")
    )


@named_view
def high_budget_projects(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = datetime(2025, 6, 30, 18),
    above_budget: int = 75_000,
) -> DataFrame:
    """Publish high-budget projects with their required approval level. ``created_date`` defaults to ``run_time``."""
    projects, departments = read_tables(spark, data_dir, "projects", "departments")
    dated = add_column(
        projects, "created_date", "timestamp_ntz", default=f"TIMESTAMP_NTZ '{run_time}'"
    )
    joined = lookup(
        dated.filter(col("budget") > above_budget),
        departments.select("dept_id", "dept_name"),
        "dept_id",
    )
    approval = assign_tier("budget", APPROVAL_THRESHOLDS, LOWEST_APPROVAL).alias(
        "approval_status"
    )
    return joined.select(
        "project_id", "project_name", "budget", "dept_name", "created_date", approval
    )


def department_summary(
    departments: DataFrame, employees: DataFrame, projects: DataFrame
) -> DataFrame:
    """Return employee, salary, project and budget totals, with and without employee-project join fan-out."""
    return with_project_metrics(
        with_staff_metrics(departments, employees), projects
    ).select(
        "dept_id",
        "dept_name",
        _scale_by_join_fanout("employee_count", "project_count").alias(
            "total_employees"
        ),
        _scale_by_join_fanout("salary_sum", "project_count").alias("total_salaries"),
        _scale_by_join_fanout("project_count", "employee_count").alias(
            "total_projects"
        ),
        _scale_by_join_fanout("budget_sum", "employee_count").alias(
            "total_project_budget"
        ),
        "employee_count",
        "salary_sum",
        "project_count",
        "budget_sum",
    )


def project_statistics(
    projects: DataFrame, departments: DataFrame, employees: DataFrame
) -> DataFrame:
    """Return each project with its department's name and employee count."""
    teams = project_teams(projects, departments, employees)
    return teams.drop("location").withColumnRenamed("team_size", "assigned_employees")


DEPT_SUMMARY = MaterializedView(
    "dept_summary",
    department_summary,
    ("departments", "employees", "projects"),
    ("dept_id",),
)
PROJECT_STATS = MaterializedView(
    "project_stats",
    project_statistics,
    ("projects", "departments", "employees"),
    ("project_id",),
)


def dept_summary_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Create or refresh the ``dept_summary`` materialized view."""
    return DEPT_SUMMARY.refresh(open_store(spark, data_dir, output_dir))


def project_stats_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Create the ``project_stats`` materialized view with no data if it does not exist, then refresh it."""
    store = open_store(spark, data_dir, output_dir)
    PROJECT_STATS.define(store)
    return PROJECT_STATS.refresh(store)
