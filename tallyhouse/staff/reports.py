"""Reports on employees, salaries and project assignments."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    greatest,
    least,
    length,
    lit,
    struct,
    substring,
    when,
    year,
)

from tallyhouse.functions import is_true
from tallyhouse.functions.dates import whole_years_between
from tallyhouse.functions.money import divide, mean, multiply_exact, total
from tallyhouse.functions.text import fill_template, full_name, upper_case
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.ordered import with_rank
from tallyhouse.sources.store import read_table, read_tables

SALARY_TYPE = "decimal(10,2)"


def employee_directory(
    spark: SparkSession, data_dir: str, as_of: date = date(2025, 6, 30)
) -> DataFrame:
    """List employees with formatted names, salary figures, years of service and manager name."""
    employees = read_table(spark, data_dir, "employees")
    managers = employees.select("emp_id", full_name().alias("manager_name"))
    return lookup(employees, managers, {"manager_id": "emp_id"}).select(
        "emp_id",
        full_name().alias("full_name"),
        upper_case(full_name()).alias("upper_name"),
        length("last_name").alias("last_name_length"),
        coalesce("email", lit("No email provided")).alias("contact"),
        substring("email", 1, 3).alias("email_prefix"),
        divide("salary", lit(12)).cast(SALARY_TYPE).alias("monthly_salary"),
        multiply_exact("salary", "0.10").cast("decimal(12,4)").alias("raise_amount"),
        year("hire_date").alias("hire_year"),
        whole_years_between("hire_date", lit(as_of)).alias("years_with_company"),
        "manager_name",
    )


def employee_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build employee lists filtered by hire date, salary, name and department in a single pass."""
    employees = read_table(spark, data_dir, "employees")
    salary = col("salary")
    last_name = col("last_name")
    is_recent = col("hire_date") > date(2020, 1, 1)
    is_high_paid = salary > 65_000
    in_it = col("department") == "IT"
    min_sales_salary = (
        employees.filter(col("department") == "Sales").select(F.min(salary)).scalar()
    )
    list_filters = {
        "recent_hires": is_recent,
        "mid_salary": salary.between(60_000, 70_000),
        "s_or_j": last_name.like("S%") | last_name.like("J%"),
        "managed_it": in_it & col("manager_id").isNotNull(),
        "high_or_recent": is_high_paid | is_recent,
        "it_and_high": in_it & is_high_paid,
        "above_any_sales": salary > min_sales_salary,
    }
    memberships = array(
        *[when(is_member, name) for name, is_member in list_filters.items()]
    )
    return employees.select(
        explode(memberships).alias("list_name"), "emp_id", salary
    ).dropna(subset="list_name")


def payroll_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the company-wide maximum, minimum and total salary, with employee and department counts."""
    return read_table(spark, data_dir, "employees").agg(
        count("*").alias("employee_count"),
        count_distinct(struct("department")).alias("department_count"),
        F.max("salary").alias("max_salary"),
        F.min("salary").alias("min_salary"),
        total("salary").alias("total_payroll"),
    )


def salary_rank_with_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank employees by salary within their department and include their average hours per assignment."""
    employees, assignments = read_tables(spark, data_dir, "employees", "assignments")
    assignment_hours = assignments.select(
        "assignment_id", "emp_id", "hours_worked"
    ).distinct()
    avg_hours = assignment_hours.groupBy("emp_id").agg(
        mean("hours_worked").alias("avg_hours")
    )
    staff = employees.select(
        "emp_id", full_name().alias("full_name"), "department", "salary"
    )
    return (
        with_rank(staff, "salary_rank", "salary", keys=["department"])
        .join(avg_hours, "emp_id", "left")
        .select("emp_id", "full_name", "department", "avg_hours", "salary_rank")
    )


def department_top_earner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return salary statistics and the highest-paid employee per department name. Null salaries rank first."""
    sort_key = struct(
        (-col("salary")).alias("descending"), "emp_id", full_name().alias("name")
    )
    top_earner = when(col("department").isNotNull(), F.min(sort_key))
    rounded_mean = divide(F.sum("salary"), count("salary"))
    employees = read_table(spark, data_dir, "employees")
    salary_type = employees.schema["salary"].dataType
    return employees.groupBy("department").agg(
        count("*").alias("total_employees"),
        mean("salary").alias("avg_salary"),
        top_earner["emp_id"].alias("top_emp_id"),
        top_earner["name"].alias("highest_paid_employee"),
        greatest(F.max("salary"), rounded_mean)
        .cast(salary_type)
        .alias("greatest_value"),
        least(F.min("salary"), rounded_mean).cast(salary_type).alias("least_value"),
    )


def employee_assignment_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each employee has an assignment, is on an active project, or is unassigned.

    ``surely_unassigned`` follows SQL NOT IN semantics: it is null instead of true if any assignment has a
    null ``emp_id``.
    """
    employees, assignments, projects = read_tables(
        spark, data_dir, "employees", "assignments", "projects"
    )
    active_projects = projects.filter(col("status") == "Active").select("project_id")
    by_employee = lookup(
        assignments, active_projects, "project_id", found="is_active"
    ).groupBy("emp_id")
    has_assignment = col("any_active").isNotNull()
    has_null_emp_id = assignments.filter(col("emp_id").isNull()).exists()
    return employees.join(
        by_employee.agg(bool_or("is_active").alias("any_active")), "emp_id", "left"
    ).select(
        "emp_id",
        has_assignment.alias("has_assignment"),
        is_true("any_active").alias("on_active_project"),
        (~has_assignment).alias("is_unassigned"),
        when(has_assignment, False)
        .when(~has_null_emp_id, True)
        .alias("surely_unassigned"),
    )


def project_hours(
    spark: SparkSession, data_dir: str, above_hours: int = 150
) -> DataFrame:
    """Return total hours and distinct employee count per project name, for totals over ``above_hours``."""
    projects, assignments = read_tables(spark, data_dir, "projects", "assignments")
    assignment_hours = assignments.select(
        "assignment_id", "project_id", "emp_id", "hours_worked"
    ).distinct()
    return (
        lookup(
            assignment_hours,
            projects.select("project_id", "project_name"),
            "project_id",
            "inner",
        )
        .groupBy("project_name")
        .agg(
            F.sum("hours_worked").cast("decimal(38,1)").alias("total_hours"),
            count_distinct("emp_id").alias("num_employees"),
        )
        .filter(col("total_hours") > above_hours)
    )


def project_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a budget category and a one-line description for each project."""
    budget = col("budget")
    category = (
        when(budget > 150_000, "Large")
        .when(budget >= 100_000, "Medium")
        .otherwise("Small")
    )
    info = fill_template(
        "Project: %s - Budget: $%s - Status: %s", "project_name", budget, "status"
    )
    projects = read_table(spark, data_dir, "projects")
    return projects.select(
        "project_id", category.alias("budget_category"), info.alias("project_info")
    )


def cross_department_work(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the hours each department's employees worked on other departments' projects, for internal billing."""
    employees, assignments, projects = read_tables(
        spark, data_dir, "employees", "assignments", "projects"
    )
    assignment_hours = assignments.select(
        "assignment_id", "emp_id", "project_id", "hours_worked"
    ).distinct()
    employee_depts = employees.select("emp_id", col("dept_id").alias("home_dept_id"))
    project_depts = projects.select("project_id", col("dept_id").alias("host_dept_id"))
    return (
        lookup(
            lookup(assignment_hours, employee_depts, "emp_id", "inner"),
            project_depts,
            "project_id",
            "inner",
        )
        .filter(col("home_dept_id") != col("host_dept_id"))
        .groupBy("home_dept_id", "host_dept_id")
        .agg(
            count("*").alias("assignment_count"),
            count_distinct("emp_id").alias("employee_count"),
            F.sum("hours_worked").cast("decimal(38,1)").alias("total_hours"),
        )
    )
