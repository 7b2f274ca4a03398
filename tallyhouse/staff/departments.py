"""Reports that join employees and projects to departments on ``dept_id``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    lit,
    sequence,
    when,
)

from tallyhouse.functions import or_zero
from tallyhouse.functions.money import divide, total
from tallyhouse.functions.text import full_name, assign_tier
from tallyhouse.operators.joins import lookup, lookup_full_outer, union_all
from tallyhouse.operators.ordered import (
    RunningAggregate,
    accumulate,
    nulls_last,
    with_row_number,
)
from tallyhouse.plans.lineage import materialize
from tallyhouse.sources.store import read_tables

# Exclusive lower salary bound for each grade, and the fallback grade for all other employees.
GRADE_THRESHOLDS = {"High": 60_000, "Medium": 50_000}
LOWEST_GRADE = "Standard"

# Caps fan-out in the roster join: each row matches at most this many projects.
PROJECTS_PER_BLOCK = 64


def salary_grade() -> Column:
    """Return the grade for an employee's ``salary``."""
    return assign_tier("salary", GRADE_THRESHOLDS, LOWEST_GRADE)


def with_staff_metrics(departments: DataFrame, employees: DataFrame) -> DataFrame:
    """Add each department's headcount and total, average, maximum and minimum salary, defaulting to 0."""
    metrics = {
        "employee_count": count("*"),
        "salary_sum": total("salary"),
        "avg_salary": divide(F.sum("salary"), count("salary")).cast(
            employees.schema["salary"].dataType
        ),
        "max_salary": F.max("salary"),
        "min_salary": F.min("salary"),
    }
    return _with_metrics(departments, employees, metrics)


def with_project_metrics(departments: DataFrame, projects: DataFrame) -> DataFrame:
    """Add each department's project count and total project budget, defaulting to 0."""
    return _with_metrics(
        departments,
        projects,
        {"project_count": count("*"), "budget_sum": total("budget")},
    )


def _with_metrics(
    departments: DataFrame, detail_rows: DataFrame, metrics: dict[str, Column]
) -> DataFrame:
    aggregated = detail_rows.groupBy("dept_id").agg(
        *[metric.alias(name) for name, metric in metrics.items()]
    )
    return departments.join(aggregated, "dept_id", "left").withColumns(
        {name: or_zero(name) for name in metrics}
    )


def building_staff(
    spark: SparkSession, data_dir: str, location: str = "Building A"
) -> DataFrame:
    """Join employees to the departments at ``location``, returning both left-join and inner-join variants."""
    employees, departments = read_tables(spark, data_dir, "employees", "departments")
    building_departments = departments.filter(col("location") == location).select(
        "dept_id", "dept_name"
    )
    variants = when(col("is_located"), lit(["all_staff", "located_only"])).otherwise(
        lit(["all_staff"])
    )
    return lookup(
        employees, building_departments, "dept_id", found="is_located"
    ).select(
        explode(variants).alias("variant"),
        "emp_id",
        full_name().alias("emp_name"),
        "dept_name",
        "salary",
    )


def staff_department_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """List employees without a department and departments without employees."""
    employees, departments = read_tables(spark, data_dir, "employees", "departments")
    unmatched_employees = lookup(
        employees, departments.select("dept_id"), "dept_id", "left_anti"
    ).select(
        lit("Employee without department").alias("record_status"),
        "emp_id",
        full_name().alias("emp_name"),
        "dept_id",
    )
    unmatched_departments = departments.join(
        employees.select("dept_id").distinct(), "dept_id", "left_anti"
    ).select(
        lit("Department without employees").alias("record_status"),
        "dept_id",
        "dept_name",
    )
    return union_all([unmatched_employees, unmatched_departments])


def department_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full outer join of projects and departments."""
    departments, projects = read_tables(spark, data_dir, "departments", "projects")
    project_rows = projects.select("project_id", "project_name", "budget", "dept_id")
    return lookup_full_outer(
        project_rows, departments.select("dept_id", "dept_name"), "dept_id"
    )


def department_grade_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return headcount and total salary for every department and salary grade, including empty combinations."""
    departments, employees = read_tables(spark, data_dir, "departments", "employees")
    grades = explode(lit([*GRADE_THRESHOLDS, LOWEST_GRADE])).alias("salary_grade")
    grade_metrics = employees.groupBy(
        "dept_id", salary_grade().alias("salary_grade")
    ).agg(count("*").alias("employee_count"), total("salary").alias("salary_sum"))
    return (
        departments.select("dept_id", grades, "dept_name")
        .join(grade_metrics, ["dept_id", "salary_grade"], "left")
        .withColumns({name: or_zero(name) for name in ("employee_count", "salary_sum")})
    )


def department_size_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all departments by descending headcount, breaking ties by name and then ID."""
    departments, employees = read_tables(spark, data_dir, "departments", "employees")
    sizes = with_staff_metrics(departments, employees).select(
        "dept_id", "dept_name", "employee_count"
    )
    return with_row_number(
        materialize(sizes),
        "position",
        [-col("employee_count"), nulls_last("dept_name"), "dept_id"],
    )


def well_paid_departments(
    spark: SparkSession, data_dir: str, above_salary: int = 50_000
) -> DataFrame:
    """List the departments whose unrounded average salary exceeds ``above_salary``."""
    departments, employees = read_tables(spark, data_dir, "departments", "employees")
    payroll = employees.groupBy("dept_id").agg(
        count("salary").alias("paid_count"), F.sum("salary").alias("pay")
    )
    return departments.join(
        payroll.filter(col("pay") > col("paid_count") * above_salary), "dept_id"
    ).select(
        "dept_id",
        "dept_name",
        "paid_count",
        divide("pay", "paid_count")
        .cast(employees.schema["salary"].dataType)
        .alias("avg_salary"),
    )


def build_roster(
    departments: DataFrame,
    employees: DataFrame,
    projects: DataFrame,
    block_size: int = PROJECTS_PER_BLOCK,
) -> DataFrame:
    """Return all employee-project pairs within each department, numbered by department and employee name.

    The output pairs are never sorted or shuffled. Each row number is the employee's offset, computed with a
    running sum, plus the project's position within its department. Projects are joined in blocks to reduce
    skew by spreading large departments across many tasks.
    """
    staff = employees.select(
        "dept_id", "emp_id", full_name().alias("emp_name"), "salary"
    )
    project_counts = with_project_metrics(
        departments.select("dept_id", "dept_name"), projects
    ).drop("budget_sum")
    dept_staff = materialize(
        lookup_full_outer(staff, project_counts, "dept_id", keep_unmatched_rows=False)
    )
    fan_out = greatest("project_count", lit(1))
    order = [nulls_last("dept_name"), nulls_last("emp_name"), "dept_id", "emp_id"]
    dept_staff = accumulate(
        dept_staff,
        [],
        order,
        {"rows_before": RunningAggregate(fan_out)},
        inclusive=False,
    )

    def get_block_id(position: Column) -> Column:
        return floor((position - 1) / block_size)

    project_rows = projects.select("dept_id", "project_id", "project_name", "budget")
    project_rows = with_row_number(
        project_rows, "place", ["project_id"], keys=["dept_id"]
    ).withColumn("block", get_block_id(col("place")))
    dept_staff = dept_staff.withColumn(
        "block", explode(sequence(lit(0), get_block_id(fan_out)))
    ).hint("rebalance")
    row_no = or_zero("rows_before") + coalesce("place", lit(1))
    return lookup(dept_staff, project_rows, ["dept_id", "block"]).select(
        row_no.alias("row_no"),
        "dept_id",
        "dept_name",
        "emp_id",
        "emp_name",
        "salary",
        "project_id",
        "project_name",
        "budget",
    )


def department_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the numbered roster of employees and projects by department, including departments missing either."""
    return build_roster(
        *read_tables(spark, data_dir, "departments", "employees", "projects")
    )
