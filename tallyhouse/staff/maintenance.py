"""Bulk updates and deletes on the staff tables.

Each job is idempotent per output directory, so a rerun does not apply a raise twice. Jobs that share an
output directory build on each other's results.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, date_add, lit, when

from tallyhouse.functions import is_true
from tallyhouse.functions.money import divide, multiply_exact
from tallyhouse.operators.changes import (
    delete,
    reset_to_default,
    update,
    update_by_key,
    preview_update,
)
from tallyhouse.operators.columns import replace_column_values
from tallyhouse.operators.joins import lookup, union_all
from tallyhouse.sources.store import Store, open_store


def widen_salary(employees: DataFrame) -> DataFrame:
    """Cast ``salary`` to a wider decimal so that a raise on the maximum value cannot overflow."""
    return replace_column_values(
        employees, {"salary": col("salary").cast("decimal(12,2)")}
    )


def apply_yearly_maintenance(employees: DataFrame) -> DataFrame:
    """Apply the yearly employee updates and deletes in order. Spark runs all steps in a single scan."""
    salary = col("salary")
    hire_date = col("hire_date")
    status = col("status")
    department = col("department")
    salary_band = (
        when(salary > 80_000, "Management")
        .when(salary >= 50_000, "Senior")
        .otherwise("Junior")
    )

    staff = update(widen_salary(employees), {"salary": multiply_exact(salary, "1.1")})
    staff = update(
        staff,
        {"status": lit("Senior")},
        (salary > 60_000) & (hire_date < date(2020, 1, 1)),
    )
    staff = update(staff, {"department": salary_band})
    staff = reset_to_default(staff, "department", status == "Inactive")
    staff = delete(staff, status == "Terminated")
    staff = delete(
        staff, (salary < 40_000) & (hire_date > date(2023, 1, 1)) & department.isNull()
    )
    staff = update(staff, {"department": lit("Unassigned")}, department.isNull())
    return delete(staff, salary.isNull())


def staff_maintenance_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Raise all salaries, reclassify employees by salary, and delete those terminated or with a null salary."""
    store = open_store(spark, data_dir, output_dir)
    if store.begin("staff_maintenance_run", store.input_locations("employees")):
        store.replace("employees", apply_yearly_maintenance(store.read("employees")))
        store.commit("staff_maintenance_run")
    return store.read("employees").select("emp_id", "department", "salary", "status")


def department_raises_returning(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Give IT a flat raise and Sales a percentage raise and a promotion, returning old and new values.

    A snapshot of the affected rows is saved to ``employees_before_raises`` before the update.
    """
    store = open_store(spark, data_dir, output_dir)
    is_affected = col("department").isin("IT", "Sales")
    in_sales = col("department") == "Sales"
    updates = {
        "salary": when(in_sales, multiply_exact("salary", "1.15")).otherwise(
            col("salary") + 5_000
        ),
        "status": when(in_sales, "Promoted").otherwise(col("status")),
    }
    if store.begin("department_raises", store.input_locations("employees")):
        employees = store.read("employees")
        store.replace("employees_before_raises", employees.filter(is_affected))
        store.replace(
            "employees", update(widen_salary(employees), updates, is_affected)
        )
        store.commit("department_raises")
    snapshot = store.read("employees_before_raises")
    old_salary = col("old_salary").cast(snapshot.schema["salary"].dataType)
    return preview_update(widen_salary(snapshot), updates).select(
        "emp_id", "department", old_salary, "new_salary", "old_status", "new_status"
    )


def raise_by_department_budget(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Raise salaries by 10% in departments with a budget above 100,000 and by 5% elsewhere.

    The join key is the department name. If it matches multiple departments, the salary is left unchanged
    and the name is reported in ``ambiguous_departments``.
    """
    store = open_store(spark, data_dir, output_dir)
    if store.begin(
        "raise_by_department_budget", store.input_locations("employees", "departments")
    ):
        employees = store.read("employees")
        outcome = col("outcome")
        by_name = (
            store.read("departments").dropna(subset="dept_name").groupBy("dept_name")
        )
        budgets = by_name.agg(
            count("*").alias("matches"), F.max("budget").alias("budget")
        )
        is_ambiguous = col("matches") > 1
        tier = (
            when(is_ambiguous, "ambiguous")
            .when(col("budget") > 100_000, "high")
            .otherwise("standard")
        )
        tiered = lookup(employees, budgets, {"department": "dept_name"})
        tiered = tiered.withColumns({"outcome": tier, "old_salary": col("salary")})
        new_salary = when(
            outcome == "high", multiply_exact("salary", "1.10")
        ).otherwise(multiply_exact("salary", "1.05"))
        updated = update(
            widen_salary(tiered), {"salary": new_salary}, outcome != "ambiguous"
        )
        store.write(
            replace={
                "employees": updated.select(*employees.columns),
                "budget_raises": updated.select(
                    "emp_id", outcome, "old_salary", col("salary").alias("new_salary")
                ),
                "ambiguous_departments": budgets.filter(is_ambiguous).drop("budget"),
            }
        )
        store.commit("raise_by_department_budget")
    return store.read("budget_raises")


def budgets_from_salaries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Set each budget to 1.2 times the mean salary for that department name, or to null if there is none."""
    store = open_store(spark, data_dir, output_dir)
    if store.begin(
        "budgets_from_salaries", store.input_locations("employees", "departments")
    ):
        departments = store.read("departments")
        new_budget = divide(
            multiply_exact(F.sum("salary"), "1.2"), count("salary"), places=0
        ).cast("bigint")
        budgets = (
            store.read("employees")
            .groupBy("department")
            .agg(new_budget.alias("new_budget"))
        )
        changes = lookup(departments, budgets, {"dept_name": "department"})
        changes = store.replace(
            "budget_changes",
            changes.select("dept_id", col("budget").alias("old_budget"), "new_budget"),
        )
        updates = changes.select("dept_id", col("new_budget").alias("budget"))
        store.replace("departments", update_by_key(departments, updates, ["dept_id"]))
        store.commit("budgets_from_salaries")
    return store.read("budget_changes")


def extend_project_deadlines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extend projects by 30 days if the budget exceeds 50,000 and the department has more than three employees.

    Employees are matched to departments by department name.
    """
    store = open_store(spark, data_dir, output_dir)
    if store.begin(
        "extend_project_deadlines",
        store.input_locations("projects", "employees", "departments"),
    ):
        projects = store.read("projects")
        large_depts = (
            store.read("employees")
            .groupBy("department")
            .count()
            .filter(col("count") > 3)
        )
        eligible_depts = lookup(
            store.read("departments"),
            large_depts,
            {"dept_name": "department"},
            "left_semi",
        )
        flagged = lookup(
            projects, eligible_depts.select("dept_id"), "dept_id", found="extended"
        )
        flagged = flagged.withColumn(
            "extended", col("extended") & is_true(col("budget") > 50_000)
        )
        updated = update(
            flagged, {"end_date": date_add("end_date", 30)}, col("extended")
        )
        store.write(
            replace={
                "projects": updated.select(*projects.columns),
                "project_deadlines": updated.select(
                    "project_id", "extended", "end_date"
                ),
            }
        )
        store.commit("extend_project_deadlines")
    return store.read("project_deadlines")


def move_rows(
    store: Store, table: str, source_df: DataFrame, condition: Column, destination: str
) -> None:
    """Move rows matching ``condition`` to another table with the same schema, in a single pass.

    ``source_df`` holds all rows of ``table``, plus any extra columns that the condition references.
    """
    schema = store.read(table).schema
    store.create(destination, schema)
    store.truncate(table)
    routed = source_df.withColumn(
        "destination", when(condition, destination).otherwise(table)
    )
    store.route(routed, "destination", {table: schema.names, destination: schema.names})


def archive_inactive_employees(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Move inactive employees to ``employee_archive`` and report where each employee is now stored."""
    store = open_store(spark, data_dir, output_dir)
    move_rows(
        store,
        "employees",
        store.read("employees"),
        col("status") == "Inactive",
        "employee_archive",
    )
    store.commit()
    tables_by_label = {"employees": "employees", "archive": "employee_archive"}
    return union_all(
        store.read(table).select(
            "emp_id", lit(label).alias("stored_in"), "status", "salary", "hire_date"
        )
        for label, table in tables_by_label.items()
    )


def delete_unused_departments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Delete departments that no employee references and return the deleted rows."""
    store = open_store(spark, data_dir, output_dir)
    if store.begin(
        "delete_unused_departments", store.input_locations("employees", "departments")
    ):
        used_dept_ids = store.read("employees").select("dept_id").distinct()
        flagged = lookup(
            store.read("departments"), used_dept_ids, "dept_id", found="is_used"
        )
        move_rows(store, "departments", flagged, ~col("is_used"), "deleted_departments")
        store.commit("delete_unused_departments")
    return store.read("deleted_departments")


def purge_ended_projects(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    ended_before: date = date(2023, 1, 1),
) -> DataFrame:
    """Delete projects that ended before the retention cutoff and return all projects deleted so far."""
    store = open_store(spark, data_dir, output_dir)
    move_rows(
        store,
        "projects",
        store.read("projects"),
        col("end_date") < ended_before,
        "deleted_projects",
    )
    store.commit()
    return store.read("deleted_projects")
