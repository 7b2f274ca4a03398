"""Jobs that measure and remove redundant employee and project data in the denormalized assignments table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, lit, when

from tallyhouse.functions import or_zero
from tallyhouse.functions.text import full_name
from tallyhouse.operators.dependencies import (
    FunctionalDependency,
    profile_dependencies,
    check_lossless_join,
)
from tallyhouse.operators.joins import lookup, natural_join, union_all
from tallyhouse.plans.lineage import materialize, materialize_result
from tallyhouse.sources.store import open_store, read_table, read_tables

SHEET_KEY = ("emp_id", "project_id")

# One 3NF table per dependency, ordered so that each table joins to an earlier one.
DEPENDENCIES = (
    FunctionalDependency(
        "work", SHEET_KEY, ("job_role", "hours_worked", "assignment_date")
    ),
    FunctionalDependency("person", ("emp_id",), ("emp_name", "emp_department")),
    FunctionalDependency("project", ("project_id",), ("project_name", "supervisor_id")),
    FunctionalDependency(
        "supervisor", ("supervisor_id",), ("supervisor_name", "supervisor_dept")
    ),
)


def dependency_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find update anomalies: determinant values that map to conflicting dependent values."""
    assignments = read_table(spark, data_dir, "assignments").distinct()
    conflicts = union_all(
        dependency.groups(assignments)
        .filter(col("variant_count") > 1)
        .withColumnsRenamed(dict(zip(dependency.determinant, ("key_id", "second_id"))))
        .withColumn("dependency", lit(dependency.name))
        for dependency in DEPENDENCIES
    )
    return conflicts.select(
        "dependency", "key_id", "second_id", "variant_count", "row_count"
    )


def redundancy_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each functional dependency by normal form and count the redundant entries it causes."""
    assignments = read_table(spark, data_dir, "assignments").distinct()
    row_count = or_zero(F.sum("row_count"))
    determinant_count = count("*")
    return union_all(
        dependency.groups(assignments).agg(
            lit(dependency.name).alias("dependency"),
            lit(dependency.kind(SHEET_KEY)).alias("kind"),
            row_count.alias("row_count"),
            determinant_count.alias("determinant_count"),
            (row_count - determinant_count).alias("repeated_facts"),
            (count_if(col("variant_count") > 1) == 0).alias("holds"),
            (row_count > determinant_count).alias("breaks_bcnf"),
        )
        for dependency in DEPENDENCIES
    )


def normalize_assignments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Decompose assignments into four normalized tables and count the keys with conflicting values."""
    store = open_store(spark, data_dir, output_dir)
    assignments = store.read("assignments")
    store.write(
        replace={
            dependency.name: dependency.project(assignments)
            for dependency in DEPENDENCIES
        }
    )
    store.commit()
    return union_all(
        store.read(dependency.name)
        .groupBy(*dependency.determinant)
        .count()
        .agg(
            lit(dependency.name).alias("table_name"),
            or_zero(F.sum("count")).alias("row_count"),
            count("*").alias("key_count"),
            count_if(col("count") > 1).alias("conflicting_keys"),
        )
        for dependency in DEPENDENCIES
    )


def lossless_join_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing and spurious assignment rows after rejoining the normalized tables."""
    assignments = read_table(spark, data_dir, "assignments").drop("assignment_id")

    def check_decomposition() -> DataFrame:
        original = materialize(assignments.distinct())
        return check_lossless_join(
            original, [dependency.project(original) for dependency in DEPENDENCIES]
        )

    return materialize_result(spark, check_decomposition)


def discover_dependencies(
    spark: SparkSession, data_dir: str, tolerance_pct: int = 1
) -> DataFrame:
    """Infer exact and approximate functional dependencies from the assignments data."""
    violations = col("violating_rows")
    finding = when(violations == 0, "holds").when(
        100 * violations <= tolerance_pct * col("row_count"), "nearly"
    )
    dependencies = profile_dependencies(
        read_table(spark, data_dir, "assignments").distinct()
    )
    return dependencies.withColumn("finding", finding.otherwise("none"))


def natural_join_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join assignments to projects on all shared columns, which drops rows with outdated project names."""
    assignments, projects = read_tables(spark, data_dir, "assignments", "projects")
    return natural_join(assignments.distinct(), projects)


def stale_sheet_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find denormalized values in assignments that differ from the source employee or project record."""
    assignments, employees, projects = read_tables(
        spark, data_dir, "assignments", "employees", "projects"
    )
    sources = [
        employees.select("emp_id", full_name().alias("emp_name")),
        employees.select("emp_id", col("department").alias("emp_department")),
        projects.select("project_id", "project_name"),
    ]
    mismatches = []
    for source in sources:
        key, column_name = source.columns
        copies = assignments.groupBy(key, column_name).agg(
            count_distinct("assignment_id")
        )
        joined = lookup(
            copies.toDF("key_id", "copied_value", "row_count"),
            source.toDF("key_id", "true_value"),
            "key_id",
            "inner",
        )
        stale = joined.filter(~col("copied_value").eqNullSafe(col("true_value")))
        mismatches.append(stale.select(lit(column_name).alias("column_name"), "*"))
    return union_all(mismatches)
