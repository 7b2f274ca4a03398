"""Copies of the employees table, each clustered for one query pattern. Each job rebuilds its copy on every run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, desc_nulls_first, year

from tallyhouse.functions.money import total
from tallyhouse.functions.text import full_name
from tallyhouse.sources.layout import cluster_by_range
from tallyhouse.sources.store import open_store


def salary_range_lookup(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    above_salary: int = 52_000,
) -> DataFrame:
    """Write employees clustered by descending salary for data skipping, and return those above ``above_salary``."""
    store = open_store(spark, data_dir, output_dir)
    clustered = cluster_by_range(
        store.read("employees"), [desc_nulls_first("salary"), "dept_id"]
    )
    stored = store.replace("employees_by_salary", clustered)
    store.commit()
    high_earners = stored.filter(col("salary") > above_salary)
    return high_earners.select(
        "emp_id", full_name().alias("emp_name"), "dept_id", "salary"
    )


def hiring_cohorts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    since_year: int = 2020,
) -> DataFrame:
    """Write employees clustered by hire year, and return size, retention and total salary for each recent cohort."""
    store = open_store(spark, data_dir, output_dir)
    employees = store.read("employees").withColumn("hire_year", year("hire_date"))
    stored = store.replace(
        "employees_by_hire_year", cluster_by_range(employees, ["hire_year"])
    )
    store.commit()
    return (
        stored.filter(col("hire_year") >= since_year)
        .groupBy("hire_year")
        .agg(
            count("*").alias("hired_count"),
            count_if(col("status") == "Active").alias("active_count"),
            total("salary").alias("salary_sum"),
        )
    )
