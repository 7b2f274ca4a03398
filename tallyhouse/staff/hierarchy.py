"""Traverse the management hierarchy and reassign employees whose manager has left."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from tallyhouse.functions import is_true
from tallyhouse.operators.changes import update_by_key
from tallyhouse.operators.graphs import follow_parents
from tallyhouse.operators.joins import lookup
from tallyhouse.sources.store import open_store, read_table


def management_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each employee's top-level manager, hierarchy depth, and count of direct and indirect reports.

    A chain that reaches a cycle has no top-level manager or depth, but its reports are still counted.
    """
    edges = (
        read_table(spark, data_dir, "employees")
        .select("emp_id", "manager_id")
        .toDF("node", "parent")
    )
    return follow_parents(edges).select(
        col("node").alias("emp_id"),
        col("root").alias("top_emp_id"),
        col("depth").cast("int"),
        col("endless").alias("in_cycle"),
        col("descendants").alias("total_reports"),
    )


def reassign_stranded_reports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reassign current employees whose manager is terminated or unknown to their department head.

    The manager is set to null if the head is also terminated or unknown, or is the employee being reassigned.
    Returns the reassignments.
    """
    store = open_store(spark, data_dir, output_dir)
    if store.begin(
        "reassign_stranded_reports", store.input_locations("employees", "departments")
    ):
        employees = store.read("employees")
        current_employees = employees.filter(~is_true(col("status") == "Terminated"))
        current_ids = current_employees.select("emp_id")
        join_keys = {"manager_id": "emp_id"}
        heads = lookup(store.read("departments"), current_ids, join_keys, "left_semi")
        orphaned = lookup(
            current_employees.dropna(subset="manager_id"),
            current_ids,
            join_keys,
            "left_anti",
        )
        head_id = col("head_id")
        changes = lookup(
            orphaned,
            heads.select("dept_id", col("manager_id").alias("head_id")),
            "dept_id",
        ).select(
            "emp_id",
            col("manager_id").alias("old_manager_id"),
            when(head_id != col("emp_id"), head_id).alias("new_manager_id"),
        )
        updates = store.replace("manager_moves", changes).select(
            "emp_id", col("new_manager_id").alias("manager_id")
        )
        store.replace("employees", update_by_key(employees, updates, ["emp_id"]))
        store.commit("reassign_stranded_reports")
    return store.read("manager_moves")
