"""Insert rows into the stored ``employees`` table. Each function is idempotent per ``step`` name."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when
from pyspark.sql.types import StructType

from tallyhouse.operators.changes import (
    CheckedView,
    find_unmatched_rows,
    update,
    with_conflicting_ids,
    with_sequential_ids,
)
from tallyhouse.operators.columns import conform_to_schema, set_default
from tallyhouse.operators.joins import union_all
from tallyhouse.plans.lineage import materialize, scratch_scope
from tallyhouse.sources.store import Store
from tallyhouse.staff.maintenance import widen_salary

DEFAULT_STATUS = "'Active'"


def insert_new_applicants(
    store: Store, step: str, applicants: DataFrame, order: Sequence[str]
) -> DataFrame:
    """Insert applicants whose name matches no existing employee, and return the inserted rows.

    New IDs are assigned in ``order`` and missing columns get their defaults. Columns not in the table schema,
    such as an application number, are returned but not inserted.
    """
    if not store.is_done(step):
        employees = set_default(store.read("employees"), "status", DEFAULT_STATUS)
        schema = StructType(
            [
                *employees.schema,
                *(f for f in applicants.schema if f.name not in employees.columns),
            ]
        )
        with scratch_scope(store.spark):
            unmatched = materialize(
                find_unmatched_rows(employees, applicants, ["first_name", "last_name"])
            )
            hires = store.replace(
                step,
                conform_to_schema(
                    with_sequential_ids(unmatched, employees, order), schema
                ),
            )
        store.append("employees", hires.select(*employees.columns))
        store.commit(step)
    return store.read(step)


def insert_unique_emails(store: Store, step: str, rows: DataFrame) -> DataFrame:
    """Insert rows, skipping any whose email conflicts with an existing employee or an incoming row with a lower ID.

    Returns each incoming ``emp_id``, an ``inserted`` flag and, for skipped rows, the conflicting ``holder_emp_id``.
    """
    if not store.is_done(step):
        checked_rows = with_conflicting_ids(store.read("employees"), rows, ["email"])
        checked_rows = store.replace(
            step, checked_rows.withColumn("inserted", col("holder").isNull())
        )
        store.append("employees", checked_rows.filter("inserted").select(*rows.columns))
        store.commit(step)
    return store.read(step).select(
        "emp_id", "inserted", col("holder").alias("holder_emp_id")
    )


def write_through_view(
    store: Store,
    step: str,
    view: CheckedView,
    values: Mapping[str, Column],
    rows: DataFrame,
) -> DataFrame:
    """Update the rows visible in the view with ``values``, then insert ``rows`` through the view.

    Rows that would violate the view's predicate are rejected and saved to ``<step>_refused``. Returns each ``emp_id``
    with its ``outcome`` ('updated', 'hidden', 'inserted' or 'refused') and its columns in the resulting table.
    """
    if not store.is_done(step):
        employees = widen_salary(store.read("employees"))
        updated, rejected_updates = view.update(employees, values)
        final_employees, rejected_inserts = view.insert(updated, rows)
        attempted_updates = update(
            employees.withColumn("was_shown", view.shows()), values, view.shows()
        )
        update_outcome = (
            when(~col("was_shown"), "hidden")
            .when(view.shows(), "updated")
            .otherwise("refused")
        )
        insert_outcome = when(view.shows(), "inserted").otherwise("refused")
        outcomes = [
            attempted_updates.select("emp_id", update_outcome.alias("outcome")),
            conform_to_schema(rows, employees.schema).select(
                "emp_id", insert_outcome.alias("outcome")
            ),
        ]
        rejected = rejected_updates.unionByName(rejected_inserts)
        store.write(
            replace={
                "employees": final_employees,
                f"{step}_refused": rejected,
                step: union_all(outcomes),
            }
        )
        store.commit(step)
    return store.read(step).join(store.read("employees"), "emp_id", "left")
