"""Staff database administration: schema migration, truncate-and-reload, and backups."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, substring, trim

from tallyhouse.operators.columns import add_column, change_types, set_default
from tallyhouse.operators.joins import union_all
from tallyhouse.operators.ordered import nulls_last
from tallyhouse.operators.profiles import profile_columns
from tallyhouse.plans.actions import run_concurrently
from tallyhouse.sources.loading import copy_tables, reload_table
from tallyhouse.sources.schemas import STAFF_TABLES
from tallyhouse.sources.store import open_store
from tallyhouse.staff.hiring import DEFAULT_STATUS

MIGRATED_COLUMNS = (
    "emp_id",
    "first_name",
    "last_name",
    "status",
    "phone",
    "salary",
    "age",
    "middle_name",
    "is_remote",
)


def migrate_employees(employees: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the employees in the new schema, and the values that failed to cast and were set to null."""
    migrated, cast_failures = change_types(
        employees,
        {"phone": "string", "salary": "int", "age": "smallint"},
        using={"phone": substring(trim("phone"), 1, 20)},
    )
    migrated = add_column(migrated, "middle_name", "string")
    migrated = add_column(migrated, "is_remote", "boolean", default="false")
    return (
        set_default(migrated, "status", DEFAULT_STATUS).select(*MIGRATED_COLUMNS),
        cast_failures,
    )


def schema_migration(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load employees into the store and migrate their schema, preserving all rows and the previous version.

    Subsequent inserts use the new defaults. Values that fail to cast are recorded in ``migration_misfits``.
    """
    store = open_store(spark, data_dir, output_dir)
    if store.begin("store_employees", store.input_locations("employees")):
        store.replace("employees", store.read("employees"))
        store.commit("store_employees")
    if not store.is_done("schema_migration"):
        migrated, cast_failures = migrate_employees(store.read("employees"))
        store.write(replace={"employees": migrated, "migration_misfits": cast_failures})
        store.commit("schema_migration")
    return store.read("employees")


def truncate_reload_projects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Truncate and reload two copies of the projects table, assigning new IDs in start date order.

    One copy restarts its IDs at 1; the other continues after its current maximum ID.
    """
    store = open_store(spark, data_dir, output_dir)
    projects = store.read("projects").withColumn("source_project_id", col("project_id"))
    tables = {mode: f"projects_{mode}" for mode in ("restart", "continue")}
    if store.begin("store_projects", store.input_locations("projects")):
        store.write(replace=dict.fromkeys(tables.values(), projects))
        store.commit("store_projects")
    if not store.is_done("truncate_reload_projects"):
        order = [nulls_last("start_date"), "source_project_id"]
        reload = partial(
            reload_table, store, rows=projects.drop("project_id"), order=order
        )
        run_concurrently(
            spark,
            [
                partial(reload, table, restart_ids=mode == "restart")
                for mode, table in tables.items()
            ],
        )
        store.commit("truncate_reload_projects")
    return union_all(
        store.read(table).select(
            lit(mode).alias("mode"), "source_project_id", "project_id", "project_name"
        )
        for mode, table in tables.items()
    )


def database_backup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Back up and verify every staff table, then return column profiles of the backup.

    The 'backup' step marks the output directory complete and is committed only once all tables match their source.
    Subsequent runs copy only changed tables, and earlier backups remain readable as previous versions.
    """
    backup = open_store(spark, None, output_dir)
    copy_tables(backup, data_dir, STAFF_TABLES, "backup")
    return union_all(
        profile_columns(backup.read(table)).select(lit(table).alias("table_name"), "*")
        for table in STAFF_TABLES
    )
