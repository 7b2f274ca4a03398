"""Derive current role memberships, privileges and object ownership from the access log.

State is computed by aggregating to the latest event per key instead of replaying the log row by row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count_if,
    explode,
    lit,
    max_by,
    when,
)

from tallyhouse.operators.changes import delete
from tallyhouse.operators.graphs import transitive_closure
from tallyhouse.operators.joins import tiled_join, lookup, union_all
from tallyhouse.plans.lineage import materialize, scratch_scope
from tallyhouse.sources.store import open_store, read_table

# The privileges that ALL expands to.
ALL_PRIVILEGES = [
    "SELECT",
    "INSERT",
    "UPDATE",
    "DELETE",
    "TRUNCATE",
    "REFERENCES",
    "TRIGGER",
]
ALL_OBJECTS = "*"

OBJECT_KEY_COLUMNS = ["schema_name", "object_name"]
PRIVILEGE_KEY_COLUMNS = ["principal", *OBJECT_KEY_COLUMNS, "privilege"]


def resolve_inherited_roles(events: DataFrame) -> DataFrame:
    """Return each ``principal`` with every direct or inherited ``role_name`` and its shortest distance in ``hops``."""
    memberships = (
        events.filter(col("action").isin("grant_role", "revoke_role"))
        .groupBy(col("principal").alias("source"), col("role_name").alias("target"))
        .agg(max_by(col("action") == "grant_role", "seq").alias("is_member"))
        .filter("is_member")
    )
    return transitive_closure(memberships).toDF("principal", "role_name", "hops")


def get_direct_privileges(events: DataFrame) -> DataFrame:
    """Return the privileges whose latest event is a grant. An event applies only to objects created before it."""
    objects = (
        events.filter(col("action") == "create_object")
        .dropna(subset=OBJECT_KEY_COLUMNS)
        .groupBy(*OBJECT_KEY_COLUMNS)
        .agg(F.min("seq").alias("created_seq"))
    )
    privileges = when(col("privilege") == "ALL", lit(ALL_PRIVILEGES)).otherwise(
        array("privilege")
    )
    # Objects are never dropped, so a later event supersedes earlier ones with the same key. Deduplicating
    # to the latest event means each wildcard is expanded once, however often it was repeated.
    latest_events = (
        events.filter(col("action").isin("grant", "revoke"))
        .dropna(subset=PRIVILEGE_KEY_COLUMNS)
        .withColumn("privilege", explode(privileges))
        .groupBy(*PRIVILEGE_KEY_COLUMNS)
        .agg(
            F.max("seq").alias("seq"),
            max_by(col("action") == "grant", "seq").alias("is_grant"),
        )
    )
    is_wildcard = col("object_name") == ALL_OBJECTS
    explicit_events = lookup(
        latest_events.filter(~is_wildcard), objects, OBJECT_KEY_COLUMNS, "inner"
    )
    expanded_events = tiled_join(
        latest_events.filter(is_wildcard).drop("object_name"), objects, "schema_name"
    )
    return (
        union_all([explicit_events, expanded_events])
        .filter(col("created_seq") < col("seq"))
        .groupBy(*PRIVILEGE_KEY_COLUMNS)
        .agg(max_by("is_grant", "seq").alias("is_held"))
        .filter("is_held")
        .select(*PRIVILEGE_KEY_COLUMNS)
    )


def get_effective_privileges(events: DataFrame) -> DataFrame:
    """Return all direct and inherited privileges. Revoking a direct privilege does not remove an inherited one."""
    direct = materialize(get_direct_privileges(events))
    roles = materialize(resolve_inherited_roles(events))
    role_grants = direct.withColumnRenamed("principal", "role_name")
    inherited = tiled_join(roles, role_grants, "role_name").select(
        *PRIVILEGE_KEY_COLUMNS, lit(False).alias("is_direct")
    )
    privileges = inherited.unionByName(direct.withColumn("is_direct", lit(True)))
    return privileges.groupBy(*PRIVILEGE_KEY_COLUMNS).agg(
        bool_or("is_direct").alias("is_direct")
    )


def role_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all roles that each user or role inherits, after revocations."""
    return resolve_inherited_roles(read_table(spark, data_dir, "access_events"))


def effective_privileges(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each principal's privileges per object, after resolving revocations, wildcards and inheritance."""
    store = open_store(spark, data_dir, output_dir)
    with scratch_scope(spark):
        report = store.replace(
            "effective_privileges",
            get_effective_privileges(store.read("access_events")),
        )
    store.commit()
    return report


def reassign_owned(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    old_owner: str = "retired_owner",
    new_owner: str = "db_admin",
) -> DataFrame:
    """Reassign a principal's objects to a new owner and remove its grants.

    Writes ``object_owners`` and ``privilege_events``, which holds the grants and revokes of all other principals.
    """
    store = open_store(spark, data_dir, output_dir)
    events = store.read("access_events").distinct()
    action = col("action")
    is_old_owner = col("principal") == old_owner
    owner = max_by(
        "principal", when(action.isin("create_object", "set_owner"), col("seq"))
    )
    owners = (
        events.dropna(subset=OBJECT_KEY_COLUMNS)
        .groupBy(*OBJECT_KEY_COLUMNS)
        .agg(
            owner.alias("old_owner"),
            when(owner == old_owner, new_owner).otherwise(owner).alias("new_owner"),
            count_if((action == "grant") & is_old_owner).alias("dropped_grants"),
            bool_or(action == "create_object").alias("was_created"),
        )
        .filter("was_created")
        .drop("was_created")
    )
    remaining_events = delete(
        events.filter(action.isin("grant", "revoke")), is_old_owner
    )
    store.write(replace={"object_owners": owners, "privilege_events": remaining_events})
    store.commit()
    return store.read("object_owners")
