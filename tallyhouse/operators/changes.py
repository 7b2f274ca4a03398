"""Inserts, updates and deletes as DataFrame transformations that return the updated table.

A predicate matches only rows where it is true, so rows where it evaluates to null are unchanged.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from graphlib import TopologicalSorter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    explode,
    expr,
    least,
    lit,
    struct,
    when,
)

from tallyhouse.functions import ColumnOrName, is_true, or_zero
from tallyhouse.operators.columns import (
    cast_for_assignment,
    conform_to_schema,
    get_column_default,
    replace_column_values,
)
from tallyhouse.operators.constraints import ForeignKey, Tables
from tallyhouse.operators.joins import lookup, within_range
from tallyhouse.operators.ordered import with_row_number


def insert(table: DataFrame, rows: DataFrame) -> DataFrame:
    """Append ``rows`` to the table, filling missing columns with their defaults."""
    return table.unionByName(conform_to_schema(rows, table.schema))


def highest_id(table: DataFrame) -> int:
    """Return the maximum of the table's first column, or 0 if the table is empty."""
    return table.agg(or_zero(F.max(table.columns[0]))).first()[0]


def with_sequential_ids(
    rows: DataFrame, table: DataFrame, order: Sequence[ColumnOrName]
) -> DataFrame:
    """Assign ``rows`` consecutive ids for the table's first column, starting after its current maximum."""
    return with_row_number(rows, table.columns[0], order, after=highest_id(table))


def find_unmatched_rows(
    table: DataFrame, rows: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Anti-join ``rows`` against the table on ``join_keys``. Null keys never match."""
    return lookup(rows, table.select(*join_keys).distinct(), join_keys, "left_anti")


def filter_new_rows(table: DataFrame, rows: DataFrame, id_column: str) -> DataFrame:
    """Return rows whose id is not in the table. Only table files within the incoming id range are scanned."""
    return lookup(
        rows,
        within_range(table, rows, id_column).select(id_column),
        id_column,
        "left_anti",
    )


def resolve_key_conflicts(
    table: DataFrame, rows: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Select one row per unique key value, returning its id and ``is_offered`` (true if incoming) in ``_claim``.

    Existing rows take precedence, followed by the incoming row with the lowest id.
    """

    def tag_rows(df: DataFrame, is_incoming: bool) -> DataFrame:
        return df.select(
            *key,
            struct(lit(is_incoming).alias("is_offered"), table.columns[0]).alias(
                "_claim"
            ),
        )

    return (
        tag_rows(table, False)
        .union(tag_rows(rows, True))
        .groupBy(*key)
        .agg(F.min("_claim").alias("_claim"))
    )


def with_conflicting_ids(
    table: DataFrame, rows: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Add ``holder``: the id of the conflicting row that takes precedence on the unique key, or null if none."""
    id_column = table.columns[0]
    key_owner = col("_claim")
    has_conflict = ~key_owner["is_offered"] | (key_owner[id_column] != col(id_column))
    joined = lookup(rows, resolve_key_conflicts(table, rows, key), key)
    return joined.withColumn("holder", when(has_conflict, key_owner[id_column])).drop(
        "_claim"
    )


def update(
    table: DataFrame, values: Mapping[str, Column], where: Column | None = None
) -> DataFrame:
    """Update columns, preserving their types. All expressions are evaluated against the original row."""
    assignments = {}
    for name, value in values.items():
        new_value = cast_for_assignment(table, value, table.schema[name].dataType)
        assignments[name] = (
            new_value if where is None else when(where, new_value).otherwise(col(name))
        )
    return replace_column_values(table, assignments)


def reset_to_default(
    table: DataFrame, column: str, where: Column | None = None
) -> DataFrame:
    """Set a column to its default, or to null if it has none."""
    return update(table, {column: get_column_default(table.schema[column])}, where)


def preview_update(
    table: DataFrame, values: Mapping[str, Column], where: Column | None = None
) -> DataFrame:
    """Return the rows ``update`` would affect, with ``old_<column>`` and ``new_<column>`` for each updated column."""
    affected = table if where is None else table.filter(where)
    with_old_values = affected.withColumns(
        {f"old_{name}": col(name) for name in values}
    )
    return update(with_old_values, values).withColumnsRenamed(
        {name: f"new_{name}" for name in values}
    )


def update_by_key(
    table: DataFrame, updates: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Apply ``updates`` to matching rows, including null values. Expects at most one update per key."""
    columns = [name for name in updates.columns if name not in key]
    joined = lookup(table, updates.select(*key, struct(*columns).alias("_patch")), key)
    new_values = col("_patch")
    return update(
        joined, {name: new_values[name] for name in columns}, new_values.isNotNull()
    ).drop("_patch")


def delete(table: DataFrame, where: Column) -> DataFrame:
    """Return the table without the matching rows. Use ``table.where(where)`` to get the deleted rows."""
    return table.filter(~is_true(where))


def find_blocking_references(
    targets: DataFrame, child: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """For each id to delete, return the referencing ``child`` row count (``blocking_rows``) and ``first_blocker_id``."""
    key = targets.columns[0]
    references = child.select(
        col(child.columns[0]).alias("_row"),
        explode(array_distinct(array(*columns))).alias(key),
    )
    reference_counts = references.groupBy(key).agg(
        count("*").alias("blocking_rows"), F.min("_row").alias("first_blocker_id")
    )
    return (
        targets.select(key)
        .join(reference_counts, key, "left")
        .withColumn("blocking_rows", or_zero("blocking_rows"))
    )


def mark_cascade_deletes(
    tables: Tables,
    cascades: Mapping[str, Sequence[ForeignKey]],
    root: str,
    where: Column,
) -> dict[str, DataFrame]:
    """Add ``deleted_by`` to ``root`` and its descendant tables: the id of the root row that triggers the delete.

    ``cascades`` maps each child table to its foreign keys, which must form an acyclic graph leading to ``root``.
    """
    marked = {
        root: tables[root].withColumn(
            "deleted_by", when(where, col(tables[root].columns[0]))
        )
    }
    dependencies = {
        child: [key.parent for key in keys] for child, keys in cascades.items()
    }
    for name in TopologicalSorter(dependencies).static_order():
        if name == root:
            continue
        rows = tables[name].withColumn("deleted_by", lit(None))
        for key in cascades[name]:
            parent = marked[key.parent]
            deleted_parents = parent.filter(col("deleted_by").isNotNull()).select(
                col(parent.columns[0]).alias(key.column),
                col("deleted_by").alias("_cause"),
            )
            rows = lookup(rows, deleted_parents, key.column)
            rows = rows.withColumn("deleted_by", least("deleted_by", "_cause")).drop(
                "_cause"
            )
        marked[name] = rows
    return marked


@dataclass(frozen=True)
class CheckedView:
    """An updatable view that rejects writes not satisfying its SQL ``condition``, like ``WITH CHECK OPTION``."""

    condition: str

    def shows(self) -> Column:
        """Return the view's filter predicate, treating null as false."""
        return is_true(expr(self.condition))

    def update(
        self, table: DataFrame, values: Mapping[str, Column]
    ) -> tuple[DataFrame, DataFrame]:
        """Update rows in the view. Return the updated table and the rows rejected for failing the condition."""
        updated = update(
            table.withColumn("_old", when(self.shows(), struct(*values))),
            values,
            self.shows(),
        )
        is_rejected = col("_old").isNotNull() & ~self.shows()
        restored = update(
            updated, {name: col("_old")[name] for name in values}, is_rejected
        )
        return restored.drop("_old"), updated.filter(is_rejected).drop("_old")

    def insert(self, table: DataFrame, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Insert rows. Return the updated table and the rows rejected for failing the condition."""
        rows = conform_to_schema(rows, table.schema)
        return insert(table, rows.filter(self.shows())), rows.filter(~self.shows())
