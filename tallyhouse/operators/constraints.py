"""Declarative integrity constraints evaluated as queries. Nulls violate only ``required`` and primary keys."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    col,
    count,
    expr,
    isnotnull,
    lit,
    struct,
    when,
)

from tallyhouse.errors import IntegrityError
from tallyhouse.functions import documents, is_true
from tallyhouse.operators.joins import lookup

Tables = Mapping[str, DataFrame]


@dataclass(frozen=True)
class Check:
    """A row-level CHECK constraint, violated when its SQL condition is false."""

    name: str
    condition: str

    def mark(self, rows: DataFrame, flag_column: str, parents: Tables) -> DataFrame:
        """Add ``flag_column``, true for rows that violate the constraint."""
        return rows.withColumn(flag_column, is_true(~expr(self.condition)))


@dataclass(frozen=True)
class ValidJson:
    """A constraint requiring the column to contain exactly one valid JSON value."""

    name: str
    column: str

    def mark(self, rows: DataFrame, flag_column: str, parents: Tables) -> DataFrame:
        """Add ``flag_column``, true for rows that violate the constraint."""
        parsed = documents.with_parsed_json(rows, **{flag_column: self.column})
        return parsed.withColumn(
            flag_column, col(self.column).isNotNull() & col(flag_column).isNull()
        )


@dataclass(frozen=True)
class Unique:
    """A unique key constraint. Rows with a null key column are exempt unless ``primary`` is set."""

    name: str
    columns: tuple[str, ...]
    primary: bool = False

    def mark(self, rows: DataFrame, flag_column: str, parents: Tables) -> DataFrame:
        """Add ``flag_column``, true for null primary keys and for every duplicate except the one with the lowest id.

        If all duplicates of a key share the same id, there is no tiebreaker and all are flagged.
        """
        first_id = col("_holders.first_row_id")
        is_dup = (first_id != col(rows.columns[0])) | (
            first_id == col("_holders.last_row_id")
        )
        return (
            self._with_holders(rows)
            .withColumn(flag_column, is_true(is_dup) | self._lacks_key())
            .drop("_holders")
        )

    def violations(self, rows: DataFrame) -> DataFrame:
        """Return each violating ``row_id`` with its ``problem`` and its key's ``group_size`` and ``first_row_id``."""
        violation_type = when(self._lacks_key(), "null_key").when(
            col("_holders").isNotNull(), "duplicate"
        )
        row_id = col(rows.columns[0]).alias("row_id")
        return (
            self._with_holders(rows)
            .select(
                row_id,
                violation_type.alias("problem"),
                "_holders.group_size",
                "_holders.first_row_id",
            )
            .filter(col("problem").isNotNull())
        )

    def _with_holders(self, rows: DataFrame) -> DataFrame:
        row_id = rows.columns[0]
        group_stats = struct(
            count("*").alias("group_size"),
            F.min(row_id).alias("first_row_id"),
            F.max(row_id).alias("last_row_id"),
        )
        groups = rows.groupBy(*self.columns).agg(group_stats.alias("_holders"))
        return lookup(rows, groups.filter(col("_holders.group_size") > 1), self.columns)

    def _lacks_key(self) -> Column:
        return lit(self.primary) & ~expr(required(self.name, *self.columns).condition)


@dataclass(frozen=True)
class ForeignKey:
    """A foreign key referencing the first column of the ``parent`` table, which must be unique."""

    name: str
    column: str
    parent: str

    def mark(self, rows: DataFrame, flag_column: str, parents: Tables) -> DataFrame:
        """Add ``flag_column``, true for rows that violate the constraint."""
        parent = parents[self.parent]
        joined = lookup(
            rows,
            parent.select(parent.columns[0]),
            {self.column: parent.columns[0]},
            found=flag_column,
        )
        return joined.withColumn(
            flag_column, col(self.column).isNotNull() & ~col(flag_column)
        )

    def orphans(self, rows: DataFrame, parent: DataFrame) -> DataFrame:
        """Return rows whose non-null foreign key has no match in ``parent``."""
        key = parent.columns[0]
        return lookup(
            rows.filter(isnotnull(self.column)),
            parent.select(key),
            {self.column: key},
            "left_anti",
        )


Rule = Check | ValidJson | Unique | ForeignKey


def required(name: str, *columns: str) -> Check:
    """Build a NOT NULL check on all the given columns."""
    return Check(name, " AND ".join(f"`{column}` IS NOT NULL" for column in columns))


def max_length(name: str, limit: int, *columns: str) -> Check:
    """Build a check that each column has at most ``limit`` characters."""
    return Check(
        name, " AND ".join(f"length(`{column}`) <= {limit}" for column in columns)
    )


def one_of(name: str, column: str, allowed_values: Iterable[str]) -> Check:
    """Build a check that the column's value is in ``allowed_values``."""
    return Check(name, f"`{column}` IN ({', '.join(map(repr, allowed_values))})")


def fits_type(name: str, column: str, data_type: str) -> Check:
    """Build a check that the column's value is within the range of the narrower ``data_type``."""
    return Check(
        name, f"`{column}` IS NULL OR try_cast(`{column}` AS {data_type}) IS NOT NULL"
    )


def with_rule_violations(
    rows: DataFrame, rules: Sequence[Rule], parents: Tables | None = None
) -> DataFrame:
    """Add ``broken_rules``: the names of the rules each row violates, in declaration order."""
    rules_by_flag = {f"_breaks_{index}": rule for index, rule in enumerate(rules)}
    for flag_column, rule in rules_by_flag.items():
        rows = rule.mark(rows, flag_column, parents or {})
    names = array(
        *[when(col(flag), rule.name) for flag, rule in rules_by_flag.items()]
    ).cast("array<string>")
    violated_rules = array_except(names, array(lit(None).cast("string")))
    return rows.withColumn("broken_rules", violated_rules).drop(*rules_by_flag)


def require_unique(rows: DataFrame, key: Sequence[str], table_name: str) -> None:
    """Raise ``IntegrityError`` on duplicate keys, treating nulls as equal."""
    duplicates = (
        rows.groupBy(*key).agg(count("*").alias("_rows")).filter(col("_rows") > 1)
    )
    example = duplicates.select(*key).first()
    if example is not None:
        raise IntegrityError(
            f"{table_name} has more than one row for {example.asDict()}"
        )
