"""Report rows that violate the declared data-quality rules. Redelivered rows are counted once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit

from tallyhouse.operators.constraints import with_rule_violations
from tallyhouse.operators.dependencies import profile_candidate_keys
from tallyhouse.operators.joins import union_all
from tallyhouse.quality.rules import FOREIGN_KEYS, KEY_CANDIDATES, KEYS, ROW_RULES
from tallyhouse.sources.schemas import AT_LEAST_ONCE_TABLES
from tallyhouse.sources.store import read_table


def _deduplicate(table: str, rows: DataFrame) -> DataFrame:
    """Deduplicate at-least-once tables. ``rows`` must include the id column. Call late to minimize the shuffle."""
    return rows.distinct() if table in AT_LEAST_ONCE_TABLES else rows


def rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the rows that violate required-column, range, cross-column, length and precision rules."""
    reports = []
    for table, rules in ROW_RULES.items():
        df = read_table(spark, data_dir, table)
        violations_df = with_rule_violations(df, rules).select(
            lit(table).alias("table_name"),
            col(df.columns[0]).alias("row_id"),
            explode("broken_rules").alias("rule_name"),
        )
        reports.append(_deduplicate(table, violations_df))
    return union_all(reports)


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the rows with a duplicate unique key or a null primary key column."""
    reports = []
    for table, keys in KEYS.items():
        df = read_table(spark, data_dir, table)
        for key in keys:
            violations_df = key.violations(
                _deduplicate(table, df.select(df.columns[0], *key.columns))
            )
            reports.append(violations_df.select(lit(key.name).alias("rule_name"), "*"))
    return union_all(reports)


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the rows whose foreign keys have no matching parent row."""
    reports = []
    for table, keys in FOREIGN_KEYS.items():
        df = read_table(spark, data_dir, table)
        for key in keys:
            orphans_df = key.orphans(
                df, read_table(spark, data_dir, key.parent)
            ).select(
                lit(table).alias("table_name"),
                lit(key.column).alias("column_name"),
                col(df.columns[0]).alias("row_id"),
                col(key.column).alias("missing_id"),
            )
            reports.append(_deduplicate(table, orphans_df))
    return union_all(reports)


def profile_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which declared column sets uniquely identify a table's rows, and which of those are minimal."""
    reports = []
    for table, column_sets in KEY_CANDIDATES.items():
        df = read_table(spark, data_dir, table)
        projected_df = df.select(*sorted({df.columns[0]}.union(*column_sets)))
        profile_df = profile_candidate_keys(
            _deduplicate(table, projected_df), column_sets
        )
        reports.append(profile_df.select(lit(table).alias("table_name"), "*"))
    return union_all(reports)
