"""Table profiling: column statistics, checksums and frequent values."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    collect_list,
    count,
    count_distinct,
    inline,
    isnull,
    lit,
    struct,
    when,
    xxhash64,
)

from tallyhouse.errors import IntegrityError
from tallyhouse.operators.joins import lookup


def profile_columns(rows: DataFrame) -> DataFrame:
    """Return each column's name and ordinal position with exact row, null and distinct counts."""
    column_stats = [
        struct(
            lit(name).alias("column_name"),
            lit(ordinal).alias("ordinal"),
            count("*").alias("row_count"),
            (count("*") - count(name)).alias("null_count"),
            count_distinct(name).alias("distinct_count"),
        )
        for ordinal, name in enumerate(rows.columns, start=1)
    ]
    return rows.agg(array(*column_stats).alias("columns")).select(inline("columns"))


def require_same_rows(source: DataFrame, target: DataFrame, table_name: str) -> None:
    """Raise ``IntegrityError`` unless both DataFrames have the same columns, row count and sum of row hashes."""
    if source.dtypes != target.dtypes:
        raise IntegrityError(
            f"the copy of {table_name} has the columns {target.dtypes}, not {source.dtypes}"
        )
    row_hash = _row_hash(source)
    deltas = source.select(lit(1).alias("rows"), row_hash.alias("hash")).union(
        target.select(lit(-1), -row_hash)
    )
    if any(deltas.agg(F.sum("rows"), F.sum("hash")).first()):
        raise IntegrityError(f"the copy of {table_name} differs from its source")


def checksum_measures(rows: DataFrame) -> dict[str, Column]:
    """Return the aggregate expressions for ``checksum``, so callers can compute them during an existing scan."""
    return {"row_count": count("*"), "hash_sum": F.sum(_row_hash(rows))}


def checksum(rows: DataFrame, measured: Mapping[str, Any] | None = None) -> str:
    """Return a checksum made of the row count and sum of row hashes, independent of physical layout.

    The input is scanned unless ``measured`` provides precomputed ``checksum_measures``.
    """
    if measured is None:
        measured = rows.agg(
            *[expr.alias(name) for name, expr in checksum_measures(rows).items()]
        ).first()
    return f"{measured['row_count']} {measured['hash_sum']}"


def _row_hash(rows: DataFrame) -> Column:
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    return xxhash64(*rows.columns, *[isnull(name) for name in rows.columns]).cast(
        "decimal(20,0)"
    )


def find_frequent_values(rows: DataFrame, column: str, support: float) -> DataFrame:
    """Return the values whose relative frequency in a column exceeds ``support``, with their ``count``.

    A frequent-items sketch finds candidates and a second scan counts only those, giving exact counts without
    shuffling every distinct value. Nulls are excluded. The result has fewer than ``1 / support`` rows.
    """
    value = col(column)
    non_null = rows.select(value).filter(value.isNotNull())
    candidates = non_null.freqItems([column], support / 2).first()[0]
    # The sketch holds at most 2 / support values, which bounds both the broadcast and the list of counts.
    candidates_df = rows.sparkSession.createDataFrame(
        pa.table({column: candidates}), non_null.schema
    )
    flagged = lookup(non_null, broadcast(candidates_df), column, found="is_candidate")
    counts = flagged.groupBy(when(col("is_candidate"), value).alias(column)).count()
    return (
        counts.agg(
            collect_list(struct(column, "count")).alias("counts"),
            F.sum("count").alias("rows"),
        )
        .select(inline("counts"), "rows")
        .filter(value.isNotNull() & (col("count") > support * col("rows")))
        .drop("rows")
    )
