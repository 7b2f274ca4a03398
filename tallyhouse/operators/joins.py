"""Skew-resistant joins for data dominated by a hot key or by null keys."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from heapq import nlargest
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    datediff,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    shiftright,
    struct,
    unix_date,
    xxhash64,
)
from pyspark.sql.types import DateType

from tallyhouse.functions import is_true, or_zero
from tallyhouse.functions.dates import day_of

JoinKeys = str | Sequence[str] | Mapping[str, str]

# Periods of up to this many days are exploded by day; longer ones are collected once per key.
SHORT_PERIOD_DAYS = 92
# Approximate number of rows from each side per tile in a many-to-many join.
TILE_ROWS = 512
# Scan filters use at most MAX_RANGES ranges, built from whole days or 2 ** RANGE_CELL_BITS equal-width id buckets.
MAX_RANGES, RANGE_CELL_BITS = 32, 12


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: JoinKeys,
    how: str = "left",
    found: str | None = None,
    nulls_match: bool = False,
) -> DataFrame:
    """Join the non-key columns of ``table`` to ``rows``, optionally adding a match flag named by ``found``.

    ``on`` gives shared join keys, or maps the keys of ``rows`` to those of ``table``. No join hint is applied:
    Spark broadcasts the table if it is small enough, and otherwise splits skewed partitions. Skew handling
    requires a dedicated shuffle on both sides, which a plain equi-join loses whenever the table was just
    grouped by the key or the result is grouped by it next. Null-safe equality always keeps both shuffles.
    """
    key_names = [on] if isinstance(on, str) else on
    key_mapping = (
        dict(on) if isinstance(on, Mapping) else {name: name for name in key_names}
    )
    key_aliases = {key: f"_key_{key}" for key in key_mapping.values()}
    if not nulls_match:
        for key in key_aliases:
            table = table.filter(col(key).isNotNull())
    if found:
        table = table.withColumn(found, lit(True))
    condition = [
        col(left_key).eqNullSafe(col(key_aliases[key]))
        for left_key, key in key_mapping.items()
    ]
    joined = rows.join(table.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )
    return joined.withColumn(found, is_true(found)) if found else joined


def lookup_full_outer(
    rows: DataFrame, table: DataFrame, key: str, keep_unmatched_rows: bool = True
) -> DataFrame:
    """Full outer join on a key that is unique in ``table``, or right join if ``keep_unmatched_rows`` is false.

    Spark cannot split a hot key in either join type, so the table's unmatched rows come from a separate anti join.
    """
    joined = lookup(rows, table, key, "left" if keep_unmatched_rows else "inner")
    return union_all(
        [joined, table.join(rows.select(key).distinct(), key, "left_anti")]
    )


def natural_join(left: DataFrame, right: DataFrame) -> DataFrame:
    """Inner join on all shared columns, which appear once at the start of the output. Null keys never match."""
    join_keys = [name for name in left.columns if name in right.columns]
    if not join_keys:
        raise ValueError(
            "the tables share no column name, so every row would match every other"
        )
    value_columns = [
        name for name in (*left.columns, *right.columns) if name not in join_keys
    ]
    return lookup(left, right, join_keys, "inner").select(*join_keys, *value_columns)


def tiled_join(
    left: DataFrame, right: DataFrame, key: str, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Run a many-to-many inner join, salting hot keys to distribute their output. Both sides are read twice.

    Spark detects skew by input size, so it misses keys with few input rows but a large fan-out. Here both sides
    of such a key are hashed into buckets, and each pair of buckets (a tile) becomes a separate join key.
    """
    sides = ("_left", "_right")
    tagged = [
        rows.select(key, lit(True).alias(side))
        for rows, side in zip((left, right), sides)
    ]
    bucket_counts = (
        union_all(tagged)
        .groupBy(key)
        .agg(*[ceil(count(side) / tile_rows).alias(side) for side in sides])
    )
    hot_keys = bucket_counts.filter((least(*sides) > 0) & (greatest(*sides) > 1))
    # An explicit partition count stops Spark from coalescing partitions whose input looks small.
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def add_salt(rows: DataFrame, this_side: str, other_side: str) -> DataFrame:
        salt = pmod(xxhash64(*rows.columns), coalesce(this_side, lit(1))).alias(
            this_side
        )
        other_salts = explode(sequence(lit(0), coalesce(other_side, lit(1)) - 1)).alias(
            other_side
        )
        salted = lookup(rows.dropna(subset=key), hot_keys, key).select(
            *rows.columns, salt, other_salts
        )
        return salted.repartition(num_partitions, key, *sides)

    return (
        add_salt(left, *sides)
        .join(add_salt(right, *sides[::-1]), [key, *sides])
        .drop(*sides)
    )


def lookup_as_of(
    rows: DataFrame, periods: DataFrame, key: str, time_column: str, tiebreak: str
) -> DataFrame:
    """Left join each row by key to the period with ``valid_from <= time_column <= valid_to``.

    If several periods match, use the latest ``valid_from``, then the highest ``tiebreak``. Each row is compared
    only with the few candidate periods for its day, and is never duplicated, sorted or regrouped.
    """
    value_columns = [
        name for name in periods.columns if name not in (key, "valid_from", "valid_to")
    ]
    period = struct(
        "valid_from", tiebreak, "valid_to", struct(*value_columns).alias("values")
    )
    periods = periods.filter(col("valid_from") <= col("valid_to"))
    first_day = day_of("valid_from")
    last_day = day_of("valid_to")
    is_short = datediff(last_day, first_day) < SHORT_PERIOD_DAYS
    short_periods = (
        periods.filter(is_short)
        .withColumn("_day", explode(sequence(first_day, last_day)))
        .groupBy(key, "_day")
        .agg(collect_list(period).alias("_short"))
    )
    long_periods = (
        periods.filter(~is_short).groupBy(key).agg(collect_list(period).alias("_long"))
    )
    joined = lookup(
        lookup(
            rows.withColumn("_day", day_of(time_column)), short_periods, [key, "_day"]
        ),
        long_periods,
        key,
    )
    best_matches = [
        array_max(
            F.filter(
                array_column,
                lambda p: col(time_column).between(p["valid_from"], p["valid_to"]),
            )
        )
        for array_column in ("_short", "_long")
    ]
    return joined.withColumn("_best", greatest(*best_matches)).select(
        *rows.columns, "_best.values.*"
    )


def within_range(table: DataFrame, rows: DataFrame, column: str) -> DataFrame:
    """Filter a large table to the ranges of an id or date column that ``rows`` could match.

    The values are covered by a few ranges that exclude the widest gaps, so the scan skips the history between a
    late-arriving row and recent ones. Only literal bounds are pushed down, so they are collected eagerly. Spark
    cannot skip Parquet data on a timestamp without time zone, so a table filtered by time needs a date column.
    """
    key = col(column)
    data_type = rows.schema[column].dataType
    if isinstance(data_type, DateType):
        bucket = unix_date(key)
    else:
        min_key, max_key = rows.agg(or_zero(F.min(key)), or_zero(F.max(key))).first()
        bucket = shiftright(
            key, max(0, (max_key - min_key).bit_length() - RANGE_CELL_BITS)
        )
    all_buckets = (
        rows.groupBy(bucket)
        .agg(F.min(key).cast("string"), F.max(key).cast("string"))
        .collect()
    )
    buckets = sorted(row for row in all_buckets if row[0] is not None)
    gaps = {i: buckets[i][0] - buckets[i - 1][0] - 1 for i in range(1, len(buckets))}
    boundaries = sorted(
        {
            0,
            *nlargest(MAX_RANGES - 1, filter(gaps.get, gaps), key=gaps.get),
            len(buckets),
        }
    )
    range_filters = [
        key.between(
            lit(buckets[start][1]).cast(data_type),
            lit(buckets[end - 1][2]).cast(data_type),
        )
        for start, end in zip(boundaries, boundaries[1:])
    ]
    return table.filter(
        reduce(or_, range_filters, key.isNull() & lit(len(buckets) < len(all_buckets)))
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
