"""Data profiling for candidate keys, functional dependencies and decompositions. Comparisons are null-safe."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import combinations, permutations
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    get,
    inline,
    lit,
    pmod,
    posexplode,
    struct,
)

from tallyhouse.functions import or_zero
from tallyhouse.operators.joins import lookup, union_all

# Approximate maximum number of value pairs counted per task, to bound memory usage.
COMBINATIONS_PER_SLICE = 500_000


@dataclass(frozen=True)
class FunctionalDependency:
    """An assertion that rows with equal ``determinant`` values also have equal ``dependent`` values."""

    name: str
    determinant: tuple[str, ...]
    dependent: tuple[str, ...]

    def kind(self, key: Sequence[str]) -> str:
        """Return 'full' if the determinant equals the key, 'partial' if it is a proper subset, else 'transitive'."""
        if set(self.determinant) == set(key):
            return "full"
        return "partial" if set(self.determinant) < set(key) else "transitive"

    def project(self, rows: DataFrame) -> DataFrame:
        """Return the distinct projection onto the determinant and dependent columns."""
        return rows.select(*self.determinant, *self.dependent).distinct()

    def groups(self, rows: DataFrame) -> DataFrame:
        """Return ``row_count`` and ``variant_count`` (distinct dependent values) for each determinant value."""
        variants = rows.groupBy(*self.determinant, *self.dependent).agg(
            count("*").alias("_rows")
        )
        return variants.groupBy(*self.determinant).agg(
            count("*").alias("variant_count"), F.sum("_rows").alias("row_count")
        )


def profile_candidate_keys(
    rows: DataFrame, column_sets: Sequence[Sequence[str]]
) -> DataFrame:
    """Report whether each column set is a superkey and whether it is a candidate key (a minimal superkey)."""

    def get_subsets(columns: Sequence[str]) -> list[frozenset[str]]:
        # If any proper subset is a superkey, so is some subset that omits exactly one column.
        return (
            [frozenset(columns) - {dropped} for dropped in columns]
            if len(columns) > 1
            else []
        )

    sets_to_check = dict.fromkeys(
        s
        for columns in column_sets
        for s in (frozenset(columns), *get_subsets(columns))
    )
    aliases = {
        columns: f"distinct_{index}" for index, columns in enumerate(sets_to_check)
    }
    counts = rows.agg(
        count("*").alias("row_count"),
        *[
            count_distinct(struct(*sorted(columns))).alias(name)
            for columns, name in aliases.items()
        ],
    )
    results = []
    for columns in column_sets:
        distinct_count = col(aliases[frozenset(columns)])
        is_minimal = lit(True)
        for subset in get_subsets(columns):
            is_minimal &= col(aliases[subset]) != col("row_count")
        is_superkey = distinct_count == col("row_count")
        results.append(
            struct(
                lit(",".join(columns)).alias("column_set"),
                "row_count",
                distinct_count.alias("distinct_count"),
                is_superkey.alias("is_superkey"),
                (is_superkey & is_minimal).alias("is_candidate_key"),
            )
        )
    return counts.select(inline(array(*results)))


def profile_dependencies(rows: DataFrame) -> DataFrame:
    """Count functional dependency violations for each ``determinant`` and ``dependent`` column pair.

    ``violating_rows`` is the minimum number of rows to remove for the dependency to hold. An eager first pass computes
    ``row_count`` and ``determinant_count`` (distinct values). Each determinant value retains one row, and more only
    if it occurs repeatedly with the same dependent value. The second pass therefore counts only duplicate value
    pairs, skipping unique columns because they cannot produce any.
    """
    indices = range(len(rows.columns))
    values = rows.select(
        array(*[col(name).cast("string") for name in rows.columns]).alias("values")
    )
    row_count, distinct_counts = _count_rows_and_distinct_values(values, len(indices))
    # Seed every column pair with a null count so it appears in the result even if it has no duplicate value pairs.
    counts = [
        rows.sparkSession.range(1).select(
            _explode_column_pairs(permutations(indices, 2)), lit(None).alias("count")
        )
    ]
    if pairs := list(
        combinations(
            [index for index in indices if distinct_counts[index] < row_count], 2
        )
    ):
        shuffle_partitions = int(
            rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        partitions = max(
            shuffle_partitions, ceil(row_count * len(pairs) / COMBINATIONS_PER_SLICE)
        )
        counts.append(_max_pair_counts(values, pairs, partitions))
    column_names = lit(rows.columns)
    total_rows = lit(row_count).cast("bigint")
    determinant_count = get(lit(distinct_counts), "one").cast("bigint")
    return (
        union_all(counts)
        .groupBy("one", "other")
        .agg(or_zero(F.sum(col("count") - 1)).alias("further_kept"))
        .select(
            get(column_names, "one").alias("determinant"),
            get(column_names, "other").alias("dependent"),
            total_rows.alias("row_count"),
            determinant_count.alias("determinant_count"),
            (total_rows - determinant_count - col("further_kept")).alias(
                "violating_rows"
            ),
        )
    )


def _count_rows_and_distinct_values(
    values: DataFrame, n_columns: int
) -> tuple[int, list[int]]:
    """Return the row count and the distinct count of each column."""
    value_counts = (
        values.select(posexplode("values").alias("place", "value"))
        .groupBy("place", "value")
        .count()
    )
    cell_count, *distinct_counts = value_counts.agg(
        or_zero(F.sum("count")),
        *[count_if(col("place") == index) for index in range(n_columns)],
    ).first()
    return cell_count // n_columns, distinct_counts


def _explode_column_pairs(pairs: Iterable[tuple[int, int]]) -> Column:
    return inline(
        array(*[struct(lit(i).alias("one"), lit(j).alias("other")) for i, j in pairs])
    )


def _max_pair_counts(
    values: DataFrame, pairs: Iterable[tuple[int, int]], partitions: int
) -> DataFrame:
    """For each ``value`` of column ``one``, return its top co-occurrence ``count`` in column ``other``, if above 1.

    Value pairs are counted once and reused for both directions. They far outnumber the input rows, so the
    aggregation uses its own number of ``partitions`` rather than the session's shuffle partition setting.
    """

    def repartition(rows: DataFrame, key: Sequence[str]) -> DataFrame:
        return rows.withColumn(
            "slice", pmod(F.hash(*key), lit(partitions))
        ).repartitionById(partitions, "slice")

    def aggregate(rows: DataFrame, key: Sequence[str], agg_expr: Column) -> DataFrame:
        # Pre-aggregating within partitions needs no shuffle and reduces even a hot key to one row per partition.
        partial_counts = rows.groupBy("slice", *key).agg(agg_expr.alias("count"))
        return (
            repartition(partial_counts, key)
            .groupBy("slice", *key)
            .agg(agg_expr.alias("count"))
        )

    value_pairs = (
        repartition(values, ["values"])
        .select("*", _explode_column_pairs(pairs))
        .withColumns(
            {
                "first": get("values", "one"),
                "second": get("values", "other"),
                "count": lit(1),
            }
        )
    )
    duplicates = aggregate(
        value_pairs, ["one", "other", "first", "second"], F.sum("count")
    ).filter(col("count") > 1)
    stack_expr = (
        "stack(2, one, other, first, other, one, second) AS (one, other, value)"
    )
    return aggregate(
        duplicates.selectExpr("slice", stack_expr, "count"),
        ["one", "other", "value"],
        F.max("count"),
    )


def check_lossless_join(
    original: DataFrame, projections: Sequence[DataFrame]
) -> DataFrame:
    """Compare distinct rows with the natural join of their projections, returning one row of summary counts.

    A lossy join can be far larger than its input, so its size is computed without materializing it: each projection
    propagates its match counts to its parent in the join tree. All columns that a projection shares with earlier
    projections must belong to a single one of them.
    """
    weighted = [
        projection.withColumn("_matches", lit(1).cast("bigint"))
        for projection in projections
    ]
    for position in range(len(projections) - 1, 0, -1):
        preceding_columns = [
            set(projection.columns) for projection in projections[:position]
        ]
        join_keys = sorted(
            set(projections[position].columns) & set.union(*preceding_columns)
        )
        parents = [
            index
            for index, columns in enumerate(preceding_columns)
            if columns.issuperset(join_keys)
        ]
        if not join_keys or not parents:
            raise ValueError(
                f"the part {projections[position].columns} does not join a single earlier part"
            )
        match_counts = (
            weighted[position]
            .groupBy(*join_keys)
            .agg(F.sum("_matches").alias("_factor"))
        )
        joined = lookup(
            weighted[parents[0]], match_counts, join_keys, "inner", nulls_match=True
        )
        weighted[parents[0]] = joined.withColumn(
            "_matches", col("_matches") * col("_factor")
        ).drop("_factor")

    recovered = original
    for projection in projections:
        recovered = lookup(
            recovered, projection, projection.columns, "left_semi", nulls_match=True
        )
    counts = [
        original.agg(count("*").alias("original_rows")),
        weighted[0].agg(or_zero(F.sum("_matches")).alias("rejoined_rows")),
        recovered.agg(count("*").alias("recovered")),
    ]
    missing_count, spurious_count = (
        F.max(name) - F.max("recovered") for name in ("original_rows", "rejoined_rows")
    )
    return union_all(counts).agg(
        F.max("original_rows").alias("original_rows"),
        F.max("rejoined_rows").alias("rejoined_rows"),
        missing_count.alias("lost_rows"),
        spurious_count.alias("invented_rows"),
        ((missing_count == 0) & (spurious_count == 0)).alias("is_lossless"),
    )
