"""Skew-resistant running totals, ranks, row numbers and trailing counts.

A window function processes each group in a single task. Here, sampled boundaries range-partition large groups
into slices of consecutive rows. The window runs per slice, and each slice then adds the total of the preceding
slices in its group. Sampling only affects load balancing: any boundaries give the same result.

The input is scanned more than once, so materialize it first if it is expensive to compute. Ordering is always
ascending with nulls first (see ``nulls_last``), and the sort key must be unique within each group.

Ranks and trailing counts use fixed value and time boundaries instead. They trigger no job, so views can use them.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    desc_nulls_first,
    explode,
    floor,
    from_json,
    get,
    greatest,
    least,
    lit,
    log1p,
    pmod,
    posexplode,
    shiftleft,
    signum,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from tallyhouse.functions import ColumnOrName, as_column
from tallyhouse.functions.dates import epoch_micros
from tallyhouse.operators.joins import lookup

# Use more slices than shuffle partitions so that hashing distributes them evenly, subject to these size limits.
SLICES_PER_PARTITION = 4
MIN_SLICE_ROWS, MAX_SLICE_ROWS = 10_000, 1_000_000
# MAX_SLICES caps the sample size, the boundary count and the broadcast of slice totals for any input.
MIN_SLICES, MAX_SLICES = 8, 2**14
SAMPLES_PER_SLICE = 16
# Values are ranked in logarithmic bands about 0.1% wide. Any decimal type fits in at most 180,000 bands.
BAND_WIDTH = 0.001

_SLICE = "_slice"
_MICROSECOND_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


@dataclass(frozen=True)
class RunningAggregate:
    """A running 'sum', 'min' or 'max' of ``value``.

    It resets whenever the ``within`` columns change; rows sharing those values must be contiguous in sort order.
    """

    value: ColumnOrName
    kind: str = "sum"
    within: tuple[str, ...] = ()

    def aggregate(self, values: ColumnOrName) -> Column:
        """Apply the aggregate function to ``values``."""
        return {"sum": F.sum, "min": F.min, "max": F.max}[self.kind](values)

    def merge(self, left: Column, right: Column) -> Column:
        """Merge two partial aggregates, either of which may be null."""
        if self.kind == "sum":
            return coalesce(left + right, left, right)
        return least(left, right) if self.kind == "min" else greatest(left, right)

    def run(self) -> Column:
        """Return the run key, which stays constant until the aggregate resets."""
        return struct(*self.within) if self.within else lit(0)


def nulls_last(value: ColumnOrName) -> Column:
    """Return a sort key that orders nulls last."""
    value = as_column(value)
    return struct(value.isNull().alias("is_null"), value.alias("value"))


class RangeSlicer:
    """Range-partitions each ``keys`` group by ``order``. Boundaries are sampled once and reusable on similar data."""

    def __init__(
        self, rows: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName]
    ):
        self.keys, self.order = keys, order
        group_hash = xxhash64(*keys) if keys else lit(0)
        sort_fields = [
            as_column(key).alias(f"by_{index}") for index, key in enumerate(order)
        ]
        position = struct(group_hash.alias("group"), *sort_fields)
        # Make all fields nullable to match the boundaries' schema and avoid a cast in every comparison.
        position_type = rows.select(position).schema.toNullable()[0].dataType
        self._position = position.cast(position_type)

        row_count = rows.count()
        num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        num_slices = min(
            SLICES_PER_PARTITION * num_partitions, row_count // MIN_SLICE_ROWS
        )
        num_slices = min(
            MAX_SLICES, max(MIN_SLICES, num_slices, row_count // MAX_SLICE_ROWS)
        )
        sample = rows.sample(
            min(1.0, SAMPLES_PER_SLICE * num_slices / max(row_count, 1)), seed=0
        )
        sorted_positions = sort_array(collect_list(self._position))
        quantiles = F.filter(
            sorted_positions, lambda _, index: index % SAMPLES_PER_SLICE == 0
        )
        # Serialize the boundaries as JSON so they round-trip through Python without type conversion.
        boundaries_df = sample.agg(quantiles.alias("cuts")).select(
            explode("cuts").alias("cut")
        )
        boundary_rows = boundaries_df.select(
            "cut.group", to_json("cut", _MICROSECOND_TIMESTAMP_OPTIONS)
        ).collect()

        large_groups = {
            group
            for group, count in Counter(group for group, _ in boundary_rows).items()
            if count > 1
        }
        self.is_large = group_hash.isin(sorted(large_groups))
        boundaries = [
            boundary_json
            for group, boundary_json in boundary_rows
            if group in large_groups
        ]
        # Build the levels of a binary search tree: the median boundary, then the median of each half, and so on.
        levels = [
            boundaries[2**height - 1 :: 2 ** (height + 1)]
            for height in reversed(range(len(boundaries).bit_length()))
        ]
        self._levels = [
            from_json(
                lit(f"[{','.join(level)}]"),
                ArrayType(position_type),
                _MICROSECOND_TIMESTAMP_OPTIONS,
            )
            for level in levels
        ]

    def assign(self, rows: DataFrame, name: str) -> DataFrame:
        """Add each row's slice id: the number of boundaries at or before it, or 0 in a small group.

        Each level of the binary search is a projection, which Spark compiles; a lambda would be interpreted.
        """
        rows = rows.withColumns(
            {"_position": when(self.is_large, self._position), name: lit(0)}
        )
        left_child = shiftleft(name, 1)
        for level in self._levels:
            goes_right = col("_position") >= get(level, name)
            rows = rows.withColumn(
                name, when(goes_right, left_child.bitwiseOR(1)).otherwise(left_child)
            )
        # The optimizer traces join keys back through projections, tripling this expression at each level.
        # Exploding a single-element array acts as an optimization barrier.
        return rows.withColumn(name, explode(array(name))).drop("_position")

    def accumulate(
        self,
        rows: DataFrame,
        aggregates: Mapping[str, RunningAggregate],
        inclusive: bool = True,
    ) -> DataFrame:
        """Add running aggregates per group, including the current row only if ``inclusive`` is true.

        An aggregate is null until the first non-null value.
        """
        partition_keys = [*self.keys, _SLICE] if self._levels else self.keys
        window = Window.orderBy(*self.order).rowsBetween(
            Window.unboundedPreceding, 0 if inclusive else -1
        )
        local_totals = {
            name: spec.aggregate(spec.value).over(
                window.partitionBy(*partition_keys, *spec.within)
            )
            for name, spec in aggregates.items()
        }
        if not self._levels:
            return rows.withColumns(local_totals)
        merged_totals = {}
        for name, spec in aggregates.items():
            carry = col("_carried")[name]
            merged_totals[name] = spec.merge(
                col(name), when(carry["run"] == spec.run(), carry["total"])
            )
        # There is one row per slice, so the broadcast is bounded by MAX_SLICES.
        prior_totals = broadcast(self._carried_in(rows, aggregates))
        sliced = self.assign(rows, _SLICE).withColumns(local_totals)
        joined = lookup(sliced, prior_totals, [*self.keys, _SLICE], nulls_match=True)
        return joined.withColumns(merged_totals).drop(_SLICE, "_carried")

    def _carried_in(
        self, rows: DataFrame, aggregates: Mapping[str, RunningAggregate]
    ) -> DataFrame:
        """For each slice of a large group, aggregate the preceding slices of the run in which it starts."""
        reset_columns = dict.fromkeys(
            column for spec in aggregates.values() for column in spec.within
        )
        slice_totals = (
            self.assign(rows.filter(self.is_large), _SLICE)
            .groupBy(*self.keys, _SLICE, *reset_columns)
            .agg(
                *[
                    spec.aggregate(spec.value).alias(name)
                    for name, spec in aggregates.items()
                ]
            )
        )
        prior_totals, carry_fields = {}, []
        for name, spec in aggregates.items():
            window = Window.partitionBy(*self.keys, *spec.within).orderBy(_SLICE)
            prior_totals[name] = spec.aggregate(name).over(
                window.rangeBetween(Window.unboundedPreceding, -1)
            )
            carry = struct(spec.run().alias("run"), col(name).alias("total"))
            carry_fields.append(F.max(when(col(name).isNotNull(), carry)).alias(name))
        return (
            slice_totals.withColumns(prior_totals)
            .groupBy(*self.keys, _SLICE)
            .agg(struct(*carry_fields).alias("_carried"))
        )


def accumulate(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    aggregates: Mapping[str, RunningAggregate],
    inclusive: bool = True,
) -> DataFrame:
    """Slice the rows and add running aggregates; see ``RangeSlicer.accumulate``."""
    return RangeSlicer(rows, keys, order).accumulate(rows, aggregates, inclusive)


def with_row_number(
    rows: DataFrame,
    name: str,
    order: Sequence[ColumnOrName],
    keys: Sequence[str] = (),
    after: int = 0,
) -> DataFrame:
    """Add consecutive row numbers within each group, starting at ``after + 1``."""
    numbered = accumulate(rows, keys, order, {"_number": RunningAggregate(lit(1))})
    return numbered.withColumn(name, col("_number") + after).drop("_number")


def with_rank(
    rows: DataFrame, name: str, value_column: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Rank each group by a numeric column, descending with nulls first. Ties share a rank and leave a gap.

    One window runs over the distinct values in each narrow band, and another over the bands' row counts.
    """
    value = col(value_column).cast("double")
    band = floor(signum(value) * log1p(F.abs(value)) / BAND_WIDTH)

    def count_preceding(order_by: str, *extra_keys: str) -> Column:
        return F.sum("_rows").over(
            Window.partitionBy(*keys, *extra_keys).orderBy(desc_nulls_first(order_by))
        ) - col("_rows")

    values = (
        rows.groupBy(*keys, value_column)
        .agg(F.count("*").alias("_rows"))
        .withColumn("_band", band)
    )
    bands = values.groupBy(*keys, "_band").agg(F.sum("_rows").alias("_rows"))
    bands = bands.select(
        *keys, "_band", count_preceding("_band").alias("_in_higher_bands")
    )
    values = lookup(
        values.withColumn(name, count_preceding(value_column, "_band")),
        bands,
        [*keys, "_band"],
        nulls_match=True,
    )
    ranks = values.select(
        *keys, value_column, (col("_in_higher_bands") + col(name) + 1).alias(name)
    )
    return lookup(rows, ranks, [*keys, value_column], nulls_match=True)


def with_trailing_counts(
    rows: DataFrame,
    key: str,
    time_column: str,
    row_id: str,
    spans: Mapping[str, timedelta],
) -> DataFrame:
    """For each span, add the per-key row count in ``(time - span, time]``, or 0 if the key or time is null.

    The input is read and shuffled once. Each key is split into periods of twice the longest span, and the second
    half of each period is replicated into the next. A sliding window would rescan the whole span for every row,
    so each count is the cumulative count at the row's time minus the cumulative count one span earlier.
    """
    span_micros = {
        name: span // timedelta(microseconds=1) for name, span in spans.items()
    }
    event_time = col("_at")
    max_span = max(span_micros.values())
    start = event_time - pmod(event_time, lit(2 * max_span))
    periods = when(
        event_time - start >= max_span, array(start, start + 2 * max_span)
    ).otherwise(array(start))
    period_window = Window.partitionBy(key, "_period", "_alone").orderBy(event_time)

    def count_until(lag_micros: int) -> Column:
        return F.count(event_time).over(
            period_window.rangeBetween(Window.unboundedPreceding, -lag_micros)
        )

    return (
        rows.withColumn("_at", when(col(key).isNotNull(), epoch_micros(time_column)))
        .withColumn("_alone", when(event_time.isNull(), col(row_id)))
        .select("*", posexplode(periods).alias("_copy", "_period"))
        .withColumns(
            {
                name: count_until(0) - count_until(micros)
                for name, micros in span_micros.items()
            }
        )
        .filter(col("_copy") == 0)
        .select(*rows.columns, *spans)
    )
