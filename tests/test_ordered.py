"""Compare range-sliced running totals, ranks and trailing counts with reference implementations."""

import random
from collections import Counter
from datetime import timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    desc_nulls_first,
    rank,
    row_number,
    spark_partition_id,
)

from tallyhouse.operators.ordered import (
    RunningAggregate,
    RangeSlicer,
    accumulate,
    nulls_last,
    with_row_number,
    with_rank,
    with_trailing_counts,
)
from tallyhouse.plans.lineage import materialize
from tests.support.compare import get_physical_plan, collect_sorted
from tests.support.scenarios import START

INSTANT = START + timedelta(microseconds=123_456)


@pytest.fixture(scope="module")
def events(spark):
    """Return skewed events: 'hot' and null keys each hold about a third of the rows, half with the same timestamp."""
    rng, rows = random.Random(5), []
    for row_id in range(3_000):
        key = rng.choice(["hot", None, f"key {rng.randrange(200)}"])
        ts = rng.choice(
            [INSTANT] * 5
            + [INSTANT + timedelta(seconds=30 * rng.randrange(400))] * 4
            + [None]
        )
        rows.append((row_id, key, ts, rng.choice([None, 0, 0, rng.randint(-50, 50)])))
    return materialize(
        spark.createDataFrame(
            rows, "id bigint, key string, at timestamp_ntz, value int"
        )
    )


@pytest.mark.parametrize("inclusive", [True, False])
def test_running_aggregates_match_window_functions(events, inclusive):
    aggregates = {
        agg_name: RunningAggregate("value", agg_name)
        for agg_name in ("sum", "min", "max")
    }
    aggregates["at_once"] = RunningAggregate("value", within=("at",))
    result_df = accumulate(
        events, ["key"], [nulls_last("at"), "id"], aggregates, inclusive
    )

    window = Window.orderBy(asc_nulls_last("at"), "id").rowsBetween(
        Window.unboundedPreceding, inclusive - 1
    )
    expected_cols = [
        agg_func("value").over(window.partitionBy("key"))
        for agg_func in (F.sum, F.min, F.max)
    ]
    assert collect_sorted(result_df) == collect_sorted(
        events.select(
            "*", *expected_cols, F.sum("value").over(window.partitionBy("key", "at"))
        )
    )


def test_row_numbers_with_max_slice_count_and_many_large_groups(spark, monkeypatch):
    monkeypatch.setattr("tallyhouse.operators.ordered.MAX_SLICE_ROWS", 10)
    df = spark.range(300_000).selectExpr("id", "id % 300 AS key")
    assert (
        with_row_number(df, "number", ["id"], ["key"])
        .filter("number = id DIV 300 + 1")
        .count()
        == 300_000
    )


def test_range_slicer_splits_hot_key_into_small_slices(events):
    sliced_df = RangeSlicer(events, ["key"], ["at", "id"]).assign(events, "slice")
    assert (
        max(Counter(sliced_df.select("key", "slice").collect()).values())
        < events.count() / 10
    )


@pytest.mark.parametrize("keys", [[], ["key"]])
def test_rank_handles_ties_and_orders_nulls_first(events, keys):
    expected_col = rank().over(
        Window.partitionBy(*keys).orderBy(desc_nulls_first("value"))
    )
    assert collect_sorted(with_rank(events, "rank", "value", keys)) == collect_sorted(
        events.select("*", expected_col)
    )


def test_row_numbers_are_consecutive_from_offset(events):
    result_df = with_row_number(
        events, "number", [nulls_last("key"), "id"], after=2**40
    )
    expected_col = (
        row_number().over(Window.orderBy(asc_nulls_last("key"), "id")) + 2**40
    )
    assert collect_sorted(result_df) == collect_sorted(events.select("*", expected_col))


def test_trailing_counts_match_brute_force(events):
    durations = {"minute": timedelta(minutes=1), "hour": timedelta(hours=1)}
    event_counts = Counter(
        (key, ts) for _, key, ts, _ in events.collect() if key and ts
    )

    def count_in_window(key, ts, duration):
        return sum(
            n
            for (event_key, event_ts), n in event_counts.items()
            if ts and event_key == key and ts - duration < event_ts <= ts
        )

    expected = [
        (
            *row,
            *[
                count_in_window(row[1], row[2], duration)
                for duration in durations.values()
            ],
        )
        for row in collect_sorted(events)
    ]
    assert (
        collect_sorted(with_trailing_counts(events, "key", "at", "id", durations))
        == expected
    )


def test_trailing_counts_scan_once_and_distribute_hot_key(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    timestamp_expr = "TIMESTAMP_NTZ '2025-03-08' + id * INTERVAL 1 MINUTE AS at"
    df = session.range(6_000).selectExpr("id", "1 AS key", timestamp_expr)
    result_df = with_trailing_counts(
        materialize(df), "key", "at", "id", {"hour": timedelta(hours=1)}
    )
    assert get_physical_plan(result_df).count("ReadSchema") == 1
    partition_sizes = Counter(
        result_df.filter("hour = least(id + 1, 60)")
        .select(spark_partition_id())
        .collect()
    )
    assert partition_sizes.total() == 6_000 and max(partition_sizes.values()) < 2_000
