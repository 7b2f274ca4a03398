"""Verify that lookups follow SQL join semantics and allow skew join optimization."""

import random
from collections import Counter
from datetime import datetime, timedelta

import pytest

from tallyhouse.operators.joins import (
    tiled_join,
    lookup,
    lookup_full_outer,
    lookup_as_of,
    natural_join,
    within_range,
)
from tallyhouse.plans.lineage import materialize
from tests.support.compare import get_physical_plan, collect_sorted, count_scanned_rows
from tests.support.scenarios import START

LARGE_TABLE_CONFIG = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
}
PERIOD_SCHEMA = (
    "key string, valid_from timestamp_ntz, valid_to timestamp_ntz, no int, value int"
)


@pytest.fixture
def sides(spark):
    left_df = spark.createDataFrame(
        [(1, "a"), (1, "b"), (2, "c"), (None, "d")], "key int, own string"
    )
    return left_df, spark.createDataFrame(
        [(1, "x"), (3, "y"), (None, "z")], "key int, other string"
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_matches_native_join(sides, how):
    left_df, right_df = sides
    assert collect_sorted(lookup(left_df, right_df, "key", how)) == collect_sorted(
        left_df.join(right_df, "key", how)
    )


@pytest.mark.parametrize("how", ["full", "right"])
def test_outer_lookup_matches_native_join(sides, how):
    left_df, right_df = sides
    assert collect_sorted(
        lookup_full_outer(left_df, right_df, "key", how == "full")
    ) == collect_sorted(left_df.join(right_df, "key", how))


def test_lookup_supports_null_safe_equality(sides):
    result_df = lookup(*sides, "key", found="is_found", nulls_match=True)
    assert collect_sorted(result_df.drop("key")) == [
        ("a", "x", True),
        ("b", "x", True),
        ("c", None, False),
        ("d", "z", True),
    ]


def test_lookup_uses_skew_join_against_aggregated_table(spark):
    session = spark.newSession()
    for name, value in LARGE_TABLE_CONFIG.items():
        session.conf.set(name, value)
    skewed_df = session.range(200_000, numPartitions=8).selectExpr(
        "id", "if(id % 2 = 0, 0, id % 1000) AS key"
    )
    joined_df = (
        lookup(skewed_df, skewed_df.groupBy("key").count(), "key")
        .groupBy("key")
        .sum("count", "id")
    )
    joined_df.collect()
    assert "skew=true" in get_physical_plan(joined_df)


def test_as_of_lookup_selects_valid_period_with_latest_start(spark):
    rng = random.Random(6)

    def random_timestamp():
        return START + timedelta(hours=6 * rng.randrange(80))

    periods = [("b", START, datetime(9999, 12, 31), -1, 1)]
    periods += [
        ("a", None, random_timestamp(), -2, 1),
        (None, START, random_timestamp(), -3, 1),
    ]
    for i in range(60):
        start = random_timestamp()
        duration = timedelta(hours=rng.choice([-6, 0, 6, 24, 48, 5_000]))
        periods.append(
            (rng.choice("ab"), start, start + duration, i, rng.choice([None, i]))
        )
    rows = [
        (i, rng.choice(["a", "b", "c", None]), random_timestamp()) for i in range(500)
    ] + [(500, "a", None)]

    def get_expected_match(key, ts):
        valid_periods = [
            p
            for p in periods
            if key and ts and p[0] == key and p[1] and p[1] <= ts <= p[2]
        ]
        return max(
            valid_periods, key=lambda period: (period[1], period[3]), default=[None] * 5
        )[3:]

    result_df = lookup_as_of(
        spark.createDataFrame(rows, "id int, key string, at timestamp_ntz"),
        spark.createDataFrame(periods, PERIOD_SCHEMA),
        "key",
        "at",
        tiebreak="no",
    )
    assert collect_sorted(result_df) == [
        (*row, *get_expected_match(*row[1:])) for row in rows
    ]


def test_range_filter_is_pushed_down_and_keeps_all_candidate_rows(sides):
    left_df, right_df = sides
    filtered_df = within_range(materialize(right_df), left_df, "key")
    assert collect_sorted(filtered_df) == [(None, "z"), (1, "x")]
    assert "GreaterThanOrEqual(key,1),LessThanOrEqual(key,2)" in get_physical_plan(
        filtered_df
    )


@pytest.mark.parametrize("value", ["id", "DATE '2000-01-01' + int(id)"])
def test_late_arriving_row_does_not_cause_full_history_scan(spark, value):
    history_df = materialize(
        spark.range(10_000, numPartitions=10).selectExpr("id", f"{value} AS at")
    )
    filtered_df = within_range(
        history_df, history_df.filter("id IN (3, 9998, 9999)"), "at"
    )
    assert count_scanned_rows(filtered_df) == 2_000
    assert collect_sorted(filtered_df.select("id")) == [(3,), (9_998,), (9_999,)]


def test_tiled_join_distributes_hot_key_across_partitions(spark):
    members_df = spark.range(300).selectExpr(
        "id AS member", "nullif(greatest(id - 199, 0), 7) AS role"
    )
    privileges_df = spark.range(110).selectExpr(
        "id AS object", "nullif(greatest(id - 99, 0), 7) AS role"
    )
    joined_rows = (
        tiled_join(members_df, privileges_df, "role", tile_rows=16)
        .selectExpr("*", "spark_partition_id()")
        .collect()
    )
    assert sorted(row[:-1] for row in joined_rows) == collect_sorted(
        members_df.join(privileges_df, "role")
    )
    assert max(Counter(row[-1] for row in joined_rows).values()) < len(joined_rows) / 4


def test_natural_join_uses_all_shared_columns_and_excludes_null_keys(spark):
    left_df = spark.sql(
        "VALUES ('l', 1, 'a'), ('m', 1, 'A'), ('n', NULL, NULL) AS rows(own, id, name)"
    )
    right_df = spark.sql(
        "VALUES ('a', 1, 'r'), (NULL, NULL, 's') AS rows(name, id, other)"
    )
    assert collect_sorted(natural_join(right_df, left_df)) == [("a", 1, "r", "l")]
    assert collect_sorted(natural_join(left_df, right_df)) == [(1, "a", "l", "r")]
    with pytest.raises(ValueError, match="share no column"):
        natural_join(left_df.select("own"), right_df)
