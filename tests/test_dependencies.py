"""Test that functional dependency profiling matches a brute-force count and scales its partitions with table size."""

import random
import re
from collections import Counter
from itertools import permutations

import pytest

from tallyhouse.operators.dependencies import profile_dependencies
from tests.support.compare import sort_rows, get_physical_plan, collect_sorted

SCHEMA = "id bigint, team string, lead string, grade int"
COLUMN_NAMES = [column.split()[0] for column in SCHEMA.split(",")]


def expected_dependencies(rows):
    for lhs, rhs in permutations(range(len(COLUMN_NAMES)), 2):
        max_counts = Counter()
        for (value, _), count in Counter((row[lhs], row[rhs]) for row in rows).items():
            max_counts[value] = max(max_counts[value], count)
        yield COLUMN_NAMES[lhs], COLUMN_NAMES[rhs], len(rows), len(max_counts), len(
            rows
        ) - max_counts.total()


def make_skewed_rows(row_count):
    rng = random.Random(row_count)
    teams = [
        rng.choice(["big", None, f"team {rng.randrange(40)}"]) for _ in range(row_count)
    ]
    return [
        (n, team, f"lead of {team}" if n % 50 else None, rng.randrange(4))
        for n, team in enumerate(teams)
    ]


@pytest.fixture(autouse=True)
def slices_of_a_few_combinations(monkeypatch):
    monkeypatch.setattr(
        "tallyhouse.operators.dependencies.COMBINATIONS_PER_SLICE", 60, raising=False
    )


@pytest.mark.parametrize(
    "rows",
    [
        pytest.param([], id="empty"),
        pytest.param([(None, None, None, None)] * 2, id="only nulls"),
        pytest.param([(1, "a", "x", 1), (2, "b", None, 1)], id="one column repeats"),
        pytest.param(
            [
                (1, None, "", 1),
                (1, "", None, 1),
                (1, "", None, 1),
                (None, "null", " ", 2),
            ],
            id="repeated ids",
        ),
        pytest.param(make_skewed_rows(300), id="common values"),
    ],
)
def test_violation_counts_match_reference(spark, rows):
    profile_df = profile_dependencies(spark.createDataFrame(rows, SCHEMA))
    assert [dtype for _, dtype in profile_df.dtypes] == [
        "string",
        "string",
        "bigint",
        "bigint",
        "bigint",
    ]
    assert collect_sorted(profile_df) == sort_rows(expected_dependencies(rows))


@pytest.mark.parametrize("row_count, slices", [(20, 8), (400, 20), (4_000, 200)])
def test_partition_count_scales_with_non_unique_column_combinations(
    spark, row_count, slices
):
    plan = get_physical_plan(
        profile_dependencies(spark.createDataFrame(make_skewed_rows(row_count), SCHEMA))
    )
    assert re.findall(r"slice#\d+\), (\d+)\), REPARTITION", plan) == [str(slices)] * 3
    # Only the final aggregation per column pair uses the session's shuffle partition count.
    assert plan.count("ENSURE_REQUIREMENTS") == 1
