"""Test that DML operations, schema evolution and constraints follow SQL null semantics."""

import pytest
from pyspark.sql.functions import col, desc, lit

from tallyhouse.errors import IntegrityError
from tallyhouse.functions.money import multiply_exact
from tallyhouse.operators import changes, columns, constraints
from tallyhouse.operators.constraints import Check, ForeignKey, Unique
from tallyhouse.operators.dependencies import check_lossless_join
from tallyhouse.operators.profiles import require_same_rows
from tests.support.compare import collect_sorted

SCHEMA = "id bigint, team string, pay int"


@pytest.fixture
def people(spark):
    return spark.sql(
        "VALUES (1L, 'a', 45), (2L, 'b', NULL), (3L, NULL, 10) AS people(id, team, pay)"
    )


def test_update_reads_old_values_rounds_and_skips_null_conditions(people):
    assignments = {"pay": multiply_exact("pay", "1.1"), "team": col("pay")}
    updated_df = changes.update(people, assignments, col("team") != "b")
    assert collect_sorted(updated_df) == [(1, "45", 50), (2, "b", None), (3, None, 10)]
    with pytest.raises(KeyError):
        changes.update(people, {"wage": lit(1)})


def test_delete_keeps_rows_where_condition_is_null(people):
    assert [
        row[0] for row in collect_sorted(changes.delete(people, col("pay") > 20))
    ] == [2, 3]


def test_update_by_key_can_set_null(spark, people):
    updates_df = spark.sql("VALUES (1L, NULL), (2L, 7), (9L, 9) AS patch(id, pay)")
    assert [
        row[2]
        for row in collect_sorted(changes.update_by_key(people, updates_df, ["id"]))
    ] == [None, 7, 10]


def test_defaults_apply_to_inserts_and_resets_but_not_existing_rows(spark, people):
    table_df = changes.insert(
        columns.set_default(people, "team", "'z'"),
        spark.sql("SELECT 4 AS id, 2.5 AS pay"),
    )
    reset_df = changes.reset_to_default(table_df, "team", col("id") == 1)
    assert collect_sorted(reset_df) == [
        (1, "z", 45),
        (2, "b", None),
        (3, None, 10),
        (4, "z", 3),
    ]


def test_adding_existing_column_is_noop(people):
    assert columns.add_column(people, "pay", "string", default="'x'") is people


def test_change_types_reports_failed_casts(people):
    cast_df, errors_df = columns.change_types(
        people, {"pay": "tinyint"}, using={"pay": multiply_exact("pay", "3.05")}
    )
    assert [row[2] for row in collect_sorted(cast_df)] == [None, None, 31]
    assert collect_sorted(errors_df) == [(1, "pay", "45")]


def test_detects_key_conflicts_with_table_and_within_batch(spark, people):
    incoming_df = spark.createDataFrame(
        [(0, "a", 0), (1, "a", 0), (6, "c", 0), (5, "c", 0), (7, None, 0)], SCHEMA
    )
    conflicts_df = changes.with_conflicting_ids(people, incoming_df, ["team"]).select(
        "id", "holder"
    )
    assert collect_sorted(conflicts_df) == [
        (0, 1),
        (1, 1),
        (5, None),
        (6, 5),
        (7, None),
    ]
    assert [
        row[0]
        for row in collect_sorted(
            changes.find_unmatched_rows(people, incoming_df, ["team"])
        )
    ] == [5, 6, 7]


def test_checked_view_rejects_rows_that_fail_its_predicate(spark, people):
    view = changes.CheckedView("pay < 50")
    df, rejected_df = view.update(people, {"pay": col("pay") + 20})
    assert ([row[2] for row in collect_sorted(df)], collect_sorted(rejected_df)) == (
        [45, None, 30],
        [(1, "a", 65)],
    )
    df, rejected_df = view.insert(
        people, spark.sql("VALUES (4, 1), (5, NULL), (6, 99) AS offered(id, pay)")
    )
    assert (df.count(), [row[0] for row in collect_sorted(rejected_df)]) == (4, [5, 6])


def test_cascade_delete_follows_all_foreign_keys_and_keeps_existing_orphans(
    spark, people
):
    tables = {
        "people": people,
        "loans": spark.sql(
            "VALUES (10, 1, 3), (11, 3, 1), (12, 3, NULL), (13, 99, 2) AS loans(id, lender, debtor)"
        ),
        "notes": spark.sql("VALUES (20, 11), (20, 11), (21, 12) AS notes(id, loan)"),
    }
    cascades = {
        "notes": [ForeignKey("on", "loan", "loans")],
        "loans": [
            ForeignKey("from", "lender", "people"),
            ForeignKey("to", "debtor", "people"),
        ],
    }
    marked = changes.mark_cascade_deletes(tables, cascades, "people", col("pay") > 20)
    deleted_ids = {
        name: collect_sorted(df.dropna(subset="deleted_by").select("id"))
        for name, df in marked.items()
    }
    assert deleted_ids == {
        "people": [(1,)],
        "loans": [(10,), (11,)],
        "notes": [(20,), (20,)],
    }


def test_violations_are_reported_in_rule_order_with_sql_null_semantics(spark, people):
    rules = [
        constraints.required("has_team", "team"),
        Check("paid", "pay > 0"),
        constraints.max_length("short", 1, "team"),
        constraints.one_of("listed", "team", ["a", "😀", "o'k"]),
        constraints.fits_type("small", "pay", "tinyint"),
        Unique("own_team", ("team",)),
        Unique("own_id", ("id",), primary=True),
        ForeignKey("known", "id", "people"),
    ]
    rows = [
        (1, "a", None),
        (2, "a", 0),
        (3, "😀", 128),
        (4, "o'k", 1),
        (4, None, 1),
        (None, None, 1),
    ]
    validated_df = constraints.with_rule_violations(
        spark.createDataFrame(rows, SCHEMA), rules, {"people": people}
    )
    assert {row[:3]: row[3] for row in validated_df.collect()} == dict(
        zip(
            rows,
            [
                [],
                ["paid", "own_team"],
                ["small"],
                ["short", "own_id", "known"],
                ["has_team", "own_id", "known"],
                ["has_team", "own_id"],
            ],
        )
    )


def test_copy_must_match_source_rows_and_null_positions(spark):
    source_df = spark.sql("VALUES (1, NULL), (2, 2) AS pairs(a, b)")
    require_same_rows(source_df, source_df.orderBy(desc("a")), "pairs")
    for copy_df in (
        source_df.selectExpr("b AS a", "a AS b"),
        source_df.union(source_df),
        source_df.select("a"),
    ):
        with pytest.raises(IntegrityError):
            require_same_rows(source_df, copy_df, "pairs")


def test_lossless_join_check_counts_missing_and_spurious_rows(spark):
    source_df = spark.sql(
        "VALUES (1, NULL, 'x'), (2, NULL, 'y'), (3, 0, 'z') AS sheet(a, b, c)"
    )
    projections = [
        source_df.select("a", "b"),
        source_df.select("b", "c").filter("c != 'z'"),
    ]
    assert collect_sorted(check_lossless_join(source_df, projections)) == [
        (3, 4, 1, 2, False)
    ]
    with pytest.raises(ValueError, match="does not join"):
        check_lossless_join(
            source_df, [source_df.select("a"), source_df.select("b", "c")]
        )
