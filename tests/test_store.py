"""Tests for atomic, versioned store commits and scratch data in the shared checkpoint directory."""

from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from tallyhouse.errors import (
    ConcurrentWrite,
    IntegrityError,
    NotPopulated,
    SchemaMismatch,
)
from tallyhouse.operators.columns import add_column
from tallyhouse.plans.lineage import materialize, scratch_scope, get_checkpoint_dir
from tallyhouse.plans.views import MaterializedView
from tallyhouse.sources.serials import IdSequence
from tallyhouse.sources.store import Store, read_table
from tests.support.compare import collect_sorted
from tests.support.tables import read_rows


@pytest.fixture
def store(spark, output_dir):
    return Store(spark, output_dir)


def test_writes_are_invisible_until_committed_and_old_versions_are_retained(
    spark, store
):
    for size in range(1, 7):
        store.write(replace={"numbers": spark.range(size, numPartitions=1)})
        assert Store(spark, store.root).version == size - 1
        store.commit("fill", size)
    latest = Store(spark, store.root)
    assert (
        latest.read("numbers").count(),
        latest.is_done("fill", 6),
        latest.is_done("fill", 7),
    ) == (6, True, False)
    assert Store(spark, store.root, version=2).read("numbers").count() == 2


def test_concurrent_commit_is_rejected(spark, store):
    concurrent_store = Store(spark, store.root)
    store.commit("first")
    with pytest.raises(ConcurrentWrite):
        concurrent_store.commit("second")
    assert Store(spark, store.root).steps == {"first": 0}


def test_append_to_input_table_does_not_copy_existing_data(
    spark, sample_dir, output_dir
):
    store = Store(spark, output_dir, sample_dir)
    store.append("departments", spark.sql("SELECT -1 AS dept_id, 7 AS budget"))
    store.append(
        "departments",
        spark.sql("SELECT -2 AS dept_id, CAST(1e30 AS decimal(38,2)) AS budget"),
    )
    store.commit()
    departments_df = read_table(spark, output_dir, "departments")
    assert departments_df.count() == len(read_rows(sample_dir, "departments")) + 2
    assert collect_sorted(departments_df.filter("dept_id < 0").select("budget")) == [
        (7,),
        (Decimal(10**30),),
    ]
    assert spark.read.parquet(store.location("departments")).count() == 1
    assert read_table(spark, output_dir, "projects").count() == len(
        read_rows(sample_dir, "projects")
    )


def test_store_can_be_updated_in_place_but_input_files_cannot(
    spark, sample_dir, output_dir
):
    Store(spark, output_dir, sample_dir).commit()
    Store(spark, output_dir, f"{output_dir}/").commit()
    assert read_table(spark, output_dir, "projects").count() == len(
        read_rows(sample_dir, "projects")
    )
    with pytest.raises(ValueError, match="another folder"):
        Store(spark, sample_dir, sample_dir)


def test_append_applies_persisted_column_defaults(spark, store):
    store.replace(
        "people", add_column(spark.range(1), "status", "string", default="'new'")
    )
    store.commit()
    reopened = Store(spark, store.root)
    reopened.append("people", spark.sql("SELECT 1 AS id"))
    reopened.append("people", spark.sql("SELECT 2 AS id, NULL AS status"))
    assert collect_sorted(reopened.read("people")) == [
        (0, "new"),
        (1, "new"),
        (2, None),
    ]
    with pytest.raises(SchemaMismatch):
        reopened.append("people", spark.sql("SELECT 3 AS identifier"))


def test_upsert_keeps_latest_record_across_compaction(spark, store):
    def upsert(values):
        store.upsert(
            "totals", spark.sql(f"VALUES {values} AS totals(key, total)"), ["key"]
        )

    upsert("(1, 10), (NULL, 20), (2, 30)")
    upsert("(1, 11), (NULL, 21)")
    store.compact("totals")
    assert len(store.tables["totals"]["folders"]) == 1
    upsert("(1, 12)")
    assert collect_sorted(store.read("totals")) == [(None, 21), (1, 12), (2, 30)]


def test_compaction_skips_previously_compacted_directories(spark, store):
    def upsert_and_compact(*batches):
        for values in batches:
            store.upsert(
                "totals", spark.sql(f"VALUES {values} AS totals(key, total)"), ["key"]
            )
        store.compact("totals", beyond=1)
        return store.tables["totals"]["folders"]

    (compacted_dir,) = upsert_and_compact("(1, 10), (2, 20)", "(3, 30)", "(1, 11)")
    assert upsert_and_compact("(1, 12), (2, 21)", "(2, 22)")[:-1] == [compacted_dir]
    assert len(upsert_and_compact("(2, 23)")) == 3
    assert collect_sorted(store.read("totals")) == [(1, 12), (2, 23), (3, 30)]


def test_saved_last_id_is_reused_until_table_is_modified(spark, store, monkeypatch):
    store.replace("numbers", spark.range(4))
    id_sequence = IdSequence(store, "numbers")
    store.append("numbers", spark.range(4, 6))
    id_sequence.save(5)
    store.commit()
    with monkeypatch.context() as patch:
        patch.delattr("tallyhouse.sources.serials.highest_id")
        assert (
            id_sequence.last,
            IdSequence(Store(spark, store.root), "numbers").last,
        ) == (3, 5)
    store.append("numbers", spark.range(9, 10))
    assert IdSequence(store, "numbers").last == 9


def test_create_truncate_and_drop(spark, store):
    store.replace("numbers", spark.range(3))
    store.create("numbers", spark.sql("SELECT 'other' AS shape").schema)
    assert store.read("numbers").count() == 3
    store.truncate("numbers")
    assert store.read("numbers").isEmpty() and store.read("numbers").dtypes == [
        ("id", "bigint")
    ]
    store.drop("numbers")
    store.drop("numbers")
    with pytest.raises(KeyError):
        store.read("numbers")


def test_materialized_view_changes_only_on_successful_refresh(spark, store):
    view = MaterializedView(
        "digits",
        lambda numbers: numbers.selectExpr("id % 10 AS digit"),
        ("numbers",),
        ("digit",),
    )
    store.replace("numbers", spark.range(3))
    view.define(store)
    with pytest.raises(NotPopulated):
        view.read(Store(spark, store.root))
    assert view.refresh(store).count() == 3

    store.append("numbers", spark.range(10, 12))
    store.commit()
    with pytest.raises(IntegrityError):
        view.refresh(store)
    assert view.read(Store(spark, store.root)).count() == 3


def test_scratch_scope_deletes_only_its_own_tables(spark):
    def materialize_and_get_path(df):
        return Path(urlparse(materialize(df).inputFiles()[0]).path)

    outer_path = materialize_and_get_path(spark.range(1))
    with scratch_scope(spark):
        inner_path = materialize_and_get_path(spark.range(1))
        assert inner_path.is_relative_to(urlparse(get_checkpoint_dir(spark)).path)
    assert outer_path.exists() and not inner_path.parent.exists()


def test_keep_last_retains_only_final_result_until_outer_scope_exits(spark):
    with scratch_scope(spark):
        with scratch_scope(spark, keep_last=True):
            intermediate_path, result_path = (
                Path(urlparse(materialize(spark.range(1)).inputFiles()[0]).path)
                for _ in range(2)
            )
        assert result_path.exists() and not intermediate_path.exists()
    assert not result_path.exists()


def test_cluster_requires_configured_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
    configured_session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert get_checkpoint_dir(configured_session) == "hdfs:///shared"
