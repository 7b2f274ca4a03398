"""Tests for exact deduplication against a plain Python reference that groups normalised texts."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import inline, shiftleft, size, xxhash64

from tallyhouse.llm.exact_dedup import (
    Bucket,
    build_index,
    find_duplicates_in_index,
    drop_exact_duplicates,
    find_exact_duplicates,
    grow_directory,
)
from tallyhouse.sources.extracts import read_extract
from tests.llm.corpora import (
    bag,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    min_id,
)
from tests.support.compare import get_physical_plan


def expected_duplicates(rows):
    normalised_rows = [
        (doc_id, re.sub(r"[\x20\x09-\x0D]+", " ", text or "")) for doc_id, text in rows
    ]
    for doc_id, content in normalised_rows:
        group_ids = [
            other_id
            for other_id, other_content in normalised_rows
            if other_content == content
        ]
        yield doc_id, min_id(group_ids), len(group_ids), doc_id == min_id(
            group_ids
        ), content


def test_grow_directory_splits_only_overfull_buckets_and_doubles_as_needed():
    assert grow_directory({0: 5}, 3, 10) == [Bucket(0, 0, 5)]
    directory = grow_directory({0: 30, 1: 4, 2: 3, 7: 9}, 3, 10)
    assert directory == [
        Bucket(0, 3, 30),
        Bucket(1, 3, 4),
        *[Bucket(1, 2, 3)] * 2,
        *[Bucket(1, 1, 9)] * 4,
    ]


@pytest.mark.parametrize(
    "rows",
    [
        [],
        make_edge_case_rows(),
        [(1, "a b"), (2, " a b"), (3, "a\nb"), (4, "A b"), (5, "\t a \rb")],
    ],
)
def test_duplicate_groups_match_reference(spark, rows):
    assert bag(
        find_exact_duplicates(make_documents_df(spark, rows)).drop("row_key")
    ) == bag(expected_duplicates(rows))


def test_hash_collisions_are_resolved_by_chaining(spark):
    rows = [(doc_id, generate_text(doc_id % 25, 5)) for doc_id in range(80)]
    index = build_index(
        make_documents_df(spark, rows), 3000, lambda text: shiftleft(xxhash64(text), 62)
    )
    assert index.pages.agg(F.max(size("chain"))).first()[0] > 1
    assert bag(find_duplicates_in_index(index).drop("row_key")) == bag(
        expected_duplicates(rows)
    )


def test_large_duplicate_group_spans_overflow_pages(spark):
    rows = [
        (doc_id, generate_text(doc_id if doc_id % 3 else 0, 8)) for doc_id in range(300)
    ]
    index = build_index(make_documents_df(spark, rows), 2500)
    assert (
        index.pages.select(inline("chain")).agg(F.max(size("members"))).first()[0] < 40
    )
    assert bag(find_duplicates_in_index(index).drop("row_key")) == bag(
        expected_duplicates(rows)
    )


def test_incremental_insert_finds_existing_duplicates_and_writes_only_affected_buckets(
    spark,
):
    rows = [(doc_id, generate_text(doc_id, 8)) for doc_id in range(100, 300)]
    new_rows = [
        (1, generate_text(100, 8).replace(" ", "\n")),
        (400, generate_text(1, 500)),
    ]
    base_index = build_index(make_documents_df(spark, rows), 2500)
    updated_index = build_index(
        make_documents_df(spark, new_rows), 2500, earlier=base_index
    )
    assert bag(find_duplicates_in_index(updated_index).drop("row_key")) == bag(
        expected_duplicates(rows + new_rows)
    )
    assert updated_index.directory.count() > base_index.directory.count()
    new_pages = spark.read.parquet(
        *set(updated_index.pages.inputFiles()) - set(base_index.pages.inputFiles()),
        mergeSchema=True,
    )
    assert 0 < new_pages.dropna(subset="key").count() < len(rows) / 4
    assert base_index.pages.count() == len(rows)


def test_deduplication_keeps_one_unmodified_row_per_group(spark):
    rows = [
        (2, "a  b"),
        (2, "a  b"),
        (3, "a b"),
        (2, "other"),
        (None, "a\nb"),
        (None, "alone"),
        (5, None),
        (6, ""),
    ]
    expected = [(2, "a  b"), (2, "other"), (None, "alone"), (5, None)]
    assert bag(drop_exact_duplicates(make_documents_df(spark, rows))) == bag(
        make_documents_df(spark, expected)
    )


def test_deduplication_shuffles_only_candidate_texts_exactly_once(spark, sample_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    plan = get_physical_plan(
        drop_exact_duplicates(read_extract(session, sample_dir, "documents"))
    )
    shuffle_inputs = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan)
    assert (
        len(
            [
                columns
                for columns in shuffle_inputs
                if re.search(r"\b(text|row|first)#", columns)
            ]
        )
        == 1
    )
    assert "BroadcastHashJoin LeftSemi" in plan and "BroadcastHashJoin LeftAnti" in plan
