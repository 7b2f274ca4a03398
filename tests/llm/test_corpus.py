"""Tests for prefiltering rows with an id bitmap."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col

from tallyhouse.llm.corpus import (
    BITS_PER_ID,
    MAX_BITMAP_BITS,
    filter_kept_documents,
    row_key,
    split_by_ids,
)
from tallyhouse.llm.suffix_dedup import remove_repeats
from tests.llm.corpora import bag, make_documents_df, make_edge_case_rows
from tests.llm.test_suffix_dedup import expected_removals

IDS = [None, 2**40, *range(-100, 100)]


@pytest.mark.parametrize(
    ("bits_per_id", "most_suspect"), [(2, 140), (BITS_PER_ID, 80), (2**14, 68)]
)
def test_split_by_ids_preserves_rows_and_has_no_false_negatives(
    spark, monkeypatch, bits_per_id, most_suspect
):
    monkeypatch.setattr("tallyhouse.llm.corpus.BITS_PER_ID", bits_per_id)
    rows = [(doc_id, "") for doc_id in IDS]
    documents = make_documents_df(spark, rows)
    candidates, unmatched = map(
        bag, split_by_ids(documents, make_documents_df(spark, rows[::3]))
    )
    assert candidates + unmatched == bag(documents)
    assert {row[0] for row in candidates} >= set(
        IDS[::3]
    ) and candidates.total() <= most_suspect


def test_bitmap_false_positives_do_not_remove_unique_text(spark, monkeypatch):
    monkeypatch.setattr("tallyhouse.llm.corpus.MAX_BITMAP_BITS", 8)
    rows = [*make_edge_case_rows(), *((doc_id, str(doc_id)) for doc_id in IDS)]
    result = remove_repeats(make_documents_df(spark, rows)).collect()
    assert bag(
        (row.doc_id, row.n_bytes, len(row.spans), row.kept) for row in result
    ) == bag(expected_removals(rows, 200))


@pytest.mark.parametrize("max_bits", [1, MAX_BITMAP_BITS])
def test_filter_result_is_independent_of_bitmap_saturation(
    spark, monkeypatch, max_bits
):
    monkeypatch.setattr("tallyhouse.llm.corpus.MAX_BITMAP_BITS", max_bits)
    expected = [(doc_id, "stays") for doc_id in IDS]
    documents = make_documents_df(
        spark,
        [*expected, *expected[:4], (None, "goes"), (7, "goes"), *[(500, "goes")] * 2],
    )
    filtered = filter_kept_documents(
        documents,
        lambda: documents.select(row_key(), (col("text") == "stays").alias("kept")),
    )
    assert filtered.dtypes == documents.dtypes and bag(filtered) == bag(
        make_documents_df(spark, expected)
    )
