"""Test duplicate substring removal against a brute-force sliding-window count."""

from __future__ import annotations

import os
import random
from collections import Counter
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.compute as pc
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark import TaskContext

from tallyhouse.llm.anchors import AnchorSelector, compute_seed_hashes
from tallyhouse.llm.exchange import ShuffleStage
from tallyhouse.llm.suffix_dedup import remove_repeats, strip_repeats
from tallyhouse.llm.suffix_runs import front_encode, front_decode, merge_runs
from tallyhouse.llm.suffix_sort import SuffixSort
from tests.llm.corpora import bag, make_documents_df, make_edge_case_rows, generate_text


def expected_removals(rows, length):
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        data[start : start + length]
        for data in texts
        for start in range(len(data) - length + 1)
    )
    for (doc_id, _), data in zip(rows, texts):
        removal_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if window_counts[data[start : start + length]] > 1:
                removal_mask[start : start + length] = b"\1" * length
        retained_bytes = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        yield doc_id, len(data), (b"\0" + removal_mask).count(b"\0\1"), retained_bytes


def collect_removals(documents_df, *args):
    return bag(
        remove_repeats(documents_df, *args).selectExpr(
            "doc_id", "n_bytes", "size(spans)", "kept"
        )
    )


@given(
    st.lists(
        st.lists(st.lists(st.integers(0, 2), max_size=6).map(bytes), min_size=1),
        max_size=9,
    )
)
def test_merge_sorts_front_coded_runs_and_returns_common_prefix_lengths(runs):
    runs = [sorted(run) for run in runs]
    merged = list(merge_runs([front_decode(*front_encode(run)) for run in runs]))
    strings = sorted(string for run in runs for string in run)
    assert [string for _, string, _, _ in merged] == strings
    assert all(
        runs[run_index][position] == string for _, string, run_index, position in merged
    )
    assert [entry[0] for entry in merged] == [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *strings], strings)
    ]


def test_merge_reads_common_prefix_once_per_run():
    reads = []

    class ReadTrackingBytes(bytes):
        def __getitem__(self, index):
            reads.append(index)
            return super().__getitem__(index)

    def track_reads(run):
        return (
            (lcp, ReadTrackingBytes(string), pos)
            for lcp, string, pos in front_decode(*front_encode(run))
        )

    runs = [
        [b"p" * 100 + bytes([value]) for value in range(start, 200, 4)]
        for start in range(4)
    ]
    assert len(list(merge_runs([track_reads(run) for run in runs]))) == 200
    assert sum(index < 100 for index in reads) == 2 * 100 * (len(runs) - 1)


def test_anchor_selection_skips_frequent_seeds_when_alternatives_exist():
    boilerplate = generate_text(0, 12).encode()
    selector = AnchorSelector(200, 24, compute_seed_hashes(boilerplate, 24))
    for seed in range(1, 30):
        data = (
            generate_text(seed, 50).encode()
            + boilerplate
            + generate_text(-seed - 100, 50).encode()
        )
        assert not any(
            data[start : start + 24] in boilerplate for start in selector.of(data)[1]
        )


def test_receivers_can_mix_outputs_of_task_attempts_with_different_row_order(
    monkeypatch,
):
    monkeypatch.setattr(
        TaskContext, "get", lambda: SimpleNamespace(partitionId=lambda: 0)
    )
    sorter = SuffixSort(200, 24, [], 100)
    text = generate_text(1, 500).encode()
    attempts = []
    for owners in [1, 2], [2, 1]:
        segments = pa.record_batch(
            [owners, [0, 0], [0, 0], [text, text]],
            ["owner", "text_hash", "start", "data"],
        )
        (columns,) = sorter.form_runs(ShuffleStage(buckets=2, width=1), [segments])
        attempts.append(
            pa.record_batch(columns, ["receiver", "numbers", "tails", "befores"])
        )
    mixed_runs = [
        runs.filter(pc.equal(runs["receiver"], receiver))
        for receiver, runs in enumerate(attempts)
    ]
    repeats = [
        row for columns in sorter.find_repeats(mixed_runs) for row in zip(*columns)
    ]
    assert (
        {row[2:4] for row in repeats if row[0] == 1}
        == {row[2:4] for row in repeats if row[0] == 2}
        != set()
    )


def test_removals_match_reference_on_edge_cases(spark):
    assert collect_removals(make_documents_df(spark, make_edge_case_rows())) == bag(
        expected_removals(make_edge_case_rows(), 200)
    )


def test_repeat_must_reach_min_length_within_one_document(spark):
    shared = "".join(random.Random(0).choices("abcdefgh", k=399))
    rows = [
        (1, f"1{shared[:199]}1"),
        (2, f"2{shared[:199]}2"),
        (3, f"3{shared[199:]}3"),
        (4, shared[199:]),
    ]
    retained_by_id = {
        row.doc_id: row.kept
        for row in remove_repeats(make_documents_df(spark, rows)).collect()
    }
    assert retained_by_id == {
        1: rows[0][1].encode(),
        2: rows[1][1].encode(),
        3: b"33",
        4: b"",
    }


@pytest.mark.parametrize(("length", "max_group"), [(14, 1000), (14, 3), (60, 2)])
def test_splitting_oversized_seed_groups_finds_all_repeats(spark, length, max_group):
    rng = random.Random(length)
    phrases = ["".join(rng.choices("ab", k=rng.randint(1, length))) for _ in range(12)]
    rows = [
        (doc_id, "".join(rng.choices(phrases, k=rng.randint(0, 9))))
        for doc_id in range(120)
    ]
    assert collect_removals(make_documents_df(spark, rows), length, max_group) == bag(
        expected_removals(rows, length)
    )


def test_intermediate_merges_do_not_change_result(spark, monkeypatch):
    monkeypatch.setattr("tallyhouse.llm.exchange.FAN_OUT", 2)
    monkeypatch.setattr("tallyhouse.llm.suffix_dedup.TEXT_BYTES_PER_MERGE", 20_000)
    rows = make_edge_case_rows() + make_edge_case_rows()[6:10]
    assert collect_removals(make_documents_df(spark, rows, partitions=8)) == bag(
        expected_removals(rows, 200)
    )


def test_strip_repeats_preserves_schema_utf8_boundaries_and_unaffected_rows(spark):
    passage = generate_text(1, 60)
    rows = [
        (1, f"a{passage}é!"),
        (2, f"b{passage}è?"),
        (3, passage),
        (4, None),
        (5, ""),
        (6, "clean"),
    ]
    documents_df = make_documents_df(spark, rows)
    stripped_df = strip_repeats(documents_df)
    assert stripped_df.dtypes == documents_df.dtypes
    assert bag(stripped_df) == bag(
        make_documents_df(spark, [(1, "a!"), (2, "b?"), *rows[3:]])
    )


def test_empty_table(spark):
    assert not collect_removals(make_documents_df(spark, []))
