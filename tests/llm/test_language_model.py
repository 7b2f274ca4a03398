"""Tests for Stupid Backoff n-gram scores against the recursive definition."""

from __future__ import annotations

import math
from collections import Counter

import pytest

from tallyhouse.llm.language_model import (
    count_ngrams,
    score_leave_one_out,
    score_documents,
)
from tests.llm.corpora import make_documents_df, make_edge_case_rows, generate_text
from tests.support.compare import get_physical_plan


def words_of(text):
    return tuple((text or "").encode().lower().split())


def counts_of(texts, order):
    counts = Counter()
    for words in map(words_of, texts):
        counts[()] += len(words)
        counts.update(
            words[start : start + n]
            for n in range(1, order + 1)
            for start in range(len(words) - n + 1)
        )
    return counts


def expected_row(doc_id, text, counts, order):
    words = words_of(text)
    n_backoffs = 0
    log_score = 0.0
    for end in range(1, len(words) + 1):
        ngram = words[max(0, end - order) : end]
        while ngram and not counts[ngram]:
            ngram, n_backoffs = ngram[1:], n_backoffs + 1
        log_score += math.log(
            counts[ngram] / counts[ngram[:-1]] if ngram else 1 / (counts[()] + 1)
        )
    log_score += n_backoffs * math.log(0.4)
    return (
        doc_id,
        len(words),
        n_backoffs,
        log_score,
        math.exp(-log_score / len(words)) if words else None,
    )


def assert_scores(scores, expected):
    def sort_rows(rows):
        return sorted(map(tuple, rows), key=lambda row: (str(row[0]), *row[1:4]))

    assert sort_rows(scores.collect()) == [
        pytest.approx(row) for row in sort_rows(expected)
    ]


@pytest.mark.parametrize("order", [1, 3, 5])
def test_leave_one_out_scores_match_reference(spark, order):
    rows = make_edge_case_rows()
    counts = counts_of([text for _, text in rows], order)
    expected = [
        expected_row(doc_id, text, counts - counts_of([text], order), order)
        for doc_id, text in rows
    ]
    assert_scores(score_leave_one_out(make_documents_df(spark, rows), order), expected)


@pytest.mark.parametrize(
    "corpus", [[], [generate_text(5, 300), generate_text(1, 60), "one two three"]]
)
def test_scores_documents_with_model_trained_on_another_corpus(spark, corpus):
    model = count_ngrams(make_documents_df(spark, list(enumerate(corpus))))
    expected = [
        expected_row(doc_id, text, counts_of(corpus, 3), 3)
        for doc_id, text in make_edge_case_rows()
    ]
    assert_scores(
        score_documents(make_documents_df(spark, make_edge_case_rows()), model),
        expected,
    )


def test_merging_shuffle_blocks_does_not_change_scores(spark, monkeypatch):
    rows = make_edge_case_rows()
    corpus = [generate_text(5, 300), generate_text(1, 60), generate_text(10, 999)]
    monkeypatch.setattr("tallyhouse.llm.exchange.FAN_OUT", 4)
    model = count_ngrams(make_documents_df(spark, list(enumerate(corpus))))
    # Using more chunks than the model has partitions also forces its count table to be split further.
    monkeypatch.setattr("tallyhouse.llm.language_model.CHUNK_BYTES", 12_000)
    expected = [
        expected_row(doc_id, text, counts_of(corpus, 3), 3) for doc_id, text in rows
    ]
    assert_scores(score_documents(make_documents_df(spark, rows), model), expected)


def test_score_matches_hand_computed_example(spark):
    model = count_ngrams(make_documents_df(spark, [(1, "a b c"), (2, "a b d")]))
    (row,) = score_documents(
        make_documents_df(spark, [(7, "A b c a")]), model
    ).collect()
    assert (row.n_backoffs, math.exp(row.log_score)) == (
        2,
        pytest.approx(2 / 6 * 2 / 2 * 1 / 2 * 0.4**2 * 2 / 6),
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " ")]])
def test_scoring_handles_empty_input_and_blank_texts(spark, rows):
    assert_scores(
        score_leave_one_out(make_documents_df(spark, rows)),
        [(doc_id, 0, 0, 0.0, None) for doc_id, _ in rows],
    )


def test_texts_and_ngrams_are_each_shuffled_once(spark):
    scores = score_leave_one_out(make_documents_df(spark, [(1, "a b c"), (2, "a b d")]))
    scores.collect()
    executed_plan = get_physical_plan(scores).split("Initial Plan")[0]
    # Two exchanges shuffle the texts and n-grams; the other two shuffle the count table and the matches.
    assert executed_plan.count("- Exchange") == 4
