"""Test the conditional random field against brute-force enumeration, and toxicity scoring on synthetic text."""

from __future__ import annotations

from itertools import product

import numpy as np
import pytest

from tallyhouse.llm.crf import CrfTagger, forward_backward
from tallyhouse.llm.toxicity import ToxicityModel, fit_toxicity, toxicity_scores
from tests.llm.corpora import (
    bag,
    make_documents_df,
    make_labels_df,
    make_edge_case_rows,
    generate_text,
)


def make_labelled_rows():
    """Yield (doc_id, text) rows, with the placeholder insults "grok" and "vile wretch" in every fourth text."""
    for doc_id in range(100, 260):
        word, phrase = ("Grok!", "vile wretch") if doc_id % 4 == 0 else ("", "")
        yield doc_id, f"{generate_text(doc_id, 20)} {word} {generate_text(doc_id + 500, 20)} {phrase} {generate_text(doc_id + 900, 9)}"


@pytest.mark.parametrize("length", [0, 1, 2, 5, 8])
def test_marginals_match_brute_force_enumeration(length):
    scores, transitions = np.random.default_rng(length).normal(0, 2, (2, length))
    tag_sequences = np.array(list(product((0, 1), repeat=length)))
    pair_indicators = tag_sequences * np.pad(tag_sequences, ((0, 0), (1, 0)))[:, :-1]
    weights = np.exp(tag_sequences @ scores + pair_indicators @ transitions)
    token_marginals, pair_marginals, log_normaliser = forward_backward(
        scores, transitions
    )
    assert token_marginals == pytest.approx(weights @ tag_sequences / weights.sum())
    assert pair_marginals == pytest.approx(weights @ pair_indicators / weights.sum())
    assert log_normaliser == pytest.approx(np.log(weights.sum()))


def test_neighbours_disambiguate_words_only_within_a_sequence():
    vocabulary = [b"plain", b"bad", b"either"]
    word_ids = np.tile([0, 1, 2, 0, 0, 2, 0, 0, 2, 1], 40)
    tags = np.tile([0, 1, 1, 0, 0, 0, 0, 0, 1, 1], 40)
    tagger = CrfTagger.fit(vocabulary, word_ids, np.arange(400) // 10, tags)
    marginals = tagger.marginals(
        vocabulary,
        np.array([1, 2, 0, 2, 0, 2, 1, 2]),
        np.array([0, 0, 0, 0, 0, 0, 0, 1]),
    )
    assert (marginals > 0.5).tolist() == [
        True,
        True,
        False,
        False,
        False,
        True,
        True,
        False,
    ]


def test_spans_and_scores_for_unseen_and_edge_case_rows(spark):
    rows = list(make_labelled_rows())
    labels_df = make_labels_df(
        spark,
        [
            *((doc_id, int(doc_id % 4 == 0)) for doc_id, _ in rows),
            (None, 1),
            (1, 0),
            (4, None),
        ],
    )
    model = fit_toxicity(
        make_documents_df(spark, rows + rows[:5] + make_edge_case_rows()), labels_df
    )
    text = f"{generate_text(3, 5000)} vile wretch {generate_text(4, 10)} GROK"
    scored_rows = toxicity_scores(
        make_documents_df(spark, [(99, text), *make_edge_case_rows()]), model
    ).collect()
    expected = [(99, True), *((doc_id, False) for doc_id, _ in make_edge_case_rows())]
    assert bag((row.doc_id, row.score >= 0.3) for row in scored_rows) == bag(expected)
    span_texts = [
        text.encode()[span.start : span.end]
        for row in scored_rows
        for span in row.spans
    ]
    assert span_texts == [b"vile wretch", b"GROK"]


def test_annotated_spans_override_inferred_cues(spark):
    rows = list(make_labelled_rows())
    labels_df = make_labels_df(
        spark, [(doc_id, int(doc_id % 4 == 0)) for doc_id, _ in rows]
    )
    starts = [
        (doc_id, text.encode().find(b"Grok"))
        for doc_id, text in rows
        if doc_id % 4 == 0
    ]
    span_rows = [
        *((doc_id, start, start + 4) for doc_id, start in starts),
        (None, 0, 9),
        (100, None, 9),
        (7, 0, 9),
    ]
    spans_df = spark.createDataFrame(span_rows, "doc_id long, start long, end long")
    model = fit_toxicity(make_documents_df(spark, rows), labels_df, spans_df)
    text = f"{generate_text(3, 50)} vile wretch {generate_text(4, 10)} grok {generate_text(5, 10)}"
    (scored_row,) = toxicity_scores(
        make_documents_df(spark, [(99, text)]), model
    ).collect()
    assert [text.encode()[span.start : span.end] for span in scored_row.spans] == [
        b"grok"
    ]


def test_training_sample_respects_document_and_byte_limits(spark, monkeypatch):
    monkeypatch.setattr(
        ToxicityModel,
        "fit",
        lambda texts, is_toxic, shift, spans: (texts.to_pylist(), is_toxic),
    )
    rows = [(doc_id, f"{doc_id:0{10 if doc_id % 2 else 100}}") for doc_id in range(60)]
    labels_df = make_labels_df(spark, [(doc_id, doc_id % 2) for doc_id, _ in rows])
    texts, is_toxic = fit_toxicity(
        make_documents_df(spark, rows), labels_df, max_documents=7, max_bytes=350
    )
    assert (
        sorted(zip(is_toxic, map(len, texts))) == [(False, 100)] * 3 + [(True, 10)] * 7
    )


@pytest.mark.parametrize("rows", [[], make_edge_case_rows()])
def test_scores_are_zero_without_training_labels(spark, rows):
    documents_df = make_documents_df(spark, rows)
    scored_df = toxicity_scores(
        documents_df, fit_toxicity(documents_df, make_labels_df(spark, []))
    )
    assert [(row.score, row.spans) for row in scored_df.collect()] == [(0, [])] * len(
        rows
    )
