"""Tests for the quality classifier against the closed-form posterior and on edge-case rows."""

from __future__ import annotations

import numpy as np
import pytest

from tallyhouse.llm.corpus import prefilter_labelled_documents
from tallyhouse.llm.quality import (
    QualityModel,
    drop_low_quality,
    fit_quality_model,
    compute_quality_scores,
    extract_features,
)
from tests.llm.corpora import (
    bag,
    make_documents_df,
    make_labels_df,
    make_edge_case_rows,
    generate_text,
)
from tests.support.compare import get_physical_plan


def test_scores_match_gaussian_posterior_with_covariance_shrinkage():
    rng = np.random.default_rng(0)
    samples = [
        rng.normal(0, 3, (40, 3)),
        rng.normal(1, 1, (60, 3)) @ rng.normal(size=(3, 3)),
    ]
    augmented = [np.column_stack([np.ones(len(sample)), sample]) for sample in samples]
    model = QualityModel.of_moments(
        {label: rows.T @ rows for label, rows in enumerate(augmented)}, 0.2, 0.1
    )
    class_covs = [np.cov(sample.T, bias=True) for sample in samples]
    points, joint_densities = np.vstack(samples), []
    for sample, cov in zip(samples, class_covs):
        shrunk_cov = 0.9 * (
            0.8 * cov + 0.2 * (0.4 * class_covs[0] + 0.6 * class_covs[1])
        ) + 0.1 * np.diag(points.var(axis=0))
        centred = points - sample.mean(axis=0)
        distances = (centred @ np.linalg.inv(shrunk_cov) * centred).sum(axis=1)
        joint_densities.append(
            (len(sample) + 1)
            * np.exp(-distances / 2)
            / np.sqrt(np.linalg.det(shrunk_cov))
        )
    assert model.score(points) == pytest.approx(
        joint_densities[1] / sum(joint_densities)
    )


def test_drops_only_low_quality_documents_and_scores_edge_cases(spark):
    good_rows = [
        (doc_id, generate_text(doc_id, doc_id // 2)) for doc_id in range(100, 160)
    ]
    bad_rows = [
        (doc_id, generate_text(doc_id, doc_id // 3).replace(" ", " $$$ "))
        for doc_id in range(200, 230)
    ]
    label_rows = [
        (doc_id, int(doc_id < 200)) for doc_id, _ in (good_rows + bad_rows)[::2]
    ]
    labels = make_labels_df(spark, [*label_rows, (None, 1), (101, None)])
    model = fit_quality_model(
        make_documents_df(spark, good_rows + bad_rows + make_edge_case_rows()),
        labels.union(labels),
    )
    filtered = drop_low_quality(
        make_documents_df(spark, [*good_rows, good_rows[0], *bad_rows]), model
    )
    assert bag(filtered) == bag(make_documents_df(spark, [*good_rows, good_rows[0]]))
    assert "Exchange" not in get_physical_plan(filtered)
    scores = compute_quality_scores(
        make_documents_df(spark, good_rows + bad_rows + make_edge_case_rows()), model
    ).collect()
    assert bag((row.doc_id,) for row in scores) == bag(
        (doc_id,) for doc_id, _ in good_rows + bad_rows + make_edge_case_rows()
    )
    assert all(0 <= row.score <= 1 for row in scores)
    assert len({row.score for row in scores if row.doc_id in (1, 2)}) == 1


@pytest.mark.parametrize(("labels", "score"), [([], 0.5), ([(4, 1), (5, 1)], 0.75)])
def test_score_falls_back_to_prior_when_a_class_is_missing(spark, labels, score):
    documents = make_documents_df(spark, make_edge_case_rows())
    scores = compute_quality_scores(
        documents, fit_quality_model(documents, make_labels_df(spark, labels))
    )
    assert [row.score for row in scores.collect()] == pytest.approx(
        [score] * len(make_edge_case_rows())
    )


def test_fit_uses_exactly_the_labelled_rows_despite_bitmap_false_positives(
    spark, monkeypatch
):
    monkeypatch.setattr("tallyhouse.llm.corpus.MAX_BITMAP_BITS", 128)
    rows = [
        (doc_id, generate_text(doc_id, 5 + doc_id % 17)) for doc_id in range(-150, 150)
    ]
    documents = make_documents_df(spark, rows)
    labels = make_labels_df(spark, [(i, i % 2) for i, _ in rows[::5]])
    assert (
        len(rows[::5])
        < prefilter_labelled_documents(documents, labels).count()
        < len(rows)
    )
    for label, fitted_class in enumerate(fit_quality_model(documents, labels).classes):
        class_features = [
            extract_features(text.encode())
            for doc_id, text in rows[::5]
            if doc_id % 2 == label
        ]
        assert fitted_class.mean == pytest.approx(np.mean(class_features, axis=0))


def test_filter_preserves_columns_of_any_type(spark):
    extra_columns = [
        "struct(timestamp'2025-03-09 03:30' AS at) AS meta",
        "map('k', array(1.50)) AS tags",
        "NULL AS nothing",
    ]
    documents = make_documents_df(spark, make_edge_case_rows()).selectExpr(
        "*", *extra_columns
    )
    filtered = drop_low_quality(documents, QualityModel(prior=1.0, classes=()))
    assert filtered.dtypes == documents.dtypes
    assert sorted(map(repr, filtered.collect())) == sorted(
        map(repr, documents.collect())
    )


def test_empty_input_returns_no_rows(spark):
    documents = make_documents_df(spark, [])
    assert not compute_quality_scores(
        documents, fit_quality_model(documents, make_labels_df(spark, [(1, 1)]))
    ).collect()
