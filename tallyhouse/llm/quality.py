"""A quality classifier using regularised discriminant analysis (Friedman, 1989) on a few features per document.

Each class is a Gaussian with its own covariance, so prose can form a tight cluster within the broader distribution of
low-quality text. Fitting needs only sums and cross products, so it uses every labelled row. Text is never shuffled.
"""

from __future__ import annotations

import operator
import string
from collections import Counter
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_prepend, col, posexplode

from tallyhouse.llm.corpus import (
    document_id,
    prefilter_labelled_documents,
    row_key,
    text_bytes,
    with_labels,
)
from tallyhouse.llm.fitting import sigmoid
from tallyhouse.llm.tasks import map_batches, map_column
from tallyhouse.llm.words import byte_lookup_table

POOLING = 0.3
SHRINKAGE = 0.02
MIN_SCORE = 0.5

_SENTENCE_PUNCTUATION = b".,;:'\"-()?"
_BYTE_CLASSES = {
    "capitals": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "sentence_marks": _SENTENCE_PUNCTUATION,
    "symbols": string.punctuation.encode().translate(None, _SENTENCE_PUNCTUATION),
    "line_breaks": b"\n",
}
_BYTE_CLASS_MASKS = np.array(
    [byte_lookup_table(members) for members in _BYTE_CLASSES.values()], np.int64
)
SIZE_FEATURES = ("words", "word_length")
RATIO_FEATURES = (
    *_BYTE_CLASSES,
    "repeated_words",
    "commonest_word",
    "doubled_words",
    "one_byte_words",
    "repeated_lines",
)
FEATURE_NAMES = (*SIZE_FEATURES, *RATIO_FEATURES)


def extract_features(data: bytes) -> np.ndarray:
    """Return a text's features in ``FEATURE_NAMES`` order.

    Sizes are log-transformed and ratios are square-root-transformed to bring them closer to a normal distribution.
    """
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip()]
    word_counts = Counter(words)
    n_words = max(len(words), 1)
    word_feature_counts = [
        len(words) - len(word_counts),
        max(word_counts.values(), default=1) - 1,
        sum(map(operator.eq, words, words[1:])),
        list(map(len, words)).count(1),
    ]
    ratios = [
        *_BYTE_CLASS_MASKS
        @ np.bincount(np.frombuffer(data, np.uint8), minlength=256)
        / max(len(data), 1),
        *(count / n_words for count in word_feature_counts),
        (len(lines) - len(set(lines))) / max(len(lines), 1),
    ]
    return np.append(np.log1p([len(words), len(data) / n_words]), np.sqrt(ratios))


@dataclass(frozen=True)
class Gaussian:
    """A per-class Gaussian. Stores its covariance's inverse Cholesky factor, so a distance is one matrix product."""

    mean: np.ndarray
    inverse_factor: np.ndarray

    def log_density(self, features: np.ndarray) -> np.ndarray:
        """Return the log density of each row, up to an additive constant shared by all classes."""
        squared_mahalanobis = np.square(
            (features - self.mean) @ self.inverse_factor.T
        ).sum(axis=1)
        return np.log(self.inverse_factor.diagonal()).sum() - squared_mahalanobis / 2


@dataclass(frozen=True)
class QualityModel:
    """The prior log odds of label 1, plus the Gaussians for labels 0 and 1 if both appear in the training data."""

    prior: float
    classes: tuple[Gaussian, ...]

    @classmethod
    def of_moments(
        cls, moments: Mapping[int, np.ndarray], pooling: float, shrinkage: float
    ) -> QualityModel:
        """Build a model from each label's sum of outer products of (1, features).

        Each covariance is blended with the pooled covariance by ``pooling``, then shrunk by ``shrinkage`` towards the
        diagonal matrix of overall variances, which keeps it invertible even for a class with a single row.
        """
        class_counts = [moments[label][0, 0] for label in (0, 1)]
        prior = float(np.log((class_counts[1] + 1) / (class_counts[0] + 1)))
        if not all(class_counts):
            return cls(prior, ())
        means, covariances = zip(
            *[_mean_and_covariance(moments[label]) for label in (0, 1)]
        )
        pooled_cov = np.average(covariances, axis=0, weights=class_counts)
        diagonal_cov = np.diag(
            np.maximum(
                _mean_and_covariance(moments[0] + moments[1])[1].diagonal(), 1e-4
            )
        )
        regularised_covs = [
            (1 - shrinkage) * (cov + pooling * (pooled_cov - cov))
            + shrinkage * diagonal_cov
            for cov in covariances
        ]
        return cls(
            prior,
            tuple(
                map(
                    Gaussian, means, np.linalg.inv(np.linalg.cholesky(regularised_covs))
                )
            ),
        )

    def score(self, features: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each row of features."""
        log_density_0, log_density_1 = [
            gaussian.log_density(features) for gaussian in self.classes
        ] or np.zeros((2, len(features)))
        return sigmoid(self.prior + log_density_1 - log_density_0)


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    pooling: float = POOLING,
    shrinkage: float = SHRINKAGE,
) -> QualityModel:
    """Fit a model on all documents labelled 0 or 1 in ``labels`` (``doc_id``, ``label``).

    If either class is missing, the model always predicts the smoothed proportion of label 1 (0.5 with no labels).
    """
    texts = prefilter_labelled_documents(documents, labels).select(
        row_key(), text_bytes().alias("data")
    )
    features_df = map_column(
        texts,
        "data",
        lambda data: [list(_build_feature_matrix(data))],
        "statistics array<double>",
    )
    training_df = with_labels(features_df, labels).select(
        "label", array_prepend("statistics", 1.0).alias("point")
    )
    width = len(FEATURE_NAMES) + 1
    product_sums = [
        F.sum(col("factor") * col("point")[column]) for column in range(width)
    ]
    moments_df = (
        training_df.select("*", posexplode("point").alias("row", "factor"))
        .groupBy("label", "row")
        .agg(*product_sums)
    )
    moments = np.zeros((2, width, width))
    for label, row, *values in moments_df.collect():
        moments[label, row] = values
    return QualityModel.of_moments(dict(enumerate(moments)), pooling, shrinkage)


def compute_quality_scores(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Return each row's ``doc_id`` and a quality ``score`` between 0 and 1.

    Null text is scored as empty text, whose features are all 0. Null ids, duplicate ids and duplicate rows are
    preserved, other columns are ignored, and empty input produces an empty result.
    """
    texts = documents.select(document_id(), text_bytes().alias("data"))
    return map_column(
        texts,
        "data",
        lambda data: [model.score(_build_feature_matrix(data))],
        "score double",
    )


def drop_low_quality(
    documents: DataFrame, model: QualityModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Keep rows scoring at least ``min_score`` in ``compute_quality_scores``, preserving all columns and duplicates."""

    def filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            scores = model.score(
                _build_feature_matrix(batch["text"].cast(pa.binary()).fill_null(b""))
            )
            yield batch.filter(scores >= min_score).columns

    return map_batches(documents, filter_batches, documents.schema)


def _build_feature_matrix(texts: pa.Array) -> np.ndarray:
    return np.array([extract_features(data.as_py()) for data in texts]).reshape(
        len(texts), len(FEATURE_NAMES)
    )


def _mean_and_covariance(moments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    mean = moments[0, 1:] / moments[0, 0]
    return mean, moments[1:, 1:] / moments[0, 0] - np.outer(mean, mean)
