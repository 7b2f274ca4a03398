"""Toxic span detection with a conditional random field (CRF), and document scoring from its marginals.

The tagger is trained on token labels, which come from annotated spans where available. Documents with only a toxic
document-level label are weakly labelled: a token is toxic if one of its features is a cue, meaning a feature with a
high, statistically significant lift in toxic documents. A document's score is a logistic function of its top three
marginals. Training uses a bounded sample of the labelled documents; scoring covers every token of every document.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    count_if,
    length,
    lit,
    struct,
)

from tallyhouse.llm.corpus import document_id, row_key, text_bytes, with_labels
from tallyhouse.llm.crf import CrfTagger, build_feature_ids
from tallyhouse.llm.fitting import fit_logistic, sigmoid
from tallyhouse.llm.tasks import map_column
from tallyhouse.llm.words import WHITESPACE, Words, byte_lookup_table, split_words
from tallyhouse.operators.joins import union_all
from tallyhouse.plans.lineage import materialize_with_metrics, scratch_scope

# Training sample limits, applied separately to each of the two classes.
SAMPLE_DOCUMENTS = 4_000
SAMPLE_BYTES = 5 * 2**20
MIN_CUE_LIFT = 8.0
# The tagger trains on every passage that contains a cue, plus roughly PLAIN_PASSAGES of the rest.
PASSAGE_TOKENS = 8
PLAIN_PASSAGES = 25_000
TOP_MARGINALS = 3
SCORE_PENALTY = 0.05
SPAN_THRESHOLD = 0.5

_SEPARATORS = WHITESPACE | byte_lookup_table(string.punctuation.encode())


@dataclass(frozen=True)
class ToxicityModel:
    """A CRF tagger with the logistic intercept and weights that map a document's top marginals to its score."""

    tagger: CrfTagger
    calibration: np.ndarray

    @classmethod
    def fit(
        cls, texts: pa.Array, is_toxic: np.ndarray, prior_shift: float, spans: pa.Array
    ) -> ToxicityModel:
        """Train on a binary array of texts. ``prior_shift`` corrects the log odds for class sampling bias."""
        words = _tokenize(texts)
        has_cue = _has_cue(words, is_toxic)
        tags = (
            _apply_span_labels(has_cue, words, spans) & is_toxic[words.text_numbers()]
        )
        passage_ids = (
            np.arange(len(words.indices)) // PASSAGE_TOKENS + words.text_numbers()
        )
        stride = max(1, len(passage_ids) // (PASSAGE_TOKENS * PLAIN_PASSAGES))
        train_mask = np.isin(passage_ids, passage_ids[has_cue | tags]) | (
            passage_ids % stride == 0
        )
        tagger = CrfTagger.fit(
            words.vocabulary,
            words.indices[train_mask],
            passage_ids[train_mask],
            tags[train_mask],
        )
        top_k = _top_marginals(
            tagger.marginals(words.vocabulary, words.indices, words.text_numbers()),
            words.lengths,
        )
        calibration = fit_logistic(top_k, is_toxic.astype(np.float64), SCORE_PENALTY)
        calibration[0] += prior_shift if is_toxic.any() else -np.inf
        return cls(tagger, calibration)

    def apply(self, texts: pa.Array) -> list:
        """Return the scores and toxic spans for a binary array of texts."""
        words = _tokenize(texts)
        text_indices = words.text_numbers()
        marginals = self.tagger.marginals(words.vocabulary, words.indices, text_indices)
        spans = [[] for _ in words.lengths]
        prev_token = None
        for token in np.flatnonzero(marginals > SPAN_THRESHOLD).tolist():
            text_spans = spans[text_indices[token]]
            start = words.starts[token]
            probability = marginals[token]
            if text_spans and token - 1 == prev_token:
                start, _, prev_probability = text_spans.pop()
                probability = max(probability, prev_probability)
            text_spans.append((start, words.ends[token], probability))
            prev_token = token
        return [
            sigmoid(
                self.calibration[0]
                + _top_marginals(marginals, words.lengths) @ self.calibration[1:]
            ),
            spans,
        ]


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    spans: DataFrame | None = None,
    max_documents: int = SAMPLE_DOCUMENTS,
    max_bytes: int = SAMPLE_BYTES,
) -> ToxicityModel:
    """Train a toxicity model on a hash-based sample of deduplicated, untruncated texts.

    ``labels`` (``doc_id``, ``label``) assigns class 0 or 1. At most ``max_documents`` texts and ``max_bytes`` are
    sampled per class. If the sample has no toxic text, the model scores every document 0.
    ``spans`` (``doc_id``, ``start``, ``end``, in UTF-8 bytes) optionally annotates some of the toxic texts.
    """
    sizes = with_labels(
        documents.select(row_key(), length(text_bytes()).alias("size")), labels
    )
    by_hash = sizes.filter(col("size") <= max_bytes).groupBy("row_key.text_hash")
    texts = documents.select(
        document_id(),
        row_key()["text_hash"].alias("text_hash"),
        text_bytes().alias("data"),
    )
    with scratch_scope(documents.sparkSession):
        candidates, counts = materialize_with_metrics(
            by_hash.agg(F.max("label").alias("label"), F.max("size").alias("size")),
            clean=count_if(col("label") == 0),
            toxic=count_if(col("label") == 1),
        )
        by_label = [candidates.filter(col("label") == label) for label in (0, 1)]
        sampled_keys = union_all(
            df.orderBy("text_hash").limit(max_documents) for df in by_label
        )
        cumulative_bytes = F.sum("size").over(
            Window.partitionBy("label").orderBy("text_hash")
        )
        sampled_keys = sampled_keys.withColumn("filled", cumulative_bytes).filter(
            col("filled") <= max_bytes
        )
        sampled_texts = texts.join(
            broadcast(sampled_keys.select("text_hash", "label")), "text_hash"
        )
        sample = _deduplicate_texts(sampled_texts, spans).toArrow().sort_by("text_hash")
    is_toxic = sample["label"].to_numpy() == 1
    prior_shift = np.log(
        (counts["toxic"] + 1)
        / (is_toxic.sum() + 1)
        * ((~is_toxic).sum() + 1)
        / (counts["clean"] + 1)
    )
    return ToxicityModel.fit(
        sample["data"].combine_chunks(),
        is_toxic,
        prior_shift,
        sample["spans"].combine_chunks(),
    )


def toxicity_scores(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's ``doc_id``, ``score`` from 0 to 1 and toxic ``spans`` (UTF-8 byte offsets, end exclusive).

    Null or blank texts get no spans and the baseline score of a text with no toxic tokens. Null ids, duplicate ids
    and duplicate rows are preserved, other columns are ignored, and empty input returns an empty result.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)
    schema = (
        "score double, spans array<struct<start: long, end: long, probability: double>>"
    )
    texts = documents.select(document_id(), text_bytes().alias("data"))
    return map_column(
        texts, "data", lambda batch: broadcast_model.value.apply(batch), schema
    )


def _deduplicate_texts(texts: DataFrame, spans: DataFrame | None) -> DataFrame:
    """Deduplicate texts by hash, collecting ``spans`` across all duplicates (null if there are none)."""
    deduplicated = texts.dropDuplicates(["text_hash"])
    if spans is None:
        return deduplicated.withColumn(
            "spans", lit(None).cast("array<struct<start: long, end: long>>")
        )
    valid = spans.filter(col("start") < col("end")).select(
        document_id(), struct("start", "end").alias("span")
    )
    spans_by_hash = (
        texts.join(valid, "doc_id")
        .groupBy("text_hash")
        .agg(collect_set("span").alias("spans"))
    )
    return deduplicated.join(spans_by_hash, "text_hash", "left")


def _apply_span_labels(
    weak_labels: np.ndarray, words: Words, spans: pa.Array
) -> np.ndarray:
    """Label tokens by span overlap in annotated texts, falling back to ``weak_labels`` in all other texts."""
    tags = weak_labels.copy()
    offsets = np.append(0, words.lengths.cumsum())
    for text_slice, text_spans in zip(
        map(slice, offsets, offsets[1:]), spans.to_pylist()
    ):
        if text_spans:
            tags[text_slice] = False
        for span in text_spans or ():
            first_token = words.ends[text_slice].searchsorted(
                span["start"], side="right"
            )
            tags[text_slice][
                first_token : words.starts[text_slice].searchsorted(span["end"])
            ] = True
    return tags


def _tokenize(texts: pa.Array) -> Words:
    return split_words(texts, lower=True, separators=_SEPARATORS)


def _top_marginals(marginals: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the ``TOP_MARGINALS`` largest marginals of each text in descending order, zero-padded."""
    top_k = np.zeros((len(lengths), TOP_MARGINALS))
    for row, text_marginals in zip(top_k, np.split(marginals, lengths.cumsum())):
        row[: len(text_marginals)] = np.sort(text_marginals)[::-1][:TOP_MARGINALS]
    return top_k


def _has_cue(words: Words, is_toxic: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the tokens that have at least one cue feature.

    A cue's log-likelihood ratio must reach the log of the feature count, which rarely happens by chance.
    A toxic text must contain a toxic token, so the threshold is halved for its highest-scoring candidate.
    """
    features = build_feature_ids(words.vocabulary)[0]
    text_indices = words.text_numbers()
    in_toxic_text = is_toxic[text_indices]
    observed = np.array(
        [
            _count_feature_contexts(words, features, mask)
            for mask in (~in_toxic_text, in_toxic_text)
        ]
    )
    toxic_prior = (in_toxic_text.sum() + 1) / (len(in_toxic_text) + 2)
    priors = np.array([[1 - toxic_prior], [toxic_prior]])
    expected = np.maximum(observed.sum(axis=0), 1) * priors
    log_likelihood_ratio = (observed * np.log(np.maximum(observed, 1) / expected)).sum(
        axis=0
    )
    lift = (observed[1] / priors[1]) / ((observed[0] + 0.5) / priors[0])
    cue_scores = np.where(lift >= MIN_CUE_LIFT, log_likelihood_ratio, 0)[features].max(
        axis=0
    )[words.indices]
    max_scores = np.zeros(len(is_toxic))
    threshold = np.log(len(log_likelihood_ratio))
    np.maximum.at(max_scores, text_indices, cue_scores)
    is_top_candidate = in_toxic_text & (cue_scores == max_scores[text_indices])
    return cue_scores >= np.where(is_top_candidate, threshold / 2, threshold)


def _count_feature_contexts(
    words: Words, features: np.ndarray, mask: np.ndarray
) -> np.ndarray:
    """Count each feature's distinct contexts in the selected tokens, capped at two per text to discount repetition."""
    context_ids = np.roll(words.indices, 1).astype(np.int64) * len(
        words.vocabulary
    ) + np.roll(words.indices, -1)
    n_features = features.max(initial=0) + 1
    word_ids = words.indices[mask]

    def count_distinct(values: np.ndarray) -> np.ndarray:
        pairs = [
            np.unique_counts(feature_ids[word_ids] << 32 | values)[0]
            for feature_ids in features
        ]
        return np.bincount(np.concatenate(pairs) >> 32, minlength=n_features)

    return np.minimum(
        2 * count_distinct(words.text_numbers()[mask]),
        count_distinct(context_ids[mask] % (2**31 - 1)),
    )
