"""A linear-chain conditional random field (Lafferty et al., 2001) that tags words as inside or outside a span.

There are two tags, and every sequence is implicitly padded with the outside tag at both ends. A tag sequence's score
is the sum of the feature weights of its inside words plus one transition weight per adjacent inside pair. Other
transition weights would only shift the bias. The sequences in a batch are concatenated into one chain, with zero
transition weight at sequence boundaries.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import repeat
from operator import itemgetter

import numpy as np

from tallyhouse.llm.fitting import minimise

REG_PARAM = 0.1
# Word features: the full word, its prefixes of four to seven characters, and its four-character suffix.
FEATURE_TEMPLATES = [
    itemgetter(span)
    for span in (slice(None), slice(4), slice(5), slice(6), slice(7), slice(-4, None))
]
_MAX_SCORE = 30.0
_NON_WORD_PATTERN = re.compile(r"\W")


def build_feature_ids(
    vocabulary: Sequence[bytes],
) -> tuple[np.ndarray, list[dict[str, int]]]:
    """Return a (template, word) matrix of feature ids and a feature-to-id mapping for each template."""
    words, ids, id_maps, offset = _normalise_words(vocabulary), [], [], 0
    for template in FEATURE_TEMPLATES:
        id_map: dict[str, int] = {}
        ids.append(
            np.array(
                [
                    id_map.setdefault(feat, offset + len(id_map))
                    for feat in map(template, words)
                ],
                np.int64,
            )
        )
        id_maps.append(id_map)
        offset += len(id_map)
    return np.array(ids), id_maps


def forward_backward(
    scores: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray, float]:
    """Return each word's marginals P(inside) and P(inside, previous inside), and the log partition function.

    ``transitions`` holds the weight between each word and the previous one. Messages are inside-to-outside odds.
    """
    emission, coupling = (
        np.exp(np.clip(values, -_MAX_SCORE, _MAX_SCORE))
        for values in (scores, transitions)
    )
    ones = np.ones(len(scores))
    forward = _solve_odds_recurrence(ones, emission, emission * coupling)
    backward = _solve_odds_recurrence(
        ones, emission[::-1], (emission * np.roll(coupling, -1))[::-1]
    )[::-1]
    prev_forward = np.append(0, forward)[:-1]
    pair_odds = coupling * prev_forward * backward
    normaliser = 1 + prev_forward + backward + pair_odds
    return (
        (backward + pair_odds) / normaliser,
        pair_odds / normaliser,
        float(np.log1p(forward).sum()),
    )


@dataclass(frozen=True)
class CrfTagger:
    """CRF model with per-template feature weights, an inside-tag bias and an inside-to-inside transition weight."""

    weights: list[dict[str, float]]
    bias: float
    transition: float

    @classmethod
    def fit(
        cls,
        vocabulary: Sequence[bytes],
        word_ids: np.ndarray,
        seq_ids: np.ndarray,
        tags: np.ndarray,
        penalty=REG_PARAM,
    ) -> CrfTagger:
        """Fit by maximising the L2-regularised likelihood of ``tags``. ``seq_ids`` holds each word's sequence id."""
        unique_ids, word_ids = np.unique(word_ids, return_inverse=True)
        features, id_maps = build_feature_ids(
            [vocabulary[word_id] for word_id in unique_ids]
        )
        has_previous, tags = _has_previous_token(seq_ids), tags.astype(np.float64)
        num_inside_pairs = (tags * np.roll(tags, 1)) @ has_previous

        def loss_and_gradient(weights: np.ndarray) -> tuple[float, np.ndarray]:
            bias, transition = weights[-2:]
            scores = np.clip(
                weights[features].sum(axis=0) + bias, -_MAX_SCORE, _MAX_SCORE
            )[word_ids]
            inside_probs, pair_probs, log_normaliser = forward_backward(
                scores, transition * has_previous
            )
            residuals = np.bincount(word_ids, inside_probs - tags, len(unique_ids))
            feature_grad = np.bincount(
                features.ravel(),
                np.tile(residuals, len(FEATURE_TEMPLATES)),
                len(weights) - 2,
            )
            loss = (
                log_normaliser
                - scores @ tags
                - min(transition, _MAX_SCORE) * num_inside_pairs
            )
            gradient = np.append(
                feature_grad,
                [residuals.sum(), pair_probs @ has_previous - num_inside_pairs],
            )
            return (
                loss + penalty * (weights @ weights) / 2,
                gradient + penalty * weights,
            )

        initial_weights = np.zeros(sum(map(len, id_maps)) + 2)
        initial_weights[-2] = np.log((tags.sum() + 1) / (len(tags) - tags.sum() + 1))
        fitted = minimise(loss_and_gradient, initial_weights).tolist()
        return cls(
            [
                {feat: fitted[feat_id] for feat, feat_id in id_map.items()}
                for id_map in id_maps
            ],
            *fitted[-2:],
        )

    def marginals(
        self, vocabulary: Sequence[bytes], word_ids: np.ndarray, seq_ids: np.ndarray
    ) -> np.ndarray:
        """Return the marginal probability that each word is inside a span."""
        words = _normalise_words(vocabulary)
        scores = np.full(len(vocabulary), self.bias)
        for template, weights in zip(FEATURE_TEMPLATES, self.weights):
            scores += np.fromiter(
                map(weights.get, map(template, words), repeat(0.0)),
                np.float64,
                len(scores),
            )
        return forward_backward(
            scores[word_ids], self.transition * _has_previous_token(seq_ids)
        )[0]


def _normalise_words(vocabulary: Sequence[bytes]) -> list[str]:
    words = [word.decode(errors="ignore").lower() for word in vocabulary]
    return [
        word if word.isalnum() else _NON_WORD_PATTERN.sub("", word) for word in words
    ]


def _has_previous_token(seq_ids: np.ndarray) -> np.ndarray:
    return (np.diff(seq_ids, prepend=-1) == 0).astype(np.float64)


def _solve_odds_recurrence(b: np.ndarray, c: np.ndarray, d: np.ndarray) -> np.ndarray:
    """Solve the recurrence x[t] = (c[t] + d[t] x[t-1]) / (1 + b[t] x[t-1]) with an initial value of 0.

    Two steps compose into one of the same form, so the chain is halved recursively to avoid a per-word loop.
    """
    if len(c) < 2:
        return c
    b1 = b[:-1:2]
    c1 = c[:-1:2]
    d1 = d[:-1:2]
    b2 = b[1::2]
    c2 = c[1::2]
    d2 = d[1::2]
    scale = 1 / (1 + b2 * c1)
    odds = np.zeros(len(c) + 1)
    odds[2::2] = _solve_odds_recurrence(
        (b1 + b2 * d1) * scale, (c2 + d2 * c1) * scale, (c2 * b1 + d2 * d1) * scale
    )
    odds[1::2] = (c[::2] + d[::2] * odds[:-1:2]) / (1 + b[::2] * odds[:-1:2])
    return odds[1:]
