"""Maximum inner product search over randomly rotated one-bit codes (RaBitQ; Gao and Long, 2024).

Each vector is encoded as the sign bits of its rotated residual from the centroid, plus three scalars. These give an
unbiased inner product estimate with a known error bound. Only vectors whose upper bound could reach a query's top k
are reranked by exact score. Queries and vectors are cogrouped into tiles of bounded size by hashing their ids, so
duplicate embeddings cause no skew, and each tile emits only its top k per query.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    xxhash64,
)

from tallyhouse.llm.tasks import map_column
from tallyhouse.plans.lineage import materialize, materialize_with_metrics

NEIGHBOURS = 20
MIN_CODE_BITS = 256
# Width of the error bound in standard deviations; about 1 in 700 estimates is too low by more than this.
CONFIDENCE = 3.0
TILE_ROWS = 16_384
_QUERIES_PER_SCAN = 64
_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


@dataclass(frozen=True)
class Quantiser:
    """A one-bit quantiser defined by the vectors' centroid and a seeded rotation into ``bits`` dimensions."""

    centre: np.ndarray
    bits: int
    seed: int

    def directions(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's normalised, rotated residual and its distance from the centroid."""
        residuals = vectors - self.centre
        distances = np.linalg.norm(residuals, axis=1)
        rotation = _build_rotation_matrix(len(self.centre), self.bits, self.seed)
        return (
            residuals / np.where(distances > 0, distances, 1)[:, None] @ rotation,
            distances,
        )

    def encode(self, embeddings: pa.ListArray) -> list:
        """Return each vector's packed ``code`` and the ``scale``, ``shift`` and ``error`` terms of its estimates."""
        vectors = _to_matrix(embeddings, len(self.centre))
        directions, distances = self.directions(vectors)
        alignment = np.where(
            distances > 0, np.abs(directions).sum(axis=1) / np.sqrt(self.bits), 1
        )
        return [
            list(map(bytes, np.packbits(directions > 0, axis=1))),
            distances / alignment / np.sqrt(self.bits),
            (vectors - self.centre) @ self.centre,
            distances
            / alignment
            * np.sqrt(np.maximum(1 - alignment**2, 0) / (self.bits - 1)),
        ]


@dataclass(frozen=True)
class VectorIndex:
    """An index of ``size`` vectors, stored in ``rows`` along with their codes."""

    rows: DataFrame
    size: int
    quantiser: Quantiser


def filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Return the ``vec_id`` and ``embedding`` of valid rows, deduplicated by id; other columns are ignored.

    Drops rows with a null id and vectors that are null, empty, all zero or contain a null or non-finite component.
    For duplicate ids, the lexicographically smallest vector is kept.
    """
    is_finite = forall("embedding", lambda value: F.abs(value) < float("inf"))
    valid_df = vectors.filter(
        col("vec_id").isNotNull()
        & is_finite
        & exists("embedding", lambda value: value != 0)
    )
    return valid_df.groupBy(col("vec_id").cast("long").alias("vec_id")).agg(
        F.min("embedding").alias("embedding")
    )


def build_index(
    vectors: DataFrame, min_bits: int = MIN_CODE_BITS, seed: int = 0
) -> VectorIndex:
    """Encode the output of ``filter_valid_vectors`` with at least one bit per dimension, zero-padding short vectors."""
    valid_df, metrics = materialize_with_metrics(
        filter_valid_vectors(vectors), size=count("*")
    )
    dimension_sums = (
        valid_df.select(posexplode("embedding"))
        .groupBy("pos")
        .agg(F.sum(col("col").cast("double")))
    )
    centroid = np.array(
        [total / metrics["size"] for _, total in sorted(dimension_sums.collect())]
    )
    quantiser = Quantiser(centroid, -(-max(len(centroid), min_bits) // 64) * 64, seed)
    schema = "code binary, scale double, shift double, error double"
    encoded_df = materialize(
        map_column(valid_df, "embedding", quantiser.encode, schema, keep=True)
    )
    return VectorIndex(encoded_df, metrics["size"], quantiser)


def search(
    index: VectorIndex,
    queries: DataFrame,
    k: int = NEIGHBOURS,
    confidence: float = CONFIDENCE,
    tile: int = TILE_ROWS,
) -> DataFrame:
    """Find ``k`` approximate nearest neighbours per query, or all indexed vectors if there are fewer.

    Queries are first passed through ``filter_valid_vectors``. Returns ``query_id``, ``rank`` (1-based), ``vec_id`` and
    ``score``, the exact inner product in double precision. Ties are broken by the smaller id, and a query never matches
    its own id. The result is empty if there are no queries or no vectors.
    """
    queries, metrics = materialize_with_metrics(
        filter_valid_vectors(queries), size=count("*")
    )
    block_counts = {
        "query_block": max(1, -(-metrics["size"] // tile)),
        "index_block": max(1, -(-index.size // tile)),
    }

    def group_by_tile(df: DataFrame, block_col: str, other_block_col: str):
        block = pmod(xxhash64("vec_id"), lit(block_counts[block_col])).cast("int")
        other_blocks = explode(sequence(lit(0), lit(block_counts[other_block_col] - 1)))
        return df.select(
            "*", block.alias(block_col), other_blocks.alias(other_block_col)
        ).groupBy(*block_counts)

    tiles = group_by_tile(queries, "query_block", "index_block").cogroup(
        group_by_tile(index.rows, "index_block", "query_block")
    )
    search_tile = partial(_search_tile, index.quantiser, k, confidence)
    candidates = tiles.applyInArrow(
        search_tile, "query_id long, vec_id long, score double"
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


class InnerProductEstimator:
    """Estimates inner products with a block of indexed rows, using only their codes and scalars."""

    def __init__(self, quantiser: Quantiser, block: pa.Table) -> None:
        packed_codes = np.frombuffer(
            b"".join(block["code"].to_pylist()), np.uint8
        ).reshape(block.num_rows, -1)
        self._signs = np.unpackbits(packed_codes, axis=1).T * np.float32(
            2
        ) - np.float32(1)
        self._scale, self._shift, self._error = (
            block[name].to_numpy() for name in ("scale", "shift", "error")
        )
        self._quantiser = quantiser

    def __call__(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the estimated inner product and its standard error for each (query, row) pair."""
        directions, distances = self._quantiser.directions(queries)
        residual_products = (
            (directions.astype(np.float32) @ self._signs)
            * self._scale
            * distances[:, None]
        )
        return (
            residual_products
            + self._shift
            + (queries @ self._quantiser.centre)[:, None],
            distances[:, None] * self._error,
        )


def _search_tile(
    quantiser: Quantiser, k: int, confidence: float, queries: pa.Table, block: pa.Table
) -> pa.Table:
    if not queries.num_rows or not block.num_rows:
        return _RESULT_SCHEMA.empty_table()
    estimator = InnerProductEstimator(quantiser, block)
    vec_ids = block["vec_id"].to_numpy()
    components = _to_matrix(
        block["embedding"].combine_chunks(), len(quantiser.centre)
    ).T.copy()
    # Shortlist k + 1 vectors, since one of them may be the query itself.
    shortlist_size = min(k + 1, len(vec_ids))
    result_batches = []
    for batch in queries.to_batches(_QUERIES_PER_SCAN):
        query_ids = batch["vec_id"].to_numpy()
        query_vectors = _to_matrix(batch["embedding"], len(quantiser.centre))
        estimates, std_errors = estimator(query_vectors)
        row_idx = np.arange(len(query_vectors))[:, None]
        shortlist_idx = estimates.argpartition(-shortlist_size, axis=1)[
            :, -shortlist_size:
        ]
        thresholds = _inner_products(
            query_vectors, row_idx, components, shortlist_idx
        ).min(axis=1)
        is_candidate = estimates + confidence * std_errors >= thresholds[:, None]
        is_candidate |= estimates >= estimates[row_idx, shortlist_idx].min(
            axis=1, keepdims=True
        )
        query_idx, vector_idx = np.nonzero(
            is_candidate & (query_ids[:, None] != vec_ids)
        )
        scores = _inner_products(query_vectors, query_idx, components, vector_idx)
        hits = np.flatnonzero(scores >= thresholds[query_idx])
        hits = hits[
            np.lexsort((vec_ids[vector_idx[hits]], -scores[hits], query_idx[hits]))
        ]
        top_k = hits[
            np.arange(len(hits)) - query_idx[hits].searchsorted(query_idx[hits]) < k
        ]
        result_batches.append(
            pa.record_batch(
                [
                    query_ids[query_idx[top_k]],
                    vec_ids[vector_idx[top_k]],
                    scores[top_k],
                ],
                schema=_RESULT_SCHEMA,
            )
        )
    return pa.Table.from_batches(result_batches)


def _inner_products(
    query_vectors: np.ndarray,
    query_idx: np.ndarray,
    components: np.ndarray,
    vector_idx: np.ndarray,
) -> np.ndarray:
    """Compute inner products one dimension at a time, so equal vectors score identically regardless of position."""
    return sum(
        query_dim[query_idx] * vector_dim[vector_idx]
        for query_dim, vector_dim in zip(query_vectors.T, components)
    )


def _to_matrix(embeddings: pa.ListArray, width: int) -> np.ndarray:
    lengths = pc.list_value_length(embeddings).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=width)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = (
        embeddings.flatten().to_numpy()
    )
    return matrix[:, :width]


@lru_cache(maxsize=1)
def _build_rotation_matrix(dimensions: int, bits: int, seed: int) -> np.ndarray:
    """Return a random matrix with orthonormal rows, which preserves inner products."""
    q, r = np.linalg.qr(np.random.default_rng(seed).standard_normal((bits, dimensions)))
    return (q * np.sign(r.diagonal())).T
