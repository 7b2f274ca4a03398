"""Vectorized union-find for computing connected components within a single task."""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def union_pairs(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Union the sets of the given pairs and return each element's root, the smallest member of its set."""
    while (is_disjoint := roots[src] != roots[dst]).any():
        src = roots[src[is_disjoint]]
        dst = roots[dst[is_disjoint]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def contract_links(
    max_links: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """For each chunk of up to ``max_links`` edges, map every node to the smallest node in its component."""
    buffer = None
    for batch in batches:
        buffer = pa.Table.from_batches(
            [*(buffer.to_batches() if buffer else ()), batch]
        )
        while buffer.num_rows >= max_links:
            yield _to_star_edges(buffer[:max_links])
            buffer = buffer[max_links:]
    if buffer:
        yield _to_star_edges(buffer)


def _to_star_edges(edges: pa.Table) -> pa.RecordBatch:
    nodes, indices = np.unique(
        np.concatenate([column.to_numpy() for column in edges.columns]),
        return_inverse=True,
    )
    return pa.record_batch(
        [nodes, nodes[union_pairs(np.arange(len(nodes)), *indices.reshape(2, -1))]],
        schema=edges.schema,
    )
