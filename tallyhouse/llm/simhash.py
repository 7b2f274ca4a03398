"""Near-duplicate detection by SimHash (Charikar, 2002), with an inverted index on the fingerprints' bytes.

Fingerprints that differ in at most d of their 64 bits agree in at least 8 - d of their 8 bytes. Distinct fingerprints
are indexed by (position, byte). Within a posting list, pairs with at least that many matching bytes become candidates
and are verified by Hamming distance. Each task emits only a spanning forest of the verified pairs, and the connected
components of those edges are the near-duplicate groups.

The index has only 256 posting lists per position, so a larger corpus uses composite keys of several bytes. Lists that
are still too long, such as those of a large near-duplicate cluster, are split into tiles that go to different tasks.
Short lists are one tile each and are processed together in bundles.
"""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    signum,
    when,
    xxhash64,
)

from tallyhouse.llm.corpus import filter_kept_documents, row_key, text_bytes
from tallyhouse.llm.tasks import map_column, compute_num_partitions, ship_library
from tallyhouse.operators.graphs import connected_groups
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.union_find import union_pairs
from tallyhouse.plans.lineage import materialize, materialize_with_metrics

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42
TILE_SIZE = 4096
POSTINGS_PER_BUNDLE = 2**14
_VOTE_ROWS = 2**15


def fingerprint(data: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute the signed 64-bit SimHash of a text: the bits set in over half of its shingles' XXH64 hashes.

    Words are split on ASCII whitespace, with A-Z lowercased. A text shorter than ``shingle_words`` words forms a
    single shingle, and a text with no words returns 0.
    """
    words = data.lower().split()
    shingles = map(
        b" ".join,
        zip(*[words[offset:] for offset in range(min(shingle_words, len(words)))]),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), ">u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _VOTE_ROWS):
        bits = np.unpackbits(hashes[start : start + _VOTE_ROWS].view(np.uint8)).reshape(
            -1, 64
        )
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "big", signed=True
    )


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within Hamming distance ``max_distance``.

    Returns, for each row, ``doc_id``, ``row_key``, ``fingerprint``, ``component_id`` (the smallest id in its group)
    and a ``kept`` flag marking the row to retain. Null and blank texts have fingerprint 0 and are matched like any
    other. ``component_id`` is null only if every id in the group is null. Duplicate rows get the same result, other
    columns are ignored, and empty input returns an empty result.
    """

    def compute_fingerprints(texts: pa.Array) -> list[list[int]]:
        return [[fingerprint(data, shingle_words) for data in texts.to_pylist()]]

    texts = documents.select(row_key(), text_bytes().alias("data"))
    doc_fingerprints = materialize(
        map_column(texts, "data", compute_fingerprints, "fingerprint long")
    )
    distinct_fingerprints = doc_fingerprints.groupBy("fingerprint").agg(
        F.min("row_key").alias("first")
    )
    nodes, metrics = materialize_with_metrics(distinct_fingerprints, count=F.count("*"))
    components = connected_groups(
        link_similar_fingerprints(
            nodes.select("fingerprint"), metrics["count"], max_distance
        )
    )
    nodes = lookup(nodes, components, {"fingerprint": "node"}).withColumn(
        "group", coalesce("group", "fingerprint")
    )
    representatives = nodes.groupBy("group").agg(F.min("first").alias("keeper"))
    nodes = lookup(nodes.select("fingerprint", "group"), representatives, "group")
    return lookup(doc_fingerprints, nodes, "fingerprint").select(
        "row_key.doc_id",
        "row_key",
        "fingerprint",
        col("keeper.doc_id").alias("component_id"),
        (col("keeper") == col("row_key")).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the smallest id in each group from ``find_near_duplicate_groups``, preserving all columns."""
    return filter_kept_documents(
        documents,
        lambda: find_near_duplicate_groups(documents, shingle_words, max_distance),
    )


def link_similar_fingerprints(
    fingerprints: DataFrame, count: int, max_distance: int, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Return edges (``source``, ``target``) between the ``count`` distinct fingerprints.

    The edges produce the same connected components as the full set of pairs within ``max_distance``.
    """
    if not 0 <= max_distance < 8:
        raise ValueError(
            "max_distance must be from 0 to 7, or close fingerprints need share no byte"
        )
    ship_library(fingerprints.sparkSession)
    masks = [
        lit(mask).cast("long")
        for mask in build_posting_masks(count, max_distance, tile_size)
    ]
    postings = fingerprints.select(
        "fingerprint", explode(array(*masks)).alias("positions")
    )
    postings = postings.withColumn(
        "bytes", col("fingerprint").bitwiseAND(col("positions"))
    )
    split_counts = postings.groupBy("positions", "bytes").agg(
        ceil(F.count("*") / tile_size).alias("cuts")
    )
    num_splits = coalesce("cuts", lit(1))
    tiled = lookup(
        postings, split_counts.filter(col("cuts") > 1), ["positions", "bytes"]
    ).select(
        "*",
        pmod(xxhash64("fingerprint"), num_splits).alias("own"),
        explode(sequence(lit(0), num_splits - 1)).alias("other"),
    )
    tile_id = xxhash64(
        "positions", "bytes", least("own", "other"), greatest("own", "other")
    )
    num_bundles = compute_num_partitions(
        fingerprints.sparkSession, count * len(masks), POSTINGS_PER_BUNDLE
    )
    bundled = tiled.select(
        when(num_splits == 1, pmod(tile_id, lit(num_bundles)))
        .otherwise(tile_id)
        .alias("bundle"),
        tile_id.alias("tile"),
        signum(col("own") - col("other")).cast("byte").alias("side"),
        "fingerprint",
    )
    return bundled.groupBy("bundle").applyInArrow(
        lambda bundle: _build_spanning_forest(bundle, max_distance),
        "source long, target long",
    )


def build_posting_masks(
    count: int, max_distance: int, tile_size: int = TILE_SIZE
) -> list[int]:
    """Build the bit masks for the index keys, with enough bytes per key for an average list to fit in half a tile.

    A near-duplicate pair differs in at most ``max_distance`` bytes, so it shares k of the first k + ``max_distance``.
    """
    key_width = 1
    while key_width < 8 - max_distance and 2 * count > tile_size * 256**key_width:
        key_width += 1
    return [
        int.from_bytes(
            bytes(0xFF * (position in key_positions) for position in range(8)),
            "little",
            signed=True,
        )
        for key_positions in combinations(range(key_width + max_distance), key_width)
    ]


def _build_spanning_forest(bundle: pa.Table, max_distance: int) -> pa.Table:
    """Build a spanning forest of the near-duplicate pairs in a bundle of tiles.

    Each iteration compares every posting with its next candidate.
    """
    # Sort so that task retries produce the same forest, since output from both attempts may be used.
    bundle = bundle.sort_by(
        [(name, "ascending") for name in ("tile", "side", "fingerprint")]
    )
    fingerprints = bundle["fingerprint"].to_numpy()
    candidate_starts, candidate_counts = _get_candidate_ranges(
        bundle["tile"].to_numpy(), bundle["side"].to_numpy()
    )
    order = candidate_counts.argsort(kind="stable")
    left_fingerprints = fingerprints[order]
    candidate_starts = candidate_starts[order]
    candidate_counts = candidate_counts[order]
    roots = np.arange(len(fingerprints))
    for step in range(candidate_counts[-1]):
        active = slice(candidate_counts.searchsorted(step, side="right"), None)
        candidates = candidate_starts[active] + step
        left = left_fingerprints[active]
        right = fingerprints[candidates]
        shared_bytes = np.bitwise_count(
            (left.view(np.uint8) == right.view(np.uint8)).view(np.uint64)
        )
        prefiltered = np.flatnonzero(shared_bytes >= 8 - max_distance)
        matches = prefiltered[
            np.bitwise_count((left[prefiltered] ^ right[prefiltered]).view(np.uint64))
            <= max_distance
        ]
        roots = union_pairs(roots, order[active][matches], candidates[matches])
    is_non_root = roots != np.arange(len(fingerprints))
    return pa.table(
        {
            "source": fingerprints[is_non_root],
            "target": fingerprints[roots[is_non_root]],
        }
    )


def _get_candidate_ranges(
    tiles: np.ndarray, sides: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and count of each posting's candidates. Postings must be sorted by tile and side.

    A tile pairs either its side 0 postings with one another, or its side -1 postings with its side 1 postings.
    """
    run_ids = np.append(
        0, ((tiles[1:] != tiles[:-1]) | (sides[1:] != sides[:-1])).cumsum()
    )
    starts = np.where(
        sides == 0,
        np.arange(len(tiles)) + 1,
        run_ids.searchsorted(run_ids, side="right"),
    )
    return starts, tiles.searchsorted(tiles, side="right") - starts
