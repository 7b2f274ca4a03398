"""Test SimHash near-duplicate grouping against a brute-force pairwise comparison."""

from __future__ import annotations

import random
import re
from itertools import combinations

import pytest
import xxhash

from tallyhouse.llm.simhash import (
    link_similar_fingerprints,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.llm.corpora import bag, make_documents_df, make_edge_case_rows, min_id


def signed(value):
    return value - (value >> 63 << 64)


def reference_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return signed(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
        )
    )


def find_near_duplicate_pairs(fingerprints, distance):
    return [
        pair
        for pair in combinations(fingerprints, 2)
        if ((pair[0] ^ pair[1]) % 2**64).bit_count() <= distance
    ]


def connected_components(nodes, edges):
    groups = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        groups.update(
            dict.fromkeys(groups[src] | groups[dst], groups[src] | groups[dst])
        )
    return groups


def expected_groups(rows):
    hashes = [(doc_id, reference_simhash(text)) for doc_id, text in rows]
    distinct_hashes = {value for _, value in hashes}
    groups = connected_components(
        distinct_hashes, find_near_duplicate_pairs(distinct_hashes, 4)
    )
    return [
        (doc_id, simhash, min_id(i for i, h in hashes if h in groups[simhash]))
        for doc_id, simhash in hashes
    ]


def test_groups_match_reference_on_edge_cases(spark):
    groups_df = find_near_duplicate_groups(
        make_documents_df(spark, make_edge_case_rows())
    )
    assert bag(groups_df.select("doc_id", "fingerprint", "component_id")) == bag(
        expected_groups(make_edge_case_rows())
    )


def test_deduplication_keeps_one_row_per_group(spark):
    documents_df = make_documents_df(spark, make_edge_case_rows())
    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.dtypes == documents_df.dtypes
    assert bag(deduplicated_df.select("doc_id")) == bag(
        zip([1, 4, 5, 7, 8, 9, 11, 12, 12, None, -3, 2**40, 13])
    )


@pytest.mark.parametrize(
    ("count", "distance", "tile_size"),
    [(1, 4, 4096), (1, 4, 7), (10**6, 3, 64), (10**15, 4, 64)],
)
def test_tiling_and_list_intersection_preserve_connected_components(
    spark, count, distance, tile_size
):
    rng = random.Random(count)
    hashes = [rng.getrandbits(64) for _ in range(3)]
    for _ in range(120):
        flipped_bits = rng.sample(range(64), rng.randint(3, 5))
        hashes.append(rng.choice(hashes) ^ sum(1 << bit for bit in flipped_bits))
    hashes = set(map(signed, hashes))
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in hashes], "fingerprint long"
    )
    edges = link_similar_fingerprints(
        fingerprints_df, count, distance, tile_size
    ).collect()
    assert connected_components(hashes, edges) == connected_components(
        hashes, find_near_duplicate_pairs(hashes, distance)
    )


def test_empty_table(spark):
    assert find_near_duplicate_groups(make_documents_df(spark, [])).count() == 0
