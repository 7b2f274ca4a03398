"""Tests for tokenization against Hugging Face tokenizers, and best-two-fit packing against a naive reference."""

from __future__ import annotations

from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallyhouse.llm.packing import (
    assemble_sequences,
    best_two_fit,
    tokenize_and_split,
    pack,
)
from tallyhouse.llm.tokenizing import WordTokenizer
from tests.llm.corpora import (
    bag,
    make_documents_df,
    make_edge_case_rows,
    edge_case_texts,
)


def reference_packing(lengths, capacity):
    unpacked = sorted(lengths, reverse=True)
    while unpacked:
        bin_lengths = []
        for length in unpacked.copy():
            if sum(bin_lengths) + length <= capacity:
                bin_lengths.append(length)
                unpacked.remove(length)
        available_capacity = capacity - sum(bin_lengths[:-1])
        pairs = [
            pair
            for pair in combinations(unpacked, 2)
            if bin_lengths[-1] < sum(pair) <= available_capacity
        ]
        if len(bin_lengths) > 1 and pairs:
            pair = max(pairs, key=lambda pair: (sum(pair), min(pair)))
            unpacked = sorted(
                (Counter([*unpacked, bin_lengths.pop()]) - Counter(pair)).elements(),
                reverse=True,
            )
            bin_lengths += pair
        yield Counter(bin_lengths)


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def tokenizers(request, tokenizer_dir):
    tokenizer = Tokenizer.from_file(str(tokenizer_dir / request.param))
    word_tokenizer = WordTokenizer(tokenizer)
    assert word_tokenizer.works_by_word == request.param.startswith("word")
    return word_tokenizer, tokenizer


@settings(deadline=None, max_examples=300)
@given(texts=st.lists(edge_case_texts | st.text(), min_size=1, max_size=5))
def test_word_tokenizer_matches_full_text_tokenization(tokenizers, texts):
    word_tokenizer, tokenizer = tokenizers
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert (
        word_tokenizer.encode(pa.array([text.encode() for text in texts])).to_pylist()
        == expected
    )


def test_best_two_fit_swaps_smallest_piece_for_pair_to_save_a_bin():
    plan = best_two_fit({5: 1, 4: 2, 3: 3, 2: 4}, 10)
    assert list(plan) == [({5: 1, 3: 1, 2: 1}, 1), ({4: 2, 2: 1}, 1), ({3: 2, 2: 2}, 1)]


@settings(deadline=None)
@given(st.dictionaries(st.integers(1, 30), st.integers(1, 12), max_size=8))
def test_best_two_fit_matches_reference_packing(counts):
    planned_bins = [
        Counter(bin_pattern)
        for bin_pattern, n_bins in best_two_fit(counts, 30)
        for _ in range(n_bins)
    ]
    assert planned_bins == list(reference_packing(Counter(counts).elements(), 30))


@pytest.mark.parametrize("rows", [[], make_edge_case_rows()])
def test_every_token_is_packed_exactly_once(spark, tokenizer_dir, rows):
    path = str(tokenizer_dir / "word_bpe_49k.json")
    capacity = 512
    tokenizer = Tokenizer.from_file(path)
    expected = []
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for piece, piece_ids in enumerate(
            np.split(ids, range(capacity, len(ids), capacity))
        ):
            expected.append(
                (doc_id, piece, piece * capacity, len(piece_ids), piece_ids.tobytes())
            )
    packed = pack(
        tokenize_and_split(make_documents_df(spark, rows), path, capacity), capacity
    )
    pieces = packed.collect()
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed).collect()
    }
    assert bag(piece[:5] for piece in pieces) == bag(expected)
    assert len(sequences) == len(
        list(reference_packing([piece.length for piece in pieces], capacity))
    )
    next_offsets = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert (
            piece.offset == next_offsets[piece.sequence_id] <= capacity - piece.length
        )
        assert sequences[piece.sequence_id][4 * piece.offset :].startswith(piece.ids)
        next_offsets[piece.sequence_id] += piece.length


def test_pack_assigns_distinct_positions_to_duplicate_rows_and_preserves_columns(spark):
    packed = pack(
        spark.range(9).selectExpr(
            "3 AS length", "'x' AS rank", "'y' AS row", "7 AS offset"
        ),
        10,
    )
    assert bag(packed) == bag(
        (3, "x", "y", sequence_id, offset)
        for sequence_id in range(3)
        for offset in (0, 3, 6)
    )


def test_pack_rejects_out_of_range_piece_lengths(spark):
    with pytest.raises(ValueError, match="2 pieces"):
        pack(spark.range(12).toDF("length"), 10)
