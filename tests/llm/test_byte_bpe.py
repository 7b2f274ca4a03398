"""Tests for byte-level BPE: parity with tiktoken and encode/decode round trips."""

from __future__ import annotations

import base64
import time

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import example, given, settings
from hypothesis import strategies as st

from tallyhouse.llm.byte_bpe import (
    SPLIT_PATTERN,
    Vocabulary,
    encode_documents,
    with_decoded,
)
from tests.llm.corpora import make_documents_df, make_edge_case_rows, edge_case_texts


def load_ranks(path):
    return {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, path.read_bytes().splitlines())
    }


def make_tiktoken_encoder(ranks):
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@pytest.fixture(
    scope="module", params=["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def encoders(request, tokenizer_dir):
    ranks = load_ranks(tokenizer_dir / request.param)
    return Vocabulary(ranks), make_tiktoken_encoder(ranks)


@settings(deadline=None, max_examples=200)
@given(texts=st.lists(edge_case_texts | st.text(), min_size=1, max_size=5))
def test_token_ids_match_tiktoken_and_round_trip(encoders, texts):
    vocabulary, tiktoken_encode = encoders
    data = pa.array([text.encode() for text in texts])
    ids = vocabulary.encode(data)
    assert ids.to_pylist() == [tiktoken_encode(text) for text in texts]
    assert vocabulary.decode(ids[1:]).equals(data[1:])


def test_splitting_matches_tiktoken_across_unicode_planes(encoders):
    vocabulary, tiktoken_encode = encoders
    texts = [
        f"{chr(code_point)}'s"
        for code_point in [*range(0, 0xD800, 3), *range(0xE000, 0x34000, 17)]
    ]
    assert vocabulary.encode(
        pa.array([text.encode() for text in texts])
    ).to_pylist() == list(map(tiktoken_encode, texts))


@settings(deadline=None)
@given(
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True, max_size=14),
    st.text("ab", max_size=40),
)
@example(tokens=["aaa"], text="aaaa")
def test_encoding_matches_tiktoken_for_any_merge_order(tokens, text):
    ranks = {
        token.encode("latin-1"): rank
        for rank, token in enumerate([*map(chr, range(256)), *tokens])
    }
    assert Vocabulary(ranks).encode(pa.array([text.encode()])).to_pylist() == [
        make_tiktoken_encoder(ranks)(text)
    ]


def test_long_word_and_invalid_utf8_round_trip_within_time_limit(encoders):
    vocabulary, _ = encoders
    # The second text is deliberately invalid UTF-8.
    data = pa.array([b"abcab" * 40_000, b"\xff \xc3 ok\x80"])
    start_time = time.process_time()
    assert vocabulary.decode(vocabulary.encode(data)).equals(data)
    assert time.process_time() - start_time < 10


@pytest.mark.parametrize("rows", [[], make_edge_case_rows()])
def test_encoded_documents_match_tiktoken_and_round_trip(spark, tokenizer_dir, rows):
    path = tokenizer_dir / "byte_bpe_50k.tiktoken"
    tiktoken_encode = make_tiktoken_encoder(load_ranks(path))
    result = with_decoded(
        encode_documents(make_documents_df(spark, rows), str(path)), str(path)
    )
    expected = [
        (doc_id, tiktoken_encode(text or ""), (text or "").encode())
        for doc_id, text in rows
    ]
    assert sorted(map(tuple, result.collect()), key=repr) == sorted(expected, key=repr)
