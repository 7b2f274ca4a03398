"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from collections import Counter

import pyarrow as pa
from hypothesis import strategies as st
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

SYLLABLES = ["an", "be", "co", "dé", "er", "fü", "gi", "ho", "in", "ßa", "語", "Lo"]
# Names that collide with the operators' own columns, and names that Spark requires to be quoted.
CONFLICTING_COLUMN_NAMES = [
    *(
        "data",
        "row",
        "row_key",
        "key",
        "score",
        "kept",
        "count",
        "length",
        "fingerprint",
        "ids",
        "label",
    ),
    *("block", "marks", "owner", "content"),
    *("row.text", "back`tick", "two words"),
]

_FRAGMENTS = [
    *" \t\n\r\x0b\x1c\x85\xa0\u2003\u3000\u0301.,!'_7aZéßİΣ語😀",
    "  ",
    "'s",
    "'LL",
    "the",
    "<|endoftext|>",
]
edge_case_texts = st.lists(st.sampled_from(_FRAGMENTS), max_size=25).map("".join)


def generate_text(seed: int, n_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def make_edge_case_rows() -> list[tuple]:
    """Return rows that cover edge cases.

    These include nulls, blank and long texts, exact and near duplicates, shared passages, and duplicate rows and ids.
    """
    shared_passage = generate_text(1, 60)
    return [
        (1, None),
        (2, ""),
        (3, " \t\n\x0b\x0c\r"),
        (4, "one"),
        (5, "One  two\tTHREE"),
        (6, "One two THREE"),
        (7, f"{generate_text(2, 40)} {shared_passage} {generate_text(3, 30)}"),
        (8, f"{shared_passage}\n{generate_text(4, 80)}"),
        (9, generate_text(5, 600)),
        (10, generate_text(5, 600) + " end"),
        (11, generate_text(6, 50)),
        (11, generate_text(6, 50)),
        (12, generate_text(7, 70)),
        (12, generate_text(8, 70) + shared_passage),
        (None, generate_text(9, 50)),
        (None, generate_text(5, 600)),
        (-3, "ab" * 400),
        (2**40, generate_text(10, 30_000)),
        (
            13,
            "nul\x00byte \u00a0no-break\u2003space \x1c\x85 İstanbul ΟΔΟΣ e\u0301 😀 it's 12345",
        ),
    ]


def make_documents_df(spark, rows: list[tuple], partitions: int = 3) -> DataFrame:
    """Build a documents DataFrame from the rows, adding extra columns with conflicting names."""
    documents = make_df(spark, rows, doc_id=pa.int64(), text=pa.string()).coalesce(
        partitions
    )
    return documents.withColumns({name: lit(name) for name in CONFLICTING_COLUMN_NAMES})


def bag(rows) -> Counter:
    """Return the rows as a multiset of tuples for order-insensitive comparison."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def min_id(ids):
    """Return the smallest non-null id, or None if there is none."""
    return min((value for value in ids if value is not None), default=None)


def make_labels_df(spark, rows: list[tuple]) -> DataFrame:
    return make_df(spark, rows, doc_id=pa.int64(), label=pa.int32())


def make_df(spark, rows: list[tuple], **columns: pa.DataType) -> DataFrame:
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(columns, row)) for row in rows], pa.schema(columns)
        )
    )
