"""Tests for the jobs and pipeline on the sample tables, against SQL and Python references and held-out labels."""

from __future__ import annotations

import hashlib
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tallyhouse.llm import queries
from tallyhouse.plans.lineage import materialize
from tallyhouse.sources.extracts import read_extract
from tests.llm.corpora import bag, make_documents_df, make_edge_case_rows
from tests.llm.test_byte_bpe import make_tiktoken_encoder, load_ranks
from tests.llm.test_exact_dedup import expected_duplicates
from tests.llm.test_simhash import expected_groups
from tests.llm.test_suffix_dedup import expected_removals
from tests.support.compare import assert_matches_sql
from tests.support.tables import read_rows


def sha256(data):
    return hashlib.sha256(data).hexdigest()


@pytest.fixture(scope="module")
def rows(sample_dir):
    return [(row["doc_id"], row["text"]) for row in read_rows(sample_dir, "documents")]


@pytest.mark.parametrize(
    "job", [queries.exact_duplicates, queries.language_model_scores]
)
def test_job_matches_reference_sql(spark, sample_dir, job):
    assert_matches_sql(
        job(spark, sample_dir), queries.plain_sql(job.__name__), sample_dir
    )


def test_repeated_passages_match_reference(spark, sample_dir, rows):
    removals = expected_removals(rows, 200)
    expected = [
        (doc_id, n_bytes, n_bytes - len(kept_bytes), n_spans, sha256(kept_bytes))
        for doc_id, n_bytes, n_spans, kept_bytes in removals
    ]
    assert bag(queries.repeated_passages(spark, sample_dir)) == bag(expected)


def test_near_duplicates_match_reference(spark, sample_dir, rows):
    expected = [
        (doc_id, f"{fingerprint % 2**64:016x}", canonical_id)
        for doc_id, fingerprint, canonical_id in expected_groups(rows)
    ]
    assert bag(queries.near_duplicates(spark, sample_dir)) == bag(expected)


def test_byte_bpe_round_trip(spark, sample_dir, tokenizer_dir, rows):
    tiktoken_encode = make_tiktoken_encoder(
        load_ranks(tokenizer_dir / queries.BYTE_RANKS)
    )
    ids = {doc_id: list(map(str, tiktoken_encode(text))) for doc_id, text in rows}
    expected = [
        (i, len(ids[i]), sha256(" ".join(ids[i]).encode()), sha256(text.encode()))
        for i, text in rows
    ]
    assert bag(queries.byte_bpe_round_trip(spark, sample_dir)) == bag(expected)


def test_nearest_neighbours_recall(spark, sample_dir):
    vectors = {
        row["vec_id"]: np.array(row["embedding"])
        for row in read_rows(sample_dir, "embeddings")
    }
    true_neighbours = {
        (query_id, vec_id)
        for query_id in vectors
        if query_id % 20 == 0
        for vec_id in sorted(
            vectors.keys() - {query_id},
            key=lambda vec_id: -vectors[query_id] @ vectors[vec_id],
        )[:20]
    }
    result = bag(
        queries.nearest_neighbours(spark, sample_dir).select("query_id", "vec_id")
    )
    assert result.total() == len(true_neighbours) and len(
        result.keys() & true_neighbours
    ) >= 0.99 * len(true_neighbours)


@pytest.mark.parametrize(
    ("job", "labelling", "least_f1"),
    [
        (queries.quality_predictions, queries.QUALITY, 0.99),
        (queries.toxicity_predictions, queries.TOXICITY, 0.93),
    ],
)
def test_held_out_predictions_meet_f1_threshold_without_label_leakage(
    spark, data_root, tmp_path, job, labelling, least_f1
):
    true_labels = {
        row["doc_id"]: row[labelling.column]
        for row in read_rows(data_root / "sf0.1", "labels")
    }
    held_out_ids = {
        i
        for i in true_labels
        if zlib.crc32(str(i).encode()) % labelling.folds == labelling.held_out_fold
    }
    # Flip the held-out labels so that any leakage into training lowers the F1 score.
    input_labels = {
        "doc_id": list(true_labels),
        labelling.column: [
            label ^ (i in held_out_ids) for i, label in true_labels.items()
        ],
    }
    pq.write_table(pa.table(input_labels), tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(
        data_root / "sf0.1" / "documents.parquet"
    )
    predictions = [
        row
        for row in job(spark, str(tmp_path)).collect()
        if row.held_out and row.doc_id in true_labels
    ]
    confusion_matrix = bag(
        (true_labels[row.doc_id], row.predicted) for row in predictions
    )
    assert {row.doc_id for row in predictions} == held_out_ids
    for n_correct in confusion_matrix[0, 0], confusion_matrix[1, 1]:
        assert (
            2
            * n_correct
            / (2 * n_correct + confusion_matrix[0, 1] + confusion_matrix[1, 0])
            >= least_f1
        )


def test_each_pipeline_stage_consumes_previous_stage_output(
    spark, sample_dir, tokenizer_dir
):
    docs = read_extract(spark, sample_dir, "documents")
    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        input_dtypes = docs.dtypes
        docs = materialize(stage(spark, docs, sample_dir))
        assert (
            docs.dtypes == input_dtypes
            and docs.filter("n_chars != length(text)").isEmpty()
        )
        stage_outputs.append(sorted(bag(docs.select("doc_id", "text"))))
    quality_filtered, exact_deduped, near_deduped, passage_deduped = stage_outputs
    labels = read_rows(sample_dir, "labels")
    assert (
        np.mean(
            [
                (row["doc_id"] in dict(quality_filtered)) == row["quality"]
                for row in labels
            ]
        )
        > 0.95
    )
    assert [row[0] for row in exact_deduped] == [
        doc_id
        for doc_id, _, _, is_kept, _ in expected_duplicates(quality_filtered)
        if is_kept
    ]
    assert [row[0] for row in near_deduped] == sorted(
        {canonical_id for _, _, canonical_id in expected_groups(exact_deduped)}
    )
    removals = expected_removals(near_deduped, 200)
    assert passage_deduped == [
        (doc_id, kept_bytes.decode(errors="ignore"))
        for doc_id, _, _, kept_bytes in removals
        if kept_bytes
    ]

    tokenizer = Tokenizer.from_file(str(tokenizer_dir / queries.PACKING_TOKENIZER))
    expected = []
    for doc_id, text in passage_deduped:
        ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 0], "<u4"
        )
        chunks = np.split(ids, range(2048, len(ids), 2048))
        expected += [
            (doc_id, piece, 2048 * piece, len(chunk), zlib.crc32(chunk))
            for piece, chunk in enumerate(chunks)
        ]
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, sample_dir)
    assert pieces.columns == [
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
    ]
    assert bag(pieces.drop("sequence_id", "offset")) == bag(expected)


@pytest.mark.parametrize(
    ("odd", "packed"),
    [([], set()), (make_edge_case_rows(), {1, 4, 5, 7, 8, 9, 11, 12, 13, None, 2**40})],
    ids=["empty", "odd"],
)
def test_pipeline_handles_edge_case_rows_and_empty_input(spark, tmp_path, odd, packed):
    make_documents_df(spark, odd).write.parquet(str(tmp_path / "documents.parquet"))
    spark.range(0).selectExpr("id AS doc_id", "1 AS quality").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    assert {
        row.doc_id for row in corpus_pipeline.run(spark, str(tmp_path)).collect()
    } == packed
