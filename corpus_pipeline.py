"""Corpus pipeline from raw documents to training sequences: quality filtering, three deduplication stages, and packing.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. All but the last preserve
the document schema. Null text is treated as empty, rows with null or duplicate ids are distinguished by their text,
extra columns are passed through, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tallyhouse.llm.exact_dedup import drop_exact_duplicates
from tallyhouse.llm.quality import drop_low_quality, fit_quality_model
from tallyhouse.llm.queries import QUALITY, build_packing_manifest
from tallyhouse.llm.simhash import drop_near_duplicates
from tallyhouse.llm.suffix_dedup import strip_repeats
from tallyhouse.plans.lineage import materialize
from tallyhouse.sources.extracts import read_extract


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the labels in ``sf_dir``."""
    return drop_low_quality(
        docs,
        fit_quality_model(docs, QUALITY.training_labels(spark, sf_dir)),
        QUALITY.threshold,
    )


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact duplicates, ignoring whitespace differences and keeping the first document."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (SimHash of 4-word shingles, Hamming distance <= 4)."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate substrings of at least 200 bytes, and drop documents that end up empty."""
    stripped = strip_repeats(docs)
    return (
        stripped.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else stripped
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into 2,048-token sequences, and return a manifest with one row per chunk."""
    return build_packing_manifest(docs)


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("suffix_array_dedup", remove_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output to shared storage."""
    docs = read_extract(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
