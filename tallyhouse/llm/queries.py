"""Queries that run each operator on its full input table in a data directory, hashing large output columns."""

from __future__ import annotations

import os
from dataclasses import dataclass
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from tallyhouse.llm.byte_bpe import encode_documents
from tallyhouse.llm.chat_format import (
    format_conversations,
    parse_formatted_conversations,
)
from tallyhouse.llm.chat_layouts import extract_canonical_turns
from tallyhouse.llm.exact_dedup import find_exact_duplicates
from tallyhouse.llm.language_model import score_leave_one_out
from tallyhouse.llm.neighbours import build_index, search
from tallyhouse.llm.packing import tokenize_and_split, pack
from tallyhouse.llm.quality import MIN_SCORE, fit_quality_model, compute_quality_scores
from tallyhouse.llm.simhash import find_near_duplicate_groups
from tallyhouse.llm.suffix_dedup import remove_repeats
from tallyhouse.llm.toxicity import fit_toxicity, toxicity_scores
from tallyhouse.sources.extracts import read_extract

PACKING_TOKENIZER = "word_bpe_49k.json"
BYTE_RANKS = "byte_bpe_50k.tiktoken"
QUERY_ID_STEP = 20


@dataclass(frozen=True)
class LabelConfig:
    """Classifier settings: the target column in ``labels``, the held-out fold and the decision threshold."""

    column: str
    folds: int
    held_out_fold: int
    threshold: float

    def training_labels(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Return ``doc_id`` and ``label`` for the training folds."""
        labels = read_extract(spark, data_dir, "labels").filter(~self._held_out())
        return labels.select("doc_id", col(self.column).alias("label"))

    def report(self, scores: DataFrame, *extra_columns: str) -> DataFrame:
        """Return the scores with each document's held-out flag and predicted label."""
        predicted = (col("score") >= self.threshold).cast("int")
        return scores.select(
            "doc_id",
            self._held_out().alias("held_out"),
            "score",
            predicted.alias("predicted"),
            *extra_columns,
        )

    def _held_out(self) -> Column:
        return (
            crc32(col("doc_id").cast("string").cast("binary")) % self.folds
        ).eqNullSafe(self.held_out_fold)


QUALITY = LabelConfig("quality", folds=3, held_out_fold=1, threshold=MIN_SCORE)
TOXICITY = LabelConfig("toxic", folds=4, held_out_fold=2, threshold=0.3)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated passages of at least 200 bytes and return removal statistics for each document."""
    return remove_repeats(read_extract(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_extract(spark, data_dir, "documents"))
    return groups.select(
        "doc_id",
        lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document under a stupid-backoff trigram model of all other documents."""
    return score_leave_one_out(read_extract(spark, data_dir, "documents"))


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into sequences of 2,048 tokens and return the position of each chunk."""
    return build_packing_manifest(
        read_extract(spark, data_dir, "documents"), tokenizer_dir
    )


def build_packing_manifest(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the packed document chunks, with each chunk's token ids replaced by a checksum."""
    chunks = tokenize_and_split(
        documents, _get_tokenizer_path(tokenizer_dir, PACKING_TOKENIZER)
    )
    return pack(chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def byte_bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document with byte-level BPE, and return digests of both results."""
    ranks_path = _get_tokenizer_path(tokenizer_dir, BYTE_RANKS)
    return encode_documents(
        read_extract(spark, data_dir, "documents"), ranks_path, round_trip=True
    ).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the retained id and the size of each document's exact-duplicate group."""
    duplicates = find_exact_duplicates(read_extract(spark, data_dir, "documents"))
    return duplicates.select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        sha2("content", 256).alias("text_sha256"),
    )


def quality_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality model on two thirds of the labels and score every document."""
    documents = read_extract(spark, data_dir, "documents")
    model = fit_quality_model(documents, QUALITY.training_labels(spark, data_dir))
    return QUALITY.report(compute_quality_scores(documents, model))


def build_chat_digests(records: DataFrame) -> DataFrame:
    """Format chat records, parse the text and loss mask back, and return counts and digests per conversation."""
    lines = transform(
        "turns", lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    return parse_formatted_conversations(
        format_conversations(extract_canonical_turns(records))
    ).select(
        "conv_id",
        size("turns").cast("long").alias("n_turns"),
        sha2(array_join(lines, ""), 256).alias("turns_sha256"),
        length("loss_text").cast("long").alias("loss_chars"),
        sha2("loss_text", 256).alias("loss_sha256"),
        length("formatted").cast("long").alias("formatted_chars"),
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for each vector whose id is divisible by 20."""
    vectors = read_extract(spark, data_dir, "embeddings")
    return search(
        build_index(vectors), vectors.filter(col("vec_id") % QUERY_ID_STEP == 0)
    )


def toxicity_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity model on three quarters of the labels and return every document's score and toxic spans."""
    documents = read_extract(spark, data_dir, "documents")
    model = fit_toxicity(documents, TOXICITY.training_labels(spark, data_dir))
    return TOXICITY.report(toxicity_scores(documents, model), "spans")


JOBS = (
    repeated_passages,
    near_duplicates,
    language_model_scores,
    packed_pieces,
    byte_bpe_round_trip,
    exact_duplicates,
    quality_predictions,
    nearest_neighbours,
    toxicity_predictions,
)


def plain_sql(name: str) -> str:
    """Load the equivalent DuckDB query for ``exact_duplicates`` or ``language_model_scores``."""
    return (resources.files(__package__) / "sql" / f"{name}.sql").read_text(
        encoding="utf-8"
    )


def _get_tokenizer_path(tokenizer_dir: str | None, name: str) -> str:
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(
            f"pass tokenizer_dir or set TOKENIZER_DIR to the folder that holds {name}"
        )
    return os.path.join(tokenizer_dir, name)
