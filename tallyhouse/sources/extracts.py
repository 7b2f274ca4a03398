"""Read input tables, each stored as a Parquet file or directory named ``<table>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.errors import SchemaMismatch
from tallyhouse.sources import files
from tallyhouse.sources.schemas import TABLE_SCHEMAS, schema_of

STREAM_BATCH_BYTES = 256 * 2**30


def extract_path(data_dir: str, table: str) -> str:
    """Return the path to a table's Parquet data."""
    return files.join(data_dir, f"{table}.parquet")


def read_extract(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table with its declared schema, or infer the schema if none is declared."""
    reader = (
        spark.read.schema(schema_of(table)) if table in TABLE_SCHEMAS else spark.read
    )
    return reader.parquet(extract_path(data_dir, table))


def read_verified(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Like ``read_extract``, but raise ``SchemaMismatch`` if columns or types differ from the declared schema."""
    declared_df = read_extract(spark, data_dir, table)
    inferred_df = spark.read.parquet(extract_path(data_dir, table), mergeSchema=True)
    missing = sorted(set(declared_df.dtypes) - set(inferred_df.dtypes))
    unexpected = sorted(set(inferred_df.dtypes) - set(declared_df.dtypes))
    if missing or unexpected:
        raise SchemaMismatch(
            f"{table}: missing columns {missing}, unexpected columns {unexpected}"
        )
    return declared_df


def stream_extract(
    spark: SparkSession,
    data_dir: str,
    table: str,
    files_per_batch: int | None = None,
    bytes_per_batch: int | None = STREAM_BATCH_BYTES,
) -> DataFrame:
    """Stream a table's files, oldest first, limiting micro-batches by file count if given, otherwise by size."""
    if not files.exists(spark, extract_path(data_dir, table)):
        raise FileNotFoundError(extract_path(data_dir, table))
    # By default, Spark silently skips files that arrive more than a week late.
    reader = spark.readStream.schema(schema_of(table)).option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    elif bytes_per_batch:
        reader = reader.option("maxBytesPerTrigger", bytes_per_batch)
    # The streaming file source accepts a single file only when its path is a glob pattern.
    return reader.parquet(files.join(data_dir, f"{{{table}}}.parquet"))
