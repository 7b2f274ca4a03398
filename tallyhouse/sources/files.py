"""Small-file I/O through the Hadoop FileSystem API, which supports any location Spark can write to."""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Sequence

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import xxhash64


def join(base_path: str, *parts: str) -> str:
    """Join path components onto a directory path or URI."""
    return posixpath.join(base_path, *parts)


def resolve_hadoop_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a location."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the location as a fully qualified URI, independent of the working directory."""
    filesystem, path = resolve_hadoop_path(spark, location)
    return filesystem.makeQualified(path).toString()


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists at the location."""
    filesystem, path = resolve_hadoop_path(spark, location)
    return filesystem.exists(path)


def list_data_files(spark: SparkSession, locations: Sequence[str]) -> DataFrame:
    """Recursively list the ``path``, ``length`` and ``modificationTime`` of the data files at the locations."""
    if not locations:
        return spark.range(0).selectExpr(
            "'' AS path", "id AS length", "id AS modificationTime"
        )
    files_df = spark.read.format("binaryFile").load(
        list(locations), recursiveFileLookup=True
    )
    return files_df.select("path", "length", "modificationTime")


def fingerprint_files(spark: SparkSession, locations: Sequence[str]) -> str:
    """Return a metadata hash that changes when a data file is added, removed or rewritten. No file is opened."""
    return str(
        list_data_files(spark, locations)
        .agg(F.sum(xxhash64("*").cast("decimal(20,0)")))
        .first()[0]
    )


def read_text(spark: SparkSession, location: str) -> str:
    """Read a small UTF-8 file into a string."""
    filesystem, path = resolve_hadoop_path(spark, location)
    stream = filesystem.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text_file(spark: SparkSession, location: str, text: str) -> bool:
    """Like ``create_file``, for UTF-8 text."""
    return create_file(spark, location, text.encode())


def create_file(spark: SparkSession, location: str, content: bytes) -> bool:
    """Create a small file atomically. Return ``False`` if the location already exists."""
    filesystem, path = resolve_hadoop_path(spark, location)
    temp_path = path.suffix(f".{uuid.uuid4().hex}.pending")
    stream = filesystem.create(temp_path, False)
    try:
        stream.write(bytearray(content))
    finally:
        stream.close()
    return not filesystem.exists(path) and filesystem.rename(temp_path, path)
