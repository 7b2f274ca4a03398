"""Helpers for running this package's Python code on the executors, in Arrow batches of bounded size."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from itertools import islice
from pathlib import Path
from weakref import WeakSet

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.plans.lineage import new_temp_path
from tallyhouse.sources import files

BATCH_BYTES = 4 * 2**20
OUTPUT_ROWS = 50_000

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_contexts_with_library: WeakSet[SparkContext] = WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Make the library importable on the executors through a zip archive in the shared directory."""
    if spark.sparkContext in _contexts_with_library:
        return
    package_dir = Path(__file__).resolve().parents[1]
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in package_dir.rglob("*.py"):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    archive_path = files.qualify_path(spark, new_temp_path(spark, "code") + ".zip")
    files.create_file(spark, archive_path, buffer.getvalue())
    spark.sparkContext.addPyFile(archive_path)
    _contexts_with_library.add(spark.sparkContext)


def map_batches(
    rows: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Sequence]],
    schema: str | StructType,
) -> DataFrame:
    """Apply ``func`` to each partition. It must yield lists of columns in ``schema`` order.

    The executor and the Python worker each hold a full Arrow batch off-heap. To limit memory use, a small batch size
    is set on the session if none is configured, and workers release unused memory after each task.
    """
    spark = rows.sparkSession
    ship_library(spark)
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, BATCH_BYTES // 2)
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )
    column_names = rows.columns

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(
            chunk
            for batch in batches
            for chunk in _split_batch(batch.rename_columns(column_names))
        ):
            yield pa.record_batch(list(columns), schema=arrow_schema)
        for pool in pa.default_memory_pool(), pa.system_memory_pool():
            pool.release_unused()

    # Use placeholder column names, since Spark parses them and fails on dots or backticks.
    return rows.toDF(
        *[f"column_{index}" for index in range(len(column_names))]
    ).mapInArrow(process_partition, schema)


def map_column(
    rows: DataFrame,
    column: str,
    func: Callable[[pa.Array], Sequence],
    schema: str,
    keep: bool = False,
) -> DataFrame:
    """Add the columns that ``func`` computes from ``column``. The input column is dropped unless ``keep`` is set."""
    added_schema = StructType.fromDDL(schema)
    passthrough_fields = [
        field
        for field in rows.schema
        if (keep or field.name != column) and field.name not in added_schema.names
    ]

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            yield [
                *(batch[field.name] for field in passthrough_fields),
                *func(batch[column]),
            ]

    return map_batches(
        rows, process_partition, StructType([*passthrough_fields, *added_schema])
    )


def to_column_batches(rows: Iterable[Sequence]) -> Iterator[list[list]]:
    """Convert rows to the columnar batches that ``map_batches`` expects."""
    rows = iter(rows)
    while batch := list(islice(rows, OUTPUT_ROWS)):
        yield [list(column) for column in zip(*batch)]


def compute_num_partitions(
    spark: SparkSession, total_size: int, max_partition_size: int
) -> int:
    """Return the partition count needed to stay within ``max_partition_size``, with at least one per core."""
    return max(
        -(-total_size // max_partition_size), spark.sparkContext.defaultParallelism
    )


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily make Spark delete shuffle files when each action ends, without waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def _split_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Split a batch into slices of at most ``BATCH_BYTES``. A row that exceeds the limit gets its own slice."""
    if batch.num_rows > 1 and batch.nbytes > BATCH_BYTES:
        yield from _split_batch(batch.slice(0, batch.num_rows // 2))
        yield from _split_batch(batch.slice(batch.num_rows // 2))
    elif batch.num_rows:
        yield batch
