"""Truncate lineage by writing temporary tables to shared storage, where they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tallyhouse.sources import files

_scoped_tables: ContextVar[list[str] | None] = ContextVar("scoped_tables", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may go without one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallyhouse-"))
    return sc.getCheckpointDir()


def new_temp_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return files.join(
        get_checkpoint_dir(spark), f"tallyhouse-{label}-{uuid.uuid4().hex}"
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Write the DataFrame to a temporary Parquet table and read it back, so it is computed only once.

    Unlike a checkpoint, Parquet supports column pruning and gives Spark accurate size statistics.
    """
    temp_path = new_temp_path(rows.sparkSession, "scratch")
    rows.write.parquet(temp_path, mode="errorifexists")
    scope_paths = _scoped_tables.get()
    if scope_paths is not None:
        scope_paths.append(temp_path)
    return rows.sparkSession.read.schema(rows.schema).parquet(temp_path)


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like ``materialize``, but also return aggregate metrics observed during the write."""
    observation = Observation()
    materialized_df = materialize(
        rows.observe(observation, *[expr.alias(name) for name, expr in metrics.items()])
    )
    return materialized_df, observation.get


@contextmanager
def scratch_scope(spark: SparkSession, keep_last: bool = False) -> Iterator[None]:
    """On exit, delete only the temporary tables that ``materialize`` wrote inside the block.

    If ``keep_last`` is set and the block succeeds, its last table is kept and handed to the enclosing scope.
    """
    scope_paths: list[str] = []
    parent_paths = _scoped_tables.get()
    token = _scoped_tables.set(scope_paths)
    try:
        yield
        if keep_last and scope_paths:
            result_path = scope_paths.pop()
            if parent_paths is not None:
                parent_paths.append(result_path)
    finally:
        _scoped_tables.reset(token)
        for temp_path in scope_paths:
            filesystem, path = files.resolve_hadoop_path(spark, temp_path)
            filesystem.delete(path, True)


def materialize_result(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of a multi-step computation and delete its intermediate tables."""
    with scratch_scope(spark, keep_last=True):
        return materialize(compute())
