"""Clustered and bucketed file layouts that use data skipping in place of indexes."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, pmod

from tallyhouse.errors import NotPopulated
from tallyhouse.functions import ColumnOrName, or_zero
from tallyhouse.functions.text import format_byte_size
from tallyhouse.operators.joins import union_all
from tallyhouse.operators.profiles import find_frequent_values
from tallyhouse.plans.lineage import scratch_scope
from tallyhouse.sources import files
from tallyhouse.sources.store import Store

# A key with more than this fraction of a table's rows would skew its bucket and cause a straggler task.
HOT_KEY_FRACTION = 0.001
ROWS_PER_BUCKET = 5_000_000
MIN_BUCKETS, MAX_BUCKETS = 8, 2**16


def cluster_by_range(rows: DataFrame, order: Sequence[ColumnOrName]) -> DataFrame:
    """Range-partition and sort rows so that each output file covers a narrow range of ``order``.

    The table's first column breaks ties, which spreads a hot key across many files.
    """
    order = [*order, rows.columns[0]]
    return rows.repartitionByRange(*order).sortWithinPartitions(*order)


@dataclass(frozen=True)
class Layout:
    """A stored copy of the ``source`` table, clustered by ``order``, with any key columns that ``derive`` adds."""

    name: str
    source: str
    order: tuple[str, ...]
    derive: Callable[[DataFrame], DataFrame] | None = None
    partition_by: tuple[str, ...] = ()

    def update(self, store: Store) -> DataFrame:
        """Rebuild the clustered copy if it is missing or its source table has changed, and return it."""
        if store.begin(f"layout_{self.name}", store.locations(self.source)):
            with scratch_scope(store.spark):
                df = (
                    self.derive(store.read(self.source))
                    if self.derive
                    else store.read(self.source)
                )
                store.replace(
                    self.name, cluster_by_range(df, self.order), self.partition_by
                )
            store.commit(f"layout_{self.name}")
        return store.read(self.name)

    def read(self, spark: SparkSession, store_dir: str) -> DataFrame:
        """Read the most recently written copy without updating it."""
        store = Store(spark, store_dir)
        if self.name not in store.tables:
            raise NotPopulated(
                f"the layout {self.name} has not been written to {store_dir}"
            )
        return store.read(self.name)


def bucket_count(rows: DataFrame) -> int:
    """Choose a bucket count that keeps each bucket small enough for one task to read."""
    return min(MAX_BUCKETS, max(MIN_BUCKETS, rows.count() // ROWS_PER_BUCKET))


def write_bucketed(
    store: Store, name: str, rows: DataFrame, key: str, buckets: int
) -> None:
    """Write a table bucketed by ``key``, isolating null and hot keys in the ``is_heavy=true`` partition."""
    hot_keys = [
        row[key] for row in find_frequent_values(rows, key, HOT_KEY_FRACTION).collect()
    ]
    flagged_df = rows.withColumn(
        "is_heavy", col(key).isNull() | col(key).isin(hot_keys)
    )
    location = store.reserve(name, flagged_df.schema)
    store.definitions[name] = {"bucket_key": key, "buckets": buckets}
    # Rebalancing keeps the file count per bucket low, while letting several tasks write an oversized bucket.
    rebalanced_df = flagged_df.withColumn(
        "_bucket", pmod(F.hash(key), lit(buckets))
    ).hint("rebalance", "_bucket")
    writer = (
        rebalanced_df.drop("_bucket")
        .write.partitionBy("is_heavy")
        .bucketBy(buckets, key)
        .sortBy(key)
    )
    writer.saveAsTable(
        _catalog_name(location), format="parquet", mode="errorifexists", path=location
    )


def read_bucketed(store: Store, name: str) -> DataFrame:
    """Read a bucketed table. Aggregations and joins on its key need no shuffle and run one task per bucket."""
    spark = store.spark
    df = store.read(name)
    location = store.location(name)
    table = _catalog_name(location)
    if not spark.catalog.tableExists(table):
        key = store.definitions[name]["bucket_key"]
        buckets = store.definitions[name]["buckets"]
        spark.sql(
            f"CREATE TABLE {table} ({df.schema.toDDL()}) USING parquet PARTITIONED BY (is_heavy) "
            f"CLUSTERED BY (`{key}`) SORTED BY (`{key}`) INTO {buckets} BUCKETS LOCATION {location!r}"
        )
        spark.catalog.recoverPartitions(table)
    return spark.table(table)


def _catalog_name(location: str) -> str:
    return f"tallyhouse_buckets_{hashlib.sha256(location.encode()).hexdigest()[:24]}"


def storage_summary(rows: DataFrame, locations: Sequence[str]) -> DataFrame:
    """Return one row with a table's ``row_count``, ``file_count``, ``size_bytes`` and ``size_pretty``."""
    files_df = files.list_data_files(rows.sparkSession, locations)
    metric_dfs = [
        rows.agg(count("*").alias("row_count")),
        files_df.agg(
            count("*").alias("file_count"), or_zero(F.sum("length")).alias("size_bytes")
        ),
    ]
    agg_exprs = [
        F.max(name).alias(name) for name in ("row_count", "file_count", "size_bytes")
    ]
    return (
        union_all(metric_dfs)
        .agg(*agg_exprs)
        .withColumn("size_pretty", format_byte_size("size_bytes"))
    )
