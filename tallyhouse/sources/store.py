"""An output folder whose Parquet tables change together or not at all.

Every write goes to a new folder. A commit then adds one small JSON file that names the folders of each
table and the steps done so far. A job that stops before its commit has changed nothing, a job that is run
again on the same files does nothing, and earlier versions stay readable. One writer at a time is assumed.
"""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from collections.abc import Callable, Mapping, Sequence
from copy import deepcopy
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, lit, row_number
from pyspark.sql.types import StructType

from tallyhouse.errors import ConcurrentWrite, InputChanged
from tallyhouse.operators.columns import conform_to_schema, widen_decimals
from tallyhouse.operators.constraints import Tables
from tallyhouse.plans.actions import run_concurrently
from tallyhouse.plans.lineage import new_temp_path
from tallyhouse.sources import files
from tallyhouse.sources.extracts import extract_path, read_extract, read_verified
from tallyhouse.sources.schemas import TABLE_SCHEMAS

# Callbacks invoked with the store after each commit.
COMMIT_LISTENERS: list[Callable[[Store], None]] = []

_REVISION = "_revision"


class Store:
    """A snapshot of the tables under ``root``, plus the uncommitted writes made through this instance.

    Tables that have never been written are read from ``input_dir``, which is neither copied nor modified. To
    discard uncommitted writes, reopen the store.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        input_dir: str | None = None,
        version: int | None = None,
    ):
        self.spark = spark
        self.root = root
        self.version = _latest_version(spark, root) if version is None else version
        manifest = (
            json.loads(files.read_text(spark, _version_file(root, self.version)))
            if self.version
            else {}
        )
        input_dir = input_dir and files.qualify_path(spark, input_dir)
        if input_dir == files.qualify_path(spark, root):
            if not self.version:
                raise ValueError(
                    f"{root} holds input files, so the output must go to another folder"
                )
            input_dir = None
        self.input_dir: str | None = input_dir or manifest.get("input_dir")
        self.tables: dict[str, dict] = manifest.get("tables", {})
        self.steps: dict[str, int] = manifest.get("steps", {})
        self.definitions: dict[str, dict] = manifest.get("definitions", {})
        self.views: dict[str, dict] = manifest.get("views", {})
        self.notes: dict[str, dict] = manifest.get("notes", {})
        self._begun: dict[str, tuple[str, dict]] = {}

    def is_done(self, step: str, batch: int = 0) -> bool:
        """Return whether a step, or the given batch of a recurring step, has been committed."""
        return self.steps.get(step, -1) >= batch

    def begin(self, step: str, input_paths: Sequence[str]) -> bool:
        """Begin a step and return True, or return False if it was already committed for the same input files.

        The step ends when it is committed. If the input has changed, the previous run is rolled back first, so all
        input is applied exactly once. Raises ``InputChanged`` if rollback is impossible, such as when later writes
        have modified the step's tables.
        """
        fingerprint = files.fingerprint_files(self.spark, input_paths)
        last_run = self.notes.get(step)
        if self.is_done(step):
            if last_run and last_run["consumed"] == fingerprint:
                return False
            if not last_run or any(
                self.tables.get(name) != entry
                for name, entry in last_run["wrote"].items()
            ):
                raise InputChanged(
                    f"{step} ran on other files and {self.root} has moved on; use a new output folder"
                )
            unaffected_tables = {
                name: entry
                for name, entry in self.tables.items()
                if name not in last_run["wrote"]
            }
            self.tables = unaffected_tables | deepcopy(last_run["replaced"])
        self._begun[step] = fingerprint, deepcopy(self.tables)
        return True

    def has(self, name: str) -> bool:
        """Return whether the table exists in the store or its input directory."""
        return name in self.tables or (
            self.input_dir is not None and has_table(self.spark, self.input_dir, name)
        )

    def read(self, name: str) -> DataFrame:
        """Return the current rows of a table."""
        if name not in self.tables:
            if self.input_dir is None:
                raise KeyError(f"there is no table {name} in {self.root}")
            return read_table(self.spark, self.input_dir, name)
        entry = self.tables[name]
        rows = self._latest(entry, entry["folders"])
        if "extends" not in entry:
            return rows
        base_rows = read_table(self.spark, entry["extends"], name)
        if "key" in entry:
            base_rows = base_rows.join(
                rows.select(*entry["key"]), entry["key"], "left_anti"
            )
        return rows.unionByName(base_rows)

    def locations(self, *names: str) -> list[str]:
        """Return the file and directory paths that the given tables are read from."""
        paths = []
        for name in names:
            entry = self.tables.get(name, {"extends": self.input_dir, "folders": []})
            paths += (
                table_locations(self.spark, entry["extends"], name)
                if entry.get("extends")
                else []
            )
            paths += [files.join(self.root, folder) for folder in entry["folders"]]
        return paths

    def input_locations(self, *names: str) -> list[str]:
        """Return the input paths of the given tables, even if the store has since written its own versions."""
        return (
            table_locations(self.spark, self.input_dir, *names)
            if self.input_dir
            else []
        )

    def stamp(self, name: str) -> str | None:
        """Return a token that changes on each write to a table but not on compaction; None before the first write."""
        return self.tables.get(name, {}).get("stamp")

    def create(self, name: str, schema: StructType) -> None:
        """Create an empty table if it does not exist. An existing table keeps its schema and data."""
        if not self.has(name):
            self.tables[name] = _build_manifest_entry(schema, [])
        elif name not in self.tables:
            self.tables[name] = {
                **_build_manifest_entry(self.read(name).schema, []),
                "extends": self.input_dir,
            }

    def drop(self, name: str) -> None:
        """Drop a table from subsequent versions if it exists in the store."""
        self.tables.pop(name, None)

    def truncate(self, name: str) -> None:
        """Remove all rows from a table, preserving its schema."""
        self.tables[name] = _build_manifest_entry(self.read(name).schema, [])

    def replace(
        self, name: str, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite a table and return the written rows."""
        self.tables[name] = _build_manifest_entry(
            rows.schema, [self._write(name, rows, partition_by)]
        )
        return self.read(name)

    def append(self, name: str, rows: DataFrame) -> DataFrame:
        """Append to an unpartitioned table, creating it if needed, and return the written rows.

        Missing columns get their defaults, and decimal columns are widened to fit the incoming schema.
        """
        self.create(name, rows.schema)
        entry = self.tables[name]
        schema = widen_decimals(StructType.fromJson(entry["schema"]), rows.schema)
        folder = self._write(name, conform_to_schema(rows, schema))
        self.tables[name] = {
            **entry,
            **_build_manifest_entry(schema, [*entry["folders"], folder]),
        }
        return self._scan(schema, [folder])

    def upsert(self, name: str, rows: DataFrame, key_columns: Sequence[str]) -> None:
        """Insert or replace rows by ``key_columns``. Expects one row per key."""
        entry = self.tables.get(name, {"folders": []})
        rows = rows.withColumn(_REVISION, lit(len(entry["folders"])))
        folders = [*entry["folders"], self._write(name, rows)]
        self.tables[name] = {
            **entry,
            **_build_manifest_entry(rows.schema, folders),
            "key": list(key_columns),
        }

    def route(
        self,
        rows: DataFrame,
        routing_column: str,
        columns_by_table: Mapping[str, Sequence[str]],
    ) -> None:
        """Append each row to the table named in its ``routing_column``, in a single pass.

        ``columns_by_table`` lists the columns to select for each target table.
        """
        routed_folder = self._write("routed", rows, [routing_column])
        for name, columns in columns_by_table.items():
            self.create(name, rows.select(*columns).schema)
            folder = files.join(routed_folder, f"{routing_column}={name}")
            if files.exists(self.spark, files.join(self.root, folder)):
                self.tables[name]["folders"].append(folder)
                self.tables[name]["stamp"] = uuid.uuid4().hex

    def reserve(self, name: str, schema: StructType) -> str:
        """Point a table at a new directory and return its path, for callers that use their own writer."""
        self.tables[name] = _build_manifest_entry(schema, [self._new_folder(name)])
        return self.location(name)

    def location(self, name: str) -> str:
        """Return the path of the latest write to a table."""
        return files.join(self.root, self.tables[name]["folders"][-1])

    def compact(self, name: str, beyond: int = 0, order: str | None = None) -> None:
        """Compact the directories written since the last compaction, if there are more than ``beyond``.

        Compaction is tiered: a previously compacted directory is included only if it covers no more writes than
        those being merged, so each row is rewritten O(log n) times. Files are sorted by the table's key, falling
        back to ``order`` and then the first column.
        """
        entry = self.tables[name]
        tier_sizes = list(entry.get("merged_writes", []))
        write_count = len(entry["folders"]) - len(tier_sizes)
        if write_count <= beyond:
            return
        while tier_sizes and tier_sizes[-1] <= write_count:
            write_count += tier_sizes.pop()
        rows = self._latest(entry, entry["folders"][len(tier_sizes) :])
        sort_columns = entry.get("key", [order or rows.columns[0]])
        if "key" in entry:
            rows = rows.withColumn(_REVISION, lit(len(tier_sizes)))
        folder = self._write(
            name,
            rows.repartitionByRange(*sort_columns).sortWithinPartitions(*sort_columns),
        )
        entry.update(
            folders=[*entry["folders"][: len(tier_sizes)], folder],
            merged_writes=[*tier_sizes, write_count],
        )

    def write(
        self, replace: Tables | None = None, append: Tables | None = None
    ) -> None:
        """Overwrite and append to multiple tables concurrently."""
        writes = [
            partial(self.replace, name, rows) for name, rows in (replace or {}).items()
        ]
        writes += [
            partial(self.append, name, rows) for name, rows in (append or {}).items()
        ]
        run_concurrently(self.spark, writes)

    def commit(self, step: str | None = None, batch: int = 0) -> None:
        """Publish all writes since the last commit as the next version, marking ``step`` as complete."""
        if step:
            self.steps[step] = batch
        if step in self._begun:
            fingerprint, snapshot = self._begun.pop(step)
            written = {
                name: deepcopy(entry)
                for name, entry in self.tables.items()
                if entry != snapshot.get(name)
            }
            replaced = {name: snapshot[name] for name in written if name in snapshot}
            self.notes[step] = {
                "consumed": fingerprint,
                "wrote": written,
                "replaced": replaced,
            }
        manifest_fields = (
            "input_dir",
            "tables",
            "steps",
            "definitions",
            "views",
            "notes",
        )
        manifest = {name: getattr(self, name) for name in manifest_fields}
        if not files.create_text_file(
            self.spark, _version_file(self.root, self.version + 1), json.dumps(manifest)
        ):
            raise ConcurrentWrite(
                f"version {self.version + 1} of {self.root} already exists"
            )
        self.version += 1
        for listener in COMMIT_LISTENERS:
            listener(self)

    def _new_folder(self, prefix: str) -> str:
        return files.join(prefix, f"v{self.version + 1}-{uuid.uuid4().hex}")

    def _write(
        self, prefix: str, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> str:
        folder = self._new_folder(prefix)
        rows.write.partitionBy(*partition_by).parquet(
            files.join(self.root, folder), mode="errorifexists"
        )
        return folder

    def _latest(self, entry: dict, folders: Sequence[str]) -> DataFrame:
        """Read the given directories of a table, deduplicating upserted rows to the latest revision per key."""
        rows = self._scan(StructType.fromJson(entry["schema"]), folders)
        if "key" in entry and len(folders) > 1:
            revision_rank = row_number().over(
                Window.partitionBy(*entry["key"]).orderBy(desc(_REVISION))
            )
            rows = rows.withColumn(_REVISION, revision_rank).filter(col(_REVISION) == 1)
        return rows.drop(_REVISION)

    def _scan(self, schema: StructType, folders: Sequence[str]) -> DataFrame:
        if not folders:
            return conform_to_schema(self.spark.range(0).select(), schema)
        paths = [files.join(self.root, folder) for folder in folders]
        return self.spark.read.schema(schema).parquet(*paths).select(*schema.names)


def open_store(
    spark: SparkSession, input_dir: str | None, output_dir: str | None
) -> Store:
    """Open the store at ``output_dir``, defaulting to a new one in the cluster's shared temporary directory."""
    return Store(spark, output_dir or new_temp_path(spark, "output"), input_dir)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from ``data_dir``, which holds either input files or a store written by an earlier job."""
    if _is_store(spark, data_dir):
        return Store(spark, data_dir).read(name)
    return read_extract(spark, data_dir, name)


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read multiple tables from one directory, all at the same version."""
    if _is_store(spark, data_dir):
        return list(map(Store(spark, data_dir).read, names))
    return [read_extract(spark, data_dir, name) for name in names]


def read_verified_tables(
    spark: SparkSession, data_dir: str, names: Sequence[str]
) -> Tables:
    """Return tables keyed by name, validating input files against their schemas unless ``data_dir`` is a store."""
    if _is_store(spark, data_dir):
        return dict(zip(names, read_tables(spark, data_dir, *names)))
    return dict(
        zip(
            names,
            run_concurrently(
                spark, [partial(read_verified, spark, data_dir, name) for name in names]
            ),
        )
    )


def table_locations(spark: SparkSession, data_dir: str, *names: str) -> list[str]:
    """Return the file and directory paths of the given tables, skipping tables that do not exist."""
    if _is_store(spark, data_dir):
        return [
            location
            for locations in map(Store(spark, data_dir).locations, names)
            for location in locations
        ]
    return [
        path
        for name in names
        if files.exists(spark, path := extract_path(data_dir, name))
    ]


def table_names(spark: SparkSession, data_dir: str) -> set[str]:
    """List the tables in a store and its input, or the declared tables present in an input directory."""
    if not _is_store(spark, data_dir):
        return {name for name in TABLE_SCHEMAS if has_table(spark, data_dir, name)}
    store = Store(spark, data_dir)
    return set(store.tables) | (
        table_names(spark, store.input_dir) if store.input_dir else set()
    )


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Return whether ``read_table`` would find the table."""
    if not _is_store(spark, data_dir):
        return files.exists(spark, extract_path(data_dir, name))
    return Store(spark, data_dir).has(name)


def _build_manifest_entry(schema: StructType, folders: list[str]) -> dict:
    return {
        "schema": schema.toNullable().jsonValue(),
        "folders": folders,
        "stamp": uuid.uuid4().hex,
    }


def _version_file(root: str, version: int) -> str:
    return files.join(root, "_versions", f"{version:010d}.json")


def _is_store(spark: SparkSession, root: str) -> bool:
    return files.exists(spark, _version_file(root, 1))


def _latest_version(spark: SparkSession, root: str) -> int:
    def is_missing(version: int) -> bool:
        return not files.exists(spark, _version_file(root, version))

    upper_bound = 1
    while not is_missing(upper_bound):
        upper_bound *= 2
    return bisect_left(range(1, upper_bound), True, key=is_missing)
