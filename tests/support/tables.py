"""Helpers for building input directories. All names, account numbers and national IDs in the tests are synthetic."""

from __future__ import annotations

import os
import random
import re
from collections.abc import Sequence
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tallyhouse.sources.schemas import TABLE_SCHEMAS, AT_LEAST_ONCE_TABLES

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}

# Non-nullable columns, in addition to each table's first column.
_NON_NULL_COLUMNS = {
    "payment_requests": {"kind", "requested_at"},
    "change_log": {"txn_id", "op", "logged_at"},
    "access_events": {"action"},
}

_HOT_COLUMNS = {
    "bank_customers": ["email"],
    "bank_accounts": ["customer_id"],
    "bank_transactions": ["from_account_id"],
    "audit_log": ["record_id"],
    "payment_requests": ["from_account", "to_account"],
    "change_log": ["account_id"],
    "employees": ["dept_id", "department", "salary", "manager_id"],
    "projects": ["dept_id"],
    "assignments": ["project_id"],
    "access_events": ["schema_name"],
    "orders": ["o_custkey"],
}


def arrow_schema(table: str) -> pa.Schema:
    """Convert a table's declared DDL schema to an Arrow schema."""
    column_specs = re.findall(r"(\w+) (\w+)(?:\((\d+),(\d+)\))?", TABLE_SCHEMAS[table])
    return pa.schema(
        (
            name,
            (
                pa.decimal128(int(precision), int(scale))
                if precision
                else _ARROW_TYPES[type_name]
            ),
        )
        for name, type_name, precision, scale in column_specs
    )


def read_rows(data_dir: str | Path, table: str) -> list[dict]:
    """Read all rows of an input table as dicts."""
    return pq.read_table(Path(data_dir, f"{table}.parquet")).to_pylist()


def add_file(data_dir: str | Path, table: str, rows: Sequence[dict]) -> None:
    """Append a Parquet file with a later mtime than the table's existing files. Omitted columns are null."""
    table_dir = Path(data_dir, f"{table}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    existing_files = list(table_dir.iterdir())
    # Write to a hidden file, then rename it, so a running stream never reads a partial file.
    temp_path = table_dir / ".draft"
    pq.write_table(pa.Table.from_pylist(rows, arrow_schema(table)), temp_path)
    mtime = (
        max(
            (file.stat().st_mtime for file in existing_files),
            default=temp_path.stat().st_mtime - 3600,
        )
        + 1
    )
    os.utime(temp_path, (mtime, mtime))
    temp_path.rename(table_dir / f"part-{len(existing_files):03d}.parquet")


def write_tables(folder: Path, **tables: Sequence[dict]) -> str:
    """Write the given tables to an input directory and return its path. All other tables are written empty."""
    for table in TABLE_SCHEMAS:
        add_file(folder / "input", table, tables.get(table, []))
    return str(folder / "input")


def write_dirty_copy(data_dir: str, folder: Path, seed: int = 7) -> str:
    """Copy the tables and inject data quality issues for testing.

    Adds nulls, duplicate keys, extreme values, a hot key covering about a third of the rows, and redelivered
    rows. Each table is written in random order across two files.
    """
    rng = random.Random(seed)
    for table in TABLE_SCHEMAS:
        rows, schema = read_rows(data_dir, table), arrow_schema(table)
        if table in AT_LEAST_ONCE_TABLES:
            # Redelivered rows must stay identical, so deduplicate before corrupting and re-add duplicates afterwards.
            rows = list({row[schema[0].name]: row for row in rows}.values())
        for field in list(schema)[1:]:
            if field.name in _NON_NULL_COLUMNS.get(table, ()):
                continue
            values = [
                row[field.name] for row in rows if row[field.name] is not None
            ] or [None]
            hot_key = (
                rng.choice(values)
                if field.name in _HOT_COLUMNS.get(table, ())
                else None
            )
            for row in rows:
                draw = rng.random()
                if draw < 0.03:
                    row[field.name] = None
                elif draw < 0.06:
                    row[field.name] = rng.choice(values)
                elif draw < 0.07:
                    row[field.name] = rng.choice(_extreme_values(field.type) or values)
                elif draw < 0.40 and hot_key is not None:
                    row[field.name] = hot_key
        if table in AT_LEAST_ONCE_TABLES:
            rows += rng.choices(rows, k=len(rows) // 10) + rows[:1] * 20
        rng.shuffle(rows)
        add_file(folder, table, rows[::2])
        add_file(folder, table, rows[1::2])
    return str(folder)


def _extreme_values(dtype: pa.DataType) -> list:
    if pa.types.is_decimal(dtype):
        max_value = Decimal(10**dtype.precision - 1).scaleb(-dtype.scale)
        return [max_value, -max_value, Decimal(0)]
    return {
        pa.int64(): [2**62, -(2**62), 0],
        pa.int32(): [2**31 - 1, -(2**31)],
        pa.float64(): [float("nan"), -1.0, 0.0],
        pa.string(): ["", " ", "Қазақ 😀 'q' \"q\" %s\\\n"],
        pa.date32(): [date(1900, 1, 1), date(2024, 2, 29), date(9000, 12, 31)],
        pa.timestamp("us"): [
            datetime(1900, 1, 1),
            datetime(2025, 3, 9, 2, 30),
            datetime(9000, 12, 31),
        ],
    }.get(dtype, [])
