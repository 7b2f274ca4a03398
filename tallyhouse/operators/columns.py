"""Schema evolution and assignment casts. Column defaults are SQL expressions stored in column metadata."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    expr,
    inline,
    lit,
    struct,
    when,
)
from pyspark.sql.types import (
    DataType,
    DecimalType,
    FractionalType,
    IntegralType,
    StructField,
    StructType,
)

from tallyhouse.errors import SchemaMismatch

_DEFAULT_METADATA_KEY = "default"


def get_column_default(field: StructField) -> Column:
    """Return the column's default expression, or null if it has none."""
    return expr(field.metadata.get(_DEFAULT_METADATA_KEY, "NULL"))


def cast_for_assignment(
    rows: DataFrame, value: Column, target_type: DataType, strict: bool = True
) -> Column:
    """Cast an expression over ``rows`` for assignment to a column of ``target_type``.

    Fractional values are rounded for integral types, where a plain cast would truncate them. A value that
    cannot be cast fails the job, or becomes null if ``strict`` is false.
    """
    if isinstance(target_type, IntegralType) and isinstance(
        rows.select(value).schema[0].dataType, FractionalType
    ):
        value = F.round(value)
    return value.cast(target_type) if strict else value.try_cast(target_type)


def conform_to_schema(rows: DataFrame, schema: StructType) -> DataFrame:
    """Conform ``rows`` to ``schema``, filling missing columns with defaults and preserving explicit nulls."""
    source_types = {field.name: field.dataType for field in rows.schema}
    unknown_columns = sorted(source_types.keys() - set(schema.names))
    if unknown_columns:
        raise SchemaMismatch(f"the table has no columns {unknown_columns}")
    columns = []
    for field in schema:
        value = (
            col(field.name) if field.name in source_types else get_column_default(field)
        )
        if source_types.get(field.name) != field.dataType:
            value = cast_for_assignment(rows, value, field.dataType)
        columns.append(value.alias(field.name, metadata=field.metadata))
    return rows.select(*columns)


def widen_decimals(schema: StructType, source_schema: StructType) -> StructType:
    """Widen each decimal column to its precision in ``source_schema``, if that is greater and the scales match."""
    source_types = {
        field.name: field.dataType
        for field in source_schema
        if isinstance(field.dataType, DecimalType)
    }

    def widen_type(field: StructField) -> DataType:
        current = field.dataType
        incoming = source_types.get(field.name)
        is_compatible = (
            incoming is not None
            and isinstance(current, DecimalType)
            and incoming.scale == current.scale
        )
        return (
            incoming
            if is_compatible and incoming.precision > current.precision
            else current
        )

    return StructType(
        [
            StructField(field.name, widen_type(field), True, field.metadata)
            for field in schema
        ]
    )


def add_column(
    rows: DataFrame, name: str, data_type: str, default: str | None = None
) -> DataFrame:
    """Add a column if it does not exist. The default backfills existing rows and applies to future inserts."""
    if name in rows.columns:
        return rows
    rows = rows.withColumn(name, expr(default or "NULL").cast(data_type))
    return set_default(rows, name, default) if default else rows


def set_default(rows: DataFrame, name: str, default: str) -> DataFrame:
    """Set a column's default for future inserts. Existing values, including nulls, are unchanged."""
    return rows.withMetadata(
        name, {**rows.schema[name].metadata, _DEFAULT_METADATA_KEY: default}
    )


def change_types(
    rows: DataFrame, types: Mapping[str, str], using: Mapping[str, Column] | None = None
) -> tuple[DataFrame, DataFrame]:
    """Cast columns to new types, optionally through ``using`` expressions. Values that cannot be cast become null.

    Returns the converted rows and a cast failure report: the row's first column, ``column_name`` and ``old_value``.
    """
    converted = {
        name: cast_for_assignment(
            rows,
            (using or {}).get(name, col(name)),
            DataType.fromDDL(type_ddl),
            strict=False,
        )
        for name, type_ddl in types.items()
    }
    cast_failures = [
        when(
            col(name).isNotNull() & value.isNull(),
            struct(
                lit(name).alias("column_name"),
                col(name).cast("string").alias("old_value"),
            ),
        )
        for name, value in converted.items()
    ]
    report = rows.select(rows.columns[0], inline(array_compact(array(*cast_failures))))
    return replace_column_values(rows, converted), report


def replace_column_values(rows: DataFrame, values: Mapping[str, Column]) -> DataFrame:
    """Replace the values of existing columns in a single projection, preserving column order and defaults."""
    unknown_columns = sorted(values.keys() - set(rows.columns))
    if unknown_columns:
        raise SchemaMismatch(f"the table has no columns {unknown_columns}")
    return rows.select(
        *[
            values.get(field.name, col(field.name)).alias(
                field.name, metadata=field.metadata
            )
            for field in rows.schema
        ]
    )
