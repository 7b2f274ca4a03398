"""Text formatting and labelling."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    collate,
    concat,
    format_string,
    lit,
    lower,
    upper,
    when,
)

from tallyhouse.functions import ColumnOrName, as_column

SIZE_UNITS = ("bytes", "kB", "MB", "GB", "TB")


def full_name() -> Column:
    """Concatenate ``first_name`` and ``last_name`` with a space, returning null if either is null."""
    return concat("first_name", lit(" "), "last_name")


def lower_case(text: ColumnOrName) -> Column:
    """Lowercase text using Unicode rules. Plain ``lower`` uses the JVM locale, which may map I to a dotless i."""
    return collate(lower(collate(text, "UNICODE")), "UTF8_BINARY")


def upper_case(text: ColumnOrName) -> Column:
    """Uppercase text using Unicode rules, regardless of the JVM locale."""
    return collate(upper(collate(text, "UNICODE")), "UTF8_BINARY")


def fill_template(template: str, *values: ColumnOrName) -> Column:
    """Substitute a value for each ``%s`` in the template, formatting nulls as empty strings."""
    string_values = [
        coalesce(as_column(value).cast("string"), lit("")) for value in values
    ]
    return format_string(template, *string_values)


def assign_tier(
    value: ColumnOrName, thresholds: Mapping[str, int], default: str
) -> Column:
    """Return the first label whose threshold the value exceeds, or ``default`` if none match or the value is null."""
    cases = [
        when(as_column(value) > threshold, label)
        for label, threshold in thresholds.items()
    ]
    return coalesce(*cases, lit(default))


def format_byte_size(size_bytes: ColumnOrName) -> Column:
    """Format a byte count as an integer in the smallest unit that keeps it under 10240."""
    cases = []
    for power, unit in enumerate(SIZE_UNITS):
        scaled_size = F.round(as_column(size_bytes) / 1024**power).cast("bigint")
        label = concat(scaled_size.cast("string"), lit(f" {unit}"))
        cases.append(
            label if unit == SIZE_UNITS[-1] else when(scaled_size < 10 * 1024, label)
        )
    return coalesce(*cases)
