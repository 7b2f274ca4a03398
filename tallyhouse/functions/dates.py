"""Calendar arithmetic on dates and ``timestamp_ntz`` values, independent of the session time zone."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    dayofmonth,
    hour,
    lit,
    make_dt_interval,
    month,
    year,
)

from tallyhouse.functions import ColumnOrName, as_column


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal. ``F.lit`` would shift the value by the system time zone."""
    return lit(timestamp.isoformat(sep=" ")).cast("timestamp_ntz")


def day_of(timestamp: ColumnOrName) -> Column:
    """Cast a timestamp to a date. Comparisons on it are pushed down to the Parquet scan as range filters."""
    return as_column(timestamp).cast("date")


def epoch_micros(timestamp: ColumnOrName) -> Column:
    """Return microseconds since the Unix epoch. ``unix_micros`` would depend on the session time zone."""
    elapsed = as_column(timestamp) - timestamp_ntz_literal(datetime(1970, 1, 1))
    return call_function("div", elapsed, lit(timedelta(microseconds=1)))


def truncate_to_hour(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to the hour. ``date_trunc`` would depend on the session time zone."""
    return day_of(timestamp).cast("timestamp_ntz") + make_dt_interval(
        hours=hour(timestamp)
    )


def whole_years_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of full years from ``start`` to ``end``, negative if ``end`` is earlier."""

    def to_yyyymmdd(date_col: ColumnOrName) -> Column:
        return (
            year(date_col).cast("bigint") * 10_000
            + month(date_col) * 100
            + dayofmonth(date_col)
        )

    return ((to_yyyymmdd(end) - to_yyyymmdd(start)) / 10_000).cast("int")
