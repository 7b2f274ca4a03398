"""Column expressions for money, text, dates and JSON. All of them run inside the JVM."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit

ColumnOrName = Column | str


def as_column(col: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(col) if isinstance(col, str) else col


def is_true(condition: ColumnOrName) -> Column:
    """Coalesce a null condition to false, so that its negation selects all other rows."""
    return coalesce(condition, lit(False))


def or_zero(col: ColumnOrName) -> Column:
    """Coalesce null to zero. The zero is a tinyint, so it never widens the column's numeric type."""
    return coalesce(col, lit(0).cast("tinyint"))
