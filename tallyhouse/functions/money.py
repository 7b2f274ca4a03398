"""Exact decimal arithmetic. Values are rounded only once, using HALF_UP (ties round away from zero)."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    length,
    lit,
    nullif,
    regexp_extract,
    replace,
    rtrim,
    substring_index,
    try_divide,
    when,
)

from tallyhouse.functions import ColumnOrName, as_column, or_zero

MONEY_TYPE = "decimal(18,2)"
RATE_TYPE = "decimal(18,6)"
TOTAL_TYPE = "decimal(38,2)"


def total(amount: ColumnOrName) -> Column:
    """Aggregate function: return the sum of an amount, or null if there are no non-null values."""
    return F.sum(amount).cast(TOTAL_TYPE)


def round_to_cents(amount: ColumnOrName) -> Column:
    """Round an amount to two decimal places."""
    return F.round(amount, 2).cast(TOTAL_TYPE)


def parse_exact_money(number: ColumnOrName, money_type: str = MONEY_TYPE) -> Column:
    """Parse a numeric string as ``money_type``, returning null if it cannot be represented exactly."""
    number = as_column(number)
    mantissa = regexp_extract(number, "[0-9.]+", 0)
    num_digits = length(rtrim(replace(mantissa, lit(".")), lit("0")))
    exponent = or_zero(
        nullif(regexp_extract(number, "[eE](.+)", 1), lit("")).try_cast("int")
    )
    scale = num_digits - length(substring_index(mantissa, ".", 1)) - exponent
    return when((num_digits == 0) | (scale <= 2), number.try_cast(money_type))


def multiply_exact(amount: ColumnOrName, factor: str | Decimal) -> Column:
    """Multiply an amount by a constant, using a decimal literal to avoid floating-point error."""
    return as_column(amount) * lit(Decimal(factor))


def divide(amount: ColumnOrName, divisor: ColumnOrName, places: int = 2) -> Column:
    """Divide an amount (up to five decimal places) by an integer, returning null if the divisor is zero.

    Spark rounds a high-precision quotient to six places, so rounding again would turn 0.0049999 into 0.01.
    Subtracting the remainder first gives an exact quotient with ``places + 1`` decimals and avoids double rounding.
    """
    amount = as_column(amount).cast("decimal(36,5)")
    divisor = nullif(as_column(divisor), lit(0)).cast("decimal(20,0)")
    modulus = divisor * lit(Decimal(1).scaleb(-places - 1))
    return F.round((amount - amount % modulus) / divisor, places)


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide as doubles, returning null if ``denominator`` is zero."""
    return try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def mean(amount: ColumnOrName) -> Column:
    """Aggregate function: return the mean as a double, using the exact sum so it is independent of row order."""
    return safe_divide(F.sum(amount), count(amount))
