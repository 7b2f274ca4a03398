"""Arbitrary-precision sums for the rare amounts that do not fit a money column: fractional cents and huge values."""

from __future__ import annotations

import sys
from decimal import (
    MAX_EMAX,
    MAX_PREC,
    MIN_EMIN,
    ROUND_CEILING,
    ROUND_FLOOR,
    Context,
    Decimal,
    localcontext,
)

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

CENT = Decimal("0.01")
_BALANCE_UPPER_BOUND = 10**35
_ROUNDED_FIELDS = ("need", "debit", "credit")

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def exact_sum(numeric_strings: Column) -> Column:
    """Sum an array of numeric strings exactly and return a struct of amounts rounded to cents, or null for null input.

    ``need`` is the minimum balance that covers the sum. ``debit`` and ``credit`` round to the nearest cent, with ties
    rounded down and up respectively. If the sum is outside the supported balance range, all three are null and
    ``is_unpayable`` is true unless the sum is negative.
    """
    fields = ", ".join(f"{name} decimal(38,2)" for name in _ROUNDED_FIELDS)
    return arrow_udf(_compute_exact_sums, f"{fields}, is_unpayable boolean")(
        numeric_strings
    )


def _compute_exact_sums(arrays: pa.Array) -> pa.Array:
    result_type = pa.struct(
        {
            **dict.fromkeys(_ROUNDED_FIELDS, pa.decimal128(38, 2)),
            "is_unpayable": pa.bool_(),
        }
    )
    with localcontext(Context(prec=MAX_PREC, Emax=MAX_EMAX, Emin=MIN_EMIN, traps=[])):
        return pa.array(
            [
                _round_to_cents(sum(map(Decimal, values))) if values else None
                for values in arrays.to_pylist()
            ],
            result_type,
        )


def _round_to_cents(amount: Decimal) -> tuple:
    if not abs(amount) < _BALANCE_UPPER_BOUND:
        return None, None, None, not amount < 0
    debit = (amount - CENT / 2).quantize(CENT, ROUND_CEILING)
    credit = (amount + CENT / 2).quantize(CENT, ROUND_FLOOR)
    return amount.quantize(CENT, ROUND_CEILING), debit, credit, False
