"""Look up exchange rates into the bank's base currency."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from tallyhouse.functions.money import RATE_TYPE
from tallyhouse.operators.joins import lookup_as_of

BASE_CURRENCY = "KZT"


def with_exchange_rate(
    rows: DataFrame,
    rates: DataFrame,
    timestamp_column: str,
    currency_column: str = "currency",
    name: str = "rate",
) -> DataFrame:
    """Add each row's exchange rate as of ``timestamp_column`` in column ``name``, and the rate's ID in ``<name>_id``.

    The base currency has a rate of 1 and a null ID. If several rates are valid, the one with the latest ``valid_from``
    is used even if its value is null, with ties broken by highest ID. Inverse rates are not used.
    """
    rate_id_column = f"{name}_id"
    is_foreign_to_base = (col("to_currency") == BASE_CURRENCY) & (
        col("from_currency") != BASE_CURRENCY
    )
    rate_periods = rates.filter(is_foreign_to_base).select(
        col("from_currency").alias(currency_column),
        "valid_from",
        "valid_to",
        col("rate_id").alias(rate_id_column),
        col("rate").alias(name),
    )
    rate = when(
        col(currency_column) == BASE_CURRENCY, lit(1).cast(RATE_TYPE)
    ).otherwise(col(name))
    return lookup_as_of(
        rows, rate_periods, currency_column, timestamp_column, tiebreak=rate_id_column
    ).withColumn(name, rate)
