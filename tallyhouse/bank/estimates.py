"""Sketch-based ledger statistics. Tasks shuffle fixed-size sketches instead of raw rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    when,
)

from tallyhouse.functions.dates import day_of
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.profiles import find_frequent_values
from tallyhouse.sources.store import read_table

# 2^15 HyperLogLog registers give a standard error of 0.6%.
SKETCH_BITS = 15
ACTIVITY_DAYS = 30

QUANTILES = {"p50_kzt": 0.5, "p90_kzt": 0.9, "p99_kzt": 0.99}
# The relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
# Amounts below this round-trip through a double without losing cent precision.
_MAX_EXACT_DOUBLE_AMOUNT = 10**13


def approx_daily_active_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct sending accounts per day and over a trailing 30-day window."""
    outgoing = read_table(spark, data_dir, "bank_transactions").dropna(
        subset=["created_at", "from_account_id"]
    )
    daily_sketches = outgoing.groupBy(day_of("created_at").alias("day")).agg(
        count("*").alias("tx_count"),
        hll_sketch_agg("from_account_id", SKETCH_BITS).alias("senders"),
    )
    # Explode each daily sketch into every trailing window that includes that day.
    is_current_day = col("age") == 0
    return (
        daily_sketches.withColumn("age", explode(lit(list(range(ACTIVITY_DAYS)))))
        .groupBy(date_add("day", "age").alias("day"))
        .agg(
            F.max(when(is_current_day, col("tx_count"))).alias("tx_count"),
            F.max(when(is_current_day, hll_sketch_estimate("senders"))).alias(
                "active_accounts"
            ),
            hll_sketch_estimate(hll_union_agg("senders")).alias("active_accounts_30d"),
        )
        .filter(col("tx_count").isNotNull())
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of amounts per type and currency. Each is an actual ledger amount."""
    ledger = read_table(spark, data_dir, "bank_transactions").dropna(
        subset="amount_kzt"
    )
    keys = ["type", "currency"]
    amount = col("amount_kzt")
    approx_quantiles = percentile_approx(
        amount.cast("double"), list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    estimates = ledger.groupBy(*keys).agg(
        count("*").alias("tx_count"), approx_quantiles.alias("rough")
    )
    # The sketch stores doubles, which lose cent precision on rare, very large amounts, so look up their exact values.
    large_amounts = ledger.filter(
        (amount >= _MAX_EXACT_DOUBLE_AMOUNT) | (amount <= -_MAX_EXACT_DOUBLE_AMOUNT)
    )
    agg_exprs = [
        F.min(when(amount.cast("double") == col("rough")[index], amount)).alias(name)
        for index, name in enumerate(QUANTILES)
    ]
    exact_amounts = (
        lookup(large_amounts, estimates, keys, "inner", nulls_match=True)
        .groupBy(*keys)
        .agg(*agg_exprs)
    )
    quantiles = [
        coalesce(
            name, col("rough")[index].try_cast(ledger.schema["amount_kzt"].dataType)
        ).alias(name)
        for index, name in enumerate(QUANTILES)
    ]
    return lookup(estimates, exact_amounts, keys, nulls_match=True).select(
        *keys, "tx_count", *quantiles
    )


def approx_heavy_senders(
    spark: SparkSession, data_dir: str, share: float = 0.01
) -> DataFrame:
    """Find the accounts that send more than ``share`` of all transactions, without counting every sender."""
    ledger = read_table(spark, data_dir, "bank_transactions")
    return find_frequent_values(ledger, "from_account_id", share).toDF(
        "account_id", "estimated_count"
    )
