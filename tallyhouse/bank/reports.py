"""The bank's regulatory reports, exposed as named views and as materialized views refreshed by settlement runs."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, desc, lag, when

from tallyhouse.bank.payroll import SALARY_KEYWORD
from tallyhouse.bank.rates import with_exchange_rate
from tallyhouse.bank.surveillance import activity_report
from tallyhouse.functions.dates import day_of, timestamp_ntz_literal
from tallyhouse.functions.money import mean, safe_divide, total
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.ordered import with_rank
from tallyhouse.plans.actions import run_concurrently
from tallyhouse.plans.views import MaterializedView, named_view
from tallyhouse.sources.store import Store, open_store, read_table, read_tables

REPORT_TIME = datetime(2025, 6, 30, 18)


def customer_balances(
    customers: DataFrame,
    accounts: DataFrame,
    rates: DataFrame,
    as_of: datetime = REPORT_TIME,
) -> DataFrame:
    """Return each account holder's total balance in the base currency, its percentage of the daily limit, and its rank.

    Accounts with no balance or exchange rate are excluded from the total. Customers with a null total rank first.
    """
    accounts_with_rates = with_exchange_rate(
        accounts.withColumn("as_of", timestamp_ntz_literal(as_of)), rates, "as_of"
    )
    totals = accounts_with_rates.groupBy("customer_id").agg(
        F.sum(col("balance").cast("decimal(19,2)") * col("rate")).alias("total_kzt")
    )
    daily_limit = col("daily_limit_kzt")
    summary = customers.join(totals, "customer_id").select(
        "customer_id",
        "full_name",
        "total_kzt",
        when(daily_limit > 0, 100 * safe_divide("total_kzt", daily_limit)).alias(
            "limit_util_pct"
        ),
    )
    return with_rank(summary, "rank_by_balance", "total_kzt")


def daily_volumes(ledger: DataFrame) -> DataFrame:
    """Aggregate count and volume by day and type, with a running total by day and growth over the previous row."""
    daily_totals = ledger.groupBy(day_of("created_at").alias("day"), "type").agg(
        F.count("*").alias("tx_count"),
        total("amount_kzt").alias("total_volume"),
        mean("amount_kzt").alias("avg_amount"),
    )
    # Unpartitioned windows are safe here: there is only one row per day and type, regardless of ledger size.
    running_total_window = Window.orderBy(asc_nulls_last("day"))
    lag_window = Window.orderBy(asc_nulls_last("day"), asc_nulls_last("type"))
    volume = col("total_volume")
    previous_volume = col("prev_day_total")
    return daily_totals.withColumns(
        {
            "running_total": F.sum(volume).over(running_total_window),
            "prev_day_total": lag(volume).over(lag_window),
        }
    ).withColumn(
        "growth_pct", safe_divide(100 * (volume - previous_volume), previous_volume)
    )


def salary_totals(ledger: DataFrame) -> DataFrame:
    """Count and sum of salary payments per day and paying account."""
    return (
        ledger.filter(col("description").ilike(f"{SALARY_KEYWORD}%"))
        .groupBy(
            day_of("created_at").alias("pay_date"),
            col("from_account_id").alias("company_account_id"),
        )
        .agg(
            F.count("*").alias("payments_count"),
            total("amount_kzt").alias("total_amount_kzt"),
        )
    )


_LEDGER_TABLES = ("bank_transactions",)
BALANCE_SUMMARY = MaterializedView(
    "customer_balance_summary",
    customer_balances,
    ("bank_customers", "bank_accounts", "exchange_rates"),
)
DAILY_REPORT = MaterializedView(
    "daily_transaction_report", daily_volumes, _LEDGER_TABLES
)
ACTIVITY_REPORT = MaterializedView(
    "suspicious_activity", activity_report, _LEDGER_TABLES
)
SALARY_SUMMARY = MaterializedView("salary_batch_summary", salary_totals, _LEDGER_TABLES)


def stage_reports(store: Store, as_of: datetime = REPORT_TIME) -> None:
    """Recompute all four reports from the store's tables and stage them for its next commit."""
    refresh_tasks = [
        partial(view.stage, store)
        for view in (DAILY_REPORT, ACTIVITY_REPORT, SALARY_SUMMARY)
    ]
    run_concurrently(
        store.spark,
        [partial(BALANCE_SUMMARY.stage, store, as_of=as_of), *refresh_tasks],
    )


@named_view
def customer_balance_summary(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORT_TIME
) -> DataFrame:
    """Publish each customer's total balance and bank-wide rank, using the exchange rates valid at ``as_of``."""
    return customer_balances(
        *read_tables(spark, data_dir, *BALANCE_SUMMARY.sources), as_of=as_of
    )


@named_view
def daily_transaction_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish count and volume per day and transaction type, with a running total and growth."""
    return daily_volumes(read_table(spark, data_dir, "bank_transactions"))


def salary_batch_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh the stored summary of salary payments per day and paying account."""
    return SALARY_SUMMARY.refresh(open_store(spark, data_dir, output_dir))


def largest_transactions(
    spark: SparkSession, data_dir: str, count: int = 100
) -> DataFrame:
    """Return the top ``count`` completed transactions by amount, with each sender's customer ID."""
    ledger, accounts = read_tables(
        spark, data_dir, "bank_transactions", "bank_accounts"
    )
    top_transactions = (
        ledger.filter((col("status") == "completed") & col("amount_kzt").isNotNull())
        .select("transaction_id", "created_at", "type", "from_account_id", "amount_kzt")
        .orderBy(desc("amount_kzt"), "transaction_id")
        .limit(count)
    )
    # Semi-join down to the few sender accounts first to avoid shuffling the accounts table.
    senders = lookup(
        accounts,
        top_transactions.select("from_account_id"),
        {"account_id": "from_account_id"},
        "left_semi",
    )
    return lookup(
        top_transactions,
        senders.select("account_id", "customer_id"),
        {"from_account_id": "account_id"},
    )
