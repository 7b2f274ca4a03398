"""Process payroll batches: JSON arrays of payments to payees identified by national ID (``iin``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
)

from tallyhouse.bank import outcomes
from tallyhouse.bank.accounts import with_payee, with_sender
from tallyhouse.bank.odd_amounts import CENT, exact_sum
from tallyhouse.bank.rates import BASE_CURRENCY
from tallyhouse.functions import documents, is_true, or_zero
from tallyhouse.functions.money import MONEY_TYPE, parse_exact_money
from tallyhouse.operators.joins import lookup
from tallyhouse.sources.store import Store, open_store

# Prefix of every payroll description. The salary summary uses it to filter the ledger.
SALARY_KEYWORD = "salary"
DEFAULT_DESCRIPTION = "salary payment"

_PLAIN_DECIMAL_PATTERN = r"\A[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\z"


def explode_batches(requests: DataFrame) -> DataFrame:
    """Explode each batch into a header row (``line_no`` 0) and one row per array element, numbered from 1.

    If ``payments`` is not an array, only the header is emitted, with the original text in ``raw_payments``.
    ``amount_text`` is the element's amount if it is a number or a quoted plain decimal. ``amount`` is that value
    rounded to cents, or null if it overflows the ledger type. ``is_malformed`` flags any other non-null amount.
    """
    batches = requests.filter(col("kind") == outcomes.SALARY_BATCH)
    batches = batches.select(
        "seq", "requested_at", "from_account", "payments"
    ).distinct()
    parsed_payments = col("listed")
    header = array(lit(None).cast("variant"))
    lines = (
        documents.with_parsed_json(
            batches, listed=documents.preserve_number_text("payments", "amount")
        )
        .withColumn("listed", documents.elements(parsed_payments))
        .withColumns(
            {
                "is_array": parsed_payments.isNotNull(),
                "raw_payments": when(parsed_payments.isNull(), col("payments")),
            }
        )
        .select(
            "*",
            posexplode(coalesce(concat(header, parsed_payments), header)).alias(
                "line_no", "element"
            ),
        )
    )

    raw_amount = documents.field("element", "amount")
    raw_amount_text = documents.variant_to_text(raw_amount)
    raw_amount_type = documents.kind(raw_amount)
    quoted_amount = when(
        (raw_amount_type == "string") & raw_amount_text.rlike(_PLAIN_DECIMAL_PATTERN),
        raw_amount_text,
    )
    amount_text = coalesce(
        documents.get_number_text("element", "amount"), quoted_amount
    )
    raw_description = documents.variant_to_text(
        documents.field("element", "description")
    )
    description = (
        when(raw_description.isNull(), DEFAULT_DESCRIPTION)
        .when(raw_description.ilike(f"{SALARY_KEYWORD}%"), raw_description)
        .otherwise(concat(lit(f"{SALARY_KEYWORD} "), raw_description))
    )
    return lines.select(
        "seq",
        "line_no",
        "requested_at",
        "from_account",
        "is_array",
        "raw_payments",
        documents.variant_to_text(documents.field("element", "iin")).alias("iin"),
        amount_text.alias("amount_text"),
        is_true(amount_text.isNull() & (raw_amount_type != "null")).alias(
            "is_malformed"
        ),
        description.alias("description"),
    ).withColumn("amount", col("amount_text").try_cast(MONEY_TYPE))


def prepare_payroll_payments(requests: DataFrame, store: Store) -> DataFrame:
    """Prepare queued batches and their lines for settlement. Line 0 carries the funds check for the whole batch.

    The batch total is the exact sum of all amounts, payable or not. Lines use the base currency and bypass the
    daily limit check, but still count toward the limit. An amount that overflows the ledger type fails even if
    funds are sufficient.
    """
    accounts = store.read("bank_accounts")
    customers = store.read("bank_customers")
    is_batch = col("line_no") == 0
    has_balance = col("balance").isNotNull()
    lines = with_payee(
        with_sender(
            _with_payment_amounts(explode_batches(requests)), accounts, customers
        ),
        accounts,
        customers,
    )
    batch_rejection_reason = (
        when(col("source_id").isNull(), outcomes.BATCH_NO_ACCOUNT)
        .when(col("is_malformed"), outcomes.BATCH_BAD_PAYMENTS)
        .when(
            col("batch_is_unpayable") & has_balance, outcomes.BATCH_INSUFFICIENT_FUNDS
        )
    )
    line_rejection_reason = (
        when(col("target_id").isNull(), outcomes.NO_PAYEE)
        .when(col("amount_text").isNull(), outcomes.INVALID_AMOUNT)
        .when(col("status") != "active", outcomes.SENDER_INACTIVE)
        .when(col("is_unpayable") & has_balance, outcomes.INSUFFICIENT_FUNDS)
    )
    return (
        lines.filter(is_batch | batch_rejection_reason.isNull())
        .withColumns(
            {
                "kind": when(is_batch, outcomes.SALARY_BATCH).otherwise(
                    outcomes.SALARY_LINE
                ),
                "refusal": when(is_batch, batch_rejection_reason).otherwise(
                    line_rejection_reason
                ),
                "late_refusal": when(
                    ~is_batch & col("amount").isNull(), outcomes.TOO_LARGE
                ),
                "currency": lit(BASE_CURRENCY),
                "rate": lit(1),
                "value_kzt": col("amount"),
                "spend": col("amount"),
                "is_half_cent": col("debit") != col("credit"),
            }
        )
        .drop(
            "is_array",
            "raw_payments",
            "amount_text",
            "is_malformed",
            "is_unpayable",
            "batch_is_unpayable",
        )
    )


def _with_payment_amounts(lines: DataFrame) -> DataFrame:
    """Add each line's ``need``, ``debit`` and ``credit``, along with the batch-level total and flags.

    Rounding applies to the resulting balance, so a half cent rounds in favor of any account left with a positive balance.
    """
    is_batch = col("line_no") == 0
    cents = col("cents")
    exact_result = col("exact")
    # Each batch comes from a single input row, so its window partition always fits in one task.
    batch_window = Window.partitionBy("seq")
    unrepresentable_amount = when(cents.isNull(), col("amount_text"))
    lines_with_totals = lines.withColumn(
        "cents", parse_exact_money("amount_text")
    ).withColumns(
        {
            "need": when(is_batch, or_zero(F.sum(cents).over(batch_window))).otherwise(
                cents
            ),
            "odd": when(
                is_batch, collect_list(unrepresentable_amount).over(batch_window)
            ).when(unrepresentable_amount.isNotNull(), array(unrepresentable_amount)),
            "is_malformed": ~col("is_array") | F.max("is_malformed").over(batch_window),
        }
    )
    sum_terms = when(
        array_size("odd") > 0, array_append("odd", or_zero("need").cast("string"))
    )
    amount_columns = {
        "need": when(exact_result.isNull(), col("need")).otherwise(
            exact_result["need"]
        ),
        **{
            leg: when(
                ~is_batch, coalesce(cents, exact_result[leg].try_cast(MONEY_TYPE))
            )
            for leg in ("debit", "credit")
        },
        "is_unpayable": exact_result["is_unpayable"],
        "batch_is_unpayable": F.max(is_batch & exact_result["is_unpayable"]).over(
            batch_window
        ),
    }
    return (
        lines_with_totals.withColumn("exact", exact_sum(sum_terms))
        .withColumns(amount_columns)
        .drop("cents", "odd", "exact")
    )


def compute_rounding_corrections(
    payments: DataFrame, credits: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Return the corrected ``credit`` for paid lines whose half-cent rounding is wrong for the payee's actual balance."""
    join_keys = ["seq", "line_no"]
    half_cent_lines = (
        payments.filter("is_half_cent")
        .select(*join_keys, "debit", "credit")
        .join(credits, join_keys)
    )
    rounded_down = col("debit")
    has_nonnegative_balance = col("balance") + col("moved_before") + rounded_down >= 0
    corrected_credit = when(has_nonnegative_balance, rounded_down + CENT).otherwise(
        rounded_down
    )
    return (
        lookup(half_cent_lines, accounts.select("account_id", "balance"), "account_id")
        .filter(corrected_credit != col("credit"))
        .select(*join_keys, "account_id", corrected_credit.alias("credit"))
    )


def build_batch_results(journal: DataFrame) -> DataFrame:
    """Return each settled batch's ``outcome``, counts and ordered failures, as columns and as a JSON ``result``."""
    is_line = col("kind") == outcomes.SALARY_LINE
    is_failed = is_line & (col("outcome") != outcomes.SUCCESS)
    failure = struct(
        "line_no",
        struct("iin", outcomes.error_message().alias("error")).alias("detail"),
    )
    outcome = F.max(when(~is_line, col("outcome")))
    aggregates = {
        "successful_count": count_if(is_line & ~is_failed).cast("int"),
        "failed_count": count_if(is_failed).cast("int"),
        "failed_details": sort_array(collect_list(when(is_failed, failure)))["detail"],
    }
    completed_batch_aggregates = [
        when(outcome == outcomes.BATCH_DONE, value).alias(name)
        for name, value in aggregates.items()
    ]
    return (
        journal.filter(col("kind") != outcomes.TRANSFER)
        .groupBy("seq")
        .agg(outcome.alias("outcome"), *completed_batch_aggregates)
        .withColumn(
            "result",
            documents.build_json_object(
                outcome="outcome", **{name: name for name in aggregates}
            ),
        )
    )


def payroll_payment_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Explode payroll batches into lines with their payee account and salary description.

    Batches whose ``payments`` value is not a JSON array are written to ``payroll_quarantine``.
    """
    store = open_store(spark, data_dir, output_dir)
    if store.begin(
        "payroll_payment_lines",
        store.locations("payment_requests", "bank_accounts", "bank_customers"),
    ):
        lines = explode_batches(store.read("payment_requests")).filter(
            (col("line_no") > 0) | ~col("is_array")
        )
        lines = with_payee(
            lines, store.read("bank_accounts"), store.read("bank_customers")
        )
        destination = when(col("is_array"), "payroll_lines").otherwise(
            "payroll_quarantine"
        )
        store.route(
            lines.withColumn("destination", destination).withColumnRenamed(
                "target_id", "payee_account_id"
            ),
            "destination",
            {
                "payroll_lines": [
                    "seq",
                    "line_no",
                    "iin",
                    "amount",
                    "description",
                    "payee_account_id",
                ],
                "payroll_quarantine": [
                    "seq",
                    "requested_at",
                    "from_account",
                    "raw_payments",
                ],
            },
        )
        store.commit("payroll_payment_lines")
    return store.read("payroll_lines")
