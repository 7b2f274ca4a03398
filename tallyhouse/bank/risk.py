"""Risk scores learned from the ledger: transaction failure prediction and anomaly detection."""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    floor,
    get,
    greatest,
    hour,
    lit,
    log,
    log10,
    log1p,
    struct,
    try_divide,
    when,
)

from tallyhouse.bank.rates import BASE_CURRENCY
from tallyhouse.functions import or_zero
from tallyhouse.functions.dates import timestamp_ntz_literal
from tallyhouse.operators.joins import lookup, union_all
from tallyhouse.plans.lineage import materialize, scratch_scope
from tallyhouse.sources import files
from tallyhouse.sources.store import open_store, read_tables

NUM_HASHED_FEATURES = 1024

HOURS_PER_BAND = 4
# An account's own history outweighs its peer group's once it has more transactions than this.
PEER_WEIGHT = 5
# Variance floor. Without it, an account that always sends one amount would score any other as infinitely anomalous.
MIN_VARIANCE = 0.05


def _failure_features() -> dict[str, Column]:
    """Return the features available at transaction creation. Feature hashing handles null and unseen values."""
    amount = coalesce(
        "amount_kzt", when(col("currency") == BASE_CURRENCY, col("amount"))
    ).cast("double")
    return {
        "type": col("type"),
        "currency": col("currency"),
        "time_of_day": floor(hour("created_at") / 3).cast("string"),
        "magnitude": F.round(log10(F.abs(amount) + 1), 1),
        "lacks_amount": amount.isNull().cast("double"),
    }


def train_failure_model(training_df: DataFrame) -> PipelineModel:
    """Fit a logistic regression that predicts ``is_failed``.

    The features have low cardinality, so one scan aggregates the ledger into weighted rows for the solver to
    iterate over. A pseudo-count of 0.5 per label keeps the fit defined when one or both classes are missing.
    """
    features = _failure_features()
    weighted_df = training_df.groupBy(
        *[expr.alias(name) for name, expr in features.items()],
        col("is_failed").cast("double").alias("label"),
    ).agg(count("*").cast("double").alias("weight"))
    prior_df = training_df.sparkSession.range(2, numPartitions=1).select(
        col("id").cast("double").alias("label"), lit(0.5).alias("weight")
    )
    stages = [
        FeatureHasher(
            inputCols=list(features),
            outputCol="features",
            numFeatures=NUM_HASHED_FEATURES,
        ),
        LogisticRegression(weightCol="weight", regParam=0.002, tol=1e-5),
    ]
    with scratch_scope(training_df.sparkSession):
        return Pipeline(stages=stages).fit(
            materialize(union_all([weighted_df, prior_df]))
        )


def score_failures(model: PipelineModel, ledger: DataFrame) -> DataFrame:
    """Add ``score``, the predicted probability that the transaction fails."""
    predictions = model.transform(ledger.withColumns(_failure_features()))
    return predictions.select(
        *ledger.columns, vector_to_array("probability")[1].alias("score")
    )


def evaluate_failure_scores(scores: DataFrame) -> DataFrame:
    """Return one row of metrics for ``score`` against ``is_failed``; ``auc`` is null unless both classes occur."""
    label, weight = col("label"), col("count")
    score_counts = materialize(
        scores.groupBy("score", col("is_failed").cast("double").alias("label")).count()
    )
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="score", weightCol="count", numBins=0
    )
    auc = (
        evaluator.evaluate(score_counts)
        if score_counts.select(label).distinct().count() == 2
        else None
    )
    metrics = {
        "failure_share": label,
        "mean_score": col("score"),
        "brier_score": (col("score") - label) ** 2,
    }
    return score_counts.agg(
        or_zero(F.sum(weight)).alias("scored_rows"),
        *[
            (F.sum(weight * expr) / F.sum(weight)).alias(name)
            for name, expr in metrics.items()
        ],
        lit(auc).cast("double").alias("auc"),
    )


def transaction_failure_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    split_at: datetime = datetime(2025, 6, 1),
) -> DataFrame:
    """Train a failure model on the transactions before ``split_at`` and score the later ones.

    Scoring uses the saved model. Evaluation metrics are written to ``failure_model_quality``.
    """
    store = open_store(spark, data_dir, output_dir)
    finished_df = store.read("bank_transactions").filter(
        col("status").isin("completed", "failed")
    )
    finished_df = finished_df.withColumn("is_failed", col("status") == "failed")
    is_training = col("created_at") < timestamp_ntz_literal(split_at)

    model_dir = files.join("failure_model", uuid.uuid4().hex)
    train_failure_model(finished_df.filter(is_training)).save(
        files.join(store.root, model_dir)
    )
    store.definitions["failure_model"] = {
        "folder": model_dir,
        "trained_before": split_at.isoformat(),
    }

    scores = score_failures(
        PipelineModel.load(files.join(store.root, model_dir)),
        finished_df.filter(~is_training),
    )
    scores = store.replace(
        "failure_scores", scores.select("transaction_id", "is_failed", "score")
    )
    with scratch_scope(spark):
        store.replace("failure_model_quality", evaluate_failure_scores(scores))
    store.commit()
    return scores


def compute_anomaly_scores(ledger: DataFrame, accounts: DataFrame) -> DataFrame:
    """Score each outgoing transaction against the other transactions of its account.

    Each component is a surprisal in nats: the amount under a log-normal fit, the time of day under the account's
    frequency for that time band, and an otherwise unseen payee under its rate of one-off payees. Statistics
    are leave-one-out, so an outlier cannot mask itself by skewing them. Accounts with little history are
    smoothed toward their peer group, the accounts in the same currency.
    """
    log_amount = col("size")
    band = col("band")
    bands = range(24 // HOURS_PER_BAND)
    outgoing_df = ledger.dropna(subset="from_account_id").select(
        "transaction_id",
        col("from_account_id").alias("account_id"),
        "to_account_id",
        log1p(F.abs(col("amount_kzt").cast("double"))).alias("size"),
        floor(hour("created_at") / HOURS_PER_BAND).cast("int").alias("band"),
    )
    agg_exprs = {
        "sized": count(log_amount),
        "size_sum": or_zero(F.sum(log_amount)),
        "size_squares": or_zero(F.sum(log_amount * log_amount)),
        "timed": count(band),
        **{f"band_{index}": count_if(band == index) for index in bands},
        "addressed": count("to_account_id"),
        "one_offs": (count("to_account_id") == 1).cast("bigint"),
    }
    sum_exprs = [F.sum(name).alias(name) for name in agg_exprs]
    keys = ["account_id", "to_account_id"]
    payee_stats = materialize(
        outgoing_df.groupBy(*keys).agg(
            *[expr.alias(name) for name, expr in agg_exprs.items()]
        )
    )
    account_stats = payee_stats.groupBy("account_id").agg(*sum_exprs)
    account_stats = account_stats.join(
        accounts.select("account_id", "currency"), "account_id", "left"
    )
    peer_stats = account_stats.groupBy("currency").agg(
        struct(*sum_exprs).alias("peers")
    )
    enriched_df = lookup(
        outgoing_df,
        lookup(account_stats, peer_stats, "currency", nulls_match=True),
        "account_id",
    )
    enriched_df = lookup(
        enriched_df,
        payee_stats.filter(col("one_offs") == 1).select(*keys),
        keys,
        found="is_new_payee",
    )

    def smoothed_mean(
        sum_col: str, current_value: Column | int, count_col: str
    ) -> Column:
        """Return the account's leave-one-out mean of a statistic, smoothed toward the peer group mean."""
        peer_mean = try_divide(f"peers.{sum_col}", f"peers.{count_col}")
        return (col(sum_col) - current_value + PEER_WEIGHT * peer_mean) / (
            col(count_col) - 1 + PEER_WEIGHT
        )

    mean = smoothed_mean("size_sum", log_amount, "sized")
    variance = greatest(
        smoothed_mean("size_squares", log_amount * log_amount, "sized") - mean**2,
        lit(MIN_VARIANCE),
    )
    band_frequency = get(
        array(*[smoothed_mean(f"band_{index}", 1, "timed") for index in bands]), band
    )
    components = {
        "amount_score": (log_amount - mean) ** 2 / (2 * variance),
        "hour_score": -log(band_frequency),
        "payee_score": when(
            col("is_new_payee"), -log(smoothed_mean("one_offs", 1, "addressed"))
        ),
    }
    scores = enriched_df.select(
        "transaction_id",
        "account_id",
        *[or_zero(expr).alias(name) for name, expr in components.items()],
    )
    return scores.withColumn("score", sum(map(col, components)))


def unusual_transaction_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score transactions by how far their amount, hour and payee deviate from the sender's history."""
    return compute_anomaly_scores(
        *read_tables(spark, data_dir, "bank_transactions", "bank_accounts")
    )
