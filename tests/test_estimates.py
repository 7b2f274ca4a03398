"""Tests for the error bounds of approximate aggregates and for model quality on unseen data."""

import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta
from statistics import fmean

import pytest

from tallyhouse import bank
from tallyhouse.sources.store import read_table
from tests.support.scenarios import START, account
from tests.support.tables import read_rows, write_tables


@pytest.fixture(params=["large", "rough"])
def data_dir(request, data_root, rough_dir):
    return rough_dir if request.param == "rough" else str(data_root / "sf0.1")


def area_under_curve(positives, negatives):
    negatives = sorted(negatives)
    return fmean(
        bisect_left(negatives, s) + bisect_right(negatives, s) for s in positives
    ) / (2 * len(negatives))


def test_approx_active_accounts_are_within_tolerance(spark, data_dir):
    senders_by_day = defaultdict(list)
    for row in read_rows(data_dir, "bank_transactions"):
        if row["created_at"] and row["from_account_id"] is not None:
            senders_by_day[row["created_at"].date()].append(row["from_account_id"])
    actual = bank.approx_daily_active_accounts(spark, data_dir).collect()
    assert {row.day: row.tx_count for row in actual} == {
        day: len(senders) for day, senders in senders_by_day.items()
    }
    for row in actual:
        senders_30d = {
            sender
            for days_ago in range(30)
            for sender in senders_by_day.get(row.day - timedelta(days_ago), ())
        }
        assert row.active_accounts == pytest.approx(
            len(set(senders_by_day[row.day])), rel=0.03
        )
        assert row.active_accounts_30d == pytest.approx(len(senders_30d), rel=0.03)


def test_approx_quantiles_are_observed_values_within_rank_error(spark, data_dir):
    amounts_by_group = defaultdict(list)
    for row in read_rows(data_dir, "bank_transactions"):
        if row["amount_kzt"] is not None:
            amounts_by_group[row["type"], row["currency"]].append(row["amount_kzt"])
    actual = bank.approx_amount_quantiles(spark, data_dir).collect()
    assert {row[:2]: row.tx_count for row in actual} == {
        group: len(values) for group, values in amounts_by_group.items()
    }
    for row in actual:
        values, tolerance = sorted(amounts_by_group[row[:2]]), 0.001 * row.tx_count + 1
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[3:]):
            min_rank = bisect_left(values, estimate) + 1
            max_rank = bisect_right(values, estimate)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * row.tx_count
                <= max_rank + tolerance
            )


def test_heavy_senders_are_found_with_exact_counts(spark, data_dir):
    counts = Counter(
        row["from_account_id"] for row in read_rows(data_dir, "bank_transactions")
    )
    del counts[None]
    heavy_hitters = {
        sender: count
        for sender, count in counts.most_common(100)
        if count > counts.total() / 100
    }
    assert (
        heavy_hitters
        and dict(bank.approx_heavy_senders(spark, data_dir).collect()) == heavy_hitters
    )


def test_failure_model_auc_and_calibration_on_holdout(spark, data_root, output_dir):
    scores = bank.transaction_failure_model(
        spark, str(data_root / "sf0.01"), output_dir
    ).collect()
    auc = area_under_curve(
        *(
            [row.score for row in scores if row.is_failed == label]
            for label in (True, False)
        )
    )
    assert auc > 0.7
    assert fmean(row.score for row in scores) == pytest.approx(
        fmean(row.is_failed for row in scores), abs=0.01
    )
    metrics = read_table(spark, output_dir, "failure_model_quality").first()
    assert (metrics.scored_rows, metrics.auc) == (len(scores), pytest.approx(auc))


def test_failure_model_scores_null_and_unseen_values_without_history(spark, tmp_path):
    transactions = [
        {"transaction_id": 1, "status": "failed", "created_at": START},
        {
            "transaction_id": 2,
            "status": "completed",
            "created_at": START,
            "type": "new",
            "amount_kzt": -(10**15),
        },
        {"transaction_id": 3, "status": "pending", "created_at": START},
        {"transaction_id": 4, "status": "failed"},
    ]
    scores = bank.transaction_failure_model(
        spark, write_tables(tmp_path, bank_transactions=transactions)
    ).collect()
    assert sorted(row.transaction_id for row in scores if 0 <= row.score <= 1) == [1, 2]


def test_anomalous_transactions_score_highest(spark, tmp_path):
    """Typical amount, hour and payees vary by account, so no fixed threshold can detect the injected anomalies."""
    rng = random.Random(9)
    transactions = []
    labels = {}
    for sender in range(1, 21):
        typical_amount = 10 ** rng.uniform(2, 6)
        typical_hour = rng.randrange(24)
        for anomaly in ["amount_score", "hour_score", "payee_score"] + [None] * 60:
            labels[len(transactions)] = anomaly
            transactions.append(
                {
                    "transaction_id": len(transactions),
                    "from_account_id": sender,
                    "to_account_id": (
                        999 if anomaly == "payee_score" else sender + rng.randrange(3)
                    ),
                    "amount_kzt": round(
                        typical_amount
                        * rng.uniform(0.8, 1.25)
                        * (30 if anomaly == "amount_score" else 1)
                    ),
                    "created_at": START
                    + timedelta(
                        rng.randrange(60),
                        hours=typical_hour + 12 * (anomaly == "hour_score"),
                    ),
                }
            )
    transactions += [
        {"transaction_id": -1, "from_account_id": 77},
        {"transaction_id": -2},
    ]
    data_dir = write_tables(
        tmp_path,
        bank_transactions=transactions,
        bank_accounts=[account(n, 0) for n in range(1, 21)],
    )
    scores = {
        row.transaction_id: row
        for row in bank.unusual_transaction_scores(spark, data_dir).collect()
    }
    assert scores.pop(-1).score == 0 and scores.keys() == labels.keys()
    normal_scores = [
        scores[row_id].score for row_id, anomaly in labels.items() if not anomaly
    ]
    anomalies = {row_id: anomaly for row_id, anomaly in labels.items() if anomaly}
    assert (
        area_under_curve([scores[row_id].score for row_id in anomalies], normal_scores)
        > 0.99
    )
    assert all(
        scores[row_id][anomaly] > scores[row_id].score / 2
        for row_id, anomaly in anomalies.items()
    )
