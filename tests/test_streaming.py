"""Tests that streaming results match batch results regardless of arrival order, batch boundaries and restarts."""

import os
import random
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tallyhouse import streaming
from tallyhouse.jobs import plain_sql
from tallyhouse.operators.joins import within_range
from tallyhouse.sources.store import Store
from tests.support.compare import assert_matches_sql, collect_sorted, count_scanned_rows
from tests.support.scenarios import START, account, make_high_contention_bank, transfer
from tests.support.serial_bank import SerialBank
from tests.support.tables import add_file, read_rows, write_tables

STREAMED_TABLES = {
    "stream_daily_totals": "bank_transactions",
    "stream_daily_limit_usage": "bank_transactions",
    "stream_suspicious_alerts": "bank_transactions",
    "stream_committed_changes": "change_log",
    "stream_audit_failures": "audit_log",
    "stream_request_intake": "payment_requests",
}


def crash_after_commit(monkeypatch, job, *args, **kwargs):
    """Fail a streaming job between the store commit and Spark's checkpoint commit, so the batch replays on restart."""
    original_commit = Store.commit

    def commit_then_raise(*commit_args):
        original_commit(*commit_args)
        raise RuntimeError("stopped for the test")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped for the test"
    ):
        patch.setattr(Store, "commit", commit_then_raise)
        job(*args, **kwargs)


@pytest.mark.parametrize("name, table", STREAMED_TABLES.items())
def test_stream_matches_batch_after_out_of_order_input_and_restart(
    spark, rough_dir, tmp_path, monkeypatch, name, table
):
    job = getattr(streaming, name)
    output_dir = str(tmp_path / "output")
    rows = read_rows(rough_dir, table)
    random.Random(1).shuffle(rows)
    static_tables = {
        table_name: read_rows(rough_dir, table_name)
        for table_name in ("bank_accounts", "bank_customers")
    }
    data_dir = write_tables(tmp_path, **static_tables, **{table: rows[0::3]})
    crash_after_commit(monkeypatch, job, spark, data_dir, output_dir)

    add_file(data_dir, table, rows[1::3])
    add_file(data_dir, table, rows[2::3])
    assert_matches_sql(
        job(spark, data_dir, output_dir, files_per_batch=1), plain_sql()[name], data_dir
    )
    assert Store(spark, output_dir).version == 3
    if name == "stream_audit_failures":
        archive_df = spark.read.parquet(str(Path(output_dir, "audit_by_date")))
        expected = [
            (row["log_id"], row["changed_at"] and row["changed_at"].date())
            for row in rows
        ]
        assert collect_sorted(archive_df.select("log_id", "day")) == sorted(expected)


def test_late_rollback_retracts_emitted_changes(spark, tmp_path, output_dir):
    def make_log_entry(seq, op):
        return {
            "seq": seq,
            "txn_id": 1,
            "op": op,
            "account_id": 5,
            "amount": 10,
            "logged_at": START,
        }

    data_dir = write_tables(
        tmp_path, change_log=[make_log_entry(1, "add"), make_log_entry(3, "commit")]
    )
    assert collect_sorted(
        streaming.stream_committed_changes(spark, data_dir, output_dir)
    ) == [(1, 1, "add", 5, 10, 3)]
    add_file(data_dir, "change_log", [make_log_entry(2, "rollback")])
    assert streaming.stream_committed_changes(spark, data_dir, output_dir).isEmpty()


def test_settlement_preserves_balances_and_daily_totals_across_batches(
    spark, tmp_path, output_dir, monkeypatch
):
    tables = make_high_contention_bank(seed=2, requests=200)
    requests = sorted(
        tables.pop("payment_requests"),
        key=lambda row: (row["requested_at"], row["seq"]),
    )
    data_dir = write_tables(tmp_path, **tables, payment_requests=requests[:100])
    crash_after_commit(
        monkeypatch, streaming.stream_process_transfers, spark, data_dir, output_dir
    )

    add_file(data_dir, "payment_requests", requests[60:])
    add_file(data_dir, "payment_requests", requests[:30])
    result = streaming.stream_process_transfers(
        spark, data_dir, output_dir, files_per_batch=1
    )
    reference = SerialBank(data_dir)
    store = Store(spark, output_dir)
    assert collect_sorted(result) == sorted(
        (seq, outcome) for seq, (outcome, _) in reference.run("transfer").items()
    )
    assert (
        dict(store.read("bank_accounts").select("account_id", "balance").collect())
        == reference.balances
    )
    assert store.read("bank_transactions").count() == len(reference.booked) + 1


def test_out_of_order_transfer_fails_stream_unless_settle_late_is_set(
    spark, tmp_path, output_dir
):
    accounts = [account(1, 100), account(2, 0)]
    data_dir = write_tables(
        tmp_path, bank_accounts=accounts, payment_requests=[transfer(2, 1, 2, 70)]
    )
    add_file(data_dir, "payment_requests", [transfer(1, 1, 2, 60)])
    with pytest.raises(StreamingQueryException, match="OutOfOrder"):
        streaming.stream_process_transfers(
            spark, data_dir, output_dir, files_per_batch=1
        )
    result = streaming.stream_process_transfers(
        spark, data_dir, output_dir, settle_late=True
    )
    assert collect_sorted(result) == [(1, "A004"), (2, "SUCCESS")]


def test_files_are_processed_regardless_of_modification_time(
    spark, tmp_path, output_dir
):
    data_dir = write_tables(tmp_path, bank_transactions=[{"transaction_id": 1}])
    streaming.stream_daily_totals(spark, data_dir, output_dir)
    add_file(data_dir, "bank_transactions", [{"transaction_id": 2}])
    os.utime(max(Path(data_dir, "bank_transactions.parquet").iterdir()), (1e9, 1e9))
    assert collect_sorted(
        streaming.stream_daily_totals(spark, data_dir, output_dir)
    ) == [(None, None, 2, None, None)]


def test_polling_stream_ingests_new_files_until_stopped(spark, tmp_path, output_dir):
    data_dir = write_tables(tmp_path, bank_transactions=[{"transaction_id": 1}])

    def wait_for_version(version):
        deadline = time.monotonic() + 120
        while Store(spark, output_dir).version < version:
            assert time.monotonic() < deadline
            time.sleep(0.2)

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            streaming.stream_daily_totals, spark, data_dir, output_dir, poll_seconds=1
        )
        try:
            wait_for_version(1)
            add_file(data_dir, "bank_transactions", [{"transaction_id": 2}])
            wait_for_version(2)
        finally:
            for query in spark.streams.active:
                query.processAllAvailable()
                query.stop()
    assert future.result().first().tx_count == 2


def test_source_directory_must_exist_but_may_be_empty(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        streaming.stream_daily_totals(spark, str(tmp_path))
    Path(tmp_path, "bank_transactions.parquet").mkdir()
    assert streaming.stream_daily_totals(spark, str(tmp_path)).isEmpty()


def test_compaction_during_stream_preserves_results(
    spark, rough_dir, output_dir, monkeypatch
):
    monkeypatch.setattr("tallyhouse.streaming.batches.MAX_FOLDERS", 0)
    alerts = streaming.stream_suspicious_alerts(
        spark, rough_dir, output_dir, files_per_batch=1
    )
    assert_matches_sql(alerts, plain_sql()["stream_suspicious_alerts"], rough_dir)
    assert all(
        len(table["folders"]) == 1 for table in Store(spark, output_dir).tables.values()
    )


def test_batch_with_late_row_scans_only_affected_days(
    spark, tmp_path, output_dir, monkeypatch
):
    def make_transaction(transaction_id, days_ago):
        return {
            "transaction_id": transaction_id,
            "from_account_id": 1,
            "created_at": START - timedelta(days_ago),
        }

    def within_range_spy(*args):
        filtered_df = within_range(*args)
        scanned_row_counts.append(count_scanned_rows(filtered_df))
        return filtered_df

    data_dir = str(tmp_path / "input")
    scanned_row_counts = []
    monkeypatch.setattr("tallyhouse.streaming.ledger.within_range", within_range_spy)
    add_file(data_dir, "bank_transactions", [make_transaction(1_000, 400)])
    add_file(
        data_dir,
        "bank_transactions",
        [make_transaction(days_ago, days_ago) for days_ago in range(1, 300)],
    )
    add_file(
        data_dir,
        "bank_transactions",
        [make_transaction(1_001, 400), make_transaction(1_002, 0)],
    )
    alerts = streaming.stream_suspicious_alerts(
        spark, data_dir, output_dir, files_per_batch=1
    )
    assert [row[0] for row in collect_sorted(alerts)] == [1_000, 1_001]
    assert scanned_row_counts == [0, 1]
