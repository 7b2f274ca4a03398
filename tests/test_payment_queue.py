"""Transfer and payroll outcomes, balances, ledger and audit rows match a sequential reference implementation."""

import json
from collections import Counter
from decimal import Decimal

import pytest

from tallyhouse import bank
from tallyhouse.sources.store import Store
from tests.support.compare import collect_sorted
from tests.support.scenarios import (
    account,
    salary_batch,
    make_high_contention_bank,
    customer,
    payment_line,
    rate,
    transfer,
)
from tests.support.serial_bank import SerialBank, round_to_cents
from tests.support.tables import add_file, read_rows, write_tables


@pytest.fixture(scope="module")
def contested_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("contested"), **make_high_contention_bank(seed=1)
    )


@pytest.fixture(params=["contested_dir", "rough_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def collect_by_first_column(df):
    return {row[0]: tuple(row[1:]) for row in df.collect()}


def balances(store):
    return dict(store.read("bank_accounts").select("account_id", "balance").collect())


def assert_ledgers_match(store, reference, data_dir):
    assert balances(store) == reference.balances
    existing_ids = [
        row["transaction_id"] for row in read_rows(data_dir, "bank_transactions")
    ]
    ledger_df = store.read("bank_transactions")
    entries = collect_sorted(
        ledger_df.select(
            "transaction_id", "from_account_id", "to_account_id", "amount", "amount_kzt"
        )
    )
    assert entries[len(existing_ids) :] == [
        (n, *row) for n, row in enumerate(reference.booked, start=max(existing_ids) + 1)
    ]


def test_transfers_and_audit_trail_match_reference(spark, data_dir, output_dir):
    reference = SerialBank(data_dir)
    expected = reference.run("transfer")
    assert (
        collect_by_first_column(bank.process_transfers(spark, data_dir, output_dir))
        == expected
    )

    audit_rows = (
        bank.transfer_audit_trail(spark, data_dir, output_dir)
        .orderBy("log_id")
        .collect()
    )
    assert [(row.seq, row.outcome) for row in audit_rows] == [
        (seq, result[0]) for seq, result in expected.items()
    ]
    for row in audit_rows:
        payload = json.loads(row.new_values, parse_float=Decimal)
        for action, key in (
            ("FAILED_FUNDS", "balance"),
            ("FAILED_LIMIT", "today_total"),
        ):
            assert row.action != action or payload[key] == reference.seen[row.seq][key]
        assert (row.action == "INSERT") == (row.outcome == "SUCCESS")
    store = Store(spark, output_dir)
    assert store.version == 1
    assert_ledgers_match(store, reference, data_dir)


def test_payroll_matches_reference_and_is_idempotent(spark, data_dir, output_dir):
    reference = SerialBank(data_dir)
    expected = reference.run("salary_batch")
    assert (
        collect_by_first_column(
            bank.process_salary_batches(spark, data_dir, output_dir)
        )
        == expected
    )
    assert (
        collect_by_first_column(
            bank.process_salary_batches(spark, data_dir, output_dir)
        )
        == expected
    )
    assert_ledgers_match(Store(spark, output_dir), reference, data_dir)


def test_payment_queue_resumes_after_report_staging_failure(
    spark, contested_dir, output_dir, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr("tallyhouse.bank.queue.stage_reports", lambda *_: 1 / 0)
        bank.process_payment_queue(spark, contested_dir, output_dir)
    result = collect_by_first_column(
        bank.process_payment_queue(spark, contested_dir, output_dir)
    )

    reference = SerialBank(contested_dir)
    store = Store(spark, output_dir)
    expected = reference.run("transfer", "salary_batch")
    assert {seq: row[1] for seq, row in result.items()} == {
        seq: row[0] for seq, row in expected.items()
    }
    assert sum(row[2] for row in result.values()) == len(reference.booked)
    assert_ledgers_match(store, reference, contested_dir)
    assert (
        dict(
            store.read("customer_balance_summary")
            .select("customer_id", "total_kzt")
            .collect()
        )
        == reference.balances
    )
    assert store.read("suspicious_activity").count() == len(reference.booked) + 1
    assert {"daily_transaction_report", "salary_batch_summary"} <= store.tables.keys()


def test_guarded_debits_match_reference(spark, data_dir):
    reference, expected = SerialBank(data_dir), {}
    for request in reference.transfers:
        source = reference.account(request["from_account"], active_only=False)
        amount = request["amount"]
        source_id = source and source["account_id"]
        accepted = None not in (
            amount,
            reference.balances.get(source_id),
        ) and not reference.lacks(source, amount)
        if accepted:
            reference.add(source, -amount)
        expected[request["seq"]] = (
            source_id,
            accepted,
            reference.balances.get(source_id),
        )
    assert collect_by_first_column(bank.guarded_debits(spark, data_dir)) == expected


def test_daily_limit_check_matches_reference(spark, data_dir):
    reference, expected = SerialBank(data_dir), {}
    for request in reference.transfers:
        source = reference.account(request["from_account"])
        amount_kzt = reference.value(request)
        if source and amount_kzt is not None:
            account_day = source["account_id"], request["requested_at"].date()
            allowed = not reference.exceeds_limit(request, source)
            expected[request["seq"]] = (
                source["account_id"],
                reference.sent[account_day],
                allowed,
            )
            reference.sent[account_day] += round_to_cents(amount_kzt) if allowed else 0
    assert collect_by_first_column(bank.daily_limit_check(spark, data_dir)) == expected


def test_transfer_if_sufficient_matches_reference(spark, data_dir, output_dir):
    reference = SerialBank(data_dir)
    counts = Counter()
    for request in reference.transfers:
        source = reference.account(request["from_account"], active_only=False)
        amount = request["amount"]
        source_id = source and source["account_id"]
        accepted = None not in (
            amount,
            reference.balances.get(source_id),
        ) and not reference.lacks(source, amount)
        counts[source_id, accepted] += 1
        if accepted:
            reference.add(source, -amount)
            reference.add(
                reference.account(request["to_account"], active_only=False), amount
            )
    expected = {
        key: (balance, counts[key, True], counts[key, False])
        for key, balance in reference.balances.items()
    }
    for _ in range(2):
        assert (
            collect_by_first_column(
                bank.transfer_if_sufficient(spark, data_dir, output_dir)
            )
            == expected
        )
    rejected_count = sum(
        count for (_, accepted), count in counts.items() if not accepted
    )
    assert (
        Store(spark, output_dir)
        .read("refused_transfers")
        .dropna(subset="reason")
        .count()
        == rejected_count
    )


def write_small_bank(directory, requests):
    return write_tables(
        directory,
        bank_customers=[
            customer(1, limit=2_000_000),
            customer(2),
            customer(3, status="blocked"),
        ],
        bank_accounts=[
            account(1, 5_000, currency="USD"),
            account(2, 800_000),
            account(3, 300),
            account(4, 10, is_active=False),
        ],
        exchange_rates=[rate(1, "USD", "500"), rate(2, "USD", "470", -60, -2)],
        payment_requests=requests,
    )


def test_transfer_validation_order_and_incremental_run(spark, tmp_path, output_dir):
    cases = [
        (transfer(1, 9, 9, None), "INVALID_AMOUNT"),
        (transfer(2, 4, 9, 1), "A001"),
        (transfer(3, 3, 4, 1), "A002"),
        (transfer(4, 3, 1, 1_000), "A003"),
        (transfer(5, 2, 1, 900_000, currency="GBP"), "A004"),
        (transfer(6, 2, 1, 100, currency="GBP"), "A006"),
        (transfer(7, 1, 3, 4_001, currency="USD"), "A005"),
        (transfer(8, 1, 3, 4_000, currency="USD"), "SUCCESS"),
    ]
    data_dir = write_small_bank(tmp_path, [request for request, _ in cases])
    bank.process_transfers(spark, data_dir, output_dir)

    new_cases = [
        (transfer(9, 1, 2, "0.01"), "A005"),
        (transfer(10, 1, 2, 1_000, ignore_daily_limit=True), "SUCCESS"),
    ]
    add_file(
        data_dir, "payment_requests", [request for request, _ in cases + new_cases]
    )
    result = collect_sorted(bank.process_transfers(spark, data_dir, output_dir))
    assert [row[1] for row in result] == [outcome for _, outcome in cases + new_cases]
    store = Store(spark, output_dir)
    assert balances(store) == {1: 0, 2: 801_000, 3: 4_300, 4: 10}
    assert dict(store.read("bank_transactions").dtypes)["amount_kzt"] == "decimal(18,2)"
    assert spark.read.parquet(store.location("bank_accounts")).count() == 2
    audit = dict(store.read("audit_log").select("log_id", "new_values").collect())
    assert sorted(audit) == list(range(1, 11))
    assert json.loads(audit[6]) == {
        "from": "N2",
        "to": "N1",
        "error": "No exchange rate for GBP to KZT",
    }
    assert json.loads(audit[9]) == {
        "today_total": 2_000_000,
        "current": 0.01,
        "limit": 2_000_000,
    }
    assert json.loads(audit[10]) == {
        "transaction_id": 2,
        "from": 1,
        "to": 2,
        "amount": 1_000,
    }

    next_dir = str(tmp_path / "next")
    assert collect_sorted(bank.process_transfers(spark, output_dir, next_dir)) == result
    assert bank.process_salary_batches(spark, output_dir, next_dir).isEmpty()
    assert Store(spark, next_dir).version == 0


def test_transfers_with_strict_validation_and_currency_conversion(
    spark, tmp_path, output_dir
):
    requests = [
        transfer(1, 1, 2, 100, currency="USD"),
        transfer(2, 2, 1, 1_000),
        transfer(3, 2, 2, 5),
        transfer(4, 2, 1, -5),
    ]
    result_df = bank.process_transfers(
        spark, write_small_bank(tmp_path, requests), output_dir, True, True
    )
    assert [row[1] for row in collect_sorted(result_df)] == [
        "SUCCESS",
        "SUCCESS",
        "SELF_TRANSFER",
        "INVALID_AMOUNT",
    ]
    assert balances(Store(spark, output_dir)) == {1: 4_902, 2: 849_000, 3: 300, 4: 10}


def test_payroll_outputs_are_committed_atomically(
    spark, tmp_path, output_dir, monkeypatch
):
    payments = [
        payment_line(1, 100_000),
        payment_line(8, 50_000),
        payment_line(3, "200000", description="bonus"),
        7,
    ]
    requests = [
        salary_batch(1, 2, payments),
        salary_batch(2, 2, [payment_line(1, 500_000), payment_line(8, "0.01")]),
        salary_batch(3, 2, [payment_line(1, "1e3")]),
        salary_batch(4, 2, "[] and more"),
        salary_batch(5, 4, None),
        salary_batch(6, 2, [payment_line(1, 1e300)]),
        salary_batch(7, 2, []),
    ]
    data_dir = write_small_bank(tmp_path, requests)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Store, "commit", lambda *_: 1 / 0)
        bank.process_salary_batches(spark, data_dir, output_dir)
    assert not Store(spark, output_dir).tables

    result = collect_by_first_column(
        bank.process_salary_batches(spark, data_dir, output_dir)
    )
    assert [result[seq][0] for seq in range(1, 8)] == (
        [
            "DONE",
            "NO_FUNDS",
            "BAD_PAYMENTS",
            "BAD_PAYMENTS",
            "NO_ACCOUNT",
            "NO_FUNDS",
            "DONE",
        ]
    )
    store = Store(spark, output_dir)
    assert collect_sorted(store.read("bank_transactions").select("description")) == [
        ("salary bonus",),
        ("salary payment",),
    ]
    assert collect_sorted(store.read("salary_batch_summary").drop("pay_date")) == [
        (2, 2, 300_000)
    ]
    assert store.read("audit_log").count() == 2
    assert json.loads(
        store.read("payroll_results").filter("seq = 1").first().result
    ) == {
        "outcome": "DONE",
        "successful_count": 2,
        "failed_count": 2,
        "failed_details": [
            {"iin": "000000000008", "error": "No active account for IIN 000000000008"},
            {"iin": None, "error": "No active account for IIN <NULL>"},
        ],
    }


def test_payroll_handles_arbitrary_precision_amounts_exactly(
    spark, tmp_path, output_dir
):
    cases = [
        (1, ["500000000000000000", "-1e17", "50"], "NO_FUNDS", None),
        (1, ["100", "1e-60"], "NO_FUNDS", None),
        (1, ["1e400", "-1e400", "101"], "NO_FUNDS", None),
        (
            1,
            ["-1e300", "1e40", "1e16", "7"],
            "DONE",
            ["numeric field overflow", *["Insufficient funds"] * 2],
        ),
        (1, ["0.00" + "4" + "9" * 50, '"' + "0" * 50 + '2.5"', "1.25E+1"], "DONE", []),
        (
            3,
            ["1e16", "1e300", "9999999999999999.99"],
            "DONE",
            ["numeric field overflow"] * 2,
        ),
    ]
    requests = [
        salary_batch(
            seq,
            payer,
            "["
            + ", ".join(f'{{"iin": "{2:012}", "amount": {text}}}' for text in amounts)
            + "]",
        )
        for seq, (payer, amounts, _, _) in enumerate(cases)
    ]
    accounts = [account(1, 100), account(2, 0), account(3, None)]
    data_dir = write_tables(
        tmp_path,
        bank_customers=[customer(2)],
        bank_accounts=accounts,
        payment_requests=requests,
    )
    result = collect_by_first_column(
        bank.process_salary_batches(spark, data_dir, output_dir)
    )
    for seq, (_, _, outcome, errors) in enumerate(cases):
        assert (
            result[seq][0],
            result[seq][3] and [error for _, error in result[seq][3]],
        ) == (outcome, errors)
    reference = SerialBank(data_dir)
    assert result == reference.run("salary_batch")
    assert (
        balances(Store(spark, output_dir)) == reference.balances
        and reference.balances[1] == 78
    )
