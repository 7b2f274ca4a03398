"""Test change log replay against a sequential reference implementation."""

import random
from collections import defaultdict

import pytest

from tallyhouse import bank
from tests.support.scenarios import START, account
from tests.support.tables import read_rows, write_tables


def committed_statements(statements):
    rolled_back, savepoints = set(), {}
    for position, row in enumerate(statements):
        if row["op"] == "commit":
            return [
                statement
                for index, statement in enumerate(statements[:position])
                if index not in rolled_back
            ]
        if row["op"] == "rollback" or (
            row["op"] == "rollback_to" and row["savepoint_name"] not in savepoints
        ):
            break
        if row["op"] == "rollback_to":
            rolled_back.update(range(savepoints[row["savepoint_name"]], position))
        elif row["op"] == "savepoint" and row["savepoint_name"] is not None:
            savepoints[row["savepoint_name"]] = position
    return []


def replay_change_log(data_dir):
    transactions = defaultdict(list)
    for _, row in sorted(
        {row["seq"]: row for row in read_rows(data_dir, "change_log")}.items()
    ):
        transactions[row["txn_id"]].append(row)
    balances = {
        row["account_id"]: row["balance"]
        for row in read_rows(data_dir, "bank_accounts")
    }
    changes = [
        row
        for statements in transactions.values()
        for row in committed_statements(statements)
    ]
    for row in sorted(changes, key=lambda row: row["seq"]):
        account_id = row["account_id"]
        op = row["op"]
        amount = row["amount"]
        if account_id not in balances:
            if op == "insert" and account_id is not None:
                balances[account_id] = amount
        elif op == "set":
            balances[account_id] = amount
        elif op == "add":
            balances[account_id] = (
                None
                if None in (balances[account_id], amount)
                else balances[account_id] + amount
            )
        elif op == "delete":
            del balances[account_id]
    return balances


@pytest.fixture
def tangled_dir(tmp_path):
    """Write a log of short interleaved transactions, plus a long one that has a third of the rows and commits last."""
    rng = random.Random(8)
    dml_ops = ["add"] * 8 + ["insert", "insert", "set", "delete", "ADD"]
    log = [{"txn_id": 0, "op": "savepoint", "savepoint_name": name} for name in "ab"]
    for position in range(1_500):
        is_long_txn = rng.random() < 0.33
        control_ops = (
            ["savepoint"] * 5
            + ["rollback_to"]
            + ([] if is_long_txn else ["commit"] * 4 + ["rollback"])
        )
        log.append(
            {
                "txn_id": 0 if is_long_txn else 1 + position // 15 + rng.randrange(3),
                "op": rng.choice(dml_ops + control_ops),
                "savepoint_name": rng.choice(
                    ["a", "b"] if is_long_txn else ["a", "a", "b", None]
                ),
                "account_id": rng.choice([1, None, *[rng.randrange(60)] * 3]),
                "amount": rng.choice([None, *range(-20, 20)]),
            }
        )
    log.append({"txn_id": 0, "op": "commit"})
    log = [
        {"seq": seq, "logged_at": START, **row}
        for seq, row in enumerate(log, start=-700)
    ]
    return write_tables(
        tmp_path,
        change_log=log + log[::9],
        bank_accounts=[account(n, n) for n in range(40)],
    )


@pytest.mark.parametrize("folder", ["tangled_dir", "rough_dir"])
def test_replay_matches_reference_and_is_idempotent(spark, request, folder, output_dir):
    data_dir = request.getfixturevalue(folder)
    for _ in range(2):
        assert dict(
            bank.apply_committed_changes(spark, data_dir, output_dir).collect()
        ) == replay_change_log(data_dir)
