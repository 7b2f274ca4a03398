"""The settlement operator matches sequential processing of the queue on every execution path."""

import random
from collections import defaultdict
from datetime import timedelta

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.errors import NotConverged
from tallyhouse.operators.replay import replay_lanes
from tallyhouse.operators.settlement import VERDICTS, settle
from tallyhouse.plans.lineage import materialize
from tests.support.compare import collect_sorted
from tests.support.scenarios import START

SCHEMA = """requested_at timestamp_ntz, seq bigint, line_no int, source_id bigint, target_id bigint,
    debit int, credit int, spend int, funds_margin int, limit_margin int"""


def step(seq, source, target, amount, balance, limit=None, line_no=0):
    limit_margin = None if limit is None else limit - amount
    requested_at = START + timedelta(minutes=20 * seq)
    return (
        requested_at,
        seq,
        line_no,
        source,
        target,
        amount,
        amount,
        amount,
        balance - amount,
        limit_margin,
    )


def settle_sequentially(steps):
    balance_deltas = defaultdict(int)
    daily_spend = defaultdict(int)
    rejected_seqs = set()
    results = []
    for (
        requested_at,
        seq,
        line_no,
        source,
        target,
        debit,
        credit,
        spend,
        funds_margin,
        limit_margin,
    ) in sorted(steps):
        prior_totals = balance_deltas[source], daily_spend[source, requested_at.date()]
        if seq in rejected_seqs:
            verdict = "skipped"
        elif funds_margin + prior_totals[0] < 0:
            verdict = "no_funds"
        elif limit_margin is not None and prior_totals[1] > limit_margin:
            verdict = "over_limit"
        else:
            verdict = "accepted"
            balance_deltas[source] -= debit
            balance_deltas[target] += credit
            daily_spend[source, requested_at.date()] += spend
        if line_no == 0 and verdict != "accepted":
            rejected_seqs.add(seq)
        results.append((seq, line_no, verdict, *prior_totals))
    return results


def settle_and_collect(spark, steps, **options):
    steps_df = materialize(spark.createDataFrame(steps, SCHEMA))
    settled_df = settle(steps_df, **options).annotate(steps_df, positions_of=VERDICTS)
    return collect_sorted(
        settled_df.select("seq", "line_no", "verdict", "moved_before", "spent_before")
    )


def make_high_contention_steps(request_count):
    rng, steps = random.Random(3), []
    for seq in range(request_count):
        source = 1 if rng.random() < 0.4 else rng.randint(2, 30)
        for line_no in range(rng.choice([1, 1, 1, 4])):
            amount = rng.choice([10, 25, 60, 90, -5])
            limit = rng.choice([None, 120])
            steps.append(
                step(seq, source, rng.randint(1, 30), amount, 100, limit, line_no)
            )
    return steps


@settings(deadline=None, database=None, derandomize=True)
@given(
    moves=st.lists(
        st.tuples(st.integers(1, 3), st.integers(1, 3), st.integers(-20, 150)),
        min_size=1,
        max_size=40,
    ),
    batch_rows=st.integers(1, 10),
)
def test_replay_preserves_state_across_arrow_batches(moves, batch_rows):
    steps = [
        step(index // 2, *transfer, 100, 200, index % 2)
        for index, transfer in enumerate(moves)
    ]
    column_names = [field.split()[0] for field in SCHEMA.split(",")]
    rows = [
        dict(zip(column_names, row), lane=0, day=row[0].date(), verdict="")
        for row in steps
    ]
    table = pa.Table.from_pylist(rows)
    for name in ("moved_before", "spent_before"):
        table = table.append_column(
            name, pa.array([0] * len(rows), pa.decimal128(38, 2))
        )
    replayed = pa.Table.from_batches(replay_lanes(iter(table.to_batches(batch_rows))))
    actual = replayed.select(
        ["seq", "line_no", "verdict", "moved_before", "spent_before"]
    ).to_pylist()
    assert [tuple(row.values()) for row in actual] == settle_sequentially(steps)


def test_rejected_debit_does_not_reduce_balance(spark):
    steps = [step(seq, 1, None, amount, 100) for seq, amount in enumerate([80, 30, 20])]
    assert [row[2] for row in settle_and_collect(spark, steps)] == [
        "accepted",
        "no_funds",
        "accepted",
    ]


@pytest.mark.parametrize("replay_rows", [100_000, 120])
def test_high_contention_queue_matches_reference_regardless_of_replay_limit(
    spark, replay_rows
):
    steps = make_high_contention_steps(300)
    assert settle_and_collect(
        spark, steps, replay_rows=replay_rows
    ) == settle_sequentially(steps)


@pytest.mark.parametrize("first_balance", [50, 49])
def test_first_transfer_outcome_propagates_through_dependency_chain(
    spark, first_balance
):
    steps = [
        step(seq, seq, seq + 1, 50, 0 if seq else first_balance) for seq in range(300)
    ]
    assert settle_and_collect(spark, steps, max_passes=2) == settle_sequentially(steps)


def test_chain_exceeding_replay_limit_is_settled_incrementally(spark, monkeypatch):
    monkeypatch.setattr("tallyhouse.operators.settlement.MIN_PROGRESS", 2)
    steps = [
        step(
            seq,
            seq % 2,
            1 - seq % 2,
            51 if seq % 37 == 36 else 50,
            0 if seq % 2 else 50,
        )
        for seq in range(120)
    ]
    assert settle_and_collect(spark, steps, replay_rows=55) == settle_sequentially(
        steps
    )


@pytest.mark.parametrize("chains", [1, 40])
def test_independent_chains_do_not_require_extra_passes(spark, chains):
    steps = [
        step(
            index * chains + chain_id,
            2 * chain_id + index % 2,
            2 * chain_id + 1 - index % 2,
            50,
            0 if index % 2 else 50,
        )
        for index in range(50)
        for chain_id in range(chains)
    ]
    assert settle_and_collect(
        spark, steps, replay_rows=25, max_passes=3
    ) == settle_sequentially(steps)


def test_hot_account_with_sufficient_funds_needs_no_replay(spark):
    steps = [step(seq, 1, seq % 7 + 2, 10, 10_000) for seq in range(600)]
    assert settle_and_collect(spark, steps, max_passes=1) == settle_sequentially(steps)


def test_exceeding_max_passes_raises_not_converged(spark):
    with pytest.raises(NotConverged):
        settle_and_collect(spark, make_high_contention_steps(100), max_passes=1)
