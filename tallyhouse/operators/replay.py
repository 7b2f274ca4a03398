"""The inherently sequential part of settlement: replaying order-dependent steps in queue order."""

from __future__ import annotations

import sys
from collections import defaultdict
from collections.abc import Iterator
from datetime import date
from decimal import Context, Decimal, localcontext
from typing import NamedTuple

import pyarrow as pa
from pyspark import cloudpickle

ACCEPTED = "accepted"
NO_FUNDS = "no_funds"
OVER_LIMIT = "over_limit"
SKIPPED = "skipped"

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class Step(NamedTuple):
    """An input row for replay. See the ``settlement`` module for column definitions."""

    lane: int
    seq: int
    line_no: int
    day: date
    source_id: int
    target_id: int | None
    debit: Decimal
    credit: Decimal
    spend: Decimal
    funds_margin: Decimal | None
    limit_margin: Decimal | None
    moved_before: Decimal
    spent_before: Decimal


def replay_lanes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute each step's verdict and exact position. Input must be sorted by lane, then by queue order."""
    current_lane = rejected_seq = None
    for batch in filter(len, batches):
        columns = [
            batch[name].to_pandas(integer_object_nulls=True) for name in Step._fields
        ]
        results = []
        with localcontext(Context(prec=60)):
            for step in map(Step, *columns):
                if step.lane != current_lane:
                    current_lane, net_change, daily_spend = (
                        step.lane,
                        defaultdict(Decimal),
                        defaultdict(Decimal),
                    )
                spend_key = step.source_id, step.day
                position = (
                    step.moved_before + net_change[step.source_id],
                    step.spent_before + daily_spend[spend_key],
                )
                verdict = (
                    SKIPPED
                    if step.seq == rejected_seq
                    else _evaluate_step(step, *position)
                )
                if verdict == ACCEPTED:
                    net_change[step.source_id] -= step.debit
                    net_change[step.target_id] += step.credit
                    daily_spend[spend_key] += step.spend
                elif step.line_no == 0:
                    rejected_seq = step.seq
                results.append((verdict, *position))
        updates = dict(zip(("verdict", "moved_before", "spent_before"), zip(*results)))
        yield pa.record_batch(
            [updates.get(name, batch[name]) for name in batch.schema.names],
            schema=batch.schema,
        )


def _evaluate_step(step: Step, moved_before: Decimal, spent_before: Decimal) -> str:
    if step.funds_margin is not None and step.funds_margin + moved_before < 0:
        return NO_FUNDS
    if step.limit_margin is not None and step.limit_margin < spent_before:
        return OVER_LIMIT
    return ACCEPTED
