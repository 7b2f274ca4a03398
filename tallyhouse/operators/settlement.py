"""Parallel settlement of a debit queue, with the same results as sequential processing.

A rejected debit uses no funds and an accepted one can fund its receiver, so every verdict may depend on
earlier ones. For each pending step, a pass computes the account's net balance change from earlier decided
steps, and bounds on the change that earlier pending steps could still cause.

The first pass accepts the steps that succeed even in the worst case. This settles most of a queue, including
well-funded accounts of any size. Each later pass groups accounts into components connected by pending steps,
and replays the groups in parallel. Each group forms a lane: a sequence of steps processed in queue order.

A lane processes at most ``replay_rows`` steps per pass. The rest of a larger group still progresses in parallel:
steps are decided by bounds where possible, and each account replays its leading steps that do not depend on
pending incoming credits. If progress stalls, a prefix of the queue is settled separately to avoid repeatedly
scanning the rest. Decided steps leave the working set, so passes get cheaper.

A step has these columns:

``requested_at, seq, line_no``
    The queue sort key. Lines above 0 run only if line 0 of the same ``seq`` is accepted.
``source_id, debit, target_id, credit``
    The amounts debited from the source account and credited to the optional target account when accepted.
``funds_margin``
    The source's opening balance minus the funds the step requires; null if no funds check applies.
``limit_margin, spend``
    The daily limit that would remain if no other step ran (null if no limit applies), and the amount the step
    counts toward that limit when accepted.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    least,
    lit,
    struct,
    when,
)

from tallyhouse.errors import NotConverged
from tallyhouse.functions import is_true, or_zero
from tallyhouse.functions.dates import day_of
from tallyhouse.functions.money import TOTAL_TYPE
from tallyhouse.operators.graphs import connected_groups
from tallyhouse.operators.joins import lookup, union_all
from tallyhouse.operators.ordered import RunningAggregate, RangeSlicer, with_row_number
from tallyhouse.operators.replay import (
    ACCEPTED,
    NO_FUNDS,
    OVER_LIMIT,
    SKIPPED,
    replay_lanes,
)
from tallyhouse.plans.lineage import materialize, materialize_with_metrics

REPLAY_ROWS = 250_000
MAX_ITERATIONS = 1_000
# A pass should decide at least 1 / MIN_PROGRESS of pending steps. This keeps work near linear even for one long chain.
MIN_PROGRESS = 16

QUEUE_ORDER = ["requested_at", "seq", "line_no"]
REJECTION_VERDICTS = (NO_FUNDS, OVER_LIMIT)
VERDICTS = (ACCEPTED, *REJECTION_VERDICTS, SKIPPED)

_NOTHING = "CAST(0 AS decimal(3,2))"
_NO_RULE = "CAST(NULL AS decimal(3,2))"
_OPTIONAL_COLUMN_DEFAULTS = {
    "line_no": "0",
    "target_id": "CAST(NULL AS bigint)",
    "debit": _NOTHING,
    "credit": _NOTHING,
    "spend": _NOTHING,
    "funds_margin": _NO_RULE,
    "limit_margin": _NO_RULE,
    "moved_before": _NOTHING,
    "spent_before": _NOTHING,
}
_POSITION_COLUMNS = ["moved_before", "spent_before"]
_DETAIL_COLUMNS = [
    "source_id",
    "target_id",
    "debit",
    "credit",
    "spend",
    "funds_margin",
    "limit_margin",
    *_POSITION_COLUMNS,
]
_STEP_COLUMNS = [*QUEUE_ORDER, "day", *_DETAIL_COLUMNS]


@dataclass(frozen=True)
class Settlement:
    """The result of settling a queue of steps.

    A step's position is its account's prior net balance change (``moved_before``) and daily spend (``spent_before``).
    Bounds can decide a step without computing its exact position; ``unplaced`` holds the verdicts of such steps.
    """

    steps: DataFrame
    slices: RangeSlicer
    unplaced: frozenset[str]

    def annotate(
        self, rows: DataFrame, positions_of: Collection[str] = ()
    ) -> DataFrame:
        """Add ``verdict`` (null if no step matches) and the position of steps whose verdict is in ``positions_of``."""
        join_keys = [name for name in ("seq", "line_no") if name in rows.columns]
        needs_position = col("verdict").isin(list(positions_of))
        settled = self.steps
        if not self.unplaced.isdisjoint(positions_of):
            accounts = (
                settled.filter(needs_position & ~col("is_placed"))
                .select("source_id")
                .distinct()
            )
            legs = lookup(
                _split_into_legs(settled),
                accounts,
                {"account_id": "source_id"},
                "left_semi",
            )
            recomputed = self._place(legs).filter(~col("is_credit"))
            settled = union_all(
                [recomputed, lookup(settled, accounts, "source_id", "left_anti")]
            )
        position_columns = [
            when(needs_position, col(name)).alias(name) for name in _POSITION_COLUMNS
        ]
        return rows.join(
            settled.select(*join_keys, "verdict", *position_columns), join_keys, "left"
        )

    def credits(self) -> DataFrame:
        """Return the credited ``account_id`` and its net ``moved_before`` for each accepted step with a target."""
        return (
            self._place(_split_into_legs(self.steps))
            .filter("is_credit")
            .select("seq", "line_no", "account_id", "moved_before")
        )

    def revised(self, steps: DataFrame, accounts: DataFrame) -> Settlement:
        """Return the settlement of ``steps`` that differ from the current ones only in credits to ``accounts``.

        Only the groups containing one of those ``account_id`` values are settled again.
        """
        groups = _group_linked_accounts(steps)
        changed_groups = _with_account_group(
            accounts.select(col("account_id").alias("source_id")), groups
        ).select("group")
        affected = materialize(
            lookup(
                _with_account_group(steps, groups),
                changed_groups.distinct(),
                "group",
                "left_semi",
            )
        )
        resettled = settle(affected.drop("group"))
        unaffected = self.steps.join(affected, ["seq", "line_no"], "left_anti")
        return Settlement(
            materialize(union_all([resettled.steps, unaffected])),
            self.slices,
            self.unplaced | resettled.unplaced,
        )

    def _place(self, legs: DataFrame) -> DataFrame:
        return _with_prior_totals(
            legs, dict(zip(_POSITION_COLUMNS, _settled_totals())), self.slices
        )


def settle(
    steps: DataFrame, replay_rows: int = REPLAY_ROWS, max_passes: int = MAX_ITERATIONS
) -> Settlement:
    """Assign every step a verdict, or raise ``NotConverged``. Columns for rules that do not apply may be omitted."""
    defaults = {
        name: expr(sql)
        for name, sql in _OPTIONAL_COLUMN_DEFAULTS.items()
        if name not in steps.columns
    }
    working_set = steps.withColumns(
        {**defaults, "day": day_of("requested_at"), "verdict": lit(None).cast("string")}
    )
    slicer = RangeSlicer(
        _split_into_legs(working_set), ["account_id"], [*QUEUE_ORDER, "is_credit"]
    )

    verdict = col("verdict")
    unplaced_metrics = {
        name: count_if((verdict == name) & ~col("is_placed")) for name in VERDICTS
    }
    passes = _SettlementPasses(
        slicer, replay_rows, "line_no" in steps.columns, "target_id" in steps.columns
    )
    run_pass = passes.by_bounds
    decided_dfs = []
    unplaced = set()
    for _ in range(max_passes):
        evaluated, counts = materialize_with_metrics(
            run_pass(working_set).select(*_STEP_COLUMNS, "verdict", "is_placed"),
            open=count_if(verdict.isNull()),
            decided=count(verdict),
            **unplaced_metrics,
        )
        decided_dfs.append(evaluated.filter(verdict.isNotNull()))
        unplaced.update(name for name in VERDICTS if counts[name])
        if not counts["open"]:
            return Settlement(union_all(decided_dfs), slicer, frozenset(unplaced))
        working_set = evaluated.filter(verdict.isNull() | (verdict == ACCEPTED))
        prefix_size = counts["open"] // MIN_PROGRESS
        is_stalled = run_pass == passes.by_group and counts["decided"] < prefix_size
        run_pass = (
            partial(passes.front_first, prefix_size) if is_stalled else passes.by_group
        )
    raise NotConverged(f"the queue still has undecided steps after {max_passes} passes")


@dataclass(frozen=True)
class _SettlementPasses:
    """Pass strategies. Each takes the pending and newly accepted steps, and returns the pending ones evaluated."""

    slices: RangeSlicer
    replay_rows: int
    has_lines: bool
    has_credits: bool

    def by_bounds(self, working_set: DataFrame) -> DataFrame:
        """Decide steps by bounds, deferring rejections until their position is exact to avoid recomputing it later."""
        evaluated = _decide_by_bounds(
            _get_pending_steps(
                _split_into_legs(working_set), self.slices, _pending_bounds()
            )
        )
        verdict = col("verdict")
        return self._whole(
            [
                evaluated.withColumn(
                    "verdict", when((verdict == ACCEPTED) | col("is_placed"), verdict)
                )
            ]
        )

    def by_group(self, working_set: DataFrame) -> DataFrame:
        """Replay each group's first ``replay_rows`` steps, and evaluate the rest by per-account replay or bounds."""
        is_pending = col("verdict").isNull()
        legs = _split_into_legs(working_set)
        groups = (
            _group_linked_accounts(working_set.filter(is_pending))
            if self.has_credits
            else None
        )
        group_sizes = (
            _with_account_group(working_set.filter(is_pending), groups)
            .groupBy("group")
            .count()
        )
        if group_sizes.filter(col("count") > self.replay_rows).isEmpty():
            return _replay_steps(
                _with_account_group(_get_pending_steps(legs, self.slices, {}), groups),
                "group",
            )
        pending_counts = {
            "open_incoming": RunningAggregate(
                (is_pending & col("is_incoming")).cast("int")
            ),
            "open_debits": RunningAggregate(
                (is_pending & ~col("is_credit")).cast("int")
            ),
        }
        steps = materialize(
            _with_account_group(
                _get_pending_steps(
                    legs, self.slices, {**pending_counts, **_pending_bounds()}
                ),
                groups,
            )
        )
        steps = materialize(with_row_number(steps, "place", QUEUE_ORDER, ["group"]))
        in_prefix = col("place") <= self.replay_rows
        can_replay_by_account = (col("open_incoming") == 0) & (
            col("open_debits") < self.replay_rows
        )
        return self._whole(
            [
                _replay_steps(steps.filter(in_prefix), "group"),
                _replay_steps(
                    steps.filter(can_replay_by_account), "source_id", "place"
                ).filter(~in_prefix),
                _decide_by_bounds(steps.filter(~in_prefix & ~can_replay_by_account)),
            ]
        )

    def front_first(self, prefix_size: int, working_set: DataFrame) -> DataFrame:
        """Settle the first ``prefix_size`` pending steps as a separate queue, since they do not depend on the rest."""
        steps = with_row_number(
            materialize(
                _get_pending_steps(
                    _split_into_legs(working_set), self.slices, _pending_bounds()
                )
            ),
            "place",
            QUEUE_ORDER,
        )
        in_prefix = col("place") <= prefix_size
        settled_prefix = settle(
            materialize(steps.filter(in_prefix).select(*_STEP_COLUMNS)),
            self.replay_rows,
        )
        return self._whole(
            [settled_prefix.steps, _decide_by_bounds(steps.filter(~in_prefix))]
        )

    def _whole(self, dfs: list[DataFrame]) -> DataFrame:
        steps = union_all(dfs).select(*_STEP_COLUMNS, "verdict", "is_placed")
        return _apply_first_line_verdict(steps) if self.has_lines else steps


def _group_linked_accounts(steps: DataFrame) -> DataFrame:
    """Find connected components of accounts. A step is an edge only if its target has a later step to fund."""
    sort_key = struct(*QUEUE_ORDER)
    payers = steps.groupBy("source_id").agg(F.max(sort_key).alias("last_turn"))
    funding_steps = lookup(steps, payers, {"target_id": "source_id"}, "inner").filter(
        sort_key < col("last_turn")
    )
    return connected_groups(
        funding_steps.select(
            col("source_id").alias("source"), col("target_id").alias("target")
        )
    )


def _with_account_group(steps: DataFrame, groups: DataFrame | None) -> DataFrame:
    """Add the ``group`` of each source account. An unlinked account forms its own group."""
    if groups is None:
        return steps.withColumn("group", col("source_id"))
    return lookup(steps, groups, {"source_id": "node"}).withColumn(
        "group", coalesce("group", "source_id")
    )


def _split_into_legs(steps: DataFrame) -> DataFrame:
    """Split each step into a debit leg and, if it has a target and is pending or accepted, a credit leg."""
    may_credit = col("target_id").isNotNull() & ~is_true(col("verdict") != ACCEPTED)
    is_credit = col("is_credit")
    return (
        steps.withColumn("is_credit", explode(lit([False, True])))
        .filter(~is_credit | may_credit)
        .select(
            *QUEUE_ORDER,
            is_credit,
            "day",
            "verdict",
            when(is_credit, col("target_id"))
            .otherwise(col("source_id"))
            .alias("account_id"),
            when(is_credit, col("credit")).otherwise(-col("debit")).alias("change"),
            (is_credit & (col("source_id") != col("target_id"))).alias("is_incoming"),
            when(~is_credit, struct(*_DETAIL_COLUMNS)).alias("step"),
        )
    )


def _settled_totals() -> tuple[RunningAggregate, RunningAggregate]:
    """Return running aggregates for the net balance change and daily spend of accepted steps."""
    is_accepted = col("verdict") == ACCEPTED
    balance_change = when(is_accepted, col("change"))
    spend = when(is_accepted, col("step.spend"))
    return RunningAggregate(balance_change), RunningAggregate(spend, within=("day",))


def _pending_bounds() -> dict[str, RunningAggregate]:
    """Return running lower and upper bounds on how pending steps could change the balance and daily spend."""
    is_pending = col("verdict").isNull()
    zero = lit(0)
    return {
        "may_lose": RunningAggregate(when(is_pending, least("change", zero))),
        "may_gain": RunningAggregate(when(is_pending, greatest("change", zero))),
        "may_spend": RunningAggregate(
            when(is_pending, greatest("step.spend", zero)), within=("day",)
        ),
        "may_unspend": RunningAggregate(
            when(is_pending, least("step.spend", zero)), within=("day",)
        ),
    }


def _with_prior_totals(
    legs: DataFrame, aggregates: dict[str, RunningAggregate], slicer: RangeSlicer
) -> DataFrame:
    return slicer.accumulate(legs, aggregates, inclusive=False).withColumns(
        {name: or_zero(name) for name in aggregates}
    )


def _get_pending_steps(
    legs: DataFrame, slicer: RangeSlicer, aggregates: dict[str, RunningAggregate]
) -> DataFrame:
    """Return pending steps with the given aggregates, updating their positions to include newly accepted steps."""
    position_deltas = {
        f"newly_{name}": spec
        for name, spec in zip(_POSITION_COLUMNS, _settled_totals())
    }
    return (
        _with_prior_totals(legs, {**aggregates, **position_deltas}, slicer)
        .filter(col("verdict").isNull() & ~col("is_credit"))
        .select(*QUEUE_ORDER, "day", "step.*", *aggregates, *position_deltas)
        .withColumns(
            {
                name: (col(name) + col(f"newly_{name}")).cast(TOTAL_TYPE)
                for name in _POSITION_COLUMNS
            }
        )
    )


def _decide_by_bounds(steps: DataFrame) -> DataFrame:
    remaining_funds = col("funds_margin") + col("moved_before")
    remaining_limit = col("limit_margin") - col("spent_before")
    verdict = (
        when(remaining_funds + col("may_gain") < 0, NO_FUNDS)
        .when(remaining_funds + col("may_lose") < 0, None)
        .when(remaining_limit - col("may_unspend") < 0, OVER_LIMIT)
        .when(remaining_limit - col("may_spend") < 0, None)
        .otherwise(ACCEPTED)
    )
    has_exact_position = (col("may_lose") == col("may_gain")) & (
        col("may_spend") == col("may_unspend")
    )
    return steps.withColumns({"verdict": verdict, "is_placed": has_exact_position})


def _replay_steps(steps: DataFrame, lane_column: str, *extra_columns: str) -> DataFrame:
    """Replay each lane in queue order. A lane must contain every pending step that its steps depend on."""
    lanes = steps.select(
        *_STEP_COLUMNS,
        *extra_columns,
        col(lane_column).alias("lane"),
        lit(None).cast("string").alias("verdict"),
    )
    sorted_steps = lanes.repartition("lane").sortWithinPartitions("lane", *QUEUE_ORDER)
    return sorted_steps.mapInArrow(replay_lanes, lanes.schema.toNullable()).withColumn(
        "is_placed", lit(True)
    )


def _apply_first_line_verdict(steps: DataFrame) -> DataFrame:
    """Keep a request's later lines pending while line 0 is pending, and skip them if it is rejected."""
    verdict_if_first_line = when(col("line_no") == 0, coalesce("verdict", lit("open")))
    first_line_verdict = F.max(verdict_if_first_line).over(Window.partitionBy("seq"))
    verdict = (
        when(col("line_no") == 0, col("verdict"))
        .when(first_line_verdict == "open", None)
        .when(first_line_verdict != ACCEPTED, SKIPPED)
        .otherwise(col("verdict"))
    )
    return steps.withColumn("verdict", verdict)
