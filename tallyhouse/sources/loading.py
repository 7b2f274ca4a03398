"""Load data into a store: constraint-validated loads and inserts, table reloads, and verified table copies."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import partial
from graphlib import TopologicalSorter

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, get, lit, when

from tallyhouse.functions import ColumnOrName, or_zero
from tallyhouse.operators.changes import resolve_key_conflicts, highest_id
from tallyhouse.operators.constraints import (
    ForeignKey,
    Rule,
    Tables,
    Unique,
    with_rule_violations,
)
from tallyhouse.operators.joins import lookup, within_range
from tallyhouse.operators.ordered import with_row_number
from tallyhouse.operators.profiles import checksum, checksum_measures, require_same_rows
from tallyhouse.plans.actions import run_concurrently
from tallyhouse.plans.lineage import materialize, materialize_with_metrics
from tallyhouse.sources.store import Store, read_verified_tables, table_locations

MODES = ("reject", "quarantine")


def quarantine_table_name(table: str) -> str:
    """Return the name of the quarantine table that holds the rejected rows of ``table``."""
    return f"{table}_quarantine"


def validate_and_load(
    store: Store, incoming: Tables, rules: Mapping[str, Sequence[Rule]], mode: str
) -> None:
    """Load the incoming tables, parents first, and quarantine invalid rows with their ``broken_rules``.

    In 'quarantine' mode the valid rows are loaded; in 'reject' mode any invalid row leaves its table empty.
    Foreign keys are checked against the loaded data, so rejecting a row orphans its child rows. Nothing
    is visible to other readers until the caller commits.
    """
    if mode not in MODES:
        raise ValueError(f"the mode must be one of {MODES}, not {mode!r}")

    def load_table(table: str) -> None:
        rows = incoming[table]
        quarantine_table = quarantine_table_name(table)
        parents = {
            parent: store.read(parent)
            for parent in _parent_tables(rules.get(table, ()))
        }
        validated_df = with_rule_violations(rows, rules.get(table, ()), parents)
        validated_df = validated_df.withColumn("verdict", get("broken_rules", 0))
        destination = when(col("verdict").isNull(), table).otherwise(quarantine_table)
        store.route(
            validated_df.withColumn("destination", destination),
            "destination",
            {table: rows.columns, quarantine_table: validated_df.columns},
        )
        if mode == "reject" and not store.read(quarantine_table).isEmpty():
            store.truncate(table)

    _load_in_dependency_order(store, incoming, rules, load_table)


def validate_and_insert(
    store: Store,
    incoming: Tables,
    rules: Mapping[str, Sequence[Rule]],
    all_or_nothing: bool = False,
    checksums: dict[str, str] | None = None,
) -> dict[str, DataFrame]:
    """Validate incoming rows against stored data, parents first, appending valid rows and quarantining the rest.

    Returns each table's incoming ``row_id`` values with the first ``verdict`` that applies:

    - 'id_taken': a stored row has the same id.
    - 'id_repeated': the id is duplicated among the incoming rows.
    - The name of a violated rule.
    - 'key_taken': a stored row has the same unique key.
    - 'key_repeated': an inserted row with a lower id has the same unique key.
    - 'inserted': the row passed all checks.

    For key conflicts, ``holder_id`` is the id of the conflicting row. Rejected rows do not reserve ids or keys. With
    ``all_or_nothing``, any invalid row marks the table's valid incoming rows as 'rejected'. The caller must commit.

    If given, ``checksums`` is populated with each incoming table's ``checksum``, computed in the validation pass.
    """
    verdicts = {}

    def insert_rows(table: str) -> None:
        rows, verdict = incoming[table], col("verdict")
        store.create(table, rows.schema)
        flagged_df, row_count = _with_id_verdict(store.read(table), rows)
        validated_df, metrics = materialize_with_metrics(
            _with_insert_verdict(store, table, flagged_df, rules.get(table, ())),
            refused=count_if(verdict != "inserted"),
            **checksum_measures(rows),
        )
        if checksums is not None:
            # Duplicate ids in a stored parent table fan out the join, so the metrics would not match the input rows.
            checksums[table] = checksum(
                rows, metrics if metrics["row_count"] == row_count else None
            )
        if all_or_nothing and metrics["refused"]:
            validated_df = validated_df.replace("inserted", "rejected", "verdict")
        valid_df = validated_df.filter(verdict == "inserted")
        rejected_df = validated_df.filter(verdict != "inserted")
        store.write(
            append={
                table: valid_df.select(*rows.columns),
                quarantine_table_name(table): rejected_df.drop("holder_id"),
            }
        )
        verdicts[table] = validated_df.select(
            col(rows.columns[0]).alias("row_id"), verdict, "holder_id"
        )

    _load_in_dependency_order(store, incoming, rules, insert_rows)
    return verdicts


def _with_id_verdict(stored_df: DataFrame, rows: DataFrame) -> tuple[DataFrame, int]:
    """Return the rows with an ``_id_verdict`` column flagging existing or duplicate ids, and the row count.

    A single pass over the ids finds duplicates and min/max bounds. New ids are usually unique and greater than all
    stored ids, in which case the rows need neither a scan for id ranges nor a shuffle by id.
    """
    id_col = rows.columns[0]
    occurrences = col("_copies")
    observation = Observation()
    id_counts_df = rows.groupBy(id_col).agg(count("*").alias("_copies"))
    measures = {
        "low": F.min(id_col),
        "high": F.max(id_col),
        "ids": count("*"),
        "rows": or_zero(F.sum(occurrences)),
    }
    id_counts_df = id_counts_df.observe(
        observation, *[expr.alias(name) for name, expr in measures.items()]
    )
    duplicate_ids_df = materialize(id_counts_df.filter(occurrences > 1))
    metrics = observation.get
    flagged_df = rows
    verdict = lit(None).cast("string")
    if metrics["rows"] > metrics["ids"]:
        flagged_df = lookup(flagged_df, duplicate_ids_df, id_col)
        verdict = when(occurrences.isNotNull(), "id_repeated")
    if not stored_df.filter(
        col(id_col).between(metrics["low"], metrics["high"])
    ).isEmpty():
        flagged_df = lookup(
            flagged_df,
            within_range(stored_df, rows, id_col).select(id_col).distinct(),
            id_col,
            found="_is_taken",
        )
        verdict = when(col("_is_taken"), "id_taken").otherwise(verdict)
    return (
        flagged_df.select(*rows.columns, verdict.alias("_id_verdict")),
        metrics["rows"],
    )


def _with_insert_verdict(
    store: Store, table: str, flagged_df: DataFrame, rules: Sequence[Rule]
) -> DataFrame:
    rows = flagged_df.drop("_id_verdict")
    stored_df = store.read(table)
    id_col = rows.columns[0]
    verdict = col("verdict")
    non_unique_rules = [rule for rule in rules if not isinstance(rule, Unique)]
    validated_df = with_rule_violations(
        flagged_df, non_unique_rules, {p: store.read(p) for p in _parent_tables(rules)}
    )
    violation = coalesce("_id_verdict", get("broken_rules", 0))
    null_id = lit(None).cast(rows.schema[0].dataType)
    validated_df = validated_df.withColumns(
        {"verdict": violation, "holder_id": null_id}
    )
    for key in (rule.columns for rule in rules if isinstance(rule, Unique)):
        validated_df = materialize(validated_df)
        key_holder = col("_claim")
        conflict = when(~key_holder["is_offered"], "key_taken").when(
            key_holder[id_col] != col(id_col), "key_repeated"
        )
        holder_id = when(
            verdict.isNull() & conflict.isNotNull(), key_holder[id_col]
        ).otherwise(col("holder_id"))
        validated_df = lookup(
            validated_df,
            resolve_key_conflicts(
                stored_df, validated_df.filter(verdict.isNull()), key
            ),
            key,
        )
        validated_df = validated_df.withColumns(
            {"verdict": coalesce(verdict, conflict), "holder_id": holder_id}
        ).drop("_claim")
    return validated_df.select(
        *rows.columns, "broken_rules", "verdict", "holder_id"
    ).fillna("inserted", "verdict")


def _parent_tables(rules: Sequence[Rule]) -> set[str]:
    return {rule.parent for rule in rules if isinstance(rule, ForeignKey)}


def _load_in_dependency_order(
    store: Store,
    incoming: Tables,
    rules: Mapping[str, Sequence[Rule]],
    load_table: Callable[[str], None],
) -> None:
    """Load each incoming table after the tables it references, running independent loads concurrently."""
    sorter = TopologicalSorter(
        {table: _parent_tables(rules.get(table, ())) for table in incoming}
    )
    sorter.prepare()
    while sorter.is_active():
        ready = sorter.get_ready()
        run_concurrently(
            store.spark,
            [partial(load_table, table) for table in ready if table in incoming],
        )
        sorter.done(*ready)


def reload_table(
    store: Store,
    name: str,
    rows: DataFrame,
    order: Sequence[ColumnOrName],
    restart_ids: bool,
) -> None:
    """Truncate a table, keeping its schema, and load ``rows`` with sequential ids assigned in ``order``.

    The ids start at 1 if ``restart_ids`` is set, otherwise they continue after the table's previous maximum id.
    """
    stored_df = store.read(name)
    last_id = 0 if restart_ids else highest_id(stored_df)
    store.truncate(name)
    store.append(
        name, with_row_number(rows, stored_df.columns[0], order, after=last_id)
    )


def copy_tables(
    store: Store, data_dir: str, table_names: Sequence[str], step: str
) -> None:
    """Write an independent copy of each changed table, raising ``IntegrityError`` if read-back verification fails.

    Each verified copy is committed separately, so an interrupted run resumes at the next table. ``step`` is
    recorded only in versions in which all copies are up to date.
    """
    for name in table_names:
        if store.begin(f"copy_{name}", table_locations(store.spark, data_dir, name)):
            source_df = read_verified_tables(store.spark, data_dir, [name])[name]
            require_same_rows(source_df, store.replace(name, source_df), name)
            store.steps.pop(step, None)
            store.commit(f"copy_{name}")
    if not store.is_done(step):
        store.commit(step)
