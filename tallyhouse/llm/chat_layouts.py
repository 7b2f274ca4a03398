"""Normalise chat records with mixed layouts into canonical turns, using only DataFrame functions.

Each record is a variant, built with ``try_parse_json`` from a JSON line or ``to_variant_object`` from typed columns.
Its nested field paths are hashed into a schema fingerprint, which selects one of the declared ``LAYOUTS``. Paths not
used by any layout are excluded from the hash, so ids and metadata do not affect layout detection.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    flatten,
    lit,
    map_entries,
    map_from_arrays,
    posexplode,
    sort_array,
    struct,
    transform,
    try_element_at,
    try_variant_get,
    when,
    xxhash64,
)


@dataclass(frozen=True)
class FixedRoleTurn:
    """Extracts one turn with a fixed role by joining the present, non-null fields with blank lines."""

    role: str
    fields: tuple[str, ...]

    def paths(self) -> list[str]:
        """Return the field paths this extractor reads."""
        return [f"$.{name}" for name in self.fields]

    def turns(self, record: Column) -> Column:
        """Return a single-turn array, or an empty array if the record has none of the fields."""
        texts = [try_variant_get(record, path, "string") for path in self.paths()]
        turn = struct(
            lit(self.role).alias("role"), concat_ws("\n\n", *texts).alias("text")
        )
        return when(coalesce(*texts).isNotNull(), array(turn)).otherwise(array())


@dataclass(frozen=True)
class MessageTurns:
    """Extracts turns that have their own role field from the ``within`` array if set, else from the record itself."""

    role: str
    text: str
    within: str | None = None
    role_names: Mapping[str, str] = field(default_factory=dict)

    def paths(self) -> list[str]:
        """Return the field paths this extractor reads."""
        return [
            f"$.{self.within}[].{name}" if self.within else f"$.{name}"
            for name in (self.role, self.text)
        ]

    def turns(self, record: Column) -> Column:
        """Return an array of turns. A null or missing role or text becomes an empty string."""
        messages = (
            try_variant_get(record, f"$.{self.within}", "array<variant>")
            if self.within
            else array(record)
        )
        return coalesce(
            transform(messages, lambda message: self._turn(message)), array()
        )

    def _turn(self, message: Column) -> Column:
        role, text = (
            try_variant_get(message, f"$.{name}", "string")
            for name in (self.role, self.text)
        )
        mapped = [
            when(role == alias, canonical)
            for alias, canonical in self.role_names.items()
        ]
        return struct(
            coalesce(*mapped, role, lit("")).alias("role"),
            coalesce(text, lit("")).alias("text"),
        )


Layouts = Mapping[str, Sequence[FixedRoleTurn | MessageTurns]]

_SYSTEM_TURN = FixedRoleTurn("system", ("system",))
LAYOUTS: Layouts = {
    "turn": [MessageTurns("role", "text")],
    "messages": [_SYSTEM_TURN, MessageTurns("role", "content", within="messages")],
    "dialogue": [
        _SYSTEM_TURN,
        MessageTurns(
            "from", "value", "conversations", {"human": "user", "gpt": "assistant"}
        ),
    ],
    "instruction": [
        _SYSTEM_TURN,
        FixedRoleTurn("user", ("instruction", "input")),
        FixedRoleTurn("assistant", ("output",)),
    ],
    "prompt": [
        _SYSTEM_TURN,
        FixedRoleTurn("user", ("prompt",)),
        FixedRoleTurn("assistant", ("completion", "response")),
    ],
    "question": [
        FixedRoleTurn("user", ("context", "question")),
        FixedRoleTurn("assistant", ("answer.text",)),
    ],
}


def field_paths(value: Column, depth: int, path: Column | None = None) -> Column:
    """Return a variant's field paths up to ``depth`` levels, e.g. ``$.messages[].role``. May contain duplicates."""
    path = lit("$") if path is None else path
    if not depth:
        return array(path)

    def build_child(suffix: Column, child_value: Column) -> Column:
        return struct(concat(path, suffix).alias("path"), child_value.alias("value"))

    fields = map_entries(try_variant_get(value, "$", "map<string, variant>"))
    children = coalesce(
        transform(
            fields,
            lambda entry: build_child(concat(lit("."), entry["key"]), entry["value"]),
        ),
        transform(
            try_variant_get(value, "$", "array<variant>"),
            lambda element: build_child(lit("[]"), element),
        ),
        array(),
    )
    child_paths = transform(
        children, lambda child: field_paths(child["value"], depth - 1, child["path"])
    )
    return concat(array(path), flatten(child_paths))


def with_layout(records: DataFrame, layouts: Layouts = LAYOUTS) -> DataFrame:
    """Add the schema ``fingerprint`` and detected ``layout`` name for each ``record``.

    The first layout containing all of the record's known paths is selected. The layout is null if the record is null,
    has no known paths or mixes layouts. Filter on null to find records that ``extract_canonical_turns`` cannot parse.
    """
    paths = {
        name: sorted(path for part in parts for path in part.paths())
        for name, parts in layouts.items()
    }
    known_paths = sorted(set().union(*paths.values()))
    max_depth = max(path.count(".") + path.count("[]") for path in known_paths)
    present_paths = array_intersect(
        lit(known_paths), field_paths(col("record"), max_depth)
    )
    registry = {
        " ".join(subset): name
        for name, layout_paths in reversed(paths.items())
        for size in range(1, len(layout_paths) + 1)
        for subset in combinations(layout_paths, size)
    }
    layout_lookup = map_from_arrays(
        array(*map(xxhash64, map(lit, registry))), lit(list(registry.values()))
    )
    fingerprinted = records.withColumn(
        "fingerprint", xxhash64(array_join(sort_array(present_paths), " "))
    )
    return fingerprinted.withColumn(
        "layout", try_element_at(layout_lookup, col("fingerprint"))
    )


def extract_canonical_turns(
    records: DataFrame, layouts: Layouts = LAYOUTS
) -> DataFrame:
    """Return one row per turn with ``conv_id``, ``part``, ``position`` within the record, ``role`` and ``text``.

    ``part`` orders the records of a multi-record conversation. Null ids, null parts and duplicate records are
    preserved. Records with no matching layout produce no turns, other columns are ignored, and empty input gives an
    empty result.
    """
    classified = with_layout(records.select("conv_id", "part", "record"), layouts)
    turns = [
        when(
            col("layout") == name,
            concat(*[part.turns(col("record")) for part in parts]),
        )
        for name, parts in layouts.items()
    ]
    exploded = classified.select(
        "conv_id", "part", posexplode(coalesce(*turns)).alias("position", "turn")
    )
    return exploded.select("conv_id", "part", "position", "turn.*")
