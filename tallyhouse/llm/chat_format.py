"""Render canonical turns as training text with a loss mask and parse them back, using only DataFrame functions."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    floor,
    lit,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    row_number,
    sort_array,
    struct,
    substring_index,
    transform,
    when,
)


@dataclass(frozen=True)
class ChatTemplate:
    """Template that formats a turn as ``turn_start``, role, ``role_end``, text and ``turn_end``.

    Roles and texts are escaped by doubling backslashes and inserting a backslash after the first character of each
    marker or ``reserved`` string. This prevents text from injecting a turn and is fully reversible.
    """

    turn_start: str = "<s>"
    role_end: str = "<sep>"
    turn_end: str = "</s>"
    reserved: tuple[str, ...] = ("[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self) -> None:
        if any(
            len(token) < 2 or "\\" in token
            for token in (*self._markers, *self.reserved)
        ):
            raise ValueError(
                "a control string needs two characters or more, and no backslash"
            )
        if any(
            marker[0] in other[1:]
            for marker in self._markers
            for other in self._markers
        ):
            raise ValueError(
                "markers could overlap with text: their first characters must not recur inside them"
            )

    def escape(self, text: Column) -> Column:
        """Escape backslashes, markers and reserved strings in the text."""
        control_tokens = (*self._markers, *self.reserved)
        start_patterns = [
            f"{re.escape(token[0])}(?={re.escape(token[1:])})"
            for token in control_tokens
        ]
        return regexp_replace(text, "|".join([r"\\", *start_patterns]), r"$0\\")

    def unescape(self, text: Column) -> Column:
        """Remove the escaping added by ``escape``."""
        return regexp_replace(text, r"(?s)\\(.)", "$1")

    def read_turns(self, formatted: Column) -> Column:
        """Parse formatted text into an array of turns, each with a ``role`` and ``text``."""

        def parse_turn(body: Column) -> Column:
            role, text = (
                self.unescape(substring_index(body, self.role_end, side))
                for side in (1, -1)
            )
            return struct(role.alias("role"), text.alias("text"))

        pattern = f"(?s){re.escape(self.turn_start)}(.*?){re.escape(self.turn_end)}"
        return transform(regexp_extract_all(formatted, lit(pattern)), parse_turn)

    @property
    def _markers(self) -> tuple[str, ...]:
        return self.turn_start, self.role_end, self.turn_end


DEFAULT_TEMPLATE = ChatTemplate()


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = DEFAULT_TEMPLATE,
    parts_per_segment: int | None = None,
) -> DataFrame:
    """Render ``extract_canonical_turns`` output as ``conv_id``, ``segment``, ``formatted`` text and ``loss_spans``.

    Loss spans (zero-based ``start`` and ``length``, in UTF-8 bytes) cover the text of the trained roles, excluding
    markers. Each conversation is one segment unless ``parts_per_segment`` splits it by ``part``, which distributes
    very long conversations across tasks. Concatenating the segments in order gives the full conversation.

    Turns are ordered by part (nulls last) and position, with role and text as tiebreakers. Duplicate turns are
    preserved, a null role or text is treated as empty, and turns with a null id form one conversation. Other columns
    are ignored, and empty input gives an empty result.
    """
    role, text = (coalesce(name, lit("")).alias(name) for name in ("role", "text"))
    segment = (
        floor(col("part") / parts_per_segment)
        if parts_per_segment
        else lit(0).cast("long")
    )
    turns = turns.select(
        "conv_id", segment.alias("segment"), "part", "position", role, text
    )
    turn_window = Window.partitionBy("conv_id", "segment").orderBy(
        asc_nulls_last("part"), "position", "role", "text"
    )
    rendered = turns.withColumn("number", row_number().over(turn_window)).select(
        "conv_id",
        "segment",
        "number",
        col("role").isin(*template.trained_roles).alias("trained"),
        concat(
            lit(template.turn_start),
            template.escape(col("role")),
            lit(template.role_end),
        ).alias("head"),
        template.escape(col("text")).alias("body"),
    )
    body_length = octet_length("body")
    suffix_length = len(template.turn_end.encode())
    sum_window = Window.partitionBy("conv_id", "segment").orderBy("number")
    start = (
        F.sum(octet_length("head") + body_length + suffix_length).over(sum_window)
        - body_length
        - suffix_length
    )
    numbered_turn = struct(
        "number", concat("head", "body", lit(template.turn_end)).alias("text")
    )
    loss_span = when(col("trained"), struct("start", body_length.alias("length")))
    return (
        rendered.withColumn("start", start.cast("int"))
        .groupBy("conv_id", "segment")
        .agg(
            array_join(sort_array(collect_list(numbered_turn))["text"], "").alias(
                "formatted"
            ),
            sort_array(collect_list(loss_span)).alias("loss_spans"),
        )
    )


def parse_formatted_conversations(
    formatted: DataFrame, template: ChatTemplate = DEFAULT_TEMPLATE
) -> DataFrame:
    """Add the parsed ``turns`` and ``loss_text``, the concatenated and unescaped text of all loss spans."""

    def extract_loss_text(data: Column) -> Column:
        spans = transform(
            "loss_spans",
            lambda span: data.substr(span["start"] + 1, span["length"]).cast("string"),
        )
        return array_join(spans, "")

    # Wrap the text in a single-element array so it is encoded once rather than once per span.
    loss_text = transform(array(col("formatted").cast("binary")), extract_loss_text)[0]
    return formatted.withColumns(
        {
            "turns": template.read_turns(col("formatted")),
            "loss_text": template.unescape(loss_text),
        }
    )
