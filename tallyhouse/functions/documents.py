"""Typed access to JSON text through Spark's variant type.

Parsing is strict, duplicate keys resolve to the last value, and values keep their JSON type: the number 5
equals 5.0 but not the string "5".
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    col,
    concat,
    explode,
    lit,
    map_from_arrays,
    parse_json,
    regexp_extract_all,
    regexp_replace,
    schema_of_variant,
    struct,
    substring,
    to_json,
    try_element_at,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
    zip_with,
)

from tallyhouse.functions import ColumnOrName, as_column, is_true

# Matches a JSON string, a number, or any other single character.
_TOKEN_PATTERN = r'"(?:[^"\\]++|\\.)*+"|-?\d[\d.E+-]*|.'
_DOUBLE_PATTERN = r"\d(E|\.0\b)"
_NUMBER_PATTERN = r"-?[\d.]++(?:[eE][+-]?\d{1,4})?(?=\s*[,}])"
_ALLOW_DUPLICATE_KEYS_CONF = "spark.sql.variant.allowDuplicateKeys"


def with_parsed_json(rows: DataFrame, **texts: ColumnOrName) -> DataFrame:
    """Add a variant column for each JSON text, null where the text is not exactly one JSON value.

    Spark only parses duplicate keys when ``spark.sql.variant.allowDuplicateKeys`` is enabled, as it is by
    ``build_session``. This function enables it if unset and raises ``ValueError`` if it is explicitly disabled.
    """
    conf = rows.sparkSession.conf
    if conf.get(_ALLOW_DUPLICATE_KEYS_CONF, None) is None:
        conf.set(_ALLOW_DUPLICATE_KEYS_CONF, "true")
    elif conf.get(_ALLOW_DUPLICATE_KEYS_CONF).lower() != "true":
        raise ValueError(
            f"reading JSON needs {_ALLOW_DUPLICATE_KEYS_CONF}, which this session turns off"
        )
    for name, text in texts.items():
        # Spark ignores trailing content after the first value. Append a sentinel and treat
        # the text as valid only if the parser reads the sentinel as the next value.
        sentinel = xxhash64(text)
        wrapped = try_parse_json(
            concat(lit("["), text, lit(","), sentinel.cast("string"), lit("]"))
        )
        # The generator blocks predicate pushdown, which would re-parse the text for each downstream filter.
        rows = rows.withColumn(name, explode(array(wrapped)))
        is_valid = try_variant_get(name, "$[1]", "bigint") == sentinel
        rows = rows.withColumn(
            name, when(is_valid, try_variant_get(name, "$[0]", "variant"))
        )
    return rows


def kind(value: ColumnOrName) -> Column:
    """Return the JSON type: 'string', 'number', 'boolean', 'null', 'object' or 'array'; null for a missing value."""
    json_types = {
        "STR": "string",
        "BIG": "number",
        "DEC": "number",
        "DOU": "number",
        "BOO": "boolean",
        "VOI": "null",
        "OBJ": "object",
        "ARR": "array",
    }
    type_by_prefix = map_from_arrays(
        lit(list(json_types)), lit(list(json_types.values()))
    )
    return try_element_at(type_by_prefix, substring(schema_of_variant(value), 1, 3))


def field(document: ColumnOrName, key: str) -> Column:
    """Return the value of a top-level key, or null if it is missing or the document is not an object.

    ``key`` must be a simple identifier.
    """
    return try_variant_get(document, f"$.{key}", "variant")


def fields(document: ColumnOrName) -> Column:
    """Return the top-level keys and values as a map, or null if the document is not an object."""
    return as_column(document).try_cast("map<string,variant>")


def elements(document: ColumnOrName) -> Column:
    """Return the elements in order, or null if the document is not an array."""
    return as_column(document).try_cast("array<variant>")


def variant_to_text(value: ColumnOrName) -> Column:
    """Cast a variant to string: strings are unescaped, JSON null becomes null, and other values become JSON text."""
    return as_column(value).try_cast("string")


def preserve_number_text(text: ColumnOrName, key: str) -> Column:
    """Add a string copy of each numeric value of ``key`` to the JSON text, for use by ``get_number_text``.

    Spark parses a number with an exponent or more than 38 digits as a double, which can lose precision.
    ``key`` must be a simple identifier.
    """
    return regexp_replace(
        text,
        rf'[{{,]\s*+"{key}"\s*:\s*({_NUMBER_PATTERN})',
        f'$0,"_{key}_as_written":"$1"',
    )


def get_number_text(document: ColumnOrName, key: str) -> Column:
    """Return the original text of the number at ``key``, or null if the value is not a number.

    The document must be parsed from the output of ``preserve_number_text``.
    """
    value = field(document, key)
    return when(
        kind(value) == "number",
        variant_to_text(coalesce(field(document, f"_{key}_as_written"), value)),
    )


def json_equals(left: Column, right: Column) -> Column:
    """Return whether two JSON values are equal, ignoring whitespace, key order and number notation.

    Variants serialize canonically, except that a number written with an exponent serializes as a double.
    """

    def tokens_equal(a: Column, b: Column) -> Column:
        compare_as_doubles = a.rlike(_DOUBLE_PATTERN) | b.rlike(_DOUBLE_PATTERN)
        return is_true(
            (a == b)
            | (compare_as_doubles & (a.try_cast("double") == b.try_cast("double")))
        )

    texts = [to_json(left), to_json(right)]
    tokens = [regexp_extract_all(text, lit(_TOKEN_PATTERN), 0) for text in texts]
    has_double = texts[0].rlike(_DOUBLE_PATTERN) | texts[1].rlike(_DOUBLE_PATTERN)
    return (texts[0] == texts[1]) | (
        has_double & array_min(zip_with(*tokens, tokens_equal))
    )


def filter_json_contains(rows: DataFrame, json_col: str, pattern: str) -> DataFrame:
    """Keep rows where ``json_col`` is a JSON object containing every key-value pair of the flat object ``pattern``."""
    keys = list(parse_flat_pattern(pattern))
    # Keys appear verbatim unless the text uses escapes, so a substring prefilter avoids parsing most rows.
    for key in keys:
        rows = rows.filter(
            col(json_col).contains(f'"{key}"') | col(json_col).contains("\\")
        )
    rows = with_parsed_json(rows, _document=json_col).withColumn(
        "_document", explode(array(fields("_document")))
    )
    pattern_fields = fields(parse_json(lit(pattern)))
    for key in map(lit, keys):
        rows = rows.filter(
            json_equals(
                try_element_at("_document", key), try_element_at(pattern_fields, key)
            )
        )
    return rows.filter(col("_document").isNotNull()).drop("_document")


def build_json_object(**values: ColumnOrName) -> Column:
    """Serialize the given keys and values as a JSON object, keeping null fields."""
    record = struct(*[as_column(value).alias(key) for key, value in values.items()])
    return to_json(record, {"ignoreNullFields": "false"})


def parse_flat_pattern(pattern: str) -> dict:
    """Parse a search pattern into a dict, raising ``ValueError`` unless it is a flat JSON object."""
    error_message = f"the pattern must be a JSON object without nested objects or arrays, not {pattern!r}"
    try:
        # ``int`` rejects NaN and Infinity, which Python accepts by default although they are not valid JSON.
        parsed = json.loads(pattern, parse_constant=int)
    except ValueError as error:
        raise ValueError(error_message) from error
    if not isinstance(parsed, dict) or any(
        isinstance(value, (dict, list)) for value in parsed.values()
    ):
        raise ValueError(error_message)
    return parsed
