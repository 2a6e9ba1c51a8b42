"""Parse JSON documents and CSV lines, returning null for malformed input instead of failing or guessing."""

from __future__ import annotations

import secrets
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    concat,
    from_csv,
    from_json,
    get,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    transform,
    try_parse_json,
    try_variant_get,
    when,
)

_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unreadable",
}

# Without this, Spark treats a duplicate key as a syntax error when parsing a variant.
JSON_SETTINGS = {"spark.sql.variant.allowDuplicateKeys": "true"}

# The key is random so that an input document cannot spoof the wrapper around it.
_FRAME_KEY = f"frame_{secrets.token_hex(8)}"

_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_ANY_FIELD = rf'\G("{_QUOTED_TEXT}"[^,]*+|[^",][^,]*+|),'

# A simple line has few fields, no control characters or byte order mark, and quotes only around whole fields.
_SIMPLE_MAX_FIELDS = 12
_SIMPLE_FIELD = r'(?:"(?:[^"\x00-\x1f]++|"")*+"|[^",\x00-\x1f]*+)'
_SIMPLE_LINE = rf"\A(?!\x{{FEFF}}){_SIMPLE_FIELD}(?:,{_SIMPLE_FIELD}){{0,{_SIMPLE_MAX_FIELDS - 1}}}+\z"
_END_SENTINEL = "\x03"


def extract_json_value(document: Column, path: str, value_type: str) -> Column:
    """Extract the value at a dotted ``path`` as ``value_type``; null unless the whole document is valid JSON.

    Spark stops parsing after the first JSON value and ignores trailing content. To detect it, the document is
    wrapped in an array and followed by a sentinel element, which is reached only if there is no trailing content.
    A valid document with a type mismatch is reparsed as a variant, so that only the mismatched value becomes
    null. The session must be configured with ``JSON_SETTINGS``.
    """
    wrapped = concat(
        lit(f'{{"{_FRAME_KEY}":['), document, lit(f',{{"{_FRAME_KEY}":true}}]}}')
    )
    root_key, *nested_keys = path_keys = path.split(".")
    nested_type = value_type
    for key in reversed(nested_keys):
        nested_type = f"struct<{key}: {nested_type}>"

    def extract_from_variant(wrapper: Column) -> Column:
        has_sentinel = try_variant_get(
            wrapper, f"$.{_FRAME_KEY}[1].{_FRAME_KEY}", "boolean"
        )
        return when(
            has_sentinel,
            try_variant_get(wrapper, f"$.{_FRAME_KEY}[0].{path}", value_type),
        )

    def extract_from_struct(wrapper: Column) -> Column:
        value = get(wrapper[_FRAME_KEY], 0)
        has_sentinel = get(wrapper[_FRAME_KEY], 1)[_FRAME_KEY]
        for key in path_keys:
            value = value[key]
        fallback = _evaluate_once(
            try_parse_json(wrapper["unreadable"]), extract_from_variant
        )
        return when(wrapper["unreadable"].isNotNull(), fallback).when(
            has_sentinel, value
        )

    schema = f"{_FRAME_KEY} array<struct<{root_key}: {nested_type}, {_FRAME_KEY}: boolean>>, unreadable string"
    return _evaluate_once(from_json(wrapped, schema, _STRICT_JSON), extract_from_struct)


def csv_fields(line: Column) -> Column:
    """Split a CSV line into unquoted fields, with empty fields as null. Return null if a quote is unterminated.

    No schema is needed, so files with different headers are read in one pass, and lines are neither padded
    nor truncated. Only simple lines use Spark's CSV parser, which is several times faster than the regex
    fallback but unreliable when quotes are misplaced.
    """
    return when(line.rlike(_SIMPLE_LINE), _parse_simple_fields(line)).otherwise(
        _parse_fields_with_regex(line)
    )


def _parse_simple_fields(line: Column) -> Column:
    """Parse a line with ``from_csv``, which pads to the schema width, so a sentinel field marks the line's end."""
    names = [f"field_{index}" for index in range(_SIMPLE_MAX_FIELDS + 1)]
    schema = ", ".join(f"{name} string" for name in names)
    parsed = from_csv(concat(line, lit(f',"{_END_SENTINEL}"')), schema, {"escape": '"'})
    padded = _evaluate_once(parsed, lambda row: array(*(row[name] for name in names)))
    return _evaluate_once(
        padded,
        lambda fields: F.slice(fields, 1, array_position(fields, _END_SENTINEL) - 1),
    )


def _parse_fields_with_regex(line: Column) -> Column:
    """Parse a line with a regex; null if an unterminated quote stops the match before the end of the line."""

    def unquote(field: Column) -> Column:
        quoted, suffix = (
            regexp_extract(field, f'(?s)^"({_QUOTED_TEXT})"(.*)', group)
            for group in (1, 2)
        )
        text = concat(replace(quoted, lit('""'), lit('"')), suffix)
        return (
            when(field.isin("", '""'), None)
            .when(field.startswith('"'), text)
            .otherwise(field)
        )

    def unquote_if_complete(fields: Column) -> Column:
        return when(array_join(fields, ",") == line, transform(fields, unquote))

    return _evaluate_once(
        regexp_extract_all(concat(line, lit(",")), lit(_ANY_FIELD), 1),
        unquote_if_complete,
    )


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` once no matter how often it is referenced."""
    return transform(array(value), func)[0]
