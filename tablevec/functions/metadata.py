"""Expressions for record metadata, stored as a JSON object with no fixed schema."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_distinct,
    btrim,
    coalesce,
    concat,
    concat_ws,
    from_json,
    get,
    greatest,
    length,
    lit,
    map_contains_key,
    map_entries,
    map_filter,
    map_from_entries,
    md5,
    regexp_extract_all,
    regexp_replace,
    shiftright,
    size,
    struct,
    substring,
    to_json,
    transform,
    try_parse_json,
    when,
)

from tablevec.functions.control import first_matching_label, let
from tablevec.functions.numbers import parse_number

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Matches a string literal, one structural character, or a run of any other characters.
_JSON_TOKEN_PATTERN = r'"(?:[^"\\]++|\\.)*+"|[\[\]{}:,]|[^"\[\]{}:,]++'


def to_metadata_json(fields: Column) -> Column:
    """Serialize a struct to JSON, preserving null fields."""
    return to_json(fields, {"ignoreNullFields": "false"})


def parse_json_object(text: Column) -> Column:
    """Parse top-level keys into a map of raw JSON values; null unless `text` is one JSON object.

    For duplicate top-level keys, the last value is kept. Values are left unparsed, so they may
    contain duplicate nested keys and arbitrarily large numbers.
    """
    # Spark's parser ignores anything after the first value. To detect trailing content, wrap the
    # text in an array with a sentinel, which is second only if the text held exactly one value.
    sentinel = md5(text)
    wrapped = concat(lit("["), text, lit(',{"'), sentinel, lit('":0}]'))

    def is_single_object(parsed: Column) -> Column:
        has_sentinel = map_contains_key(get(parsed, 1), sentinel)
        return (size(parsed) == 2) & get(parsed, 0).isNotNull() & has_sentinel

    def extract_entries(positions: Column) -> Column:
        def text_after(i: Column) -> Column:
            segment = substring(
                text, positions[i] + 1, positions[i + 1] - positions[i] - 1
            )
            return btrim(segment, lit(" \t\r\n"))

        def build_entry(_: Column, i: Column) -> Column:
            return struct(
                _unquote_json(text_after(2 * i)).alias("key"),
                text_after(2 * i + 1).alias("value"),
            )

        return transform(
            F.slice(positions, 1, shiftright(size(positions) - 1, 1)), build_entry
        )

    is_object = let(
        from_json(wrapped, "array<map<string, string>>", _STRICT_JSON_OPTIONS),
        is_single_object,
    )
    return when(
        is_object,
        let(
            let(_top_level_delimiter_positions(text), extract_entries),
            _deduplicate_keys,
        ),
    )


def value_type(value: Column) -> Column:
    """Return 'string', 'number', 'boolean', 'null', 'array' or 'object'; null if absent."""
    return let(
        value,
        lambda raw: first_matching_label(
            {
                "string": raw.startswith('"'),
                "boolean": raw.isin("true", "false"),
                "null": raw == "null",
                "array": raw.startswith("["),
                "object": raw.startswith("{"),
                "number": raw.isNotNull(),
            }
        ),
    )


def string_value(value: Column) -> Column:
    """Return the unquoted value if it is a JSON string, otherwise null."""
    return let(value, lambda raw: when(raw.startswith('"'), _unquote_json(raw)))


def number_value(value: Column) -> Column:
    """Return the value as a double if it is a JSON number, otherwise null."""
    return value.try_cast("double")


def parse_json_long(value: Column) -> Column:
    """Return the value as a long if it is a JSON number within range, otherwise null."""
    return coalesce(value.try_cast("long"), number_value(value).try_cast("long"))


def coerce_json_number(value: Column) -> Column:
    """Coerce a JSON number, boolean (1 or 0) or numeric string to a double, otherwise null."""
    bool_as_double = when(value == "true", 1.0).when(value == "false", 0.0)
    return coalesce(
        number_value(value), bool_as_double, let(string_value(value), parse_number)
    )


def upsert_json_entries(entries: Column, updates: Mapping[str, Column]) -> Column:
    """Upsert `updates` into the parsed `entries` and serialize the result to JSON.

    A null `entries` map is treated as empty. All other values are preserved verbatim.
    """

    def serialize_entry(entry: Column) -> Column:
        key = to_json(entry["key"].cast("variant"))
        return concat(lit(","), key, lit(":"), entry["value"])

    updates_json = to_metadata_json(
        struct(*[value.alias(key) for key, value in updates.items()])
    )
    unchanged = map_entries(map_filter(entries, lambda key, _: ~key.isin(*updates)))
    json_prefix = regexp_replace(updates_json, r"\}\z", "")
    return concat_ws("", json_prefix, transform(unchanged, serialize_entry), lit("}"))


def _unquote_json(raw: Column) -> Column:
    return try_parse_json(raw).try_cast("string")


def _top_level_delimiter_positions(text: Column) -> Column:
    """Return the 1-based positions of a valid JSON object's top-level braces, colons and commas."""

    def advance(state: Column, token: Column) -> Column:
        depth_delta = (
            when(token.isin("{", "["), 1).when(token.isin("}", "]"), -1).otherwise(0)
        )
        depth = state["depth"] + depth_delta
        offset = state["place"] + length(token)
        is_delimiter = (greatest(state["depth"], depth) == 1) & token.isin(
            "{", ":", ",", "}"
        )
        positions = when(is_delimiter, array_append(state["marks"], offset)).otherwise(
            state["marks"]
        )
        return struct(
            depth.alias("depth"), offset.alias("place"), positions.alias("marks")
        )

    empty = array().cast("array<int>")
    initial = struct(lit(0).alias("depth"), lit(0).alias("place"), empty.alias("marks"))
    return aggregate(
        regexp_extract_all(text, lit(_JSON_TOKEN_PATTERN), 0), initial, advance
    )["marks"]


def _deduplicate_keys(entries: Column) -> Column:
    keys = entries["key"]
    last_per_key = F.filter(
        entries,
        lambda entry, i: ~array_contains(
            F.slice(keys, i + 2, size(keys)), entry["key"]
        ),
    )
    has_duplicates = size(array_distinct(keys)) < size(keys)
    return map_from_entries(when(has_duplicates, last_per_key).otherwise(entries))
