"""Text expressions: record ids, text templates and word tokens."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat_ws, lit, lower, regexp_extract_all

# Placeholder for a null id or name in record ids and in embedded text.
NULL_PLACEHOLDER = "None"

_WORD_CHARACTER = r"[\p{L}\p{Nd}]"


def as_text(value: Column) -> Column:
    """Cast a key or name to string, replacing null with `NULL_PLACEHOLDER`."""
    return coalesce(value.cast("string"), lit(NULL_PLACEHOLDER))


def concat_text(*parts: Column) -> Column:
    """Join the untrimmed parts with single spaces, replacing nulls with `NULL_PLACEHOLDER`."""
    return concat_ws(" ", *map(as_text, parts))


def is_null_or_empty(text: Column) -> Column:
    """Return whether the text is null or empty. Whitespace-only text is not considered empty."""
    return text.isNull() | (text == "")


def has_token(text: Column) -> Column:
    """Return whether the text contains a Unicode letter or decimal digit. False for null."""
    return text.isNotNull() & text.rlike(_WORD_CHARACTER)


def tokens(text: Column) -> Column:
    """Tokenize the lowercased text into runs of letters and digits, keeping duplicates."""
    return regexp_extract_all(lower(text), lit(_WORD_CHARACTER + "+"), 0)
