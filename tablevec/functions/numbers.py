"""Numeric conversions for vector elements."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    lit,
    log1p,
    nanvl,
    regexp_extract,
    signum,
    typeof,
    when,
    xxhash64,
)

INFINITY = float("inf")
NAN = float("nan")

# Stricter than Spark's cast, which also accepts forms such as "1d" and "0x1p3".
_NUMBER_PATTERN = (
    r"(?i)\A\s*([+-]?(?:(?:\d++\.?\d*+|\.\d++)(?:e[+-]?\d++)?|inf(?:inity)?))\s*\z"
)


def parse_number(text: Column) -> Column:
    """Parse a decimal number or signed infinity from a string. Return null for anything else."""
    return regexp_extract(text, _NUMBER_PATTERN, 1).try_cast("double")


def safe_double(value: Column) -> Column:
    """Cast a number, boolean or string to double. Null, NaN and unparseable strings become 0."""
    number = when(
        typeof(value) == "string", parse_number(value.cast("string"))
    ).otherwise(value.try_cast("double"))
    return coalesce(nanvl(number, lit(0.0)), lit(0.0))


def signed_log(value: Column) -> Column:
    """Return sign(x) * ln(1 + |x|), which compresses heavy tails while preserving the sign."""
    number = value.cast("double")
    return signum(number) * log1p(F.abs(number))


def hash_fraction(*columns: Column | str) -> Column:
    """Hash the columns to a pseudorandom number in [0, 1] that is stable across task retries."""
    return xxhash64(*columns) / 2.0**64 + 0.5
