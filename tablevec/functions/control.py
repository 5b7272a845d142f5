"""Small combinators for building larger expressions."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import array, coalesce, lit, transform, when


def first_matching_label(conditions: Mapping[str, Column]) -> Column:
    """Return the label of the first true condition, or null if none is true."""
    labels = [when(condition, label) for label, condition in conditions.items()]
    return coalesce(*labels, lit(None).cast("string"))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once per row however often `body` references it.

    Spark does not eliminate common subexpressions inside the lambdas of array functions.
    """
    return transform(array(value), lambda bound: body(bound))[0]
