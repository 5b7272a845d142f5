"""Exact distinct counts of dense integers, such as day numbers, using bitmasks.

`count_distinct` shuffles one row per group and value. A bitmask stores 64 consecutive values in one
long and supports partial aggregation, so it shares a hash aggregate and a shuffle with the other
aggregates.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    call_function,
    lit,
    pmod,
    shiftright,
    when,
    zeroifnull,
)

MASK_BITS = 64


def bitmask_index(value: Column) -> Column:
    """Return the index of the value's bitmask: 0 for 0 to 63, -1 for -64 to -1, and so on."""
    return shiftright(value, 6)


def count_distinct_in_bitmask(value: Column) -> Column:
    """Count a group's distinct non-null values. All must have the same `bitmask_index`."""
    bit = call_function(
        "shiftleft", lit(1).cast("long"), pmod(value, MASK_BITS).cast("int")
    )
    return zeroifnull(bit_count(bit_or(bit))).cast("long")


def count_distinct_bounded(value: Column, max_value: int) -> Column:
    """Count a group's distinct non-null values. All must be between 0 and `max_value`."""
    indices = range(max_value // MASK_BITS + 1)
    return sum(
        count_distinct_in_bitmask(when(bitmask_index(value) == i, value))
        for i in indices
    )
