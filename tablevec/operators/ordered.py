"""Running aggregates over ordered groups of any size.

A regular window sends an entire group to one task. Here rows are range-partitioned by group and
sort order, so a large group spans many partitions. Each partition evaluates the window locally and
combines the result with the aggregate of the group's preceding partitions.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    greatest,
    least,
    lit,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from tablevec.storage import materialize

_SLICE_KEY = ["_group", "_slice"]


@dataclass(frozen=True)
class OrderedGroups:
    """Grouped rows with a deterministic, tie-free sort order within each group."""

    _sliced: DataFrame
    _order: Sequence[Column]

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[Column]
    ) -> OrderedGroups:
        """Range-partition `df` by `keys` and `order`. With no keys, all rows form one group."""
        partitioned = (
            df.withColumn("_group", struct(lit(0), *keys))
            .repartitionByRange("_group", *order)
            .withColumn("_slice", spark_partition_id())
        )
        # Range bounds are sampled, so materialize to keep partitions stable across reads.
        return cls(materialize(partitioned), order)

    @property
    def rows(self) -> DataFrame:
        """The input rows with all columns added so far."""
        return self._sliced.drop(*_SLICE_KEY)

    def with_earlier(
        self, name: str, agg_func: Callable[[Column], Column], value: Column
    ) -> OrderedGroups:
        """Add the `F.sum`, `F.min` or `F.max` of `value` over the group's preceding rows.

        The result is null for the first row of each group.
        """
        combine = {F.sum: _null_safe_add, F.min: least, F.max: greatest}[agg_func]
        preceding = Window.rowsBetween(Window.unboundedPreceding, -1)
        preceding_partitions = preceding.partitionBy("_group").orderBy("_slice")
        prefix_aggs = (
            self._sliced.groupBy(*_SLICE_KEY)
            .agg(agg_func(value).alias("_total"))
            .select(
                *_SLICE_KEY,
                agg_func(col("_total")).over(preceding_partitions).alias("_carried"),
            )
            .filter(col("_carried").isNotNull())
        )
        local_agg = agg_func(value).over(
            preceding.partitionBy(*_SLICE_KEY).orderBy(*self._order)
        )
        # Safe to broadcast: only a partition's first group can start in an earlier partition, so
        # there is at most one prefix row per partition.
        joined = self._sliced.join(broadcast(prefix_aggs), _SLICE_KEY, "left")
        result = joined.withColumn(name, combine(col("_carried"), local_agg)).drop(
            "_carried"
        )
        return replace(self, _sliced=result)

    def with_position(self, name: str) -> OrderedGroups:
        """Add the 1-based row number within each group."""
        counted = self.with_earlier(name, F.sum, lit(1))._sliced
        return replace(self, _sliced=counted.withColumn(name, zeroifnull(name) + 1))

    def with_rank(self, name: str, value: Column) -> OrderedGroups:
        """Add the SQL-style rank of `value`, which must be non-decreasing in the sort order."""
        groups = self.with_position("_position").with_earlier("_previous", F.max, value)
        tie_start = when(~value.eqNullSafe(col("_previous")), col("_position"))
        ranked = groups.with_earlier(name, F.max, tie_start)._sliced
        ranked = ranked.withColumn(name, greatest(name, tie_start))
        return replace(self, _sliced=ranked.drop("_position", "_previous"))


def _null_safe_add(left: Column, right: Column) -> Column:
    return coalesce(left + right, left, right)
