"""Tree aggregation over Arrow batches, for matrix-valued statistics."""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Iterable, Iterator
from functools import reduce
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

Summary = TypeVar("Summary")

FAN_IN = 16


def tree_aggregate(
    df: DataFrame,
    summarise: Callable[[pa.RecordBatch], Summary],
    merge: Callable[[Summary, Summary], Summary],
    is_large: bool = False,
) -> Summary | None:
    """Compute a fixed-size summary per batch and merge them into one. Return None if `df` is empty.

    Summaries are merged level by level on the executors, so the driver collects at most `FAN_IN` of
    them, or only one if `is_large` is set. `df` should be a scan or a checkpoint, whose partition
    count is known without running a job.
    """

    def merge_and_serialize(summaries: Iterable[Summary]) -> Iterator[pa.RecordBatch]:
        summaries = iter(summaries)
        if (first := next(summaries, None)) is not None:
            yield pa.record_batch(
                {"summary": [pickle.dumps(reduce(merge, summaries, first))]}
            )

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return merge_and_serialize(
            summarise(batch) for batch in batches if batch.num_rows
        )

    def merge_partials(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return merge_and_serialize(
            pickle.loads(s.as_py()) for batch in batches for s in batch["summary"]
        )

    summaries = df.mapInArrow(aggregate_partition, "summary binary")
    num_partitions = df.rdd.getNumPartitions()
    while num_partitions > FAN_IN:
        num_partitions = math.ceil(num_partitions / FAN_IN)
        summaries = summaries.repartition(num_partitions).mapInArrow(
            merge_partials, "summary binary"
        )
    if is_large and num_partitions > 1:
        # Merge in a fixed order to keep floating-point sums deterministic.
        single_partition = summaries.withColumn(
            "task", spark_partition_id()
        ).repartition(1)
        ordered = single_partition.sortWithinPartitions("task")
        summaries = ordered.mapInArrow(merge_partials, "summary binary")
    collected = [pickle.loads(row.summary) for row in summaries.collect()]
    return reduce(merge, collected) if collected else None


def add_up(left: tuple, right: tuple) -> tuple:
    """Add two tuples of partial sums element-wise."""
    return tuple(a + b for a, b in zip(left, right))
