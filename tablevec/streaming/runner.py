"""Write streams to keyed tables with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tablevec.sinks.keyed_table import KeyedTable, Marks
from tablevec.storage import read_document


@dataclass(frozen=True)
class Pace:
    """Trigger settings for a streaming query.

    With an `interval`, such as '1 minute', the query runs until stopped. Without one, it processes
    the available data and exits. `files_per_batch` caps each micro-batch, even with a backlog.
    """

    files_per_batch: int = 1000
    interval: str | None = None


def run_stream(
    stream_df: DataFrame,
    name: str,
    target: KeyedTable,
    apply_batch: Callable[[DataFrame, Marks], object],
    trigger_config: Pace,
) -> None:
    """Call `apply_batch(batch_df, marks)` per micro-batch, storing the checkpoint under `target`.

    `apply_batch` must commit the progress marks to `target` as its last step. They are used to
    detect and skip batches that Spark replays after a restart.
    """

    def apply_batch_once(batch_df: DataFrame, batch_id: int) -> None:
        # Like batch IDs, the query ID is scoped to the checkpoint and resets with it.
        query_id = read_document(batch_df.sparkSession, f"{checkpoint_path}/metadata")[
            "id"
        ]
        marks = {f"{name}/{query_id}": batch_id}
        if target.has_reached(marks):
            # Stateful operators only update their state if the batch is computed.
            batch_df.write.format("noop").mode("append").save()
        else:
            apply_batch(batch_df, marks)

    checkpoint_path = f"{target.path}/checkpoints/{name}"
    trigger = (
        {"processingTime": trigger_config.interval}
        if trigger_config.interval
        else {"availableNow": True}
    )
    query = (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_path)
        .foreachBatch(apply_batch_once)
        .trigger(**trigger)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
