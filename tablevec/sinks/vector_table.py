"""The vector table: fixed-dimension records keyed by namespace and id."""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection
from dataclasses import replace
from datetime import UTC, datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    isnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from tablevec.functions.vectors import DIMENSION, zero_pad
from tablevec.operators.records import (
    RECORD_KEY,
    validate_records,
    deduplicate_keep_last,
)
from tablevec.sinks.keyed_table import (
    SUPERSEDED,
    Change,
    KeyedTable,
    Marks,
    WriteMode,
    with_hash_join_hint,
)
from tablevec.storage import create_document, resolve_output_folder, read_document

log = logging.getLogger(__name__)

METRIC = "cosine"

# Ordering columns for last-write-wins between uploads of a record. Null for job-built records.
UPLOAD_ORDER = ("sent_at", "upload_id")

_SCHEMA = (
    "namespace_name string, record_id string, vector_values array<double>, metadata_json string, "
    "sent_at timestamp_ntz, upload_id bigint, run_time timestamp_ntz, is_removed boolean"
)


def write_order() -> Column:
    """Return the sort key that orders a `VectorTable.entries` row among all writes to its key.

    Rows built, restored or deleted by a job sort after every upload sent before the job's run
    time, and before all other uploads.
    """
    upload_id = when(isnull("run_time"), col("upload_id"))
    return struct(
        coalesce("run_time", "sent_at").alias("time"), upload_id.alias("upload")
    )


class RunCounts(NamedTuple):
    """Row counts for a load. `rejected`, `superseded` and `written` sum to `fetched`."""

    fetched: int
    rejected: int
    superseded: int
    written: int


AuditCallback = Callable[[RunCounts], None]


class VectorTable(KeyedTable):
    """Opens or creates the table at `path`. Raises if an existing table has different settings.

    A store's vector has a few feature values and 1,500 zeros, so trailing zeros may be omitted.
    `records` returns zero-padded vectors; `read` returns them as stored, which is enough for
    computing norms, reading leading elements and copying between tables.

    By default, builds and deletes use the current time and overwrite the stored rows. Given a
    `run_time` in UTC, they apply as of that time instead and preserve later writes.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str | None = None,
        dimension: int = DIMENSION,
        metric: str = METRIC,
        run_time: str | None = None,
    ):
        path = resolve_output_folder(spark, path, "index")
        super().__init__(
            spark, path, _SCHEMA, RECORD_KEY, partition_by="namespace_name"
        )
        self.dimension = dimension
        self.metric = metric
        self.run_time = run_time
        expected = {"dimension": dimension, "metric": metric}
        spec_path = f"{path}/spec.json"
        if read_document(spark, spec_path) is None:
            create_document(spark, spec_path, expected)
        if (actual := read_document(spark, spec_path)) != expected:
            raise ValueError(f"the vector table at {path} has {actual}, not {expected}")

    @classmethod
    def existing(cls, spark: SparkSession, path: str) -> VectorTable:
        """Open an existing table for reading. A mistyped path raises instead of reading as empty."""
        if read_document(spark, f"{path}/spec.json") is None:
            raise FileNotFoundError(f"there is no vector table at {path}")
        return cls(spark, path)

    def entries(self, namespaces: Collection[str] | None = None) -> DataFrame:
        """Return the latest write per key, with its `run_time` and `is_removed` tombstone flag."""
        return super().read(namespaces)

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Return the current records as stored, optionally limited to the given namespaces."""
        return (
            self.entries(partitions)
            .filter(isnull("is_removed"))
            .drop("run_time", "is_removed")
        )

    def records(self, namespaces: Collection[str] | None = None) -> DataFrame:
        """Return the current records with vectors zero-padded to the table's dimension."""
        vector = zero_pad(col("vector_values"), self.dimension)
        return self.read(namespaces).withColumn("vector_values", vector)

    def rejects(self) -> DataFrame:
        """Return the deduplicated rows rejected by loads, with their stage and reason."""
        return self.set_aside().drop("run_time", "is_removed")

    def is_after_run(self) -> Column:
        """Return a predicate for `entries` rows written after `run_time`; false if it is unset."""
        if self.run_time is None:
            return lit(False)
        run_order = struct(
            self._time().alias("time"), lit(None).cast("long").alias("upload")
        )
        return write_order() > run_order

    def stamped(self, df: DataFrame) -> DataFrame:
        """Set `run_time` on valid rows. It stays null on rejects so they match across reruns."""
        is_valid = isnull("reason") if "reason" in df.columns else lit(True)
        return df.withColumn("run_time", when(is_valid, self._time()))

    def removals(self, keys: DataFrame) -> DataFrame:
        """Build tombstones for `keys`. They are retained so older uploads cannot undo the delete."""
        return self.stamped(keys.select(*RECORD_KEY, lit(True).alias("is_removed")))

    def delete(self, keys: DataFrame) -> Change:
        """Soft-delete the records with the given keys."""
        return self.apply(self.removals(keys))

    def load(
        self,
        validated: DataFrame,
        marks: Marks | None = None,
        audit: AuditCallback | None = None,
        mode: WriteMode = "rewrite",
    ) -> Change:
        """Upsert validated, job-built records and quarantine their rejects in a single commit.

        The `RunCounts` are logged and recorded in the table's `history`. `audit` receives them
        before the commit and can abort the load by raising.
        """
        incoming = self._conformed(self.stamped(validated))
        if self.run_time is not None:
            later_writes = with_hash_join_hint(
                _select_write_order(self.entries().filter(self.is_after_run()))
            )
            incoming = self._unless_outdated(
                incoming, later_writes, col("stored") > write_order()
            )
        return self._write(incoming, marks, audit, mode)

    def merge(self, uploads: DataFrame, marks: Marks | None = None) -> Change:
        """Validate uploaded records and upsert those newer than their key's latest write.

        The result does not depend on how uploads are ordered, duplicated or split across calls.
        """
        incoming = deduplicate_keep_last(
            validate_records(uploads, self.dimension), RECORD_KEY, UPLOAD_ORDER
        )
        stored = _select_write_order(self.entries())
        is_outdated = col("stored") >= write_order()
        resolved = self._unless_outdated(self._conformed(incoming), stored, is_outdated)
        return self._write(resolved, marks, None, "append")

    def pending(self, uploads: DataFrame) -> DataFrame:
        """Return uploads not yet merged, rejected or superseded. The check reads no vectors."""
        stored = self.entries().select(self._key("key"), write_order().alias("stored"))
        upload_order = struct(
            col("sent_at").alias("time"), col("upload_id").alias("upload")
        )
        is_outdated = (struct(*RECORD_KEY) == col("key")) & (
            col("stored") >= upload_order
        )
        not_rejected = uploads.join(
            self.rejects().select("upload_id"), "upload_id", "left_anti"
        )
        return not_rejected.join(stored, is_outdated, "left_anti")

    def _time(self) -> Column:
        now = datetime.now(UTC).replace(tzinfo=None).isoformat()
        return lit(self.run_time or now).cast("timestamp_ntz")

    def _unless_outdated(
        self, incoming: DataFrame, stored: DataFrame, is_outdated: Column
    ) -> DataFrame:
        """Mark rows as superseded if they are outdated relative to their key's `stored` order."""
        # Any number of rejects may share an id. Salt their join key with the upload id to avoid
        # skew; the salt is never zero, so they match no stored row.
        salt = when(isnull("reason"), 0).otherwise(F.hash("upload_id").bitwiseOR(1))
        joined = incoming.withColumn("apart", salt).join(
            stored, [*RECORD_KEY, "apart"], "left"
        )
        is_superseded = is_outdated.eqNullSafe(True)
        return joined.withColumns(
            {
                "reason": when(is_superseded, SUPERSEDED).otherwise(col("reason")),
                "vector_values": when(~is_superseded, col("vector_values")),
            }
        )

    def _write(
        self,
        df: DataFrame,
        marks: Marks | None,
        audit: AuditCallback | None,
        mode: WriteMode,
    ) -> Change:
        observation = Observation()
        change = self.stage(df.observe(observation, *_count_aggregates()))
        counts = RunCounts(**observation.get) if change.parts else RunCounts(0, 0, 0, 0)
        if audit:
            audit(counts)
        self.commit(replace(change, summary=counts._asdict()), marks, mode)
        log.info(
            "%s: fetched %d, rejected %d, superseded %d, written %d", self.path, *counts
        )
        return change


def compute_run_counts(change: Change, *group_by: str) -> DataFrame:
    """Compute a load's `RunCounts`, overall or grouped by the given columns. Reads no vectors."""
    return (
        change.rows()
        .union(change.set_aside())
        .groupBy(*group_by)
        .agg(*_count_aggregates())
    )


def _select_write_order(entries: DataFrame) -> DataFrame:
    return entries.select(
        *RECORD_KEY, lit(0).alias("apart"), write_order().alias("stored")
    )


def _count_aggregates() -> list[Column]:
    written = count_if(isnull("reason"))
    fetched = zeroifnull(F.sum("source_rows"))
    rejected = zeroifnull(F.sum(when(col("reason") != SUPERSEDED, col("source_rows"))))
    counts = [fetched, rejected, fetched - rejected - written, written]
    return [count.alias(name) for count, name in zip(counts, RunCounts._fields)]
