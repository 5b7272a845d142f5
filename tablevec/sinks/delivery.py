"""Parallel writes to an external vector store, with a persisted per-record delivery report."""

from __future__ import annotations

import itertools
import logging
import uuid
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tablevec.functions.vectors import norm, zero_pad
from tablevec.operators.records import RECORD_KEY
from tablevec.sinks.keyed_table import KeyedTable
from tablevec.sinks.store_client import ClientFactory, Metadata, StoreClient, connected

log = logging.getLogger(__name__)

ERROR_POLICIES = ("continue", "stop", "raise")
_ISOLATE = "isolate"

# These errors are not caused by any particular record, so bisecting the batch would not help.
_OUTAGE_ERRORS = (ConnectionError, TimeoutError)

_RECORD_SCHEMA = "namespace_name string, record_id string, upload_id bigint"
_REPORT_SCHEMA = (
    f"{_RECORD_SCHEMA}, fingerprint bigint, norm double, metadata_json string, delivery string, "
    "run_no int, sender_id string, batch_id string, batch_size int, error string"
)
_DEAD_LETTER_SCHEMA = f"{_RECORD_SCHEMA}, vector_values array<double>, slot_count int, metadata_json string, error string"


class DeliveryError(RuntimeError):
    """Raised when a failed request fails the run. The run's report is still persisted."""


class Delivery:
    """Writes records using one client per sender task, created by the picklable `connect` factory.

    Records must be unique by namespace and id and have `upload_id`, `vector_values` and
    `metadata_json` columns. If a `slot_count` column is present, vectors may omit trailing zeros.
    Spark chooses the number of sender tasks from the data size unless `senders` is set. Lost
    tasks are retried, so the store must upsert by id.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        connect: ClientFactory,
        batch_size: int = 100,
        senders: int | None = None,
    ):
        if batch_size < 1:
            raise ValueError("the batch size must be at least 1")
        self.connect = connect
        self.batch_size = batch_size
        self.senders = senders
        self.report = KeyedTable(spark, f"{path}/report", _REPORT_SCHEMA, RECORD_KEY)
        self.dead_letters = KeyedTable(
            spark, f"{path}/dead_letters", _DEAD_LETTER_SCHEMA, RECORD_KEY
        )

    def send(self, records: DataFrame, on_error: str = "raise") -> DataFrame:
        """Send all records and return this run's report. Nothing is retried or rolled back.

        After a failed request, a sender keeps going under 'continue' and makes no more requests
        under 'stop' and 'raise'. With 'raise', the run fails after the report is persisted:
        raising inside the task would lose the report and make Spark repeat the requests.
        """
        if on_error not in ERROR_POLICIES:
            raise ValueError(f"on_error must be one of {', '.join(ERROR_POLICIES)}")
        report = self._run(_prepare_records(records), on_error)
        if on_error == "raise":
            _raise_on_failure(report)
        return report

    def resume(self, records: DataFrame) -> DataFrame:
        """Send only records that are undelivered or changed according to the persisted report.

        A rejected batch is bisected to isolate the bad records, which go to the dead-letter table
        with the store's error. An outage fails the run instead. Returns this run's report.
        """
        records = _prepare_records(records)
        join_keys = [*RECORD_KEY, "fingerprint"]
        delivered = self.report.read().where(col("delivery") == "delivered")
        report = self._run(
            records.join(delivered.select(*join_keys), join_keys, "left_anti"), _ISOLATE
        )
        _raise_on_failure(report)
        errors = report.where(col("delivery") == "dead_letter").select(
            *RECORD_KEY, "error"
        )
        self.dead_letters.replace(records.join(errors, list(RECORD_KEY)))
        return report

    def delete(self, keys: DataFrame) -> DataFrame:
        """Delete records by id and return this run's report. A failed request fails the run."""
        report = self._run(keys.select(*RECORD_KEY), "continue", deletes=True)
        _raise_on_failure(report)
        return report

    def sync(self, records: DataFrame) -> DataFrame:
        """Run `resume`, then delete previously sent records that are no longer in `records`.

        A delete stays pending until the store accepts it. Returns the combined report.
        """
        upsert_report = self.resume(records)
        not_deleted = self.report.read().where(col("delivery") != "deleted")
        return upsert_report.union(
            self.delete(not_deleted.join(records, list(RECORD_KEY), "left_anti"))
        )

    def _run(
        self, records: DataFrame, on_error: str, deletes: bool = False
    ) -> DataFrame:
        run_no = self.report.marks().get("run_no", 0) + 1
        schema = StructType.fromDDL(_REPORT_SCHEMA)
        arrow_schema = to_arrow_schema(schema)
        sender = _Sender(
            self.connect, self.batch_size, on_error, deletes, run_no, arrow_schema
        )
        if self.senders:
            partitioned = records.repartition(self.senders, *RECORD_KEY)
        else:
            partitioned = records.repartition(*RECORD_KEY)
        results = partitioned.sortWithinPartitions(*RECORD_KEY).mapInArrow(
            sender.send, schema
        )
        report = self.report.apply(results, {"run_no": run_no}, "append").rows()
        if log.isEnabledFor(logging.INFO):
            status_counts = dict(
                summarize_calls(report).groupBy("status").count().collect()
            )
            log.info("%s, run %d: calls %s", self.report.path, run_no, status_counts)
        return report.select(*self.report.columns)


def summarize_calls(report: DataFrame) -> DataFrame:
    """Return one row per request in a report, with its batch size, status and error."""
    status = col("delivery").alias("status")
    return (
        report.where(col("batch_id").isNotNull())
        .select(
            "batch_id", "sender_id", "namespace_name", "batch_size", status, "error"
        )
        .distinct()
    )


def _prepare_records(records: DataFrame) -> DataFrame:
    """Select the columns a sender needs and add a `fingerprint` hash of the payload."""
    slot_count = col("slot_count") if "slot_count" in records.columns else lit(0)
    fingerprint = xxhash64(zero_pad(col("vector_values"), slot_count), "metadata_json")
    derived = {
        "slot_count": slot_count,
        "fingerprint": fingerprint,
        "norm": norm(col("vector_values")),
    }
    return records.withColumns(derived).select(
        *RECORD_KEY, "upload_id", "vector_values", "metadata_json", *derived
    )


def _raise_on_failure(report: DataFrame) -> None:
    if failure := report.where(col("delivery") == "failed").first():
        raise DeliveryError(f"call {failure.batch_id} failed: {failure.error}")


@dataclass(frozen=True)
class _Sender:
    """Sends one partition of records, which must be sorted by namespace."""

    connect: ClientFactory
    batch_size: int
    on_error: str
    deletes: bool
    run_no: int
    layout: pa.Schema

    def send(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending = (
            (r for b in batches for r in b.to_pylist())
            if self.deletes
            else _iter_records(batches)
        )
        has_failed = False
        common_fields = {"run_no": self.run_no, "sender_id": uuid.uuid4().hex}
        with connected(self.connect) as client:
            for _, records in itertools.groupby(pending, lambda r: r["namespace_name"]):
                while chunk := list(itertools.islice(records, self.batch_size)):
                    if has_failed and self.on_error != "continue":
                        rows = [record | {"delivery": "unsent"} for record in chunk]
                    else:
                        rows = self._call(client, chunk)
                        has_failed = rows[0]["delivery"] == "failed"
                    yield pa.RecordBatch.from_pylist(
                        [row | common_fields for row in rows], self.layout
                    )

    def _call(self, client: StoreClient, chunk: Sequence[dict]) -> list[dict]:
        status = "deleted" if self.deletes else "delivered"
        result = {
            "delivery": status,
            "batch_id": uuid.uuid4().hex,
            "batch_size": len(chunk),
        }
        namespace = chunk[0]["namespace_name"]
        try:
            if self.deletes:
                client.delete(
                    ids=[row["record_id"] for row in chunk], namespace=namespace
                )
            else:
                client.upsert(
                    vectors=[row["record"] for row in chunk], namespace=namespace
                )
        except Exception as error:
            should_isolate = self.on_error == _ISOLATE and not isinstance(
                error, _OUTAGE_ERRORS
            )
            if should_isolate and len(chunk) > 1:
                mid = len(chunk) // 2
                return self._call(client, chunk[:mid]) + self._call(client, chunk[mid:])
            result["delivery"] = "dead_letter" if should_isolate else "failed"
            result["error"] = f"{type(error).__name__}: {error}"
        return [record | result for record in chunk]


def _iter_records(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Yield rows with their client `record` payload, built lazily to limit memory use."""
    for batch in batches:
        rows = batch.drop_columns(["vector_values"]).to_pylist()
        for row, vector in zip(rows, batch["vector_values"]):
            values = None
            if (elements := vector.values) is not None:
                # NumPy converts much faster than Arrow, but would turn nulls into NaN.
                values = (
                    elements.to_pylist()
                    if elements.null_count
                    else elements.to_numpy().tolist()
                )
                values += [0.0] * (row["slot_count"] - len(values))
            metadata = Metadata(row["metadata_json"])
            yield row | {
                "record": {
                    "id": row["record_id"],
                    "values": values,
                    "metadata": metadata,
                }
            }
