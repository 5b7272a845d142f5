"""Export the index to an external vector store, or back it up and restore it.

`connect` is a picklable factory that returns a `StoreClient` for the external store. Every job
that uses it first creates the store's index if it does not exist.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, isnull, lit, when

from tablevec.functions import vectors
from tablevec.functions.control import first_matching_label
from tablevec.operators.ranking import last_per_key
from tablevec.operators.records import RECORD_KEY
from tablevec.plans.index import maintenance, uploads
from tablevec.sinks.backup import export_records, restore_records
from tablevec.sinks.delivery import (
    ERROR_POLICIES,
    Delivery,
    DeliveryError,
    summarize_calls,
)
from tablevec.sinks.store_client import ClientFactory, ensure_index
from tablevec.sinks.vector_table import METRIC, UPLOAD_ORDER
from tablevec.sources.warehouse import Source, open_warehouse, read_table
from tablevec.storage import materialize, resolve_output_folder


def create_delivery(
    spark: SparkSession, folder: str, connect: ClientFactory, batch_size: int
) -> Delivery:
    """Ensure the index has the expected settings and return a `Delivery` reporting to `folder`."""
    ensure_index(connect, vectors.DIMENSION, METRIC)
    return Delivery(spark, folder, connect, batch_size)


def with_full_dimension(records: DataFrame) -> DataFrame:
    """Set `slot_count` to the full dimension. Zero padding is deferred to the sender tasks."""
    return records.withColumn("slot_count", lit(vectors.DIMENSION))


def latest_unvalidated_records(upload_log: DataFrame) -> DataFrame:
    """Return the latest upload per record key; `is_bad` flags vectors that a store will reject."""
    vector = col("vector_values")
    flagged = uploads.filter_uploads_with_keys(upload_log).withColumns(
        {
            "is_bad": ~vectors.is_storable(vector),
            "slot_count": array_size(vector),
            "vector_values": vectors.strip_padding(vector),
        }
    )
    return last_per_key(flagged, RECORD_KEY, UPLOAD_ORDER)


def upload_in_batches(
    spark: SparkSession,
    source: Source,
    connect: ClientFactory,
    output: str | None = None,
    batch_size: int = 100,
    index: str | None = None,
) -> DataFrame:
    """Upload all index records to an external store in parallel, size-limited batches.

    Returns one row per uploaded record, with its vector's `norm`, its sender ID and its batch ID.
    """
    folder = resolve_output_folder(spark, output, "delivery")
    records = uploads.load_current_records(open_warehouse(spark, source), index)
    report = create_delivery(spark, folder, connect, batch_size).send(
        with_full_dimension(records)
    )
    return report.select(
        *RECORD_KEY,
        "upload_id",
        "norm",
        "metadata_json",
        "sender_id",
        "batch_id",
        "batch_size",
    )


def upload_error_policies(
    spark: SparkSession,
    source: Source,
    connect: ClientFactory,
    output: str | None = None,
    batch_size: int = 100,
) -> DataFrame:
    """Upload unvalidated records once per error policy to compare the data loss under each.

    Returns one row per policy and record, with status 'delivered', 'failed' or 'unsent'.
    """
    folder = resolve_output_folder(spark, output, "delivery")
    records = materialize(
        latest_unvalidated_records(read_table(spark, source, "vector_uploads"))
    )

    def upload_with_policy(policy: str) -> DataFrame:
        delivery = create_delivery(spark, f"{folder}/{policy}", connect, batch_size)
        run_failed = False
        try:
            delivery.send(records, on_error=policy)
        except DeliveryError:
            run_failed = True
        return delivery.report.read().withColumns(
            {"error_policy": lit(policy), "run_failed": lit(run_failed)}
        )

    return (
        reduce(DataFrame.union, map(upload_with_policy, ERROR_POLICIES))
        .join(records.select(*RECORD_KEY, "is_bad"), list(RECORD_KEY))
        .select(
            "error_policy", *RECORD_KEY, "is_bad", "run_failed", "delivery", "batch_id"
        )
    )


def resume_failed_upload(
    spark: SparkSession,
    source: Source,
    connect: ClientFactory,
    output: str | None = None,
    batch_size: int = 100,
) -> DataFrame:
    """Upload unvalidated records until a batch is rejected, then resume from the stored report.

    The second run sends only undelivered records. Returns one row per record: 'delivered', or
    'dead_letter' if it caused a rejection. Dead letters are saved in `output` with the store error.
    """
    folder = resolve_output_folder(spark, output, "delivery")
    records = materialize(
        latest_unvalidated_records(read_table(spark, source, "vector_uploads"))
    )
    create_delivery(spark, folder, connect, batch_size).send(records, on_error="stop")
    resumed_delivery = create_delivery(spark, folder, connect, batch_size)
    resumed_delivery.resume(records)
    is_delivered = col("delivery") == "delivered"
    return (
        resumed_delivery.report.read()
        .join(records.select(*RECORD_KEY, "is_bad"), list(RECORD_KEY))
        .select(
            *RECORD_KEY,
            "upload_id",
            "is_bad",
            "delivery",
            when(is_delivered, col("norm")).alias("norm"),
            when(is_delivered, col("run_no")).alias("delivered_in_run"),
        )
    )


def sync_external_store(
    spark: SparkSession,
    source: Source,
    connect: ClientFactory,
    output: str,
    batch_size: int = 100,
    index: str | None = None,
) -> DataFrame:
    """Sync an external store with the index: upsert changed records and delete removed ones.

    `output` holds the sync state, so it must be the same on every run. Returns the API calls made.
    """
    records = uploads.load_current_records(open_warehouse(spark, source), index)
    delivery = create_delivery(
        spark, resolve_output_folder(spark, output, "delivery"), connect, batch_size
    )
    return summarize_calls(delivery.sync(with_full_dimension(records)))


def delete_external_records(
    spark: SparkSession,
    source: Source,
    connect: ClientFactory,
    index: str | None = None,
    output: str | None = None,
    moment: str = uploads.MIDYEAR,
    batch_size: int = 100,
) -> DataFrame:
    """Roll the index back to before `moment`, delete orphaned records and sync the external store.

    The store is updated first so that the state in `output` covers every record to be deleted.
    Returns each original index record as 'pruned', 'removed', 'restored' or 'unchanged'.
    """
    warehouse = open_warehouse(spark, source)
    table = uploads.open_index(warehouse, index)
    delivery = create_delivery(
        spark, resolve_output_folder(spark, output, "delivery"), connect, batch_size
    )
    delivery.resume(with_full_dimension(table.read()))
    rollback_report = maintenance.roll_back_index(spark, warehouse, table.path, moment)
    prune_report = maintenance.delete_orphaned_records(
        warehouse, table
    ).withColumnRenamed("outcome", "pruning")
    delivery.sync(with_full_dimension(table.read()))
    outcome = when(col("pruning") == "deleted", "pruned").otherwise(col("outcome"))
    combined_report = rollback_report.join(prune_report, list(RECORD_KEY), "left")
    return combined_report.select(*RECORD_KEY, outcome.alias("outcome"))


def upload_changed_records(
    spark: SparkSession,
    source: Source,
    connect: ClientFactory,
    output: str | None = None,
    batch_size: int = 100,
    cutoff: str = uploads.MIDYEAR,
) -> DataFrame:
    """Upload a snapshot of the index as of `cutoff`, then only the records that changed since.

    Hosted stores charge per write, and many uploads duplicate the previous version. Returns one row
    per live record: 'new', 'changed' or 'unchanged' (skipped by the incremental upload).
    """
    upload_log = read_table(spark, source, "vector_uploads")
    delivery = create_delivery(
        spark, resolve_output_folder(spark, output, "delivery"), connect, batch_size
    )
    snapshot = uploads.get_live_records(upload_log.filter(uploads.sent_before(cutoff)))
    initial_report = delivery.send(with_full_dimension(snapshot))
    delta_report = delivery.resume(
        with_full_dimension(uploads.get_live_records(upload_log))
    )
    outcome = first_matching_label(
        {
            "unchanged": isnull("sent_again"),
            "changed": col("was_sent"),
            "new": lit(True),
        }
    )
    return (
        initial_report.select(*RECORD_KEY, lit(True).alias("was_sent"))
        .join(
            delta_report.select(*RECORD_KEY, lit(True).alias("sent_again")),
            list(RECORD_KEY),
            "full",
        )
        .select(*RECORD_KEY, outcome.alias("outcome"))
    )


def export_restore_index(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    index: str | None = None,
) -> DataFrame:
    """Back up the index as JSON Lines and verify the backup by restoring a table from it.

    Returns one row per restored record, with vector statistics for comparison.
    """
    folder = resolve_output_folder(spark, output, "backup")
    records = uploads.load_current_records(open_warehouse(spark, source), index)
    if index is None:
        # The data files and the manifest both need the live records, and computing them scans
        # every vector in the log. A stored index can be counted without reading any vectors.
        records = materialize(records.drop(*UPLOAD_ORDER))
    export_records(records, f"{folder}/export", vectors.DIMENSION, METRIC)
    table = restore_records(spark, f"{folder}/export", f"{folder}/restored")
    vector = col("vector_values")
    return table.read().select(
        *RECORD_KEY,
        vectors.padded_size(vector, table.dimension).alias("dimension"),
        vectors.nonzero_count(vector).alias("nonzero_slots"),
        vector[0].alias("slot_0"),
        vectors.norm(vector).alias("norm"),
        "metadata_json",
    )
