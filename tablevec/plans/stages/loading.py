"""Load stages: create the vector table, upsert and count records, and send them to a store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, isnull, lit

from tablevec.operators.records import RECORD_KEY
from tablevec.plans.index.transfer import (
    create_delivery,
    latest_unvalidated_records,
    with_full_dimension,
)
from tablevec.plans.index.uploads import open_index
from tablevec.plans.refresh.jobs import SALESREPS, STORE_LOGISTICS, STORE_SEGMENTATION
from tablevec.sinks.delivery import summarize_calls
from tablevec.sinks.store_client import ClientFactory
from tablevec.sinks.vector_table import VectorTable, compute_run_counts
from tablevec.sources.warehouse import Source, open_warehouse, read_table
from tablevec.storage import materialize, resolve_output_folder


def describe_index(
    spark: SparkSession, source: Source, index: str | None = None
) -> DataFrame:
    """Return the index's settings and namespace counts, creating and loading it if missing."""
    table = open_index(open_warehouse(spark, source), index)
    counts = (
        table.read().groupBy("namespace_name").agg(count("*").alias("record_count"))
    )
    return counts.withColumns(
        {"dimension": lit(table.dimension), "metric": lit(table.metric)}
    )


def write_store_namespaces(
    spark: SparkSession, source: Source, index: str | None = None
) -> DataFrame:
    """Write both store namespaces to one table, using the store id as the record id in each."""
    warehouse = open_warehouse(spark, source)
    table = STORE_SEGMENTATION.run(spark, warehouse, index)
    STORE_LOGISTICS.run(spark, warehouse, table.path)
    return table.read().select(*RECORD_KEY, col("vector_values")[0].alias("slot_0"))


def upsert_logistics(
    spark: SparkSession, source: Source, index: str | None = None
) -> DataFrame:
    """Upsert new logistics vectors over uploaded ones; untouched records keep their upload id."""
    warehouse = open_warehouse(spark, source)
    table = STORE_LOGISTICS.run(spark, warehouse, open_index(warehouse, index).path)
    records = table.read([STORE_LOGISTICS.namespace])
    return records.select(
        "record_id", col("vector_values")[0].alias("slot_0"), "upload_id"
    )


def count_upload_merge(
    spark: SparkSession, source: Source, index: str | None = None
) -> DataFrame:
    """Merge the upload log into the index and return row counts by outcome for each namespace."""
    change = VectorTable(spark, index).merge(
        read_table(spark, source, "vector_uploads")
    )
    return compute_run_counts(change, "namespace_name")


def catch_up_uploads(
    spark: SparkSession, source: Source, index: str | None = None
) -> DataFrame:
    """Merge pending uploads into a populated index, skipping the merge if there are none.

    Returns the `logged` and `pending` upload counts per namespace, and a `table_changed` flag.
    """
    warehouse = open_warehouse(spark, source)
    table = open_index(warehouse, index)
    upload_log = warehouse.table("vector_uploads")
    initial_version = table.version()
    pending = materialize(
        table.pending(upload_log).select("namespace_name", "upload_id")
    )
    if not pending.isEmpty():
        table.merge(
            upload_log.join(pending.select("upload_id"), "upload_id", "left_semi")
        )
    return (
        upload_log.select("namespace_name", lit(False).alias("is_due"))
        .union(pending.select("namespace_name", lit(True)))
        .groupBy("namespace_name")
        .agg(
            count_if(~col("is_due")).alias("logged"),
            count_if("is_due").alias("pending"),
        )
        .withColumn("table_changed", lit(table.version() != initial_version))
    )


def send_salesrep_records(
    spark: SparkSession,
    source: Source,
    connect: ClientFactory,
    output: str | None = None,
    batch_size: int = 100,
) -> DataFrame:
    """Send fresh rep records straight to an external store, with no vector table between."""
    validated = SALESREPS.check(SALESREPS.fetch(open_warehouse(spark, source)))
    records = validated.filter(isnull("reason")).withColumn(
        "upload_id", lit(None).cast("long")
    )
    delivery = create_delivery(
        spark, resolve_output_folder(spark, output, "delivery"), connect, batch_size
    )
    return delivery.send(with_full_dimension(records)).select(*RECORD_KEY, "delivery")


def list_upload_calls(
    spark: SparkSession,
    source: Source,
    connect: ClientFactory,
    output: str | None = None,
    batch_size: int = 100,
    on_error: str = "continue",
) -> DataFrame:
    """Send unvalidated uploads with the given error policy and return each call's outcome."""
    delivery = create_delivery(
        spark, resolve_output_folder(spark, output, "delivery"), connect, batch_size
    )
    records = latest_unvalidated_records(read_table(spark, source, "vector_uploads"))
    return summarize_calls(delivery.send(records, on_error))
