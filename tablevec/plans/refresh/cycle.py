"""Full maintenance cycle for an index written by both the vector jobs and the upload log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit, when

from tablevec.functions.control import first_matching_label
from tablevec.operators.embedding import Embedder
from tablevec.operators.records import RECORD_KEY
from tablevec.plans import namespaces
from tablevec.plans.index.maintenance import (
    migrate_fallback_records,
    delete_orphaned_records,
)
from tablevec.plans.index.uploads import sent_before
from tablevec.plans.refresh.runs import refresh_atomically
from tablevec.sinks.vector_table import VectorTable
from tablevec.sources.warehouse import Source, open_warehouse


def maintain_shared_index(
    spark: SparkSession,
    source: Source,
    index: str | None = None,
    run_time: str = "2024-11-01 00:00:00",
    embedder: Embedder | None = None,
) -> DataFrame:
    """Merge earlier uploads, refresh, migrate fallback records, delete orphans and replay the log.

    Job writes and deletes are timestamped with `run_time`, so only later uploads override them.
    Returns every record with its `origin`, which is 'built', 'moved' or 'uploaded'.
    """
    warehouse = open_warehouse(spark, source)
    table = VectorTable(spark, index, run_time=run_time)
    upload_log = warehouse.table("vector_uploads")
    table.merge(upload_log.filter(sent_before(run_time)))
    refresh_atomically(warehouse, table, embedder=embedder)
    migrate_fallback_records(table)
    delete_orphaned_records(warehouse, table)
    table.merge(upload_log)
    namespace = col("namespace_name")
    is_built = isnull("upload_id")
    upload_namespaces = upload_log.select(
        "record_id", "upload_id", namespace.alias("sent_to")
    ).distinct()
    origin = first_matching_label(
        {"built": is_built, "moved": col("sent_to") != namespace, "uploaded": lit(True)}
    )
    # Null out the first component of job-built product vectors, as it depends on the embedder.
    first_component = when(
        ~is_built | (namespace != namespaces.PRODUCTS), col("vector_values")[0]
    )
    records = table.read().withColumns(
        {
            "slot_0": first_component,
            "upload_metadata": when(~is_built, col("metadata_json")),
        }
    )
    return records.join(upload_namespaces, ["record_id", "upload_id"], "left").select(
        *RECORD_KEY, origin.alias("origin"), "upload_id", "upload_metadata", "slot_0"
    )
