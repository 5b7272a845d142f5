"""Lossless export of vector records to JSON Lines, and validated restore.

An export has one folder of `{id, values, metadata}` lines per namespace under `records`. Its
`manifest.json` holds the dimension, the metric and the location of the record counts. The manifest
is written last, so it also acts as the completion marker.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct

from tablevec.functions.vectors import zero_pad
from tablevec.operators.joins import join_dimension
from tablevec.operators.records import validate_records
from tablevec.sinks.keyed_table import partition_folder_name
from tablevec.sinks.vector_table import VectorTable
from tablevec.sources.warehouse import STRICT_READ_OPTIONS
from tablevec.storage import create_document, read_document

_LINE_SCHEMA = "id string, values array<double>, metadata string, folder string"
_FIELD_TO_COLUMN = {
    "id": "record_id",
    "values": "vector_values",
    "metadata": "metadata_json",
}
_NAMESPACE_SCHEMA = "namespace_name string, folder string, record_count bigint"

# About 300 MB per file for dense vectors as text, a size that bulk importers accept.
_RECORDS_PER_FILE = 10_000


def export_records(records: DataFrame, path: str, dimension: int, metric: str) -> None:
    """Export records to a new folder, zero-padding their vectors to `dimension`."""
    with_folder = records.withColumn(
        "folder", partition_folder_name(col("namespace_name"))
    )
    lines = with_folder.select(
        col("record_id").alias("id"),
        zero_pad(col("vector_values"), dimension).alias("values"),
        col("metadata_json").alias("metadata"),
        "folder",
    )
    writer = lines.write.partitionBy("folder").option(
        "maxRecordsPerFile", _RECORDS_PER_FILE
    )
    writer.json(f"{path}/records", ignoreNullFields=False)
    counts = with_folder.groupBy("namespace_name", "folder").agg(
        count("*").alias("record_count")
    )
    counts.write.json(f"{path}/namespaces")
    manifest = {"dimension": dimension, "metric": metric, "record_counts": "namespaces"}
    if not create_document(records.sparkSession, f"{path}/manifest.json", manifest):
        raise FileExistsError(f"{path} already holds an export")


def restore_records(
    spark: SparkSession, path: str, index: str | None = None
) -> VectorTable:
    """Restore an export into a vector table, committing only if the data matches the manifest."""
    manifest = read_document(spark, f"{path}/manifest.json")
    if manifest is None:
        raise FileNotFoundError(f"{path} holds no finished export")

    def read_json(folder: str, schema: str) -> DataFrame:
        return spark.read.options(**STRICT_READ_OPTIONS).json(
            f"{path}/{folder}", schema, mode="FAILFAST"
        )

    expected_counts = read_json(manifest["record_counts"], _NAMESPACE_SCHEMA)
    lines = read_json("records", _LINE_SCHEMA).withColumnsRenamed(_FIELD_TO_COLUMN)
    records = join_dimension(
        lines, expected_counts, "folder", "left", spread_by="record_id"
    )
    table = VectorTable(spark, index, manifest["dimension"], manifest["metric"])
    change = table.stage(table.stamped(validate_records(records, table.dimension)))
    if change.has_aside:
        rejected = change.set_aside().first()
        raise ValueError(
            f"record {rejected.record_id!r} in {path} is damaged: {rejected.reason}"
        )
    actual_counts = (
        change.rows()
        .groupBy("namespace_name")
        .agg(count("*").alias("lines"), count_distinct("record_id").alias("ids"))
    )
    comparison = expected_counts.join(actual_counts, "namespace_name", "left").fillna(0)
    if mismatch := comparison.filter(
        "lines != record_count OR ids != record_count"
    ).first():
        raise ValueError(
            f"namespace {mismatch.namespace_name!r} in {path} should have {mismatch.record_count} "
            f"records, but has {mismatch.lines} lines with {mismatch.ids} ids"
        )
    table.commit(change)
    return table
