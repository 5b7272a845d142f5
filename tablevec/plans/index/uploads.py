"""Derive the index's live records from the upload log of precomputed vectors."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from tablevec.functions.control import first_matching_label
from tablevec.functions.metadata import parse_json_object
from tablevec.functions.vectors import (
    is_storable,
    is_zero,
    norm,
    strip_padding,
    zero_pad,
)
from tablevec.operators.ranking import last_per_key
from tablevec.operators.records import RECORD_KEY, validate_records
from tablevec.sinks.keyed_table import KeyedTable
from tablevec.sinks.vector_table import UPLOAD_ORDER, VectorTable
from tablevec.sources.schemas import SCHEMAS
from tablevec.sources.warehouse import Source, Warehouse, read_table
from tablevec.storage import resolve_output_folder

MIDYEAR = "2024-07-01"


def sent_before(cutoff: str) -> Column:
    """Return a predicate for uploads sent before `cutoff`, a UTC date or timestamp."""
    return col("sent_at") < lit(cutoff).cast("timestamp_ntz")


def filter_uploads_with_keys(uploads: DataFrame) -> DataFrame:
    """Keep uploads whose namespace and record ID are neither null nor empty."""
    return uploads.filter((col("namespace_name") != "") & (col("record_id") != ""))


def filter_accepted_uploads(uploads: DataFrame) -> DataFrame:
    """Keep uploads with a valid key and a storable vector, and strip the zero padding."""
    vector = col("vector_values")
    accepted = filter_uploads_with_keys(uploads).filter(is_storable(vector))
    return accepted.withColumn("vector_values", strip_padding(vector))


def get_live_records(
    uploads: DataFrame, namespaces: Collection[str] | None = None
) -> DataFrame:
    """Return the latest accepted upload per record. Keys are compared as exact strings."""
    if namespaces is not None:
        uploads = uploads.filter(col("namespace_name").isin(*namespaces))
    return last_per_key(filter_accepted_uploads(uploads), RECORD_KEY, UPLOAD_ORDER)


def load_current_records(
    warehouse: Warehouse, index: str | None, namespaces: Collection[str] | None = None
) -> DataFrame:
    """Read the vector table at `index`, or the upload log's live records if `index` is None."""
    if index is None:
        return get_live_records(warehouse.table("vector_uploads"), namespaces)
    return VectorTable.existing(warehouse.spark, index).read(namespaces)


def open_index(warehouse: Warehouse, index: str | None) -> VectorTable:
    """Open the vector table at `index`, initializing it from the upload log if never written."""
    table = VectorTable(warehouse.spark, index)
    if not table.version():
        table.merge(warehouse.table("vector_uploads"))
    return table


def describe_uploads(table: VectorTable) -> DataFrame:
    """Return each stored record's upload ID, first vector element, norm and metadata."""
    vector = col("vector_values")
    vector_stats = [vector[0].alias("slot_0"), norm(vector).alias("norm")]
    return table.read().select(*RECORD_KEY, "upload_id", *vector_stats, "metadata_json")


def upsert_vector_uploads(
    spark: SparkSession, source: Source, index: str | None = None, cutoff: str = MIDYEAR
) -> DataFrame:
    """Upsert the uploads sent before `cutoff` into the index, then the rest (last write wins).

    Invalid uploads are quarantined and never overwrite a record. Returns the stored records.
    """
    uploads = read_table(spark, source, "vector_uploads")
    table = VectorTable(spark, index)
    table.merge(uploads.filter(sent_before(cutoff)))
    table.merge(uploads.filter(~sent_before(cutoff)))
    return describe_uploads(table)


def open_validated_uploads(spark: SparkSession, folder: str) -> KeyedTable:
    """Open the table written by `validate_vector_uploads`; `set_aside` returns quarantined rows."""
    return KeyedTable(
        spark, folder, f"{SCHEMAS['vector_uploads']}, verdict string", ["upload_id"]
    )


def validate_vector_uploads(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Validate and deduplicate uploads, storing the accepted ones and quarantining the rest.

    'zero_vector' (unsearchable) and 'bad_metadata' are warnings; such uploads are still accepted.
    """
    validated = validate_records(read_table(spark, source, "vector_uploads"))
    # Rows with the same upload ID are duplicates, so it does not matter which one is kept.
    uploads = last_per_key(
        validated, ["upload_id"], ["sent_at"], count_as="source_rows"
    )
    vector = col("vector_values")
    is_accepted = col("reason").isNull()
    has_bad_metadata = parse_json_object(col("metadata_json")).isNull()
    warning = first_matching_label(
        {"zero_vector": is_zero(vector), "bad_metadata": has_bad_metadata}
    )
    classified = uploads.withColumns(
        {
            "verdict": coalesce("reason", warning, lit("ok")),
            "vector_values": when(is_accepted, zero_pad(vector)).otherwise(vector),
        }
    )
    change = open_validated_uploads(
        spark, resolve_output_folder(spark, output, "uploads")
    ).apply(classified)
    stored = (
        change.rows()
        .union(change.set_aside())
        .withColumnRenamed("source_rows", "deliveries")
    )
    return stored.select(
        "upload_id", "deliveries", "verdict", is_accepted.alias("accepted")
    )
