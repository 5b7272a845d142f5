"""Maintenance jobs for a populated index. Each writes only changed records, in a single commit."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    map_keys,
    when,
)

from tablevec.functions import metadata
from tablevec.functions.control import first_matching_label
from tablevec.functions.text import as_text
from tablevec.functions.vectors import norm
from tablevec.operators.records import RECORD_KEY
from tablevec.plans import namespaces
from tablevec.plans.index.uploads import (
    MIDYEAR,
    get_live_records,
    open_index,
    sent_before,
)
from tablevec.plans.namespaces import FALLBACK_NAMESPACES
from tablevec.sinks.vector_table import VectorTable, write_order
from tablevec.sources.warehouse import Source, Warehouse, open_warehouse

_CHECKED = (*namespaces.ID_SOURCES, *FALLBACK_NAMESPACES)


def get_source_keys(warehouse: Warehouse, names: Iterable[str]) -> DataFrame:
    """Return the record key of every store, rep, product or rule the namespaces could contain."""

    def select_keys(namespace: str) -> DataFrame:
        table, column = namespaces.ID_SOURCES[
            FALLBACK_NAMESPACES.get(namespace, namespace)
        ]
        return warehouse.table(table).select(lit(namespace), as_text(col(column)))

    return reduce(DataFrame.union, map(select_keys, names)).toDF(*RECORD_KEY)


def delete_orphaned_records(warehouse: Warehouse, table: VectorTable) -> DataFrame:
    """Delete records whose source row no longer exists and return each record's `outcome`."""
    source_keys = get_source_keys(warehouse, _CHECKED).withColumn(
        "has_source", lit(True)
    )
    outcome = first_matching_label(
        {
            "unchecked": ~col("namespace_name").isin(*_CHECKED),
            "kept": col("has_source") | table.is_after_run(),
            "deleted": lit(True),
        }
    )
    joined_df = (
        table.entries()
        .filter(isnull("is_removed"))
        .join(source_keys, list(RECORD_KEY), "left")
    )
    outcomes = joined_df.select(*RECORD_KEY, outcome.alias("outcome"))
    table.delete(outcomes.filter(col("outcome") == "deleted"))
    return outcomes


def migrate_fallback_records(table: VectorTable) -> DataFrame:
    """Move records out of the fallback namespaces and into their target namespaces.

    Returns each fallback record's new key, whether it conflicted with a live record (`clashed`)
    and whether it was written to the target (`wins`).
    """
    namespace = col("namespace_name")
    existing_order = col("rival")
    target_namespace = first_matching_label(
        {
            target: namespace == fallback
            for fallback, target in FALLBACK_NAMESPACES.items()
        }
    )
    fallback_df = table.entries(FALLBACK_NAMESPACES).filter(
        isnull("is_removed") & ~table.is_after_run()
    )
    existing_df = table.entries(FALLBACK_NAMESPACES.values()).select(
        *RECORD_KEY, write_order().alias("rival"), isnull("is_removed").alias("clashed")
    )
    migrations = (
        fallback_df.withColumns(
            {"origin": namespace, "namespace_name": target_namespace}
        )
        .join(existing_df, list(RECORD_KEY), "left")
        .withColumn("wins", existing_order.isNull() | (write_order() > existing_order))
    )
    table.apply(
        migrations.filter("wins").unionByName(
            table.removals(fallback_df), allowMissingColumns=True
        )
    )
    return migrations.select(*RECORD_KEY, "upload_id", "origin", "clashed", "wins")


def prune_stale_records(
    spark: SparkSession, source: Source, index: str | None = None
) -> DataFrame:
    """Delete records whose store, rep, product or rule no longer exists. Upsert jobs never do this.

    Each record is labeled 'kept', 'deleted' or, if its namespace has no known source table,
    'unchecked'. An id must exactly match the decimal string of a source key, so '012', '12.0' and
    'None' are deleted too.
    """
    warehouse = open_warehouse(spark, source)
    return delete_orphaned_records(warehouse, open_index(warehouse, index))


def merge_default_namespaces(
    spark: SparkSession, source: Source, index: str | None = None
) -> DataFrame:
    """Merge the fallback namespaces into their targets, keeping the newer record on a key conflict.

    Returns all records after the merge, each with its original namespace.
    """
    table = open_index(open_warehouse(spark, source), index)
    migrations = migrate_fallback_records(table).drop("upload_id")
    origin = when(col("wins"), col("origin")).otherwise(col("namespace_name"))
    has_conflict = coalesce("clashed", lit(False))
    merged_df = table.read().join(migrations, list(RECORD_KEY), "left")
    return merged_df.select(
        *RECORD_KEY, "upload_id", origin.alias("origin"), has_conflict.alias("clashed")
    )


def compact_index(spark: SparkSession, source: Source, index: str) -> DataFrame:
    """Compact the data appended by streams and upload merges, so that reads are plain scans again.

    Returns the number of records per namespace.
    """
    table = VectorTable.existing(spark, index)
    table.compact()
    return table.read().groupBy("namespace_name").agg(count("*").alias("record_count"))


def refresh_product_metadata(
    spark: SparkSession, source: Source, index: str | None = None
) -> DataFrame:
    """Update the name, price and category of product records without recomputing embeddings.

    Other keys are preserved, and unparseable metadata is rebuilt from scratch. Each record is
    labeled 'updated', 'unchanged' or, if it matches no product with a price, 'skipped'.
    """
    warehouse = open_warehouse(spark, source)
    table = open_index(warehouse, index)
    products = (
        warehouse.table("products")
        .filter(col("price").isNotNull())
        .withColumn("record_id", as_text(col("product_id")))
        .withColumn("price", col("price").cast("double"))
    )
    parsers = {
        "product_name": metadata.string_value,
        "price": metadata.number_value,
        "product_category_id": metadata.number_value,
    }
    entries = col("entries")
    parsed_metadata = metadata.parse_json_object(col("metadata_json"))
    is_current = lit(True)
    for key, parse in parsers.items():
        is_null = metadata.value_type(entries[key]) == "null"
        is_current &= when(isnull(key), is_null).otherwise(
            parse(entries[key]) == col(key)
        )
    updated_metadata = metadata.upsert_json_entries(
        entries, {key: col(key) for key in parsers}
    )
    change = table.apply(
        table.entries([namespaces.PRODUCTS])
        .filter(isnull("is_removed"))
        .withColumn("entries", parsed_metadata)
        .join(products, "record_id")
        .filter(~is_current.eqNullSafe(True))
        .withColumn("metadata_json", updated_metadata),
        mode="append",
    )
    updated_df = change.rows().select("record_id", lit("updated").alias("outcome"))
    outcomes = (
        products.select("record_id")
        .join(updated_df, "record_id", "left")
        .fillna("unchanged")
    )
    return (
        table.read([namespaces.PRODUCTS])
        .select("record_id", "metadata_json", norm(col("vector_values")).alias("norm"))
        .join(outcomes, "record_id", "left")
        .withColumn("entries", when(isnotnull("outcome"), parsed_metadata))
        .select(
            "record_id",
            coalesce("outcome", lit("skipped")).alias("outcome"),
            metadata.string_value(entries["product_name"]).alias("product_name"),
            metadata.number_value(entries["price"]).alias("price"),
            metadata.parse_json_long(entries["product_category_id"]).alias(
                "product_category_id"
            ),
            array_size(map_keys(entries)).alias("key_count"),
            "norm",
        )
    )


def roll_back_index(
    spark: SparkSession, source: Source, index: str | None = None, moment: str = MIDYEAR
) -> DataFrame:
    """Restore the index to the state produced by the uploads sent before `moment`.

    Each previously stored record is labeled 'unchanged', 'restored' or 'removed'. Replaying the
    rolled-back uploads does not reapply them.
    """
    warehouse = open_warehouse(spark, source)
    table = open_index(warehouse, index)
    current_df = table.read().select(
        *RECORD_KEY, col("upload_id").alias("current_upload_id")
    )
    snapshot_df = get_live_records(
        warehouse.table("vector_uploads").filter(sent_before(moment))
    )
    is_removed = isnull("upload_id")
    is_unchanged = col("upload_id") == col("current_upload_id")
    diff_df = snapshot_df.join(current_df, list(RECORD_KEY), "full").filter(
        ~is_unchanged.eqNullSafe(True)
    )
    table.apply(table.stamped(diff_df.withColumn("is_removed", when(is_removed, True))))
    restored_df = table.read().withColumn("restored_norm", norm(col("vector_values")))
    outcome = first_matching_label(
        {"removed": is_removed, "unchanged": is_unchanged, "restored": lit(True)}
    )
    return current_df.join(restored_df, list(RECORD_KEY), "left").select(
        *RECORD_KEY,
        "current_upload_id",
        col("upload_id").alias("restored_upload_id"),
        "restored_norm",
        outcome.alias("outcome"),
    )
