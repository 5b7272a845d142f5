"""Reconcile an external store with the index, based on the records read back from the store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit, struct

from tablevec.functions.control import first_matching_label
from tablevec.operators.records import RECORD_KEY
from tablevec.plans.index.transfer import create_delivery, with_full_dimension
from tablevec.sinks.keyed_table import KeyedTable, with_hash_join_hint
from tablevec.sinks.store_client import ClientFactory
from tablevec.sinks.vector_table import VectorTable
from tablevec.sources.external import read_store, compute_record_digests
from tablevec.sources.warehouse import Source
from tablevec.storage import resolve_output_folder

_FINDINGS = "namespace_name string, record_id string, finding string, norm_before double, norm_after double"


def get_findings_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the table of findings from the latest `reconcile_external_store` run."""
    return KeyedTable(spark, f"{folder}/findings", _FINDINGS, RECORD_KEY)


def reconcile_external_store(
    spark: SparkSession,
    source: Source,
    connect: ClientFactory,
    index: str,
    output: str | None = None,
    batch_size: int = 100,
) -> DataFrame:
    """Compare an external store with the index and repair only the records that have drifted.

    Delivery reports are not relied on, and nothing is repaired unless the entire store was read.
    Returns one row per record on either side. Its `finding` is 'missing' (only in the index),
    'extra' (only in the store), 'vector_differs', 'metadata_differs' or 'equal'. The norms are
    those of the store's vector before and after the repair.
    """
    table = VectorTable.existing(spark, index)
    folder = resolve_output_folder(spark, output, "delivery")
    delivery = create_delivery(spark, folder, connect, batch_size)
    records = table.read()

    def nest_digests(digests: DataFrame, alias: str) -> DataFrame:
        return digests.select(*RECORD_KEY, struct(*digests.columns[2:]).alias(alias))

    actual_df = nest_digests(read_store(connect, records, batch_size), "held")
    expected_df = nest_digests(
        compute_record_digests(records, table.dimension), "wanted"
    )
    finding = first_matching_label(
        {
            "missing": isnull("held"),
            "extra": isnull("wanted"),
            "vector_differs": col("held.vector_digest") != col("wanted.vector_digest"),
            "metadata_differs": col("held.metadata_digest")
            != col("wanted.metadata_digest"),
            "equal": lit(True),
        }
    )
    joined_df = expected_df.join(actual_df, list(RECORD_KEY), "full")
    findings_table = get_findings_table(spark, folder)
    classified_df = joined_df.select(*RECORD_KEY, finding, "held.norm", "wanted.norm")
    findings_table.replace(classified_df.toDF(*findings_table.columns))
    findings = findings_table.read()
    upsert_keys = with_hash_join_hint(
        findings.filter(~col("finding").isin("extra", "equal")).select(*RECORD_KEY)
    )
    delivery.send(
        with_full_dimension(records.join(upsert_keys, list(RECORD_KEY), "left_semi"))
    )
    delivery.delete(findings.filter(col("finding") == "extra"))
    return findings
