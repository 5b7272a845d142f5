"""Approximate distinct store counts per sales rep, using mergeable HyperLogLog sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    trunc,
    year,
)

from tablevec.sinks.keyed_table import KeyedTable
from tablevec.sources.warehouse import Source, open_warehouse
from tablevec.storage import resolve_output_folder

# HyperLogLog with 2^14 registers: at most about 16 KB per sketch, and a standard error of 0.8%.
_PRECISION = 14

_SUMMARY_SCHEMA = "salesrep_id bigint, month date, row_count bigint, stores binary"


def open_monthly_summaries(spark: SparkSession, folder: str) -> KeyedTable:
    """Open the summary table, keyed by rep and calendar month."""
    return KeyedTable(spark, folder, _SUMMARY_SCHEMA, ["salesrep_id", "month"])


def estimate_reach(summaries: DataFrame) -> DataFrame:
    """Return row counts and estimated distinct stores per rep, by year and overall ('all')."""
    periods = array(year("month").cast("string"), lit("all"))
    return (
        summaries.withColumn("period_name", explode(periods))
        .groupBy("salesrep_id", "period_name")
        .agg(
            F.sum("row_count").alias("row_count"),
            hll_sketch_estimate(hll_union_agg("stores")).alias("unique_stores"),
        )
    )


def approx_salesrep_reach(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write monthly HyperLogLog sketches of each rep's stores and estimate reach from them.

    Any period can then be queried without rescanning transactions. Returns one row per rep and
    year, plus one for 'all', with the exact row count and the estimated distinct store count.
    """
    warehouse = open_warehouse(spark, source)
    summary_table = open_monthly_summaries(
        spark, resolve_output_folder(spark, output, "salesrep-reach")
    )
    sketch = hll_sketch_agg("store_id", _PRECISION)
    summary_table.replace(
        warehouse.table("store_transactions")
        .filter(isnotnull("store_id") & isnotnull("purchase_date"))
        .groupBy("salesrep_id", trunc("purchase_date", "month").alias("month"))
        .agg(count("*").alias("row_count"), sketch.alias("stores"))
        .join(warehouse.table("sales_personnel").select("salesrep_id"), "salesrep_id")
    )
    return estimate_reach(summary_table.read())
