"""Incremental refresh of the logistics vectors from newly loaded transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, isnull, lit

from tablevec.functions.control import first_matching_label
from tablevec.plans import features
from tablevec.plans.refresh.jobs import STORE_LOGISTICS
from tablevec.sinks.keyed_table import Change, KeyedTable
from tablevec.sinks.vector_table import VectorTable
from tablevec.sources.warehouse import Source, Warehouse, open_warehouse
from tablevec.storage import materialize

# State schema: each store's totals before the watermark, and its row count at the watermark.
_TOTALS = (
    "store_id bigint, total_sales decimal(38,2), valued_rows bigint, total_transactions bigint, "
    "total_quantity bigint, open_rows bigint"
)
_PROGRESS = "closed_before"


def update_logistics_totals(
    warehouse: Warehouse, table: VectorTable, loaded_before: str | None = None
) -> Change:
    """Add the rows loaded since the last call to the running totals and upsert the affected stores.

    The watermark tracks `loaded_at`, so late-arriving sales are included regardless of purchase
    date, and its predicate is pushed down to the scan. More rows may still arrive with the latest
    load time, so rows at the watermark count towards the vectors but are reread on the next run.
    The totals and watermark are committed atomically as the last step, so an interrupted run is
    safe to retry.
    """
    state_table = KeyedTable(
        table.spark, f"{table.path}/logistics_totals", _TOTALS, ["store_id"]
    )
    transactions = warehouse.table("store_transactions").filter(isnotnull("store_id"))
    loaded_at = col("loaded_at")
    if watermark := state_table.marks().get(_PROGRESS):
        transactions = transactions.filter(
            loaded_at >= lit(watermark).cast("timestamp_ntz")
        )
    if loaded_before:
        transactions = transactions.filter(
            loaded_at < lit(loaded_before).cast("timestamp_ntz")
        )
    max_loaded_at = transactions.agg(F.max(loaded_at).cast("string")).first()[0]
    new_watermark = loaded_before or max_loaded_at
    is_open = (loaded_at >= lit(new_watermark).cast("timestamp_ntz")).alias("is_open")
    batch_totals = materialize(
        transactions.groupBy("store_id", is_open).agg(
            *features.transaction_aggregates(), count("*").alias("rows")
        )
    )
    prior_totals = state_table.read().join(batch_totals, "store_id", "left_semi")
    prior_totals = prior_totals.withColumns(
        {"is_open": lit(False), "rows": -col("open_rows")}
    )
    partial_totals = batch_totals.unionByName(prior_totals.drop("open_rows"))
    totals = partial_totals.groupBy("store_id").agg(
        *features.rollup_aggregates(), F.sum("rows").alias("new")
    )
    changed_totals = totals.filter(col("new") > 0).drop("new")
    checked_records = STORE_LOGISTICS.check(
        features.store_rows(warehouse, changed_totals)
    )
    change = table.load(checked_records, mode="append")
    if max_loaded_at:
        closed_totals = (
            partial_totals.filter(~col("is_open"))
            .groupBy("store_id")
            .agg(*features.rollup_aggregates())
        )
        open_counts = batch_totals.filter("is_open").select(
            "store_id", col("rows").alias("open_rows")
        )
        state_table.apply(
            closed_totals.join(open_counts, "store_id", "full"),
            {_PROGRESS: new_watermark},
            "append",
        )
    return change


def incremental_logistics_refresh(
    spark: SparkSession,
    source: Source,
    index: str | None = None,
    cutoff: str = "2024-12-01",
) -> DataFrame:
    """Refresh the logistics vectors in two batches, split at `cutoff`.

    Returns each record with its `outcome` in the second batch: 'inserted', 'updated' or
    'untouched'. The records match those of a full rebuild.
    """
    warehouse = open_warehouse(spark, source)
    table = VectorTable(spark, index)
    update_logistics_totals(warehouse, table, loaded_before=cutoff)
    existing = table.read([STORE_LOGISTICS.namespace])
    upserted = update_logistics_totals(warehouse, table).rows()
    outcome = first_matching_label(
        {
            "inserted": isnull("existed"),
            "updated": col("touched"),
            "untouched": lit(True),
        }
    )
    return (
        STORE_LOGISTICS.read_back(table)
        .select("record_id", "slots.*")
        .join(
            existing.select("record_id", lit(True).alias("existed")),
            "record_id",
            "left",
        )
        .join(
            upserted.select("record_id", lit(True).alias("touched")),
            "record_id",
            "left",
        )
        .select("record_id", *features.LOGISTICS_FEATURES, outcome.alias("outcome"))
    )
