"""Data quality audits for the vector jobs: index coverage, join loss and duplicate transactions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from tablevec.functions.control import first_matching_label
from tablevec.operators.joins import join_dimension
from tablevec.operators.records import RECORD_KEY
from tablevec.plans import features, namespaces
from tablevec.plans.index.maintenance import get_source_keys
from tablevec.plans.index.uploads import load_current_records
from tablevec.plans.refresh.runs import build_checked_records
from tablevec.sources.warehouse import Source, open_warehouse, read_table

# Deduplication key: rows with a transaction id that match on these columns are the same sale.
SALE_COLUMNS = (
    "transaction_id",
    "store_id",
    "salesrep_id",
    "total_value",
    "quantity",
    "purchase_date",
)


def index_coverage_audit(
    spark: SparkSession, source: Source, index: str | None = None
) -> DataFrame:
    """List the stores, reps, products and rules that are missing from the index, with the cause.

    Returns one row per missing record. Its `cause` is 'awaiting_refresh' if the next refresh will
    add it, 'not_fetched' if the job's joins drop it, and otherwise the job's rejection reason.
    The audit computes no embeddings and does not modify the index.
    """
    warehouse = open_warehouse(spark, source)
    namespace_names = list(namespaces.ID_SOURCES)
    cause = coalesce("reason", lit("awaiting_refresh")).alias("cause")
    return (
        get_source_keys(warehouse, namespace_names)
        .join(
            load_current_records(warehouse, index, namespace_names),
            list(RECORD_KEY),
            "left_anti",
        )
        .join(
            build_checked_records(warehouse).select(*RECORD_KEY, cause),
            list(RECORD_KEY),
            "left",
        )
        .fillna({"cause": "not_fetched"})
    )


def join_loss_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Total the transactions and sales value that each numeric job's joins drop or fan out.

    `joined_rows` is the row count after the job's joins: 0 for dropped rows, and for reps one copy
    per store in their region. Within a namespace, `row_count` sums to the table's row count.
    """
    warehouse = open_warehouse(spark, source)
    return (
        _store_join_outcomes(warehouse)
        .union(_salesrep_join_outcomes(warehouse))
        .groupBy("namespace_name", "outcome")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.sum("total_sales").cast(features.MONEY_SUM_TYPE).alias("total_sales"),
            F.sum("joined_rows").alias("joined_rows"),
        )
    )


def repeated_transactions_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Measure how much duplicate rows and reused transaction ids distort each store id's totals.

    `surplus_rows` counts duplicates beyond a sale's first row; each row with a null transaction id
    is a distinct sale. `shared_id_sales` counts sales whose id is also used by a different sale, at
    any store.
    """
    has_id = isnotnull("transaction_id")
    by_id = col("by_id")
    duplicate_count = when(has_id, col("copies") - 1).otherwise(0)
    metrics = {
        "row_count": col("copies"),
        "surplus_rows": duplicate_count,
        "surplus_value": when(
            duplicate_count > 0, duplicate_count * col("total_value")
        ),
    }
    # Aggregate each sale by store and by transaction id in one pass. Joining the shared ids back
    # to their sales instead would cause skew, sending a heavily reused id to a single task.
    groups = (
        read_table(spark, source, "store_transactions")
        .groupBy(*SALE_COLUMNS)
        .agg(count("*").alias("copies"))
        .withColumn("by_id", explode(lit([False, True])))
        .groupBy(by_id, when(by_id, col("transaction_id")).otherwise(col("store_id")))
        .agg(
            F.max("store_id").alias("store_id"),
            count_if(has_id).alias("sales"),
            *[
                F.sum(when(~by_id, value)).alias(name)
                for name, value in metrics.items()
            ],
        )
    )
    # Sums to a store's sales with an id, minus those whose id is unique to one sale.
    shared_id_delta = when(by_id, -1).otherwise(col("sales"))
    return (
        groups.filter(~by_id | (col("sales") == 1))
        .groupBy("store_id")
        .agg(
            F.sum("row_count").alias("row_count"),
            (F.sum("row_count") - F.sum("surplus_rows")).alias("sale_count"),
            F.sum("surplus_rows").alias("surplus_rows"),
            zeroifnull(F.sum("surplus_value"))
            .cast(features.MONEY_SUM_TYPE)
            .alias("surplus_value"),
            F.sum(shared_id_delta).alias("shared_id_sales"),
        )
    )


def _store_join_outcomes(warehouse: Warehouse) -> DataFrame:
    """Classify each store id's transactions by their join outcome in the two store jobs."""
    regions = _with_flag(warehouse.table("regions"), "has_region")
    densities = _with_flag(features.get_region_demographics(warehouse), "has_density")
    region_details = regions.join(densities, "region_id", "left")
    known_stores = _with_flag(warehouse.table("stores"), "is_known")
    stores = join_dimension(
        known_stores, region_details, "region_id", "left", spread_by="store_id"
    )
    drop_reasons = {
        "null_store": isnull("store_id"),
        "unknown_store": isnull("is_known"),
    }
    region_drop_reasons = {
        "no_region": isnull("has_region"),
        "no_density": isnull("has_density"),
    }
    outcomes = array(
        _join_outcome(namespaces.LOGISTICS, drop_reasons, copies=lit(1)),
        _join_outcome(
            namespaces.SEGMENTATION, drop_reasons | region_drop_reasons, copies=lit(1)
        ),
    )
    return (
        _sum_transactions_by(warehouse, "store_id")
        .join(stores, "store_id", "left")
        .select(inline(outcomes))
    )


def _salesrep_join_outcomes(warehouse: Warehouse) -> DataFrame:
    """Classify each rep id's transactions by their join outcome in the sales rep job."""
    reps = _with_flag(features.located_salesreps(warehouse, "left"), "is_known")
    drop_reasons = {
        "null_rep": isnull("salesrep_id"),
        "unknown_rep": isnull("is_known"),
        "no_store_in_region": isnull("region_stores"),
    }
    outcome = _join_outcome(
        namespaces.SALESREPS, drop_reasons, copies=col("region_stores")
    )
    totals = _sum_transactions_by(warehouse, "salesrep_id")
    return totals.join(reps, "salesrep_id", "left").select(inline(array(outcome)))


def _sum_transactions_by(warehouse: Warehouse, key: str) -> DataFrame:
    aggregates = [
        count("*").alias("row_count"),
        F.sum("total_value").alias("total_sales"),
    ]
    return warehouse.table("store_transactions").groupBy(key).agg(*aggregates)


def _with_flag(rows: DataFrame, flag: str) -> DataFrame:
    return rows.withColumn(flag, lit(True))


def _join_outcome(
    namespace: str, drop_reasons: dict[str, Column], copies: Column
) -> Column:
    """Build a struct of an id's totals and outcome: the first matching drop reason, or 'kept'."""
    drop_reason = first_matching_label(drop_reasons)
    return struct(
        lit(namespace).alias("namespace_name"),
        coalesce(drop_reason, lit("kept")).alias("outcome"),
        col("row_count"),
        col("total_sales"),
        when(drop_reason.isNull(), col("row_count") * copies)
        .otherwise(0)
        .alias("joined_rows"),
    )
