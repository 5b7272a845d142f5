"""Build the jobs' input rows from source tables: scans, joins and aggregations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, count, isnotnull

from tablevec.operators.joins import join_dimension
from tablevec.plans import features
from tablevec.plans.stores.segments import compute_segment_assignments
from tablevec.sources.schemas import THRESHOLDS
from tablevec.sources.warehouse import Source, open_warehouse, read_table
from tablevec.storage import materialize

_PRODUCT_COLUMNS = (
    "product_id",
    "product_name",
    "description",
    "price",
    "product_category_id",
)


def scan_table(
    spark: SparkSession, source: Source, table: str = "store_transactions"
) -> DataFrame:
    """Read a full source table using its declared schema."""
    return read_table(spark, source, table)


def project_columns(
    spark: SparkSession,
    source: Source,
    table: str = "products",
    columns: Sequence[str] = _PRODUCT_COLUMNS,
) -> DataFrame:
    """Select `columns` from a source table, defaulting to those used by the product job."""
    return read_table(spark, source, table).select(*columns)


def transactions_with_stores(spark: SparkSession, source: Source) -> DataFrame:
    """Join transactions to their stores, as used for the logistics vectors."""
    warehouse = open_warehouse(spark, source)
    stores = warehouse.table("stores")
    return join_dimension(warehouse.table("store_transactions"), stores, "store_id")


def transactions_with_geography(spark: SparkSession, source: Source) -> DataFrame:
    """Join transactions to their stores and regions, as used for the segmentation vectors."""
    warehouse = open_warehouse(spark, source)
    stores = features.located_stores(warehouse)
    return join_dimension(warehouse.table("store_transactions"), stores, "store_id")


def transactions_with_reps(spark: SparkSession, source: Source) -> DataFrame:
    """Join transactions to their sales reps, dropping those with no matching rep."""
    warehouse = open_warehouse(spark, source)
    reps = warehouse.table("sales_personnel")
    return join_dimension(warehouse.table("store_transactions"), reps, "salesrep_id")


def transactions_with_fanout(spark: SparkSession, source: Source) -> DataFrame:
    """Return the transactions used for the rep vectors, with fan-out factor `region_stores`."""
    warehouse = open_warehouse(spark, source)
    reps = features.located_salesreps(warehouse)
    return join_dimension(warehouse.table("store_transactions"), reps, "salesrep_id")


def segment_members(spark: SparkSession, source: Source, year: int = 2024) -> DataFrame:
    """Flatten segments, subsegments and rules, and join the stores assigned to each in `year`.

    A parent with no children appears once with null child columns, which exposes unused rules.
    """
    warehouse = open_warehouse(spark, source)
    rules = features.flatten_segment_hierarchy(warehouse).drop(*THRESHOLDS)
    assignments = compute_segment_assignments(warehouse, [year]).select(
        "criteria_id", "store_id", "vac"
    )
    assignments = materialize(assignments.filter(isnotnull("criteria_id")))
    # Avoid skew: with a single left join, a rule matching most stores sends them all to one task.
    unused_rules = rules.join(
        assignments.select("criteria_id").distinct(), "criteria_id", "left_anti"
    )
    members = join_dimension(assignments, rules, "criteria_id", spread_by="store_id")
    flattened = members.unionByName(unused_rules, allowMissingColumns=True)
    return flattened.select(*rules.columns, "store_id", "vac")


def sorted_segment_members(
    spark: SparkSession, source: Source, year: int = 2024
) -> DataFrame:
    """Return `segment_members` sorted by segment, subsegment, rule and store, with nulls last."""
    sort_cols = map(asc_nulls_last, [*features.HIERARCHY_ORDER, "store_id"])
    return segment_members(spark, source, year).orderBy(*sort_cols)


def rows_per_store_and_rep(spark: SparkSession, source: Source) -> DataFrame:
    """Count transaction rows per store id and rep id, including groups with null ids."""
    transactions = read_table(spark, source, "store_transactions")
    return transactions.groupBy("store_id", "salesrep_id").agg(
        count("*").alias("row_count")
    )


def store_sums(spark: SparkSession, source: Source) -> DataFrame:
    """Sum sales and quantity per store id, including unknown ids; all-null groups sum to null."""
    return _store_totals(spark, source).select(
        "store_id", "total_sales", "total_quantity"
    )


def store_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Count non-null transaction ids per store id, including duplicates."""
    return _store_totals(spark, source).select("store_id", "total_transactions")


def store_means(spark: SparkSession, source: Source) -> DataFrame:
    """Average the non-null transaction values per store id."""
    avg_value = features.mean_value().alias("avg_transaction_value")
    return _store_totals(spark, source).select("store_id", avg_value)


def store_purchase_days(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the exact count of distinct purchase dates per store id."""
    totals = features.aggregate_by_store_with_frequency(
        read_table(spark, source, "store_transactions")
    )
    return totals.select("store_id", "purchase_frequency")


def store_segmentation_features(spark: SparkSession, source: Source) -> DataFrame:
    """Return the per-store sales and demographic features used by the segmentation job."""
    return features.segmentation_rows(open_warehouse(spark, source)).select(
        "store_id",
        "store_name",
        *features.SEGMENTATION_FEATURES,
        "area_sq_km",
        "department",
        "municipality",
    )


def store_logistics_features(spark: SparkSession, source: Source) -> DataFrame:
    """Return the per-store volume features used by the logistics job."""
    return features.store_rows(open_warehouse(spark, source)).select(
        "store_id",
        "store_name",
        "total_transactions",
        "avg_transaction_value",
        "total_quantity",
        "address",
        "region_id",
    )


def salesrep_features(
    spark: SparkSession, source: Source, fanout: bool = True
) -> DataFrame:
    """Return the sales rep job's features, inflated by join fan-out unless `fanout` is false."""
    reps = features.salesrep_rows(open_warehouse(spark, source), fanout=fanout)
    return reps.select(
        "salesrep_id", "salesrep_name", "region_id", *features.SALESREP_FEATURES
    )


def _store_totals(spark: SparkSession, source: Source) -> DataFrame:
    return features.aggregate_by_store(read_table(spark, source, "store_transactions"))
