"""Sales features per store and per sales rep, shared by the batch, incremental and streaming jobs.

Transactions are always aggregated before any join. A skewed store or rep with a third of all rows
then yields just one partial aggregate per task, and every later join is between entity-sized
tables. Duplicate rows are counted, nulls are ignored, and the sum or mean of no values is null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    length,
    try_divide,
    unix_date,
)

from tablevec.functions.distinct import count_distinct_in_bitmask, bitmask_index
from tablevec.operators.joins import flatten_hierarchy, join_dimension
from tablevec.sources.schemas import THRESHOLDS
from tablevec.sources.warehouse import Warehouse

# Feature columns of each numeric vector, in slot order.
SALES_FEATURES = (
    "total_sales",
    "total_transactions",
    "avg_transaction_value",
    "purchase_frequency",
)
SEGMENTATION_FEATURES = (*SALES_FEATURES, "population_density", "total_population")
LOGISTICS_FEATURES = (
    "total_transactions",
    "avg_transaction_value",
    "total_quantity",
    "region_slot",
)
SALESREP_FEATURES = (
    "total_sales",
    "total_transactions",
    "unique_stores",
    "avg_sale_value",
)

HIERARCHY_ORDER = ("segment_id", "subsegment_id", "criteria_id")

MONEY_SUM_TYPE = "decimal(28,2)"

TOTAL_COLUMNS = ("total_sales", "valued_rows", "total_transactions", "total_quantity")


def transaction_aggregates() -> list[Column]:
    """Return additive aggregates over transactions, which can be rolled up later."""
    return [
        F.sum("total_value").alias("total_sales"),
        count("total_value").alias("valued_rows"),
        count("transaction_id").alias("total_transactions"),
        F.sum("quantity").alias("total_quantity"),
    ]


def rollup_aggregates() -> list[Column]:
    """Return aggregates that roll up partial results of `transaction_aggregates`."""
    return [F.sum(name).alias(name) for name in TOTAL_COLUMNS]


def mean_value() -> Column:
    """Return the mean sale value from the `transaction_aggregates` columns.

    Spark's built-in decimal average would be limited to six decimal places.
    """
    return try_divide(col("total_sales").cast("double"), "valued_rows")


def aggregate_by_store(transactions: DataFrame) -> DataFrame:
    """Compute `transaction_aggregates` per store."""
    return transactions.groupBy("store_id").agg(*transaction_aggregates())


def aggregate_by_store_with_frequency(transactions: DataFrame) -> DataFrame:
    """Compute `transaction_aggregates` and `purchase_frequency` (distinct days) per store."""
    day = unix_date("purchase_date")
    return (
        transactions.groupBy("store_id", bitmask_index(day))
        .agg(*transaction_aggregates(), count_distinct_in_bitmask(day).alias("days"))
        .groupBy("store_id")
        .agg(*rollup_aggregates(), F.sum("days").alias("purchase_frequency"))
        .withColumn("total_sales", col("total_sales").cast(MONEY_SUM_TYPE))
    )


def aggregate_by_salesrep(transactions: DataFrame) -> DataFrame:
    """Compute `transaction_aggregates` and the distinct store count per sales rep."""
    unique_stores = count_distinct("store_id").alias("unique_stores")
    return transactions.groupBy("salesrep_id").agg(
        *transaction_aggregates(), unique_stores
    )


def get_region_demographics(warehouse: Warehouse) -> DataFrame:
    """Return population data keyed by `region_id`, which the source table calls `density_id`."""
    return warehouse.table("population_density").withColumnRenamed(
        "density_id", "region_id"
    )


def located_stores(warehouse: Warehouse) -> DataFrame:
    """Enrich stores with region name and demographics, dropping stores that lack either match."""
    geography = get_region_demographics(warehouse).join(
        warehouse.table("regions"), "region_id"
    )
    return join_dimension(
        warehouse.table("stores"), geography, "region_id", spread_by="store_id"
    )


def count_stores_by_region(warehouse: Warehouse) -> DataFrame:
    """Count stores per region as `region_stores`. Regions without stores are omitted."""
    return (
        warehouse.table("stores")
        .groupBy("region_id")
        .agg(count("*").alias("region_stores"))
    )


def located_salesreps(warehouse: Warehouse, how: str = "inner") -> DataFrame:
    """Join sales reps to `region_stores`. Use 'left' to keep reps whose region has no stores."""
    reps = warehouse.table("sales_personnel")
    return join_dimension(
        reps,
        count_stores_by_region(warehouse),
        "region_id",
        how,
        spread_by="salesrep_id",
    )


def store_rows(warehouse: Warehouse, sums: DataFrame | None = None) -> DataFrame:
    """Return features for known stores that have transactions.

    `sums` defaults to `aggregate_by_store` over all transactions.
    """
    sums = (
        aggregate_by_store(warehouse.table("store_transactions"))
        if sums is None
        else sums
    )
    return sums.join(warehouse.table("stores"), "store_id").withColumns(
        {"avg_transaction_value": mean_value(), "region_slot": col("region_id")}
    )


def segmentation_rows(warehouse: Warehouse, sums: DataFrame | None = None) -> DataFrame:
    """Return segmentation features for the `located_stores` that have transactions.

    `sums` defaults to `aggregate_by_store_with_frequency` over all transactions.
    """
    sums = (
        aggregate_by_store_with_frequency(warehouse.table("store_transactions"))
        if sums is None
        else sums
    )
    stores = sums.join(located_stores(warehouse), "store_id")
    return stores.withColumn("avg_transaction_value", mean_value())


def salesrep_rows(
    warehouse: Warehouse, sums: DataFrame | None = None, fanout: bool = True
) -> DataFrame:
    """Return features for the `located_salesreps` that have transactions.

    `sums` defaults to `aggregate_by_salesrep` over all transactions.

    The existing rep vectors count each transaction once per store in the rep's region, so `fanout`
    multiplies the sum and the count by that factor. This reproduces the totals of the many-to-many
    join without materializing its rows. Without `fanout`, they are the true totals.
    """
    sums = (
        aggregate_by_salesrep(warehouse.table("store_transactions"))
        if sums is None
        else sums
    )
    fanout_cols = ("total_sales", "total_transactions") if fanout else ()
    return (
        sums.join(located_salesreps(warehouse), "salesrep_id")
        .withColumn("avg_sale_value", mean_value())
        .withColumns({name: col(name) * col("region_stores") for name in fanout_cols})
    )


def flatten_segment_hierarchy(warehouse: Warehouse) -> DataFrame:
    """Flatten segments, subsegments and criteria, keeping parents that have no children."""
    return flatten_hierarchy(
        warehouse.table("segments"),
        (warehouse.table("subsegments"), "segment_id"),
        (warehouse.table("segment_criteria"), "subsegment_id"),
    ).select(
        "segment_id",
        "segment_name",
        "subsegment_id",
        "subsegment_name",
        "criteria_id",
        *THRESHOLDS,
        "il_description",
    )


def with_description_length(products: DataFrame) -> DataFrame:
    """Add the untrimmed length of the description in code points."""
    return products.withColumn("description_length", length("description"))


def get_product_features(warehouse: Warehouse) -> DataFrame:
    """Return all products with their description length."""
    return with_description_length(warehouse.table("products"))
