"""Sales rep performance metrics, computed without join fan-out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, try_divide, when, zeroifnull

from tablevec.functions.vectors import is_zero
from tablevec.operators.joins import join_dimension
from tablevec.operators.neighbors import nearest_neighbors
from tablevec.operators.ordered import OrderedGroups
from tablevec.operators.scaling import FeatureScaler
from tablevec.plans import features
from tablevec.plans.features import SALESREP_FEATURES
from tablevec.sources.warehouse import Source, open_warehouse
from tablevec.storage import materialize


def salesrep_true_totals(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each rep's metrics without join fan-out, counting every transaction once.

    Returns one row per rep fetched by the vector job. The sales and transaction totals in the
    rep's vector equal these totals multiplied by `region_stores`.
    """
    return features.salesrep_rows(open_warehouse(spark, source), fanout=False).select(
        "salesrep_id", "salesrep_name", "region_id", *SALESREP_FEATURES, "region_stores"
    )


def salesrep_region_ranking(spark: SparkSession, source: Source) -> DataFrame:
    """Rank reps by sales within their region, including their sales share and store coverage.

    Reps without sales are ranked too, and ties share a rank.
    """
    warehouse = open_warehouse(spark, source)
    total_sales = col("total_sales")
    stores = warehouse.table("stores").withColumnRenamed("region_id", "store_region")
    rep_region_totals = (
        warehouse.table("store_transactions")
        .groupBy("salesrep_id", "store_id")
        .agg(F.sum("total_value").alias("total_sales"))
        .join(stores, "store_id", "left")
        .groupBy("salesrep_id", "store_region")
        .agg(F.sum(total_sales).alias("total_sales"), count("store_id").alias("stores"))
    )
    is_home_region = col("store_region").eqNullSafe(col("region_id"))
    rep_totals = materialize(
        warehouse.table("sales_personnel")
        .filter(isnotnull("region_id"))
        .join(rep_region_totals, "salesrep_id", "left")
        .groupBy("salesrep_id", "region_id")
        .agg(
            zeroifnull(F.sum(total_sales))
            .cast(features.MONEY_SUM_TYPE)
            .alias("total_sales"),
            zeroifnull(F.sum(when(is_home_region, col("stores")))).alias("home_stores"),
            zeroifnull(F.sum(when(~is_home_region, col("stores")))).alias(
                "other_stores"
            ),
        )
    )
    region_totals = materialize(
        rep_totals.groupBy("region_id")
        .agg(F.sum(total_sales).cast("double").alias("region_sales"))
        .join(features.count_stores_by_region(warehouse), "region_id", "left")
    )
    ordered = OrderedGroups.of(
        rep_totals, ["region_id"], [total_sales.desc(), col("salesrep_id")]
    )
    ranked = ordered.with_rank("sales_rank", -total_sales).rows
    return join_dimension(
        ranked, region_totals, "region_id", spread_by="salesrep_id"
    ).select(
        "salesrep_id",
        "region_id",
        total_sales,
        col("sales_rank").cast("int"),
        try_divide(total_sales.cast("double"), "region_sales").alias("sales_share"),
        "home_stores",
        "other_stores",
        (col("home_stores") / col("region_stores")).alias("coverage"),
    )


def salesrep_peers(spark: SparkSession, source: Source, k: int = 3) -> DataFrame:
    """Find each rep's `k` nearest neighbors in the same region, for a like-for-like comparison."""
    warehouse = open_warehouse(spark, source)
    rep_features = materialize(
        features.aggregate_by_salesrep(warehouse.table("store_transactions"))
        .join(warehouse.table("sales_personnel"), "salesrep_id")
        .withColumn("avg_sale_value", features.mean_value())
        .select("salesrep_id", "region_id", *SALESREP_FEATURES)
        .dropna()
    )
    vector = FeatureScaler.fit(rep_features, SALESREP_FEATURES).vector()
    items = rep_features.filter(~is_zero(vector)).select(
        col("salesrep_id").alias("item_id"),
        vector.alias("vector"),
        "region_id",
        "total_sales",
    )
    return nearest_neighbors(items, k, group="region_id").select(
        col("query_id").alias("salesrep_id"),
        "hit_rank",
        col("item_id").alias("peer_id"),
        "score",
        (col("total_sales") - col("query_total_sales")).alias("sales_gap"),
    )
