"""Product recommendations based on store purchase history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tablevec.operators.baskets import find_nearest_baskets, recommend_items
from tablevec.sources.warehouse import Source, open_warehouse
from tablevec.storage import materialize


def recommend_products_to_stores(
    spark: SparkSession, source: Source, peers: int = 20, products: int = 10
) -> DataFrame:
    """Recommend products a store has not bought, using user-based collaborative filtering.

    Stores are the customers in `orders`, compared by the cosine similarity of their product sets.
    A product's score is the summed similarity of the nearest `peers` that bought it. Returns the
    `peer_ids`, top `product_ids` and `scores` of each store with purchases; ties are broken by
    lowest id.
    """
    warehouse = open_warehouse(spark, source)
    line_items = warehouse.table("lineitem")
    orders = warehouse.table("orders")
    purchases = line_items.join(orders, col("l_orderkey") == col("o_orderkey"))
    purchases = (
        purchases.select("o_custkey", "l_partkey").toDF("owner", "item").dropna()
    )
    purchases = materialize(purchases.distinct())
    recommendations = recommend_items(
        purchases, find_nearest_baskets(purchases, peers), products
    )
    return recommendations.toDF(
        "store_id", "bought_count", "peer_ids", "product_ids", "scores"
    )
