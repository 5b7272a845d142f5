"""Convert stored embeddings and saved searches to the input schemas of the search operators.

A vector is *usable* if it has exactly 1536 finite values, not all zero.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit

from tablevec.functions.matrices import pack_vector
from tablevec.functions.vectors import is_searchable, is_zero, zero_pad
from tablevec.sources.warehouse import Warehouse

DEFAULT_TOP_K = 10


def usable_embeddings(responses: DataFrame, *columns: str) -> DataFrame:
    """Return usable embeddings as search items, including those of deleted products."""
    return responses.filter(is_searchable(col("embedding"))).select(
        col("product_id").alias("item_id"), col("embedding").alias("vector"), *columns
    )


def packed_embeddings(warehouse: Warehouse) -> DataFrame:
    """Return all usable embeddings as packed items, for jobs that shuffle or reread them."""
    items = usable_embeddings(warehouse.table("embedding_responses"))
    return items.withColumn("vector", pack_vector(col("vector")))


def load_catalogue(warehouse: Warehouse, *columns: str | Column) -> DataFrame:
    """Load products whose own embedding is usable as packed items, with the given `columns`."""
    products = warehouse.table("products").select(
        col("product_id").alias("item_id"), *columns
    )
    return packed_embeddings(warehouse).join(products, "item_id")


def records_to_items(records: DataFrame, *columns: str | Column) -> DataFrame:
    """Convert records to search items, dropping zero vectors (cosine similarity is undefined)."""
    vector = col("vector_values")
    return records.filter(~is_zero(vector)).select(
        col("record_id").alias("item_id"), zero_pad(vector).alias("vector"), *columns
    )


def requested_top_k() -> Column:
    """Return the request's `top_k` as `k`, defaulting to `DEFAULT_TOP_K`."""
    return coalesce("top_k", lit(DEFAULT_TOP_K)).alias("k")


def requests_to_queries(requests: DataFrame, *columns: Column) -> DataFrame:
    """Convert requests with a usable vector to queries, dropping any with a non-positive `k`."""
    queries = requests.filter(is_searchable(col("query_vector"))).select(
        col("request_id").alias("query_id"),
        col("query_vector").alias("vector"),
        *columns,
    )
    return queries.filter(col("k") > 0) if "k" in queries.columns else queries


def answers(hits: DataFrame, item_id_col: str = "product_id") -> DataFrame:
    """Rename the ID columns of search hits to match their source tables."""
    return hits.withColumnsRenamed({"query_id": "request_id", "item_id": item_id_col})
