"""Vector search for saved requests, scored by cosine to six decimals with ties to the lowest id."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_intersect,
    col,
    collect_list,
    get,
    inline,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from tablevec.functions.matrices import pack_vector
from tablevec.functions.vectors import DIMENSION, is_zero
from tablevec.operators.compression import quantized, rotated
from tablevec.operators.search import Filter, Match, exact_search, search_leading_slots
from tablevec.plans import namespaces
from tablevec.plans.index.uploads import (
    MIDYEAR,
    load_current_records,
    get_live_records,
    sent_before,
)
from tablevec.plans.products import inputs
from tablevec.sinks.keyed_table import KeyedTable
from tablevec.sinks.search_index import SearchIndex
from tablevec.sources.warehouse import Source, Warehouse, open_warehouse
from tablevec.storage import materialize, resolve_output_folder

# Target recall for approximate indexes: the fraction of the exact top-k hits to retrieve.
INDEX_RECALL = 0.98

_RANKED_PRODUCTS = ("request_id", "hit_rank", "product_id", "score")


def cosine_top_k(
    spark: SparkSession,
    source: Source,
    namespace: str = namespaces.PRODUCTS,
    index: str | None = None,
) -> DataFrame:
    """Run an exact top-k search for each saved request against one namespace of the index.

    Returns each request's `top_k` records (10 if unspecified), ranked by `hit_rank`.
    """
    warehouse = open_warehouse(spark, source)
    items = inputs.records_to_items(load_current_records(warehouse, index, [namespace]))
    queries = inputs.requests_to_queries(
        warehouse.table("search_requests"), inputs.requested_top_k()
    )
    hits = inputs.answers(exact_search(queries, items), "record_id")
    return hits.select("request_id", "hit_rank", "record_id", "score")


def filtered_product_search(spark: SparkSession, source: Source) -> DataFrame:
    """Find each saved search's most similar products within its category and price limit.

    Filters apply before ranking, so a request gets fewer than k hits only if too few products
    match. Returns each request's top products with their name and price, ranked by `hit_rank`.
    """
    warehouse = open_warehouse(spark, source)

    def to_cents(name: str) -> Column:
        return (col(name) * 100).cast("long").alias(f"{name}_cents")

    category = col("product_category_id")
    query_columns = [
        inputs.requested_top_k(),
        category.alias("wanted_category"),
        to_cents("max_price"),
    ]
    queries = inputs.requests_to_queries(
        warehouse.table("search_requests"), *query_columns
    )
    items = inputs.load_catalogue(
        warehouse, "product_name", "price", category, to_cents("price")
    )
    filters = [
        Filter("product_category_id", np.equal, "wanted_category"),
        Filter("price_cents", np.less_equal, "max_price_cents"),
    ]
    hits = inputs.answers(exact_search(queries, items, Match(filters=filters)))
    return hits.select(
        "request_id", "hit_rank", "product_id", "product_name", "price", "score"
    )


def cosine_range_search(
    spark: SparkSession, source: Source, min_score: float = 0.8
) -> DataFrame:
    """Find all products that meet a similarity threshold, for building complete assortments.

    Returns one row per request and product scoring at least `min_score`, with no top-k limit.
    """
    warehouse = open_warehouse(spark, source)
    queries = inputs.requests_to_queries(warehouse.table("search_requests"))
    items = inputs.usable_embeddings(warehouse.table("embedding_responses"))
    return inputs.answers(exact_search(queries, items, Match(min_score)))


def approximate_top_k(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    k: int = inputs.DEFAULT_TOP_K,
    recall: float = INDEX_RECALL,
) -> DataFrame:
    """Build, persist and query an approximate nearest neighbour index of the embeddings.

    The index is tuned to the target `recall` on trial queries derived from the embeddings, never on
    the saved searches. Returns `k` products per request, with exact scores.
    """
    warehouse = open_warehouse(spark, source)
    folder = resolve_output_folder(spark, output, "search-index")
    index = SearchIndex.build(inputs.packed_embeddings(warehouse), folder, k, recall)
    return inputs.answers(index.search(_load_queries(warehouse, k))).select(
        *_RANKED_PRODUCTS
    )


def update_approximate_index(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    namespace: str = namespaces.PRODUCTS,
    cutoff: str = MIDYEAR,
    k: int = inputs.DEFAULT_TOP_K,
    recall: float = INDEX_RECALL,
) -> DataFrame:
    """Index the uploads sent before `cutoff`, apply the rest incrementally, and run the searches.

    A record updated to a zero vector is removed from the index, as its cosine is undefined.
    """
    warehouse = open_warehouse(spark, source)
    uploads = warehouse.table("vector_uploads")

    def to_packed_items(records: DataFrame) -> DataFrame:
        unpacked = inputs.records_to_items(records, "upload_id")
        return unpacked.withColumn("vector", pack_vector(col("vector")))

    initial = get_live_records(uploads.filter(sent_before(cutoff)), [namespace])
    index = SearchIndex.build(
        to_packed_items(initial),
        resolve_output_folder(spark, output, "search-index"),
        k,
        recall,
    )
    updates = materialize(
        get_live_records(uploads.filter(~sent_before(cutoff)), [namespace])
    )
    zero_vectors = updates.filter(is_zero(col("vector_values")))
    index.update(
        to_packed_items(updates),
        removed=zero_vectors.select(col("record_id").alias("item_id")),
    )
    hits = inputs.answers(index.search(_load_queries(warehouse, k)), "record_id")
    return hits.select("request_id", "hit_rank", "record_id", "upload_id", "score")


def quantized_top_k(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    k: int = inputs.DEFAULT_TOP_K,
) -> DataFrame:
    """Quantize the embeddings to one byte per dimension, then store and search only that copy.

    The copy is a quarter of the size. Returns `k` products per request, with approximate scores.
    """
    warehouse = open_warehouse(spark, source)
    folder = resolve_output_folder(spark, output, "quantized-embeddings")
    quantized_table = KeyedTable(
        spark, folder, "item_id bigint, vector binary", ["item_id"]
    )
    items = inputs.usable_embeddings(warehouse.table("embedding_responses"))
    quantized_table.replace(items.withColumn("vector", quantized(col("vector"))))
    queries = _load_queries(warehouse, k).withColumn("vector", rotated(col("vector")))
    hits = exact_search(materialize(queries), quantized_table.read())
    return inputs.answers(hits).select(*_RANKED_PRODUCTS)


def truncation_recall(
    spark: SparkSession,
    source: Source,
    kept_slots: Sequence[int] = (64, 256, 768, 1527),
    k: int = inputs.DEFAULT_TOP_K,
) -> DataFrame:
    """Measure recall when vectors are truncated to their leading dimensions, as hybrid vectors are.

    Returns one row per request and `kept_slots` value: how many of the full-dimension top `k` hits
    are still retrieved, and whether the top hit is unchanged.
    """
    warehouse = open_warehouse(spark, source)
    queries = _load_queries(warehouse, k)
    items = inputs.usable_embeddings(warehouse.table("embedding_responses"))
    hits = search_leading_slots(queries, items, sorted({*kept_slots, DIMENSION}))

    def collect_ranked_ids(width: int) -> Column:
        """Collect a request's item ids at one width in rank order; there are at most k."""
        hit = when(col("width") == width, struct("hit_rank", "item_id"))
        return sort_array(collect_list(hit))["item_id"]

    def compare_to_full(width: int) -> Column:
        full_ids = collect_ranked_ids(DIMENSION)
        truncated_ids = collect_ranked_ids(width)
        return struct(
            lit(width).alias("kept_slots"),
            size(full_ids).alias("full_hits"),
            size(array_intersect(full_ids, truncated_ids)).alias("shared_hits"),
            (get(full_ids, 0) == get(truncated_ids, 0))
            .eqNullSafe(True)
            .alias("same_best"),
        )

    return (
        queries.select("query_id")
        .join(hits, "query_id", "left")
        .groupBy(col("query_id").alias("request_id"))
        .agg(array(*map(compare_to_full, kept_slots)).alias("cuts"))
        .select("request_id", inline("cuts"))
    )


def _load_queries(warehouse: Warehouse, k: int) -> DataFrame:
    return inputs.requests_to_queries(
        warehouse.table("search_requests"), lit(k).alias("k")
    )
