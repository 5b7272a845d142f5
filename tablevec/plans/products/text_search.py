"""Product search by query text, alone or combined with the query vector."""

from __future__ import annotations

from dataclasses import replace

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode

from tablevec.functions.hashing import hashed_token_counts
from tablevec.functions.matrices import SCORE_STEP
from tablevec.functions.vectors import is_searchable, is_zero
from tablevec.operators.embedding import Embedder, HashingEmbedder
from tablevec.operators.fusion import Ranking, reciprocal_rank_fusion
from tablevec.operators.joins import repartition_for_parallelism
from tablevec.operators.search import Filter, Match, exact_search
from tablevec.plans.products import inputs
from tablevec.plans.refresh.jobs import PRODUCTS
from tablevec.sinks.vector_table import VectorTable
from tablevec.sources.warehouse import Source, Warehouse, open_warehouse
from tablevec.storage import materialize

# Scores are rounded to SCORE_STEP, so a threshold of half a step selects the positive ones.
_POSITIVE = SCORE_STEP / 2


def product_text_search(spark: SparkSession, source: Source) -> DataFrame:
    """Run a lexical search, embedding query text and product descriptions by feature hashing.

    Returns each request's top products with a positive score, ranked by `hit_rank`.
    """
    lexical_ranking = _lexical_ranking(open_warehouse(spark, source))
    hits = exact_search(
        lexical_ranking.queries, lexical_ranking.items, Match(lexical_ranking.min_score)
    )
    return inputs.answers(hits).select("request_id", "hit_rank", "product_id", "score")


def hybrid_product_search(spark: SparkSession, source: Source) -> DataFrame:
    """Combine lexical and vector search, so that a product can be retrieved by either.

    Lexical search finds brand names and products without an embedding; vector search finds
    synonyms. Their scores are not comparable, so the two full rankings are merged by reciprocal
    rank fusion. Returns each request's top products with their `word_rank` and `vector_rank`, null
    where a product is absent from that ranking.
    """
    warehouse = open_warehouse(spark, source)
    queries = inputs.requests_to_queries(
        warehouse.table("search_requests"), inputs.requested_top_k()
    )
    vector_ranking = Ranking(queries, inputs.load_catalogue(warehouse))
    hits = reciprocal_rank_fusion(
        {"word_rank": _lexical_ranking(warehouse), "vector_rank": vector_ranking}
    )
    return inputs.answers(hits).select(
        "request_id", "hit_rank", "product_id", "word_rank", "vector_rank", "score"
    )


def search_product_index(
    spark: SparkSession,
    source: Source,
    index: str | None = None,
    namespace: str = PRODUCTS.namespace,
    embedder: Embedder | None = None,
) -> DataFrame:
    """Run text queries against the records written by `product_vectors`, with metadata filters.

    Pass the same `embedder` that built the namespace. If `index` is None, one is built first.
    Returns each request's top records with a positive score within its category and price limit.
    """
    warehouse = open_warehouse(spark, source)
    job = replace(PRODUCTS, namespace=namespace)
    if index is None:
        index = job.run(spark, warehouse, None, embedder).path
    requests = warehouse.table("search_requests").filter(inputs.requested_top_k() > 0)
    embedded = materialize(
        (embedder or HashingEmbedder()).embed(requests, "query_text")
    )
    queries = embedded.filter(is_searchable(col("embedding"))).select(
        col("request_id").alias("query_id"),
        col("embedding").alias("vector"),
        inputs.requested_top_k(),
        col("product_category_id").alias("wanted_category"),
        col("max_price").cast("double"),
    )
    items = inputs.records_to_items(
        job.read_back(VectorTable.existing(spark, index)), "metadata.*"
    )
    filters = [
        Filter("product_category_id", np.equal, "wanted_category"),
        Filter("price", np.less_equal, "max_price"),
    ]
    hits = inputs.answers(
        exact_search(queries, items, Match(_POSITIVE, filters)), "record_id"
    )
    return hits.select(
        "request_id", "hit_rank", "record_id", "product_name", "price", "score"
    )


def _lexical_ranking(warehouse: Warehouse) -> Ranking:
    """Build a ranking of products per request by cosine similarity of signed token counts.

    Blockwise scoring keeps only each block's top hits, whereas a join on tokens would shuffle
    nearly every request-product pair for a common word such as 'with'.
    """

    def vectorize_text(df: DataFrame, text_column: str, *columns: Column) -> DataFrame:
        # Explode an array of zero or one vectors, as a row filter would recompute the counts.
        counts = F.filter(
            array(hashed_token_counts(col(text_column))),
            lambda vector: ~is_zero(vector),
        )
        return df.select(*columns, explode(counts).alias("vector"))

    k = inputs.requested_top_k()
    requests = warehouse.table("search_requests").filter(k > 0)
    products = repartition_for_parallelism(
        warehouse.table("products").select("product_id", "description")
    )
    return Ranking(
        vectorize_text(requests, "query_text", col("request_id").alias("query_id"), k),
        vectorize_text(products, "description", col("product_id").alias("item_id")),
        _POSITIVE,
    )
