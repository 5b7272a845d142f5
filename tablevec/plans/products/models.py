"""Models trained on the catalogue. Training jobs save their model to `output` for inference."""

from __future__ import annotations

import logging
from dataclasses import asdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, isnull, lit, min_by, struct, when

from tablevec.functions.matrices import (
    cosine_similarity_matrix,
    pack_vector,
    rowwise_cosine_similarity,
    round_scores,
)
from tablevec.functions.text import has_token, tokens
from tablevec.operators.centroids import compute_group_centroids
from tablevec.operators.compression import Projection
from tablevec.operators.joins import join_dimension, repartition_for_parallelism
from tablevec.operators.kmeans import fit_kmeans
from tablevec.operators.search import exact_search
from tablevec.operators.semantic import BUCKETS, MODEL_SCHEMA, LearnedEmbedder
from tablevec.operators.tiles import cross_apply
from tablevec.plans.holdout import split_name
from tablevec.plans.products.inputs import load_catalogue, packed_embeddings
from tablevec.sinks.keyed_table import KeyedTable
from tablevec.sources.warehouse import Source, open_warehouse, read_table
from tablevec.storage import Journal, materialize, resolve_output_folder

log = logging.getLogger(__name__)

_CATEGORY = "product_category_id"

# Temperature of the softmax over all centroid scores, used to compute prediction confidence.
_TEMPERATURE = 0.03


def nearest_categories(items: DataFrame, centres: DataFrame, k: int) -> DataFrame:
    """Find each item's `k` nearest category centroids; each hit's `item_id` is the category ID."""
    queries = items.withColumnRenamed("item_id", "query_id").withColumn("k", lit(k))
    categories = centres.select(col(_CATEGORY).alias("item_id"), "vector", "members")
    return exact_search(queries, categories, few_items=True)


def misfiled_products(spark: SparkSession, source: Source) -> DataFrame:
    """Flag products whose embedding is closer to another category's centroid than to their own.

    Returns one row per product with a category and a usable embedding, with its similarity to the
    assigned category and its best-matching category.
    """
    items = materialize(
        load_catalogue(open_warehouse(spark, source), _CATEGORY).dropna()
    )
    vector = col("vector")
    centroids = materialize(
        compute_group_centroids(items, _CATEGORY).withColumn(
            "vector", pack_vector(vector)
        )
    )
    centroid_lookup = centroids.select(_CATEGORY, vector.alias("centre"))
    own_score = rowwise_cosine_similarity(vector, col("centre")).alias("own_score")
    joined = join_dimension(items, centroid_lookup, _CATEGORY, spread_by="item_id")
    return nearest_categories(
        joined.select(*items.columns, own_score), centroids, 1
    ).select(
        col("query_id").alias("product_id"),
        _CATEGORY,
        "own_score",
        col("item_id").alias("best_category_id"),
        col("score").alias("best_score"),
        (col("score") > col("own_score")).alias("is_misfiled"),
    )


def category_model(spark: SparkSession, folder: str) -> KeyedTable:
    """Open the table of category centroids that `predict_product_category` saves in `folder`."""
    schema = f"{_CATEGORY} bigint, members bigint, vector array<double>"
    return KeyedTable(spark, f"{folder}/centres", schema, [_CATEGORY])


def predict_categories(items: DataFrame, centres: DataFrame) -> DataFrame:
    """Predict each item's category with a confidence score. Returns no rows without centroids."""

    def score_block(item_block: pa.Table, centroids: pa.Table) -> pa.Table:
        centroids = centroids.sort_by(_CATEGORY)
        exp_scores = np.exp(
            (
                round_scores(
                    cosine_similarity_matrix(item_block["vector"], centroids["vector"])
                )
                - 1
            )
            / _TEMPERATURE
        )
        best = centroids.select([_CATEGORY, "members"]).take(exp_scores.argmax(axis=1))
        columns = [
            item_block["item_id"],
            *best.columns,
            exp_scores.max(axis=1),
            exp_scores.sum(axis=1),
        ]
        return pa.table(
            columns, ["product_id", "category", "members", "odds", "all_odds"]
        )

    schema = (
        "product_id long, category long, members long, odds double, all_odds double"
    )
    scored = cross_apply(
        items.select("item_id", "vector"),
        "item_id",
        centres,
        _CATEGORY,
        score_block,
        schema,
    )
    sort_key = struct(-col("odds"), "category")
    # Discount small categories: even a very close centroid may be based on a mislabelled product.
    support_weight = min_by(col("members") / (col("members") + 1), sort_key)
    return scored.groupBy("product_id").agg(
        min_by("category", sort_key).alias("predicted_category_id"),
        (support_weight * F.max("odds") / F.sum("all_odds")).alias("confidence"),
    )


def predict_product_category(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Train a category classifier, evaluate it on held-out products and predict missing labels.

    The nearest-centroid model uses each category's mean direction, which is robust to a few wrong
    labels. It is saved with its test accuracy. Returns a prediction and a confidence score per
    embedded product.
    """
    folder = resolve_output_folder(spark, output, "category-model")
    split = when(isnull(_CATEGORY), "unlabelled").otherwise(split_name("product_id"))
    warehouse = open_warehouse(spark, source)
    items = materialize(load_catalogue(warehouse, _CATEGORY, split.alias("split_name")))
    model = category_model(spark, folder)
    model.replace(
        compute_group_centroids(items.filter(col("split_name") == "train"), _CATEGORY)
    )
    predicted_categories = predict_categories(items, model.read())
    labels = items.select(col("item_id").alias("product_id"), _CATEGORY, "split_name")
    predictions = materialize(labels.join(predicted_categories, "product_id", "left"))
    is_correct = col("predicted_category_id").eqNullSafe(col(_CATEGORY)).cast("int")
    test_set = predictions.filter(col("split_name") == "test")
    metrics = test_set.agg(
        count("*").alias("test_rows"), avg(is_correct).alias("accuracy")
    ).first()
    Journal(spark, f"{folder}/quality").append(metrics.asDict())
    log.info("category model: %s", metrics.asDict())
    return predictions


def cluster_products(
    spark: SparkSession, source: Source, output: str | None = None, clusters: int = 20
) -> DataFrame:
    """Cluster product embeddings with spherical k-means, ignoring category labels.

    Returns each embedded product's `cluster_id` and cosine similarity (`score`) to its centroid.
    """
    items = materialize(load_catalogue(open_warehouse(spark, source)))
    clustering = fit_kmeans(items, [clusters], spherical=True)[clusters]
    Journal(spark, resolve_output_folder(spark, output, "product-themes")).append(
        asdict(clustering)
    )
    return (
        clustering.assign(items)
        .withColumnRenamed("item_id", "product_id")
        .drop("distance")
    )


def reduce_embeddings(
    spark: SparkSession, source: Source, output: str | None = None, size: int = 32
) -> DataFrame:
    """Reduce the embeddings to `size` principal components (PCA) for cheaper comparisons.

    Returns each usable embedding's `coordinates` and `residual`, the reconstruction error norm.
    """
    items = materialize(packed_embeddings(open_warehouse(spark, source)))
    projection = Projection.fit(items, size)
    Journal(spark, resolve_output_folder(spark, output, "projection")).append(
        asdict(projection)
    )
    return projection.apply(items).withColumnRenamed("item_id", "product_id")


def learn_description_embedder(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    dimension: int = 64,
    buckets: int = BUCKETS,
) -> DataFrame:
    """Train an offline description embedder that, unlike feature hashing, captures word similarity.

    Returns a unit vector for each description with at least one token. `load_description_embedder`
    loads the saved embedder for new descriptions and queries. Tokens are hashed into `buckets`,
    which should be several times the vocabulary size.
    """
    text = col("description")
    products = read_table(spark, source, "products").select("product_id", text)
    corpus = repartition_for_parallelism(products.filter(has_token(text)))
    embedder = LearnedEmbedder.fit(corpus, "description", dimension, buckets)
    folder = resolve_output_folder(spark, output, "description-embedder")
    KeyedTable(spark, folder, MODEL_SCHEMA, ["bucket"]).replace(
        embedder.to_frame(spark)
    )
    return embedder.embed(corpus, "description").select(
        "product_id",
        F.size(tokens(text)).alias("token_count"),
        col("embedding").alias("vector_values"),
    )


def load_description_embedder(spark: SparkSession, folder: str) -> LearnedEmbedder:
    """Load the embedder most recently saved in `folder` by `learn_description_embedder`."""
    return LearnedEmbedder.from_frame(
        KeyedTable(spark, folder, MODEL_SCHEMA, ["bucket"]).read()
    )
