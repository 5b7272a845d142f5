"""Embed product descriptions using feature hashing, a model or stored responses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    bitwise_not,
    bool_or,
    col,
    count,
    greatest,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    size,
    struct,
    transform,
    when,
)

from tablevec.functions import vectors
from tablevec.functions.control import first_matching_label
from tablevec.functions.hashing import hashed_weights
from tablevec.functions.metadata import to_metadata_json
from tablevec.functions.numbers import safe_double
from tablevec.functions.text import as_text, has_token
from tablevec.operators.embedding import Model, ModelEmbedder, require_embeddings
from tablevec.operators.joins import salted_lookup_join, repartition_for_parallelism
from tablevec.operators.ranking import last_per_key
from tablevec.plans import features
from tablevec.plans.refresh.jobs import PRODUCTS
from tablevec.sinks.keyed_table import KeyedTable
from tablevec.sinks.vector_table import VectorTable
from tablevec.sources.warehouse import Source, Warehouse, open_warehouse, read_table
from tablevec.storage import materialize, resolve_output_folder


def embed_text_hashed(spark: SparkSession, source: Source) -> DataFrame:
    """Embed every description offline using signed feature hashing, with no paid API calls.

    Returns one row per product and non-zero element. Each product's weights are L2-normalized.
    """
    products = repartition_for_parallelism(
        read_table(spark, source, "products").select("product_id", "description")
    )
    return products.select("product_id", inline(hashed_weights(col("description"))))


def embed_with_caller_model(
    spark: SparkSession,
    source: Source,
    model: Model,
    output: str | None = None,
    batch_size: int = 100,
    strict: bool = False,
) -> DataFrame:
    """Embed all descriptions in batches with `model`; a rejected text affects only its own rows.

    Per-row model errors are stored in `output`. With `strict`, any such error fails the run.
    `weighted_sum`, the sum of index times value, is a checksum of the vector.
    """
    products = read_table(spark, source, "products").select("product_id", "description")
    embedded = ModelEmbedder(model, batch_size).embed(products, "description")
    if strict:
        embedded = require_embeddings(embedded, "product_id")
    error_table = embedding_errors(
        spark, resolve_output_folder(spark, output, "embedding-errors")
    )
    error_table.replace(embedded.filter(isnotnull("embed_error")))
    vector = col("embedding")
    outcome = first_matching_label(
        {
            "null_text": isnull("description"),
            "embed_failed": vector.isNull(),
            "ok": lit(True),
        }
    )
    return embedded.select(
        "product_id",
        outcome.alias("outcome"),
        array_size(vector).alias("dimension"),
        vectors.nonzero_count(vector).alias("nonzero_slots"),
        weighted_sum(vector).alias("weighted_sum"),
    )


def weighted_sum(vector: Column) -> Column:
    """Compute a vector checksum as the sum of each element multiplied by its index."""
    weighted = transform(vector, lambda x, i: x * i)
    return aggregate(weighted, lit(0.0), lambda acc, x: acc + x).try_cast("long")


def embedding_errors(spark: SparkSession, folder: str) -> KeyedTable:
    """Open the table of model errors from the latest `embed_with_caller_model` run."""
    return KeyedTable(
        spark, folder, "product_id bigint, embed_error string", ["product_id"]
    )


def embedding_backlog(spark: SparkSession, source: Source) -> DataFrame:
    """List the distinct descriptions that still need to be sent to the paid embedding service.

    `cause` is 'failed' if the text was sent but has no usable response, 'edited' if one of its
    products has a response for a different text, and 'new' otherwise.
    """
    warehouse = open_warehouse(spark, source)
    responses = warehouse.table("embedding_responses")
    sent_texts = responses.groupBy(col("input_text").alias("description")).agg(
        bool_or(vectors.is_searchable(col("embedding"))).alias("is_covered")
    )
    texts = (
        warehouse.table("products")
        .filter(isnotnull("price") & has_token(col("description")))
        .join(
            responses.select("product_id", lit(True).alias("answered")),
            "product_id",
            "left",
        )
        .groupBy("description")
        .agg(
            F.min("product_id").alias("first_product_id"),
            count("*").alias("product_count"),
            bool_or("answered").alias("answered"),
        )
    )
    cause = first_matching_label(
        {"failed": isnotnull("is_covered"), "edited": col("answered"), "new": lit(True)}
    )
    return (
        texts.join(sent_texts, "description", "left")
        .filter(~col("is_covered").eqNullSafe(True))
        .select(
            "first_product_id",
            "description",
            "product_count",
            length("description").alias("description_length"),
            cause.alias("cause"),
        )
    )


def get_stored_embeddings(warehouse: Warehouse) -> DataFrame:
    """Return the latest usable `embedding` per `description`; ties go to the lowest product ID."""
    responses = warehouse.table("embedding_responses")
    usable_responses = responses.filter(vectors.is_searchable(col("embedding"))).select(
        col("input_text").alias("description"),
        col("product_id").alias("source_product_id"),
        bitwise_not("product_id").alias("lowest_id_last"),
        "received_at",
        "embedding",
    )
    order_cols = ["received_at", "lowest_id_last"]
    return last_per_key(usable_responses, ["description"], order_cols).drop(*order_cols)


def build_product_records(
    embedded_products: DataFrame, **extra_checks: Column
) -> DataFrame:
    """Build validated records from products joined to their stored `embedding`.

    `extra_checks` maps additional rejection reasons to their failure conditions.
    """
    null_checks = {"null_text": isnull("description"), "null_price": isnull("price")}
    is_valid = isnull("reason")
    return (
        features.with_description_length(embedded_products)
        .withColumn("price", col("price").cast("double"))
        .withColumn("reason", first_matching_label(null_checks | extra_checks))
        .select(
            lit(PRODUCTS.namespace).alias("namespace_name"),
            as_text(col("product_id")).alias("record_id"),
            when(is_valid, col("embedding")).alias("vector_values"),
            to_metadata_json(struct(*PRODUCTS.layout.metadata)).alias("metadata_json"),
            when(~is_valid, "pair").alias("stage"),
            "reason",
        )
    )


def product_vectors_from_responses(
    spark: SparkSession, source: Source, index: str | None = None
) -> DataFrame:
    """Build product records from stored responses; products with the same text share an embedding.

    No embedder is called. Returns one row per product with outcome 'written', 'pending' (no usable
    response yet), or the rejection reason 'null_text' or 'null_price'.
    """
    warehouse = open_warehouse(spark, source)
    embeddings = materialize(get_stored_embeddings(warehouse))
    products = features.get_product_features(warehouse)
    joined = salted_lookup_join(
        products, embeddings, ["description"], ["product_id"], "left", is_wide=True
    )
    change = VectorTable(spark, index).load(
        build_product_records(joined, pending=isnull("embedding"))
    )
    vector = col("vector_values")
    written = (
        change.rows()
        .select(
            "record_id", vector[0].alias("slot_0"), vectors.norm(vector).alias("norm")
        )
        .join(joined.withColumn("record_id", as_text(col("product_id"))), "record_id")
        .withColumn("outcome", lit("written"))
        .select(
            "record_id",
            "outcome",
            "source_product_id",
            "slot_0",
            "norm",
            "description_length",
        )
    )
    skipped = change.set_aside().select("record_id", col("reason").alias("outcome"))
    return written.unionByName(skipped, allowMissingColumns=True)


def build_hybrid_vectors(warehouse: Warehouse) -> DataFrame:
    """Prepend price and description length (0 if null) to each product's own embedding.

    `excess` is the number of truncated values if positive, or of padding zeros if negative.
    """
    feature_cols = [safe_double(col(name)) for name in ("price", "description_length")]
    embedding = col("embedding")
    embedding_dim = vectors.DIMENSION - len(feature_cols)
    responses = warehouse.table("embedding_responses").filter(
        vectors.is_non_empty(embedding)
        & vectors.is_finite(vectors.truncate(embedding, embedding_dim))
    )
    vector = vectors.zero_pad(
        vectors.build_hybrid_vector(vectors.pack_features(*feature_cols), embedding)
    )
    return responses.join(
        features.get_product_features(warehouse), "product_id"
    ).select(
        as_text(col("product_id")).alias("record_id"),
        vector.alias("vector_values"),
        (size(embedding) - embedding_dim).alias("excess"),
    )


def product_hybrid_vectors(spark: SparkSession, source: Source) -> DataFrame:
    """Prepend price and description length to each stored embedding so that both affect search.

    Returns one row per product whose truncated embedding is finite, with the vector's leading and
    last elements and the number of values truncated or padded to match the index dimension.
    """
    vector = col("vector_values")
    return build_hybrid_vectors(open_warehouse(spark, source)).select(
        "record_id",
        size(vector).alias("dimension"),
        *[
            vector[slot].alias(f"slot_{slot}")
            for slot in (0, 1, 2, vectors.DIMENSION - 1)
        ],
        greatest("excess", lit(0)).alias("cut_values"),
        greatest(-col("excess"), lit(0)).alias("padded_slots"),
        vectors.norm(F.slice(vector, 3, vectors.DIMENSION)).alias("tail_norm"),
    )
