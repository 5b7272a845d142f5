"""Encode fetched rows as records: type conversion, vector assembly, embedding and validation."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit, size

from tablevec.functions import vectors
from tablevec.functions.numbers import safe_double
from tablevec.functions.text import as_text, concat_text
from tablevec.operators.embedding import (
    Embedder,
    EmbeddingError,
    HashingEmbedder,
    require_embeddings,
)
from tablevec.operators.records import RecordLayout, vectorize
from tablevec.plans import features
from tablevec.plans.products.embeddings import build_hybrid_vectors
from tablevec.plans.refresh.jobs import PRODUCTS, SALESREPS, STORE_LOGISTICS, VectorJob
from tablevec.sources.warehouse import Source, open_warehouse, read_table


def defaulted_sale_figures(spark: SparkSession, source: Source) -> DataFrame:
    """Cast each transaction's value and quantity to double, defaulting nulls to 0."""
    numeric_cols = [
        safe_double(col(name)).alias(name) for name in ("total_value", "quantity")
    ]
    return read_table(spark, source, "store_transactions").select(
        "transaction_id", *numeric_cols
    )


def required_prices(spark: SparkSession, source: Source) -> DataFrame:
    """Cast each price to double with no default, marking rows with a null price as rejected."""
    layout = RecordLayout(
        "product_id", numbers=["price"], required=["price"], unique_ids=True
    )
    records = vectorize(read_table(spark, source, "products"), layout, pad=False)
    return records.select("record_id", col("vector_values")[0].alias("price"), "reason")


def store_record_ids(spark: SparkSession, source: Source) -> DataFrame:
    """Format each distinct store id in the transactions as a record id; null becomes 'None'."""
    store_ids = (
        read_table(spark, source, "store_transactions").select("store_id").distinct()
    )
    return store_ids.withColumn("record_id", as_text(col("store_id")))


def description_lengths(spark: SparkSession, source: Source) -> DataFrame:
    """Return the untrimmed length of each description in code points."""
    products = features.get_product_features(open_warehouse(spark, source))
    return products.select("product_id", "description_length")


def product_texts(spark: SparkSession, source: Source) -> DataFrame:
    """Concatenate each product's name and description as embedder input; null becomes 'None'."""
    text = concat_text(col("product_name"), col("description")).alias("embedded_text")
    return read_table(spark, source, "products").select("product_id", text)


def logistics_slots(spark: SparkSession, source: Source) -> DataFrame:
    """Assemble each store's logistics features into a vector; missing values become NaN."""
    vector = vectors.pack_features(*map(col, features.LOGISTICS_FEATURES)).alias(
        "vector_values"
    )
    return features.store_rows(open_warehouse(spark, source)).select("store_id", vector)


def padded_logistics_slots(
    spark: SparkSession, source: Source, dimension: int = vectors.DIMENSION
) -> DataFrame:
    """Zero-pad each store's logistics vector to the index dimension."""
    padded = vectors.zero_pad(col("vector_values"), dimension)
    return logistics_slots(spark, source).withColumn("vector_values", padded)


def answered_responses(spark: SparkSession, source: Source) -> DataFrame:
    """Return the embedding dimension of each response with a non-null, non-empty embedding."""
    return _select_nonempty_responses(
        spark, source, size("embedding").alias("dimension")
    )


def truncated_embeddings(
    spark: SparkSession, source: Source, slots: int = 1527
) -> DataFrame:
    """Truncate each stored embedding to fit in a hybrid vector, without renormalizing."""
    truncated = vectors.truncate(col("embedding"), slots).cast("array<double>")
    return _select_nonempty_responses(spark, source, truncated.alias("vector_values"))


def whole_hybrid_vectors(spark: SparkSession, source: Source) -> DataFrame:
    """Return each product's full hybrid vector: price, description length and stored embedding."""
    return build_hybrid_vectors(open_warehouse(spark, source)).select(
        "record_id", "vector_values"
    )


def embedded_descriptions(
    spark: SparkSession, source: Source, embedder: Embedder | None = None
) -> DataFrame:
    """Embed every description; failed rows get a null embedding and an `embed_error`."""
    products = PRODUCTS.fetch(open_warehouse(spark, source))
    embedded = (embedder or HashingEmbedder()).embed(products, "description")
    return embedded.select("product_id", "embedding", "embed_error")


def strictly_embedded_descriptions(
    spark: SparkSession,
    source: Source,
    embedder: Embedder | None = None,
    report: bool = True,
) -> DataFrame:
    """Embed every description in strict mode, where any failed row fails the run.

    If `report` is true, the error is logged and all rows are returned with `embed_error` and
    `run_failed` columns. Otherwise the `EmbeddingError`, which identifies a failed row, is raised.
    """
    embedded = embedded_descriptions(spark, source, embedder)
    run_failed = False
    try:
        require_embeddings(embedded, "product_id")
    except EmbeddingError as error:
        if not report:
            raise
        logging.getLogger(__name__).error("%s", error)
        run_failed = True
    return embedded.withColumn("run_failed", lit(run_failed))


def product_metadata(spark: SparkSession, source: Source) -> DataFrame:
    """Return each product's metadata with the field names and types used in its record."""
    return _fetch_and_vectorize(spark, source, PRODUCTS).select(
        "record_id", "metadata.*"
    )


def product_verdicts(spark: SparkSession, source: Source) -> DataFrame:
    """Return each product's rejection stage and reason; both are null for valid products."""
    return _fetch_and_vectorize(spark, source, PRODUCTS).select(
        "record_id", "stage", "reason"
    )


def salesrep_records(spark: SparkSession, source: Source) -> DataFrame:
    """Build the sales rep records as sent to a vector store: id, full vector and metadata."""
    return _select_valid_records(_fetch_and_vectorize(spark, source, SALESREPS))


def logistics_records(spark: SparkSession, source: Source) -> DataFrame:
    """Build the logistics records for all stores without writing them."""
    return _select_valid_records(_fetch_and_vectorize(spark, source, STORE_LOGISTICS))


def latest_sale_records(spark: SparkSession, source: Source) -> DataFrame:
    """Build one record per store id from its most recently loaded transaction."""
    layout = RecordLayout(
        "store_id",
        numbers=["total_value", "quantity"],
        metadata=["transaction_id", "loaded_at"],
        order=["loaded_at", "transaction_id", "total_value", "quantity"],
        dimension=2,
    )
    return _select_valid_records(
        vectorize(read_table(spark, source, "store_transactions"), layout)
    )


def _select_nonempty_responses(
    spark: SparkSession, source: Source, column: Column
) -> DataFrame:
    responses = read_table(spark, source, "embedding_responses")
    return responses.filter(vectors.is_non_empty(col("embedding"))).select(
        "product_id", column
    )


def _fetch_and_vectorize(
    spark: SparkSession, source: Source, job: VectorJob
) -> DataFrame:
    return vectorize(job.fetch(open_warehouse(spark, source)), job.layout)


def _select_valid_records(records: DataFrame) -> DataFrame:
    return records.filter(isnull("reason")).select(
        "record_id", "vector_values", "metadata.*"
    )
