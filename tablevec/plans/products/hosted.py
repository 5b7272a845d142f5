"""Fetch embeddings from the hosted language model, caching them so each text is billed once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, isnotnull, lit, when

from tablevec.functions.text import has_token, concat_text
from tablevec.functions.vectors import is_searchable
from tablevec.operators.embedding import ModelEmbedder
from tablevec.plans.features import flatten_segment_hierarchy
from tablevec.plans.products.embeddings import get_stored_embeddings
from tablevec.sinks.keyed_table import KeyedTable
from tablevec.sources.models import HostedModel
from tablevec.sources.warehouse import Source, Warehouse, open_warehouse
from tablevec.storage import resolve_output_folder

_TEXT = "embedded_text"


def open_embedding_cache(spark: SparkSession, folder: str) -> KeyedTable:
    """Open the cache written by `embed_with_hosted_model`; `set_aside` returns rejected texts."""
    return KeyedTable(spark, folder, f"{_TEXT} string, embedding array<float>", [_TEXT])


def embed_with_hosted_model(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    url: str | None = None,
    model_name: str | None = None,
    key_variable: str | None = None,
    batch_size: int = 100,
    connections: int = 8,
) -> DataFrame:
    """Embed every product description and segment name with the hosted model.

    Embeddings in the warehouse or cached in `output` by earlier runs are reused. Only the remaining
    texts are sent to `url`, using the token in the environment variable `key_variable`. Omitting
    `url` performs a dry run that shows which texts would be billed.

    Returns one row per distinct text. `origin` is 'warehouse', 'service', or 'pending' if the text
    has no embedding yet. If the text was rejected in this run, `embed_error` gives the reason.
    """
    if bool(url) != bool(model_name):
        raise ValueError("give both the service's url and the model_name, or neither")
    warehouse = open_warehouse(spark, source)
    cache = open_embedding_cache(
        spark, resolve_output_folder(spark, output, "hosted-embeddings")
    )
    texts = _distinct_texts(warehouse)
    stored = (
        get_stored_embeddings(warehouse)
        .select("description", "embedding")
        .toDF(_TEXT, "stored")
    )
    rejected = cache.set_aside().limit(0)
    if url:
        missing = texts.join(stored, _TEXT, "left_anti").join(
            cache.read(), _TEXT, "left_anti"
        )
        model = HostedModel(url, model_name, key_variable)
        responses = ModelEmbedder(model, batch_size, connections).answers(
            missing, _TEXT
        )
        rejected = cache.apply(
            _validate_responses(responses), mode="append"
        ).set_aside()
    errors = rejected.select(_TEXT, col("detail").alias("embed_error"))
    origin = when(isnotnull("stored"), "warehouse").when(
        isnotnull("embedding"), "service"
    )
    return (
        texts.join(stored, _TEXT, "left")
        .join(cache.read(), _TEXT, "left")
        .join(errors, _TEXT, "left")
        .select(
            _TEXT,
            "row_count",
            origin.otherwise("pending").alias("origin"),
            coalesce("stored", "embedding").alias("embedding"),
            "embed_error",
        )
    )


def _distinct_texts(warehouse: Warehouse) -> DataFrame:
    """Return the distinct texts embedded by the vector jobs, with a row count for each."""
    segment_text = concat_text(col("segment_name"), col("subsegment_name"))
    return (
        warehouse.table("products")
        .select(col("description").alias(_TEXT))
        .union(flatten_segment_hierarchy(warehouse).select(segment_text))
        .filter(has_token(col(_TEXT)))
        .groupBy(_TEXT)
        .agg(count("*").alias("row_count"))
    )


def _validate_responses(responses: DataFrame) -> DataFrame:
    """Flag rejected texts and unusable embeddings for quarantine so the next run retries them."""
    is_invalid = ~is_searchable(col("embedding").cast("array<float>"))
    error = coalesce("embed_error", lit("the answer is no usable vector"))
    return responses.withColumns(
        {
            "stage": when(is_invalid, "embed"),
            "reason": when(is_invalid, "embed_failed"),
            "detail": when(is_invalid, error),
        }
    )
