"""Streaming jobs over vector uploads and embeddings.

State is persisted in Parquet tables rather than the streaming state store, which would have to
retain every 1536-dimensional vector indefinitely.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, first, isnotnull, lit, struct, when

from tablevec.functions.vectors import is_searchable, norm
from tablevec.operators.search import exact_search, rank_hits
from tablevec.plans.index.uploads import describe_uploads
from tablevec.plans.products import inputs
from tablevec.plans.products.embeddings import build_product_records
from tablevec.plans.refresh.jobs import PRODUCTS
from tablevec.sinks.keyed_table import KeyedTable, Marks
from tablevec.sinks.vector_table import VectorTable
from tablevec.sources.schemas import SCHEMAS
from tablevec.sources.warehouse import Source, open_warehouse
from tablevec.storage import materialize, resolve_output_folder
from tablevec.streaming.runner import Pace, run_stream

_WAITING_SCHEMA = (
    f"product_id bigint, product struct<{SCHEMAS['products']}>, "
    f"response struct<{SCHEMAS['embedding_responses']}>"
)
_LISTS_SCHEMA = "query_id bigint, hit_rank int, k int, item_id bigint, score double, received_at timestamp_ntz"


def stream_upsert_uploads(
    spark: SparkSession, source: Source, index: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Upsert incoming uploads into the vector table.

    Late or duplicate uploads never overwrite newer ones, and malformed uploads are stored as
    rejects. After all input is processed, returns the stored records.
    """
    table = VectorTable(spark, index)
    uploads_df = open_warehouse(spark, source).stream(
        "vector_uploads", pace.files_per_batch
    )
    run_stream(uploads_df, "uploads", table, table.merge, pace)
    return describe_uploads(table)


def get_pending_products_table(table: VectorTable) -> KeyedTable:
    """Return the table that buffers unmatched products and embedding responses."""
    return KeyedTable(
        table.spark, f"{table.path}/waiting", _WAITING_SCHEMA, ["product_id"]
    )


def stream_product_vectors(
    spark: SparkSession, source: Source, index: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Join the product and embedding streams, upserting each product once both sides have arrived.

    The side that arrives first is buffered in a table, with no expiry, and removed once matched.
    A pair whose embedding is invalid or was computed from a different text is stored as a reject.
    """
    warehouse = open_warehouse(spark, source)
    table = VectorTable(spark, index)
    pending_table = get_pending_products_table(table)

    def read_join_side(table_name: str, side: str) -> DataFrame:
        stream_df = warehouse.stream(table_name, pace.files_per_batch)
        return stream_df.select("product_id", struct("*").alias(side))

    def apply_batch(batch_df: DataFrame, marks: Marks) -> None:
        value_columns = ("product", "response", "has_waited")
        merged_df = materialize(
            pending_table.read()
            .join(batch_df.select("product_id"), "product_id", "left_semi")
            .withColumn("has_waited", lit(True))
            .unionByName(batch_df, allowMissingColumns=True)
            .groupBy("product_id")
            .agg(*[first(name, ignorenulls=True).alias(name) for name in value_columns])
        )
        is_matched = isnotnull("product") & isnotnull("response")
        if not table.has_reached(marks):
            validated_records = build_product_records(
                merged_df.filter(is_matched).select(
                    "product.*", "response.input_text", "response.embedding"
                ),
                embed_failed=~is_searchable(col("embedding")),
                outdated_text=~col("input_text").eqNullSafe(col("description")),
            )
            table.load(validated_records, marks, mode="append")
        pending_changes_df = merged_df.filter(~is_matched | col("has_waited")).select(
            "product_id",
            is_matched.alias("is_deleted"),
            *[
                when(~is_matched, col(side)).alias(side)
                for side in ("product", "response")
            ],
        )
        pending_table.apply(pending_changes_df, marks)

    products_df = read_join_side("products", "product")
    responses_df = read_join_side("embedding_responses", "response")
    combined_df = products_df.unionByName(responses_df, allowMissingColumns=True)
    run_stream(combined_df, "products", pending_table, apply_batch, pace)
    vector = col("vector_values")
    return PRODUCTS.read_back(table).select(
        "record_id", "metadata.*", vector[0].alias("slot_0"), norm(vector).alias("norm")
    )


def stream_standing_searches(
    spark: SparkSession, source: Source, output: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Incrementally update the top-k results of every saved search as embeddings arrive.

    Each micro-batch is scored once and merged with the stored top-k results, so earlier embeddings
    are never rescored.
    """
    warehouse = open_warehouse(spark, source)
    queries_df = inputs.requests_to_queries(
        warehouse.table("search_requests"), inputs.requested_top_k()
    )
    folder = resolve_output_folder(spark, output, "standing-searches")
    top_k_table = KeyedTable(spark, folder, _LISTS_SCHEMA, ["query_id", "hit_rank"])

    def apply_batch(batch_df: DataFrame, marks: Marks) -> None:
        hits_df = exact_search(
            queries_df, inputs.usable_embeddings(batch_df, "received_at")
        )
        top_k_table.replace(
            rank_hits(top_k_table.read().unionByName(hits_df)), marks=marks
        )

    responses_df = warehouse.stream("embedding_responses", pace.files_per_batch)
    run_stream(responses_df, "searches", top_k_table, apply_batch, pace)
    return inputs.answers(top_k_table.read().drop("k"))
