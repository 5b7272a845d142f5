"""Generic vectorization job for tables that have no predefined record layout."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from tablevec.operators.embedding import Embedder
from tablevec.operators.records import RecordLayout, vectorize
from tablevec.sources.warehouse import Source, read_table


def vectorize_any_table(
    spark: SparkSession,
    source: Source,
    table: str = "orders",
    id_column: str = "o_custkey",
    numbers: Sequence[str] = ("o_totalprice",),
    texts: Sequence[str] = ("o_orderstatus", "o_orderpriority"),
    metadata: Sequence[str] = ("o_orderkey",),
    order: Sequence[str] = ("o_orderdate", "o_orderkey"),
    dimension: int = 64,
    embedder: Embedder | None = None,
) -> DataFrame:
    """Vectorize a table into one record per id; by default, each customer's latest order.

    The vector holds the numeric columns, with nulls as 0, followed by the embedding of the text
    columns. `superseded` counts the valid rows with the same id that deduplication dropped.
    """
    layout_columns = (id_column, numbers, texts, metadata, order)
    layout = RecordLayout(
        *layout_columns, dimension=dimension, numbers_default_to_zero=True
    )
    checked_records = vectorize(read_table(spark, source, table), layout, embedder)
    return checked_records.filter(col("reason").isNull()).select(
        "record_id",
        "metadata.*",
        col("vector_values")[0].alias("slot_0"),
        "embedded_text",
        size("vector_values").alias("dimension"),
        (col("source_rows") - 1).alias("superseded"),
        "vector_values",
    )
