"""Process the embedding backlog with a paid model, checkpointing results to avoid repeat calls."""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, when, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tablevec.functions.vectors import nonzero_count
from tablevec.operators.embedding import (
    OUTAGE_ERRORS,
    Model,
    ModelEmbedder,
    ModelUnavailable,
)
from tablevec.operators.joins import target_partition_count
from tablevec.plans.products.embeddings import embedding_backlog, weighted_sum
from tablevec.sinks.keyed_table import KeyedTable
from tablevec.sources.warehouse import Source
from tablevec.storage import Journal, materialize, resolve_output_folder

_ANSWER = "description string, embedding array<double>, embed_error string"


def open_backlog_results(spark: SparkSession, folder: str) -> KeyedTable:
    """Open the table of processed texts with their `embedding` or `embed_error`, and `attempt`."""
    return KeyedTable(
        spark, f"{folder}/results", f"{_ANSWER}, attempt int", ["description"]
    )


def fill_embedding_backlog(
    spark: SparkSession,
    source: Source,
    model: Model,
    output: str | None = None,
    batch_size: int = 100,
    texts_per_commit: int = 1_000_000,
) -> DataFrame:
    """Embed the backlog texts, skipping those that already have a result in `output`.

    Embeddings and rejections are committed roughly every `texts_per_commit` texts. An outage is
    never recorded as a rejection: partial results are saved, then the run fails with the model's
    error. Returns one row per backlog text with its `outcome` and the attempt that processed it.
    """
    folder = resolve_output_folder(spark, output, "backlog")
    results = open_backlog_results(spark, folder)
    attempts = Journal(spark, f"{folder}/attempts")
    backlog = materialize(embedding_backlog(spark, source))
    pending = materialize(
        backlog.select("description").join(results.read(), "description", "left_anti")
    )
    pending_count = pending.count()
    attempts.append({"texts": pending_count})
    num_commits = math.ceil(pending_count / texts_per_commit)
    for bucket in range(num_commits):
        texts = pending.where(pmod(xxhash64("description"), lit(num_commits)) == bucket)
        responses = _embed_until_outage(texts, ModelEmbedder(model, batch_size))
        responses = responses.withColumn("attempt", lit(attempts.version()))
        change = results.apply(responses, mode="insert")
        if change.has_aside:
            raise ModelUnavailable(change.set_aside().first().embed_error)
    vector = col("embedding")
    return backlog.join(results.read(), "description").select(
        "first_product_id",
        "product_count",
        when(vector.isNull(), "embed_failed").otherwise("ok").alias("outcome"),
        nonzero_count(vector).alias("nonzero_slots"),
        weighted_sum(vector).alias("weighted_sum"),
        col("attempt").alias("settled_in_attempt"),
    )


def _embed_until_outage(texts: DataFrame, embedder: ModelEmbedder) -> DataFrame:
    """Embed texts. On an outage a task emits an error row and stops; raising would lose results."""
    schema = StructType.fromDDL(f"{_ANSWER}, reason string")
    arrow_schema = to_arrow_schema(schema)

    def embed_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        descriptions = (
            text for batch in batches for text in batch["description"].to_pylist()
        )
        try:
            for chunk in itertools.batched(descriptions, embedder.batch_size):
                vectors, errors = zip(*embedder.ask(list(chunk)))
                yield pa.record_batch(
                    [chunk, vectors, errors, [None] * len(chunk)], arrow_schema
                )
        except OUTAGE_ERRORS as error:
            outage_row = {
                "embed_error": f"{type(error).__name__}: {error}",
                "reason": "outage",
            }
            yield pa.RecordBatch.from_pylist([outage_row], arrow_schema)

    return texts.repartition(target_partition_count(texts.sparkSession)).mapInArrow(
        embed_partition, schema
    )
