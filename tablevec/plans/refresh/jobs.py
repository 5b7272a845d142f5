"""The five vector jobs, each defined by its source rows, record layout and target namespace."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, from_json, lit, struct

from tablevec.functions.numbers import safe_double
from tablevec.functions.text import concat_text
from tablevec.functions.vectors import nonzero_count, padded_size, zero_pad
from tablevec.operators.embedding import Embedder
from tablevec.operators.joins import repartition_for_parallelism
from tablevec.operators.records import RECORD_KEY, RecordLayout, vectorize
from tablevec.plans import features, namespaces
from tablevec.sinks.vector_table import VectorTable
from tablevec.sources.schemas import THRESHOLDS
from tablevec.sources.warehouse import Source, Warehouse, open_warehouse

# Spark SQL types of the non-string metadata fields.
_METADATA_TYPES = {
    **dict.fromkeys(["area_sq_km", "price", *THRESHOLDS], "double"),
    **dict.fromkeys(["region_id", "criteria_id", "product_category_id"], "bigint"),
    "description_length": "int",
}


@dataclass(frozen=True)
class VectorJob:
    """Job definition for one namespace: the warehouse rows to fetch and their record layout.

    Jobs that aggregate transactions also accept precomputed totals as a second argument to `fetch`.
    """

    namespace: str
    fetch: Callable[..., DataFrame]
    layout: RecordLayout

    def check(self, rows: DataFrame, embedder: Embedder | None = None) -> DataFrame:
        """Vectorize and validate fetched rows as this namespace's input to `VectorTable.load`."""
        records = vectorize(rows, self.layout, embedder, pad=False).drop("metadata")
        return records.withColumn("namespace_name", lit(self.namespace))

    def run(
        self,
        spark: SparkSession,
        source: Source,
        index: str | None,
        embedder: Embedder | None = None,
    ) -> VectorTable:
        """Fetch, vectorize and upsert. Idempotent, and safe to rerun after an interruption."""
        rows = self.fetch(open_warehouse(spark, source))
        table = VectorTable(spark, index, self.layout.dimension)
        table.load(self.check(rows, embedder))
        return table

    def read_back(self, table: VectorTable) -> DataFrame:
        """Read the namespace, with its numeric features (`slots`) and `metadata` as structs.

        `dimension` is the padded vector length, and `nonzero_tail` counts the nonzero components
        after the numeric features.
        """
        numeric_columns = self.layout.numbers
        vector = col("vector_values")
        fields = [
            f"{name}: {_METADATA_TYPES.get(name, 'string')}"
            for name in self.layout.metadata
        ]
        return table.read([self.namespace]).select(
            *RECORD_KEY,
            struct(
                *[vector[i].alias(name) for i, name in enumerate(numeric_columns)]
            ).alias("slots"),
            from_json("metadata_json", f"struct<{', '.join(fields)}>").alias(
                "metadata"
            ),
            padded_size(vector, table.dimension).alias("dimension"),
            nonzero_count(
                F.slice(vector, len(numeric_columns) + 1, table.dimension)
            ).alias("nonzero_tail"),
            zero_pad(vector, table.dimension).alias("vector_values"),
        )


def _criteria_rows(warehouse: Warehouse) -> DataFrame:
    """Fetch the segment rules, with null bounds set to 0 for both the metadata and the vector."""
    bounds = {name: safe_double(col(name)) for name in THRESHOLDS}
    return features.flatten_segment_hierarchy(warehouse).withColumns(bounds)


def _product_rows(warehouse: Warehouse) -> DataFrame:
    return repartition_for_parallelism(features.get_product_features(warehouse))


STORE_SEGMENTATION = VectorJob(
    namespaces.SEGMENTATION,
    features.segmentation_rows,
    RecordLayout(
        "store_id",
        numbers=features.SEGMENTATION_FEATURES,
        metadata=("store_name", "department", "municipality", "area_sq_km"),
        unique_ids=True,
    ),
)
SEGMENT_CRITERIA = VectorJob(
    namespaces.CRITERIA,
    _criteria_rows,
    RecordLayout(
        "criteria_id",
        numbers=THRESHOLDS,
        texts=("segment_name", "subsegment_name"),
        metadata=(
            "segment_name",
            "subsegment_name",
            "criteria_id",
            *THRESHOLDS,
            "il_description",
        ),
        order=features.HIERARCHY_ORDER,
    ),
)
STORE_LOGISTICS = VectorJob(
    namespaces.LOGISTICS,
    features.store_rows,
    RecordLayout(
        "store_id",
        numbers=features.LOGISTICS_FEATURES,
        metadata=("store_name", "address", "region_id"),
        unique_ids=True,
    ),
)
PRODUCTS = VectorJob(
    namespaces.PRODUCTS,
    _product_rows,
    RecordLayout(
        "product_id",
        texts=("description",),
        metadata=("product_name", "price", "product_category_id", "description_length"),
        required=("price",),
        unique_ids=True,
    ),
)
SALESREPS = VectorJob(
    namespaces.SALESREPS,
    features.salesrep_rows,
    RecordLayout(
        "salesrep_id",
        numbers=features.SALESREP_FEATURES,
        metadata=("salesrep_name", "region_id"),
        unique_ids=True,
    ),
)

JOBS = (STORE_SEGMENTATION, SEGMENT_CRITERIA, STORE_LOGISTICS, PRODUCTS, SALESREPS)

_NUMERIC_RESULT = (*RECORD_KEY, "slots.*", "dimension", "nonzero_tail", "metadata.*")


def store_segmentation_vectors(
    spark: SparkSession, source: Source, index: str | None = None
) -> DataFrame:
    """Upsert each store's sales and local demographics as a vector, for finding similar stores.

    The features are sales, transactions, mean sale, purchase days, population density and
    population, unscaled and zero-padded. Stores without sales, a region name or population data are
    not fetched, and those with a null feature are rejected. Returns the namespace's stored records.
    """
    table = STORE_SEGMENTATION.run(spark, source, index)
    return STORE_SEGMENTATION.read_back(table).select(*_NUMERIC_RESULT)


def segment_criteria_vectors(
    spark: SparkSession,
    source: Source,
    index: str | None = None,
    embedder: Embedder | None = None,
) -> DataFrame:
    """Upsert each segment rule as its nine bounds followed by an embedding of its names.

    Null bounds become 0, and the embedding is truncated to the remaining dimensions without
    renormalizing. Segments and subsegments without a rule all get the id 'None', and deduplication
    keeps the last one. Returns the namespace's stored records with their full vectors.
    """
    table = SEGMENT_CRITERIA.run(spark, source, index, embedder)
    text = concat_text(
        *[col("metadata")[name] for name in SEGMENT_CRITERIA.layout.texts]
    )
    return SEGMENT_CRITERIA.read_back(table).select(
        *RECORD_KEY,
        "metadata.*",
        text.alias("embedded_text"),
        "dimension",
        "vector_values",
    )


def store_logistics_vectors(
    spark: SparkSession, source: Source, index: str | None = None
) -> DataFrame:
    """Upsert each store's delivery volume as a vector, for comparing stores' logistics needs.

    The features are transactions, mean sale, units and the region id, unscaled and zero-padded.
    Stores with a null feature are rejected. Returns the namespace's stored records.
    """
    table = STORE_LOGISTICS.run(spark, source, index)
    return STORE_LOGISTICS.read_back(table).select(*_NUMERIC_RESULT)


def product_vectors(
    spark: SparkSession,
    source: Source,
    index: str | None = None,
    namespace: str = namespaces.PRODUCTS,
    embedder: Embedder | None = None,
) -> DataFrame:
    """Upsert an embedding of each product's description, for search and recommendations.

    Name, price, category and description length are stored as metadata. Products with a null price
    or no tokens in their description are rejected. Returns the namespace's stored records with
    their full vectors.
    """
    job = replace(PRODUCTS, namespace=namespace)
    table = job.run(spark, source, index, embedder)
    return job.read_back(table).select(
        *RECORD_KEY, "metadata.*", "dimension", "vector_values"
    )


def salesrep_vectors(
    spark: SparkSession,
    source: Source,
    index: str | None = None,
    namespace: str = namespaces.SALESREPS,
    fanout: bool = True,
) -> DataFrame:
    """Upsert each sales rep's performance as a vector, for comparing reps.

    The features are sales, transactions, stores served and mean sale, unscaled and zero-padded.
    With `fanout`, sales and transactions count once per store in the rep's region, for consistency
    with the namespace's existing records; disable it for true totals. Returns the namespace's
    stored records.
    """
    job = VectorJob(
        namespace, partial(features.salesrep_rows, fanout=fanout), SALESREPS.layout
    )
    return job.read_back(job.run(spark, source, index)).select(*_NUMERIC_RESULT)
