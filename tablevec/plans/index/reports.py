"""Reports on the index contents, computed from the upload log or the vector table at `index`."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    avg,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    map_entries,
    max_by,
    octet_length,
    posexplode,
    sequence,
    sqrt,
    struct,
    transform,
    try_divide,
    var_pop,
    when,
    zeroifnull,
)

from tablevec.functions import metadata, vectors
from tablevec.functions.control import first_matching_label
from tablevec.operators.joins import salted_lookup_join
from tablevec.operators.ranking import last_per_key
from tablevec.operators.records import RECORD_KEY
from tablevec.plans import namespaces
from tablevec.plans.features import SEGMENTATION_FEATURES
from tablevec.plans.index.uploads import filter_accepted_uploads, load_current_records
from tablevec.sinks.vector_table import UPLOAD_ORDER
from tablevec.sources.schemas import THRESHOLDS
from tablevec.sources.warehouse import Source, open_warehouse, read_table
from tablevec.storage import materialize

_NUMERIC_KEYS = ("price", "area_sq_km", "region_id", *THRESHOLDS)


def index_namespace_stats(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize each namespace in the upload log, to size the index and detect anomalous loads.

    Returns one row per namespace: live records, superseded uploads, vector norms, non-zero slots,
    maximum metadata size and latest upload time.
    """
    vector = col("vector_values")
    # Compute vector metrics before the shuffle, so that only a few scalars per upload are shuffled.
    upload_metrics = filter_accepted_uploads(
        read_table(spark, source, "vector_uploads")
    ).select(
        *RECORD_KEY,
        *UPLOAD_ORDER,
        vectors.norm(vector).alias("norm"),
        vectors.nonzero_count(vector).alias("nonzero_slots"),
        zeroifnull(octet_length("metadata_json")).cast("long").alias("metadata_bytes"),
    )
    live_df = last_per_key(
        upload_metrics.distinct(), RECORD_KEY, UPLOAD_ORDER, count_as="uploads"
    )
    return live_df.groupBy("namespace_name").agg(
        count("*").alias("record_count"),
        F.sum(col("uploads") - 1).alias("superseded"),
        count_if(col("nonzero_slots") == 0).alias("zero_vectors"),
        F.min("norm").alias("min_norm"),
        avg("norm").alias("mean_norm"),
        F.max("norm").alias("max_norm"),
        avg("nonzero_slots").alias("mean_nonzero_slots"),
        F.max("metadata_bytes").alias("max_metadata_bytes"),
        F.max("sent_at").alias("last_sent_at"),
    )


def slot_statistics(
    spark: SparkSession, source: Source, index: str | None = None
) -> DataFrame:
    """Profile each slot per namespace to show which are unused or dominate cosine similarity.

    `energy_share` is the slot's mean share of a vector's squared norm. Only non-zero values are
    aggregated; zeros, which make up most of the index, are accounted for analytically.
    """
    vector = col("vector_values")
    value = col("value")
    # Sentinel slot -1 is always 1, so its aggregates count a namespace's records in the same pass.
    entries = posexplode(concat(array(lit(1.0)), vector)).alias("at", "value")
    nonzero_stats = materialize(
        load_current_records(open_warehouse(spark, source), index)
        .withColumn("energy", vectors.squared_norm(vector))
        .select("namespace_name", "energy", entries)
        .filter(value != 0)
        .groupBy("namespace_name", (col("at") - 1).alias("slot"))
        .agg(
            count("*").alias("nonzero_count"),
            count_if(col("energy") > 0).alias("with_energy"),
            F.min(value).alias("low"),
            F.max(value).alias("high"),
            avg(value).alias("mean"),
            when(F.min(value) < F.max(value), var_pop(value)).alias("variance"),
            F.sum(try_divide(value * value, "energy")).alias("shares"),
        )
    )
    all_slots = nonzero_stats.filter(col("slot") == -1).select(
        "namespace_name",
        col("nonzero_count").alias("records"),
        col("with_energy").alias("directed"),
        explode(sequence(lit(0), lit(vectors.DIMENSION - 1))).alias("slot"),
    )
    density = col("nonzero_count") / col("records")
    mean = col("mean")
    implicit_zero = when(col("nonzero_count") < col("records"), 0.0)
    return (
        all_slots.join(nonzero_stats, ["namespace_name", "slot"], "left")
        .fillna(0)
        .select(
            "namespace_name",
            "slot",
            "nonzero_count",
            least("low", implicit_zero).alias("min_value"),
            greatest("high", implicit_zero).alias("max_value"),
            (density * mean).alias("mean_value"),
            sqrt(density * (col("variance") + (1 - density) * mean * mean)).alias(
                "deviation"
            ),
            try_divide("shares", "directed").alias("energy_share"),
        )
    )


def join_store_namespaces(spark: SparkSession, source: Source) -> DataFrame:
    """Combine each store's segmentation and logistics records and report mismatches.

    Returns one row per id that is live in either namespace. `presence` indicates which namespaces
    contain it, and `transaction_gap` and `same_name` compare the two records.
    """
    namespace = col("namespace_name")
    slots = vectors.truncate(col("vector_values"), len(SEGMENTATION_FEATURES)).alias(
        "slots"
    )

    def get_latest_record(namespace_name: str) -> Column:
        order_key = when(namespace == namespace_name, struct(*UPLOAD_ORDER))
        return max_by(struct(slots, "metadata_json"), order_key)

    def get_store_name(record: Column) -> Column:
        return metadata.string_value(
            metadata.parse_json_object(record["metadata_json"])["store_name"]
        )

    sales = col("sales")
    logistics = col("logistics")
    unmatched_label = first_matching_label(
        {"logistics_only": sales.isNull(), "segmentation_only": logistics.isNull()}
    )
    # A single aggregation finds the latest record in both namespaces, which avoids a join.
    return (
        filter_accepted_uploads(read_table(spark, source, "vector_uploads"))
        .filter(namespace.isin(namespaces.SEGMENTATION, namespaces.LOGISTICS))
        .groupBy("record_id")
        .agg(
            get_latest_record(namespaces.SEGMENTATION).alias("sales"),
            get_latest_record(namespaces.LOGISTICS).alias("logistics"),
        )
        .select(
            "record_id",
            coalesce(unmatched_label, lit("both")).alias("presence"),
            *[
                sales["slots"][i].alias(name)
                for i, name in enumerate(SEGMENTATION_FEATURES)
            ],
            logistics["slots"][2].alias("total_quantity"),
            logistics["slots"][3].alias("region_slot"),
            (sales["slots"][1] - logistics["slots"][0]).alias("transaction_gap"),
            (get_store_name(sales) == get_store_name(logistics)).alias("same_name"),
        )
    )


def metadata_key_profile(
    spark: SparkSession, source: Source, index: str | None = None
) -> DataFrame:
    """List metadata keys and value types per namespace, as schema drift makes filters miss records.

    `share` is the fraction of the namespace's live records, counting only those whose metadata is
    a JSON object.
    """
    entries = map_entries(metadata.parse_json_object(col("metadata_json")))
    key_types = transform(
        entries, lambda e: array(e["key"], metadata.value_type(e["value"]))
    )
    # Append a null sentinel entry to each object, to count the objects in the same pass.
    counts = materialize(
        load_current_records(open_warehouse(spark, source), index)
        .select("namespace_name", explode(array_append(key_types, None)).alias("entry"))
        .groupBy("namespace_name", "entry")
        .agg(count("*").alias("record_count"))
    )
    object_counts = (
        counts.filter(isnull("entry")).drop("entry").toDF("namespace_name", "objects")
    )
    key_counts = counts.filter(isnotnull("entry"))
    return salted_lookup_join(
        key_counts, object_counts, ["namespace_name"], ["entry"], "inner"
    ).select(
        "namespace_name",
        col("entry")[0].alias("key_name"),
        col("entry")[1].alias("value_type"),
        "record_count",
        (col("record_count") / col("objects")).alias("share"),
    )


def coerce_metadata_numbers(spark: SparkSession, source: Source) -> DataFrame:
    """Coerce each upload's loosely typed numeric metadata to doubles, so that filters can use it.

    Returns one row per upload and numeric key. A value that is not a number, boolean or numeric
    string becomes 0 and is flagged as `defaulted`.
    """
    entries = explode(metadata.parse_json_object(col("metadata_json"))).alias(
        "field_name", "value"
    )
    return (
        read_table(spark, source, "vector_uploads")
        .select("upload_id", "metadata_json")
        .distinct()
        .select("upload_id", entries)
        .filter(col("field_name").isin(*_NUMERIC_KEYS))
        .withColumn("number", metadata.coerce_json_number(col("value")))
        .select(
            "upload_id",
            "field_name",
            zeroifnull("number").alias("number_value"),
            isnull("number").alias("defaulted"),
        )
    )
