"""Version history of index records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, size, struct, when, zeroifnull

from tablevec.functions import vectors
from tablevec.operators.ordered import OrderedGroups
from tablevec.operators.records import RECORD_KEY
from tablevec.plans.index.uploads import filter_accepted_uploads
from tablevec.sinks.vector_table import UPLOAD_ORDER
from tablevec.sources.warehouse import Source, read_table
from tablevec.storage import materialize


def record_drift_history(spark: SparkSession, source: Source) -> DataFrame:
    """List each record's versions with their validity interval and drift from the previous vector.

    An upload starts a new version if its vector or metadata differs from the previous upload. The
    log can be heavily skewed toward one id, so uploads are ordered within range partitions and
    paired by joins on unique keys, never by a window over all uploads of a record.
    """
    uploads = filter_accepted_uploads(read_table(spark, source, "vector_uploads"))
    return _build_versions(
        materialize(_detect_changes(materialize(uploads.dropDuplicates(["upload_id"]))))
    )


def _group_in_upload_order(rows: DataFrame) -> OrderedGroups:
    return OrderedGroups.of(rows, RECORD_KEY, [col(name) for name in UPLOAD_ORDER])


def _detect_changes(uploads: DataFrame) -> DataFrame:
    """Flag uploads that start a version (`starts`) and measure drift from the previous upload."""
    # Pair a record's first upload with itself, since null join keys would all land in one task.
    previous_id = coalesce("previous.upload_id", "upload_id").alias("previous_id")
    upload_pairs = (
        _group_in_upload_order(uploads.select(*RECORD_KEY, *UPLOAD_ORDER))
        .with_earlier("previous", F.max, struct(*UPLOAD_ORDER))
        .rows.select("upload_id", previous_id)
    )
    payloads = uploads.select("upload_id", "vector_values", "metadata_json")
    vector = col("vector_values")
    old_vector = col("old_vector")
    is_first = col("upload_id") == col("previous_id")
    is_same_vector = when(
        size(vector) == size(old_vector), vector == old_vector
    ).otherwise(vectors.zero_pad(vector) == vectors.zero_pad(old_vector))
    has_changed = ~(
        is_same_vector & col("metadata_json").eqNullSafe(col("old_metadata"))
    )
    return (
        upload_pairs.join(
            payloads.toDF("previous_id", "old_vector", "old_metadata"), "previous_id"
        )
        .join(uploads, "upload_id")
        .select(
            *RECORD_KEY,
            *UPLOAD_ORDER,
            (is_first | has_changed).cast("int").alias("starts"),
            when(has_changed, vectors.distance(vector, old_vector)).alias("distance"),
            when(has_changed, vectors.cosine(vector, old_vector)).alias("cosine"),
        )
    )


def _build_versions(steps: DataFrame) -> DataFrame:
    """Group the flagged uploads into numbered versions, each valid until the next one begins."""
    version_no = (zeroifnull("started") + col("starts")).cast("int").alias("version_no")
    upload_struct = struct(*UPLOAD_ORDER, "distance", "cosine")
    versions = materialize(
        _group_in_upload_order(steps)
        .with_earlier("started", F.sum, col("starts"))
        .rows.groupBy(*RECORD_KEY, version_no)
        .agg(F.min(upload_struct).alias("first"), count("*").alias("send_count"))
    )
    end_times = versions.select(*RECORD_KEY, col("version_no") - 1, "first.sent_at")
    version_key = [*RECORD_KEY, "version_no"]
    return versions.join(
        end_times.toDF(*version_key, "valid_to"), version_key, "left"
    ).select(
        *version_key,
        "first.upload_id",
        col("first.sent_at").alias("valid_from"),
        "valid_to",
        "send_count",
        "first.distance",
        "first.cosine",
    )
