"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

import string
import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    length,
    lit,
    lower,
    make_valid_utf8,
    max_by,
    octet_length,
    shiftrightunsigned,
    size,
    struct,
    translate,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StructType

from tablevec.llm.texts import iter_batch_slices
from tablevec.operators.joins import broadcast_if_small
from tablevec.session import use_small_batches
from tablevec.storage import materialize

Kernel = Callable[[pa.Array], pa.StructArray]


def temp_column_name() -> str:
    """Return a temporary column name that will not collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def text_or_empty() -> Column:
    """Return `text`, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit("")))


def select_id_and_text(documents: DataFrame) -> DataFrame:
    """Select `doc_id` as a long and `text` as a non-null string."""
    return documents.select(col("doc_id").cast("long"), text_or_empty().alias("text"))


def lower_ascii(text: Column) -> Column:
    """Lower-case A to Z, leaving all other characters unchanged."""
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(octet_length(text) == length(text), lower(text)).otherwise(translated)


def with_computed_columns(
    df: DataFrame,
    value: Column,
    compute: Callable[[Iterator[pa.Array]], Iterator],
    schema: str,
) -> DataFrame:
    """Add the columns of `schema`, which `compute` yields as structs for batches of `value`.

    Only `value` is sent to Python, and only once, however the new columns are used downstream.
    """
    use_small_batches(df.sparkSession)
    fields = StructType.fromDDL(schema)
    arrow_type = pa.struct(to_arrow_schema(fields))

    def compute_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for result in compute(batches):
            yield result.cast(arrow_type)
            pa.default_memory_pool().release_unused()

    struct_col = temp_column_name()
    with_struct = df.withColumn(
        struct_col, arrow_udf(compute_batches, fields).asNondeterministic()(value)
    )
    return with_struct.withColumns(
        {field: col(struct_col)[field] for field in fields.names}
    ).drop(struct_col)


def annotate_documents(
    documents: DataFrame, kernel_factory: Callable[[], Kernel], schema: str
) -> DataFrame:
    """Add the columns of `schema`, computed per text. Each task calls `kernel_factory` once."""

    def compute(batches):
        kernel = kernel_factory()
        for texts in batches:
            yield pa.concat_arrays(
                [kernel(texts[batch_slice]) for batch_slice in iter_batch_slices(texts)]
            )

    return with_computed_columns(documents, text_or_empty(), compute, schema)


def replace_spans(documents: DataFrame, spans: Column, replacement: str) -> DataFrame:
    """Replace the ascending `spans` in `text` with `replacement`, merging overlapping spans.

    Only texts with a span are sent to Python, where each is rewritten in a single pass. Spark's
    `substring` would rescan the text from the start for every span.
    """

    def replace_in_row(row: dict | None) -> str | None:
        if row is None:
            return None
        text, parts, cursor = row["text"], [], 0
        for span in row["spans"]:
            if span["start"] >= cursor:
                parts += text[cursor : span["start"]], replacement
            cursor = max(cursor, span["end"])
        return "".join([*parts, text[cursor:]])

    @arrow_udf("string")
    def replace_udf(rows: pa.Array) -> pa.Array:
        return pa.array((replace_in_row(row.as_py()) for row in rows), pa.string())

    use_small_batches(documents.sparkSession)
    udf_input = struct(text_or_empty().alias("text"), spans.alias("spans"))
    replaced_text = replace_udf(when(size(spans) > 0, udf_input))
    return documents.withColumn("text", coalesce(replaced_text, col("text")))


def flat_map_batches(
    df: DataFrame, kernel: Callable[[pa.RecordBatch], dict], schema: str
) -> DataFrame:
    """Flat-map `kernel` over batch slices of `df`, which must have a `text` column.

    `kernel` returns any number of rows as a dict of columns.
    """
    use_small_batches(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_batches(batches):
        for batch in batches:
            for batch_slice in iter_batch_slices(batch["text"]):
                yield pa.record_batch(kernel(batch[batch_slice])).cast(arrow_schema)
            pa.default_memory_pool().release_unused()

    return df.mapInArrow(map_batches, schema)


def top_row_per_key(df: DataFrame, key: Column, order_by: Column) -> DataFrame:
    """Return the row with the highest `order_by` value per key, with nulls ranked lowest.

    Each task shuffles only one row per key.
    """
    aliases = [f"c{i}" for i in range(len(df.columns))]
    renamed = df.select(key, order_by, "*").toDF("key", "merit", *aliases)
    top_rows = renamed.groupBy("key").agg(
        max_by(struct(*aliases), struct("merit")).alias("row")
    )
    return top_rows.select("row.*").toDF(*df.columns)


def filter_by_ids(
    documents: DataFrame, ids: DataFrame, how: str = "left_semi"
) -> DataFrame:
    """Keep the documents in the materialised `ids`, or exclude them with `left_anti`.

    Column order is preserved. Texts are shuffled only if `ids` is too large to broadcast.
    """
    id_col = temp_column_name()
    lookup = broadcast_if_small(ids.select(col("doc_id").alias(id_col)))
    return documents.join(lookup, col("doc_id") == col(id_col), how)


def join_findings(
    documents: DataFrame, findings: DataFrame, key: Column | None = None
) -> DataFrame:
    """Left-join the array and count columns of the materialised `findings` onto `documents`.

    The first column of `findings` is joined to `key`, which defaults to `doc_id`. Unmatched
    documents get empty arrays and zeros. Texts are shuffled only if `findings` is too large to
    broadcast.
    """
    key_col = temp_column_name()
    struct_col = temp_column_name()
    fields = findings.schema[1:]
    packed = findings.select(findings.columns[0], struct(*fields.names)).toDF(
        key_col, struct_col
    )
    join_condition = (col("doc_id") if key is None else key) == col(key_col)
    columns = {
        field.name: coalesce(
            col(struct_col)[field.name],
            lit([] if isinstance(field.dataType, ArrayType) else 0).cast(
                field.dataType
            ),
        )
        for field in fields
    }
    joined = documents.join(broadcast_if_small(packed), join_condition, "left")
    return joined.withColumns(columns).drop(key_col, struct_col)


def deduplicate_by_id(documents: DataFrame) -> DataFrame:
    """Drop rows with a null id and keep the row with the lexicographically largest text per id."""
    with_ids = documents.where(col("doc_id").isNotNull())
    duplicate_ids = materialize(
        with_ids.groupBy("doc_id").count().where(col("count") > 1)
    )
    if duplicate_ids.isEmpty():
        return with_ids
    deduplicated = top_row_per_key(
        filter_by_ids(with_ids, duplicate_ids), col("doc_id"), col("text")
    )
    return filter_by_ids(with_ids, duplicate_ids, "left_anti").union(deduplicated)


def draw(*columns: Column | str) -> Column:
    """Hash `columns` to a deterministic value in [0, 1), for sampling training rows."""
    return shiftrightunsigned(xxhash64(*columns), 11) / 2.0**53
