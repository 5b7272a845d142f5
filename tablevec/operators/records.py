"""Convert rows to vector records and validate them.

Both `vectorize` and `validate_records` return validated rows: `record_id`, `vector_values` and
`metadata_json`, plus a `stage` and `reason` that are null for valid records. Valid and rejected
rows stay in one DataFrame so that they can be written and counted in a single pass.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    lit,
    size,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import DecimalType

from tablevec.functions import vectors
from tablevec.functions.control import first_matching_label
from tablevec.functions.metadata import to_metadata_json
from tablevec.functions.numbers import safe_double
from tablevec.functions.text import as_text, has_token, is_null_or_empty, concat_text
from tablevec.operators.embedding import Embedder, HashingEmbedder
from tablevec.operators.ranking import last_per_key

RECORD_KEY = ("namespace_name", "record_id")


@dataclass(frozen=True)
class RecordLayout:
    """Mapping from source columns to the fields of a vector record.

    The vector is `numbers` followed by the embedding of `texts`, truncated or zero-padded to
    `dimension`. Values are not rescaled.
    """

    id_column: str
    numbers: Sequence[str] = ()
    # A single text column is embedded as is and must not be null. Multiple columns are
    # concatenated, with nulls rendered as text.
    texts: Sequence[str] = ()
    metadata: Sequence[str] = ()
    # Deduplication keeps the last valid row per id when sorted by these columns, nulls last.
    order: Sequence[str] = ()
    # A null in one of these columns rejects the row as `null_<column>`.
    required: Sequence[str] = ()
    dimension: int = vectors.DIMENSION
    # Whether to replace null, NaN or unparseable numbers with 0 instead of rejecting the row.
    numbers_default_to_zero: bool = False
    # Whether to reject rows with a null id instead of rendering the null as text.
    reject_null_ids: bool = False
    # Set when ids are guaranteed to be unique, to skip the deduplication shuffle.
    unique_ids: bool = False

    @property
    def columns(self) -> list[str]:
        """The distinct source columns referenced by this layout."""
        groups = [self.numbers, self.texts, self.metadata, self.order, self.required]
        return list(
            dict.fromkeys(
                [self.id_column, *[name for group in groups for name in group]]
            )
        )

    def validate(self, available_columns: Sequence[str]) -> None:
        """Raise ValueError if this layout is invalid for a table with the given columns."""
        if unknown := [name for name in self.columns if name not in available_columns]:
            raise ValueError(f"unknown columns: {', '.join(unknown)}")
        if not self.numbers and not self.texts:
            raise ValueError("a vector needs a numeric or a text column")
        if self.dimension < max(len(self.numbers), 1):
            raise ValueError(
                f"{len(self.numbers)} numbers do not fit in {self.dimension} slots"
            )


def vectorize(
    df: DataFrame,
    layout: RecordLayout,
    embedder: Embedder | None = None,
    pad: bool = True,
) -> DataFrame:
    """Convert a table to validated records, flagging invalid rows without affecting the others.

    `reason` is the first failed check. Input checks come first: `null_text`,
    `null_<required column>`, `embed_failed`, `non_finite`, `null_id`. Checks on the model response
    follow: `embed_failed` (with the error in `detail`), `bad_dimension`, `non_finite`.

    Each row also has a `metadata` struct, its `embedded_text`, and `source_rows`, the number of
    input rows it represents. If `pad` is False, trailing zeros are omitted, which vector tables
    allow.
    """
    layout.validate(df.columns)
    embedder = embedder or HashingEmbedder(layout.dimension)
    inputs = _validate_inputs(df, layout)
    # If the embedder can fail, embed before deduplicating so that a failed row cannot displace a
    # valid row with the same id. Otherwise deduplicate first to embed fewer rows.
    if layout.texts and embedder.dimension is None:
        records = _deduplicate_by_record_id(
            _add_vectors(inputs, layout, embedder), layout
        )
    else:
        records = _add_vectors(
            _deduplicate_by_record_id(inputs, layout), layout, embedder
        )
    vector = col("vector_values")
    reason = col("reason")
    stage = first_matching_label(
        {
            "input": reason.startswith("null_"),
            "embed": reason.isin("embed_failed", "bad_dimension"),
            "vector": reason.isNotNull(),
        }
    )
    output_vector = vectors.zero_pad(vector, layout.dimension) if pad else vector
    return records.select(
        "record_id",
        when(reason.isNull(), output_vector).alias("vector_values"),
        "metadata",
        to_metadata_json(col("metadata")).alias("metadata_json"),
        "embedded_text",
        "source_rows",
        stage.alias("stage"),
        "reason",
        "detail",
    )


def validate_records(
    records: DataFrame, dimension: int = vectors.DIMENSION
) -> DataFrame:
    """Validate prebuilt records against vector table constraints and strip valid rows' padding."""
    vector = col("vector_values")
    reason = first_matching_label(
        {
            "no_namespace": is_null_or_empty(col("namespace_name")),
            "no_id": is_null_or_empty(col("record_id")),
            "no_vector": ~vectors.is_non_empty(vector),
            "bad_dimension": size(vector) != dimension,
            "non_finite": ~vectors.is_finite(vector),
        }
    )
    is_valid = col("reason").isNull()
    stored_vector = when(is_valid, vectors.strip_padding(vector, dimension)).otherwise(
        vector
    )
    return records.withColumn("reason", reason).withColumns(
        {"stage": when(~is_valid, "validate"), "vector_values": stored_vector}
    )


def deduplicate_keep_last(
    records: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep the last valid row per key by `order_by`, along with the rejected rows.

    `source_rows` is the number of input rows that each output row represents.
    """
    # Group rejected rows by reason and sort key so they survive the same aggregation without
    # displacing valid rows.
    reject_key = when(col("reason").isNotNull(), struct("reason", *order_by))
    keyed = records.withColumn("_apart", reject_key)
    return last_per_key(keyed, [*keys, "_apart"], order_by, "source_rows").drop(
        "_apart"
    )


def _validate_inputs(df: DataFrame, layout: RecordLayout) -> DataFrame:
    """Select the layout's source columns and run the checks that do not need an embedder.

    Inputs are kept as flat columns, which take half the space of arrays and structs in a sort.
    """
    inputs = df.select(
        *[col(name).alias(_input_column_name(layout, name)) for name in layout.columns]
    )
    record_columns = _build_record_columns(inputs, layout)
    features = record_columns["features"]
    text = record_columns["embedded_text"]
    checks = {}
    if len(layout.texts) == 1:
        checks["null_text"] = text.isNull()
    checks.update(
        {
            f"null_{name}": isnull(_input_column_name(layout, name))
            for name in layout.required
        }
    )
    if layout.texts:
        checks["embed_failed"] = ~has_token(text)
    checks["non_finite"] = ~vectors.is_finite(features)
    id_col = col(_input_column_name(layout, layout.id_column))
    if layout.reject_null_ids:
        checks["null_id"] = id_col.isNull()
    return inputs.withColumns(
        {"record_id": as_text(id_col), "reason": first_matching_label(checks)}
    )


def _input_column_name(layout: RecordLayout, name: str) -> str:
    """Return an alias for a source column that cannot collide with a record column."""
    return f"input_{layout.columns.index(name)}"


def _build_record_columns(inputs: DataFrame, layout: RecordLayout) -> dict[str, Column]:
    def input_col(name: str) -> Column:
        return col(_input_column_name(layout, name))

    def to_feature(name: str) -> Column:
        value = input_col(name)
        return (
            safe_double(value)
            if layout.numbers_default_to_zero
            else value.try_cast("double")
        )

    def to_metadata_field(name: str) -> Column:
        is_decimal = isinstance(
            inputs.schema[_input_column_name(layout, name)].dataType, DecimalType
        )
        return (
            input_col(name).cast("double") if is_decimal else input_col(name)
        ).alias(name)

    text = lit(None).cast("string")
    if len(layout.texts) == 1:
        text = input_col(layout.texts[0]).cast("string")
    elif layout.texts:
        text = concat_text(*map(input_col, layout.texts))
    return {
        "features": vectors.pack_features(*map(to_feature, layout.numbers)),
        "embedded_text": text,
        "metadata": struct(*map(to_metadata_field, layout.metadata)),
    }


def _deduplicate_by_record_id(df: DataFrame, layout: RecordLayout) -> DataFrame:
    if layout.unique_ids:
        return df.withColumn("source_rows", lit(1).cast("long"))
    # Break ties with a content hash so that the result does not depend on partitioning.
    features, text, metadata = _build_record_columns(df, layout).values()
    content_hash = xxhash64(features, text, metadata.cast("string"))
    order_by = [*[_input_column_name(layout, name) for name in layout.order], "content"]
    return deduplicate_keep_last(
        df.withColumn("content", content_hash), ["record_id"], order_by
    )


def _add_vectors(df: DataFrame, layout: RecordLayout, embedder: Embedder) -> DataFrame:
    df = df.withColumns(_build_record_columns(df, layout))
    if not layout.texts:
        return df.withColumns(
            {"vector_values": col("features"), "detail": lit(None).cast("string")}
        )
    text_to_embed = when(col("reason").isNull(), col("embedded_text"))
    embedded = embedder.embed(df.withColumn("wanted", text_to_embed), "wanted")
    embedding = col("embedding")
    checks = {}
    if embedder.dimension is None:
        checks = {
            "embed_failed": ~vectors.is_non_empty(embedding),
            "bad_dimension": lit(not layout.numbers)
            & (size(embedding) != layout.dimension),
            "non_finite": ~vectors.is_finite(col("vector_values")),
        }
    elif not layout.numbers and embedder.dimension != layout.dimension:
        raise ValueError(
            f"the embedder gives {embedder.dimension} values, not {layout.dimension}"
        )
    vector = embedding
    if layout.numbers:
        vector = vectors.build_hybrid_vector(
            col("features"), embedding, layout.dimension
        )
    return (
        embedded.withColumns({"vector_values": vector, "detail": col("embed_error")})
        .withColumn("reason", coalesce("reason", first_matching_label(checks)))
        .drop("wanted", "embedding", "embed_error")
    )
