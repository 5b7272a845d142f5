"""Entry points that run each corpus operator with production settings on a folder of tables.

The `source` folder contains `documents.parquet` and, for the jobs that need them, `labels.parquet`
(`doc_id`, `quality`, `toxic`) and `benchmark.parquet` (`item_id`, `text`).
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    transform,
    when,
)

from tablevec.llm.decontamination import find_contamination
from tablevec.llm.exact_dedup import find_exact_duplicates
from tablevec.llm.frames import text_or_empty
from tablevec.llm.jaccard import find_near_duplicate_groups
from tablevec.llm.language import fit_language_model, identify_languages
from tablevec.llm.licenses import find_licenses
from tablevec.llm.pieces import encode_texts
from tablevec.llm.quality import fit_quality_model, grade_documents
from tablevec.llm.repeats import remove_repeated_passages
from tablevec.llm.secret_scan import BASE_RULES, find_secrets
from tablevec.llm.sharding import record_size, write_shards
from tablevec.operators.ordered import OrderedGroups
from tablevec.session import use_small_batches
from tablevec.storage import resolve_output_folder

JUNK, TOXIC, CLEAN = 0, 1, 2
PIECE_MODEL = "piece_bpe_32k.model"


def read_table(spark: SparkSession, source: str, name: str = "documents") -> DataFrame:
    """Read a Parquet table from the corpus folder."""
    use_small_batches(spark)
    return spark.read.parquet(f"{source}/{name}.parquet")


def read_ratings(spark: SparkSession, source: str) -> DataFrame:
    """Read the labels as ordinal grades: junk < well-formed but toxic < clean; otherwise null."""
    grade = (
        when(col("quality") == 0, JUNK)
        .when((col("quality") == 1) & (col("toxic") == 1), TOXIC)
        .when((col("quality") == 1) & (col("toxic") == 0), CLEAN)
    )
    return read_table(spark, source, "labels").select("doc_id", grade.alias("grade"))


def read_piece_model(path: str | None = None) -> bytes:
    """Read a SentencePiece model file on the driver, by default from `TOKENIZER_DIR`."""
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError("give the path of a SentencePiece model, or set TOKENIZER_DIR")
    return Path(path or Path(os.environ["TOKENIZER_DIR"], PIECE_MODEL)).read_bytes()


def jaccard_join(spark: SparkSession, source: str) -> DataFrame:
    """Find connected components of near-duplicates (Jaccard >= 0.8 on five-word shingles)."""
    return find_near_duplicate_groups(read_table(spark, source))


def suffix_dedup(spark: SparkSession, source: str) -> DataFrame:
    """Deduplicate passages of 50 or more words, keeping only the first occurrence of each."""
    return remove_repeated_passages(read_table(spark, source)).select(
        "doc_id",
        "has_repeat",
        "repeated_words",
        "removed_words",
        "repeats",
        "removed",
        "text",
    )


def exact_dedup(spark: SparkSession, source: str) -> DataFrame:
    """Return the size of each document's exact-duplicate group and which copy is kept."""
    return find_exact_duplicates(read_table(spark, source))


def decontamination(spark: SparkSession, source: str) -> DataFrame:
    """Return the benchmark items found in each document, with their offsets."""
    contamination_df = find_contamination(
        read_table(spark, source), read_table(spark, source, "benchmark")
    )
    return contamination_df.select(
        "doc_id", "contaminated", size("leaks").alias("n_items"), "leaks"
    )


def language_id(spark: SparkSession, source: str) -> DataFrame:
    """Train a language classifier on an 80% split and predict the language of every document."""
    is_held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    documents = read_table(spark, source).withColumn("held_out", is_held_out)
    model = fit_language_model(documents.filter(~col("held_out")))
    return identify_languages(documents, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def license_scan(spark: SparkSession, source: str) -> DataFrame:
    """Return the license notices found in each document, with their offsets."""
    return find_licenses(read_table(spark, source))


def quality_classifier(spark: SparkSession, source: str) -> DataFrame:
    """Train on the labeled documents, score all documents and flag likely clean ones as `kept`."""
    documents = read_table(spark, source)
    model = fit_quality_model(documents, read_ratings(spark, source))
    graded_df = grade_documents(documents, model, min_grade=CLEAN)
    return graded_df.select("doc_id", "expected_grade", "tail_probability", "kept")


def secret_scan(spark: SparkSession, source: str) -> DataFrame:
    """List each document's secrets, with counts and a digest of the base-rule matches.

    Each span covers a rule's full match, so an assignment's span starts at the key name.
    """

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("matches", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        spans = transform(
            secrets, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(spans, ",")

    base_kinds = [rule.kind for rule in BASE_RULES]
    return find_secrets(read_table(spark, source)).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("matches")).alias("spans"),
    )


def sharding(
    spark: SparkSession, source: str, shards: int = 16, output: str | None = None
) -> DataFrame:
    """Write the documents to shards of roughly equal byte size and return a manifest.

    `slot` is a document's zero-based position within its shard, in file order.
    """
    documents = read_table(spark, source)
    sharded_df = write_shards(
        documents, resolve_output_folder(spark, output, "shards"), shards
    )
    manifest_df = sharded_df.select(
        "doc_id",
        record_size().alias("size"),
        crc32(text_or_empty()).alias("text_crc32"),
        "shard",
        "virtual_slot",
    )
    shard_groups = OrderedGroups.of(
        manifest_df, ["shard"], [col("virtual_slot"), col("doc_id")]
    )
    return shard_groups.with_position("position").rows.select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        (col("position") - 1).alias("slot"),
        lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
    )


def sentencepiece_codec(
    spark: SparkSession, source: str, model: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece token IDs and report parity and round-trip checks."""
    encoded_df = encode_texts(read_table(spark, source), read_piece_model(model))
    return encoded_df.select("doc_id", "token_ids", "n_tokens", "parity", "round_trip")
