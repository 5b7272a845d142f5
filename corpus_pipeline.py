"""Corpus pipeline: quality-filter, deduplicate, decontaminate and tokenize raw documents.

Each stage takes a session, the output of the previous stage, and the directory of the corpus
tables. Every stage but the last only filters rows, preserving any extra columns. An empty input
produces an empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablevec.llm.decontamination import drop_contaminated
from tablevec.llm.exact_dedup import drop_exact_duplicates
from tablevec.llm.jaccard import drop_near_duplicates
from tablevec.llm.pieces import encode_texts
from tablevec.llm.quality import drop_low_quality, fit_quality_model
from tablevec.llm.queries import CLEAN, read_piece_model, read_ratings, read_table
from tablevec.session import use_small_batches
from tablevec.storage import resolve_output_folder


def keep_clean(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labels, then drop junk, toxic and wordless documents."""
    model = fit_quality_model(read_table(spark, sf_dir), read_ratings(spark, sf_dir))
    return drop_low_quality(docs, model, min_grade=CLEAN)


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the largest id. Null and empty texts are treated as equal."""
    use_small_batches(spark)
    return drop_exact_duplicates(docs)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id per near-duplicate cluster, and all rows with no words or a null id."""
    use_small_batches(spark)
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each row's text with its SentencePiece ids. Null or empty text yields no ids."""
    return encode_texts(docs, read_piece_model()).drop("text")


STAGES = [
    ("quality_classifier", keep_clean),
    ("exact_dedup", keep_one_copy),
    ("jaccard_join", keep_one_near_copy),
    ("decontamination", keep_uncontaminated),
    ("sentencepiece_codec", encode),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages in order, writing each stage's result as Parquet under `output`."""
    output_dir = resolve_output_folder(spark, output, "corpus")
    docs = read_table(spark, sf_dir)
    for stage_number, (name, stage) in enumerate(STAGES, start=1):
        path = f"{output_dir}/{stage_number}-{name}"
        stage(spark, docs, sf_dir).write.parquet(path, compression="zstd")
        docs = spark.read.parquet(path)
    return docs
