"""Cosine similarity self-join using banded random-projection LSH (Charikar, 2002).

Two vectors have the same sign under a random projection with probability 1 - angle / pi. Candidate
pairs match on every bit of at least one band and on most bits of a longer signature. Candidate
generation shuffles only ids and signatures; full vectors are joined back only for scoring.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    bit_count,
    col,
    count,
    explode,
    lit,
    sha2,
    struct,
    when,
)

from tablevec.functions import matrices
from tablevec.operators.joins import salted_lookup_join
from tablevec.storage import materialize

_SIGNATURE_WORDS = 8
_SIGNATURE_BITS = 64 * _SIGNATURE_WORDS
# The band length is chosen so that about this many unrelated items share a bucket, assuming they
# match on two thirds of their bits, as uncentred embeddings do.
_ITEMS_PER_BUCKET = 128
_RANDOM_BIT_AGREEMENT = 2 / 3


def find_similar_pairs(
    items: DataFrame, min_score: float, miss_rate: float = 0.001
) -> DataFrame:
    """Return distinct pairs of items with a cosine similarity of at least `min_score`.

    `items` must have a unique integer `item_id` and a packed `vector`. Each output row has the
    structs `low` and `high`, ordered by id, and the exact `score`. The false negative rate is about
    `miss_rate` at the threshold and lower for more similar pairs. Identical vectors are
    deduplicated before scoring and always returned as pairs.
    """
    hashed = materialize(items.withColumn("copy_key", sha2("vector", 256)))
    points = materialize(
        hashed.groupBy("copy_key").agg(
            F.min("item_id").alias("point"),
            any_value("vector").alias("vector"),
            count("*").alias("copies"),
        )
    )
    candidates = find_candidate_pairs(points, min_score, miss_rate)
    for side in ("one", "other"):
        vector_lookup = points.select("point", "copy_key", "vector")
        candidates = candidates.join(
            vector_lookup.toDF(side, f"{side}_key", f"{side}_vector"), side
        )
    score = matrices.rowwise_cosine_similarity(
        col("one_vector"), col("other_vector")
    ).alias("score")
    duplicate_pairs = points.filter(col("copies") > 1).select(
        "copy_key", "copy_key", lit(1.0)
    )
    scored_pairs = materialize(
        candidates.select("one_key", "other_key", score).union(duplicate_pairs)
    )
    pairs = scored_pairs.filter(col("score") >= min_score)
    for side in ("one", "other"):
        item = struct(*items.drop("vector").columns)
        side_items = hashed.select(
            col("copy_key").alias(f"{side}_key"), item.alias(side)
        )
        pairs = salted_lookup_join(
            side_items, pairs, [f"{side}_key"], [f"{side}.item_id"], "inner"
        )
    is_ordered = col("one.item_id") < col("other.item_id")
    return pairs.filter(is_ordered | (col("one_key") != col("other_key"))).select(
        when(is_ordered, col("one")).otherwise(col("other")).alias("low"),
        when(is_ordered, col("other")).otherwise(col("one")).alias("high"),
        "score",
    )


def find_candidate_pairs(
    points: DataFrame, min_score: float, miss_rate: float
) -> DataFrame:
    """Return LSH candidate pairs (`one`, `other`) of `point` ids. Vectors must be distinct."""
    mismatch_prob = (
        math.acos(min(max(min_score, -0.999), 1) - matrices.SCORE_STEP) / math.pi
    )
    band_bits = math.log(
        1 + points.count() / _ITEMS_PER_BUCKET, 1 / _RANDOM_BIT_AGREEMENT
    )
    # Longer bands do not help if the threshold is low enough for unrelated items to meet it.
    band_bits = (
        max(round(band_bits), 1) if 1 - mismatch_prob > _RANDOM_BIT_AGREEMENT else 1
    )
    num_bands = math.ceil(
        math.log(miss_rate) / math.log1p(-((1 - mismatch_prob) ** band_bits))
    )
    expected_hamming = _SIGNATURE_BITS * mismatch_prob
    max_hamming = expected_hamming + 4 * math.sqrt(
        expected_hamming * (1 - mismatch_prob)
    )

    def compute_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        hyperplanes = None
        for batch in batches:
            unit_vectors = matrices.directions(batch["vector"]).astype(np.float32)
            if hyperplanes is None:
                shape = unit_vectors.shape[1], _SIGNATURE_BITS + num_bands * band_bits
                hyperplanes = np.random.default_rng(0).standard_normal(
                    shape, np.float32
                )
            signature, band_signs = np.hsplit(
                unit_vectors @ hyperplanes > 0, [_SIGNATURE_BITS]
            )
            buckets = band_signs.reshape(-1, num_bands, band_bits) @ (
                1 << np.arange(band_bits)
            )
            columns = [
                batch["point"],
                matrices.to_list_array(buckets * num_bands + np.arange(num_bands)),
            ]
            columns += list(np.packbits(signature, axis=1).view(np.int64).T)
            yield pa.record_batch(columns, ["point", "buckets", *word_columns])

    word_columns = [f"word_{i}" for i in range(_SIGNATURE_WORDS)]
    schema = "point long, buckets array<long>, " + ", ".join(
        f"{word} long" for word in word_columns
    )
    signatures = materialize(
        points.select("point", "vector").mapInArrow(compute_signatures, schema)
    )
    left = signatures.select("point", explode("buckets").alias("bucket"), *word_columns)
    right = left.toDF("other", "bucket", *(f"other_{word}" for word in word_columns))
    hamming = sum(
        bit_count(col(word).bitwiseXOR(col(f"other_{word}"))) for word in word_columns
    )
    collisions = left.join(right.hint("merge"), "bucket")
    candidates = collisions.filter(
        (col("point") < col("other")) & (hamming <= max_hamming)
    )
    # Both join inputs are plain shuffles, so AQE can split a skewed bucket.
    return candidates.select(col("point").alias("one"), "other").distinct()
