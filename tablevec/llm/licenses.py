"""Detect license notices with MinHash LSH over sliding windows, using only Spark built-ins.

Words are lowercased runs of letters and digits. Shingles are word bigrams, because the shortest
notices have only three words. Document windows overlap by half, and template windows start at every
shingle. If a document contains a whole template, or five consecutive words of one, at least one
pair of windows therefore has a Jaccard similarity of 0.5 or more. The number of bands is derived
from that bound and the miss rate.

A bucket collision gives the template's estimated start position. Containment, the fraction of the
template's shingles found around that position, is then computed exactly. Only these short candidate
passages are shuffled, never the full texts.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_intersect,
    array_max,
    array_min,
    array_position,
    broadcast,
    col,
    collect_list,
    concat_ws,
    exists,
    explode,
    get,
    greatest,
    inline,
    least,
    lit,
    lower,
    max_by,
    posexplode,
    regexp_extract_all,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from tablevec.llm.frames import text_or_empty
from tablevec.llm.license_templates import TEMPLATES

# Limit the total template size because the templates and their LSH bands are broadcast.
MAX_TEMPLATE_CHARACTERS = 200_000

_WINDOW_SIZE = 4
_STRIDE = 2
_ROWS_PER_BAND = 2
_MIN_JACCARD = 0.5


def find_licenses(
    documents: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    threshold: float = 0.8,
    miss_rate: float = 1e-4,
) -> DataFrame:
    """Return one row per `doc_id`, with the sorted names in `licenses` and the supporting `matches`.

    `templates` are (name, text) pairs whose text has at least three words. Each match has `license`,
    `containment`, and the start (`first_word`) and length (`words`) of the template's earliest best
    span. A match needs a containment of at least `threshold`, and is dropped if it overlaps a
    higher-scoring match, e.g. when two notices differ only in version. Tied matches are all kept.
    Null or empty texts have no matches. Rows with the same id, including null, are grouped together.
    """
    if (
        not templates
        or sum(len(text) for _, text in templates) > MAX_TEMPLATE_CHARACTERS
    ):
        raise ValueError(
            f"templates must hold 1 to {MAX_TEMPLATE_CHARACTERS} characters in all"
        )
    if any(
        len("".join(c if c.isalnum() else " " for c in t).split()) < 3
        for _, t in templates
    ):
        raise ValueError("a template needs at least three words")
    template_rows = posexplode(
        array(*(array(lit(name), lit(text)) for name, text in templates))
    )
    templates_df = documents.sparkSession.range(0, 1, 1, 1).select(
        template_rows.alias("template", "entry")
    )
    entry = col("entry")
    templates_df = templates_df.select(
        "template", entry[0].alias("license"), _words(entry[1]).alias("words")
    )
    words_df = documents.select("doc_id", _words(text_or_empty()).alias("words"))
    matches_df = _verified(
        _find_candidate_passages(
            words_df, templates_df, required_band_count(miss_rate)
        ),
        templates_df,
        threshold,
    )
    all_docs_df = documents.select("doc_id").unionByName(
        matches_df, allowMissingColumns=True
    )
    grouped_df = all_docs_df.groupBy("doc_id").agg(
        sort_array(collect_list("match")).alias("matches")
    )
    best_matches_df = grouped_df.withColumn(
        "matches", _keep_best_matches(col("matches"))
    )
    license_names = sort_array(array_distinct(col("matches.license")))
    return best_matches_df.select("doc_id", license_names.alias("licenses"), "matches")


def required_band_count(miss_rate: float) -> int:
    """Return the fewest LSH bands with a false negative rate <= `miss_rate` at Jaccard 0.5."""
    if not 0 < miss_rate < 1:
        raise ValueError("miss_rate must be between 0 and 1")
    return math.ceil(math.log(miss_rate) / math.log(1 - _MIN_JACCARD**_ROWS_PER_BAND))


def _words(text: Column) -> Column:
    return regexp_extract_all(lower(text), lit(r"[\p{L}\p{N}]+"), 0)


def _build_shingles(words: Column, combine_fn) -> Column:
    num_shingles = greatest(size(words) - 1, lit(0))
    return zip_with(
        F.slice(words, 1, num_shingles), F.slice(words, 2, num_shingles), combine_fn
    )


def _explode_lsh_bands(
    df: DataFrame, stride: int, num_bands: int
) -> tuple[DataFrame, list[Column]]:
    """Return one row per window and band, with `start` and `bucket`, plus the shingle hash columns.

    Windows and bands are exploded with generators and hashed as plain columns, so whole-stage
    codegen runs everything in a single loop without copying rows. The single-row generator makes
    Spark look up a window's shingles once instead of once per band.
    """
    hashed_df = df.withColumn(
        "hashes", _build_shingles(col("words"), lambda a, b: xxhash64(a, b))
    )
    last_index = size("hashes") - 1
    starts = sequence(
        lit(0), greatest(last_index - _WINDOW_SIZE + stride, lit(0)), lit(stride)
    )
    seeds = np.random.default_rng(0).integers(2**62, size=num_bands)
    shingle_names = [f"shingle_{i}" for i in range(_WINDOW_SIZE)]
    shingles = [
        zeroifnull(get("hashes", least(col("start") + i, last_index))).alias(name)
        for i, name in enumerate(shingle_names)
    ]
    exploded_df = (
        hashed_df.withColumn("start", explode(when(last_index >= 0, starts)))
        .select("*", inline(array(struct(*shingles))))
        .withColumn("seed", explode(lit(seeds)))
    )
    shingle_cols = [col(name) for name in shingle_names]
    minhashes = [
        least(*(xxhash64(shingle.bitwiseXOR(seed)) for shingle in shingle_cols))
        for seed in (col("seed").bitwiseXOR(row) for row in range(_ROWS_PER_BAND))
    ]
    return (
        exploded_df.withColumn(
            "bucket", reduce(lambda a, b: a.bitwiseXOR(b), minhashes)
        ),
        shingle_cols,
    )


def _find_candidate_passages(
    words_df: DataFrame, templates_df: DataFrame, num_bands: int
) -> DataFrame:
    """Return the `passage` of words around each candidate template position."""
    banded_df, shingle_cols = _explode_lsh_bands(templates_df, 1, num_bands)
    index_df = banded_df.select(
        "bucket",
        "template",
        col("start").alias("offset"),
        size("words").alias("length"),
        array(*shingle_cols).alias("template_window"),
    )
    banded_df, shingle_cols = _explode_lsh_bands(words_df, _STRIDE, num_bands)
    # A single common bigram such as "of the" can cause a collision, so require two shared shingles,
    # as windows with a Jaccard similarity of 0.5 have.
    shared_count = sum(
        array_contains("template_window", shingle).cast("int")
        for shingle in shingle_cols
    )
    collisions_df = banded_df.join(broadcast(index_df), "bucket").filter(
        shared_count >= 2
    )
    # Add a margin to allow for slightly misaligned windows and inserted words.
    template_start = col("start") - col("offset")
    margin = shiftright("length", 2) + _WINDOW_SIZE
    passage_start = greatest(template_start - margin, lit(0))
    passage = F.slice(
        "words",
        passage_start + 1,
        template_start + col("length") + margin - passage_start,
    )
    candidates_df = collisions_df.select(
        "doc_id", "template", passage_start.alias("begin"), passage.alias("passage")
    )
    return candidates_df.distinct()


def _verified(
    candidates_df: DataFrame, templates_df: DataFrame, threshold: float
) -> DataFrame:
    """Return the best `match` per document and template, if its containment meets `threshold`."""

    def build_string_shingles(col_name: str) -> Column:
        return _build_shingles(col(col_name), lambda a, b: concat_ws(" ", a, b))

    template_shingles_df = templates_df.withColumn(
        "wanted", array_distinct(build_string_shingles("words"))
    )
    passage_shingles_df = candidates_df.withColumn(
        "seen", build_string_shingles("passage")
    )
    joined_df = passage_shingles_df.join(broadcast(template_shingles_df), "template")
    shared_shingles = array_intersect("wanted", "seen")
    positions = transform(
        shared_shingles, lambda shingle: array_position("seen", shingle) - 1
    )
    joined_df = joined_df.withColumn("places", positions)
    containment = size("places") / size("wanted")
    first_word = col("begin") + array_min("places")
    span_length = array_max("places") - array_min("places") + 2
    match = struct(
        first_word.alias("first_word"),
        span_length.alias("words"),
        "license",
        containment.alias("containment"),
    )
    sort_key = struct(containment, -span_length, -first_word)
    best_matches_df = joined_df.groupBy("doc_id", "template").agg(
        max_by(match, sort_key).alias("match")
    )
    return best_matches_df.filter(col("match.containment") >= threshold).drop(
        "template"
    )


def _keep_best_matches(matches: Column) -> Column:
    def suppresses(other: Column, match: Column) -> Column:
        starts = [span["first_word"] for span in (other, match)]
        ends = [span["first_word"] + span["words"] for span in (other, match)]
        overlaps = greatest(*starts) < least(*ends)
        return overlaps & (other["containment"] > match["containment"])

    return F.filter(
        matches, lambda match: ~exists(matches, lambda other: suppresses(other, match))
    )
