"""Exact deduplication with a Bloom filter pre-pass, using only built-in Spark functions.

The first pass hashes each text to a few bits and keeps the bits that were set more than once. In
the second pass, a text with any bit missing from that filter is guaranteed to be unique and skips
the shuffle. Only the remaining candidates are shuffled and compared by SHA-256.

Texts are equal if they are identical after lower-casing A to Z. Null is treated as empty.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    call_function,
    col,
    count,
    explode,
    lit,
    lower,
    pmod,
    sha2,
    unhex,
    xxhash64,
    zeroifnull,
)

from tablevec.llm.frames import (
    top_row_per_key,
    lower_ascii,
    temp_column_name,
    text_or_empty,
)
from tablevec.operators.joins import broadcast_if_small, salted_lookup_join
from tablevec.storage import materialize

# All bits of a text fall in one 64-bit word, so a single join tests them. With 3 bits per text and
# 16 filter bits per row, about 1% of unique texts are false positives and are shuffled needlessly.
_BITS_PER_TEXT = 3
_PARTITION_BITS = 64 // _BITS_PER_TEXT
BITS_PER_ROW = 16


def find_exact_duplicates(
    documents: DataFrame, bits_per_row: int = BITS_PER_ROW
) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept` and `text_sha256` for each input row.

    Among equal texts the largest id is kept, with null ids ranked lowest. Repeated rows each count
    towards `group_size` and get the same result.
    """
    digests = materialize(documents.select("doc_id", _text_digest().alias("digest")))
    unique, candidates = split_by_bloom_filter(digests, col("digest"), bits_per_row)
    groups = candidates.groupBy("digest").agg(
        F.max("doc_id").alias("keep_id"), count("*").alias("group_size")
    )
    singletons = unique.withColumns(
        {"keep_id": col("doc_id"), "group_size": lit(1).cast("long")}
    )
    labelled = singletons.unionByName(
        salted_lookup_join(candidates, groups, ["digest"], ["doc_id"], "inner")
    )
    return labelled.select(
        "doc_id",
        "keep_id",
        "group_size",
        col("doc_id").eqNullSafe(col("keep_id")).alias("kept"),
        lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(
    documents: DataFrame, bits_per_row: int = BITS_PER_ROW
) -> DataFrame:
    """Return the row with the largest id for each text, unchanged. Null ids rank lowest.

    If several rows have the same text and id, exactly one is kept, chosen arbitrarily.
    """
    unique, candidates = split_by_bloom_filter(
        documents, lower_ascii(text_or_empty()), bits_per_row
    )
    return unique.union(top_row_per_key(candidates, _text_digest(), col("doc_id")))


def split_by_bloom_filter(
    df: DataFrame, key: Column, bits_per_row: int = BITS_PER_ROW
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows whose `key` is guaranteed unique and rows that may be duplicates.

    The filter scales with the row count, so its false positive rate is constant. It is stored as a
    table of only the words that can match, and is broadcast if its measured size is small enough.
    Otherwise it uses a shuffle join, where adaptive execution handles the skew from hot keys.
    """
    key_hash = xxhash64(key)
    num_words = max(df.count() * bits_per_row // 64, 1)
    hash_col = temp_column_name()
    word_col = temp_column_name()
    bits_col = temp_column_name()
    bloom_filter = materialize(
        _find_collision_words(df.select(key_hash.alias("hash")), num_words)
    ).toDF(word_col, bits_col)
    # The explode makes Spark hash each text once, instead of once for every use of the hash.
    probed = df.select("*", explode(array(key_hash)).alias(hash_col)).join(
        broadcast_if_small(bloom_filter),
        _bloom_word_index(col(hash_col), num_words) == col(word_col),
        "left",
    )
    mask = reduce(
        lambda left, right: left.bitwiseOR(right), _bloom_bit_masks(col(hash_col))
    )
    is_candidate = zeroifnull(col(bits_col)).bitwiseAND(mask) == mask
    temp_cols = hash_col, word_col, bits_col
    return probed.filter(~is_candidate).drop(*temp_cols), probed.filter(
        is_candidate
    ).drop(*temp_cols)


def _find_collision_words(hashes: DataFrame, num_words: int) -> DataFrame:
    """Return the filter words that have a bit set more than once in every bit partition.

    No other word can match all the bits of a text.
    """
    key_hash = col("hash")
    set_bits = hashes.select(
        _bloom_word_index(key_hash, num_words).alias("word"),
        explode(array(*_bloom_bit_masks(key_hash))).alias("bit"),
    )
    collisions = set_bits.groupBy("word", "bit").count().filter(col("count") > 1)
    filter_words = collisions.groupBy("word").agg(bit_or("bit").alias("bits"))
    for partition in range(_BITS_PER_TEXT):
        mask = (2**_PARTITION_BITS - 1) << partition * _PARTITION_BITS
        filter_words = filter_words.filter(col("bits").bitwiseAND(mask) != 0)
    return filter_words


def _bloom_word_index(key_hash: Column, num_words: int) -> Column:
    return pmod(key_hash, lit(num_words))


def _bloom_bit_masks(key_hash: Column) -> list[Column]:
    """Return one single-bit mask per partition of a word, so a text never collides with itself."""
    positions = [
        pmod(F.hash(key_hash, lit(partition)), lit(_PARTITION_BITS))
        + partition * _PARTITION_BITS
        for partition in range(_BITS_PER_TEXT)
    ]
    return [
        call_function("shiftleft", lit(1).cast("long"), position)
        for position in positions
    ]


def _text_digest() -> Column:
    return unhex(sha2(lower_ascii(text_or_empty()), 256))
