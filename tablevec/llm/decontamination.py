"""Detect benchmark contamination in documents using weighted shingle containment.

Similarity is the fraction of an item's five-word shingles that occur anywhere in the document.
Shingles are weighted by inverse item frequency, so phrases common to many items contribute little.

A copy may be so fragmented that no matching run is longer than one shingle. The shingle at every
word position is therefore looked up, and all matches in a document are scored together. This finds
every item that reaches the threshold. Case, ASCII punctuation and whitespace are ignored.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count_distinct,
    lit,
    log1p,
    octet_length,
    pmod,
    size,
    sort_array,
    struct,
    xxhash64,
)

from tablevec.llm.frames import (
    flat_map_batches,
    temp_column_name,
    text_or_empty,
    join_findings,
)
from tablevec.llm.texts import (
    WHITESPACE_AND_PUNCTUATION,
    TokenizedBatch,
    count_code_points,
    rolling_hashes,
    to_utf8_buffer,
)
from tablevec.operators.joins import broadcast_if_small, salted_lookup_join
from tablevec.storage import materialize

THRESHOLD = 0.8
BLOCK_BYTES = 2**20

_SHINGLE_WORDS = 5

Shingle = tuple[bytes, ...]


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    threshold: float = THRESHOLD,
    *,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add `contaminated` and `leaks`, a list of (`item_id`, `similarity`, `start`, `end`).

    `benchmark` has an integer `item_id` and a `text`. Each matching item is listed once, with the
    shortest span that covers all shared shingles (the earliest on ties), in code points. The
    threshold is inclusive. Items with fewer than five words never match, and duplicate items count
    once. Each row is evaluated on its own text regardless of its id, and a null or empty text is
    never contaminated.

    The benchmark is broadcast in blocks of about `block_bytes`, and the documents are scanned once
    per block.
    """
    leaks = _scan_for_contamination(documents, benchmark, threshold, block_bytes)
    leak = struct("item_id", "similarity", "start", "end")
    findings = materialize(
        leaks.groupBy("key").agg(sort_array(collect_set(leak)).alias("leaks"))
    )
    annotated = join_findings(documents, findings, _row_key())
    return annotated.withColumn("contaminated", size("leaks") > 0)


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that `find_contamination` does not flag, unchanged."""
    key_col = temp_column_name()
    leaks = _scan_for_contamination(documents, benchmark, threshold, BLOCK_BYTES)
    keys = materialize(leaks.select(col("key").alias(key_col)).distinct())
    return documents.join(
        broadcast_if_small(keys), _row_key() == col(key_col), "left_anti"
    )


class BenchmarkIndex:
    """An inverted index from weighted shingles to the items in one benchmark block.

    Uses prefix filtering: an item's lowest-weight shingles are not indexed while their cumulative
    weight stays below the threshold. Any text that reaches the threshold must also contain one of
    the indexed shingles.
    """

    def __init__(self, items: pa.Table, threshold: float):
        self._ids = items["item_id"].combine_chunks()
        self._threshold = threshold
        words = _words(pc.utf8_lower(items["text"].combine_chunks()))
        hashes = rolling_hashes(words.hashes(), _SHINGLE_WORDS)[
            words.runs(_SHINGLE_WORDS)[1]
        ]
        # Append the maximum value as a sentinel so that searchsorted always returns a valid index.
        self._hashes = np.unique(np.append(hashes, ~np.uint64(0)))
        self._weights = []
        self._totals = []
        self._owners = defaultdict(list)
        for item, weight_list in enumerate(items["weights"].to_pylist()):
            positions = words.bounds[item] + np.arange(len(weight_list))
            weights = dict(zip(_build_shingles(words, positions), weight_list))
            total = math.fsum(weights.values())
            cumulative = 0.0
            for shingle in sorted(weights, key=weights.get):
                cumulative += weights[shingle]
                if cumulative / total >= threshold - 1e-9:
                    self._owners[shingle].append(item)
            self._weights.append(weights)
            self._totals.append(total)

    def leaks(self, texts: pa.Array) -> tuple[np.ndarray, dict]:
        """Return each leak's row index in `texts` and its `item_id`, `similarity`, `start`, `end`."""
        lowered = pc.utf8_lower(texts)
        words, hits = _words(lowered), {}
        for row, matches in self._matches(words):
            for item in {
                item for shingle in matches for item in self._owners.get(shingle, ())
            }:
                weights = self._weights[item]
                shared = weights.keys() & matches.keys()
                similarity = round(
                    math.fsum(map(weights.get, shared)) / self._totals[item], 9
                )
                if similarity >= self._threshold:
                    hits[row, item] = similarity, *_shortest_covering_span(
                        [matches[shingle] for shingle in shared]
                    )
        rows, items = np.array(list(hits), np.int64).reshape(-1, 2).T
        similarity, first, last = np.array(list(hits.values())).reshape(-1, 3).T
        data, offsets = to_utf8_buffer(lowered)
        byte_spans = np.stack(
            [words.starts[first.astype(int)], words.ends[last.astype(int)]]
        )
        start, end = count_code_points(data, offsets[rows], byte_spans)
        item_ids = self._ids.take(items)
        return rows, {
            "item_id": item_ids,
            "similarity": similarity,
            "start": start,
            "end": end,
        }

    def _matches(
        self, words: TokenizedBatch
    ) -> Iterator[tuple[int, dict[Shingle, list[int]]]]:
        """Yield, per text, the shingles whose hash occurs in an item and their start positions."""
        hashes = rolling_hashes(words.hashes(), _SHINGLE_WORDS)
        positions = np.flatnonzero(
            self._hashes[self._hashes.searchsorted(hashes)] == hashes
        )
        positions = positions[
            words.text_of(positions) == words.text_of(positions + _SHINGLE_WORDS - 1)
        ]
        for row, (start, end) in enumerate(
            pairwise(positions.searchsorted(words.bounds).tolist())
        ):
            if start < end:
                row_positions = positions[start:end]
                matches = defaultdict(list)
                for shingle, position in zip(
                    _build_shingles(words, row_positions), row_positions.tolist()
                ):
                    matches[shingle].append(position)
                yield row, matches


def _shortest_covering_span(shingle_positions: list[list[int]]) -> tuple[int, int]:
    """Return the first and last word index of the earliest shortest span covering every shingle."""
    occurrences = sorted(
        (pos, shingle)
        for shingle, positions in enumerate(shingle_positions)
        for pos in positions
    )
    window_counts = Counter()
    left = 0
    best = (occurrences[0][0], occurrences[-1][0])
    for pos, shingle in occurrences:
        window_counts[shingle] += 1
        while window_counts[occurrences[left][1]] > 1:
            window_counts[occurrences[left][1]] -= 1
            left += 1
        if (
            len(window_counts) == len(shingle_positions)
            and pos - occurrences[left][0] < best[1] - best[0]
        ):
            best = occurrences[left][0], pos
    return best[0], best[1] + _SHINGLE_WORDS - 1


def _row_key() -> Column:
    """Build a join key that distinguishes rows even if their ids are null or duplicated."""
    return struct(xxhash64("doc_id").alias("id"), xxhash64("text").alias("text"))


def _words(lowered: pa.Array) -> TokenizedBatch:
    return TokenizedBatch.of(lowered, WHITESPACE_AND_PUNCTUATION)


def _build_shingles(words: TokenizedBatch, positions: np.ndarray) -> list[Shingle]:
    columns = (
        words.vocabulary.take(words.ids[positions + n]) for n in range(_SHINGLE_WORDS)
    )
    return list(zip(*(column.to_numpy(zero_copy_only=False) for column in columns)))


def _scan_for_contamination(
    documents: DataFrame, benchmark: DataFrame, threshold: float, block_bytes: int
) -> DataFrame:
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    items = materialize(_compute_item_weights(benchmark))
    num_blocks = (
        items.agg(F.sum(octet_length("text"))).first()[0] or 0
    ) // block_bytes + 1
    texts = documents.select(_row_key().alias("key"), text_or_empty().alias("text"))
    schema = "key struct<id:long,text:long>, item_id long, similarity double, start int, end int"

    def scan_block(block: int) -> DataFrame:
        block_items = items.filter(pmod("item", lit(num_blocks)) == block).toArrow()
        broadcast_items = documents.sparkSession.sparkContext.broadcast(block_items)
        index_cache = []

        def search_batch(batch: pa.RecordBatch) -> dict:
            if not index_cache:
                index_cache.append(BenchmarkIndex(broadcast_items.value, threshold))
            rows, columns = index_cache[0].leaks(batch["text"])
            return {"key": batch["key"].take(rows)} | columns

        leaks = materialize(flat_map_batches(texts, search_batch, schema))
        broadcast_items.destroy()
        return leaks

    return reduce(DataFrame.union, map(scan_block, range(num_blocks)))


def _compute_item_weights(benchmark: DataFrame) -> DataFrame:
    """Return the items that have shingles, with each shingle's inverse item frequency in `weights`."""

    def extract_shingles(batch: pa.RecordBatch) -> dict:
        words = _words(pc.utf8_lower(batch["text"]))
        rows, positions = words.runs(_SHINGLE_WORDS)
        return {
            "item": batch["item"].take(rows),
            "place": positions - words.bounds[rows],
            "shingle": rolling_hashes(words.hashes(), _SHINGLE_WORDS)[positions].view(
                np.int64
            ),
        }

    items = benchmark.select(col("item_id").cast("long"), text_or_empty().alias("text"))
    items = materialize(
        items.distinct().withColumn("item", xxhash64("item_id", "text"))
    )
    shingles = materialize(
        flat_map_batches(items, extract_shingles, "item long, place long, shingle long")
    )
    item_counts = shingles.groupBy("shingle").agg(
        count_distinct("item").alias("holders")
    )
    weighted = struct("place", log1p(items.count() / col("holders")).alias("weight"))
    by_item = salted_lookup_join(
        shingles, item_counts, ["shingle"], ["item"], "inner"
    ).groupBy("item")
    weights = by_item.agg(sort_array(collect_list(weighted))["weight"].alias("weights"))
    return items.join(weights, "item")
