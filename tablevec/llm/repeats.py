"""Deduplicate repeated passages across a corpus using a sparse suffix array.

The first pass shuffles only the anchor seeds. A suffix with a unique seed cannot have a duplicate,
so only the remaining suffixes are loaded with their words, grouped by seed, sorted and compared.
For hot seeds, which have too many suffixes for one task, passages are counted by fingerprint.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count,
    lit,
    size,
    struct,
    when,
)

from tablevec.llm.frames import (
    flat_map_batches,
    select_id_and_text,
    deduplicate_by_id,
    replace_spans,
    join_findings,
    filter_by_ids,
)
from tablevec.llm.scratch import Store, working_tables
from tablevec.llm.suffixes import LATER, UNIQUE, Anchors, classify_passages
from tablevec.llm.texts import (
    TokenizedBatch,
    count_code_points,
    lists_by_row,
    expand_group_indices,
    records,
    rolling_hashes,
    to_utf8_buffer,
)
from tablevec.operators.joins import join_dimension
from tablevec.storage import materialize

MAX_BUCKET_SIZE = 256

_SPANS_SCHEMA = "array<struct<start:int,end:int>>"


def remove_repeated_passages(
    documents: DataFrame, min_words: int = 50, max_bucket: int = MAX_BUCKET_SIZE
) -> DataFrame:
    """Keep only the first occurrence, by ID and position, of any `min_words` consecutive words.

    Words are split on ASCII whitespace and compared ignoring ASCII case. Repeats within a document
    also count, so periodic text is reduced to one period. `text` is returned with the duplicates
    removed. `repeats` lists all repeated spans and `removed` the deleted spans, as code point
    offsets into the original text; `repeated_words`, `removed_words` and `has_repeat` summarize them.

    Null and short texts are unchanged. Rows with a null ID are dropped, and for duplicate IDs the
    row with the greatest text is kept. `max_bucket` limits the number of suffixes per seed that one
    task sorts and does not affect the result.
    """
    if min_words < 1:
        raise ValueError("min_words must be at least 1")
    deduped_df = deduplicate_by_id(documents)
    with working_tables(documents.sparkSession) as store:
        candidates_df = store(
            _with_shared_seeds(
                select_id_and_text(deduped_df), min_words, max_bucket, store
            )
        )
        runs_df = _find_runs_by_sorting(candidates_df, min_words).union(
            _find_runs_by_fingerprint(candidates_df, min_words, store)
        )
        runs_df = runs_df.groupBy("doc_id").agg(
            collect_list(struct("first", "count", "is_later")).alias("runs")
        )
        spans_df = materialize(
            _merge_runs_into_spans(
                candidates_df.select("doc_id", "text").join(runs_df, "doc_id"),
                min_words,
            )
        )
    annotated_df = join_findings(deduped_df, spans_df).withColumn(
        "has_repeat", col("repeated_words") > 0
    )
    return replace_spans(annotated_df, col("removed"), "")


def _words(batch: pa.RecordBatch) -> TokenizedBatch:
    return TokenizedBatch.of(pc.ascii_lower(batch["text"]))


def _with_shared_seeds(
    texts_df: DataFrame, passage_length: int, max_bucket: int, store: Store
) -> DataFrame:
    """Return documents with a repeated seed, adding `seeds` and `crowded_seeds` (hot seeds)."""

    def extract_seeds(batch: pa.RecordBatch) -> dict:
        words = _words(batch)
        anchors = Anchors.of(words, passage_length)
        return {
            "doc_id": batch["doc_id"].take(words.text_of(anchors.place)),
            "seed": anchors.seed,
        }

    seeds_df = store(
        flat_map_batches(texts_df, extract_seeds, "doc_id long, seed long")
    )
    shared_seeds_df = store(seeds_df.groupBy("seed").count().filter(col("count") > 1))
    hot_seeds_df = shared_seeds_df.filter(col("count") > max_bucket)
    flagged_df = join_dimension(
        seeds_df, hot_seeds_df, "seed", "left", spread_by="doc_id"
    )
    is_hot = col("count").isNotNull()
    # Hot seeds are already known to be shared, so use doc_id as their join key to avoid skew.
    join_key = when(is_hot, col("doc_id")).otherwise(col("seed"))
    lookup_df = shared_seeds_df.select(col("seed").alias("match"))
    joined_df = flagged_df.join(lookup_df, join_key == col("match"), "left")
    by_document = joined_df.filter(is_hot | col("match").isNotNull()).groupBy("doc_id")
    doc_seeds_df = store(
        by_document.agg(
            collect_set(when(~is_hot, col("seed"))).alias("seeds"),
            collect_set(when(is_hot, col("seed"))).alias("crowded_seeds"),
        )
    )
    return filter_by_ids(texts_df, doc_seeds_df).join(doc_seeds_df, "doc_id")


def _find_runs_by_sorting(candidates_df: DataFrame, passage_length: int) -> DataFrame:
    """Find runs of `count` repeated passages starting at word `first`, excluding hot seeds."""

    def extract_suffixes(batch: pa.RecordBatch) -> dict:
        words = _words(batch)
        data = to_utf8_buffer(batch["text"])[0].tobytes().lower()
        anchors = Anchors.of(words, passage_length, batch["seeds"].flatten().to_numpy())
        text_idx = words.text_of(anchors.place)
        starts = words.starts[anchors.first].tolist()
        ends = words.ends[anchors.first + anchors.count + passage_length - 2].tolist()
        return {
            "seed": anchors.seed,
            "doc_id": batch["doc_id"].take(text_idx),
            "place": anchors.place - words.bounds[text_idx],
            "before": anchors.place - anchors.first,
            "words": pa.array(
                [data[start:end] for start, end in zip(starts, ends)], pa.binary()
            ),
        }

    def compare_suffixes(batches):
        for batch in batches:
            suffixes = pa.RecordBatch.from_struct_array(batch["suffixes"].flatten())
            suffixes = suffixes.sort_by(
                [("doc_id", "ascending"), ("place", "ascending")]
            )
            anchor_offsets = suffixes["before"].to_numpy()
            states = classify_passages(
                TokenizedBatch.of(suffixes["words"]), anchor_offsets, passage_length
            )
            states = np.pad(states, ((0, 0), (0, 1)), constant_values=UNIQUE)
            run_starts = np.flatnonzero(np.diff(states.ravel(), prepend=UNIQUE))
            row, column = np.divmod(run_starts, states.shape[1])
            runs = {
                "doc_id": suffixes["doc_id"].take(row),
                "first": (suffixes["place"].to_numpy() - anchor_offsets)[row] + column,
                "count": np.diff(run_starts, append=states.size),
                "is_later": states[row, column] == LATER,
            }
            yield pa.record_batch(runs).filter(states[row, column] != UNIQUE)

    texts_df = candidates_df.filter(size("seeds") > 0).drop("crowded_seeds")
    schema = "seed long, doc_id long, place int, before int, words binary"
    suffix = struct("doc_id", "place", "before", "words")
    buckets = flat_map_batches(texts_df, extract_suffixes, schema).groupBy("seed")
    buckets = buckets.agg(collect_list(suffix).alias("suffixes")).drop("seed")
    return buckets.mapInArrow(
        compare_suffixes, "doc_id long, first long, count long, is_later boolean"
    )


def _find_runs_by_fingerprint(
    candidates_df: DataFrame, passage_length: int, store: Store
) -> DataFrame:
    """Like `_find_runs_by_sorting`, but for hot seeds, using a 128-bit fingerprint per passage."""

    def fingerprint_passages(batch: pa.RecordBatch) -> dict:
        words = _words(batch)
        anchors = Anchors.of(
            words, passage_length, batch["crowded_seeds"].flatten().to_numpy()
        )
        anchor_idx, offset = expand_group_indices(anchors.count)
        passage_starts = anchors.first[anchor_idx] + offset
        text_idx = words.text_of(passage_starts)
        return {
            "seed": anchors.seed[anchor_idx],
            "hash": rolling_hashes(words.hashes(), passage_length)[passage_starts].view(
                np.int64
            ),
            "doc_id": batch["doc_id"].take(text_idx),
            "first": passage_starts - words.bounds[text_idx],
        }

    texts_df = candidates_df.filter(size("crowded_seeds") > 0).drop("seeds")
    passages_df = store(
        flat_map_batches(
            texts_df,
            fingerprint_passages,
            "seed long, hash long, doc_id long, first long",
        )
    )
    position = struct("doc_id", "first")
    counts_df = passages_df.groupBy("seed", "hash").agg(
        count("*").alias("copies"), F.min(position).alias("earliest")
    )
    repeated_df = join_dimension(
        passages_df, store(counts_df.filter(col("copies") > 1)), ["seed", "hash"]
    )
    return repeated_df.select("doc_id", "first", lit(1), position != col("earliest"))


def _merge_runs_into_spans(
    texts_with_runs: DataFrame, passage_length: int
) -> DataFrame:
    """Merge each document's runs of repeated passages into non-overlapping text spans."""

    def merge_batch(batch: pa.RecordBatch) -> dict:
        words, (data, byte_offsets) = _words(batch), to_utf8_buffer(batch["text"])
        runs = batch["runs"].flatten()
        text_idx = expand_group_indices(pc.list_value_length(batch["runs"]).to_numpy())[
            0
        ]
        run_starts = words.bounds[text_idx] + runs.field("first").to_numpy()
        run_ends = run_starts + runs.field("count").to_numpy() + passage_length - 1
        is_later = runs.field("is_later").to_numpy(zero_copy_only=False)

        def merge_intervals(run_idx: np.ndarray) -> tuple[pa.Array, np.ndarray]:
            run_idx = run_idx[run_starts[run_idx].argsort()]
            starts = run_starts[run_idx]
            max_ends = np.maximum.accumulate(run_ends[run_idx])
            rows = text_idx[run_idx]
            is_new_span = np.ones(len(run_idx), bool)
            is_new_span[1:] = (starts[1:] > max_ends[:-1]) | (rows[1:] != rows[:-1])
            starts = starts[is_new_span]
            ends = max_ends[np.roll(is_new_span, -1)]
            rows = rows[is_new_span]
            byte_spans = np.stack([words.starts[starts], words.ends[ends - 1]])
            start, end = count_code_points(data, byte_offsets[rows], byte_spans)
            spans = lists_by_row(rows, records(start=start, end=end), len(batch))
            return spans, np.bincount(rows, ends - starts, len(batch))

        repeats, repeated_words = merge_intervals(np.arange(len(run_starts)))
        removed, removed_words = merge_intervals(np.flatnonzero(is_later))
        return {
            "doc_id": batch["doc_id"],
            "repeats": repeats,
            "removed": removed,
            "repeated_words": repeated_words,
            "removed_words": removed_words,
        }

    schema = f"repeats {_SPANS_SCHEMA}, removed {_SPANS_SCHEMA}, repeated_words long, removed_words long"
    return flat_map_batches(texts_with_runs, merge_batch, f"doc_id long, {schema}")
