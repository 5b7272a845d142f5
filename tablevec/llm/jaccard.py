"""An exact self-join on the Jaccard similarity of word shingles.

1. Count segments. Most sets have enough unique segments to rule out any match and are pruned.
2. Deduplicate the remaining sets. Index their segments, and each segment with one shingle deleted,
   as posting lists of sets.
3. Allocate each set's probes to the shortest posting lists that the pigeonhole principle allows.
   Avoid the lists of empty segments, where unrelated sets collide.
4. Verify candidates that share a posting list against their words. Sets are grouped into blocks,
   and a task compares two blocks by a matrix product, so candidate pairs never become rows.

Words are split on ASCII whitespace, with A to Z lower-cased. A text with fewer words than the
shingle width has its whole word sequence as its only shingle. A null or blank text has an empty set
and matches nothing. Rows with a null id are ignored, and rows that share an id are represented by
the one with the lexicographically largest text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_union,
    bitwise_not,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    dense_rank,
    desc,
    explode,
    flatten,
    greatest,
    inline,
    least,
    lit,
    max_by,
    min_by,
    octet_length,
    pmod,
    size,
    struct,
    when,
    xxhash64,
)

from tablevec.llm.frames import (
    annotate_documents,
    top_row_per_key,
    flat_map_batches,
    select_id_and_text,
    deduplicate_by_id,
    with_computed_columns,
    filter_by_ids,
)
from tablevec.llm.scratch import Store, working_tables
from tablevec.llm.segments import Segmentation
from tablevec.llm.texts import to_binary_array, mix64, to_utf8_buffer
from tablevec.operators.components import (
    connected_components,
    local_connected_components,
)
from tablevec.operators.joins import join_dimension, target_partition_count
from tablevec.storage import materialize

_BLOCK_BYTES = 2**20
_BLOCK_SETS = 256
# A posting list with more blocks than this is first probed against a single hub block.
_CROWDED_BLOCKS = 8
_LARGE_GROUP = 64
# Target bytes of input text per bucket when counting segments.
_BUCKET_BYTES = 2**23
_SHARED = -1


def find_near_duplicate_groups(
    documents: DataFrame, percent: int = 80, width: int = 5
) -> DataFrame:
    """Return `doc_id`, `n_shingles` and `component_id` (the component's smallest id) for each id.

    Two documents are connected if their `width`-word shingles have a Jaccard index of at least
    `percent`. The components are exact, but sets already known to be connected are not compared
    again, so the cost of a very large group of near duplicates is linear in its size.
    """
    texts = deduplicate_by_id(select_id_and_text(documents))
    return _compute_groups(texts, Segmentation(percent, width))


def drop_near_duplicates(
    documents: DataFrame, percent: int = 80, width: int = 5
) -> DataFrame:
    """Return the row with the smallest id in each group and all rows with a null id, unchanged."""
    deduplicated = deduplicate_by_id(documents)
    groups = _compute_groups(
        select_id_and_text(deduplicated), Segmentation(percent, width)
    )
    duplicates = groups.filter(col("doc_id") != col("component_id"))
    return filter_by_ids(deduplicated, duplicates, "left_anti").union(
        documents.filter(col("doc_id").isNull())
    )


def find_similar_pairs(
    documents: DataFrame, percent: int = 80, width: int = 5
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct shingle sets, and the member documents of each set.

    The pairs are (`set_id`, `other_id`, `jaccard`) with the lower id first. The members are
    (`doc_id`, `n_shingles`, `set_id`), where `set_id` is the smallest `doc_id` with that set.
    """
    scheme = Segmentation(percent, width)
    with working_tables(documents.sparkSession) as store:
        members, sets = _deduplicate_shingle_sets(
            deduplicate_by_id(select_id_and_text(documents)), scheme, store
        )
        list_entries, pools = _build_posting_lists(sets, scheme, store)
        block_pairs = _pair_blocks_across_groups(
            _build_cells(list_entries, pools, store)
        )
        pairs = _verified(block_pairs, sets, scheme, thin=False).distinct()
        return materialize(pairs), materialize(members)


def _compute_groups(texts: DataFrame, scheme: Segmentation) -> DataFrame:
    with working_tables(texts.sparkSession) as store:
        members, sets = _deduplicate_shingle_sets(texts, scheme, store)
        list_entries, pools = _build_posting_lists(sets, scheme, store)

        def find_edges(meetings: DataFrame) -> DataFrame:
            return _verified(meetings, sets, scheme, thin=True).drop("jaccard")

        cells = _build_cells(list_entries, pools, store)
        hubs = store(_select_hub_blocks(cells))
        if hubs.isEmpty():
            components = connected_components(
                find_edges(_pair_blocks_across_groups(cells))
            )
        else:
            known_components = connected_components(
                find_edges(_pair_blocks_with_hubs(cells, hubs))
            )
            cells = _build_cells(
                list_entries, _reassign_pools(pools, known_components, store), store
            )
            components = connected_components(
                known_components.union(find_edges(_pair_blocks_across_groups(cells)))
            )
        labelled = members.join(
            components.toDF("set_id", "component"), "set_id", "left"
        )
        component = coalesce("component", "set_id").alias("component_id")
        return materialize(labelled.select("doc_id", "n_shingles", component))


def _deduplicate_shingle_sets(
    texts: DataFrame, scheme: Segmentation, store: Store
) -> tuple[DataFrame, ...]:
    """Return each document's set id, and one representative for each set that may have a match."""
    isolated = store(_find_isolated_sets(texts, scheme))
    candidates = filter_by_ids(
        texts, store(texts.select("doc_id").join(isolated, "doc_id", "left_anti"))
    )
    annotated = store(
        annotate_documents(
            candidates, lambda: scheme.describe, "size long, digest binary"
        )
    )
    non_empty = annotated.filter(col("size") > 0)
    sets = store(top_row_per_key(non_empty, col("digest"), bitwise_not("doc_id")))
    with_set_ids = annotated.join(
        sets.select("digest", col("doc_id").alias("set_id")), "digest", "left"
    )
    members = with_set_ids.select("doc_id", "size", coalesce("set_id", "doc_id")).union(
        isolated.select("doc_id", "size", "doc_id")
    )
    return members.toDF("doc_id", "n_shingles", "set_id"), sets.select("doc_id", "text")


def _find_isolated_sets(texts: DataFrame, scheme: Segmentation) -> DataFrame:
    """Return the sets whose probes, in every band, can all go to lists that contain no other set."""
    unique_counts = with_computed_columns(
        _count_unique_segments(texts, scheme),
        col("visit"),
        lambda batches: map(scheme.demands, batches),
        "size long, bands long, needed long",
    )
    pruned_bands = unique_counts.filter(col("count") >= col("needed")).groupBy(
        "doc_id", "size", "bands"
    )
    return (
        pruned_bands.count()
        .filter(col("count") == col("bands"))
        .select("doc_id", "size")
    )


def _count_unique_segments(texts: DataFrame, scheme: Segmentation) -> DataFrame:
    """Count the segments that occur in no other set, per `doc_id` and `visit`.

    There is nearly one segment per word, and almost all are distinct. They are therefore shuffled
    as packed binary values instead of individual rows, first by signature and then by set.
    """
    text_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    num_buckets = max(
        target_partition_count(texts.sparkSession), text_bytes // _BUCKET_BYTES
    )

    def bucket_by_signature(batch: pa.RecordBatch) -> dict:
        segments = scheme.segments(batch)
        rows = np.column_stack(
            [segments["signature"], segments["doc_id"], segments["visit"]]
        )
        return _pack_by_bucket(_deduplicate_signatures(rows), num_buckets)

    def bucket_by_set(packed: pa.Table) -> pa.Table:
        rows = _deduplicate_signatures(_unpack_rows(packed, 3))
        return pa.table(_pack_by_bucket(rows[rows[:, 2] != _SHARED, 1:], num_buckets))

    def count_segments(packed: pa.Table) -> pa.Table:
        visits = pa.table(list(_unpack_rows(packed, 2).T), ["doc_id", "visit"])
        groups = visits.group_by(visits.column_names, use_threads=False)
        return groups.aggregate([([], "count_all")]).rename_columns(
            {"count_all": "count"}
        )

    schema = "bucket long, rows binary"
    unique_segments = (
        flat_map_batches(texts, bucket_by_signature, schema)
        .groupBy("bucket")
        .applyInArrow(bucket_by_set, schema)
    )
    return unique_segments.groupBy("bucket").applyInArrow(
        count_segments, "doc_id long, visit long, count long"
    )


def _deduplicate_signatures(rows: np.ndarray) -> np.ndarray:
    """Keep one (signature, id, visit) row per signature, setting visit to `_SHARED` if repeated."""
    order = rows[:, 0].argsort()
    starts = _run_starts(rows[order, 0])
    deduplicated = rows.take(order[starts], axis=0)
    deduplicated[np.diff(starts, append=len(rows)) > 1, 2] = _SHARED
    return deduplicated


def _pack_by_bucket(rows: np.ndarray, num_buckets: int) -> dict:
    """Hash-partition rows of longs by their first column into one binary value per bucket."""
    bucket = (mix64(rows[:, 0].view(np.uint64)) % num_buckets).astype(
        np.min_scalar_type(num_buckets)
    )
    order = bucket.argsort(kind="stable")
    starts = _run_starts(bucket[order])
    data = rows.take(order, axis=0).ravel().view(np.uint8)
    offsets = np.append(starts, len(rows)) * rows.shape[1] * rows.itemsize
    packed = to_binary_array(data, offsets).cast(pa.binary())
    return {"bucket": bucket[order[starts]].astype(np.int64), "rows": packed}


def _unpack_rows(packed: pa.Table, width: int) -> np.ndarray:
    return (
        to_utf8_buffer(packed["rows"].combine_chunks())[0]
        .view(np.int64)
        .reshape(-1, width)
    )


def _run_starts(values: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.append(len(values) > 0, values[1:] != values[:-1]))


def _build_posting_lists(
    sets: DataFrame, scheme: Segmentation, store: Store
) -> tuple[DataFrame, ...]:
    """Return the probes and postings of each probed list, and each set's pool of likely matches.

    A set's pool id is the smallest id on any of its lists.
    """
    schema = (
        "doc_id long, band int, indexed boolean, spare int, segment int, shortened boolean, "
        "empty boolean, signature long"
    )
    # Each word produces about two entries, so a whole input file would be too much for one task.
    repartitioned = sets.repartition(
        target_partition_count(sets.sparkSession), "doc_id"
    )
    entries = flat_map_batches(repartitioned, scheme.entries, schema)
    indexed = col("indexed")
    shortened = col("shortened")
    list_stats = entries.groupBy("signature").agg(
        count_if(indexed & ~shortened).alias("whole_length"),
        count_if(indexed & shortened).alias("shortened_length"),
        F.min("doc_id").alias("pool"),
        ((count("*") > 1) & bool_or(~shortened)).alias("is_shared"),
    )
    # Both sides are plain shuffles, so adaptive execution can split a skewed signature.
    shared_entries = store(
        entries.join(store(list_stats.filter("is_shared")).hint("merge"), "signature")
    )
    probes = store(_allocate_probes(shared_entries))
    list_key = when(shortened, bitwise_not("signature")).otherwise(col("signature"))
    postings = shared_entries.filter(indexed).select(
        list_key.alias("list"), "doc_id", "pool"
    )
    postings = postings.join(probes.select("list").distinct(), "list", "left_semi")
    list_entries = store(
        probes.withColumn("searches", lit(True)).union(
            postings.withColumn("searches", lit(False))
        )
    )
    weight = greatest(octet_length("text") / _BLOCK_BYTES, lit(1 / _BLOCK_SETS))
    pools = list_entries.groupBy("doc_id").agg(F.min("pool").alias("pool"))
    pools = pools.join(sets.select("doc_id", weight.alias("weight")), "doc_id")
    return list_entries.drop("pool"), store(
        pools.withColumn("is_connected", lit(False))
    )


def _allocate_probes(shared_entries: DataFrame) -> DataFrame:
    """Return the posting lists that each set probes after skipping its `spare` costliest steps.

    For each segment, step 1 finds equal segments and step 2 finds those that differ by one shingle.
    Step 2 requires step 1, so its cost is cumulative. Each posting list of an empty segment holds a
    fixed fraction of all sets in the band, so steps that read one are skipped first.
    """
    is_whole = ~col("shortened")
    whole_lookup = struct(
        col("signature").alias("list"),
        when(is_whole, 1).otherwise(2).alias("step"),
        (col("whole_length") - (is_whole & col("indexed")).cast("long")).alias("cost"),
    )
    shortened_lookup = struct(
        bitwise_not("signature").alias("list"),
        lit(2).alias("step"),
        when(is_whole, col("shortened_length")).otherwise(0).alias("cost"),
    )
    lookups = shared_entries.repartition("doc_id").select(
        "*", inline(array(whole_lookup, shortened_lookup))
    )
    lookups = lookups.filter(is_whole | (col("cost") > 0))
    step_window = Window.partitionBy("doc_id", "band", "segment").orderBy("step")
    empty_segment_cost = F.sum(col("cost") * col("empty").cast("long")).over(
        step_window
    )
    with_costs = lookups.withColumns(
        {"strangers": empty_segment_cost, "price": F.sum("cost").over(step_window)}
    )
    order = desc("strangers"), desc("price"), desc("step"), "segment"
    cost_window = Window.partitionBy("doc_id", "band").orderBy(*order)
    ranked = with_costs.withColumn("rank", dense_rank().over(cost_window))
    probes = ranked.filter((col("rank") > col("spare")) & (col("cost") > 0))
    return probes.select("list", "doc_id", "pool")


def _build_cells(list_entries: DataFrame, pools: DataFrame, store: Store) -> DataFrame:
    """Split pools into blocks and collect the probing and indexed `sets` per list and block."""
    pool_key = xxhash64("pool", "is_connected")
    block_counts = pools.groupBy(pool_key.alias("key")).agg(
        ceil(F.sum("weight")).alias("blocks")
    )
    with_block_counts = join_dimension(
        pools.withColumn("key", pool_key),
        block_counts.filter(col("blocks") > 1),
        "key",
        "left",
        "doc_id",
    )
    blocks = with_block_counts.select(
        "doc_id",
        xxhash64("key", pmod(xxhash64("doc_id"), "blocks")).alias("block"),
        when(col("is_connected"), col("pool")).alias("group"),
    )
    by_cell = list_entries.join(blocks, "doc_id").groupBy(
        "list", "searches", "group", "block"
    )
    return store(by_cell.agg(collect_set("doc_id").alias("sets")))


def _select_hub_blocks(cells: DataFrame) -> DataFrame:
    """Select a hub block for each posting list with more than `_CROWDED_BLOCKS` blocks.

    The smallest block id is used so that the lists of one group mostly select the same hub.
    """
    min_block = min_by(struct("block", "sets"), "block")
    by_list = cells.filter(~col("searches")).groupBy("list")
    list_stats = by_list.agg(min_block.alias("hub"), count("*").alias("blocks"))
    hubs = list_stats.filter(col("blocks") > _CROWDED_BLOCKS).select("list", "hub.*")
    return hubs.toDF("list", "other_block", "other_sets")


def _pair_blocks_with_hubs(cells: DataFrame, hubs: DataFrame) -> DataFrame:
    """Pair each block with the hub that its sets probe most often."""
    block_pairs = cells.filter("searches").join(hubs, "list")
    probe_counts = block_pairs.groupBy("block", "other_block").agg(
        F.sum(size("sets")).alias("times")
    )
    top_hub = max_by("other_block", struct("times", "other_block")).alias("other_block")
    return block_pairs.join(
        probe_counts.groupBy("block").agg(top_hub), ["block", "other_block"]
    )


def _reassign_pools(
    pools: DataFrame, known_components: DataFrame, store: Store
) -> DataFrame:
    """Assign each large known component to its own pool."""
    large_components = store(
        known_components.groupBy("component")
        .count()
        .filter(col("count") >= _LARGE_GROUP)
    )
    connected = join_dimension(
        known_components, large_components, "component", spread_by="node"
    )
    roots = large_components.select("component", "component")
    connected = connected.select(col("node").alias("doc_id"), "component").union(roots)
    return store(
        pools.join(connected, "doc_id", "left").select(
            "doc_id",
            coalesce("component", "pool").alias("pool"),
            "weight",
            col("component").isNotNull().alias("is_connected"),
        )
    )


def _pair_blocks_across_groups(cells: DataFrame) -> DataFrame:
    """Pair probing and indexed blocks on each posting list, except within a connected group.

    Groups are paired before blocks, so block pairs within a group are never generated.
    """
    probes = cells.filter("searches").withColumn("side", struct("list", "group"))
    postings = cells.filter(~col("searches")).select("list", "group", "block", "sets")
    postings = postings.toDF("list", "other_group", "other_block", "other_sets")
    group_pairs = postings.join(probes.select("list", "side").distinct(), "list")
    is_cross_group = coalesce(col("side.group") != col("other_group"), lit(True))
    return probes.join(group_pairs.filter(is_cross_group).drop("list"), "side")


def _verified(
    meetings: DataFrame, sets: DataFrame, scheme: Segmentation, thin: bool
) -> DataFrame:
    """Return the similar pairs among the candidate sets of each block pair in `meetings`.

    With `thin`, return only enough edges to preserve connectivity, with `jaccard` set to NaN.
    """
    tile = struct(least("block", "other_block"), greatest("block", "other_block"))
    candidate_ids = array_distinct(
        flatten(collect_list(array_union("sets", "other_sets")))
    )
    tiles = (
        meetings.groupBy(tile.alias("tile"))
        .agg(candidate_ids.alias("sets"))
        .filter(size("sets") > 1)
    )
    texts = tiles.select("tile", explode("sets").alias("doc_id")).join(sets, "doc_id")
    tile_texts = texts.groupBy("tile").agg(
        collect_list(struct("doc_id", "text")).alias("sets")
    )

    def verify(batches):
        for batch in batches:
            edges = []
            for row in batch["sets"]:
                ids = row.values.field("doc_id").to_numpy()
                left, right, jaccard = scheme.similar(row.values.field("text"))
                if thin:
                    roots = local_connected_components(len(ids), left, right)
                    right = np.flatnonzero(roots != np.arange(len(ids)))
                    left = roots[right]
                    jaccard = np.full(len(right), np.nan)
                edges.append([*np.sort([ids[left], ids[right]], axis=0), jaccard])
            columns = [np.concatenate(column) for column in zip(*edges)]
            yield pa.record_batch(columns, ["set_id", "other_id", "jaccard"])

    return tile_texts.select("sets").mapInArrow(
        verify, "set_id long, other_id long, jaccard double"
    )
