"""Exact nearest-neighbour search over owners, by the cosine similarity of their item sets.

Candidate pairs come from shared regular (non-popular) items. Each has a bounded number of owners,
so the cost is linear in the row count. Popular items are never expanded to all owner pairs: among
owners that share only one such item, the smallest baskets are the most similar. Owners that could
still find a better match through multiple popular items are compared in tiles.

Owners and items are shuffled as packed lists and overlaps are counted within a task, which avoids
creating a row per pair.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    asc,
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    flatten,
    floor,
    greatest,
    inline,
    isnull,
    lit,
    log2,
    sort_array,
    sqrt,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tablevec.functions import matrices
from tablevec.functions.packing import packed_longs, unpack_longs
from tablevec.operators.joins import join_dimension, target_partition_count
from tablevec.operators.ranking import top_k
from tablevec.operators.tiles import cogroup_by_shuffle
from tablevec.session import use_small_batches
from tablevec.storage import materialize

# Items with more owners than this are popular. The threshold affects performance, not results.
POPULAR_OWNERS = 1000

_ITEMS_PER_PRODUCT = 2048
# Baskets of up to 2 ** _FIRST_TIER items share a size tier; each further doubling adds a tier.
_FIRST_TIER = 10
_SCALE = 10**matrices.SCORE_DECIMALS


def find_nearest_baskets(
    owner_items: DataFrame, k: int, popular_owners: int = POPULAR_OWNERS
) -> DataFrame:
    """Return each owner's top `k` peers as (`owner`, `peer`, `similarity`, `hit_rank`).

    `owner_items` must contain distinct (`owner`, `item`) longs and is scanned several times. Peers
    share at least one item. Similarities are rounded to six decimals, and ties are broken by the
    lowest peer id.
    """
    flags = owner_items.groupBy("item").agg(
        (count("*") > popular_owners).alias("is_popular")
    )
    popular = materialize(flags.where("is_popular"))
    flagged = join_dimension(owner_items, popular, "item", "left", "owner")
    popular_items = collect_list(when(col("is_popular"), col("item")))
    baskets = materialize(
        flagged.groupBy("owner").agg(
            count("*").alias("size"),
            sort_array(popular_items).alias("popular"),
        )
    )
    regular = flagged.where(isnull("is_popular")).join(baskets, "owner")
    matches = _match_on_regular_items(regular, k)
    matches = materialize(
        _merge_top_peers(k, matches, _match_on_one_popular_item(baskets, k))
    )
    multi_popular = baskets.where(F.size("popular") > 1)
    if multi_popular.isEmpty():
        return matches
    return _merge_top_peers(
        k, matches, _match_on_multiple_popular_items(multi_popular, matches, k)
    )


def recommend_items(owner_items: DataFrame, neighbors: DataFrame, k: int) -> DataFrame:
    """Return each `owner`'s basket `size`, ranked `peers`, and top `k` new `items` with `scores`.

    `neighbors` is the output of `find_nearest_baskets`. An item's score is the exact sum of the
    similarities of the peers that own it. Ties are broken by the lowest item id.
    """
    baskets = owner_items.groupBy("owner").agg(
        sort_array(collect_list("item")).alias("items")
    )
    baskets = baskets.select(
        col("owner").alias("peer"), packed_longs("items").alias("items")
    )
    votes = neighbors.select(
        "owner", "peer", "hit_rank", F.round(col("similarity") * _SCALE)
    )
    # Add each owner's own basket at rank 0 so that it sorts first.
    own_rows = (
        owner_items.select("owner")
        .distinct()
        .select("owner", "owner", lit(0), lit(0.0))
    )
    votes = votes.union(own_rows).toDF("owner", "peer", "hit_rank", "vote")

    def rank_items(rows: pa.RecordBatch, owner_offsets: np.ndarray) -> list:
        items, offsets = unpack_longs(rows["items"])
        peers = rows["peer"].to_numpy()
        weights = rows["vote"].to_numpy().repeat(np.diff(offsets))
        results = []
        for start, end in pairwise(owner_offsets):
            span = slice(offsets[start], offsets[end])
            size = offsets[start + 1] - offsets[start]
            candidates, inverse = np.unique(items[span], return_inverse=True)
            scores = np.bincount(inverse, weights[span])
            unowned_idx = np.delete(np.arange(len(candidates)), inverse[:size])
            top_idx = unowned_idx[_top_k_indices(scores[unowned_idx], k)]
            array_fields = (
                peers[start + 1 : end],
                candidates[top_idx],
                scores[top_idx] / _SCALE,
            )
            results.append((peers[start], size, *array_fields))
        return [list(column) for column in zip(*results)]

    schema = "owner long, size long, peers array<long>, items array<long>, scores array<double>"
    return _map_owner_batches(
        votes.join(baskets.hint("merge"), "peer"), rank_items, schema, "hit_rank"
    )


def _map_owner_batches(
    rows: DataFrame,
    kernel: Callable[[pa.RecordBatch, np.ndarray], list],
    schema: str,
    *order: str,
) -> DataFrame:
    """Apply `kernel` to Arrow batches, never splitting an owner's rows across batches.

    `kernel` receives a batch and each owner's row offsets, and returns the output columns.
    """
    use_small_batches(rows.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def apply_kernel(chunks: list[pa.RecordBatch]) -> pa.RecordBatch:
        (batch,) = pa.Table.from_batches(chunks).combine_chunks().to_batches()
        owner_starts = np.unique(batch["owner"].to_numpy(), return_index=True)[1]
        return pa.record_batch(
            kernel(batch, np.append(owner_starts, len(batch))), arrow_schema
        )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffered = []
        for batch in batches:
            owners = batch["owner"].to_numpy()
            last_owner_start = int(owners.searchsorted(owners[-1]))
            if last_owner_start or (
                buffered and buffered[0]["owner"][0].as_py() != owners[0]
            ):
                yield apply_kernel([*buffered, batch[:last_owner_start]])
                buffered = []
            buffered.append(batch[last_owner_start:])
        if buffered:
            yield apply_kernel(buffered)

    partitioned = rows.repartition(target_partition_count(rows.sparkSession), "owner")
    return partitioned.sortWithinPartitions("owner", *order).mapInArrow(
        process_partition, schema
    )


def _top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the `k` highest scores, breaking ties by the lowest index."""
    threshold = np.partition(scores, -k)[-k] if len(scores) > k else -np.inf
    indices = np.flatnonzero(scores >= threshold)
    return indices[np.argsort(-scores[indices], kind="stable")[:k]]


def _cosine_similarity(overlap: Column, size: Column, peer_size: Column) -> Column:
    return (floor(overlap / sqrt(size * peer_size) * _SCALE + 0.5) / _SCALE).alias(
        "similarity"
    )


def _top_k_peers(pairs: DataFrame, k: int) -> DataFrame:
    return top_k(pairs, ["owner"], [desc("similarity"), asc("peer")], k)


def _merge_top_peers(k: int, matches: DataFrame, candidates: DataFrame) -> DataFrame:
    """Merge `candidates` into `matches` and keep each owner's top `k` peers.

    Each pair keeps its maximum similarity: `candidates` may underestimate a pair that also shares
    regular items, but `matches` has the exact value.
    """
    pairs = matches.drop("hit_rank").union(
        candidates.where(col("owner") != col("peer"))
    )
    return _top_k_peers(
        pairs.groupBy("owner", "peer").agg(F.max("similarity").alias("similarity")), k
    )


def _match_on_regular_items(rows: DataFrame, k: int) -> DataFrame:
    """Return at least each owner's top `k` peers among those that share a regular item with it.

    An owner is compared only with peers in the same or a higher size tier, and emits the reverse
    pair for the latter. This limits skew, since a huge basket does not collect every other basket.
    """
    tier = greatest(ceil(log2("size")), lit(_FIRST_TIER)).alias("tier")
    owners = sort_array(collect_list(struct("owner", "size", tier, "popular")))
    owners_by_item = (
        rows.repartition("item").groupBy("item").agg(owners.alias("owners"))
    )
    tiers = owners_by_item.withColumn(
        "tier", explode(array_distinct("owners.tier"))
    ).select(
        F.filter("owners", lambda x: x["tier"] == col("tier")).alias("visitors"),
        F.filter("owners", lambda x: x["tier"] >= col("tier")).alias("met"),
    )
    packed = tiers.select(
        "visitors",
        packed_longs("met.owner").alias("peers"),
        packed_longs("met.size").alias("sizes"),
        when(F.size(flatten("met.popular")) > 0, col("met.popular")).alias(
            "peer_popular"
        ),
    )
    candidates = packed.select(inline("visitors"), "peers", "sizes", "peer_popular")

    def score_peers(batch: pa.RecordBatch, owner_offsets: np.ndarray) -> list:
        (peers, offsets), (sizes, _) = unpack_longs(batch["peers"]), unpack_longs(
            batch["sizes"]
        )
        owner, size, owner_tier = (
            batch[name].to_numpy() for name in ("owner", "size", "tier")
        )
        popular_overlap = _count_shared_popular_items(batch, offsets)
        results = []
        for start, end in pairwise(owner_offsets):
            order = peers[offsets[start] : offsets[end]].argsort() + offsets[start]
            peer_ids = peers[order]
            bounds = np.flatnonzero(
                np.concatenate([[True], peer_ids[1:] != peer_ids[:-1], [True]])
            )
            is_other = peer_ids[bounds[:-1]] != owner[start]
            idx = order[bounds[:-1]][is_other]
            overlap = np.diff(bounds)[is_other]
            scores = matrices.round_scores(
                (overlap + popular_overlap[idx]) / np.sqrt(size[start] * sizes[idx])
            )
            top = _top_k_indices(scores, k)
            larger = np.flatnonzero(sizes[idx] > 2 ** owner_tier[start])
            results.append(
                (np.full(len(top), owner[start]), peers[idx[top]], scores[top])
            )
            results.append(
                (peers[idx[larger]], np.full(len(larger), owner[start]), scores[larger])
            )
        return [np.concatenate(column) for column in zip(*results)]

    return _map_owner_batches(
        candidates, score_peers, "owner long, peer long, similarity double"
    )


def _count_shared_popular_items(
    batch: pa.RecordBatch, offsets: np.ndarray
) -> np.ndarray:
    """Count the popular items that each row's owner shares with each of the row's peers."""
    owner_items = batch["popular"]
    peer_items = batch["peer_popular"].flatten()
    peer_rows = np.arange(len(batch)).repeat(np.diff(offsets))
    has_popular = batch["peer_popular"].is_valid().to_numpy(zero_copy_only=False)
    peer_idx = np.flatnonzero(has_popular[peer_rows]).repeat(
        peer_items.value_lengths().to_numpy()
    )
    owner_rows = np.arange(len(batch)).repeat(owner_items.value_lengths().to_numpy())
    items = pa.concat_arrays(
        [owner_items.flatten(), peer_items.flatten()]
    ).dictionary_encode()
    keys = (
        np.append(owner_rows, peer_rows[peer_idx]) * len(items.dictionary)
        + items.indices.to_numpy()
    )
    is_shared = np.isin(keys[len(owner_rows) :], keys[: len(owner_rows)])
    return np.bincount(peer_idx[is_shared], minlength=offsets[-1])


def _match_on_one_popular_item(baskets: DataFrame, k: int) -> DataFrame:
    owners = baskets.select("owner", "size", explode("popular").alias("item"))
    smallest = top_k(owners, ["item"], [asc("size"), asc("owner")], k + 1, "owner")
    smallest = materialize(smallest.drop("hit_rank").toDF("peer", "peer_size", "item"))
    pairs = join_dimension(owners, smallest, "item", spread_by="owner")
    return pairs.select(
        "owner", "peer", _cosine_similarity(lit(1), col("size"), col("peer_size"))
    )


def _match_on_multiple_popular_items(
    baskets: DataFrame, matches: DataFrame, k: int
) -> DataFrame:
    baskets = baskets.withColumn("cell", lit(""))
    popular_count = F.size("popular")
    cutoffs = matches.where(col("hit_rank") == k).select(
        "owner", col("similarity").alias("to_beat")
    )
    can_improve = _cosine_similarity(
        popular_count, col("size"), popular_count
    ) >= zeroifnull("to_beat")
    unresolved = baskets.join(cutoffs, "owner", "left").where(can_improve)
    # Baskets with the same popular items and size tie, so only the lowest k + 1 ids can rank.
    peers = top_k(baskets, ["popular", "size"], [asc("owner")], k + 1)

    def score_tile(left: pa.Table, right: pa.Table) -> pa.Table:
        right = right.sort_by("owner")
        size_products = np.outer(left["size"].to_numpy(), right["size"].to_numpy())
        overlap = _count_shared_items(
            left["popular"].combine_chunks(), right["popular"].combine_chunks()
        )
        scores = np.where(
            overlap > 0, matrices.round_scores(overlap / np.sqrt(size_products)), -1
        )
        top_idx = np.argsort(-scores, axis=1, kind="stable")[:, :k]
        row_idx, rank = np.nonzero(np.take_along_axis(overlap, top_idx, axis=1))
        col_idx = top_idx[row_idx, rank]
        columns = [
            left["owner"].take(row_idx),
            right["owner"].take(col_idx),
            scores[row_idx, col_idx],
        ]
        return pa.table(columns, ["owner", "peer", "similarity"])

    schema = "owner long, peer long, similarity double"
    return cogroup_by_shuffle(unresolved, "owner", peers, "owner", score_tile, schema)


def _count_shared_items(left: pa.ListArray, right: pa.ListArray) -> np.ndarray:
    combined = pa.concat_arrays([left, right])
    row_idx = combined.value_parent_indices().to_numpy()
    item_codes = combined.flatten().dictionary_encode().indices.to_numpy()
    chunk_idx, col_idx = np.divmod(item_codes, _ITEMS_PER_PRODUCT)
    overlap = np.zeros((len(left), len(right)))
    for in_chunk in (chunk_idx == i for i in range(chunk_idx.max() + 1)):
        multi_hot = np.zeros((len(combined), col_idx[in_chunk].max() + 1), np.float32)
        multi_hot[row_idx[in_chunk], col_idx[in_chunk]] = 1
        overlap += multi_hot[: len(left)] @ multi_hot[len(left) :].T
    return overlap
