"""Tests that compare search and similarity joins with brute force, using small cells and tiles."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from tablevec.functions.matrices import round_scores, to_list_array, to_packed
from tablevec.operators.components import connected_components
from tablevec.operators.fusion import Ranking, reciprocal_rank_fusion
from tablevec.operators.joins import BROADCAST_LIMIT_SETTING
from tablevec.operators.pairs import find_similar_pairs
from tablevec.operators.tiles import TILE_ROWS_SETTING, cogroup_by_shuffle
from tablevec.sinks.search_index import SearchIndex
from tests.support import collect_sorted_tuples, unit

SMALL_TILE_SETTINGS = {TILE_ROWS_SETTING: "50"}
NO_BROADCAST_SETTINGS = {**SMALL_TILE_SETTINGS, BROADCAST_LIMIT_SETTING: "0"}
WITH_AND_WITHOUT_BROADCAST = pytest.mark.parametrize(
    "settings", [SMALL_TILE_SETTINGS, NO_BROADCAST_SETTINGS], ids=["small", "large"]
)


def make_clustered_vectors(count, dimension, seed=0):
    """Return shuffled, clustered vectors with varying norms, a third of which are identical."""
    rng = np.random.default_rng(seed)
    centroids = rng.standard_normal((6, dimension))
    vectors = centroids[rng.integers(6, size=count)] + rng.normal(
        0, 0.4, (count, dimension)
    )
    vectors *= rng.uniform(0.1, 10, (count, 1))
    vectors[: count // 3] = vectors[0]
    return rng.permutation(vectors)


def make_vectors_df(
    spark, vectors, id_col="item_id", encode=to_packed, **extra_columns
):
    table = pa.table(
        {id_col: np.arange(len(vectors)), "vector": encode(vectors), **extra_columns}
    )
    return spark.createDataFrame(table).repartition(3)


def brute_force_top_k(queries, items, k, mask=True):
    scores = np.where(mask, round_scores(unit(queries) @ unit(items).T), -np.inf)
    return [
        (query_id, rank + 1, item_id, scores[query_id, item_id])
        for query_id, limit in enumerate(np.broadcast_to(k, len(queries)))
        for rank, item_id in enumerate(
            np.argsort(-scores[query_id], kind="stable")[:limit]
        )
        if np.isfinite(scores[query_id, item_id])
    ]


def collect_hits(hits_df):
    return collect_sorted_tuples(hits_df, "query_id", "hit_rank", "item_id", "score")


def reference_connected_components(adjacency):
    labels = np.arange(len(adjacency))
    for _ in range(len(adjacency)):
        labels = np.minimum(
            labels, np.where(adjacency, labels, len(adjacency)).min(axis=1)
        )
    return labels


@pytest.mark.parametrize("min_score", [0.2, 0.9])
def test_similar_pairs_have_no_false_positives_and_high_recall(spark, min_score):
    vectors = make_clustered_vectors(600, 16)
    pairs_df = find_similar_pairs(make_vectors_df(spark, vectors), min_score)
    actual = collect_sorted_tuples(
        pairs_df.selectExpr("low.item_id AS low_id", "high.item_id", "score")
    )
    scores = round_scores(unit(vectors) @ unit(vectors).T)
    expected = {
        (*pair, scores[pair])
        for pair in zip(*np.nonzero(np.triu(scores >= min_score, 1)))
    }
    assert set(actual) <= expected
    assert len(actual) == len(set(actual)) >= 0.99 * len(expected)


@WITH_AND_WITHOUT_BROADCAST
def test_rank_fusion_matches_fusion_of_full_rankings(spark, configured, settings):
    k = np.resize([1, 3, 20], 12)
    ranking_params = {"one": (0, -np.inf), "other": (2, 0.1)}
    ranks, rankings = {}, {}
    for name, (seed, min_score) in ranking_params.items():
        items, queries = make_clustered_vectors(700, 5, seed), make_clustered_vectors(
            12, 5, seed + 1
        )
        ranks[name] = {
            (q, i): rank
            for q, rank, i, s in brute_force_top_k(queries, items, 700)
            if s >= min_score
        }
        rankings[name] = Ranking(
            make_vectors_df(spark, queries, "query_id", k=k),
            make_vectors_df(spark, items),
            min_score,
        )

    def fuse_ranks(query, item):
        item_ranks = [ranks[name].get((query, item)) for name in ranking_params]
        return -sum(1 / (60 + rank) for rank in item_ranks if rank), item, *item_ranks

    expected = [
        (query, position + 1, *hit[1:])
        for query in range(12)
        for position, hit in enumerate(
            sorted(fuse_ranks(query, item) for item in range(700))[: k[query]]
        )
    ]
    with configured(settings):
        assert (
            collect_sorted_tuples(
                reciprocal_rank_fusion(rankings),
                "query_id",
                "hit_rank",
                "item_id",
                *ranking_params,
            )
            == expected
        )


def test_connected_components_of_path_and_star_graphs(spark):
    path = np.random.default_rng(0).permutation(60).tolist()
    edges = [
        *zip(path, path[1:]),
        *[(500, n) for n in range(100, 400)],
        (900, 900),
        (3, 3),
    ]
    components_df = connected_components(
        spark.createDataFrame(edges * 2, "a long, b long")
    )
    expected = [(n, 0) for n in range(1, 60)] + [
        (n, 100) for n in [*range(101, 400), 500]
    ]
    assert collect_sorted_tuples(components_df) == expected


def test_skewed_cell_is_split_into_bounded_tiles_covering_each_pair_once(
    spark, configured
):
    df = spark.range(600).withColumn("cell", expr("if(id < 500, 'hot', string(id))"))

    def get_tile_shape(left, right):
        return pa.table({"height": [left.num_rows], "width": [right.num_rows]})

    with configured(SMALL_TILE_SETTINGS):
        tile_shapes = collect_sorted_tuples(
            cogroup_by_shuffle(
                df, "id", df, "id", get_tile_shape, "height long, width long"
            )
        )
    assert max(map(max, tile_shapes)) < 100
    assert sum(height * width for height, width in tile_shapes) == 500 * 500 + 100


def test_index_update_preserves_existing_cell_assignments(spark, tmp_path):
    vectors = np.random.default_rng(0).standard_normal((400, 6))
    SearchIndex.build(
        make_vectors_df(spark, vectors[:300]),
        str(tmp_path),
        k=3,
        recall=0.95,
        cell_rows=8,
    )
    index = SearchIndex(spark, str(tmp_path))
    members_before = collect_sorted_tuples(index.members.read().filter("item_id >= 20"))
    vectors[:10] *= -1
    upserts_df = make_vectors_df(spark, vectors).filter(
        "item_id < 10 OR item_id >= 300"
    )
    index.update(upserts_df, removed=spark.range(10, 20).toDF("item_id"))

    index = SearchIndex(spark, str(tmp_path))
    members_after = collect_sorted_tuples(
        index.members.read().filter("item_id BETWEEN 20 AND 299")
    )
    assert [row[:2] for row in members_after] == [row[:2] for row in members_before]
    assert all(
        f"{new[2]}/".startswith(f"{old[2]}/")
        for new, old in zip(members_after, members_before)
    )
    hits = collect_hits(
        index.search(make_vectors_df(spark, vectors, "query_id", k=[1] * 400))
    )
    assert [query for query, _, item, _ in hits if item != query] == list(range(10, 20))
    assert index.members.read().count() == 390


def test_index_has_high_recall_for_queries_between_clusters(spark, tmp_path):
    rng = np.random.default_rng(0)
    items = rng.normal(rng.standard_normal((100, 16)).repeat(20, axis=0), 0.01)
    queries = rng.standard_normal((200, 16))
    index = SearchIndex.build(
        make_vectors_df(spark, items), str(tmp_path), k=10, recall=0.98
    )
    hits = collect_hits(
        index.search(make_vectors_df(spark, queries, "query_id", k=[10] * 200))
    )
    assert len(set(hits) & set(brute_force_top_k(queries, items, 10))) >= 0.9 * 2000


def test_index_maintains_recall_after_adding_out_of_distribution_items(spark, tmp_path):
    rng = np.random.default_rng(0)
    clustered_vectors = rng.normal(
        rng.standard_normal((12, 16)).repeat(64, axis=0), 0.01
    )
    vectors = np.vstack([clustered_vectors, rng.standard_normal((2000, 16))])
    items_df = make_vectors_df(spark, vectors)
    queries = rng.standard_normal((200, 16))
    is_initial_item = col("item_id") < len(clustered_vectors)
    index = SearchIndex.build(
        items_df.filter(is_initial_item), str(tmp_path), k=10, recall=0.98
    )
    index.update(items_df.filter(~is_initial_item))
    hits = collect_hits(
        index.search(make_vectors_df(spark, queries, "query_id", k=[10] * 200))
    )
    true_positives = {hit[::2] for hit in hits} & {
        hit[::2] for hit in brute_force_top_k(queries, vectors, 10)
    }
    assert len(true_positives) >= 0.95 * 2000


def test_cell_size_stays_bounded_as_index_grows(spark, tmp_path):
    rng = np.random.default_rng(0)
    vectors = rng.normal(
        rng.standard_normal((300, 16))[rng.integers(300, size=20_400)], 0.4
    )
    items_df = make_vectors_df(spark, vectors[:20_200])
    queries = vectors[20_200:]
    index = SearchIndex.build(
        items_df.filter("item_id < 200"), str(tmp_path), k=10, recall=0.95
    )
    assert index.tree.levels
    index.update(items_df.filter("item_id >= 200"))
    cell_sizes_df = index.members.read().groupBy("cell").count()
    max_cell_size, total_items = cell_sizes_df.agg(
        F.max("count"), F.sum("count")
    ).first()
    assert max_cell_size <= 256 and total_items == 20_200
    hits = collect_hits(
        index.search(make_vectors_df(spark, queries, "query_id", k=[10] * 200))
    )
    expected = brute_force_top_k(queries, vectors[:20_200], 10)
    assert (
        len({hit[::2] for hit in hits} & {hit[::2] for hit in expected}) >= 0.9 * 2000
    )
