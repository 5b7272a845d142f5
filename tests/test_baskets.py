"""Test basket similarity against brute force, including popular items and a very large basket."""

import numpy as np
import pyarrow as pa
import pytest

from tablevec.functions.matrices import round_scores
from tablevec.functions.packing import pack_longs, unpack_longs
from tablevec.operators import baskets
from tablevec.operators.baskets import find_nearest_baskets, recommend_items
from tablevec.operators.tiles import TILE_ROWS_SETTING
from tests.support import collect_sorted_tuples


@pytest.mark.parametrize("popular_owners", [12, 1000])
def test_nearest_baskets_match_brute_force_for_any_popularity_threshold(
    spark, configured, popular_owners
):
    owner_items = np.random.default_rng(0).random((300, 200)) < 0.6 / np.arange(1, 201)
    owner_items[0], owner_items[1:100] = True, owner_items[1]
    overlap_counts = owner_items.astype(int) @ owner_items.T
    sizes = np.maximum(owner_items.sum(axis=1), 1)
    np.fill_diagonal(overlap_counts, 0)
    scores = round_scores(overlap_counts / np.sqrt(np.outer(sizes, sizes)))
    expected = [
        (owner, rank + 1, peer, row[peer])
        for owner, row in enumerate(scores)
        for rank, peer in enumerate(np.argsort(-row, kind="stable")[:5])
        if row[peer]
    ]
    owner_items_df = spark.createDataFrame(
        pa.table(list(np.nonzero(owner_items)), ["owner", "item"])
    )
    with configured({TILE_ROWS_SETTING: "50"}):
        neighbors_df = find_nearest_baskets(owner_items_df, 5, popular_owners)
        assert (
            collect_sorted_tuples(
                neighbors_df, "owner", "hit_rank", "peer", "similarity"
            )
            == expected
        )


def test_packed_lists_are_compact_and_lossless():
    lists = [
        [],
        [2**63 - 1, -(2**63), 0, -1, 64],
        [],
        list(range(10**12, 10**12 + 5000, 5)),
        [],
    ]
    packed = pack_longs(pa.array([[7], *lists])[1:])
    values, offsets = unpack_longs(packed)
    assert [part.tolist() for part in np.split(values, offsets[1:-1])] == lists
    assert len(packed[3].as_py()) < 1010


def test_recommendations_match_brute_force_across_tiers_and_batches(
    spark, configured, monkeypatch
):
    rng = np.random.default_rng(1)
    owner_items = rng.random((60, 80)) < rng.random((60, 1)) * rng.random(80)
    owner_items[0], owner_items[:, 0] = True, True
    sizes = owner_items.sum(axis=1)
    scores = round_scores(
        owner_items.astype(int) @ owner_items.T / np.sqrt(np.outer(sizes, sizes))
    )
    np.fill_diagonal(scores, 0)
    expected = []
    for owner, row in enumerate(scores):
        peers = np.argsort(-row, kind="stable")[:5]
        item_scores = (
            np.rint(row[peers] * 1e6) @ owner_items[peers] * ~owner_items[owner] / 1e6
        )
        items = [
            item
            for item in np.argsort(-item_scores, kind="stable")[:3]
            if item_scores[item]
        ]
        expected.append(
            (owner, sizes[owner], list(peers), items, list(item_scores[items]))
        )
    owner_items_df = spark.createDataFrame(
        pa.table(list(np.nonzero(owner_items)), ["owner", "item"])
    )
    monkeypatch.setattr(baskets, "_FIRST_TIER", 3)
    with configured({"spark.sql.execution.arrow.maxRecordsPerBatch": "4"}):
        assert (
            collect_sorted_tuples(
                recommend_items(
                    owner_items_df, find_nearest_baskets(owner_items_df, 5, 25), 3
                )
            )
            == expected
        )
