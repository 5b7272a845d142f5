"""Reciprocal rank fusion (Cormack et al., SIGIR 2009) without materializing the full rankings."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, struct, zeroifnull

from tablevec.functions import matrices
from tablevec.operators.search import Match, exact_search, rank_hits
from tablevec.operators.tiles import cross_apply
from tablevec.storage import materialize

# Smoothing constant that limits the influence of the top ranks.
_RRF_OFFSET = 60


@dataclass(frozen=True)
class Ranking:
    """A per-query ranking of all items scoring at least `min_score`, as in `operators.search`.

    Ids must be longs.
    """

    queries: DataFrame
    items: DataFrame
    min_score: float = -np.inf


def reciprocal_rank_fusion(rankings: Mapping[str, Ranking]) -> DataFrame:
    """Return each query's top `k` items by fused `score`, with an exact rank column per ranking.

    Given n rankings, an item outside the top n * (k + 60) - 60 of all of them scores lower than the
    k-th item of any one ranking. Only items within that depth are therefore candidates, and their
    ranks beyond it are computed by counting the higher-ranked items.
    """
    rankings = {
        name: replace(r, queries=materialize(r.queries), items=materialize(r.items))
        for name, r in rankings.items()
    }
    depth = len(rankings) * (col("k").cast("long") + _RRF_OFFSET) - _RRF_OFFSET

    def get_candidates(ranking: Ranking) -> DataFrame:
        overfetch_queries = ranking.queries.withColumns(
            {"wanted": col("k"), "k": depth}
        )
        hits = exact_search(overfetch_queries, ranking.items, Match(ranking.min_score))
        return hits.select("query_id", "item_id", col("wanted").alias("k"))

    candidates = materialize(
        reduce(DataFrame.union, map(get_candidates, rankings.values())).distinct()
    )
    fused = candidates
    for name, ranking in rankings.items():
        ranks = _compute_exact_ranks(ranking, candidates).withColumnRenamed(
            "rank", name
        )
        fused = fused.join(ranks, ["query_id", "item_id"], "left")
    score = sum(zeroifnull(1 / (_RRF_OFFSET + col(name))) for name in rankings)
    return rank_hits(fused.withColumn("score", score))


def _compute_exact_ranks(ranking: Ranking, candidates: DataFrame) -> DataFrame:
    """Rank candidates in two item scans: one to score them, one to count higher-ranked items."""

    def attach_to_queries(df: DataFrame, *columns: str) -> DataFrame:
        per_query = df.groupBy("query_id").agg(
            collect_list(struct(*columns)).alias("asked")
        )
        return materialize(ranking.queries.join(per_query, "query_id"))

    def scan_items(queries: DataFrame, kernel, result_ddl: str) -> DataFrame:
        schema = f"query_id long, item_id long, {result_ddl}"
        return cross_apply(
            ranking.items, "item_id", queries, "query_id", kernel, schema
        )

    scored = scan_items(
        attach_to_queries(candidates, "item_id"), _score_candidates, "score double"
    )
    eligible = scored.filter(col("score") >= ranking.min_score)
    counts = scan_items(
        attach_to_queries(eligible, "item_id", "score"),
        _count_higher_ranked_items,
        "ahead long",
    )
    return counts.groupBy("query_id", "item_id").agg((F.sum("ahead") + 1).alias("rank"))


def _score_candidates(items: pa.Table, queries: pa.Table) -> pa.Table:
    scores = matrices.round_scores(
        matrices.cosine_similarity_matrix(queries["vector"], items["vector"])
    )
    ids = items["item_id"].to_numpy()
    is_candidate = [
        np.isin(ids, candidates.values.field("item_id"))
        for candidates in queries["asked"]
    ]
    query_idx, item_idx = np.nonzero(is_candidate)
    columns = [
        queries["query_id"].take(query_idx),
        ids[item_idx],
        scores[query_idx, item_idx],
    ]
    return pa.table(columns, ["query_id", "item_id", "score"])


def _count_higher_ranked_items(items: pa.Table, queries: pa.Table) -> pa.Table:
    scores = matrices.round_scores(
        matrices.cosine_similarity_matrix(queries["vector"], items["vector"])
    )
    ids = items["item_id"].to_numpy()
    candidate_lists = queries["asked"].combine_chunks()
    counts = []
    for row, candidates in zip(scores, candidate_lists):
        cand_id, cand_score = (
            field.to_numpy()[:, None] for field in candidates.values.flatten()
        )
        counts.append(
            np.where(
                ids < cand_id, row >= cand_score, (row > cand_score) & (ids != cand_id)
            ).sum(axis=1)
        )
    query_ids = queries["query_id"].take(candidate_lists.value_parent_indices())
    columns = [
        query_ids,
        candidate_lists.flatten().field("item_id"),
        np.concatenate(counts),
    ]
    return pa.table(columns, ["query_id", "item_id", "ahead"])
