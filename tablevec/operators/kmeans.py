"""Euclidean and spherical k-means that fits several values of k in shared passes over the data.

Good clusterings need many restarts, which are expensive on a large table. A single pass therefore
reduces the data to a coreset of a few hundred weighted points, and the restarts run on the coreset.
Lloyd iterations over the full data then refine the best initialisation for every k together.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tablevec.functions import matrices
from tablevec.operators.fold import add_up, tree_aggregate
from tablevec.operators.tiles import schema_ddl

_SUMMARY_POINTS = 512
_RESTARTS = 10
_MAX_PASSES = 500

# Convergence threshold: stop once at most this fraction of rows would change cluster.
_SETTLED = 0.005

WeightedPoints = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class Clustering:
    """A fitted k-means model.

    Each row is assigned to the nearest of `centres`, and `means` holds the means of the resulting
    clusters. `cost` is the sum of squared distances from each row to its nearest mean. In spherical
    k-means, rows, centres and means are all normalised to unit length.
    """

    centres: Sequence[Sequence[float]]
    means: Sequence[Sequence[float]]
    cost: float
    spherical: bool

    def assign(self, points: DataFrame) -> DataFrame:
        """Replace `vector` with `cluster_id` and the `distance` and cosine `score` to its mean."""
        passthrough_df = points.drop("vector")
        passthrough_columns = passthrough_df.columns

        def assign_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            centres = np.array(self.centres)
            means = np.array(self.means)
            for batch in batches:
                rows = _batch_to_matrix(batch, self.spherical)
                labels = _assign_nearest_centre(rows, centres)[0]
                assigned_means = means[labels]
                cosines = np.einsum(
                    "ij,ij->i",
                    matrices.normalize_rows(rows),
                    matrices.normalize_rows(assigned_means),
                )
                yield pa.record_batch(
                    {
                        **{name: batch[name] for name in passthrough_columns},
                        "cluster_id": labels.astype(np.int32),
                        "distance": np.sqrt(
                            matrices.squared_norms(rows - assigned_means)
                        ),
                        "score": cosines,
                    }
                )

        assignment_schema = "cluster_id int, distance double, score double"
        return points.mapInArrow(
            assign_batches, f"{schema_ddl(passthrough_df)}, {assignment_schema}"
        )


def fit_kmeans(
    points: DataFrame, k_values: Sequence[int], spherical: bool = False
) -> dict[int, Clustering]:
    """Fit a model on the `vector` column for each k, scanning `points` once per iteration.

    Clusters are never empty, so a model has fewer than k if there are fewer than k distinct
    vectors. Raises RuntimeError if any model fails to converge.
    """
    vectors = points.select("vector")
    coreset = tree_aggregate(
        vectors,
        lambda batch: _build_coreset(
            _batch_to_matrix(batch, spherical), np.ones(batch.num_rows)
        ),
        lambda left, right: _build_coreset(*map(np.concatenate, zip(left, right))),
    )
    if coreset is None:
        return {k: Clustering([], [], 0.0, spherical) for k in k_values}
    # Maps each k that has not converged to (previous centres, current centres).
    pending = {k: (None, _init_centres(*coreset, k, spherical)) for k in k_values}
    converged: dict[int, Clustering] = {}
    for _ in range(_MAX_PASSES):
        for k, (sums, sizes, cost, reassigned) in _lloyd_pass(
            vectors, pending, spherical
        ).items():
            prev_centres, centres = pending.pop(k)
            if prev_centres is not None and reassigned <= _SETTLED * sizes.sum():
                converged[k] = Clustering(
                    prev_centres.tolist(), centres.tolist(), float(cost), spherical
                )
            else:
                pending[k] = (
                    centres[sizes > 0],
                    _cluster_means(sums, sizes, spherical),
                )
        if not pending:
            return {k: converged[k] for k in k_values}
    raise RuntimeError(
        f"{sorted(pending)} clusters have not settled in {_MAX_PASSES} passes"
    )


def _lloyd_pass(
    vectors: DataFrame, models: dict[int, tuple], spherical: bool
) -> dict[int, tuple]:
    """Return each model's cluster sums, cluster sizes, cost and number of reassigned rows."""

    def compute_stats(
        rows: np.ndarray, prev_centres: np.ndarray | None, centres: np.ndarray
    ) -> tuple:
        labels, sq_dists = _assign_nearest_centre(rows, centres)
        reassigned = (
            0
            if prev_centres is None
            else (_assign_nearest_centre(rows, prev_centres)[0] != labels).sum()
        )
        sums = matrices.sum_by_label(rows, labels, len(centres))
        return (
            sums,
            np.bincount(labels, minlength=len(centres)),
            sq_dists.sum(),
            reassigned,
        )

    def aggregate_batch(batch: pa.RecordBatch) -> dict[int, tuple]:
        rows = _batch_to_matrix(batch, spherical)
        return {k: compute_stats(rows, *model) for k, model in models.items()}

    def merge_stats(
        left: dict[int, tuple], right: dict[int, tuple]
    ) -> dict[int, tuple]:
        return {k: add_up(left[k], right[k]) for k in left}

    return tree_aggregate(vectors, aggregate_batch, merge_stats)


def _build_coreset(rows: np.ndarray, weights: np.ndarray) -> WeightedPoints:
    """Summarise all rows, including outliers, as at most `_SUMMARY_POINTS` weighted means."""
    index_by_row: dict[bytes, int] = {}
    first_indices = np.array(
        [index_by_row.setdefault(row.tobytes(), i) for i, row in enumerate(rows + 0.0)]
    )
    unique_indices = list(index_by_row.values())
    rows, weights = (
        rows[unique_indices],
        np.bincount(first_indices, weights)[unique_indices],
    )
    rng, num_rounds = np.random.default_rng(0), 16
    labels = np.zeros(len(rows), np.int64)
    sq_dists = np.full(len(rows), np.inf)
    for step in range(num_rounds):
        sample_weights = weights * sq_dists if step else weights
        sampled = _weighted_sample(
            rng,
            sample_weights if sample_weights.any() else weights,
            _SUMMARY_POINTS // num_rounds,
        )
        nearest, new_sq_dists = _assign_nearest_centre(rows, rows[sampled])
        labels = np.where(
            new_sq_dists < sq_dists, step * len(sampled) + nearest, labels
        )
        sq_dists = np.minimum(sq_dists, new_sq_dists)
    sums, sizes = _totals(rows, weights, labels)
    return _cluster_means(sums, sizes, False), sizes[sizes > 0]


def _init_centres(
    rows: np.ndarray, weights: np.ndarray, k: int, spherical: bool
) -> np.ndarray:
    """Return the lowest-cost centres from several greedy k-means++ runs on the coreset."""
    rng = np.random.default_rng(k)
    pairwise_sq_dists = matrices.squared_distances(rows, rows)
    np.fill_diagonal(pairwise_sq_dists, 0)

    def fit_once() -> tuple[float, np.ndarray]:
        seeds = _weighted_sample(rng, weights, 1).tolist()
        sq_dists = pairwise_sq_dists[seeds[0]]
        while len(seeds) < k and sq_dists.any():
            candidates = _weighted_sample(rng, weights * sq_dists, 8)
            seeds.append(
                candidates[
                    (
                        np.minimum(pairwise_sq_dists[candidates], sq_dists) @ weights
                    ).argmin()
                ]
            )
            sq_dists = np.minimum(pairwise_sq_dists[seeds[-1]], sq_dists)
        centres = _cluster_means(rows[seeds], np.ones(len(seeds)), spherical)
        labels = None
        for _ in range(_MAX_PASSES):
            prev_labels, (labels, sq_dists) = labels, _assign_nearest_centre(
                rows, centres
            )
            if np.array_equal(prev_labels, labels):
                break
            sums, sizes = _totals(rows, weights, labels)
            if np.count_nonzero(sizes) < len(centres):
                return np.inf, centres
            centres = _cluster_means(sums, sizes, spherical)
        return sq_dists @ weights, centres

    return min((fit_once() for _ in range(_RESTARTS)), key=lambda result: result[0])[1]


def _batch_to_matrix(batch: pa.RecordBatch, spherical: bool) -> np.ndarray:
    return (matrices.directions if spherical else matrices.to_matrix)(batch["vector"])


def _weighted_sample(
    rng: np.random.Generator, weights: np.ndarray, count: int
) -> np.ndarray:
    return rng.choice(len(weights), count, p=weights / weights.sum())


def _assign_nearest_centre(
    rows: np.ndarray, centres: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    sq_dists = matrices.squared_distances(rows, centres)
    return sq_dists.argmin(axis=1), sq_dists.min(axis=1)


def _totals(
    rows: np.ndarray, weights: np.ndarray, labels: np.ndarray
) -> WeightedPoints:
    sizes = np.bincount(labels, weights)
    return matrices.sum_by_label(rows * weights[:, None], labels, len(sizes)), sizes


def _cluster_means(sums: np.ndarray, sizes: np.ndarray, spherical: bool) -> np.ndarray:
    means = sums[sizes > 0] / sizes[sizes > 0, None]
    return matrices.normalize_rows(means) if spherical else means
