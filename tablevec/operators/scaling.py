"""Feature scaling to prevent large-magnitude features from dominating distances."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, lit, stddev_pop, when, zeroifnull

from tablevec.functions.numbers import signed_log

# Eigenvalues below this fraction of the largest are treated as zero.
_SINGULARITY_TOLERANCE = 1e-12


@dataclass(frozen=True)
class FeatureScaler:
    """Scales each feature to the z-score of sign(x) * ln(1 + |x|). Constant features scale to 0."""

    features: Sequence[str]
    means: Sequence[float]
    deviations: Sequence[float]

    @classmethod
    def fit(cls, df: DataFrame, features: Sequence[str]) -> FeatureScaler:
        """Compute the means and population standard deviations in a single aggregation."""
        log_features = [signed_log(col(name)) for name in features]
        # Merging partial moments can give a constant feature a tiny non-zero standard deviation.
        stddevs = [
            when(F.min(x) < F.max(x), stddev_pop(x)).otherwise(0.0)
            for x in log_features
        ]
        means = [zeroifnull(avg(x)) for x in log_features]
        return cls(list(features), *df.agg(array(*means), array(*stddevs)).first())

    def scores(self) -> list[Column]:
        """Return one z-score column per feature."""
        return [
            (signed_log(col(name)) - mean) / stddev if stddev else lit(0.0)
            for name, mean, stddev in zip(self.features, self.means, self.deviations)
        ]

    def vector(self) -> Column:
        """Return the z-scores as an array column."""
        return array(*self.scores())


def squared_mahalanobis_distance(df: DataFrame, features: Sequence[str]) -> Column:
    """Return each row's squared Mahalanobis distance from the mean, using signed-log features.

    Features are standardised first: the distance is unchanged, and the correlation matrix is much
    better conditioned than the covariance matrix. If it is singular, its pseudo-inverse is used.
    """
    z_scores = FeatureScaler.fit(df, features).scores()
    mean_products = [
        zeroifnull(avg(left * right)) for left in z_scores for right in z_scores
    ]
    correlation = np.reshape(
        df.agg(array(*mean_products)).first()[0], (len(z_scores), -1)
    )
    eigenvalues, eigenvectors = np.linalg.eigh(correlation)
    distance = lit(0.0)
    for eigenvalue, eigenvector in zip(eigenvalues.tolist(), eigenvectors.T.tolist()):
        if eigenvalue > _SINGULARITY_TOLERANCE * eigenvalues[-1]:
            distance += (
                sum(z * weight for z, weight in zip(z_scores, eigenvector)) ** 2
                / eigenvalue
            )
    return distance
