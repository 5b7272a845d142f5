"""A text embedder trained on the input corpus using latent semantic analysis (LSA).

Texts are represented as TF-IDF vectors over hashed tokens, and subspace iteration (Halko et al.,
SIAM Review 2011) finds the top singular vectors, which capture token co-occurrence. Feature hashing
bounds the model size regardless of vocabulary: one row per bucket, at most 16 MB with the defaults.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    array_prepend,
    arrow_udf,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    transform,
    when,
    xxhash64,
)

from tablevec.functions import matrices
from tablevec.functions.text import has_token, tokens
from tablevec.operators.fold import tree_aggregate
from tablevec.storage import materialize

BUCKETS = 2**16
MAX_DIMENSION = 256
MODEL_SCHEMA = "bucket int, vector array<float>, width int"

# Convergence threshold: stop once an iteration adds less than this fraction of explained variance.
_TOLERANCE = 0.002
_MAX_PASSES = 100

# Texts are multiplied by the model in chunks of about this many tokens to bound task memory.
_SLAB_WORDS = 2**17

# Scale of the fixed random vector added to each token's learned vector. It gives texts with only
# out-of-vocabulary tokens a non-zero embedding and has a negligible effect on other texts.
_OWN_WEIGHT = 1e-3


@dataclass(frozen=True)
class LearnedEmbedder:
    """Embeds text as the L2-normalised sum of its token vectors, with sublinear TF weighting."""

    buckets: np.ndarray
    vectors: np.ndarray
    # The number of buckets that tokens are hashed into.
    width: int

    @property
    def dimension(self) -> int:
        """The embedding dimension."""
        return self.vectors.shape[1]

    @classmethod
    def fit(
        cls, rows: DataFrame, text: str, dimension: int, width: int = BUCKETS
    ) -> LearnedEmbedder:
        """Fit the model on all tokens in the `text` column, without sampling."""
        if not 0 < dimension <= MAX_DIMENSION:
            raise ValueError(f"the dimension must be between 1 and {MAX_DIMENSION}")
        text_col = col(text)
        texts = materialize(
            rows.filter(has_token(text_col)).select(
                _words(text_col, width).alias("words")
            )
        )
        # Document frequency per bucket. Every text gets the sentinel bucket -1, so its count is
        # the total number of documents.
        doc_freqs = (
            texts.select(
                explode(array_prepend(array_distinct("words"), -1)).alias("bucket")
            )
            .groupBy("bucket")
            .count()
            .toArrow()
            .sort_by("bucket")
        )
        buckets = doc_freqs["bucket"].to_numpy()[1:]
        counts = doc_freqs["count"].to_numpy()
        if not len(buckets):
            return cls(buckets, np.zeros((0, dimension), np.float32), width)
        idf = np.log((1 + counts[0]) / (1 + counts[1:])) + 1
        basis = np.random.default_rng(0).standard_normal((len(buckets), dimension))
        basis, variance = np.linalg.qr(basis)[0], 0.0
        for _ in range(_MAX_PASSES):
            basis, singular_values, _ = np.linalg.svd(
                _multiply_by_gram_matrix(texts, buckets, idf, basis), False
            )
            basis = basis[:, singular_values > 1e-9 * singular_values[0]]
            prev_variance = variance
            variance = singular_values.sum()
            if variance - prev_variance <= _TOLERANCE * variance:
                break
        else:
            raise RuntimeError(f"the embedder has not settled in {_MAX_PASSES} passes")
        vectors = np.pad(
            basis * idf[:, None], [(0, 0), (0, dimension - basis.shape[1])]
        )
        return cls(buckets, vectors.astype(np.float32), width)

    @classmethod
    def from_frame(cls, model: DataFrame) -> LearnedEmbedder:
        """Load an embedder from a DataFrame produced by `to_frame`."""
        table = model.toArrow()
        if not table.num_rows:
            raise ValueError("the stored embedder has no words")
        vectors = matrices.to_matrix(table["vector"], np.float32)
        return cls(table["bucket"].to_numpy(), vectors, table["width"][0].as_py())

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Serialise the model as a DataFrame with one learned vector per hash bucket."""
        table = pa.table(
            {"bucket": self.buckets, "vector": matrices.to_list_array(self.vectors)}
        )
        return spark.createDataFrame(table).withColumn("width", lit(self.width))

    def embed(self, rows: DataFrame, text: str) -> DataFrame:
        """Add the `embedding` and `embed_error` columns required by the embedder interface."""

        @arrow_udf("array<double>")
        def embed_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            dimension, width = self.dimension, self.width
            # RandomState's stream is frozen across NumPy versions, which stored vectors depend on.
            noise = np.frombuffer(
                np.random.RandomState(0).bytes(width * dimension), np.int8
            )
            model = (noise.reshape(width, -1) + 0.5) * (
                _OWN_WEIGHT / 128 / dimension**0.5
            )
            model[self.buckets] += self.vectors
            for texts in batches:
                sums = [
                    matrices.sum_by_label(
                        model[bucket] * weight[:, None], doc_idx, num_docs
                    )
                    for num_docs, doc_idx, bucket, weight in _iter_term_frequencies(
                        texts
                    )
                ]
                yield matrices.to_list_array(
                    matrices.normalize_rows(np.concatenate(sums))
                )

        text_col = col(text)
        hashed_tokens = _words(coalesce(text_col, lit("")), self.width)
        return rows.withColumns(
            {
                "embedding": when(has_token(text_col), embed_tokens(hashed_tokens)),
                "embed_error": when(
                    text_col.isNotNull() & ~has_token(text_col),
                    "the text has no letter or digit",
                ),
            }
        )


def _words(text: Column, width: int) -> Column:
    return transform(
        tokens(text), lambda token: pmod(xxhash64(token), width).cast("int")
    )


def _iter_term_frequencies(
    texts: pa.ListArray,
) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (document count, document indices, buckets, log-scaled term frequencies) per chunk.

    The arrays have one entry per distinct (document, bucket) pair in the chunk.
    """
    chunk_ids = texts.value_lengths().to_numpy().cumsum() // _SLAB_WORDS
    _, starts, chunk_sizes = np.unique(chunk_ids, return_index=True, return_counts=True)
    for start, num_docs in zip(starts.tolist(), chunk_sizes.tolist()):
        chunk = texts.slice(start, num_docs)
        doc_idx = np.repeat(np.arange(num_docs), chunk.value_lengths().to_numpy())
        packed_keys = (doc_idx << 32) + chunk.flatten().to_numpy()
        unique_keys, term_counts = np.unique(packed_keys, return_counts=True)
        yield num_docs, *np.divmod(unique_keys, 2**32), np.log1p(term_counts)


def _multiply_by_gram_matrix(
    texts: DataFrame, buckets: np.ndarray, idf: np.ndarray, basis: np.ndarray
) -> np.ndarray:
    """Compute `A.T @ A @ basis`, where A is the row-normalised TF-IDF matrix of all texts."""

    def multiply_batch(batch: pa.RecordBatch) -> np.ndarray:
        total = np.zeros_like(basis)
        for num_docs, doc_idx, bucket, weight in _iter_term_frequencies(batch["words"]):
            term_idx = np.searchsorted(buckets, bucket)
            weight = weight * idf[term_idx]
            weight = (weight / np.sqrt(np.bincount(doc_idx, weight**2))[doc_idx])[
                :, None
            ]
            projected = matrices.sum_by_label(
                basis[term_idx] * weight, doc_idx, num_docs
            )
            total += matrices.sum_by_label(
                projected[doc_idx] * weight, term_idx, len(buckets)
            )
        return total

    return tree_aggregate(texts, multiply_batch, np.add, is_large=True)
