"""A quality classifier for graded ratings: ordinal regression with a cumulative logit link.

A linear model over hashed text features assigns each text a score `s`. Ordered thresholds convert
it to P(grade >= g) = sigmoid(s - threshold[g]) (McCullagh, 1980), which yields an expected grade
and a tail probability to filter on.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit

from tablevec.llm.frames import (
    annotate_documents,
    draw,
    flat_map_batches,
    temp_column_name,
    text_or_empty,
)
from tablevec.llm.learning import minimize, sigmoid
from tablevec.llm.texts import (
    WHITESPACE_AND_PUNCTUATION,
    TokenizedBatch,
    lists_by_row,
    mix64,
    records,
    rolling_hashes,
    translate,
    to_utf8_buffer,
)

MAX_TRAINING_ROWS = 6000

_WORD_HASH_BITS = 20
_STEM_BYTES = (4, 6)
# Byte classes whose fractions are used as text statistics. All other bytes form one extra class.
_BYTE_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    ".,",
    string.punctuation,
    " ",
    "\n",
)
_NUM_TEXT_STATS = len(_BYTE_CLASSES) + 4
_NUM_BINS = 20
_NUM_FEATURES = 2**_WORD_HASH_BITS + _NUM_TEXT_STATS * _NUM_BINS
_REGULARIZATION = 0.003


@dataclass(frozen=True)
class QualityModel:
    """An ordinal model over the sorted training grades, with a threshold for all but the lowest."""

    grades: np.ndarray
    thresholds: np.ndarray
    weights: np.ndarray

    def tail_probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return P(grade >= g) for each text and each g in `grades`."""
        rows, features, values = extract_text_features(texts)
        scores = np.bincount(rows, self.weights[features] * values, len(texts))
        scores = np.where(np.bincount(rows, minlength=len(texts)) > 0, scores, -np.inf)
        return np.column_stack(
            [np.ones(len(texts)), sigmoid(scores[:, None] - self.thresholds)]
        )


def fit_quality_model(
    documents: DataFrame,
    ratings: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    steps: int = 200,
) -> QualityModel:
    """Train on at most `max_rows` rated documents, sampled by a hash of their id.

    `ratings` has `doc_id` and an integer `grade`, where higher is better. Ratings with a null value
    or no matching document are ignored. Identical ratings are deduplicated; conflicting ratings for
    the same document are all kept.
    """
    rated_df = ratings.select("doc_id", col("grade").cast("long")).dropna().distinct()
    rated_df = rated_df.join(documents.select("doc_id"), "doc_id", "left_semi")
    fraction = 2 * max_rows / max(rated_df.count(), 1)
    sampled_df = (
        rated_df.filter(draw("doc_id") < fraction)
        .orderBy(draw("doc_id"), "grade")
        .limit(max_rows)
    )
    texts_df = documents.select("doc_id", text_or_empty().alias("text"))

    def featurize_batch(batch: pa.RecordBatch) -> dict:
        rows, features, values = extract_text_features(batch["text"])
        return {
            "doc_id": batch["doc_id"],
            "grade": batch["grade"],
            "features": lists_by_row(rows, pa.array(features), len(batch)),
            "values": lists_by_row(rows, pa.array(values), len(batch)),
        }

    schema = "doc_id long, grade long, features array<int>, values array<float>"
    training_df = texts_df.join(broadcast(sampled_df), "doc_id")
    training_df = training_df.groupBy("doc_id", "grade").agg(
        F.max("text").alias("text")
    )
    table = flat_map_batches(training_df, featurize_batch, schema).toArrow()
    table = table.sort_by([("doc_id", "ascending"), ("grade", "ascending")])
    feature_counts = pc.list_value_length(table["features"]).to_numpy()
    rows = np.repeat(np.arange(len(table), dtype=np.int32), feature_counts)
    features, values = (
        pc.list_flatten(table[name]).to_numpy() for name in ("features", "values")
    )
    return train_ordinal_model(table["grade"].to_numpy(), rows, features, values, steps)


def grade_documents(
    documents: DataFrame,
    model: QualityModel,
    min_grade: int,
    min_probability: float = 0.5,
) -> DataFrame:
    """Add `expected_grade`, `tail_probability` (P(grade >= `min_grade`)) and the `kept` flag.

    Texts that are null, empty or contain no words get the model's lowest grade. The
    `min_probability` threshold is inclusive. A model trained on no ratings returns null predictions
    and keeps every row. Rows are scored independently, regardless of id, and no shuffle is required.
    """
    min_grade_index = np.flatnonzero(model.grades >= min_grade)[:1]

    def grade_batch(texts: pa.Array) -> pa.StructArray:
        if not len(model.grades):
            expected_grade = tail_probability = pa.nulls(len(texts), pa.float64())
        else:
            tail_probs = model.tail_probabilities(texts)
            expected_grade = (tail_probs @ np.diff(model.grades, prepend=0)).round(6)
            tail_probability = tail_probs[:, min_grade_index].sum(axis=1).round(6)
        return records(expected_grade=expected_grade, tail_probability=tail_probability)

    graded_df = annotate_documents(
        documents, lambda: grade_batch, "expected_grade double, tail_probability double"
    )
    meets_threshold = col("tail_probability") >= min_probability
    return graded_df.withColumn("kept", coalesce(meets_threshold, lit(True)))


def drop_low_quality(
    documents: DataFrame,
    model: QualityModel,
    min_grade: int,
    min_probability: float = 0.5,
) -> DataFrame:
    """Return the rows that `grade_documents` marks as `kept`, with their original columns."""
    temp_names = [
        name if name == "text" else temp_column_name() for name in documents.columns
    ]
    graded_df = grade_documents(
        documents.toDF(*temp_names), model, min_grade, min_probability
    )
    return graded_df.filter("kept").select(*temp_names).toDF(*documents.columns)


def extract_text_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sparse features as (row index, feature index, value) arrays.

    Texts without words have no features. Words and their stems are feature-hashed. Their value
    saturates from 0 towards 1 with term frequency, reaching 0.5 at one word in 200. Each text
    statistic is thermometer-encoded: it sets one feature for every bin edge it exceeds.
    """
    words = TokenizedBatch.of(pc.ascii_lower(texts), WHITESPACE_AND_PUNCTUATION)
    hashes = words.hashes()
    lengths = np.maximum(words.counts, 1)
    term_hashes = [
        hashes,
        *(
            mix64(words.hashes(stem_length) + stem_length)
            for stem_length in _STEM_BYTES
        ),
    ]
    term_rows = np.tile(words.runs(1)[0], len(term_hashes))
    rows, buckets, counts = _count_hashes(
        term_rows, np.concatenate(term_hashes), _WORD_HASH_BITS
    )
    trigram_rows, trigram_starts = words.runs(3)
    trigram_rows, _, trigram_counts = _count_hashes(
        trigram_rows, rolling_hashes(hashes, 3)[trigram_starts], 40
    )
    text_stats = np.column_stack(
        [
            np.sqrt(_byte_class_fractions(texts)),
            np.bincount(rows, minlength=len(texts)) / (len(term_hashes) * lengths),
            np.bincount(trigram_rows, trigram_counts - 1, len(texts)) / lengths,
            np.log2(lengths + 1) / 10,
        ]
    )
    active_bins = (text_stats[:, :, None] > np.arange(_NUM_BINS) / _NUM_BINS).reshape(
        len(texts), -1
    )
    stat_rows, bin_indices = np.nonzero(active_bins & (words.counts > 0)[:, None])
    values = np.concatenate(
        [counts / (counts + lengths[rows] / 200), np.ones(len(bin_indices))]
    )
    features = np.concatenate([buckets, 2**_WORD_HASH_BITS + bin_indices])
    rows = np.concatenate([rows, stat_rows])
    order = rows.argsort(kind="stable")
    return rows[order], features[order], values[order].astype(np.float32)


def train_ordinal_model(
    ratings: np.ndarray,
    rows: np.ndarray,
    features: np.ndarray,
    values: np.ndarray,
    steps: int,
) -> QualityModel:
    """Maximize the L2-penalized likelihood of `ratings`, given `extract_text_features` output."""
    grades, labels = np.unique(ratings, return_inverse=True)
    weights = np.zeros(_NUM_FEATURES, np.float32)
    if len(grades) < 2:
        return QualityModel(grades, np.zeros(0), weights)
    relevance = _feature_relevance(labels, rows, features)
    selected = np.flatnonzero(relevance)
    is_relevant = relevance[features] > 0
    rows, features = rows[is_relevant], features[is_relevant]
    values, columns = values[is_relevant] * relevance[features], selected.searchsorted(
        features
    )
    coefs = np.zeros(len(selected))
    threshold_params = np.zeros(len(grades) - 1)
    # Center the scores during training so the thresholds need not shift as the weights change.
    feature_means = np.bincount(columns, values, len(selected)) / len(labels)

    def compute_thresholds() -> np.ndarray:
        """Build the thresholds from the first value and the log gaps, which keeps them ordered."""
        return np.cumsum(
            np.append(threshold_params[0], np.exp(threshold_params[1:] / 10))
        )

    def compute_gradients() -> list[np.ndarray]:
        scores = (
            np.bincount(rows, coefs[columns] * values, len(labels))
            - coefs @ feature_means
        )
        cutpoints = np.concatenate([[-np.inf], compute_thresholds(), [np.inf]])
        p_at_least = sigmoid(scores - cutpoints[labels])
        p_above = sigmoid(scores - cutpoints[labels + 1])
        score_grad = p_at_least + p_above - 1
        gap_term = 1 / np.expm1(np.diff(cutpoints))[labels]
        cutpoint_grad = np.bincount(labels, 1 - p_at_least + gap_term)[1:]
        cutpoint_grad -= np.bincount(labels, p_above + gap_term)[:-1]
        threshold_param_grad = cutpoint_grad[::-1].cumsum()[::-1] * np.append(
            1, np.exp(threshold_params[1:] / 10) / 10
        )
        coef_grad = (
            np.bincount(columns, score_grad[rows] * values, len(selected))
            - score_grad.sum() * feature_means
        )
        return [coef_grad + _REGULARIZATION * coefs, threshold_param_grad]

    minimize([coefs, threshold_params], compute_gradients, steps, rate=1.0)
    weights[selected] = coefs * relevance[selected]
    return QualityModel(grades, compute_thresholds() + coefs @ feature_means, weights)


def _feature_relevance(
    labels: np.ndarray, rows: np.ndarray, features: np.ndarray
) -> np.ndarray:
    """Return how far each feature's strongest correlation with any grade exceeds chance level.

    Scaling features by this value penalizes the weights of the many uninformative words.
    """
    doc_freq = np.bincount(features, minlength=_NUM_FEATURES) / len(labels)
    max_corr = np.zeros(_NUM_FEATURES)
    for label in range(labels.max() + 1):
        has_label = labels == label
        joint_freq = np.bincount(
            features[has_label[rows]], minlength=_NUM_FEATURES
        ) / len(labels)
        std_product = np.sqrt(
            (doc_freq * (1 - doc_freq) + 2 / len(labels)) * has_label.var()
        )
        max_corr = np.maximum(
            max_corr, np.abs(joint_freq - doc_freq * has_label.mean()) / std_product
        )
    return np.maximum(max_corr - min(3 / np.sqrt(len(labels)), max_corr.max() / 2), 0)


def _count_hashes(
    rows: np.ndarray, hashes: np.ndarray, num_bits: int
) -> tuple[np.ndarray, ...]:
    """Return (row, hash, count) arrays of each row's distinct hashes, truncated to `num_bits`."""
    keys = (rows << num_bits) | (hashes >> (64 - num_bits)).view(np.int64)
    keys, counts = np.unique(keys, return_counts=True)
    return keys >> num_bits, keys & (2**num_bits - 1), counts


def _byte_class_fractions(texts: pa.Array) -> np.ndarray:
    num_classes = len(_BYTE_CLASSES) + 1
    class_by_byte = bytes(
        next(
            (
                class_id
                for class_id, chars in enumerate(_BYTE_CLASSES)
                if chr(byte) in chars
            ),
            num_classes - 1,
        )
        for byte in range(256)
    )
    data, offsets = to_utf8_buffer(texts)
    flat_indices = np.repeat(
        np.arange(len(texts)) * num_classes, np.diff(offsets)
    ) + translate(data, class_by_byte)
    counts = np.bincount(flat_indices, minlength=len(texts) * num_classes).reshape(
        -1, num_classes
    )
    return counts / np.maximum(np.diff(offsets), 1)[:, None]
