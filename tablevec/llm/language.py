"""Language identification with a byte-level convolutional neural network.

Each text is split into fixed-length windows. The network embeds each byte, applies convolutional
filters of several widths, max-pools each filter over the window and ends in a softmax layer. A
text's probabilities are the mean over all its windows, weighted by their length in bytes.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, length, lit, map_from_arrays

from tablevec.llm.frames import (
    annotate_documents,
    draw,
    flat_map_batches,
    text_or_empty,
)
from tablevec.llm.learning import minimize, softmax
from tablevec.llm.texts import (
    to_binary_array,
    expand_group_indices,
    records,
    to_utf8_buffer,
)

UNDETERMINED = "und"
MAX_TRAINING_ROWS = 8000

_WINDOW_BYTES = 128
_FILTER_WIDTHS = (1, 2, 3, 5)
_FILTERS_PER_WIDTH = 16
_EMBEDDING_DIM = 8
_MAX_FILTER_WIDTH = max(_FILTER_WIDTHS)
_PADDING_BYTE = 0xFF
_MAX_LANGUAGES = 1000
_TRAINING_WINDOWS_PER_TEXT = 8
_WINDOWS_PER_STEP = 64
_WINDOWS_PER_MATMUL = 16


@dataclass(frozen=True)
class LanguageModel:
    """Language labels and network weights. Narrow filters are zero-padded to the maximum width."""

    languages: list[str]
    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return the most likely language of each text and its probability."""
        probs = np.zeros((len(texts), len(self.languages) + 1))
        if self.languages:
            windows, text_indices, window_lengths = _split_into_windows(texts)
            # Use small chunks so activations stay in the CPU cache between convolution and pooling.
            pooled = np.empty((len(windows), self.filters.shape[1]), np.float32)
            for start in range(0, len(windows), _WINDOWS_PER_MATMUL):
                chunk = slice(start, start + _WINDOWS_PER_MATMUL)
                pooled[chunk] = self._responses(self._patches(windows[chunk])).max(
                    axis=0
                )
            window_weights = (
                window_lengths / np.bincount(text_indices, window_lengths)[text_indices]
            )
            np.add.at(
                probs[:, 1:],
                text_indices,
                self._classify(pooled)[1] * window_weights[:, None],
            )
            probs[~_has_letter(texts)] = 0
        predictions = pa.array([UNDETERMINED, *self.languages]).take(
            probs.argmax(axis=1)
        )
        return records(
            lang_pred=predictions, score=probs.max(axis=1).clip(0, 1).round(4)
        )

    def weights(self) -> list[np.ndarray]:
        """Return the trainable parameters."""
        return [
            self.embedding,
            self.filters,
            self.filter_bias,
            self.output,
            self.output_bias,
        ]

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Compute the gradients of the mean cross-entropy loss, in the same order as `weights`."""
        rows = np.arange(len(windows))
        patches = self._patches(windows)
        activations = self._responses(patches)
        max_positions = activations.argmax(axis=0)
        hidden, logit_grad = self._classify(activations.max(axis=0))
        logit_grad[rows, labels] -= 1
        logit_grad /= len(windows)
        pooled_grad = (logit_grad @ self.output.T) * (hidden > 0)
        filter_grad = (
            np.einsum("wfp,wf->pf", patches[max_positions, rows[:, None]], pooled_grad)
            * _filter_mask()
        )
        patch_bytes = windows[
            rows[:, None, None],
            max_positions[:, :, None] + np.arange(_MAX_FILTER_WIDTH),
        ].ravel()
        patch_grads = (pooled_grad[:, :, None] * self.filters.T).reshape(
            -1, _EMBEDDING_DIM
        )
        embedding_grad = np.column_stack(
            [np.bincount(patch_bytes, grad, 256) for grad in patch_grads.T]
        )
        return [
            embedding_grad,
            filter_grad,
            pooled_grad.sum(axis=0),
            hidden.T @ logit_grad,
            logit_grad.sum(axis=0),
        ]

    def _patches(self, windows: np.ndarray) -> np.ndarray:
        """Extract embedding patches of the maximum filter width, indexed by (position, window)."""
        embedded = self.embedding.take(windows, axis=0).reshape(len(windows), -1)
        patches = sliding_window_view(
            embedded, _MAX_FILTER_WIDTH * _EMBEDDING_DIM, axis=1
        )[:, ::_EMBEDDING_DIM]
        return np.ascontiguousarray(patches.swapaxes(0, 1))

    def _responses(self, patches: np.ndarray) -> np.ndarray:
        activations = patches.reshape(-1, patches.shape[2]) @ self.filters
        return activations.reshape(*patches.shape[:2], -1)

    def _classify(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden = np.maximum(pooled + self.filter_bias, 0)
        return hidden, softmax(hidden @ self.output + self.output_bias)


def fit_language_model(
    labelled_df: DataFrame, max_rows: int = MAX_TRAINING_ROWS, steps: int = 600
) -> LanguageModel:
    """Train on the `text` and `lang` of at most `max_rows` rows, sampled equally per language.

    Rows are sampled by a hash of their text, and each contributes up to eight evenly spaced windows.
    Rows with a null language or no letters are ignored. If no rows remain, the model has no
    languages.
    """
    input_df = labelled_df.select(
        text_or_empty().alias("text"), col("lang").cast("string")
    ).dropna()
    lang_counts = dict(
        input_df.groupBy("lang").count().limit(_MAX_LANGUAGES + 1).collect()
    )
    if len(lang_counts) > _MAX_LANGUAGES:
        raise ValueError(f"lang has more than {_MAX_LANGUAGES} values")
    fractions = [max_rows / len(lang_counts) / count for count in lang_counts.values()]
    fraction_by_lang = map_from_arrays(lit(list(lang_counts)), lit(fractions)).cast(
        "map<string,double>"
    )
    sampled_df = input_df.withColumn(
        "draw", draw("text") / fraction_by_lang[col("lang")]
    ).filter("draw < 1")
    windows_df = flat_map_batches(
        sampled_df,
        _extract_training_windows,
        "draw double, lang string, windows binary",
    )
    windows_df = windows_df.filter(length("windows") > 0).distinct()
    table = windows_df.orderBy("draw", "lang").limit(max_rows).toArrow()
    data, offsets = to_utf8_buffer(table["windows"].combine_chunks())
    languages, labels = np.unique(
        np.array(table["lang"].to_pylist(), object), return_inverse=True
    )
    labels = np.repeat(labels, np.diff(offsets) // _WINDOW_BYTES)
    return train_network(
        languages.tolist(), data.reshape(-1, _WINDOW_BYTES), labels, steps
    )


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred` and its probability `score`, predicted from the full text only.

    The language is `und`, with score 0, if the text is null or has no letters, or if the model has
    no languages. Ties are broken by language name, ascending. Rows are classified independently,
    regardless of id, and no shuffle is required.
    """
    return annotate_documents(
        documents, lambda: model.predict, "lang_pred string, score double"
    )


def train_network(
    languages: list[str], windows: np.ndarray, labels: np.ndarray, steps: int
) -> LanguageModel:
    """Train the network on byte windows, where `labels` are indices into `languages`."""
    rng = np.random.default_rng(0)
    mask = _filter_mask()

    def sample_normal(*shape: int) -> np.ndarray:
        return rng.standard_normal(shape, np.float32)

    model = LanguageModel(
        languages,
        embedding=sample_normal(256, _EMBEDDING_DIM) / 2,
        filters=sample_normal(*mask.shape) * mask / np.sqrt(mask.sum(axis=0)),
        filter_bias=np.zeros(mask.shape[1], np.float32),
        output=sample_normal(mask.shape[1], len(languages)) / 10,
        output_bias=np.zeros(len(languages), np.float32),
    )

    def compute_gradients() -> list[np.ndarray]:
        batch_indices = rng.integers(len(windows), size=_WINDOWS_PER_STEP)
        # Randomly truncate some windows to simulate short texts and the last window of a text.
        keep_mask = np.arange(_WINDOW_BYTES) < rng.integers(
            8, 2 * _WINDOW_BYTES, (len(batch_indices), 1)
        )
        return model.gradients(
            np.where(keep_mask, windows[batch_indices], _PADDING_BYTE),
            labels[batch_indices],
        )

    if len(languages) > 1:
        minimize(model.weights(), compute_gradients, steps, rate=0.02)
    return model


def _filter_mask() -> np.ndarray:
    """Return a mask that is 1 within each filter's width and 0 in its padding."""
    widths = np.repeat(_FILTER_WIDTHS, _FILTERS_PER_WIDTH)
    return (
        np.arange(_MAX_FILTER_WIDTH * _EMBEDDING_DIM)[:, None] < widths * _EMBEDDING_DIM
    ).astype(np.float32)


def _has_letter(texts: pa.Array) -> np.ndarray:
    return pc.match_substring_regex(texts, r"\p{L}").to_numpy(zero_copy_only=False)


def _split_into_windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return padded byte windows, with the text index and unpadded length of each.

    Consecutive windows overlap by one byte less than the maximum filter width.
    """
    data, offsets = to_utf8_buffer(pc.utf8_lower(texts))
    stride = _WINDOW_BYTES - _MAX_FILTER_WIDTH + 1
    text_indices, window_indices = expand_group_indices(-(-np.diff(offsets) // stride))
    starts = offsets[text_indices] + window_indices * stride
    window_lengths = np.minimum(offsets[text_indices + 1] - starts, _WINDOW_BYTES)
    windows = sliding_window_view(np.pad(data, (0, _WINDOW_BYTES)), _WINDOW_BYTES)[
        starts
    ]
    windows[np.arange(_WINDOW_BYTES) >= window_lengths[:, None]] = _PADDING_BYTE
    return windows, text_indices, window_lengths


def _extract_training_windows(batch: pa.RecordBatch) -> dict:
    windows, text_indices, _ = _split_into_windows(batch["text"])
    offsets = text_indices.searchsorted(np.arange(len(batch) + 1))
    window_counts = np.diff(offsets)
    sample_counts = np.minimum(window_counts, _TRAINING_WINDOWS_PER_TEXT) * _has_letter(
        batch["text"]
    )
    rows, sample_indices = expand_group_indices(sample_counts)
    sampled = windows[
        offsets[rows]
        + (2 * sample_indices + 1) * window_counts[rows] // (2 * sample_counts[rows])
    ]
    packed = to_binary_array(
        sampled.ravel(), rows.searchsorted(np.arange(len(batch) + 1)) * _WINDOW_BYTES
    )
    return {"draw": batch["draw"], "lang": batch["lang"], "windows": packed}
