"""Partition shingle sets for a pigeonhole similarity join (Deng, Li, Wen and Feng, VLDB 2015).

Two similar sets differ in only a few shingles. If the shingles are hashed into more segments than
there are differences, at least one segment is identical in both sets. The number of segments
depends on the size band of the smaller set.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tablevec.llm.texts import (
    TokenizedBatch,
    counts_to_offsets,
    to_binary_array,
    expand_group_indices,
    mix64,
    records,
    rolling_hashes,
)

# The maximum set size of each band. Each bound is about 1.5 times the previous one.
_BAND_UPPER_BOUNDS = np.unique((1.5 ** np.arange(55)).astype(np.int64))
# Using more segments than the pigeonhole minimum lets a set skip high-frequency segments.
_SURPLUS_FACTOR = 1.15
_COLUMNS_PER_MATMUL = 4096


@dataclass(frozen=True)
class Segmentation:
    """Segmentation scheme for `width`-word shingle sets with a Jaccard threshold of `percent`."""

    percent: int = 80
    width: int = 5

    def __post_init__(self):
        if self.percent not in range(1, 101) or self.width < 1:
            raise ValueError(
                "percent must be a whole number from 1 to 100, and width at least 1"
            )

    def describe(self, texts: pa.Array) -> pa.StructArray:
        """Return the `size` and `digest` of each text's shingle set. Equal sets share a digest."""
        shingles, sizes = self._sets(texts)
        digests = [
            xxhash.xxh3_128_digest(shingles[start:end])
            for start, end in pairwise(counts_to_offsets(sizes))
        ]
        return records(size=sizes, digest=pa.array(digests, pa.binary()))

    def segments(self, batch: pa.RecordBatch) -> dict:
        """Return one row per segment of each set, for every band in which it may have a match.

        `visit` packs the set size and band into one integer to keep this large output compact.
        """
        shingles, sizes = self._sets(batch["text"])
        text_idx, band = self._bands(sizes)
        layout = self._cut(shingles, sizes, text_idx, band)
        return {
            "signature": layout.signatures.view(np.int64),
            "doc_id": batch["doc_id"].to_numpy()[text_idx][layout.visit],
            "visit": (sizes[text_idx] * len(_BAND_UPPER_BOUNDS) + band)[layout.visit],
        }

    def demands(self, packed_size_bands: pa.Array) -> pa.StructArray:
        """Return the pruning thresholds for the packed `visit` values from `segments`.

        A set has no match if, in each of its `bands`, `needed` segments occur in no other set.
        """
        size, band = np.divmod(packed_size_bands.to_numpy(), len(_BAND_UPPER_BOUNDS))
        upper_bound = _BAND_UPPER_BOUNDS[band]
        needed = (
            self._distance(
                size,
                np.where(size <= upper_bound, size * 100 // self.percent, upper_bound),
            )
            + 1
        )
        return records(
            size=size, bands=np.bincount(self._bands(size)[0]), needed=needed
        )

    def entries(self, batch: pa.RecordBatch) -> dict:
        """Like `segments`, plus a `shortened` row for each single-shingle deletion from a segment.

        A set is `indexed` only in its own band. Each segment provides two probe steps, and a set
        can skip `spare` of those steps and still find all matches no larger than itself.
        `empty` marks rows whose signature covers no shingles.
        """
        shingles, sizes = self._sets(batch["text"])
        text_idx, band = self._bands(sizes)
        layout = self._cut(shingles, sizes, text_idx, band)
        size = sizes[text_idx]
        upper_bound = _BAND_UPPER_BOUNDS[band]
        required_probes = self._distance(size, np.minimum(size, upper_bound)) + 1
        columns = {
            "doc_id": batch["doc_id"].to_numpy()[text_idx],
            "band": band,
            "indexed": size <= upper_bound,
            "spare": 2 * self._segment_count(band) - required_probes,
        }
        cell_idx = np.concatenate(
            [np.arange(len(layout.signatures)), layout.cell_of_shingle]
        )
        deletion_signatures = (
            layout.signatures[layout.cell_of_shingle] - layout.shingles
        )
        signatures = np.concatenate([layout.signatures, deletion_signatures])
        shingle_counts = np.bincount(
            layout.cell_of_shingle, minlength=len(layout.signatures)
        )
        return {
            name: values[layout.visit[cell_idx]] for name, values in columns.items()
        } | {
            "segment": layout.segment[cell_idx],
            "shortened": np.arange(len(cell_idx)) >= len(layout.signatures),
            "empty": np.concatenate(
                [shingle_counts == 0, shingle_counts[layout.cell_of_shingle] == 1]
            ),
            "signature": signatures.view(np.int64),
        }

    def similar(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return similar pairs in `texts` and their Jaccard index, comparing words, not hashes."""
        words = TokenizedBatch.of(pc.ascii_lower(texts))
        padded, text_idx, starts = self._shingle_starts(words, words.ids + 1)
        shingle_bytes = (
            padded[starts[:, None] + np.arange(self.width)].ravel().view(np.uint8)
        )
        byte_offsets = np.arange(len(starts) + 1) * self.width * padded.itemsize
        shingle_ids = (
            to_binary_array(shingle_bytes, byte_offsets)
            .dictionary_encode()
            .indices.to_numpy()
        )
        packed_keys = np.sort(shingle_ids.astype(np.int64) * len(texts) + text_idx)
        shingle_ids, text_idx = np.divmod(
            packed_keys[np.diff(packed_keys, prepend=-1) > 0], len(texts)
        )
        sizes = np.bincount(text_idx, minlength=len(texts))
        is_shared = np.bincount(shingle_ids)[shingle_ids] > 1
        text_idx = text_idx[is_shared]
        column = np.cumsum(np.diff(shingle_ids[is_shared], prepend=-1) > 0) - 1
        intersection = np.zeros((len(texts), len(texts)), np.int64)
        chunk_idx, column = np.divmod(column, _COLUMNS_PER_MATMUL)
        for start, end in pairwise(counts_to_offsets(np.bincount(chunk_idx))):
            incidence = np.zeros((len(texts), column[end - 1] + 1), np.float32)
            incidence[text_idx[start:end], column[start:end]] = 1
            intersection += (incidence @ incidence.T).astype(np.int64)
        union = sizes[:, None] + sizes - intersection
        left, right = np.nonzero(
            np.triu((100 * intersection >= self.percent * union) & (union > 0), 1)
        )
        return left, right, intersection[left, right] / union[left, right]

    def _shingle_starts(
        self, words: TokenizedBatch, values: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return `values` zero-padded after each text, and each shingle's text index and start."""
        padded = np.insert(values, np.repeat(words.bounds[1:], self.width - 1), 0)
        text_idx, offset = expand_group_indices(
            np.maximum(words.counts - self.width + 1, words.counts > 0)
        )
        return (
            padded,
            text_idx,
            words.bounds[text_idx] + text_idx * (self.width - 1) + offset,
        )

    def _sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct shingle hashes, concatenated, and the count per text."""
        words = TokenizedBatch.of(pc.ascii_lower(texts))
        padded, text_idx, starts = self._shingle_starts(words, words.hashes())
        shingles = rolling_hashes(padded, self.width)[starts]
        for start, end in pairwise(counts_to_offsets(np.bincount(text_idx))):
            shingles[start:end].sort()
        is_new = np.ones(len(shingles), bool)
        is_new[1:] = (shingles[1:] != shingles[:-1]) | (text_idx[1:] != text_idx[:-1])
        return shingles[is_new], np.bincount(text_idx[is_new], minlength=len(texts))

    def _distance(self, size: np.ndarray, other_size: np.ndarray) -> np.ndarray:
        """Return the maximum size of the symmetric difference of similar sets of these sizes."""
        return (size + other_size) * (100 - self.percent) // (100 + self.percent)

    def _segment_count(self, band: np.ndarray) -> np.ndarray:
        upper_bound = _BAND_UPPER_BOUNDS[band]
        return (
            self._distance(upper_bound, upper_bound * 100 // self.percent)
            * _SURPLUS_FACTOR
        ).astype(np.int64) + 2

    def _bands(self, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pair each non-empty set with every band from its smallest possible match's to its own."""
        min_band = _BAND_UPPER_BOUNDS.searchsorted(-(-sizes * self.percent // 100))
        text_idx, offset = expand_group_indices(
            (_BAND_UPPER_BOUNDS.searchsorted(sizes) - min_band + 1) * (sizes > 0)
        )
        return text_idx, min_band[text_idx] + offset

    def _cut(
        self, shingles, sizes, text_idx: np.ndarray, band: np.ndarray
    ) -> _SegmentLayout:
        segment_counts = self._segment_count(band)
        pair_idx, offset = expand_group_indices(sizes[text_idx])
        pair_shingles = shingles[counts_to_offsets(sizes)[text_idx][pair_idx] + offset]
        cell_idx = counts_to_offsets(segment_counts)[pair_idx] + (
            (pair_shingles >> 34).view(np.int64) * segment_counts[pair_idx] >> 30
        )
        pair_idx, segment = expand_group_indices(segment_counts)
        signatures = mix64((band[pair_idx] << 40 | segment).view(np.uint64))
        np.add.at(signatures, cell_idx, pair_shingles)
        return _SegmentLayout(pair_idx, segment, signatures, pair_shingles, cell_idx)


@dataclass(frozen=True)
class _SegmentLayout:
    """Flattened segments, with one cell per segment of each (set, band) pair.

    `visit` is each cell's pair index. A cell's signature is a sum over its shingle hashes.
    """

    visit: np.ndarray
    segment: np.ndarray
    signatures: np.ndarray
    shingles: np.ndarray
    cell_of_shingle: np.ndarray
