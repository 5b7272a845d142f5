"""Sliding-window SimHash fingerprints (Charikar, 2002) and Hamming distance search."""

from __future__ import annotations

import numpy as np

from tablevec.llm.texts import counts_to_offsets, expand_group_indices

MAX_WINDOW = 255

_NUM_BLOCKS = 4
_BLOCK_VALUES = np.arange(2**16, dtype=np.uint16)


class SlidingSimHash:
    """Computes 64-bit fingerprints of sliding windows over a sequence of feature hashes."""

    def __init__(self, features: np.ndarray):
        # Pack eight one-byte counters per uint64. Carries cancel when prefix sums are subtracted.
        bit_counts = (
            np.unpackbits(features.view(np.uint8)).view(np.uint64).reshape(-1, 8)
        )
        self._totals = np.zeros((len(features) + 1, 8), np.uint64)
        np.cumsum(bit_counts, axis=0, out=self._totals[1:])

    def fingerprints(
        self, window_size: int, starts: np.ndarray | None = None
    ) -> np.ndarray:
        """Return the bitwise majority of each window, or only of the windows at `starts`.

        `window_size` must not exceed 255.
        """
        if starts is None:
            starts = np.arange(len(self._totals) - window_size)
        bit_counts = self._totals.take(
            starts + window_size, axis=0
        ) - self._totals.take(starts, axis=0)
        return np.packbits(bit_counts.ravel().view(np.uint8) > window_size // 2).view(
            np.uint64
        )


class HammingIndex:
    """Finds all indexed fingerprints within `radius` bits (Norouzi, Punjani and Fleet, 2012).

    Fingerprints are split into four blocks. If two differ in at most `radius` bits, some block
    differs in at most `radius / 4` bits, so each block is indexed under all values within that
    distance.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int):
        self._radius = radius
        self._tables = []
        for block in range(min(_NUM_BLOCKS, radius + 1)):
            flip_masks = _BLOCK_VALUES[
                np.bitwise_count(_BLOCK_VALUES) <= (radius - block) // _NUM_BLOCKS
            ]
            keys = (_extract_block(fingerprints, block)[:, None] ^ flip_masks).ravel()
            postings = (keys.argsort(kind="stable") // len(flip_masks)).astype(np.int32)
            counts = np.bincount(keys, minlength=len(_BLOCK_VALUES)).astype(np.int32)
            self._tables.append(
                (counts, counts_to_offsets(counts).astype(np.int32), postings)
            )
        self._fingerprints = fingerprints

    def search(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the query and fingerprint indices of pairs within the radius. Pairs may repeat."""
        matches = []
        for block, (counts, starts, postings) in enumerate(self._tables):
            keys = _extract_block(queries, block).astype(np.intp)
            query_idx, offset = expand_group_indices(counts[keys])
            fingerprint_idx = postings[starts[keys[query_idx]] + offset]
            is_match = (
                np.bitwise_count(
                    queries[query_idx] ^ self._fingerprints[fingerprint_idx]
                )
                <= self._radius
            )
            matches.append([query_idx[is_match], fingerprint_idx[is_match]])
        query_idx, fingerprint_idx = np.concatenate(matches, axis=1)
        return query_idx, fingerprint_idx


def _extract_block(fingerprints: np.ndarray, block: int) -> np.ndarray:
    return fingerprints.view(np.uint16)[block::_NUM_BLOCKS]
