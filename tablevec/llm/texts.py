"""Batches of texts as flat NumPy arrays of bytes, words and hashes, for use inside tasks."""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

WHITESPACE = b" \t\n\v\f\r"
WHITESPACE_AND_PUNCTUATION = WHITESPACE + string.punctuation.encode()

_ROW_BYTES = 64
# The multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)


def iter_batch_slices(texts: pa.Array, size: int = 2**19) -> Iterator[slice]:
    """Runs of whole texts of about `size` bytes, which bound a task's working memory."""
    sizes = (
        pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + _ROW_BYTES
    )
    cuts = np.flatnonzero(np.diff(np.cumsum(sizes) // size, prepend=-1))
    return (slice(start, end) for start, end in pairwise([*cuts.tolist(), len(texts)]))


def to_utf8_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes end to end, and the bounds of each text among them. Null counts as empty."""
    binary = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = binary.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(binary) + 1, binary.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def to_binary_array(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The inverse of `utf8`, as binary values."""
    buffers = [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def translate(data: np.ndarray, table: bytes) -> np.ndarray:
    """Look every byte up in a table of 256, several times faster than by indexing."""
    return np.frombuffer(data.tobytes().translate(table), np.uint8)


def count_code_points(
    data: np.ndarray, origins: np.ndarray, places: np.ndarray
) -> np.ndarray:
    """The number of characters between the byte offsets `origins` and `places`."""
    trailing = np.flatnonzero((data & 0xC0) == 0x80)
    return (
        places
        - origins
        - (trailing.searchsorted(places) - trailing.searchsorted(origins))
    )


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Where consecutive groups of the given sizes begin, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def expand_group_indices(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For consecutive groups of the given sizes, each member's group and its place in it."""
    group = np.repeat(np.arange(len(counts)), counts)
    return group, np.arange(len(group)) - counts_to_offsets(counts)[group]


def records(**fields) -> pa.StructArray:
    """Arrays of one length as an array of structs."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def lists_by_row(rows: np.ndarray, values: pa.Array, row_count: int) -> pa.ListArray:
    """One list per row, from values whose `rows` ascend."""
    return pa.ListArray.from_arrays(rows.searchsorted(np.arange(row_count + 1)), values)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit integers one to one."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIER_1
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIER_2
    return values ^ (values >> 31)


def rolling_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash of every `width` consecutive values, by where they start."""
    count = max(len(hashes) - width + 1, 0)
    combined = np.zeros(count, np.uint64)
    for offset in range(width):
        combined *= _GOLDEN_GAMMA
        combined += hashes[offset : offset + count]
    return mix64(combined)


@dataclass(frozen=True)
class TokenizedBatch:
    """The words of a batch of texts, end to end.

    Text `i` has the words `bounds[i]` up to `bounds[i + 1]`. `starts` and `ends` are offsets into
    the bytes that `utf8` gives. Equal words have equal `ids`, which index `vocabulary`.
    """

    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    ids: np.ndarray
    vocabulary: pa.Array

    @classmethod
    def of(cls, texts: pa.Array, separators: bytes = WHITESPACE) -> TokenizedBatch:
        """Take as words the runs of bytes other than `separators`."""
        data, bounds = to_utf8_buffer(texts)
        inside = translate(
            data, bytes(byte not in separators for byte in range(256))
        ).view(bool)
        joined = np.zeros(len(data) + 1, bool)
        joined[1:-1] = inside[1:] & inside[:-1]
        joined[bounds] = False
        starts = np.flatnonzero(inside & ~joined[:-1])
        ends = np.flatnonzero(inside & ~joined[1:]) + 1
        letters = np.frombuffer(data.tobytes().translate(None, separators), np.uint8)
        coded = to_binary_array(
            letters, counts_to_offsets(ends - starts)
        ).dictionary_encode()
        ids = coded.indices.to_numpy()
        return cls(starts.searchsorted(bounds), starts, ends, ids, coded.dictionary)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def hashes(self, stem: int | None = None) -> np.ndarray:
        """A 64-bit hash of each word, or of its first `stem` bytes, the same in every batch."""
        words = pc.binary_slice(self.vocabulary, 0, stem) if stem else self.vocabulary
        distinct = words.to_numpy(zero_copy_only=False)
        hashed = np.fromiter(
            map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct)
        )
        return hashed[self.ids]

    def text_of(self, places: np.ndarray) -> np.ndarray:
        """The text that holds each of the given words."""
        return self.bounds.searchsorted(places, "right") - 1

    def runs(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """The text and the first word of every `width` consecutive words within one text."""
        text, place = expand_group_indices(np.maximum(self.counts - width + 1, 0))
        return text, self.bounds[text] + place
