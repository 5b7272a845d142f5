"""Sparse suffix arrays over words, for use inside tasks.

A passage is any `length` consecutive words. Its anchor is the start of its seed, the run of a few
words with the least hash (a minimiser; Roberts et al., 2004). The anchor depends on the passage's
words alone, so equal passages have it in the same place, and only suffixes at anchors are needed.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tablevec.llm.texts import TokenizedBatch, rolling_hashes

UNIQUE, FIRST, LATER = 0, 1, 2

_SEED_WORDS = 12


@dataclass(frozen=True)
class Anchors:
    """Each anchor's word and seed, and the `count` passages from word `first` on that choose it."""

    place: np.ndarray
    seed: np.ndarray
    first: np.ndarray
    count: np.ndarray

    @classmethod
    def of(
        cls, words: TokenizedBatch, length: int, seeds: np.ndarray | None = None
    ) -> Anchors:
        """The anchors of all passages, or only those with one of the given `seeds`."""
        width = min(_SEED_WORDS, length)
        hashes = rolling_hashes(words.hashes(), width)
        # The low half carries the position, which also makes the leftmost of equal seeds win.
        least = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
        covered, choices = 1, length - width + 1
        while covered < choices:
            step = min(covered, choices - covered)
            least = np.minimum(least[:-step], least[step:])
            covered = covered + step
        starts = words.runs(length)[1]
        chosen = least[starts].astype(np.uint32).astype(np.int64)
        changes = np.flatnonzero(np.diff(chosen, prepend=-1))
        place = chosen[changes]
        count = np.diff(changes, append=len(starts))
        seed = hashes[place].view(np.int64)
        wanted = slice(None) if seeds is None else np.isin(seed, seeds)
        return cls(place[wanted], seed[wanted], starts[changes][wanted], count[wanted])


def classify_passages(
    words: TokenizedBatch, before: np.ndarray, length: int
) -> np.ndarray:
    """Tell which passages around some anchors are `UNIQUE`, the `FIRST` of equals or `LATER`.

    Each text of `words` spans the passages of one anchor, which has `before` words before it, and
    the texts are in corpus order. The result has a row per text and a column per passage.

    The suffixes are sorted and compared with their neighbours, which extends the matches to the
    right; the same on the reversed words before them extends them to the left. Passages are equal
    if their anchors are in one run of neighbours in both orders.
    """
    anchors = words.bounds[:-1] + before
    most_before = length - min(_SEED_WORDS, length)
    rightwards = _SortedRuns(words, anchors[:, None] + np.arange(length))
    leftwards = _SortedRuns(words, anchors[:, None] - np.arange(1, most_before + 2))
    passages = words.counts - length + 1
    states = np.full((len(anchors), most_before + 1), UNIQUE, np.int8)
    for back in range(most_before + 1):
        rows = np.flatnonzero((back <= before) & (before - back < passages))
        kinds = rightwards.agreeing(length - back) * len(anchors) + leftwards.agreeing(
            back
        )
        _, first, kind, copies = np.unique(kinds[rows], True, True, True)
        repeated = np.where(first[kind] == np.arange(len(rows)), FIRST, LATER)
        states[rows, before[rows] - back] = np.where(copies[kind] > 1, repeated, UNIQUE)
    return states


class _SortedRuns:
    """The words at `places`, a row per text, in sorted order with their common prefix lengths."""

    def __init__(self, words: TokenizedBatch, places: np.ndarray):
        inside = (places >= words.bounds[:-1, None]) & (places < words.bounds[1:, None])
        runs = np.where(inside, words.ids.take(places, mode="clip"), -1)
        self._order = runs.view(f"V{runs.strides[0]}").ravel().argsort()
        runs = runs[self._order]
        self._common = np.logical_and.accumulate(runs[1:] == runs[:-1], axis=1).sum(
            axis=1
        )

    def agreeing(self, depth: int) -> np.ndarray:
        """A number per row, equal for rows that agree in their first `depth` words."""
        numbers = np.zeros(len(self._order), np.int64)
        numbers[self._order[1:]] = np.cumsum(self._common < depth)
        return numbers
