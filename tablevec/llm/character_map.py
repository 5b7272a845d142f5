"""Apply the normalisation rules (precompiled character map) of a SentencePiece model.

`tokenizers` can read these rules too, but applies them per grapheme and by shortest match. That
drops accents and leaves Hangul letters uncomposed, so its ids would differ from the model's own.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from tablevec.llm.texts import counts_to_offsets, to_binary_array, to_utf8_buffer

# Bit masks for a unit of the double-array trie that stores the rules in the model file.
_LABEL = 0x800000FF
_ENDS_RULE = 0x100
_FAR_OFFSET = 0x200
_VALUE = 0x7FFFFFFF


def apply_character_map(rules: bytes, texts: pa.Array) -> pa.Array:
    """Apply the rules from left to right by longest match. Null is treated as empty."""
    trie_bytes = int.from_bytes(rules[:4], "little")
    trie = np.frombuffer(rules, "<u4", trie_bytes // 4, 4)
    replacements = rules[4 + trie_bytes :]
    data, offsets = to_utf8_buffer(texts)
    source = data.tobytes()
    parts = []
    starts = []
    length_deltas = []
    cursor = 0
    for start, end, target in _find_longest_matches(trie, data, offsets).tolist():
        if start >= cursor:
            replacement = replacements[target : replacements.index(0, target)]
            parts += source[cursor:start], replacement
            starts.append(start)
            length_deltas.append(len(replacement) - (end - start))
            cursor = end
    normalized = np.frombuffer(b"".join([*parts, source[cursor:]]), np.uint8)
    new_offsets = (
        offsets + counts_to_offsets(length_deltas)[np.searchsorted(starts, offsets)]
    )
    return to_binary_array(normalized, new_offsets).view(pa.large_string())


def _find_longest_matches(
    trie: np.ndarray, data: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return (start, end, replacement offset) for the longest match at each character, if any.

    The trie traversal is vectorised over all start positions.
    """
    ends, targets = np.zeros((2, len(data)), np.int64)
    start = np.flatnonzero((data & 0xC0) != 0x80)
    max_length = offsets[offsets.searchsorted(start, "right")] - start
    node = np.repeat(_child_offsets(trie[:1]), len(start))
    length = 0
    while len(start):
        byte = data[start + length]
        unit = trie[node ^ byte]
        node = node ^ byte ^ _child_offsets(unit)
        length = length + 1
        is_prefix = (unit & _LABEL) == byte
        is_match = is_prefix & ((unit & _ENDS_RULE) > 0)
        matched = start[is_match]
        ends[matched], targets[matched] = (
            matched + length,
            trie[node[is_match]] & _VALUE,
        )
        is_active = is_prefix & (max_length > length)
        start = start[is_active]
        max_length = max_length[is_active]
        node = node[is_active]
    matched = np.flatnonzero(ends)
    return np.column_stack([matched, ends[matched], targets[matched]])


def _child_offsets(units: np.ndarray) -> np.ndarray:
    """Decode the relative offset from each trie unit to its children."""
    return (units >> 10) << ((units & _FAR_OFFSET) >> 6)
