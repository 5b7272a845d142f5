"""Compact binary encoding for lists of longs that are shuffled repeatedly.

Lists are delta-encoded and stored as zigzag varints, with seven payload bits per byte. The encoding
is lossless for any list. Ascending lists and lists of small values take one to three bytes per
value instead of eight.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

_PAYLOAD_BITS = 7
_CONTINUATION_BIT = 1 << _PAYLOAD_BITS
_WIDTH_LIMITS = np.array(
    [_CONTINUATION_BIT**width for width in range(1, 10)], np.uint64
)


def packed_longs(values: Column | str) -> Column:
    """Pack an array column of longs into binary values. The arrays must not contain nulls."""
    # Marked nondeterministic so that the optimizer never duplicates or defers the UDF call.
    return arrow_udf(pack_longs, "binary").asNondeterministic()(values)


def pack_longs(lists: pa.Array) -> pa.Array:
    """Encode each list as one binary value."""
    values = lists.flatten().to_numpy()
    offsets = np.append(0, lists.value_lengths().to_numpy().cumsum())
    list_starts = offsets[offsets < len(values)]
    deltas = np.diff(values, prepend=0)
    deltas[list_starts] = values[list_starts]
    zigzag = ((deltas << 1) ^ (deltas >> 63)).view(np.uint64)
    widths = _WIDTH_LIMITS.searchsorted(zigzag, "right") + 1
    byte_offsets = np.append(0, widths.cumsum())
    shifts = (
        np.arange(byte_offsets[-1]) - byte_offsets[:-1].repeat(widths)
    ) * _PAYLOAD_BITS
    data = (zigzag.repeat(widths) >> shifts.view(np.uint64)).astype(
        np.uint8
    ) | _CONTINUATION_BIT
    data[byte_offsets[1:] - 1] -= _CONTINUATION_BIT
    buffers = [None, pa.py_buffer(byte_offsets[offsets]), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(lists), buffers).cast(
        pa.binary()
    )


def unpack_longs(packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Decode packed lists into a flat array of values and an array of list offsets."""
    lists = packed.to_pylist()
    data = np.frombuffer(b"".join(lists), np.uint8)
    ends = np.flatnonzero(data < _CONTINUATION_BIT)
    widths = np.diff(ends, prepend=-1)
    zigzag = data[ends].astype(np.uint64)
    for i in range(1, widths.max(initial=0)):
        pending = np.flatnonzero(widths > i)
        zigzag[pending] = (
            zigzag[pending] << _PAYLOAD_BITS
            | data[ends[pending] - i] - _CONTINUATION_BIT
        )
    prefix_sums = np.append(
        0, ((zigzag >> 1).view(np.int64) ^ -(zigzag & 1).view(np.int64)).cumsum()
    )
    offsets = ends.searchsorted(np.cumsum([0, *map(len, lists)]))
    return prefix_sums[1:] - prefix_sums[offsets[:-1]].repeat(np.diff(offsets)), offsets
