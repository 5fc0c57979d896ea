"""Bloom filters over a column of hashes, built in tasks and small enough to send to them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: Bits in a segment; the two bits of a hash lie in one segment.
SEGMENT = 1 << 16
SMALLEST, LARGEST = 1 << 20, 1 << 28


def filter_size(values: int) -> int:
    """Eight bits or more for each value, within fixed bounds.

    At the upper bound a filter takes 32 MB.  With more values than it is made for, it lets
    more through; those who use it confirm what it lets through, so results stay the same.
    """
    return min(LARGEST, max(SMALLEST, 1 << (8 * values).bit_length()))


def build_filters(hashes: DataFrame, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Two filters over the only column of ``hashes``, a long: what occurs, and what occurs twice.

    Every task sends each distinct hash of its rows once, as 32 bits, to the segment where it
    belongs.  A segment meets the parts task by task: what the first filter already holds goes
    into the second.  Nulls are left out.
    """
    shift = np.uint64(64 - (bits // SEGMENT).bit_length() + 1)
    name = hashes.columns[0]

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = [b[name].drop_null().to_numpy(zero_copy_only=False) for b in batches]
        value, count = np.unique(np.concatenate([*seen, np.zeros(0, np.int64)]).view(np.uint64), return_counts=True)
        segment, rest = (value >> shift).astype(np.int64), value.astype(np.uint32)
        first = np.flatnonzero(np.diff(segment, prepend=-1))
        bounds = np.append(first, len(rest))
        own = [slice(a, b) for a, b in zip(bounds, bounds[1:], strict=False)]
        once = [rest[s].tobytes() for s in own]
        twice = [rest[s][count[s] > 1].tobytes() for s in own]
        yield pa.RecordBatch.from_arrays(
            [pa.array(segment[first]), pa.array(once, pa.binary()), pa.array(twice, pa.binary())], ["segment", "once", "twice"])

    def merge(part: pa.Table) -> pa.Table:
        once, twice = np.zeros(SEGMENT, bool), np.zeros(SEGMENT, bool)
        for some, repeated in zip(part["once"], part["twice"], strict=True):
            low, high = halves(np.frombuffer(some.as_py(), np.uint32))
            again = once[low] & once[high]
            twice[low[again]] = twice[high[again]] = True
            once[low] = once[high] = True
            low, high = halves(np.frombuffer(repeated.as_py(), np.uint32))
            twice[low] = twice[high] = True
        return pa.table({"segment": part["segment"][:1], "once": pa.array([np.packbits(once).tobytes()], pa.binary()),
                         "twice": pa.array([np.packbits(twice).tobytes()], pa.binary())})

    schema = "segment long, once binary, twice binary"
    merged = hashes.mapInArrow(parts, schema).groupBy("segment").applyInArrow(merge, schema).toArrow()
    filters = np.zeros((2, bits // SEGMENT, SEGMENT // 8), np.uint8)
    for segment, *found in zip(*(merged[c].to_pylist() for c in ("segment", "once", "twice")), strict=True):
        filters[:, segment] = [np.frombuffer(f, np.uint8) for f in found]
    return filters[0], filters[1]


def halves(rest: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return rest & np.uint32(SEGMENT - 1), rest >> np.uint32(16)


def maybe_in(values: np.ndarray, bloom: np.ndarray) -> np.ndarray:
    """Whether each 64-bit hash may be in a filter; never false for those that are."""
    values = values.view(np.uint64)
    segment = (values >> np.uint64(64 - len(bloom).bit_length() + 1)).astype(np.int64)
    held = np.ones(len(values), bool)
    for place in halves(values.astype(np.uint32)):
        held &= (bloom[segment, place >> 3] >> (7 - (place & 7)).astype(np.uint8)) & 1 == 1
    return held
