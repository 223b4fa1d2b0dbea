"""Filters of fixed size that tell which hashes may have occurred often.

Each hash falls on one of ``2**BITS`` positions, and the occurrences of a
position are counted up to a limit. The filter keeps one bit for each position:
whether it reached the limit. A hash that occurred that often is always found;
others may be found too, the more so the fuller the filter, so whoever uses it
counts again exactly what passes.

The positions are divided into segments. Tasks send, for each segment, only the
positions that occurred, and each segment is counted by itself, so no task ever
holds the counts of all. What is broadcast has at most ``2**BITS / 8`` bytes
(64 MB) whatever the size of the input.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

BITS = 29
SEGMENT_BITS = 19
SENT = pa.schema([("segment", pa.int32()), ("positions", pa.binary()), ("counts", pa.binary())])


def positions_of(hashes: np.ndarray) -> np.ndarray:
    return hashes >> np.uint64(64 - BITS)


class CountFilter:
    """Positions that reached the limit, as compressed bits of each segment."""

    def __init__(self, segments: dict[int, bytes]):
        self.segments, self.bits = segments, None

    def __getstate__(self) -> dict:
        return {"segments": self.segments, "bits": None}

    def passes(self, hashes: np.ndarray) -> np.ndarray:
        """Whether each hash may have occurred often."""
        if self.bits is None:  # unpacked once in each Python worker
            size = 1 << (SEGMENT_BITS - 3)
            self.bits = np.zeros(1 << (BITS - 3), np.uint8)
            for segment, packed in self.segments.items():
                self.bits[segment * size : (segment + 1) * size] = np.frombuffer(zlib.decompress(packed), np.uint8)
        at = positions_of(hashes)
        return (self.bits[at >> np.uint64(3)] >> (np.uint8(7) - (at & np.uint64(7)).astype(np.uint8))) & 1 > 0


def occurrences(hashes: np.ndarray, times: np.ndarray | None = None, most: int = 255) -> pa.RecordBatch:
    """What a task sends: per segment the positions of ``hashes`` and how often
    they occurred, ``most`` standing for more."""
    at = positions_of(hashes).astype(np.uint32)
    if times is None:
        at, n = np.unique(at, return_counts=True)
    else:
        order = np.argsort(at, kind="stable")
        at, first = np.unique(at[order], return_index=True)
        n = np.add.reduceat(times[order], first) if len(first) else first
    n = np.minimum(n, most).astype(np.uint8)
    segment = (at >> np.uint32(SEGMENT_BITS)).astype(np.int32)
    within = at & np.uint32((1 << SEGMENT_BITS) - 1)
    ids, starts = np.unique(segment, return_index=True)
    parts = list(zip(starts, np.append(starts, len(at))[1:], strict=True))
    return pa.RecordBatch.from_arrays([pa.array(ids), pa.array([within[a:b].tobytes() for a, b in parts], pa.binary()), pa.array([n[a:b].tobytes() for a, b in parts], pa.binary())], schema=SENT)


def count_filter(rows: DataFrame, send: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], least: int) -> CountFilter:
    """Filter of the positions that occur ``least`` times or more (255 at most) in
    what ``send`` makes of ``rows`` by ``occurrences``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[int, np.ndarray] = {}
        for batch in batches:
            for segment, positions, n in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                held = counts.setdefault(segment, np.zeros(1 << SEGMENT_BITS, np.uint8))
                at = np.frombuffer(positions, np.uint32)
                held[at] = np.minimum(held[at] + np.frombuffer(n, np.uint8).astype(np.uint16), least)
        for segment, held in counts.items():
            often = held >= least
            if often.any():
                yield pa.RecordBatch.from_arrays([pa.array([segment], pa.int32()), pa.array([zlib.compress(np.packbits(often).tobytes(), 1)])], names=["segment", "bits"])

    sent = rows.mapInArrow(send, "segment int, positions binary, counts binary").repartition("segment")
    return CountFilter({r.segment: bytes(r.bits) for r in sent.mapInArrow(count, "segment int, bits binary").collect()})
