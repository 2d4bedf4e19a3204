"""A count-min sketch of 64-bit keys over a whole corpus, of a fixed size.

Every task counts its own keys; the partial sketches are cut into blocks, merged
block by block, and reduced to three classes a cell: once, several times, often.
A cell holds every key that falls into it, so a count is never too low: what the
sketch takes for single is single.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from eventlane.llm.text import bound_batches

#: Cells in all rows together; two bits each, so the broadcast is 32 MB, whatever the corpus.
#: Beyond about as many keys, cells fill up and the sketch tells fewer keys apart; users stay exact, but slower.
CELLS = 1 << 27
BLOCK = 1 << 20
#: Keys a task counts before it passes its counts on.
HELD = 1 << 20
OFTEN = 32

_MOST = (1 << 12) - 1


def cells(keys: np.ndarray, depth: int) -> list[np.ndarray]:
    """The cell of every key in each row of the sketch."""
    width = CELLS // depth
    return [((keys >> np.uint64(32 * (row % 2)) & np.uint64(0xFFFFFFFF)) % np.uint64(width)).astype(np.uint32) + np.uint32(row * width) for row in range(depth)]


def _pack(cell: np.ndarray, counts: np.ndarray) -> bytes:
    """Sorted cells of a block as gaps with their counts, all first bytes before all second ones.

    Gaps and counts are small, so most bytes are equal ones in a row, and the shuffle's compression removes them.
    """
    gaps = np.diff(cell % np.uint32(BLOCK), prepend=np.uint32(0))
    packed = gaps | np.minimum(counts, _MOST).astype(np.uint32) << np.uint32(20)
    return packed.view(np.uint8).reshape(-1, 4).T.tobytes()


def _unpack(raw: pa.Buffer) -> tuple[np.ndarray, np.ndarray]:
    packed = np.ascontiguousarray(np.frombuffer(raw, np.uint8).reshape(4, -1).T).view(np.uint32).ravel()
    return np.cumsum(packed % np.uint32(BLOCK)), packed >> np.uint32(20)


def _packed(held: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
    found = np.concatenate(held)
    found.sort()
    edges = np.searchsorted(found, np.arange(0, CELLS + 1, BLOCK, dtype=np.uint32))
    full = np.flatnonzero(np.diff(edges))
    packed = []
    for block in full:
        packed.append(_pack(*np.unique(found[edges[block] : edges[block + 1]], return_counts=True)))
    yield pa.RecordBatch.from_arrays([pa.array(full, pa.int32()), pa.array(packed, pa.binary())], ["block", "cells"])


def _merge(key: tuple[pa.Scalar, ...], parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(BLOCK, np.int64)
    for part in parts:
        for raw in part.column("cells"):
            cell, counts = _unpack(raw.as_buffer())
            total[cell] += counts
    bits = np.concatenate([np.packbits(total > 1), np.packbits(total > OFTEN)])
    yield pa.RecordBatch.from_arrays([pa.array([key[0].as_py()], pa.int32()), pa.array([bits.tobytes()])], ["block", "bits"])


def build(df: DataFrame, keys: Callable[[pa.RecordBatch], Iterable[np.ndarray]], depth: int) -> Broadcast:
    """Count the keys that ``keys`` takes from each batch of ``df``, and share the sketch with all tasks."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        size = 0
        for batch in batches:
            for part in keys(batch):
                held += cells(part, depth)
                size += len(part)
                if size > HELD:
                    yield from _packed(held)
                    held, size = [], 0
        if size:
            yield from _packed(held)

    bound_batches(df.sparkSession)
    parts = df.mapInArrow(count, "block int, cells binary")
    bits = np.zeros((2, CELLS // 8), np.uint8)
    size = BLOCK // 8
    for row in parts.groupBy("block").applyInArrow(_merge, "block int, bits binary").toLocalIterator():
        bits[:, row["block"] * size : (row["block"] + 1) * size] = np.frombuffer(row["bits"], np.uint8).reshape(2, size)
    return df.sparkSession.sparkContext.broadcast(bits)


def levels(bits: np.ndarray, keys: np.ndarray, depth: int) -> np.ndarray:
    """For every key 0 if it is single, 1 if it may repeat, 2 if it may be frequent: the least over the rows."""
    least = np.full(len(keys), 2, np.int8)
    for cell in cells(keys, depth):
        at, bit = cell >> np.uint32(3), np.uint8(7) - (cell & np.uint32(7)).astype(np.uint8)
        least = np.minimum(least, (bits[0][at] >> bit & 1).astype(np.int8) + (bits[1][at] >> bit & 1).astype(np.int8))
    return least
