"""Words, lines and their hashes for whole Arrow batches of text, in numpy.

A word is a maximal run of bytes other than space and the ASCII controls 9 to
13.  None of these bytes occurs inside a multi-byte UTF-8 character, so working
on bytes gives the same words as working on characters.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

#: Bytes of text hashed at once; bounds the memory of the temporary arrays.
BLOCK_BYTES = 1 << 19

#: Bytes of rows that Spark passes to a Python worker at once.
BATCH_BYTES = 4 << 20

_BASE = 0x9E3779B97F4A7C15
_BYTE_VALUES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)


def bound_batches(spark: SparkSession) -> None:
    """Have the session cut Arrow batches by bytes as well as by rows; a limit that it already has stays.

    By rows alone a batch is 10,000 texts of any length, held by Spark and by the worker.
    """
    limit = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(limit, None) is None:
        spark.conf.set(limit, BATCH_BYTES)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and each row's offsets; a null counts as empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def blocks(data: np.ndarray, offsets: np.ndarray, size: int = BLOCK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut rows into runs of about ``size`` bytes: first row, end row, bytes, offsets.

    A row is never cut; one longer than ``size`` forms a run of its own.
    """
    first, rows = 0, len(offsets) - 1
    while first < rows:
        end = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
        yield first, end, data[offsets[first] : offsets[end]], offsets[first : end + 1] - offsets[first]
        first = end


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and for each row the index of its first word (one more at the end)."""
    return spans(~SPACE[data], offsets)


def spans(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The same for runs of bytes that are ``inside``; a run ends with its row."""
    start, end = inside.copy(), inside.copy()
    start[1:] &= ~inside[:-1]
    end[:-1] &= ~inside[1:]
    edges = offsets[:-1][np.diff(offsets) > 0]
    start[edges] = inside[edges]
    end[edges[1:] - 1] = inside[edges[1:] - 1]
    starts = np.flatnonzero(start)
    return starts, np.flatnonzero(end) + 1, np.searchsorted(starts, offsets)


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    def powers(base: int) -> np.ndarray:
        out = np.full(size, base, np.uint64)
        out[0] = 1
        return np.cumprod(out, dtype=np.uint64)

    return powers(_BASE), powers(pow(_BASE, -1, 2**64))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that nearby ones differ in every bit."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _run_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    # A polynomial modulo 2**64 from running sums: the base is odd, so its powers can be divided out.
    power, inverse = _powers(max(BLOCK_BYTES, 1 << int(len(values)).bit_length()))
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * power[: len(values)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverse[starts] + np.asarray(ends - starts).astype(np.uint64))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of every span, equal for equal bytes wherever they stand."""
    return _run_hashes(_BYTE_VALUES[data], starts, ends)


def window_hashes(hashes: np.ndarray, starts: np.ndarray, width: int | np.ndarray) -> np.ndarray:
    """A 64-bit hash of the ``width`` entries from each of ``starts``."""
    return _run_hashes(hashes, starts, starts + width)


def windows(first_word: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """First words of all windows of ``width`` words that lie within one row, and how many each row has."""
    counts = np.maximum(np.diff(first_word) - width + 1, 0)
    return expand(first_word[:-1], counts), counts


def expand(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The numbers ``starts[i] .. starts[i] + counts[i] - 1`` for every i, one after the other."""
    ends = np.cumsum(counts)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - counts), counts)
