"""Byte-level BPE: texts to token ids by a table of merge ranks, and back.

The split pattern cuts a text into pieces, and each piece is merged on its own.
A segment tree over the byte positions of a piece holds the rank of every pair
of neighbouring tokens; its root is the leftmost pair of least rank.  A merge
changes three leaves, so it costs a few steps for each level of the tree.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlane.llm.text import bound_batches, expand

#: Letters come first because most pieces are words; no other part can match where they do.
PATTERN = r""" ?\p{L}+|'s|'t|'re|'ve|'m|'ll|'d| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Pieces a worker remembers the ids of, about.  Beyond that it forgets all and starts anew.
REMEMBERED = 400_000
#: Longer pieces are merged one by one, shorter ones many at once.
TOGETHER = 64
#: Bytes of padded pieces merged at once; each takes about a hundred bytes of working memory.
TREE_BYTES = 1 << 18

_NONE = np.int64(1) << 62


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ranks from a local rank file of ``base64 rank`` lines."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines) if token}


class Merger:
    """Token ids of pieces under a rank table."""

    def __init__(self, ranks: dict[bytes, int]):
        self.bytes_to_id = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        pairs = {}
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    pairs[left << 32 | right] = rank
        self.pairs = pairs
        self.keys = np.array(sorted(pairs) or [-1], np.int64)
        self.merged = np.array([pairs.get(int(k), 0) for k in self.keys], np.int64)

    def encode(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """How many ids each piece has, and the ids of all pieces one after the other."""
        lengths = np.array([len(p) for p in pieces], np.int64)
        order, sizes, ids = [], [], []
        low = 1
        for width in (4, 8, 16, 32, TOGETHER):
            chosen = np.flatnonzero((lengths >= low) & (lengths <= width))
            step = TREE_BYTES // width
            for at in range(0, len(chosen), step):
                part = chosen[at : at + step]
                found = self._together([pieces[i] for i in part], lengths[part], width)
                order.append(part)
                sizes.append(found[0])
                ids.append(found[1])
            low = width + 1
        for i in np.flatnonzero(lengths > TOGETHER):
            ids.append(self._alone(pieces[i]))
            order.append([i])
            sizes.append([len(ids[-1])])
        if not ids:
            return lengths, np.zeros(0, np.int32)
        order, sizes, flat = np.concatenate(order), np.concatenate(sizes), np.concatenate(ids)
        back = np.argsort(order)
        return sizes[back], flat[expand((np.cumsum(sizes) - sizes)[back], sizes[back])]

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where((left >= 0) & (right >= 0) & (self.keys[at] == key), self.merged[at], _NONE >> 8)

    def _together(self, pieces: list[bytes], sizes: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Pieces of at most ``width`` bytes, a tree for each; all take their next merge at once.

        A leaf is ``rank * width + position``, so the least one is the leftmost of least rank.
        """
        count = len(pieces)
        raw = np.frombuffer(b"".join(p.ljust(width, b"\0") for p in pieces), np.uint8).reshape(count, width)
        at = np.arange(width)
        ids = np.full((count, width + 2), -1, np.int64)  # two columns more: what follows the last token
        ids[:, :width] = np.where(at < sizes[:, None], self.bytes_to_id[raw], -1)
        after = np.minimum(np.tile(np.arange(1, width + 3), (count, 1)), width + 1)
        before = np.tile(np.arange(-1, width + 1), (count, 1))
        tree = np.empty((count, 2 * width), np.int64)
        tree[:, width:] = self._rank(ids[:, :width], ids[:, 1 : width + 1]) * width + at
        for node in range(width - 1, 0, -1):
            tree[:, node] = np.minimum(tree[:, 2 * node], tree[:, 2 * node + 1])

        def put(rows: np.ndarray, position: np.ndarray, rank: np.ndarray) -> None:
            node = position + width
            tree[rows, node] = rank * width + position
            for _ in range(width.bit_length() - 1):
                node = node >> 1
                tree[rows, node] = np.minimum(tree[rows, 2 * node], tree[rows, 2 * node + 1])

        none = _NONE >> 8
        live = np.arange(count)
        while True:
            live = live[tree[live, 1] < none]
            if not len(live):
                break
            here, rank = tree[live, 1] % width, tree[live, 1] // width
            right = after[live, here]
            following = after[live, right]
            ids[live, here], ids[live, right] = rank, -1
            after[live, here] = following
            before[live, following] = here
            put(live, right, np.full(len(live), none))
            put(live, here, self._rank(rank, ids[live, following]))
            inner = before[live, here] >= 0
            rows, left = live[inner], before[live, here][inner]
            put(rows, left, self._rank(ids[rows, left], rank[inner]))
        flat = ids[:, :width]
        kept = flat >= 0
        return kept.sum(axis=1), flat[kept].astype(np.int32)

    def _alone(self, piece: bytes) -> np.ndarray:
        """One piece of any length, by a tree of plain integers."""
        size = len(piece)
        width = 1 << (size - 1).bit_length()
        ids = self.bytes_to_id[np.frombuffer(piece, np.uint8)].tolist() + [-1, -1]
        after, before = list(range(1, size + 3)), list(range(-1, size + 1))
        none, get = int(_NONE >> 8), self.pairs.get
        tree = [none * width] * (2 * width)
        for i in range(size - 1):
            tree[width + i] = get(ids[i] << 32 | ids[i + 1], none) * width + i
        for node in range(width - 1, 0, -1):
            tree[node] = min(tree[2 * node], tree[2 * node + 1])

        def put(position: int, rank: int) -> None:
            node = position + width
            tree[node] = rank * width + position
            while node > 1:
                node >>= 1
                least = min(tree[2 * node], tree[2 * node + 1])
                if tree[node] == least:
                    break
                tree[node] = least

        while tree[1] < none:
            rank, here = divmod(tree[1], width)
            right = after[here]
            following = min(after[right], size)
            ids[here], ids[right] = rank, -1
            after[here], before[following] = following, here
            put(right, none)
            put(here, get(rank << 32 | ids[following], none) if ids[following] >= 0 else none)
            if before[here] >= 0:
                put(before[here], get(ids[before[here]] << 32 | rank, none))
        return np.array([i for i in ids if i >= 0], np.int32)


class _Numbered(dict):
    """Numbers pieces from 0 in the order they are first asked for."""

    def __missing__(self, piece: str) -> int:
        self[piece] = number = len(self)
        return number


class Encoder:
    """Whole texts to ids, remembering the pieces seen before."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = PATTERN):
        self.merger = Merger(ranks)
        self.split = regex.compile(pattern, regex.V1).findall
        self.forget()

    def forget(self) -> None:
        self.known = _Numbered()
        self.sizes = np.zeros(0, np.int64)
        self.starts = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.int32)

    def encode(self, texts: list[str | None]) -> pa.Array:
        if len(self.known) > REMEMBERED:
            self.forget()
        before = len(self.known)
        pieces = [self.split(t) if t else [] for t in texts]
        at = np.fromiter(map(self.known.__getitem__, chain.from_iterable(pieces)), np.int64)
        if len(self.known) > before:
            sizes, ids = self.merger.encode([p.encode() for p in islice(self.known, before, None)])
            self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(sizes) - sizes])
            self.sizes = np.concatenate([self.sizes, sizes])
            self.ids = np.concatenate([self.ids, ids])
        sizes = self.sizes[at]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        rows = np.cumsum([0, *map(len, pieces)])
        return pa.ListArray.from_arrays(pa.array(ends[rows], pa.int32()), pa.array(self.ids[expand(self.starts[at], sizes)]))


@lru_cache(maxsize=1)
def _encoder(shared, pattern: str) -> Encoder:
    return Encoder(shared.value, pattern)


def _runs(batch: pa.Array, size: int = 1 << 20) -> Iterator[pa.Array]:
    """Slices of about ``size`` bytes of text."""
    lengths = np.cumsum(pc.fill_null(pc.binary_length(batch), 0).to_numpy(zero_copy_only=False))
    at = 0
    while at < len(batch):
        end = max(at + 1, int(np.searchsorted(lengths, (lengths[at - 1] if at else 0) + size, "right")))
        yield batch.slice(at, end - at)
        at = end


def encode(text: Column, ranks: dict[bytes, int], spark: SparkSession, pattern: str = PATTERN) -> Column:
    """Token ids of a text as an array of int; a null text counts as empty.

    No special tokens are known: their names in a text are ordinary text.
    """
    bound_batches(spark)
    shared = spark.sparkContext.broadcast(ranks)  # the vocabulary: a fixed size

    def ids(batch: pa.Array) -> pa.Array:
        encoder = _encoder(shared, pattern)
        parts = [encoder.encode(part.to_pylist()) for part in _runs(batch)]
        return pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int32()))

    return F.arrow_udf(ids, "array<int>")(text)


def decode(ids: Column, ranks: dict[bytes, int], spark: SparkSession) -> Column:
    """The bytes that token ids stand for; ids of a cut text may end within a character.  Null ids give no bytes."""
    shared = spark.sparkContext.broadcast(ranks)

    def join(batch: pa.Array) -> pa.Array:
        tokens, starts, sizes = _token_bytes(shared)
        batch = pc.fill_null(batch, pa.scalar([], batch.type))
        at = batch.flatten().to_numpy(zero_copy_only=False)
        rows = np.concatenate([[0], np.cumsum(pc.list_value_length(batch).to_numpy(zero_copy_only=False))])
        out = []
        for first, end in zip(rows[:-1], rows[1:]):
            own = at[first:end]
            out.append(tokens[expand(starts[own], sizes[own])].tobytes())
        return pa.array(out, pa.binary())

    return F.arrow_udf(join, "binary")(ids)


@lru_cache(maxsize=1)
def _token_bytes(shared) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    by_id = {i: t for t, i in shared.value.items()}
    table = [by_id.get(i, b"") for i in range(max(by_id) + 1)]
    sizes = np.array([len(t) for t in table], np.int64)
    return np.frombuffer(b"".join(table), np.uint8), np.cumsum(sizes) - sizes, sizes


def with_tokens(df: DataFrame, ranks: dict[bytes, int], text: str = "text") -> DataFrame:
    """Add ``token_ids`` and ``decoded``, the bytes the ids decode to."""
    spark = df.sparkSession
    return df.withColumn("token_ids", encode(F.col(text), ranks, spark)).withColumn("decoded", decode(F.col("token_ids"), ranks, spark))
