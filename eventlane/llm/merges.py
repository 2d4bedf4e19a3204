"""Texts to token ids and back by a tokenizer file: byte-level BPE with a list of merges.

A text is cut into pieces, and each piece starts as one token for each byte.  The
leaves of a segment tree hold the ranks of the pairs of neighbouring tokens; its
root names the leftmost pair of lowest rank.  Joining it changes three leaves and
the few nodes above them.  A piece is done when no pair is left that can be joined.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlane.llm.bpe import PATTERN
from eventlane.llm.text import bound_batches

#: Beyond so many pieces a worker forgets those that its present texts don't have.
REMEMBERED = 400_000
#: Characters of texts that are cut into pieces at once.
STRETCH = 1 << 20
#: Bytes of pieces merged at once, about; each takes some fifty bytes of working memory.
TOGETHER = 1 << 18
#: Children of a node of the segment tree.
CHILDREN = 8

_CHANGE = regex.compile(r"(?<=\S) (?=\S)")


@dataclass(frozen=True)
class Tokenizer:
    """What a tokenizer file says: tokens, merges in the order of their ranks, and tokens that are found as a whole."""

    tokens: dict[int, bytes]
    merges: list[tuple[int, int, int]]
    whole: dict[str, int]


def _byte_names() -> dict[str, int]:
    """The characters that stand for bytes: printable ones for themselves, the others from 256 on in their order."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + n): b for n, b in enumerate(others)}


def read_tokenizer(path: str) -> Tokenizer:
    """Read a JSON tokenizer file.  Files with other steps than byte-level BPE are refused."""
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    model, cut = content["model"], content["pre_tokenizer"] or {}
    plain = model["type"] == "BPE" and cut.get("type") == "ByteLevel" and cut["use_regex"] and not cut["add_prefix_space"]
    odd = [name for name in ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges") if model.get(name)]
    if not plain or odd or content["normalizer"] or any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in content["added_tokens"]):
        raise ValueError(f"{path} describes more than byte-level BPE")
    names, ids = _byte_names(), model["vocab"]
    tokens = {i: bytes(map(names.__getitem__, token)) for token, i in ids.items() if all(c in names for c in token)}
    pairs = [pair if isinstance(pair, list) else pair.split(" ") for pair in model["merges"]]
    whole = {t["content"]: t["id"] for t in content["added_tokens"]}
    return Tokenizer(tokens | {i: t.encode() for t, i in whole.items()}, [(ids[a], ids[b], ids[a + b]) for a, b in pairs], whole)


class _Pieces(dict):
    """The ids of pieces, as bytes of int32, for all pieces that were learned."""

    def __init__(self, tokenizer: Tokenizer):
        self.of_byte = np.zeros(256, np.int64)
        for i, token in tokenizer.tokens.items():
            if len(token) == 1:
                self.of_byte[token[0]] = i
        self.whole = {name: np.int32(i).tobytes() for name, i in tokenizer.whole.items()}
        self.update(self.whole)
        pairs = np.array([left << 32 | right for left, right, _ in tokenizer.merges] or [-2], np.int64)
        self.joined = np.array([token for _, _, token in tokenizer.merges] or [-1], np.int64)
        self.order = np.argsort(pairs)
        self.pairs = pairs[self.order]
        self.none = len(pairs)

    def learn(self, pieces: set[str]) -> None:
        new = [p for p in pieces if p not in self]
        if len(self) + len(new) > REMEMBERED:
            # Only what is needed now and the tokens found as a whole stay.
            kept = {p: self[p] for p in pieces if p in self}
            self.clear()
            self.update(self.whole | kept)
        new.sort(key=len)
        data = [p.encode() for p in new]
        at = 0
        while at < len(new):
            # Pieces of like length are merged together, in rows of a bounded total size.
            end = min(len(new), at + max(1, TOGETHER // (4 * len(new[at]) + CHILDREN)))
            sizes, ids = self._merge(data[at:end])
            ends = 4 * np.cumsum(sizes)
            packed = ids.astype(np.int32).tobytes()
            for piece, first, last in zip(new[at:end], (ends - 4 * sizes).tolist(), ends.tolist()):
                self[piece] = packed[first:last]
            at = end

    def _leaves(self, left: np.ndarray, right: np.ndarray, place: np.ndarray, width: int) -> np.ndarray:
        """``rank * width + place`` of pairs of tokens: of equal ranks the leftmost is least."""
        pair = left << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pair, self.order[at], self.none) * width + place

    def _merge(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """How many ids each piece has, and all ids one after the other.

        Every piece is a row with a tree of its own, and all rows make their next merge at once.
        """
        sizes = np.array([len(p) for p in pieces])
        count, width = len(pieces), -(-int(sizes.max()) // CHILDREN) * CHILDREN
        raw = np.frombuffer(b"".join(p.ljust(width, b"\0") for p in pieces), np.uint8).reshape(count, width)
        places = np.arange(width + 1)
        # The last column stands for both ends of a piece; no pair has it.
        ids = np.full((count, width + 1), -1, np.int64)
        ids[:, :width] = np.where(places[:width] < sizes[:, None], self.of_byte[raw], -1)
        after, before = (np.tile(np.roll(places, turn), (count, 1)) for turn in (-1, 1))

        tree = [self._leaves(ids[:, :width], ids[:, 1:], places[:width], width)]
        while tree[-1].shape[1] > 1:
            below = tree[-1]
            spare = -below.shape[1] % CHILDREN
            if spare:
                below = tree[-1] = np.pad(below, ((0, 0), (0, spare)), constant_values=self.none * width + width)
            tree.append(below.reshape(count, -1, CHILDREN).min(axis=2))
        root = tree[-1][:, 0]

        live = np.flatnonzero(root < self.none * width)
        while len(live):
            rank, here = np.divmod(root[live], width)
            gone, first = after[live, here], before[live, here]
            following, token = after[live, gone], self.joined[rank]
            ids[live, here], ids[live, gone] = token, -1
            after[live, here], before[live, following] = following, here
            tree[0][live, gone] = self.none * width + gone
            tree[0][live, here] = self._leaves(token, ids[live, following], here, width)
            inner = first < width
            tree[0][live[inner], first[inner]] = self._leaves(ids[live, first], token, first, width)[inner]
            changed = [here, gone, np.where(inner, first, here)]
            for below, level in pairwise(tree):
                children = below.reshape(count, -1, CHILDREN)
                changed = [place // CHILDREN for place in changed]
                if level is tree[-1]:
                    level[live, 0] = children[live, 0].min(axis=1)
                else:
                    for node in changed:
                        level[live, node] = children[live, node].min(axis=1)
            live = live[root[live] < self.none * width]
        kept = ids >= 0
        return kept.sum(axis=1), ids[kept]


class Coder:
    """Encodes and decodes texts, remembering the pieces seen before."""

    def __init__(self, tokenizer: Tokenizer):
        self.split = regex.compile(PATTERN, regex.V1).findall
        names = sorted(tokenizer.whole, key=len, reverse=True)
        self.whole = regex.compile("(" + "|".join(map(regex.escape, names)) + ")") if names else None
        self.pieces = _Pieces(tokenizer)
        self.bytes_of = [tokenizer.tokens.get(i, b"") for i in range(max(tokenizer.tokens) + 1)]

    def _parts(self, text: str) -> Iterator[str]:
        """Tokens found as a whole, and the text between them.

        Long text is cut where a piece always begins: at one space between two other characters.
        """
        for part in self.whole.split(text) if self.whole else [text]:
            at = 0
            while len(part) - at > STRETCH and (cut := _CHANGE.search(part, at + STRETCH)):
                yield part[at : cut.start()]
                at = cut.start()
            yield part[at:]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        found: list[list[bytes]] = [[] for _ in texts]
        held: list[tuple[int, list[str]]] = []
        size = 0

        def look_up() -> None:
            self.pieces.learn(set(chain.from_iterable(pieces for _, pieces in held)))
            for row, pieces in held:
                found[row].append(b"".join(map(self.pieces.__getitem__, pieces)))

        for row, text in enumerate(texts):
            for part in self._parts(text):
                held.append((row, [part] if part in self.pieces.whole else self.split(part)))
                size += len(part)
                if size > STRETCH:
                    look_up()
                    held, size = [], 0
        look_up()
        return [np.frombuffer(b"".join(parts), np.int32) for parts in found]

    def decode(self, ids: np.ndarray) -> str:
        return b"".join(map(self.bytes_of.__getitem__, ids.tolist())).decode("utf-8", "replace")


@lru_cache(maxsize=1)
def _coder(shared) -> Coder:
    return Coder(shared.value)


def _lists(rows: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, rows)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([np.zeros(0, np.int32), *rows])))


def encode(text: Column, tokenizer: Tokenizer, spark: SparkSession) -> Column:
    """Token ids of a text as an array of int; a null text counts as empty."""
    bound_batches(spark)
    shared = spark.sparkContext.broadcast(tokenizer)  # the vocabulary: a fixed size
    return F.arrow_udf(lambda batch: _lists(_coder(shared).encode([t.as_py() or "" for t in batch])), "array<int>")(text)


def decode(ids: Column, tokenizer: Tokenizer, spark: SparkSession) -> Column:
    """The text that token ids stand for; bytes that form no character become U+FFFD, null ids an empty text."""
    shared = spark.sparkContext.broadcast(tokenizer)
    return F.arrow_udf(lambda batch: pa.array([_coder(shared).decode(np.array(i.as_py() or [], np.int32)) for i in batch], pa.string()), "string")(ids)


def with_tokens(df: DataFrame, tokenizer: Tokenizer, text: str = "text") -> DataFrame:
    """Add ``token_ids`` and ``decoded``, the text that the ids decode to, in one pass over the texts.

    A null text counts as empty.  The name of a special token within a text
    becomes that token.  Columns named like the added ones are replaced.
    """
    bound_batches(df.sparkSession)
    shared = df.sparkSession.sparkContext.broadcast(tokenizer)

    def both(batch: pa.Array) -> pa.Array:
        coder = _coder(shared)
        ids = coder.encode([t.as_py() or "" for t in batch])
        return pa.StructArray.from_arrays([_lists(ids), pa.array(map(coder.decode, ids), pa.string())], ["token_ids", "decoded"])

    columns = [c for c in df.columns if c not in ("token_ids", "decoded")]
    coded = df.select(*columns, F.arrow_udf(both, "token_ids array<int>, decoded string")(F.col(text)).alias("_coded"))
    return coded.select(*columns, "_coded.token_ids", "_coded.decoded")
