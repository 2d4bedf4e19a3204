"""Allow and block lists for web addresses, matched by a bit-parallel automaton.

Every rule is a glob over the canonical address ``.host/path``.  All globs are
packed into the bits of a few 64-bit words, one bit for each character of each
glob, and one shift and one mask per character of the address moves all of them
on at once (Shift-And).  A batch of addresses goes through together.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Addresses moved through the automaton together.
BATCH = 8192


@dataclass(frozen=True)
class Glob:
    """``*`` stands for any characters but ``/``, ``**`` for any at all; a match covers the whole address."""

    pattern: str
    verdict: str
    rule: str | None = None


def host_rule(host: str, path: str, verdict: str) -> list[Glob]:
    """A rule for a host with all its subdomains and every path that starts with ``path``."""
    return [Glob(f"*.{host}{path}**", verdict, host + path)]


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, A to Z lower-cased; else empty."""
    host = F.regexp_extract(_after_scheme(url), r"\A[^/?#]*", 0)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty where there is none."""
    return F.regexp_extract(_after_scheme(url), r"\A[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.coalesce(F.when(at > 0, F.substring(url, at + F.lit(3), F.length(url))), F.lit(""))


class Automaton:
    """All globs of a rule set as one bit-parallel automaton over bytes."""

    def __init__(self, globs: list[Glob]):
        self.globs = globs
        # Each glob has a start bit, then a bit for each literal byte.
        parts = [_literals(g.pattern) for g in globs]
        bits = sum(len(p) for p in parts)
        self.words = max(1, -(-bits // 64))
        self.step = np.zeros((256, self.words), np.uint64)
        self.stay = np.zeros((256, self.words), np.uint64)
        self.begin = np.zeros(self.words, np.uint64)
        self.final = []
        bit = 0
        for part in parts:
            self._set(self.begin, bit)
            for byte, loop in part:
                if byte is not None:
                    self._set(self.step[byte], bit)
                if loop:
                    for other in range(256):
                        if loop == 2 or other != ord("/"):
                            self._set(self.stay[other], bit)
                bit += 1
            self.final.append(bit - 1)

    @staticmethod
    def _set(row: np.ndarray, bit: int) -> None:
        row[bit // 64] |= np.uint64(1 << bit % 64)

    def matches(self, texts: list[bytes]) -> np.ndarray:
        """A row for each text and a column for each glob: whether it matches the whole text."""
        out = np.zeros((len(texts), len(self.globs)), bool)
        order = sorted(range(len(texts)), key=lambda i: -len(texts[i]))
        lengths = np.array([len(texts[i]) for i in order], np.int64)
        starts = np.cumsum(lengths) - lengths
        data = np.frombuffer(b"".join(texts[i] for i in order) or b"\0", np.uint8)
        state = np.tile(self.begin, (len(texts), 1))
        live = len(texts)
        for at in range(int(lengths[0]) if len(texts) else 0):
            # The longest come first, so those not yet at their end are a prefix.
            live = int(np.searchsorted(-lengths[:live], -at, "left"))
            now = state[:live]
            byte = data[starts[:live] + at]
            moved = now << np.uint64(1)
            moved[:, 1:] |= now[:, :-1] >> np.uint64(63)
            state[:live] = (moved & self.step[byte]) | (now & self.stay[byte])
        for column, bit in enumerate(self.final):
            out[order, column] = state[:, bit // 64] >> np.uint64(bit % 64) & np.uint64(1) == 1
        return out


def _literals(pattern: str) -> list[tuple[int | None, int]]:
    """Per bit of a glob: the byte that leads to it (none for the start) and the loop on it (0, 1 for ``*``, 2 for ``**``)."""
    out: list[tuple[int | None, int]] = [(None, 0)]
    raw = pattern.encode()
    for at, byte in enumerate(raw):
        if byte == ord("*"):
            out[-1] = (out[-1][0], 2 if out[-1][1] or raw[at + 1 : at + 2] == b"*" else 1)
        else:
            out.append((byte, 0))
    return out


def judge_urls(df: DataFrame, globs: list[Glob], url: str = "url", default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every row.

    Of the matching globs that name a ``rule``, the longest rule decides (the
    first of the list on a tie).  Without one, matching globs that name no rule
    decide, a block before an allow; without any, ``default``.  A null address
    or one without ``://`` has an empty host and path.  Columns of these names
    in the input are replaced.
    """
    named = sorted((i for i, g in enumerate(globs) if g.rule), key=lambda i: -len(globs[i].rule))
    plain = sorted((i for i, g in enumerate(globs) if not g.rule), key=lambda i: globs[i].verdict != "block")
    ranked = [globs[i] for i in named + plain]

    def verdicts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automaton = Automaton(ranked)
        for batch in batches:
            best = []
            for at in range(0, len(batch), BATCH):
                found = automaton.matches([x.encode() for x in batch.slice(at, BATCH).to_pylist()])
                best.append(np.where(found.any(axis=1), found.argmax(axis=1), -1))
            yield pa.array(np.concatenate(best) if best else [], pa.int32())

    match = F.arrow_udf(verdicts, "int")
    rules = F.array(*[F.struct(F.lit(g.rule).cast("string").alias("rule"), F.lit(g.verdict).alias("verdict")) for g in ranked])
    judged = df.withColumns({"host": host_of(F.col(url)), "path": path_of(F.col(url))})
    canonical = F.concat(F.lit("."), "host", "path")
    hit = F.get(rules, match(canonical))
    keep = [c for c in judged.columns if c not in ("rule", "verdict")]
    return judged.select(*keep, hit.alias("_hit")).select(
        *keep, F.col("_hit.rule").alias("rule"), F.coalesce("_hit.verdict", F.lit(default)).alias("verdict")
    )
