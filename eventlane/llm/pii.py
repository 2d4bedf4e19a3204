"""Personal data in texts: exact patterns, extended by a skip-chain conditional random field.

The patterns find e-mail addresses, IP addresses, card and phone numbers.  Texts
often mention the same entity again in a form no pattern accepts: a phone number
without its country code, a user name without its host.  All mentions of a
document are nodes of a random field.  Neighbours in reading order are linked,
and so are distant mentions that share their digits or name.  Loopy message
passing then gives linked mentions a consistent kind.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlane.llm import text as T

KINDS = ["email", "ip", "card", "phone"]
NONE = len(KINDS)

#: A new span needs this probability of its kind.
SURE = 0.5
SWEEPS = 20

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_HOST = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A dotted number can only start where a run of digits does, which keeps long runs linear.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NUMBER = re.compile(r"\(?[0-9](?:[ ().-]{0,2}[0-9])++")
_NAME = re.compile(r"[A-Za-z0-9._%+-]++")

Span = tuple[int, int, int]  # start, kind, end


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def base_spans(text: str) -> list[Span]:
    """What the patterns find, by start and kind; each kind is searched on its own, left to right."""
    out = []
    floor, at = 0, text.find("@")
    while at >= 0:
        name = text[floor:at]
        size = len(name) - len(name.rstrip(_LOCAL))
        host = _HOST.match(text, at + 1) if size else None
        if host:
            out.append((at - size, 0, host.end()))
        floor = host.end() if host else at + 1
        at = text.find("@", floor)
    for m in _IP.finditer(text):
        if all(len(p) <= 3 and int(p or 0) <= 255 for p in (p.lstrip("0") for p in m[0].split("."))):
            out.append((m.start(), 1, m.end()))
    for m in _CARD.finditer(text):
        if 12 <= len(d := _digits(m[0])) <= 19 and _luhn(d):
            out.append((m.start(), 2, m.end()))
    for m in _PHONE.finditer(text):
        if 9 <= len(_digits(m[0])) <= 15:
            out.append((m.start(), 3, m.end()))
    return sorted(out)


@dataclass
class Mentions:
    """The nodes of one document's field, in reading order."""

    spans: list[tuple[int, int]] = field(default_factory=list)
    shapes: list[str] = field(default_factory=list)
    kinds: list[int] = field(default_factory=list)  # of the patterns; NONE where none applies
    keys: list[str] = field(default_factory=list)

    def links(self) -> list[tuple[int, int, int]]:
        """Pairs of nodes with 0 for neighbours and 1 for the next mention of the same key."""
        out = [(i, i + 1, 0) for i in range(len(self.spans) - 1)]
        last: dict[str, int] = {}
        for i, key in enumerate(self.keys):
            if key in last:
                out.append((last[key], i, 1))
            last[key] = i
        return out


def mentions(text: str, base: list[Span]) -> Mentions:
    """Pattern spans, other numbers of seven digits or more, and the user names of the e-mail addresses found."""
    found = []
    taken = [(s, e) for s, _, e in base]
    names = {text[s:e].split("@")[0].lower() for s, k, e in base if k == 0}
    names = {n for n in names if len(n) >= 5 and re.search("[0-9._]", n)}
    for s, k, e in base:
        own = text[s:e]
        found.append((s, e, k, own.split("@")[0].lower() if k == 0 else _digits(own)[-7:]))
    for m in _NUMBER.finditer(text):
        if len(d := _digits(m[0])) >= 7:
            found.append((m.start(), m.end(), NONE, d[-7:]))
    if names:
        found += [(m.start(), m.end(), NONE, m[0].lower()) for m in _NAME.finditer(text) if m[0].lower() in names]
    out, taken, free = Mentions(), sorted(taken), 0
    reach = np.maximum.accumulate([e for _, e in taken]) if taken else np.zeros(0)
    starts = np.array([s for s, _ in taken])
    for s, e, k, key in sorted(found):
        if k == NONE:
            before = int(np.searchsorted(starts, e)) - 1
            if s < free or before >= 0 and reach[before] > s:
                continue
            free = e
        out.spans.append((s, e))
        out.kinds.append(k)
        out.keys.append(key)
        out.shapes.append(_shape(text[s:e]))
    return out


def _shape(text: str) -> str:
    """Digits, at most 20, with ``?`` for a failed card checksum, and the marks between them; ``name`` for words."""
    if "@" in text:
        return "address"
    if re.search("[A-Za-z_%]", text):
        return "name"
    digits = _digits(text)
    failed = "?" * (12 <= len(digits) <= 19 and not _luhn(digits))
    return f"{min(20, len(digits))}{failed}{''.join(sorted(set(text) & set(' ().-')))}"


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: Counter = Counter()
    for batch in batches:
        for text in batch.column(0).to_pylist():
            if not text:
                continue
            nodes = mentions(text, base_spans(text))
            counts.update(("shape", s, k) for s, k in zip(nodes.shapes, nodes.kinds) if s != "name")
            counts.update((f"link{kind}", "", int(nodes.kinds[a] == nodes.kinds[b])) for a, b, kind in nodes.links())
    if counts:
        columns = [list(c) for c in zip(*counts)]
        yield pa.RecordBatch.from_arrays([*map(pa.array, columns), pa.array(list(counts.values()))], ["what", "shape", "value", "n"])


@dataclass
class Field:
    """Log-potentials: of each kind for a mention's shape, and of equal kinds for the two sorts of links."""

    shapes: dict[str, list[float]]
    links: tuple[float, float]

    def label(self, nodes: Mentions) -> np.ndarray:
        """The probability of each kind, none last, for every mention, by loopy message passing.

        Pattern spans keep their kind.  All messages of a sweep are sent at once.
        """
        count = len(nodes.spans)
        own = np.array([self.shapes.get(s, [0.0] * (NONE + 1)) for s in nodes.shapes])
        for i, kind in enumerate(nodes.kinds):
            if kind != NONE:
                own[i] = -50.0
                own[i, kind] = 0.0
        links = nodes.links()
        if not links:
            return _normal(own)
        a, b, sort = np.array(links).T
        source, target = np.concatenate([a, b]), np.concatenate([b, a])
        back = np.concatenate([np.arange(len(a)) + len(a), np.arange(len(a))])
        gain = np.expm1(np.array(self.links))[np.concatenate([sort, sort])][:, None]
        sent = np.full((len(source), NONE + 1), 1 / (NONE + 1))
        for _ in range(SWEEPS):
            belief = own.copy()
            np.add.at(belief, target, np.log(sent))
            out = _normal(belief[source] - np.log(sent[back]))
            new = 1 + gain * out
            new /= new.sum(axis=1, keepdims=True)
            settled = np.abs(new - sent).max() < 1e-6
            sent = (new + sent) / 2
            if settled:
                break
        belief = own.copy()
        np.add.at(belief, target, np.log(sent))
        assert len(belief) == count
        return _normal(belief)


def _normal(logs: np.ndarray) -> np.ndarray:
    out = np.exp(logs - logs.max(axis=1, keepdims=True))
    return out / out.sum(axis=1, keepdims=True)


def learn_field(df: DataFrame, text: str = "text") -> Field:
    """Estimate the potentials piece by piece from the patterns' own finds in all texts.

    Each potential is a smoothed log-frequency.  Without any finds, shapes say
    nothing and linked mentions are nine times as likely to share their kind.
    """
    T.bound_batches(df.sparkSession)
    counted = df.select(text).mapInArrow(_scan, "what string, shape string, value long, n long")
    shapes: dict[str, np.ndarray] = defaultdict(lambda: np.ones(NONE + 1))
    links = {"link0": np.array([1.0, 1.0]), "link1": np.array([1.0, 9.0])}
    for r in counted.groupBy("what", "shape", "value").agg(F.sum("n").alias("n")).collect():
        (shapes[r["shape"]] if r["what"] == "shape" else links[r["what"]])[r["value"]] += r["n"]
    ratio = {k: float(np.clip(np.log(v[1] / v[0]), 0, 5)) for k, v in links.items()}
    return Field({s: np.log(v / v.sum()).tolist() for s, v in shapes.items()}, (min(1.0, ratio["link0"]), max(2.0, ratio["link1"])))


def all_spans(text: str | None, model: Field) -> tuple[list[Span], list[Span]]:
    """What the patterns find in a text, and the same with what the random field adds."""
    base = base_spans(text) if text else []
    nodes = mentions(text or "", base)
    if NONE not in nodes.kinds:
        return base, base
    chance = model.label(nodes)
    best = chance[:, :NONE].argmax(axis=1)
    new = [(s, int(k), e) for (s, e), own, k, p in zip(nodes.spans, nodes.kinds, best, chance) if own == NONE and p[k] > SURE]
    return base, sorted(base + new)


def find_personal_data(text: Column, model: Field) -> Column:
    """``base`` and ``spans``: arrays of kind, start and end (code points, end exclusive), by start, then kind.

    ``spans`` holds all of ``base`` and what the random field adds.  A null text has none.
    """

    def find(batch: pa.Array) -> pa.Array:
        found = [all_spans(text, model) for text in batch.to_pylist()]
        return pa.array([{"base": _named(base), "spans": _named(spans)} for base, spans in found], _TYPE)

    return F.arrow_udf(find, "base array<struct<kind string, start int, end int>>, spans array<struct<kind string, start int, end int>>")(text)


_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
_TYPE = pa.struct([("base", _SPANS), ("spans", _SPANS)])


def _named(spans: list[Span]) -> list[dict]:
    return [{"kind": KINDS[k], "start": s, "end": e} for s, k, e in spans]


def mask(text: Column, model: Field) -> Column:
    """The text with all personal data replaced by its kind in angle brackets; overlapping spans give one placeholder."""

    def replace(batch: pa.Array) -> pa.Array:
        out = []
        for own in batch.to_pylist():
            parts, at = [], 0
            for start, kind, end in all_spans(own, model)[1]:
                if start >= at:
                    parts += [own[at:start], f"<{KINDS[kind]}>"]
                at = max(at, end)
            out.append("".join([*parts, own[at:]]) if parts else own)
        return pa.array(out, pa.string())

    return F.arrow_udf(replace, "string")(text)
