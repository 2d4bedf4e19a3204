"""Find benchmark items inside documents, also when their numbers and names were changed.

Words become a template: numbers, names and units give way to typed
placeholders.  Windows of five template words are joined by hash between
documents and items.  An item has leaked into a document that holds enough of
its windows and fills their slots consistently: wherever the item repeats a
value, the document repeats one too.  A document can hold an item several times
with other values, so each occurrence is judged on its own.

Items too short for such windows, and those in scripts without spaces, are found
by a hash of all their words in a row.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlane.llm import text as T
from eventlane.session import materialize

WIDTH = 5
#: Share of an item's windows that a document must hold, and share of slots that must agree.
COVERAGE = 0.8
CONSISTENCY = 0.8
#: Windows with fewer plain words say too little.
PLAIN_WORDS = 2

UNITS = (
    "percent degrees degree dollars dollar euros euro cents cent pounds pound seconds second minutes minute hours hour days day weeks week months"
    " month years year km m cm mm miles mile feet foot inches inch yards yard kg g mg tons ton ounces ounce liters liter litres litre ml gallons gallon"
).split()

#: Items of fewer words match only documents that consist of them: such words stand in texts of every kind.
SHORTEST = 3
#: Words at an item's start that show where to look for all of them.
OPENING = 8

#: Bits of the filter that shows which windows any item has: 2 MB, whatever the number of items.
FILTER_BITS = 1 << 24

NUMBER, NAME, UNIT = (np.uint64(n) for n in (1, 2, 3))

_BYTE = np.arange(256)
_DIGIT = (_BYTE >= 48) & (_BYTE <= 57)
_CAPITAL = (_BYTE >= 65) & (_BYTE <= 90)
_WORD = _DIGIT | _CAPITAL | (_BYTE >= 97) & (_BYTE <= 122) | (_BYTE >= 128)
_POINT = np.isin(_BYTE, np.frombuffer(b".,", np.uint8))
_SIGN = np.isin(_BYTE, np.frombuffer(b"+-*/=<>^%", np.uint8))
_STOP = np.isin(_BYTE, np.frombuffer(b".!?:\n", np.uint8))


def _hashes(words: list[str]) -> np.ndarray:
    data, offsets = T.text_bytes(pa.array(words))
    return T.span_hashes(data, offsets[:-1], offsets[1:])


def templates(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every word its template code and its own hash, and each row's first word.

    A word is a run of letters and digits; a point or comma between digits
    belongs to the number.  A number starts with a digit, a unit follows a number,
    and a name is a capitalised word inside a sentence.
    """
    inside = _WORD[data]
    digit = _DIGIT[data]
    inside[1:-1] |= _POINT[data[1:-1]] & digit[:-2] & digit[2:]
    starts, ends, first = T.spans(inside, offsets)
    own = T.span_hashes(T.LOWER[data], starts, ends)
    number = digit[starts] if len(starts) else np.zeros(0, bool)
    stops = np.concatenate([[0], np.cumsum(_STOP[data] & ~inside)])
    opens = np.ones(len(starts), bool)
    opens[1:] = stops[starts[1:]] > stops[ends[:-1]]
    opens[first[:-1][np.diff(first) > 0]] = True
    follows = np.zeros(len(starts), bool)
    follows[1:] = number[:-1] & ~opens[1:]
    code = np.where(_CAPITAL[data[starts]] & ~opens, NAME, own) if len(starts) else own
    code = np.where(follows & np.isin(own, _hashes(UNITS)), UNIT, code)
    return np.where(number, NUMBER, code), own, first


def _windows(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash, row and first word of every window with enough plain words, and its slots: own hashes where a placeholder stands, else 0."""
    code, own, first = templates(data, offsets)
    starts, counts = T.windows(first, WIDTH)
    slot = np.isin(code, np.array([NUMBER, NAME, UNIT]))
    filled = np.where(slot, own, np.uint64(0))
    around = starts[:, None] + np.arange(WIDTH)
    use = WIDTH - slot[around].sum(axis=1) >= PLAIN_WORDS
    row = np.repeat(np.arange(len(counts)), counts)
    return T.window_hashes(code, starts, WIDTH)[use], row[use], (starts - first[row])[use], filled[around[use]]


def _emit(batches: Iterator[pa.RecordBatch], bits: np.ndarray | None) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for a, _, data, offsets in T.blocks(*T.text_bytes(batch.column("text"))):
            window, row, at, slots = _windows(data, offsets)
            if bits is not None:
                cell = (window % np.uint64(FILTER_BITS)).astype(np.int64)
                hit = bits[cell >> 3] >> (cell & 7).astype(np.uint8) & 1 == 1
                window, row, at, slots = window[hit], row[hit], at[hit], slots[hit]
            flat = pa.array(slots.reshape(-1).view(np.int64))
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(window) + 1, dtype=np.int32) * WIDTH), flat)
            ids = batch.column("id").take(pa.array(row + a))
            yield pa.RecordBatch.from_arrays([ids, pa.array(window.view(np.int64)), pa.array(at), lists], ["id", "window", "at", "slots"])


def _template_windows(df: DataFrame, id: str, text: str, bits=None) -> DataFrame:
    rows = df.select(F.col(id).alias("id"), F.col(text).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(lambda batches: _emit(batches, bits and bits.value), f"id {kind}, window long, at long, slots array<long>")


def _plain_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every word's hash, whether it is one wide character, and each row's first word.

    Signs of arithmetic are words, and so is every character of three or more
    bytes, which covers the scripts without spaces.  A to Z count as a to z.
    """
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(0, bool), np.zeros(len(offsets), np.int64)
    inside = _WORD[data] | _SIGN[data]
    leads = data & 0xC0 != 0x80
    wide = data[np.maximum.accumulate(np.where(leads, np.arange(len(data)), 0))] >= 0xE0
    alone = wide | _SIGN[data]
    start = inside.copy()
    start[1:] &= ~inside[:-1] | leads[1:] & (alone[1:] | alone[:-1])
    edges = offsets[:-1][np.diff(offsets) > 0]
    start[edges] = inside[edges]
    end = inside.copy()
    end[:-1] &= start[1:] | ~inside[1:]
    starts = np.flatnonzero(start)
    return T.span_hashes(T.LOWER[data], starts, np.flatnonzero(end) + 1), wide[starts], np.searchsorted(starts, offsets)


def _opening(size: int) -> int:
    return min(OPENING, 1 << size.bit_length() - 1)


def _whole_items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number and hash of all words, and hash of the opening, of items that windows can't find or that are mostly wide characters."""
    for batch in batches:
        for a, _, data, offsets in T.blocks(*T.text_bytes(batch.column("text"))):
            words, wide, first = _plain_words(data, offsets)
            size = np.diff(first)
            found = np.bincount(_windows(data, offsets)[1], minlength=len(size)) > 0
            sums = np.concatenate([[0], np.cumsum(wide)])
            row = np.flatnonzero((size > 0) & (~found | (2 * (sums[first[1:]] - sums[first[:-1]]) > size)))
            opening = np.array([_opening(int(n)) for n in size[row]], np.int64)
            hashes = [T.window_hashes(words, first[row], n).view(np.int64) for n in (size[row], opening)]
            yield pa.RecordBatch.from_arrays([batch.column("id").take(pa.array(row + a)), *map(pa.array, (size[row], *hashes))], ["id", "size", "window", "opening"])


def _whole_matches(batches: Iterator[pa.RecordBatch], sizes: list[int], bits: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Hashes of the runs of ``sizes`` words in each document that may be items."""

    def known(hashes: np.ndarray) -> np.ndarray:
        cell = (hashes % np.uint64(FILTER_BITS)).astype(np.int64)
        return bits[cell >> 3] >> (cell & 7).astype(np.uint8) & 1 == 1

    for batch in batches:
        for a, _, data, offsets in T.blocks(*T.text_bytes(batch.column("text"))):
            words, _, first = _plain_words(data, offsets)
            opened = {}
            for width in {_opening(n) for n in sizes if n >= SHORTEST}:
                starts = T.windows(first, width)[0]
                opened[width] = starts[known(T.window_hashes(words, starts, width))]
            for n in sizes:
                starts = opened[_opening(n)] if n >= SHORTEST else first[:-1][np.diff(first) == n]
                row = np.searchsorted(first, starts, "right") - 1
                fits = starts + n <= first[row + 1]
                starts, row = starts[fits], row[fits]
                if len(starts):
                    window = T.window_hashes(words[starts[0] : starts[-1] + n], starts - starts[0], n)
                    hit = known(window)
                    ids = batch.column("id").take(pa.array(row[hit] + a))
                    yield pa.RecordBatch.from_arrays([ids, pa.array(window[hit].view(np.int64))], ["id", "window"])


def _find_whole(docs: DataFrame, items: DataFrame) -> DataFrame | None:
    """Documents (``doc``) with all words of an ``item`` in a row, for the items that need it; None without such items."""
    kinds = [df.schema["id"].dataType.simpleString() for df in (docs, items)]
    asked = materialize(items.mapInArrow(_whole_items, f"id {kinds[1]}, size long, window long, opening long"), "items")
    sizes = sorted(r["size"] for r in asked.select("size").distinct().collect())
    if not sizes:
        return None
    bits = docs.sparkSession.sparkContext.broadcast(_filter(asked.select(F.explode(F.array("window", "opening")).alias("window"))))
    met = docs.mapInArrow(lambda batches: _whole_matches(batches, sizes, bits.value), f"id {kinds[0]}, window long").distinct()
    return met.withColumnRenamed("id", "doc").join(asked.select(F.col("id").alias("item"), "window"), "window").select("doc", "item").distinct()


def _filter(items: DataFrame) -> np.ndarray:
    cell = items.select(F.pmod("window", F.lit(FILTER_BITS)).cast("int").alias("cell"))
    set_bits = cell.selectExpr("cell div 8 AS byte", "shiftleft(1, cell % 8) AS bit").groupBy("byte").agg(F.bit_or("bit").alias("bits"))
    out = np.zeros(FILTER_BITS // 8, np.uint8)
    found = set_bits.toArrow()
    out[found.column("byte").to_numpy()] = found.column("bits").to_numpy()
    return out


def _best_occurrence(matches: pa.Table) -> pa.Table:
    """The highest consistency of any one occurrence of an item in a document, from all windows they share.

    An occurrence starts where a window places the item's first word.  It takes
    each of the item's windows from where it fits best, at most half the item's
    length off, so words put in or left out don't end it.
    """
    at, place, windows = (matches.column(c).to_numpy() for c in ("at", "place", "windows"))
    asked, given = (matches.column(c).combine_chunks().flatten().to_numpy().reshape(-1, WIDTH) for c in ("asked", "given"))
    start = at - place
    order = np.argsort(start, kind="stable")
    start, place, asked, given = start[order], place[order], asked[order], given[order]
    window = matches.column("window").to_numpy()[order]
    slack = (int(place.max()) + WIDTH) // 2
    best = 0.0
    for begin in np.unique(start):
        near = np.arange(np.searchsorted(start, begin - slack), np.searchsorted(start, begin + slack, "right"))
        near = near[np.argsort(np.abs(start[near] - begin), kind="stable")]
        near = near[np.unique(place[near], return_index=True)[1]]
        if len(np.unique(window[near])) < COVERAGE * windows[0]:
            continue
        slot = asked[near] != 0
        pairs, times = np.unique(np.stack([asked[near][slot], given[near][slot]]), axis=1, return_counts=True)
        values, of = np.unique(pairs[0], return_inverse=True)
        top = np.zeros(len(values), np.int64)
        np.maximum.at(top, of, times)
        best = max(best, top.sum() / times.sum() if len(times) else 1.0)
        if best == 1:
            break
    return pa.table({"doc": matches.column("doc")[:1], "item": matches.column("item")[:1], "best": [best]})


def find_leaks(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", item_id: str = "item_id", text: str = "text") -> DataFrame:
    """One row for each document and item that leaked into it, with ``coverage`` and ``consistency``.

    ``coverage`` is the share of the item's different windows that the document
    holds.  ``consistency`` is the share of matched slots that keep to the most
    frequent value for the item's value, in the whole document or, if that is too
    little, in its best occurrence; without slots it is 1.  Both are 1 for items found by all their words in a row.
    Items of one or two words match only documents without other words, and null
    texts never match.  Rows with equal ids count as one document.
    """
    asked = _template_windows(items, item_id, text).distinct()
    bits = docs.sparkSession.sparkContext.broadcast(_filter(asked))
    met = _template_windows(docs, doc_id, text, bits).distinct()
    sizes = asked.groupBy("id").agg(F.count_distinct("window").alias("windows")).withColumnRenamed("id", "item")
    item = asked.select(F.col("id").alias("item"), "window", F.col("at").alias("place"), F.col("slots").alias("asked"))
    pairs = materialize(met.select(F.col("id").alias("doc"), "window", "at", F.col("slots").alias("given")).join(item, "window"), "windows")
    held = pairs.groupBy("doc", "item").agg(F.count_distinct("window").alias("held")).join(sizes, "item")
    held = held.withColumn("coverage", F.col("held") / F.col("windows")).where(F.col("coverage") >= COVERAGE)

    slot = F.explode(F.arrays_zip("asked", "given")).alias("slot")
    different = pairs.where(F.exists("asked", lambda v: v != 0)).select("doc", "item", "window", "asked", "given").distinct()
    values = different.select("doc", "item", slot).where("slot.asked != 0")
    chosen = values.groupBy("doc", "item", "slot.asked", "slot.given").count()
    kept = chosen.groupBy("doc", "item", "asked").agg(F.max("count").alias("top"), F.sum("count").alias("all"))
    agree = kept.groupBy("doc", "item").agg((F.sum("top") / F.sum("all")).alias("consistency"))
    judged = held.join(agree, ["doc", "item"], "left").withColumn("consistency", F.coalesce("consistency", F.lit(1.0)))
    judged = materialize(judged, "judged")

    mixed = pairs.join(judged.where(F.col("consistency") < CONSISTENCY).select("doc", "item", "windows"), ["doc", "item"])
    kinds = {c: pairs.schema[c].dataType.simpleString() for c in ("doc", "item")}
    single = mixed.groupBy("doc", "item").applyInArrow(_best_occurrence, f"doc {kinds['doc']}, item {kinds['item']}, best double")
    judged = judged.join(single, ["doc", "item"], "left").withColumn("consistency", F.greatest("consistency", "best"))
    leaks = judged.where(F.col("consistency") >= CONSISTENCY).select("doc", "item", "coverage", "consistency")
    whole = _find_whole(*(df.select(F.col(id).alias("id"), F.col(text).alias("text")) for df, id in ((docs, doc_id), (items, item_id))))
    if whole is not None:
        both = leaks.union(whole.select("doc", "item", F.lit(1.0), F.lit(1.0)))
        leaks = both.groupBy("doc", "item").agg(F.max("coverage").alias("coverage"), F.max("consistency").alias("consistency"))
    return leaks.withColumnsRenamed({"doc": doc_id, "item": item_id})
