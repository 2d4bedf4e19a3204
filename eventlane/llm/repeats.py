"""Remove passages that stand more than once in a corpus.

Passages are windows of consecutive words.  A count-min sketch first sorts out
the windows that cannot repeat; the rest are grouped exactly.  To keep the sketch
small it counts an anchor for each window: the word run of least hash inside it.
Equal windows have equal anchors at different places, so an anchor counts at
least as often as its window, and no repeated window is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlane.llm import sketch
from eventlane.llm import text as T

WINDOW = 35
#: Rows of the sketch.
DEPTH = 2
#: Windows a task compares with each other before it passes them on.
HELD = 1 << 20


def _sliding(values: np.ndarray, width: int, least: bool) -> np.ndarray:
    """The least, or greatest, of every ``width`` consecutive values."""
    pick = np.minimum if least else np.maximum
    span = 1
    out = values
    while 2 * span <= width:
        out = pick(out[:-span], out[span:])
        span *= 2
    rest = width - span
    return pick(out[: len(out) - rest], out[rest:]) if rest else out


def _anchors(hashes: np.ndarray, first: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """First words of all windows, how many each row has, each window's anchor, and the anchors at their places."""
    starts, counts = T.windows(first, width)
    if not len(starts):
        return starts, counts, np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    run = max(1, width * 3 // 7)
    runs = T.window_hashes(hashes, np.arange(len(hashes) - run + 1), run) | np.uint64(1)
    reach = width - run + 1
    anchor = _sliding(runs, reach, True)[starts]
    # A run is an anchor where it equals the least of some window around it; others are larger than all of those.
    by_start = np.zeros(len(runs) + reach - 1, np.uint64)
    by_start[starts + reach - 1] = anchor
    placed = _sliding(by_start, reach, False) == runs
    return starts, counts, anchor, runs[placed]


def _find(batches: Iterator[pa.RecordBatch], width: int, bits: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Windows that may repeat, one row each, and runs of those that repeat within what the task holds.

    A window that repeats within the task goes on once, with a count of 2, and
    its places are settled here: a passage found in every document costs each
    task one row of the exact grouping.
    """
    held: list[tuple[np.ndarray, ...]] = []
    size = 0

    def flush() -> pa.RecordBatch:
        one, two, row_id, row_text, start = (np.concatenate(c) for c in zip(*held))
        order = np.lexsort((two, one))
        same = (np.diff(one[order]) == 0) & (np.diff(two[order]) == 0)
        new = np.concatenate([[True], ~same])
        many = np.zeros(len(one), bool)
        many[1:] |= same
        many[:-1] |= same
        claims = order[new & many]
        single = np.sort(order[~many])
        settled = np.sort(order[many])
        # Windows one word apart in one row join up to a run.
        joined = (np.diff(settled) == 1) & (np.diff(start[settled]) == 1) & (np.diff(row_id[settled]) == 0) & (np.diff(row_text[settled]) == 0)
        begin = settled[np.concatenate([[True], ~joined])] if len(settled) else settled
        end = settled[np.concatenate([~joined, [True]])] if len(settled) else settled
        at = np.concatenate([single, begin, claims])
        kinds = np.repeat([0, 1, 2], [len(single), len(begin), len(claims)])
        own = T.mix(row_id[at] + start[at].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        columns = [
            pa.array(np.where(kinds == 1, own, one[at]).view(np.int64)),
            pa.array(np.where(kinds == 1, ~own, two[at]).view(np.int64)),
            pa.array(row_id[at].view(np.int64), mask=kinds == 2),
            pa.array(row_text[at]),
            pa.array(start[at].astype(np.int32)),
            pa.array(np.concatenate([start[single], start[end], start[claims]]).astype(np.int32)),
            pa.array(np.where(kinds == 0, 1, 2).astype(np.int32)),
        ]
        return pa.RecordBatch.from_arrays(columns, ["one", "two", "row_id", "row_text", "start", "last", "n"])

    for batch in batches:
        keys = batch.column("row_id").to_numpy().view(np.uint64), batch.column("row_text").to_numpy()
        for a, b, data, offsets in T.blocks(*T.text_bytes(batch.column("text"))):
            starts, ends, first = T.words(data, offsets)
            hashes = T.span_hashes(data, starts, ends)
            windows, counts, anchor, _ = _anchors(hashes, first, width)
            maybe = np.flatnonzero(sketch.levels(bits, anchor, DEPTH) > 0)
            if not len(maybe):
                continue
            row = np.repeat(np.arange(len(counts)), counts)[maybe]
            at = windows[maybe]
            other = T.mix(hashes + np.uint64(0xA0761D6478BD642F))
            held.append((T.window_hashes(hashes, at, width), T.window_hashes(other, at, width), keys[0][a:b][row], keys[1][a:b][row], at - first[row]))
            size += len(maybe)
            if size > HELD:
                yield flush()
                held, size = [], 0
    if size:
        yield flush()


def find_repeats(df: DataFrame, id: str = "doc_id", text: str = "text", width: int = WINDOW) -> DataFrame:
    """For every row with repeated windows, ``runs``: first and last start of each run of them, in words from 0.

    Rows are named by ``row_id`` and ``row_text``, hashes of their id and text.
    """
    rows = df.select(*_keys(id, text), F.col(text).alias("text"))

    def anchors(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for _, _, data, offsets in T.blocks(*T.text_bytes(batch.column("text"))):
            starts, ends, first = T.words(data, offsets)
            yield _anchors(T.span_hashes(data, starts, ends), first, width)[3]

    shared = sketch.build(rows.select("text"), anchors, DEPTH)
    schema = "one long, two long, row_id long, row_text int, start int, last int, n int"
    maybe = rows.mapInArrow(lambda batches: _find(batches, width, shared.value), schema)
    # A window comes at most once from each task here, so no group grows with the number of its copies.
    total = F.sum("n").over(Window.partitionBy("one", "two"))
    found = maybe.withColumn("total", total).where("total > 1 and row_id is not null")
    return found.groupBy("row_id", "row_text").agg(F.collect_list(F.struct("start", "last")).alias("runs"))


def _keys(id: str, text: str) -> list[Column]:
    return [F.xxhash64(F.col(id)).alias("row_id"), F.hash(F.col(text)).alias("row_text")]


def remove_repeats(df: DataFrame, id: str = "doc_id", text: str = "text", width: int = WINDOW) -> DataFrame:
    """Add ``kept``, the words outside all repeated windows joined by one space, ``n_words`` and ``n_removed``.

    A window repeats when the same words start anywhere else, in the same text
    or another, copies of the row included; all its places lose their words.
    Texts shorter than a window keep everything, and a null text has no words.
    """

    def remove(texts: pa.Array, runs: pa.Array) -> pa.Array:
        kept, total, removed = [], [], []
        for text, found in zip(texts, runs):
            words = text.as_buffer().to_pybytes().split() if text.is_valid else []
            total.append(len(words))
            if found.is_valid:
                gone = np.zeros(len(words) + 1, np.int64)
                spans = found.values
                np.add.at(gone, spans.field("start").to_numpy(), 1)
                np.add.at(gone, spans.field("last").to_numpy() + width, -1)
                words = [w for w, g in zip(words, np.cumsum(gone).tolist()) if not g]
            removed.append(total[-1] - len(words))
            kept.append(b" ".join(words))
        return pa.StructArray.from_arrays([pa.array(kept, pa.binary()).cast(pa.string()), pa.array(total, pa.int64()), pa.array(removed, pa.int64())], ["kept", "n_words", "n_removed"])

    names = [c for c in df.columns if c not in ("kept", "n_words", "n_removed")]
    keyed = df.select(*names, *[k.alias(f"_{n}") for k, n in zip(_keys(id, text), ("row_id", "row_text"))])
    runs = find_repeats(df, id, text, width).toDF("_row_id", "_row_text", "_runs")
    cleaned = F.arrow_udf(remove, "kept string, n_words long, n_removed long")(F.col(text), F.col("_runs"))
    joined = keyed.join(runs, ["_row_id", "_row_text"], "left")
    return joined.select(*names, cleaned.alias("_out")).select(*names, "_out.kept", "_out.n_words", "_out.n_removed")
