"""Language identification: multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlane.llm import text as T

ORDERS = (1, 2, 3)
BUCKETS = 1 << 16

#: Documents a language is learned from, about; those with the smallest hash of text are taken.
SAMPLE = 5000
#: Partial counts of the sample that are merged at once.
PARTS = 32

UNDETERMINED = "und"


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def _characters(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]:
    """Runs of rows as lower-case code points, other characters than letters as 0: first row, end row, points, offsets, letters."""
    column = pc.utf8_lower(pc.fill_null(column.cast(pa.large_string()), ""))
    for first, end, data, offsets in T.blocks(*T.text_bytes(column)):
        starts = np.concatenate([[0], np.cumsum(data & 0xC0 != 0x80)])
        points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
        letter = _letters()[points]
        yield first, end, np.where(letter, points, 0).astype(np.uint32), starts[offsets], letter


def _buckets(points: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram order, every position's bucket and whether an n-gram of one row starts there with a letter in it."""
    last = np.repeat(offsets[1:], np.diff(offsets))
    at = np.arange(len(points))
    for order in ORDERS:
        value = np.full(len(points), order, np.uint32)
        some = np.zeros(len(points), bool)
        for shift in range(order):
            part = np.zeros(len(points), np.uint32)
            part[: len(points) - shift] = points[shift:]
            value = (value ^ part) * np.uint32(0x9E3779B1)
            value ^= value >> np.uint32(15)
            some |= part > 0
        yield (value & np.uint32(BUCKETS - 1)).astype(np.int32), some & (at + order <= last)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[str, np.ndarray] = {}
    for batch in batches:
        langs = np.array(batch.column("lang").to_pylist(), object)
        for first, end, points, offsets, _ in _characters(batch.column("text")):
            own = np.repeat(langs[first:end], np.diff(offsets))
            for buckets, valid in _buckets(points, offsets):
                for lang in set(langs[first:end]):
                    part = np.bincount(buckets[valid & (own == lang)], minlength=BUCKETS)
                    totals[lang] = totals.get(lang, 0) + part
    if totals:
        yield pa.RecordBatch.from_arrays([pa.array(list(totals)), pa.array([v.astype(np.int64).tobytes() for v in totals.values()])], ["lang", "counts"])


def _merge(table: pa.Table) -> pa.Table:
    total = sum(np.frombuffer(x.as_py(), np.int64) for x in table.column("counts"))
    return pa.table({"lang": table.column("lang")[:1], "counts": [total.tobytes()]})


def learn_languages(df: DataFrame, text: str = "text", lang: str = "lang", sample: int = SAMPLE) -> tuple[list[str], np.ndarray]:
    """Languages in order and their log-probability of each n-gram bucket, as float32.

    Rows without text or language are left out.  About ``sample`` documents of
    each language are read, whole; a language with fewer gives all it has.
    """
    rows = df.select(F.col(lang).alias("lang"), F.col(text).alias("text")).dropna()
    share = rows.groupBy("lang").count().select("lang", (F.lit(sample) / F.col("count")).alias("share"))
    draw = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    taken = rows.join(F.broadcast(share), "lang").where(draw < F.col("share")).select("lang", "text")
    counted = taken.repartition(PARTS).mapInArrow(_count, "lang string, counts binary")
    found = sorted(counted.groupBy("lang").applyInArrow(_merge, "lang string, counts binary").collect(), key=lambda r: r["lang"])
    counts = np.array([np.frombuffer(r["counts"], np.int64) for r in found]).reshape(len(found), BUCKETS) + 0.5
    return [r["lang"] for r in found], np.log(counts / counts.sum(axis=1, keepdims=True)).astype(np.float32)


def detect_language(df: DataFrame, model: tuple[list[str], np.ndarray], text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score``, the probability of that language among those learned.

    Every language is as likely beforehand.  A text that is null or has no
    letter gets ``und`` with score 0, and so does every text when no language was
    learned.  On a tie the first language in alphabetical order is taken.
    """
    langs = model[0]
    # Languages times buckets: a size that does not depend on the corpus.
    shared = df.sparkSession.sparkContext.broadcast(model[1])

    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        weights = shared.value
        for batch in batches:
            best, score = np.full(len(batch), -1), np.zeros(len(batch))
            for first, end, points, offsets, letter in _characters(batch):
                total = np.zeros((len(langs), end - first))
                for buckets, valid in _buckets(points, offsets):
                    buckets, edges = buckets[valid], np.concatenate([[0], np.cumsum(valid)])[offsets]
                    for i, row in enumerate(weights):
                        total[i] += np.diff(np.concatenate([[0.0], np.cumsum(row[buckets], dtype=np.float64)])[edges])
                known = np.diff(np.concatenate([[0], np.cumsum(letter)])[offsets]) > 0
                if len(langs):
                    top = total.max(axis=0)
                    best[first:end] = np.where(known, total.argmax(axis=0), -1)
                    score[first:end] = np.where(known, 1 / np.exp(total - top).sum(axis=0), 0)
            names = pa.array([*langs, UNDETERMINED]).take(pa.array(np.where(best < 0, len(langs), best)))
            yield pa.StructArray.from_arrays([names, pa.array(score)], ["lang_pred", "score"])

    found: Column = F.arrow_udf(predict, "lang_pred string, score double")(F.col(text))
    kept = [c for c in df.columns if c not in ("lang_pred", "score")]
    return df.select(*kept, found.alias("_found")).select(*kept, "_found.lang_pred", "_found.score")
