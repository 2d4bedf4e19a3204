"""Find the words of a corpus that differ by one letter, and the usual spelling of each.

Letters are reduced to a few symbols, so that a word has only a few hundred
reduced words within one edit, whatever its alphabet.  These neighbourhoods are
generated in full and joined with the reduced vocabulary.  Two words one edit
apart are at most one edit apart when reduced, so no pair is missed; the original
words decide.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlane.llm.text import bound_batches, mix
from eventlane.session import materialize

#: Letters this many code points apart share a symbol.
SYMBOLS = 17
#: A spelling counts as the usual form of another if it is at least so many times as frequent.
USUAL = 10

#: Distinct words a task counts before it passes its counts on.
HELD = 400_000
#: Bits of the filter of reduced words for each word, and the most that are broadcast (64 MB).
#: Beyond that the filter lets more neighbours pass, and the join drops them.
BITS = 32
MOST_BITS = 1 << 29

_BASE = 0x9E3779B97F4A7C15
_SYMBOL_VALUES = np.random.default_rng(13).integers(1, 2**63, SYMBOLS, dtype=np.uint64)


def count_words(df: DataFrame, length: int, text: str = "text") -> DataFrame:
    """Every ``word`` of at least ``length`` letters and its number of occurrences ``n`` in all texts.

    Words are runs of Latin letters up to U+00FF, with A to Z in lower case.  A
    null text has none.
    """
    runs = re.compile(rb"[a-z\xC0-\xFF]{%d,}" % length)

    def emit(total: dict[bytes, int]) -> pa.RecordBatch:
        words = pa.array([w.decode("latin-1") for w in total], pa.string())
        return pa.RecordBatch.from_arrays([words, pa.array(total.values(), pa.int64())], ["word", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter[bytes] = Counter()
        for batch in batches:
            for value in batch.column("text"):
                total.update(runs.findall((value.as_py() or "").encode("latin-1", "replace").lower()))
                if len(total) > HELD:
                    yield emit(total)
                    total.clear()
        yield emit(total)

    bound_batches(df.sparkSession)
    counted = df.select(F.col(text).alias("text")).mapInArrow(count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n"))


def _finish(sums: np.ndarray, length: int) -> np.ndarray:
    return mix(sums + np.uint64(length)).view(np.int64)


def _reduced(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Symbols of words of one length, one word a row, and the powers that place them."""
    power = np.full(words.shape[1] + 2, _BASE, np.uint64)
    power[0] = 1
    return words % SYMBOLS, np.cumprod(power, dtype=np.uint64)


def _keys(words: np.ndarray) -> np.ndarray:
    """A hash of every reduced word."""
    symbols, power = _reduced(words)
    length = words.shape[1]
    return _finish((_SYMBOL_VALUES[symbols] * power[:length]).sum(axis=1, dtype=np.uint64), length)


def _neighbours(words: np.ndarray) -> np.ndarray:
    """Hashes of each reduced word and of all that are one edit away, one row for each word.

    A word's hash is a sum over its places, so each edit changes it by a few terms.
    """
    symbols, power = _reduced(words)
    count, length = words.shape
    value = _SYMBOL_VALUES[symbols]
    head = np.zeros((count, length + 1), np.uint64)
    np.cumsum(value * power[:length], axis=1, dtype=np.uint64, out=head[:, 1:])
    total = head[:, -1:]
    tail = total - head
    back = np.uint64(pow(_BASE, -1, 2**64))
    replaced = (total - value * power[:length])[:, :, None] + _SYMBOL_VALUES * power[:length, None]
    deleted = head[:, :-1] + tail[:, 1:] * back
    inserted = (head + tail * power[1])[:, :, None] + _SYMBOL_VALUES * power[: length + 1, None]
    return np.concatenate(
        [_finish(replaced, length).reshape(count, -1), _finish(deleted, length - 1), _finish(inserted, length + 1).reshape(count, -1)], axis=1
    )


def _by_length(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows of words of equal length, and their letters, in blocks of bounded size."""
    latin = [w.encode("latin-1") for w in words.to_pylist()]
    lengths = np.array([len(w) for w in latin])
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        step = max(1, (1 << 14) // int(length))
        for at in range(0, len(rows), step):
            part = rows[at : at + step]
            yield part, np.frombuffer(b"".join(latin[i] for i in part), np.uint8).reshape(len(part), length)


def _with_keys(words: DataFrame) -> DataFrame:
    def keys(batch: pa.Array) -> pa.Array:
        out = np.zeros(len(batch), np.int64)
        for rows, letters in _by_length(batch):
            out[rows] = _keys(letters)
        return pa.array(out)

    return words.withColumn("key", F.arrow_udf(keys, "long")("word"))


def _filter(keys: DataFrame, bits: int) -> np.ndarray:
    """A Bloom filter of the keys, each with two bits; its size is that of ``bits`` whatever the number of keys."""
    place = F.explode(F.array(*[F.shiftrightunsigned("key", shift).bitwiseAND(bits - 1) + 1 for shift in (0, 32)]))
    parts = keys.select(place.alias("bit")).groupBy(F.bitmap_bucket_number("bit").alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits"))
    size = 1 << 12
    found = np.zeros(bits // 8 + size, np.uint8)
    for row in parts.toLocalIterator():
        found[(row.part - 1) * size : row.part * size] = np.frombuffer(row.bits, np.uint8)
    return found


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of words that differ by one inserted, deleted or replaced letter, in both orders.

    ``words`` has distinct ``word`` and their ``n``; a pair has ``word``, ``near`` and ``near_n``.
    """
    spark = words.sparkSession
    keyed = materialize(_with_keys(words), "reduced")
    bits = min(MOST_BITS, 1 << (BITS * max(1, keyed.count()) - 1).bit_length())
    shared = spark.sparkContext.broadcast(_filter(keyed, bits))

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, mask = shared.value, np.int64(bits - 1)
        for batch in batches:
            for rows, letters in _by_length(batch.column("word")):
                keys = _neighbours(letters)
                keys.sort(axis=1)
                likely = np.ones(keys.shape, bool)
                likely[:, 1:] = keys[:, 1:] != keys[:, :-1]
                at, place = np.nonzero(likely)
                found = keys[at, place]
                for shift in (0, 32):
                    bit = found >> np.int64(shift) & mask
                    hit = known[bit >> 3] >> (bit & 7).astype(np.uint8) & 1 > 0
                    at, found = at[hit], found[hit]
                yield pa.RecordBatch.from_arrays([pa.array(found), batch.column("word").take(pa.array(rows[at]))], ["key", "word"])

    generated = keyed.select("word").mapInArrow(candidates, "key long, word string")
    reduced = keyed.select("key", F.col("word").alias("near"), F.col("n").alias("near_n"))
    return generated.join(reduced, "key").where(F.levenshtein("word", "near", 1) == 1).select("word", "near", "near_n")


def _roots(forms: DataFrame) -> DataFrame:
    """Follow ``word`` to ``form`` until the last; each round doubles the steps taken.

    A form is ten times as frequent as its word, so chains are short.
    """
    reached = materialize(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        ahead = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        further = materialize(reached.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        reached = further.select("word", "root")
        if further.where("moved").isEmpty():
            return reached


def group_spellings(words: DataFrame, usual: int = USUAL) -> DataFrame:
    """For each word its near words' number, its usual ``form`` and the ``root`` that its forms lead to.

    The form is the most frequent near word, of equal ones the first in
    code-point order, if it is ``usual`` times as frequent as the word; else null.
    A word without a form is its own root.
    """
    words = materialize(words.select("word", "n"), "words")
    best = F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("word"))).alias("best")
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best)
    is_form = -F.col("best.n") >= usual * F.col("n")
    judged = words.join(near, "word", "left").select(
        "word",
        "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(is_form, F.col("best.word")).alias("form"),
        F.when(is_form, -F.col("best.n")).alias("form_n"),
    )
    judged = materialize(judged, "forms")
    roots = _roots(judged.where("form is not null"))
    return judged.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
