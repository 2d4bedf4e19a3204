"""Text quality by weak supervision: fallible rules vote, and their accuracies are learned from agreement.

Each rule says good, bad or nothing about a text.  Expectation-maximisation over
the counts of all vote patterns estimates how often each rule is right, without
any labels, and turns a pattern into the probability that the text is good.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlane.llm import text as T

METRICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper", "n_letters", "n_marks", "n_echoes", "n_plain"]

#: A word that already stood among so many words before it is an echo.
ECHO = 20

_SYMBOL = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
_MARK = np.isin(np.arange(256), np.frombuffer(b"!?", np.uint8))
_UPPER = np.isin(np.arange(256), np.arange(65, 91))
_LETTER = _UPPER | np.isin(np.arange(256), np.arange(97, 123))
#: Letters, digits, and the first byte of every character beyond ASCII.
_PLAIN = _LETTER | np.isin(np.arange(256), np.arange(48, 58)) | (np.arange(256) >= 0xC0)
_NEWLINE = np.arange(256) == 10


def _count(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(flags) + 1, np.int64)
    np.cumsum(flags, out=sums[1:])
    return np.diff(sums[offsets])


def _repeats(rows: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each entry, whether its hash occurs again in the same row, and whether it occurred before."""
    order = np.lexsort((hashes, rows))
    same = (np.diff(rows[order]) == 0) & (np.diff(hashes[order]) == 0)
    again, before = np.zeros(len(rows), bool), np.zeros(len(rows), bool)
    again[order[1:]] = before[order[1:]] = same
    again[order[:-1]] |= same
    return again, before


def _echoes(rows: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """For each word, whether the same one stands in the same row at most ECHO words before it."""
    order = np.lexsort((hashes, rows))
    found = np.zeros(len(rows), bool)
    found[order[1:]] = (np.diff(rows[order]) == 0) & (np.diff(hashes[order]) == 0) & (np.diff(order) <= ECHO)
    return found


def measure(data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    """The metrics of every text of a block."""
    starts, ends, first = T.words(data, offsets)
    n_words = np.diff(first)
    in_word = ~T.SPACE[data]
    hashes = T.span_hashes(data, starts, ends)

    window, counts = T.windows(first, 3)
    rows = np.repeat(np.arange(len(counts)), counts)
    again, _ = _repeats(rows, T.window_hashes(hashes, window, 3))
    covered = np.zeros(len(hashes), bool)
    for shift in range(3):
        covered[window[again] + shift] = True

    # A line counts when it holds a word.
    line_start, line_end, first_line = T.spans(~_NEWLINE[data], offsets)
    filled = np.searchsorted(starts, line_end) > np.searchsorted(starts, line_start)
    line_row = np.repeat(np.arange(len(n_words)), np.diff(first_line))
    _, before = _repeats(line_row[filled], T.span_hashes(data, line_start[filled], line_end[filled]))

    return {
        "n_words": n_words,
        "word_chars": _count(in_word & (data & 0xC0 != 0x80), offsets),
        "n_symbols": _count(_SYMBOL[data], offsets),
        "n_dup_lines": np.bincount(line_row[filled][before], minlength=len(n_words)),
        "n_repeat_words": _count(covered, first),
        "n_lines": np.bincount(line_row[filled], minlength=len(n_words)),
        "n_upper": _count(_UPPER[data], offsets),
        "n_letters": _count(_LETTER[data], offsets),
        "n_marks": _count(_MARK[data], offsets),
        "n_echoes": _count(_echoes(np.repeat(np.arange(len(n_words)), n_words), hashes), first),
        "n_plain": _count(_PLAIN[data], offsets),
    }


def with_metrics(df: DataFrame, text: str = "text") -> DataFrame:
    """Add a struct column ``metrics`` with the counts named in METRICS; a null text counts as empty.

    ``n_dup_lines`` counts lines that equal an earlier line, ``n_repeat_words``
    the words inside any three-word window that the text has twice or more,
    ``n_echoes`` words that stood shortly before, ``n_plain`` characters that are
    letters, digits or beyond ASCII.
    """

    def counts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            parts = [measure(data, offsets) for _, _, data, offsets in T.blocks(*T.text_bytes(batch))]
            columns = [np.concatenate([p[m] for p in parts] or [np.zeros(0)]).astype(np.int64) for m in METRICS]
            yield pa.StructArray.from_arrays([pa.array(c) for c in columns], METRICS)

    T.bound_batches(df.sparkSession)
    return df.withColumn("metrics", F.arrow_udf(counts, ", ".join(f"{m} long" for m in METRICS))(F.col(text)))


def default_rules(m: Column) -> dict[str, Column]:
    """One vote per rule from a metrics struct: 1 good, -1 bad, 0 abstains.

    Every rule votes both ways, and each fault is seen by more than one rule:
    only rules that agree or contradict each other show which of them to trust.
    """

    def share(part: str, whole: str) -> Column:
        return m[part] / F.greatest(m[whole], F.lit(1))

    def vote(bad: Column, good: Column) -> Column:
        return F.when(bad, -1).when(good, 1).otherwise(0)

    symbols, marks, capitals = share("n_symbols", "n_words"), share("n_marks", "n_words"), share("n_upper", "n_letters")
    lines, repeats, echoes = share("n_dup_lines", "n_lines"), share("n_repeat_words", "n_words"), share("n_echoes", "n_words")
    plain, length = share("n_plain", "word_chars"), share("word_chars", "n_words")
    return {
        "symbols": vote(symbols > 0.1, symbols < 0.02),
        "plain": vote(plain < 0.8, plain > 0.9),
        "marks": vote(marks > 0.3, marks < 0.1),
        "capitals": vote(capitals > 0.4, capitals < 0.2),
        "lines": vote((lines > 0.3) & (m["n_dup_lines"] >= 3), lines < 0.1),
        "repeats": vote(repeats > 0.3, repeats < 0.1),
        "echoes": vote(echoes > 0.6, echoes < 0.4),
        "word_length": vote((length < 2.5) | (length > 7), length.between(3, 6.5)),
        "size": vote(m["n_words"] < 20, m["n_words"] >= 100),
    }


def fit_votes(patterns: np.ndarray, counts: np.ndarray, rounds: int = 500, tolerance: float = 1e-9) -> np.ndarray:
    """The probability of a good text for each vote pattern, by expectation-maximisation.

    ``patterns`` has a row for each pattern and a column for each rule.  Rules
    are taken as independent given the quality.  At the start a text that any rule
    found bad is rather bad; from then on a rule counts as much as the others bear
    it out.  Ten counts of prior belief keep estimates off 0 and 1.
    """
    votes = np.stack([patterns == v for v in (-1, 0, 1)], axis=2).astype(float)
    good = np.where((patterns < 0).any(axis=1), 0.3, 0.9)
    prior = np.array([[2.0, 2.0, 6.0], [6.0, 2.0, 2.0]])
    for _ in range(rounds):
        weight = np.stack([good, 1 - good]) * counts
        seen = np.einsum("cp,prv->crv", weight, votes) + prior[:, None, :]
        log = np.log(seen / seen.sum(axis=2, keepdims=True))
        share = (weight.sum(axis=1) + 1) / (counts.sum() + 2)
        score = np.einsum("prv,crv->cp", votes, log) + np.log(share)[:, None]
        new = 1 / (1 + np.exp(np.clip(score[1] - score[0], -700, 700)))
        if np.abs(new - good).max(initial=0) < tolerance:
            return new
        good = new
    return good


def score_quality(df: DataFrame, votes: dict[str, Column]) -> DataFrame:
    """Add ``quality``, the probability that a row's text is good given all rules' votes.

    The accuracies come from the vote patterns of all rows.  There are at most
    3 to the power of the number of rules of them, so counts of patterns, not
    rows, reach the driver, and scores return as a table of that size.
    """
    if len(votes) > 10:
        raise ValueError("at most 10 rules: the table of vote patterns grows as 3 to their number")
    pattern = F.concat_ws(",", *[v.cast("string") for v in votes.values()])
    voted = df.withColumn("_votes", pattern)
    found = voted.groupBy("_votes").count().collect()
    if not found:
        return df.withColumn("quality", F.lit(None).cast("double"))
    table = np.array([[int(v) for v in r["_votes"].split(",")] for r in found])
    good = fit_votes(table, np.array([r["count"] for r in found], float))
    scores = df.sparkSession.createDataFrame([(r["_votes"], float(g)) for r, g in zip(found, good)], "_votes string, quality double")
    return voted.drop("quality").join(F.broadcast(scores), "_votes").drop("_votes")
