"""Spelling groups against a comparison of all words with each other.  All words are made up for the tests."""

import re
from collections import Counter

import numpy as np

from eventlane.llm import spelling


def one_edit(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    long, short = (a, b) if len(a) > len(b) else (b, a)
    return any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def expected(counts):
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        if best is not None and counts[best] >= 10 * counts[word]:
            form[word] = best
    rows = set()
    for word, n in counts.items():
        root = word
        while root in form:
            root = form[root]
        rows.add((word, form.get(word), root, n, len(near[word]), counts.get(form.get(word))))
    return rows


def test_words_are_runs_of_latin_letters(spark):
    texts = [None, "", "AbÉd×ÿ x1yz", "ābc abÉd×ÿ", "z" * 9000, "z" * 9000 + "-" + "Z" * 9000]
    df = spark.createDataFrame([(t, "clash") for t in texts], "text string, word string")
    runs = [w for t in texts for w in re.findall("[a-zÀ-ÿ]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))]
    assert {r.word: r.n for r in spelling.count_words(df, 2).collect()} == {w: n for w, n in Counter(runs).items() if len(w) > 1}


def test_groups_equal_a_comparison_of_all_words(spark):
    rng = np.random.default_rng(5)
    base = ["".join(rng.choice(list("abcdefgrvéÿ"), size)) for size in rng.integers(1, 9, 60)]
    words = set(base) | {w[:1] + w[2:] for w in base} | {w[:2] + "q" + w[3:] for w in base} | {"aaaa", "aaaaa", "y" * 3000, "y" * 3001}
    counts = {w: int(10 ** rng.integers(0, 4)) for w in words if w}
    counts |= {"chained": 5, "chainedd": 50, "chaineddd": 500, "chainedddd": 5000, "tieaaaa": 2, "tieaaab": 30, "tieaaac": 30}
    df = spark.createDataFrame([(w, n, "clash") for w, n in counts.items()], "word string, n long, near string")
    found = spelling.group_spellings(df)
    assert {(r.word, r.form, r.root, r.n, r.n_near, r.form_n) for r in found.collect()} == expected(counts)
    assert found.count() == len(counts)
    assert spelling.group_spellings(df.limit(0)).isEmpty()


def test_a_full_filter_loses_no_pair(spark, monkeypatch):
    monkeypatch.setattr(spelling, "MOST_BITS", 64)
    df = spark.createDataFrame([("colour", 5), ("color", 9), ("colored", 2)] + [(f"w{chr(97 + i)}{chr(97 + j)}", 1) for i in range(26) for j in range(0, 26, 7)], "word string, n long")
    pairs = {(r.word, r.near) for r in spelling.near_words(df).collect()}
    words = [r.word for r in df.collect()]
    assert pairs == {(a, b) for a in words for b in words if one_edit(a, b)}
