"""Levels, tag sets and goals on small made-up events, against plain versions."""

import datetime as dt
import math
import random
from itertools import combinations

import numpy as np
import pytest

from eventlane.reports import levels, navigation, tags

START = dt.datetime(2024, 1, 1)


def cheapest(counts, shortest, penalty):
    """All ways to cut a series, tried one by one."""
    n = len(counts)
    noise = max(1.0, sum((a - b) ** 2 for a, b in zip(counts, counts[1:])) / (2 * (n - 1)))
    ways = []
    for size in range(max(1, n // shortest)):
        for cuts in combinations(range(shortest, n), size):
            edges = [0, *cuts, n]
            parts = [counts[a:b] for a, b in zip(edges, edges[1:])]
            if min(map(len, parts)) >= shortest:
                spread = sum(((p - p.mean()) ** 2).sum() for p in map(np.array, parts))
                ways.append((round(spread + penalty * noise * math.log(n) * len(parts), 6), len(parts), edges[:-1]))
    return min(ways)[2]


@pytest.mark.parametrize("seed", range(12))
def test_levels_are_the_cheapest_cut(seed):
    rng = np.random.default_rng(seed)
    counts = np.repeat(rng.integers(0, 12, 6), rng.integers(2, 6, 6)).astype(float)
    assert levels.cut_levels(counts, 3, 0.3) == cheapest(counts, 3, 0.3)


def test_planted_shifts_are_found_and_steady_series_have_one_level(spark):
    rng = random.Random(1)
    rows = []
    for day in range(150):
        at = START + dt.timedelta(days=day)
        rows += [(at, "moved")] * ((5 if day < 40 else 25 if day < 100 else 12) + rng.randint(-1, 1))
        rows += [(at, "steady")] * 3
    rows.append((START, "rare"))
    df = spark.createDataFrame(rows, "timestamp timestamp_ntz, action string")
    found = {}
    for row in levels.activity_change_points(df).orderBy("first_day").collect():
        found.setdefault(row.action, []).append(((row.first_day - START.date()).days, (row.last_day - START.date()).days))
    assert found["moved"] == [(0, 39), (40, 99), (100, 149)]
    assert found["steady"] == found["rare"] == [(0, 149)]
    assert levels.activity_change_points(df.limit(0)).isEmpty()


def test_tag_sets_equal_counting_all_sets(spark):
    rng = random.Random(2)
    carried = [sorted({rng.choice("abcdeé") for _ in range(rng.randint(0, 5))}) for _ in range(300)]
    texts = [rng.choice([",".join(c), str(c), ", ".join(reversed(c)) + (", " + c[0] if c else "")]) for c in carried] + [None]
    df = spark.createDataFrame([(t,) for t in texts], "tags string")
    counts = {}
    for own in carried:
        for size in range(1, len(own) + 1):
            for some in combinations(own, size):
                counts[some] = counts.get(some, 0) + 1
    total = len(texts)
    needed = max(3, math.ceil(total * 0.05))
    expected = {}
    for some, n in counts.items():
        for tag in some if n >= needed else ():
            rest = tuple(t for t in some if t != tag)
            confidence = n / (counts[rest] if rest else total)
            expected[rest, tag] = (n, pytest.approx(confidence), pytest.approx(confidence * total / counts[(tag,)]))
    found = tags.frequent_tag_sets(df, share=0.05).collect()
    assert {(tuple(r.antecedent), r.consequent): (r.event_count, r.confidence, r.lift) for r in found} == expected
    assert len(found) == len(expected) and any(len(rest) > 1 for rest, _ in expected)
    assert tags.frequent_tag_sets(df.limit(0)).isEmpty()


def test_goals_share_their_credit_across_a_days_border(spark):
    # One session over midnight with two goals, then a goal that starts its own session.
    steps = [("/a", "view", 0), ("/b", "view", 10), ("/a", "view", 20), ("/g", "add_to_cart", 30), ("/h", "add_to_cart", 40), ("/c", "add_to_cart", 100)]
    late = dt.datetime(2024, 1, 1, 23, 45)
    rows = [(f"{n}", "u@x.org", late + dt.timedelta(minutes=m), uri, action) for n, (uri, action, m) in enumerate(steps)]
    df = spark.createDataFrame(rows, "id string, email string, timestamp timestamp_ntz, uri string, action string")
    found = {r.uri: (r.goal_count, r.credit) for r in navigation.goal_attribution(df).collect()}
    assert found == {"/a": (1, 0.5), "/b": (1, 0.5), "/h": (1, 1.0), "/c": (1, 1.0)}
