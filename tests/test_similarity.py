"""Exact Jaccard top-5 equals a naive all-pairs computation, also when busy users dominate."""

import itertools
import random

import pytest

from eventlane.reports.similarity import similar_uris


def _brute(rows, n=5):
    users = {}
    for email, uri in rows:
        users.setdefault(uri, set()).add(email)
    out = []
    for a in users:
        scored = []
        for b in users:
            if a == b:
                continue
            c = len(users[a] & users[b])
            if c:
                scored.append((-(c / len(users[a] | users[b])), -c, b))
        for rank, (j, c, b) in enumerate(sorted(scored)[:n], 1):
            out.append((a, rank, b, -c, -j))
    return sorted(out)


@pytest.mark.parametrize("heavy_users", [0, 1, 2, 5])
def test_matches_brute_force_with_busy_users(spark, heavy_users):
    rng = random.Random(11)
    pages = [f"/p{i}" for i in range(60)]
    rows = set()
    # Two made-up monitoring accounts visit every page; a few users visit many.
    for bot in ("probe@watch.example", "crawler@bots.example"):
        rows.update((bot, p) for p in pages)
    for u in range(40):
        for p in rng.sample(pages, rng.choice([1, 2, 3, 25])):
            rows.add((f"user{u}@x.org", p))
    rows = sorted(rows)
    events = spark.createDataFrame(
        [(f"e{i}", e, u) for i, (e, u) in enumerate(itertools.chain(rows, rows[:30]))],
        "id string, email string, uri string",
    )
    got = sorted(
        (r["uri"], r["rank"], r["similar_uri"], r["common_users"], r["jaccard"])
        for r in similar_uris(events, heavy_users=heavy_users).collect()
    )
    want = _brute(rows)
    assert [g[:4] for g in got] == [w[:4] for w in want]
    assert all(abs(g[4] - w[4]) < 1e-12 for g, w in zip(got, want))
