"""Approximate reports stay within their stated error bounds (exact answers computed here)."""

import math

import pytest
from pyspark.sql import functions as F

from eventlane.reports import approx, navigation, users
from tests.conftest import folder


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def events(spark, request):
    return spark.read.parquet(f"{folder(request.param)}/activity_store.parquet")


def test_distinct_users_per_day_within_5_percent(events):
    exact = {r[0]: r[1] for r in events.groupBy(F.to_date("timestamp")).agg(F.countDistinct("email")).collect()}
    got = {r["day"]: r["approx_users"] for r in approx.approx_distinct_users_per_day(events).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[d] - exact[d]) <= 0.05 * exact[d] and got[d] >= 1 for d in exact)


def test_company_reach_within_5_percent(events):
    exact = {r[0]: (r[1], r[2]) for r in events.groupBy("company").agg(F.count(F.lit(1)), F.countDistinct("email")).collect()}
    for r in approx.approx_company_reach(events).collect():
        n, users_ = exact[r["company"]]
        assert r["event_count"] == n and abs(r["approx_users"] - users_) <= 0.05 * users_


def test_top_uris_rules(events):
    total = events.count()
    share = {r[0]: r[1] / total for r in events.groupBy("uri").count().collect()}
    got = {r["uri"]: r["estimated_share"] for r in approx.approx_top_uris(events).collect()}
    assert all(u in got for u, s in share.items() if s >= 0.01)
    assert all(share[u] >= 0.005 and abs(v - share[u]) <= 0.1 * share[u] for u, v in got.items())


def test_gap_percentiles_rank_bound(events):
    gaps = sorted(r["gap_seconds"] for r in users.gaps(events).collect())
    n = len(gaps)
    for r in approx.approx_gap_percentiles(events).collect():
        p, v = r["percentile"], r["gap_seconds"]
        ranks = [i + 1 for i, g in enumerate(gaps) if g == v]
        assert ranks and any(abs(k - p * n) <= 0.01 * n + 1 for k in ranks)


def test_events_per_user_deciles_rank_bound(events):
    counts = sorted(r[1] for r in events.groupBy("email").count().collect())
    n = len(counts)
    rows = approx.approx_events_per_user_quantiles(events).collect()
    assert [r["quantile"] for r in rows] == [round(0.1 * i, 1) for i in range(1, 10)]
    for r in rows:
        ranks = [i + 1 for i, c in enumerate(counts) if c == r["events"]]
        assert any(abs(k - r["quantile"] * n) <= 0.01 * n + 1 for k in ranks)


def test_sample_is_reproducible_and_bounded(events):
    f = 0.3
    a = approx.sample_events_by_month(events, f, 7)
    b = approx.sample_events_by_month(events.repartition(5), f, 7)
    assert sorted(r["id"] for r in a.collect()) == sorted(r["id"] for r in b.collect())
    months = {r[0]: r[1] for r in events.groupBy(F.trunc("timestamp", "month")).count().collect()}
    kept = {r[0]: r[1] for r in a.groupBy(F.trunc("timestamp", "month")).count().collect()}
    for m, n in months.items():
        assert abs(kept.get(m, 0) - f * n) <= 4 * math.sqrt(n * f * (1 - f)) + 1


def test_pagerank_sums_to_one(events):
    total = navigation.uri_pagerank(events, tolerance=1e-9).agg(F.sum("pagerank")).first()[0]
    assert abs(total - 1.0) < 1e-6


def test_pagerank_equals_dense_power_iteration(spark, events):
    import numpy as np

    edges = navigation.navigation_transitions(events).collect()
    nodes = sorted({r[0] for r in edges} | {r[1] for r in edges})
    ix = {u: i for i, u in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for a, b, c in edges:
        w[ix[a], ix[b]] += c
    out = w.sum(axis=1)
    has_out = out > 0
    p = np.zeros((n, n))
    p[has_out] = w[has_out] / out[has_out, None]
    v = np.full(n, 1.0 / n)
    for _ in range(2000):
        nxt = 0.15 / n + 0.85 * (v @ p + v[~has_out].sum() / n)
        if np.abs(nxt - v).sum() < 1e-15:
            break
        v = nxt
    got = {r["uri"]: r["pagerank"] for r in navigation.uri_pagerank(events).collect()}
    assert set(got) == set(nodes)
    assert max(abs(got[u] - v[ix[u]]) / v[ix[u]] for u in nodes) < 1e-6


def test_pagerank_does_not_send_ranks_through_the_driver(spark, monkeypatch):
    moves, materialize = [], navigation.materialize

    def planned(df, purpose):
        if purpose == "pagerank-ranks":
            moves.append(df._jdf.queryExecution().executedPlan().toString())
        return materialize(df, purpose)

    monkeypatch.setattr(navigation, "materialize", planned)
    rows = [(f"{n}", "u@x.test", uri) for n, uri in enumerate("abacab")]  # made up for the test
    visits = spark.createDataFrame(rows, "id string, email string, uri string").withColumn("timestamp", F.lit("2024-01-01").cast("timestamp_ntz"))
    assert navigation.uri_pagerank(visits).count() == 3
    assert moves and not any("Broadcast" in plan for plan in moves)
