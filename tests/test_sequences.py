"""Bucketed sequence operators equal a plain window over each whole user."""

import datetime as dt
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from eventlane.operators.percentiles import group_median
from eventlane.operators.sequences import sessionize, with_previous


@pytest.fixture(scope="module")
def events(spark):
    rng = random.Random(7)
    base = dt.datetime(2024, 1, 1)
    rows = []
    for i in range(4000):
        # "hot" owns most rows, as a monitoring account would; ties in time occur.
        user = rng.choice(["hot"] * 6 + ["a", "b", None])
        t = base + dt.timedelta(minutes=rng.choice([0, 30, 31]) + 30 * rng.randint(0, 1500))
        rows.append((f"{i:05d}", user, t, rng.choice(["/x", "/y", None])))
    rows.append(("99998", "edge", base, "/e"))
    rows.append(("99999", "edge", base + dt.timedelta(minutes=30), "/f"))
    return spark.createDataFrame(rows, "id string, email string, ts timestamp_ntz, uri string")


@pytest.mark.parametrize("depth", [1, 2])
@pytest.mark.parametrize("grain", ["day", "hour"])
def test_with_previous_matches_window(events, depth, grain):
    got = with_previous(events, "email", ["ts", "id"], ["uri", "ts"], depth, grain)
    w = Window.partitionBy("email").orderBy("ts", "id")
    exp = events
    for k in range(1, depth + 1):
        exp = exp.withColumn(f"prev{k}_uri", F.lag("uri", k).over(w)).withColumn(f"prev{k}_ts", F.lag("ts", k).over(w))
        exp = exp.withColumn(f"has_prev{k}", F.row_number().over(w) > k)
    cols = ["id"] + [c for k in range(1, depth + 1) for c in (f"prev{k}_uri", f"prev{k}_ts", f"has_prev{k}")]
    assert sorted(map(tuple, got.select(*cols).collect())) == sorted(map(tuple, exp.select(*cols).collect()))


def test_sessionize_matches_window(events):
    got = sessionize(events, "email", "ts", "id", 30 * 60).select("id", "session_number", "session_start")
    w = Window.partitionBy("email").orderBy("ts", "id")
    prev = F.lag("ts").over(w)
    start = (prev.isNull() | (F.timestamp_diff("SECOND", prev, F.col("ts")) > 1800)).cast("int")
    run = w.rowsBetween(Window.unboundedPreceding, 0)
    exp = events.withColumn("s", start).select(
        "id",
        F.sum("s").over(run).cast("int").alias("session_number"),
        F.max(F.when(F.col("s") == 1, F.col("ts"))).over(run).alias("session_start"),
    )
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, exp.collect()))
    # Exactly 30 minutes apart stays in one session.
    edge = got.where(F.col("id").isin("99998", "99999")).select("session_number").distinct().count()
    assert edge == 1


def test_group_median_is_exact(spark):
    rng = random.Random(3)
    rows = [("g", float(rng.choice([1, 2, 2, 3, 1000, 1e6]))) for _ in range(1001)]
    rows += [("h", 1.0), ("h", 4.0), ("k", -2.5), ("k", 0.0), ("k", 7.25), ("k", 7.25), ("n", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r["g"]: r["median"] for r in group_median(df, "g", "v").collect()}
    exp = {r[0]: r[1] for r in df.groupBy("g").agg(F.percentile("v", 0.5)).collect() if r[1] is not None}
    assert got == pytest.approx(exp)


def test_merging_chunk_sessions_equals_sessionizing_all(spark, events):
    from eventlane.operators.sequences import merge_intervals

    def sessions_of(df):
        return (
            sessionize(df, "email", "ts", "id", 30 * 60)
            .groupBy("email", "session_number")
            .agg(F.min("ts").alias("s"), F.max("ts").alias("e"), F.count(F.lit(1)).alias("n"))
            .drop("session_number")
        )

    whole = sorted(map(tuple, sessions_of(events).collect()), key=repr)
    # Sessions of arbitrary chunks (arrival order is not time order), merged.
    chunk = F.pmod(F.xxhash64("id"), F.lit(3))
    parts = [sessions_of(events.where(chunk == k)) for k in range(3)]
    merged = merge_intervals(parts[0].unionByName(parts[1]).unionByName(parts[2]), "email", "s", "e", "n", 30 * 60)
    assert sorted(map(tuple, merged.select("email", "s", "e", "n").collect()), key=repr) == whole
