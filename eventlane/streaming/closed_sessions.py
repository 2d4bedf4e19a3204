"""User sessions that are emitted once, when no later line can change them, and then forgotten.

Lines count only if they are not much older than their file.  The watermark is
therefore the time of arrival minus that lateness: once it passes a session's end
by more than the gap, the session is closed.  Each user's state holds the open
sessions alone, and a timer for the first that may close.

Lines are first joined into stretches where they are read, so that even a very
busy user sends few rows to the task that holds its state.  Micro-batches only put
their stretches aside; the state takes them all at once at the end of a run, so its
cost does not grow with the number of batches.  Stretches that were taken are kept;
retention is left to the storage's lifecycle rules.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from eventlane.functions import parse_timestamp

SESSIONS = "email string, session_start timestamp_ntz, session_end timestamp_ntz, event_count long"
STRETCHES = "email string, first long, last long, lines long, arrived_at timestamp"

Stretch = tuple[int, int, int]


def join_stretches(stretches: Iterable[Stretch], gap: int) -> list[Stretch]:
    """First, last and number of lines of the sessions that stretches form, wherever they overlap or nearly meet."""
    joined: list[list[int]] = []
    for first, last, lines in sorted(stretches):
        if joined and first - joined[-1][1] <= gap:
            joined[-1][1] = max(joined[-1][1], last)
            joined[-1][2] += lines
        else:
            joined.append([first, last, lines])
    return [tuple(s) for s in joined]


def _combine(gap: int):
    """Join the lines of each Arrow batch; a batch without any still tells how far arrival has come."""

    def combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            arrived = pc.max(batch.column("arrived_at"))
            lines = pa.table(batch).filter(pc.field("counts")).sort_by([("email", "ascending"), ("at", "ascending")])
            at = lines.column("at").to_numpy()
            email = lines.column("email").combine_chunks()
            user = email.dictionary_encode().indices.to_numpy(zero_copy_only=False)
            first = np.flatnonzero(np.concatenate([[True], (np.diff(user) != 0) | (np.diff(at) > gap)])) if len(at) else np.zeros(0, np.int64)
            end = np.append(first[1:], len(at)) if len(at) else first
            # The row without a user carries the time of arrival alone.
            columns = [
                pa.concat_arrays([email.take(pa.array(first)), pa.nulls(1, email.type)]),
                pa.array(np.append(at[first], 0), pa.int64()),
                pa.array(np.append(at[end - 1], 0), pa.int64()),
                pa.array(np.append(end - first, 0), pa.int64()),
                pa.array([arrived.as_py()] * (len(first) + 1), batch.schema.field("arrived_at").type),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["email", "first", "last", "lines", "arrived_at"])

    return combine


def _close(gap: int, until: int):
    """Keep a user's open sessions as state, and emit those that end more than the gap before ``until``.

    ``until`` is where the watermark stands after all lines at hand, to the microsecond.  The watermark itself
    counts in milliseconds and is rounded up: it only wakes users without new lines.
    """

    def close(key: tuple[str | None], parts: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if key[0] is None:
            return
        known = list(zip(*state.get)) if state.exists else []
        for part in parts:
            known += zip(part["first"].tolist(), part["last"].tolist(), part["lines"].tolist())
        sessions = join_stretches(known, gap)
        still_open = [s for s in sessions if s[1] + gap >= until]
        if still_open:
            state.update(tuple(map(list, zip(*still_open))))
            state.setTimeoutTimestamp(max(state.getCurrentWatermarkMs(), min(s[1] + gap for s in still_open) // 1000))
        elif state.exists:
            state.remove()
        closed = [(key[0], *s) for s in sessions if s[1] + gap < until]
        if closed:
            yield pd.DataFrame(closed, columns=["email", "first", "last", "lines"])

    return close


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    try:
        return spark.read.parquet(path)
    except AnalysisException:  # nothing was ever written
        return spark.createDataFrame([], schema)


def late_lines_path(output: str) -> str:
    """Where the lines are that came too late to count."""
    return f"{output}/late"


def stream_closed_sessions(
    lines: DataFrame, output: str, checkpoint: str, lateness: dt.timedelta = dt.timedelta(days=45), gap: dt.timedelta = dt.timedelta(minutes=30)
) -> DataFrame:
    """Process every available line and return all sessions closed so far.

    A session ends when a user has no line for more than ``gap``.  A line whose
    event is more than ``lateness`` older than its file's arrival is set aside in
    ``late_lines_path``; lines without a time or email are left out.  Files must
    come in the order of their arrival.  The checkpoint keeps the open sessions
    across restarts.
    """
    spark = lines.sparkSession
    micro = dt.timedelta(microseconds=1)
    epoch = F.lit(dt.datetime(1970, 1, 1)).cast("timestamp_ntz")
    unlisted = F.raise_error(F.lit("a delivered file has no manifest row")).cast("timestamp")
    timed = lines.withColumn("event_time", parse_timestamp("timestamp")).withColumn("arrived_at", F.coalesce("arrived_at", unlisted))
    at = F.timestamp_diff("MICROSECOND", epoch, F.col("event_time"))
    usable = F.col("event_time").isNotNull() & F.col("email").isNotNull()
    late = F.unix_micros("arrived_at") - at > lateness // micro

    def run(name: str, stream: DataFrame) -> None:
        writer = stream.writeStream.format("parquet").outputMode("append").option("checkpointLocation", f"{checkpoint}/{name}")
        writer.trigger(availableNow=True).start(f"{output}/{name}").awaitTermination()

    def settle() -> None:
        """Take every stretch put aside into the state, and emit the sessions that this closes."""
        arrived = _read(spark, f"{output}/stretches", STRETCHES).agg(F.unix_micros(F.max("arrived_at"))).first()[0]
        if arrived is None:  # no line has ever arrived
            return
        closed = (
            spark.readStream.schema(STRETCHES)
            .parquet(f"{output}/stretches")
            .withColumn("arrived_at", F.col("arrived_at") + F.expr("INTERVAL '0.001' SECOND"))
            .withWatermark("arrived_at", f"{lateness // dt.timedelta(milliseconds=1)} milliseconds")
            .groupBy("email")
            .applyInPandasWithState(
                _close(gap // micro, arrived - lateness // micro),
                "email string, first long, last long, lines long",
                "first array<long>, last array<long>, lines array<long>",
                "append",
                GroupStateTimeout.EventTimeTimeout,
            )
            .select(
                "email",
                F.timestamp_add("MICROSECOND", F.col("first"), epoch).alias("session_start"),
                F.timestamp_add("MICROSECOND", F.col("last"), epoch).alias("session_end"),
                F.col("lines").alias("event_count"),
            )
        )
        run("sessions", closed)

    # What a stopped run put aside is settled before new lines come, so that no session closes ahead of its lines.
    settle()
    stretches = timed.select("email", "arrived_at", at.alias("at"), F.coalesce(usable & ~late, F.lit(False)).alias("counts"))
    run("stretches", stretches.mapInArrow(_combine(gap // micro), STRETCHES))
    run("late", timed.where(usable & late))
    settle()
    return _read(spark, f"{output}/sessions", SESSIONS)
