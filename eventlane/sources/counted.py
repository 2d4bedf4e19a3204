"""A target table that keeps its number of events per day, user and company up to date.

Each upsert first writes down the rows that it removes and those that it adds.
The stored counts then change by the difference, so the target is never counted
again.  An upsert that was stopped half-way is finished from what it wrote down
before the next one begins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlane.schema import TARGET_COLUMNS
from eventlane.session import finished_writes
from eventlane.sources.target import TargetTable

REPORT = ["report", "item"]


def count_events(rows: DataFrame, change: str | None = None) -> DataFrame:
    """``event_count`` of every ``item`` (a date, email or company) of the three reports, in one pass over the rows.

    With ``change``, a column of 1 and -1, rows count with that sign; items that
    end up without a change are left out.
    """
    items = {"day": F.to_date("timestamp").cast("string"), "user": F.col("email"), "company": F.col("company")}
    pairs = F.array(*[F.struct(F.lit(report).alias("report"), item.alias("item")) for report, item in items.items()])
    signed = rows.select(F.explode(pairs).alias("of"), (F.col(change) if change else F.lit(1)).cast("long").alias("n"))
    return signed.groupBy("of.report", "of.item").agg(F.sum("n").alias("event_count")).where("event_count != 0")


class CountedTable(TargetTable):
    """A ``TargetTable`` with stored event counts in the folder ``counts``; one writer at a time."""

    def __init__(self, spark: SparkSession, name: str, location: str, counts: str):
        super().__init__(spark, name, location)
        self.counts = counts.rstrip("/")

    def _path(self, kind: str, number: int) -> str:
        return f"{self.counts}/{kind}-{number:010d}"

    def _last(self, kind: str) -> int:
        names = finished_writes(self.spark, f"{self.counts}/{kind}-*")
        return int(names[-1].rsplit("-", 1)[1]) if names else -1

    def event_counts(self) -> DataFrame:
        """The stored counts: ``report``, ``item``, ``event_count``."""
        return self.spark.read.parquet(self._path("counts", self._last("counts")))

    def create(self) -> CountedTable:
        """Create the table if absent, and count its rows if they were never counted."""
        super().create()
        if self._last("counts") < 0:
            self._count_all()
        return self

    def _count_all(self) -> None:
        count_events(self.read()).write.mode("overwrite").parquet(self._path("counts", self._last("counts") + 1))

    def append(self, rows: DataFrame) -> None:
        """Append rows and count the table anew: an append can't be repeated, so there is no difference to rely on."""
        self._finish()
        super().append(rows)
        self._count_all()

    def upsert(self, batch: DataFrame) -> None:
        self._finish()
        batch = batch.select(*TARGET_COLUMNS)
        removed = self.read().join(batch.select("id"), "id", "left_semi").select(*TARGET_COLUMNS)
        changes = removed.withColumn("change", F.lit(-1)).union(batch.withColumn("change", F.lit(1)))
        changes.write.mode("overwrite").parquet(self._path("changes", self._last("counts") + 1))
        self._finish()

    def _finish(self) -> None:
        """Publish and count the changes that were written down but not counted yet, if there are any."""
        last = self._last("counts")
        if self._last("changes") <= last:
            return
        changes = self.spark.read.parquet(self._path("changes", last + 1))
        super().upsert(changes.where("change = 1"))
        both = self.event_counts().union(count_events(changes, "change"))
        updated = both.groupBy(*REPORT).agg(F.sum("event_count").alias("event_count")).where("event_count != 0")
        updated.write.mode("overwrite").parquet(self._path("counts", last + 1))
