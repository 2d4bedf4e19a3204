"""Spark session settings the jobs rely on, and the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job assumes.  UTC matters because date_trunc / date_format go
# through the session zone; AQE re-plans joins and coalesces shuffle output at
# run time; skew-join splits oversized join partitions.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.optimizer.runtime.bloomFilter.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the jobs rely on to an existing session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Lineage cuts and intermediate tables go there so they survive executor loss.
    The setting is read from the session; a job never falls back to a
    machine-local folder.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder under the shared folder for one run."""
    return f"{shared_dir(spark)}/eventlane-{purpose}-{uuid.uuid4().hex[:12]}"


def materialize(df, purpose: str):
    """Write ``df`` once as Parquet under the shared folder and read it back.

    Used where one intermediate feeds several actions (a cleaned batch feeds
    validation, the quarantine and the publish): it is computed once, and its
    lineage is cut, so a lost executor does not recompute the files it came
    from.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, purpose)
    df.write.mode("overwrite").parquet(path, compression="zstd")
    return spark.read.parquet(path)


def finished_writes(spark: SparkSession, pattern: str) -> list[str]:
    """Names of the folders matching ``pattern`` whose write has ended, in order; a stopped write is not among them."""
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{pattern}/_SUCCESS")
    found = path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path)
    return sorted(f.getPath().getParent().getName() for f in found or [])
