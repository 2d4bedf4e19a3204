"""Key-set operators: the ids a batch replaces, deleting them, and upserting a batch.

These are the DataFrame forms of a keyed replace: an anti join removes target
rows whose key is in the batch, whatever their month, and a union adds the
batch.  ``sources.target.TargetTable.upsert`` publishes the same result
partition by partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def batch_keys(batch: DataFrame, key: str = "id") -> DataFrame:
    """The distinct non-null keys a batch will replace; never collected."""
    return batch.where(F.col(key).isNotNull()).select(key).distinct()


def delete_by_keys(target: DataFrame, keys: DataFrame, key: str = "id") -> DataFrame:
    """Target rows whose key is not in ``keys``; an empty key set keeps every row."""
    return target.join(keys.select(key), key, "left_anti")


def upsert_by_key(target: DataFrame, batch: DataFrame, key: str = "id") -> DataFrame:
    """Batch rows replace whole target rows with the same key; other target rows stay."""
    return delete_by_keys(target, batch_keys(batch, key), key).unionByName(batch.select(*target.columns))
