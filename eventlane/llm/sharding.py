"""Split rows into shards by jump consistent hashing.

A row's shard follows from its key and the number of shards alone.  Adding a
shard moves only the rows that the new shard takes, about one in ``n + 1``.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows of a shard are numbered in so many separate groups, so that no task sorts a whole shard.
GROUPS = 4096


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """The shard, 0 to ``shards`` - 1, of every unsigned 64-bit key."""
    keys = keys.astype(np.uint64)
    shard = np.zeros(len(keys), np.int64)
    active = np.arange(len(keys))
    while len(active):
        keys[active] = keys[active] * np.uint64(2862933555777941757) + np.uint64(1)
        # The next shard count at which this key moves.
        draw = (keys[active] >> np.uint64(33)).astype(np.float64) + 1
        jump = np.floor((shard[active] + 1) * (2.0**31 / draw))
        inside = jump < shards
        active = active[inside]
        shard[active] = jump[inside].astype(np.int64)
    return shard


def shard_of(key: Column, shards: int) -> Column:
    """The shard of a key of any type; keys are hashed first, and all null keys share a shard."""

    def place(hashes: pa.Array) -> pa.Array:
        return pa.array(jump_hash(hashes.to_numpy(zero_copy_only=False).view(np.uint64), shards), pa.int32())

    return F.arrow_udf(place, "int")(F.xxhash64(key))


def assign_shards(df: DataFrame, key: str, shards: int, groups: int = GROUPS) -> DataFrame:
    """Add ``shard`` and ``slot``, the row's gapless number from 0 within its shard.

    Slots are dealt in ``groups`` separate groups of a shard, each numbered on
    its own and moved up by the sizes of those before it.  The sizes are at most
    ``shards * groups`` numbers, which bounds the broadcast.  Within a group rows
    are ordered by all sortable columns, so only identical rows can swap slots.
    Columns named ``shard`` and ``slot`` in the input are replaced.
    """
    columns = [c for c in df.columns if c not in ("shard", "slot")]
    spread = F.pmod(F.xxhash64(*columns, F.lit("slot")), F.lit(groups)).cast("int")
    placed = df.select(*columns, shard_of(F.col(key), shards).alias("shard"), spread.alias("_group"))
    sizes = placed.groupBy("shard", "_group").count()
    before = F.sum("count").over(Window.partitionBy("shard").orderBy("_group")) - F.col("count")
    offsets = sizes.select("shard", "_group", before.alias("_before"))
    within = F.row_number().over(Window.partitionBy("shard", "_group").orderBy(*columns)) - 1
    return (
        placed.withColumn("_within", within)
        .join(F.broadcast(offsets), ["shard", "_group"])
        .select(*columns, "shard", (F.col("_before") + F.col("_within")).alias("slot"))
    )
