"""A Merkle manifest: one digest for a whole table, and for every row a short proof that it belongs to it.

Rows are the leaves of one tree for each group, and the trees' roots are the
leaves of a last tree.  Every three neighbours become the hash of their digests,
level by level.

The trees are worked through forward in time: a node sends its digest to its
parent through a queue ordered by node label, so a parent is reached only when
all its children are done.  Between tasks the queue is the shuffle, whose labels
are blocks of seven levels; within a task it is a heap.  A block has at most 2,187 nodes
whatever the size of its group.  Proofs then travel the other way, from the root
to the leaves.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from eventlane.llm.text import bound_batches
from eventlane.session import materialize

#: Neighbours that are hashed together.
RUN = 3
#: Levels that one task works through at once.
LEVELS = 7

#: What the manifest adds to the columns of a table.
ADDED = ["leaf", "subroot", "root", "path", "siblings"]

Label = tuple[int, int]


def row_digest(*columns: Column) -> Column:
    """SHA-256 of a row's values, each with its length in front, so that no two rows spell the same text; a null is ``-``."""

    def framed(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(framed, columns)), 256)


def _hash(digests: list[str]) -> str:
    return sha256("".join(digests).encode()).hexdigest()


def _height(total: int, most: int) -> int:
    """Levels above the nodes of a tree that has ``total`` of them here, ``most`` at the most."""
    levels = 0
    while levels < most and RUN**levels < total:
        levels += 1
    return levels


def _rise(digests: list[str], levels: int) -> tuple[str, dict[Label, list[str]]]:
    """The digest on top of a block, and the children of each of its inner nodes by label (level, place)."""
    queue = [((1, place // RUN), place, digest) for place, digest in enumerate(digests)] if levels else []
    runs: dict[Label, list[str]] = {}
    top = digests[0]
    while queue:
        label = queue[0][0]
        run = []
        while queue and queue[0][0] == label:
            run.append(heapq.heappop(queue)[2])
        runs[label] = run
        top = _hash(run)
        if label[0] < levels:
            heapq.heappush(queue, ((label[0] + 1, label[1] // RUN), label[1], top))
    return top, runs


def _fall(runs: dict[Label, list[str]], levels: int, path: str, siblings: str) -> dict[Label, tuple[str, str]]:
    """Path and siblings of every leaf of a block, given those of its top."""
    inbox = {(levels, 0): (path, siblings)}
    for level, place in reversed(runs):
        path, siblings = inbox.pop((level, place))
        run = runs[level, place]
        for at in range(len(run)):
            others = "".join(run[:at] + run[at + 1 :])
            inbox[level - 1, place * RUN + at] = (f"{at}{len(run)}{path}", others + siblings)
    return inbox


def _top(most: int) -> Callable[[pa.Table], pa.Table]:
    """Reduce a block to the node on top of it."""

    def top(block: pa.Table) -> pa.Table:
        block = block.sort_by("position")
        total = block.column("total")[0].as_py()
        digest, _ = _rise(block.column("digest").to_pylist(), _height(total, most))
        place = block.column("position")[0].as_py() // RUN**most
        return pa.table({"tree": block.column("tree")[:1], "position": [place], "total": [-(-total // RUN**most)], "digest": [digest]})

    return top


def _deliver(most: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Give the nodes of a block their proofs, from the one that its top has received."""

    def deliver(block: pa.Table, message: pa.Table) -> pa.Table:
        block = block.sort_by("position")
        levels = _height(block.column("total")[0].as_py(), most)
        _, runs = _rise(block.column("digest").to_pylist(), levels)
        subroot, path, siblings = (message.column(c)[0].as_py() for c in ("subroot", "path", "siblings"))
        proofs = _fall(runs, levels, path, siblings)
        own = [(subroot, *proofs[0, place]) for place in range(len(block))]
        for name, values in zip(("subroot", "path", "siblings"), zip(*own)):
            block = block.append_column(name, pa.array(values, pa.string()))
        return block

    return deliver


def _placed(rows: DataFrame) -> DataFrame:
    """Add ``position``, a row's gapless number from 0 within its ``tree`` in the order of ``key``, and ``total``.

    Rows are dealt by ranges of their order, so a large tree spans many tasks.
    """
    order = ["tree", "key", "digest", "tie"]
    # Rows that are the same in all else may be dealt to several tasks too.
    rows = rows.withColumn("tie", F.monotonically_increasing_id())
    placed = materialize(rows.repartitionByRange(*order).sortWithinPartitions(*order).drop("tie").withColumn("at", F.monotonically_increasing_id()), "placed")
    placed = placed.withColumn("part", F.shiftright("at", 33))
    spans = placed.groupBy("tree", "part").agg(F.min("at").alias("first"), F.count("*").alias("size"))
    tree = Window.partitionBy("tree")
    before = F.sum("size").over(tree.orderBy("part")) - F.col("size")
    spans = spans.select("tree", "part", (before - F.col("first")).alias("shift"), F.sum("size").over(tree).alias("total"))
    return placed.join(spans, ["tree", "part"]).withColumn("position", F.col("at") + F.col("shift")).drop("at", "part", "shift")


def _block(most: int) -> Column:
    return F.floor(F.col("position") / RUN**most).alias("block")


def _climb(nodes: DataFrame, most: int) -> list[DataFrame]:
    """The nodes at the bottom of each round of blocks; the last table holds one node for each tree."""
    rounds = [nodes]
    while True:
        blocks = rounds[-1].select("tree", "position", "total", "digest").groupBy("tree", _block(most))
        tops = materialize(blocks.applyInArrow(_top(most), "tree string, position long, total long, digest string"), "tops")
        rounds.append(tops)
        if tops.where("total > 1").isEmpty():
            return rounds


def _descend(rounds: list[DataFrame], messages: DataFrame, most: int) -> DataFrame:
    """Deliver ``messages`` (tree, position, subroot, path, siblings) from the top of each tree to the nodes at its bottom."""
    for nodes in reversed(rounds[:-1]):
        fields = [StructField(name, StringType()) for name in ("subroot", "path", "siblings")]
        blocks = nodes.groupBy("tree", _block(most))
        messages = blocks.cogroup(messages.groupBy("tree", "position")).applyInArrow(_deliver(most), StructType([*nodes.schema.fields, *fields]))
    return messages


def build_manifest(df: DataFrame, leaf: Column, group: str, order: str, levels: int = LEVELS) -> DataFrame:
    """Add to every row its ``leaf``, its group's ``subroot``, the ``root`` of all, and its proof.

    ``path`` has two digits for each level from the leaf up: the place in its run
    and the size of that run.  ``siblings`` holds the digests of the others in
    these runs, one after the other.

    Rows of a group are ordered by ``order``, nulls first and ties by ``leaf``;
    groups by name, rows without a group first.  An empty table gives an empty
    one.  Columns that have the name of an added one are replaced.  One task
    works through ``levels`` levels of a tree at once.
    """
    bound_batches(df.sparkSession)
    row = F.struct(*[c for c in df.columns if c not in ADDED])
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    rows = materialize(df.select(row.alias("row"), leaf.alias("digest"), tree.alias("tree"), F.col(order).alias("key")), "leaves")
    groups = _climb(_placed(rows).drop("key"), levels)

    subroots = _placed(groups[-1].select(F.lit("").alias("tree"), F.col("tree").alias("key"), "digest"))
    last = _climb(subroots, levels)
    top = last[-1].select("tree", "position", F.lit("").alias("subroot"), F.lit("").alias("path"), F.lit("").alias("siblings"))
    of_groups = _descend(last, top, levels).select(F.col("key").alias("tree"), F.lit(0).cast("long").alias("position"), F.col("digest").alias("subroot"), "path", "siblings")

    proven = _descend(groups, of_groups, levels)
    root = last[-1].first()
    return proven.select("row.*", F.col("digest").alias("leaf"), "subroot", F.lit(root.digest if root else None).alias("root"), "path", "siblings")


def fold(leaf: Column, path: Column, siblings: Column) -> Column:
    """The root that follows from a leaf and its proof; it equals the manifest's only if the row is unchanged."""

    def up(leaves: pa.Array, paths: pa.Array, siblings: pa.Array) -> pa.Array:
        roots = []
        for digest, path, others in zip(leaves.to_pylist(), paths.to_pylist(), siblings.to_pylist()):
            at = 0
            for level in range(0, len(path), 2):
                before, end = at + 64 * int(path[level]), at + 64 * (int(path[level + 1]) - 1)
                digest = _hash([others[at:before], digest, others[before:end]])
                at = end
            roots.append(digest)
        return pa.array(roots, pa.string())

    return F.arrow_udf(up, "string")(leaf, path, siblings)
