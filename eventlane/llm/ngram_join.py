"""Link texts whose sets of word n-grams overlap by a given Jaccard similarity, without losing a link.

Two similar sets share at least one of the few n-grams that come first in any
fixed order.  The order puts n-grams that occur once in the corpus first, as a
sketch shows, so most texts have no partner at all and drop out here.  The others
meet in tiles: one for each leading n-gram and band of set sizes.

Pairs within a tile are tried in rounds.  A round compares one member of each
tile with those not yet connected to it, so a tile of thousands of near copies
costs about as many comparisons as it has members.  What is still apart after the
rounds is compared pair by pair, in blocks of bounded size.  Each comparison first bounds the overlap by the
bits of hashed bitmaps and then intersects the sorted n-grams.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlane.llm import sketch
from eventlane.llm import text as T
from eventlane.llm.components import components
from eventlane.session import materialize, new_work_dir

WIDTH = 5
#: Percent of the union that the intersection must reach.
SIMILARITY = 80
DEPTH = 1
BITMAP_BITS = 4096
#: Rounds of comparing each tile with one member.
ROUNDS = 2
#: Members of a tile, and n-grams in all their sets, that one task compares with as many others.
BLOCK_MEMBERS = 2048
BLOCK_ELEMENTS = 1 << 20


def shingle_sets(column: pa.Array, width: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Sorted distinct n-gram hashes of runs of rows: first row, all hashes, each row's offsets.

    A text with fewer words than an n-gram has all its words as its only one.
    """
    for a, _, data, offsets in T.blocks(*T.text_bytes(column)):
        data = T.LOWER[data]
        starts, ends, first = T.words(data, offsets)
        words = T.span_hashes(data, starts, ends)
        size = np.minimum(np.diff(first), width)
        at, counts = T.windows(first, width)
        short = np.flatnonzero((size > 0) & (size < width))
        hashes = np.concatenate([T.window_hashes(words, at, width), T.window_hashes(words, first[short], size[short])])
        row = np.concatenate([np.repeat(np.arange(len(counts)), counts), short])
        order = np.lexsort((hashes, row))
        hashes, row = hashes[order], row[order]
        new = np.ones(len(row), bool)
        new[1:] = (np.diff(row) != 0) | (np.diff(hashes) != 0)
        yield a, hashes[new], np.searchsorted(row[new], np.arange(len(size) + 1))


def _sets(column: pa.Array, width: int) -> Iterator[np.ndarray]:
    """The set of each text, one after the other."""
    for _, hashes, offsets in shingle_sets(column, width):
        yield from (hashes[start:end] for start, end in zip(offsets[:-1], offsets[1:]))


def _profile(batches: Iterator[pa.RecordBatch], width: int, percent: int, bits: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Per row its set size, a 128-bit name of the set, and, if it may have partners, leading n-grams, bitmap and text.

    Texts are kept instead of their sets: they are smaller, above all when compressed, and give the sets again.
    """
    for batch in batches:
        for first, hashes, offsets in shingle_sets(batch.column("text"), width):
            rows: list[tuple] = []
            level = sketch.levels(bits, hashes, DEPTH)
            other = T.mix(hashes + np.uint64(0xE7037ED1A0B428DB))
            for start, end in zip(offsets[:-1], offsets[1:]):
                size = int(end - start)
                if not size:
                    rows.append((0, None, None, None))
                    continue
                own = hashes[start:end]
                name = np.array([np.bitwise_xor.reduce(T.mix(own)), other[start:end].sum(dtype=np.uint64)]).tobytes()
                lead = size - -(-percent * size // 100) + 1
                order = np.lexsort((own, level[start:end]))[:lead]
                lead_tokens = own[order][level[start:end][order] > 0]
                if not len(lead_tokens):
                    rows.append((size, name, None, None))
                    continue
                bitmap = np.zeros(BITMAP_BITS, bool)
                bitmap[own % np.uint64(BITMAP_BITS)] = True
                rows.append((size, name, lead_tokens.view(np.int64), np.packbits(bitmap).tobytes()))
            size, name, lead, bitmap = zip(*rows)
            partnered = pa.array([None if bits is None else at for at, bits in enumerate(bitmap, first)], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id").slice(first, len(rows)),
                    pa.array(size, pa.int64()),
                    pa.array(name, pa.binary()),
                    pa.array(lead, pa.list_(pa.int64())),
                    pa.array(bitmap, pa.binary()),
                    batch.column("text").take(partnered),
                ],
                ["id", "size", "set_name", "lead", "bitmap", "text"],
            )


def _may_reach(a: Column, b: Column, size_a: Column, size_b: Column, percent: int) -> Column:
    """Whether the bitmaps allow the similarity: each bit that differs stands for an element in one set only."""

    def allowed(a: pa.Array, b: pa.Array, size_a: pa.Array, size_b: pa.Array) -> pa.Array:
        if not len(a):
            return pa.array([], pa.bool_())
        bits = [np.frombuffer(b"".join(x.to_pylist()), np.uint64).reshape(len(x), -1) for x in (a, b)]
        apart = np.bitwise_count(bits[0] ^ bits[1]).sum(axis=1, dtype=np.int64)
        total = size_a.to_numpy() + size_b.to_numpy()
        # With d elements in one set only, the intersection is at most (total - d) / 2 and the union at least (total + d) / 2.
        return pa.array(100 * (total - apart) >= percent * (total + apart))

    return F.arrow_udf(allowed, "boolean")(a, b, size_a, size_b)


def _similar(x: np.ndarray, y: np.ndarray, percent: int) -> bool:
    """Whether two sets of distinct n-grams reach the similarity."""
    both = np.concatenate([x, y])
    both.sort()
    common = int((both[1:] == both[:-1]).sum())
    return 100 * common >= percent * (len(both) - common)


def _reaches(a: Column, b: Column, percent: int, width: int) -> Column:
    def similar(a: pa.Array, b: pa.Array) -> pa.Array:
        return pa.array([_similar(x, y, percent) for x, y in zip(_sets(a, width), _sets(b, width))], pa.bool_())

    return F.arrow_udf(similar, "boolean")(a, b)


def _similar_pairs(pairs: DataFrame, nodes: DataFrame, percent: int, width: int) -> DataFrame:
    """The pairs (``a``, ``b``) whose sets reach the similarity."""
    slim = nodes.select("node", "size", "bitmap")
    one = slim.toDF("a", "size_a", "bitmap_a")
    two = slim.toDF("b", "size_b", "bitmap_b")
    likely = pairs.join(one, "a").join(two, "b").where(_may_reach(F.col("bitmap_a"), F.col("bitmap_b"), F.col("size_a"), F.col("size_b"), percent))
    texts = nodes.select("node", "text")
    full = likely.select("a", "b").join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")
    return materialize(full.where(_reaches(F.col("text_a"), F.col("text_b"), percent, width)).select("a", "b"), "linked")


def _possible(tile: pa.Table, percent: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of a block's members from different components that the sizes and bitmaps allow.

    They come for a few rows of the block at a time, the likeliest first.
    """
    label = np.unique(np.array(tile.column("label").to_pylist(), object), return_inverse=True)[1]
    size, part = tile.column("size").to_numpy(), tile.column("part").to_numpy()
    inside = tile.column("one")[0] == tile.column("two")[0]
    bits = np.frombuffer(b"".join(tile.column("bitmap").to_pylist()), np.uint64).reshape(len(tile), -1)
    step = max(1, (1 << 18) // len(tile))
    for at in range(0, len(tile), step):
        own = slice(at, at + step)
        apart = np.bitwise_count(bits[own, None] ^ bits).sum(axis=2, dtype=np.int64)
        apart = np.maximum(apart, np.abs(size[own, None] - size))
        total = size[own, None] + size
        allowed = (100 * (total - apart) >= percent * (total + apart)) & (label[own, None] != label)
        if not inside:
            # Members of one part meet in the block that has only this part.
            allowed &= part[own, None] != part
        one, two = np.nonzero(allowed)
        ahead = one + at < two
        one, two = one[ahead], two[ahead]
        order = np.argsort(apart[one, two] / total[one, two], kind="stable")
        yield one[order] + at, two[order]


class _Groups:
    """Components that grow as members are linked."""

    def __init__(self, labels: list[bytes]):
        self.root = {name: name for name in labels}

    def top(self, name: bytes) -> bytes:
        root = self.root
        while root[name] != name:
            root[name] = name = root[root[name]]
        return name


def _likeliest_pairs(percent: int) -> Callable[[pa.Table], pa.Table]:
    """Of a block's possible pairs those that would join its components, were they all similar: fewer than it has members."""

    def pairs(tile: pa.Table) -> pa.Table:
        node, label = tile.column("node").to_pylist(), tile.column("label").to_pylist()
        groups, found = _Groups(label), []
        for possible in _possible(tile, percent):
            for one, two in zip(*map(np.ndarray.tolist, possible)):
                first, second = groups.top(label[one]), groups.top(label[two])
                if first != second:
                    groups.root[first] = second
                    found.append(sorted((node[one], node[two])))
        return _pair_table(found)

    return pairs


def _pair_table(pairs: list[list[bytes]]) -> pa.Table:
    return pa.table({"a": pa.array([a for a, _ in pairs], pa.binary()), "b": pa.array([b for _, b in pairs], pa.binary())})


def _with_partners(percent: int) -> Callable[[pa.Table], pa.Table]:
    """The members of a block that may be similar to another one; most blocks have none."""

    def partners(tile: pa.Table) -> pa.Table:
        found = np.zeros(len(tile), bool)
        for one, two in _possible(tile, percent):
            found[one] = found[two] = True
        return tile.filter(pa.array(found))

    return partners


def _joining_links(percent: int, width: int) -> Callable[[pa.Table], pa.Table]:
    """Links between members of a block, and of these only the ones that join two components.

    So a block never gives more links than it has members, however many are similar.
    """

    def links(tile: pa.Table) -> pa.Table:
        node, label = tile.column("node").to_pylist(), tile.column("label").to_pylist()
        sets = [*_sets(tile.column("text").combine_chunks(), width)]
        groups, found = _Groups(label), []
        for possible in _possible(tile, percent):
            for one, two in zip(*map(np.ndarray.tolist, possible)):
                first, second = groups.top(label[one]), groups.top(label[two])
                if first != second and _similar(sets[one], sets[two], percent):
                    groups.root[first] = second
                    found.append(sorted((node[one], node[two])))
        return _pair_table(found)

    return links


BLOCK = ["token", "band", "one", "two"]


def _blocks(apart: DataFrame, nodes: DataFrame) -> DataFrame:
    """The members of each tile in blocks for comparing all of them with each other.

    A large tile is cut into parts; each pair of parts is a block of its own, so
    that one tile is spread over many tasks.
    """
    tile = ["token", "band"]
    needed = F.greatest(F.count("*") / BLOCK_MEMBERS, F.sum("size") / BLOCK_ELEMENTS)
    parts = apart.groupBy(*tile).agg(F.ceil(needed).cast("int").alias("parts"))
    dealt = apart.join(parts, tile).withColumn("part", F.pmod(F.xxhash64("node", F.lit("part")), "parts").cast("int"))
    pair = F.explode(F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda other: F.struct(F.least("part", other).alias("one"), F.greatest("part", other).alias("two"))))
    rows = dealt.select(*tile, "node", "size", "label", "part", pair.alias("pair")).select(*tile, "pair.one", "pair.two", "part", "node", "size", "label")
    return rows.join(nodes.select("node", "bitmap"), "node").select(*BLOCK, "part", "node", "size", "label", "bitmap")


def _remaining_links(apart: DataFrame, nodes: DataFrame, percent: int, width: int) -> DataFrame:
    """Compare all members of each tile that are still in different components, by their sets where bitmaps leave it open."""
    full = _blocks(apart, nodes)
    open_ = materialize(full.groupBy(*BLOCK).applyInArrow(_with_partners(percent), full.schema), "open")
    return open_.join(nodes.select("node", "text"), "node").groupBy(*BLOCK).applyInArrow(_joining_links(percent, width), "a binary, b binary")


def _apart(tiles: DataFrame, labels: DataFrame | None) -> DataFrame:
    """Members of the tiles that still hold more than one component, with ``label``.

    The n-grams of a shared passage have the same members; of such tiles one stays.
    """
    if labels is None:
        labelled = tiles.withColumn("label", F.col("node"))
    else:
        labelled = tiles.join(labels, "node", "left").withColumn("label", F.coalesce("label", "node"))
    members = [F.bit_xor(F.xxhash64("node")).alias("one"), F.bit_xor(F.xxhash64("node", F.lit(1))).alias("two"), F.count("*").alias("count")]
    merged = labelled.groupBy("token", "band").agg(F.min("label").alias("low"), F.max("label").alias("high"), *members)
    kept = merged.where("low != high").groupBy("one", "two", "count").agg(F.min(F.struct("token", "band")).alias("tile"))
    return labelled.join(kept.select("tile.*"), ["token", "band"])


def _store_nodes(nodes: DataFrame) -> str:
    """Write the nodes in buckets by ``node`` under a new table name: later joins then move the pairs, not the texts."""
    spark = nodes.sparkSession
    name = f"eventlane_nodes_{uuid.uuid4().hex}"
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    nodes.write.format("parquet").option("compression", "zstd").option("path", new_work_dir(spark, "nodes")).bucketBy(buckets, "node").saveAsTable(name)
    return name


def link_sets(nodes: DataFrame, percent: int = SIMILARITY, width: int = WIDTH) -> DataFrame:
    """Components of the similar sets among ``nodes`` (node, size, lead, bitmap, text): ``node``, ``label``."""
    # Similar sets are in one band of sizes or in neighbouring ones, and so share a tile.
    band = F.floor(F.log("size") / math.log(100 / percent)).cast("int")
    leads = nodes.select("node", "size", band.alias("own"), F.explode("lead").alias("token"))
    met = leads.groupBy("token").agg(F.min("node").alias("low"), F.max("node").alias("high")).where("low != high").select("token")
    tiles = leads.join(met, "token").select("node", "size", "token", F.explode(F.array("own", F.col("own") + 1)).alias("band"))
    close = 100 * F.least("size", "other") >= percent * F.greatest("size", "other")
    links = labels = None
    apart = materialize(_apart(tiles, labels), "apart")
    for turn in range(ROUNDS + 1):
        # One member of each tile, another one each round, meets all members of other components.
        draw = F.struct(F.xxhash64("node", F.lit(turn)).alias("draw"), "node", "label", "size")
        chosen = apart.groupBy("token", "band").agg(F.min(draw).alias("p"))
        chosen = chosen.select("token", "band", F.col("p.node").alias("a"), F.col("p.label").alias("from"), F.col("p.size").alias("other"))
        pairs = apart.join(chosen, ["token", "band"]).where((F.col("label") != F.col("from")) & close)
        pairs = pairs.select(F.least("a", "node").alias("a"), F.greatest("a", "node").alias("b"))
        if turn == ROUNDS:
            # By now few texts have a partner left; the bitmaps tell the likely ones.
            pairs = _blocks(apart, nodes).groupBy(*BLOCK).applyInArrow(_likeliest_pairs(percent), "a binary, b binary")
        pairs = materialize(pairs.distinct(), "pairs")
        found = _similar_pairs(pairs, nodes, percent, width)
        if found.isEmpty():
            continue
        links = found if links is None else links.union(found)
        labels = components(links)
        apart = materialize(_apart(apart.drop("label"), labels), "apart")
    last = materialize(_remaining_links(apart, nodes, percent, width), "linked")
    if not last.isEmpty():
        labels = components(last if links is None else links.union(last))
    return labels if labels is not None else nodes.sparkSession.createDataFrame([], "node binary, label binary")


def similar_groups(df: DataFrame, id: str = "doc_id", text: str = "text", width: int = WIDTH, percent: int = SIMILARITY) -> DataFrame:
    """For every row ``id``, ``n_shingles``, its set's size, and ``component_id``, the least id it can reach by links.

    A to Z count as a to z.  Texts without words are linked with nothing, so
    their component is their own id.  Rows with equal sets are one node of the
    join, whatever their number.
    """
    rows = df.select(F.col(id).alias("id"), F.col(text).alias("text"))
    shared = sketch.build(rows.select("text"), lambda batch: (h for _, h, _ in shingle_sets(batch.column("text"), width)), DEPTH)
    kind = rows.schema["id"].dataType.simpleString()
    schema = f"id {kind}, size long, set_name binary, lead array<long>, bitmap binary, text string"
    profiles = materialize(rows.mapInArrow(lambda batches: _profile(batches, width, percent, shared.value), schema), "profiles")
    shared.destroy()

    equal = profiles.where("set_name is not null").groupBy("set_name").agg(F.min("id").alias("least"))
    leading = profiles.where("lead is not null").select(F.col("set_name").alias("node"), "size", "lead", "bitmap", "text")
    stored = _store_nodes(leading.dropDuplicates(["node"]))
    labels = link_sets(df.sparkSession.table(stored), percent, width)
    # The labels are written by now; only the table's name goes.
    df.sparkSession.sql(f"DROP TABLE {stored}")
    grouped = equal.join(labels, equal.set_name == labels.node, "left").select("set_name", "least", F.coalesce("label", "set_name").alias("label"))
    reached = grouped.groupBy("label").agg(F.min("least").alias("component_id"))
    of_set = grouped.join(reached, "label").select("set_name", "component_id")
    joined = profiles.select("id", "size", "set_name").join(of_set, "set_name", "left")
    return joined.select(F.col("id").alias(id), F.col("size").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id"))


def keep_one_of_each(df: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows left when one row stays of every group of similar texts: that of least id, a null id first.

    Rows are told apart by id and text, so different texts with the same id, or
    without one, are not taken for copies.  Of rows equal in both one stays.
    """
    digest = F.unhex(F.md5(F.coalesce(F.col(text), F.lit(""))))
    own = F.struct(F.col(id).alias("id"), digest.alias("digest")).alias("_row")
    first = similar_groups(df.select(own, text), "_row", text).where("_row = component_id").select("_row").distinct()
    return df.select(own, F.struct(*df.columns).alias("_kept")).join(first, "_row", "left_semi").dropDuplicates(["_row"]).select("_kept.*")
