"""Groups of documents whose word shingles overlap almost wholly.

Two documents link when the Jaccard similarity of their shingle sets reaches a
threshold; groups follow links. No pair that links is lost:

1. The hash range of shingles is cut into more groups than linked sets can have
   differences, so two linked sets agree wholly in at least one group. The contents of
   that group are a key that brings the two together. There are some groups to spare, so
   that agreeing in empty groups alone is not enough; only sets with more empty groups than
   that have keys for them. Linked sets share more keys the closer they are in size to what
   the groups are made for; a set that shares too few with all others together is left out.
2. Among sets that share keys, every set is a point: its number of shingles in each of ``AXES`` hash
   groups. Two sets share at most the sum of their coordinates' minima. An R-tree over the
   points bounds this overlap for whole boxes and finds the points that may link.
3. Pairs that survive are verified on their shingle sets.

A dense group of near copies needs few of its links. In the first searches each point only
looks for its best earlier partner, under one of its keys; the last returns all pairs that
are then still apart, under any key, so the result doesn't depend on the earlier choices.
Keys that only two points share are all searched at first, and never again.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.components import connected_components
from salesmart.llm.words import Hasher, is_space, lower_ascii, mix, shingle_set, text_slices
from salesmart.session import new_work_dir, ship_package

AXES = 256
LEAF = 16
MAX_POINTS = 2048
SEARCHES = 3
SALTS = 32
KEY_RANGES = 4


def size_classes(similarity: float, up_to: int) -> np.ndarray:
    """Upper bounds of classes of set sizes, each holding or bordering any linked set's partners."""
    bounds = [1]
    while bounds[-1] < up_to:
        bounds.append(max(bounds[-1] + 1, int(bounds[-1] * max(4 / 3, 1 / similarity) + 1)))
    return np.array(bounds)


def set_keys(shingles: np.ndarray, similarity: float) -> tuple[list[np.ndarray], list[int]]:
    """Keys of a sorted shingle set, a list for each size class where it may have partners.

    Any two linked sets that differ share a class and, in it, at least as many keys as the
    second list says for either of them, one at least.
    """
    n = len(shingles)
    largest = int(n / similarity + 1e-9)
    if largest == n:  # one difference is too many
        return [], []
    bounds = size_classes(similarity, largest)
    own, partner = np.searchsorted(bounds, [n, largest])
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(shingles ^ np.uint64(0x5851F42D4C957F2D)), dtype=np.uint64)])
    keys, needs, apart = [], [], (1 - similarity) / (1 + similarity)
    for level in range(own, partner + 1):
        # Linked sets of up to this size have fewer differences than groups.
        differences = int(2 * bounds[level] * apart + 1e-9)
        spare = 1 + differences // 16
        groups = differences + 1 + spare
        edges = np.arange(1, groups, dtype=np.uint64) * np.uint64((1 << 64) // groups)
        cuts = np.concatenate([[0], np.searchsorted(shingles, edges), [n]])
        content = mix(np.diff(total[cuts]) + mix(np.arange(groups, dtype=np.uint64) + np.uint64(level << 32)))
        filled = np.diff(cuts) > 0
        empty = groups - int(filled.sum())
        keys.append((content[filled] if empty <= spare else content) >> np.uint64(16))
        needs.append(groups - int((n + min(largest, bounds[level])) * apart + 1e-9) - min(empty, spare))
    return keys, needs


def points(shingles: np.ndarray) -> np.ndarray:
    """Number of shingles in each of ``AXES`` groups."""
    return np.bincount((shingles % np.uint64(AXES)).astype(np.int64), minlength=AXES)


def needed_overlap(a: np.ndarray, b: np.ndarray, similarity: float) -> np.ndarray:
    """Least number of shared shingles of linked sets of these sizes."""
    return (a + b) * similarity / (1 + similarity) - 1e-6


class RTree:
    """Boxes around runs of sorted points, and boxes around runs of boxes."""

    def __init__(self, rows: np.ndarray) -> None:
        self.order = np.lexsort((*rows.T[:3], rows.sum(1)))
        self.rows = rows[self.order]
        self.levels = [self.rows]
        self.least = [self.rows.sum(1)]
        while len(self.levels[-1]) > LEAF:
            starts = np.arange(0, len(self.levels[-1]), LEAF)
            self.levels.append(np.maximum.reduceat(self.levels[-1], starts))
            self.least.append(np.minimum.reduceat(self.least[-1], starts))

    def search(self, point: np.ndarray, similarity: float) -> tuple[np.ndarray, np.ndarray]:
        """Points that may link to the given one, and by how much each bound exceeds what is needed."""
        size, at = point.sum(), np.arange(len(self.levels[-1]))
        for level in range(len(self.levels) - 1, -1, -1):
            # No point in a box can share more than the sum of minima with the box's upper corner.
            spare = np.minimum(self.levels[level][at], point).sum(1) - needed_overlap(size, self.least[level][at], similarity)
            at, spare = at[spare >= 0], spare[spare >= 0]
            if level:
                at = (at[:, None] * LEAF + np.arange(LEAF)).ravel()
                at = at[at < len(self.levels[level - 1])]
        return self.order[at], spare


def search_block(nodes: np.ndarray, rows: np.ndarray, roots: np.ndarray, asks: np.ndarray, similarity: float,
                 most: int | None) -> list[tuple[int, int]]:
    """Pairs of a block that may link and are in different groups.

    Only nodes that ``asks`` marks look for partners among those before them; each gets its
    ``most`` best, or all.
    """
    pairs, tree = [], RTree(rows) if len(rows) > 2 else None
    if tree is None:
        spare = np.minimum(rows[0], rows[1]).sum() - needed_overlap(rows[0].sum(), rows[1].sum(), similarity)
        return [(max(nodes), min(nodes))] if spare >= 0 and roots[0] != roots[1] else []
    for i in np.flatnonzero(asks):
        found, spare = tree.search(rows[i], similarity)
        apart = (roots[found] != roots[i]) & (nodes[found] < nodes[i])
        found, spare = found[apart], spare[apart]
        if most and len(found) > most:
            found = found[np.argsort(-spare, kind="stable")[:most]]
        pairs += [(nodes[i], nodes[j]) for j in found]
    return pairs


def _sets(docs: DataFrame, size: int, similarity: float, path: str) -> DataFrame:
    """Write and read back each document's set size, set hash and keys."""
    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = Hasher()
        for batch in batches:
            for first, data, documents in text_slices(batch.column(1)):
                data = lower_ascii(data)
                words = hasher.runs(data, documents, is_space(data))
                sets = [shingle_set(words.hash[a:b], size) for a, b in zip(words.first[:-1], words.first[1:])]
                hashes = mix(np.array([mix(s).sum(dtype=np.uint64) + np.uint64(len(s)) for s in sets], np.uint64))
                keys = [set_keys(s, similarity) for s in sets]
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(first, len(sets)), pa.array([len(s) for s in sets], pa.int64()),
                    pa.array(hashes.view(np.int64)),
                    pa.array([[k.view(np.int64) for k in own] for own, _ in keys], pa.list_(pa.list_(pa.int64()))),
                    pa.array([needs for _, needs in keys], pa.list_(pa.int64()))],
                    ["doc_id", "n_shingles", "set_hash", "keys", "needs"])

    schema = "doc_id long, n_shingles long, set_hash long, keys array<array<long>>, needs array<long>"
    docs.select("doc_id", "text").mapInArrow(convert, schema).write.parquet(path)
    return docs.sparkSession.read.schema(schema).parquet(path)


def _points(texts: DataFrame, size: int) -> DataFrame:
    """The point of each node (node, text)."""
    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = Hasher()
        for batch in batches:
            for first, data, documents in text_slices(batch.column(1)):
                data = lower_ascii(data)
                words = hasher.runs(data, documents, is_space(data))
                rows = [points(shingle_set(words.hash[a:b], size)).astype("<u4").tobytes()
                        for a, b in zip(words.first[:-1], words.first[1:])]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(rows)), pa.array(rows, pa.binary())], ["node", "point"])

    return texts.select("node", "text").mapInArrow(convert, "node long, point binary")


def _search(members: DataFrame, similarity: float, most: int | None) -> DataFrame:
    """Pairs (a, b) to verify from members (key, part, node, point, root, asks), each (key, part) being one block."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        out: set[tuple[int, int]] = set()

        def close() -> None:
            nodes, rows, roots, asks = zip(*held)
            if min(roots) != max(roots):
                out.update(search_block(np.array(nodes), np.frombuffer(b"".join(rows), "<u4").reshape(-1, AXES).astype(np.int64),
                                        np.array(roots), np.array(asks), similarity, most))

        block = None
        for batch in batches:
            for key, part, *row in zip(*(c.to_pylist() for c in batch.columns)):
                if (key, part) != block:
                    if len(held) > 1:
                        close()
                    held, block = [], (key, part)
                held.append(tuple(row))
            if len(out) > 10_000:
                yield pa.RecordBatch.from_arrays([pa.array([p[i] for p in out], pa.int64()) for i in (0, 1)], ["a", "b"])
                out.clear()
        if len(held) > 1:
            close()
        if out:
            yield pa.RecordBatch.from_arrays([pa.array([p[i] for p in out], pa.int64()) for i in (0, 1)], ["a", "b"])

    return members.select("key", "part", "node", "point", "root", "asks").repartition("key", "part").sortWithinPartitions(
        "key", "part", "node").mapInArrow(find, "a long, b long").distinct()


def _verify(pairs: DataFrame, texts: DataFrame, size: int, similarity: float) -> DataFrame:
    """The pairs whose sets reach the similarity."""
    pairs = pairs.withColumn("salt", F.pmod(F.xxhash64("a"), F.lit(SALTS)))
    # Every b comes first among its partners, once for each salt that it needs.
    wanted = pairs.select(F.col("a").alias("node"), "b", "salt").unionByName(
        pairs.select(F.col("b").alias("node"), "b", "salt").distinct())
    rows = wanted.join(texts, "node").repartition("b", "salt").sortWithinPartitions("b", "salt", F.col("node") != F.col("b"))

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, base = Hasher(), np.empty(0, np.uint64)
        for batch in batches:
            links = []
            nodes, bs = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            for first, data, documents in text_slices(batch.column(2)):
                data = lower_ascii(data)
                words = hasher.runs(data, documents, is_space(data))
                for i in range(len(documents) - 1):
                    own = shingle_set(words.hash[words.first[i]:words.first[i + 1]], size)
                    if nodes[first + i] == bs[first + i]:
                        base = own
                        continue
                    shared = len(np.intersect1d(own, base, assume_unique=True))
                    if shared >= similarity * (len(own) + len(base) - shared) - 1e-9:
                        links.append((nodes[first + i], bs[first + i]))
            yield pa.RecordBatch.from_arrays([pa.array([p[i] for p in links], pa.int64()) for i in (0, 1)], ["a", "b"])

    return rows.select("node", "b", "text").mapInArrow(check, "a long, b long")


def _written(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    # Spark deletes the shuffle files of a finished step once the driver has collected its garbage.
    spark.sparkContext._jvm.System.gc()
    return spark.read.schema(df.schema).parquet(path)


def link_documents(docs: DataFrame, size: int = 3, similarity: float = 0.9) -> DataFrame:
    """Groups of documents that link at ``similarity`` on shingles of ``size`` words.

    Case is ignored for A-Z. A document with fewer words than ``size`` has one shingle, the
    whole sequence; null texts and those without words have none and link to nothing.
    Returns ``doc_id``, ``n_shingles`` and ``component_id``, the smallest doc_id of the
    group. Rows that share a doc_id are linked; other columns are ignored; an empty table gives no rows.
    """
    spark = docs.sparkSession
    ship_package(spark)
    folder = new_work_dir(spark, "jaccard-join")
    sets = _sets(docs, size, similarity, f"{folder}/sets")
    # Of equal sets, the first document stands for all; its doc_id is the node that is linked.
    sizes = _written(spark, sets.select("doc_id", "n_shingles", "set_hash"), f"{folder}/sizes")
    firsts = sizes.filter("n_shingles > 0").groupBy("set_hash").agg(F.min("doc_id").alias("doc_id"))
    firsts = _written(spark, firsts, f"{folder}/firsts")
    nodes = sets.join(firsts, ["set_hash", "doc_id"], "left_semi").select(F.col("doc_id").alias("node"), "keys", "needs")
    nodes = _written(spark, nodes, f"{folder}/nodes")
    keys = nodes.select("node", F.posexplode("keys").alias("place", "keys")).select(F.explode("keys").alias("key"), "node", "place")
    # One range of keys after another: the shuffle files of the last one are gone when the next begins.
    shared = []
    for i in range(KEY_RANGES):
        own = keys.filter(F.col("key") % KEY_RANGES == i)
        blocks = own.groupBy("key").agg(F.min("node").alias("low"), F.max("node").alias("high")).filter("low < high").select("key")
        blocks = _written(spark, blocks, f"{folder}/blocks-{i}")
        shared.append(_written(spark, own.join(blocks, "key").distinct(), f"{folder}/shared-{i}"))
    shared = reduce(DataFrame.unionByName, shared)
    needs = nodes.select("node", F.posexplode("needs").alias("place", "need"))
    able = shared.groupBy("node", "place").count().join(needs, ["node", "place"]).filter("count >= need")
    able = _written(spark, able.select("node", "place").distinct(), f"{folder}/able")
    shared = _written(spark, shared.join(able, ["node", "place"]).select("key", "node").distinct(), f"{folder}/able-shared")
    # Near copies share many keys. Keys with the same lowest node make one block, so that a pair is met about once.
    lowest = shared.groupBy("key").agg(F.min("node").alias("low"), F.max("node").alias("high")).filter("low < high")
    lowest = _written(spark, lowest.drop("high"), f"{folder}/lowest")
    blocks = _written(spark, shared.join(lowest, "key").select(F.col("low").alias("key"), "node").distinct(), f"{folder}/low-blocks")
    parts = blocks.groupBy("key").agg(
        F.ceil(F.count("*") / MAX_POINTS).alias("parts"), (F.count("*") == 2).alias("pair"))
    members = _written(spark, blocks.join(_written(spark, parts, f"{folder}/parts"), "key"), f"{folder}/members")
    # Written first, so that its size is known: if it is small, the texts are filtered where they are read.
    wanted = _written(spark, members.select("node").distinct(), f"{folder}/wanted")
    texts = docs.select(F.col("doc_id").alias("node"), "text").join(wanted, "node").dropDuplicates(["node"])
    texts = _written(spark, texts, f"{folder}/texts")
    points_of = _written(spark, _points(texts, size), f"{folder}/points")

    tested = spark.createDataFrame([], "a long, b long")
    roots = None
    for turn in range(SEARCHES):
        last = turn == SEARCHES - 1
        if roots is None:
            rows = members.withColumn("root", F.col("node"))
        else:
            rows = members.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
            apart = rows.filter("not pair").groupBy("key").agg(F.min("root").alias("low"), F.max("root").alias("high"))
            apart = _written(spark, apart.filter("low < high").select("key"), f"{folder}/apart-{turn}")
            if apart.isEmpty():
                break
            rows = rows.join(apart, "key")
        if last:
            rows = rows.withColumn("asks", F.lit(True))
        else:
            order = F.xxhash64("key", F.lit(turn))
            chosen = rows.filter("not pair").groupBy("node").agg(F.min_by("key", order).alias("key")).withColumn("asks", F.lit(True))
            chosen = _written(spark, chosen, f"{folder}/asking-{turn}")
            asked = rows.filter("not pair").join(chosen.select("key").distinct(), "key").join(
                chosen, ["node", "key"], "left").withColumn("asks", F.coalesce("asks", F.lit(False)))
            # After the first search, none of the rows is in a block of two.
            rows = asked if turn else asked.unionByName(rows.filter("pair").withColumn("asks", F.lit(True)))
        # A large block is cut into parts. The last search meets every pair of parts.
        own = F.pmod(F.xxhash64("node", "key"), F.col("parts"))
        if last:
            others = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda i: F.least(own, i) * F.col("parts") + F.greatest(own, i))
            rows = rows.withColumn("part", F.explode(others))
        else:
            rows = rows.withColumn("part", own)
        found = _search(rows.join(points_of, "node"), similarity, None if last else 1).join(tested, ["a", "b"], "left_anti")
        found = _written(spark, found, f"{folder}/pairs-{turn}")
        tested = tested.unionByName(found)
        new = _written(spark, _verify(found, texts, size, similarity), f"{folder}/links-{turn}")
        # Earlier groups are stars around their roots, so only new links take turns to follow.
        roots = connected_components(new if roots is None else new.unionByName(roots.toDF("a", "b")))
    groups = firsts.join(roots, F.col("doc_id") == F.col("node"), "left").select(
        "set_hash", F.coalesce("root", "doc_id").alias("component_id"))
    groups = _written(spark, groups, f"{folder}/groups")
    return sizes.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("set_hash")).alias("set_hash")).join(
        groups, "set_hash", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def one_per_group(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose doc_id names their group; columns stay.

    Repeated rows give one, different texts that share a doc_id all stay, and so do rows without a doc_id.
    """
    kept = groups.filter(F.col("doc_id") == F.col("component_id")).select("doc_id").distinct()
    named = docs.join(kept, "doc_id", "left_semi").select(*docs.columns).dropDuplicates(["doc_id", "text"])
    return named.unionByName(docs.filter("doc_id is null"))
