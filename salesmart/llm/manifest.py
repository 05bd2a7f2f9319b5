"""A Merkle manifest: one root hash that proves every document of a dataset.

Every document is a leaf. Per language, leaves are ordered by doc_id and hashed eight at a
time, level by level, to a subroot; the subroots are hashed likewise to the root. A document
is proved by the siblings on its way to the root.

The trees are stored in blocks: aligned subtrees of ``BLOCK_HEIGHT`` levels above their
leaves, whose roots are the leaves of the next tier of blocks. Inside a block, nodes lie in
van Emde Boas order: the tree is cut at half its height, and the upper part and each
lower one follow one another, cut in the same way. A node's address follows from its
depth and index alone, and a way from leaf to root touches few stretches of memory,
whatever their size.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart.llm.written import written
from salesmart.session import new_work_dir, ship_package

FANOUT, BLOCK_HEIGHT = 8, 3
BLOCK = FANOUT ** BLOCK_HEIGHT
COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")


def leaf_hash(columns: tuple[str, ...] = COLUMNS) -> Column:
    """SHA-256 of a row: each value as its UTF-8 length, a colon and itself; ``-`` for null."""
    texts = [F.col(c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


@lru_cache
def addresses(height: int) -> list[np.ndarray]:
    """For each depth of a tree with ``height`` levels below its root, the addresses of its nodes."""
    if not height:
        return [np.zeros(1, np.int64)]
    top = (height + 1) // 2
    upper, lower = addresses(top - 1), addresses(height - top)
    upper_size, lower_size = (sum(map(len, part)) for part in (upper, lower))
    subtrees = upper_size + np.arange(FANOUT ** top)[:, None] * lower_size
    return [*upper, *((subtrees + own).ravel() for own in lower)]


def block_height(n: int) -> int:
    """Levels above the leaves in the blocks of a tree with ``n`` leaves."""
    return next((h for h in range(BLOCK_HEIGHT) if FANOUT ** h >= n), BLOCK_HEIGHT)


def build_block(leaves: list[str], height: int) -> tuple[str, bytes]:
    """The root of a block and its nodes in van Emde Boas order. Missing nodes are zeros."""
    places = addresses(height)
    nodes = np.zeros((sum(map(len, places)), 32), np.uint8)
    for depth in range(height, -1, -1):
        nodes[places[depth][:len(leaves)]] = np.frombuffer(bytes.fromhex("".join(leaves)), np.uint8).reshape(-1, 32)
        if depth:
            leaves = [sha256("".join(leaves[i:i + FANOUT]).encode()).hexdigest() for i in range(0, len(leaves), FANOUT)]
    return leaves[0], nodes.tobytes()


def block_proofs(nodes: bytes, leaves: int, height: int, wanted: list[int]) -> list[list[tuple[str, str]]]:
    """For each wanted leaf of a block, its siblings to the left and right on every level up to the block's root."""
    places, stored = addresses(height), np.frombuffer(nodes, np.uint8).reshape(-1, 32)
    levels = []
    for _ in range(height):
        levels.append(stored[places[height - len(levels)][:leaves]].tobytes().hex())
        leaves = -(-leaves // FANOUT)
    out = []
    for at in wanted:
        siblings = []
        for level in levels:
            first = at // FANOUT * FANOUT * 64
            siblings.append((level[first:at * 64], level[at * 64 + 64:first + FANOUT * 64]))
            at //= FANOUT
        out.append(siblings)
    return out


def _grow(nodes: DataFrame, most: int, path: str) -> tuple[list[DataFrame], DataFrame]:
    """Write the blocks of all trees in ``nodes`` (tree, pos, hash, n), a table per tier; also returns (tree, root).

    ``n`` is a tree's number of leaves and ``most`` the largest one.
    """
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = [build_block(leaves, block_height(n)) for n, leaves in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist())]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array([m[0] for m in made], pa.string()), pa.array([m[1] for m in made], pa.binary())],
                                             ["tree", "block", "n", "root", "nodes"])

    tiers, roots = [], []
    while not tiers or most > 1:
        leaves = nodes.groupBy("tree", F.floor(F.col("pos") / BLOCK).alias("block")).agg(
            F.max("n").alias("n"), F.array_sort(F.collect_list(F.struct("pos", "hash")))["hash"].alias("leaves"))
        tier = written(leaves.mapInArrow(build, "tree long, block long, n long, root string, nodes binary"), f"{path}-{len(tiers)}")
        tiers.append(tier)
        roots.append(tier.filter(F.col("n") <= BLOCK).select("tree", "root"))
        nodes = tier.filter(F.col("n") > BLOCK).select(
            "tree", F.col("block").alias("pos"), F.col("root").alias("hash"), F.ceil(F.col("n") / BLOCK).alias("n"))
        most = -(-most // BLOCK)
    for more in roots[1:]:
        roots[0] = roots[0].unionByName(more)
    return tiers, roots[0]


def write_manifest(docs: DataFrame, path: str) -> str:
    """Write the manifest of ``docs`` (``COLUMNS``) below ``path`` and return its root.

    Rows that share a doc_id are ordered by their hash, null doc_ids and languages come first,
    and other columns are ignored. The manifest of an empty table has an empty root.
    """
    spark = docs.sparkSession
    ship_package(spark)
    # Prefixed, so that null is told from an empty name and comes first.
    group = F.coalesce(F.concat(F.lit("="), "lang"), F.lit(""))
    leaves = written(docs.select(group.alias("group"), "doc_id", leaf_hash().alias("leaf")), f"{path}/hashes")
    order = ["group", "doc_id", "leaf"]
    # Row ids count up within each partition, and partitions hold successive ranges: a leaf's
    # position is its place in its partition after the number of leaves in earlier ones.
    ordered = written(leaves.repartitionByRange(*order).sortWithinPartitions(*order).withColumn(
        "row", F.monotonically_increasing_id()), f"{path}/ordered").withColumn("part", F.shiftright("row", 33))
    runs = written(ordered.groupBy("group", "part").agg(F.min("row").alias("first"), F.count("*").alias("leaves")), f"{path}/runs")
    trees = runs.groupBy("group").agg(F.sum("leaves").alias("n")).withColumn("tree", F.row_number().over(Window.orderBy("group")) - F.lit(1))
    trees = written(trees.withColumn("tree", F.col("tree").cast("long")), f"{path}/groups")
    earlier = Window.partitionBy("group").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.withColumn("before", F.coalesce(F.sum("leaves").over(earlier), F.lit(0))).join(trees, "group")
    listed = ordered.join(runs.select("group", "part", "first", "before", "tree", "n"), ["group", "part"]).select(
        "tree", (F.col("before") + F.col("row") - F.col("first")).alias("pos"), "n", "doc_id", "leaf")
    listed = written(listed, f"{path}/leaves")

    languages, most = trees.agg(F.count("*"), F.max("n")).first()
    _, subroots = _grow(listed.select("tree", "pos", F.col("leaf").alias("hash"), "n"), most or 0, f"{path}/blocks")
    subroots = written(subroots, f"{path}/subroots")
    _, root = _grow(subroots.select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("pos"), F.col("root").alias("hash"),
                                    F.lit(languages).cast("long").alias("n")), languages, f"{path}/top")
    root = root.first()
    return root.root if root else ""


def _tiers(spark: SparkSession, path: str, most: int) -> list[DataFrame]:
    tiers = []
    while not tiers or most > 1:
        tiers.append(spark.read.parquet(f"{path}-{len(tiers)}"))
        most = -(-most // BLOCK)
    return tiers


def _ways(tier: DataFrame, above: DataFrame) -> DataFrame:
    """For every leaf of a tier's blocks its siblings up to the root, given those of the blocks (tree, block, way)."""
    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for tree, block, n, nodes, way in zip(*(c.to_pylist() for c in batch.columns)):
                leaves = min(BLOCK, n - block * BLOCK)
                own = block_proofs(nodes, leaves, block_height(n), range(leaves))
                yield pa.RecordBatch.from_arrays([
                    pa.array([tree] * leaves), pa.array(range(block * BLOCK, block * BLOCK + leaves), pa.int64()),
                    pa.array(["".join(f"{a}|{b}," for a, b in siblings) + way for siblings in own])], ["tree", "block", "way"])

    return tier.join(above, ["tree", "block"]).select("tree", "block", "n", "nodes", "way").mapInArrow(
        extend, "tree long, block long, way string")


def check_documents(docs: DataFrame, path: str) -> DataFrame:
    """Hold documents against the manifest below ``path``.

    Returns a row for every listed document and every further row of ``docs``: ``doc_id``;
    ``leaf``, ``subroot``, ``root`` and ``proof_sha256`` (hash of the siblings from leaf to
    root) as listed, null for documents that aren't; ``folded_root``, the root that follows
    from the document as it is now, null if it is missing; and ``verified``, whether both
    roots are the same. Rows that share a doc_id are matched in the order of their hashes.
    """
    spark = docs.sparkSession
    ship_package(spark)
    folder = new_work_dir(spark, "manifest-check")
    groups = spark.read.parquet(f"{path}/groups")
    languages, most = groups.agg(F.count("*"), F.max("n")).first()
    nth = lambda c: F.row_number().over(Window.partitionBy("doc_id").orderBy(c))
    found = written(docs.select("doc_id", leaf_hash().alias("now")), f"{folder}/now").withColumn("copy", nth("now"))
    listed = spark.read.parquet(f"{path}/leaves").withColumn("copy", nth("leaf"))
    both = listed.join(found.withColumnRenamed("doc_id", "id"), F.col("doc_id").eqNullSafe(F.col("id")) & (listed["copy"] == found["copy"]), "full")
    both = written(both.select("tree", "pos", F.coalesce("doc_id", "id").alias("doc_id"), "leaf", "now"), f"{folder}/both")

    # From the root downwards, every block gets the siblings of its root.
    one = lambda df: df.select("tree", F.lit(0).cast("long").alias("block"), "way")
    above = one(spark.range(1).select(F.col("id").alias("tree"), F.lit("").alias("way")))
    for i, tier in reversed(list(enumerate(_tiers(spark, f"{path}/top", languages)))):
        above = written(_ways(tier, above), f"{folder}/top-{i}")
    tops = one(above.select(F.col("block").alias("tree"), "way"))
    tiers, above = _tiers(spark, f"{path}/blocks", most or 0), None
    for i in range(len(tiers) - 1, -1, -1):
        # A tree's last tier is the one where a single block is left.
        last = tops.join(tiers[i].filter(F.col("n") <= BLOCK).select("tree"), "tree", "left_semi")
        above = last if above is None else last.unionByName(above)
        if i:
            above = written(_ways(tiers[i], above), f"{folder}/ways-{i}")

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, n, nodes, way, subroot, rows in zip(*(c.to_pylist() for c in batch.columns)):
                upper = [tuple(x.split("|")) for x in way.split(",")[:-1]]
                own = block_proofs(nodes, min(BLOCK, n - block * BLOCK), block_height(n), [r["slot"] for r in rows])
                proofs, folded = [], []
                for row, siblings in zip(rows, own):
                    siblings, hashed = siblings + upper, row["now"]
                    proofs.append(sha256("".join(a + b for a, b in siblings).encode()).hexdigest())
                    for a, b in siblings if hashed else ():
                        hashed = sha256((a + hashed + b).encode()).hexdigest()
                    folded.append(hashed)
                yield pa.RecordBatch.from_arrays([
                    pa.array([r["doc_id"] for r in rows], pa.int64()), pa.array([r["leaf"] for r in rows], pa.string()),
                    pa.array([subroot] * len(rows), pa.string()), pa.array(proofs, pa.string()), pa.array(folded, pa.string())],
                    ["doc_id", "leaf", "subroot", "proof_sha256", "folded_root"])

    rows = both.filter("tree is not null").groupBy("tree", F.floor(F.col("pos") / BLOCK).alias("block")).agg(
        F.collect_list(F.struct((F.col("pos") % BLOCK).alias("slot"), "doc_id", "leaf", "now")).alias("rows"))
    subroots = spark.read.parquet(f"{path}/subroots").withColumnRenamed("root", "subroot")
    proved = tiers[0].drop("root").join(rows, ["tree", "block"]).join(above, ["tree", "block"]).join(subroots, "tree").select(
        "block", "n", "nodes", "way", "subroot", "rows").mapInArrow(
        fold, "doc_id long, leaf string, subroot string, proof_sha256 string, folded_root string")
    root = _tiers(spark, f"{path}/top", languages)[-1].select("root").first()
    proved = proved.withColumn("root", F.lit(root.root if root else None).cast("string"))
    unlisted = both.filter("tree is null").select("doc_id", *[F.lit(None).cast("string").alias(c) for c in (
        "leaf", "subroot", "proof_sha256", "folded_root", "root")])
    return proved.unionByName(unlisted).select("doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", F.coalesce(
        F.col("folded_root") == F.col("root"), F.lit(False)).alias("verified"))
