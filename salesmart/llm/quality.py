"""Quality rules: documents whose statistics an isolation forest finds unusual.

Plain limits reject short and repetitive documents. For the others, an isolation
forest measures how few random splits set a document's rule statistics apart from
those of documents that were labelled good; labels also set the score from which
a document is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.words import Hasher, is_space, text_slices, window_hashes
from salesmart.session import new_work_dir, ship_package

MIN_WORDS = 50
MAX_REPEATED_SHARE = 0.5
SYMBOLS = b"#*$%&|<>"
MAX_LABELLED = 20_000
TREES, TREE_ROWS = 100, 256
GOOD_COST = 20

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals", "n_marks")
# What the forest sees: each count per word or character, so that a document's length itself isn't unusual.
FEATURES = (("n_symbols", "word_chars"), ("n_capitals", "word_chars"), ("n_marks", "word_chars"))


def _flags(*wanted: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[np.frombuffer(b"".join(wanted), np.uint8)] = True
    return table


_IS_SYMBOL, _IS_CAPITAL = _flags(SYMBOLS), _flags(bytes(range(65, 91)))
_IS_MARK = _flags(b"!?;{}[]~^@\\")


def text_counts(hasher: Hasher, data: np.ndarray, documents: np.ndarray) -> dict[str, np.ndarray]:
    """The ``COUNTS`` of each document of a slice."""
    space = is_space(data)
    words = hasher.runs(data, documents, space)
    lines = hasher.runs(data, documents, data == 10)
    total = lambda flags: np.concatenate([[0], np.cumsum(flags)])
    per_doc = lambda flags: np.diff(total(flags)[documents])
    solid = total(~space)
    filled = solid[lines.end] > solid[lines.start]
    out = {
        "n_words": np.diff(words.first), "word_chars": per_doc(~space & ((data & 0xC0) != 0x80)),
        "n_symbols": per_doc(_IS_SYMBOL[data]), "n_capitals": per_doc(_IS_CAPITAL[data]),
        "n_marks": per_doc(_IS_MARK[data])}
    n = len(documents) - 1
    dup_lines, repeats = np.zeros(n, np.int64), np.zeros(n, np.int64)
    for i in range(n):
        own = slice(lines.first[i], lines.first[i + 1])
        own = lines.hash[own][filled[own]]
        if len(own) > 1:
            dup_lines[i] = len(own) - len(np.unique(own))
        own = words.hash[words.first[i]:words.first[i + 1]]
        windows = window_hashes(own)
        ordered = np.sort(windows)
        twice = ordered[1:][ordered[1:] == ordered[:-1]]
        if len(twice):
            at = np.flatnonzero(np.isin(windows, twice))
            inside = np.zeros(len(own), bool)
            for k in range(3):
                inside[at + k] = True
            repeats[i] = inside.sum()
    return out | {"n_dup_lines": dup_lines, "n_repeat_words": repeats}


def rule_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the ``COUNTS`` of every row of ``docs`` (doc_id, text).

    Words are runs without white space. ``n_dup_lines`` counts lines with a word that
    equal an earlier one, ``n_repeat_words`` the words inside three-word windows that
    occur more than once. A null text has no words.
    """
    ship_package(docs.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = Hasher()
        for batch in batches:
            for first, data, documents in text_slices(batch.column(1)):
                counts = text_counts(hasher, data, documents)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(first, len(documents) - 1),
                    *[pa.array(counts[c].astype(np.int64)) for c in COUNTS]], ["doc_id", *COUNTS])

    return docs.select("doc_id", "text").mapInArrow(count, "doc_id long, " + ", ".join(f"{c} long" for c in COUNTS))


def features(counts: dict[str, np.ndarray]) -> np.ndarray:
    """A row of forest features for each document."""
    return np.stack([counts[a] / np.maximum(counts[b], 1) for a, b in FEATURES], 1)


def _usual_depth(n: np.ndarray) -> np.ndarray:
    """Mean path length of an unsuccessful search in a random tree over n rows."""
    n = np.asarray(n, float)
    m = np.maximum(n - 1, 1)
    return np.where(n > 2, 2 * (np.log(m) + 0.5772156649) - 2 * m / np.maximum(n, 1), np.where(n == 2, 1.0, 0.0))


class IsolationForest:
    """Random trees over samples of rows; rows with short paths are unusual."""

    def __init__(self, rows: np.ndarray, trees: int = TREES, tree_rows: int = TREE_ROWS, seed: int = 1) -> None:
        rng = np.random.default_rng(seed)
        self.size = min(tree_rows, len(rows))
        self.low, self.high = rows.min(0), rows.max(0)
        self.trees = [self._grow(rng, rows[rng.choice(len(rows), self.size, replace=False)]) for _ in range(trees)]

    def _grow(self, rng: np.random.Generator, rows: np.ndarray) -> np.ndarray:
        nodes, limit = [], int(np.ceil(np.log2(max(len(rows), 2))))

        def add(part: np.ndarray, low: np.ndarray, high: np.ndarray, depth: int) -> int:
            at = len(nodes)
            nodes.append([-1, 0.0, depth + float(_usual_depth(len(part))), 0, 0])
            # Splits range over the node's whole box, not only over its rows: values beyond all rows fall in
            # empty parts, which end a path early.
            spread = np.flatnonzero(high > low)
            if len(part) > 1 and depth < limit and len(spread):
                f = int(rng.choice(spread))
                cut = float(rng.uniform(low[f], high[f]))
                left = part[:, f] < cut
                upper, lower = high.copy(), low.copy()
                upper[f] = lower[f] = cut
                nodes[at][:2] = [f, cut]
                nodes[at][3] = add(part[left], low, upper, depth + 1)
                nodes[at][4] = add(part[~left], lower, high, depth + 1)
            return at

        low, high = rows.min(0), rows.max(0)
        margin = 2 * (high - low) + 1e-6
        add(rows, np.maximum(low - margin, 0), high + margin, 0)
        return np.array(nodes)

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Between 0 and 1; the higher, the more unusual."""
        total = np.zeros(len(rows))
        for tree in self.trees:
            at = np.zeros(len(rows), np.int64)
            while True:
                feature = tree[at, 0].astype(np.int64)
                inner = np.flatnonzero(feature >= 0)
                if not len(inner):
                    break
                right = rows[inner, feature[inner]] >= tree[at[inner], 1]
                at[inner] = tree[at[inner], 3 + right.astype(np.int64)].astype(np.int64)
            total += tree[at, 2]
        return 2.0 ** (-total / len(self.trees) / max(float(_usual_depth(self.size)), 1e-9))


def calibrate(good: np.ndarray, bad: np.ndarray, good_cost: float = GOOD_COST) -> float:
    """The score from which documents are rejected.

    It makes ``good_cost`` times the share of good documents lost plus the share of bad
    ones kept smallest, and lies midway between the scores next to it. Without bad
    documents nothing is rejected.
    """
    scores = np.unique(np.concatenate([good, bad]))
    lost = 1 - np.searchsorted(np.sort(good), scores, "right") / max(len(good), 1)
    missed = np.searchsorted(np.sort(bad), scores, "right") / max(len(bad), 1)
    best = int(np.argmin(good_cost * lost + missed)) if len(bad) else len(scores) - 1
    return float(scores[best] + scores[best + 1]) / 2 if best + 1 < len(scores) else float("inf")


def _marks(labels: DataFrame, max_labelled: int) -> DataFrame:
    """Labelled doc_ids with their ``quality``, thinned out by a hash to about one and a half times as many as are wanted."""
    marks = labels.filter(F.col("quality").isin(0, 1)).groupBy("doc_id").agg(F.min("quality").alias("quality"))
    return marks.filter(_place() < 1_000_000 * 1.5 * max_labelled / max(labels.count(), 1))


def _place() -> Column:
    return F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000))


def _fit(counts: DataFrame, max_labelled: int) -> tuple[IsolationForest, float] | None:
    """A forest and its threshold from labelled rows (doc_id, ``COUNTS``, quality); None without good ones."""
    known = counts.orderBy(_place(), "doc_id", *COUNTS).limit(max_labelled).select(*COUNTS, "quality").toPandas()
    rows, good = features({c: known[c].to_numpy() for c in COUNTS}), known["quality"].to_numpy() == 1
    if good.sum() < 2:
        return None
    # Fitted on every other good document, calibrated on the rest.
    order = np.flatnonzero(good)
    forest = IsolationForest(rows[order[::2]])
    return forest, calibrate(forest.scores(rows[order[1::2]]), forest.scores(rows[~good]))


def keep_good_documents(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> DataFrame:
    """The rows of ``docs`` that ``judge_quality`` keeps, with all their columns.

    The forest is fitted first, on labelled documents alone; then one pass over the texts
    counts, judges and filters, so that no text is shuffled.
    """
    ship_package(docs.sparkSession)
    # At most about 1.5 * max_labelled ids, so they can be sent to every task.
    marks = F.broadcast(_marks(labels, max_labelled))
    failed = (F.col("n_words") < MIN_WORDS) | (F.col("n_repeat_words") > MAX_REPEATED_SHARE * F.col("n_words"))
    fitted = _fit(rule_statistics(docs.join(marks, "doc_id", "left_semi")).filter(~failed).join(marks, "doc_id"), max_labelled)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = Hasher()
        for batch in batches:
            for first, data, documents in text_slices(batch.column("text")):
                counts = text_counts(hasher, data, documents)
                kept = (counts["n_words"] >= MIN_WORDS) & (counts["n_repeat_words"] <= MAX_REPEATED_SHARE * counts["n_words"])
                if fitted:
                    kept &= fitted[0].scores(features(counts)) < fitted[1]
                yield batch.slice(first, len(kept)).filter(pa.array(kept))

    return docs.mapInArrow(judge, docs.schema)


def judge_quality(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> DataFrame:
    """Rule statistics, the plain rules' verdict and the forest's for every document.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad, others ignored). The forest
    and its threshold are fitted on at most ``max_labelled`` labelled documents that pass the
    plain rules, picked by a hash of their id; every document is judged. Without good labelled
    documents only the plain rules count. Returns ``doc_id``, the ``COUNTS``, ``base_failed``,
    ``score`` (null without a forest) and ``kept``. Empty and null texts fail the plain
    rules; repeated rows are judged alike; an empty table gives no rows.
    """
    spark = docs.sparkSession
    path = new_work_dir(spark, "quality") + "/statistics"
    rule_statistics(docs).write.parquet(path)
    counts = spark.read.parquet(path).withColumn("base_failed", (F.col("n_words") < MIN_WORDS) | (
        F.col("n_repeat_words") > MAX_REPEATED_SHARE * F.col("n_words")))
    fitted = _fit(counts.filter(~F.col("base_failed")).join(_marks(labels, max_labelled), "doc_id"), max_labelled)
    if fitted is None:
        return counts.select("doc_id", *COUNTS, "base_failed", F.lit(None).cast("double").alias("score"),
                             (~F.col("base_failed")).alias("kept"))
    forest, threshold = fitted

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = forest.scores(features({c: batch.column(c).to_numpy() for c in COUNTS}))
            failed = batch.column("base_failed").to_numpy(zero_copy_only=False)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(scores), pa.array(~failed & (scores < threshold))],
                [*batch.schema.names, "score", "kept"])

    columns = ", ".join(f"{c} long" for c in ("doc_id", *COUNTS))
    return counts.select("doc_id", *COUNTS, "base_failed").mapInArrow(
        judge, f"{columns}, base_failed boolean, score double, kept boolean")
