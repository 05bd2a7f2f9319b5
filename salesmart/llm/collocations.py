"""Collocations: phrases that occur far more often than their parts make likely.

All frequent phrases are counted exactly, with suffix trees that are cut off at five words
and built in independent groups:

1. Words are counted, then pairs of frequent words. Every phrase of a frequent phrase is
   frequent, so a suffix (a word and up to four that follow it) ends before its first rare pair.
2. Suffixes are dealt into groups by their first words, so that a group fits in memory. Two
   words suffice for most; a beginning with more occurrences than ``GROUP_SUFFIXES`` is
   extended by another word until it has fewer.
3. Each group grows its part of the tree level by level; a phrase's count is the total of
   the suffixes below it. Beginnings that were extended lie in several groups, whose counts
   are added up.

Words are 64-bit hashes of language and word until the result is spelled out.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.llm.words import Hasher, lower_ascii, mix, text_slices
from salesmart.llm.written import written
from salesmart.session import new_work_dir, ship_package

MAX_WORDS = 5
MIN_COUNT = 100
TOP = 2000
UNKNOWN = "und"
GROUP_SUFFIXES = 1 << 19
SAMPLED = 256
WORD_BITS, PAIR_BITS = 25, 27
SLICE = 1 << 22

_WORD, _TOTAL = 1, 0  # kinds of counted rows; 2 to 4 are beginnings of so many words
_FACTOR = np.uint64(0xD6E8FEB86659FD93)


def _is(characters: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[np.frombuffer(characters, np.uint8)] = True
    return table


_ENDS_PIECE = _is(b".,;:!?\n\x0b\x0c\r")
_ENDS_WORD = _ENDS_PIECE | _is(b" \t")


def read_words(hasher: Hasher, data: np.ndarray, documents: np.ndarray, languages: list[str]) -> tuple:
    """The words of a slice: ids of language and word, whether the next one follows in the same piece, starts, ends."""
    words = hasher.runs(data, documents, _ENDS_WORD[data])
    seeds = {x: np.uint64(int.from_bytes(hashlib.blake2b(x.encode(), digest_size=8).digest(), "little")) for x in set(languages)}
    owner = np.repeat(np.array([seeds[x] for x in languages], np.uint64), np.diff(words.first))
    breaks = np.cumsum(_ENDS_PIECE[data])[words.start] if len(words.start) else np.zeros(0, np.int64)
    follows = np.zeros(len(breaks), bool)
    follows[:-1] = breaks[1:] == breaks[:-1]
    last = words.first[1:] - 1
    follows[last[last >= 0]] = False
    return mix(words.hash ^ owner) | np.uint64(1), follows, words.start, words.end


def suffixes(ids: np.ndarray, follows: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A row of ``MAX_WORDS`` ids for each start; 0 after the piece's end."""
    out = np.zeros((len(starts), MAX_WORDS), np.uint64)
    out[:, 0] = ids[starts]
    alive = np.arange(len(starts))
    for k in range(1, MAX_WORDS):
        alive = alive[follows[starts[alive] + k - 1]]
        out[alive, k] = ids[starts[alive] + k]
    return out


def beginnings(rows: np.ndarray) -> list[np.ndarray]:
    """Hashes of the first 1, 2, ... words of each row."""
    out = [rows[:, 0]]
    for k in range(1, rows.shape[1]):
        out.append(mix(out[-1] * _FACTOR + rows[:, k]))
    return out


def equal_rows(key: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order that puts equal rows side by side, and where each run begins; equal rows have equal keys."""
    order = np.argsort(key, kind="stable")
    new = key[order[1:]] != key[order[:-1]]
    differs = (rows[order[1:]] != rows[order[:-1]]).any(1)
    if (differs & ~new).any():  # different rows share a key
        order = np.lexsort(rows.T)
        differs = (rows[order[1:]] != rows[order[:-1]]).any(1)
    return order, np.flatnonzero(np.concatenate([[True], differs]))


def grow(rows: np.ndarray, counts: np.ndarray, depths: np.ndarray, min_count: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Phrases of a group and their counts, level by level from two words on.

    ``depths`` says by how many words a row was dealt out. Phrases shorter than that may
    have more suffixes in other groups, so they are returned however rare they are here.
    """
    for k in range(2, MAX_WORDS + 1):
        full = rows[:, k - 1] != 0
        rows, counts, depths = rows[full], counts[full], depths[full]
        if not len(rows):
            return
        order, starts = equal_rows(beginnings(rows[:, :k])[-1], rows[:, :k])
        totals = np.add.reduceat(counts[order], starts)
        kept = (totals >= min_count) | (depths[order[starts]] > k)
        yield rows[order[starts[kept]], :k], totals[kept]
        kept = order[np.repeat(kept, np.diff(starts, append=len(order)))]
        rows, counts, depths = rows[kept], counts[kept], depths[kept]


def _spelled(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> pa.Array:
    """The bytes between each start and end as strings."""
    offsets = np.concatenate([[0], np.cumsum(end - start)])
    at = np.arange(offsets[-1]) + np.repeat(start - offsets[:-1], end - start)
    return pa.LargeStringArray.from_buffers(len(start), pa.py_buffer(offsets), pa.py_buffer(data[at])).cast(pa.string())


def _count_words(docs: DataFrame) -> DataFrame:
    """Counts (kind, id, lang, word, n) of words, of all words of a language, and of sampled beginnings."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = Hasher()
        for batch in batches:
            languages = batch.column(0).to_pylist()
            for first, data, documents in text_slices(batch.column(1), SLICE):
                data, own = lower_ascii(data), languages[first:first + len(documents) - 1]
                ids, follows, start, end = read_words(hasher, data, documents, own)
                if not len(ids):
                    continue
                _, at, n = np.unique(ids, return_index=True, return_counts=True)
                lang = np.array(own, object)[np.searchsorted(documents, start, "right") - 1]
                totals = {x: int(c) for x, c in zip(*np.unique(lang.astype(str), return_counts=True))}
                parts = [(_TOTAL, np.zeros(len(totals), np.uint64), pa.array(list(totals), pa.string()),
                          pa.nulls(len(totals), pa.string()), np.array(list(totals.values()))),
                         (_WORD, ids[at], pa.array(lang[at], pa.string()), _spelled(data, start[at], end[at]), n)]
                rows = suffixes(ids, follows, np.arange(0, len(ids), SAMPLED))
                for k, hashes in list(enumerate(beginnings(rows), 1))[1:MAX_WORDS - 1]:
                    found, n = np.unique(hashes[rows[:, k - 1] != 0], return_counts=True)
                    none = pa.nulls(len(found), pa.string())
                    parts.append((k, found, none, none, n * SAMPLED))
                for kind, found, lang_of, word, n in parts:
                    yield pa.RecordBatch.from_arrays([
                        pa.array(np.full(len(found), kind, np.int32)), pa.array(found.view(np.int64)), lang_of, word,
                        pa.array(n.astype(np.int64))], ["kind", "id", "lang", "word", "n"])

    return docs.mapInArrow(count, "kind int, id long, lang string, word string, n long").groupBy(
        "kind", "id", "lang", "word").agg(F.sum("n").alias("n"))


def _bit_filter(ids: DataFrame, bits: int) -> np.ndarray:
    """Bits by the last ``bits`` bits of an id: whether one of ``ids`` may have it. Its size doesn't grow with the data."""
    place = F.col("id").bitwiseAND((1 << bits) - 1) + 1  # bitmaps count values and buckets from 1
    parts = ids.groupBy(F.bitmap_bucket_number(place).alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")).collect()
    out = np.zeros((1 << bits) // 8, np.uint8)
    for r in parts:
        at = (r.part - 1) * len(r.bits)
        out[at:at + len(r.bits)] = np.frombuffer(r.bits, np.uint8)
    return out


def _may_be_in(known: np.ndarray, ids: np.ndarray) -> np.ndarray:
    place = (ids & np.uint64(8 * len(known) - 1)).astype(np.int64)
    return (known[place >> 3] >> (place & 7).astype(np.uint8)) & 1 > 0


def _pairs(ids: np.ndarray) -> np.ndarray:
    """Hashes of each word with the next."""
    return mix(ids[:-1] * _FACTOR + ids[1:])


def _dealt(group: np.ndarray, table: np.ndarray) -> pa.RecordBatch:
    """The rows of ``table`` as one binary value for each group."""
    order = np.argsort(group, kind="stable")
    table = np.ascontiguousarray(table[order])
    found, starts = np.unique(group[order], return_index=True)
    offsets = (np.append(starts, len(table)) * (table.nbytes // len(table))).astype(np.int64)
    rows = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(found), [None, pa.py_buffer(offsets), pa.py_buffer(table)])
    return pa.RecordBatch.from_arrays([pa.array(found.astype(np.int64)), rows.cast(pa.binary())], ["group", "rows"])


def _each_group(batches: Iterator[pa.RecordBatch]) -> Iterator[bytes]:
    """All rows of each group, from batches sorted by group."""
    held, group = [], None
    for batch in batches:
        for at, part in zip(batch.column(0).to_pylist(), batch.column(1)):
            if at != group and held:
                yield b"".join(held)
                held = []
            group = at
            held.append(part.as_py())
    if held:
        yield b"".join(held)


def _frequent_pairs(docs: DataFrame, frequent: np.ndarray, groups: int, min_count: int) -> DataFrame:
    """Last 32 bits (id) of the hashes of pairs that occur ``min_count`` times, and of few others.

    Pairs are told apart by group and 32 bits only, so some counts are too high, none too low.
    """
    shared = docs.sparkSession.sparkContext.broadcast(frequent)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, frequent = Hasher(), shared.value
        for batch in batches:
            languages = batch.column(0).to_pylist()
            for first, data, documents in text_slices(batch.column(1), SLICE):
                ids, follows, _, _ = read_words(hasher, lower_ascii(data), documents, languages[first:first + len(documents) - 1])
                often = _may_be_in(frequent, ids)
                pairs = np.sort(_pairs(ids)[follows[:-1] & often[:-1] & often[1:]])
                if len(pairs):
                    yield _dealt((pairs >> np.uint64(32)) % np.uint64(groups), pairs.astype(np.uint32))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _each_group(batches):
            found, n = np.unique(np.frombuffer(rows, np.uint32), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found[n >= min_count].astype(np.int64))], ["id"])

    dealt = docs.mapInArrow(deal, "group long, rows binary").repartition("group").sortWithinPartitions("group")
    return dealt.mapInArrow(count, "id long")


def _count_phrases(docs: DataFrame, frequent: np.ndarray, hot: list[np.ndarray], groups: int, min_count: int) -> DataFrame:
    """Phrases (words, n) of two words and more, each at least ``min_count`` times; ``frequent`` tells the pairs in them."""
    shared = docs.sparkSession.sparkContext.broadcast((frequent, hot))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, (frequent, hot) = Hasher(), shared.value
        for batch in batches:
            languages = batch.column(0).to_pylist()
            for first, data, documents in text_slices(batch.column(1), SLICE):
                ids, follows, _, _ = read_words(hasher, lower_ascii(data), documents, languages[first:first + len(documents) - 1])
                follows[:-1] &= _may_be_in(frequent, _pairs(ids))
                rows = suffixes(ids, follows, np.flatnonzero(follows))
                if not len(rows):
                    continue
                # Equal suffixes become one row with their number; the order also suits compression.
                hashes = beginnings(rows)
                order, starts = equal_rows((hashes[1] & ~np.uint64(0xFFFFFFFF)) | (hashes[-1] >> np.uint64(32)), rows)
                rows, n = rows[order[starts]], np.diff(starts, append=len(order)).astype(np.uint64)
                hashes = beginnings(rows)
                depth, place = np.full(len(rows), 2, np.uint64), hashes[1].copy()
                for k, known in enumerate(hot, 2):
                    longer = np.flatnonzero((depth == k) & np.isin(hashes[k - 1], known))
                    depth[longer] = k + 1
                    place[longer] = hashes[k][longer]
                yield _dealt(mix(place) % np.uint64(groups), np.column_stack([n << np.uint64(3) | depth, rows]))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _each_group(batches):
            table = np.frombuffer(rows, np.uint64).reshape(-1, MAX_WORDS + 1)
            for words, n in grow(table[:, 1:], (table[:, 0] >> np.uint64(3)).astype(np.int64), table[:, 0] & np.uint64(7), min_count):
                lists = pa.ListArray.from_arrays(np.arange(len(words) + 1, dtype=np.int32) * words.shape[1], words.ravel().view(np.int64))
                yield pa.RecordBatch.from_arrays([lists, pa.array(n)], ["words", "n"])

    dealt = docs.mapInArrow(deal, "group long, rows binary").repartition("group").sortWithinPartitions("group")
    return dealt.mapInArrow(count, "words array<long>, n long").groupBy("words").agg(F.sum("n").alias("n")).filter(F.col("n") >= min_count)


def mine_collocations(docs: DataFrame, min_count: int = MIN_COUNT, top: int = TOP,
                      group_suffixes: int = GROUP_SUFFIXES) -> DataFrame:
    """The strongest collocations of each language in ``docs`` (lang, text).

    Texts are split at punctuation and line breaks into pieces and those at spaces and tabs
    into words; A-Z are lower-cased. Phrases have 2 to 5 words of one piece and occur ``a >=
    min_count`` times. Cutting one in two parts that occur ``l`` and ``r`` times among ``n``
    words gives the score ``1000 a n / (l r)``, rounded down; the lowest-scoring cut counts,
    the first if several do. Phrases that only occur within one longer phrase are left out.
    Returns lang, rank, phrase, a, l, r, n and score for the first ``top`` by score, count
    and phrase. A null lang is ``und``; null and empty texts and an empty table give no
    phrases; repeated rows count each time; other columns are ignored.
    """
    spark = docs.sparkSession
    ship_package(spark)
    folder = new_work_dir(spark, "collocations")
    docs = docs.select(F.coalesce("lang", F.lit(UNKNOWN)).alias("lang"), "text").filter("text != ''")
    counted = written(_count_words(docs).filter(
        (F.col("kind") == _TOTAL) | (F.col("kind") == _WORD) & (F.col("n") >= min_count) | (F.col("n") > group_suffixes)), f"{folder}/counts")
    words = counted.filter(F.col("kind") == _WORD).select("id", "lang", "word", "n")
    totals = counted.filter(F.col("kind") == _TOTAL).select("lang", F.col("n").alias("all"))
    # At most one beginning for each ``group_suffixes`` words is returned.
    found = counted.filter(F.col("kind") > _WORD).select("kind", "id").toPandas()
    hot = [found["id"][found["kind"] == k].to_numpy(np.int64).view(np.uint64) for k in range(2, MAX_WORDS)]
    groups = 1 + (words.agg(F.sum("n")).first()[0] or 0) // group_suffixes
    pairs = _frequent_pairs(docs, _bit_filter(words, WORD_BITS), groups, min_count)
    phrases = written(_count_phrases(docs, _bit_filter(pairs, PAIR_BITS), hot, groups, min_count), f"{folder}/phrases")

    size = F.size("words")
    longer = phrases.filter(size > 2).select("n", F.explode(F.array(
        F.slice("words", 1, size - 1), F.slice("words", 2, size - 1))).alias("words"))
    longer = longer.groupBy("words").agg(F.max("n").alias("longer"))
    alone = phrases.join(longer, "words", "left").filter("longer is null or longer < n").drop("longer")
    cuts = alone.withColumn("k", F.explode(F.sequence(F.lit(1), size - 1)))
    cuts = cuts.withColumns({"left": F.slice("words", 1, F.col("k")), "right": F.slice("words", F.col("k") + 1, size - F.col("k"))})
    counts = phrases.unionByName(words.select(F.array("id").alias("words"), "n"))
    cuts = cuts.join(counts.toDF("left", "l"), "left").join(counts.toDF("right", "r"), "right")
    cuts = cuts.join(words.select("id", "lang"), F.col("id") == F.col("words")[0]).join(F.broadcast(totals), "lang")
    # The product has up to 38 digits.
    score = F.expr("cast(1000 * n as decimal(20,0)) * cast(all as decimal(18,0)) div (cast(l as decimal(19,0)) * cast(r as decimal(19,0)))")
    scored = cuts.groupBy("lang", "all", "words", "n").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    best = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("n"))
    scored = written(scored.withColumn("place", F.rank().over(best)).filter(F.col("place") <= top), f"{folder}/best")
    spelled = scored.select("words", F.posexplode("words").alias("at", "id")).join(words.select("id", "word"), "id").groupBy("words").agg(
        F.array_join(F.array_sort(F.collect_list(F.struct("at", "word")))["word"], " ").alias("phrase"))
    final = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("n"), "phrase")
    return scored.join(spelled, "words").withColumn("rank", F.row_number().over(final).cast("long")).filter(F.col("rank") <= top).select(
        "lang", "rank", "phrase", F.col("n").alias("a"), "cut.l", "cut.r", F.col("all").alias("n"), "cut.score")
