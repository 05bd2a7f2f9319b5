"""Fingerprints that stay alike when a text is edited.

A text is cut into segments at words that a hash picks, so that an edit changes few
of them. Over each segment goes a random walk that all texts share: every step copies
the character it stands on and moves on or stays, by a random bit for that step and
character. Walks over texts a few edits apart soon run in step again, so their copies
differ in few places: edit distance becomes Hamming distance. Each segment's copy is
sampled in bands of ``BAND_STEPS`` steps; the hash of a band is unchanged unless an
edit reaches one of its steps. A fingerprint holds the smallest hashes of all bands
under ``SLOTS`` permutations, and the share of equal slots estimates how much two texts
have in common.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.words import Hasher, is_space, mix, text_slices
from salesmart.session import new_work_dir, ship_package

BAND_STEPS = 8
SLOTS = 64
SLOT_CHARS = 4
SEGMENT_WORDS = 8
SEGMENT_BYTES = 96
KEY_SLOTS = 4
MIN_LIKENESS = 0.6

_CHARACTERS = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xA24BAED4963EE407))
_STEPS = mix(np.arange(1, 4 * SEGMENT_BYTES + 1, dtype=np.uint64) * np.uint64(0x9FB21C651E98DF25)) | np.uint64(1)
_SLOT_FACTORS = mix(np.arange(1, SLOTS + 1, dtype=np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F)) | np.uint64(1)


def segment_starts(hasher: Hasher, data: np.ndarray, documents: np.ndarray) -> np.ndarray:
    """Where the segments of all documents of a slice begin; they end where the next begins."""
    words = hasher.runs(data, documents, is_space(data))
    cuts = words.start[words.hash % np.uint64(SEGMENT_WORDS) == 0]
    starts = np.unique(np.concatenate([documents[:-1], cuts]))
    starts = starts[starts < len(data)]
    lengths = np.diff(starts, append=len(data))
    pieces = -(-lengths // SEGMENT_BYTES)
    nth = np.arange(int(pieces.sum())) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    return np.repeat(starts, pieces) + nth * SEGMENT_BYTES


def walk(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the bands of every segment's walk, and the number of bands before each segment."""
    bands = np.zeros((len(starts), len(_STEPS) // BAND_STEPS), np.uint64)
    order = np.argsort(-np.diff(starts, append=len(data)), kind="stable")
    at, end, rows = starts[order], np.append(starts[1:], len(data))[order], order
    characters = _CHARACTERS[data]
    for i, step in enumerate(_STEPS):
        copied = characters[at] * step
        bands[rows, i // BAND_STEPS] += copied
        at = at + (copied >> np.uint64(63)).astype(np.int64)
        on = at < end
        if not on.all():
            at, end, rows = at[on], end[on], rows[on]
            if not len(at):
                break
    reached = bands != 0
    bands = mix(bands + np.arange(1, bands.shape[1] + 1, dtype=np.uint64))
    return bands[reached], np.concatenate([[0], np.cumsum(reached.sum(1))])


def fingerprints(hasher: Hasher, data: np.ndarray, documents: np.ndarray) -> list[str]:
    """The fingerprint of each document of a slice, as hexadecimal digits."""
    out = np.full((len(documents) - 1, SLOTS), 0xFFFF, np.uint16)
    starts = segment_starts(hasher, data, documents)
    if len(starts):
        bands, before = walk(data, starts)
        first = before[np.searchsorted(starts, documents[:-1])]
        full = np.flatnonzero(documents[1:] > documents[:-1])
        for slot, factor in enumerate(_SLOT_FACTORS):
            least = np.minimum.reduceat(bands * factor, first[full])
            out[full, slot] = mix(least) & np.uint64(0xFFFF)
    digits = out.astype(">u2").tobytes().hex()
    size = SLOTS * SLOT_CHARS
    return [digits[i * size:(i + 1) * size] for i in range(len(out))]


def fingerprint_columns(docs: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Replace text columns by their fingerprints.

    ``columns`` maps each text column to its fingerprint's name; all others stay. Equal
    texts have equal fingerprints. Null and empty texts have one of ``f`` only.
    """
    ship_package(docs.sparkSession)
    others = [f for f in docs.schema.fields if f.name not in columns]
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in others] + [f"`{c}` string" for c in columns.values()])

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = Hasher()
        for batch in batches:
            made = []
            for i in range(len(others), len(others) + len(columns)):
                made.append(pa.array([x for _, data, documents in text_slices(batch.column(i))
                                      for x in fingerprints(hasher, data, documents)], pa.string()))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:len(others)], *made], [*(f.name for f in others), *columns.values()])

    return docs.select(*[docs[f.name] for f in others], *[docs[c] for c in columns]).mapInArrow(convert, schema)


def likeness(a: Column, b: Column) -> Column:
    """Share of equal slots of two fingerprints, between 0 and 1."""
    slot = lambda x, i: F.substring(x, i * SLOT_CHARS + 1, F.lit(SLOT_CHARS))
    return F.size(F.filter(F.sequence(F.lit(0), F.lit(SLOTS - 1)), lambda i: slot(a, i) == slot(b, i))) / F.lit(float(SLOTS))


def similar_documents(prints: DataFrame, min_likeness: float = MIN_LIKENESS) -> DataFrame:
    """Documents that resemble an earlier one.

    ``prints`` has ``doc_id`` and ``fingerprint``. Bands of ``KEY_SLOTS`` slots bring
    candidates together: within a band of equal slots, every document is compared with the
    one of smallest doc_id, not with all. Returns doc_id, match_id and likeness for those
    of at least ``min_likeness``. Empty documents match nothing.
    """
    size = KEY_SLOTS * SLOT_CHARS
    bands = F.transform(F.sequence(F.lit(0), F.lit(SLOTS // KEY_SLOTS - 1)), lambda i: F.struct(
        i.alias("band"), F.substring("fingerprint", i * size + 1, F.lit(size)).alias("slots")))
    full = prints.filter(F.col("fingerprint") != "f" * SLOTS * SLOT_CHARS)
    keys = full.select("doc_id", "fingerprint", F.explode(bands).alias("key")).select("doc_id", "fingerprint", "key.*")
    firsts = keys.groupBy("band", "slots").agg(F.min(F.struct("doc_id", "fingerprint")).alias("first"), F.count("*").alias("n"))
    path = new_work_dir(prints.sparkSession, "bands") + "/firsts"
    firsts.filter("n > 1").drop("n").write.parquet(path)
    pairs = keys.join(prints.sparkSession.read.parquet(path), ["band", "slots"]).filter(F.col("doc_id") != F.col("first.doc_id"))
    pairs = pairs.select("doc_id", F.col("first.doc_id").alias("match_id"), likeness(
        F.col("fingerprint"), F.col("first.fingerprint")).alias("likeness")).distinct()
    return pairs.filter(F.col("likeness") >= min_likeness)
