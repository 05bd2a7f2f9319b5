"""Allowing and blocking URLs with a memory-mapped array of digests.

An entry names a host and the beginning of a path, as in ``example.org/en/``, and
holds for the host and its subdomains. The entries' 64-bit xxhash keys lie sorted in
one file, their texts in another. A URL's host suffixes and path beginnings are
looked up by binary search, all of a batch at once, and a hit counts only if the
stored text is equal. The files are mapped, so that a list of any length costs a task
only the pages that it touches.
"""

from __future__ import annotations

import os
import tempfile
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession

from salesmart.session import ship_package


def write_index(entries: Iterable[tuple[str, bool]], prefix: str) -> list[str]:
    """Write the files of an index; their paths, which begin with ``prefix``, are returned.

    Entries are (text, allowed). Of entries with the same text, one that blocks wins.
    Every entry has a ``/`` after its host.
    """
    verdicts: dict[str, bool] = {}
    for text, allowed in entries:
        if "/" not in text:
            raise ValueError(f"an entry needs a / after its host: {text!r}")
        verdicts[text] = allowed and verdicts.get(text, True)
    rows = sorted((xxhash.xxh64_intdigest(t.encode()), t.encode(), v) for t, v in verdicts.items())
    parts = {
        "keys": np.array([r[0] for r in rows], np.uint64), "ends": np.cumsum([0, *(len(r[1]) for r in rows)], dtype=np.int64),
        "verdicts": np.array([r[2] for r in rows], np.uint8), "texts": np.frombuffer(b"".join(r[1] for r in rows), np.uint8),
        # Which beginnings of paths are worth a look-up.
        "lengths": np.unique(np.array([len(t) - t.index("/") for t in verdicts], np.int64))}
    for name, values in parts.items():
        np.save(f"{prefix}-{name}.npy", values)
    return [f"{prefix}-{name}.npy" for name in parts]


class UrlIndex:
    """The mapped files of an index."""

    def __init__(self, prefix: str) -> None:
        load = lambda name: np.load(f"{prefix}-{name}.npy", mmap_mode="r")
        self.keys, self.ends, self.verdicts = load("keys"), load("ends"), load("verdicts")
        self.texts, self.lengths = load("texts"), load("lengths").tolist()

    def find(self, texts: list[bytes]) -> np.ndarray:
        """Each text's place in the index, -1 where it is no entry."""
        if not len(self.keys) or not texts:
            return np.full(len(texts), -1)
        keys = np.fromiter(map(xxhash.xxh64_intdigest, texts), np.uint64, len(texts))
        at = np.searchsorted(self.keys, keys)
        out = np.full(len(texts), -1)
        for i in np.flatnonzero(self.keys[np.minimum(at, len(self.keys) - 1)] == keys):
            k = int(at[i])
            while k < len(self.keys) and self.keys[k] == keys[i]:  # entries may share a key
                if self.text(k) == texts[i]:
                    out[i] = k
                k += 1
        return out

    def text(self, k: int) -> bytes:
        """The stored text of an entry."""
        return self.texts[self.ends[k]:self.ends[k + 1]].tobytes()

    def longest(self, hosts: list[str], paths: list[str]) -> np.ndarray:
        """For each URL, the longest entry that holds for it, or -1.

        Among entries of equal length, the one with the longer host wins.
        """
        owner, texts = [], []
        for i, (host, path) in enumerate(zip(hosts, paths)):
            starts = [path[:n] for n in self.lengths if n <= len(path)] if host else []
            suffix = host
            while starts and suffix:
                texts += [(suffix + s).encode() for s in starts]
                owner += [i] * len(starts)
                suffix = suffix.partition(".")[2]
        found = self.find(texts)
        best = np.full(len(hosts), -1)
        for j in np.flatnonzero(found >= 0):
            i, k = owner[j], found[j]
            if best[i] < 0 or len(texts[j]) > self.ends[best[i] + 1] - self.ends[best[i]]:
                best[i] = k
        return best


@lru_cache(maxsize=4)
def open_index(prefix: str) -> UrlIndex:
    """The index whose files begin with ``prefix``, mapped once per process."""
    return UrlIndex(prefix)


def split_urls(urls: pa.Array) -> tuple[pa.Array, pa.Array]:
    """Host (A-Z in lower case) and path of each URL; both empty without a ``://``."""
    parts = pc.extract_regex(urls.fill_null(""), r"(?s)^(?:.*?)://(?P<host>[^/?#]*)(?P<path>[^?#]*)")
    return pc.ascii_lower(parts.field("host").fill_null("")), parts.field("path").fill_null("")


def read_block_list(spark: SparkSession, path: str) -> Iterator[tuple[str, bool]]:
    """The entries of a text file, or of a folder of them, each of which blocks.

    A line holds a host, or a host and the beginning of a path. Case is ignored for A-Z in
    hosts; blank lines and those that begin with ``#`` are left out.
    """
    for row in spark.read.text(path).toLocalIterator():
        line = row.value.strip()
        if line and not line.startswith("#"):
            host, _, beginning = line.partition("/")
            yield f"{host.encode().lower().decode()}/{beginning}", False


def judge_urls(pages: DataFrame, rules: Iterable[tuple[str, bool]], listed: Iterable[tuple[str, bool]] = ()) -> DataFrame:
    """Whether to allow each URL of ``pages`` (page_id, url).

    ``rules`` and ``listed`` are entries as in ``write_index``. The longest rule that
    holds for a URL decides; without one, the longest listed entry; without either, the
    URL is allowed. Returns ``page_id``, ``host``, ``path``, ``rule`` (null if none holds)
    and ``verdict``. Rows without a URL have an empty host and path and are allowed;
    repeated rows are judged alike; an empty table gives no rows.

    The lists are read on the driver, and Spark copies their files to every executor.
    """
    spark = pages.sparkSession
    ship_package(spark)
    folder = tempfile.mkdtemp(prefix="url-index-")
    names = [f"{os.path.basename(folder)}-{kind}" for kind in ("rules", "listed")]
    for name, entries in zip(names, (rules, listed)):
        for path in write_index(entries, os.path.join(folder, name)):
            spark.sparkContext.addFile(path)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, other = (open_index(os.path.join(SparkFiles.getRootDirectory(), name)) for name in names)
        for batch in batches:
            hosts, paths = split_urls(batch.column(1))
            host_list, path_list = hosts.to_pylist(), paths.to_pylist()
            rule, entry = own.longest(host_list, path_list), other.longest(host_list, path_list)
            verdicts = [own.verdicts[r] if r >= 0 else other.verdicts[e] if e >= 0 else 1 for r, e in zip(rule, entry)]
            yield pa.RecordBatch.from_arrays([
                batch.column(0), hosts, paths, pa.array([own.text(r).decode() if r >= 0 else None for r in rule], pa.string()),
                pa.array(["allow" if v else "block" for v in verdicts], pa.string())],
                ["page_id", "host", "path", "rule", "verdict"])

    return pages.select("page_id", "url").mapInArrow(
        judge, "page_id long, host string, path string, rule string, verdict string")
