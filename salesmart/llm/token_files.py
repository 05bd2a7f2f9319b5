"""Token ids in grammar-compressed shards that can be read at any document.

Documents are encoded in ascending ``doc_id`` order and cut into shards of about
``SHARD_IDS`` ids, each holding whole documents. Within a shard, frequent pairs of
symbols are replaced by new symbols again and again (Re-Pair): every round counts
all neighbouring pairs, makes a rule for each of the most frequent ones, and
replaces their occurrences from left to right. No rule reaches over a document's
end, so a document is a range of the shard's symbols.

A shard is a row of a Parquet table with these columns:

- ``part``, ``shard``: place in the order of documents; ``n_ids``: ids in the shard;
  ``ids_before``: ids in the part's earlier shards
- ``doc_ids``: its documents; ``doc_symbols``, ``doc_tokens``: number of symbols
  and of ids of each
- ``symbols``: the compressed documents, unsigned 32-bit little-endian or, while all
  symbols are below 65,536, 16-bit (``symbol_bytes`` says which)
- ``first_rule``: symbols from here on stand for rules; ``rules``: their pairs, 32-bit;
  ``rule_lengths``: how many ids each stands for, 32-bit
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart.llm.token_ids import END_ID, word_encoder
from salesmart.session import ship_package

SHARD_IDS = 1 << 20
ROUNDS = 5
RULES_PER_ROUND = 3000
MIN_PAIR_COUNT = 16

SHARD_SCHEMA = (
    "part int, shard int, ids_before long, n_ids long, doc_ids array<long>, doc_symbols array<long>, doc_tokens array<long>, "
    "symbol_bytes int, symbols binary, first_rule long, rules binary, rule_lengths binary")


def _frequent_pairs(codes: np.ndarray, most: int) -> np.ndarray:
    """The pairs that occur at least ``MIN_PAIR_COUNT`` times, ``most`` at most."""
    codes = np.sort(codes)
    cuts = np.flatnonzero(np.concatenate([[True], codes[1:] != codes[:-1]])) if len(codes) else np.empty(0, np.int64)
    counts = np.diff(cuts, append=len(codes))
    often = np.flatnonzero(counts >= MIN_PAIR_COUNT)
    often = often[np.argsort(-counts[often], kind="stable")[:most]]
    return codes[cuts[often]]


def compress(ids: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Replace frequent pairs by rules.

    ``ends`` holds the index after each document's last id. Returns the symbols, the
    same ends among them, and the rules' pairs; the first rule's symbol is the
    largest id plus one. An empty input gives empty arrays.
    """
    symbols = ids.astype(np.uint64)
    first = nxt = int(ids.max()) + 1 if len(ids) else 0
    last = np.zeros(len(symbols), bool)
    last[ends[ends > 0] - 1] = True
    rules = []
    for _ in range(ROUNDS if len(ids) else 0):
        narrow = first <= 1 << 16
        room = min(RULES_PER_ROUND, (1 << 16) - nxt) if narrow else RULES_PER_ROUND
        if room <= 0:
            break
        codes = (symbols[:-1] << np.uint64(16 if narrow else 32)) | symbols[1:]
        codes = codes.astype(np.uint32) if narrow else codes
        pairs = _frequent_pairs(codes[~last[:-1]], room)
        if not len(pairs):
            break
        # A table of slots finds each position's pair at once; of two pairs that share a slot, the more frequent stays.
        slot = lambda c: (c.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(44)
        _, kept = np.unique(slot(pairs), return_index=True)
        pairs = pairs[np.sort(kept)]
        table = np.full(1 << 20, len(pairs), np.int32)
        table[slot(pairs)] = np.arange(len(pairs))
        rule = table[slot(codes)]
        hit = np.append(pairs, 0)[rule] == codes
        hit &= (rule < len(pairs)) & ~last[:-1]
        # Of pairs that overlap, the first, third, ... of a row are replaced.
        at = np.flatnonzero(hit)
        begins = np.flatnonzero(np.diff(at, prepend=-2) != 1)
        at = at[(np.arange(len(at)) - np.repeat(begins, np.diff(begins, append=len(at)))) % 2 == 0]
        symbols[at] = rule[at].astype(np.uint64) + np.uint64(nxt)
        last[at] |= last[at + 1]
        stay = np.ones(len(symbols), bool)
        stay[at + 1] = False
        symbols, last = symbols[stay], last[stay]
        shift, mask = (16, 0xFFFF) if narrow else (32, 0xFFFFFFFF)
        wide = pairs.astype(np.uint64)
        rules.append(np.stack([wide >> np.uint64(shift), wide & np.uint64(mask)], 1).astype(np.uint32))
        nxt += len(pairs)
    pairs = np.concatenate(rules) if rules else np.empty((0, 2), np.uint32)
    # An empty document ends where the one before it does.
    full = np.diff(ends, prepend=0) > 0
    symbol_ends = np.append(0, np.flatnonzero(last) + 1)[np.cumsum(full)]
    return symbols.astype(np.uint32), symbol_ends, pairs


class Grammar:
    """Expands symbols by a shard's rules."""

    def __init__(self, first_rule: int, pairs: np.ndarray, lengths: np.ndarray) -> None:
        self.first_rule, self.lengths = first_rule, lengths.astype(np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.ids = np.empty(int(self.lengths.sum()), np.uint32)
        done = 0
        while done < len(pairs):  # as many rules at once as only need those before them
            needs = np.maximum(pairs[done:, 0], pairs[done:, 1]).astype(np.int64) - first_rule
            stop = np.flatnonzero(needs >= done)
            to = done + int(stop[0]) if len(stop) else len(pairs)
            self.ids[self.starts[done]:self.starts[to - 1] + self.lengths[to - 1]] = self.expand(pairs[done:to].ravel())
            done = to

    def sizes(self, symbols: np.ndarray) -> np.ndarray:
        """Number of ids that each symbol stands for."""
        out = np.ones(len(symbols), np.int64)
        rule = symbols >= self.first_rule
        out[rule] = self.lengths[symbols[rule].astype(np.int64) - self.first_rule]
        return out

    def expand(self, symbols: np.ndarray) -> np.ndarray:
        """The ids that the symbols stand for."""
        sizes = self.sizes(symbols)
        after = np.cumsum(sizes)
        out = np.repeat(symbols, sizes).astype(np.uint32)
        rule = np.flatnonzero(symbols >= self.first_rule)
        own = sizes[rule]
        within = np.arange(int(own.sum())) - np.repeat(np.cumsum(own) - own, own)
        out[np.repeat(after[rule] - own, own) + within] = self.ids[
            np.repeat(self.starts[symbols[rule].astype(np.int64) - self.first_rule], own) + within]
        return out


def rule_lengths(first_rule: int, pairs: np.ndarray) -> np.ndarray:
    """Number of ids that each rule stands for."""
    lengths = np.ones(len(pairs), np.int64)
    sides = pairs.astype(np.int64) - first_rule
    while True:
        new = np.where(sides >= 0, lengths[np.maximum(sides, 0)], 1).sum(1) if len(pairs) else lengths
        if (new == lengths).all():
            return lengths
        lengths = new


def _shard_row(part: int, shard: int, before: int, doc_ids: list, ids: np.ndarray, ends: np.ndarray) -> dict:
    symbols, symbol_ends, pairs = compress(ids, ends)
    first = int(ids.max()) + 1 if len(ids) else 0
    small = first + len(pairs) <= 1 << 16
    return {
        "part": part, "shard": shard, "ids_before": before, "n_ids": len(ids), "doc_ids": doc_ids,
        "doc_symbols": np.diff(symbol_ends, prepend=0), "doc_tokens": np.diff(ends, prepend=0),
        "symbol_bytes": 2 if small else 4, "symbols": symbols.astype("<u2" if small else "<u4").tobytes(),
        "first_rule": first, "rules": pairs.astype("<u4").tobytes(),
        "rule_lengths": rule_lengths(first, pairs).astype("<u4").tobytes()}


_ARROW_SHARDS = pa.schema([
    ("part", pa.int32()), ("shard", pa.int32()), ("ids_before", pa.int64()), ("n_ids", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
    ("doc_symbols", pa.list_(pa.int64())), ("doc_tokens", pa.list_(pa.int64())), ("symbol_bytes", pa.int32()),
    ("symbols", pa.binary()), ("first_rule", pa.int64()), ("rules", pa.binary()), ("rule_lengths", pa.binary())])


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = END_ID) -> None:
    """Encode every text of ``docs`` (doc_id, text) and write the shards below ``path``.

    A null text is an empty one; each document ends with ``end_id``. Rows that
    repeat a doc_id stand together, ordered by text. Other columns are ignored.
    An empty table gives a table without shards.
    """
    ship_package(docs.sparkSession)

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encoder, part, shard, before = word_encoder(tokenizer), TaskContext.get().partitionId(), 0, 0
        doc_ids, parts, lengths, held = [], [], [], 0

        def row() -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist(
                [_shard_row(part, shard, before, doc_ids, np.concatenate(parts), np.cumsum(lengths))], _ARROW_SHARDS)

        for batch in batches:
            names = batch.column(0).to_pylist()
            for first, ids, starts in encoder.encode_slices(batch.column(1)):
                done = 0
                while done < len(starts) - 1:
                    to = max(done + 1, int(np.searchsorted(starts, starts[done] + SHARD_IDS - held, "right")) - 1)
                    doc_ids += names[first + done:first + to]
                    parts.append(ids[starts[done]:starts[to]])
                    lengths += np.diff(starts[done:to + 1]).tolist()
                    held += int(starts[to] - starts[done])
                    done = to
                    if held >= SHARD_IDS or done < len(starts) - 1:
                        yield row()
                        before += held
                        shard, doc_ids, parts, lengths, held = shard + 1, [], [], [], 0
        if doc_ids:
            yield row()

    (docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
     .mapInArrow(shards, SHARD_SCHEMA).write.parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Decode the shards below ``path`` into one row per document.

    Returns ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``
    and ``ids`` (unsigned 32-bit, little-endian).
    """
    ship_package(spark)
    shards = spark.read.schema(SHARD_SCHEMA).parquet(path)
    # One small row per written partition, however many documents there are.
    totals = shards.groupBy("part").agg(F.sum("n_ids").alias("n"))
    parts = totals.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("part_start"))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                row = {name: batch.column(name)[i] for name in batch.schema.names}
                grammar = Grammar(row["first_rule"].as_py(), np.frombuffer(row["rules"].as_buffer(), "<u4").reshape(-1, 2),
                                  np.frombuffer(row["rule_lengths"].as_buffer(), "<u4"))
                symbols = np.frombuffer(row["symbols"].as_buffer(), f"<u{row['symbol_bytes'].as_py()}")
                ids = grammar.expand(symbols.astype(np.uint32))
                n = row["doc_tokens"].values.to_numpy()
                ends = np.concatenate([[0], np.cumsum(n)])
                yield pa.RecordBatch.from_arrays([
                    row["doc_ids"].values, pa.array([row["part"].as_py()] * len(n), pa.int32()),
                    pa.array(ends[:-1] + row["ids_before"].as_py()), pa.array(n),
                    pa.Array.from_buffers(pa.binary(), len(n), [
                        None, pa.py_buffer((ends * 4).astype(np.int32)), pa.py_buffer(ids.astype("<u4"))])],
                    ["doc_id", "part", "in_part", "n_tokens", "ids"])

    decoded = shards.mapInArrow(documents, "doc_id long, part int, in_part long, n_tokens long, ids binary")
    return decoded.join(F.broadcast(parts), "part").select(
        "doc_id", (F.col("part_start") + F.col("in_part")).alias("start"), "n_tokens", "ids")


def read_document(shard: dict, index: int) -> np.ndarray:
    """Ids of one document of a shard row, without expanding the others."""
    pairs = np.frombuffer(shard["rules"], "<u4").reshape(-1, 2)
    grammar = Grammar(shard["first_rule"], pairs, np.frombuffer(shard["rule_lengths"], "<u4"))
    ends = np.concatenate([[0], np.cumsum(shard["doc_symbols"])]).astype(np.int64)
    symbols = np.frombuffer(shard["symbols"], f"<u{shard['symbol_bytes']}")
    return grammar.expand(symbols[ends[index]:ends[index + 1]].astype(np.uint32))
