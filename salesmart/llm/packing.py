"""Packing documents into fixed-length token sequences along a space-filling curve.

A document's ids are hashed to signs and averaged, which projects its token counts
to a few dimensions; similar documents land close together. The documents are
sorted by their place on a Hilbert curve through that space and cut into
sequences, so that a sequence holds neighbours.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.token_ids import END_ID, word_encoder
from salesmart.llm.words import mix
from salesmart.session import new_work_dir, ship_package

DIMENSIONS = 4
BITS = 10
SEQUENCE_TOKENS = 2048

PIECE_SCHEMA = ("doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")


def hilbert_keys(points: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Place on the Hilbert curve of each row of unsigned coordinates below ``2**bits``."""
    x = points.astype(np.int64).T.copy()
    n, top = len(x), 1 << (bits - 1)
    q = top
    while q > 1:  # undo the rotations and reflections of each level, from the coarsest
        for i in range(n):
            flip = (x[i] & q) > 0
            swap = np.where(flip, 0, (x[0] ^ x[i]) & (q - 1))
            x[0] ^= np.where(flip, q - 1, swap)
            if i:
                x[i] ^= swap
        q >>= 1
    for i in range(1, n):  # Gray code
        x[i] ^= x[i - 1]
    t = np.zeros_like(x[0])
    q = top
    while q > 1:
        t ^= np.where((x[n - 1] & q) > 0, q - 1, 0)
        q >>= 1
    x ^= t
    key = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for i in range(n):
            key = (key << 1) | ((x[i] >> bit) & 1)
    return key


def project(ids: np.ndarray, starts: np.ndarray, dimensions: int = DIMENSIONS, bits: int = BITS) -> np.ndarray:
    """Coordinates of documents: per dimension, the mean sign of their ids, on a grid.

    Means lie within a few tenths of zero; ``tanh`` spreads them over the grid.
    """
    hashes = mix(ids.astype(np.uint64) + np.uint64(1))
    counts = np.maximum(np.diff(starts), 1)
    out = np.empty((len(starts) - 1, dimensions), np.int64)
    for d in range(dimensions):
        total = np.concatenate([[0], np.cumsum(((hashes >> np.uint64(d)) & np.uint64(1)).astype(np.int64))])
        mean = 2 * (total[starts[1:]] - total[starts[:-1]]) / counts - 1
        out[:, d] = np.clip((np.tanh(3 * mean) + 1) / 2 * (1 << bits), 0, (1 << bits) - 1)
    return out


def binary_rows(ids: np.ndarray, starts: np.ndarray, kind: str) -> pa.Array:
    """Ranges of ``ids`` as an Arrow array of binary values, one per document."""
    data = ids.astype(kind)
    return pa.Array.from_buffers(pa.binary(), len(starts) - 1, [
        None, pa.py_buffer((starts * data.itemsize).astype(np.int32)), pa.py_buffer(data)])


def _pieces(lengths: np.ndarray, size: int) -> tuple[np.ndarray, ...]:
    """Cut successive documents into sequences of ``size``.

    What is left at the end is cut into powers of two, which need no padding.
    Returns each piece's document, start in it, length, sequence and offset there.
    """
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    rest = total % size
    tail = [1 << b for b in range(size.bit_length(), -1, -1) if rest >> b & 1]
    cuts = np.concatenate([np.arange(0, total - rest + 1, size), total - rest + np.cumsum(tail, dtype=np.int64)])
    begins = np.unique(np.concatenate([cuts[:-1], (ends - lengths)[lengths > 0]]))
    piece = np.diff(np.append(begins, total))
    doc = np.searchsorted(ends, begins, "right")
    sequence = np.searchsorted(cuts, begins, "right") - 1
    return doc, begins - (ends - lengths)[doc], piece, sequence, begins - cuts[sequence]


def pack_documents(docs: DataFrame, tokenizer: str, size: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> DataFrame:
    """Pack every text of ``docs`` (doc_id, text) into sequences of up to ``size`` ids.

    Each document's ids, with ``end_id`` after them, are cut freely; every id lies
    in exactly one piece. All sequences are full but for a few at the end of each
    partition, whose lengths are powers of two. Returns a row per piece:
    ``doc_id``, ``start`` (the document's ids before it), ``length``, ``ids``
    (unsigned 32-bit, little-endian), ``doc_tokens``, ``sequence_id`` and ``offset``
    (place in the sequence).

    A null text is an empty one: its only id is ``end_id``. Repeated rows are packed
    as often as they occur. Other columns are ignored; an empty table gives no rows.
    """
    spark = docs.sparkSession
    ship_package(spark)

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer)
        for batch in batches:
            for first, ids, starts in encoder.encode_slices(batch.column(1)):
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(first, len(starts) - 1), pa.array(hilbert_keys(project(ids, starts))),
                    binary_rows(ids, starts, encoder.id_type)], ["doc_id", "curve", "ids"])

    # Written once: range partitioning reads its input twice, and encoding is the costly step.
    coded = new_work_dir(spark, "coded-documents")
    docs.select("doc_id", "text").mapInArrow(code, "doc_id long, curve long, ids binary").write.mode(
        "overwrite").parquet(coded)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        kind = word_encoder(tokenizer).id_type
        sequences, held = TaskContext.get().partitionId() << 33, []

        def flush(rows: list[pa.RecordBatch], whole: bool) -> tuple[pa.RecordBatch, int, pa.RecordBatch | None]:
            """Pack rows; unless ``whole``, what doesn't fill a sequence is handed back."""
            names = pa.concat_arrays([r.column("doc_id") for r in rows])
            before = np.concatenate([r.column("before").to_numpy() for r in rows])
            tokens = np.concatenate([r.column("doc_tokens").to_numpy() for r in rows])
            parts = [np.frombuffer(x.as_buffer(), kind) for r in rows for x in r.column("ids")]
            lengths, ids = np.array([len(x) for x in parts]), np.concatenate(parts)
            doc, start, piece, sequence, offset = _pieces(lengths, size)
            bounds = np.append(np.cumsum(piece) - piece, len(ids))
            full = len(ids) // size
            stay = len(doc) if whole else int(np.searchsorted(sequence, full))
            out = pa.RecordBatch.from_arrays([
                names.take(pa.array(doc[:stay])), pa.array(before[doc[:stay]] + start[:stay]), pa.array(piece[:stay]),
                binary_rows(ids[:bounds[stay]], bounds[:stay + 1], "<u4"), pa.array(tokens[doc[:stay]]),
                pa.array(sequence[:stay] + sequences), pa.array(offset[:stay])],
                ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])
            rest = None
            if stay < len(doc):
                # The remainder starts within document doc[stay], after start[stay] of the ids given for it.
                left, at = doc[stay], int(bounds[stay])
                own = lengths[left:].copy()
                own[0] -= start[stay]
                before = before[left:].copy()
                before[0] += start[stay]
                rest = pa.RecordBatch.from_arrays([
                    names.slice(left), binary_rows(ids[at:], np.concatenate([[0], np.cumsum(own)]), kind),
                    pa.array(before), pa.array(tokens[left:])], ["doc_id", "ids", "before", "doc_tokens"])
            return out, full, rest

        for batch in batches:
            column = batch.column("ids")
            tokens = np.diff(np.frombuffer(column.cast(pa.large_binary()).buffers()[1], np.int64)[
                column.offset:column.offset + len(column) + 1]) // np.dtype(kind).itemsize
            held.append(pa.RecordBatch.from_arrays([
                batch.column("doc_id"), column, pa.array(np.zeros(len(batch), np.int64)), pa.array(tokens)],
                ["doc_id", "ids", "before", "doc_tokens"]))
            out, full, rest = flush(held, False)
            sequences, held = sequences + full, [rest] if rest else []
            yield out
        if held:
            yield flush(held, True)[0]

    rows = spark.read.schema("doc_id long, curve long, ids binary").parquet(coded)
    return (rows.repartitionByRange("curve", "doc_id").sortWithinPartitions("curve", "doc_id")
            .select("doc_id", "ids").mapInArrow(pack, PIECE_SCHEMA))


def packed_crc(pieces: DataFrame) -> DataFrame:
    """The pieces with ``ids_crc32`` instead of their ids."""
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")
