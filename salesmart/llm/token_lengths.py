"""Exact token counts for every context limit, from a histogram of document lengths."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.llm.token_ids import END_ID, word_encoder
from salesmart.session import ship_package


def length_histogram(docs: DataFrame, tokenizer: str, end_id: int | None = END_ID) -> DataFrame:
    """Number of ``documents`` of each encoded length ``n_tokens``, with ``end_id`` counted.

    ``docs`` has ``text``; a null one is empty. Every row counts, repeated ones too. An
    empty table gives no rows. Tasks count their own rows first, so that only lengths and
    counts are shuffled.
    """
    ship_package(docs.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer)
        for batch in batches:
            lengths = [np.diff(starts) for _, _, starts in encoder.encode_slices(batch.column(0), end_id)]
            values, counts = np.unique(np.concatenate(lengths), return_counts=True) if lengths else (np.empty(0, int),) * 2
            yield pa.RecordBatch.from_arrays([pa.array(values), pa.array(counts)], ["n_tokens", "documents"])

    return docs.select("text").mapInArrow(count, "n_tokens long, documents long").groupBy("n_tokens").agg(
        F.sum("documents").alias("documents"))


def context_totals(histogram: DataFrame) -> DataFrame:
    """What each length means as a context limit.

    Adds ``tokens`` (in documents of that length), ``documents_from`` and ``tokens_from``
    (in documents at least as long), ``truncated_tokens`` (of all documents, each cut at that
    length) and ``share_up_to`` (share of documents that fit). The histogram has at most as
    many rows as the longest document has tokens.
    """
    up, down = Window.orderBy("n_tokens"), Window.orderBy(F.desc("n_tokens"))
    tokens = F.col("n_tokens") * F.col("documents")
    rows = histogram.withColumns({
        "tokens": tokens, "documents_from": F.sum("documents").over(down), "tokens_from": F.sum(tokens).over(down)})
    shorter = F.sum("tokens").over(up) - F.col("tokens")
    up_to = F.sum("documents").over(up)
    return rows.withColumns({
        "truncated_tokens": shorter + F.col("n_tokens") * F.col("documents_from"),
        "share_up_to": up_to / (up_to + F.col("documents_from") - F.col("documents"))})


def truncated_total(totals: DataFrame, limit: int) -> DataFrame:
    """One row with the ``tokens`` that are left when every document is cut at ``limit``.

    The next longer length tells how many documents are cut; without one, none is.
    """
    longer = F.min(F.when(F.col("n_tokens") > limit, F.struct("n_tokens", "documents_from")))["documents_from"]
    fitting = F.sum(F.when(F.col("n_tokens") <= limit, F.col("tokens")))
    return totals.agg((F.coalesce(fitting, F.lit(0)) + limit * F.coalesce(longer, F.lit(0))).alias("tokens"))


def length_quantile(totals: DataFrame, share: float) -> DataFrame:
    """One row with the least length ``n_tokens`` that ``share`` of the documents don't exceed."""
    return totals.agg(F.min(F.when(F.col("share_up_to") >= share, F.col("n_tokens"))).alias("n_tokens"))
