"""Mixing sources to target shares by weighted sampling without replacement.

A source first enters whole, as often as its target allows. The rest is filled with
its documents in the order of Efraimidis-Spirakis keys ``u ** (1 / weight)``, largest
first: documents with a higher quality weight tend to come earlier. ``u`` is a hash of
the doc_id, so reruns agree.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.llm.written import free_name
from salesmart.session import new_work_dir

WORD = r"[^\x20\x09-\x0D]+"
MAX_REPEATS = 3
SOURCE_WEIGHTS = (1, 2, 3)
SLICES = 1024


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = SOURCE_WEIGHTS, cap: int = MAX_REPEATS) -> DataFrame:
    """Target of each source: its weighted share of all words, at most ``cap`` times its own.

    ``sizes`` has a row per document with ``source_key``, ``source`` and ``size``.
    Sources take the weights in turn, by code point, null last. What a capped source
    leaves is shared by the others' weights. Returns source_key, source_size, target.
    """
    sources = sizes.groupBy("source_key").agg(F.first("source").alias("source"), F.sum("size").alias("source_size"))
    in_turn = Window.orderBy(F.col("source").asc_nulls_last())
    share = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), ((F.row_number().over(in_turn) - 1) % len(weights) + 1).cast("int"))
    sources = sources.withColumn("share", share).withColumn("fills_at", cap * F.col("source_size") / F.col("share"))
    # Sources reach their cap in this order while the common level (words per unit of weight) rises.
    filling = Window.orderBy("fills_at", "source_key")
    earlier, everything = filling.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum(cap * F.col("source_size")).over(earlier), F.lit(0))
    level = left / (F.sum("share").over(everything) - F.coalesce(F.sum("share").over(earlier), F.lit(0.0)))
    sources = sources.withColumn("level", level)
    final = F.min(F.when(F.col("fills_at") > F.col("level"), F.struct("fills_at", "source_key", "level"))).over(everything)["level"]
    return sources.select("source_key", "source_size", F.coalesce(
        F.least(cap * F.col("source_size"), final * F.col("share")), F.lit(float(cap)) * F.col("source_size")).alias("target"))


def mix_sources(docs: DataFrame, weights: DataFrame | None = None, seed: int = 7) -> DataFrame:
    """How many words the mix takes of each document, repeats counted.

    ``docs`` has ``doc_id``, ``source`` and ``text``. ``weights`` gives documents a
    positive quality ``weight`` by ``doc_id``; the largest counts if there are several,
    and 1 if there is none. A size is the number of words; null and empty texts have none and are never taken. Returns ``doc_id``,
    ``size``, ``source_size``, ``target`` and ``taken``. The last document that a
    source needs is taken in part, so each source's ``taken`` adds up to its rounded
    target. Documents with equal keys are ordered by doc_id; an empty table gives no rows.
    """
    spark = docs.sparkSession
    folder = new_work_dir(spark, "mix")
    docs.select(
        "doc_id", "source", F.coalesce(F.concat(F.lit("="), "source"), F.lit("null")).alias("source_key"),
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
    ).write.parquet(f"{folder}/sizes")
    sizes = spark.read.parquet(f"{folder}/sizes")
    if weights is None:
        sizes = sizes.withColumn("weight", F.lit(1.0))
    else:
        sizes = sizes.join(weights.groupBy("doc_id").agg(F.max("weight").alias("weight")), "doc_id", "left")
    uniform = (F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
    sizes = sizes.withColumn("key", F.pow(uniform, 1 / F.coalesce("weight", F.lit(1.0)))).withColumn(
        "slice", F.least(F.floor(F.col("key") * SLICES), F.lit(SLICES - 1)))
    # Running sums in two steps, since one source may hold a large part of all documents:
    # over the slices of the key's range, then over the documents within each slice.
    slices = sizes.groupBy("source_key", "slice").agg(F.sum("size").alias("slice_size"))
    earlier = Window.partitionBy("source_key").orderBy(F.desc("slice")).rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.withColumn("before_slice", F.coalesce(F.sum("slice_size").over(earlier), F.lit(0))).drop("slice_size")
    slices = slices.join(source_targets(sizes), "source_key")
    within = Window.partitionBy("source_key", "slice").orderBy(F.desc("key"), "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    rows = sizes.join(slices, ["source_key", "slice"]).withColumn(
        "before", F.col("before_slice") + F.coalesce(F.sum("size").over(within), F.lit(0)))
    epochs = F.coalesce(F.floor(F.try_divide(F.round("target"), F.col("source_size"))), F.lit(0))
    rest = F.round("target").cast("long") - epochs * F.col("source_size")
    return rows.select("doc_id", "size", "source_size", "target", (
        epochs * F.col("size") + F.greatest(F.lit(0), F.least("size", rest - F.col("before")))).alias("taken"))


def take_documents(docs: DataFrame, mix: DataFrame) -> DataFrame:
    """The rows of ``docs`` as often as the mix takes them; a part counts from one half on.

    Rows that repeat a doc_id are each taken that often; columns stay as they are.
    """
    id_, number, copy = (free_name(docs, c) for c in ("_id", "_copies", "_copy"))
    copies = mix.groupBy(F.col("doc_id").alias(id_)).agg(
        F.max(F.coalesce(F.round(F.try_divide("taken", "size")), F.lit(0))).cast("int").alias(number))
    rows = docs.join(copies.filter(F.col(number) > 0), F.col("doc_id").eqNullSafe(F.col(id_)))
    return rows.withColumn(copy, F.explode(F.sequence(F.lit(1), number))).select(*docs.columns)
