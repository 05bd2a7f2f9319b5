"""Secrets in texts, told from published examples by how many owners share them.

Three patterns report every match. A fourth proposes long mixed tokens, most of
which are harmless; of these, only the ones that few owners have are reported. A
value that many sources carry is a copied example, one that stays with a single
owner looks like a live credential.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.llm.written import free_name
from salesmart.session import new_work_dir

# Kind: pattern, group that holds the secret, its least length.
PATTERNS = {
    "assign": (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    "access": (r"AKIA[A-Z0-9]+", 0, 18),
    "hex": (r"[0-9a-f]{16,}", 0, 16),
}
# Letters of both cases and digits in one run, as generated keys have them.
PROPOSED = ("mixed", r"(?<![A-Za-z0-9_-])(?=[a-z0-9_-]*[A-Z])(?=[A-Z0-9_-]*[a-z])(?=[A-Za-z_-]*[0-9])[A-Za-z0-9_-]{24,}", 0, 24)
MAX_OWNERS = 2
MASK = "[secret]"


def _matches(kind: str, pattern: str, group: int, least: int) -> Column:
    """The matches of a pattern with the lengths of the text before each; null where there are none."""
    text, regex = F.col("text"), F.lit(pattern)
    return F.when(text.rlike(pattern), F.struct(
        F.lit(kind).alias("kind"), F.lit(least).alias("least"),
        F.arrays_zip(
            F.transform(F.split(text, pattern, -1), F.length).alias("gap"),
            F.transform(F.regexp_extract_all(text, regex, F.lit(0)), F.length).alias("length"),
            F.regexp_extract_all(text, regex, F.lit(group)).alias("value")).alias("found")))


def find_candidates(docs: DataFrame, owner: Column, repository: Column) -> DataFrame:
    """One row per match: doc_id, text_hash, kind, start, end, value, owner, repository.

    Offsets count code points. ``text_hash`` tells rows apart that share a doc_id;
    equal rows give their matches once.
    """
    kinds = [_matches(kind, *rest) for kind, rest in PATTERNS.items()] + [_matches(*PROPOSED)]
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), owner.alias("owner"),
                       repository.alias("repository"), F.explode(F.array_compact(F.array(*kinds))).alias("m"))
    rows = rows.select("doc_id", "text_hash", "owner", "repository", "m.kind", "m.least", F.posexplode("m.found").alias("i", "f"))
    rows = rows.dropDuplicates(["doc_id", "text_hash", "kind", "i"])
    before = Window.partitionBy("doc_id", "text_hash", "kind").orderBy("i")
    end = F.sum(F.col("f.gap") + F.coalesce("f.length", F.lit(0))).over(before)
    return rows.withColumn("end", end).filter(F.length("f.value") >= F.col("least")).select(
        "doc_id", "text_hash", "owner", "repository", "kind", (F.col("end") - F.col("f.length")).alias("start"), "end",
        F.col("f.value").alias("value"))


def find_secrets(docs: DataFrame, owner: Column | None = None, repository: Column | None = None,
                 max_owners: int = MAX_OWNERS) -> DataFrame:
    """Secrets in ``docs`` (doc_id, text and the columns that name the owner).

    Returns ``doc_id``, ``text_hash`` (xxhash64 of the text), ``kind``, ``start``,
    ``end``, ``value``, ``owners`` and ``repositories`` (how many distinct ones have
    the value) and ``live`` (true if at most ``max_owners`` have it). Proposed spans
    are returned only where they are live and outside all others. By default the
    owner is the source and a repository is a source's documents in one language;
    null counts as one more. Null and empty texts, and an empty table, give no rows.
    """
    spark = docs.sparkSession
    owner = F.col("source") if owner is None else owner
    repository = F.struct("source", "lang") if repository is None else repository
    folder = new_work_dir(spark, "secrets")
    find_candidates(docs, owner, F.xxhash64(repository)).write.parquet(f"{folder}/candidates")
    found = spark.read.parquet(f"{folder}/candidates").withColumn("value_hash", F.sha2("value", 256))
    # Written before the join: a value that many documents carry can then be split over tasks.
    owned = found.select("value_hash", F.xxhash64(F.coalesce("owner", F.lit("")), F.col("owner").isNull()).alias("owner"),
                         "repository").distinct()
    owned.groupBy("value_hash").agg(
        F.count_distinct("owner").alias("owners"), F.count_distinct("repository").alias("repositories"),
    ).write.parquet(f"{folder}/owners")
    spans = found.join(spark.read.parquet(f"{folder}/owners"), "value_hash")
    spans = spans.withColumn("live", F.col("owners") <= max_owners)
    spans = spans.filter((F.col("kind") != PROPOSED[0]) | F.col("live"))
    reach = Window.partitionBy("doc_id", "text_hash").orderBy("start", "end")
    base_end = F.max(F.when(F.col("kind") != PROPOSED[0], F.col("end")))
    base_start = F.min(F.when(F.col("kind") != PROPOSED[0], F.col("start")))
    spans = spans.withColumns({
        "covered": base_end.over(reach.rowsBetween(Window.unboundedPreceding, -1)) > F.col("start"),
        "covers": base_start.over(reach.rowsBetween(0, Window.unboundedFollowing)) < F.col("end")})
    alone = ~F.coalesce("covered", F.lit(False)) & ~F.coalesce("covers", F.lit(False))
    return spans.filter((F.col("kind") != PROPOSED[0]) | alone).select(
        "doc_id", "text_hash", "kind", "start", "end", "value", "owners", "repositories", "live")


def span_report(docs: DataFrame, secrets: DataFrame) -> DataFrame:
    """One row per document with the number of spans of each kind and digests of their places."""
    order = F.create_map(*[x for i, kind in enumerate([*PATTERNS, PROPOSED[0]]) for x in (F.lit(kind), F.lit(i))])
    place = F.struct("start", order[F.col("kind")].alias("rank"), F.concat_ws(":", "kind", "start", "end").alias("span"))
    base = F.col("kind").isin(*PATTERNS)
    per_doc = secrets.groupBy("doc_id", "text_hash").agg(
        *[F.count_if(F.col("kind") == kind).alias(f"n_{kind}") for kind in PATTERNS],
        F.array_sort(F.collect_list(F.when(base, place))).alias("base"), F.array_sort(F.collect_list(place)).alias("all"),
        F.count_if("live").alias("n_live"))
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in (*(f"n_{kind}" for kind in PATTERNS), "n_live")]
    joined = lambda c: F.coalesce(F.array_join(F.col(f"{c}.span"), ","), F.lit(""))
    return docs.select("doc_id", F.xxhash64("text").alias("text_hash")).join(per_doc, ["doc_id", "text_hash"], "left").select(
        "doc_id", *counts[:-1], F.sha2(joined("base"), 256).alias("base_sha256"), joined("all").alias("spans"), counts[-1])


def mask_live_secrets(docs: DataFrame, secrets: DataFrame) -> DataFrame:
    """``docs`` with every live secret's value replaced by ``MASK``; all rows and columns stay."""
    values = secrets.filter("live").groupBy("doc_id", "text_hash").agg(F.collect_set("value").alias("values"))
    # Longest first, so that a value within another one doesn't break it up.
    id_, hash_, found = (free_name(docs, c) for c in ("_id", "_hash", "_values"))
    values = values.select(F.col("doc_id").alias(id_), F.col("text_hash").alias(hash_), F.array_sort(
        "values", lambda a, b: F.length(b) - F.length(a)).alias(found))
    masked = F.aggregate(found, F.col("text"), lambda text, value: F.replace(text, value, F.lit(MASK)))
    joined = docs.join(values, docs["doc_id"].eqNullSafe(values[id_]) & (F.xxhash64(docs["text"]) == values[hash_]), "left")
    return joined.withColumn("text", F.when(F.col(found).isNull(), F.col("text")).otherwise(masked)).select(*docs.columns)
