"""From raw documents to packed token sequences, in five stages.

Each stage takes (spark, docs, folder of tables) and returns a DataFrame. ``run`` writes
every stage's result as Parquet and hands it to the next one, so a lost executor or a
failed stage never repeats earlier work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesmart.llm import quality
from salesmart.llm.jaccard_join import link_documents, one_per_group
from salesmart.llm.jobs import document_weights, read_documents
from salesmart.llm.mixing import mix_sources, take_documents
from salesmart.llm.packing import pack_documents
from salesmart.llm.secret_scan import find_secrets, mask_live_secrets
from salesmart.llm.token_ids import default_tokenizer
from salesmart.session import new_work_dir


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the quality rules reject."""
    return quality.keep_good_documents(docs, spark.read.parquet(f"{folder}/labels.parquet"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each group that shares four fifths of its five-word shingles."""
    return one_per_group(docs, link_documents(docs, 5, 0.8))


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Mask the secrets that look live; every document stays."""
    return mask_live_secrets(docs, find_secrets(docs))


def mix_to_targets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or sample documents until each source has its target share of the words."""
    return take_documents(docs, mix_sources(docs, document_weights(spark, folder)))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token sequences of 2,048 ids, similar documents together."""
    return pack_documents(docs, default_tokenizer())


STAGES = [
    ("quality rules", keep_good_documents),
    ("near copies", drop_near_copies),
    ("secrets", mask_secrets),
    ("source mix", mix_to_targets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``; returns the packed pieces."""
    work = new_work_dir(spark, "corpus")
    docs = read_documents(spark, folder)
    for i, (_, stage) in enumerate(STAGES):
        result = stage(spark, docs, folder)
        result.write.parquet(f"{work}/{i}")
        docs = spark.read.schema(result.schema).parquet(f"{work}/{i}")
    return docs
