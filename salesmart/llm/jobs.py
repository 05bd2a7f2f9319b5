"""Text jobs over a folder of tables: each takes (spark, folder) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm import (collocations, jaccard_join, languages, mixing, packing, personal_data, quality, secret_scan, token_files,
                           token_lengths, url_filter)
from salesmart.llm.token_ids import default_tokenizer
from salesmart.session import new_work_dir

# (host and path beginning, allowed): the longest that holds for a URL decides.
URL_RULES = (
    ("org/", True), ("example.org/es/", False), ("example.org/en/1", False), ("com/fr/", True), ("com/de/", False))


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents table: doc_id, text, lang, source, n_chars."""
    return spark.read.parquet(f"{folder}/documents.parquet")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document in sequences of 2,048 tokens, with a checksum of each piece's ids."""
    return packing.packed_crc(packing.pack_documents(read_documents(spark, folder), default_tokenizer()))


def token_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Write every document's ids to compressed shards, read them back, and report a checksum of each."""
    path = new_work_dir(spark, "token-files") + "/shards"
    token_files.write_token_files(read_documents(spark, folder), path, default_tokenizer())
    return token_files.read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts and places per kind, and how many look live."""
    docs = read_documents(spark, folder)
    return secret_scan.span_report(docs, secret_scan.find_secrets(docs))


def document_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Sampling weights from quality labels: 2 for good documents, 1/2 for bad ones, else 1."""
    good = F.col("quality")
    return spark.read.parquet(f"{folder}/labels.parquet").select(
        "doc_id", F.when(good == 1, 2.0).when(good == 0, 0.5).otherwise(1.0).alias("weight"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of all sources takes of each document, good ones preferred."""
    return mixing.mix_sources(read_documents(spark, folder), document_weights(spark, folder))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Rule statistics of every document and whether to keep it."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    return quality.judge_quality(read_documents(spark, folder), labels).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "score")


def linked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return jaccard_join.link_documents(read_documents(spark, folder), 3, 0.9)


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts and places per kind."""
    return personal_data.span_report(personal_data.find_personal_data(read_documents(spark, folder)))


def url_verdicts(spark: SparkSession, folder: str, block_list: str) -> DataFrame:
    """Whether to allow each page's URL, and by which rule; the file ``block_list`` decides where no rule holds."""
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    return url_filter.judge_urls(pages, URL_RULES, url_filter.read_block_list(spark, block_list))


def token_length_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Documents and tokens by encoded length, with the totals for each length as a context limit."""
    return token_lengths.context_totals(token_lengths.length_histogram(read_documents(spark, folder), default_tokenizer()))


def strongest_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The first 2,000 collocations of each language."""
    return collocations.mine_collocations(read_documents(spark, folder))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of them; ``held_out`` marks the others."""
    docs = read_documents(spark, folder)
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = languages.learn_languages(docs.filter(~held_out))
    return languages.identify_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
