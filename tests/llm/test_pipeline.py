"""The whole corpus pipeline over rows with odd ids, texts and columns."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from salesmart.llm import jaccard_join, mixing, quality, secret_scan

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, _values string, _id int, keys string"


def prose(i, words=120):
    return " ".join(f"w{i}x{j * j % 211}" for j in range(words)) + "."


@pytest.fixture()
def odd_documents(spark):
    texts = [(None, prose(1)), (5, prose(2)), (5, prose(3)), (6, prose(4)), (6, prose(4)), (7, prose(4) + " end"), (8, None), (9, ""),
             (10, "too short"), *((i, prose(i)) for i in range(11, 40))]
    return spark.createDataFrame([(i, t, "en", f"s{n % 3}", len(t or ""), "v", 1, "k") for n, (i, t) in enumerate(texts)], SCHEMA)


def test_rows_with_odd_ids_stay(spark, odd_documents):
    labels = spark.createDataFrame([(i, 1) for i in range(11, 40)], "doc_id long, quality int")
    good = quality.keep_good_documents(odd_documents, labels)
    judged = quality.judge_quality(odd_documents, labels)
    assert good.columns == odd_documents.columns
    assert good.count() == judged.filter("kept").count() == odd_documents.count() - 3
    kept = jaccard_join.one_per_group(good, jaccard_join.link_documents(good, 5, 0.8))
    assert sorted(str(r.doc_id) for r in kept.filter("doc_id is null or doc_id < 11").collect()) == ["5", "5", "6", "None"]
    masked = secret_scan.mask_live_secrets(kept, secret_scan.find_secrets(kept))
    assert masked.columns == kept.columns and masked.count() == kept.count()
    taken = mixing.take_documents(masked, mixing.mix_sources(masked))
    assert taken.columns == kept.columns and taken.select("doc_id").distinct().count() > 10


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the tokenizer files")
def test_pipeline_runs_over_odd_rows(spark, odd_documents, scratch_dir):
    corpus_pipeline = pytest.importorskip("corpus_pipeline")
    odd_documents.write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(11, 40)], "doc_id long, quality int, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")
    packed = corpus_pipeline.run(spark, scratch_dir)
    assert packed.select("doc_id").distinct().count() > 10 and packed.filter(F.col("length") <= 0).count() == 0
