"""The corpus pipeline from documents to packed sequences."""
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from corpus_pipeline import STAGES
from plumeline.session import scratch_path


def _through(spark, docs, folder, upto):
    """The documents that are left after the stage ``upto``."""
    for name, apply in STAGES:
        path = scratch_path(spark, f"test-{name}")
        docs.write.parquet(path)
        docs = apply(spark, spark.read.parquet(path), folder)
        if name == upto:
            return docs


def test_stages_keep_clean_documents_and_drop_copies(spark, data_root):
    folder = f"{data_root}/sf0.01"
    stored = spark.read.parquet(f"{folder}/documents.parquet").where("text is not null")
    clean = [r.text for r in stored.where("length(text) between 600 and 2500 and lang = 'en'").orderBy("doc_id").limit(40).collect()]
    # Made up for the test: exact copies, a copy with one changed word, texts without letters.
    rows = [(i, text, "en") for i, text in enumerate(clean)]
    rows += [(100, clean[0], "en"), (100, clean[0], "en"), (None, clean[0], None), (101, clean[1] + " more", "en"),
             (102, None, "en"), (103, "", None), (104, "12 34 !!", "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").withColumns(
        {"source": F.lit("web"), "n_chars": F.length("text"), "score": F.lit("x"), "class_id": F.lit(7), "_row": F.lit("r")})
    kept = _through(spark, docs, folder, "near_duplicates")
    assert kept.columns == docs.columns
    texts = [r.text for r in kept.collect()]
    assert len(texts) == len(set(texts)) >= 0.9 * len(set(clean))
    assert set(texts) <= {*clean, clean[1] + " more"}
    assert not {clean[1], clean[1] + " more"} <= set(texts)


def test_run_packs_what_is_left(spark, data_root):
    pieces = corpus_pipeline.run(spark, f"{data_root}/sf0.001")
    sums = pieces.agg(F.countDistinct("doc_id").alias("documents"), F.max(F.col("offset") + F.col("length")).alias("longest")).first()
    assert 0 < sums.documents <= spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").count()
    assert sums.longest <= 4096


def test_no_documents(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").limit(0)
    assert _through(spark, docs, f"{data_root}/sf0.001", "packing").count() == 0
