"""A corpus made ready for training: documents in, packed token sequences out.

Five stages in turn keep documents in a known language, keep those that pass the quality
rules, keep one of each group of near copies, take personal data out of the texts and pack the
rest into sequences. Each stage reads what the one before it has written.

    from corpus_pipeline import run
    sequences = run(spark, "/data/corpus")     # holds documents.parquet and labels.parquet

The tokenizer of the last stage comes from the folder in ``TOKENIZER_DIR``. Rows are kept or
dropped one by one: nulls, repeated rows and further columns pass through unchanged, and an
empty table gives no sequences. A stage takes documents that were read from Parquet files.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plumeline.llm import language_id, near_duplicates, packing, personal_data, quality_rules
from plumeline.llm.queries import held_out
from plumeline.session import passing_stages, remove_written, scratch_path, stage


def _wrapped(docs: DataFrame, *columns: str) -> DataFrame:
    """Each row in one column, so that no name of its own can clash, beside the columns read."""
    return docs.select(F.struct("*").alias("_document"), *columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language can be told; those without a letter go."""
    samples = language_id.learn_languages(docs.where(~held_out()).select("text", "lang"))
    found = language_id.identify_language(_wrapped(docs, "text"), samples)
    return found.where(F.col("lang_pred") != language_id.UNDETERMINED).select("_document.*")


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the base rules and the certified cutoffs of their language."""
    measured = stage(quality_rules.measure(_wrapped(docs, "doc_id", "lang", "text")).drop("text"), "measured-documents")
    cutoffs = quality_rules.certify_cutoffs(measured, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return quality_rules.judge(measured, cutoffs).where("kept").select("_document.*")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of every group of near copies."""
    # A row's place in its file names it, so no numbered copy of the documents is needed.
    place = F.struct("_metadata.file_path", "_metadata.row_index").alias("_row")
    rows = _wrapped(docs, "text", place)
    classes = near_duplicates.near_duplicates(rows.select("_row", "text"), key="_row")
    others = classes.where(F.col("class_id") != F.col("_row")).select("_row")
    return rows.join(others, "_row", "left_anti").select("_document.*")


def remove_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents with a tag in place of each address and number; ``n_chars`` follows."""
    clean = personal_data.redact_personal_data(docs, personal_data.learn_tagger(docs))
    if "n_chars" not in docs.columns:
        return clean
    return clean.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every token of every document in its place in a sequence of 4096 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    # The workers stay for the next run's stages, so they keep little.
    return packing.pack_documents(docs, tokenizer, end_id=2, window=4096, memo_bytes=24_000_000)


STAGES = [
    ("language", keep_known_languages),
    ("quality", keep_good_texts),
    ("near_duplicates", keep_one_of_each_group),
    ("personal_data", remove_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; returns the packed pieces.

    Only the last stage's table is left: what a stage has written goes once the next is done.
    """
    docs, before = spark.read.parquet(f"{sf_dir}/documents.parquet"), None
    for name, apply in STAGES:
        path = scratch_path(spark, name)
        with passing_stages(spark):
            apply(spark, docs, sf_dir).write.parquet(path)
        if before:
            remove_written(spark, before)
        docs, before = spark.read.parquet(path), path
    return docs
