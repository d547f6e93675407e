"""The corpus operators applied to a folder of tables.

Every function takes a Spark session and the folder. Tokenizer files come from the folder in
the environment variable ``TOKENIZER_DIR`` unless another one is given.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plumeline.llm import (alignment, byte_bpe, language_id, near_duplicates, neighbours, packing, quality_model,
                           quality_rules, top_k)
from plumeline.llm import personal_data as pii
from plumeline.llm import token_counts as counts
from plumeline.session import stage

FOLDS = 5


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _tokenizer(name: str, folder: str | None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def token_counts(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a window of 4096 tokens."""
    return counts.token_counts(_table(spark, folder, "documents"), _tokenizer("piece_bpe_32k.model", tokenizers))


def packed_sequences(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """All documents packed into sequences of 4096 tokens: the place of every piece."""
    return packing.pack_documents(_table(spark, folder, "documents"), _tokenizer("word_bpe_49k.json", tokenizers),
                                  end_id=2, window=4096, with_tokens=False)


def held_out(doc_id: str = "doc_id") -> F.Column:
    """Whether a document belongs to the fold that models never learn from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % FOLDS == 0, F.lit(True))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from the labelled ones outside the held-out fold."""
    documents = _table(spark, folder, "documents")
    samples = language_id.learn_languages(documents.where(~held_out()).select("text", "lang"))
    texts = documents.select("doc_id", held_out().alias("held_out"), "text")
    return language_id.identify_language(texts, samples).drop("text")


def byte_bpe_round_trip(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Every document encoded and decoded again, as digests of its ids and of the decoded bytes."""
    ranks = _tokenizer("byte_bpe_multi_50k.tiktoken", tokenizers)
    texts = byte_bpe.round_trip(_table(spark, folder, "documents"), ranks)
    listed = F.array_join(F.col("ids").cast("array<string>"), ",")
    return texts.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(listed, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of every document, and whether certified quality rules keep it."""
    documents = _table(spark, folder, "documents").select("doc_id", "lang", "text")
    measured = stage(quality_rules.measure(documents).drop("text"), "text-statistics")
    cutoffs = quality_rules.certify_cutoffs(measured, _table(spark, folder, "labels"))
    return quality_rules.judge(measured, cutoffs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def site_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Posterior quality of every document: its text, its source and the source's language section."""
    documents = _table(spark, folder, "documents").select(
        "doc_id", "text", F.col("source").alias("host"), F.col("lang").alias("section"))
    return quality_model.classify_quality(documents, _table(spark, folder, "labels"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best inner products for every vector whose id is divisible by 20."""
    return top_k.top_k(_table(spark, folder, "embeddings"), F.coalesce(F.col("vec_id") % 20 == 0, F.lit(False)), k=20)


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors by cosine for every vector whose id is divisible by 50."""
    return neighbours.nearest_neighbours(_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)


def aligned_tokens(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Every document's tokens under two tokenizers, aligned: groups, links and how common the links are."""
    files = _tokenizer("byte_bpe_50k.json", tokenizers), _tokenizer("piece_bpe_32k.model", tokenizers)
    aligned = alignment.align_tokens(_table(spark, folder, "documents"), *files)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256")
    staged = stage(aligned.select("doc_id", "n_a", "n_b", "n_groups", digest, "links"), "aligned-tokens")
    return alignment.rate_links(staged, *files).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near copies of every document and its number of near copies."""
    return near_duplicates.near_duplicates(_table(spark, folder, "documents"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts and a digest of the pattern spans, and all spans."""
    documents = _table(spark, folder, "documents")
    found = pii.find_personal_data(documents, pii.learn_tagger(documents))
    listed = lambda spans: F.array_join(F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    base = F.filter("spans", lambda s: s["by"] == "pattern")
    count = lambda kind: F.size(F.filter(base, lambda s: s["kind"] == kind)).cast("long")
    return found.select("doc_id", *(count(kind).alias(f"n_{kind}") for kind in pii.KINDS),
                        F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
