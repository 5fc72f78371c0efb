"""Ready-to-run jobs over a folder of text tables.

Each job takes the session and the folder that holds ``documents.parquet``,
``pages.parquet``, ``embeddings.parquet``, ``benchmark.parquet`` and
``labels.parquet``, and applies one operator to the whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsnap.llm import (
    embeddings,
    fingerprints,
    html_text,
    importance,
    language,
    line_dedup,
    packing,
    quality,
    search,
    secrets,
    simhash,
    toxicity,
)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _in_fold(folds: int, fold: int) -> Column:
    """Whether a document belongs to one of several folds, by the checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold


def read_vocabulary(path: str | None = None) -> str:
    """A tokenizer's vocabulary file; by default ``byte_bpe_50k.json`` in the folder ``TOKENIZER_DIR`` names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Main language of every document; a quarter of the labelled documents is held out from training."""
    docs = _table(spark, folder, "documents")
    model = language.train(docs, ~_in_fold(4, 2))
    found = language.identify(docs, model)
    return found.select("doc_id", _in_fold(4, 2).alias("held_out"), "lang_pred", "score", "mixture")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of every document and of an edited version, and their likeness."""
    return fingerprints.compare_with_edits(_table(spark, folder, "documents"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    return html_text.extract_pages(_table(spark, folder, "pages"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages that occur earlier in the table."""
    return line_dedup.remove_repeated_lines(_table(spark, folder, "documents"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicate_groups(_table(spark, folder, "documents"), shingle_words=4, distance=4)


def packed_documents(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Where every piece of every document lies in sequences of 1024 tokens."""
    docs = _table(spark, folder, "documents")
    pieces = packing.tokenize_pieces(docs, read_vocabulary(vocabulary))
    pieces = pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens")
    return packing.place_pieces(pieces, packing.packing_tasks(docs))


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links and near-duplicate group of every embedding."""
    return embeddings.near_duplicates(_table(spark, folder, "embeddings"), cosine=0.93)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a third of the labelled documents is held out from training."""
    docs = _table(spark, folder, "documents")
    model = toxicity.train(docs, _table(spark, folder, "labels"), ~_in_fold(3, 1))
    scored = toxicity.score_documents(docs, model)
    return scored.select("doc_id", _in_fold(3, 1).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials and random-looking strings in every document."""
    return secrets.scan_documents(_table(spark, folder, "documents"))


def benchmark_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Importance weight of every document for the benchmark's texts, and the 5 % that are drawn by it."""
    return importance.resample(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"), percent=5)


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return search.search(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"), k=10)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document; a fifth of the labelled documents is held out from training."""
    docs = _table(spark, folder, "documents")
    model = quality.train(docs, _table(spark, folder, "labels"), ~_in_fold(5, 0))
    scored = quality.score_documents(docs, model)
    return scored.select("doc_id", _in_fold(5, 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
