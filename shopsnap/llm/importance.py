"""Resample documents towards a target text, by importance weights.

Runs of one to three words are hashed to buckets and counted over all documents
and over the target.  A document's weight sums, over its features, how much
more frequent their buckets are in the target.  With Gumbel noise added, the
highest scores are a draw without replacement in proportion to the weights.

The cutoff of the draw is found without sorting all scores: a quantile sketch
proposes a bracket around it, exact counts outside prove that the cutoff lies
within or move the bracket, and only rows in the bracket are sorted.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from math import floor, log
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopsnap.llm.ranking import with_rank
from shopsnap.session import materialize

BUCKETS = 10_000
#: Documents of fewer words are never drawn.
MIN_WORDS = 20
#: Error of the sketch's quantiles, as a share of all rows; sets the width of the first bracket.
SKETCH_ERROR = 0.001

# In UTF-8: digits, letters and every byte of a character beyond ASCII.
_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")


def feature_buckets(text: str | None) -> tuple[np.ndarray, int]:
    """Bucket of every run of one to three consecutive words, repeats included, and the number of words.

    Only A-Z are lower-cased.  The checksum of a longer run continues that of
    the shorter one, so no run is put together.
    """
    words = _WORD.findall((text or "").encode("utf-8", "surrogatepass").lower())
    spaced = [b" " + w for w in words]
    ones = list(map(crc32, words))
    twos = list(map(crc32, spaced[1:], ones))
    threes = list(map(crc32, spaced[2:], twos))
    return np.array(ones + twos + threes, np.int64) % BUCKETS, len(words)


def bucket_counts(docs: DataFrame) -> np.ndarray:
    """Features per bucket over all texts, counted in every task and then added up."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for text in batch.column("text"):
                counts += np.bincount(feature_buckets(text.as_py())[0], minlength=BUCKETS)
        filled = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(filled), pa.array(counts[filled])], ["bucket", "n"])

    found = docs.select(F.col("text").cast("string").alias("text")).mapInArrow(run, "bucket long, n long")
    counts = np.zeros(BUCKETS, np.int64)
    for row in found.groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row["bucket"]] = row["n"]
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Per bucket, a thousand times the logarithm of how much more frequent it is in the target, smoothed by one."""
    all_corpus, all_target = int(corpus.sum()), int(target.sum())
    return np.array(
        [
            floor(1000 * log(((t + 1.0) * (all_corpus + BUCKETS)) / ((s + 1.0) * (all_target + BUCKETS))))
            for s, t in zip(corpus.tolist(), target.tolist())
        ],
        np.int64,
    )


def weigh(docs: DataFrame, gains: np.ndarray) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features`` and ``weight`` of every document, from its whole text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, features, weights = [], [], []
            for text in batch.column("text"):
                buckets, n = feature_buckets(text.as_py())
                words.append(n)
                features.append(len(buckets))
                weights.append(int(gains[buckets].sum()))
            arrays = [batch.column("doc_id"), *(pa.array(c, pa.int64()) for c in (words, features, weights))]
            yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "n_words", "n_features", "weight"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(run, "doc_id long, n_words long, n_features long, weight long")


def _noisy_score(seed: int):
    """The weight with Gumbel noise that depends on the seed and the document's id alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.col("weight") + F.floor(-1000 * F.log(-F.log(uniform))).cast("long")


def cutoff_row(scored: DataFrame, n_rows: int, take: int) -> tuple[int, int | None]:
    """Score and ``doc_id`` of the last of the ``take`` highest scores, ties to smaller ids.

    ``scored`` is read a few times and should be stored.
    """
    share, reach = 1 - take / n_rows, SKETCH_ERROR
    while True:
        ends = [max(0.0, share - 2 * reach), min(1.0, share + 2 * reach)]
        low, high = scored.agg(F.percentile_approx("score", ends, round(1 / SKETCH_ERROR))).first()[0]
        above = F.count_if(F.col("score") > high)
        counts = scored.agg(above.alias("above"), F.count_if(F.col("score") >= low).alias("upto")).first()
        if counts["above"] < take <= counts["upto"]:
            break
        reach *= 4
    # The bracket holds the ties of its ends too; only its rows are sorted.
    inside = scored.where(F.col("score").between(low, high)).select("score", "doc_id")
    ranked = with_rank(inside, F.col("score").desc(), F.col("doc_id").asc_nulls_last())
    row = ranked.where(F.col("rank") == take - counts["above"]).first()
    return row["score"], row["doc_id"]


def resample(docs: DataFrame, target: DataFrame, percent: int = 5, seed: int = 42) -> DataFrame:
    """Draw ``percent`` % of the documents so that they resemble the texts of ``target``.

    Returns every row of ``docs`` with ``doc_id``, ``n_features``, ``weight``,
    ``score`` and ``rank``, its place among the drawn ones, highest score
    first, or null.  Texts of fewer than :data:`MIN_WORDS` words are never
    drawn; null and empty ones have no features and weight 0.  Rows without a
    ``doc_id`` share one noise value and lose every tie; rows that share an id
    and a score are alike, so it does not matter which is drawn.  An empty table
    gives no rows, and an empty target weighs by rarity alone.
    """
    gains = bucket_gains(bucket_counts(docs), bucket_counts(target))
    scored = materialize(weigh(docs, gains).withColumn("score", _noisy_score(seed)))
    columns = ["doc_id", "n_features", "weight", "score"]
    long_enough = scored.where(F.col("n_words") >= MIN_WORDS)
    n_rows = long_enough.count()
    take = percent * n_rows // 100
    if not take:
        return scored.select(*columns, F.lit(None).cast("long").alias("rank"))
    score, doc_id = cutoff_row(long_enough, n_rows, take)
    tie = F.lit(True) if doc_id is None else F.col("doc_id") <= doc_id
    drawn = (F.col("n_words") >= MIN_WORDS) & ((F.col("score") > score) | ((F.col("score") == score) & F.coalesce(tie, F.lit(False))))
    ranked = with_rank(scored.where(drawn), F.col("score").desc(), F.col("doc_id").asc_nulls_last())
    # Only rows that repeat the cutoff's score and id can be too many.
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= take, F.col("rank")))
    others = scored.where(~drawn).withColumn("rank", F.lit(None).cast("long"))
    return ranked.select(*columns, "rank").unionByName(others.select(*columns, "rank"))
