"""Text quality by the votes of the nearest labelled texts.

A text is described by its runs of three bytes, hashed to buckets: they show
its words as well as its punctuation and case.  Words that repeat the one before
are counted too.  A truncated
singular value decomposition of labelled texts turns the counts into short
latent-semantic vectors.  The labelled vectors are sent to every task, which
compares them with all its documents in exact blocked cosine products; the
nearest ones vote with their label, weighted by similarity.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Labelled texts per class that training reads at most (on average); their vectors are what is broadcast.
SAMPLE_ROWS = 2000
#: Buckets of the counted runs, a power of two.
RUN_BUCKETS = 2048
#: One more holds the bytes of words that repeat the word before.
BUCKETS = RUN_BUCKETS + 1
#: Length of the latent-semantic vectors.
DIMENSIONS = 48
#: Labelled texts that vote on a document.
NEIGHBOURS = 25
#: Documents whose products with all labelled vectors are computed at once.
BLOCK_ROWS = 512

_MIX = np.uint32(2654435761)
_SHIFT = np.uint32(33 - RUN_BUCKETS.bit_length())
_CHUNK = 1 << 20


def run_counts(text: str | None) -> np.ndarray:
    """How often the runs of three bytes of a whole text fall into each bucket, and the bytes of repeated words."""
    encoded = (text or "").encode("utf-8", "surrogatepass")
    data = np.frombuffer(encoded, np.uint8)
    counts = np.zeros(BUCKETS, np.int64)
    for at in range(0, max(0, len(data) - 2), _CHUNK):
        part = data[at : at + _CHUNK + 2].astype(np.uint32)
        runs = part[:-2] | part[1:-1] << np.uint32(8) | part[2:] << np.uint32(16)
        counts += np.bincount((runs * _MIX) >> _SHIFT, minlength=BUCKETS)
    words = encoded.split()
    counts[-1] = sum(len(word) for word, before in zip(words[1:], words) if word == before)
    return counts


def _shares(counts: np.ndarray) -> np.ndarray:
    """Square roots of the buckets' shares: unit vectors that do not depend on a text's length."""
    return np.sqrt(counts / np.maximum(counts.sum(axis=-1, keepdims=True), 1)).astype(np.float32)


@dataclass(frozen=True)
class QualityModel:
    """Projection to the latent space, and the labelled vectors in it with their votes."""

    mean: np.ndarray
    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    votes: np.ndarray
    prior: float

    def project(self, shares: np.ndarray) -> np.ndarray:
        """Unit latent-semantic vectors."""
        latent = (shares - self.mean) @ self.projection
        return latent / np.maximum(np.linalg.norm(latent, axis=1, keepdims=True), 1e-12)

    def score(self, shares: np.ndarray) -> np.ndarray:
        """Weighted share of the neighbours' votes for label 1."""
        if not len(self.vectors):
            return np.full(len(shares), self.prior)
        likeness = self.project(shares) @ self.vectors.T
        k = min(NEIGHBOURS, likeness.shape[1])
        nearest = np.argpartition(-likeness, k - 1, axis=1)[:, :k]
        weights = np.maximum(np.take_along_axis(likeness, nearest, 1), 1e-6) ** 2 * self.votes[nearest]
        return np.clip((weights * self.labels[nearest]).sum(1) / weights.sum(1), 0, 1).astype(float)


def fit(counts: np.ndarray, labels: np.ndarray, sizes: tuple[int, int]) -> QualityModel:
    """Train on bucket counts (a row per text) and labels.

    ``sizes`` says how many labelled texts of each class there are in all; a
    vote counts for as many of them as it was drawn from.  Without texts of
    both classes every score is the share of label 1.
    """
    prior = (sizes[1] + 0.5) / (sum(sizes) + 1)
    drawn = np.bincount(labels, minlength=2)
    if not drawn.all():
        none = np.zeros((0, DIMENSIONS), np.float32)
        return QualityModel(np.zeros(BUCKETS, np.float32), np.zeros((BUCKETS, DIMENSIONS), np.float32), none, none, none, prior)
    shares = _shares(counts)
    mean = shares.mean(axis=0)
    centred = shares - mean
    # The right singular vectors of the texts are the eigenvectors of this bounded matrix.
    _, vectors = np.linalg.eigh((centred.T @ centred).astype(float))
    projection = np.ascontiguousarray(vectors[:, ::-1][:, :DIMENSIONS]).astype(np.float32)
    votes = (np.array(sizes) / drawn)[labels].astype(np.float32)
    model = QualityModel(mean, projection, np.zeros((0, DIMENSIONS), np.float32), labels.astype(np.float32), votes, prior)
    return QualityModel(mean, projection, model.project(shares), model.labels, votes, prior)


def train(docs: DataFrame, labels: DataFrame, usable: Column | None = None) -> QualityModel:
    """Fit on a bounded sample of the labelled documents.

    ``labels`` holds ``doc_id`` and ``quality`` (0 or 1; null is ignored), and
    ``usable`` is a condition on ``doc_id``.  About :data:`SAMPLE_ROWS` texts
    per class are drawn by a hash of their id.  Their counts are made in
    tasks, so a row of fixed length comes back however long a text is.
    """
    known = labels.where(F.col("quality").isin(0, 1))
    known = known.where(usable) if usable is not None else known
    known = known.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("quality").cast("int").alias("quality"))
    found = {r["quality"]: r["count"] for r in known.groupBy("quality").count().collect()}
    sizes = (found.get(0, 0), found.get(1, 0))
    share = F.when(F.col("quality") == 1, SAMPLE_ROWS / max(1, sizes[1])).otherwise(SAMPLE_ROWS / max(1, sizes[0]))
    drawn = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) < share * 1_000_003)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = [run_counts(t.as_py()).astype(np.int32).tobytes() for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("quality"), pa.array(counts, pa.binary())], ["doc_id", "quality", "counts"]
            )

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    sample = texts.join(F.broadcast(drawn), "doc_id").select("doc_id", "text", "quality")
    rows = sample.mapInArrow(run, "doc_id long, quality int, counts binary").collect()
    rows.sort(key=lambda r: (r["doc_id"], r["quality"], r["counts"]))
    counts = np.array([np.frombuffer(r["counts"], np.int32) for r in rows]).reshape(-1, BUCKETS)
    return fit(counts, np.array([r["quality"] for r in rows], np.int64), sizes)


def score_documents(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher: better) of every document, from its whole text.

    Null and empty texts have no runs and are compared as such.  Other columns
    are ignored, and an empty table gives no rows.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK_ROWS):
                block = batch.slice(at, BLOCK_ROWS)
                shares = _shares(np.array([run_counts(t.as_py()) for t in block.column("text")]))
                yield pa.RecordBatch.from_arrays([block.column("doc_id"), pa.array(model.score(shares), pa.float64())], ["doc_id", "score"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(run, "doc_id long, score double")
