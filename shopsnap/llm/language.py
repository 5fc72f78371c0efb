"""Language mixtures of documents by expectation-maximisation.

Each language has a distribution over letter trigrams, learned from labelled
texts.  A document is a mixture of languages: expectation-maximisation finds
the proportions under which its trigrams are likeliest.  A language belongs to
the mixture only if it raises the likelihood by more than its penalty.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Labelled documents per language that training reads at most (on average).
SAMPLE_ROWS = 2000
#: Trigrams are told apart by this many bits of their hash.
GRAM_BITS = 15
#: Bytes of a text counted at once.
_BLOCK = 1 << 20
_ROUNDS = 60
_SETTLED = 1e-4

#: Lower-cases ASCII letters and turns every other ASCII byte into a space.
_FOLD = np.array([b | 32 if 65 <= b <= 90 or 97 <= b <= 122 else b if b >= 128 else 32 for b in range(256)], np.uint32)


def gram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Hashed byte trigrams that hold a letter, and how often they occur in a whole text."""
    data = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
    counts = np.zeros(1 << GRAM_BITS, np.int64) if len(data) > _BLOCK else None
    for at in range(0, max(1, len(data)), _BLOCK):
        b = _FOLD[data[at : at + _BLOCK + 2]]
        b = np.concatenate(([np.uint32(32)], b, [np.uint32(32)])) if len(data) <= _BLOCK else b
        if len(b) < 3:
            continue
        grams = (b[:-2] << np.uint32(16)) | (b[1:-1] << np.uint32(8)) | b[2:]
        grams = grams[(b[1:-1] != 32)]
        grams = (grams * np.uint32(2654435761)) >> np.uint32(32 - GRAM_BITS)
        found = np.bincount(grams, minlength=0 if counts is None else len(counts))
        if counts is None:
            counts = found
        else:
            counts += found
    kinds = np.flatnonzero(counts)
    return kinds, counts[kinds]


@dataclass(frozen=True)
class LanguageModel:
    """``likelihood[g, l]`` is the probability of trigram ``g`` in language ``l``."""

    languages: tuple[str, ...]
    likelihood: np.ndarray

    def mixture(self, text: str) -> dict[str, float]:
        """Proportions of the languages in a whole text, largest first.

        Starting from all languages, the one with the smallest share is left
        out as long as the likelihood lost is below the penalty for a language.
        """
        kinds, counts = gram_counts(text)
        if not len(kinds) or not self.languages:
            return {}
        table, total = self.likelihood[kinds], counts.sum()
        penalty = 2.0 * log(total + 1.0)
        alone = counts @ np.log(table)
        chosen = np.arange(len(self.languages))
        shares, fit = _proportions(table, counts)
        if fit - alone.max() <= penalty:  # no larger set can repay its penalty
            return {self.languages[int(alone.argmax())]: 1.0}
        while len(chosen) > 1:
            fewer = np.delete(np.arange(len(chosen)), shares.argmin())
            if len(fewer) == 1:
                next_shares, next_fit = np.ones(1), alone[chosen[fewer[0]]]
            else:
                next_shares, next_fit = _proportions(table[:, chosen[fewer]], counts)
            if fit - next_fit > penalty:
                break
            chosen, shares, fit = chosen[fewer], next_shares, next_fit
        order = np.argsort(-shares, kind="stable")
        return {self.languages[int(chosen[i])]: float(shares[i]) for i in order}


def _proportions(table: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, float]:
    """Mixture shares that maximise the likelihood of the counts, and its logarithm."""
    total = counts.sum()
    shares = np.full(table.shape[1], 1.0 / table.shape[1])
    for _ in range(_ROUNDS):
        updated = shares * ((counts / (table @ shares)) @ table) / total
        moved = np.abs(updated - shares).max()
        shares = updated
        if moved < _SETTLED:
            break
    return shares, float(counts @ np.log(table @ shares))


def train(docs: DataFrame, usable: Column | None = None) -> LanguageModel:
    """Learn every language that ``docs.lang`` names from about :data:`SAMPLE_ROWS` whole texts each.

    ``usable`` is a condition on ``doc_id``.  Texts are drawn by a hash of
    their id; their trigrams are counted in tasks, and only one count per
    language and trigram reaches the driver.
    """
    known = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    known = known.where(usable) if usable is not None else known
    sizes = known.groupBy("lang").count().withColumnRenamed("count", "size")
    rate = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) * F.col("size") < F.lit(SAMPLE_ROWS * 1_000_003)
    drawn = known.select("doc_id", "lang", "text").join(F.broadcast(sizes), "lang").where(rate).select("lang", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text")):
                kinds, counts = gram_counts(text.as_py())
                sums.setdefault(lang, np.zeros(1 << GRAM_BITS, np.int64))[kinds] += counts
        for lang, counts in sums.items():
            kinds = np.flatnonzero(counts)
            columns = [pa.array([lang] * len(kinds), pa.string()), pa.array(kinds, pa.int32()), pa.array(counts[kinds], pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "gram", "n"])

    totals = drawn.mapInArrow(run, "lang string, gram int, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    found = totals.toPandas()
    languages = tuple(sorted(found["lang"].unique()))
    counts = np.full((1 << GRAM_BITS, len(languages)), 0.05)
    for i, lang in enumerate(languages):
        own = found[found["lang"] == lang]
        counts[own["gram"].to_numpy(), i] += own["n"].to_numpy()
    return LanguageModel(languages, counts / counts.sum(axis=0, keepdims=True))


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The language mixture of every document's whole text.

    Returns ``doc_id``, ``lang_pred`` (the language with the largest share;
    ``und`` for a null text or one without a letter), ``score`` (that share; 0
    for ``und``) and ``mixture`` (language to share).  ``lang`` and other
    columns are never read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    mixture_type = pa.map_(pa.string(), pa.float64())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages = shared.value
        for batch in batches:
            found = [languages.mixture(t.as_py()) if w.as_py() else {} for t, w in zip(batch.column("text"), batch.column("worded"))]
            best = [next(iter(m.items()), ("und", 0.0)) for m in found]
            columns = [
                batch.column("doc_id"),
                pa.array([name for name, _ in best], pa.string()),
                pa.array([min(1.0, share) for _, share in best], pa.float64()),
                pa.array([list(m.items()) for m in found], mixture_type),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "lang_pred", "score", "mixture"])

    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.col("text").cast("string").alias("text"),
        F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("worded"),
    )
    return rows.mapInArrow(run, "doc_id long, lang_pred string, score double, mixture map<string,double>")
