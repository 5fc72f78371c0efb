"""Document fingerprints by consistent weighted sampling.

A text is a bag of weighted terms: its words and pairs of neighbouring words,
weighted by how often they occur.  Every sample draws, per term, two
gamma-distributed values and a uniform one and keeps the term with the smallest
derived value.  Terms are told apart by 64-bit hashes, and different bits of the
hash pick each of the three draws from seeded tables, so that texts of any length
have terms of their own.  Two texts agree on a sample with a
probability equal to the generalised Jaccard similarity of their bags, so the
share of equal samples estimates it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.functions import pandas_udf

#: Samples per fingerprint; the standard error of a likeness is at most 1 / (2 * sqrt(SAMPLES)).
SAMPLES = 64
#: Bits of a term's hash that pick one of its draws; each draw has bits of its own.
_DRAW_BITS = 16
#: Terms sampled at once.
_CHUNK = 1024
_PRIME = 0x9E3779B97F4A7C15
_INVERSE = pow(_PRIME, -1, 1 << 64)
_MASK = (1 << 64) - 1
_BLOCK = 1 << 16


@lru_cache(maxsize=1)
def _draws() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Tables with a column per sample: rate, share of the rate below weight one, and log of the second gamma value."""
    rng = np.random.default_rng(20_10)
    shape = (1 << _DRAW_BITS, SAMPLES)
    rate = rng.gamma(2.0, 1.0, shape).astype(np.float32)
    below = np.float32(1) - rng.random(shape, np.float32)
    cost = np.log(rng.gamma(2.0, 1.0, shape)).astype(np.float32)
    return rate, below, cost


def _draws_of(terms: np.ndarray) -> list[np.ndarray]:
    """The three draws of every term and sample."""
    mask = np.uint64((1 << _DRAW_BITS) - 1)
    return [t.take((terms >> np.uint64(i * _DRAW_BITS) & mask).astype(np.int64), axis=0) for i, t in enumerate(_draws())]


@lru_cache(maxsize=1)
def _powers() -> tuple[np.ndarray, np.ndarray]:
    up, down = np.empty(_BLOCK + 1, np.uint64), np.empty(_BLOCK + 1, np.uint64)
    a = b = 1
    for i in range(_BLOCK + 1):
        up[i], down[i] = a, b
        a, b = a * _PRIME & _MASK, b * _INVERSE & _MASK
    return up, down


def word_hashes(text: str) -> np.ndarray:
    """A 64-bit hash of every word (run of non-space bytes) of a text, in order.

    Hashes are differences of a running polynomial, so the text is read once
    without being cut into strings.  A word of over 65,536 bytes is hashed as
    several.
    """
    data = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
    up, down = _powers()
    out = []
    at = 0
    while at < len(data):
        block = data[at : at + _BLOCK]
        solid = np.concatenate(([False], (block > 32), [False]))
        edges = np.flatnonzero(solid[1:] != solid[:-1])
        starts, ends = edges[::2], edges[1::2]
        step = len(block)
        if at + step < len(data) and len(ends) and ends[-1] == step and starts[-1] > 0:
            step = int(starts[-1])  # the last word may go on: the next block begins with it
            starts, ends = starts[:-1], ends[:-1]
        running = np.zeros(len(block) + 1, np.uint64)
        np.cumsum((block.astype(np.uint64) + np.uint64(1)) * up[: len(block)], out=running[1:])
        out.append((running[ends] - running[starts]) * down[starts])
        at += step
    hashes = np.concatenate(out) if out else np.empty(0, np.uint64)
    hashes ^= hashes >> np.uint64(29)
    hashes *= np.uint64(0xBF58476D1CE4E5B9)
    return hashes ^ (hashes >> np.uint64(32))


def fingerprint(text: str | None) -> np.ndarray:
    """The samples of a whole text, as 16-bit numbers.

    Texts without words share a fingerprint of zeros.
    """
    words = word_hashes(text or "")
    if not len(words):
        return np.zeros(SAMPLES, np.uint16)
    pairs = (words[:-1] * np.uint64(3) + words[1:]) * np.uint64(_PRIME)
    pairs ^= pairs >> np.uint64(32)
    terms = np.concatenate((words, pairs))
    terms.sort()
    starts = np.flatnonzero(np.concatenate(([True], terms[1:] != terms[:-1])))
    weights = np.diff(starts, append=len(terms))
    terms = terms[starts]
    best = np.full(SAMPLES, np.inf, np.float32)
    chosen = np.zeros(SAMPLES, np.uint64)
    steps = np.zeros(SAMPLES, np.int64)
    columns = np.arange(SAMPLES)

    def keep(part: np.ndarray, values: np.ndarray, step: np.ndarray | None) -> None:
        at = values.argmin(axis=0)
        value = values[at, columns]
        better = value < best
        best[better] = value[better]
        chosen[better] = part[at][better]
        steps[better] = 0 if step is None else step[at, columns][better]

    single = terms[weights == 1]
    for i in range(0, len(single), _CHUNK):
        part = single[i : i + _CHUNK]
        rate, below, cost = _draws_of(part)
        rate *= below
        cost -= rate
        keep(part, cost, None)
    repeated, logs = terms[weights > 1], np.log(weights[weights > 1]).astype(np.float32)
    for i in range(0, len(repeated), _CHUNK):
        part = repeated[i : i + _CHUNK]
        rate, below, cost = _draws_of(part)
        step = np.floor(logs[i : i + _CHUNK, None] / rate + (1 - below))
        keep(part, cost - rate * (step + below), step)
    mixed = (chosen + np.uint64(1)) * np.uint64(_PRIME) + steps.astype(np.uint64) * np.uint64(
        0xD6E8FEB86659FD93
    )
    return (mixed >> np.uint64(48)).astype(np.uint16)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated generalised Jaccard similarity of two fingerprinted texts."""
    return float(np.count_nonzero(a == b)) / SAMPLES


def as_hex(samples: np.ndarray) -> str:
    return samples.astype(">u2").tobytes().hex()


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """``doc_id`` and hexadecimal ``fingerprint`` of every document; a null text counts as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([as_hex(fingerprint(t.as_py())) for t in batch.column("text")], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), found], ["doc_id", "fingerprint"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(run, "doc_id long, fingerprint string")


#: Stretches of consecutive ids per shuffle partition; more make partitions more even.
_STRETCHES_PER_PARTITION = 8


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint every document, an edited version of it, and compare.

    The edited text has the last half of a text's code points (rounded down)
    replaced by as many from the start of the next document in order of
    ``doc_id`` (after the last comes the first).  Returns ``doc_id``,
    ``n_chars``, ``edited_sha256``, ``fingerprint``, ``edited_fingerprint``,
    and the likeness of the document to its edited version (``near_edited``)
    and to the next document (``near_next``).  Null texts count as empty, and
    rows without a ``doc_id`` have no place in the order and are left out.

    Ids are divided into stretches of neighbours.  The first document of each
    stretch is also sent to the stretch before, so all texts are shuffled once.
    """
    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")
    )
    rows = rows.where(F.col("doc_id").isNotNull())
    ids = rows.select("doc_id")
    n_cuts = _STRETCHES_PER_PARTITION * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shares = F.lit([(i + 1) / (n_cuts + 1) for i in range(n_cuts)])
    found = ids.agg(F.percentile_approx("doc_id", shares, F.lit(10 * n_cuts))).first()[0]
    cuts = np.unique(np.array(found or [], np.int64))

    @pandas_udf("int")
    def stretch_of(doc_id: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(cuts, doc_id.to_numpy(), side="right").astype(np.int32))

    first = [r["first"] for r in ids.groupBy(stretch_of("doc_id").alias("s")).agg(F.min("doc_id").alias("first")).orderBy("first").collect()]
    firsts = np.array(first, np.int64)

    @pandas_udf("array<int>")
    def places(doc_id: pd.Series) -> pd.Series:
        """The document's stretch and, for a first document, the one before as ``-1 - stretch``."""
        own = np.searchsorted(firsts, doc_id.to_numpy(), side="right") - 1
        leads = firsts[own] == doc_id.to_numpy()
        return pd.Series([[s, -1 - (s - 1) % len(firsts)] if lead else [s] for s, lead in zip(own.tolist(), leads)])

    dealt = rows.select("doc_id", "text", F.explode(places("doc_id")).alias("place")).select(
        "doc_id", "text", F.when(F.col("place") < 0, -1 - F.col("place")).otherwise(F.col("place")).alias("stretch"), (F.col("place") < 0).alias("borrowed")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = None
        for batch in batches:
            out = []
            for doc_id, text, stretch, borrowed in zip(*(batch.column(i) for i in range(4))):
                now = (doc_id.as_py(), text.as_py(), stretch.as_py(), fingerprint(text.as_py()))
                if before is not None and before[2] == now[2]:
                    out.append(_compared(before, now))
                before = None if borrowed.as_py() else now
            if out:
                yield pa.RecordBatch.from_pylist(out, schema=_COMPARED)

    ordered = dealt.repartition("stretch").sortWithinPartitions("stretch", "borrowed", "doc_id")
    return ordered.mapInArrow(run, _COMPARED_DDL)


_COMPARED_DDL = (
    "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
    "near_edited double, near_next double"
)
_COMPARED = pa.schema(
    [("doc_id", pa.int64()), ("n_chars", pa.int64())]
    + [(n, pa.string()) for n in ("edited_sha256", "fingerprint", "edited_fingerprint")]
    + [(n, pa.float64()) for n in ("near_edited", "near_next")]
)


def _compared(own: tuple, following: tuple) -> dict:
    doc_id, text, _, samples = own
    half = len(text) // 2
    edited = text[: len(text) - half] + following[1][:half]
    edited_samples = fingerprint(edited)
    return {
        "doc_id": doc_id,
        "n_chars": len(text),
        "edited_sha256": sha256(edited.encode("utf-8", "surrogatepass")).hexdigest(),
        "fingerprint": as_hex(samples),
        "edited_fingerprint": as_hex(edited_samples),
        "near_edited": likeness(samples, edited_samples),
        "near_next": likeness(samples, following[3]),
    }
