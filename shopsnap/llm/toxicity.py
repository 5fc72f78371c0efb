"""Toxicity scores from compression distances.

Two zstandard dictionaries are trained, one on ordinary text and one on toxic
text.  Both share a body of ordinary passages drawn evenly from all texts, so
that everyday wording costs the same with either.  They differ in their last
part: there the toxic one holds the segments that recur in toxic texts far more
often than in ordinary ones, in whatever language.  A window of text that
compresses better with the toxic dictionary therefore holds toxic wording,
inflected forms included.  How telling each saving is, and the threshold, are
calibrated on texts that neither dictionary has seen.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from math import ceil, log

import numpy as np
import pyarrow as pa
import zstandard as zstd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Labelled texts per class that training reads at most (on average).
SAMPLE_ROWS = 2000
#: Bytes of each dictionary.
DICTIONARY_BYTES = 60_000
#: Words per compressed window.
WINDOW_WORDS = 12
#: Share of ordinary texts that may score 0.7 or more in calibration.
FALSE_ALARMS = 0.015

#: Lengths in bytes of the segments compared between the classes.
_SEGMENTS = (5, 6, 7, 8)
#: A segment is toxic wording if it is in this many times more toxic texts than expected ...
_TIMES_MORE = 4
#: ... and in so many standard deviations more.
_DEVIATIONS = 7
#: Savings in bytes that are told apart; those outside count as the nearest.
_LEAST, _MOST = -3, 12
_SEPARATOR = bytes(range(128, 192))

_FORMAT = zstd.ZstdCompressionParameters(
    format=zstd.FORMAT_ZSTD1_MAGICLESS,
    write_content_size=False,
    write_dict_id=False,
    write_checksum=False,
    window_log=18,
    hash_log=17,
    chain_log=17,
    search_log=4,
    min_match=5,
    target_length=32,
    strategy=zstd.STRATEGY_LAZY2,
)


def _words(text: str | None) -> list[bytes]:
    return (text or "").lower().encode("utf-8", "surrogatepass").split()


def _windows(text: str | None) -> Iterator[bytes]:
    words = _words(text)
    for at in range(0, len(words), WINDOW_WORDS):
        yield b" " + b" ".join(words[at : at + WINDOW_WORDS]) + b" "


def _segments(word: bytes) -> set[bytes]:
    spaced = b" " + word + b" "
    return {spaced[i : i + n] for n in _SEGMENTS for i in range(len(spaced) - n + 1)}


def _texts_with_segment(texts: list[str], among: set[bytes] | None = None) -> Counter:
    found: Counter = Counter()
    for text in texts:
        own = set().union(*map(_segments, set(_words(text))))
        found.update(own if among is None else own & among)
    return found


def _toxic_segments(toxic: list[str], ordinary: list[str]) -> set[bytes]:
    """Segments that occur in significantly more toxic texts than their share of ordinary texts explains."""
    # Rarer segments cannot deviate enough; leaving them out keeps the second count small.
    inside = {segment: n for segment, n in _texts_with_segment(toxic).items() if n > _DEVIATIONS}
    outside = _texts_with_segment(ordinary, set(inside))
    telling = set()
    for segment, n in inside.items():
        expected = len(toxic) * (outside[segment] + 0.5) / len(ordinary)
        if n > _TIMES_MORE * expected and n - expected > _DEVIATIONS * (expected + 1) ** 0.5:
            telling.add(segment)
    return telling


def _runs(word: bytes, telling: set[bytes]) -> Iterator[bytes]:
    """The longest stretches of a word that telling segments cover."""
    spaced, start, end = b" " + word + b" ", 0, 0
    for i in range(len(spaced)):
        reach = max((i + n for n in _SEGMENTS if spaced[i : i + n] in telling), default=0)
        if reach and i >= end:
            if end:
                yield spaced[start:end]
            start = i
        end = max(end, reach)
    if end:
        yield spaced[start:end]


def _toxic_wording(toxic: list[str], telling: set[bytes]) -> bytes:
    """The stretches that recur in toxic texts, the most frequent last, none inside another."""
    seen: Counter = Counter()
    for text in toxic:
        seen.update({run for word in set(_words(text)) for run in _runs(word, telling)})
    kept: list[bytes] = []
    for run in sorted(seen, key=lambda r: (-seen[r] * len(r), r)):
        if seen[run] > 2 and not any(run in other or other in run for other in kept):
            kept.append(run)
    return b"".join(sorted(kept, key=lambda r: (seen[r], r)))[-DICTIONARY_BYTES // 2 :]


def _ordinary_passages(texts: list[str], telling: set[bytes]) -> bytes:
    """Windows spaced evenly over every text, in mixed order, without words of toxic wording."""
    per_text = ceil(DICTIONARY_BYTES / 80 / max(1, len(texts)))
    passages = []
    for text in texts:
        windows = list(_windows(text))
        for i in sorted({len(windows) * k // per_text for k in range(per_text)} if windows else ()):
            passages.append(b" ".join(w for w in windows[i].split() if telling.isdisjoint(_segments(w))))
    order = np.random.default_rng(0).permutation(len(passages))
    return (b" " + b" ".join(passages[i] for i in order))[:DICTIONARY_BYTES]


@dataclass(frozen=True)
class ToxicityModel:
    """Two dictionaries, how telling each saving is, and the calibration of their sum."""

    ordinary: bytes
    toxic: bytes
    levels: tuple[float, ...]
    weights: tuple[float, ...]

    def scorer(self) -> "Scorer":
        return Scorer(self)


class Scorer:
    """A model ready to score texts; built once per task, as compressors cannot be shipped."""

    def __init__(self, model: ToxicityModel) -> None:
        self._levels, self._weights = np.array(model.levels), np.array(model.weights)
        self._ordinary, self._toxic = (
            zstd.ZstdCompressor(
                dict_data=zstd.ZstdCompressionDict(data + _SEPARATOR, dict_type=zstd.DICT_TYPE_RAWCONTENT), compression_params=_FORMAT
            ).compress
            for data in (model.ordinary, model.toxic)
        )

    def savings(self, text: str | None) -> np.ndarray:
        """Per window of a whole text, the bytes that the toxic dictionary saves.

        The separator, which ends both dictionaries, goes before each window:
        it makes even short windows compressible, so every match counts.
        """
        pairs = ((self._ordinary(_SEPARATOR + w), self._toxic(_SEPARATOR + w)) for w in _windows(text))
        saved = np.array([len(a) - len(b) for a, b in pairs] or [0])
        return np.clip(saved, _LEAST, _MOST) - _LEAST

    def score(self, text: str | None) -> float:
        """Probability that a text is toxic."""
        logit = _features(self.savings(text), self._levels) @ self._weights
        return float(1 / (1 + np.exp(-np.clip(logit, -30, 30))))


def _features(savings: np.ndarray, levels: np.ndarray) -> np.ndarray:
    return np.array([1.0, levels[savings].sum() / len(savings) ** 0.5])


def _calibrate(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton's method with a light ridge.

    Its constant is then moved so that :data:`FALSE_ALARMS` of the ordinary texts
    reach 0.7, or fewer where a gap separates the classes.
    """
    weights = np.zeros(features.shape[1])
    ridge = np.diag([1e-3, *[1e-2] * (features.shape[1] - 1)])
    for _ in range(30):
        likely = 1 / (1 + np.exp(-np.clip(features @ weights, -30, 30)))
        slope = features.T @ (likely - labels) + ridge @ weights
        curve = (features * (likely * (1 - likely))[:, None]).T @ features + ridge
        weights = weights - np.linalg.solve(curve, slope)
    ordinary = np.quantile(features[labels == 0] @ weights, 1 - FALSE_ALARMS, method="higher") + 1e-6
    toxic = np.quantile(features[labels == 1] @ weights, 0.05)
    weights[0] += log(0.7 / 0.3) - (max(ordinary, toxic) + ordinary) / 2
    return weights


def _dictionaries(toxic: list[str], ordinary: list[str]) -> tuple[bytes, bytes]:
    telling = _toxic_segments(toxic, ordinary)
    common, wording = _ordinary_passages(ordinary, telling), _toxic_wording(toxic, telling)
    return common, common[: max(0, len(common) - len(wording))] + wording


def fit(texts: Iterable[tuple[str | None, int]]) -> ToxicityModel:
    """Train on pairs of text and label (1: toxic).

    Three quarters of the texts of each class make the dictionaries, the others
    calibrate.  Copies of a text count once.  Without texts of both classes
    every score is the share of toxic ones.
    """
    by_class: tuple[list[str], list[str]] = ([], [])
    for text, label in dict.fromkeys((text or "", int(label == 1)) for text, label in texts):
        by_class[label].append(text)
    ordinary, toxic = by_class
    flat = (0.0,) * (_MOST - _LEAST + 1)
    if len(ordinary) < 2 or len(toxic) < 2:
        return ToxicityModel(b" ", b" ", flat, (log((len(toxic) + 0.5) / (len(ordinary) + 0.5)), 0.0))
    made = _dictionaries(*([t for i, t in enumerate(own) if i % 4] for own in (toxic, ordinary)))
    scorer = ToxicityModel(*made, flat, (0.0, 0.0)).scorer()
    savings = [[scorer.savings(t) for t in own[::4]] for own in by_class]
    shares = [(np.bincount(np.concatenate(s), minlength=len(flat)) + 1) / sum(map(len, s)) for s in savings]
    levels = np.log(shares[1] / shares[0])
    features = np.array([_features(s, levels) for own in savings for s in own])
    weights = _calibrate(features, np.repeat([0.0, 1.0], [len(savings[0]), len(savings[1])]))
    return ToxicityModel(*made, tuple(levels.tolist()), tuple(weights.tolist()))


def train(docs: DataFrame, labels: DataFrame, usable: Column | None = None) -> ToxicityModel:
    """Fit on a bounded sample of the labelled documents.

    ``labels`` holds ``doc_id`` and ``toxic`` (0 or 1; null is ignored), and
    ``usable`` is a condition on ``doc_id``.  About :data:`SAMPLE_ROWS` whole
    texts per class are drawn by a hash of their id.
    """
    known = labels.where(F.col("toxic").isin(0, 1))
    known = known.where(usable) if usable is not None else known
    known = known.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("toxic").cast("int").alias("toxic"))
    sizes = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    share = F.when(F.col("toxic") == 1, SAMPLE_ROWS / max(1, sizes.get(1, 0))).otherwise(SAMPLE_ROWS / max(1, sizes.get(0, 0)))
    drawn = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) < share * 1_000_003)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    rows = texts.join(F.broadcast(drawn), "doc_id").select("doc_id", "text", "toxic").collect()
    return fit((r["text"], r["toxic"]) for r in sorted(rows, key=lambda r: (r["doc_id"], r["toxic"], r["text"] or "")))


def score_documents(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every document, from its whole text.

    A null or empty text gets the score of a text without any toxic wording.
    Other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = model.scorer()
        for batch in batches:
            scores = pa.array([scorer.score(t.as_py()) for t in batch.column("text")], pa.float64())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), scores], ["doc_id", "score"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(run, "doc_id long, score double")


def keep_ordinary(docs: DataFrame, model: ToxicityModel, threshold: float = 0.7) -> DataFrame:
    """The rows of ``docs`` whose text scores below ``threshold``, unchanged."""
    schema = docs.schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = model.scorer()
        for batch in batches:
            yield batch.filter(pa.array([scorer.score(t.as_py()) < threshold for t in batch.column("text")], pa.bool_()))

    return docs.mapInArrow(run, schema)
