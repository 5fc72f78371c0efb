"""Ranked word search over many documents with Block-Max MaxScore.

The documents are indexed in segments.  A segment lists, for every word that a
query holds, the documents with it, in blocks of 256 neighbouring documents;
each block keeps a bound on the score it can add.  A search goes through the
segments with a heap of the best documents per query:

* words whose bounds together cannot reach the heap's lowest score are not
  essential: documents are only found through the other, essential words;
* blocks of documents whose bounds cannot reach it are passed over;
* for the documents found, the blocks of the remaining words are unpacked only
  where their bound could still lift a document into the heap.

The heaps of all tasks are merged at the end.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from math import floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shopsnap.session import materialize

#: Documents of a block; a place in a block fits one byte.
BLOCK_DOCS = 256
#: Documents of a segment, and bytes of text after which a segment ends early.
SEGMENT_DOCS = 16_384
SEGMENT_BYTES = 64_000_000
#: Queries that one pass over the index answers; more are split into several passes.
QUERIES_AT_ONCE = 5_000

# In UTF-8: digits, letters and every byte of a character beyond ASCII.
_WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
_SCALE = 1_000_000_000
_INDEX_SCHEMA = (
    "n_docs long, n_terms long, doc_ids binary, lengths binary, terms binary, doc_counts binary, "
    "block_starts binary, blocks binary, most binary, densest binary, places binary, counts binary"
)


def words_of(text: str | None) -> list[bytes]:
    """The words of a text in UTF-8; only A-Z are lower-cased."""
    return _WORD.findall((text or "").encode("utf-8", "surrogatepass").lower())


def _pack_segment(doc_ids: list[int], lengths: list[int], found: list[np.ndarray]) -> list[bytes]:
    """Postings of one segment, grouped by word and block.

    ``found`` holds, per document, the numbers of its query words, with repeats.
    Documents beyond ``doc_ids`` have no id: they are counted, but not listed.
    """
    sizes = np.array([len(f) for f in found])
    docs = np.repeat(np.arange(len(found), dtype=np.int64), sizes)
    keys = (np.concatenate(found) if found else np.zeros(0, np.int64)) * SEGMENT_DOCS + docs
    keys, counts = np.unique(keys, return_counts=True)
    own, doc_counts = np.unique(keys // SEGMENT_DOCS, return_counts=True)
    listed = keys % SEGMENT_DOCS < len(doc_ids)
    keys, counts = keys[listed], counts[listed]
    terms, docs = keys // SEGMENT_DOCS, keys % SEGMENT_DOCS
    group = keys // BLOCK_DOCS
    starts = np.flatnonzero(np.diff(group, prepend=-1))
    length = np.array(lengths, np.int64)[docs]
    block_terms = terms[starts]
    most = np.maximum.reduceat(counts, starts) if len(starts) else counts
    density = np.nextafter((counts / np.maximum(length, 1)).astype(np.float32), np.float32(2))
    densest = np.maximum.reduceat(density, starts) if len(starts) else density
    arrays = [
        np.array(doc_ids, np.int64),
        np.array(lengths[: len(doc_ids)], np.int64),
        own.astype(np.int32),
        doc_counts.astype(np.int32),
        np.append(starts, len(keys)).astype(np.int32),
        np.stack([block_terms, docs[starts] // BLOCK_DOCS]).astype(np.int32),
        most.astype(np.int32),
        densest,
        (docs % BLOCK_DOCS).astype(np.uint8),
        # Counts beyond one byte are rare: the byte is then 0 and they follow in order.
        np.where(counts < 256, counts, 0).astype(np.uint8),
    ]
    packed = [a.tobytes() for a in arrays]
    packed[-1] += counts[counts > 255].astype(np.int64).tobytes()
    return packed


def build_index(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """Index the words of ``vocabulary`` (word to number) in all documents; one row per segment."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids: list[int] = []
        lengths: list[int] = []
        found: list[np.ndarray] = []
        size = 0
        known = vocabulary.get

        def segment() -> pa.RecordBatch:
            order = sorted(range(len(ids)), key=lambda i: ids[i] is None)
            named = [ids[i] for i in order if ids[i] is not None]
            packed = _pack_segment(named, [lengths[i] for i in order], [found[i] for i in order])
            row = [sum(n > 0 for n in lengths), sum(lengths), *packed]
            return pa.RecordBatch.from_arrays(
                [pa.array([v], pa.int64() if isinstance(v, int) else pa.binary()) for v in row],
                [c.split()[0] for c in _INDEX_SCHEMA.split(", ")],
            )

        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                words = words_of(text.as_py())
                ids.append(doc_id)
                lengths.append(len(words))
                found.append(np.array([n for n in map(known, words) if n is not None], np.int64))
                size += 8 * len(found[-1]) + 64
                if len(ids) == SEGMENT_DOCS or size > SEGMENT_BYTES:
                    yield segment()
                    ids, lengths, found, size = [], [], [], 0
        if ids:
            yield segment()

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(run, _INDEX_SCHEMA)


@dataclass(frozen=True)
class Statistics:
    """Counts over all documents: those with a word, their words, and per word the documents with it."""

    n_docs: int
    n_terms: int
    doc_counts: dict[int, int]

    def weight(self, term: int) -> int:
        return floor(1000 * log((2.0 * self.n_docs + 2) / (2.0 * self.doc_counts.get(term, 0) + 1)))


def index_statistics(index: DataFrame) -> Statistics:
    """Add up the counts of all segments."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[int] = Counter()
        for batch in batches:
            for terms, own in zip(batch.column("terms").to_pylist(), batch.column("doc_counts").to_pylist()):
                for term, n in zip(np.frombuffer(terms, np.int32).tolist(), np.frombuffer(own, np.int32).tolist()):
                    counts[term] += n
        yield pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.int64()), pa.array(counts.values(), pa.int64())], ["term", "n"])

    total = index.agg(F.sum("n_docs"), F.sum("n_terms")).first()
    per_term = index.select("terms", "doc_counts").mapInArrow(run, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
    return Statistics(total[0] or 0, total[1] or 0, {r["term"]: r["n"] for r in per_term.collect()})


class Segment:
    """One row of the index, ready to search."""

    def __init__(self, row: dict, stats: Statistics) -> None:
        self.doc_ids = np.frombuffer(row["doc_ids"], np.int64)
        lengths = np.frombuffer(row["lengths"], np.int64)
        #: 25 % plus 75 % of a document's length in relation to the mean, in hundredths.
        self._norms = 25 + (75 * lengths * stats.n_docs) // max(1, stats.n_terms)
        self._starts = np.frombuffer(row["block_starts"], np.int32)
        self._terms, self._blocks = np.frombuffer(row["blocks"], np.int32).reshape(2, -1)
        self._places = np.frombuffer(row["places"], np.uint8)
        self._counts = np.frombuffer(row["counts"], np.uint8, len(self._places))
        self._large = np.frombuffer(row["counts"], np.int64, offset=len(self._places))
        self._large_at = np.flatnonzero(self._counts == 0)
        self.n_blocks = -(-len(self.doc_ids) // BLOCK_DOCS)
        # A document of count c and length n has a norm above 24 + 75 n / mean.  The largest c and the largest c / n
        # of a block therefore bound what any of its documents adds.
        mean = stats.n_terms / max(1, stats.n_docs)
        most, densest = np.frombuffer(row["most"], np.int32), np.frombuffer(row["densest"], np.float32).astype(float)
        self._bounds = (_SCALE / (1000 + 8 * (24 / most + 75 / (mean * densest)))).astype(np.int64) + 2

    def blocks_of(self, term: int) -> tuple[slice, np.ndarray]:
        """Where the blocks of a word lie, and the bound on its score in every block of documents."""
        own = slice(*np.searchsorted(self._terms, [term, term + 1]))
        bounds = np.zeros(self.n_blocks, np.int64)
        bounds[self._blocks[own]] = self._bounds[own]
        return own, bounds

    def unpack(self, own: slice, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Documents and their scores, without the word's weight, in those blocks of a word that are ``wanted``."""
        chosen = np.flatnonzero(wanted[self._blocks[own]]) + own.start
        starts, sizes = self._starts[chosen], self._starts[chosen + 1] - self._starts[chosen]
        at = np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)
        docs = np.repeat(self._blocks[chosen].astype(np.int64) * BLOCK_DOCS, sizes) + self._places[at]
        counts = self._counts[at].astype(np.int64)
        if len(self._large) and not counts.all():
            rare = counts == 0
            counts[rare] = self._large[np.searchsorted(self._large_at, at[rare])]
        return docs, (_SCALE * counts) // (1000 * counts + 8 * self._norms[docs])


def search_segment(segment: Segment, query: list[tuple[int, int]], k: int, floor_score: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of the documents that can be among the ``k`` best and score ``floor_score`` or more.

    ``query`` lists words and their weights, repeats multiplied in.
    """
    lists = []
    for term, weight in query:
        own, bounds = segment.blocks_of(term)
        if weight and own.stop > own.start:
            lists.append((int(bounds.max()) * weight, weight, own, bounds * weight))
    lists.sort(key=lambda entry: entry[0])
    # Words are essential from the first one on with which a document could reach the lowest score of the heap.
    upto, first = 0, 0
    while first < len(lists) and upto + lists[first][0] < floor_score:
        upto += lists[first][0]
        first += 1
    if first == len(lists):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    left = sum(entry[3] for entry in lists)
    wanted = left >= floor_score
    scores = np.zeros(segment.n_blocks * BLOCK_DOCS, np.int64)
    for _, weight, own, bounds in lists[first:]:
        docs, parts = segment.unpack(own, wanted)
        scores[docs] += weight * parts
        left = left - bounds
    found = np.flatnonzero(scores)
    for _, weight, own, bounds in reversed(lists[:first]):
        found = found[scores[found] + left[found // BLOCK_DOCS] >= floor_score]
        wanted = np.zeros(segment.n_blocks, bool)
        wanted[found // BLOCK_DOCS] = True
        docs, parts = segment.unpack(own, wanted)
        # Documents that only this word holds cannot reach the heap; they stay out of ``found``.
        scores[docs] += weight * parts
        left = left - bounds
    found = found[scores[found] >= max(1, floor_score)]
    if len(found) > k:
        least = np.partition(scores[found], -k)[-k]
        found = found[scores[found] >= least]
    return segment.doc_ids[found], scores[found]


def _best(ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((ids, -scores))[:k]
    return ids[order], scores[order]


def search_index(index: DataFrame, queries: list[tuple[int, dict[int, int]]], stats: Statistics, k: int) -> DataFrame:
    """The ``k`` best documents of every query; a query maps words to how often it holds them."""
    weighed = [(item, [(t, n * stats.weight(t)) for t, n in own.items()]) for item, own in queries]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        none = np.zeros(0, np.int64)
        heaps = [(none, none)] * len(weighed)
        for batch in batches:
            for row in batch.to_pylist():
                segment = Segment(row, stats)
                for i, (_, query) in enumerate(weighed):
                    ids, scores = heaps[i]
                    more = search_segment(segment, query, k, int(scores[-1]) if len(scores) == k else 1)
                    heaps[i] = _best(np.append(ids, more[0]), np.append(scores, more[1]), k)
        for (item, _), (ids, scores) in zip(weighed, heaps):
            if len(ids):
                arrays = [np.full(len(ids), item), ids, scores]
                yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()) for a in arrays], ["item_id", "doc_id", "score"])

    best = Window.partitionBy("item_id").orderBy(F.col("score").desc(), "doc_id")
    found = index.mapInArrow(run, "item_id long, doc_id long, score long")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def search(docs: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` documents that match each query's text best.

    ``queries`` holds ``item_id`` and ``text``, ``docs`` ``doc_id`` and
    ``text``; other columns are ignored.  Returns ``item_id``, ``rank`` (from
    1), ``doc_id`` and ``score``, equal scores by ascending ``doc_id``.  Only
    scores above 0 count, so queries without a word that any document holds
    give no rows, as do empty tables.  Null texts hold no words.  Documents
    without a ``doc_id`` count in the statistics but are never results;
    queries without an ``item_id`` are left out, and those that share one are
    one query.  Repeated rows are documents of their own.
    """
    texts = queries.where("item_id is not null").select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text"))
    passes = max(1, -(-texts.count() // QUERIES_AT_ONCE))
    out = None
    for turn in range(passes):
        own = texts.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == turn)
        wanted: dict[int, Counter[bytes]] = {}
        for row in own.collect():
            wanted.setdefault(row["item_id"], Counter()).update(words_of(row["text"]))
        vocabulary = {w: i for i, w in enumerate(sorted(set().union(*wanted.values())))}
        index = materialize(build_index(docs, vocabulary))
        numbered = [(item, {vocabulary[w]: n for w, n in words.items()}) for item, words in wanted.items()]
        found = search_index(index, numbered, index_statistics(index), k)
        out = found if out is None else out.unionByName(found)
    return out
