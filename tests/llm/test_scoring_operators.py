"""Importance resampling, word search and quality scores against plain computations.

All texts here are made up for the tests.
"""

from __future__ import annotations

import random
import re
from collections import Counter
from hashlib import sha256
from math import floor, log
from zlib import crc32

import numpy as np
import pytest
from shopsnap.llm import importance, quality, ranking, search
from shopsnap.llm.queries import benchmark_like_documents

DOCS = "doc_id long, text string, score string, rank string, weight string"


def some_text(rng: random.Random, n: int) -> str:
    stems = ["stone", "river", "Moon", "glass", "été", "9th", "ash-tree", "o'clock", " wide", "ox", "WOOD", "sand"]
    return " ".join(rng.choice(stems) + rng.choice(["", "", "s", "."]) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Texts of many lengths, nulls, repeated rows, ties, a very long text and columns that clash with results."""
    rng = random.Random(3)
    texts = [None, "", " .,; ", *(some_text(rng, rng.choice([3, 19, 20, 60, 300])) for _ in range(300)), some_text(rng, 40_000)]
    texts += ["moon " * 300, texts[5], texts[5]]
    rows = [(i, t, "own", None, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[7], (None, texts[9], None, None, None)], DOCS).repartition(5)


@pytest.fixture(scope="module")
def items(spark):
    rng = random.Random(4)
    texts = [None, "", "unheard words", "moon moon glass", *(some_text(rng, 12) for _ in range(8))]
    return spark.createDataFrame([*enumerate(texts), (None, "moon")], "item_id long, text string")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_ranks_are_those_of_a_full_sort(spark):
    rng = random.Random(5)
    values = [rng.randrange(50) for _ in range(3000)]
    rows = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id long, v long").repartition(7)
    ranked = ranking.with_rank(rows, rows["v"].desc(), rows["id"]).collect()
    want = sorted(range(3000), key=lambda i: (-values[i], i))
    assert {r["id"]: r["rank"] for r in ranked} == {i: n + 1 for n, i in enumerate(want)}


def plain_features(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))
    runs = [" ".join(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
    return words, [crc32(r.encode()) % 10_000 for r in runs]


@pytest.mark.parametrize("percent", [5, 37, 100, 0])
def test_resampling_equals_brute_force(docs, items, percent):
    corpus, target = Counter(), Counter()
    for frame, counts in ((docs, corpus), (items, target)):
        for row in frame.collect():
            counts.update(plain_features(row["text"])[1])
    every, wanted = sum(corpus.values()), sum(target.values())
    gain = [floor(1000 * log((target[b] + 1) * (every + 10_000) / ((corpus[b] + 1) * (wanted + 10_000)))) for b in range(10_000)]
    want, long_enough = [], []
    for row in docs.collect():
        words, features = plain_features(row["text"])
        h = int(sha256(f"42:{'' if row['doc_id'] is None else row['doc_id']}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in features)
        entry = [row["doc_id"], len(features), weight, weight + floor(-1000 * log(-log((h + 0.5) / 4294967296))), None]
        want.append(entry)
        if len(words) >= 20:
            long_enough.append(entry)
    long_enough.sort(key=lambda e: (-e[3], e[0] is None, e[0]))
    for place, entry in enumerate(long_enough[: percent * len(long_enough) // 100]):
        entry[4] = place + 1
    found = [tuple(r) for r in importance.resample(docs, items, percent).collect()]
    assert sorted(found, key=str) == sorted(map(tuple, want), key=str)


def test_the_cutoff_is_found_whatever_the_sketch_says(spark, monkeypatch):
    """With a bracket of no width the counts outside must widen it."""
    rng = random.Random(6)
    scores = [rng.randrange(1000) for _ in range(5000)]
    rows = spark.createDataFrame([(i, s) for i, s in enumerate(scores)], "doc_id long, score long")
    monkeypatch.setattr(importance, "SKETCH_ERROR", 1e-7)
    for take in (1, 250, 4999, 5000):
        i = sorted(range(5000), key=lambda i: (-scores[i], i))[take - 1]
        assert importance.cutoff_row(rows, 5000, take) == (scores[i], i)


def plain_search(docs, items, k):
    pattern = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
    held = [(r["doc_id"], Counter(re.findall(pattern, lower(r["text"])))) for r in docs.collect()]
    n_docs, n_terms = sum(bool(c) for _, c in held), sum(sum(c.values()) for _, c in held)
    out = set()
    for item in items.collect():
        if item["item_id"] is None:
            continue
        query = re.findall(pattern, lower(item["text"]))
        scores = []
        for doc_id, own in held:
            m = 25 + 75 * sum(own.values()) * n_docs // n_terms
            score = 0
            for term in query:
                df = sum(term in c for _, c in held)
                score += floor(1000 * log((2 * n_docs + 2) / (2 * df + 1))) * (10**9 * own[term] // (1000 * own[term] + 8 * m))
            if score and doc_id is not None:
                scores.append((-score, doc_id))
        out |= {(item["item_id"], i + 1, doc_id, -score) for i, (score, doc_id) in enumerate(sorted(scores)[:k])}
    return out


@pytest.mark.parametrize("queries_at_once", [5, 5000])
def test_search_equals_brute_force(docs, items, monkeypatch, queries_at_once):
    monkeypatch.setattr(search, "QUERIES_AT_ONCE", queries_at_once)
    found = {tuple(r) for r in search.search(docs, items, 10).collect()}
    # A row that repeats another scores alike, so either may take the shared place.
    assert found == plain_search(docs, items, 10)


def test_a_full_heap_prunes_without_losing_results():
    """Many documents in several blocks and segments; the heap's lowest score rises as in a task."""
    rng = random.Random(8)
    vocabulary = {f"w{i}".encode(): i for i in range(60)}
    # Words 0 to 9 are everywhere, each other word only among some 250 neighbouring documents.
    texts = [[rng.choice([rng.randrange(10), 10 + i // 250]) for _ in range(rng.randint(1, 80))] for i in range(3000)]
    names = "n_docs n_terms doc_ids lengths terms doc_counts block_starts blocks most densest places counts".split()
    texts[700] += [3] * 400
    rows = []
    for at in range(0, 3000, 1000):
        part = texts[at : at + 1000]
        packed = search._pack_segment(list(range(at, at + 1000)), [len(t) for t in part], [np.array(t, np.int64) for t in part])
        rows.append(dict(zip(names, [1000, sum(map(len, part)), *packed])))
    held = [Counter(t) for t in texts]
    stats = search.Statistics(3000, sum(map(len, texts)), {t: sum(t in c for c in held) for t in vocabulary.values()})
    unpacked, unpack = [], search.Segment.unpack

    def counting(self, own, wanted):
        docs, parts = unpack(self, own, wanted)
        unpacked.append(len(docs))
        return docs, parts

    search.Segment.unpack = counting
    try:
        for query in ([3, 0, 1, 2], [12, 0, 1], [15, 16, 0, 0], [7]):
            weighed = [(t, n * stats.weight(t)) for t, n in Counter(query).items()]
            ids, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
            for row in rows:
                more = search.search_segment(search.Segment(row, stats), weighed, 10, int(scores[-1]) if len(scores) == 10 else 1)
                ids, scores = search._best(np.append(ids, more[0]), np.append(scores, more[1]), 10)
            norms = [25 + 75 * len(t) * 3000 // stats.n_terms for t in texts]
            plain = sorted((-sum(w * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t, w in weighed), i) for i, (c, m) in enumerate(zip(held, norms)))
            assert list(zip((-scores).tolist(), ids.tolist())) == plain[:10]
    finally:
        search.Segment.unpack = unpack
    every = sum(stats.doc_counts[t] for query in ([3, 0, 1, 2], [12, 0, 1], [15, 16, 0], [7]) for t in query)
    assert sum(unpacked) < 0.85 * every


def test_quality_of_unseen_texts(spark, docs):
    rng = random.Random(9)

    def text(good):
        own = some_text(rng, rng.randint(20, 200)).split()
        return " ".join(own) if good else " ".join(w + "##" for w in own) if rng.random() < 0.5 else " ".join(w for w in own for _ in range(9))

    rows = [(i, text(i % 5 > 0), int(i % 5 > 0)) for i in range(600)]
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    unseen = table["doc_id"] % 3 > 0
    model = quality.train(table.select("doc_id", "text"), table.select("doc_id", "quality"), unseen)
    found = {r["doc_id"]: r["score"] for r in quality.score_documents(table, model).collect()}
    held_out = [(found[i] >= 0.3, bool(label)) for i, _, label in rows if i % 3 == 0]
    assert np.mean([a == b for a, b in held_out]) > 0.95
    scored = quality.score_documents(docs, model).collect()
    assert len(scored) == docs.count() and all(0 <= r["score"] <= 1 for r in scored)


def test_neighbours_equal_brute_force():
    rng = np.random.default_rng(10)
    counts, labels = rng.poisson(1.0, (80, quality.BUCKETS)), np.arange(80) % 2
    model = quality.fit(counts, labels, (40, 40))
    own = quality._shares(rng.poisson(1.0, (7, quality.BUCKETS)))
    for shares, score in zip(own, model.score(own)):
        vector = model.project(shares[None])[0]
        nearest = sorted(((float(vector @ v), int(y)) for v, y in zip(model.vectors, labels)), reverse=True)[: quality.NEIGHBOURS]
        votes = [(max(s, 1e-6) ** 2, y) for s, y in nearest]
        assert score == pytest.approx(sum(w * y for w, y in votes) / sum(w for w, _ in votes), abs=1e-4)


def test_empty_tables(spark, docs, items):
    no_docs, no_items = docs.limit(0), items.limit(0)
    assert importance.resample(no_docs, items).count() == 0
    assert importance.resample(docs, no_items).count() == docs.count()
    assert search.search(no_docs, items).count() == 0
    assert search.search(docs, no_items).count() == 0
    model = quality.train(no_docs, spark.createDataFrame([], "doc_id long, quality int"))
    assert quality.score_documents(no_docs, model).count() == 0
    assert {r["score"] for r in quality.score_documents(docs, model).collect()} == {0.5}


def test_job_reads_the_tables(spark, docs, items, scratch):
    docs.write.parquet(f"{scratch}/documents.parquet")
    items.write.parquet(f"{scratch}/benchmark.parquet")
    assert benchmark_like_documents(spark, scratch).count() == docs.count()
