"""Near-duplicate documents by SimHash and generalised pigeonhole search.

Documents whose 64-bit fingerprints differ in few bits are linked.  The bits
are divided into groups, each with its own search radius; the radii are chosen
so that two fingerprints within the allowed distance must agree, within the
radius, on at least one group.  Strongly correlated bits share a group, and the
number of groups and their radii are chosen by dynamic programming on expected
costs, so the search stays selective on uneven data and at any size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopsnap.llm.components import connected_components
from shopsnap.session import materialize

BITS = 64
#: Fingerprints drawn to estimate costs; the links found do not depend on them.
SAMPLE_ROWS = 4096
#: Fingerprints under one key from which on only connecting links are reported.
DENSE_KEY = 64
#: Fingerprints of either side that a task compares at once under such a key.
CHUNK_ROWS = 1 << 16
#: Shingles whose bits are counted at once.
_CHUNK = 1 << 15
#: Cost of one candidate pair relative to one search row.
_PAIR_COST = 0.05


def fingerprint(text: str | None, shingle_words: int = 4, seed: int = 42) -> int:
    """SimHash of a whole text; 0 for a text without words.

    ASCII letters are lower-cased, words are runs of anything but ASCII white
    space, and every shingle counts as often as it occurs.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    digest = xxhash.xxh64_digest
    n = max(1, len(words) - shingle_words + 1)
    ones = np.zeros(BITS, np.int64)
    for at in range(0, n, _CHUNK):
        part = words[at : min(at + _CHUNK, n) + shingle_words - 1]
        rows = zip(*(part[k:] for k in range(shingle_words))) if len(words) >= shingle_words else [words]
        packed = np.frombuffer(b"".join([digest(b" ".join(row), seed) for row in rows]), np.uint8)
        ones += np.unpackbits(packed).reshape(-1, BITS).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """``doc_id`` and the signed 64-bit ``fp`` of every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(t.as_py(), shingle_words) for t in batch.column("text")]
            signed = np.array(found, np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(signed)], ["doc_id", "fp"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(run, "doc_id long, fp long")


@dataclass(frozen=True)
class BitGroup:
    """Some of the bits, and how far apart two fingerprints may be on them."""

    bits: tuple[int, ...]
    radius: int

    @property
    def mask(self) -> int:
        return _signed(sum(1 << b for b in self.bits))

    def flips(self) -> list[int]:
        """Every change of at most ``radius`` of the group's bits."""
        return [
            _signed(sum(1 << b for b in chosen))
            for r in range(self.radius + 1)
            for chosen in combinations(self.bits, r)
        ]


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def _correlated_groups(bits: np.ndarray, n_groups: int) -> list[tuple[int, ...]]:
    """Divide the bits into groups of nearly equal size, correlated bits together."""
    centred = bits - bits.mean(axis=0)
    spread = np.sqrt((centred**2).sum(axis=0))
    related = np.abs(centred.T @ centred) / np.maximum(np.outer(spread, spread), 1e-9)
    left, groups = set(range(BITS)), []
    for g in range(n_groups):
        size = (BITS + g) // n_groups
        group = [min(left, key=lambda b: (spread[b], b))]
        left.discard(group[0])
        while len(group) < size:
            nearest = max(left, key=lambda b: (related[b, group].sum(), -b))
            group.append(nearest)
            left.discard(nearest)
        groups.append(tuple(sorted(group)))
    return groups


def plan_groups(sample: np.ndarray, n_rows: int, distance: int) -> list[BitGroup]:
    """Bit groups and radii of least expected cost for ``n_rows`` fingerprints.

    ``sample`` holds unsigned fingerprints.  Radii satisfy
    ``sum(radius + 1) == distance + 1``; a group may get radius -1, which
    leaves it out.  Fingerprints that exceed every radius then differ in more
    than ``distance`` bits, so no link is missed whatever the sample holds.
    """
    bits = np.unpackbits(sample.astype(">u8").view(np.uint8)).reshape(-1, BITS)[:, ::-1].astype(np.float32)
    best: tuple[float, list[BitGroup]] | None = None
    for n_groups in range(1, distance + 2):
        groups = _correlated_groups(bits, n_groups) if len(bits) else _correlated_groups(np.eye(BITS), n_groups)
        # state: radius budget used so far -> (cost, radii)
        states: dict[int, tuple[float, tuple[int, ...]]] = {0: (0.0, ())}
        for group in groups:
            costs = _costs(bits[:, list(group)], len(group), n_rows, distance)
            following: dict[int, tuple[float, tuple[int, ...]]] = {}
            for used, (cost, radii) in states.items():
                for radius in range(-1, distance - used + 1):
                    total = cost + costs[radius + 1]
                    key = used + radius + 1
                    if key not in following or total < following[key][0]:
                        following[key] = (total, (*radii, radius))
            states = following
        cost, radii = states[distance + 1]
        if best is None or cost < best[0]:
            best = cost, [BitGroup(g, r) for g, r in zip(groups, radii) if r >= 0]
    return best[1]


def _costs(bits: np.ndarray, width: int, n_rows: int, distance: int) -> list[float]:
    """Expected cost of searching one group with radius -1, 0, ... ``distance``."""
    n_rows = max(1, n_rows)  # the cheapest plan is wanted for an empty table too
    ones = bits.sum(axis=1)
    apart = ones[:, None] + ones[None, :] - 2 * bits @ bits.T
    pairs = max(1, len(bits) * (len(bits) - 1))
    out, reach = [0.0], 0
    for radius in range(distance + 1):
        reach += comb(width, radius)
        near = (np.count_nonzero(apart <= radius + 0.5) - len(bits)) / pairs
        likely = max(near, reach / 2.0**width)
        out.append(n_rows * (reach + 1.0) + _PAIR_COST * likely * float(n_rows) ** 2)
    return out


def fingerprint_links(prints: DataFrame, distance: int = 4) -> DataFrame:
    """Links ``a``, ``b`` between fingerprints within ``distance`` bits.

    ``prints`` has one distinct ``fp`` per row.  Every fingerprint looks up,
    in each bit group, all keys within the group's radius; candidates are
    verified.  A pair can be reported by several groups.

    Under a key that more than :data:`DENSE_KEY` fingerprints share, only as
    many links are reported as it takes to connect what all near pairs there
    connect.  Elsewhere a lookup finds :data:`DENSE_KEY` links at most.  So
    links grow with the fingerprints, not with their pairs.
    """
    prints = materialize(prints.select("fp"))
    n_rows = prints.count()
    share = min(1.0, SAMPLE_ROWS / max(1, n_rows))
    drawn = prints.sample(False, share, 7).toPandas()["fp"].to_numpy(np.int64).view(np.uint64)
    groups = plan_groups(drawn, n_rows, distance)

    probes = None
    for i, g in enumerate(groups):
        flips = F.explode(F.lit(g.flips()).cast("array<bigint>"))
        rows = prints.select(F.col("fp").alias("a"), flips.alias("flip")).select(
            "a", F.lit(i).alias("part"), F.col("a").bitwiseAND(F.lit(g.mask)).bitwiseXOR(F.col("flip")).alias("key")
        )
        probes = rows if probes is None else probes.unionByName(rows)
    stored = prints.select(F.col("fp").alias("b"), keys_of("fp", groups).alias("k")).select("b", "k.part", "k.key")
    dense = materialize(stored.groupBy("part", "key").agg(F.count("*").alias("stored")).where(F.col("stored") > DENSE_KEY))
    crowded = not dense.isEmpty()
    usual = stored.join(dense, ["part", "key"], "left_anti") if crowded else stored
    apart = F.bit_count(F.col("a").bitwiseXOR(F.col("b")))
    pairs = probes.join(usual, ["part", "key"]).where((F.col("a") < F.col("b")) & (apart <= distance)).select("a", "b")
    return pairs.unionByName(_dense_links(probes, stored, dense, distance)) if crowded else pairs


def _dense_links(probes: DataFrame, stored: DataFrame, dense: DataFrame, distance: int) -> DataFrame:
    """Connecting links under the keys of ``dense``, searched in chunks of bounded size."""
    key = ["part", "key"]
    looking = probes.join(dense, key)
    sizes = looking.groupBy(*key).agg(F.count("*").alias("looking"), F.first("stored").alias("stored"))
    chunks = materialize(sizes.select(*key, *[F.ceil(F.col(c) / CHUNK_ROWS).cast("int").alias(f"{c}_chunks") for c in ("looking", "stored")]))

    def dealt(rows: DataFrame, fp: str, own: str, other: str) -> DataFrame:
        """Each fingerprint in its own chunk, once for every chunk of the other side."""
        chunk = F.pmod(F.xxhash64(fp), F.col(f"{own}_chunks")).cast("int").alias(own)
        met = F.explode(F.sequence(F.lit(0), F.col(f"{other}_chunks") - 1)).alias(other)
        return rows.join(chunks, key).select(*key, chunk, met, F.col(fp).alias("fp"), F.lit(own == "looking").alias("looks"))

    sides = dealt(probes, "a", "looking", "stored").unionByName(dealt(stored, "b", "stored", "looking"))

    def connect(table: pa.Table) -> pa.Table:
        fp = table.column("fp").to_numpy().view(np.uint64)
        looks = table.column("looks").to_numpy()
        a, b = connecting_links(np.sort(fp[looks]), np.sort(fp[~looks]), distance)
        return pa.table({"a": a.view(np.int64), "b": b.view(np.int64)})

    return sides.groupBy(*key, "looking", "stored").applyInArrow(connect, "a long, b long")


def connecting_links(left: np.ndarray, right: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Near pairs of ``left`` and ``right`` that connect whatever all their near pairs connect.

    From each fingerprint reached, only those not yet reached are searched, so
    there are fewer links than fingerprints, and a dense cluster ends early.
    """
    unreached = [left, right]
    ends: tuple[list[np.ndarray], list[np.ndarray]] = ([], [])
    while len(unreached[0]) and len(unreached[1]):
        waiting = [(unreached[0][0], 0)]
        unreached[0] = unreached[0][1:]
        while waiting:
            fp, side = waiting.pop()
            others = unreached[1 - side]
            near = np.bitwise_count(others ^ fp) <= distance
            if near.any():
                found = others[near]
                unreached[1 - side] = others[~near]
                ends[0].append(np.full(len(found), fp))
                ends[1].append(found)
                waiting.extend((f, 1 - side) for f in found)
            if not len(unreached[0]) and not len(unreached[1]):
                break
    none = [np.empty(0, np.uint64)]
    return np.concatenate(ends[0] or none), np.concatenate(ends[1] or none)


def keys_of(column: str, groups: list[BitGroup]):
    """One row per bit group: its number and the fingerprint's bits in it."""
    return F.explode(
        F.array(
            *[
                F.struct(F.lit(i).alias("part"), F.col(column).bitwiseAND(F.lit(g.mask)).alias("key"))
                for i, g in enumerate(groups)
            ]
        )
    )


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 4, distance: int = 4) -> DataFrame:
    """Group documents whose fingerprints are linked within ``distance`` bits.

    Returns one row per row of ``docs``: ``doc_id``, ``fingerprint`` (16
    lowercase hex digits) and ``component_id``, the smallest ``doc_id`` that a
    chain of links reaches.  A null or wordless text has fingerprint zero and
    is linked like any other.  Columns other than ``doc_id`` and ``text`` are
    ignored; an empty table gives no rows.  Equal fingerprints are searched
    once, so groups of exact copies cost nothing.
    """
    marked = materialize(fingerprints(docs, shingle_words))
    prints = materialize(marked.groupBy("fp").agg(F.min("doc_id").alias("first_id")))
    parts = connected_components(fingerprint_links(prints, distance)).withColumnRenamed("node", "fp")
    placed = prints.join(parts, "fp", "left").withColumn("component", F.coalesce("component", "fp"))
    smallest = placed.groupBy("component").agg(F.min("first_id").alias("component_id"))
    groups = placed.join(smallest, "component").select("fp", "component_id")
    return marked.join(groups, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )
