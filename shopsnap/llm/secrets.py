"""Secret scan: credential patterns and high-entropy strings.

Known credential shapes are found by pattern.  Other secrets are found by the
Shannon entropy of a window that slides over every long unbroken string; the
window and the threshold depend on the characters the string is made of.
An allow-list excuses what looks random but is harmless.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import sha256
from math import log2

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Kinds of spans, in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "entropy")

_ASSIGN = re.compile(
    r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{32,}")
_CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")

#: Character class -> (window length, least entropy in bits per character).
#: Letters alone need nearly all-different characters, since long words and compounds are letters too.
ENTROPY_RULES = {"hex": (20, 3.2), "alphanumeric": (20, 3.7), "letters": (24, 4.3), "symbols": (24, 3.95)}

#: Harmless whole strings that look random: UUIDs and paths of plain words.
_ALLOWED = re.compile(
    r"[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}"
    r"|[A-Za-z]{1,15}([/_=+-]+[A-Za-z]{1,15})*[/_=+-]*"
)
#: Words that mark a window as an example.
_EXAMPLE = re.compile(r"(?i:example|placeholder|xxxxxx)")
#: Characters in counting or alphabetical order that make a window harmless.
_ROW_CHARS = 10

_TERM = [0.0] + [n * log2(n) for n in range(1, 65)]


def character_class(string: str) -> str:
    """The narrowest class of :data:`ENTROPY_RULES` that holds all characters."""
    if string.isalnum():
        if string.isalpha():
            return "letters"
        return "hex" if not string.strip("0123456789abcdefABCDEF") else "alphanumeric"
    return "symbols"


def window_entropies(string: str, width: int) -> Iterator[float]:
    """Shannon entropy, in bits per character, of every window of ``width`` characters.

    Counts are updated as the window moves, so the time is linear in the
    length.  A shorter string is one window.
    """
    counts: dict[str, int] = {}
    total = 0.0  # sum of n * log2(n) over the window's characters
    width = min(width, len(string))
    for i, char in enumerate(string):
        n = counts.get(char, 0)
        total += _TERM[n + 1] - _TERM[n]
        counts[char] = n + 1
        if i >= width:
            old = string[i - width]
            n = counts[old]
            total += _TERM[n - 1] - _TERM[n]
            counts[old] = n - 1
        if i >= width - 1:
            yield log2(width) - total / width


def _harmless(window: str) -> bool:
    """Whether a window holds an example's mark or a row like ``0123456789``."""
    if _EXAMPLE.search(window):
        return True
    row = 1
    for before, char in zip(window, window[1:]):
        row = row + 1 if ord(char) == ord(before) + 1 else 1
        if row == _ROW_CHARS:
            return True
    return False


def looks_secret(string: str) -> bool:
    """Whether a window of the string reaches its class's entropy and nothing on the allow-list explains it.

    Marks and rows of characters excuse only the windows that hold them, so a
    secret next to one is still found.
    """
    width, threshold = ENTROPY_RULES[character_class(string)]
    high = (i for i, entropy in enumerate(window_entropies(string, width)) if entropy >= threshold)
    return any(not _harmless(string[i : i + width]) for i in high) and not _ALLOWED.fullmatch(string)


def find_secrets(text: str | None) -> list[tuple[int, str, int]]:
    """Spans ``(start, kind, end)`` of a whole text in code points, in order.

    Pattern matches are leftmost and non-overlapping within their kind.  An
    entropy span covers its whole string and is left out where it overlaps a
    pattern match.
    """
    text = text or ""
    base = [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if m.end(1) - m.start(1) >= 8]
    base += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text) if m.end() - m.start() >= 16]
    base += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    base.sort()
    taken, at = [], 0  # disjoint covered stretches, to tell overlaps in one sweep
    for start, _, end in base:
        if taken and start <= taken[-1][1]:
            taken[-1][1] = max(taken[-1][1], end)
        else:
            taken.append([start, end])
    more = []
    for m in _CANDIDATE.finditer(text):
        start, end = m.span()
        while at < len(taken) and taken[at][1] <= start:
            at += 1
        if at < len(taken) and taken[at][0] < end:
            continue
        if looks_secret(m.group()):
            more.append((start, 3, end))
    return [(start, KINDS[kind], end) for start, kind, end in sorted(base + more)]


def _joined(spans: list[tuple[int, str, int]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, kind, end in spans)


def scan_documents(docs: DataFrame) -> DataFrame:
    """The secrets of every document.

    Returns ``doc_id``; the number of pattern matches ``n_assign``,
    ``n_access`` and ``n_hex`` and of entropy spans ``n_entropy``;
    ``base_sha256``, the SHA-256 of the pattern spans; and ``spans``, all spans
    as ``kind:start:end``, comma-joined.  A null text counts as empty.  Other
    columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts: dict[str, list[int]] = {kind: [] for kind in KINDS}
            digests, joined = [], []
            for text in batch.column("text"):
                spans = find_secrets(text.as_py())
                kinds = [kind for _, kind, _ in spans]
                for kind in KINDS:
                    counts[kind].append(kinds.count(kind))
                digests.append(sha256(_joined([s for s in spans if s[1] != "entropy"]).encode()).hexdigest())
                joined.append(_joined(spans))
            columns = [batch.column("doc_id"), *(pa.array(counts[k], pa.int64()) for k in KINDS), pa.array(digests, pa.string()), pa.array(joined, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", *(f"n_{k}" for k in KINDS), "base_sha256", "spans"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    counted = ", ".join(f"n_{k} long" for k in KINDS)
    return rows.mapInArrow(run, f"doc_id long, {counted}, base_sha256 string, spans string")
