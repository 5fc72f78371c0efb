"""Pack tokenized documents into fixed-length training sequences.

Each document becomes token ids with an end mark.  Documents longer than a
sequence are first cut into full windows; what is left of them, and every
shorter document, is placed by best-fit decreasing: longest first, each into
the open sequence with the least room that still fits.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

SEQUENCE_TOKENS = 1024
END_ID = 0
#: Pieces that one task places; more pieces are placed by more tasks.
PIECES_PER_TASK = 20_000

_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary file."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


#: No text with a run of this many white-space characters is split by tiktoken, which fails on very long ones.
_LONG_SPACE = 100_000


def _has_long_space(text: str) -> bool:
    """True for every text with a run of :data:`_LONG_SPACE` white-space characters, and for some with half as many."""
    half = _LONG_SPACE // 2
    return any(text[i : i + half].isspace() for i in range(0, len(text) - half + 1, half))


@lru_cache(maxsize=2)
def load_encoder(vocabulary_json: str) -> Callable[[str], list[int]]:
    """A function from a text to its token ids in a byte-level BPE vocabulary file whose ids follow merge order.

    The ids are those of the tokenizers library, which encodes texts that hold
    the string of a special token or very long white space.  All others go to
    tiktoken, which gives the same ids in a fraction of the time.
    """
    content = json.loads(vocabulary_json)
    letters = _byte_letters()
    special = {t["content"] for t in content.get("added_tokens", [])}
    ranks = {bytes(letters[c] for c in token): i for token, i in content["model"]["vocab"].items() if token not in special}
    fast = tiktoken.Encoding("byte_level_bpe", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})
    full = Tokenizer.from_str(vocabulary_json)

    def encode(text: str) -> list[int]:
        if any(token in text for token in special) or _has_long_space(text):
            return full.encode(text, add_special_tokens=False).ids
        return fast.encode_ordinary(text)

    return encode


class BestFit:
    """Open sequences by room left, with a segment tree over the room.

    Leaf ``r`` holds the open sequences with exactly ``r`` free tokens, and
    every inner node knows whether any leaf below it holds one, so the
    tightest sequence that fits is found in logarithmic time.
    """

    def __init__(self, capacity: int) -> None:
        self._capacity = capacity
        self._leaves = 1 << capacity.bit_length()
        self._filled = np.zeros(2 * self._leaves, np.int64).tolist()
        self._open: list[list[int]] = [[] for _ in range(capacity + 1)]
        self.count = 0

    def _change(self, room: int, by: int) -> None:
        node = room + self._leaves
        while node:
            self._filled[node] += by
            node //= 2

    def _tightest(self, length: int) -> int | None:
        """The smallest room of at least ``length`` that an open sequence has."""
        node = length + self._leaves
        if self._filled[node]:
            return length
        while node > 1:
            if node % 2 == 0 and self._filled[node + 1]:
                node += 1
                while node < self._leaves:
                    node = 2 * node if self._filled[2 * node] else 2 * node + 1
                return node - self._leaves
            node //= 2
        return None

    def place(self, length: int) -> tuple[int, int]:
        """Sequence and offset for a piece of ``length`` tokens."""
        room = self._tightest(length)
        if room is None:
            room, sequence = self._capacity, self.count
            self.count += 1
        else:
            sequence = self._open[room].pop()
            self._change(room, -1)
        if room > length:
            self._open[room - length].append(sequence)
            self._change(room - length, 1)
        return sequence, self._capacity - room


#: Bytes of token ids after which a task hands on its pieces.
_FLUSH_BYTES = 8 << 20
_PIECE_COLUMNS = "doc_id long, start long, length long, ids binary, doc_tokens long"


def tokenize_pieces(docs: DataFrame, vocabulary_json: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Cut every document's tokens into full windows and one rest.

    Returns ``doc_id``, ``start`` (tokens of the document before the piece),
    ``length``, ``ids`` (the piece's little-endian 32-bit ids) and
    ``doc_tokens``.  A null text is an end mark alone.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(vocabulary_json)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = load_encoder(vocabulary.value)
        rows: list[tuple] = []
        held = 0

        def flushed() -> pa.RecordBatch:
            types = (pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64())
            names = ["doc_id", "start", "length", "ids", "doc_tokens"]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = np.array([*encode(text.as_py() or ""), END_ID], "<u4")
                for start in range(0, len(ids), capacity):
                    piece = ids[start : start + capacity]
                    rows.append((doc_id, start, len(piece), piece.tobytes(), len(ids)))
                held += ids.nbytes
                if held > _FLUSH_BYTES:
                    yield flushed()
                    rows, held = [], 0
        if rows:
            yield flushed()

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(run, _PIECE_COLUMNS)


def place_pieces(pieces: DataFrame, n_tasks: int, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of at most ``capacity`` tokens.

    Pieces are dealt to ``n_tasks`` tasks by a hash, and each task fills
    sequences of its own by best-fit decreasing.  ``offset`` is the piece's
    first position in its sequence; the pieces of a sequence leave no gap.
    """
    kept = pieces.columns
    task = F.pmod(F.xxhash64("doc_id", "start"), F.lit(n_tasks)).cast("int")

    def place(table: pa.Table) -> pa.Table:
        first = table.column("task")[0].as_py() << 32
        table = table.sort_by([("length", "descending"), ("doc_id", "ascending"), ("start", "ascending")])
        open_sequences = BestFit(capacity)
        places = [open_sequences.place(n) for n in table.column("length").to_pylist()]
        table = table.select(kept)
        table = table.append_column("sequence_id", pa.array([first + s for s, _ in places], pa.int64()))
        return table.append_column("offset", pa.array([o for _, o in places], pa.int64()))

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    dealt = pieces.withColumn("task", task)
    return dealt.groupBy("task").applyInArrow(place, f"{schema}, sequence_id long, offset long")


def packing_tasks(docs: DataFrame, capacity: int = SEQUENCE_TOKENS) -> int:
    """Tasks that keep the pieces of each below about :data:`PIECES_PER_TASK`.

    A text has at most one token per byte, which bounds its pieces without
    tokenizing it.
    """
    size = docs.agg(F.count("*").alias("n"), F.sum(F.octet_length("text")).alias("bytes")).first()
    return 1 + (size["n"] + (size["bytes"] or 0) // capacity) // PIECES_PER_TASK


def pack_documents(docs: DataFrame, vocabulary_json: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pack whole documents into sequences of at most ``capacity`` tokens.

    One row per piece: the columns of :func:`tokenize_pieces` with
    ``sequence_id`` and ``offset``.  A sequence's tokens are its pieces' ids in
    order of ``offset``; what is missing to ``capacity`` is padding.  Every
    token lies in exactly one piece.  Rows with the same ``doc_id`` are packed
    each for itself; an empty table gives no rows.
    """
    return place_pieces(tokenize_pieces(docs, vocabulary_json, capacity), packing_tasks(docs, capacity), capacity)
