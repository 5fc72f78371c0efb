"""Near-duplicate embeddings by a subspace pigeonhole join.

Two unit vectors of cosine ``c`` are ``sqrt(2 - 2c)`` apart.  Vectors are
rotated and cut into blocks of few dimensions.  If a pair is near, at least one
block holds no more than its proportional part of the squared distance.  So each
block is range-joined on its own with that smaller budget, and the candidates
are verified exactly on the original vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopsnap.llm.components import connected_components
from shopsnap.llm.tables import join_small
from shopsnap.session import materialize

#: Dimensions per block.
BLOCK_DIMS = 16
#: Vectors of one cell that a task joins at once; fuller cells are split.
CHUNK_ROWS = 2048
#: Allowance for rounding in the search; the verification has none.
_SLACK = 1e-5
_VERIFY_ROWS = 1 << 16


@lru_cache(maxsize=8)
def _rotation(dims: int) -> np.ndarray:
    """A random rotation, the same in every task."""
    q, r = np.linalg.qr(np.random.default_rng(dims).standard_normal((dims, dims)))
    return q * np.sign(np.diag(r))


def _blocks(dims: int) -> list[slice]:
    return [slice(at, min(at + BLOCK_DIMS, dims)) for at in range(0, dims, BLOCK_DIMS)]


def _rotated(vectors: np.ndarray) -> np.ndarray:
    """Unit vectors, rotated.

    Unlike a matrix product, ``einsum`` gives a row the same result to the last
    bit whatever rows surround it, so all tasks agree on a pair's block.
    """
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return np.einsum("ij,jk->ik", unit, _rotation(vectors.shape[1]))


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Equally long lists of numbers as a matrix."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _cells(vectors: DataFrame, reach: float) -> DataFrame:
    """Per vector and block, the ``cell`` of the block's first coordinate.

    A cell is as wide as the block's budget, so near vectors lie in the same or
    in neighbouring cells.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = np.array([len(e) for e in batch.column("embedding")])
            for dims in np.unique(lengths):
                own = batch.filter(pa.array(lengths == dims))
                turned = _rotated(_matrix(own.column("embedding")))
                for i, block in enumerate(_blocks(int(dims))):
                    width = reach * np.sqrt((block.stop - block.start) / dims) * (1 + _SLACK)
                    cell = np.floor(turned[:, block.start] / width).astype(np.int32)
                    yield pa.RecordBatch.from_arrays(
                        [own.column("id"), own.column("space"), pa.array(np.full(len(own), i, np.int32)), pa.array(cell)],
                        ["id", "space", "block", "cell"],
                    )

    return vectors.select("id", "space", "embedding").mapInArrow(run, "id long, space string, block int, cell int")


def _near_pairs(left: np.ndarray, right: np.ndarray, same: bool, block: int, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows with at least the given cosine that this block is responsible for.

    Every near pair belongs to the block with the smallest part of its budget,
    so it is found once although several blocks may propose it.
    """
    dims = left.shape[1]
    blocks = _blocks(dims)
    budgets = np.array([(b.stop - b.start) / dims for b in blocks]) * (2 - 2 * cosine)
    a, b = _rotated(left), _rotated(right)
    own = blocks[block]
    x, y = a[:, own].astype(np.float32), b[:, own].astype(np.float32)
    apart = (x**2).sum(1)[:, None] + (y**2).sum(1)[None, :] - 2 * x @ y.T
    i, j = np.nonzero(apart <= budgets[block] + _SLACK)
    if same:
        i, j = i[i < j], j[i < j]
    kept = []
    unit_left, unit_right = (v / np.linalg.norm(v, axis=1, keepdims=True) for v in (left, right))
    for at in range(0, len(i), _VERIFY_ROWS):
        p, q = i[at : at + _VERIFY_ROWS], j[at : at + _VERIFY_ROWS]
        near = np.einsum("ij,ij->i", unit_left[p], unit_right[q]) >= cosine
        p, q = p[near], q[near]
        parts = np.stack([((a[p, s] - b[q, s]) ** 2).sum(axis=1) for s in blocks], axis=1) / budgets
        kept.append((p[(first := parts.argmin(axis=1) == block)], q[first]))
    return tuple(np.concatenate(k) if k else np.empty(0, np.int64) for k in (list(zip(*kept)) or ((), ())))


def _forest(n: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """For every row, the smallest row it is connected to."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[i], root[j])
        after = root.copy()
        np.minimum.at(after, i, low)
        np.minimum.at(after, j, low)
        after = after[after]
        if np.array_equal(after, root):
            return root
        root = after


def near_duplicates(embeddings: DataFrame, cosine: float = 0.93) -> DataFrame:
    """Link embeddings of equal, non-null ``label`` with at least the given cosine.

    Returns ``vec_id``; ``n_links``, the number of other vectors linked
    directly; ``component_id``, the smallest ``vec_id`` that links reach; and
    ``kept``, whether the vector is that one.  Vectors that are null, empty,
    zero or hold null or non-finite numbers, and those without a label, link
    with nothing; vectors of different length neither.  Other columns are
    ignored.

    Equal vectors are searched once.  A cell with many vectors is split into
    chunks, and tasks join two chunks each; they return link counts and a
    spanning forest, never all pairs.
    """
    numbers = F.col("embedding").cast("array<double>")
    usable = F.coalesce(
        F.col("label").isNotNull()
        & F.forall(numbers, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists(numbers, lambda x: x != 0),
        F.lit(False),
    )
    rows = embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), "label", numbers.alias("embedding"), usable.alias("usable"))
    space = F.concat_ws(":", F.size("embedding"), F.col("label").cast("string"))
    known = rows.where("usable").select("vec_id", space.alias("space"), "embedding")
    vectors = materialize(known.groupBy("space", "embedding").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")))

    reach = float(np.sqrt(2 - 2 * cosine))
    cells = materialize(_cells(vectors, reach))
    sizes = cells.groupBy("space", "block", "cell").agg(F.ceil(F.count("*") / CHUNK_ROWS).cast("int").alias("chunks"))
    ahead = sizes.select("space", "block", (F.col("cell") - 1).alias("cell"), F.col("chunks").alias("chunks_ahead"))
    behind = sizes.select("space", "block", (F.col("cell") + 1).alias("cell"), F.col("chunks").alias("chunks_behind"))
    cell = ["space", "block", "cell"]
    reachable = sizes.join(ahead, cell, "left").join(behind, cell, "left").fillna(0)
    chunk = F.pmod(F.xxhash64("id"), F.col("chunks")).cast("int")
    placed = join_small(cells, reachable, cell).withColumn("chunk", chunk)

    def meetings(n, make):
        return F.when(n > 0, F.transform(F.sequence(F.lit(0), n - 1), make)).otherwise(F.array().cast("array<struct<cell:int,a:int,next:boolean,b:int,right:boolean>>"))

    def meeting(cell, a, following, b, right):
        return F.struct(cell.alias("cell"), a.alias("a"), F.lit(following).alias("next"), b.alias("b"), right.alias("right"))

    own = F.col("chunk")
    met = F.concat(
        meetings(F.col("chunks"), lambda k: meeting(F.col("cell"), F.least(own, k), False, F.greatest(own, k), own > k)),
        meetings(F.col("chunks_ahead"), lambda k: meeting(F.col("cell"), own, True, k, F.lit(False))),
        meetings(F.col("chunks_behind"), lambda k: meeting(F.col("cell") - 1, k, True, own, F.lit(True))),
    )
    dealt = placed.select("id", "space", "block", F.explode(met).alias("m")).select("id", "space", "block", "m.*")
    sent = dealt.join(vectors.select("id", "copies", "embedding"), "id")

    def join_chunks(table: pa.Table) -> pa.Table:
        first = table.slice(0, 1).to_pylist()[0]
        table = table.sort_by("id")
        same = not first["next"] and first["a"] == first["b"]
        side = np.array(table.column("right").to_pylist())
        ids, copies = (table.column(c).to_numpy() for c in ("id", "copies"))
        vectors = _matrix(table.column("embedding"))
        left, right = (np.arange(len(ids)),) * 2 if same else (np.flatnonzero(~side), np.flatnonzero(side))
        linked = np.zeros(len(ids), np.int64)
        i = j = np.empty(0, np.int64)
        if len(left) and len(right):
            i, j = _near_pairs(vectors[left], vectors[right], same, first["block"], cosine)
            i, j = left[i], right[j]
            np.add.at(linked, i, copies[j])
            np.add.at(linked, j, copies[i])
        root = ids[_forest(len(ids), i, j)]
        some = linked > 0
        return pa.table({"id": ids[some], "linked": linked[some], "root": root[some]})

    found = materialize(
        sent.groupBy("space", "block", "cell", "a", "next", "b").applyInArrow(join_chunks, "id long, linked long, root long")
    )
    counts = found.groupBy("id").agg(F.sum("linked").alias("linked"))
    parts = connected_components(found.select("id", "root")).withColumnRenamed("node", "id")
    placed_ids = vectors.join(counts, "id", "left").join(parts, "id", "left")
    result = placed_ids.select(
        "space",
        "embedding",
        (F.coalesce("linked", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "id").alias("component_id"),
    )
    linked = known.join(result, ["space", "embedding"]).select("vec_id", "n_links", "component_id")
    alone = rows.where("not usable").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.unionByName(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
