"""Near-duplicate embeddings: every pair of vectors at or above a cosine.

Each vector is scaled to length 1 and rounded to signed 8-bit steps; the length
of what rounding took away is kept as its error.  Vectors are dealt evenly into
blocks, and each pair of blocks is a tile: one matrix product of its 8-bit
codes gives all its cosines to within the two vectors' errors.  A pair that
lies above the threshold by more than that is linked, one that lies below by
more than that is not, and only the few in between are computed again from the
full vectors in double precision.  So the result is exact.

All tiles cost the same whatever the vectors are, so a vector that a third of
all rows repeat slows nothing down.  A tile reports how many links each vector
has and a tree that spans each linked group, never the pairs themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketmine.llm.components import components
from basketmine.llm.storage import stored
from basketmine.llm.vectors import finite_rows

MIN_COSINE = 0.9
# Vectors of a block at most; a tile of two full blocks takes a core about half a minute.
BLOCK_ROWS = 65_536
# Smaller tables are still cut into so many blocks, to keep a cluster busy.
MIN_BLOCKS = 6
# Rows and columns compared at once: bounds the memory for a tile's cosines.
STRIP = 2048
STEPS = 127
# Rounding of the errors and products themselves.
SLACK = 1e-6

PREPARED = "vec_id long, block int, size int, code binary, error double, vector binary"
LINKS = "vec_id long, n_links long, root long"


def _unit(matrix: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1; none may be zero."""
    matrix = matrix / np.abs(matrix).max(1, keepdims=True).astype(np.float64)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _prepare(n_blocks: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("vec_id").to_numpy(zero_copy_only=False)
            for at, matrix in finite_rows(batch.column("embedding"))[1]:
                some = matrix.any(1)
                at, matrix = at[some], matrix[some]
                if not len(at):
                    continue
                unit = _unit(matrix)
                code = np.rint(unit * STEPS).astype(np.int8)
                error = np.linalg.norm(unit - code / STEPS, axis=1)
                own = ids[at].astype(np.int64)
                block = (own.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)) % np.uint64(n_blocks)
                yield pa.RecordBatch.from_pydict(
                    {
                        "vec_id": own,
                        "block": block.astype(np.int32),
                        "size": np.full(len(at), unit.shape[1], np.int32),
                        "code": [c.tobytes() for c in code],
                        "error": error,
                        "vector": [v.tobytes() for v in matrix],
                    }
                )

    return run


def _join_groups(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merge the groups of rows a[i] and b[i]; ``root`` names each row's group by its smallest row."""
    while len(a):
        a, b = root[a], root[b]
        apart = a != b
        a, b = a[apart], b[apart]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while True:
            above = root[root]
            if np.array_equal(above, root):
                break
            root[:] = above


class _Side:
    """One block's vectors of one length."""

    def __init__(self, rows: pa.Table, kind: str):
        self.ids = rows["vec_id"].to_numpy()
        self.error = rows["error"].to_numpy()
        size = rows["size"][0].as_py() if len(rows) else 0
        read = lambda name, kind: np.frombuffer(b"".join(rows[name].to_pylist()), kind).reshape(len(rows), size)
        # Products of 8-bit codes are whole numbers that these types hold exactly.
        self.code = read("code", np.int8).astype(np.float32 if size <= 1024 else np.float64)
        self.unit = _unit(read("vector", kind)) if size else np.zeros((0, 0))


def _linked(left: _Side, right: _Side, rows: slice, cols: slice, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """The pairs of a strip at or above ``cosine``."""
    product = left.code[rows] @ right.code[cols].T
    e, f = left.error[rows], right.error[cols]
    widest = f.max()
    lowest = (cosine - SLACK - e - widest - 3 * e * widest) * STEPS**2
    i, j = np.nonzero(product >= lowest[:, None].astype(product.dtype))
    value = product[i, j] / STEPS**2
    bound = e[i] + f[j] + 3 * e[i] * f[j] + SLACK
    sure = value - bound >= cosine
    close = np.flatnonzero(~sure & (value + bound >= cosine))
    for part in np.array_split(close, len(close) // 100_000 + 1):
        exact = np.einsum("nd,nd->n", left.unit[rows][i[part]], right.unit[cols][j[part]])
        sure[part[exact >= cosine]] = True
    return i[sure] + rows.start, j[sure] + cols.start


def _compare(left: _Side, right: _Side | None, cosine: float) -> pa.RecordBatch:
    """Links within ``left``, or between ``left`` and ``right``."""
    n = len(left.ids)
    ids = left.ids if right is None else np.concatenate([left.ids, right.ids])
    shift = 0 if right is None else n
    other = right or left
    links, root = np.zeros(len(ids), np.int64), np.arange(len(ids))
    for a in range(0, n, STRIP):
        for b in range(0 if right else a, len(other.ids), STRIP):
            i, j = _linked(left, other, slice(a, min(n, a + STRIP)), slice(b, min(len(other.ids), b + STRIP)), cosine)
            if right is None:
                i, j = i[i < j], j[i < j]
            j = j + shift
            links += np.bincount(i, minlength=len(ids)) + np.bincount(j, minlength=len(ids))
            _join_groups(root, i, j)
    found = np.flatnonzero(links)
    return pa.RecordBatch.from_pydict({"vec_id": ids[found], "n_links": links[found], "root": ids[root[found]]})


def _compare_tiles(cosine: float, kind: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = list(batches)
        if not held:
            return
        rows = pa.Table.from_batches(held)
        keys = rows.group_by(["low", "high", "size"]).aggregate([]).to_pylist()
        for key in keys:
            tile = rows.filter((pc.field("low") == key["low"]) & (pc.field("high") == key["high"]) & (pc.field("size") == key["size"]))
            side = lambda block: _Side(tile.filter(pc.field("block") == block), kind)
            left = side(key["low"])
            right = None if key["low"] == key["high"] else side(key["high"])
            if len(left.ids) and (right is None or len(right.ids)):
                yield _compare(left, right, cosine)

    return run


def near_duplicates(vectors: DataFrame, cosine: float = MIN_COSINE) -> DataFrame:
    """Per vector: how many others lie at or above ``cosine``, and its group.

    ``vectors`` is (vec_id, embedding).  Returns (vec_id, n_links,
    component_id, kept): the number of other vectors linked directly, the
    smallest vec_id reachable by links, and whether that is the vector itself.

    Vectors that are null, zero, or hold a null, NaN or infinity link with
    nothing, nor do vectors of different lengths or without an id.  Rows that
    share an id get one answer, with the links of all of them.
    """
    vectors = vectors.select("vec_id", "embedding")
    n = vectors.count()
    n_blocks = max(min(MIN_BLOCKS, n // 256 + 1), -(-n // BLOCK_ROWS))
    prepared = vectors.where("vec_id is not null").mapInArrow(_prepare(n_blocks), PREPARED)
    tiled = prepared.withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))))
    tiled = tiled.withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other"))
    # Tiles are numbered row by row of the upper triangle; each has a partition of its own.
    number = F.col("low").cast("long") * n_blocks - F.expr("low * (low - 1L) div 2") + F.col("high") - F.col("low")
    tiles = tiled.drop("other").repartitionById(n_blocks * (n_blocks + 1) // 2, number.cast("int"))
    kind = "float32" if vectors.schema["embedding"].dataType.elementType.typeName() == "float" else "float64"
    links = stored(tiles.mapInArrow(_compare_tiles(cosine, kind), LINKS), "vector-links")
    counts = links.groupBy("vec_id").agg(F.sum("n_links").alias("n_links"))
    groups = components(links.select("vec_id", "root")).withColumnRenamed("node", "vec_id")
    found = vectors.select("vec_id").join(counts, "vec_id", "left").join(groups, "vec_id", "left")
    return found.select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component", "vec_id").alias("component_id"),
    ).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
