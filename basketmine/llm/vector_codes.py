"""Embeddings compressed to one code per part, with codebooks learned from all rows.

Components become whole numbers, so every distance and mean is exact and the
result does not depend on how rows are dealt to tasks.  A vector is cut into
``PARTS`` equal parts; each part's codebook is refined ``ROUNDS`` times by
assigning every row's part to its nearest entry and moving the entries to the
means.

Most entries are too far from a part to matter, and neighbours share which.
Space is therefore cut into a coarse grid.  The first time a task meets a grid
cell it keeps the entries that can be nearest to some point of the cell: those
whose smallest distance to the cell's box does not exceed the smallest of all
entries' largest distances.  The cell's hash recalls them afterwards, and only
they are evaluated exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketmine.llm.vectors import finite_rows
from basketmine.llm.words import mix
from basketmine.session import broadcast_if_small

SCALE = 4096
PARTS = 8
ENTRIES = 16
ROUNDS = 6
# Side of a grid cell, as a power of two of the scaled components.
CELL_BITS = 9
# Cells remembered by a task for one part; beyond it starts anew.
CELLS = 200_000
# Distances between components up to this size fit a long; others are computed with unbounded integers.
SAFE = 2**24
LABEL_ROWS = 200_000
LONGEST = 2**63 - 1


def scaled(matrix: np.ndarray) -> np.ndarray:
    """floor(4096 * x), exactly: as longs, or as Python integers where those could overflow."""
    matrix = np.floor(matrix.astype(np.float64) * SCALE)
    if np.abs(matrix).max(initial=0) < SAFE:
        return matrix.astype(np.int64)
    return np.array([[int(x) for x in row] for row in matrix.tolist()], object).reshape(matrix.shape)


class Codebook:
    """The entries of one part and the grid cells met so far."""

    def __init__(self, entries: list[list[int]]):
        self.small = max((abs(x) for e in entries for x in e), default=0) < SAFE
        self.entries = np.array(entries, np.int64 if self.small else object).reshape(len(entries), -1)
        self.cells: dict[int, int] = {}
        self.near = np.zeros((0, len(entries)), bool)

    def _near_cells(self, corner: np.ndarray) -> np.ndarray:
        """Per cell with its lowest corner, the entries that can be nearest to a point in it."""
        low = corner[:, None, :] - self.entries[None]
        high = low + (1 << CELL_BITS) - 1
        smallest = np.maximum(np.maximum(low, -high), 0)
        largest = np.maximum(np.abs(low), np.abs(high))
        return (smallest**2).sum(2) <= (largest**2).sum(2).min(1, keepdims=True)

    def _candidates(self, points: np.ndarray) -> np.ndarray:
        cell = points >> CELL_BITS
        key = np.zeros(len(points), np.uint64)
        for column in cell.T:
            key = mix(key + column.astype(np.uint64) + np.uint64(1))
        keys, first, inverse = np.unique(key, return_index=True, return_inverse=True)
        if len(self.cells) + len(keys) > CELLS:
            self.cells, self.near = {}, self.near[:0]
        at = np.array([self.cells.get(k, -1) for k in keys.tolist()], np.int64)
        new = np.flatnonzero(at < 0)
        if len(new):
            at[new] = len(self.near) + np.arange(len(new))
            self.cells.update(zip(keys[new].tolist(), at[new].tolist()))
            self.near = np.concatenate([self.near, self._near_cells(cell[first[new]] << CELL_BITS)])
        return self.near[at][inverse]

    def assign(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index of and squared distance to each point's nearest entry; ties go to the lower index."""
        exact = points.dtype != object and self.small
        candidates = self._candidates(points) if exact else np.ones((len(points), len(self.entries)), bool)
        best = np.zeros(len(points), np.int64)
        distance = np.full(len(points), -1, np.int64 if exact else object)
        for k, entry in enumerate(self.entries):
            at = np.flatnonzero(candidates[:, k])
            gap = points[at] - entry
            gap = (gap * gap).sum(1)
            closer = (distance[at] < 0) | (gap < distance[at])
            best[at[closer]], distance[at[closer]] = k, gap[closer]
        return best, distance


def _parts(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Per batch, the usable rows' numbers and their scaled vectors."""
    for batch in batches:
        for at, matrix in finite_rows(batch.column("embedding"))[1]:
            if matrix.shape[1] == size:
                yield batch, at, scaled(matrix)


def _sums(codebooks: list[list[list[int]]], size: int):
    """Task that adds up the parts assigned to each entry."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        books = [Codebook(entries) for entries in codebooks]
        width = size // PARTS
        count = np.zeros((PARTS, ENTRIES), np.int64)
        total = np.zeros((PARTS, ENTRIES, width), object)
        for _, _, points in _parts(batches, size):
            for p, book in enumerate(books):
                part = points[:, p * width : (p + 1) * width]
                best, _ = book.assign(part)
                for k in np.unique(best):
                    rows = part[best == k]
                    count[p, k] += len(rows)
                    total[p, k] += rows.sum(0)
        p, k, d = np.nonzero(np.repeat(count[:, :, None], width, 2))
        yield pa.RecordBatch.from_pydict(
            {
                "part": p.astype(np.int32),
                "entry": k.astype(np.int32),
                "at": d.astype(np.int32),
                "n": count[p, k],
                "total": [str(x) for x in total[p, k, d]],
            },
            pa.schema([("part", pa.int32()), ("entry", pa.int32()), ("at", pa.int32()), ("n", pa.int64()), ("total", pa.string())]),
        )

    return run


def _codes(codebooks: list[list[list[int]]], size: int):
    """Task that gives each row its code and error."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        books = [Codebook(entries) for entries in codebooks]
        width = size // PARTS
        for batch, at, points in _parts(batches, size):
            code = np.zeros((len(at), PARTS), np.uint8)
            error = 0
            for p, book in enumerate(books):
                code[:, p], distance = book.assign(points[:, p * width : (p + 1) * width])
                error = error + distance
            kept = batch.take(pa.array(at))
            error = pa.array(np.minimum(error, LONGEST).astype(np.int64))
            yield pa.RecordBatch.from_arrays(
                [kept.column("vec_id"), kept.column("label"), pa.array([c.tobytes().hex() for c in code], pa.string()), error],
                ["vec_id", "label", "code", "error"],
            )

    return run


def first_entries(vectors: DataFrame) -> tuple[list[list[list[int]]], int]:
    """Codebooks made of the usable vectors with the smallest ids, and the vectors' length."""
    # NaN counts as larger than infinity.
    usable = vectors.where(f"size(embedding) > 0 and size(embedding) % {PARTS} = 0 and forall(embedding, x -> abs(x) < double('infinity'))")
    smallest = usable.orderBy("vec_id", "embedding")
    first = smallest.first()
    if first is None:
        return [[] for _ in range(PARTS)], 0
    size = len(first["embedding"])
    rows = smallest.where(F.size("embedding") == size).limit(ENTRIES).collect()
    matrix = scaled(np.array([r["embedding"] for r in rows], np.float64))
    return [[[int(x) for x in row] for row in part] for part in np.split(matrix, PARTS, 1)], size


def learn_codebooks(vectors: DataFrame) -> tuple[list[list[list[int]]], int]:
    """Entries by part after ``ROUNDS`` rounds; entries that nothing is assigned to stay as they are."""
    codebooks, size = first_entries(vectors)
    for _ in range(ROUNDS if size else 0):
        sums = vectors.mapInArrow(_sums(codebooks, size), "part int, entry int, at int, n long, total string")
        # One row per component of the codebooks, whatever the number of vectors.
        sums = sums.groupBy("part", "entry", "at").agg(F.sum("n").alias("n"), F.sum(F.col("total").cast("decimal(38,0)")).alias("total"))
        for r in sums.collect():
            codebooks[r["part"]][r["entry"]][r["at"]] = int(r["total"]) // r["n"]
    return codebooks, size


def encode(vectors: DataFrame) -> DataFrame:
    """Learn codebooks from ``vectors`` (vec_id, embedding, label) and encode each of them.

    Returns (vec_id, code, error, label_error, codebooks): two hex digits per
    part, the squared distance to the entries taken, its sum over all rows
    with the same label (nulls together), and the codebooks as numbers by
    part, entry and position, joined by commas.

    Rows are left out if their vector is null, holds a null, NaN or infinity,
    or has another length than the vector with the smallest id, which must be
    a multiple of ``PARTS``.  With fewer than ``ENTRIES`` rows the codebooks
    are as much shorter.  An error beyond a long becomes the largest long.
    """
    vectors = vectors.select("vec_id", "embedding", "label")
    codebooks, size = learn_codebooks(vectors)
    label = vectors.schema["label"].dataType.simpleString()
    schema = f"vec_id long, label {label}, code string, error long"
    coded = vectors.mapInArrow(_codes(codebooks, size), schema)
    total = F.least(F.sum(F.col("error").cast("decimal(20,0)")), F.lit(LONGEST)).cast("long")
    totals = coded.groupBy("label").agg(total.alias("label_error")).withColumnRenamed("label", "of")
    totals, _ = broadcast_if_small(totals, LABEL_ROWS)
    text = ",".join(str(x) for part in codebooks for entry in part for x in entry)
    return coded.join(totals, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", "code", "error", "label_error", F.lit(text).alias("codebooks")
    )
