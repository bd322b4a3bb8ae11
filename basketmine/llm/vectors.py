"""Embedding columns as numpy matrices, a batch at a time."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def finite_rows(vectors: pa.Array) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
    """Which rows hold only finite numbers, and those rows' values by length.

    The second part has, per vector length, the row numbers and their matrix.
    Rows that are null, or hold a null, infinity or NaN, are in neither.
    """
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    length = pc.list_value_length(vectors).fill_null(-1).to_numpy(zero_copy_only=False)
    parent = pc.list_parent_indices(vectors).to_numpy(zero_copy_only=False)
    values = pc.list_flatten(vectors)
    gaps = pc.is_null(values).to_numpy(zero_copy_only=False)
    values = values.fill_null(0).to_numpy(zero_copy_only=False)
    good = length >= 0
    good[parent[gaps | ~np.isfinite(values)]] = False
    first = np.concatenate([[0], np.cumsum(np.maximum(length, 0))])
    by_length = []
    for size in np.unique(length[good]):
        at = np.flatnonzero(good & (length == size))
        by_length.append((at, values[first[at][:, None] + np.arange(size)]))
    return good, by_length
