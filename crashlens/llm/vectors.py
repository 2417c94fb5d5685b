"""Vectors as integers, and exact sums over groups of them.

Clustering and compression compare squared distances.  With whole numbers these
are exact, so results don't depend on how the rows are spread over tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

PIECE = 1 << 14


def integer_vectors(column: pa.Array, scale: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(rows, edges, values): ``floor(scale * x)`` of the vectors that hold only finite numbers.

    Vector ``rows[i]`` is ``values[edges[i]:edges[i + 1]]``.  A NULL vector, or one
    with a component that is NULL, NaN or infinite, is left out.
    """
    column = column.cast(pa.large_list(pa.float64()))
    edges = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    numbers = column.values.slice(edges[0], edges[-1] - edges[0]).to_numpy(zero_copy_only=False)  # NULL reads as NaN
    lengths = np.diff(edges)
    owner = np.repeat(np.arange(len(column)), lengths)
    kept = column.is_valid().to_numpy(zero_copy_only=False)
    kept[owner[~np.isfinite(numbers)]] = False
    values = np.floor(numbers[kept[owner]] * scale)
    if len(values) and np.abs(values).max() >= 2**31:
        raise ValueError(f"vectors with components of {2**31 // scale} and more are not supported")
    return np.flatnonzero(kept), np.concatenate([[0], np.cumsum(lengths[kept])]), values.astype(np.int64)


def check_range(vectors: np.ndarray, terms: int) -> None:
    """Fails if a sum of ``terms`` squared differences between such vectors might not fit 64 bits."""
    limit = isqrt((2**63 - 1) // max(terms, 1)) // 2
    if vectors.size and np.abs(vectors).max() > limit:
        raise ValueError(f"a vector has a scaled component beyond {limit}; squared distances would not fit 64 bits")


def sums_by_group(vectors: np.ndarray, groups: np.ndarray, count: int) -> np.ndarray:
    """Per group 0 to ``count`` - 1: its number of vectors, then their sum."""
    totals = np.zeros((count, vectors.shape[1] + 1), np.int64)
    if len(groups):
        order = np.argsort(groups, kind="stable")
        found, first = np.unique(groups[order], return_index=True)
        totals[found, 0] = np.diff(np.append(first, len(groups)))
        totals[found, 1:] = np.add.reduceat(vectors[order], first)
    return totals


def added_up(df: DataFrame, part: Callable[[pa.RecordBatch], np.ndarray], shape: tuple[int, ...]) -> np.ndarray:
    """The sum over all batches of ``part(batch)``, an array of whole numbers of this shape.

    Each task hands on one array, so what is shuffled doesn't grow with the rows.  It goes in
    pieces, which are added up in several tasks.
    """
    size = int(np.prod(shape))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape, np.int64)
        for batch in batches:
            total += part(batch)
        filled = [i for i in range(0, size, PIECE) if total.ravel()[i:i + PIECE].any()]
        yield pa.RecordBatch.from_arrays([pa.array(filled, pa.int64()), pa.array([pa.compress(total.ravel()[i:i + PIECE].tobytes(), "zstd", asbytes=True) for i in filled], pa.binary())],
                                         names=["place", "piece"])

    def add_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for place, piece in zip(*(c.to_pylist() for c in batch.columns)):
                piece = pa.decompress(piece, 8 * min(PIECE, size - place), "zstd", asbytes=True)
                totals[place] = totals.get(place, 0) + np.frombuffer(piece, np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(list(totals), pa.int64()), pa.array([t.tobytes() for t in totals.values()], pa.binary())],
                                         names=["place", "piece"])

    found = df.mapInArrow(add, "place long, piece binary").repartition("place").mapInArrow(add_pieces, "place long, piece binary").collect()
    out = np.zeros(size, np.int64)
    for place, piece in found:
        out[place:place + PIECE] = np.frombuffer(piece, np.int64)
    return out.reshape(shape)
