"""Compresses vectors to a few hexadecimal digits by product quantisation, in whole numbers.

A vector is cut into parts, and each part is replaced by the nearest entry of its
position's codebook.  Parts and entries are first filled up with zeros and put
through a Walsh-Hadamard transform, which multiplies squared distances by the part's
length.  The coefficients are then compared one by one in order of sequency (sign
changes, so slow movements come first); an entry is out once its sum so far exceeds the whole
distance to a better one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.llm.storage import stored
from crashlens.llm.vectors import added_up, check_range, integer_vectors, sums_by_group
from crashlens.llm.words import binary_column


@dataclass
class CompressedVectors:
    """The vectors' codes and squared errors, and the codebooks (part x entry x component)."""

    codes: DataFrame  # vec_id, label, code, error
    codebooks: np.ndarray


def compress_vectors(vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6, scale: int = 4096) -> CompressedVectors:
    """Learns codebooks from all rows of ``vec_id``, ``embedding`` and ``label``, and encodes each.

    Components are ``floor(scale * x)``.  A codebook starts as the parts of the vectors with
    the smallest ``vec_id`` (NULL last, equal ids by components).  Each round assigns all
    parts to their nearest entry, the lower one if two are equally near, and moves the entries
    to the rounded-down means; unused entries stay.  NULL vectors and those with a component
    that is NULL or not finite are left out.  Shorter vectors count as continued with zeros,
    up to a multiple of ``parts``.  With fewer vectors than ``entries``, codebooks are shorter.
    Repeated rows count each time.  Other columns are ignored.
    """
    def scaled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, edges, values = integer_vectors(batch.column("embedding"), scale)
            kept = batch.select(["vec_id", "label"]).take(pa.array(rows))
            yield pa.RecordBatch.from_arrays([*kept.columns, binary_column(values.astype("<i4"), edges)], names=["vec_id", "label", "vector"])

    label = vectors.schema["label"].dataType.simpleString()
    source = vectors.select(F.col("vec_id").cast("long"), "label", "embedding")
    whole = stored(source.mapInArrow(scaled, f"vec_id long, label {label}, vector binary"), "scaled_vectors", "zstd")
    width = -(-((whole.agg(F.max(F.octet_length("vector"))).first()[0] or 0) // 4) // parts)  # of a part
    smallest = whole.select("vec_id", "vector").orderBy(F.col("vec_id").asc_nulls_last(), "vector").limit(entries).toArrow()
    books = _parts(smallest.column("vector").combine_chunks(), parts, width).swapaxes(0, 1)

    def used(batch: pa.RecordBatch) -> np.ndarray:
        cut = _parts(batch.column("vector"), parts, width)
        nearest, _ = nearest_entries(cut, books)
        return sums_by_group(cut.reshape(-1, width), (nearest + np.arange(parts) * books.shape[1]).ravel(), parts * books.shape[1])

    for _ in range(rounds if books.size else 0):
        sums = added_up(whole, used, (parts * books.shape[1], width + 1)).reshape(parts, -1, width + 1)
        books = np.where(sums[..., :1] > 0, sums[..., 1:] // np.maximum(sums[..., :1], 1), books)

    digits = max(2, len(f"{entries - 1:x}"))
    written = np.array([f"{i:0{digits}x}" for i in range(entries)])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nearest, errors = nearest_entries(_parts(batch.column("vector"), parts, width), books)
            codes = ["".join(row) for row in written[nearest].tolist()]
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("label"), pa.array(codes, pa.string()), pa.array(errors.sum(1))],
                                             names=["vec_id", "label", "code", "error"])

    return CompressedVectors(whole.mapInArrow(encode, f"vec_id long, label {label}, code string, error long"), books)


def nearest_entries(cut: np.ndarray, books: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(entry, squared distance) of each part's nearest entry; ``cut`` is vector x part x component."""
    vectors, parts, width = cut.shape
    nearest, errors = np.zeros((vectors, parts), np.int64), np.zeros((vectors, parts), np.int64)
    length = 1 << max(width - 1, 0).bit_length()
    for part in range(parts if vectors and width else 0):
        check_range(cut[:, part], length**3)
        found, book = walsh_hadamard(cut[:, part], length), walsh_hadamard(books[part], length)
        sums = (found[:, :1] - book[:, 0]) ** 2
        likely = sums.argmin(1)
        bound = ((found - book[likely]) ** 2).sum(1)
        # Pairs of a vector and an entry still in question, by vector and then by entry.
        rows, entries = np.nonzero(sums <= bound[:, None])
        sums = sums[rows, entries]
        for place in range(1, length):
            sums += (found[rows, place] - book[entries, place]) ** 2
            left = sums <= bound[rows]
            rows, entries, sums = rows[left], entries[left], sums[left]
        first = np.flatnonzero(np.diff(rows, prepend=-1))  # no vector loses all its entries
        least = np.minimum.reduceat(sums, first)
        best = np.flatnonzero(sums == least[rows])
        best = best[np.diff(rows[best], prepend=-1) > 0]
        nearest[:, part], errors[:, part] = entries[best], least // length
    return nearest, errors


def walsh_hadamard(rows: np.ndarray, length: int) -> np.ndarray:
    """The transform of each row, filled up with zeros to ``length`` (a power of two), in order of sequency."""
    out = np.zeros((len(rows), length), np.int64)
    out[:, :rows.shape[1]] = rows
    step = 1
    while step < length:
        pairs = out.reshape(len(rows), -1, 2, step)
        out = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], 2).reshape(len(rows), length)
        step *= 2
    return out[:, _sequency_order(length)]


def _sequency_order(length: int) -> np.ndarray:
    """Places of the transform's coefficients by the number of sign changes of their row of the matrix."""
    bits = length.bit_length() - 1
    order = []
    for changes in range(length):
        gray = changes ^ changes >> 1
        order.append(int(f"{gray:0{bits}b}"[::-1], 2) if bits else 0)
    return np.array(order)


def _parts(column: pa.Array, parts: int, width: int) -> np.ndarray:
    """Stored vectors as vector x part x component."""
    found = column.to_pylist()
    size = parts * width
    return np.frombuffer(b"".join(v.ljust(4 * size, b"\0") for v in found), "<i4").reshape(len(found), parts, width).astype(np.int64)
