"""Vectorised access to the text of an Arrow batch.

Documents are handled as slices of one UTF-8 buffer, so numpy finds and hashes
the words of many documents at once.  Batches are cut into blocks of a few
megabytes, which bounds the temporaries however long a batch is.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

BLOCK_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_C_LIBRARY = ctypes.CDLL(None)
_SPACES = np.zeros(256, bool)
_SPACES[[9, 10, 11, 12, 13, 32]] = True


def text_blocks(column: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yields (first row, last row, bytes, offsets) of runs of rows of about ``limit`` bytes.

    A longer document is a run of its own.  NULL reads as an empty text.
    """
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if len(column) == 0:
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    low = 0
    while low < len(column):
        high = max(low + 1, int(np.searchsorted(offsets, offsets[low] + limit, "right")) - 1)
        yield low, high, data[offsets[low]:offsets[high]], offsets[low:high + 1] - offsets[low]
        low = high
    give_back_memory()


def give_back_memory() -> None:
    """Spark keeps Python workers for later tasks, so free memory goes back to the system after each batch."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()
    if hasattr(_C_LIBRARY, "malloc_trim"):  # GNU systems; others return free memory on their own
        _C_LIBRARY.malloc_trim(0)


def binary_column(values: np.ndarray, edges: np.ndarray) -> pa.Array:
    """One binary value per pair of neighbouring edges, which count elements of ``values``."""
    edges = np.ascontiguousarray(edges, np.int64) * values.itemsize
    buffers = [None, pa.py_buffer(edges), pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.large_binary(), len(edges) - 1, buffers).cast(pa.binary())


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(starts, ends, first word of each document) of the words between ASCII white space.

    The last array has one more entry than there are documents.
    """
    inside = ~_SPACES[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    cuts = offsets[:-1][np.diff(offsets) > 0]
    begins[cuts] = inside[cuts]
    finishes = inside.copy()
    finishes[:-1] &= ~inside[1:]
    finishes[cuts[1:] - 1] = inside[cuts[1:] - 1]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(finishes) + 1, np.searchsorted(starts, offsets)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all 64 output bits."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(32))


_powers = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def _powers_up_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers
    if len(_powers[0]) < n:
        ups = np.full(n, _BASE, np.uint64)
        downs = np.full(n, _INVERSE, np.uint64)
        ups[0] = downs[0] = 1
        _powers = np.cumprod(ups), np.cumprod(downs)
    return _powers


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the byte spans ``data[starts[i]:ends[i]]``, which must not overlap
    and must be in order.  Equal bytes give equal hashes in every process."""
    out = np.empty(len(starts), np.uint64)
    low = 0
    while low < len(starts):
        high = max(low + 1, int(np.searchsorted(ends, starts[low] + BLOCK_BYTES, "right")))
        first, last = int(starts[low]), int(ends[high - 1])
        if last - first > BLOCK_BYTES:  # one very long span
            out[low] = xxhash.xxh64_intdigest(data[first:last].tobytes())
        else:
            ups, downs = _powers_up_to(last - first + 1)
            sums = np.zeros(last - first + 1, np.uint64)
            np.cumsum((data[first:last].astype(np.uint64) + np.uint64(1)) * ups[:last - first], out=sums[1:])
            out[low:high] = (sums[ends[low:high] - first] - sums[starts[low:high] - first]) * downs[starts[low:high] - first]
        low = high
    return mixed(out)


def hash_runs(hashes: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """One hash for each run ``hashes[first[i]:last[i] + 1]``, however long or overlapping the runs are."""
    ups, downs = _powers_up_to(len(hashes) + 1)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed(hashes) * ups[:len(hashes)], dtype=np.uint64)])
    return mixed((sums[last + 1] - sums[first]) * downs[first] + (last - first).astype(np.uint64))
