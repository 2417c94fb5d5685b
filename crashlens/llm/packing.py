"""Packs tokenised documents into training sequences of a fixed length.

Packing needs only the lengths, and there are at most ``capacity`` different
ones.  So the plan is made from the histogram of lengths, whose size does not
depend on the corpus, and is then applied to all pieces in parallel:

1. Large lengths are sorted and cut into groups of equal cardinality; within a
   group they are rounded up to the group's largest (linear grouping).
2. The few rounded sizes are packed by a linear program over configurations,
   solved with column generation, and rounded to whole sequences.
3. Actual pieces take the places of the rounded ones.
4. Small pieces fill the gaps, largest first, each in the tightest gap that holds it.

A plan is a list of placements: runs of pieces of one length, by their rank
among the pieces of that length, and the sequences and offsets they get.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crashlens.llm.storage import stored
from crashlens.llm.tokens import encoder, forget_encoders
from crashlens.llm.words import binary_column, text_blocks

GROUPS = 96
SMALL_SHARE = 3  # pieces up to capacity / SMALL_SHARE are small

PIECES = T.StructType([
    T.StructField("doc_id", T.LongType()), T.StructField("piece", T.IntegerType()), T.StructField("start", T.LongType()),
    T.StructField("length", T.LongType()), T.StructField("ids", T.BinaryType()), T.StructField("part", T.IntegerType()), T.StructField("nth", T.LongType())])


def tokenized_pieces(docs: DataFrame, tokenizer: str, capacity: int = 4096, end_id: int = 1) -> DataFrame:
    """The documents' token ids with ``end_id`` after each document, cut into pieces of at most ``capacity``.

    ``tokenizer`` is a tokenizer file that every executor can read.  ``ids`` holds
    little-endian unsigned 32-bit integers.  A NULL text is an empty one, so it
    yields one piece with only ``end_id``.  A document that appears twice is packed twice.
    ``nth`` counts the earlier pieces of the same length in ``part``, the rows that one task cut.  It holds for
    the rows as written, so store them before they are packed.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, seen = TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
        for batch in batches:
            doc_ids = batch.column(0).to_numpy(zero_copy_only=False)
            missing = batch.column(0).is_null().to_numpy(zero_copy_only=False)
            for low, high, data, offsets in text_blocks(batch.column(1)):
                ids, begins = encoder(tokenizer).encode(data, offsets)
                ends = begins[1:] + np.arange(1, high - low + 1)
                ids = np.insert(ids, begins[1:], end_id).astype("<u4")
                begins = np.concatenate([[0], ends[:-1]])
                pieces = -(-(ends - begins) // capacity)
                row = np.repeat(np.arange(high - low), pieces)
                piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                start = piece * capacity
                length = np.minimum(capacity, (ends - begins)[row] - start)
                edges = np.append(begins[row] + start, len(ids))
                by_length = np.argsort(length, kind="stable")
                found, first, counts = np.unique(length[by_length], return_index=True, return_counts=True)
                nth = np.empty(len(length), np.int64)
                nth[by_length] = np.arange(len(length)) + np.repeat(seen[found] - first, counts)
                seen[found] += counts
                yield pa.RecordBatch.from_arrays([
                    pa.array(doc_ids[low:high][row], pa.int64(), mask=missing[low:high][row]),
                    pa.array(piece, pa.int32()), pa.array(start, pa.int64()), pa.array(length, pa.int64()),
                    binary_column(ids, edges), pa.array(np.full(len(row), part), pa.int32()), pa.array(nth)], names=PIECES.names)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECES)


def stored_pieces(docs: DataFrame, tokenizer: str, capacity: int = 4096, end_id: int = 1) -> DataFrame:
    """``tokenized_pieces``, written once to the shared folder and read back."""
    return stored(tokenized_pieces(docs, tokenizer, capacity, end_id), "packing", "zstd")


def assign_sequences(pieces: DataFrame, capacity: int = 4096) -> DataFrame:
    """Replaces ``part`` and ``nth`` of stored pieces by their ``sequence_id`` and ``offset``.

    Sequences are filled without gaps from offset 0 and hold at most ``capacity`` tokens.  A piece's rank among
    those of its length follows from ``nth`` and the sizes of the parts before its own, so pieces are neither
    sorted nor gathered by length.
    """
    counts = np.zeros(capacity + 1, np.int64)
    for length, count in pieces.groupBy("length").count().collect():  # at most ``capacity`` rows
        counts[length] = count
    placements = plan_sequences(counts)
    if not len(placements):
        return pieces.drop("part", "nth").withColumns({"sequence_id": F.lit(0).cast("long"), "offset": F.lit(0).cast("long")})
    length, rank, _, sequence, each, offset = placements.T
    shift = int(counts.max()) + 1
    keys = length * shift + rank

    @F.pandas_udf("sequence_id long, offset long")
    def place(lengths: pd.Series, ranks: pd.Series) -> pd.DataFrame:
        forget_encoders()
        at = np.searchsorted(keys, lengths.to_numpy() * shift + ranks.to_numpy(), "right") - 1
        nth = ranks.to_numpy() - rank[at]
        return pd.DataFrame({"sequence_id": sequence[at] + nth // each[at],
                             "offset": offset[at] + nth % each[at] * lengths.to_numpy()})

    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = pieces.groupBy("length", "part").count().select("length", "part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    # Stored, its size is known, and Spark sends it to all tasks if it is small.
    ranked = pieces.join(stored(before, "packing"), ["length", "part"]).withColumn("place", place("length", F.col("before") + F.col("nth")))
    return ranked.select(*[c for c in pieces.columns if c not in ("part", "nth")], "place.sequence_id", "place.offset")


def plan_sequences(counts: np.ndarray) -> np.ndarray:
    """Placements for ``counts[n]`` pieces of each length n, up to the capacity ``len(counts) - 1``.

    Rows are (length, first rank, pieces, first sequence, pieces a sequence,
    offset), sorted by length and rank.  ``pieces`` pieces in order of rank go to
    consecutive sequences, so many to each, from the offset on.
    """
    return _Plan(counts).placements()


class _Plan:
    def __init__(self, counts: np.ndarray):
        self.capacity = len(counts) - 1
        self.counts = counts
        self.ranks = np.zeros(len(counts), np.int64)  # pieces of each length that have a place
        self.rows: list[tuple[int, ...]] = []
        self.sequences = 0
        self.gaps: dict[int, list[tuple[int, int]]] = {}  # free tokens: runs of (first sequence, sequences)
        self.free: list[int] = []  # the keys of gaps, sorted

    def placements(self) -> np.ndarray:
        small = self.capacity // SMALL_SHARE
        self._pack_large(small)
        for length in range(small, 0, -1):
            self._fill_gaps(length)
        return np.array(sorted(self.rows), np.int64).reshape(-1, 6)

    def _place(self, length: int, pieces: int, sequence: int, each: int, offset: int) -> None:
        self.rows.append((length, int(self.ranks[length]), pieces, sequence, each, offset))
        self.ranks[length] += pieces

    def _leave_gap(self, free: int, sequence: int, sequences: int) -> None:
        if free and sequences:
            if free not in self.gaps:
                self.gaps[free] = []
                insort(self.free, free)
            self.gaps[free].append((sequence, sequences))

    def _pack_large(self, small: int) -> None:
        groups = _equal_groups(self.counts, small)
        if not groups:
            return
        sizes = np.array([g[-1][0] for g in groups])
        demand = np.array([sum(n for _, n in g) for g in groups])
        for pattern, times in _configurations(sizes, demand, self.capacity):
            runs = [(self.sequences, times, 0)]  # first sequence, sequences, tokens used
            self.sequences += times
            for group in np.repeat(np.arange(len(sizes)), pattern)[::-1]:
                runs = [piece for run in runs for piece in self._substitute(groups[group], *run)]
            for sequence, sequences, used in runs:
                self._leave_gap(self.capacity - used, sequence, sequences)

    def _substitute(self, group: list[list[int]], sequence: int, sequences: int, used: int) -> Iterator[tuple[int, int, int]]:
        """Puts one actual piece of the group, largest first, into each sequence of a run."""
        while sequences and group:
            length, left = group[-1]
            taken = min(left, sequences)
            self._place(length, taken, sequence, 1, used)
            yield sequence, taken, used + length
            sequence, sequences = sequence + taken, sequences - taken
            group[-1][1] -= taken
            if not group[-1][1]:
                group.pop()
        if sequences:
            yield sequence, sequences, used

    def _fill_gaps(self, length: int) -> None:
        left = int(self.counts[length])
        while left:
            at = bisect_left(self.free, length)
            if at == len(self.free):  # no gap is large enough
                new = -(-left // (self.capacity // length))
                self._leave_gap(self.capacity, self.sequences, new)
                self.sequences += new
                continue
            free = self.free[at]
            sequence, sequences = self.gaps[free].pop()
            if not self.gaps[free]:
                del self.gaps[free], self.free[at]
            each = min(free // length, left)
            taken = min(sequences, left // each)
            self._place(length, taken * each, sequence, each, self.capacity - free)
            left -= taken * each
            self._leave_gap(free - each * length, sequence, taken)
            self._leave_gap(free, sequence + taken, sequences - taken)


def _equal_groups(counts: np.ndarray, small: int) -> list[list[list[int]]]:
    """Lengths above ``small`` in ascending order, cut into groups of equal cardinality: [length, pieces] pairs."""
    total = int(counts[small + 1:].sum())
    groups: list[list[list[int]]] = []
    room = 0
    for length in np.flatnonzero(counts[small + 1:]) + small + 1:
        left = int(counts[length])
        while left:
            if not room:
                if groups and groups[-1][-1][0] == length:  # the rest has the group's own size: nothing to round up
                    groups[-1][-1][1] += left
                    break
                room = -(-total // GROUPS)
                groups.append([])
            taken = min(left, room)
            groups[-1].append([int(length), taken])
            left, room = left - taken, room - taken
    return groups


def _configurations(sizes: np.ndarray, demand: np.ndarray, capacity: int) -> Iterator[tuple[np.ndarray, int]]:
    """(pieces of each size in a sequence, sequences) that cover the demand with few sequences.

    The linear program is solved by the simplex method; each entering
    configuration is the most valuable one at the current prices.
    """
    basis = np.diag(capacity // sizes).astype(float)
    wanted = demand + np.linspace(0, 1e-6, len(sizes))  # tells ties apart, so the simplex method cannot cycle
    while True:
        amounts = np.linalg.solve(basis, wanted)
        prices = np.linalg.solve(basis.T, np.ones(len(sizes)))
        entering, value = _most_valuable(sizes, prices, capacity)
        if value <= 1 + 1e-7:
            break
        change = np.linalg.solve(basis, entering.astype(float))
        ratios = np.full(len(sizes), np.inf)
        np.divide(amounts, change, out=ratios, where=change > 1e-9)
        basis[:, int(np.argmin(ratios))] = entering
    left = demand.copy()
    for pattern, amount in zip(basis.T.round().astype(int), amounts):
        times = int(amount + 1e-4)
        if times > 0:
            times = min(times, int((left[pattern > 0] // pattern[pattern > 0]).min()))
        if times > 0:
            left -= times * pattern
            yield pattern, times
    while left.any():  # less than one sequence of each configuration is left
        pattern, room = np.zeros(len(sizes), int), capacity
        for i in range(len(sizes) - 1, -1, -1):
            pattern[i] = min(left[i], room // sizes[i])
            room -= pattern[i] * sizes[i]
        left -= pattern
        yield pattern, 1


def _most_valuable(sizes: np.ndarray, prices: np.ndarray, capacity: int) -> tuple[np.ndarray, float]:
    """The configuration of the highest total price that fits, and that price (a knapsack by the number of pieces)."""
    room = np.arange(capacity + 1) - sizes[:, None]
    fits, room = room >= 0, np.maximum(room, 0)
    best, chosen = np.zeros(capacity + 1), []
    for _ in range(capacity // int(sizes.min())):
        values = np.where(fits, best[room] + prices[:, None], 0.0)
        pick = values.argmax(0)
        better = values[pick, np.arange(capacity + 1)] > best + 1e-12
        if not better.any():
            break
        best = np.where(better, values[pick, np.arange(capacity + 1)], best)
        chosen.append(np.where(better, pick, -1))
    pattern, at = np.zeros(len(sizes), int), capacity
    for pick in reversed(chosen):
        if pick[at] >= 0:
            pattern[pick[at]] += 1
            at -= sizes[pick[at]]
    return pattern, float(best[capacity])
