"""Deletes runs of lines that already occurred earlier in the corpus.

A run counts if it has at least ``min_chars`` characters: a long line counts on
its own, short ones such as a closing bracket only together with their
neighbours.  Every shortest run of that size is a window, and the smallest line
hash in it is its fingerprint (winnowing).  Equal windows have equal
fingerprints, so a fingerprint that occurs once rules out all its windows.
Around the others, the match is extended both ways to whole windows, whose
first positions are looked up.  Any longer repeated run is made up of such
windows.  A line shared by a third of all documents costs a row per document,
not a pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.llm.storage import stored
from crashlens.llm.words import hash_runs, hash_spans, text_blocks

_HASHED = "doc_id long, text_hash long, fingerprint long, run long, first int, last int"


def repeated_runs(docs: DataFrame, min_chars: int = 20) -> DataFrame:
    """(doc_id, text_hash, first, last): runs of lines, numbered from 0, that occurred earlier.

    Earlier means in a document with a smaller id, or higher up in the same one.
    Documents that share an id are ordered by the hash of their text; rows that
    agree in both are one document.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), "text")
    windows = stored(texts.mapInArrow(lambda batches: _windows(batches, min_chars), _HASHED), "line_dedup")
    shared = windows.groupBy("fingerprint").count().where("count > 1").select("fingerprint")
    runs = windows.join(stored(shared, "line_dedup"), "fingerprint").withColumn("place", F.struct("doc_id", "text_hash", "first"))
    earliest = runs.groupBy("run").agg(F.min("place").alias("earliest"))
    return runs.join(stored(earliest, "line_dedup"), "run").where(F.col("place") > F.col("earliest")).select("doc_id", "text_hash", "first", "last")


def without_repeated_lines(docs: DataFrame, min_chars: int = 20) -> DataFrame:
    """``docs`` with the repeated runs deleted from ``text``, and ``removed_lines``, their number of lines.

    The first occurrence of a run stays.  A NULL text stays NULL.  An existing
    column ``removed_lines`` is replaced.
    """
    deleted = repeated_runs(docs, min_chars).groupBy("doc_id", "text_hash").agg(
        F.collect_set(F.struct("first", "last")).alias("runs"))  # at most two per line of the document
    same = F.col("row.doc_id").eqNullSafe(F.col("doc_id")) & (F.xxhash64("row.text") == F.col("text_hash"))
    joined = docs.select(F.struct("*").alias("row")).join(deleted, same, "left")
    changed = F.col("runs").isNotNull()
    cut = F.arrow_udf(_cut, "struct<text:string,lines:int>")
    joined = joined.withColumn("cut", cut(F.when(changed, F.col("row.text")), "runs.first", "runs.last"))
    text = F.when(changed, F.col("cut.text")).otherwise(F.col("row.text")).alias("text")
    kept = [text if c == "text" else F.col("row").getField(c).alias(c) for c in docs.columns if c != "removed_lines"]
    return joined.select(*kept, F.coalesce("cut.lines", F.lit(0)).alias("removed_lines"))


def _cut(texts: pa.Array, firsts: pa.Array, lasts: pa.Array) -> pa.Array:
    """The texts without the lines from each first to its last."""
    kept_texts, lines_cut = [], []
    for text, first, last in zip(texts, firsts, lasts):
        if not text.is_valid:
            kept_texts.append(None)
            lines_cut.append(None)
            continue
        lines = text.as_py().split("\n")
        edges = np.zeros(len(lines) + 1, np.int64)
        np.add.at(edges, np.array(first.as_py()), 1)
        np.add.at(edges, np.array(last.as_py()) + 1, -1)
        gone = np.cumsum(edges[:-1]) > 0
        kept_texts.append("\n".join(line for line, cut in zip(lines, gone) if not cut))
        lines_cut.append(int(gone.sum()))
    return pa.StructArray.from_arrays([pa.array(kept_texts, pa.string()), pa.array(lines_cut, pa.int32())], ["text", "lines"])


def _windows(batches: Iterator[pa.RecordBatch], min_chars: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for low, _, data, offsets in text_blocks(batch.column(2)):
            row, fingerprint, run, first, last = text_windows(data, offsets, min_chars)
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(pa.array(row + low)), batch.column(1).take(pa.array(row + low)), pa.array(fingerprint.view(np.int64)),
                pa.array(run.view(np.int64)), pa.array(first, pa.int32()), pa.array(last, pa.int32())],
                names=["doc_id", "text_hash", "fingerprint", "run", "first", "last"])


def text_windows(data: np.ndarray, offsets: np.ndarray, min_chars: int) -> tuple[np.ndarray, ...]:
    """(document, fingerprint, hash of the run, first line, last line) of the windows of a block of documents.

    Each line starts a window, and ends one, at the nearest line that makes it large enough.  Running
    sums find that line, so the work doesn't depend on how many lines a window has.
    """
    breaks = np.flatnonzero(data == 10)
    edges = np.searchsorted(breaks, offsets) + np.arange(len(offsets))  # first line of each document
    starts = np.sort(np.concatenate([offsets[:-1], breaks + 1]))
    ends = np.append(starts[1:], 0) - 1  # before the line break
    ends[edges[1:] - 1] = offsets[1:]
    sizes = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    upto = np.concatenate([[0], np.cumsum(sizes[ends] - sizes[starts])])
    hashes = hash_spans(data, starts, ends)
    line = np.arange(len(starts))
    doc = np.repeat(np.arange(len(offsets) - 1), np.diff(edges))
    forward = np.maximum(np.searchsorted(upto, upto[:-1] + min_chars) - 1, line)
    back = np.minimum(np.searchsorted(upto, upto[1:] - min_chars, "right") - 1, line)
    windows = np.concatenate([np.stack([line, forward], 1)[forward < edges[doc + 1]], np.stack([back, line], 1)[back >= edges[doc]]])
    if not len(windows):
        return (np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64))
    keys = np.unique(windows[:, 0] * len(starts) + windows[:, 1])
    first, last = keys // len(starts), keys % len(starts)
    return doc[first], _smallest(hashes, first, last), hash_runs(hashes, first, last), first - edges[doc[first]], last - edges[doc[first]]


def _smallest(hashes: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """The smallest hash of each run, from the minima of spans of 1, 2, 4, ... lines: two of them cover a run."""
    out = np.empty(len(first), np.uint64)
    power = np.frexp(last - first + 1)[1] - 1
    spans = hashes
    for level in range(int(power.max()) + 1):
        if level:
            half = 1 << level - 1
            spans = np.minimum(spans[:-half], spans[half:])
        here = power == level
        out[here] = np.minimum(spans[first[here]], spans[last[here] - (1 << level) + 1])
    return out
