"""Corpora as files of token ids, in ascending order of document.

Ids are replaced by their rank in the corpus's frequency table, so the common
ones are small numbers, and a rank takes as many whole bytes as it needs.  The
byte counts lie apart from the bytes: each control byte holds those of four
ids, two bits each.  A reader therefore finds all ids of a block with a table
lookup and a running sum, without a loop over ids.

A folder holds two Parquet tables.  ``vocabulary`` has the id of each rank.
``documents`` has a row per document: ``doc_id``, ``part`` (the file's number),
``part_start`` (ids before it in the file), ``n_tokens``, ``control`` and
``data``.  The last control byte is filled up with ranks of zero.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crashlens.llm.storage import stored
from crashlens.llm.tokens import encoder
from crashlens.llm.words import binary_column, text_blocks

BLOCK_IDS = 1 << 20
TEXT_BYTES = 1 << 21

FILE_COLUMNS = T.StructType([
    T.StructField("doc_id", T.LongType()), T.StructField("part", T.IntegerType()), T.StructField("part_start", T.LongType()),
    T.StructField("n_tokens", T.LongType()), T.StructField("control", T.BinaryType()), T.StructField("data", T.BinaryType())])

_CODED = ["n_tokens", "control", "data"]
_LENGTHS = 1 + (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3)  # bytes of the four ranks of a control byte


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = 0) -> None:
    """Writes the ids of every whole text of ``docs``, with ``end_id`` after each document.

    ``path`` is a new folder.  A NULL text is an empty one.  Documents without an
    id come first; documents that share an id are all kept.
    """
    spark = docs.sparkSession
    # The hash spreads documents that share an id, and fixes their order.
    texts = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), "text")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high, data, offsets in text_blocks(batch.column("text"), TEXT_BYTES):
                ids, begins = encoder(tokenizer).encode(data, offsets)
                counts = np.diff(begins) + 1
                control, control_edges, data, data_edges = pack_ranks(np.insert(ids, begins[1:], end_id), counts)
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id").slice(low, high - low), batch.column("text_hash").slice(low, high - low), pa.array(counts),
                    binary_column(control, control_edges), binary_column(data, data_edges)], names=["doc_id", "text_hash", *_CODED])

    encoded = stored(texts.mapInArrow(encode, "doc_id long, text_hash long, n_tokens long, control binary, data binary"), "token_ids", "zstd")
    counted = _token_counts(encoded).orderBy(F.desc("uses"), "id").collect()  # one row per token of the vocabulary
    by_rank = np.array([row.id for row in counted], np.int64)
    spark.createDataFrame([(rank, row.id, row.uses) for rank, row in enumerate(counted)],
                          "rank int, id int, uses long").coalesce(1).write.parquet(f"{path}/vocabulary")
    ranks = np.zeros(int(by_rank.max(initial=0)) + 1, np.uint32)
    ranks[by_rank] = np.arange(len(by_rank))

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, before = TaskContext.get().partitionId(), 0
        for batch in batches:
            for low, high, ids, counts in _decoded(batch):
                control, control_edges, data, data_edges = pack_ranks(ranks[ids], counts)
                starts = np.cumsum(counts) - counts
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id").slice(low, high - low), pa.array(np.full(high - low, part), pa.int32()),
                    pa.array(before + starts, pa.int64()), pa.array(counts, pa.int64()),
                    binary_column(control, control_edges), binary_column(data, data_edges)], names=FILE_COLUMNS.names)
                before += int(counts.sum())

    (encoded.repartitionByRange("doc_id", "text_hash").sortWithinPartitions("doc_id", "text_hash")
     .mapInArrow(code, FILE_COLUMNS).write.option("compression", "zstd").parquet(f"{path}/documents"))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Per document: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and
    ``ids`` as little-endian unsigned 32-bit integers."""
    coded = spark.read.schema(FILE_COLUMNS).parquet(f"{path}/documents")
    vocabulary = np.array([r.id for r in spark.read.parquet(f"{path}/vocabulary").orderBy("rank").select("id").collect()], "<u4")
    totals = dict(coded.groupBy("part").agg(F.sum("n_tokens")).collect())  # one row per file
    before = np.zeros(max(totals, default=0) + 2, np.int64)
    for part, total in totals.items():
        before[part + 1] = total
    before = np.cumsum(before)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start = before[batch.column("part").to_numpy()] + batch.column("part_start").to_numpy()
            for low, high, ranks, counts in _decoded(batch):
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id").slice(low, high - low), pa.array(start[low:high]), pa.array(counts),
                    binary_column(vocabulary[ranks], np.concatenate([[0], np.cumsum(counts)]))], names=["doc_id", "start", "n_tokens", "ids"])

    return coded.mapInArrow(decode, "doc_id long, start long, n_tokens long, ids binary")


def pack_ranks(ranks: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(control bytes, their edges, data bytes, their edges) of documents with ``counts`` ranks each."""
    slots = -(-counts // 4) * 4
    padded = np.zeros(int(slots.sum()), "<u4")
    ends = np.concatenate([[0], np.cumsum(slots)])
    padded[_filled(counts, ends)] = ranks
    extra = (padded > 0xFF).astype(np.uint8) + (padded > 0xFFFF) + (padded > 0xFFFFFF)
    control = (extra.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(1, dtype=np.uint8)
    used = np.arange(4) <= extra[:, None]
    data_ends = np.concatenate([[0], np.cumsum(extra.astype(np.int64) + 1)])
    return control, ends // 4, padded.view(np.uint8).reshape(-1, 4)[used], data_ends[ends]


def unpack_ranks(control: np.ndarray, data: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The ranks of consecutive documents with ``counts`` ranks each."""
    lengths = _LENGTHS[control].ravel()
    begins = np.cumsum(lengths) - lengths
    padded = np.append(data, np.zeros(3, np.uint8))
    ranks = padded[begins].astype(np.int64)
    for byte in range(1, int(lengths.max(initial=1))):
        ranks |= np.where(lengths > byte, padded[np.minimum(begins + byte, len(data))], 0).astype(np.int64) << 8 * byte
    slots = -(-counts // 4) * 4
    return ranks[_filled(counts, np.concatenate([[0], np.cumsum(slots)]))]


def _filled(counts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Slots that hold a rank, when each document's slots are filled up to whole control bytes."""
    return np.arange(int(counts.sum())) + np.repeat(ends[:-1] - (np.cumsum(counts) - counts), counts)


def _bytes(column: pa.Array, low: int, high: int) -> np.ndarray:
    part = column.slice(low, high - low).cast(pa.large_binary())
    offsets = np.frombuffer(part.buffers()[1], np.int64)[part.offset:part.offset + len(part) + 1]
    return np.frombuffer(part.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]


def _decoded(batch: pa.RecordBatch) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, last row, numbers, how many each document has) of blocks of a batch with packed numbers."""
    counts, control, data = (batch.column(name) for name in _CODED)
    counts = counts.to_numpy()
    upto = np.cumsum(counts)
    low = 0
    while low < len(counts):
        high = max(low + 1, int(np.searchsorted(upto, upto[low] + BLOCK_IDS)))
        yield low, high, unpack_ranks(_bytes(control, low, high), _bytes(data, low, high), counts[low:high]), counts[low:high]
        low = high


def _token_counts(encoded: DataFrame) -> DataFrame:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        uses = np.zeros(0, np.int64)
        for batch in batches:
            for _, _, ids, _ in _decoded(batch):
                found = np.bincount(ids, minlength=len(uses))
                found[:len(uses)] += uses
                uses = found
        used = np.flatnonzero(uses)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(uses[used], pa.int64())], names=["id", "uses"])

    return encoded.select(*_CODED).mapInArrow(count, "id int, uses long").groupBy("id").agg(F.sum("uses").alias("uses"))
