"""Document fingerprints whose bits change little when the document does.

Each pair of neighbouring words is a term.  The bits of its hash vote for or
against the bits of the fingerprint, with as much weight as the term has
occurrences.  Two texts that share most terms therefore share most bits.

Fingerprints within a few bits of a given one are found in permuted tables: the
64 bits are cut into blocks, and every choice of the blocks that must agree has
a table of its own, keyed by those blocks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crashlens.llm.storage import stored
from crashlens.llm.words import hash_spans, mixed, text_blocks, word_spans

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def text_fingerprints(texts: pa.Array) -> np.ndarray:
    """The 64-bit fingerprint of each text; zero where it is NULL or has no words.

    Words are separated by ASCII white space, with A-Z in lower case.  A text of
    one word has that word as its only term.
    """
    found = [np.zeros(0, np.uint64)]
    for _, _, data, offsets in text_blocks(texts):
        data = _LOWER[data]
        starts, ends, firsts = word_spans(data, offsets)
        hashes = hash_spans(data, starts, ends)
        words = np.diff(firsts)
        terms = np.where(words > 1, words - 1, words)
        edges = np.concatenate([[0], np.cumsum(terms)])
        first = np.arange(edges[-1]) + np.repeat(firsts[:-1] - edges[:-1], terms)
        second = np.minimum(first + 1, np.repeat(firsts[1:] - 1, terms))
        pairs = mixed(hashes[first] * np.uint64(3) + hashes[second])
        prints = np.zeros(len(words), np.uint64)
        filled = np.flatnonzero(terms)
        if len(filled):
            bits = np.unpackbits(pairs.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
            votes = np.add.reduceat(bits, edges[filled], axis=0, dtype=np.int32)
            prints[filled] = np.packbits(2 * votes > terms[filled, None], axis=1, bitorder="little").view(np.uint64).ravel()
        found.append(prints)
    return np.concatenate(found)


def likeness(a: Column, b: Column) -> Column:
    """The share of equal bits of two fingerprints."""
    return 1 - F.bit_count(a.bitwiseXOR(b)) / 64


_DIGESTS = "n_chars long, edited_sha256 string, fingerprint long, edited_fingerprint long, next_fingerprint long"
_PASSED = f"doc_id long, part int, role string, text string, {_DIGESTS}"


def edit_digests(docs: DataFrame) -> DataFrame:
    """Fingerprints of every document, of its edited text and of the next document.

    Documents are taken in descending order of id, those that share an id by the
    hash of their text, and the first follows the last.  The edited text has the
    second half of its characters (rounded down) replaced by as many from the
    start of the next document.  A NULL text is an empty one.

    The texts are sorted over many tasks.  A task lacks only the document after
    its last one, so it passes on its first and last text.  The numbers of the
    tasks are put in order, and a join brings each last text to the next first one.
    """
    order = [F.col("doc_id").desc(), F.xxhash64("text")]
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    ordered = texts.repartitionByRange(*order).sortWithinPartitions(*order)
    passed = stored(ordered.mapInArrow(_neighbour_digests, _PASSED), "fingerprints")
    ends = passed.where("role IS NOT NULL")  # two rows per task
    first = ends.where("role = 'first'").select(F.col("part").alias("next_part"), F.col("text").alias("next"))
    order = Window.orderBy("part")  # a number per task
    lowest = F.min("part").over(order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    parts = ends.where("role = 'first'").select("part", F.coalesce(F.lead("part").over(order), lowest).alias("next_part"))
    digests = F.arrow_udf(_digests, _DIGESTS)
    last = ends.where("role = 'last'").join(parts, "part").join(first, "next_part").withColumn("digests", digests("text", "next"))
    columns = ["doc_id", *(c.split()[0] for c in _DIGESTS.split(", "))]
    return passed.where("role IS NULL").select(*columns).unionByName(last.select("doc_id", "digests.*"))


def _neighbour_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    part = TaskContext.get().partitionId()
    schema = pa.schema([("doc_id", pa.int64()), ("part", pa.int32()), ("role", pa.string()), ("text", pa.string()),
                        ("n_chars", pa.int64()), ("edited_sha256", pa.string()), ("fingerprint", pa.int64()),
                        ("edited_fingerprint", pa.int64()), ("next_fingerprint", pa.int64())])

    def end(role: str, doc_id: int | None, text: str) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([{"doc_id": doc_id, "part": part, "role": role, "text": text}], schema)

    held = None
    for batch in batches:
        for low in range(0, len(batch), 1000):
            ids, texts = (c.slice(low, 1000).to_pylist() for c in batch.columns)
            if held is None:
                yield end("first", None, texts[0])
            else:
                ids.insert(0, held[0])
                texts.insert(0, held[1])
            held = ids.pop(), texts[-1]
            if ids:
                found = _pair_digests(texts[:-1], texts[1:])
                nothing = [pa.nulls(len(ids), t) for t in (pa.int32(), pa.string(), pa.string())]
                yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), *nothing, *found], schema=schema)
    if held is not None:
        yield end("last", *held)


def _pair_digests(texts: list[str], following: list[str]) -> list[pa.Array]:
    edited = [text[:len(text) - len(text) // 2] + after[:len(text) // 2] for text, after in zip(texts, following)]
    # Neighbours mostly follow each other in one list, so each text is hashed once.
    own = text_fingerprints(pa.array([*texts, following[-1]], pa.large_string())) if texts[1:] == following[:-1] else None
    prints, after = (own[:-1], own[1:]) if own is not None else (text_fingerprints(pa.array(t, pa.large_string())) for t in (texts, following))
    return [pa.array([len(t) for t in texts], pa.int64()),
            pa.array([hashlib.sha256(t.encode()).hexdigest() for t in edited], pa.string()),
            pa.array(prints.view(np.int64)), pa.array(text_fingerprints(pa.array(edited, pa.large_string())).view(np.int64)),
            pa.array(after.view(np.int64))]


def _digests(texts: pa.Array, following: pa.Array) -> pa.Array:
    names = [c.split()[0] for c in _DIGESTS.split(", ")]
    return pa.StructArray.from_arrays(_pair_digests(texts.to_pylist(), following.to_pylist()), names)


def within_radius(queries: DataFrame, prints: DataFrame, radius: int = 3, blocks: int = 5) -> DataFrame:
    """Pairs (query, fingerprint) of distinct fingerprints that differ in at most ``radius`` bits.

    Both tables have a column ``fingerprint``.  Any such pair agrees on
    ``blocks - radius`` of the blocks, so it meets in at least one table.  More
    blocks make more tables with smaller buckets.
    """
    cuts = np.array_split(np.arange(64), blocks)
    masks = [sum(1 << int(bit) for block in chosen for bit in block) for chosen in combinations(cuts, blocks - radius)]
    masks = [m - (1 << 64) if m >> 63 else m for m in masks]

    def tables(df: DataFrame, name: str) -> DataFrame:
        rows = df.select(F.col("fingerprint").alias(name)).distinct().withColumn("mask", F.explode(F.array(*map(F.lit, masks))))
        return rows.withColumn("key", F.col(name).bitwiseAND(F.col("mask")))

    met = tables(queries, "query").join(tables(prints, "fingerprint"), ["mask", "key"])
    return met.where(F.bit_count(F.col("query").bitwiseXOR(F.col("fingerprint"))) <= radius).select("query", "fingerprint").distinct()


def near_documents(queries: DataFrame, docs: DataFrame, radius: int = 3) -> DataFrame:
    """(fingerprint, near_documents): how many rows of ``docs`` each fingerprint of ``queries`` has within ``radius`` bits."""
    copies = docs.groupBy("fingerprint").count()
    pairs = within_radius(queries, copies, radius).join(copies, "fingerprint")
    return pairs.groupBy(F.col("query").alias("fingerprint")).agg(F.sum("count").alias("near_documents"))
