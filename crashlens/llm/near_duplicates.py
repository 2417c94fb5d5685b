"""Near-duplicate documents by SimHash fingerprints within a few bits of each other.

Fingerprints are searched through a Gray-order hierarchical index.  Neighbours
in Gray order differ in few bits, so a run of them shares most bits.  An index
node holds the bits that all fingerprints below it share and its parent does
not.  A search adds up the differences from the top down and drops a whole node
as soon as they exceed the radius.

The index is dealt over many tasks by its top nodes.  Two fingerprints within r
bits agree on at least one of r + 1 blocks of bits, so each fingerprint goes
under one top node per block, and any linked pair meets under one of them.  Top
nodes that hold too many fingerprints are split in the same way by their
remaining bits.  Each task reports which fingerprints hang together, not all
pairs, so a large group of similar documents costs a row per document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens.llm.storage import stored
from crashlens.llm.words import text_blocks, word_spans
from crashlens.operators.graph import connected_components
from crashlens.sources.workspace import cut_lineage

FAN_OUT = 8
NODE_LIMIT = 20_000  # fingerprints under one top node
PAIRS_AT_ONCE = 1 << 21
TEXT_BYTES = 1 << 19  # of text fingerprinted at a time
_ALL_BITS = (1 << 64) - 1
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def simhash(text: Column, shingle: int = 3) -> Column:
    """64-bit fingerprint of a text as a long.

    A bit is set if it is set in over half the XXH64 hashes (seed 42) of the
    text's runs of ``shingle`` words, repeats included.  Words are separated by
    ASCII white space and compared with A-Z in lower case.  A shorter text is one
    run; a text without words, or NULL, has fingerprint zero.
    """

    @F.arrow_udf("long")
    def fingerprint(texts: pa.Array) -> pa.Array:
        found = [_simhashes(data, offsets, shingle) for _, _, data, offsets in text_blocks(texts, TEXT_BYTES)]
        return pa.array(np.concatenate([np.zeros(0, np.uint64), *found]).view(np.int64))

    return fingerprint(text)


def _simhashes(data: np.ndarray, offsets: np.ndarray, shingle: int) -> np.ndarray:
    data = _LOWER[data]
    starts, ends, firsts = word_spans(data, offsets)
    # Join the words with single spaces: a word's last byte is followed by one.
    lengths = ends - starts + 1
    joined_ends = np.cumsum(lengths)
    kept = np.zeros(len(data) + 1, np.int8)
    kept[starts] = 1
    np.subtract.at(kept, ends, 1)
    joined = np.full(int(lengths.sum()), 32, np.uint8)
    inside = np.ones(len(joined), bool)
    inside[joined_ends - 1] = False
    joined[inside] = data[np.cumsum(kept[:-1], dtype=np.int8).astype(bool)] if len(data) else data
    text = joined.tobytes()
    words = np.diff(firsts)
    runs = np.where(words > 0, np.maximum(words - shingle + 1, 1), 0)
    edges = np.concatenate([[0], np.cumsum(runs)])
    first = np.arange(edges[-1]) + np.repeat(firsts[:-1] - edges[:-1], runs)
    last = np.minimum(first + shingle - 1, np.repeat(firsts[1:] - 1, runs))
    begins = (joined_ends - lengths)[first].tolist()
    finishes = (joined_ends[last] - 1).tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(text[a:b], 42) for a, b in zip(begins, finishes)), np.uint64, len(begins))
    out = np.zeros(len(words), np.uint64)
    filled = np.flatnonzero(runs)
    if len(filled):
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        votes = np.add.reduceat(bits, edges[filled], axis=0, dtype=np.int32)
        out[filled] = np.packbits(2 * votes > runs[filled, None], axis=1, bitorder="little").view(np.uint64).ravel()
    return out


def near_duplicate_classes(docs: DataFrame, shingle: int = 3, radius: int = 3) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``text_hash``, ``fingerprint`` (a long) and ``component_id``.

    Documents are linked if their fingerprints differ in at most ``radius`` bits;
    ``component_id`` is the smallest id that links lead to, the document's own
    included, or NULL if none of them has an id.
    """
    prints = _stored_fingerprints(docs, shingle)
    firsts = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    classes = _classes(firsts, radius)
    smallest = classes.join(firsts, "fingerprint").groupBy("component").agg(F.min("first_id").alias("smallest_id"))
    ids = firsts.join(classes.join(smallest, "component"), "fingerprint", "left").select(
        "fingerprint", F.when(F.col("component").isNull(), F.col("first_id")).otherwise(F.col("smallest_id")).alias("component_id"))
    return prints.join(stored(ids, "near_duplicates"), "fingerprint").select("doc_id", "text_hash", "fingerprint", "component_id")


def without_near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 3) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest id.

    Only the texts decide what is a group, so different texts stay if they have
    no id or the same one.  A document without an id stays if no other of its
    group has one.  A row that appears several times stays once.
    """
    prints = _stored_fingerprints(docs, shingle)
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash")).alias("first")
    firsts = prints.groupBy("fingerprint").agg(first)
    group = F.coalesce("component", "fingerprint")
    kept = firsts.join(_classes(firsts, radius), "fingerprint", "left").groupBy(group).agg(F.min("first").alias("first")).select(
        F.col("first.doc_id").alias("kept_id"), "first.text_hash")
    same = F.col("row.doc_id").eqNullSafe(F.col("kept_id")) & (F.xxhash64("row.text") == F.col("text_hash"))
    return docs.select(F.struct("*").alias("row")).join(kept, same).dropDuplicates(["kept_id", "text_hash"]).select("row.*")


def _stored_fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    return stored(docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"),
                              simhash(F.col("text"), shingle).alias("fingerprint")), "near_duplicates")


def _classes(distinct: DataFrame, radius: int) -> DataFrame:
    """(fingerprint, component) of the fingerprints that have others within ``radius`` bits."""
    return connected_components(linked_fingerprints(distinct.select("fingerprint"), radius)).withColumnRenamed("node", "fingerprint")


def linked_fingerprints(prints: DataFrame, radius: int) -> DataFrame:
    """Links (src, dst) that connect distinct fingerprints exactly as all pairs within ``radius`` bits would."""
    masks = _blocks(_ALL_BITS, radius + 1)
    dealt = prints.withColumn("mask", F.explode(F.array(*map(F.lit, masks))))
    while masks:  # ends when no top node is too large, or no bits are left to split one
        root = [F.col("mask"), F.col("fingerprint").bitwiseAND(F.col("mask")).alias("shared")]
        crowded_below = {m: _blocks(_ALL_BITS & ~m, radius + 1, m) for m in masks}
        crowded_below = {m: below for m, below in crowded_below.items() if below}
        crowded = (dealt.groupBy(*root).count().where(F.col("count") > NODE_LIMIT)
                   .where(F.col("mask").isin(list(crowded_below))).select("mask", "shared"))
        if crowded.isEmpty():
            break
        rows = dealt.select("fingerprint", *root).join(crowded.withColumn("split", F.lit(True)), ["mask", "shared"], "left")
        below = F.create_map(*[x for m, b in crowded_below.items() for x in (F.lit(m), F.array(*map(F.lit, b)))])
        masks_of = F.when(F.col("split"), below[F.col("mask")]).otherwise(F.array("mask"))
        dealt = cut_lineage(rows.select("fingerprint", F.explode(masks_of).alias("mask")))
        masks = [m for b in crowded_below.values() for m in b]
    shared = F.col("fingerprint").bitwiseAND(F.col("mask"))
    keyed = dealt.withColumns({"shared": shared, "rank": _gray_rank(F.col("fingerprint"))})
    ordered = keyed.repartition("mask", "shared").sortWithinPartitions("mask", "shared", "rank")

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for prints, starts in _whole_nodes(batches):
            labels = _local_groups(prints, starts, radius)
            linked = np.flatnonzero(labels != np.arange(len(labels)))
            if len(linked):
                signed = prints.view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(signed[linked]), pa.array(signed[labels[linked]])], names=["src", "dst"])

    return ordered.select("fingerprint", "mask", "shared").mapInArrow(link, "src long, dst long")


def _blocks(bits: int, count: int, base: int = 0) -> list[int]:
    """``base`` joined with each of ``count`` blocks of the set bits of ``bits``, as signed longs; none if too few bits are set."""
    bits &= _ALL_BITS
    places = [i for i in range(64) if bits >> i & 1]
    if len(places) < 2 * count:
        return []
    masks = [(base & _ALL_BITS) | sum(1 << i for i in block.tolist()) for block in np.array_split(places, count)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def _gray_rank(fingerprint: Column) -> Column:
    """The place of a bit pattern in the sequence of Gray codes."""
    for by in (1, 2, 4, 8, 16, 32):
        fingerprint = fingerprint.bitwiseXOR(F.shiftrightunsigned(fingerprint, by))
    return fingerprint


def _whole_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(fingerprints, first fingerprint of each top node), never cutting a top node in two."""
    held = np.zeros((3, 0), np.int64)
    for batch in batches:
        rows = np.hstack([held, np.stack([c.to_numpy() for c in batch.columns])])
        starts = _node_starts(rows)
        cut = starts[-1] if len(starts) else 0
        if cut:
            yield rows[0, :cut].view(np.uint64), starts[:-1]
        held = rows[:, cut:]
    if held.shape[1]:
        yield np.ascontiguousarray(held[0]).view(np.uint64), np.zeros(1, np.int64)


def _node_starts(rows: np.ndarray) -> np.ndarray:
    new = np.ones(rows.shape[1], bool)
    new[1:] = (rows[1:, 1:] != rows[1:, :-1]).any(0)
    return np.flatnonzero(new)


def _local_groups(prints: np.ndarray, starts: np.ndarray, radius: int) -> np.ndarray:
    """For each fingerprint, the first one of its group of linked fingerprints within its top node.

    ``starts`` are the first places of the top nodes, which are in Gray order.
    """
    labels = np.arange(len(prints))
    sizes = np.diff(np.append(starts, len(prints)))
    levels = _index(prints, starts, sizes)
    top = np.repeat(np.arange(len(starts)), sizes)
    queries = np.flatnonzero(sizes[top] > 1)
    work = np.cumsum(sizes[top[queries]])
    low = 0
    while low < len(queries):
        high = max(low + 1, int(np.searchsorted(work, work[low] + PAIRS_AT_ONCE)))
        a, b = _search(prints, levels, queries[low:high], top[queries[low:high]], radius)
        _merge(labels, a, b)
        low = high
    return labels


def _index(prints: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> list[tuple[np.ndarray, ...]]:
    """Levels from the top nodes down to the fingerprints: (first child, shared bits, their pattern)."""
    ones = prints, prints
    levels = [(np.arange(len(prints) + 1), np.full(len(prints), _ALL_BITS, np.uint64), prints)]
    while True:
        # The nodes above hold FAN_OUT nodes each; the last level has a node for every top node.
        done = sizes.max(initial=0) <= FAN_OUT
        above = np.where(sizes > 0, -(-sizes // FAN_OUT), 0)
        firsts = np.repeat(starts, above) + FAN_OUT * (np.arange(above.sum()) - np.repeat(np.cumsum(above) - above, above))
        ones = np.bitwise_and.reduceat(ones[0], firsts), np.bitwise_or.reduceat(ones[1], firsts)
        levels.append((np.append(firsts, sizes.sum()), ~(ones[0] ^ ones[1]), ones[0]))
        starts, sizes = np.cumsum(above) - above, above
        if done:
            return levels[::-1]


def _search(prints: np.ndarray, levels: list[tuple[np.ndarray, ...]], queries: np.ndarray, nodes: np.ndarray,
            radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of places (query, later fingerprint) within ``radius`` bits."""
    found = queries
    differences = np.bitwise_count((prints[found] ^ levels[0][2][nodes]) & levels[0][1][nodes])
    for (children, shared, _), (_, shared_below, pattern) in zip(levels, levels[1:]):
        counts = children[nodes + 1] - children[nodes]
        ends = np.cumsum(counts)
        parents = np.repeat(nodes, counts)
        below = np.arange(ends[-1] if len(ends) else 0) + np.repeat(children[nodes] - (ends - counts), counts)
        found, differences = np.repeat(found, counts), np.repeat(differences, counts)
        differences = differences + np.bitwise_count((prints[found] ^ pattern[below]) & shared_below[below] & ~shared[parents])
        near = differences <= radius
        found, nodes, differences = found[near], below[near], differences[near]
    later = nodes > found
    return found[later], nodes[later]


def _merge(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Joins the groups of each pair; a group's label is its first place."""
    while len(a):
        first, second = labels[a], labels[b]
        apart = first != second
        a, b, first, second = a[apart], b[apart], first[apart], second[apart]
        np.minimum.at(labels, np.maximum(first, second), np.minimum(first, second))
        while True:
            shorter = labels[labels]
            if (shorter == labels).all():
                break
            labels[:] = shorter
