"""Finds benchmark items inside documents, also with some characters changed.

An item of m characters with at most k edits shares at least m - q + 1 - k * q
of its q-grams with the passage (the q-gram lemma), and they lie on diagonals
at most k apart.  So each document's q-grams are looked up in an index of the
items' q-grams, hits are counted in overlapping bands of diagonals, and only
bands with enough hits are aligned with the item.

Documents are read once and never shuffled.  The benchmark goes to the tasks in
blocks of a bounded size; a benchmark of several blocks takes several lookups.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens.llm.words import text_blocks

Q = 8
EDIT_RATE = 0.1
HITS_AT_ONCE = 1 << 20  # of q-grams that a text shares with items
BLOCK_CHARS = 1_000_000  # of benchmark text sent to the tasks at a time

_PLAIN = np.full(256, 32, np.uint8)  # letters in lower case, digits and bytes beyond ASCII; all else separates words
_PLAIN[48:58] = np.arange(48, 58)
_PLAIN[97:123] = _PLAIN[65:91] = np.arange(97, 123)
_PLAIN[128:] = np.arange(128, 256)

_MATCHES = "array<struct<item_id:long,start:int,end:int,edits:int>>"


@dataclass
class ItemIndex:
    """Plain texts of some items, and their q-grams in order with the item and place of each."""

    ids: np.ndarray
    texts: list[np.ndarray]
    grams: np.ndarray
    items: np.ndarray
    places: np.ndarray
    seen: np.ndarray  # a bit per hash of a q-gram: most q-grams of a document end here

    @classmethod
    def of(cls, rows: list[tuple[int, str]]) -> ItemIndex:
        texts = [_plain(np.frombuffer(text.encode(), np.uint8), np.zeros(1, np.int64))[0].copy() for _, text in rows]
        grams = [_grams(text) for text in texts]
        items = np.repeat(np.arange(len(rows)), [len(g) for g in grams])
        places = np.concatenate([np.zeros(0, np.int64), *(np.arange(len(g)) for g in grams)])
        joined = np.concatenate([np.zeros(0, np.uint64), *grams])
        order = np.argsort(joined, kind="stable")
        bits = max(16, int(16 * len(joined)).bit_length())
        seen = np.zeros(1 << bits, bool)
        seen[_slots(joined, bits)] = True
        return cls(np.array([i for i, _ in rows], np.int64), texts, joined[order], items[order], places[order], seen)


def benchmark_matches(text: Column, benchmark: DataFrame) -> Column:
    """The benchmark items found in a text: an array of (item_id, start, end, edits), places in characters.

    ``benchmark`` has ``item_id`` and ``text``.  Texts are compared by letters and
    digits, with A-Z in lower case and anything else as one space.  An item may
    have up to a tenth of its characters changed, added or lost.  Items without
    a q-gram, that is with fewer than eight such characters, are never found, and
    those without an id are left out.
    """
    items = benchmark.select(F.col("item_id").cast("long"), "text").where("item_id IS NOT NULL AND text IS NOT NULL").distinct()
    characters = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = 1 + characters // BLOCK_CHARS
    context = benchmark.sparkSession.sparkContext
    found = []
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).orderBy("item_id", "text").collect()
        found.append(_lookup(context.broadcast(ItemIndex.of([tuple(r) for r in rows])))(text))
    return F.concat(*found) if blocks > 1 else found[0]


def contaminated_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, start, end, edits) of every benchmark item in every document."""
    found = docs.select("doc_id", F.explode(benchmark_matches(F.col("text"), benchmark)).alias("match"))
    return found.select("doc_id", "match.*")


def without_benchmark_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents in which no benchmark item is found; a NULL text has none."""
    return docs.where(F.size(benchmark_matches(F.col("text"), benchmark)) == 0)


def _lookup(index: Broadcast):
    @F.arrow_udf(_MATCHES)
    def look_up(texts: pa.Array) -> pa.Array:
        found: list[list[dict]] = [[] for _ in range(len(texts))]
        for low, _, data, offsets in text_blocks(texts):
            for row, match in _matches(data, offsets, index.value):
                found[low + row].append(match)
        fields = pa.struct([("item_id", pa.int64()), ("start", pa.int32()), ("end", pa.int32()), ("edits", pa.int32())])
        return pa.array(found, pa.list_(fields))

    return look_up


def _plain(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Comparable bytes with single spaces, and the places in ``data`` they come from.

    A document that does not start with a space gets none, so its edges stay apart by position.
    """
    plain = _PLAIN[data]
    kept = np.ones(len(plain), bool)
    kept[1:] = (plain[1:] != 32) | (plain[:-1] != 32)
    inner = offsets[(offsets > 0) & (offsets < len(plain))]
    kept[inner] = True
    places = np.flatnonzero(kept)
    return plain[places], places


def _grams(plain: np.ndarray) -> np.ndarray:
    """Every eight neighbouring bytes as one number."""
    if len(plain) < Q:
        return np.zeros(0, np.uint64)
    return np.lib.stride_tricks.as_strided(plain, (len(plain) - Q + 1, Q), (1, 1)).copy().view(np.uint64).ravel()


def _slots(grams: np.ndarray, bits: int) -> np.ndarray:
    return (grams * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - bits)).astype(np.int64)


def _matches(data: np.ndarray, offsets: np.ndarray, index: ItemIndex):
    """(document, match) for the documents of a block."""
    plain, places = _plain(data, offsets)
    grams = _grams(plain)
    at = np.flatnonzero(index.seen[_slots(grams, len(index.seen).bit_length() - 1)])
    first, last = (np.searchsorted(index.grams, grams[at], side) for side in ("left", "right"))
    counts = last - first
    taken: dict[tuple[int, int], int] = {}  # where the last match of an item in a document ends
    reach = 2 * max(map(len, index.texts), default=0)
    low = 0
    while low < len(at):
        # Stretches of a bounded number of hits overlap by more than any match.
        high = max(int(np.searchsorted(np.cumsum(counts[low:]), HITS_AT_ONCE)) + low + 1, int(np.searchsorted(at, at[low] + 2 * reach)))
        yield from _stretch_matches(data, offsets, plain, places, index, at[low:high], first[low:high], counts[low:high], taken)
        low = max(int(np.searchsorted(at, at[high - 1] - reach)), low + 1) if high < len(at) else high


def _stretch_matches(data: np.ndarray, offsets: np.ndarray, plain: np.ndarray, places: np.ndarray, index: ItemIndex,
                     at: np.ndarray, first: np.ndarray, counts: np.ndarray, taken: dict[tuple[int, int], int]):
    """Matches around the q-grams at ``at``, each of which has ``counts`` places in items from ``first`` on."""
    at = np.repeat(at, counts)
    if not len(at):
        return
    hit = np.arange(len(at)) + np.repeat(first - (np.cumsum(counts) - counts), counts)
    item, place = index.items[hit], index.places[hit]
    diagonal = at - place
    sizes = np.array([len(t) for t in index.texts])
    edits = np.minimum((EDIT_RATE * sizes).astype(np.int64), np.maximum(sizes // Q - 1, 0))
    needed = sizes - Q + 1 - edits * Q
    # Bands are 2 (k + 1) diagonals wide and start every k + 1, so any k + 1 neighbours share one.
    step = edits[item] + 1
    band = diagonal // step
    low, width = int(band.min()) - 1, int(band.max() - band.min()) + 2
    keys = item * width + band - low
    keys = np.concatenate([keys, keys - 1])
    order = np.argsort(keys)
    keys, shared = keys[order], np.concatenate([place, place])[order]
    items, bands = keys // width, keys % width + low
    starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    ends = np.append(starts[1:], len(bands))
    full = np.flatnonzero(ends - starts >= needed[items[starts]])
    # A q-gram of the item counts once, however often the band repeats it.
    full = [i for i in full if len(np.unique(shared[starts[i]:ends[i]])) >= needed[items[starts[i]]]]
    edges = np.searchsorted(places, offsets)
    for item, band in zip(items[starts[full]].tolist(), bands[starts[full]].tolist()):
        k = int(edits[item])
        begin = band * (k + 1)
        # The passage starts in the band and may lie across the edge of a document only as far as k allows.
        middle = min(max(begin + k + sizes[item] // 2, 0), len(plain) - 1)
        row = int(np.searchsorted(edges, middle, "right")) - 1
        low, high = max(begin - k, edges[row]), min(begin + 3 * k + 2 + sizes[item], edges[row + 1])
        aligned = align(index.texts[item], plain[low:high], k)
        if aligned is None or low + aligned[0] < taken.get((row, item), -1):
            continue
        start, end, cost = low + aligned[0], low + aligned[1], aligned[2]
        taken[row, item] = end
        characters = np.cumsum((data[offsets[row]:offsets[row + 1]] & 0xC0) != 0x80)
        yield row, {"item_id": int(index.ids[item]), "start": int(characters[places[start] - offsets[row]]) - 1,
                    "end": int(characters[places[end - 1] - offsets[row]]), "edits": cost}


def align(item: np.ndarray, text: np.ndarray, most: int) -> tuple[int, int, int] | None:
    """(start, end, edits) of the place in ``text`` that matches ``item`` best, or None beyond ``most`` edits.

    Only the band of diagonals is filled that such a match can touch: those on which an item can start, and
    ``most`` to each side.  An exact match needs no table.
    """
    found = text.tobytes().find(item.tobytes())
    if found >= 0:
        return found, found + len(item), 0
    spare = len(text) - len(item)
    if spare < -most:
        return None
    # Place j of the band is column row + j - most.  Byte 255 is in no text and stands for what lies outside.
    width = spare + 2 * most + 1
    padded = np.full(len(item) + width, 255, np.uint8)
    padded[most:most + len(text)] = text[:len(padded) - most]
    places = np.arange(width)
    far = len(item) + len(text) + 1
    costs, origins = np.where(places >= most, 0, far), np.maximum(places - most, 0)
    for row, byte in enumerate(item):
        change = costs + (padded[row:row + width] != byte)
        lost = np.append(costs[1:], far) + 1
        best = np.minimum(change, lost)
        source = np.where(change <= lost, origins, np.append(origins[1:], 0))
        # An added character continues from the left: a running minimum of cost minus place.
        key = (best - places) * width + places
        left = np.minimum.accumulate(key) % width
        costs, origins = best[left] + places - left, source[left]
        if costs.min() > most:
            return None
    ends = len(item) + places - most
    costs = np.where((ends >= 0) & (ends <= len(text)), costs, far)
    end = int(costs.argmin())
    return (int(origins[end]), int(ends[end]), int(costs[end])) if costs[end] <= most else None
