"""Judges texts by plain rules and by how well the rest of the corpus predicts them.

The language model is a modified Kneser-Ney model of word pairs, counted over all
documents.  They form two halves, and each half is judged by what the other one
holds, so a text's own words don't speak for it.  A text goes to a half by the
smallest hash of its pairs, which copies and most near copies share, so they
don't speak for each other either.  Words are marked with the language of their
document.  Each language thus has a model of its own, and its own band of usual
perplexities; documents outside it are rejected.

Words are hashed to 2^18 slots.  What belongs to a word (its uses and followers)
is thus a table of fixed size.  The pairs grow with the corpus.  They are kept as
sorted arrays, one per range of hashes; documents send their pairs there and get
back what these add to their perplexity.  Pairs that hold at least a 2^20th of all
uses would crowd their range.  There are at most 2^20 of them, so every task gets
their counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.llm.storage import stored
from crashlens.llm.vectors import added_up
from crashlens.llm.words import hash_spans, mixed, text_blocks, word_spans

SLOT_BITS = 18
DOC_BITS = 64 - 2 * SLOT_BITS  # an entry holds a pair's hash and its document's place in the batch
RANGE_BYTES = 1 << 25  # of text for each range of pairs
FREQUENT_PAIRS = 1 << 20
LEAST_RANGE = 0.1  # of the middle half of a language's perplexities, in nats
NATS = 1 << 16  # logarithms are added up as whole numbers, so sums don't depend on their order

_FACTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
_DOCUMENT = f"doc_id long, lang string, {', '.join(f'{f} long' for f in _FACTS)}"
_RANGES = "part int, pairs binary, uses binary"
_REQUESTS = f"{_RANGES}, block long, docs binary, facts array<struct<{_DOCUMENT.replace(' long', ':long').replace(' string', ':string')}, half:long>>"
_SPREAD = 0x9E3779B97  # a multiplier that turns pairs into evenly spread hashes, and its inverse
_GATHER = pow(_SPREAD, -1, 1 << 2 * SLOT_BITS)
_SYMBOLS = np.zeros(256, bool)
_SYMBOLS[[ord(c) for c in "#*$%&|<>"]] = True


def judge_quality(docs: DataFrame, least_words: int = 50, most_repeated: int = 50, spread: float = 2.0, spread_below: float = 8.0) -> DataFrame:
    """Per row of ``doc_id``, ``text`` and ``lang``: counts, ``log_perplexity`` (nats a word), ``base_failed`` and ``kept``.

    ``n_words`` are runs without ASCII white space, ``word_chars`` the characters in them, ``n_symbols``
    the characters of ``#*$%&|<>``, ``n_dup_lines`` lines with a word that equal an earlier one of the text, and
    ``n_repeat_words`` the words in runs of three that the text holds more than once.

    A text fails the plain rules with fewer than ``least_words`` words, or more than
    ``most_repeated`` percent of them repeated.  Of the others, those are kept whose log
    perplexity lies at most ``spread`` interquartile ranges above the upper quartile of
    their language, and ``spread_below`` below the lower one (near copies in different
    halves come low).  A NULL text is an empty one, and a NULL language is one of its own.
    Repeated rows are judged alike.  Other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text", F.col("lang").cast("string"))
    ranges = (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // RANGE_BYTES + 1
    counts = stored(texts.mapInArrow(_pair_counts(ranges), _RANGES).groupBy("part").applyInArrow(_merged, _RANGES), "pair_counts", "zstd")
    model = docs.sparkSession.sparkContext.broadcast(_model(counts))
    requests = texts.mapInArrow(_requests(model, ranges), _REQUESTS).unionByName(counts, allowMissingColumns=True)
    answers = requests.groupBy("part").applyInArrow(_looked_up(model), _REQUESTS)
    found = answers.groupBy("block").applyInArrow(_by_document, f"{_DOCUMENT}, total long")
    n_words = F.col("n_words")
    found = found.select(
        "doc_id", "lang", *_FACTS, F.when(n_words > 0, F.col("total") / NATS / n_words).alias("log_perplexity"),
        ((n_words < least_words) | (100 * F.col("n_repeat_words") > most_repeated * n_words)).alias("base_failed"))
    return _within_bands(stored(found, "text_quality"), spread_below, spread)


def _within_bands(found: DataFrame, below: float, above: float) -> DataFrame:
    """Adds ``kept``.  Copies of a text count once in the quartiles, which are exact to a hundredth."""
    distinct = found.where("NOT base_failed").select("lang", "n_words", "log_perplexity").distinct()
    levels = distinct.groupBy("lang", F.round(F.col("log_perplexity") * 100).alias("level")).agg(F.count(F.lit(1)).alias("texts"))
    quartiles = levels.groupBy(F.col("lang").alias("_lang")).agg(F.percentile("level", F.array(F.lit(0.25), F.lit(0.75)), F.col("texts")).alias("_q"))
    low, high = F.col("_q")[0] / 100, F.col("_q")[1] / 100
    span = F.greatest(high - low, F.lit(LEAST_RANGE))
    usual = F.col("log_perplexity").between(low - below * span, high + above * span)
    return found.join(quartiles, F.col("lang").eqNullSafe(F.col("_lang")), "left").select(
        *found.columns, (~F.col("base_failed") & F.coalesce(usual, F.lit(False))).alias("kept"))


@dataclass
class WordPairs:
    """The texts of a batch: what the plain rules count, and each document's distinct pairs, in order of their hash."""

    facts: np.ndarray
    halves: np.ndarray
    keys: np.ndarray
    docs: np.ndarray
    uses: np.ndarray


def _word_pairs(batch: pa.RecordBatch) -> WordPairs:
    languages = batch.column("lang").dictionary_encode()
    marks = np.array([0, *(xxhash.xxh64_intdigest(lang, 1) for lang in languages.dictionary.to_pylist())], np.uint64)
    marks = marks[languages.indices.fill_null(-1).to_numpy() + 1]
    facts, halves, found = np.zeros((len(_FACTS), len(batch)), np.int64), np.zeros(len(batch), np.int64), [np.zeros(0, np.uint64)]
    for low, high, data, offsets in text_blocks(batch.column("text")):
        starts, ends, first = word_spans(data, offsets)
        words = hash_spans(data, starts, ends)
        counts = np.diff(first)
        doc = np.repeat(np.arange(high - low), counts)
        facts[:, low:high] = [counts, _by_document_sum((data & 0xC0) != 0x80, offsets) - _by_document_sum(_spaces(data), offsets),
                              _by_document_sum(_SYMBOLS[data], offsets), _repeated_lines(data, offsets), _repeated_words(words, doc, high - low)]
        slots = mixed(words ^ marks[low:high][doc]) >> np.uint64(64 - SLOT_BITS)
        before = np.roll(slots, 1)
        begins, filled = first[:-1][counts > 0], np.flatnonzero(counts)
        before[begins] = mixed(marks[low:high][filled]) >> np.uint64(64 - SLOT_BITS)  # stands for the start of a text
        keys = _key(before << np.uint64(SLOT_BITS) | slots)
        if len(begins):
            halves[low + filled] = mixed(np.minimum.reduceat(mixed(keys), begins)) & np.uint64(1)
        found.append(keys << np.uint64(DOC_BITS) | (doc + low).astype(np.uint64))
    entries, uses = np.unique(np.concatenate(found), return_counts=True)
    return WordPairs(facts, halves, entries >> np.uint64(DOC_BITS), (entries & np.uint64((1 << DOC_BITS) - 1)).astype(np.int64), uses)


def _key(pairs: np.ndarray) -> np.ndarray:
    return pairs * np.uint64(_SPREAD) & np.uint64((1 << 2 * SLOT_BITS) - 1)


def _slots(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(word, follower) of each pair's hash."""
    pairs = (keys * np.uint64(_GATHER) & np.uint64((1 << 2 * SLOT_BITS) - 1)).astype(np.int64)
    return pairs >> SLOT_BITS, pairs & (1 << SLOT_BITS) - 1


def _spaces(data: np.ndarray) -> np.ndarray:
    return (data == 32) | (data >= 9) & (data <= 13)


def _by_document_sum(marked: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate([[0], np.cumsum(marked)])[offsets])


def _repeated_lines(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Per document, its lines with a word that equal an earlier one."""
    breaks = np.flatnonzero(data == 10)
    starts = np.unique(np.concatenate([offsets[:-1][np.diff(offsets) > 0], breaks + 1]))
    starts = starts[starts < len(data)]
    doc = np.searchsorted(offsets, starts, "right") - 1
    ends = np.minimum(np.append(breaks, len(data))[np.searchsorted(breaks, starts)], offsets[doc + 1])
    filled = np.concatenate([[0], np.cumsum(~_spaces(data))])
    keys = hash_spans(data, starts, ends)
    with_word = filled[ends] > filled[starts]
    keys, doc = _in_document(keys[with_word], doc[with_word]), doc[with_word]
    _, first = np.unique(keys, return_index=True)
    return np.bincount(doc, minlength=len(offsets) - 1) - np.bincount(doc[first], minlength=len(offsets) - 1)


def _repeated_words(words: np.ndarray, doc: np.ndarray, docs: int) -> np.ndarray:
    """Per document, the words in runs of three words that it holds more than once."""
    runs = _in_document(mixed(mixed(words[:-2]) + words[1:-1]) + words[2:], doc[2:])
    runs, at = runs[doc[:-2] == doc[2:]], np.flatnonzero(doc[:-2] == doc[2:])
    _, which, uses = np.unique(runs, return_inverse=True, return_counts=True)
    at = at[uses[which] > 1]
    repeated = np.zeros(len(words), bool)
    repeated[at] = repeated[at + 1] = repeated[at + 2] = True
    return np.bincount(doc[repeated], minlength=docs)


def _in_document(keys: np.ndarray, doc: np.ndarray) -> np.ndarray:
    return mixed(keys ^ mixed(doc.astype(np.uint64) + np.uint64(1)))


def _packed(values: np.ndarray) -> bytes:
    """Whole numbers as compressed bytes: all first bytes, then all second ones, and so on."""
    planes = np.ascontiguousarray(np.ascontiguousarray(values, np.int64).view(np.uint8).reshape(-1, 8).T)
    return len(values).to_bytes(8, "little") + pa.compress(planes.tobytes(), "zstd", asbytes=True)


def _unpacked(packed: bytes) -> np.ndarray:
    count = int.from_bytes(packed[:8], "little")
    planes = np.frombuffer(pa.decompress(packed[8:], 8 * count, "zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(8, -1).T).view(np.int64).ravel()


def _packed_keys(keys: np.ndarray) -> bytes:
    """Hashes in ascending order, of which only the steps are kept."""
    return _packed(np.diff(keys.astype(np.int64), prepend=0))


def _unpacked_keys(packed: bytes) -> np.ndarray:
    return np.cumsum(_unpacked(packed)).astype(np.uint64)


def _joined(column: pa.ChunkedArray) -> np.ndarray:
    return np.concatenate([np.zeros(0, np.int64), *map(_unpacked, column.to_pylist())])


def _summed(keys: np.ndarray, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, and the sum of the numbers of each."""
    if not len(keys):
        return keys, numbers
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return keys[first], np.add.reduceat(numbers[order], first)


def _slices(keys: np.ndarray, ranges: int) -> Iterator[tuple[int, slice]]:
    """The ranges that sorted hashes fall into, with the part of the array in each."""
    part = (keys * np.uint64(ranges) >> np.uint64(2 * SLOT_BITS)).astype(np.int64)
    found, first = np.unique(part, return_index=True)
    yield from zip(found.tolist(), map(slice, first.tolist(), [*first[1:].tolist(), len(keys)]))


def _pair_counts(ranges: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = _word_pairs(batch)
            by_half = np.zeros((len(found.keys), 2), np.int64)
            by_half[np.arange(len(found.keys)), found.halves[found.docs]] = found.uses
            keys, uses = _summed(found.keys, by_half)
            rows = [(part, _packed_keys(keys[at]), _packed(uses[at].T.ravel())) for part, at in _slices(keys, ranges)]
            yield _rows(rows)

    return count


def _rows(rows: list[tuple[int, bytes, bytes]]) -> pa.RecordBatch:
    parts, pairs, uses = zip(*rows) if rows else ((), (), ())
    return pa.RecordBatch.from_arrays([pa.array(parts, pa.int32()), pa.array(pairs, pa.binary()), pa.array(uses, pa.binary())], names=["part", "pairs", "uses"])


def _counts(rows: pa.RecordBatch | pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """The hashed pairs of some rows, and how often each half uses them."""
    uses = [_unpacked(packed).reshape(2, -1).T for packed in rows.column("uses").to_pylist()]
    keys = map(_unpacked_keys, rows.column("pairs").to_pylist())
    return np.concatenate([np.zeros(0, np.uint64), *keys]), np.concatenate([np.zeros((0, 2), np.int64), *uses])


def _merged(table: pa.Table) -> pa.Table:
    keys, uses = _summed(*_counts(table))
    return pa.Table.from_batches([_rows([(table.column("part")[0].as_py(), _packed_keys(keys), _packed(uses.T.ravel()))])])


@dataclass
class PairModel:
    """What all tasks need to know: per half the figures of each word slot, the discounts, and the most frequent pairs."""

    uses: np.ndarray  # of a word that another follows
    left_over: np.ndarray  # share of these that the discounts set aside for pairs not seen
    follows: np.ndarray  # share of all distinct pairs that end with the word
    discounts: np.ndarray
    pairs: np.ndarray
    counts: np.ndarray

    def scores(self, keys: np.ndarray, half: np.ndarray, own: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """What ``own`` uses of pairs add to the perplexity of documents of a half, given the ``counts`` of both."""
        (word, follower), other = _slots(keys), 1 - half
        count = counts[np.arange(len(counts)), other]
        seen = np.maximum(count - self.discounts[np.minimum(count, 3)], 0) / self.uses[other, word]
        likely = seen + self.left_over[other, word] * self.follows[other, follower]
        return np.rint(-np.log(likely) * NATS).astype(np.int64) * own

    def known(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(whether it is frequent, its counts) of each pair."""
        if not len(self.pairs):
            return np.zeros(len(keys), bool), np.zeros((len(keys), 2), np.int64)
        place = np.minimum(np.searchsorted(self.pairs, keys), len(self.pairs) - 1)
        return self.pairs[place] == keys, self.counts[place]


def _model(counts: DataFrame) -> PairModel:
    slots = 1 << SLOT_BITS

    def part(batch: pa.RecordBatch) -> np.ndarray:
        pairs, uses = _counts(batch)
        word, follower = _slots(pairs)
        out = np.zeros((2, 6, slots), np.int64)
        for half, used in enumerate(uses.T):
            np.add.at(out[half, 0], word, used)
            for n in (1, 2, 3):
                out[half, n] = np.bincount(word[used == n] if n < 3 else word[used >= 3], minlength=slots)
            out[half, 4] = np.bincount(follower[used > 0], minlength=slots)
            out[half, 5] = np.bincount(np.minimum(used, 5), minlength=slots)  # pairs used once, twice, ... to four times
        return out

    totals, once, twice, more, follows, several = added_up(counts, part, (2, 6, slots)).swapaxes(0, 1)
    n1, n2, n3, n4 = (int(n) for n in several.sum(0)[1:5])
    share = n1 / (n1 + 2 * n2) if n1 else 0.5
    discounts = [0.0, *(np.clip(k - (k + 1) * share * b / a if a else 0.5 * k, 0.1, k) for k, a, b in ((1, n1, n2), (2, n2, n3), (3, n3, n4)))]
    left_over = (discounts[1] * once + discounts[2] * twice + discounts[3] * more) / np.maximum(totals, 1)
    follows = (follows + 1) / (follows.sum(1, keepdims=True) + slots)  # no word is impossible
    least = max(1, -(-int(totals.sum()) // FREQUENT_PAIRS))

    def frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs, uses = _counts(batch)
            often = uses.sum(1) >= least
            yield _rows([(0, _packed_keys(pairs[often]), _packed(uses[often].T.ravel()))])

    pairs, uses = _summed(*_counts(counts.mapInArrow(frequent, _RANGES).toArrow()))
    return PairModel(np.maximum(totals, 1), np.where(totals > 0, left_over, 1.0), follows, np.array(discounts), pairs, uses)


def _document_sums(docs: np.ndarray, scores: np.ndarray) -> tuple[bytes, bytes]:
    docs, sums = _summed(docs, scores)
    return _packed(docs), _packed(sums)


_REQUEST_SCHEMA = pa.schema([("part", pa.int32()), ("pairs", pa.binary()), ("uses", pa.binary()), ("block", pa.int64()), ("docs", pa.binary()),
                             ("facts", pa.list_(pa.struct([("doc_id", pa.int64()), ("lang", pa.string()), *((f, pa.int64()) for f in _FACTS), ("half", pa.int64())])))])


def _requests(model, ranges: int):
    """Per batch of documents a row with its facts and the sums over frequent pairs, and one for each range that it asks.

    The first has a negative number for its range, and passes by the lookups.  In the others each pair's document and half are one number.
    """
    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, number = TaskContext.get().partitionId(), 0
        for batch in batches:
            found, block = _word_pairs(batch), task << 32 | number
            known, counts = model.value.known(found.keys)
            half = found.halves[found.docs]
            docs, sums = _document_sums(found.docs[known], model.value.scores(found.keys[known], half[known], found.uses[known], counts[known]))
            facts = pa.StructArray.from_arrays([batch.column("doc_id"), batch.column("lang"), *map(pa.array, found.facts), pa.array(found.halves)],
                                               fields=list(_REQUEST_SCHEMA.field("facts").type.value_type))
            yield pa.RecordBatch.from_arrays([pa.array([-1 - (task + number) % 2**31], pa.int32()), pa.array([None], pa.binary()), pa.array([sums]), pa.array([block]),
                                              pa.array([docs]), pa.ListArray.from_arrays(pa.array([0, len(batch)], pa.int32()), facts)], schema=_REQUEST_SCHEMA)
            keys, uses, docs = found.keys[~known], found.uses[~known], (2 * found.docs + half)[~known]
            rows = [{"part": part, "pairs": _packed_keys(keys[at]), "uses": _packed(uses[at]), "block": block, "docs": _packed(docs[at])} for part, at in _slices(keys, ranges)]
            yield pa.RecordBatch.from_pylist(rows, _REQUEST_SCHEMA)
            number += 1

    return ask


def _looked_up(model):
    def answer(table: pa.Table) -> pa.Table:
        """Replaces the pairs asked of one range, whose own row has no block, by each document's sum."""
        if table.column("part")[0].as_py() < 0:
            return table
        own = pc.is_null(table.column("block"))
        known, counts = _counts(table.filter(own))
        rows = []
        for row in table.filter(pc.invert(own)).select(["block", "pairs", "uses", "docs"]).to_pylist():
            keys, docs = _unpacked_keys(row["pairs"]), _unpacked(row["docs"])
            scores = model.value.scores(keys, docs % 2, _unpacked(row["uses"]), counts[np.searchsorted(known, keys)])
            docs, sums = _document_sums(docs // 2, scores)
            rows.append({"block": row["block"], "docs": docs, "uses": sums})
        return pa.Table.from_pylist(rows, _REQUEST_SCHEMA)

    return answer


def _by_document(table: pa.Table) -> pa.Table:
    """The documents of one batch with their sums over all ranges."""
    facts = pc.list_flatten(table.column("facts")).combine_chunks()
    total = np.zeros(len(facts), np.int64)
    docs, sums = _summed(_joined(table.column("docs")), _joined(table.column("uses")))
    total[docs] = sums
    return pa.table({**{name: facts.field(name) for name in ("doc_id", "lang", *_FACTS)}, "total": total})
