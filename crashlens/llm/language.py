"""Language identification by cross-parsing.

A suffix automaton of a language's sample text recognises every substring of
it.  A text is read against each automaton and cut greedily into the longest
phrases that the sample contains.  Text in the sample's language needs few
phrases; the language with the fewest phrases a letter, scaled by the sample's
information content, wins.

Every letter of the samples has a symbol of its own, whatever the script.  The
transitions of an automaton are kept in a hash table, whose size depends on the
sample and not on the number of letters, and numpy advances many stretches of
text by one letter at a time.
"""

from __future__ import annotations

import unicodedata
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crashlens.llm.words import text_blocks

UNDETERMINED = "und"
STRETCH = 256  # letters parsed on their own; a cut costs every language at most one phrase
PIECES = 5  # stretches of a longer text that are learned
_GAP, _OTHER, _BREAK, _FIRST = 0, 1, 2, 3  # symbols: no letter, unknown letter, end of a sample text, known letters


@dataclass
class Automaton:
    """Transitions by key, which is a state times the number of symbols plus the symbol.

    A key lies at the slot of its hash, or at one of those after it, with no free slot (-1) in between.
    """

    keys: np.ndarray
    states: np.ndarray
    first: np.ndarray  # the state after one symbol; 0 where the sample lacks it

    def slots(self, keys: np.ndarray) -> np.ndarray:
        return (keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(65 - len(self.keys).bit_length())).astype(np.int64)

    def step(self, states: np.ndarray, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(next states, whether a phrase ended): without a transition, the symbol starts the next phrase."""
        keys = states * len(self.first) + symbols
        at = self.slots(keys)
        held = self.keys[at]
        open_ = np.flatnonzero((held != keys) & (held >= 0))
        while len(open_):
            at[open_] = (at[open_] + 1) % len(self.keys)
            held[open_] = self.keys[at[open_]]
            open_ = open_[(held[open_] != keys[open_]) & (held[open_] >= 0)]
        ended = held != keys
        return np.where(ended, self.first[symbols], self.states[at]), ended


@dataclass
class LanguageModel:
    """Languages in order of name, the letters' symbols and one automaton per language."""

    languages: list[str]
    symbols: dict[str, int]
    automata: list[Automaton]
    scales: list[float]


def learn_languages(docs: DataFrame, documents: int = 40, characters: int = 1000) -> LanguageModel:
    """Learns every value of ``lang`` from a sample of ``docs`` (doc_id, text, lang).

    The sample is bounded: ``documents`` documents per language, drawn by a hash of
    their ids, and ``characters`` characters of each, in stretches from all over
    its text.  Rows without text or language are left out.
    """
    labelled = docs.select("doc_id", "text", "lang").where("lang IS NOT NULL")
    drawn = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    ids = (labelled.select("doc_id", "lang").withColumn("_nth", F.row_number().over(drawn))
           .where(F.col("_nth") <= documents).select("doc_id", "lang").distinct())
    length, piece = F.length("text"), characters // PIECES
    pieces = [F.substring("text", (F.floor((length - piece) * i / (PIECES - 1)) + 1).cast("int"), F.lit(piece)) for i in range(PIECES)]
    sample = F.when(length <= characters, F.col("text")).otherwise(F.concat_ws("\n", *pieces))
    rows = labelled.join(F.broadcast(ids), ["doc_id", "lang"]).select("lang", sample.alias("text")).collect()
    texts: dict[str, list[str]] = {}
    for lang, text in sorted((r.lang, r.text) for r in rows if r.text):
        texts.setdefault(lang, []).append(text.lower())
    letters = sorted({c for sample in texts.values() for text in sample for c in text if c.isalpha()})
    symbols = {c: _FIRST + i for i, c in enumerate(letters)}
    classes = _letter_classes(symbols)
    automata, scales = [], []
    for sample in texts.values():
        coded = np.concatenate([np.append(_squeeze(classes[_code_points(t)], np.zeros(1, np.int64))[0], _BREAK) for t in sample])
        automata.append(suffix_automaton(coded.tolist(), _FIRST + len(symbols)))
        scales.append(float(np.log2(len(coded) + 1)))
    return LanguageModel(list(texts), symbols, automata, scales)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, which replace columns of those names.

    ``lang_pred`` is ``und`` and the score 0 where the text is NULL or has no
    letter.  The score is the share of phrases saved against the second-best language.
    Of languages that need equally many, the first by name counts, with a score of 0.
    Each row is judged on its own, so repeated rows get the same answer.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang:string,score:double>")
    def identify(texts: pa.Array) -> pa.Array:
        return _identify(texts, shared.value)

    found = docs.select(F.struct("*").alias("row"), identify("text").alias("found"))
    kept = [F.col("row").getField(c).alias(c) for c in docs.columns if c not in ("lang_pred", "score")]
    return found.select(*kept, F.col("found.lang").alias("lang_pred"), "found.score")


def _identify(texts: pa.Array, model: LanguageModel) -> pa.Array:
    names = np.array([*model.languages, UNDETERMINED], object)
    classes = _cached_classes(model)
    langs, scores = [np.zeros(0, object)], [np.zeros(0)]
    for _, _, data, offsets in text_blocks(texts):
        characters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[offsets]
        symbols, begins = _squeeze(classes[_code_points(data.tobytes().decode("utf-8", "replace"))], characters)
        letters = np.diff(np.concatenate([[0], np.cumsum(symbols != _GAP)])[begins])
        if not model.languages:
            best, score = np.zeros(len(letters), int), np.zeros(len(letters))
        else:
            rates = np.stack([phrases(symbols, begins, automaton) * scale for automaton, scale in zip(model.automata, model.scales)])
            best = rates.argmin(0)
            least, second = np.partition(np.vstack([rates, np.full_like(rates[:1], np.inf)]), 1, axis=0)[:2]
            score = np.where(np.isinf(second), 1.0, 1 - least / np.maximum(second, 1e-9))
        langs.append(names[np.where(letters > 0, best, len(model.languages))])
        scores.append(np.where(letters > 0, np.clip(score, 0, 1), 0.0))
    return pa.StructArray.from_arrays([pa.array(np.concatenate(langs), pa.string()), pa.array(np.concatenate(scores))], ["lang", "score"])


def phrases(symbols: np.ndarray, begins: np.ndarray, automaton: Automaton) -> np.ndarray:
    """Phrases needed for each document, ``symbols[begins[i]:begins[i + 1]]``."""
    stretches = -(-np.diff(begins) // STRETCH)
    owner = np.repeat(np.arange(len(stretches)), stretches)
    starts = begins[owner] + STRETCH * (np.arange(len(owner)) - np.repeat(np.cumsum(stretches) - stretches, stretches))
    lengths = np.minimum(STRETCH, begins[owner + 1] - starts)
    longest_first = np.argsort(-lengths, kind="stable")
    owner, starts, lengths = owner[longest_first], starts[longest_first], lengths[longest_first]
    active = np.searchsorted(-lengths, -np.arange(STRETCH), "left")  # stretches longer than each position
    state = np.zeros(len(owner), np.int64)
    needed = np.ones(len(owner), np.int32)
    for at, n in enumerate(active):
        if not n:
            break
        state[:n], ended = automaton.step(state[:n], symbols[starts[:n] + at])
        needed[:n] += ended
    return np.bincount(owner, needed, len(stretches))


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)


def _letter_classes(symbols: dict[str, int]) -> np.ndarray:
    """The symbol of every code point; upper-case letters share that of their lower case."""
    classes = np.array([_OTHER if unicodedata.category(chr(c))[0] == "L" else _GAP for c in range(0x110000)], np.int32)
    for letter, symbol in symbols.items():
        classes[[ord(c) for c in {letter, letter.upper()} if len(c) == 1]] = symbol
    return classes


_classes: list[tuple[dict[str, int], np.ndarray]] = []


def _cached_classes(model: LanguageModel) -> np.ndarray:
    """The letter classes of the model that this process used last."""
    if not _classes or _classes[0][0] != model.symbols:
        _classes[:] = [(model.symbols, _letter_classes(model.symbols))]
    return _classes[0][1]


def _squeeze(symbols: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Reduces runs of non-letters to one symbol, and moves the documents' edges accordingly."""
    kept = np.ones(len(symbols), bool)
    kept[1:] = (symbols[1:] != _GAP) | (symbols[:-1] != _GAP)
    return symbols[kept], np.concatenate([[0], np.cumsum(kept)])[begins]


def suffix_automaton(text: list[int], width: int) -> Automaton:
    """The automaton that accepts every stretch of ``text``, whose symbols are below ``width``."""
    moves: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for symbol in text:
        new = len(moves)
        moves.append({})
        link.append(0)
        length.append(length[last] + 1)
        at = last
        while at >= 0 and symbol not in moves[at]:
            moves[at][symbol] = new
            at = link[at]
        if at >= 0:
            target = moves[at][symbol]
            if length[target] != length[at] + 1:  # split off the shorter substrings
                copy = len(moves)
                moves.append(dict(moves[target]))
                link.append(link[target])
                length.append(length[at] + 1)
                link[target] = copy
                while at >= 0 and moves[at].get(symbol) == target:
                    moves[at][symbol] = copy
                    at = link[at]
                target = copy
            link[new] = target
        last = new
    keys = np.array([state * width + symbol for state, found in enumerate(moves) for symbol in found], np.int64)
    states = np.array([target for found in moves for target in found.values()], np.int64)
    size = 1 << (2 * len(keys)).bit_length()
    automaton = Automaton(np.full(size, -1, np.int64), np.zeros(size, np.int64), np.zeros(width, np.int64))
    automaton.first[list(moves[0])] = list(moves[0].values())
    at = automaton.slots(keys)
    while len(keys):  # those that find their slot taken try the next one
        free = automaton.keys[at] < 0
        automaton.keys[at[free]] = keys[free]
        placed = automaton.keys[at] == keys
        automaton.states[at[placed]] = states[placed]
        keys, states, at = keys[~placed], states[~placed], (at[~placed] + 1) % size
    return automaton
