"""Token ids of whole texts with a given tokenizer file, at a few megabytes a second.

A byte-pair tokenizer never merges across the gap before a word, so the ids of
a text are the ids of its words, one after the other.  Each Python worker keeps
the ids of words it has met and hands only new words to the tokenizer.
"""

from __future__ import annotations

import os
import re
from codecs import charmap_decode
from collections.abc import Sequence
from itertools import chain

import numpy as np
import pandas as pd
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from crashlens.llm.words import give_back_memory, hash_spans

PIECES_AT_ONCE = 4096

_GAP, _LETTER, _PUNCTUATION, _VISIBLE = 1, 2, 3, 4
_KINDS = np.zeros(256, np.uint8)
_KINDS[33:127] = _VISIBLE
_KINDS[[ord(c) for c in " \n"]] = _GAP
_KINDS[[c for c in range(127) if chr(c).isalpha()]] = _LETTER
_KINDS[[ord(c) for c in ",.;:!?"]] = _PUNCTUATION
_PLAIN_WORD = re.compile(rb" (?:[A-Za-z]|\xc3[\x80-\x96\x98-\xb6\xb8-\xbf])+")  # a space and letters, which no tokenizer splits


class WordEncoder:
    """Encodes documents word by word and remembers words it has met, at some 100 bytes each.

    After ``known_words`` words it starts a new collection and keeps one older
    one, from which words that occur again are taken over.
    """

    def __init__(self, path: str, known_words: int):
        self.known_words = known_words
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task a core
        self._tokenizer = Tokenizer.from_file(path)
        self._model, splitter = self._tokenizer.model, self._tokenizer.pre_tokenizer
        # A byte-level tokenizer takes a plain word as it is, one character for each byte, if no added token has only letters.
        self._characters = ""
        added = [token.content for token in self._tokenizer.get_added_tokens_decoder().values()]
        if (self._tokenizer.normalizer is None and isinstance(splitter, ByteLevel) and splitter.use_regex and not splitter.add_prefix_space
                and not any(content.replace(" ", "a").isalpha() for content in added)):
            known = {byte: spelt for c in map(chr, range(256)) for byte, spelt in zip(c.encode(), splitter.pre_tokenize_str(c)[0][0])}
            self._characters = "".join(known.get(byte, "\ufffe") for byte in range(256))
        self._known = self._older = _Collection()

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(all ids, first id of each document) of the UTF-8 documents ``data[offsets[i]:offsets[i + 1]]``.

        The second array has one more entry than there are documents.
        """
        if len(self._known.words) > self.known_words:
            self._known, self._older = _Collection(), self._known
        starts = _word_starts(data, offsets)
        ends = np.append(starts[1:], len(data))
        codes, words = pd.factorize(hash_spans(data, starts, ends))
        places = self._known.words.get_indexer(words)
        missing = np.flatnonzero(places < 0)
        if len(missing):
            older = self._older.words.get_indexer(words[missing])
            again, new = missing[older >= 0], missing[older < 0]
            first = np.empty(len(words), np.int64)
            first[codes[::-1]] = np.arange(len(codes) - 1, -1, -1)
            text = data.tobytes()
            spelt = [text[i:j] for i, j in zip(starts[first[new]].tolist(), ends[first[new]].tolist())]
            places[np.concatenate([again, new])] = np.arange(len(missing)) + len(self._known.words)
            self._known.add(words[again], *self._older.ids_of(older[older >= 0]))
            self._known.add(words[new], *self._encode_words(spelt))
        ids, counts = self._known.ids_of(places[codes])
        return ids, np.concatenate([[0], np.cumsum(counts)])[np.searchsorted(starts, offsets)]

    def _encode_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """(all ids, how many each word has)."""
        found: list[Sequence[int]] = [()] * len(words)
        others = []
        for i, word in enumerate(words):
            if self._characters and _PLAIN_WORD.fullmatch(word):
                found[i] = [token.id for token in self._model.tokenize(charmap_decode(word, "strict", self._characters)[0])]
            else:
                others.append(i)
        for low in range(0, len(others), PIECES_AT_ONCE):  # the tokenizer's results are far larger than their ids
            some = others[low:low + PIECES_AT_ONCE]
            encodings = self._tokenizer.encode_batch_fast([words[i].decode("utf-8", "replace") for i in some], add_special_tokens=False)
            for i, encoding in zip(some, encodings):
                found[i] = encoding.ids
        return np.fromiter(chain.from_iterable(found), np.int32), np.fromiter(map(len, found), np.int64, len(found))


class _Collection:
    """Hashes of words, and their ids one after the other."""

    def __init__(self) -> None:
        self.words = pd.Index(np.zeros(0, np.uint64))
        self._ids = np.zeros(0, np.int32)
        self._begins = np.zeros(1, np.int64)  # of a word's ids; the next entry is their end

    def add(self, words: np.ndarray, ids: np.ndarray, counts: np.ndarray) -> None:
        if len(words):
            self.words = self.words.append(pd.Index(words))
            self._begins = np.concatenate([self._begins, self._begins[-1] + np.cumsum(counts)])
            self._ids = np.concatenate([self._ids, ids])

    def ids_of(self, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(all ids, how many each word has) of the words at these places."""
        begins = self._begins[places]
        counts = self._begins[places + 1] - begins
        upto = np.cumsum(counts)
        return self._ids[np.repeat(begins - upto + counts, counts) + np.arange(upto[-1] if len(upto) else 0)], counts


def _word_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Starts of pieces that tokenizers treat apart: documents, white space after a visible
    character, and punctuation after a letter.

    A run of white space stays in one piece.  Beyond ASCII, only characters that
    start with byte 0xC3 (accented letters) count as letters.
    """
    cut = np.zeros(len(data), bool)
    if len(data) > 1:
        accented = np.zeros(len(data), bool)
        accented[1:] = (data[1:] >= 128) & (data[:-1] == 0xC3) & (data[1:] != 0x97) & (data[1:] != 0xB7)
        kinds = _KINDS[data]
        letter = (kinds == _LETTER) | accented
        visible = letter | (kinds >= _PUNCTUATION)
        cut[1:] = (kinds[1:] == _GAP) & visible[:-1] | (kinds[1:] == _PUNCTUATION) & letter[:-1]
    cut[offsets[:-1][np.diff(offsets) > 0]] = True
    return np.flatnonzero(cut)


_encoders: dict[str, WordEncoder] = {}


def encoder(path: str, known_words: int = 250_000) -> WordEncoder:
    """The encoder of this Python process for a tokenizer file."""
    if path not in _encoders:
        _encoders[path] = WordEncoder(path, known_words)
    return _encoders[path]


def forget_encoders() -> None:
    """Frees the memory of this process's encoders, for steps that follow tokenising in reused Python workers."""
    if _encoders:
        _encoders.clear()
        give_back_memory()
