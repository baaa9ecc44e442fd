"""Byte-pair encoding of words, all words of a batch at once, with an index of where each pair occurs.

The vocabulary is a ``tokenizers`` file with word ends, whose pieces never hold white space. Texts are
cut at spaces and line breaks, and each distinct word is encoded once. The index maps every pair that can
merge to all its places among the new words. Merges run in ascending rank, and each one updates only the
places beside it, so a word of a million letters takes little more time than a million short ones.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

_BETWEEN, _MERGED = -1, -2  # in place of a symbol: between two pieces, and joined to the symbol before


class PairMerges:
    """Which pairs of symbols merge, into what, and in which order."""

    def __init__(self, vocabulary: dict[str, int], merges: list[tuple[str, str]]):
        self.merges = [(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in merges]
        self.rank = {(a, b): rank for rank, (a, b, _) in reversed(list(enumerate(self.merges)))}

    def apply(self, pieces: list[list[int]]) -> list[bytes]:
        """Merges the symbols of each piece until no pair is left that can merge; gives packed 32-bit integers."""
        symbols = [s for piece in pieces for s in (*piece, _BETWEEN)]
        before, after = list(range(-1, len(symbols))), list(range(1, len(symbols) + 1))
        rank_of, places = self.rank.get, {}
        for at, rank in enumerate(map(rank_of, zip(symbols, symbols[1:]))):
            if rank is not None:
                if rank not in places:
                    places[rank] = []
                places[rank].append(at)
        active = list(places)
        heapify(active)
        while active:
            rank = heappop(active)
            first, second, merged = self.merges[rank]
            waiting = sorted(places.pop(rank))
            for done, at in enumerate(waiting, 1):
                other = after[at]
                if symbols[at] != first or symbols[other] != second:
                    continue  # an earlier merge took one of the two
                symbols[at], symbols[other] = merged, _MERGED
                after[at] = right = after[other]
                before[right] = at
                left = before[at]  # -1 before the first symbol: the last one, which ends a piece
                from_left = rank_of((symbols[left], merged))
                if from_left is not None:
                    if from_left not in places:
                        places[from_left] = []
                        heappush(active, from_left)
                    places[from_left].append(left)
                from_here = rank_of((merged, symbols[right]))
                if from_here is not None:
                    if from_here not in places:
                        places[from_here] = []
                        heappush(active, from_here)
                    places[from_here].append(at)
                if active and active[0] < rank:
                    if done < len(waiting):  # the new pair goes first
                        places.setdefault(rank, []).extend(waiting[done:])
                        heappush(active, rank)
                    break
        left_over = np.array(symbols, dtype=np.int32)
        left_over = left_over[left_over != _MERGED]
        ends = (4 * np.flatnonzero(left_over == _BETWEEN)).tolist()
        packed = left_over.tobytes()
        return [packed[start:end] for start, end in zip([0, *(e + 4 for e in ends)], ends)]


class _Memory:
    """Values that were worked out before; forgets those not asked for while ``limit`` others came."""

    def __init__(self, limit: int):
        self.limit, self.new, self.old = limit, {}, {}

    def recall(self, keys: set[str], compute: Callable[[list[str]], list[bytes]]) -> dict[str, bytes]:
        """A dictionary that holds at least the values of ``keys``."""
        if len(self.new) + len(keys) > self.limit:
            self.new, self.old = {}, self.new
        missing = keys.difference(self.new)
        self.new.update((key, self.old[key]) for key in missing if key in self.old)
        if missing := list(missing.difference(self.new)):
            self.new.update(zip(missing, compute(missing)))
        return self.new


class WordEncoder:
    """Token ids of texts by the content of a tokenizer file.

    Up to ``limit`` words and as many pieces are remembered. When they are full, a new memory starts and
    takes over what is used again, so frequent words are never encoded twice.
    """

    def __init__(self, content: str, limit: int = 500_000):
        import regex
        from tokenizers import Tokenizer

        settings = json.loads(content)
        model, normalizer, pre_tokenizer = settings["model"], settings["normalizer"], settings["pre_tokenizer"]
        steps = [step["type"] for step in normalizer["normalizers"] + pre_tokenizer["pretokenizers"]]
        if steps != ["NFC", "Replace", "Lowercase", "Split", "ByteLevel"] or model["type"] != "BPE" or settings["decoder"]:
            raise ValueError("only lower-casing BPE files with one split pattern and no decoder are supported")
        self.pattern = regex.compile(pre_tokenizer["pretokenizers"][0]["pattern"]["Regex"])
        self.library = Tokenizer.from_str(content)
        self.special = {t["content"]: t["id"] for t in settings["added_tokens"]}
        self.at_special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self.vocabulary, self.word_end = model["vocab"], model["end_of_word_suffix"] or ""
        self.merges = PairMerges(self.vocabulary, [m.split(" ") if isinstance(m, str) else m for m in model["merges"]])
        self.words, self.pieces = _Memory(limit), _Memory(limit)

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text, packed as 32-bit integers."""
        cut = [text.replace("\n", " ").split(" ") for text in texts]
        words = self.words.recall(set().union(*cut), self._learn)
        return [b"".join(map(words.__getitem__, row)) for row in cut]

    def _learn(self, words: list[str]) -> list[bytes]:
        parts = [self._split(word) for word in words]
        ids = self.pieces.recall({p for found in parts for p in found}, self._merge).__getitem__
        return [ids(found[0]) if len(found) == 1 else b"".join(map(ids, found)) for found in parts]

    def _merge(self, pieces: list[str]) -> list[bytes]:
        number, end, special = self.vocabulary.__getitem__, self.word_end, self.special
        return self.merges.apply([[special[p]] if p in special else [*map(number, p[:-1]), number(p[-1] + end)] for p in pieces])

    def _split(self, word: str) -> list[str]:
        parts = self.at_special.split(word) if self.at_special else [word]
        return [p for part in parts for p in ([part] if part in self.special else self._pieces(part))]

    def _pieces(self, word: str) -> list[str]:
        if word.isascii() and word.isprintable():  # its own normal form but for capitals, and its own bytes
            return self.pattern.findall(word.lower())
        return [p for p, _ in self.library.pre_tokenizer.pre_tokenize_str(self.library.normalizer.normalize_str(word))]


@lru_cache(maxsize=2)
def _encoder(content: str) -> WordEncoder:
    return WordEncoder(content)


def _content(path: str) -> str:
    with open(path, encoding="utf-8") as f:
        return f.read()


def encode_words(text: Column, tokenizer_path: str) -> Column:
    """Token ids of each whole text (array of int); a null or empty text has none.

    Special tokens are recognised where a text holds their strings, and none are added. The file
    is read here and travels with the query, so executors need no copy of it.
    """
    content = _content(tokenizer_path)

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        rows = _encoder(content).encode([t or "" for t in texts.to_pylist()])
        offsets = np.cumsum([0, *(len(row) // 4 for row in rows)], dtype=np.int32)
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(rows), np.int32)))

    return encode(text)


def decode_words(ids: Column, tokenizer_path: str) -> Column:
    """The tokens of each id array, joined by a space: what a file without a decoder gives. Null gives an empty text."""
    content = _content(tokenizer_path)

    @F.arrow_udf("string")
    def decode(rows: pa.Array) -> pa.Array:
        names = list(map(_names(content).__getitem__, rows.flatten().to_pylist()))
        ends = np.cumsum(rows.value_lengths().fill_null(0)).tolist()
        return pa.array((" ".join(names[start:end]) for start, end in zip([0, *ends], ends)), pa.string())

    return decode(ids)


@lru_cache(maxsize=2)
def _names(content: str) -> dict[int, str]:
    settings = json.loads(content)
    added = {t["id"]: t["content"] for t in settings["added_tokens"]}
    return {i: name for name, i in settings["model"]["vocab"].items()} | added
