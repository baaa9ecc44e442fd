"""Token counts of whole texts from a tokenizer compiled to a finite-state transducer.

The transducer reads a piece of text byte by byte and emits by how many tokens its count
changes. After each byte the last token of what was read is known: it is the one token
ending there whose pair with the token before it the merge rules would leave apart. A
state holds just what later bytes can still change, so there are finitely many; they are
compiled when first reached.

Long texts are read in chunks that may end at any byte. What a chunk does to the state and the
count is worked out without knowing the text before it, and these maps are composed pairwise.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from reelstats.llm.bpe import byte_characters
from reelstats.llm.segments import SegmentMemo


class TokenCounter:
    """Counts the tokens of single pieces, given as one character for each byte.

    A state is the longest end of the text so far that some token begins with, and, for
    every place in it where a token may begin, the token before that place and how far the
    count there is behind. At most ``limit`` states are kept; then compiling starts afresh.
    """

    def __init__(self, merge, vocabulary: dict[str, int], limit: int = 200_000):
        self.merge, self.vocabulary, self.limit = merge, vocabulary, limit
        self.beginnings = {token[:k] for token in vocabulary for k in range(1, len(token))}
        self.apart: dict[tuple[str, str], bool] = {}
        self._reset()

    def _reset(self) -> None:
        start = ("", ((0, "", 0),))
        self.states, self.numbers = [start], {start: 0}
        self.steps: list[dict[str, tuple[int, int]]] = [{}]

    def count(self, piece: str) -> int:
        state = n = 0
        steps = self.steps
        for c in piece:
            step = steps[state].get(c)
            if step is None:
                step = self._compile(state, c)
            state, change = step
            n += change
        if len(self.states) > self.limit:
            self._reset()
        return n

    def _compile(self, state: int, c: str) -> tuple[int, int]:
        tail, places = self.states[state]
        for back, before, behind in places:
            token = tail[len(tail) - back :] + c
            if token in self.vocabulary and self._stay_apart(before, token):
                change = 1 - behind
                break
        else:
            raise ValueError(f"no token ends with {c!r} here: the vocabulary lacks single bytes")
        read = tail + c
        on = [(b + 1, before, behind + change) for b, before, behind in places if read[len(read) - b - 1 :] in self.beginnings]
        on.append((0, token, 0))
        after = (read[len(read) - on[0][0] :], tuple(on))
        number = self.numbers.setdefault(after, len(self.states))
        if number == len(self.states):
            self.states.append(after)
            self.steps.append({})
        self.steps[state][c] = number, change
        return number, change

    def _stay_apart(self, before: str, token: str) -> bool:
        """Whether the merge rules leave ``token`` whole and apart from the token before it."""
        key = (before, token)
        if key not in self.apart:
            if len(self.apart) > 10 * self.limit:
                self.apart.clear()
            self.apart[key] = [t.value for t in self.merge(before + token)] == [x for x in key if x]
        return self.apart[key]


class ChunkMap(NamedTuple):
    """What a chunk of UTF-8 bytes does to the transducer, whatever state it finds it in.

    Only what ``head`` does depends on that state. After it the transducer is in its start state,
    ``count`` tokens follow, then it is there again and reads ``tail``, whose end is open. A chunk
    in which the start state is nowhere certain is all head, and its count is None.
    """

    head: bytes
    count: int | None = None
    tail: bytes = b""


class ChunkCounter:
    """Counts texts through the maps of their chunks.

    ``count`` gives the tokens of a text that lies between two start states. One is certain before
    a single space between visible ASCII characters, unless ``spaced``: then special tokens with
    spaces in them may lie across it, and texts are counted whole.
    """

    START = re.compile(rb"(?<=[!-~]) (?=[!-~])")

    def __init__(self, count: Callable[[str], int], spaced: bool = False, chunk_bytes: int = 1 << 20):
        self.count, self.spaced, self.chunk_bytes = count, spaced, chunk_bytes

    def chunk_map(self, chunk: bytes) -> ChunkMap:
        first = None if self.spaced else self.START.search(chunk)
        if not first:
            return ChunkMap(chunk)
        start, last = first.start(), chunk.rfind(b" ")
        while not self.START.match(chunk, last):
            last = chunk.rfind(b" ", 0, last)
        return ChunkMap(chunk[:start], self._between(chunk[start:last]), chunk[last:])

    def compose(self, a: ChunkMap, b: ChunkMap) -> ChunkMap:
        """The map of two neighbouring chunks as one."""
        if a.count is None:
            return ChunkMap(a.head + b.head, b.count, b.tail)
        if b.count is None:
            return ChunkMap(a.head, a.count, a.tail + b.head)
        return ChunkMap(a.head, a.count + self._between(a.tail + b.head) + b.count, b.tail)

    def total(self, maps: list[ChunkMap]) -> int:
        """The tokens of the text that the chunks make up, from maps composed in a balanced tree."""
        while len(maps) > 1:
            odd = maps[len(maps) & ~1 :]
            maps = [self.compose(a, b) for a, b in zip(maps[::2], maps[1::2])] + odd
        return sum(self._between(m.head) + (m.count or 0) + self._between(m.tail) for m in maps)

    def text_tokens(self, text: str) -> int:
        if len(text) <= self.chunk_bytes:
            return self.count(text)
        data = text.encode()
        return self.total([self.chunk_map(data[at : at + self.chunk_bytes]) for at in range(0, len(data), self.chunk_bytes)])

    def _between(self, data: bytes) -> int:
        return self.count(data.decode()) if data else 0


@lru_cache(maxsize=2)
def _counter(tokenizer_json: str):
    """A function from text to token count for a tokenizer file's content."""
    from tokenizers import Tokenizer

    settings = json.loads(tokenizer_json)
    if settings["model"]["type"] != "BPE" or settings["pre_tokenizer"]["type"] != "ByteLevel" or settings["normalizer"]:
        raise ValueError("only byte-level BPE tokenizers without a normalizer can be compiled")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    counter = TokenCounter(tokenizer.model.tokenize, settings["model"]["vocab"])
    characters = dict(enumerate(byte_characters()))
    split = tokenizer.pre_tokenizer.pre_tokenize_str

    def count(parts: list[str]) -> list[int]:
        out = []
        for part in parts:
            if part[part[:1] == " " :].isalpha():  # one piece for sure
                out.append(counter.count(part.encode().decode("latin-1").translate(characters)))
            else:
                out.append(sum(counter.count(piece) for piece, _ in split(part)))
        return out

    value = SegmentMemo(count, sum).value
    special = [re.escape(t["content"]) for t in settings["added_tokens"]]
    if not special:
        return ChunkCounter(value).text_tokens
    spaced = any(" " in t["content"] for t in settings["added_tokens"])
    special = re.compile("|".join(sorted(special, key=len, reverse=True)))

    def count_text(text: str) -> int:
        parts = special.split(text)
        return len(parts) - 1 + sum(value(p) for p in parts if p)

    return ChunkCounter(count_text, spaced).text_tokens


def count_tokens(text: Column, tokenizer_path: str) -> Column:
    """The number of tokens the tokenizer file's library gives for each whole text (long).

    No special tokens are added; where a text spells one out, it counts as that one token,
    the library's default. Null and empty texts have none.
    """
    with open(tokenizer_path, encoding="utf-8") as f:
        tokenizer_json = f.read()

    @F.arrow_udf("bigint")
    def count(texts: pa.Array) -> pa.Array:
        value = _counter(tokenizer_json)
        return pa.array([value(x) if (x := t.as_py()) else 0 for t in texts], type=pa.int64())

    return count(text)
