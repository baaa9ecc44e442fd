"""Byte-level BPE encoding and decoding of whole texts over Arrow batches.

The vocabulary is a rank file: one base64 token and its rank per line. Encoding runs
the ``tokenizers`` library on characters that stand for bytes; decoding reverses that
table, so every id sequence gives back the exact bytes it was made from.
"""

from __future__ import annotations

import base64
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from reelstats.llm.segments import SegmentMemo


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes to id from a rank file."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def byte_characters() -> list[str]:
    """The printable character that stands for each byte: itself where it has one, else from U+0100 on."""
    own = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in own else next(spare)) for b in range(256)]


@lru_cache(maxsize=2)
def _tokenizer(rank_file: bytes):
    """The library's tokenizer for a rank file's content, and the bytes of each id."""
    from tokenizers import Tokenizer, models, pre_tokenizers

    ranks = {base64.b64decode(t): int(r) for t, r in map(bytes.split, rank_file.splitlines())}
    characters = byte_characters()
    name = {token: "".join(characters[b] for b in token) for token in ranks}
    merges = []
    for token, rank in sorted(ranks.items(), key=lambda x: x[1]):
        # every pair that makes the token may merge, at the token's own rank
        pairs = [(token[:i], token[i:]) for i in range(1, len(token))]
        pairs = [(a, b) for a, b in pairs if ranks.get(a, rank) < rank and ranks.get(b, rank) < rank]
        merges += [(name[a], name[b]) for a, b in sorted(pairs, key=lambda p: (ranks[p[0]], ranks[p[1]]))]
    tokenizer = Tokenizer(models.BPE(vocab={name[t]: r for t, r in ranks.items()}, merges=merges))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=True)
    back = {c: b for b, c in enumerate(characters)}
    table = [b""] * (max(ranks.values()) + 1)
    for text, i in tokenizer.get_vocab().items():
        table[i] = bytes(back[c] for c in text)
    return tokenizer, table


@lru_cache(maxsize=2)
def _memo(rank_file: bytes) -> SegmentMemo:
    import os

    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the tasks of an executor share its cores already
    tokenizer, _ = _tokenizer(rank_file)

    characters = dict(enumerate(byte_characters()))
    merge = tokenizer.model.tokenize

    def encode(parts: list[str]) -> list[bytes]:
        out = []
        for part in parts:
            if part[part[:1] == " " :].isalpha():  # one piece for sure: no need to split it
                ids = [t.id for t in merge(part.encode().decode("latin-1").translate(characters))]
            else:
                ids = tokenizer.encode(part, add_special_tokens=False).ids
            out.append(np.array(ids, dtype="<u4").tobytes())
        return out

    return SegmentMemo(encode, b"".join)


def encode_texts(text: Column, rank_path: str) -> Column:
    """Token ids of each text, packed as little-endian unsigned 32-bit integers (binary).

    Texts are encoded whole; a null or empty text has no ids. No special tokens are
    added or recognised. The rank file is read here and travels with the query, so
    executors need no copy of it.
    """
    with open(rank_path, "rb") as f:
        rank_file = f.read()

    @F.arrow_udf("binary")
    def encode(texts: pa.Array) -> pa.Array:
        value = _memo(rank_file).value
        return pa.array((value(t.as_py() or "") for t in texts), type=pa.binary())

    return encode(text)


def decode_ids(ids: Column, rank_path: str) -> Column:
    """The bytes that packed ids stand for (binary); null gives empty bytes.

    A part of an id sequence can begin or end inside a character. Its bytes are
    returned as they are; ``token_spans`` tells where characters begin.
    """
    with open(rank_path, "rb") as f:
        rank_file = f.read()

    @F.arrow_udf("binary")
    def decode(packed: pa.Array) -> pa.Array:
        token = _tokenizer(rank_file)[1].__getitem__
        rows = (np.frombuffer(x.as_py() or b"", dtype="<u4").tolist() for x in packed)
        return pa.array((b"".join(map(token, row)) for row in rows), type=pa.binary())

    return decode(ids)


def token_spans(ids: Column, rank_path: str) -> Column:
    """For each token the characters of the text it touches: array of (start, end) code point offsets.

    Tokens that share a split character all count it, so their spans overlap there.
    """
    with open(rank_path, "rb") as f:
        rank_file = f.read()

    @F.arrow_udf("array<struct<start:int,end:int>>")
    def spans(packed: pa.Array) -> pa.Array:
        table, out = _tokenizer(rank_file)[1], []
        for x in packed:
            tokens = [table[i] for i in np.frombuffer(x.as_py() or b"", dtype="<u4").tolist()]
            leads = (np.frombuffer(b"".join(tokens), dtype=np.uint8) & 0xC0) != 0x80
            begun = np.concatenate([[0], np.cumsum(leads)])  # characters begun before each byte
            ends = np.cumsum([len(t) for t in tokens], dtype=np.int64)
            starts = ends - [len(t) for t in tokens]
            first = [int(begun[s]) - (not leads[s]) for s in starts]
            out.append([{"start": a, "end": int(begun[e])} for a, e in zip(first, ends)])
        return pa.array(out, type=pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))

    return spans(ids)


def ids_array(ids: Column) -> Column:
    """Packed ids as an array of integers, for readers that want a list."""

    @F.arrow_udf("array<int>")
    def unpack(packed: pa.Array) -> pa.Array:
        rows = [np.frombuffer(x.as_py() or b"", dtype="<u4").astype(np.int32) for x in packed]
        offsets = np.concatenate([[0], np.cumsum([len(r) for r in rows])]).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([*rows, np.empty(0, np.int32)])))

    return unpack(ids)
