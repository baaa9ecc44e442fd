"""Removal of word passages that an earlier document already holds.

Texts are handled in blocks. Two stages look for windows of words that documents share:

1. Anchors. Shorter windows are hashed only where their position modulo a period lies in
   a difference cover. For any two positions some common shift puts both in the cover,
   so two equal windows always hold an equal anchor.
2. Extension. Windows around a shared anchor are hashed in full and looked up in turn.

Each block sends every distinct hash once, packed by hash range, so a passage that all
documents hold costs one entry for each block.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PERIOD = 7
COVER = (0, 1, 3)  # every difference modulo PERIOD occurs between two of these
_SPACE = re.compile(rb"([\x20\x09-\x0D]+)")
_PACKED = "bucket long, block long, hashes binary, firsts binary, several binary"
_ODD = np.uint64(0x9E3779B97F4A7C15)


def remove_repeated_passages(
    df: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 13, block_bytes: int = 4 << 20
) -> DataFrame:
    """Adds ``n_words``, ``n_removed`` and ``kept_text`` to the rows of ``df``.

    A word goes if a window of ``window`` words that covers it also starts in a row with a
    smaller id. Windows are judged on the texts as given. White space parts words; kept
    words keep the white space behind them. Null texts have no words and stay null. Rows
    with a null id count as later than all others; rows of equal id never take from each
    other. Input columns named like a result are replaced. ``block_bytes`` sets how much
    text a task holds at once and has no influence on the result.
    """
    if window < PERIOD:
        raise ValueError(f"window must be {PERIOD} words or more")
    df = df.drop("n_words", "n_removed", "kept_text")
    n_bytes = df.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    n_blocks = n_bytes // block_bytes + 1
    blocks = df.withColumn("_block", F.pmod(F.xxhash64(id_col), F.lit(n_blocks))).groupBy("_block")
    ids = df.schema.names.index(id_col)

    def read(t: pa.Table) -> _Block:
        t = t.drop_columns("_block")
        return _Block(t.column(ids), t.column(text_col))

    def anchors(key: tuple, t: pa.Table) -> pa.Table:
        found = read(t)
        hashes, at = found.windows(window - PERIOD + 1)
        at = np.flatnonzero(at & np.isin(found.position[: len(at)] % PERIOD, COVER))
        return _packed(key[0].as_py(), n_blocks, hashes[at], found.owner[at], with_first=False)

    def extended(key: tuple, t: pa.Table, shared: pa.Table) -> pa.Table:
        found = read(t)
        hashes, valid = found.windows(window - PERIOD + 1)
        anchored = valid & np.isin(found.position[: len(valid)] % PERIOD, COVER)
        anchored[anchored] = _lookup(hashes[anchored], np.sort(_column(shared, "hashes", np.uint64)))[1]
        hashes, valid = found.windows(window)
        seen = np.concatenate([[0], np.cumsum(anchored)])
        at = np.flatnonzero(valid & (seen[PERIOD : PERIOD + len(valid)] > seen[: len(valid)]))
        return _packed(key[0].as_py(), n_blocks, hashes[at], found.owner[at], with_first=True)

    def cut(t: pa.Table, firsts: pa.Table) -> pa.Table:
        found = read(t)
        hashes, valid = found.windows(window)
        known, first = _column(firsts, "hashes", np.uint64), _column(firsts, "firsts", np.int64)
        order = np.argsort(known)  # a block's hash ranges arrive in any order
        known, first = known[order], first[order]
        at, hit = _lookup(hashes, known)
        at = np.flatnonzero(valid & hit & (np.append(first, 0)[at] < found.owner[: len(valid)]))
        edges = np.zeros(len(found.owner) + 1, dtype=np.int64)
        np.add.at(edges, at, 1)
        np.add.at(edges, at + window, -1)
        return found.without(t.drop_columns("_block"), np.cumsum(edges[:-1]) > 0)

    grouped = "_block long, hashes binary, firsts binary"
    shared = blocks.applyInArrow(anchors, _PACKED).groupBy("bucket").applyInArrow(_shared, grouped)
    windows = blocks.cogroup(shared.groupBy("_block")).applyInArrow(extended, _PACKED)
    firsts = windows.groupBy("bucket").applyInArrow(_shared, grouped)
    added = {"n_words": "long", "n_removed": "long", "kept_text": "string"}
    result = df.withColumns({name: F.lit(None).cast(kind) for name, kind in added.items()})
    return blocks.cogroup(firsts.groupBy("_block")).applyInArrow(cut, result.schema)


class _Block:
    """The words of some texts one after the other: a hash, the text's id and the place in the text of each."""

    def __init__(self, ids: pa.ChunkedArray, texts: pa.ChunkedArray):
        self.texts = texts.cast(pa.binary()).to_pylist()
        words = [(t or b"").split() for t in self.texts]
        self.counts = np.array([len(w) for w in words], dtype=np.int64)
        digest = xxhash.xxh3_64_intdigest
        self.hashes = np.fromiter((digest(w) for x in words for w in x), np.uint64, self.counts.sum())
        starts = np.cumsum(self.counts) - self.counts
        self.position = np.arange(len(self.hashes)) - np.repeat(starts, self.counts)
        last = np.iinfo(np.int64).max
        self.owner = np.repeat(ids.cast(pa.int64()).fill_null(last).to_numpy(), self.counts)
        self.left = np.repeat(self.counts, self.counts) - self.position  # words from here to the end of the text

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """The hash of the ``size`` words from each place on, and whether the text has that many left."""
        n = max(0, len(self.hashes) - size + 1)
        out = np.full(n, size, dtype=np.uint64)
        for k in range(size):
            out = (out ^ (out >> np.uint64(29))) * _ODD + self.hashes[k : k + n]
        return (out ^ (out >> np.uint64(32))) * _ODD, self.left[:n] >= size

    def without(self, rows: pa.Table, gone: np.ndarray) -> pa.Table:
        removed, kept, at = [], [], 0
        for text, n in zip(self.texts, self.counts.tolist()):
            mask, at = gone[at : at + n], at + n
            removed.append(int(mask.sum()))
            if removed[-1]:
                parts = _SPACE.split(text.strip())
                parts.append(b"")
                pairs = zip(parts[::2], parts[1::2], mask.tolist())
                text = b"".join(word + space for word, space, out in pairs if not out).rstrip()
            kept.append(text)
        rows = rows.append_column("n_words", pa.array(self.counts))
        rows = rows.append_column("n_removed", pa.array(removed, type=pa.int64()))
        return rows.append_column("kept_text", pa.array(kept, type=pa.binary()).cast(pa.string()))


def _column(t: pa.Table, name: str, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(t.column(name).to_pylist()), dtype=kind)


def _lookup(values: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each value stands in the ascending ``known``, and whether it is there."""
    at = np.searchsorted(known, values)
    return at, np.append(known, 0)[at] == values if len(known) else np.zeros(len(values), dtype=bool)


def _runs(ascending: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.concatenate([[True], ascending[1:] != ascending[:-1]])[: len(ascending)])


def _packed(block: int, n_buckets: int, hashes: np.ndarray, owner: np.ndarray, with_first: bool) -> pa.Table:
    """A block's distinct hashes by hash range, each with its smallest owner and whether it has several."""
    order = np.argsort(hashes)
    hashes, owner = hashes[order], owner[order]
    at = _runs(hashes)
    first, last = (f.reduceat(owner, at) if len(at) else owner for f in (np.minimum, np.maximum))
    hashes, several = hashes[at], first != last
    bucket = ((hashes >> np.uint64(32)) * np.uint64(n_buckets)) >> np.uint64(32)
    starts = _runs(bucket)
    rows = [(slice(a, b), int(bucket[a])) for a, b in zip(starts, [*starts[1:], len(bucket)])]
    return pa.table(
        {
            "bucket": pa.array([b for _, b in rows], type=pa.int64()),
            "block": pa.array([block] * len(rows), type=pa.int64()),
            "hashes": pa.array([hashes[s].tobytes() for s, _ in rows], type=pa.binary()),
            "firsts": pa.array([first[s].tobytes() if with_first else b"" for s, _ in rows], type=pa.binary()),
            "several": pa.array([np.packbits(several[s]).tobytes() for s, _ in rows], type=pa.binary()),
        }
    )


def _shared(rows: pa.Table) -> pa.Table:
    """For each block its hashes that several owners have, ascending, with the smallest owner of all."""
    counts = [len(x) // 8 for x in rows.column("hashes").to_pylist()]
    hashes, firsts = _column(rows, "hashes", np.uint64), _column(rows, "firsts", np.int64)
    several = [np.unpackbits(np.frombuffer(x, np.uint8), count=n) for x, n in zip(rows.column("several").to_pylist(), counts)]
    order = np.argsort(hashes, kind="stable")
    at = _runs(hashes[order])
    lengths = np.diff([*at, len(order)])
    kept = np.repeat((lengths > 1) | (np.maximum.reduceat(np.concatenate(several)[order], at) > 0), lengths)
    if len(firsts):
        firsts = np.repeat(np.minimum.reduceat(firsts[order], at), lengths)[kept]
    order = order[kept]
    blocks = np.repeat(rows.column("block").to_numpy(), counts)[order]
    by_block = np.argsort(blocks, kind="stable")
    hashes, blocks, firsts = hashes[order][by_block], blocks[by_block], firsts[by_block] if len(firsts) else firsts
    starts = _runs(blocks)
    spans = [slice(a, b) for a, b in zip(starts, [*starts[1:], len(blocks)])]
    return pa.table(
        {
            "_block": pa.array(blocks[starts], type=pa.int64()),
            "hashes": pa.array([hashes[s].tobytes() for s in spans], type=pa.binary()),
            "firsts": pa.array([firsts[s].tobytes() for s in spans], type=pa.binary()),
        }
    )
