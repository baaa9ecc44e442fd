"""Near-duplicate groups by SimHash: fingerprints compared exactly, tile against tile.

Two fingerprints differ in at least as many bits as the set bits of their parts do, summed
over the parts. Distinct fingerprints are sorted by the counts of their four parts and cut into
tiles of equal size, so no group of copies makes a tile larger than another. Tile pairs, and
within them groups of equal counts, that lie further apart than the radius are skipped. The
rest are compared in full with exclusive-or and bit counts. The number of comparisons still
grows with the square of the distinct fingerprints.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstats.llm.components import connected_components
from reelstats.llm.ranking import with_positions
from reelstats.session import ensure_checkpoint_dir

TILE_ROWS = 131_072  # larger tiles are sent to fewer others; this is 1 MB
PARTS = 4
SEED = 42


def simhash(text: Column, shingle_words: int = 4) -> Column:
    """64-bit fingerprint of the word shingles of each whole text, as a signed long.

    A-Z are lower-cased, white space parts words, and shingles count as often as they
    occur. A text of fewer words is one shingle; a null or wordless text gets 0.
    """

    @F.arrow_udf("bigint")
    def fingerprint(texts: pa.Array) -> pa.Array:
        return pa.array([_fingerprint(t, shingle_words) for t in texts.cast(pa.binary()).to_pylist()], type=pa.int64())

    return fingerprint(text)


def _fingerprint(text: bytes | None, size: int) -> int:
    words = (text or b"").lower().split()
    if not words:
        return 0
    line, ends = b" ".join(words), np.cumsum([len(w) + 1 for w in words])
    starts = [0, *ends[: max(0, len(words) - size)].tolist()]
    stops = (ends[min(size, len(words)) - 1 :] - 1).tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(line[a:b], SEED) for a, b in zip(starts, stops)), dtype=">u8", count=len(starts))
    counts = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), 65_536):
        octets = hashes[at : at + 65_536].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(octets, axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes)).view(">i8")[0])


def near_duplicate_groups(
    df: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 4, max_bits: int = 4
) -> DataFrame:
    """``(id_col, fingerprint, component_id)`` for every row of ``df``.

    Fingerprints link at ``max_bits`` or fewer differing bits, and links carry on from
    text to text. ``component_id`` is the smallest id reachable. Rows with a null id
    take part and are returned; a group of such rows alone has a null component.
    """
    ensure_checkpoint_dir(df.sparkSession)
    docs = df.select(id_col, simhash(F.col(text_col), shingle_words).alias("fingerprint")).checkpoint()
    prints = docs.groupBy("fingerprint").agg(F.min(id_col).alias("first")).checkpoint()
    linked = connected_components(_links(prints.select("fingerprint"), max_bits))
    linked = linked.withColumnRenamed("node", "fingerprint").checkpoint()
    members = prints.join(linked, "fingerprint")
    smallest = members.groupBy("component").agg(F.min("first").alias("least"))
    found = linked.join(smallest, "component").select("fingerprint", "least")
    labels = prints.join(found, "fingerprint", "left").select(
        "fingerprint", F.coalesce("least", "first").alias("component_id")
    )
    return docs.join(labels, "fingerprint").select(id_col, "fingerprint", "component_id")


def _links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Edges ``(u, v)`` that connect all distinct fingerprints within ``max_bits`` of each other."""
    width = 64 // PARTS
    parts = [f"bits{i}" for i in range(PARTS)]
    bits = [F.bit_count(F.shiftright("fingerprint", width * i).bitwiseAND(F.lit((1 << width) - 1))) for i in range(PARTS)]
    placed = with_positions(prints.withColumns(dict(zip(parts, bits))), *map(F.col, parts), F.col("fingerprint"))
    spans = [end(part).alias(f"{name}_{part}") for part in parts for name, end in (("low", F.min), ("high", F.max))]
    tiles = (
        placed.groupBy(F.expr(f"position div {TILE_ROWS}").alias("tile"))
        .agg(F.collect_list("fingerprint").alias("prints"), F.struct(*spans).alias("span"))
        .checkpoint()
    )
    spans = tiles.select("tile", "span")
    last = spans.agg(F.max("tile")).first()[0] or 0
    apart = F.lit(0)
    for part in parts:
        a, b = ([F.col(f"{side}.{end}_{part}") for end in ("low", "high")] for side in ("span", "other"))
        apart += F.greatest(a[0] - b[1], b[0] - a[1], F.lit(0))
    pairs = (
        spans.select(F.col("tile").alias("a"), "span", F.explode(F.sequence("tile", F.lit(last))).alias("b"))
        .join(spans.select(F.col("tile").alias("b"), F.col("span").alias("other")), "b")
        .where(apart <= max_bits)
        .select("a", "b")
    )
    left, right = (
        pairs.join(tiles.select(F.col("tile").alias(side), "prints"), side)
        .select(F.col("a").alias("tile_a"), F.col("b").alias("tile_b"), "prints")
        .groupBy("tile_a", "tile_b")
        for side in ("a", "b")
    )

    def compare(a: pa.Table, b: pa.Table) -> pa.Table:
        tiles = [x["prints"].combine_chunks().flatten().to_numpy(zero_copy_only=False).view(np.uint64) for x in (a, b)]
        u, v = close_pairs(*tiles, max_bits)
        return pa.table({"u": u.view(np.int64), "v": v.view(np.int64)})

    return left.cogroup(right).applyInArrow(compare, "u bigint, v bigint")


def close_pairs(a: np.ndarray, b: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs that connect all values of two tiles within ``max_bits`` of each other.

    At most one pair is kept for each join of two groups, so a dense group of n values
    gives n - 1 pairs, not n squared.
    """
    (a, counts_a, starts_a), (b, counts_b, starts_b) = _by_counts(a), _by_counts(b)
    sizes_b = np.diff(starts_b)
    values, group = np.unique(np.concatenate([a, b]), return_inverse=True)
    out: list[tuple[int, int]] = []
    parent: dict[int, int] = {}  # of groups joined since ``group`` was last brought up to date
    checked = 0
    for counts, first, stop in zip(counts_a, starts_a, starts_a[1:]):
        cells = np.flatnonzero(sum(np.abs(there - here) for there, here in zip(counts_b.T, counts)) <= max_bits)
        sizes = sizes_b[cells]
        others = np.arange(sizes.sum()) + np.repeat(starts_b[cells] - np.cumsum(sizes) + sizes, sizes)
        for at in range(first, stop, 64):
            rows = a[at : min(stop, at + 64)]
            for start in range(0, len(others), 8192):
                beside = others[start : start + 8192]
                near = np.flatnonzero(np.bitwise_count(rows[:, None] ^ b[beside]) <= max_bits)
                i, j = group[near // len(beside) + at], group[beside[near % len(beside)] + len(a)]
                apart = i != j
                if apart.any():
                    linked = np.unique(np.stack([i[apart], j[apart]]), axis=1)
                    out += _join(parent, linked)
                    checked += linked.shape[1]
                if checked > 4096:
                    moved = np.arange(len(values))
                    for x in parent:
                        moved[x] = _root(parent, x)
                    group, checked = moved[group], 0
                    parent.clear()
    u, v = np.array(out, dtype=np.int64).reshape(-1, 2).T
    return values[u], values[v]


def _by_counts(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Fingerprints sorted by the set bits of their parts, the different counts, and where each starts and the last ends."""
    counts = np.bitwise_count(prints.view(f"u{8 // PARTS}").reshape(-1, PARTS)).astype(np.int16)
    order = np.lexsort(counts.T)
    counts = counts[order]
    starts = np.flatnonzero(np.append(True, (counts[1:] != counts[:-1]).any(axis=1)))[: len(prints)]
    return prints[order], np.asfortranarray(counts[starts]), np.append(starts, len(prints))


def _root(parent: dict[int, int], x: int) -> int:
    while (up := parent.get(x, x)) != x:
        parent[x] = x = parent.get(up, up)
    return x


def _join(parent: dict[int, int], pairs: np.ndarray) -> list[tuple[int, int]]:
    """Joins the groups that ``pairs`` links, in ``parent``; the pairs that were needed for it."""
    needed = []
    for x, y in pairs.T.tolist():
        p, q = _root(parent, x), _root(parent, y)
        if p != q:
            parent[max(p, q)] = min(p, q)
            needed.append((x, y))
    return needed
