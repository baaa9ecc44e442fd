"""Words of documents that also stand in the items of an evaluation benchmark.

Both sides are fingerprinted by winnowing: of the hashed k-grams in each sliding window the smallest is kept, with
the words around it. A run of ``window`` shared words always shares a fingerprint. Spark joins the fingerprints of
documents to those of items, and each pair that meets is extended word by word to the whole shared run.

Documents hold far more fingerprints than the benchmark has. Those that no item can have are recognised by a bitmap of
fixed size and never leave their task; so neither a task nor the driver ever holds the benchmark.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstats.session import ensure_checkpoint_dir, ship_library

# A-Z become a-z; all other ASCII characters but digits and letters become spaces
_FOLD = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()
_ODD = np.uint64(0x9E3779B97F4A7C15)
_BITMAP_BITS = 27  # 16 MB
_PRINT = [("hash", pa.int64()), ("start", pa.int32()), ("gram", pa.int32()), ("words", pa.string())]
_PRINTS = "array<struct<hash:bigint,start:int,gram:int,words:string>>"


def _word_hashes(words: list[bytes], known: dict[bytes, int]) -> np.ndarray:
    from xxhash import xxh3_64_intdigest

    if len(known) > 500_000:
        known.clear()
    known.update((w, xxh3_64_intdigest(w)) for w in set(words).difference(known))
    return np.fromiter(map(known.__getitem__, words), np.uint64, len(words))


def _grams(hashes: np.ndarray, k: int) -> np.ndarray:
    """A hash of the k words from each place on; different for every k."""
    n = max(0, len(hashes) - k + 1)
    out = np.full(n, k, dtype=np.uint64)
    for j in range(k):
        out = (out ^ (out >> np.uint64(31))) * _ODD + hashes[j : j + n]
    return (out ^ (out >> np.uint64(32))) * _ODD


def _winnowed(hashes: np.ndarray, window: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of the k-grams that are smallest within some ``window`` words."""
    grams = _grams(hashes, k)
    width = window - k + 1
    if len(grams) < width:
        return np.empty(0, dtype=np.int64), grams[:0]
    views = np.lib.stride_tricks.sliding_window_view(grams, width)
    places = np.unique(np.argmin(views, axis=1) + np.arange(len(views)))
    return places, grams[places]


def _prints(words: list[bytes], at: np.ndarray, hashes: np.ndarray, window: int, k: int) -> Iterator[dict]:
    """Fingerprints with as many words around them as a window that holds them can reach."""
    for place, value in zip(at.tolist(), hashes.view(np.int64).tolist()):
        start = max(0, place - window + k)
        yield {"hash": value, "start": start, "gram": place - start, "words": b" ".join(words[start : place + window])}


def _shared_run(doc: list[str], gram: int, item: list[str], item_gram: int, k: int) -> tuple[int, int]:
    """The run of equal words around two equal k-grams, by its place in ``doc``; empty if only their hashes agree."""
    if doc[gram : gram + k] != item[item_gram : item_gram + k]:
        return gram, gram
    before = 0
    while before < min(gram, item_gram) and doc[gram - before - 1] == item[item_gram - before - 1]:
        before += 1
    end = k
    while end < min(len(doc) - gram, len(item) - item_gram) and doc[gram + end] == item[item_gram + end]:
        end += 1
    return gram - before, gram + end


def find_benchmark_passages(
    df: DataFrame,
    benchmark: DataFrame,
    text_col: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    window: int = 10,
    broadcast_runs: int = 500_000,
) -> DataFrame:
    """Adds ``benchmark_hits``: the number of words, the spans of words hit, and the ids of the items found.

    A word is hit inside any occurrence of ``window`` consecutive words of an item; an item of
    fewer words counts as one window. Case of A-Z and all ASCII signs are ignored. Null texts
    have no words. Items with a null id hit words and are not named. Items without words are never found.
    An input column named ``benchmark_hits`` is replaced. Up to ``broadcast_runs`` shared runs are sent to where
    the rows lie; beyond that the rows are shuffled by their text's digest.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    ship_library(spark)
    long_gram = window // 2

    @F.arrow_udf(f"struct<size:int,prints:{_PRINTS}>")
    def of_item(texts: pa.Array) -> pa.Array:
        out, known = [], {}
        for text in texts.cast(pa.binary()).to_pylist():
            words = (text or b"").translate(_FOLD).split()
            size = min(window, len(words))
            k = long_gram if size == window else size  # items shorter than a window are one k-gram
            found = _winnowed(_word_hashes(words, known), size, k) if size else (np.empty(0, int), np.empty(0, np.uint64))
            out.append({"size": size, "prints": list(_prints(words, *found, size, k))})
        return pa.array(out, pa.struct([("size", pa.int32()), ("prints", pa.list_(pa.struct(_PRINT)))]))

    texts = benchmark.select(F.col(item_text).alias("text")).where("text is not null").distinct()
    texts = texts.select(F.md5("text").alias("item"), of_item("text").alias("found"))
    items = texts.select("item", "found.size", F.inline("found.prints").alias("hash", "start", "item_gram", "item_words"))
    items = items.drop("start").checkpoint()
    sizes = [size for (size,) in items.select("size").distinct().collect()]  # window at most
    place = F.shiftrightunsigned("hash", 64 - _BITMAP_BITS) + 1
    bits = F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")
    bitmap = np.zeros((1 << _BITMAP_BITS) // 8, dtype=np.uint8)
    for block, part in items.groupBy(F.bitmap_bucket_number(place)).agg(bits).toLocalIterator():
        bitmap[(block - 1) * len(part) : block * len(part)] = np.frombuffer(part, dtype=np.uint8)
    shared = spark.sparkContext.broadcast(bitmap)
    known_words: dict[bytes, int] = {}

    @F.arrow_udf(_PRINTS)
    def of_document(texts: pa.Array) -> pa.Array:
        out = []
        for text in texts.cast(pa.binary()).to_pylist():
            words, prints = text.translate(_FOLD).split(), []
            word_hashes = _word_hashes(words, known_words)
            for size in sizes:
                k = long_gram if size == window else size
                at, hashes = _winnowed(word_hashes, size, k)
                bit = hashes >> np.uint64(64 - _BITMAP_BITS)
                marked = (shared.value[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8)) & 1 == 1
                prints += _prints(words, at[marked], hashes[marked], size, k)
            out.append(prints)
        return pa.array(out, pa.list_(pa.struct(_PRINT)))

    @F.arrow_udf("struct<start:int,end:int>")
    def extended(words: pa.Array, gram: pa.Array, item_words: pa.Array, item_gram: pa.Array, size: pa.Array) -> pa.Array:
        columns = (words.to_pylist(), gram.to_pylist(), item_words.to_pylist(), item_gram.to_pylist(), size.to_pylist())
        out = []
        for doc, at, item, item_at, n in zip(*columns):
            start, end = _shared_run(doc.split(" "), at, item.split(" "), item_at, long_gram if n == window else n)
            out.append({"start": start, "end": end} if end - start >= n else None)
        return pa.array(out, pa.struct([("start", pa.int32()), ("end", pa.int32())]))

    # equal texts have equal hits, so a text stands for all its rows
    key = F.md5(text_col)
    prints = df.where(F.col(text_col).isNotNull()).select(key.alias("doc"), F.inline(of_document(text_col))).distinct()
    run = extended("words", "gram", "item_words", "item_gram", "size")
    runs = prints.join(items, "hash").select("doc", "start", "item", run.alias("run")).where("run is not null")
    span = F.struct((F.col("start") + F.col("run.start")).alias("start"), (F.col("start") + F.col("run.end")).alias("end"))
    runs = runs.select("doc", "item", span.alias("span")).distinct().checkpoint()
    names = benchmark.select(F.md5(item_text).alias("item"), F.col(item_id).cast("string").alias("name")).distinct()
    found = runs.select("doc", "item").distinct().join(names, "item")
    found = found.groupBy("doc").agg(F.sort_array(F.collect_set("name")).alias("items"))
    hits = runs.groupBy("doc").agg(_merged(F.collect_set("span")).alias("spans")).join(found, "doc")
    hits = hits.select(F.col("doc").alias("_benchmark_text"), F.struct("spans", "items").alias("_benchmark_found"))
    if runs.count() <= broadcast_runs:
        hits = F.broadcast(hits)

    columns = [name for name in df.columns if name != "benchmark_hits"]
    counted = df.select(*columns, _word_count(F.col(text_col)).alias("_benchmark_words"), key.alias("_benchmark_text"))
    result = F.struct(
        F.col("_benchmark_words").alias("n_words"),
        F.coalesce("_benchmark_found.spans", F.array().cast("array<struct<start:int,end:int>>")).alias("spans"),
        F.coalesce("_benchmark_found.items", F.array().cast("array<string>")).alias("items"),
    )
    return counted.join(hits, "_benchmark_text", "left").select(*columns, result.alias("benchmark_hits"))


def _word_count(text: Column) -> Column:
    @F.arrow_udf("bigint")
    def count(texts: pa.Array) -> pa.Array:
        return pa.array((len((t or b"").translate(_FOLD).split()) for t in texts.cast(pa.binary()).to_pylist()), pa.int64())

    return count(text)


def _merged(spans: Column) -> Column:
    """Spans in ascending order, those that overlap or touch joined into one."""
    span = pa.struct([("start", pa.int32()), ("end", pa.int32())])

    @F.arrow_udf("array<struct<start:int,end:int>>")
    def merge(rows: pa.Array) -> pa.Array:
        out = []
        for row in rows.to_pylist():
            done: list[dict] = []
            for s in sorted(row, key=lambda s: s["start"]):
                if done and s["start"] <= done[-1]["end"]:
                    done[-1]["end"] = max(done[-1]["end"], s["end"])
                else:
                    done.append(s)
            out.append(done)
        return pa.array(out, pa.list_(span))

    return merge(spans)
