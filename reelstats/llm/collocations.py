"""Phrases whose words belong together: collocations of two to four words, by the stripes pattern.

A stripe is the counter of the words that follow one prefix (no word, or up to three). Tasks build
stripes of their texts, Spark adds them up entry by entry, and everything else is read off the sums:
how often a phrase and its parts occur, and the most frequent phrase around each phrase.

Most word sequences are too rare to matter. So words and pairs are first counted by 64-bit hashes, and then
triples of frequent pairs. The frequent ones are marked in a bitmap of fixed size, and stripes hold only sequences
whose shorter parts are all marked. Hashes that meet let a rare sequence through; it is counted exactly and dropped.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelstats.session import ensure_checkpoint_dir, ship_library

LONGEST = 4  # words
_BITMAP_BITS = 27  # 16 MB
_WORDS_AT_ONCE = 3_000_000
_END = b"\xff"  # stands for the end of a piece; never a byte of UTF-8 text
_PLAIN = bytes.maketrans(
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t.,;:!?\n\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz " + _END * 10
)
_MIX = np.uint64(0x9E3779B97F4A7C15)  # odd, so that multiplying loses nothing


class _Numbers(dict):
    """Numbers words in the order of their first appearance; the end of a piece is 0."""

    def __init__(self):
        super().__init__({_END: 0})

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


def _numbered(texts: list[bytes], numbers: _Numbers, at_once: int = 1 << 22) -> Iterator[np.ndarray]:
    """The numbers of the words of some texts, with a 0 around each piece."""
    data = b"".join([x + _END for x in texts]).translate(_PLAIN).replace(_END, b" %b " % _END)
    start = 0
    while start < len(data):
        end = data.find(b" ", start + at_once)
        end = len(data) if end < 0 else end
        words = data[start:end].split()
        yield np.fromiter(map(numbers.__getitem__, words), np.int32, len(words))
        start = end


def _portions(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict[str, np.ndarray], list[bytes]]]:
    """Word numbers by language, and the words they stand for, some million words at a time."""
    numbers, found, n = _Numbers(), {}, 0
    for batch in batches:
        langs = batch["lang"].dictionary_encode()
        for code, lang in enumerate(langs.dictionary.to_pylist()):
            texts = batch["text"].filter(pa.compute.equal(langs.indices, code)).cast(pa.binary()).to_pylist()
            for part in _numbered(texts, numbers):
                found.setdefault(lang, []).append(part)
                n += len(part)
        if n >= _WORDS_AT_ONCE:
            yield {lang: np.concatenate(parts) for lang, parts in found.items()}, list(numbers)
            numbers, found, n = _Numbers(), {}, 0
    if n:
        yield {lang: np.concatenate(parts) for lang, parts in found.items()}, list(numbers)


def _marked(hashes: np.ndarray, bitmap: np.ndarray) -> np.ndarray:
    at = hashes >> np.uint64(64 - _BITMAP_BITS)
    return (bitmap[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 == 1


def _sequences(lang: str, row: np.ndarray, words: list[bytes], bitmap: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Starts and hashes of all words, then of all pairs and so on, if the bitmap marks every shorter part."""
    from xxhash import xxh3_64_intdigest

    seed = xxh3_64_intdigest(lang.encode())  # the same word counts anew in every language
    of_word = np.fromiter((xxh3_64_intdigest(w, seed) for w in words), np.uint64, len(words))[row]
    starts = np.flatnonzero(row)
    hashes = of_word[starts]
    for length in range(1, LONGEST + 1):
        yield starts, hashes
        kept = _marked(hashes, bitmap)
        starts, hashes = starts[kept], hashes[kept]
        begins = np.zeros(len(row) + 1, dtype=bool)
        begins[starts] = True
        longer = begins[starts + 1]
        starts, hashes = starts[longer], hashes[longer]
        hashes = (hashes * _MIX + of_word[starts + length]) * _MIX


def _hash_counts(batches: Iterator[pa.RecordBatch], lengths: tuple[int, ...], bitmap: np.ndarray) -> Iterator[pa.RecordBatch]:
    for rows, words in _portions(batches):
        for lang, row in rows.items():
            sequences = islice(_sequences(lang, row, words, bitmap), max(lengths))
            wanted = [hashes for length, (_, hashes) in enumerate(sequences, 1) if length in lengths]
            found, n = np.unique(np.concatenate(wanted), return_counts=True)
            yield pa.record_batch({"hash": found.view(np.int64), "n": n})


def _entries(lang: str, prefixes: list, words: list, n) -> pa.RecordBatch:
    texts = {"lang": [lang] * len(words), "prefix": prefixes, "next": words}
    return pa.record_batch({k: pa.array(v, pa.string()) for k, v in texts.items()} | {"n": pa.array(n, pa.int64())})


def _stripes(batches: Iterator[pa.RecordBatch], bitmap: np.ndarray) -> Iterator[pa.RecordBatch]:
    for rows, words in _portions(batches):
        for lang, row in rows.items():
            yield _entries(lang, [None], [None], [np.count_nonzero(row)])
            prefixes, prefix_of = [b""], np.zeros(len(row), dtype=np.int64)
            for length, (starts, hashes) in enumerate(_sequences(lang, row, words, bitmap), 1):
                if length < LONGEST:
                    starts = starts[_marked(hashes, bitmap)]
                last = row[starts + length - 1]
                entries, first, entry_of, n = np.unique(
                    prefix_of[starts] * len(words) + last, return_index=True, return_inverse=True, return_counts=True
                )
                before = [prefixes[p] for p in (entries // len(words)).tolist()]
                after = [words[w] for w in last[first].tolist()]
                for i in range(0, len(n), 50_000):
                    part = slice(i, i + 50_000)
                    yield _entries(lang, before[part], after[part], n[part])
                prefixes = [b"%b %b" % x if x[0] else x[1] for x in zip(before, after)]
                prefix_of[starts] = entry_of


def _mark_frequent(texts: DataFrame, lengths: tuple[int, ...], bitmap: np.ndarray, at_least: int) -> np.ndarray:
    """A bitmap of the sequences of these lengths that occur often and whose shorter parts the given one marks."""
    shared = texts.sparkSession.sparkContext.broadcast(bitmap)
    counts = texts.mapInArrow(lambda batches: _hash_counts(batches, lengths, shared.value), "hash long, n long")
    frequent = counts.groupBy("hash").agg(F.sum("n").alias("n")).where(F.col("n") >= at_least)
    place = F.shiftrightunsigned("hash", 64 - _BITMAP_BITS) + 1
    bits = F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")
    found = np.zeros_like(bitmap)
    for block, bits in frequent.groupBy(F.bitmap_bucket_number(place)).agg(bits).toLocalIterator():
        found[(block - 1) * len(bits) : block * len(bits)] = np.frombuffer(bits, dtype=np.uint8)
    return found


def phrase_stripes(docs: DataFrame, text: str, lang: str, at_least: int) -> DataFrame:
    """``(lang, prefix, next, n)``: how often a word follows a prefix of up to three words in a language.

    Entries below ``at_least`` are left out. The words of a prefix are joined by spaces; words
    alone have an empty prefix. The entry without prefix and word counts all words of the language.
    A null language counts as ``und``.
    """
    spark = docs.sparkSession
    ship_library(spark)
    texts = docs.select(F.coalesce(lang, F.lit("und")).alias("lang"), F.col(text).alias("text")).where("text is not null")
    everything = np.full((1 << _BITMAP_BITS) // 8, 255, dtype=np.uint8)
    bitmap = _mark_frequent(texts, (1, 2), everything, at_least)
    bitmap = bitmap | _mark_frequent(texts, (3,), bitmap, at_least)
    shared = spark.sparkContext.broadcast(bitmap)
    stripes = texts.mapInArrow(lambda batches: _stripes(batches, shared.value), "lang string, prefix string, next string, n long")
    return stripes.groupBy("lang", "prefix", "next").agg(F.sum("n").alias("n")).where(F.col("n") >= at_least)


def _exact(n: Column) -> Column:
    return n.cast("decimal(19,0)")  # products stay exact beyond 64 bits


def collocations(
    docs: DataFrame, text: str = "text", lang: str = "lang", at_least: int = 30, kept_percent: int = 80, top: int = 2000
) -> DataFrame:
    """``(lang, rank, phrase, a, l, r, n, score)``: each language's ``top`` phrases of two to four words.

    ``a`` is how often a phrase occurs, at least ``at_least`` times; ``l`` and ``r`` are the counts of the two
    parts at its weakest cut, where ``2,000,000 * a / (l + r)``, rounded down, is least. That is the score:
    a million if neither part occurs elsewhere. ``n`` counts all words of the language. A phrase is left out if
    one word more before or after it still keeps ``kept_percent`` percent of its occurrences. Letters A to Z are
    lower-cased; phrases don't cross punctuation or line ends. Null and empty texts have no words, and other columns
    are ignored.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    stripes = phrase_stripes(docs, text, lang, at_least).checkpoint()
    phrase = F.concat_ws(" ", F.when(F.col("prefix") != "", F.col("prefix")), "next")
    counts = stripes.where("next is not null").select("lang", phrase.alias("phrase"), "n")

    longer = stripes.where("prefix != ''").select("lang", "prefix", phrase.alias("phrase"), "n")
    inner = F.explode(F.array("prefix", F.expr("substring(phrase, instr(phrase, ' ') + 1)")))
    around = longer.select("lang", inner.alias("phrase"), "n").groupBy("lang", "phrase").agg(F.max("n").alias("around"))

    words = F.split("phrase", " ")
    cut = F.explode(F.sequence(F.lit(1), F.size(words) - 1))
    cuts = longer.select("lang", "phrase", F.col("n").alias("a"), words.alias("words"), cut.alias("cut")).select(
        "lang", "phrase", "a", "cut",
        F.array_join(F.slice("words", F.lit(1), F.col("cut")), " ").alias("left"),
        F.array_join(F.slice("words", F.col("cut") + 1, F.size("words")), " ").alias("right"),
    )
    cuts = cuts.join(counts.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l")), ["lang", "left"])
    cuts = cuts.join(counts.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r")), ["lang", "right"])
    cuts = cuts.withColumns({"a2": _exact(F.col("a")) * 2_000_000, "parts": _exact(F.col("l")) + _exact(F.col("r"))})
    weakest = F.min(F.struct(F.expr("a2 div parts").alias("score"), "cut", "l", "r")).alias("weakest")
    scored = cuts.groupBy("lang", "phrase", "a").agg(weakest).join(around, ["lang", "phrase"], "left")
    held = _exact(F.coalesce("around", F.lit(0))) * 100 >= _exact(F.col("a")) * kept_percent
    scored = scored.where(~held).select("lang", "phrase", "a", "weakest.l", "weakest.r", "weakest.score")

    best = [F.col("score").desc(), F.col("a").desc(), "phrase"]
    part = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(64))).orderBy(*best)
    firsts = scored.withColumn("rank", F.row_number().over(part)).where(F.col("rank") <= top)
    ranked = firsts.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best)))
    totals = stripes.where("next is null").select("lang", "n")
    ranked = ranked.where(F.col("rank") <= top).join(totals, "lang")
    return ranked.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
