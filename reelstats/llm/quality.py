"""Text quality by the perplexity of an n-gram model trained on trusted texts.

The model predicts each byte from the four before it, with interpolated modified
Kneser-Ney smoothing. Everything that one prediction needs (the n-gram, its shorter forms
of three bytes or more and their contexts) holds the two bytes before the predicted one, so
the counts are cut into shards by those two. The pairs and single bytes, 65,792 at most, go to
every shard. A shard is joined to all texts where they lie and adds the log-probabilities of
its own positions; a text's perplexity is the sum over the shards.

A mean over a whole text hides a few bad words in it, so the least likely short run of bytes
is limited as well, and the likeliest long run, which shows text that repeats itself.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstats.session import ensure_checkpoint_dir, new_output_dir

ORDER = 5
BATCH_BYTES = 1 << 18
PAD = b"\n" * (ORDER - 1)
SHORT_RUN = 8  # bytes; a word or two
LONG_RUN = 128
COST_STEP = 0.125  # -log p of single bytes is kept in such steps, one byte each
SPREAD = 40_503  # an odd factor, so that pairs with a common byte fall into different shards
_SUMS = "struct<log_p:double,n_bytes:bigint,short_run:double,long_run:double,costs:binary>"
_LIMITS = ("max_mean", "max_short_run", "min_long_run")


@dataclass
class QualityModel:
    """Broadcast shards of the n-gram model and the limits of accepted texts by language."""

    shards: list[Broadcast] = field(repr=False)
    typical: float  # mean of -log p over trusted bytes
    limits: DataFrame | None  # lang and _LIMITS, a row for each language with enough texts
    other_limits: tuple[float | None, ...]  # for all other languages; None accepts everything
    prior_bytes: int


def fit_quality_model(
    docs: DataFrame,
    trusted_ids: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
    quantile: float = 0.95,
    min_texts: int = 30,
    prior_bytes: int = 200,
    shard_rows: int = 4_000_000,
    broadcast_ids: int = 2_000_000,
) -> QualityModel:
    """Trains on the rows of ``docs`` whose id is in ``trusted_ids``, all of them.

    Three quarters of the trusted texts give the counts. The others set each language's upper
    limits, for the mean of -log p and for its highest short run. Texts that the model has
    learnt look likelier than new ones, so all trusted texts set the lower limit, for the
    lowest long run. The limits together accept a share ``quantile`` of trusted texts or more.
    Languages with under ``min_texts`` texts for the upper limits share those over all texts.
    Short texts tell little, so each is scored as if ``prior_bytes`` typical bytes preceded it.
    A shard of the model has about ``shard_rows`` n-grams; those with the same two bytes before the
    last stay together, 256 cubed at most. One shard is built at a time.
    Up to ``broadcast_ids`` trusted ids go to all executors; more are joined by a shuffle.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    folder = new_output_dir(spark, "trusted-texts")
    ids = trusted_ids.select(F.col(id_col)).distinct().checkpoint()
    if ids.count() <= broadcast_ids:
        ids = F.broadcast(ids)  # spares the shuffle of all texts
    trusted = docs.select(id_col, F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where("text <> ''")
    trusted = trusted.join(ids, id_col, "left_semi").withColumn("fold", F.pmod(F.xxhash64(id_col), F.lit(4)))
    trusted.select("text", "lang", "fold").write.parquet(folder)
    trusted = spark.read.parquet(folder)

    counts = trusted.where("fold > 0").select("text").mapInArrow(_count_grams, "gram bigint, n bigint")
    counts = counts.groupBy("gram").agg(F.sum("n").alias("n")).checkpoint()
    discounts, level = [], counts
    for size in range(ORDER, 0, -1):  # shorter n-grams count the different bytes seen before them
        discounts.insert(0, _discounts(*level.agg(*[F.count(F.when(F.col("n") == k, 1)) for k in (1, 2, 3, 4)]).first()))
        if size == 2:
            pairs = level.toArrow()  # 65,536 rows at most
        if size > 1:
            shorter = F.col("gram").bitwiseAND(F.lit((1 << 8 * (size - 1)) - 1))
            level = level.groupBy(shorter.alias("gram")).agg(F.count("*").alias("n"))
    single = np.zeros(256)
    for gram, n in level.collect():  # one row for each byte value
        single[gram] = n
    n_shards = min(1 << 16, counts.count() // shard_rows + 1)
    shards = []
    for k in range(n_shards):
        before = F.shiftright("gram", 8).bitwiseAND(F.lit(0xFFFF))
        rows = counts.where(F.shiftright(before * SPREAD, 8) % n_shards == k).toArrow()
        tables = kneser_ney(*([c.to_numpy() for c in t.select(["gram", "n"])] for t in (rows, pairs)), discounts, single)
        shards.append(spark.sparkContext.broadcast((k, n_shards, tables)))

    model = QualityModel(shards, 0.0, None, (None,) * len(_LIMITS), 0)
    scored = _with_sums(trusted, F.col("text"), model).select("lang", "fold", "_quality_sums.*").drop("costs").checkpoint()
    total = scored.where("fold = 0").agg(F.sum("log_p"), F.sum("n_bytes")).first()
    if total[1]:
        model.typical, model.prior_bytes = -total[0] / total[1], prior_bytes
        scored = scored.select("lang", "fold", *_scores(F.struct("log_p", "n_bytes", "short_run", "long_run"), model))
        limits = _limits((1 - quantile) / len(_LIMITS))
        model.other_limits = tuple(scored.agg(*limits).first())
        by_lang = scored.where("lang is not null").groupBy("lang").agg(*limits, F.count_if(F.col("fold") == 0).alias("n"))
        model.limits = by_lang.where(F.col("n") >= min_texts).drop("n").checkpoint()
    written = spark._jvm.org.apache.hadoop.fs.Path(folder)  # the copy made above; all that it gave is checkpointed
    written.getFileSystem(spark._jsc.hadoopConfiguration()).delete(written, True)
    return model


def with_quality(df: DataFrame, model: QualityModel, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """Adds ``perplexity`` per byte, ``max_perplexity`` and ``accepted`` to every row.

    Accepted texts also keep the limits for their least likely short run and their likeliest
    long one. Null and empty texts have the perplexity of typical text and are accepted.
    """
    scored = _with_sums(df.drop("perplexity", "max_perplexity", "accepted"), F.col(text_col), model)
    own = dict.fromkeys(_LIMITS, F.lit(None))
    if model.limits is not None:
        limits = model.limits.select(F.col("lang").alias("_quality_lang"), F.struct(*_LIMITS).alias("_quality_limits"))
        scored = scored.join(F.broadcast(limits), F.col(lang_col) == F.col("_quality_lang"), "left")
        own = {name: F.col(f"_quality_limits.{name}") for name in _LIMITS}
    most, most_short, least_long = (
        F.coalesce(own[name], F.lit(other).cast("double")) for name, other in zip(_LIMITS, model.other_limits)
    )
    mean, short_run, long_run = _scores(F.col("_quality_sums"), model)
    fits = (F.col("_quality_sums.n_bytes") == 0) | ((mean <= most) & (short_run <= most_short) & (long_run >= least_long))
    return scored.withColumns(
        {"perplexity": F.exp(mean), "max_perplexity": F.exp(most), "accepted": F.coalesce(fits, F.lit(True))}
    ).drop("_quality_sums", "_quality_lang", "_quality_limits")


def _scores(sums: Column, model: QualityModel) -> list[Column]:
    """-log p a byte: the mean, the highest short run and the lowest long run. Typical bytes fill up short texts."""
    n_bytes, known = sums["n_bytes"], F.lit(float(model.prior_bytes))
    mean = F.coalesce((known * model.typical - sums["log_p"]) / F.nullif(known + n_bytes, F.lit(0.0)), F.lit(0.0))
    runs = [
        (sums[name] + F.greatest(size - n_bytes, F.lit(0)) * model.typical) / size
        for name, size in (("short_run", SHORT_RUN), ("long_run", LONG_RUN))
    ]
    return [mean.alias("mean"), runs[0].alias("short_run"), runs[1].alias("long_run")]


def _limits(tail: float) -> list[Column]:
    """The limits beyond which a share ``tail`` of trusted texts lies.

    Quantiles of few texts are uncertain; each limit is moved out by its sampling error, so
    that with a confidence of 95 % none of them cuts off more than ``tail``, if scores are about normal.
    """
    z = NormalDist().inv_cdf(1 - tail)
    error = NormalDist().inv_cdf(1 - 0.05 / len(_LIMITS)) * (1 + z * z / 2) ** 0.5 / z
    new = F.col("fold") == 0
    limits = []
    for score, share in ((F.when(new, F.col("mean")), 1 - tail), (F.when(new, F.col("short_run")), 1 - tail), (F.col("long_run"), tail)):
        score = F.round(score, 4)  # so few different values that a task can count them all, however many texts there are
        middle, end = F.percentile(score, F.lit(0.5)), F.percentile(score, F.lit(share))
        limits.append(end + (end - middle) * error / F.sqrt(F.count(score)))
    return [limit.alias(name) for limit, name in zip(limits, _LIMITS)]


def _with_sums(df: DataFrame, text: Column, model: QualityModel) -> DataFrame:
    """Adds ``_quality_sums``, one shard after the other; with several, rows are checkpointed in between."""
    df = df.withColumn("_quality_sums", F.lit(None).cast(_SUMS))
    for k, shard in enumerate(model.shards):
        df = df.withColumn("_quality_sums", _shard_scorer(shard)(text, F.col("_quality_sums")))
        if k + 1 < len(model.shards):
            df = df.checkpoint()
    return df


def _shard_scorer(shard: Broadcast):
    """A function of texts and their sums so far that adds the positions of one shard."""

    @F.arrow_udf(_SUMS)
    def score(texts: pa.Array, before: pa.Array) -> pa.Array:
        part, n_parts, tables = shard.value
        texts = [t or b"" for t in texts.cast(pa.binary()).to_pylist()]
        sums, costs = np.zeros(len(texts)), [np.empty(0, np.uint8)]
        for owners, lengths, log_p in _score_batches(texts, part, n_parts, tables):
            total, ends = np.concatenate([[0], np.cumsum(log_p)]), np.cumsum(lengths)
            np.add.at(sums, owners, total[ends] - total[ends - lengths])
            costs.append(np.clip(np.rint(log_p / -COST_STEP), 0, 255).astype(np.uint8))
        sums += before.field("log_p").fill_null(0).to_numpy(zero_copy_only=False)
        costs = np.concatenate(costs)
        if part:  # each position has its cost from one shard and 0 from the others
            costs += np.frombuffer(b"".join(before.field("costs").to_pylist()), np.uint8)
        costs = np.split(costs, np.cumsum([len(t) for t in texts])[:-1])
        last = part + 1 == n_parts
        runs = np.array([_extreme_runs(c) if last else (0, 0) for c in costs], dtype=float).reshape(-1, 2) * COST_STEP
        columns = {
            "log_p": pa.array(sums),
            "n_bytes": pa.array([len(t) for t in texts], type=pa.int64()),
            "short_run": pa.array(runs[:, 0]),
            "long_run": pa.array(runs[:, 1]),
            "costs": pa.array([None if last else c.tobytes() for c in costs[: len(texts)]], type=pa.binary()),
        }
        return pa.StructArray.from_arrays(list(columns.values()), names=list(columns))

    return score


def _extreme_runs(costs: np.ndarray) -> tuple[int, int]:
    """The highest sum over ``SHORT_RUN`` bytes in a row and the lowest over ``LONG_RUN``; shorter texts count whole."""
    highest, lowest = [], []
    for at in range(0, max(len(costs) - LONG_RUN + 1, 1), BATCH_BYTES):
        total = np.concatenate([[0], np.cumsum(costs[at : at + BATCH_BYTES + LONG_RUN - 1], dtype=np.int64)])
        short, long = min(SHORT_RUN, len(total) - 1), min(LONG_RUN, len(total) - 1)
        highest.append((total[short:] - total[: len(total) - short]).max())
        lowest.append((total[long:] - total[: len(total) - long]).min())
    return max(highest), min(lowest)


def _batches(texts: list[bytes]) -> Iterator[tuple[list[int], list[bytes]]]:
    """Pieces of texts in lists of under twice ``BATCH_BYTES``, and the place of the text of each.

    Before each piece stand the bytes that its first n-grams need.
    """
    owners, pieces, size = [], [], 0
    for owner, text in enumerate(texts):
        padded = PAD + text
        for at in range(0, len(text), BATCH_BYTES):
            pieces.append(padded[at : at + BATCH_BYTES + len(PAD)])
            owners.append(owner)
            size += len(pieces[-1])
            if size >= BATCH_BYTES:
                yield owners, pieces
                owners, pieces, size = [], [], 0
    if pieces:
        yield owners, pieces


def _grams(pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The n-gram that ends at each byte of the padded pieces, as a number, and each piece's length without padding."""
    data = np.frombuffer(b"".join(pieces), dtype=np.uint8)
    lengths = np.array([len(p) - len(PAD) for p in pieces], dtype=np.int64)
    keep = np.ones(len(data), dtype=bool)
    starts = np.cumsum(lengths + len(PAD)) - lengths - len(PAD)
    keep[(starts[:, None] + np.arange(len(PAD))).ravel()] = False
    grams = data.astype(np.int64)
    for k in range(1, ORDER):
        grams[k:] |= data[:-k].astype(np.int64) << (8 * k)
    return grams[keep], lengths


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in batches:
        for _, pieces in _batches(rows.column(0).cast(pa.binary()).to_pylist()):
            grams, counts = np.unique(_grams(pieces)[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(grams), pa.array(counts.astype(np.int64))], names=["gram", "n"])


def _discounts(n1: int, n2: int, n3: int, n4: int) -> list[float]:
    """What modified Kneser-Ney smoothing takes from counts of 0, 1, 2 and 3 or more."""
    if not (n1 and n2 and n3):
        return [0.0, 0.5, 0.75, 0.9]
    y = n1 / (n1 + 2 * n2)
    found = [0.0, 1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3]
    return [min(max(d, 0.1 * (k > 0)), max(k - 0.1, 0)) for k, d in enumerate(found)]


def kneser_ney(
    longest: list[np.ndarray], pairs: list[np.ndarray], discounts: list[list[float]], single: np.ndarray
) -> list[tuple]:
    """For n = 1 to ``ORDER``: a table of log p of the n-grams seen, and one of log back-off of their contexts.

    ``longest`` has a shard's n-grams and their counts, ``pairs`` those of all pairs of bytes.
    """
    levels = [longest]
    for size in range(ORDER - 1, 2, -1):
        levels.insert(0, np.unique(levels[0][0] & ((1 << 8 * size) - 1), return_counts=True))
    levels.insert(0, pairs)
    taken = np.take(discounts[0], np.minimum(single, 3).astype(int))
    total = max(single.sum(), 1)
    p = (single - taken) / total + (taken.sum() / total if single.any() else 1) / 256
    below, shorter = np.arange(256), p
    tables: list[tuple] = [(np.log(p).astype(np.float32), None)]
    for size, (grams, counts) in enumerate(levels, start=2):
        order = np.argsort(grams)
        grams, counts = grams[order], counts[order]
        taken = np.take(discounts[size - 1], np.minimum(counts, 3))
        contexts, at = np.unique(grams >> 8, return_inverse=True)
        totals, free = np.bincount(at, counts), np.bincount(at, taken)
        back_off = free / totals
        suffix = np.searchsorted(below, grams & ((1 << 8 * (size - 1)) - 1))
        p = (counts - taken) / totals[at] + back_off[at] * shorter[suffix]
        tables.append((HashTable(grams, np.log(p)), HashTable(contexts, np.log(back_off))))
        below, shorter = grams, p
    return tables


class HashTable:
    """Looks up many whole numbers at once; open addressing, at most half full."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        self.bits = max(4, int(2 * len(keys)).bit_length())
        self.keys = np.full(1 << self.bits, -1, dtype=np.int64)
        self.values = np.zeros(1 << self.bits, dtype=np.float32)
        slot = self._slot(keys)
        while len(keys):
            free = self.keys[slot] == -1
            self.keys[slot[free]] = keys[free]  # of several keys for a slot the last stays
            placed = self.keys[slot] == keys
            self.values[slot[placed]] = values[placed]
            keys, values, slot = keys[~placed], values[~placed], (slot[~placed] + 1) & ((1 << self.bits) - 1)

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        mixed = keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return (mixed >> np.uint64(64 - self.bits)).astype(np.int64)

    def get(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The values (0 where there is none) and the places of the keys that are missing."""
        slot = self._slot(keys)
        found = self.keys[slot]
        values = self.values[slot]
        open_ = np.flatnonzero(found != keys)
        missing = []
        slot = slot[open_]
        while len(open_):
            found = self.keys[slot]
            hit, empty = found == keys[open_], found == -1
            values[open_[hit]] = self.values[slot[hit]]
            missing.append(open_[empty])
            on = ~(hit | empty)
            open_, slot = open_[on], (slot[on] + 1) & ((1 << self.bits) - 1)
        missing = np.concatenate([np.empty(0, np.int64), *missing])
        values[missing] = 0
        return values, missing


def _score_batches(
    texts: list[bytes], part: int, n_parts: int, tables: list[tuple]
) -> Iterator[tuple[list[int], np.ndarray, np.ndarray]]:
    """The place of each piece's text, the pieces' lengths, and log p of their positions: 0 where another shard has it."""
    for owners, pieces in _batches(texts):
        grams, lengths = _grams(pieces)
        mine = np.arange(len(grams)) if n_parts == 1 else np.flatnonzero((((grams >> 8) & 0xFFFF) * SPREAD >> 8) % n_parts == part)
        log_p, left = np.zeros(len(grams)), mine
        for size in range(ORDER, 1, -1):
            known, contexts = tables[size - 1]
            wanted = grams[left] & ((1 << 8 * size) - 1)
            values, missing = known.get(wanted)
            log_p[left] += values
            left = left[missing]
            log_p[left] += contexts.get(wanted[missing] >> 8)[0]
        log_p[left] += tables[0][0][grams[left] & 255]
        yield owners, lengths, log_p
