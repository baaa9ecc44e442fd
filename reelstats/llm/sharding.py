"""Shards that each hold the whole mixture of sources in proportion."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.llm.ranking import with_positions


def interleaved_shards(df: DataFrame, key: str, stratum: str, n_shards: int, seed: int = 42) -> DataFrame:
    """Adds ``shard`` and ``slot`` (gapless from 0 in each shard) to narrow rows.

    The rows of each stratum are shuffled by a seeded hash of ``key`` and ranked. Sorted by
    their rank as a fraction of the stratum's size, the strata interleave evenly; equal cuts
    of that order differ by one row at most and hold each stratum in proportion. Rows of a
    null stratum form one of their own. Rows that repeat count as often as they occur.
    """
    drawn = df.drop("shard", "slot").withColumn("_draw", F.xxhash64(F.lit(seed), F.col(key)))
    ranked = with_positions(drawn, F.col(stratum), F.col("_draw"), F.col(key), name="_rank")
    strata = ranked.groupBy(F.col(stratum).alias("_stratum")).agg(F.min("_rank").alias("_first"), F.count("*").alias("_n"))
    ranked = ranked.join(strata, F.col(stratum).eqNullSafe(F.col("_stratum")))
    share = (F.col("_rank") - F.col("_first") + 0.5) / F.col("_n")
    ranked = ranked.withColumn("_share", share).drop("_stratum", "_first", "_n", "_rank")
    placed = with_positions(ranked, *map(F.col, ("_share", "_draw", key, stratum)), name="_at")
    total = placed.count() or 1
    shard = F.expr(f"(_at * {n_shards}) div {total}")
    first = F.expr(f"(_shard * {total} + {n_shards - 1}) div {n_shards}")  # of the shard, rounded up
    placed = placed.withColumn("_shard", shard)
    placed = placed.withColumns({"shard": F.col("_shard").cast("int"), "slot": F.col("_at") - first})
    return placed.drop("_draw", "_share", "_at", "_shard")
