"""Gapless positions of rows in a global order, without sorting everything in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelstats.session import ensure_checkpoint_dir

_IN_PARTITION = (1 << 33) - 1  # monotonically_increasing_id: partition above bit 33, row below


def with_positions(df: DataFrame, *order: Column, name: str = "position") -> DataFrame:
    """Adds each row's position, from 0, in the order of ``order``.

    The rows are range-sorted and checkpointed, which fixes their places; then each
    partition's rows are numbered on from the count of those before it. Pass narrow
    rows. Only one small row per partition meets in a single task.
    """
    ensure_checkpoint_dir(df.sparkSession)
    placed = df.orderBy(*order).withColumn("_place", F.monotonically_increasing_id()).checkpoint()
    part = F.shiftright("_place", 33)
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        placed.groupBy(part.alias("_part"))
        .agg(F.count("*").alias("_n"))
        .select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    )
    numbered = placed.withColumn("_part", part).join(F.broadcast(starts), "_part")  # a row for each partition
    return numbered.withColumn(name, F.col("_start") + F.col("_place").bitwiseAND(F.lit(_IN_PARTITION))).drop(
        "_part", "_place", "_start"
    )
