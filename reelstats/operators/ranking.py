"""Ordering results: top-k lists and 1-based positions in a total order.

Ties are always broken by an id so every ranking is deterministic.

``top_k`` is ``orderBy().limit(k)``, which Spark plans as a per-task top-k and a
merge of at most k rows per task (``TakeOrderedAndProject``); only the k
survivors are numbered, so the numbering window holds k rows.

``with_position`` numbers *every* row. A window ordered over the whole table
would pull all rows into one task, so positions are computed the way a
distributed sort numbers its output: range-partition and sort, write the sorted
result to the checkpoint folder (which fixes which rows sit in which partition),
count the rows of each partition, and add each row's index within its partition
to the number of rows in earlier partitions. The offset table has one row per
partition, so its broadcast is bounded by the partition count, not the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelstats.session import ensure_checkpoint_dir

# Largest top-k list whose ids and titles are broadcast (about 10 MB of titles).
MAX_BROADCAST_K = 100_000


def top_k(df: DataFrame, k: int, order: list[Column], rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with ``rank`` 1..k (int), fewer if fewer rows exist."""
    if k < 0:
        raise ValueError("k must be non-negative")
    head = df.orderBy(*order).limit(k)
    numbered = head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))
    return numbered


def with_position(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Every row of ``df`` with its 1-based place (bigint) in ``order``.

    ``order`` must be a total order (end it with a unique key) for the positions
    to be reproducible.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    ordered = df.orderBy(*order).checkpoint(eager=True)
    indexed = ordered.select(
        "*",
        F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_row"),
    )
    sizes = indexed.groupBy("_part").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first")
    )
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        "_part", "_first", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset")
    )
    return (
        indexed.join(F.broadcast(offsets), "_part")
        .withColumn(name, F.col("_offset") + (F.col("_row") - F.col("_first")) + F.lit(1))
        .drop("_part", "_row", "_first", "_offset")
    )
