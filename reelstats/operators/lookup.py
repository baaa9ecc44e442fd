"""Attaching catalogue titles to result rows.

The catalogue is a dimension with one row per ``movie_id``, so a left join never
adds or removes result rows; a rated movie missing from the catalogue keeps its
row with a null title.

Two shapes:

* the result is a short ranked list (``bounded=True``, at most a few thousand
  rows with distinct ids): the catalogue is scanned once and filtered against the
  broadcast ids, so only the matching titles (no more rows than the list) are
  broadcast back. The catalogue itself is never broadcast or shuffled.
* the result is large (every rating): the two-column title table is measured
  first (row count and title bytes, one pass over the catalogue only). Under
  ``TITLE_BROADCAST_LIMIT_BYTES`` it is broadcast, so the large side is never
  shuffled; beyond that Spark plans a shuffle join, and adaptive execution
  splits the partitions of hot movies (``spark.sql.adaptive.skewJoin.enabled``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.schema import MOVIE, TITLE


# Largest measured title table that is broadcast to every executor.
TITLE_BROADCAST_LIMIT_BYTES = 128 * 1024 * 1024


def title_table_bytes(titles: DataFrame) -> int:
    """Approximate in-memory size of ``(movie_id, title)``: 8 bytes per id plus the title bytes."""
    row = titles.agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.octet_length(TITLE)).alias("text")
    ).first()
    return 8 * (row["n"] or 0) + (row["text"] or 0)


def with_titles(df: DataFrame, movies: DataFrame, bounded: bool = False) -> DataFrame:
    """``df`` with a ``title`` column from ``movies`` (null when the id is not catalogued)."""
    titles = movies.select(MOVIE, TITLE)
    if bounded:
        wanted = df.select(MOVIE)
        titles = titles.join(F.broadcast(wanted), MOVIE, "left_semi")
        return df.join(F.broadcast(titles), MOVIE, "left")
    if title_table_bytes(titles) <= TITLE_BROADCAST_LIMIT_BYTES:
        return df.join(F.broadcast(titles), MOVIE, "left")
    return df.join(titles, MOVIE, "left")
