"""Merging new data into stored tables.

``TotalsStore`` keeps per-movie rating totals (sum and count, which add up
across disjoint sets of rows) and absorbs batches of new ratings. Each batch is
identified by a fingerprint of its rows (or an id the caller gives); applied
batches are recorded, so applying the same batch again, or rerunning after a
failure, adds nothing.

``upsert_catalogue`` replaces or adds catalogue rows from delivered catalogue
lines: an id with a valid line takes every column from its latest valid line,
other ids keep their row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.operators.aggregates import movie_totals, with_mean
from reelstats.schema import MOVIE, RATING, TS, USER
from reelstats.sources.movie_lines import ParsedCatalogue, parse_catalogue_lines
from reelstats.sources.versioned import VersionedTable

TOTAL_COLUMNS = [MOVIE, "rating_sum", "n_ratings", "avg_rating"]


def batch_fingerprint(batch: DataFrame) -> str:
    """An id of a batch's rows that does not depend on their order or partitioning."""
    row = batch.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.xxhash64(USER, MOVIE, RATING, TS).cast("decimal(38,0)")).alias("h"),
    ).first()
    return f"{row['n']}-{row['h']}"


def merge_totals(current: DataFrame | None, batch_totals: DataFrame) -> DataFrame:
    """Totals of the union of two disjoint sets of rows, from the totals of each."""
    parts = batch_totals.select(MOVIE, "rating_sum", "n_ratings")
    if current is not None:
        parts = current.select(MOVIE, "rating_sum", "n_ratings").unionByName(parts)
    summed = parts.groupBy(MOVIE).agg(
        F.sum("rating_sum").alias("rating_sum"), F.sum("n_ratings").alias("n_ratings")
    )
    return with_mean(summed).select(*TOTAL_COLUMNS)


class TotalsStore:
    """Per-movie totals under ``root``, one committed version per applied batch.

    The id of the batch that produced a version is committed with it, so a batch
    counts as applied exactly when its version is committed: a job that dies in
    between leaves neither, and its rerun applies the batch once. One writer at a
    time.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.table = VersionedTable(spark, f"{self.root}/totals")

    def applied(self, batch_id: str) -> bool:
        notes = self.table.notes()
        return notes is not None and notes.where(F.col("note") == batch_id).limit(1).count() > 0

    def totals(self) -> DataFrame | None:
        return self.table.read()

    def apply(self, valid_batch: DataFrame, batch_id: str | None = None) -> DataFrame:
        """Merge a batch of valid ratings by ``movie_id``; a batch already applied changes nothing."""
        batch_id = batch_id or batch_fingerprint(valid_batch)
        if self.applied(batch_id):
            return self.totals()
        current_version = self.table.latest_version()
        version = 0 if current_version is None else current_version + 1
        merged = merge_totals(self.table.read(current_version), movie_totals(valid_batch))
        return self.table.write(merged, version, note=batch_id)


def upsert_catalogue(movies: DataFrame, catalogue_lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(catalogue, rejected_lines)``: movies with the latest valid delivered line per id applied."""
    parsed: ParsedCatalogue = parse_catalogue_lines(catalogue_lines)
    columns = movies.columns
    updates = parsed.latest.select(*columns)
    kept = movies.join(updates.select(MOVIE), MOVIE, "left_anti")
    return kept.unionByName(updates), parsed.rejected
