"""Per-level and per-movie aggregates over valid ratings.

Every aggregate is one ``groupBy().agg()``: Spark computes a partial aggregate in
each task and shuffles only one row per key per task, so a movie that holds a
large share of all ratings costs no more shuffle than any other. Count, sum and
mean come from the same aggregate; nothing scans the ratings twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.schema import MOVIE, RATING


def rating_histogram(valid: DataFrame) -> DataFrame:
    """``(rating, n_ratings)``: rows per rating value, compared as numbers; unused values are absent."""
    return valid.groupBy(RATING).agg(F.count(F.lit(1)).alias("n_ratings"))


def movie_counts(valid: DataFrame) -> DataFrame:
    """``(movie_id, n_ratings)``: rows per movie (rows, not distinct users)."""
    return valid.groupBy(MOVIE).agg(F.count(F.lit(1)).alias("n_ratings"))


def movie_totals(valid: DataFrame) -> DataFrame:
    """``(movie_id, rating_sum, n_ratings, avg_rating)``: mergeable totals and their mean.

    Totals of two disjoint sets of rows add up to the totals of their union, which
    is what lets stored totals absorb new batches (see ``operators.merge``).
    """
    return with_mean(
        valid.groupBy(MOVIE).agg(
            F.sum(F.col(RATING)).alias("rating_sum"), F.count(F.lit(1)).alias("n_ratings")
        )
    )


def with_mean(totals: DataFrame) -> DataFrame:
    """Add ``avg_rating = rating_sum / n_ratings`` to a totals table."""
    return totals.withColumn("avg_rating", F.col("rating_sum") / F.col("n_ratings"))


def movie_stats(valid: DataFrame, more_than: int | None = None) -> DataFrame:
    """``(movie_id, n_ratings, avg_rating)``, optionally only movies with more than ``more_than`` rows."""
    stats = valid.groupBy(MOVIE).agg(
        F.count(F.lit(1)).alias("n_ratings"), F.avg(F.col(RATING)).alias("avg_rating")
    )
    if more_than is not None:
        stats = stats.where(F.col("n_ratings") > F.lit(more_than))
    return stats


def catalog_size(movies: DataFrame) -> DataFrame:
    """``(n_movies)``: distinct movie ids in a catalogue; a title under two ids counts twice."""
    return movies.select(MOVIE).distinct().agg(F.count(F.col(MOVIE)).alias("n_movies"))
