"""Text outputs: histogram pairs, padded popularity lines and the worst-movies report.

Each query writes text part files without header below the shared folder and
refuses to write into an existing folder. Where the lines are ordered, the rows
are range-partitioned and sorted before writing, so reading the part files in
name order gives the lines in order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats import operators as ops
from reelstats.functions.formats import (
    json_string,
    padded_count,
    rating_value_text,
    worst_movie_line,
)
from reelstats.plans.analytics import VALID_RATINGS_CTE, valid_ratings, worst_movies_of
from reelstats.schema import MOVIE, RATING, TITLE
from reelstats.session import new_output_dir
from reelstats.sources.sinks import save_table, write_lines
from reelstats.sources.tables import read_table


def _written_lines(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.text(path).select(F.col("value").alias("line"))


def histogram_lines(valid: DataFrame, style: str) -> DataFrame:
    """``(rating, n_ratings, line)`` for each rating level.

    ``tsv``: value text, a tab, the count. ``json``: the value text as a JSON
    string, a tab, the count as a JSON number.
    """
    hist = ops.rating_histogram(valid)
    value = rating_value_text(F.col(RATING))
    if style == "tsv":
        line = F.concat(value, F.lit("\t"), F.col("n_ratings").cast("string"))
    elif style == "json":
        line = F.concat(json_string(value), F.lit("\t"), F.col("n_ratings").cast("string"))
    else:
        raise ValueError("style must be 'tsv' or 'json'")
    return hist.withColumn("line", line)


def write_histogram(valid: DataFrame, path: str, style: str) -> None:
    """Write the rating histogram as one text line per level under ``path``."""
    write_lines(histogram_lines(valid, style), path)


_VALUE_TEXT_SQL = (
    "CASE WHEN rating = floor(rating) THEN CAST(CAST(rating AS BIGINT) AS VARCHAR) "
    "ELSE CAST(rating AS VARCHAR) END"
)

WRITE_RATING_PAIRS_TSV_SQL = f"""
WITH {VALID_RATINGS_CTE}
SELECT {_VALUE_TEXT_SQL} || chr(9) || CAST(count(*) AS VARCHAR) AS line FROM valid GROUP BY rating
"""


def write_rating_pairs_tsv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the rating histogram as ``value<TAB>count`` part files; return the written lines."""
    out = new_output_dir(spark, "rating_pairs_tsv")
    write_histogram(valid_ratings(spark, data_dir), out, "tsv")
    return _written_lines(spark, out)


WRITE_JSON_PAIRS_SQL = f"""
WITH {VALID_RATINGS_CTE}
SELECT '"' || {_VALUE_TEXT_SQL} || '"' || chr(9) || CAST(count(*) AS VARCHAR) AS line
FROM valid GROUP BY rating
"""


def write_json_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the rating histogram as JSON key, tab, JSON count lines; return the written lines."""
    out = new_output_dir(spark, "rating_pairs_json")
    write_histogram(valid_ratings(spark, data_dir), out, "json")
    return _written_lines(spark, out)


PADDED_POPULARITY_LINES_SQL = f"""
WITH {VALID_RATINGS_CTE},
counts AS (SELECT movie_id, count(*) AS n_ratings FROM valid GROUP BY movie_id)
SELECT movie_id, n_ratings, row_number() OVER (ORDER BY n_ratings, movie_id) AS position,
       '"' || CAST(movie_id AS VARCHAR) || '"' || chr(9) || '"' || printf('%05d', n_ratings) || '"' AS line
FROM counts
"""


def padded_popularity(valid: DataFrame) -> DataFrame:
    """``(movie_id, n_ratings, position, line)``: least rated first, counts padded to five digits."""
    counts = ops.movie_counts(valid)
    ranked = ops.with_position(counts, [F.col("n_ratings"), F.col(MOVIE)])
    line = F.concat(
        json_string(F.col(MOVIE).cast("string")),
        F.lit("\t"),
        json_string(padded_count(F.col("n_ratings"))),
    )
    return ranked.withColumn("line", line)


def padded_popularity_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rated movie with its zero-padded count as JSON pairs, written least rated first."""
    result = padded_popularity(valid_ratings(spark, data_dir))
    write_lines(result, new_output_dir(spark, "padded_popularity"), order_by=["position"])
    return result.select(MOVIE, "n_ratings", "position", "line")


def worst_movies_lines(
    valid: DataFrame, movies: DataFrame | None, more_than: int = 10, k: int = 100
) -> DataFrame:
    """``(rank, movie_id, title, n_ratings, avg_rating, line)`` with fixed-width report lines."""
    ranked = worst_movies_of(valid, movies, more_than, k)
    return ranked.withColumn("line", worst_movie_line(F.col(MOVIE), F.col(TITLE), F.col("avg_rating")))


def worst_movies_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hundred lowest-mean movies with more than ten ratings as fixed-width lines, written in rank order."""
    lines = worst_movies_lines(
        valid_ratings(spark, data_dir), read_table(spark, data_dir, "movies"), 10, 100
    )
    out = new_output_dir(spark, "worst_movies_report")
    saved = save_table(lines, f"{out}/rows")
    write_lines(saved, f"{out}/lines", order_by=["rank"])
    return saved.select("rank", MOVIE, "avg_rating", "line")
