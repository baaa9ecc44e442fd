"""Rating counts, means and rankings over the ratings table.

Each query reads the valid ratings (both ids and a non-NaN rating present; repeats
and out-of-range ratings kept). The ``*_SQL`` constants state the same results in
plain SQL over the tables as views named after them; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats import operators as ops
from reelstats.operators.heavy_hitters import most_rated_approx as approx_top_movies
from reelstats.schema import MOVIE, RATING, TITLE, TS, USER
from reelstats.sources.tables import read_table

MOVIE_RATING_VIEW = "movie_rating"

# The valid rows of ratings as a SQL common table expression named ``valid``.
VALID_RATINGS_CTE = (
    "valid AS (SELECT * FROM ratings WHERE user_id IS NOT NULL AND movie_id IS NOT NULL "
    "AND rating IS NOT NULL AND NOT isnan(rating))"
)


def valid_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The valid rows of the ratings table."""
    return ops.valid_ratings(read_table(spark, data_dir, "ratings"))


def _movies(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "movies")


RATING_HISTOGRAM_SQL = f"""
WITH {VALID_RATINGS_CTE}
SELECT rating, count(*) AS n_ratings FROM valid GROUP BY rating
"""


def rating_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the ratings at each rating value."""
    return ops.rating_histogram(valid_ratings(spark, data_dir))


MOVIE_POPULARITY_SQL = f"""
WITH {VALID_RATINGS_CTE}
SELECT movie_id, count(*) AS n_ratings,
       row_number() OVER (ORDER BY count(*), movie_id) AS position
FROM valid GROUP BY movie_id
"""


def movie_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rated movie with its rating count and its place, least rated first."""
    counts = ops.movie_counts(valid_ratings(spark, data_dir))
    return ops.with_position(counts, [F.col("n_ratings"), F.col(MOVIE)])


MOST_RATED_SQL = f"""
WITH {VALID_RATINGS_CTE}
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, movie_id) AS INTEGER) AS rank,
       movie_id, count(*) AS n_ratings
FROM valid GROUP BY movie_id
QUALIFY rank <= 100
"""


def most_rated(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The k movies with the most ratings, ranked 1..k."""
    counts = ops.movie_counts(valid_ratings(spark, data_dir))
    ranked = ops.top_k(counts, k, [F.col("n_ratings").desc(), F.col(MOVIE)])
    return ranked.select("rank", MOVIE, "n_ratings")


FREQUENTLY_RATED_SQL = f"""
WITH {VALID_RATINGS_CTE}
SELECT CAST(row_number() OVER (ORDER BY count(*), movie_id) AS INTEGER) AS rank,
       movie_id, count(*) AS n_ratings
FROM valid GROUP BY movie_id HAVING count(*) > 10
QUALIFY rank <= 100
"""


def frequently_rated(
    spark: SparkSession, data_dir: str, more_than: int = 10, k: int = 100
) -> DataFrame:
    """Movies rated more than ``more_than`` times, fewest ratings first, at most k rows."""
    counts = ops.movie_counts(valid_ratings(spark, data_dir))
    kept = counts.where(F.col("n_ratings") > F.lit(more_than))
    ranked = ops.top_k(kept, k, [F.col("n_ratings"), F.col(MOVIE)])
    return ranked.select("rank", MOVIE, "n_ratings")


MOVIE_STATS_SQL = f"""
WITH {VALID_RATINGS_CTE},
counts AS (SELECT movie_id, count(*) AS n_ratings FROM valid GROUP BY movie_id),
means AS (SELECT movie_id, avg(rating) AS avg_rating FROM valid GROUP BY movie_id)
SELECT counts.movie_id, n_ratings, avg_rating FROM counts JOIN means USING (movie_id)
"""


def movie_stats(spark: SparkSession, data_dir: str, more_than: int | None = None) -> DataFrame:
    """Each rated movie's rating count and mean, optionally only above a count threshold."""
    return ops.movie_stats(valid_ratings(spark, data_dir), more_than)


def worst_movies_of(
    valid: DataFrame, movies: DataFrame | None, more_than: int = 10, k: int = 10
) -> DataFrame:
    """The k lowest-mean movies among those with more than ``more_than`` ratings, with titles.

    Titles are looked up for the k result rows only, after the ranking.
    """
    stats = ops.movie_stats(valid, more_than)
    ranked = ops.top_k(stats, k, [F.col("avg_rating"), F.col(MOVIE)])
    if movies is None:
        ranked = ranked.withColumn(TITLE, F.lit(None).cast("string"))
    else:
        ranked = ops.with_titles(ranked, movies, bounded=k <= ops.ranking.MAX_BROADCAST_K)
    return ranked.select("rank", MOVIE, TITLE, "n_ratings", "avg_rating")


WORST_MOVIES_SQL = f"""
WITH {VALID_RATINGS_CTE},
stats AS (SELECT movie_id, count(*) AS n_ratings, avg(rating) AS avg_rating
          FROM valid GROUP BY movie_id HAVING count(*) > 10),
ranked AS (SELECT CAST(row_number() OVER (ORDER BY avg_rating, movie_id) AS INTEGER) AS rank, *
           FROM stats QUALIFY rank <= 10)
SELECT rank, ranked.movie_id, movies.title, n_ratings, avg_rating
FROM ranked LEFT JOIN movies USING (movie_id)
"""


def worst_movies(
    spark: SparkSession, data_dir: str, more_than: int = 10, k: int = 10
) -> DataFrame:
    """Flagship: the k lowest-mean movies with more than ``more_than`` ratings, with titles."""
    return worst_movies_of(valid_ratings(spark, data_dir), _movies(spark, data_dir), more_than, k)


USER_RATINGS_SQL = f"""
WITH {VALID_RATINGS_CTE}
SELECT valid.user_id, valid.movie_id, movies.title, valid.rating, valid.ts
FROM valid LEFT JOIN movies USING (movie_id) WHERE valid.user_id = 1
"""


def user_ratings(spark: SparkSession, data_dir: str, user_id: int = 1) -> DataFrame:
    """One user's rating history with movie titles, repeats kept."""
    history = valid_ratings(spark, data_dir).where(F.col(USER) == F.lit(user_id).cast("bigint"))
    return ops.with_titles(history, _movies(spark, data_dir)).select(USER, MOVIE, TITLE, RATING, TS)


MOVIE_TOTALS_SQL = f"""
WITH {VALID_RATINGS_CTE}
SELECT movie_id, sum(rating) AS rating_sum, count(*) AS n_ratings,
       sum(rating) / count(*) AS avg_rating
FROM valid GROUP BY movie_id
"""


def movie_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each rated movie's rating sum, count and mean as mergeable totals."""
    return ops.movie_totals(valid_ratings(spark, data_dir))


CATALOG_SIZE_SQL = "SELECT count(DISTINCT movie_id) AS n_movies FROM movies"


def catalog_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """The number of distinct movie ids in the catalogue."""
    return ops.catalog_size(_movies(spark, data_dir))


RATINGS_WITH_TITLES_SQL = f"""
WITH {VALID_RATINGS_CTE}
SELECT valid.user_id, valid.movie_id, valid.rating, valid.ts, movies.title
FROM valid LEFT JOIN movies USING (movie_id)
"""


def ratings_with_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid rating with its movie title; the lookup never adds or removes rows."""
    joined = ops.with_titles(valid_ratings(spark, data_dir), _movies(spark, data_dir))
    return joined.select(USER, MOVIE, RATING, TS, TITLE)


MOVIE_STATS_WITH_TITLES_SQL = f"""
WITH {VALID_RATINGS_CTE},
stats AS (SELECT movie_id, count(*) AS n_ratings, avg(rating) AS avg_rating
          FROM valid GROUP BY movie_id)
SELECT stats.movie_id, movies.title, n_ratings, avg_rating,
       row_number() OVER (ORDER BY n_ratings DESC, stats.movie_id) AS popularity_rank
FROM stats LEFT JOIN movies USING (movie_id)
"""


def movie_stats_with_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rated movie's title, rating count, mean and popularity rank (1 = most rated)."""
    stats = ops.movie_stats(valid_ratings(spark, data_dir))
    ranked = ops.with_position(
        stats, [F.col("n_ratings").desc(), F.col(MOVIE)], name="popularity_rank"
    )
    titled = ops.with_titles(ranked, _movies(spark, data_dir))
    return titled.select(MOVIE, TITLE, "n_ratings", "avg_rating", "popularity_rank")


FREQUENTLY_RATED_SQL_VIEW_SQL = f"""
WITH {VALID_RATINGS_CTE}
SELECT movie_id, count(movie_id) AS rating_count FROM valid
GROUP BY movie_id HAVING count(movie_id) > 10
"""

MOVIE_RATING_COUNT_QUERY = (
    f"SELECT movie_id, COUNT(movie_id) AS rating_count FROM {MOVIE_RATING_VIEW} "
    "GROUP BY movie_id HAVING COUNT(movie_id) > :more_than"
)


def register_ratings_view(valid: DataFrame, name: str = MOVIE_RATING_VIEW) -> None:
    """Expose ratings to SQL users as a temporary view (``movie_rating`` by default)."""
    valid.createOrReplaceTempView(name)


def frequently_rated_sql(spark: SparkSession, data_dir: str, more_than: int = 10) -> DataFrame:
    """Movies rated more than ``more_than`` times, answered in SQL over the ``movie_rating`` view."""
    register_ratings_view(valid_ratings(spark, data_dir))
    return spark.sql(MOVIE_RATING_COUNT_QUERY, args={"more_than": more_than})


TARGET_USER_HISTORIES_SQL = f"""
WITH {VALID_RATINGS_CTE}
SELECT valid.user_id, valid.movie_id, movies.title, valid.rating, valid.ts
FROM valid LEFT JOIN movies USING (movie_id)
WHERE valid.user_id IN (SELECT user_id FROM target_users)
"""


def target_user_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating histories, with titles, of every user named in the request table."""
    users = read_table(spark, data_dir, "target_users").select(USER).distinct()
    histories = valid_ratings(spark, data_dir).join(users, USER, "left_semi")
    titled = ops.with_titles(histories, _movies(spark, data_dir))
    return titled.select(USER, MOVIE, TITLE, RATING, TS)


APPEND_RATINGS_SQL = """
SELECT user_id, movie_id, rating, ts FROM ratings
UNION ALL
SELECT user_id, movie_id, rating, ts FROM extra_ratings
"""


def append_ratings_of(ratings: DataFrame, extra: DataFrame) -> DataFrame:
    """All rows of both tables, matched by column name; nothing removed or merged."""
    columns = [USER, MOVIE, RATING, TS]
    return ratings.select(*columns).unionByName(extra.select(*columns))


def append_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the batch of new ratings to the ratings before training, keeping every row."""
    return append_ratings_of(
        read_table(spark, data_dir, "ratings"), read_table(spark, data_dir, "extra_ratings")
    )


VALIDATE_RATINGS_SQL = f"WITH {VALID_RATINGS_CTE} SELECT user_id, movie_id, rating, ts FROM valid"


def most_rated_approx(
    spark: SparkSession, data_dir: str, k: int = 100, eps: float = 0.0001
) -> DataFrame:
    """Approximate k most rated movies in bounded memory; counts within ``eps`` times the row count."""
    return approx_top_movies(valid_ratings(spark, data_dir), k=k, eps=eps)
