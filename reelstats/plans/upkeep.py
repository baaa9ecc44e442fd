"""Upkeep of the stored ratings and catalogue: erasing users, merging double entries, choosing starter movies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats import operators as ops
from reelstats.functions.numbers import whole_number
from reelstats.functions.text import split_whitespace
from reelstats.plans.reports import finite_ratings
from reelstats.schema import MOVIE, RATING, TITLE, USER
from reelstats.session import new_output_dir
from reelstats.sources.sinks import save_table
from reelstats.sources.tables import read_table

BROADCAST_IDS = 2_000_000  # id rows that go to all executors; more are joined by a shuffle


def _id_table(df: DataFrame, path: str) -> DataFrame:
    """``df``, a table of ids, saved and ready to be joined to large tables."""
    saved = save_table(df, path)
    return F.broadcast(saved) if saved.count() <= BROADCAST_IDS else saved


ERASE_USERS_SQL = r"""
WITH named AS (SELECT DISTINCT user_id AS named_id FROM target_users),
owned AS (
  SELECT 'ratings' AS table_name, user_id FROM ratings
  UNION ALL SELECT 'extra_ratings', user_id FROM extra_ratings
  UNION ALL SELECT 'score_requests', user_id FROM score_requests
  UNION ALL SELECT 'rating_lines',
    TRY_CAST(regexp_extract(line, '^[\t\n\x0b\f\r ]*([+-]?[0-9]+)([\t\n\x0b\f\r ]|$)', 1) AS BIGINT) FROM rating_lines)
SELECT table_name, count(*) AS n_rows, count(named_id) AS n_erased, count(DISTINCT named_id) AS n_users
FROM owned LEFT JOIN named ON user_id = named_id GROUP BY table_name
"""


def erase_users(users: DataFrame, tables: dict[str, tuple[DataFrame, Column]], out_dir: str) -> DataFrame:
    """``(table_name, n_rows, n_erased, n_users)``: what the rows of ``users`` took up in each table.

    ``tables`` gives each table with the column that tells whose row it is; rows of nobody stay.
    The tables without the erased rows are written to ``out_dir/<name>.parquet``. They are read
    again, and a row of an erased user in one of them fails the job.
    """
    spark = users.sparkSession
    named = _id_table(users.select(F.col(USER).alias("_named")).where("_named is not null").distinct(), f"{out_dir}/erased_ids")
    account = []
    for name, (table, owner) in tables.items():
        found = table.select(owner.alias("_owner")).join(named, F.col("_owner") == F.col("_named"), "left_semi")
        n_erased, n_users = found.agg(F.count("_owner"), F.count_distinct("_owner")).first()
        kept = table.withColumn("_owner", owner).join(named, F.col("_owner") == F.col("_named"), "left_anti")
        kept = save_table(kept.drop("_owner"), f"{out_dir}/{name}.parquet")
        left = kept.select(owner.alias("_owner")).join(named, F.col("_owner") == F.col("_named"), "left_semi")
        n_rows = table.count()
        if not left.isEmpty() or kept.count() != n_rows - n_erased:
            raise RuntimeError(f"{name}: the written table does not lack exactly the rows of the erased users")
        account.append((name, n_rows, n_erased, n_users))
    return spark.createDataFrame(account, "table_name string, n_rows long, n_erased long, n_users long")


def erase_users_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase the users of ``target_users`` from ratings, requests and delivered lines; count what went."""
    tables = {name: (read_table(spark, data_dir, name), F.col(USER)) for name in ("ratings", "extra_ratings", "score_requests")}
    tables["rating_lines"] = read_table(spark, data_dir, "rating_lines"), whole_number(F.get(split_whitespace(F.col("line")), 0))
    return erase_users(read_table(spark, data_dir, "target_users"), tables, new_output_dir(spark, "without_erased_users"))


MERGE_DUPLICATE_MOVIES_SQL = r"""
WITH valid AS (SELECT * FROM ratings WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND isfinite(rating)),
named AS (SELECT movie_id, title, lower(regexp_replace(trim(title, ' '), ' +', ' ', 'g')) AS film FROM movies),
counted AS (SELECT film, m.movie_id, title, count(v.movie_id) AS n FROM named m LEFT JOIN valid v USING (movie_id)
            WHERE regexp_matches(film, '\([0-9]{4}\)$') GROUP BY ALL),
placed AS (SELECT *, first_value(movie_id) OVER (PARTITION BY film ORDER BY n DESC, movie_id) AS kept,
           count(*) OVER (PARTITION BY film) AS n_ids FROM counted),
films AS (SELECT kept, any_value(title) FILTER (movie_id = kept) AS title,
          list(movie_id ORDER BY movie_id) FILTER (movie_id <> kept) AS merged_ids
          FROM placed WHERE n_ids > 1 GROUP BY kept)
SELECT kept AS movie_id, films.title, merged_ids, count(v.movie_id) AS n_ratings,
       count(DISTINCT user_id) AS n_users, avg(rating) AS avg_rating
FROM films JOIN placed p USING (kept) LEFT JOIN valid v ON v.movie_id = p.movie_id GROUP BY ALL
"""


def duplicate_movies(movies: DataFrame, valid: DataFrame) -> DataFrame:
    """``(movie_id, title, merged_ids)`` for each film that ``movies`` lists under several ids.

    Entries are one film if their titles are equal but for case and spaces, and end in a year.
    The id with the most rows in ``valid`` is kept, among equals the smallest.
    """
    film = F.lower(F.regexp_replace(F.trim(TITLE), " +", " "))
    entries = movies.select(MOVIE, TITLE, film.alias("film")).where(F.col("film").rlike(r"\([0-9]{4}\)\z"))
    several = entries.groupBy("film").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("film")
    entries = entries.join(several, "film").join(ops.movie_counts(valid), MOVIE, "left")
    first = F.struct(-F.coalesce("n_ratings", F.lit(0)), F.col(MOVIE))
    films = entries.groupBy("film").agg(
        F.min_by(MOVIE, first).alias("kept"), F.min_by(TITLE, first).alias(TITLE), F.array_sort(F.collect_list(MOVIE)).alias("ids")
    )
    return films.select(F.col("kept").alias(MOVIE), TITLE, F.array_remove("ids", F.col("kept")).alias("merged_ids"))


def merge_duplicate_movies(ratings: DataFrame, movies: DataFrame, out_dir: str) -> DataFrame:
    """The films of ``duplicate_movies`` with the joint figures of all their ids.

    Writes ``out_dir/ratings.parquet``, all ratings with merged ids replaced by the kept one, and
    ``out_dir/movies.parquet``, the catalogue without the merged entries.
    """
    films = save_table(duplicate_movies(movies, finite_ratings(ratings)), f"{out_dir}/films")
    merged = _id_table(films.select(F.col(MOVIE).alias("_kept"), F.explode("merged_ids").alias("_merged")), f"{out_dir}/merged_ids")
    replaced = ratings.join(merged, F.col(MOVIE) == F.col("_merged"), "left")
    replaced = replaced.withColumn(MOVIE, F.coalesce("_kept", MOVIE)).select(ratings.columns)
    replaced = save_table(replaced, f"{out_dir}/ratings.parquet")
    save_table(movies.join(merged, F.col(MOVIE) == F.col("_merged"), "left_anti"), f"{out_dir}/movies.parquet")
    figures = finite_ratings(replaced).join(merged.select(F.col("_kept").alias(MOVIE)).distinct(), MOVIE, "left_semi")
    figures = figures.groupBy(MOVIE).agg(
        F.count(F.lit(1)).alias("n_ratings"), F.count_distinct(USER).alias("n_users"), F.avg(RATING).alias("avg_rating")
    )
    counts = [F.coalesce(n, F.lit(0)).alias(n) for n in ("n_ratings", "n_users")]
    return films.join(figures, MOVIE, "left").select(MOVIE, TITLE, "merged_ids", *counts, "avg_rating")


def merge_duplicate_movies_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bring films that the catalogue lists under several ids together under their most rated id."""
    tables = read_table(spark, data_dir, "ratings"), read_table(spark, data_dir, "movies")
    return merge_duplicate_movies(*tables, new_output_dir(spark, "merged_movies"))


def starter_movies(valid: DataFrame, out_dir: str, k: int = 20, enough: int = 3, first_candidates: int = 1000) -> DataFrame:
    """``(rank, movie_id, n_helped, n_ready)``: up to k movies of which many users have rated ``enough``.

    Each choice is the movie that most users have rated who lack some of their ``enough`` movies;
    ties go to the smallest id. A movie never has more such users than ratings, so users' sets hold only
    movies with more ratings than a limit. A choice with more users than that limit is the best of all
    movies; where there is none, the sets are built again with a lower limit, at last with every movie.
    """
    counts = save_table(ops.movie_counts(valid), f"{out_dir}/counts")
    most_rated = counts.orderBy(F.col("n_ratings").desc()).limit(first_candidates + 1)
    n, least = most_rated.agg(F.count(F.lit(1)), F.min("n_ratings")).first()
    limit = least if n > first_candidates else 0
    chosen: list[tuple[int, int]] = []

    def sets() -> DataFrame:
        candidates = _id_table(counts.where(F.col("n_ratings") > limit).select(MOVIE), f"{out_dir}/above_{limit}")
        rated = valid.join(candidates, MOVIE, "left_semi").groupBy(USER).agg(F.collect_set(MOVIE).alias("rated"))
        return save_table(rated, f"{out_dir}/rated_above_{limit}")

    def known() -> Column:
        return F.array_intersect(F.array(*[F.lit(m) for m, _ in chosen]).cast("array<bigint>"), "rated")

    rated = sets()
    while len(chosen) < k:
        votes = rated.where(F.size(known()) < enough).select(F.explode(F.array_except("rated", known())).alias(MOVIE))
        best = votes.groupBy(MOVIE).agg(F.count(F.lit(1)).alias("n")).orderBy(F.col("n").desc(), MOVIE).first()
        if limit and (best is None or best["n"] <= limit):  # another movie may have as many
            limit = best["n"] // 2 if best else 0
            rated = sets()
            continue
        if best is None:
            break
        chosen.append((best[MOVIE], best["n"]))
    # a user is ready from the choice on that is the last of their first movies on the list
    last = F.array_position(F.array(*[F.lit(m) for m, _ in chosen]).cast("array<bigint>"), F.get(known(), enough - 1))
    ready = dict(rated.groupBy(last.alias("rank")).count().where("rank is not null").collect())  # at most k rows
    rows = [(i, m, n, sum(ready.get(j, 0) for j in range(1, i + 1))) for i, (m, n) in enumerate(chosen, start=1)]
    return valid.sparkSession.createDataFrame(rows, f"rank int, {MOVIE} long, n_helped long, n_ready long")


def starter_movies_job(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Movies to put before new users for rating, chosen so that most people know at least three of them."""
    valid = finite_ratings(read_table(spark, data_dir, "ratings"))
    chosen = starter_movies(valid, new_output_dir(spark, "starter_movies"), k)
    titled = ops.with_titles(chosen, read_table(spark, data_dir, "movies"), bounded=True)
    return titled.select("rank", MOVIE, TITLE, "n_helped", "n_ready")
