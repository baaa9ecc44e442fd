"""Erasing users, merging double catalogue entries and choosing starter movies."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from reelstats.plans import upkeep
from tests.conftest import oracle_rows, rows_of


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
@pytest.mark.parametrize("name", ["erase_users", "merge_duplicate_movies"])
def test_equals_sql(spark, request, name, folder):
    data_dir = request.getfixturevalue(folder)
    found = getattr(upkeep, f"{name}_job")(spark, data_dir)
    assert rows_of(found) == oracle_rows(data_dir, getattr(upkeep, f"{name.upper()}_SQL")) != []


def test_erasing_again_finds_nothing(spark, tmp_path):
    """Made-up rows: user 1 is named twice, user 9 occurs nowhere."""
    users = spark.createDataFrame([(1,), (1,), (9,), (None,)], "user_id long")
    ratings = spark.createDataFrame([(1, 5), (1, 5), (2, 5), (None, 5)], "user_id long, movie_id long")
    found = upkeep.erase_users(users, {"ratings": (ratings, F.col("user_id"))}, str(tmp_path / "a"))
    assert rows_of(found) == [("ratings", 4, 2, 1)]
    kept = spark.read.parquet(str(tmp_path / "a" / "ratings.parquet"))
    assert rows_of(kept) == rows_of(ratings.where("user_id is null or user_id = 2"))
    again = upkeep.erase_users(users, {"ratings": (kept, F.col("user_id"))}, str(tmp_path / "b"))
    assert rows_of(again) == [("ratings", 2, 0, 0)]


def test_merged_ids_leave_both_tables(spark, tmp_path):
    """A made-up catalogue with a film under three ids and two of the same name without a year."""
    movies = [(1, "Heat (1995)"), (2, " heat  (1995)"), (3, "HEAT (1995) "), (4, "Untitled"), (5, "Untitled"), (6, "Heat (1996)")]
    ratings = [(7, 2, 4.0), (7, 3, 2.0), (8, 2, 3.0), (8, 4, 1.0), (None, 1, 5.0), (9, None, 5.0)]
    ratings = spark.createDataFrame(ratings, "user_id long, movie_id long, rating double")
    found = upkeep.merge_duplicate_movies(ratings, spark.createDataFrame(movies, "movie_id long, title string"), str(tmp_path))
    assert rows_of(found) == [(2, " heat  (1995)", (1, 3), 3, 2, 3.0)]
    assert {r.movie_id for r in spark.read.parquet(str(tmp_path / "movies.parquet")).collect()} == {2, 4, 5, 6}
    written = spark.read.parquet(str(tmp_path / "ratings.parquet"))
    assert rows_of(written) == rows_of(ratings.replace({1: 2, 3: 2}, subset=["movie_id"]))


def test_starter_movies_end_when_nobody_can_be_helped(spark, tmp_path):
    valid = spark.createDataFrame([(1, 5), (1, 6), (2, 5)], "user_id long, movie_id long")
    assert rows_of(upkeep.starter_movies(valid, str(tmp_path / "a"))) == [(1, 5, 2, 0), (2, 6, 1, 0)]
    assert upkeep.starter_movies(valid.limit(0), str(tmp_path / "b")).count() == 0
