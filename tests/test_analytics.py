"""Analytics queries against their SQL statements, plus plan and edge-case checks."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from reelstats import operators as ops
from reelstats.plans import analytics as A
from tests.conftest import oracle_rows, rows_of

CASES = [
    (A.rating_histogram, A.RATING_HISTOGRAM_SQL),
    (A.movie_popularity, A.MOVIE_POPULARITY_SQL),
    (A.most_rated, A.MOST_RATED_SQL),
    (A.frequently_rated, A.FREQUENTLY_RATED_SQL),
    (A.movie_stats, A.MOVIE_STATS_SQL),
    (A.worst_movies, A.WORST_MOVIES_SQL),
    (A.user_ratings, A.USER_RATINGS_SQL),
    (A.movie_totals, A.MOVIE_TOTALS_SQL),
    (A.catalog_size, A.CATALOG_SIZE_SQL),
    (A.ratings_with_titles, A.RATINGS_WITH_TITLES_SQL),
    (A.movie_stats_with_titles, A.MOVIE_STATS_WITH_TITLES_SQL),
    (A.frequently_rated_sql, A.FREQUENTLY_RATED_SQL_VIEW_SQL),
    (A.target_user_histories, A.TARGET_USER_HISTORIES_SQL),
    (A.append_ratings, A.APPEND_RATINGS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_matches_sql(spark, request, which, query, sql):
    data_dir = request.getfixturevalue(which)
    assert rows_of(query(spark, data_dir)) == oracle_rows(data_dir, sql)


def test_column_types(spark, sf0001):
    assert A.worst_movies(spark, sf0001).dtypes == [
        ("rank", "int"),
        ("movie_id", "bigint"),
        ("title", "string"),
        ("n_ratings", "bigint"),
        ("avg_rating", "double"),
    ]
    assert A.movie_popularity(spark, sf0001).dtypes == [
        ("movie_id", "bigint"),
        ("n_ratings", "bigint"),
        ("position", "bigint"),
    ]


def _ratings(spark, rows):
    return spark.createDataFrame(rows, "user_id long, movie_id long, rating double, ts long")


def test_rebuilt_worst_ten(spark):
    # Counts and sums of ten low-rated movies; each movie gets (sum - count) twos and the rest ones.
    table = [
        (424, 19, 25), (669, 13, 21), (440, 14, 23), (758, 21, 36), (1274, 11, 19),
        (457, 27, 47), (1254, 11, 20), (545, 12, 22), (976, 12, 22), (1230, 18, 33),
    ]
    rows = []
    user = 0
    for movie, count, total in table:
        for i in range(count):
            user += 1
            rows.append((user, movie, 2.0 if i < total - count else 1.0, 0))
    rows += [(1, 858, 1.0, 0)] * 3 + [(2, 9001, 1.0, 0)] * 10 + [(3, 9002, 5.0, 0)] * 11
    ranked = A.worst_movies_of(ops.valid_ratings(_ratings(spark, rows)), None, 10, 10).collect()
    assert [r.movie_id for r in ranked] == [424, 669, 440, 758, 1274, 457, 1254, 545, 976, 1230]
    assert ranked[0].avg_rating == 1.3157894736842106
    assert ranked[-1].avg_rating == 1.8333333333333333
    eight = A.worst_movies_of(ops.valid_ratings(_ratings(spark, rows)), None, 10, 8).collect()
    assert eight[-1].movie_id == 545


def test_threshold_is_strict_and_nulls_left_out(spark):
    # Made-up ratings around the threshold.
    rows = [(u, 1, 1.0, None) for u in range(10)] + [(u, 2, 2.0, 5) for u in range(11)]
    # Odd rows made up for the test: missing ids, a missing rating and a NaN rating.
    rows += [(None, 2, 1.0, 1), (1, None, 1.0, 1), (1, 2, None, 1), (1, 2, float("nan"), 1)]
    valid = ops.valid_ratings(_ratings(spark, rows))
    out = A.worst_movies_of(valid, None, 10, 10).collect()
    assert [(r.movie_id, r.n_ratings) for r in out] == [(2, 11)]


def test_missing_title_keeps_row(spark):
    # Made-up ratings and a one-title catalogue.
    ratings = _ratings(spark, [(1, 5, 3.0, 1), (2, 5, 4.0, 1), (1, 6, 2.0, 1)])
    movies = spark.createDataFrame([(6, "Known (1999)")], "movie_id long, title string")
    out = A.worst_movies_of(ops.valid_ratings(ratings), movies, 0, 10).collect()
    assert [(r.movie_id, r.title) for r in out] == [(6, "Known (1999)"), (5, None)]


def test_positions_are_a_permutation(spark):
    counts = spark.range(0, 5000).select(
        F.col("id").alias("movie_id"), (F.col("id") % 7).alias("n_ratings")
    ).repartition(13)
    out = ops.with_position(counts, [F.col("n_ratings"), F.col("movie_id")]).collect()
    got = sorted((r.position, r.n_ratings, r.movie_id) for r in out)
    want = sorted((n, m) for m, n in ((m, m % 7) for m in range(5000)))
    assert [p for p, _, _ in got] == list(range(1, 5001))
    assert [(n, m) for _, n, m in got] == want


def test_flagship_plan_shape(spark, sf0001):
    plan = A.worst_movies(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_approx_top_movies_bound(spark, sf001):
    from reelstats.operators.heavy_hitters import movie_count_estimates

    valid = A.valid_ratings(spark, sf001)
    n = valid.count()
    eps = 0.001
    exact = {r.movie_id: r.n_ratings for r in ops.movie_counts(valid).collect()}
    est = {r.movie_id: r.n_ratings_est for r in movie_count_estimates(valid.repartition(5), eps).collect()}
    for movie, value in est.items():
        assert exact[movie] - eps * n <= value <= exact[movie]
    top = A.most_rated_approx(spark, sf001, k=100, eps=eps).collect()
    kth = sorted(exact.values(), reverse=True)[99]
    must = {m for m, c in exact.items() if c > kth + 2 * eps * n}
    assert must <= {r.movie_id for r in top}
    exact_top = A.most_rated(spark, sf001).collect()
    zero = A.most_rated_approx(spark, sf001, eps=0).collect()
    assert [tuple(r) for r in zero] == [tuple(r) for r in exact_top]


def test_stats_scan_ratings_once(spark, sf0001):
    df = A.movie_stats(spark, sf0001, more_than=10)
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert plan.count("ratings.parquet") == 1
    assert "Join" not in plan


def test_histogram_shuffles_partial_counts(spark, sf0001):
    plan = A.rating_histogram(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "partial_count" in plan


@pytest.mark.parametrize(
    "query,sql",
    [
        (A.ratings_with_titles, A.RATINGS_WITH_TITLES_SQL),
        (A.target_user_histories, A.TARGET_USER_HISTORIES_SQL),
        (A.worst_movies, A.WORST_MOVIES_SQL),
    ],
    ids=["ratings_with_titles", "target_user_histories", "worst_movies"],
)
def test_shuffle_join_path_when_nothing_is_small(spark, sf001, query, sql, monkeypatch):
    from reelstats.operators import lookup

    monkeypatch.setattr(lookup, "TITLE_BROADCAST_LIMIT_BYTES", -1)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    try:
        df = query(spark, sf001)
        got = rows_of(df)
        plan = df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.autoBroadcastJoinThreshold")
    assert got == oracle_rows(sf001, sql)
    if query is not A.worst_movies:
        assert "SortMergeJoin" in plan or "ShuffledHashJoin" in plan


def test_hot_movie_holding_a_third_of_rows(spark, monkeypatch):
    from reelstats.operators import lookup

    monkeypatch.setattr(lookup, "TITLE_BROADCAST_LIMIT_BYTES", -1)
    # Made-up ratings where one movie holds a third of all rows.
    rows = [(u, 1, 4.0, 0) for u in range(3000)] + [(u, 2 + u % 50, 3.0, 0) for u in range(6000)]
    ratings = spark.createDataFrame(rows, "user_id long, movie_id long, rating double, ts long").repartition(16)
    movies = spark.createDataFrame([(1, "Hot"), (2, "Two")], "movie_id long, title string")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        titled = ops.with_titles(ops.valid_ratings(ratings), movies)
        counts = {r.movie_id: r.n for r in titled.groupBy("movie_id").agg(F.count("*").alias("n")).collect()}
        titles = {r.movie_id: r.title for r in titled.select("movie_id", "title").distinct().collect()}
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert counts[1] == 3000 and sum(counts.values()) == 9000
    assert titles[1] == "Hot" and titles[2] == "Two" and titles[3] is None


def test_a_pair_rated_twice_counts_twice(spark):
    # Made-up ratings: user 1 rates movie 5 twice.
    ratings = _ratings(spark, [(1, 5, 3.0, 1), (1, 5, 4.0, 2), (2, 6, 1.0, 1)])
    counts = {r.movie_id: r.n_ratings for r in ops.movie_counts(ops.valid_ratings(ratings)).collect()}
    assert counts == {5: 2, 6: 1}
    stats = {r.movie_id: r.avg_rating for r in ops.movie_stats(ops.valid_ratings(ratings)).collect()}
    assert stats[5] == 3.5


def test_empty_ratings_give_empty_results(spark):
    empty = ops.valid_ratings(_ratings(spark, []))
    assert ops.rating_histogram(empty).count() == 0
    assert ops.with_position(ops.movie_counts(empty), [F.col("n_ratings"), F.col("movie_id")]).count() == 0
    assert A.worst_movies_of(empty, None).count() == 0
    assert ops.top_k(ops.movie_counts(empty), 5, [F.col("n_ratings")]).count() == 0


def test_measured_catalogue_is_broadcast(spark, sf001):
    df = A.ratings_with_titles(spark, sf001)
    df.write.format("noop").mode("overwrite").save()
    plan = df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    assert plan.count("Exchange hashpartitioning") == 0


def test_title_table_size_is_measured(spark):
    from reelstats.operators.lookup import title_table_bytes

    # Made-up catalogue: two ASCII titles and one with a two-byte character.
    movies = spark.createDataFrame([(1, "abc"), (2, "de"), (3, "é")], "movie_id long, title string")
    assert title_table_bytes(movies) == 3 * 8 + 3 + 2 + 2
    assert title_table_bytes(movies.where("movie_id > 9")) == 0
