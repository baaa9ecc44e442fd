"""Factor model, scoring and ranking: laws, a planted fixture and brute-force rankings."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import functions as F

from reelstats.operators import recommend as rec
from reelstats.plans import recommend as R
from reelstats.sources.rating_lines import parse_rating_lines
from tests.conftest import oracle_rows, rows_of

SCHEMA = "user_id long, movie_id long, rating double, ts long"


@pytest.fixture(scope="module")
def planted(spark):
    """Two taste groups: 5 for same parity of user and movie, 1 otherwise; some pairs held out."""
    rows, held = [], []
    for u in range(1, 41):
        for m in range(1, 21):
            r = 5.0 if (u - m) % 2 == 0 else 1.0
            (held if (u + 3 * m) % 7 == 0 else rows).append((u, m, r, 0))
    train = spark.createDataFrame(rows, SCHEMA)
    model = rec.train_als(train, rank=2, max_iter=10, reg_param=0.01, seed=42)
    return model, spark.createDataFrame(held, SCHEMA), train


def test_planted_quality_and_top_ten(spark, planted):
    model, held, _ = planted
    scored = rec.score_pairs(model, held, cold_start="drop")
    assert rec.rmse(scored).first()["rmse"] < 0.1
    users = spark.createDataFrame([(u,) for u in range(1, 41)], "user_id long")
    top = rec.recommend_for(model, users, 10).collect()
    by_user = {}
    for r in top:
        by_user.setdefault(r.user_id, set()).add(r.movie_id)
    for u, movies in by_user.items():
        assert movies == {m for m in range(1, 21) if (u - m) % 2 == 0}
    assert len(by_user) == 40


def test_scores_are_dot_products(spark, planted):
    model, held, _ = planted
    users = {r.user_id: np.array(r.features) for r in rec.user_vectors(model).collect()}
    movies = {r.movie_id: np.array(r.features) for r in rec.movie_vectors(model).collect()}
    for r in rec.score_pairs(model, held).collect():
        assert abs(r.score - float(users[r.user_id] @ movies[r.movie_id])) <= 1e-4


def test_cold_start(spark, planted):
    model, _, _ = planted
    pairs = spark.createDataFrame([(999, 1), (1, 1), (1, 9999)], "user_id long, movie_id long")
    nan = {(r.user_id, r.movie_id): r.score for r in rec.score_pairs(model, pairs, "nan").collect()}
    assert math.isnan(nan[(999, 1)]) and math.isnan(nan[(1, 9999)]) and not math.isnan(nan[(1, 1)])
    dropped = rec.score_pairs(model, pairs, "drop").collect()
    assert [(r.user_id, r.movie_id) for r in dropped] == [(1, 1)]
    users = spark.createDataFrame([(999,), (1,), (1,)], "user_id long")
    assert {r.user_id for r in rec.recommend_for(model, users, 5).collect()} == {1}
    nested = rec.top_k_for_users(model, users, 5).collect()
    assert [r.user_id for r in nested] == [1] and len(nested[0].recommendations) == 5


def _vectors(spark, name, rows):
    return spark.createDataFrame(rows, f"{name} long, features array<float>")


def test_exact_top_k_matches_brute_force_with_ties(spark):
    rng = np.random.default_rng(7)
    users = [(int(u), [float(x) for x in rng.integers(-2, 3, 3)]) for u in range(1, 60)]
    movies = [(int(m), [float(x) for x in rng.integers(-2, 3, 3)]) for m in range(100, 400)]
    got = rec.recommend(
        _vectors(spark, "user_id", users), _vectors(spark, "movie_id", movies), k=7,
        users_per_block=16, movies_per_block=50,
    ).collect()
    want = []
    for u, uf in users:
        scored = sorted(((-float(np.dot(uf, mf)), m) for m, mf in movies))
        want += [(u, i + 1, m, -s) for i, (s, m) in enumerate(scored[:7])]
    assert sorted((r.user_id, r.rank, r.movie_id, r.score) for r in got) == sorted(want)


def test_fewer_movies_than_k(spark):
    users = _vectors(spark, "user_id", [(1, [1.0, 0.0])])
    movies = _vectors(spark, "movie_id", [(5, [1.0, 1.0]), (6, [2.0, 0.0])])
    got = rec.recommend(users, movies, k=20).collect()
    assert [(r.rank, r.movie_id) for r in got] == [(1, 6), (2, 5)]


def test_training_rejects_bad_input(spark):
    empty = spark.createDataFrame([], SCHEMA)
    with pytest.raises(ValueError):
        rec.train_als(empty)
    huge = spark.createDataFrame([(1, 2**40, 3.0, 0), (2, 1, 4.0, 0)], SCHEMA)
    with pytest.raises(Exception, match="32-bit"):
        rec.train_als(huge)


def test_user_vectors_solve_normal_equations(spark, sf0001):
    model = R.ratings_model(spark, sf0001)
    factors = R.train_als(spark, sf0001).collect()
    assert all(len(r.features) == 10 and all(math.isfinite(x) for x in r.features) for r in factors)
    users = {r.id: np.array(r.features, dtype=np.float64) for r in factors if r.side == "user"}
    movies = {r.id: np.array(r.features, dtype=np.float64) for r in factors if r.side == "movie"}
    rows = R.valid_ratings(spark, sf0001).select("user_id", "movie_id", "rating").collect()
    per_user = {}
    for r in rows:
        per_user.setdefault(r.user_id, []).append((r.movie_id, r.rating))
    lam = 0.01
    for user in list(per_user)[:40]:
        y = np.array([movies[m] for m, _ in per_user[user]])
        rr = np.array([v for _, v in per_user[user]])
        n = len(rr)
        x = np.linalg.solve(y.T @ y + lam * n * np.eye(10), y.T @ rr)
        assert np.linalg.norm(x - users[user]) <= 1e-3 * max(1.0, np.linalg.norm(x))
    del model


def test_recommendation_queries_follow_their_rules(spark, sf0001):
    top20 = R.recommend_for_users(spark, sf0001).collect()
    top10 = R.recommend_for_users(spark, sf0001, k=10).collect()
    t20 = {(r.user_id, r.rank): r.movie_id for r in top20}
    assert all(t20[(r.user_id, r.rank)] == r.movie_id for r in top10)
    popular = {r.movie_id for r in R.candidate_pairs(spark, sf0001, more_than=30).collect()}
    pop = R.recommend_popular(spark, sf0001, more_than=30).collect()
    assert pop and {r.movie_id for r in pop} <= popular
    report = R.recommendation_report(spark, sf0001).orderBy("rank").collect()
    assert [r.rank for r in report] == list(range(1, 21))
    assert all(" : " in r.line for r in report)


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_candidate_pairs_sql(spark, request, which):
    data_dir = request.getfixturevalue(which)
    assert rows_of(R.candidate_pairs(spark, data_dir)) == oracle_rows(data_dir, R.CANDIDATE_PAIRS_SQL)


def test_candidate_pairs_take_little_room(spark, tmp_path):
    """Over several blocks and tiles each pair comes once, and the written pairs take under a byte each."""
    users, movies = spark.range(7, 3007).withColumnRenamed("id", "user_id"), spark.range(1000).withColumnRenamed("id", "movie_id")
    rec.candidate_pairs(users.union(users), movies, users_per_block=1000, movies_per_tile=300).write.parquet(str(tmp_path / "pairs"))
    pairs = spark.read.parquet(str(tmp_path / "pairs"))
    assert pairs.count() == pairs.distinct().count() == 3_000_000
    assert pairs.join(users, "user_id").join(movies, "movie_id").count() == 3_000_000
    assert sum(file.stat().st_size for file in (tmp_path / "pairs").glob("*.parquet")) < 3_000_000


def test_score_pairs_keep_every_request(spark, sf0001):
    requests = spark.read.parquet(f"{sf0001}/score_requests.parquet").count()
    assert R.score_pairs(spark, sf0001).count() == requests
    dropped = R.score_pairs_drop(spark, sf0001).collect()
    assert all(not math.isnan(r.score) for r in dropped)


def test_scored_ids_keep_their_types(spark, sf0001):
    assert R.score_pairs(spark, sf0001).dtypes == [
        ("movie_id", "bigint"), ("user_id", "bigint"), ("score", "float")
    ]
    assert R.score_popular_candidates(spark, sf0001, more_than=30).dtypes == [
        ("user_id", "bigint"), ("movie_id", "bigint"), ("score", "float")
    ]


def test_flatten_nested_lists(spark, planted):
    model, _, _ = planted
    users = spark.createDataFrame([(1,), (2,)], "user_id long")
    flat = rec.flatten_recommendations(rec.top_k_for_users(model, users, 4)).collect()
    assert sorted((r.user_id, r.rank) for r in flat) == [(u, k) for u in (1, 2) for k in range(1, 5)]
    by_user = {}
    for r in sorted(flat, key=lambda r: (r.user_id, r.rank)):
        by_user.setdefault(r.user_id, []).append(r.score)
    assert all(scores == sorted(scores, reverse=True) for scores in by_user.values())


def test_ids_beyond_32_bits_score_nan(spark, planted):
    model, _, _ = planted
    pairs = spark.createDataFrame([(2**40, 1), (1, 1)], "user_id long, movie_id long")
    got = {(r.user_id, r.movie_id): r.score for r in rec.score_pairs(model, pairs).collect()}
    assert math.isnan(got[(2**40, 1)]) and not math.isnan(got[(1, 1)])
    assert [r.user_id for r in rec.score_pairs(model, pairs, "drop").collect()] == [1]


def _factors(model):
    users = {r.user_id: np.array(r.features, dtype=np.float32) for r in rec.user_vectors(model).collect()}
    movies = {r.movie_id: np.array(r.features, dtype=np.float32) for r in rec.movie_vectors(model).collect()}
    return users, movies


def test_report_lines_and_nested_lists_follow_the_scores(spark, sf0001):
    model = R.ratings_model(spark, sf0001)
    users, movies = _factors(model)
    titles = {r.movie_id: r.title for r in spark.read.parquet(f"{sf0001}/movies.parquet").collect()}
    report = R.recommendation_report(spark, sf0001).orderBy("rank").collect()
    for r in report:
        assert r.line == f"{titles.get(r.movie_id) or 'null'} : {str(np.float32(r.score))}"
    brute = sorted(((-float(users[1] @ m), mid) for mid, m in movies.items()))[:20]
    assert [r.movie_id for r in report] == [mid for _, mid in brute]
    nested = R.top_k_for_users(spark, sf0001).collect()
    for row in nested:
        listed = {x.movie_id for x in row.recommendations}
        scores = [x.score for x in row.recommendations]
        assert scores == sorted(scores, reverse=True) and len(listed) == len(scores) == min(20, len(movies))
        outside = [float(users[row.user_id] @ m) for mid, m in movies.items() if mid not in listed]
        assert not outside or max(outside) <= min(scores) + 1e-4


def test_holdout_rows_and_folds(spark, sf0001):
    valid = R.valid_ratings(spark, sf0001).collect()
    held = [r for r in valid if (r.user_id + 3 * r.movie_id) % 7 == 0]
    train = [r for r in valid if (r.user_id + 3 * r.movie_id) % 7 != 0]
    tu, tm = {r.user_id for r in train}, {r.movie_id for r in train}
    expected = sorted((r.user_id, r.movie_id, r.rating) for r in held if r.user_id in tu and r.movie_id in tm)
    got = R.als_holdout_rmse(spark, sf0001).collect()
    assert sorted((r.user_id, r.movie_id, r.rating) for r in got) == expected
    folds = R.als_five_fold_rmse(spark, sf0001).collect()
    assert sorted(r.fold for r in folds) == [0, 1, 2, 3, 4]
    assert sum(r.n_test for r in folds) == len(valid)
    assert all(r.n_train + r.n_test == len(valid) and r.n_scored <= r.n_test for r in folds)


def test_new_users_get_recommendations(spark, sf0001):
    ratings = spark.read.parquet(f"{sf0001}/ratings.parquet")
    extra = spark.read.parquet(f"{sf0001}/extra_ratings.parquet")
    known = {r.user_id for r in ratings.where("user_id is not null").select("user_id").collect()}
    new = {r.user_id for r in extra.where("rating is not null and not isnan(rating)").collect()} - known
    rows = R.new_user_recommend_job(spark, sf0001).collect()
    per_user = {}
    for r in rows:
        per_user.setdefault(r.user_id, []).append(r.rank)
    assert set(per_user) == new
    assert all(sorted(ranks) == list(range(1, len(ranks) + 1)) and len(ranks) == 20 for ranks in per_user.values())


def test_nested_lists_skip_ids_beyond_32_bits(spark, planted):
    model, _, _ = planted
    users = spark.createDataFrame([(2**40,), (3,)], "user_id long")
    assert [r.user_id for r in rec.top_k_for_users(model, users, 3).collect()] == [3]


def test_top_k_chunks_give_the_same_ranking(spark):
    rng = np.random.default_rng(3)
    users = [(int(u), [float(x) for x in rng.normal(size=4)]) for u in range(1, 301)]
    movies = [(int(m), [float(x) for x in rng.normal(size=4)]) for m in range(1, 80)]
    uv, mv = _vectors(spark, "user_id", users), _vectors(spark, "movie_id", movies)
    whole = sorted(tuple(r) for r in rec.recommend(uv, mv, k=5).collect())
    chunked = sorted(
        tuple(r) for r in rec.recommend(uv, mv, k=5, users_per_block=1000, chunk_users=7, chunk_movies=11).collect()
    )
    assert whole == chunked and len(whole) == 300 * 5


def test_many_blocks_serve_every_user(spark):
    rng = np.random.default_rng(11)
    users = [(int(u), [float(x) for x in rng.normal(size=3)]) for u in range(1, 501)]
    movies = [(int(m), [float(x) for x in rng.normal(size=3)]) for m in range(1000, 1200)]
    got = rec.recommend(
        _vectors(spark, "user_id", users), _vectors(spark, "movie_id", movies), k=6,
        users_per_block=37, movies_per_block=23,
    ).collect()
    want = []
    for u, uf in users:
        uf32 = np.array(uf, dtype=np.float32)
        scored = sorted((-float(uf32 @ np.array(mf, dtype=np.float32)), m) for m, mf in movies)
        want += [(u, i + 1, m) for i, (_, m) in enumerate(scored[:6])]
    assert sorted((r.user_id, r.rank, r.movie_id) for r in got) == sorted(want)


def test_all_users_get_k_rows(spark, sf001):
    model = R.ratings_model(spark, sf001)
    n_users = rec.user_vectors(model).count()
    ranked = rec.recommend(rec.user_vectors(model), rec.movie_vectors(model), 20, users_per_block=300, movies_per_block=400)
    counts = ranked.groupBy("user_id").count()
    assert counts.count() == n_users
    assert counts.where("count != 20").count() == 0


def test_a_changed_table_gets_a_new_model_and_an_unchanged_one_is_loaded(spark, tmp_path, monkeypatch):
    def write(n_users):
        rows = [(u, m, float(1 + (u + m) % 5), 1) for u in range(n_users) for m in range(6)]
        df = spark.createDataFrame(rows, "user_id long, movie_id long, rating double, ts long")
        df.write.mode("overwrite").parquet(str(tmp_path / "ratings.parquet"))

    write(5)
    assert R.train_als(spark, str(tmp_path)).where("side = 'user'").count() == 5
    write(9)
    assert R.train_als(spark, str(tmp_path)).where("side = 'user'").count() == 9
    monkeypatch.setattr(R.rec, "train_als", None)  # training would fail now
    assert R.train_als(spark, str(tmp_path)).where("side = 'user'").count() == 9


def test_scoring_over_unchanged_files_reads_no_ratings(spark, tmp_path):
    path = str(tmp_path / "ratings.parquet")
    rows = [(u, m, float(1 + (u + m) % 5), 1) for u in range(6) for m in range(5)]
    spark.createDataFrame(rows, "user_id long, movie_id long, rating double, ts long").write.parquet(path)
    R.ratings_model(spark, str(tmp_path))
    unreadable = spark.read.parquet(path).where(F.raise_error(F.lit("the ratings were read")).isNull())
    assert R.saved_model(spark, unreadable, [path]).userFactors.count() == 6
    with pytest.raises(Exception, match="the ratings were read"):
        R.saved_model(spark, unreadable)


def test_recommend_job_trains_on_every_accepted_line(spark, sf001, monkeypatch):
    trained = {}
    real = R.rec.train_als

    def train(rows, **settings):
        trained["n"], trained["largest"], trained["settings"] = rows.count(), rows.agg({"rating": "max"}).first()[0], settings
        return real(rows, **settings)

    monkeypatch.setattr(R.rec, "train_als", train)
    result = R.als_recommend_job(spark, sf001).collect()
    accepted = parse_rating_lines(R.read_lines_table(spark, sf001, "rating_lines"), "whitespace", "drop").rows
    assert trained["n"] == accepted.count()
    unit = accepted.agg({"rating": "max"}).first()[0] / 5
    assert trained["largest"] == pytest.approx(5) and trained["settings"]["reg_param"] == pytest.approx(0.01 / unit)
    popular = {r.movie_id for r in accepted.groupBy("movie_id").count().where("count > 100").collect()}
    assert [r["rank"] for r in result] == list(range(1, min(20, len(popular)) + 1))
    assert {r.movie_id for r in result} <= popular
    scores = [r.score for r in result]
    assert scores == sorted(scores, reverse=True)


def test_ratings_are_divided_by_their_usual_size_if_the_solver_fails_on_the_largest(spark, monkeypatch):
    class Singular(Py4JJavaError):
        def __init__(self):
            pass

        def __str__(self):
            return "SingularMatrixException"

    tried, train = [], rec.train_als

    def fail_first(rows, **settings):
        tried.append(settings["reg_param"])
        if len(tried) == 1:
            raise Singular
        return train(rows, **settings)

    monkeypatch.setattr(rec, "train_als", fail_first)
    rows = [(u, m, 1e6 if u == m == 0 else float(1 + (u + m) % 5)) for u in range(20) for m in range(20)]
    model, unit = R.model_in_units(spark, spark.createDataFrame(rows, "user_id long, movie_id long, rating double"))
    assert unit == pytest.approx(1e4, rel=1e-3)  # 1e6 over the root of 400 ratings, over 5
    assert tried == pytest.approx([0.01 / 2e5, 0.01 / unit])
    assert model.userFactors.count() == 20


def test_folds_are_fitted_one_at_a_time(spark, sf0001, monkeypatch):
    running, most, train = [], [], rec.train_als

    def watched(rows, **settings):
        running.append(1)
        most.append(len(running))
        try:
            return train(rows, **settings)
        finally:
            running.pop()

    monkeypatch.setattr(rec, "train_als", watched)
    monkeypatch.setattr(R, "ALS_SETTINGS", R.ALS_SETTINGS | {"seed": 7})  # no model of these folds is saved yet
    assert R.als_five_fold_rmse(spark, sf0001).count() == 5
    assert most == [1] * 5


def test_top_lists_skip_only_movies_that_cannot_enter(spark):
    draw = np.random.default_rng(4)
    u, m = draw.normal(size=(40, 3)), draw.normal(size=(300, 3)) * draw.exponential(size=(300, 1))
    u[0], m[7], m[8:12] = 0, np.nan, m[12]  # a user without leanings, a broken vector, equal scores
    users = pd.DataFrame({"user_id": range(40), "features": list(u.astype(np.float32))})
    movies = pd.DataFrame({"movie_id": range(300), "features": list(m.astype(np.float32))})
    found = rec._block_top_k(5, 16, 10)(users, movies)
    scores = u.astype(np.float32) @ m.astype(np.float32).T
    for user, row in enumerate(scores):
        want = sorted((-s, i) for i, s in enumerate(row) if np.isfinite(s))[:5]
        got = found[found.user_id == user]
        assert list(got.score) == pytest.approx([-s for s, _ in want], rel=1e-5, abs=1e-6)
        assert set(got.movie_id) == {i for _, i in want}


def test_nested_lists_break_ties_by_movie_id(spark):
    class Model:
        userFactors = spark.createDataFrame([(1, [1.0])], "id int, features array<float>")
        itemFactors = spark.createDataFrame([(i, [1.0 + i // 30]) for i in range(40, 0, -1)], "id int, features array<float>")

    lists = rec.top_k_for_users(Model, spark.createDataFrame([(1,), (1,), (2,)], "user_id long"), k=15).collect()
    assert [(r.user_id, [x.movie_id for x in r.recommendations]) for r in lists] == [(1, [*range(30, 41), 1, 2, 3, 4])]


def test_longest_vectors_settle_most_lists(spark, monkeypatch):
    """Made-up vectors: lists equal brute force, and only users whom the longest can't settle meet all movies."""
    rng = np.random.default_rng(11)
    users = {u: rng.integers(-3, 4, 3).astype(float) for u in range(1, 80)} | {80: np.zeros(3)}
    movies = {m: rng.integers(-2, 3, 3) * (9.0 if m % 10 == 0 else 1.0) for m in range(1, 1001)}
    met, by_block = [], rec._best_by_block
    monkeypatch.setattr(rec, "_best_by_block", lambda *args: met.append((args[1], args[4])) or by_block(*args))
    u, m = (_vectors(spark, name, [(i, v.tolist()) for i, v in side.items()]) for name, side in (("user_id", users), ("movie_id", movies)))
    got = rec.recommend(u, m, k=5, movies_per_block=300, longest_movies=100).collect()
    want = []
    for user, vector in users.items():
        best = sorted((-float(vector @ movie), i) for i, movie in movies.items())[:5]
        want += [(user, place, i, -score) for place, (score, i) in enumerate(best, 1)]
    assert sorted(tuple(r)[:4] for r in got) == sorted(want)
    assert met[0] == (80, 100) and met[1][1] == 1000 and 1 <= met[1][0] < 40


def test_last_movie_factors_are_not_computed_twice(spark, sf0001):
    model = rec.train_als(R.valid_ratings(spark, sf0001), max_iter=5)
    lineage = model.itemFactors._jdf.queryExecution().toRdd().toDebugString()
    assert "ReliableCheckpointRDD" in lineage and "flatMap at ALS" not in lineage
