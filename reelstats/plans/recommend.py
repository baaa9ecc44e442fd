"""Recommendation queries: train the factor model, score pairs, rank movies per user.

Model settings follow the service's recommender: rank 10, 5 iterations,
regularisation 0.01, seed 42, trained on every valid rating (repeats count).
A trained model is saved in the shared folder and used by every query that
scores with the same training rows.
"""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Sequence

from py4j.protocol import Py4JJavaError
from pyspark.ml.recommendation import ALSModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelstats import operators as ops
from reelstats.functions.formats import score_text
from reelstats.operators import recommend as rec
from reelstats.plans.analytics import append_ratings_of, valid_ratings
from reelstats.schema import MOVIE, RATING, TITLE, USER
from reelstats.session import ensure_checkpoint_dir, free_shuffle_files, new_output_dir, shared_dir
from reelstats.sources.movie_lines import read_titles
from reelstats.sources.rating_lines import accepted_rows, classify_rating_lines
from reelstats.sources.sinks import save_table, write_lines
from reelstats.sources.tables import file_listing, read_lines_table, read_table, table_path
from reelstats.sources.versioned import VersionedTable

log = logging.getLogger(__name__)

LARGEST_STARS = 5
ALS_SETTINGS = {"rank": 10, "max_iter": 5, "reg_param": 0.01, "seed": 42}


def saved_model(spark: SparkSession, training: DataFrame, tables: Sequence[str] = (), **settings) -> ALSModel:
    """The model of these training rows and settings: loaded if one was saved, else trained and saved.

    Models lie in the shared folder under a digest of the rows (their number and two sums of
    row hashes, whatever their order) and of the settings. So a changed table gets a new
    model, and a scoring job of another application loads the one it needs.

    ``tables`` are the paths of Parquet tables of which ``training`` is all valid rows. While
    their files keep their names, sizes and times, the model is found without reading a row.
    """
    settings = ALS_SETTINGS | settings
    if tables:
        by_files = _model_place(spark, file_listing(spark, tables), ["path", "length", "modificationTime"], settings)
        if (place := by_files.read()) is not None:
            return ALSModel.load(place.first()["path"])
    by_rows = _model_place(spark, training, [USER, MOVIE, F.col(RATING).cast("double")], settings)
    place = by_rows.read()
    if place is None:
        path = new_output_dir(spark, "als_model")
        rec.train_als(training, **settings).write().save(path)
        free_shuffle_files(spark)
        place = by_rows.write(spark.createDataFrame([(path,)], "path string"), 0)
    if tables:
        by_files.write(place, 0)
    return ALSModel.load(place.first()["path"])


def _model_place(spark: SparkSession, rows: DataFrame, columns: list, settings: dict) -> VersionedTable:
    """Where the path of the model is kept that belongs to these rows, in any order, and settings."""
    sums = [F.sum(F.xxhash64(F.lit(seed), *columns).cast("decimal(38,0)")) for seed in (1, 2)]
    found = rows.agg(F.count(F.lit(1)), *sums).first()
    identity = hashlib.sha256(repr((*map(str, found), sorted(settings.items()))).encode()).hexdigest()
    return VersionedTable(spark, f"{shared_dir(spark)}/reelstats/models/{identity}")


def ratings_model(spark: SparkSession, data_dir: str) -> ALSModel:
    """The model trained on the valid rows of ``ratings``."""
    return saved_model(spark, valid_ratings(spark, data_dir), [table_path(data_dir, "ratings")])


def _movies(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "movies")


def train_als(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trained user and movie factor vectors: ``(side, id, features)``."""
    return rec.factor_table(ratings_model(spark, data_dir))


def score_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every requested (movie, user) pair; pairs with an untrained id score NaN."""
    requests = read_table(spark, data_dir, "score_requests").select(MOVIE, USER)
    scored = rec.score_pairs(ratings_model(spark, data_dir), requests, cold_start="nan")
    return scored.select(MOVIE, USER, "score")


def score_pairs_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score requested pairs whose user and movie were both trained; leave the others out."""
    requests = read_table(spark, data_dir, "score_requests").select(MOVIE, USER)
    scored = rec.score_pairs(ratings_model(spark, data_dir), requests, cold_start="drop")
    return scored.select(MOVIE, USER, "score")


def top_k_for_users(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """One nested row of k (movie_id, score) per distinct trained user of the request table."""
    users = read_table(spark, data_dir, "target_users")
    return rec.top_k_for_users(ratings_model(spark, data_dir), users, k)


def _titled(ranked: DataFrame, movies: DataFrame) -> DataFrame:
    return ops.with_titles(ranked, movies).select(USER, "rank", MOVIE, TITLE, "score")


def recommend_for_users(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Flattened top-k over all trained movies, with titles, per distinct trained requested user."""
    users = read_table(spark, data_dir, "target_users")
    ranked = rec.recommend_for(ratings_model(spark, data_dir), users, k)
    return _titled(ranked, _movies(spark, data_dir))


def recommend_popular(
    spark: SparkSession, data_dir: str, more_than: int = 100, k: int = 20
) -> DataFrame:
    """Top-k per requested user among movies with more than ``more_than`` ratings, with titles."""
    users = read_table(spark, data_dir, "target_users")
    popular = rec.popular_movies(valid_ratings(spark, data_dir), more_than)
    ranked = rec.recommend_for(ratings_model(spark, data_dir), users, k, candidates=popular)
    return _titled(ranked, _movies(spark, data_dir))


CANDIDATE_PAIRS_SQL = """
WITH valid AS (SELECT * FROM ratings WHERE user_id IS NOT NULL AND movie_id IS NOT NULL
               AND rating IS NOT NULL AND NOT isnan(rating)),
popular AS (SELECT movie_id FROM valid GROUP BY movie_id HAVING count(*) > 100)
SELECT u.user_id, p.movie_id FROM (SELECT DISTINCT user_id FROM target_users) u CROSS JOIN popular p
"""


def candidate_pairs(spark: SparkSession, data_dir: str, more_than: int = 100) -> DataFrame:
    """Every distinct requested user paired with every movie rated more than ``more_than`` times."""
    users = read_table(spark, data_dir, "target_users")
    popular = rec.popular_movies(valid_ratings(spark, data_dir), more_than)
    return rec.candidate_pairs(users, popular)


def score_popular_candidates(
    spark: SparkSession, data_dir: str, user_id: int = 1, more_than: int = 100
) -> DataFrame:
    """One user's scores for every popular movie, unranked; nothing when the user is untrained."""
    popular = rec.popular_movies(valid_ratings(spark, data_dir), more_than)
    pairs = popular.select(F.lit(user_id).cast("long").alias(USER), MOVIE)
    scored = rec.score_pairs(ratings_model(spark, data_dir), pairs, cold_start="drop")
    return scored.select(USER, MOVIE, "score")


def recommend_all_users(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Top-k with titles for every trained user; written as a table, returned as written."""
    model = ratings_model(spark, data_dir)
    ranked = rec.recommend(rec.user_vectors(model), rec.movie_vectors(model), k)
    titled = _titled(ranked, _movies(spark, data_dir))
    return save_table(titled, new_output_dir(spark, "recommendations"))


def report_lines_of(ranked: DataFrame, movies: DataFrame) -> DataFrame:
    """``(rank, movie_id, score, line)`` with ``line = title : score`` (``null`` for a missing title).

    ``ranked`` is one short list (one user's top k): its ids and their titles are
    broadcast, so it must stay within ``operators.ranking.MAX_BROADCAST_K`` rows.
    """
    titled = ops.with_titles(ranked, movies, bounded=True)
    line = F.concat(F.coalesce(F.col(TITLE), F.lit("null")), F.lit(" : "), score_text(F.col("score")))
    return titled.select("rank", MOVIE, "score", line.alias("line"))


def recommendation_report(
    spark: SparkSession, data_dir: str, user_id: int = 1, k: int = 20
) -> DataFrame:
    """One user's top-k recommendations over all trained movies as ``title : score`` lines."""
    model = ratings_model(spark, data_dir)
    ranked = rec.recommend_for(model, rec.single_user(spark, user_id), k)
    return report_lines_of(ranked, _movies(spark, data_dir))


def users_without(batch: DataFrame, ratings: DataFrame, broadcast_ids: int = 2_000_000) -> DataFrame:
    """``(user_id)`` of the batch's users that have no row in ``ratings``.

    Up to ``broadcast_ids`` users go to all executors, so of the ratings only those of users in
    the batch are shuffled.
    """
    ensure_checkpoint_dir(batch.sparkSession)
    users = batch.select(USER).distinct().checkpoint()
    wanted = F.broadcast(users) if users.count() <= broadcast_ids else users
    known = ratings.select(USER).join(wanted, USER, "left_semi").distinct()
    return users.join(known, USER, "left_anti")


def new_user_recommendations(
    ratings: DataFrame, extra: DataFrame, movies: DataFrame | None, model: ALSModel, k: int = 20
) -> DataFrame:
    """Top-k with titles for users with valid rows in ``extra`` and none in ``ratings``."""
    ranked = rec.recommend_for(model, users_without(ops.valid_ratings(extra), ops.valid_ratings(ratings)), k)
    if movies is None:
        return ranked.withColumn(TITLE, F.lit(None).cast("string")).select(USER, "rank", MOVIE, TITLE, "score")
    return _titled(ranked, movies)


def new_user_recommend_job(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Append the new users' ratings, train once on the combined table, recommend k movies per new user."""
    ratings = read_table(spark, data_dir, "ratings")
    extra = read_table(spark, data_dir, "extra_ratings")
    combined = ops.valid_ratings(append_ratings_of(ratings, extra))
    model = saved_model(spark, combined, [table_path(data_dir, name) for name in ("ratings", "extra_ratings")])
    return new_user_recommendations(ratings, extra, _movies(spark, data_dir), model, k)


HOLDOUT_MODULUS = 7


def holdout_split(valid: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(train, held_out)``: rows with ``(user_id + 3 * movie_id) mod 7 = 0`` are held out."""
    held = ((F.col(USER) + F.lit(3) * F.col(MOVIE)) % F.lit(HOLDOUT_MODULUS)) == 0
    return valid.where(~held), valid.where(held)


def als_holdout_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out ratings scored by a model trained on the rest; the RMSE is logged.

    Rows: held-out ratings whose user and movie both occur in the training rows.
    """
    train, held = holdout_split(valid_ratings(spark, data_dir))
    model = saved_model(spark, train)
    scored = rec.score_pairs(model, held.select(USER, MOVIE, RATING), cold_start="drop")
    result = save_table(scored.select(USER, MOVIE, RATING, "score"), new_output_dir(spark, "holdout_scores"))
    summary = rec.rmse(result).first()
    log.info("held-out RMSE %.6f over %d scored ratings", float("nan") if summary["rmse"] is None else summary["rmse"], summary["n"])
    return result


FOLDS = 5


def fold_of(n_folds: int = FOLDS):
    """Fold number of a rating row: a hash of the whole row, so repeated rows share a fold."""
    return F.pmod(F.xxhash64(USER, MOVIE, RATING, "ts"), F.lit(n_folds)).cast("int")


def als_five_fold_rmse(spark: SparkSession, data_dir: str, n_folds: int = FOLDS) -> DataFrame:
    """Cross-validate the model over disjoint folds: ``(fold, n_train, n_test, n_scored, rmse)``.

    Each fold trains on the other folds and scores its own rows whose user and
    movie were trained.
    """
    valid = valid_ratings(spark, data_dir).withColumn("fold", fold_of(n_folds))
    found = []
    for fold in range(n_folds):  # one after the other: each fit keeps all cores busy and much of the disk
        model = saved_model(spark, valid.where(F.col("fold") != fold).drop("fold"))
        test = valid.where(F.col("fold") == fold).select(USER, MOVIE, RATING)
        found.append((fold, *rec.rmse(rec.score_pairs(model, test, cold_start="drop")).first()))
    errors = spark.createDataFrame(found, "fold int, n_scored long, rmse double")
    sizes = valid.groupBy("fold").agg(F.count(F.lit(1)).alias("n_test"))
    everyone = Window.partitionBy()
    table = (
        sizes.withColumn("n_train", F.sum("n_test").over(everyone) - F.col("n_test"))
        .join(errors, "fold", "left")
        .select("fold", "n_train", "n_test", F.coalesce("n_scored", F.lit(0)).alias("n_scored"), "rmse")
    )
    return save_table(table, new_output_dir(spark, "five_fold_rmse"))


def _history(ratings: DataFrame, titles: DataFrame, user_id: int) -> DataFrame:
    mine = ratings.where(F.col(USER) == F.lit(user_id).cast("long"))
    return ops.with_titles(mine, titles).select(USER, MOVIE, TITLE, RATING, "ts")


def model_in_units(spark: SparkSession, ratings: DataFrame) -> tuple[ALSModel, float]:
    """The model of ratings of any size, and the number its scores are to be multiplied by.

    Ratings are divided so that the largest is at most five. Where a few are so much larger than the
    rest that the solver fails on that scale, the root of the mean square is brought to five instead.
    """
    sizes = ratings.agg(F.max(F.abs(RATING)), F.sqrt(F.avg(F.col(RATING) * F.col(RATING)))).first()
    largest, typical = (max(1.0, (size or 0) / LARGEST_STARS) for size in sizes)

    def fit(unit: float) -> ALSModel:
        in_units = ratings.withColumn(RATING, F.col(RATING) / unit)
        return saved_model(spark, in_units, reg_param=ALS_SETTINGS["reg_param"] / unit)

    try:
        return fit(largest), largest
    except Py4JJavaError as error:
        if typical == largest or "SingularMatrixException" not in str(error):
            raise
        log.info("the solver can't factor ratings in units of %g; trying units of %g", largest, typical)
        return fit(typical), typical


def als_recommend_job(
    spark: SparkSession, data_dir: str, user_id: int = 1, more_than: int = 100, k: int = 20
) -> DataFrame:
    """From raw files: train on all accepted lines, show one user's history, rank popular movies.

    Ratings are white-space separated lines; titles come from the catalogue lines
    with non-ASCII characters deleted. Candidates are movies with more than
    ``more_than`` accepted lines, including ones the user rated.
    """
    out = new_output_dir(spark, "als_recommend")
    lines = read_lines_table(spark, data_dir, "rating_lines")
    ratings = accepted_rows(classify_rating_lines(lines, "whitespace"), out, USER, MOVIE, RATING, "ts").persist()
    try:
        titles = read_titles(read_lines_table(spark, data_dir, "movie_lines"), ascii=True)
        # Lines with a blank field put their timestamp in the rating's place, and the solver can't
        # factor ratings that large. Ratings and lambda divided by the same number give the same
        # model in other units: its scores times that number are the scores sought.
        model, unit = model_in_units(spark, ratings)
        _history(ratings, titles, user_id).write.mode("errorifexists").parquet(f"{out}/history")
        popular = rec.popular_movies(ratings, more_than)
        ranked = rec.recommend_for(model, rec.single_user(spark, user_id), k, candidates=popular)
        ranked = ranked.withColumn("score", (F.col("score") * unit).cast("float"))
        result = ops.with_titles(ranked, titles, bounded=True).select("rank", MOVIE, TITLE, "score")
        return save_table(result, f"{out}/recommendations")
    finally:
        ratings.unpersist()


def als_recommend_java_job(
    spark: SparkSession, data_dir: str, user_id: int = 1, more_than: int = 100, k: int = 20
) -> DataFrame:
    """From raw files (strict lines): train, score one user's popular movies, list top 20 and top 10.

    The ranking runs over all trained movies whatever their count; the top-ten
    list is ranks 1 to 10 of it. Both are written as ``title : score`` lines.
    """
    out = new_output_dir(spark, "als_recommend_java")
    lines = read_lines_table(spark, data_dir, "rating_lines")
    ratings = accepted_rows(classify_rating_lines(lines, "strict"), out, USER, MOVIE, RATING, "ts").persist()
    try:
        titles = read_titles(read_lines_table(spark, data_dir, "movie_lines"))
        n_titles = ops.catalog_size(titles).first()["n_movies"]
        log.info("catalogue lines name %d distinct movie ids", n_titles)
        model = saved_model(spark, ratings)
        _history(ratings, titles, user_id).write.mode("errorifexists").parquet(f"{out}/history")
        popular = rec.popular_movies(ratings, more_than)
        pairs = popular.select(F.lit(user_id).cast("long").alias(USER), MOVIE)
        rec.score_pairs(model, pairs, cold_start="drop").write.mode("errorifexists").parquet(
            f"{out}/popular_scores"
        )
        ranked = rec.recommend_for(model, rec.single_user(spark, user_id), k)
        titled = ops.with_titles(ranked, titles, bounded=True)
        result = save_table(titled.select(USER, "rank", MOVIE, TITLE, "score"), f"{out}/top{k}")
        lines = report_lines_of(result.select("rank", MOVIE, "score"), titles)
        write_lines(lines, f"{out}/top{k}_lines", order_by=["rank"])
        write_lines(lines.where(F.col("rank") <= 10), f"{out}/top10_lines", order_by=["rank"])
        return result
    finally:
        ratings.unpersist()
