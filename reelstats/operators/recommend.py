"""Collaborative filtering with alternating least squares, scoring and top-k lists.

Training is MLlib's ALS (explicit feedback, weighted-lambda regularisation:
each user's vector solves ``(Y'Y + lambda * n * I) x = Y'r`` over the n movies it
rated). This module adds what the recommender jobs need around it:

* ``train_als`` checks its input first: ids outside 32 bits fail the job with a
  clear message (the check is a filter on the training rows, so it runs in the
  same pass as training), empty input raises before training.
* ``score_pairs`` joins requested pairs to the factor tables and takes the dot
  product in the JVM; unknown ids (of any size) score NaN, or are dropped.
* ``recommend`` ranks the k best movies per user exactly: highest score first,
  ties by ``movie_id``, NaN never ranked. Users and movies are hashed into
  blocks of bounded size; each (user block, movie block) pair is one cogroup
  task that scores a chunk of users against a slice of movies at a time and
  keeps each user's k best so far; a window then keeps the k best per user
  over that user's blocks. No row per (user, movie) pair is ever
  materialised, and no task holds more than one block pair. In a large
  catalogue the movies with the longest vectors go first, and only users whose
  list a shorter one could still enter meet the others.
* ``top_k_for_users`` returns the same lists as one nested row per user.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelstats.functions.numbers import INT32_MAX, INT32_MIN
from reelstats.schema import MOVIE, RATING, USER
from reelstats.session import ensure_checkpoint_dir, ship_library

USERS_PER_BLOCK = 32_768
MOVIES_PER_BLOCK = 262_144
LONGEST_MOVIES = 32_768
SCORE_CHUNK_USERS = 512
SCORE_CHUNK_MOVIES = 4096
SCORED_SCHEMA = f"{USER} long, {MOVIE} long, score float"


def _in_int32(col: str):
    return F.col(col).between(INT32_MIN, INT32_MAX)


def checked_training_rows(valid: DataFrame) -> DataFrame:
    """``(user_id, movie_id, rating)`` of valid ratings; an id outside 32 bits fails the job."""
    return valid.select(USER, MOVIE, RATING).where(
        F.when(_in_int32(USER) & _in_int32(MOVIE), F.lit(True)).otherwise(
            F.raise_error(
                F.concat(
                    F.lit("ALS needs 32-bit ids; got user "),
                    F.col(USER).cast("string"),
                    F.lit(", movie "),
                    F.col(MOVIE).cast("string"),
                )
            )
        )
    )


def train_als(
    valid: DataFrame,
    rank: int = 10,
    max_iter: int = 5,
    reg_param: float = 0.01,
    seed: int = 42,
    num_blocks: int | None = None,
    checkpoint_interval: int | None = None,
) -> ALSModel:
    """Train explicit-feedback ALS on all valid rows (repeats count).

    Each ALS iteration runs one task per user block and one per movie block, so
    ``num_blocks`` defaults to the cluster's parallelism (at least MLlib's 10).
    The training rows are kept in memory and on disk while ALS iterates;
    factor checkpoints every ``checkpoint_interval`` iterations go to the shared
    checkpoint folder, which bounds the lineage a lost executor has to replay.
    By default it is at most 10 and such that the last iteration's movie factors are
    among them. Else they are computed once more at the end, in tasks that read their
    block of ratings twice.
    """
    if checkpoint_interval is None:
        checkpoint_interval = max(n for n in range(1, 11) if (max_iter - 1) % n == 0)
    ensure_checkpoint_dir(valid.sparkSession)
    if num_blocks is None:
        num_blocks = max(10, valid.sparkSession.sparkContext.defaultParallelism)
    rows = checked_training_rows(valid).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if rows.limit(1).count() == 0:
            raise ValueError("no valid ratings to train on")
        als = ALS(
            rank=rank,
            maxIter=max_iter,
            regParam=reg_param,
            seed=seed,
            userCol=USER,
            itemCol=MOVIE,
            ratingCol=RATING,
            implicitPrefs=False,
            nonnegative=False,
            numUserBlocks=num_blocks,
            numItemBlocks=num_blocks,
            checkpointInterval=checkpoint_interval,
            coldStartStrategy="nan",
        )
        return als.fit(rows)
    finally:
        rows.unpersist()


def user_vectors(model: ALSModel) -> DataFrame:
    """``(user_id bigint, features array<float>)`` of every trained user."""
    return model.userFactors.select(F.col("id").cast("long").alias(USER), "features")


def movie_vectors(model: ALSModel) -> DataFrame:
    """``(movie_id bigint, features array<float>)`` of every trained movie."""
    return model.itemFactors.select(F.col("id").cast("long").alias(MOVIE), "features")


def factor_table(model: ALSModel) -> DataFrame:
    """``(side, id, features)``: one row per trained user (``user``) and movie (``movie``)."""
    users = model.userFactors.select(F.lit("user").alias("side"), F.col("id").cast("long").alias("id"), "features")
    movies = model.itemFactors.select(F.lit("movie").alias("side"), F.col("id").cast("long").alias("id"), "features")
    return users.unionByName(movies)


def dot(u, m):
    """Float dot product of two factor arrays, evaluated in the JVM."""
    return F.aggregate(F.zip_with(u, m, lambda a, b: a * b), F.lit(0.0).cast("float"), lambda acc, x: acc + x)


def score_pairs(model: ALSModel, pairs: DataFrame, cold_start: str = "nan") -> DataFrame:
    """``pairs`` with ``score`` (float), the dot product of the two factor vectors, unclipped.

    ``cold_start='nan'`` keeps pairs with an untrained user or movie with a NaN
    score; ``'drop'`` leaves them out. Repeated pairs stay repeated. Ids of any
    size are accepted (an id outside 32 bits is simply untrained).
    """
    if cold_start not in ("nan", "drop"):
        raise ValueError("cold_start must be 'nan' or 'drop'")
    how = "left" if cold_start == "nan" else "inner"
    users = user_vectors(model).withColumnRenamed("features", "_user_vec")
    movies = movie_vectors(model).withColumnRenamed("features", "_movie_vec")
    joined = pairs.join(users, USER, how).join(movies, MOVIE, how)
    score = F.when(
        F.col("_user_vec").isNotNull() & F.col("_movie_vec").isNotNull(),
        dot(F.col("_user_vec"), F.col("_movie_vec")),
    ).otherwise(F.lit(float("nan")).cast("float"))
    return joined.withColumn("score", score).select(*pairs.columns, "score")


def popular_movies(valid: DataFrame, more_than: int) -> DataFrame:
    """``(movie_id)`` of movies with more than ``more_than`` valid rows."""
    return (
        valid.groupBy(MOVIE)
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > F.lit(more_than))
        .select(MOVIE)
    )


def candidate_pairs(
    users: DataFrame, candidates: DataFrame, users_per_block: int = 16_384, movies_per_tile: int = 512, broadcast_ids: int = 2_000_000
) -> DataFrame:
    """Every distinct requested user paired with every candidate movie.

    The output has users x candidates rows by definition. A task pairs a block of users with a tile of
    movies, user by user. So each user fills a run of rows and the tile's movies recur in the same order,
    which Parquet stores in a fraction of a byte per row. Up to ``broadcast_ids`` movies go to all executors.
    """
    ensure_checkpoint_dir(users.sparkSession)
    users, movies = users.select(USER).distinct().checkpoint(), candidates.select(MOVIE).distinct().checkpoint()
    n_movies = movies.count()
    n_blocks, n_tiles = _block_count(users.count(), users_per_block), _block_count(n_movies, movies_per_tile)
    movies = movies.withColumn("tile", F.pmod(F.xxhash64(MOVIE), F.lit(n_tiles)).cast("int"))
    block = F.pmod(F.xxhash64(USER), F.lit(n_blocks)).alias("block")
    asked = users.select(USER, block, F.explode(F.sequence(F.lit(0), F.lit(n_tiles - 1))).alias("tile"))
    asked = asked.repartition(n_blocks * n_tiles, "tile", "block").sortWithinPartitions("tile")
    return asked.join(F.broadcast(movies) if n_movies <= broadcast_ids else movies, "tile").select(USER, MOVIE)


def top_k_for_users(model: ALSModel, users: DataFrame, k: int = 20) -> DataFrame:
    """``(user_id, recommendations)``: one row per distinct trained user, k ``(movie_id, score)`` structs, best first."""
    lists = recommend_for(model, users, k).groupBy(USER).agg(F.array_sort(F.collect_list(F.struct("rank", MOVIE, "score"))).alias("ranked"))
    as_struct = F.transform("ranked", lambda r: F.struct(r[MOVIE].alias(MOVIE), r["score"].alias("score")))
    return lists.select(USER, as_struct.alias("recommendations"))


def flatten_recommendations(nested: DataFrame) -> DataFrame:
    """``(user_id, rank, movie_id, score)`` rows from one nested list per user (rank from 1)."""
    return nested.select(
        USER, F.posexplode("recommendations").alias("_pos", "_rec")
    ).select(
        USER,
        (F.col("_pos") + 1).cast("int").alias("rank"),
        F.col(f"_rec.{MOVIE}").alias(MOVIE),
        F.col("_rec.score").alias("score"),
    )


def _block_count(n: int, per_block: int) -> int:
    return max(1, math.ceil(n / per_block))



def _best_in_chunk(u: np.ndarray, m: np.ndarray, movie_ids: np.ndarray, k: int):
    """Indices (into ``movie_ids``) and scores of each user's k best movies, ties by lower id.

    ``movie_ids`` must be sorted ascending.
    """
    scores = u @ m.T
    scores[~np.isfinite(scores)] = -np.inf
    n_movies = len(movie_ids)
    if k < n_movies:
        picked = np.argpartition(-scores, k - 1, axis=1)[:, :k]
    else:
        picked = np.broadcast_to(np.arange(n_movies), (len(u), n_movies)).copy()
    kth = np.take_along_axis(scores, picked, axis=1).min(axis=1)
    crowded = np.nonzero((scores >= kth[:, None]).sum(axis=1) > k)[0]
    for row in crowded:
        # Equal scores straddle the cut: keep the lowest movie ids among them.
        idx = np.nonzero(scores[row] >= kth[row])[0]
        picked[row] = idx[np.lexsort((movie_ids[idx], -scores[row, idx]))][:k]
    return picked, np.take_along_axis(scores, picked, axis=1)


def _merge_better(best: np.ndarray, top: np.ndarray, rows: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
    """Puts new candidates, given by row, into the rows' lists, which stay sorted: best first, ties by lower id."""
    k, changed = best.shape[1], np.unique(rows)
    rows = np.concatenate([np.repeat(changed, k), rows])
    ids, scores = np.concatenate([best[changed].ravel(), ids]), np.concatenate([top[changed].ravel(), scores])
    order = np.lexsort((ids, -scores, rows))
    at = order[np.searchsorted(rows[order], changed)[:, None] + np.arange(k)]
    best[changed], top[changed] = ids[at], scores[at]


def _block_top_k(k: int, chunk_users: int, chunk_movies: int, longest: bool = False):
    """Scores a block of users against a block of movies.

    With ``longest`` there are more movies, none with a longer vector than these. A user whose list
    one of them could still enter then gets a single row without a score in place of the list.
    """
    empty = pd.DataFrame(
        {USER: pd.Series(dtype="int64"), MOVIE: pd.Series(dtype="int64"), "score": pd.Series(dtype="float32")}
    )

    def score_block(users: pd.DataFrame, movies: pd.DataFrame) -> pd.DataFrame:
        if users.empty or movies.empty:
            return empty
        user_ids = users[USER].to_numpy(dtype=np.int64)
        movie_ids = movies[MOVIE].to_numpy(dtype=np.int64)
        u_all = np.vstack(users["features"].to_numpy()).astype(np.float32)
        m = np.vstack(movies["features"].to_numpy()).astype(np.float32)
        # No score exceeds the product of the two vectors' lengths. Long vectors come first, so that
        # most users' lists are complete before the short ones; the slack covers rounding.
        lengths = np.linalg.norm(m.astype(np.float64), axis=1)
        order = np.argsort(-lengths, kind="stable")
        movie_ids, m, lengths = movie_ids[order], m[order], lengths[order] * (1 + 1e-5)
        reach = np.linalg.norm(u_all.astype(np.float64), axis=1)
        parts = []
        # A chunk of users meets a slice of movies at a time, so memory stays at one such block of scores.
        for start in range(0, len(user_ids), chunk_users):
            u = u_all[start : start + chunk_users]
            best, top = np.zeros((len(u), k), np.int64), np.full((len(u), k), -np.inf, np.float32)
            for at in range(0, len(movie_ids), chunk_movies):
                ids = movie_ids[at : at + chunk_movies]
                if at == 0:
                    by_id = np.argsort(ids)
                    picked, scores = _best_in_chunk(u, m[: len(ids)][by_id], ids[by_id], k)
                    rows, found, scores = np.repeat(np.arange(len(u)), picked.shape[1]), ids[by_id][picked].ravel(), scores.ravel()
                else:
                    unsure = np.flatnonzero(~(reach[start : start + chunk_users] * lengths[at] < top[:, -1]))
                    if not len(unsure):
                        break
                    scores = u[unsure] @ m[at : at + chunk_movies].T
                    hits = np.flatnonzero(scores >= top[unsure, -1:])
                    rows, found, scores = unsure[hits // len(ids)], ids[hits % len(ids)], scores.ravel()[hits]
                usable = np.isfinite(scores)
                _merge_better(best, top, rows[usable], found[usable], scores[usable])
            keep = np.isfinite(top)
            if longest:
                undecided = ~(reach[start : start + chunk_users] * lengths[-1] < top[:, -1])
                top[undecided, 0] = np.nan
                keep[undecided] = np.arange(k) == 0
            parts.append(
                pd.DataFrame(
                    {
                        USER: np.repeat(user_ids[start : start + chunk_users], best.shape[1])[keep.ravel()],
                        MOVIE: best[keep],
                        "score": top[keep],
                    }
                )
            )
        return pd.concat(parts, ignore_index=True)

    return score_block


def _best_by_block(
    user_vecs: DataFrame, n_users: int, users_per_block: int | None, movie_vecs: DataFrame, n_movies: int, movies_per_block: int, score_block
) -> DataFrame:
    """``(user_id, movie_id, score)``: what ``score_block`` finds for every block of users and block of movies."""
    mb = _block_count(n_movies, movies_per_block)
    if users_per_block is None:
        tasks_per_movie_block = _block_count(user_vecs.sparkSession.sparkContext.defaultParallelism, mb)
        users_per_block = min(USERS_PER_BLOCK, _block_count(n_users, tasks_per_movie_block))
    ub = _block_count(n_users, users_per_block)
    # Both sides must carry the block keys with the same type (int), or the
    # cogroup hashes them differently and block pairs never meet.
    users = user_vecs.select(
        USER,
        "features",
        F.pmod(F.xxhash64(USER), F.lit(ub)).cast("int").alias("ub"),
        F.explode(F.sequence(F.lit(0), F.lit(mb - 1))).alias("mb"),
    )
    movies = movie_vecs.select(
        MOVIE,
        "features",
        F.pmod(F.xxhash64(MOVIE), F.lit(mb)).cast("int").alias("mb"),
        F.explode(F.sequence(F.lit(0), F.lit(ub - 1))).alias("ub"),
    )
    return users.groupBy("ub", "mb").cogroup(movies.groupBy("ub", "mb")).applyInPandas(score_block, schema=SCORED_SCHEMA)


def recommend(
    user_vecs: DataFrame,
    movie_vecs: DataFrame,
    k: int = 20,
    users_per_block: int | None = None,
    movies_per_block: int = MOVIES_PER_BLOCK,
    chunk_users: int = SCORE_CHUNK_USERS,
    chunk_movies: int = SCORE_CHUNK_MOVIES,
    longest_movies: int = LONGEST_MOVIES,
) -> DataFrame:
    """``(user_id, rank, movie_id, score)``: each user's k best movies, ties by movie id.

    ``user_vecs`` and ``movie_vecs`` are ``(user_id | movie_id, features)``
    tables, already restricted to the users to serve and the eligible movies.

    No score exceeds the product of the two vectors' lengths. So all users first meet the
    ``longest_movies`` longest vectors, which settle most lists; the other users then meet all movies.

    Users are copied once per block of movies and movies once per block of users, so blocks are
    large: by default ``USERS_PER_BLOCK`` users, or fewer where that would leave cores idle.
    """
    if k <= 0:
        raise ValueError("k must be positive")
    n_users = user_vecs.count()
    n_movies = movie_vecs.count()
    spark = user_vecs.sparkSession
    if n_users == 0 or n_movies == 0:
        return spark.createDataFrame([], f"{USER} long, rank int, {MOVIE} long, score float")
    ship_library(spark)
    settled = None
    if n_movies > longest_movies:
        ensure_checkpoint_dir(spark)
        squares = F.transform("features", lambda x: x.cast("double") * x)
        lengths = movie_vecs.withColumn("squared", F.aggregate(squares, F.lit(0.0), lambda total, x: total + x))
        longest = lengths.orderBy(F.col("squared").desc(), MOVIE).limit(longest_movies)
        score_block = _block_top_k(k, chunk_users, chunk_movies, longest=True)
        found = _best_by_block(user_vecs, n_users, users_per_block, longest, longest_movies, longest_movies, score_block).checkpoint()
        settled, undecided = found.where(F.col("score").isNotNull()), found.where(F.col("score").isNull()).select(USER)
        n_users, user_vecs = undecided.count(), user_vecs.join(undecided, USER, "left_semi")
    partial = settled
    if n_users:
        score_block = _block_top_k(k, chunk_users, chunk_movies)
        partial = _best_by_block(user_vecs, n_users, users_per_block, movie_vecs, n_movies, movies_per_block, score_block)
        partial = partial if settled is None else partial.unionByName(settled)
    best = Window.partitionBy(USER).orderBy(F.col("score").desc(), F.col(MOVIE))
    return (
        partial.withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= F.lit(k))
        .select(USER, "rank", MOVIE, "score")
    )


def recommend_for(
    model: ALSModel,
    users: DataFrame,
    k: int = 20,
    candidates: DataFrame | None = None,
) -> DataFrame:
    """Top-k per distinct requested user that is trained, over all trained movies or ``candidates``."""
    wanted = users.select(USER).distinct()
    user_vecs = user_vectors(model).join(wanted, USER, "left_semi")
    movie_vecs = movie_vectors(model)
    if candidates is not None:
        ensure_checkpoint_dir(users.sparkSession)
        candidates = candidates.select(MOVIE).distinct().checkpoint()  # else counted again for every use below
        movie_vecs = movie_vecs.join(candidates, MOVIE, "left_semi")
    return recommend(user_vecs, movie_vecs, k)


def single_user(spark, user_id: int) -> DataFrame:
    """A one-row ``(user_id)`` table."""
    return spark.createDataFrame([(int(user_id),)], f"{USER} long")


def rmse(scored: DataFrame, rating: str = RATING, score: str = "score") -> DataFrame:
    """``(n, rmse)`` of ``score`` against ``rating`` over the rows of ``scored``."""
    err = F.col(score).cast("double") - F.col(rating)
    return scored.agg(F.count(F.lit(1)).alias("n"), F.sqrt(F.avg(err * err)).alias("rmse"))
