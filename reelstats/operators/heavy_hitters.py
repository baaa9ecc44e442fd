"""Approximate most-rated movies in bounded memory (Misra-Gries summaries).

Each task reads its ratings in Arrow batches and keeps at most ``m = floor(1/eps)``
counters. When a batch pushes the summary past ``m`` ids, the (m+1)-th largest
count is subtracted from every counter and non-positive counters are dropped
(the merge step of Agarwal et al., "Mergeable Summaries", PODS 2012). A summary
of n rows then underestimates any id's count by at most n / (m + 1).

The per-task summaries (at most m rows each) are summed per id by an ordinary
Spark aggregate, so the total underestimate is at most N / (m + 1) < eps * N for
N valid rows. Consequences:

* every estimate satisfies c - eps*N <= estimate <= c;
* any movie whose true count exceeds C + 2*eps*N (C the k-th largest true
  count) is in the returned top k.

Memory per task is O(m + batch size) however many rows or distinct ids it sees.
With ``eps = 0`` the operator counts exactly and equals the exact top k.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.operators.aggregates import movie_counts
from reelstats.operators.ranking import top_k
from reelstats.schema import MOVIE
from reelstats.session import ship_library


def _summaries(capacity: int):
    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = pd.Series(dtype="int64")
        for batch in batches:
            seen = batch[MOVIE].value_counts()
            counts = seen if counts.empty else counts.add(seen, fill_value=0).astype("int64")
            if len(counts) > capacity:
                cut = counts.nlargest(capacity + 1).iloc[-1]
                counts = counts[counts > cut] - cut
        yield pd.DataFrame(
            {MOVIE: counts.index.to_numpy(dtype="int64"), "n": counts.to_numpy(dtype="int64")}
        )

    return summarize


def capacity_for(eps: float) -> int:
    """Counters per summary so that the error stays below ``eps`` times the row count."""
    if eps <= 0:
        raise ValueError("eps must be positive for a bounded summary")
    return max(1, math.floor(1.0 / eps))


def movie_count_estimates(valid: DataFrame, eps: float) -> DataFrame:
    """``(movie_id, n_ratings_est)`` for the ids that survive the summaries (underestimates)."""
    if eps == 0:
        return movie_counts(valid).withColumnRenamed("n_ratings", "n_ratings_est")
    ship_library(valid.sparkSession)
    summaries = valid.select(MOVIE).mapInPandas(
        _summaries(capacity_for(eps)), schema=f"{MOVIE} long, n long"
    )
    return summaries.groupBy(MOVIE).agg(F.sum("n").alias("n_ratings_est"))


def most_rated_approx(valid: DataFrame, k: int = 100, eps: float = 0.0001) -> DataFrame:
    """``(rank, movie_id, n_ratings_est)``: at most k movies, each estimate within ``eps * N``."""
    estimates = movie_count_estimates(valid, eps)
    ranked = top_k(estimates, k, [F.col("n_ratings_est").desc(), F.col(MOVIE)])
    return ranked.select("rank", MOVIE, "n_ratings_est")


def error_bound(valid: DataFrame, eps: float) -> float:
    """The stated error: ``eps`` times the number of valid rows."""
    return eps * valid.count()
